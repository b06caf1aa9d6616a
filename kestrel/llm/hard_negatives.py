"""Hard negatives: rows of other labels that are almost as close to an anchor as its positives.

Anchors are clustered by direction.  A cluster shares one list of candidates, sorted
by the highest inner product that any direction within the cluster's angle can have with them.  Every member walks
the list and stops where this bound falls below what it still needs, which certifies its result.

A cluster's list starts with the candidates that are closest to its own centre.  What
members find there tells how far down the rest of the list can matter to any of them;
only candidates above that are sent to the cluster at all.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kestrel.llm.vectors import block_pairs, dense_rows, is_finite, products, unit_rows

ANCHORS_PER_CENTRE = 2048
MAX_CENTRES = 1024        # they are sent to every task
REQUEST_BLOCK = 2048
CANDIDATE_BLOCK = 16384
STEP = 1024               # candidates of a list that are scored at once
UNBOUNDED = 1 << 53       # beyond any score


def _angles(rows: np.ndarray, centres: np.ndarray) -> np.ndarray:
    return np.arccos(np.clip(products(unit_rows(rows), centres), -1, 1))


def _bounds(angles: np.ndarray, lengths: np.ndarray, reach: np.ndarray | float, shortest: np.ndarray | float,
            longest: np.ndarray | float) -> np.ndarray:
    """The highest inner product with any vector that is within reach of the centre."""
    cosine = np.cos(np.maximum(angles - reach - 1e-7, 0))
    return lengths * np.where(cosine > 0, cosine * longest, cosine * shortest) + 1e-3


def best(requests: np.ndarray, scores: np.ndarray, ids: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The ``k`` highest scores of each request, ties to smaller ids, sorted."""
    order = np.lexsort((ids, -scores, requests))
    first = np.flatnonzero(np.diff(requests[order], prepend=-1))
    rank = np.arange(len(order)) - np.repeat(first, np.diff(np.append(first, len(order))))
    kept = order[rank < k]
    return requests[kept], scores[kept], ids[kept]


def walk(k: int, same_label: bool):
    """The ``k`` best candidates of a block for each request of another."""
    def run(requests: pa.Table, candidates: pa.Table) -> pa.Table:
        anchors, at = np.unique(requests["anchor_id"].to_numpy(), return_index=True)
        anchor_of = np.searchsorted(anchors, requests["anchor_id"].to_numpy())
        directions, rows, ids = dense_rows(requests["terms"])[at], dense_rows(candidates["terms"]), candidates["id"].to_numpy()
        codes = pa.chunked_array([*requests["label"].chunks, *candidates["label"].chunks]).combine_chunks().dictionary_encode()
        own_label, labels = np.split(codes.indices.to_numpy(), [len(requests)])
        low, high = requests["low"].to_numpy(), requests["high"].to_numpy()

        lengths = np.sqrt((directions * directions).sum(axis=1))
        centre = unit_rows(unit_rows(directions).sum(axis=0, keepdims=True))
        bounds = _bounds(_angles(rows, centre)[:, 0], np.sqrt((rows * rows).sum(axis=1)), _angles(directions, centre).max(initial=0),
                         lengths.min(initial=np.inf), lengths.max(initial=0))
        shared_list = np.argsort(-bounds, kind="stable")
        needed = low.astype(np.float64)
        found = np.zeros(0, np.int64), np.zeros(0), np.zeros(0, np.int64)
        for start in range(0, len(shared_list), STEP):
            walkers = np.flatnonzero(bounds[shared_list[start]] >= needed)
            if not len(walkers):
                break
            some = shared_list[start:start + STEP]
            members, member_of = np.unique(anchor_of[walkers], return_inverse=True)
            scores = products(directions[members], rows[some])[member_of]
            fits = ((labels[some] == own_label[walkers, None]) == same_label) & (ids[some] != anchors[anchor_of[walkers], None])
            fits &= (scores >= needed[walkers, None]) & (scores <= high[walkers, None])
            scores[~fits] = -np.inf
            if len(some) > k:
                fits &= scores >= np.partition(scores, len(some) - k, axis=1)[:, len(some) - k, None]
            request, column = np.nonzero(fits)
            new = walkers[request], scores[request, column], ids[some[column]]
            found = best(*(np.concatenate(both) for both in zip(found, new)), k)
            full = np.flatnonzero(np.bincount(found[0], minlength=len(needed)) == k)
            needed[full] = found[1][np.searchsorted(found[0], full, side="right") - 1]
        request, scores, ids = found
        return pa.table({"anchor_id": anchors[anchor_of[request]], "positive_id": requests["positive_id"].take(pa.array(request)),
                         "cluster": requests["cluster"].take(pa.array(request)), "id": ids, "score": scores.astype(np.int64)})
    return run


def _search(requests: DataFrame, candidates: DataFrame, k: int, same_label: bool) -> DataFrame:
    """``anchor_id, positive_id, id, score, rank``: the k best of all candidates that fit a request.

    Requests hold ``anchor_id, positive_id, label, terms, low, high``, candidates
    ``id, label, terms``.  The score must be between low and high.
    """
    wanted = min(MAX_CENTRES, math.ceil(requests.select("anchor_id").distinct().count() / ANCHORS_PER_CENTRE))
    centres = unit_rows(dense_rows(requests.groupBy("anchor_id").agg(F.min("terms").alias("terms"))
                                   .orderBy(F.xxhash64("anchor_id"), "anchor_id").limit(wanted).select("terms").toArrow()["terms"]))

    def cluster(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = dense_rows(batch.column("terms"))
            angles = _angles(rows, centres)
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array(angles.argmin(axis=1).astype(np.int32)), pa.array(angles.min(axis=1)),
                 pa.array(np.sqrt((rows * rows).sum(axis=1)))], names=[*batch.schema.names, "cluster", "angle", "length"])

    def kinds(table: DataFrame) -> str:
        return ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in table.schema)

    # Candidates of equal label are looked for by label, others by nothing but the cluster.
    part = F.xxhash64("label") if same_label else F.lit(0).cast("long")
    output = "anchor_id long, positive_id long, cluster int, id long, score long"
    keys = ["cluster", "part"]
    requests = requests.mapInArrow(cluster, f"{kinds(requests)}, cluster int, angle double, length double").withColumn(
        "part", part).checkpoint()
    asked = requests.drop("angle", "length")

    def walked(listed: DataFrame) -> DataFrame:
        return (block_pairs(asked, listed.withColumn("part", part), keys, "id", REQUEST_BLOCK, CANDIDATE_BLOCK)
                .applyInArrow(walk(k, same_label), output))

    asked = asked.withColumn("id", F.xxhash64("anchor_id", "positive_id"))
    near = candidates.mapInArrow(cluster, f"{kinds(candidates)}, cluster int, angle double, length double").drop("angle", "length")
    found = walked(near).checkpoint()
    if len(centres) > 1:
        # What every request still needs: more than the worst of its k so far, or its lower limit.
        so_far = found.groupBy("anchor_id", "positive_id").agg(F.count(F.lit(1)).alias("n"), F.min("score").alias("worst"))
        needs = requests.alias("r").join(
            so_far.alias("f"), F.expr("r.anchor_id = f.anchor_id and r.positive_id <=> f.positive_id"), "left").groupBy("cluster").agg(
            F.max("angle"), F.min("length"), F.max("length"),
            F.min(F.when(F.col("n") >= k, F.greatest("worst", "low")).otherwise(F.col("low"))))
        limits = np.zeros((4, len(centres)))
        limits[3] = np.inf  # centres without requests need nothing
        for number, *values in needs.collect():  # at most one row for each centre
            limits[:, number] = values

        def listed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for start in range(0, len(batch), STEP):
                    some = batch.slice(start, STEP)
                    rows = dense_rows(some.column("terms"))
                    angles = _angles(rows, centres)
                    matters = _bounds(angles, np.sqrt((rows * rows).sum(axis=1))[:, None], *limits[:3]) >= limits[3]
                    matters[np.arange(len(rows)), angles.argmin(axis=1)] = False  # had their turn
                    row, number = np.nonzero(matters)
                    yield pa.RecordBatch.from_arrays([*some.take(pa.array(row)).columns, pa.array(number.astype(np.int32))],
                                                     names=[*some.schema.names, "cluster"])

        found = found.unionByName(walked(candidates.mapInArrow(listed, f"{kinds(candidates)}, cluster int")))
    order = Window.partitionBy("anchor_id", "positive_id").orderBy(F.desc("score"), "id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).drop("cluster")


def mine(vectors: DataFrame, is_anchor: Column, n_positives: int = 5, n_negatives: int = 3, low_percent: int = 50,
         high_percent: int = 95, id_col: str = "vec_id", vector_col: str = "embedding", label_col: str = "label",
         levels: int = 256) -> DataFrame:
    """Hard negatives for every anchor and each of its positives.

    Returns ``anchor_id, positive_id, rank, negative_id, positive_score, negative_score``.
    An anchor's positives are the ``n_positives`` other rows of its label with the
    highest inner product; for each, the ``n_negatives`` best rows of other labels are returned
    whose score is between ``low_percent`` and ``high_percent`` of the positive's.  Ties go to
    smaller identifiers, and where fewer rows fit, all are returned.

    A component x counts as ``floor(levels * x)``, which makes scores exact integers; they must be
    below 2^53.  Rows with a NULL identifier or label, and vectors that are NULL or hold a NULL, NaN or infinite component,
    take no part.  An empty vector scores 0 with all, and shorter vectors lack the later components.  An
    identifier that repeats counts once, with its smallest label and vector.  An empty table gives an empty result.
    """
    if not 0 <= low_percent <= high_percent:
        raise ValueError("low_percent must be between 0 and high_percent")
    x = F.col(vector_col)
    rows = (vectors.where(F.col(id_col).isNotNull() & F.col(label_col).isNotNull() & is_finite(x))
            .select(F.col(id_col).cast("long").alias("id"), F.struct(
                F.col(label_col).alias("label"),
                F.transform(x, lambda v: F.floor(v.cast("double") * F.lit(float(levels))).cast("long")).alias("terms"),
                is_anchor.alias("asks")).alias("row"))
            .groupBy("id").agg(F.min("row").alias("row")).select("id", "row.*").checkpoint())
    candidates = rows.select("id", "label", "terms")
    anchors = rows.where("asks").select(F.col("id").alias("anchor_id"), "label", "terms")
    positives = _search(anchors.select(
        "anchor_id", F.lit(None).cast("long").alias("positive_id"), "label", "terms", F.lit(-UNBOUNDED).alias("low"),
        F.lit(UNBOUNDED).alias("high")), candidates, n_positives, same_label=True).select(
        "anchor_id", F.col("id").alias("positive_id"), F.col("score").alias("positive_score")).checkpoint()
    # A negative score has no percentages below itself.
    limits = positives.where("positive_score >= 0").select(
        "anchor_id", "positive_id", F.expr(f"({low_percent} * positive_score + 99) div 100").alias("low"),
        F.expr(f"{high_percent} * positive_score div 100").alias("high"))
    negatives = _search(anchors.join(limits, "anchor_id").select(
        "anchor_id", "positive_id", "label", "terms", "low", "high"), candidates, n_negatives, same_label=False)
    return negatives.join(positives, ["anchor_id", "positive_id"]).select(
        "anchor_id", "positive_id", "rank", F.col("id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score"))
