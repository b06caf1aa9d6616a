"""Near duplicates among embeddings: an exact range join by angle.

Pivots cut each label's vectors into cells, each vector belonging to its closest
pivot.  A link of a vector can lead into another cell only if the boundary
between the cells is within range, by the triangle inequality, so a vector is
copied only to those cells, and each cell is joined by itself.

Vectors within half the range of their pivot are their cell's core.  By the same
inequality they are all linked with each other, so a large group of near copies is counted
without comparing its members, and only what lies within one and a half ranges of the
pivot is compared with them.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kestrel.llm.graph import connected_components
from kestrel.llm.vectors import block_pairs, dense_rows, is_finite, products, unit_rows
from kestrel.operators.relational import join_groups

CELL_ROWS = 4096     # vectors on each side of a comparison; a pivot stands for as many
MAX_PIVOTS = 2048    # they are sent to every task
ROWS_AT_ONCE = 512
SLACK = 1e-6         # covers rounding wherever a comparison is left out
VECTORS_BROADCAST = 20_000


def choose_pivots(labels: list, vectors: np.ndarray, reach: float) -> dict[object, tuple[np.ndarray, np.ndarray]]:
    """Numbers (from 1) and vectors of the pivots of each label, none within reach of another."""
    chosen: dict[object, list[int]] = {}
    for row, label in enumerate(labels):
        others = chosen.setdefault(label, [])
        if not others or products(vectors[row:row + 1], vectors[others]).max() < math.cos(reach):
            others.append(row)
    return {label: (np.array(rows) + 1, vectors[rows]) for label, rows in chosen.items()}


def _place(pivots: dict[object, tuple[np.ndarray, np.ndarray]], reach: float):
    """The home of every vector and all places where its links can be.

    Place 2c is the core of cell c, and 2c + 1 the rest of the cell.  Labels without
    a pivot are one cell, 0.
    """
    to_boundary = math.sin(reach + SLACK)
    core_cosine = math.cos(reach / 2 - SLACK) if reach > 2 * SLACK else 2.0
    near_core = math.cos(min(math.pi, 1.5 * reach + SLACK))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            vectors, labels = unit_rows(dense_rows(batch.column("vector"))), batch.column("label").dictionary_encode()
            homes, places = np.ones(len(vectors), np.int64), [[1]] * len(vectors)
            codes = labels.indices.to_numpy()
            by_label = np.split(np.argsort(codes, kind="stable"), np.cumsum(np.bincount(codes))[:-1])
            for label, members in zip(labels.dictionary.to_pylist(), by_label):
                if label not in pivots:
                    continue
                numbers, centres = pivots[label]
                between = np.sqrt(np.maximum(2 - 2 * products(centres, centres), 0))
                for start in range(0, len(members), ROWS_AT_ONCE):
                    rows = members[start:start + ROWS_AT_ONCE]
                    cosine = products(vectors[rows], centres)
                    home = cosine.argmax(axis=1)
                    own = cosine.max(axis=1)
                    core = own >= core_cosine
                    reachable = own[:, None] - cosine <= to_boundary * between[home] + SLACK
                    cores = reachable & (cosine >= near_core)
                    cores[np.flatnonzero(core), home[core]] = False
                    homes[rows] = 2 * numbers[home] + ~core
                    for row, rest, inner in zip(rows.tolist(), reachable, cores):
                        places[row] = np.concatenate([2 * numbers[rest] + 1, 2 * numbers[inner]])
            yield pa.RecordBatch.from_pydict({
                **{name: batch.column(name) for name in ("node", "label", "vector", "n")}, "home": homes,
                "places": pa.array(places, pa.list_(pa.int64()))})

    return run


def linked_rows(linked: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each row and column of a matrix of links, the first row it is connected to (-1: none)."""
    rows, columns = np.full(linked.shape[0], -1), np.full(linked.shape[1], -1)
    for first in np.flatnonzero(linked.any(axis=1)):
        edge = np.array([first] if rows[first] < 0 else [], np.int64)
        while len(edge):
            rows[edge] = first
            reached = np.flatnonzero(linked[edge].any(axis=0) & (columns < 0))
            columns[reached] = first
            edge = np.flatnonzero(linked[:, reached].any(axis=1) & (rows < 0))
    return rows, columns


def _compare(cosine: float):
    """Links of a block of a place's own vectors with a block of all that can be linked with them."""
    def run(own: pa.Table, others: pa.Table) -> pa.Table:
        a, b = (unit_rows(dense_rows(side["vector"])) for side in (own, others))
        a_nodes, b_nodes = own["node"].to_numpy(), others["node"].to_numpy()
        copies = others["n"].to_numpy().astype(np.float64)
        linked = np.zeros((len(a), len(b)), bool)
        links = np.zeros(len(a), np.int64)
        _, itself, again = np.intersect1d(a_nodes, b_nodes, assume_unique=True, return_indices=True)
        for start in range(0, len(a), ROWS_AT_ONCE):
            linked[start:start + ROWS_AT_ONCE] = products(a[start:start + ROWS_AT_ONCE], b) >= cosine
        linked[itself, again] = False
        for start in range(0, len(a), ROWS_AT_ONCE):
            links[start:start + ROWS_AT_ONCE] = linked[start:start + ROWS_AT_ONCE] @ copies
        rows, columns = linked_rows(linked)
        some, found = rows >= 0, columns >= 0
        return pa.table({"node": np.concatenate([a_nodes[some], b_nodes[found]]),
                         "other": a_nodes[np.concatenate([rows[some], columns[found]])],
                         "links": np.concatenate([links[some], np.zeros(found.sum(), np.int64)])})
    return run


def linked_vectors(vectors: DataFrame, cosine: float, id_col: str = "vec_id", vector_col: str = "embedding",
                   label_col: str = "label") -> DataFrame:
    """``id_col, n_links, component_id, kept`` for every row of ``vectors``.

    Two rows link when their labels are equal and their cosine, in double precision, is at
    least ``cosine`` (above 0).  ``n_links`` counts a row's links, ``component_id`` is the smallest
    identifier that can be reached by links, the row's own included, and ``kept`` marks the row with
    that identifier.  No link is missed.

    Vectors that are NULL, empty, zero, or hold a NULL, NaN or infinite component, and
    rows with a NULL label link with nothing.  A vector shorter than another lacks its later components.
    Rows that repeat an identifier are separate rows.  Rows without identifier are never named; they are kept
    if their whole group lacks identifiers.  An empty table gives an empty result.
    """
    if not 0 < cosine <= 1:
        raise ValueError("cosine must be above 0 and at most 1")
    reach = math.acos(cosine)
    x = F.col("vector")
    usable = F.col("label").isNotNull() & is_finite(x) & F.exists(x, lambda v: v != 0)
    rows = vectors.select(F.col(id_col).alias("id"), F.col(vector_col).alias("vector"), F.col(label_col).alias("label"))
    usable = F.coalesce(usable, F.lit(False))
    distinct = (rows.where(usable).groupBy("label", "vector").agg(F.count(F.lit(1)).alias("n"), F.min("id").alias("id"))
                .withColumn("node", F.monotonically_increasing_id()).checkpoint())

    wanted = min(MAX_PIVOTS, math.ceil(distinct.count() / CELL_ROWS) * 8)
    sample = distinct.orderBy(F.xxhash64("vector", "label"), "node").limit(wanted).select("label", "vector").toArrow()
    pivots = choose_pivots(sample["label"].to_pylist(), unit_rows(dense_rows(sample["vector"])), reach)
    kind = distinct.schema["label"].dataType.simpleString(), distinct.schema["vector"].dataType.simpleString()
    placed = distinct.select("node", "label", "vector", "n").mapInArrow(
        _place(pivots, reach),
        f"node long, label {kind[0]}, vector {kind[1]}, n long, home long, places array<long>").checkpoint()

    own = placed.select("node", "label", "vector", F.col("home").alias("place"))
    others = placed.select("node", "label", "vector", "n", F.explode("places").alias("place"))
    found = (block_pairs(own, others, ["label", "place"], "node", CELL_ROWS, CELL_ROWS)
             .applyInArrow(_compare(cosine), "node long, other long, links long").checkpoint())

    # At most one row for each pivot.
    cores = placed.where("home % 2 = 0").groupBy("home").agg(F.sum("n").alias("in_core"), F.min("node").alias("first"))
    placed = placed.select("node", "n", "home").join(F.broadcast(cores), "home", "left").checkpoint()
    components = connected_components(
        found.select(F.col("node").alias("a"), F.col("other").alias("b"))
        .unionByName(placed.where("first is not null").select(F.col("node").alias("a"), F.col("first").alias("b")))
        .where("a <> b").distinct())
    known = (placed.join(found.groupBy("node").agg(F.sum("links").alias("links")), "node", "left")
             .join(components, "node", "left").join(distinct.select("node", "id", "label", "vector"), "node")
             .select("label", "vector", "id", "n", F.coalesce("component", "node").alias("component"),
                     (F.coalesce("links", F.lit(0)) + F.coalesce("in_core", "n") - 1).alias("n_links")).checkpoint())
    smallest = known.groupBy("component").agg(F.min("id").alias("component_id"), F.count(F.lit(1)).alias("n_nodes")).checkpoint()
    groups = join_groups(known.drop("id"), smallest, ["component"], "n_nodes").select(
        "label", "vector", "n", "n_links", "component_id").checkpoint()
    linked = join_groups(rows.where(usable), groups, ["label", "vector"], "n", max_broadcast_rows=VECTORS_BROADCAST)
    alone = rows.where(~usable).select("id", F.lit(0).cast("long").alias("n_links"), F.col("id").alias("component_id"))
    return linked.select("id", "n_links", "component_id").unionByName(alone).select(
        F.col("id").alias(id_col), "n_links", "component_id", F.col("id").eqNullSafe(F.col("component_id")).alias("kept"))
