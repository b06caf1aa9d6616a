"""Near duplicates: an exact similarity join on word n-grams.

Two texts link when the Jaccard similarity of their n-gram sets reaches a
threshold.  Their overlaps are a sparse matrix product, documents by n-grams times
its transpose, of which only blocks that can hold a link are computed:

1. The n-grams are cut by hash value into more ranges than two linked sets can have
   differences, so linked sets agree on all n-grams of some ranges.  Texts that are connected
   through such equal ranges form a cluster, and no link leaves a cluster.  Unrelated texts have single
   n-grams in common, ever more of them as a corpus grows, but hardly ever a whole range.  Texts with a
   passage in common may agree on a few, so a text takes part only if others hold as many of its ranges as a link needs.
2. Clusters are cut into tiles by size class, as sets of too different sizes
   cannot link.  In a tile, overlaps are added up over blocks of n-grams, and pairs
   below the bound that follows from their sizes are discarded.
3. A tile returns who belongs together, not all pairs.  The components of these
   links are the groups of near duplicates.

Which ranges other texts hold too is looked up first, so most texts turn out to have no
partner at all and are not compared.
"""

from __future__ import annotations

import functools
import math
from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kestrel.config import new_work_path
from kestrel.llm import hashing
from kestrel.llm.exchange import (ANSWERS, KEYS, SHARED, answer_keys, deal, distinct, look_up, pack_keys, part_count, part_of,
                                  read_answers)
from kestrel.llm.graph import connected_components

TILE = 512            # documents on each side of a tile
PRODUCT_COLUMNS = 4096
GROUP_WORDS = 2_000_000
SMALL_ROWS = 500_000  # identifiers that every task may hold
_SENT = ~np.uint64(0xFFFF)  # bits of a key by which other parts are asked for it


def ngram_sets(column: pa.Array, n: int, fold_case: bool) -> Iterator[np.ndarray]:
    """The sorted distinct n-gram hashes of each text; a shorter text is one n-gram."""
    for _, part in hashing.slices(column):
        words, _, _, starts = hashing.word_hashes(*hashing.text_bytes(part), fold_case=fold_case)
        grams = hashing.ngram_hashes(words, n)
        for first, last in zip(starts[:-1].tolist(), starts[1:].tolist()):
            if last - first >= n:
                yield np.unique(grams[first:last - n + 1])
            else:
                yield hashing.ngram_hashes(words[first:last], max(last - first, 1))


def _node(grams: np.ndarray) -> int:
    """A number for the set: equal sets are one node of the graph."""
    return int(hashing.mix(grams ^ np.uint64(len(grams))).sum(dtype=np.uint64).astype(np.int64))


def _class_width(percent: int) -> float:
    """Logarithm of the ratio of sizes in a class: sets that can link are in the same class or in neighbouring ones."""
    return -math.log(percent / 100) * 1.000001


@functools.lru_cache(maxsize=None)
def _ranges(size_class: int, percent: int) -> tuple[int, np.ndarray]:
    """The most differences of linked sets whose smaller one is in the class, and the ranges' lower ends."""
    largest = math.exp((size_class + 1) * _class_width(percent)) + 1e-6
    differences = int(largest * (100 - percent) / percent)
    count = (differences + 1) * 3 // 2
    return differences, np.array([(i << 64) // count for i in range(count)], np.uint64)


def key_lists(grams: np.ndarray, percent: int) -> list[tuple[np.ndarray, int, int]]:
    """Lists of even keys for a sorted set, each with how many of them a linked set that differs has too,
    and among how many at its start one of these is.

    Any two linked sets that differ have a list for which that holds on both sides.  Each difference changes one
    range.  So if both sets list their ranges in the same order, fullest first, ``k`` of the first
    ``differences + k`` are the same in both lists.
    """
    lists = []
    if percent == 100 or not len(grams):
        return lists
    own = int(math.log(len(grams)) / _class_width(percent))
    sums = np.concatenate((np.zeros(1, np.uint64), np.cumsum(hashing.mix(grams), dtype=np.uint64)))
    for size_class in range(max(own - 1, 0), own + 1):
        differences, lower = _ranges(size_class, percent)
        if not differences:
            continue
        cuts = np.append(np.searchsorted(grams, lower), len(grams))
        sizes = np.diff(cuts)
        held = np.flatnonzero(sizes)
        salt = np.uint64(2 * size_class + 1) << np.uint64(32)
        found = hashing.mix(sums[cuts[held + 1]] - sums[cuts[held]] ^ (held.astype(np.uint64) + salt))
        if len(held) > differences:
            order = (63 - np.minimum(sizes[held], 63)).astype(np.uint64) << np.uint64(58) | found >> np.uint64(6)
            listed = min(differences + 1 + (differences + 1) // 4, len(held))
            found = found[np.argpartition(order, (differences, listed - 1))[:listed]]
            lists.append((found & ~np.uint64(1), listed - differences, differences + 1))
        else:
            # The ranges on which two such sets agree may all be empty, but then they share one of their first n-grams.
            first = grams[:len(grams) - -(-percent * len(grams) // 100) + 1]
            found = np.concatenate((hashing.mix(first ^ (salt << np.uint64(1))), found))
            lists.append((found & ~np.uint64(1), 1, len(found)))
    return lists


def _joined(keys: Iterable[np.ndarray]) -> np.ndarray:
    return np.concatenate([np.zeros(0, np.uint64), *keys])


def meeting_keys(grams: np.ndarray, percent: int) -> np.ndarray:
    """All keys of a sorted set; any two linked sets that differ have one in common."""
    return _joined(keys[:first] for keys, _, first in key_lists(grams, percent))


def _distinct_sets(docs: pa.Table, n: int, fold_case: bool) -> Iterator[tuple[int, int, np.ndarray, bool]]:
    """Row, node and set of each text, and whether it is the part's first with this set."""
    seen = set()
    row = 0
    for chunk in docs["text"].chunks:
        for grams in ngram_sets(chunk, n, fold_case):
            node = _node(grams)
            yield row, node, grams, node not in seen
            seen.add(node)
            row += 1


def _send(n: int, fold_case: bool, percent: int, buckets: int):
    """The meeting keys of a part."""
    def run(docs: pa.Table) -> pa.Table:
        sets = [k for _, _, g, new in _distinct_sets(docs, n, fold_case) if new for k, _, _ in key_lists(g, percent)]
        keys, order, first = distinct(_joined(sets) & _SENT)
        often = np.diff(np.append(first, len(order))) > 1
        return pack_keys(buckets, part_of(docs), keys | often.astype(np.uint64))
    return run


def _meet(n: int, fold_case: bool, percent: int):
    """Size and node of every text, and the keys by which it can meet a similar one.

    Within a part, texts that share such a key are joined to the first of them,
    and only that one is reported for the key.  So a key comes at most once per
    part, however many texts hold it.  Texts that can meet none are returned without text.
    """
    def run(docs: pa.Table, answers: pa.Table) -> pa.Table:
        found = list(_distinct_sets(docs, n, fold_case))
        held = [key_lists(g, percent) if new else [] for _, _, g, new in found]
        keys, shared = np.unique(_joined(k for lists in held for k, _, _ in lists) & _SENT), read_answers(answers)
        tokens, nodes, alone = [np.zeros(0, np.uint64)], [np.zeros(0, np.int64)], np.ones(len(found), bool)
        for (row, node, _, _), lists in zip(found, held):
            met = [look_up(own & _SENT, keys, shared) & SHARED > 0 for own, _, _ in lists]
            tokens.append(_joined(own[:meeting][m[:meeting]] for (own, needed, meeting), m in zip(lists, met) if m.sum() >= needed))
            nodes.append(np.full(len(tokens[-1]), node, np.int64))
            alone[row] = not len(tokens[-1])
        tokens, nodes = np.concatenate(tokens), np.concatenate(nodes)
        order = np.argsort(tokens, kind="stable")
        tokens, nodes = tokens[order], nodes[order]
        first = np.ones(len(tokens), bool)
        first[1:] = tokens[1:] != tokens[:-1]
        hubs = nodes[first]
        pairs = np.stack([nodes, hubs[np.cumsum(first) - 1]], axis=1)[~first]
        pairs = np.unique(pairs[pairs[:, 0] != pairs[:, 1]], axis=0)
        # A pair gets a key of its own, so that all rows have evenly spread keys.
        own = hashing.mix(pairs[:, 0].astype(np.uint64) * np.uint64(3) + pairs[:, 1].astype(np.uint64))
        sizes = np.array([len(g) for _, _, g, _ in found])
        texts = pa.table({
            "id": docs["id"], "digest": docs["digest"], "size": pa.array(sizes, pa.int64()),
            "node": pa.array([node for _, node, _, _ in found], pa.int64(), mask=sizes == 0),
            "text": pc.if_else(pa.array(alone), pa.scalar(None, pa.string()), docs["text"].cast(pa.string()))})
        meetings = pa.table({
            "node": np.concatenate([hubs, pairs[:, 0]]), "token": np.concatenate([tokens[first], own]).astype(np.int64),
            "other": pa.array(np.concatenate([hubs, pairs[:, 1]]), mask=np.arange(len(hubs) + len(pairs)) < len(hubs))})
        return pa.concat_tables([texts, meetings], promote_options="default").select(
            ["id", "digest", "size", "node", "text", "token", "other"])
    return run


def linked_groups(sets: list[np.ndarray], percent: int) -> np.ndarray:
    """For each set, the first set that it is connected to by links."""
    sizes = np.array([len(s) for s in sets])
    smaller, larger = np.minimum.outer(sizes, sizes), np.maximum.outer(sizes, sizes)
    possible = 100 * smaller >= percent * larger
    labels = np.arange(len(sets))
    if possible.sum() == len(sets):
        return labels
    tokens, rows = np.concatenate(sets), np.repeat(labels, sizes)
    order = np.argsort(tokens, kind="stable")
    tokens, rows = tokens[order], rows[order]
    new = np.concatenate(([True], tokens[1:] != tokens[:-1]))
    column = np.cumsum(new) - 1
    shared = np.bincount(column)[column] > 1
    column, rows = np.unique(column[shared], return_inverse=True)[1], rows[shared]
    overlap = np.zeros((len(sets), len(sets)), np.float32)
    for start in range(0, column.max(initial=-1) + 1, PRODUCT_COLUMNS):
        low, high = np.searchsorted(column, (start, start + PRODUCT_COLUMNS))
        block = np.zeros((len(sets), min(PRODUCT_COLUMNS, column[high - 1] - start + 1)), np.float32)
        block[rows[low:high], column[low:high] - start] = 1
        overlap += block @ block.T
    links = possible & (100 * overlap.astype(np.int64) >= percent * (smaller + larger - overlap.astype(np.int64)))
    done = np.zeros(len(sets), bool)
    for first in range(len(sets)):
        reached = np.zeros(len(sets), bool)
        edge = np.array([] if done[first] else [first], np.int64)
        while len(edge):
            reached[edge] = True
            edge = np.flatnonzero(links[edge].any(axis=0) & ~reached)
        labels[reached], done = first, done | reached
    return labels


def _compare(n: int, fold_case: bool, percent: int):
    def run(group: pd.DataFrame) -> pd.DataFrame:
        found = []
        for _, tile in group.groupby("tile"):
            tile = tile.drop_duplicates("node")
            nodes = tile["node"].to_numpy()
            labels = linked_groups(list(ngram_sets(pa.array(tile["text"], pa.string()), n, fold_case)), percent)
            linked = labels != np.arange(len(nodes))
            found.append(pd.DataFrame({"a": nodes[linked], "b": nodes[labels[linked]]}))
        return pd.concat(found, ignore_index=True)
    return run


def _tiles(members: DataFrame, percent: int) -> DataFrame:
    """Every tile of each member (columns cluster, node, size): ``tile`` is a number.

    Small clusters are one tile.  Others are cut by size class (sets that can link
    are in the same class or in neighbouring ones) and then into blocks, and each
    pair of blocks that can hold links is a tile.
    """
    size_class = F.floor(F.log(F.col("size").cast("double")) / F.lit(_class_width(percent))).cast("int")
    classed = members.withColumn("class", size_class if percent < 100 else F.col("size").cast("int"))
    counts = classed.groupBy("cluster", "class").agg(F.count(F.lit(1)).alias("n")).checkpoint()
    large = counts.groupBy("cluster").agg(F.sum("n").alias("all")).where(F.col("all") > TILE).select("cluster")
    blocks = counts.join(large, "cluster").select("cluster", "class", F.ceil(F.col("n") / TILE).cast("int").alias("k"))
    around = (blocks.select("cluster", F.explode(F.array(*[
        F.struct((F.col("class") - d).alias("class"), F.lit(d).alias("d"), "k") for d in (-1, 0, 1)])).alias("x"))
        .groupBy("cluster", "x.class").agg(*[
            F.coalesce(F.max(F.when(F.col("x.d") == d, F.col("x.k"))), F.lit(0)).alias(name)
            for d, name in ((-1, "k_below"), (0, "k_same"), (1, "k_above"))]))

    def to(k: str, key) -> Column:
        return F.transform(F.when(F.col(k) > 0, F.sequence(F.lit(0), F.col(k) - 1))
                           .otherwise(F.array().cast("array<int>")), key)

    own, at = F.col("class"), F.pmod(F.col("node"), F.col("k_same")).cast("int")
    pairs = F.concat(
        to("k_same", lambda i: F.xxhash64("cluster", own, F.least(i, at), own, F.greatest(i, at))),
        to("k_above", lambda i: F.xxhash64("cluster", own, at, own + 1, i)),
        to("k_below", lambda i: F.xxhash64("cluster", own - 1, i, own, at)))
    return classed.join(around, ["cluster", "class"], "left").withColumn("tile", F.explode(
        F.when(F.col("k_same").isNull(), F.array(F.xxhash64("cluster"))).otherwise(pairs)))


def _digest(text: Column) -> Column:
    return F.xxhash64(F.coalesce(text, F.lit("")))


def _grouped(docs: DataFrame, id_col: str, text_col: str, n: int, percent: int, fold_case: bool) -> DataFrame:
    """``id, digest, size, group`` of every row; the group is NULL for texts without words."""
    spark = docs.sparkSession
    parts = part_count(docs, text_col)
    buckets = max(8, parts // 4)
    # Rows without identifier are dealt by text, or one part would get them all.
    by_part = (deal(docs, id_col, text_col, parts).withColumn("digest", _digest(F.col("text")))
               .withColumn("part", F.when(F.col("id").isNull(), F.pmod("digest", F.lit(parts)).cast("int"))
                           .otherwise(F.col("part"))).groupBy("part"))
    shared = (by_part.applyInArrow(_send(n, fold_case, percent, buckets), KEYS)
              .groupBy("bucket").applyInArrow(answer_keys, ANSWERS))
    # A table rather than a checkpoint, because Parquet packs texts and hashes.
    path = new_work_path(spark, "near-duplicates")
    (by_part.cogroup(shared.groupBy("part")).applyInArrow(
        _meet(n, fold_case, percent), "id long, digest long, size long, node long, text string, token long, other long")
     .write.parquet(path))
    texts, meetings = (spark.read.parquet(path).where(f"token is {kind}") for kind in ("null", "not null"))
    # A token has at most one row per part.
    first = F.expr("min(node) over (partition by token)")
    clusters = connected_components(
        meetings.select(F.col("node").alias("a"), F.coalesce("other", first).alias("b")).where("a <> b").distinct())
    # Of rows that repeat an identifier and a set, only the first has its text.
    with_text = texts.where("text is not null")
    members = (with_text.groupBy("node").agg(F.min("id").alias("id"), F.first("size").alias("size"))
               .join(clusters.withColumnRenamed("component", "cluster"), "node"))
    tiled = _tiles(members, percent).select("id", "node", "size", "tile").checkpoint()
    groups = max(1, math.ceil((tiled.agg(F.sum("size")).first()[0] or 0) / GROUP_WORDS))
    groups = max(groups, 2 * int(spark.conf.get("spark.sql.shuffle.partitions")))
    links = (tiled.select(F.col("id").alias("of_id"), F.col("node").alias("of_node"), "tile")
             .join(with_text.select("id", "node", "text"), F.expr("id <=> of_id and node = of_node"))
             .select("node", "text", "tile").withColumn("group", F.pmod("tile", F.lit(groups)))
             .groupBy("group").applyInPandas(_compare(n, fold_case, percent), "a long, b long"))
    linked = connected_components(links)
    return (texts.join(linked, "node", "left").withColumn("group", F.coalesce("component", "node"))
            .select("id", "digest", "size", "group").checkpoint())


def near_duplicate_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", n: int = 5,
                          percent: int = 80, fold_case: bool = True) -> DataFrame:
    """``id_col, n_shingles, component_id`` for every row of ``docs``.

    Two texts link when ``100 * overlap >= percent * union`` of their sets of
    ``n``-word sequences; ``component_id`` is the smallest identifier (long) that can be
    reached by links, or NULL if no row reached has one.  No link is missed.  A text of
    fewer words is one sequence; NULL and texts without words have no sequences and link
    with nothing.  Equal texts link.  An empty table gives an empty result.
    """
    grouped = _grouped(docs, id_col, text_col, n, percent, fold_case)
    smallest = grouped.where("group is not null").groupBy("group").agg(F.min("id").alias("component_id"))
    return grouped.join(smallest, "group", "left").select(
        F.col("id").alias(id_col), F.col("size").alias("n_shingles"), F.coalesce("component_id", "id").alias("component_id"))


def drop_near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", n: int = 5,
                         percent: int = 80, fold_case: bool = True) -> DataFrame:
    """``docs`` with one row of each group, that with the smallest identifier.

    A row without identifier stays only if its whole group lacks them.  Rows that
    repeat the kept identifier and text stay too; exact copies are to be dropped before.
    """
    grouped = _grouped(docs, id_col, text_col, n, percent, fold_case).where("group is not null")
    kept = grouped.groupBy("group").agg(F.min(F.struct(F.isnull("id").alias("missing"), "id", "digest")).alias("kept"))
    dropped = (grouped.join(kept, "group").where("not (id <=> kept.id and digest = kept.digest)")
               .select(F.col("id").alias("_id"), F.col("digest").alias("_digest")).checkpoint())
    if dropped.count() <= SMALL_ROWS:
        dropped = F.broadcast(dropped)  # or all texts would be shuffled once more
    return docs.join(dropped, F.col(id_col).eqNullSafe(F.col("_id")) & (_digest(F.col(text_col)) == F.col("_digest")),
                     "left_anti")
