"""Shards along a Hilbert curve, so that filters on any of several columns
skip most files.

Each chosen column is cut into cells holding about equally many rows.  A row's
cells are a point in a grid, the points are ordered along a Hilbert curve, and
the order is cut into runs of equal length.  Neighbours on the curve are
neighbours in every column, so each run covers a narrow range of each.  Copies
follow one another even if they differ in those columns.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kestrel.operators.ordering import with_global_position
from kestrel.operators.relational import join_groups

BITS = 5  # 32 cells per column
MAX_BROADCAST_GROUPS = 100_000


def curve_index(cells: np.ndarray, bits: int) -> np.ndarray:
    """Place of each grid point (one row of ``cells``) along the Hilbert curve.

    Uses the transposed form of the index: turn and mirror the sub-cubes from
    the coarsest bit down, undo the Gray code, then interleave the bits.
    """
    x = [cells[:, d].astype(np.int64) for d in range(cells.shape[1])]
    n = len(x)
    level = 1 << (bits - 1)
    while level > 1:
        low = level - 1
        for d in range(n):
            high = (x[d] & level) != 0
            swapped = np.where(high, 0, (x[0] ^ x[d]) & low)
            x[0] = np.where(high, x[0] ^ low, x[0] ^ swapped)
            x[d] = x[0] if d == 0 else x[d] ^ swapped
        level >>= 1
    for d in range(1, n):
        x[d] = x[d] ^ x[d - 1]
    flip = np.zeros_like(x[0])
    level = 1 << (bits - 1)
    while level > 1:
        flip = np.where(x[n - 1] & level, flip ^ (level - 1), flip)
        level >>= 1
    index = np.zeros_like(x[0])
    for bit in range(bits - 1, -1, -1):
        for d in range(n):
            index = index << 1 | ((x[d] ^ flip) >> bit & 1)
    return index


def _with_ranks(rows: DataFrame, name: str) -> DataFrame:
    """Replace the texts in column ``name`` by numbers in the same order."""
    sizes = rows.groupBy(name).agg(F.count(F.lit(1)).alias("_size"))
    ranks = with_global_position(sizes, [F.col(name)], "_rank", weight=F.col("_size"))
    return join_groups(rows, ranks, [name], "_size", MAX_BROADCAST_GROUPS).drop(name, "_size").withColumnRenamed("_rank", name)


def hilbert_shards(rows: DataFrame, id_col: str, dimensions: dict[str, Column], shards: int,
                   copies_by: Column | None = None) -> DataFrame:
    """Every row with the ``shard`` that it belongs to and its ``slot`` there, which replace columns of these names.

    ``dimensions`` are numeric or text expressions over ``rows``; NULL and NaN lie in
    the lowest cell.  Shards hold equally many rows, give or take one, and
    ``slot`` counts from 0 within each.  Rows with equal ``copies_by`` (not NULL; default: the
    identifier as text) follow one another, by identifier, where the first of them lies on the curve; a
    large group may go on in the next shard.  An empty table
    gives an empty result, and with fewer rows than shards some shards stay empty.
    """
    rows = rows.drop("shard", "slot")
    lowest = F.lit(float("-inf"))
    names = [f"_{i}" for i in range(len(dimensions))]
    group = F.coalesce(F.col(id_col).cast("string"), F.lit("")) if copies_by is None else copies_by
    # Places are found without the rows' other columns, which may be long.
    valued = rows.select(F.col(id_col).alias("_id"), group.alias("_group"),
                         *[c.alias(n) for n, c in zip(names, dimensions.values())]).checkpoint()
    for name in names:
        if valued.schema[name].dataType.typeName() == "string":
            valued = _with_ranks(valued.fillna("", [name]), name)
        valued = valued.withColumn(name, F.nanvl(F.coalesce(F.col(name).cast("double"), lowest), lowest))
    cuts = [i / (1 << BITS) for i in range(1, 1 << BITS)]
    found = valued.agg(F.count(F.lit(1)), *[F.percentile_approx(n, cuts, 10_000) for n in names]).first()
    total, bounds = max(found[0], 1), [np.array(sorted(set(b or []))) for b in found[1:]]

    @F.pandas_udf("long")
    def place(values: pd.DataFrame) -> pd.Series:
        cells = np.stack([np.searchsorted(b, values.iloc[:, d].to_numpy(), side="right")
                          for d, b in enumerate(bounds)], axis=1)
        return pd.Series(curve_index(cells, BITS))

    curved = valued.select("_id", "_group", place(F.struct(*names)).alias("_curve"))
    groups = curved.groupBy("_group").agg(F.min("_curve").alias("_first"), F.count(F.lit(1)).alias("_size")).checkpoint()
    together = join_groups(curved.drop("_curve"), groups, ["_group"], "_size", MAX_BROADCAST_GROUPS)
    order = with_global_position(together, [F.col("_first"), F.col("_group"), F.col("_id")], "_place")
    # Rows that repeat an identifier and a group share one list of places and take one each.
    key = F.struct(F.col("_id"), F.col("_group")).alias("_key")
    places = order.select(key, "_place").groupBy("_key").agg(F.collect_list("_place").alias("_places"))
    keyed = rows.select(F.struct("*").alias("_row"), F.struct(F.col(id_col).alias("_id"), group.alias("_group")).alias("_key"))
    nth = F.row_number().over(Window.partitionBy("_key").orderBy("_key"))
    placed = keyed.join(places, "_key").withColumn("_place", F.element_at("_places", nth))
    shard = F.expr(f"int((_place - 1) * {shards} div {total})")
    start = F.expr(f"(shard * {total}L + {shards - 1}) div {shards}")
    return placed.withColumn("shard", shard).select("_row.*", "shard", (F.col("_place") - 1 - start).alias("slot"))


def write_shards(placed: DataFrame, path: str) -> None:
    """Write the result of :func:`hilbert_shards` as one folder of Parquet files per shard, each file in curve order."""
    placed.sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(path)
