"""Vector columns as matrices, and joins of all pairs of blocks."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.group_ops import PandasCogroupedOps

from kestrel.operators.relational import join_groups


def is_finite(vector: Column) -> Column:
    """True for vectors without a NULL, NaN or infinite component; false for NULL."""
    return vector.isNotNull() & F.coalesce(F.forall(
        vector, lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < F.lit(float("inf")))), F.lit(False))


def dense_rows(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Vectors as rows in double precision; shorter ones lack the later components, which are 0."""
    if isinstance(vectors, pa.ChunkedArray):
        vectors = vectors.combine_chunks()
    sizes = pc.list_value_length(vectors).to_numpy(zero_copy_only=False)
    rows = np.zeros((len(sizes), sizes.max(initial=0)))
    rows[np.arange(rows.shape[1]) < sizes[:, None]] = vectors.flatten()
    return rows


def unit_rows(rows: np.ndarray) -> np.ndarray:
    """Rows of length 1; zero rows stay."""
    if rows.size:
        # Scaled twice, so that squares neither overflow nor vanish.
        for size in (lambda r: np.abs(r).max(axis=1, keepdims=True), lambda r: np.sqrt((r * r).sum(axis=1, keepdims=True))):
            length = size(rows)
            rows = rows / np.where(length > 0, length, 1)
    return rows


def products(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Inner products of all rows of two matrices, which may differ in width."""
    width = min(a.shape[1], b.shape[1])
    return a[:, :width] @ b[:, :width].T


def block_pairs(left: DataFrame, right: DataFrame, keys: list[str], deal_by: str, left_rows: int,
                right_rows: int) -> PandasCogroupedOps:
    """Rows that agree in ``keys``, cogrouped in pairs of blocks of about the given numbers of rows.

    Every row of one side meets every row of the other in exactly one group, and no group is
    large, however many rows agree.  Keys that one side lacks are left out.
    """
    right = right.select(*(F.col(c).alias(c) for c in right.columns))  # may come from the same table as left
    sizes = (left.groupBy(keys).agg(F.count(F.lit(1)).alias("_left"))
             .join(right.groupBy(keys).agg(F.count(F.lit(1)).alias("_right")), keys).checkpoint())

    def dealt(rows: DataFrame, size: str, other: str, own_block: str, other_block: str) -> DataFrame:
        blocks = {"_left": F.ceil(F.col("_left") / left_rows).cast("int"),
                  "_right": F.ceil(F.col("_right") / right_rows).cast("int")}
        return (join_groups(rows, sizes, keys, size)
                .withColumn(own_block, F.pmod(F.xxhash64(deal_by), blocks[size]).cast("int"))
                .withColumn(other_block, F.explode(F.sequence(F.lit(0), blocks[other] - 1)))
                .select(*keys, "_i", "_j", *(c for c in rows.columns if c not in keys)))

    return (dealt(left, "_left", "_right", "_i", "_j").groupBy(*keys, "_i", "_j")
            .cogroup(dealt(right, "_right", "_left", "_j", "_i").groupBy(*keys, "_i", "_j")))
