"""Ordered operators that scale: global positions, top-k and row-at-position.

A window with ``orderBy`` but no ``partitionBy`` moves every row into one
task.  :func:`with_global_position` instead range-partitions the rows, numbers
them inside each partition, and adds the row counts of all earlier partitions
(a table with one row per partition).  The sorted, numbered rows are
checkpointed first so both branches see the same partitions even when a
stage is recomputed after an executor loss.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def with_global_position(df: DataFrame, order: list[Column], name: str = "position",
                         weight: Column | None = None) -> DataFrame:
    """Add ``name``: the 1-based position of each row in ``order``.

    With ``weight``, the value is the running sum of the weight through this
    row instead (a cumulative count when each row stands for several values).
    ``order`` should be a total order; rows that tie get distinct positions
    in an arbitrary order.
    """
    w = weight if weight is not None else F.lit(1).cast("long")
    numbered = (df.orderBy(*order)
                .select("*", F.spark_partition_id().alias("_pid"),
                        F.monotonically_increasing_id().alias("_mid"),
                        w.cast("long").alias("_w"))
                .checkpoint(eager=True))
    if weight is None:
        # The low 33 bits of monotonically_increasing_id count rows within a
        # partition in iteration (here: sorted) order, so plain positions
        # need no second shuffle.
        local = numbered.withColumn(
            "_local", F.col("_mid") - F.shiftleft(F.col("_pid").cast("long"), 33) + 1)
    else:
        running = Window.partitionBy("_pid").orderBy("_mid").rowsBetween(
            Window.unboundedPreceding, Window.currentRow)
        local = numbered.withColumn("_local", F.sum("_w").over(running))
    # One row per partition: small and bounded by the partition count, so the
    # single-task window and the broadcast below stay cheap at any data size.
    totals = numbered.groupBy("_pid").agg(F.sum("_w").alias("_pt"))
    before = Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select("_pid", F.coalesce(F.sum("_pt").over(before), F.lit(0)).alias("_off"))
    return (local.join(F.broadcast(offsets), "_pid")
            .withColumn(name, F.col("_off") + F.col("_local"))
            .drop("_pid", "_mid", "_w", "_local", "_off"))


def top_n(df: DataFrame, order: list[Column], n: int,
          position_col: str | None = None) -> DataFrame:
    """The first ``n`` rows in ``order`` (a top-k: each task keeps its best
    ``n``; the driver of the plan merges at most n rows per task).

    With ``position_col``, adds the 1-based place; numbering happens on the
    at most ``n`` rows that survive the limit.
    """
    top = df.orderBy(*order).limit(n)
    if position_col is None:
        return top
    return top.withColumn(position_col, F.row_number().over(Window.orderBy(*order)))


# Up to this position a top-k (each task keeps its first position + 1 rows)
# is cheapest; deeper positions number the rows globally instead, so no task
# has to hold that many rows.
TOP_K_POSITION_LIMIT = 100_000


def row_at_position(df: DataFrame, order: list[Column], position: int) -> DataFrame:
    """The row at 0-based ``position`` of ``order``, or no row past the end."""
    if position < 0:
        raise ValueError("position must be >= 0")
    if position < TOP_K_POSITION_LIMIT:
        return df.orderBy(*order).offset(position).limit(1)
    numbered = with_global_position(df, order, name="_position")
    return numbered.filter(F.col("_position") == position + 1).drop("_position")
