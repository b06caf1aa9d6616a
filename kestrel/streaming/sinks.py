"""Exactly-once micro-batch sinks for ``foreachBatch``.

Structured Streaming replays a micro-batch whose commit was not recorded
(for example when the job died after writing it).  These sinks make such a
replay harmless:

* :class:`BatchPartitionedTable` stores batch ``N`` in its own partition
  ``batch_id=N`` and writes it with dynamic partition overwrite, so a
  replay replaces exactly the rows it wrote before.
* :class:`KeyedSnapshotTable` keeps one row per key; batch ``N`` writes a
  complete new version ``version=N`` computed from the newest version below
  ``N``, so a replay recomputes the same version.
"""

from __future__ import annotations

import re

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

BATCH_COLUMN = "batch_id"


class BatchPartitionedTable:
    """An append-only table whose rows are grouped by micro-batch id."""

    def __init__(self, path: str, schema: StructType | None = None):
        self.path = path
        self.schema = schema

    def create_if_absent(self, spark: SparkSession) -> None:
        """Create the (empty) table with its declared columns."""
        if self.schema is None or _exists(spark, self.path):
            return
        empty = spark.createDataFrame([], _with_batch(self.schema))
        empty.write.mode("errorifexists").partitionBy(BATCH_COLUMN).parquet(self.path)

    def write_batch(self, df: DataFrame, batch_id: int) -> None:
        """Write one micro-batch; writing the same batch id again replaces it."""
        (df.withColumn(BATCH_COLUMN, F.lit(batch_id).cast("long"))
         .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy(BATCH_COLUMN).parquet(self.path))

    def truncate(self, spark: SparkSession) -> None:
        """Replace the table with an empty one (for a backfill)."""
        if not _exists(spark, self.path):
            return
        schema = self.schema
        if schema is None:
            try:
                schema = self.read(spark, merge_schema=True).schema
            except AnalysisException:
                return  # no data files yet: the table is already empty
        empty = spark.createDataFrame([], _with_batch(schema))
        (empty.write.mode("overwrite").option("partitionOverwriteMode", "static")
         .partitionBy(BATCH_COLUMN).parquet(self.path))

    def read(self, spark: SparkSession, merge_schema: bool = False) -> DataFrame:
        reader = spark.read
        if self.schema is not None and not merge_schema:
            reader = reader.schema(_with_batch(self.schema))
        if merge_schema:
            reader = reader.option("mergeSchema", "true")
        return reader.parquet(self.path).drop(BATCH_COLUMN)


class KeyedSnapshotTable:
    """One row per key, upserted by micro-batch.

    ``pick`` orders the candidates of a key: the greatest value wins, so a
    late row that orders below the stored one never replaces it.
    """

    def __init__(self, path: str, key: str, pick: list[str]):
        self.path = path
        self.key = key
        self.pick = pick

    def _versions(self, spark: SparkSession) -> list[int]:
        jvm_path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(self.path)
        fs = jvm_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
        if not fs.exists(jvm_path):
            return []
        out = []
        for status in fs.listStatus(jvm_path):
            m = re.fullmatch(r"version=(\d+)", status.getPath().getName())
            if m and fs.exists(spark.sparkContext._jvm.org.apache.hadoop.fs.Path(
                    status.getPath(), "_SUCCESS")):
                out.append(int(m.group(1)))
        return sorted(out)

    def current(self, spark: SparkSession, below: int | None = None) -> DataFrame | None:
        versions = [v for v in self._versions(spark) if below is None or v < below]
        if not versions:
            return None
        return spark.read.parquet(f"{self.path}/version={versions[-1]}")

    def merge_batch(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        candidates = batch
        previous = self.current(spark, below=batch_id)
        if previous is not None:
            candidates = previous.unionByName(batch)
        cols = [c for c in candidates.columns if c != self.key]
        order: list[Column] = [F.col(c) for c in self.pick] + [F.col(c) for c in cols
                                                               if c not in self.pick]
        # max over a struct compares field by field: the greatest pick key wins.
        best = candidates.groupBy(self.key).agg(F.max(F.struct(*order)).alias("_best"))
        merged = best.select(self.key, *[F.col(f"_best.{c}").alias(c) for c in cols])
        merged.write.mode("overwrite").parquet(f"{self.path}/version={batch_id}")


def _with_batch(schema: StructType) -> StructType:
    return StructType(list(schema.fields) + [StructField(BATCH_COLUMN, LongType())])


def _exists(spark: SparkSession, path: str) -> bool:
    jvm_path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    fs = jvm_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(jvm_path))
