"""Table readers and writers over Parquet folders."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType


def table_path(data_dir: str, name: str) -> str:
    """Location of table ``name`` in a data folder (``<dir>/<name>.parquet``)."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one table of a data folder; column pruning and filters reach the scan."""
    return spark.read.parquet(table_path(data_dir, name))


def scan_columns(df: DataFrame, columns: list[str] | None = None,
                 cap: int | None = None) -> DataFrame:
    """Project ``columns`` (all when None) and keep at most ``cap`` rows.

    ``cap`` of None or 0 means every row.  A cap is pushed into the scan as a
    limit, so the tasks stop reading early.
    """
    out = df.select(*columns) if columns else df
    if cap:
        if cap < 0:
            raise ValueError("cap must be >= 0")
        out = out.limit(cap)
    return out


def write_table(df: DataFrame, path: str, mode: str = "overwrite",
                partition_by: list[str] | None = None) -> None:
    """Write ``df`` as Parquet, replacing (default) or appending to ``path``."""
    writer = df.write.mode(mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def create_typed_table(spark: SparkSession, path: str, schema: StructType) -> None:
    """Create an empty table with declared columns unless ``path`` already holds one."""
    jvm_path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    fs = jvm_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if fs.exists(jvm_path):
        return
    spark.createDataFrame([], schema).write.mode("errorifexists").parquet(path)


def path_exists(spark: SparkSession, path: str) -> bool:
    jvm_path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    fs = jvm_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(jvm_path))


def materialize(df: DataFrame, view_name: str | None = None, path: str | None = None) -> DataFrame:
    """Publish a query as a view, or as a table fully replaced at ``path``.

    Returns the published DataFrame (the table read back when written, so
    later steps start from the stored rows instead of re-running the plan).
    """
    if path is not None:
        df.write.mode("overwrite").parquet(path)
        df = df.sparkSession.read.parquet(path)
    if view_name is not None:
        df.createOrReplaceTempView(view_name)
    return df
