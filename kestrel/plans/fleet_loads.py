"""The telemetry job as it is scheduled: one load a day into lasting tables.

All loads share one folder.  ``raw`` and ``quarantine`` hold a partition for each
day of broker time, which a load replaces, so loading a day again changes nothing and a
load that died half-way is simply repeated.  ``clean`` is rebuilt from the whole raw
table by each load, and ``loads`` keeps one row of totals per day.
"""

from __future__ import annotations

import datetime as dt

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kestrel.config import new_work_path
from kestrel.plans.fleet import GPS_TOPIC, clean_pings, decode_messages, quarantine_rows, raw_records, typed_view
from kestrel.sources.tables import read_table, write_table

DAY = "load_date"
ONE_DAY = dt.timedelta(days=1)


def utc_day(time: str) -> Column:
    """The UTC date of a timestamp, whatever the session's time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(time) / F.lit(86_400e6)).cast("int"))


def load_day(spark: SparkSession, messages: DataFrame, day: dt.date, tables: str) -> None:
    """Load the messages whose broker time is on ``day`` (UTC) into the tables at ``tables``.

    The range filter reaches the scan, so a load reads its own day.  Copies of a message have
    the same broker time and land once.
    """
    start = dt.datetime(day.year, day.month, day.day, tzinfo=dt.timezone.utc)
    of_day = messages.where((F.col("timestamp") >= F.lit(start)) & (F.col("timestamp") < F.lit(start + ONE_DAY)))
    decoded = decode_messages(of_day).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        load_decoded(spark, decoded, day, tables)
    finally:
        decoded.unpersist()


def load_decoded(spark: SparkSession, decoded: DataFrame, day: dt.date, tables: str) -> None:
    """:func:`load_day` for the stored result of ``decode_messages`` on the messages of ``day``."""
    write_table(raw_records(decoded), f"{tables}/raw/{DAY}={day}")
    write_table(quarantine_rows(decoded), f"{tables}/quarantine/{DAY}={day}")
    raw = spark.read.parquet(f"{tables}/raw")
    write_table(clean_pings(typed_view(raw)), f"{tables}/clean")
    # Row counts come from the files' footers.
    counts = {"landed": spark.read.parquet(f"{tables}/raw/{DAY}={day}").count(), "raw_total": raw.count(),
              "clean_total": spark.read.parquet(f"{tables}/clean").count()}
    totals = spark.range(0, 1, 1, 1).select(*(F.lit(n).cast("bigint").alias(name) for name, n in counts.items()))
    write_table(totals, f"{tables}/loads/{DAY}={day}")


def load_report(spark: SparkSession, tables: str) -> DataFrame:
    """Per loaded day: rows landed, the tables' totals after the load, anomalies and the error rate in percent."""
    anomalies = F.col("raw_total") - F.col("clean_total")
    rate = F.when(F.col("raw_total") == 0, 0.0).otherwise(anomalies / F.col("raw_total") * 100)
    return spark.read.schema(f"landed bigint, raw_total bigint, clean_total bigint, {DAY} date").parquet(f"{tables}/loads").select(
        DAY, "landed", "raw_total", "clean_total", anomalies.alias("anomalies"), rate.alias("error_rate_pct"))


def fleet_daily_loads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the ping topic day by day, oldest first, and report every load.

    The backlog is decoded in one pass into a table with a partition for each day, as planning the
    decode takes longer than loading a day.
    """
    decoded = decode_messages(read_table(spark, data_dir, GPS_TOPIC))
    backlog = new_work_path(spark, "decoded_pings")
    write_table(decoded.withColumn(DAY, utc_day("kafka_timestamp")), backlog, partition_by=[DAY])
    tables = new_work_path(spark, "fleet_tables")
    # One row for each day that the topic spans.
    days = spark.read.schema(f"{DAY} date").parquet(backlog).distinct().sort(DAY).collect()
    for (day,) in days:
        load_decoded(spark, spark.read.schema(decoded.schema).parquet(f"{backlog}/{DAY}={day}"), day, tables)
    return load_report(spark, tables)
