"""How much of each day drivers had passengers aboard."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kestrel.sources.tables import read_table

HOUR_MICROS = 3_600_000_000

DRIVER_BUSY_TIME_SQL = """
WITH trips AS (
    SELECT DISTINCT ON (trip_id) driver_id, tpep_pickup_datetime AS pickup, tpep_dropoff_datetime AS dropoff
    FROM trip_records
    WHERE driver_id IS NOT NULL AND tpep_dropoff_datetime > tpep_pickup_datetime
), days AS (
    SELECT *, unnest(generate_series(date_trunc('day', pickup)::TIMESTAMP, dropoff - INTERVAL 1 MICROSECOND,
                                     INTERVAL 1 DAY)) AS day
    FROM trips
), changes AS (
    SELECT driver_id, day, greatest(pickup, day) AS moment, 1 AS step FROM days
    UNION ALL
    SELECT driver_id, day, least(dropoff, day + INTERVAL 1 DAY), -1 FROM days
), moments AS (
    SELECT driver_id, day, moment, sum(step) AS change, count_if(step = 1) AS begun FROM changes GROUP BY ALL
), aboard AS (
    SELECT *, sum(change) OVER by_time AS trips, epoch_us(lead(moment) OVER by_time) - epoch_us(moment) AS micros
    FROM moments
    WINDOW by_time AS (PARTITION BY driver_id, day ORDER BY moment)
)
SELECT driver_id, day::DATE AS trip_date, sum(begun)::BIGINT AS trip_count,
       coalesce(sum(micros) FILTER (trips >= 1), 0) / 1e6 AS busy_seconds,
       coalesce(sum(micros) FILTER (trips >= 2), 0) / 1e6 AS overlap_seconds,
       max(trips)::BIGINT AS peak_trips
FROM aboard
GROUP BY ALL
"""


def busy_time(trips: DataFrame) -> DataFrame:
    """Per driver and day, the time covered by trips and by several at once.

    ``trips`` holds ``driver_id, start, end`` in microseconds of local time; the end does not
    count.  Trips are cut at full hours, and each driver's hour is summed up by itself, so a busy
    account is spread over many tasks.  Trips without a driver or that end before they start cover nothing.
    """
    hour = lambda time: F.floor(time / F.lit(float(HOUR_MICROS)))
    first = hour(F.col("start"))
    cut = (trips.where("driver_id is not null and `end` > start")
           .withColumn("hour", F.explode(F.sequence(first, hour(F.col("end") - 1))))
           .withColumn("begun", ((F.col("hour") == first) | (F.col("hour") % 24 == 0)).cast("long")))
    begin, finish = F.col("hour") * HOUR_MICROS, (F.col("hour") + 1) * HOUR_MICROS
    changes = cut.select("driver_id", "hour", F.inline(F.array(
        F.struct(F.greatest("start", begin).alias("at"), F.lit(1).alias("step"), F.col("begun")),
        F.struct(F.least("end", finish).alias("at"), F.lit(-1).alias("step"), F.lit(0).cast("long").alias("begun")))))
    by_time = Window.partitionBy("driver_id", "hour").orderBy("at")
    aboard = (changes.groupBy("driver_id", "hour", "at").agg(F.sum("step").alias("step"), F.sum("begun").alias("begun"))
              .withColumns({"trips": F.sum("step").over(by_time), "micros": F.lead("at").over(by_time) - F.col("at")}))
    seconds = lambda least: F.coalesce(F.sum(F.when(F.col("trips") >= least, F.col("micros"))), F.lit(0)) / F.lit(1e6)
    return (aboard.groupBy("driver_id", F.floor(F.col("hour") / 24).cast("int").alias("day"))
            .agg(F.sum("begun").alias("trip_count"), seconds(1).alias("busy_seconds"), seconds(2).alias("overlap_seconds"),
                 F.max("trips").alias("peak_trips"))
            .select("driver_id", F.date_from_unix_date("day").alias("trip_date"), "trip_count", "busy_seconds",
                    "overlap_seconds", "peak_trips"))


def driver_busy_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily time with passengers aboard, and with two trips at once, which hints at a shared account."""
    micros = lambda name: F.timestamp_diff(
        "MICROSECOND", F.lit("1970-01-01 00:00:00").cast("timestamp_ntz"), F.col(name).cast("timestamp_ntz"))
    return busy_time(read_table(spark, data_dir, "trip_records").dropDuplicates(["trip_id"]).select(
        "driver_id", micros("tpep_pickup_datetime").alias("start"), micros("tpep_dropoff_datetime").alias("end")))
