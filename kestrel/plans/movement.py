"""How drivers move: sessions split at long gaps, impossible jumps, and speeds on trips.

The first two jobs compare each ping with the driver's ping before it.  A driver can send a
large share of all pings, so pings are ordered within a driver's hours, and one row
per driver and hour carries what is needed from the hours before.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kestrel.functions.times import hour_start_utc, seconds_between
from kestrel.plans.fleet import SPEED_RANGE, clean_pings, typed_pings
from kestrel.sources.tables import read_table

EARTH_RADIUS_MILES = 3958.8
GAP_SECONDS = 30 * 60
ORDER = ["ping_timestamp", "partition", "offset"]
PLACE = ["ping_timestamp", "latitude", "longitude"]


def great_circle_miles(lat1: Column, lon1: Column, lat2: Column, lon2: Column) -> Column:
    """Distance between two points given in degrees (haversine formula)."""
    half = lambda a, b: F.pow(F.sin(F.radians(b - a) / 2), 2)
    part = half(lat1, lat2) + F.cos(F.radians(lat1)) * F.cos(F.radians(lat2)) * half(lon1, lon2)
    return 2 * EARTH_RADIUS_MILES * F.asin(F.least(F.lit(1.0), F.sqrt(part)))


def ping_steps(pings: DataFrame) -> DataFrame:
    """Pings with ``previous`` (time and place of the driver's ping before),
    ``elapsed_seconds`` and ``jump_miles``, all NULL for a driver's first ping.

    Pings without a time are left out.
    """
    timed = (pings.where("ping_timestamp is not null").select("driver_id", *ORDER, "latitude", "longitude")
             .withColumn("hour", hour_start_utc(F.col("ping_timestamp"))).checkpoint())
    in_hour = Window.partitionBy("driver_id", "hour").orderBy(*ORDER)
    last = timed.groupBy("driver_id", "hour").agg(F.max(F.struct(*ORDER, "latitude", "longitude")).alias("last"))
    carried = last.select("driver_id", "hour", F.lag("last").over(
        Window.partitionBy("driver_id").orderBy("hour")).alias("carried"))
    before = F.coalesce("previous", F.struct(*[F.col(f"carried.{name}") for name in PLACE]))
    return (timed.withColumn("previous", F.lag(F.struct(*PLACE)).over(in_hour))
            .join(carried, ["driver_id", "hour"])
            .withColumn("previous", F.when(F.col("previous").isNotNull() | F.col("carried").isNotNull(), before))
            .drop("carried")
            .withColumns({
                "elapsed_seconds": seconds_between(F.col("previous.ping_timestamp"), F.col("ping_timestamp")),
                "jump_miles": great_circle_miles(F.col("previous.latitude"), F.col("previous.longitude"),
                                                 F.col("latitude"), F.col("longitude"))}))


def gap_sessions(pings: DataFrame, gap_seconds: float = GAP_SECONDS) -> DataFrame:
    """One row per session: a ping more than ``gap_seconds`` after the one before starts a new one."""
    starts = F.col("previous").isNull() | (F.col("elapsed_seconds") > F.lit(gap_seconds))
    steps = (ping_steps(pings).withColumn("starts", starts.cast("long"))
             .select("driver_id", "hour", *ORDER, "starts", "jump_miles").checkpoint())
    in_hour = Window.partitionBy("driver_id", "hour").orderBy(*ORDER).rowsBetween(Window.unboundedPreceding, 0)
    earlier = Window.partitionBy("driver_id").orderBy("hour").rowsBetween(Window.unboundedPreceding, -1)
    hours = steps.groupBy("driver_id", "hour").agg(F.sum("starts").alias("n")).select(
        "driver_id", "hour", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("sessions_before"))
    return (steps.withColumn("in_hour", F.sum("starts").over(in_hour)).join(hours, ["driver_id", "hour"])
            .groupBy("driver_id", (F.col("sessions_before") + F.col("in_hour")).alias("session"))
            .agg(F.min("ping_timestamp").alias("session_start"), F.max("ping_timestamp").alias("session_end"),
                 F.count(F.lit(1)).alias("ping_count"),
                 F.coalesce(F.sum(F.when(F.col("starts") == 0, F.col("jump_miles"))), F.lit(0.0)).alias("distance_miles"))
            .select("driver_id", "session_start", "session_end", "ping_count",
                    seconds_between(F.col("session_start"), F.col("session_end")).alias("duration_seconds"),
                    "distance_miles"))


def teleports(pings: DataFrame, top_speed: float = SPEED_RANGE[1]) -> DataFrame:
    """Pings that the driver could reach only faster than ``top_speed`` (mph), or in no time."""
    moved = ((F.col("latitude") != F.col("previous.latitude")) | (F.col("longitude") != F.col("previous.longitude")))
    speed = F.try_divide(F.col("jump_miles") * F.lit(3600.0), F.col("elapsed_seconds"))
    return (ping_steps(pings).withColumn("implied_mph", speed)
            .where((F.col("implied_mph") > F.lit(top_speed)) | ((F.col("elapsed_seconds") == 0) & moved))
            .select("partition", "offset", "driver_id", "ping_timestamp", "jump_miles", "elapsed_seconds", "implied_mph"))


def ping_gap_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Length and distance of every driver's sessions, split at gaps over 30 minutes."""
    return gap_sessions(clean_pings(typed_pings(spark, data_dir)))


def ping_teleports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid pings whose distance from the ping before is beyond any valid speed."""
    return teleports(clean_pings(typed_pings(spark, data_dir)))


METER_ZONE = "UTC"       # of the local times that meters write
TOO_FAST_MPH = 60.0
MATCH_MICROS = 3_600_000_000  # trips and pings meet by driver and hour


def pings_on_trips(trips: DataFrame, pings: DataFrame, limit_mph: float) -> DataFrame:
    """``trip_id, ping_count, top_speed_mph, fast_pings`` of every trip that has pings.

    Trips hold ``trip_id, driver_id, start, end`` and pings ``driver_id, at, speed_mph``; times are
    microseconds, and both ends of a trip count.  A ping belongs to every trip of its driver that is on the way then.

    A trip is copied for each hour that it touches, so rows meet by driver and hour, and a busy
    driver's pings are spread over all tasks.  Hours without any pings are left out, which keeps
    trips with a broken clock from covering years.
    """
    first, last = pings.agg(F.coalesce(F.min("at"), F.lit(0)), F.coalesce(F.max("at"), F.lit(-1))).first()
    hour = lambda time: F.floor(time / F.lit(float(MATCH_MICROS)))
    touched = (trips.where(F.col("start") <= F.col("end"))
               .withColumn("from", F.greatest("start", F.lit(first))).withColumn("to", F.least("end", F.lit(last)))
               .where(F.col("from") <= F.col("to"))
               .withColumn("hour", F.explode(F.sequence(hour(F.col("from")), hour(F.col("to"))))))
    return (touched.join(pings.withColumn("hour", hour(F.col("at"))), ["driver_id", "hour"])
            .where(F.col("at").between(F.col("start"), F.col("end"))).groupBy("trip_id")
            .agg(F.count(F.lit(1)).alias("ping_count"), F.max("speed_mph").alias("top_speed_mph"),
                 F.count_if(F.col("speed_mph") > limit_mph).alias("fast_pings")))


def trip_speed_review(spark: SparkSession, data_dir: str, meter_zone: str = METER_ZONE,
                      limit: float = TOO_FAST_MPH) -> DataFrame:
    """Per trip, its driver's pings on the way and how many were faster than ``limit`` mph."""
    epoch = F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")
    micros = lambda name: F.timestamp_diff(
        "MICROSECOND", epoch, F.convert_timezone(F.lit(meter_zone), F.lit("UTC"), F.col(name)))
    trips = read_table(spark, data_dir, "trip_records").dropDuplicates(["trip_id"]).select(
        "trip_id", "driver_id", micros("tpep_pickup_datetime").alias("start"), micros("tpep_dropoff_datetime").alias("end"))
    # Decoded once, for the range of times and for the join.
    pings = (clean_pings(typed_pings(spark, data_dir)).where("ping_timestamp is not null")
             .select("driver_id", F.unix_micros("ping_timestamp").alias("at"), "speed_mph").checkpoint())
    return trips.join(pings_on_trips(trips, pings, limit), "trip_id", "left").select(
        "trip_id", "driver_id", F.coalesce("ping_count", F.lit(0)).alias("ping_count"), "top_speed_mph",
        F.coalesce("fast_pings", F.lit(0)).alias("fast_pings"))
