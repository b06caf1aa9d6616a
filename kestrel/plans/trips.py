"""Trip analytics: profiling, cleaning, derived metrics, hourly statistics and
zone lookups over the trip records table.

Each public job takes ``(spark, data_dir)`` and returns a DataFrame.  The
``*_SQL`` constants state the same results in plain SQL over tables named
``trip_records`` and ``taxi_zones``; the test suite runs them in DuckDB
against the Spark jobs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kestrel.config import new_work_path
from kestrel.functions.numeric import nan_to_null, round_half_even
from kestrel.functions.trips import (classify_trip, earnings_after_commission, pickup_hour,
                                     positive, tip_percentage, tip_percentage_guarded,
                                     trip_duration_min, trip_speed_mph)
from kestrel.operators import profile
from kestrel.operators.ordering import row_at_position, top_n
from kestrel.operators.quality import greater_than_rule, min_rows_rule, passes_all, suite_report
from kestrel.operators.relational import lookup_join
from kestrel.sources.tables import read_table, scan_columns, write_table

TRIPS = "trip_records"
ZONES = "taxi_zones"
MIN_TRIP_ROWS = 1000


def trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """The trip records table."""
    return read_table(spark, data_dir, TRIPS)


def zones(spark: SparkSession, data_dir: str) -> DataFrame:
    """The taxi zone lookup table."""
    return read_table(spark, data_dir, ZONES)


# ---------------------------------------------------------------- scans and filters

def trip_column_scan(spark: SparkSession, data_dir: str,
                     columns: list[str] | None = None, cap: int | None = None) -> DataFrame:
    """Chosen trip columns (fare, tip, distance by default), all rows or a cap."""
    cols = columns or ["fare_amount", "tip_amount", "trip_distance"]
    return scan_columns(trips(spark, data_dir), cols, cap)


def positive_fare_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trips with a fare strictly above zero."""
    return trips(spark, data_dir).filter(positive("fare_amount"))


def valid_trip_filter():
    return (positive("fare_amount") & positive("trip_distance")
            & positive("passenger_count", is_double=False))


def valid_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trips whose fare, distance and passenger count are all above zero."""
    return trips(spark, data_dir).filter(valid_trip_filter())


def trip_by_id(spark: SparkSession, data_dir: str, trip_id: int | None = None) -> DataFrame:
    """Rows carrying ``trip_id`` (default: the smallest id in the table)."""
    df = trips(spark, data_dir)
    if trip_id is None:
        wanted = df.select(F.min("trip_id")).scalar()
        return df.filter(F.col("trip_id") == wanted)
    return df.filter(F.col("trip_id") == F.lit(trip_id))


def trip_by_position(spark: SparkSession, data_dir: str, position: int = 0) -> DataFrame:
    """The trip at a 0-based position, ordered by pickup time then trip id."""
    order = [F.col("tpep_pickup_datetime").asc(), F.col("trip_id").asc()]
    return row_at_position(trips(spark, data_dir), order, position)


def top_fares(spark: SparkSession, data_dir: str, n: int = 5) -> DataFrame:
    """The ``n`` highest fares (missing fares last, ties by trip id)."""
    df = trips(spark, data_dir).withColumn("_fare", nan_to_null(F.col("fare_amount")))
    order = [F.col("_fare").desc_nulls_last(), F.col("trip_id").asc()]
    return top_n(df, order, n, position_col="position").select(
        F.col("position").cast("int"), "trip_id", "fare_amount", "tpep_pickup_datetime",
        "PULocationID")


# ---------------------------------------------------------------- profiling

def trip_min_rows_check(spark: SparkSession, data_dir: str,
                        min_rows: int = MIN_TRIP_ROWS) -> DataFrame:
    """Fail below ``min_rows`` trips; otherwise the row count.

    The check is part of the plan: running it raises an error naming the
    count and the minimum, so no rows come out of a short table.
    """
    n = F.count(F.lit(1))
    counted = trips(spark, data_dir).agg(n.alias("row_count"))
    message = F.format_string(f"trip table has %d rows, fewer than the required {min_rows}",
                              F.col("row_count"))
    return counted.select(
        F.when(F.col("row_count") < F.lit(min_rows), F.raise_error(message).cast("long"))
        .otherwise(F.col("row_count")).alias("row_count"))


def trip_rules():
    return [greater_than_rule("fare_amount"), greater_than_rule("trip_distance"),
            greater_than_rule("passenger_count")]


def trip_quality_report(spark: SparkSession, data_dir: str,
                        min_rows: int = MIN_TRIP_ROWS) -> DataFrame:
    """Trip validity conditions and the minimum row count as one rule suite."""
    report = suite_report(trips(spark, data_dir), trip_rules(), [min_rows_rule(min_rows)])
    return report.select("rule_order", "column_name", "unexpected_count", "element_count",
                         "success", "suite_success")


def trip_describe(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact summary of every numeric trip column."""
    return profile.describe(trips(spark, data_dir))


def trip_describe_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summary with sketch-based quartiles, for inputs too large to rank exactly."""
    return profile.describe_approx(trips(spark, data_dir))


def trip_null_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing values (NULL or NaN) per trip column, largest count first."""
    return profile.null_counts(trips(spark, data_dir))


def trip_table_info(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each trip column's position, type, non-missing count and the row count."""
    return profile.table_info(trips(spark, data_dir))


def trip_rows_with_nulls(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many trip rows hold a missing value, and all rows."""
    return profile.rows_with_nulls(trips(spark, data_dir))


def trip_first_null_column(spark: SparkSession, data_dir: str) -> DataFrame:
    """The first trip column in schema order with a missing value."""
    return profile.first_null_column(trips(spark, data_dir))


def trip_drop_null_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trip rows without any missing value."""
    return profile.drop_null_rows(trips(spark, data_dir))


def trip_impute_mean(spark: SparkSession, data_dir: str,
                     columns: list[str] | None = None) -> DataFrame:
    """Missing values of the chosen trip columns filled with each column's mean."""
    cols = columns or ["fare_amount", "congestion_surcharge", "Airport_fee"]
    return profile.impute_mean(trips(spark, data_dir), cols)


def passenger_count_modes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every most frequent passenger count, ascending."""
    return profile.column_modes(trips(spark, data_dir), "passenger_count")


def pickup_hour_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trips per hour of day of pickup."""
    return (trips(spark, data_dir).groupBy(pickup_hour().alias("pickup_hour"))
            .agg(F.count(F.lit(1)).alias("trip_count")))


def pickup_hour_value_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pickup hours by frequency, ranked (at most 24 rows to rank)."""
    hours = trips(spark, data_dir).select(pickup_hour().alias("pickup_hour"))
    counts = profile.value_counts(hours, "pickup_hour")
    order = F.row_number().over(Window.orderBy(F.col("count").desc(), F.col("pickup_hour").asc()))
    return counts.select(order.cast("int").alias("rank"), "pickup_hour", "count")


def pickup_hour_nonnull_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per pickup hour, the non-missing count of every trip column."""
    df = trips(spark, data_dir)
    return profile.group_nonnull_counts(
        df, pickup_hour(), "pickup_hour",
        always_count=("tpep_pickup_datetime", "tpep_dropoff_datetime"))


# ---------------------------------------------------------------- derived metrics

def derive_trip_metrics(df: DataFrame) -> DataFrame:
    minutes = trip_duration_min()
    return df.select(
        "trip_id", pickup_hour().alias("pickup_hour"),
        minutes.alias("trip_duration_min"),
        tip_percentage().alias("tip_percentage"),
        tip_percentage_guarded().alias("tip_percentage_guarded"),
        trip_speed_mph(minutes=minutes).alias("speed_mph"),
        classify_trip().alias("trip_class"))


def trip_derived_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per trip: hour, duration, tip percentages, speed and distance class."""
    return derive_trip_metrics(trips(spark, data_dir))


def trip_class_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trips and average fare per distance class."""
    df = trips(spark, data_dir).select(classify_trip().alias("trip_class"),
                                       nan_to_null(F.col("fare_amount")).alias("fare"))
    return (df.filter(F.col("trip_class").isNotNull()).groupBy("trip_class")
            .agg(F.count(F.lit(1)).alias("trip_count"), F.avg("fare").alias("avg_fare")))


def hourly_stats(df: DataFrame) -> DataFrame:
    fare = nan_to_null(F.col("fare_amount"))
    total = nan_to_null(F.col("total_amount"))
    return (df.select(pickup_hour().alias("hour"), fare.alias("_fare"), total.alias("_total"),
                      tip_percentage().alias("_tip_pct"))
            .groupBy("hour").agg(
                F.count("_fare").alias("trip_count"),
                round_half_even(F.avg("_fare")).alias("avg_fare"),
                round_half_even(F.coalesce(F.sum("_total"), F.lit(0.0))).alias("total_revenue"),
                round_half_even(F.avg("_tip_pct")).alias("avg_tip_pct")))


def trip_hourly_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """The whole trip analytics job: hourly statistics, written as a table."""
    path = new_work_path(spark, "trip_hourly_stats")
    write_table(hourly_stats(trips(spark, data_dir)).coalesce(1), path, mode="overwrite")
    return spark.read.parquet(path)


def driver_earnings(spark: SparkSession, data_dir: str,
                    commission_rate: float = 0.25) -> DataFrame:
    """Earnings after commission and ride counts per driver, plus a total row."""
    df = trips(spark, data_dir).select(
        "driver_id", earnings_after_commission(rate=commission_rate).alias("_earn"))
    rolled = df.rollup("driver_id").agg(
        F.coalesce(F.sum("_earn"), F.lit(0.0)).alias("earnings"),
        F.count(F.lit(1)).alias("rides"),
        F.grouping_id().alias("_gid"))
    # The rollup's grand total also has a NULL driver_id; the group of rides
    # that really lack a driver only counts inside that total.
    return (rolled.filter((F.col("_gid") == 1) | F.col("driver_id").isNotNull())
            .select(F.col("driver_id").cast("int"), "earnings", F.col("rides").cast("long")))


# ---------------------------------------------------------------- zone lookups

ZONE_COLUMNS = ["trip_id", "PULocationID", "location_id", "borough", "zone", "fare_amount",
                "total_amount"]


def with_zones(trip_rows: DataFrame, zone_rows: DataFrame) -> DataFrame:
    dim = zone_rows.select("location_id", "borough", "zone")
    return lookup_join(trip_rows, dim, "PULocationID", "location_id", "left")


def trips_with_zones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every trip with its pickup borough and zone (NULL when unmatched)."""
    return with_zones(trips(spark, data_dir), zones(spark, data_dir)).select(*ZONE_COLUMNS)


def trips_in_locations(spark: SparkSession, data_dir: str,
                       location_ids: list[int] | None = None) -> DataFrame:
    """Trips picked up in the listed zones, with zone names."""
    ids = location_ids if location_ids is not None else [1, 2]
    picked = trips(spark, data_dir).filter(F.col("PULocationID").isin(ids))
    return with_zones(picked, zones(spark, data_dir)).select(*ZONE_COLUMNS)


def borough_hourly_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trips, revenue and average fare per pickup borough and hour."""
    joined = with_zones(trips(spark, data_dir), zones(spark, data_dir))
    return (joined.select("borough", pickup_hour().alias("hour"),
                          nan_to_null(F.col("total_amount")).alias("_total"),
                          nan_to_null(F.col("fare_amount")).alias("_fare"))
            .groupBy("borough", "hour").agg(
                F.count(F.lit(1)).alias("trip_count"),
                round_half_even(F.coalesce(F.sum("_total"), F.lit(0.0))).alias("total_revenue"),
                round_half_even(F.avg("_fare")).alias("avg_fare")))


def trip_zone_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per pickup zone: trips, violations of each trip rule, trips failing the
    validity filter and their share, with zone names, to find zones whose
    meters report bad data.

    Aggregates per zone first (map-side combine absorbs a zone holding many
    pickups), then attaches names to the per-zone rows.
    """
    rules = trip_rules()
    per_zone = trips(spark, data_dir).groupBy("PULocationID").agg(
        F.count(F.lit(1)).alias("trips"),
        F.count_if(rules[0].violation()).alias("fare_violations"),
        F.count_if(rules[1].violation()).alias("distance_violations"),
        F.count_if(rules[2].violation()).alias("passenger_violations"),
        F.count_if(~passes_all(rules)).alias("invalid_trips"))
    named = with_zones(per_zone, zones(spark, data_dir))
    return named.select(
        "PULocationID", "borough", "zone", "trips", "fare_violations", "distance_violations",
        "passenger_violations", "invalid_trips",
        (F.col("invalid_trips") / F.col("trips")).alias("invalid_share"))


# ---------------------------------------------------------------- plain SQL statements
# Plain SQL statements of the trip jobs (DuckDB dialect), used by the tests
# as independent oracles.  NaN is read as NULL through ``NN(x)``-style CASE
# expressions; rounding is half to even on the scaled value.

TRIP_COLUMNS = [
    ("trip_id", "bigint"), ("driver_id", "int"), ("VendorID", "int"),
    ("tpep_pickup_datetime", "timestamp_ntz"), ("tpep_dropoff_datetime", "timestamp_ntz"),
    ("passenger_count", "bigint"), ("trip_distance", "double"), ("RatecodeID", "bigint"),
    ("store_and_fwd_flag", "string"), ("PULocationID", "int"), ("DOLocationID", "int"),
    ("payment_type", "bigint"), ("fare_amount", "double"), ("extra", "double"),
    ("mta_tax", "double"), ("tip_amount", "double"), ("tolls_amount", "double"),
    ("improvement_surcharge", "double"), ("total_amount", "double"),
    ("congestion_surcharge", "double"), ("Airport_fee", "double"),
]
_NUMERIC = [c for c, t in TRIP_COLUMNS if t in ("int", "bigint", "double")]


def _nn(col: str) -> str:
    """SQL for a column with NaN read as NULL (doubles only)."""
    kind = dict(TRIP_COLUMNS).get(col)
    return f"(CASE WHEN isnan({col}) THEN NULL ELSE {col} END)" if kind == "double" else col


def _missing(col: str) -> str:
    kind = dict(TRIP_COLUMNS).get(col)
    return f"({col} IS NULL OR isnan({col}))" if kind == "double" else f"({col} IS NULL)"


def _r2(expr: str) -> str:
    return f"(round_even(({expr}) * 100, 0) / 100)"


PICKUP_HOUR_COUNTS_SQL = """
SELECT CAST(hour(tpep_pickup_datetime) AS INTEGER) AS pickup_hour, COUNT(*) AS trip_count
FROM trip_records GROUP BY 1
"""

PICKUP_HOUR_VALUE_COUNTS_SQL = """
SELECT CAST(ROW_NUMBER() OVER (ORDER BY COUNT(*) DESC, hour(tpep_pickup_datetime)) AS INTEGER) AS rank,
       CAST(hour(tpep_pickup_datetime) AS INTEGER) AS pickup_hour, COUNT(*) AS count
FROM trip_records GROUP BY hour(tpep_pickup_datetime)
"""

PASSENGER_COUNT_MODES_SQL = """
WITH c AS (SELECT passenger_count, COUNT(*) AS frequency FROM trip_records
           WHERE passenger_count IS NOT NULL GROUP BY 1)
SELECT passenger_count, frequency FROM c WHERE frequency = (SELECT MAX(frequency) FROM c)
"""

POSITIVE_FARE_TRIPS_SQL = """
SELECT * FROM trip_records WHERE fare_amount > 0 AND NOT isnan(fare_amount)
"""

VALID_TRIPS_SQL = """
SELECT * FROM trip_records
WHERE fare_amount > 0 AND NOT isnan(fare_amount)
  AND trip_distance > 0 AND NOT isnan(trip_distance)
  AND passenger_count > 0
"""

TRIP_BY_ID_SQL = """
SELECT * FROM trip_records WHERE trip_id = (SELECT MIN(trip_id) FROM trip_records)
"""

TRIP_BY_POSITION_SQL = """
SELECT * FROM trip_records ORDER BY tpep_pickup_datetime, trip_id LIMIT 1 OFFSET 0
"""

TOP_FARES_SQL = f"""
SELECT * FROM (
  SELECT CAST(ROW_NUMBER() OVER (ORDER BY {_nn('fare_amount')} DESC NULLS LAST, trip_id) AS INTEGER)
           AS position,
         trip_id, fare_amount, tpep_pickup_datetime, PULocationID
  FROM trip_records) WHERE position <= 5
"""

TRIP_COLUMN_SCAN_SQL = """
SELECT fare_amount, tip_amount, trip_distance FROM trip_records
"""

TRIP_MIN_ROWS_CHECK_SQL = """
SELECT COUNT(*) AS row_count FROM trip_records
"""

TRIP_ROWS_WITH_NULLS_SQL = f"""
SELECT COUNT(*) FILTER (WHERE {' OR '.join(_missing(c) for c, _ in TRIP_COLUMNS)}) AS rows_with_nulls,
       COUNT(*) AS total_rows
FROM trip_records
"""

TRIP_NULL_COUNTS_SQL = "SELECT CAST(ROW_NUMBER() OVER (ORDER BY null_count DESC, column_name) AS INTEGER) " \
    "AS rank, column_name, null_count FROM (" + " UNION ALL ".join(
        f"SELECT '{c}' AS column_name, COUNT(*) FILTER (WHERE {_missing(c)}) AS null_count "
        f"FROM trip_records" for c, _ in TRIP_COLUMNS) + ")"

TRIP_FIRST_NULL_COLUMN_SQL = "SELECT CASE " + " ".join(
    f"WHEN bool_or({_missing(c)}) THEN '{c}'" for c, _ in TRIP_COLUMNS
) + " ELSE NULL END AS first_null_column FROM trip_records"

TRIP_TABLE_INFO_SQL = " UNION ALL ".join(
    f"SELECT CAST({i} AS INTEGER) AS position, '{c}' AS column_name, '{t}' AS data_type, "
    f"COUNT(*) FILTER (WHERE NOT {_missing(c)}) AS non_null_count, COUNT(*) AS row_count "
    f"FROM trip_records" for i, (c, t) in enumerate(TRIP_COLUMNS))

TRIP_DROP_NULL_ROWS_SQL = "SELECT * FROM trip_records WHERE NOT (" + " OR ".join(
    _missing(c) for c, _ in TRIP_COLUMNS) + ")"

TRIP_IMPUTE_MEAN_SQL = "SELECT " + ", ".join(
    (f"COALESCE({_nn(c)}, (SELECT AVG({_nn(c)}) FROM trip_records)) AS {c}"
     if c in ("fare_amount", "congestion_surcharge", "Airport_fee") else c)
    for c, _ in TRIP_COLUMNS) + " FROM trip_records"

PICKUP_HOUR_NONNULL_COUNTS_SQL = (
    "SELECT CAST(hour(tpep_pickup_datetime) AS INTEGER) AS pickup_hour, " + ", ".join(
        f"COUNT(*) FILTER (WHERE NOT {_missing(c)}) AS {c}" for c, _ in TRIP_COLUMNS)
    + " FROM trip_records GROUP BY 1")

TRIP_DESCRIBE_SQL = " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, COUNT({_nn(c)}) AS count, AVG({_nn(c)}) AS mean, "
    f"STDDEV_SAMP({_nn(c)}) AS std, CAST(MIN({_nn(c)}) AS DOUBLE) AS min, "
    f"quantile_cont({_nn(c)}, 0.25) AS p25, quantile_cont({_nn(c)}, 0.5) AS p50, "
    f"quantile_cont({_nn(c)}, 0.75) AS p75, CAST(MAX({_nn(c)}) AS DOUBLE) AS max "
    f"FROM trip_records" for c in _NUMERIC)

TRIP_QUALITY_REPORT_SQL = """
WITH n AS (SELECT COUNT(*) AS rows,
  COUNT(*) FILTER (WHERE NOT (CASE WHEN isnan(fare_amount) THEN NULL ELSE fare_amount END > 0)) AS v1,
  COUNT(*) FILTER (WHERE NOT (CASE WHEN isnan(trip_distance) THEN NULL ELSE trip_distance END > 0)) AS v2,
  COUNT(*) FILTER (WHERE NOT (passenger_count > 0)) AS v3 FROM trip_records)
SELECT rule_order, column_name, unexpected_count, rows AS element_count,
       unexpected_count = 0 AS success,
       (v1 = 0 AND v2 = 0 AND v3 = 0 AND rows >= 1000) AS suite_success
FROM n, (VALUES (1, 'fare_amount'), (2, 'trip_distance'), (3, 'passenger_count'), (4, NULL))
     AS r(rule_order, column_name),
LATERAL (SELECT CASE rule_order WHEN 1 THEN v1 WHEN 2 THEN v2 WHEN 3 THEN v3
                ELSE GREATEST(1000 - rows, 0) END AS unexpected_count)
"""

_MINUTES = "((epoch_us(tpep_dropoff_datetime) - epoch_us(tpep_pickup_datetime)) / 60000000.0)"
_TIP_PCT = _r2(f"{_nn('tip_amount')} / NULLIF({_nn('fare_amount')}, 0) * 100")

TRIP_DERIVED_METRICS_SQL = f"""
SELECT trip_id, CAST(hour(tpep_pickup_datetime) AS INTEGER) AS pickup_hour,
  {_MINUTES} AS trip_duration_min,
  {_TIP_PCT} AS tip_percentage,
  CASE WHEN {_nn('fare_amount')} IS NULL THEN NULL
       WHEN {_nn('fare_amount')} <= 0 THEN 0.0
       WHEN {_nn('tip_amount')} IS NULL THEN NULL
       ELSE {_r2(f"{_nn('tip_amount')} / {_nn('fare_amount')} * 100")} END AS tip_percentage_guarded,
  {_nn('trip_distance')} / NULLIF({_MINUTES} / 60.0, 0) AS speed_mph,
  CASE WHEN {_nn('trip_distance')} < 1 THEN 'very short'
       WHEN {_nn('trip_distance')} < 5 THEN 'medium'
       WHEN {_nn('trip_distance')} < 20 THEN 'long'
       WHEN {_nn('trip_distance')} IS NOT NULL THEN 'very_long' END AS trip_class
FROM trip_records
"""

TRIP_CLASS_COUNTS_SQL = f"""
SELECT trip_class, COUNT(*) AS trip_count, AVG(fare) AS avg_fare FROM (
  SELECT CASE WHEN {_nn('trip_distance')} < 1 THEN 'very short'
              WHEN {_nn('trip_distance')} < 5 THEN 'medium'
              WHEN {_nn('trip_distance')} < 20 THEN 'long'
              WHEN {_nn('trip_distance')} IS NOT NULL THEN 'very_long' END AS trip_class,
         {_nn('fare_amount')} AS fare FROM trip_records)
WHERE trip_class IS NOT NULL GROUP BY trip_class
"""

TRIP_HOURLY_STATS_SQL = f"""
SELECT CAST(hour(tpep_pickup_datetime) AS INTEGER) AS hour,
  COUNT({_nn('fare_amount')}) AS trip_count,
  {_r2(f"AVG({_nn('fare_amount')})")} AS avg_fare,
  {_r2(f"COALESCE(SUM({_nn('total_amount')}), 0.0)")} AS total_revenue,
  {_r2(f"AVG({_TIP_PCT})")} AS avg_tip_pct
FROM trip_records GROUP BY 1
"""

DRIVER_EARNINGS_SQL = f"""
SELECT CAST(driver_id AS INTEGER) AS driver_id,
  COALESCE(SUM({_nn('fare_amount')} - {_nn('fare_amount')} * 0.25), 0.0) AS earnings,
  COUNT(*) AS rides
FROM trip_records WHERE driver_id IS NOT NULL GROUP BY driver_id
UNION ALL
SELECT NULL, COALESCE(SUM({_nn('fare_amount')} - {_nn('fare_amount')} * 0.25), 0.0), COUNT(*)
FROM trip_records
"""

TRIPS_WITH_ZONES_SQL = """
SELECT t.trip_id, t.PULocationID, z.location_id, z.borough, z.zone, t.fare_amount, t.total_amount
FROM trip_records t LEFT JOIN taxi_zones z ON t.PULocationID = z.location_id
"""

TRIPS_IN_LOCATIONS_SQL = """
SELECT t.trip_id, t.PULocationID, z.location_id, z.borough, z.zone, t.fare_amount, t.total_amount
FROM trip_records t LEFT JOIN taxi_zones z ON t.PULocationID = z.location_id
WHERE t.PULocationID IN (1, 2)
"""

BOROUGH_HOURLY_REVENUE_SQL = f"""
SELECT z.borough, CAST(hour(t.tpep_pickup_datetime) AS INTEGER) AS hour, COUNT(*) AS trip_count,
  {_r2("COALESCE(SUM(CASE WHEN isnan(t.total_amount) THEN NULL ELSE t.total_amount END), 0.0)")}
    AS total_revenue,
  {_r2("AVG(CASE WHEN isnan(t.fare_amount) THEN NULL ELSE t.fare_amount END)")} AS avg_fare
FROM trip_records t LEFT JOIN taxi_zones z ON t.PULocationID = z.location_id
GROUP BY 1, 2
"""

TRIP_ZONE_QUALITY_SQL = f"""
SELECT q.PULocationID, z.borough, z.zone, q.trips, q.fare_violations, q.distance_violations,
       q.passenger_violations, q.invalid_trips, q.invalid_trips / q.trips AS invalid_share
FROM (
  SELECT PULocationID, COUNT(*) AS trips,
    COUNT(*) FILTER (WHERE NOT ({_nn('fare_amount')} > 0)) AS fare_violations,
    COUNT(*) FILTER (WHERE NOT ({_nn('trip_distance')} > 0)) AS distance_violations,
    COUNT(*) FILTER (WHERE NOT (passenger_count > 0)) AS passenger_violations,
    COUNT(*) FILTER (WHERE NOT COALESCE({_nn('fare_amount')} > 0 AND {_nn('trip_distance')} > 0
                                        AND passenger_count > 0, FALSE)) AS invalid_trips
  FROM trip_records GROUP BY PULocationID) q
LEFT JOIN taxi_zones z ON q.PULocationID = z.location_id
"""
