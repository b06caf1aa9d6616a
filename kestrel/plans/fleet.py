"""Fleet telemetry: GPS ping topic -> raw landing -> typed view -> rule report
-> clean table -> dashboard KPIs and alerts; plus the publishing side
(schema contract, Avro encoding, keyed topic publish) for device readings.

Every job function takes ``(spark, data_dir)`` and returns a DataFrame.  Functions that write tables put them under the session's shared
work folder (``spark.checkpoint.dir``).

Dashboard queries read the typed pings straight from the decoded messages
(:func:`typed_pings`); that is value-for-value the typed view over the raw
variant table (the variant round trip of ints, doubles and text is lossless)
without writing and re-parsing the variants.  The full refresh job
(:func:`fleet_telemetry_refresh`) goes through the stored raw table.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kestrel.config import new_work_path
from kestrel.functions.avro import decode_framed_pings, encode_framed_record
from kestrel.functions.numeric import round_half_even
from kestrel.functions.times import (hour_start_utc, parse_iso_datetime, seconds_between,
                                     to_millis_precision)
from kestrel.operators.ordering import top_n, with_global_position
from kestrel.operators.quality import (RowRule, between_rule, clean_rows, not_null_rule,
                                       passes_all, rejected_rows, suite_report)
from kestrel.sources.tables import path_exists, read_table, write_table
from kestrel.sources.topics import assign_partition, distinct_messages, key_text

GPS_TOPIC = "gps_messages"
READINGS = "ping_readings"

# Ping validity bounds (inclusive): speed in mph, latitude and longitude in
# degrees around the service area.
SPEED_RANGE = (0.0, 120.0)
LATITUDE_RANGE = (40.0, 42.0)
LONGITUDE_RANGE = (-75.0, -72.0)

DECODED_COLUMNS = ["partition", "offset", "msg_key", "schema_id", "driver_id", "latitude",
                   "longitude", "speed_mph", "ping_time_text", "heading", "kafka_timestamp"]
TYPED_COLUMNS = ["partition", "offset", "driver_id", "latitude", "longitude", "speed_mph",
                 "ping_timestamp", "kafka_ingest_time"]
MAP_COLUMNS = ["lat", "lon", "SPEED_MPH", "DRIVER_ID", "ping_timestamp", "partition", "offset"]


def ping_rules(speed=SPEED_RANGE, latitude=LATITUDE_RANGE,
               longitude=LONGITUDE_RANGE) -> list[RowRule]:
    """The four ping rules, in report order."""
    return [
        between_rule("speed_mph", *speed, label="SPEED_MPH"),
        between_rule("latitude", *latitude, label="LATITUDE"),
        between_rule("longitude", *longitude, label="LONGITUDE"),
        not_null_rule("driver_id", label="DRIVER_ID"),
    ]


# ---------------------------------------------------------------- decoding

def decode_messages(messages: DataFrame) -> DataFrame:
    """Distinct messages with decoded payload columns and ``decode_error``."""
    base = distinct_messages(messages).select(
        "topic", "partition", "offset", key_text("key").alias("msg_key"), "value",
        F.col("timestamp").alias("kafka_timestamp"))
    return decode_framed_pings(base)


def decoded_rows(decoded: DataFrame) -> DataFrame:
    return decoded.filter(F.col("decode_error").isNull()).select(*DECODED_COLUMNS)


def quarantine_rows(decoded: DataFrame) -> DataFrame:
    """Messages that cannot be decoded, with the reason and the raw bytes."""
    return decoded.filter(F.col("decode_error").isNotNull()).select(
        "partition", "offset", "msg_key", F.col("decode_error").alias("reason"),
        "kafka_timestamp", "value")


def raw_records(decoded: DataFrame) -> DataFrame:
    """Warehouse-style raw rows: content and broker metadata as variants."""
    common = [F.col("driver_id").alias("driver_id"), F.col("latitude").alias("latitude"),
              F.col("longitude").alias("longitude"), F.col("speed_mph").alias("speed_mph"),
              F.col("ping_time_text").alias("timestamp")]
    content = (F.when(F.col("schema_id") == 2,
                      F.to_variant_object(F.struct(*common, F.col("heading").alias("heading"))))
               .otherwise(F.to_variant_object(F.struct(*common))))
    metadata = F.to_variant_object(F.struct(
        F.col("topic").alias("topic"), F.col("partition").alias("partition"),
        F.col("offset").alias("offset"), F.col("msg_key").alias("key"),
        F.col("schema_id").alias("schema_id"),
        F.unix_millis("kafka_timestamp").alias("CreateTime")))
    return decoded.filter(F.col("decode_error").isNull()).select(
        metadata.alias("RECORD_METADATA"), content.alias("RECORD_CONTENT"))


def typed_view(raw: DataFrame) -> DataFrame:
    """Typed ping rows over the raw variant table (no validation here)."""
    meta, content = F.col("RECORD_METADATA"), F.col("RECORD_CONTENT")
    return raw.select(
        F.try_variant_get(meta, "$.partition", "int").alias("partition"),
        F.try_variant_get(meta, "$.offset", "bigint").alias("offset"),
        F.try_variant_get(content, "$.driver_id", "int").alias("driver_id"),
        F.try_variant_get(content, "$.latitude", "double").alias("latitude"),
        F.try_variant_get(content, "$.longitude", "double").alias("longitude"),
        F.try_variant_get(content, "$.speed_mph", "double").alias("speed_mph"),
        parse_iso_datetime(F.try_variant_get(content, "$.timestamp", "string")).alias("ping_timestamp"),
        F.timestamp_millis(F.try_variant_get(meta, "$.CreateTime", "bigint")).alias("kafka_ingest_time"))


def typed_from_decoded(decoded: DataFrame) -> DataFrame:
    """The typed view computed directly from decoded messages."""
    return decoded.filter(F.col("decode_error").isNull()).select(
        "partition", "offset", "driver_id", "latitude", "longitude", "speed_mph",
        parse_iso_datetime(F.col("ping_time_text")).alias("ping_timestamp"),
        to_millis_precision(F.col("kafka_timestamp")).alias("kafka_ingest_time"))


def typed_pings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed pings of the ping topic, each message once (no validation)."""
    return typed_from_decoded(decode_messages(read_table(spark, data_dir, GPS_TOPIC)))


def clean_pings(typed: DataFrame) -> DataFrame:
    return clean_rows(typed, ping_rules())


# ---------------------------------------------------------------- landing jobs

@dataclass
class LandingResult:
    raw_path: str
    quarantine_path: str


def land_raw(messages: DataFrame, raw_path: str, quarantine_path: str) -> LandingResult:
    """Append decodable messages to the raw table; quarantine the others.

    Messages that either table already holds are left out, so landing the same
    input again changes nothing.  The decoded batch is persisted so the dedupe shuffle and the decode run
    once for both writes.
    """
    decoded = decode_messages(messages).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        metadata = F.col("RECORD_METADATA")
        held = {quarantine_path: ["partition", "offset"], raw_path: [
            F.try_variant_get(metadata, "$.partition", "int").alias("partition"),
            F.try_variant_get(metadata, "$.offset", "bigint").alias("offset")]}
        new = {}
        for path, message_id in held.items():
            new[path] = decoded
            if path_exists(messages.sparkSession, f"{path}/_SUCCESS"):
                landed = messages.sparkSession.read.parquet(path).select(*message_id)
                new[path] = decoded.join(landed, ["partition", "offset"], "left_anti")
        write_table(quarantine_rows(new[quarantine_path]), quarantine_path, mode="append")
        write_table(raw_records(new[raw_path]), raw_path, mode="append")
    finally:
        decoded.unpersist()
    return LandingResult(raw_path, quarantine_path)


def gps_avro_decode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode framed Avro pings; undecodable messages go to a quarantine table."""
    decoded = decode_messages(read_table(spark, data_dir, GPS_TOPIC))
    write_table(quarantine_rows(decoded).select("partition", "offset", "reason"),
                new_work_path(spark, "gps_quarantine"))
    return decoded_rows(decoded)


def gps_raw_landing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land every decodable ping as RECORD_METADATA / RECORD_CONTENT variants."""
    result = land_raw(read_table(spark, data_dir, GPS_TOPIC),
                      new_work_path(spark, "gps_raw"), new_work_path(spark, "gps_quarantine"))
    return spark.read.parquet(result.raw_path)


def gps_typed_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the typed view over a freshly landed raw table."""
    result = land_raw(read_table(spark, data_dir, GPS_TOPIC),
                      new_work_path(spark, "gps_raw"), new_work_path(spark, "gps_quarantine"))
    typed = typed_view(spark.read.parquet(result.raw_path))
    typed.createOrReplaceTempView("gps_typed_view")
    return typed


def gps_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-rule unexpected and total counts over the typed pings, recorded as a table."""
    report = suite_report(typed_pings(spark, data_dir), ping_rules())
    path = new_work_path(spark, "gps_quality_report")
    write_table(report.coalesce(1), path)
    return spark.read.parquet(path)


def gps_clean_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace the clean ping table with the typed pings passing all four rules."""
    path = new_work_path(spark, "gps_clean")
    write_table(clean_pings(typed_pings(spark, data_dir)), path, mode="overwrite")
    return spark.read.parquet(path)


@dataclass
class RefreshResult:
    raw_path: str
    quarantine_path: str
    report_path: str
    clean_path: str
    kpi_path: str


def refresh_telemetry(spark: SparkSession, messages: DataFrame, raw_path: str,
                      quarantine_path: str, report_path: str, clean_path: str,
                      kpi_path: str) -> RefreshResult:
    """The whole telemetry job.

    1. quarantine undecodable messages and append the rest to the raw table;
    2. publish the typed view over the raw table;
    3. record the rule report (a failing rule does not stop the job);
    4. replace the clean table;
    5. record the KPI row, from the report's element count and the clean
       table's row count, so both counts describe the same input.
    """
    land_raw(messages, raw_path, quarantine_path)
    typed = typed_view(spark.read.parquet(raw_path))
    typed.createOrReplaceTempView("gps_typed_view")
    # The report and the clean table both read every typed row: keep the
    # narrow typed rows once instead of parsing the variants twice.
    typed_rows = typed.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        write_table(suite_report(typed_rows, ping_rules()).coalesce(1), report_path)
        write_table(clean_pings(typed_rows), clean_path, mode="overwrite")
    finally:
        typed_rows.unpersist()
    report = spark.read.parquet(report_path)
    clean_count = spark.read.parquet(clean_path).agg(F.count(F.lit(1)).alias("clean_pings"))
    total = report.filter(F.col("rule_order") == 1).select(
        F.col("element_count").alias("total_pings"))
    write_table(kpi_row(total.crossJoin(clean_count)).coalesce(1), kpi_path)
    return RefreshResult(raw_path, quarantine_path, report_path, clean_path, kpi_path)


def fleet_telemetry_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the whole telemetry job; returns the new clean table."""
    result = refresh_telemetry(
        spark, read_table(spark, data_dir, GPS_TOPIC),
        raw_path=new_work_path(spark, "gps_raw"),
        quarantine_path=new_work_path(spark, "gps_quarantine"),
        report_path=new_work_path(spark, "gps_quality_report"),
        clean_path=new_work_path(spark, "gps_clean"),
        kpi_path=new_work_path(spark, "fleet_kpis"))
    return spark.read.parquet(result.clean_path)


# ---------------------------------------------------------------- dashboard

def kpi_row(counts: DataFrame) -> DataFrame:
    """total_pings, clean_pings -> the KPI row (error rate to 1 decimal, ties to even)."""
    total, clean = F.col("total_pings"), F.col("clean_pings")
    anomalies = total - clean
    rate = F.coalesce(F.try_divide(anomalies * F.lit(100.0), total), F.lit(0.0))
    return counts.select(total.cast("long").alias("total_pings"),
                         clean.cast("long").alias("clean_pings"),
                         anomalies.cast("long").alias("anomalies"),
                         round_half_even(rate, 1).alias("error_rate_pct"))


def fleet_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw pings, clean pings, anomalies and error rate from one pass."""
    counts = typed_pings(spark, data_dir).agg(
        F.count(F.lit(1)).alias("total_pings"),
        F.count_if(passes_all(ping_rules())).alias("clean_pings"))
    return kpi_row(counts)


def latest_pings(clean: DataFrame, n: int = 500) -> DataFrame:
    order = [F.col("ping_timestamp").desc_nulls_last(), F.col("partition").asc(),
             F.col("offset").asc()]
    renamed = clean.select(
        F.col("latitude").alias("lat"), F.col("longitude").alias("lon"),
        F.col("speed_mph").alias("SPEED_MPH"), F.col("driver_id").alias("DRIVER_ID"),
        "ping_timestamp", "partition", "offset")
    return top_n(renamed, order, n).select(*MAP_COLUMNS)


def latest_clean_pings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 500 newest clean pings overall, for the live map."""
    return latest_pings(clean_pings(typed_pings(spark, data_dir)))


def speed_alerts(latest: DataFrame, threshold: float = 60.0, n: int = 10) -> DataFrame:
    order = [F.col("SPEED_MPH").desc(), F.col("ping_timestamp").desc_nulls_last(),
             F.col("partition").asc(), F.col("offset").asc()]
    return top_n(latest.filter(F.col("SPEED_MPH") > F.lit(threshold)), order, n)


def high_speed_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Among the 500 latest clean pings, the 10 fastest above 60 mph."""
    return speed_alerts(latest_clean_pings(spark, data_dir))


def driver_anomaly_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per driver: pings, violations by rule, rejected rows and the reject rate."""
    rules = ping_rules()
    typed = typed_pings(spark, data_dir).filter(F.col("driver_id").isNotNull())
    per_driver = typed.groupBy("driver_id").agg(
        F.count(F.lit(1)).alias("pings"),
        F.count_if(rules[0].violation()).alias("speed_violations"),
        F.count_if(rules[1].violation()).alias("latitude_violations"),
        F.count_if(rules[2].violation()).alias("longitude_violations"),
        F.count_if(~passes_all(rules)).alias("rejected"))
    return per_driver.withColumn("reject_rate", F.col("rejected") / F.col("pings"))


def ping_ingest_lag_hourly(spark: SparkSession, data_dir: str,
                           late_after_seconds: float = 300.0) -> DataFrame:
    """Per UTC hour of broker ingest time: arrivals and lag behind device time."""
    typed = typed_pings(spark, data_dir).filter(F.col("ping_timestamp").isNotNull())
    lag = seconds_between(F.col("ping_timestamp"), F.col("kafka_ingest_time"))
    return (typed.select(hour_start_utc(F.col("kafka_ingest_time")).alias("hour_start"),
                         lag.alias("lag"))
            .groupBy("hour_start").agg(
                F.count(F.lit(1)).alias("ping_count"),
                F.avg("lag").alias("avg_lag_seconds"),
                F.max("lag").alias("max_lag_seconds"),
                F.count_if(F.col("lag") > F.lit(late_after_seconds)).alias("late_count")))


def driver_ping_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw messages per driver key, ranked most frequent first."""
    counts = (distinct_messages(read_table(spark, data_dir, GPS_TOPIC))
              .select(key_text("key").alias("driver_key"))
              .filter(F.col("driver_key").isNotNull())
              .groupBy("driver_key").agg(F.count(F.lit(1)).alias("message_count")))
    ranked = with_global_position(
        counts, [F.col("message_count").desc(), F.col("driver_key").asc()], name="rank")
    return ranked.select(F.col("rank").cast("int").alias("rank"), "driver_key", "message_count")


def gps_rejected_pings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed pings the clean filter drops, each with every rule it breaks."""
    rejected = rejected_rows(typed_pings(spark, data_dir), ping_rules())
    return rejected.select("partition", "offset", "driver_id", "speed_mph", "latitude",
                           "longitude", "failed_rules")


def driver_daily_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per driver and UTC day of ping time: clean pings, average and top
    speed, and the first and last ping, for shift and utilisation reports.

    Clean pings with a ping time only; the per-(driver, day) aggregate
    combines map-side, so a driver sending a large share of pings stays cheap.
    """
    clean = clean_pings(typed_pings(spark, data_dir)).filter(F.col("ping_timestamp").isNotNull())
    # UTC day, whatever the session time zone.
    day = F.date_from_unix_date(F.floor(F.unix_seconds("ping_timestamp") / F.lit(86400)).cast("int"))
    return (clean.groupBy("driver_id", day.alias("day")).agg(
        F.count(F.lit(1)).alias("clean_pings"),
        F.avg("speed_mph").alias("avg_speed_mph"),
        F.max("speed_mph").alias("max_speed_mph"),
        F.min("ping_timestamp").alias("first_ping"),
        F.max("ping_timestamp").alias("last_ping")))


def gps_quarantine_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Undecodable ping messages per reason and UTC hour of broker time, with
    the distinct keys involved, to catch producers sending bad frames."""
    bad = quarantine_rows(decode_messages(read_table(spark, data_dir, GPS_TOPIC)))
    return (bad.groupBy(hour_start_utc(F.col("kafka_timestamp")).alias("hour_start"), "reason")
            .agg(F.count(F.lit(1)).alias("messages"),
                 F.count_distinct("msg_key").alias("distinct_keys")))


# ---------------------------------------------------------------- publishing

READING_FIELDS = ["driver_id", "latitude", "longitude", "speed_mph", "reading_ts"]


def check_reading_contract(readings: DataFrame) -> DataFrame:
    """Adds ``passed`` and ``reason`` ('missing <first missing field>')."""
    reason = None
    for field in READING_FIELDS:
        cond = F.col(field).isNull()
        reason = (F.when(cond, F.lit(f"missing {field}")) if reason is None
                  else reason.when(cond, F.lit(f"missing {field}")))
    return readings.withColumn("reason", reason).withColumn("passed", F.col("reason").isNull())


def ping_schema_contract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which device readings carry every required ping field."""
    checked = check_reading_contract(read_table(spark, data_dir, READINGS))
    return checked.select("reading_id", "passed", "reason")


def encode_readings(readings: DataFrame, schema_id: int = 1) -> DataFrame:
    """Readings passing the contract as (reading_id, key, value) messages."""
    passing = check_reading_contract(readings).filter(F.col("passed"))
    value = encode_framed_record(schema_id, [
        (F.col("driver_id"), "int"), (F.col("latitude"), "double"),
        (F.col("longitude"), "double"), (F.col("speed_mph"), "double"),
        (F.col("reading_ts"), "string")])
    return passing.select(
        "reading_id", F.encode(F.col("driver_id").cast("string"), "UTF-8").alias("key"),
        value.alias("value"))


def ping_avro_encode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode complete device readings as framed Avro ping values."""
    return encode_readings(read_table(spark, data_dir, READINGS))


def publish_messages(messages: DataFrame, topic_path: str, partitions: int = 3) -> None:
    """Write keyed messages to a topic folder, one sub-folder per partition."""
    (messages.select("key", "value", assign_partition("key", partitions).alias("partition"))
     .write.mode("append").partitionBy("partition").parquet(topic_path))


def ping_topic_publish(spark: SparkSession, data_dir: str, partitions: int = 3) -> DataFrame:
    """Publish encoded pings keyed by driver; returns the published messages."""
    path = new_work_path(spark, "gps_topic")
    publish_messages(encode_readings(read_table(spark, data_dir, READINGS)), path, partitions)
    return spark.read.parquet(path).select("key", "value", F.col("partition").cast("int"))


# ---------------------------------------------------------------- plain SQL statements
# Jobs that need no payload decoding, stated in plain SQL (DuckDB dialect);
# the tests run them against the Spark jobs.

DRIVER_PING_COUNTS_SQL = """
SELECT CAST(ROW_NUMBER() OVER (ORDER BY COUNT(*) DESC, driver_key) AS INTEGER) AS rank,
       driver_key, COUNT(*) AS message_count
FROM (SELECT DISTINCT "partition", "offset", decode(key) AS driver_key FROM gps_messages)
WHERE driver_key IS NOT NULL
GROUP BY driver_key
"""

PING_SCHEMA_CONTRACT_SQL = """
SELECT reading_id,
       reason IS NULL AS passed,
       reason
FROM (SELECT reading_id,
             CASE WHEN driver_id IS NULL THEN 'missing driver_id'
                  WHEN latitude IS NULL THEN 'missing latitude'
                  WHEN longitude IS NULL THEN 'missing longitude'
                  WHEN speed_mph IS NULL THEN 'missing speed_mph'
                  WHEN reading_ts IS NULL THEN 'missing reading_ts' END AS reason
      FROM ping_readings)
"""
