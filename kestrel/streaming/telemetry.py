"""GPS pings as Structured Streaming jobs: continuous raw landing, in-stream
validation into the clean table, latest-position upserts, schema-widening
landing and a replay backfill.

Each micro-batch is deduplicated by (partition, offset) and decoded with the
batch decoder; undecodable messages go to a quarantine table and never stop
the stream.  All sinks are replay-safe (see :mod:`kestrel.streaming.sinks`).
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import DataType

from kestrel.config import new_work_path
from kestrel.plans.fleet import (GPS_TOPIC, TYPED_COLUMNS, clean_pings, decode_messages,
                                 quarantine_rows, raw_records, typed_from_decoded)
from kestrel.sources.tables import read_table
from kestrel.sources.topics import TopicLog
from kestrel.streaming.runner import run_available, run_first_batches
from kestrel.streaming.sinks import BatchPartitionedTable, KeyedSnapshotTable

POSITION_COLUMNS = ["driver_id", "latitude", "longitude", "speed_mph", "ping_timestamp",
                    "partition", "offset"]


def mirror_pings(spark: SparkSession, data_dir: str) -> TopicLog:
    """Copy the ping topic table into a topic log folder the stream can read."""
    return TopicLog(new_work_path(spark, "gps_topic")).write(
        read_table(spark, data_dir, GPS_TOPIC))


def _per_batch(stream: DataFrame, checkpoint: str, handle) -> DataStreamWriter:
    def run(batch: DataFrame, batch_id: int) -> None:
        decoded = decode_messages(batch).persist(StorageLevel.MEMORY_AND_DISK)
        try:
            handle(decoded, batch_id)
        finally:
            decoded.unpersist()
    return stream.writeStream.foreachBatch(run).option("checkpointLocation", checkpoint)


def landing_writer(stream: DataFrame, raw: BatchPartitionedTable,
                   quarantine: BatchPartitionedTable, checkpoint: str) -> DataStreamWriter:
    def handle(decoded: DataFrame, batch_id: int) -> None:
        quarantine.write_batch(quarantine_rows(decoded), batch_id)
        raw.write_batch(raw_records(decoded), batch_id)
    return _per_batch(stream, checkpoint, handle)


def gps_stream_landing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land the ping topic as a stream, with progress in a checkpoint."""
    topic = mirror_pings(spark, data_dir)
    raw = BatchPartitionedTable(new_work_path(spark, "gps_raw"))
    quarantine = BatchPartitionedTable(new_work_path(spark, "gps_quarantine"))
    checkpoint = new_work_path(spark, "gps_landing_checkpoint")
    run_available(landing_writer(topic.read_stream(spark), raw, quarantine, checkpoint))
    return raw.read(spark)


def gps_landing_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Truncate the raw table and replay the topic from its earliest offsets
    with fresh progress tracking."""
    topic = mirror_pings(spark, data_dir)
    raw = BatchPartitionedTable(new_work_path(spark, "gps_raw"))
    quarantine = BatchPartitionedTable(new_work_path(spark, "gps_quarantine"))
    run_first_batches(landing_writer(topic.read_stream(spark), raw,
                                     quarantine, new_work_path(spark, "gps_landing_checkpoint")))
    raw.truncate(spark)
    quarantine.truncate(spark)
    run_available(landing_writer(topic.read_stream(spark), raw, quarantine,
                                 new_work_path(spark, "gps_landing_checkpoint")))
    return raw.read(spark)


def clean_writer(stream: DataFrame, clean: BatchPartitionedTable,
                 quarantine: BatchPartitionedTable, checkpoint: str) -> DataStreamWriter:
    def handle(decoded: DataFrame, batch_id: int) -> None:
        quarantine.write_batch(quarantine_rows(decoded), batch_id)
        clean.write_batch(clean_pings(typed_from_decoded(decoded)).select(*TYPED_COLUMNS),
                          batch_id)
    return _per_batch(stream, checkpoint, handle)


def gps_clean_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate pings inside the stream and append passing rows to the clean table."""
    topic = mirror_pings(spark, data_dir)
    clean = BatchPartitionedTable(new_work_path(spark, "gps_clean"))
    quarantine = BatchPartitionedTable(new_work_path(spark, "gps_quarantine"))
    checkpoint = new_work_path(spark, "gps_clean_checkpoint")
    run_available(clean_writer(topic.read_stream(spark), clean, quarantine, checkpoint))
    return clean.read(spark)


def position_writer(stream: DataFrame, positions: KeyedSnapshotTable,
                    checkpoint: str) -> DataStreamWriter:
    def handle(decoded: DataFrame, batch_id: int) -> None:
        rows = (clean_pings(typed_from_decoded(decoded))
                .filter(F.col("ping_timestamp").isNotNull()).select(*POSITION_COLUMNS))
        positions.merge_batch(rows, batch_id)
    return _per_batch(stream, checkpoint, handle)


def driver_latest_position(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per driver with its newest clean ping, upserted per micro-batch."""
    topic = mirror_pings(spark, data_dir)
    positions = KeyedSnapshotTable(new_work_path(spark, "driver_positions"), key="driver_id",
                                   pick=["ping_timestamp", "partition", "offset"])
    checkpoint = new_work_path(spark, "positions_checkpoint")
    run_available(position_writer(topic.read_stream(spark), positions, checkpoint))
    current = positions.current(spark)
    if current is None:
        return spark.createDataFrame([], "driver_id int, latitude double, longitude double, "
                                         "speed_mph double, ping_timestamp timestamp, "
                                         "partition int, offset bigint")
    return current.select(*POSITION_COLUMNS)


SCHEMATIZED_COLUMNS = ["partition", "offset", "driver_id", "latitude", "longitude", "speed_mph",
                       "timestamp", "heading", "create_time"]


def schematized_batch(decoded: DataFrame) -> DataFrame:
    """Decoded rows with one column per payload field present in this batch."""
    ok = decoded.filter(F.col("decode_error").isNull())
    cols = [F.col("partition"), F.col("offset"), F.col("driver_id"), F.col("latitude"),
            F.col("longitude"), F.col("speed_mph"), F.col("ping_time_text").alias("timestamp")]
    if ok.filter(F.col("schema_id") == 2).limit(1).count() > 0:
        cols.append(F.col("heading"))
    cols.append(F.col("kafka_timestamp").alias("create_time"))
    return ok.select(*cols)


def check_widening(existing: dict[str, DataType], incoming: DataFrame) -> None:
    """Fail when a field arrives with a type other than its landed column's."""
    for f in incoming.schema.fields:
        if f.name in existing and existing[f.name] != f.dataType:
            raise TypeError(f"field {f.name!r} arrives as {f.dataType.simpleString()} but the "
                            f"landed column is {existing[f.name].simpleString()}")


def schematized_writer(stream: DataFrame, table: BatchPartitionedTable,
                       quarantine: BatchPartitionedTable, checkpoint: str) -> DataStreamWriter:
    def handle(decoded: DataFrame, batch_id: int) -> None:
        spark = decoded.sparkSession
        quarantine.write_batch(quarantine_rows(decoded), batch_id)
        rows = schematized_batch(decoded)
        try:
            existing = {f.name: f.dataType for f in table.read(spark, merge_schema=True).schema}
        except AnalysisException as error:
            if error.getCondition() not in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
                raise
            existing = {}  # nothing has landed yet
        check_widening(existing, rows)
        table.write_batch(rows, batch_id)
    return _per_batch(stream, checkpoint, handle)


def gps_schematized_landing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land one typed column per payload field, widening when schema 2 brings heading."""
    topic = mirror_pings(spark, data_dir)
    table = BatchPartitionedTable(new_work_path(spark, "gps_schematized"))
    quarantine = BatchPartitionedTable(new_work_path(spark, "gps_quarantine"))
    run_available(schematized_writer(topic.read_stream(spark),
                                     table, quarantine,
                                     new_work_path(spark, "schematized_checkpoint")))
    landed = table.read(spark, merge_schema=True)
    if "heading" not in landed.columns:
        landed = landed.withColumn("heading", F.lit(None).cast("double"))
    return landed.select(*SCHEMATIZED_COLUMNS)
