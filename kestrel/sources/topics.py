"""Topic messages as tables and streams.

A topic message has the seven columns a Kafka source delivers: ``key``,
``value`` (both binary), ``topic``, ``partition``, ``offset``, ``timestamp``
and ``timestampType``.  A message is identified by (partition, offset); a
redelivered copy carries the same pair and is read once.

Two transports share one code path:

* a broker, through Spark's Kafka source and sink (``kafka_stream``); and
* a **topic log folder**: Parquet segment files holding each message once, in
  order of broker time.  Spark's file stream source reads them oldest first with
  exactly-once progress tracking, and bounds each micro-batch by bytes or, with small
  segments, by messages.
"""

from __future__ import annotations

import time
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (BinaryType, IntegerType, LongType, StringType, StructField,
                               StructType, TimestampType)

from kestrel.sources.tables import path_exists

TOPIC_SCHEMA = StructType([
    StructField("key", BinaryType()),
    StructField("value", BinaryType()),
    StructField("topic", StringType()),
    StructField("partition", IntegerType()),
    StructField("offset", LongType()),
    StructField("timestamp", TimestampType()),
    StructField("timestampType", IntegerType()),
])

SEGMENT_MESSAGES = 1_000_000  # about 150 MB of short messages
BATCH_BYTES = 16 << 30

MESSAGE_ID = ["partition", "offset"]


def distinct_messages(messages: DataFrame) -> DataFrame:
    """Each (partition, offset) once.

    Copies are whole-row identical, so which copy survives does not matter.
    The dedupe aggregates map-side first, so even a message copied into a
    large share of all rows shrinks to one row per task before the shuffle.
    """
    return messages.dropDuplicates(MESSAGE_ID)


def key_text(col: str = "key"):
    """A message key as UTF-8 text (NULL stays NULL)."""
    return F.col(col).cast("string")


@dataclass(frozen=True)
class TopicLog:
    """A topic stored as Parquet segment files under ``path``."""
    path: str
    segment_messages: int = SEGMENT_MESSAGES

    def write(self, messages: DataFrame, num_tasks: int | None = None) -> "TopicLog":
        """Append the distinct messages as segment files.

        Segments are cut by broker time, and their files are stamped in that order,
        which is the order in which a stream reads them.  No file exceeds
        ``segment_messages`` rows.
        """
        spark, before = messages.sparkSession, set(self._files(messages.sparkSession))
        out = distinct_messages(messages).select(*[f.name for f in TOPIC_SCHEMA.fields])
        parts = num_tasks or max(1, spark.sparkContext.defaultParallelism)
        order = ["timestamp", "partition", "offset"]
        (out.repartitionByRange(parts, *order).sortWithinPartitions(*order)
            .write.mode("append")
            .option("maxRecordsPerFile", self.segment_messages)
            .parquet(self.path))
        # Part files are named in the order of their ranges.
        written = sorted(set(self._files(spark)) - before)
        now = int(time.time() * 1000)
        for place, name in enumerate(written):
            file = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(self.path, name)
            file.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).setTimes(
                file, now - len(written) + place, -1)
        return self

    def _files(self, spark: SparkSession) -> list[str]:
        folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(self.path)
        files = folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
        if not files.exists(folder):
            return []
        return [s.getPath().getName() for s in files.listStatus(folder) if s.getPath().getName().startswith("part-")]

    def read(self, spark: SparkSession) -> DataFrame:
        """The whole log as a batch table."""
        return spark.read.schema(TOPIC_SCHEMA).parquet(self.path)

    def read_stream_from_newest(self, spark: SparkSession, start_path: str) -> DataFrame:
        """Messages appended after the stream's first start, however often it is started again.

        The offset at which each topic partition ended then is kept at ``start_path``.  A
        restarted query passes the same path: its checkpoint tells which messages it has
        read, and this start which ones it never wants, so messages that arrived while it was stopped are not
        lost even if it had committed nothing yet.
        """
        if not path_exists(spark, f"{start_path}/_SUCCESS"):
            (self.read(spark).groupBy("partition").agg(F.max("offset").alias("end_offset"))
             .write.mode("overwrite").parquet(start_path))
        # One row for each topic partition.
        ends = F.broadcast(spark.read.schema("partition int, end_offset long").parquet(start_path))
        return (self.read_stream(spark).join(ends, "partition", "left")
                .where("end_offset is null or offset > end_offset").select(*TOPIC_SCHEMA.names))

    def read_stream(self, spark: SparkSession,
                    max_messages_per_batch: int | None = None,
                    starting_offsets: str = "earliest") -> DataFrame:
        """The log as a stream.

        ``starting_offsets="earliest"`` reads from the first segment;
        ``"latest"`` delivers only messages appended after the stream starts
        (offsets above each topic partition's current end, fixed at start).
        Like a broker's starting offsets, ``"latest"`` is for a new query: a
        query restarted from its checkpoint must use ``"earliest"``, or
        messages appended while it was stopped would be skipped.
        With ``max_messages_per_batch``, each micro-batch reads at most that
        many messages (whole segments; at least one segment per batch);
        otherwise it reads about :data:`BATCH_BYTES`.
        """
        if starting_offsets not in ("earliest", "latest"):
            raise ValueError("starting_offsets must be 'earliest' or 'latest'")
        reader = spark.readStream.schema(TOPIC_SCHEMA)
        if max_messages_per_batch:
            files = max(1, max_messages_per_batch // self.segment_messages)
            reader = reader.option("maxFilesPerTrigger", files)
        else:
            reader = reader.option("maxBytesPerTrigger", BATCH_BYTES)
        stream = reader.parquet(self.path)
        if starting_offsets == "earliest":
            return stream
        # One row per topic partition: small and bounded by the topic's
        # partition count, so the stream-static join broadcasts it.
        ends = (self.read(spark).groupBy("partition")
                .agg(F.max("offset").alias("_end_offset"))
                .checkpoint(eager=True))
        return (stream.join(F.broadcast(ends), "partition", "left")
                .filter(F.col("_end_offset").isNull() | (F.col("offset") > F.col("_end_offset")))
                .drop("_end_offset")
                .select(*[f.name for f in TOPIC_SCHEMA.fields]))


def kafka_stream(spark: SparkSession, bootstrap_servers: str, topic: str,
                 starting_offsets: str = "earliest",
                 max_offsets_per_trigger: int | None = None) -> DataFrame:
    """The same seven columns from a broker (needs the Kafka connector jar)."""
    reader = (spark.readStream.format("kafka")
              .option("kafka.bootstrap.servers", bootstrap_servers)
              .option("subscribe", topic)
              .option("startingOffsets", starting_offsets))
    if max_offsets_per_trigger:
        reader = reader.option("maxOffsetsPerTrigger", max_offsets_per_trigger)
    return reader.load().select(*[f.name for f in TOPIC_SCHEMA.fields])


def assign_partition(key: str = "key", partitions: int = 3):
    """Topic partition for a message key: equal keys share a partition."""
    return F.pmod(F.hash(F.col(key)), F.lit(partitions)).cast("int")
