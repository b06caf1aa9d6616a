"""Post sentiment as Structured Streaming jobs.

The stream reads a topic (a broker through the Kafka source, or a topic log
folder), and each micro-batch is deduplicated by (partition, offset), scored
with the same transform as the batch jobs, and appended to the results table
through :class:`~kestrel.streaming.sinks.BatchPartitionedTable`, so a
replayed batch never adds rows twice.  Progress lives in the checkpoint.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from kestrel.config import new_work_path
from kestrel.plans.posts import RESULT_COLUMNS, RESULTS_SCHEMA, post_score, posts, sentiment_results
from kestrel.sources.topics import SEGMENT_MESSAGES, TopicLog, distinct_messages
from kestrel.streaming.runner import run_available, run_first_batches
from kestrel.streaming.sinks import BatchPartitionedTable

WINDOW = "10 seconds"
DEFAULT_CATCHUP_CAP = 10_000
LIVE_INTERVAL = "10 seconds"


def sentiment_writer(stream: DataFrame, results: BatchPartitionedTable, checkpoint: str,
                     score: Column | None = None) -> DataStreamWriter:
    """Stream of topic messages -> rows appended to ``results``, with ``score`` as in :func:`sentiment_results`."""
    def write(batch: DataFrame, batch_id: int) -> None:
        rows = sentiment_results(distinct_messages(batch), score).select(*RESULT_COLUMNS)
        results.write_batch(rows, batch_id)

    return stream.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint)


def mirror_posts(spark: SparkSession, data_dir: str, segment_messages: int = SEGMENT_MESSAGES) -> TopicLog:
    """Copy the post topic table into a topic log folder the stream can read."""
    return TopicLog(new_work_path(spark, "post_topic"), segment_messages).write(posts(spark, data_dir))


def _results_table(spark: SparkSession) -> BatchPartitionedTable:
    table = BatchPartitionedTable(new_work_path(spark, "sentiment_results"), RESULTS_SCHEMA)
    table.create_if_absent(spark)
    return table


def post_sentiment_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the whole post topic into the sentiment results table."""
    topic = mirror_posts(spark, data_dir)
    results = _results_table(spark)
    run_available(sentiment_writer(topic.read_stream(spark), results,
                                   new_work_path(spark, "sentiment_checkpoint"), post_score(spark, data_dir)))
    return results.read(spark)


def score_live(spark: SparkSession, topic: TopicLog, score: Column, results: BatchPartitionedTable, state_path: str,
               interval: str = LIVE_INTERVAL) -> StreamingQuery:
    """Start scoring posts as they arrive, in a micro-batch every ``interval``, until the query is stopped.

    The first start begins at the newest offsets: posts that are in the topic by then never
    appear.  Started again with the same ``state_path``, the job goes on after the last
    committed micro-batch, so posts that arrived in between are scored too.  A batch
    that a stop interrupted is replayed and replaces what it wrote.
    """
    results.create_if_absent(spark)
    stream = topic.read_stream_from_newest(spark, f"{state_path}/start")
    return (sentiment_writer(stream, results, f"{state_path}/checkpoint", score)
            .trigger(processingTime=interval).start())


def post_sentiment_restart(spark: SparkSession, data_dir: str, batches: int = 4) -> DataFrame:
    """Stop the stream after its first committed batch, maybe within the next one, and resume
    from the checkpoint until the topic is read."""
    topic = mirror_posts(spark, data_dir, segment_messages=1000)
    results = _results_table(spark)
    checkpoint = new_work_path(spark, "sentiment_checkpoint")
    cap = _cap_for_batches(topic, spark, batches)
    score = post_score(spark, data_dir)
    run_first_batches(sentiment_writer(topic.read_stream(spark, cap), results, checkpoint, score))
    run_available(sentiment_writer(topic.read_stream(spark, cap), results, checkpoint, score))
    return results.read(spark)


def post_sentiment_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the results table from the topic's first offsets.

    An earlier run leaves rows and committed progress behind; the backfill
    replaces the table and starts from the earliest offsets with a new
    checkpoint, so every message ends up exactly once.
    """
    topic = mirror_posts(spark, data_dir)
    results = _results_table(spark)
    earlier = new_work_path(spark, "sentiment_checkpoint")
    run_first_batches(sentiment_writer(
        topic.read_stream(spark), results, earlier, post_score(spark, data_dir)))
    results.truncate(spark)
    run_available(sentiment_writer(topic.read_stream(spark), results,
                                   new_work_path(spark, "sentiment_checkpoint"), post_score(spark, data_dir)))
    return results.read(spark)


def post_sentiment_catchup(spark: SparkSession, data_dir: str,
                           max_messages_per_batch: int = DEFAULT_CATCHUP_CAP) -> DataFrame:
    """Work through the backlog with at most ``max_messages_per_batch`` per batch."""
    # One segment is one micro-batch, so that the stream tracks no more files than batches.
    topic = mirror_posts(spark, data_dir, segment_messages=max_messages_per_batch)
    results = _results_table(spark)
    run_available(sentiment_writer(topic.read_stream(spark, max_messages_per_batch), results,
                                   new_work_path(spark, "sentiment_checkpoint"), post_score(spark, data_dir)))
    return results.read(spark)


def _cap_for_batches(topic: TopicLog, spark: SparkSession, batches: int) -> int:
    """A per-batch cap that splits the log into about ``batches`` micro-batches."""
    n = topic.read(spark).count()
    segments = max(1, -(-n // topic.segment_messages))
    return topic.segment_messages * max(1, -(-segments // batches))


def windowed_scores(results: DataFrame) -> DataFrame:
    return (results.filter(F.col("TWEET_TIMESTAMP").isNotNull())
            .groupBy(F.window("TWEET_TIMESTAMP", WINDOW).alias("w"))
            .agg(F.count(F.lit(1)).alias("post_count"),
                 F.avg("SENTIMENT_SCORE").alias("avg_sentiment"))
            .select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"),
                    "post_count", "avg_sentiment"))


def sentiment_window_avg(spark: SparkSession, data_dir: str) -> DataFrame:
    """Average score per 10-second post-time window over the whole stream.

    The windowed aggregate keeps its state across micro-batches (complete
    output mode, no watermark), so a late post still lands in its window;
    each batch replaces the stored result table.
    """
    topic = mirror_posts(spark, data_dir)
    path = new_work_path(spark, "sentiment_windows")
    stream = sentiment_results(topic.read_stream(spark), post_score(spark, data_dir))

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(path)

    run_available(windowed_scores(stream).writeStream.outputMode("complete")
                  .foreachBatch(write)
                  .option("checkpointLocation", new_work_path(spark, "window_checkpoint")))
    return spark.read.parquet(path)


def sentiment_window_watermarked(spark: SparkSession, data_dir: str,
                                 allowed_delay: str = "10 minutes",
                                 max_messages_per_batch: int | None = None) -> DataFrame:
    """10-second averages emitted once the watermark passes each window;
    posts later than ``allowed_delay`` behind the newest post time are dropped."""
    topic = mirror_posts(spark, data_dir, max_messages_per_batch or SEGMENT_MESSAGES)
    table = BatchPartitionedTable(new_work_path(spark, "sentiment_windows_final"))
    stream = sentiment_results(topic.read_stream(spark, max_messages_per_batch), post_score(spark, data_dir))
    windows = windowed_scores(stream.withWatermark("TWEET_TIMESTAMP", allowed_delay))
    run_available(windows.writeStream.outputMode("append")
                  .foreachBatch(lambda df, batch_id: table.write_batch(df, batch_id))
                  .option("checkpointLocation", new_work_path(spark, "window_checkpoint")))
    if not _has_rows(spark, table.path):
        return spark.createDataFrame([], "window_start timestamp, window_end timestamp, "
                                         "post_count bigint, avg_sentiment double")
    return table.read(spark)


def _has_rows(spark: SparkSession, path: str) -> bool:
    jvm_path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    fs = jvm_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(jvm_path)) and any(
        s.getPath().getName().startswith("batch_id=") for s in fs.listStatus(jvm_path))
