"""Streaming jobs: a stream equals the batch job over the same messages,
restarts and replayed batches add no duplicates, and the per-batch cap
holds."""

import math

import pandas as pd
import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, IntegerType

from conftest import data_dir
from kestrel.config import new_work_path
from kestrel.plans import fleet, posts
from kestrel.sources.topics import TopicLog
from kestrel.streaming import sentiment, telemetry
from kestrel.streaming.runner import run_available, run_first_batches
from kestrel.streaming.sinks import BatchPartitionedTable

FOLDER = "sf0.001"
NO_TIME = ["USER_NAME", "TWEET_TEXT", "LOCATION", "TWEET_TIMESTAMP", "SENTIMENT_SCORE"]


def batch_results(spark):
    return posts.scored_posts(spark, data_dir(FOLDER)).select(*NO_TIME)


def forget_last_commit(spark, checkpoint):
    """Make the last committed micro-batch look uncommitted, as if the job had died before recording it.

    The next start replays that batch.  Returns its id, or None.
    """
    jvm = spark.sparkContext._jvm
    commits = jvm.org.apache.hadoop.fs.Path(f"{checkpoint}/commits")
    fs = commits.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(commits):
        return None
    ids = [int(s.getPath().getName()) for s in fs.listStatus(commits)
           if s.getPath().getName().isdigit()]
    if not ids:
        return None
    last = max(ids)
    fs.delete(jvm.org.apache.hadoop.fs.Path(commits, str(last)), False)
    crc = jvm.org.apache.hadoop.fs.Path(commits, f".{last}.crc")
    if fs.exists(crc):
        fs.delete(crc, False)
    return last


def assert_same_multiset(a, b):
    assert a.count() == b.count()
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


@pytest.mark.parametrize("job", ["post_sentiment_stream", "post_sentiment_restart",
                                 "post_sentiment_backfill", "post_sentiment_catchup"])
def test_sentiment_streams_equal_batch(spark, job):
    got = getattr(sentiment, job)(spark, data_dir(FOLDER))
    assert got.columns == posts.RESULT_COLUMNS
    assert got.filter(F.col("PROCESSED_AT").isNull()).count() == 0
    assert_same_multiset(got.select(*NO_TIME), batch_results(spark))


def test_catchup_respects_cap(spark):
    messages = posts.posts(spark, data_dir(FOLDER))
    cap = 100
    topic = TopicLog(new_work_path(spark, "topic"), segment_messages=50).write(messages)
    results = BatchPartitionedTable(new_work_path(spark, "results"), posts.RESULTS_SCHEMA)
    query = run_available(sentiment.sentiment_writer(
        topic.read_stream(spark, cap), results, new_work_path(spark, "checkpoint")))
    sizes = [p["numInputRows"] for p in query.recentProgress if p["numInputRows"] > 0]
    n = topic.read(spark).count()
    assert max(sizes) <= cap and sum(sizes) == n and len(sizes) >= math.ceil(n / cap)


def test_window_average_keeps_late_posts(spark):
    got = sentiment.sentiment_window_avg(spark, data_dir(FOLDER)).toPandas()
    rows = batch_results(spark).filter(F.col("TWEET_TIMESTAMP").isNotNull()).toPandas()
    rows["start"] = rows["TWEET_TIMESTAMP"].dt.floor("10s")
    expected = rows.groupby("start").agg(n=("SENTIMENT_SCORE", "size"),
                                         avg=("SENTIMENT_SCORE", "mean"))
    assert got["post_count"].sum() == len(rows)
    merged = got.set_index("window_start").join(expected, how="outer")
    assert (merged["post_count"] == merged["n"]).all()
    assert ((merged["avg_sentiment"] - merged["avg"]).abs() < 1e-9).all()
    assert ((got["window_end"] - got["window_start"]) == pd.Timedelta(seconds=10)).all()


def test_watermark_drops_only_late_posts(spark):
    final = sentiment.sentiment_window_watermarked(spark, data_dir(FOLDER), max_messages_per_batch=500).collect()
    full = {r.window_start: r for r in sentiment.sentiment_window_avg(
        spark, data_dir(FOLDER)).collect()}
    for r in final:
        assert r.window_start in full
        assert r.post_count <= full[r.window_start].post_count
    messages = posts.posts(spark, data_dir(FOLDER))
    arrivals = messages.select("partition", "offset", "timestamp").distinct()
    rows = (posts.scored_posts(spark, data_dir(FOLDER)).join(arrivals, ["partition", "offset"]).where("TWEET_TIMESTAMP is not null")
            .select("TWEET_TIMESTAMP", "timestamp", "partition", "offset").toPandas()
            .sort_values(["timestamp", "partition", "offset"]))
    newest, delay = rows["TWEET_TIMESTAMP"].cummax(), pd.Timedelta(minutes=10)
    late = rows["TWEET_TIMESTAMP"] < newest - delay
    still_open = rows["TWEET_TIMESTAMP"].dt.floor("10s") + pd.Timedelta(seconds=10) > newest.iloc[-1] - delay
    assert sum(r.post_count for r in final) >= (~late & ~still_open).sum() > 0.8 * len(rows)


def typed(raw):
    return fleet.typed_view(raw)


def test_stream_landing_equals_batch_landing(spark):
    folder = data_dir(FOLDER)
    streamed = typed(telemetry.gps_stream_landing(spark, folder))
    batch = typed(fleet.gps_raw_landing(spark, folder))
    assert_same_multiset(streamed, batch)
    assert streamed.groupBy("partition", "offset").count().filter("count > 1").count() == 0
    backfilled = typed(telemetry.gps_landing_backfill(spark, folder))
    assert_same_multiset(backfilled, batch)


def test_clean_stream_equals_snapshot(spark):
    folder = data_dir(FOLDER)
    assert_same_multiset(telemetry.gps_clean_stream(spark, folder),
                         fleet.gps_clean_snapshot(spark, folder))


def test_latest_position_per_driver(spark):
    folder = data_dir(FOLDER)
    got = {r.driver_id: r for r in telemetry.driver_latest_position(spark, folder).collect()}
    clean = fleet.gps_clean_snapshot(spark, folder).filter(
        F.col("ping_timestamp").isNotNull()).collect()
    best = {}
    for r in clean:
        key = (r.ping_timestamp, r.partition, r.offset)
        if r.driver_id not in best or key > best[r.driver_id][0]:
            best[r.driver_id] = (key, r)
    assert set(got) == set(best)
    for d, (_, r) in best.items():
        assert (got[d].partition, got[d].offset, got[d].ping_timestamp) == (
            r.partition, r.offset, r.ping_timestamp)


def test_schematized_landing_widens(spark):
    folder = data_dir(FOLDER)
    landed = telemetry.gps_schematized_landing(spark, folder)
    decoded = fleet.gps_avro_decode(spark, folder)
    assert landed.columns == telemetry.SCHEMATIZED_COLUMNS
    joined = landed.join(decoded.select("partition", "offset", "schema_id", F.col("heading").alias("h")),
                         ["partition", "offset"])
    assert joined.count() == decoded.count() == landed.count()
    assert joined.filter((F.col("schema_id") == 1) & F.col("heading").isNotNull()).count() == 0
    assert joined.filter((F.col("schema_id") == 2) & ~F.col("heading").eqNullSafe(F.col("h"))).count() == 0


def test_widening_rejects_conflicting_types(spark):
    df = spark.createDataFrame([(1, "x")], "driver_id int, timestamp string")
    telemetry.check_widening({"driver_id": IntegerType()}, df)
    with pytest.raises(TypeError):
        telemetry.check_widening({"timestamp": DoubleType()}, df)


def test_stop_midway_then_resume_without_duplicates(spark):
    folder = data_dir("sf0.01")
    messages = posts.posts(spark, folder)
    topic = TopicLog(new_work_path(spark, "topic"), segment_messages=500).write(messages)
    total = topic.read(spark).count()
    results = BatchPartitionedTable(new_work_path(spark, "results"), posts.RESULTS_SCHEMA)
    checkpoint = new_work_path(spark, "checkpoint")
    score = posts.post_score(spark, folder)
    run_first_batches(sentiment.sentiment_writer(topic.read_stream(spark, 500), results, checkpoint, score))
    partial = results.read(spark).count()
    assert 0 < partial < total
    assert forget_last_commit(spark, checkpoint) is not None
    run_available(sentiment.sentiment_writer(topic.read_stream(spark, 500), results, checkpoint, score))
    expected = posts.scored_posts(spark, folder).select(*NO_TIME)
    assert_same_multiset(results.read(spark).select(*NO_TIME), expected)


def test_topic_log_latest_start(spark):
    folder = data_dir(FOLDER)
    messages = posts.posts(spark, folder)
    older = messages.filter(F.col("offset") < 30)
    newer = messages.filter(F.col("offset") >= 30)
    topic = TopicLog(new_work_path(spark, "topic"), segment_messages=100).write(older)
    out = new_work_path(spark, "seen")
    stream = topic.read_stream(spark, starting_offsets="latest")
    topic.write(newer)  # appended after the stream's start offsets were fixed
    run_available(stream.writeStream.format("parquet").option("path", out)
                  .option("checkpointLocation", new_work_path(spark, "checkpoint")))
    seen = spark.read.parquet(out)
    assert seen.count() == newer.dropDuplicates(["partition", "offset"]).count()
    assert seen.filter(F.col("offset") < 30).count() == 0


def test_live_scoring_goes_on_after_a_stop(spark):
    """Posts from before the first start never appear, those from the pause do, even if nothing was committed before it."""
    folder = data_dir(FOLDER)
    messages = posts.posts(spark, folder)
    topic = TopicLog(new_work_path(spark, "topic")).write(messages.where("offset < 20"))
    results = BatchPartitionedTable(new_work_path(spark, "results"), posts.RESULTS_SCHEMA)
    state, score = new_work_path(spark, "live"), posts.post_score(spark, folder)
    sentiment.score_live(spark, topic, score, results, state, "0 seconds").stop()
    topic.write(messages.where("offset >= 20 and offset < 40"))
    for later in (messages.where("offset >= 40 and offset < 60"), messages.where("offset >= 60")):
        query = sentiment.score_live(spark, topic, score, results, state, "0 seconds")
        query.processAllAvailable()
        query.stop()
        topic.write(later)
    expected = posts.scored_posts(spark, folder).where("offset >= 20 and offset < 60").select(*NO_TIME)
    assert_same_multiset(results.read(spark).select(*NO_TIME), expected)


def test_catchup_reads_one_segment_per_batch(spark, monkeypatch):
    segments, mirror = [], sentiment.mirror_posts
    monkeypatch.setattr(sentiment, "mirror_posts",
                        lambda *args, **more: segments.append(mirror(*args, **more)) or segments[-1])
    sentiment.post_sentiment_catchup(spark, data_dir("sf0.001"), max_messages_per_batch=5000)
    assert segments[0].segment_messages == 5000
