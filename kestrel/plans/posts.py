"""Post sentiment: decode JSON post messages, set malformed ones aside, score
and label the text, and summarise by location.

:func:`sentiment_results` is the one ``DataFrame -> DataFrame`` transform
shared by the batch jobs here and the streaming jobs in
:mod:`kestrel.streaming.sentiment`; it is stateless, so a stream and a batch
over the same messages give the same rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StringType, StructField, StructType, TimestampType

from kestrel.config import new_work_path
from kestrel.functions.json_messages import POST_FIELDS, encode_post, is_json_object, parse_post
from kestrel.functions.sentiment import sentiment_label, sentiment_score
from kestrel.functions.times import hour_start_utc, parse_iso_datetime
from kestrel.functions.word_scores import word_list_score
from kestrel.sources.tables import read_table, write_table
from kestrel.sources.topics import distinct_messages

POST_TOPIC = "post_messages"
WORD_LIST = "sentiment_lexicon"

RESULTS_SCHEMA = StructType([
    StructField("USER_NAME", StringType()),
    StructField("TWEET_TEXT", StringType()),
    StructField("LOCATION", StringType()),
    StructField("TWEET_TIMESTAMP", TimestampType()),
    StructField("SENTIMENT_SCORE", DoubleType()),
    StructField("PROCESSED_AT", TimestampType()),
])
RESULT_COLUMNS = [f.name for f in RESULTS_SCHEMA.fields]


def parse_messages(messages: DataFrame) -> DataFrame:
    """Messages with the parsed post fields, ``is_valid`` and the raw text.

    A value that is not one JSON object keeps its row with all four fields
    NULL.
    """
    text = F.col("value").cast("string")
    with_text = messages.select("partition", "offset", F.col("timestamp").alias("kafka_timestamp"),
                                text.alias("raw_text"))
    parsed = with_text.withColumn("_post", parse_post(F.col("raw_text")))
    valid = is_json_object(F.col("raw_text"), F.col("_post"))
    return parsed.select(
        "partition", "offset", "kafka_timestamp", "raw_text", valid.alias("is_valid"),
        *[F.when(valid, F.col("_post")["value"][f]).alias(f) for f in POST_FIELDS])


MALFORMED_POLICIES = ("PERMISSIVE", "DROPMALFORMED", "FAILFAST")


def decode_posts(messages: DataFrame, mode: str = "PERMISSIVE") -> DataFrame:
    """Distinct messages decoded to the four string fields plus ``posted_at``.

    ``mode`` decides what happens to a value that is not one JSON object:
    PERMISSIVE keeps it as an all-NULL row, DROPMALFORMED leaves it out (a
    valid ``{}`` stays), FAILFAST stops the job with an error naming the
    message.
    """
    if mode not in MALFORMED_POLICIES:
        raise ValueError(f"mode must be one of {MALFORMED_POLICIES}")
    parsed = parse_messages(distinct_messages(messages))
    if mode == "DROPMALFORMED":
        parsed = parsed.filter(F.col("is_valid"))
    elif mode == "FAILFAST":
        failure = F.raise_error(F.format_string(
            "malformed post message at partition %d offset %d",
            F.col("partition"), F.col("offset")))
        parsed = parsed.withColumn(
            "user", F.when(F.col("is_valid"), F.col("user")).otherwise(failure.cast("string")))
    return parsed.select("partition", "offset", *POST_FIELDS,
                         parse_iso_datetime(F.col("timestamp")).alias("posted_at"))


def post_score(spark: SparkSession, data_dir: str) -> Column:
    """The score of a decoded post's ``text`` by the word list table."""
    return word_list_score(F.col("text"), read_table(spark, data_dir, WORD_LIST))["score"]


def sentiment_results(messages: DataFrame, score: Column | None = None,
                      keep_identity: bool = False,
                      processed_at: Column | None = None) -> DataFrame:
    """Result rows: USER_NAME, TWEET_TEXT, LOCATION, TWEET_TIMESTAMP,
    SENTIMENT_SCORE, PROCESSED_AT.

    ``score`` is a column over the post's ``text``, such as :func:`post_score`; without one, a
    small built-in word list is used.
    PROCESSED_AT is the time of the micro-batch or query
    (``current_timestamp()``) unless ``processed_at`` supplies a clock, as
    tests do to get fixed output.  The input must already hold each message
    once (a batch dedupes first; a stream reads a log with unique offsets and
    dedupes each micro-batch).
    """
    parsed = parse_messages(messages)
    identity = ["partition", "offset"] if keep_identity else []
    return parsed.select(
        *identity,
        F.col("user").alias("USER_NAME"), F.col("text").alias("TWEET_TEXT"),
        F.col("location").alias("LOCATION"),
        parse_iso_datetime(F.col("timestamp")).alias("TWEET_TIMESTAMP"),
        (score if score is not None else sentiment_score(F.col("text"))).alias("SENTIMENT_SCORE"),
        (processed_at if processed_at is not None else F.current_timestamp())
        .alias("PROCESSED_AT"))


def posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The post topic table (one row per delivered message)."""
    return read_table(spark, data_dir, POST_TOPIC)


def post_json_decode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode each distinct post message; malformed ones stay as all-NULL rows."""
    return decode_posts(posts(spark, data_dir))


def post_lexicon_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every post with the word list table: its sentiment words and score."""
    scored = word_list_score(F.col("text"), read_table(spark, data_dir, WORD_LIST))
    return (decode_posts(posts(spark, data_dir)).select("partition", "offset", scored.alias("scored"))
            .select("partition", "offset", "scored.hits", "scored.score"))


def malformed_posts(messages: DataFrame) -> DataFrame:
    parsed = parse_messages(distinct_messages(messages))
    return parsed.filter(~F.col("is_valid")).select("partition", "offset", "raw_text",
                                                    "kafka_timestamp")


def post_malformed_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Messages that are not one valid JSON object, written to their own table."""
    path = new_work_path(spark, "post_quarantine")
    write_table(malformed_posts(posts(spark, data_dir)), path)
    return spark.read.parquet(path)


def post_json_encode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decoded posts (with at least one field) re-encoded as UTF-8 JSON values."""
    decoded = decode_posts(posts(spark, data_dir))
    any_field = F.lit(False)
    for f in POST_FIELDS:
        any_field = any_field | F.col(f).isNotNull()
    return decoded.filter(any_field).select("partition", "offset", encode_post().alias("value"))


def scored_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The result row of each distinct post, with its partition and offset."""
    return sentiment_results(distinct_messages(posts(spark, data_dir)), post_score(spark, data_dir), keep_identity=True)


def post_sentiment_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compound sentiment score of each distinct post's text."""
    return scored_posts(spark, data_dir).select(
        "partition", "offset", "TWEET_TEXT", "SENTIMENT_SCORE")


def post_sentiment_label(spark: SparkSession, data_dir: str,
                         threshold: float = 0.05) -> DataFrame:
    """Positive / negative / neutral label of each distinct post."""
    return scored_posts(spark, data_dir).select(
        "partition", "offset", "TWEET_TEXT", "SENTIMENT_SCORE",
        sentiment_label(F.col("SENTIMENT_SCORE"), threshold).alias("SENTIMENT_LABEL"))


def normalized_location(col: str = "LOCATION"):
    """Trimmed (Unicode white space) and lower-cased location text."""
    trimmed = F.regexp_replace(F.col(col), r"^[\s\p{Z}]+|[\s\p{Z}]+$", "")
    return F.lower(trimmed)


def location_summary(results: DataFrame) -> DataFrame:
    loc = normalized_location()
    return (results.select(loc.alias("location"), "SENTIMENT_SCORE")
            .filter(F.col("location").isNotNull() & (F.col("location") != ""))
            .groupBy("location").agg(F.count(F.lit(1)).alias("post_count"),
                                     F.avg("SENTIMENT_SCORE").alias("avg_sentiment")))


def location_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Posts and average sentiment per normalised location."""
    return location_summary(scored_posts(spark, data_dir))


def hourly_sentiment_trend(spark: SparkSession, data_dir: str,
                           threshold: float = 0.05) -> DataFrame:
    """Per UTC hour of post time: posts, average score and how many posts are
    positive, negative and neutral, for a sentiment trend line."""
    scored = scored_posts(spark, data_dir).filter(F.col("TWEET_TIMESTAMP").isNotNull())
    label = sentiment_label(F.col("SENTIMENT_SCORE"), threshold)
    return (scored.select(hour_start_utc(F.col("TWEET_TIMESTAMP")).alias("hour_start"),
                          "SENTIMENT_SCORE", label.alias("_label"))
            .groupBy("hour_start").agg(
                F.count(F.lit(1)).alias("posts"),
                F.avg("SENTIMENT_SCORE").alias("avg_sentiment"),
                F.count_if(F.col("_label") == "positive").alias("positive_posts"),
                F.count_if(F.col("_label") == "negative").alias("negative_posts"),
                F.count_if(F.col("_label") == "neutral").alias("neutral_posts")))


# ---------------------------------------------------------------- plain SQL statements
# The decoding jobs in plain SQL (DuckDB dialect); the tests run them against
# the Spark jobs.

_VALID_OBJECT = ("CASE WHEN json_valid(decode(value)) "
                 "THEN json_type(decode(value)) = 'OBJECT' ELSE false END")
_ISO = r"'^\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}(:\d{2}(\.\d{1,9})?)?(Z|[+-]\d{2}(:?\d{2})?)?$'"

POST_MALFORMED_QUARANTINE_SQL = f"""
SELECT "partition", "offset", decode(value) AS raw_text, "timestamp" AS kafka_timestamp
FROM (SELECT DISTINCT "partition", "offset", value, "timestamp" FROM post_messages)
WHERE NOT {_VALID_OBJECT}
"""

POST_JSON_DECODE_SQL = f"""
WITH m AS (
  SELECT "partition", "offset", decode(value) AS v, {_VALID_OBJECT} AS ok
  FROM (SELECT DISTINCT "partition", "offset", value FROM post_messages)),
f AS (
  SELECT "partition", "offset",
         CASE WHEN ok THEN json_extract_string(v, '$.user') END AS "user",
         CASE WHEN ok THEN json_extract_string(v, '$.text') END AS text,
         CASE WHEN ok THEN json_extract_string(v, '$.location') END AS location,
         CASE WHEN ok THEN json_extract_string(v, '$.timestamp') END AS "timestamp"
  FROM m)
SELECT *, CASE WHEN regexp_matches("timestamp", {_ISO})
               THEN TRY_CAST("timestamp" AS TIMESTAMPTZ) END AS posted_at
FROM f
"""
