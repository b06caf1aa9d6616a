"""Post decoding, quarantine, encoding and sentiment scoring."""

import json
import math

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from conftest import data_dir
from kestrel.functions.json_messages import is_json_object, parse_post
from kestrel.functions.sentiment import SentimentRules, sentiment_label, sentiment_score
from kestrel.plans import posts

SCALES = ["sf0.001", "odd"]
FIELDS = ["user", "text", "location", "timestamp"]


def _reject_constant(name):
    raise ValueError(name)


def brute_decode(folder):
    """(partition, offset) -> dict of fields, or None when not one JSON object."""
    out = {}
    for m in pq.read_table(f"{folder}/post_messages.parquet").to_pylist():
        key = (m["partition"], m["offset"])
        if key in out:
            continue
        try:
            obj = json.loads(m["value"].decode("utf-8"), parse_constant=_reject_constant)
        except (ValueError, UnicodeDecodeError):
            obj = None
        out[key] = obj if isinstance(obj, dict) else None
    return out


@pytest.mark.parametrize("scale", SCALES)
def test_decode_and_quarantine_match_json_parser(spark, scale):
    folder = data_dir(scale)
    expected = brute_decode(folder)
    got = {(r.partition, r.offset): r for r in posts.post_json_decode(spark, folder).collect()}
    assert set(got) == set(expected)
    for key, obj in expected.items():
        for f in FIELDS:
            want = None if obj is None else obj.get(f)
            if want is None or isinstance(want, str):
                assert getattr(got[key], f) == want, (key, f)
    quarantined = {(r.partition, r.offset)
                   for r in posts.post_malformed_quarantine(spark, folder).collect()}
    assert quarantined == {k for k, v in expected.items() if v is None}


@pytest.mark.parametrize("scale", SCALES)
def test_encode_round_trip(spark, scale):
    folder = data_dir(scale)
    decoded = {(r.partition, r.offset): r for r in posts.post_json_decode(spark, folder).collect()}
    encoded = posts.post_json_encode(spark, folder).collect()
    assert len(encoded) == sum(any(getattr(r, f) is not None for f in FIELDS)
                               for r in decoded.values())
    for r in encoded:
        obj = json.loads(bytes(r.value).decode("utf-8"))
        src = decoded[(r.partition, r.offset)]
        assert {f: obj.get(f) for f in FIELDS} == {f: getattr(src, f) for f in FIELDS}


def test_malformed_shapes(spark):
    # Made-up message values covering each malformed shape.
    values = ['{"user": "a", "text": "good"}', '{user: "a"}', '{"user": "a"', '', '{}',
              '[{"user": "a"}]', '"text"', "{'user': 'a'}", '{"user": "a", "lang": "en"}',
              '  {"text": "padded"}  ']
    df = (spark.createDataFrame([(i, v.encode()) for i, v in enumerate(values)],
                                "offset long, value binary")
          .withColumn("partition", F.lit(0)).withColumn("timestamp", F.current_timestamp()))
    valid = {r.offset: r.is_valid for r in posts.parse_messages(df).collect()}
    assert [valid[i] for i in range(len(values))] == [
        True, False, False, False, True, False, False, False, True, True]


def score(spark, texts, rules=None):
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    return [r[0] for r in df.select(sentiment_score(F.col("t"), rules)).collect()]


def test_sentiment_rules(spark):
    # Short posts made up for the test.
    good, very, neg, caps, bang, but, empty, null, blank, neutral = score(spark, [
        "the ride was good", "the ride was very good", "the ride was not good",
        "the ride was GOOD", "the ride was good!!", "good driver but bad traffic", "", None,
        "   ", "the car arrived at noon"])
    assert 0 < good < very
    assert neg < 0
    assert caps > good and bang > good
    assert but < 0
    assert empty == null == blank == neutral == 0.0
    assert score(spark, ["I hate this app"])[0] < 0 < score(spark, ["I love this city"])[0]


def test_sentiment_lexicon_is_a_parameter(spark):
    rules = SentimentRules(lexicon={"zorp": 2.0})
    assert score(spark, ["zorp", "good"], rules) == [pytest.approx(2 / math.sqrt(4 + 15)), 0.0]


@pytest.mark.parametrize("scale", ["sf0.001"])
def test_scores_bounded_deterministic_and_labelled(spark, scale):
    folder = data_dir(scale)
    rows = posts.post_sentiment_label(spark, folder).collect()
    by_text = {}
    for r in rows:
        assert -1.0 <= r.SENTIMENT_SCORE <= 1.0
        if r.TWEET_TEXT is None or r.TWEET_TEXT == "":
            assert r.SENTIMENT_SCORE == 0.0
        assert by_text.setdefault(r.TWEET_TEXT, r.SENTIMENT_SCORE) == r.SENTIMENT_SCORE
        want = ("positive" if r.SENTIMENT_SCORE >= 0.05 else
                "negative" if r.SENTIMENT_SCORE <= -0.05 else "neutral")
        assert r.SENTIMENT_LABEL == want


def test_location_groups(spark):
    folder = data_dir("odd")
    scored = posts.post_sentiment_score(spark, folder)
    decoded = posts.post_json_decode(spark, folder)
    rows = decoded.join(scored, ["partition", "offset"]).collect()
    groups = {}
    for r in rows:
        if r.location is None or not r.location.strip():
            continue
        groups.setdefault(r.location.strip().lower(), []).append(r.SENTIMENT_SCORE)
    got = {r.location: (r.post_count, r.avg_sentiment)
           for r in posts.location_sentiment(spark, folder).collect()}
    assert set(got) == set(groups)
    for k, v in groups.items():
        assert got[k][0] == len(v)
        assert got[k][1] == pytest.approx(sum(v) / len(v))


def test_scoring_never_runs_python_per_row(spark):
    plan = lambda df: df._jdf.queryExecution().executedPlan().toString()
    # The built-in words are a column expression; the word list table is scored in Arrow batches.
    built_in = plan(posts.sentiment_results(posts.posts(spark, data_dir("sf0.001"))))
    assert "Python" not in built_in and "ArrowEval" not in built_in
    by_table = plan(posts.post_sentiment_score(spark, data_dir("sf0.001")))
    assert "ArrowEvalPython" in by_table and "BatchEvalPython" not in by_table


def test_malformed_policies(spark):
    # Made-up messages: one valid, one empty object, one with an unquoted key.
    df = (spark.createDataFrame([(0, b'{"text": "good"}'), (1, b"{}"), (2, b"{text: bad}")],
                                "offset long, value binary")
          .withColumn("partition", F.lit(0)).withColumn("timestamp", F.current_timestamp()))
    assert posts.decode_posts(df, "PERMISSIVE").count() == 3
    assert sorted(r.offset for r in posts.decode_posts(df, "DROPMALFORMED").collect()) == [0, 1]
    with pytest.raises(Exception, match="malformed post message at partition 0 offset 2"):
        posts.decode_posts(df, "FAILFAST").collect()
    with pytest.raises(ValueError):
        posts.decode_posts(df, "LENIENT")


def test_processing_time_clock_is_injectable(spark):
    import datetime as dt
    df = (spark.createDataFrame([(0, b'{"text": "good"}')], "offset long, value binary")
          .withColumn("partition", F.lit(0)).withColumn("timestamp", F.current_timestamp()))
    fixed = F.lit(dt.datetime(2024, 3, 1, 12, 0)).cast("timestamp")
    row = posts.sentiment_results(df, processed_at=fixed).collect()[0]
    assert row.PROCESSED_AT == dt.datetime(2024, 3, 1, 12, 0)


def test_hourly_sentiment_trend(spark):
    folder = data_dir("odd")
    results = posts.scored_posts(spark, folder).filter(
        F.col("TWEET_TIMESTAMP").isNotNull()).collect()
    groups = {}
    for r in results:
        hour = r.TWEET_TIMESTAMP.replace(minute=0, second=0, microsecond=0)
        groups.setdefault(hour, []).append(r.SENTIMENT_SCORE)
    got = {r.hour_start: r for r in posts.hourly_sentiment_trend(spark, folder).collect()}
    assert set(got) == set(groups)
    for hour, scores in groups.items():
        g = got[hour]
        assert g.posts == len(scores) == g.positive_posts + g.negative_posts + g.neutral_posts
        assert g.positive_posts == sum(s >= 0.05 for s in scores)
        assert g.avg_sentiment == pytest.approx(sum(scores) / len(scores))


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("job", ["post_json_decode", "post_malformed_quarantine"])
def test_job_matches_sql(spark, scale, job):
    from helpers import assert_same_rows, duckdb_over
    folder = data_dir(scale)
    got = getattr(posts, job)(spark, folder).toPandas()
    expected = duckdb_over(folder).execute(getattr(posts, f"{job.upper()}_SQL")).df()
    assert_same_rows(got, expected)


def test_long_text_is_scored_whole(spark):
    # A made-up post of about 60,000 characters whose only opinion word is last.
    filler = " ".join(["the car arrived at the station today"] * 1600)
    texts = [filler + " terrible", filler]
    scores = score(spark, texts)
    assert scores[0] < 0 and scores[1] == 0.0


def test_location_normalisation_unicode_space(spark):
    # Made-up locations padded with no-break and em spaces, in mixed case.
    df = spark.createDataFrame([(" Salwexport ", 0.5), ("salwexport", -0.5),
                                ("  SALWEXPORT ", 0.0), (" ", 1.0), (None, 1.0)],
                               "LOCATION string, SENTIMENT_SCORE double")
    rows = posts.location_summary(df).collect()
    assert [(r.location, r.post_count, r.avg_sentiment) for r in rows] == [("salwexport", 3, 0.0)]


def test_only_one_complete_object_is_valid(spark):
    # Message texts made up for the test.
    texts = {'{"user":"a"}': True, "{}": True, ' \n{"text":"x"} ': True, '{"user":"a"} junk}': False,
             '{"user":"a"}{"user":"b"}': False, '{"user":"a"},{"user":"b"}': False, '{"user":"a"}}': False,
             "{}] {}": False, "[{}]": False, '"{}"': False, "": False, "{": False}
    rows = spark.createDataFrame([(t,) for t in texts], "t string")
    got = rows.select("t", is_json_object(F.col("t"), parse_post(F.col("t"))).alias("ok")).collect()
    assert {r.t: r.ok for r in got} == texts
