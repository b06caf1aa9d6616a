"""Profiling operators on small hand-built tables, and the scalable ordered
operators against plain Python."""

import random

import numpy as np
import pandas as pd
import pytest
from hypothesis import given, settings, strategies as st
from pyspark.sql import functions as F

from kestrel.operators import profile, quantiles
from kestrel.operators.ordering import row_at_position, top_n, with_global_position
from kestrel.operators.quality import between_rule, not_null_rule, rejected_rows, suite_report
from kestrel.operators.quantiles import column_quantiles, exact_quantiles
from kestrel.operators.relational import lookup_join

# A six-row workout log with one missing Maxpulse and one missing Calories.
WORKOUTS = [(60, 110, 130.0, 409.0), (60, 117, 145.0, 479.0), (60, 103, 135.0, 340.0),
            (45, 109, 175.0, 282.0), (45, 117, None, 406.0), (60, 102, 127.0, None)]
WORKOUT_SCHEMA = "Duration long, Pulse long, Maxpulse double, Calories double"


@pytest.fixture
def workouts(spark):
    return spark.createDataFrame(WORKOUTS, WORKOUT_SCHEMA)


def test_missing_value_profile(workouts):
    assert profile.drop_null_rows(workouts).count() == 4
    assert profile.rows_with_nulls(workouts).collect()[0].asDict() == {
        "rows_with_nulls": 2, "total_rows": 6}
    assert profile.first_null_column(workouts).collect()[0][0] == "Maxpulse"
    counts = {r.column_name: r.null_count for r in profile.null_counts(workouts).collect()}
    assert counts == {"Duration": 0, "Pulse": 0, "Maxpulse": 1, "Calories": 1}


def test_first_null_column_none(spark):
    # A four-row employee table without any missing value.
    df = spark.createDataFrame([("harsh", "12"), ("tushar", "10"), ("vaibhavi", "20"),
                                ("jack", "45")], "employee string, department string")
    assert profile.first_null_column(df).collect()[0][0] is None


def test_impute_mean_and_modes(workouts):
    filled = profile.impute_mean(workouts, ["Maxpulse", "Calories"]).collect()
    assert filled[4].Maxpulse == pytest.approx(142.4)
    assert filled[5].Calories == pytest.approx(383.2)
    assert filled[0].Maxpulse == 130.0
    modes = profile.column_modes(workouts, "Calories").collect()
    assert [r.Calories for r in modes] == [282.0, 340.0, 406.0, 409.0, 479.0]
    assert {r.frequency for r in modes} == {1}


def test_nan_counts_as_missing(spark):
    df = spark.createDataFrame([(1.0,), (float("nan"),), (None,)], "x double")
    assert profile.rows_with_nulls(df).collect()[0].rows_with_nulls == 2
    assert profile.drop_null_rows(df).count() == 1


def test_table_info_types(workouts):
    info = profile.table_info(workouts).orderBy("position").collect()
    assert [(r.column_name, r.data_type, r.non_null_count, r.row_count) for r in info] == [
        ("Duration", "bigint", 6, 6), ("Pulse", "bigint", 6, 6),
        ("Maxpulse", "double", 5, 6), ("Calories", "double", 5, 6)]


def test_rule_suite_hand_case(spark):
    # Speeds made up for the test, on and around the rule bounds.
    speeds = spark.createDataFrame([(0.0, 1), (120.0, 1), (120.01, 1), (-15.0, 1), (None, None)],
                                   "speed double, driver int")
    rules = [between_rule("speed", 0, 120), not_null_rule("driver")]
    report = suite_report(speeds, rules).orderBy("rule_order").collect()
    assert [r.unexpected_count for r in report] == [2, 1]
    assert all(not r.suite_success for r in report)
    rejected = rejected_rows(speeds, rules).collect()
    assert sorted(r.failed_rules for r in rejected) == ["speed", "speed", "speed,driver"]


@settings(max_examples=15, deadline=None)
@given(st.lists(st.integers(min_value=-5, max_value=5), min_size=1, max_size=60),
       st.integers(min_value=0, max_value=40))
def test_exact_quantiles_match_numpy(spark, values, hot_copies):
    # A hot value repeated many times exercises ranks that span one frequency row.
    data = [("a", float(v)) for v in values] + [("b", 2.5)] * (hot_copies + 1) + [("b", -1.0)]
    df = spark.createDataFrame(data, "g string, v double")
    got = {(r.g, r.probability): r.quantile
           for r in exact_quantiles(df, "g", "v", [0.25, 0.5, 0.75]).collect()}
    for g in ("a", "b"):
        arr = np.array([v for k, v in data if k == g])
        for q in (0.25, 0.5, 0.75):
            assert got[(g, q)] == pytest.approx(float(np.percentile(arr, q * 100)), abs=1e-12)


def test_global_position_matches_sort(spark):
    rnd = random.Random(7)
    rows = [(rnd.randint(0, 50), f"k{i:04d}") for i in range(2000)]
    df = spark.createDataFrame(rows, "n int, key string").repartition(7)
    got = with_global_position(df, [F.col("n").desc(), F.col("key").asc()], "pos").collect()
    expected = sorted(rows, key=lambda r: (-r[0], r[1]))
    assert sorted((r.pos, r.n, r.key) for r in got) == [
        (i + 1, n, k) for i, (n, k) in enumerate(expected)]


def test_top_n_and_position(spark):
    df = spark.createDataFrame([(i, float(i % 7)) for i in range(100)], "id int, v double")
    top = top_n(df, [F.col("v").desc(), F.col("id").asc()], 3, position_col="p").collect()
    assert [(r.p, r.id) for r in top] == [(1, 6), (2, 13), (3, 20)]
    at = row_at_position(df, [F.col("id").asc()], 42).collect()
    assert [r.id for r in at] == [42]
    assert row_at_position(df, [F.col("id").asc()], 100).count() == 0


def test_lookup_join_falls_back_to_shuffle_beyond_bound(spark):
    facts = spark.createDataFrame([(1,), (2,), (3,)], "k int")
    dim = spark.createDataFrame([(1, "a"), (2, "b")], "id int, name string")
    small = lookup_join(facts, dim, "k", "id")
    assert "Broadcast" in small._jdf.queryExecution().executedPlan().toString()
    big = lookup_join(facts, dim, "k", "id", max_broadcast_rows=1)
    assert sorted((r.k, r.name) for r in big.collect()) == [(1, "a"), (2, "b"), (3, None)]


def test_deep_row_position_uses_global_numbering(spark, monkeypatch):
    from kestrel.operators import ordering
    monkeypatch.setattr(ordering, "TOP_K_POSITION_LIMIT", 10)
    df = spark.createDataFrame([(i,) for i in range(500)], "id int").repartition(5)
    assert [r.id for r in ordering.row_at_position(df, [F.col("id").desc()], 123).collect()] == [376]
    assert ordering.row_at_position(df, [F.col("id").desc()], 500).count() == 0


def test_describe_with_timestamps(spark):
    import datetime as dt
    # Made-up pickups one minute apart, plus one missing time.
    rows = [(dt.datetime(2024, 3, 1, 0, m), float(m)) for m in range(5)] + [(None, 9.0)]
    df = spark.createDataFrame(rows, "pickup timestamp_ntz, fare double")
    out = {r.column_name: r for r in profile.describe(df, include_timestamps=True).collect()}
    assert set(out) == {"fare", "pickup"}
    start = dt.datetime(2024, 3, 1).replace(tzinfo=dt.timezone.utc).timestamp()
    p = out["pickup"]
    assert p["count"] == 5 and p.std is None
    assert (p["min"], p.p50, p["max"]) == (start, start + 120, start + 240)
    assert out["fare"].std is not None
    assert "pickup" not in {r.column_name for r in profile.describe(df).collect()}


@pytest.mark.parametrize("gathered", [5, 10_000])
def test_column_quantiles_match_numpy(spark, monkeypatch, gathered):
    """Values made up for the test: heavy repeats, few values, columns without values."""
    monkeypatch.setattr(quantiles, "GATHERED_VALUES", gathered)
    rng = np.random.default_rng(3)
    n = 40_000
    columns = {"smooth": rng.normal(size=n), "repeats": np.where(rng.random(n) < 0.4, 0.5, rng.random(n)),
               "few": rng.integers(0, 3, n).astype(float), "one": np.full(n, 7.0), "wide": rng.normal(size=n) * 1e300}
    df = spark.createDataFrame(pd.DataFrame(columns)).repartition(7).withColumn("none", F.lit(None).cast("double"))
    got = column_quantiles(df, {c: F.col(c) for c in df.columns}, [0.0, 0.1, 0.25, 0.5, 0.75, 1.0])
    assert got.pop("none") == [None] * 6
    for name, values in columns.items():
        assert got[name] == np.quantile(values, [0.0, 0.1, 0.25, 0.5, 0.75, 1.0]).tolist(), name
    for size in (1, 2, 3, 4, 5):
        few = spark.createDataFrame([(float(v),) for v in range(size)], "v double")
        assert column_quantiles(few, {"v": F.col("v")}, [0.25, 0.5])["v"] == np.quantile(range(size), [0.25, 0.5]).tolist()
