"""Trip jobs against their plain-SQL statements (run in DuckDB), plus the
hand-worked cases of the trip metrics."""

import datetime as dt

import pytest
from hypothesis import given, settings, strategies as st
from pyspark.sql import functions as F

from conftest import data_dir
from helpers import assert_same_rows, duckdb_over
from kestrel.functions import trips as tf
from kestrel.plans import trips

ORACLE_JOBS = [
    "trip_column_scan", "positive_fare_trips", "valid_trips", "trip_by_id", "trip_by_position",
    "top_fares", "trip_min_rows_check", "trip_quality_report", "trip_describe",
    "trip_null_counts", "trip_table_info", "trip_rows_with_nulls", "trip_first_null_column",
    "trip_drop_null_rows", "trip_impute_mean", "passenger_count_modes", "pickup_hour_counts",
    "pickup_hour_value_counts", "pickup_hour_nonnull_counts", "trip_derived_metrics",
    "trip_class_counts", "trip_hourly_stats", "driver_earnings", "trips_with_zones",
    "trips_in_locations", "borough_hourly_revenue", "trip_zone_quality",
]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("job", ORACLE_JOBS)
def test_job_matches_sql(spark, scale, job):
    folder = data_dir(scale)
    got = getattr(trips, job)(spark, folder).toPandas()
    expected = duckdb_over(folder).execute(getattr(trips, f"{job.upper()}_SQL")).df()
    assert_same_rows(got, expected, rel=1e-9)


def test_describe_approx_within_rank_error(spark):
    folder = data_dir("sf0.01")
    approx = {r.column_name: r for r in trips.trip_describe_approx(spark, folder).collect()}
    df = trips.trips(spark, folder).toPandas()
    for name, row in approx.items():
        values = df[name].dropna().sort_values().to_numpy()
        n = len(values)
        assert row["count"] == n
        for q, got in ((0.25, row.p25), (0.5, row.p50), (0.75, row.p75)):
            ranks = [i for i, v in enumerate(values) if v == got]
            assert ranks, (name, q, got)
            assert min(abs(r - q * (n - 1)) for r in ranks) <= 0.01 * n
        assert row.p25 <= row.p50 <= row.p75


def test_min_rows_check_raises_below_minimum(spark):
    with pytest.raises(Exception, match="fewer than the required"):
        trips.trip_min_rows_check(spark, data_dir("sf0.001"), min_rows=10_000).collect()
    assert trips.trip_min_rows_check(spark, data_dir("sf0.001"), min_rows=452).collect()[0][0] == 452


def test_column_scan_cap(spark):
    folder = data_dir("sf0.01")
    assert trips.trip_column_scan(spark, folder, cap=7).count() == 7
    assert trips.trip_column_scan(spark, folder, cap=0).count() == trips.trips(spark, folder).count()


def test_trip_metric_hand_cases(spark):
    rows = [(20.5, 10.0), (0.0, 10.0), (-5.0, 10.0), (None, 10.0), (float("nan"), 1.0),
            (10.0, None)]
    df = spark.createDataFrame(rows, "fare_amount double, tip_amount double")
    out = df.select(tf.tip_percentage().alias("p"), tf.tip_percentage_guarded().alias("g")).collect()
    assert [r.p for r in out] == [48.78, None, -200.0, None, None, None]
    assert [r.g for r in out] == [48.78, 0.0, 0.0, None, None, None]


def test_speed_and_class_hand_cases(spark):
    t0 = dt.datetime(2024, 3, 1, 12, 0)
    rows = [(t0, t0, 3.0), (t0, t0 + dt.timedelta(minutes=30), 3.0),
            (t0, t0 - dt.timedelta(minutes=30), 3.0)]
    df = spark.createDataFrame(rows, "tpep_pickup_datetime timestamp_ntz, "
                                     "tpep_dropoff_datetime timestamp_ntz, trip_distance double")
    speeds = [r[0] for r in df.select(tf.trip_speed_mph()).collect()]
    assert speeds == [None, 6.0, -6.0]
    classes = spark.createDataFrame([(x,) for x in [0.99, 1.0, 5.0, 7.5, 20.0, None]],
                                    "trip_distance double")
    assert [r[0] for r in classes.select(tf.classify_trip()).collect()] == [
        "very short", "medium", "long", "long", "very_long", None]


def test_earnings_hand_case(spark):
    df = spark.createDataFrame([(1, 100.0), (2, 200.0)], "driver_id int, fare_amount double")
    out = df.select("driver_id", tf.earnings_after_commission().alias("e")).collect()
    assert [r.e for r in out] == [75.0, 150.0]


def test_filters_reach_the_scan(spark):
    spark.conf.set("spark.sql.maxMetadataStringLength", "10000")
    plan = trips.valid_trips(spark, data_dir("sf0.01"))._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [IsNotNull(fare_amount), IsNotNull(trip_distance)" in plan
    assert "GreaterThan(fare_amount,0.0)" in plan
    assert "GreaterThan(passenger_count,0)" in plan


def test_zone_lookup_is_broadcast(spark):
    plan = trips.trips_with_zones(spark, data_dir("sf0.01"))._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastHashJoin" in plan or "BroadcastExchange" in plan


def test_top_fares_is_a_top_k(spark):
    plan = trips.top_fares(spark, data_dir("sf0.01"))._jdf.queryExecution().executedPlan().toString()
    assert "TakeOrderedAndProject" in plan


money = st.one_of(st.none(), st.just(float("nan")), st.just(0.0),
                  st.floats(min_value=-500, max_value=500, allow_nan=False).map(lambda x: round(x, 2)))


@settings(max_examples=10, deadline=None)
@given(st.lists(st.tuples(money, money), min_size=1, max_size=40))
def test_tip_percentage_matches_numpy(spark, pairs):
    import numpy as np
    df = spark.createDataFrame(pairs, "fare_amount double, tip_amount double")
    got = [r[0] for r in df.select(tf.tip_percentage()).collect()]
    for (fare, tip), value in zip(pairs, got):
        f = np.nan if fare is None else fare
        t = np.nan if tip is None else tip
        expected = np.nan if (f == 0 or np.isnan(f) or np.isnan(t)) else np.round(t / f * 100, 2)
        if np.isnan(expected):
            assert value is None
        else:
            assert value == expected
