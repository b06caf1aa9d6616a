"""Busy time of drivers against SQL over whole days, and on trips made up for the tests."""

import datetime

import pytest

from conftest import data_dir
from helpers import assert_same_rows, duckdb_over
from kestrel.plans import utilisation


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_driver_busy_time(spark, folder):
    got = utilisation.driver_busy_time(spark, data_dir(folder)).toPandas()
    expected = duckdb_over(data_dir(folder)).sql(utilisation.DRIVER_BUSY_TIME_SQL).df()
    assert_same_rows(got, expected.assign(trip_date=expected["trip_date"].dt.date))
    assert (got["overlap_seconds"] <= got["busy_seconds"]).all() and (got["busy_seconds"] <= 86_400).all()


def test_overlaps_midnight_and_empty_trips(spark):
    hour = utilisation.HOUR_MICROS
    trips = [(17, 22, 25.5), (17, 23.5, 24), (17, 24, 24.5), (17, 3, 3), (17, 5, 4), (None, 1, 2), (4, -1, -0.5), (4, 10, 11), (4, 11, 12)]
    rows = spark.createDataFrame([(d, int(a * hour), int(b * hour)) for d, a, b in trips], "driver_id int, start long, end long")
    day = lambda n: datetime.date(1970, 1, 1) + datetime.timedelta(n)
    assert sorted(map(tuple, utilisation.busy_time(rows).collect())) == [
        (4, day(-1), 1, 1800.0, 0.0, 1), (4, day(0), 2, 7200.0, 0.0, 1),
        (17, day(0), 2, 7200.0, 1800.0, 2), (17, day(1), 2, 5400.0, 1800.0, 2)]
    assert utilisation.busy_time(rows.limit(0)).count() == 0
