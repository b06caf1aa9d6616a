"""Sessions and impossible jumps against plain Python, on pings made up for the tests."""

import collections
import math
import random
from datetime import datetime, timedelta

import pandas as pd
import pytest

from conftest import data_dir
from kestrel.plans import fleet, movement

START = datetime(2024, 3, 1, 22, 50)


def miles(a, b):
    (la, lo), (lb, lp) = [(math.radians(p[4]), math.radians(p[5])) for p in (a, b)]
    h = math.sin((lb - la) / 2) ** 2 + math.cos(la) * math.cos(lb) * math.sin((lp - lo) / 2) ** 2
    return 2 * 3958.8 * math.asin(min(1, math.sqrt(h)))


@pytest.fixture(scope="module")
def rows():
    """Many hours of one busy driver and a few others, with ties, gaps at the limit and a missing time."""
    rng, out, now = random.Random(4), [], collections.defaultdict(lambda: START)
    for offset in range(600):
        driver = rng.choice([17, 17, 17, 17, 3, 4])
        now[driver] += timedelta(seconds=rng.choice([0, 1.5, 60, 600, 1800, 1800.5, 7500]))
        out.append((driver, now[driver], offset % 3, offset, 40 + rng.choice([0.5, 0.5, rng.random()]), -74.0))
    return out + [(9, START, 0, 1000, 41.0, -74.0), (9, None, 0, 1001, 41.0, -73.0)]


@pytest.fixture(scope="module")
def pings(spark, rows):
    schema = "driver_id int, ping_timestamp timestamp, partition int, offset bigint, latitude double, longitude double"
    shuffled = random.Random(1).sample(rows, len(rows))
    return spark.createDataFrame(shuffled, schema)


def by_driver(rows):
    found = collections.defaultdict(list)
    for row in sorted((r for r in rows if r[1] is not None), key=lambda r: r[1:4]):
        found[row[0]].append(row)
    return found


def test_gap_sessions(pings, rows):
    expected = {}
    for driver, own in by_driver(rows).items():
        sessions = []
        for row in own:
            if not sessions or (row[1] - sessions[-1][-1][1]).total_seconds() > 1800:
                sessions.append([])
            sessions[-1].append(row)
        for s in sessions:
            expected[driver, s[0][1]] = (s[-1][1], len(s), (s[-1][1] - s[0][1]).total_seconds(),
                                         pytest.approx(sum(map(miles, s, s[1:])), abs=1e-9))
    got = movement.gap_sessions(pings).collect()
    assert len(got) == len(expected)
    assert {(r.driver_id, r.session_start): (r.session_end, r.ping_count, r.duration_seconds, r.distance_miles)
            for r in got} == expected
    assert any(start.hour != end.hour for (_, start), (end, *_) in expected.items())


def test_teleports(pings, rows):
    expected = {}
    for own in by_driver(rows).values():
        for a, b in zip(own, own[1:]):
            seconds, far = (b[1] - a[1]).total_seconds(), miles(a, b)
            if (seconds == 0 and a[4:] != b[4:]) or (seconds and far / seconds * 3600 > 120):
                expected[b[2], b[3]] = (seconds, pytest.approx(far), pytest.approx(far / seconds * 3600) if seconds else None)
    got = movement.teleports(pings).collect()
    assert len(got) == len(expected) > 10
    assert {(r.partition, r.offset): (r.elapsed_seconds, r.jump_miles, r.implied_mph) for r in got} == expected


def test_no_pings(pings):
    assert movement.gap_sessions(pings.limit(0)).count() == 0
    assert movement.teleports(pings.limit(0)).count() == 0


@pytest.mark.parametrize("folder,zone", [("sf0.001", "UTC"), ("odd", "America/Phoenix")])
def test_trip_speed_review(spark, folder, zone):
    folder = data_dir(folder)
    by_driver = collections.defaultdict(list)
    for r in fleet.gps_clean_snapshot(spark, folder).where("ping_timestamp is not null").toPandas().itertuples():
        by_driver[r.driver_id].append((r.ping_timestamp, r.speed_mph))
    trips = spark.read.parquet(f"{folder}/trip_records.parquet").dropDuplicates(["trip_id"]).toPandas()
    utc = lambda t: t.tz_localize(zone).tz_convert("UTC").tz_localize(None)
    expected = {}
    for t in trips.itertuples():
        start, end = utc(t.tpep_pickup_datetime), utc(t.tpep_dropoff_datetime)
        speeds = [] if pd.isna(t.driver_id) else [s for at, s in by_driver[int(t.driver_id)] if start <= at <= end]
        expected[t.trip_id] = (len(speeds), max(speeds, default=None), sum(s > 60 for s in speeds))
    got = {r.trip_id: (r.ping_count, r.top_speed_mph, r.fast_pings)
           for r in movement.trip_speed_review(spark, folder, meter_zone=zone).collect()}
    assert got == expected and any(n for n, _, _ in got.values())


def test_pings_count_for_overlapping_and_endless_trips(spark):
    """Trips made up for the test, in hours from a first ping."""
    hour = movement.MATCH_MICROS
    trips = spark.createDataFrame([(i, d, int(a * hour), int(b * hour)) for i, d, a, b in [
        (1, 17, 0, 2.5), (2, 17, 1, 1), (3, 17, -1e5, 1e5), (4, 17, 2, 1), (5, None, 0, 9), (6, 8, 0, 9), (7, 17, 50, 60)]],
        "trip_id long, driver_id int, start long, end long")
    pings = spark.createDataFrame([(17, int(a * hour), s) for a, s in [(0, 60.0), (1, 61.0), (2.5, 10.0), (3, 99.0)]],
                                  "driver_id int, at long, speed_mph double")
    got = sorted(map(tuple, movement.pings_on_trips(trips, pings, 60.0).collect()))
    assert got == [(1, 3, 61.0, 1), (2, 1, 61.0, 1), (3, 4, 99.0, 2)]
    assert movement.pings_on_trips(trips, pings.limit(0), 60.0).count() == 0
