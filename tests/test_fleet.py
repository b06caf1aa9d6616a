"""Fleet telemetry jobs against brute-force Python versions over the same
messages (decoded with a plain byte-level reader)."""

import datetime as dt
import math
from collections import Counter

import pandas as pd
import pytest
from pyspark.sql import functions as F

from conftest import data_dir
from helpers import decode_ping
from kestrel.functions.avro import decode_framed_pings, encode_framed_record
from kestrel.plans import fleet

SCALES = ["sf0.001", "odd"]


def brute_typed(folder):
    """Typed pings per (partition, offset), decoded and parsed in Python."""
    msgs = pd.read_parquet(f"{folder}/gps_messages.parquet")
    msgs = msgs.drop_duplicates(subset=["partition", "offset"])
    rows = {}
    for m in msgs.itertuples():
        rec = decode_ping(m.value)
        if rec is None:
            continue
        sid, driver, lat, lon, speed, text, heading = rec
        rows[(m.partition, m.offset)] = dict(
            driver_id=driver, latitude=lat, longitude=lon, speed_mph=speed, text=text,
            key=None if m.key is None else m.key.decode(), ts=m.timestamp)
    return rows


def passes(r):
    def within(v, lo, hi):
        return v is not None and not math.isnan(v) and lo <= v <= hi
    return (within(r["speed_mph"], 0, 120) and within(r["latitude"], 40, 42)
            and within(r["longitude"], -75, -72) and r["driver_id"] is not None)


@pytest.mark.parametrize("scale", SCALES)
def test_decode_matches_byte_reader(spark, scale):
    folder = data_dir(scale)
    got = {(r.partition, r.offset): r for r in fleet.gps_avro_decode(spark, folder).collect()}
    expected = brute_typed(folder)
    assert set(got) == set(expected)
    for k, e in expected.items():
        g = got[k]
        assert (g.driver_id, g.ping_time_text) == (e["driver_id"], e["text"])
        for name in ("latitude", "longitude", "speed_mph"):
            a, b = getattr(g, name), e[name]
            assert (math.isnan(a) and math.isnan(b)) or a == b


def test_quarantine_reasons(spark):
    # Frames made up for the test, most of them deliberately broken.
    rows = [(b"\x00\x00\x00\x00\x01\x02" + bytes(25),),            # valid, schema 1
            (b'{"driver_id": 1}',),                                  # plain JSON
            (b"\x00\x00\x00\x00\x09\x02" + bytes(25),),             # unknown schema id
            (b"\x00\x00\x00\x00\x01\x02" + bytes(10),),             # truncated
            (b"\x00\x00\x00\x00\x01\x02" + bytes(25) + b"\x00",),   # trailing byte
            (b"",), (None,)]
    df = spark.createDataFrame(rows, "value binary")
    out = [r.decode_error for r in decode_framed_pings(df).collect()]
    assert out == [None, "bad magic byte", "unknown schema id", "truncated record",
                   "trailing bytes", "empty message", "empty message"]


def test_encode_fixed_bytes_and_round_trip(spark):
    # Readings made up for the test, including edge values (NaN, -0.0, subnormal).
    df = spark.createDataFrame(
        [(1, 0.0, 0.0, 0.0, ""), (-7, float("nan"), -73.9, 512.5, "2024-03-01T00:00:00+00:00"),
         (2**31 - 1, -0.0, 1e-310, float("inf"), "é✓ text")],
        "driver_id int, latitude double, longitude double, speed_mph double, reading_ts string")
    value = encode_framed_record(1, [(F.col("driver_id"), "int"), (F.col("latitude"), "double"),
                                     (F.col("longitude"), "double"), (F.col("speed_mph"), "double"),
                                     (F.col("reading_ts"), "string")])
    encoded = [bytes(r[0]) for r in df.select(value).collect()]
    assert encoded[0] == bytes([0, 0, 0, 0, 1, 2]) + bytes(25)
    for raw, src in zip(encoded, df.collect()):
        sid, driver, lat, lon, speed, text, heading = decode_ping(raw)
        assert (sid, driver, text, heading) == (1, src.driver_id, src.reading_ts, None)
        for a, b in ((lat, src.latitude), (lon, src.longitude), (speed, src.speed_mph)):
            assert (math.isnan(a) and math.isnan(b)) or (a == b and math.copysign(1, a) == math.copysign(1, b))


@pytest.mark.parametrize("scale", SCALES)
def test_kpis_report_and_rejects(spark, scale):
    folder = data_dir(scale)
    typed = brute_typed(folder)
    clean = [k for k, r in typed.items() if passes(r)]
    kpi = fleet.fleet_kpis(spark, folder).collect()[0]
    assert (kpi.total_pings, kpi.clean_pings) == (len(typed), len(clean))
    assert kpi.anomalies == len(typed) - len(clean)
    report = fleet.gps_quality_report(spark, folder).orderBy("rule_order").collect()

    def outside(v, lo, hi):
        return v is not None and not (lo <= v <= hi)
    expected = [sum(outside(r["speed_mph"], 0, 120) for r in typed.values()),
                sum(outside(r["latitude"], 40, 42) for r in typed.values()),
                sum(outside(r["longitude"], -75, -72) for r in typed.values()),
                sum(r["driver_id"] is None for r in typed.values())]
    assert [r.unexpected_count for r in report] == expected
    assert [r.column_name for r in report] == ["SPEED_MPH", "LATITUDE", "LONGITUDE", "DRIVER_ID"]
    assert all(r.element_count == len(typed) for r in report)
    assert all(r.suite_success == all(e == 0 for e in expected) for r in report)
    rejected = fleet.gps_rejected_pings(spark, folder).collect()
    assert {(r.partition, r.offset) for r in rejected} == set(typed) - set(clean)
    assert all(r.failed_rules for r in rejected)


def test_kpi_rate_for_empty_input(spark):
    counts = spark.createDataFrame([(0, 0)], "total_pings long, clean_pings long")
    assert fleet.kpi_row(counts).collect()[0].error_rate_pct == 0.0


def test_typed_view_over_raw_equals_direct_typing(spark):
    folder = data_dir("odd")
    via_raw = fleet.gps_typed_view(spark, folder)
    direct = fleet.typed_pings(spark, folder)
    assert via_raw.exceptAll(direct).count() == 0
    assert direct.exceptAll(via_raw).count() == 0


def test_time_text_parsing(spark):
    rows = [("2024-03-01T02:24:45.187092+00:00",), ("2024-03-01T02:24:45+02:00",), ("",),
            ("not-a-time",), ("1709251200",), ("2024-03-01 02:24:45",), (None,)]
    from kestrel.functions.times import parse_iso_datetime
    out = [r[0] for r in spark.createDataFrame(rows, "t string")
           .select(parse_iso_datetime(F.col("t"))).collect()]
    assert out[0] == dt.datetime(2024, 3, 1, 2, 24, 45, 187092)
    assert out[1] == dt.datetime(2024, 3, 1, 0, 24, 45)
    assert out[2:5] == [None, None, None]
    assert out[5] == dt.datetime(2024, 3, 1, 2, 24, 45)
    assert out[6] is None


@pytest.mark.parametrize("scale", SCALES)
def test_latest_pings_and_alerts(spark, scale):
    folder = data_dir(scale)
    typed_df = fleet.typed_pings(spark, folder)
    clean = [r for r in typed_df.collect()
             if passes(r.asDict())]
    far_past = dt.datetime(1, 1, 1)
    ordered = sorted(clean, key=lambda r: (r.ping_timestamp is None,
                                           -(r.ping_timestamp or far_past).timestamp() if r.ping_timestamp else 0,
                                           r.partition, r.offset))
    latest = ordered[:500]
    got = fleet.latest_clean_pings(spark, folder).collect()
    assert [(r.partition, r.offset) for r in got] == [(r.partition, r.offset) for r in latest]
    fast = [r for r in latest if r.speed_mph > 60]
    fast.sort(key=lambda r: (-r.speed_mph, r.ping_timestamp is None,
                             -(r.ping_timestamp.timestamp()) if r.ping_timestamp else 0,
                             r.partition, r.offset))
    alerts = fleet.high_speed_alerts(spark, folder).collect()
    assert [(r.partition, r.offset) for r in alerts] == [(r.partition, r.offset) for r in fast[:10]]


@pytest.mark.parametrize("scale", SCALES)
def test_driver_aggregates(spark, scale):
    folder = data_dir(scale)
    msgs = pd.read_parquet(f"{folder}/gps_messages.parquet").drop_duplicates(
        subset=["partition", "offset"])
    keys = Counter(k.decode() for k in msgs.key if k is not None)
    ranked = sorted(keys.items(), key=lambda kv: (-kv[1], kv[0]))
    got = fleet.driver_ping_counts(spark, folder).orderBy("rank").collect()
    assert [(r.rank, r.driver_key, r.message_count) for r in got] == [
        (i + 1, k, n) for i, (k, n) in enumerate(ranked)]
    typed = brute_typed(folder)
    per = {}
    for r in typed.values():
        if r["driver_id"] is None:
            continue
        d = per.setdefault(r["driver_id"], [0, 0])
        d[0] += 1
        d[1] += 0 if passes(r) else 1
    rates = {r.driver_id: (r.pings, r.rejected) for r in fleet.driver_anomaly_rates(spark, folder).collect()}
    assert rates == {k: tuple(v) for k, v in per.items()}


def test_ingest_lag_hourly_totals(spark):
    folder = data_dir("odd")
    typed = fleet.typed_pings(spark, folder).filter(F.col("ping_timestamp").isNotNull())
    hourly = fleet.ping_ingest_lag_hourly(spark, folder)
    assert hourly.agg(F.sum("ping_count")).collect()[0][0] == typed.count()
    assert all(r.hour_start.minute == 0 and r.hour_start.second == 0 for r in hourly.collect())


@pytest.mark.parametrize("scale", SCALES)
def test_schema_contract_encode_publish(spark, scale):
    folder = data_dir(scale)
    import pyarrow.parquet as pq
    rows = pq.read_table(f"{folder}/ping_readings.parquet").to_pylist()  # keeps NULL apart from NaN
    fields = ["driver_id", "latitude", "longitude", "speed_mph", "reading_ts"]
    expected = {}
    for r in rows:
        missing = [f for f in fields if r[f] is None]
        expected[r["reading_id"]] = None if not missing else f"missing {missing[0]}"
    got = {r.reading_id: r.reason for r in fleet.ping_schema_contract(spark, folder).collect()}
    assert got == expected
    encoded = fleet.ping_avro_encode(spark, folder).collect()
    assert {r.reading_id for r in encoded} == {k for k, v in expected.items() if v is None}
    by_id = {r["reading_id"]: r for r in rows}
    for r in encoded:
        sid, driver, lat, lon, speed, text, _ = decode_ping(bytes(r.value))
        src = by_id[r.reading_id]
        assert (driver, text, bytes(r.key).decode()) == (
            src["driver_id"], src["reading_ts"], str(src["driver_id"]))
        for a, b in ((lat, src["latitude"]), (lon, src["longitude"]), (speed, src["speed_mph"])):
            assert (math.isnan(a) and math.isnan(b)) or a == b
    published = fleet.ping_topic_publish(spark, folder).collect()
    assert Counter((bytes(r.key), bytes(r.value)) for r in published) == Counter(
        (bytes(r.key), bytes(r.value)) for r in encoded)
    part = {}
    for r in published:
        assert 0 <= r.partition < 3
        assert part.setdefault(bytes(r.key), r.partition) == r.partition


def test_driver_daily_activity(spark):
    folder = data_dir("odd")
    clean = [r for r in fleet.typed_pings(spark, folder).collect()
             if passes(r.asDict()) and r.ping_timestamp is not None]
    groups = {}
    for r in clean:
        groups.setdefault((r.driver_id, r.ping_timestamp.date()), []).append(r)
    got = {(r.driver_id, r.day): r for r in fleet.driver_daily_activity(spark, folder).collect()}
    assert set(got) == set(groups)
    for k, rows in groups.items():
        g = got[k]
        assert g.clean_pings == len(rows)
        assert g.max_speed_mph == max(r.speed_mph for r in rows)
        assert g.avg_speed_mph == pytest.approx(sum(r.speed_mph for r in rows) / len(rows))
        assert (g.first_ping, g.last_ping) == (min(r.ping_timestamp for r in rows),
                                               max(r.ping_timestamp for r in rows))


@pytest.mark.parametrize("scale", SCALES)
def test_quarantine_summary_totals(spark, scale):
    folder = data_dir(scale)
    msgs = pd.read_parquet(f"{folder}/gps_messages.parquet").drop_duplicates(
        subset=["partition", "offset"])
    bad = sum(decode_ping(v) is None for v in msgs.value)
    rows = fleet.gps_quarantine_summary(spark, folder).collect()
    assert sum(r.messages for r in rows) == bad
    assert all(r.reason in ("empty message", "bad magic byte", "unknown schema id",
                            "malformed record", "truncated record", "trailing bytes")
               for r in rows)


def test_refresh_outputs_agree_with_standalone_jobs(spark):
    from kestrel.config import new_work_path
    folder = data_dir("odd")
    paths = {k: new_work_path(spark, k) for k in ("raw", "quarantine", "report", "clean", "kpi")}
    for _ in range(2):  # landing the same messages again changes nothing
        fleet.refresh_telemetry(spark, spark.read.parquet(f"{folder}/gps_messages.parquet"),
                                raw_path=paths["raw"], quarantine_path=paths["quarantine"],
                                report_path=paths["report"], clean_path=paths["clean"],
                                kpi_path=paths["kpi"])
    clean = spark.read.parquet(paths["clean"])
    snapshot = fleet.gps_clean_snapshot(spark, folder)
    assert clean.exceptAll(snapshot).count() == 0 and snapshot.exceptAll(clean).count() == 0
    assert spark.read.parquet(paths["kpi"]).collect() == fleet.fleet_kpis(spark, folder).collect()
    report = spark.read.parquet(paths["report"]).orderBy("rule_order").collect()
    assert report == fleet.gps_quality_report(spark, folder).orderBy("rule_order").collect()
    assert spark.read.parquet(paths["quarantine"]).count() == fleet.gps_quarantine_summary(
        spark, folder).agg(F.sum("messages")).collect()[0][0]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("job", ["driver_ping_counts", "ping_schema_contract"])
def test_job_matches_sql(spark, scale, job):
    from helpers import assert_same_rows, duckdb_over
    folder = data_dir(scale)
    got = getattr(fleet, job)(spark, folder).toPandas()
    expected = duckdb_over(folder).execute(getattr(fleet, f"{job.upper()}_SQL")).df()
    assert_same_rows(got, expected)
