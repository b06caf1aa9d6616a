"""Daily loads into lasting tables."""

import collections

import pytest

from conftest import data_dir
from kestrel.config import new_work_path
from kestrel.plans import fleet, fleet_loads


def test_loads_add_up_and_end_at_the_dashboard_numbers(spark, tmp_path):
    folder = str(tmp_path)
    (spark.read.parquet(f"{data_dir('sf0.001')}/gps_messages.parquet").where("timestamp < '2024-03-06'")
     .write.parquet(f"{folder}/gps_messages.parquet"))
    decoded = {(r.partition, r.offset): r.kafka_timestamp.date() for r in fleet.gps_avro_decode(spark, folder).collect()}
    clean = [decoded[r.partition, r.offset] for r in fleet.gps_clean_snapshot(spark, folder).collect()]
    landed, kept = collections.Counter(decoded.values()), collections.Counter(clean)
    days = sorted({r[0].date() for r in spark.read.parquet(f"{folder}/gps_messages.parquet").select("timestamp").collect()})
    got = {r.load_date: r for r in fleet_loads.fleet_daily_loads(spark, folder).collect()}
    assert sorted(got) == days
    for day in days:
        total, good = (sum(n for d, n in counts.items() if d <= day) for counts in (landed, kept))
        r = got[day]
        assert (r.landed, r.raw_total, r.clean_total, r.anomalies) == (landed[day], total, good, total - good)
        assert r.error_rate_pct == (pytest.approx((total - good) / total * 100) if total else 0.0)
    kpis = fleet.fleet_kpis(spark, folder).first()
    assert (kpis.total_pings, kpis.clean_pings) == (got[days[-1]].raw_total, got[days[-1]].clean_total)


def test_loading_a_day_again_changes_nothing(spark):
    messages = spark.read.parquet(f"{data_dir('odd')}/gps_messages.parquet")
    days = [r[0] for r in messages.select(fleet_loads.utc_day("timestamp")).distinct().collect()][:2]
    tables, before = new_work_path(spark, "loads"), None
    for _ in range(2):
        for day in days:
            fleet_loads.load_day(spark, messages, day, tables)
        now = [sorted(map(str, spark.read.parquet(f"{tables}/{name}").collect())) for name in ("raw", "clean", "quarantine")]
        assert before in (None, now)
        before = now
    assert before[0] and fleet_loads.load_report(spark, tables).count() == 2


def test_backlog_is_decoded_once(spark, tmp_path, monkeypatch):
    (spark.read.parquet(f"{data_dir('sf0.001')}/gps_messages.parquet").where("timestamp < '2024-03-03'")
     .write.parquet(f"{tmp_path}/gps_messages.parquet"))
    calls = []
    monkeypatch.setattr(fleet_loads, "decode_messages", lambda m: calls.append(m) or fleet.decode_messages(m))
    assert fleet_loads.fleet_daily_loads(spark, str(tmp_path)).count() == 2
    assert len(calls) == 1
