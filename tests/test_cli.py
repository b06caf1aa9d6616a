"""The command line finds every job and runs one."""

import pyarrow.parquet as pq

from conftest import data_dir
from kestrel.__main__ import jobs, main


def test_job_discovery():
    names = jobs()
    for expected in ("fleet.fleet_kpis", "trips.trip_describe", "posts.location_sentiment",
                     "api_ingest.api_orders_ingest", "sentiment.post_sentiment_stream",
                     "telemetry.gps_clean_stream"):
        assert expected in names
    assert "trips.hourly_stats" not in names  # takes a DataFrame, not a data folder


def test_run_writes_output(spark, tmp_path):
    out = tmp_path / "hour_counts"
    assert main(["run", "trips.pickup_hour_counts", "--data-dir", data_dir("sf0.001"),
                 "--out", str(out)]) == 0
    table = pq.read_table(str(out))
    assert table.num_rows == 24 and table.column_names == ["pickup_hour", "trip_count"]
    assert main(["run", "trips.no_such_job", "--data-dir", data_dir("sf0.001")]) == 2
