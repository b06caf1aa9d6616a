"""Replay safety of the micro-batch sinks."""

import datetime as dt

from kestrel.config import new_work_path
from kestrel.streaming.sinks import BatchPartitionedTable, KeyedSnapshotTable

SCHEMA = "driver_id int, ping_timestamp timestamp, partition int, offset long, speed double"


def t(minute):
    return dt.datetime(2024, 3, 1, 12, minute)


def test_replayed_batch_replaces_its_rows(spark):
    # Pings made up for the test.
    table = BatchPartitionedTable(new_work_path(spark, "sink"))
    first = spark.createDataFrame([(1, t(0), 0, 1, 10.0), (2, t(1), 0, 2, 20.0)], SCHEMA)
    table.write_batch(first, 0)
    table.write_batch(spark.createDataFrame([(3, t(2), 1, 1, 30.0)], SCHEMA), 1)
    table.write_batch(first, 0)  # the same batch again, as after a lost commit
    rows = sorted((r.driver_id, r.offset) for r in table.read(spark, merge_schema=True).collect())
    assert rows == [(1, 1), (2, 2), (3, 1)]
    table.truncate(spark)
    table.write_batch(spark.createDataFrame([(4, t(3), 1, 2, 40.0)], SCHEMA), 0)
    assert [r.driver_id for r in table.read(spark, merge_schema=True).collect()] == [4]


def test_keyed_snapshot_keeps_newest_and_is_idempotent(spark):
    # Positions made up for the test.
    table = KeyedSnapshotTable(new_work_path(spark, "positions"), key="driver_id",
                               pick=["ping_timestamp", "partition", "offset"])
    table.merge_batch(spark.createDataFrame([(1, t(5), 0, 5, 50.0), (2, t(1), 0, 1, 10.0)],
                                            SCHEMA), 0)
    late = spark.createDataFrame([(1, t(2), 0, 9, 99.0), (2, t(3), 1, 3, 33.0)], SCHEMA)
    table.merge_batch(late, 1)
    table.merge_batch(late, 1)  # replay of batch 1
    got = {r.driver_id: (r.ping_timestamp, r.offset) for r in table.current(spark).collect()}
    assert got == {1: (t(5), 5), 2: (t(3), 3)}
    tie = spark.createDataFrame([(2, t(3), 1, 4, 44.0)], SCHEMA)  # same time, later offset
    table.merge_batch(tie, 2)
    assert {r.driver_id: r.offset for r in table.current(spark).collect()}[2] == 4


def test_truncate_empties_the_table_in_dynamic_overwrite_mode(spark):
    table = BatchPartitionedTable(new_work_path(spark, "truncated"))
    table.write_batch(spark.range(10), 0)
    spark.conf.set("spark.sql.sources.partitionOverwriteMode", "dynamic")
    try:
        table.truncate(spark)
    finally:
        spark.conf.unset("spark.sql.sources.partitionOverwriteMode")
    assert spark.read.schema("id long").parquet(table.path).count() == 0
