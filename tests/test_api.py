"""Paginated API ingest: page walks against a plain Python walk, and small
made-up page logs for the boundary cases."""

import datetime as dt
import json

import duckdb
import pyarrow.parquet as pq
import pytest

from conftest import data_dir
from kestrel.plans import api_ingest


def brute_walk(folder):
    rows = pq.read_table(f"{folder}/api_pages.parquet").to_pylist()
    latest = {}
    for r in rows:
        k = (r["feed_id"], r["page"])
        if k not in latest or r["fetched_at"] > latest[k]["fetched_at"]:
            latest[k] = r
    feeds = sorted({r["feed_id"] for r in rows})
    status, records = {}, []
    for feed in feeds:
        p, n, found = 1, 0, []
        while True:
            r = latest.get((feed, p))
            if r is None or r["status_code"] != 200:
                outcome = "failed"
                break
            body = json.loads(r["body"]) if r["body"] else {}
            res = body.get("results") if isinstance(body, dict) else None
            if not res:
                outcome = "complete"
                break
            n += len(res)
            found += [(feed, p, i, x) for i, x in enumerate(res)]
            p += 1
        status[feed] = (outcome, p, p - 1, n, n if outcome == "complete" else 0)
        if outcome == "complete":
            records += found
    return status, records


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_status_matches_sql(spark, scale):
    from helpers import assert_same_rows, duckdb_over
    folder = data_dir(scale)
    assert_same_rows(api_ingest.api_feed_status(spark, folder).toPandas(),
                     duckdb_over(folder).execute(api_ingest.API_FEED_STATUS_SQL).df())


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1", "odd"])
def test_walk_matches_python(spark, scale):
    folder = data_dir(scale)
    status, records = brute_walk(folder)
    got = {r.feed_id: (r.outcome, r.end_page, r.pages_read, r.records_read, r.records_written)
           for r in api_ingest.api_feed_status(spark, folder).collect()}
    assert got == status
    rows = api_ingest.api_orders_ingest(spark, folder).collect()
    assert sorted((r.feed_id, r.page, r.position, r.id, r.order_ref) for r in rows) == sorted(
        (f, p, i, x.get("id"), x.get("order_ref")) for f, p, i, x in records)
    amounts = {(r.feed_id, r.page, r.position): r.amount for r in rows}
    for f, p, i, x in records:
        a = x.get("amount")
        try:
            want = None if a is None or isinstance(a, bool) else float(a)
        except ValueError:
            want = None
        assert amounts[(f, p, i)] == want


def page(feed, number, status, results, minute=0):
    body = None if results is ... else json.dumps({"page": number, "per_page": 1000,
                                                   "results": results})
    return (feed, f"/v1/tenants/{feed}/orders", number, status,
            dt.datetime(2024, 3, 1, 0, minute), body)


def test_page_boundaries(spark, tmp_path):
    # Made-up fetch log: feed 1 full, partial, empty, full; feed 2 fails on
    # page 2 (503); feed 3 lacks page 2; feed 4 re-fetched page 1 later.
    recs = [{"id": i, "order_ref": f"ORD-{i}"} for i in range(3)]
    log = [page(1, 1, 200, recs), page(1, 2, 200, recs[:1]), page(1, 3, 200, []),
           page(1, 4, 200, recs),
           page(2, 1, 200, recs), page(2, 2, 503, ...), page(2, 3, 200, []),
           page(3, 1, 200, recs), page(3, 3, 200, []),
           page(4, 1, 500, ..., minute=0), page(4, 1, 200, recs, minute=5), page(4, 2, 200, None)]
    df = spark.createDataFrame(log, "feed_id long, endpoint string, page int, status_code int, "
                                    "fetched_at timestamp, body string")
    pages = api_ingest.latest_pages(df)
    status = {r.feed_id: (r.outcome, r.end_page, r.pages_read, r.records_read, r.records_written)
              for r in api_ingest.feed_status(pages).collect()}
    assert status == {1: ("complete", 3, 2, 4, 4), 2: ("failed", 2, 1, 3, 0),
                      3: ("failed", 2, 1, 3, 0), 4: ("complete", 2, 1, 3, 3)}
    sql_folder = str(tmp_path / "pages")
    df.write.parquet(sql_folder)
    con = duckdb.connect()
    con.execute(f"CREATE VIEW api_pages AS SELECT * FROM read_parquet('{sql_folder}/*.parquet')")
    by_sql = {r[0]: tuple(r[1:]) for r in con.execute(api_ingest.API_FEED_STATUS_SQL).fetchall()}
    assert by_sql == status
    flat = api_ingest.flatten_records(pages, api_ingest.feed_status(pages)).collect()
    assert sorted((r.feed_id, r.page, r.position) for r in flat) == [
        (1, 1, 0), (1, 1, 1), (1, 1, 2), (1, 2, 0), (4, 1, 0), (4, 1, 1), (4, 1, 2)]


def test_fetch_waves_stop_at_first_empty_page(spark, tmp_path):
    from kestrel.config import new_work_path
    from kestrel.sources.api_fetch import fetch_feeds
    # Made-up API: feed 1 serves full, partial, empty, full pages; feed 2
    # fails on page 2.
    recs = [{"id": i, "order_ref": f"ORD-{i}"} for i in range(3)]
    pages = {("/a", 1): recs, ("/a", 2): recs[:1], ("/a", 3): [], ("/a", 4): recs,
             ("/b", 1): recs}

    def fake_fetch(endpoint, page):
        if endpoint == "/b" and page == 2:
            return 503, None
        results = pages.get((endpoint, page), [])
        return 200, json.dumps({"page": page, "per_page": 1000, "results": results})

    feeds = spark.createDataFrame([(1, "/a"), (2, "/b")], "feed_id long, endpoint string")
    log_path = fetch_feeds(spark, feeds, fake_fetch, new_work_path(spark, "pages"),
                           pages_per_wave=2, pause_seconds=0.0)
    log = spark.read.parquet(log_path)
    assert log.filter("feed_id = 1").agg({"page": "max"}).collect()[0][0] == 4
    status = {r.feed_id: (r.outcome, r.end_page, r.records_read)
              for r in api_ingest.feed_status(api_ingest.latest_pages(log)).collect()}
    assert status == {1: ("complete", 3, 4), 2: ("failed", 2, 3)}


def _flat(value):
    """Nested values as plain tuples (Spark rows and SQL structs alike)."""
    from pyspark.sql import Row
    if isinstance(value, Row):
        return tuple(_flat(v) for v in value)
    if isinstance(value, dict):
        return tuple(_flat(v) for v in value.values())
    if isinstance(value, (list, tuple)):
        return tuple(_flat(v) for v in value)
    return value


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_records_match_sql(spark, scale):
    from helpers import duckdb_over
    folder = data_dir(scale)
    got = sorted(_flat(tuple(r)) for r in api_ingest.api_orders_ingest(spark, folder).collect())
    rows = duckdb_over(folder).execute(api_ingest.API_ORDERS_INGEST_SQL).fetchall()
    assert got == sorted(_flat(r) for r in rows)


def test_broken_body_fails_the_feed(spark):
    at = dt.datetime(2024, 3, 1)  # page bodies made up for the test
    good = json.dumps({"results": [{"id": 1}]})
    log = spark.createDataFrame(
        [(1, 1, 200, at, good), (1, 2, 200, at, good[:-5]), (1, 3, 200, at, good), (1, 4, 200, at, "{}")],
        "feed_id long, page int, status_code int, fetched_at timestamp, body string")
    row = api_ingest.feed_status(api_ingest.latest_pages(log)).first()
    assert (row.outcome, row.end_page, row.records_written) == ("failed", 2, 0)


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01"])
def test_recorded_fetch_matches_python(spark, scale):
    rows = spark.read.parquet(f"{data_dir(scale)}/api_responses.parquet").collect()
    answers, expected = {(r.feed_id, r.page): r for r in rows}, []
    for feed in {r.feed_id for r in rows}:
        outcome, page = "data", 0
        while outcome == "data":
            page += 1
            r = answers.get((feed, page))
            outcome, n = "failed", 0
            if r and r.status_code == 200:
                try:
                    body = json.loads(r.body or "")
                    n = len(body.get("results") or [])
                    outcome = "data" if n else "end"
                except (ValueError, AttributeError):
                    pass
            expected.append((feed, page, r and r.status_code, r and r.body, outcome, n))
    got = api_ingest.paginated_api_fetch(spark, data_dir(scale)).collect()
    assert sorted(map(tuple, got), key=str) == sorted(expected, key=str)
    assert {r.outcome for r in got} == {"data", "end", "failed"}


def test_timeouts_and_broken_bodies_fail_only_their_feed(spark, tmp_path):
    from kestrel.sources.api_fetch import fetch_feeds, page_walk
    # Made-up API: what each feed answers on its second page.
    full, second = json.dumps({"results": [{"id": 1}]}), {
        "/ok": '{"results": []}', "/late": None, "/cut": '{"results": [{"id"', "/tail": '{"results": [{"id": 2}]}x', "/list": "[1, 2]"}

    def answer(endpoint, page):
        if page == 2 and second[endpoint] is None:
            raise TimeoutError("made up")
        return 200, full if page == 1 else second[endpoint]

    feeds = spark.createDataFrame(list(enumerate(second)), "feed_id long, endpoint string")
    log = spark.read.parquet(fetch_feeds(spark, feeds, answer, str(tmp_path / "log"), pages_per_wave=3, pause_seconds=0))
    got = {(r.feed_id, r.page): (r.status_code, r.outcome) for r in page_walk(log).collect()}
    assert got == {(i, 1): (200, "data") for i in range(5)} | {
        (0, 2): (200, "end"), (1, 2): (None, "failed"), (2, 2): (200, "failed"), (3, 2): (200, "failed"), (4, 2): (200, "failed")}
    # The ingest job reads the same log and comes to the same end.
    status = api_ingest.feed_status(api_ingest.latest_pages(log)).collect()
    assert {r.feed_id: (r.outcome, r.end_page) for r in status} == {i: ("failed" if i else "complete", 2) for i in range(5)}
