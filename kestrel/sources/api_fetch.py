"""Fetch paginated API feeds into a page log, on the executors.

A page log has one row per fetch: ``feed_id, endpoint, page, status_code,
fetched_at, body``.  The body is NULL when the fetch failed, and the status too when
there was no answer at all.  The ingest job
(:mod:`kestrel.plans.api_ingest`) turns the log into order records.

The number of pages is only known from the first empty page, so pages are
fetched in bounded *waves*: wave ``k`` requests pages ``k*W+1 .. (k+1)*W`` of
every feed that has not ended yet, as a Spark job whose tasks each fetch a
slice of the requests and sleep ``pause_seconds`` between calls.  Each wave
is appended to the log before the next starts, so a re-run never refetches
stored pages, and the driver only ever sees the small set of feeds still
open.  A feed ends at its first empty page or its first failed fetch, and never
stops another feed.
"""

from __future__ import annotations

import datetime as dt
import http.client
import time
import urllib.error
import urllib.request
from typing import Callable, Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kestrel.functions.json_messages import is_json_object
from kestrel.operators.relational import lookup_join
from kestrel.sources.tables import path_exists

PAGE_LOG_SCHEMA = ("feed_id bigint, endpoint string, page int, status_code int, "
                   "fetched_at timestamp, body string")

# fetch(endpoint, page) -> (HTTP status, body text or None)
Fetch = Callable[[str, int], tuple[int, "str | None"]]
# Answers, as rows of the page log, to requests (feed_id, endpoint, page).
Ask = Callable[[DataFrame], DataFrame]


def http_fetch(base_url: str, token: str, per_page: int = 1000,
               timeout_seconds: float = 30.0) -> Fetch:
    """A fetch function for ``GET <base_url><endpoint>?page=N&per_page=M``
    with a bearer token.  HTTP errors are returned as their status code; timeouts and
    refused or broken connections raise, which the page log records as no answer."""
    def fetch(endpoint: str, page: int) -> tuple[int, str | None]:
        url = f"{base_url}{endpoint}?page={page}&per_page={per_page}"
        request = urllib.request.Request(url, headers={"Authorization": f"Bearer {token}"})
        try:
            with urllib.request.urlopen(request, timeout=timeout_seconds) as response:
                return response.status, response.read().decode("utf-8")
        except urllib.error.HTTPError as err:
            return err.code, None
    return fetch


def _fetch_batches(fetch: Fetch, pause_seconds: float):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for req in batch.itertuples(index=False):
                try:
                    status, body = fetch(req.endpoint, int(req.page))
                except (OSError, http.client.HTTPException):  # timeouts are errors of the system too
                    status, body = None, None
                rows.append((req.feed_id, req.endpoint, int(req.page), status,
                             dt.datetime.now(dt.timezone.utc).replace(tzinfo=None),
                             body if status == 200 else None))
                if pause_seconds:
                    time.sleep(pause_seconds)
            log = pd.DataFrame(rows, columns=["feed_id", "endpoint", "page", "status_code", "fetched_at", "body"])
            yield log.astype({"status_code": "Int32"})
    return run


def recorded_answers(responses: DataFrame) -> Ask:
    """Answer requests from recorded ones (``feed_id, page, status_code, body``).

    Copies of a response are one answer; a request without a response gets none.
    """
    answers = responses.select("feed_id", "page", "status_code", "body").dropDuplicates(["feed_id", "page"])

    def ask(requests: DataFrame) -> DataFrame:
        return requests.join(answers, ["feed_id", "page"], "left").select(
            "feed_id", "endpoint", "page", "status_code", F.current_timestamp().alias("fetched_at"), "body")
    return ask


def page_outcomes(log: DataFrame) -> DataFrame:
    """The log with ``record_count`` and ``outcome``: data, end or failed.

    A page fails without an answer, with a status other than 200, or if its body is not exactly one JSON
    object.  It ends its feed if its ``results`` are empty, NULL or missing.
    """
    records = F.coalesce(F.json_array_length(F.get_json_object("body", "$.results")), F.lit(0))
    answered = F.coalesce(F.col("status_code") == 200, F.lit(False)) & is_json_object(F.col("body"))
    outcome = F.when(~answered, "failed").when(records == 0, "end").otherwise("data")
    return log.withColumn("outcome", outcome).withColumn(
        "record_count", F.when(F.col("outcome") == "data", records).otherwise(0))


def page_walk(log: DataFrame) -> DataFrame:
    """The pages of each feed's walk, from page 1 to the one that ended it.

    Pages fetched ahead of the end are left out.  The log holds each page once.
    """
    pages = page_outcomes(log).select("feed_id", "page", "status_code", "body", "outcome", "record_count")
    ends = (pages.where("outcome <> 'data'").groupBy(F.col("feed_id").alias("_feed"))
            .agg(F.min("page").alias("_last")))
    return (lookup_join(pages, ends, "feed_id", "_feed").where("_last is null or page <= _last")
            .drop("_feed", "_last"))


def walk_feeds(spark: SparkSession, feeds: DataFrame, ask: Ask, log_path: str, pages_per_wave: int = 32,
               max_waves: int | None = None) -> str:
    """Request the pages of every feed (``feed_id, endpoint``) in waves until all feeds have ended.

    Each wave asks for the next ``pages_per_wave`` pages of the feeds still open and lands in
    its own ``wave=<k>`` folder of the log.  Returns ``log_path``.  Raises if feeds are
    still open after ``max_waves``; the next call goes on from there.
    """
    active = feeds.select("feed_id", "endpoint")
    wave = 0
    while max_waves is None or wave < max_waves:
        first = wave * pages_per_wave + 1
        requests = active.select("feed_id", "endpoint", F.explode(
            F.sequence(F.lit(first), F.lit(first + pages_per_wave - 1))).alias("page"))
        wave_path = f"{log_path}/wave={wave}"
        if not path_exists(spark, f"{wave_path}/_SUCCESS"):  # a re-run keeps complete waves
            ask(requests).write.mode("overwrite").parquet(wave_path)
        # Feeds that ended earlier are no longer requested, so this wave's
        # rows decide which feeds stay open.  The open feeds are at most the
        # listed feeds: bounded by the feed list, not by the pages fetched.
        ended = page_outcomes(spark.read.parquet(wave_path)).where("outcome <> 'data'").select("feed_id").distinct()
        active = active.join(ended, "feed_id", "left_anti").checkpoint(eager=True)
        wave += 1
        if active.isEmpty():
            return log_path
    raise RuntimeError(f"feeds are still open after {max_waves} waves; their pages so far are in {log_path}")


def fetch_feeds(spark: SparkSession, feeds: DataFrame, fetch: Fetch, log_path: str,
                pages_per_wave: int = 32, pause_seconds: float = 0.1,
                max_waves: int | None = None) -> str:
    """Fetch every feed (``feed_id, endpoint``) into the page log at ``log_path``.

    A wave runs in at most ``min(pages_per_wave, default parallelism)`` tasks, each of which
    has one request open at a time.  See :func:`walk_feeds`.
    """
    n_tasks = max(1, min(pages_per_wave, spark.sparkContext.defaultParallelism))

    def ask(requests: DataFrame) -> DataFrame:
        return (requests.repartition(n_tasks, "feed_id", "page")
                .mapInPandas(_fetch_batches(fetch, pause_seconds), PAGE_LOG_SCHEMA))
    return walk_feeds(spark, feeds, ask, log_path, pages_per_wave, max_waves)
