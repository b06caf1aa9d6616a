"""Paginated API ingest over a log of page fetches.

Each feed (one paginated endpoint) is walked from page 1 upward until the
first page whose ``results`` list is empty, NULL or missing.  A page that is
absent from the log, was fetched with a status other than 200 or has a broken
body before that point fails the feed, and a failed feed writes nothing.  Records of completed
feeds are flattened (one row per record, with feed, page and position) and
written to Parquet.

The walk is computed without ordering pages inside one task: per feed, the
first empty page, the first failed page and the first missing page are
minimums (the missing one from an anti-join of "page + 1" candidates against
the pages present), so a feed with millions of pages is spread over the
cluster like any other key.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (ArrayType, DoubleType, IntegerType, LongType, StringType,
                               StructField, StructType)

from kestrel.config import new_work_path
from kestrel.functions.json_messages import is_json_object
from kestrel.operators.relational import lookup_join
from kestrel.sources.api_fetch import page_walk, recorded_answers, walk_feeds
from kestrel.sources.tables import read_table, write_table

PAGES = "api_pages"
RESPONSES = "api_responses"
BROKEN_BODY, NO_ANSWER = -1, -2

ITEM_SCHEMA = StructType([
    StructField("sku", StringType()), StructField("qty", LongType()),
    StructField("unit_price", DoubleType())])

# ``amount`` is read as text: the parser keeps a JSON number's text, so both
# numbers and numeric strings convert to double afterwards.
RECORD_SCHEMA = StructType([
    StructField("id", LongType()), StructField("order_ref", StringType()),
    StructField("customer_id", LongType()), StructField("status", StringType()),
    StructField("amount", StringType()), StructField("currency", StringType()),
    StructField("created_at", StringType()), StructField("items", ArrayType(ITEM_SCHEMA)),
    StructField("note", StringType())])

PAGE_SCHEMA = StructType([
    StructField("page", IntegerType()), StructField("per_page", IntegerType()),
    StructField("results", ArrayType(RECORD_SCHEMA))])

STATUS_COLUMNS = ["feed_id", "outcome", "end_page", "pages_read", "records_read",
                  "records_written"]
RECORD_COLUMNS = ["feed_id", "page", "position", "id", "order_ref", "customer_id", "status",
                  "amount", "currency", "created_at", "items", "note"]


def latest_pages(log: DataFrame) -> DataFrame:
    """One row per (feed, page): the latest fetch, with its results parsed.

    A page answered with status 200 whose body is not exactly one JSON object gets the
    status :data:`BROKEN_BODY`, and one without an answer :data:`NO_ANSWER`; both fail their
    feed like any failed fetch.
    """
    latest = (log.filter(F.col("page") >= 1)
              .groupBy("feed_id", "page")
              .agg(F.max(F.struct("fetched_at", "status_code", "body")).alias("_f")))
    parsed = F.from_json(F.col("_f.body"), PAGE_SCHEMA)
    return latest.select(
        "feed_id", "page",
        F.when((F.col("_f.status_code") == 200) & ~is_json_object(F.col("_f.body")), F.lit(BROKEN_BODY))
        .otherwise(F.coalesce("_f.status_code", F.lit(NO_ANSWER))).alias("status_code"),
        parsed["results"].alias("results"))


def feed_status(pages: DataFrame) -> DataFrame:
    """How each feed's walk ended (see the module docstring)."""
    ok = F.col("status_code") == 200
    n = F.coalesce(F.size("results"), F.lit(0))
    # One small row per page (no bodies).  It feeds both the per-feed
    # minimums and the record counts; the checkpoint parses each body once.
    marks = pages.select(
        "feed_id", "page",
        F.when(ok & (n == 0), F.col("page")).alias("_empty"),
        F.when(~ok, F.col("page")).alias("_failed"),
        F.when(ok, n).otherwise(F.lit(0)).cast("long").alias("_n")).checkpoint(eager=True)
    present = marks.select("feed_id", "page")
    candidates = (present.select("feed_id", (F.col("page") + 1).alias("page"))
                  .unionByName(present.select("feed_id", F.lit(1).alias("page")))
                  .distinct())
    missing = (candidates.join(present, ["feed_id", "page"], "left_anti")
               .groupBy("feed_id").agg(F.min("page").alias("_missing")))
    firsts = marks.groupBy("feed_id").agg(F.min("_empty").alias("_empty"),
                                          F.min("_failed").alias("_failed"))
    ends = firsts.join(missing, "feed_id", "left").select(
        "feed_id", "_empty",
        F.least("_empty", "_failed", "_missing").alias("end_page"))
    counted = lookup_join(marks.select("feed_id", "page", "_n"),
                          ends.withColumnRenamed("feed_id", "_feed"), "feed_id", "_feed", "inner")
    records = (counted.filter(F.col("page") < F.col("end_page"))
               .groupBy("feed_id").agg(F.sum("_n").alias("records_read")))
    complete = F.col("_empty").isNotNull() & (F.col("_empty") == F.col("end_page"))
    status = (ends.join(records, "feed_id", "left").select(
        "feed_id",
        F.when(complete, F.lit("complete")).otherwise(F.lit("failed")).alias("outcome"),
        F.col("end_page").cast("int").alias("end_page"),
        (F.col("end_page") - 1).cast("int").alias("pages_read"),
        F.coalesce("records_read", F.lit(0)).cast("long").alias("records_read"),
        F.when(complete, F.coalesce("records_read", F.lit(0))).otherwise(F.lit(0))
        .cast("long").alias("records_written")))
    return status.select(*STATUS_COLUMNS)


def flatten_records(pages: DataFrame, status: DataFrame) -> DataFrame:
    """One row per record on the pages read by completed feeds."""
    done = status.filter(F.col("outcome") == "complete").select(
        F.col("feed_id").alias("_feed"), "end_page")
    read = lookup_join(pages, done, "feed_id", "_feed", "inner").filter(
        F.col("page") < F.col("end_page"))
    exploded = read.select("feed_id", "page", F.posexplode("results").alias("position", "r"))
    return exploded.select(
        "feed_id", F.col("page").cast("int"), F.col("position").cast("int"),
        F.col("r.id").alias("id"), F.col("r.order_ref").alias("order_ref"),
        F.col("r.customer_id").alias("customer_id"), F.col("r.status").alias("status"),
        F.col("r.amount").try_cast("double").alias("amount"),
        F.col("r.currency").alias("currency"), F.col("r.created_at").alias("created_at"),
        F.col("r.items").alias("items"), F.col("r.note").alias("note"))


def api_feed_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per feed: complete or failed, the page that ended the walk, pages and
    records read and records written."""
    return feed_status(latest_pages(read_table(spark, data_dir, PAGES)))


def ingest(pages_log: DataFrame, records_path: str, status_path: str) -> None:
    """The whole ingest job: walk, flatten, write records (replacing the
    target) and record each feed's outcome."""
    pages = latest_pages(pages_log).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        status = feed_status(pages)
        write_table(status, status_path, mode="overwrite")
        stored = pages_log.sparkSession.read.parquet(status_path)
        write_table(flatten_records(pages, stored), records_path, mode="overwrite")
    finally:
        pages.unpersist()


def api_orders_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the ingest job; returns the written order records."""
    records_path = new_work_path(spark, "api_orders")
    ingest(read_table(spark, data_dir, PAGES), records_path,
           new_work_path(spark, "api_feed_status"))
    return spark.read.parquet(records_path).select(*RECORD_COLUMNS)


def paginated_api_fetch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Request every feed's pages until its walk ends, log the answers, and report the pages of each walk."""
    answers = read_table(spark, data_dir, RESPONSES)
    feeds = answers.groupBy("feed_id").agg(F.min("endpoint").alias("endpoint"))
    log = walk_feeds(spark, feeds, recorded_answers(answers), new_work_path(spark, "api_pages"), pages_per_wave=8)
    return page_walk(spark.read.parquet(log))


def item_sales(records: DataFrame) -> DataFrame:
    """Orders, units and revenue per currency and product.

    Paging can return an order twice; its last record counts.  Cancelled and
    refunded orders are no sales.
    """
    orders = (records.where("id is not null").groupBy("feed_id", "id")
              .agg(F.max_by(F.struct("status", "currency", "items"), F.struct("page", "position")).alias("o"))
              .where("coalesce(o.status, '') not in ('cancelled', 'refunded')"))
    items = (orders.select("feed_id", "id", "o.currency", F.explode("o.items").alias("item"))
             .where("item.sku is not null"))
    # First one row per order and product, so that an order counts once.
    return (items.groupBy("feed_id", "id", "currency", F.col("item.sku").alias("sku"))
            .agg(F.sum("item.qty").alias("qty"), F.sum(F.col("item.qty") * F.col("item.unit_price")).alias("paid"))
            .groupBy("currency", "sku")
            .agg(F.count(F.lit(1)).alias("order_count"), F.coalesce(F.sum("qty"), F.lit(0)).alias("units"),
                 F.coalesce(F.sum("paid"), F.lit(0.0)).alias("revenue")))


def order_item_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the order records and write the sales table built from them."""
    path = new_work_path(spark, "item_sales")
    write_table(item_sales(api_orders_ingest(spark, data_dir)), path, mode="overwrite")
    return spark.read.parquet(path)


# ---------------------------------------------------------------- plain SQL statements
# The page walk in plain SQL (DuckDB dialect); the tests run it against the
# Spark job.

API_FEED_STATUS_SQL = """
WITH latest AS (
  SELECT feed_id, page, status_code, body FROM (
    SELECT *, ROW_NUMBER() OVER (PARTITION BY feed_id, page ORDER BY fetched_at DESC) AS rn
    FROM api_pages WHERE page >= 1) WHERE rn = 1),
marks AS (
  SELECT feed_id, page, status_code = 200 AS ok,
         CASE WHEN status_code = 200
              THEN coalesce(json_array_length(body, '$.results'), 0) ELSE 0 END AS n
  FROM latest),
candidates AS (
  SELECT feed_id, page + 1 AS page FROM marks UNION SELECT DISTINCT feed_id, 1 FROM marks),
missing AS (
  SELECT c.feed_id, min(c.page) AS first_missing FROM candidates c
  WHERE NOT EXISTS (SELECT 1 FROM marks m WHERE m.feed_id = c.feed_id AND m.page = c.page)
  GROUP BY c.feed_id),
firsts AS (
  SELECT feed_id, min(page) FILTER (WHERE ok AND n = 0) AS first_empty,
         min(page) FILTER (WHERE NOT ok) AS first_failed
  FROM marks GROUP BY feed_id),
ends AS (
  SELECT f.feed_id, f.first_empty,
         least(coalesce(f.first_empty, 2147483647), coalesce(f.first_failed, 2147483647),
               m.first_missing) AS end_page
  FROM firsts f JOIN missing m USING (feed_id)),
records AS (
  SELECT e.feed_id, sum(k.n) AS records_read
  FROM ends e JOIN marks k ON k.feed_id = e.feed_id AND k.page < e.end_page
  GROUP BY e.feed_id)
SELECT e.feed_id,
       CASE WHEN e.first_empty = e.end_page THEN 'complete' ELSE 'failed' END AS outcome,
       CAST(e.end_page AS INTEGER) AS end_page,
       CAST(e.end_page - 1 AS INTEGER) AS pages_read,
       CAST(coalesce(r.records_read, 0) AS BIGINT) AS records_read,
       CAST(CASE WHEN e.first_empty = e.end_page THEN coalesce(r.records_read, 0) ELSE 0 END
            AS BIGINT) AS records_written
FROM ends e LEFT JOIN records r USING (feed_id)
"""

# The flattened records of completed feeds; ``__STATUS__`` stands for the
# page-walk statement above (see :data:`API_ORDERS_INGEST_SQL`).
_API_RECORDS_TEMPLATE = """
WITH latest AS (
  SELECT feed_id, page, status_code, body FROM (
    SELECT *, ROW_NUMBER() OVER (PARTITION BY feed_id, page ORDER BY fetched_at DESC) AS rn
    FROM api_pages WHERE page >= 1) WHERE rn = 1),
status AS (__STATUS__),
pages AS (
  SELECT l.feed_id, l.page, l.body FROM latest l
  JOIN status s ON s.feed_id = l.feed_id AND s.outcome = 'complete' AND l.page < s.end_page),
recs AS (
  SELECT feed_id, page, CAST(i AS INTEGER) AS position,
         json_extract(body, '$.results[' || CAST(i AS VARCHAR) || ']') AS r
  FROM pages, range(CAST(coalesce(json_array_length(body, '$.results'), 0) AS BIGINT)) AS t(i))
SELECT feed_id, CAST(page AS INTEGER) AS page, position,
       CAST(json_extract(r, '$.id') AS BIGINT) AS id,
       json_extract_string(r, '$.order_ref') AS order_ref,
       CAST(json_extract(r, '$.customer_id') AS BIGINT) AS customer_id,
       json_extract_string(r, '$.status') AS status,
       TRY_CAST(json_extract_string(r, '$.amount') AS DOUBLE) AS amount,
       json_extract_string(r, '$.currency') AS currency,
       json_extract_string(r, '$.created_at') AS created_at,
       from_json(json_extract(r, '$.items'),
                 '[{"sku": "VARCHAR", "qty": "BIGINT", "unit_price": "DOUBLE"}]') AS items,
       json_extract_string(r, '$.note') AS note
FROM recs
"""

API_ORDERS_INGEST_SQL = _API_RECORDS_TEMPLATE.replace("__STATUS__", API_FEED_STATUS_SQL.strip())
