"""Exact duplicates by content sort.

Rows are range-partitioned by sampled splitters and sorted by content, so that
equal texts become neighbours, which are then compared in full.  The range key
is the text's first characters, its hash and a piece number: splitters stay
short however long the texts are, and a text that fills a third of the table
is spread over several ranges.  Pieces of one text are put together by
their SHA-256 digest, one row per piece.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

HEAD_CHARACTERS = 12
PIECES = 64


def group_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                 normalised: Column | None = None, keep: str = "smallest") -> DataFrame:
    """One row per document with the copy that its group keeps.

    Returns ``id_col, keep_id, group_size, kept, text_sha256``.  Texts are
    equal when ``normalised`` (default: the text itself) is byte for byte the
    same; NULL counts as the empty text, and empty texts are copies of each
    other.  ``keep`` is "smallest" or "largest" identifier.  Identifiers are
    expected to be unique: rows that repeat the kept one are all kept.  An
    empty table gives an empty result; other columns are not read.
    """
    if keep not in ("smallest", "largest"):
        raise ValueError("keep must be 'smallest' or 'largest'")
    choose = F.min if keep == "smallest" else F.max
    text = F.coalesce(F.col(text_col) if normalised is None else normalised, F.lit(""))
    rows = docs.select(F.col(id_col).alias("id"), text.alias("text")).select(
        "id", "text", F.substring("text", 1, HEAD_CHARACTERS).alias("head"),
        F.xxhash64("text").alias("hash"), F.pmod(F.xxhash64("id"), F.lit(PIECES)).alias("piece"))
    key = ["head", "hash", "piece"]
    neighbours = Window.partitionBy(*key, "text").orderBy("id")
    equal = neighbours.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    pieces = (rows.repartitionByRange(*key)
              .select("id", F.sha2("text", 256).alias("digest"),
                      choose("id").over(equal).alias("piece_keep"),
                      F.count(F.lit(1)).over(equal).alias("piece_size"),
                      F.row_number().over(neighbours).alias("place"))
              .checkpoint())
    groups = (pieces.where("place = 1").groupBy("digest")
              .agg(choose("piece_keep").alias("keep_id"), F.sum("piece_size").alias("group_size")))
    return pieces.join(groups, "digest").select(
        F.col("id").alias(id_col), "keep_id", "group_size",
        F.col("id").eqNullSafe(F.col("keep_id")).alias("kept"), F.col("digest").alias("text_sha256"))


def drop_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                normalised: Column | None = None, keep: str = "smallest") -> DataFrame:
    """One row of ``docs`` for each text, that which :func:`group_copies` keeps.

    A row without identifier stays only if all copies lack one.  Of several rows
    with the kept identifier and text, any one stays.
    """
    text = F.coalesce(F.col(text_col) if normalised is None else normalised, F.lit(""))
    found = group_copies(docs, id_col, text_col, normalised, keep).select(
        F.col(id_col).alias("_id"), F.col("text_sha256").alias("_of"), F.col("kept").alias("_kept"))
    rows = docs.withColumn("_sha256", F.sha2(text, 256))
    left = rows.join(found.where("not _kept"), F.col(id_col).eqNullSafe(F.col("_id")) & F.expr("_sha256 = _of"), "left_anti")
    repeated = found.where("_kept").groupBy("_of").count().where("count > 1").select("_of").checkpoint()
    if repeated.head(1):
        same = F.expr("_sha256 = _of")
        left = left.join(repeated, same, "left_anti").union(
            left.join(repeated, same, "left_semi").dropDuplicates(["_sha256"]))
    return left.select(*docs.columns)
