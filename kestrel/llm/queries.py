"""Corpus jobs over a data folder, each taking ``(spark, data_dir)``."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kestrel.config import new_work_path
from kestrel.llm import (exact_copies, mixing, near_duplicates, piece_lattice, quality, repeated_passages, sharding,
                         token_alignment, token_counts, top_k_search, vector_links, warc)
from kestrel.sources.tables import read_table

TOKEN_LIMIT = 4096
SHARDS = 24


def tokenizer_file(name: str = "piece_bpe_32k.model", folder: str | None = None) -> bytes:
    """Content of a tokenizer file in ``folder`` (default: TOKENIZER_DIR)."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), "rb") as file:
        return file.read()


def vector_top_k(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 5 closest vectors by inner product for every fiftieth vector."""
    vectors = read_table(spark, data_dir, "embeddings")
    return top_k_search.search(vectors, F.col("vec_id") % 50 == 0, k=5)


def passage_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document, what stays when runs of 20 words seen before are cut out."""
    docs = read_table(spark, data_dir, "documents")
    return repeated_passages.remove_repeated_passages(docs, length=20).select(
        "doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document, the probability that it is good text and the decision."""
    return quality.classify(read_table(spark, data_dir, "documents"))


def shingle_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents that share 85 % of their four-word sequences."""
    return near_duplicates.near_duplicate_groups(read_table(spark, data_dir, "documents"), n=4, percent=85)


def best_segmentations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document, the two best segmentations into vocabulary pieces, and whether decoding gives the text back."""
    return piece_lattice.encode(read_table(spark, data_dir, "documents"), tokenizer_file(), n_best=2)


def curve_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the documents in 24 shards along a curve over source, language and size, and list what each holds."""
    docs = read_table(spark, data_dir, "documents")
    text = F.coalesce("text", F.lit(""))
    size = (F.octet_length(text) + 8).cast("long")
    folder = new_work_path(spark, "shards")
    sharding.write_shards(sharding.hilbert_shards(
        docs, "doc_id", {"source": F.col("source"), "lang": F.col("lang"), "size": size}, SHARDS,
        copies_by=F.unhex(F.sha2(text, 256))), folder)
    return spark.read.schema(docs.schema.add("slot", "long").add("shard", "integer")).parquet(folder).select(
        "doc_id", size.alias("size"), F.crc32(F.encode(text, "UTF-8")).alias("text_crc32"), F.lit("rows").alias("law"),
        "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """A training mix as large as the corpus that passes over no source more than four times."""
    return mixing.mix_sources(read_table(spark, data_dir, "documents"), budget=1.0, max_repeats=4.0)


def page_archives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to WARC archives and read them back."""
    folder = new_work_path(spark, "warc")
    records = warc.plan_records(read_table(spark, data_dir, "pages"), min_revisit_bytes=1000)
    archives = warc.write_archives(records, folder)
    return warc.read_archives(archives, folder, with_payload=False).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


def document_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokens per document, and whether they exceed a context of 4,096."""
    counts = token_counts.count_tokens(read_table(spark, data_dir, "documents"), tokenizer_file(),
                                       new_work_path(spark, "token-counts"))
    return counts.withColumn("over_limit", F.col("n_tokens") > TOKEN_LIMIT)


def exact_copy_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document, the copy that stays of all documents with the same text."""
    return exact_copies.group_copies(read_table(spark, data_dir, "documents"), keep="largest")


def token_alignments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document, how the tokens of two tokenizers match."""
    return token_alignment.align_tokens(read_table(spark, data_dir, "documents"), tokenizer_file("byte_bpe_50k.json"),
                                        tokenizer_file())


def embedding_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of embeddings with the same label and a cosine of at least 0.93."""
    return vector_links.linked_vectors(read_table(spark, data_dir, "embeddings"), cosine=0.93)
