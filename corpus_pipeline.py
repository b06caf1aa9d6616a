"""Prepare a training corpus from raw documents.

    from corpus_pipeline import run
    run(spark, "/data/lake").write.parquet("/data/out/encoded")

The stages reject bad text, drop exact and near copies, mix the sources to
flatter weights by repeating small ones, and encode the mix.  Each stage's result is written under
``spark.checkpoint.dir`` and read again, so a failed run repeats at most one stage.
Documents without ``doc_id`` are treated like others; of copies, one that has an
identifier stays if there is any.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kestrel.config import new_work_path
from kestrel.llm import exact_copies, mixing, near_duplicates, piece_lattice, quality
from kestrel.llm.queries import tokenizer_file
from kestrel.sources.tables import read_table

MAX_PASSES = 4.0  # over the documents of a small source


def keep_good_text(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the quality classifier accepts."""
    return quality.keep_accepted(docs)


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each text, that with the smallest identifier."""
    return exact_copies.drop_copies(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group that shares 80 % of its five-word sequences."""
    return near_duplicates.drop_near_duplicates(docs, n=5, percent=80)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Every document once, and those of smaller sources again: one row per pass (``epoch``)."""
    # Fields of a struct are equal when both are NULL, so missing identifiers match too.
    keyed = docs.withColumn("key", F.struct("doc_id", F.unhex(F.sha2(F.coalesce("text", F.lit("")), 256)).alias("digest")))
    chosen = mixing.mix_sources(keyed, id_col="key", budget=None, max_repeats=MAX_PASSES)
    return keyed.join(chosen.select("key", "epoch").distinct(), "key").select(*docs.columns, "epoch")


def encode_pieces(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Vocabulary pieces of the two best segmentations of each document, decoded again as a check."""
    return piece_lattice.encode(docs, tokenizer_file(), n_best=2)


STAGES = [
    ("quality classifier", keep_good_text),
    ("exact dedup", drop_exact_copies),
    ("n-gram Jaccard join", drop_near_copies),
    ("mixing sources to target weights", mix_sources),
    ("SentencePiece encoding and decoding", encode_pieces),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents`` and return the encoded corpus."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        path = new_work_path(spark, name.replace(" ", "-"))
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
