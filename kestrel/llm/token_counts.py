"""Token counts with a digest cache.

Counts are stored under the SHA-256 digests of the text and of the tokenizer
file, so a text is encoded once per tokenizer version however often it occurs
and however often the job runs.  A run joins its texts' digests to the stored
counts, encodes the distinct misses, and appends them.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator
from functools import lru_cache

import pandas as pd
import sentencepiece
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kestrel.sources.tables import path_exists

WORDS_REMEMBERED = 900_000
CACHE_SCHEMA = "text_digest binary, tokenizer_digest binary, n_tokens long"


@lru_cache(maxsize=1)
def word_counter(model: bytes) -> Callable[[str], int]:
    """A function that counts a text's tokens as the SentencePiece library does.

    No piece of most models reaches over the start of a word: a space is only
    ever a piece's first character.  Then a text's count is the sum of its
    words' counts, and each word is encoded once.  Other models encode whole texts.
    """
    encoder = sentencepiece.SentencePieceProcessor(model_proto=model)
    space = "▁"
    pieces = [encoder.id_to_piece(i) for i in range(encoder.vocab_size())]
    crossing = any(space in p.lstrip(space) for p in pieces)
    # Splitting also needs texts to be kept as they are, with one space put before.
    as_is = encoder.encode("a  é ﬁ", out_type=str)
    if crossing or "".join(as_is) != f"{space}a{space * 2}é{space}ﬁ":
        return lambda text: len(encoder.encode(text))
    known: dict[str, int] = {}

    def count(text: str) -> int:
        words = text.split(" ")
        if "" in words:  # runs of spaces, which belong to the word after them
            words, runs, spaces = [], words, 0
            for run in runs[:-1]:
                if run:
                    words.append(" " * spaces + run)
                    spaces = 0
                else:
                    spaces += 1
            if runs[-1] or len(runs) > 1:
                words.append(" " * spaces + runs[-1])
        missing = [w for w in set(words) if w not in known]
        if missing:
            if len(known) > WORDS_REMEMBERED:
                known.clear()
                missing = list(set(words))
            known.update(zip(missing, map(len, encoder.encode(missing, num_threads=1))))
            known[""] = 1  # a single space at the end of a text
        return sum(map(known.__getitem__, words))

    def counted(text: str) -> int:
        return count(text.replace(space, " ")) if text else 0

    return counted


def _encode(model: bytes) -> Callable[[Iterator[pd.DataFrame]], Iterator[pd.DataFrame]]:
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        count = word_counter(model)
        for batch in batches:
            yield pd.DataFrame({"text_digest": batch["text_digest"],
                                "n_tokens": [count(text) for text in batch["text"]]})
    return run


def count_tokens(docs: DataFrame, model: bytes, cache: str, id_col: str = "doc_id",
                 text_col: str = "text") -> DataFrame:
    """``id_col, n_bytes, n_tokens`` for every row; grows the table at ``cache``.

    ``model`` is the content of a SentencePiece model file.  Counts exclude
    begin, end and other added tokens.  NULL counts as the empty text, which
    has no tokens.  Equal texts are encoded once, from the row with the
    smallest identifier; identifiers may repeat or be NULL.  Two runs may append to one cache at a time: a digest
    stored twice has equal counts.  An empty table gives an empty result.
    """
    spark = docs.sparkSession
    version = F.lit(hashlib.sha256(model).digest())
    text = F.coalesce(F.col(text_col), F.lit(""))
    digest: Column = F.unhex(F.sha2(text, 256))
    keyed = docs.select(F.col(id_col).alias("id"), digest.alias("text_digest"),
                        F.octet_length(text).cast("long").alias("n_bytes")).checkpoint()
    if not path_exists(spark, cache):
        spark.createDataFrame([], CACHE_SCHEMA).write.mode("append").parquet(cache)
    misses = (keyed.groupBy("text_digest").agg(F.min("id").alias("id"))
              .join(_stored(docs, cache, version), "text_digest", "left_anti"))
    texts = docs.select(F.col(id_col).alias("of"), digest.alias("digest"), text.alias("text"))
    (misses.join(texts, F.col("id").eqNullSafe(F.col("of")) & (F.col("text_digest") == F.col("digest")))
     .select("text_digest", "text")
     .mapInPandas(_encode(model), "text_digest binary, n_tokens long")
     .select("text_digest", version.alias("tokenizer_digest"), "n_tokens")
     .write.mode("append").parquet(cache))
    return (keyed.join(_stored(docs, cache, version), "text_digest")
            .select(F.col("id").alias(id_col), "n_bytes", "n_tokens"))


def _stored(docs: DataFrame, cache: str, version: Column) -> DataFrame:
    table = docs.sparkSession.read.schema(CACHE_SCHEMA).parquet(cache)
    return (table.where(F.col("tokenizer_digest") == version)
            .groupBy("text_digest").agg(F.max("n_tokens").alias("n_tokens")))
