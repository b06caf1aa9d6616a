"""Ask, for many hashes of many documents, which of them other documents hold too.

Documents are dealt into parts by identifier.  A part sends its sorted distinct keys to
buckets by value, packed, and gets one byte per key back.  A key is sent once per part
however often the part holds it, so frequent keys make no bucket large.  Keys are 64-bit
hashes whose lowest bit is free to say that the part holds the key more than once.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

PART_BYTES = 8 << 20
SHARED, ONE_BEFORE, ONE_AFTER = 1, 2, 4
KEYS = "bucket int, part int, keys binary, before binary, after binary"
ANSWERS = "part int, bucket int, answer binary"
_FLAG = np.uint64(1)


def part_count(docs: DataFrame, text_col: str) -> int:
    """Parts of about :data:`PART_BYTES` of text, and enough of them for all tasks."""
    size = docs.agg(F.sum(F.octet_length(text_col))).first()[0] or 0
    return max(2 * int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions")), math.ceil(size / PART_BYTES))


def deal(docs: DataFrame, id_col: str, text_col: str, parts: int) -> DataFrame:
    """``part, id, text`` of every document; NULL becomes the empty text."""
    return docs.select(F.pmod(F.xxhash64(F.col(id_col).cast("long")), F.lit(parts)).cast("int").alias("part"),
                       F.col(id_col).cast("long").alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))


def part_of(table: pa.Table) -> int:
    return table["part"][0].as_py() if table.num_rows else 0


def distinct(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Sorted distinct keys, the order that sorts all, and where each key starts in it."""
    order = np.argsort(keys, kind="stable")
    ordered = keys[order]
    first = np.flatnonzero(np.concatenate((np.ones(min(len(keys), 1), bool), ordered[1:] != ordered[:-1])))
    return ordered[first], order, first


def alike(values: np.ndarray, order: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Per key, the value that all its occurrences have, or 0 if they differ."""
    if not len(first):
        return values[:0]
    low, high = np.minimum.reduceat(values[order], first), np.maximum.reduceat(values[order], first)
    return np.where(low == high, low, 0).astype(values.dtype)


def pack_keys(buckets: int, part: int, keys: np.ndarray, before: np.ndarray | None = None,
              after: np.ndarray | None = None) -> pa.Table:
    """Rows of :data:`KEYS` for sorted distinct keys; high bits choose the bucket."""
    cuts = np.searchsorted(_bucket(keys, buckets), np.arange(buckets + 1))
    rows = [b for b in range(buckets) if cuts[b] < cuts[b + 1]]

    def packed(values: np.ndarray | None) -> pa.Array:
        return pa.array([None if values is None else values[cuts[b]:cuts[b + 1]].tobytes() for b in rows], pa.binary())

    # The highest bytes of sorted keys hardly change, so Spark's compression of shuffles shrinks them if they stand together.
    by_byte = [keys[cuts[b]:cuts[b + 1]].view(np.uint8).reshape(-1, 8).T.tobytes() for b in rows]
    return pa.table({"bucket": pa.array(rows, pa.int32()), "part": pa.array([part] * len(rows), pa.int32()),
                     "keys": pa.array(by_byte, pa.binary()), "before": packed(before), "after": packed(after)})


def unpack_keys(packed: bytes) -> np.ndarray:
    return np.frombuffer(packed, np.uint8).reshape(8, -1).T.copy().view(np.uint64).ravel()


def _bucket(keys: np.ndarray, buckets: int) -> np.ndarray:
    return ((keys >> np.uint64(32)) * np.uint64(buckets) >> np.uint64(32)).astype(np.int64)


def answer_keys(table: pa.Table) -> pa.Table:
    """One byte for every key that a part sent to this bucket."""
    keys = [unpack_keys(k) for k in table["keys"].to_pylist()]
    _, order, first = distinct(np.concatenate(keys) & ~_FLAG)
    group = np.empty(len(order), np.int64)
    group[order] = np.repeat(np.arange(len(first)), np.diff(np.append(first, len(order))))
    # The lowest bit of a key tells that its part holds it more than once.
    twice = np.bitwise_or.reduceat((np.concatenate(keys) & _FLAG)[order], first)
    answer = np.where((np.diff(np.append(first, len(order))) > 1) | (twice > 0), SHARED, 0)
    for name, flag in (("before", ONE_BEFORE), ("after", ONE_AFTER)):
        if table[name].null_count == 0:
            values = np.concatenate([np.frombuffer(v, np.uint32) for v in table[name].to_pylist()])
            answer = answer + np.where(alike(values, order, first) > 0, flag, 0)
    cuts = np.cumsum([len(k) for k in keys])[:-1]
    return pa.table({"part": table["part"], "bucket": table["bucket"], "answer": pa.array(
        [a.tobytes() for a in np.split(answer.astype(np.uint8)[group], cuts)], pa.binary())})


def read_answers(table: pa.Table) -> np.ndarray:
    """The answers of all buckets, in the order of the part's sorted keys."""
    return np.frombuffer(b"".join(table.sort_by("bucket")["answer"].to_pylist()), np.uint8)


def look_up(keys: np.ndarray, sent: np.ndarray, answers: np.ndarray) -> np.ndarray:
    if not len(sent):
        return np.zeros(len(keys), np.uint8)
    at = np.minimum(np.searchsorted(sent, keys), len(sent) - 1)
    return np.where(sent[at] == keys, answers[at], 0).astype(np.uint8)
