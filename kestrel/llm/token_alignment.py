"""Which tokens of two tokenizers stand for the same text.

Both encodings of a text are cut wherever a token of each ends at the same byte.
Tokens of one group cover the same bytes, so every pair of them is linked, and
how many documents link a pair tells how well the two identifiers match.

Most groups hold one token of each kind with equal bytes.  Which identifier of the second
vocabulary has the bytes of one of the first is worked out beforehand, so these links
are counted in arrays as long as the vocabulary.  Only pairs of
irregular groups are shuffled.
"""

from __future__ import annotations

import hashlib
import json
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kestrel.config import new_work_path
from kestrel.llm.hashing import slices
from kestrel.operators.relational import join_groups

TEXT_BYTES = 2 << 20  # encoded at once
PAIRS_AT_ONCE = 1 << 22
SPACE = "▁"
# How byte-level vocabularies split a text before they merge bytes.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def _byte_characters() -> dict[str, int]:
    """The printable character by which a byte-level vocabulary writes each byte."""
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(0x100 + i): b for i, b in enumerate(others)}


def byte_level_encoding(file: bytes) -> tuple[tiktoken.Encoding, list[bytes]]:
    """The tokenizer of a byte-level BPE's JSON file, without special tokens, and the bytes of all identifiers.

    Identifiers must follow the order of merges, as an encoding by ranks needs; then it gives the same tokens
    as the file's own library, several times faster.
    """
    content = json.loads(file)
    vocabulary, value = content["model"]["vocab"], _byte_characters()
    merged = [vocabulary["".join(m.split(" ") if isinstance(m, str) else m)] for m in content["model"]["merges"]]
    if content["pre_tokenizer"]["type"] != "ByteLevel" or content["normalizer"] or merged != sorted(merged):
        raise ValueError("not a byte-level vocabulary in the order of its merges")
    special = {token["content"] for token in content["added_tokens"]}
    spelled = {i: bytes(map(value.__getitem__, token)) for token, i in vocabulary.items() if token not in special}
    ranks = {token: i for i, token in spelled.items()}
    return (tiktoken.Encoding("byte-level", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={}),
            [spelled.get(i, b"") for i in range(max(vocabulary.values()) + 1)])


class Aligner:
    """Encodes texts by a byte-level vocabulary (A) and a piece vocabulary (B) and groups the tokens."""

    def __init__(self, byte_level: bytes, pieces: bytes):
        self.a, self.a_bytes = byte_level_encoding(byte_level)
        self.b = sentencepiece.SentencePieceProcessor(model_proto=pieces)
        self.b_bytes = []
        for i in range(self.b.vocab_size()):
            piece = self.b.id_to_piece(i)
            hidden = self.b.is_control(i) or self.b.is_unknown(i) or self.b.is_unused(i)
            self.b_bytes.append(bytes([int(piece[3:5], 16)]) if self.b.is_byte(i)
                                else b"" if hidden else piece.replace(SPACE, " ").encode())
        self.a_size, self.b_size = (np.array(list(map(len, t)), np.int64) for t in (self.a_bytes, self.b_bytes))
        # A byte that has a piece of its own is rarely spelled as a byte, and its piece comes later.
        by_bytes = {spelled: i for i, spelled in enumerate(self.b_bytes) if spelled}
        self.same = np.array([by_bytes.get(spelled, -1) for spelled in self.a_bytes], np.int64)
        # Tokens as they are written in a text's list of groups: A's with , and |, then B's with , and ;
        self.written = [b"%d%s" % (i, mark) for size, marks in ((len(self.a_bytes), b",|"), (len(self.b_bytes), b",;"))
                        for mark in (marks[:1], marks[1:]) for i in range(size)]

    def encode(self, texts: list[str]) -> tuple[list[list[int]], list[list[int]]]:
        """Identifiers of both kinds; none for texts that either tokenizer changes."""
        a = [self.a.encode_ordinary(" " + t) for t in texts]
        b = self.b.encode(texts, num_threads=1)
        for i, text in enumerate(texts):
            spelled = b" " + text.encode()
            if not text or any(b"".join(map(table.__getitem__, ids)) != spelled
                               for table, ids in ((self.a_bytes, a[i]), (self.b_bytes, b[i]))):
                a[i], b[i] = [], []
        return a, b

    def align(self, texts: list[str]) -> dict[str, pa.Array]:
        """Counts, digest and linked pairs of each text.

        ``same_ids`` are the A identifiers linked with the B identifier of equal bytes and
        ``pairs`` all other linked pairs, as A * size of B + B; ``same_links`` and
        ``pair_links`` say how often each is linked.
        """
        a, b = self.encode(texts)
        n_a, n_b = (np.array(list(map(len, ids)), np.int64) for ids in (a, b))
        a, b = (np.fromiter(chain.from_iterable(side), np.int64, n.sum()) for side, n in ((a, n_a), (b, n_b)))
        end_a, end_b = np.cumsum(self.a_size[a]), np.cumsum(self.b_size[b])
        ends = np.zeros(end_a[-1] + 1 if len(a) else 1, np.int8)
        ends[end_a] = 1
        ends[end_b] += 2
        last_a, last_b = ends[end_a] == 3, ends[end_b] == 3
        group_a, group_b = np.cumsum(last_a) - last_a, np.cumsum(last_b) - last_b
        in_a, in_b = np.bincount(group_a), np.bincount(group_b)
        text_of = np.repeat(np.arange(len(texts)), n_a)[last_a]

        # Every token's place in the list of groups, where a group's A tokens come before its B tokens.
        written = np.empty(len(a) + len(b), np.int64)
        written[np.arange(len(a)) + (np.cumsum(in_b) - in_b)[group_a]] = a + last_a * len(self.a_bytes)
        written[np.arange(len(b)) + np.cumsum(in_a)[group_b]] = b + last_b * len(self.b_bytes) + 2 * len(self.a_bytes)
        written, until = written.tolist(), np.concatenate(([0], np.cumsum(n_a + n_b))).tolist()
        digests = [hashlib.sha256(b"".join(map(self.written.__getitem__, written[i:j]))[:-1]).hexdigest() if j > i else ""
                   for i, j in zip(until[:-1], until[1:])]

        regular = (in_a == 1) & (in_b == 1)
        regular[regular] = self.same[a[regular[group_a]]] == b[regular[group_b]]
        width = len(self.b_bytes)
        pair_text, pairs, links = self._irregular(a, b, group_a, group_b, ~regular, text_of)
        same = self.same[pairs // width] == pairs % width
        ids = a[regular[group_a]]
        same_text, same_ids, same_links = _summed(
            np.concatenate([text_of[regular], pair_text[same]]), np.concatenate([ids, pairs[same] // width]),
            np.concatenate([np.ones(len(ids), np.int64), links[same]]), len(self.a_bytes))
        pair_text, pairs, links = pair_text[~same], pairs[~same], links[~same]

        def lists(of: np.ndarray, values: np.ndarray, kind: pa.DataType) -> pa.Array:
            bounds = np.searchsorted(of, np.arange(len(texts) + 1))
            return pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), pa.array(values, kind))

        return {
            "n_a": pa.array(n_a), "n_b": pa.array(n_b),
            "n_groups": pa.array(np.bincount(text_of, minlength=len(texts))),
            "n_links": pa.array(np.bincount(text_of, in_a * in_b, len(texts)).astype(np.int64)),
            "groups_sha256": pa.array(digests, pa.string()),
            "same_ids": lists(same_text, same_ids, pa.int32()), "same_links": lists(same_text, same_links, pa.int64()),
            "pairs": lists(pair_text, pairs, pa.int64()), "pair_links": lists(pair_text, links, pa.int64())}

    def _irregular(self, a: np.ndarray, b: np.ndarray, group_a: np.ndarray, group_b: np.ndarray,
                   wanted: np.ndarray, text_of: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Text, pair and number of links for all pairs of the wanted groups."""
        number = np.cumsum(wanted) - 1
        sides = []
        for ids, group, size in ((a, group_a, len(self.a_bytes)), (b, group_b, len(self.b_bytes))):
            inside = wanted[group]
            keys, often = np.unique(number[group[inside]] * size + ids[inside], return_counts=True)
            groups = keys // size
            sides.append((keys % size, often, np.searchsorted(groups, np.arange(number[-1] + 2 if len(number) else 1))))
        (ids_a, often_a, from_a), (ids_b, often_b, from_b) = sides
        sizes_a, sizes_b = np.diff(from_a), np.diff(from_b)
        texts = text_of[wanted]
        found = [(np.zeros(0, np.int64),) * 3]
        ends = np.cumsum(sizes_a * sizes_b)
        first = 0
        while first < len(texts):
            done = ends[first - 1] if first else 0
            last = max(first + 1, int(np.searchsorted(ends, done + PAIRS_AT_ONCE, side="right")))
            some = slice(first, last)
            # Each A token of a group is repeated for all B tokens of the group.
            rows = np.repeat(np.arange(from_a[first], from_a[last]), np.repeat(sizes_b[some], sizes_a[some]))
            starts = np.repeat(from_b[some], sizes_a[some])
            counts = np.repeat(sizes_b[some], sizes_a[some])
            columns = np.arange(len(rows)) - np.repeat(np.cumsum(counts) - counts, counts) + np.repeat(starts, counts)
            found.append(_summed(np.repeat(texts[some], sizes_a[some] * sizes_b[some]),
                                 ids_a[rows] * len(self.b_bytes) + ids_b[columns], often_a[rows] * often_b[columns],
                                 len(self.a_bytes) * len(self.b_bytes)))
            first = last
        if len(found) == 2:
            return found[1]
        return _summed(*map(np.concatenate, zip(*found)), len(self.a_bytes) * len(self.b_bytes))


def _summed(texts: np.ndarray, values: np.ndarray, links: np.ndarray,
            size: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct values below ``size`` of each text, with their links added up."""
    keys = texts * size + values
    order = np.argsort(keys, kind="stable")
    keys = keys[order]
    first = np.flatnonzero(np.diff(keys, prepend=-1))
    return keys[first] // size, keys[first] % size, np.add.reduceat(links[order], first) if len(first) else links[:0]


@lru_cache(maxsize=1)
def load(byte_level: bytes, pieces: bytes) -> Aligner:
    return Aligner(byte_level, pieces)


def align_tokens(docs: DataFrame, byte_level: bytes, pieces: bytes, id_col: str = "doc_id",
                 text_col: str = "text") -> DataFrame:
    """How the tokens of a byte-level tokenizer (A) match those of a piece tokenizer (B) in every text.

    Returns, for every row of ``docs``, ``id_col, n_a, n_b, n_groups, n_links, n_best,
    count_sum, groups_sha256``.  A pair of identifiers counts once for every row that links
    it.  ``n_best`` are the links whose pair counts as often as any pair of its A identifier,
    and ``count_sum`` adds up the counts of all links.  ``groups_sha256`` is the digest of
    the groups, written like ``12,7|340;9|18``.

    ``byte_level`` is the content of a tokenizer's JSON file, ``pieces`` that of a SentencePiece
    model that puts a space before texts; A encodes texts with that space too.  No special tokens are added, and
    their strings inside texts are plain text.  Texts that are NULL or empty, or that a tokenizer changes, have no
    tokens: counts of 0 and an empty digest.  Identifiers may repeat or be NULL.  An empty table gives an empty result.
    """
    spark = docs.sparkSession
    aligner = load(byte_level, pieces)
    known, width = len(aligner.a_bytes), len(aligner.b_bytes)

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner = load(byte_level, pieces)
        for batch in batches:
            for row, texts in slices(batch.column(1), TEXT_BYTES):
                yield pa.RecordBatch.from_pydict(
                    {"id": batch.column(0).slice(row, len(texts)), **aligner.align(texts.to_pylist())})

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = np.zeros(known, np.int64)
        for batch in batches:
            rows += np.bincount(batch.column(0).flatten().to_numpy(), minlength=known)
        seen = np.flatnonzero(rows)
        yield pa.RecordBatch.from_pydict({"a": seen, "n_rows": rows[seen]})

    rows = docs.select(F.col(id_col).alias("id"), F.coalesce(text_col, F.lit("")).alias("text"))
    path = new_work_path(spark, "token-alignment")
    (rows.mapInArrow(align, f"id {rows.schema['id'].dataType.simpleString()}, n_a long, n_b long, n_groups long, "
                            "n_links long, groups_sha256 string, same_ids array<int>, same_links array<long>, "
                            "pairs array<long>, pair_links array<long>")
     .withColumn("row", F.monotonically_increasing_id()).write.parquet(path))
    aligned = spark.read.parquet(path)

    same = aligned.select("same_ids").mapInArrow(count, "a long, n_rows long").groupBy("a").agg(
        F.sum("n_rows").alias("n_rows")).checkpoint()
    pairs = (aligned.select(F.explode("pairs").alias("pair")).groupBy("pair").agg(F.count(F.lit(1)).alias("n_rows"))
             .withColumn("a", F.expr(f"pair div {width}"))).checkpoint()
    # One row for each identifier of the vocabulary at most.
    most = same.unionByName(pairs.select("a", "n_rows")).groupBy("a").agg(F.max("n_rows").alias("most"))
    same_rows, most_rows = np.zeros(known, np.int64), np.zeros(known, np.int64)
    for a, n_rows, highest in most.join(same, "a", "left").select("a", "n_rows", "most").toLocalIterator():
        same_rows[a], most_rows[a] = n_rows or 0, highest

    def rate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists, links = batch.column("same_ids"), batch.column("same_links").flatten().to_numpy()
            ids, text = lists.flatten().to_numpy(), pc.list_parent_indices(lists).to_numpy()
            sums = [np.bincount(text, links * value, len(lists)).astype(np.int64)
                    for value in (same_rows[ids] == most_rows[ids], same_rows[ids])]
            yield pa.RecordBatch.from_pydict({"row": batch.column("row"), "best": sums[0], "counts": sums[1]})

    regular = aligned.select("row", "same_ids", "same_links").mapInArrow(rate, "row long, best long, counts long")
    rated = pairs.join(F.broadcast(most), "a").select("pair", "n_rows", (F.col("n_rows") == F.col("most")).alias("is_best"))
    links = aligned.select("row", F.explode(F.arrays_zip("pairs", "pair_links")).alias("link")).select(
        "row", F.col("link.pairs").alias("pair"), F.col("link.pair_links").alias("links"))
    irregular = join_groups(links, rated, ["pair"], "n_rows").select(
        "row", F.when(F.col("is_best"), F.col("links")).otherwise(0).alias("best"), (F.col("links") * F.col("n_rows")).alias("counts"))
    sums = regular.unionByName(irregular).groupBy("row").agg(
        F.sum("best").alias("n_best"), F.sum("counts").alias("count_sum"))
    return aligned.join(sums, "row").select(
        F.col("id").alias(id_col), "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256")
