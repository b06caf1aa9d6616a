"""Passages that repeat across documents, by compaction of a De Bruijn graph.

Every run of ``length`` words is an edge of the graph.  Where all occurrences of an
edge are followed by one and the same edge, and that one always follows it, the two
join to a longer path; a copied passage is mostly one path however long it is.
Hashes only propose paths.  Each is then read again at its source coordinates (document and
first word), paths are grouped by a cryptographic digest of their words, and every path but
the earliest of each group is a repeat.

Which edges repeat, and with what neighbours, is found by an exchange of hashes
between parts of the corpus.  A first exchange, over a sample of shorter runs that has
one in every run of ``length`` words, rules out most of the corpus: a run can only
repeat if its sampled shorter run does.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from hashlib import blake2b

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kestrel.llm import hashing
from kestrel.llm.exchange import (ANSWERS, KEYS, ONE_AFTER, ONE_BEFORE, SHARED, alike, answer_keys, distinct, look_up,
                                  pack_keys, part_count, part_of, read_answers)

SPANS = "read binary, path long, part int, row int, id long, first_word long, n_words long"


def _deal(docs: DataFrame, id_col: str, text_col: str, parts: int) -> DataFrame:
    """``part, id, text`` of every document, so that equal rows share a part; NULL becomes the empty text."""
    rows = docs.select(F.col(id_col).cast("long").alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    return rows.select(F.pmod(F.xxhash64("id", "text"), F.lit(parts)).cast("int").alias("part"), "id", "text")


def _in_order(docs: pa.Table) -> pa.Table:
    """A part's documents by identifier and text: the place of a document here is its ``row``."""
    return docs.sort_by([("id", "ascending"), ("text", "ascending")])


class Runs:
    """The runs of ``length`` words in one part."""

    def __init__(self, table: pa.Table, length: int):
        self.docs = _in_order(table)
        text = self.docs["text"].combine_chunks()
        text = text if isinstance(text, pa.Array) else pa.concat_arrays(text.chunks)
        words, starts = [], [np.zeros(1, np.int64)]
        for _, some in hashing.slices(text):
            found, _, _, first = hashing.word_hashes(*hashing.text_bytes(some))
            words.append(found)
            starts.append(first[1:] + starts[-1][-1])
        self.words = np.concatenate([*words, np.zeros(0, np.uint64)])
        self.starts = np.concatenate(starts)
        self.document = np.repeat(np.arange(table.num_rows), np.diff(self.starts))
        self.length = length
        count = max(len(self.words) - length + 1, 0)
        self.inside = self.document[:count] == self.document[length - 1:length - 1 + count]

    def samples(self) -> tuple[np.ndarray, np.ndarray]:
        """For each run the smallest hash of the shorter runs in it, and all of those."""
        short = max(1, self.length * 2 // 5)
        grams = hashing.ngram_hashes(self.words, short)
        width, lowest, covered = self.length - short + 1, grams, 1
        while covered < width:
            step = min(covered, width - covered)
            lowest = np.minimum(lowest[:-step], lowest[step:])
            covered += step
        return lowest[:len(self.inside)], grams


def _sampled(runs: Runs) -> np.ndarray:
    """Distinct sampled hashes; the lowest bit says whether the part repeats them."""
    lowest, grams = runs.samples()
    wanted = np.unique(lowest[runs.inside] & ~np.uint64(1))
    keys, _, first = distinct(grams & ~np.uint64(1))
    often = np.diff(np.append(first, len(grams))) > 1
    return wanted | often[np.searchsorted(keys, wanted)].astype(np.uint64) if len(wanted) else wanted


def _edges(runs: Runs, samples: pa.Table) -> tuple[np.ndarray, ...]:
    """Runs whose sample repeats: their places, hashes, and sorted distinct keys."""
    lowest, _ = runs.samples()
    likely = look_up(lowest & ~np.uint64(1), _sampled(runs) & ~np.uint64(1), read_answers(samples)) > 0
    at = np.flatnonzero(likely & runs.inside)
    edges = hashing.ngram_hashes(runs.words, runs.length)[at] & ~np.uint64(1)
    return at, edges, *distinct(edges)


def _send_samples(length: int, buckets: int) -> Callable:
    return lambda docs: pack_keys(buckets, part_of(docs), _sampled(Runs(docs, length)))


def _send_edges(length: int, buckets: int) -> Callable:
    def run(docs: pa.Table, samples: pa.Table) -> pa.Table:
        runs = Runs(docs, length)
        at, _, keys, order, first = _edges(runs, samples)
        marks = np.concatenate((runs.words, np.zeros(1, np.uint64))).astype(np.uint32) | np.uint32(1)
        start = runs.starts[runs.document[at]] == at
        end = runs.starts[runs.document[at] + 1] == at + length
        before = np.where(start, 0, marks[at - 1]).astype(np.uint32)
        after = np.where(end, 0, marks[at + length]).astype(np.uint32)
        often = np.diff(np.append(first, len(order))) > 1
        return pack_keys(buckets, part_of(docs), keys | often.astype(np.uint64),
                       alike(before, order, first), alike(after, order, first))
    return run


def _paths(length: int) -> Callable:
    """Paths of repeated edges with their source coordinates."""
    def run(docs: pa.Table, answers: pa.Table) -> pa.Table:
        runs = Runs(docs, length)
        # Samples have no neighbours, so the two exchanges' answers are told apart by name.
        at, edges, keys, _, _ = _edges(runs, answers.filter(pc.equal(answers["edges"], False)))
        found = look_up(edges, keys, read_answers(answers.filter(answers["edges"])))
        repeated = (found & SHARED) > 0
        at, edges, found = at[repeated], edges[repeated], found[repeated]
        joined = np.zeros(len(at), bool)
        joined[1:] = ((at[1:] == at[:-1] + 1) & (runs.document[at[1:]] == runs.document[at[:-1]])
                      & ((found[:-1] & ONE_AFTER) > 0) & ((found[1:] & ONE_BEFORE) > 0))
        first = np.flatnonzero(~joined)
        size = np.diff(np.append(first, len(at)))
        document = runs.document[at[first]]
        return _spans(runs.docs, edges[first].astype(np.int64), document, at[first] - runs.starts[document], size + length - 1)
    return run


def _spans(docs: pa.Table, path: np.ndarray, row: np.ndarray, first_word: np.ndarray, n_words: np.ndarray) -> pa.Table:
    """Rows of :data:`SPANS` for spans of words, in order of ``row``."""
    read = pa.array(_digests(docs["text"], row, first_word, n_words), pa.binary())
    return pa.table({"read": read, "path": path, "part": pa.array(np.full(len(row), part_of(docs), np.int32)),
                     "row": row.astype(np.int32), "id": docs["id"].take(pa.array(row)),
                     "first_word": first_word.astype(np.int64), "n_words": n_words.astype(np.int64)})


def _digests(texts: pa.ChunkedArray, row: np.ndarray, first_word: np.ndarray, n_words: np.ndarray) -> Iterator[bytes]:
    current = -1
    for at, first, count in zip(row.tolist(), first_word.tolist(), n_words.tolist()):
        if at != current:
            current, words = at, texts[at].as_py().encode().split()
            line = b" ".join([*words, b""])
            starts = np.cumsum([0, *map(len, words)]) + np.arange(len(words) + 1)
        yield blake2b(line[starts[first]:starts[first + count]], digest_size=16).digest()


def _single_runs(length: int) -> Callable:
    """The runs of ``length`` words in given spans, each as a span of its own."""
    def run(docs: pa.Table, spans: pa.Table) -> pa.Table:
        spans = spans.sort_by("row")
        runs = spans["n_words"].to_numpy() - length + 1
        place = np.arange(runs.sum()) - np.repeat(np.cumsum(runs) - runs, runs)
        row, first, path = (np.repeat(spans[c].to_numpy(), runs) for c in ("row", "first_word", "path"))
        return _spans(_in_order(docs), path, row, first + place, np.full(len(row), length))
    return run


def _repeats(dealt: DataFrame, length: int, parts: int) -> DataFrame:
    """``part, row, first_word, id, n_words`` of spans that read like an earlier one."""
    buckets = max(8, parts // 4)
    by_part = dealt.groupBy("part")
    samples = (by_part.applyInArrow(_send_samples(length, buckets), KEYS)
               .groupBy("bucket").applyInArrow(answer_keys, ANSWERS))
    edges = (by_part.cogroup(samples.groupBy("part")).applyInArrow(_send_edges(length, buckets), KEYS)
             .groupBy("bucket").applyInArrow(answer_keys, ANSWERS))
    answers = samples.withColumn("edges", F.lit(False)).union(edges.withColumn("edges", F.lit(True)))
    paths = by_part.cogroup(answers.groupBy("part")).applyInArrow(_paths(length), SPANS).checkpoint()
    # Rows of a group meet only as partial minimums, so its size does not matter.
    place = F.struct(F.col("id").isNull().alias("unnamed"), "id", "part", "row", "first_word")
    groups = paths.groupBy("path", "read").agg(F.min(place).alias("source")).checkpoint()
    # Paths that start with the same hash read the same, unless different words share a hash.
    # Those paths may still repeat in part, so their runs are compared one by one.
    mixed = groups.groupBy("path").count().where("count > 1").select("path").checkpoint()
    if mixed.head(1):
        apart = by_part.cogroup(paths.join(mixed, "path", "left_semi").groupBy("part")).applyInArrow(_single_runs(length), SPANS)
        paths = paths.join(mixed, "path", "left_anti").unionByName(apart.withColumn("path", F.lit(0).cast("long"))).checkpoint()
        groups = paths.groupBy("path", "read").agg(F.min(place).alias("source")).checkpoint()
    columns = ["part", "row", "first_word"]
    sources = groups.select(*[f"source.{c}" for c in columns], F.lit(None).cast("long").alias("id"), F.lit(0).alias("n_words"))
    # A span that is a source appears twice here.
    return (paths.select(*columns, "id", "n_words").union(sources).repartition("part").groupBy(*columns)
            .agg(F.max("id").alias("id"), F.max("n_words").alias("n_words"), F.min("n_words").alias("least"))
            .where("least > 0").drop("least"))


def repeated_passages(docs: DataFrame, length: int = 50, id_col: str = "doc_id", text_col: str = "text",
                      parts: int | None = None) -> DataFrame:
    """Passages of at least ``length`` words that read like an earlier one.

    Returns ``id_col, first_word, n_words``: the words from place ``first_word`` (from 0)
    on repeat words that start in a document with a smaller identifier, or earlier in
    the same one.  Passages of one document may overlap.  Words are runs of characters
    other than blanks, tabs and line ends, compared as they are.  NULL and texts of fewer
    than ``length`` words have none.  Rows that share an identifier are documents of their own, in a
    fixed order; those without one come last.
    """
    parts = parts or part_count(docs, text_col)
    return _repeats(_deal(docs, id_col, text_col, parts), length, parts).select(
        F.col("id").alias(id_col), "first_word", "n_words")


def _cut(docs: pa.Table, passages: pa.Table) -> pa.Table:
    """Texts without the words that any passage covers."""
    docs = _in_order(docs)
    spans: dict[int, list[tuple[int, int]]] = {}
    for i, first, size in zip(*(passages[c].to_pylist() for c in ("row", "first_word", "n_words"))):
        spans.setdefault(i, []).append((first, first + size))
    texts, counts, removed = [], [], []
    for i, text in enumerate(docs["text"]):
        words = text.as_py().encode().split()
        counts.append(len(words))
        if i in spans:
            keep = np.ones(len(words), bool)
            for start, end in spans[i]:
                keep[start:end] = False
            words = [words[at] for at in np.flatnonzero(keep)]
        removed.append(counts[-1] - len(words))
        texts.append(b" ".join(words).decode())
    return pa.table({"id": docs["id"], "text": pa.array(texts, pa.string()), "n_words": pa.array(counts, pa.int64()),
                     "n_removed": pa.array(removed, pa.int64())})


def remove_repeated_passages(docs: DataFrame, length: int = 50, id_col: str = "doc_id",
                             text_col: str = "text") -> DataFrame:
    """Every document without the words of its :func:`repeated_passages`.

    Returns ``id_col, text, n_words, n_removed``: the remaining words joined by single
    spaces, and how many there were and went.  NULL becomes the empty text.
    """
    parts = part_count(docs, text_col)
    dealt = _deal(docs, id_col, text_col, parts)
    passages = _repeats(dealt, length, parts).select("part", "row", "first_word", "n_words")
    return (dealt.groupBy("part").cogroup(passages.groupBy("part"))
            .applyInArrow(_cut, "id long, text string, n_words long, n_removed long")
            .withColumnRenamed("id", id_col).withColumnRenamed("text", text_col))
