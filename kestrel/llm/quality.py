"""Quality classifier without hand-made labels.

Several heuristics look at a text and vote "good", "bad" or nothing.  They
overlap and err, so expectation-maximisation estimates from their agreement how
often each is right, and how likely each combination of votes makes a text
good.  These probabilities are the labels from which a linear scorer over hashed
word shapes is trained, which then judges every text, also where no heuristic voted.

Only counts per combination of votes (at most 3 to the power of the number of
heuristics) and a bounded training sample reach the driver.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kestrel.llm import hashing

TRAINING_ROWS = 8_000
TEXT_BYTES = 1 << 20  # measured at once; the working arrays take some thirty times as much
BUCKETS = 1024
UPPER, LOWER, DIGIT, BLANK, END, QUOTE, SYMBOL, OTHER = range(8)
#: Each heuristic: its measure, the value up to which a text is good, and the
#: value from which it is bad.  Between them it abstains.
HEURISTICS = {
    "symbol_share": (0.02, 0.06),        # characters that prose seldom holds
    "upper_share": (0.12, 0.5),          # capitals among Latin letters
    "repeated_neighbours": (0.02, 0.2),  # words equal to the word before
    "repeated_trigrams": (0.15, 0.6),    # three-word runs seen before in the text
    "wordless_share": (0.02, 0.15),      # words without letters or digits
    "marked_words": (0.08, 0.4),         # words that end in a symbol or exclamation mark
}


def _classes() -> np.ndarray:
    kinds = np.full(256, SYMBOL, np.uint8)
    kinds[128:] = OTHER  # letters beyond ASCII
    for start, end, kind in (("A", "Z", UPPER), ("a", "z", LOWER), ("0", "9", DIGIT)):
        kinds[ord(start):ord(end) + 1] = kind
    kinds[[9, 10, 11, 12, 13, 32]] = BLANK
    kinds[[ord(c) for c in ".,;:?"]] = END
    kinds[[ord(c) for c in "'\"()-"]] = QUOTE
    return kinds


_KIND = _classes()


def _per_text(values: np.ndarray, starts: np.ndarray) -> np.ndarray:
    sums = np.concatenate(([0], np.cumsum(values, dtype=np.int64)))
    return sums[starts[1:]] - sums[starts[:-1]]


def measure(column: pa.Array, with_shapes: bool = True) -> tuple[np.ndarray, np.ndarray | None]:
    """The heuristics' measures and the hashed word shapes of each text."""
    data, offsets = hashing.text_bytes(column)
    words, first, end, starts = hashing.word_hashes(data, offsets)
    kinds = _KIND[data]
    n_bytes, n_words = np.diff(offsets), np.diff(starts)
    text = np.repeat(np.arange(len(column)), n_words)
    share = lambda part, whole: part / np.maximum(whole, 1)
    repeated = np.zeros(len(words), bool)
    repeated[1:] = (words[1:] == words[:-1]) & (text[1:] == text[:-1])
    trigrams = np.zeros(len(words), np.uint64)
    found = hashing.ngram_hashes(words, 3)
    trigrams[:len(found)] = found ^ hashing.mix(text[:len(found)].astype(np.uint64))
    order = np.argsort(trigrams, kind="stable")
    seen = np.zeros(len(words), bool)
    seen[order[1:]] = trigrams[order[1:]] == trigrams[order[:-1]]
    letters = np.concatenate(([0], np.cumsum((kinds <= DIGIT) | (kinds == OTHER))))
    wordless = letters[end] == letters[first]
    head, tail = kinds[first], kinds[end - 1]
    marked = ((tail == SYMBOL) & ~wordless)
    upper, lower = (_per_text(kinds == k, offsets) for k in (UPPER, LOWER))
    measures = np.stack([
        share(_per_text(kinds == SYMBOL, offsets), n_bytes), share(upper, upper + lower),
        share(_per_text(repeated, starts), n_words), share(_per_text(seen, starts), n_words),
        share(_per_text(wordless, starts), n_words), share(_per_text(marked, starts), n_words)], axis=1)
    if not with_shapes:
        return measures, None
    # A word's shape: kinds of its first and last two characters, its length, whether it repeats.
    before = np.where(end - first > 1, kinds[np.maximum(end - 2, 0)], 8)
    size = np.minimum(np.log2(end - first).astype(np.int64), 7)
    shape = (((head * np.int64(9) + before) * 9 + tail) * 8 + size) * 4 + repeated * 2 + seen
    bucket = (hashing.mix(shape.astype(np.uint64)) % np.uint64(BUCKETS)).astype(np.int64)
    counts = np.bincount(text * BUCKETS + bucket, minlength=len(column) * BUCKETS).reshape(-1, BUCKETS)
    shapes = np.sqrt(counts / np.maximum(n_words, 1)[:, None]).astype(np.float32)
    return measures, shapes


def votes(measures: np.ndarray) -> np.ndarray:
    """1 for good, 0 for bad and -1 for no vote, by text and heuristic."""
    good, bad = np.array(list(HEURISTICS.values())).T
    return np.where(measures <= good, 1, np.where(measures >= bad, 0, -1)).astype(np.int8)


def fit_labels(patterns: np.ndarray, counts: np.ndarray, rounds: int = 100) -> np.ndarray:
    """Probability that a text is good, for each combination of votes.

    Expectation-maximisation over the heuristics' rates of voting good, bad or
    not at all for good and for bad texts, starting from a majority vote.
    """
    cast = np.stack([patterns == v for v in (-1, 0, 1)], axis=2).astype(float)
    good = np.clip(((patterns == 1).sum(1) + 1) / ((patterns >= 0).sum(1) + 2), 0.05, 0.95)
    good = np.where((patterns == 0).any(1), np.minimum(good, 0.4), good)
    for _ in range(rounds):
        likelihood = []
        for weight in (good * counts, (1 - good) * counts):
            rates = np.einsum("p,phv->hv", weight, cast) + 1.0
            rates /= rates.sum(1, keepdims=True)
            likelihood.append(np.log(weight.sum() + 1.0) + np.einsum("phv,hv->p", cast, np.log(rates)))
        good = 1 / (1 + np.exp(np.clip(likelihood[1] - likelihood[0], -50, 50)))
    return good


def fit_scorer(shapes: np.ndarray, good: np.ndarray, steps: int = 400, penalty: float = 1e-4) -> np.ndarray:
    """Weights (the last one is the offset) of a logistic scorer for soft labels.

    Both classes weigh the same, however rare bad texts are.
    """
    x = np.hstack([shapes, np.ones((len(shapes), 1), np.float32)])
    weight = good / max(good.sum(), 1) + (1 - good) / max((1 - good).sum(), 1)
    weight /= max(weight.sum(), 1e-9)
    w, speed = np.zeros(x.shape[1], np.float32), np.zeros(x.shape[1], np.float32)
    for _ in range(steps):  # gradient steps with momentum
        error = (1 / (1 + np.exp(-np.clip(x @ w, -30, 30))) - good) * weight
        speed = 0.9 * speed - 2.0 * ((error.astype(np.float32) @ x) + penalty * w)
        w = w + speed
    return w


def _each(work: Callable[[np.ndarray, np.ndarray | None], dict], with_shapes: bool = True) -> Callable:
    """Apply ``work`` to measures and shapes of bounded runs of rows (id, text)."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, part in hashing.slices(batch.column(1), TEXT_BYTES):
                for at in range(0, len(part), 2048):
                    some = part.slice(at, 2048)
                    found = work(*measure(some, with_shapes))
                    yield pa.RecordBatch.from_pydict({"id": batch.column(0).slice(row + at, len(some)), **found})
    return run


def _vote(measures: np.ndarray, shapes: np.ndarray | None) -> dict:
    return {"votes": pa.array([v.tobytes() for v in votes(measures)], pa.binary())}


def _sample(measures: np.ndarray, shapes: np.ndarray) -> dict:
    return _vote(measures, shapes) | {"shapes": pa.array([s.tobytes() for s in shapes.astype(np.float16)], pa.binary())}


def train(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
          training_rows: int = TRAINING_ROWS) -> np.ndarray:
    """Scorer weights from the votes on all texts and shapes of about ``training_rows``."""
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))
    kind = rows.schema["id"].dataType.simpleString()
    counted = (rows.mapInArrow(_each(_vote, with_shapes=False), f"id {kind}, votes binary")
               .groupBy("votes").agg(F.count(F.lit(1)).alias("n")).toPandas())
    if counted.empty:
        return np.zeros(BUCKETS + 1, np.float32)
    patterns = np.stack([np.frombuffer(v, np.int8) for v in counted["votes"]])
    good = dict(zip(map(bytes, counted["votes"]), fit_labels(patterns, counted["n"].to_numpy(float))))
    chosen = min(1.0, training_rows / counted["n"].sum())
    highest = min(int((2 * chosen - 1) * 2**63), 2**63 - 1)  # hashes are spread over all longs
    drawn = F.when(F.col("id").isNull(), F.xxhash64("text")).otherwise(F.xxhash64("id"))
    sample = (rows.where(drawn <= F.lit(highest))
              .mapInArrow(_each(_sample), f"id {kind}, votes binary, shapes binary")
              .select("votes", "shapes").limit(2 * training_rows).toPandas())
    if sample.empty:
        return np.zeros(BUCKETS + 1, np.float32)
    shapes = np.stack([np.frombuffer(s, np.float16) for s in sample["shapes"]]).astype(np.float32)
    return fit_scorer(shapes, np.array([good.get(bytes(v), 0.5) for v in sample["votes"]]))


def _judge(weights: np.ndarray) -> Callable[[np.ndarray, np.ndarray], dict]:
    def judge(measures: np.ndarray, shapes: np.ndarray) -> dict:
        score = shapes @ weights[:-1] + weights[-1]
        return {"score": np.where(shapes.any(1), 1 / (1 + np.exp(-np.clip(score, -30, 30))), 0).astype(float)}
    return judge


def classify(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
             threshold: float = 0.5, training_rows: int = TRAINING_ROWS) -> DataFrame:
    """``id_col, good_probability, accepted`` for every row of ``docs``.

    The scorer is trained on ``docs`` itself.  NULL and empty texts have
    probability 0 and are rejected.  Equal texts get equal results.  An empty
    table gives an empty result.
    """
    judge = _judge(train(docs, id_col, text_col, training_rows))
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))
    kind = rows.schema["id"].dataType.simpleString()
    return rows.mapInArrow(_each(judge), f"id {kind}, score double").select(
        F.col("id").alias(id_col), F.col("score").alias("good_probability"),
        (F.col("score") >= threshold).alias("accepted"))


def keep_accepted(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                  threshold: float = 0.5, training_rows: int = TRAINING_ROWS) -> DataFrame:
    """``docs`` without the rows that :func:`classify` rejects.

    Each row is judged by its own text, so identifiers may repeat or be missing.
    """
    judged = _each(_judge(train(docs, id_col, text_col, training_rows)))

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        batches = judged(iter([pa.RecordBatch.from_arrays([texts, texts], ["id", "text"])]))
        return pa.concat_arrays([pa.array([], pa.float64()), *(b.column("score") for b in batches)])

    return docs.where(score(F.col(text_col).cast("string")) >= threshold)
