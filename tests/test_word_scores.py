import math
import random
import re
import string

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from kestrel.functions import word_scores
from kestrel.plans import api_ingest

# Made up for the test.
TERMS = {"good": ("valence", 2.0), "bad": ("valence", -2.5), "very": ("degree", 0.3), "not": ("negation", 1.0)}


@pytest.mark.parametrize("text, hits, total", [
    (None, 0, 0), ("", 0, 0), ("plain words!", 0, 0), ("Good.", 1, 2), ("GOOD", 1, 2), ("so GOOD", 1, 2.733),
    ("very good", 1, 2.3), ("very a good", 1, 2.285), ("very a b bad", 1, -2.77), ("very a b c good", 1, 2),
    ("not very good", 1, 2.3 * -0.74), ("not not good", 1, 2 * -0.74), ("good BUT bad", 2, 1 - 3.75),
    ("good!!!!!!", 1, 2 + 4 * 0.292), ("bad!", 1, -2.792), ("... good\n\tbad", 2, -0.5)])
def test_score_text(text, hits, total):
    found, scores = word_scores.score_texts(pa.array([text], pa.string()), TERMS)
    assert (found[0], scores[0]) == (hits, pytest.approx(total / math.sqrt(total ** 2 + 15)))


def one_by_one(text: str | None, terms: dict[str, tuple[str, float]]) -> tuple[int, float]:
    """Number of valence words and the score in (-1, 1) of one text."""
    tokens = [t.strip(string.punctuation) or t for t in re.findall(r"[^ \t\r\n]+", text or "")]
    words = [t.lower() for t in tokens]
    found = [terms.get(w, ("", 0.0)) for w in words]
    but = words.index("but") if "but" in words else None
    hits, total, mixed = 0, 0.0, None
    for at, (kind, weight) in enumerate(found):
        if kind != "valence":
            continue
        hits += 1
        value, sign = weight, (weight > 0) - (weight < 0)
        if tokens[at].isupper():
            mixed = not all(t.isupper() for t in tokens) if mixed is None else mixed
            value += word_scores.CAPITALS * sign * mixed
        before = found[max(0, at - 3):at][::-1]
        value += sum(sign * w * near for (k, w), near in zip(before, word_scores.NEARNESS) if k == "degree")
        if any(k == "negation" for k, _ in before):
            value *= word_scores.NEGATED
        if but is not None and at != but:
            value *= word_scores.BEFORE_BUT if at < but else word_scores.AFTER_BUT
        total += value
    if abs(total) <= 1e-9:
        return hits, 0.0
    total += math.copysign(word_scores.EXCLAMATION * min(text.count("!"), word_scores.MOST_EXCLAMATIONS), total)
    return hits, total / math.sqrt(total * total + 15)


def test_scores_of_many_texts():
    rng = random.Random(1)
    words = [*TERMS, "but", "BUT", "Good!", "GOOD", "VERY", "word", "X", "--", "...", "é", " ", "\t", "not,", "bad?!"]
    texts = [None, ""] + [rng.choice([" ", "\n ", "  "]).join(rng.choices(words, k=rng.randint(0, 12))) for _ in range(3000)]
    hits, scores = word_scores.score_texts(pa.array(texts, pa.string()), TERMS)
    expected = [one_by_one(t, TERMS) for t in texts]
    assert hits.tolist() == [h for h, _ in expected]
    assert scores.tolist() == pytest.approx([s for _, s in expected], abs=1e-12)


def test_scores_of_a_column(spark):
    terms = spark.createDataFrame([(t, *v) for t, v in TERMS.items()], "term string, kind string, weight double")
    texts = spark.createDataFrame([("very good",), (None,)], "text string")
    got = texts.select(word_scores.word_list_score(F.col("text"), terms).alias("s")).select("s.*").collect()
    assert [(r.hits, round(r.score, 4)) for r in got] == [(1, round(2.3 / math.sqrt(2.3 ** 2 + 15), 4)), (0, 0.0)]


def test_item_sales(spark):
    """Orders made up for the test: a repeated one, no sales, missing values."""
    item = lambda sku, qty, price: (sku, qty, price)
    rows = [("f", 1, 0, 7, "paid", "EUR", [item("a", 1, 2.0)]),
            ("f", 2, 0, 7, None, "EUR", [item("a", 2, 2.0), item("a", 1, None), item(None, 5, 1.0)]),
            ("f", 2, 1, 8, "refunded", "EUR", [item("a", 9, 9.0)]), ("f", 2, 2, None, "paid", "EUR", [item("a", 9, 9.0)]),
            ("g", 1, 0, 7, "paid", "EUR", [item("a", 4, 0.5)]), ("g", 1, 1, 9, "paid", None, [item("A", None, 3.0)]),
            ("g", 1, 2, 10, "paid", "EUR", None)]
    records = spark.createDataFrame(rows, "feed_id string, page int, position int, id long, status string, currency string, "
                                          "items array<struct<sku: string, qty: long, unit_price: double>>")
    assert {tuple(r) for r in api_ingest.item_sales(records).collect()} == {("EUR", "a", 2, 7, 6.0), (None, "A", 1, 0, 0.0)}
