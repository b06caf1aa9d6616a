"""Sentiment of texts by a full word list, scored in Arrow batches.

The word list has columns ``term`` (lower case), ``kind`` and ``weight``.
``valence`` words carry sentiment, ``degree`` words strengthen or weaken one
that follows within three words, and ``negation`` words turn it around.
"""

from __future__ import annotations

import string

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MAX_TERMS = 1_000_000  # the list is sent to every task
CAPITALS, NEGATED, EXCLAMATION, MOST_EXCLAMATIONS = 0.733, -0.74, 0.292, 4
NEARNESS = (1.0, 0.95, 0.9)  # of a degree word one, two or three words before
BEFORE_BUT, AFTER_BUT = 0.5, 1.5


def _token_properties(tokens: list[str], terms: dict[str, tuple[str, float]]) -> dict[str, np.ndarray]:
    """What the word list and the spelling say about each distinct token."""
    words = [t.strip(string.punctuation) or t for t in tokens]
    lower = [w.lower() for w in words]
    kinds, weights = zip(*(terms.get(w, ("", 0.0)) for w in lower))
    kinds, weights = np.array(kinds), np.array(weights, np.float64)
    return {"valence": kinds == "valence", "negation": kinds == "negation", "weight": weights,
            "degree": np.where(kinds == "degree", weights, 0.0),
            "capitals": np.array([w.isupper() for w in words]), "but": np.array([w == "but" for w in lower])}


def score_texts(texts: pa.Array, terms: dict[str, tuple[str, float]]) -> tuple[np.ndarray, np.ndarray]:
    """Number of valence words and the score in (-1, 1) of each text; NULL has 0 and 0.0.

    Every distinct token is looked up once, however often the texts hold it.
    """
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    split = pc.split_pattern_regex(texts, r"[ \t\r\n]+")
    tokens, text_of = split.flatten(), pc.list_parent_indices(split)
    filled = pc.not_equal(tokens, "")
    tokens, text_of = tokens.filter(filled).dictionary_encode(), text_of.filter(filled).to_numpy()
    if not len(tokens):
        return np.zeros(len(texts), np.int64), np.zeros(len(texts))
    codes = tokens.indices.to_numpy()
    token = {name: values[codes] for name, values in _token_properties(tokens.dictionary.to_pylist(), terms).items()}

    at = np.flatnonzero(token["valence"])
    text = text_of[at]
    weight = token["weight"][at]
    sign = np.sign(weight)
    shouting = np.bincount(text_of, ~token["capitals"], len(texts)) == 0  # then capitals say nothing
    values = weight + CAPITALS * sign * (token["capitals"][at] & ~shouting[text])
    strengthened, negated = np.zeros(len(at)), np.zeros(len(at), bool)
    for distance, nearness in enumerate(NEARNESS, 1):
        before = np.maximum(at - distance, 0)
        same = (at >= distance) & (text_of[before] == text)
        strengthened += np.where(same, sign * token["degree"][before] * nearness, 0.0)
        negated |= same & token["negation"][before]
    values = (values + strengthened) * np.where(negated, NEGATED, 1.0)
    buts = np.flatnonzero(token["but"])[::-1]
    first_but = np.full(len(texts), -1)
    first_but[text_of[buts]] = buts  # the first one is written last
    turn = first_but[text]
    values *= np.where((turn < 0) | (at == turn), 1.0, np.where(at < turn, BEFORE_BUT, AFTER_BUT))

    total = np.bincount(text, values, len(texts)).astype(np.float64)
    total[np.abs(total) <= 1e-9] = 0.0
    calls = np.minimum(pc.count_substring(texts, "!").to_numpy(), MOST_EXCLAMATIONS)
    total += np.sign(total) * EXCLAMATION * calls
    return np.bincount(text, minlength=len(texts)), total / np.sqrt(total * total + 15)


def word_list_score(text: Column, word_list: DataFrame) -> Column:
    """Struct of ``hits`` and ``score``; NULL and empty texts have 0 and 0.0.

    Raises if the list has more than :data:`MAX_TERMS` entries.
    """
    rows = word_list.select("term", "kind", "weight").limit(MAX_TERMS + 1).collect()
    if len(rows) > MAX_TERMS:
        raise ValueError(f"a word list may have at most {MAX_TERMS} entries")
    terms = word_list.sparkSession.sparkContext.broadcast({r.term: (r.kind, r.weight) for r in rows})

    @F.pandas_udf("hits int, score double")
    def score(texts: pd.Series) -> pd.DataFrame:
        hits, scores = score_texts(pa.array(texts, pa.string()), terms.value)
        return pd.DataFrame({"hits": hits, "score": scores})

    return score(text)
