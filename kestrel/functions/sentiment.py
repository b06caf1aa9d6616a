"""Rule-based compound sentiment scores as column expressions.

The scorer follows the published lexicon-and-rules method (Hutto and
Gilbert, "VADER", ICWSM 2014): every token carries a valence from a lexicon;
the valence is adjusted for all-caps emphasis, degree words and negations in
the three preceding tokens, and for the contrast word "but"; exclamation and
question marks amplify the sum, which is then squashed into [-1, 1] with
``s / sqrt(s^2 + alpha)``.

Everything runs as Spark higher-order functions (``transform``,
``aggregate``) over the split text, so scoring stays in the JVM, needs no
Python worker and keeps each row independent (no shuffle, no state).  The
lexicon is a parameter: the built-in one is a small hand-made list for ride
and app feedback, with valences on the method's -4..+4 scale.  Scores are
therefore not meant to equal any other implementation's digit for digit.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column
from pyspark.sql import functions as F

# Word valences on the -4 (most negative) .. +4 (most positive) scale.
DEFAULT_LEXICON: dict[str, float] = {
    "good": 1.9, "great": 3.1, "nice": 1.8, "excellent": 2.7, "awesome": 3.1,
    "amazing": 2.8, "lovely": 2.8, "fantastic": 2.6, "best": 3.2, "better": 1.9,
    "love": 3.2, "loved": 2.9, "like": 1.5, "liked": 1.8, "happy": 2.7, "glad": 2.0,
    "wonderful": 2.7, "perfect": 2.7, "fast": 0.8, "clean": 1.6, "friendly": 2.2,
    "comfortable": 1.6, "pleasant": 2.3, "thanks": 1.9, "thank": 1.5, "cool": 1.3,
    "fine": 0.8, "helpful": 1.8, "smooth": 1.0, "safe": 1.9, "recommend": 1.5,
    "bad": -2.5, "worse": -2.1, "worst": -3.1, "terrible": -2.1, "awful": -2.0,
    "horrible": -2.5, "poor": -2.1, "hate": -2.7, "hated": -3.2, "dislike": -1.6,
    "sad": -2.1, "angry": -2.3, "dirty": -1.9, "rude": -2.0, "slow": -1.0,
    "late": -0.8, "unsafe": -2.1, "annoying": -1.9, "disappointed": -1.9,
    "disappointing": -2.2, "broken": -1.8, "wrong": -2.1,
    "problem": -1.7, "problems": -1.7, "fail": -2.5, "failed": -2.3,
    "expensive": -0.9, "crowded": -1.3, "smelly": -1.5, "delay": -1.3, "delayed": -1.3,
    "😡": -2.8, "😠": -2.5, "👎": -1.8, "👍": 1.8, "😊": 2.2, "😀": 2.0, "😢": -2.2,
    "❤️": 2.8,
}

# Degree words: positive values intensify, negative values dampen.
DEFAULT_BOOSTERS: dict[str, float] = {
    "very": 0.293, "so": 0.293, "extremely": 0.293, "really": 0.293, "absolutely": 0.293,
    "incredibly": 0.293, "totally": 0.293, "super": 0.293, "too": 0.293, "most": 0.293,
    "slightly": -0.293, "somewhat": -0.293, "barely": -0.293, "hardly": -0.293,
    "kinda": -0.293, "marginally": -0.293,
}

# Words that flip the valence of one of the next three tokens.
DEFAULT_NEGATIONS: tuple[str, ...] = (
    "not", "no", "never", "neither", "nor", "none", "nobody", "nothing", "nowhere",
    "without", "isn't", "wasn't", "aren't", "weren't", "don't", "doesn't", "didn't",
    "can't", "cannot", "couldn't", "won't", "wouldn't", "shouldn't", "hasn't", "haven't",
    "ain't", "isnt", "wasnt", "dont", "doesnt", "didnt", "cant", "wont",
)


@dataclass(frozen=True)
class SentimentRules:
    """Scoring parameters; the defaults are the published method's constants."""
    lexicon: dict[str, float] = field(default_factory=lambda: dict(DEFAULT_LEXICON))
    boosters: dict[str, float] = field(default_factory=lambda: dict(DEFAULT_BOOSTERS))
    negations: tuple[str, ...] = DEFAULT_NEGATIONS
    caps_increment: float = 0.733
    negation_scalar: float = -0.74
    before_but: float = 0.5
    after_but: float = 1.5
    exclamation_increment: float = 0.292
    max_exclamations: int = 4
    question_increment: float = 0.18
    max_question_boost: float = 0.96
    alpha: float = 15.0


def _literal_map(values: dict[str, float]) -> Column:
    if not values:
        return F.create_map().cast("map<string,double>")
    keys = F.array(*[F.lit(k) for k in values])
    vals = F.array(*[F.lit(float(v)) for v in values.values()])
    return F.map_from_arrays(keys, vals)


def _is_caps(token: Column) -> Column:
    """All cased characters upper case, and at least one cased character."""
    return (F.upper(token) == token) & (F.lower(token) != token)


def sentiment_score(text: Column | str, rules: SentimentRules | None = None) -> Column:
    """Compound score in [-1, 1]; 0.0 for NULL, empty or blank text.

    One left-to-right ``aggregate`` pass per row: the accumulator carries the
    degree scalars and negation flags of the three previous tokens, the valence sums
    before and after the first "but", the all-caps increments and whether
    the text mixes all-caps and other tokens.  Cost is linear in the tokens.
    """
    r = rules or SentimentRules()
    t = F.col(text) if isinstance(text, str) else text
    lexicon = _literal_map(r.lexicon)
    boosters = _literal_map(r.boosters)
    negations = F.array(*[F.lit(w) for w in r.negations])
    text0 = F.coalesce(t, F.lit(""))

    bangs = F.length(text0) - F.length(F.regexp_replace(text0, "!", ""))
    questions = F.length(text0) - F.length(F.regexp_replace(text0, r"\?", ""))
    zero = F.lit(0.0)
    amp = (F.least(bangs, F.lit(r.max_exclamations)) * F.lit(r.exclamation_increment)
           + F.when(questions > 3, F.lit(r.max_question_boost))
           .when(questions > 1, questions * F.lit(r.question_increment))
           .otherwise(zero))

    raw = F.filter(F.split(text0, r"\s+"), lambda w: w != "")
    # Per token: the lookup form (lower case, surrounding punctuation
    # removed) and whether the token is written in capitals.
    def token(w: Column) -> Column:
        word = F.lower(F.regexp_replace(
            w, r"^[\p{Punct}\p{IsPunctuation}]+|[\p{Punct}\p{IsPunctuation}]+$", ""))
        return F.struct(word.alias("word"), _is_caps(w).alias("caps"))

    def resolve(t: Column) -> Column:
        # Each token's lexicon valence, degree-word scalar and negation flag,
        # looked up once here rather than three times by the following tokens.
        word = t["word"]
        return F.struct(
            F.coalesce(F.element_at(lexicon, word), zero).alias("val"),
            F.coalesce(F.element_at(boosters, word), zero).alias("boost"),
            F.array_contains(negations, word).alias("neg"),
            (word == F.lit("but")).alias("but"),
            t["caps"].alias("caps"))

    tokens = F.transform(F.transform(raw, token), resolve)

    start = F.struct(
        zero.alias("b1"), zero.alias("b2"), zero.alias("b3"),
        zero.alias("n1"), zero.alias("n2"), zero.alias("n3"),
        zero.alias("before"), zero.alias("after"), zero.alias("cap_before"),
        zero.alias("cap_after"), F.lit(False).alias("seen_but"),
        F.lit(False).alias("any_caps"), F.lit(False).alias("any_plain"), amp.alias("amp"))

    def step(acc: Column, tok: Column) -> Column:
        base = tok["val"]
        sign = F.signum(base)
        boost = acc["b1"] + acc["b2"] * F.lit(0.95) + acc["b3"] * F.lit(0.9)
        factor = F.pow(F.lit(r.negation_scalar), acc["n1"] + acc["n2"] + acc["n3"])
        value = F.when(base == 0, zero).otherwise((base + sign * boost) * factor)
        cap_value = F.when((base != 0) & tok["caps"],
                           sign * F.lit(r.caps_increment) * factor).otherwise(zero)
        after = acc["seen_but"]
        return F.struct(
            tok["boost"].alias("b1"), acc["b1"].alias("b2"), acc["b2"].alias("b3"),
            F.when(tok["neg"], F.lit(1.0)).otherwise(zero).alias("n1"),
            acc["n1"].alias("n2"), acc["n2"].alias("n3"),
            (acc["before"] + F.when(after, zero).otherwise(value)).alias("before"),
            (acc["after"] + F.when(after, value).otherwise(zero)).alias("after"),
            (acc["cap_before"] + F.when(after, zero).otherwise(cap_value)).alias("cap_before"),
            (acc["cap_after"] + F.when(after, cap_value).otherwise(zero)).alias("cap_after"),
            (after | tok["but"]).alias("seen_but"),
            (acc["any_caps"] | tok["caps"]).alias("any_caps"),
            (acc["any_plain"] | ~tok["caps"]).alias("any_plain"), acc["amp"].alias("amp"))

    def finish(acc: Column) -> Column:
        mixed = acc["any_caps"] & acc["any_plain"]
        before = acc["before"] + F.when(mixed, acc["cap_before"]).otherwise(zero)
        after = acc["after"] + F.when(mixed, acc["cap_after"]).otherwise(zero)
        total = F.when(acc["seen_but"],
                       before * F.lit(r.before_but) + after * F.lit(r.after_but)).otherwise(before)
        # Punctuation emphasis pushes the sum away from zero, then the sum is
        # squashed into [-1, 1].
        s = (F.when(total > 0, total + acc["amp"]).when(total < 0, total - acc["amp"])
             .otherwise(total))
        compound = s / F.sqrt(s * s + F.lit(r.alpha))
        return F.greatest(F.lit(-1.0), F.least(F.lit(1.0), compound))

    return F.coalesce(F.aggregate(tokens, start, step, finish), zero)


def sentiment_label(score: Column | str, threshold: float = 0.05) -> Column:
    """'positive' at or above ``threshold``, 'negative' at or below its negative."""
    s = F.col(score) if isinstance(score, str) else score
    return (F.when(s >= threshold, F.lit("positive"))
            .when(s <= -threshold, F.lit("negative"))
            .otherwise(F.lit("neutral")))
