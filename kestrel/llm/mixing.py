"""Mix sources to temperature weights within a token budget.

A source's weight is its share of all tokens to the power of an exponent,
normalised.  An exponent of 1 keeps the natural shares, 0 makes all sources
equal.  The exponent is found by bisection: the flattest mix whose most
repeated source stays within a repetition limit, or the mix with a wanted
entropy.  Without a budget, the mix is as small as it can be with every source
used in full.  Each source then fills its part of the budget with passes over its
documents, in a new order of blocks each time.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

BLOCK_TOKENS = 1_000_000  # a block is ordered within one task
SECTIONS = 16             # each pass over the shares does four bisections at once
PASSES = 6


def _measure(shares: DataFrame, exponents: list[float], budget_ratio: float) -> list[tuple[float, float]]:
    """(entropy, passes over the most repeated source) for each exponent."""
    log_share = F.log("share")
    found = shares.agg(*[F.struct(
        F.sum(F.exp(a * log_share)), F.sum(F.exp(a * log_share) * log_share),
        F.max(F.exp((a - 1) * log_share))) for a in exponents]).first()
    out = []
    for a, (total, weighted, most) in zip(exponents, found):
        out.append((math.log(total) - a * weighted / total, budget_ratio * most / total))
    return out


def find_exponent(shares: DataFrame, budget_ratio: float, max_repeats: float,
                  target_entropy: float | None = None) -> float:
    """The exponent for ``shares`` (column ``share``, positive, summing to 1).

    Without ``target_entropy`` (in nats), the smallest exponent in [0, 1] that
    passes over no source more than ``max_repeats`` times; with it, the
    exponent in [0, 8] whose weights have that entropy, or the nearest end.
    """
    low, high = 0.0, 1.0 if target_entropy is None else 8.0

    def flat_enough(entropy: float, repeats: float) -> bool:
        return repeats <= max_repeats if target_entropy is None else entropy <= target_entropy

    if flat_enough(*_measure(shares, [low], budget_ratio)[0]):
        return low
    for _ in range(PASSES):
        inner = [low + (high - low) * i / SECTIONS for i in range(1, SECTIONS)]
        passed = [flat_enough(*m) for m in _measure(shares, inner, budget_ratio)]
        first = passed.index(True) if True in passed else len(inner)
        low, high = ([low] + inner)[first], (inner + [high])[first]
    return high


def mix_sources(docs: DataFrame, id_col: str = "doc_id", source_col: str = "source",
                text_col: str = "text", budget: float | None = 1.0, max_repeats: float = 4.0,
                target_entropy: float | None = None, mix_blocks: int = 100,
                seed: int = 0) -> DataFrame:
    """One row per document and pass in which the mix uses it.

    Returns ``id_col, source, n_tokens, exponent, weight, epoch, mix_block``.
    ``budget`` is the mix's size as a multiple of all tokens; a budget above
    ``max_repeats`` is cut to it.  With None, the largest source is passed over
    exactly once and smaller ones more often, up to ``max_repeats`` (at least 1)
    times, so every document is in the mix.  Tokens are words plus one end mark per
    document, so empty and NULL texts count 1.  NULL is a source of its own.
    A source gets its part of the budget to within one document.  Reading
    ``mix_block`` 0, 1, ... gives each source its weight in every block.  Rows
    with equal identifiers go through the same blocks.  An empty table gives
    an empty mix.
    """
    if budget is None and (max_repeats < 1 or target_entropy is not None):
        raise ValueError("without a budget, max_repeats must be at least 1 and target_entropy None")
    rows = docs.select(
        F.col(id_col).alias("id"), F.col(source_col).cast("string").alias("source"),
        (F.coalesce(F.expr(f"regexp_count(`{text_col}`, '[^\\\\s]+')"), F.lit(0)) + 1)
        .cast("long").alias("n_tokens")).checkpoint()
    sources = rows.groupBy("source").agg(F.sum("n_tokens").alias("source_tokens")).checkpoint()
    total, least, most = sources.agg(*[f("source_tokens") for f in (F.sum, F.min, F.max)]).first()
    total, least, most = total or 1, least or 1, most or 1
    shares = sources.withColumn("share", F.col("source_tokens") / F.lit(total))
    if budget is None:
        # A source is passed over (most / its tokens) ** (1 - exponent) times.
        exponent = 1 - math.log(max_repeats) / math.log(most / least) if most > least * max_repeats else 0.0
        source_budget = F.col("source_tokens") * F.least(
            F.pow(F.lit(most) / F.col("source_tokens"), F.lit(1 - exponent)), F.lit(float(max_repeats)))
    else:
        budget = min(budget, max_repeats)
        exponent = find_exponent(shares, budget, max_repeats, target_entropy) if sources.head(1) else 1.0
        source_budget = F.col("weight") * F.lit(budget * total)
    scale = shares.agg(F.sum(F.pow("share", F.lit(exponent)))).first()[0] or 1.0
    weights = shares.select(
        F.col("source").alias("of"), "source_tokens",
        (F.pow("share", F.lit(exponent)) / F.lit(scale)).alias("weight")).withColumns({
            "source_budget": source_budget,
            "blocks": F.ceil(F.col("source_tokens") / F.lit(BLOCK_TOKENS))})
    # Every document in every pass that its source makes, at most max_repeats + 1.
    passes = (rows.join(weights, F.col("source").eqNullSafe(F.col("of"))).drop("of")
              .withColumn("block", F.pmod(F.xxhash64("id", F.lit(seed)), F.col("blocks")))
              .withColumn("epoch", F.explode(F.sequence(
                  F.lit(0), F.greatest(F.lit(0), (F.ceil(F.col("source_budget") / F.col("source_tokens")) - 1)
                                       .cast("int"))))))
    # The key names the block, so a source with a third of all rows is spread.
    in_block = (Window.partitionBy("source", "epoch", "block")
                .orderBy(F.xxhash64("id", "epoch", F.lit(seed)), "id")
                .rowsBetween(Window.unboundedPreceding, -1))
    placed = (passes.repartition("source", "epoch", "block")
              .withColumn("before", F.coalesce(F.sum("n_tokens").over(in_block), F.lit(0))))
    # One row per block: the blocks' order within a pass and what comes before each.
    earlier = (Window.partitionBy("s").orderBy("e", F.xxhash64("b", "e", F.lit(seed)), "b")
               .rowsBetween(Window.unboundedPreceding, -1))
    starts = (passes.groupBy(F.col("source").alias("s"), F.col("epoch").alias("e"), F.col("block").alias("b"))
              .agg(F.sum("n_tokens").alias("block_tokens"))
              .withColumn("start", F.coalesce(F.sum("block_tokens").over(earlier), F.lit(0)))
              .drop("block_tokens"))
    at = F.col("start") + F.col("before")
    return (placed.join(starts, F.col("source").eqNullSafe(F.col("s")) & (F.col("epoch") == F.col("e"))
                        & (F.col("block") == F.col("b")))
            .where(at < F.col("source_budget"))
            .select(F.col("id").alias(id_col), "source", "n_tokens", F.lit(exponent).alias("exponent"),
                    "weight", "epoch",
                    F.floor(at / F.col("source_budget") * F.lit(mix_blocks)).cast("int").alias("mix_block")))
