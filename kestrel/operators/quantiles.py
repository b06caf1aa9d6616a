"""Exact quantiles that scale past one task.

Spark's exact ``percentile`` keeps every distinct value of a group in one
aggregation buffer, and a sorted window over a whole column is one task.
Here the values are first reduced to (group, value, frequency) with a
map-side combine, so a value repeated in a third of the rows is one row.  The
frequency table is then range-partitioned and given running counts
(:func:`kestrel.operators.ordering.with_global_position`); each target rank
is matched to the row whose count range covers it through a join against a
table of (groups x probabilities x 2) rows, broadcast after a size check.

For the columns of a table, :func:`column_quantiles` needs no shuffle of rows at all.
"""

from __future__ import annotations

import math
from dataclasses import dataclass, replace
from functools import reduce
from operator import or_

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kestrel.operators.ordering import with_global_position
from kestrel.operators.relational import MAX_BROADCAST_ROWS, fits_broadcast


# Up to this many groups the per-group start offsets come from one window.
SMALL_GROUP_COUNT = 10_000


def _lerp(lo, hi, frac):
    """Linear interpolation, written the way array libraries do it so that
    results agree to the last bit (``hi - (hi - lo) * (1 - t)`` for t >= 0.5)."""
    diff = hi - lo
    return (F.when(frac >= 0.5, hi - diff * (F.lit(1.0) - frac))
            .otherwise(lo + diff * frac))


def exact_quantiles(values: DataFrame, group_col: str, value_col: str,
                    probabilities: list[float], group_count: int | None = None) -> DataFrame:
    """Quantiles per group with linear interpolation between order statistics.

    For ``n`` non-NULL values of a group the quantile ``q`` sits at 0-based
    position ``(n - 1) * q`` of the ascending values.  Returns one row per
    (group, probability) for groups with at least one value:
    ``group_col, probability, quantile``.

    ``group_count`` is an upper bound on the number of groups when the caller
    knows one (such as the number of columns described); without it the
    targets table is counted before it is broadcast.
    """
    data = values.select(F.col(group_col).alias("_g"), F.col(value_col).alias("_v")) \
        .filter(F.col("_v").isNotNull())
    freq = data.groupBy("_g", "_v").agg(F.count(F.lit(1)).alias("_c"))
    ranked = with_global_position(freq, [F.col("_g").asc(), F.col("_v").asc()],
                                  name="_cum", weight=F.col("_c"))
    sizes = freq.groupBy("_g").agg(F.sum("_c").alias("_n"))
    if group_count is not None and group_count <= SMALL_GROUP_COUNT:
        # Few groups (such as the columns of a table): one small window.
        earlier = Window.orderBy("_g").rowsBetween(Window.unboundedPreceding, -1)
        starts = sizes.select("_g", "_n",
                              F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_start"))
    else:
        # Any number of groups: the same distributed running count as above.
        starts = (with_global_position(sizes, [F.col("_g").asc()], name="_through",
                                       weight=F.col("_n"))
                  .select("_g", "_n", (F.col("_through") - F.col("_n")).alias("_start")))
    probs = F.array(*[F.lit(float(p)) for p in probabilities])
    targets = (starts.select("_g", "_n", "_start", F.explode(probs).alias("_q"))
               .withColumn("_t", (F.col("_n") - 1).cast("double") * F.col("_q"))
               .withColumn("_lo", F.floor("_t").cast("long"))
               .withColumn("_hi", F.ceil("_t").cast("long"))
               .withColumn("_frac", F.col("_t") - F.col("_lo").cast("double")))
    ends = targets.select("_g", "_q", "_start", "_frac",
                          F.explode(F.array(
                              F.struct(F.lit("lo").alias("_side"), F.col("_lo").alias("_idx")),
                              F.struct(F.lit("hi").alias("_side"), F.col("_hi").alias("_idx"))))
                          .alias("_e"))
    ends = ends.select("_g", "_q", "_frac", F.col("_e._side").alias("_side"),
                       (F.col("_start") + F.col("_e._idx")).alias("_abs"))
    # The targets table holds groups x probabilities x 2 rows.  With few
    # groups (columns of a table) it is broadcast; it is checked first, and
    # with many groups it joins by shuffling on the group instead.
    if group_count is not None:
        small = group_count * len(probabilities) * 2 <= MAX_BROADCAST_ROWS
    else:
        small = fits_broadcast(ends)
    targets_side = F.broadcast(ends) if small else ends
    covered = ranked.alias("r").join(
        targets_side.alias("t"),
        (F.col("r._g") == F.col("t._g"))
        & (F.col("t._abs") >= F.col("r._cum") - F.col("r._c"))
        & (F.col("t._abs") < F.col("r._cum")))
    picked = covered.groupBy(F.col("t._g").alias("_g"), F.col("t._q").alias("_q"),
                             F.col("t._frac").alias("_frac")).agg(
        F.max(F.when(F.col("t._side") == "lo", F.col("r._v"))).alias("_lo_v"),
        F.max(F.when(F.col("t._side") == "hi", F.col("r._v"))).alias("_hi_v"))
    return picked.select(
        F.col("_g").alias(group_col), F.col("_q").alias("probability"),
        _lerp(F.col("_lo_v"), F.col("_hi_v"), F.col("_frac")).alias("quantile"))


SKETCH_ACCURACY = 10_000  # ranks of the sketches are off by at most a ten-thousandth of the rows
GATHERED_VALUES = 10_000  # at most, for each quantile of each column


@dataclass
class _Bracket:
    """Two values of a column that enclose the ranks ``first`` to ``last`` of its sorted values."""
    column: str
    first: int
    last: int
    between: int               # rows between the two values, without them
    low: float | None = None   # None: not known yet
    high: float | None = None
    up_to_low: int = 0         # rows at or under the low value

    def is_open(self) -> bool:
        """Whether a rank lies between the two values."""
        return self.low is None or (self.last >= self.up_to_low and self.first < self.up_to_low + self.between)

    def holds(self, v: Column) -> Column:
        return v.isNotNull() if self.low is None else (v > self.low) & (v < self.high)

    def value(self, rank: int, inside: np.ndarray) -> float:
        at = rank - self.up_to_low
        return self.low if at < 0 else float(inside[at]) if at < self.between else self.high


def _narrow(df: DataFrame, values: dict[str, Column], brackets: list[_Bracket], margin: float) -> list[_Bracket]:
    """Closer brackets by sketches of what each holds; one whose sketch was off too far stays as it is."""
    # Brackets that hold the same values share a sketch.
    wanted: dict[tuple, list[float]] = {}
    for b in brackets:
        wanted.setdefault((b.column, b.low, b.high), []).extend(
            [(b.first - b.up_to_low) / b.between - margin, (b.last + 1 - b.up_to_low) / b.between + margin])
    held = {(b.column, b.low, b.high): F.when(b.holds(values[b.column]), values[b.column]) for b in brackets}
    found = df.agg(*(F.percentile_approx(held[key], [min(max(r, 0.0), 1.0) for r in ranks], SKETCH_ACCURACY)
                     for key, ranks in wanted.items())).first()
    ends = {key: iter(zip(ranks, sketched)) for (key, ranks), sketched in zip(wanted.items(), found)}
    tried = []
    for b in brackets:
        (start, low), (end, high) = (next(ends[b.column, b.low, b.high]) for _ in range(2))
        tried.append(replace(b, low=low if b.low is None or start > 0 else b.low, high=high if b.high is None or end < 1 else b.high))
    counts = iter(df.agg(*(F.count_if(c) for b in tried for v in [values[b.column]] for c in (
        v < b.low, v == b.low, b.holds(v), (v == b.high) & F.lit(b.high > b.low)))).first())
    out = []
    for old, new in zip(brackets, tried):
        below, at_low, new.between, at_high = (next(counts) for _ in range(4))
        new.up_to_low = below + at_low
        out.append(new if below <= new.first and new.last < new.up_to_low + new.between + at_high else old)
    return out


def column_quantiles(df: DataFrame, values: dict[str, Column], probabilities: list[float]) -> dict[str, list[float | None]]:
    """Exact quantiles of several columns at once, interpolated as in :func:`exact_quantiles`.

    ``values`` names columns of doubles over ``df``; NULLs do not count, and a column without values has
    None.  Rows are not shuffled: sketches tell between which two values a quantile lies, an
    aggregate counts the rows below and between them, and this repeats within the brackets until few
    enough values are left to gather.  A round reads the columns twice and leaves less than a
    thousandth of the rows in a bracket, however often values repeat.
    """
    sizes = dict(zip(values, df.agg(*map(F.count, values.values())).first()))
    places = [(name, (sizes[name] - 1) * q) for name in values if sizes[name] for q in probabilities]
    brackets = [_Bracket(name, math.floor(at), math.ceil(at), sizes[name]) for name, at in places]
    margin = 2 / SKETCH_ACCURACY
    while wide := [i for i, b in enumerate(brackets) if b.is_open() and (b.low is None or b.between > GATHERED_VALUES)]:
        before = [brackets[i] for i in wide]
        after = _narrow(df, values, before, margin)
        if any(new is old for new, old in zip(after, before)):
            margin *= 4
        for i, b in zip(wide, after):
            brackets[i] = b

    inside = {i: np.zeros(0) for i in range(len(brackets))}
    if left := [i for i, b in enumerate(brackets) if b.is_open()]:
        held = [brackets[i].holds(values[brackets[i].column]) for i in left]
        entries = [F.struct(F.lit(i).alias("i"), F.when(h, values[brackets[i].column]).alias("v")) for i, h in zip(left, held)]
        # Only the few rows that some bracket holds are taken apart.
        found = (df.where(reduce(or_, held)).select(F.explode(F.array(*entries)).alias("e")).where("e.v is not null")
                 .select("e.i", "e.v").toArrow())
        owner, gathered = found["i"].to_numpy(), found["v"].to_numpy()
        inside |= {i: np.sort(gathered[owner == i]) for i in left}

    out: dict[str, list[float | None]] = {name: [] if sizes[name] else [None] * len(probabilities) for name in values}
    for i, ((name, at), b) in enumerate(zip(places, brackets)):
        low, high, part = b.value(b.first, inside[i]), b.value(b.last, inside[i]), at - b.first
        # As in _lerp.
        out[name].append(high - (high - low) * (1.0 - part) if part >= 0.5 else low + (high - low) * part)
    return out
