"""Joins whose strategy is chosen from a checked size."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Largest dimension (in rows) shipped whole to every task.  A zone or
# location lookup has a few hundred rows; anything past this bound joins by
# shuffling both sides on the key instead.
MAX_BROADCAST_ROWS = 1_000_000


def fits_broadcast(dim: DataFrame, max_rows: int = MAX_BROADCAST_ROWS) -> bool:
    """True when ``dim`` has at most ``max_rows`` rows (reads at most max_rows + 1)."""
    return dim.limit(max_rows + 1).count() <= max_rows


def lookup_join(facts: DataFrame, dim: DataFrame, fact_key: str, dim_key: str,
                how: str = "left", max_broadcast_rows: int = MAX_BROADCAST_ROWS) -> DataFrame:
    """Equi-join facts to a lookup table, keeping both key columns.

    The lookup is broadcast only after its row count is checked against
    ``max_broadcast_rows``; a larger lookup takes a shuffle join, where
    adaptive execution splits skewed keys.  NULL keys never match (SQL
    semantics), so unmatched facts keep NULL lookup columns.
    """
    right = F.broadcast(dim) if fits_broadcast(dim, max_broadcast_rows) else dim
    return facts.join(right, facts[fact_key] == right[dim_key], how)


def join_groups(members: DataFrame, groups: DataFrame, keys: list[str], size_col: str,
                max_broadcast_rows: int = MAX_BROADCAST_ROWS) -> DataFrame:
    """Inner join of rows to a summary with one row per group, for groups of any size.

    ``groups`` tells in ``size_col`` how many of the ``members`` each group has.  A small
    summary is broadcast after its rows are counted.  Of a larger one only the groups
    with over a thousandth of all members are, which fewer than 1,000 can have; the other
    groups are shuffled, so no task gets a large group.  Both tables are read
    several times: pass tables that are stored, not plans that are costly to repeat.
    """
    if fits_broadcast(groups, max_broadcast_rows):
        return members.join(F.broadcast(groups), keys)
    total = groups.agg(F.sum(size_col)).first()[0]
    is_large = F.col(size_col) * 1000 > F.lit(total)
    large = groups.where(is_large)
    rest = members.join(F.broadcast(large.select(keys)), keys, "left_anti")
    return members.join(F.broadcast(large), keys).unionByName(rest.join(groups.where(~is_large), keys))
