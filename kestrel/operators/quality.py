"""Declarative rule suites: one rule list drives the report, the clean filter
and the reject audit, so the three can never disagree.

A row rule has two faces:

* ``violation``: the expectation's count.  Three-valued: a NULL value is not a
  violation of a range rule (it is "unexpected" only for a not-NULL rule).
* ``passes``: the clean-table filter.  Strict: a NULL value fails.

The report is a single aggregate over the table (one scan, partial
aggregation on every executor, one tiny shuffle), unpivoted into one row per
rule.
"""

from __future__ import annotations

from dataclasses import dataclass
from typing import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kestrel.functions.numeric import nan_to_null

BETWEEN = "expect_column_values_to_be_between"
NOT_NULL = "expect_column_values_to_not_be_null"
GREATER_THAN = "expect_column_values_to_be_greater_than"
MIN_ROWS = "expect_table_row_count_to_be_at_least"


@dataclass(frozen=True)
class RowRule:
    """A rule evaluated on every row."""
    name: str                      # short name used in reject lists
    expectation_type: str
    column_label: str | None       # column name as shown in the report
    violation: Callable[[], Column]
    passes: Callable[[], Column]


@dataclass(frozen=True)
class TableRule:
    """A rule on the whole table; it sees the row count only."""
    name: str
    expectation_type: str
    column_label: str | None
    unexpected: Callable[[Column], Column]   # row count -> unexpected count


def between_rule(column: str, low: float, high: float, label: str | None = None,
                 nan_is_null: bool = False) -> RowRule:
    """Inclusive range; NULL is no violation but fails the clean filter."""
    def value() -> Column:
        return nan_to_null(F.col(column)) if nan_is_null else F.col(column)
    return RowRule(
        name=column, expectation_type=BETWEEN, column_label=label or column,
        violation=lambda: ~value().between(F.lit(low), F.lit(high)),
        passes=lambda: F.coalesce(value().between(F.lit(low), F.lit(high)), F.lit(False)))


def not_null_rule(column: str, label: str | None = None) -> RowRule:
    return RowRule(
        name=column, expectation_type=NOT_NULL, column_label=label or column,
        violation=lambda: F.col(column).isNull(),
        passes=lambda: F.col(column).isNotNull())


def greater_than_rule(column: str, bound: float = 0.0, label: str | None = None,
                      nan_is_null: bool = True) -> RowRule:
    """``column > bound``; NULL (and NaN, by default) is no violation but fails the filter."""
    def value() -> Column:
        return nan_to_null(F.col(column)) if nan_is_null else F.col(column)
    return RowRule(
        name=column, expectation_type=GREATER_THAN, column_label=label or column,
        violation=lambda: ~(value() > F.lit(bound)),
        passes=lambda: F.coalesce(value() > F.lit(bound), F.lit(False)))


def min_rows_rule(min_rows: int) -> TableRule:
    return TableRule(
        name="row_count", expectation_type=MIN_ROWS, column_label=None,
        unexpected=lambda n: F.greatest(F.lit(min_rows).cast("long") - n, F.lit(0).cast("long")))


def suite_report(df: DataFrame, rules: list[RowRule],
                 table_rules: list[TableRule] = ()) -> DataFrame:
    """One row per rule, in order, from a single aggregate over ``df``.

    Columns: rule_order, expectation_type, column_name, unexpected_count,
    element_count, success, suite_success.
    """
    aggs = [F.count(F.lit(1)).alias("_n")]
    aggs += [F.count_if(r.violation()).alias(f"_v{i}") for i, r in enumerate(rules)]
    counts = df.agg(*aggs)
    n = F.col("_n")
    all_ok = F.lit(True)
    for i in range(len(rules)):
        all_ok = all_ok & (F.col(f"_v{i}") == 0)
    for t in table_rules:
        all_ok = all_ok & (t.unexpected(n) == 0)
    entries = []
    for i, r in enumerate(rules):
        entries.append(F.struct(
            F.lit(i + 1).alias("rule_order"),
            F.lit(r.expectation_type).alias("expectation_type"),
            F.lit(r.column_label).cast("string").alias("column_name"),
            F.col(f"_v{i}").cast("long").alias("unexpected_count"),
            n.alias("element_count"), all_ok.alias("suite_success")))
    for j, t in enumerate(table_rules):
        entries.append(F.struct(
            F.lit(len(rules) + j + 1).alias("rule_order"),
            F.lit(t.expectation_type).alias("expectation_type"),
            F.lit(t.column_label).cast("string").alias("column_name"),
            t.unexpected(n).cast("long").alias("unexpected_count"),
            n.alias("element_count"), all_ok.alias("suite_success")))
    return (counts.select(F.inline(F.array(*entries)))
            .select("rule_order", "expectation_type", "column_name", "unexpected_count",
                    "element_count", (F.col("unexpected_count") == 0).alias("success"),
                    "suite_success"))


def passes_all(rules: list[RowRule]) -> Column:
    cond = F.lit(True)
    for r in rules:
        cond = cond & r.passes()
    return cond


def clean_rows(df: DataFrame, rules: list[RowRule]) -> DataFrame:
    """Rows passing every rule's strict filter."""
    return df.filter(passes_all(rules))


def rejected_rows(df: DataFrame, rules: list[RowRule],
                  reasons_col: str = "failed_rules") -> DataFrame:
    """Rows failing at least one rule, with the failed rule names in order."""
    failed = F.concat_ws(",", *[F.when(~r.passes(), F.lit(r.name)) for r in rules])
    return df.filter(~passes_all(rules)).withColumn(reasons_col, failed)
