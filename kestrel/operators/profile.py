"""Table profiling: shapes, missing values, frequencies and summaries.

Every whole-table statistic is one aggregate (one scan with partial
aggregation) unpivoted into rows.  Rankings over the result are windows over
at most one row per column or per group value, which the result size bounds.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import (ByteType, DoubleType, FloatType, IntegerType, IntegralType, LongType,
                               ShortType, TimestampNTZType, TimestampType)

from kestrel.operators.quantiles import column_quantiles

NUMERIC_TYPES = (ByteType, ShortType, IntegerType, LongType, FloatType, DoubleType)


def _is_floating(df: DataFrame, name: str) -> bool:
    return isinstance(df.schema[name].dataType, (DoubleType, FloatType))


def is_missing(df: DataFrame, name: str) -> Column:
    """NULL, or NaN in a floating-point column."""
    c = F.col(name)
    return (c.isNull() | F.isnan(c)) if _is_floating(df, name) else c.isNull()


def present_value(df: DataFrame, name: str) -> Column:
    """The value, with NaN read as NULL for floating-point columns."""
    c = F.col(name)
    return F.nanvl(c, F.lit(None).cast("double")) if _is_floating(df, name) else c


def numeric_columns(df: DataFrame) -> list[str]:
    return [f.name for f in df.schema.fields if isinstance(f.dataType, NUMERIC_TYPES)]


def _unpivot_counts(counts: DataFrame, columns: list[str], value_name: str) -> DataFrame:
    entries = [F.struct(F.lit(i).alias("position"), F.lit(c).alias("column_name"),
                        F.col(f"_c{i}").cast("long").alias(value_name))
               for i, c in enumerate(columns)]
    return counts.select(F.inline(F.array(*entries)), "_rows")


def null_counts(df: DataFrame) -> DataFrame:
    """Missing values per column, ranked largest first (ties by name)."""
    cols = df.columns
    counts = df.agg(F.count(F.lit(1)).alias("_rows"),
                    *[F.count_if(is_missing(df, c)).alias(f"_c{i}") for i, c in enumerate(cols)])
    rows = _unpivot_counts(counts, cols, "null_count")
    order = Window.orderBy(F.col("null_count").desc(), F.col("column_name").asc())
    return rows.select(F.row_number().over(order).cast("int").alias("rank"),
                       "column_name", "null_count")


def table_info(df: DataFrame) -> DataFrame:
    """One row per column in schema order: type name and non-missing count."""
    cols = df.columns
    counts = df.agg(F.count(F.lit(1)).alias("_rows"),
                    *[F.count_if(~is_missing(df, c)).alias(f"_c{i}") for i, c in enumerate(cols)])
    types = {c: df.schema[c].dataType.simpleString() for c in cols}
    rows = _unpivot_counts(counts, cols, "non_null_count")
    type_name = F.lit(None).cast("string")
    for c, t in types.items():
        type_name = F.when(F.col("column_name") == c, F.lit(t)).otherwise(type_name)
    return rows.select(F.col("position").cast("int").alias("position"), "column_name",
                       type_name.alias("data_type"), "non_null_count",
                       F.col("_rows").cast("long").alias("row_count"))


def any_missing(df: DataFrame) -> Column:
    cond = F.lit(False)
    for c in df.columns:
        cond = cond | is_missing(df, c)
    return cond


def rows_with_nulls(df: DataFrame) -> DataFrame:
    """Rows holding at least one missing value, and all rows."""
    return df.agg(F.count_if(any_missing(df)).cast("long").alias("rows_with_nulls"),
                  F.count(F.lit(1)).cast("long").alias("total_rows"))


def first_null_column(df: DataFrame) -> DataFrame:
    """The first column in schema order holding a missing value (NULL if none)."""
    flags = df.agg(*[F.bool_or(is_missing(df, c)).alias(f"_m{i}")
                     for i, c in enumerate(df.columns)])
    first = F.coalesce(*[F.when(F.col(f"_m{i}"), F.lit(c)) for i, c in enumerate(df.columns)],
                       F.lit(None).cast("string"))
    return flags.select(first.alias("first_null_column"))


def drop_null_rows(df: DataFrame) -> DataFrame:
    """Rows with no missing value in any column."""
    return df.filter(~any_missing(df))


def impute_mean(df: DataFrame, columns: list[str]) -> DataFrame:
    """Fill missing values of ``columns`` with each column's own mean.

    The means are one aggregate (a single row), joined to every row; a
    column with no values keeps its NULLs.  Integer columns become double, as
    their mean seldom is an integer.
    """
    means = df.agg(*[F.avg(present_value(df, c)).alias(f"_mean_{c}") for c in columns])
    filled = df.crossJoin(F.broadcast(means))
    out = []
    for f in df.schema.fields:
        if f.name in columns:
            kind = "double" if isinstance(f.dataType, IntegralType) else f.dataType
            out.append(F.coalesce(present_value(df, f.name).cast("double"),
                                  F.col(f"_mean_{f.name}")).cast(kind).alias(f.name))
        else:
            out.append(F.col(f.name))
    return filled.select(*out)


def value_counts(values: DataFrame, column: str, count_name: str = "count") -> DataFrame:
    """Frequency of each non-NULL value."""
    return (values.filter(F.col(column).isNotNull())
            .groupBy(column).agg(F.count(F.lit(1)).alias(count_name)))


def column_modes(df: DataFrame, column: str, count_name: str = "frequency") -> DataFrame:
    """Every value tied for the highest frequency, ascending."""
    counts = value_counts(df, column, count_name)
    top = counts.agg(F.max(count_name).alias("_top"))  # one row: always safe to broadcast
    return (counts.join(F.broadcast(top), F.col(count_name) == F.col("_top"))
            .select(column, count_name).orderBy(column))


def group_nonnull_counts(df: DataFrame, key: Column, key_name: str,
                         always_count: tuple[str, ...] = ()) -> DataFrame:
    """Per group: the non-missing count of every column (``always_count``
    columns count every row)."""
    aggs = []
    for c in df.columns:
        if c in always_count:
            aggs.append(F.count(F.lit(1)).alias(c))
        else:
            aggs.append(F.count_if(~is_missing(df, c)).alias(c))
    return df.groupBy(key.alias(key_name)).agg(*aggs)


SUMMARY_COLUMNS = ["column_name", "count", "mean", "std", "min", "p25", "p50", "p75", "max"]


def _moments(df: DataFrame, cols: list[str]) -> DataFrame:
    aggs = []
    for i, c in enumerate(cols):
        v = present_value(df, c).cast("double")
        aggs += [F.count(v).alias(f"_n{i}"), F.avg(v).alias(f"_mean{i}"),
                 F.stddev_samp(v).alias(f"_std{i}"), F.min(v).alias(f"_min{i}"),
                 F.max(v).alias(f"_max{i}")]
    moments = df.agg(*aggs)
    entries = [F.struct(F.lit(i).alias("_pos"), F.lit(c).alias("column_name"),
                        F.col(f"_n{i}").cast("long").alias("count"),
                        F.col(f"_mean{i}").alias("mean"), F.col(f"_std{i}").alias("std"),
                        F.col(f"_min{i}").alias("min"), F.col(f"_max{i}").alias("max"))
               for i, c in enumerate(cols)]
    return moments.select(F.inline(F.array(*entries)))


def _epoch_micros(df: DataFrame, name: str) -> Column:
    """Microseconds since the epoch; wall-clock time for timestamps without a
    zone, independent of the session zone."""
    if isinstance(df.schema[name].dataType, TimestampType):
        return F.unix_micros(F.col(name))
    epoch = F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")
    return F.timestamp_diff("MICROSECOND", epoch, F.col(name))


def timestamp_columns(df: DataFrame) -> list[str]:
    return [f.name for f in df.schema.fields
            if isinstance(f.dataType, (TimestampType, TimestampNTZType))]


def describe(df: DataFrame, columns: list[str] | None = None,
             include_timestamps: bool = False) -> DataFrame:
    """count, mean, sample std, min, exact interpolated quartiles and max per
    numeric column (NaN read as missing).

    With ``include_timestamps``, timestamp columns are summarised too, as
    epoch seconds (wall-clock seconds for timestamps without a zone), with
    no standard deviation.
    """
    cols = columns or numeric_columns(df)
    stamps = timestamp_columns(df) if include_timestamps and columns is None else []
    if stamps:
        df = df.select(*[F.col(c) for c in df.columns if c not in stamps],
                       *[(_epoch_micros(df, c) / F.lit(1e6)).alias(c) for c in stamps])
        cols = cols + stamps
    moments = _moments(df, cols)
    if stamps:
        moments = moments.withColumn(
            "std", F.when(F.col("column_name").isin(stamps), F.lit(None).cast("double"))
            .otherwise(F.col("std")))
    quartiles = column_quantiles(df, {c: present_value(df, c).cast("double") for c in cols}, [0.25, 0.5, 0.75])
    wide = df.sparkSession.createDataFrame([(c, *q) for c, q in quartiles.items()],
                                           "column_name string, p25 double, p50 double, p75 double")
    # ``moments`` has one row per described column: broadcasting it is bounded.
    return (wide.join(F.broadcast(moments), "column_name", "right")
            .orderBy("_pos").select(*SUMMARY_COLUMNS))


def describe_approx(df: DataFrame, columns: list[str] | None = None,
                    accuracy: int = 10000) -> DataFrame:
    """Like :func:`describe`, with quartiles from a mergeable sketch
    (``percentile_approx``): rank error at most ``n / accuracy``."""
    cols = columns or numeric_columns(df)
    aggs = []
    for i, c in enumerate(cols):
        v = present_value(df, c).cast("double")
        aggs += [F.count(v).alias(f"_n{i}"), F.avg(v).alias(f"_mean{i}"),
                 F.stddev_samp(v).alias(f"_std{i}"), F.min(v).alias(f"_min{i}"),
                 F.max(v).alias(f"_max{i}"),
                 F.percentile_approx(v, [0.25, 0.5, 0.75], accuracy).alias(f"_q{i}")]
    stats = df.agg(*aggs)
    entries = [F.struct(F.lit(i).alias("_pos"), F.lit(c).alias("column_name"),
                        F.col(f"_n{i}").cast("long").alias("count"),
                        F.col(f"_mean{i}").alias("mean"), F.col(f"_std{i}").alias("std"),
                        F.col(f"_min{i}").alias("min"),
                        F.col(f"_q{i}")[0].alias("p25"), F.col(f"_q{i}")[1].alias("p50"),
                        F.col(f"_q{i}")[2].alias("p75"),
                        F.col(f"_max{i}").alias("max"))
               for i, c in enumerate(cols)]
    return stats.select(F.inline(F.array(*entries))).orderBy("_pos").select(*SUMMARY_COLUMNS)
