"""Per-trip metric columns.  NaN inputs count as missing."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from kestrel.functions.numeric import nan_to_null, round_half_even
from kestrel.functions.times import minutes_between

# Distance class upper bounds in miles and their labels; the last label has
# no upper bound.  The space in "very short" and the underscore in
# "very_long" are part of the labels.
DISTANCE_CLASSES = [(1.0, "very short"), (5.0, "medium"), (20.0, "long")]
LONGEST_CLASS = "very_long"


def positive(col: str, is_double: bool = True) -> Column:
    """``col > 0`` where NULL and NaN fail.

    Written as a plain comparison plus a NaN test so the comparison is pushed
    into the Parquet scan as a row-group filter.
    """
    c = F.col(col)
    cond = c > F.lit(0)
    return (cond & ~F.isnan(c)) if is_double else cond


def pickup_hour(ts: Column | str = "tpep_pickup_datetime") -> Column:
    c = F.col(ts) if isinstance(ts, str) else ts
    return F.hour(c).cast("int")


def trip_duration_min(pickup: str = "tpep_pickup_datetime",
                      dropoff: str = "tpep_dropoff_datetime") -> Column:
    """Drop-off minus pickup in fractional minutes; zero and negative kept."""
    return minutes_between(F.col(pickup), F.col(dropoff))


def tip_percentage(tip: str = "tip_amount", fare: str = "fare_amount") -> Column:
    """``tip / fare * 100`` to 2 decimals; NULL for a zero or missing fare."""
    ratio = F.try_divide(nan_to_null(F.col(tip)), nan_to_null(F.col(fare)))
    return round_half_even(ratio * F.lit(100.0), 2)


def tip_percentage_guarded(tip: str = "tip_amount", fare: str = "fare_amount") -> Column:
    """Same ratio, but 0.0 when ``fare <= 0``; NULL when fare or tip is missing."""
    f = nan_to_null(F.col(fare))
    t = nan_to_null(F.col(tip))
    return (F.when(f.isNull(), F.lit(None).cast("double"))
            .when(f <= 0, F.lit(0.0))
            .when(t.isNull(), F.lit(None).cast("double"))
            .otherwise(round_half_even(t / f * F.lit(100.0), 2)))


def trip_speed_mph(distance: str = "trip_distance", minutes: Column | None = None) -> Column:
    """``distance / (minutes / 60)``, unrounded; NULL for zero duration."""
    m = minutes if minutes is not None else trip_duration_min()
    return F.try_divide(nan_to_null(F.col(distance)), m / F.lit(60.0))


def classify_trip(distance: str = "trip_distance") -> Column:
    """Distance class label; NULL when the distance is missing."""
    d = nan_to_null(F.col(distance))
    expr = None
    for bound, label in DISTANCE_CLASSES:
        expr = (F.when(d < bound, F.lit(label)) if expr is None
                else expr.when(d < bound, F.lit(label)))
    return expr.when(d.isNotNull(), F.lit(LONGEST_CLASS))


def earnings_after_commission(fare: str = "fare_amount", rate: float = 0.25) -> Column:
    """What a ride earns the driver: ``fare - fare * rate``; missing fares earn nothing."""
    f = nan_to_null(F.col(fare))
    return f - f * F.lit(rate)
