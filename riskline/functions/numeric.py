"""NaN and infinity handling, and statistics that never raise."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T


def nan_to_null(c: Column) -> Column:
    """NaN becomes null; other values, null included, pass through."""
    return F.when(~F.isnan(c), c)


def non_finite_to_null(c: Column) -> Column:
    """NaN, +inf and -inf become null."""
    return F.when(~F.isnan(c) & (F.abs(c) != F.lit(float("inf"))), c)


def is_numeric_type(dt: T.DataType) -> bool:
    return isinstance(dt, T.NumericType)


def is_fractional_type(dt: T.DataType) -> bool:
    return isinstance(dt, (T.DoubleType, T.FloatType))


def clean_numeric(df, name: str) -> Column:
    """Column ``name`` as double with NaN as null (integral columns are just cast)."""
    dt = df.schema[name].dataType
    c = F.col(name).cast("double")
    return nan_to_null(c) if is_fractional_type(dt) else c


def safe_corr(y: Column, x: Column) -> Column:
    """Pearson correlation over rows where both are non-null.

    Null when fewer than two such rows or either side is constant there; never
    a division-by-zero error.
    """
    return F.try_divide(F.regr_sxy(y, x), F.sqrt(F.regr_sxx(y, x) * F.regr_syy(y, x)))


def safe_ratio(num: Column, den: Column) -> Column:
    """num / den, or 0 when the denominator is 0 or null."""
    return F.coalesce(F.try_divide(num.cast("double"), den.cast("double")), F.lit(0.0))


def woe(events: Column, non_events: Column, total_events: Column, total_non_events: Column) -> Column:
    """Weight of evidence ln((e/E) / (n/N)); 0 when a side is empty."""
    ratio = F.try_divide(F.try_divide(events.cast("double"), total_events),
                         F.try_divide(non_events.cast("double"), total_non_events))
    return F.when((events > 0) & (non_events > 0), F.ln(ratio)).otherwise(F.lit(0.0))
