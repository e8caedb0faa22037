"""Imputation, scaling and categorical encoding.

Medians are found first, by rank over the whole table. Other fitted statistics
(modes, means, level lists) are computed by a single-row aggregate and read as a
scalar subquery, so the transform stays one pipelined stage. Level lists
are held as sorted arrays (``array_sort(collect_set(...))``), bounded by the
number of levels of a categorical column.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskline.functions.numeric import nan_to_null, non_finite_to_null
from riskline.functions.scalar import scalar_row
from riskline.operators.ranks import exact_quantiles

# Identifier, time and target columns never used as features.
ID_AND_TIME_COLUMNS = ["TransactionId", "BatchId", "CustomerId", "SubscriptionId", "TransactionStartTime"]
# Columns known to carry the label or its inputs.
LEAK_COLUMNS = ["FraudResult", "CountryCode", "Cluster", "Recency", "Frequency", "Monetary"]
# Name prefixes of customer aggregates (case-sensitive).
AGGREGATE_PREFIXES = ["total_", "avg_", "std_", "Amount_", "Value_", "transaction_count",
                      "transaction_frequency"]


def training_columns(columns: list[str], target: str = "is_high_risk",
                     extra_exclusions: list[str] | None = None) -> list[str]:
    """Columns training keeps, in input order: drops ids, time, target, leak
    columns and customer-aggregate prefixes."""
    dropped = set(ID_AND_TIME_COLUMNS) | {target} | set(LEAK_COLUMNS) | set(extra_exclusions or [])
    return [c for c in columns
            if c not in dropped and not any(c.startswith(p) for p in AGGREGATE_PREFIXES)]


def impute_median(df: DataFrame, cols: list[str]) -> DataFrame:
    """Fill null/NaN in ``cols`` with the exact interpolated median of the column."""
    values = {c: nan_to_null(F.col(c).cast("double")) for c in cols}
    medians = exact_quantiles(df, values, [0.5])
    return df.withColumns({c: F.coalesce(x, F.lit(medians[c][0]).cast("double")) for c, x in values.items()})


def clean_non_finite(df: DataFrame, cols: list[str]) -> DataFrame:
    """NaN and +/-inf become missing; then gaps get the median of the finite values."""
    clean = df.withColumns({c: non_finite_to_null(F.col(c).cast("double")) for c in cols})
    return impute_median(clean, cols)


def impute_mode(df: DataFrame, cols: list[str]) -> DataFrame:
    """Fill nulls with the most frequent value; ties go to the smallest value."""
    stats = scalar_row(df.agg(*[F.mode(c, deterministic=True).alias(f"_mode_{c}") for c in cols]))
    return df.withColumns({c: F.coalesce(F.col(c), stats[f"_mode_{c}"]) for c in cols})


def scale_numeric(df: DataFrame, cols: list[str]) -> DataFrame:
    """Median-fill, then (x - mean) / population std of the filled column (0 when std is 0)."""
    filled = impute_median(df, cols)
    stats = scalar_row(filled.agg(*[e for c in cols for e in (F.avg(c).alias(f"_mu_{c}"),
                                                              F.stddev_pop(c).alias(f"_sd_{c}"))]))
    return filled.withColumns({
        c: F.when(stats[f"_sd_{c}"] == 0, F.lit(0.0))
            .otherwise((F.col(c) - stats[f"_mu_{c}"]) / stats[f"_sd_{c}"]) for c in cols})


def level_arrays(df: DataFrame, cols: list[str]) -> DataFrame:
    """One row: per column the sorted distinct non-null levels (code-point order)."""
    return df.agg(*[F.array_sort(F.collect_set(c)).alias(f"_lv_{c}") for c in cols])


def _indicator(levels: Column, value: Column) -> Column:
    return F.transform(levels, lambda lv: F.when(value == lv, F.lit(1)).otherwise(F.lit(0)))


def one_hot(df: DataFrame, cols: list[str], suffix: str = "_onehot", fill_mode: bool = True) -> DataFrame:
    """Mode-fill (optional), then one array slot per sorted level, none dropped."""
    base = impute_mode(df, cols) if fill_mode else df
    levels = scalar_row(level_arrays(base, cols))
    # Bind the level lists to columns first: higher-order functions cannot hold subqueries.
    staged = base.withColumns({f"_lv_{c}": levels[f"_lv_{c}"] for c in cols})
    out = staged.withColumns({f"{c}{suffix}": _indicator(F.col(f"_lv_{c}"), F.col(c)) for c in cols})
    return out.select(*df.columns, *[f"{c}{suffix}" for c in cols])


def dummy_encode(df: DataFrame, cols: list[str], suffix: str = "_dummies") -> DataFrame:
    """Drop-first dummies: one slot per sorted level except the first.

    A null, the first level or an unseen level gives all zeros; a column with a
    single level gives an empty array.
    """
    levels = scalar_row(level_arrays(df, cols))
    # Bind the level lists (all but the first) to columns: higher-order functions cannot hold subqueries.
    staged = df.withColumns({f"_lv_{c}": F.slice(levels[f"_lv_{c}"], 2, F.greatest(F.size(levels[f"_lv_{c}"]) - 1,
                                                                                 F.lit(0))) for c in cols})
    out = staged.withColumns({f"{c}{suffix}": _indicator(F.col(f"_lv_{c}"), F.col(c)) for c in cols})
    return out.select(*df.columns, *[f"{c}{suffix}" for c in cols])


def dummy_levels(df: DataFrame, cols: list[str]) -> DataFrame:
    """Slot list of ``dummy_encode``: column, slot, level and a cleaned feature name
    (letters, digits and underscores only)."""
    long = df.select(*cols).unpivot([], cols, "column_name", "level").where(F.col("level").isNotNull()).distinct()
    from pyspark.sql import Window
    rank = F.row_number().over(Window.partitionBy("column_name").orderBy("level")) - 1
    named = long.withColumn("slot", rank.cast("int")).where(F.col("slot") >= 1).withColumn("slot", F.col("slot") - 1)
    return named.select("column_name", "slot", "level",
                        F.regexp_replace(F.concat_ws("_", "column_name", "level"), "[^A-Za-z0-9_]", "_")
                        .alias("feature_name"))


def preprocess_features(df: DataFrame, numeric: list[str], categorical: list[str],
                        keep: list[str] | None = None) -> DataFrame:
    """One array<double> per row: scaled numeric block, then one-hot block."""
    scaled = scale_numeric(df, numeric)
    encoded = one_hot(scaled, categorical)
    parts = [F.array(*[F.col(c).cast("double") for c in numeric])] + [
        F.transform(F.col(f"{c}_onehot"), lambda x: x.cast("double")) for c in categorical]
    return encoded.select(*(keep or []), F.concat(*parts).alias("features"))
