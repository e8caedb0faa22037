"""Exploratory profile of a table: every chart or printout becomes a table.

Whole-table statistics are wide single-pass aggregates (one expression per
column) collapsed to one row by partial aggregation; the per-column rows are
then produced with ``inline`` on that single row. Statistics that a second
pass needs (quartiles, fences) are read as scalar subqueries. Only per-value counts
(top values, histograms, daily volume) shuffle, and they shuffle already
partially aggregated rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from riskline.functions.numeric import clean_numeric, is_fractional_type, is_numeric_type, safe_corr
from riskline.functions.scalar import scalar_row
from riskline.functions.time import utc_date
from riskline.operators.ranks import exact_quantiles


def numeric_columns(df: DataFrame) -> list[str]:
    return [f.name for f in df.schema.fields if is_numeric_type(f.dataType)]


def string_columns(df: DataFrame) -> list[str]:
    return [f.name for f in df.schema.fields if isinstance(f.dataType, T.StringType)]


def _present(df: DataFrame, name: str) -> Column:
    """Column ``name`` with NaN as null (non-numeric columns unchanged)."""
    dt = df.schema[name].dataType
    return clean_numeric(df, name) if is_numeric_type(dt) else F.col(name)


def _rows(structs: list[Column]) -> Column:
    return F.inline(F.array(*structs))


def columns_by_type(df: DataFrame) -> DataFrame:
    """position (0-based), column_name, kind: numeric, string or other."""
    spark = df.sparkSession
    rows = []
    for i, f in enumerate(df.schema.fields):
        kind = "numeric" if is_numeric_type(f.dataType) else (
            "string" if isinstance(f.dataType, T.StringType) else "other")
        rows.append((i, f.name, kind))
    return spark.createDataFrame(rows, "position int, column_name string, kind string")


def table_overview(df: DataFrame) -> DataFrame:
    """Per column: position, name, type, non-null count; plus table rows and columns."""
    cols = df.columns
    agg = df.agg(F.count(F.lit(1)).alias("_rows"),
                 *[F.count(_present(df, c)).alias(f"_nn{i}") for i, c in enumerate(cols)])
    structs = [F.struct(F.lit(i).alias("position"), F.lit(c).alias("column_name"),
                        F.lit(df.schema[c].dataType.simpleString()).alias("data_type"),
                        F.col(f"_nn{i}").alias("non_null"))
               for i, c in enumerate(cols)]
    return agg.select(_rows(structs), F.col("_rows").alias("rows"),
                      F.lit(len(cols)).alias("columns"))


def _quartiles(df: DataFrame, cols: list[str]) -> dict[str, Column]:
    """The exact quartiles of each column, as an array."""
    found = exact_quantiles(df, {c: _present(df, c) for c in cols}, [0.25, 0.5, 0.75])
    return {c: F.array(*[F.lit(q).cast("double") for q in found[c]]) for c in cols}


def numeric_summary(df: DataFrame, cols: list[str] | None = None) -> DataFrame:
    """count, mean, sample std, min, exact quartiles (linear interpolation), max."""
    cols = cols or numeric_columns(df)
    quartiles = _quartiles(df, cols)
    exprs = []
    for i, c in enumerate(cols):
        x = _present(df, c)
        exprs += [F.count(x).alias(f"n{i}"), F.avg(x).alias(f"mean{i}"),
                  F.stddev_samp(x).alias(f"std{i}"), F.min(x).alias(f"min{i}"), F.max(x).alias(f"max{i}")]
    structs = [F.struct(F.lit(c).alias("column_name"), F.col(f"n{i}").alias("count"),
                        F.col(f"mean{i}").alias("mean"), F.col(f"std{i}").alias("std"),
                        F.col(f"min{i}").alias("min"), quartiles[c][0].alias("q25"),
                        quartiles[c][1].alias("q50"), quartiles[c][2].alias("q75"),
                        F.col(f"max{i}").alias("max"))
               for i, c in enumerate(cols)]
    return df.agg(*exprs).select(_rows(structs))


def top_categories(df: DataFrame, cols: list[str] | None = None, k: int = 10) -> DataFrame:
    """The k most frequent non-null values per text column (ties by value)."""
    cols = cols or string_columns(df)
    long = df.select(*cols).unpivot([], cols, "column_name", "value").where(F.col("value").isNotNull())
    counts = long.groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("count"))
    w = F.row_number().over(
        _window("column_name", F.col("count").desc(), F.col("value").asc()))
    return (counts.withColumn("rank", w).where(F.col("rank") <= k)
            .select("column_name", F.col("rank").cast("int"), "value", "count"))


def _window(part: str, *order: Column):
    from pyspark.sql import Window
    return Window.partitionBy(part).orderBy(*order)


def histogram(df: DataFrame, cols: list[str], bins: int = 50) -> DataFrame:
    """Equal-width bins from min to max per column, all bins present.

    Bin b holds [lower, upper); the last bin also holds the maximum. A constant
    column is widened to [v - 0.5, v + 0.5]. Null and NaN are dropped.
    """
    spark = df.sparkSession
    long = (df.select([_present(df, c).alias(c) for c in cols])
            .unpivot([], cols, "column_name", "x").where(F.col("x").isNotNull()))
    stats = long.groupBy("column_name").agg(F.min("x").alias("lo"), F.max("x").alias("hi"))
    stats = stats.select(
        "column_name",
        F.when(F.col("lo") == F.col("hi"), F.col("lo") - 0.5).otherwise(F.col("lo")).alias("lo"),
        F.when(F.col("lo") == F.col("hi"), F.col("hi") + 0.5).otherwise(F.col("hi")).alias("hi"))
    stats = stats.withColumn("width", (F.col("hi") - F.col("lo")) / F.lit(float(bins)))
    def edge(b):
        return F.col("lo") + b * F.col("width")

    raw_bin = F.least(F.floor((F.col("x") - F.col("lo")) / F.col("width")) + 1, F.lit(bins)).cast("int")
    # Snap values that rounding put one bin off back inside [lower, upper).
    snapped = (F.when((raw_bin > 1) & (F.col("x") < edge(raw_bin - 1)), raw_bin - 1)
               .when((raw_bin < bins) & (F.col("x") >= edge(raw_bin)), raw_bin + 1)
               .otherwise(raw_bin))
    # ``stats`` holds one row per column, so the broadcast is bounded by the column count.
    counted = (long.join(F.broadcast(stats), "column_name")
               .select("column_name", snapped.alias("bin"))
               .groupBy("column_name", "bin").agg(F.count(F.lit(1)).alias("count")))
    frame = stats.withColumn("bin", F.explode(F.sequence(F.lit(1), F.lit(bins))))
    return (frame.join(counted, ["column_name", "bin"], "left")
            .select("column_name", "bin", edge(F.col("bin") - 1).alias("lower"),
                    edge(F.col("bin")).alias("upper"),
                    F.coalesce(F.col("count"), F.lit(0)).cast("bigint").alias("count")))


def box_stats(df: DataFrame, cols: list[str]) -> DataFrame:
    """Quartiles, whiskers at the furthest values within 1.5 IQR, and outliers beyond.

    A value is below the lower whisker exactly when it is below the lower fence,
    so whiskers and outlier counts come from one pass after the quartiles.
    """
    clean = df.select([_present(df, c).alias(c) for c in cols])
    quartiles = _quartiles(clean, cols)
    exprs = []
    for i, c in enumerate(cols):
        q = quartiles[c]
        iqr = q[2] - q[0]
        low, high = q[0] - 1.5 * iqr, q[2] + 1.5 * iqr
        x = F.col(c)
        exprs += [F.min(F.when(x >= low, x)).alias(f"lw{i}"),
                  F.max(F.when(x <= high, x)).alias(f"uw{i}"),
                  F.count_if((x < low) | (x > high)).alias(f"o{i}")]
    stats = clean.agg(*exprs)
    structs = [F.struct(F.lit(c).alias("column_name"), quartiles[c][0].alias("q1"),
                        quartiles[c][1].alias("median"), quartiles[c][2].alias("q3"),
                        F.col(f"lw{i}").alias("lower_whisker"), F.col(f"uw{i}").alias("upper_whisker"),
                        F.col(f"o{i}").alias("outliers"))
               for i, c in enumerate(cols)]
    return stats.select(_rows(structs))


def missing_report(df: DataFrame) -> DataFrame:
    """Columns with missing values (null, or NaN in float columns), most missing first."""
    cols = df.columns
    agg = df.agg(F.count(F.lit(1)).alias("_rows"),
                 *[F.count_if(_present(df, c).isNull()).alias(f"_m{i}") for i, c in enumerate(cols)])
    structs = [F.struct(F.lit(i).alias("position"), F.lit(c).alias("column_name"),
                        F.col(f"_m{i}").alias("missing")) for i, c in enumerate(cols)]
    long = agg.select(_rows(structs), "_rows").where(F.col("missing") > 0)
    from pyspark.sql import Window
    # At most one row per column: a single-partition window is bounded by the column count.
    rank = F.row_number().over(Window.orderBy(F.col("missing").desc(), F.col("position")))
    return long.select(rank.cast("int").alias("rank"), "column_name", "missing",
                       (F.lit(100.0) * F.col("missing") / F.col("_rows")).alias("percent"))


def correlation_matrix(df: DataFrame, cols: list[str] | None = None) -> DataFrame:
    """Pearson correlation of every ordered pair (diagonal included), pairwise complete."""
    cols = cols or numeric_columns(df)
    clean = df.select([_present(df, c).alias(c) for c in cols])
    pairs = [(i, j) for i in range(len(cols)) for j in range(i, len(cols))]
    agg = clean.agg(*[safe_corr(F.col(cols[j]), F.col(cols[i])).alias(f"r{i}_{j}") for i, j in pairs])
    structs = []
    for i, a in enumerate(cols):
        for j, b in enumerate(cols):
            key = f"r{min(i, j)}_{max(i, j)}"
            structs.append(F.struct(F.lit(a).alias("column_a"), F.lit(b).alias("column_b"),
                                    F.col(key).alias("correlation")))
    return agg.select(_rows(structs))


def _fence_outliers(df: DataFrame, cols: list[str], quartiles: dict[str, Column]) -> DataFrame:
    clean = df.select([_present(df, c).alias(c) for c in cols])
    exprs, structs = [F.count(F.lit(1)).alias("_rows")], []
    for i, c in enumerate(cols):
        q1, q3 = quartiles[c][0], quartiles[c][2]
        low, high = q1 - 1.5 * (q3 - q1), q3 + 1.5 * (q3 - q1)
        exprs.append(F.count_if((F.col(c) < low) | (F.col(c) > high)).alias(f"o{i}"))
        structs.append(F.struct(
            F.lit(c).alias("column_name"), q1.alias("q1"), q3.alias("q3"), low.alias("lower_fence"), high.alias("upper_fence"),
            F.col(f"o{i}").alias("outliers"), (F.lit(100.0) * F.col(f"o{i}") / F.col("_rows")).alias("percent")))
    return clean.agg(*exprs).select(_rows(structs))


def iqr_outliers(df: DataFrame, cols: list[str]) -> DataFrame:
    """Values strictly outside exact 1.5-IQR fences; percent of all rows."""
    return _fence_outliers(df, cols, _quartiles(df, cols))


def approx_iqr_outliers(df: DataFrame, cols: list[str], accuracy: int = 10000) -> DataFrame:
    """As ``iqr_outliers`` with quartiles from a bounded-memory quantile sketch."""
    sketch = scalar_row(df.agg(*[F.percentile_approx(_present(df, c), [0.25, 0.5, 0.75], accuracy).alias(c) for c in cols]))
    return _fence_outliers(df, cols, {c: sketch[c] for c in cols})


def approx_quantiles(df: DataFrame, cols: list[str], probs=(0.25, 0.5, 0.75),
                     accuracy: int = 10000) -> DataFrame:
    """Quantiles from a sketch with rank error about 1/accuracy; values are column values."""
    clean = df.select([_present(df, c).alias(c) for c in cols])
    agg = clean.agg(*[F.percentile_approx(c, list(probs), accuracy).alias(f"q{i}")
                      for i, c in enumerate(cols)])
    structs = [F.struct(F.lit(c).alias("column_name"), F.lit(float(p)).alias("p"),
                        F.col(f"q{i}")[k].alias("value"))
               for i, c in enumerate(cols) for k, p in enumerate(probs)]
    return agg.select(_rows(structs))


def daily_volume(df: DataFrame, time_col: str = "TransactionStartTime") -> DataFrame:
    """Rows per UTC calendar date of a parsed time; dates without rows are absent."""
    return (df.where(F.col(time_col).isNotNull())
            .groupBy(utc_date(F.col(time_col)).alias("transaction_date"))
            .agg(F.count(F.lit(1)).alias("transactions")))


def class_distribution(df: DataFrame, target: str) -> DataFrame:
    """Count and share of each non-null target value."""
    counts = df.where(F.col(target).isNotNull()).groupBy(F.col(target).alias("value")).agg(
        F.count(F.lit(1)).alias("rows"))
    total = counts.agg(F.sum("rows")).scalar()
    return counts.select(F.col("value").cast("int"), "rows", (F.col("rows") / total).alias("share"))


def _value_text(df: DataFrame, c: str) -> Column:
    """Column ``c`` as text that differs where its values do."""
    kind = df.schema[c].dataType
    if isinstance(kind, T.TimestampType):  # local times repeat when clocks go back
        return F.unix_micros(F.col(c)).cast("string")
    value = _present(df, c)
    return (F.when(value == 0, F.lit(0).cast(kind)).otherwise(value) if is_fractional_type(kind) else value).cast("string")


def column_cardinality(df: DataFrame) -> DataFrame:
    """position (1-based), name, type and exact distinct non-null count of every column."""
    cols = df.columns
    # one narrow row a value; counting the columns side by side would hold a row of all columns for each
    values = df.select(F.inline(F.array(*[F.struct(F.lit(i).alias("column"), _value_text(df, c).alias("value")) for i, c in enumerate(cols)])))
    agg = values.where("value IS NOT NULL").distinct().agg(*[F.count_if(F.col("column") == i).alias(f"d{i}") for i in range(len(cols))])
    structs = [F.struct(F.lit(i + 1).alias("position"), F.lit(c).alias("column_name"),
                        F.lit(df.schema[c].dataType.simpleString()).alias("data_type"),
                        F.col(f"d{i}").alias("distinct")) for i, c in enumerate(cols)]
    return agg.select(_rows(structs))


def id_like_columns(df: DataFrame, share: float = 0.9) -> DataFrame:
    """Columns whose distinct count exceeds ``share`` of the rows."""
    card = column_cardinality(df)
    rows = df.agg(F.count(F.lit(1))).scalar()
    return (card.withColumn("rows", rows).where(F.col("distinct") > F.lit(share) * F.col("rows"))
            .select("column_name", "distinct", "rows",
                    (F.lit(100.0) * F.col("distinct") / F.col("rows")).alias("percent")))


def approx_distinct_counts(df: DataFrame, rsd: float = 0.02, exact_below: int = 100) -> DataFrame:
    """HyperLogLog++ distinct counts; columns estimated at or below ``exact_below``
    are recounted exactly, which is cheap because their value sets are small."""
    cols = df.columns
    approx = df.agg(*[F.approx_count_distinct(_present(df, c), rsd).alias(c) for c in cols]).first()
    small = [c for c in cols if approx[c] <= exact_below]
    exact = {}
    if small:
        row = df.agg(*[F.count_distinct(_present(df, c)).alias(c) for c in small]).first()
        exact = {c: row[c] for c in small}
    rows = [(c, int(exact.get(c, approx[c]))) for c in cols]
    return df.sparkSession.createDataFrame(rows, "column_name string, approx_distinct bigint")
