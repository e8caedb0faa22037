"""Scorecards: a logistic regression on weights of evidence, as points for each level of each feature."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskline.functions.numeric import nan_to_null
from riskline.models.classifiers import LOGISTIC_GRID, grid_points
from riskline.models.tuning import search_many
from riskline.operators.sampling import stratified_folds
from riskline.operators.woe import monotonic_bins, woe_encode, woe_table
from riskline.sources.sinks import stored


@dataclass
class Scorecard:
    """``points`` has a row for each feature and level, and one for the intercept.

    A row holds feature, level, woe, points and ``upper``, the upper edge of a binned feature's level.
    ``metrics`` describe held-out rows.
    """

    points: DataFrame
    params: dict
    metrics: dict


def bin_number(levels: DataFrame, column: str) -> Column:
    """The level of a binned feature that each value of ``column`` falls into, as text; 0 for a missing value."""
    edges = sorted(r["upper"] for r in levels.where("upper IS NOT NULL").select("upper").collect())[:-1]
    x = nan_to_null(F.col(column).cast("double"))
    return F.when(x.isNull(), "0").otherwise((sum([F.when(x > e, 1).otherwise(0) for e in edges], F.lit(1))).cast("string"))


def _encoded(df: DataFrame, levels: DataFrame, by_level: list[str], binned: list[str], value: str) -> DataFrame:
    """``df`` with ``<feature>_<value>``, column ``value`` of its level; 0 for an unseen one."""
    table = levels.select("feature", "level", F.col(value).alias("woe"))
    numbered = df.withColumns({f"_bin_{c}": bin_number(levels.where(F.col("feature") == c), c) for c in binned})
    table = table.withColumn("feature", F.when(F.col("feature").isin(binned), F.concat(F.lit("_bin_"), "feature")).otherwise(F.col("feature")))
    out = woe_encode(numbered, table, by_level + [f"_bin_{c}" for c in binned], f"_{value}")
    return out.withColumnsRenamed({f"_bin_{c}_{value}": f"{c}_{value}" for c in binned}).drop(*[f"_bin_{c}" for c in binned])


def fit_scorecard(train: DataFrame, test: DataFrame, target: str, by_level: list[str], binned: list[str], keys: list[str],
                  seed: int = 42) -> Scorecard:
    """Fit weights of evidence and a class-balanced ridge regression on ``train``, with C chosen by cross-validation.

    Features of ``by_level`` are taken as they are, those of ``binned`` in quantile bins with a
    monotonic rate. ``keys`` tell rows apart when they are dealt into folds.
    """
    levels = woe_table(train, target, by_level).select("feature", "level", "woe", F.lit(None).cast("double").alias("upper"))
    for c in binned:
        bins = monotonic_bins(train, c, target)
        levels = levels.union(bins.select(F.lit(c), F.col("bin").cast("string"), "woe", "upper"))
    levels = stored(levels, "scorecard_levels")
    features = by_level + binned
    assembler = VectorAssembler(inputCols=[f"{c}_woe" for c in features], outputCol="features")
    train, test = (assembler.transform(_encoded(df, levels, by_level, binned, "woe")).select(*keys, target, "features")
                   for df in (train, test))
    train = stratified_folds(train, target, 3, seed, row_cols=[*keys, target]).checkpoint()
    found = search_many(train, test, {"logistic_regression": grid_points(LOGISTIC_GRID)}, target)["logistic_regression"]
    weights = F.create_map(*[x for c, b in zip(features, found["model"].coefficients) for x in (F.lit(c), F.lit(float(b)))])
    points = levels.select("feature", "level", "woe", (weights[F.col("feature")] * F.col("woe")).alias("points"), "upper")
    intercept = train.sparkSession.createDataFrame([("intercept", None, None, float(found["model"].intercept), None)], points.schema)
    return Scorecard(points.union(intercept), found["params"], found["metrics"].asDict())


def scorecard_log_odds(df: DataFrame, points: DataFrame, out: str = "log_odds") -> DataFrame:
    """``df`` with the log-odds that a stored scorecard gives each row: the intercept and the points of its levels."""
    rows = points.where("feature <> 'intercept'").groupBy("feature").agg(F.max(F.col("upper").isNotNull()).alias("binned")).collect()
    by_level, binned = (sorted(r["feature"] for r in rows if r["binned"] == kind) for kind in (False, True))
    intercept = points.where("feature = 'intercept'").first()["points"]
    scored = _encoded(df, points, by_level, binned, "points")
    added = [f"{c}_points" for c in by_level + binned]
    return scored.withColumn(out, sum([F.col(c) for c in added], F.lit(intercept))).drop(*added)
