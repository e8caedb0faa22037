"""Weight of evidence (WoE), information value and monotonic quantile binning.

Event = target 1, non-event = target 0; rows with a null target are left out.
A null feature value is its own level. A level lacking events or non-events
has WoE 0.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from riskline.functions.numeric import nan_to_null, woe as woe_expr
from riskline.functions.scalar import scalar_row
from riskline.operators.ranks import exact_quantiles


def woe_table(df: DataFrame, target: str, features: list[str]) -> DataFrame:
    """feature, level, events, non_events, woe for every level present."""
    labelled = df.where(F.col(target).isNotNull())
    long = labelled.select(F.col(target).alias("_y"), *[F.col(c).cast("string").alias(c) for c in features]) \
        .unpivot(["_y"], features, "feature", "level")
    counts = long.groupBy("feature", "level").agg(
        F.count_if(F.col("_y") == 1).alias("events"), F.count_if(F.col("_y") == 0).alias("non_events"))
    # One partition per feature over the level table (bounded by the levels of one feature).
    per_feature = Window.partitionBy("feature")
    return counts.select(
        "feature", "level", "events", "non_events",
        woe_expr(F.col("events"), F.col("non_events"),
                 F.sum("events").over(per_feature), F.sum("non_events").over(per_feature)).alias("woe"))


def information_value(table: DataFrame) -> DataFrame:
    """Per feature sum of (event share - non-event share) * WoE."""
    per_feature = Window.partitionBy("feature")
    shares = table.select(
        "feature", "woe",
        F.coalesce(F.try_divide(F.col("events").cast("double"), F.sum("events").over(per_feature)), F.lit(0.0)).alias("pe"),
        F.coalesce(F.try_divide(F.col("non_events").cast("double"), F.sum("non_events").over(per_feature)),
                   F.lit(0.0)).alias("pn"))
    return shares.groupBy("feature").agg(
        F.sum(F.when(F.col("woe") != 0, (F.col("pe") - F.col("pn")) * F.col("woe")).otherwise(F.lit(0.0)))
        .alias("information_value"))


def woe_encode(df: DataFrame, table: DataFrame, features: list[str], suffix: str = "_woe") -> DataFrame:
    """Replace each feature by the WoE of its level; unseen levels get 0.

    One left equi-join per feature against its level table (null-safe, so the
    null level matches). With a ``table`` read from storage Spark knows that the levels are few
    and broadcasts them, so the rows of ``df`` are not shuffled.
    """
    out = df
    for c in features:
        lv = table.where(F.col("feature") == c).select(F.col("level").alias(f"_lv_{c}"),
                                                      F.col("woe").alias(f"{c}{suffix}"))
        out = out.join(lv, F.col(c).cast("string").eqNullSafe(F.col(f"_lv_{c}")), "left").drop(f"_lv_{c}")
        out = out.withColumn(f"{c}{suffix}", F.coalesce(F.col(f"{c}{suffix}"), F.lit(0.0)))
    return out


def monotonic_bins(df: DataFrame, column: str, target: str, max_bins: int = 20, min_bins: int = 2) -> DataFrame:
    """Quantile bins of ``column`` whose event rate is strictly monotonic.

    For B = max_bins down to min_bins, edges are the interpolated quantiles at
    k/B (equal edges merge); bins are right-closed, the first also holding its
    lower edge. The first B with a strictly increasing or decreasing event rate
    is kept, else B = min_bins. Null and NaN form bin 0. All candidate cuts are
    evaluated in one pass over the per-value counts.
    """
    labelled = df.where(F.col(target).isNotNull()).select(
        nan_to_null(F.col(column).cast("double")).alias("x"), F.col(target).alias("_y"))
    per_value = labelled.groupBy("x").agg(
        F.count(F.lit(1)).alias("rows"), F.count_if(F.col("_y") == 1).alias("events"),
        F.count_if(F.col("_y") == 0).alias("non_events"))
    candidates = list(range(max_bins, min_bins - 1, -1))
    fractions = sorted({k / b for b in candidates for k in range(b + 1)})
    frac_index = {f: i for i, f in enumerate(fractions)}
    found = exact_quantiles(labelled, {"x": F.col("x")}, fractions)["x"]
    quant = F.array(*[F.lit(q).cast("double") for q in found])
    # The quantile array is bound to a column once, then every candidate B reads
    # its merged edge list from it (a literal-sized array of 19 structs).
    values = per_value.where(F.col("x").isNotNull()).withColumn("_q", quant)
    q = F.col("_q")
    cuts = F.array(*[F.struct(F.lit(b).alias("B"), F.array_distinct(
        F.array(*[q[frac_index[k / b]] for k in range(b + 1)])).alias("edges")) for b in candidates])
    interior = F.slice(F.col("edges"), 2, F.greatest(F.size("edges") - 2, F.lit(0)))
    binned = values.select("x", "rows", "events", "non_events", F.explode(cuts).alias("_cut")).select(
        "_cut.B", "_cut.edges", "rows", "events", "non_events",
        (F.size(F.filter(interior, lambda e: e < F.col("x"))) + 1).alias("bin"))
    per_bin = binned.groupBy("B", "bin").agg(
        F.first("edges").alias("edges"), F.sum("rows").alias("rows"),
        F.sum("events").alias("events"), F.sum("non_events").alias("non_events"))
    # At most sum(B) <= 209 rows: choosing B is a tiny single-partition step.
    w = Window.partitionBy("B").orderBy("bin")
    rate = F.col("events") / F.col("rows")
    steps = per_bin.select("B", "bin", (rate - F.lag(rate).over(w)).alias("d"))
    verdict = steps.groupBy("B").agg(
        (F.coalesce(F.bool_and(F.col("d").isNull() | (F.col("d") > 0)), F.lit(True))).alias("up"),
        (F.coalesce(F.bool_and(F.col("d").isNull() | (F.col("d") < 0)), F.lit(True))).alias("down"))
    chosen = verdict.where(F.col("up") | F.col("down") | (F.col("B") == min_bins)).agg(F.max("B").alias("B"))
    kept = per_bin.join(F.broadcast(chosen), "B")
    totals = scalar_row(labelled.agg(F.count_if(F.col("_y") == 1).alias("E"), F.count_if(F.col("_y") == 0).alias("N")))
    numbered = kept.select(
        F.col("bin").cast("int"), F.try_element_at("edges", F.col("bin")).alias("lower"),
        F.coalesce(F.try_element_at("edges", F.col("bin") + 1), F.try_element_at("edges", F.col("bin")))
        .alias("upper"), "rows", "events", "non_events")
    missing = per_value.where(F.col("x").isNull()).select(
        F.lit(0).alias("bin"), F.lit(None).cast("double").alias("lower"), F.lit(None).cast("double").alias("upper"),
        "rows", "events", "non_events")
    both = numbered.unionByName(missing)
    return both.select("bin", "lower", "upper", F.col("rows").cast("bigint"), F.col("events").cast("bigint"),
                       F.col("non_events").cast("bigint"),
                       woe_expr(F.col("events"), F.col("non_events"), totals["E"], totals["N"]).alias("woe"))
