"""Watching the served model: its scores over time and against labels, and its inputs against the training data."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from riskline.functions.time import utc_date
from riskline.operators.metrics import confusion_metrics, roc_auc
from riskline.operators.ranks import exact_quantiles
from riskline.operators.scoring import REQUEST_FEATURES, typed_requests, validate_requests
from riskline.plans.common import score_requests
from riskline.plans.features import process_transactions
from riskline.plans.segmentation import labelled_transactions
from riskline.sources.sinks import stored
from riskline.streaming.jobs import score_request_stream

#: A share of no values counts as this much in the stability index.
LEAST_SHARE = 0.0001


def score_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scored requests per UTC day of receipt, and how many and what share of them are high risk."""
    high = F.count_if(F.col("risk_category") == "High Risk")
    return score_request_stream(spark, data_dir).groupBy(utc_date(F.col("received_at")).alias("received_date")).agg(
        F.count("*").alias("scored"), high.alias("high_risk"), (high / F.count("*")).alias("high_risk_share"))


def served_score_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row of metrics: served scores against the labels of the customers that requests name exactly."""
    labels = stored(labelled_transactions(spark, data_dir).where("CustomerId IS NOT NULL").groupBy(
        F.col("CustomerId").alias("customer_id")).agg(F.max("is_high_risk").alias("label")), "customer_labels")
    scored = stored(score_request_stream(spark, data_dir).select(
        "customer_id", "risk_probability", (F.col("risk_category") == "High Risk").cast("int").alias("predicted"))
        .join(labels, "customer_id", "left"), "served_scores")
    labelled = scored.where("label IS NOT NULL")
    measures = confusion_metrics(labelled, "label", "predicted").select(
        F.col("rows").alias("labelled"), "accuracy", "precision", "recall", "f1")
    return measures.select(F.lit(scored.count()).cast("long").alias("scored"), "*",
                           roc_auc(labelled, "label", "risk_probability").select("roc_auc").scalar().alias("roc_auc"))


def _tenth(fraction: float, rows: int) -> float:
    """The place of the least value with at least this many tenths of all values at or below it."""
    return -(-round(fraction * 10) * rows // 10) - 1


def _binned(df: DataFrame, cuts: dict[str, list[float]], *by: Column) -> DataFrame:
    """Values of each field in each bin between its ``cuts``, for each group of ``by``."""
    bins = [F.struct(F.lit(f).alias("field"), F.when(F.col(f).isNotNull(), sum(
        [F.when(F.col(f) > c, 1).otherwise(0) for c in edges], F.lit(0))).alias("bin")) for f, edges in cuts.items()]
    return df.select(*by, F.inline(F.array(*bins))).where("bin IS NOT NULL").groupBy(*[c for c in ("month_start",) if by], "field", "bin").count()


def stability_index(base: DataFrame, served: DataFrame, month: Column, fields: list[str]) -> DataFrame:
    """Per month and field: values served, and the population stability index against ``base``.

    Bins end at the tenths of the base values. Without base values the index is null.
    """
    spark = base.sparkSession
    found = exact_quantiles(base, {f: F.col(f) for f in fields}, [k / 10 for k in range(1, 10)], _tenth)
    cuts = {f: sorted({c for c in found[f] if c is not None}) for f in fields}
    counts = {(r["field"], r["bin"]): r["count"] for r in _binned(base, cuts).collect()}
    totals = {f: sum(n for (g, _), n in counts.items() if g == f) for f in fields}
    shares = spark.createDataFrame([(f, b, counts.get((f, b), 0) / totals[f] if totals[f] else None)
                                    for f in fields for b in range(len(cuts[f]) + 1)], "field string, bin int, base double")
    found = stored(_binned(served, cuts, month.alias("month_start")), "served_bins")
    sums = found.groupBy("month_start", "field").agg(F.sum("count").alias("served"))
    both = sums.join(F.broadcast(shares), "field").join(found, ["month_start", "field", "bin"], "left")
    s = F.greatest(F.coalesce(F.col("count"), F.lit(0)) / F.col("served"), F.lit(0.0))
    s, b = (F.when(x == 0, LEAST_SHARE).otherwise(x) for x in (s, F.col("base")))
    return both.groupBy("month_start", "field").agg(F.max("served").alias("served"), F.sum((s - b) * F.ln(s / b)).alias("psi"))


def request_feature_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly stability of each request field against the processed transactions that models learn from."""
    base = process_transactions(spark, data_dir).where("CustomerId IS NOT NULL")
    served = typed_requests(validate_requests(score_requests(spark, data_dir)))
    month = F.trunc(utc_date(F.col("received_at")), "month")
    return stability_index(base, served, month, REQUEST_FEATURES)
