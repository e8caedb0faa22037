"""Credit scores of customers, and an interpretable scorecard."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from riskline.functions.time import calendar_columns
from riskline.models.scorecard import fit_scorecard
from riskline.operators import sampling
from riskline.operators.scoring import score_with
from riskline.plans.common import transactions
from riskline.plans.scoring import ensure_request_model, load_model
from riskline.plans.segmentation import labelled_transactions
from riskline.session import work_path
from riskline.sources.sinks import write_table
from riskline.sources.tables import input_fingerprint, table_path

#: A probability of 0.23 scores 720, and every doubling of the odds of high risk costs 50 points.
ANCHOR_PROBABILITY, ANCHOR_SCORE, POINTS_PER_DOUBLING = 0.23, 720, 50
LOWEST_SCORE, HIGHEST_SCORE = 300, 850


def credit_score(probability: Column) -> Column:
    """A whole number from 300 to 850 that falls as the probability of high risk rises."""
    p = F.least(F.greatest(probability, F.lit(1e-12)), F.lit(1 - 1e-12))
    doublings = F.log2(p / (1 - p)) - F.log2(F.lit(ANCHOR_PROBABILITY / (1 - ANCHOR_PROBABILITY)))
    score = F.round(ANCHOR_SCORE - POINTS_PER_DOUBLING * doublings)
    return F.least(F.greatest(score, F.lit(LOWEST_SCORE)), F.lit(HIGHEST_SCORE)).cast("int")


def request_fields(tx: DataFrame) -> DataFrame:
    """Per customer the six fields of a scoring request, from the customer's own transactions.

    Hour and month are those of the latest start time. With one amount the spread is 0.
    """
    latest = calendar_columns(F.max("TransactionStartTime"))
    count = F.count("Amount")
    return tx.where("CustomerId IS NOT NULL").groupBy("CustomerId").agg(
        F.coalesce(F.sum("Amount"), F.lit(0.0)).alias("total_transaction_amount"),
        F.avg("Amount").alias("avg_transaction_amount"),
        F.when(count > 1, F.stddev_samp("Amount")).otherwise(0.0).alias("std_transaction_amount"),
        count.alias("transaction_count"),
        latest["transaction_hour"].alias("transaction_hour"), latest["transaction_month"].alias("transaction_month"))


def customer_credit_scores(spark: SparkSession, data_dir: str, out_path: str | None = None) -> DataFrame:
    """Risk probability, category and credit score of every customer, written out.

    The model is the one that answers scoring requests, so a request with the same fields gets the
    same probability. Customers without any amount or readable time stay, without a score.
    """
    model = load_model(spark, ensure_request_model(spark, data_dir))
    fields = request_fields(transactions(spark, data_dir))
    known = F.col("avg_transaction_amount").isNotNull() & F.col("transaction_hour").isNotNull()
    scored = score_with(model, fields).withColumn("credit_score", credit_score(F.col("risk_probability")))
    results = ["risk_probability", "risk_category", "credit_score"]
    columns = ["CustomerId", "total_transaction_amount", "avg_transaction_amount", "std_transaction_amount", "transaction_count",
               "transaction_hour", "transaction_month"]
    out_path = out_path or work_path(spark, "credit_scores", input_fingerprint(spark, table_path(data_dir, "transactions")))
    write_table(scored.select(*columns, *[F.when(known, F.col(c)).alias(c) for c in results]), out_path)
    return spark.read.parquet(out_path)


SCORECARD_LEVELS = ["ProductCategory", "ChannelId", "ProviderId", "PricingStrategy"]


def scorecard_path(spark: SparkSession, data_dir: str) -> str:
    """Where the scorecard of ``data_dir`` is saved; its test metrics stand beside it, under ``_report``."""
    return work_path(spark, "scorecards", input_fingerprint(spark, table_path(data_dir, "transactions")))


def train_woe_scorecard(spark: SparkSession, data_dir: str, out_path: str | None = None, seed: int = 42) -> DataFrame:
    """Points per feature level for the high-risk label, fitted on the training customers and saved."""
    labelled = labelled_transactions(spark, data_dir).where("is_high_risk IS NOT NULL")
    split = sampling.assign_group_split(labelled, "CustomerId", 0.2, seed).select(
        "TransactionId", "BatchId", "is_high_risk", "split", "Amount", *SCORECARD_LEVELS).checkpoint()
    card = fit_scorecard(split.where("split = 'train'"), split.where("split = 'test'"), "is_high_risk", SCORECARD_LEVELS, ["Amount"],
                         ["TransactionId", "BatchId"], seed)
    out_path = out_path or scorecard_path(spark, data_dir)
    write_table(card.points, out_path)
    report = {"C": card.params["C"]} | {k: float(v) for k, v in card.metrics.items()}
    write_table(spark.createDataFrame([tuple(report.values())], ", ".join(f"{k} double" for k in report)), out_path + "_report")
    return spark.read.parquet(out_path).select("feature", "level", "woe", "points")
