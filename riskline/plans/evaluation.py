"""Splits, class weights and metric jobs over the transactions table.

The metric jobs score rows with fixed formulas (no fit), so their results are
reproducible and checkable; the trainers use the same metric operators.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from riskline.operators import metrics, sampling
from riskline.plans.audit import stand_in_split
from riskline.plans.common import raw_transactions, transactions

FRAUD = "FraudResult"


def customer_group_split(spark: SparkSession, data_dir: str, test_size: float = 0.2, seed: int = 42) -> DataFrame:
    """Seeded split by customer: ceil(20 %) of customers (null key as one group) to test."""
    tx = raw_transactions(spark, data_dir)
    rows = tx.groupBy("CustomerId").agg(F.count(F.lit(1)).alias("rows"))
    splits = sampling.group_split(tx, "CustomerId", test_size, seed)
    return rows.join(splits, rows["CustomerId"].eqNullSafe(splits["CustomerId"])).select(
        rows["CustomerId"], "split", "rows")


def stratified_split(spark: SparkSession, data_dir: str, test_size: float = 0.2, seed: int = 42) -> DataFrame:
    """Seeded 80/20 row split keeping the fraud class proportions."""
    tx = raw_transactions(spark, data_dir)
    return sampling.stratified_split(tx, FRAUD, test_size, seed).select("TransactionId", "BatchId", FRAUD, "split")


def stratified_folds(spark: SparkSession, data_dir: str, k: int = 3, seed: int = 42) -> DataFrame:
    """Three seeded folds, balanced within each fraud class."""
    tx = raw_transactions(spark, data_dir)
    return sampling.stratified_folds(tx, FRAUD, k, seed).select("TransactionId", "BatchId", FRAUD, "fold")


def split_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customers and rows per side of the fixed CustomerId-suffix split."""
    return sampling.split_summary(stand_in_split(raw_transactions(spark, data_dir)))


SPLIT_SUMMARY_SQL = """
SELECT CASE WHEN coalesce(right(CustomerId, 1) IN ('0', '5'), false) THEN 'test' ELSE 'train' END AS split,
       count(DISTINCT CustomerId) AS customers, count(*) AS "rows"
FROM transactions GROUP BY 1
"""


def balanced_class_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Class-balanced weight of each fraud class."""
    return sampling.balanced_weights(raw_transactions(spark, data_dir), FRAUD)


BALANCED_CLASS_WEIGHTS_SQL = """
WITH c AS (SELECT FraudResult, count(*) AS "rows" FROM transactions WHERE FraudResult IS NOT NULL GROUP BY 1)
SELECT FraudResult, "rows", (SELECT sum("rows") FROM c) / ((SELECT count(*) FROM c) * "rows") AS weight FROM c
"""


def positive_class_weight(spark: SparkSession, data_dir: str) -> DataFrame:
    """negatives / positives for boosted-tree training."""
    return sampling.positive_class_weight(raw_transactions(spark, data_dir), FRAUD)


POSITIVE_CLASS_WEIGHT_SQL = """
SELECT count(*) FILTER (WHERE FraudResult = 0) AS negatives, count(*) FILTER (WHERE FraudResult = 1) AS positives,
       CASE WHEN count(*) FILTER (WHERE FraudResult = 1) = 0 THEN 1.0
            ELSE count(*) FILTER (WHERE FraudResult = 0) / count(*) FILTER (WHERE FraudResult = 1) END
         AS scale_pos_weight
FROM transactions
"""


def scored_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Labelled rows with the fixed logistic score p1 = sigmoid(-12 + 1.2 ln(1 + Value))."""
    tx = transactions(spark, data_dir).where(F.col(FRAUD).isNotNull() & F.col("Value").isNotNull())
    return tx.withColumn("p1", 1 / (1 + F.exp(-(F.lit(-12.0) + 1.2 * F.ln(1 + F.col("Value"))))))


_SCORED_SQL = """WITH s AS (
  SELECT *, 1 / (1 + exp(-(-12.0 + 1.2 * ln(1 + "Value")))) AS p1 FROM transactions
  WHERE FraudResult IS NOT NULL AND "Value" IS NOT NULL AND NOT isnan("Value"))
"""


def classification_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Confusion counts and class-1 metrics of the fixed score at 0.5."""
    s = scored_rows(spark, data_dir).withColumn("pred", (F.col("p1") > 0.5).cast("int"))
    return metrics.confusion_metrics(s, FRAUD, "pred")


CLASSIFICATION_METRICS_SQL = _SCORED_SQL + """, c AS (
  SELECT count(*) AS "rows",
         count(*) FILTER (WHERE p1 > 0.5 AND FraudResult = 1) AS true_positives,
         count(*) FILTER (WHERE p1 > 0.5 AND FraudResult = 0) AS false_positives,
         count(*) FILTER (WHERE NOT p1 > 0.5 AND FraudResult = 1) AS false_negatives,
         count(*) FILTER (WHERE NOT p1 > 0.5 AND FraudResult = 0) AS true_negatives FROM s),
m AS (SELECT *, CASE WHEN "rows" = 0 THEN 0.0 ELSE (true_positives + true_negatives) / "rows" END AS accuracy,
             CASE WHEN true_positives + false_positives = 0 THEN 0.0
                  ELSE true_positives / (true_positives + false_positives) END AS precision,
             CASE WHEN true_positives + false_negatives = 0 THEN 0.0
                  ELSE true_positives / (true_positives + false_negatives) END AS recall FROM c)
SELECT *, CASE WHEN precision + recall = 0 THEN 0.0 ELSE 2 * precision * recall / (precision + recall) END AS f1 FROM m
"""


def roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact ROC AUC of the fixed score (ties count half)."""
    return metrics.roc_auc(scored_rows(spark, data_dir), FRAUD, "p1")


def _auc_sql(score: str, source: str) -> str:
    return f"""(SELECT CASE WHEN sum(y) > 0 AND sum(1 - y) > 0 THEN
      (sum(CASE WHEN y = 1 THEN r ELSE 0 END) - sum(y) * (sum(y) + 1) / 2.0) / (sum(y) * sum(1 - y)) ELSE 0.0 END
     FROM (SELECT FraudResult AS y, avg(row_number) OVER (PARTITION BY {score}) AS r
           FROM (SELECT FraudResult, {score}, row_number() OVER (ORDER BY {score}) AS row_number FROM {source})))"""


ROC_AUC_SQL = _SCORED_SQL + f"""
SELECT count(*) FILTER (WHERE FraudResult = 1) AS positives, count(*) FILTER (WHERE FraudResult = 0) AS negatives,
       {_auc_sql('p1', 's')} AS roc_auc FROM s
"""


def model_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Three fixed scorers compared by ROC AUC and class-1 metrics; rank 1 is best."""
    s = scored_rows(spark, data_dir)
    return leaderboard(s, FRAUD, {
        "logistic_regression": F.col("p1"),
        "random_forest": F.when(F.col("ChannelId").isin("paylater", "checkout"), F.lit(0.9)).otherwise(F.lit(0.1)),
        "gradient_boosting": F.least(F.lit(1.0), F.col("Value") / 100000),
    })


def leaderboard(rows: DataFrame, label: str, scores: dict[str, Column]) -> DataFrame:
    """Rank models that scored the same rows by roc_auc (ties by the given order); is_best marks rank 1.

    All models are measured in one pass.
    """
    each = F.array(*[F.struct(F.lit(i).alias("_order"), F.lit(name).alias("model"), score.cast("double").alias("score"))
                     for i, (name, score) in enumerate(scores.items())])
    scored = rows.select(F.col(label), F.explode(each).alias("_s")).select(label, "_s.*")
    table = metrics.model_metrics(scored, label, "score", by=["_order", "model"])
    # One row a model, so a single-partition window is fine here.
    rank = F.row_number().over(Window.orderBy(F.col("roc_auc").desc(), "_order"))
    return table.withColumn("rank", rank.cast("int")).select(
        "model", "accuracy", "precision", "recall", "f1", "roc_auc", "rank", (F.col("rank") == 1).alias("is_best"))


def _metrics_sql(name: str, order: int, score: str) -> str:
    src = f"(SELECT FraudResult, {score} AS sc FROM s)"
    return f"""SELECT '{name}' AS model, {order} AS ord,
  CASE WHEN count(*) = 0 THEN 0.0 ELSE count(*) FILTER (WHERE (sc > 0.5) = (FraudResult = 1)) / count(*) END AS accuracy,
  coalesce(count(*) FILTER (WHERE sc > 0.5 AND FraudResult = 1) / nullif(count(*) FILTER (WHERE sc > 0.5), 0), 0.0)
    AS precision,
  coalesce(count(*) FILTER (WHERE sc > 0.5 AND FraudResult = 1) / nullif(count(*) FILTER (WHERE FraudResult = 1), 0), 0.0)
    AS recall,
  {_auc_sql('sc', src)} AS roc_auc FROM {src}"""


MODEL_LEADERBOARD_SQL = _SCORED_SQL + ", m AS (" + " UNION ALL ".join([
    _metrics_sql("logistic_regression", 0, "p1"),
    _metrics_sql("random_forest", 1, "CASE WHEN ChannelId IN ('paylater', 'checkout') THEN 0.9 ELSE 0.1 END"),
    _metrics_sql("gradient_boosting", 2, 'least(1.0, "Value" / 100000)')]) + """),
r AS (SELECT *, CASE WHEN precision + recall = 0 THEN 0.0 ELSE 2 * precision * recall / (precision + recall) END AS f1,
             row_number() OVER (ORDER BY roc_auc DESC, ord) AS rank FROM m)
SELECT model, accuracy, precision, recall, f1, roc_auc, CAST(rank AS INTEGER) AS rank, rank = 1 AS is_best FROM r
"""
