"""Customer segmentation and the proxy risk label.

Cluster statistics are k-row tables, so windows over all clusters are bounded
by k; single values (population statistics, the chosen cluster) are scalar
subqueries.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from riskline.functions.scalar import scalar_row

RFM = ["Recency", "Frequency", "Monetary"]
SCALED = ["recency_scaled", "frequency_scaled", "monetary_scaled"]


def standardize_rfm(rfm: DataFrame, key: str = "CustomerId") -> DataFrame:
    """Missing R, F, M become 0, then (x - mean) / population std (0 for a constant)."""
    filled = rfm.select(key, *[F.coalesce(F.col(c).cast("double"), F.lit(0.0)).alias(c) for c in RFM])
    stats = scalar_row(filled.agg(*[e for c in RFM
                                    for e in (F.avg(c).alias(f"_mu_{c}"), F.stddev_pop(c).alias(f"_sd_{c}"))]))
    return filled.select(key, *[
        F.when(stats[f"_sd_{c}"] == 0, F.lit(0.0)).otherwise((F.col(c) - stats[f"_mu_{c}"]) / stats[f"_sd_{c}"])
        .alias(s) for c, s in zip(RFM, SCALED)])


def recency_stand_in_clusters(rfm: DataFrame) -> DataFrame:
    """Fixed clusters for checks that must not depend on a fit: 0 below 30 days of
    recency, 1 below 90, 2 otherwise (null recency included)."""
    r = F.col("Recency")
    return rfm.withColumn("Cluster", F.when(r < 30, 0).when(r < 90, 1).otherwise(2).cast("int"))


def cluster_profile(clustered: DataFrame) -> DataFrame:
    """Per cluster: customers and mean unscaled R, F, M (nulls skipped)."""
    return clustered.groupBy("Cluster").agg(
        F.count(F.lit(1)).alias("customers"), *[F.avg(c).alias(c) for c in RFM])


def _term(mean: Column, top: Column) -> Column:
    return F.when(top.isNull() | (top == 0), F.lit(0.0)).otherwise(mean / top)


def cluster_risk_scores(profile: DataFrame) -> DataFrame:
    """risk = R/max R + (1 - F/max F) + (1 - M/max M) over cluster means; a term whose
    maximum is 0 or null adds 0."""
    every = Window.partitionBy()
    mx = {c: F.max(c).over(every) for c in RFM}
    score = (_term(F.col("Recency"), mx["Recency"])
             + F.when(mx["Frequency"].isNull() | (mx["Frequency"] == 0), F.lit(0.0))
             .otherwise(1 - F.col("Frequency") / mx["Frequency"])
             + F.when(mx["Monetary"].isNull() | (mx["Monetary"] == 0), F.lit(0.0))
             .otherwise(1 - F.col("Monetary") / mx["Monetary"]))
    return profile.select("Cluster", *RFM, score.alias("risk_score"))


def high_risk_cluster(scores: DataFrame) -> DataFrame:
    """The cluster with the greatest score; lowest id on ties; null scores last."""
    return scores.orderBy(F.col("risk_score").desc_nulls_last(), F.col("Cluster").asc()).limit(1).select(
        "Cluster", "risk_score")


def label_customers(clustered: DataFrame, top: DataFrame) -> DataFrame:
    """is_high_risk = 1 for customers in the chosen cluster, else 0."""
    chosen = top.select("Cluster").scalar()
    return clustered.withColumn("is_high_risk", (F.col("Cluster") == chosen).cast("int"))


def label_transactions(transactions: DataFrame, labels: DataFrame, key: str = "CustomerId") -> DataFrame:
    """Left-join each transaction to its customer's label (null for unknown customers)."""
    return transactions.join(labels.select(key, "is_high_risk"), key, "left").select(*transactions.columns,
                                                                                     "is_high_risk")
