"""Segmentation jobs: standardised RFM, k-means segments, cluster risk and labels."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskline.models.clustering import assign_clusters, best_of_kmeans
from riskline.operators import features, segments
from riskline.plans.common import CUSTOMER_CTES, TYPED_TRANSACTIONS_CTE, transactions
from riskline.session import work_path
from riskline.sources.sinks import stored, write_table
from riskline.sources.tables import input_fingerprint, table_path, table_written


def rfm_standardized(spark: SparkSession, data_dir: str) -> DataFrame:
    """Population-standardised recency, frequency and monetary value per customer."""
    return segments.standardize_rfm(features.rfm(transactions(spark, data_dir)))


RFM_STANDARDIZED_SQL = TYPED_TRANSACTIONS_CTE + CUSTOMER_CTES + """,
f AS (SELECT CustomerId, coalesce(CAST(Recency AS DOUBLE), 0.0) AS r, coalesce(CAST(Frequency AS DOUBLE), 0.0) AS f,
             coalesce(Monetary, 0.0) AS m FROM rfm),
s AS (SELECT avg(r) ar, stddev_pop(r) sr, avg(f) af, stddev_pop(f) sf, avg(m) am, stddev_pop(m) sm FROM f)
SELECT CustomerId, CASE WHEN sr = 0 THEN 0.0 ELSE (r - ar) / sr END AS recency_scaled,
       CASE WHEN sf = 0 THEN 0.0 ELSE (f - af) / sf END AS frequency_scaled,
       CASE WHEN sm = 0 THEN 0.0 ELSE (m - am) / sm END AS monetary_scaled
FROM f, s
"""


def _stand_in_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    return segments.recency_stand_in_clusters(features.rfm(transactions(spark, data_dir)))


def cluster_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean unscaled R, F, M per cluster (fixed recency clusters)."""
    return segments.cluster_profile(_stand_in_clusters(spark, data_dir))


STAND_IN_CLUSTER_CTE = """,
cl AS (SELECT *, CAST(CASE WHEN Recency < 30 THEN 0 WHEN Recency < 90 THEN 1 ELSE 2 END AS INTEGER) AS Cluster FROM rfm),
prof AS (SELECT Cluster, count(*) AS customers, avg(Recency) AS Recency, avg(Frequency) AS Frequency,
                avg(Monetary) AS Monetary FROM cl GROUP BY Cluster),
mx AS (SELECT max(Recency) mr, max(Frequency) mf, max(Monetary) mm FROM prof),
sc AS (SELECT Cluster, Recency, Frequency, Monetary,
              (CASE WHEN mr IS NULL OR mr = 0 THEN 0.0 ELSE Recency / mr END)
            + (CASE WHEN mf IS NULL OR mf = 0 THEN 0.0 ELSE 1 - Frequency / mf END)
            + (CASE WHEN mm IS NULL OR mm = 0 THEN 0.0 ELSE 1 - Monetary / mm END) AS risk_score
       FROM prof, mx),
top AS (SELECT Cluster, risk_score FROM sc ORDER BY risk_score DESC NULLS LAST, Cluster ASC LIMIT 1)
"""

CLUSTER_PROFILE_SQL = TYPED_TRANSACTIONS_CTE + CUSTOMER_CTES + STAND_IN_CLUSTER_CTE + "SELECT * FROM prof"


def cluster_risk_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Risk score of each (fixed recency) cluster from its mean R, F, M."""
    return segments.cluster_risk_scores(cluster_profile(spark, data_dir))


CLUSTER_RISK_SCORES_SQL = TYPED_TRANSACTIONS_CTE + CUSTOMER_CTES + STAND_IN_CLUSTER_CTE + "SELECT * FROM sc"


def high_risk_cluster(spark: SparkSession, data_dir: str) -> DataFrame:
    """The (fixed recency) cluster with the highest risk score."""
    return segments.high_risk_cluster(cluster_risk_scores(spark, data_dir))


HIGH_RISK_CLUSTER_SQL = TYPED_TRANSACTIONS_CTE + CUSTOMER_CTES + STAND_IN_CLUSTER_CTE + "SELECT * FROM top"


def label_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each transaction with its customer's high-risk flag (fixed recency clusters)."""
    tx = transactions(spark, data_dir)
    clustered = segments.recency_stand_in_clusters(features.rfm(tx))
    top = segments.high_risk_cluster(segments.cluster_risk_scores(segments.cluster_profile(clustered)))
    labels = segments.label_customers(clustered, top)
    return segments.label_transactions(tx.select("TransactionId", "BatchId", "CustomerId"), labels)


LABEL_TRANSACTIONS_SQL = TYPED_TRANSACTIONS_CTE + CUSTOMER_CTES + STAND_IN_CLUSTER_CTE + """
SELECT t.TransactionId, t.BatchId, t.CustomerId,
       CASE WHEN cl.CustomerId IS NULL THEN NULL WHEN cl.Cluster = (SELECT Cluster FROM top) THEN 1 ELSE 0 END
         AS is_high_risk
FROM t LEFT JOIN cl ON t.CustomerId = cl.CustomerId
"""


def kmeans_segments(tx: DataFrame, k: int = 3, seed: int = 42, starts: int = 10) -> tuple[DataFrame, float]:
    """Customers with R, F, M and their k-means Cluster; and the kept cost."""
    rfm = features.rfm(tx)
    scaled = segments.standardize_rfm(rfm)
    centers, cost = best_of_kmeans(scaled, segments.SCALED, k=k, seed=seed, starts=starts)
    clustered = assign_clusters(scaled, segments.SCALED, centers)
    return rfm.join(clustered.select("CustomerId", "Cluster"), "CustomerId"), cost


def rfm_kmeans_segments(spark: SparkSession, data_dir: str, k: int = 3, seed: int = 42,
                        starts: int = 10) -> DataFrame:
    """k-means clusters of standardised RFM, best of ``starts`` seeded fits."""
    clustered, cost = kmeans_segments(transactions(spark, data_dir), k, seed, starts)
    return clustered.select("CustomerId", "Cluster", F.lit(cost).alias("cost"))


def proxy_labels(tx: DataFrame, k: int = 3, seed: int = 42, starts: int = 10) -> dict[str, DataFrame]:
    """Customer labels, cluster scores and the label's class counts."""
    clustered, _ = kmeans_segments(tx, k, seed, starts)
    clustered = clustered.checkpoint(eager=True)
    scores = segments.cluster_risk_scores(segments.cluster_profile(clustered))
    top = segments.high_risk_cluster(scores)
    customers = segments.label_customers(clustered, top)
    return {"customers": customers, "clusters": scores,
            "classes": customers.groupBy("is_high_risk").agg(F.count(F.lit(1)).alias("customers"))}


def labelled_path(spark: SparkSession, data_dir: str) -> str:
    """Where the labelled transactions of ``data_dir`` are written."""
    return work_path(spark, "labelled", input_fingerprint(spark, table_path(data_dir, "transactions")))


def label_high_risk_customers(spark: SparkSession, data_dir: str, out_path: str | None = None) -> DataFrame:
    """Cluster customers, mark the top-risk cluster, write the 33-column labelled
    transactions (with the cluster scores and the label's class counts beside
    them), and return one row per customer with its cluster and label."""
    tx = transactions(spark, data_dir)
    result = proxy_labels(tx)
    customers = result["customers"]
    table = features.customer_aggregates(tx).join(customers.select("CustomerId", "is_high_risk"), "CustomerId", "left")
    labelled = features.enrich_transactions(tx, customers=stored(table, "customers"))
    out_path = out_path or labelled_path(spark, data_dir)
    write_table(labelled, out_path)
    write_table(result["clusters"], out_path + "_clusters")
    write_table(result["classes"], out_path + "_classes")
    return customers.select("CustomerId", "Recency", "Frequency", "Monetary", "Cluster", "is_high_risk")


def labelled_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """The labelled table of ``data_dir``, built once and then read from the work folder."""
    path = labelled_path(spark, data_dir)
    if not table_written(spark, path):
        label_high_risk_customers(spark, data_dir, path)
    return spark.read.parquet(path)
