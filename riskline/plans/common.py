"""Shared table loading for the jobs, and SQL fragments for their oracles."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from riskline.sources.tables import (
    load_transactions,
    read_batch_requests,
    read_raw_transactions,
    read_score_requests,
    table_path,
)


def raw_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """The transactions table as stored (start time as text, NaN kept)."""
    return read_raw_transactions(spark, table_path(data_dir, "transactions"))


def transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed transactions: UTC start time, NaN amounts as null."""
    return load_transactions(raw_transactions(spark, data_dir))


def score_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_score_requests(spark, table_path(data_dir, "score_requests"))


def batch_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_batch_requests(spark, table_path(data_dir, "batch_requests"))


# SQL: the start-time text parsed to a naive UTC timestamp (null when unreadable).
PARSED_TIME_SQL = r"""CASE
    WHEN regexp_full_match(TransactionStartTime, '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?Z')
      OR regexp_full_match(TransactionStartTime, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
    THEN try_cast(replace(replace(TransactionStartTime, 'T', ' '), 'Z', '') AS TIMESTAMP) END"""

# SQL: typed transactions as a CTE named ``t`` (NaN as NULL, time parsed as naive UTC).
TYPED_TRANSACTIONS_CTE = f"""WITH t AS (
  SELECT TransactionId, BatchId, AccountId, SubscriptionId, CustomerId, CurrencyCode,
         CountryCode, ProviderId, ProductId, ProductCategory, ChannelId,
         CASE WHEN isnan(Amount) THEN NULL ELSE Amount END AS Amount,
         CASE WHEN isnan("Value") THEN NULL ELSE "Value" END AS "Value",
         {PARSED_TIME_SQL} AS TransactionStartTime,
         PricingStrategy, FraudResult
  FROM transactions)
"""

# SQL: per-customer aggregates and RFM as CTEs ``cust`` and ``rfm`` (needs ``t``).
CUSTOMER_CTES = """, cust AS (
  SELECT CustomerId,
         coalesce(sum(Amount), 0.0) AS total_transaction_amount,
         avg(Amount) AS avg_transaction_amount,
         stddev_samp(Amount) AS std_transaction_amount,
         count(Amount) AS transaction_count,
         min(Amount) AS Amount_min, max(Amount) AS Amount_max,
         coalesce(sum("Value"), 0.0) AS Value_sum, avg("Value") AS Value_mean,
         stddev_samp("Value") AS Value_std,
         count(TransactionId) AS transaction_frequency,
         max(TransactionStartTime) AS last_seen
  FROM t WHERE CustomerId IS NOT NULL GROUP BY CustomerId),
snap AS (SELECT max(TransactionStartTime) AS snapshot FROM t),
rfm AS (
  SELECT CustomerId,
         CAST(floor((epoch_us(snapshot) - epoch_us(last_seen)) / 86400000000.0) AS BIGINT) AS Recency,
         transaction_frequency AS Frequency, total_transaction_amount AS Monetary
  FROM cust, snap)
"""
