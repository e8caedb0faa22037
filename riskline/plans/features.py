"""Feature jobs: parsed times, calendar parts, customer aggregates and RFM."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskline.functions.time import calendar_columns, parse_utc_time
from riskline.operators import features, preprocess
from riskline.plans.common import (
    CUSTOMER_CTES,
    PARSED_TIME_SQL,
    TYPED_TRANSACTIONS_CTE,
    raw_transactions,
    transactions,
)
from riskline.session import work_path
from riskline.sources.sinks import stored, write_table
from riskline.sources.tables import input_fingerprint, table_path, unparsed_time_report


def parse_transaction_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """The start-time text beside the UTC instant it names (null when unreadable)."""
    raw = raw_transactions(spark, data_dir)
    return raw.select("TransactionId", "BatchId", F.col("TransactionStartTime").alias("time_text"),
                      parse_utc_time(F.col("TransactionStartTime")).alias("TransactionStartTime"))


PARSE_TRANSACTION_TIME_SQL = f"""
SELECT TransactionId, BatchId, TransactionStartTime AS time_text,
       timezone('UTC', {PARSED_TIME_SQL}) AS TransactionStartTime
FROM transactions
"""


def load_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw files read with the declared schema into a typed table."""
    return transactions(spark, data_dir)


LOAD_REPORT_SQL = f"""
SELECT count(*) AS "rows", count(TransactionStartTime) AS time_values,
       count(*) FILTER (WHERE TransactionStartTime IS NOT NULL AND ({PARSED_TIME_SQL}) IS NULL) AS unparsed_times
FROM transactions
"""

LOAD_TRANSACTIONS_SQL = TYPED_TRANSACTIONS_CTE + """
SELECT * REPLACE (timezone('UTC', TransactionStartTime) AS TransactionStartTime) FROM t
"""


def load_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows read and how many start-time values did not parse."""
    return unparsed_time_report(raw_transactions(spark, data_dir))


def calendar_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hour, day, month, year, day of week (Monday 0) and weekend flag per transaction."""
    return features.calendar_features(transactions(spark, data_dir)).select(
        "TransactionId", "BatchId", *features.CALENDAR_COLUMNS)


CALENDAR_SQL_COLUMNS = """
       CAST(hour(TransactionStartTime) AS INTEGER) AS transaction_hour,
       CAST(day(TransactionStartTime) AS INTEGER) AS transaction_day,
       CAST(month(TransactionStartTime) AS INTEGER) AS transaction_month,
       CAST(year(TransactionStartTime) AS INTEGER) AS transaction_year,
       CAST(isodow(TransactionStartTime) - 1 AS INTEGER) AS transaction_dayofweek,
       CASE WHEN isodow(TransactionStartTime) >= 6 THEN 1 ELSE 0 END AS transaction_weekend"""

CALENDAR_FEATURES_SQL = TYPED_TRANSACTIONS_CTE + f"SELECT TransactionId, BatchId, {CALENDAR_SQL_COLUMNS} FROM t"


def customer_aggregates(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten Amount/Value aggregates per customer."""
    return features.customer_aggregates(transactions(spark, data_dir))


_AGG_SELECT = """CustomerId, total_transaction_amount, avg_transaction_amount, std_transaction_amount,
       transaction_count, Amount_min, Amount_max, Value_sum, Value_mean, Value_std, transaction_frequency"""

CUSTOMER_AGGREGATES_SQL = TYPED_TRANSACTIONS_CTE + CUSTOMER_CTES + f"SELECT {_AGG_SELECT} FROM cust"


def customer_rfm(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recency, frequency and monetary value at the table's latest time."""
    return features.rfm(transactions(spark, data_dir))


CUSTOMER_RFM_SQL = TYPED_TRANSACTIONS_CTE + CUSTOMER_CTES + "SELECT * FROM rfm"

RFM_SNAPSHOT = "2026-03-01T00:00:00Z"


def customer_rfm_at_snapshot(spark: SparkSession, data_dir: str, snapshot: str = RFM_SNAPSHOT) -> DataFrame:
    """Recency, frequency and monetary value at a given instant (later rows kept)."""
    return features.rfm(transactions(spark, data_dir), snapshot=snapshot)


CUSTOMER_RFM_AT_SNAPSHOT_SQL = TYPED_TRANSACTIONS_CTE + CUSTOMER_CTES + """
SELECT CustomerId,
       CAST(floor((epoch_us(TIMESTAMP '2026-03-01 00:00:00') - epoch_us(last_seen)) / 86400000000.0) AS BIGINT)
         AS Recency,
       transaction_frequency AS Frequency, total_transaction_amount AS Monetary
FROM cust
"""


def customer_risk_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """One customer table with the ten aggregates and R, F, M from a single aggregation."""
    return features.customer_risk_features(transactions(spark, data_dir))


CUSTOMER_RISK_FEATURES_SQL = TYPED_TRANSACTIONS_CTE + CUSTOMER_CTES + f"""
SELECT {_AGG_SELECT}, Recency, Frequency, Monetary FROM cust JOIN rfm USING (CustomerId)
"""


def process_transactions(spark: SparkSession, data_dir: str, out_path: str | None = None) -> DataFrame:
    """Raw transactions to the 32-column processed table, written (replacing earlier
    output) and read back."""
    out_path = out_path or work_path(spark, "processed", _slug(data_dir))
    tx = transactions(spark, data_dir)
    customers = stored(features.customer_aggregates(tx), "customers")
    processed = features.enrich_transactions(tx, customers=customers)
    write_table(processed, out_path)
    return spark.read.parquet(out_path)


def _slug(path: str) -> str:
    import hashlib
    return hashlib.sha1(path.encode()).hexdigest()[:16]


PROCESS_TRANSACTIONS_SQL = TYPED_TRANSACTIONS_CTE + CUSTOMER_CTES + f"""
SELECT t.* REPLACE (timezone('UTC', t.TransactionStartTime) AS TransactionStartTime), {CALENDAR_SQL_COLUMNS},
       c.total_transaction_amount, c.avg_transaction_amount, c.std_transaction_amount, c.transaction_count,
       c.Amount_min, c.Amount_max, c.Value_sum, c.Value_mean, c.Value_std, c.transaction_frequency
FROM t LEFT JOIN cust c ON t.CustomerId = c.CustomerId
"""


def training_feature_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Columns of the labelled table that training keeps, in table order."""
    labelled = features.enrich_transactions(transactions(spark, data_dir)).withColumn(
        "is_high_risk", F.lit(None).cast("int"))
    kept = preprocess.training_columns(labelled.columns, target="is_high_risk")
    return spark.createDataFrame(list(enumerate(kept)), "position int, column_name string")


def clean_non_finite_amounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Non-finite amounts made missing, then numeric gaps filled with finite medians."""
    df = raw_transactions(spark, data_dir).select(
        "TransactionId", "BatchId", "Amount", "Value", F.col("PricingStrategy").cast("double"))
    return preprocess.clean_non_finite(df, ["Amount", "Value", "PricingStrategy"])


def _fill_median_sql(cols: list[str], source: str) -> str:
    clean = ", ".join(f'CASE WHEN isnan(CAST("{c}" AS DOUBLE)) OR isinf(CAST("{c}" AS DOUBLE)) THEN NULL '
                      f'ELSE CAST("{c}" AS DOUBLE) END AS "{c}"' for c in cols)
    meds = ", ".join(f'median("{c}") AS "m_{c}"' for c in cols)
    fills = ", ".join(f'coalesce(c."{c}", m."m_{c}") AS "{c}"' for c in cols)
    return (f"WITH c AS (SELECT TransactionId, BatchId, {clean} FROM {source}), "
            f"m AS (SELECT {meds} FROM c) SELECT TransactionId, BatchId, {fills} FROM c, m")


CLEAN_NON_FINITE_AMOUNTS_SQL = _fill_median_sql(["Amount", "Value", "PricingStrategy"], "transactions")


def customer_activity_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Longest gap between a customer's successive transactions, in whole days."""
    return features.activity_gaps(transactions(spark, data_dir))


CUSTOMER_ACTIVITY_GAPS_SQL = f"""
WITH times AS (SELECT DISTINCT CustomerId, {PARSED_TIME_SQL} AS t FROM transactions WHERE CustomerId IS NOT NULL),
gaps AS (SELECT CustomerId, t - lag(t) OVER (PARTITION BY CustomerId ORDER BY t) AS gap FROM times WHERE t IS NOT NULL)
SELECT CustomerId, CAST(floor(epoch(max(gap)) / 86400) AS BIGINT) AS longest_gap_days
FROM (SELECT DISTINCT CustomerId FROM times) LEFT JOIN gaps USING (CustomerId) GROUP BY CustomerId
"""


def point_in_time_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each transaction with its customer's history as known when it started, for training without knowledge of the future."""
    rows = transactions(spark, data_dir).select("TransactionId", "BatchId", "CustomerId", "TransactionStartTime", "Amount")
    calendar = calendar_columns(F.col("TransactionStartTime"))
    return features.history_features(rows).select(
        "TransactionId", "BatchId", "CustomerId", "total_transaction_amount", "avg_transaction_amount", "std_transaction_amount",
        "transaction_count", "days_since_last", *[calendar[c].alias(c) for c in ("transaction_hour", "transaction_month")])


POINT_IN_TIME_FEATURES_SQL = TYPED_TRANSACTIONS_CTE + """,
h AS (SELECT *, CustomerId IS NOT NULL AND TransactionStartTime IS NOT NULL AS known, sum(Amount) OVER w AS s, avg(Amount) OVER w AS a,
             stddev_samp(Amount) OVER w AS d, count(Amount) OVER w AS n, max(TransactionStartTime) OVER w AS last FROM t
      WINDOW w AS (PARTITION BY CustomerId ORDER BY TransactionStartTime
                   RANGE BETWEEN UNBOUNDED PRECEDING AND INTERVAL 1 MICROSECOND PRECEDING))
SELECT TransactionId, BatchId, CustomerId, CASE WHEN known THEN coalesce(s, 0.0) END AS total_transaction_amount,
       CASE WHEN known THEN a END AS avg_transaction_amount, CASE WHEN known THEN d END AS std_transaction_amount,
       CASE WHEN known THEN n END AS transaction_count,
       CASE WHEN known THEN CAST(floor((epoch_us(TransactionStartTime) - epoch_us(last)) / 86400000000.0) AS BIGINT) END AS days_since_last,
       CAST(hour(TransactionStartTime) AS INTEGER) AS transaction_hour,
       CAST(month(TransactionStartTime) AS INTEGER) AS transaction_month
FROM h
"""


def deduplicate_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Transaction records without their re-deliveries, written out.

    Beside the table stands a report of each TransactionId that still has several records.
    """
    source = input_fingerprint(spark, table_path(data_dir, "transactions"))
    path = work_path(spark, "tables", "deduplicated_transactions", source)
    raw = raw_transactions(spark, data_dir)
    write_table(features.merge_deliveries(raw), path)
    clean = spark.read.parquet(path)
    write_table(clean.groupBy("TransactionId").agg(F.count("*").alias("records")).where("records > 1"), path + "_ambiguous")
    return clean


DEDUPLICATE_TRANSACTIONS_SQL = """
SELECT TransactionId, min(BatchId) AS BatchId, * EXCLUDE (TransactionId, BatchId), count(*) AS deliveries
FROM transactions GROUP BY ALL
"""
