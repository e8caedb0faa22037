"""Exploratory profile jobs over the transactions table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskline.operators import profile
from riskline.plans.common import PARSED_TIME_SQL, raw_transactions, transactions

AMOUNT_COLUMNS = ["Amount", "Value"]


def table_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows and columns of the stored table, with each column's type and non-null count."""
    return profile.table_overview(raw_transactions(spark, data_dir))


TABLE_OVERVIEW_SQL = """
WITH c AS (SELECT count(*) AS n,
  count(TransactionId) c0, count(BatchId) c1, count(AccountId) c2, count(SubscriptionId) c3,
  count(CustomerId) c4, count(CurrencyCode) c5, count(CountryCode) c6, count(ProviderId) c7,
  count(ProductId) c8, count(ProductCategory) c9, count(ChannelId) c10,
  count(Amount) FILTER (WHERE NOT isnan(Amount)) c11, count("Value") FILTER (WHERE NOT isnan("Value")) c12,
  count(TransactionStartTime) c13, count(PricingStrategy) c14, count(FraudResult) c15 FROM transactions)
SELECT CAST(pos AS INTEGER) AS position, column_name, data_type, non_null, n AS "rows", 16 AS columns
FROM c, (VALUES (0, 'TransactionId', 'string'), (1, 'BatchId', 'string'), (2, 'AccountId', 'string'),
  (3, 'SubscriptionId', 'string'), (4, 'CustomerId', 'string'), (5, 'CurrencyCode', 'string'),
  (6, 'CountryCode', 'int'), (7, 'ProviderId', 'string'), (8, 'ProductId', 'string'),
  (9, 'ProductCategory', 'string'), (10, 'ChannelId', 'string'), (11, 'Amount', 'double'),
  (12, 'Value', 'double'), (13, 'TransactionStartTime', 'string'), (14, 'PricingStrategy', 'int'),
  (15, 'FraudResult', 'int')) v(pos, column_name, data_type),
LATERAL (SELECT CASE pos WHEN 0 THEN c0 WHEN 1 THEN c1 WHEN 2 THEN c2 WHEN 3 THEN c3 WHEN 4 THEN c4
  WHEN 5 THEN c5 WHEN 6 THEN c6 WHEN 7 THEN c7 WHEN 8 THEN c8 WHEN 9 THEN c9 WHEN 10 THEN c10
  WHEN 11 THEN c11 WHEN 12 THEN c12 WHEN 13 THEN c13 WHEN 14 THEN c14 ELSE c15 END AS non_null)
"""


def columns_by_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Numeric and string groups of the stored columns."""
    return profile.columns_by_type(raw_transactions(spark, data_dir))


COLUMNS_BY_TYPE_SQL = """
SELECT CAST(column_index - 1 AS INTEGER) AS position, column_name,
       CASE WHEN data_type IN ('INTEGER', 'BIGINT', 'DOUBLE', 'FLOAT', 'SMALLINT', 'TINYINT', 'HUGEINT')
              OR data_type LIKE 'DECIMAL%' THEN 'numeric'
            WHEN data_type = 'VARCHAR' THEN 'string' ELSE 'other' END AS kind
FROM duckdb_columns() WHERE table_name = 'transactions'
"""


def numeric_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """describe()-style statistics of every numeric column with exact quartiles."""
    return profile.numeric_summary(raw_transactions(spark, data_dir))


def _unpivot_numeric_sql() -> str:
    parts = []
    for c in ["CountryCode", "Amount", "Value", "PricingStrategy", "FraudResult"]:
        x = f'CAST("{c}" AS DOUBLE)'
        parts.append(f"SELECT '{c}' AS column_name, CASE WHEN isnan({x}) THEN NULL ELSE {x} END AS x "
                     "FROM transactions")
    return " UNION ALL ".join(parts)


NUMERIC_SUMMARY_SQL = f"""
WITH long AS ({_unpivot_numeric_sql()})
SELECT column_name, count(x) AS count, avg(x) AS mean, stddev_samp(x) AS std, min(x) AS min,
       quantile_cont(x, 0.25) AS q25, quantile_cont(x, 0.5) AS q50, quantile_cont(x, 0.75) AS q75,
       max(x) AS max
FROM long GROUP BY column_name
"""


def top_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten most frequent values of every text column."""
    return profile.top_categories(raw_transactions(spark, data_dir))


_TEXT_COLUMNS = ["TransactionId", "BatchId", "AccountId", "SubscriptionId", "CustomerId", "CurrencyCode",
                 "ProviderId", "ProductId", "ProductCategory", "ChannelId", "TransactionStartTime"]

TOP_CATEGORIES_SQL = "WITH long AS (" + " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, \"{c}\" AS value FROM transactions" for c in _TEXT_COLUMNS) + """),
counts AS (SELECT column_name, value, count(*) AS count FROM long WHERE value IS NOT NULL
           GROUP BY column_name, value),
ranked AS (SELECT *, row_number() OVER (PARTITION BY column_name ORDER BY count DESC, value ASC) AS rank
           FROM counts)
SELECT column_name, CAST(rank AS INTEGER) AS rank, value, count FROM ranked WHERE rank <= 10
"""


def amount_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fifty equal-width bins of Amount and Value with counts, empty bins included."""
    return profile.histogram(raw_transactions(spark, data_dir), AMOUNT_COLUMNS, 50)


_AMOUNT_LONG = ("SELECT 'Amount' AS column_name, Amount AS x FROM transactions "
                "WHERE Amount IS NOT NULL AND NOT isnan(Amount) UNION ALL "
                "SELECT 'Value', \"Value\" FROM transactions WHERE \"Value\" IS NOT NULL AND NOT isnan(\"Value\")")

AMOUNT_HISTOGRAM_SQL = f"""
WITH long AS ({_AMOUNT_LONG}),
s0 AS (SELECT column_name, min(x) AS lo, max(x) AS hi FROM long GROUP BY column_name),
s AS (SELECT column_name, CASE WHEN lo = hi THEN lo - 0.5 ELSE lo END AS lo,
             CASE WHEN lo = hi THEN hi + 0.5 ELSE hi END AS hi FROM s0),
sw AS (SELECT *, (hi - lo) / 50.0 AS width FROM s),
raw AS (SELECT l.column_name, l.x, sw.lo, sw.width,
               CAST(least(floor((l.x - sw.lo) / sw.width) + 1, 50) AS INTEGER) AS b
        FROM long l JOIN sw USING (column_name)),
binned AS (SELECT column_name,
             CASE WHEN b > 1 AND x < lo + (b - 1) * width THEN b - 1
                  WHEN b < 50 AND x >= lo + b * width THEN b + 1 ELSE b END AS bin
           FROM raw),
counts AS (SELECT column_name, bin, count(*) AS count FROM binned GROUP BY column_name, bin)
SELECT sw.column_name, CAST(g.bin AS INTEGER) AS bin, sw.lo + (g.bin - 1) * sw.width AS lower,
       sw.lo + g.bin * sw.width AS upper, CAST(coalesce(c.count, 0) AS BIGINT) AS count
FROM sw CROSS JOIN (SELECT range AS bin FROM range(1, 51)) g
LEFT JOIN counts c ON c.column_name = sw.column_name AND c.bin = g.bin
"""


def box_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Box-plot statistics of Amount and Value."""
    return profile.box_stats(raw_transactions(spark, data_dir), AMOUNT_COLUMNS)


BOX_STATS_SQL = f"""
WITH long AS ({_AMOUNT_LONG}),
q AS (SELECT column_name, quantile_cont(x, 0.25) AS q1, quantile_cont(x, 0.5) AS median,
             quantile_cont(x, 0.75) AS q3 FROM long GROUP BY column_name)
SELECT q.column_name, q1, median, q3,
       min(x) FILTER (WHERE x >= q1 - 1.5 * (q3 - q1)) AS lower_whisker,
       max(x) FILTER (WHERE x <= q3 + 1.5 * (q3 - q1)) AS upper_whisker,
       count(*) FILTER (WHERE x < q1 - 1.5 * (q3 - q1) OR x > q3 + 1.5 * (q3 - q1)) AS outliers
FROM long JOIN q USING (column_name) GROUP BY q.column_name, q1, median, q3
"""


def missing_value_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing counts and shares of the columns that have any, most missing first."""
    return profile.missing_report(raw_transactions(spark, data_dir))


_ALL_COLUMNS = ["TransactionId", "BatchId", "AccountId", "SubscriptionId", "CustomerId", "CurrencyCode",
                "CountryCode", "ProviderId", "ProductId", "ProductCategory", "ChannelId", "Amount", "Value",
                "TransactionStartTime", "PricingStrategy", "FraudResult"]


def _missing_sql(c: str) -> str:
    if c in ("Amount", "Value"):
        return f'count(*) FILTER (WHERE "{c}" IS NULL OR isnan("{c}"))'
    return f'count(*) FILTER (WHERE "{c}" IS NULL)'


MISSING_VALUE_REPORT_SQL = "WITH n AS (SELECT count(*) AS n FROM transactions), m AS (" + " UNION ALL ".join(
    f"SELECT {i} AS position, '{c}' AS column_name, {_missing_sql(c)} AS missing FROM transactions"
    for i, c in enumerate(_ALL_COLUMNS)) + """)
SELECT CAST(row_number() OVER (ORDER BY missing DESC, position) AS INTEGER) AS rank, column_name, missing,
       100.0 * missing / n AS percent
FROM m, n WHERE missing > 0
"""


def correlation_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pairwise-complete Pearson correlations of the numeric columns."""
    return profile.correlation_matrix(raw_transactions(spark, data_dir))


_NUMERIC = ["CountryCode", "Amount", "Value", "PricingStrategy", "FraudResult"]


def _num_sql(c: str) -> str:
    x = f'CAST("{c}" AS DOUBLE)'
    return f"CASE WHEN isnan({x}) THEN NULL ELSE {x} END"


def _corr_sql(a: str, b: str) -> str:
    xa, xb = _num_sql(a), _num_sql(b)
    return (f"CASE WHEN regr_sxx({xa}, {xb}) * regr_syy({xa}, {xb}) > 0 THEN "
            f"regr_sxy({xa}, {xb}) / sqrt(regr_sxx({xa}, {xb}) * regr_syy({xa}, {xb})) END")


CORRELATION_MATRIX_SQL = " UNION ALL ".join(
    f"SELECT '{a}' AS column_a, '{b}' AS column_b, {_corr_sql(min(a, b, key=_NUMERIC.index), max(a, b, key=_NUMERIC.index))} "
    "AS correlation FROM transactions" for a in _NUMERIC for b in _NUMERIC)


def iqr_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Amount and Value outliers outside exact 1.5-IQR fences."""
    return profile.iqr_outliers(raw_transactions(spark, data_dir), AMOUNT_COLUMNS)


IQR_OUTLIERS_SQL = f"""
WITH long AS ({_AMOUNT_LONG}),
n AS (SELECT count(*) AS n FROM transactions),
q AS (SELECT column_name, quantile_cont(x, 0.25) AS q1, quantile_cont(x, 0.75) AS q3 FROM long GROUP BY 1),
f AS (SELECT *, q1 - 1.5 * (q3 - q1) AS lower_fence, q3 + 1.5 * (q3 - q1) AS upper_fence FROM q)
SELECT f.column_name, q1, q3, lower_fence, upper_fence,
       count(*) FILTER (WHERE x < lower_fence OR x > upper_fence) AS outliers,
       100.0 * count(*) FILTER (WHERE x < lower_fence OR x > upper_fence) / any_value(n) AS percent
FROM long JOIN f USING (column_name), n GROUP BY f.column_name, q1, q3, lower_fence, upper_fence
"""


def daily_transaction_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Transactions per UTC calendar day of the parsed start time."""
    return profile.daily_volume(transactions(spark, data_dir))


DAILY_TRANSACTION_VOLUME_SQL = f"""
WITH p AS (SELECT {PARSED_TIME_SQL} AS ts FROM transactions)
SELECT CAST(ts AS DATE) AS transaction_date, count(*) AS transactions FROM p WHERE ts IS NOT NULL GROUP BY 1
"""


def class_distribution(spark: SparkSession, data_dir: str, target: str = "FraudResult") -> DataFrame:
    """Count and share of each target value."""
    return profile.class_distribution(raw_transactions(spark, data_dir), target)


CLASS_DISTRIBUTION_SQL = """
SELECT CAST(FraudResult AS INTEGER) AS value, count(*) AS "rows",
       count(*) / sum(count(*)) OVER () AS share
FROM transactions WHERE FraudResult IS NOT NULL GROUP BY FraudResult
"""


def column_cardinality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Position, type and exact distinct count of every column."""
    return profile.column_cardinality(raw_transactions(spark, data_dir))


def _distinct_sql(c: str) -> str:
    if c in ("Amount", "Value"):
        return f'count(DISTINCT CASE WHEN isnan("{c}") THEN NULL ELSE "{c}" END)'
    return f'count(DISTINCT "{c}")'


_TYPES = {"CountryCode": "int", "Amount": "double", "Value": "double", "PricingStrategy": "int", "FraudResult": "int"}

COLUMN_CARDINALITY_SQL = " UNION ALL ".join(
    f"SELECT {i + 1} AS position, '{c}' AS column_name, '{_TYPES.get(c, 'string')}' AS data_type, "
    f"{_distinct_sql(c)} AS \"distinct\" FROM transactions" for i, c in enumerate(_ALL_COLUMNS))


def id_like_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Columns with more distinct values than 90 % of the rows."""
    return profile.id_like_columns(raw_transactions(spark, data_dir))


ID_LIKE_COLUMNS_SQL = "WITH n AS (SELECT count(*) AS n FROM transactions), d AS (" + " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, {_distinct_sql(c)} AS \"distinct\" FROM transactions" for c in _ALL_COLUMNS) + """)
SELECT column_name, "distinct", n AS "rows", 100.0 * "distinct" / n AS percent FROM d, n WHERE "distinct" > 0.9 * n
"""


def approx_numeric_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sketch quartiles of Amount and Value (rank error well under 1 %)."""
    return profile.approx_quantiles(raw_transactions(spark, data_dir), AMOUNT_COLUMNS)


def approx_distinct_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """HyperLogLog distinct counts of every column (exact for small counts)."""
    return profile.approx_distinct_counts(raw_transactions(spark, data_dir))


def approx_iqr_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Outlier counts with fences from sketch quartiles."""
    return profile.approx_iqr_outliers(raw_transactions(spark, data_dir), AMOUNT_COLUMNS)


def preview_rows(spark: SparkSession, data_dir: str, n: int = 5) -> DataFrame:
    """The first ``n`` rows by TransactionId, BatchId, then start-time text (nulls last)."""
    from pyspark.sql import functions as F
    raw = raw_transactions(spark, data_dir)
    return raw.orderBy(F.col("TransactionId").asc_nulls_last(), F.col("BatchId").asc_nulls_last(),
                       F.col("TransactionStartTime").asc_nulls_last()).limit(n)


PREVIEW_ROWS_SQL = """
SELECT * FROM transactions ORDER BY TransactionId ASC NULLS LAST, BatchId ASC NULLS LAST,
  TransactionStartTime ASC NULLS LAST LIMIT 5
"""


def pricing_strategy_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Transactions per pricing strategy, a category stored as a number."""
    priced = raw_transactions(spark, data_dir).where("PricingStrategy IS NOT NULL")
    return priced.groupBy("PricingStrategy").agg(F.count("*").alias("transactions"))


PRICING_STRATEGY_COUNTS_SQL = """
SELECT PricingStrategy, count(*) AS transactions FROM transactions WHERE PricingStrategy IS NOT NULL GROUP BY 1
"""
