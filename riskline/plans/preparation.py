"""Preparation jobs: imputation, scaling, encoding, weight of evidence."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskline.operators import preprocess, woe
from riskline.plans.common import raw_transactions, transactions
from riskline.sources.sinks import stored

WOE_FEATURES = ["ProductCategory", "ChannelId", "ProviderId", "PricingStrategy"]
TARGET = "FraudResult"


def impute_median(spark: SparkSession, data_dir: str) -> DataFrame:
    """Amount and Value gaps (null or NaN) filled with the exact column median."""
    df = transactions(spark, data_dir).select("TransactionId", "BatchId", "Amount", "Value")
    return preprocess.impute_median(df, ["Amount", "Value"])


def _median_fill_sql(cols: list[str]) -> str:
    clean = ", ".join(f'CASE WHEN isnan("{c}") THEN NULL ELSE "{c}" END AS "{c}"' for c in cols)
    meds = ", ".join(f'median("{c}") AS "m_{c}"' for c in cols)
    fills = ", ".join(f'coalesce(c."{c}", m."m_{c}") AS "{c}"' for c in cols)
    return (f"WITH c AS (SELECT TransactionId, BatchId, {clean} FROM transactions), m AS (SELECT {meds} FROM c) "
            f"SELECT TransactionId, BatchId, {fills} FROM c, m")


IMPUTE_MEDIAN_SQL = _median_fill_sql(["Amount", "Value"])


def impute_mode(spark: SparkSession, data_dir: str) -> DataFrame:
    """ProductCategory and ChannelId nulls filled with the most frequent value."""
    df = raw_transactions(spark, data_dir).select("TransactionId", "BatchId", "ProductCategory", "ChannelId")
    return preprocess.impute_mode(df, ["ProductCategory", "ChannelId"])


def _mode_sql(c: str) -> str:
    return (f'(SELECT "{c}" FROM transactions WHERE "{c}" IS NOT NULL GROUP BY "{c}" '
            f'ORDER BY count(*) DESC, "{c}" ASC LIMIT 1)')


IMPUTE_MODE_SQL = f"""
SELECT TransactionId, BatchId, coalesce(ProductCategory, {_mode_sql('ProductCategory')}) AS ProductCategory,
       coalesce(ChannelId, {_mode_sql('ChannelId')}) AS ChannelId
FROM transactions
"""


def scale_numeric_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Median-filled, population-standardised Amount, Value and PricingStrategy."""
    df = transactions(spark, data_dir).select("TransactionId", "BatchId", "Amount", "Value",
                                              F.col("PricingStrategy").cast("double"))
    return preprocess.scale_numeric(df, ["Amount", "Value", "PricingStrategy"])


def _scale_sql(cols: list[str]) -> str:
    clean = ", ".join(f'CASE WHEN isnan(CAST("{c}" AS DOUBLE)) THEN NULL ELSE CAST("{c}" AS DOUBLE) END AS "{c}"'
                      for c in cols)
    meds = ", ".join(f'median("{c}") AS "m_{c}"' for c in cols)
    fills = ", ".join(f'coalesce(c."{c}", m."m_{c}") AS "{c}"' for c in cols)
    stats = ", ".join(f'avg("{c}") AS "mu_{c}", stddev_pop("{c}") AS "sd_{c}"' for c in cols)
    out = ", ".join(f'CASE WHEN "sd_{c}" = 0 THEN 0.0 ELSE ("{c}" - "mu_{c}") / "sd_{c}" END AS "{c}"' for c in cols)
    return (f"WITH c AS (SELECT TransactionId, BatchId, {clean} FROM transactions), m AS (SELECT {meds} FROM c), "
            f"f AS (SELECT TransactionId, BatchId, {fills} FROM c, m), s AS (SELECT {stats} FROM f) "
            f"SELECT TransactionId, BatchId, {out} FROM f, s")


SCALE_NUMERIC_FEATURES_SQL = _scale_sql(["Amount", "Value", "PricingStrategy"])


def one_hot_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mode-filled ProductCategory and ChannelId as one slot per sorted level."""
    df = raw_transactions(spark, data_dir).select("TransactionId", "BatchId", "ProductCategory", "ChannelId")
    return preprocess.one_hot(df, ["ProductCategory", "ChannelId"]).select(
        "TransactionId", "BatchId", "ProductCategory_onehot", "ChannelId_onehot")


def _levels_sql(c: str, source: str, offset: int = 0) -> str:
    return f'(SELECT list(DISTINCT "{c}" ORDER BY "{c}")[{offset + 1}:] FROM {source} WHERE "{c}" IS NOT NULL)'


ONE_HOT_CATEGORIES_SQL = f"""
WITH f AS (SELECT TransactionId, BatchId, coalesce(ProductCategory, {_mode_sql('ProductCategory')}) AS pc,
                  coalesce(ChannelId, {_mode_sql('ChannelId')}) AS ch FROM transactions),
lv AS (SELECT (SELECT list(DISTINCT pc ORDER BY pc) FROM f) AS lpc, (SELECT list(DISTINCT ch ORDER BY ch) FROM f) AS lch)
SELECT TransactionId, BatchId,
       list_transform(lpc, lambda l: CAST(CASE WHEN l = pc THEN 1 ELSE 0 END AS INTEGER)) AS ProductCategory_onehot,
       list_transform(lch, lambda l: CAST(CASE WHEN l = ch THEN 1 ELSE 0 END AS INTEGER)) AS ChannelId_onehot
FROM f, lv
"""


def preprocess_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """One vector per transaction: scaled Amount, Value, then one-hot categoricals."""
    df = transactions(spark, data_dir)
    return preprocess.preprocess_features(df, ["Amount", "Value"], ["ProductCategory", "ChannelId"],
                                          keep=["TransactionId", "BatchId"])


def dummy_encode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop-first dummies of ProviderId, ProductCategory and ChannelId."""
    df = raw_transactions(spark, data_dir).select("TransactionId", "BatchId", "ProviderId", "ProductCategory",
                                                  "ChannelId")
    cols = ["ProviderId", "ProductCategory", "ChannelId"]
    return preprocess.dummy_encode(df, cols).select("TransactionId", "BatchId", *[f"{c}_dummies" for c in cols])


DUMMY_ENCODE_SQL = "SELECT TransactionId, BatchId, " + ", ".join(
    f"list_transform({_levels_sql(c, 'transactions', 1)}, lambda l: CAST(CASE WHEN l = \"{c}\" THEN 1 ELSE 0 END AS INTEGER)) "
    f"AS {c}_dummies" for c in ["ProviderId", "ProductCategory", "ChannelId"]) + " FROM transactions"


def dummy_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Slot order and cleaned names of the dummy columns."""
    return preprocess.dummy_levels(raw_transactions(spark, data_dir),
                                   ["ProviderId", "ProductCategory", "ChannelId"])


DUMMY_LEVELS_SQL = "WITH long AS (" + " UNION ALL ".join(
    f"SELECT DISTINCT '{c}' AS column_name, \"{c}\" AS level FROM transactions WHERE \"{c}\" IS NOT NULL"
    for c in ["ProviderId", "ProductCategory", "ChannelId"]) + """),
r AS (SELECT *, row_number() OVER (PARTITION BY column_name ORDER BY level) - 1 AS slot FROM long)
SELECT column_name, CAST(slot - 1 AS INTEGER) AS slot, level,
       regexp_replace(column_name || '_' || level, '[^A-Za-z0-9_]', '_', 'g') AS feature_name
FROM r WHERE slot >= 1
"""


def woe_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """WoE of every level of the categorical features against fraud."""
    return woe.woe_table(raw_transactions(spark, data_dir), TARGET, WOE_FEATURES)


_WOE_LONG = " UNION ALL ".join(
    f"SELECT '{c}' AS feature, CAST(\"{c}\" AS VARCHAR) AS level, FraudResult AS y FROM transactions "
    "WHERE FraudResult IS NOT NULL" for c in WOE_FEATURES)

WOE_TABLE_CTE = f"""WITH long AS ({_WOE_LONG}),
c AS (SELECT feature, level, count(*) FILTER (WHERE y = 1) AS events, count(*) FILTER (WHERE y = 0) AS non_events
      FROM long GROUP BY feature, level),
tot AS (SELECT feature, sum(events) AS e, sum(non_events) AS n FROM c GROUP BY feature),
w AS (SELECT c.feature, c.level, c.events, c.non_events,
             CASE WHEN c.events > 0 AND c.non_events > 0 THEN ln((c.events / tot.e) / (c.non_events / tot.n))
                  ELSE 0.0 END AS woe, c.events / tot.e AS pe, c.non_events / tot.n AS pn
      FROM c JOIN tot USING (feature))
"""

WOE_VALUES_SQL = WOE_TABLE_CTE + "SELECT feature, level, events, non_events, woe FROM w"


def information_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Information value of each categorical feature for fraud."""
    return woe.information_value(woe.woe_table(raw_transactions(spark, data_dir), TARGET, WOE_FEATURES))


INFORMATION_VALUE_SQL = WOE_TABLE_CTE + """
SELECT feature, sum(CASE WHEN woe <> 0 THEN (pe - pn) * woe ELSE 0.0 END) AS information_value FROM w GROUP BY feature
"""


def woe_encode_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every transaction's categorical values replaced by their WoE."""
    raw = raw_transactions(spark, data_dir)
    table = stored(woe.woe_table(raw, TARGET, WOE_FEATURES), "woe_levels")
    encoded = woe.woe_encode(raw.select("TransactionId", "BatchId", *WOE_FEATURES), table, WOE_FEATURES)
    return encoded.select("TransactionId", "BatchId", *[f"{c}_woe" for c in WOE_FEATURES])


WOE_ENCODE_TRANSACTIONS_SQL = WOE_TABLE_CTE + "SELECT t.TransactionId, t.BatchId, " + ", ".join(
    f"coalesce((SELECT woe FROM w WHERE w.feature = '{c}' AND w.level IS NOT DISTINCT FROM CAST(t.\"{c}\" AS VARCHAR)), 0.0) "
    f"AS {c}_woe" for c in WOE_FEATURES) + " FROM transactions t"


def woe_bins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monotonic quantile bins of Amount with their WoE."""
    return woe.monotonic_bins(raw_transactions(spark, data_dir), "Amount", TARGET)
