"""The three worked examples of the original pipeline, with every value checked."""

from __future__ import annotations

import datetime as dt
import math

from pyspark.sql import functions as F

from riskline.operators import features


def test_customer_aggregates_full_values(spark):
    df = spark.createDataFrame(
        [(1, 100.0, 100.0, "T1"), (1, 200.0, 200.0, "T2"), (2, 150.0, 150.0, "T3"), (2, 250.0, 250.0, "T4"),
         (3, 300.0, 300.0, "T5")], "CustomerId long, Amount double, Value double, TransactionId string")
    out = {r["CustomerId"]: r for r in features.customer_aggregates(df).collect()}
    assert set(out) == {1, 2, 3}
    assert out[1]["total_transaction_amount"] == 300 and out[2]["total_transaction_amount"] == 400
    assert out[1]["avg_transaction_amount"] == 150 and out[3]["avg_transaction_amount"] == 300
    assert math.isclose(out[1]["std_transaction_amount"], 70.710678, rel_tol=1e-6)
    assert out[3]["std_transaction_amount"] is None
    assert [out[c]["transaction_count"] for c in (1, 2, 3)] == [2, 2, 1]
    assert (out[2]["Amount_min"], out[2]["Amount_max"]) == (150, 250)
    for c in (1, 2, 3):
        r = out[c]
        assert r["Value_sum"] == r["total_transaction_amount"] and r["Value_mean"] == r["avg_transaction_amount"]
        assert r["transaction_frequency"] == r["transaction_count"]
    assert features.customer_aggregates(df).columns[1:] == features.AGGREGATE_COLUMNS


def test_calendar_features_full_values(spark):
    from riskline.functions.time import parse_utc_time
    df = spark.createDataFrame([("2023-01-15 14:30:00",), ("2023-02-20 09:15:00",)], "TransactionStartTime string")
    typed = df.withColumn("TransactionStartTime", parse_utc_time(F.col("TransactionStartTime")))
    rows = features.calendar_features(typed).orderBy("TransactionStartTime").collect()
    got = [tuple(r[c] for c in features.CALENDAR_COLUMNS) for r in rows]
    assert got == [(14, 15, 1, 2023, 6, 1), (9, 20, 2, 2023, 0, 0)]


def test_rfm_at_snapshot_and_default(spark):
    df = spark.createDataFrame(
        [(1, dt.datetime(2023, 1, 1), "T1", 100.0), (1, dt.datetime(2023, 1, 15), "T2", 200.0),
         (2, dt.datetime(2023, 2, 1), "T3", 150.0), (2, dt.datetime(2023, 2, 10), "T4", 250.0)],
        "CustomerId long, TransactionStartTime timestamp, TransactionId string, Amount double")
    at = {r["CustomerId"]: r for r in features.rfm(df, snapshot="2023-03-01 00:00:00").collect()}
    default = {r["CustomerId"]: r for r in features.rfm(df).collect()}
    assert (at[1]["Recency"], at[2]["Recency"]) == (45, 19)
    assert (default[1]["Recency"], default[2]["Recency"]) == (26, 0)
    assert (at[1]["Frequency"], at[1]["Monetary"], at[2]["Frequency"], at[2]["Monetary"]) == (2, 300, 2, 400)
    assert features.rfm(df).columns == ["CustomerId", "Recency", "Frequency", "Monetary"]
