"""Joins of transactions with small or skewed tables keep every row and the wanted plan."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from riskline.operators import features, woe
from riskline.plans.common import raw_transactions, transactions
from riskline.sources.sinks import stored


def final_plan(df) -> str:
    df.collect()
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture
def large_table_settings(spark):
    """Settings under which small tables behave like tables too large to broadcast."""
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "4k",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "4k",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "1.1",
    }
    before = {k: spark.conf.get(k, None) for k in settings}
    for k, v in settings.items():
        spark.conf.set(k, v)
    yield
    for k, v in before.items():
        spark.conf.unset(k) if v is None else spark.conf.set(k, v)


def test_rows_of_a_frequent_customer_are_split(spark, small_dir, large_table_settings):
    tx = transactions(spark, small_dir)
    busy = tx.withColumn("CustomerId", F.when(F.xxhash64("TransactionId") % 2 == 0, "busy").otherwise(F.col("CustomerId")))
    busy = stored(busy.repartition(8), "busy")
    plain = features.enrich_transactions(busy)
    table = features.enrich_transactions(busy, customers=stored(features.customer_aggregates(busy), "customers"))
    assert table.columns == plain.columns
    assert "skew=true" in final_plan(table)
    assert table.count() == busy.count()
    sums = ["transaction_count", "Amount_min", "Amount_max"]
    assert table.select("TransactionId", *sums).exceptAll(plain.select("TransactionId", *sums)).isEmpty()


def test_woe_encoding_does_not_shuffle_transactions(spark, small_dir):
    raw = raw_transactions(spark, small_dir)
    names = ["ProviderId", "ProductCategory"]
    table = stored(woe.woe_table(raw, "FraudResult", names), "levels")
    encoded = woe.woe_encode(raw.select("TransactionId", *names), table, names)
    plan = final_plan(encoded)
    assert "SortMergeJoin" not in plan and "hashpartitioning" not in plan
    assert encoded.count() == raw.count()
