"""Laws of the seeded splits and folds."""

from __future__ import annotations

import math

from pyspark.sql import functions as F

from riskline.operators import sampling
from riskline.plans import evaluation
from riskline.plans.common import raw_transactions


def test_group_split_exact_and_disjoint(spark, odd_dir):
    out = evaluation.customer_group_split(spark, odd_dir).toPandas()
    groups = len(out)
    assert out["CustomerId"].isna().sum() == 1
    assert (out["split"] == "test").sum() == math.ceil(0.2 * groups)
    tx = raw_transactions(spark, odd_dir)
    assert out["rows"].sum() == tx.count()


def test_group_split_ignores_partitioning(spark, odd_dir):
    tx = raw_transactions(spark, odd_dir)
    a = sampling.group_split(tx, "CustomerId", 0.2, 42).toPandas().sort_values("CustomerId", na_position="first")
    b = sampling.group_split(tx.repartition(7), "CustomerId", 0.2, 42).toPandas().sort_values(
        "CustomerId", na_position="first")
    assert a["split"].tolist() == b["split"].tolist()
    c = sampling.group_split(tx, "CustomerId", 0.2, 7).toPandas().sort_values("CustomerId", na_position="first")
    assert a["split"].tolist() != c["split"].tolist()


def test_stratified_split_quotas(spark, odd_dir):
    out = evaluation.stratified_split(spark, odd_dir).toPandas()
    n = len(out)
    assert (out["split"] == "test").sum() == math.ceil(0.2 * n)
    for _, g in out.groupby("FraudResult"):
        assert abs((g["split"] == "test").sum() - 0.2 * len(g)) <= 1


def test_stratified_folds_balanced(spark, odd_dir):
    out = evaluation.stratified_folds(spark, odd_dir).toPandas()
    assert set(out["fold"]) == {0, 1, 2}
    for _, g in out.groupby("FraudResult"):
        sizes = g["fold"].value_counts()
        assert sizes.max() - sizes.min() <= 1


def test_bucketed_rank_matches_global_rank(spark):
    df = spark.range(5000).select((F.col("id") % 3).alias("k"), F.xxhash64("id").alias("h"), "id")
    ranked = sampling.bucketed_rank(df, "h", ["k"], ["id"], rows_per_bucket=100).toPandas()
    for _, g in ranked.groupby("k"):
        expected = g.sort_values(["h", "id"])["_rank"].tolist()
        assert expected == list(range(1, len(g) + 1))
