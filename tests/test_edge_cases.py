"""Edge cases of the operators on small inputs built here, odd rows included."""

from __future__ import annotations

import datetime as dt
import math

import pytest
from pyspark.sql import functions as F

from riskline.operators import features, preprocess, profile, segments, woe


def test_recency_floors_and_can_be_negative(spark):
    df = spark.createDataFrame([(1, dt.datetime(2024, 1, 1, 23), "T1", 1.0)],
                               "CustomerId long, TransactionStartTime timestamp, TransactionId string, Amount double")
    assert features.rfm(df, snapshot="2024-01-02 01:00:00").first()["Recency"] == 0
    df2 = spark.createDataFrame([(1, dt.datetime(2024, 1, 2, 1), "T1", 1.0)], df.schema)
    assert features.rfm(df2, snapshot="2024-01-01 23:00:00").first()["Recency"] == -1


def test_null_amounts_and_null_customer(spark):
    df = spark.createDataFrame([("a", None, None, "T1"), (None, 5.0, 5.0, "T2")],
                               "CustomerId string, Amount double, Value double, TransactionId string")
    rows = features.customer_aggregates(df).collect()
    assert len(rows) == 1 and rows[0]["CustomerId"] == "a"
    assert rows[0]["total_transaction_amount"] == 0 and rows[0]["avg_transaction_amount"] is None


def test_standardize_population_scale(spark):
    df = spark.createDataFrame([("a", 1, 1, 1.0), ("b", 2, 2, 2.0), ("c", 3, 3, 3.0), ("d", 10, 10, 10.0)],
                               "CustomerId string, Recency long, Frequency long, Monetary double")
    out = {r["CustomerId"]: r for r in segments.standardize_rfm(df).collect()}
    assert math.isclose(out["a"]["recency_scaled"], (1 - 4) / 3.535534, rel_tol=1e-6)


def test_cluster_risk_scores_example(spark):
    prof = spark.createDataFrame([(0, 60.0, 5.0, 100.0), (1, 10.0, 50.0, 1000.0), (2, 30.0, 20.0, -5000.0)],
                                 "Cluster int, Recency double, Frequency double, Monetary double")
    scores = {r["Cluster"]: r["risk_score"] for r in segments.cluster_risk_scores(prof).collect()}
    assert math.isclose(scores[0], 2.8) and math.isclose(scores[1], 0.166667, rel_tol=1e-5)
    assert math.isclose(scores[2], 7.1)
    assert segments.high_risk_cluster(segments.cluster_risk_scores(prof)).first()["Cluster"] == 2


def test_impute_median_and_mode(spark):
    df = spark.createDataFrame([(1.0, "b"), (2.0, "a"), (3.0, "b"), (10.0, "a"), (None, None)], "x double, c string")
    med = preprocess.impute_median(df, ["x"]).collect()
    assert med[-1]["x"] == 2.5
    mode = preprocess.impute_mode(df, ["c"]).collect()
    assert mode[-1]["c"] == "a"


def test_woe_and_information_value(spark):
    rows = [("A", 1)] * 3 + [("A", 0)] + [("B", 1)] + [("B", 0)] * 3
    df = spark.createDataFrame(rows, "f string, y int")
    table = {r["level"]: r["woe"] for r in woe.woe_table(df, "y", ["f"]).collect()}
    assert math.isclose(table["A"], 1.098612, rel_tol=1e-6) and math.isclose(table["B"], -1.098612, rel_tol=1e-6)
    iv = woe.information_value(woe.woe_table(df, "y", ["f"])).first()["information_value"]
    assert math.isclose(iv, 1.098612, rel_tol=1e-6)


def test_histogram_edges(spark):
    df = spark.createDataFrame([(0.0,), (10.0,), (None,)], "x double")
    rows = profile.histogram(df, ["x"], 50).where("count > 0").collect()
    assert sorted((r["bin"], r["count"]) for r in rows) == [(1, 1), (50, 1)]
    assert profile.histogram(df, ["x"], 50).count() == 50


def test_iqr_outliers_example(spark):
    df = spark.createDataFrame([(1.0,), (2.0,), (3.0,), (10.0,)], "x double")
    r = profile.iqr_outliers(df, ["x"]).first()
    assert (r["lower_fence"], r["upper_fence"], r["outliers"], r["percent"]) == (-2.75, 9.25, 1, 25.0)


def test_constant_column_correlation_is_null(spark):
    df = spark.createDataFrame([(1, 1.0), (1, 2.0), (1, 3.0)], "c int, y double")
    rows = profile.correlation_matrix(df).collect()
    assert all(r["correlation"] is None for r in rows if "c" in (r["column_a"], r["column_b"]))


@pytest.mark.parametrize("text,ok", [
    ("2026-01-18T14:30:00Z", True), ("2026-01-18T14:30:00.123456Z", True), ("2026-01-18 14:30:00", True),
    (" 2026-01-18 14:30:00", False), ("2026-02-31 10:00:00", False), ("N/A", False), ("", False), (None, False)])
def test_time_parsing(spark, text, ok):
    from riskline.functions.time import parse_utc_time
    df = spark.createDataFrame([(text,)], "t string")
    assert (df.select(parse_utc_time(F.col("t")).alias("p")).first()["p"] is not None) == ok


def test_results_do_not_depend_on_session_time_zone(spark, small_dir):
    from riskline.plans import features as jobs
    base = jobs.calendar_features(spark, small_dir).toPandas().sort_values(["TransactionId", "BatchId"])
    rfm = jobs.customer_rfm(spark, small_dir).toPandas().sort_values("CustomerId")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        other = jobs.calendar_features(spark, small_dir).toPandas().sort_values(["TransactionId", "BatchId"])
        rfm_other = jobs.customer_rfm(spark, small_dir).toPandas().sort_values("CustomerId")
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert base.fillna(-1).values.tolist() == other.fillna(-1).values.tolist()
    assert rfm.values.tolist() == rfm_other.values.tolist()


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_cardinality_counts_values_one_by_one(spark):
    rows = [("a", None, 0.0, 1), ("b", None, -0.0, 1), ("a", None, float("nan"), 2), (None, None, 0.1, None)]
    counted = profile.column_cardinality(spark.createDataFrame(rows, "x string, y string, z double, n int"))
    assert [r["distinct"] for r in counted.orderBy("position").collect()] == [2, 0, 2, 2]
    assert "Expand" not in _plan(counted)
