"""Credit scores, the scorecard and the watch over the served model."""

from __future__ import annotations

import json
import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from riskline.models.scorecard import fit_scorecard, scorecard_log_odds
from riskline.plans import credit, monitoring, segmentation
from riskline.sources.sinks import write_table
from riskline.streaming.jobs import score_request_stream


def test_credit_score_scale(spark):
    got = spark.range(0, 101).select(credit.credit_score(F.col("id") / 100).alias("s")).collect()
    scores = [r["s"] for r in got]
    assert scores[23] == 720 and scores == sorted(scores, reverse=True)
    assert (min(scores), max(scores)) == (300, 850)


def test_scorecard_points_add_up_to_the_log_odds_after_saving(spark, tmp_path):
    rng = np.random.default_rng(6)
    rows = []
    for i in range(900):
        kind, amount = ["a", "b", None][i % 3], None if i % 50 == 0 else float(rng.normal())
        chance = 1 / (1 + math.exp(-(1.5 * (kind == "a") + (amount or 0) - 1)))
        rows.append((f"T{i}", kind, amount, int(rng.random() < chance)))
    df = spark.createDataFrame(rows, "id string, kind string, amount double, y int")
    card = fit_scorecard(df, df, "y", ["kind"], ["amount"], ["id"])
    assert card.metrics["roc_auc"] > 0.7
    write_table(card.points, str(tmp_path / "card"))
    points = spark.read.parquet(str(tmp_path / "card"))
    new = spark.createDataFrame([("a", 0.1), (None, None), ("b", 99.0), ("unseen", -99.0)], "kind string, amount double")
    table = points.collect()
    of = {(r["feature"], r["level"]): r["points"] for r in table}
    edges = sorted(r["upper"] for r in table if r["upper"] is not None)[:-1]
    got = scorecard_log_odds(new, points).collect()
    for r in got:
        bin_at = "0" if r["amount"] is None else str(1 + sum(r["amount"] > e for e in edges))
        want = of["intercept", None] + of.get(("kind", r["kind"]), 0.0) + of.get(("amount", bin_at), 0.0)
        assert r["log_odds"] == pytest.approx(want)
    scored = scorecard_log_odds(df, points).collect()
    # at the optimum the balanced errors cancel out, which ties the points to the fitted model
    weight = {y: 450 / sum(r["y"] == y for r in scored) for y in (0, 1)}
    assert abs(sum(weight[r["y"]] * (1 / (1 + math.exp(-r["log_odds"])) - r["y"]) for r in scored)) < 1e-2


def test_scorecard_job_covers_the_training_levels(spark, odd_dir):
    table = credit.train_woe_scorecard(spark, odd_dir).collect()
    assert len({(r["feature"], r["level"]) for r in table}) == len(table)
    assert {r["feature"] for r in table} == {*credit.SCORECARD_LEVELS, "Amount", "intercept"}
    assert spark.read.parquet(credit.scorecard_path(spark, odd_dir) + "_report").count() == 1


def test_stability_index_equals_a_plain_version(spark):
    rng = np.random.default_rng(7)
    base = np.round(rng.normal(size=400), 1)
    served = [("2025-01-01", float(v)) for v in np.round(rng.normal(0.5, 1, 200), 1)] + [("2025-02-01", 9.0)]
    frame = spark.createDataFrame([(float(v), None) for v in base], "x double, none double")
    calls = spark.createDataFrame([(m, v, 1.0) for m, v in served], "month string, x double, none double")
    got = {(r["month_start"], r["field"]): r for r in monitoring.stability_index(frame, calls, F.col("month"), ["x", "none"]).collect()}
    ordered = np.sort(base)
    cuts = np.unique([ordered[math.ceil(k * 400 / 10) - 1] for k in range(1, 10)])
    for month in ("2025-01-01", "2025-02-01"):
        values = np.array([v for m, v in served if m == month])
        b, s = (np.bincount(np.searchsorted(cuts, v), minlength=len(cuts) + 1) / len(v) for v in (base, values))
        b, s = (np.where(v == 0, 0.0001, v) for v in (b, s))
        assert got[month, "x"]["psi"] == pytest.approx(float(((s - b) * np.log(s / b)).sum()))
        assert (got[month, "x"]["served"], got[month, "none"]["psi"]) == (len(values), None)


def test_drift_and_quality_follow_the_served_scores(spark, odd_dir):
    served = score_request_stream(spark, odd_dir).toPandas()
    days = monitoring.score_drift(spark, odd_dir).toPandas()
    assert days["scored"].sum() == len(served)
    assert days["high_risk"].sum() == (served["risk_category"] == "High Risk").sum()
    labels = {r["CustomerId"]: r["is_high_risk"] for r in segmentation.labelled_transactions(spark, odd_dir).select(
        "CustomerId", "is_high_risk").distinct().collect() if r["CustomerId"] is not None}
    known = served[served["customer_id"].isin(labels)]
    label, high = known["customer_id"].map(labels), known["risk_category"] == "High Risk"
    row = monitoring.served_score_quality(spark, odd_dir).first()
    assert (row["scored"], row["labelled"]) == (len(served), len(known))
    assert row["accuracy"] == pytest.approx((high == (label == 1)).mean())
    ones, zeros = (known["risk_probability"][label == y].to_numpy() for y in (1, 0))
    pairs = (ones[:, None] > zeros).sum() + 0.5 * (ones[:, None] == zeros).sum()
    assert row["roc_auc"] == pytest.approx(pairs / max(1, len(ones) * len(zeros)))
