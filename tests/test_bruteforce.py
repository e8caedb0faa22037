"""Jobs without a SQL statement, checked against direct pandas computations on
the odd tables (nulls, repeats, dirty keys) or against their stated laws."""

from __future__ import annotations

import math
import os

import numpy as np
import pandas as pd
import pytest

from riskline.plans import features, preparation, profiling, segmentation


def _raw(spark, directory):
    return spark.read.parquet(os.path.join(directory, "transactions.parquet")).toPandas()


def _woe_bins_direct(df: pd.DataFrame) -> pd.DataFrame:
    d = df[df["FraudResult"].notna()]
    x = d["Amount"].where(~np.isnan(d["Amount"].astype(float)))
    y = d["FraudResult"]
    present = x.notna()
    xs, ys = x[present].to_numpy(float), y[present].to_numpy()
    chosen = None
    for b in range(20, 1, -1):
        edges = np.unique(np.quantile(xs, [k / b for k in range(b + 1)]))
        bins = np.searchsorted(edges[1:-1], xs, side="left") + 1
        rates = [ys[bins == i].mean() for i in sorted(set(bins))]
        diffs = np.diff(rates)
        if b == 2 or np.all(diffs > 0) or np.all(diffs < 0):
            chosen = (edges, bins)
            break
    edges, bins = chosen
    e_total, n_total = (y == 1).sum(), (y == 0).sum()
    rows = []
    for i in sorted(set(bins)):
        m = bins == i
        ev, ne = int((ys[m] == 1).sum()), int((ys[m] == 0).sum())
        w = math.log((ev / e_total) / (ne / n_total)) if ev and ne else 0.0
        rows.append((i, edges[i - 1], edges[min(i, len(edges) - 1)], int(m.sum()), ev, ne, w))
    miss = ~present
    if miss.any():
        ev, ne = int((y[miss] == 1).sum()), int((y[miss] == 0).sum())
        w = math.log((ev / e_total) / (ne / n_total)) if ev and ne else 0.0
        rows.append((0, None, None, int(miss.sum()), ev, ne, w))
    return pd.DataFrame(rows, columns=["bin", "lower", "upper", "rows", "events", "non_events", "woe"])


@pytest.mark.parametrize("scale", ["odd", "sf0.001"])
def test_woe_bins_match_direct_computation(spark, data_root, scale):
    directory = os.path.join(data_root, scale)
    got = preparation.woe_bins(spark, directory).toPandas().sort_values("bin").reset_index(drop=True)
    want = _woe_bins_direct(_raw(spark, directory)).sort_values("bin").reset_index(drop=True)
    assert got["bin"].tolist() == want["bin"].tolist()
    for col in ["rows", "events", "non_events"]:
        assert got[col].tolist() == want[col].tolist()
    assert np.allclose(got["woe"], want["woe"])
    inner = got["bin"] > 0
    assert np.allclose(got.loc[inner, "lower"], want.loc[inner, "lower"].astype(float))


def test_approx_quantiles_rank_error(spark, odd_dir):
    raw = _raw(spark, odd_dir)
    out = profiling.approx_numeric_quantiles(spark, odd_dir).toPandas()
    for col, g in out.groupby("column_name"):
        values = np.sort(raw[col].dropna().to_numpy(float))
        values = values[~np.isnan(values)]
        n = len(values)
        assert g.sort_values("p")["value"].is_monotonic_increasing
        for p, v in zip(g["p"], g["value"]):
            lo = np.searchsorted(values, v, side="left") + 1
            hi = np.searchsorted(values, v, side="right")
            assert lo <= hi, "value must be a column value"
            assert min(abs(r / n - p) for r in (lo, hi, min(max(round(p * n), lo), hi))) <= 0.01


def test_approx_distinct_counts_bounds(spark, odd_dir):
    raw = _raw(spark, odd_dir)
    out = profiling.approx_distinct_counts(spark, odd_dir).toPandas().set_index("column_name")
    for col in raw.columns:
        series = raw[col]
        if series.dtype.kind == "f":
            series = series[~np.isnan(series.astype(float))]
        exact = series.dropna().nunique()
        got = out.loc[col, "approx_distinct"]
        if exact <= 10:
            assert got == exact, col
        else:
            assert abs(got - exact) <= 0.1 * exact, col


def test_approx_iqr_outliers_consistent(spark, odd_dir):
    raw = _raw(spark, odd_dir)
    out = profiling.approx_iqr_outliers(spark, odd_dir).toPandas().set_index("column_name")
    for col in ["Amount", "Value"]:
        r = out.loc[col]
        iqr = r["q3"] - r["q1"]
        assert math.isclose(r["lower_fence"], r["q1"] - 1.5 * iqr) and math.isclose(r["upper_fence"], r["q3"] + 1.5 * iqr)
        x = raw[col].dropna().to_numpy(float)
        x = x[~np.isnan(x)]
        assert r["outliers"] == int(((x < r["lower_fence"]) | (x > r["upper_fence"])).sum())
        assert math.isclose(r["percent"], 100 * r["outliers"] / len(raw))


def test_training_feature_columns(spark, small_dir):
    got = features.training_feature_columns(spark, small_dir).orderBy("position").toPandas()["column_name"].tolist()
    assert got == ["AccountId", "CurrencyCode", "ProviderId", "ProductId", "ProductCategory", "ChannelId", "Amount",
                   "Value", "PricingStrategy", "transaction_hour", "transaction_day", "transaction_month",
                   "transaction_year", "transaction_dayofweek", "transaction_weekend"]


def test_labelled_customers_follow_cluster_scores(spark, small_dir):
    customers = segmentation.label_high_risk_customers(spark, small_dir).toPandas()
    prof = customers.groupby("Cluster")[["Recency", "Frequency", "Monetary"]].mean()
    mx = prof.max()
    score = (prof["Recency"] / mx["Recency"] if mx["Recency"] else 0) \
        + ((1 - prof["Frequency"] / mx["Frequency"]) if mx["Frequency"] else 0) \
        + ((1 - prof["Monetary"] / mx["Monetary"]) if mx["Monetary"] else 0)
    top = min(score.index, key=lambda c: (-score[c], c))
    assert (customers["is_high_risk"] == (customers["Cluster"] == top).astype(int)).all()
    assert customers["Cluster"].nunique() == 3
    labelled = spark.read.parquet(segmentation.labelled_path(spark, small_dir))
    assert len(labelled.columns) == 33
    assert labelled.count() == spark.read.parquet(os.path.join(small_dir, "transactions.parquet")).count()
