import numpy as np
import pytest
from pyspark.sql import functions as F

from riskline.operators.ranks import exact_quantiles, running_totals


def test_running_totals_equal_a_plain_loop(spark):
    rows = spark.range(3000).select("id", F.when(F.col("id") % 11 > 0, F.col("id") * 7919 % 101).alias("value"),
                                    (F.col("id") % 5).alias("size")).repartition(7)
    got = sorted(running_totals(rows, [F.asc_nulls_first("value"), "id"], "size", "earlier").collect(),
                 key=lambda r: (r["value"] is not None, r["value"] or 0, r["id"]))
    total = 0
    for r in got:
        assert r["earlier"] == total
        total += r["size"]
    places = running_totals(rows, [F.asc_nulls_first("value"), "id"], before="place")
    assert {r["id"]: r["place"] for r in places.collect()} == {r["id"]: i for i, r in enumerate(got)}


def test_running_totals_of_an_empty_table(spark):
    assert running_totals(spark.range(0), ["id"], "id").count() == 0


def test_quantiles_equal_those_of_sorted_values(spark):
    rows = spark.range(1001).select(F.when(F.col("id") % 7 > 0, F.col("id") * 7919 % 613 - 0.5).alias("a"),
                                    F.when(F.col("id") % 3 == 0, 5.0).otherwise(F.col("id") % 2).alias("b"),
                                    F.lit(None).cast("double").alias("none"), F.when(F.col("id") == 4, 2.5).alias("one"))
    fractions = [0.0, 0.1, 0.25, 0.5, 0.75, 1.0]
    got = exact_quantiles(rows, {c: F.col(c) for c in rows.columns}, fractions)
    table = rows.toPandas()
    for c in ("a", "b", "one"):
        assert got[c] == pytest.approx(np.quantile(table[c].dropna(), fractions).tolist())
    assert got["none"] == [None] * 6
    assert exact_quantiles(rows.limit(0), {"a": F.col("a")}, [0.5]) == {"a": [None]}
    assert exact_quantiles(rows, {}, [0.5]) == {}
