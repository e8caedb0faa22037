"""Declared-schema reads and their failures."""

from __future__ import annotations

import os
import tempfile

import pytest

from riskline.sources.sinks import write_table
from riskline.sources.tables import read_raw_transactions, unparsed_time_report


def test_missing_path_is_named(spark):
    with pytest.raises(FileNotFoundError, match="no-such-table"):
        read_raw_transactions(spark, "/tmp/no-such-table.parquet")


def test_schema_mismatch_is_reported(spark):
    path = os.path.join(tempfile.mkdtemp(prefix="run-", dir="/tmp"), "t.parquet")
    spark.createDataFrame([("x", 1)], "TransactionId string, Amount int").write.parquet(path)
    with pytest.raises(ValueError, match="Amount is int"):
        read_raw_transactions(spark, path)


def test_csv_round_trip_with_declared_schema(spark, small_dir):
    raw = read_raw_transactions(spark, os.path.join(small_dir, "transactions.parquet"))
    path = write_table(raw, os.path.join(tempfile.mkdtemp(prefix="run-", dir="/tmp"), "csv"), fmt="csv")
    back = read_raw_transactions(spark, path, fmt="csv")
    assert back.schema == raw.schema
    # CSV has no way to tell an empty text from a missing one
    text = [c for c, kind in raw.dtypes if kind == "string"]
    raw = raw.replace("", None, subset=text)
    assert back.exceptAll(raw).count() == raw.exceptAll(back).count() == 0


def test_unparsed_time_report(spark, odd_dir):
    r = unparsed_time_report(read_raw_transactions(spark, os.path.join(odd_dir, "transactions.parquet"))).first()
    assert r["rows"] >= r["time_values"] > r["unparsed_times"] > 0
