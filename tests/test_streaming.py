"""Streams converge to the batch result and resume without double counting."""

from __future__ import annotations

import os
import shutil
import tempfile

import pandas as pd
import pyarrow.parquet as pq

from compare import assert_same, rows_of
from riskline.operators import features
from riskline.plans.common import transactions
from riskline.plans.features import deduplicate_transactions, process_transactions
from riskline.sources.tables import load_transactions
from riskline.streaming import jobs


def _split_source(spark, src_dir: str, target: str, parts: int = 2) -> list[str]:
    raw = spark.read.parquet(os.path.join(src_dir, "transactions.parquet")).toPandas()
    size = len(raw) // parts + 1
    paths = []
    for i in range(parts):
        path = os.path.join(target, f"part-{i}.parquet")
        raw.iloc[i * size:(i + 1) * size].to_parquet(path, index=False)
        paths.append(path)
    return paths


def _sorted(df, cols):
    return sorted(rows_of(df.toPandas(), cols), key=lambda r: tuple(str(v) for v in r))


def test_customer_aggregates_resume(spark, odd_dir):
    scratch = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    staging, source = os.path.join(scratch, "staging"), os.path.join(scratch, "source")
    os.makedirs(staging)
    os.makedirs(source)
    first, second = _split_source(spark, odd_dir, staging)
    out, ckpt = os.path.join(scratch, "out"), os.path.join(scratch, "ckpt")
    os.rename(first, os.path.join(source, "part-0.parquet"))
    partial = jobs.run_customer_aggregates(spark, source, out, ckpt)
    assert partial.count() > 0
    os.rename(second, os.path.join(source, "part-1.parquet"))
    final = jobs.run_customer_aggregates(spark, source, out, ckpt)
    again = jobs.run_customer_aggregates(spark, source, out, ckpt)
    batch = features.customer_aggregates(load_transactions(spark.read.parquet(source)))
    cols = batch.columns
    want = _sorted(batch, cols)
    got = _sorted(final.select(*cols), cols)
    assert len(got) == len(want)
    for a, b in zip(got, want):
        assert a[0] == b[0]
        assert all((x is None and y is None) or abs(x - y) <= 1e-6 * max(1.0, abs(y)) for x, y in zip(a[1:], b[1:]))
    assert _sorted(again.select(*cols), cols) == got


def test_daily_volume_stream_equals_batch(spark, odd_dir):
    from riskline.operators import profile
    got = _sorted(jobs.daily_volume_stream(spark, odd_dir), ["transaction_date", "transactions"])
    want = _sorted(profile.daily_volume(transactions(spark, odd_dir)), ["transaction_date", "transactions"])
    assert got == want


def test_score_stream_refuses_without_model(spark, odd_dir):
    import pytest
    scratch = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    with pytest.raises(FileNotFoundError):
        jobs.run_score_stream(spark, os.path.join(odd_dir, "score_requests.parquet"),
                              os.path.join(scratch, "no-model"), os.path.join(scratch, "out"),
                              os.path.join(scratch, "ckpt"))


def test_log_compaction_keeps_latest_rows(spark):
    from pyspark.sql import types as T
    from riskline.streaming.core import _child_dirs, current_table
    scratch = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    out = os.path.join(scratch, "log")
    schema = T.StructType([T.StructField("k", T.StringType()), T.StructField("v", T.LongType())])
    updates = [[("a", 1), ("b", 1)], [("a", 2)], [("c", 5)], [("b", 7)]]
    for i, rows in enumerate(updates[:3]):
        spark.createDataFrame(rows, schema).write.parquet(f"{out}/batch_id={i}")
    first = {r["k"]: r["v"] for r in current_table(spark, out, schema, ["k"], compact_after=1).collect()}
    assert first == {"a": 2, "b": 1, "c": 5}
    assert _child_dirs(spark, out + "_snapshots", "upto=") == ["upto=2"]
    spark.createDataFrame(updates[3], schema).write.parquet(f"{out}/batch_id=3")
    second = {r["k"]: r["v"] for r in current_table(spark, out, schema, ["k"], compact_after=1).collect()}
    assert second == {"a": 2, "b": 7, "c": 5}


def test_daily_stream_emits_closed_days_once(spark, odd_dir):
    from riskline.operators import profile
    scratch = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    src = os.path.join(odd_dir, "transactions.parquet")
    out, ckpt = os.path.join(scratch, "out"), os.path.join(scratch, "ckpt")
    jobs.run_daily_volume(spark, src, out, ckpt)
    jobs.run_daily_volume(spark, src, out, ckpt)
    closed = spark.read.parquet(out + "_closed").toPandas()
    assert len(closed) > 0
    assert closed["window_start"].is_unique
    batch = profile.daily_volume(transactions(spark, odd_dir)).toPandas()
    counts = dict(zip(pd.to_datetime(batch["transaction_date"]), batch["transactions"]))
    for ws, n in zip(pd.to_datetime(closed["window_start"]), closed["transactions"]):
        assert counts[ws.normalize().tz_localize(None) if ws.tzinfo else ws.normalize()] == n


def _reversed_parts(src: str, folder: str, parts: int = 4) -> list[str]:
    """The table as files whose modification times run against the order of its rows."""
    raw = pq.read_table(src)
    size, paths = len(raw) // parts + 1, []
    for i in range(parts):
        path = os.path.join(folder, f"part-{i}.parquet")
        pq.write_table(raw.slice(i * size, size), path)
        os.utime(path, (1_700_000_000 - 1000 * i,) * 2)
        paths.append(path)
    return paths


def test_streams_lose_nothing_when_files_arrive_out_of_order(spark, data_root):
    small = os.path.join(data_root, "sf0.001")
    cases = {"transactions": [(jobs.run_daily_volume, jobs.DAILY_VOLUME_STREAM_SQL)],
             "score_requests": [(jobs.run_request_counts, jobs.REQUEST_COUNTS_STREAM_SQL),
                                (jobs.run_dedupe, jobs.DEDUPE_SCORE_REQUESTS_SQL)]}
    for table, runs in cases.items():
        scratch = tempfile.mkdtemp(prefix="run-", dir="/tmp")
        staged, source = os.path.join(scratch, "staged"), os.path.join(scratch, "source")
        os.makedirs(staged)
        os.makedirs(source)
        files = _reversed_parts(os.path.join(small, f"{table}.parquet"), staged)
        for path in files[2:]:
            os.rename(path, os.path.join(source, os.path.basename(path)))
        for run, _ in runs:
            run(spark, source, os.path.join(scratch, run.__name__), os.path.join(scratch, run.__name__ + "-at"))
        for path in files[:2]:
            os.utime(path)
            os.rename(path, os.path.join(source, os.path.basename(path)))
        for run, sql in runs:
            out = os.path.join(scratch, run.__name__)
            assert_same(run(spark, source, out, out + "-at"), sql, small)
            if run is jobs.run_dedupe:
                emitted = spark.read.parquet(out + "_new")
                assert emitted.count() == emitted.select("request_id").distinct().count() == spark.read.parquet(
                    os.path.join(small, "score_requests.parquet")).select("request_id").distinct().count()


def test_small_files_share_a_micro_batch(spark, small_dir, tmp_path):
    source, out = tmp_path / "source", str(tmp_path / "out")
    source.mkdir()
    _reversed_parts(os.path.join(small_dir, "score_requests.parquet"), str(source))
    assert_same(jobs.run_dedupe(spark, str(source), out, str(tmp_path / "at")), jobs.DEDUPE_SCORE_REQUESTS_SQL, small_dir)
    assert [d for d in os.listdir(out) if d.startswith("batch_id=")] == ["batch_id=0"]


def _tables(odd_dir, small_dir, target):
    """Two folders with different tables of the same names."""
    for folder, source in (("a", odd_dir), ("b", small_dir)):
        os.makedirs(os.path.join(target, folder))
        for name in ("transactions", "score_requests"):
            shutil.copyfile(os.path.join(source, f"{name}.parquet"), os.path.join(target, folder, f"{name}.parquet"))
    return os.path.join(target, "a"), os.path.join(target, "b")


def test_streams_start_anew_when_their_one_file_is_replaced(spark, odd_dir, small_dir, tmp_path):
    first, second = _tables(odd_dir, small_dir, str(tmp_path))
    counts = {jobs.daily_volume_stream: "transactions", jobs.request_counts_stream: "deliveries", jobs.dedupe_score_requests: "deliveries"}
    total = {job: sum(r[c] for r in job(spark, first).collect()) for job, c in counts.items()}
    for name in ("transactions", "score_requests"):
        shutil.copyfile(os.path.join(second, f"{name}.parquet"), os.path.join(first, f"{name}.parquet"))
    for job, column in counts.items():
        replaced = sum(r[column] for r in job(spark, first).collect())
        assert replaced == sum(r[column] for r in job(spark, second).collect()) != total[job]


def test_jobs_keep_the_results_of_each_folder(spark, odd_dir, small_dir, tmp_path):
    folders = _tables(odd_dir, small_dir, str(tmp_path))
    for job in (deduplicate_transactions, process_transactions, jobs.customer_aggregates_stream):
        results = [job(spark, folder) for folder in folders]
        assert results[0].count() != results[1].count()
