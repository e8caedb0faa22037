"""Every job that has a SQL statement of its result is compared with DuckDB
running that SQL over the same Parquet tables."""

from __future__ import annotations

import importlib
import os

import pytest

from compare import assert_same

MODULES = ["profiling", "features", "preparation", "audit", "segmentation", "evaluation", "scoring"]


def _cases():
    for m in MODULES:
        mod = importlib.import_module(f"riskline.plans.{m}")
        for name in sorted(dir(mod)):
            if name.endswith("_SQL") and name.isupper() and hasattr(mod, name[:-4].lower()):
                yield pytest.param(m, name[:-4].lower(), id=f"{m}.{name[:-4].lower()}")
    yield pytest.param("streaming", "dedupe_score_requests", id="streaming.dedupe_score_requests")
    yield pytest.param("streaming", "customer_aggregates_stream", id="streaming.customer_aggregates_stream")
    yield pytest.param("streaming", "daily_volume_stream", id="streaming.daily_volume_stream")
    yield pytest.param("streaming", "request_counts_stream", id="streaming.request_counts_stream")


def _job(module: str, name: str):
    if module == "streaming":
        mod = importlib.import_module("riskline.streaming.jobs")
    else:
        mod = importlib.import_module(f"riskline.plans.{module}")
    return getattr(mod, name), getattr(mod, name.upper() + "_SQL")


@pytest.mark.parametrize("module,name", list(_cases()))
@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_job_matches_sql(spark, data_root, module, name, scale):
    directory = os.path.join(data_root, scale)
    job, sql = _job(module, name)
    assert_same(job(spark, directory), sql, directory)
