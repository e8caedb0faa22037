"""Streaming jobs over transactions and scoring requests."""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from riskline.functions.time import utc_date
from riskline.operators.features import AGGREGATE_COLUMNS, aggregate_exprs
from riskline.operators.scoring import score_with, typed_requests, validate_requests
from riskline.session import work_path
from riskline.sources.schema import RAW_TRANSACTION_SCHEMA, SCORE_REQUEST_SCHEMA
from riskline.sources.tables import input_fingerprint, load_transactions, table_path
from riskline.streaming.core import _child_dirs, batch_writer, current_table, file_stream, is_folder, read_log, run_to_end

# Longest lateness the daily counts accept: rows arrive up to 12 days late.
DAILY_LATENESS = "14 days"


def _slug(path: str) -> str:
    return hashlib.sha1(path.encode()).hexdigest()[:16]


def _dirs(spark: SparkSession, name: str, source: str, model: str = "") -> tuple[str, str]:
    """Where the stream ``name`` over ``source`` keeps its results and its progress.

    A folder gains files over time, and the stream goes on where it stopped. A single file can
    only be replaced, or read by another ``model``, so each version of it starts anew.
    """
    version = source if is_folder(spark, source) else input_fingerprint(spark, source) + model
    base = work_path(spark, "streams", name, _slug(version))
    return base + "/out", base + "/checkpoint"


# -- customer aggregates ---------------------------------------------------------------------------

_AGG_SCHEMA = T.StructType([T.StructField("CustomerId", T.StringType())] + [
    T.StructField(c, T.LongType() if c in ("transaction_count", "transaction_frequency") else T.DoubleType())
    for c in AGGREGATE_COLUMNS])


def customer_aggregates_updates(stream: DataFrame) -> DataFrame:
    """Streaming customer aggregates (update mode: changed customers per batch)."""
    typed = load_transactions(stream).where(F.col("CustomerId").isNotNull())
    return typed.groupBy("CustomerId").agg(*aggregate_exprs())


def run_customer_aggregates(spark: SparkSession, source: str, out: str, checkpoint: str) -> DataFrame:
    stream = file_stream(spark, source, RAW_TRANSACTION_SCHEMA)
    run_to_end(customer_aggregates_updates(stream), batch_writer((out, lambda b: b)), checkpoint)
    return current_table(spark, out, _AGG_SCHEMA, ["CustomerId"])


def customer_aggregates_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customer aggregates kept current as transactions stream in; current table."""
    source = table_path(data_dir, "transactions")
    out, ckpt = _dirs(spark, "customer_aggregates", source)
    return run_customer_aggregates(spark, source, out, ckpt)


# -- daily volume ------------------------------------------------------------------------------------

_DAILY_SCHEMA = T.StructType([T.StructField("window_start", T.TimestampType()),
                              T.StructField("transactions", T.LongType())])


def daily_counts(batch: DataFrame) -> DataFrame:
    """Transactions per UTC day of one micro-batch."""
    typed = load_transactions(batch).where(F.col("TransactionStartTime").isNotNull())
    day = F.window("TransactionStartTime", "1 day")["start"].alias("window_start")
    return typed.groupBy(day).agg(F.count("*").alias("transactions"))


def run_daily_volume(spark: SparkSession, source: str, out: str, checkpoint: str,
                     lateness: str = DAILY_LATENESS) -> DataFrame:
    """Current per-day counts, whatever order the rows arrive in.

    Each micro-batch writes its own counts, which are added up on reading. Days that ended
    ``lateness`` before the latest one are also appended, once each, to ``out + '_closed'``.
    """
    stream = file_stream(spark, source, RAW_TRANSACTION_SCHEMA)
    run_to_end(stream, batch_writer((out, daily_counts)), checkpoint, output_mode="append")
    latest = read_log(spark, out, _DAILY_SCHEMA).groupBy("window_start").agg(
        F.sum("transactions").cast("bigint").alias("transactions"))
    last = latest.agg((F.max("window_start") - F.expr(f"INTERVAL {lateness}")).cast("string")).first()[0]
    if last:
        emit_closed_days(spark, latest, out + "_closed", last)
    return latest.select(utc_date(F.col("window_start")).alias("transaction_date"), "transactions")


def emit_closed_days(spark: SparkSession, latest: DataFrame, closed_path: str, watermark: str) -> None:
    """Append the count of every day that ended before ``watermark`` and has not been emitted yet."""
    closed = latest.where(F.col("window_start") + F.expr("INTERVAL 1 DAY") <= F.lit(watermark).cast("timestamp"))
    if is_folder(spark, closed_path):
        closed = closed.join(spark.read.schema(_DAILY_SCHEMA).parquet(closed_path).select("window_start"),
                             "window_start", "left_anti")
    closed.write.mode("append").parquet(closed_path)


def closed_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Days of the daily stream emitted as final, with their counts."""
    source = table_path(data_dir, "transactions")
    out, _ = _dirs(spark, "daily_volume", source)
    return spark.read.schema(_DAILY_SCHEMA).parquet(out + "_closed").select(
        utc_date(F.col("window_start")).alias("transaction_date"), "transactions")


def daily_volume_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Transactions per UTC day as they stream in, late rows included."""
    source = table_path(data_dir, "transactions")
    out, ckpt = _dirs(spark, "daily_volume", source)
    return run_daily_volume(spark, source, out, ckpt)


# -- request counts ------------------------------------------------------------------------------------

_REQ_COUNT_SCHEMA = T.StructType([T.StructField("hour_start", T.TimestampType()),
                                  T.StructField("request_id", T.LongType()),
                                  T.StructField("deliveries", T.LongType()),
                                  T.StructField("valid", T.LongType())])


def request_counts(batch: DataFrame) -> DataFrame:
    """Deliveries and valid rows per (receipt hour, request id) of one micro-batch."""
    hour = F.window("received_at", "1 hour")["start"].alias("hour_start")
    return validate_requests(batch).groupBy(hour, "request_id").agg(
        F.count("*").alias("deliveries"), F.count_if("valid").alias("valid"))


def run_request_counts(spark: SparkSession, source: str, out: str, checkpoint: str) -> DataFrame:
    """Counts per receipt hour, whatever order the rows arrive in: each micro-batch
    writes its own counts, which are added up on reading."""
    stream = file_stream(spark, source, SCORE_REQUEST_SCHEMA)
    run_to_end(stream, batch_writer((out, request_counts)), checkpoint, output_mode="append")
    per_request = read_log(spark, out, _REQ_COUNT_SCHEMA).groupBy("hour_start", "request_id").agg(
        F.sum("deliveries").alias("deliveries"), F.sum("valid").alias("valid"))
    return per_request.groupBy("hour_start").agg(
        F.sum("deliveries").cast("bigint").alias("deliveries"), F.count("*").alias("distinct_requests"),
        F.sum("valid").cast("bigint").alias("valid"))


def request_counts_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Requests per receipt hour: deliveries, distinct ids and valid ones."""
    source = table_path(data_dir, "score_requests")
    out, ckpt = _dirs(spark, "request_counts", source)
    return run_request_counts(spark, source, out, ckpt)


# -- de-duplication ------------------------------------------------------------------------------------

_FIRST_SCHEMA = T.StructType([
    T.StructField("request_id", T.LongType()), T.StructField("received_at", T.TimestampType()),
    T.StructField("sent_at", T.TimestampType()), T.StructField("customer_id", T.StringType()),
    T.StructField("payload", T.StringType()), T.StructField("deliveries", T.LongType())])


def _delivery_order():
    """Earliest receipt first; on ties the smaller payload, null payloads last."""
    return F.struct(F.col("received_at"), F.col("payload").isNull(), F.col("payload"))


def _delivery_row():
    return F.struct("received_at", "sent_at", "customer_id", "payload")


def first_deliveries(batch: DataFrame) -> DataFrame:
    """Per request id of one micro-batch: its earliest delivery and the delivery count."""
    return (batch.groupBy("request_id").agg(F.min_by(_delivery_row(), _delivery_order()).alias("first"),
                                            F.count("*").alias("deliveries"))
            .select("request_id", "first.*", "deliveries"))


def run_dedupe(spark: SparkSession, source: str, out: str, checkpoint: str) -> DataFrame:
    """One row per request: its earliest delivery and all deliveries, whatever order they arrive in.

    Each micro-batch writes its own first deliveries, which are merged on reading.
    Requests that no earlier batch held are also appended, once each, to ``out + '_new'``.
    """
    stream = file_stream(spark, source, SCORE_REQUEST_SCHEMA)
    run_to_end(stream, batch_writer((out, first_deliveries)), checkpoint, output_mode="append")
    emit_new_requests(spark, out, out + "_new")
    merged = read_log(spark, out, _FIRST_SCHEMA).groupBy("request_id").agg(
        F.min_by(_delivery_row(), _delivery_order()).alias("first"),
        F.sum("deliveries").cast("bigint").alias("deliveries"))
    return merged.select("request_id", "first.*", "deliveries")


def emit_new_requests(spark: SparkSession, log_path: str, new_path: str) -> None:
    """Write each request to the folder of the first batch that held it, for the batches without such a folder."""
    done = [int(d.split("=", 1)[1]) for d in _child_dirs(spark, new_path, "batch_id=")]
    row = F.struct(*[f for f in _FIRST_SCHEMA.fieldNames() if f != "request_id"])
    first = read_log(spark, log_path, _FIRST_SCHEMA).groupBy("request_id").agg(
        F.min_by(row, "batch_id").alias("first"), F.min("batch_id").alias("batch_id"))
    first.where(~F.col("batch_id").isin(done)).select("request_id", "first.*", "batch_id").write.partitionBy("batch_id").option(
        "partitionOverwriteMode", "dynamic").mode("overwrite").parquet(new_path)


def dedupe_score_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per request id: its first delivery and how many times it arrived."""
    source = table_path(data_dir, "score_requests")
    out, ckpt = _dirs(spark, "dedupe_requests", source)
    return run_dedupe(spark, source, out, ckpt)


# -- scoring ---------------------------------------------------------------------------------------------

_SCORED_SCHEMA = T.StructType([
    T.StructField("request_id", T.LongType()), T.StructField("received_at", T.TimestampType()),
    T.StructField("customer_id", T.StringType()), T.StructField("risk_probability", T.DoubleType()),
    T.StructField("risk_category", T.StringType())])


def run_score_stream(spark: SparkSession, source: str, model_path: str, out: str, checkpoint: str) -> DataFrame:
    """Validate and score each request as it arrives (no state); rejects go to
    ``out/quarantine`` with their reasons, scores to ``out/scored``."""
    from riskline.plans.scoring import load_model
    model = load_model(spark, model_path)
    stream = validate_requests(file_stream(spark, source, SCORE_REQUEST_SCHEMA))

    def scored(batch: DataFrame) -> DataFrame:
        return score_with(model, typed_requests(batch)).select(*_SCORED_SCHEMA.fieldNames())

    def rejected(batch: DataFrame) -> DataFrame:
        return batch.where(~F.col("valid")).select("request_id", "received_at", "reasons")

    run_to_end(stream, batch_writer((out + "/scored", scored), (out + "/quarantine", rejected)), checkpoint,
               output_mode="append")
    return read_log(spark, out + "/scored", _SCORED_SCHEMA).drop("batch_id")


def score_request_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scores of every valid delivered request, appended as the stream arrives."""
    from riskline.plans.scoring import ensure_request_model
    model_path = ensure_request_model(spark, data_dir)
    source = table_path(data_dir, "score_requests")
    out, ckpt = _dirs(spark, "score_requests", source, model_path)
    return run_score_stream(spark, source, model_path, out, ckpt)


# -- the batch results each stream must converge to (SQL over the source tables) ------------------------

def _oracles():
    from riskline.plans.features import CUSTOMER_AGGREGATES_SQL
    from riskline.plans.profiling import DAILY_TRANSACTION_VOLUME_SQL
    from riskline.plans.scoring import VALIDATE_SCORE_REQUESTS_SQL
    return CUSTOMER_AGGREGATES_SQL, DAILY_TRANSACTION_VOLUME_SQL, VALIDATE_SCORE_REQUESTS_SQL


CUSTOMER_AGGREGATES_STREAM_SQL, DAILY_VOLUME_STREAM_SQL, _VALIDATION_SQL = _oracles()

DEDUPE_SCORE_REQUESTS_SQL = """
SELECT request_id, received_at, sent_at, customer_id, payload, deliveries FROM (
  SELECT *, row_number() OVER (PARTITION BY request_id ORDER BY received_at, payload ASC NULLS LAST) AS rn,
         count(*) OVER (PARTITION BY request_id) AS deliveries FROM score_requests) WHERE rn = 1
"""

REQUEST_COUNTS_STREAM_SQL = "WITH v AS (" + _VALIDATION_SQL + """)
SELECT date_trunc('hour', received_at) AS hour_start, count(*) AS deliveries,
       count(DISTINCT request_id) AS distinct_requests, count(*) FILTER (WHERE valid) AS valid
FROM v GROUP BY 1
"""
