"""Transaction and customer features: calendar parts, customer aggregates, RFM.

All customer measures come from one ``groupBy(CustomerId)`` with partial
(map-side) aggregation, so a customer holding a large share of the rows costs
no more than any other key. The table-wide snapshot is a one-row aggregate
read as a scalar subquery.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from riskline.functions.time import calendar_columns, floor_days_between, utc_date

# Customer aggregate columns, in output order after the key.
AGGREGATE_COLUMNS = [
    "total_transaction_amount", "avg_transaction_amount", "std_transaction_amount",
    "transaction_count", "Amount_min", "Amount_max", "Value_sum", "Value_mean",
    "Value_std", "transaction_frequency",
]
RFM_COLUMNS = ["Recency", "Frequency", "Monetary"]
CALENDAR_COLUMNS = ["transaction_hour", "transaction_day", "transaction_month", "transaction_year",
                    "transaction_dayofweek", "transaction_weekend"]


def calendar_features(df: DataFrame, time_col: str = "TransactionStartTime") -> DataFrame:
    """Append the six calendar features of a parsed UTC time column."""
    return df.withColumns(calendar_columns(F.col(time_col)))


def aggregate_exprs(amount: str = "Amount", value: str = "Value", txn_id: str = "TransactionId") -> list[Column]:
    """The ten customer aggregates as aggregate expressions (NaN must already be null)."""
    a, v = F.col(amount), F.col(value)
    return [
        F.coalesce(F.sum(a), F.lit(0.0)).alias("total_transaction_amount"),
        F.avg(a).alias("avg_transaction_amount"),
        F.stddev_samp(a).alias("std_transaction_amount"),
        F.count(a).alias("transaction_count"),
        F.min(a).alias("Amount_min"),
        F.max(a).alias("Amount_max"),
        F.coalesce(F.sum(v), F.lit(0.0)).alias("Value_sum"),
        F.avg(v).alias("Value_mean"),
        F.stddev_samp(v).alias("Value_std"),
        F.count(F.col(txn_id)).alias("transaction_frequency"),
    ]


def customer_aggregates(df: DataFrame, key: str = "CustomerId") -> DataFrame:
    """One row per non-null customer with the ten transaction aggregates."""
    return df.where(F.col(key).isNotNull()).groupBy(key).agg(*aggregate_exprs())


def _checkpointed(df: DataFrame) -> DataFrame:
    """Materialise ``df`` in the shared checkpoint folder (lineage cut, reusable)."""
    from riskline.session import ensure_checkpoint_dir
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def _with_recency(per_key: DataFrame, key: str, snapshot: Column | None) -> DataFrame:
    """Recency from ``_last_seen``; without an explicit snapshot the latest time of
    the whole table is used, taken from the per-key table (null key included)."""
    if snapshot is None:
        per_key = _checkpointed(per_key)
        snapshot = per_key.agg(F.max("_last_seen")).scalar()
    return per_key.where(F.col(key).isNotNull()).withColumn(
        "Recency", floor_days_between(snapshot, F.col("_last_seen")))


def rfm(df: DataFrame, snapshot=None, key: str = "CustomerId",
        time_col: str = "TransactionStartTime") -> DataFrame:
    """Recency, Frequency and Monetary per non-null customer.

    Recency is the floor of days from the customer's latest time to ``snapshot``
    (default: the latest time in the whole table); later rows are not filtered
    out, so an explicit snapshot can give negative recency.

    The per-customer table is aggregated once (rows with a null customer form
    one extra group so the table-wide latest time comes from the same pass) and
    checkpointed, so the transactions are scanned a single time.
    """
    base = df if snapshot is None else df.where(F.col(key).isNotNull())
    per_customer = base.groupBy(key).agg(
        F.max(time_col).alias("_last_seen"),
        F.count("TransactionId").alias("Frequency"),
        F.coalesce(F.sum("Amount"), F.lit(0.0)).alias("Monetary"))
    snap_col = None if snapshot is None else F.lit(snapshot).cast("timestamp")
    return _with_recency(per_customer, key, snap_col).select(key, *RFM_COLUMNS)


def customer_risk_features(df: DataFrame, key: str = "CustomerId",
                           time_col: str = "TransactionStartTime") -> DataFrame:
    """The ten aggregates and R, F, M from a single customer aggregation."""
    per_customer = df.groupBy(key).agg(*aggregate_exprs(), F.max(time_col).alias("_last_seen"))
    out = _with_recency(per_customer, key, None)
    return out.select(key, *AGGREGATE_COLUMNS, "Recency",
                      F.col("transaction_frequency").alias("Frequency"),
                      F.col("total_transaction_amount").alias("Monetary"))


def merge_deliveries(df: DataFrame, batch_col: str = "BatchId") -> DataFrame:
    """One row per record with ``deliveries``: rows equal in all columns but ``batch_col`` are one
    record, which keeps the least batch. Nulls equal nulls and NaN equals NaN."""
    record = [c for c in df.columns if c != batch_col]
    merged = df.groupBy(*record).agg(F.min(batch_col).alias(batch_col), F.count("*").alias("deliveries"))
    return merged.select(*df.columns, "deliveries")


def activity_gaps(df: DataFrame, key: str = "CustomerId", time_col: str = "TransactionStartTime") -> DataFrame:
    """Longest time between successive transactions per ``key``, in whole days; null below two distinct times.

    A gap within one day has no whole day, so only each day's first and last time are
    compared: a customer never brings more rows together than it has active days.
    """
    days = df.where(F.col(key).isNotNull() & F.col(time_col).isNotNull()).groupBy(key, utc_date(F.col(time_col)).alias("day")).agg(
        F.min(time_col).alias("first"), F.max(time_col).alias("last"))
    before = F.lag("last").over(Window.partitionBy(key).orderBy("day"))
    within = F.when(F.col("first") < F.col("last"), F.lit(0))
    gaps = days.withColumn("gap", F.greatest(floor_days_between(F.col("first"), before), within.cast("bigint")))
    found = gaps.groupBy(key).agg(F.max("gap").alias("longest_gap_days"))
    return df.where(F.col(key).isNotNull()).select(key).distinct().join(found, key, "left")


def history_features(df: DataFrame, key: str = "CustomerId", time_col: str = "TransactionStartTime",
                     amount: str = "Amount") -> DataFrame:
    """``df`` with what was known of the row's ``key`` before its time: sum, mean, sample deviation and
    number of amounts, and whole days since the last row.

    Only rows with a strictly earlier time count, so a model trained on these columns sees nothing of
    the future. Earlier hours enter as one summary each, and only the rows of one hour meet in a window:
    a very active customer is spread over many tasks. Rows without a key or time get nulls.
    """
    new = ["total_transaction_amount", "avg_transaction_amount", "std_transaction_amount", "transaction_count", "days_since_last"]
    known = F.col(key).isNotNull() & F.col(time_col).isNotNull()
    rows = df.where(known).withColumn("_at", F.unix_micros(time_col)).withColumn("_hour", F.floor(F.col("_at") / 3_600_000_000))
    hours = rows.groupBy(F.col(key).alias("_key"), F.col("_hour").alias("_of")).agg(
        F.count(amount).alias("n"), F.avg(amount).alias("mean"), F.coalesce(F.sum(amount), F.lit(0.0)).alias("s"),
        F.coalesce(F.var_pop(amount), F.lit(0.0)).alias("v"), F.max(time_col).alias("t"))
    so_far = Window.partitionBy("_key").orderBy("_of")
    earlier = so_far.rowsBetween(Window.unboundedPreceding, -1)
    # deviations are taken from the mean of the first hour with an amount, so that squares of large amounts don't cancel out
    hours = hours.withColumn("_base", F.first("mean", ignorenulls=True).over(so_far))
    off = F.coalesce(F.col("mean") - F.col("_base"), F.lit(0.0))
    sums = {"_n": F.col("n"), "_s": F.col("s"), "_d": F.col("n") * off, "_q": F.col("n") * (F.col("v") + off * off)}
    hours = hours.select("_key", "_of", "_base", F.max("t").over(earlier).alias("_last"),
                         *[F.coalesce(F.sum(c).over(earlier), F.lit(0)).alias(name) for name, c in sums.items()])
    both = rows.join(hours, (F.col(key) == F.col("_key")) & (F.col("_hour") == F.col("_of")))
    within = Window.partitionBy(key, "_hour").orderBy("_at").rangeBetween(Window.unboundedPreceding, -1)
    off = F.col(amount) - F.col("_base")
    count = F.col("_n") + F.count(amount).over(within)
    total, apart, squares = (F.col(name) + F.coalesce(F.sum(c).over(within), F.lit(0.0))
                             for name, c in (("_s", F.col(amount)), ("_d", off), ("_q", off * off)))
    both = both.select(*df.columns, count.alias("_n"), total.alias("_s"), apart.alias("_d"), squares.alias("_q"),
                       F.greatest("_last", F.max(time_col).over(within)).alias("_last"))
    n = F.col("_n")
    spread = F.sqrt(F.greatest(F.col("_q") - F.col("_d") * F.col("_d") / n, F.lit(0.0)) / (n - 1))
    values = [F.col("_s"), F.when(n > 0, F.col("_s") / n), F.when(n > 1, spread), n,
              floor_days_between(F.col(time_col), F.col("_last"))]
    found = both.select(*df.columns, *[v.alias(c) for v, c in zip(values, new)])
    kinds = ["double", "double", "double", "bigint", "bigint"]
    return found.union(df.where(~known).select(*df.columns, *[F.lit(None).cast(k).alias(c) for k, c in zip(kinds, new)]))


def enrich_transactions(df: DataFrame, key: str = "CustomerId", time_col: str = "TransactionStartTime",
                        customers: DataFrame | None = None) -> DataFrame:
    """Calendar features plus the columns of the row's customer (left join, row count kept).

    ``customers`` has one row per customer; by default it is ``customer_aggregates`` of ``df``.
    Pass a table read from storage where one customer may hold many rows: Spark splits a
    frequent key only when the other side is not an aggregate of the same stage. Rows with a
    null customer get nulls.
    """
    customers = customer_aggregates(df, key) if customers is None else customers
    return calendar_features(df, time_col).join(customers, on=key, how="left").select(
        *df.columns, *CALENDAR_COLUMNS, *[c for c in customers.columns if c != key])
