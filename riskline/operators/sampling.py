"""Seeded, partition-independent splits, folds and class weights.

Membership is decided by a 64-bit hash of (seed, key), never by ``rand()`` or
row position, so a split is the same however the input is partitioned or
re-executed after a lost executor. Exact quotas ("the k smallest hashes")
need ranks; ranks are computed without a global sort into one partition:
rows are cut into hash-prefix buckets, bucket sizes are counted (a table of
at most classes x buckets rows), their running offsets are attached, and the
final ``row_number`` runs within one (class, bucket) at a time.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from riskline.functions.scalar import scalar_row


def seeded_hash(seed: int, *cols: Column) -> Column:
    """64-bit hash of the seed and the given columns (nulls hash deterministically)."""
    return F.xxhash64(F.lit(int(seed)), *cols)


def bucketed_rank(df: DataFrame, hash_col: str, partition_cols: list[str], tie_cols: list[str],
                  rows_per_bucket: int = 100_000, total_rows: int | None = None) -> DataFrame:
    """Add ``_rank`` (1-based) of each row by ``hash_col`` within ``partition_cols``.

    Ties in the hash are broken by ``tie_cols``. The number of hash-prefix
    buckets grows with the row count so each window stays near
    ``rows_per_bucket`` rows.
    """
    n = total_rows if total_rows is not None else df.count()
    bits = max(0, min(20, math.ceil(math.log2(max(1, n) / rows_per_bucket)))) if n > rows_per_bucket else 0
    # Arithmetic shift: bucket order follows the signed hash order used within buckets.
    bucket = (F.shiftright(F.col(hash_col), 64 - bits) if bits else F.lit(0)).cast("long")
    with_bucket = df.withColumn("_bucket", bucket)
    sizes = with_bucket.groupBy(*partition_cols, "_bucket").agg(F.count(F.lit(1)).alias("_bucket_rows"))
    before = Window.partitionBy(*partition_cols).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select(*partition_cols, "_bucket",
                           F.coalesce(F.sum("_bucket_rows").over(before), F.lit(0)).alias("_offset"))
    keys = partition_cols + ["_bucket"]
    # The offset table has at most (classes x 2^bits) rows, 2^20 at most.
    joined = with_bucket.join(F.broadcast(offsets) if bits <= 16 else offsets,
                              [with_bucket[k].eqNullSafe(offsets[k]) for k in keys], "inner")
    joined = joined.select(with_bucket["*"], offsets["_offset"])
    within = Window.partitionBy(*[F.col(k) for k in keys]).orderBy(F.col(hash_col), *[F.col(c) for c in tie_cols])
    return joined.withColumn("_rank", F.col("_offset") + F.row_number().over(within)).drop("_bucket", "_offset")


def group_split(df: DataFrame, group_col: str = "CustomerId", test_size: float = 0.2, seed: int = 42,
                split_col: str = "split") -> DataFrame:
    """Seeded split by group: exactly ceil(test_size x groups) groups go to test.

    A null key is one more group. Returns one row per group: key, split.
    """
    groups = df.select(group_col).distinct()
    n_groups = groups.count()
    n_test = math.ceil(test_size * n_groups)
    hashed = groups.withColumn("_h", seeded_hash(seed, F.col(group_col)))
    ranked = bucketed_rank(hashed, "_h", [], [group_col], total_rows=n_groups)
    return ranked.select(group_col, F.when(F.col("_rank") <= n_test, F.lit("test"))
                         .otherwise(F.lit("train")).alias(split_col))


def assign_group_split(df: DataFrame, group_col: str = "CustomerId", test_size: float = 0.2,
                       seed: int = 42, split_col: str = "split") -> DataFrame:
    """Attach the group split to every row (null keys join their own group)."""
    splits = group_split(df, group_col, test_size, seed, split_col)
    return df.join(splits, df[group_col].eqNullSafe(splits[group_col]), "left").drop(splits[group_col])


def _class_counts(df: DataFrame, label: str) -> dict:
    return {r[0]: r[1] for r in df.groupBy(label).count().collect()}


def stratified_split(df: DataFrame, label: str, test_size: float = 0.2, seed: int = 42,
                     split_col: str = "split", row_cols: list[str] | None = None) -> DataFrame:
    """Seeded row split keeping class shares: ceil(test_size x rows) test rows,
    each class within one row of its share (largest remainders get the extra)."""
    row_cols = row_cols or df.columns
    counts = _class_counts(df, label)
    n = sum(counts.values())
    n_test = math.ceil(test_size * n)
    quota = {k: math.floor(test_size * v) for k, v in counts.items()}
    order = sorted(counts, key=lambda k: (-(test_size * counts[k] - quota[k]), (k is None, k)))
    for k in order[: n_test - sum(quota.values())]:
        quota[k] += 1
    hashed = df.withColumn("_h", seeded_hash(seed, *[F.col(c) for c in row_cols]))
    ranked = bucketed_rank(hashed, "_h", [label], row_cols, total_rows=n)
    limit = F.lit(None).cast("long")
    for k, q in quota.items():
        cond = F.col(label).isNull() if k is None else (F.col(label) == F.lit(k))
        limit = F.when(cond, F.lit(q)).otherwise(limit)
    return ranked.withColumn(split_col, F.when(F.col("_rank") <= limit, F.lit("test"))
                             .otherwise(F.lit("train"))).drop("_h", "_rank")


def stratified_folds(df: DataFrame, label: str, k: int = 3, seed: int = 42, fold_col: str = "fold",
                     row_cols: list[str] | None = None) -> DataFrame:
    """Seeded fold in 0..k-1 per row; within a class fold sizes differ by at most one."""
    row_cols = row_cols or df.columns
    hashed = df.withColumn("_h", seeded_hash(seed + 1, *[F.col(c) for c in row_cols]))
    ranked = bucketed_rank(hashed, "_h", [label], row_cols)
    return ranked.withColumn(fold_col, ((F.col("_rank") - 1) % k).cast("int")).drop("_h", "_rank")


def balanced_weights(df: DataFrame, label: str) -> DataFrame:
    """Per class: rows and weight n / (classes x rows in class); null labels left out."""
    counts = df.where(F.col(label).isNotNull()).groupBy(label).agg(F.count(F.lit(1)).alias("rows"))
    totals = scalar_row(counts.agg(F.sum("rows").alias("n"), F.count(F.lit(1)).alias("c")))
    return counts.select(label, "rows", (totals["n"] / (totals["c"] * F.col("rows"))).alias("weight"))


def with_balanced_weight(df: DataFrame, label: str, weight_col: str = "weight") -> DataFrame:
    """Attach the class-balanced weight to every labelled row."""
    w = balanced_weights(df, label).select(label, F.col("weight").alias(weight_col))
    # At most one row per class.
    return df.join(F.broadcast(w), label, "inner")


def positive_class_weight(df: DataFrame, label: str) -> DataFrame:
    """negatives, positives and negatives / positives (1 when there are no positives)."""
    return df.agg(F.count_if(F.col(label) == 0).alias("negatives"),
                  F.count_if(F.col(label) == 1).alias("positives")).select(
        "negatives", "positives",
        F.when(F.col("positives") == 0, F.lit(1.0))
        .otherwise(F.col("negatives") / F.col("positives")).alias("scale_pos_weight"))


def split_summary(df: DataFrame, split_col: str = "split", group_col: str = "CustomerId") -> DataFrame:
    """Distinct non-null groups and rows on each side of a split."""
    return df.groupBy(split_col).agg(F.count_distinct(group_col).alias("customers"),
                                     F.count(F.lit(1)).alias("rows"))
