"""Stream sources, idempotent batch sinks and read-back of the latest rows."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


#: Files are taken into one micro-batch up to this size, as each batch has costs of its own.
BATCH_BYTES = 1 << 30


def file_stream(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Parquet files read as a stream in file order; ``path`` is a folder or one file."""
    reader = spark.readStream.schema(schema).option("maxBytesPerTrigger", BATCH_BYTES)
    if path.endswith(".parquet") and not is_folder(spark, path):
        folder, name = os.path.split(path.rstrip("/"))
        return reader.option("pathGlobFilter", name).parquet(folder)
    return reader.parquet(path)


def is_folder(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hpath) and fs.getFileStatus(hpath).isDirectory())


def batch_writer(*targets: tuple[str, callable]):
    """foreachBatch function writing ``fn(batch)`` to ``path/batch_id=N`` per target."""
    def write(batch: DataFrame, batch_id: int) -> None:
        shared = len(targets) > 1
        if shared:
            batch.persist()
        try:
            for path, fn in targets:
                fn(batch).write.mode("overwrite").parquet(f"{path}/batch_id={batch_id}")
        finally:
            if shared:
                batch.unpersist()
    return write


def run_to_end(stream: DataFrame, writer, checkpoint: str, output_mode: str = "update"):
    """Process everything available now, then stop; resumes from ``checkpoint``.

    Returns the event-time watermark reached (ISO text), or None without one.
    """
    query = (stream.writeStream.outputMode(output_mode).foreachBatch(writer)
             .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    query.awaitTermination()
    if query.exception():
        raise RuntimeError(str(query.exception()))
    progress = query.lastProgress or {}
    return (progress.get("eventTime") or {}).get("watermark")


def read_log(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """All batches written under ``path`` (empty with ``schema`` when none yet)."""
    if not is_folder(spark, path):
        return spark.createDataFrame([], T.StructType(schema.fields + [T.StructField("batch_id", T.LongType())]))
    return spark.read.schema(T.StructType(schema.fields + [T.StructField("batch_id", T.LongType())])).parquet(path)


def _child_dirs(spark: SparkSession, path: str, prefix: str) -> list[str]:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(hpath):
        return []
    return [st.getPath().getName() for st in fs.listStatus(hpath)
            if st.isDirectory() and st.getPath().getName().startswith(prefix)]


def current_table(spark: SparkSession, path: str, schema: T.StructType, keys: list[str],
                  order: list[str] | None = None, compact_after: int = 50) -> DataFrame:
    """Latest row per key over the newest snapshot plus the batches written after it.

    When more than ``compact_after`` batches follow the newest snapshot, a new
    snapshot ``path_snapshots/upto=N`` is written first, so reads stay bounded by
    the number of keys rather than the length of the stream. Nothing is deleted.
    """
    snaps_root = path.rstrip("/") + "_snapshots"
    snaps = sorted(int(d.split("=", 1)[1]) for d in _child_dirs(spark, snaps_root, "upto="))
    upto = snaps[-1] if snaps else -1
    full = T.StructType(schema.fields + [T.StructField("batch_id", T.LongType())])
    batches = sorted(int(d.split("=", 1)[1]) for d in _child_dirs(spark, path, "batch_id="))
    pending = [b for b in batches if b > upto]
    log = read_log(spark, path, schema).where(F.col("batch_id") > upto)
    if upto >= 0:
        base = spark.read.schema(full).parquet(f"{snaps_root}/upto={upto}")
        log = base.unionByName(log)
    current = latest_per_key(log, keys, order, keep_batch=True)
    if len(pending) > compact_after:
        target = f"{snaps_root}/upto={pending[-1]}"
        current.write.mode("overwrite").parquet(target)
        current = spark.read.schema(full).parquet(target)
    return current.drop("batch_id")


def latest_per_key(log: DataFrame, keys: list[str], order: list[str] | None = None,
                   keep_batch: bool = False) -> DataFrame:
    """The row with the greatest (batch_id, *order) for each key."""
    value_cols = [c for c in log.columns if c not in keys and c != "batch_id"]
    if keep_batch:
        value_cols.append("batch_id")
    rank = F.struct(F.col("batch_id"), *[F.col(c) for c in (order or [])])
    picked = log.groupBy(*keys).agg(F.max_by(F.struct(*value_cols), rank).alias("_v"))
    return picked.select(*keys, *[F.col(f"_v.{c}").alias(c) for c in value_cols])
