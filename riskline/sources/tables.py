"""Table readers with declared schemas (no type inference)."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from riskline.functions.numeric import nan_to_null
from riskline.functions.time import parse_utc_time
from riskline.sources.schema import (
    BATCH_REQUEST_SCHEMA,
    RAW_TRANSACTION_SCHEMA,
    SCORE_REQUEST_SCHEMA,
)


def table_path(data_dir: str, name: str) -> str:
    """Location of table ``name`` (a Parquet folder or file) below ``data_dir``."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def _read_declared(spark: SparkSession, path: str, schema: T.StructType, fmt: str) -> DataFrame:
    if fmt == "csv":
        reader = spark.read.schema(schema).option("header", True).option("enforceSchema", False)
        try:
            return reader.csv(path)
        except AnalysisException as exc:
            raise FileNotFoundError(f"cannot read {path}: {exc}") from exc
    try:
        stored = spark.read.parquet(path)
    except AnalysisException as exc:
        raise FileNotFoundError(f"cannot read {path}: {exc}") from exc
    stored_types = {f.name: f.dataType for f in stored.schema.fields}
    problems = []
    for field in schema.fields:
        found = stored_types.get(field.name)
        if found is None:
            problems.append(f"missing column {field.name}")
        elif found != field.dataType and not (
                isinstance(field.dataType, T.TimestampType) and isinstance(found, T.TimestampNTZType)):
            problems.append(f"{field.name} is {found.simpleString()}, expected {field.dataType.simpleString()}")
    extra = sorted(set(stored_types) - set(schema.fieldNames()))
    if extra:
        problems.append(f"unexpected columns {extra}")
    if problems:
        raise ValueError(f"{path} does not match the declared schema: " + "; ".join(problems))
    return stored.select(*schema.fieldNames())


def read_raw_transactions(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """Raw transactions exactly as exported: 16 columns, start time still text."""
    return _read_declared(spark, path, RAW_TRANSACTION_SCHEMA, fmt)


def load_transactions(raw: DataFrame) -> DataFrame:
    """Typed transactions: NaN amounts become null, the start time a UTC timestamp.

    Text columns are kept exactly (no trimming or case change); row order and
    repeats are untouched.
    """
    return raw.withColumns({
        "Amount": nan_to_null(F.col("Amount")),
        "Value": nan_to_null(F.col("Value")),
        "TransactionStartTime": parse_utc_time(F.col("TransactionStartTime")),
    })


def unparsed_time_report(raw: DataFrame) -> DataFrame:
    """One row: rows, time values present, and present values that did not parse."""
    text = F.col("TransactionStartTime")
    parsed = parse_utc_time(text)
    return raw.agg(
        F.count(F.lit(1)).alias("rows"),
        F.count(text).alias("time_values"),
        F.count_if(text.isNotNull() & parsed.isNull()).alias("unparsed_times"),
    )


def read_score_requests(spark: SparkSession, path: str) -> DataFrame:
    """Single scoring requests: id, receive and send times, customer, JSON payload."""
    return _read_declared(spark, path, SCORE_REQUEST_SCHEMA, "parquet")


def read_batch_requests(spark: SparkSession, path: str) -> DataFrame:
    """Batch scoring calls: id, receive time, caller, JSON array payload."""
    return _read_declared(spark, path, BATCH_REQUEST_SCHEMA, "parquet")


def input_fingerprint(spark: SparkSession, path: str) -> str:
    """Short hash of a table's location, total size and latest modification time.

    Derived outputs (labelled tables, fitted models) are stored under this key,
    so new or changed input files lead to fresh outputs.
    """
    import hashlib
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    size, mtime = 0, 0
    if fs.exists(hpath):
        files = fs.listFiles(hpath, True)
        while files.hasNext():
            st = files.next()
            size += st.getLen()
            mtime = max(mtime, st.getModificationTime())
    return hashlib.sha1(f"{path}|{size}|{mtime}".encode()).hexdigest()[:16]


def table_written(spark: SparkSession, path: str) -> bool:
    """True when a completed write (its ``_SUCCESS`` marker) exists at ``path``."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path.rstrip("/") + "/_SUCCESS")
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hpath))
