"""Sinks: whole-table overwrite writes, and intermediate tables in the work folder."""

from __future__ import annotations

from pyspark.sql import DataFrame

from riskline.session import fresh_work_path


def write_table(df: DataFrame, path: str, fmt: str = "parquet", partition_by: list[str] | None = None) -> str:
    """Write ``df`` to ``path``, replacing earlier output; a rerun rewrites it whole.

    CSV output carries a header and no index column, and keeps spaces around text.
    """
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    if fmt == "csv":
        writer.options(header=True, ignoreLeadingWhiteSpace=False, ignoreTrailingWhiteSpace=False).csv(path)
    else:
        writer.format(fmt).save(path)
    return path


def stored(df: DataFrame, *name: str) -> DataFrame:
    """``df`` written to a new folder below the shared work folder and read again.

    A join with the result knows its real size, so a small table is broadcast, and
    beside a large one adaptive execution can split the rows of a frequent key.
    """
    path = write_table(df, fresh_work_path(df.sparkSession, "tables", *name))
    return df.sparkSession.read.schema(df.schema).parquet(path)
