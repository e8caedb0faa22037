"""Declared schemas, table readers and sinks."""

from riskline.sources.schema import (
    BATCH_REQUEST_SCHEMA,
    RAW_TRANSACTION_SCHEMA,
    SCORE_REQUEST_SCHEMA,
    TRANSACTION_COLUMNS,
)
from riskline.sources.tables import (
    load_transactions,
    read_batch_requests,
    read_raw_transactions,
    read_score_requests,
    table_path,
)
from riskline.sources.sinks import write_table

__all__ = [
    "BATCH_REQUEST_SCHEMA",
    "RAW_TRANSACTION_SCHEMA",
    "SCORE_REQUEST_SCHEMA",
    "TRANSACTION_COLUMNS",
    "load_transactions",
    "read_batch_requests",
    "read_raw_transactions",
    "read_score_requests",
    "table_path",
    "write_table",
]
