"""Shared helpers: Arrow batches of whole texts, word positions and rolling hashes.

Texts are read straight from Arrow's UTF-8 buffers, a few megabytes at a time,
so memory does not depend on the number of rows in a batch.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from riskline.session import fresh_work_path

#: Bytes of text handled at once; a longer text is handled whole, alone.
CHUNK_BYTES = 2 << 20


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """One table of a data folder."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written to a new folder below the shared work folder and read again.

    Cuts lineage, survives lost executors, and gives the optimizer the real size.
    """
    path = fresh_work_path(df.sparkSession, "llm", name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def text_slices(batch: pa.RecordBatch, column: int, limit: int = CHUNK_BYTES) -> Iterator[pa.RecordBatch]:
    """Slices of ``batch`` whose texts hold about ``limit`` bytes each."""
    if batch.num_rows == 0:
        return
    _, offsets = utf8_buffer(batch.column(column))
    start = 0
    while start < batch.num_rows:
        end = int(np.searchsorted(offsets, offsets[start] + limit, side="right")) - 1
        end = min(max(end, start + 1), batch.num_rows)
        yield batch.slice(start, end - start)
        start = end


def map_texts(df: DataFrame, added: str, compute: Callable[[pa.RecordBatch, pa.Array], dict],
              text: str = "text", drop_text: bool = False, limit: int = CHUNK_BYTES) -> DataFrame:
    """``df`` with the columns of the DDL string ``added``, computed from the column ``text``.

    ``compute`` gets a slice of rows and its texts (null as the empty string) and
    returns the new columns by name. An input column named like a new one, in
    either case of letters, is replaced.
    """
    fields = StructType.fromDDL(added).fields
    new = {f.name.lower() for f in fields}
    at = next(i for i, c in enumerate(df.columns) if c.lower() == text.lower())
    kept = [i for i, f in enumerate(df.schema) if f.name.lower() not in new and not (drop_text and i == at)]
    schema = StructType([df.schema[i] for i in kept] + fields)
    names = schema.names

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch, at, limit):
                values = compute(part, part.column(at).fill_null(""))
                columns = [part.column(i) for i in kept]
                columns += [v if isinstance(v := values[f.name], pa.Array) else pa.array(v) for f in fields]
                yield pa.RecordBatch.from_arrays(columns, names=names)

    return df.mapInArrow(run, schema)


def utf8_buffer(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes behind a string array and its row offsets into them, without a copy."""
    _, offsets, data = texts.buffers()
    kind = np.int64 if pa.types.is_large_string(texts.type) else np.int32
    rows = np.frombuffer(offsets, kind)[texts.offset:texts.offset + len(texts) + 1].astype(np.int64)
    raw = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    return raw[rows[0]:rows[-1]], rows - rows[0]


def _byte_table(separators: str) -> np.ndarray:
    table = np.ones(256, bool)
    table[[ord(c) for c in separators]] = False
    return table


#: Bytes that belong to words ended by ASCII white space (a UTF-8 byte of 128 or more always does).
SPACED = _byte_table(" \t\n\v\f\r")
#: Bytes of words made of ASCII letters, digits and everything beyond ASCII.
ALNUM = np.array([b >= 128 or chr(b).isalnum() for b in range(256)])
_LOWER = np.array([b + 32 if 65 <= b <= 90 else b for b in range(256)], np.uint8)


class Words:
    """The words of a slice of texts, joined by single spaces in ``buffer``.

    Word ``i`` is ``buffer[start[i]:end[i]]``; those of row ``r`` are numbered
    from ``first[r]`` to ``first[r + 1]``. Words ``i`` to ``j`` of one row, with one
    space between each two, are therefore ``buffer[start[i]:end[j]]``.
    """

    def __init__(self, texts: pa.Array, kind: np.ndarray, lower: bool = True) -> None:
        data, rows = utf8_buffer(texts)
        inside = kind[data]
        begins, ends = inside.copy(), inside.copy()
        begins[1:] &= ~inside[:-1]
        ends[:-1] &= ~inside[1:]
        edges = rows[:-1][rows[:-1] < rows[1:]]
        begins[edges] = inside[edges]
        lasts = rows[1:][rows[:-1] < rows[1:]] - 1
        ends[lasts] = inside[lasts]
        source = np.flatnonzero(begins)
        self.length = np.flatnonzero(ends) + 1 - source
        self.source = source
        self.first = np.searchsorted(source, rows)
        number = np.arange(len(source))
        self.start = np.cumsum(self.length) - self.length + number
        self.end = self.start + self.length
        self.buffer = np.full(int(self.end[-1]) if len(source) else 0, 32, np.uint8)
        chars = data[inside]
        self.buffer[np.arange(len(chars)) + np.repeat(number, self.length)] = _LOWER[chars] if lower else chars

    def __len__(self) -> int:
        return len(self.start)

    @property
    def count(self) -> np.ndarray:
        """Words of each row."""
        return np.diff(self.first)

    def row(self) -> np.ndarray:
        """The row of each word."""
        return np.repeat(np.arange(len(self.first) - 1), self.count)

    def windows(self, size: int) -> np.ndarray:
        """Numbers of the words that start ``size`` consecutive words of one row."""
        last = np.repeat(self.first[1:], self.count) - size
        number = np.arange(len(self.start))
        return number[number <= last]

    def hashes(self) -> np.ndarray:
        """A 64-bit hash of each word's bytes."""
        return range_hashes(BYTE_VALUES[self.buffer], self.start, self.end)


_BASE = 0x9E3779B97F4A7C15
BYTE_VALUES = np.random.default_rng(20240229).integers(1, 2**64, 256, dtype=np.uint64)
_powers = {"up": np.ones(1, np.uint64), "down": np.ones(1, np.uint64)}


def _power(kind: str, size: int) -> np.ndarray:
    """Powers of the hash base (or of its inverse modulo 2**64), kept and doubled as needed."""
    have = _powers[kind]
    base = _BASE if kind == "up" else pow(_BASE, -1, 2**64)
    while len(have) < size:
        have = np.concatenate([have, have * np.uint64(pow(base, len(have), 2**64))])
    _powers[kind] = have
    return have


def range_hashes(values: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """Rolling hashes of ``values[start:end]`` for many ranges, from one running sum.

    Equal ranges of values get equal hashes wherever they stand.
    """
    total = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values * _power("up", len(values))[:len(values)], out=total[1:])
    hashes = (total[end] - total[start]) * _power("down", len(values) + 1)[start]
    hashes ^= hashes >> np.uint64(32)
    hashes *= np.uint64(0xD6E8FEB86659FD93)
    return hashes ^ (hashes >> np.uint64(29))


def row_sums(values: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Sums of ``values`` between neighbouring offsets, zero for empty ranges."""
    total = np.concatenate([np.zeros(1, np.int64), np.cumsum(values, dtype=np.int64)])
    return total[first[1:]] - total[first[:-1]]


def count_kind(spans: str, kind: str) -> Column:
    """How many of the structs in the array ``spans`` are of one ``kind``."""
    return F.size(F.filter(spans, lambda span: span["kind"] == kind)).cast("long")
