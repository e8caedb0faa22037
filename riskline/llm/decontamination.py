"""Benchmark decontamination: find training texts that hold passages of test items.

The windows of normalised test words are hashed into a set that every executor
gets; the windows of each training text are looked up in it, hits are verified
byte by byte, and the words they cover (or whole texts) can be removed.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskline.llm.texts import ALNUM, Words, map_texts, range_hashes, read_table, stored

WINDOW = 10
#: Bytes of test texts whose windows are broadcast at once; more are scanned block by block.
BLOCK_BYTES = 8 << 20
HITS = "array<struct<item:string,start:bigint,end:bigint>>"


class WindowIndex:
    """The distinct windows of a block of test items, by length, with the items that hold them."""

    def __init__(self, items: Iterable[tuple[str | None, str | None]], window: int = WINDOW) -> None:
        rows = list(items)
        self.names = [name for name, _ in rows]
        words = Words(pa.array([text or "" for _, text in rows], pa.string()), ALNUM)
        self.text = words.buffer.tobytes()
        hashes, row, count = words.hashes(), words.row(), words.count
        self.by_size: dict[int, tuple[np.ndarray, ...]] = {}
        for size in sorted({min(int(n), window) for n in count if n}):
            starts = words.windows(size)
            if size < window:
                starts = starts[count[row[starts]] == size]
            keys = range_hashes(hashes, starts, starts + size)
            order = np.argsort(keys, kind="stable")
            distinct, first = np.unique(keys[order], return_index=True)
            starts = starts[order]
            self.by_size[size] = (distinct, np.append(first, len(starts)), row[starts],
                                  words.start[starts[first]], words.end[starts[first] + size - 1])

    def find(self, texts: pa.Array) -> tuple[Words, dict[int, dict[str | None, list[list[int]]]]]:
        """The words of the texts, and per row with hits the word ranges covered, by item."""
        words = Words(texts, ALNUM)
        hashes, row, text = words.hashes(), None, None
        found: dict[int, dict[str | None, list[list[int]]]] = {}
        for size, (keys, first, items, begin, end) in self.by_size.items():
            starts = words.windows(size)
            mine = range_hashes(hashes, starts, starts + size)
            at = np.minimum(np.searchsorted(keys, mine), len(keys) - 1)
            hit = np.flatnonzero(keys[at] == mine)
            if len(hit) and row is None:
                row, text = words.row(), words.buffer.tobytes()
            for s, k in zip(starts[hit].tolist(), at[hit].tolist()):
                if text[words.start[s]:words.end[s + size - 1]] != self.text[begin[k]:end[k]]:
                    continue
                r = int(row[s])
                s -= int(words.first[r])
                ranges = found.setdefault(r, {})
                for i in set(items[first[k]:first[k + 1]].tolist()):
                    mine_ranges = ranges.setdefault(self.names[i], [])
                    if mine_ranges and mine_ranges[-1][0] <= s <= mine_ranges[-1][1]:
                        mine_ranges[-1][1] = max(mine_ranges[-1][1], s + size)
                    else:
                        mine_ranges.append([s, s + size])
        return words, found


def _scanner(index) -> Callable[[pa.RecordBatch, pa.Array], dict]:
    def scan(_: pa.RecordBatch, texts: pa.Array) -> dict:
        words, found = index.value.find(texts)
        hits = [[{"item": item, "start": a, "end": b} for item, ranges in found[r].items() for a, b in ranges]
                if r in found else [] for r in range(len(texts))]
        kind = pa.list_(pa.struct([("item", pa.string()), ("start", pa.int64()), ("end", pa.int64())]))
        return {"n_words": words.count, "_found": pa.array(hits, kind)}
    return scan


def find_contamination(docs: DataFrame, items: DataFrame, text: str = "text", item_id: str = "item_id",
                       item_text: str = "text", window: int = WINDOW, drop_text: bool = False,
                       block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """``docs`` with ``n_words``, ``hits``, ``n_hit``, ``n_items``, ``items_sha256`` and ``contaminated``.

    Words are runs of ASCII letters and digits and of anything beyond ASCII, A-Z in lower
    case. A window is ``window`` consecutive words of an item, or all of a shorter item.
    ``hits`` lists ranges of word numbers by item. Null and empty texts have no words and
    no hits; an item without words matches nothing; items of one id count once, and an
    item without an id marks words but is not counted. Columns of ``docs`` named like the
    new ones are replaced.

    Test items of up to ``block_bytes`` are broadcast at once. Larger sets are dealt to blocks
    by hash and the texts scanned once per block, with a written table between two scans.
    """
    items = items.select(F.col(item_id).cast("string").alias("id"), F.col(item_text).alias("body"))
    size = items.agg(F.sum(F.octet_length("body"))).first()[0] or 0
    blocks = int(size // block_bytes) + 1
    spark, columns = docs.sparkSession, []
    for block in range(blocks):
        rows = items.where(F.pmod(F.xxhash64("id", "body"), F.lit(blocks)) == block).collect()
        index = spark.sparkContext.broadcast(WindowIndex([tuple(r) for r in rows], window))
        last = block == blocks - 1
        docs = map_texts(docs, f"n_words long, _found {HITS}", _scanner(index), text, drop_text and last)
        columns.append(f"_found_{block}")
        docs = docs.withColumnRenamed("_found", columns[-1])
        if not last:
            docs = stored(docs, "scanned")
    covered = "array_distinct(flatten(transform(hits, h -> sequence(h.start, h.end - 1))))"
    names = "array_sort(array_distinct(filter(transform(hits, h -> h.item), i -> i is not null)))"
    return (docs.withColumn("hits", F.concat(*columns)).drop(*columns)
            .withColumn("n_hit", F.expr(f"cast(size({covered}) as bigint)"))
            .withColumn("_items", F.expr(names))
            .withColumn("n_items", F.size("_items").cast("long"))
            .withColumn("items_sha256", F.sha2(F.array_join("_items", ","), 256)).drop("_items")
            .withColumn("contaminated", F.col("n_hit") > 0))


def drop_contaminated(docs: DataFrame, items: DataFrame, **options) -> DataFrame:
    """``docs`` without the rows that hold a window of a test item; columns as given."""
    marked = find_contamination(docs.withColumn("_row", F.struct(*docs.columns)), items, **options)
    return marked.where(~F.col("contaminated")).select("_row.*")


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of every document stands in the benchmark's items."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    found = find_contamination(docs, read_table(spark, data_dir, "benchmark"), drop_text=True)
    return found.select("doc_id", "n_words", "n_hit", "n_items", "items_sha256", "contaminated")
