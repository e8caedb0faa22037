"""Near-duplicates by SimHash: fingerprints of word shingles, linked within a few bits.

Fingerprints are embedded by the number of set bits in each of their 32 two-bit
segments. The Manhattan distance of two embeddings never exceeds the Hamming
distance of their fingerprints, so a range join on a grid over the embedding finds
every pair that can be close; the exact distance is checked on those only.
"""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskline.llm.components import connected_components
from riskline.llm.texts import SPACED, Words, map_texts, read_table
from riskline.session import ensure_checkpoint_dir

SHINGLE = 3
MAX_BITS = 2
#: Cells of the grid with more fingerprints than this are linked through shared neighbours instead of pairs.
DENSE_CELL = 32
#: For each byte, its bits spread over the eight bytes of a 64-bit word.
_SPREAD = np.array([sum(((b >> i) & 1) << (8 * i) for i in range(8)) for b in range(256)], np.uint64)


def fingerprints(texts: pa.Array, shingle: int = SHINGLE) -> np.ndarray:
    """SimHash of each text's word shingles: a bit is set where over half of the hashes have it."""
    words = Words(texts, SPACED)
    count, row = words.count, words.row()
    starts = words.windows(shingle)
    short = np.flatnonzero((count > 0) & (count < shingle))
    starts = np.sort(np.concatenate([starts, words.first[short]]))
    out = np.zeros(len(texts), np.uint64)
    if not len(starts):
        return out
    ends = words.end[np.minimum(starts + shingle, words.first[row[starts] + 1]) - 1]
    text, digest = words.buffer.tobytes(), xxhash.xxh64_intdigest
    hashes = np.array([digest(text[a:b], 42) for a, b in zip(words.start[starts].tolist(), ends.tolist())], np.uint64)
    owner = row[starts]
    first = np.flatnonzero(np.diff(owner, prepend=-1))
    # blocks of at most 255 hashes of one row, so that a byte can count their bits
    within = np.arange(len(owner)) - np.repeat(first, np.diff(np.append(first, len(owner))))
    blocks = np.flatnonzero(within % 255 == 0)
    counts = np.add.reduceat(_SPREAD[hashes.view(np.uint8).reshape(-1, 8)], blocks).view(np.uint8).reshape(-1, 64)
    rows = np.flatnonzero(np.diff(owner[blocks], prepend=-1))
    totals = np.add.reduceat(counts, rows, dtype=np.int64)
    number = np.diff(np.append(first, len(owner)))
    bits = 2 * totals > number[:, None]
    out[owner[first]] = np.packbits(bits, axis=1, bitorder="little").view(np.uint64)[:, 0]
    return out


def add_fingerprints(docs: DataFrame, text: str = "text", shingle: int = SHINGLE, drop_text: bool = False) -> DataFrame:
    """``docs`` with ``simhash``, the fingerprint as a ``long``; a text without words has zero."""
    return map_texts(docs, "simhash long", lambda _, texts: {"simhash": fingerprints(texts, shingle).view(np.int64)},
                     text, drop_text)


def close_fingerprints(distinct: DataFrame, max_bits: int = MAX_BITS, dense_cell: int = DENSE_CELL) -> DataFrame:
    """Edges ``a``, ``b`` that connect all fingerprints ``x`` within ``max_bits`` (1 or 2) bits, directly or not.

    The embedding's 32 counts form four axes of eight. Points within Manhattan distance 2
    agree on at least two axes, so the cells are the value pairs of every two axes.
    Fingerprints in a sparse cell are compared with each other. Those in a dense cell are
    linked through the values one bit away from them: two fingerprints within two bits
    share such a value, and no value has more than 65 fingerprints around it, so the work
    there is linear however many near copies a cell holds.
    """
    if max_bits not in (1, 2):
        raise ValueError("max_bits must be 1 or 2")
    # the count of a two-bit segment: its high bit where both are set, its low bit where one is
    high, odd = F.shiftrightunsigned("x", 1), F.lit(0x5555555555555555)
    both, one = F.col("x").bitwiseAND(high).bitwiseAND(odd), F.col("x").bitwiseXOR(high).bitwiseAND(odd)
    embedding = F.shiftleft(both, 1).bitwiseOR(one)
    axis = [F.shiftrightunsigned("e", 16 * i).bitwiseAND(F.lit(0xFFFF)) for i in range(4)]
    cells = [F.struct(F.lit(n).alias("pair"), (F.shiftleft(axis[i], 16) + axis[j]).alias("at"))
             for n, (i, j) in enumerate(combinations(range(4), 2))]
    points = distinct.select("x", embedding.alias("e")).select("x", F.explode(F.array(*cells)).alias("cell"))
    points = points.select("x", F.col("cell.pair").alias("pair"), F.col("cell.at").alias("at"))
    sizes = points.groupBy("pair", "at").count().where("count > 1")
    shared = points.join(sizes, ["pair", "at"]).checkpoint()
    sparse = shared.where(F.col("count") <= dense_cell)
    left, right = sparse.select("pair", "at", F.col("x").alias("a")), sparse.select("pair", "at", F.col("x").alias("b"))
    near = F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= max_bits
    pairs = left.join(right, ["pair", "at"]).where(F.col("a") < F.col("b")).where(near).select("a", "b")
    dense = shared.where(F.col("count") > dense_cell).select("x").distinct()
    if max_bits == 1:
        around = [F.col("x").bitwiseAND(F.lit(~(1 << i) if i < 63 else (1 << 63) - 1)) for i in range(64)]
        around = [F.struct(F.lit(i).alias("bit"), v.alias("v")) for i, v in enumerate(around)]
    else:
        flips = [1 << i if i < 63 else -(1 << 63) for i in range(64)]
        around = [F.struct(F.lit(0).alias("bit"), F.col("x").bitwiseXOR(F.lit(f)).alias("v")) for f in [0, *flips]]
    shares = dense.select("x", F.explode(F.array(*around)).alias("near")).select("x", "near.*")
    hubs = shares.groupBy("bit", "v").agg(F.collect_set("x").alias("xs")).where("size(xs) > 1")
    linked = hubs.select(F.array_min("xs").alias("a"), F.explode("xs").alias("b")).where("a <> b")
    return pairs.union(linked).distinct()


def near_duplicate_groups(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", shingle: int = SHINGLE,
                          max_bits: int = MAX_BITS) -> DataFrame:
    """``doc_id``, ``fingerprint`` (16 hex digits) and ``component_id`` of every row of ``docs``.

    Words end at ASCII white space, A-Z in lower case; a text of fewer words than a
    shingle is one shingle. Texts whose fingerprints differ in at most ``max_bits`` bits are
    linked, and ``component_id`` is the least ``doc_id`` reachable. Null, empty and blank texts
    have fingerprint zero and are linked like any other. Repeated rows stay repeated. Rows
    without an id belong to groups but never name one, unless no row of the group has an id.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    ids = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"))
    prints = add_fingerprints(ids, shingle=shingle, drop_text=True).checkpoint()
    distinct = prints.groupBy(F.col("simhash").alias("x")).agg(F.min("doc_id").alias("least")).checkpoint()
    roots = connected_components(close_fingerprints(distinct.select("x"), max_bits))
    classes = (distinct.join(roots, F.col("x") == F.col("node"), "left")
               .select("x", "least", F.coalesce("root", "x").alias("root")))
    firsts = classes.groupBy("root").agg(F.min("least").alias("component_id"))
    classes = classes.join(firsts, "root").select(F.col("x").alias("simhash"), "component_id")
    return prints.join(classes, "simhash").select(
        "doc_id", F.lpad(F.lower(F.hex("simhash")), 16, "0").alias("fingerprint"), "component_id")


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """SimHash fingerprint and near-duplicate group of every document."""
    return near_duplicate_groups(read_table(spark, data_dir, "documents"))
