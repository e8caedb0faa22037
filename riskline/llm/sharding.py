"""Shards along a Hilbert curve, so that a filter on any of several columns reads few files.

Each metadata column is cut into cells that hold about equal numbers of rows. The Hilbert
curve visits all combinations of cells and goes from each to a neighbouring one, so a run of
documents along it spans narrow ranges of every column at once. The runs are the shards.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from riskline.llm.texts import read_table, stored
from riskline.operators.ranks import running_totals

SHARDS = 16
#: Each dimension has two to this power of cells.
CELL_BITS = 4
DIMENSIONS = ("source", "lang", "size")


def curve_index(cells: list[Column], bits: int = CELL_BITS) -> Column:
    """Place of a combination of cell numbers on the Hilbert curve through all of them.

    Follows Skilling's transposition (2004): undo the turns of each level of the curve from the
    coarsest on, take the Gray code, then join the bits of all axes level by level.
    """
    turns = F.array(*[F.struct(F.lit(1 << b).alias("bit"), F.lit(i).alias("axis"))
                      for b in range(bits - 1, 0, -1) for i in range(len(cells))])

    def turned(at: Column, turn: Column) -> Column:
        low = turn["bit"] - 1
        own = F.get(at, turn["axis"])
        swapped = F.get(at, F.lit(0)).bitwiseXOR(own).bitwiseAND(low)
        flipped = F.transform(at, lambda v, i: F.when(i == 0, v.bitwiseXOR(low)).otherwise(v))
        exchanged = F.transform(at, lambda v, i: F.when((i == 0) != (i == turn["axis"]), v.bitwiseXOR(swapped)).otherwise(v))
        return F.when(own.bitwiseAND(turn["bit"]) != 0, flipped).otherwise(exchanged)

    def gray(at: Column) -> Column:
        summed = F.aggregate(at, F.expr("cast(array() as array<int>)"), lambda done, v: F.concat(
            done, F.array(v.bitwiseXOR(F.coalesce(F.get(done, F.size(done) - 1), F.lit(0))))))
        return F.transform(F.array(summed), lambda x: F.struct(x.alias("axes"), F.aggregate(
            F.array(*[F.lit(1 << b) for b in range(bits - 1, 0, -1)]), F.lit(0), lambda t, bit: F.when(
                F.get(x, F.lit(len(cells) - 1)).bitwiseAND(bit) != 0, t.bitwiseXOR(bit - 1)).otherwise(t)).alias("turn")))[0]

    def joined(code: Column) -> Column:
        places = F.array(*[F.struct(F.lit(1 << b).alias("bit"), F.lit(i).alias("axis"))
                           for b in range(bits - 1, -1, -1) for i in range(len(cells))])
        return F.aggregate(places, F.lit(0).cast("long"), lambda index, p: index * 2 + F.when(
            F.get(code["axes"], p["axis"]).bitwiseXOR(code["turn"]).bitwiseAND(p["bit"]) != 0, 1).otherwise(0))

    at = F.aggregate(turns, F.array(*[c.cast("int") for c in cells]), turned)
    return F.transform(F.array(gray(at)), joined)[0]


def cell_starts(rows: DataFrame, column: str, cells: int) -> list:
    """The least value of each cell of ``column``, when its values in order are cut at equal shares of rows.

    At most ``cells`` values; a frequent value fills several cells, which then stay empty.
    """
    values = rows.where(F.col(column).isNotNull()).groupBy(F.col(column).alias("value")).agg(F.count("*").alias("rows"))
    placed = running_totals(values, ["value"], "rows")
    total = placed.agg(F.sum("rows")).first()[0] or 1
    cell = F.floor(F.col("before") * cells / total)
    return [r["value"] for r in placed.groupBy(cell.alias("cell")).agg(F.min("value").alias("value")).orderBy("cell").collect()]


def curve_shards(rows: DataFrame, dimensions: tuple[str, ...] = DIMENSIONS, key: tuple[str, ...] = ("doc_id",),
                 shards: int = SHARDS, bits: int = CELL_BITS) -> DataFrame:
    """``rows`` with ``shard`` (from 0) and ``slot``, the place in the shard (from 0, without gaps).

    Shards are runs along the Hilbert curve through the cells of ``dimensions`` whose row counts
    differ by one at most. Rows of one cell follow ``key``, which should tell rows apart. Nulls
    come first; rows that are alike in everything take neighbouring places in any order. With
    fewer rows than shards some shards are empty. Columns named like the new ones are replaced.
    """
    rows = rows.drop("shard", "slot")
    cells = []
    for name in dimensions:
        starts = cell_starts(rows, name, 1 << bits)
        above = [F.when(F.col(name) >= F.lit(start), 1).otherwise(0) for start in starts[1:]]
        cells.append(sum(above, F.lit(0)))
    placed = running_totals(rows.withColumn("_curve", curve_index(cells, bits)),
                            [F.asc_nulls_first(c) for c in ("_curve", *key)], before="_rank")
    total = rows.count()
    shard = F.floor(F.col("_rank") * shards / F.lit(max(total, 1)))
    first = F.ceil(F.col("shard") * F.lit(total) / shards)
    return (placed.withColumn("shard", shard.cast("int")).withColumn("slot", (F.col("_rank") - first).cast("long"))
            .drop("_curve", "_rank"))


def write_shards(docs: DataFrame, path: str, **options) -> None:
    """Write ``docs`` as Parquet below ``path``, one ``shard=N`` folder for each shard of ``curve_shards``.

    The rows are already in order, so each file holds one short run of the curve and its column
    statistics let readers skip it. Nothing may exist at ``path``.
    """
    curve_shards(docs, **options).write.partitionBy("shard").parquet(path)


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shard and place of every document, by source, language and size; equal texts of a cell stay together.

    Size is the number of UTF-8 bytes and one more; a null text has none.
    """
    text = F.coalesce("text", F.lit(""))
    rows = stored(read_table(spark, data_dir, "documents").select(
        "doc_id", "source", "lang", (F.octet_length(text) + 1).cast("long").alias("size"),
        F.crc32(text).alias("text_crc32")), "shard_rows")
    placed = curve_shards(rows, key=("text_crc32", "doc_id"))
    return placed.select("doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
                         F.lit(None).cast("int").alias("grown_shard"))
