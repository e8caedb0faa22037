import zlib

import pytest
from pyspark.sql import functions as F
from samples import SCHEMA, documents, odd_texts

from riskline.llm.sharding import curve_index, curve_shards, document_shards, write_shards


@pytest.mark.parametrize("axes, bits", [(1, 3), (2, 4), (3, 3), (4, 2)])
def test_curve_visits_every_cell_and_moves_one_step_at_a_time(spark, axes, bits):
    side = 1 << bits
    cells = [(F.floor(F.col("id") / side**i) % side).cast("int").alias(f"c{i}") for i in range(axes)]
    path = spark.range(side**axes).select(curve_index(cells, bits).alias("at"), F.array(*cells).alias("cell")).orderBy("at").collect()
    assert [r["at"] for r in path] == list(range(side**axes))
    assert all(sum(abs(x - y) for x, y in zip(a["cell"], b["cell"])) == 1 for a, b in zip(path, path[1:]))


def test_shards_are_even_and_narrow_in_every_dimension(spark, tmp_path):
    hot = F.when(F.col("id") % 3 == 0, 50).otherwise(F.col("id") * 7919 % 100)
    rows = spark.range(6400).select(F.col("id").alias("doc_id"), hot.alias("day"), (F.col("id") * 104729 % 97).alias("size"),
                                    F.lit(-1).alias("slot"))
    path = str(tmp_path / "shards")
    write_shards(rows, path, dimensions=("day", "size"), shards=64)
    ranges = spark.read.parquet(path).groupBy("shard").agg(
        F.count("*").alias("rows"), F.count_distinct("slot").alias("slots"), F.min("slot").alias("first"),
        F.max("slot").alias("last"), *[f(c).alias(f"{f.__name__}_{c}") for f in (F.min, F.max) for c in ("day", "size")]).collect()
    assert len(ranges) == 64
    assert all((r["rows"], r["slots"], r["first"], r["last"]) == (100, 100, 0, 99) for r in ranges)
    for column, value in (("day", 20), ("size", 60)):
        assert sum(r[f"min_{column}"] <= value <= r[f"max_{column}"] for r in ranges) < 64 / 3


def test_odd_documents(spark, tmp_path):
    texts = odd_texts()
    documents(spark, texts).write.parquet(str(tmp_path / "documents.parquet"))
    rows = document_shards(spark, str(tmp_path)).collect()
    assert len(rows) == len(texts) + 2
    counts = [sum(r["shard"] == s for r in rows) for s in range(16)]
    assert max(counts) - min(counts) <= 1 and sum(counts) == len(rows)
    for s in range(16):
        assert sorted(r["slot"] for r in rows if r["shard"] == s) == list(range(counts[s]))
    for r in rows:
        if r["doc_id"] is not None:
            raw = (texts[r["doc_id"]] or "").encode()
            assert (r["size"], r["text_crc32"]) == (len(raw) + 1, zlib.crc32(raw))


def test_few_rows_and_empty_table(spark):
    rows = spark.createDataFrame([(i, "t", None, None, None) for i in range(3)], SCHEMA)
    got = curve_shards(rows, dimensions=("source", "lang", "n_chars"), shards=8).collect()
    assert len({r["shard"] for r in got}) == 3 and {r["slot"] for r in got} == {0}
    assert curve_shards(rows.limit(0), dimensions=("source", "n_chars")).count() == 0
