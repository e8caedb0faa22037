import re

import pytest
from pyspark.sql import functions as F
from samples import SCHEMA, documents, odd_texts

from riskline.llm.mixing import mix_counts, mix_documents


def plain_targets(sizes, weights, cap=3.0):
    """Share by weight; what is above a cap is shared again until no target is above."""
    names = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: weights[i % len(weights)] for i, s in enumerate(names)}
    target, rest = {}, sum(sizes.values())
    free = list(names)
    while free:
        unit = rest / sum(weight[s] for s in free)
        above = [s for s in free if unit * weight[s] > cap * sizes[s]]
        if not above:
            return target | {s: unit * weight[s] for s in free}
        target |= {s: cap * sizes[s] for s in above}
        rest -= sum(cap * sizes[s] for s in above)
        free = [s for s in free if s not in above]
    return target


def big(spark):
    """Sources of very different sizes, one of them null, one without words."""
    source = F.expr("CASE WHEN id % 50 = 0 THEN 'é' WHEN id % 50 = 1 THEN 'z' WHEN id % 50 < 4 THEN null "
                    "WHEN id % 50 = 4 THEN 'empty' WHEN id % 50 < 30 THEN 'Hot' ELSE 'b' END")
    text = F.when(F.col("id") % 50 != 4, F.repeat(F.lit("wörd x\t"), (F.col("id") % 13 + 1).cast("int")))
    return spark.range(8000).select(F.col("id").alias("doc_id"), text.alias("text"), F.lit("en").alias("lang"),
                                    source.alias("source"), F.lit(1).alias("rate"))


def test_targets_and_taken_words(spark):
    rows = mix_counts(big(spark)).collect()
    sizes, taken, targets = {}, {}, {}
    for r in rows:
        sizes[r.source] = sizes.get(r.source, 0) + r["size"]
        taken[r.source] = taken.get(r.source, 0) + r["size"] * r.copies
        targets[r.source] = r.target
        assert 0 <= r.copies <= 3
    want = plain_targets(sizes, (1, 2, 3))
    for s in sizes:
        assert targets[s] == pytest.approx(want[s])
        assert taken[s] == pytest.approx(want[s], rel=0.02, abs=1)
    assert sum(want.values()) == pytest.approx(sum(sizes.values()))


def test_reruns_agree_and_documents_follow_the_counts(spark):
    docs = big(spark)
    first = {r.doc_id: r.copies for r in mix_counts(docs).collect()}
    again = {r.doc_id: r.copies for r in mix_counts(docs.repartition(5)).collect()}
    assert first == again
    mixed = mix_documents(docs)
    assert mixed.columns == docs.columns
    got = {r.doc_id: r["count"] for r in mixed.groupBy("doc_id").count().collect()}
    assert got == {k: v for k, v in first.items() if v}


def test_odd_rows_and_empty_table(spark):
    texts = odd_texts()
    rows = mix_counts(documents(spark, texts)).collect()
    assert len(rows) == len(texts) + 2
    for r in rows:
        if r.doc_id is not None:
            assert r["size"] == len(re.findall(r"[^\x20\x09-\x0D]+", texts[r.doc_id] or ""))
    assert mix_counts(spark.createDataFrame([], SCHEMA)).count() == 0
    assert mix_documents(spark.createDataFrame([], SCHEMA)).count() == 0
