"""The whole pipeline over small tables; all texts are invented."""

import random

import pytest
from samples import SCHEMA, documents, odd_texts

import corpus_pipeline
from riskline.llm.texts import stored


def tables(spark, folder, docs):
    docs.write.parquet(f"{folder}/documents.parquet")
    labels = [(i, i % 2, int(i % 10 == 3)) for i in range(300)]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    items = [(1, " ".join(f"question{i}" for i in range(20)))]
    spark.createDataFrame(items, "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")


def test_each_stage_takes_effect(spark, tmp_path):
    rng = random.Random(4)
    words = [f"{a}{b}" for a in "ka lo mi nu re so ti va".split() for b in "ran del mot pir sul tek".split()]
    texts = [" ".join(rng.choice(words) for _ in range(60)) for _ in range(300)]
    for i in range(3, 300, 10):
        texts[i] += " you moron"
    texts[10] = texts[11]
    texts[20] += " " + " ".join(f"Question{i}," for i in range(5, 17))
    texts[30] += " write to made.up@example.com"
    docs = documents(spark, texts)
    tables(spark, tmp_path, docs)
    got, seen = {}, documents(spark, texts)
    for name, stage in corpus_pipeline.STAGES:
        before, seen = seen, stored(stage(spark, seen, str(tmp_path)), name)
        assert seen.columns == before.columns
        got[name] = {r.doc_id for r in seen.collect()}
    everyone, toxic = {*range(300), None}, set(range(3, 300, 10))
    assert got["toxicity"] == everyone - toxic
    assert got["near_duplicates"] == everyone - toxic - {11}
    assert got["benchmark_decontamination"] == got["personal_data"] == everyone - toxic - {11, 20}
    assert seen.where("text LIKE '%@%'").count() == 0 or 30 not in got["source_mix"]


@pytest.mark.parametrize("rows", ["odd", "none"])
def test_odd_rows_and_no_rows(spark, tmp_path, rows):
    docs = documents(spark, odd_texts()) if rows == "odd" else spark.createDataFrame([], SCHEMA)
    tables(spark, tmp_path, docs.selectExpr("*", "1 AS copies", "'x' AS source_size", "2 AS row"))
    out = corpus_pipeline.run(spark, str(tmp_path))
    assert (out.count() > 0) == (rows == "odd")
