"""Prepare a training corpus from raw documents, stage by stage.

Toxic documents, near-duplicates and documents with benchmark passages go, personal
data is replaced, and the sources of what is left are mixed to their target weights.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskline.llm.decontamination import drop_contaminated
from riskline.llm.mixing import mix_documents
from riskline.llm.privacy import sanitise
from riskline.llm.simhash import near_duplicate_groups
from riskline.llm.texts import read_table, stored
from riskline.llm.toxicity import score_toxicity, train_on_labels

Stage = Callable[[SparkSession, DataFrame, str], DataFrame]


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents not judged toxic; without text or evidence a document stays."""
    model = train_on_labels(docs, read_table(spark, data_dir, "labels"))
    rows = docs.select(F.struct(*docs.columns).alias("row"), "text")
    return score_toxicity(rows, model, drop_text=True).where("predicted = 0").select("row.*")


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The document with the least id of each near-duplicate group.

    Rows that repeat an id are one document; rows without an id cannot be told apart and stay.
    """
    groups = near_duplicate_groups(docs)
    first = groups.where(F.col("doc_id") == F.col("component_id")).select("doc_id").distinct()
    named = docs.where("doc_id is not null").join(first, "doc_id", "left_semi").dropDuplicates(["doc_id"])
    return named.select(docs.columns).union(docs.where("doc_id is null"))


def drop_benchmark_passages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that hold no window of a benchmark item."""
    return drop_contaminated(docs, read_table(spark, data_dir, "benchmark"))


def replace_personal_data(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Every document, with personal data replaced by its kind and the length brought up to date."""
    clean = sanitise(docs)
    if "n_chars" not in docs.columns:
        return clean
    length = F.when(F.col("text").isNotNull(), F.length("text")).otherwise(F.col("n_chars"))
    return clean.withColumn("n_chars", length.cast(docs.schema["n_chars"].dataType))


def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The mixed corpus: documents as often as their source's target asks for."""
    return mix_documents(docs)


STAGES: list[tuple[str, Stage]] = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("benchmark_decontamination", drop_benchmark_passages),
    ("personal_data", replace_personal_data),
    ("source_mix", mix_sources),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the documents of a data folder, each written and read again."""
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, data_dir), name)
    return docs
