"""Mixing sources to target weights.

Each source's size in words and its weight give a repetition rate. A document is
taken ``floor(rate)`` times, and once more if a seeded hash of it falls below the
rate's fraction.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from riskline.llm.texts import read_table, stored

WEIGHTS = (1, 2, 3)
MAX_REPEATS = 3.0
#: Seeds tried for each source; the one whose draw comes nearest the target is used.
SEEDS = 32


def word_count(text: str) -> Column:
    """Words of a text that end at ASCII white space; none for null."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def _draw(key: str, seed: Column | int) -> Column:
    """A number from 0 up to 1 that depends on the document and the seed alone."""
    return F.pmod(F.xxhash64(F.lit("mix"), F.col(key), F.lit(seed) if isinstance(seed, int) else seed),
                  F.lit(1 << 40)) / float(1 << 40)


def _numbered(sources: DataFrame) -> DataFrame:
    """``sources`` with ``place``, their number in code-point order, null last."""
    ordered = stored(sources.orderBy(F.asc_nulls_last("source")).withColumn("_at", F.monotonically_increasing_id()),
                     "sources")
    # the upper bits of the id are the partition, the lower ones the row in it
    part = F.shiftright("_at", 33)
    before, offsets = 0, []
    for row in ordered.groupBy(part.alias("part")).count().orderBy("part").collect():
        offsets += [F.lit(row["part"]), F.lit(before)]
        before += row["count"]
    if not offsets:
        return ordered.withColumn("place", F.lit(0).cast("long")).drop("_at")
    place = F.create_map(*offsets)[part] + F.col("_at").bitwiseAND(F.lit((1 << 33) - 1))
    return ordered.withColumn("place", place.cast("long")).drop("_at")


def source_targets(sources: DataFrame, weight: Column, max_repeats: float = MAX_REPEATS) -> DataFrame:
    """``sources`` (``source``, ``source_size``) with ``target``, their share of all words by ``weight``.

    No target exceeds ``max_repeats`` times its source's size; what is over goes to the other
    sources by weight, again and again until none is above. A source without words gets
    a target of zero.
    """
    sized = sources.withColumn("_w", weight.cast("double")).withColumn("_cap", F.col("source_size") * max_repeats)
    level, full = 0.0, -1
    while True:
        above = F.col("_cap") <= F.col("_w") * level
        total, capped, weights, number = sized.agg(
            F.sum("source_size"), F.sum(F.when(above, F.col("_cap")).otherwise(0.0)),
            F.sum(F.when(above, 0.0).otherwise(F.col("_w"))), F.count(F.when(above, 1))).first()
        if number == full or not weights:
            break
        level, full = ((total or 0) - capped) / weights, number
    target = F.least(F.col("_cap"), F.col("_w") * level)
    return sized.withColumn("target", target).drop("_w", "_cap")


def mixing_rates(sizes: DataFrame, weights: tuple[float, ...] = WEIGHTS,
                 max_repeats: float = MAX_REPEATS) -> DataFrame:
    """Per source of ``sizes`` (``doc_id``, ``source``, ``size``): its size, target, repetition rate and seed.

    Sources in code-point order, null last, get ``weights`` in turn. Of ``SEEDS`` seeds each
    source uses the one whose draw comes nearest its target.
    """
    sources = _numbered(sizes.groupBy("source").agg(F.sum("size").alias("source_size")))
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), (F.col("place") % len(weights) + 1).cast("int"))
    rate = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    rates = stored(source_targets(sources, weight, max_repeats).drop("place").withColumn("rate", rate), "rates")
    drawn = [F.sum(F.when(_draw("doc_id", s) < F.col("rate") - F.floor("rate"), F.col("size")).otherwise(0))
             for s in range(SEEDS)]
    off = [F.struct(F.abs(F.floor("rate") * F.col("source_size") + total - F.col("target")).alias("off"),
                    F.lit(s).alias("seed")) for s, total in enumerate(drawn)]
    keys = ["source", "source_size", "target", "rate"]
    seeds = _with_rates(sizes, rates).groupBy(*keys).agg(F.least(*off)["seed"].alias("seed"))
    return stored(seeds, "rates")


def _with_rates(rows: DataFrame, rates: DataFrame) -> DataFrame:
    """``rows`` with the columns of their source's rates; null is a source like any other."""
    rates = rates.withColumnRenamed("source", "_source")
    return rows.join(rates, F.col("source").eqNullSafe(F.col("_source"))).drop("_source")


def _copies() -> Column:
    extra = _draw("doc_id", F.col("seed")) < F.col("rate") - F.floor("rate")
    return F.floor("rate") + extra.cast("long")


def _sizes(docs: DataFrame, doc_id: str, text: str, source: str) -> DataFrame:
    return stored(docs.select(F.col(doc_id).alias("doc_id"), F.col(source).alias("source"),
                              word_count(text).alias("size")), "sizes")


def mix_counts(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", source: str = "source",
               **options) -> DataFrame:
    """How often the mix takes each row: ``doc_id``, ``source``, ``size``, ``source_size``, ``target``, ``copies``.

    The number of copies depends on id, source and rate alone, so reruns agree and rows
    that repeat a document are drawn alike. Rows without text have size zero and follow
    their source's rate; a source without any words is not taken.
    """
    sizes = _sizes(docs, doc_id, text, source)
    return _with_rates(sizes, mixing_rates(sizes, **options)).withColumn("copies", _copies()).drop("rate", "seed")


def mix_documents(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", source: str = "source",
                  **options) -> DataFrame:
    """The mixed corpus: each row of ``docs`` as often as ``mix_counts`` says, columns as given."""
    rates = mixing_rates(_sizes(docs, doc_id, text, source), **options)
    rows = docs.select(F.struct(*docs.columns).alias("row"), F.col(doc_id).alias("doc_id"), F.col(source).alias("source"))
    return (_with_rates(rows, rates).select("row", _copies().alias("copies")).where("copies > 0")
            .select("row", F.explode(F.sequence(F.lit(1), F.col("copies").cast("int")))).select("row.*"))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words that the mix takes of every document, with its source's size and target."""
    mixed = mix_counts(read_table(spark, data_dir, "documents"))
    return mixed.select("doc_id", "size", "source_size", "target",
                        (F.col("size") * F.col("copies")).alias("taken"), "source", "copies")
