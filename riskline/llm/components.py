"""Connected components of an edge table, by alternating large-star and small-star steps."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskline.session import ensure_checkpoint_dir


def _linked(edges: DataFrame, larger: bool) -> DataFrame:
    """One step: each node links its larger (or its not larger) neighbours to the least node around it."""
    both = edges.union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    if not larger:
        both = both.where("b < a")
    least = both.groupBy("a").agg(F.min("b").alias("m")).withColumn("m", F.least("a", "m"))
    if larger:
        step = both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b"))
    else:
        step = (both.join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b"))
                .union(least.select("a", F.col("m").alias("b"))))
    return step.where("a <> b").distinct()


def connected_components(edges: DataFrame) -> DataFrame:
    """``node`` and ``root`` for every node of ``edges`` (two ``long`` columns ``a`` and ``b``).

    ``root`` is the least node that can be reached. Loops and repeated edges are harmless;
    nodes without an edge to another are not returned. The steps end when the edges are
    stars around their roots; each is checkpointed, so a lost executor costs one step.
    """
    ensure_checkpoint_dir(edges.sparkSession)
    edges = edges.select("a", "b").where("a <> b").checkpoint()
    state = None
    while True:
        edges = _linked(_linked(edges, larger=True), larger=False).checkpoint()
        now = edges.agg(F.count("*"), F.expr("bit_xor(xxhash64(a, b))")).first()
        if now == state:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("root"))
        state = now
