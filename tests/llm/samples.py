"""Small invented documents for the corpus operators, odd rows included."""

from __future__ import annotations

import random

from pyspark.sql import DataFrame, SparkSession

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
WORDS = "the of river stone Lantern éclair über niño walks quietly 7 don't (over) *** <b> re-read 東京 ßig".split()


def sentence(rng: random.Random, size: int) -> str:
    gaps = [" ", " ", " ", "  ", "\n", "\t", " \n\n"]
    return "".join(rng.choice(WORDS) + rng.choice(gaps) for _ in range(size))


def odd_texts(seed: int = 7, count: int = 40) -> list[str | None]:
    rng = random.Random(seed)
    texts: list[str | None] = [sentence(rng, rng.choice([1, 2, 3, 9, 10, 11, 40, 90])) for _ in range(count)]
    texts += [None, "", " ", "\n\n", "word", "two words", texts[5], texts[5], texts[6] + "x", "a\u00a0b c\x1cd e\x85f",
              "same line\n" * 30, "x" * 50_000, sentence(rng, 20_000), "éé\nÉÉ\néé", "\n lead\nlead\n lead\n"]
    return texts


def documents(spark: SparkSession, texts: list[str | None], **columns) -> DataFrame:
    """A documents table of these texts; the last row is there twice and one id is null."""
    rows = [(i, t, "en", f"src{i % 3}" if i % 7 else None, len(t or "")) for i, t in enumerate(texts)]
    rows += [rows[-1], (None, "an orphan text without an id", None, None, None)]
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


def by_id(df: DataFrame) -> dict:
    return {row["doc_id"]: row for row in df.collect()}
