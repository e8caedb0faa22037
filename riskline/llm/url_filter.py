"""URL filters: path and domain rules first, then a classifier of URL spelling.

The classifier is a logistic regression on hashed character n-grams of host and
path, trained from a small table of labelled URLs.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF, NGram, SQLTransformer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from riskline.llm.texts import read_table, stored

#: Verdict and rule: a host with its subdomains, and the start of the path.
RULES = (("block", "net/"), ("allow", "example.net/en/"), ("block", "example.com/de/"), ("allow", "org/fr/"))
#: Different labelled URLs that the classifier is fitted on, chosen by hash where there are more.
TRAINING_URLS = 20_000
SIZES = (3, 4)
FEATURES = 1 << 16
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def split_url(url: str | Column) -> tuple[Column, Column]:
    """Host, in lower case, and path of a URL; both empty for null and for text without ``://``."""
    pattern = r"(?s)^.*?://([^/?#]*)([^?#]*)"
    host, path = (F.coalesce(F.regexp_extract(url, pattern, i), F.lit("")) for i in (1, 2))
    return F.translate(host, _UPPER, _LOWER), path


def matching_rule(host: Column, path: Column, rules: tuple[tuple[str, str], ...] = RULES) -> tuple[Column, Column]:
    """The longest rule that fits, and its verdict; null where none does."""
    rule = verdict = F.lit(None).cast("string")
    for kind, name in sorted(rules, key=lambda r: len(r[1])):
        domain, slash, start = name.partition("/")
        fits = ((host == domain) | host.endswith("." + domain)) & path.startswith(slash + start)
        rule, verdict = F.when(fits, name).otherwise(rule), F.when(fits, kind).otherwise(verdict)
    return rule, verdict


def fit_url_classifier(labelled: DataFrame, max_rows: int = TRAINING_URLS) -> PipelineModel | None:
    """A saveable model from ``host``, ``path`` and ``label`` (1 to block); None unless both labels occur."""
    rows = stored(labelled.select("host", "path", "label").distinct().orderBy(F.xxhash64("host", "path")).limit(max_rows).coalesce(1), "labelled_urls")
    if rows.agg(F.count_distinct("label")).first()[0] < 2:
        return None
    letters = SQLTransformer(statement=(
        "SELECT *, split(concat('^', host, '$'), '') AS _host, split(concat('^', path, '$'), '') AS _path FROM __THIS__"))
    grams = [NGram(n=n, inputCol=part, outputCol=f"{part}{n}") for part in ("_host", "_path") for n in SIZES]
    named = ", ".join(f"transform({g.getOutputCol()}, g -> concat('{g.getOutputCol()}', g))" for g in grams)
    joined = SQLTransformer(statement=f"SELECT *, concat({named}) AS _grams FROM __THIS__")
    hashed = HashingTF(inputCol="_grams", outputCol="_features", numFeatures=FEATURES, binary=True)
    model = LogisticRegression(featuresCol="_features", labelCol="label", regParam=0.01, maxIter=50,
                               rawPredictionCol="_raw", probabilityCol="_probability", predictionCol="_prediction")
    return Pipeline(stages=[letters, *grams, joined, hashed, model]).fit(rows)


def judge_urls(pages: DataFrame, url: str = "url", rules: tuple[tuple[str, str], ...] = RULES,
               labelled: DataFrame | None = None, max_rows: int = TRAINING_URLS) -> DataFrame:
    """``pages`` with ``host``, ``path``, ``rule``, ``verdict`` and ``block_score``.

    The longest rule that fits decides; else the classifier does, which blocks from a
    probability of 0.5. It learns from ``labelled`` (``url``, ``label``), or without that table
    from the URLs that a rule decides. Where the labels are all alike, the rest is allowed.
    A null URL has empty host and path and is judged like any other text. Columns of
    ``pages`` named like the new ones are replaced.
    """
    host, path = split_url(url)
    new = {"host", "path", "rule", "verdict", "block_score"}
    kept = [c for c in pages.columns if c.lower() not in new]
    parts = pages.select(F.struct(*[F.col(c) for c in kept]).alias("_page"), host.alias("host"), path.alias("path"))
    rule, verdict = matching_rule(F.col("host"), F.col("path"), rules)
    ruled = parts.withColumn("rule", rule).withColumn("_verdict", verdict)
    if labelled is None:
        known = ruled.where("rule is not null").select("host", "path", (F.col("_verdict") == "block").cast("double").alias("label"))
    else:
        known = labelled.select(*[c.alias(n) for c, n in zip(split_url("url"), ("host", "path"))], F.col("label").cast("double"))
    model = fit_url_classifier(known, max_rows)
    if model is None:
        scored = ruled.withColumn("block_score", F.lit(0.0))
    else:
        scored = model.transform(ruled).withColumn("block_score", vector_to_array("_probability")[1])
    verdict = F.coalesce("_verdict", F.when(F.col("block_score") >= 0.5, "block").otherwise("allow"))
    return scored.select("_page.*", "host", "path", "rule", verdict.alias("verdict"), "block_score")


def page_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Verdict on the address of every page."""
    return judge_urls(read_table(spark, data_dir, "pages").select("page_id", "url")).drop("url")
