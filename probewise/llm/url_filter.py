"""Allow or block URLs: fixed host and path rules, and a classifier for the URLs no rule covers.

The classifier is a logistic regression on hashed character n-grams of host and
path.  It is trained on a labelled URL table; ``judge_urls`` uses the URLs that
the rules decide as that table, each host and path once, of which a fixed sample
of at most ``TRAINING_ROWS`` is enough.

Defined results for odd input: a null URL or one without ``://`` has an empty
host and path and is judged by the classifier; without any labelled URL, all
URLs that no rule covers are allowed; if all labels agree, so does the verdict.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

TRAINING_ROWS = 20_000
CAPITALS, SMALL = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"

# Host and path of each rule, and its verdict.
PAGE_RULES = {
    "org/": "allow",
    "example.org/es/": "block",
    "example.org/en/1": "block",
    "com/fr/": "allow",
    "com/de/": "block",
}


def host_of(url: Column) -> Column:
    """What stands between the first ``://`` and the next ``/``, ``?`` or ``#``, in small letters."""
    return F.translate(F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1), F.lit("")), CAPITALS, SMALL)


def path_of(url: Column) -> Column:
    """What follows the host, up to ``?`` or ``#``."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def rule_of(host: Column, path: Column, rules: dict[str, str]) -> Column:
    """The longest rule whose host is the URL's or a parent of it and whose path starts the URL's."""
    fits = []
    for rule in sorted(rules, key=len, reverse=True):
        rule_host, _, rule_path = rule.partition("/")
        fits.append(F.when(((host == rule_host) | host.endswith(f".{rule_host}"))
                           & path.startswith(f"/{rule_path}"), F.lit(rule)))
    return F.coalesce(*fits, F.lit(None).cast("string"))


def _grams(text: Column, mark: str, sizes=(2, 3, 4)) -> Column:
    """Character n-grams of a text between two end signs, marked by the part of the URL they are from."""
    text = F.concat(F.lit("^"), text, F.lit("$"))

    def of_size(n: int) -> Column:
        return F.when(F.length(text) >= n, F.transform(
            F.sequence(F.lit(1), F.length(text) - n + 1),
            lambda i: F.concat(F.lit(mark), F.substring(text, i, F.lit(n))))).otherwise(F.array().cast("array<string>"))

    return F.concat(*map(of_size, sizes))


def with_grams(urls: DataFrame) -> DataFrame:
    return urls.withColumn("grams", F.concat(_grams(F.col("host"), "h"), _grams(F.col("path"), "p")))


def train(labelled: DataFrame) -> PipelineModel | None:
    """Fit the classifier on rows of ``host``, ``path`` and ``label`` (1: allow); None if there are none."""
    rows = with_grams(labelled).select("grams", F.col("label").cast("double").alias("label")).persist()
    try:
        if rows.isEmpty():
            return None
        return Pipeline(stages=[
            HashingTF(inputCol="grams", outputCol="features", numFeatures=1 << 14, binary=True),
            LogisticRegression(regParam=0.01, maxIter=50)]).fit(rows)
    finally:
        rows.unpersist()


def judge(urls: DataFrame, rules: dict[str, str], labelled: DataFrame | None = None) -> DataFrame:
    """``host``, ``path``, ``rule`` and ``verdict`` for every row of ``urls`` (columns ``id`` and ``url``)."""
    parts = urls.select("id", host_of(F.col("url")).alias("host"), path_of(F.col("url")).alias("path"))
    parts = parts.withColumn("rule", rule_of(F.col("host"), F.col("path"), rules))
    by_rule = F.element_at(F.create_map(*[F.lit(x) for pair in rules.items() for x in pair]), F.col("rule"))
    if labelled is None:
        labelled = parts.where("rule is not null") \
            .select("host", "path", (by_rule == "allow").cast("int").alias("label")).distinct() \
            .orderBy(F.xxhash64("host", "path"), "host", "path").limit(TRAINING_ROWS)
    model = train(labelled)
    if model is None:
        return parts.withColumn("verdict", F.coalesce(by_rule, F.lit("allow")))
    scored = model.transform(with_grams(parts))
    return scored.select("id", "host", "path", "rule", F.coalesce(
        by_rule, F.when(F.col("prediction") > 0.5, "allow").otherwise("block")).alias("verdict"))


def judge_urls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Judge the URL of every page."""
    pages = spark.read.parquet(f"{data_dir}/pages.parquet").select(F.col("page_id").alias("id"), "url")
    return judge(pages, PAGE_RULES).withColumnRenamed("id", "page_id")
