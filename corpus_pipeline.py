"""From raw documents to packed training sequences, one written table per stage.

Each stage takes ``(spark, docs, data_dir)`` and returns the documents it keeps,
with their columns; the last one returns the packed pieces.  ``data_dir`` holds
the tables that stages learn from or compare with (``labels``, ``benchmark``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from probewise.llm import decontaminate, near_duplicates, packing, personal_data, quality
from probewise.session import scratch_path


def good_quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep the documents that pass the quality rules."""
    return quality.keep_good(docs, spark.read.parquet(f"{data_dir}/labels.parquet"))


def distinct_texts(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return near_duplicates.keep_first(docs)


def without_benchmark(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop the documents that contain benchmark items."""
    return decontaminate.drop_leaks(docs, spark.read.parquet(f"{data_dir}/benchmark.parquet"))


def masked(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Replace personal data in the texts by its kind, and count the characters anew."""
    return personal_data.mask(docs).withColumn("n_chars", F.coalesce(F.length("text").cast("long"), "n_chars"))


def packed(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Pack the documents into training sequences."""
    return packing.pack(docs, packing.tokenizer_file())


STAGES = [
    ("quality rules", good_quality),
    ("near duplicates", distinct_texts),
    ("benchmark decontamination", without_benchmark),
    ("personal data", masked),
    ("packing", packed),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to ``documents``, each to the table that the one before has written."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    for name, stage in STAGES:
        path = scratch_path(spark, name.replace(" ", "-"))
        stage(spark, docs, data_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
