"""Shards that all have the corpus's mixture of sources, by proportional interleaving.

Rows are shuffled within their source by a seeded hash, and each takes the
fraction of its source that lies before it.  Sorted by that fraction, any
stretch of rows holds the sources in their overall proportions, so cutting the
order into equal stretches gives shards that match the mixture and differ by at
most one row.  Numbering runs over range partitions; no source, however large,
is gathered in one task.

Defined results for odd input: null sources form one source; a null text counts
as empty; repeated rows each get their own slot; an empty table gives no rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from probewise.llm.common import free_name, numbered


def interleave(rows: DataFrame, key: str, source: str, shards: int, seed: int = 17) -> DataFrame:
    """Add ``shard`` (0 to ``shards`` - 1) and ``slot`` (0, 1, ... in each shard) to every row.

    Columns of these names are replaced.
    """
    names = {x: free_name(rows.columns, f"_{x}") for x in ("source", "mix", "rank", "first", "n", "share", "at")}
    s, mix, rank, first, n, share, at = names.values()
    mixed = rows.withColumn(s, F.coalesce(F.col(source).cast("string"), F.lit(""))) \
        .withColumn(mix, F.xxhash64(F.lit(seed), F.col(key)))
    ranked = numbered(mixed, [s, mix, key], rank)
    sources = ranked.groupBy(s).agg(F.min(rank).alias(first), F.count(F.lit(1)).alias(n))
    spread = ranked.join(sources, s).withColumn(share, (F.col(rank) - F.col(first) + 0.5) / F.col(n))
    ordered = numbered(spread.drop(rank, first, n), [share, mix, key], at)
    total = max(rows.count(), 1)
    return ordered.withColumn("shard", F.expr(f"cast(`{at}` * {shards} div {total} as int)")) \
        .withColumn("slot", F.expr(f"`{at}` - (cast(shard as long) * {total} + {shards - 1}) div {shards}")) \
        .drop(s, mix, share, at)


def shard_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deal all of ``documents`` into eight shards with equal row counts and the same source mixture."""
    text = F.coalesce(F.col("text"), F.lit(""))
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select(
        "doc_id", "source", (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(text).alias("text_crc32"))
    return interleave(docs, "doc_id", "source", 8).select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"))
