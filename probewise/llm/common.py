"""Helpers shared by the text operators: free column names, written stage tables, one-row bindings."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from probewise.session import scratch_path

# The six characters that separate words: space, tab, line feed, vertical tab, form feed, return.
SPACES = " \t\n\x0b\f\r"
SPACE_RUN = r"[\x20\x09-\x0D]+"


def free_name(columns: list[str], wish: str) -> str:
    """``wish``, with underscores added until no column has that name (ignoring case)."""
    taken = {c.lower() for c in columns}
    while wish.lower() in taken:
        wish += "_"
    return wish


def written(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` as Parquet in the shared checkpoint folder and read it back.

    This cuts the lineage: later jobs read the files, whatever executors are lost.
    """
    spark = df.sparkSession
    path = scratch_path(spark, name)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def bind(value: Column, use) -> Column:
    """``use(value)`` with ``value`` computed once per row, however often ``use`` refers to it."""
    return F.transform(F.array(value), use)[0]


def words_of(text: Column) -> Column:
    """The words of a text: runs of characters other than the six separators (null text: none)."""
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), SPACE_RUN), "")


def numbered(df: DataFrame, order: list[str], out: str) -> DataFrame:
    """Add ``out`` = 0, 1, ... in ``order``, without any task seeing more than its own range.

    Rows are range-partitioned and sorted, their place within the partition is
    written down, and each partition adds the row count of those before it (a
    table with one row per partition).  Rows that tie take any of their places.
    """
    from pyspark.sql import Window

    part, place = free_name(df.columns, "_part"), free_name(df.columns, "_place")
    before = free_name(df.columns, "_before")
    placed = written(
        df.repartitionByRange(*order).sortWithinPartitions(*order)
        .withColumn(part, F.spark_partition_id())
        .withColumn(place, F.monotonically_increasing_id().bitwiseAND(F.lit((1 << 33) - 1))),
        "numbered")
    earlier = Window.orderBy(part).rowsBetween(Window.unboundedPreceding, -1)
    offsets = placed.groupBy(part).count() \
        .select(part, F.coalesce(F.sum("count").over(earlier), F.lit(0)).alias(before))
    return placed.join(F.broadcast(offsets), part) \
        .withColumn(out, F.col(place) + F.col(before)).drop(part, place, before)
