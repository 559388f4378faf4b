"""Join and ordering helpers that keep their promises at any data size.

``lookup_join`` broadcasts the small side only after counting it; beyond the
bound it falls back to a shuffle join, so a lookup table that grows with the
data never lands whole on every executor.

``running_max`` computes a running aggregate over a global order without
pulling all rows into one task: rows are range-partitioned, each partition is
summarised, the (few) partition summaries are combined, and each row is then
finished inside its own partition.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# A lookup side at or under this many rows is broadcast; larger ones are shuffled.
DEFAULT_BROADCAST_ROWS = 2_000_000


def lookup_join(big: DataFrame, small: DataFrame, on, how: str = "inner",
                max_broadcast_rows: int = DEFAULT_BROADCAST_ROWS) -> DataFrame:
    """Join ``big`` to ``small``, broadcasting ``small`` only when its row count is bounded.

    ``small`` is persisted before counting so the count and the join share one
    computation; if an executor is lost, Spark recomputes the lost blocks.
    """
    small = small.persist(StorageLevel.MEMORY_AND_DISK)
    rows = small.count()
    if rows <= max_broadcast_rows:
        return big.join(F.broadcast(small), on, how)
    return big.join(small, on, how)


def running_max(df: DataFrame, key: str, value: str, out: str) -> DataFrame:
    """Add ``out`` = max of ``value`` over all rows whose ``key`` is strictly smaller.

    Rows are range-partitioned on ``key`` (equal keys share a partition), each
    partition's maximum is carried forward through a tiny per-partition table,
    and the rest is a window inside each partition, so no task sees all rows.
    """
    parts = df.repartitionByRange(F.col(key)).withColumn("_part", F.spark_partition_id())
    parts = parts.persist(StorageLevel.MEMORY_AND_DISK)
    summary = parts.groupBy("_part").agg(F.max(value).alias("_pmax"))
    # Partitions are few, so this window over partition ids is tiny.
    w_prev = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    summary = summary.withColumn("_carry", F.max("_pmax").over(w_prev)).select("_part", "_carry")
    joined = parts.join(F.broadcast(summary), "_part", "left")
    w_in = Window.partitionBy("_part").orderBy(F.col(key)).rangeBetween(Window.unboundedPreceding, -1)
    return joined.withColumn(out, F.greatest(F.col("_carry"), F.max(value).over(w_in))) \
        .drop("_part", "_carry")


def global_row_number(df: DataFrame, order: list, out: str) -> DataFrame:
    """Add ``out`` = 1..n in the total order ``order`` (Columns) without a single-task window.

    Rows are range-partitioned on the order, each partition's row count is
    summed into an offset over the (few) earlier partitions, and rows are
    numbered inside their own partition.  ``order`` must be a total order.
    """
    parts = df.repartitionByRange(*order).withColumn("_part", F.spark_partition_id())
    parts = parts.persist(StorageLevel.MEMORY_AND_DISK)
    sizes = parts.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    w_prev = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("_part", F.coalesce(F.sum("_n").over(w_prev), F.lit(0)).alias("_offset"))
    w_in = Window.partitionBy("_part").orderBy(*order)
    return parts.join(F.broadcast(offsets), "_part") \
        .withColumn(out, (F.row_number().over(w_in) + F.col("_offset")).cast("long")) \
        .drop("_part", "_offset")


def group_row_number(df: DataFrame, group: list[str], order: list, out: str, partitions: int | None = None) -> DataFrame:
    """Add ``out`` = 0, 1, ... in ``order`` within each ``group``, without a task that sees a whole group.

    Rows are range-partitioned and sorted, and a group's rows are counted per
    partition; a row's number is its place in the partition plus the group's
    rows in earlier ones.  The numbered rows are checkpointed to keep their places.
    """
    keys = [*group, *order]
    parts = df.repartitionByRange(partitions, *keys) if partitions else df.repartitionByRange(*keys)
    # The id holds the partition's number above 33 bits for the row's place in it.
    placed = parts.sortWithinPartitions(*keys).withColumn("_id", F.monotonically_increasing_id()).checkpoint()
    placed = placed.withColumn("_part", F.shiftright("_id", 33))
    runs = placed.groupBy(*group, "_part").agg(F.min("_id").alias("_first"), F.count(F.lit(1)).alias("_n"))
    earlier = Window.partitionBy(*group).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    runs = runs.select(*group, "_part", (F.coalesce(F.sum("_n").over(earlier), F.lit(0)) - F.col("_first")).alias("_shift"))
    return lookup_join(placed, runs, [*group, "_part"]).withColumn(out, F.col("_id") + F.col("_shift")) \
        .drop("_id", "_part", "_shift")


def running_totals(df: DataFrame, key: str, values: list[str], next_key: str) -> DataFrame:
    """Add inclusive running sums of ``values`` in ``key`` order, and ``next_key`` = the next key.

    ``key`` must be unique.  Range partitioning plus a per-partition carry (a
    table with one row per partition) keeps every task to its own rows.
    """
    parts = df.repartitionByRange(F.col(key)).withColumn("_part", F.spark_partition_id())
    parts = parts.persist(StorageLevel.MEMORY_AND_DISK)
    summary = parts.groupBy("_part").agg(*[F.sum(v).alias(f"_p_{v}") for v in values],
                                         F.min(key).alias("_pmin"))
    w_prev = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    w_next = Window.orderBy("_part")
    carry = summary.select("_part", *[F.coalesce(F.sum(f"_p_{v}").over(w_prev), F.lit(0)).alias(f"_c_{v}")
                                      for v in values],
                           F.lead("_pmin").over(w_next).alias("_next_part_key"))
    w_run = Window.partitionBy("_part").orderBy(key).rowsBetween(Window.unboundedPreceding, 0)
    w_lead = Window.partitionBy("_part").orderBy(key)
    out = parts.join(F.broadcast(carry), "_part")
    for v in values:
        out = out.withColumn(v, F.sum(v).over(w_run) + F.col(f"_c_{v}"))
    out = out.withColumn(next_key, F.coalesce(F.lead(key).over(w_lead), F.col("_next_part_key")))
    return out.drop("_part", "_next_part_key", *[f"_c_{v}" for v in values])
