"""The common reference distribution, kept exact while samples are delivered.

The mean at every rank needs only a sum and a count per rank, and those of
separate deliveries add up.  A reference folder holds them, one ``delivery=<n>``
at a time, with the names of the samples counted.  A new delivery ranks its own
samples and adds its figures; the intensities of older samples are not read.

A delivery counts once its names are written.  One that stopped before is
written anew under the same number, and samples already counted are passed over.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.normalize import RANK, rank_within_sample
from ..schema import INTENSITY, SAMPLE, TRANSCRIPT_CLUSTER
from ..session import path_exists, scratch_path
from ..sources import exports as ex
from ..sources.tables import read_corrected, read_table, table_path
from . import exports


def counted_samples(spark: SparkSession, folder: str) -> DataFrame:
    """Names of the samples in the reference, with their delivery."""
    names = folder.rstrip("/") + "/samples"
    return spark.read.parquet(names) if path_exists(spark, names) else spark.createDataFrame([], f"{SAMPLE} string, delivery int")


def add_delivery(spark: SparkSession, rows: DataFrame, folder: str) -> int:
    """Add the samples of ``rows`` (sample, probe, transcript_cluster, intensity_value) that are new; return their number."""
    known = counted_samples(spark, folder)
    new = rows.join(known.select(SAMPLE), SAMPLE, "left_anti")
    delivery = 1 + (known.agg(F.max("delivery")).first()[0] or 0)
    ranked = rank_within_sample(new, tiebreak=(TRANSCRIPT_CLUSTER,)).where(F.col(RANK).isNotNull())
    sums = ranked.groupBy(RANK).agg(F.sum(INTENSITY).alias("total"), F.count(F.lit(1)).alias("samples"))
    sums.write.mode("overwrite").parquet(f"{folder.rstrip('/')}/sums/delivery={delivery}")
    names = f"{folder.rstrip('/')}/samples/delivery={delivery}"
    new.select(SAMPLE).distinct().write.mode("overwrite").parquet(names)
    return spark.read.parquet(names).count()


def stored_means(spark: SparkSession, folder: str) -> DataFrame:
    """Per rank: mean intensity over all counted samples that have the rank, and their number."""
    done = counted_samples(spark, folder).agg(F.max("delivery")).first()[0] or 0
    return spark.read.parquet(folder.rstrip("/") + "/sums").where(F.col("delivery") <= done).groupBy(RANK) \
        .agg((F.sum("total") / F.sum("samples")).alias("mean_intensity"), F.sum("samples").alias("samples"))


def refresh_rank_means(spark: SparkSession, data_dir: str, folder: str | None = None) -> DataFrame:
    """Count the delivered store, then the exports of samples it lacks, and return the rank means over all of them."""
    folder = folder or scratch_path(spark, "reference")
    add_delivery(spark, exports.store_rows(read_corrected(spark, table_path(data_dir, "corrected_probes"))), folder)
    files = read_table(spark, data_dir, "export_files")
    rows = ex.good_rows(exports.decoded(files)).where(F.col("target_level") == TRANSCRIPT_CLUSTER)
    first = exports.first_deliveries(rows, files, counted_samples(spark, folder))
    add_delivery(spark, exports.cluster_rows(rows.join(first, [SAMPLE, "file"], "left_semi")), folder)
    return stored_means(spark, folder)
