"""Alarms for planned arrays without a usable scan by their due time, raised while scans arrive.

The modification times of the files are the clock.  Every batch writes down what
arrived (one small row per file) and judges the planned arrays whose due time
the clock has just passed, so each is judged once, whether or not a file of it
ever comes.  Folders are named by batch id and depend on earlier batches only,
so a batch that is replayed after a failure writes the same alarms again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import path_exists, scratch_path
from ..sources import cel
from ..sources.tables import read_table, table_path
from .ingest import _batches, _run, _stream, table_stream


def watch_arrivals(spark: SparkSession, source: str | DataFrame, sheet: DataFrame, sink_dir: str, checkpoint: str,
                   files_per_batch: int = 100, available_now: bool = True):
    """Raise an alarm for each row of ``sheet`` (sample, run, due_time) without a usable scan by its due time.

    Folders under ``sink_dir``: ``arrivals`` (sample, modification_time, valid),
    ``alarms`` (sample, run, due_time, reason) and ``resolved`` (sample, resolved_time).
    """
    arrivals_dir, alarms_dir, resolved_dir = (sink_dir.rstrip("/") + s for s in ("/arrivals", "/alarms", "/resolved"))

    def handle(batch: DataFrame, batch_id: int) -> None:
        before = _batches(spark, arrivals_dir, batch_id)
        since = before.agg(F.max("modification_time")).first()[0] if before is not None else None
        cel.scan_info(batch).select("sample", "modification_time", "valid") \
            .write.mode("overwrite").parquet(f"{arrivals_dir}/batch={batch_id}")
        arrived = _batches(spark, arrivals_dir, batch_id + 1)
        clock = arrived.agg(F.max("modification_time")).first()[0]
        due = sheet.where(F.col("due_time") < F.lit(clock))
        if since is not None:
            due = due.where(F.col("due_time") >= F.lit(since))
        in_time = due.join(arrived, "sample").where("modification_time <= due_time") \
            .groupBy("sample").agg(F.max("valid").alias("usable"))
        late = due.join(in_time, "sample", "left").where("usable IS NULL OR NOT usable")
        late.select("sample", "run", "due_time", F.when(F.col("usable").isNull(), "missing").otherwise("failed").alias("reason")) \
            .write.mode("overwrite").parquet(f"{alarms_dir}/batch={batch_id}")
        # Alarms of this batch may have been resolved by any file so far, earlier ones only by its own files.
        alarms = _batches(spark, alarms_dir, batch_id + 1)
        alarms.withColumnRenamed("batch", "raised").join(arrived.where("valid"), "sample") \
            .where((F.col("modification_time") > F.col("due_time")) & ((F.col("batch") == batch_id) | (F.col("raised") == batch_id))) \
            .groupBy("sample").agg(F.min("modification_time").alias("resolved_time")) \
            .write.mode("overwrite").parquet(f"{resolved_dir}/batch={batch_id}")

    return _run(_stream(spark, source, files_per_batch), handle, checkpoint, available_now)


def alarms(spark: SparkSession, sink_dir: str) -> DataFrame:
    """All alarms so far, with the time of the first usable scan that came after the due time."""
    sink = sink_dir.rstrip("/")
    if not path_exists(spark, sink + "/alarms"):
        return spark.createDataFrame([], "sample string, run string, due_time timestamp, reason string, resolved_time timestamp")
    resolved = spark.read.parquet(sink + "/resolved").groupBy("sample").agg(F.min("resolved_time").alias("resolved_time"))
    return spark.read.parquet(sink + "/alarms").drop("batch").join(resolved, "sample", "left")


def scan_alarms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Alarms raised while the scans of a study arrive, as they stand at the end."""
    work = scratch_path(spark, "alarms")
    arriving = table_stream(spark, table_path(data_dir, "study_scans"))
    watch_arrivals(spark, arriving, read_table(spark, data_dir, "sample_sheet"), work + "/sink", work + "/progress").awaitTermination()
    return alarms(spark, work + "/sink")
