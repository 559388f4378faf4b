"""Structured Streaming jobs over files as they arrive, in a landing folder or as rows of a file table.

Each job reads a folder with the ``binaryFile`` streaming source, oldest
modification time first, or any stream of file rows, and handles every micro-batch with the batch code of
the library inside ``foreachBatch``.  Progress lives in the query's checkpoint
location, so a restarted job resumes after the last committed batch.  Every
batch writes to a folder named by its batch id with overwrite, so a batch that
is replayed after a failure replaces its own partial output instead of adding
to it; the dedupe state (samples already emitted) is read only from earlier
batches.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..operators import annotation as ann
from ..plans import exports as export_jobs
from ..session import path_exists
from ..sources import cel
from ..sources import exports as ex
from ..sources.tables import conform_corrected

# The streaming source drops files older than this relative to the newest one;
# scans may arrive weeks late, so keep every file.
MAX_FILE_AGE = "36500d"

BINARY_FILE_SCHEMA = T.StructType([
    T.StructField("path", T.StringType(), False),
    T.StructField("modificationTime", T.TimestampType(), False),
    T.StructField("length", T.LongType(), False),
    T.StructField("content", T.BinaryType(), True),
])


def file_stream(spark: SparkSession, source_dir: str, files_per_batch: int = 100,
                glob: str | None = None) -> DataFrame:
    """Stream of (path, modification_time, length, content), oldest files first."""
    reader = (spark.readStream.format("binaryFile")
              .option("recursiveFileLookup", "true")
              .option("maxFilesPerTrigger", files_per_batch)
              .option("latestFirst", "false")
              .option("maxFileAge", MAX_FILE_AGE))
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    return reader.schema(BINARY_FILE_SCHEMA).load(source_dir).select(
        "path", F.col("modificationTime").alias("modification_time"), "length", "content")


def table_stream(spark: SparkSession, path: str) -> DataFrame:
    """Stream of (path, modification_time, length, content) from a Parquet file table that grows."""
    schema = spark.read.parquet(path).schema
    # The table may be a single file, which a stream takes only by a pattern.
    return spark.readStream.schema(schema).parquet(f"{path[:-1]}[{path[-1]}]").select("path", "modification_time", "length", "content")


def _stream(spark: SparkSession, source: str | DataFrame, files_per_batch: int) -> DataFrame:
    return source if isinstance(source, DataFrame) else file_stream(spark, source, files_per_batch)


def _batches(spark: SparkSession, root: str, before: int) -> DataFrame | None:
    """Rows of ``root``'s batch folders with an id below ``before`` (None if there are none)."""
    if not path_exists(spark, root):
        return None
    df = spark.read.parquet(root)
    return df.where(F.col("batch") < before)


def _run(stream: DataFrame, handler, checkpoint: str, available_now: bool = True):
    writer = stream.writeStream.foreachBatch(handler).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return writer.start()


def annotate_arrivals(spark: SparkSession, source: str | DataFrame, tc_map: DataFrame, sink_dir: str,
                      checkpoint: str, files_per_batch: int = 100, available_now: bool = True):
    """Decode scans as they arrive and emit their PM intensities with transcript clusters.

    Per basename only the first decodable file to arrive counts (earliest
    modification time, ties by smallest path); later files with a seen
    basename add nothing, undecodable files are quarantined.  Output folders
    under ``sink_dir``: ``rows`` (sample, probe, transcript_cluster,
    intensity_value), ``samples`` (emitted basenames) and ``quarantine``.
    """
    rows_dir, samples_dir, quarantine_dir = (sink_dir.rstrip("/") + s for s in ("/rows", "/samples", "/quarantine"))

    def handle(batch: DataFrame, batch_id: int) -> None:
        info = cel.scan_info(batch).persist()
        info.where(~F.col("valid")).select("path", "sample", "modification_time", "reason") \
            .withColumn("batch", F.lit(batch_id)).write.mode("overwrite") \
            .parquet(f"{quarantine_dir}/batch={batch_id}")
        chosen = cel.chosen_scans(info, latest=False).select("path", "sample")
        seen = _batches(spark, samples_dir, batch_id)
        if seen is not None:
            chosen = chosen.join(seen.select("sample").distinct(), "sample", "left_anti")
        chosen = chosen.persist()
        chosen.select("sample").write.mode("overwrite").parquet(f"{samples_dir}/batch={batch_id}")
        cells = cel.decode_cells(batch.join(chosen.select("path"), "path", "left_semi"))
        ann.annotate(cells, tc_map, "transcript_cluster").write.mode("overwrite") \
            .parquet(f"{rows_dir}/batch={batch_id}")
        info.unpersist()
        chosen.unpersist()

    return _run(_stream(spark, source, files_per_batch), handle, checkpoint, available_now)


def convert_arrivals(spark: SparkSession, source: str | DataFrame, output_dir: str, checkpoint: str,
                     files_per_batch: int = 100, available_now: bool = True):
    """Convert export files as they arrive: one Parquet output per accepted file, rejects reported.

    A file whose output already exists is skipped, so each file contributes
    once however often the job restarts.
    """
    rejects_root = output_dir.rstrip("/") + "_rejected"

    def handle(batch: DataFrame, batch_id: int) -> None:
        export_jobs.convert_exports_from(spark, batch, output_dir, f"{rejects_root}/batch={batch_id}")

    return _run(_stream(spark, source, files_per_batch), handle, checkpoint, available_now)


def merge_arrivals(spark: SparkSession, source: str | DataFrame, store_dir: str, checkpoint: str,
                   files_per_batch: int = 100, available_now: bool = True):
    """Merge arriving cluster-level exports into the store; the first delivery of a sample wins.

    The store is a Parquet table under ``store_dir`` partitioned by
    ``delivery``: delivery 0 is the store as it stood, delivery b + 1 holds
    batch b's new samples.  Within a batch, a sample delivered by several
    files is taken from the earliest-arriving one (ties: smaller path); files
    without a transcript_cluster column are rejected.  The names of stored samples
    are kept in a small table beside the store, so a batch never reads the store.
    """
    rejects_root = store_dir.rstrip("/") + "_rejected"

    def handle(batch: DataFrame, batch_id: int) -> None:
        parsed = export_jobs.decoded(batch)
        ex.decisions(parsed).where(F.col("target_level").isNull() | (F.col("target_level") != "transcript_cluster")) \
            .select("path", F.lit("no_transcript_cluster_column").alias("reason")) \
            .write.mode("overwrite").parquet(f"{rejects_root}/batch={batch_id}")
        rows = ex.good_rows(parsed).where(F.col("target_level") == "transcript_cluster")
        known = spark.read.parquet(_names(store_dir)).where(F.col("delivery") <= batch_id)
        first = export_jobs.first_deliveries(rows, batch, known)
        new = export_jobs.cluster_rows(rows.join(first, ["sample", "file"], "left_semi")).withColumn("source", F.lit("export"))
        new.write.mode("overwrite").parquet(f"{store_dir.rstrip('/')}/delivery={batch_id + 1}")
        first.select("sample").write.mode("overwrite").parquet(f"{_names(store_dir)}/delivery={batch_id + 1}")

    return _run(_stream(spark, source, files_per_batch), handle, checkpoint, available_now)


def _names(store_dir: str) -> str:
    return store_dir.rstrip("/") + "_samples"


def start_store(spark: SparkSession, corrected: DataFrame, store_dir: str) -> None:
    """Write the store as it stands (cluster-level rows, repeats once) as delivery 0."""
    rows = export_jobs.store_rows(conform_corrected(corrected)).withColumn("source", F.lit("store"))
    rows.write.mode("errorifexists").parquet(store_dir.rstrip("/") + "/delivery=0")
    spark.read.parquet(store_dir).select("sample").distinct().write.parquet(_names(store_dir) + "/delivery=0")


def read_store(spark: SparkSession, store_dir: str) -> DataFrame:
    return spark.read.parquet(store_dir).select("sample", "probe", "transcript_cluster", "intensity_value",
                                                "source")
