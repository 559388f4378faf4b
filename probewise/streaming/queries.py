"""Streaming jobs over a folder of tables: the file tables are read as streams, and results as they stand at the end."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..operators import annotation as ann
from ..session import scratch_path
from ..sources.tables import read_design, table_path
from . import ingest


def stream_annotate_scans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode scans as they arrive; returns their PM intensities with transcript clusters, first upload of a scan first."""
    work = scratch_path(spark, "annotated")
    _, tc_map = ann.probe_maps(*read_design(spark, data_dir))
    arriving = ingest.table_stream(spark, table_path(data_dir, "cel_files"))
    ingest.annotate_arrivals(spark, arriving, tc_map, work + "/sink", work + "/progress").awaitTermination()
    return spark.read.parquet(work + "/sink/rows").drop("batch")


def stream_convert_exports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert exports as they arrive; returns the rows of all converted files."""
    work = scratch_path(spark, "converted")
    arriving = ingest.table_stream(spark, table_path(data_dir, "export_files"))
    ingest.convert_arrivals(spark, arriving, work + "/out", work + "/progress").awaitTermination()
    return spark.read.parquet(work + "/out")


def stream_merge_exports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge exports into the delivered store as they arrive; returns the store."""
    work = scratch_path(spark, "merged")
    ingest.start_store(spark, spark.read.parquet(table_path(data_dir, "corrected_probes")), work + "/store")
    arriving = ingest.table_stream(spark, table_path(data_dir, "export_files"))
    ingest.merge_arrivals(spark, arriving, work + "/store", work + "/progress").awaitTermination()
    return ingest.read_store(spark, work + "/store")
