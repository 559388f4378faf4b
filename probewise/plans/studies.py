"""Jobs over the scans of a study and its sample sheet, by data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import annotation as ann
from ..operators import studies
from ..schema import SAMPLE, TRANSCRIPT_CLUSTER
from ..session import checkpoint_dir, path_exists, scratch_path
from ..sources import cel
from ..sources.tables import read_design, read_table
from . import jobs, scans
from .joins import lookup_join


def sheet_report(info: DataFrame, sheet: DataFrame) -> DataFrame:
    """Samples that take no part, with the reason: ``not_on_sheet``, ``no_scan`` or ``alone_in_run``."""
    usable = info.where("valid").select(SAMPLE, F.lit(True).alias("scanned")).distinct()
    both = sheet.select(SAMPLE, "run", F.lit(True).alias("planned")).join(usable, SAMPLE, "full")
    sizes = both.where("planned AND scanned").groupBy("run").count()
    reason = F.when(F.col("planned").isNull(), "not_on_sheet").when(F.col("scanned").isNull(), "no_scan") \
        .when(F.col("count") < 2, "alone_in_run")
    return both.join(sizes, "run", "left").select(SAMPLE, "run", reason.alias("reason"))


def study_expression(spark: SparkSession, data_dir: str, output_path: str | None = None) -> DataFrame:
    """Expression per cluster and sample of a study's scans, with differences between runs removed.

    Writes the values to ``output_path``, and beside it undecodable files
    (``_rejected``) and samples that take no part (``_left_out``), each with its reason.
    """
    output = (output_path or scratch_path(spark, "study_expression")).rstrip("/")
    if path_exists(spark, output):
        raise FileExistsError(f"output path already exists: {output}")
    files, sheet = read_table(spark, data_dir, "study_scans"), read_table(spark, data_dir, "sample_sheet")
    checkpoint_dir(spark)
    info = cel.scan_info(files).checkpoint()
    jobs.write_parquet(info.where("NOT valid").select("path", SAMPLE, "modification_time", "reason"), f"{output}_rejected")
    report = sheet_report(info, sheet).checkpoint()
    jobs.write_parquet(report.where("reason IS NOT NULL"), f"{output}_left_out")
    runs = report.where("reason IS NULL").select(SAMPLE, "run")
    chosen = cel.chosen_scans(info).join(runs, SAMPLE, "left_semi").select("path", "modification_time")
    cells = cel.decode_cells(lookup_join(files, chosen, ["path", "modification_time"], "left_semi"))
    _, tc_map = ann.probe_maps(*read_design(spark, data_dir))
    corrected = scans.corrected_from(ann.annotate(cells, tc_map, TRANSCRIPT_CLUSTER)).checkpoint()
    values = scans.expression_from(corrected, TRANSCRIPT_CLUSTER)
    jobs.write_parquet(studies.remove_run_effects(values.join(runs, SAMPLE)), output)
    return spark.read.parquet(output)


def mislabelled_arrays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Arrays of the same material that the sample sheet does not declare, and declared repeats that differ."""
    return studies.compare_arrays(study_expression(spark, data_dir), read_table(spark, data_dir, "sample_sheet"))
