"""Jobs from raw scan files to corrected, normalized and summarized values.

Functions named after a job take ``(spark, data_dir)``; the ``*_from`` helpers
take DataFrames so the same steps run on any file listing (for example one
produced by ``spark.read.format("binaryFile")``).
"""

from __future__ import annotations

import uuid

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..operators import annotation as ann
from ..operators import array_surface
from ..operators import background as bg
from ..operators import normalize as norm
from ..operators import polish
from ..plans.joins import lookup_join, running_max
from ..schema import INTENSITY, NORMALIZED, PROBE, PROBESET, SAMPLE, TRANSCRIPT_CLUSTER
from ..session import checkpoint_dir, path_exists, scratch_path
from ..sources import cel, cells, console
from ..sources.tables import read_design, read_table, table_path
from . import jobs, outputs

OUTPUT_SUFFIX = ".background_corrected.parquet"
LATE_AFTER_DAYS = 7
# The array that the design tables describe, as Command Console scans name it.
DESIGN_ARRAY = "ZX-2_0"


def _files(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "cel_files")


def _maps(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    return ann.probe_maps(*read_design(spark, data_dir))


def _map_for(spark: SparkSession, data_dir: str, target: str) -> DataFrame:
    ps_map, tc_map = _maps(spark, data_dir)
    return tc_map if target == TRANSCRIPT_CLUSTER else ps_map


# --- decoding and checks ---------------------------------------------------

def read_cel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decoded intensities of every scan, one file per sample name (the latest), every cell of the array."""
    return cel.read_cel(_files(spark, data_dir))


def scan_cells(spark: SparkSession, data_dir: str, report_path: str | None = None) -> DataFrame:
    """Every cell of every decodable scan of all formats, through the ``array_scans`` source.

    Undecodable files are written to ``report_path`` (a fresh folder under the
    checkpoint folder by default) with their reason.
    """
    tables = [table_path(data_dir, t) for t in ("cel_files", "console_scans")]
    older, newer = (cells.load(spark, t, report=True) for t in tables)
    jobs.write_parquet(older.unionByName(newer), report_path or scratch_path(spark, "undecodable"))
    older, newer = (cells.load(spark, t) for t in tables)
    return older.unionByName(newer)


def read_console_scans(spark: SparkSession, data_dir: str, quarantine_path: str | None = None) -> DataFrame:
    """Decoded intensities of every Command Console scan, of any array type, one file per sample name (the latest).

    Files that are no whole scan go to ``quarantine_path`` with the reason.
    """
    files = read_table(spark, data_dir, "console_scans")
    bad = console.check(files).where("reason IS NOT NULL").select("path", SAMPLE, "modification_time", "reason")
    jobs.write_parquet(bad, quarantine_path or scratch_path(spark, "console_quarantine"))
    return console.read_console(files)


def cel_file_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validation of every scan file: format, size, decodability, reason and duplicate sample names."""
    return cel.cel_file_check(_files(spark, data_dir))


def scan_headers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Header facts of each decodable scan: version, size, algorithm, scan time, masked and outlier counts."""
    return cel.scan_headers(_files(spark, data_dir))


def late_scans_from(headers: DataFrame, late_after_days: int = LATE_AFTER_DAYS) -> DataFrame:
    """Flag files scanned long before arrival, or earlier than a file that arrived before them."""
    h = headers.withColumn("_arr", F.unix_micros("arrival")).withColumn("_scan", F.unix_micros("scan_time"))
    h = running_max(h, "_arr", "_scan", "_prev_max")
    lag = (F.col("_arr") - F.col("_scan")) / 3.6e9
    late = F.coalesce(lag > late_after_days * 24, F.lit(False)) | \
        F.coalesce(F.col("_scan") < F.col("_prev_max"), F.lit(False))
    return h.select("path", "sample", "scan_time", "arrival", lag.alias("lag_hours"), late.alias("late"))


def late_scan_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scan files arriving more than a week after their scan, or earlier-scanned than a file that arrived before them."""
    return late_scans_from(cel.scan_headers(_files(spark, data_dir)))


def scan_qc_from(raw: DataFrame, tc_map: DataFrame) -> DataFrame:
    """Per scan: cells, PM cells, range and mean over all cells, exact PM median, saturated and low counts."""
    pm_probes = tc_map.select(PROBE).distinct().withColumn("_pm", F.lit(True))
    flagged = lookup_join(raw, pm_probes, PROBE, "left")
    v = F.col(INTENSITY)
    return flagged.groupBy(SAMPLE).agg(
        F.count(F.lit(1)).alias("cells"),
        F.count(F.col("_pm")).alias("pm_cells"),
        F.min(v).alias("min_value"), F.max(v).alias("max_value"), F.avg(v).alias("mean_value"),
        F.median(F.when(F.col("_pm"), v)).alias("pm_median"),
        F.count(F.when(v >= 65535, 1)).alias("saturated"),
        F.count(F.when(v <= 20, 1)).alias("low"))


def scan_qc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-scan raw intensity summary over all cells and PM cells, to spot failed or saturated arrays."""
    _, tc_map = _maps(spark, data_dir)
    return scan_qc_from(cel.read_cel(_files(spark, data_dir)), tc_map)


def scan_background_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per scan: raw quality figures next to the fitted background model, flagging failed fits.

    The decoded cells feed both the quality summary and the fit, so they are
    persisted and decoded once.  ``fit_ok`` is false when a parameter is
    missing or not positive (for example a scan too small or too flat to fit).
    """
    _, tc_map = _maps(spark, data_dir)
    raw = cel.read_cel(_files(spark, data_dir)).persist(StorageLevel.MEMORY_AND_DISK)
    qc = scan_qc_from(raw, tc_map)
    params = bg.background_params(ann.annotate(raw, tc_map, TRANSCRIPT_CLUSTER))
    ok = F.coalesce((F.col("mu") > 0) & (F.col("sigma") > 0) & (F.col("alpha") > 0)
                    & ~F.isnan("mu") & ~F.isnan("sigma") & ~F.isnan("alpha"), F.lit(False))
    return qc.join(params, SAMPLE, "left").select(
        SAMPLE, "cells", "pm_cells", "pm_median", "saturated", "low", "mu", "sigma", "alpha",
        ok.alias("fit_ok"), (F.col("sigma") / F.col("mu")).alias("noise_ratio"))


# --- annotation and correction ---------------------------------------------

def annotate_scans(spark: SparkSession, data_dir: str, target: str) -> DataFrame:
    """Decoded scans restricted to PM probes with their target at ``target`` level, one row per map row."""
    return ann.annotate(cel.read_cel(_files(spark, data_dir)), _map_for(spark, data_dir, target), target)


def annotate_scans_tc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decoded scans restricted to PM probes with their transcript clusters, fanning out per map row."""
    return annotate_scans(spark, data_dir, TRANSCRIPT_CLUSTER)


def annotate_scans_ps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decoded scans restricted to PM probes with their probe set names."""
    return annotate_scans(spark, data_dir, PROBESET)


def background_params(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per scan, the fitted background model (mu, sigma, alpha) from its annotated PM intensities."""
    annotated = annotate_scans(spark, data_dir, TRANSCRIPT_CLUSTER)
    return bg.background_params(annotated)


def corrected_from(annotated: DataFrame) -> DataFrame:
    """Fit each sample's background on its annotated rows and correct them.

    The annotated rows feed both the fit and the correction, so they are
    persisted; the corrected rows are checkpointed to cut the decode lineage.
    """
    annotated = annotated.persist(StorageLevel.MEMORY_AND_DISK)
    params = bg.background_params(annotated)
    return bg.background_correct(annotated, params)


def background_correct(spark: SparkSession, data_dir: str) -> DataFrame:
    """Annotated PM intensities replaced by their expected true signal under each scan's fitted model."""
    return corrected_from(annotate_scans(spark, data_dir, TRANSCRIPT_CLUSTER))


def background_correct_fixed(spark: SparkSession, data_dir: str) -> DataFrame:
    """The correction formula alone, with mu = 100, sigma = 20, alpha = 0.01 for every sample."""
    return bg.correct_with(annotate_scans(spark, data_dir, TRANSCRIPT_CLUSTER), 100.0, 20.0, 0.01)


# --- normalization and summarization ---------------------------------------

def _corrected_durable(spark: SparkSession, data_dir: str, target: str) -> DataFrame:
    checkpoint_dir(spark)
    return corrected_from(annotate_scans(spark, data_dir, target)).checkpoint()


def normalize_scans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Background-corrected scan intensities quantile-normalized across all scans at cluster level."""
    corrected = _corrected_durable(spark, data_dir, TRANSCRIPT_CLUSTER)
    return norm.quantile_normalize(corrected, TRANSCRIPT_CLUSTER)


def expression_from(corrected: DataFrame, target: str, partitions: int | None = None) -> DataFrame:
    """Quantile-normalize corrected rows, then log2 and median polish per target, in ``partitions`` tasks."""
    normalized = norm.quantile_normalize(corrected, target)
    return polish.summarize(normalized, target, NORMALIZED, sizes_from=corrected, partitions=partitions)


def summarize_transcripts_scans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalized scan intensities summarized into one log2 value per cluster and scan."""
    return expression_from(_corrected_durable(spark, data_dir, TRANSCRIPT_CLUSTER), TRANSCRIPT_CLUSTER)


def expression_transcript_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw scans and design tables to one log2 expression value per cluster and sample."""
    return expression_from(_corrected_durable(spark, data_dir, TRANSCRIPT_CLUSTER), TRANSCRIPT_CLUSTER)


def expression_probesets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw scans and design tables to one log2 expression value per probe set and sample."""
    return expression_from(_corrected_durable(spark, data_dir, PROBESET), PROBESET)


def newest_scans(files: DataFrame, console_files: DataFrame, array_type: str = DESIGN_ARRAY) -> DataFrame:
    """Cells of the scans in both formats: sample, probe, intensity_value.

    Within a format, a sample's latest decodable file counts.  Command Console
    scans of another array type are left out.  Between formats the later file
    counts, and the older format where both arrived at once.
    """
    older = cel.decoded_cells(files).withColumns({"array_type": F.lit(None).cast("string"), "_console": F.lit(False)})
    cells = older.unionByName(console.decoded_cells(console_files).withColumn("_console", F.lit(True)))
    w = Window.partitionBy(SAMPLE)
    file = F.struct("modification_time", "path", "array_type")
    cells = cells.withColumns({"_old": F.max(F.when(~F.col("_console"), file)).over(w),
                               "_new": F.max(F.when(F.col("_console"), file)).over(w)})
    new_counts = F.coalesce(F.col("_new.array_type") == array_type, F.lit(False)) & \
        (F.col("_old").isNull() | (F.col("_new.modification_time") > F.col("_old.modification_time")))
    wanted = F.when(new_counts, F.col("_new.path")).otherwise(F.col("_old.path"))
    return cells.where((F.col("_console") == new_counts) & (F.col("path") == wanted)).select(SAMPLE, PROBE, INTENSITY)


def rejected_scans(files: DataFrame, console_files: DataFrame, array_type: str = DESIGN_ARRAY) -> DataFrame:
    """Files of both formats that cannot be decoded or belong to another array, with the reason."""
    other = F.when(~F.col("array_type").eqNullSafe(array_type), F.lit("other_array_type"))
    checked = console.check(console_files).withColumn("reason", F.coalesce("reason", other)).where("reason IS NOT NULL")
    return cel.quarantine(files).unionByName(checked.select("path", SAMPLE, "modification_time", "reason"))


def expression_all_scans(spark: SparkSession, data_dir: str, output_path: str | None = None,
                         partitions: int | None = None) -> DataFrame:
    """All scans of both formats together to one log2 expression value per cluster and sample, written as Parquet.

    The polish runs in ``partitions`` tasks, by default one per sample.
    Unusable files go to ``<output_path>_rejected``.  Fails if the output exists.
    """
    output = (output_path or scratch_path(spark, "expression_all_scans")).rstrip("/")
    if path_exists(spark, output):
        raise FileExistsError(f"output path already exists: {output}")
    files, console_files = _files(spark, data_dir), read_table(spark, data_dir, "console_scans")
    jobs.write_parquet(rejected_scans(files, console_files), f"{output}_rejected")
    _, tc_map = _maps(spark, data_dir)
    checkpoint_dir(spark)
    corrected = corrected_from(ann.annotate(newest_scans(files, console_files), tc_map, TRANSCRIPT_CLUSTER)).checkpoint()
    partitions = partitions or corrected.select(SAMPLE).distinct().count() or 1
    jobs.write_parquet(expression_from(corrected, TRANSCRIPT_CLUSTER, partitions), output)
    return spark.read.parquet(output)


def rma(raw: DataFrame, probe_map: DataFrame, target: str = TRANSCRIPT_CLUSTER) -> DataFrame:
    """Raw intensities (sample, probe, intensity_value) to expression (target, sample, value).

    The whole method as one chain of DataFrame transforms: keep PM probes and
    attach targets, correct each sample's background, quantile-normalize
    across samples, then log2 and median polish per target.
    """
    return (raw.transform(lambda df: ann.annotate(df, probe_map, target))
            .transform(corrected_from)
            .transform(lambda df: expression_from(df, target)))


# --- the surface of the arrays ----------------------------------------------

def array_blemishes(spark: SparkSession, data_dir: str, mask_path: str | None = None) -> DataFrame:
    """Scratches and bubbles on the arrays of a study.

    The damaged cells are written to ``mask_path`` (a fresh folder under the
    checkpoint folder by default), so that they can be left out of later steps.
    """
    files = read_table(spark, data_dir, "study_scans")
    mask = mask_path or scratch_path(spark, "damaged_cells")
    sizes = cel.chosen_scans(cel.scan_info(files))
    jobs.write_parquet(array_surface.damaged_cells(cel.read_cel(files), sizes), mask)
    return array_surface.blemishes(spark.read.parquet(mask))


def detection_calls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which probe sets each scan detects above the array's own background."""
    design = read_design(spark, data_dir)
    return array_surface.detection_calls(read_cel(spark, data_dir), design[0].select(F.col("fid").alias(PROBE)), ann.probe_maps(*design)[0])


# --- ingestion with resume -------------------------------------------------

def output_stem(sample_col: str = SAMPLE):
    """Scan basename with one trailing '.CEL.gz' removed (other extensions kept)."""
    s = F.col(sample_col)
    return F.when(s.endswith(".CEL.gz"), F.expr(f"substring({sample_col}, 1, length({sample_col}) - 7)")) \
        .otherwise(s)


def pending_scans(files: DataFrame, listing: DataFrame) -> DataFrame:
    """Scan files with no output yet: path, sample, output_name.

    A scan is done when some listed output path's last component equals
    '<stem>.background_corrected.parquet', whatever its length; temporary and
    partial files never match.
    """
    f = files.select("path", cel.basename().alias(SAMPLE)) \
        .withColumn("output_name", F.concat(output_stem(), F.lit(OUTPUT_SUFFIX)))
    done = listing.select(cel.basename().alias("output_name")).distinct()
    return f.join(done, "output_name", "left_anti").select("path", SAMPLE, "output_name")


def resume_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scan files that still need processing after a stopped run, with the output name each will get."""
    return pending_scans(_files(spark, data_dir), read_table(spark, data_dir, "output_listing"))


def ingest(spark: SparkSession, files: DataFrame, listing: DataFrame, probe_map: DataFrame,
           output_dir: str, quarantine_dir: str, target: str = TRANSCRIPT_CLUSTER) -> DataFrame:
    """Correct newly arrived scans at ``target`` level and add one Parquet output per sample to ``output_dir``.

    Scans already listed as done, or with an output in the folder, are skipped;
    undecodable files are written to ``quarantine_dir`` with their reason.  The
    tasks write each output under its name '<stem>.background_corrected.parquet'.
    An output that already exists is never replaced.  Returns the corrected rows of this run.
    """
    done = listing.select("path").unionByName(outputs.finished_outputs(spark, output_dir))
    todo = lookup_join(files, pending_scans(files, done).select("path"), "path", "left_semi")
    jobs.write_parquet(cel.quarantine(todo), quarantine_dir)
    checkpoint_dir(spark)
    corrected = corrected_from(ann.annotate(cel.read_cel(todo), probe_map, target)).checkpoint()
    named = corrected.withColumn("_output", F.concat(output_stem(), F.lit(OUTPUT_SUFFIX)))
    outputs.write_outputs(named, "_output", output_dir)
    return corrected.select(SAMPLE, PROBE, target, INTENSITY)


def _ingest_level(spark: SparkSession, data_dir: str, output_dir: str | None, target: str) -> DataFrame:
    base = output_dir or scratch_path(spark, "corrected_store")
    # each run reports its own undecodable files
    quarantine = base.rstrip("/") + f"_quarantine/run-{uuid.uuid4().hex[:12]}"
    return ingest(spark, _files(spark, data_dir), read_table(spark, data_dir, "output_listing"),
                  _map_for(spark, data_dir, target), base, quarantine, target)


def ingest_scans(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Correct newly arrived scans and add one output per sample, skipping scans already done."""
    return _ingest_level(spark, data_dir, output_dir, TRANSCRIPT_CLUSTER)


def ingest_scans_probesets(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Like ``ingest_scans``, with one corrected row per sample, probe and probe set."""
    return _ingest_level(spark, data_dir, output_dir, PROBESET)


RESUME_INGEST_SQL = """
WITH f AS (SELECT path, regexp_extract(path, '[^/]*$') AS sample FROM cel_files),
n AS (SELECT path, sample,
             CASE WHEN ends_with(sample, '.CEL.gz') THEN left(sample, length(sample) - 7) ELSE sample END
             || '.background_corrected.parquet' AS output_name FROM f)
SELECT path, sample, output_name FROM n
WHERE output_name NOT IN (SELECT regexp_extract(path, '[^/]*$') FROM output_listing)
"""
