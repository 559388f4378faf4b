"""Jobs over the delivered corrected store and the design tables, by data folder.

Every function takes ``(spark, data_dir)``, reads the tables it needs from
``data_dir`` and returns the result DataFrame.  Jobs whose purpose is to write
(normalize_job, summarize_job, ...) write into a fresh folder under the
session's checkpoint folder and return what they wrote.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import annotation as ann
from ..operators import normalize as norm
from ..operators import polish, probe_model
from ..operators import quality
from ..schema import INTENSITY, NORMALIZED, PROBE, PROBESET, SAMPLE, TRANSCRIPT_CLUSTER, VALUE
from ..session import scratch_path
from ..sources.tables import read_corrected, read_design, table_path
from . import jobs


# --- design tables ---------------------------------------------------------

def probeset_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """PM probes with the names of the probe sets they belong to: distinct (probe, fsetid, probeset)."""
    pm, fs, _ = read_design(spark, data_dir)
    return ann.probeset_links(pm, fs)


def transcript_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """PM probes with the core transcript clusters of their probe sets: distinct (probe, fsetid, cluster)."""
    pm, _, core = read_design(spark, data_dir)
    return ann.transcript_links(pm, core)


def full_annotation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Probe, probe set and cluster, keeping links known from one side only (null probe for cluster-only links)."""
    return ann.full_annotation(*read_design(spark, data_dir))


def probeset_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """The probe set level map used for annotation: distinct (probe, probeset) without nulls."""
    return ann.probeset_map(ann.full_annotation(*read_design(spark, data_dir)))


def transcript_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """The cluster level map: (probe, cluster) once per probe set linking them, so shared probes count per copy."""
    return ann.transcript_map(ann.full_annotation(*read_design(spark, data_dir)))


def design_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Inconsistencies between the design tables that change the maps: counts per kind with the smallest example id."""
    return ann.design_check(*read_design(spark, data_dir))


def probe_fanout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per probe, how many probe sets and clusters it reaches, to size the fan-out of annotation."""
    ps_map, tc_map = ann.probe_maps(*read_design(spark, data_dir))
    return ann.probe_fanout(ps_map, tc_map)


def build_probe_maps(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Write the probe set map and the transcript map as Parquet; return both stacked."""
    ps_map, tc_map = ann.probe_maps(*read_design(spark, data_dir))
    out = output_dir or scratch_path(spark, "probe_maps")
    jobs.write_parquet(ps_map, out.rstrip("/") + "/probeset_map")
    jobs.write_parquet(tc_map, out.rstrip("/") + "/transcript_map")
    return ann.stacked_maps(spark.read.parquet(out.rstrip("/") + "/probeset_map"),
                            spark.read.parquet(out.rstrip("/") + "/transcript_map"))


# --- corrected store -------------------------------------------------------

def _store(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_corrected(spark, table_path(data_dir, "corrected_probes"))


def _cluster_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct store rows with a cluster: (sample, probe, transcript_cluster, intensity_value) multiset."""
    return quality.dedupe(_store(spark, data_dir)).where(F.col(TRANSCRIPT_CLUSTER).isNotNull()) \
        .select(SAMPLE, "probe", TRANSCRIPT_CLUSTER, INTENSITY)


def read_corrected_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """The corrected store with its declared schema, names matched ignoring case; every row, repeats included."""
    return _store(spark, data_dir)


def dedupe_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """The corrected store with redelivered copies (exactly equal rows) kept once."""
    return quality.dedupe(_store(spark, data_dir))


def check_corrected(spark: SparkSession, data_dir: str, quarantine_path: str | None = None) -> DataFrame:
    """Classify store rows; write the non-'ok' rows to a quarantine table; return counts per status."""
    # classified rows feed both the quarantine write and the counts
    classified = quality.classify_rows(_store(spark, data_dir)).persist()
    jobs.write_parquet(quality.quarantine_rows(classified), quarantine_path or scratch_path(spark, "quarantine"))
    return quality.check_corrected(classified)


def sample_qc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-sample quality: rows, probes present and missing, invalid values, range, exact median, redelivery flag."""
    return quality.sample_qc(_store(spark, data_dir))


def target_size_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Polish matrix size per cluster (rows, samples, slots, cells, share, rank) to find the hot targets."""
    rows = quality.dedupe(_store(spark, data_dir)).where(F.col(TRANSCRIPT_CLUSTER).isNotNull())
    return quality.target_size_profile(rows)


def approx_target_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per cluster: exact rows, estimated distinct samples and probes (HyperLogLog), for quick sizing of very large stores."""
    return quality.approx_target_profile(_cluster_rows(spark, data_dir))


def approx_sample_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate per-sample percentiles from quantile sketches for fast quality checks."""
    return quality.approx_sample_quantiles(quality.dedupe(_store(spark, data_dir)))


def approx_rank_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """The common reference distribution estimated from per-sample quantile sketches instead of exact ranks."""
    return quality.approx_rank_means(_cluster_rows(spark, data_dir))


def log2_transform(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster-level store rows on the log2 scale, flagging intensities that have no logarithm."""
    return polish.log2_transform(_cluster_rows(spark, data_dir), INTENSITY, TRANSCRIPT_CLUSTER)


def rank_within_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ranks of intensities within each sample, ties broken by probe then cluster; null intensities unranked."""
    return norm.rank_within_sample(_cluster_rows(spark, data_dir), INTENSITY, ("probe", TRANSCRIPT_CLUSTER))


def rank_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean intensity at each rank over the samples having that rank: the common distribution."""
    return norm.rank_means(norm.rank_within_sample(_cluster_rows(spark, data_dir), INTENSITY,
                                                   ("probe", TRANSCRIPT_CLUSTER)))


def quantile_normalize_dense(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quantile normalization where tied intensities share the rank mean at their dense rank."""
    return norm.quantile_normalize(_cluster_rows(spark, data_dir), TRANSCRIPT_CLUSTER, ties="dense")


def quantile_normalize_average(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quantile normalization where tied intensities take the rank mean at their average rank."""
    return norm.quantile_normalize(_cluster_rows(spark, data_dir), TRANSCRIPT_CLUSTER, ties="average")


def quantile_normalize_probesets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quantile normalization of the store at probe set level (distinct sample, probe, probe set, intensity rows)."""
    rows = jobs.probeset_rows(_store(spark, data_dir))
    return norm.quantile_normalize(rows, PROBESET)


def normalize_job(spark: SparkSession, data_dir: str, output_path: str | None = None) -> DataFrame:
    """Normalize the store at its inferred level and write Parquet (fails if the output exists)."""
    return jobs.normalize_job(spark, table_path(data_dir, "corrected_probes"),
                              output_path or scratch_path(spark, "normalized"))


def probe_level_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Expression per cluster and sample with its standard error, to spot arrays that measure poorly."""
    return probe_model.probe_level_model(normalize_job(spark, data_dir), TRANSCRIPT_CLUSTER, NORMALIZED)


def summarize_job(spark: SparkSession, data_dir: str, output_path: str | None = None) -> DataFrame:
    """log2 and median polish per cluster of the store's intensities, written as Parquet, one file per sample."""
    return jobs.summarize_job(spark, table_path(data_dir, "corrected_probes"),
                              output_path or scratch_path(spark, "expression"))


def summarize_probeset_job(spark: SparkSession, data_dir: str, output_path: str | None = None) -> DataFrame:
    """log2 and median polish per probe set of the store's distinct probe set rows, written as Parquet."""
    raw = _store(spark, data_dir)
    rows = raw.select(SAMPLE, PROBE, PROBESET, INTENSITY)
    out = polish.summarize(rows, PROBESET, INTENSITY, distinct=True, sizes_from=raw)
    path = output_path or scratch_path(spark, "expression_probesets")
    jobs.write_parquet(out, path)
    return spark.read.parquet(path)


def normalize_and_summarize(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Normalization and cluster summarization back to back, both written; expression per cluster and sample."""
    base = output_dir or scratch_path(spark, "rma")
    return jobs.normalize_and_summarize(spark, table_path(data_dir, "corrected_probes"),
                                        base.rstrip("/") + "/normalized", base.rstrip("/") + "/expression")


def probe_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each cluster as a samples-by-slots layout: rows numbered per (cluster, sample) by probe, then value."""
    logged = polish.log2_transform(_cluster_rows(spark, data_dir), INTENSITY, TRANSCRIPT_CLUSTER)
    return polish.probe_matrix(logged, TRANSCRIPT_CLUSTER, VALUE)


def _polish_clusters(spark: SparkSession, data_dir: str, output: str, align: str = "position") -> DataFrame:
    """Cluster rows of the store, repeats once, log2 and polished."""
    raw = _store(spark, data_dir).select(*quality.STORE_COLUMNS)
    return polish.summarize(raw, TRANSCRIPT_CLUSTER, INTENSITY, output, align, distinct=True, sizes_from=raw)


def median_polish_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """The fitted additive model of every cluster: residual per cell with probe, sample and overall effects."""
    return _polish_clusters(spark, data_dir, "cells")


def polish_convergence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per cluster: matrix size, iterations used and whether median polish converged within the limit."""
    return _polish_clusters(spark, data_dir, "convergence")


def probe_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per cluster and slot: fitted probe effect and the median absolute residual, to spot bad probes."""
    return _polish_clusters(spark, data_dir, "probes")


def summarize_aligned_by_probe(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster expression with matrix columns aligned by (probe, copy), so a missing probe leaves a gap instead of shifting."""
    return _polish_clusters(spark, data_dir, "expression", align="probe")



def expression_qc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-sample expression and relative-log-expression summary after normalizing and summarizing the store."""
    base = scratch_path(spark, "expression_qc")
    expression = jobs.normalize_and_summarize(spark, table_path(data_dir, "corrected_probes"),
                                              base + "/normalized", base + "/expression")
    return quality.expression_qc(expression, TRANSCRIPT_CLUSTER)


def probeset_convergence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per probe set: matrix size, iterations used and convergence of median polish, to size the many small fits."""
    raw = _store(spark, data_dir)
    rows = raw.select(SAMPLE, PROBE, PROBESET, INTENSITY)
    return polish.summarize(rows, PROBESET, INTENSITY, "convergence", distinct=True, sizes_from=raw)
