"""Analyses of finished expression values: tissues, splicing, components, and scores for new samples.

Functions named after a job take ``(spark, data_dir)``; the ``*_from`` helpers
take DataFrames, so they run on any expression table (target, sample, value).
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.ml.functions import array_to_vector
from pyspark.mllib.linalg.distributed import RowMatrix
from pyspark.mllib.util import MLUtils
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.student import two_sided_p
from ..operators import normalize as norm
from ..operators import polish
from ..schema import INTENSITY, NORMALIZED, PROBE, PROBESET, SAMPLE, TRANSCRIPT_CLUSTER, VALUE
from ..session import scratch_path
from ..sources import exports as ex
from ..sources.tables import read_corrected, read_table, table_path
from . import jobs
from .joins import global_row_number, lookup_join

# Both groups' variances under this: no test is possible.
LEAST_VARIANCE = 1e-12


def _store(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_corrected(spark, table_path(data_dir, "corrected_probes"))


def _expression(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    """The store's normalized rows and its expression per cluster and sample, both written tables."""
    base = scratch_path(spark, "analysis")
    expression = jobs.normalize_and_summarize(spark, table_path(data_dir, "corrected_probes"), base + "/normalized", base + "/expression")
    return spark.read.parquet(base + "/normalized"), expression


# --- differences between tissues ---------------------------------------------

def tissue_of(sample):
    """The tissue in a sample name: the last part but one of what precedes the first dot (null under three parts)."""
    parts = F.split(F.substring_index(sample, ".", 1), "_")
    return F.when(F.size(parts) >= 3, F.lower(F.element_at(parts, -2)))


def differential_expression_from(expression: DataFrame) -> DataFrame:
    """Per cluster and tissue, Welch's t test of its samples against all others.

    Every (cluster, tissue) is reduced to count, mean and squared deviations
    first; the other tissues' figures follow from the cluster's totals.  The p
    values are adjusted per tissue by the Benjamini-Hochberg method.
    """
    groups = expression.where(F.col(VALUE).isNotNull()).withColumn("tissue", tissue_of(F.col(SAMPLE))).where("tissue IS NOT NULL") \
        .groupBy(TRANSCRIPT_CLUSTER, "tissue").agg(F.count(VALUE).alias("n"), F.avg(VALUE).alias("mean"),
                                                   (F.var_pop(VALUE) * F.count(VALUE)).alias("squares"))
    cluster = Window.partitionBy(TRANSCRIPT_CLUSTER)
    groups = groups.withColumns({"all_n": F.sum("n").over(cluster), "centre": F.sum(F.col("n") * F.col("mean")).over(cluster)}) \
        .withColumn("shift", F.col("mean") - F.col("centre") / F.col("all_n")) \
        .withColumn("about_centre", F.col("squares") + F.col("n") * F.col("shift") ** 2) \
        .withColumn("all_squares", F.sum("about_centre").over(cluster)) \
        .withColumn("rest_n", F.col("all_n") - F.col("n")).where("n >= 2 AND rest_n >= 2") \
        .withColumn("rest_shift", -F.col("n") * F.col("shift") / F.col("rest_n")) \
        .withColumn("rest_squares", F.greatest(F.lit(0.0), F.col("all_squares") - F.col("about_centre") - F.col("rest_n") * F.col("rest_shift") ** 2))
    groups = groups.withColumns({"v": F.col("squares") / (F.col("n") - 1), "rest_v": F.col("rest_squares") / (F.col("rest_n") - 1)}) \
        .where((F.col("v") >= LEAST_VARIANCE) | (F.col("rest_v") >= LEAST_VARIANCE)) \
        .withColumns({"e": F.col("v") / F.col("n"), "rest_e": F.col("rest_v") / F.col("rest_n"), "difference": F.col("shift") - F.col("rest_shift")})
    tests = groups.select(
        TRANSCRIPT_CLUSTER, "tissue", F.col("n").alias("samples"), "difference",
        (F.col("difference") / F.sqrt(F.col("e") + F.col("rest_e"))).alias("t_statistic"),
        ((F.col("e") + F.col("rest_e")) ** 2 / (F.col("e") ** 2 / (F.col("n") - 1) + F.col("rest_e") ** 2 / (F.col("rest_n") - 1))).alias("freedom"))

    @F.pandas_udf("double")
    def p_value(t: pd.Series, freedom: pd.Series) -> pd.Series:
        return pd.Series(two_sided_p(t, freedom))

    tests = tests.withColumn("p_value", p_value("t_statistic", "freedom"))
    # A tissue has one row per cluster of the array, whatever the number of samples.
    tissue = Window.partitionBy("tissue")
    by_p = tissue.orderBy("p_value", TRANSCRIPT_CLUSTER)
    return tests.withColumn("scaled", F.col("p_value") * F.count(F.lit(1)).over(tissue) / F.row_number().over(by_p)) \
        .withColumn("adjusted_p", F.least(F.lit(1.0), F.min("scaled").over(by_p.rowsBetween(0, Window.unboundedFollowing)))) \
        .select(TRANSCRIPT_CLUSTER, "tissue", "samples", "difference", "t_statistic", "p_value", "adjusted_p")


def differential_expression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clusters whose expression in one tissue differs from that in all others, with adjusted significance."""
    return differential_expression_from(_expression(spark, data_dir)[1])


# --- probe sets against their cluster ----------------------------------------

def splicing_index_from(store: DataFrame, clusters: DataFrame, probesets: DataFrame) -> DataFrame:
    """Each probe set's expression minus its cluster's per sample, and how far that lies from the pair's median."""
    pairs = store.where(F.col(TRANSCRIPT_CLUSTER).isNotNull()).select(PROBESET, TRANSCRIPT_CLUSTER, SAMPLE).distinct()
    rows = pairs.join(probesets.withColumnRenamed(VALUE, "probeset_value"), [PROBESET, SAMPLE], "left") \
        .join(clusters.withColumnRenamed(VALUE, "cluster_value"), [TRANSCRIPT_CLUSTER, SAMPLE], "left") \
        .withColumn("splicing_index", F.col("probeset_value") - F.col("cluster_value"))
    usual = F.median("splicing_index").over(Window.partitionBy(PROBESET, TRANSCRIPT_CLUSTER))
    return rows.select(PROBESET, TRANSCRIPT_CLUSTER, SAMPLE, "probeset_value", "cluster_value", "splicing_index",
                       (F.col("splicing_index") - usual).alias("deviation"))


def splicing_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parts of a transcript that some samples use differently: probe set against cluster expression per sample."""
    store = _store(spark, data_dir)
    normalized = norm.quantile_normalize(jobs.probeset_rows(store), PROBESET)
    path = scratch_path(spark, "expression_probesets")
    jobs.write_parquet(polish.summarize(normalized, PROBESET, NORMALIZED, sizes_from=store), path)
    return splicing_index_from(store, _expression(spark, data_dir)[1], spark.read.parquet(path))


# --- principal components ----------------------------------------------------

def expression_components_from(expression: DataFrame, components: int = 2) -> DataFrame:
    """Each sample's coordinates on the leading principal components of centred expression.

    One vector per sample, as long as the array has clusters, goes through
    MLlib's distributed singular value decomposition; only the directions (one
    number per cluster) return to the driver.  The largest score is positive.
    """
    spark = expression.sparkSession
    names = global_row_number(expression.select(TRANSCRIPT_CLUSTER).distinct(), [F.col(TRANSCRIPT_CLUSTER)], "place")
    centres = expression.groupBy(TRANSCRIPT_CLUSTER).agg(F.avg(VALUE).alias("centre")).join(names, TRANSCRIPT_CLUSTER).persist()
    width = centres.count()
    cells = lookup_join(expression, centres, TRANSCRIPT_CLUSTER).select(
        SAMPLE, "place", F.coalesce(F.col(VALUE) - F.col("centre"), F.lit(0.0)).alias("x")).persist()
    schema = f"{SAMPLE} string, component int, score double, share double"
    total = cells.agg(F.sum(F.col("x") ** 2)).first()[0]
    if not total:
        return spark.createDataFrame([], schema)

    def vector(rows: pd.DataFrame) -> pd.DataFrame:
        x = np.zeros(width)
        x[rows["place"] - 1] = rows["x"]
        return pd.DataFrame({"x": [x]})

    vectors = cells.groupBy(SAMPLE).applyInPandas(vector, "x array<double>").select(array_to_vector("x").alias("x"))
    found = RowMatrix(MLUtils.convertVectorColumnsFromML(vectors, "x")).computeSVD(min(components, width)).V.toArray()
    directions = spark.createDataFrame(pd.DataFrame({"place": np.arange(1, width + 1), "direction": found.tolist()}), "place long, direction array<double>")
    scores = lookup_join(cells, directions, "place").select(SAMPLE, "x", F.posexplode("direction").alias("component", "weight")) \
        .groupBy(SAMPLE, (F.col("component") + 1).alias("component")).agg(F.sum(F.col("x") * F.col("weight")).alias("score")).persist()
    sizes = scores.groupBy("component").agg(F.max(F.abs("score")).alias("largest"), (F.sum(F.col("score") ** 2) / total).alias("share"))
    signs = scores.join(F.broadcast(sizes), "component").where(F.abs("score") >= F.col("largest") * (1 - 1e-6)) \
        .groupBy("component", "share").agg(F.signum(F.min_by("score", SAMPLE)).alias("sign")).where("share >= 1e-9")
    return scores.join(F.broadcast(signs), "component").select(SAMPLE, "component", (F.col("score") * F.col("sign")).alias("score"), "share")


def expression_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every sample on the two directions along which expression varies most, to show outliers and batch effects."""
    return expression_components_from(_expression(spark, data_dir)[1])


# --- new samples on the store's scale ----------------------------------------

def write_reference(spark: SparkSession, data_dir: str, output_dir: str) -> None:
    """Write what new samples are scored by: the store's ``rank_means`` and ``probe_effects``.

    A probe's effect is the median, over the stored samples, of its log2
    normalized intensity minus the sample's expression of the cluster.
    """
    normalized, expression = _expression(spark, data_dir)
    rows = jobs.prepare_store(spark.read.parquet(table_path(data_dir, "corrected_probes")), TRANSCRIPT_CLUSTER)
    jobs.write_parquet(norm.rank_means(norm.rank_within_sample(rows, INTENSITY, (PROBE, TRANSCRIPT_CLUSTER))), output_dir + "/rank_means")
    effects = polish.log2_values(normalized, NORMALIZED, "logged").join(expression, [TRANSCRIPT_CLUSTER, SAMPLE]) \
        .groupBy(PROBE, TRANSCRIPT_CLUSTER).agg(F.median(F.col("logged") - F.col(VALUE)).alias("effect"))
    jobs.write_parquet(effects, output_dir + "/probe_effects")


def score_samples(rows: DataFrame, means: DataFrame, effects: DataFrame) -> DataFrame:
    """Expression of new samples (sample, probe, transcript_cluster, intensity_value) by a written reference.

    Each sample's ranks are stretched over the reference distribution, so its
    result depends on no other new sample.
    """
    means = means.select("rank", "mean_intensity")
    after = means.select((F.col("rank") - 1).alias("rank"), F.col("mean_intensity").alias("next_mean"))
    steps = means.join(after, "rank", "left").withColumnRenamed("rank", "step")
    last = means.agg(F.max("rank")).first()[0] or 1
    ranked = norm.rank_within_sample(rows, INTENSITY, (PROBE, TRANSCRIPT_CLUSTER)) \
        .withColumn("n", F.count(INTENSITY).over(Window.partitionBy(SAMPLE))) \
        .withColumn("position", F.when(F.col("n") > 1, 1 + (F.col("rank") - 1) * (last - 1) / (F.col("n") - 1)).otherwise(F.lit(1.0))) \
        .withColumn("step", F.when(F.col("rank").isNotNull(), F.floor("position")))
    placed = lookup_join(ranked, steps, "step", "left").withColumn(
        "mean", F.col("mean_intensity") + (F.col("position") - F.col("step")) * (F.coalesce("next_mean", "mean_intensity") - F.col("mean_intensity")))
    cell = F.col("logged") - F.col("effect")
    return lookup_join(polish.log2_values(placed, "mean", "logged"), effects, [PROBE, TRANSCRIPT_CLUSTER], "left") \
        .groupBy(TRANSCRIPT_CLUSTER, SAMPLE).agg(F.median(cell).alias(VALUE), F.count(cell).alias("cells"))


def score_new_samples(spark: SparkSession, data_dir: str, reference_dir: str | None = None) -> DataFrame:
    """Expression of newly exported samples on the stored samples' scale, without reprocessing the store.

    The reference tables are written to ``reference_dir`` for later deliveries.
    """
    reference = reference_dir or scratch_path(spark, "reference")
    write_reference(spark, data_dir, reference)
    known = _store(spark, data_dir).select(SAMPLE).distinct()
    new = ex.read_exports(read_table(spark, data_dir, "export_files")).where(F.col("target_level") == TRANSCRIPT_CLUSTER) \
        .select(SAMPLE, PROBE, F.col("target").alias(TRANSCRIPT_CLUSTER), INTENSITY).join(known, SAMPLE, "left_anti")
    return score_samples(new, spark.read.parquet(reference + "/rank_means"), spark.read.parquet(reference + "/probe_effects"))


SPLICING_INDEX_SQL = f"""
WITH pairs AS (SELECT DISTINCT probeset, transcript_cluster, sample FROM corrected_probes WHERE transcript_cluster IS NOT NULL),
v AS (SELECT p.*, s.value AS probeset_value, c.value AS cluster_value, s.value - c.value AS splicing_index
      FROM pairs p LEFT JOIN ({polish.NORMALIZED_PROBESETS_EXPRESSION_SQL}) s USING (probeset, sample)
      LEFT JOIN ({polish.NORMALIZE_AND_SUMMARIZE_SQL}) c USING (transcript_cluster, sample))
SELECT *, splicing_index - median(splicing_index) OVER (PARTITION BY probeset, transcript_cluster) AS deviation FROM v
"""
