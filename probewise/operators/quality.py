"""Quality checks and sizing of the corrected-intensity store.

All of these are grouped aggregations with map-side combine; none gathers a
sample or a target into one task beyond what an exact median needs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..plans.joins import global_row_number, running_totals
from ..schema import INTENSITY, PROBE, PROBESET, SAMPLE, TRANSCRIPT_CLUSTER
from ..session import checkpoint_dir

STORE_COLUMNS = [SAMPLE, PROBE, PROBESET, TRANSCRIPT_CLUSTER, INTENSITY]


def dedupe(store: DataFrame) -> DataFrame:
    """Exactly repeated rows (all columns equal, nulls equal) kept once.

    Repeats share their sample, so the rows are hash-partitioned by sample and
    deduplicated inside partitions.  Per-sample windows and
    aggregations downstream reuse that partitioning instead of shuffling again.
    """
    return store.select(*STORE_COLUMNS).repartition(SAMPLE).distinct()


def classify_rows(store: DataFrame) -> DataFrame:
    """Each row with a status: the first copy of a distinct row by value rules, the others 'repeat'.

    Returns one row per distinct row and status with ``copies``; rows are never
    expanded back, so the work stays a single aggregation.
    """
    g = store.select(*STORE_COLUMNS).repartition(SAMPLE).groupBy(*STORE_COLUMNS) \
        .agg(F.count(F.lit(1)).alias("_n"))
    v = F.col(INTENSITY)
    first = (F.when(v.isNull(), "null_value")
             .when(v <= 0, "non_positive")
             .when(F.col(TRANSCRIPT_CLUSTER).isNull(), "no_cluster")
             .otherwise("ok"))
    firsts = g.select(*STORE_COLUMNS, first.alias("status"), F.lit(1).cast("long").alias("copies"))
    repeats = g.where("_n > 1").select(*STORE_COLUMNS, F.lit("repeat").alias("status"),
                                       (F.col("_n") - 1).alias("copies"))
    return firsts.unionByName(repeats)


def check_corrected(classified: DataFrame) -> DataFrame:
    """Per status: row_count and sample_count (distinct samples among those rows)."""
    return classified.groupBy("status").agg(F.sum("copies").cast("long").alias("row_count"),
                                            F.countDistinct(SAMPLE).alias("sample_count"))


def quarantine_rows(classified: DataFrame) -> DataFrame:
    """Rows other than 'ok', expanded to one row per copy, with their status."""
    bad = classified.where(F.col("status") != "ok")
    return bad.withColumn("_i", F.explode(F.sequence(F.lit(1), F.col("copies").cast("int")))) \
        .select(*STORE_COLUMNS, "status")


def sample_qc(store: DataFrame) -> DataFrame:
    """Per-sample quality summary after dropping exact repeats.

    missing_probes counts probes some other sample has that this one lacks,
    i.e. all distinct probes of the store minus the sample's own.  The median is
    exact, over distinct (probe, intensity) pairs.
    """
    # One shuffle on sample serves every step: exact repeats are grouped, then
    # (probe, intensity) pairs, then samples; each key starts with sample.
    g = store.select(*STORE_COLUMNS).repartition(SAMPLE).groupBy(*STORE_COLUMNS) \
        .agg(F.count(F.lit(1)).alias("_n"))
    total_probes = store.select(PROBE).distinct().groupBy().count().scalar()
    pairs = g.groupBy(SAMPLE, PROBE, INTENSITY).agg(F.count(F.lit(1)).alias("_rows"),
                                                    F.max(F.col("_n") > 1).alias("_rep"))
    v = F.col(INTENSITY)
    per = pairs.groupBy(SAMPLE).agg(
        F.sum("_rows").alias("rows"),
        F.countDistinct(PROBE).alias("probes"),
        F.coalesce(F.sum(F.when(v.isNull(), F.col("_rows"))), F.lit(0)).alias("null_values"),
        F.coalesce(F.sum(F.when(v <= 0, F.col("_rows"))), F.lit(0)).alias("non_positive"),
        F.min(v).alias("min_value"), F.max(v).alias("max_value"),
        F.median(v).alias("median_value"),
        F.max("_rep").alias("redelivered"))
    return per.select(
        SAMPLE, F.col("rows").cast("long"), F.col("probes").cast("long"),
        (total_probes - F.col("probes")).cast("long").alias("missing_probes"),
        F.col("null_values").cast("long"), F.col("non_positive").cast("long"),
        "min_value", "max_value", "median_value", "redelivered")


def target_size_profile(rows: DataFrame, target: str = TRANSCRIPT_CLUSTER) -> DataFrame:
    """Polish matrix size per target: rows, samples, distinct probes, slots, cells, share, size_rank.

    ``rows`` are deduplicated store rows with a non-null target.  size_rank
    orders targets by rows descending, then name, numbered without gathering
    all targets in one task.
    """
    # Every aggregate derives from one (target, sample, probe) table, counted where
    # the rows lie (by sample); only partial results are shuffled by target.
    h = rows.groupBy(target, SAMPLE, PROBE).agg(F.count(F.lit(1)).alias("c"))
    per_sample = h.groupBy(target, SAMPLE).agg(F.sum("c").alias("n"))
    slots = per_sample.groupBy(target).agg(F.max("n").alias("slots"), F.count(F.lit(1)).alias("samples"))
    per = h.groupBy(target).agg(F.sum("c").alias("rows"), F.countDistinct(PROBE).alias("distinct_probes"))
    checkpoint_dir(rows.sparkSession)
    sized = per.join(slots, target).checkpoint()
    total = sized.agg(F.sum("rows")).scalar()
    prof = sized.select(
        target, F.col("rows").cast("long"), F.col("samples").cast("long"),
        F.col("distinct_probes").cast("long"), F.col("slots").cast("long"),
        (F.col("samples") * F.col("slots")).cast("long").alias("cells"),
        (F.col("rows") / total).alias("share"))
    return global_row_number(prof, [F.col("rows").desc(), F.col(target).asc()], "size_rank")


def approx_target_profile(rows: DataFrame, target: str = TRANSCRIPT_CLUSTER, rsd: float = 0.01) -> DataFrame:
    """rows exact; samples and distinct probes estimated by HyperLogLog++ (relative sd ``rsd``)."""
    return rows.groupBy(target).agg(
        F.count(F.lit(1)).alias("rows"),
        F.approx_count_distinct(SAMPLE, rsd).alias("samples"),
        F.approx_count_distinct(PROBE, rsd).alias("distinct_probes"))


PERCENTILES = (0.01, 0.05, 0.25, 0.50, 0.75, 0.95, 0.99)


def approx_sample_quantiles(rows: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Per-sample percentiles from a mergeable quantile sketch (rank error about n / accuracy)."""
    q = F.percentile_approx(INTENSITY, list(PERCENTILES), accuracy)
    names = ["p01", "p05", "p25", "p50", "p75", "p95", "p99"]
    agg = rows.where(F.col(INTENSITY).isNotNull()).groupBy(SAMPLE).agg(q.alias("_q"))
    return agg.select(SAMPLE, *[F.col("_q")[i].alias(n) for i, n in enumerate(names)])


def approx_rank_means(rows: DataFrame, grid: int = 400, accuracy: int = 10_000) -> DataFrame:
    """Approximate rank means from per-sample quantile sketches, without ranking rows.

    Each sample is summarised by ``grid + 1`` quantiles (one aggregation, no
    sort of the data).  A sample's value at rank k is read from the nearest
    grid quantile, which is within n_s / (2 grid) ranks plus the sketch error.
    Each sample contributes a step function over k; the steps of all samples
    are added with a difference array and a distributed running sum, then
    expanded to one row per rank.
    """
    vals = rows.where(F.col(INTENSITY).isNotNull())
    probs = [i / grid for i in range(grid + 1)]
    summary = vals.groupBy(SAMPLE).agg(F.count(F.lit(1)).alias("n"),
                                       F.percentile_approx(INTENSITY, probs, accuracy).alias("q"))
    # grid point g covers ranks k with round(k * grid / n) == g, i.e. k in
    # [ceil((g - 0.5) n / grid), ceil((g + 0.5) n / grid) - 1] clipped to [1, n].
    steps = summary.select("n", F.posexplode("q").alias("g", "v"))
    lo = F.greatest(F.lit(1), F.ceil((F.col("g") - 0.5) * F.col("n") / grid).cast("long"))
    hi = F.least(F.col("n"), F.ceil((F.col("g") + 0.5) * F.col("n") / grid).cast("long") - 1)
    steps = steps.select(lo.alias("lo"), hi.alias("hi"), "v").where("lo <= hi")
    events = steps.select(F.col("lo").alias("k"), F.col("v").alias("dv"), F.lit(1).alias("dc")).unionByName(
        steps.select((F.col("hi") + 1).alias("k"), (-F.col("v")).alias("dv"), F.lit(-1).alias("dc")))
    ev = events.groupBy("k").agg(F.sum("dv").alias("dv"), F.sum("dc").alias("dc"))
    # running sums over event positions, distributed by range of k
    run = running_totals(ev, "k", ["dv", "dc"], "k_next")
    run = run.where((F.col("dc") > 0) & F.col("k_next").isNotNull())
    out = run.select(F.explode(F.sequence(F.col("k"), F.col("k_next") - 1)).alias("rank"),
                     (F.col("dv") / F.col("dc")).alias("mean_intensity"))
    return out.select(F.col("rank").cast("long"), "mean_intensity")


STORE_ROWS_SQL = """
SELECT DISTINCT sample, probe, probeset, transcript_cluster, intensity_value FROM corrected_probes
"""

DEDUPE_DELIVERIES_SQL = STORE_ROWS_SQL

READ_CORRECTED_SQL = """
SELECT sample, probe, probeset, transcript_cluster, intensity_value FROM corrected_probes
"""

CHECK_CORRECTED_SQL = """
WITH r AS (
  SELECT sample, CASE WHEN row_number() OVER (PARTITION BY sample, probe, probeset, transcript_cluster,
                                                 intensity_value) > 1 THEN 'repeat'
                      WHEN intensity_value IS NULL THEN 'null_value'
                      WHEN intensity_value <= 0 THEN 'non_positive'
                      WHEN transcript_cluster IS NULL THEN 'no_cluster'
                      ELSE 'ok' END AS status
  FROM corrected_probes)
SELECT status, count(*) AS row_count, count(DISTINCT sample) AS sample_count FROM r GROUP BY status
"""

SAMPLE_QC_SQL = """
WITH g AS (SELECT sample, probe, probeset, transcript_cluster, intensity_value, count(*) AS n
           FROM corrected_probes GROUP BY ALL),
tp AS (SELECT count(DISTINCT probe) AS t FROM g),
med AS (SELECT sample, median(intensity_value) AS median_value
        FROM (SELECT DISTINCT sample, probe, intensity_value FROM g WHERE intensity_value IS NOT NULL)
        GROUP BY sample)
SELECT g.sample, count(*) AS rows, count(DISTINCT probe) AS probes,
       (SELECT t FROM tp) - count(DISTINCT probe) AS missing_probes,
       count(*) FILTER (WHERE intensity_value IS NULL) AS null_values,
       count(*) FILTER (WHERE intensity_value <= 0) AS non_positive,
       min(intensity_value) AS min_value, max(intensity_value) AS max_value,
       any_value(med.median_value) AS median_value, max(n > 1) AS redelivered
FROM g LEFT JOIN med USING (sample) GROUP BY g.sample
"""

TARGET_SIZE_PROFILE_SQL = """
WITH d AS (SELECT DISTINCT sample, probe, probeset, transcript_cluster, intensity_value
           FROM corrected_probes WHERE transcript_cluster IS NOT NULL),
ps AS (SELECT transcript_cluster, sample, count(*) AS n FROM d GROUP BY ALL),
agg AS (SELECT transcript_cluster, count(*) AS rows, count(DISTINCT probe) AS distinct_probes FROM d GROUP BY ALL),
sl AS (SELECT transcript_cluster, max(n) AS slots, count(*) AS samples FROM ps GROUP BY ALL)
SELECT transcript_cluster, rows, samples, distinct_probes, slots, samples * slots AS cells,
       rows / (SELECT count(*) FROM d) AS share,
       row_number() OVER (ORDER BY rows DESC, transcript_cluster ASC) AS size_rank
FROM agg JOIN sl USING (transcript_cluster)
"""

LOG2_TRANSFORM_SQL = """
SELECT sample, probe, transcript_cluster,
       CASE WHEN intensity_value > 0 THEN log2(intensity_value) END AS value,
       coalesce(intensity_value <= 0, true) AS invalid
FROM (SELECT DISTINCT sample, probe, probeset, transcript_cluster, intensity_value FROM corrected_probes)
WHERE transcript_cluster IS NOT NULL
"""

PROBE_MATRIX_SQL = f"""
SELECT transcript_cluster, sample,
       row_number() OVER (PARTITION BY transcript_cluster, sample ORDER BY probe, value NULLS LAST) - 1 AS slot,
       probe, value
FROM ({LOG2_TRANSFORM_SQL})
"""


def expression_qc(expression: DataFrame, target: str = TRANSCRIPT_CLUSTER) -> DataFrame:
    """Per-sample checks of an expression table (target, sample, value).

    Relative log expression (RLE) is a sample's value minus the target's
    median over all samples; a good array has RLE centred on 0 with a small
    spread.  Per sample: targets with a value, median and interquartile range
    of its values, median and interquartile range of its RLE.  Medians and
    quartiles are exact (linear interpolation between order statistics).
    """
    vals = expression.where(F.col("value").isNotNull() & ~F.isnan("value"))
    centre = vals.groupBy(target).agg(F.median("value").alias("_target_median"))
    rle = vals.join(centre, target).withColumn("rle", F.col("value") - F.col("_target_median"))
    q = rle.groupBy(SAMPLE).agg(
        F.count(F.lit(1)).alias("targets"),
        F.percentile("value", [0.25, 0.5, 0.75]).alias("_v"),
        F.percentile("rle", [0.25, 0.5, 0.75]).alias("_r"))
    return q.select(SAMPLE, F.col("targets").cast("long"),
                    F.col("_v")[1].alias("median_value"), (F.col("_v")[2] - F.col("_v")[0]).alias("iqr_value"),
                    F.col("_r")[1].alias("rle_median"), (F.col("_r")[2] - F.col("_r")[0]).alias("rle_iqr"))
