"""Quantile normalization across samples.

Each sample's intensities are ranked (one shuffle on sample, bounded by the
array size per sample), the mean at every rank across samples forms the common
distribution (a partial aggregation with one row per rank), and every row takes
the mean at its rank.  The rank-mean table has one row per rank, so its size is
bounded by the largest sample, not by the number of samples; it is joined back
through a size-checked broadcast.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark import StorageLevel
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..plans.joins import DEFAULT_BROADCAST_ROWS
from ..schema import INTENSITY, NORMALIZED, PROBE, SAMPLE

RANK = "rank"


def rank_within_sample(df: DataFrame, value: str = INTENSITY,
                       tiebreak: Sequence[str] = (PROBE,), sample: str = SAMPLE) -> DataFrame:
    """Add ``rank``: 1..n ascending by ``value`` within each sample, ties broken by ``tiebreak``.

    Tied values get distinct ranks.  Rows with a null value get a null rank and
    do not take up a rank.  Ranks span the whole sample, not the target.
    """
    # Nulls sort last, so non-null values take ranks 1..n; every window here is
    # partitioned by sample alone and shares one shuffle.
    order = [F.col(value).asc_nulls_last()] + [F.col(c).asc_nulls_last() for c in tiebreak]
    w = Window.partitionBy(sample).orderBy(*order)
    return df.withColumn(RANK, F.when(F.col(value).isNotNull(), F.row_number().over(w)).cast("long"))


def rank_means(ranked: DataFrame, value: str = INTENSITY) -> DataFrame:
    """Mean ``value`` at each rank over the samples that have that rank (no interpolation)."""
    return ranked.where(F.col(RANK).isNotNull()).groupBy(RANK).agg(
        F.avg(value).alias("mean_intensity"), F.count(F.lit(1)).alias("samples"))


def _lookup(ranked: DataFrame, means: DataFrame, rank_col: str, out: str, broadcast: bool) -> DataFrame:
    """Add ``out``, the mean at ``rank_col``; rows without a rank get null and spread over all tasks."""
    m = means.select(F.col(RANK).alias("_key"), F.col("mean_intensity").alias(out))
    key = F.coalesce(F.col(rank_col), -1 - F.pmod(F.xxhash64(*ranked.columns), F.lit(100_000)))
    return ranked.withColumn("_key", key).join(F.broadcast(m) if broadcast else m, "_key", "left").drop("_key")


def quantile_normalize(df: DataFrame, target: str, value: str = INTENSITY,
                       tiebreak: Sequence[str] | None = None, ties: str = "first",
                       sample: str = SAMPLE, max_broadcast_ranks: int = DEFAULT_BROADCAST_ROWS) -> DataFrame:
    """Replace each value by the common distribution's value at its rank.

    ``ties``: ``"first"`` (distinct ranks, ties broken by ``tiebreak``, default
    probe then target), ``"dense"`` (tied values share the mean at their dense
    rank) or ``"average"`` (tied values take the mean at their average rank,
    averaging the two neighbours for a half rank).  Null values stay null.
    Output: sample, probe, target, normalized_intensity_value.

    The ranked rows feed both the rank means and the lookup, so they are
    persisted and ranked once.  The rank-mean table (one row per rank, as many
    as the largest sample has values) is broadcast when it has at most
    ``max_broadcast_ranks`` rows; otherwise it is joined by a shuffle on rank.
    """
    if tiebreak is None:
        tiebreak = (PROBE, target)
    ranked = rank_within_sample(df.select(sample, PROBE, target, value), value, tiebreak, sample)
    ranked = ranked.persist(StorageLevel.MEMORY_AND_DISK)
    means = rank_means(ranked, value).persist(StorageLevel.MEMORY_AND_DISK)
    bc = means.count() <= max_broadcast_ranks
    out_cols = [sample, PROBE, target]
    if ties == "first":
        res = _lookup(ranked, means, RANK, NORMALIZED, bc)
    elif ties == "dense":
        w = Window.partitionBy(sample).orderBy(F.col(value).asc_nulls_last())
        dense = ranked.withColumn("_dense", F.when(F.col(value).isNotNull(), F.dense_rank().over(w)).cast("long"))
        res = _lookup(dense, means, "_dense", NORMALIZED, bc)
    elif ties == "average":
        w_first = Window.partitionBy(sample).orderBy(F.col(value).asc_nulls_last())
        w_tie = Window.partitionBy(sample, value)
        avg_rank = (F.rank().over(w_first) + (F.count(F.lit(1)).over(w_tie) - 1) / 2.0)
        r = ranked.withColumn("_avg", F.when(F.col(value).isNotNull(), avg_rank)) \
            .withColumn("_lo", F.floor("_avg").cast("long")) \
            .withColumn("_hi", F.ceil("_avg").cast("long"))
        r = _lookup(r, means, "_lo", "_mlo", bc)
        r = _lookup(r, means, "_hi", "_mhi", bc)
        res = r.withColumn(NORMALIZED, (F.col("_mlo") + F.col("_mhi")) / 2.0)
    else:
        raise ValueError(f"ties must be 'first', 'dense' or 'average', got {ties!r}")
    return res.select(*out_cols, NORMALIZED)


CORRECTED_ROWS_SQL = """
SELECT DISTINCT sample, probe, probeset, transcript_cluster, intensity_value FROM corrected_probes
"""

RANK_WITHIN_SAMPLE_SQL = f"""
WITH d AS (SELECT sample, probe, transcript_cluster, intensity_value
           FROM ({CORRECTED_ROWS_SQL}) c WHERE transcript_cluster IS NOT NULL)
SELECT sample, probe, transcript_cluster, intensity_value,
       CASE WHEN intensity_value IS NOT NULL THEN
         row_number() OVER (PARTITION BY sample, intensity_value IS NULL
                            ORDER BY intensity_value, probe, transcript_cluster) END::BIGINT AS rank
FROM d
"""

RANK_MEANS_SQL = f"""
SELECT rank, avg(intensity_value) AS mean_intensity, count(*) AS samples
FROM ({RANK_WITHIN_SAMPLE_SQL}) r WHERE rank IS NOT NULL GROUP BY rank
"""

NORMALIZE_JOB_SQL = f"""
WITH r AS ({RANK_WITHIN_SAMPLE_SQL}), m AS ({RANK_MEANS_SQL})
SELECT r.sample, r.probe, r.transcript_cluster, m.mean_intensity AS normalized_intensity_value
FROM r LEFT JOIN m ON r.rank = m.rank
"""

QUANTILE_NORMALIZE_DENSE_SQL = f"""
WITH r AS ({RANK_WITHIN_SAMPLE_SQL}), m AS ({RANK_MEANS_SQL}),
d AS (SELECT *, CASE WHEN intensity_value IS NOT NULL THEN
        dense_rank() OVER (PARTITION BY sample, intensity_value IS NULL ORDER BY intensity_value) END AS dr
      FROM r)
SELECT d.sample, d.probe, d.transcript_cluster, m.mean_intensity AS normalized_intensity_value
FROM d LEFT JOIN m ON d.dr = m.rank
"""

QUANTILE_NORMALIZE_AVERAGE_SQL = f"""
WITH r AS ({RANK_WITHIN_SAMPLE_SQL}), m AS ({RANK_MEANS_SQL}),
a AS (SELECT *, CASE WHEN intensity_value IS NOT NULL THEN
        rank() OVER (PARTITION BY sample, intensity_value IS NULL ORDER BY intensity_value)
        + (count(*) OVER (PARTITION BY sample, intensity_value) - 1) / 2.0 END AS ar
      FROM r)
SELECT a.sample, a.probe, a.transcript_cluster,
       (lo.mean_intensity + hi.mean_intensity) / 2.0 AS normalized_intensity_value
FROM a LEFT JOIN m lo ON lo.rank = floor(a.ar) LEFT JOIN m hi ON hi.rank = ceil(a.ar)
"""

QUANTILE_NORMALIZE_PROBESETS_SQL = """
WITH d AS (SELECT DISTINCT sample, probe, probeset, intensity_value FROM corrected_probes),
r AS (SELECT *, CASE WHEN intensity_value IS NOT NULL THEN
        row_number() OVER (PARTITION BY sample, intensity_value IS NULL
                           ORDER BY intensity_value, probe, probeset) END AS rank FROM d),
m AS (SELECT rank, avg(intensity_value) AS mean_intensity FROM r WHERE rank IS NOT NULL GROUP BY rank)
SELECT r.sample, r.probe, r.probeset, m.mean_intensity AS normalized_intensity_value
FROM r LEFT JOIN m ON r.rank = m.rank
"""
