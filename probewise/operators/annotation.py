"""Annotation: platform design tables to probe maps, and attaching targets to scans.

The three design tables describe one array platform, so they do not grow with
the number of scans.  The maps built here are therefore bounded lookup tables;
attaching them to scan rows goes through a size-checked broadcast join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..plans.joins import lookup_join
from ..schema import INTENSITY, PROBE, PROBESET, SAMPLE, TRANSCRIPT_CLUSTER


def probeset_links(pmfeature: DataFrame, featureset: DataFrame) -> DataFrame:
    """PM probes joined to probe set names: one row per distinct (probe, fsetid) with a name."""
    pm = pmfeature.select(F.col("fid").cast("long").alias(PROBE),
                          F.col("fsetid").cast("long").alias("fsetid")).distinct()
    names = featureset.select(F.col("fsetid").cast("long").alias("fsetid"),
                              F.col("man_fsetid").alias(PROBESET))
    return pm.join(names, "fsetid").select(PROBE, "fsetid", PROBESET)


def transcript_links(pmfeature: DataFrame, core_mps: DataFrame) -> DataFrame:
    """PM probes joined to core transcript clusters: distinct (probe, fsetid, cluster)."""
    pm = pmfeature.select(F.col("fid").cast("long").alias(PROBE),
                          F.col("fsetid").cast("long").alias("fsetid")).distinct()
    core = core_mps.select(F.col("fsetid").cast("long").alias("fsetid"),
                           F.col("transcript_cluster_id").alias(TRANSCRIPT_CLUSTER)).distinct()
    return pm.join(core, "fsetid").select(PROBE, "fsetid", TRANSCRIPT_CLUSTER)


def full_annotation(pmfeature: DataFrame, featureset: DataFrame, core_mps: DataFrame) -> DataFrame:
    """Probe, probe set and cluster, keeping links known from one side only.

    Both links are keyed by (probe, fsetid); a full outer join followed by a
    distinct is the same as the union of the two one-sided left joins.  The
    probe comes from the probe set side, so cluster-only rows have a null probe.
    """
    p = probeset_links(pmfeature, featureset).alias("p")
    t = transcript_links(pmfeature, core_mps).alias("t")
    cond = (F.col("p.probe") == F.col("t.probe")) & (F.col("p.fsetid") == F.col("t.fsetid"))
    return p.join(t, cond, "full_outer").select(
        F.col("p.probe").alias(PROBE),
        F.col(f"p.{PROBESET}").alias(PROBESET),
        F.col(f"t.{TRANSCRIPT_CLUSTER}").alias(TRANSCRIPT_CLUSTER),
    ).distinct()


def probeset_map(annotation: DataFrame) -> DataFrame:
    """Distinct (probe, probeset) pairs without nulls."""
    return annotation.select(PROBE, PROBESET).dropna().distinct()


def transcript_map(annotation: DataFrame) -> DataFrame:
    """(probe, transcript_cluster) per annotation row without nulls; duplicates are kept.

    A probe reaching a cluster through k probe sets appears k times, so each
    copy counts in normalization and polishing.
    """
    return annotation.select(PROBE, TRANSCRIPT_CLUSTER).dropna()


def probe_maps(pmfeature: DataFrame, featureset: DataFrame, core_mps: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Both maps from the design tables: (probeset map, transcript map)."""
    ann = full_annotation(pmfeature, featureset, core_mps)
    return probeset_map(ann), transcript_map(ann)


def stacked_maps(ps_map: DataFrame, tc_map: DataFrame) -> DataFrame:
    """Both maps in one table: map ('probeset' or 'transcript'), probe, target."""
    return ps_map.select(F.lit("probeset").alias("map"), PROBE, F.col(PROBESET).alias("target")) \
        .unionByName(tc_map.select(F.lit("transcript").alias("map"), PROBE,
                                   F.col(TRANSCRIPT_CLUSTER).alias("target")))


def annotate(raw: DataFrame, probe_map: DataFrame, target: str) -> DataFrame:
    """Keep PM probes of raw scan rows and attach their target, one row per map row.

    An inner join, not a semi join: a probe listed k times in the map yields k
    rows.  The map is bounded by the array design, so it is broadcast once its
    size has been checked.
    """
    if target not in (PROBESET, TRANSCRIPT_CLUSTER):
        raise ValueError(f"target level must be '{TRANSCRIPT_CLUSTER}' or '{PROBESET}', got {target!r}")
    joined = lookup_join(raw.select(SAMPLE, PROBE, INTENSITY), probe_map.select(PROBE, target), PROBE)
    return joined.select(SAMPLE, PROBE, target, INTENSITY)


def design_check(pmfeature: DataFrame, featureset: DataFrame, core_mps: DataFrame) -> DataFrame:
    """Inconsistencies between the design tables that change what the maps contain.

    One row per kind: count and an example id (smallest fsetid, or fid for
    probe kinds); the example is null when the count is 0.
    """
    pm = pmfeature.select(F.col("fid").cast("long").alias("fid"), F.col("fsetid").cast("long").alias("fsetid"))
    fs = featureset.select(F.col("fsetid").cast("long").alias("fsetid"))
    core = core_mps.select(F.col("fsetid").cast("long").alias("fsetid"),
                           F.col("transcript_cluster_id").alias("tc"))

    def repeats(df: DataFrame, cols: list[str], example: str) -> DataFrame:
        g = df.groupBy(*cols).count().where("count > 1")
        return g.agg(F.coalesce(F.sum(F.col("count") - 1), F.lit(0)).alias("count"),
                     F.min(example).alias("example"))

    def missing(left: DataFrame, right: DataFrame, col: str) -> DataFrame:
        ids = left.select(col).distinct().join(right.select(col).distinct(), col, "left_anti")
        return ids.agg(F.count(F.lit(1)).alias("count"), F.min(col).alias("example"))

    pm_ids = pm.select("fsetid")
    core_ids = core.select("fsetid")
    set_two = core.groupBy("fsetid").agg(F.countDistinct("tc").alias("n")).where("n > 1") \
        .agg(F.count(F.lit(1)).alias("count"), F.min("fsetid").alias("example"))
    probe_two = pm.distinct().join(core.distinct(), "fsetid") \
        .groupBy("fid").agg(F.countDistinct("tc").alias("n")).where("n > 1") \
        .agg(F.count(F.lit(1)).alias("count"), F.min("fid").alias("example"))
    kinds = [
        ("pm_repeat_rows", repeats(pm, ["fid", "fsetid"], "fid")),
        ("core_repeat_rows", repeats(core, ["fsetid", "tc"], "fsetid")),
        ("set_without_name", missing(pm_ids, fs, "fsetid")),
        ("set_without_cluster", missing(pm_ids, core_ids, "fsetid")),
        ("named_set_without_probes", missing(fs, pm_ids, "fsetid")),
        ("cluster_set_without_probes", missing(core_ids, pm_ids, "fsetid")),
        ("set_in_two_clusters", set_two),
        ("probe_in_two_clusters", probe_two),
    ]
    out = None
    for kind, df in kinds:
        row = df.select(F.lit(kind).alias("kind"), F.col("count").cast("long").alias("count"),
                        F.when(F.col("count") > 0, F.col("example")).cast("long").alias("example"))
        out = row if out is None else out.unionByName(row)
    return out


def probe_fanout(ps_map: DataFrame, tc_map: DataFrame) -> DataFrame:
    """Per probe: probe sets, distinct clusters and transcript-map rows it reaches (0 if absent)."""
    ps = ps_map.groupBy(PROBE).agg(F.count(F.lit(1)).alias("probesets"))
    tc = tc_map.groupBy(PROBE).agg(F.countDistinct(TRANSCRIPT_CLUSTER).alias("clusters"),
                                   F.count(F.lit(1)).alias("transcript_rows"))
    joined = ps.join(tc, PROBE, "full_outer")
    return joined.select(
        PROBE,
        F.coalesce("probesets", F.lit(0)).cast("long").alias("probesets"),
        F.coalesce("clusters", F.lit(0)).cast("long").alias("clusters"),
        F.coalesce("transcript_rows", F.lit(0)).cast("long").alias("transcript_rows"),
    )


PROBESET_LINKS_SQL = """
SELECT DISTINCT p.fid AS probe, p.fsetid, f.man_fsetid AS probeset
FROM pmfeature p JOIN featureset f ON p.fsetid = f.fsetid
"""

TRANSCRIPT_LINKS_SQL = """
SELECT DISTINCT p.fid AS probe, p.fsetid, c.transcript_cluster_id AS transcript_cluster
FROM pmfeature p JOIN core_mps c ON p.fsetid = c.fsetid
"""

FULL_ANNOTATION_SQL = f"""
WITH p AS ({PROBESET_LINKS_SQL}), t AS ({TRANSCRIPT_LINKS_SQL})
SELECT p.probe, p.probeset, t.transcript_cluster
FROM p LEFT JOIN t ON p.probe = t.probe AND p.fsetid = t.fsetid
UNION
SELECT p.probe, p.probeset, t.transcript_cluster
FROM t LEFT JOIN p ON p.probe = t.probe AND p.fsetid = t.fsetid
"""

PROBESET_MAP_SQL = f"""
SELECT DISTINCT probe, probeset FROM ({FULL_ANNOTATION_SQL}) a
WHERE probe IS NOT NULL AND probeset IS NOT NULL
"""

TRANSCRIPT_MAP_SQL = f"""
SELECT probe, transcript_cluster FROM ({FULL_ANNOTATION_SQL}) a
WHERE probe IS NOT NULL AND transcript_cluster IS NOT NULL
"""

BUILD_PROBE_MAPS_SQL = f"""
SELECT 'probeset' AS map, probe, probeset AS target FROM ({PROBESET_MAP_SQL}) ps
UNION ALL
SELECT 'transcript' AS map, probe, transcript_cluster AS target FROM ({TRANSCRIPT_MAP_SQL}) tm
"""

PROBE_FANOUT_SQL = f"""
WITH ps AS (SELECT probe, count(*) AS probesets FROM ({PROBESET_MAP_SQL}) a GROUP BY probe),
     tc AS (SELECT probe, count(DISTINCT transcript_cluster) AS clusters, count(*) AS transcript_rows
            FROM ({TRANSCRIPT_MAP_SQL}) b GROUP BY probe)
SELECT coalesce(ps.probe, tc.probe) AS probe,
       coalesce(ps.probesets, 0) AS probesets,
       coalesce(tc.clusters, 0) AS clusters,
       coalesce(tc.transcript_rows, 0) AS transcript_rows
FROM ps FULL OUTER JOIN tc ON ps.probe = tc.probe
"""

DESIGN_CHECK_SQL = """
WITH pm AS (SELECT fid, fsetid FROM pmfeature),
core AS (SELECT fsetid, transcript_cluster_id AS tc FROM core_mps),
k AS (
  SELECT 'pm_repeat_rows' AS kind, coalesce(sum(n - 1), 0) AS count, min(fid) AS example
  FROM (SELECT fid, fsetid, count(*) AS n FROM pm GROUP BY ALL HAVING count(*) > 1)
  UNION ALL
  SELECT 'core_repeat_rows', coalesce(sum(n - 1), 0), min(fsetid)
  FROM (SELECT fsetid, tc, count(*) AS n FROM core GROUP BY ALL HAVING count(*) > 1)
  UNION ALL
  SELECT 'set_without_name', count(*), min(fsetid)
  FROM (SELECT DISTINCT fsetid FROM pm WHERE fsetid NOT IN (SELECT fsetid FROM featureset))
  UNION ALL
  SELECT 'set_without_cluster', count(*), min(fsetid)
  FROM (SELECT DISTINCT fsetid FROM pm WHERE fsetid NOT IN (SELECT fsetid FROM core))
  UNION ALL
  SELECT 'named_set_without_probes', count(*), min(fsetid)
  FROM (SELECT DISTINCT fsetid FROM featureset WHERE fsetid NOT IN (SELECT fsetid FROM pm))
  UNION ALL
  SELECT 'cluster_set_without_probes', count(*), min(fsetid)
  FROM (SELECT DISTINCT fsetid FROM core WHERE fsetid NOT IN (SELECT fsetid FROM pm))
  UNION ALL
  SELECT 'set_in_two_clusters', count(*), min(fsetid)
  FROM (SELECT fsetid FROM core GROUP BY fsetid HAVING count(DISTINCT tc) > 1)
  UNION ALL
  SELECT 'probe_in_two_clusters', count(*), min(fid)
  FROM (SELECT pm.fid FROM pm JOIN core USING (fsetid) GROUP BY pm.fid HAVING count(DISTINCT tc) > 1)
)
SELECT kind, count, CASE WHEN count > 0 THEN example END AS example FROM k
"""
