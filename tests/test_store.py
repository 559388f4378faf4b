"""Corrected-store jobs: schema checks, repeats, quality summaries and sizing."""

from __future__ import annotations

import math
import os

import pytest
from pyspark.sql import functions as F

from probewise.operators import quality
from probewise.plans import store
from probewise.schema import SchemaError
from probewise.sources.tables import conform_corrected

from .sql_check import assert_same, duck


@pytest.mark.parametrize("name,sql", [
    ("read_corrected_store", quality.READ_CORRECTED_SQL),
    ("dedupe_deliveries", quality.DEDUPE_DELIVERIES_SQL),
    ("check_corrected", quality.CHECK_CORRECTED_SQL),
    ("sample_qc", quality.SAMPLE_QC_SQL),
    ("target_size_profile", quality.TARGET_SIZE_PROFILE_SQL),
    ("log2_transform", quality.LOG2_TRANSFORM_SQL),
    ("probe_matrix", quality.PROBE_MATRIX_SQL),
])
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_matches_sql_statement(spark, data_root, name, sql, folder):
    d = os.path.join(data_root, folder)
    assert_same(getattr(store, name)(spark, d).toPandas(), duck(d, sql))


def test_schema_is_checked_ignoring_case(spark):
    df = spark.createDataFrame([("s", 1, "ps", 2.0)], "SAMPLE string, Probe int, PROBESET string, Intensity_Value float")
    out = conform_corrected(df)
    assert out.columns == ["sample", "probe", "probeset", "transcript_cluster", "intensity_value"]
    with pytest.raises(SchemaError, match="intensity_value"):
        conform_corrected(df.drop("Intensity_Value"))
    with pytest.raises(SchemaError, match="(?i)probe"):
        conform_corrected(df.withColumn("Probe", F.lit("x")))
    with pytest.raises(SchemaError, match="transcript_cluster"):
        conform_corrected(df.drop("PROBESET"))


def test_dedupe_is_idempotent(spark, odd):
    once = store.dedupe_deliveries(spark, odd)
    assert quality.dedupe(once).count() == once.count()


def test_approx_profiles_within_promised_error(spark, sf001):
    exact = store.target_size_profile(spark, sf001).select("transcript_cluster", "rows", "samples", "distinct_probes")
    approx = store.approx_target_profile(spark, sf001)
    ex = {r.transcript_cluster: r for r in exact.collect()}
    assert approx.count() == len(ex)
    for r in approx.collect():
        e = ex[r.transcript_cluster]
        assert r.rows == e.rows
        assert abs(r.samples - e.samples) <= 0.05 * e.samples
        assert abs(r.distinct_probes - e.distinct_probes) <= 0.05 * e.distinct_probes


def test_approx_sample_quantiles_rank_bounds(spark, sf001):
    rows = quality.dedupe(store.read_corrected_store(spark, sf001)).where(F.col("intensity_value").isNotNull())
    values = {}
    for r in rows.select("sample", "intensity_value").collect():
        values.setdefault(r.sample, []).append(r.intensity_value)
    for r in store.approx_sample_quantiles(spark, sf001).collect():
        v = sorted(values[r.sample])
        n = len(v)
        for q, name in zip(quality.PERCENTILES, ["p01", "p05", "p25", "p50", "p75", "p95", "p99"]):
            got = getattr(r, name)
            ranks = [i + 1 for i, x in enumerate(v) if x == got]
            assert ranks and any(abs(k - q * n) <= 0.01 * n + 1 for k in ranks)


def test_approx_rank_means_within_band(spark, sf001):
    ranked = store.rank_within_sample(spark, sf001).where(F.col("rank").isNotNull())
    per = {}
    for r in ranked.select("sample", "rank", "intensity_value").collect():
        per.setdefault(r.sample, {})[r.rank] = r.intensity_value
    got = {r["rank"]: r.mean_intensity for r in store.approx_rank_means(spark, sf001).collect()}
    n_max = max(len(v) for v in per.values())
    assert sorted(got) == list(range(1, n_max + 1))
    for k in range(1, n_max + 1, 7):
        having = [v for v in per.values() if len(v) >= k]
        lo = sum(v[max(1, math.floor(k - 0.01 * len(v)))] for v in having) / len(having)
        hi = sum(v[min(len(v), math.ceil(k + 0.01 * len(v)))] for v in having) / len(having)
        assert lo - 1e-9 <= got[k] <= hi + 1e-9
    # non-decreasing wherever the samples having rank k stay the same; when a
    # shorter sample runs out, the mean over the rest may drop
    having = {k: sum(len(v) >= k for v in per.values()) for k in got}
    ks = sorted(got)
    assert all(got[a] <= got[b] + 1e-9 for a, b in zip(ks, ks[1:]) if having[a] == having[b])


def test_expression_qc_matches_pandas(spark, sf001):
    import numpy as np
    got = store.expression_qc(spark, sf001).toPandas().set_index("sample")
    expr = store.normalize_and_summarize(spark, sf001).toPandas().dropna(subset=["value"])
    expr["rle"] = expr["value"] - expr.groupby("transcript_cluster")["value"].transform("median")
    for s, g in expr.groupby("sample"):
        r = got.loc[s]
        assert r["targets"] == len(g)
        assert r["median_value"] == pytest.approx(np.median(g["value"]))
        assert r["iqr_value"] == pytest.approx(np.quantile(g["value"], 0.75) - np.quantile(g["value"], 0.25))
        assert r["rle_median"] == pytest.approx(np.median(g["rle"]), abs=1e-12)
        assert r["rle_iqr"] == pytest.approx(np.quantile(g["rle"], 0.75) - np.quantile(g["rle"], 0.25))
