"""Quantile normalization: tie rules, goldens, laws and the SQL statement of each job."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from probewise.operators import normalize as norm
from probewise.plans import store

from .sql_check import assert_same, duck

TIES = [("I", [5, 2, 3, 4]), ("II", [4, 1, 4, 2]), ("III", [3, 4, 6, 8])]


def _ties_df(spark):
    rows = [(s, p + 1, "tc1", float(v)) for s, vals in TIES for p, v in enumerate(vals)]
    return spark.createDataFrame(rows, "sample string, probe long, transcript_cluster string, intensity_value double")


def _by_sample(df):
    out = {}
    for r in df.collect():
        out.setdefault(r.sample, {})[r.probe] = round(r.normalized_intensity_value, 2)
    return {s: [v[p] for p in sorted(v)] for s, v in out.items()}


@pytest.mark.parametrize("ties,expected_ii", [
    ("first", [4.67, 2.0, 5.67, 3.0]),
    ("dense", [4.67, 2.0, 4.67, 3.0]),
    ("average", [5.17, 2.0, 5.17, 3.0]),
])
def test_tie_rules(spark, ties, expected_ii):
    got = _by_sample(norm.quantile_normalize(_ties_df(spark), "transcript_cluster", ties=ties))
    assert got["I"] == [5.67, 2.0, 3.0, 4.67]
    assert got["II"] == expected_ii
    assert got["III"] == [2.0, 3.0, 4.67, 5.67]


def test_first_rank_golden_breaks_ties_by_input_order(spark):
    data = {
        "I": ([1, 2, 3, 4, 5], [2, 5, 4, 3, 3]),
        "II": ([1, 2, 3, 4, 5], [4, 14, 8, 8, 9]),
        "III": ([1, 2, 3, 4, 5], [4, 4, 6, 5, 3]),
        "IV": ([5, 2, 3, 4, 1], [5, 7, 9, 8, 5]),
    }
    rows = [(s, p, "tc", float(v), i) for s, (ps, vs) in data.items() for i, (p, v) in enumerate(zip(ps, vs))]
    df = spark.createDataFrame(rows, "sample string, probe long, transcript_cluster string, "
                                     "intensity_value double, arrival long")
    ranked = norm.rank_within_sample(df, tiebreak=("arrival",))
    means = norm.rank_means(ranked)
    res = ranked.join(means, "rank").select("sample", "probe", F.col("mean_intensity").alias("v"))
    got = {}
    for r in res.collect():
        got.setdefault(r.sample, {})[r.probe] = r.v
    expected = {
        "I": [3.5, 8.5, 6.5, 5.0, 5.5], "II": [3.5, 8.5, 5.0, 5.5, 6.5],
        "III": [5.0, 5.5, 8.5, 6.5, 3.5], "IV": [5.0, 5.5, 8.5, 6.5, 3.5],
    }
    for s, vals in expected.items():
        assert [got[s][p] for p in range(1, 6)] == pytest.approx(vals)


def test_nulls_stay_null_and_unequal_sizes_are_not_interpolated(spark):
    rows = [("a", 1, "t", 1.0), ("a", 2, "t", 3.0), ("a", 3, "t", None),
            ("b", 1, "t", 2.0), ("b", 2, "t", 6.0), ("b", 3, "t", 10.0)]
    df = spark.createDataFrame(rows, "sample string, probe long, transcript_cluster string, intensity_value double")
    got = {(r.sample, r.probe): r.normalized_intensity_value
           for r in norm.quantile_normalize(df, "transcript_cluster").collect()}
    assert got[("a", 3)] is None
    assert got[("a", 1)] == pytest.approx(1.5) and got[("a", 2)] == pytest.approx(4.5)
    assert got[("b", 3)] == pytest.approx(10.0)


def test_equal_sized_samples_share_sorted_values(spark, sf001):
    out = store.normalize_job(spark, sf001)
    full = out.groupBy("sample").count().agg(F.max("count")).first()[0]
    sizes = out.where(F.col("normalized_intensity_value").isNotNull()).groupBy("sample").count()
    keep = sizes.where(F.col("count") == sizes.agg(F.max("count")).first()[0]).select("sample")
    sorted_vals = out.join(keep, "sample").groupBy("sample").agg(
        F.sort_array(F.collect_list("normalized_intensity_value")).alias("v"))
    assert full > 0
    assert sorted_vals.select("v").distinct().count() == 1


def test_no_unpartitioned_window_and_no_python_row_udf(spark, sf001):
    df = store.quantile_normalize_average(spark, sf001)
    text = df._jdf.queryExecution().executedPlan().toString()
    assert "BatchEvalPython" not in text
    assert "SinglePartition" not in text


@pytest.mark.parametrize("name,sql", [
    ("rank_within_sample", norm.RANK_WITHIN_SAMPLE_SQL),
    ("rank_means", norm.RANK_MEANS_SQL),
    ("quantile_normalize_dense", norm.QUANTILE_NORMALIZE_DENSE_SQL),
    ("quantile_normalize_average", norm.QUANTILE_NORMALIZE_AVERAGE_SQL),
    ("quantile_normalize_probesets", norm.QUANTILE_NORMALIZE_PROBESETS_SQL),
    ("normalize_job", norm.NORMALIZE_JOB_SQL),
])
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_matches_sql_statement(spark, data_root, name, sql, folder):
    import os
    d = os.path.join(data_root, folder)
    assert_same(getattr(store, name)(spark, d).toPandas(), duck(d, sql))


def test_empty_and_single_sample(spark):
    empty = spark.createDataFrame([], "sample string, probe long, transcript_cluster string, intensity_value double")
    assert norm.quantile_normalize(empty, "transcript_cluster").count() == 0
    one = spark.createDataFrame([("s", 1, "t", 3.0), ("s", 2, "t", 1.0)],
                                "sample string, probe long, transcript_cluster string, intensity_value double")
    got = {r.probe: r.normalized_intensity_value for r in norm.quantile_normalize(one, "transcript_cluster").collect()}
    assert got == {1: 3.0, 2: 1.0}


def test_three_way_tie(spark):
    rows = [("a", 1, 2.0), ("a", 2, 2.0), ("a", 3, 2.0), ("a", 4, 9.0),
            ("b", 1, 1.0), ("b", 2, 4.0), ("b", 3, 6.0), ("b", 4, 8.0)]
    df = spark.createDataFrame([(s, p, "t", v) for s, p, v in rows],
                               "sample string, probe long, transcript_cluster string, intensity_value double")
    # rank means: 1.5, 3.0, 4.0, 8.5
    first = _by_sample(norm.quantile_normalize(df, "transcript_cluster", ties="first"))
    dense = _by_sample(norm.quantile_normalize(df, "transcript_cluster", ties="dense"))
    avg = _by_sample(norm.quantile_normalize(df, "transcript_cluster", ties="average"))
    assert first["a"] == [1.5, 3.0, 4.0, 8.5]
    assert dense["a"] == [1.5, 1.5, 1.5, 3.0]
    assert avg["a"] == [3.0, 3.0, 3.0, 8.5]     # ranks 1..3 average to 2, the middle rank's mean


def test_target_level_inference():
    from probewise.schema import SchemaError, infer_target_level

    class Cols:
        def __init__(self, cols):
            self.columns = cols
    assert infer_target_level(Cols(["SAMPLE", "Transcript_Cluster", "probeset"])) == "transcript_cluster"
    assert infer_target_level(Cols(["sample", "PROBESET"])) == "probeset"
    with pytest.raises(SchemaError):
        infer_target_level(Cols(["sample", "gene"]))
