"""Median polish: kernel goldens, alignment, the distributed path for hot targets, laws."""

from __future__ import annotations

import math
from statistics import median

import numpy as np
import pytest
from pyspark.sql import functions as F

from probewise.functions.polish_kernel import layout, median_polish_stack
from probewise.operators import polish
from probewise.plans import store
from probewise.plans.joins import group_row_number

P2 = {"1-24": [14, 15, 14], "25-74": [7, 4, 7], "75-199": [8, 2, 10], "200++": [15, 9, 10], "NA": [0, 2, 0]}


def _fit(matrix):
    return median_polish_stack(np.asarray(matrix, float)[np.newaxis])


def _expr(fit):
    return fit.row_effects[0] + fit.overall[0]


def test_golden_zeros_as_minus_infinity_stops_after_one_iteration():
    m = np.array(list(P2.values()), float)
    with np.errstate(divide="ignore"):
        fit = _fit(np.log2(m))
    assert fit.iterations[0] == 1
    assert _expr(fit)[:4] == pytest.approx([3.807355, 2.807355, 3.0, 3.906891], abs=1e-6)
    assert _expr(fit)[4] == -np.inf


@pytest.mark.parametrize("rows,log,expected,iterations", [
    (5, True, [3.807355, 2.807355, 2.989781, 3.896672, 1.807355], 4),
    (4, True, [3.807355, 2.786918, 2.979563, 3.886453], 3),
    (5, False, [14, 7, 8, 12, 0], 3),
])
def test_goldens_through_the_loop(rows, log, expected, iterations):
    m = np.array(list(P2.values()), float)[:rows]
    if log:
        m = np.where(m > 0, np.log2(np.where(m > 0, m, 1)), np.nan)
    fit = _fit(m)
    assert _expr(fit) == pytest.approx(expected, abs=1e-6)
    assert fit.iterations[0] == iterations


def test_max_iterations_must_be_positive():
    with pytest.raises(ValueError):
        median_polish_stack(np.ones((1, 2, 2)), max_iterations=0)


@pytest.mark.parametrize("align,expected", [("position", [5, 6, 11]), ("probe", [5, 6, 7])])
def test_missing_probe_alignment(spark, align, expected):
    rows = [("a", 1, 1.0), ("a", 2, 5.0), ("a", 3, 9.0), ("b", 1, 2.0), ("b", 2, 6.0), ("b", 3, 10.0),
            ("c", 2, 7.0), ("c", 3, 11.0)]
    df = spark.createDataFrame([(s, p, "t", v) for s, p, v in rows], "sample string, probe long, target string, value double")
    got = {r.sample: r.value for r in polish.median_polish_targets(df, "target", align=align).collect()}
    assert [got[s] for s in "abc"] == pytest.approx(expected)
    samples, probes, values = (np.array(x, dtype=object if i == 0 else float) for i, x in enumerate(zip(*rows)))
    _, mat, *_ = layout(samples, probes.astype(np.int64), values, align)
    assert list(_expr(_fit(mat))) == pytest.approx(expected)


def test_spark_matches_pandas_polish_through_spark(spark):
    rows = [(s, 1973 + i, "tc", float(v)) for s, vals in P2.items() for i, v in enumerate(vals)]
    df = spark.createDataFrame(rows, "sample string, probe long, transcript_cluster string, intensity_value double")
    got = {r.sample: r.value for r in polish.summarize(df, "transcript_cluster", "intensity_value").collect()}
    assert [got[s] for s in P2] == pytest.approx([3.807355, 2.807355, 2.989781, 3.896672, 1.807355], abs=1e-6)


@pytest.mark.parametrize("output", ["expression", "cells", "convergence", "probes"])
@pytest.mark.parametrize("align", ["position", "probe"])
def test_distributed_path_matches_kernel(spark, odd, output, align):
    logged = polish.log2_values(store._cluster_rows(spark, odd), "intensity_value")
    keys = {"expression": ["transcript_cluster", "sample"], "cells": ["transcript_cluster", "sample", "slot"],
            "convergence": ["transcript_cluster"], "probes": ["transcript_cluster", "slot"]}[output]
    small = polish.median_polish_targets(logged, "transcript_cluster", output, align).toPandas()
    split = polish.median_polish_targets(logged, "transcript_cluster", output, align, hot_cells=1500).toPandas()
    a = small.sort_values(keys).reset_index(drop=True)
    b = split.sort_values(keys).reset_index(drop=True)
    assert list(a.columns) == list(b.columns) and len(a) == len(b)
    for c in a.columns:
        if a[c].dtype.kind == "f":
            assert np.allclose(a[c].to_numpy(float), b[c].to_numpy(float), atol=1e-9, equal_nan=True), c
        else:
            assert (a[c].astype(str) == b[c].astype(str)).all(), c


def test_cells_rebuild_values(spark, odd):
    cells = store.median_polish_fit(spark, odd)
    matrix = store.probe_matrix(spark, odd)
    j = cells.join(matrix, ["transcript_cluster", "sample", "slot"]).where(F.col("value").isNotNull())
    err = j.select(F.max(F.abs(F.col("overall_effect") + F.col("sample_effect") + F.col("probe_effect")
                               + F.col("residual") - F.col("value")))).first()[0]
    assert err < 1e-9
    assert j.count() == matrix.where(F.col("value").isNotNull()).count()


def test_convergence_report(spark, odd):
    rep = store.polish_convergence(spark, odd).collect()
    assert rep and all(1 <= r.iterations <= 10 for r in rep)
    assert all(r.converged or r.iterations == 10 for r in rep)
    assert all(r.cells <= r.samples * r.slots for r in rep)


def test_summarize_job_writes_once(spark, sf001, scratch):
    import os
    out = os.path.join(scratch, "expr")
    df = store.summarize_job(spark, sf001, out)
    assert df.count() > 0 and set(df.columns) == {"transcript_cluster", "sample", "value"}
    with pytest.raises(Exception):
        store.summarize_job(spark, sf001, out)


def test_normalize_and_summarize_equals_two_jobs(spark, sf001, scratch):
    import os
    from probewise.plans import jobs
    both = store.normalize_and_summarize(spark, sf001, os.path.join(scratch, "both"))
    norm_path = os.path.join(scratch, "n")
    store.normalize_job(spark, sf001, norm_path)
    second = jobs.summarize_job(spark, norm_path, os.path.join(scratch, "e"), dedupe=False)
    a = {(r.transcript_cluster, r.sample): r.value for r in both.collect()}
    b = {(r.transcript_cluster, r.sample): r.value for r in second.collect()}
    assert a.keys() == b.keys()
    assert all((a[k] is None and b[k] is None) or abs(a[k] - b[k]) < 1e-9 for k in a)


def _polished(cells: dict[tuple[str, int], float]) -> dict[str, float]:
    """Sample effect plus overall effect of (sample, slot) -> log value, swept in plain Python."""
    samples, slots = sorted({k[0] for k in cells}), sorted({k[1] for k in cells})
    left, effect, overall, last = dict(cells), {k: 0.0 for k in [*samples, *slots]}, 0.0, 0.0
    for _ in range(10):
        for axis, swept, other in ((1, slots, samples), (0, samples, slots)):
            for name in swept:
                own = [k for k in left if k[axis] == name]
                middle = median(left[k] for k in own)
                effect[name] += middle
                for k in own:
                    left[k] -= middle
            middle = median(effect[x] for x in other)
            overall += middle
            for name in other:
                effect[name] -= middle
        size = sum(map(abs, left.values()))
        if abs(size - last) <= 0.01 * size:
            break
        last = size
    return {x: effect[x] + overall for x in samples}


def test_summarize_job_matches_plain_python(spark, scratch):
    import os
    import random
    draw = random.Random(5)
    rows = [(s, p, "t.1", round(draw.uniform(1, 900), 1)) for s in ("a", "b", "c", "d") for p in range(1, 8)]
    df = spark.createDataFrame(rows, "sample string, probe long, transcript_cluster string, intensity_value double")
    df.unionByName(df.limit(3)).write.parquet(os.path.join(scratch, "in"))  # a few rows delivered twice
    from probewise.plans import jobs
    got = {r.sample: r.value for r in jobs.summarize_job(spark, os.path.join(scratch, "in"), os.path.join(scratch, "out")).collect()}
    assert got == pytest.approx(_polished({(s, p): math.log2(v) for s, p, _, v in rows}))


def test_summarize_job_with_hot_targets_split_off(spark, sf001, scratch):
    import os
    from probewise.plans import jobs
    src = os.path.join(sf001, "corrected_probes.parquet")
    a = jobs.summarize_job(spark, src, os.path.join(scratch, "a"))
    b = jobs.summarize_job(spark, src, os.path.join(scratch, "b"), hot_cells=2000)
    ga = {(r.transcript_cluster, r.sample): r.value for r in a.collect()}
    gb = {(r.transcript_cluster, r.sample): r.value for r in b.collect()}
    assert ga.keys() == gb.keys()
    assert all((ga[k] is None and gb[k] is None) or abs(ga[k] - gb[k]) < 1e-9 for k in ga)


@pytest.mark.parametrize("name,sql", [
    ("summarize_job", polish.SUMMARIZE_JOB_SQL),
    ("summarize_probeset_job", polish.SUMMARIZE_PROBESET_JOB_SQL),
    ("median_polish_fit", polish.MEDIAN_POLISH_FIT_SQL),
    ("polish_convergence", polish.POLISH_CONVERGENCE_SQL),
    ("probe_effects", polish.PROBE_EFFECTS_SQL),
    ("normalize_and_summarize", polish.NORMALIZE_AND_SUMMARIZE_SQL),
    ("summarize_aligned_by_probe", polish.SUMMARIZE_ALIGNED_BY_PROBE_SQL),
    ("probeset_convergence", polish.PROBESET_CONVERGENCE_SQL),
])
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_matches_sql_statement(spark, data_root, name, sql, folder):
    import os
    from .sql_check import assert_same, duck
    d = os.path.join(data_root, folder)
    assert_same(getattr(store, name)(spark, d).toPandas(), duck(d, sql))


def test_empty_input_and_invalid_values(spark):
    empty = spark.createDataFrame([], "sample string, probe long, transcript_cluster string, intensity_value double")
    assert polish.summarize(empty, "transcript_cluster", "intensity_value").count() == 0
    rows = [("a", 1, "t", 0.0), ("a", 2, "t", -3.0), ("b", 1, "t", 4.0), ("b", 2, "t", None)]
    df = spark.createDataFrame(rows, "sample string, probe long, transcript_cluster string, intensity_value double")
    got = {r.sample: r.value for r in polish.summarize(df, "transcript_cluster", "intensity_value").collect()}
    assert got["a"] is None and got["b"] == pytest.approx(2.0)


def test_hot_target_is_spread_before_its_first_checkpoint(spark, monkeypatch):
    """Half of all rows belong to one target, and each row is delivered twice."""
    rows = [(f"s{s}", p, t, float(s + p)) for s in range(40) for t, n in (("hot", 30), ("u", 3), ("v", 3)) for p in range(n)]
    df = spark.createDataFrame(rows * 2, "sample string, probe long, target string, intensity double")
    seen = {}

    def look(big, *args):
        seen["rows"] = big.count()
        seen["partitions"] = big.select(F.spark_partition_id()).distinct().count()
        return real(big, *args)

    real = polish.polish_distributed
    monkeypatch.setattr(polish, "polish_distributed", look)
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        got = polish.summarize(df, "target", "intensity", hot_cells=1000, distinct=True).collect()
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert seen["rows"] == 40 * 30 and seen["partitions"] > 1
    whole = polish.summarize(df, "target", "intensity", distinct=True).collect()
    assert {(r.target, r.sample): r.value for r in got} == pytest.approx({(r.target, r.sample): r.value for r in whole})


def test_rows_of_the_largest_matrix_fit_into_a_task(spark):
    """Rows that are sorted and freed of repeats take some 480 bytes each; the session has 6 GB."""
    assert 0 < polish.cells_per_task(spark) * 480 * spark.sparkContext.defaultParallelism <= 6 << 30


def test_ordinary_targets_are_dealt_into_tasks_by_their_rows(spark, monkeypatch):
    monkeypatch.setattr(polish, "TASK_ROWS", 100)
    df = spark.createDataFrame([(f"s{s}", p, f"t{t}", float(s + p)) for s in range(10) for t in range(50) for p in range(4)],
                               "sample string, probe long, target string, intensity double")
    assert polish.summarize(df, "target", "intensity", distinct=True).rdd.getNumPartitions() == 20


def test_matrices_of_one_task_are_bounded_at_any_executor_memory(spark, monkeypatch):
    monkeypatch.setattr(polish, "BYTES_PER_CELL", 1)
    assert polish.cells_per_task(spark) == polish.MOST_CELLS


def test_only_targets_that_may_be_hot_are_counted_by_sample(spark, monkeypatch):
    """The widest matrix of 21 rows has 11 x 11 cells: one sample with 11 rows and ten with one."""
    counted, split = [], []
    sizes, distributed = polish.matrix_sizes, polish.polish_distributed
    monkeypatch.setattr(polish, "matrix_sizes", lambda df, *args: counted.append(
        {r.target for r in df.select("target").distinct().collect()}) or sizes(df, *args))
    monkeypatch.setattr(polish, "polish_distributed", lambda df, *args: split.append(df.count()) or distributed(df, *args))
    rows = [("s0", p, "wide", float(p + 1)) for p in range(11)] + [(f"s{s}", 0, "wide", 2.0) for s in range(1, 11)]
    rows += [(f"s{s}", p, f"t{t}", float(s + p + 1)) for t in range(20) for s in range(4) for p in range(3)]
    df = spark.createDataFrame(rows, "sample string, probe long, target string, intensity double")
    polish.summarize(df, "target", "intensity", hot_cells=121)
    assert (counted, split) == ([], [])
    polish.summarize(df, "target", "intensity", hot_cells=120)
    assert (counted, split) == ([{"wide"}], [21])


def test_rows_of_a_large_sample_are_numbered_in_several_tasks(spark):
    rows = spark.range(8000).selectExpr("'t' AS target", "IF(id < 7000, 'a', 'b') AS sample", "(id * 37) % 7000 AS probe")
    got = group_row_number(rows, ["target", "sample"], ["probe"], "slot", 8)
    assert max(r["count"] for r in got.groupBy(F.spark_partition_id()).count().collect()) < 3000
    for sample, size in (("a", 7000), ("b", 1000)):
        found = [(r.probe, r.slot) for r in got.where(F.col("sample") == sample).collect()]
        assert len(found) == size and [slot for _, slot in sorted(found)] == list(range(size))
