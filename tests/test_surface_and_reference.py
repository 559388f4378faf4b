"""Blemishes, detection calls and the growing reference distribution against plain versions."""

from __future__ import annotations

import math
import os
import statistics

import numpy as np
import pytest
from pyspark.sql import functions as F

from probewise.operators import array_surface
from probewise.plans import reference, scans, store

# A made-up array of 12 x 9 cells: eight clean scans, one with a bright area, a dim one and a corner of a single spot.
COLS, ROWS = 12, 9


def _scans():
    rng = np.random.default_rng(3)
    base = rng.uniform(6, 12, (ROWS, COLS))
    out = {f"s{i}": base + rng.normal(0, 0.05, base.shape) + 0.3 * i for i in range(9)}
    out["s8"][0:5, 0:4] += 3
    out["s8"][5:9, 7:12] -= 3
    return {k: 2 ** v for k, v in out.items()}


def _plain_blemishes(grids):
    logs = {k: np.log2(np.maximum(g, 1)) for k, g in grids.items()}
    usual = np.median(np.stack([*logs.values()]), axis=0)
    found = set()
    for k, v in logs.items():
        d = v - usual
        d -= np.median(d)
        kind = {}
        for y in range(ROWS):
            for x in range(COLS):
                m = statistics.median(d[max(0, y - 2):y + 3, max(0, x - 2):x + 3].ravel().tolist())
                if abs(m) >= 1:
                    kind[y, x] = "bright" if m > 0 else "dim"
        while kind:
            todo = [next(iter(kind))]
            colour, area = kind.pop(todo[0]), list(todo)
            while todo:
                y, x = todo.pop()
                for c in ((y + 1, x), (y - 1, x), (y, x + 1), (y, x - 1)):
                    if kind.get(c) == colour:
                        del kind[c]
                        todo.append(c)
                        area.append(c)
            ys, xs = zip(*area)
            found.add((k, min(y * COLS + x + 1 for y, x in area), colour, len(area), min(xs), max(xs), min(ys), max(ys),
                       round(float(np.mean([d[c] for c in area])), 6)))
    return found


def test_blemishes_equal_a_search_cell_by_cell(spark):
    grids = _scans()
    cells = spark.createDataFrame([(k, i + 1, float(v)) for k, g in grids.items() for i, v in enumerate(g.ravel())],
                                  "sample string, probe long, intensity_value double")
    sizes = spark.createDataFrame([(k, COLS, ROWS) for k in grids], "sample string, cols int, rows int")
    got = array_surface.blemishes(array_surface.damaged_cells(cells, sizes)).withColumn("mean_deviation", F.round("mean_deviation", 6))
    want = _plain_blemishes(grids)
    assert {tuple(r) for r in got.select("sample", "blemish", "kind", "cells", "x_min", "x_max", "y_min", "y_max", "mean_deviation").collect()} == want
    assert {w[2] for w in want} == {"bright", "dim"}


def test_cells_are_sorted_in_tasks_of_bounded_size(spark, monkeypatch):
    monkeypatch.setattr(array_surface, "TASK_CELLS", 50)
    cells = spark.createDataFrame([(f"s{k}", i + 1, float(i + k)) for k in range(10) for i in range(100)], "sample string, probe long, intensity_value double")
    sizes = spark.createDataFrame([(f"s{k}", 10, 10) for k in range(10)], "sample string, cols int, rows int")
    plan = array_surface.damaged_cells(cells, sizes)._jdf.queryExecution().executedPlan().toString()
    assert plan.count(", 20), REPARTITION_BY_NUM") == plan.count("Exchange hashpartitioning") == 2


def test_areas_join_by_sides_only():
    kind = np.array([[1, 0, 1, 1], [0, 1, 0, 1], [-1, 1, 1, 1], [-1, -1, 0, 0]])
    assert array_surface.areas(kind)[kind != 0].tolist() == [0, 2, 2, 2, 2, 8, 2, 2, 2, 8, 8]


def test_study_arrays_are_searched_whole(spark, sf001, scratch):
    found = scans.array_blemishes(spark, sf001, scratch + "/mask")
    assert found.agg(F.sum("cells")).first()[0] == spark.read.parquet(scratch + "/mask").count() > 0


@pytest.mark.parametrize("half,n", [(0.0, 3), (0.5, 1), (3.0, 4), (20.0, 11), (900.0, 900), (5000.0, 3)])
def test_chi_squared_tail(spark, half, n):
    got = spark.range(1).select(array_surface.chi_squared_tail(F.lit(half), F.lit(n))).first()[0]
    want = math.fsum(math.exp(i * math.log(half) - half - math.lgamma(i + 1)) for i in range(n)) if half else 1.0
    assert got == pytest.approx(want, rel=1e-9, abs=1e-300)


def test_detection_calls_equal_counts_over_the_background(spark, sf001):
    got = {(r.sample, r.probeset): r for r in scans.detection_calls(spark, sf001).collect()}
    cells = scans.read_cel(spark, sf001).toPandas()
    pm = {r[0] for r in spark.read.parquet(os.path.join(sf001, "pmfeature.parquet")).select("fid").distinct().collect()}
    sets = store.probeset_map(spark, sf001).toPandas().drop_duplicates()
    sample = sorted(cells["sample"].unique())[0]
    own = cells[cells["sample"] == sample].set_index("probe")["intensity_value"]
    background = own[~own.index.isin(pm)].to_numpy()
    checked = 0
    for name, group in [*sets.groupby("probeset")][:200]:
        values = [own[p] for p in group["probe"] if p in own.index]
        half = -sum(math.log((1 + (background >= v).sum()) / (1 + len(background))) for v in values)
        tail = math.fsum(math.exp(i * math.log(half) - half - math.lgamma(i + 1)) for i in range(len(values))) if half else 1.0
        r = got[sample, name]
        assert r.probes == len(values) and r.p_value == pytest.approx(max(tail, 1e-15), rel=1e-6) and r.detected == (r.p_value < 0.05)
        checked += 1
    assert checked == 200


def test_reference_grows_by_deliveries_and_counts_each_sample_once(spark, scratch):
    rng = np.random.default_rng(1)
    rows = [(f"s{i}", p, "t", float(rng.integers(-5, 50)) if p % 7 else None) for i in range(5) for p in range(20 + i)]
    df = spark.createDataFrame(rows, "sample string, probe long, transcript_cluster string, intensity_value double")
    folder = scratch + "/reference"
    assert reference.add_delivery(spark, df.where("sample < 's2'"), folder) == 2
    # A delivery that stopped before its samples were noted leaves sums that must not count.
    spark.createDataFrame([(1, 1e9, 1)], "rank long, total double, samples long").write.parquet(folder + "/sums/delivery=2")
    assert reference.stored_means(spark, folder).where("rank = 1").first().samples == 2
    assert reference.add_delivery(spark, df, folder) == 3
    assert reference.add_delivery(spark, df, folder) == 0
    values = [sorted(v for s, _, _, v in rows if s == f"s{i}" and v is not None) for i in range(5)]
    want = {k + 1: [v[k] for v in values if len(v) > k] for k in range(max(map(len, values)))}
    got = {r["rank"]: (r.mean_intensity, r.samples) for r in reference.stored_means(spark, folder).collect()}
    assert got.keys() == want.keys() and all(got[k] == (pytest.approx(sum(v) / len(v)), len(v)) for k, v in want.items())


def test_refreshed_means_equal_those_of_the_merged_store(spark, sf001):
    from probewise.operators import normalize
    from probewise.streaming import queries
    merged = queries.stream_merge_exports(spark, sf001).drop("source")
    want = {r["rank"]: (r.mean_intensity, r.samples) for r in normalize.rank_means(
        normalize.rank_within_sample(merged, tiebreak=("probe", "transcript_cluster"))).collect()}
    got = {r["rank"]: (r.mean_intensity, r.samples) for r in reference.refresh_rank_means(spark, sf001).collect()}
    assert got.keys() == want.keys() and all(got[k] == (pytest.approx(want[k][0]), want[k][1]) for k in want)
