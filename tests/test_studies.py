"""Run effects and comparisons of arrays against plain versions."""

from __future__ import annotations

import numpy as np
import pytest

from probewise.operators import studies
from probewise.plans.studies import sheet_report

RUNS = {"s0": "a", "s1": "a", "s2": "a", "s3": "b", "s4": "b", "s5": "b", "s6": "b"}


def values_of(spark, table):
    rows = [(f"t{i:03}", s, RUNS[s], float(v)) for i, row in enumerate(table) for s, v in zip(RUNS, row)]
    return spark.createDataFrame(rows, "transcript_cluster string, sample string, run string, value double")


def plain_alignment(table):
    """The same estimates, one target and run at a time."""
    run = np.array(list(RUNS.values()))
    mean = table.mean(axis=1, keepdims=True)
    off = np.hstack([table[:, run == r] - table[:, run == r].mean(axis=1, keepdims=True) for r in "ab"])
    sd = np.sqrt((off ** 2).mean(axis=1, keepdims=True))
    z, out = (table - mean) / sd, table.copy()
    for r in "ab":
        part = z[:, run == r]
        n, c, d = part.shape[1], part.mean(axis=1), part.var(axis=1, ddof=1)
        shape, rate = d.mean() ** 2 / d.var(ddof=1) + 2, d.mean() ** 3 / d.var(ddof=1) + d.mean()
        for i in range(len(table)):
            g, h = c[i], d[i]
            for _ in range(500):
                g = (n * c.var(ddof=1) * c[i] + h * c.mean()) / (n * c.var(ddof=1) + h)
                h = (rate + ((part[i] - g) ** 2).sum() / 2) / (n / 2 + shape - 1)
            out[i, run == r] = mean[i, 0] + sd[i, 0] * (part[i] - g) / np.sqrt(h)
    return out


def test_run_effects_are_removed(spark):
    rng = np.random.default_rng(3)
    table = rng.normal(8, 2, (40, 1)) + rng.normal(0, 0.5, (40, 7)) + np.where(np.array(list(RUNS.values())) == "b", 1.5, 0)
    flat = np.full((1, 7), 4.0)
    found = {(r.transcript_cluster, r.sample): r.value
             for r in studies.remove_run_effects(values_of(spark, np.vstack([table, flat]))).collect()}
    want = np.vstack([plain_alignment(table), flat])
    assert len(found) == want.size
    for i, row in enumerate(want):
        assert [found[f"t{i:03}", s] for s in RUNS] == pytest.approx(list(row), abs=1e-6)
    gap = want[:40, 3:].mean() - want[:40, :3].mean()
    assert abs(gap) < 0.1


def test_a_single_run_keeps_its_values(spark):
    rows = [("t", "x", "a", 1.0), ("t", "y", "a", 3.0), ("t", "z", "a", None)]
    df = spark.createDataFrame(rows, "transcript_cluster string, sample string, run string, value double")
    assert {r.sample: r.value for r in studies.remove_run_effects(df).collect()} == {"x": 1.0, "y": 3.0, "z": None}


@pytest.mark.parametrize("block", [1024, 2])
def test_arrays_of_the_same_material(spark, monkeypatch, block):
    monkeypatch.setattr(studies, "BLOCK_SAMPLES", block)
    rng = np.random.default_rng(4)
    material = rng.normal(0, 1, (200, 4))[:, [0, 0, 1, 1, 2, 3, 0]]
    table = rng.normal(8, 2, (200, 1)) + material + rng.normal(0, 0.2, (200, 7))
    specimens = dict(zip(RUNS, ["A", "A", "B", None, "C", "C", None]))
    sheet = spark.createDataFrame(list(specimens.items()), "sample string, specimen string")
    found = {(r.sample_a, r.sample_b): r for r in studies.compare_arrays(values_of(spark, table).drop("run"), sheet).collect()}
    alike = np.corrcoef((table - table.mean(axis=1, keepdims=True)).T)
    want = {}
    for i, a in enumerate(RUNS):
        for j, b in list(enumerate(RUNS))[i + 1:]:
            declared = specimens[a] is not None and specimens[a] == specimens[b]
            if alike[i, j] >= 0.5 or declared:
                want[a, b] = "mismatch" if alike[i, j] < 0.5 else "repeat" if declared else "undeclared"
                assert found[a, b].similarity == pytest.approx(alike[i, j], abs=1e-5)
    assert {k: r.status for k, r in found.items()} == want
    assert set(want.values()) == {"repeat", "undeclared", "mismatch"}


def test_samples_that_take_no_part_are_reported(spark):
    info = spark.createDataFrame([("a", True), ("a", False), ("b", True), ("c", True), ("x", True), ("d", False)], "sample string, valid boolean")
    sheet = spark.createDataFrame([("a", "1"), ("b", "1"), ("c", "2"), ("d", "2")], "sample string, run string")
    assert {r.sample: r.reason for r in sheet_report(info, sheet).collect()} == {
        "a": None, "b": None, "c": "alone_in_run", "x": "not_on_sheet", "d": "no_scan"}
