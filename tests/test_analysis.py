"""Analyses of expression values against SQL, NumPy and plain Python versions."""

from __future__ import annotations

import math
import random
from statistics import mean, median, variance

import numpy as np
import pytest

from probewise.functions.student import two_sided_p
from probewise.plans import analysis

from .sql_check import assert_same, duck

EXPRESSION = "transcript_cluster string, sample string, value double"


def _tail(t: float, df: float) -> float:
    """The two-sided tail by summing the density from 0 to t."""
    x = np.linspace(0, abs(t), 200_001)
    log_front = math.lgamma((df + 1) / 2) - math.lgamma(df / 2) - 0.5 * math.log(df * math.pi)
    return 1 - 2 * np.trapezoid(np.exp(log_front - (df + 1) / 2 * np.log1p(x * x / df)), x)


def test_tail_of_student_distribution():
    cases = [(t, df) for t in (0.0, 0.01, 0.7, -2.3, 9.0) for df in (1.0, 2.5, 10.0, 333.3, 80_000.0)]
    t, df = np.array(cases).T
    assert two_sided_p(t, df) == pytest.approx([_tail(*c) for c in cases], abs=1e-9)
    assert two_sided_p([2.2281388519649385, np.inf], [10, 3]) == pytest.approx([0.05, 0.0])
    assert np.isnan(two_sided_p([np.nan, 1.0], [3, np.nan])).all()


def test_differential_expression_matches_plain_python(spark):
    draw = random.Random(3)
    samples = [f"S_{i}_{t}_r1.CEL.gz" for i in range(4) for t in ("Colon", "skin", "liver")] + ["S_9_lone_r1.CEL", "short_r1.CEL"]
    rows = [(f"c{c}", s, draw.gauss(8 + (c == 2 and "skin" in s) * 3, 1)) for c in range(6) for s in samples]
    rows += [("flat", s, 5.0) for s in samples] + [("c0", "S_8_skin_r1.CEL", None)]
    got = {(r.transcript_cluster, r.tissue): r for r in
           analysis.differential_expression_from(spark.createDataFrame(rows, EXPRESSION)).collect()}
    p_values = {}
    for cluster in {r[0] for r in rows} - {"flat"}:
        for tissue in ("colon", "skin", "liver"):
            values = [(s.split(".")[0].split("_"), v) for c, s, v in rows if c == cluster and v is not None]
            a = [v for parts, v in values if len(parts) > 2 and parts[-2].lower() == tissue]
            b = [v for parts, v in values if len(parts) > 2 and parts[-2].lower() != tissue]
            ea, eb = variance(a) / len(a), variance(b) / len(b)
            t = (mean(a) - mean(b)) / math.sqrt(ea + eb)
            row = got[cluster, tissue]
            assert (row.samples, row.difference, row.t_statistic) == pytest.approx((4, mean(a) - mean(b), t))
            p_values[cluster, tissue] = _tail(t, (ea + eb) ** 2 / (ea ** 2 / (len(a) - 1) + eb ** 2 / (len(b) - 1)))
            assert row.p_value == pytest.approx(p_values[cluster, tissue], abs=1e-9)
    assert got.keys() == p_values.keys()
    for (cluster, tissue), p in p_values.items():
        others = sorted(q for (_, t), q in p_values.items() if t == tissue)
        adjusted = min(1, *(q * len(others) / (i + 1) for i, q in enumerate(others) if q >= p))
        assert got[cluster, tissue].adjusted_p == pytest.approx(adjusted, abs=1e-8)


def test_splicing_index_matches_sql_statement(spark, sf001, odd):
    for folder in (sf001, odd):
        assert_same(analysis.splicing_index(spark, folder).toPandas(), duck(folder, analysis.SPLICING_INDEX_SQL))


def test_components_match_numpy(spark):
    draw = np.random.default_rng(4)
    x = draw.normal(size=(7, 5)) * [9, 4, 1, 1, 1]
    rows = [(f"c{j}", f"s{i}", float(x[i, j])) for i in range(7) for j in range(5) if (i, j) != (2, 3)]
    got = {(r["sample"], r.component): r for r in analysis.expression_components_from(
        spark.createDataFrame(rows + [("c3", "s2", None)], EXPRESSION)).collect()}
    x[2, 3] = np.nan
    centred = np.nan_to_num(x - np.nanmean(x, axis=0))
    u, s, _ = np.linalg.svd(centred, full_matrices=False)
    for k in range(2):
        scores = u[:, k] * s[k]
        scores *= np.sign(scores[np.abs(scores).argmax()])
        assert [got[f"s{i}", k + 1].score for i in range(7)] == pytest.approx(list(scores))
        assert got["s0", k + 1].share == pytest.approx(s[k] ** 2 / (s ** 2).sum())
    flat = spark.createDataFrame([("c", "a", 1.0), ("c", "b", 1.0)], EXPRESSION)
    assert analysis.expression_components_from(flat).count() == 0
    line = spark.createDataFrame([("c", "a", 1.0), ("c", "b", 3.0)], EXPRESSION)
    assert [(r["sample"], r.component, r.score, r.share) for r in analysis.expression_components_from(line).orderBy("sample").collect()] \
        == [("a", 1, pytest.approx(1), pytest.approx(1)), ("b", 1, pytest.approx(-1), pytest.approx(1))]


def test_new_samples_are_scored_by_the_reference(spark):
    means = [2.0, 4.0, 8.0, 32.0, 64.0]
    effects = {(1, "t"): 0.5, (2, "t"): -1.0, (3, "u"): 0.0}
    new = {"a": [(1, "t", 7.0), (2, "t", 7.0), (3, "u", 1.0)], "b": [(1, "t", 3.0), (3, "u", None)], "c": [(9, "t", 1.0), (2, "t", 5.0)]}
    rows = spark.createDataFrame([(s, *r) for s, own in new.items() for r in own],
                                 "sample string, probe long, transcript_cluster string, intensity_value double")
    got = {(r["sample"], r.transcript_cluster): (r.value, r.cells) for r in analysis.score_samples(
        rows, spark.createDataFrame(list(enumerate(means, 1)), "rank long, mean_intensity double"),
        spark.createDataFrame([(*k, v) for k, v in effects.items()], "probe long, transcript_cluster string, effect double")).collect()}
    want = {}
    for sample, own in new.items():
        ranked = sorted((v, p, t) for p, t, v in own if v is not None)
        for target in {t for _, t, _ in own}:
            found = []
            for i, (_, p, t) in enumerate(ranked):
                if t == target and (p, t) in effects:
                    place = i * 4 / (len(ranked) - 1) if len(ranked) > 1 else 0
                    found.append(math.log2(np.interp(place, range(5), means)) - effects[p, t])
            want[sample, target] = (pytest.approx(median(found)) if found else None, len(found))
    assert got == want


def test_new_samples_are_not_stored_ones(spark, sf001, scratch):
    got = analysis.score_new_samples(spark, sf001, scratch + "/reference")
    stored = analysis._store(spark, sf001)
    assert got.count() > 0 and got.join(stored, "sample", "left_semi").count() == 0
    assert spark.read.parquet(scratch + "/reference/probe_effects").count() > 0
