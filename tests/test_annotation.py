"""Annotation: design tables to probe maps, duplicates kept only in the transcript map."""

from __future__ import annotations

import os

import pytest

from probewise.operators import annotation as ann
from probewise.plans import store

from .sql_check import assert_same, duck


def _design(spark):
    pm = spark.createDataFrame([(1, 10), (1, 11), (2, 10), (3, 12), (4, 13)], "fid long, fsetid long")
    fs = spark.createDataFrame([(10, "psA"), (11, "psB"), (12, "psC")], "fsetid long, man_fsetid string")
    core = spark.createDataFrame([(10, "tc1"), (11, "tc1"), (13, "tc2")], "fsetid long, transcript_cluster_id string")
    return pm, fs, core


def test_small_design(spark):
    full = ann.full_annotation(*_design(spark))
    assert sorted(full.collect(), key=str) == sorted(
        [(1, "psA", "tc1"), (1, "psB", "tc1"), (2, "psA", "tc1"), (3, "psC", None), (None, None, "tc2")], key=str)
    assert sorted(tuple(r) for r in ann.probeset_map(full).collect()) == [(1, "psA"), (1, "psB"), (2, "psA"), (3, "psC")]
    assert sorted(tuple(r) for r in ann.transcript_map(full).collect()) == [(1, "tc1"), (1, "tc1"), (2, "tc1")]


def test_annotate_fans_out_per_map_row(spark):
    raw = spark.createDataFrame([("s", 1, 10.0), ("s", 2, 20.0), ("s", 5, 50.0)],
                                "sample string, probe long, intensity_value double")
    _, tc_map = ann.probe_maps(*_design(spark))
    rows = ann.annotate(raw, tc_map, "transcript_cluster").collect()
    assert sorted(tuple(r) for r in rows) == [("s", 1, "tc1", 10.0), ("s", 1, "tc1", 10.0), ("s", 2, "tc1", 20.0)]
    with pytest.raises(ValueError):
        ann.annotate(raw, tc_map, "gene")


@pytest.mark.parametrize("name,sql", [
    ("probeset_links", ann.PROBESET_LINKS_SQL),
    ("transcript_links", ann.TRANSCRIPT_LINKS_SQL),
    ("full_annotation", ann.FULL_ANNOTATION_SQL),
    ("probeset_map", ann.PROBESET_MAP_SQL),
    ("transcript_map", ann.TRANSCRIPT_MAP_SQL),
    ("design_check", ann.DESIGN_CHECK_SQL),
    ("probe_fanout", ann.PROBE_FANOUT_SQL),
    ("build_probe_maps", ann.BUILD_PROBE_MAPS_SQL),
])
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_matches_sql_statement(spark, data_root, name, sql, folder):
    d = os.path.join(data_root, folder)
    assert_same(getattr(store, name)(spark, d).toPandas(), duck(d, sql))
