"""Command Console scans: decoding, damaged files, and both scan formats together."""

from __future__ import annotations

import gzip
import os
import struct

import pytest

from probewise.plans import scans
from probewise.sources.tables import read_table

FILES = "path string, modification_time timestamp, content binary"


def _text(s: str) -> bytes:
    return struct.pack(">i", len(s)) + s.encode("ascii")


def _wide(s: str) -> bytes:
    return struct.pack(">i", len(s)) + s.encode("utf-16-be")


def _parameters(values: dict) -> bytes:
    out = struct.pack(">i", len(values))
    for name, value in values.items():
        raw = struct.pack(">i", value) + bytes(12) if isinstance(value, int) else value.encode("utf-16-be")
        out += _wide(name) + struct.pack(">i", len(raw)) + raw + _wide("text/x-calvin-integer-32" if isinstance(value, int) else "text/plain")
    return out


def _header(kind: str, values: dict, parents: list[bytes]) -> bytes:
    return _text(kind) + _text("id") + _wide("now") + _wide("en-US") + _parameters(values) + struct.pack(">i", len(parents)) + b"".join(parents)


def test_all_scans_equal_the_older_ones_without_console_files(spark, sf001, scratch):
    """With the Command Console files left out, the job gives what the older scans give alone."""
    for name in ("cel_files", "pmfeature", "featureset", "core_mps"):
        read_table(spark, sf001, name).write.parquet(os.path.join(scratch, f"{name}.parquet"))
    read_table(spark, sf001, "console_scans").limit(0).write.parquet(os.path.join(scratch, "console_scans.parquet"))
    got = {(r.transcript_cluster, r.sample): r.value for r in scans.expression_all_scans(spark, scratch, scratch + "/out", 3).collect()}
    want = {(r.transcript_cluster, r.sample): r.value for r in scans.expression_transcript_clusters(spark, sf001).collect()}
    assert got and got == pytest.approx(want)
    with pytest.raises(FileExistsError):
        scans.expression_all_scans(spark, scratch, scratch + "/out")


def test_ingest_at_probe_set_level(spark, sf001, scratch):
    rows = scans.ingest_scans_probesets(spark, sf001, scratch + "/store")
    raw = scans.annotate_scans_ps(spark, sf001).withColumnRenamed("intensity_value", "raw")
    joined = rows.join(raw, ["sample", "probe", "probeset"]).toPandas()
    assert len(joined) == rows.count() > 0 and (joined["intensity_value"] > 0).all()
    for _, own in joined.groupby("sample"):
        assert own.sort_values(["raw", "intensity_value"])["intensity_value"].is_monotonic_increasing
    assert scans.ingest_scans_probesets(spark, sf001, scratch + "/store").count() == 0
