"""Scan files and export files: decoding, checks, round trips, resumable outputs."""

from __future__ import annotations

import gzip
import os
import struct
import tracemalloc
from datetime import datetime, timezone

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from probewise.plans import exports, scans
from probewise.sources import cel
from probewise.sources import exports as ex

from .sql_check import assert_same, duck

# Made-up scans for the test: a 3 x 2 array with known means.
MEANS = [10.5, 20.25, 30.0, 40.5, 50.0, 60.75]


def _v3(cols=3, rows=2, cells=None):
    cells = MEANS if cells is None else cells
    lines = [f"{i % cols}\t{i // cols}\t{m}\t1.0\t16" for i, m in enumerate(cells)]
    return ("[CEL]\nVersion=3\n\n[HEADER]\nCols=%d\nRows=%d\nDatHeader=[0..65534]  x:CLS=3  01/02/26 03:04:05  M10\n"
            "Algorithm=Percentile\n\n[INTENSITY]\nNumberCells=%d\nCellHeader=X\tY\tMEAN\tSTDV\tNPIXELS\n%s\n\n"
            "[MASKS]\nNumberCells=1\nCellHeader=X\tY\n0\t0\n\n[OUTLIERS]\nNumberCells=0\nCellHeader=X\tY\n"
            % (cols, rows, cols * rows, "\n".join(lines))).encode()


def _v4(cols=3, rows=2):
    header = b"Cols=3\nRows=2\nDatHeader=[0..65534]  y:CLS=3  12/31/25 23:59:58  M10\n"
    alg, params = b"Percentile", b"Percentile:75"
    out = struct.pack("<6i", 64, 4, rows, cols, rows * cols, len(header)) + header
    out += struct.pack("<i", len(alg)) + alg + struct.pack("<i", len(params)) + params
    out += struct.pack("<iIIi", 2, 1, 0, 0)
    for m in MEANS:
        out += struct.pack("<ffh", m, 1.0, 16)
    return out + struct.pack("<hh", 1, 1)


def _files(spark, items):
    t0 = datetime(2026, 1, 1, tzinfo=timezone.utc)
    rows = [(p, t0.replace(day=1 + i), len(c), c) for i, (p, c) in enumerate(items)]
    return spark.createDataFrame(rows, "path string, modification_time timestamp, length long, content binary")


def test_decode_both_formats_plain_and_gzipped(spark):
    files = _files(spark, [("/x/a.CEL", _v3()), ("/x/b.CEL.gz", gzip.compress(_v4())), ("/y/c.CEL", _v4())])
    got = {(r.sample, r.probe): r.intensity_value for r in cel.read_cel(files).collect()}
    for s in ("a.CEL", "b.CEL.gz", "c.CEL"):
        assert [got[(s, p)] for p in range(1, 7)] == pytest.approx(MEANS)


def test_scans_are_dealt_into_tasks_by_their_bytes(spark, monkeypatch):
    files = _files(spark, [(f"/x/{i}.CEL", _v4()) for i in range(20)]).coalesce(1)
    monkeypatch.setattr(cel, "TASK_BYTES", len(_v4()))
    assert cel.decoded_cells(files).rdd.getNumPartitions() == cel.scan_info(files).rdd.getNumPartitions() == 20


def test_latest_scan_is_chosen_without_sorting_cells(spark):
    """The newest of three files named alike is cut off, so the second counts."""
    files = _files(spark, [("/x/a.CEL", _v3()), ("/y/a.CEL", _v4()), ("/z/a.CEL", _v4()[:-30]), ("/x/b.CEL", _v3()), ("/x/c.CEL", b"")])
    for latest, chosen in ((True, "/y/a.CEL"), (False, "/x/a.CEL")):
        cells = cel.read_cel(files, latest)
        after_decoding = cells._jdf.queryExecution().executedPlan().toString().split("MapInArrow")[0]
        assert not any(step in after_decoding for step in ("Exchange", "Sort", "Window"))
        want = cel.decode_cells(files.where(F.col("path").isin(chosen, "/x/b.CEL")))
        assert cells.exceptAll(want).count() == want.exceptAll(cells).count() == 0 < want.count()


def test_file_check_reasons(spark):
    good = _v3()
    files = _files(spark, [
        ("/x/empty.CEL", b""), ("/x/junk.CEL", b"\x00\x01not a scan"),
        ("/x/cut.CEL.gz", gzip.compress(good)[:-30]), ("/x/short.CEL", good.replace(b"NumberCells=6", b"NumberCells=5")),
        ("/x/ok.CEL", good), ("/y/ok.CEL", _v4()),
    ])
    rep = {r.path: r for r in cel.cel_file_check(files).collect()}
    assert rep["/x/empty.CEL"].reason == "empty"
    assert rep["/x/junk.CEL"].reason == "unknown_format"
    assert rep["/x/cut.CEL.gz"].reason == "bad_gzip" and rep["/x/cut.CEL.gz"].compressed
    assert rep["/x/short.CEL"].reason == "truncated"
    assert rep["/x/ok.CEL"].valid and rep["/x/ok.CEL"].cells == 6 and rep["/x/ok.CEL"].duplicate
    assert rep["/y/ok.CEL"].format == "v4" and rep["/y/ok.CEL"].duplicate
    assert cel.read_cel(files).select("sample").distinct().count() == 1


def test_headers(spark):
    files = _files(spark, [("/x/a.CEL", _v3()), ("/x/b.CEL", _v4())])
    h = {r.sample: r for r in cel.scan_headers(files).collect()}
    assert h["a.CEL"].version == 3 and h["a.CEL"].masked == 1 and h["a.CEL"].algorithm == "Percentile"
    assert h["a.CEL"].scan_time == datetime(2026, 1, 2, 3, 4, 5)
    assert h["b.CEL"].version == 4 and h["b.CEL"].outliers == 1 and h["b.CEL"].cols == 3 and h["b.CEL"].rows == 2


def test_scan_table_decodes_every_cell(spark, sf001):
    raw = scans.read_cel(spark, sf001)
    check = scans.cel_file_check(spark, sf001).where("valid").select("sample", "cells").distinct()
    per = raw.groupBy("sample").agg(F.count("*").alias("n"), F.min("probe").alias("lo"), F.max("probe").alias("hi"))
    rows = per.join(check, "sample").collect()
    assert rows and all(r.n == r.cells and r.lo == 1 and r.hi == r.cells for r in rows)


def test_resume_matches_sql_statement(spark, sf001):
    assert_same(scans.resume_ingest(spark, sf001).toPandas(), duck(sf001, scans.RESUME_INGEST_SQL))


def test_ingest_skips_done_and_reruns_do_nothing(spark, sf001, scratch):
    out = os.path.join(scratch, "store")
    rows = scans.ingest_scans(spark, sf001, out)
    written = sorted(n for n in os.listdir(out) if n.endswith(scans.OUTPUT_SUFFIX))
    assert "KX7_R00000_kidney_r2" + scans.OUTPUT_SUFFIX not in written
    assert len(written) == rows.select("sample").distinct().count() > 0
    assert rows.where("intensity_value <= 0").count() == 0


def _brute_exports(data_dir):
    import pyarrow.parquet as pq
    import zlib
    out = []
    for r in pq.read_table(os.path.join(data_dir, "export_files.parquet")).to_pylist():
        c = r["content"]
        if r["path"].endswith(".gz"):
            c = zlib.decompressobj(31).decompress(c)
        parts = c.decode().split("\n")
        sep = "," if r["path"].removesuffix(".gz").endswith(".csv") else "\t"
        names = [x.strip().lower() for x in parts[0].rstrip("\r").split(sep)]
        level = "transcript_cluster" if "transcript_cluster" in names else ("probeset" if "probeset" in names else None)
        if level is None:
            continue
        for i, line in enumerate(parts[1:-1], start=1):
            f = line.rstrip("\r").split(sep)
            if line == "" or len(f) != len(names):
                continue
            try:
                probe = int(f[names.index("probe")].strip())
            except ValueError:
                continue
            v = f[names.index("intensity_value")].strip()
            out.append((r["path"], f[names.index("sample")], probe, level, f[names.index(level)],
                        None if v in ("", "NA") else float(v)))
    return out


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_read_exports_matches_line_by_line_parse(spark, data_root, folder):
    import pandas as pd
    d = os.path.join(data_root, folder)
    exp = pd.DataFrame(_brute_exports(d), columns=ex.EXPORT_ROW_COLUMNS)
    assert_same(exports.read_exports(spark, d).toPandas(), exp)


def test_convert_rejects_and_skips_existing(spark, sf001, scratch):
    out = os.path.join(scratch, "conv")
    rows = exports.convert_exports(spark, sf001, out)
    names = sorted(n for n in os.listdir(out) if n.endswith(".parquet"))
    files = spark.read.parquet(os.path.join(sf001, "export_files.parquet"))
    accepted = ex.accepted_files(files).where("reason is null").count()
    assert len(names) == accepted >= rows.select("file").distinct().count()
    rejected = {r.path: r.reason for r in spark.read.parquet(out + "_rejected").collect()}
    assert "no_target_column" in rejected.values() and "bad_lines" in rejected.values()
    again = exports.convert_exports_from(spark, spark.read.parquet(os.path.join(sf001, "export_files.parquet")),
                                         out, os.path.join(scratch, "rej2"))
    assert again.count() == rows.count()
    assert sorted(n for n in os.listdir(out) if n.endswith(".parquet")) == names


def test_merge_keeps_first_delivery_and_second_run_adds_nothing(spark, sf001, scratch):
    path = os.path.join(scratch, "store")
    first = exports.merge_exports_into_store(spark, sf001, path)
    n1 = first.count()
    second = exports.merge_exports_into_store(spark, sf001, path)
    assert second.count() == n1
    by_sample = first.groupBy("sample").agg(F.countDistinct("source").alias("k"))
    assert by_sample.where("k > 1").count() == 0


def test_sample_tsv_round_trip(spark, odd, scratch):
    out = os.path.join(scratch, "tsv")
    back = exports.write_sample_tsv(spark, odd, out)
    src = exports.store_rows(exports.read_corrected(spark, os.path.join(odd, "corrected_probes.parquet")))
    assert back.where(F.col("file_sample") != F.col("sample")).count() == 0
    assert back.drop("file_sample").exceptAll(src).count() == 0
    assert src.exceptAll(back.drop("file_sample")).count() == 0
    with pytest.raises(FileExistsError):
        exports.write_sample_tsv(spark, odd, out)
    assert np.isfinite(back.count())


def test_folder_of_scans_and_delimited_text(spark, scratch):
    from probewise.operators import annotation as ann
    from probewise.sources.tables import file_listing, read_delimited
    folder = os.path.join(scratch, "scans")
    os.makedirs(os.path.join(folder, "b"))
    rng = np.random.default_rng(5)
    for name, opener in (("a.CEL", open), (os.path.join("b", "c.CEL.gz"), gzip.open)):
        # made-up scan: 30 x 20 cells of noise plus exponential signal
        cells = [round(float(v), 1) for v in rng.normal(100, 15, 600) + rng.exponential(200, 600)]
        with opener(os.path.join(folder, name), "wb") as fh:
            fh.write(_v3(30, 20, cells))
    raw = cel.read_cel(file_listing(spark, folder))
    assert sorted(r.sample for r in raw.select("sample").distinct().collect()) == ["a.CEL", "c.CEL.gz"]
    text = os.path.join(scratch, "t.tsv")
    with open(text, "w") as fh:
        fh.write("SAMPLE\tProbe\tprobeset\tintensity_value\nNA\t1\tpsA\t2.5\ns2\t2\tpsB\t\n")
    df = read_delimited(spark, text)
    assert df.columns == ["sample", "probe", "probeset", "intensity_value"]
    assert [tuple(r) for r in df.orderBy("probe").collect()] == [("NA", 1, "psA", 2.5), ("s2", 2, "psB", None)]
    design = (spark.createDataFrame([(i, 10 + (i - 1) % 3) for i in range(1, 601)], "fid long, fsetid long"),
              spark.createDataFrame([(10, "p1"), (11, "p2"), (12, "p3")], "fsetid long, man_fsetid string"),
              spark.createDataFrame([(10, "t1"), (11, "t1"), (12, "t2")], "fsetid long, transcript_cluster_id string"))
    _, tc_map = ann.probe_maps(*design)
    expr = scans.rma(raw, tc_map)
    assert expr.count() == 4 and expr.where("value IS NULL").count() == 0


def test_ingest_rerun_does_only_missing_scans(spark, sf001, scratch):
    out = os.path.join(scratch, "store2")
    first = scans.ingest_scans(spark, sf001, out).select("sample").distinct().count()
    written = sorted(n for n in os.listdir(out) if n.endswith(scans.OUTPUT_SUFFIX))
    assert first == len(written) > 0
    again = scans.ingest_scans(spark, sf001, out)
    assert again.count() == 0
    assert sorted(n for n in os.listdir(out) if n.endswith(scans.OUTPUT_SUFFIX)) == written


def test_scan_qc_matches_pandas(spark, sf001):
    raw = scans.read_cel(spark, sf001).toPandas()
    pm = set(r.probe for r in scans._maps(spark, sf001)[1].select("probe").distinct().collect())
    got = {r.sample: r for r in scans.scan_qc(spark, sf001).collect()}
    assert set(got) == set(raw["sample"])
    for s, g in raw.groupby("sample"):
        v = g["intensity_value"]
        pmv = g[g["probe"].isin(pm)]["intensity_value"]
        r = got[s]
        assert (r.cells, r.pm_cells) == (len(g), len(pmv))
        assert (r.min_value, r.max_value) == (v.min(), v.max())
        assert r.mean_value == pytest.approx(v.mean()) and r.pm_median == pytest.approx(pmv.median())
        assert (r.saturated, r.low) == ((v >= 65535).sum(), (v <= 20).sum())


# Made-up and partly damaged scans for the test.
def _text_scan(cells, end="\n", number="NumberCells=4", filler=""):
    lines = ["[CEL]", *(["Note=" + filler] if filler else []), "Version=3", "", "[HEADER]", "Cols=2", "Rows=2", "Algorithm=P", "",
             "[INTENSITY]", *(["Note=" + filler] if filler else []), number, "CellHeader=X\tY\tMEAN\tSTDV\tNPIXELS", *cells, "",
             "[MASKS]", "NumberCells=0", "CellHeader=X\tY", "", ""]
    return end.join(lines).encode()


GOOD_CELLS = [f"{x}\t{y}\t{10 * y + x}.5\t1.0\t9" for y in (0, 1) for x in (0, 1)]


@pytest.mark.parametrize("content,reason", [
    (_text_scan(GOOD_CELLS), None),
    (_text_scan(GOOD_CELLS, end="\r\n"), None),
    (_text_scan(GOOD_CELLS, filler="x" * 5000), None),
    (_text_scan([*GOOD_CELLS[:3], "1\t1\tabc\t1.0\t9"]), "truncated"),
    (_text_scan([*GOOD_CELLS[:3], GOOD_CELLS[0]]), "truncated"),
    (_text_scan(GOOD_CELLS[:3]), "truncated"),
    (b"[CEL]\nVersion=9\n", "unknown_format"),
])
def test_one_rule_decides_whether_a_text_scan_is_valid(content, reason):
    for data in (content, gzip.compress(content[:30]) + gzip.compress(content[30:])):
        quick, whole = (cel.inspect_scan(data, cells=x) for x in (False, True))
        assert quick.reason == whole.reason == reason and quick.valid == whole.valid == (reason is None)
        if reason is None:
            assert dict(zip(whole.probes.tolist(), whole.means.tolist())) == {1: 0.5, 2: 1.5, 3: 10.5, 4: 11.5}


def test_conversion_keeps_namesakes_and_empty_files_and_can_be_repeated(spark, scratch):
    head = "sample\tprobe\ttranscript_cluster\tintensity_value\n"
    files = [("/a/s.tsv", head + "s\t1\tt\t5.0\n"), ("/b/s.tsv", head + "s\t2\tt\tabc\n"), ("/a/none.tsv", head), ("/a/bad.tsv", "x\ty\n1\t2\n")]
    df = spark.createDataFrame([(p, None, len(t), bytearray(t.encode())) for p, t in files],
                               "path string, modification_time timestamp, length long, content binary")
    out = os.path.join(scratch, "out")
    for _ in range(2):
        rows = exports.convert_exports_from(spark, df, out, out + "_rejected")
        assert rows.count() == 2
        names = [n for n in os.listdir(out) if n.endswith(".parquet")]
        assert sorted(n[:5] for n in names) == ["none.", "s.tsv", "s.tsv"]
        assert sorted(spark.read.parquet(f"{out}/{n}").count() for n in names) == [0, 1, 1]
        assert [r.path for r in spark.read.parquet(out + "_rejected").collect()] == ["/a/bad.tsv"]
    assert [(r.path, r.reason) for r in ex.bad_lines(df).collect() if r.path == "/b/s.tsv"] == [("/b/s.tsv", "bad_intensity")]


def test_names_with_outer_spaces_survive_text_files(spark, scratch):
    rows = [("a ", 1, " u", 2.0), ("a", 2, "u", None)]
    df = spark.createDataFrame(rows, "sample string, probe long, transcript_cluster string, intensity_value double")
    back = exports.write_sample_tsv_from(df, os.path.join(scratch, "tsv")).collect()
    assert sorted((r.file_sample, r.sample, r.probe, r.transcript_cluster) for r in back) == [("a", "a", 2, "u"), ("a ", "a ", 1, " u")]


def test_cut_gzip_exports_are_reported_and_not_converted(spark, scratch):
    # Two gzip members, each a whole line; the made-up upload ends between them or within the second.
    head = gzip.compress(b"sample\tprobe\tprobeset\tintensity_value\ns\t1\tp\t5.0\n")
    more = gzip.compress(b"s\t2\tp\t6.0\n")
    files = _files(spark, [("/a/whole.tsv.gz", head + more), ("/a/cut.tsv.gz", head + more[:10]), ("/a/plain.tsv.gz", b"sample\tprobe\n")])
    got = {(r.path, r.line_number): r.reason for r in ex.faults(ex.parsed_files(files)).collect()}
    assert got == {("/a/cut.tsv.gz", None): "bad_gzip", ("/a/plain.tsv.gz", None): "bad_gzip"}
    assert {r.path: r.valid for r in ex.export_file_check(files).collect()} == {
        "/a/whole.tsv.gz": True, "/a/cut.tsv.gz": False, "/a/plain.tsv.gz": False}
    rows = exports.convert_exports_from(spark, files, scratch + "/out", scratch + "/rejected")
    assert {r.file for r in rows.collect()} == {"/a/whole.tsv.gz"} and len(os.listdir(scratch + "/out")) == 1


def test_outputs_are_written_whole_by_tasks_and_never_replaced(spark, scratch):
    from probewise.plans import outputs
    out = os.path.join(scratch, "out")
    rows = spark.range(5000).selectExpr("id", "concat('k', id % 7, '.parquet') AS name", "id % 7 <> 3 AS data")
    assert outputs.write_outputs(rows, "name", out, "data") == 7
    assert sorted(os.listdir(out)) == [f"k{i}.parquet" for i in range(7)]
    assert [spark.read.parquet(f"{out}/k{i}.parquet").count() for i in (0, 3)] == [715, 0]
    assert outputs.write_outputs(rows.where("id < 100"), "name", out) == 0
    assert spark.read.parquet(f"{out}/k0.parquet").columns == ["id"] and spark.read.parquet(out).count() == rows.where("data").count()
    assert outputs.finished_outputs(spark, out).count() == 7


def test_text_scans_take_little_memory():
    """A made-up scan of 400 x 400 cells."""
    size = 400
    lines = "\n".join(f"{x}\t{y}\t{x + y}.5\t1.0\t16" for y in range(size) for x in range(size))
    text = (f"[CEL]\nVersion=3\n\n[HEADER]\nCols={size}\nRows={size}\n\n[INTENSITY]\nNumberCells={size * size}\n"
            f"CellHeader=X\tY\tMEAN\tSTDV\tNPIXELS\n{lines}\n\n[MASKS]\nNumberCells=0\n\n").encode()
    tracemalloc.start()
    info = cel.inspect_scan(text, cells=True)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert info.means[size * 3 + 7] == 10.5 and info.probes[-1] == size * size
    assert peak < 250 * size * size


def _binary_scan(size, algorithm=b"a"):
    """A made-up scan whose cells hold their place in the file."""
    cells = np.zeros(size * size, cel.V4_CELL)
    cells["mean"] = np.arange(size * size)
    head = struct.pack("<5i", 64, 4, size, size, size * size)
    texts = b"".join(struct.pack("<i", len(t)) + t for t in (b"header", algorithm, b""))
    return head + texts + struct.pack("<4i", 0, 0, 0, 0) + cells.tobytes()


def test_binary_scans_are_decoded_in_little_memory():
    size = 1500
    content = gzip.compress(_binary_scan(size), 1)
    files = pa.record_batch({"path": ["/a/s.CEL.gz"], "modification_time": pa.array([0], pa.timestamp("us", "UTC")), "content": [content]})
    tracemalloc.start()
    total, last = 0, None
    for batch in cel._cell_batches([files]):
        total, last = total + batch.num_rows, batch.slice(batch.num_rows - 1).to_pylist()[0]
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert total == size * size and (last["probe"], last["intensity_value"]) == (total, total - 1)
    assert peak < len(content) + 8 * size * size


def test_pieces_of_a_binary_scan_give_the_whole():
    """Made-up files: plain, in two gzip members, cut, damaged, and with a header longer than a piece."""
    scan = _binary_scan(400)
    packed = gzip.compress(scan[:700_000]) + gzip.compress(scan[700_000:])
    damaged = bytearray(packed)
    damaged[len(packed) // 2] ^= 255
    for content, reason in ((scan, None), (packed, None), (packed + b"rest", None), (scan[:-1], "truncated"), (packed[:-9], "bad_gzip"),
                            (bytes(damaged), "bad_gzip"), (_binary_scan(400, b"x" * 3 * cel.STRETCH), None)):
        info = cel.inspect_scan(content, cells=True)
        assert (info.valid, info.reason) == (reason is None, reason)
        if reason is None:
            assert (info.means == np.arange(160_000)).all() and info.probes[-1] == 160_000
