"""Streaming jobs end where their batch counterparts are, the first file to arrive counts, and restarts add nothing."""

from __future__ import annotations

import os

from probewise.plans import exports, scans
from probewise.sources.tables import read_table
from probewise.streaming import ingest, queries


def _rows(df, cols):
    return sorted(map(str, df.select(*cols).collect()))


def _land(folder, files):
    """Write (name, arrival in seconds, text) as files with those modification times."""
    for name, time, text in files:
        path = os.path.join(folder, name)
        os.makedirs(os.path.dirname(path), exist_ok=True)
        with open(path, "w") as out:
            out.write(text)
        os.utime(path, (time, time))


def test_streams_over_tables_equal_batch_jobs(spark, sf001):
    cols = ["file", "sample", "probe", "target_level", "target", "intensity_value"]
    assert _rows(queries.stream_convert_exports(spark, sf001), cols) == _rows(
        exports.converted_rows(read_table(spark, sf001, "export_files")), cols)
    cols = ["sample", "probe", "transcript_cluster", "intensity_value", "source"]
    assert _rows(queries.stream_merge_exports(spark, sf001), cols) == _rows(exports.merge_from(
        exports.read_corrected(spark, os.path.join(sf001, "corrected_probes.parquet")), exports.read_exports(spark, sf001)), cols)
    cols = ["sample", "probe", "transcript_cluster"]
    assert _rows(queries.stream_annotate_scans(spark, sf001), cols) == _rows(scans.annotate_scans_tc(spark, sf001), cols)


def test_first_export_to_arrive_counts_and_restarts_add_nothing(spark, scratch):
    head = "sample\tprobe\ttranscript_cluster\tintensity_value\n"
    _land(scratch + "/in", [("late/s.tsv", 2_000_000, head + "s\t1\tt\t9.0\n"), ("early/s.tsv", 1_000_000, head + "s\t1\tt\t5.0\n"),
                            ("z/known.tsv", 1_500_000, head + "old\t1\tt\t7.0\n")])
    store = spark.createDataFrame([("old", 1, "p", "t", 1.0)], "sample string, probe long, probeset string, transcript_cluster string, intensity_value double")
    ingest.start_store(spark, store, scratch + "/store")
    for _ in range(2):
        ingest.merge_arrivals(spark, scratch + "/in", scratch + "/store", scratch + "/merge", files_per_batch=1).awaitTermination()
        assert {(r.sample, r.intensity_value, r.source) for r in ingest.read_store(spark, scratch + "/store").collect()} == {
            ("old", 1.0, "store"), ("s", 5.0, "export")}
        ingest.convert_arrivals(spark, scratch + "/in", scratch + "/out", scratch + "/convert", files_per_batch=1).awaitTermination()
        assert len([n for n in os.listdir(scratch + "/out") if n.endswith(".parquet")]) == spark.read.parquet(scratch + "/out").count() == 3
    _land(scratch + "/in", [("later/new.tsv", 3_000_000, head + "n\t1\tt\t2.0\ns\t1\tt\t3.0\n")])
    ingest.merge_arrivals(spark, scratch + "/in", scratch + "/store", scratch + "/merge", files_per_batch=1).awaitTermination()
    assert sorted((r.sample, r.intensity_value) for r in ingest.read_store(spark, scratch + "/store").collect()) == [("n", 2.0), ("old", 1.0), ("s", 5.0)]
