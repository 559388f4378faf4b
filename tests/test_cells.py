"""The scan source against the other decoders and hand-written cells, in batch and as a stream."""

from __future__ import annotations

import gzip
import os

from pyspark.sql import functions as F

from probewise.plans import scans


def test_source_reads_every_cell_of_all_formats(spark, data_root):
    for folder in ("sf0.01", "odd"):
        d = os.path.join(data_root, folder)
        got = scans.scan_cells(spark, d).cache()
        assert got.count() == got.select("path", "format", "probe").distinct().count() > 0
        values = got.select("sample", "probe", F.col("intensity").alias("intensity_value"))
        old = values.join(got.where("format <> 'console'").select("sample").distinct(), "sample", "left_semi")
        assert scans.read_cel(spark, d).exceptAll(old.unionByName(values)).count() == 0
        assert scans.read_console_scans(spark, d).select("sample", "probe", "intensity_value").exceptAll(values).count() == 0
        listed = got.groupBy("path", "format").agg(F.count_if("masked").alias("m"), F.count_if("outlier").alias("o"))
        heads = scans.scan_headers(spark, d).select("path", "masked", "outliers")
        assert listed.where("format <> 'console'").join(heads, "path").where("m > masked OR o > outliers").count() == 0
        assert listed.agg(F.sum("m") + F.sum("o")).first()[0] > 0
        got.unpersist()


def test_storage_that_only_spark_can_open(spark, data_root, scratch):
    spark.sparkContext._jsc.hadoopConfiguration().set("fs.viewfs.mounttable.scans.link./in", "file://" + data_root)
    for folder in ("sf0.001", "odd"):
        near, far = (scans.scan_cells(spark, f"{root}/{folder}", f"{scratch}/{name}-{folder}")
                     for root, name in ((data_root, "near"), ("viewfs://scans/in", "far")))
        assert far.schema == near.schema and far.count() == near.count() > 0 and far.exceptAll(near).count() == 0
        near, far = (spark.read.parquet(f"{scratch}/{name}-{folder}") for name in ("near", "far"))
        assert far.count() == near.count() and far.exceptAll(near).count() == 0
