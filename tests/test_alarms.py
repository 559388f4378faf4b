"""Alarms for missing scans: each raised once, the same in any batches, also over restarts."""

from __future__ import annotations

import os
from datetime import datetime, timezone

import pytest

from probewise.streaming import alarms

# A made-up scan of one cell.
SCAN = ("[CEL]\nVersion=3\n\n[HEADER]\nCols=1\nRows=1\nAlgorithm=P\n\n"
        "[INTENSITY]\nNumberCells=1\nCellHeader=X\tY\tMEAN\tSTDV\tNPIXELS\n0\t0\t7.5\t1.0\t9\n\n")
# Name, day of arrival, and whether the file is whole.
FIRST = [("early", 1, True), ("broken", 2, False), ("late", 6, True), ("broken_again", 3, False), ("unplanned", 7, True)]
SECOND = [("broken", 8, True), ("late", 9, True), ("tick", 12, True)]


def day(n):
    return datetime(2026, 1, n, tzinfo=timezone.utc)


def land(folder, files):
    for name, at, whole in files:
        path = os.path.join(folder, f"day{at:02}", name)
        os.makedirs(os.path.dirname(path), exist_ok=True)
        with open(path, "w") as out:
            out.write(SCAN if whole else "cut")
        os.utime(path, (day(at).timestamp(),) * 2)


@pytest.mark.parametrize("files_per_batch", [1, 100])
def test_alarms(spark, scratch, files_per_batch):
    due = {"early": 5, "broken": 5, "late": 5, "broken_again": 5, "never": 5, "future": 20, "second": 10}
    sheet = spark.createDataFrame([(s, "r1", day(d)) for s, d in due.items()], "sample string, run string, due_time timestamp")

    def watch():
        alarms.watch_arrivals(spark, scratch + "/in", sheet, scratch + "/sink", scratch + "/progress", files_per_batch).awaitTermination()
        rows = alarms.alarms(spark, scratch + "/sink").collect()
        assert len({r.sample for r in rows}) == len(rows)
        return {r.sample: (r.reason, r.resolved_time and int(r.resolved_time.timestamp() - day(1).timestamp()) // 86400 + 1) for r in rows}

    assert alarms.alarms(spark, scratch + "/sink").count() == 0
    land(scratch + "/in", FIRST)
    first = {"broken": ("failed", None), "broken_again": ("failed", None), "late": ("missing", 6), "never": ("missing", None)}
    assert watch() == first
    assert watch() == first
    land(scratch + "/in", SECOND)
    assert watch() == first | {"broken": ("failed", 8), "second": ("missing", None)}
