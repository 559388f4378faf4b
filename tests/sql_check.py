"""Compare a Spark result with the same query written in SQL and run by DuckDB over the same Parquet tables."""

from __future__ import annotations

import math
import os

import duckdb
import pandas as pd

TABLES = ["pmfeature", "featureset", "core_mps", "cel_files", "export_files", "corrected_probes",
          "output_listing"]


def duck(data_dir: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        p = os.path.join(data_dir, f"{t}.parquet")
        if os.path.exists(p):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{p}')")
    return con.execute(sql).fetchdf()


def _cell(x, digits):
    if x is None or (not isinstance(x, (list, tuple, str, bytes)) and pd.isna(x)):
        return None
    if hasattr(x, "item"):
        x = x.item()
    if isinstance(x, float):
        return None if math.isnan(x) else round(x, digits)
    return x


def canonical(pdf: pd.DataFrame, cols, digits: int = 6) -> list[tuple]:
    rows = [tuple(_cell(x, digits) for x in rec) for rec in pdf[list(cols)].itertuples(index=False)]
    return sorted(rows, key=lambda r: tuple((x is None, str(x)) for x in r))


def assert_same(got: pd.DataFrame, expected: pd.DataFrame, digits: int = 6) -> None:
    assert sorted(got.columns) == sorted(expected.columns), (list(got.columns), list(expected.columns))
    cols = list(got.columns)
    a, b = canonical(got, cols, digits), canonical(expected, cols, digits)
    assert len(a) == len(b), f"row counts differ: {len(a)} vs {len(b)}"
    diffs = [(x, y) for x, y in zip(a, b) if x != y]
    assert not diffs, f"{len(diffs)} rows differ, first: {diffs[:3]}"
