"""Whole jobs: Parquet in, Parquet out.

Each job reads its input with a checked schema, infers the target level from
column names (ignoring case), and writes Parquet, failing if the output exists.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.normalize import quantile_normalize
from ..operators.polish import summarize
from ..schema import (INTENSITY, NORMALIZED, PROBE, PROBESET, SAMPLE, TRANSCRIPT_CLUSTER, VALUE,
                      SchemaError, infer_target_level, resolve)


def write_parquet(df: DataFrame, path: str, partitions: int | None = None) -> None:
    """Write Parquet, failing if ``path`` exists; optionally spread over ``partitions`` files."""
    if partitions:
        df = df.repartition(int(partitions))
    df.write.mode("errorifexists").parquet(path)


def conform_intensities(df: DataFrame, value_names=(INTENSITY, NORMALIZED, VALUE)) -> tuple[DataFrame, str, str]:
    target = infer_target_level(df)
    cols = {}
    for name in (SAMPLE, PROBE, target):
        src = resolve(df, name)
        if src is None:
            raise SchemaError(f"required column '{name}' is missing; found {df.columns}")
        cols[name] = src
    value = next((v for v in value_names if resolve(df, v) is not None), None)
    if value is None:
        raise SchemaError(f"no intensity column among {list(value_names)}; found {df.columns}")
    out = df.select(F.col(f"`{cols[SAMPLE]}`").cast("string").alias(SAMPLE),
                    F.col(f"`{cols[PROBE]}`").cast("long").alias(PROBE),
                    F.col(f"`{cols[target]}`").alias(target),
                    F.col(f"`{resolve(df, value)}`").cast("double").alias(value))
    return out, target, value


def normalize_job(spark: SparkSession, input_path: str, output_path: str, dedupe: bool = True) -> DataFrame:
    """Quantile-normalize a corrected store at its inferred level and write Parquet.

    Exact repeated rows count once (a redelivered sample); rows without a
    target are dropped; ties are broken by probe, then target.
    """
    raw = spark.read.parquet(input_path)
    target = infer_target_level(raw)
    df = prepare_store(raw, target, dedupe)
    out = quantile_normalize(df, target)
    write_parquet(out, output_path)
    return spark.read.parquet(output_path)


def prepare_store(raw: DataFrame, target: str, dedupe: bool = True) -> DataFrame:
    """Working rows of a store: repeats once (all stored columns), non-null target, typed columns."""
    lowered = raw.select([F.col(f"`{c}`").alias(c.lower()) for c in raw.columns])
    if dedupe:
        # repeats share their sample: one shuffle on sample serves the dedupe and the rank window
        lowered = lowered.repartition(SAMPLE).distinct()
    df, _, value = conform_intensities(lowered.where(F.col(target).isNotNull()))
    return df.withColumnRenamed(value, INTENSITY) if value != INTENSITY else df


def summarize_job(spark: SparkSession, input_path: str, output_path: str, num_files: int | None = None,
                  dedupe: bool = True, hot_cells: int | None = None) -> DataFrame:
    """log2 and median polish per target of an (already normalized) table; write Parquet.

    Output is spread over ``num_files`` files, by default one per sample.
    """
    raw = spark.read.parquet(input_path)
    target = infer_target_level(raw)
    lowered = raw.select([F.col(f"`{c}`").alias(c.lower()) for c in raw.columns])
    _, _, value = conform_intensities(lowered)
    rows = lowered.withColumns({SAMPLE: F.col(SAMPLE).cast("string"), PROBE: F.col(PROBE).cast("long"),
                                value: F.col(value).cast("double")})
    out = summarize(rows, target, value, hot_cells=hot_cells, distinct=dedupe, sizes_from=rows.select(SAMPLE, target))
    if num_files is None:
        num_files = rows.where(F.col(target).isNotNull()).select(SAMPLE).distinct().count() or 1
    write_parquet(out, output_path, num_files)
    return spark.read.parquet(output_path)


def probeset_rows(store: DataFrame) -> DataFrame:
    """Distinct (sample, probe, probeset, intensity) rows: the probe set view of a store.

    Partitioned by sample, so normalization reuses the shuffle.
    """
    return store.select(SAMPLE, PROBE, PROBESET, INTENSITY).repartition(SAMPLE).distinct()


def normalize_and_summarize(spark: SparkSession, input_path: str, normalized_path: str, expression_path: str,
                            hot_cells: int | None = None) -> DataFrame:
    """Normalize then summarize, writing both outputs; fails if either path exists.

    The expression is computed from the written normalized table, so it equals
    running the two jobs one after the other, and the normalization lineage is
    cut at a durable table.
    """
    from ..session import path_exists
    for p in (normalized_path, expression_path):
        if path_exists(spark, p):
            raise FileExistsError(f"output path already exists: {p}")
    normalized = normalize_job(spark, input_path, normalized_path)
    target = infer_target_level(normalized)
    out = summarize(normalized, target, NORMALIZED, hot_cells=hot_cells, sizes_from=normalized)
    write_parquet(out, expression_path)
    return spark.read.parquet(expression_path)
