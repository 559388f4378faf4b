"""Probe-level model: expression with a standard error per target and sample.

Targets that fit into a task are fitted there.  Larger ones are packed into
blocks of whole samples once; every step of the fit sends the probe effects (as
many as the array has probes for the target) to the blocks and sums what these
answer, so no task holds more than one block.  Targets with fewer samples than
probes swap the two: blocks of whole probes, and sample effects that are sent.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import StorageLevel
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions import probe_model as model
from ..plans.joins import global_row_number
from ..schema import PROBE, SAMPLE, VALUE
from ..session import scratch_path
from .polish import cells_per_task, hot_targets, log2_values

SLICE = 100_000  # entries of a matrix that are summed together


def _written(df: DataFrame, name: str) -> DataFrame:
    path = scratch_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


def _fit_target(target: str):
    def fit(rows: pd.DataFrame) -> pd.DataFrame:
        sample, names = pd.factorize(rows[SAMPLE])
        effect, error = model.fit(sample, pd.factorize(rows[PROBE])[0], rows[VALUE].to_numpy())
        return pd.DataFrame({target: rows[target].iloc[0], SAMPLE: names, VALUE: effect, "standard_error": error})
    return fit


def _packed(rows: DataFrame, target: str, block_cells: int) -> tuple[DataFrame, DataFrame]:
    """Blocks of whole samples, and the sorted probes of each target."""
    sizes = rows.groupBy(target).agg(F.ceil(F.count(F.lit(1)) / block_cells).alias("blocks"))
    probes = rows.select(target, PROBE).distinct().groupBy(target).agg(F.sort_array(F.collect_list(PROBE)).alias("probes"))

    def pack(frame: pd.DataFrame) -> pd.DataFrame:
        sample, names = pd.factorize(frame[SAMPLE])
        return pd.DataFrame({
            target: [frame[target].iloc[0]], "block": [frame["block"].iloc[0]], "names": [list(names)],
            "sample": [sample.astype(np.int64).tobytes()], PROBE: [frame[PROBE].to_numpy(np.int64).tobytes()],
            "y": [frame[VALUE].to_numpy(np.float64).tobytes()]})

    placed = rows.join(F.broadcast(sizes), target).withColumn("block", F.pmod(F.xxhash64(SAMPLE), F.col("blocks")))
    kind = rows.schema[target].dataType.simpleString()
    blocks = placed.groupBy(target, "block").applyInPandas(
        pack, f"{target} {kind}, block long, names array<string>, sample binary, {PROBE} binary, y binary")
    return _written(blocks, "blocks"), _written(probes, "probes")


def _arrays(row) -> tuple[np.ndarray, ...]:
    """Sample and probe numbers, values and probe effects of a block, and its target's scale."""
    probe = np.searchsorted(np.asarray(row.probes), np.frombuffer(row.probe, np.int64))
    return np.frombuffer(row.sample, np.int64), probe, np.frombuffer(row.y), np.frombuffer(row.effects), row.scale


def _fit_blocks(rows: DataFrame, target: str, block_cells: int, swapped: bool = False) -> DataFrame:
    """Value and standard error per target and sample; ``swapped`` rows have probes as samples and numbered samples as probes."""
    kind = rows.schema[target].dataType.simpleString()
    blocks, probes = _packed(rows, target, block_cells)
    places = blocks.select(target, "block")

    def with_state(state: DataFrame) -> DataFrame:
        return blocks.join(places.join(state, target), [target, "block"])

    def summed(state: DataFrame, measure) -> DataFrame:
        """Sums over a target's blocks of the two arrays that ``measure`` returns, in slices, then put together."""
        def measured(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            for frame in frames:
                for row in frame.itertuples():
                    few, matrix = measure(*_arrays(row))
                    flat = np.concatenate([few, matrix.ravel()])
                    starts = range(0, len(flat), SLICE)
                    yield pd.DataFrame({target: getattr(row, target), "slice": starts,
                                        "part": [flat[k:k + SLICE].tobytes() for k in starts]})

        def add(frame: pd.DataFrame) -> pd.DataFrame:
            total = np.sum([np.frombuffer(x) for x in frame["part"]], axis=0)
            return frame.iloc[:1].assign(part=[total.tobytes()])

        schema = f"{target} {kind}, slice long, part binary"
        sums = with_state(state).mapInPandas(measured, schema).groupBy(target, "slice").applyInPandas(add, schema)
        parts = sums.groupBy(target).agg(F.sort_array(F.collect_list(F.struct("slice", "part"))).alias("parts"))
        return state.join(parts.select(target, F.col("parts.part").alias("parts")), target)

    fields = f"{target} {kind}, probes array<long>, effects binary, scale double, change double"

    def stepped(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for row in frame.itertuples():
                flat, n = np.frombuffer(b"".join(row.parts)), len(row.probes)
                step = model.probe_step(flat[:n], flat[n:].reshape(n, n))
                yield pd.DataFrame({target: [getattr(row, target)], "probes": [row.probes], "scale": [row.scale],
                                    "effects": [(np.frombuffer(row.effects) + step).tobytes()], "change": [np.abs(step).max()]})

    def step(state: DataFrame) -> DataFrame:
        return _written(summed(state, model.slope_and_curvature).mapInPandas(stepped, fields), "effects")

    def left_over(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for row in frame.itertuples():
                yield pd.DataFrame({target: getattr(row, target), "r": np.abs(model.residuals(*_arrays(row))[1])})

    start = probes.selectExpr(target, "probes", "unhex(repeat('00', 8 * size(probes))) effects",
                              "double('Infinity') scale", "0D change")
    plain = step(start)
    sizes = with_state(plain).mapInPandas(left_over, f"{target} {kind}, r double")
    placed = global_row_number(sizes, [F.col(target), F.col("r")], "n")
    ends = placed.groupBy(target).agg(F.min("n").alias("first"), F.max("n").alias("last"))
    middle = placed.join(F.broadcast(ends), target).where("abs(2 * n - first - last) <= 1").groupBy(target).agg(
        (F.avg("r") / 0.6745).alias("scale"))
    scaled = _written(plain.drop("scale").join(middle, target).select(*plain.columns), "scaled")
    exact, state = scaled.where("scale < 1e-9").withColumn("scale", F.lit(float("inf"))), scaled.where("scale >= 1e-9")
    for _ in range(model.MAX_STEPS):
        state = step(state)
        if (state.agg(F.max("change")).first()[0] or 0) < model.TOLERANCE:
            break

    if swapped:
        def solved(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            for frame in frames:
                for row in frame.itertuples():
                    flat, n = np.frombuffer(b"".join(row.parts)), len(row.probes)
                    effect, error = model.sample_results(flat[:3 * n + 3], flat[3 * n + 3:].reshape(2 * n, n), np.frombuffer(row.effects))
                    yield pd.DataFrame({target: getattr(row, target), PROBE: row.probes, VALUE: effect,
                                        "standard_error": error if np.isfinite(row.scale) else np.nan})

        return summed(state.unionByName(exact), model.spread_and_means).mapInPandas(
            solved, f"{target} {kind}, {PROBE} long, {VALUE} double, standard_error double")

    def inverted(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for row in frame.itertuples():
                flat, n = np.frombuffer(b"".join(row.parts)), len(row.probes)
                (squares, count, samples), (matrix, free) = flat[:3], model.inverse(flat[3:].reshape(n, n))
                spare = count - samples - free
                yield pd.DataFrame({target: [getattr(row, target)], "probes": [row.probes], "effects": [row.effects],
                                    "scale": [row.scale], "change": [squares / spare if spare > 0 else np.nan],
                                    "inverse": [matrix.tobytes()]})

    def finished(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for row in frame.itertuples():
                n = len(row.probes)
                matrix = np.frombuffer(row.inverse).reshape(n, n) if row.inverse else np.zeros((n, n))
                effect, error = model.sample_errors(*_arrays(row), row.change, matrix)
                yield pd.DataFrame({target: getattr(row, target), SAMPLE: row.names, VALUE: effect, "standard_error": error})

    errors = summed(state, model.spread_and_matrix).mapInPandas(inverted, fields + ", inverse binary")
    final = errors.unionByName(exact.withColumn("change", F.lit(float("nan"))).withColumn("inverse", F.lit(None).cast("binary")))
    return with_state(_written(final, "errors")).mapInPandas(
        finished, f"{target} {kind}, {SAMPLE} string, {VALUE} double, standard_error double")


def _fit_large(rows: DataFrame, target: str, block_cells: int) -> DataFrame:
    """Fit targets in blocks, solving for the effects of samples or of probes, whichever are fewer."""
    sizes = rows.groupBy(target).agg(F.countDistinct(SAMPLE).alias("samples"), F.countDistinct(PROBE).alias("probes"))
    few = _written(sizes.where("samples < probes").select(target), "few_samples")
    fitted = _fit_blocks(rows.join(few, target, "left_anti"), target, block_cells)
    if not few.take(1):
        return fitted
    numbers = _written(rows.join(few, target, "left_semi").select(target, SAMPLE).distinct().withColumn(
        "number", F.row_number().over(Window.partitionBy(target).orderBy(SAMPLE)).cast("long")), "numbers")
    swapped = rows.join(numbers, [target, SAMPLE]).select(
        target, F.col(PROBE).cast("string").alias(SAMPLE), F.col("number").alias(PROBE), VALUE)
    across = _fit_blocks(swapped, target, block_cells, swapped=True).withColumnRenamed(PROBE, "number")
    return fitted.unionByName(across.join(numbers, [target, "number"]).select(fitted.columns))


def probe_level_model(normalized: DataFrame, target: str, intensity: str, hot_cells: int | None = None) -> DataFrame:
    """``value``, ``standard_error`` and ``relative_error`` (to the target's median) per target and sample.

    Intensities without a logarithm are left out.  Errors are null where the
    model fits exactly.  Targets of more than ``hot_cells`` cells (by default as
    many as a task has memory for) are fitted in blocks.
    """
    rows = log2_values(normalized.where(F.col(target).isNotNull()), intensity).where(F.col(VALUE).isNotNull()) \
        .select(target, SAMPLE, PROBE, VALUE)
    hot_cells = hot_cells or cells_per_task(rows.sparkSession)
    hot = hot_targets(rows, target, hot_cells).persist(StorageLevel.MEMORY_AND_DISK)
    kind = rows.schema[target].dataType.simpleString()
    fitted = rows.join(hot, target, "left_anti").groupBy(target).applyInPandas(
        _fit_target(target), f"{target} {kind}, {SAMPLE} string, {VALUE} double, standard_error double")
    if hot.count():
        fitted = fitted.unionByName(_fit_large(_written(rows.join(hot, target, "left_semi"), "large"), target, hot_cells))
    fitted = _written(fitted.withColumn("standard_error", F.nanvl("standard_error", F.lit(None).cast("double"))), "model")
    hot.unpersist()
    middle = fitted.groupBy(target).agg(F.median("standard_error").alias("middle"))
    return fitted.join(middle, target).withColumn("relative_error", F.col("standard_error") / F.col("middle")).drop("middle")
