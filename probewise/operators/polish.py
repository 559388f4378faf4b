"""Summarization: log2, probe matrices and median polish per target.

Targets are polished independently.  Ordinary targets are shuffled once by
target and fitted by a NumPy kernel inside ``mapInArrow`` tasks that take many
targets per Arrow batch (no per-row Python).  A hot target whose matrix
(samples x slots) exceeds ``hot_cells`` cells never goes to one task: it is
polished by alternating exact ``median`` aggregations over its columns and
rows, with each iteration's residuals checkpointed to the shared checkpoint
folder.  Both paths compute the same fit.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions.polish_kernel import nanmedian, layout, median_polish_stack
from ..plans.joins import group_row_number, lookup_join
from ..schema import PROBE, SAMPLE, VALUE
from ..session import checkpoint_dir
from .normalize import NORMALIZE_JOB_SQL, QUANTILE_NORMALIZE_PROBESETS_SQL

SLOT = "slot"
# Memory of one matrix cell in its task: some 480 bytes while Spark removes repeats and sorts the rows, and 120 in the
# kernel for the row as received and the matrix with its working copies.
BYTES_PER_CELL = 600
# The kernel works outside Spark's memory, so its matrices are bounded whatever an executor's memory is.
MOST_CELLS = 1_000_000
TASK_ROWS = 500_000  # of ordinary targets that share a task
MAX_BROADCAST_HOT = 100_000
OUTPUTS = ("expression", "cells", "convergence", "probes")


def log2_values(df: DataFrame, value: str, out: str = VALUE) -> DataFrame:
    """``out`` = log2(value) for positive values, null otherwise (no logarithm)."""
    v = F.col(value).cast("double")
    return df.withColumn(out, F.when(v > 0, F.log2(v)))


def log2_transform(df: DataFrame, value: str, target: str) -> DataFrame:
    """sample, probe, target, value = log2 or null, invalid = intensity null, zero or negative."""
    v = F.col(value).cast("double")
    return df.select(SAMPLE, PROBE, target,
                     F.when(v > 0, F.log2(v)).alias(VALUE),
                     F.coalesce(v <= 0, F.lit(True)).alias("invalid"))


def probe_matrix(df: DataFrame, target: str, value: str = VALUE) -> DataFrame:
    """Number each (target, sample)'s rows 0.. by probe, then value (nulls last): the slot.

    Slots are positions, not probe ids.  One shuffle on (target, sample); a
    sample's rows in one target are bounded by the target's probe count.
    """
    from pyspark.sql import Window
    w = Window.partitionBy(target, SAMPLE).orderBy(F.col(PROBE).asc(), F.col(value).asc_nulls_last())
    return df.select(target, SAMPLE, (F.row_number().over(w) - 1).cast("long").alias(SLOT), PROBE, value)


def _output_schema(target: str, target_type: T.DataType, output: str) -> T.StructType:
    f = [T.StructField(target, target_type)]
    if output == "expression":
        f += [T.StructField(SAMPLE, T.StringType()), T.StructField(VALUE, T.DoubleType())]
    elif output == "cells":
        f += [T.StructField(SAMPLE, T.StringType()), T.StructField(SLOT, T.LongType()),
              T.StructField("residual", T.DoubleType()), T.StructField("probe_effect", T.DoubleType()),
              T.StructField("sample_effect", T.DoubleType()), T.StructField("overall_effect", T.DoubleType())]
    elif output == "convergence":
        f += [T.StructField("samples", T.LongType()), T.StructField("slots", T.LongType()),
              T.StructField("cells", T.LongType()), T.StructField("missing_cells", T.LongType()),
              T.StructField("iterations", T.IntegerType()), T.StructField("converged", T.BooleanType()),
              T.StructField("final_abs_residual", T.DoubleType())]
    elif output == "probes":
        f += [T.StructField(SLOT, T.LongType()), T.StructField("probe_effect", T.DoubleType()),
              T.StructField("samples", T.LongType()), T.StructField("abs_residual_median", T.DoubleType())]
    else:
        raise ValueError(f"output must be one of {OUTPUTS}, got {output!r}")
    return T.StructType(f)


def _null_nan(a: np.ndarray) -> pa.Array:
    return pa.array(a, type=pa.float64(), from_pandas=True)


# Stack width ladder: a matrix is padded (with all-missing columns, which do
# not change its fit) up to the next step, so targets of similar width share a
# stack.  Stacks are cut to about this many cells.
_WIDTHS = np.unique(np.round(1.25 ** np.arange(60)).astype(np.int64))
STACK_CELLS = 2_000_000
FLUSH_ROWS = 200_000


def _width(c: int) -> int:
    return int(_WIDTHS[np.searchsorted(_WIDTHS, c)]) if c <= _WIDTHS[-1] else c


def _fitter(target: str, output: str, align: str, max_iterations: int, eps: float, schema: T.StructType):
    """Return ``fit_many(tables) -> pa.Table`` fitting one target per input table."""
    from pyspark.sql.pandas.types import to_arrow_schema
    arrow_schema = to_arrow_schema(schema)
    key_type = arrow_schema.field(0).type

    def fit_many(tables: list[pa.Table]) -> pa.Table:
        groups = []
        for t in tables:
            # integer codes for samples: no per-row Python strings
            enc = t.column(SAMPLE).combine_chunks().dictionary_encode()
            names = enc.dictionary
            codes = enc.indices.to_numpy(zero_copy_only=False).astype(np.int64)
            probes = t.column(PROBE).to_numpy(zero_copy_only=False).astype(np.int64)
            values = t.column(VALUE).to_numpy(zero_copy_only=False).astype(np.float64)
            _, mat, s_idx, col, keys = layout(codes, probes, values, align, n_samples=len(names))
            groups.append((t.column(target)[0], names, values, mat, s_idx, col, keys))
        buckets: dict[tuple[int, int], list[int]] = {}
        for i, g in enumerate(groups):
            r, c = g[3].shape
            buckets.setdefault((r, _width(c)), []).append(i)
        fits: list = [None] * len(groups)
        for (r, c), idx in buckets.items():
            per = max(1, STACK_CELLS // max(1, r * c))
            for lo in range(0, len(idx), per):
                chunk = idx[lo:lo + per]
                stack = np.full((len(chunk), r, c), np.nan)
                for j, i in enumerate(chunk):
                    m = groups[i][3]
                    stack[j, :m.shape[0], :m.shape[1]] = m
                sf = median_polish_stack(stack, max_iterations, eps)
                for j, i in enumerate(chunk):
                    fits[i] = (sf, j)
        return _assemble(groups, fits)

    def _assemble(groups, fits) -> pa.Table:
        keys_out: list[pa.Array] = []
        samples_out: list[pa.Array] = []
        cols: dict[str, list[np.ndarray]] = {}

        def add(name, arr):
            cols.setdefault(name, []).append(arr)

        for (key, names, values, mat, s_idx, col, keys), (sf, j) in zip(groups, fits):
            r, c = mat.shape
            n_out = {"expression": r, "cells": len(values), "convergence": 1, "probes": c}[output]
            keys_out.append(pa.repeat(key, n_out))
            if output == "expression":
                samples_out.append(names)
                add("value", sf.row_effects[j, :r] + sf.overall[j])
            elif output == "cells":
                samples_out.append(names.take(pa.array(s_idx)))
                add("slot", keys[col])
                add("residual", sf.residuals[j][s_idx, col])
                add("probe_effect", sf.col_effects[j][col])
                add("sample_effect", sf.row_effects[j][s_idx])
                add("overall_effect", np.full(len(values), sf.overall[j]))
            elif output == "convergence":
                present = int(np.count_nonzero(~np.isnan(mat)))
                for name, v in (("samples", r), ("slots", c), ("cells", len(values)),
                                ("missing_cells", r * c - present), ("iterations", sf.iterations[j]),
                                ("converged", sf.converged[j]), ("final_abs_residual", sf.abs_residual[j])):
                    add(name, np.array([v]))
            else:  # probes
                res = sf.residuals[j, :r, :c]
                add("slot", keys)
                add("probe_effect", sf.col_effects[j, :c])
                add("samples", np.count_nonzero(~np.isnan(res), axis=0))
                add("abs_residual_median", nanmedian(np.abs(res), axis=0) if r else np.full(c, np.nan))
        arrays = [pa.concat_arrays([k.cast(key_type) for k in keys_out]) if keys_out else pa.array([], key_type)]
        for field in list(arrow_schema)[1:]:
            if field.name == SAMPLE:
                arrays.append(pa.concat_arrays([a.cast(field.type) for a in samples_out])
                              if samples_out else pa.array([], field.type))
                continue
            parts = cols.get(field.name, [])
            data = np.concatenate(parts) if parts else np.array([])
            if pa.types.is_floating(field.type):
                arrays.append(_null_nan(data.astype(np.float64)))
            else:
                arrays.append(pa.array(data, type=field.type))
        return pa.Table.from_arrays(arrays, schema=arrow_schema)

    return fit_many


def polish_groups(df: DataFrame, target: str, output: str = "expression", align: str = "position",
                  max_iterations: int = 10, eps: float = 0.01, partitions: int | None = None,
                  partitioned: bool = False) -> DataFrame:
    """Median polish every target in ``df`` (target, sample, probe, value) with the NumPy kernel.

    One shuffle puts each target's rows in one partition, sorted by target; a
    ``mapInArrow`` task then walks its Arrow batches, cuts them at target
    boundaries (carrying a target that spans a batch edge) and fits the
    collected targets together: targets of similar shape are stacked and
    polished as one 3-D array, so thousands of small targets cost little more
    than a few large ones.  ``partitioned=True`` promises that ``df`` is
    already hash-partitioned by target (for example by a deduplication done
    after a repartition on target), which saves the shuffle.
    """
    schema = _output_schema(target, df.schema[target].dataType, output)
    fit_many = _fitter(target, output, align, max_iterations, eps, schema)

    def run(batches):
        import pyarrow.compute as pc
        pending: list[pa.Table] = []     # pieces of the target still being read
        ready: list[pa.Table] = []       # complete targets not yet fitted
        ready_rows = 0

        for batch in batches:
            if batch.num_rows == 0:
                continue
            tbl = pa.Table.from_batches([batch])
            keys = tbl.column(target).combine_chunks()
            change = pc.not_equal(keys.slice(1), keys.slice(0, len(keys) - 1)).to_numpy(zero_copy_only=False)
            bounds = [0] + list(np.flatnonzero(change) + 1) + [tbl.num_rows]
            if pending and pending[-1].column(target)[0] != keys[0]:
                ready.append(pa.concat_tables(pending))
                pending = []
            for a, b in zip(bounds[:-1], bounds[1:]):
                piece = tbl.slice(int(a), int(b - a))
                if b < tbl.num_rows:
                    ready.append(pa.concat_tables(pending + [piece]) if pending else piece)
                    pending = []
                else:
                    pending.append(piece)
            ready_rows = sum(t.num_rows for t in ready)
            if ready_rows >= FLUSH_ROWS:
                yield from fit_many(ready).to_batches()
                ready = []
        if pending:
            ready.append(pa.concat_tables(pending))
        if ready:
            yield from fit_many(ready).to_batches()

    data = df.select(target, SAMPLE, PROBE, VALUE)
    if partitioned:
        shuffled = data
    else:
        shuffled = data.repartition(partitions, target) if partitions else data.repartition(target)
    return shuffled.sortWithinPartitions(target).mapInArrow(run, schema)


# ---------------------------------------------------------------------------
# Distributed polish for hot targets


def polish_distributed(df: DataFrame, target: str, output: str = "expression", align: str = "position",
                       max_iterations: int = 10, eps: float = 0.01, partitions: int | None = None) -> DataFrame:
    """Median polish with Spark aggregations only, for targets too large for one task.

    Cells get their slots in ``partitions`` tasks, none of which needs a whole sample.

    Per iteration: exact column medians (grouped by target and slot), exact row
    medians (grouped by target and sample), per-target medians of the effects.
    The residual table is checkpointed each iteration; targets that converge
    are set aside and no longer updated.
    """
    if not isinstance(max_iterations, int) or max_iterations < 1:
        raise ValueError("max_iterations must be an integer of at least 1")
    spark = df.sparkSession
    checkpoint_dir(spark)
    from pyspark.sql import Window
    by_value = [F.col(PROBE).asc(), F.col(VALUE).asc_nulls_last()]
    cells = df.select(target, SAMPLE, PROBE, VALUE)
    if align == "position":
        cells = group_row_number(cells, [target, SAMPLE], by_value, SLOT, partitions)
    else:
        w = Window.partitionBy(target, SAMPLE, PROBE).orderBy(F.col(VALUE).asc_nulls_last())
        cells = cells.withColumn("_copy", (F.row_number().over(w) - 1).cast("long"))
        cols = group_row_number(cells.select(target, PROBE, "_copy").distinct(), [target], [PROBE, "_copy"], SLOT, partitions)
        cells = lookup_join(cells, cols, [target, PROBE, "_copy"]).drop("_copy")
    cells = cells.select(target, SAMPLE, SLOT, F.col(VALUE).alias("r")).checkpoint()
    rows = cells.select(target, SAMPLE).distinct().withColumn("row_eff", F.lit(0.0))
    cols = cells.select(target, SLOT).distinct().withColumn("col_eff", F.lit(0.0))
    state = cells.select(target).distinct().select(
        target, F.lit(0.0).alias("overall"), F.lit(0.0).alias("prev"),
        F.lit(0).alias("iterations"), F.lit(False).alias("converged"), F.lit(0.0).alias("s"))
    rows, cols, state = rows.checkpoint(), cols.checkpoint(), state.checkpoint()
    done_cells, done_rows, done_cols, done_state = [], [], [], []

    for it in range(1, max_iterations + 1):
        cm = cells.groupBy(target, SLOT).agg(F.median("r").alias("cm"))
        cells = lookup_join(cells, cm, [target, SLOT]).withColumn("r", F.col("r") - F.col("cm")).drop("cm")
        cols = cols.join(cm, [target, SLOT]).withColumn("col_eff", F.col("col_eff") + F.col("cm")).drop("cm")
        d = rows.groupBy(target).agg(F.median("row_eff").alias("d"))
        rows = rows.join(d, target).withColumn("row_eff", F.col("row_eff") - F.col("d")).drop("d")
        state = state.join(d, target).withColumn("overall", F.col("overall") + F.col("d")).drop("d")
        rm = cells.groupBy(target, SAMPLE).agg(F.median("r").alias("rm"))
        cells = lookup_join(cells, rm, [target, SAMPLE]).withColumn("r", F.col("r") - F.col("rm")).drop("rm")
        rows = rows.join(rm, [target, SAMPLE]).withColumn("row_eff", F.col("row_eff") + F.col("rm")).drop("rm")
        d = cols.groupBy(target).agg(F.median("col_eff").alias("d"))
        cols = cols.join(d, target).withColumn("col_eff", F.col("col_eff") - F.col("d")).drop("d")
        cells = cells.checkpoint()
        s = cells.groupBy(target).agg(F.coalesce(F.sum(F.abs("r")), F.lit(0.0)).alias("s_new"))
        state = state.join(d, target).withColumn("overall", F.col("overall") + F.col("d")).drop("d") \
            .join(s, target).withColumn("iterations", F.lit(it)) \
            .withColumn("converged", (F.col("s_new") == 0) |
                        (F.abs(F.col("s_new") - F.col("prev")) <= eps * F.col("s_new"))) \
            .withColumn("s", F.col("s_new")).withColumn("prev", F.col("s_new")).drop("s_new")
        rows, cols, state = rows.checkpoint(), cols.checkpoint(), state.checkpoint()
        cm.unpersist()
        rm.unpersist()
        finished = state.where("converged").select(target)
        if it == max_iterations or finished.count() > 0:
            fin_state = state if it == max_iterations else state.where("converged")
            keys = fin_state.select(target)
            done_state.append(fin_state)
            done_cells.append(lookup_join(cells, keys, target, "left_semi"))
            done_rows.append(rows.join(keys, target, "left_semi"))
            done_cols.append(cols.join(keys, target, "left_semi"))
            if it == max_iterations:
                break
            active = state.where("not converged").select(target)
            cells = lookup_join(cells, active, target, "left_semi")
            rows = rows.join(active, target, "left_semi")
            cols = cols.join(active, target, "left_semi")
            state = state.where("not converged")
            if state.count() == 0:
                break

    def union(parts):
        out = parts[0]
        for p in parts[1:]:
            out = out.unionByName(p)
        return out

    cells_f, rows_f, cols_f, state_f = union(done_cells), union(done_rows), union(done_cols), union(done_state)
    if output == "expression":
        return rows_f.join(state_f, target).select(target, SAMPLE, (F.col("row_eff") + F.col("overall")).alias(VALUE))
    if output == "cells":
        return lookup_join(cells_f.join(cols_f, [target, SLOT]).join(rows_f, [target, SAMPLE]), state_f, target).select(
            target, SAMPLE, SLOT, F.col("r").alias("residual"), F.col("col_eff").alias("probe_effect"),
            F.col("row_eff").alias("sample_effect"), F.col("overall").alias("overall_effect"))
    if output == "convergence":
        sizes = cells_f.groupBy(target).agg(
            F.countDistinct(SAMPLE).alias("samples"), F.countDistinct(SLOT).alias("slots"),
            F.count(F.lit(1)).alias("cells"), F.count("r").alias("_present"))
        return sizes.join(state_f, target).select(
            target, "samples", "slots", "cells",
            (F.col("samples") * F.col("slots") - F.col("_present")).alias("missing_cells"),
            F.col("iterations").cast("int"), "converged", F.col("s").alias("final_abs_residual"))
    if output == "probes":
        per = cells_f.groupBy(target, SLOT).agg(F.count("r").alias("samples"),
                                                 F.median(F.abs("r")).alias("abs_residual_median"))
        return cols_f.join(per, [target, SLOT]).select(
            target, SLOT, F.col("col_eff").alias("probe_effect"), "samples", "abs_residual_median")
    raise ValueError(f"output must be one of {OUTPUTS}, got {output!r}")


def cells_per_task(spark: SparkSession) -> int:
    """The largest matrix (in cells) that half of a task's share of its executor's memory holds, at most ``MOST_CELLS``.

    Larger targets are polished by distributed aggregation instead of in one task.
    """
    context = spark.sparkContext
    conf = context.getConf()
    local = context.master.startswith("local")
    memory = conf.get("spark.driver.memory" if local else "spark.executor.memory", "1g")
    size = context._jvm.org.apache.spark.network.util.JavaUtils.byteStringAsBytes(memory)
    tasks = context.defaultParallelism if local else int(conf.get("spark.executor.cores", "1"))
    return min(int(size // tasks // 2 // BYTES_PER_CELL), MOST_CELLS)


def matrix_sizes(df: DataFrame, target: str, partitions: int | None = None) -> DataFrame:
    """Per target its ``rows`` and the ``cells`` of its polish matrix (samples x largest sample's rows).

    ``df`` (target, sample) may be any table with the same or more rows per
    target and sample than the polish input, such as the stored source before
    deduplication: over-counting only sends a target to the distributed path,
    which gives the same fit.  With ``partitions``, that many tasks share the counts.
    """
    rows = df.where(F.col(target).isNotNull()).select(target, SAMPLE)
    per = (rows.repartition(partitions, target, SAMPLE) if partitions else rows).groupBy(target, SAMPLE).count()
    return per.groupBy(target).agg(F.sum("count").alias("rows"), (F.count(F.lit(1)) * F.max("count")).alias("cells"))


def hot_targets(df: DataFrame, target: str, hot_cells: int, partitions: int | None = None) -> DataFrame:
    """Targets whose polish matrix would exceed ``hot_cells`` cells."""
    return matrix_sizes(df, target, partitions).where(F.col("cells") > hot_cells).select(target)


def median_polish_targets(df: DataFrame, target: str, output: str = "expression", align: str = "position",
                          max_iterations: int = 10, eps: float = 0.01, hot_cells: int | None = None,
                          distinct: bool = False, intensity: str | None = None,
                          sizes_from: DataFrame | None = None, partitions: int | None = None) -> DataFrame:
    """Polish every target of ``df`` (target, sample, probe, value on the log2 scale).

    Targets whose matrix has more than ``hot_cells`` cells (by default as many as
    a task has memory for) take the distributed path; the rest are fitted by the stacked NumPy kernel.  Hot targets are split
    off before any shuffle and then spread by target, sample and probe, so none of
    them passes through one task, nor does one sample's share of them.  Ordinary targets are dealt into ``partitions`` tasks,
    and into more where ``TASK_ROWS`` demands it.  Rows with a null target are ignored.

    ``distinct=True`` counts rows that are equal in all columns of ``df`` once.
    With ``intensity``, the values are log2 of that column.  Matrix sizes come
    from ``sizes_from`` (target and sample columns) when given, for example the
    stored source, cheap to scan again; otherwise ``df`` is persisted and counted.
    """
    if not isinstance(max_iterations, int) or isinstance(max_iterations, bool) or max_iterations < 1:
        raise ValueError("max_iterations must be an integer of at least 1")
    data = df.where(F.col(target).isNotNull())
    if not distinct:
        data = data.select(target, SAMPLE, PROBE, intensity or VALUE)
    if sizes_from is None:
        data = data.persist(StorageLevel.MEMORY_AND_DISK)
        sizes_from = data

    if hot_cells is None:
        hot_cells = cells_per_task(df.sparkSession)
    counts = sizes_from.where(F.col(target).isNotNull()).groupBy(target).agg(F.count(F.lit(1)).alias("rows"))
    counts = counts.persist(StorageLevel.MEMORY_AND_DISK)
    # The largest sample has a row less than the target for each other sample, so n rows fill at most ((n + 1) / 2)^2 cells.
    # Only targets that may be hot by this are counted by sample.
    may_be_hot = (F.col("rows") + 1) * (F.col("rows") + 1) > 4 * hot_cells
    candidates, rows = counts.agg(F.count_if(may_be_hot), F.sum("rows")).first()
    tasks = max(partitions or df.sparkSession.sparkContext.defaultParallelism, -(-(rows or 0) // TASK_ROWS))
    n_hot = 0
    if candidates:
        counted = lookup_join(sizes_from, counts.where(may_be_hot).select(target), target, "left_semi")
        hot = hot_targets(counted, target, hot_cells, tasks).persist(StorageLevel.MEMORY_AND_DISK)
        n_hot = hot.count()

    def spread(rows: DataFrame, *keys: str) -> DataFrame:
        rows = rows.repartition(tasks, *keys)
        if distinct:  # repeats share the keys, so this needs no further shuffle
            rows = rows.distinct()
        return (log2_values(rows, intensity) if intensity else rows).select(target, SAMPLE, PROBE, VALUE)

    if n_hot == 0:
        return polish_groups(spread(data, target), target, output, align, max_iterations, eps, partitioned=True)
    keys = F.broadcast(hot) if n_hot <= MAX_BROADCAST_HOT else hot
    small = spread(data.join(keys, target, "left_anti"), target)
    big = spread(data.join(keys, target, "left_semi"), target, SAMPLE, PROBE)
    return polish_groups(small, target, output, align, max_iterations, eps, partitioned=True).unionByName(
        polish_distributed(big, target, output, align, max_iterations, eps, tasks))


def summarize(df: DataFrame, target: str, value: str, output: str = "expression", align: str = "position",
              max_iterations: int = 10, eps: float = 0.01, hot_cells: int | None = None,
              distinct: bool = False, sizes_from: DataFrame | None = None, partitions: int | None = None) -> DataFrame:
    """log2 then median polish per target; for ``expression``: target, sample, value.

    Null, zero and negative intensities become missing cells.  The expression of
    a sample is its row effect plus the target's overall effect, on the log2 scale.
    """
    return median_polish_targets(df, target, output, align, max_iterations, eps, hot_cells, distinct, value, sizes_from, partitions)


def _polish_sql(cells: str, target: str, iterations: int = 10, eps: float = 0.01) -> str:
    """CTEs fitting median polish in SQL for ``cells`` (target, sample, slot, r; r null when missing).

    Every iteration is unrolled; each target keeps the state of its first
    iteration that meets the stop test (or the last one).  Defines ``fit_rows``
    (target, sample, sample_effect, overall), ``fit_cols`` (target, slot,
    probe_effect), ``fit_cells`` (target, sample, slot, residual) and
    ``fit_state`` (target, iterations, converged, s).
    """
    t = target
    ctes = [f"c0 AS ({cells})",
            f"r0 AS (SELECT DISTINCT {t}, sample, 0.0::DOUBLE AS e FROM c0)",
            f"k0 AS (SELECT DISTINCT {t}, slot, 0.0::DOUBLE AS e FROM c0)",
            f"o0 AS (SELECT DISTINCT {t}, 0.0::DOUBLE AS o, 0.0::DOUBLE AS s FROM c0)"]
    for i in range(1, iterations + 1):
        p = i - 1
        ctes += [
            f"cm{i} AS (SELECT {t}, slot, median(r) AS m FROM c{p} GROUP BY ALL)",
            f"ca{i} AS (SELECT c.{t}, c.sample, c.slot, c.r - m.m AS r FROM c{p} c JOIN cm{i} m USING ({t}, slot))",
            f"ka{i} AS (SELECT k.{t}, k.slot, k.e + m.m AS e FROM k{p} k JOIN cm{i} m USING ({t}, slot))",
            f"d{i} AS (SELECT {t}, median(e) AS d FROM r{p} GROUP BY ALL)",
            f"ra{i} AS (SELECT r.{t}, r.sample, r.e - d.d AS e FROM r{p} r JOIN d{i} d USING ({t}))",
            f"rm{i} AS (SELECT {t}, sample, median(r) AS m FROM ca{i} GROUP BY ALL)",
            f"c{i} AS (SELECT c.{t}, c.sample, c.slot, c.r - m.m AS r FROM ca{i} c JOIN rm{i} m USING ({t}, sample))",
            f"r{i} AS (SELECT r.{t}, r.sample, r.e + m.m AS e FROM ra{i} r JOIN rm{i} m USING ({t}, sample))",
            f"e{i} AS (SELECT {t}, median(e) AS d FROM ka{i} GROUP BY ALL)",
            f"k{i} AS (SELECT k.{t}, k.slot, k.e - e.d AS e FROM ka{i} k JOIN e{i} e USING ({t}))",
            f"s{i} AS (SELECT {t}, coalesce(sum(abs(r)), 0) AS s FROM c{i} GROUP BY ALL)",
            f"o{i} AS (SELECT o.{t}, o.o + d.d + e.d AS o, s.s AS s, "
            f"(s.s = 0 OR abs(s.s - o.s) <= {eps} * s.s) AS conv "
            f"FROM o{p} o JOIN d{i} d USING ({t}) JOIN e{i} e USING ({t}) JOIN s{i} s USING ({t}))",
        ]
    states = " UNION ALL ".join(f"SELECT {t}, {i} AS it, conv FROM o{i}" for i in range(1, iterations + 1))
    ctes.append(f"fit_state0 AS ({states})")
    ctes.append(f"fit_last AS (SELECT {t}, coalesce(min(it) FILTER (WHERE conv), {iterations}) AS it "
                f"FROM fit_state0 GROUP BY ALL)")

    def pick(kind: str, cols: str) -> str:
        parts = " UNION ALL ".join(f"SELECT {i} AS it, {cols} FROM {kind}{i}" for i in range(1, iterations + 1))
        return f"SELECT x.* EXCLUDE (it) FROM ({parts}) x JOIN fit_last l ON x.{t} = l.{t} AND x.it = l.it"

    ctes.append(f"fit_rows AS ({pick('r', f'{t}, sample, e AS sample_effect')})")
    ctes.append(f"fit_cols AS ({pick('k', f'{t}, slot, e AS probe_effect')})")
    ctes.append(f"fit_cells AS ({pick('c', f'{t}, sample, slot, r AS residual')})")
    ctes.append(f"fit_over AS ({pick('o', f'{t}, o AS overall, s, conv')})")
    return "WITH " + ",\n".join(ctes)


def _slots_sql(rows: str, target: str) -> str:
    """Number each (target, sample)'s rows by probe, then log2 value (missing last)."""
    return (f"SELECT {target}, sample, "
            f"row_number() OVER (PARTITION BY {target}, sample ORDER BY probe, r NULLS LAST) - 1 AS slot, r "
            f"FROM (SELECT {target}, sample, probe, "
            f"CASE WHEN v > 0 THEN log2(v) END AS r FROM ({rows}) q WHERE {target} IS NOT NULL) l")


_STORE_CLUSTER_ROWS = ("SELECT transcript_cluster, sample, probe, intensity_value AS v FROM "
                       "(SELECT DISTINCT sample, probe, probeset, transcript_cluster, intensity_value "
                       "FROM corrected_probes) d")

_CLUSTER_FIT = _polish_sql(_slots_sql(_STORE_CLUSTER_ROWS, "transcript_cluster"), "transcript_cluster")

SUMMARIZE_JOB_SQL = _CLUSTER_FIT + """
SELECT r.transcript_cluster, r.sample, r.sample_effect + o.overall AS value
FROM fit_rows r JOIN fit_over o USING (transcript_cluster)
"""

MEDIAN_POLISH_FIT_SQL = _CLUSTER_FIT + """
SELECT c.transcript_cluster, c.sample, c.slot, c.residual, k.probe_effect, r.sample_effect,
       o.overall AS overall_effect
FROM fit_cells c JOIN fit_cols k USING (transcript_cluster, slot)
JOIN fit_rows r USING (transcript_cluster, sample) JOIN fit_over o USING (transcript_cluster)
"""

POLISH_CONVERGENCE_SQL = _CLUSTER_FIT + """,
size AS (SELECT transcript_cluster, count(DISTINCT sample) AS samples, count(DISTINCT slot) AS slots,
                count(*) AS cells, count(r) AS present FROM c0 GROUP BY ALL)
SELECT transcript_cluster, samples, slots, cells, samples * slots - present AS missing_cells,
       l.it::INTEGER AS iterations, o.conv AS converged, o.s AS final_abs_residual
FROM size JOIN fit_last l USING (transcript_cluster) JOIN fit_over o USING (transcript_cluster)
"""

PROBE_EFFECTS_SQL = _CLUSTER_FIT + """
SELECT k.transcript_cluster, k.slot, k.probe_effect, count(c.residual) AS samples,
       median(abs(c.residual)) AS abs_residual_median
FROM fit_cols k JOIN fit_cells c USING (transcript_cluster, slot) GROUP BY ALL
"""

SUMMARIZE_PROBESET_JOB_SQL = _polish_sql(_slots_sql(
    "SELECT DISTINCT probeset, sample, probe, intensity_value AS v FROM corrected_probes", "probeset"),
    "probeset") + """
SELECT r.probeset, r.sample, r.sample_effect + o.overall AS value
FROM fit_rows r JOIN fit_over o USING (probeset)
"""


NORMALIZED_PROBESETS_EXPRESSION_SQL = _polish_sql(_slots_sql(
    f"SELECT probeset, sample, probe, normalized_intensity_value AS v FROM ({QUANTILE_NORMALIZE_PROBESETS_SQL}) n", "probeset"),
    "probeset") + """
SELECT r.probeset, r.sample, r.sample_effect + o.overall AS value
FROM fit_rows r JOIN fit_over o USING (probeset)
"""


def _normalize_and_summarize_sql() -> str:
    rows = (f"SELECT transcript_cluster, sample, probe, normalized_intensity_value AS v "
            f"FROM ({NORMALIZE_JOB_SQL}) n")
    return _polish_sql(_slots_sql(rows, "transcript_cluster"), "transcript_cluster") + """
SELECT r.transcript_cluster, r.sample, r.sample_effect + o.overall AS value
FROM fit_rows r JOIN fit_over o USING (transcript_cluster)
"""


NORMALIZE_AND_SUMMARIZE_SQL = _normalize_and_summarize_sql()


def _aligned_slots_sql(rows: str, target: str) -> str:
    """Columns as (probe, copy): copy numbers a sample's rows of one probe by value, missing last."""
    copies = (f"SELECT {target}, sample, probe, r, "
              f"row_number() OVER (PARTITION BY {target}, sample, probe ORDER BY r NULLS LAST) AS copy "
              f"FROM (SELECT {target}, sample, probe, CASE WHEN v > 0 THEN log2(v) END AS r "
              f"FROM ({rows}) q WHERE {target} IS NOT NULL) l")
    return (f"SELECT {target}, sample, dense_rank() OVER (PARTITION BY {target} ORDER BY probe, copy) - 1 AS slot, r "
            f"FROM ({copies}) c")


SUMMARIZE_ALIGNED_BY_PROBE_SQL = _polish_sql(_aligned_slots_sql(_STORE_CLUSTER_ROWS, "transcript_cluster"),
                                             "transcript_cluster") + """
SELECT r.transcript_cluster, r.sample, r.sample_effect + o.overall AS value
FROM fit_rows r JOIN fit_over o USING (transcript_cluster)
"""


PROBESET_CONVERGENCE_SQL = _polish_sql(_slots_sql(
    "SELECT DISTINCT probeset, sample, probe, intensity_value AS v FROM corrected_probes", "probeset"),
    "probeset") + """,
size AS (SELECT probeset, count(DISTINCT sample) AS samples, count(DISTINCT slot) AS slots,
                count(*) AS cells, count(r) AS present FROM c0 GROUP BY ALL)
SELECT probeset, samples, slots, cells, samples * slots - present AS missing_cells,
       l.it::INTEGER AS iterations, o.conv AS converged, o.s AS final_abs_residual
FROM size JOIN fit_last l USING (probeset) JOIN fit_over o USING (probeset)
"""
