"""What the surface of an array shows: damaged areas, and probe sets above the background.

Blemishes: each cell is compared with the same cell of all other scans of that
array size (one window by cell), then each scan's grid is smoothed and
searched for connected areas in a task of its own.  A grid is bounded by the
array's design.

Detection: background cells at least as bright as a probe are counted by one
window over the sample, and the probes of a set are combined by Fisher's method.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..plans.joins import lookup_join
from ..schema import INTENSITY, PROBE, PROBESET, SAMPLE

REACH = 2  # cells on either side that smoothing looks at
STRIPE_CELLS = 1 << 18
TASK_CELLS = 2_000_000  # sorted in one task
DAMAGED = "sample string, probe long, x int, y int, kind string, blemish long, deviation double"


def smoothed(grid: np.ndarray, reach: int = REACH) -> np.ndarray:
    """The median of the cells around each cell, with fewer at the edges."""
    size = 2 * reach + 1
    padded = np.pad(grid, reach, constant_values=np.inf)  # sorts behind all cells
    held = np.lib.stride_tricks.sliding_window_view(np.pad(np.ones_like(grid), reach), (size, size))
    out = np.empty_like(grid)
    step = max(1, STRIPE_CELLS // max(grid.shape[1], 1))
    for y in range(0, grid.shape[0], step):
        around = np.sort(np.lib.stride_tricks.sliding_window_view(padded[y:y + step + 2 * reach], (size, size))
                         .reshape(-1, grid.shape[1], size * size), axis=2)
        count = held[y:y + step].sum(axis=(2, 3)).astype(np.int64)
        middle = [np.take_along_axis(around, k[:, :, None], axis=2)[:, :, 0] for k in ((count - 1) // 2, count // 2)]
        out[y:y + step] = (middle[0] + middle[1]) / 2
    return out


def areas(kind: np.ndarray) -> np.ndarray:
    """The smallest place (counted row by row) of the connected area around each cell of equal, non-zero ``kind``."""
    n = kind.size
    place = np.arange(n).reshape(kind.shape)
    links = [(place[:, 1:], place[:, :-1], kind[:, 1:] == kind[:, :-1]), (place[1:], place[:-1], kind[1:] == kind[:-1])]
    a = np.concatenate([x[same & (kind.ravel()[x] != 0)] for x, _, same in links])
    b = np.concatenate([y[same & (kind.ravel()[x] != 0)] for x, y, same in links])
    label = np.arange(n)
    while True:
        least = np.minimum(label[a], label[b])
        new = label.copy()
        for end in (a, b, label[a], label[b]):
            np.minimum.at(new, end, least)
        new = new[new]
        if np.array_equal(new, label):
            return label.reshape(kind.shape)
        label = new


def damaged_cells(cells: DataFrame, sizes: DataFrame, limit: float = 1.0) -> DataFrame:
    """Cells of blemishes, from scans (sample, probe, intensity_value) and their sizes (sample, cols, rows).

    ``limit`` is the smoothed deviation, in powers of two, from which a cell is bright or dim.
    """
    sizes = sizes.select(SAMPLE, "cols", "rows")
    total = sizes.agg(F.sum(F.col("cols").cast("long") * F.col("rows"))).first()[0] or 0
    tasks = max(cells.sparkSession.sparkContext.defaultParallelism, -(-total // TASK_CELLS))
    place = ["cols", "rows", PROBE]
    values = lookup_join(cells, sizes, SAMPLE) \
        .select(SAMPLE, *place, F.log2(F.greatest(INTENSITY, F.lit(1.0))).alias("value")).repartition(tasks, *place)
    difference = F.col("value") - F.median("value").over(Window.partitionBy(*place))

    def search(scan: pd.DataFrame) -> pd.DataFrame:
        cols, rows = int(scan["cols"].iloc[0]), int(scan["rows"].iloc[0])
        grid = np.empty(cols * rows)
        grid[scan["probe"].to_numpy() - 1] = scan["difference"]
        grid = (grid - np.median(grid)).reshape(rows, cols)
        smooth = smoothed(grid)
        kind = (smooth >= limit).astype(np.int8) - (smooth <= -limit)
        y, x = np.nonzero(kind)
        return pd.DataFrame({"sample": scan["sample"].iloc[0], "probe": y * cols + x + 1, "x": x, "y": y,
                             "kind": np.where(kind[y, x] > 0, "bright", "dim"), "blemish": areas(kind)[y, x] + 1, "deviation": grid[y, x]})

    return values.select(SAMPLE, *place, difference.alias("difference")).repartition(tasks, SAMPLE) \
        .groupBy(SAMPLE).applyInPandas(search, DAMAGED)


def blemishes(damaged: DataFrame) -> DataFrame:
    """One row per sample and blemish: its kind, number of cells, extent and mean deviation."""
    return damaged.groupBy(SAMPLE, "blemish").agg(
        F.first("kind").alias("kind"), F.count(F.lit(1)).alias("cells"), F.min("x").alias("x_min"), F.max("x").alias("x_max"),
        F.min("y").alias("y_min"), F.max("y").alias("y_max"), F.avg("deviation").alias("mean_deviation"))


def chi_squared_tail(half_value, n):
    """The chance that a chi-squared variable with 2 ``n`` degrees of freedom reaches twice ``half_value``.

    It is the sum of Poisson probabilities below ``n``, whose logarithms grow term by term.
    """
    first = F.struct((-half_value).alias("log"), F.exp(-half_value).alias("sum"))

    def add(so_far, i):
        log = so_far["log"] + F.log(half_value) - F.log(i)
        return F.struct(log.alias("log"), (so_far["sum"] + F.exp(log)).alias("sum"))

    terms = F.when(n > 1, F.sequence(F.lit(1), (n - 1).cast("int"))).otherwise(F.array().cast("array<int>"))
    return F.when(half_value <= 0, 1.0).otherwise(F.least(F.aggregate(terms, first, add)["sum"], F.lit(1.0)))


def detection_calls(cells: DataFrame, pm_probes: DataFrame, ps_map: DataFrame, alpha: float = 0.05) -> DataFrame:
    """Per sample and probe set: its probes, the p-value of their brightness over the background, and the call.

    The background is every cell whose probe is not in ``pm_probes`` (column probe).
    """
    marked = cells.join(pm_probes.select(PROBE).distinct().withColumn("pm", F.lit(True)), PROBE, "left")
    background = F.col("pm").isNull().cast("long")
    scan = Window.partitionBy(SAMPLE)
    brighter = scan.orderBy(F.desc(INTENSITY)).rangeBetween(Window.unboundedPreceding, Window.currentRow)
    p = (1 + F.sum(background).over(brighter)) / (1 + F.sum(background).over(scan))
    tested = marked.select(SAMPLE, PROBE, "pm", F.log(p).alias("log_p")).where("pm")
    sets = tested.join(ps_map.select(PROBE, PROBESET).distinct(), PROBE).groupBy(SAMPLE, PROBESET) \
        .agg(F.count(F.lit(1)).alias("probes"), (-F.sum("log_p")).alias("half"))
    return sets.withColumn("p_value", F.greatest(chi_squared_tail(F.col("half"), F.col("probes")), F.lit(1e-15))) \
        .select(SAMPLE, PROBESET, "probes", "p_value", (F.col("p_value") < alpha).alias("detected"))
