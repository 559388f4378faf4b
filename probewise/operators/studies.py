"""Comparing arrays of a study: differences between processing runs removed, repeated and swapped arrays found."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..schema import SAMPLE, TRANSCRIPT_CLUSTER, VALUE
from ..session import scratch_path

SMALLEST_VARIANCE = 1e-12
SHRINK_STEPS = 50
MATCH = 0.5
BLOCK_SAMPLES = 1024


def remove_run_effects(values: DataFrame, target: str = TRANSCRIPT_CLUSTER) -> DataFrame:
    """Align the runs of ``values`` (target, sample, run, value) by empirical Bayes estimates of place and scale.

    Each run's mean and variance in a target are shrunk towards those it has in
    all targets, then taken out.  Targets that do not vary within runs keep
    their values, and with a single run all do.  Null values stay null.
    """
    every, within = Window.partitionBy(target), Window.partitionBy(target, "run")
    # One shuffle on target serves all windows and the groups of target and run.
    rows = values.repartition(target).withColumn("a", F.avg(VALUE).over(every)) \
        .withColumn("off", F.col(VALUE) - F.avg(VALUE).over(within)) \
        .withColumn("v", F.avg(F.col("off") * F.col("off")).over(every)).drop("off") \
        .withColumn("z", F.when(F.col("v") >= SMALLEST_VARIANCE, (F.col(VALUE) - F.col("a")) / F.sqrt("v")))
    path = scratch_path(values.sparkSession, "standardized")
    rows.write.parquet(path)
    rows = values.sparkSession.read.parquet(path)
    if len(rows.select("run").distinct().take(2)) < 2:
        return rows.select(target, SAMPLE, VALUE)

    runs = rows.where("z IS NOT NULL").groupBy(target, "run").agg(
        F.count("z").alias("n"), F.avg("z").alias("c"), F.coalesce(F.var_samp("z"), F.lit(0.0)).alias("d"))
    priors = runs.groupBy("run").agg(
        F.avg("c").alias("C"), F.coalesce(F.var_samp("c"), F.lit(0.0)).alias("T"),
        F.avg("d").alias("D_"), F.coalesce(F.var_samp("d"), F.lit(0.0)).alias("S")) \
        .selectExpr("run", "C c_all", "T c_spread", "D_ d_all", "S d_spread")
    # The equations for the run's mean g and variance h, multiplied by the spread of variances so that zero is allowed.
    def better(x, _):
        g = (F.col("n") * F.col("c_spread") * F.col("c") + x["h"] * F.col("c_all")) / (F.col("n") * F.col("c_spread") + x["h"])
        squares = (F.col("n") - 1) * F.col("d") + F.col("n") * (F.col("c") - x["g"]) * (F.col("c") - x["g"])
        d, s = F.col("d_all"), F.col("d_spread")
        h = (d * d * d + d * s + s * squares / 2) / (s * F.col("n") / 2 + d * d + s)
        return F.struct(F.coalesce(g, x["g"]).alias("g"), F.coalesce(h, x["h"]).alias("h"))

    start = F.struct(F.col("c").alias("g"), F.greatest("d", F.lit(SMALLEST_VARIANCE)).alias("h"))
    shrunk = runs.join(priors, "run").select(
        target, "run", F.aggregate(F.sequence(F.lit(1), F.lit(SHRINK_STEPS)), start, better).alias("fit"))
    aligned = F.col("a") + F.sqrt("v") * (F.col("z") - F.col("fit.g")) / F.sqrt("fit.h")
    return rows.join(shrunk, [target, "run"], "left").select(
        target, SAMPLE, F.when(F.col("z").isNotNull() & (F.col("fit.h") > 0), aligned).otherwise(F.col(VALUE)).alias(VALUE))


def compare_arrays(values: DataFrame, sheet: DataFrame, target: str = TRANSCRIPT_CLUSTER) -> DataFrame:
    """Pairs of samples that hold the same material by their expression, by ``sheet`` (sample, specimen), or by both.

    The similarity of two samples is the correlation over all targets of their
    distances from the targets' means; a missing value counts as the mean.
    Samples are compared in blocks, as products of matrices.
    """
    spark = values.sparkSession
    # One row per target, as many as the array has.
    places = values.select(target).distinct().withColumn("place", F.row_number().over(Window.orderBy(target)) - 1)
    width = places.count()
    apart = F.col(VALUE) - F.avg(VALUE).over(Window.partitionBy(target))
    kept = values.withColumn("apart", apart).join(places, target).join(sheet.select(SAMPLE, "specimen"), SAMPLE, "left")

    def profile(frame: pd.DataFrame) -> pd.DataFrame:
        row = np.zeros(width)
        row[frame["place"]] = np.nan_to_num(frame["apart"].to_numpy(np.float64))
        row -= row.mean()
        size = np.sqrt(row @ row)
        return frame[[SAMPLE, "specimen"]].iloc[:1].assign(
            profile=[(row / size if size > 1e-9 else row * np.nan).astype(np.float32).tobytes()])

    path = scratch_path(spark, "profiles")
    kept.groupBy(SAMPLE).applyInPandas(profile, f"{SAMPLE} string, specimen string, profile binary").write.parquet(path)
    profiles = spark.read.parquet(path)
    blocks = profiles.count() // BLOCK_SAMPLES + 1
    paired = profiles.withColumn("block", F.pmod(F.xxhash64(SAMPLE), F.lit(blocks))) \
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)))) \
        .withColumn("low", F.least("block", "other")).withColumn("high", F.greatest("block", "other"))

    def compare(frame: pd.DataFrame) -> pd.DataFrame:
        sides = [frame[frame["block"] == frame[end].iloc[0]] for end in ("low", "high")]
        rows = [np.frombuffer(b"".join(side["profile"]), np.float32).reshape(len(side), width) for side in sides]
        names, specimens = ([side[c].to_numpy(object) for side in sides] for c in (SAMPLE, "specimen"))
        alike = rows[0] @ rows[1].T
        codes = pd.factorize(np.concatenate(specimens))[0]  # a missing specimen has code -1
        left, right = codes[:len(sides[0]), None], codes[len(sides[0]):][None, :]
        declared = (left == right) & (left >= 0)
        match = alike >= MATCH
        a, b = np.nonzero(match | declared)
        if frame["low"].iloc[0] == frame["high"].iloc[0]:
            a, b = a[a < b], b[a < b]
        first, second = names[0][a], names[1][b]
        swap = np.array([x > y for x, y in zip(first, second)], dtype=bool)
        return pd.DataFrame({
            "sample_a": np.where(swap, second, first), "sample_b": np.where(swap, first, second),
            "similarity": alike[a, b].astype(np.float64),
            "status": np.where(~match[a, b], "mismatch", np.where(declared[a, b], "repeat", "undeclared"))})

    found = paired.groupBy("low", "high").applyInPandas(compare, "sample_a string, sample_b string, similarity double, status string")
    return found.withColumn("similarity", F.nanvl("similarity", F.lit(None).cast("double")))
