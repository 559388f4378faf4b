"""Near-duplicate embeddings: a forest of random projection trees with exact verification.

1. Equal vectors form one class, of which only the first member is compared.
2. A bounded sample (``SAMPLE`` classes) fits the forest.  Every tree splits
   its rows again and again near the median of a random projection; rows close
   to a split go to both sides.  Splitting stops at small leaves.
   There are so many trees that hardly any pair at the threshold is left apart in all of them.
3. All vectors run down all trees.  Those that share a leaf are compared in
   double precision.  A pair that meets in several trees counts in the first leaf.
4. Links join vectors into groups.

Dense groups, which may hold a large share of all rows, never meet in a leaf.
The sample shows them: a *ball* is a centre with at least ``DENSE`` sample rows
within half the linking angle.  Any two vectors of a ball are linked, so their
links are counted without comparing them.  Only vectors near the ball but
outside it are compared with its members, in lots of bounded size.

Defined results for odd input: vectors that are null, empty or zero, or hold null
or non-finite components link with nothing, nor do rows without a key; vectors of different length are not linked;
repeated rows count as copies of each other; an empty table gives an empty result.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from probewise.llm.common import written
from probewise.llm.components import components

TREES = 8  # at least
MOST_TREES = 64
MISSED = 0.001
TURNED = 4096
SAMPLE = 1 << 17
LEAF_ROWS = 256  # of all vectors, as long as a leaf keeps LEAF_SAMPLE rows of the sample
LEAF_SAMPLE = 16
SPILL = 0.04  # share of a node's rows on either side of a split that go to both children
DENSE = 48
LOT_ROWS = 20_000
ROUNDING = 1e-12
LINKS = "id long, near long, links long"


def units(vectors: pd.Series, width: int) -> np.ndarray:
    """Vectors as rows of length one in double precision, filled up with zeros to ``width``."""
    out = np.zeros((len(vectors), width))
    for row, v in zip(out, vectors):
        row[:len(v)] = v
    out /= np.maximum(np.abs(out).max(axis=1, initial=0), np.finfo(float).tiny)[:, None]
    return out / np.linalg.norm(out, axis=1)[:, None]


@dataclass
class Forest:
    """Directions by tree and level, and by tree the split value and spill margins of every inner node."""

    directions: np.ndarray
    splits: list[np.ndarray]

    def leaves(self, rows: np.ndarray, tree: int) -> tuple[np.ndarray, np.ndarray]:
        """(row, leaf) for every leaf of one tree that a row reaches."""
        at, node = np.arange(len(rows)), np.zeros(len(rows), dtype=np.int64)
        done = []
        for direction in self.directions[tree]:
            low, high = self.splits[tree][np.minimum(node, len(self.splits[tree]) - 1)].T
            inner = (node < len(self.splits[tree])) & ~np.isnan(low)
            done.append((at[~inner], node[~inner]))
            at, node, low, high = at[inner], node[inner], low[inner], high[inner]
            if not len(at):
                break
            value = (rows * direction).sum(axis=1)[at]  # unlike a matrix product, this does not depend on the other rows
            left, right = value <= high, value > low
            at, node = np.concatenate([at[left], at[right]]), np.concatenate([2 * node[left] + 1, 2 * node[right] + 2])
        done.append((at, node))
        return np.concatenate([a for a, _ in done]), np.concatenate([n for _, n in done])

    def met_before(self, rows: np.ndarray, a: np.ndarray, b: np.ndarray, tree: int, here: int) -> np.ndarray:
        """Which pairs of rows share a leaf in an earlier tree, or one before leaf ``here`` in this ``tree``."""
        met = np.zeros(len(a), dtype=bool)
        for earlier in range(tree + 1):
            at, leaf = self.leaves(rows, earlier)
            if earlier == tree:
                at, leaf = at[leaf < here], leaf[leaf < here]
            order = np.lexsort((leaf, at))
            at, leaf = at[order], leaf[order]
            first, count = np.searchsorted(at, np.arange(len(rows))), np.bincount(at, minlength=len(rows))
            for i in range(count.max(initial=0)):
                for j in range(count.max(initial=0)):
                    there = ~met & (count[a] > i) & (count[b] > j)
                    met[there] = leaf[first[a[there]] + i] == leaf[first[b[there]] + j]
        return met


def grow(sample: np.ndarray, total: int, trees: int = TREES, seed: int = 1) -> Forest:
    """Fit a forest on sample rows that stand for ``total`` rows."""
    random = np.random.default_rng(seed)
    smallest = max(LEAF_SAMPLE, math.ceil(LEAF_ROWS * len(sample) / max(total, 1)))
    depth = max(0, math.ceil(math.log2(max(len(sample), 1) / smallest)))
    directions = random.standard_normal((trees, max(depth, 1), sample.shape[1]))
    directions /= np.linalg.norm(directions, axis=2)[:, :, None]
    forest = Forest(directions, [np.full((2 ** depth - 1 or 1, 2), np.nan) for _ in range(trees)])
    for tree, splits in enumerate(forest.splits):
        node = np.zeros(len(sample), dtype=np.int64)
        for level in range(depth):
            value = sample @ directions[tree, level]
            order = np.lexsort((value, node))
            starts = np.flatnonzero(np.diff(node[order], prepend=-1))
            for begin, end in zip(starts, [*starts[1:], len(order)]):
                inside = value[order[begin:end]]
                splits[node[order[begin]]] = np.quantile(inside, [0.5 - SPILL, 0.5 + SPILL])
            middle = splits[node].mean(axis=1)
            node = 2 * node + 1 + (value > middle)
    return forest


def trees_needed(sample: np.ndarray, forest: Forest, angle: float, seed: int = 2) -> int:
    """How many trees like those of ``forest`` leave apart about ``MISSED`` of the pairs right at ``angle``.

    Sample rows turned by ``angle`` in random directions show how often one tree parts such a pair.
    The estimate takes this chance as equal for all rows; where it differs, somewhat more pairs are missed.
    """
    rows = sample[:TURNED]
    aside = np.random.default_rng(seed).standard_normal(rows.shape)
    aside -= (aside * rows).sum(axis=1)[:, None] * rows
    aside /= np.maximum(np.linalg.norm(aside, axis=1), np.finfo(float).tiny)[:, None]
    turned = math.cos(angle) * rows + math.sin(angle) * aside
    met = 0
    for tree, splits in enumerate(forest.splits):
        here, there = (row * (2 * len(splits) + 2) + leaf for row, leaf in (forest.leaves(side, tree) for side in (rows, turned)))
        met += len(np.unique(here[np.isin(here, there)] // (2 * len(splits) + 2)))
    apart = 1 - met / max(len(rows) * len(forest.splits), 1)
    return TREES if apart <= MISSED ** (1 / TREES) else min(MOST_TREES, math.ceil(math.log(MISSED) / math.log(apart)))


def dense_balls(sample: np.ndarray, forest: Forest, angle: float) -> np.ndarray:
    """Centres with at least ``DENSE`` sample rows within half of ``angle``, the fullest first.

    Starting points are the means of the sample's leaves, drawn towards the rows around them.
    """
    near = math.cos(angle / 2)
    free, centres = np.ones(len(sample), dtype=bool), []
    at, leaf = forest.leaves(sample, 0)
    starts = []
    for rows in np.split(at[np.argsort(leaf, kind="stable")], np.cumsum(np.unique(leaf, return_counts=True)[1])[:-1]):
        # A leaf may hold several groups: start from the row with the most others around it.
        rows = rows[:4 * LEAF_ROWS]
        around = sample[rows] @ sample[rows].T >= near
        left = np.ones(len(rows), dtype=bool)
        while left.any() and (full := (around[:, left].sum(axis=1) * left)).max() >= 4:
            best = int(full.argmax())
            starts.append((int(full[best]), rows[around[best] & left]))
            left &= ~around[best]
    for _, rows in sorted(starts, key=lambda s: -s[0]):
        if free[rows].sum() < 0.5 * len(rows):
            continue
        centre = sample[rows].mean(axis=0)
        for _ in range(3):
            centre /= np.linalg.norm(centre)
            inside = free & (sample @ centre >= near)
            if inside.sum() < DENSE:
                break
            centre = sample[inside].mean(axis=0)
        else:
            centre /= np.linalg.norm(centre)
            inside = free & (sample @ centre >= near)
            if inside.sum() >= DENSE:
                centres.append(centre)
                free &= ~inside
    return np.array(centres).reshape(-1, sample.shape[1])


def _summed(ids: list[np.ndarray], a: np.ndarray, b: np.ndarray, copies: list[np.ndarray]) -> pd.DataFrame:
    """One row per linked vector of either side: its links and the smallest key that the links connect it with."""
    near = [side.copy() for side in ids]
    while len(a):
        least = np.minimum(near[0][a], near[1][b])
        if np.array_equal(least, near[0][a]) and np.array_equal(least, near[1][b]):
            break
        np.minimum.at(near[0], a, least)
        np.minimum.at(near[1], b, least)
    sides = []
    for s, (own, other) in enumerate(((a, b), (b, a))):
        links = np.bincount(own, weights=copies[1 - s][other], minlength=len(ids[s])).astype(np.int64)
        sides.append(pd.DataFrame({"id": ids[s], "near": near[s], "links": links})[links > 0])
    return pd.concat(sides)


def _pairs(left: pd.DataFrame, right: pd.DataFrame, width: int, least: float) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Pairs of row numbers with a cosine of ``least`` or more, for bounded stretches of ``left``."""
    rows = [units(side["vector"], width) for side in (left, right)]
    sizes = [side["vector"].str.len().to_numpy() for side in (left, right)]
    for k in range(0, len(left), 1024):
        a, b = np.nonzero((rows[0][k:k + 1024] @ rows[1].T >= least - ROUNDING)
                          & (sizes[0][k:k + 1024, None] == sizes[1][None, :]))
        yield a + k, b


def link_vectors(rows: DataFrame, key: str, vector: str, threshold: float = 0.9) -> DataFrame:
    """``key``, ``n_links`` (other vectors with a cosine of ``threshold`` or more) and ``component_id`` per row."""
    value = F.col(vector)
    usable = F.coalesce(F.col(key).isNotNull() & F.forall(value, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
                        & F.exists(value, lambda x: x != 0), F.lit(False))
    named = rows.select(F.col(key).alias("id"), F.when(usable, value).alias("vector"))
    classes = written(named.where("vector IS NOT NULL").groupBy("vector").agg(
        F.min("id").alias("id"), F.count(F.lit(1)).alias("copies")), "vectors")
    total, width, members = classes.agg(F.count(F.lit(1)), F.max(F.size("vector")), F.sum("copies")).first()
    if not total:
        return named.select(F.col("id").alias(key), F.lit(0).cast("long").alias("n_links"), F.col("id").alias("component_id"))

    sample = units(classes.where(F.size("vector") == width).where(
        F.pmod(F.xxhash64("id"), F.lit(1 << 30)) < min(1.0, SAMPLE / total) * (1 << 30)).select("vector").toPandas()["vector"], width)
    angle = math.acos(threshold)
    forest = grow(sample, total)
    if (trees := trees_needed(sample, forest, angle)) > TREES:
        forest = grow(sample, total, trees)
    centres = dense_balls(sample, forest, angle)
    shared = rows.sparkSession.sparkContext.broadcast((forest, centres))

    def placed(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        """Each vector's ball (-1: none) and the balls outside which it lies so close that links are possible."""
        centres = shared.value[1]
        for frame in frames:
            if not len(centres):
                yield frame.assign(ball=-1, touches=[[] for _ in range(len(frame))])
                continue
            cosines = units(frame["vector"], width) @ centres.T
            cosines[frame["vector"].str.len().to_numpy() != width] = -2
            ball = np.where(cosines.max(axis=1) >= math.cos(angle / 2) + ROUNDING, cosines.argmax(axis=1), -1)
            # A pair of two balls is compared once: by the vector of the ball with the larger number.
            close = (cosines >= math.cos(1.5 * angle) - ROUNDING) & ((ball < 0)[:, None] | (np.arange(len(centres)) < ball[:, None]))
            yield frame.assign(ball=ball, touches=[np.flatnonzero(c) for c in close])

    kind = classes.schema["vector"].dataType.simpleString()
    placed_at = written(classes.mapInPandas(
        placed, f"vector {kind}, id long, copies long, ball int, touches array<int>"), "placed")
    # At most SAMPLE / DENSE balls, so this table is small at any size of the input.
    balls = written(placed_at.where("ball >= 0").groupBy("ball").agg(
        F.min("id").alias("first"), F.sum("copies").alias("members"), F.count(F.lit(1)).alias("vectors")), "balls")

    def sent(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        forest = shared.value[0]
        for frame in frames:
            rows = units(frame["vector"], width)
            for tree in range(len(forest.splits)):
                at, leaf = forest.leaves(rows, tree)
                yield frame.iloc[at].assign(tree=tree, leaf=leaf)

    def compared(frame: pd.DataFrame) -> pd.DataFrame:
        place, found = (int(frame["tree"].iloc[0]), int(frame["leaf"].iloc[0])), []
        for a, b in _pairs(frame, frame, width, threshold):
            a, b = a[a < b], b[a < b]
            used, pair = np.unique(np.concatenate([a, b]), return_inverse=True)
            new = ~shared.value[0].met_before(units(frame["vector"].iloc[used], width), *np.split(pair, 2), *place)
            found.append((a[new], b[new]))
        a, b = (np.concatenate([f[s] for f in found]) for s in (0, 1))
        ids, copies = frame["id"].to_numpy(), frame["copies"].to_numpy()
        return _summed([ids, ids], a, b, [copies, copies])

    def beside(members: pd.DataFrame, others: pd.DataFrame) -> pd.DataFrame:
        found = [*_pairs(members, others, width, threshold)] if len(members) and len(others) else []
        if not found:
            return pd.DataFrame({"id": [], "near": [], "links": []}, dtype="int64")
        a, b = (np.concatenate([f[s] for f in found]) for s in (0, 1))
        return _summed([x["id"].to_numpy() for x in (members, others)], a, b, [x["copies"].to_numpy() for x in (members, others)])

    links = placed_at.where("ball < 0").select("id", "copies", "vector") \
        .mapInPandas(sent, f"id long, copies long, vector {kind}, tree int, leaf long") \
        .groupBy("tree", "leaf").applyInPandas(compared, LINKS)
    lots = balls.select("ball", F.ceil(F.col("vectors") / LOT_ROWS).cast("int").alias("lots"))
    touching = placed_at.select(*[F.col(c).alias(c) for c in ("id", "copies", "vector")], F.explode("touches").alias("ball")) \
        .join(F.broadcast(lots), "ball").withColumn("lot", F.explode(F.sequence(F.lit(0), F.col("lots") - 1)))
    inside = placed_at.where("ball >= 0").join(F.broadcast(lots), "ball") \
        .select("id", "copies", "vector", "ball", F.pmod(F.xxhash64("id"), F.col("lots")).cast("int").alias("lot"))
    links = links.unionByName(inside.groupBy("ball", "lot").cogroup(touching.groupBy("ball", "lot")).applyInPandas(beside, LINKS))
    found = written(links, "links")

    # In the graph of links, a ball is one node: its smallest key.
    node = placed_at.where("ball >= 0").join(F.broadcast(balls), "ball").select("id", "first", "members")
    edges = found.select(F.col("id").alias("a"), F.col("near").alias("b"))
    for end in ("a", "b"):
        edges = edges.join(node.select(F.col("id").alias(end), "first"), end, "left") \
            .withColumn(end, F.coalesce("first", end)).drop("first")
    groups = components(edges)
    counted = placed_at.select("vector", "id", "copies").join(node, "id", "left") \
        .join(found.groupBy("id").agg(F.sum("links").alias("links")), "id", "left") \
        .withColumn("node", F.coalesce("first", "id"))
    judged = written(counted.join(groups.withColumnRenamed("id", "node"), "node", "left").select(
        "vector", "copies", F.coalesce("component", "node").alias("component_id"),
        (F.coalesce("links", F.lit(0)) + F.coalesce("members", "copies") - 1).alias("n_links")), "judged")

    # Vectors with more than a thousandth of all rows are fewer than a thousand, so they can be sent to every task.
    often = F.col("copies") > members / 1000
    common = judged.where(often).select("vector", F.col("component_id").alias("c"), F.col("n_links").alias("l"))
    rare = judged.where(~often).drop("copies")
    marked = named.join(F.broadcast(common), "vector", "left")
    settled = F.col("c").isNotNull() | F.col("vector").isNull()
    spread = marked.where(~settled).select("id", "vector").join(rare, "vector", "left").select("id", "component_id", "n_links")
    return spread.unionByName(marked.where(settled).select("id", F.col("c").alias("component_id"), F.col("l").alias("n_links"))) \
        .select(F.col("id").alias(key), F.coalesce("n_links", F.lit(0)).alias("n_links"), F.coalesce("component_id", "id").alias("component_id"))


def similar_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near duplicates among all ``embeddings``; ``kept`` marks the first vector of each group."""
    found = link_vectors(spark.read.parquet(f"{data_dir}/embeddings.parquet"), "vec_id", "embedding")
    return found.withColumn("kept", F.col("vec_id") == F.col("component_id"))
