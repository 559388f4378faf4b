"""Near-duplicate texts: a Jaccard join on word n-grams with Bayesian pruning.

Texts with equal sets of five-word shingles form one class, of which only the
first member is compared.  Classes whose MinHash values agree in a band are
candidates.  Candidates that hang together are gathered in blocks of bounded
size, and blocks are compared two by two: MinHash values are read in small
steps, and a pair is dropped as soon as the posterior probability that its
similarity reaches the threshold falls below a tolerance.  All other pairs are
verified on their whole shingle sets.  A block pair returns one row per text
(its number of links and the smallest key that links connect it with), so large
groups never become rows of all pairs and no connection is lost.

Defined results for odd input: a text of fewer than five words is one shingle;
a null or empty text is alone in its class and links to nothing, and so is a row
without a key; repeated rows count as copies of each other; an empty table gives an empty result.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator
from functools import cache

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from probewise.llm.common import free_name, written
from probewise.llm.components import components
from probewise.llm.shingles import mixed, shingle_set

BANDS, ROWS = 40, 6
STEP = 16
BLOCK_TEXTS, BLOCK_SHINGLES = 256, 400_000
SEEDS = mixed(np.arange(1, BANDS * ROWS + 1, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15)) | np.uint64(1)


def minhashes(sets: list[np.ndarray]) -> np.ndarray:
    """A row per set of shingles (none empty): its smallest value under each of the hash functions."""
    out = np.empty((len(sets), len(SEEDS)), dtype=np.uint32)
    ends = np.cumsum([len(x) for x in sets])
    done = 0
    while done < len(sets):  # about 50,000 shingles at a time stay in the processor's cache
        upto = max(done + 1, int(np.searchsorted(ends, (ends[done - 1] if done else 0) + 50_000, side="right")))
        flat = np.concatenate(sets[done:upto])
        starts = np.concatenate([[0], np.cumsum([len(x) for x in sets[done:upto - 1]])]).astype(np.int64)
        for i, seed in enumerate(SEEDS):
            out[done:upto, i] = np.minimum.reduceat(flat * seed, starts) >> np.uint64(32)
        done = upto
    return out


@cache
def fewest_matches(threshold: float, tolerance: float) -> list[int]:
    """For 0, STEP, 2 * STEP, ... compared values: the fewest matches that keep a pair alive.

    With a uniform prior, the posterior of the similarity after m matches in n
    values is Beta(m + 1, n - m + 1); its mass above the threshold is the
    probability that Binomial(n + 1, threshold) is at most m.
    """
    least = []
    for n in range(0, len(SEEDS) + 1, STEP):
        mass, m = 0.0, -1
        while mass < tolerance:
            m += 1
            mass += math.comb(n + 1, m) * threshold ** m * (1 - threshold) ** (n + 1 - m)
        least.append(m)
    return least


def _signatures(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for frame in frames:
        for k in range(0, len(frame), 1000):
            keyed = [(key, shingle_set(text)) for key, text in zip(frame["id"][k:k + 1000], frame["text"][k:k + 1000])]
            ids, sets = [key for key, x in keyed if len(x)], [x for _, x in keyed if len(x)]
            if not sets:
                continue
            bands = minhashes(sets).reshape(-1, BANDS, ROWS).astype(np.uint64)
            keys = np.tile(np.arange(BANDS, dtype=np.uint64), (len(sets), 1))
            for row in range(ROWS):
                keys = mixed(keys * np.uint64(31) + bands[:, :, row] + np.uint64(1))
            yield pd.DataFrame({
                "id": ids, "size": [len(x) for x in sets], "bands": [*keys.astype(np.int64)],
                "content": [hashlib.blake2b(x.tobytes(), digest_size=16).digest() for x in sets]})


def _shingled(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for frame in frames:
        for k in range(0, len(frame), 500):
            part = frame.iloc[k:k + 500]
            sets = [shingle_set(text) for text in part["text"]]
            yield part.drop(columns="text").assign(
                shingles=[x.tobytes() for x in sets], hashes=[x.tobytes() for x in minhashes(sets)])


def linked(left: pd.DataFrame, right: pd.DataFrame, threshold: float, tolerance: float) -> np.ndarray:
    """Which texts of two blocks reach the threshold, as a matrix of truth values."""
    signs = [np.stack([np.frombuffer(x, dtype=np.uint32) for x in side["hashes"]]) for side in (left, right)]
    a, b = np.divmod(np.arange(len(left) * len(right)), len(right))
    matches = np.zeros(len(a), dtype=np.int32)
    for step, least in enumerate(fewest_matches(threshold, tolerance)[1:]):
        part = slice(step * STEP, (step + 1) * STEP)
        matches += (signs[0][a, part] == signs[1][b, part]).sum(axis=1, dtype=np.int32)
        alive = matches >= least
        a, b, matches = a[alive], b[alive], matches[alive]
    out = np.zeros((len(left), len(right)), dtype=bool)
    if not len(a):
        return out
    sets = [[np.frombuffer(x, dtype=np.uint64) for x in side["shingles"]] for side in (left, right)]
    use = [np.unique(a), np.unique(b)]
    flat = [np.concatenate([sets[s][i] for i in use[s]]) for s in (0, 1)]
    rows = [np.repeat(np.arange(len(use[s])), [len(sets[s][i]) for i in use[s]]) for s in (0, 1)]
    shared = np.intersect1d(*flat)
    common = np.zeros((len(use[0]), len(use[1])), dtype=np.float32)
    at = []
    for s in (0, 1):
        place = np.minimum(np.searchsorted(shared, flat[s]), max(len(shared) - 1, 0))
        held = shared[place] == flat[s] if len(shared) else np.zeros(len(place), dtype=bool)
        order = np.argsort(place[held], kind="stable")
        at.append((place[held][order], rows[s][held][order]))
    for low in range(0, len(shared), 4096):  # incidence matrices of a bounded number of shingles
        parts = []
        for s in (0, 1):
            k0, k1 = np.searchsorted(at[s][0], [low, low + 4096])
            part = np.zeros((len(use[s]), 4096), dtype=np.float32)
            part[at[s][1][k0:k1], at[s][0][k0:k1] - low] = 1
            parts.append(part)
        common += parts[0] @ parts[1].T
    sizes = [np.array([len(sets[s][i]) for i in use[s]]) for s in (0, 1)]
    both = common[np.searchsorted(use[0], a), np.searchsorted(use[1], b)]
    union = sizes[0][np.searchsorted(use[0], a)] + sizes[1][np.searchsorted(use[1], b)] - both
    sure = both >= threshold * union - 1e-6
    out[a[sure], b[sure]] = True
    return out


def smallest_connected(links: np.ndarray, left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each text of two blocks, the smallest key among the texts that links between the blocks connect it with."""
    none = np.iinfo(np.int64).max
    while True:
        right = np.minimum(right, np.where(links, left[:, None], none).min(axis=0))
        spread = np.minimum(left, np.where(links, right[None, :], none).min(axis=1))
        if np.array_equal(spread, left):
            return left, right
        left = spread


def join_similar(docs: DataFrame, key: str, text: str, threshold: float = 0.8, tolerance: float = 1e-6) -> DataFrame:
    """``key``, ``class_id`` and ``n_links`` for every row.

    ``class_id`` is the smallest key of the group that links connect, and
    ``n_links`` the number of other rows with a similarity of ``threshold`` or more.
    """
    texts = docs.select(F.col(key).alias("id"), F.col(text).alias("text"))
    signed = written(texts.where("id IS NOT NULL").mapInPandas(_signatures, "id long, size long, bands array<long>, content binary"), "signed")
    classes = written(signed.groupBy("content").agg(
        F.min("id").alias("id"), F.count(F.lit(1)).alias("copies"), F.first("size").alias("size"),
        F.first("bands").alias("bands")), "classes")

    keyed = classes.select("id", F.posexplode("bands").alias("band", "value"))
    buckets = keyed.groupBy("band", "value").agg(F.min("id").alias("least"), F.max("id").alias("most")) \
        .where("least < most").drop("most")
    stars = keyed.join(buckets, ["band", "value"]).where("id <> least").select(F.col("id").alias("a"), F.col("least").alias("b"))
    groups = components(stars).withColumnRenamed("component", "cluster")

    members = written(classes.select("id", "copies", "size").join(groups, "id"), "members")
    plans = members.groupBy("cluster").agg(F.greatest(
        F.ceil(F.count(F.lit(1)) / BLOCK_TEXTS), F.ceil(F.sum("size") / BLOCK_SHINGLES)).cast("int").alias("blocks"))
    # Clusters of one block share tasks: so many lots that each has about a block's worth of shingles.
    lots = 1 + (members.agg(F.sum("size")).first()[0] or 0) // BLOCK_SHINGLES
    placed = members.join(plans, "cluster").select(
        "id", "cluster", "copies", "blocks", F.pmod(F.xxhash64("id"), F.col("blocks")).cast("int").alias("block"),
        F.when(F.col("blocks") > 1, F.col("cluster")).otherwise(F.pmod(F.xxhash64("cluster"), F.lit(lots)) - lots).alias("lot"))
    # The clustered texts grow with the corpus, so they are joined by a shuffle at any size.
    first = texts.join(placed.hint("merge"), "id").dropDuplicates(["id"])
    shingled = first.mapInPandas(
        _shingled, "id long, cluster long, copies long, blocks int, block int, lot long, shingles binary, hashes binary")
    pairs = shingled.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))) \
        .withColumn("low", F.least("block", "other")).withColumn("high", F.greatest("block", "other"))

    def compared(frame: pd.DataFrame) -> pd.DataFrame:
        out = []
        for _, group in frame.groupby("cluster"):
            low, high = group["low"].iloc[0], group["high"].iloc[0]
            left, right = group[group["block"] == low], group[group["block"] == high]
            if not len(left) or not len(right):
                continue
            links = linked(left, right, threshold, tolerance)
            ids = [left["id"].to_numpy(), right["id"].to_numpy()]
            if low == high:
                np.fill_diagonal(links, False)
            least = smallest_connected(links, *ids)
            for s, matrix in enumerate((links, links.T)[:1 if low == high else 2]):
                weights = (right, left)[s]["copies"].to_numpy()
                some = matrix.any(axis=1)
                out.append(pd.DataFrame({"id": ids[s][some], "near": least[s][some], "links": (matrix @ weights)[some]}))
        return pd.concat(out) if out else pd.DataFrame({"id": [], "near": [], "links": []}, dtype="int64")

    found = written(pairs.groupBy("lot", "low", "high").applyInPandas(compared, "id long, near long, links long"), "links")
    near = components(found.select(F.col("id").alias("a"), F.col("near").alias("b")))
    counts = found.groupBy("id").agg(F.sum("links").alias("links"))
    judged = classes.select("content", "id", "copies").join(near, "id", "left").join(counts, "id", "left").select(
        "content", F.coalesce("component", "id").alias("class_id"),
        (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"))
    known = signed.select("id", "content").join(judged, "content").drop("content").dropDuplicates(["id"])
    return texts.select("id").join(known, "id", "left").select(
        F.col("id").alias(key), F.coalesce("class_id", "id").alias("class_id"), F.coalesce("n_links", F.lit(0)).alias("n_links"))


def keep_first(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """One row of each group of near duplicates: that with the smallest key; rows without text or key all stay."""
    again = free_name(docs.columns, "_again")
    repeated = docs.where(F.col(key).isNotNull() & (F.trim(F.col(text)) != "")).groupBy(key).count().where("count > 1").select(key, F.lit(True).alias(again))
    if repeated.take(1):  # rows with the same key and text are told apart by nothing, so any of them may stay
        marked = docs.join(repeated, key, "left")
        docs = marked.where(F.col(again).isNull()).unionByName(marked.where(again).dropDuplicates([key, text])).select(*docs.columns)
    found = join_similar(docs, key, text).where("n_links > 0 and class_id <> " + key).select(key).distinct()
    return docs.join(found.hint("merge"), key, "left_anti").select(*docs.columns)


def similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near duplicates among all ``documents``."""
    return join_similar(spark.read.parquet(f"{data_dir}/documents.parquet"), "doc_id", "text")
