"""Find documents that contain benchmark items, also in parts and in another order.

Documents and items are compared as words in small letters without punctuation.
Runs of ``least`` words that an item and a document share are seeds.  For each
such pair, greedy string tiling repeatedly marks the longest matches that do not
overlap earlier ones, found by running Karp-Rabin hashes.  A document is
contaminated if the tiles cover enough of the item, in whatever order they stand.

Items are broadcast in blocks of at most about ``BLOCK_CHARS`` characters, each
compared with all documents, so a large benchmark needs more passes, not more
memory.

Defined results for odd input: null and empty texts match nothing, and neither
do items of fewer than ``least`` words; repeated items are reported each under
its own id; an empty table gives an empty result.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from probewise.llm.shingles import mixed, window_hashes

BLOCK_CHARS = 20_000_000
WORD = re.compile(r"\w+")
LEAKS = "doc_id long, item_id long, item_words int, matched_words int, tiles int"


def tile(item: np.ndarray, text: np.ndarray, least: int) -> list[tuple[int, int, int]]:
    """Greedy tiles (start in the item, start in the text, length) of two word sequences."""
    a, b = window_hashes(item, least), window_hashes(text, least)
    order = np.argsort(a, kind="stable")
    low, high = np.searchsorted(a[order], b), np.searchsorted(a[order], b, side="right")
    at_text = np.repeat(np.arange(len(b)), high - low)
    within = np.arange(len(at_text)) - np.repeat(np.cumsum(high - low) - (high - low), high - low)
    at_item = order[np.repeat(low, high - low) + within]
    used = [np.zeros(len(item) + 1, dtype=np.int64), np.zeros(len(text) + 1, dtype=np.int64)]
    tiles = []
    while len(at_item):
        order = np.lexsort((at_item, at_text - at_item))
        at_item, at_text = at_item[order], at_text[order]
        new = np.concatenate([[True], (np.diff(at_item) != 1) | (np.diff(at_text) != 1)])
        first = np.flatnonzero(new)
        lengths = np.diff(np.append(first, len(at_item))) + least - 1
        for k in first[lengths == lengths.max()].tolist():
            i, j, n = int(at_item[k]), int(at_text[k]), int(lengths.max())
            if not used[0][i:i + n].any() and not used[1][j:j + n].any():
                used[0][i:i + n] = used[1][j:j + n] = 1
                tiles.append((i, j, n))
        sums = [np.concatenate([[0], np.cumsum(x)]) for x in used]
        free = (sums[0][at_item + least] == sums[0][at_item]) & (sums[1][at_text + least] == sums[1][at_text])
        at_item, at_text = at_item[free], at_text[free]
    return tiles


def _search(items: list[tuple[int, str]], least: int, coverage: float):
    words = [WORD.findall(text.lower()) for _, text in items]
    known = {w: i + 1 for i, w in enumerate(dict.fromkeys(w for x in words for w in x))}
    coded = [mixed(np.array([known[w] for w in x], dtype=np.uint64)) for x in words]
    seeds = [window_hashes(x, least) for x in coded]
    owner = np.repeat(np.arange(len(items)), [len(x) for x in seeds])
    flat = np.concatenate(seeds)
    order = np.argsort(flat, kind="stable")
    flat, owner = flat[order], owner[order]

    def search(text: str | None) -> Iterator[tuple[int, int, int, int]]:
        codes = np.array([known.get(w, 0) for w in WORD.findall((text or "").lower())], dtype=np.uint64)
        if len(codes) < least or not len(flat):
            return
        unknown = np.concatenate([[0], np.cumsum(codes == 0)])
        starts = np.flatnonzero(unknown[least:] == unknown[:-least])
        if not len(starts):
            return
        codes = mixed(codes)
        hashes = np.unique(window_hashes(codes, least)[starts])
        low, high = np.searchsorted(flat, hashes), np.searchsorted(flat, hashes, side="right")
        for i in sorted({int(o) for a, b in zip(low, high) if b > a for o in owner[a:b]}):
            tiles = tile(coded[i], codes, least)
            matched = sum(n for _, _, n in tiles)
            if matched >= coverage * len(coded[i]):
                yield items[i][0], len(coded[i]), matched, len(tiles)
    return search


def _item_blocks(benchmark: DataFrame) -> Iterator[Broadcast]:
    """The benchmark's items as broadcast lists of bounded size."""
    items = benchmark.where("text is not null").select("item_id", "text")
    blocks = 1 + (items.agg(F.sum(F.length("text"))).first()[0] or 0) // BLOCK_CHARS
    for block in range(blocks):
        part = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block).collect()
        yield benchmark.sparkSession.sparkContext.broadcast([(r["item_id"], r["text"]) for r in part])


def _searcher(items: Broadcast, least: int, coverage: float):
    return _search(items.value, least, coverage) if items.value else lambda text: iter(())


def find_leaks(docs: DataFrame, benchmark: DataFrame, least: int = 5, coverage: float = 0.5) -> DataFrame:
    """Pairs of a document (``doc_id``, ``text``) and a benchmark item (``item_id``, ``text``) it contains."""
    def searched(items: Broadcast) -> DataFrame:
        def pairs(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            search = _searcher(items, least, coverage)
            for frame in frames:
                yield pd.DataFrame([(key, *hit) for key, text in zip(frame["doc_id"], frame["text"]) for hit in search(text)],
                                   columns=[x.split()[0] for x in LEAKS.split(", ")])
        return docs.select("doc_id", "text").mapInPandas(pairs, LEAKS)

    found = reduce(DataFrame.unionByName, map(searched, _item_blocks(benchmark)))
    return found.withColumn("coverage", F.col("matched_words") / F.col("item_words"))


def drop_leaks(docs: DataFrame, benchmark: DataFrame, least: int = 5, coverage: float = 0.5) -> DataFrame:
    """The documents that contain no benchmark item, with all their columns unchanged."""
    def without(docs: DataFrame, items: Broadcast) -> DataFrame:
        place = docs.columns.index("text")

        def clean(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            search = _searcher(items, least, coverage)
            for batch in batches:
                yield batch.filter(pa.array([next(search(x.as_py()), None) is None for x in batch.column(place)], pa.bool_()))
        return docs.mapInArrow(clean, docs.schema)

    return reduce(without, _item_blocks(benchmark), docs)


def contaminated_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """All pairs of a document and a benchmark item that it contains."""
    return find_leaks(spark.read.parquet(f"{data_dir}/documents.parquet"), spark.read.parquet(f"{data_dir}/benchmark.parquet"))
