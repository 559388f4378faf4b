"""Remove passages that repeat earlier text, word for word, anywhere in the corpus.

A passage is a repeat if it holds a window of ``size`` words that also starts
earlier: in a document with a smaller key, or further up in the same one.

1. Anchors: each document is indexed by its non-overlapping blocks of ``size``
   / 2 words and probed with every rolling window of that length.  Any repeated
   window holds a whole block of its other place, so what no probe hits is new.
2. Extension: the full windows around the hits are compared by 64-bit hashes within
   ranges of a second hash, and their union is the maximal repeats.

Windows travel as compressed arrays, one row per batch of documents and hash
range, and the answers as one row per hash range and lot of documents.  A row
names only the documents of its own windows, so what is sent grows with the
windows, however many ranges there are.  Equal windows of a batch are merged
before they are sent, so a passage that a third of all documents share arrives once per batch.

Defined results for odd input: a null or empty text has no words; texts shorter
than a window lose nothing, nor do rows without a key; rows that share a key count as one document; an
empty table gives an empty result.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from probewise.llm.common import words_of, written
from probewise.llm.shingles import mixed, window_hashes, word_hashes

BATCH_WORDS = 1_000_000
CHARS_PER_RANGE = 12_000_000
PACKET = "range int, n_docs int, n int, ids binary, counts binary, starts binary, keys binary"
FOUND = "lot int, n int, ids binary, starts binary"


def _packed(values: np.ndarray) -> bytes:
    return pa.compress(values.tobytes(), codec="zstd", asbytes=True)


def _unpacked(data: bytes, n: int, kind) -> np.ndarray:
    return np.frombuffer(pa.decompress(data, n * np.dtype(kind).itemsize, codec="zstd", asbytes=True), dtype=kind)


def _batches(frames: Iterator[pd.DataFrame]) -> Iterator[tuple[np.ndarray, list[np.ndarray], list]]:
    """Documents in batches of bounded size, ordered by key: keys, word hashes, and starts found before."""
    held: dict = {}
    words = 0
    for frame in frames:
        hits = frame["hits"] if "hits" in frame else [None] * len(frame)
        for key, text, hit in zip(frame["id"], frame["text"], hits):
            held[key] = (word_hashes(text), hit)
            words += len(held[key][0])
            if words >= BATCH_WORDS:
                keys = sorted(held)
                yield np.array(keys, dtype=np.int64), [held[k][0] for k in keys], [held[k][1] for k in keys]
                held, words = {}, 0
    if held:
        keys = sorted(held)
        yield np.array(keys, dtype=np.int64), [held[k][0] for k in keys], [held[k][1] for k in keys]


def _packets(ids: np.ndarray, ends: np.ndarray, places: np.ndarray, ranges: np.ndarray, keys) -> Iterator[tuple]:
    """One row for each range, with the windows (by document and start) and keys that belong to it."""
    doc = np.searchsorted(ends, places, side="right")
    starts = (places - np.concatenate([[0], ends[:-1]]).astype(np.int64)[doc]).astype(np.uint32)
    order = np.argsort(ranges, kind="stable")
    for part in np.split(order, np.flatnonzero(np.diff(ranges[order])) + 1):
        if len(part):
            docs, counts = np.unique(doc[part], return_counts=True)
            steps = np.diff(starts[part], prepend=np.uint32(0))  # modulo 2^32, as is their sum
            yield (int(ranges[part[0]]), len(docs), len(part), _packed(ids[docs]), _packed(counts.astype(np.uint32)), _packed(steps),
                   b"" if keys is None else keys[part].tobytes())


def _frame(rows: list[tuple], schema: str) -> pd.DataFrame:
    return pd.DataFrame(rows, columns=[x.split()[0] for x in schema.split(", ")])


def _joined(ids: np.ndarray, words: list[np.ndarray], size: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """All words of a batch in a row, where each document ends, and which windows lie in one document."""
    flat, ends = np.concatenate(words), np.cumsum([len(w) for w in words]).astype(np.uint32)
    whole = np.ones(max(len(flat) - size + 1, 0), dtype=bool)
    for end in ends[:-1].tolist():
        whole[max(end - size + 1, 0):end] = False
    return flat, ends, whole


def _anchor_packets(size: int, ranges: int):
    half = size // 2

    def make(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for ids, words, _ in _batches(frames):
            flat, ends, whole = _joined(ids, words, half)
            places = np.flatnonzero(whole)
            if not len(places):
                continue
            begins = np.concatenate([[0], ends[:-1]]).astype(np.int64)
            inside = places - np.repeat(begins, np.diff(ends, prepend=0).astype(np.int64))[places]
            # The lowest bit puts blocks of the index before other windows of equal words.
            keys = (window_hashes(flat, half)[places] | np.uint64(1)) - (inside % half == 0).astype(np.uint64)
            order = np.argsort(keys)
            same = np.diff(keys[order] >> np.uint64(1)) == 0
            new = np.concatenate([[True], ~same])
            again = np.sort(order[np.concatenate([[False], same]) | np.concatenate([same, [False]])])
            sent = np.sort(order[new])
            rows = [*_packets(ids, ends, places[sent], (keys[sent] >> np.uint64(33)) % np.uint64(ranges),
                              (keys[sent] >> np.uint64(1)).astype(np.uint32))]
            if len(again):
                rows += _packets(ids, ends, places[again], np.full(len(again), int(ids[0]) % ranges), None)
            yield _frame(rows, PACKET)
    return make


def _window_packets(size: int, ranges: int):
    half = size // 2

    def make(docs: pd.DataFrame, found: pd.DataFrame) -> pd.DataFrame:
        starts, rows = _by_document(found), []
        docs = docs[docs["id"].isin(starts.keys())]
        for ids, words, hits in _batches(iter([docs.assign(hits=[starts[x] for x in docs["id"]])])):
            flat, ends, whole = _joined(ids, words, size)
            if not len(whole):
                continue
            hit = np.zeros(len(flat) + size, dtype=np.int64)
            for begin, x in zip([0, *ends[:-1].tolist()], hits):
                hit[begin + x] = 1
            seen = np.concatenate([[0], np.cumsum(hit)])
            at = np.arange(len(whole))
            places = np.flatnonzero(whole & (seen[at + size - half + 1] > seen[at]))
            if not len(places):
                continue
            keys = window_hashes(flat, size)[places]
            order = np.argsort(keys, kind="stable")
            new = np.concatenate([[True], np.diff(keys[order]) != 0])
            sent, again = np.sort(order[new]), np.sort(order[~new])
            other = window_hashes(mixed(flat), size)[places[sent]]  # a second hash, so that ranges add to the key
            rows += _packets(ids, ends, places[sent], (other >> np.uint64(33)) % np.uint64(ranges), keys[sent])
            if len(again):
                rows += _packets(ids, ends, places[again], np.full(len(again), int(ids[0]) % ranges), None)
        return _frame(rows, PACKET)
    return make


def _found(ids: np.ndarray, starts: np.ndarray, lots: int) -> Iterator[tuple]:
    """Starts by lot of documents; the lot is the checksum of the key's digits, which Spark computes alike."""
    if len(ids):
        docs, which = np.unique(ids, return_inverse=True)
        lot = np.array([zlib.crc32(str(x).encode()) % lots for x in docs.tolist()])[which]
        order = np.lexsort((starts, ids, lot))
        for part in np.split(order, np.flatnonzero(np.diff(lot[order])) + 1):
            yield int(lot[part[0]]), len(part), _packed(ids[part]), _packed(starts[part].astype(np.uint32))


def _by_document(found: pd.DataFrame) -> dict[int, np.ndarray]:
    """The starts found in each document of a lot."""
    if not len(found):
        return {}
    ids = np.concatenate([_unpacked(x, n, np.int64) for x, n in zip(found["ids"], found["n"])])
    starts = np.concatenate([_unpacked(x, n, np.uint32) for x, n in zip(found["starts"], found["n"])]).astype(np.int64)
    order = np.argsort(ids, kind="stable")
    docs, first = np.unique(ids[order], return_index=True)
    return dict(zip(docs.tolist(), np.split(starts[order], first[1:])))


def _judged(kind, repeats, lots: int):
    """A function for the packets of one range: decodes them and returns the starts that ``repeats`` selects."""
    def judge(frame: pd.DataFrame) -> pd.DataFrame:
        rows, ids, starts, keys = [], [], [], []
        for p in frame.itertuples(index=False):
            docs = np.repeat(_unpacked(p.ids, p.n_docs, np.int64), _unpacked(p.counts, p.n_docs, np.uint32))
            start = np.cumsum(_unpacked(p.starts, p.n, np.uint32), dtype=np.uint32)
            if len(p.keys):
                ids.append(docs)
                starts.append(start)
                keys.append(np.frombuffer(p.keys, dtype=kind))
            else:
                rows += _found(docs, start, lots)
        if keys:
            ids, starts = np.concatenate(ids), np.concatenate(starts)
            chosen = repeats(np.concatenate(keys), ids, starts)
            rows += _found(ids[chosen], starts[chosen], lots)
        return _frame(rows, FOUND)
    return judge


def _anchored(half: int):
    def choose(keys: np.ndarray, ids: np.ndarray, starts: np.ndarray) -> np.ndarray:
        order = np.argsort(keys)
        group = np.concatenate([[0], np.cumsum(np.diff(keys[order]) != 0)])
        blocks = np.bincount(group, weights=starts[order] % half == 0)
        return order[(np.bincount(group)[group] > 1) & (blocks[group] > 0)]
    return choose


def _later(keys: np.ndarray, ids: np.ndarray, starts: np.ndarray) -> np.ndarray:
    order = np.lexsort((starts, ids, keys))
    new = np.concatenate([[True], np.diff(keys[order]) != 0])
    first = order[np.flatnonzero(new)[np.cumsum(new) - 1]]
    return order[(ids[order] != ids[first]) | (starts[order] != starts[first])]


def _cleaned(size: int):
    def clean(docs: pd.DataFrame, found: pd.DataFrame) -> pd.DataFrame:
        starts, rows = _by_document(found), []
        for key, text in zip(docs["id"], docs["text"]):
            words = kept = (text or "").encode("utf-8", "surrogatepass").split()
            if key in starts:
                at = starts[key][starts[key] + size <= len(words)]
                marks = np.zeros(len(words) + 1, dtype=np.int64)
                np.add.at(marks, at, 1)
                np.add.at(marks, at + size, -1)
                kept = [w for w, gone in zip(words, (np.cumsum(marks)[:-1] > 0).tolist()) if not gone]
            rows.append((key, len(words), len(words) - len(kept), b" ".join(kept).decode("utf-8", "replace")))
        return pd.DataFrame(rows, columns=["id", "n_words", "n_removed", "kept"])
    return clean


def remove_repeats(docs: DataFrame, key: str, text: str, size: int = 20) -> DataFrame:
    """``id``, ``n_words``, ``n_removed`` and ``kept`` (the words left, joined by one space) per document."""
    every = docs.select(F.col(key).alias("id"), F.col(text).alias("text"))
    texts = every.where("id IS NOT NULL")
    keyless = every.where("id IS NULL").withColumn("words", words_of(F.col("text"))).select(
        F.lit(None).cast("long").alias("id"), F.size("words").cast("long").alias("n_words"), F.lit(0).cast("long").alias("n_removed"),
        F.array_join("words", " ").alias("kept"))
    ranges = 1 + (texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // CHARS_PER_RANGE

    lots = texts.withColumn("lot", F.pmod(F.crc32(F.col("id").cast("string")), F.lit(ranges)).cast("int"))

    def judged(packets: DataFrame, kind, repeats, name: str) -> DataFrame:
        return written(packets.repartition(ranges, "range").groupBy("range").applyInPandas(
            _judged(kind, repeats, ranges), FOUND), name)

    def with_texts(found: DataFrame, use, schema: str) -> DataFrame:
        return lots.groupBy("lot").cogroup(found.groupBy("lot")).applyInPandas(use, schema)

    anchors = judged(texts.mapInPandas(_anchor_packets(size, ranges), PACKET), np.uint32, _anchored(size // 2), "anchors")
    repeats = judged(with_texts(anchors, _window_packets(size, ranges), PACKET), np.uint64, _later, "repeats")
    return with_texts(repeats, _cleaned(size), "id long, n_words long, n_removed long, kept string").unionByName(keyless)


def remove_repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of every document after removing passages of 20 or more words that stand earlier."""
    left = remove_repeats(spark.read.parquet(f"{data_dir}/documents.parquet"), "doc_id", "text")
    return left.select(F.col("id").alias("doc_id"), "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))
