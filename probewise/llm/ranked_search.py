"""Ranked lexical search with an index stratified by document length.

Scores depend on a document's length only through its normaliser m, a whole
number.  Documents of equal m form a stratum, and a stratum's postings are kept
by term frequency, so an impact is computed once per frequency, not per posting.
The highest impact of each term in a stratum bounds every score in it: strata are
visited in descending order of their bounds, and skipped for the queries whose
``k`` best documents already score higher.

1. Each document is counted once: its terms, and the frequency of those that queries use.
2. Corpus statistics (documents, terms, documents per query term) are summed over all documents.
3. Counted documents are range-partitioned by m, so a task holds whole strata or, of a
   large stratum, a part.  It returns its best documents per query.
4. The best of these are the result.

Queries are taken in blocks of at most ``BLOCK_TERMS`` different terms, each
block against all documents.

Defined results for odd input: a null or empty text has no terms and is never
found; rows without a key count in the statistics but are not returned; repeated
documents are ranked each on its own, repeated queries each get their result; a
query without terms, or an empty table, gives no rows.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from probewise.llm.common import written

BLOCK_TERMS = 20_000
LOT_DOCUMENTS, LOT_POSTINGS = 50_000, 20_000_000
SCORED_CELLS = 4_000_000
# Letters, digits and everything beyond ASCII make up terms; A-Z become a-z, all else separates.
FOLD = bytes(ord(chr(b).lower()) if b >= 128 or chr(b).isalnum() else 32 for b in range(128)) + bytes(range(128, 256))


def terms(text: str | None) -> list[bytes]:
    """The terms of a text, in order, in UTF-8."""
    return (text or "").encode("utf-8", "surrogatepass").translate(FOLD).split()


def query_blocks(queries: list[tuple]) -> Iterator[tuple[list, dict[bytes, int], np.ndarray]]:
    """Query keys, the number of every term, and a matrix (terms x queries) of how often a query holds a term."""
    counts = [Counter(terms(t)) for _, t in queries]
    begin = 0
    while begin < len(counts):
        numbers: dict[bytes, int] = {}
        end = begin
        while end < len(counts) and (end == begin or len(numbers.keys() | counts[end].keys()) <= BLOCK_TERMS):
            for term in counts[end]:
                numbers.setdefault(term, len(numbers))
            end += 1
        matrix = np.zeros((len(numbers), end - begin))
        for column, count in enumerate(counts[begin:end]):
            matrix[[numbers[t] for t in count], column] = [*count.values()]
        if numbers:
            yield [key for key, _ in queries[begin:end]], numbers, matrix
        begin = end


def count_terms(docs: DataFrame, numbers: dict[bytes, int]) -> DataFrame:
    """Per document with a term: its number of terms, and numbers and frequencies of the given ones."""
    shared = docs.sparkSession.sparkContext.broadcast(numbers)

    def count(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        known = shared.value
        for frame in frames:
            rows = []
            for key, text in zip(frame["id"], frame["text"]):
                found = terms(text)
                if found:
                    held = {known[t]: n for t, n in Counter(found).items() if t in known}
                    rows.append((key, len(found), np.fromiter(held.keys(), np.int32, len(held)), np.fromiter(held.values(), np.int32, len(held))))
            yield pd.DataFrame(rows, columns=["id", "n", "terms", "tfs"])

    return docs.select(F.col("id").cast("string"), "text").mapInPandas(count, "id string, n long, terms array<int>, tfs array<int>") \
        .withColumn("id", F.col("id").cast("long"))


class Stratum:
    """Documents of one normaliser, with postings ordered by term and frequency."""

    def __init__(self, m: int, docs: np.ndarray, frame_terms: list, frame_tfs: list, weights: np.ndarray):
        self.docs = docs
        owner = np.repeat(np.arange(len(docs)), [len(t) for t in frame_terms])
        term, tf = np.concatenate(frame_terms), np.concatenate(frame_tfs).astype(np.int64)
        order = np.lexsort((tf, term))
        self.owner, self.term, tf = owner[order], term[order], tf[order]
        frequencies, which = np.unique(tf, return_inverse=True)
        by_frequency = 1_000_000_000 * frequencies // (1000 * frequencies + 8 * m)
        self.impact = by_frequency[which] * weights[self.term]
        last = np.flatnonzero(np.diff(self.term, append=-1))  # a term's highest frequency comes last
        self.highest = self.term[last], self.impact[last]

    def bounds(self, queries: np.ndarray) -> np.ndarray:
        """The highest score that any document here can reach, per query."""
        held, impact = self.highest
        return impact @ queries[held]

    def scores(self, queries: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Documents and their scores (documents x queries), in parts of bounded size.  All sums are exact in doubles."""
        held = self.highest[0]
        column = np.searchsorted(held, self.term)
        step = max(1, SCORED_CELLS // max(len(held), 1))
        for begin in range(0, len(self.docs), step):
            part = (self.owner >= begin) & (self.owner < begin + step)
            impacts = np.zeros((min(step, len(self.docs) - begin), len(held)))
            impacts[self.owner[part] - begin, column[part]] = self.impact[part]
            yield self.docs[begin:begin + step], impacts @ queries[held]


def best_of(strata: list[Stratum], queries: np.ndarray, k: int) -> list[tuple[np.ndarray, np.ndarray]]:
    """Per query the ``k`` best (documents, scores) of some strata; equal scores by ascending key."""
    best = [(np.zeros(0, dtype=np.int64), np.zeros(0)) for _ in range(queries.shape[1])]
    least = np.full(queries.shape[1], 1.0)  # only scores above 0 count, and scores are whole numbers
    bounds = [s.bounds(queries) for s in strata]
    for at in sorted(range(len(strata)), key=lambda i: -bounds[i].sum()):
        wanted = np.flatnonzero(bounds[at] >= least)
        if not len(wanted):
            continue
        for docs, scores in strata[at].scores(queries[:, wanted]):
            for column in np.flatnonzero(scores.max(axis=0) >= least[wanted]):
                query, own = wanted[column], scores[:, column]
                high = own >= least[query]
                keys, values = np.concatenate([best[query][0], docs[high]]), np.concatenate([best[query][1], own[high]])
                order = np.lexsort((keys, -values))[:k]
                best[query] = keys[order], values[order]
                if len(order) == k:
                    least[query] = values[order[-1]]
    return best


def search(docs: DataFrame, queries: DataFrame, k: int = 10) -> DataFrame:
    """``id`` of the query, ``rank``, ``doc_id`` and ``score`` of its ``k`` best documents.

    Both tables have the columns ``id`` and ``text``.  The queries are a stated
    set that the driver reads; the documents can be any number.
    """
    spark = docs.sparkSession
    results = []
    for keys, numbers, matrix in query_blocks(queries.select("id", "text").collect()):
        counted = written(count_terms(docs, numbers), "counted")
        n_docs, n_terms = counted.agg(F.count(F.lit(1)), F.sum("n")).first()
        if not n_docs:
            continue
        # One row per query term comes back, at most BLOCK_TERMS.
        holding = counted.select(F.explode("terms").alias("term")).groupBy("term").count().toPandas()
        df = np.zeros(len(numbers), dtype=np.int64)
        df[holding["term"]] = holding["count"]
        weights = np.floor(1000 * np.log((2 * n_docs + 2) / (2 * df + 1))).astype(np.int64)
        shared = spark.sparkContext.broadcast((matrix, weights))

        def visit(frames: Iterator[pd.DataFrame], shared=shared) -> Iterator[pd.DataFrame]:
            matrix, weights = shared.value
            strata: list[Stratum] = []
            size = [0, 0]

            def found() -> pd.DataFrame:
                best = best_of(strata, matrix, k)
                return pd.DataFrame({"query": np.repeat(np.arange(len(best)), [len(d) for d, _ in best]),
                                     "doc_id": np.concatenate([d for d, _ in best]),
                                     "score": np.concatenate([s for _, s in best]).astype(np.int64)})

            for frame in frames:
                for m, group in frame.groupby("m"):
                    strata.append(Stratum(int(m), group["id"].to_numpy(), [*group["terms"]], [*group["tfs"]], weights))
                    size = [size[0] + len(group), size[1] + len(strata[-1].term)]
                    if size[0] > LOT_DOCUMENTS or size[1] > LOT_POSTINGS:
                        yield found()
                        strata, size = [], [0, 0]
            if strata:
                yield found()

        m = F.lit(25) + F.expr(f"(75 * n * {n_docs}L) div {n_terms}L")
        best = counted.where("id IS NOT NULL AND size(terms) > 0").withColumn("m", m.cast("long")) \
            .repartitionByRange("m", "id").sortWithinPartitions("m", "id").select("m", "id", "terms", "tfs") \
            .mapInPandas(visit, "query int, doc_id long, score long")
        place = F.row_number().over(Window.partitionBy("query").orderBy(F.desc("score"), "doc_id"))
        names = spark.createDataFrame([*enumerate(keys)], f"query int, id {queries.schema['id'].dataType.simpleString()}")
        results.append(best.withColumn("rank", place).where(F.col("rank") <= k).join(F.broadcast(names), "query")
                       .select("id", "rank", "doc_id", "score"))
    if not results:
        return queries.select("id", F.lit(0).alias("rank"), F.lit(0).cast("long").alias("doc_id"), F.lit(0).cast("long").alias("score")).limit(0)
    out = results[0]
    for more in results[1:]:
        out = out.unionByName(more)
    return out


def rank_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten best ``documents`` for each ``benchmark`` item."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select(F.col("doc_id").alias("id"), "text")
    items = spark.read.parquet(f"{data_dir}/benchmark.parquet").select(F.col("item_id").alias("id"), "text")
    return search(docs, items).withColumnRenamed("id", "item_id")
