"""Group spelling variants: words that differ by one letter, found on a distributed trie.

The trie of all words is a table of edges.  A search state is (word, position,
node, edits): how far a word has been read, and where the trie stands.

1. A word's own path costs no edits, so its first half is skipped: a single edit
   leaves the first or the last half of a word unchanged.  Both are covered, by
   a trie of the words and one of the words read backwards.
2. At each later position one edit is made: the next letter is dropped, or an edge
   with another letter is taken for it.  A missing letter is one that the other word drops.
3. The frontier then moves through the trie level by level, by joins with the
   edge table.  A level reads the largest power of two of the letters left, so
   long words need few levels, and most states end in the first.
4. States that end at a word are neighbours; they are checked on the words themselves.

Nodes are hashes of their prefixes, so a word of any length takes space in proportion to it.
All joins merge sorted rows: every table here grows with the words, and Spark, which cannot
foresee how many rows the Python tasks return, would broadcast some of them through its driver.

Defined results for odd input: null and empty texts have no words; repeated rows
count each time; an empty table gives an empty result.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from probewise.llm.common import written
from probewise.llm.shingles import mixed

HELD_WORDS = 50_000
HELD_LETTERS = 200_000
WORDS_PER_TASK = 20_000
BASE = 0x9E3779B97F4A7C15
INVERSE = pow(BASE, -1, 1 << 64)
# Latin-1 bytes: A-Z become a-z; other letters, and everything from U+00C0, stay; all else separates words.
LETTERS = bytes(b + 32 if 65 <= b <= 90 else b if 97 <= b <= 122 or b >= 0xC0 else 32 for b in range(256))


def letter_runs(text: str | None) -> list[bytes]:
    """Maximal runs of the letters A-Z, a-z and U+00C0 to U+00FF, in Latin-1 with A-Z lower-cased."""
    return (text or "").encode("latin-1", "replace").translate(LETTERS).split()


def count_words(docs: DataFrame, text: str, length: int, least: int) -> DataFrame:
    """``word`` and its occurrences ``n`` over all texts, for words of ``length`` or more letters and ``least`` or more occurrences."""
    def count(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held: Counter = Counter()

        def rows() -> Iterator[pd.DataFrame]:
            words = [w for w in held if len(w) >= length]
            for k in range(0, len(words), 10_000):
                yield pd.DataFrame({"word": [w.decode("latin-1") for w in words[k:k + 10_000]], "n": [held[w] for w in words[k:k + 10_000]]})

        for frame in frames:
            for text in frame.iloc[:, 0]:
                held.update(letter_runs(text))
                if len(held) > HELD_WORDS:
                    yield from rows()
                    held.clear()
        yield from rows()

    return docs.select(text).mapInPandas(count, "word string, n long").groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= least)


def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base, dtype=np.uint64)
    out[:1] = 1
    return np.multiply.accumulate(out)


class Spelled:
    """Words of equal length as rows of code points, with hashes of their prefixes and of any stretch."""

    def __init__(self, words: list[str], backwards: bool):
        self.words, self.backwards, self.length = words, backwards, len(words[0])
        codes = np.frombuffer("".join(words).encode("utf-32-le"), dtype=np.uint32).reshape(len(words), -1).astype(np.uint64)
        if backwards:
            codes = codes[:, ::-1]
        self.codes = codes.astype(np.int32)
        self.prefix = np.zeros((len(words), self.length + 1), dtype=np.uint64)
        np.cumsum((codes + np.uint64(1)) * _powers(BASE, self.length), axis=1, dtype=np.uint64, out=self.prefix[:, 1:])
        self.inverse = _powers(INVERSE, self.length + 1)

    def stretch(self, begin: np.ndarray, end: np.ndarray) -> np.ndarray:
        """Hashes of the letters from ``begin`` to ``end``, the same wherever they stand (words x stretches)."""
        return mixed((self.prefix[:, end] - self.prefix[:, begin]) * self.inverse[begin] + (end - begin).astype(np.uint64)).view(np.int64)

    def node(self, at: np.ndarray) -> np.ndarray:
        """The trie nodes of prefixes (words x prefixes)."""
        return mixed(self.prefix[:, at] + at.astype(np.uint64)).view(np.int64)

    def edge(self, node: np.ndarray, begin: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The key of the edge that reads the next letters from ``begin`` at ``node``, and the position behind them."""
        left = self.length - begin
        behind = begin + np.where(left > 0, 1 << np.log2(np.maximum(left, 1)).astype(np.int64), 0)
        return mixed(self.stretch(begin, behind).view(np.uint64) * np.uint64(BASE) + node.view(np.uint64) + np.uint64(self.backwards)).view(np.int64), behind

    def next_edge(self, node: np.ndarray, begin: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """As ``edge``, for one node and position of each word."""
        keys, behind = np.zeros(len(node), np.int64), np.zeros(len(node), np.int64)
        for at in np.unique(begin):
            rows = np.flatnonzero(begin == at)
            own, after = self.edge(node[:, None], np.array([at]))
            keys[rows], behind[rows] = own[rows, 0], after[0]
        return keys, behind


def _over_words(words: DataFrame, make, schema: str) -> DataFrame:
    """The rows that ``make`` returns, as columns, for words of one length read in one direction."""
    columns = [c.split()[0] for c in schema.split(", ")]

    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for length, group in frame["word"].groupby(frame["word"].str.len()):
                step = max(1, HELD_LETTERS // length)
                for k in range(0, len(group), step):
                    for backwards in (False, True):
                        spelled = Spelled(group.iloc[k:k + step].tolist(), backwards)
                        for rows in make(spelled):
                            yield pd.DataFrame({"backwards": backwards} | rows)[columns]
    return words.select("word").mapInPandas(run, schema)


def edges(words: DataFrame, most_left: int, turns: bool) -> DataFrame:
    """The trie's edges (``key`` to ``child``) for words with up to ``most_left`` letters to read.

    With ``turns``, also edges that take any ``letter`` before those of their key.
    """
    def make(s: Spelled) -> Iterator[dict]:
        at = np.arange(max((s.length - 1) // 2, s.length - most_left), s.length + 1)
        for skipped in (0, 1)[:1 + turns]:
            at = at[at + skipped <= s.length]
            keys, behind = s.edge(s.node(at), at + skipped)
            letters = s.codes[:, at].ravel() if skipped else None
            yield {"key": keys.ravel(), "letter": pd.array(letters, "Int32") if skipped else pd.array([None] * keys.size, "Int32"),
                   "child": s.node(behind).ravel()}
    return _over_words(words, make, "key long, letter int, child long").repartition("key").distinct()


def edited(words: DataFrame) -> DataFrame:
    """States after one edit on a word's own path: ``letter`` is dropped or replaced, and the edge ``key`` leads to position ``at``."""
    def make(s: Spelled) -> Iterator[dict]:
        at = np.arange((s.length - 1) // 2, s.length)
        keys, behind = s.edge(s.node(at), at + 1)
        yield {"word": np.repeat(np.array(s.words, dtype=object), len(at)), "at": np.tile(behind, len(s.words)),
               "letter": s.codes[:, at].ravel(), "key": keys.ravel()}
    return _over_words(words, make, "word string, backwards boolean, at int, letter int, key long")


def _next_edges(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """The edge that each state takes next."""
    for frame in frames:
        for (_, backwards), group in frame.groupby([frame["word"].str.len(), "backwards"]):
            for k in range(0, len(group), 1000):
                part = group.iloc[k:k + 1000]
                keys, behind = Spelled(part["word"].tolist(), bool(backwards)).next_edge(part["node"].to_numpy(), part["at"].to_numpy())
                yield part.assign(key=keys, at=behind)[["word", "backwards", "at", "key"]]


def near_words(words: DataFrame) -> DataFrame:
    """Pairs (``word``, ``near``), in both orders, of different words that differ by one inserted, dropped or replaced letter."""
    longest, count = words.agg(F.max(F.length("word")), F.count(F.lit(1))).first()
    if not count:
        return words.select("word", F.col("word").alias("near")).limit(0)
    words = words.select("word").repartition(1 + count // WORDS_PER_TASK)
    left = longest // 2 + 1
    first = edges(words, left, turns=True).withColumnRenamed("letter", "taken")
    frontier = written(edited(words).join(first.hint("merge"), "key").where("taken IS NULL OR taken <> letter")
                       .select("word", "backwards", "at", F.col("child").alias("node")), "frontier")
    done = frontier.where(F.col("at") == F.length("word"))
    while left > 1:
        left //= 2  # a level reads at least half of what is left
        moving = frontier.where(F.col("at") < F.length("word")).mapInPandas(_next_edges, "word string, backwards boolean, at int, key long")
        frontier = written(moving.join(edges(words, left, turns=False).hint("merge"), "key").select("word", "backwards", "at", F.col("child").alias("node")), "frontier")
        done = done.unionByName(frontier.where(F.col("at") == F.length("word")))

    def end(s: Spelled) -> Iterator[dict]:
        yield {"near": s.words, "node": s.node(np.array([s.length]))[:, 0]}

    found = done.join(_over_words(words, end, "near string, backwards boolean, node long").hint("merge"), ["backwards", "node"]) \
        .where("word <> near").select("word", "near").distinct().where(F.levenshtein("word", "near", 1) == 1)
    found = written(found, "near")
    return found.unionByName(found.where(F.length("word") > F.length("near")).select(F.col("near").alias("word"), F.col("word").alias("near")))


def group_variants(docs: DataFrame, text: str = "text", length: int = 5, least: int = 3, ratio: int = 2) -> DataFrame:
    """Per word: its occurrences ``n``, neighbours ``n_near``, its ``form`` with ``form_n``, and the ``root`` of its group.

    A word's form is its most frequent neighbour, if that occurs at least
    ``ratio`` times as often; the root is reached by following forms to the last.
    """
    words = written(count_words(docs, text, length, least), "words")
    near = near_words(words).join(words.select(F.col("word").alias("near"), F.col("n").alias("near_n")).hint("merge"), "near")
    best = near.groupBy("word").agg(F.count(F.lit(1)).alias("n_near"), F.min(F.struct(-F.col("near_n"), "near")).alias("best"))
    formed = written(words.join(best.hint("merge"), "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"),
        F.when(-F.col("best.col1") >= ratio * F.col("n"), F.struct(F.col("best.near").alias("form"), (-F.col("best.col1")).alias("n"))).alias("best"))
        .select("word", F.col("best.form").alias("form"), "n", "n_near", F.col("best.n").alias("form_n")), "forms")
    # Occurrences grow along a chain of forms, so it ends; each round doubles the length that is covered.
    roots = formed.select("word", F.coalesce("form", "word").alias("root"))
    while True:
        onward = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        roots = written(roots.join(onward.hint("merge"), "root").select("word", F.col("next").alias("root"), (F.col("next") != F.col("root")).alias("moved")), "roots")
        if not roots.where("moved").take(1):
            break
        roots = roots.drop("moved")
    return formed.join(roots.select("word", "root").hint("merge"), "word").select("word", "form", "root", "n", "n_near", "form_n")
