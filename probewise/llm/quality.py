"""Quality rules with risk-controlled cutoffs.

Each text gets a few measures of how much it looks like junk.  Fixed base rules
reject very short and very repetitive texts.  Beyond them, cutoffs on the
measures are chosen per language from labelled documents.  Good documents
propose nested sets of cutoffs, from lenient to strict, and good documents that
had no part in the proposal test them.  Each language has two proposals: one
from the largest other language, tested on all of its own good documents, which
serves languages with few labels; and one from half of its own, tested on the
other half, which serves languages unlike the others.  A set is admitted only if
an exact binomial bound shows that it rejects no more than ``risk`` of the good
documents.  Sets are tested in order until one fails, and the error level is
divided by the number of proposals, so all admitted sets hold together with the
stated confidence.  With four languages, a language needs 252 good documents.

Defined results for odd input: a null text has no words and fails the base
rules; a language (null counts as one) with too few labels to prove anything
gets no cutoffs; a document labelled more than once counts as good only if all
its labels say so; repeated rows are judged alike; an empty table gives an
empty result.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from probewise.llm.common import SPACES, bind, free_name, words_of, written

# Proposed sets of cutoffs, lenient to strict: multiples of the largest value among good tuning documents,
# then values that a given share of these documents exceeds.
BEYOND = (2.0, 1.5, 1.2)
LEVELS = (0.0, 0.0002, 0.0005, 0.001, 0.002, 0.005, 0.01)
SETS = len(BEYOND) + len(LEVELS)
MEASURES = ("symbols", "dup_lines", "repeats", "capitals", "exclamations", "long_words")


def _repeated_words(words: Column) -> Column:
    """Words inside three-word windows that occur at least twice in the text."""
    windows = F.when(F.size(words) >= 3, F.transform(
        F.sequence(F.lit(0), F.size(words) - 3),
        lambda i: F.struct(F.xxhash64(F.get(words, i), F.get(words, i + 1), F.get(words, i + 2)).alias("h"),
                           i.alias("i"))))

    def covered(starts: Column) -> Column:
        steps = F.transform(starts, lambda s, k: F.least(F.lit(3), F.coalesce(F.get(starts, k + 1) - s, F.lit(3))))
        return F.aggregate(steps, F.lit(0), lambda a, x: a + x)

    def starts_of_repeats(ordered: Column) -> Column:
        same = F.filter(ordered, lambda x, k: F.coalesce(x["h"] == F.get(ordered, k - 1)["h"], F.lit(False))
                        | F.coalesce(x["h"] == F.get(ordered, k + 1)["h"], F.lit(False)))
        return F.sort_array(F.transform(same, lambda x: x["i"]))

    return F.coalesce(bind(F.sort_array(windows), lambda o: bind(starts_of_repeats(o), covered)), F.lit(0))


def measures(text: Column) -> Column:
    """One struct with the counts of a text and its junk measures (larger is worse)."""
    text = F.coalesce(text, F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda line: F.trim(line, F.lit(SPACES)) != "")
    counts = F.struct(
        bind(words_of(text), lambda w: F.struct(F.size(w).alias("n_words"), _repeated_words(w).alias("n_repeat_words")))
        .alias("w"),
        F.length(F.translate(text, SPACES, "")).alias("word_chars"),
        (F.length(text) - F.length(F.translate(text, "#*$%&|<>", ""))).alias("n_symbols"),
        bind(lines, lambda x: F.struct((F.size(x) - F.size(F.array_distinct(x))).alias("dup"), F.size(x).alias("all")))
        .alias("lines"),
        (F.length(text) - F.length(F.regexp_replace(text, r"\p{Lu}+", ""))).alias("capitals"),
        (F.length(text) - F.length(F.translate(text, "!", ""))).alias("exclamations"))

    def named(c: Column) -> Column:
        words = F.greatest(c["w"]["n_words"], F.lit(1)).cast("double")
        chars = F.greatest(c["word_chars"], F.lit(1)).cast("double")
        return F.struct(
            c["w"]["n_words"].cast("long").alias("n_words"), c["word_chars"].cast("long").alias("word_chars"),
            c["n_symbols"].cast("long").alias("n_symbols"), c["lines"]["dup"].cast("long").alias("n_dup_lines"),
            c["w"]["n_repeat_words"].cast("long").alias("n_repeat_words"),
            (c["n_symbols"] / chars).alias("symbols"),
            (c["lines"]["dup"] / F.greatest(c["lines"]["all"], F.lit(1))).alias("dup_lines"),
            (c["w"]["n_repeat_words"] / words).alias("repeats"), (c["capitals"] / chars).alias("capitals"),
            (c["exclamations"] / words).alias("exclamations"), (chars / words).alias("long_words"))

    return bind(counts, named)


def base_failed(m: Column) -> Column:
    """The fixed rules: fewer than 50 words, or over half of the words in repeated three-word windows."""
    return (m["n_words"] < 50) | (100 * m["n_repeat_words"] > 50 * m["n_words"])


def _binomial_tail(n: Column, k: Column, p: float) -> Column:
    """P(Binomial(n, p) <= k), summed term by term in logarithms; 1 where k >= n."""
    odds = math.log(p) - math.log1p(-p)
    first = n * F.lit(math.log1p(-p))
    grown = F.aggregate(
        F.sequence(F.lit(0).cast("long"), k),
        F.struct(first.alias("log"), F.lit(0.0).alias("sum")),
        lambda a, i: F.struct((a["log"] + F.log((n - i) / (i + 1.0)) + odds).alias("log"),
                              (a["sum"] + F.exp(a["log"])).alias("sum")),
        lambda a: a["sum"])
    return F.when(k >= n, F.lit(1.0)).otherwise(grown)


def select_cutoffs(labelled: DataFrame, risk: float = 0.02, alpha: float = 0.05) -> DataFrame:
    """Per stratum, the admitted set of cutoffs that rejects most bad documents.

    ``labelled`` has ``id``, ``stratum``, ``m`` (measures) and ``good``.  The
    result has ``stratum`` and ``cutoffs`` (one per measure); a stratum in which
    no admitted set rejects any bad document is left out.
    """
    half = F.pmod(F.xxhash64("id"), F.lit(2))
    shares = F.array(*[F.lit(1 - x) for x in LEVELS])

    def proposed(used: Column) -> Column:
        values = {x: F.when(used, F.col("m")[x]) for x in MEASURES}
        return F.struct(*[F.concat(F.array(*[F.max(v) * k for k in BEYOND]),
                                   F.percentile_approx(v, shares, F.lit(20000))).alias(x) for x, v in values.items()])

    proposals = written(labelled.where("good").groupBy("stratum").agg(
        F.count(F.lit(1)).alias("n"), proposed(half == 0).alias("half"), proposed(F.lit(True)).alias("whole")), "proposals")
    largest = [r.stratum for r in proposals.orderBy(F.desc("n"), "stratum").select("stratum").limit(2).collect()]
    first, second = (F.lit(x).cast("string") for x in [*largest, None, None][:2])
    lent = proposals.select("stratum", F.when(F.col("stratum") == first, second).otherwise(first).alias("lender")) \
        .join(proposals.select(F.col("stratum").alias("lender"), "whole.*"), "lender")
    tuned = written(
        proposals.where(f"half.{MEASURES[0]} is not null").select("stratum", F.lit(True).alias("own"), "half.*")
        .unionByName(lent.select("stratum", F.lit(False).alias("own"), *MEASURES)), "cutoffs")
    tests = max(tuned.count(), 1)
    hit = [F.exists(F.array(*[F.col("m")[x] > F.col(x)[k] for x in MEASURES]), lambda x: x) for k in range(SETS)]
    held = labelled.join(tuned, "stratum").where(~F.col("good") | ~F.col("own") | (half == 1))
    tested = held.groupBy("stratum", "own").agg(
        F.count_if("good").alias("n"),
        F.array(*[F.count_if(F.col("good") & h) for h in hit]).alias("lost"),
        F.array(*[F.count_if(~F.col("good") & h) for h in hit]).alias("caught"))
    passed = F.transform("lost", lambda k: _binomial_tail(F.col("n"), k, risk) <= alpha / tests)
    first_failed = F.coalesce(F.nullif(F.array_position(passed, False), F.lit(0)), F.lit(SETS + 1))
    admitted = F.slice("caught", F.lit(1), (first_failed - 1).cast("int"))
    chosen = tested.withColumn("best", F.array_max(admitted)).where(F.col("best") > 0) \
        .withColumn("level", F.array_position("caught", F.col("best")).cast("int")) \
        .groupBy("stratum").agg(F.max(F.struct("best", "own", "level")).alias("c")).select("stratum", "c.own", "c.level")
    return tuned.join(chosen, ["stratum", "own"]).select(
        "stratum", F.array(*[F.element_at(x, F.col("level")) for x in MEASURES]).alias("cutoffs"))


def _judged(docs: DataFrame, labels: DataFrame, doc_id: str, lang: str, m: str, kept: str) -> DataFrame:
    """Add ``kept`` to documents that carry their measures in column ``m``."""
    marks = labels.groupBy(F.col("doc_id").alias("id")).agg((F.min("quality") > 0).alias("good"))
    stratum = F.coalesce(F.col(lang).cast("string"), F.lit(""))
    labelled = docs.where(~base_failed(F.col(m))) \
        .select(F.col(doc_id).alias("id"), stratum.alias("stratum"), F.col(m).alias("m")) \
        .join(marks.where("good is not null"), "id")
    key, cut = free_name(docs.columns, "_stratum"), free_name(docs.columns, "_cutoffs")
    # Written, so that Spark knows how small it is and need not shuffle documents by language.
    cutoffs = written(select_cutoffs(labelled).select(F.col("stratum").alias(key), F.col("cutoffs").alias(cut)), "chosen")
    over = F.exists(F.array(*[F.col(m)[x] > F.col(cut)[k] for k, x in enumerate(MEASURES)]), lambda x: x)
    return docs.withColumn(key, stratum).join(cutoffs, key, "left") \
        .withColumn(kept, ~base_failed(F.col(m)) & ~F.coalesce(over, F.lit(False))).drop(key, cut)


def quality_report(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Every document's counts, whether it fails the base rules, and whether it is kept."""
    measured = written(docs.select("doc_id", "lang", measures(F.col("text")).alias("m")), "measures")
    return _judged(measured, labels, "doc_id", "lang", "m", "kept").select(
        "doc_id", *[f"m.{x}" for x in ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")],
        base_failed(F.col("m")).alias("base_failed"), "kept")


def keep_good(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The documents that pass the rules, with all their columns unchanged."""
    m, kept = free_name(docs.columns, "_measures"), free_name(docs.columns, "_kept")
    measured = written(docs.withColumn(m, measures(F.col("text"))), "measures")
    return _judged(measured, labels, "doc_id", "lang", m, kept).where(F.col(kept)).select(*docs.columns)


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Judge every document of ``documents``, with cutoffs learned from ``labels``."""
    return quality_report(spark.read.parquet(f"{data_dir}/documents.parquet"),
                          spark.read.parquet(f"{data_dir}/labels.parquet"))
