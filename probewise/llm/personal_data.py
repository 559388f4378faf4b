"""Personal data in texts: e-mail and IP addresses, payment card and phone numbers.

Fixed patterns with checks (number ranges, digit counts, the Luhn sum) find the
base spans.  Wider patterns propose further candidates, such as a card number
that follows a phone number directly.  Three labelers vote on every candidate:
its exact format, a gazetteer (known domain endings, card issuers, calling
codes) and the words before it.  Expectation-maximisation estimates from the
votes over the whole corpus how reliable each labeler is and so how likely each
candidate is personal data.  A logistic regression on the form of a span and the
words around it learns these probabilities from a fixed sample of at most
``TRAINING_SPANS`` base and as many other spans, and decides about the
candidates.  Only counts per combination of votes and the weights of the
regression reach the Spark driver, at most a few thousand numbers at any corpus size.

Defined results for odd input: a null or empty text has no spans; repeated rows
get the same spans; without any candidates the base spans are all there is;
the time a text takes grows with its length, however many matches it has.
Offsets are code points, ends exclusive.
"""

from __future__ import annotations

import math

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import CountVectorizer
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from probewise.llm.common import bind, written

KINDS = ("email", "ip", "card", "phone")
TRAINING_SPANS = 10_000
MARKS = 4096  # numbers that features are hashed to
# A match may start only where no character of its first run precedes it, or where the last match ended (\G).
BASE = {
    "email": r"(?:(?<![A-Za-z0-9._%+-])|\G)[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?:(?<![0-9])|\G)[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
WIDE = {
    "email": r"(?:(?<![A-Za-z0-9._%+-])|\G)[A-Za-z0-9._%+-]++ ?[(\[](?:at|AT)[)\]] ?[A-Za-z0-9-]++"
             r"(?: ?(?:\.|[(\[](?:dot|DOT)[)\]]) ?[A-Za-z0-9-]++)++",
    "card": r"(?<![0-9])(?:[0-9]{13,19}|[0-9]{4}[\x20-][0-9]{4}[\x20-][0-9]{4}[\x20-][0-9]{4})(?![0-9])",
    "phone": r"(?<![0-9])(?:\+[0-9]{1,3}[\x20.-]?)?(?:\([0-9]{3}\)\x20?|[0-9]{3}[\x20.-])[0-9]{3}[\x20.-][0-9]{4}(?![0-9])",
}
# What every match of a pattern contains; texts without it skip the costly search.
NEEDS = {"email": "@", "ip": r"[0-9]\.[0-9]", "card": "[0-9]", "phone": r"\+[0-9]"}
WIDE_NEEDS = {"email": r"(?:at|AT)[)\]]", "card": "[0-9]{4}", "phone": "[0-9]{4}"}
CUES = r"(?i)(?:mail|contact|phone|tel|call|fax|mobile|card|visa|pay|ip|address|host)[^\p{L}0-9]*$"
COUNTER_CUES = r"(?i)(?:version|licen[cs]e|isbn|order|serial|build|section|no)[^\p{L}0-9]*$"
GAZETTEER = {
    "email": r"(?i)(?:com|org|net|edu|gov|io|de|fr|es|uk|eu|info)$",
    "ip": r"^(?!0)",
    "card": r"^(?:4|5[1-5]|2[2-7]|3[47]|6)",
    "phone": r"^(?:\+[1-9]|\(?[2-9])",
}


def _valid(kind: str, hit: Column) -> Column:
    digits = F.regexp_replace(hit, "[^0-9]", "")
    if kind == "ip":
        return hit.rlike(r"^0*(?:25[0-5]|2[0-4]\d|1?\d?\d)(?:\.0*(?:25[0-5]|2[0-4]\d|1?\d?\d)){3}$")
    if kind == "card":
        def luhn(d: Column) -> Column:
            def value(i: Column) -> Column:
                x = F.substring(d, -i, F.lit(1)).cast("int") * F.when(i % 2 == 0, 2).otherwise(1)
                return F.when(x > 9, x - 9).otherwise(x)
            return F.length(d).between(13, 19) & (F.aggregate(
                F.sequence(F.lit(1), F.least(F.greatest(F.length(d), F.lit(1)), F.lit(19))), F.lit(0),
                lambda a, i: a + value(i)) % 10 == 0)
        return bind(digits, luhn)
    if kind == "phone":
        return F.length(digits).between(9, 15)
    return F.lit(True)


def _cut(text: Column, pattern: str, needs: str) -> Column:
    """The text as ``gaps`` and ``hits`` of a pattern, in turn; one more gap than hits."""
    whole = F.struct(F.array(text).alias("gaps"), F.array().cast("array<string>").alias("hits"))
    found = F.struct(F.split(text, pattern, -1).alias("gaps"),
                     F.regexp_extract_all(text, F.lit(pattern), F.lit(0)).alias("hits"))
    return F.when(text.rlike(needs), found).otherwise(whole)


def _vote(yes: Column, no: Column) -> Column:
    return F.when(yes, 1).when(no, 2).otherwise(0)


def _votes(kind: str, hit: Column, before: Column) -> Column:
    """Format, gazetteer and context votes (0: none, 1: for, 2: against) as one number."""
    form = F.when(hit.rlike("^(?:" + BASE[kind].replace(r"|\G", "") + ")$") & _valid(kind, hit), 1).otherwise(2)
    known = F.when(hit.rlike(GAZETTEER[kind]), 1).otherwise(2)
    context = _vote(before.rlike(CUES), before.rlike(COUNTER_CUES))
    return (form * 9 + known * 3 + context).cast("int")


def _marks(kind: Column, hit: Column, before: Column, after: Column, votes: Column) -> Column:
    """Hashed features of a span: its form, both ends, the words around it and the labelers' votes."""
    form = F.regexp_replace(F.regexp_replace(hit, "[0-9]", "9"), "[A-Za-z]+", "a")
    # Words cut off by the window are left out, and so are marks put in place of other personal data.
    left = F.regexp_replace(before, r"^\p{L}*\]|\[[A-Z]+\]|^\p{L}+(?=.{23})", " ")
    words = [F.regexp_replace(F.lower(part), r"(\p{L}+)", f"{side}$1") for side, part in (("<", left), (">", after))]
    own = F.array(F.lit("any"), F.concat(F.lit("form "), form), F.concat(F.lit("starts "), F.left(hit, F.lit(2))),
                  F.concat(F.lit("ends "), F.lower(F.right(hit, F.lit(3)))), F.concat(F.lit("votes "), votes))
    around = F.regexp_extract_all(F.concat(*words), F.lit(r"[<>]\p{L}+"), F.lit(0))
    return F.transform(F.concat(own, around), lambda x: F.pmod(F.xxhash64(kind, x), F.lit(MARKS)).cast("int"))


def _sums_before(values: Column) -> Column:
    """For each number of an array, the sum of those before it, by stretches so that long arrays take linear time."""
    def sums(part: Column, first: Column) -> Column:
        start = F.struct(first.cast("long").alias("at"), F.array().cast("array<long>").alias("all"))
        return F.aggregate(part, start, lambda a, x: F.struct(
            (a["at"] + x).alias("at"), F.concat(a["all"], F.array(a["at"])).alias("all")), lambda a: a["all"])

    def joined(parts: Column) -> Column:
        totals = F.transform(parts, lambda p: F.aggregate(p, F.lit(0).cast("long"), lambda a, x: a + x))
        return F.flatten(F.zip_with(parts, sums(totals, F.lit(0)), sums))

    return bind(values, lambda v: bind(F.transform(
        F.sequence(F.lit(0), F.floor((F.size(v) - 1) / 256).cast("int")), lambda k: F.slice(v, k * 256 + 1, F.lit(256))), joined))


def _matches(cut: Column) -> Column:
    """Each match with the text before and after it, up to the neighbouring matches."""
    n = F.size(cut["hits"])
    return F.arrays_zip(F.slice(cut["gaps"], F.lit(1), n).alias("gap"), cut["hits"].alias("hit"),
                        F.slice(cut["gaps"], F.lit(2), n).alias("next"))


SPAN = "array<struct<kind:string,start:int,end:int,wide:boolean,before:string,hit:string,after:string>>"


def _around(match: Column) -> tuple[Column, Column, Column]:
    return F.right(match["gap"], F.lit(24)), match["hit"], F.left(match["next"], F.lit(12))


def _spans(cut: Column, kind: str, wide: bool) -> Column:
    """Valid matches with their place and what stands around them."""
    def placed(matches: Column) -> Column:
        starts = _sums_before(F.transform(matches, lambda x: (F.length(x["gap"]) + F.length(x["hit"])).cast("long")))

        def span(x: Column, before: Column) -> Column:
            start = before + F.length(x["gap"])
            return F.struct(F.lit(kind), start.cast("int"), (start + F.length(x["hit"])).cast("int"), F.lit(wide), *_around(x))
        return F.filter(F.zip_with(matches, starts, span).cast(SPAN), lambda x: _valid(kind, x["hit"]))
    return F.when(F.size(cut["hits"]) > 0, bind(_matches(cut), placed)).otherwise(F.array().cast(SPAN))


def _without(kind: str, cut: Column) -> Column:
    """The text with valid matches blanked out, so that further patterns find only what lies between them."""
    blank = F.zip_with(F.slice(cut["gaps"], F.lit(1), F.size(cut["hits"])), cut["hits"], lambda gap, hit: F.concat(
        gap, F.when(_valid(kind, hit), F.repeat(F.lit("\x01"), F.length(hit))).otherwise(hit)))
    return F.when(F.size(cut["hits"]) > 0, F.concat(F.array_join(blank, ""), F.element_at(cut["gaps"], -1))).otherwise(cut["gaps"][0])


def candidates(docs: DataFrame, text: str) -> DataFrame:
    """Add ``spans``: matches of the fixed patterns, and those that only the wider patterns propose (``wide``)."""
    whole = F.coalesce(F.col(text), F.lit(""))

    def found(kind: str) -> Column:
        def both(cut: Column) -> Column:
            base = _spans(cut, kind, False)
            if kind not in WIDE:
                return base
            return F.concat(base, bind(_without(kind, cut), lambda rest: bind(
                _cut(rest, WIDE[kind], WIDE_NEEDS[kind]), lambda c: _spans(c, kind, True))))
        return bind(_cut(whole, BASE[kind], NEEDS[kind]), both)

    return docs.withColumn("spans", F.concat(*map(found, KINDS)))


def _split_votes(votes: int) -> tuple[int, int, int]:
    return votes // 9, votes // 3 % 3, votes % 3


def fit_votes(counts: dict[tuple[str, int], int], rounds: int = 50) -> dict[tuple[str, int], float]:
    """Estimate by expectation-maximisation how likely each combination of kind and votes is personal data.

    Each labeler's answers are taken as independent given the truth; every
    count starts from one made-up observation in favour of the labeler.
    """
    likely = {key: sum({1: 1, 2: -1}.get(v, 0) for v in _split_votes(key[1])) for key in counts}
    truth = {key: 1 / (1 + math.exp(-1.5 * x)) for key, x in likely.items()}
    for _ in range(rounds):
        prior: dict[str, list[float]] = {}
        said = [[[1.0, 2.0, 1.0], [1.0, 1.0, 2.0]] for _ in range(3)]
        for key, n in counts.items():
            p = truth[key]
            share = prior.setdefault(key[0], [1.0, 1.0])
            for t, weight in enumerate((p * n, (1 - p) * n)):
                share[t] += weight
                for labeler, vote in enumerate(_split_votes(key[1])):
                    said[labeler][t][vote] += weight
        for key in counts:
            score = [math.log(prior[key[0]][t] / sum(prior[key[0]])) + sum(
                math.log(said[i][t][v] / sum(said[i][t])) for i, v in enumerate(_split_votes(key[1]))) for t in (0, 1)]
            truth[key] = 1 / (1 + math.exp(min(50.0, max(-50.0, score[1] - score[0]))))
    return truth


def train(spans: DataFrame) -> list[float] | None:
    """A weight for each feature, fitted to the probabilities that the votes on all ``spans`` give; None without spans."""
    every = spans.select(F.explode("spans").alias("x")).select("x.*").withColumn("votes", F.coalesce(*[
        F.when(F.col("kind") == k, _votes(k, F.col("hit"), F.col("before"))) for k in KINDS]))
    counts = {(r["kind"], r["votes"]): r["count"] for r in every.groupBy("kind", "votes").count().collect()}
    if not counts:
        return None
    likely = F.create_map(*[F.lit(x) for (kind, votes), p in fit_votes(counts).items() for x in (f"{kind} {votes}", p)])
    order = F.xxhash64("before", "hit", "after", "start")
    sample = every.where("NOT wide").orderBy(order).limit(TRAINING_SPANS).unionByName(every.where("wide").orderBy(order).limit(TRAINING_SPANS))
    marks = _marks(*map(F.col, ("kind", "hit", "before", "after", "votes")))
    rows = sample.select(marks.cast("array<string>").alias("marks"), likely[F.concat_ws(" ", "kind", "votes")].alias("p")) \
        .select("marks", F.explode(F.array(F.struct(F.lit(1.0).alias("label"), F.col("p").alias("weight")),
                                           F.struct(F.lit(0.0).alias("label"), (1 - F.col("p")).alias("weight")))).alias("y")) \
        .select("marks", "y.*").coalesce(1).persist()
    try:
        terms = CountVectorizer(inputCol="marks", outputCol="features", binary=True, vocabSize=MARKS).fit(rows)
        model = LogisticRegression(weightCol="weight", regParam=0.001, maxIter=20, standardization=False).fit(terms.transform(rows))
    finally:
        rows.unpersist()
    weights = [0.0] * MARKS + [float(model.intercept)]
    for mark, weight in zip(terms.vocabulary, model.coefficients):
        weights[int(mark)] = float(weight)
    return weights


def _accepted(kind: str, before: Column, hit: Column, after: Column, weights: list[float] | None) -> Column:
    """Whether the classifier takes a span for personal data."""
    if weights is None:
        return F.lit(False)
    table = F.split(F.lit(" ".join(map(repr, weights))), " ").cast("array<double>")  # one constant, not thousands
    marks = F.array_distinct(_marks(F.lit(kind), hit, before, after, _votes(kind, hit, before)))
    return F.aggregate(marks, F.lit(weights[-1]), lambda a, m: a + F.get(table, m)) > 0


def find_personal_data(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``doc_id``, ``base`` and ``added`` spans of every row."""
    spans = written(candidates(docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text")), "text")
                    .drop("text"), "spans")
    weights = train(spans)
    return spans.select("doc_id", F.filter("spans", lambda x: ~x["wide"]).alias("base"),
                        F.filter("spans", lambda x: x["wide"] & F.coalesce(*[
                            F.when(x["kind"] == k, _accepted(k, x["before"], x["hit"], x["after"], weights)) for k in WIDE])).alias("added"))


def mask(docs: DataFrame, text: str = "text") -> DataFrame:
    """Replace personal data by its kind in brackets, as in ``[EMAIL]``; all else stays as it is."""
    spans = written(candidates(docs.select(F.col(text).alias("text")), "text").drop("text"), "spans")
    weights, whole = train(spans), F.col(text)

    def masked(kind: str, cut: Column, judged: bool) -> Column:
        def shown(match: Column) -> Column:
            fits = _valid(kind, match["hit"])
            if judged:
                fits = fits & _accepted(kind, *_around(match), weights)
            return F.concat(match["gap"], F.when(fits, F.lit(f"[{kind.upper()}]")).otherwise(match["hit"]))
        return F.when(F.size(cut["hits"]) > 0, F.concat(
            F.array_join(F.transform(_matches(cut), shown), ""), F.element_at(cut["gaps"], -1))).otherwise(cut["gaps"][0])

    def replaced(text: Column, kind: str, pattern: str, needs: str, judged: bool) -> Column:
        # Bound twice: each step refers to the text of the step before it several times.
        return bind(text, lambda t: bind(_cut(t, pattern, needs), lambda c: masked(kind, c, judged)))

    for kind in KINDS:
        whole = replaced(whole, kind, BASE[kind], NEEDS[kind], False)
    for kind in WIDE:
        whole = replaced(whole, kind, WIDE[kind], WIDE_NEEDS[kind], True)
    return docs.withColumn(text, whole)


def _listed(spans: Column) -> Column:
    """``kind:start:end`` of each span, by kind, then start."""
    ordered = F.array_sort(F.transform(spans, lambda x: F.struct(
        F.array_position(F.array(*map(F.lit, KINDS)), x["kind"]).alias("k"), x["start"].alias("s"),
        x["end"].alias("e"), x["kind"].alias("kind"))))
    return F.array_join(F.transform(ordered, lambda x: F.concat_ws(":", x["kind"], x["s"], x["e"])), ",")


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts of base spans per kind, and the places of all personal data, in every document."""
    found = find_personal_data(spark.read.parquet(f"{data_dir}/documents.parquet"))

    def count(kind: str) -> Column:
        return F.size(F.filter("base", lambda x: x["kind"] == kind)).cast("long").alias(f"n_{kind}")

    return found.select(
        "doc_id", *map(count, KINDS),
        F.sha2(_listed(F.col("base")), 256).alias("base_sha256"), _listed(F.concat("base", "added")).alias("spans"))
