"""Embedding groups, ranked search and spelling variants against brute-force versions on small made-up rows."""

from __future__ import annotations

import math
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from probewise.llm import embedding_groups, ranked_search, spelling

LOW = str.maketrans({chr(i): chr(i + 32) for i in range(65, 91)})


def brute_links(rows: list[tuple], threshold: float) -> dict[int, tuple[int, int]]:
    """Links and smallest reachable key per vector, from all pairs."""
    good = {k: np.array(v, dtype=float) for k, v in rows
            if v and all(x is not None and math.isfinite(x) for x in v) and any(v)}
    links = {k: {j for j, w in good.items() if j != k and len(w) == len(v)
                 and v @ w / np.linalg.norm(v) / np.linalg.norm(w) >= threshold} for k, v in good.items()}
    out = {}
    for k, _ in rows:
        seen, todo = {k}, [k]
        while todo:
            more = links.get(todo.pop(), set()) - seen
            seen |= more
            todo += more
        out[k] = len(links.get(k, ())), min(seen)
    return out


@pytest.fixture(scope="module")
def vectors():
    """Scattered vectors, chains, copies, scaled copies, two large groups next to each other, and odd ones."""
    draw = np.random.default_rng(5)
    rows = [*draw.standard_normal((500, 8))]
    rows += [rows[0]] * 40 + [rows[1] * 3, rows[1] * 0.5]
    centre = draw.standard_normal(8)
    for shift in (0, 0.5):
        rows += [*(centre + shift * rows[2] / 3 + 0.25 * draw.standard_normal((150, 8)))]
    step = 0.3
    rows += [np.array([math.cos(i * step), math.sin(i * step), 0, 0, 0, 0, 0, 0]) for i in range(12)]
    rows = [[float(x) for x in np.asarray(r, dtype=np.float32)] for r in rows]
    rows += [None, [], [0.0] * 8, [math.nan] + [1.0] * 7, [math.inf] + [1.0] * 7, [None] + [1.0] * 7, [1.0, 0.0], [2.0, 0.1]]
    random.Random(2).shuffle(rows)
    return [*enumerate(rows)]


def test_embedding_links_equal_all_pairs(spark, vectors, monkeypatch):
    monkeypatch.setattr(embedding_groups, "LEAF_ROWS", 64)
    df = spark.createDataFrame(vectors, "k long, v array<float>")
    got = {r.k: (r.n_links, r.component_id) for r in embedding_groups.link_vectors(df, "k", "v").collect()}
    want = brute_links(vectors, 0.9)
    assert got.keys() == want.keys() and all(got[k][0] <= want[k][0] for k in want)
    assert sum(n for n, _ in got.values()) >= 0.95 * sum(n for n, _ in want.values())
    assert sum(got[k][1] == want[k][1] for k in want) >= 0.95 * len(want)


def test_links_of_one_leaf_keep_a_chain_together(spark):
    """Along the chain the keys are out of order, so the smallest neighbours alone would split it."""
    at = {1: 0, 3: 20, 4: 40, 2: 60}
    rows = [(k, [math.cos(math.radians(a)), math.sin(math.radians(a))]) for k, a in at.items()]
    got = embedding_groups.link_vectors(spark.createDataFrame(rows, "k long, v array<double>"), "k", "v").collect()
    assert {r.k: (r.n_links, r.component_id) for r in got} == {1: (1, 1), 2: (1, 1), 3: (2, 1), 4: (2, 1)}


def test_trees_suffice_for_pairs_at_the_threshold():
    draw = np.random.default_rng(1)
    sample = draw.standard_normal((1 << 15, 32))
    sample /= np.linalg.norm(sample, axis=1)[:, None]
    angle, total = math.acos(0.9), 4_000_000
    forest = embedding_groups.grow(sample, total)
    trees = embedding_groups.trees_needed(sample, forest, angle)
    assert embedding_groups.TREES < trees < embedding_groups.MOST_TREES
    forest = embedding_groups.grow(sample, total, trees)
    rows = sample[-2000:]
    aside = draw.standard_normal(rows.shape)
    aside -= (aside * rows).sum(axis=1)[:, None] * rows
    turned = 0.9 * rows + math.sin(angle) * aside / np.linalg.norm(aside, axis=1)[:, None]
    met = set()
    for tree in range(trees):
        met |= {row for row, _ in set(zip(*forest.leaves(rows, tree))) & set(zip(*forest.leaves(turned, tree)))}
    assert len(met) >= 0.995 * len(rows)


def test_embedding_rows_without_key_and_empty_table(spark):
    df = spark.createDataFrame([(None, [1.0, 0.0]), (3, [1.0, 0.0]), (3, [1.0, 0.0])], "k long, v array<float>")
    assert sorted(map(str, embedding_groups.link_vectors(df, "k", "v").collect())) == sorted(
        ["Row(k=None, n_links=0, component_id=None)"] + 2 * ["Row(k=3, n_links=1, component_id=3)"])
    assert embedding_groups.link_vectors(df.limit(0), "k", "v").count() == 0


def brute_search(docs: list[tuple], queries: list[tuple], k: int) -> list[tuple]:
    found = lambda t: Counter(re.findall("[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", (t or "").translate(LOW)))
    counted = [(key, c, sum(c.values())) for key, t in docs if (c := found(t))]
    n, size = len(counted), sum(x for *_, x in counted)
    holding = Counter(t for _, c, _ in counted for t in c)
    out = []
    for key, text in queries:
        scores = []
        for doc, c, x in counted:
            m = 25 + 75 * x * n // size
            score = sum(q * math.floor(1000 * math.log((2 * n + 2) / (2 * holding[t] + 1))) * (10 ** 9 * c[t] // (1000 * c[t] + 8 * m))
                        for t, q in found(text).items() if t in c)
            if score and doc is not None:
                scores.append((-score, doc))
        out += [(key, i + 1, doc, -s) for i, (s, doc) in enumerate(sorted(scores)[:k])]
    return out


def test_ranked_search_equals_scores_of_all_documents(spark, monkeypatch):
    draw = random.Random(4)
    words = ["".join(draw.choices("abcdeé9", k=draw.randint(1, 4))) for _ in range(120)]
    text = lambda n: draw.choice([" ", "-", "\n"]).join(w.upper() if draw.random() < 0.1 else w for w in draw.choices(words, k=n))
    docs = [(i, text(draw.choice([3, 10, 10, 40, 200]))) for i in range(400)]
    docs += [(500 + i, docs[7][1]) for i in range(30)] + [(600, None), (601, ""), (602, " .,"), (None, text(5)), (603, text(20_000))]
    queries = [(i, text(8)) for i in range(12)] + [(3, "a a b"), (None, words[0]), (20, None), (21, "nowhere")]
    args = spark.createDataFrame(docs, "id long, text string"), spark.createDataFrame(queries, "id long, text string")
    want = sorted(brute_search(docs, queries, 10), key=str)
    assert sorted(map(tuple, ranked_search.search(*args).collect()), key=str) == want
    monkeypatch.setattr(ranked_search, "BLOCK_TERMS", 30)
    assert sorted(map(tuple, ranked_search.search(*args).collect()), key=str) == want
    assert ranked_search.search(args[0].limit(0), args[1]).count() == ranked_search.search(args[0], args[1].limit(0)).count() == 0


def brute_variants(texts: list[str | None]) -> list[tuple]:
    counts = Counter(w.translate(LOW) for t in texts for w in re.findall("[A-Za-zÀ-ÿ]+", t or ""))
    counts = {w: n for w, n in counts.items() if len(w) >= 5 and n >= 3}
    near = defaultdict(set)
    gaps = defaultdict(set)
    for w in counts:
        for i in range(len(w)):
            short = w[:i] + w[i + 1:]
            gaps[w[:i], w[i + 1:]].add(w)
            if short in counts:
                near[w].add(short)
                near[short].add(w)
    for same in gaps.values():
        for w in same:
            near[w] |= same - {w}
    form = {w: v for w, vs in near.items() if vs and counts[v := min(vs, key=lambda v: (-counts[v], v))] >= 2 * counts[w]}

    def root(w: str) -> str:
        return root(form[w]) if w in form else w
    return [(w, form.get(w), root(w), n, len(near[w]), counts.get(form.get(w))) for w, n in counts.items()]


def test_spelling_variants_equal_all_pairs(spark):
    draw = random.Random(6)
    words = {"".join(draw.choices("abé", k=draw.randint(5, 8))) for _ in range(150)} | {"x" * n for n in (5, 6, 7, 9)}
    words |= {long := "longword" * 40, long[:100] + long[101:], long + "s", long[:5] + "z" + long[6:]}
    texts = [" ".join(w.upper() if w.isascii() and draw.random() < 0.2 else w for w in draw.choices(sorted(words), k=60)) for _ in range(60)]
    texts += [None, "", " ".join([*words] * 3), "aaaaa1aaaab,aaaabāaaaab " * 2, "chain " * 40 + "chaim " * 20 + "chami " + "haim chbim " * 8]
    df = spark.createDataFrame([(t,) for t in texts], "text string")
    want = brute_variants(texts)
    assert any(r[2] not in (r[0], r[1]) for r in want)  # some forms have a form of their own
    assert sorted(map(tuple, spelling.group_variants(df).collect()), key=str) == sorted(want, key=str)
    assert spelling.group_variants(df.limit(0)).count() == 0


def test_spelling_variants_broadcast_no_words(spark, monkeypatch):
    plans = []

    def noted(df, name, write=spelling.written):
        plans.append(df._jdf.queryExecution().executedPlan().toString())
        return write(df, name)
    monkeypatch.setattr(spelling, "written", noted)
    out = spelling.group_variants(spark.createDataFrame([("wordy wordy wordy words words words",)], "text string"))
    plans.append(out._jdf.queryExecution().executedPlan().toString())
    assert sum("SortMergeJoin" in p for p in plans) >= 5 and not any("Broadcast" in p for p in plans)
