"""The text operators on small made-up rows: against plain Python versions, with nulls, ties, repeats and empty tables.

All texts, names, addresses and card numbers here are made up for the test.
"""

from __future__ import annotations

import hashlib
import itertools
import math
import os
import random
import zlib

import numpy as np
import pytest

from probewise.llm import (decontaminate, near_duplicates, packing, personal_data, quality, repeats, sharding,
                           url_filter, warc)

from . import plain

DOCS = "doc_id long, text string, lang string, source string, m string"
DRAW = random.Random(3)
WORDS = ["".join(DRAW.choices("abcdefgh", k=DRAW.randint(1, 7))) for _ in range(400)]


def prose(n: int, seed: int) -> str:
    return " ".join(random.Random(seed).choices(WORDS, k=n))


PASSAGE = prose(60, 99)
TEXTS = [
    None, "", " \n\t ", "one", prose(300, 1), prose(300, 1), prose(299, 1) + " changed", prose(80, 2) + "\n" + PASSAGE,
    PASSAGE + " " + prose(90, 3), "again and again " * 40, "line x\n" * 70, "\u00a0nb\u2003sp \U0001f600 a\x1cb " * 20, prose(20_000, 4),
    "mail bo.b@mail.example.com or 10.0.0.256 1.2.3.4 card 4111 1111 1111 1111 call +1 (269) 555-3296 4111111111111111",
    "a@b.c_d@e.f " + "x" * 3000 + " +49 30 1234567 4012888888881881",
    "a <|endoftext|> b",
]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, None if i % 3 else "en", f"s{min(i % 5, 2)}", "extra") for i, t in enumerate(TEXTS)]
    return spark.createDataFrame(rows, DOCS)


@pytest.fixture(scope="module")
def none(spark):
    return spark.createDataFrame([], DOCS)


def test_quality_counts_and_cutoffs(spark, docs, none):
    no_labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    for r in quality.quality_report(docs, no_labels).collect():
        counts = plain.text_counts(TEXTS[r.doc_id])
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == counts
        assert r.base_failed == (not r.kept) == (counts[0] < 50 or 2 * counts[4] > counts[0])
    assert quality.keep_good(none, no_labels).columns == none.columns
    rows = [(i, prose(60, i) if i % 5 else prose(60, i).replace(" ", "### "), "en", "s", "") for i in range(1200)]
    many = spark.createDataFrame(rows, DOCS)
    labels = spark.createDataFrame([(i, int(i % 5 > 0), 0) for i in range(1200)], "doc_id long, quality int, toxic int")
    kept = {r.doc_id for r in quality.keep_good(many, labels).collect()}
    assert kept == {i for i in range(1200) if i % 5}


def test_quality_cutoffs_for_a_language_with_few_labels(spark):
    words = sorted(set(WORDS))  # each at most once in a text, so that no good text has repeats
    rows = [(i, (" " if i % 5 else "### ").join(random.Random(i).sample(words, 60)), "es" if i < 375 else "en", "s", "") for i in range(1500)]
    labels = spark.createDataFrame([(i, int(i % 5 > 0), 0) for i in range(1500)], "doc_id long, quality int, toxic int")
    kept = {r.doc_id for r in quality.keep_good(spark.createDataFrame(rows, DOCS), labels).collect()}
    assert kept == {i for i in range(1500) if i % 5}


def test_near_duplicates(spark, docs, none):
    sets = [{tuple(w[i:i + 5]) for i in range(max(1, len(w) - 4))} if w else set() for w in (plain.WORD.findall(t or "") for t in TEXTS)]
    links = {i: [j for j in range(len(sets)) if i != j and sets[i] and len(sets[i] & sets[j]) >= 0.8 * len(sets[i] | sets[j])]
             for i in range(len(sets))}
    got = {r.doc_id: r for r in near_duplicates.join_similar(docs, "doc_id", "text").collect()}
    assert {i: r.n_links for i, r in got.items()} == {i: len(x) for i, x in links.items()}
    assert [got[i].class_id for i in (4, 5, 6, 7)] == [4, 4, 4, 7]
    assert {r.doc_id for r in near_duplicates.keep_first(docs).collect()} == set(range(len(TEXTS))) - {5, 6}
    assert near_duplicates.join_similar(none, "doc_id", "text").count() == 0


def test_chained_revisions_are_one_group(spark):
    words, rows = prose(100, 5).split(), []
    for step, key in enumerate((1, 3, 4, 2)):  # each is similar to the next one only
        words[10 + 20 * step] = words[20 + 20 * step] = f"revised{step}"
        rows.append((key, " ".join(words)))
    chain = spark.createDataFrame(rows, "doc_id long, text string")
    got = {r.doc_id: (r.class_id, r.n_links) for r in near_duplicates.join_similar(chain, "doc_id", "text").collect()}
    assert got == {1: (1, 1), 3: (1, 2), 4: (1, 2), 2: (1, 1)}
    assert [r.doc_id for r in near_duplicates.keep_first(chain).collect()] == [1]


def test_personal_data(spark, docs, none):
    found = {r.doc_id: r for r in personal_data.find_personal_data(docs).collect()}
    for i, text in enumerate(TEXTS):
        assert [f"{x.kind}:{x.start}:{x.end}" for x in found[i].base] == plain.base_spans(text)
    masked = {r.doc_id: r.text for r in personal_data.mask(docs).collect()}
    assert masked[13].startswith("mail [EMAIL] or 10.0.0.256 [IP] ") and masked[4] == TEXTS[4] and masked[0] is None
    assert personal_data.mask(none).count() == 0


def test_labelers_are_weighed_by_their_reliability():
    """Made-up votes: the first labeler is right in 95 of 100 cases, the second in 80, the third in 60."""
    right, counts, truth = (0.95, 0.8, 0.6), {}, {}
    for votes in itertools.product((1, 2), repeat=3):
        true, false = (0.5 * math.prod(p if v == good else 1 - p for p, v in zip(right, votes)) for good in (1, 2))
        key = "card", votes[0] * 9 + votes[1] * 3 + votes[2]
        counts[key], truth[key] = round(1e6 * (true + false)), true / (true + false)
    found = personal_data.fit_votes(counts, rounds=3000)
    assert found == pytest.approx(truth, abs=0.03)


def test_spans_outside_the_fixed_patterns_are_learned(spark):
    """Made-up numbers and addresses: the words around a span decide."""
    def text(i: int, cue: str) -> str:
        return f"row {i} {cue} {200 + i % 700}-555-{1000 + i} today"
    rows = [(i, text(i, "please call" if i % 2 else "order serial")) for i in range(400)]
    rows += [(2000 + i, f"please call +1 {200 + i}-555-{1000 + i} today") for i in range(400)]
    rows += [(1000 + i, f"mail x{i}@host{i}.org or mail y{i} [at] host{i} [dot] org") for i in range(200)]
    df = spark.createDataFrame(rows, "doc_id long, text string")
    found = {r.doc_id: [x.kind for x in r.added] for r in personal_data.find_personal_data(df).collect()}
    assert all(found[i] == (["phone"] if i % 2 else []) for i in range(400))
    assert all(found[1000 + i] == ["email"] for i in range(200))
    masked = {r.doc_id: r.text for r in personal_data.mask(df).collect()}
    assert masked[1] == "row 1 please call [PHONE] today" and masked[2] == rows[2][1] and masked[1003] == "mail [EMAIL] or mail [EMAIL]"


def test_counts_cover_base_spans_and_places_all(spark, scratch):
    """Made-up phone and card numbers: a card number straight behind a phone number is no base span of its own."""
    rows = [(i, f"call +1 212 555 {1000 + i} card 4111 1111 1111 1111") for i in range(40)]
    rows += [(100 + i, f"card 4111111111111111 4111111111111111 row {i}") for i in range(40)]
    spark.createDataFrame(rows, "doc_id long, text string").write.parquet(scratch + "/documents.parquet")
    found = {r.doc_id: r for r in personal_data.personal_data(spark, scratch).collect()}
    assert {tuple(found[i])[1:5] for i in range(40)} == {(0, 0, 1, 1)}
    assert {tuple(found[100 + i])[1:5] for i in range(40)} == {(0, 0, 0, 0)}
    assert {found[100 + i].spans for i in range(40)} == {"card:5:21,card:22:38"}


def test_a_text_with_very_many_matches(spark):
    text = "é 10.0.0.1 a@b.org " * 50_000
    row = personal_data.find_personal_data(spark.createDataFrame([(1, text)], "doc_id long, text string")).first()
    assert len(row.base) == 100_000 and not row.added
    assert {text[x.start:x.end] for x in row.base} == {"10.0.0.1", "a@b.org"}


def test_repeated_passages(docs, none):
    got = {r.id: (r.n_words, r.n_removed, hashlib.sha256(r.kept.encode()).hexdigest())
           for r in repeats.remove_repeats(docs.unionByName(docs.limit(5)), "doc_id", "text").collect()}
    assert got == plain.kept_words(list(enumerate(TEXTS)))
    assert got[8][1] == 60
    assert repeats.remove_repeats(none, "doc_id", "text").count() == 0


def test_benchmark_items_are_found_in_parts(spark, docs, none):
    words = PASSAGE.split()
    turned = " ".join(words[40:] + words[20:40] + words[:20])
    items = spark.createDataFrame([(1, PASSAGE.upper()), (2, turned), (3, None), (4, "a b"), (5, prose(40, 77))], "item_id long, text string")
    got = {(r.doc_id, r.item_id): r.tiles for r in decontaminate.find_leaks(docs, items).collect()}
    assert got == {(7, 1): 1, (8, 1): 1, (7, 2): 3, (8, 2): 3}
    assert {r.doc_id for r in decontaminate.drop_leaks(docs, items).collect()} == set(range(len(TEXTS))) - {7, 8}
    assert decontaminate.find_leaks(none, items).count() == 0


def test_shards_have_equal_counts_and_mixture(spark, none):
    rows = spark.createDataFrame([(i, "a" if i % 3 else None) for i in range(1000)], "k long, source string")
    got = sharding.interleave(rows, "k", "source", 7).toPandas()
    sizes = got.groupby("shard").size()
    assert sizes.max() - sizes.min() <= 1 and len(sizes) == 7
    assert all(sorted(g) == list(range(len(g))) for _, g in got.groupby("shard").slot)
    mixture = got[got.source == "a"].groupby("shard").size()
    assert mixture.max() - mixture.min() <= 2
    assert sharding.interleave(none, "doc_id", "source", 7).count() == 0


def test_packing_round_trip(docs, none):
    tokenizers = pytest.importorskip("tokenizers")
    reader = tokenizers.Tokenizer.from_file(packing.tokenizer_file("byte_bpe_50k.json"))
    pieces = packing.pack(docs, packing.tokenizer_file()).toPandas()
    for key, own in pieces.groupby("doc_id"):
        ids = np.array([*reader.encode(TEXTS[key] or "", add_special_tokens=False).ids, 1], dtype="<u4")
        own = own.sort_values("start")
        assert (own.start + own.length).tolist() == [*own.start.tolist()[1:], len(ids)]
        assert [zlib.crc32(ids[a:a + n].tobytes()) for a, n in zip(own.start, own.length)] == own.ids_crc32.tolist()
    assert pieces.groupby("sequence_id").length.sum().max() <= 2048 and pieces.doc_id.nunique() == len(TEXTS)
    assert packing.pack(none, packing.tokenizer_file()).count() == 0
    for text in (" " * 1_100_000 + "a", "b" + " " * 1_100_000, "tab\t\n  q'll, x;\x1c \x85! \u3000<|endoftext|>, a.b  c\n\n d", "\n", "e\u0301 ,", "a, b!  x; ", "\u00e9 a\n b,  c"):
        assert packing.encoder(packing.tokenizer_file()).encode(text).tolist() == reader.encode(text, add_special_tokens=False).ids


def test_urls(spark):
    rows = [("https://A.Example.org/es/1?x", "a.example.org", "/es/1", "example.org/es/", "block"), ("http://b.org/#t", "b.org", "/", "org/", "allow"),
            ("http://b.org", "b.org", "", None, None), (None, "", "", None, None), ("no url", "", "", None, None),
            ("x://corg/fr/", "corg", "/fr/", None, None)]
    urls = spark.createDataFrame([(i, r[0]) for i, r in enumerate(rows)], "id long, url string")
    for r in url_filter.judge(urls, url_filter.PAGE_RULES).collect():
        host, path, rule, verdict = rows[r.id][1:]
        assert (r.host, r.path, r.rule) == (host, path, rule) and r.verdict in ([verdict] if verdict else ["allow", "block"])
    assert url_filter.judge(urls.limit(0), url_filter.PAGE_RULES).count() == 0
    # Held-out accuracy: hosts with "spam" in them are bad.
    made = [(f"{'spam' if i % 2 else 'news'}{i * 7 % 91}.net", f"/{i}", i % 2 ^ 1, i < 200) for i in range(400)]
    table = spark.createDataFrame(made, "host string, path string, label int, train boolean")
    model = url_filter.train(table.where("train"))
    held = model.transform(url_filter.with_grams(table.where("not train")))
    assert held.where("prediction = label").count() >= 195


def test_urls_crawled_many_times_count_once_in_training(spark):
    pages = [("http://good.org/news", "allow"), ("http://shop.com/de/spam", "block"), ("http://good.net/news", "allow"), ("http://shop.net/de/spam", "block")]
    table = spark.createDataFrame([(i, u) for i, (u, _) in enumerate(pages)], "id long, url string")
    often = table.where("id < 2").crossJoin(spark.range(url_filter.TRAINING_ROWS).select()).unionByName(table.where("id >= 2"))
    got = url_filter.judge(often, url_filter.PAGE_RULES).select("id", "verdict").distinct().collect()
    assert {r.id: r.verdict for r in got} == {i: v for i, (_, v) in enumerate(pages)}


def test_archives_round_trip(spark, tmp_path):
    body = "é" * 600
    rows = [(1, "http://a/\r\nx", body), (2, None, body), (3, "http://b", body), (4, "u", "short"), (5, "u", "short"), (6, "u", None)]
    folder = f"file://{tmp_path}/archives"
    index = warc.write_archives(spark.createDataFrame(rows, "id long, url string, html string"), folder)
    got = {r.id: r for r in warc.read_records(index, folder).collect()}
    assert [(got[i].record_type, got[i].refers_to) for i in range(1, 7)] == [("revisit", 3), ("revisit", 3), *[("response", None)] * 4]
    assert all(got[i].digest == hashlib.sha1((h or "").encode()).hexdigest() and got[i].payload_bytes == len((h or "").encode()) for i, _, h in rows)
    assert bytes(got[3].payload).decode() == body and got[1].url == "http://a/%0D%0Ax"
    assert {r.id for r in warc.read_records(index.where("id in (2, 5)"), folder).collect()} == {2, 5}


def test_repeated_rows_are_copies_in_any_partitioning(spark):
    rows = [(1, prose(80, 5)), (1, prose(80, 5)), (2, prose(80, 6)), (3, None), (3, None)]
    for parts in (1, 4):
        docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(parts)
        assert {(r.doc_id, r.n_links) for r in near_duplicates.join_similar(docs, "doc_id", "text").collect()} == {(1, 1), (2, 0), (3, 0)}
        assert sorted(r.doc_id for r in near_duplicates.keep_first(docs).collect()) == [1, 2, 3, 3]


def test_bytes_sent_for_repeats_do_not_grow_with_the_number_of_ranges():
    import pandas as pd
    frame = pd.DataFrame({"id": range(2000), "text": [prose(300, i) for i in range(2000)]})
    sent = {n: sum(len(x) for p in repeats._anchor_packets(20, n)(iter([frame])) for c in ("ids", "counts", "starts", "keys") for x in p[c])
            for n in (1, 8_000, 80_000)}
    windows = 2000 * 291
    assert sent[80_000] < 40 * windows and sent[80_000] < 1.5 * 8 * sent[1]


def test_archives_are_read_by_as_many_tasks_as_their_bytes_need(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(warc, "TASK_BYTES", 5_000)
    folder = f"file://{tmp_path}/archives"
    rows = [(i, "http://a", prose(300, i)) for i in range(60)]
    index = warc.write_archives(spark.createDataFrame(rows, "id long, url string, html string"), folder)
    read = warc.read_records(index, folder)
    assert read.rdd.getNumPartitions() > 8 and read.count() == 60
