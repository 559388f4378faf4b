"""Rows without a key, columns named like working columns, and empty side tables, through every operator and stage.

All texts and addresses here are made up for the test.
"""

from __future__ import annotations

import random

import pytest

import corpus_pipeline
from probewise.llm import (decontaminate, near_duplicates, packing, personal_data, quality, repeats, sharding,
                           )

CLASHES = ["id", "m", "kept", "stratum", "_measures", "_kept", "_class", "_copy", "base", "wide", "added", "band", "cluster",
           "component", "shard", "slot", "_source", "_mix", "_rank", "host", "path", "rule", "label", "grams", "features",
           "open", "frame", "digest", "Text_"]
DRAW = random.Random(8)
WORDS = ["".join(DRAW.choices("abcdefgh", k=DRAW.randint(2, 7))) for _ in range(300)]
ITEM = " ".join(DRAW.choices(WORDS, k=40))
COPIED = " ".join(DRAW.choices(WORDS, k=90))


@pytest.fixture(scope="module")
def docs(spark):
    """Two rows without a key (one of them a copy), and one row with nothing at all."""
    texts = [(1, COPIED), (None, COPIED), (2, " ".join(DRAW.choices(WORDS, k=80)) + " mail x.y@example.org"), (3, COPIED + " " + ITEM + " " + ITEM),
             (None, " ".join(DRAW.choices(WORDS, k=70))), (None, None)]
    rows = [(k, t, None if k is None else "en", None, None if t is None else len(t), *(["x"] * len(CLASHES))) for k, t in texts]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long, "
                                 + ", ".join(f"`{c}` string" for c in CLASHES))


@pytest.fixture(scope="module")
def labels(spark):
    return spark.createDataFrame([(None, 1, 0), (1, None, None), (2, 1, 0), (2, 0, 0)], "doc_id long, quality int, toxic int")


@pytest.fixture(scope="module")
def items(spark):
    return spark.createDataFrame([(7, ITEM), (None, ITEM), (8, None)], "item_id long, text string")


def test_quality(docs, labels):
    assert quality.quality_report(docs, labels).count() == 6
    good = quality.keep_good(docs, labels)
    assert good.columns == docs.columns and good.count() == 5


def test_near_duplicates(docs):
    got = near_duplicates.join_similar(docs, "doc_id", "text").collect()
    assert len(got) == 6 and {(r.doc_id, r.class_id, r.n_links) for r in got} == {(1, 1, 0), (2, 2, 0), (3, 3, 0), (None, None, 0)}
    left = near_duplicates.keep_first(docs)
    assert left.columns == docs.columns and left.count() == 6


def test_decontamination(docs, items):
    assert {(r.doc_id, r.item_id) for r in decontaminate.find_leaks(docs, items).collect()} == {(3, 7), (3, None)}
    left = decontaminate.drop_leaks(docs, items)
    assert left.columns == docs.columns and left.count() == 5
    assert decontaminate.drop_leaks(docs, items.limit(0)).count() == 6


def test_personal_data(docs):
    assert personal_data.find_personal_data(docs).count() == 6
    masked = personal_data.mask(docs)
    assert masked.columns == docs.columns and [r.text[-7:] for r in masked.where("doc_id = 2").collect()] == ["[EMAIL]"]


def test_packing(docs):
    pieces = packing.pack(docs, packing.tokenizer_file()).collect()
    assert {r.doc_id for r in pieces} == {1, 2, 3, None} and sum(r.start == 0 for r in pieces) == 6


def test_sharding(docs):
    got = sharding.interleave(docs, "doc_id", "source", 4).collect()
    assert sorted((r.shard, r.slot) for r in got) == [(0, 0), (0, 1), (1, 0), (2, 0), (2, 1), (3, 0)]


def test_repeated_passages(docs):
    got = {r.id: r.n_removed for r in repeats.remove_repeats(docs, "doc_id", "text").collect()}
    assert {k: n for k, n in got.items() if k} == {1: 0, 2: 0, 3: 130}


def test_stages_keep_columns_and_take_empty_tables(spark, docs, labels, items, tmp_path):
    labels.write.parquet(f"{tmp_path}/labels.parquet")
    items.write.parquet(f"{tmp_path}/benchmark.parquet")
    for rows in (docs, docs.limit(0)):
        for name, stage in corpus_pipeline.STAGES[:-1]:
            assert stage(spark, rows, str(tmp_path)).columns == docs.columns, name
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    assert {r.doc_id for r in corpus_pipeline.run(spark, str(tmp_path)).collect()} == {1, 2, None}
