"""The corpus pipeline and the toxicity scores over small tables that the test makes up."""

from __future__ import annotations

import os
import random
import sys
from zlib import crc32

import pytest

ROOT = os.path.dirname(os.path.dirname(os.path.dirname(os.path.abspath(__file__))))
sys.path.insert(0, ROOT)
from reachlens.llm import lines, toxicity

WORDS = [f"{a}{b}{c}" for a in ("ba", "ke", "li", "mo", "nu") for b in ("ra", "se", "ti", "vo") for c in ("n", "rt", "lm", "sk", "p")]


def prose(seed: int, n: int) -> str:
    return " ".join(random.Random(seed).choices(WORDS, k=n))


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("tables"))
    item = prose(991, 40)
    repeated = prose(992, 15)
    texts = {i: f"{prose(i, 70)}\n{prose(i + 500, 30)}" for i in range(1, 40)}
    texts |= {2: texts[1], 3: f"{repeated}\n{texts[3]}", 4: f"{repeated}\n{texts[4]}", 5: f"{texts[5]} {item}", 6: None, 7: "",
              8: "too short"}
    rows = [(i, text, "en", "s", len(text or ""), 9) for i, text in texts.items()]
    rows += [(10, texts[10], "en", "s", 1, 9), (None, prose(777, 90), None, None, None, 9), (None, "short", None, None, None, 9)]
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long, n_lines int").write.parquet(
        f"{path}/documents.parquet")
    spark.createDataFrame([(1, item), (2, None)], "item_id long, text string").write.parquet(f"{path}/benchmark.parquet")
    spark.createDataFrame([(i, 1, 0) for i in range(10, 20)], "doc_id long, quality int, toxic int").write.parquet(f"{path}/labels.parquet")
    return path


def test_columns_named_like_the_counts_give_way(spark):
    docs = spark.createDataFrame([(1, "a b", "x", 7)], "doc_id long, text string, n_lines string, n_removed int")
    assert tuple(lines.dedup_lines(docs).first()) == (1, "a b", 1, 0)


def test_held_out_toxic_texts_score_higher(spark):
    made_up = [(i, f"{prose(i, 60)} {'grobian trottel' if i % 4 == 0 else 'freund'}") for i in range(400)]  # made-up insults
    docs = spark.createDataFrame([*made_up, (401, None), (402, ""), (None, "no id")], "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(i % 4 == 0)) for i in range(0, 400)], "doc_id long, toxic int")
    got = {row.doc_id: row for row in toxicity.score_toxicity(docs, labels).collect()}
    assert len(got) == 403 and all(0 <= row.score <= 1 and row.predicted == (row.score >= 0.5) for row in got.values())
    held_out = [i for i in range(400) if crc32(str(i).encode()) % 5 == 0]
    assert all(got[i].held_out == (i in held_out) for i in range(400))
    right = [got[i].predicted == (i % 4 == 0) for i in held_out]
    assert sum(right) >= 0.9 * len(right)
    assert toxicity.score_toxicity(docs.limit(0), labels).count() == 0
