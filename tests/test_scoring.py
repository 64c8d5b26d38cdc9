"""Sentiment and tags follow the words of made-up mentions."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import functions as F

from reachlens.listening import scoring
from reachlens.listening.jobs import enrich_mentions_job
from reachlens.listening.reports import latest_mentions, waiting_for_enrichment
from reachlens.sources.tables import SCHEMAS, read_table

WORDS = [f"word{i}" for i in range(40)]
MOODS = {"positive": "lovely", "negative": "awful", "neutral": "plain"}


def _mentions(spark, rows):
    names = [part.split()[0] for part in SCHEMAS["stored_mentions"].split(", ")]
    made_up = [{"mention_id": f"m{i}", "topic_id": "t", "platform": "web", "post_text": text, "sentiment_label": label,
                "sentiment_override": override, "ai_tags": tags, "updated_at": datetime(2024, 1, 1)}
               for i, (text, label, override, tags) in enumerate(rows)]
    return spark.createDataFrame([tuple(row.get(name) for name in names) for row in made_up], SCHEMAS["stored_mentions"])


def test_scores_depend_on_the_text(spark):
    texts = [(mood, " ".join([*WORDS[i % 30:i % 30 + 8], MOODS[mood]])) for i in range(60) for mood in MOODS]
    known = [(text, mood, None, [f"about {mood}"]) for mood, text in texts[:120]]
    known[0] = (known[0][0], "negative", "Positive", known[0][3])  # a user put the label right
    stored = _mentions(spark, [*known, *[(text, "", None, []) for _, text in texts[120:]]])
    got = {int(r.mention_id[1:]): r for r in scoring.score_mentions(stored, stored.where("sentiment_label = ''")).collect()}
    assert len(got) == 60
    for i, row in got.items():
        mood = texts[i][0]
        assert (row.sentiment_label, row.ai_tags) == (mood, [f"about {mood}"])
        assert row.sentiment_score * {"positive": 1, "negative": -1}.get(mood, 0) > 0 or mood == "neutral"


def test_one_or_no_known_label(spark):
    stored = _mentions(spark, [("a b", "positive", "", None), ("c", None, None, None)])
    got = scoring.score_mentions(stored, stored.where("post_text = 'c'")).first()
    assert (got.sentiment_label, got.sentiment_score, got.ai_tags) == ("positive", 1.0, [])
    got = scoring.score_mentions(stored.where("post_text = 'c'"), stored).collect()
    assert {(r.sentiment_label, r.sentiment_score) for r in got} == {("neutral", 0.0)}


def test_enrichment_round(spark, odd_dir):
    stored = read_table(spark, odd_dir, "stored_mentions")
    waiting = waiting_for_enrichment(stored)
    new = enrich_mentions_job(spark, odd_dir)
    assert new.count() == waiting.count() > 0
    after = stored.unionByName(new)
    assert waiting_for_enrichment(after).count() == 0
    keys = ["topic_id", "platform", "mention_id"]
    flags = ["post_read", "bookmark", "post_irrelevant", "sentiment_override", "post_text"]
    before = latest_mentions(stored).join(new.select(*keys), keys, "left_semi")
    latest = latest_mentions(after).join(new.select(*keys), keys, "left_semi")
    def rows(df):
        return sorted((tuple(r) for r in df.select(*keys, *flags).collect()), key=repr)
    assert rows(before) == rows(latest)
    assert latest.filter(F.col("sentiment_label") == "").count() == 0
