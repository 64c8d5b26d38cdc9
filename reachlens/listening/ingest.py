"""From raw payloads to stored mentions: the batch form of the ingest.

Items of normalised payloads are written when their topic exists, is active
and its rules pass (applied to the item's text, author, language and
platform); among passing items the first copy of a text per 48 hours is kept,
and every written row carries the topic keywords it contains.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reachlens.listening.payloads import normalize_mentions
from reachlens.listening.topics import _topics, dedup_items, matched_keywords, passes_rules

STORED_COLUMNS = ["ingest_seq", "item_index", "topic_id", "platform", "mention_id", "author_id",
                  "post_text", "language", "posted_at", "total_engagement", "content_hash",
                  "matched_keywords"]


def passing_items(items: DataFrame, topics: DataFrame) -> DataFrame:
    """Normalised items that pass their topic's rules, with matched keywords."""
    joined = items.join(_topics(topics), "topic_id")
    ok = passes_rules(F.col("post_text"), F.col("author_id"), F.col("language"),
                      F.col("platform"), None)
    return joined.filter(ok).select(*items.columns,
                                    matched_keywords(F.col("post_text")).alias("matched_keywords"))


def ingest_mentions(payloads: DataFrame, topics: DataFrame) -> DataFrame:
    """The stored mention rows a full run over ``payloads`` writes."""
    passing = passing_items(normalize_mentions(payloads), topics)
    return dedup_items(passing).select(*STORED_COLUMNS)
