"""Scheduled listening runs over the stored tables of one folder.

Standing parameters: every topic, posting dates of the standing request
(UTC), newest-first feed pages of 25, and the request clock for bulk
mark-read. The enrichment backlog looks back from one hour after the newest
stored version, the moment a run right after the last write would see.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reachlens.listening import payloads as P
from reachlens.listening import reports as R
from reachlens.listening import topics as T
from reachlens.listening.ingest import ingest_mentions
from reachlens.listening.scoring import score_mentions
from reachlens.plans import requests
from reachlens.sources.tables import read_table


def _stored(spark, folder):
    return read_table(spark, folder, "stored_mentions")


def _topics(spark, folder):
    return read_table(spark, folder, "listening_topics")


def _payloads(spark, folder):
    return read_table(spark, folder, "mention_payloads")


def normalize_mentions_job(spark: SparkSession, folder: str) -> DataFrame:
    return P.normalize_mentions(_payloads(spark, folder))


def route_dead_letters_job(spark: SparkSession, folder: str) -> DataFrame:
    return P.route_dead_letters(_payloads(spark, folder))


def match_topics_job(spark: SparkSession, folder: str) -> DataFrame:
    return T.match_topics(_stored(spark, folder), _topics(spark, folder))


def tag_keywords_job(spark: SparkSession, folder: str) -> DataFrame:
    return T.tag_keywords(_stored(spark, folder), _topics(spark, folder))


def dedup_mentions_job(spark: SparkSession, folder: str) -> DataFrame:
    return T.dedup_mentions(P.normalize_mentions(_payloads(spark, folder)))


def admit_within_budget_job(spark: SparkSession, folder: str) -> DataFrame:
    return T.admit_within_budget(P.normalize_mentions(_payloads(spark, folder)),
                                 _topics(spark, folder))


def mention_kpis_job(spark: SparkSession, folder: str) -> DataFrame:
    return R.mention_kpis(_stored(spark, folder), None, requests.START, requests.END)


def mention_trends_job(spark: SparkSession, folder: str) -> DataFrame:
    return R.mention_trends(_stored(spark, folder), None, requests.START, requests.END)


def mention_distributions_job(spark: SparkSession, folder: str) -> DataFrame:
    return R.mention_distributions(_stored(spark, folder), None, requests.START, requests.END)


def mention_feed_job(spark: SparkSession, folder: str) -> DataFrame:
    return R.mention_feed(_stored(spark, folder), None, requests.START, requests.END, "newest")


def mention_usage_job(spark: SparkSession, folder: str) -> DataFrame:
    return R.mention_usage(_stored(spark, folder), _topics(spark, folder))


def export_mentions_csv_job(spark: SparkSession, folder: str) -> DataFrame:
    return R.export_rows(_stored(spark, folder), _topics(spark, folder), None, requests.START,
                         requests.END)


def mark_mentions_read_job(spark: SparkSession, folder: str) -> DataFrame:
    rows = R.mark_mentions_read(_stored(spark, folder), None, requests.START, requests.END,
                                requests.AS_OF)
    return rows.select("topic_id", "platform", "mention_id", "post_read", "bookmark",
                       "sentiment_label", "updated_at")


def enrichment_backlog_job(spark: SparkSession, folder: str) -> DataFrame:
    stored = _stored(spark, folder)
    as_of = stored.select(F.max("updated_at") + F.expr("INTERVAL 1 HOUR")).scalar()
    return R.enrichment_backlog(stored, as_of)


def daily_mention_stats_job(spark: SparkSession, folder: str) -> DataFrame:
    return R.daily_mention_stats(_stored(spark, folder))


def approx_topic_authors_job(spark: SparkSession, folder: str) -> DataFrame:
    return R.approx_topic_authors(_stored(spark, folder))


def ingest_mention_stream_job(spark: SparkSession, folder: str) -> DataFrame:
    """The rows the streaming ingest stores, computed over the whole table."""
    return ingest_mentions(_payloads(spark, folder), _topics(spark, folder))


def enrich_mentions_job(spark: SparkSession, folder: str) -> DataFrame:
    """New versions of all mentions that wait for a sentiment or tags, scored by their text."""
    stored = _stored(spark, folder)
    return R.apply_enrichment(stored, score_mentions(stored, R.waiting_for_enrichment(stored)), requests.AS_OF)
