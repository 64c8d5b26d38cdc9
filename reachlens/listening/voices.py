"""Who is heard on each listening topic: topics side by side, and the accounts that mention them."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reachlens.listening.topics import MENTION_KEYS
from reachlens.operators.ranking import top_k_per_group
from reachlens.plans import requests
from reachlens.sources.tables import read_table

NAMED = "coalesce(author_id <> '', false)"


def current_mentions(stored: DataFrame, columns: list[str], posted: Column) -> DataFrame:
    """Each mention with ``columns`` as of its latest update, if ``posted`` holds then and it
    isn't marked irrelevant. Of versions updated at the same time, each column takes its
    greatest value.

    Only mentions with some version for which ``posted`` holds can qualify, so only their
    versions are collapsed."""
    names = ["posted_at", "post_irrelevant", *columns]
    keys = stored.where(posted).select(*MENTION_KEYS).distinct()
    latest = stored.join(keys, MENTION_KEYS, "left_semi").groupBy(*MENTION_KEYS).agg(
        *[F.max(F.struct("updated_at", name)).getField(name).alias(name) for name in names])
    return latest.where(posted & ~F.coalesce("post_irrelevant", F.lit(False)))


def posted_between(start: date, end: date) -> Column:
    """Posted on the UTC dates from ``start`` to ``end``."""
    return ((F.col("posted_at") >= F.lit(start).cast("timestamp"))
            & (F.col("posted_at") < F.date_add(F.lit(end), 1).cast("timestamp")))


def _total(value: Column) -> Column:
    return F.coalesce(F.sum(value), F.lit(0)).cast("bigint")


def _percent(part: Column, whole: Column, otherwise: float = 0.0) -> Column:
    return F.when(whole != 0, F.lit(100.0) * part / whole).otherwise(F.lit(otherwise))


def share_of_voice(stored: DataFrame, topics: DataFrame, start: date, end: date) -> DataFrame:
    """One row per topic: its share of the workspace's mentions, its authors and the sum of
    their audiences, engagement, and how positive it is (sentiment_score: the part of the
    engagement with positive and negative mentions that went to positive ones).

    Mentions are added up per author first, so a topic with most of the mentions is spread."""
    mentions = current_mentions(stored, ["author_id", "author_followers", "total_engagement", "sentiment_label"],
                                posted_between(start, end))
    mood, engagement = F.lower("sentiment_label"), F.coalesce("total_engagement", F.lit(0))
    authors = mentions.groupBy("topic_id", "platform", "author_id").agg(
        F.count(F.lit(1)).alias("mentions"), F.max("author_followers").alias("followers"),
        F.sum(engagement).alias("engagement"),
        *[F.count_if(mood == m).alias(m) for m in ("positive", "negative")],
        *[F.sum(F.when(mood == m, engagement)).alias(f"{m}_engagement") for m in ("positive", "negative")])
    sums = ["mentions", "engagement", "positive", "negative", "positive_engagement", "negative_engagement"]
    heard = authors.groupBy("topic_id").agg(
        *[_total(F.col(name)).alias(name) for name in sums],
        F.count_if(F.expr(NAMED)).alias("authors"), _total(F.when(F.expr(NAMED), F.col("followers"))).alias("reach"))
    rows = (topics.select("workspace_id", "topic_id").distinct().join(heard, "topic_id", "left")
            .fillna(0, [*sums, "authors", "reach"]))
    workspace = F.sum("mentions").over(Window.partitionBy("workspace_id"))
    return rows.select(
        "workspace_id", "topic_id", "mentions", _percent(F.col("mentions"), workspace).alias("share_pct"),
        "authors", "reach", "engagement",
        _percent(F.col("positive"), F.col("mentions")).alias("positive_pct"),
        _percent(F.col("negative"), F.col("mentions")).alias("negative_pct"),
        _percent(F.col("positive_engagement"), F.col("positive_engagement") + F.col("negative_engagement"), 50.0)
        .alias("sentiment_score"))


def top_voices(stored: DataFrame, start: date, end: date, k: int = 5) -> DataFrame:
    """The ``k`` accounts with most followers among those that mention each topic; on ties
    those with more mentions first. Mentions without an author are left out."""
    mentions = current_mentions(stored, ["author_id", "author_followers", "total_engagement"],
                                posted_between(start, end)).where(NAMED)
    accounts = mentions.groupBy("topic_id", "platform", "author_id").agg(
        F.coalesce(F.max("author_followers"), F.lit(0)).alias("followers"), F.count(F.lit(1)).alias("mentions"),
        _total(F.col("total_engagement")).alias("engagement"))
    order = [F.desc("followers"), F.desc("mentions"), F.asc("platform"), F.asc("author_id")]
    return top_k_per_group(accounts, ["topic_id"], order, k).select(
        "topic_id", "rank", "platform", "author_id", "followers", "mentions", "engagement")


def share_of_voice_job(spark: SparkSession, folder: str) -> DataFrame:
    return share_of_voice(read_table(spark, folder, "stored_mentions"), read_table(spark, folder, "listening_topics"),
                          requests.START, requests.END)


def top_voices_job(spark: SparkSession, folder: str) -> DataFrame:
    return top_voices(read_table(spark, folder, "stored_mentions"), requests.START, requests.END)
