"""Listening topic rules: filtering, keyword tagging, dedup and budgets.

Topics are a small control table (one row per topic); mentions meet their
topic through an equi-join on ``topic_id``. The topic side is broadcast only
after its row count is checked against a bound; beyond it the join shuffles.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reachlens.functions.text import non_blank, term_found
from reachlens.operators.joins import broadcast_if_small
from reachlens.operators.snapshots import latest_rows
from reachlens.operators.spacing import keep_spaced

DEDUP_WINDOW = timedelta(hours=48)
# Version order of a stored mention: newest update first; on equal update
# times a labelled version wins over an unlabelled one.
MENTION_KEYS = ["topic_id", "platform", "mention_id"]


def mention_version() -> list[Column]:
    labelled = F.coalesce(F.col("sentiment_label") != "", F.lit(False))
    return [F.col("updated_at"), labelled, F.col("sentiment_label"), F.col("post_read"),
            F.col("bookmark"), F.col("post_irrelevant"), F.col("total_engagement")]


def latest_mentions(stored: DataFrame) -> DataFrame:
    """The latest version of each (topic_id, platform, mention_id)."""
    return latest_rows(stored, MENTION_KEYS, mention_version())


def _topics(topics: DataFrame) -> DataFrame:
    return broadcast_if_small(topics.select(
        "topic_id", "workspace_id", "name", "is_active", "exact_match", "case_sensitive",
        non_blank(F.col("include_keywords")).alias("kw"),
        non_blank(F.col("exclude_keywords")).alias("ex"),
        non_blank(F.col("include_any")).alias("any_"),
        non_blank(F.col("include_all")).alias("all_"),
        non_blank(F.col("include_authors")).alias("in_auth"),
        non_blank(F.col("exclude_authors")).alias("ex_auth"),
        non_blank(F.col("languages")).alias("langs"),
        non_blank(F.col("excluded_subreddits")).alias("subs"),
        "mentions_limit"), max_rows=100_000)


def passes_rules(text: Column, author: Column, language: Column, platform: Column,
                 url: Column | None) -> Column:
    """A mention row joined to its topic's rule columns passes the topic."""
    def found(k: Column) -> Column:
        return term_found(F.coalesce(text, F.lit("")), k, F.col("exact_match"),
                          F.col("case_sensitive"))

    low_text = F.lower(F.coalesce(text, F.lit("")))
    excluded = F.exists("ex", lambda k: F.contains(low_text, F.lower(k)))
    any_ok = (F.size("any_") == 0) | F.exists("any_", found)
    all_ok = F.forall("all_", found)
    low_author = F.lower(F.coalesce(author, F.lit("")))
    in_auth = (F.size("in_auth") == 0) | F.exists("in_auth", lambda a: F.lower(a) == low_author)
    ex_auth = F.exists("ex_auth", lambda a: F.lower(a) == low_author)
    lang = F.lower(F.coalesce(language, F.lit("")))
    lang_ok = (F.size("langs") == 0) | (lang == "") | F.exists("langs", lambda x: F.lower(x) == lang)
    rule = F.coalesce(F.col("is_active"), F.lit(False)) & ~excluded & any_ok & all_ok \
        & in_auth & ~ex_auth & lang_ok
    if url is not None:
        segment = F.lower(F.regexp_extract(F.coalesce(url, F.lit("")), "/r/([^/?#]+)", 1))
        sub_hit = F.exists("subs", lambda s: (F.lower(s) == segment)
                           | (F.lower(s) == F.concat(F.lit("r/"), segment)))
        rule = rule & ~((F.lower(platform) == "reddit") & (segment != "") & sub_hit)
    return F.coalesce(rule, F.lit(False))


def matched_keywords(text: Column) -> Column:
    """The topic's include keywords found in ``text``, in list order."""
    return F.filter("kw", lambda k: term_found(F.coalesce(text, F.lit("")), k,
                                              F.col("exact_match"), F.col("case_sensitive")))


def match_topics(stored: DataFrame, topics: DataFrame) -> DataFrame:
    """Latest mention versions that pass their own topic's rules."""
    latest = latest_mentions(stored.select(*MENTION_KEYS, "author_id", "post_text", "language",
                                           "url", "updated_at", "sentiment_label", "post_read",
                                           "bookmark", "post_irrelevant", "total_engagement"))
    joined = latest.join(_topics(topics), "topic_id")
    return joined.filter(passes_rules(F.col("post_text"), F.col("author_id"), F.col("language"),
                                      F.col("platform"), F.col("url"))).select(
        "topic_id", "platform", "mention_id", "author_id")


def tag_keywords(stored: DataFrame, topics: DataFrame) -> DataFrame:
    """Per latest mention version of a known topic, the keywords it contains."""
    latest = latest_mentions(stored.select(*MENTION_KEYS, "post_text", "updated_at",
                                           "sentiment_label", "post_read", "bookmark",
                                           "post_irrelevant", "total_engagement"))
    joined = latest.join(_topics(topics), "topic_id")
    return joined.select("topic_id", "platform", "mention_id",
                         matched_keywords(F.col("post_text")).alias("matched_keywords"))


ARRIVAL = ["ingested_at", "ingest_seq", "item_index"]


def dedup_items(items: DataFrame) -> DataFrame:
    """Keep the first copy of each content hash per 48-hour window, walking
    each hash in arrival order (see ``operators.spacing``)."""
    kept = keep_spaced(items, "content_hash", ARRIVAL, "ingested_at", DEDUP_WINDOW)
    return items.join(kept, ["content_hash", *ARRIVAL], "left_semi")


def dedup_mentions(payload_mentions: DataFrame) -> DataFrame:
    """Normalised items with repeated texts within 48 hours dropped."""
    kept = dedup_items(payload_mentions)
    return kept.select("ingest_seq", "item_index", "topic_id", "mention_id", "content_hash",
                       "ingested_at")


def admit_within_budget(items: DataFrame, topics: DataFrame) -> DataFrame:
    """Admit each topic's items in arrival order while its budget lasts.

    With every admitted item using one unit, an item of an active topic is
    admitted exactly when fewer than ``mentions_limit`` earlier items of the
    topic exist, so only the limit-th arrival of each topic (the cut-off)
    has to be found. Arrivals are counted per topic and minute; a running
    count over the minutes (one row per minute) finds the minute holding the
    cut-off, and only that minute's items are ranked. No topic is ever
    gathered whole.
    """
    t = _topics(topics).select("topic_id", "is_active", "mentions_limit")
    rows = items.select("ingest_seq", "item_index", "topic_id", "mention_id", "ingested_at")
    limited = rows.join(t.filter("is_active AND mentions_limit > 0"), "topic_id")
    minute = F.date_trunc("minute", "ingested_at")
    per_minute = limited.groupBy("topic_id", "mentions_limit", minute.alias("minute")).agg(
        F.count(F.lit(1)).alias("n"))
    w = (Window.partitionBy("topic_id").orderBy("minute")
         .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    running = per_minute.withColumn("through", F.sum("n").over(w))
    crossing = running.filter((F.col("through") - F.col("n") < F.col("mentions_limit"))
                              & (F.col("through") >= F.col("mentions_limit"))).select(
        "topic_id", "minute", (F.col("mentions_limit") - (F.col("through") - F.col("n")))
        .alias("nth"))
    in_minute = limited.withColumn("minute", minute).join(crossing, ["topic_id", "minute"])
    order = [F.col(c).asc() for c in ARRIVAL]
    ranked = in_minute.withColumn(
        "r", F.row_number().over(Window.partitionBy("topic_id", "minute").orderBy(*order)))
    cutoff = ranked.filter(F.col("r") == F.col("nth")).select(
        "topic_id", F.struct(*ARRIVAL).alias("cut"))
    out = rows.join(t, "topic_id", "left").join(cutoff, "topic_id", "left")
    admitted = (F.coalesce(F.col("is_active"), F.lit(False))
                & (F.col("cut").isNull() | (F.struct(*ARRIVAL) <= F.col("cut"))))
    return out.select("ingest_seq", "item_index", "topic_id", "mention_id",
                      F.coalesce(admitted, F.lit(False)).alias("admitted"))
