"""Reports over stored mentions: feed, KPIs, trends, distributions, usage,
export, bulk mark-read, enrichment backlog and sketch-based author counts.

Every report reads the latest version of each mention first and filters
after, so a flag changed in a newer version (read, irrelevant, sentiment)
never lets an older version reappear. Only columns that never change between
versions (topic, posting time) are filtered before the collapse.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date, datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reachlens.listening.topics import MENTION_KEYS, latest_mentions
from reachlens.operators.ranking import top_k
from reachlens.operators.spacing import positions

SENTIMENTS = ["positive", "negative", "neutral"]


@dataclass(frozen=True)
class MentionFilter:
    """Feed filters applied to latest versions; empty tuples and None mean any.

    Tags compare case-folded with a leading '#' removed; ``search`` is a
    case-insensitive substring of the text.
    """

    platforms: tuple = ()
    sentiments: tuple = ()
    any_tags: tuple = ()
    no_tags: tuple = ()
    languages: tuple = ()
    read: bool | None = None
    bookmarked: bool | None = None
    search: str | None = None

    def column(self) -> Column:
        cond = F.lit(True)
        if self.platforms:
            cond = cond & F.col("platform").isin(list(self.platforms))
        if self.sentiments:
            cond = cond & sentiment_bucket(F.col("sentiment_label")).isin(
                [x.lower() for x in self.sentiments])
        tags = _tag_entries(F.col("ai_tags"))
        norm = [t.strip().lower().lstrip("#") for t in self.any_tags]
        if norm:
            cond = cond & F.arrays_overlap(tags, F.array(*[F.lit(t) for t in norm]))
        bad = [t.strip().lower().lstrip("#") for t in self.no_tags]
        if bad:
            cond = cond & ~F.arrays_overlap(tags, F.array(*[F.lit(t) for t in bad]))
        if self.languages:
            cond = cond & F.lower(F.coalesce("language", F.lit(""))).isin(
                [x.lower() for x in self.languages])
        if self.read is not None:
            cond = cond & (F.col("post_read") == F.lit(self.read))
        if self.bookmarked is not None:
            cond = cond & (F.col("bookmark") == F.lit(self.bookmarked))
        if self.search:
            cond = cond & F.contains(F.lower(F.coalesce("post_text", F.lit(""))),
                                     F.lit(self.search.lower()))
        return F.coalesce(cond, F.lit(False))


def sentiment_bucket(label: Column) -> Column:
    """positive / negative, everything else (empty, null, other) neutral."""
    low = F.lower(F.coalesce(label, F.lit("")))
    return F.when(low == "positive", "positive").when(low == "negative", "negative") \
        .otherwise("neutral")


VERSION_COLUMNS = ["updated_at", "sentiment_label", "post_read", "bookmark", "post_irrelevant",
                   "total_engagement"]


def filtered_mentions(stored: DataFrame, topic_ids, start: date, end: date,
                      columns: list[str] | None = None) -> DataFrame:
    """Latest versions of the topics' mentions posted on UTC dates
    [start, end], irrelevant ones hidden.

    The posting time is read from the latest version. Only mentions with some
    version posted in range can qualify, so those keys are found first with a
    filter the Parquet scan applies, and only their versions are collapsed.
    """
    rows = stored
    if columns is not None:
        keep = [*MENTION_KEYS, "posted_at", *VERSION_COLUMNS]
        rows = rows.select(*keep, *[c for c in columns if c not in keep])
    if topic_ids is not None:
        rows = rows.filter(F.col("topic_id").isin(list(topic_ids)))
    in_range = (F.col("posted_at") >= F.lit(start).cast("timestamp")) & (
        F.col("posted_at") < F.date_add(F.lit(end), 1).cast("timestamp"))
    candidates = rows.filter(in_range).select(*MENTION_KEYS).distinct()
    latest = latest_mentions(rows.join(candidates, MENTION_KEYS, "left_semi"))
    return latest.filter(in_range & ~F.coalesce(F.col("post_irrelevant"), F.lit(False)))


def mention_kpis(stored: DataFrame, topic_ids, start: date, end: date) -> DataFrame:
    rows = filtered_mentions(stored, topic_ids, start, end, columns=[])
    days = (end - start).days + 1
    out = rows.agg(
        F.count(F.lit(1)).alias("total"),
        F.sum(F.when(F.col("post_read") == F.lit(False), 1).otherwise(0)).alias("unread"),
        F.sum(F.when(sentiment_bucket(F.col("sentiment_label")) == "positive", 1)
              .otherwise(0)).alias("pos"),
        F.count_distinct("topic_id").alias("topics"))
    total = F.col("total")
    return out.select(
        total.cast("bigint").alias("total"),
        F.coalesce("unread", F.lit(0)).cast("bigint").alias("unread"),
        F.when(total > 0, F.lit(100.0) * F.col("pos") / total).otherwise(F.lit(0.0))
        .alias("positive_pct"),
        F.col("topics").cast("bigint"),
        (F.floor(total * F.lit(10.0) / F.lit(days)) / F.lit(10.0)).alias("daily_mean"))


def mention_trends(stored: DataFrame, topic_ids, start: date, end: date) -> DataFrame:
    rows = filtered_mentions(stored, topic_ids, start, end, columns=[]).select(
        F.to_date("posted_at").alias("day"), "topic_id",
        sentiment_bucket(F.col("sentiment_label")).alias("sentiment"))
    series = rows.select("day", F.explode(F.array(
        F.struct(F.lit("topic").alias("kind"), F.col("topic_id").alias("series")),
        F.struct(F.lit("sentiment").alias("kind"), F.col("sentiment").alias("series")))).alias("s"))
    return series.groupBy("day", F.col("s.kind").alias("kind"), F.col("s.series").alias("series")) \
        .agg(F.count(F.lit(1)).cast("bigint").alias("mentions"))


def _tag_entries(tags: Column) -> Column:
    norm = F.transform(F.coalesce(tags, F.array().cast("array<string>")),
                       lambda t: F.regexp_replace(F.lower(F.trim(t)), "^#", ""))
    return F.array_distinct(F.filter(norm, lambda t: t != ""))


def mention_distributions(stored: DataFrame, topic_ids, start: date, end: date,
                          top_tags: int = 15) -> DataFrame:
    rows = filtered_mentions(stored, topic_ids, start, end, columns=["ai_tags"])
    sentiment = rows.groupBy(sentiment_bucket(F.col("sentiment_label")).alias("value")).agg(
        F.count(F.lit(1)).alias("mentions")).select(F.lit("sentiment").alias("dimension"),
                                                    "value", "mentions")
    platform = rows.groupBy(F.col("platform").alias("value")).agg(
        F.count(F.lit(1)).alias("mentions")).select(F.lit("platform").alias("dimension"),
                                                    "value", "mentions")
    tags = rows.select(F.explode(_tag_entries(F.col("ai_tags"))).alias("value")).groupBy(
        "value").agg(F.count(F.lit(1)).alias("mentions"))
    tags = top_k(tags, [F.col("mentions").desc(), F.col("value").asc()], top_tags).select(
        F.lit("tag").alias("dimension"), "value", "mentions")
    out = sentiment.unionByName(platform).unionByName(tags)
    return out.select("dimension", "value", F.col("mentions").cast("bigint"))


FEED_ORDERS = {
    "newest": [("posted_at", "desc"), ("mention_id", "desc"), ("topic_id", "desc")],
    "oldest": [("posted_at", "asc"), ("mention_id", "asc"), ("topic_id", "asc")],
    "engaged": [("total_engagement", "desc"), ("posted_at", "desc"), ("mention_id", "desc"),
                ("topic_id", "desc")],
}


def _after(cursor: tuple, order) -> Column:
    """Rows strictly after the cursor in the sort order (keyset paging)."""
    cond = None
    for i in range(len(order) - 1, -1, -1):
        col, direction = order[i]
        value = F.lit(cursor[i])
        beyond = F.col(col) < value if direction == "desc" else F.col(col) > value
        cond = beyond if cond is None else beyond | ((F.col(col) == value) & cond)
    return cond


def mention_feed(stored: DataFrame, topic_ids, start: date, end: date, sort: str = "newest",
                 sentiment: str | None = None, read: bool | None = None,
                 after: tuple | None = None, limit: int = 25) -> DataFrame:
    """One page of a topic feed with keyset paging."""
    order = FEED_ORDERS[sort]
    rows = filtered_mentions(stored, topic_ids, start, end, columns=[])
    if sentiment:
        rows = rows.filter(sentiment_bucket(F.col("sentiment_label")) == sentiment.lower())
    if read is not None:
        rows = rows.filter(F.col("post_read") == F.lit(read))
    if after is not None:
        rows = rows.filter(_after(after, order))
    limit = min(max(int(limit), 1), 100)
    cols = [F.col(c).desc() if d == "desc" else F.col(c).asc() for c, d in order]
    page = top_k(rows, cols, limit, rank_col="position")
    return page.select(F.col("position").cast("bigint"), "topic_id", "platform", "mention_id",
                       "posted_at", "total_engagement", "sentiment_label", "post_read")


def mention_usage(stored: DataFrame, topics: DataFrame) -> DataFrame:
    """Mentions used per topic and workspace against the topics' limits."""
    used = (stored.select("topic_id", "platform", "mention_id").distinct()
            .groupBy("topic_id").agg(F.count(F.lit(1)).alias("used")))
    per_topic = topics.select("topic_id", "workspace_id", "mentions_limit").join(
        used, "topic_id", "left").select(
        "workspace_id", "topic_id", F.coalesce("used", F.lit(0)).cast("bigint").alias("used"),
        F.col("mentions_limit").cast("bigint").alias("mention_limit"))
    topic_rows = per_topic.select(
        F.lit("topic").alias("level"), "workspace_id", "topic_id", "used", "mention_limit",
        F.when(F.col("mention_limit") == 0, F.lit(None))
        .otherwise(F.greatest(F.col("mention_limit") - F.col("used"), F.lit(0))).cast("bigint")
        .alias("remaining"),
        ((F.col("mention_limit") > 0) & (F.col("used") >= F.col("mention_limit")))
        .alias("limit_reached"))
    workspace_rows = per_topic.groupBy("workspace_id").agg(
        F.sum("used").cast("bigint").alias("used")).select(
        F.lit("workspace").alias("level"), "workspace_id", F.lit(None).cast("string")
        .alias("topic_id"), "used", F.lit(None).cast("bigint").alias("mention_limit"),
        F.lit(None).cast("bigint").alias("remaining"), F.lit(None).cast("boolean")
        .alias("limit_reached"))
    return topic_rows.unionByName(workspace_rows)


def export_rows(stored: DataFrame, topics: DataFrame, topic_ids, start: date,
                end: date) -> DataFrame:
    """The rows of the mention CSV export."""
    rows = filtered_mentions(stored, topic_ids, start, end)
    names = topics.select("topic_id", F.col("name").alias("topic_name"))
    out = rows.join(names, "topic_id", "left")
    return out.select(
        F.date_format("posted_at", "yyyy-MM-dd").alias("date"), "platform",
        F.coalesce("topic_name", "topic_id").alias("topic"), F.col("author_name").alias("author"),
        F.col("author_followers").alias("followers"), F.col("post_text").alias("content"),
        F.coalesce("sentiment_label", F.lit("")).alias("sentiment"),
        F.col("total_engagement").alias("engagement"),
        F.array_join(F.coalesce("ai_tags", F.array().cast("array<string>")), ", ").alias("tags"),
        "url", "mention_id", "topic_id")


def write_mentions_csv(rows: DataFrame, path: str) -> None:
    """Write the export as one CSV file set with a header; values containing
    commas, quotes or new lines are quoted and escaped."""
    (rows.write.mode("overwrite").option("header", True).option("quoteAll", True)
     .option("escape", '"').option("multiLine", True)
     .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False).csv(path))


def read_mentions_csv(spark: SparkSession, path: str) -> DataFrame:
    return (spark.read.option("header", True).option("multiLine", True).option("escape", '"')
            .schema("date string, platform string, topic string, author string, followers bigint, "
                    "content string, sentiment string, engagement bigint, tags string, "
                    "url string, mention_id string, topic_id string").csv(path))


def mark_mentions_read(stored: DataFrame, topic_ids, start: date, end: date,
                       as_of: datetime) -> DataFrame:
    """New read versions of every unread matching mention, stamped ``as_of``."""
    rows = filtered_mentions(stored, topic_ids, start, end).filter(
        F.col("post_read") == F.lit(False))
    return rows.withColumn("post_read", F.lit(True)).withColumn(
        "updated_at", F.lit(as_of).cast("timestamp")).select(*stored.columns)


PATCHABLE = ["post_read", "bookmark", "post_irrelevant", "sentiment_override"]


def patch_mentions(stored: DataFrame, patches: DataFrame, as_of: datetime) -> DataFrame:
    """New versions applying user patches to the latest versions.

    ``patches`` holds the mention key and any of read, bookmark, irrelevant
    and sentiment override; a null field leaves the value as it is. Patches
    that change nothing and patches for unknown mentions give no row.
    """
    given = [c for c in PATCHABLE if c in patches.columns]
    p = patches.select(*MENTION_KEYS, *[F.col(c).alias(f"_new_{c}") for c in given])
    joined = latest_mentions(stored).join(p, MENTION_KEYS)
    changed = F.lit(False)
    for c in given:
        new = F.col(f"_new_{c}")
        changed = changed | (new.isNotNull() & ~new.eqNullSafe(F.col(c)))
    joined = joined.withColumn("_changed", changed)
    for c in given:
        joined = joined.withColumn(c, F.coalesce(F.col(f"_new_{c}"), F.col(c)))
    out = joined.filter("_changed").withColumn("updated_at", F.lit(as_of).cast("timestamp"))
    return out.select(*stored.columns)


def append_versions(rows: DataFrame, path: str) -> None:
    """Append new mention versions to the stored mention table."""
    rows.write.mode("append").parquet(path)


def waiting_for_enrichment(stored: DataFrame) -> DataFrame:
    """Latest versions with text but without a sentiment label or tags."""
    latest = latest_mentions(stored.select(*MENTION_KEYS, "post_text", "ai_tags",
                                           *VERSION_COLUMNS))
    return latest.filter(
        (F.coalesce(F.trim("post_text"), F.lit("")) != "")
        & ((F.coalesce(F.col("sentiment_label"), F.lit("")) == "")
           | (F.coalesce(F.size("ai_tags"), F.lit(0)) <= 0)))


def enrichment_backlog(stored: DataFrame, as_of: Column) -> DataFrame:
    """Mentions updated 2 minutes to 24 hours before ``as_of`` still lacking a
    sentiment label or tags, oldest first."""
    waiting = waiting_for_enrichment(stored).filter(
        (F.col("updated_at") >= as_of - F.expr("INTERVAL 24 HOURS"))
        & (F.col("updated_at") <= as_of - F.expr("INTERVAL 2 MINUTES")))
    numbered = positions(waiting.select(F.lit(0).alias("all"), *MENTION_KEYS, "updated_at"), "all",
                         ["updated_at", *MENTION_KEYS], "position")
    return numbered.select("position", *MENTION_KEYS, "updated_at")


def daily_mention_stats(stored: DataFrame) -> DataFrame:
    """Mentions, sentiment counts and engagement per UTC day, topic and platform."""
    latest = latest_mentions(stored.select(*MENTION_KEYS, "posted_at", *VERSION_COLUMNS))
    s = sentiment_bucket(F.col("sentiment_label"))
    return latest.groupBy(F.to_date("posted_at").alias("day"), "topic_id", "platform").agg(
        F.count(F.lit(1)).cast("bigint").alias("mentions"),
        F.sum(F.when(s == "positive", 1).otherwise(0)).cast("bigint").alias("positive"),
        F.sum(F.when(s == "negative", 1).otherwise(0)).cast("bigint").alias("negative"),
        F.sum(F.when(s == "neutral", 1).otherwise(0)).cast("bigint").alias("neutral"),
        F.coalesce(F.sum("total_engagement"), F.lit(0)).cast("bigint").alias("engagement"))


def approx_topic_authors(stored: DataFrame, lg_k: int = 14) -> DataFrame:
    """Exact mentions and approximate distinct authors per topic and month,
    plus a whole-range row per topic merged from the monthly sketches."""
    rows = stored.select("topic_id", "platform", "mention_id", "author_id",
                         F.trunc(F.to_date("posted_at"), "month").alias("month"))
    # A version without a posting time has no month: it counts only in the
    # whole-range row, whose month is null.
    by_month = rows.groupBy("topic_id", "month").agg(
        F.count_distinct("platform", "mention_id").alias("mentions"),
        F.hll_sketch_agg("author_id", lg_k).alias("sketch"))
    monthly = by_month.filter(F.col("month").isNotNull())
    mentions_all = rows.select("topic_id", "platform", "mention_id").distinct().groupBy(
        "topic_id").agg(F.count(F.lit(1)).alias("mentions"))
    merged = by_month.groupBy("topic_id").agg(F.hll_union_agg("sketch").alias("sketch"))
    whole = merged.join(mentions_all, "topic_id").select(
        "topic_id", F.lit(None).cast("date").alias("month"), "mentions", "sketch")
    out = monthly.unionByName(whole)
    return out.select("topic_id", "month", F.col("mentions").cast("bigint"),
                      F.hll_sketch_estimate("sketch").cast("bigint").alias("approx_authors"))


def visible_topics(views: DataFrame, topics: DataFrame) -> DataFrame:
    """Each view's topics that belong to its workspace; a view listing no
    topics sees every topic of its workspace. One row per (view, topic)."""
    ws_topics = topics.select("workspace_id", "topic_id")
    listed = views.select("workspace_id", "view_id", F.explode("topic_ids").alias("topic_id"))
    listed = listed.join(ws_topics, ["workspace_id", "topic_id"], "left_semi")
    open_views = views.filter(F.coalesce(F.size("topic_ids"), F.lit(0)) <= 0).select(
        "workspace_id", "view_id").join(ws_topics, "workspace_id")
    return listed.unionByName(open_views.select("workspace_id", "view_id", "topic_id"))


def saved_view_counts(stored: DataFrame, views: DataFrame,
                      topics: DataFrame | None = None) -> DataFrame:
    """Matching mentions for every saved view.

    ``views``: workspace_id, view_id, topic_ids, platforms, sentiments
    (empty = any), date_from, date_to (null = open; UTC posting dates) and
    read (null = any). Latest versions are first counted per (topic,
    platform, sentiment, day, read) cell; views then sum the cells they
    select, so the join carries cells, not mentions.
    """
    latest = latest_mentions(stored.select(*MENTION_KEYS, "posted_at", *VERSION_COLUMNS))
    cells = latest.filter(~F.coalesce(F.col("post_irrelevant"), F.lit(False))).groupBy(
        "topic_id", "platform", sentiment_bucket(F.col("sentiment_label")).alias("sentiment"),
        F.to_date("posted_at").alias("day"), F.col("post_read").alias("read_flag")).agg(
        F.count(F.lit(1)).alias("n"))
    filters = views.select("workspace_id", "view_id", "platforms", "sentiments", "date_from",
                           "date_to", "read")
    if topics is not None:
        per_topic = visible_topics(views, topics).join(filters, ["workspace_id", "view_id"])
    else:
        per_topic = views.select("workspace_id", "view_id", "platforms", "sentiments",
                                 "date_from", "date_to", "read",
                                 F.explode("topic_ids").alias("topic_id"))
    joined = per_topic.join(cells, "topic_id")
    lower = F.transform(F.coalesce("sentiments", F.array().cast("array<string>")), F.lower)
    match = ((F.coalesce(F.size("platforms"), F.lit(0)) <= 0)
             | F.array_contains("platforms", F.col("platform"))) \
        & ((F.size(lower) == 0) | F.array_contains(lower, F.col("sentiment"))) \
        & (F.col("date_from").isNull() | (F.col("day") >= F.col("date_from"))) \
        & (F.col("date_to").isNull() | (F.col("day") <= F.col("date_to"))) \
        & (F.col("read").isNull() | (F.col("read_flag") == F.col("read")))
    counts = joined.filter(F.coalesce(match, F.lit(False))).groupBy("workspace_id", "view_id") \
        .agg(F.sum("n").alias("mentions"))
    return views.select("workspace_id", "view_id").join(
        counts, ["workspace_id", "view_id"], "left").select(
        "workspace_id", "view_id", F.coalesce("mentions", F.lit(0)).cast("bigint")
        .alias("mentions"))


def apply_enrichment(stored: DataFrame, scores: DataFrame, as_of: datetime) -> DataFrame:
    """New mention versions carrying model scores.

    ``scores`` holds (topic_id, platform, mention_id, sentiment_label,
    sentiment_score, ai_tags) from the scoring service. Each score is joined
    onto the mention's latest version, so flags a user changed after the
    mention was queued (read, bookmark, irrelevant, override) are kept, and
    the new version is stamped ``as_of``. Scores for unknown mentions are
    ignored; a mention scored twice takes one of its scores (the greatest).
    """
    one = scores.groupBy(*MENTION_KEYS).agg(F.max(F.struct(
        "sentiment_label", "sentiment_score", "ai_tags")).alias("s"))
    latest = latest_mentions(stored)
    out = (latest.join(one, MENTION_KEYS)
           .withColumn("sentiment_label", F.col("s.sentiment_label"))
           .withColumn("sentiment_score", F.col("s.sentiment_score"))
           .withColumn("ai_tags", F.col("s.ai_tags"))
           .withColumn("updated_at", F.lit(as_of).cast("timestamp")))
    return out.select(*stored.columns)
