"""Raw Instagram media payloads to typed media snapshot rows.

A media payload carries the item's fields and an ``insights`` list of named
metric series. The product type decides the entity (feed post, story or
reel) and reels always get the REELS media type; hashtags are the distinct
``#tags`` of the caption, sorted. Items without an id or a parseable
timestamp are dropped.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MEDIA_SCHEMA = (
    "struct<id: string, username: string, media_type: string, media_product_type: string, "
    "caption: string, permalink: string, timestamp: string, like_count: bigint, "
    "comments_count: bigint, "
    "insights: struct<data: array<struct<name: string, values: array<struct<value: string>>>>>>")

# Insight names in the payload and the snapshot columns they fill.
MEDIA_INSIGHTS = {
    "saved": "saved", "shares": "shares", "reach": "reach", "impressions": "impressions",
    "views": "views", "video_views": "video_views", "replies": "replies", "exits": "exits",
    "taps_forward": "taps_forward", "taps_back": "taps_back",
    "ig_reels_avg_watch_time": "reels_avg_watch_time",
    "ig_reels_video_view_total_time": "reels_total_watch_time",
}
PRODUCT_ENTITY = {"FEED": "POST", "STORY": "STORY", "REELS": "REELS"}
TAG = r"#([\p{L}\p{N}_]+)"


def _metric(p: Column, name: str) -> Column:
    hit = F.filter(p.getField("insights").getField("data"), lambda m: m.getField("name") == name)
    first = F.try_element_at(F.try_element_at(hit, F.lit(1)).getField("values"), F.lit(1))
    return first.getField("value").try_cast("double").try_cast("bigint")


def caption_hashtags(caption: Column) -> Column:
    return F.array_sort(F.array_distinct(F.regexp_extract_all(
        F.coalesce(caption, F.lit("")), F.lit(TAG), 1)))


def parse_media(payloads: DataFrame) -> DataFrame:
    """Rows (instagram_id, payload, ingested_at, ingest_seq) to media snapshots."""
    rows = payloads.select("*", F.from_json("payload", MEDIA_SCHEMA).alias("p"))
    p = F.col("p")
    created = F.try_to_timestamp(p.getField("timestamp"))
    rows = rows.filter((F.coalesce(p.getField("id"), F.lit("")) != "") & created.isNotNull())
    product = F.upper(F.coalesce(p.getField("media_product_type"), F.lit("FEED")))
    entity = None
    for raw, mapped in PRODUCT_ENTITY.items():
        cond = product == raw
        entity = F.when(cond, mapped) if entity is None else entity.when(cond, mapped)
    entity = entity.otherwise("POST")
    media_type = F.when(product == "REELS", "REELS").otherwise(p.getField("media_type"))
    return rows.select(
        "instagram_id", p.getField("id").alias("media_id"), created.alias("post_created_at"),
        F.col("ingested_at").alias("stored_event_at"), "ingest_seq",
        p.getField("username").alias("username"), media_type.alias("media_type"),
        entity.alias("entity_type"), p.getField("caption").alias("caption"),
        caption_hashtags(p.getField("caption")).alias("hashtags"),
        p.getField("permalink").alias("permalink"),
        p.getField("like_count").alias("like_count"),
        p.getField("comments_count").alias("comments_count"),
        *[_metric(p, raw).alias(col) for raw, col in MEDIA_INSIGHTS.items()])


# ---------------------------------------------------------------- account insights

ACCOUNT_SCHEMA = (
    "struct<id: string, followers_count: bigint, follows_count: bigint, media_count: bigint, "
    "data: array<struct<name: string, period: string, "
    "values: array<struct<value: string, end_time: string>>>>>")
ACCOUNT_NUMBERS = ["impressions", "reach", "profile_views", "accounts_engaged", "views"]
ACCOUNT_BREAKDOWNS = ["online_followers", "audience_country", "audience_city",
                     "audience_gender_age"]
PROFILE_COUNTS = ["followers_count", "follows_count", "media_count"]


def parse_account_insights(payloads: DataFrame) -> DataFrame:
    """Rows (payload, ingested_at, ingest_seq) to account-day rows.

    Daily values close their day at ``end_time``, so the day starts one day
    earlier; profile counts (followers, follows, media) are copied onto every
    day of the payload; breakdown objects become ``key:count`` arrays.
    """
    rows = payloads.select("ingested_at", "ingest_seq",
                           F.from_json("payload", ACCOUNT_SCHEMA).alias("p")).filter(
        F.coalesce(F.col("p.id"), F.lit("")) != "")
    values = rows.select("ingested_at", "ingest_seq",
                         F.col("p.id").alias("instagram_id"),
                         *[F.col(f"p.{c}").alias(c) for c in PROFILE_COUNTS],
                         F.explode("p.data").alias("m")).select(
        "*", F.col("m.name").alias("name"), F.explode("m.values").alias("v")).select(
        "instagram_id", "ingested_at", "ingest_seq", *PROFILE_COUNTS, "name",
        F.col("v.value").alias("value"),
        (F.try_to_timestamp(F.col("v.end_time")) - F.expr("INTERVAL 1 DAY")).alias("day_start"))
    keys = ["instagram_id", "day_start", "ingested_at", "ingest_seq", *PROFILE_COUNTS]
    wide = values.filter(F.col("day_start").isNotNull()).groupBy(*keys).agg(
        *[F.max(F.when(F.col("name") == m, F.col("value").try_cast("double"))).try_cast("bigint")
          .alias(m) for m in ACCOUNT_NUMBERS],
        *[F.max(F.when(F.col("name") == m, F.col("value"))).alias(f"_{m}")
          for m in ACCOUNT_BREAKDOWNS])

    def entries(c: str) -> Column:
        m = F.from_json(F.col(f"_{c}"), "map<string,string>")
        arr = F.transform(F.map_entries(m), lambda e: F.concat(e.getField("key"), F.lit(":"),
                                                                 F.coalesce(e.getField("value"),
                                                                            F.lit(""))))
        return F.coalesce(arr, F.array().cast("array<string>"))

    return wide.select(
        "instagram_id",
        F.md5(F.concat_ws("_", "instagram_id", F.to_date("day_start").cast("string")))
        .alias("record_id"),
        F.col("day_start").alias("created_time"), F.col("ingested_at").alias("stored_event_at"),
        "ingest_seq", *PROFILE_COUNTS, *ACCOUNT_NUMBERS,
        *[entries(c).alias(c) for c in ACCOUNT_BREAKDOWNS])
