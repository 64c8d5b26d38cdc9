"""Raw public page and post payloads of competitor pages to competitor
post and page-day rows.

Competitor posts keep hashtags as written in the message (``#`` removed,
repeats and case kept); the media type comes from the attachments: child
attachments make a carousel, no attachment means text, otherwise the status
type decides, and the first attachment's type where that tells nothing.
Page payloads become one profile row per fetch keyed by page and UTC day.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reachlens.sources.json_values import count_of

_COUNT = "struct<summary: struct<total_count: bigint>>"
POST_SCHEMA = (
    "struct<id: string, message: string, created_time: string, permalink_url: string, "
    "status_type: string, from: struct<id: string, name: string, followers_count: bigint>, "
    f"like: {_COUNT}, love: {_COUNT}, haha: {_COUNT}, wow: {_COUNT}, sad: {_COUNT}, "
    f"angry: {_COUNT}, thankful: {_COUNT}, comments: {_COUNT}, shares: struct<count: bigint>, "
    "child_attachments: array<struct<type: string>>, "
    "attachments: struct<data: array<struct<type: string>>>>")
PAGE_SCHEMA = ("struct<id: string, name: string, category: string, about: string, "
               "fan_count: bigint, followers_count: bigint, talking_about_count: bigint>")

# Attachment types and the media type each one means.
ATTACHMENT_MEDIA = {
    "photo": "photo", "video_inline": "video", "video": "video", "video_reel": "reel",
    "reel": "reel", "share": "link", "link": "link", "album": "album", "carousel": "carousel",
    "status": "text",
}
STATUS_MEDIA = {"added_video": "video", "added_photos": "photo", "shared_story": "link",
                "mobile_status_update": "text"}
IG_MEDIA_SCHEMA = ("struct<media: array<struct<id: string, timestamp: string, media_type: string, media_url: string, "
                   "like_count: string, comments_count: string, "
                   "children: struct<data: array<struct<media_url: string>>>>>>")
REACTIONS = ["like", "love", "haha", "wow", "sad", "angry", "thankful"]
TAG = r"#([\p{L}\p{N}_]+)"


def _lookup(value: Column, table: dict[str, str]) -> Column:
    out = None
    for raw, mapped in table.items():
        out = F.when(value == raw, mapped) if out is None else out.when(value == raw, mapped)
    return out


def competitor_media_type(p: Column) -> Column:
    first = F.try_element_at(p.getField("attachments").getField("data"), F.lit(1))
    has_children = F.coalesce(F.size(p.getField("child_attachments")) > 0, F.lit(False))
    no_attachment = first.isNull()
    by_type = _lookup(first.getField("type"), ATTACHMENT_MEDIA)
    return (F.when(has_children, "carousel").when(no_attachment, "text")
            .otherwise(F.coalesce(_lookup(p.getField("status_type"), STATUS_MEDIA), by_type)))


def parse_competitor_posts(payloads: DataFrame) -> DataFrame:
    """Rows (payload, ingested_at, ingest_seq) to competitor post rows."""
    rows = payloads.select("*", F.from_json("payload", POST_SCHEMA).alias("p")).filter(
        F.coalesce(F.col("p.id"), F.lit("")) != "")
    p = F.col("p")
    created = F.try_to_timestamp(p.getField("created_time"))
    return rows.filter(created.isNotNull()).select(
        p.getField("from").getField("id").alias("facebook_id"), p.getField("id").alias("post_id"),
        created.alias("created_at"), F.col("ingested_at").alias("inserted_at"), "ingest_seq",
        p.getField("from").getField("name").alias("page_name"),
        competitor_media_type(p).alias("media_type"), p.getField("message").alias("caption"),
        F.when(p.getField("message").isNotNull(),
               F.regexp_extract_all(p.getField("message"), F.lit(TAG), 1)).alias("hashtags"),
        *[p.getField(r).getField("summary").getField("total_count").alias(r) for r in REACTIONS],
        p.getField("comments").getField("summary").getField("total_count").alias("comments"),
        p.getField("shares").getField("count").alias("shares"),
        p.getField("from").getField("followers_count").alias("followers_count"),
        p.getField("permalink_url").alias("permalink"))


def parse_competitor_pages(payloads: DataFrame) -> DataFrame:
    """Rows (payload, ingested_at, ingest_seq) to competitor profile rows."""
    rows = payloads.select("*", F.from_json("payload", PAGE_SCHEMA).alias("p")).filter(
        F.coalesce(F.col("p.id"), F.lit("")) != "")
    p = F.col("p")
    return rows.select(
        F.md5(F.concat_ws("_", p.getField("id"), F.to_date("ingested_at").cast("string")))
        .alias("record_id"),
        p.getField("id").alias("page_id"), F.col("ingested_at").alias("inserted_at"),
        "ingest_seq", p.getField("name").alias("page_name"),
        p.getField("category").alias("page_category"), p.getField("about").alias("biography"),
        p.getField("followers_count").alias("followers_count"),
        p.getField("fan_count").alias("total_fan_count"),
        p.getField("talking_about_count").alias("talking_about_this"))


def parse_ig_competitors(payloads: DataFrame) -> DataFrame:
    """Rows (instagram_id, payload) to one row per medium with a readable time.

    A carousel's URL is that of its children in order, joined by commas; children without
    one are skipped."""
    children = F.array_join(F.filter(F.transform("medium.children.data", lambda child: child["media_url"]),
                                     lambda url: url != ""), ",")
    url = F.when(F.col("medium.media_type") == "CAROUSEL_ALBUM", children).otherwise(F.col("medium.media_url"))
    return (payloads.select("instagram_id", F.explode(F.from_json("payload", IG_MEDIA_SCHEMA)["media"]).alias("medium"))
            .select("instagram_id", F.col("medium.id").alias("post_id"),
                    F.try_to_timestamp("medium.timestamp", F.lit("yyyy-MM-dd'T'HH:mm:ssxx")).alias("created_at"),
                    F.coalesce(url, F.lit("")).alias("media_url"),
                    (count_of(F.col("medium.like_count")) + count_of(F.col("medium.comments_count"))).alias("engagement"))
            .where("created_at is not null"))
