"""Facebook video insight payloads to the reels and video insight tables.

A payload names its metrics; they are pivoted into columns. A positive reel
play count routes the row to the reels table, everything else to videos.
Only real videos are kept: reels always; other videos when their post is a
video post, or, for pages with no stored posts, when they have views.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

VIDEO_SCHEMA = (
    "struct<id: string, post_id: string, page_id: string, created_time: string, "
    "video_insights: struct<data: array<struct<name: string, "
    "values: array<struct<value: string>>>>>>")

# Payload metric names and the columns they fill.
VIDEO_METRICS = {
    "blue_reels_play_count": "play_count",
    "fb_reels_replay_count": "replay_count",
    "post_video_view_time": "total_time_watched_ms",
    "post_impressions_unique": "impressions_unique",
    "total_video_views": "views",
    "total_video_views_organic": "organic_views",
    "total_video_views_paid": "paid_views",
    "total_video_view_total_time": "view_time_ms",
    "total_video_avg_time_watched": "avg_time_watched_ms",
}
REEL_COLUMNS = ["play_count", "replay_count", "total_time_watched_ms", "impressions_unique"]
VIDEO_COLUMNS = ["views", "organic_views", "paid_views", "view_time_ms", "avg_time_watched_ms"]
VIDEO_LIKE = ["video", "reels"]


def _metric(p: Column, name: str) -> Column:
    hit = F.filter(p.getField("video_insights").getField("data"),
                   lambda m: m.getField("name") == name)
    first = F.try_element_at(F.try_element_at(hit, F.lit(1)).getField("values"), F.lit(1))
    return first.getField("value").try_cast("double").try_cast("bigint")


def page_post_id(page_id: Column, post_id: Column) -> Column:
    """Post ids as stored posts have them, with the page in front: ``<page>_<post>``."""
    post = F.trim(post_id)
    bare = (page_id != "") & (post != "") & ~F.startswith(post, F.concat(page_id, F.lit("_")))
    return F.when(bare, F.concat_ws("_", page_id, post)).otherwise(post)


def parse_videos(payloads: DataFrame) -> DataFrame:
    """Rows (payload, ingested_at, ingest_seq) to pivoted video rows with a
    ``is_reel`` routing flag."""
    rows = payloads.select("*", F.from_json("payload", VIDEO_SCHEMA).alias("p")).filter(
        F.coalesce(F.col("p.id"), F.lit("")) != "")
    p = F.col("p")
    out = rows.select(
        p.getField("page_id").alias("page_id"),
        page_post_id(p.getField("page_id"), p.getField("post_id")).alias("post_id"),
        p.getField("id").alias("video_id"),
        F.try_to_timestamp(p.getField("created_time")).alias("created_at"),
        F.col("ingested_at").alias("fetched_at"), "ingest_seq",
        *[_metric(p, raw).alias(col) for raw, col in VIDEO_METRICS.items()])
    return out.withColumn("is_reel", F.coalesce(F.col("play_count") > 0, F.lit(False)))


def reel_rows(videos: DataFrame) -> DataFrame:
    return videos.filter("is_reel").select("page_id", "post_id", "video_id", "created_at",
                                           "fetched_at", "ingest_seq", *REEL_COLUMNS)


def real_video_rows(videos: DataFrame, posts: DataFrame) -> DataFrame:
    """Non-reel videos that are real videos: their post is a video post, or
    their page has no stored posts and the video has views."""
    candidates = videos.filter(~F.col("is_reel"))
    media = posts.select("post_id", F.lower("media_type").alias("media_type"),
                         "status_type").groupBy("post_id").agg(
        F.max(F.lower("media_type").isin(VIDEO_LIKE)
              | F.coalesce(F.col("status_type") == "added_video", F.lit(False))).alias("like_video"))
    pages = posts.select("page_id").distinct().withColumn("has_posts", F.lit(True))
    out = candidates.join(media, "post_id", "left").join(pages, "page_id", "left")
    keep = F.coalesce(F.col("like_video"), F.lit(False)) | (
        F.col("has_posts").isNull() & F.coalesce(F.col("views") > 0, F.lit(False)))
    return out.filter(keep).select("page_id", "post_id", "video_id", "created_at", "fetched_at",
                                   "ingest_seq", *VIDEO_COLUMNS)
