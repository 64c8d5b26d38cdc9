"""The canonical post view: latest Facebook and Instagram posts in one shape.

Cross-platform reports (overview, campaigns, scorecards) read posts through
this view: one row per post at its latest version, with the platform, the
owning account, the UTC creation time and platform-specific metric
definitions resolved into common columns.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reachlens.functions.columns import FB_REACTIONS, ig_is_story, total, z
from reachlens.operators.snapshots import latest_rows

FB_VERSION = ["saving_time", "ingest_seq"]
IG_VERSION = ["stored_event_at", "ingest_seq"]

CANONICAL = ["platform", "account_id", "post_id", "created_at", "media_type", "permalink",
             "is_story", "posts_engagement", "engagement", "clicks", "impressions", "reach",
             "reactions", "comments", "shares", "saves", "video_views"]


def _between(col: str, start, end) -> Column:
    if start is None:
        return F.lit(True)
    return (F.col(col) >= F.lit(start).cast("timestamp")) & (
        F.col(col) < F.date_add(F.lit(end), 1).cast("timestamp"))


def fb_canonical(posts: DataFrame, start=None, end=None, accounts=None) -> DataFrame:
    """Latest Facebook posts (optionally created on UTC dates [start, end])."""
    rows = posts.select("page_id", "post_id", "created_time", *FB_VERSION, "media_type",
                        "permalink", *[F.col(f"`{c}`") for c in FB_REACTIONS], "comments", "shares",
                        "post_clicks", "post_impressions", "post_impressions_unique",
                        "post_video_views")
    rows = rows.filter(_between("created_time", start, end))
    if accounts is not None:
        rows = rows.filter(F.col("page_id").isin(list(accounts)))
    latest = latest_rows(rows, ["post_id"], FB_VERSION)
    interactions = total(FB_REACTIONS + ["comments", "shares"])
    return latest.select(
        F.lit("facebook").alias("platform"), F.col("page_id").alias("account_id"), "post_id",
        F.col("created_time").alias("created_at"), "media_type", "permalink",
        F.lit(False).alias("is_story"),
        interactions.alias("posts_engagement"),
        (interactions + z("post_clicks")).alias("engagement"),
        z("post_clicks").alias("clicks"),
        z("post_impressions").alias("impressions"), z("post_impressions_unique").alias("reach"),
        total(FB_REACTIONS).alias("reactions"), z("comments").alias("comments"),
        z("shares").alias("shares"), F.lit(0).cast("bigint").alias("saves"),
        z("post_video_views").alias("video_views"))


def ig_canonical(media: DataFrame, start=None, end=None, accounts=None) -> DataFrame:
    """Latest Instagram media items (stories included, flagged)."""
    rows = media.select("instagram_id", "media_id", "post_created_at", *IG_VERSION, "media_type",
                        "entity_type", "permalink", "like_count", "comments_count", "saved",
                        "shares", "reach", "views", "video_views")
    rows = rows.filter(_between("post_created_at", start, end))
    if accounts is not None:
        rows = rows.filter(F.col("instagram_id").isin(list(accounts)))
    latest = latest_rows(rows, ["media_id"], IG_VERSION)
    eng = total(["like_count", "comments_count", "saved"])
    return latest.select(
        F.lit("instagram").alias("platform"), F.col("instagram_id").alias("account_id"),
        F.col("media_id").alias("post_id"), F.col("post_created_at").alias("created_at"),
        "media_type", "permalink", ig_is_story().alias("is_story"),
        eng.alias("posts_engagement"), eng.alias("engagement"),
        F.lit(0).cast("bigint").alias("clicks"),
        z("views").alias("impressions"), z("reach").alias("reach"),
        z("like_count").alias("reactions"), z("comments_count").alias("comments"),
        z("shares").alias("shares"), z("saved").alias("saves"),
        z("video_views").alias("video_views"))


def canonical_posts(fb_posts: DataFrame, ig_media: DataFrame, start=None, end=None,
                    platforms=("facebook", "instagram"), fb_accounts=None,
                    ig_accounts=None) -> DataFrame:
    """Latest posts of both platforms in the canonical shape."""
    parts = []
    if "facebook" in platforms:
        parts.append(fb_canonical(fb_posts, start, end, fb_accounts))
    if "instagram" in platforms:
        parts.append(ig_canonical(ig_media, start, end, ig_accounts))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
