"""Facebook reels and video reports over the reels and video insight tables.

Insights are read at their latest fetch per post (reels) or video (videos)
and joined to the latest version of their post for engagement; daily series
cover every local day of the range.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reachlens.functions.columns import FB_REACTIONS, safe_div, total, z
from reachlens.operators.scope import Scope, restrict
from reachlens.operators.series import fill_days
from reachlens.operators.snapshots import latest_rows
from reachlens.plans.facebook import POST_VERSION

VERSION = ["fetched_at", "ingest_seq"]


def _post_engagement(posts: DataFrame) -> DataFrame:
    latest = latest_rows(posts.select("post_id", *POST_VERSION, *[F.col(f"`{c}`") for c in
                                                                  FB_REACTIONS],
                                      "comments", "shares", "post_clicks"),
                         ["post_id"], POST_VERSION)
    return latest.select("post_id", total(FB_REACTIONS).alias("reactions"),
                         z("comments").alias("comments"), z("shares").alias("shares"),
                         z("post_clicks").alias("clicks"))


def fb_reels(spark: SparkSession, reels: DataFrame, posts: DataFrame, scope: Scope) -> DataFrame:
    """Daily reels, plays, seconds watched, engagement and seconds per play."""
    rows = restrict(reels, scope, "page_id", "created_at")
    latest = latest_rows(rows, ["post_id"], VERSION).withColumn(
        "day", F.to_date(F.from_utc_timestamp("created_at", scope.tz)))
    joined = latest.join(_post_engagement(posts), "post_id", "left")
    eng = total(["reactions", "comments", "shares", "clicks"])
    daily = joined.groupBy("day").agg(
        F.count(F.lit(1)).alias("reels"), F.sum(z("play_count")).alias("plays"),
        F.sum(z("total_time_watched_ms")).alias("watched_ms"), F.sum(eng).alias("engagement"),
        F.sum(z("reactions")).alias("reactions"), F.sum(z("comments")).alias("comments"),
        F.sum(z("shares")).alias("shares"))
    measures = ["reels", "plays", "watched_ms", "engagement", "reactions", "comments", "shares"]
    out = fill_days(spark, daily, scope.start, scope.end, measures)
    seconds = F.col("watched_ms") / F.lit(1000.0)
    return out.select("day", *[F.col(c).cast("bigint") for c in ["reels", "plays"]],
                      seconds.alias("seconds_watched"),
                      *[F.col(c).cast("bigint") for c in ["engagement", "reactions", "comments",
                                                         "shares"]],
                      safe_div(seconds, F.col("plays")).alias("seconds_per_play"))


def fb_videos(spark: SparkSession, videos: DataFrame, posts: DataFrame,
              scope: Scope) -> DataFrame:
    """Daily total, organic and paid views, view seconds and interactions."""
    rows = restrict(videos, scope, "page_id", "created_at")
    latest = latest_rows(rows, ["video_id"], VERSION).withColumn(
        "day", F.to_date(F.from_utc_timestamp("created_at", scope.tz)))
    joined = latest.join(_post_engagement(posts), "post_id")
    daily = joined.groupBy("day").agg(
        F.count(F.lit(1)).alias("videos"), F.sum(z("views")).alias("views"),
        F.sum(z("organic_views")).alias("organic_views"),
        F.sum(z("paid_views")).alias("paid_views"),
        F.sum(z("view_time_ms")).alias("view_ms"),
        F.sum(total(["reactions", "comments", "shares"])).alias("interactions"))
    measures = ["videos", "views", "organic_views", "paid_views", "view_ms", "interactions"]
    out = fill_days(spark, daily, scope.start, scope.end, measures)
    return out.select("day", *[F.col(c).cast("bigint") for c in ["videos", "views",
                                                                 "organic_views", "paid_views"]],
                      (F.col("view_ms") / F.lit(1000.0)).alias("view_seconds"),
                      F.col("interactions").cast("bigint"))
