"""TikTok video payloads to post rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reachlens.functions.columns import safe_div
from reachlens.sources.json_values import count_of

VIDEO_SCHEMA = ("struct<id: string, create_time: bigint, video_description: string, title: string, like_count: string, "
                "comment_count: string, share_count: string, view_count: string>")
#: Unicode white space.
SPACE = r"[\s\x85\p{Z}]+"


def parse_videos(payloads: DataFrame) -> DataFrame:
    """One row per video payload. Hashtags are the words of the description that start with
    ``#``, or those of the title where there is no description."""
    description = F.coalesce("video.video_description", F.lit(""))
    words = F.split(F.when(description == "", F.coalesce("video.title", F.lit(""))).otherwise(description), SPACE)
    tags = F.transform(F.filter(words, lambda word: word.startswith("#") & (word != "#")), lambda word: F.substring(word, 2, 2**31 - 1))
    engagement = sum([count_of(F.col(f"video.{name}_count")) for name in ("comment", "share")], count_of(F.col("video.like_count")))
    views = count_of(F.col("video.view_count"))
    return payloads.select(F.from_json("payload", VIDEO_SCHEMA).alias("video")).select(
        F.col("video.id").alias("post_id"), F.timestamp_seconds("video.create_time").alias("created_at"),
        description.alias("description"), tags.alias("hashtags"), engagement.alias("engagement"), views.alias("views"),
        F.when(views > 0, safe_div(engagement, views)).otherwise(0.0).alias("engagement_rate"))
