"""YouTube payloads: traffic reports, whose values are named by position alone, and videos."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reachlens.sources.json_values import count_of

REPORT_SCHEMA = "struct<columnHeaders: array<struct<name: string>>, `rows`: array<array<string>>>"
VIDEO_SCHEMA = ("struct<id: string, snippet: struct<channelId: string, title: string, publishedAt: string>, "
                "contentDetails: struct<duration: string>, "
                "statistics: struct<viewCount: string, likeCount: string, commentCount: string>>")
#: Traffic sources that have a column of their own.
TRAFFIC_SOURCES = ["PAID", "ANNOTATION", "END_SCREEN", "CAMPAIGN_CARD", "SUBSCRIBER", "NO_LINK_OTHER", "YT_CHANNEL",
                   "YT_SEARCH", "RELATED_VIDEO", "YT_OTHER_PAGE", "EXT_URL", "PLAYLIST", "NOTIFICATION", "SHORTS"]
#: A video of up to this many seconds is a short.
SHORT_SECONDS = 60


def report_rows(payloads: DataFrame, *names: str) -> DataFrame:
    """The rows of report payloads (channel_id, payload), each value under its header's name.

    Headers may come in any order. A header that a payload lacks gives nulls."""
    report = payloads.select("channel_id", F.from_json("payload", REPORT_SCHEMA).alias("report"))
    headers = F.transform("report.columnHeaders", lambda header: header["name"])
    # position 0, where a header is missing, becomes -1, where a row has nothing
    places = [(F.array_position(headers, name) - 1).cast("int").alias(f"at_{name}") for name in names]
    return (report.select("channel_id", *places, F.explode("report.rows").alias("values"))
            .select("channel_id", *[F.get("values", F.col(f"at_{name}")).alias(name) for name in names]))


def parse_traffic(payloads: DataFrame) -> DataFrame:
    """One row per channel and day: views by traffic source, and minutes watched by
    subscribers and through all other sources. Sources without a column count nowhere."""
    rows = report_rows(payloads, "day", "insightTrafficSourceType", "views", "estimatedMinutesWatched").select(
        "channel_id", F.col("day").try_cast("date").alias("day"), F.upper("insightTrafficSourceType").alias("source"),
        count_of(F.col("views")).alias("views"), count_of(F.col("estimatedMinutesWatched")).alias("minutes"))

    def summed(value: str, sources: list[str]) -> Column:
        return F.coalesce(F.sum(F.when(F.col("source").isin(sources), F.col(value))), F.lit(0))
    others = [source for source in TRAFFIC_SOURCES if source != "SUBSCRIBER"]
    return rows.where("day is not null").groupBy("channel_id", "day").agg(
        *[summed("views", [source]).alias(f"{source.lower()}_views") for source in TRAFFIC_SOURCES],
        summed("minutes", ["SUBSCRIBER"]).alias("subscriber_minutes"), summed("minutes", others).alias("other_minutes"))


def duration_seconds(duration: Column) -> Column:
    """Seconds of an ISO 8601 duration of days, hours, minutes and seconds; 0 if it is none."""
    pattern = r"^P(?:(\d+)D)?(?:T(?:(\d+)H)?(?:(\d+)M)?(?:(\d+)S)?)?$"
    parts = [count_of(F.regexp_extract(duration, pattern, group)) * seconds
             for group, seconds in enumerate((86_400, 3_600, 60, 1), 1)]
    return F.coalesce(sum(parts[1:], parts[0]), F.lit(0))


def parse_videos(payloads: DataFrame) -> DataFrame:
    """One row per video payload; shorts are told by their duration."""
    video = F.col("video")
    seconds = duration_seconds(F.col("video.contentDetails.duration"))
    return (payloads.select(F.from_json("payload", VIDEO_SCHEMA).alias("video"))
            .where(F.coalesce(video["id"], F.lit("")) != "")
            .select(video["id"].alias("video_id"), F.col("video.snippet.channelId").alias("channel_id"),
                    F.try_to_timestamp("video.snippet.publishedAt").alias("published_at"),
                    F.coalesce("video.snippet.title", F.lit("")).alias("title"), seconds.alias("duration_seconds"),
                    F.when(seconds.between(1, SHORT_SECONDS), "short").otherwise("video").alias("media_type"),
                    *[count_of(F.col(f"video.statistics.{name}Count")).alias(f"{name}s") for name in ("view", "like", "comment")]))
