"""YouTube reports over the snapshots of videos, channels and their traffic.

Channel-days, traffic and videos are read at their latest version; dates are UTC.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reachlens.functions.columns import safe_div, total, z
from reachlens.operators.scope import Scope, account_filter, period_label
from reachlens.operators.series import bucket_time, buckets, carried_gauge, running_total
from reachlens.operators.snapshots import latest_rows
from reachlens.plans import requests
from reachlens.sources.tables import read_table

VERSION = ["inserted_at", "ingest_seq"]
COUNTERS = ["likes", "dislikes", "comments", "shares"]


def _both_periods(day: Column, scope: Scope) -> Column:
    before = scope.previous()
    return day.between(F.lit(before[0] if before else scope.start), F.lit(scope.end))


def _compared(frame: DataFrame, measures: dict[str, tuple]) -> DataFrame:
    """(metric, current, previous) for each name: (aggregate, column); 0 where there is nothing."""
    def over(period: str, how, value: Column) -> Column:
        found = how(F.when(F.col("period") == period, value)).cast("double")
        return F.coalesce(found, F.lit(0.0)).alias(period)
    rows = F.array(*[F.struct(F.lit(name).alias("metric"), over("current", how, value),
                              over("previous", how, value))
                     for name, (how, value) in measures.items()])
    return frame.agg(rows.alias("rows")).select(F.inline("rows"))


def youtube_summary(snapshots: DataFrame, videos: DataFrame, scope: Scope) -> DataFrame:
    """Ten headline metrics for the period and the one before, one row each."""
    snapshots = snapshots.filter(account_filter("channel_id", scope.accounts))
    label = period_label(F.col("day"), scope).alias("period")
    flows = ["views", *COUNTERS, "estimated_minutes_watched", "average_view_duration"]
    activity = latest_rows(
        snapshots.filter((F.col("record") == "activity") & _both_periods(F.col("day"), scope))
        .select("channel_id", "day", *VERSION, *flows), ["channel_id", "day"], VERSION)
    measures = {"watch_minutes": (F.sum, F.col("estimated_minutes_watched"))}
    measures |= {name: (F.sum, F.col(name)) for name in ["views", *COUNTERS]}
    measures |= {"engagement": (F.sum, total(COUNTERS)),
                 "avg_view_duration": (F.avg, F.col("average_view_duration"))}
    out = _compared(activity.select("*", label), measures)

    counts = (snapshots.filter((F.col("record") == "channel") & (F.col("subscriber_count") != 0))
              .select("channel_id", *VERSION, "subscriber_count", F.to_date("inserted_at").alias("day"))
              .filter(_both_periods(F.col("day"), scope)).select("*", label))
    subscribers = latest_rows(counts, ["channel_id", "period"], VERSION)
    out = out.unionByName(_compared(subscribers, {"subscribers": (F.sum, F.col("subscriber_count"))}))

    latest = latest_rows(videos.select("video_id", "channel_id", "published_at", *VERSION),
                         ["video_id"], VERSION)
    published = (latest.filter(account_filter("channel_id", scope.accounts))
                 .withColumn("day", F.to_date("published_at")).select("*", label))
    out = out.unionByName(_compared(published, {"videos": (F.count, F.lit(1))}))
    return out.withColumn("change_pct", safe_div(100 * (F.col("current") - F.col("previous")),
                                                 F.col("previous")))


def youtube_ranked_videos(videos: DataFrame, scope: Scope, metric: str = "views",
                          k: int = 15) -> DataFrame:
    """The ``k`` best and worst videos published in the range by ``metric``."""
    latest = latest_rows(videos, ["video_id"], VERSION).filter(
        account_filter("channel_id", scope.accounts)
        & F.to_date("published_at").between(F.lit(scope.start), F.lit(scope.end)))
    rows = latest.withColumn("engagement", total(COUNTERS)).withColumns(
        {"value": z(metric).cast("double"), "views": z("views")})

    def ranked(name: str, first: Column) -> DataFrame:
        order = [first, F.col("published_at"), F.col("video_id")]
        return rows.orderBy(*order).limit(k).select(
            F.lit(name).alias("list"), F.row_number().over(Window.orderBy(*order)).alias("rank"),
            "video_id", "channel_id", "title", "media_type", "published_at", "value",
            F.col("views").cast("bigint"), F.col("engagement").cast("bigint"))
    return ranked("top", F.col("value").desc()).unionByName(ranked("least", F.col("value").asc()))


def youtube_views_trend(snapshots: DataFrame, scope: Scope, grain: str = "day") -> DataFrame:
    """Views and minutes from subscribers and others per channel and day or month."""
    traffic = snapshots.filter((F.col("record") == "traffic")
                               & account_filter("channel_id", scope.accounts))
    latest = latest_rows(
        traffic.filter(F.col("day").between(F.lit(scope.start), F.lit(scope.end)))
        .select("channel_id", "day", "source", *VERSION, "views", "minutes_watched"),
        ["channel_id", "day", "source"], VERSION)
    own = F.coalesce(F.col("source") == "SUBSCRIBER", F.lit(False))
    measures = {"subscriber_views": F.when(own, F.col("views")),
                "other_views": F.when(~own, F.col("views")),
                "subscriber_minutes": F.when(own, F.col("minutes_watched")),
                "other_minutes": F.when(~own, F.col("minutes_watched"))}
    sums = latest.groupBy("channel_id", bucket_time(F.col("day"), grain).alias("bucket")).agg(
        *[F.sum(value).alias(name) for name, value in measures.items()])
    grid = traffic.select("channel_id").distinct().select(
        "channel_id", F.explode(buckets(scope, grain)).alias("bucket"))
    rows = grid.join(sums, ["channel_id", "bucket"], "left").fillna(0, list(measures))

    def so_far(kind: str) -> Column:
        both = F.col(f"subscriber_{kind}") + F.col(f"other_{kind}")
        return running_total(both, ["channel_id"], "bucket").alias(f"{kind}_total")
    return rows.select("channel_id", "bucket", "subscriber_views", "other_views", so_far("views"),
                       "subscriber_minutes", "other_minutes", so_far("minutes"))


def youtube_traffic_sources(snapshots: DataFrame, scope: Scope) -> DataFrame:
    """Views by traffic source and shares by service, each with its percentage of its kind.

    Views add up over the range. Shares are lifetime counts of a whole fetch: only the
    channel's last fetch counts, so a service that is missing from it has none."""
    rows = snapshots.filter(account_filter("channel_id", scope.accounts))
    traffic = latest_rows(
        rows.filter((F.col("record") == "traffic") & (F.col("source") != "SHORTS")
                    & F.col("day").between(F.lit(scope.start), F.lit(scope.end)))
        .select("channel_id", "day", F.col("source").alias("name"), *VERSION, F.col("views").alias("value")),
        ["channel_id", "day", "name"], VERSION)
    sources = traffic.groupBy("name").agg(F.sum(z("value")).alias("value")).filter("value > 0")

    shares = latest_rows(
        rows.filter((F.col("record") == "share") & F.col("day").between(F.lit(scope.start), F.lit(scope.end)))
        .select("channel_id", F.col("service").alias("name"), *VERSION, F.col("shares").alias("value")),
        ["channel_id", "name", "inserted_at"], ["ingest_seq"])
    last = shares.groupBy("channel_id").agg(F.max("inserted_at").alias("inserted_at"))
    services = (shares.join(last, ["channel_id", "inserted_at"], "left_semi")
                .groupBy("name").agg(F.sum(z("value")).alias("value")))

    both = (sources.select(F.lit("traffic").alias("kind"), "name", "value")
            .unionByName(services.select(F.lit("sharing").alias("kind"), "name", "value")))
    whole = F.sum("value").over(Window.partitionBy("kind"))
    return both.withColumn("share_pct", safe_div(100.0 * F.col("value"), whole))


def youtube_channel_trend(snapshots: DataFrame, scope: Scope, grain: str = "day") -> DataFrame:
    """Subscribers with changes and engagement per channel and day or month."""
    rows = snapshots.filter(account_filter("channel_id", scope.accounts))
    channels = rows.filter(F.col("record").isin("channel", "activity")).select("channel_id").distinct()
    subscribers = carried_gauge(
        channels, rows.filter(F.col("record") == "channel").select("channel_id", *VERSION, "subscriber_count"),
        "channel_id", "subscriber_count", VERSION, scope, grain)
    activity = latest_rows(
        rows.filter((F.col("record") == "activity") & F.col("day").between(F.lit(scope.start), F.lit(scope.end)))
        .select("channel_id", "day", *VERSION, *COUNTERS), ["channel_id", "day"], VERSION)
    sums = activity.groupBy("channel_id", bucket_time(F.col("day"), grain).alias("bucket")).agg(
        *[F.sum(name).alias(name) for name in COUNTERS], F.sum(total(COUNTERS)).alias("engagement"))
    return (subscribers.join(sums, ["channel_id", "bucket"], "left").fillna(0, [*COUNTERS, "engagement"])
            .select("channel_id", "bucket", F.col("subscriber_count").alias("subscribers"), "change", *COUNTERS,
                    "engagement", running_total(F.col("engagement"), ["channel_id"], "bucket").alias("engagement_total")))


def youtube_publishing(videos: DataFrame, snapshots: DataFrame, scope: Scope) -> DataFrame:
    """Videos published on each day with their lifetime engagement, beside all views of that day."""
    chosen = account_filter("channel_id", scope.accounts)
    in_range = F.col("day").between(F.lit(scope.start), F.lit(scope.end))
    latest = latest_rows(videos.select("video_id", "channel_id", "published_at", *VERSION, *COUNTERS),
                         ["video_id"], VERSION).filter(chosen)
    published = latest.withColumn("day", F.to_date("published_at")).filter(in_range).groupBy("channel_id", "day").agg(
        F.count("*").alias("videos"), *[F.sum(name).alias(name) for name in COUNTERS],
        F.sum(total(COUNTERS)).alias("engagement"))
    traffic = snapshots.filter((F.col("record") == "traffic") & chosen)
    views = latest_rows(traffic.filter(in_range).select("channel_id", "day", "source", *VERSION, "views"),
                        ["channel_id", "day", "source"], VERSION)
    own = F.col("source") == "SUBSCRIBER"
    seen = views.groupBy("channel_id", "day").agg(F.sum(F.when(own, F.col("views"))).alias("subscriber_views"),
                                                  F.sum(F.when(~own, F.col("views"))).alias("other_views"))
    channels = (videos.filter(chosen).select("channel_id").union(traffic.select("channel_id")).distinct())
    grid = channels.select("channel_id", F.explode(buckets(scope, "day")).alias("day"))
    return (grid.join(published, ["channel_id", "day"], "left").join(seen, ["channel_id", "day"], "left").fillna(0)
            .select("channel_id", "day", "videos", *COUNTERS, "engagement", "subscriber_views", "other_views"))


# ---------------------------------------------------------------- scheduled runs

def youtube_summary_job(spark: SparkSession, folder: str) -> DataFrame:
    return youtube_summary(read_table(spark, folder, "youtube_snapshots"),
                           read_table(spark, folder, "youtube_videos"), requests.comparison_scope())


def youtube_ranked_videos_job(spark: SparkSession, folder: str) -> DataFrame:
    return youtube_ranked_videos(read_table(spark, folder, "youtube_videos"),
                                 requests.standard_scope(tz="UTC"))


def youtube_views_trend_job(spark: SparkSession, folder: str) -> DataFrame:
    return youtube_views_trend(read_table(spark, folder, "youtube_snapshots"),
                               requests.standard_scope(tz="UTC"))


def youtube_traffic_sources_job(spark: SparkSession, folder: str) -> DataFrame:
    return youtube_traffic_sources(read_table(spark, folder, "youtube_snapshots"),
                                   requests.standard_scope(tz="UTC"))


def youtube_channel_trend_job(spark: SparkSession, folder: str) -> DataFrame:
    return youtube_channel_trend(read_table(spark, folder, "youtube_snapshots"),
                                 requests.standard_scope(tz="UTC"))


def youtube_publishing_job(spark: SparkSession, folder: str) -> DataFrame:
    return youtube_publishing(read_table(spark, folder, "youtube_videos"),
                              read_table(spark, folder, "youtube_snapshots"), requests.standard_scope(tz="UTC"))
