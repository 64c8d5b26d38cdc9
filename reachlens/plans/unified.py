"""Posts and account-days of all platforms in one shape, and the days that are missing."""

from __future__ import annotations

from datetime import date
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reachlens.functions.columns import fb_engagement, ig_engagement, total, z
from reachlens.operators.snapshots import latest_rows
from reachlens.plans.listings import MAPS, SEARCH
from reachlens.sources.tables import read_table

LAST_DAY = date(2024, 12, 31)


def _posts(rows: DataFrame, platform: str, account: str, post: str, created: str, version: list[str],
           engagement: Column, impressions: Column, reach: Column) -> DataFrame:
    named = rows.select(
        F.col(post).alias("post_id"), F.col(account).alias("account_id"), F.col(created).alias("created_at"), *version,
        engagement.cast("bigint").alias("engagement"), impressions.cast("bigint").alias("impressions"),
        reach.cast("bigint").alias("reach"))
    return latest_rows(named, ["post_id"], version).select(
        F.lit(platform).alias("platform"), "account_id", "post_id", "created_at", "engagement", "impressions", "reach")


def unified_posts(facebook: DataFrame, instagram: DataFrame, youtube: DataFrame, pinterest: DataFrame) -> DataFrame:
    """Every post of four platforms in its latest version. Pins have no counters of their own:
    theirs add up over their days, and pins without days have none."""
    none = F.lit(0)
    pins = _posts(pinterest.filter("record = 'pin'"), "pinterest", "board_id", "pin_id", "created_at",
                  ["inserted_at", "ingest_seq"], none, none, none).drop("engagement", "impressions")
    days = latest_rows(pinterest.filter("record = 'pin_day'").select(
        F.col("pin_id").alias("post_id"), "day", "inserted_at", "ingest_seq", "engagement", "impression"),
        ["post_id", "day"], ["inserted_at", "ingest_seq"])
    sums = days.groupBy("post_id").agg(F.sum("engagement").alias("engagement"), F.sum("impression").alias("impressions"))
    return reduce(DataFrame.unionByName, [
        _posts(facebook, "facebook", "page_id", "post_id", "created_time", ["saving_time", "ingest_seq"],
               fb_engagement(), z("post_impressions"), z("post_impressions_unique")),
        _posts(instagram, "instagram", "instagram_id", "media_id", "post_created_at", ["stored_event_at", "ingest_seq"],
               ig_engagement(), z("views"), z("reach")),
        _posts(youtube, "youtube", "channel_id", "video_id", "published_at", ["inserted_at", "ingest_seq"],
               total(["likes", "dislikes", "comments", "shares"]), z("views"), none),
        pins.join(sums, "post_id", "left").fillna(0, ["engagement", "impressions"])])


def account_days(tables: dict[str, DataFrame]) -> DataFrame:
    """(platform, account_id, day, fetched, seq, followers, impressions) of every stored fetch;
    ``impressions`` is null on rows that only hold followers."""
    def rows(table: str, platform: str, account: str, day: Column, fetched: str, followers: Column, impressions: Column):
        return tables[table].select(
            F.lit(platform).alias("platform"), F.col(account).alias("account_id"), day.alias("day"),
            F.col(fetched).alias("fetched"), F.col("ingest_seq").alias("seq"), followers.cast("bigint").alias("followers"),
            impressions.cast("bigint").alias("impressions"))

    def of(record: str, value: Column) -> Column:
        return F.when(F.col("record") == record, value)
    nothing = F.lit(None)
    return reduce(DataFrame.unionByName, [
        rows("fb_page_insights", "facebook", "page_id", F.to_date("created_time"), "saving_time", F.col("page_fans"),
             z("page_impressions")),
        rows("ig_account_insights", "instagram", "instagram_id", F.to_date("created_time"), "stored_event_at",
             F.col("followers_count"), z("impressions")),
        rows("youtube_snapshots", "youtube", "channel_id", F.when(F.col("record").isin("channel", "activity"), F.col("day")),
             "inserted_at", of("channel", F.col("subscriber_count")), of("activity", z("views"))),
        rows("pinterest_snapshots", "pinterest", "user_id", F.when(F.col("record").isin("user", "user_day"), F.col("day")),
             "inserted_at", of("user", F.col("follower_count")), of("user_day", z("impression"))),
        rows("gmb_snapshots", "gmb", "gmb_id", of("metrics", F.col("day")), "inserted_at", nothing,
             of("metrics", total(SEARCH + MAPS)))]).where("day is not null")


def unified_account_days(tables: dict[str, DataFrame]) -> DataFrame:
    """Followers and impressions of every account and day that any table has. Followers are
    those last seen on the day itself, null if none were."""
    version = F.struct("fetched", "seq")
    return account_days(tables).groupBy("platform", "account_id", "day").agg(
        F.max_by("followers", F.when(F.col("followers") != 0, version)).alias("followers"),
        F.coalesce(F.max_by("impressions", F.when(F.col("impressions").isNotNull(), version)), F.lit(0)).alias("impressions"))


def missing_days(tables: dict[str, DataFrame], end: date = LAST_DAY) -> DataFrame:
    """Unbroken runs of days without figures, from each account's first stored day to ``end``."""
    stored = (account_days(tables).where(F.col("impressions").isNotNull() & (F.col("day") <= F.lit(end)))
              .select("platform", "account_id", "day").distinct())
    after = F.lead("day").over(Window.partitionBy("platform", "account_id").orderBy("day"))
    gaps = stored.select("platform", "account_id", F.date_add("day", 1).alias("first_day"),
                         F.date_sub(F.coalesce(after, F.date_add(F.lit(end), 1)), 1).alias("last_day"))
    return gaps.where("first_day <= last_day").withColumn(
        "days", (F.datediff("last_day", "first_day") + 1).cast("bigint"))


# ---------------------------------------------------------------- scheduled runs

ACCOUNT_TABLES = ["fb_page_insights", "ig_account_insights", "youtube_snapshots", "pinterest_snapshots", "gmb_snapshots"]


def unified_posts_job(spark: SparkSession, folder: str) -> DataFrame:
    return unified_posts(*[read_table(spark, folder, name) for name in (
        "fb_post_snapshots", "ig_post_snapshots", "youtube_videos", "pinterest_snapshots")])


def unified_account_days_job(spark: SparkSession, folder: str) -> DataFrame:
    return unified_account_days({name: read_table(spark, folder, name) for name in ACCOUNT_TABLES})


def plan_backfill_job(spark: SparkSession, folder: str) -> DataFrame:
    return missing_days({name: read_table(spark, folder, name) for name in ACCOUNT_TABLES})
