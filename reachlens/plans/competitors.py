"""Competitor benchmarking over public competitor posts and page profiles.

Posts are read at their latest version (greatest ``inserted_at``, then
``ingest_seq``) except for the leaderboard, which credits every counter with
its peak over all versions. Profiles give follower counts per page and day;
days without a successful fetch are filled by linear interpolation between
the observed days around them.

Per-page rankings are group-limited windows, so a page holding a large share
of all posts sends at most k rows per input partition to the final sort.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reachlens.functions.columns import (FB_REACTIONS, competitor_engagement, iso_weekday,
                                         local_date, safe_div, z)
from reachlens.operators.ranking import top_k, top_k_per_group
from reachlens.operators.scope import Scope, account_filter, restrict
from reachlens.operators.snapshots import latest_rows, peak_counters
from reachlens.plans import requests
from reachlens.sources import files
from reachlens.sources.tables import read_table

POST_VERSION = ["inserted_at", "ingest_seq"]
PROFILE_VERSION = ["inserted_at", "ingest_seq"]
COUNTERS = FB_REACTIONS + ["thankful", "comments", "shares"]
_POST_COLS = ["facebook_id", "post_id", "created_at", "inserted_at", "ingest_seq", "media_type",
              "followers_count", *COUNTERS]


def latest_competitor_posts(posts: DataFrame, scope: Scope, tags: bool = False,
                            lean: bool = False) -> DataFrame:
    """Latest version of every post of the scope's pages created in range,
    with engagement, a normalised media type and the local ``day`` (and the
    hashtags when ``tags``; ``lean`` leaves out media type and followers)."""
    cols = [c for c in _POST_COLS if not (lean and c in ("media_type", "followers_count"))]
    cols += ["hashtags"] if tags else []
    rows = restrict(posts.select(*[F.col(f"`{c}`") for c in cols]), scope, "facebook_id",
                    "created_at")
    latest = latest_rows(rows, ["post_id"], POST_VERSION)
    kind = F.lit(None).cast("string") if lean else F.when(
        F.coalesce(F.trim("media_type"), F.lit("")) == "", F.lit("unknown")).otherwise(
        F.lower("media_type"))
    return latest.select(
        "*", competitor_engagement().alias("engagement"), kind.alias("kind"),
        local_date("created_at", scope.tz).alias("day"))


def listed_pages(posts: DataFrame, scope: Scope, column: str = "facebook_id") -> DataFrame:
    """The scope's pages: the given list, or every page present in the table."""
    if scope.accounts is not None:
        return posts.sparkSession.createDataFrame([(a,) for a in scope.accounts],
                                                  "page_id string")
    return posts.select(F.col(column).alias("page_id")).distinct()


def _rate(engagement: Column, posts: Column, followers: Column) -> Column:
    """100 * engagement / posts / followers, 0 when a denominator is 0."""
    return F.lit(100.0) * safe_div(safe_div(engagement, posts), followers)


def competitor_activity_by_type(posts: DataFrame, scope: Scope) -> DataFrame:
    """Per media type: posts and the sums over pages of mean engagement and rate."""
    latest = latest_competitor_posts(posts, scope)
    per_page = latest.groupBy("facebook_id", "kind").agg(
        F.count(F.lit(1)).alias("posts"), F.sum("engagement").alias("engagement"),
        F.max("followers_count").alias("followers"))
    per_page = per_page.select(
        "kind", "posts", safe_div("engagement", "posts").alias("mean"),
        _rate(F.col("engagement"), F.col("posts"), F.coalesce("followers", F.lit(0))).alias("rate"))
    return per_page.groupBy(F.col("kind").alias("media_type")).agg(
        F.sum("posts").cast("bigint").alias("posts"),
        F.sum("mean").cast("double").alias("mean_engagement_sum"),
        F.sum("rate").cast("double").alias("rate_sum"))


def competitor_type_detail(posts: DataFrame, scope: Scope, media_type: str) -> DataFrame:
    """One media type for every listed page: posts, engagement, rate, cadence."""
    wanted = (media_type or "unknown").lower()
    latest = latest_competitor_posts(posts, scope).filter(F.col("kind") == wanted)
    per_page = latest.groupBy(F.col("facebook_id").alias("page_id")).agg(
        F.count(F.lit(1)).alias("posts"), F.sum("engagement").alias("engagement"),
        F.max("followers_count").alias("followers"))
    pages = listed_pages(posts, scope)
    out = pages.join(per_page, "page_id", "left").fillna(0, ["posts", "engagement", "followers"])
    n = scope.days
    weeks = -(-n // 7)
    return out.select(
        "page_id", F.col("posts").cast("bigint"), F.col("engagement").cast("bigint"),
        safe_div("engagement", "posts").alias("mean_engagement"),
        _rate(F.col("engagement"), F.col("posts"), F.col("followers")).alias("rate"),
        safe_div(F.col("posts"), F.lit(n)).alias("posts_per_day"),
        safe_div(F.col("posts"), F.lit(weeks)).alias("posts_per_week"))


def competitor_type_mix(posts: DataFrame, scope: Scope) -> DataFrame:
    """Per page and media type: posts, engagement and whole posts per week."""
    latest = latest_competitor_posts(posts, scope)
    weeks = -(-scope.days // 7)
    per = latest.groupBy(F.col("facebook_id").alias("page_id"), F.col("kind").alias("media_type")) \
        .agg(F.count(F.lit(1)).alias("posts"), F.sum("engagement").alias("engagement"))
    return per.select("page_id", "media_type", F.col("posts").cast("bigint"),
                      F.col("engagement").cast("bigint"),
                      F.floor(F.col("posts") / F.lit(weeks)).cast("bigint").alias("posts_per_week"))


def competitor_top_and_least(posts: DataFrame, scope: Scope, k: int = 5) -> DataFrame:
    """The k best posts of each page, and the k worst of the others."""
    latest = latest_competitor_posts(posts, scope).select(
        F.col("facebook_id").alias("page_id"), "post_id", "created_at", "engagement")
    top = top_k_per_group(latest, ["page_id"], [F.col("engagement").desc(),
                                                F.col("created_at").asc(), F.col("post_id").asc()],
                          k)
    asc = [F.col("engagement").asc(), F.col("created_at").asc(), F.col("post_id").asc()]
    # The k worst outside the top k lie among the 2k worst overall.
    low = top_k_per_group(latest, ["page_id"], asc, 2 * k).drop("rank")
    rest = low.join(top.select("page_id", "post_id"), ["page_id", "post_id"], "left_anti")
    least = top_k_per_group(rest, ["page_id"], asc, k)
    cols = ["page_id", "side", F.col("rank").cast("int"), "post_id", "created_at",
            F.col("engagement").cast("bigint")]
    return (top.withColumn("side", F.lit("top")).select(*cols)
            .unionByName(least.withColumn("side", F.lit("least")).select(*cols)))


def _tags(column: str = "hashtags") -> Column:
    """Hashtag entries lower-cased without one leading '#', empty ones dropped."""
    norm = F.transform(F.coalesce(F.col(column), F.array().cast("array<string>")),
                       lambda t: F.regexp_replace(F.lower(t), "^#", ""))
    return F.filter(norm, lambda t: t != "")


def competitor_hashtags(posts: DataFrame, scope: Scope, k: int = 10) -> DataFrame:
    """The k most used tags with their pages and summed per-page engagement ratio."""
    latest = latest_competitor_posts(posts, scope, tags=True)
    uses = latest.select("facebook_id", "post_id", "engagement", F.explode(_tags()).alias("tag"))
    per_post = uses.groupBy("tag", "facebook_id", "post_id").agg(
        F.count(F.lit(1)).alias("uses"), F.first("engagement").alias("engagement"))
    per_page = per_post.groupBy("tag", "facebook_id").agg(
        F.sum("uses").alias("uses"), F.count(F.lit(1)).alias("posts"),
        F.sum("engagement").alias("engagement"))
    per_tag = per_page.groupBy("tag").agg(
        F.sum("uses").alias("uses"), F.sum("posts").alias("posts"),
        F.sort_array(F.collect_list("facebook_id")).alias("competitors"),
        F.sum(safe_div("engagement", "posts")).alias("engagement_ratio_sum"))
    ranked = top_k(per_tag, [F.col("uses").desc(), F.col("posts").desc(), F.col("tag").asc()], k)
    return ranked.select(F.col("rank").cast("int"), "tag", F.col("uses").cast("bigint"),
                         F.col("posts").cast("bigint"), "competitors",
                         F.col("engagement_ratio_sum").cast("double"))


def competitor_hashtag_detail(posts: DataFrame, scope: Scope, tag: str) -> DataFrame:
    """One tag: per page the posts carrying it and their engagement ratios."""
    wanted = tag.lower()
    wanted = wanted[1:] if wanted.startswith("#") else wanted
    latest = latest_competitor_posts(posts, scope, tags=True).filter(
        F.array_contains(_tags(), F.lit(wanted)))
    per_page = latest.groupBy(F.col("facebook_id").alias("page_id")).agg(
        F.count(F.lit(1)).alias("posts"), F.sum("engagement").alias("engagement"),
        F.max("followers_count").alias("followers"))
    return per_page.select("page_id", F.col("posts").cast("bigint"),
                           F.col("engagement").cast("bigint"),
                           safe_div("engagement", "posts").alias("per_post"),
                           safe_div("engagement", F.coalesce("followers", F.lit(0)))
                           .alias("per_follower"))


def competitor_reactions(posts: DataFrame, scope: Scope) -> DataFrame:
    """Per listed page: posts and totals of every reaction, comments and shares."""
    latest = latest_competitor_posts(posts, scope, lean=True)
    per_page = latest.groupBy(F.col("facebook_id").alias("page_id")).agg(
        F.count(F.lit(1)).alias("posts"), *[F.sum(z(c)).alias(c) for c in COUNTERS],
        F.sum("engagement").alias("engagement"))
    out = listed_pages(posts, scope).join(per_page, "page_id", "left")
    names = ["posts", *COUNTERS, "engagement"]
    return out.select("page_id", *[F.coalesce(F.col(f"`{c}`"), F.lit(0)).cast("bigint").alias(c)
                                   for c in names])


def competitor_engagement_series(posts: DataFrame, scope: Scope) -> DataFrame:
    """Per listed page and day of the range: posts and engagement."""
    latest = latest_competitor_posts(posts, scope, lean=True)
    daily = latest.groupBy(F.col("facebook_id").alias("page_id"), "day").agg(
        F.count(F.lit(1)).alias("posts"), F.sum("engagement").alias("engagement"))
    grid = listed_pages(posts, scope).select(
        "page_id", F.explode(F.sequence(F.lit(scope.start), F.lit(scope.end))).alias("day"))
    out = grid.join(daily, ["page_id", "day"], "left")
    return out.select("page_id", "day", F.coalesce("posts", F.lit(0)).cast("bigint").alias("posts"),
                      F.coalesce("engagement", F.lit(0)).cast("bigint").alias("engagement"))


def competitor_leaderboard(posts: DataFrame, scope: Scope) -> DataFrame:
    """Pages ranked by the summed peak engagement of their posts."""
    rows = restrict(posts.select("facebook_id", "post_id", "created_at", *[F.col(f"`{c}`")
                                                                          for c in COUNTERS]),
                    scope, "facebook_id", "created_at")
    peaks = peak_counters(rows, ["post_id"], COUNTERS, stable=["facebook_id"])
    per_page = peaks.groupBy(F.col("facebook_id").alias("page_id")).agg(
        F.count(F.lit(1)).alias("posts"), F.sum(competitor_engagement()).alias("engagement"))
    w = Window.orderBy(F.col("engagement").desc(), F.col("page_id").asc())
    return per_page.select(F.row_number().over(w).cast("int").alias("rank"), "page_id",
                           F.col("posts").cast("bigint"), F.col("engagement").cast("bigint"))


# ---------------------------------------------------------------- profiles

def competitor_biographies(profiles: DataFrame, accounts=None) -> DataFrame:
    """Latest biography, its length in code points, and followers per page."""
    rows = profiles.filter(account_filter("page_id", accounts)).select(
        "page_id", *PROFILE_VERSION, "page_name", "biography", "followers_count")
    latest = latest_rows(rows, ["page_id"], PROFILE_VERSION)
    bio = F.coalesce("biography", F.lit(""))
    return latest.select("page_id", "page_name", bio.alias("biography"),
                         F.length(bio).cast("int").alias("bio_length"), "followers_count")


def observed_followers(profiles: DataFrame, accounts=None) -> DataFrame:
    """Per page and UTC day, followers of the day's first successful fetch."""
    rows = profiles.filter(account_filter("page_id", accounts)
                           & (z("followers_count") != 0))
    if "synthetic" in rows.columns:
        rows = rows.filter(~F.coalesce(F.col("synthetic"), F.lit(False)))
    rows = rows.select("page_id", F.to_date("inserted_at").alias("day"), *PROFILE_VERSION,
                       "followers_count")
    return rows.groupBy("page_id", "day").agg(
        F.min_by("followers_count", F.struct(*PROFILE_VERSION)).alias("followers_count"))


def fill_competitor_followers(profiles: DataFrame, accounts=None) -> DataFrame:
    """Observed days plus linearly interpolated interior days (synthetic)."""
    obs = observed_followers(profiles, accounts)
    w = Window.partitionBy("page_id").orderBy("day")
    nxt = obs.select("page_id", "day", "followers_count",
                     F.lead("day").over(w).alias("d1"),
                     F.lead("followers_count").over(w).alias("v1"))
    gap = F.datediff("d1", "day")
    filled = nxt.filter(gap > 1).select(
        "page_id", "day", "followers_count", "v1", gap.alias("g"),
        F.explode(F.sequence(F.lit(1), gap - 1)).alias("i"))
    # (v1 - v0) * i / g truncated toward zero: integral division of longs.
    step = F.expr("((v1 - followers_count) * i) div g")
    synthetic = filled.select(
        "page_id", F.date_add("day", F.col("i").cast("int")).alias("day"),
        F.greatest(F.lit(0), F.col("followers_count") + step).cast("bigint")
        .alias("followers_count"), F.lit(True).alias("synthetic"))
    return (obs.select("page_id", "day", F.col("followers_count").cast("bigint"),
                       F.lit(False).alias("synthetic"))
            .unionByName(synthetic))


def synthetic_profile_rows(profiles: DataFrame, stored_synthetic: DataFrame | None = None,
                           accounts=None) -> DataFrame:
    """Profile-shaped rows for interpolated days not yet stored.

    ``stored_synthetic`` holds synthetic rows appended by earlier runs; days
    already present there are skipped, so a rerun appends nothing new.
    """
    fills = fill_competitor_followers(profiles, accounts).filter("synthetic")
    if stored_synthetic is not None:
        have = stored_synthetic.select("page_id", F.to_date("inserted_at").alias("day"))
        fills = fills.join(have, ["page_id", "day"], "left_anti")
    return fills.select(
        F.md5(F.concat_ws("_", "page_id", F.col("day").cast("string"))).alias("record_id"),
        "page_id", F.col("day").cast("timestamp").alias("inserted_at"),
        F.lit(None).cast("bigint").alias("ingest_seq"), F.lit(None).cast("string").alias("page_name"),
        F.lit(None).cast("string").alias("page_category"),
        F.lit(None).cast("string").alias("biography"), "followers_count",
        F.lit(None).cast("bigint").alias("total_fan_count"),
        F.lit(None).cast("bigint").alias("talking_about_this"), F.lit(True).alias("synthetic"))


def append_synthetic_followers(spark: SparkSession, profiles_path: str,
                               synthetic_path: str) -> int:
    """Append interpolated follower rows for days not yet filled.

    The profile table stays append-only: synthetic rows go to their own
    Parquet folder beside it, marked ``synthetic``, and are read back with
    the table. Returns the number of rows appended.
    """
    profiles = spark.read.parquet(profiles_path)
    stored = spark.read.parquet(synthetic_path) if files.exists(spark, synthetic_path) else None
    new_rows = synthetic_profile_rows(profiles, stored)
    count = new_rows.count()
    if count:
        new_rows.write.mode("append").parquet(synthetic_path)
    return count


def competitor_follower_series(profiles: DataFrame, pages: DataFrame, start: date,
                               end: date) -> DataFrame:
    """Per listed page and UTC day of the range: filled followers or 0."""
    fills = fill_competitor_followers(profiles).filter(
        F.col("day").between(F.lit(start), F.lit(end)))
    grid = pages.select("page_id", F.explode(F.sequence(F.lit(start), F.lit(end))).alias("day"))
    out = grid.join(fills, ["page_id", "day"], "left")
    return out.select("page_id", "day",
                      F.coalesce("followers_count", F.lit(0)).cast("bigint").alias("followers_count"),
                      F.coalesce("synthetic", F.lit(False)).alias("synthetic"))


def competitor_table(posts: DataFrame, profiles: DataFrame, scope: Scope) -> DataFrame:
    """Comparison table per page: weekly engagement, cadence, rate, busiest
    weekday and hour, latest followers and follower growth over the range."""
    latest = latest_competitor_posts(posts, scope).withColumn(
        "local_ts", F.from_utc_timestamp("created_at", scope.tz))
    n = scope.days
    weeks = -(-n // 7)
    per_page = latest.groupBy(F.col("facebook_id").alias("page_id")).agg(
        F.count(F.lit(1)).alias("posts"), F.sum("engagement").alias("engagement"),
        F.max("followers_count").alias("post_followers"))
    by_weekday = (latest.groupBy(F.col("facebook_id").alias("page_id"),
                                 iso_weekday(F.col("day")).alias("weekday"))
                  .agg(F.count(F.lit(1)).alias("c"))
                  .groupBy("page_id").agg(F.max_by("weekday", F.struct(F.col("c"), -F.col("weekday")))
                                          .alias("busiest_weekday")))
    by_hour = (latest.groupBy(F.col("facebook_id").alias("page_id"),
                              F.hour("local_ts").alias("hour"))
               .agg(F.count(F.lit(1)).alias("c"))
               .groupBy("page_id").agg(F.max_by("hour", F.struct(F.col("c"), -F.col("hour")))
                                       .alias("busiest_hour")))
    fills = fill_competitor_followers(profiles, scope.accounts).filter(
        F.col("day").between(F.lit(scope.start), F.lit(scope.end)))
    growth = fills.groupBy("page_id").agg(
        F.max_by("followers_count", "day").alias("followers"),
        F.min_by("followers_count", "day").alias("first_followers"))
    out = (listed_pages(posts, scope).join(per_page, "page_id", "left")
           .join(by_weekday, "page_id", "left").join(by_hour, "page_id", "left")
           .join(growth, "page_id", "left"))
    followers = F.coalesce("followers", "post_followers", F.lit(0))
    return out.select(
        "page_id", F.coalesce("posts", F.lit(0)).cast("bigint").alias("posts"),
        F.coalesce("engagement", F.lit(0)).cast("bigint").alias("engagement"),
        safe_div(F.coalesce("engagement", F.lit(0)), F.lit(weeks)).alias("weekly_engagement"),
        safe_div(F.coalesce("posts", F.lit(0)), F.lit(weeks)).alias("posts_per_week"),
        safe_div(F.coalesce("posts", F.lit(0)), F.lit(n)).alias("posts_per_day"),
        _rate(F.coalesce("engagement", F.lit(0)), F.coalesce("posts", F.lit(0)), followers)
        .alias("engagement_rate"),
        F.col("busiest_weekday").cast("int"), F.col("busiest_hour").cast("int"),
        followers.cast("bigint").alias("followers"),
        (F.coalesce("followers", F.lit(0)) - F.coalesce("first_followers", F.lit(0)))
        .cast("bigint").alias("follower_growth"))


# ---------------------------------------------------------------- scheduled runs

def _posts(spark, folder):
    return read_table(spark, folder, "competitor_posts")


def _profiles(spark, folder):
    return read_table(spark, folder, "competitor_profiles")


def competitor_activity_by_type_job(spark: SparkSession, folder: str) -> DataFrame:
    return competitor_activity_by_type(_posts(spark, folder), requests.standard_scope())


def competitor_type_detail_job(spark: SparkSession, folder: str) -> DataFrame:
    return competitor_type_detail(_posts(spark, folder), requests.standard_scope(),
                                  requests.COMPETITOR_MEDIA_TYPE)


def competitor_type_mix_job(spark: SparkSession, folder: str) -> DataFrame:
    return competitor_type_mix(_posts(spark, folder), requests.standard_scope())


def competitor_top_and_least_job(spark: SparkSession, folder: str) -> DataFrame:
    return competitor_top_and_least(_posts(spark, folder), requests.standard_scope())


def competitor_hashtags_job(spark: SparkSession, folder: str) -> DataFrame:
    return competitor_hashtags(_posts(spark, folder), requests.standard_scope(), 10)


def competitor_hashtag_detail_job(spark: SparkSession, folder: str) -> DataFrame:
    return competitor_hashtag_detail(_posts(spark, folder), requests.standard_scope(),
                                     requests.COMPETITOR_TAG)


def competitor_reactions_job(spark: SparkSession, folder: str) -> DataFrame:
    return competitor_reactions(_posts(spark, folder), requests.standard_scope())


def competitor_engagement_series_job(spark: SparkSession, folder: str) -> DataFrame:
    return competitor_engagement_series(_posts(spark, folder), requests.standard_scope())


def competitor_leaderboard_job(spark: SparkSession, folder: str) -> DataFrame:
    return competitor_leaderboard(_posts(spark, folder), requests.standard_scope())


def competitor_biographies_job(spark: SparkSession, folder: str) -> DataFrame:
    return competitor_biographies(_profiles(spark, folder), None)


def fill_competitor_followers_job(spark: SparkSession, folder: str) -> DataFrame:
    return fill_competitor_followers(_profiles(spark, folder), None)


def competitor_follower_series_job(spark: SparkSession, folder: str) -> DataFrame:
    profiles = _profiles(spark, folder)
    pages = profiles.select("page_id").distinct()
    return competitor_follower_series(profiles, pages, requests.START, requests.END)


def competitor_table_job(spark: SparkSession, folder: str) -> DataFrame:
    return competitor_table(_posts(spark, folder), _profiles(spark, folder),
                            requests.standard_scope())
