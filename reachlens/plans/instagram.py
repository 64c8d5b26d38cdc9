"""Instagram media and account reports.

Media reports read ``ig_post_snapshots`` at the latest version of each
media item (greatest ``stored_event_at``, then ``ingest_seq``). Account
reports read ``ig_account_insights`` and collapse each account-day to its
latest fetch. Account and creation-time filters run before the collapse so
they reach the Parquet scan; neither changes between fetches of an item.
"""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reachlens.functions.columns import (ig_engagement, ig_is_reel, ig_is_story, iso_weekday,
                                         local_date, non_empty_array, safe_div, z)
from reachlens.functions.histograms import parse_entries
from reachlens.operators.periods import sums_by_period
from reachlens.operators.ranking import is_first, top_k
from reachlens.operators.scope import (Scope, account_filter, period_label, restrict,
                                       restrict_periods)
from reachlens.operators.series import carry_forward, delta, fill_days
from reachlens.operators.snapshots import latest_non_empty, latest_rows
from reachlens.plans import requests
from reachlens.plans.facebook import GENDER_AGE_KEY, HOUR_KEY, hourly_means
from reachlens.sources.tables import read_table

MEDIA_VERSION = ["stored_event_at", "ingest_seq"]
ACCOUNT_VERSION = ["stored_event_at", "ingest_seq"]

MEDIA_METRICS = {
    "engagement": ig_engagement,
    "likes": lambda: z("like_count"),
    "comments": lambda: z("comments_count"),
    "saves": lambda: z("saved"),
    "reach": lambda: z("reach"),
    "impressions": lambda: z("impressions"),
    "views": lambda: z("views"),
}


MEDIA_KEYS = ["instagram_id", "media_id", "post_created_at", "stored_event_at", "ingest_seq",
              "media_type", "entity_type"]
ENGAGEMENT_COLS = ["like_count", "comments_count", "saved"]


def latest_media(media: DataFrame, scope: Scope, periods: bool = False,
                 metrics: list[str] = ENGAGEMENT_COLS) -> DataFrame:
    """Latest version of every media item created in the scope, with its
    local creation ``day``; the collapse carries only the keys, media and
    entity type and ``metrics``."""
    media = media.select(*MEDIA_KEYS, *[c for c in metrics if c not in MEDIA_KEYS])
    if periods:
        rows = restrict_periods(media, scope, "instagram_id", "post_created_at")
    else:
        rows = restrict(media, scope, "instagram_id", "post_created_at")
    latest = latest_rows(rows, ["media_id"], MEDIA_VERSION)
    return latest.withColumn("day", local_date("post_created_at", scope.tz))


def _media_filter(media_types) -> Column:
    if not media_types:
        return F.lit(True)
    return F.coalesce(F.lower(F.col("media_type")).isin([m.lower() for m in media_types]),
                      F.lit(False))


def _daily(spark: SparkSession, df: DataFrame, scope: Scope, measures: dict) -> DataFrame:
    daily = df.groupBy("day").agg(*[e.alias(n) for n, e in measures.items()])
    out = fill_days(spark, daily, scope.start, scope.end, list(measures))
    return out.select("day", *[F.col(n).cast("bigint").alias(n) for n in measures])


def ig_summary(media: DataFrame, accounts: DataFrame, scope: Scope) -> DataFrame:
    """Media totals and latest followers for the current and previous period."""
    latest = latest_media(media, scope, periods=True,
                          metrics=[*ENGAGEMENT_COLS, "reach", "impressions"]).withColumn(
        "period", period_label(F.col("day"), scope))
    story = ig_is_story()
    totals = sums_by_period(latest, {
        "posts": F.when(~story, 1).otherwise(0),
        "stories": F.when(story, 1).otherwise(0),
        "engagement": F.when(~story, ig_engagement()).otherwise(0),
        "reach": z("reach"),
        "impressions": z("impressions"),
    })
    rows = restrict_periods(accounts.select("instagram_id", "created_time", *ACCOUNT_VERSION,
                                            "followers_count"),
                            scope, "instagram_id", "created_time")
    rows = rows.filter(z("followers_count") != 0).withColumn(
        "period", period_label(local_date("created_time", scope.tz), scope))
    per_account = rows.groupBy("period", "instagram_id").agg(
        F.max_by("followers_count", F.struct(*ACCOUNT_VERSION)).alias("followers"))
    followers = sums_by_period(per_account, {"followers": F.col("followers")})
    return (totals.join(followers, "period")
            .select("period", "posts", "stories", "engagement",
                    safe_div("engagement", "posts").alias("engagement_per_post"),
                    "reach", "impressions", "followers"))


def account_days(accounts: DataFrame, scope: Scope, start: date, end: date,
                 columns: list[str]) -> DataFrame:
    """Latest fetch of every account and local day in [start, end]."""
    rows = restrict(accounts.select("instagram_id", "created_time", *ACCOUNT_VERSION, *columns),
                    scope, "instagram_id", "created_time", start, end)
    rows = rows.withColumn("day", local_date("created_time", scope.tz))
    return latest_rows(rows.drop("created_time"), ["instagram_id", "day"], ACCOUNT_VERSION)


def ig_audience_growth(spark: SparkSession, accounts: DataFrame, scope: Scope) -> DataFrame:
    """Daily followers seeded from history and carried forward, with change."""
    daily = account_days(accounts, scope, scope.start - timedelta(days=730), scope.end,
                         ["followers_count"])
    seed = (daily.filter((F.col("day") < F.lit(scope.start)) & (z("followers_count") != 0))
            .groupBy("instagram_id").agg(F.max_by("followers_count", "day").alias("seed")))
    ids = daily.select("instagram_id").distinct()
    grid = ids.select("instagram_id",
                      F.explode(F.sequence(F.lit(scope.start), F.lit(scope.end))).alias("day"))
    per = (grid.join(daily.filter(F.col("day") >= F.lit(scope.start)), ["instagram_id", "day"],
                     "left")
           .join(seed, "instagram_id", "left"))
    per = per.withColumn("followers", F.coalesce(
        carry_forward(F.col("followers_count"), ["instagram_id"], "day"), F.col("seed"), F.lit(0)))
    series = per.groupBy("day").agg(F.sum("followers").alias("followers"))
    filled = fill_days(spark, series, scope.start, scope.end, ["followers"])
    whole = Window.partitionBy()
    return filled.select(
        "day", F.col("followers").cast("bigint"),
        delta(F.col("followers"), [], "day").cast("bigint").alias("change"),
        (F.max("followers").over(whole) - F.min("followers").over(whole)).cast("bigint")
        .alias("gained"))


def ig_publishing(spark: SparkSession, media: DataFrame, scope: Scope,
                  media_types=None) -> DataFrame:
    """Daily non-story posts and their metrics."""
    posts = latest_media(media, scope, metrics=[*ENGAGEMENT_COLS, "reach", "impressions"]).filter(
        ~ig_is_story() & _media_filter(media_types))
    return _daily(spark, posts, scope, {
        "posts": F.count(F.lit(1)),
        "engagement": F.sum(ig_engagement()),
        "likes": F.sum(z("like_count")),
        "comments": F.sum(z("comments_count")),
        "saves": F.sum(z("saved")),
        "reach": F.sum(z("reach")),
        "impressions": F.sum(z("impressions")),
    })


def ig_engagement_series(spark: SparkSession, media: DataFrame, scope: Scope) -> DataFrame:
    """Daily engagement of non-story posts and engagement per post."""
    posts = latest_media(media, scope).filter(~ig_is_story())
    out = _daily(spark, posts, scope, {"posts": F.count(F.lit(1)),
                                       "engagement": F.sum(ig_engagement())})
    return out.withColumn("per_post", safe_div("engagement", "posts"))


def ig_stories(spark: SparkSession, media: DataFrame, scope: Scope) -> DataFrame:
    """Daily story performance."""
    stories = latest_media(media, scope, metrics=["impressions", "reach", "replies", "exits",
                                                  "taps_forward", "taps_back"]).filter(ig_is_story())
    return _daily(spark, stories, scope, {
        "stories": F.count(F.lit(1)),
        **{c: F.sum(z(c)) for c in ["impressions", "reach", "replies", "exits", "taps_forward",
                                     "taps_back"]},
    })


def ig_reels(spark: SparkSession, media: DataFrame, scope: Scope) -> DataFrame:
    """Daily reels interactions and watch time with an unweighted mean."""
    reels = latest_media(media, scope, metrics=[
        *ENGAGEMENT_COLS, "shares", "views", "reels_total_watch_time", "reels_avg_watch_time"]
    ).filter(ig_is_reel())
    daily = reels.groupBy("day").agg(
        F.count(F.lit(1)).alias("reels"),
        F.sum(z("like_count")).alias("likes"),
        F.sum(z("comments_count")).alias("comments"),
        F.sum(z("saved")).alias("saves"),
        F.sum(z("shares")).alias("shares"),
        F.sum(z("views")).alias("views"),
        F.sum(z("reels_total_watch_time")).alias("total_watch_ms"),
        F.avg(z("reels_avg_watch_time")).alias("avg_watch_ms"))
    counts = ["reels", "likes", "comments", "saves", "shares", "views", "total_watch_ms"]
    out = fill_days(spark, daily, scope.start, scope.end, counts + ["avg_watch_ms"])
    return out.select("day", *[F.col(c).cast("bigint").alias(c) for c in counts],
                      F.col("avg_watch_ms").cast("double"))


def ig_top_posts(media: DataFrame, scope: Scope, metric: str = "engagement", k: int = 10,
                 hashtags=None) -> DataFrame:
    """The k best non-story posts of the current period by ``metric``."""
    if metric not in MEDIA_METRICS:
        raise ValueError(f"unknown metric {metric!r}")
    posts = latest_media(media, scope, metrics=[*ENGAGEMENT_COLS, "reach", "impressions", "views",
                                                "hashtags"]).filter(~ig_is_story())
    if hashtags:
        wanted = sorted({h.lower().lstrip("#") for h in hashtags})
        norm = F.transform(F.coalesce(F.col("hashtags"), F.array().cast("array<string>")),
                           lambda t: F.regexp_replace(F.lower(t), "^#", ""))
        posts = posts.filter(F.arrays_overlap(norm, F.array(*[F.lit(w) for w in wanted])))
    scored = posts.select("media_id", "instagram_id", "post_created_at", "media_type",
                          MEDIA_METRICS[metric]().alias("value"),
                          ig_engagement().alias("engagement"))
    order = [F.col("value").desc(), F.col("post_created_at").asc(), F.col("media_id").asc()]
    ranked = top_k(scored, order, k)
    return ranked.select(F.col("rank").cast("int"), "media_id", "instagram_id", "post_created_at",
                         "media_type", F.col("value").cast("bigint"),
                         F.col("engagement").cast("bigint"))


def ig_hashtags(media: DataFrame, scope: Scope, k: int = 30) -> DataFrame:
    """Tags ranked by the engagement of the non-story posts carrying them."""
    posts = latest_media(media, scope, metrics=[*ENGAGEMENT_COLS, "hashtags"]).filter(
        ~ig_is_story())
    tagged = posts.select("media_id", ig_engagement().alias("engagement"),
                          F.explode(F.array_distinct(F.filter(
                              F.coalesce(F.col("hashtags"), F.array().cast("array<string>")),
                              lambda t: t != ""))).alias("tag"))
    per_tag = tagged.groupBy("tag").agg(F.count(F.lit(1)).alias("posts"),
                                        F.sum("engagement").alias("engagement"))
    order = [F.col("engagement").desc(), F.col("posts").desc(), F.col("tag").asc()]
    ranked = top_k(per_tag, order, k)
    return ranked.select(F.col("rank").cast("int"), "tag", F.col("posts").cast("bigint"),
                         F.col("engagement").cast("bigint"))


def ig_impressions(spark: SparkSession, accounts: DataFrame, scope: Scope) -> DataFrame:
    """Daily account impressions from each day's latest fetch."""
    daily = account_days(accounts, scope, scope.start, scope.end, ["impressions"])
    series = daily.groupBy("day").agg(F.sum(z("impressions")).alias("impressions"))
    filled = fill_days(spark, series.withColumn("observed", F.lit(1)), scope.start, scope.end,
                       ["impressions", "observed"])
    whole = Window.partitionBy()
    total = F.sum("impressions").over(whole)
    seen = F.sum("observed").over(whole)
    return filled.select("day", F.col("impressions").cast("bigint"), total.cast("bigint")
                         .alias("total"),
                         F.when(seen > 0, total / seen).otherwise(F.lit(0.0)).cast("double")
                         .alias("per_observed_day"))


def ig_active_times(accounts: DataFrame, scope: Scope) -> DataFrame:
    """Mean followers online per hour and the busiest day of each weekday."""
    rows = restrict(accounts.select("instagram_id", "created_time", *ACCOUNT_VERSION,
                                    "online_followers"),
                    scope, "instagram_id", "created_time")
    rows = rows.withColumn("day", local_date("created_time", scope.tz))
    latest = latest_non_empty(rows, ["instagram_id", "day"], ACCOUNT_VERSION,
                              non_empty_array("online_followers"))
    entries = parse_entries(F.col("online_followers"), ":", key_pattern=HOUR_KEY)
    hour_rows = hourly_means(latest, entries).select(F.lit("hour").alias("kind"), "bucket",
                                                     "value")
    per_day = (latest.select("day", F.inline(entries)).groupBy("day")
               .agg(F.sum("count").alias("s")))
    observed = latest.select("day").distinct()
    per_day = observed.join(per_day, "day", "left").fillna(0, ["s"])
    wd = iso_weekday(F.col("day"))
    week = per_day.agg(*[F.max(F.when(wd == i, F.col("s"))).alias(f"w{i}") for i in range(1, 8)])
    week_rows = week.select(F.inline(F.array(*[
        F.struct(F.lit("weekday").alias("kind"), F.lit(i).cast("int").alias("bucket"),
                 F.coalesce(F.col(f"w{i}"), F.lit(0)).cast("bigint").alias("value"))
        for i in range(1, 8)])))
    out = hour_rows.unionByName(week_rows)
    return out.withColumn("is_peak", is_first([F.col("value").desc(), F.col("bucket").asc()],
                                              ["kind"]))


def _latest_audience(accounts: DataFrame, ids, column: str) -> DataFrame:
    rows = accounts.select("instagram_id", *ACCOUNT_VERSION, column).filter(
        account_filter("instagram_id", ids))
    return latest_non_empty(rows, ["instagram_id"], ACCOUNT_VERSION, non_empty_array(column))


def ig_audience(accounts: DataFrame, ids=None) -> DataFrame:
    """Audience by country, city, gender, age and gender-age cell."""
    parts = []
    for dim, column, pattern in (("country", "audience_country", None),
                                 ("city", "audience_city", None),
                                 ("cell", "audience_gender_age", GENDER_AGE_KEY)):
        latest = _latest_audience(accounts, ids, column)
        parts.append(latest.select(F.lit(dim).alias("dimension"), F.inline(
            parse_entries(F.col(column), ":", json_objects=True, key_pattern=pattern))))
    entries = parts[0].unionByName(parts[1]).unionByName(parts[2])
    sums = entries.groupBy("dimension", F.col("key").alias("bucket")).agg(
        F.sum("count").alias("audience_count"))
    cells = sums.filter(F.col("dimension") == "cell")
    gender = F.substring("bucket", 1, 1)
    by_gender = cells.agg(*[F.sum(F.when(gender == g, F.col("audience_count"))).alias(g)
                            for g in "FMU"])
    gender_rows = by_gender.select(F.inline(F.array(*[
        F.struct(F.lit("gender").alias("dimension"), F.lit(g).alias("bucket"),
                 F.coalesce(F.col(g), F.lit(0)).alias("audience_count")) for g in "FMU"])))
    age_rows = (cells.groupBy(F.substring_index("bucket", ".", -1).alias("bucket"))
                .agg(F.sum("audience_count").alias("audience_count"))
                .select(F.lit("age").alias("dimension"), "bucket", "audience_count"))
    out = sums.unionByName(gender_rows).unionByName(age_rows)
    flag = is_first([F.col("audience_count").desc(), F.col("bucket").asc()], ["dimension"])
    return out.select("dimension", "bucket", F.col("audience_count").cast("bigint"),
                      ((F.col("dimension") == "cell") & flag).alias("is_max"))


# ---------------------------------------------------------------- scheduled runs

def _media(spark, folder):
    return read_table(spark, folder, "ig_post_snapshots")


def _accounts(spark, folder):
    return read_table(spark, folder, "ig_account_insights")


def ig_summary_job(spark: SparkSession, folder: str) -> DataFrame:
    return ig_summary(_media(spark, folder), _accounts(spark, folder), requests.standard_scope())


def ig_audience_growth_job(spark: SparkSession, folder: str) -> DataFrame:
    return ig_audience_growth(spark, _accounts(spark, folder), requests.standard_scope())


def ig_publishing_job(spark: SparkSession, folder: str) -> DataFrame:
    return ig_publishing(spark, _media(spark, folder), requests.standard_scope())


def ig_top_posts_job(spark: SparkSession, folder: str) -> DataFrame:
    return ig_top_posts(_media(spark, folder), requests.standard_scope(), "engagement", 10)


def ig_active_times_job(spark: SparkSession, folder: str) -> DataFrame:
    return ig_active_times(_accounts(spark, folder), requests.standard_scope())


def ig_impressions_job(spark: SparkSession, folder: str) -> DataFrame:
    return ig_impressions(spark, _accounts(spark, folder), requests.standard_scope())


def ig_engagement_job(spark: SparkSession, folder: str) -> DataFrame:
    return ig_engagement_series(spark, _media(spark, folder), requests.standard_scope())


def ig_hashtags_job(spark: SparkSession, folder: str) -> DataFrame:
    return ig_hashtags(_media(spark, folder), requests.standard_scope(), 30)


def ig_stories_job(spark: SparkSession, folder: str) -> DataFrame:
    return ig_stories(spark, _media(spark, folder), requests.standard_scope())


def ig_reels_job(spark: SparkSession, folder: str) -> DataFrame:
    return ig_reels(spark, _media(spark, folder), requests.standard_scope())


def ig_audience_job(spark: SparkSession, folder: str) -> DataFrame:
    return ig_audience(_accounts(spark, folder), None)
