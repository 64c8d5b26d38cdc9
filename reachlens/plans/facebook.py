"""Facebook page and post reports.

Post reports read ``fb_post_snapshots`` (one row per fetch of a post) and
count every post once, at its latest version. Page reports read
``fb_page_insights`` (one or more fetches per page-day) and collapse each
page-day first: flows take the day's maximum, gauges (fans, follows) the
day's earliest fetch.

Account and creation-time filters are applied before the snapshot collapse:
a post's page and creation time never change between fetches, and this lets
both predicates reach the Parquet scan.
"""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reachlens.functions.columns import (WEEKDAY_NAMES, fb_engagement, fb_interactions,
                                         fb_reactions, iso_weekday, local_date, non_empty_array, z)
from reachlens.functions.histograms import parse_entries
from reachlens.operators.periods import sums_by_period
from reachlens.operators.ranking import is_first, top_k_per_group
from reachlens.operators.scope import (Scope, account_filter, local_range_filter, period_label,
                                       restrict, restrict_periods)
from reachlens.operators.series import carry_forward, delta, fill_days
from reachlens.operators.snapshots import collapse_daily, latest_non_empty, latest_rows
from reachlens.plans import requests
from reachlens.sources.tables import read_table

POST_VERSION = ["saving_time", "ingest_seq"]
PAGE_VERSION = ["saving_time", "ingest_seq"]

POST_METRICS = {
    "engagement": fb_engagement,
    "reactions": fb_reactions,
    "comments": lambda: z("comments"),
    "shares": lambda: z("shares"),
    "clicks": lambda: z("post_clicks"),
    "impressions": lambda: z("post_impressions"),
    "reach": lambda: z("post_impressions_unique"),
}

PAGE_FLOWS = ["page_fan_adds_unique", "page_fan_removes_unique", "page_impressions",
              "page_impressions_unique", "page_post_engagements", "talking_about_count",
              "page_positive_feedback", "page_negative_feedback", "page_views"]
PAGE_GAUGES = ["page_fans", "page_follows"]

_POST_KEYS = ["page_id", "post_id", "created_time", "saving_time", "ingest_seq"]
_ENGAGEMENT = ["like", "love", "haha", "wow", "sad", "angry", "comments", "shares", "post_clicks"]
_POST_COLS = [*_POST_KEYS, "media_type", *_ENGAGEMENT, "post_impressions",
              "post_impressions_unique", "post_impressions_paid", "post_impressions_organic",
              "post_impressions_viral"]
# Columns each post report reads: the collapse carries only these.
SUMMARY_COLS = [*_POST_KEYS, *_ENGAGEMENT, "post_impressions", "post_impressions_unique"]
TOP_COLS = [*SUMMARY_COLS, "media_type"]


# ---------------------------------------------------------------- posts

def latest_posts(posts: DataFrame, scope: Scope, periods: bool = True,
                 columns: list[str] | None = None) -> DataFrame:
    """Latest version of every post of the scope (both periods by default),
    with its local creation ``day``."""
    cols = columns or _POST_COLS
    sel = posts.select(*[F.col(f"`{c}`") for c in cols])
    if periods:
        sel = restrict_periods(sel, scope, "page_id", "created_time")
    else:
        sel = restrict(sel, scope, "page_id", "created_time")
    latest = latest_rows(sel, ["post_id"], POST_VERSION)
    return latest.withColumn("day", local_date("created_time", scope.tz))


def media_filter(media_types) -> Column:
    """Latest media type equal to one of ``media_types``, ignoring case."""
    if not media_types:
        return F.lit(True)
    wanted = [m.lower() for m in media_types]
    return F.coalesce(F.lower(F.col("media_type")).isin(wanted), F.lit(False))


def fb_post_summary(posts: DataFrame, scope: Scope) -> DataFrame:
    """Post totals for the current and the previous period."""
    latest = latest_posts(posts, scope, columns=SUMMARY_COLS).withColumn(
        "period", period_label(F.col("day"), scope))
    return sums_by_period(latest, {
        "posts": F.lit(1),
        "engagement": fb_engagement(),
        "reactions": fb_reactions(),
        "comments": z("comments"),
        "clicks": z("post_clicks"),
        "shares": z("shares"),
        "impressions": z("post_impressions"),
        "reach": z("post_impressions_unique"),
    })


def fb_publishing(spark: SparkSession, posts: DataFrame, scope: Scope,
                  media_types=None) -> DataFrame:
    """Daily posts, interactions and paid / organic / viral impressions."""
    latest = latest_posts(posts, scope, periods=False).filter(media_filter(media_types))
    daily = latest.groupBy("day").agg(
        F.count(F.lit(1)).alias("posts"),
        F.sum(fb_interactions()).alias("interactions"),
        F.sum(z("post_impressions")).alias("impressions"),
        F.sum(z("post_impressions_paid")).alias("paid_impressions"),
        F.sum(z("post_impressions_organic")).alias("organic_impressions"),
        F.sum(z("post_impressions_viral")).alias("viral_impressions"),
        F.sum(z("post_impressions_unique")).alias("reach"))
    measures = ["posts", "interactions", "impressions", "paid_impressions",
                "organic_impressions", "viral_impressions", "reach"]
    out = fill_days(spark, daily, scope.start, scope.end, measures)
    return out.select("day", *[F.col(m).cast("bigint").alias(m) for m in measures])


def fb_top_posts(posts: DataFrame, scope: Scope, metric: str = "engagement", k: int = 15,
                 media_types=None) -> DataFrame:
    """The k best posts of every page by ``metric``; earlier posts win ties."""
    if metric not in POST_METRICS:
        raise ValueError(f"unknown metric {metric!r}")
    latest = latest_posts(posts, scope, periods=False, columns=TOP_COLS).filter(
        media_filter(media_types))
    scored = latest.select("page_id", "post_id", "created_time", "media_type",
                           POST_METRICS[metric]().alias("value"),
                           fb_engagement().alias("engagement"),
                           z("post_impressions").alias("impressions"))
    ranked = top_k_per_group(scored, ["page_id"],
                             [F.col("value").desc(), F.col("created_time").asc(),
                              F.col("post_id").asc()], k)
    return ranked.select("page_id", F.col("rank").cast("int"), "post_id", "created_time",
                         "media_type", F.col("value").cast("bigint"),
                         F.col("engagement").cast("bigint"), F.col("impressions").cast("bigint"))


# ---------------------------------------------------------------- page insights

def page_days(insights: DataFrame, scope: Scope, start: date, end: date) -> DataFrame:
    """One row per page and local day in [start, end]: flows are the day's
    maxima, gauges the day's earliest fetch."""
    rows = restrict(insights.select("page_id", "created_time", *PAGE_VERSION, *PAGE_GAUGES,
                                    *PAGE_FLOWS),
                    scope, "page_id", "created_time", start, end)
    rows = rows.withColumn("day", local_date("created_time", scope.tz))
    return collapse_daily(rows, ["page_id", "day"], PAGE_VERSION, first=PAGE_GAUGES,
                          maximum=PAGE_FLOWS)


def fb_page_summary(insights: DataFrame, scope: Scope) -> DataFrame:
    """Page totals for the current and previous period."""
    prev = scope.previous("legacy")
    lo = prev[0] if prev else scope.start
    daily = page_days(insights, scope, lo, scope.end)
    daily = daily.withColumn("period", period_label(F.col("day"), scope)).filter(
        F.col("period").isNotNull())
    per_page = daily.groupBy("period", "page_id").agg(
        F.sum(z("page_impressions")).alias("impressions"),
        F.sum(z("page_post_engagements")).alias("engagements"),
        F.sum(z("page_positive_feedback")).alias("positive_feedback"),
        F.sum(z("page_negative_feedback")).alias("negative_feedback"),
        F.max(z("page_fans")).alias("fans"),
        F.max(z("page_follows")).alias("follows"),
        F.count(F.lit(1)).alias("days"))
    names = ["impressions", "engagements", "positive_feedback", "negative_feedback", "fans",
             "follows", "days"]
    return sums_by_period(per_page, {n: F.col(n) for n in names})


def follower_history_seed(daily: DataFrame, start: date, gauge: str) -> DataFrame:
    """Per page, the last non-zero daily gauge before ``start``."""
    hist = daily.filter((F.col("day") < F.lit(start)) & (z(gauge) != 0))
    return hist.groupBy("page_id").agg(F.max_by(F.col(gauge), F.col("day")).alias("seed"))


def fb_audience_growth(spark: SparkSession, insights: DataFrame, scope: Scope) -> DataFrame:
    """Daily followers (seeded and carried forward), change and daily flows."""
    hist_start = scope.start - timedelta(days=730)
    daily = page_days(insights, scope, hist_start, scope.end)
    seed = follower_history_seed(daily, scope.start, "page_follows")
    in_range = daily.filter(F.col("day") >= F.lit(scope.start))
    pages = daily.select("page_id").distinct()
    grid = pages.select("page_id", F.explode(F.sequence(F.lit(scope.start),
                                                        F.lit(scope.end))).alias("day"))
    per_page = (grid.join(in_range, ["page_id", "day"], "left")
                .join(seed, "page_id", "left"))
    per_page = per_page.withColumn(
        "followers", F.coalesce(carry_forward(F.col("page_follows"), ["page_id"], "day"),
                                F.col("seed"), F.lit(0)))
    series = per_page.groupBy("day").agg(
        F.sum("followers").alias("followers"),
        F.sum(z("page_fan_adds_unique")).alias("fan_adds"),
        F.sum(z("page_fan_removes_unique")).alias("fan_removes"),
        F.sum(z("page_impressions")).alias("impressions"),
        F.sum(z("page_post_engagements")).alias("engagements"))
    measures = ["followers", "fan_adds", "fan_removes", "impressions", "engagements"]
    filled = fill_days(spark, series, scope.start, scope.end, measures)
    out = filled.withColumn("change", delta(F.col("followers"), [], "day"))
    return out.select("day", *[F.col(c).cast("bigint").alias(c) for c in
                               ["followers", "change", "fan_adds", "fan_removes", "impressions",
                                "engagements"]])


def fb_audience_totals(insights: DataFrame, scope: Scope) -> DataFrame:
    """Mean daily fan adds and removes, peak followers, talking-about sum."""
    daily = page_days(insights, scope, scope.start, scope.end)
    return daily.agg(
        F.coalesce(F.avg(z("page_fan_adds_unique")), F.lit(0.0)).alias("mean_adds"),
        F.coalesce(F.avg(z("page_fan_removes_unique")), F.lit(0.0)).alias("mean_removes"),
        F.coalesce(F.max(z("page_follows")), F.lit(0)).cast("bigint").alias("peak_followers"),
        F.coalesce(F.sum(z("talking_about_count")), F.lit(0)).cast("bigint").alias("talking_about"),
        F.count_distinct("day").cast("bigint").alias("days_observed"))


def fb_page_trend(spark: SparkSession, insights: DataFrame, scope: Scope,
                  metric: str = "impressions") -> DataFrame:
    """Daily page impressions or engagements with per-day and per-week means."""
    column = {"impressions": "page_impressions", "engagements": "page_post_engagements"}[metric]
    daily = page_days(insights, scope, scope.start, scope.end)
    series = daily.groupBy("day").agg(F.sum(z(column)).alias("value"))
    filled = fill_days(spark, series, scope.start, scope.end, ["value"])
    n = scope.days
    weeks = -(-n // 7)
    tot = F.sum("value").over(Window.partitionBy())
    return filled.select("day", F.col("value").cast("bigint"), tot.cast("bigint").alias("total"),
                         (tot / F.lit(float(n))).alias("per_day"),
                         (tot / F.lit(float(weeks))).alias("per_week"))


def fb_active_days(insights: DataFrame, scope: Scope) -> DataFrame:
    """Page-day records per weekday (all seven), with the peak weekday."""
    rows = restrict(insights.select("page_id", "created_time"), scope, "page_id", "created_time")
    days = rows.select("page_id", local_date("created_time", scope.tz).alias("day")).distinct()
    wd = iso_weekday(F.col("day"))
    counts = days.agg(*[F.sum(F.when(wd == i, 1).otherwise(0)).alias(f"d{i}") for i in range(1, 8)])
    rows7 = F.array(*[F.struct(F.lit(i).cast("int").alias("weekday_no"),
                               F.lit(WEEKDAY_NAMES[i - 1]).alias("weekday"),
                               F.coalesce(F.col(f"d{i}"), F.lit(0)).cast("bigint").alias("records"))
                      for i in range(1, 8)])
    out = counts.select(F.inline(rows7))
    return out.withColumn("is_peak", is_first([F.col("records").desc(), F.col("weekday_no").asc()]))


def hourly_means(latest: DataFrame, entries: Column, key: str = "bucket") -> DataFrame:
    """Per hour 0..23: integer part of the mean, over the rows of ``latest``,
    of each row's count for that hour (repeats summed, missing hours 0).

    Entries are exploded and summed per hour (at most 24 groups); the row
    count is a scalar subquery over the same rows.
    """
    spark = latest.sparkSession
    per_hour = (latest.select(F.inline(entries))
                .groupBy(F.col("key").cast("int").alias(key))
                .agg(F.sum("count").alias("s")))
    n = latest.select(F.count(F.lit(1))).scalar()
    hours = spark.range(24).select(F.col("id").cast("int").alias(key))
    out = hours.join(per_hour, key, "left")
    mean = F.when(n > 0, (F.coalesce("s", F.lit(0)) / n).cast("bigint"))
    return out.select(key, F.coalesce(mean, F.lit(0)).cast("bigint").alias("value"))


HOUR_KEY = r"^([0-9]|1[0-9]|2[0-3])$"


def half_away_round(x: float) -> int:
    return int(x + 0.5) if x >= 0 else -int(-x + 0.5)


def fb_active_hours(insights: DataFrame, scope: Scope) -> DataFrame:
    """Mean fans online per hour of day (shifted for display) and the peak."""
    rows = restrict(insights.select("page_id", "created_time", *PAGE_VERSION, "page_fans_online"),
                    scope, "page_id", "created_time")
    rows = rows.withColumn("day", local_date("created_time", scope.tz))
    latest = latest_non_empty(rows, ["page_id", "day"], PAGE_VERSION,
                              non_empty_array("page_fans_online"))
    entries = parse_entries(F.col("page_fans_online"), "$:", key_pattern=HOUR_KEY)
    means = hourly_means(latest, entries, "h")
    shift = half_away_round(scope.utc_offset_hours()) + 8
    out = means.select(F.pmod(F.col("h") + F.lit(shift), F.lit(24)).cast("int").alias("hour"),
                       F.col("value").alias("fans"))
    return out.withColumn("is_peak", is_first([F.col("fans").desc(), F.col("hour").asc()]))


GENDER_AGE_KEY = r"^[FMU]\.[0-9]+(-[0-9]+|\+)$"


def _latest_breakdown(insights: DataFrame, accounts, end: date, tz: str, column: str) -> DataFrame:
    """Per page, the latest row dated on or before ``end`` whose ``column`` is non-empty."""
    hi = local_range_filter("created_time", tz, date(1970, 1, 1), end)
    rows = insights.select("page_id", "created_time", *PAGE_VERSION, column).filter(
        account_filter("page_id", accounts) & hi)
    return latest_non_empty(rows, ["page_id"], PAGE_VERSION, non_empty_array(column))


def fb_demographics(insights: DataFrame, accounts, end: date, tz: str) -> DataFrame:
    """Fans by gender, by age band and by gender-age cell."""
    latest = _latest_breakdown(insights, accounts, end, tz, "page_fans_gender_age")
    cells = (latest.select(F.inline(parse_entries(F.col("page_fans_gender_age"), "$:",
                                                  key_pattern=GENDER_AGE_KEY)))
             .groupBy("key").agg(F.sum("count").alias("fans")))
    gender = F.substring("key", 1, 1)
    age = F.substring_index("key", ".", -1)
    cell_rows = cells.select(F.lit("cell").alias("dimension"), F.col("key").alias("bucket"), "fans")
    age_rows = cells.groupBy(age.alias("bucket")).agg(F.sum("fans").alias("fans")).select(
        F.lit("age").alias("dimension"), "bucket", "fans")
    by_gender = cells.agg(*[F.sum(F.when(gender == g, F.col("fans"))).alias(g) for g in "FMU"])
    gender_rows = by_gender.select(F.inline(F.array(*[
        F.struct(F.lit("gender").alias("dimension"), F.lit(g).alias("bucket"),
                 F.coalesce(F.col(g), F.lit(0)).alias("fans")) for g in "FMU"])))
    out = gender_rows.unionByName(age_rows).unionByName(cell_rows)
    flag = is_first([F.col("fans").desc(), F.col("bucket").asc()], ["dimension"])
    return out.select("dimension", "bucket", F.col("fans").cast("bigint"),
                      ((F.col("dimension") == "cell") & flag).alias("is_max"))


def fb_locations(insights: DataFrame, accounts, end: date, tz: str) -> DataFrame:
    """Fans by country and by city, largest first."""
    parts = []
    for dim, column in (("country", "page_fans_country"), ("city", "page_fans_city")):
        latest = _latest_breakdown(insights, accounts, end, tz, column)
        parts.append(latest.select(F.lit(dim).alias("dimension"),
                                   F.inline(parse_entries(F.col(column), "$:"))))
    entries = parts[0].unionByName(parts[1])
    totals = entries.groupBy("dimension", F.col("key").alias("name")).agg(
        F.sum("count").cast("bigint").alias("fans"))
    w = Window.partitionBy("dimension").orderBy(F.col("fans").desc(), F.col("name").asc())
    return totals.withColumn("rank", F.row_number().over(w).cast("int"))


# ---------------------------------------------------------------- scheduled runs

def _posts(spark, folder):
    return read_table(spark, folder, "fb_post_snapshots")


def _insights(spark, folder):
    return read_table(spark, folder, "fb_page_insights")


def fb_post_summary_job(spark: SparkSession, folder: str) -> DataFrame:
    return fb_post_summary(_posts(spark, folder), requests.standard_scope())


def fb_publishing_job(spark: SparkSession, folder: str) -> DataFrame:
    return fb_publishing(spark, _posts(spark, folder), requests.standard_scope())


def fb_top_posts_job(spark: SparkSession, folder: str) -> DataFrame:
    return fb_top_posts(_posts(spark, folder), requests.standard_scope(), "engagement", 15)


def fb_page_summary_job(spark: SparkSession, folder: str) -> DataFrame:
    return fb_page_summary(_insights(spark, folder), requests.standard_scope())


def fb_audience_growth_job(spark: SparkSession, folder: str) -> DataFrame:
    return fb_audience_growth(spark, _insights(spark, folder), requests.standard_scope())


def fb_audience_totals_job(spark: SparkSession, folder: str) -> DataFrame:
    return fb_audience_totals(_insights(spark, folder), requests.standard_scope())


def fb_page_trend_job(spark: SparkSession, folder: str) -> DataFrame:
    return fb_page_trend(spark, _insights(spark, folder), requests.standard_scope(), "impressions")


def fb_active_days_job(spark: SparkSession, folder: str) -> DataFrame:
    return fb_active_days(_insights(spark, folder), requests.standard_scope())


def fb_active_hours_job(spark: SparkSession, folder: str) -> DataFrame:
    return fb_active_hours(_insights(spark, folder), requests.standard_scope())


def fb_demographics_job(spark: SparkSession, folder: str) -> DataFrame:
    return fb_demographics(_insights(spark, folder), None, requests.END, requests.TZ)


def fb_locations_job(spark: SparkSession, folder: str) -> DataFrame:
    return fb_locations(_insights(spark, folder), None, requests.END, requests.TZ)
