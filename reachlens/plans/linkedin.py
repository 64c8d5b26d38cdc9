"""LinkedIn company page reports.

``linkedin_posts`` keeps every fetch of a post; reports read each post at its
latest fetch (greatest ``saving_time``, then ``ingest_seq``) and keep posts
whose publication **and** creation dates both fall in the range. The stored
``total_engagement`` of a post is a rate, so rates are averaged weighted by
impressions. ``linkedin_insights`` holds page-day rows, fetched possibly
several times a day: follower counts take the day's **first** fetch (later
back-filled fetches are ignored), page views the day's latest.

Follower demographics are packed ``"name:count"`` arrays (``$`` also
accepted as the separator), parsed JVM-side.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reachlens.functions.columns import iso_weekday, local_date, safe_div, z
from reachlens.functions.histograms import parse_entries
from reachlens.operators.periods import metric_rows
from reachlens.operators.ranking import top_k
from reachlens.operators.scope import (Scope, local_range_filter, period_bounds, period_label,
                                       restrict)
from reachlens.operators.series import delta, running_total
from reachlens.operators.snapshots import latest_rows
from reachlens.plans.shortform import _accounts, _grid

LINKEDIN_POSTS = (
    "linkedin_id string, post_id string, created_at timestamp, published_at timestamp, "
    "saving_time timestamp, ingest_seq bigint, media_type string, hashtags array<string>, "
    "comments bigint, favorites bigint, repost bigint, post_clicks bigint, impressions bigint, "
    "reach bigint, total_engagement double")
LINKEDIN_INSIGHTS = (
    "linkedin_id string, created_at timestamp, inserted_at timestamp, ingest_seq bigint, "
    "organic_follower_count bigint, paid_follower_count bigint, total_follower_count bigint, "
    "page_views bigint, desktop_page_views bigint, mobile_page_views bigint, "
    "unique_visitors bigint, followers_by_seniority array<string>, "
    "followers_by_industry array<string>, followers_by_country array<string>, "
    "followers_by_city array<string>")

POST_VERSION = ["saving_time", "ingest_seq"]
# The media types the media-mix report always lists (polls are left out).
MEDIA_TYPES = ["text", "images", "videos", "link", "carousel"]
POST_COUNTERS = ["comments", "favorites", "repost", "post_clicks", "impressions", "reach"]
DEMOGRAPHICS = {"seniority": "followers_by_seniority", "industry": "followers_by_industry",
                "country": "followers_by_country", "city": "followers_by_city"}


def engagement(prefix: str = "") -> Column:
    """Interactions of a post: comments, likes and reposts."""
    return z(f"{prefix}comments") + z(f"{prefix}favorites") + z(f"{prefix}repost")


def latest_posts(posts: DataFrame, scope: Scope, periods: bool = False) -> DataFrame:
    """Latest fetch of every post published and created in the scope (or in
    either period), with its local publication ``day``."""
    cols = ["linkedin_id", "post_id", "created_at", "published_at", *POST_VERSION, "media_type",
            "hashtags", *POST_COUNTERS, "total_engagement"]
    rows = posts.select(*cols)
    bounds = period_bounds(scope) if periods else [("current", scope.start, scope.end)]
    cond = None
    for _, s, e in bounds:
        c = (local_range_filter("published_at", scope.tz, s, e)
             & local_range_filter("created_at", scope.tz, s, e))
        cond = c if cond is None else cond | c
    rows = restrict(rows, scope, "linkedin_id", "created_at",
                    bounds[-1][1] if periods else None).filter(cond)
    latest = latest_rows(rows, ["post_id"], POST_VERSION)
    return latest.withColumn("day", local_date("published_at", scope.tz))


def page_days(insights: DataFrame, scope: Scope, start, end) -> DataFrame:
    """One row per page and local day: first fetch's follower counts, latest
    fetch's page views."""
    rows = restrict(insights, scope, "linkedin_id", "created_at", start, end)
    version = F.struct("inserted_at", "ingest_seq")
    return rows.groupBy("linkedin_id", local_date("created_at", scope.tz).alias("day")).agg(
        F.min_by(F.struct("organic_follower_count", "paid_follower_count", "total_follower_count"),
                 version).alias("f"),
        F.max_by(F.struct("page_views", "desktop_page_views", "mobile_page_views",
                          "unique_visitors"), version).alias("v"))


def li_summary(posts: DataFrame, insights: DataFrame, scope: Scope) -> DataFrame:
    """Post and page totals per period, one row per metric with change:
    posts, impressions, reach, clicks, engagement (count), engagement rate
    (impression-weighted mean of the stored rate), page views, unique
    visitors and the latest follower total."""
    p = latest_posts(posts, scope, periods=True).withColumn(
        "period", period_label(F.col("day"), scope))
    post_tot = p.groupBy("period").agg(
        F.count(F.lit(1)).alias("posts"), F.sum(z("impressions")).alias("impressions"),
        F.sum(z("reach")).alias("reach"), F.sum(z("post_clicks")).alias("clicks"),
        F.sum(engagement()).alias("engagement"),
        F.round(safe_div(F.sum(z("total_engagement") * z("impressions")),
                         F.sum(z("impressions"))), 4).alias("engagement_rate"))
    prev_start = period_bounds(scope)[-1][1]
    d = page_days(insights, scope, prev_start, scope.end).withColumn(
        "period", period_label(F.col("day"), scope))
    per_page = d.groupBy("period", "linkedin_id").agg(
        F.sum(z("v.page_views")).alias("page_views"),
        F.sum(z("v.unique_visitors")).alias("unique_visitors"),
        F.max_by("f.total_follower_count", "day").alias("followers"))
    page_tot = per_page.groupBy("period").agg(
        *[F.sum(c).alias(c) for c in ["page_views", "unique_visitors", "followers"]])
    periods = p.sparkSession.createDataFrame([("current",), ("previous",)], "period string")
    wide = periods.join(post_tot, "period", "left").join(page_tot, "period", "left")
    metrics = ["posts", "impressions", "reach", "clicks", "engagement", "engagement_rate",
               "page_views", "unique_visitors", "followers"]
    return metric_rows(wide, metrics, on_zero="zero")


def li_audience_growth(insights: DataFrame, scope: Scope) -> DataFrame:
    """Per page and day: organic, paid and total followers (zeros carried
    from the last non-zero day) with daily changes (0 on the first day), plus
    the range's last and mean totals on every row."""
    d = page_days(insights, scope, scope.start, scope.end)
    grid = _grid(_accounts(scope, (d, "linkedin_id")), "linkedin_id", scope.start, scope.end,
                 "day").withColumnRenamed("bucket", "day")
    filled = grid.join(d, ["linkedin_id", "day"], "left")
    w = (Window.partitionBy("linkedin_id").orderBy("day")
         .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    out = filled.select("linkedin_id", "day", *[
        F.coalesce(F.last(F.nullif(z(f"f.{c}_follower_count"), F.lit(0)), ignorenulls=True).over(w),
                   F.lit(0)).alias(c) for c in ["organic", "paid", "total"]])
    out = out.select("*", *[delta(F.col(c), ["linkedin_id"], "day").alias(f"{c}_change")
                            for c in ["organic", "paid", "total"]])
    whole = Window.partitionBy("linkedin_id")
    return out.select("*", F.max_by("total", "day").over(whole).alias("last_total"),
                      F.round(F.avg("total").over(whole), 2).alias("mean_total"))


def li_page_views(insights: DataFrame, scope: Scope) -> DataFrame:
    """Per page and day: desktop, mobile and total views, each with its
    running total, plus the range totals and daily mean."""
    d = page_days(insights, scope, scope.start, scope.end)
    grid = _grid(_accounts(scope, (d, "linkedin_id")), "linkedin_id", scope.start, scope.end,
                 "day").withColumnRenamed("bucket", "day")
    filled = grid.join(d, ["linkedin_id", "day"], "left").select(
        "linkedin_id", "day", z("v.desktop_page_views").alias("desktop"),
        z("v.mobile_page_views").alias("mobile"), z("v.page_views").alias("total"))
    whole = Window.partitionBy("linkedin_id")
    return filled.select(
        "*", *[running_total(F.col(c), ["linkedin_id"], "day").alias(f"cumulative_{c}")
               for c in ["desktop", "mobile", "total"]],
        F.sum("total").over(whole).alias("range_total"),
        F.round(F.avg("total").over(whole), 2).alias("daily_mean"))


def li_publishing(posts: DataFrame, scope: Scope, media_types=None) -> DataFrame:
    """Per page and publication day: posts, impressions, engagement and
    ``100 * engagement / impressions``; optionally only some media types."""
    p = latest_posts(posts, scope)
    if media_types:
        p = p.filter(F.lower("media_type").isin([m.lower() for m in media_types]))
    daily = p.groupBy("linkedin_id", "day").agg(
        F.count(F.lit(1)).alias("posts"), F.sum(z("impressions")).alias("impressions"),
        F.sum(engagement()).alias("engagement"))
    grid = _grid(_accounts(scope, (daily, "linkedin_id")), "linkedin_id", scope.start, scope.end,
                 "day").withColumnRenamed("bucket", "day")
    out = grid.join(daily, ["linkedin_id", "day"], "left").select(
        "linkedin_id", "day", *[z(c).cast("bigint").alias(c)
                                for c in ["posts", "impressions", "engagement"]])
    return out.withColumn("engagement_rate",
                          F.round(F.lit(100.0) * safe_div("engagement", "impressions"), 2))


def li_media_mix(posts: DataFrame, scope: Scope) -> DataFrame:
    """Totals for the five listed media types (always all five) plus a
    ``total`` row over them."""
    p = latest_posts(posts, scope).withColumn("media_type", F.lower("media_type"))
    per = p.groupBy("media_type").agg(
        F.count(F.lit(1)).alias("posts"), F.sum(z("favorites")).alias("likes"),
        F.sum(z("comments")).alias("comments"), F.sum(z("repost")).alias("shares"),
        F.sum(z("post_clicks")).alias("clicks"), F.sum(z("impressions")).alias("impressions"),
        F.sum(z("reach")).alias("reach"))
    types = p.sparkSession.createDataFrame([(m,) for m in MEDIA_TYPES], "media_type string")
    cols = ["posts", "likes", "comments", "shares", "clicks", "impressions", "reach"]
    rows = types.join(per, "media_type", "left").select(
        "media_type", *[z(c).cast("bigint").alias(c) for c in cols])
    rows = rows.withColumn("engagements", F.col("likes") + F.col("comments") + F.col("shares"))
    tot = rows.agg(*[F.sum(c).cast("bigint").alias(c) for c in [*cols, "engagements"]])
    return rows.unionByName(tot.select(F.lit("total").alias("media_type"), "*"))


def li_top_posts(posts: DataFrame, scope: Scope, metric: str = "engagement", k: int = 10,
                 hashtags=None) -> DataFrame:
    """The k best posts by ``metric``, optionally only posts carrying one of
    ``hashtags``."""
    p = latest_posts(posts, scope).withColumn("engagement", engagement())
    if hashtags:
        tags = F.array(*[F.lit(t.lower().lstrip("#")) for t in hashtags])
        mine = F.transform(F.coalesce("hashtags", F.array().cast("array<string>")),
                           lambda t: F.lower(F.ltrim(t, F.lit("#"))))
        p = p.filter(F.arrays_overlap(mine, tags))
    metric = metric if metric in [*POST_COUNTERS, "engagement"] else "engagement"
    rows = p.select("linkedin_id", "post_id", "published_at", "media_type", "hashtags",
                    *[z(c).alias(c) for c in [*POST_COUNTERS, "engagement"]])
    return top_k(rows, [F.col(metric).desc(), F.col("post_id")], k)


def li_posts_by_weekday(posts: DataFrame, scope: Scope) -> DataFrame:
    """Posts per ISO weekday (1 = Monday), all seven listed."""
    p = latest_posts(posts, scope)
    per = p.groupBy(iso_weekday("day").alias("weekday")).agg(F.count(F.lit(1)).alias("posts"))
    days = p.sparkSession.range(1, 8).select(F.col("id").cast("int").alias("weekday"))
    return days.join(per, "weekday", "left").select("weekday", z("posts").alias("posts"))


def li_hashtags(posts: DataFrame, scope: Scope, k: int = 30) -> DataFrame:
    """Top k tags by posts; each tagged post counts once per tag, with the
    post's engagement and impressions."""
    p = latest_posts(posts, scope)
    tagged = p.select("post_id", engagement().alias("engagement"), z("impressions").alias("imp"),
                      F.explode(F.array_distinct(F.transform(
                          "hashtags", lambda t: F.lower(F.ltrim(t, F.lit("#")))))).alias("tag"))
    tagged = tagged.filter(F.length("tag") > 0)
    per = tagged.groupBy("tag").agg(F.count(F.lit(1)).alias("posts"),
                                    F.sum("engagement").alias("engagement"),
                                    F.sum("imp").alias("impressions"))
    return top_k(per, [F.col("posts").desc(), F.col("engagement").desc(), F.col("tag")], k)


def li_demographics(insights: DataFrame, scope: Scope) -> DataFrame:
    """Per page, category and name: follower counts from the latest page-day
    in range that carries the breakdown, plus ``Others`` up to that day's
    follower total when the named counts fall short."""
    rows = restrict(insights, scope, "linkedin_id", "created_at")
    version = F.struct("created_at", "inserted_at", "ingest_seq")
    out = None
    for category, column in DEMOGRAPHICS.items():
        has = F.coalesce(F.size(column) > 0, F.lit(False))
        latest = rows.filter(has).groupBy("linkedin_id").agg(
            F.max_by(F.struct(column, "total_follower_count"), version).alias("l"))
        entries = latest.select("linkedin_id", F.col("l.total_follower_count").alias("total"),
                                F.explode(parse_entries(F.col(f"l.{column}"))).alias("e"))
        named = entries.groupBy("linkedin_id", F.col("e.key").alias("name")).agg(
            F.sum("e.count").alias("followers"), F.first("total").alias("total"))
        others = named.groupBy("linkedin_id").agg(
            (F.first("total") - F.sum("followers")).alias("followers"))
        others = others.filter(F.col("followers") > 0).select(
            "linkedin_id", F.lit("Others").alias("name"), "followers")
        part = named.select("linkedin_id", "name", "followers").unionByName(others).withColumn(
            "category", F.lit(category))
        out = part if out is None else out.unionByName(part)
    return out.select("linkedin_id", "category", "name", F.col("followers").cast("bigint"))
