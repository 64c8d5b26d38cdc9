"""Cross-platform overview: daily rollups and account and platform reports.

Two rollups feed the overview. The post rollup holds, per UTC creation date,
platform and account, the distinct posts and summed metrics of their latest
versions; the follower rollup holds, per UTC ingest date, platform and
account, the latest positive follower count. Both are stored partitioned by
date and refreshed by recomputing only the dates new snapshots touch.
"""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reachlens.functions.columns import pct_change
from reachlens.operators.ranking import top_k_per_group
from reachlens.plans import requests
from reachlens.plans.posts import canonical_posts
from reachlens.sources.tables import read_table

ROLLUP_METRICS = ["engagement", "reach", "impressions", "reactions", "comments", "shares", "saves",
                  "video_views"]
OVERVIEW_METRICS = ["followers", "posts", "engagement", "impressions", "reach"]


# ---------------------------------------------------------------- rollups

def daily_post_rollup(fb_posts: DataFrame, ig_media: DataFrame) -> DataFrame:
    """Distinct posts and eight summed metrics per UTC date, platform and account.

    Engagement here excludes Facebook clicks (reactions, comments, shares).
    """
    posts = canonical_posts(fb_posts, ig_media)
    return (posts.withColumn("engagement", F.col("posts_engagement"))
            .groupBy(F.to_date("created_at").alias("date"), "platform", "account_id")
            .agg(F.count(F.lit(1)).cast("bigint").alias("posts"),
                 *[F.sum(c).cast("bigint").alias(c) for c in ROLLUP_METRICS]))


def follower_rows(fb_insights: DataFrame, ig_insights: DataFrame,
                  fb_column: str = "page_fans") -> DataFrame:
    """Positive follower observations of both platforms with their ingest time."""
    fb = fb_insights.select(F.lit("facebook").alias("platform"),
                            F.col("page_id").alias("account_id"),
                            F.col(fb_column).alias("followers"),
                            F.col("saving_time").alias("ingested_at"), "ingest_seq")
    ig = ig_insights.select(F.lit("instagram").alias("platform"),
                            F.col("instagram_id").alias("account_id"),
                            F.col("followers_count").alias("followers"),
                            F.col("stored_event_at").alias("ingested_at"), "ingest_seq")
    return fb.unionByName(ig).filter(F.col("followers") > 0)


def daily_follower_rollup(fb_insights: DataFrame, ig_insights: DataFrame) -> DataFrame:
    """Latest positive follower count per UTC ingest date, platform and account."""
    rows = follower_rows(fb_insights, ig_insights)
    latest = rows.groupBy(F.to_date("ingested_at").alias("date"), "platform", "account_id").agg(
        F.max_by(F.struct("followers", "ingested_at"),
                 F.struct("ingested_at", "ingest_seq")).alias("r"))
    return latest.select("date", "platform", "account_id",
                         F.col("r.followers").cast("bigint").alias("followers"),
                         F.col("r.ingested_at").alias("updated_at"))


def write_dated(df: DataFrame, path: str) -> None:
    """Write a rollup partitioned by date, replacing only the dates present."""
    (df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("date").parquet(path))


def touched_dates(new_fb: DataFrame, new_ig: DataFrame) -> DataFrame:
    """UTC creation dates of posts in newly arrived snapshots (one row per date)."""
    return (new_fb.select(F.to_date("created_time").alias("date"))
            .unionByName(new_ig.select(F.to_date("post_created_at").alias("date"))).distinct())


def refresh_post_rollup(fb_posts: DataFrame, ig_media: DataFrame, new_fb: DataFrame,
                        new_ig: DataFrame, path: str) -> None:
    """Recompute the post rollup for the dates new snapshots touch and
    overwrite just those date partitions.

    ``fb_posts`` and ``ig_media`` are the full snapshot tables including the
    new rows. The touched dates are at most one row per calendar day, so the
    semi-join against them is broadcast.
    """
    dates = F.broadcast(touched_dates(new_fb, new_ig))
    fb = fb_posts.join(dates, F.to_date(fb_posts["created_time"]) == dates["date"], "left_semi")
    ig = ig_media.join(dates, F.to_date(ig_media["post_created_at"]) == dates["date"],
                       "left_semi")
    write_dated(daily_post_rollup(fb, ig), path)


def refresh_follower_rollup(fb_new: DataFrame, ig_new: DataFrame, fb_insights: DataFrame,
                            ig_insights: DataFrame, path: str) -> None:
    """Recompute the follower rollup for the ingest dates of new rows only."""
    dates = F.broadcast(fb_new.select(F.to_date("saving_time").alias("date")).unionByName(
        ig_new.select(F.to_date("stored_event_at").alias("date"))).distinct())
    fb = fb_insights.join(dates, F.to_date(fb_insights["saving_time"]) == dates["date"],
                          "left_semi")
    ig = ig_insights.join(dates, F.to_date(ig_insights["stored_event_at"]) == dates["date"],
                          "left_semi")
    write_dated(daily_follower_rollup(fb, ig), path)


# ---------------------------------------------------------------- periods

def overview_previous(start: date, end: date) -> tuple[date, date]:
    """The month before when [start, end] is one calendar month, else the
    same number of days before start."""
    if start.day == 1 and (end + timedelta(days=1)).day == 1 and start.month == end.month \
            and start.year == end.year:
        prev_end = start - timedelta(days=1)
        return prev_end.replace(day=1), prev_end
    n = (end - start).days + 1
    return start - timedelta(days=n), start - timedelta(days=1)


def _label(day: Column, start: date, end: date) -> Column:
    ps, pe = overview_previous(start, end)
    return (F.when(day.between(F.lit(start), F.lit(end)), F.lit("current"))
            .when(day.between(F.lit(ps), F.lit(pe)), F.lit("previous")))


def _posts_in(fb_posts, ig_media, lo: date, hi: date) -> DataFrame:
    return canonical_posts(fb_posts, ig_media, lo, hi)


def period_post_totals(fb_posts, ig_media, start: date, end: date,
                       keys=("platform", "account_id")) -> DataFrame:
    """Posts, engagement (with clicks), impressions and reach per period and key."""
    ps, _ = overview_previous(start, end)
    posts = _posts_in(fb_posts, ig_media, ps, end).withColumn(
        "period", _label(F.to_date("created_at"), start, end))
    return posts.filter(F.col("period").isNotNull()).groupBy("period", *keys).agg(
        F.count(F.lit(1)).alias("posts"), F.sum("engagement").alias("engagement"),
        F.sum("impressions").alias("impressions"), F.sum("reach").alias("reach"))


def latest_followers(rows: DataFrame, lo: date, hi: date) -> DataFrame:
    """Per account, the latest positive count whose UTC ingest date is in [lo, hi]."""
    dated = rows.filter(F.to_date("ingested_at").between(F.lit(lo), F.lit(hi)))
    return dated.groupBy("platform", "account_id").agg(
        F.max_by("followers", F.struct("ingested_at", "ingest_seq")).alias("followers"))


def period_followers(rows: DataFrame, start: date, end: date) -> DataFrame:
    ps, pe = overview_previous(start, end)
    cur = latest_followers(rows, start, end).withColumn("period", F.lit("current"))
    prev = latest_followers(rows, ps, pe).withColumn("period", F.lit("previous"))
    return cur.unionByName(prev)


def _change_rows(wide: DataFrame, keys, metrics, with_difference: bool) -> DataFrame:
    """One row per key and metric from per-period columns."""
    structs = []
    for m in metrics:
        cur = F.coalesce(F.col(f"{m}__current"), F.lit(0)).cast("bigint")
        prev = F.coalesce(F.col(f"{m}__previous"), F.lit(0)).cast("bigint")
        fields = [F.lit(m).alias("metric"), cur.alias("current"), prev.alias("previous")]
        if with_difference:
            fields.append(F.when(prev != 0, cur - prev).otherwise(F.lit(0)).cast("bigint")
                          .alias("difference"))
        fields.append(pct_change(cur, prev, "zero").alias("change_pct"))
        structs.append(F.struct(*fields))
    return wide.select(*keys, F.inline(F.array(*structs)))


def _pivot_periods(df: DataFrame, keys, metrics) -> DataFrame:
    aggs = []
    for m in metrics:
        for p in ("current", "previous"):
            aggs.append(F.sum(F.when(F.col("period") == p, F.col(m))).alias(f"{m}__{p}"))
    return df.groupBy(*keys).agg(*aggs) if keys else df.agg(*aggs)


def overview_summary(fb_posts, ig_media, fb_insights, ig_insights, start: date,
                     end: date) -> DataFrame:
    """Cross-platform totals with previous period, difference and change."""
    posts = period_post_totals(fb_posts, ig_media, start, end, keys=())
    fol = period_followers(follower_rows(fb_insights, ig_insights), start, end)
    fol_tot = fol.groupBy("period").agg(F.sum("followers").alias("followers"))
    both = posts.unionByName(fol_tot, allowMissingColumns=True)
    wide = _pivot_periods(both, [], OVERVIEW_METRICS)
    return _change_rows(wide, [], OVERVIEW_METRICS, with_difference=True)


def _current_followers(fb_insights, ig_insights, start, end) -> DataFrame:
    """Followers per account dated in range; Instagram falls back to the latest ever."""
    rows = follower_rows(fb_insights, ig_insights)
    in_range = latest_followers(rows, start, end)
    ever = (rows.filter(F.col("platform") == "instagram").groupBy("platform", "account_id")
            .agg(F.max_by("followers", F.struct("ingested_at", "ingest_seq")).alias("ever")))
    out = in_range.join(ever, ["platform", "account_id"], "full")
    return out.select("platform", "account_id",
                      F.coalesce("followers", "ever").alias("followers"))


def _current_posts(fb_posts, ig_media, start, end, keys) -> DataFrame:
    posts = _posts_in(fb_posts, ig_media, start, end)
    return posts.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("posts"), F.sum("engagement").alias("engagement"),
        F.sum("impressions").alias("impressions"), F.sum("reach").alias("reach"))


def overview_by_platform(fb_posts, ig_media, fb_insights, ig_insights, start: date,
                         end: date) -> DataFrame:
    """Per platform with a follower value: followers and post totals."""
    fol = (_current_followers(fb_insights, ig_insights, start, end)
           .groupBy("platform").agg(F.sum("followers").alias("followers")))
    posts = _current_posts(fb_posts, ig_media, start, end, ["platform"])
    out = fol.join(posts, "platform", "left")
    return out.select("platform", F.col("followers").cast("bigint"),
                      *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c)
                        for c in ["posts", "engagement", "impressions", "reach"]])


def overview_by_account(fb_posts, ig_media, fb_insights, ig_insights, start: date,
                        end: date) -> DataFrame:
    """Per account with a follower value: followers and post totals."""
    fol = _current_followers(fb_insights, ig_insights, start, end)
    posts = _current_posts(fb_posts, ig_media, start, end, ["platform", "account_id"])
    out = fol.join(posts, ["platform", "account_id"], "left")
    return out.select("platform", "account_id", F.col("followers").cast("bigint"),
                      *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c)
                        for c in ["posts", "engagement", "impressions", "reach"]])


def all_accounts(fb_posts, ig_media, fb_insights, ig_insights) -> DataFrame:
    """Every (platform, account_id) seen in any post or insight table."""
    return (fb_posts.select(F.lit("facebook").alias("platform"), F.col("page_id").alias("account_id"))
            .unionByName(fb_insights.select(F.lit("facebook").alias("platform"),
                                            F.col("page_id").alias("account_id")))
            .unionByName(ig_media.select(F.lit("instagram").alias("platform"),
                                         F.col("instagram_id").alias("account_id")))
            .unionByName(ig_insights.select(F.lit("instagram").alias("platform"),
                                            F.col("instagram_id").alias("account_id")))
            .distinct())


def overview_account_change(fb_posts, ig_media, fb_insights, ig_insights, accounts: DataFrame,
                            start: date, end: date) -> DataFrame:
    """Five metrics per requested account, current against previous period."""
    posts = period_post_totals(fb_posts, ig_media, start, end)
    fol = period_followers(follower_rows(fb_insights, ig_insights, fb_column="page_follows"),
                           start, end)
    both = posts.unionByName(fol, allowMissingColumns=True)
    wide = _pivot_periods(both, ["platform", "account_id"], OVERVIEW_METRICS)
    out = accounts.join(wide, ["platform", "account_id"], "left")
    return _change_rows(out, ["platform", "account_id"], OVERVIEW_METRICS, with_difference=False)


def overview_account_series(fb_posts, ig_media, start: date, end: date) -> DataFrame:
    """Daily post metrics per account, accounts ranked by total engagement."""
    posts = _posts_in(fb_posts, ig_media, start, end)
    daily = posts.groupBy("platform", "account_id", F.to_date("created_at").alias("date")).agg(
        F.count(F.lit(1)).alias("posts"), F.sum("engagement").alias("engagement"),
        F.sum("impressions").alias("impressions"), F.sum("reach").alias("reach"))
    totals = daily.groupBy("platform", "account_id").agg(F.sum("engagement").alias("t"))
    rank = F.row_number().over(Window.orderBy(F.col("t").desc(), F.col("platform").asc(),
                                              F.col("account_id").asc()))
    ranks = totals.select("platform", "account_id", rank.cast("int").alias("account_rank"))
    out = daily.join(ranks, ["platform", "account_id"])
    return out.select("platform", "account_id", "date",
                      *[F.col(c).cast("bigint") for c in ["posts", "engagement", "impressions",
                                                         "reach"]], "account_rank")


def overview_top_posts(fb_posts, ig_media, start: date, end: date, metric: str = "engagement",
                       k: int = 20) -> DataFrame:
    """Top k non-story posts per platform by a metric, merged into one list."""
    posts = _posts_in(fb_posts, ig_media, start, end).filter(~F.col("is_story"))
    sort = {"engagement": F.col("engagement"), "reach": F.col("reach"),
            "impressions": F.greatest("impressions", "reach")}[metric]
    scored = posts.withColumn("sort_value", sort)
    order = [F.col("sort_value").desc(), F.col("created_at").asc(), F.col("post_id").asc()]
    kept = top_k_per_group(scored, ["platform"], order, k)
    position = F.row_number().over(Window.orderBy(*order, F.col("platform").asc()))
    return kept.select(position.cast("int").alias("position"), "platform", "account_id", "post_id",
                       "created_at", F.col("sort_value").cast("bigint"),
                       F.col("engagement").cast("bigint"))


def overview_platform_series(spark: SparkSession, rollup: DataFrame, start: date, end: date,
                             platforms=("facebook", "instagram"), accounts=None) -> DataFrame:
    """Dense date-by-platform grid of post rollup sums."""
    rows = rollup.filter(F.col("date").between(F.lit(start), F.lit(end))
                         & F.col("platform").isin(list(platforms)))
    if accounts is not None:
        rows = rows.filter(F.col("account_id").isin(list(accounts)))
    sums = rows.groupBy("date", "platform").agg(
        *[F.sum(c).alias(c) for c in ["posts", "engagement", "impressions", "reach"]])
    n = (end - start).days + 1
    grid = spark.range(n).select(F.date_add(F.lit(start), F.col("id").cast("int")).alias("date"))
    grid = grid.select("date", F.explode(F.array(*[F.lit(p) for p in platforms])).alias("platform"))
    out = grid.join(sums, ["date", "platform"], "left")
    return out.select("date", "platform", *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c)
                                            for c in ["posts", "engagement", "impressions",
                                                      "reach"]])


def approx_monthly_distinct_posts(fb_posts: DataFrame, ig_media: DataFrame,
                                  lg_k: int = 14) -> DataFrame:
    """Approximate distinct posts per platform and month from daily sketches.

    Each (platform, day) keeps an HLL sketch of post ids; months and the
    whole range merge those sketches, so a month or a year never rescans ids.
    """
    rows = (fb_posts.select(F.lit("facebook").alias("platform"), "post_id",
                            F.to_date("created_time").alias("day"))
            .unionByName(ig_media.select(F.lit("instagram").alias("platform"),
                                         F.col("media_id").alias("post_id"),
                                         F.to_date("post_created_at").alias("day"))))
    daily = rows.groupBy("platform", "day").agg(
        F.count(F.lit(1)).alias("snapshots"), F.hll_sketch_agg("post_id", lg_k).alias("sketch"))
    monthly = daily.groupBy("platform", F.trunc("day", "month").alias("month")).agg(
        F.sum("snapshots").alias("snapshots"), F.hll_union_agg("sketch").alias("sketch"))
    whole = monthly.groupBy("platform").agg(
        F.sum("snapshots").alias("snapshots"), F.hll_union_agg("sketch").alias("sketch")
    ).select("platform", F.lit(None).cast("date").alias("month"), "snapshots", "sketch")
    out = monthly.unionByName(whole)
    return out.select("platform", "month", F.col("snapshots").cast("bigint"),
                      F.hll_sketch_estimate("sketch").cast("bigint").alias("approx_posts"))


# ---------------------------------------------------------------- scheduled runs

def _tables(spark, folder):
    return (read_table(spark, folder, "fb_post_snapshots"),
            read_table(spark, folder, "ig_post_snapshots"),
            read_table(spark, folder, "fb_page_insights"),
            read_table(spark, folder, "ig_account_insights"))


def daily_post_rollup_job(spark: SparkSession, folder: str) -> DataFrame:
    fb, ig, _, _ = _tables(spark, folder)
    return daily_post_rollup(fb, ig)


def daily_follower_rollup_job(spark: SparkSession, folder: str) -> DataFrame:
    _, _, fbi, igi = _tables(spark, folder)
    return daily_follower_rollup(fbi, igi)


def overview_summary_job(spark: SparkSession, folder: str) -> DataFrame:
    return overview_summary(*_tables(spark, folder), requests.START, requests.END)


def overview_by_platform_job(spark: SparkSession, folder: str) -> DataFrame:
    return overview_by_platform(*_tables(spark, folder), requests.START, requests.END)


def overview_by_account_job(spark: SparkSession, folder: str) -> DataFrame:
    return overview_by_account(*_tables(spark, folder), requests.START, requests.END)


def overview_account_change_job(spark: SparkSession, folder: str) -> DataFrame:
    tables = _tables(spark, folder)
    return overview_account_change(*tables, all_accounts(*tables), requests.START, requests.END)


def overview_account_series_job(spark: SparkSession, folder: str) -> DataFrame:
    fb, ig, _, _ = _tables(spark, folder)
    return overview_account_series(fb, ig, requests.START, requests.END)


def overview_top_posts_job(spark: SparkSession, folder: str) -> DataFrame:
    fb, ig, _, _ = _tables(spark, folder)
    return overview_top_posts(fb, ig, requests.START, requests.END, "engagement", 20)


def overview_platform_series_job(spark: SparkSession, folder: str) -> DataFrame:
    fb, ig, _, _ = _tables(spark, folder)
    return overview_platform_series(spark, daily_post_rollup(fb, ig), requests.START, requests.END)


def approx_monthly_distinct_posts_job(spark: SparkSession, folder: str) -> DataFrame:
    fb, ig, _, _ = _tables(spark, folder)
    return approx_monthly_distinct_posts(fb, ig)
