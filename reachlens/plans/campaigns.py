"""Planner campaigns and labels resolved to published posts.

A planner plan belongs to one campaign (its folder) and any number of labels,
and records where it was published. Members of a group are the published
posts its plans resolve to. Facebook postings may carry a full post id or
only the post number, which is found at the end of the post's permalink.
"""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reachlens.functions.columns import safe_div
from reachlens.operators.periods import metric_rows
from reachlens.plans import requests
from reachlens.plans.posts import canonical_posts
from reachlens.sources.tables import read_table

GROUP_KEYS = ["kind", "group_id"]


def plan_groups(postings: DataFrame) -> DataFrame:
    """Every (kind, group_id, plan_id): the plan's campaign and its labels."""
    campaign = postings.filter(F.coalesce(F.col("folder_id") != "", F.lit(False))).select(
        F.lit("campaign").alias("kind"), F.col("folder_id").alias("group_id"), "plan_id")
    labels = postings.select("plan_id", F.explode(F.filter(
        F.coalesce("labels", F.array().cast("array<string>")),
        lambda x: F.coalesce(x != "", F.lit(False)))).alias("group_id")).select(
        F.lit("label").alias("kind"), "group_id", "plan_id")
    return campaign.unionByName(labels).distinct()


def _published(postings: DataFrame, accounts=None) -> DataFrame:
    rows = postings.filter(F.col("platform").isNotNull() & F.col("posted_id").isNotNull())
    if accounts is not None:
        rows = rows.filter(F.col("platform_id").isin(list(accounts)))
    return rows


def resolve_postings(postings: DataFrame, posts: DataFrame) -> DataFrame:
    """Distinct (plan_id, platform, post_id) of postings found among ``posts``
    (canonical latest posts)."""
    ig = posts.filter(F.col("platform") == "instagram").select(
        F.col("post_id").alias("posted_id"), "post_id").distinct()
    fb = posts.filter(F.col("platform") == "facebook").select("post_id", "permalink")
    ig_rows = postings.filter(F.col("platform") == "instagram").join(ig, "posted_id").select(
        "plan_id", "platform", "post_id")
    fb_postings = postings.filter(F.col("platform") == "facebook").select(
        "plan_id", "platform", "posted_id",
        F.substring_index("posted_id", "_", -1).alias("suffix"))
    by_id = fb_postings.join(fb.select(F.col("post_id").alias("posted_id"), "post_id"),
                             "posted_id").select("plan_id", "platform", "post_id")
    # "Permalink ends with the suffix" as equi-joins on the permalink's last L
    # characters, one per distinct suffix length (bounded by the id length).
    lengths = sorted(r[0] for r in fb_postings.select(F.length("suffix").alias("n"))
                     .where("n > 0").distinct().collect())
    parts = [ig_rows, by_id]
    if lengths:
        tails = fb.filter(F.col("permalink").isNotNull()).select(
            "post_id", F.explode(F.array(*[
                F.struct(F.lit(n).alias("n"), F.substring("permalink", -n, n).alias("tail"))
                for n in lengths])).alias("t"))
        tails = tails.filter(F.length("t.tail") == F.col("t.n")).select(
            "post_id", F.col("t.tail").alias("suffix"))
        parts.append(fb_postings.join(tails, "suffix").select("plan_id", "platform", "post_id"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.distinct()


def campaign_members(postings: DataFrame, posts: DataFrame, accounts=None) -> DataFrame:
    """Distinct (kind, group_id, platform, post_id) of resolved group members."""
    published = _published(postings, accounts)
    resolved = resolve_postings(published.select("plan_id", "platform", "posted_id").distinct(),
                                posts)
    groups = plan_groups(published)
    return groups.join(resolved, "plan_id").select(*GROUP_KEYS, "platform", "post_id").distinct()


def _selected(members: DataFrame, groups) -> DataFrame:
    if groups is None:
        return members
    wanted = members.sparkSession.createDataFrame(list(groups), "kind string, group_id string")
    return members.join(F.broadcast(wanted), GROUP_KEYS)


def _period(day: Column, start: date, end: date) -> Column:
    n = (end - start).days + 1
    ps, pe = start - timedelta(days=n), start - timedelta(days=1)
    return (F.when(day.between(F.lit(start), F.lit(end)), F.lit("current"))
            .when(day.between(F.lit(ps), F.lit(pe)), F.lit("previous")))


def _member_posts(postings, fb_posts, ig_media, groups, start, end, platforms):
    n = (end - start).days + 1
    posts = canonical_posts(fb_posts, ig_media, start - timedelta(days=n), end, platforms)
    # Only posts created in either period can count, so postings are resolved
    # against those alone.
    members = _selected(campaign_members(postings, posts), groups)
    dated = posts.select("platform", "post_id", "engagement", "impressions",
                         _period(F.to_date("created_at"), start, end).alias("period"),
                         F.to_date("created_at").alias("date"))
    return members, dated


def campaign_summary(postings, fb_posts, ig_media, groups, start: date, end: date,
                     platforms=("facebook", "instagram")) -> DataFrame:
    """Posts, engagement and impressions of the selected groups' posts, each
    post counted once, current against previous period."""
    members, dated = _member_posts(postings, fb_posts, ig_media, groups, start, end, platforms)
    union = members.select("platform", "post_id").distinct()
    rows = union.join(dated, ["platform", "post_id"])
    per = rows.groupBy("period").agg(F.count(F.lit(1)).alias("posts"),
                                     F.sum("engagement").alias("engagement"),
                                     F.sum("impressions").alias("impressions"))
    wide = per.select("period", "posts", "engagement", "impressions",
                      safe_div("engagement", "impressions").alias("engagement_per_impression"))
    return metric_rows(wide, ["posts", "engagement", "impressions", "engagement_per_impression"])


def campaign_breakdown(postings, fb_posts, ig_media, groups, start: date, end: date,
                       platforms=("facebook", "instagram")) -> DataFrame:
    """Totals per selected group and period; a post counts fully in each group."""
    members, dated = _member_posts(postings, fb_posts, ig_media, groups, start, end, platforms)
    rows = members.join(dated, ["platform", "post_id"])
    per = rows.groupBy(*GROUP_KEYS, "period").agg(
        F.count(F.lit(1)).alias("posts"), F.sum("engagement").alias("engagement"),
        F.sum("impressions").alias("impressions"))
    if groups is None:
        chosen = plan_groups(postings).select(*GROUP_KEYS).distinct()
    else:
        chosen = members.sparkSession.createDataFrame(list(groups), "kind string, group_id string")
    grid = chosen.select(*GROUP_KEYS, F.explode(F.array(F.lit("current"), F.lit("previous")))
                         .alias("period"))
    out = grid.join(per, [*GROUP_KEYS, "period"], "left")
    return out.select(*GROUP_KEYS, "period",
                      *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c)
                        for c in ["posts", "engagement", "impressions"]])


def campaign_series(postings, fb_posts, ig_media, groups, start: date, end: date,
                    platforms=("facebook", "instagram")) -> DataFrame:
    """Daily totals per selected group, newest first, days without posts omitted."""
    members, dated = _member_posts(postings, fb_posts, ig_media, groups, start, end, platforms)
    rows = members.join(dated.filter(F.col("period") == "current"), ["platform", "post_id"])
    per = rows.groupBy(*GROUP_KEYS, "date").agg(
        F.count(F.lit(1)).alias("posts"), F.sum("engagement").alias("engagement"),
        F.sum("impressions").alias("impressions"))
    w = Window.orderBy(F.col("date").desc(), F.col("kind").asc(), F.col("group_id").asc())
    return per.select(F.row_number().over(w).cast("bigint").alias("position"), *GROUP_KEYS, "date",
                      F.col("posts").cast("bigint"), F.col("engagement").cast("bigint"),
                      F.col("impressions").cast("bigint"))


def unmapped_groups(postings: DataFrame, posts: DataFrame) -> DataFrame:
    """Groups without any resolved post, with their number of plans."""
    groups = plan_groups(postings)
    members = campaign_members(postings, posts).select(*GROUP_KEYS).distinct()
    return (groups.join(members, GROUP_KEYS, "left_anti")
            .groupBy(*GROUP_KEYS).agg(F.count_distinct("plan_id").cast("bigint").alias("plans")))


def post_scorecard(listed: DataFrame, fb_posts: DataFrame, ig_media: DataFrame) -> DataFrame:
    """Latest metrics of listed (platform, post_id) posts that exist."""
    posts = canonical_posts(fb_posts, ig_media)
    rows = listed.select("platform", "post_id").distinct().join(posts, ["platform", "post_id"])
    return rows.select("platform", "post_id",
                       F.coalesce("media_type", F.lit("")).alias("media_type"),
                       F.col("engagement").cast("bigint"), F.col("impressions").cast("bigint"),
                       F.col("reach").cast("bigint"),
                       (F.lit(100.0) * safe_div("engagement", "impressions"))
                       .alias("engagement_rate"))


# ---------------------------------------------------------------- scheduled runs

def _tables(spark, folder):
    return (read_table(spark, folder, "plan_postings"),
            read_table(spark, folder, "fb_post_snapshots"),
            read_table(spark, folder, "ig_post_snapshots"))


def campaign_members_job(spark: SparkSession, folder: str) -> DataFrame:
    postings, fb, ig = _tables(spark, folder)
    return campaign_members(postings, canonical_posts(fb, ig))


def campaign_summary_job(spark: SparkSession, folder: str) -> DataFrame:
    postings, fb, ig = _tables(spark, folder)
    return campaign_summary(postings, fb, ig, None, requests.START, requests.END)


def campaign_breakdown_job(spark: SparkSession, folder: str) -> DataFrame:
    postings, fb, ig = _tables(spark, folder)
    return campaign_breakdown(postings, fb, ig, None, requests.START, requests.END)


def campaign_series_job(spark: SparkSession, folder: str) -> DataFrame:
    postings, fb, ig = _tables(spark, folder)
    return campaign_series(postings, fb, ig, None, requests.START, requests.END)


def unmapped_groups_job(spark: SparkSession, folder: str) -> DataFrame:
    postings, fb, ig = _tables(spark, folder)
    return unmapped_groups(postings, canonical_posts(fb, ig))


def post_scorecard_job(spark: SparkSession, folder: str) -> DataFrame:
    """Scorecards of every post a planner plan resolved to."""
    postings, fb, ig = _tables(spark, folder)
    listed = campaign_members(postings, canonical_posts(fb, ig))
    return post_scorecard(listed, fb, ig)
