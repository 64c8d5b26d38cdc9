"""Business listing reports over listing snapshots: metrics, keywords and reviews.

Every record is read at its latest version; dates are UTC.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reachlens.functions.columns import total, z
from reachlens.operators.scope import Scope, account_filter, period_label
from reachlens.operators.series import buckets, running_total
from reachlens.operators.snapshots import latest_rows
from reachlens.plans import requests
from reachlens.sources.tables import read_table

VERSION = ["inserted_at", "ingest_seq"]
SEARCH = ["business_impressions_desktop_search", "business_impressions_mobile_search"]
MAPS = ["business_impressions_desktop_maps", "business_impressions_mobile_maps"]
OTHER_ACTIONS = ["business_conversations", "business_bookings", "business_food_orders",
                 "business_food_menu_clicks"]


def _items(snapshots: DataFrame, scope: Scope, record: str, *columns: str) -> DataFrame:
    """Latest version of each post or review with its creation date as ``day``."""
    rows = snapshots.filter((F.col("record") == record) & account_filter("gmb_id", scope.accounts))
    return latest_rows(rows.select("gmb_id", "item_id", *VERSION, "created_at", *columns),
                       ["gmb_id", "item_id"], VERSION).withColumn("day", F.to_date("created_at"))


def gmb_summary(spark: SparkSession, snapshots: DataFrame, scope: Scope) -> DataFrame:
    """Impressions, actions, reviews and posts: a row for the period and one for that before."""
    label = period_label(F.col("day"), scope).alias("period")
    clicks = ["website_clicks", "call_clicks", "business_direction_requests"]
    metrics = latest_rows(
        snapshots.filter((F.col("record") == "metrics") & account_filter("gmb_id", scope.accounts))
        .select("gmb_id", "day", *VERSION, *SEARCH, *MAPS, *clicks, *OTHER_ACTIONS)
        .filter(label.isNotNull()), ["gmb_id", "day"], VERSION)
    sums = metrics.groupBy(label).agg(
        F.sum(total(SEARCH + MAPS)).alias("impressions"), F.sum(total(SEARCH)).alias("search_impressions"),
        F.sum(total(MAPS)).alias("maps_impressions"), F.sum("website_clicks").alias("website_clicks"),
        F.sum("call_clicks").alias("call_clicks"),
        F.sum("business_direction_requests").alias("direction_requests"),
        F.sum(total(OTHER_ACTIONS)).alias("other_actions"))
    reviews = _items(snapshots, scope, "review", "star_rating").groupBy(label).agg(
        F.count("*").alias("reviews"), F.avg(z("star_rating")).alias("average_rating"))
    posts = _items(snapshots, scope, "post").groupBy(label).agg(F.count("*").alias("posts"))
    periods = spark.createDataFrame([("current",), ("previous",)], "period string")
    return (periods.join(sums, "period", "left").join(reviews, "period", "left")
            .join(posts, "period", "left").fillna(0))


def gmb_top_keywords(snapshots: DataFrame, scope: Scope, k: int = 50) -> DataFrame:
    """The ``k`` search keywords that showed listings most often."""
    rows = snapshots.filter((F.col("record") == "keyword") & account_filter("gmb_id", scope.accounts)
                            & F.col("day").between(F.lit(scope.start), F.lit(scope.end)))
    latest = latest_rows(rows.select("gmb_id", "day", "keyword", *VERSION, "impressions_value",
                                     "impressions_threshold"), ["gmb_id", "day", "keyword"], VERSION)
    sums = latest.groupBy("keyword").agg(
        F.sum(z("impressions_value")).alias("impressions"),
        F.max(z("impressions_threshold")).alias("threshold"), F.max("day").alias("latest_month"))
    order = [F.col("impressions").desc(), F.col("keyword").asc()]
    return sums.orderBy(*order).limit(k).select(
        F.row_number().over(Window.orderBy(*order)).alias("rank"), "keyword", "impressions",
        "threshold", "latest_month")


def gmb_review_summary(snapshots: DataFrame, scope: Scope) -> DataFrame:
    """Star histogram, mean rating and newest review of each listing."""
    reviews = _items(snapshots, scope, "review", "star_rating", "comment").filter(
        F.col("day").between(F.lit(scope.start), F.lit(scope.end)))
    newest = F.max(F.struct("created_at", "item_id", "comment")).alias("newest")
    return reviews.groupBy("gmb_id").agg(
        F.count("*").alias("reviews"), F.avg(z("star_rating")).alias("average_rating"),
        *[F.count_if(F.col("star_rating") == stars).alias(f"star_{stars}") for stars in range(1, 6)],
        newest).select("*", F.col("newest.item_id").alias("newest_review_id"),
                       F.col("newest.comment").alias("newest_comment")).drop("newest")


def gmb_daily_activity(snapshots: DataFrame, scope: Scope) -> DataFrame:
    """Impressions by device and surface and customer actions of each listing and day."""
    metrics = snapshots.filter((F.col("record") == "metrics") & account_filter("gmb_id", scope.accounts))
    impressions = {name.removeprefix("business_impressions_"): name for name in sorted(SEARCH + MAPS)}
    actions = {"calls": z("call_clicks"), "website_clicks": z("website_clicks"),
               "directions": z("business_direction_requests"), "other_actions": total(OTHER_ACTIONS)}
    days = latest_rows(
        metrics.filter(F.col("day").between(F.lit(scope.start), F.lit(scope.end)))
        .select("gmb_id", "day", *VERSION, *impressions.values(), "call_clicks", "website_clicks",
                "business_direction_requests", *OTHER_ACTIONS), ["gmb_id", "day"], VERSION)
    days = days.select("gmb_id", "day", *[z(column).alias(name) for name, column in impressions.items()],
                       *[value.alias(name) for name, value in actions.items()])
    grid = metrics.select("gmb_id").distinct().select("gmb_id", F.explode(buckets(scope, "day")).alias("day"))
    return grid.join(days, ["gmb_id", "day"], "left").fillna(0).select(
        "gmb_id", "day", *impressions, running_total(total(impressions), ["gmb_id"], "day").alias("impressions_total"),
        *actions, running_total(total(actions), ["gmb_id"], "day").alias("actions_total"))


def gmb_publishing(snapshots: DataFrame, scope: Scope) -> DataFrame:
    """Posts by type, photos, videos and reviews by the day on which they were created."""
    items = snapshots.filter(F.col("record").isin("post", "media", "review") & account_filter("gmb_id", scope.accounts))
    latest = latest_rows(items.select("gmb_id", "record", "item_id", *VERSION, "created_at", "topic_type", "media_format"),
                         ["gmb_id", "record", "item_id"], VERSION).withColumn("day", F.to_date("created_at"))
    post, media = F.col("record") == "post", F.col("record") == "media"
    video = F.coalesce(F.lower("media_format") == "video", F.lit(False))
    kinds = {"posts": post} | {f"{kind.lower()}_posts": post & (F.col("topic_type") == kind)
                               for kind in ("STANDARD", "EVENT", "OFFER")}
    kinds |= {"photos": media & ~video, "videos": media & video, "reviews": F.col("record") == "review"}
    counts = (latest.filter(F.col("day").between(F.lit(scope.start), F.lit(scope.end)))
              .groupBy("gmb_id", "day").agg(*[F.count_if(kind).alias(name) for name, kind in kinds.items()]))
    grid = items.select("gmb_id").distinct().select("gmb_id", F.explode(buckets(scope, "day")).alias("day"))
    return grid.join(counts, ["gmb_id", "day"], "left").fillna(0).select("gmb_id", "day", *kinds)


# ---------------------------------------------------------------- scheduled runs

def gmb_summary_job(spark: SparkSession, folder: str) -> DataFrame:
    return gmb_summary(spark, read_table(spark, folder, "gmb_snapshots"), requests.comparison_scope())


def gmb_top_keywords_job(spark: SparkSession, folder: str) -> DataFrame:
    return gmb_top_keywords(read_table(spark, folder, "gmb_snapshots"), requests.standard_scope(tz="UTC"))


def gmb_review_summary_job(spark: SparkSession, folder: str) -> DataFrame:
    return gmb_review_summary(read_table(spark, folder, "gmb_snapshots"), requests.standard_scope(tz="UTC"))


def gmb_daily_activity_job(spark: SparkSession, folder: str) -> DataFrame:
    return gmb_daily_activity(read_table(spark, folder, "gmb_snapshots"), requests.standard_scope(tz="UTC"))


def gmb_publishing_job(spark: SparkSession, folder: str) -> DataFrame:
    return gmb_publishing(read_table(spark, folder, "gmb_snapshots"), requests.standard_scope(tz="UTC"))
