"""Stored media URLs: which are overdue for refresh, and applying refreshes.

Platform CDN links in stored posts expire. A post's URL counts as refreshed
at the fetch time of its latest version; a refresh (new URL, or a cleared
one when the media is gone) is stored as a new version stamped with the
refresh time, so the snapshot table stays append-only.
"""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reachlens.operators.snapshots import latest_rows
from reachlens.sources.tables import read_table

VERSION = ["saving_time", "ingest_seq"]
REFRESH_AFTER = timedelta(days=10)


def stale_media(posts: DataFrame, as_of: Column | datetime,
                max_age: timedelta = REFRESH_AFTER) -> DataFrame:
    """Posts whose latest version has a media URL last refreshed more than
    ``max_age`` before ``as_of``, with the page's number of such posts."""
    latest = latest_rows(posts.select("page_id", "post_id", "created_time", *VERSION,
                                      "full_picture"), ["post_id"], VERSION)
    cutoff = (as_of if isinstance(as_of, Column) else F.lit(as_of)) - F.lit(max_age)
    stale = latest.filter((F.coalesce(F.col("full_picture"), F.lit("")) != "")
                          & (F.col("saving_time") < cutoff))
    per_page = stale.groupBy("page_id").agg(F.count(F.lit(1)).alias("page_stale_posts"))
    return stale.join(per_page, "page_id").select(
        "page_id", "post_id", "created_time", "full_picture",
        F.col("saving_time").alias("refreshed_at"),
        F.col("page_stale_posts").cast("bigint"))


def stale_accounts(posts: DataFrame, as_of: Column | datetime,
                   max_age: timedelta = REFRESH_AFTER) -> DataFrame:
    """Pages with at least one overdue media URL."""
    return stale_media(posts, as_of, max_age).select("page_id", "page_stale_posts").distinct()


def apply_media_updates(posts: DataFrame, updates: DataFrame,
                        as_of: Column | datetime) -> DataFrame:
    """New versions of updated posts: the latest version with its URL replaced
    (or cleared when the update's URL is blank), stamped ``as_of``.

    ``updates`` holds (post_id, full_picture, fetched_at); per post the most
    recently fetched update applies. Posts not in the table are ignored.
    """
    chosen = updates.filter(F.coalesce(F.col("post_id"), F.lit("")) != "").groupBy("post_id").agg(
        F.max_by(F.col("full_picture"), F.struct("fetched_at", "full_picture")).alias("new_url"))
    latest = latest_rows(posts, ["post_id"], VERSION)
    stamp = as_of if isinstance(as_of, Column) else F.lit(as_of)
    joined = latest.join(chosen, "post_id")
    new_url = F.when(F.trim(F.coalesce("new_url", F.lit(""))) == "", F.lit("")).otherwise(
        F.trim("new_url"))
    out = (joined.withColumn("full_picture", new_url)
           .withColumn("saving_time", stamp.cast("timestamp")))
    return out.select(*posts.columns)


def stale_media_job(spark, folder: str) -> DataFrame:
    """Overdue media URLs as of the newest stored fetch."""
    posts = read_table(spark, folder, "fb_post_snapshots")
    as_of = posts.select(F.max("saving_time")).scalar()
    return stale_media(posts, F.lit(as_of))
