"""LinkedIn payloads: posts, daily profile statistics and coded follower counts."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reachlens.sources.json_values import count_of, date_of

POST_SCHEMA = "struct<id: string, publishedAt: bigint, commentary: string>"
#: How a text marks a hashtag, and what the word after a ``#`` may hold.
HASHTAG_MARKUP = r"\{hashtag\|\\#\|([A-Za-z0-9_]+)\}"
HASHTAG = "#([A-Za-z0-9_]+)"

_ELEMENTS = ("struct<elements: array<struct<dateRange: struct<start: struct<year: int, month: int, day: int>>, "
             "count: string, memberFollowersCount: string>>>")
#: The daily series of a profile and the columns that they fill.
PROFILE_SERIES = {"impressionData": "impressions", "reactionData": "reactions", "commentData": "comments",
                  "reshareData": "reposts", "followerData": "daily_followers"}
PROFILE_SCHEMA = ("struct<" + ", ".join(f"{name}: {_ELEMENTS}" for name in [*PROFILE_SERIES, "totalFollowerData"]) + ">")


def parse_posts(payloads: DataFrame) -> DataFrame:
    """One row per post payload. Markup of hashtags in the text becomes plain ``#word`` again,
    every other character stays."""
    title = F.regexp_replace(F.coalesce("post.commentary", F.lit("")), HASHTAG_MARKUP, "#$1")
    seconds = F.floor(F.col("post.publishedAt") / 1000)
    return payloads.select(F.from_json("payload", POST_SCHEMA).alias("post")).select(
        F.substring_index("post.id", ":", -1).alias("post_id"), F.timestamp_seconds(seconds).alias("published_at"),
        title.alias("title"), F.regexp_extract_all(title, F.lit(HASHTAG), F.lit(1)).alias("hashtags"))


def parse_profile_days(payloads: DataFrame) -> DataFrame:
    """Rows (linkedin_id, payload) to one row per profile and day that any series covers.

    Series cover different days; a day that one lacks counts 0 there."""
    body = payloads.select("linkedin_id", F.from_json("payload", PROFILE_SCHEMA).alias("body"))

    def elements(name: str) -> Column:
        return F.transform(F.coalesce(F.col(f"body.{name}.elements"), F.array()), lambda one: F.struct(
            date_of(one["dateRange"]["start"]).alias("day"), F.lit(PROFILE_SERIES[name]).alias("series"),
            count_of(F.coalesce(one["count"], one["memberFollowersCount"])).alias("value")))
    total = count_of(F.get("body.totalFollowerData.elements", F.lit(0))["memberFollowersCount"])
    values = body.select("linkedin_id", total.alias("total_followers"), F.inline(F.concat(*map(elements, PROFILE_SERIES))))
    return values.where("day is not null").groupBy("linkedin_id", "day").agg(
        *[F.coalesce(F.max(F.when(F.col("series") == column, F.col("value"))), F.lit(0)).alias(column)
          for column in PROFILE_SERIES.values()], F.max("total_followers").alias("total_followers"))


def resolve_audience(counts: DataFrame, names: DataFrame) -> DataFrame:
    """Follower counts (page_id, kind, code, organic, paid) by name instead of code.

    ``names`` (kind, code, name) may repeat its rows. A code that it doesn't know keeps its
    place under the code itself, so no follower is lost or counted twice."""
    known = names.groupBy("kind", "code").agg(F.min("name").alias("name"))
    summed = counts.groupBy("page_id", "kind", "code").agg(F.sum("organic").alias("organic"), F.sum("paid").alias("paid"))
    return (summed.join(known, ["kind", "code"], "left")
            .groupBy("page_id", "kind", F.coalesce("name", "code").alias("name"))
            .agg(F.sum(F.col("organic") + F.col("paid")).alias("followers"), F.sum("paid").alias("paid_followers")))
