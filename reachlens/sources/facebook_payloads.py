"""Raw Facebook Graph payloads to typed snapshot rows.

Post payloads (one JSON object per fetched post) become rows of the post
snapshot table plus one media-asset row per attachment, child attachment and
sub-attachment. Page insight payloads (metric-by-date series) become one row
per page and day. Parsing uses declared schemas with ``from_json``; all
derivations are column expressions, so the jobs run as plain maps over the
payload rows, in batch or in a stream.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_COUNT = "struct<summary: struct<total_count: bigint>>"
_ATTACHMENT = ("struct<media_type: string, type: string, url: string, description: string, "
               "target: struct<id: string>, media: struct<source: string, "
               "image: struct<src: string, source: string>>>")
POST_SCHEMA = (
    "struct<id: string, message: string, created_time: string, permalink_url: string, "
    "status_type: string, full_picture: string, from: struct<id: string, name: string>, "
    "message_tags: array<struct<name: string>>, "
    f"like: {_COUNT}, love: {_COUNT}, haha: {_COUNT}, wow: {_COUNT}, sad: {_COUNT}, "
    f"angry: {_COUNT}, thankful: {_COUNT}, comments: {_COUNT}, shares: struct<count: bigint>, "
    "insights: struct<data: array<struct<name: string, values: array<struct<value: string>>>>>, "
    f"child_attachments: array<{_ATTACHMENT}>, "
    f"attachments: struct<data: array<struct<media_type: string, type: string, url: string, "
    f"description: string, target: struct<id: string>, media: struct<source: string, "
    f"image: struct<src: string, source: string>>, subattachments: struct<data: array<{_ATTACHMENT}>>>>>>")

# Graph status types and the media type each one means.
STATUS_MEDIA = {
    "added_photos": "photo",
    "added_video": "video",
    "shared_story": "link",
    "published_story": "link",
    "mobile_status_update": "status",
    "reels": "reels",
}
POST_INSIGHTS = ["post_clicks", "post_impressions", "post_impressions_unique",
                 "post_impressions_paid", "post_impressions_organic", "post_impressions_viral",
                 "post_video_views"]
REACTIONS = ["like", "love", "haha", "wow", "sad", "angry", "thankful"]


def _insight(p: Column, name: str) -> Column:
    """First value of the named insight as a number (null when absent)."""
    hit = F.filter(p.getField("insights").getField("data"), lambda m: m.getField("name") == name)
    value = F.try_element_at(hit, F.lit(1)).getField("values")
    return F.try_element_at(value, F.lit(1)).getField("value").try_cast("double").try_cast("bigint")


def media_type(p: Column) -> Column:
    """Children make a carousel; a reel permalink makes reels; otherwise the
    status type decides."""
    status = None
    for raw, mapped in STATUS_MEDIA.items():
        cond = p.getField("status_type") == raw
        status = F.when(cond, mapped) if status is None else status.when(cond, mapped)
    children = F.coalesce(F.size(p.getField("child_attachments")) > 0, F.lit(False))
    reel_link = F.coalesce(F.contains(p.getField("permalink_url"), F.lit("/reel/")), F.lit(False))
    return F.when(children, "carousel").when(reel_link, "reels").otherwise(status)


def parse_posts(payloads: DataFrame) -> DataFrame:
    """Typed post snapshot rows from (page_id, page_name, payload, ingested_at,
    ingest_seq) rows; payloads that do not parse or have no id give none."""
    p = F.from_json("payload", POST_SCHEMA)
    rows = payloads.select("*", p.alias("p")).filter(
        F.coalesce(F.col("p.id"), F.lit("")) != "")
    p = F.col("p")
    return rows.select(
        F.coalesce(F.col("page_id"), p.getField("from").getField("id")).alias("page_id"),
        p.getField("id").alias("post_id"),
        F.try_to_timestamp(p.getField("created_time")).alias("created_time"),
        F.col("ingested_at").alias("saving_time"), "ingest_seq",
        F.coalesce(F.col("page_name"), p.getField("from").getField("name")).alias("page_name"),
        p.getField("permalink_url").alias("permalink"),
        p.getField("status_type").alias("status_type"),
        media_type(p).alias("media_type"),
        p.getField("message").alias("message"),
        F.transform(p.getField("message_tags"), lambda t: t.getField("name")).alias("message_tags"),
        *[p.getField(r).getField("summary").getField("total_count").alias(r) for r in REACTIONS],
        p.getField("comments").getField("summary").getField("total_count").alias("comments"),
        p.getField("shares").getField("count").alias("shares"),
        *[_insight(p, m).alias(m) for m in POST_INSIGHTS],
        F.coalesce(p.getField("full_picture"), F.lit("")).alias("full_picture"))


def _asset_fields(a: Column) -> list[Column]:
    return [a.getField("description").alias("description"),
            F.coalesce(a.getField("media").getField("source"),
                       a.getField("media").getField("image").getField("src"),
                       a.getField("media").getField("image").getField("source"),
                       a.getField("url")).alias("link")]


def parse_assets(payloads: DataFrame) -> DataFrame:
    """One media-asset row per child attachment, attachment and sub-attachment.

    An attachment's id is its target id when that is not the page. Otherwise, and
    for all nested ones, it is the md5 of ``post_id`` and the asset's index
    (sub-attachment j of attachment i has index i * 1000 + j).
    """
    rows = payloads.select("page_id", "ingested_at",
                           F.from_json("payload", POST_SCHEMA).alias("p")).filter(
        F.coalesce(F.col("p.id"), F.lit("")) != "")
    post = F.col("p.id")

    def generated(index: Column) -> Column:
        return F.md5(F.concat_ws("_", F.col("post_id"), index.cast("string")))

    def nested_type(asset: str) -> Column:
        return F.when(F.coalesce(f"{asset}.media.source", F.lit("")) != "", "video").otherwise("photo")

    children = rows.select("page_id", "ingested_at", post.alias("post_id"),
                           F.posexplode(F.col("p.child_attachments")).alias("i", "a"))
    children = children.select(
        "page_id", "post_id", generated(F.col("i")).alias("media_id"),
        nested_type("a").alias("asset_type"), *_asset_fields(F.col("a")), "ingested_at")
    atts = rows.select("page_id", "ingested_at", post.alias("post_id"),
                       F.posexplode(F.col("p.attachments.data")).alias("i", "a"))
    target = F.col("a.target.id")
    kind = F.when(F.coalesce(F.col("a.media_type"), F.lit("")) != "", F.col("a.media_type")) \
        .when(F.col("a.type") == "multi_share_no_end_card", "photo").otherwise(F.col("a.type"))
    top = atts.select(
        "page_id", "post_id",
        F.when(F.coalesce(target, F.lit("")).isin("", F.col("page_id")) | target.isNull(),
               generated(F.col("i"))).otherwise(target).alias("media_id"),
        F.coalesce(kind, F.lit("")).alias("asset_type"), *_asset_fields(F.col("a")), "ingested_at")
    subs = atts.select("page_id", "post_id", "i", "ingested_at",
                       F.posexplode(F.col("a.subattachments.data")).alias("j", "s"))
    subs = subs.select(
        "page_id", "post_id", generated(F.col("i") * 1000 + F.col("j")).alias("media_id"),
        nested_type("s").alias("asset_type"), *_asset_fields(F.col("s")), "ingested_at")
    return children.unionByName(top).unionByName(subs)


# ---------------------------------------------------------------- page insights

INSIGHTS_SCHEMA = ("struct<data: array<struct<name: string, period: string, "
                   "values: array<struct<value: string, end_time: string>>>>>")
PAGE_NUMBERS = ["page_fans", "page_follows", "page_fan_adds_unique", "page_fan_removes_unique",
                "page_impressions", "page_impressions_unique", "page_post_engagements",
                "talking_about_count", "page_positive_feedback", "page_negative_feedback",
                "page_views"]
PAGE_BREAKDOWNS = ["page_fans_country", "page_fans_city", "page_fans_gender_age",
                   "page_fans_online"]


def _entries_from_object(obj_json: Column) -> Column:
    """A JSON object of counts as ``key:count`` strings (object order kept)."""
    m = F.from_json(obj_json, "map<string,string>")
    entries = F.transform(F.map_entries(m), lambda e: F.concat(
        e.getField("key"), F.lit(":"), F.coalesce(e.getField("value"), F.lit(""))))
    return F.coalesce(entries, F.array().cast("array<string>"))


def parse_page_insights(payloads: DataFrame) -> DataFrame:
    """One row per page and day from metric-by-date payloads.

    Input rows: (page_id, payload, ingested_at, ingest_seq). A daily value's
    ``end_time`` closes its day, so the day starts one day earlier. Numbers
    become the page insight columns, breakdown objects become ``key:count``
    arrays; derived columns: fans by gender (from the gender-age cells), the
    plain mean of fans online over the hours present, and the peak hour.
    """
    rows = payloads.select("page_id", "ingested_at", "ingest_seq", F.explode(
        F.from_json("payload", INSIGHTS_SCHEMA).getField("data")).alias("m"))
    values = rows.select("page_id", "ingested_at", "ingest_seq",
                         F.col("m.name").alias("name"),
                         F.explode(F.col("m.values")).alias("v"))
    values = values.select(
        "page_id", "ingested_at", "ingest_seq", "name", F.col("v.value").alias("value"),
        (F.try_to_timestamp(F.col("v.end_time")) - F.expr("INTERVAL 1 DAY")).alias("day_start"))
    aggs = [F.max(F.when(F.col("name") == m, F.col("value").try_cast("double")))
            .try_cast("bigint").alias(m) for m in PAGE_NUMBERS]
    aggs += [F.max(F.when(F.col("name") == m, F.col("value"))).alias(f"_{m}")
             for m in PAGE_BREAKDOWNS]
    wide = values.filter(F.col("day_start").isNotNull()).groupBy(
        "page_id", "day_start", "ingested_at", "ingest_seq").agg(*aggs)
    maps = {m: F.from_json(F.col(f"_{m}"), "map<string,string>") for m in PAGE_BREAKDOWNS}
    cells = F.map_entries(maps["page_fans_gender_age"])

    def gender_total(g: str) -> Column:
        return F.aggregate(cells, F.lit(0).cast("bigint"), lambda a, e: a + F.when(
            F.startswith(e.getField("key"), F.lit(f"{g}.")),
            F.coalesce(e.getField("value").try_cast("bigint"), F.lit(0))).otherwise(0))

    hours = F.filter(F.transform(F.map_entries(maps["page_fans_online"]), lambda e: F.struct(
        e.getField("value").try_cast("bigint").alias("c"),
        e.getField("key").try_cast("int").alias("h"))),
        lambda x: x.getField("c").isNotNull() & x.getField("h").between(0, 23))
    online_sum = F.aggregate(hours, F.lit(0).cast("bigint"), lambda a, x: a + x.getField("c"))
    peak = F.array_max(F.transform(hours, lambda x: F.struct(
        x.getField("c").alias("c"), (-x.getField("h")).alias("neg_hour"))))
    return wide.select(
        "page_id", F.col("day_start").alias("created_time"),
        F.col("ingested_at").alias("saving_time"), "ingest_seq", *PAGE_NUMBERS,
        *[_entries_from_object(F.col(f"_{m}")).alias(m) for m in PAGE_BREAKDOWNS],
        gender_total("F").alias("fans_female"), gender_total("M").alias("fans_male"),
        gender_total("U").alias("fans_unknown"),
        F.when(F.size(hours) > 0, online_sum / F.size(hours)).alias("fans_online_mean"),
        (-peak.getField("neg_hour")).alias("peak_hour"))
