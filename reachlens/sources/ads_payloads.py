"""Raw Marketing API payloads to the ad insight and campaign tables.

Insight payloads give numbers as strings and conversions as an ``actions``
list of (action_type, value); numbers that do not parse count 0, and each
tracked action type takes its first listed value. Campaign payloads map
field by field, times parsed, the budget kept as delivered (a money string).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

INSIGHT_SCHEMA = (
    "struct<account_id: string, campaign_id: string, adset_id: string, ad_id: string, "
    "ad_name: string, campaign_name: string, date_start: string, spend: string, "
    "impressions: string, reach: string, clicks: string, unique_clicks: string, ctr: string, "
    "cpc: string, cpm: string, actions: array<struct<action_type: string, value: string>>>")
CAMPAIGN_SCHEMA = (
    "struct<id: string, account_id: string, name: string, objective: string, status: string, "
    "effective_status: string, daily_budget: string, created_time: string, "
    "start_time: string, stop_time: string>")

# Tracked action types and the insight columns they fill.
ACTIONS = {
    "link_click": "actions_link_click",
    "post_engagement": "actions_post_engagement",
    "lead": "actions_lead",
    "offsite_conversion.fb_pixel_lead": "actions_offsite_conversion_fb_pixel_lead",
    "purchase": "actions_purchase",
    "offsite_conversion.fb_pixel_purchase": "actions_offsite_conversion_fb_pixel_purchase",
    "mobile_app_install": "actions_mobile_app_install",
}
COUNTS = ["impressions", "reach", "clicks", "unique_clicks"]
RATIOS = ["ctr", "cpc", "cpm"]


def _number(c: Column) -> Column:
    """A numeric string as a double; 0 when missing or malformed."""
    return F.coalesce(c.try_cast("double"), F.lit(0.0))


def parse_insights(payloads: DataFrame) -> DataFrame:
    """Rows (payload, ingested_at, ingest_seq) to ad-day insight rows."""
    rows = payloads.select("*", F.from_json("payload", INSIGHT_SCHEMA).alias("p")).filter(
        F.coalesce(F.col("p.ad_id"), F.lit("")) != "")
    p = F.col("p")

    def action(kind: str) -> Column:
        hit = F.filter(p.getField("actions"), lambda a: a.getField("action_type") == kind)
        return _number(F.try_element_at(hit, F.lit(1)).getField("value")).try_cast("bigint")

    return rows.select(
        *[p.getField(c).alias(c) for c in ["account_id", "campaign_id", "adset_id", "ad_id"]],
        p.getField("date_start").try_cast("date").alias("insights_date"),
        F.col("ingested_at").alias("inserted_at"), "ingest_seq",
        p.getField("ad_name").alias("ad_name"), p.getField("campaign_name").alias("campaign_name"),
        _number(p.getField("spend")).alias("spend"),
        *[F.coalesce(_number(p.getField(c)).try_cast("bigint"), F.lit(0)).alias(c) for c in COUNTS],
        *[action(k).alias(col) for k, col in ACTIONS.items()],
        *[_number(p.getField(c)).alias(c) for c in RATIOS])


def parse_campaigns(payloads: DataFrame) -> DataFrame:
    """Rows (payload, ingested_at) to campaign snapshot rows."""
    rows = payloads.select("*", F.from_json("payload", CAMPAIGN_SCHEMA).alias("p")).filter(
        F.coalesce(F.col("p.id"), F.lit("")) != "")
    p = F.col("p")
    return rows.select(
        p.getField("account_id").alias("account_id"), p.getField("id").alias("campaign_id"),
        F.col("ingested_at").alias("inserted_at"),
        *[p.getField(c).alias(c) for c in ["name", "objective", "status", "effective_status",
                                            "daily_budget"]],
        *[F.try_to_timestamp(p.getField(c)).alias(c)
          for c in ["created_time", "start_time", "stop_time"]])
