"""Paid ads reports over daily ad insights and campaign snapshots.

An ad-day (``ad_id``, ``insights_date``) is restated up to several times;
every report reads its latest row (greatest ``inserted_at``, then
``ingest_seq``). Campaign attributes (name, objective, status) come from the
latest ``ad_campaigns`` row of each campaign. Ratios are always recomputed
from sums, never read from the stored per-row ratios.

Facts are aggregated to one row per campaign before they meet the campaign
table, so the join carries one row per campaign, not one per ad-day.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reachlens.functions.columns import safe_div, z
from reachlens.operators.periods import metric_rows, sums_by_period
from reachlens.operators.ranking import page_offset, top_k
from reachlens.operators.scope import Scope, account_filter
from reachlens.operators.series import fill_days
from reachlens.operators.snapshots import latest_rows
from reachlens.plans import requests
from reachlens.sources.tables import read_table

AD_DAY_VERSION = ["inserted_at", "ingest_seq"]
CAMPAIGN_VERSION = ["inserted_at", "objective", "name", "status", "effective_status"]

# Objective names (current and legacy) folded into the six reporting objectives.
OBJECTIVE_FOLD = {
    "awareness": ["OUTCOME_AWARENESS", "BRAND_AWARENESS", "REACH"],
    "traffic": ["OUTCOME_TRAFFIC", "TRAFFIC"],
    "engagement": ["OUTCOME_ENGAGEMENT", "ENGAGEMENT", "VIDEO_VIEWS", "MESSAGES"],
    "leads": ["OUTCOME_LEADS", "LEAD_GENERATION"],
    "app_promotion": ["OUTCOME_APP_PROMOTION", "APP_INSTALLS"],
    "sales": ["OUTCOME_SALES", "CONVERSIONS", "CATALOG_SALES", "STORE_VISITS"],
}
OBJECTIVES = list(OBJECTIVE_FOLD)

_SUMMED = ["spend", "impressions", "reach", "clicks", "actions_post_engagement", "actions_lead",
           "actions_offsite_conversion_fb_pixel_lead", "actions_purchase",
           "actions_offsite_conversion_fb_pixel_purchase", "actions_mobile_app_install"]


def folded_objective(objective: Column) -> Column:
    out = None
    for name, raw in OBJECTIVE_FOLD.items():
        cond = objective.isin(raw)
        out = F.when(cond, F.lit(name)) if out is None else out.when(cond, F.lit(name))
    return out


DELIVERY = ["spend", "impressions", "reach", "clicks"]


def ad_days(insights: DataFrame, scope: Scope, start: date, end: date,
            measures: list[str] | None = None) -> DataFrame:
    """Latest row of every ad-day of the scope's accounts in [start, end],
    carrying ``measures`` (default: every summed column and the ad name)."""
    rows = insights.filter(account_filter("account_id", scope.accounts)
                           & F.col("insights_date").between(F.lit(start), F.lit(end)))
    rows = rows.select("campaign_id", "adset_id", "ad_id", "insights_date", *AD_DAY_VERSION,
                       *(measures if measures is not None else ["ad_name", *_SUMMED]))
    return latest_rows(rows, ["ad_id", "insights_date"], AD_DAY_VERSION)


def latest_campaigns(campaigns: DataFrame, accounts=None) -> DataFrame:
    """Latest row per campaign: name, objective and statuses."""
    rows = campaigns.filter(account_filter("account_id", accounts)).select(
        "campaign_id", *CAMPAIGN_VERSION)
    return latest_rows(rows, ["campaign_id"], CAMPAIGN_VERSION)


def ratios(spend: Column, impressions: Column, clicks: Column) -> dict[str, Column]:
    return {
        "ctr": F.lit(100.0) * safe_div(clicks, impressions),
        "cpc": safe_div(spend, clicks),
        "cpm": F.lit(1000.0) * safe_div(spend, impressions),
    }


def result_of(objective: Column) -> Column:
    """Results of summed ad-days under a folded objective (null when none)."""
    lead = F.when(F.col("actions_lead") != 0, F.col("actions_lead")).otherwise(
        F.col("actions_offsite_conversion_fb_pixel_lead"))
    sale = F.when(F.col("actions_purchase") != 0, F.col("actions_purchase")).otherwise(
        F.col("actions_offsite_conversion_fb_pixel_purchase"))
    return (F.when(objective == "awareness", F.col("reach"))
            .when(objective == "traffic", F.col("clicks"))
            .when(objective == "engagement", F.col("actions_post_engagement"))
            .when(objective == "leads", lead)
            .when(objective == "app_promotion", F.col("actions_mobile_app_install"))
            .when(objective == "sales", sale))


def _sum_facts(df: DataFrame, keys) -> DataFrame:
    return df.groupBy(*keys).agg(*[F.sum(z(c)).alias(c) for c in _SUMMED])


def ads_summary(insights: DataFrame, scope: Scope) -> DataFrame:
    """Headline metrics for the current and previous period with change."""
    prev = scope.previous("legacy")
    lo = prev[0] if prev else scope.start
    days = ad_days(insights, scope, lo, scope.end, DELIVERY)
    period = F.when(F.col("insights_date") >= F.lit(scope.start), F.lit("current"))
    if prev:
        period = period.otherwise(F.lit("previous"))
    sums = sums_by_period(days.withColumn("period", period), {
        "spend": z("spend"), "reach": z("reach"), "impressions": z("impressions"),
        "clicks": z("clicks")}, cast="double")
    r = ratios(F.col("spend"), F.col("impressions"), F.col("clicks"))
    wide = sums.select("period", "spend", "reach", "impressions", "clicks",
                       r["cpm"].alias("cpm"), r["cpc"].alias("cpc"), r["ctr"].alias("ctr"))
    return metric_rows(wide, ["spend", "reach", "impressions", "clicks", "cpm", "cpc", "ctr"])


def ads_trend(spark: SparkSession, insights: DataFrame, scope: Scope) -> DataFrame:
    """Daily spend, delivery and ratios, every day of the range present."""
    days = ad_days(insights, scope, scope.start, scope.end, DELIVERY)
    daily = days.groupBy(F.col("insights_date").alias("day")).agg(
        F.sum(z("spend")).alias("spend"), F.sum(z("impressions")).alias("impressions"),
        F.sum(z("reach")).alias("reach"), F.sum(z("clicks")).alias("clicks"))
    filled = fill_days(spark, daily, scope.start, scope.end,
                       ["spend", "impressions", "reach", "clicks"])
    r = ratios(F.col("spend"), F.col("impressions"), F.col("clicks"))
    return filled.select("day", F.col("spend").cast("double"),
                         F.col("impressions").cast("bigint"), F.col("reach").cast("bigint"),
                         F.col("clicks").cast("bigint"), r["ctr"].alias("ctr"),
                         r["cpc"].alias("cpc"), r["cpm"].alias("cpm"),
                         safe_div("impressions", "reach").alias("frequency"))


def campaign_facts(insights: DataFrame, campaigns: DataFrame, scope: Scope) -> DataFrame:
    """Per campaign with ad-days in the current period: summed facts joined to
    its latest attributes and folded objective."""
    days = ad_days(insights, scope, scope.start, scope.end)
    per_campaign = _sum_facts(days, ["campaign_id"])
    attrs = latest_campaigns(campaigns)
    out = per_campaign.join(attrs, "campaign_id", "left")
    return out.withColumn("folded", folded_objective(F.col("objective")))


def ads_results_by_objective(insights: DataFrame, campaigns: DataFrame,
                             scope: Scope) -> DataFrame:
    """Results, spend, cost per result and campaigns of the six objectives."""
    facts = campaign_facts(insights, campaigns, scope).filter(F.col("folded").isNotNull())
    per_objective = facts.groupBy("folded").agg(
        *[F.sum(c).alias(c) for c in _SUMMED], F.count(F.lit(1)).alias("campaigns"))
    rows = per_objective.select("folded", "spend", "campaigns",
                                result_of(F.col("folded")).alias("results"))
    six = F.array(*[F.lit(o) for o in OBJECTIVES])
    frame = rows.sparkSession.range(1).select(F.explode(six).alias("objective"))
    out = frame.join(rows, frame["objective"] == rows["folded"], "left")
    return out.select("objective", F.coalesce("results", F.lit(0)).cast("bigint").alias("results"),
                      F.coalesce("spend", F.lit(0.0)).cast("double").alias("spend"),
                      safe_div(F.coalesce("spend", F.lit(0.0)), F.coalesce("results", F.lit(0)))
                      .alias("cost_per_result"),
                      F.coalesce("campaigns", F.lit(0)).cast("bigint").alias("campaigns"))


LEVEL_KEYS = {"campaign": "campaign_id", "adset": "adset_id", "ad": "ad_id"}
RANK_METRICS = ["spend", "impressions", "reach", "clicks", "ctr", "cpc", "cpm", "frequency"]


def ads_ranked(insights: DataFrame, campaigns: DataFrame, scope: Scope, level: str = "campaign",
               metric: str = "spend", k: int = 20) -> DataFrame:
    """Top k entities at a level by a paid metric."""
    if level not in LEVEL_KEYS or metric not in RANK_METRICS:
        raise ValueError(f"unknown level or metric: {level!r}, {metric!r}")
    key = LEVEL_KEYS[level]
    days = ad_days(insights, scope, scope.start, scope.end)
    aggs = [F.sum(z(c)).alias(c) for c in ["spend", "impressions", "reach", "clicks"]]
    if level == "ad":
        aggs.append(F.max_by("ad_name", F.struct("insights_date", *AD_DAY_VERSION)).alias("name"))
    per = days.groupBy(F.col(key).alias("entity_id")).agg(*aggs)
    if level == "campaign":
        names = latest_campaigns(campaigns).select(F.col("campaign_id").alias("entity_id"), "name")
        per = per.join(names, "entity_id", "left")
    elif level == "adset":
        per = per.withColumn("name", F.lit(""))
    r = ratios(F.col("spend"), F.col("impressions"), F.col("clicks"))
    r["frequency"] = safe_div("impressions", "reach")
    value = r[metric] if metric in r else F.col(metric)
    scored = per.select("entity_id", F.coalesce("name", F.lit("")).alias("name"),
                        value.cast("double").alias("value"), F.col("spend").cast("double"),
                        F.col("impressions").cast("bigint"), F.col("clicks").cast("bigint"))
    ranked = top_k(scored, [F.col("value").desc(), F.col("entity_id").asc()], k)
    return ranked.select(F.col("rank").cast("int"), "entity_id", "name", "value", "spend",
                         "impressions", "clicks")


def ads_entity_table(insights: DataFrame, campaigns: DataFrame, scope: Scope, status=None,
                     objective=None, search=None, order: str = "spend", page: int = 1,
                     size: int = 10) -> DataFrame:
    """One page of the campaign table, filtered after aggregation."""
    facts = campaign_facts(insights, campaigns, scope)
    r = ratios(F.col("spend"), F.col("impressions"), F.col("clicks"))
    table = facts.select(
        "campaign_id", F.coalesce("name", F.lit("")).alias("name"),
        F.coalesce("status", F.lit("")).alias("status"),
        F.coalesce("objective", F.lit("")).alias("objective"),
        F.col("spend").cast("double"), F.col("impressions").cast("bigint"),
        F.col("reach").cast("bigint"), F.col("clicks").cast("bigint"),
        F.coalesce(result_of(F.col("folded")), F.lit(0)).cast("bigint").alias("results"),
        r["ctr"].alias("ctr"), r["cpc"].alias("cpc"), r["cpm"].alias("cpm"))
    if status:
        table = table.filter(F.lower("status") == status.lower())
    if objective:
        table = table.filter(F.lower("objective") == objective.lower())
    if search:
        table = table.filter(F.contains(F.lower("name"), F.lit(search.lower())))
    if order not in table.columns or order in ("campaign_id", "name", "status", "objective"):
        order = "spend"
    paged = page_offset(table, [F.col(order).desc(), F.col("campaign_id").asc()], page, size)
    return paged.select("position", "campaign_id", "name", "status", "objective", "spend",
                        "impressions", "reach", "clicks", "results", "ctr", "cpc", "cpm",
                        F.col("total_rows").cast("bigint"))


def ads_facets(campaigns: DataFrame, accounts=None) -> DataFrame:
    """Distinct non-empty statuses, effective statuses and objectives."""
    latest = latest_campaigns(campaigns, accounts)
    facets = F.array(*[F.struct(F.lit(f).alias("facet"), F.trim(F.col(c)).alias("value"))
                       for f, c in (("status", "status"), ("effective_status", "effective_status"),
                                    ("objective", "objective"))])
    return (latest.select(F.inline(facets)).filter(F.coalesce(F.col("value") != "", F.lit(False)))
            .distinct())


# ---------------------------------------------------------------- scheduled runs

def _insights(spark, folder):
    return read_table(spark, folder, "ad_daily_insights")


def _campaigns(spark, folder):
    return read_table(spark, folder, "ad_campaigns")


def ads_summary_job(spark: SparkSession, folder: str) -> DataFrame:
    return ads_summary(_insights(spark, folder), requests.standard_scope())


def ads_trend_job(spark: SparkSession, folder: str) -> DataFrame:
    return ads_trend(spark, _insights(spark, folder), requests.standard_scope())


def ads_results_by_objective_job(spark: SparkSession, folder: str) -> DataFrame:
    return ads_results_by_objective(_insights(spark, folder), _campaigns(spark, folder),
                                    requests.standard_scope())


def ads_ranked_job(spark: SparkSession, folder: str) -> DataFrame:
    return ads_ranked(_insights(spark, folder), _campaigns(spark, folder),
                      requests.standard_scope(), "campaign", "spend", 20)


def ads_entity_table_job(spark: SparkSession, folder: str) -> DataFrame:
    return ads_entity_table(_insights(spark, folder), _campaigns(spark, folder),
                            requests.standard_scope())


def ads_facets_job(spark: SparkSession, folder: str) -> DataFrame:
    return ads_facets(_campaigns(spark, folder), None)
