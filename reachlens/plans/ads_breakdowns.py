"""Paid ads reports over breakdown insights: publisher platform and
placement, age and gender, country and region.

Breakdown rows are restated like ad-days: the latest row per (ad, date,
breakdown, keys) counts. Ratios are recomputed from summed spend,
impressions and clicks for every cell and margin, never summed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reachlens.functions.columns import safe_div, z
from reachlens.operators.ranking import top_k
from reachlens.operators.scope import Scope, account_filter
from reachlens.operators.snapshots import latest_rows
from reachlens.plans.ads import ratios

BREAKDOWN_SCHEMA = ("account_id string, ad_id string, insights_date date, inserted_at timestamp, "
                    "ingest_seq bigint, breakdown string, key1 string, key2 string, "
                    "spend double, impressions bigint, reach bigint, clicks bigint")
MEASURES = ["spend", "impressions", "reach", "clicks"]
METRICS = ["spend", "impressions", "reach", "clicks", "ctr", "cpc", "cpm"]


def breakdown_rows(bd: DataFrame, scope: Scope, breakdown: str) -> DataFrame:
    """Latest rows of one breakdown kind in the scope's dates and accounts."""
    rows = bd.filter((F.col("breakdown") == breakdown)
                     & account_filter("account_id", scope.accounts)
                     & F.col("insights_date").between(F.lit(scope.start), F.lit(scope.end)))
    rows = rows.select("ad_id", "insights_date", "key1", "key2", "inserted_at", "ingest_seq",
                       *MEASURES)
    return latest_rows(rows, ["ad_id", "insights_date", "key1", "key2"],
                       ["inserted_at", "ingest_seq"])


def _with_metrics(df: DataFrame) -> DataFrame:
    r = ratios(F.col("spend"), F.col("impressions"), F.col("clicks"))
    return df.select("*", *[r[m].alias(m) for m in ("ctr", "cpc", "cpm")])


def _sums(df: DataFrame, keys) -> DataFrame:
    return df.groupBy(*keys).agg(*[F.sum(z(c)).alias(c) for c in MEASURES])


def ads_by_platform(bd: DataFrame, scope: Scope, metric: str = "spend",
                    with_placement: bool = False) -> DataFrame:
    """A metric and its percent of the total by publisher platform (and
    placement)."""
    if metric not in METRICS:
        raise ValueError(f"unknown metric {metric!r}")
    keys = [F.col("key1").alias("publisher_platform")]
    if with_placement:
        keys.append(F.col("key2").alias("placement"))
    rows = breakdown_rows(bd, scope, "platform_placement")
    cells = _with_metrics(_sums(rows, keys))
    total = F.sum(metric).over(_whole())
    names = ["publisher_platform"] + (["placement"] if with_placement else [])
    return cells.select(*names, F.col(metric).cast("double").alias("value"),
                        (F.lit(100.0) * safe_div(F.col(metric), total)).alias("percent"))


def _whole():
    """The whole (small, aggregated) result as one window."""
    return Window.partitionBy()


def ads_age_gender(bd: DataFrame, scope: Scope, metric: str = "spend") -> DataFrame:
    """Metrics per age-gender cell, per age, per gender and in total, ratios
    recomputed from each row's sums, with the metric's percent of the total."""
    rows = breakdown_rows(bd, scope, "age_gender").select(
        F.col("key1").alias("age"), F.col("key2").alias("gender"), *MEASURES)
    cube = rows.cube("age", "gender").agg(*[F.sum(z(c)).alias(c) for c in MEASURES],
                                          F.grouping_id().alias("gid"))
    level = (F.when(F.col("gid") == 0, "cell").when(F.col("gid") == 1, "age")
             .when(F.col("gid") == 2, "gender").otherwise("total"))
    out = _with_metrics(cube.withColumn("level", level))
    total = F.max(F.when(F.col("level") == "total", F.col(metric))).over(_whole())
    return out.select("level", "age", "gender", *[F.col(c) for c in METRICS],
                      (F.lit(100.0) * safe_div(F.col(metric), total)).alias("percent"))


def ads_geography(bd: DataFrame, scope: Scope, level: str = "country", metric: str = "spend",
                  k: int = 20) -> DataFrame:
    """Top k countries (or regions) by a metric."""
    rows = breakdown_rows(bd, scope, "country_region")
    keys = [F.col("key1").alias("country")] + (
        [F.col("key2").alias("region")] if level == "region" else [])
    cells = _with_metrics(_sums(rows, keys))
    names = ["country"] + (["region"] if level == "region" else [])
    ranked = top_k(cells, [F.col(metric).desc(), *[F.col(n).asc() for n in names]], k)
    return ranked.select(F.col("rank").cast("int"), *names, *METRICS)
