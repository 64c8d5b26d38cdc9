"""Business listing performance payloads, one series per metric, to one row per day."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reachlens.sources.json_values import count_of, date_of

PERFORMANCE_SCHEMA = (
    "struct<multiDailyMetricTimeSeries: array<struct<dailyMetricTimeSeries: array<struct<dailyMetric: string, "
    "timeSeries: struct<datedValues: array<struct<date: struct<year: int, month: int, day: int>, value: string>>>>>>>>")
#: Metrics as columns; payloads write them in upper case.
METRICS = ["business_impressions_desktop_maps", "business_impressions_desktop_search", "business_impressions_mobile_maps",
           "business_impressions_mobile_search", "call_clicks", "website_clicks", "business_direction_requests",
           "business_conversations", "business_bookings", "business_food_orders", "business_food_menu_clicks"]


def parse_daily_metrics(payloads: DataFrame) -> DataFrame:
    """Rows (gmb_id, payload) to one row per listing and date of any series. Days are listed
    without a value where nothing happened; those and values that aren't whole count 0."""
    series = F.flatten(F.transform(F.from_json("payload", PERFORMANCE_SCHEMA)["multiDailyMetricTimeSeries"],
                                   lambda group: group["dailyMetricTimeSeries"]))
    values = (payloads.select("gmb_id", F.explode(series).alias("series"))
              .select("gmb_id", F.lower("series.dailyMetric").alias("metric"), F.inline("series.timeSeries.datedValues"))
              .select("gmb_id", "metric", date_of(F.col("date")).alias("day"),
                      F.when(F.col("value").rlike(r"^\d+$"), count_of(F.col("value"))).alias("value")))
    return values.where("day is not null").groupBy("gmb_id", "day").agg(
        *[F.coalesce(F.max(F.when(F.col("metric") == name, F.col("value"))), F.lit(0)).alias(name) for name in METRICS])
