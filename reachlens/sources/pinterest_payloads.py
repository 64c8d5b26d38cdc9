"""Pinterest pin analytics payloads to pin-day rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reachlens.functions.columns import safe_div
from reachlens.sources.json_values import count_of

ANALYTICS_SCHEMA = ("struct<all: struct<daily_metrics: array<struct<date: string, data_status: string, "
                    "metrics: struct<IMPRESSION: string, PIN_CLICK: string, CLICKTHROUGH: string, "
                    "OUTBOUND_CLICK: string, SAVE: string>>>>>")
#: States of a day whose figures aren't final, or that lies before the pin or its account.
UNSETTLED = ["PROCESSING", "BEFORE_PIN_CREATED", "BEFORE_BUSINESS_CREATED"]


def parse_pin_days(payloads: DataFrame) -> DataFrame:
    """Rows (pin_id, payload) to one row per pin and day with final figures.

    A day that is still processing gives no row; a later payload has it once it is ready.
    Engagement counts pin clicks, click-throughs, saves and outbound clicks."""
    days = (payloads.select("pin_id", F.explode(F.from_json("payload", ANALYTICS_SCHEMA)["all"]["daily_metrics"]).alias("entry"))
            .where(~F.coalesce(F.col("entry.data_status"), F.lit("")).isin(UNSETTLED)))
    figure = {name: count_of(F.col(f"entry.metrics.{name}"))
              for name in ("IMPRESSION", "PIN_CLICK", "CLICKTHROUGH", "OUTBOUND_CLICK", "SAVE")}
    engagement = figure["PIN_CLICK"] + figure["CLICKTHROUGH"] + figure["SAVE"] + figure["OUTBOUND_CLICK"]
    return days.select(
        "pin_id", F.col("entry.date").try_cast("date").alias("day"), figure["IMPRESSION"].alias("impressions"),
        figure["PIN_CLICK"].alias("pin_clicks"), figure["OUTBOUND_CLICK"].alias("outbound_clicks"),
        figure["SAVE"].alias("saves"), engagement.alias("engagement"),
        F.when(figure["IMPRESSION"] > 0, safe_div(engagement, figure["IMPRESSION"])).otherwise(0.0)
        .alias("engagement_rate")).where("day is not null")
