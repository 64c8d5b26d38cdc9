"""Alerts on listening topics that surge or turn negative.

Mentions are first added up per topic and quarter-hour, the rhythm of the checks. All
later steps work on these sums, whose number is bounded by time, not by mentions.
"""

from __future__ import annotations

import uuid

import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reachlens.listening.voices import current_mentions
from reachlens.session import checkpoint_root
from reachlens.sources import files
from reachlens.sources.tables import read_table

QUARTER = 900_000_000  # microseconds
HOUR, SURGE, BASELINE = 4, 24, 672  # quarter-hours: 1 hour, 6 hours and the 168 hours before them
ALERTS = ("topic_id string, alerted_at timestamp, mentions bigint, baseline double, negative_share double, "
          "volume boolean, negative boolean")


def _spaced(alerts: pd.DataFrame) -> pd.DataFrame:
    """The first alert of a topic and each next one more than an hour after the last that was kept."""
    alerts = alerts.sort_values("tick", ignore_index=True)
    kept, last = [], None
    for row, tick in enumerate(alerts["tick"]):
        if last is None or tick - last > HOUR:
            kept.append(row)
            last = tick
    return alerts.iloc[kept]


def listening_alerts(stored: DataFrame, topics: DataFrame, volume_pct: float = 50, min_mentions: int = 5,
                     negative_pct: float = 30) -> DataFrame:
    """Alerts of active topics, checked every quarter-hour.

    volume: the mentions of 6 hours are at least ``min_mentions`` and exceed the mean of
    such spans in the week before (baseline) by more than ``volume_pct`` percent. negative:
    of the last hour's mentions more than ``negative_pct`` percent are negative. After an
    alert the topic is silent for an hour."""
    active = topics.where("is_active").select("topic_id").distinct()
    mentions = current_mentions(stored.join(active, "topic_id", "left_semi"), ["sentiment_label"],
                                F.col("posted_at").isNotNull())
    # A mention counts from the first check at or after its time.
    time = F.unix_micros("posted_at")
    tick = ((time + F.pmod(-time, F.lit(QUARTER))) / QUARTER).cast("bigint")
    sums = mentions.groupBy("topic_id", tick.alias("tick")).agg(
        F.count(F.lit(1)).alias("n"), F.count_if(F.lower("sentiment_label") == "negative").alias("bad"))
    # An alert needs a mention within the last 6 hours, so only those checks are made.
    ahead = F.col("ahead") == 0
    checks = (sums.withColumn("ahead", F.explode(F.sequence(F.lit(0), F.lit(SURGE - 1))))
              .groupBy("topic_id", (F.col("tick") + F.col("ahead")).alias("tick"))
              .agg(F.sum(F.when(ahead, F.col("n")).otherwise(0)).alias("n"),
                   F.sum(F.when(ahead, F.col("bad")).otherwise(0)).alias("bad")))
    topic = Window.partitionBy("topic_id").orderBy("tick")
    hour, surge = topic.rangeBetween(1 - HOUR, 0), topic.rangeBetween(1 - SURGE, 0)
    week = topic.rangeBetween(1 - SURGE - BASELINE, -SURGE)
    in_hour, before = F.sum("n").over(hour), F.coalesce(F.sum("n").over(week), F.lit(0))
    found = checks.select(
        "topic_id", "tick", F.sum("n").over(surge).alias("mentions"), before.alias("before"),
        F.when(in_hour > 0, F.lit(100.0) * F.sum("bad").over(hour) / in_hour).otherwise(0.0).alias("negative_share"))
    spans = BASELINE // SURGE
    surges = (F.col("mentions") >= min_mentions) & (
        F.col("mentions") * 100 * spans > F.col("before") * (100 + volume_pct))
    due = found.select("*", surges.alias("volume"), (F.col("negative_share") > negative_pct).alias("negative"))
    due = due.where("volume OR negative")
    return due.groupBy("topic_id").applyInPandas(_spaced, due.schema).select(
        "topic_id", F.timestamp_micros(F.col("tick") * QUARTER).alias("alerted_at"), "mentions",
        (F.col("before") / spans).alias("baseline"), "negative_share", "volume", "negative")


def read_alerts(spark: SparkSession, path: str) -> DataFrame:
    """The stored alerts; none if the table doesn't exist yet."""
    if not files.exists(spark, path):
        return spark.createDataFrame([], ALERTS)
    return spark.read.schema(ALERTS).parquet(path)


def store_alerts(alerts: DataFrame, path: str) -> None:
    """Append alerts to the table at ``path``, but for those within an hour of one of the
    topic's stored alerts. So neither a rerun, nor a restart after half the files were
    written, nor late mentions repeat an alert. One run at a time may write."""
    hour = F.floor(F.unix_seconds("alerted_at") / 3600)
    stored = read_alerts(alerts.sparkSession, path).select(
        F.col("topic_id").alias("sent_topic"), F.col("alerted_at").alias("sent_at"),
        F.explode(F.array(hour - 1, hour, hour + 1)).alias("sent_hour"))
    apart = F.abs(F.unix_seconds("alerted_at") - F.unix_seconds("sent_at"))
    new = alerts.join(stored, (F.col("topic_id") == F.col("sent_topic")) & (hour == F.col("sent_hour"))
                      & (apart <= 3600), "left_anti")
    new.write.mode("append").parquet(path)


def listening_alerts_job(spark: SparkSession, folder: str) -> DataFrame:
    """The alerts of the whole history, written to a new table and read from it."""
    path = f"{checkpoint_root(spark)}/alerts-{uuid.uuid4().hex}"
    store_alerts(listening_alerts(read_table(spark, folder, "stored_mentions"),
                                  read_table(spark, folder, "listening_topics")), path)
    return read_alerts(spark, path)
