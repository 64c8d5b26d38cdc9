"""Streaming mention ingest, topic budgets and daily mention statistics.

Payloads are read as a file stream with a declared schema, in arrival order.
Copies of a payload (same ``ingest_seq``) are dropped with
``dropDuplicatesWithinWatermark``. The 48-hour text rule and the per-topic
budget are keyed state (``applyInPandasWithState``): one small state per
content hash (last kept arrival) or per topic (mentions admitted), kept in
the checkpoint, so a restart resumes without re-admitting or re-writing.
Sinks are Parquet file sinks, which commit each micro-batch exactly once
through the checkpoint's sink log.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from reachlens.listening.ingest import STORED_COLUMNS, passing_items
from reachlens.listening.payloads import normalize_mentions, route_dead_letters
from reachlens.listening.reports import daily_mention_stats
from reachlens.listening.topics import ARRIVAL, DEDUP_WINDOW, MENTION_KEYS, _topics
from reachlens.sources.tables import SCHEMAS

WATERMARK = "7 days"


def payload_stream(spark: SparkSession, payload_dir: str,
                   files_per_trigger: int | None = None) -> DataFrame:
    """Raw payloads as a stream, copies of a payload delivered once."""
    reader = spark.readStream.schema(SCHEMAS["mention_payloads"])
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    stream = reader.parquet(payload_dir)
    return (stream.withWatermark("ingested_at", WATERMARK)
            .dropDuplicatesWithinWatermark(["ingest_seq"]))


_WINDOW_US = int(DEDUP_WINDOW.total_seconds() * 1_000_000)


def _keep_texts(key, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    """Keyed by content hash: keep an item unless a kept copy arrived less
    than 48 hours earlier; the state is the last kept arrival."""
    if state.hasTimedOut:
        state.remove()
        return
    pdf = pd.concat(list(batches), ignore_index=True).sort_values(ARRIVAL, kind="mergesort")
    last = state.get[0] if state.exists else None
    keep = []
    for t in pdf["ingested_at"]:
        us = int(pd.Timestamp(t).value // 1000)
        ok = last is None or us - last >= _WINDOW_US
        keep.append(ok)
        if ok:
            last = us
    state.update((last,))
    state.setTimeoutTimestamp(last // 1000 + _WINDOW_US // 1000)
    kept = pdf[keep]
    if len(kept):
        yield kept


def start_mention_ingest(spark: SparkSession, payload_dir: str, topics: DataFrame,
                         mentions_dir: str, dead_letter_dir: str, checkpoint_dir: str,
                         files_per_trigger: int | None = None,
                         available_now: bool = True) -> tuple[StreamingQuery, StreamingQuery]:
    """Start the ingest: stored mentions and dead letters, each its own query
    and checkpoint, both reading the same payload stream."""
    payloads = payload_stream(spark, payload_dir, files_per_trigger)
    passing = passing_items(normalize_mentions(payloads), topics)
    schema = passing.select(*STORED_COLUMNS, "ingested_at").schema
    kept = (passing.select(*STORED_COLUMNS, "ingested_at")
            .groupBy("content_hash")
            .applyInPandasWithState(_keep_texts, schema, "last_kept long", "append",
                                    GroupStateTimeout.EventTimeTimeout))
    trigger = {"availableNow": True} if available_now else {"processingTime": "30 seconds"}
    mentions = (kept.select(*STORED_COLUMNS).writeStream.format("parquet")
                .option("path", mentions_dir)
                .option("checkpointLocation", f"{checkpoint_dir}/mentions")
                .outputMode("append").trigger(**trigger).start())
    dead = (route_dead_letters(payload_stream(spark, payload_dir, files_per_trigger))
            .writeStream.format("parquet").option("path", dead_letter_dir)
            .option("checkpointLocation", f"{checkpoint_dir}/dead_letters")
            .outputMode("append").trigger(**trigger).start())
    return mentions, dead


def _admit(key, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    """Keyed by topic: admit items in arrival order while the budget lasts."""
    pdf = pd.concat(list(batches), ignore_index=True).sort_values(ARRIVAL, kind="mergesort")
    used = state.get[0] if state.exists else 0
    active = bool(pdf["is_active"].iloc[0]) if pdf["is_active"].notna().iloc[0] else False
    limit = int(pdf["mentions_limit"].iloc[0]) if pdf["mentions_limit"].notna().iloc[0] else 0
    admitted = []
    for _ in range(len(pdf)):
        ok = active and (limit == 0 or used < limit)
        admitted.append(ok)
        if ok:
            used += 1
    state.update((used,))
    pdf["admitted"] = admitted
    yield pdf[["ingest_seq", "item_index", "topic_id", "mention_id", "admitted"]]


def start_budget_stream(spark: SparkSession, payload_dir: str, topics: DataFrame,
                        out_dir: str, checkpoint_dir: str, files_per_trigger: int | None = None,
                        available_now: bool = True) -> StreamingQuery:
    """Admission decisions per item, with per-topic usage kept across batches."""
    items = normalize_mentions(payload_stream(spark, payload_dir, files_per_trigger))
    t = _topics(topics).select("topic_id", "is_active", "mentions_limit")
    rows = items.select("ingest_seq", "item_index", "topic_id", "mention_id", "ingested_at") \
        .join(t, "topic_id", "left")
    out = rows.groupBy("topic_id").applyInPandasWithState(
        _admit, "ingest_seq long, item_index int, topic_id string, mention_id string, "
                "admitted boolean", "used long", "append", GroupStateTimeout.NoTimeout)
    trigger = {"availableNow": True} if available_now else {"processingTime": "30 seconds"}
    return (out.writeStream.format("parquet").option("path", out_dir)
            .option("checkpointLocation", checkpoint_dir).outputMode("append")
            .trigger(**trigger).start())


def read_daily_stats(spark: SparkSession, stats_dir: str) -> DataFrame:
    """The statistics that ``start_daily_stats`` keeps, without emptied days."""
    return spark.read.parquet(stats_dir).filter("mentions > 0").drop("day_part")


def start_daily_stats(spark: SparkSession, stored_dir: str, stats_dir: str,
                      checkpoint_dir: str, files_per_trigger: int | None = None,
                      available_now: bool = True) -> StreamingQuery:
    """Keep the daily mention statistics current as mention versions arrive.

    Each micro-batch names the posting days it touches; those days are
    recomputed from the stored mention table and their partitions replaced,
    so a later version moves a mention between counts instead of adding to
    them, and replaying a batch rewrites the same partitions.
    """
    reader = spark.readStream.schema(SCHEMAS["stored_mentions"])
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    versions = reader.parquet(stored_dir)

    def refresh(batch: DataFrame, batch_id: int) -> None:
        session = batch.sparkSession
        stored = session.read.schema(SCHEMAS["stored_mentions"]).parquet(stored_dir)
        day = F.to_date("posted_at")
        # A new version may move a mention to another day: recompute the days
        # of every stored version of the mentions this batch touches.
        touched = (stored.join(batch.select(*MENTION_KEYS).distinct(), MENTION_KEYS, "left_semi")
                   .select(day.alias("touched")).distinct().collect())  # one row per date
        days = session.createDataFrame(touched, "touched date")
        # The latest version decides, also when it has left these days.
        mentions = (stored.join(days, day.eqNullSafe(F.col("touched")), "left_semi")
                    .select(*MENTION_KEYS).distinct())
        stats = daily_mention_stats(stored.join(mentions, MENTION_KEYS, "left_semi"))
        # A day without mentions is written with zeros, which replaces its old partition.
        counts = {c: 0 for c in stats.columns if c not in ("day", "topic_id", "platform")}
        rows = (days.join(stats, F.col("touched").eqNullSafe(F.col("day")), "left")
                .withColumn("day", F.col("touched")).select(*stats.columns).fillna(counts))
        (rows.withColumn("day_part", F.col("day").cast("string"))
         .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("day_part").parquet(stats_dir))

    trigger = {"availableNow": True} if available_now else {"processingTime": "1 minute"}
    return (versions.writeStream.foreachBatch(refresh)
            .option("checkpointLocation", checkpoint_dir).trigger(**trigger).start())
