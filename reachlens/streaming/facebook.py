"""Streaming ingest of raw Facebook post payloads into the post and asset
snapshot tables.

Each micro-batch is parsed once (cached for its two writes) and written to
``batch=<id>`` folders of both tables with overwrite, so a retried batch
replaces its own output instead of adding to it; the checkpoint records
which files each batch read.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from reachlens.sources.facebook_payloads import parse_assets, parse_posts

PAYLOAD_SCHEMA = ("page_id string, page_name string, payload string, ingested_at timestamp, "
                  "ingest_seq bigint")


def write_batch(batch: DataFrame, batch_id: int, posts_dir: str, assets_dir: str) -> None:
    """Write one batch of payloads to both tables, replacing that batch's folders."""
    unique = batch.dropDuplicates(["ingest_seq"])
    for df, path in ((parse_posts(unique), posts_dir), (parse_assets(unique), assets_dir)):
        (df.withColumn("batch", F.lit(int(batch_id))).write.mode("overwrite")
         .option("partitionOverwriteMode", "dynamic").partitionBy("batch").parquet(path))


def start_post_ingest(spark: SparkSession, payload_dir: str, posts_dir: str, assets_dir: str,
                      checkpoint_dir: str, files_per_trigger: int | None = None,
                      available_now: bool = True) -> StreamingQuery:
    reader = spark.readStream.schema(PAYLOAD_SCHEMA)
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    stream = reader.parquet(payload_dir)
    trigger = {"availableNow": True} if available_now else {"processingTime": "1 minute"}
    return (stream.writeStream
            .foreachBatch(lambda df, bid: write_batch(df, bid, posts_dir, assets_dir))
            .option("checkpointLocation", checkpoint_dir).trigger(**trigger).start())
