"""Keep the daily post rollup current as new post snapshots land.

Each micro-batch of new snapshot files names the creation dates it touches;
those dates are recomputed from the full snapshot tables and their rollup
partitions replaced, so a new snapshot replaces its post's contribution and
a replayed batch rewrites the same partitions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from reachlens.plans.overview import refresh_post_rollup
from reachlens.sources.tables import SCHEMAS


def start_post_rollup(spark: SparkSession, fb_dir: str, ig_dir: str, rollup_dir: str,
                      checkpoint_dir: str, files_per_trigger: int | None = None,
                      available_now: bool = True) -> StreamingQuery:
    """Stream new Facebook snapshot files into rollup refreshes; each refresh
    reads both platforms' snapshots for the touched dates."""
    reader = spark.readStream.schema(SCHEMAS["fb_post_snapshots"])
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    new_fb = reader.parquet(fb_dir)

    def refresh(batch: DataFrame, batch_id: int) -> None:
        session = batch.sparkSession
        fb = session.read.schema(SCHEMAS["fb_post_snapshots"]).parquet(fb_dir)
        ig = session.read.schema(SCHEMAS["ig_post_snapshots"]).parquet(ig_dir)
        no_ig = ig.limit(0)
        refresh_post_rollup(fb, ig, batch, no_ig, rollup_dir)

    trigger = {"availableNow": True} if available_now else {"processingTime": "1 minute"}
    return (new_fb.writeStream.foreachBatch(refresh)
            .option("checkpointLocation", checkpoint_dir).trigger(**trigger).start())
