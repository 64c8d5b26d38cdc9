"""Streaming jobs give the batch result whatever the micro-batches, and a
restart from the checkpoint neither loses nor repeats rows."""

from __future__ import annotations

import os

import pyarrow.parquet as pq
from pyspark.sql import functions as F
from reachlens.listening.reports import daily_mention_stats
from reachlens.listening.topics import admit_within_budget
from reachlens.sources.tables import read_table
from reachlens.streaming.mentions import (read_daily_stats, start_daily_stats,
                                          )


def _split(src: str, dest: str, parts: int, order: list[str], first: int = 0,
           last: int | None = None) -> None:
    """Copy the rows of ``src`` in ``order`` into ``parts`` files, writing
    files first..last-1 only, with increasing modification times."""
    table = pq.read_table(src).sort_by([(c, "ascending") for c in order])
    n = table.num_rows
    os.makedirs(dest, exist_ok=True)
    bounds = [round(i * n / parts) for i in range(parts + 1)]
    for i in range(first, parts if last is None else last):
        path = f"{dest}/part-{i:03d}.parquet"
        pq.write_table(table.slice(bounds[i], bounds[i + 1] - bounds[i]), path)
        os.utime(path, (1_700_000_000 + i, 1_700_000_000 + i))


def _keys(df, cols):
    return sorted(tuple(r) for r in df.select(*cols).collect())


def test_daily_stats_stream_matches_batch(spark, mid_dir, scratch_dir):
    src = f"{mid_dir}/stored_mentions.parquet"
    stored_dir = f"{scratch_dir}/stored"
    _split(src, stored_dir, 3, ["updated_at", "mention_id"], 0, 1)
    stats_dir, ckpt = f"{scratch_dir}/stats", f"{scratch_dir}/ckpt"
    start_daily_stats(spark, stored_dir, stats_dir, ckpt).awaitTermination()
    _split(src, stored_dir, 3, ["updated_at", "mention_id"], 1, 3)
    start_daily_stats(spark, stored_dir, stats_dir, ckpt, files_per_trigger=1).awaitTermination()
    want = daily_mention_stats(read_table(spark, mid_dir, "stored_mentions"))
    got = read_daily_stats(spark, stats_dir)
    cols = ["day", "topic_id", "platform", "mentions", "positive", "negative", "neutral",
            "engagement"]
    assert _keys(got, cols) == _keys(want, cols)


def test_moved_mentions_leave_their_day(spark, mid_dir, scratch_dir):
    one = read_table(spark, mid_dir, "stored_mentions").filter("mention_id is not null").limit(1)

    def version(mention, posted, updated):
        return one.withColumns({"mention_id": F.lit(mention),
                                "posted_at": F.lit(posted).cast("timestamp"),
                                "updated_at": F.lit(updated).cast("timestamp")})
    stored_dir, stats_dir, ckpt = (f"{scratch_dir}/{d}" for d in ("stored", "stats", "ckpt"))
    # Made-up versions: mention a moves to the next day, b loses its time, c stays.
    for versions in ([("a", "2024-01-01", "2024-02-01"), ("b", "2024-01-03", "2024-02-01"),
                      ("c", "2024-01-02", "2024-02-01")],
                     [("a", "2024-01-02", "2024-02-02"), ("b", None, "2024-02-02")]):
        for v in versions:
            version(*v).write.mode("append").parquet(stored_dir)
        start_daily_stats(spark, stored_dir, stats_dir, ckpt).awaitTermination()
    got = {str(r.day): r.mentions for r in read_daily_stats(spark, stats_dir).collect()}
    assert got == {"2024-01-02": 2, "None": 1}


def test_post_rollup_stream_matches_batch(spark, mid_dir, scratch_dir):
    from reachlens.plans.overview import daily_post_rollup, write_dated
    from reachlens.streaming.rollups import start_post_rollup
    fb_src = f"{mid_dir}/fb_post_snapshots.parquet"
    fb_dir = f"{scratch_dir}/fb"
    ig = read_table(spark, mid_dir, "ig_post_snapshots")
    rollup, ckpt = f"{scratch_dir}/rollup", f"{scratch_dir}/ckpt"
    _split(fb_src, fb_dir, 3, ["saving_time", "ingest_seq"], 0, 1)
    write_dated(daily_post_rollup(spark.read.parquet(fb_dir), ig), rollup)
    _split(fb_src, fb_dir, 3, ["saving_time", "ingest_seq"], 1, 3)
    start_post_rollup(spark, fb_dir, f"{mid_dir}/ig_post_snapshots.parquet", rollup, ckpt,
                      files_per_trigger=1).awaitTermination()
    want = daily_post_rollup(read_table(spark, mid_dir, "fb_post_snapshots"), ig)
    cols = ["date", "platform", "account_id", "posts", "engagement", "impressions", "reach"]
    assert _keys(spark.read.parquet(rollup), cols) == _keys(want, cols)
