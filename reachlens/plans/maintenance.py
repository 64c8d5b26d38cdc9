"""Snapshot table maintenance: month compaction and keyed month appends.

Stored Facebook post snapshots lie in Parquet folders by the UTC month of creation and by
what wrote them (``data/month=YYYY-MM-01/part=...``). A manifest names the folders that
make up each month. Appends and compaction write new folders first, then publish the next
manifest: a single new file, so a reader sees a month as it was before or after, never in
between or missing. Folders are never changed, moved or deleted; those that no manifest
names any more can be removed once no reader is left.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Callable
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reachlens.operators.snapshots import latest_rows
from reachlens.plans import requests
from reachlens.sources import files
from reachlens.sources.tables import SCHEMAS, read_table

POST_KEY = ["page_id", "post_id", "saving_time"]
VERSION = ["saving_time", "ingest_seq"]
COMPACT_COLUMNS = ["page_id", "post_id", "created_time", "saving_time", "ingest_seq", "media_type",
                   "like", "comments", "shares", "post_clicks", "post_impressions"]


def with_month(df: DataFrame) -> DataFrame:
    return df.withColumn("month", F.trunc(F.to_date("created_time"), "month"))


def compacted(snapshots: DataFrame, months: list[date]) -> DataFrame:
    """The table after compaction: listed months collapsed to the latest
    version per post (every column copied), other rows unchanged."""
    dated = with_month(snapshots)
    chosen = F.col("month").isin([F.lit(m) for m in months])
    keep = dated.filter(~chosen | F.col("month").isNull())
    collapsed = latest_rows(dated.filter(chosen), ["post_id"], VERSION)
    return keep.unionByName(collapsed.select(*dated.columns)).drop("month")


# What a month of a manifest holds: the folders to read, the batch of each appended one,
# and the batches whose rows compaction took over.
Manifest = dict[str, dict]


def manifest(spark: SparkSession, root: str) -> tuple[int, Manifest]:
    """The newest complete manifest and its number; (0, nothing) for a new table."""
    numbers = sorted((int(name.removesuffix(".json")) for name in files.names(spark, f"{root}/manifests")
                      if name.endswith(".json")), reverse=True)
    for number in numbers:
        try:
            return number, json.loads(files.read(spark, f"{root}/manifests/{number:012d}.json"))
        except json.JSONDecodeError:  # still being written
            continue
    return 0, {}


def publish(spark: SparkSession, root: str, change: Callable[[Manifest], Manifest]) -> None:
    """Apply ``change`` to the newest manifest and store it as the next one. If another
    writer was faster, the change is made again on top of that writer's."""
    while True:
        number, months = manifest(spark, root)
        if files.create(spark, f"{root}/manifests/{number + 1:012d}.json", json.dumps(change(months))):
            return


def _write_part(rows: DataFrame, root: str, part: str) -> list[str]:
    """Write rows to their months as a new part, sorted by key; the months written."""
    dated = with_month(rows).withColumn("part", F.lit(part))
    # ranges of month and key spread a large month over several sorted files
    (dated.repartitionByRange("month", *POST_KEY).sortWithinPartitions("month", *POST_KEY)
     .write.mode("append").partitionBy("month", "part").parquet(f"{root}/data"))
    spark = rows.sparkSession
    return [name.removeprefix("month=") for name in files.names(spark, f"{root}/data")
            if name.startswith("month=") and files.exists(spark, f"{root}/data/{name}/part={part}")]


def append_batch(spark: SparkSession, batch: DataFrame, root: str, batch_id: int) -> None:
    """Append one batch of snapshots to the table, sorted by key.

    A batch that is sent again replaces its earlier rows. In months that were compacted
    since, those rows are part of the compacted ones already and stay."""
    part = f"batch-{batch_id}-{uuid.uuid4().hex[:12]}"
    written = _write_part(batch, root, part)

    def change(months: Manifest) -> Manifest:
        for name in {*months, *written}:
            month = months.setdefault(name, {"parts": {}, "compacted": []})
            if batch_id not in month["compacted"]:
                month["parts"] = {p: b for p, b in month["parts"].items() if b != batch_id}
                if name in written:
                    month["parts"][part] = batch_id
        return months
    publish(spark, root, change)


def read_months(spark: SparkSession, root: str, months: list[str] | None = None) -> DataFrame:
    """The table, or some of its months, with the month column, as the newest manifest has it."""
    _, current = manifest(spark, root)
    return _read_parts(spark, root, {name: month["parts"] for name, month in current.items()
                                     if months is None or name in months})


def _read_parts(spark: SparkSession, root: str, parts: dict[str, dict]) -> DataFrame:
    paths = [f"{root}/data/month={name}/part={part}" for name, found in sorted(parts.items()) for part in found]
    schema = f"{SCHEMAS['fb_post_snapshots']}, month date, part string"
    if not paths:
        return spark.createDataFrame([], schema).drop("part")
    return spark.read.schema(schema).option("basePath", f"{root}/data").parquet(*paths).drop("part")


def compact_months(spark: SparkSession, root: str, months: list[date]) -> None:
    """Rewrite the listed months to one row per post, its latest version.

    Batches that arrive meanwhile stay beside the compacted rows. Running it again leaves
    the rows as they are."""
    _, current = manifest(spark, root)
    wanted = {month.isoformat() for month in months}
    taken = {name: dict(month["parts"]) for name, month in current.items() if name in wanted and month["parts"]}
    if not taken:
        return
    part = f"compacted-{uuid.uuid4().hex[:12]}"
    written = _write_part(latest_rows(_read_parts(spark, root, taken).drop("month"), ["post_id"], VERSION), root, part)

    def change(newest: Manifest) -> Manifest:
        for name, parts in taken.items():
            month = newest[name]
            if parts.keys() - month["parts"].keys():  # compacted or sent again meanwhile
                continue
            left = {p: b for p, b in month["parts"].items() if p not in parts}
            month["parts"] = left | ({part: None} if name in written else {})
            month["compacted"] = sorted({*month["compacted"], *(b for b in parts.values() if b is not None)})
        return newest
    publish(spark, root, change)


# ---------------------------------------------------------------- scheduled runs

def standing_months() -> list[date]:
    """The months of the standing request."""
    out, d = [], requests.START.replace(day=1)
    while d <= requests.END:
        out.append(d)
        d = date(d.year + (d.month == 12), d.month % 12 + 1, 1)
    return out


def compact_snapshots_job(spark: SparkSession, folder: str) -> DataFrame:
    snaps = read_table(spark, folder, "fb_post_snapshots")
    return compacted(snaps, standing_months()).select(*[F.col(f"`{c}`") for c in COMPACT_COLUMNS])


def append_snapshots_job(spark: SparkSession, folder: str) -> DataFrame:
    snaps = read_table(spark, folder, "fb_post_snapshots")
    return with_month(snaps).select("ingest_seq", "page_id", "post_id", "saving_time", "month")
