"""Calendars, carried-forward gauges and period differences.

Series windows are always partitioned by account and ordered by day, so a
window partition holds at most one row per day of the range, whatever the
size of the fact table.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reachlens.operators.scope import Scope


def calendar(spark: SparkSession, start: date, end: date, name: str = "day") -> DataFrame:
    """One row per date in [start, end]."""
    n = (end - start).days + 1
    return spark.range(max(n, 0)).select(F.date_add(F.lit(start), F.col("id").cast("int")).alias(name))


def fill_days(spark: SparkSession, df: DataFrame, start: date, end: date,
              measures: Sequence[str], day: str = "day") -> DataFrame:
    """A single series with a row for every day; missing measures become 0."""
    cal = calendar(spark, start, end, day)
    out = cal.join(df, on=day, how="left")
    return out.select(day, *[F.coalesce(F.col(m), F.lit(0)).alias(m) for m in measures])


def fill_days_per_key(keys: DataFrame, df: DataFrame, key_cols: Sequence[str], start: date,
                      end: date, measures: Sequence[str], day: str = "day") -> DataFrame:
    """Every key of ``keys`` gets a row for every day; the grid is generated
    with ``explode(sequence)`` per key, then joined to the data on (key, day)."""
    grid = keys.select(*key_cols, F.explode(F.sequence(F.lit(start), F.lit(end))).alias(day))
    out = grid.join(df, on=[*key_cols, day], how="left")
    return out.select(*key_cols, day, *[F.coalesce(F.col(m), F.lit(0)).alias(m) for m in measures])


def carry_forward(value: Column, keys: Sequence[str], order: str) -> Column:
    """The last non-zero, non-null value up to the current row."""
    w = (Window.partitionBy(*keys).orderBy(order)
         .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return F.last(F.nullif(value, F.lit(0)), ignorenulls=True).over(w)


def delta(value: Column, keys: Sequence[str], order: str, clamp: bool = False) -> Column:
    """Change from the previous row of the key; 0 on the first row."""
    w = Window.partitionBy(*keys).orderBy(order) if keys else Window.orderBy(order)
    d = F.coalesce(value - F.lag(value).over(w), F.lit(0))
    return F.greatest(d, F.lit(0)) if clamp else d


def buckets(scope: Scope, grain: str) -> Column:
    """All days or months of a scope's range, as an array of their first days."""
    return F.sequence(bucket_time(F.lit(scope.start), grain), F.lit(scope.end), F.expr(f"interval 1 {grain}"))


def carried_gauge(accounts: DataFrame, fetches: DataFrame, key: str, value: str, version: Sequence[str],
                  scope: Scope, grain: str) -> DataFrame:
    """(key, bucket, value, change) for every bucket of the range and account.

    A bucket has the first non-zero ``value`` fetched in it (``version``: fetch time and
    arrival number) or else that of the latest earlier bucket with one, also from before the
    range; 0 if there is none. The change from the bucket before is 0 where that has 0."""
    first = bucket_time(F.lit(scope.start), grain)
    found = (fetches.where(F.col(value) != 0).withColumn("bucket", bucket_time(F.col(version[0]), grain))
             .groupBy(key, "bucket").agg(F.min_by(value, F.struct(*version)).alias(value)))
    before = found.where(F.col("bucket") < first).groupBy(key).agg(F.max_by(value, "bucket").alias("__before"))
    rows = (accounts.select(key, F.explode(buckets(scope, grain)).alias("bucket"))
            .join(found, [key, "bucket"], "left").join(before, key, "left"))
    carried = F.coalesce(carry_forward(F.col(value), [key], "bucket"), "__before", F.lit(0))
    last = F.lag(value).over(Window.partitionBy(key).orderBy("bucket"))
    return (rows.select(key, "bucket", carried.alias(value))
            .withColumn("change", F.when(last != 0, F.col(value) - last).otherwise(0)))


def running_total(value: Column, keys: Sequence[str], order: str) -> Column:
    w = ((Window.partitionBy(*keys) if keys else Window).orderBy(order)
         .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return F.sum(value).over(w)


def bucket_time(ts: Column, grain: str, tz: str = "UTC") -> Column:
    """The local day, Sunday-based week start or month start of ``ts``."""
    day = F.to_date(F.from_utc_timestamp(ts, tz)) if tz.upper() != "UTC" else F.to_date(ts)
    if grain == "day":
        return day
    if grain == "week":
        return F.date_sub(day, F.dayofweek(day) - 1)
    if grain == "month":
        return F.trunc(day, "month")
    raise ValueError(f"unknown grain {grain!r}")


def auto_grain(start: date, end: date) -> str:
    """Daily buckets up to 180 days, monthly beyond."""
    return "day" if (end - start).days + 1 <= 180 else "month"


def trim_leading_gaps(df: DataFrame, keys: Sequence[str], order: str, value: str) -> DataFrame:
    """Drop each key's rows before its first positive ``value``, then carry the
    last positive value forward over non-positive ones."""
    w = (Window.partitionBy(*keys).orderBy(order)
         .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    positive = F.when(F.col(value) > 0, F.col(value))
    seen = F.max(F.when(F.col(value) > 0, F.lit(1)).otherwise(F.lit(0))).over(w)
    out = df.withColumn("_seen", seen).filter(F.col("_seen") == 1).drop("_seen")
    return out.withColumn(value, F.last(positive, ignorenulls=True).over(w))


def merge_rollups(daily: DataFrame, keys: Sequence[str], sums: Sequence[str],
                  date_col: str = "date", grain: str = "month") -> DataFrame:
    """Re-aggregate stored daily sums to weeks or months."""
    bucket = (F.trunc(date_col, "month") if grain == "month"
              else F.date_sub(F.col(date_col), F.dayofweek(date_col) - 1))
    return daily.groupBy(bucket.alias(date_col), *keys).agg(*[F.sum(c).alias(c) for c in sums])
