"""Totals for a current and a previous period from one scan."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reachlens.functions.columns import pct_change

PERIODS = ("current", "previous")


def sums_by_period(df: DataFrame, measures: Mapping[str, Column], period_col: str = "period",
                   periods: Sequence[str] = PERIODS, cast: str = "bigint") -> DataFrame:
    """One row per period with each measure summed; zeros for an empty period.

    Conditional sums in a single global aggregate (partial aggregation per
    partition), then one generated row per period: no join, always all rows.
    """
    aggs = []
    for i, p in enumerate(periods):
        for name, expr in measures.items():
            aggs.append(F.sum(F.when(F.col(period_col) == p, expr)).alias(f"{name}__{i}"))
    one = df.agg(*aggs)
    rows = F.array(*[
        F.struct(F.lit(p).alias("period"),
                 *[F.coalesce(F.col(f"{name}__{i}"), F.lit(0)).cast(cast).alias(name)
                   for name in measures])
        for i, p in enumerate(periods)])
    return one.select(F.inline(rows))


def metric_rows(wide: DataFrame, metrics: Sequence[str], on_zero: str = "hundred",
                cast: str = "double", with_difference: bool = False) -> DataFrame:
    """Turn a two-row (period) frame into one row per metric with change.

    ``wide`` has one row per period and one column per metric.
    """
    aggs = []
    for m in metrics:
        aggs.append(F.sum(F.when(F.col("period") == "current", F.col(m))).alias(f"{m}__c"))
        aggs.append(F.sum(F.when(F.col("period") == "previous", F.col(m))).alias(f"{m}__p"))
    one = wide.agg(*aggs)
    structs = []
    for m in metrics:
        cur = F.coalesce(F.col(f"{m}__c"), F.lit(0)).cast(cast)
        prev = F.coalesce(F.col(f"{m}__p"), F.lit(0)).cast(cast)
        fields = [F.lit(m).alias("metric"), cur.alias("current"), prev.alias("previous")]
        if with_difference:
            fields.append(F.when(prev != 0, cur - prev).otherwise(F.lit(0)).cast(cast).alias("difference"))
        fields.append(pct_change(cur, prev, on_zero).cast("double").alias("change_pct"))
        structs.append(F.struct(*fields))
    return one.select(F.inline(F.array(*structs)))


def with_total(df: DataFrame, key: str, measures: Sequence[str], label: str = "total") -> DataFrame:
    """Category rows plus one ``total`` row summing every measure."""
    total = df.agg(*[F.sum(m).alias(m) for m in measures]).select(
        F.lit(label).alias(key), *measures)
    return df.select(key, *measures).unionByName(total)


def share_of_total(df: DataFrame, name_col: str, value_col: str,
                   known_total: Column | None = None, remainder: str = "other") -> DataFrame:
    """``(name, value, percent)`` rows; with a known total larger than the
    listed values, the positive remainder is added as ``remainder``."""
    rows = df.select(F.col(name_col).alias("name"), F.col(value_col).alias("value"))
    if known_total is not None:
        listed = rows.agg(F.sum("value").alias("s"), known_total.alias("t"))
        rest = listed.filter(F.col("t") > F.coalesce("s", F.lit(0))).select(
            F.lit(remainder).alias("name"), (F.col("t") - F.coalesce("s", F.lit(0))).alias("value"))
        rows = rows.unionByName(rest)
    total = F.sum("value").over(Window.partitionBy())
    return rows.withColumn("percent", F.when(total != 0, F.lit(100.0) * F.col("value") / total)
                           .otherwise(F.lit(0.0)))
