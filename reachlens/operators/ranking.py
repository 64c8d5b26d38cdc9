"""Top-k, two-ended rankings and pagination.

Per-group rankings use ``row_number() <= k`` so Spark plans a
``WindowGroupLimit`` that trims every group to k rows before the shuffle; a
group holding a large share of rows therefore never travels whole.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_k(df: DataFrame, order: Sequence[Column], k: int, rank_col: str = "rank") -> DataFrame:
    """The first k rows by ``order``, numbered from 1 (a global top-k)."""
    limited = df.orderBy(*order).limit(k)
    return limited.withColumn(rank_col, F.row_number().over(Window.orderBy(*order)))


def top_k_per_group(df: DataFrame, group: Sequence[str], order: Sequence[Column], k: int,
                    rank_col: str = "rank") -> DataFrame:
    """The first k rows of every group, numbered from 1 within the group."""
    w = Window.partitionBy(*group).orderBy(*order)
    return df.withColumn(rank_col, F.row_number().over(w)).filter(F.col(rank_col) <= k)


def number_rows(df: DataFrame, order: Sequence[Column], name: str = "position") -> DataFrame:
    """Number a bounded result (already limited or aggregated) in order."""
    return df.withColumn(name, F.row_number().over(Window.orderBy(*order)).cast("bigint"))


def top_and_bottom(df: DataFrame, group: Sequence[str], key: str, best: Sequence[Column],
                   worst: Sequence[Column], k: int) -> DataFrame:
    """The k best rows of each group, and the k worst of the rest (disjoint ends)."""
    top = top_k_per_group(df, group, best, k).withColumn("side", F.lit("top"))
    rest = df.join(top.select(*group, key), on=[*group, key], how="left_anti")
    least = top_k_per_group(rest, group, worst, k).withColumn("side", F.lit("least"))
    return top.unionByName(least)


def page_offset(df: DataFrame, order: Sequence[Column], page: int, size: int,
                position: str = "position") -> DataFrame:
    """Page ``page`` (from 1) of ``size`` rows, with the filtered row count.

    Sizes clamp to 1..100 and pages to at least 1. The page is a distributed
    top-(offset + size); the count is a scalar subquery over the same rows.
    """
    size = min(max(int(size), 1), 100)
    page = max(int(page), 1)
    lo = (page - 1) * size
    rows = df.orderBy(*order).offset(lo).limit(size)
    count = df.select(F.count(F.lit(1)).alias("n")).scalar()
    numbered = rows.withColumn(position, (F.row_number().over(Window.orderBy(*order)) + F.lit(lo))
                               .cast("bigint"))
    return numbered.withColumn("total_rows", count)


def is_first(order: Sequence[Column], group: Sequence[str] = ()) -> Column:
    """True on the first row of each group by ``order`` (for peak flags)."""
    w = (Window.partitionBy(*group) if group else Window).orderBy(*order)
    return F.row_number().over(w) == 1


def pack_series(df: DataFrame, keys: Sequence[str], order: str,
                cols: Sequence[str]) -> DataFrame:
    """Per key, parallel arrays of ``cols`` ordered by ``order`` (a report's
    result arrays). Meant for aggregated series: one key's rows must fit in a
    row."""
    packed = df.groupBy(*keys).agg(F.sort_array(F.collect_list(
        F.struct(F.col(order).alias("_o"), *[F.col(c) for c in cols]))).alias("_rows"))
    return packed.select(*keys, F.col("_rows._o").alias(order),
                         *[F.col(f"_rows.{c}").alias(c) for c in cols])
