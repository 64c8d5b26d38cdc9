"""Flat exports for BI tools: several daily report series side by side.

Reports return one series per metric family; a BI connector wants a single
row per date. The series are joined on the date (each holds at most one row
per date, so every join is one row to one row) and their columns prefixed
with the series name.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reachlens.plans import facebook, instagram, requests
from reachlens.sources.tables import read_table


def flatten_series(series: dict[str, DataFrame], date_col: str = "day") -> DataFrame:
    """One row per date present in any series; ``<name>_<column>`` columns,
    null where a series has no row for the date."""
    parts = []
    for name, df in series.items():
        parts.append(df.select(F.col(date_col).alias("date"),
                               *[F.col(c).alias(f"{name}_{c}") for c in df.columns
                                 if c != date_col]))
    return reduce(lambda a, b: a.join(b, "date", "full"), parts)


def unflatten(flat: DataFrame, name: str) -> DataFrame:
    """The columns of one series back from a flat export."""
    prefix = f"{name}_"
    cols = [c for c in flat.columns if c.startswith(prefix)]
    return flat.select(F.col("date").alias("day"),
                       *[F.col(c).alias(c[len(prefix):]) for c in cols])


def flatten_series_job(spark: SparkSession, folder: str) -> DataFrame:
    """Facebook and Instagram daily series of the standing request, one row per date."""
    scope = requests.standard_scope()
    fb_posts = read_table(spark, folder, "fb_post_snapshots")
    fb_pages = read_table(spark, folder, "fb_page_insights")
    ig_media = read_table(spark, folder, "ig_post_snapshots")
    ig_accounts = read_table(spark, folder, "ig_account_insights")
    return flatten_series({
        "fb_publishing": facebook.fb_publishing(spark, fb_posts, scope),
        "fb_audience": facebook.fb_audience_growth(spark, fb_pages, scope),
        "ig_publishing": instagram.ig_publishing(spark, ig_media, scope),
        "ig_audience": instagram.ig_audience_growth(spark, ig_accounts, scope),
    })
