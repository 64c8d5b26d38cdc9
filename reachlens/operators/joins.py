"""Join helpers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def broadcast_if_small(df: DataFrame, max_rows: int) -> DataFrame:
    """Hint a broadcast of ``df`` only when its row count is within ``max_rows``.

    Meant for control tables (topics, selected groups). The count is one
    small job; beyond the bound the hint is not given and Spark shuffles.
    """
    n = df.count()
    return F.broadcast(df) if n <= max_rows else df
