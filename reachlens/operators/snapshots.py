"""Collapsing append-only snapshot tables.

Snapshot tables keep every fetch of an entity. Reports read them through one
of these rules. All are hash aggregations on the entity key, so Spark plans
a partial aggregate before the shuffle: however many versions a key has
(one key may hold a large share of the table), only one partial row per key
and input partition crosses the network.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _cols(items) -> list[Column]:
    return [F.col(c) if isinstance(c, str) else c for c in items]


def latest_rows(df: DataFrame, keys: Sequence[str], order: Sequence[str | Column]) -> DataFrame:
    """The newest whole row per key.

    ``order`` lists the version columns, most significant first; the greatest
    wins. Remaining ties are broken by the row's other columns, so the result
    never depends on input order (identical copies collapse to one row).
    """
    values = [c for c in df.columns if c not in keys]
    order_cols = [c.alias(f"__o{i}") for i, c in enumerate(_cols(order))]
    packed = F.struct(*order_cols, *[F.col(f"`{c}`") for c in values])
    return (df.groupBy(*keys).agg(F.max(packed).alias("__r"))
            .select(*keys, *[F.col(f"__r.`{c}`").alias(c) for c in values]))


def latest_non_empty(df: DataFrame, keys: Sequence[str], order: Sequence[str | Column],
                     condition: Column) -> DataFrame:
    """The newest row per key among those satisfying ``condition``."""
    return latest_rows(df.filter(condition), keys, order)


def collapse_daily(df: DataFrame, keys: Sequence[str], order: Sequence[str],
                   first: Sequence[str] = (), last: Sequence[str] = (),
                   maximum: Sequence[str] = ()) -> DataFrame:
    """One row per key (e.g. account and day) with a rule per column.

    ``first``: value of the earliest row by ``order``; ``last``: of the latest
    row; ``maximum``: largest value over the rows.
    """
    ordering = F.struct(*_cols(order))
    aggs = []
    if first:
        aggs.append(F.min_by(F.struct(*[F.col(c) for c in first]), ordering).alias("__first"))
    if last:
        aggs.append(F.max_by(F.struct(*[F.col(c) for c in last]), ordering).alias("__last"))
    aggs += [F.max(c).alias(c) for c in maximum]
    out = df.groupBy(*keys).agg(*aggs)
    sel = [F.col(k) for k in keys]
    sel += [F.col(f"__first.{c}").alias(c) for c in first]
    sel += [F.col(f"__last.{c}").alias(f"{c}" if c not in first else f"last_{c}") for c in last]
    sel += [F.col(c) for c in maximum]
    return out.select(*sel)


def peak_counters(df: DataFrame, keys: Sequence[str], counters: Sequence[str],
                  stable: Sequence[str] = ()) -> DataFrame:
    """Per key, each counter's maximum over all versions; ``stable`` columns
    (which never change between versions) are carried along."""
    aggs = [F.max(c).alias(c) for c in counters] + [F.min(c).alias(c) for c in stable]
    return df.groupBy(*keys).agg(*aggs)
