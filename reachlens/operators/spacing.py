"""Keep the first item of a group, then the first at least a gap after the
last kept one, and so on (the 48-hour rule for repeated mention texts).

Kept items form a chain: after a kept item at time t, the next kept item is
the first one arriving at or after t + gap. Groups whose items all arrive
within one gap keep their first item. For all others every item gets the
position of its successor ("first arrival at or after my time + gap") from a
range-partitioned merge of items and shifted probes, and the chain from the
group's first item is found by pointer doubling: a number of joins that grows
with the logarithm of the chain's length, keyed by group and position, which
spreads any group evenly. No group is ever gathered in one task.

Steps are stored with ``checkpoint()`` under the session's
``spark.checkpoint.dir``.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reachlens.session import checkpoint_root


def _ensure_checkpoint_dir(df: DataFrame) -> None:
    sc = df.sparkSession.sparkContext
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(checkpoint_root(df.sparkSession))


def positions(df: DataFrame, key: str, order: list[str], name: str = "pos") -> DataFrame:
    """Number rows 1..n within each ``key`` by ``order`` without gathering a
    group: range partitions over (key, order) are numbered locally, and each
    partition's offset per key comes from the per-partition counts."""
    _ensure_checkpoint_dir(df)
    ranged = (df.repartitionByRange(key, *order)
              .withColumn("_pid", F.spark_partition_id())).checkpoint(eager=True)
    local = ranged.withColumn(
        "_local", F.row_number().over(Window.partitionBy("_pid", key).orderBy(*order)))
    counts = ranged.groupBy(key, "_pid").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.partitionBy(key).orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(key, "_pid", F.coalesce(F.sum("_n").over(before), F.lit(0))
                            .alias("_off"))
    return (local.join(offsets, [key, "_pid"])
            .withColumn(name, (F.col("_off") + F.col("_local")).cast("bigint"))
            .drop("_pid", "_local", "_off"))


def _chain(items: DataFrame, key: str, order: list[str], time_col: str,
           gap: timedelta) -> DataFrame:
    """The kept items by successor positions and pointer doubling."""
    ranked = positions(items, key, order, "rank")
    sizes = ranked.groupBy(key).agg(F.max("rank").alias("n"))
    # Merge items (kind 1) with probes at time + gap (kind 0); a probe sorts
    # before items of equal time, and probes keep the items' relative order,
    # so items before probe i = merged position - rank i.
    tie = [c for c in order if c != time_col]
    merged = (ranked.select(key, F.col(time_col).alias("_t"), F.lit(1).alias("_kind"), *tie,
                            F.lit(None).cast("bigint").alias("rank"))
              .unionByName(ranked.select(key, (F.col(time_col) + F.lit(gap)).alias("_t"),
                                         F.lit(0).alias("_kind"), *tie, "rank")))
    probes = positions(merged, key, ["_t", "_kind", *tie], "_pos").filter(F.col("_kind") == 0)
    succ = probes.join(sizes, key).select(
        key, "rank", F.when(F.col("_pos") - F.col("rank") + 1 <= F.col("n"),
                            F.col("_pos") - F.col("rank") + 1).alias("next"))
    jump = succ.select(key, F.col("rank").alias("r"), F.col("next").alias("j")).checkpoint()
    reached = sizes.select(key, F.lit(1).cast("bigint").alias("r")).checkpoint()
    count = reached.count()
    while True:
        step = (reached.join(jump, [key, "r"]).filter(F.col("j").isNotNull())
                .select(key, F.col("j").alias("r")))
        grown = reached.unionByName(step).distinct().checkpoint()
        new_count = grown.count()
        if new_count == count:
            break
        reached, count = grown, new_count
        a, b = jump.alias("a"), jump.alias("b")
        jump = (a.join(b, (F.col(f"a.{key}") == F.col(f"b.{key}")) & (F.col("a.j") == F.col("b.r")),
                       "left")
                .select(F.col(f"a.{key}").alias(key), F.col("a.r").alias("r"),
                        F.col("b.j").alias("j"))).checkpoint()
    return ranked.join(reached.withColumnRenamed("r", "rank"), [key, "rank"], "left_semi") \
        .drop("rank")


def keep_spaced(items: DataFrame, key: str, order: list[str], time_col: str,
                gap: timedelta) -> DataFrame:
    """Rows of ``items`` kept by the spacing rule within each ``key``.

    ``order`` is the arrival order (time first, then unique tie-breakers);
    only ``key`` and ``order`` columns are used and returned, and they are
    computed once.
    """
    _ensure_checkpoint_dir(items)
    keys = items.select(key, *order).checkpoint()
    groups = keys.groupBy(key).agg(F.min(F.struct(*order)).alias("first"),
                                   F.max(time_col).alias("last"))
    spread = F.col("last") >= F.col(f"first.{time_col}") + F.lit(gap)
    firsts = groups.filter(~F.coalesce(spread, F.lit(False))).select(key, "first.*")
    rest = keys.join(groups.filter(spread).select(key), key, "left_semi")
    return firsts.unionByName(_chain(rest, key, order, time_col, gap))
