"""Pinterest reports over the snapshots of users, boards, pins and their days.

A pin belongs to the board that its latest version names. Pin-days are added up for each
pin before they meet pins and boards. Dates are UTC.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reachlens.functions.columns import safe_div, z
from reachlens.operators.scope import Scope, account_filter, period_label
from reachlens.operators.series import bucket_time, carried_gauge, running_total
from reachlens.operators.snapshots import latest_rows, peak_counters
from reachlens.plans import requests
from reachlens.sources.tables import read_table

VERSION = ["inserted_at", "ingest_seq"]
#: Report names of the stored daily figures.
FIGURES = {"impressions": "impression", "pin_clicks": "pin_clicks", "outbound_clicks": "outbound_click",
           "saves": "saves", "engagement": "engagement"}


def _record(snapshots: DataFrame, record: str, *columns: str) -> DataFrame:
    return snapshots.filter(F.col("record") == record).select(*columns)


def _sums(figures: dict[str, str]) -> list[Column]:
    return [F.sum(z(column)).alias(name) for name, column in figures.items()]


def _pins(snapshots: DataFrame, *columns: str) -> DataFrame:
    """Every pin in its latest version."""
    return latest_rows(_record(snapshots, "pin", "pin_id", *VERSION, *columns), ["pin_id"], VERSION)


def _created_in(scope: Scope) -> Column:
    return F.to_date("created_at").between(F.lit(scope.start), F.lit(scope.end))


def pinterest_cohorts(snapshots: DataFrame, scope: Scope) -> DataFrame:
    """Lifetime results of pins, credited to the board and day of their creation.

    ``scope`` names boards and the days of creation; results count whenever they came."""
    pins = _pins(snapshots, "board_id", "created_at").filter(
        account_filter("board_id", scope.accounts) & _created_in(scope))
    figures = FIGURES | {"video_views": "video_start", "video_10s_views": "video_10s_view"}
    days = latest_rows(_record(snapshots, "pin_day", "pin_id", "day", *VERSION, *figures.values(), "video_avg_watch_time"),
                       ["pin_id", "day"], VERSION)
    results = days.groupBy("pin_id").agg(*_sums(figures), F.sum("video_avg_watch_time").alias("watched"),
                                         F.count("video_avg_watch_time").alias("watched_days"))
    return (pins.join(results, "pin_id", "left").groupBy("board_id", F.to_date("created_at").alias("day"))
            .agg(F.count("*").alias("pins"), *[F.sum(z(name)).alias(name) for name in figures],
                 safe_div(F.sum("watched"), F.sum("watched_days")).alias("avg_watch_time")))


def pinterest_summary(snapshots: DataFrame, scope: Scope) -> DataFrame:
    """Followers and activity of every user and board, a row for the period and one for that before.

    A day's figures are the largest of its fetches. Users have their newest follower count
    in both periods, boards the newest fetched in each."""
    label = period_label(F.col("day"), scope).alias("period")
    activity = {}
    for record, key in (("user_day", "user_id"), ("pin_day", "pin_id")):
        days = _record(snapshots, record, key, "day", *FIGURES.values()).filter(label.isNotNull())
        activity[key] = (peak_counters(days, [key, "day"], list(FIGURES.values()))
                         .groupBy(F.col(key).alias("id"), label).agg(*_sums(FIGURES)))
    boards = _pins(snapshots, "board_id").select(F.col("pin_id").alias("id"), "board_id")
    of_boards = (activity["pin_id"].join(boards, "id").groupBy(F.col("board_id").alias("id"), "period")
                 .agg(*[F.sum(name).alias(name) for name in FIGURES]))

    periods = F.explode(F.array(F.lit("current"), F.lit("previous"))).alias("period")
    out = None
    for name, found in (("user", activity["user_id"]), ("board", of_boards)):
        fetches = _record(snapshots, name, F.col(f"{name}_id").alias("id"), *VERSION, F.col("follower_count").alias("followers"))
        keys = ["id"] if name == "user" else ["id", "period"]
        followers = latest_rows(fetches.filter("followers <> 0").withColumn("day", F.to_date("inserted_at"))
                                .select("*", label).filter("period is not null" if name == "board" else "true"),
                                keys, VERSION).select(*keys, "followers")
        rows = (fetches.select("id").distinct().select("id", periods).join(found, ["id", "period"], "left")
                .join(followers, keys, "left").fillna(0)
                .select(F.lit(name).alias("scope"), "id", "period", "followers", *FIGURES))
        out = rows if out is None else out.unionByName(rows)
    return out


def pinterest_trend(snapshots: DataFrame, scope: Scope, grain: str = "day") -> DataFrame:
    """Followers with changes and daily figures per user and day or month."""
    rows = snapshots.filter(account_filter("user_id", scope.accounts))
    users = rows.filter(F.col("record").isin("user", "user_day")).select("user_id").distinct()
    followers = carried_gauge(users, _record(rows, "user", "user_id", *VERSION, "follower_count"), "user_id",
                              "follower_count", VERSION, scope, grain)
    days = latest_rows(_record(rows, "user_day", "user_id", "day", *VERSION, *FIGURES.values())
                       .filter(F.col("day").between(F.lit(scope.start), F.lit(scope.end))), ["user_id", "day"], VERSION)
    sums = days.groupBy("user_id", bucket_time(F.col("day"), grain).alias("bucket")).agg(*_sums(FIGURES))
    return (followers.join(sums, ["user_id", "bucket"], "left").fillna(0, list(FIGURES))
            .select("user_id", "bucket", F.col("follower_count").alias("followers"), "change", *FIGURES,
                    *[running_total(F.col(name), ["user_id"], "bucket").alias(f"{name}_total")
                      for name in ("impressions", "engagement")]))


def pinterest_ranked_pins(snapshots: DataFrame, scope: Scope, metric: str = "impressions", k: int = 5) -> DataFrame:
    """The ``k`` best and worst own pins created in the range by lifetime ``metric``."""
    pins = (_pins(snapshots, "user_id", "board_id", "title", "is_owner", "created_at")
            .filter(account_filter("user_id", scope.accounts) & F.col("is_owner") & _created_in(scope)))
    days = peak_counters(_record(snapshots, "pin_day", "pin_id", "day", *FIGURES.values()), ["pin_id", "day"],
                         list(FIGURES.values()))
    rows = (pins.join(days.groupBy("pin_id").agg(*_sums(FIGURES)), "pin_id", "left").fillna(0, list(FIGURES))
            .withColumn("value", F.col(metric)))

    def ranked(name: str, first: Column) -> DataFrame:
        order = [first, F.col("created_at"), F.col("pin_id")]
        return rows.orderBy(*order).limit(k).withColumns(
            {"list": F.lit(name), "rank": F.row_number().over(Window.orderBy(*order))})
    best = ranked("top", F.col("value").desc()).unionByName(ranked("least", F.col("value").asc()))
    names = latest_rows(_record(snapshots, "board", "board_id", *VERSION, "name"), ["board_id"], VERSION)
    return best.join(names.select("board_id", F.col("name").alias("board_name")), "board_id", "left").select(
        "list", "rank", "pin_id", "board_name", "title", "created_at", "value", "impressions", "engagement")


# ---------------------------------------------------------------- scheduled runs

def pinterest_cohorts_job(spark: SparkSession, folder: str) -> DataFrame:
    return pinterest_cohorts(read_table(spark, folder, "pinterest_snapshots"), requests.standard_scope(tz="UTC"))


def pinterest_summary_job(spark: SparkSession, folder: str) -> DataFrame:
    return pinterest_summary(read_table(spark, folder, "pinterest_snapshots"), requests.comparison_scope())


def pinterest_trend_job(spark: SparkSession, folder: str) -> DataFrame:
    return pinterest_trend(read_table(spark, folder, "pinterest_snapshots"), requests.standard_scope(tz="UTC"))


def pinterest_ranked_pins_job(spark: SparkSession, folder: str) -> DataFrame:
    return pinterest_ranked_pins(read_table(spark, folder, "pinterest_snapshots"), requests.standard_scope(tz="UTC"))
