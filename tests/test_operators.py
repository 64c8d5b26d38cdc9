"""Small operators on made-up rows, including odd ones (nulls, ties, gaps)."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from reachlens.listening.reports import MentionFilter, visible_topics
from reachlens.operators.periods import share_of_total, with_total
from reachlens.operators.ranking import pack_series, top_and_bottom
from reachlens.operators.series import (auto_grain, bucket_time, carry_forward, delta,
                                        merge_rollups, running_total, trim_leading_gaps)
from reachlens.operators.snapshots import collapse_daily, latest_rows, peak_counters
from reachlens.functions.histograms import parse_entries
from reachlens.operators.scope import Scope
from reachlens.sources.tables import keyed_json


def test_snapshot_rules(spark):
    rows = [("k", 1, 10), ("k", 2, 15), ("k", 3, 12), ("k", 3, 12)]
    df = spark.createDataFrame(rows, "k string, v int, c int")
    assert latest_rows(df, ["k"], ["v"]).collect()[0].c == 12
    first = collapse_daily(df, ["k"], ["v"], first=["c"]).collect()[0]
    assert first.c == 10
    assert peak_counters(df, ["k"], ["c"]).collect()[0].c == 15


def test_histogram_entries(spark):
    df = spark.createDataFrame([(["US$5", "US:2", "junk", "Port: Alda, X$3", "DE$n/a"],)],
                               "a array<string>")
    got = {}
    for r in df.select(F.inline(parse_entries(F.col("a")))).collect():
        got[r.key] = got.get(r.key, 0) + r["count"]
    assert got == {"US": 7, "Port: Alda, X": 3}


def test_local_date_and_periods():
    s = Scope(None, dt.date(2024, 1, 16), dt.date(2024, 1, 30), "America/New_York")
    assert s.previous("legacy") == (dt.date(2024, 1, 2), dt.date(2024, 1, 15))
    jan = Scope(None, dt.date(2025, 1, 1), dt.date(2025, 1, 31))
    assert jan.previous("calendar") == (dt.date(2024, 12, 1), dt.date(2024, 12, 31))
    mid = Scope(None, dt.date(2025, 1, 10), dt.date(2025, 1, 20))
    assert mid.previous("calendar") == (dt.date(2024, 12, 30), dt.date(2025, 1, 9))


def test_fill_forward_and_delta(spark):
    rows = [("a", i, v) for i, v in enumerate([100, 0, 0, 130, 125])]
    df = spark.createDataFrame(rows, "k string, d int, v int")
    out = df.select("d", F.coalesce(carry_forward(F.col("v"), ["k"], "d"), F.lit(0)).alias("f"))
    out = out.withColumn("ch", delta(F.col("f"), [], "d")).orderBy("d").collect()
    assert [r.f for r in out] == [100, 100, 100, 130, 125]
    assert [r.ch for r in out] == [0, 0, 0, 30, -5]
    total = df.select("d", running_total(F.col("v"), ["k"], "d").alias("t")).orderBy("d")
    assert [r.t for r in total.collect()] == [100, 100, 100, 230, 355]


def test_trim_leading_gaps(spark):
    df = spark.createDataFrame([("a", 1, 0), ("a", 2, 5), ("a", 3, 0), ("a", 4, 7)],
                               "k string, d int, v int")
    got = [(r.d, r.v) for r in trim_leading_gaps(df, ["k"], "d", "v").orderBy("d").collect()]
    assert got == [(2, 5), (3, 5), (4, 7)]


def test_buckets_and_rollups(spark):
    df = spark.createDataFrame([(dt.datetime(2024, 1, 16, 3),)], "t timestamp")
    r = df.select(bucket_time(F.col("t"), "day", "America/New_York").alias("d"),
                  bucket_time(F.col("t"), "week").alias("w"),
                  bucket_time(F.col("t"), "month").alias("m")).collect()[0]
    assert (r.d, r.w, r.m) == (dt.date(2024, 1, 15), dt.date(2024, 1, 14), dt.date(2024, 1, 1))
    assert auto_grain(dt.date(2024, 1, 1), dt.date(2024, 6, 28)) == "day"
    assert auto_grain(dt.date(2024, 1, 1), dt.date(2024, 12, 31)) == "month"
    daily = spark.createDataFrame([(dt.date(2024, 1, 2), "a", 2), (dt.date(2024, 1, 30), "a", 3),
                                   (dt.date(2024, 2, 1), "a", 4)], "date date, k string, n int")
    got = sorted(tuple(r) for r in merge_rollups(daily, ["k"], ["n"]).collect())
    assert got == [(dt.date(2024, 1, 1), "a", 5), (dt.date(2024, 2, 1), "a", 4)]


def test_totals_shares_and_packing(spark):
    df = spark.createDataFrame([("x", 3), ("y", 1)], "name string, v int")
    rows = {r.name: r.v for r in with_total(df, "name", ["v"]).collect()}
    assert rows == {"x": 3, "y": 1, "total": 4}
    shares = {r.name: (r.value, r.percent)
              for r in share_of_total(df, "name", "v", F.lit(10)).collect()}
    assert shares == {"x": (3, 30.0), "y": (1, 10.0), "other": (6, 60.0)}
    packed = pack_series(spark.createDataFrame([("a", 2, 20), ("a", 1, 10)],
                                               "k string, d int, v int"), ["k"], "d", ["v"])
    r = packed.collect()[0]
    assert (list(r.d), list(r.v)) == ([1, 2], [10, 20])


def test_top_and_bottom_disjoint(spark):
    df = spark.createDataFrame([("p", f"id{i}", i) for i in range(7)], "g string, id string, v int")
    out = top_and_bottom(df, ["g"], "id", [F.col("v").desc()], [F.col("v").asc()], 5).collect()
    top = {r.id for r in out if r.side == "top"}
    least = {r.id for r in out if r.side == "least"}
    assert len(top) == 5 and len(least) == 2 and not top & least


def test_mention_filter_and_visible_topics(spark):
    # Made-up mention rows for the filter.
    rows = [("twitter", "Positive", ["#Pricing"], "en", False, False, "Great price"),
            ("reddit", "", ["support"], "de", True, False, "help"),
            ("twitter", None, None, None, None, None, None)]
    df = spark.createDataFrame(rows, "platform string, sentiment_label string, "
                                     "ai_tags array<string>, language string, post_read boolean, "
                                     "bookmark boolean, post_text string")
    f = MentionFilter(platforms=("twitter",), any_tags=("pricing",), search="price")
    assert df.filter(f.column()).count() == 1
    assert df.filter(MentionFilter(sentiments=("neutral",)).column()).count() == 2
    views = spark.createDataFrame([("w", "v1", ["t1", "tX"]), ("w", "v2", [])],
                                  "workspace_id string, view_id string, topic_ids array<string>")
    topics = spark.createDataFrame([("w", "t1"), ("w", "t2")], "workspace_id string, topic_id string")
    got = sorted((r.view_id, r.topic_id) for r in visible_topics(views, topics).collect())
    assert got == [("v1", "t1"), ("v2", "t1"), ("v2", "t2")]


def test_keyed_json(spark):
    df = spark.createDataFrame([("p", "1", 5)], "page_id string, post_id string, n int")
    r = keyed_json(df, ["page_id", "post_id"]).collect()[0]
    assert r.key == "p_1" and '"n":5' in r.value
