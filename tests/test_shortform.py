"""TikTok and Twitter reports against brute-force Python on small built rows.

The rows include a counter that falls between fetches (peak counters keep the
maximum), null counters, an exact duplicate fetch, a post outside the range,
and a requested account with no data at all.
"""

from __future__ import annotations

from collections import defaultdict
from datetime import date, datetime, timedelta

import pytest

from reachlens.operators.scope import Scope
from reachlens.plans import shortform

T = datetime


def _tt_posts(spark):
    rows = [
        # account a: post p1 fetched three times, likes fall on the last fetch
        ("a", "p1", T(2024, 3, 2, 10), T(2024, 3, 2, 12), 1, "alpha", 10, 1, 1, 100, 12, 12.0),
        ("a", "p1", T(2024, 3, 2, 10), T(2024, 3, 3, 12), 2, "alpha", 30, 2, 1, 300, 33, 11.0),
        ("a", "p1", T(2024, 3, 2, 10), T(2024, 3, 4, 12), 3, "alpha2", 25, 4, 2, 350, 31, 8.9),
        # exact duplicate fetch
        ("a", "p2", T(2024, 3, 5, 23), T(2024, 3, 6, 1), 1, "alpha2", 5, None, 0, 50, 5, 10.0),
        ("a", "p2", T(2024, 3, 5, 23), T(2024, 3, 6, 1), 1, "alpha2", 5, None, 0, 50, 5, 10.0),
        ("a", "p3", T(2024, 2, 27, 8), T(2024, 2, 28, 8), 1, "alpha", 7, 7, 7, 70, 21, 30.0),
        # account b
        ("b", "q1", T(2024, 3, 10, 0), T(2024, 3, 10, 5), 1, "beta", None, 3, 2, 40, 5, 12.5),
        ("b", "q2", T(2024, 3, 20, 0), T(2024, 3, 21, 5), 1, "beta", 50, 5, 5, 500, 60, 12.0),
        # outside both periods
        ("b", "q3", T(2023, 1, 1, 0), T(2023, 1, 2, 0), 1, "beta", 99, 9, 9, 900, 117, 13.0),
    ]
    schema = ("tiktok_id string, post_id string, created_at timestamp, inserted_at timestamp, "
              "ingest_seq bigint, display_name string, like_count bigint, comments_count bigint, "
              "share_count bigint, view_count bigint, engagement_count bigint, "
              "engagement_rate double")
    return spark.createDataFrame(rows, schema), rows


def _tt_insights(spark):
    rows = [
        ("a", "r1", T(2024, 2, 29, 9), 1, 100, 10, 1000),
        ("a", "r2", T(2024, 3, 1, 9), 1, 110, 11, 1200),
        ("a", "r3", T(2024, 3, 3, 9), 1, 105, 11, 0),
        ("a", "r4", T(2024, 3, 5, 9), 1, 130, 12, 1500),
        ("b", "s1", T(2024, 3, 4, 9), 1, 50, 5, 100),
    ]
    schema = ("tiktok_id string, record_id string, inserted_at timestamp, ingest_seq bigint, "
              "total_follower_count bigint, total_following_count bigint, "
              "total_video_views bigint")
    return spark.createDataFrame(rows, schema), rows


def _peaks(rows, lo, hi):
    out = {}
    for r in rows:
        if not (lo <= r[2].date() <= hi):
            continue
        key = (r[0], r[1])
        cur = out.setdefault(key, {"created": r[2], "likes": None, "comments": None,
                                   "shares": None, "views": None, "eng": None})
        for name, v in zip(["likes", "comments", "shares", "views", "eng"], r[6:11]):
            if v is not None:
                cur[name] = v if cur[name] is None else max(cur[name], v)
    return out


SCOPE = Scope(("a", "b", "c"), date(2024, 3, 1), date(2024, 3, 31), "UTC")


def test_tiktok_summary(spark):
    posts, rows = _tt_posts(spark)
    ins, irows = _tt_insights(spark)
    got = {(r.tiktok_id, r.metric): (r.current, r.previous, r.change_pct)
           for r in shortform.tiktok_summary(posts, ins, SCOPE).collect()}
    cur = _peaks(rows, date(2024, 3, 1), date(2024, 3, 31))
    prev = _peaks(rows, date(2024, 2, 1), date(2024, 2, 29))
    for acc in ["a", "b", "c"]:
        for metric, field in [("total_likes", "likes"), ("total_video_views", "views"),
                              ("total_engagements", "eng")]:
            c = sum((v[field] or 0) for k, v in cur.items() if k[0] == acc)
            p = sum((v[field] or 0) for k, v in prev.items() if k[0] == acc)
            pct = round(100.0 * (c - p) / p, 2) if p else None
            assert got[(acc, metric)] == (c, p, pct)
        c = sum(1 for k in cur if k[0] == acc)
        assert got[(acc, "total_posts")][0] == c
        fc = max([r[4] for r in irows if r[0] == acc and r[2].month == 3], default=0)
        assert got[(acc, "total_follower_count")][0] == fc
    # the account without data still has every metric, all zero
    assert got[("c", "total_posts")] == (0, 0, None)


def test_tiktok_follower_trend_carries_and_clamps(spark):
    ins, _ = _tt_insights(spark)
    scope = Scope(("a",), date(2024, 3, 1), date(2024, 3, 6), "UTC")
    got = [(r.bucket, r.followers, r.followers_change, r.video_views)
           for r in shortform.tiktok_follower_trend(ins, scope, grain="day")
           .orderBy("bucket").collect()]
    # Feb 29 seeds the first change; Mar 3 falls (change clamped to 0) and
    # its zero views carry the previous value.
    assert got == [
        (date(2024, 3, 1), 110, 10, 1200),
        (date(2024, 3, 2), 110, 0, 1200),
        (date(2024, 3, 3), 105, 0, 1200),
        (date(2024, 3, 4), 105, 0, 1200),
        (date(2024, 3, 5), 130, 25, 1500),
        (date(2024, 3, 6), 130, 0, 1500),
    ]


def test_tiktok_publishing_and_engagement(spark):
    posts, rows = _tt_posts(spark)
    pub = shortform.tiktok_publishing(posts, SCOPE)
    assert pub.count() == 3 * 31
    cur = _peaks(rows, date(2024, 3, 1), date(2024, 3, 31))
    daily = defaultdict(lambda: [0, 0])
    for (acc, _), v in cur.items():
        daily[(acc, v["created"].date())][0] += 1
        daily[(acc, v["created"].date())][1] += v["views"] or 0
    for r in pub.filter("posts > 0").collect():
        assert daily[(r.tiktok_id, r.bucket)] == [r.posts, r.views]
    assert sum(v[0] for v in daily.values()) == pub.agg({"posts": "sum"}).first()[0]
    trend = shortform.tiktok_engagement_trend(posts, SCOPE, grain="day")
    last = {r.tiktok_id: r for r in trend.filter(trend.bucket == date(2024, 3, 31)).collect()}
    for acc in ["a", "b"]:
        likes = sum((v["likes"] or 0) for k, v in cur.items() if k[0] == acc)
        assert last[acc].cumulative_likes == likes
    assert last["c"].cumulative_engagement == 0


def test_tiktok_top_least_and_table(spark):
    posts, rows = _tt_posts(spark)
    ins, _ = _tt_insights(spark)
    cur = _peaks(rows, date(2024, 3, 1), date(2024, 3, 31))
    order = sorted(cur.items(), key=lambda kv: (-(kv[1]["eng"] or 0), kv[0][1]))
    got = shortform.tiktok_top_and_least(posts, ins, SCOPE, k=2).collect()
    top = [r.post_id for r in sorted(got, key=lambda r: r.rank) if r.category == "top_posts"]
    assert top == [k[1] for k, _ in order[:2]]
    least = [r for r in got if r.category == "least_posts"]
    assert len(least) == 2
    assert {r.tiktok_id: r.total_follower_count for r in got}.get("a") == 130
    page = shortform.tiktok_post_table(posts, ins, SCOPE, "likes_count", page=1, size=2).collect()
    assert [r.likes_count for r in page] == sorted([v["likes"] or 0 for v in cur.values()],
                                                   reverse=True)[:2]
    assert page[0].total_rows == len(cur)
    counts = defaultdict(int)
    for k in cur:
        counts[k[0]] += 1
    assert all(r.account_posts == counts[r.tiktok_id] for r in page)


def _tweets(spark):
    rows = [
        ("x", "t1", T(2024, 3, 1, 12), T(2024, 3, 1, 13), 1, "ex", 100, 1, 2, 3, 0, 0, 6),
        ("x", "t1", T(2024, 3, 1, 12), T(2024, 3, 2, 13), 2, "ex", 90, 2, 2, 5, 1, 0, 10),
        ("x", "t2", T(2024, 3, 3, 12), T(2024, 3, 3, 13), 1, "ex", None, 0, 0, 1, 0, 0, 1),
        ("y", "u1", T(2024, 2, 20, 12), T(2024, 2, 21, 13), 1, "why", 40, 4, 4, 4, 0, 0, 12),
    ]
    schema = ("twitter_id string, tweet_id string, tweeted_at timestamp, saving_time timestamp, "
              "ingest_seq bigint, name string, impression_count bigint, retweet_count bigint, "
              "reply_count bigint, like_count bigint, bookmark_count bigint, quote_count bigint, "
              "total_engagement bigint")
    return spark.createDataFrame(rows, schema)


def _profiles(spark):
    rows = [
        ("x", "r1", T(2024, 3, 1, 8), 1, "ex", 10, 5, 100, 1),
        ("x", "r1", T(2024, 3, 1, 20), 2, "ex", 12, 5, 101, 1),
        ("x", "r2", T(2024, 3, 3, 8), 1, "ex", 11, 7, 102, 1),
        ("y", "s1", T(2024, 2, 25, 8), 1, "why", 50, 1, 9, 0),
    ]
    schema = ("twitter_id string, record_id string, saving_time timestamp, ingest_seq bigint, "
              "name string, followers_count bigint, following_count bigint, tweet_count bigint, "
              "listed_count bigint")
    return spark.createDataFrame(rows, schema)


def test_twitter_reports(spark):
    scope = Scope(None, date(2024, 3, 1), date(2024, 3, 4), "UTC")
    summary = {(r.twitter_id, r.metric): (r.current, r.previous)
               for r in shortform.twitter_summary(_tweets(spark), _profiles(spark), scope).collect()}
    assert summary[("x", "impression_count")] == (100, 0)
    assert summary[("x", "like_count")] == (6, 0)
    assert summary[("x", "posts_tweet_count")] == (2, 0)
    assert summary[("x", "followers_count")] == (11, 0)
    trend = {r.bucket: (r.followers, r.followers_change, r.following_change)
             for r in shortform.twitter_follower_trend(_profiles(spark), scope).collect()
             if r.twitter_id == "x"}
    assert trend == {date(2024, 3, 1): (12, 0, 0), date(2024, 3, 2): (12, 0, 0),
                     date(2024, 3, 3): (11, 0, 2), date(2024, 3, 4): (11, 0, 0)}
    eng = shortform.twitter_engagement_trend(_tweets(spark), scope)
    assert eng.count() == 4
    assert eng.agg({"tweet_count": "sum"}).first()[0] == 2
    ranked = shortform.twitter_ranked_tweets(_tweets(spark), scope, "impression_count", k=5,
                                             ascending=True).collect()
    assert [r.tweet_id for r in ranked] == ["t2", "t1"]


def test_twitter_credits(spark):
    jobs = spark.createDataFrame(
        [("w1", "x", T(2024, 3, 1, 1), 3), ("w1", "x", T(2024, 3, 2, 1), None),
         ("w2", "x", T(2024, 3, 2, 1), 4), ("w1", "x", T(2024, 4, 2, 1), 100)],
        shortform.TWITTER_JOBS)
    got = {(r.workspace_id, r.platform_id): r.credits_used
           for r in shortform.twitter_credits_used(jobs, Scope(("x",), date(2024, 3, 1),
                                                               date(2024, 3, 31))).collect()}
    assert got == {("w1", "x"): 3, ("w2", "x"): 4}


def test_account_day_snapshots(spark):
    posts, rows = _tt_posts(spark)
    ins, irows = _tt_insights(spark)
    got = {(r.account_id, r.day): r for r in shortform.tiktok_account_days(ins, posts).collect()}
    assert len(got) == len({(r[0], r[2].date()) for r in irows})
    peaks = _peaks(rows, date(2000, 1, 1), date(2100, 1, 1))
    for (acc, day), r in got.items():
        upto = [v for k, v in peaks.items() if k[0] == acc and v["created"].date() <= day]
        assert r.posts == len(upto)
        assert r.views == sum(v["views"] or 0 for v in upto)
        latest = max((x for x in irows if x[0] == acc and x[2].date() == day), key=lambda x: x[2])
        assert r.followers == latest[4]


def test_bundle_keeps_nulls(spark):
    df = spark.createDataFrame([("a", None)], "k string, v bigint")
    row = shortform.bundle({"r": (df, "k")}).first()
    assert row.report == "r" and row.account_id == "a" and '"v":null' in row.row


@pytest.mark.parametrize("grain", ["week", "month"])
def test_trend_grains_cover_range(spark, grain):
    posts, _ = _tt_posts(spark)
    out = shortform.tiktok_engagement_trend(posts, SCOPE, grain=grain)
    buckets = sorted({r.bucket for r in out.collect()})
    assert buckets[0] <= SCOPE.start and buckets[-1] <= SCOPE.end
    assert buckets[-1] + timedelta(days=31 if grain == "month" else 7) > SCOPE.end
