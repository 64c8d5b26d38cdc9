"""YouTube and business listing reports on small built rows."""

from __future__ import annotations

from datetime import date, datetime as T

from reachlens.operators.scope import Scope
from reachlens.plans import listings, youtube

SCOPE = Scope(None, date(2024, 3, 4), date(2024, 3, 6), "UTC")  # the period before: 2 and 3 March

CHANNELS = ("channel_id string, source string, record string, day date, inserted_at timestamp, "
            "ingest_seq bigint, subscriber_count bigint, views bigint, likes bigint, dislikes bigint, "
            "comments bigint, shares bigint, estimated_minutes_watched bigint, "
            "average_view_duration bigint, minutes_watched bigint")
VIDEOS = ("video_id string, channel_id string, published_at timestamp, inserted_at timestamp, "
          "title string, media_type string, ingest_seq bigint, views bigint, likes bigint, "
          "dislikes bigint, comments bigint, shares bigint")


def _videos(spark):
    return spark.createDataFrame([
        ("v1", "c", T(2024, 3, 4, 1), T(2024, 3, 5), "old", "video", 1, 99, 1, 0, 0, 0),
        ("v1", "c", T(2024, 3, 4, 1), T(2024, 3, 6), "new", "video", 2, 10, 1, 1, None, 1),
        ("v2", "c", T(2024, 3, 6, 23), T(2024, 3, 6), None, "short", 3, 10, 0, 0, 0, 0),
        ("v3", "c", T(2024, 3, 3), T(2024, 3, 6), "before", "video", 4, 500, 0, 0, 0, 0)], VIDEOS)


def _channels(spark):
    none = [None] * 5
    return spark.createDataFrame([
        ("c", "", "activity", date(2024, 3, 4), T(2024, 3, 5), 1, None, 50, 1, 1, 1, 1, 9, 30, None),
        ("c", "", "activity", date(2024, 3, 4), T(2024, 3, 6), 2, None, 60, 2, None, 1, 1, 9, 40, None),
        ("c", "", "activity", date(2024, 3, 3), T(2024, 3, 4), 3, None, 40, 0, 0, 0, 0, 3, None, None),
        ("c", "", "channel", date(2024, 3, 5), T(2024, 3, 5), 4, 7, None, *none, None, None),
        ("c", "", "channel", date(2024, 3, 6), T(2024, 3, 6), 5, 0, None, *none, None, None),
        ("c", "SUBSCRIBER", "traffic", date(2024, 3, 4), T(2024, 3, 5), 6, None, 5, *none, None, 2),
        ("c", "SHORTS", "traffic", date(2024, 3, 6), T(2024, 3, 6), 7, None, 8, *none, None, 1)], CHANNELS)


def test_youtube_summary_compares_periods(spark):
    got = {r.metric: (r.current, r.previous, r.change_pct)
           for r in youtube.youtube_summary(_channels(spark), _videos(spark), SCOPE).collect()}
    assert got == {
        "watch_minutes": (9, 3, 200), "views": (60, 40, 50), "likes": (2, 0, 0), "dislikes": (0, 0, 0),
        "comments": (1, 0, 0), "shares": (1, 0, 0), "engagement": (4, 0, 0),
        "avg_view_duration": (40, 0, 0), "subscribers": (7, 0, 0), "videos": (2, 1, 100)}


def test_youtube_rankings_break_ties_by_age(spark):
    got = youtube.youtube_ranked_videos(_videos(spark), SCOPE).collect()
    assert [(r["list"], r["rank"], r.video_id, r.title, r.engagement) for r in got] == [
        ("top", 1, "v1", "new", 3), ("top", 2, "v2", None, 0),
        ("least", 1, "v1", "new", 3), ("least", 2, "v2", None, 0)]


def test_youtube_views_trend_fills_days_and_months(spark):
    days = youtube.youtube_views_trend(_channels(spark), SCOPE).orderBy("bucket").collect()
    assert [tuple(r)[2:] for r in days] == [(5, 0, 5, 2, 0, 2), (0, 0, 5, 0, 0, 2), (0, 8, 13, 0, 1, 3)]
    month, = youtube.youtube_views_trend(_channels(spark), SCOPE, "month").collect()
    assert tuple(month) == ("c", date(2024, 3, 1), 5, 8, 13, 2, 1, 3)


def test_listing_reports(spark):
    numbers = [*listings.SEARCH, *listings.MAPS, "website_clicks", "call_clicks",
               "business_direction_requests", *listings.OTHER_ACTIONS, "impressions_value",
               "impressions_threshold", "star_rating"]
    schema = ("gmb_id string, item_id string, keyword string, record string, day date, "
              "created_at timestamp, inserted_at timestamp, ingest_seq bigint, comment string, "
              + ", ".join(f"{n} bigint" for n in numbers))

    def row(record, day, seq, item="", keyword="", comment=None, **values):
        at = T(2024, 3, day)
        return ("g", item, keyword, record, at.date(), at, T(2024, 3, 9), seq, comment,
                *[values.get(n) for n in numbers])
    # Made-up reviews, keywords and metrics; the second version of a row replaces the first.
    rows = spark.createDataFrame([
        row("metrics", 4, 1, call_clicks=9), row("metrics", 4, 2, call_clicks=1, **{listings.MAPS[0]: 3}),
        row("metrics", 2, 3, **{listings.SEARCH[1]: 5}), row("post", 5, 4, "p"),
        row("review", 5, 5, "r1", star_rating=1), row("review", 5, 6, "r1", comment="better", star_rating=4),
        row("review", 5, 7, "r0", star_rating=0), row("keyword", 4, 8, keyword="b", impressions_value=2),
        row("keyword", 4, 9, keyword="a", impressions_value=2),
        row("keyword", 4, 10, keyword="c", impressions_threshold=15)], schema)
    got = {r.period: tuple(r)[1:] for r in listings.gmb_summary(spark, rows, SCOPE).collect()}
    assert got == {"current": (3, 0, 3, 0, 1, 0, 0, 2, 2.0, 1), "previous": (5, 5, 0, 0, 0, 0, 0, 0, 0.0, 0)}
    top = listings.gmb_top_keywords(rows, SCOPE).collect()
    assert [tuple(r)[:4] for r in top] == [(1, "a", 2, 0), (2, "b", 2, 0), (3, "c", 0, 15)]
    reviews, = listings.gmb_review_summary(rows, SCOPE).collect()
    assert tuple(reviews) == ("g", 2, 2.0, 0, 0, 0, 1, 0, "r1", "better")
