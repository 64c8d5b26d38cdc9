"""LinkedIn reports against brute-force Python on small built rows: latest
post fetches, the publication-and-creation range rule, weighted engagement
rates, first-fetch follower counts and demographics with ``Others``."""

from __future__ import annotations

from datetime import date, datetime

from reachlens.operators.scope import Scope
from reachlens.plans import linkedin

T = datetime
SCOPE = Scope(None, date(2024, 3, 1), date(2024, 3, 10), "UTC")


def _posts(spark):
    rows = [
        # p1: two fetches, the later one wins even though counters fall
        ("L", "p1", T(2024, 3, 2, 9), T(2024, 3, 2, 9), T(2024, 3, 3), 1, "images", ["#Ai", "ml"],
         5, 10, 1, 4, 100, 80, 0.16),
        ("L", "p1", T(2024, 3, 2, 9), T(2024, 3, 2, 9), T(2024, 3, 4), 1, "images", ["#Ai", "ml"],
         4, 9, 1, 4, 200, 150, 0.07),
        ("L", "p2", T(2024, 3, 4, 9), T(2024, 3, 4, 9), T(2024, 3, 5), 1, "VIDEOS", ["ai", "AI"],
         None, 3, 0, 1, 50, 40, 0.06),
        # created before the range: left out although published inside it
        ("L", "p3", T(2024, 2, 20, 9), T(2024, 3, 3, 9), T(2024, 3, 5), 1, "text", None,
         9, 9, 9, 9, 900, 900, 0.03),
        ("M", "q1", T(2024, 3, 9, 9), T(2024, 3, 9, 9), T(2024, 3, 9, 10), 1, "poll", [],
         1, 1, 1, 1, 0, 0, None),
    ]
    return spark.createDataFrame(rows, linkedin.LINKEDIN_POSTS)


def _insights(spark):
    rows = [
        ("L", T(2024, 3, 1), T(2024, 3, 1, 5), 1, 90, 10, 100, 7, 4, 3, 5,
         ["Senior:40", "Entry$30"], [], ["US:50"], ["Paris: FR:20", "bad"]),
        # a later back-fill of the same day: follower counts keep the first fetch
        ("L", T(2024, 3, 1), T(2024, 3, 1, 9), 2, 0, 0, 0, 8, 4, 4, 6,
         ["Senior:40"], [], ["US:60"], []),
        ("L", T(2024, 3, 3), T(2024, 3, 3, 5), 1, 95, 10, 105, 3, 1, 2, 2,
         [], [], [], []),
    ]
    return spark.createDataFrame(rows, linkedin.LINKEDIN_INSIGHTS)


def test_summary_and_mix(spark):
    got = {r.metric: r.current for r in
           linkedin.li_summary(_posts(spark), _insights(spark), SCOPE).collect()}
    assert got["posts"] == 3
    assert got["impressions"] == 250
    assert got["engagement"] == (4 + 9 + 1) + (0 + 3 + 0) + (1 + 1 + 1)
    assert abs(got["engagement_rate"] - round((0.07 * 200 + 0.06 * 50) / 250, 4)) < 1e-9
    assert got["page_views"] == 8 + 3
    assert got["followers"] == 105
    mix = {r.media_type: r for r in linkedin.li_media_mix(_posts(spark), SCOPE).collect()}
    assert set(mix) == {"text", "images", "videos", "link", "carousel", "total"}
    assert mix["images"].posts == 1 and mix["videos"].posts == 1 and mix["text"].posts == 0
    assert mix["total"].posts == 2


def test_growth_views_and_weekdays(spark):
    growth = {r.day: r for r in linkedin.li_audience_growth(_insights(spark), SCOPE).collect()}
    assert growth[date(2024, 3, 1)].total == 100
    assert growth[date(2024, 3, 2)].total == 100 and growth[date(2024, 3, 2)].total_change == 0
    assert growth[date(2024, 3, 3)].total_change == 5
    assert growth[date(2024, 3, 10)].last_total == 105
    views = {r.day: r for r in linkedin.li_page_views(_insights(spark), SCOPE).collect()}
    assert views[date(2024, 3, 1)].total == 8 and views[date(2024, 3, 10)].cumulative_total == 11
    days = {r.weekday: r.posts for r in linkedin.li_posts_by_weekday(_posts(spark), SCOPE).collect()}
    assert len(days) == 7 and sum(days.values()) == 3


def test_hashtags_count_each_post_once(spark):
    tags = {r.tag: r.posts for r in linkedin.li_hashtags(_posts(spark), SCOPE).collect()}
    assert tags == {"ai": 2, "ml": 1}
    top = linkedin.li_top_posts(_posts(spark), SCOPE, "impressions", 5, hashtags=["AI"]).collect()
    assert [r.post_id for r in top] == ["p1", "p2"]


def test_demographics_with_others(spark):
    got = {(r.category, r.name): r.followers
           for r in linkedin.li_demographics(_insights(spark), SCOPE).collect()}
    # latest page-day carrying each breakdown is the back-fill of Mar 1
    assert got[("seniority", "Senior")] == 40
    assert got[("country", "US")] == 60
    assert got[("city", "Paris: FR")] == 20
    assert ("city", "bad") not in got
    assert got[("city", "Others")] == 100 - 20
    # the back-fill carries no follower total, so nothing is left for Others
    assert ("seniority", "Others") not in got
