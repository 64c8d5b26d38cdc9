"""Parsers of platform payloads on payloads that the tests make up."""

from __future__ import annotations

import json
from datetime import date
from reachlens.sources import (competitor_payloads, linkedin_payloads, listing_payloads, pinterest_payloads,
                               tiktok_payloads, twitter_payloads, youtube_payloads)


def _payloads(spark, key: str, *rows):
    return spark.createDataFrame([(name, json.dumps(body)) for name, body in rows], f"{key} string, payload string")


def _utc(rows):
    return sorted(tuple(r) for r in rows.collect())


def test_traffic_values_follow_their_headers(spark):
    names = ["day", "insightTrafficSourceType", "views", "estimatedMinutesWatched"]
    rows = [["2024-03-01", "SUBSCRIBER", 5, 7], ["2024-03-01", "yt_search", "3", 2], ["2024-03-01", "YT_SEARCH", 1, None],
            ["2024-03-02", "NEW_SOURCE", 9, 9], ["no day", "PAID", 1, 1]]

    def body(order):
        return {"columnHeaders": [{"name": names[i]} for i in order], "rows": [[row[i] for i in order] for row in rows]}
    got = youtube_payloads.parse_traffic(_payloads(spark, "channel_id", ("a", body([0, 1, 2, 3])), ("b", body([3, 1, 0, 2])),
                                                   ("c", {"columnHeaders": [{"name": "day"}], "rows": [["2024-03-01"]]})))
    found = {(r.channel_id, r.day.day): (r.subscriber_views, r.yt_search_views, r.subscriber_minutes, r.other_minutes)
             for r in got.collect()}
    assert found == {("a", 1): (5, 4, 7, 2), ("b", 1): (5, 4, 7, 2), ("a", 2): (0, 0, 0, 0), ("b", 2): (0, 0, 0, 0),
                     ("c", 1): (0, 0, 0, 0)}


def test_durations_tell_shorts_from_videos(spark):
    durations = {"PT1M": (60, "short"), "PT1M1S": (61, "video"), "PT1H5S": (3605, "video"), "P1DT1S": (86401, "video"),
                 "PT0S": (0, "video"), "soon": (0, "video"), None: (0, "video")}
    got = youtube_payloads.parse_videos(_payloads(spark, "key", *[
        ("", {"id": str(duration), "contentDetails": {"duration": duration}}) for duration in durations]))
    assert {r.video_id: (r.duration_seconds, r.media_type) for r in got.collect()} == {str(k): v for k, v in durations.items()}


def test_days_still_processing_give_no_row(spark):
    def body(state):
        return {"all": {"daily_metrics": [
            {"date": "2024-03-01", "data_status": state, "metrics": {"IMPRESSION": 8, "PIN_CLICK": 1, "CLICKTHROUGH": 1}},
            {"date": "2024-02-01", "data_status": "BEFORE_PIN_CREATED", "metrics": {}}]}}
    assert pinterest_payloads.parse_pin_days(_payloads(spark, "pin_id", ("p", body("PROCESSING")))).count() == 0
    got = pinterest_payloads.parse_pin_days(_payloads(spark, "pin_id", ("p", body("READY")), ("q", {"all": None})))
    assert _utc(got) == [("p", date(2024, 3, 1), 8, 1, 0, 0, 2, 0.25)]


def test_hashtag_markup_becomes_plain_text(spark):
    text = r"{hashtag|\#|One} {hashtag|\#|two_2}, {hashtag|\#|} {hashtag|#|three} $1 \# #café ##x {one}"
    got, empty = linkedin_payloads.parse_posts(_payloads(
        spark, "key", ("", {"id": "urn:li:share:77", "publishedAt": 1709251200999, "commentary": text}),
        ("", {"id": "78"}))).orderBy("post_id").collect()
    assert got.title == r"#One #two_2, {hashtag|\#|} {hashtag|#|three} $1 \# #café ##x {one}"
    assert (got.post_id, got.hashtags) == ("77", ["One", "two_2", "caf", "x"])
    assert (empty.title, empty.hashtags, empty.published_at) == ("", [], None)


def test_a_day_of_one_series_gives_a_row(spark):
    def series(field="count", **days):
        return {"elements": [{"dateRange": {"start": {"year": 2024, "month": 3, "day": int(day[1:])}}, field: n}
                             for day, n in days.items()]}
    body = {"impressionData": series(d1=4, d2=5), "reactionData": series(d2=1), "followerData": series("memberFollowersCount", d3=2),
            "totalFollowerData": {"elements": [{"memberFollowersCount": 90}]}}
    got = linkedin_payloads.parse_profile_days(_payloads(spark, "linkedin_id", ("a", body), ("b", {"commentData": {"elements": []}})))
    assert [(r[1].day, *r[2:]) for r in _utc(got)] == [(1, 4, 0, 0, 0, 0, 90), (2, 5, 1, 0, 0, 0, 90), (3, 0, 0, 0, 0, 2, 90)]


def test_unknown_audience_codes_survive(spark):
    counts = spark.createDataFrame([("p", "city", "1", 5, 1), ("p", "city", "2", 3, 0), ("p", "city", "9", 2, 2),
                                    ("p", "country", "1", 7, 0)], "page_id string, kind string, code string, organic long, paid long")
    names = spark.createDataFrame([("city", "1", "Here"), ("city", "1", "Here"), ("city", "2", "Here")],
                                  "kind string, code string, name string")
    assert _utc(linkedin_payloads.resolve_audience(counts, names)) == [
        ("p", "city", "9", 4, 2), ("p", "city", "Here", 9, 1), ("p", "country", "1", 7, 0)]


def test_carousels_join_their_urls_and_undated_posts_go(spark):
    media = [{"id": "1", "timestamp": "2024-03-01T05:00:00+0200", "media_type": "CAROUSEL_ALBUM", "like_count": 2, "media_url": "x",
              "children": {"data": [{"media_url": "a"}, {"media_url": ""}, {}, {"media_url": "c"}]}},
             {"id": "2", "timestamp": "n/a"}, {"id": "3", "timestamp": "2024-03-01T00:00:00+0000", "media_type": "IMAGE"}]
    got = competitor_payloads.parse_ig_competitors(_payloads(spark, "instagram_id", ("i", {"media": media}), ("j", {})))
    assert [(r[1], r[3], r[4]) for r in _utc(got)] == [("1", "a,c", 2), ("3", "", 0)]
    assert got.where("created_at = timestamp'2024-03-01 03:00:00'").count() == 1


def test_the_first_known_reference_decides_the_kind_of_tweet(spark):
    kinds = {"tweet": [{"type": "other"}], "reply": [{"type": "other"}, {"type": "Replied_To"}, {"type": "quoted"}],
             "quote": [{"type": "QUOTED"}], "retweet": [{"type": None}, {"type": "retweeted"}]}
    rows = [("", {"id": kind, "referenced_tweets": found, "entities": {"hashtags": [{"tag": "A"}, {"tag": ""}, {"tag": "a"}]},
                  "public_metrics": {"like_count": 1, "reply_count": "2"}}) for kind, found in kinds.items()]
    got = twitter_payloads.parse_tweets(_payloads(spark, "key", *rows, ("", {"id": ""}), ("", {"text": "no id"}))).collect()
    assert {r.tweet_id: r.tweet_type for r in got} == {kind: kind for kind in kinds}
    assert {(tuple(r.hashtags), r.total_engagement) for r in got} == {(("A", "a"), 3)}


def test_tiktok_hashtags_come_from_the_title_without_a_description(spark):
    bodies = [{"id": "1", "video_description": "x#no #Yes ##two # \n#Yes", "title": "#t", "view_count": 4, "like_count": 1},
              {"id": "2", "video_description": "", "title": "#t u"}, {"id": "3"}]
    got = _utc(tiktok_payloads.parse_videos(_payloads(spark, "key", *[("", body) for body in bodies])).drop("created_at"))
    assert [(r[2], r[5]) for r in got] == [(["Yes", "#two", "Yes"], 0.25), (["t"], 0.0), ([], 0.0)]


def test_listing_series_meet_on_their_dates(spark):
    def series(metric, **days):
        return {"dailyMetric": metric, "timeSeries": {"datedValues": [
            {"date": {"year": 2024, "month": 3, "day": int(day[1:])}, **({} if n is None else {"value": n})} for day, n in days.items()]}}
    body = {"multiDailyMetricTimeSeries": [{"dailyMetricTimeSeries": [series("CALL_CLICKS", d1="3", d2=None)]},
                                           {"dailyMetricTimeSeries": [series("WEBSITE_CLICKS", d2="-4", d3="1.5"), series("NEW", d4="1")]}]}
    got = listing_payloads.parse_daily_metrics(_payloads(spark, "gmb_id", ("g", body)))
    assert [(r.day.day, r.call_clicks, r.website_clicks) for r in got.orderBy("day").collect()] == [(1, 3, 0), (2, 0, 0), (3, 0, 0), (4, 0, 0)]
