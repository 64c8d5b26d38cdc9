"""Alerts equal a walk through all quarter-hours; stored alerts are never repeated. All mentions are made up."""

from __future__ import annotations

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from reachlens.listening.alerts import listening_alerts, read_alerts, store_alerts
from reachlens.listening.voices import share_of_voice, top_voices

START = dt.datetime(2024, 3, 1, tzinfo=dt.timezone.utc)
QUARTER = dt.timedelta(minutes=15)
SCHEMA = ("topic_id string, platform string, mention_id string, posted_at timestamp, updated_at timestamp, "
          "post_irrelevant boolean, author_id string, author_followers bigint, total_engagement bigint, "
          "sentiment_label string")


def mention(number, posted, topic="t1", author="a", followers=1, engagement=1, mood="neutral", updated=START,
            irrelevant=None, platform="x"):
    return (topic, platform, f"m{number}", posted, updated, irrelevant, author, followers, engagement, mood)


def test_alerts_equal_a_walk_through_all_checks(spark, scratch_dir):
    rng = random.Random(5)
    rows = []
    for number in range(260):
        burst = rng.choice([rng.uniform(0, 300), rng.uniform(200, 206), rng.uniform(280, 283)])
        posted = START + dt.timedelta(seconds=round(burst * 3600 / 300) * 300)  # many fall exactly on a check
        rows.append(mention(number, posted, mood=rng.choice(["Negative", "positive", None, "neutral"])))
    rows += [mention(900, None), mention(901, START, irrelevant=True), mention(902, START, topic="off")]
    stored = spark.createDataFrame(rows, SCHEMA)
    topics = spark.createDataFrame([("t1", True), ("off", False), ("quiet", True)], "topic_id string, is_active boolean")

    posted = [(r[3], (r[9] or "").lower() == "negative") for r in rows[:260]]
    expected, last = [], None
    for step in range(4 * 320):
        t = START + step * QUARTER

        def within(a, b):
            return [bad for p, bad in posted if t - dt.timedelta(hours=a) < p <= t - dt.timedelta(hours=b)]
        count, baseline, hour = len(within(6, 0)), len(within(174, 6)) / 28, within(1, 0)
        share = 100 * sum(hour) / len(hour) if hour else 0
        volume, negative = count >= 5 and count > baseline * 1.5, share > 30
        if (volume or negative) and (last is None or t - last > dt.timedelta(hours=1)):
            expected.append((t.replace(tzinfo=None), count, pytest.approx(baseline), pytest.approx(share), volume, negative))
            last = t
    alerts = listening_alerts(stored, topics)
    found = alerts.withColumn("alerted_at", F.date_format("alerted_at", "yyyy-MM-dd HH:mm")).orderBy("alerted_at").collect()
    assert {r.topic_id for r in found} == {"t1"}
    assert [tuple(r)[1:] for r in found] == [(f"{e[0]:%Y-%m-%d %H:%M}", *e[1:]) for e in expected]
    assert {r.volume for r in found} == {r.negative for r in found} == {True, False}

    path = f"{scratch_dir}/alerts"
    store_alerts(alerts.where(F.pmod(F.hash("alerted_at"), F.lit(3)) == 0), path)  # a run that broke off
    store_alerts(alerts, path)
    store_alerts(alerts, path)
    late = alerts.withColumn("alerted_at", F.col("alerted_at") + F.expr("INTERVAL 15 MINUTES"))
    store_alerts(late, path)
    assert sorted(read_alerts(spark, path).collect()) == sorted(alerts.collect())


def test_voices_use_the_latest_version_and_tell_platforms_apart(spark):
    later = START + dt.timedelta(days=1)
    rows = [mention(1, START, author="ann", followers=50, engagement=10, mood="positive"),
            mention(1, START, author="ann", followers=70, engagement=30, mood="POSITIVE", updated=later),
            mention(2, START, author="ann", followers=60, engagement=None, mood="negative"),
            mention(3, START, author="ann", followers=None, platform="y", engagement=10, mood="negative"),
            mention(4, START, author="", followers=900), mention(5, START, author=None, followers=900),
            mention(6, START, author="bob", followers=999, irrelevant=True),
            mention(7, START, author="bob", followers=999),
            mention(7, START - dt.timedelta(days=900), author="bob", followers=999, updated=later),
            mention(8, START, topic="t2", author="cat", followers=5, engagement=0)]
    stored = spark.createDataFrame(rows, SCHEMA)
    topics = spark.createDataFrame([("w", "t1"), ("w", "t2"), ("v", "none")], "workspace_id string, topic_id string")
    day = START.date()
    assert sorted(map(tuple, top_voices(stored, day, day).collect())) == [
        ("t1", 1, "x", "ann", 70, 2, 30), ("t1", 2, "y", "ann", 0, 1, 10), ("t2", 1, "x", "cat", 5, 1, 0)]
    found = {r.topic_id: tuple(r)[2:] for r in share_of_voice(stored, topics, day, day).collect()}
    assert found["t1"] == (5, pytest.approx(500 / 6), 2, 70, 42, 20.0, 40.0, 75.0)
    assert found["t2"] == (1, pytest.approx(100 / 6), 1, 5, 0, 0.0, 0.0, 50.0)
    assert found["none"] == (0, 0.0, 0, 0, 0, 0.0, 0.0, 50.0)
