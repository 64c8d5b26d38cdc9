"""Pinterest reports, YouTube sharing and subscribers on small built rows."""

from __future__ import annotations

from datetime import date, datetime as T

from reachlens.operators.scope import Scope
from reachlens.plans import pinterest, youtube

SCOPE = Scope(None, date(2024, 3, 4), date(2024, 3, 6), "UTC")  # the period before: 2 and 3 March
FIGURES = ["impression", "pin_clicks", "outbound_click", "saves", "engagement", "video_start", "video_10s_view",
           "video_avg_watch_time", "follower_count"]
SCHEMA = ("record string, user_id string, board_id string, pin_id string, day date, created_at timestamp, "
          "inserted_at timestamp, ingest_seq bigint, title string, name string, is_owner boolean, "
          + ", ".join(f"{name} bigint" for name in FIGURES))


def _snapshots(spark):
    rows = []

    def row(record, day, fetched, user="", board="", pin="", title=None, name=None, own=None, **figures):
        rows.append((record, user, board, pin, day.date(), day, fetched, len(rows), title, name, own,
                     *[figures.get(figure) for figure in FIGURES]))
    row("pin", T(2024, 3, 4), T(2024, 3, 5), "u", "old", "p1", "a", own=True)
    row("pin", T(2024, 3, 4), T(2024, 3, 6), "u", "b1", "p1", "a", own=True)  # the pin moved to another board
    row("pin", T(2024, 3, 4), T(2024, 3, 6), "u", "b1", "p2", own=False)
    row("pin", T(2024, 3, 7), T(2024, 3, 8), "u", "b1", "p3", own=True)
    row("pin_day", T(2024, 3, 5), T(2024, 3, 6), pin="p1", impression=9, saves=1, video_avg_watch_time=4)
    row("pin_day", T(2024, 3, 5), T(2024, 3, 7), pin="p1", impression=5, saves=2, video_avg_watch_time=0)
    row("pin_day", T(2024, 6, 1), T(2024, 6, 2), pin="p1", impression=100, video_avg_watch_time=6)  # after the range
    row("pin_day", T(2024, 3, 3), T(2024, 3, 4), pin="p2", impression=7)
    row("user_day", T(2024, 3, 4), T(2024, 3, 5), "u", impression=3, engagement=1)
    row("user_day", T(2024, 3, 6), T(2024, 3, 7), "u", impression=4, engagement=None)
    row("user", T(2024, 2, 1), T(2024, 2, 1), "u", follower_count=10)
    row("user", T(2024, 3, 5), T(2024, 3, 5, 8), "u", follower_count=0)
    row("user", T(2024, 3, 5), T(2024, 3, 5, 9), "u", follower_count=12)
    row("user", T(2024, 3, 5), T(2024, 3, 5, 10), "u", follower_count=15)
    row("board", T(2024, 3, 5), T(2024, 3, 5), board="b1", name="Garden", follower_count=2)
    row("board", T(2024, 3, 9), T(2024, 3, 9), board="b1", name="garden", follower_count=3)
    return spark.createDataFrame(rows + rows[:3], SCHEMA)


def test_results_after_the_range_count_for_pins_created_in_it(spark):
    got, = pinterest.pinterest_cohorts(_snapshots(spark), SCOPE).collect()
    # the newest versions of the days of p1 have watch times of 0 and 6, that of p2 has none
    assert tuple(got) == ("b1", date(2024, 3, 4), 2, 112, 0, 0, 2, 0, 0, 0, 3.0)


def test_summary_takes_the_largest_figures_of_a_day(spark):
    got = {(r.scope, r.id, r.period): tuple(r)[3:] for r in pinterest.pinterest_summary(_snapshots(spark), SCOPE).collect()}
    assert got == {("user", "u", "current"): (15, 7, 0, 0, 0, 1), ("user", "u", "previous"): (15, 0, 0, 0, 0, 0),
                   ("board", "b1", "current"): (2, 9, 0, 0, 2, 0), ("board", "b1", "previous"): (0, 7, 0, 0, 0, 0)}


def test_followers_are_carried_from_before_the_range(spark):
    days = pinterest.pinterest_trend(_snapshots(spark), SCOPE).orderBy("bucket").collect()
    assert [(r.followers, r.change, r.impressions_total) for r in days] == [(10, 0, 3), (12, 2, 3), (12, 0, 7)]
    month, = pinterest.pinterest_trend(_snapshots(spark), SCOPE, "month").collect()
    assert (month.bucket, month.followers, month.change, month.engagement_total) == (date(2024, 3, 1), 12, 0, 1)


def test_only_own_pins_are_ranked_under_their_newest_board_name(spark):
    got = pinterest.pinterest_ranked_pins(_snapshots(spark), SCOPE).collect()
    assert sorted(tuple(r)[:5] for r in got) == [("least", 1, "p1", "garden", "a"), ("top", 1, "p1", "garden", "a")]
    assert got[0].value == 109


def test_services_missing_from_the_last_fetch_have_no_shares(spark):
    shares = [("c", "x", 4, 50), ("c", "y", 4, 9), ("c", "y", 6, 8), ("c", "y", 6, 6), ("d", "z", 5, 2)]
    rows = [(channel, "", service, "share", date(2024, 3, day), T(2024, 3, day), seq, None, n)
            for seq, (channel, service, day, n) in enumerate(shares)]
    rows += [("c", source, "", "traffic", date(2024, 3, 5), T(2024, 3, 6), 9, views, None)
             for source, views in (("A", 0), ("SHORTS", 9))]
    snapshots = spark.createDataFrame(rows, "channel_id string, source string, service string, record string, day date, "
                                            "inserted_at timestamp, ingest_seq bigint, views bigint, shares bigint")
    got = youtube.youtube_traffic_sources(snapshots, SCOPE).collect()
    assert sorted(map(tuple, got)) == [("sharing", "y", 6, 75.0), ("sharing", "z", 2, 25.0)]
