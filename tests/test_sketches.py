"""Sketch-based distinct counts stay within their error bound of exact counts."""

from __future__ import annotations

import pytest

from oracle import duck
from reachlens.plans import overview


def _within(approx: int, exact: int) -> bool:
    if exact >= 1000:
        return abs(approx - exact) <= 0.05 * exact
    return abs(approx - exact) <= 50


def test_monthly_distinct_posts_within_bound(spark, mid_dir):
    got = {(r.platform, r.month): (r.snapshots, r.approx_posts)
           for r in overview.approx_monthly_distinct_posts_job(spark, mid_dir).collect()}
    exact = duck(mid_dir).execute("""
        SELECT platform, month, count(*) AS n, count(DISTINCT id) AS d FROM (
          SELECT 'facebook' AS platform, post_id AS id,
                 CAST(date_trunc('month', timezone('UTC', created_time)) AS DATE) AS month FROM fb_post_snapshots
          UNION ALL
          SELECT 'instagram', media_id,
                 CAST(date_trunc('month', timezone('UTC', post_created_at)) AS DATE) FROM ig_post_snapshots)
        GROUP BY GROUPING SETS ((platform, month), (platform))""").fetchall()
    assert len(exact) == len(got)
    for platform, month, n, d in exact:
        snapshots, approx = got[(platform, month)]
        assert snapshots == n
        assert _within(approx, d), (platform, month, approx, d)


@pytest.mark.parametrize("scale", ["odd", "sf0.01"])
def test_topic_authors_within_bound(spark, scale):
    from reachlens.listening.reports import approx_topic_authors
    from reachlens.sources.tables import read_table
    from conftest import data_root
    folder = f"{data_root()}/{scale}"
    rows = approx_topic_authors(read_table(spark, folder, "stored_mentions")).collect()
    got = {(r.topic_id, r.month): (r.mentions, r.approx_authors) for r in rows}
    assert len(got) == len(rows)
    exact = duck(folder).execute("""
        SELECT topic_id, month, count(DISTINCT (platform, mention_id)) AS m,
               count(DISTINCT author_id) AS a FROM (
          SELECT *, CAST(date_trunc('month', timezone('UTC', posted_at)) AS DATE) AS month
          FROM stored_mentions)
        GROUP BY GROUPING SETS ((topic_id, month), (topic_id))
        HAVING month IS NOT NULL OR GROUPING(month) = 1""").fetchall()
    assert len(exact) == len(got)
    for topic, month, m, a in exact:
        mentions, approx = got[(topic, month)]
        assert mentions == m
        assert _within(approx, a), (topic, month, approx, a)
