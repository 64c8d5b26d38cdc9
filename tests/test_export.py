"""A flat export holds every series unchanged, one row per date."""

from __future__ import annotations

from reachlens.plans import export, facebook, instagram, requests
from reachlens.sources.tables import read_table


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_flatten_round_trip(spark, odd_dir):
    scope = requests.standard_scope()
    fb = facebook.fb_publishing(spark, read_table(spark, odd_dir, "fb_post_snapshots"), scope)
    ig = instagram.ig_audience_growth(spark, read_table(spark, odd_dir, "ig_account_insights"),
                                      scope)
    flat = export.flatten_series({"fb": fb, "ig": ig})
    assert flat.count() == scope.days
    assert flat.select("date").distinct().count() == scope.days
    assert _rows(export.unflatten(flat, "fb")) == _rows(fb)
    assert _rows(export.unflatten(flat, "ig")) == _rows(ig)


def test_flatten_job_has_one_row_per_day(spark, small_dir):
    flat = export.flatten_series_job(spark, small_dir)
    assert flat.count() == requests.standard_scope().days
