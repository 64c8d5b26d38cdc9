"""Jobs that write tables: appends, compaction, rollup refresh, follower
fill, CSV export and bulk mark-read."""

from __future__ import annotations

import datetime as dt

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from reachlens.listening import reports as R
from reachlens.plans import competitors, maintenance, overview, requests
from reachlens.sources import files
from reachlens.sources.tables import read_table


def _multiset(df, cols):
    return sorted(tuple(r) for r in df.select(*cols).collect())


def test_append_is_idempotent_and_sorted(spark, mid_dir, scratch_dir):
    snaps = read_table(spark, mid_dir, "fb_post_snapshots")
    first = snaps.filter(F.col("ingest_seq") % 2 == 0)
    second = snaps.filter(F.col("ingest_seq") % 2 == 1)
    root = f"{scratch_dir}/posts"
    maintenance.append_batch(spark, first, root, 1)
    maintenance.append_batch(spark, second, root, 2)
    maintenance.append_batch(spark, second, root, 2)
    back = maintenance.read_months(spark, root)
    cols = ["ingest_seq", "page_id", "post_id", "saving_time"]
    assert _multiset(back, cols) == _multiset(snaps, cols)
    month_of = back.filter(F.col("month") != F.trunc(F.to_date("created_time"), "month")).count()
    assert month_of == 0
    one_file = next(p for p in pq.ParquetDataset(f"{root}/data").files)
    keys = pq.read_table(one_file, columns=["page_id", "post_id", "saving_time"]).to_pylist()
    as_tuples = [(k["page_id"], k["post_id"], k["saving_time"]) for k in keys]
    assert as_tuples == sorted(as_tuples)


def test_compaction_keeps_latest_and_is_repeatable(spark, mid_dir, scratch_dir):
    snaps = read_table(spark, mid_dir, "fb_post_snapshots")
    root = f"{scratch_dir}/posts"
    maintenance.append_batch(spark, snaps, root, 1)
    months = maintenance.standing_months()
    maintenance.compact_months(spark, root, months)
    want = maintenance.compacted(snaps, months)
    cols = ["page_id", "post_id", "saving_time", "ingest_seq", "like", "message"]
    assert _multiset(maintenance.read_months(spark, root), cols) == _multiset(want, cols)
    maintenance.compact_months(spark, root, months)
    assert _multiset(maintenance.read_months(spark, root), cols) == _multiset(want, cols)


def test_readers_see_a_month_before_or_after_its_compaction(spark, small_dir, scratch_dir, monkeypatch):
    snaps = read_table(spark, small_dir, "fb_post_snapshots")
    root = f"{scratch_dir}/posts"
    maintenance.append_batch(spark, snaps, root, 1)
    rows, before = snaps.count(), maintenance.read_months(spark, root)
    after = maintenance.compacted(snaps, maintenance.standing_months()).count()
    seen = []
    create = files.create

    def watched(session, path, text):  # look at the table just before and after it changes
        seen.append(maintenance.read_months(spark, root).count())
        if len(seen) == 1:  # another batch arrives while the months are compacted
            maintenance.append_batch(spark, snaps.limit(3), root, 2)
        done = create(session, path, text)
        seen.append(maintenance.read_months(spark, root).count())
        return done
    monkeypatch.setattr(files, "create", watched)
    maintenance.compact_months(spark, root, maintenance.standing_months())
    monkeypatch.undo()
    assert set(seen) == {rows, rows + 3, after + 3} and seen[-1] == after + 3
    assert before.count() == rows  # its files are still there
    maintenance.append_batch(spark, snaps, root, 1)  # sent again after its rows were compacted
    assert maintenance.read_months(spark, root).count() == after + 3


def test_post_rollup_refresh_touches_only_new_dates(spark, mid_dir, scratch_dir):
    fb = read_table(spark, mid_dir, "fb_post_snapshots")
    ig = read_table(spark, mid_dir, "ig_post_snapshots")
    path = f"{scratch_dir}/rollup"
    old_fb = fb.filter(F.col("saving_time") < F.lit("2024-09-01").cast("timestamp"))
    old_ig = ig.filter(F.col("stored_event_at") < F.lit("2024-09-01").cast("timestamp"))
    overview.write_dated(overview.daily_post_rollup(old_fb, old_ig), path)
    new_fb = fb.subtract(old_fb)
    new_ig = ig.subtract(old_ig)
    overview.refresh_post_rollup(fb, ig, new_fb, new_ig, path)
    got = spark.read.parquet(path)
    want = overview.daily_post_rollup(fb, ig)
    cols = ["date", "platform", "account_id", "posts", "engagement", "impressions", "reach"]
    assert _multiset(got, cols) == _multiset(want, cols)


def test_follower_rollup_refresh(spark, mid_dir, scratch_dir):
    fbi = read_table(spark, mid_dir, "fb_page_insights")
    igi = read_table(spark, mid_dir, "ig_account_insights")
    path = f"{scratch_dir}/followers"
    cut = F.lit("2024-06-01").cast("timestamp")
    overview.write_dated(overview.daily_follower_rollup(fbi.filter(F.col("saving_time") < cut),
                                                        igi.filter(F.col("stored_event_at") < cut)),
                         path)
    overview.refresh_follower_rollup(fbi.filter(F.col("saving_time") >= cut),
                                     igi.filter(F.col("stored_event_at") >= cut), fbi, igi, path)
    cols = ["date", "platform", "account_id", "followers", "updated_at"]
    assert _multiset(spark.read.parquet(path), cols) == _multiset(
        overview.daily_follower_rollup(fbi, igi), cols)


def test_synthetic_followers_append_once(spark, mid_dir, scratch_dir):
    profiles = f"{mid_dir}/competitor_profiles.parquet"
    target = f"{scratch_dir}/synthetic"
    first = competitors.append_synthetic_followers(spark, profiles, target)
    assert first > 0
    assert competitors.append_synthetic_followers(spark, profiles, target) == 0
    stored = spark.read.parquet(target)
    want = competitors.fill_competitor_followers(read_table(spark, mid_dir, "competitor_profiles"))
    assert stored.count() == want.filter("synthetic").count()


def test_interpolation_example(spark):
    rows = [("p", dt.datetime(2024, 1, 1, 9), 1, 100), ("p", dt.datetime(2024, 1, 4, 9), 2, 110),
            ("q", dt.datetime(2024, 1, 1, 9), 3, 110), ("q", dt.datetime(2024, 1, 4, 9), 4, 100),
            ("q", dt.datetime(2024, 1, 2, 9), 5, 0)]
    profiles = spark.createDataFrame(rows, "page_id string, inserted_at timestamp, "
                                           "ingest_seq bigint, followers_count bigint")
    got = {(r.page_id, r.day.day): (r.followers_count, r.synthetic)
           for r in competitors.fill_competitor_followers(profiles).collect()}
    assert got[("p", 2)] == (103, True) and got[("p", 3)] == (106, True)
    assert got[("q", 2)] == (107, True) and got[("q", 3)] == (104, True)
    assert got[("p", 1)] == (100, False) and got[("q", 4)] == (100, False)


def test_csv_export_round_trip(spark, mid_dir, scratch_dir):
    stored = read_table(spark, mid_dir, "stored_mentions")
    topics = read_table(spark, mid_dir, "listening_topics")
    rows = R.export_rows(stored, topics, None, requests.START, requests.END)
    # Made-up text with a comma, quotes, a new line and emoji, to test quoting.
    tricky = spark.createDataFrame(
        [("2024-05-01", "x", "t", "a", 1, 'he said "hi",\nthen 🙂 left', "", 0, "a, b", "u",
          "x:1", "t")], rows.schema)
    rows = rows.unionByName(tricky)
    path = f"{scratch_dir}/export"
    R.write_mentions_csv(rows, path)
    back = R.read_mentions_csv(spark, path)

    def blank_nulls(df):
        # CSV has no null: an empty field reads back as null.
        return df.select(*[F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c)
                           for c in df.columns])
    assert _multiset(blank_nulls(back), back.columns) == _multiset(blank_nulls(rows), rows.columns)


def test_mark_read_appends_once(spark, mid_dir, scratch_dir):
    path = f"{scratch_dir}/stored"
    read_table(spark, mid_dir, "stored_mentions").write.parquet(path)
    stored = spark.read.parquet(path)
    new = R.mark_mentions_read(stored, None, requests.START, requests.END, requests.AS_OF)
    n = new.count()
    assert n > 0
    R.append_versions(new, path)
    again = R.mark_mentions_read(spark.read.parquet(path), None, requests.START, requests.END,
                                 requests.AS_OF)
    assert again.count() == 0


def test_patches_make_new_versions_once(spark, odd_dir):
    stored = read_table(spark, odd_dir, "stored_mentions")
    some = R.latest_mentions(stored).limit(5).select("topic_id", "platform", "mention_id",
                                                     "post_read", "bookmark")
    patches = some.select("topic_id", "platform", "mention_id",
                          (~F.coalesce("bookmark", F.lit(False))).alias("bookmark"),
                          F.lit(None).cast("boolean").alias("post_read"))
    new = R.patch_mentions(stored, patches, requests.AS_OF)
    assert new.count() == 5
    after = stored.unionByName(new)
    again = R.patch_mentions(after, patches, requests.AS_OF)
    assert again.count() == 0
    flipped = R.latest_mentions(after).join(some.select("topic_id", "platform", "mention_id",
                                                        F.col("bookmark").alias("old")),
                                            ["topic_id", "platform", "mention_id"])
    assert flipped.filter(F.col("bookmark") == F.coalesce("old", F.lit(False))).count() == 0
