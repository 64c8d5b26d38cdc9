"""The spacing rule keeps the same rows as a walk over each group in arrival order."""

from __future__ import annotations

import datetime as dt
import random

from pyspark.sql import functions as F

from reachlens.operators.spacing import keep_spaced

GAP = dt.timedelta(hours=48)
ORDER = ["ingested_at", "ingest_seq", "item_index"]


def _brute(rows):
    kept, last = set(), None
    for h in sorted({r[0] for r in rows}):
        last = None
        for r in sorted((r for r in rows if r[0] == h), key=lambda r: (r[1], r[2], r[3])):
            if last is None or r[1] - last >= GAP:
                kept.add(r)
                last = r[1]
    return kept


def _frame(spark, rows):
    return spark.createDataFrame(rows, "content_hash string, ingested_at timestamp, "
                                       "ingest_seq bigint, item_index int")


def test_example_hours_0_47_49(spark):
    t0 = dt.datetime(2024, 1, 1)
    rows = [("h", t0, 1, 0), ("h", t0 + dt.timedelta(hours=47), 2, 0),
            ("h", t0 + dt.timedelta(hours=49), 3, 0)]
    got = keep_spaced(_frame(spark, rows), "content_hash", ORDER, "ingested_at", GAP).collect()
    assert {r.ingest_seq for r in got} == {1, 3}


def test_groups_of_all_sizes_match_walk(spark):
    rnd = random.Random(7)
    t0 = dt.datetime(2024, 1, 1)
    rows = []
    seq = 0
    for h, n, span in (("hot", 4000, 40 * 24), ("warm", 60, 10 * 24), ("burst", 50, 24),
                       ("one", 1, 24)):
        for _ in range(n):
            seq += 1
            # Made-up arrivals: random hours, some exactly equal, to exercise ties.
            hours = rnd.randrange(span) if rnd.random() < 0.8 else 24 * rnd.randrange(span // 24)
            rows.append((h, t0 + dt.timedelta(hours=hours), seq, rnd.randrange(3)))
    df = _frame(spark, rows)
    want = _brute(rows)
    got = [tuple(r) for r in keep_spaced(df, "content_hash", ORDER, "ingested_at", GAP).collect()]
    assert len(got) == len(want)
    assert set(got) == want


def test_budget_cutoff_inside_a_busy_minute(spark):
    from reachlens.listening.topics import admit_within_budget
    t0 = dt.datetime(2024, 1, 1, 10, 0)
    # Made-up items: topic a has limit 3 with five items in one minute and two later.
    items = [("a", t0 + dt.timedelta(seconds=s), i, 0, f"m{i}") for i, s in
             enumerate([5, 1, 1, 30, 59, 70, 3600])]
    items.append(("b", t0, 100, 0, "x"))
    df = spark.createDataFrame(items, "topic_id string, ingested_at timestamp, ingest_seq bigint, "
                                      "item_index int, mention_id string")
    topics = spark.createDataFrame(
        [("a", "w", "A", True, False, False, 3), ("b", "w", "B", False, False, False, 0)],
        "topic_id string, workspace_id string, name string, is_active boolean, "
        "exact_match boolean, case_sensitive boolean, mentions_limit bigint")
    for c in ["include_keywords", "exclude_keywords", "include_any", "include_all",
              "include_authors", "exclude_authors", "languages", "excluded_subreddits"]:
        topics = topics.withColumn(c, F.array().cast("array<string>"))
    got = {r.ingest_seq: r.admitted for r in admit_within_budget(df, topics).collect()}
    # Arrival order: seq 1 and 2 at 10:00:01, seq 0 at :05, seq 3 at :30 ...
    assert got == {1: True, 2: True, 0: True, 3: False, 4: False, 5: False, 6: False,
                   100: False}
