"""Reference SQL for the Pinterest reports, over the same range as the scheduled runs."""

from reachlens.plans.requests import bind_sql

COHORTS_SQL = bind_sql("""
WITH pins AS (
  SELECT * FROM pinterest_snapshots WHERE record = 'pin'
  QUALIFY row_number() OVER (PARTITION BY pin_id ORDER BY inserted_at DESC, ingest_seq DESC) = 1
),
days AS (
  SELECT * FROM pinterest_snapshots WHERE record = 'pin_day'
  QUALIFY row_number() OVER (PARTITION BY pin_id, day ORDER BY inserted_at DESC, ingest_seq DESC) = 1
)
SELECT p.board_id, CAST(p.created_at AS DATE) AS day, count(DISTINCT p.pin_id) AS pins,
  coalesce(sum(d.impression), 0)::BIGINT AS impressions, coalesce(sum(d.pin_clicks), 0)::BIGINT AS pin_clicks,
  coalesce(sum(d.outbound_click), 0)::BIGINT AS outbound_clicks, coalesce(sum(d.saves), 0)::BIGINT AS saves,
  coalesce(sum(d.engagement), 0)::BIGINT AS engagement, coalesce(sum(d.video_start), 0)::BIGINT AS video_views,
  coalesce(sum(d.video_10s_view), 0)::BIGINT AS video_10s_views,
  coalesce(avg(d.video_avg_watch_time), 0)::DOUBLE AS avg_watch_time
FROM pins p LEFT JOIN days d ON d.pin_id = p.pin_id
WHERE CAST(p.created_at AS DATE) BETWEEN DATE '$START' AND DATE '$END'
GROUP BY ALL
""")

SUMMARY_SQL = """
WITH periods AS (
  SELECT 'current' AS period, DATE '2024-07-01' AS a, DATE '2025-03-31' AS b
  UNION ALL SELECT 'previous', DATE '2024-07-01' - 273, DATE '2024-06-30'
),
pins AS (
  SELECT pin_id, board_id FROM pinterest_snapshots WHERE record = 'pin'
  QUALIFY row_number() OVER (PARTITION BY pin_id ORDER BY inserted_at DESC, ingest_seq DESC) = 1
),
peaks AS (
  SELECT record, user_id, pin_id, day, max(impression) AS impressions, max(pin_clicks) AS pin_clicks,
    max(outbound_click) AS outbound_clicks, max(saves) AS saves, max(engagement) AS engagement
  FROM pinterest_snapshots WHERE record IN ('user_day', 'pin_day')
  GROUP BY record, CASE WHEN record = 'user_day' THEN user_id ELSE pin_id END, user_id, pin_id, day
),
found AS (
  SELECT 'user' AS scope, user_id AS id, peaks.* EXCLUDE (user_id, pin_id, record) FROM peaks WHERE record = 'user_day'
  UNION ALL
  SELECT 'board', board_id, peaks.* EXCLUDE (user_id, pin_id, record) FROM peaks JOIN pins USING (pin_id)
  WHERE record = 'pin_day'
),
ids AS (
  SELECT DISTINCT record AS scope, CASE WHEN record = 'user' THEN user_id ELSE board_id END AS id
  FROM pinterest_snapshots WHERE record IN ('user', 'board')
)
SELECT i.scope, i.id, p.period,
  coalesce((SELECT arg_max(s.follower_count, (s.inserted_at, s.ingest_seq)) FROM pinterest_snapshots s
   WHERE s.record = i.scope AND CASE WHEN i.scope = 'user' THEN s.user_id ELSE s.board_id END = i.id
     AND s.follower_count <> 0
     AND (i.scope = 'user' OR CAST(s.inserted_at AS DATE) BETWEEN p.a AND p.b)), 0) AS followers,
  coalesce(sum(f.impressions), 0)::BIGINT AS impressions, coalesce(sum(f.pin_clicks), 0)::BIGINT AS pin_clicks,
  coalesce(sum(f.outbound_clicks), 0)::BIGINT AS outbound_clicks, coalesce(sum(f.saves), 0)::BIGINT AS saves,
  coalesce(sum(f.engagement), 0)::BIGINT AS engagement
FROM ids i CROSS JOIN periods p
LEFT JOIN found f ON f.scope = i.scope AND f.id = i.id AND f.day BETWEEN p.a AND p.b
GROUP BY i.scope, i.id, p.period, p.a, p.b
"""

TREND_SQL = bind_sql("""
WITH grid AS (
  SELECT user_id, CAST(t.d AS DATE) AS bucket
  FROM (SELECT DISTINCT user_id FROM pinterest_snapshots WHERE record IN ('user', 'user_day')),
    generate_series(DATE '$START', DATE '$END', INTERVAL 1 DAY) t(d)
),
fetched AS (
  SELECT user_id, CAST(inserted_at AS DATE) AS bucket, arg_min(follower_count, (inserted_at, ingest_seq)) AS n
  FROM pinterest_snapshots WHERE record = 'user' AND follower_count <> 0 GROUP BY ALL
),
days AS (
  SELECT user_id, day AS bucket, impression, pin_clicks, outbound_click, saves, engagement
  FROM pinterest_snapshots WHERE record = 'user_day'
  QUALIFY row_number() OVER (PARTITION BY user_id, day ORDER BY inserted_at DESC, ingest_seq DESC) = 1
),
carried AS (
  SELECT g.user_id, g.bucket, coalesce(f.n, 0) AS followers
  FROM grid g ASOF LEFT JOIN fetched f ON f.user_id = g.user_id AND g.bucket >= f.bucket
),
changed AS (
  SELECT *, lag(followers) OVER (PARTITION BY user_id ORDER BY bucket) AS earlier FROM carried
)
SELECT c.user_id, c.bucket, c.followers, CASE WHEN earlier <> 0 THEN followers - earlier ELSE 0 END AS change,
  coalesce(impression, 0) AS impressions, coalesce(d.pin_clicks, 0) AS pin_clicks,
  coalesce(outbound_click, 0) AS outbound_clicks, coalesce(d.saves, 0) AS saves, coalesce(d.engagement, 0) AS engagement,
  (sum(coalesce(impression, 0)) OVER w)::BIGINT AS impressions_total,
  (sum(coalesce(d.engagement, 0)) OVER w)::BIGINT AS engagement_total
FROM changed c LEFT JOIN days d ON d.user_id = c.user_id AND d.bucket = c.bucket
WINDOW w AS (PARTITION BY c.user_id ORDER BY c.bucket)
""")

RANKED_PINS_SQL = bind_sql("""
WITH pins AS (
  SELECT * FROM pinterest_snapshots WHERE record = 'pin'
  QUALIFY row_number() OVER (PARTITION BY pin_id ORDER BY inserted_at DESC, ingest_seq DESC) = 1
),
boards AS (
  SELECT board_id, name FROM pinterest_snapshots WHERE record = 'board'
  QUALIFY row_number() OVER (PARTITION BY board_id ORDER BY inserted_at DESC, ingest_seq DESC) = 1
),
peaks AS (
  SELECT pin_id, day, max(impression) AS impression, max(engagement) AS engagement
  FROM pinterest_snapshots WHERE record = 'pin_day' GROUP BY ALL
),
results AS (
  SELECT p.pin_id, p.board_id, p.title, p.created_at, coalesce(sum(d.impression), 0)::BIGINT AS impressions,
    coalesce(sum(d.engagement), 0)::BIGINT AS engagement
  FROM pins p LEFT JOIN peaks d USING (pin_id)
  WHERE p.is_owner AND CAST(p.created_at AS DATE) BETWEEN DATE '$START' AND DATE '$END' GROUP BY ALL
),
ranked AS (
  SELECT 'top' AS list, row_number() OVER (ORDER BY impressions DESC, created_at, pin_id)::INT AS rank, * FROM results
  UNION ALL
  SELECT 'least', row_number() OVER (ORDER BY impressions, created_at, pin_id)::INT, * FROM results
)
SELECT list, rank, pin_id, name AS board_name, title, created_at, impressions AS value, impressions, engagement
FROM ranked LEFT JOIN boards USING (board_id) WHERE rank <= 5
""")
