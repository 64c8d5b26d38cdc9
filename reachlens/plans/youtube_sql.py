"""Reference SQL for YouTube traffic, subscribers and publishing, over the same range as the scheduled runs."""

from reachlens.plans.requests import bind_sql

TRAFFIC_SOURCES_SQL = bind_sql("""
WITH traffic AS (
  SELECT source, views FROM youtube_snapshots
  WHERE record = 'traffic' AND source <> 'SHORTS' AND day BETWEEN DATE '$START' AND DATE '$END'
  QUALIFY row_number() OVER (PARTITION BY channel_id, day, source ORDER BY inserted_at DESC, ingest_seq DESC) = 1
),
fetches AS (
  SELECT *, max(inserted_at) OVER (PARTITION BY channel_id) AS newest FROM youtube_snapshots
  WHERE record = 'share' AND day BETWEEN DATE '$START' AND DATE '$END'
),
shared AS (
  SELECT service, shares FROM fetches WHERE inserted_at = newest
  QUALIFY row_number() OVER (PARTITION BY channel_id, service ORDER BY ingest_seq DESC) = 1
),
both_kinds AS (
  SELECT 'traffic' AS kind, source AS name, coalesce(sum(views), 0)::BIGINT AS value FROM traffic
  GROUP BY source HAVING sum(views) > 0
  UNION ALL
  SELECT 'sharing', service, coalesce(sum(shares), 0)::BIGINT FROM shared GROUP BY service
)
SELECT *, coalesce(100.0 * value::DOUBLE / nullif(sum(value) OVER (PARTITION BY kind), 0), 0)::DOUBLE AS share_pct
FROM both_kinds
""")

CHANNEL_TREND_SQL = bind_sql("""
WITH grid AS (
  SELECT channel_id, CAST(t.d AS DATE) AS bucket
  FROM (SELECT DISTINCT channel_id FROM youtube_snapshots WHERE record IN ('channel', 'activity')),
    generate_series(DATE '$START', DATE '$END', INTERVAL 1 DAY) t(d)
),
fetched AS (
  SELECT channel_id, CAST(inserted_at AS DATE) AS bucket, arg_min(subscriber_count, (inserted_at, ingest_seq)) AS n
  FROM youtube_snapshots WHERE record = 'channel' AND subscriber_count <> 0 GROUP BY ALL
),
days AS (
  SELECT channel_id, day AS bucket, coalesce(likes, 0) AS likes, coalesce(dislikes, 0) AS dislikes,
    coalesce(comments, 0) AS comments, coalesce(shares, 0) AS shares
  FROM youtube_snapshots WHERE record = 'activity'
  QUALIFY row_number() OVER (PARTITION BY channel_id, day ORDER BY inserted_at DESC, ingest_seq DESC) = 1
),
carried AS (
  SELECT g.channel_id, g.bucket, coalesce(f.n, 0) AS subscribers
  FROM grid g ASOF LEFT JOIN fetched f ON f.channel_id = g.channel_id AND g.bucket >= f.bucket
),
changed AS (
  SELECT *, lag(subscribers) OVER (PARTITION BY channel_id ORDER BY bucket) AS earlier FROM carried
)
SELECT c.channel_id, c.bucket, c.subscribers,
  CASE WHEN earlier <> 0 THEN subscribers - earlier ELSE 0 END AS change,
  coalesce(likes, 0) AS likes, coalesce(dislikes, 0) AS dislikes, coalesce(comments, 0) AS comments,
  coalesce(shares, 0) AS shares, coalesce(likes + dislikes + comments + shares, 0) AS engagement,
  (sum(coalesce(likes + dislikes + comments + shares, 0)) OVER (PARTITION BY c.channel_id ORDER BY c.bucket))::BIGINT
    AS engagement_total
FROM changed c LEFT JOIN days d ON d.channel_id = c.channel_id AND d.bucket = c.bucket
""")

PUBLISHING_SQL = bind_sql("""
WITH grid AS (
  SELECT channel_id, CAST(t.d AS DATE) AS day
  FROM (SELECT channel_id FROM youtube_videos UNION SELECT channel_id FROM youtube_snapshots WHERE record = 'traffic'),
    generate_series(DATE '$START', DATE '$END', INTERVAL 1 DAY) t(d)
),
latest AS (
  SELECT * FROM youtube_videos
  QUALIFY row_number() OVER (PARTITION BY video_id ORDER BY inserted_at DESC, ingest_seq DESC) = 1
),
published AS (
  SELECT channel_id, CAST(published_at AS DATE) AS day, count(*) AS videos, sum(coalesce(likes, 0)) AS likes,
    sum(coalesce(dislikes, 0)) AS dislikes, sum(coalesce(comments, 0)) AS comments, sum(coalesce(shares, 0)) AS shares
  FROM latest GROUP BY ALL
),
traffic AS (
  SELECT * FROM youtube_snapshots WHERE record = 'traffic'
  QUALIFY row_number() OVER (PARTITION BY channel_id, day, source ORDER BY inserted_at DESC, ingest_seq DESC) = 1
),
seen AS (
  SELECT channel_id, day, sum(views) FILTER (source = 'SUBSCRIBER') AS own, sum(views) FILTER (source <> 'SUBSCRIBER') AS other
  FROM traffic GROUP BY ALL
)
SELECT g.channel_id, g.day, coalesce(videos, 0)::BIGINT AS videos, coalesce(likes, 0)::BIGINT AS likes,
  coalesce(dislikes, 0)::BIGINT AS dislikes, coalesce(comments, 0)::BIGINT AS comments,
  coalesce(shares, 0)::BIGINT AS shares, coalesce(likes + dislikes + comments + shares, 0)::BIGINT AS engagement,
  coalesce(own, 0)::BIGINT AS subscriber_views, coalesce(other, 0)::BIGINT AS other_views
FROM grid g LEFT JOIN published p ON p.channel_id = g.channel_id AND p.day = g.day
LEFT JOIN seen s ON s.channel_id = g.channel_id AND s.day = g.day
""")
