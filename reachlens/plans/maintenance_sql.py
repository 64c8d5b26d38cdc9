"""Reference SQL for the snapshot maintenance jobs (months of the standing
request; placeholders are filled by ``bind_sql``)."""

from reachlens.plans.requests import bind_sql

COMPACT_SQL = bind_sql("""
WITH m AS (
  SELECT *, CAST(date_trunc('month', timezone('UTC', created_time)) AS DATE) AS month FROM fb_post_snapshots
),
chosen AS (SELECT * FROM m WHERE month BETWEEN date_trunc('month', DATE '$START') AND DATE '$END'),
latest AS (
  SELECT * FROM chosen
  QUALIFY row_number() OVER (PARTITION BY post_id ORDER BY saving_time DESC, ingest_seq DESC) = 1
),
out AS (
  SELECT * FROM m WHERE NOT (month BETWEEN date_trunc('month', DATE '$START') AND DATE '$END')
  UNION ALL SELECT * FROM latest
)
SELECT page_id, post_id, created_time, saving_time, ingest_seq, media_type, "like", comments, shares,
  post_clicks, post_impressions
FROM out
""")

APPEND_SQL = """
SELECT ingest_seq, page_id, post_id, saving_time,
  CAST(date_trunc('month', timezone('UTC', created_time)) AS DATE) AS month
FROM fb_post_snapshots
"""
