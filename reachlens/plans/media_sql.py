"""Reference SQL for overdue media URLs, as of the newest stored fetch."""

STALE_MEDIA_SQL = """
WITH l AS (
  SELECT * FROM fb_post_snapshots
  QUALIFY row_number() OVER (PARTITION BY post_id ORDER BY saving_time DESC, ingest_seq DESC) = 1
),
s AS (
  SELECT * FROM l WHERE coalesce(full_picture, '') <> ''
    AND saving_time < (SELECT max(saving_time) FROM fb_post_snapshots) - INTERVAL 10 DAY
)
SELECT page_id, post_id, created_time, full_picture, saving_time AS refreshed_at,
  CAST(count(*) OVER (PARTITION BY page_id) AS BIGINT) AS page_stale_posts
FROM s
"""
