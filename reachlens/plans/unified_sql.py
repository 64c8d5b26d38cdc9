"""Reference SQL for posts, account-days and missing days of all platforms."""

POSTS_SQL = """
WITH days AS (
  SELECT pin_id, engagement, impression FROM pinterest_snapshots WHERE record = 'pin_day'
  QUALIFY row_number() OVER (PARTITION BY pin_id, day ORDER BY inserted_at DESC, ingest_seq DESC) = 1
)
SELECT 'facebook' AS platform, page_id AS account_id, post_id, created_time AS created_at,
  coalesce("like", 0) + coalesce(love, 0) + coalesce(haha, 0) + coalesce(wow, 0) + coalesce(sad, 0) + coalesce(angry, 0)
    + coalesce(comments, 0) + coalesce(shares, 0) + coalesce(post_clicks, 0) AS engagement,
  coalesce(post_impressions, 0) AS impressions, coalesce(post_impressions_unique, 0) AS reach
FROM (SELECT * FROM fb_post_snapshots
  QUALIFY row_number() OVER (PARTITION BY post_id ORDER BY saving_time DESC, ingest_seq DESC) = 1)
UNION ALL
SELECT 'instagram', instagram_id, media_id, post_created_at,
  coalesce(like_count, 0) + coalesce(comments_count, 0) + coalesce(saved, 0), coalesce(views, 0), coalesce(reach, 0)
FROM (SELECT * FROM ig_post_snapshots
  QUALIFY row_number() OVER (PARTITION BY media_id ORDER BY stored_event_at DESC, ingest_seq DESC) = 1)
UNION ALL
SELECT 'youtube', channel_id, video_id, published_at,
  coalesce(likes, 0) + coalesce(dislikes, 0) + coalesce(comments, 0) + coalesce(shares, 0), coalesce(views, 0), 0
FROM (SELECT * FROM youtube_videos
  QUALIFY row_number() OVER (PARTITION BY video_id ORDER BY inserted_at DESC, ingest_seq DESC) = 1)
UNION ALL
SELECT 'pinterest', board_id, p.pin_id, created_at, coalesce(sum(d.engagement), 0)::BIGINT, coalesce(sum(d.impression), 0)::BIGINT, 0
FROM (SELECT * FROM pinterest_snapshots WHERE record = 'pin'
  QUALIFY row_number() OVER (PARTITION BY pin_id ORDER BY inserted_at DESC, ingest_seq DESC) = 1) p
LEFT JOIN days d ON d.pin_id = p.pin_id GROUP BY ALL
"""

_ACCOUNT_DAYS = """
WITH fetches AS (
  SELECT 'facebook' AS platform, page_id AS account_id, CAST(created_time AS DATE) AS day, (saving_time, ingest_seq) AS v,
    nullif(page_fans, 0) AS f, coalesce(page_impressions, 0) AS i FROM fb_page_insights
  UNION ALL
  SELECT 'instagram', instagram_id, CAST(created_time AS DATE), (stored_event_at, ingest_seq), nullif(followers_count, 0),
    coalesce(impressions, 0) FROM ig_account_insights
  UNION ALL
  SELECT 'youtube', channel_id, day, (inserted_at, ingest_seq), CASE record WHEN 'channel' THEN nullif(subscriber_count, 0) END,
    CASE record WHEN 'activity' THEN coalesce(views, 0) END FROM youtube_snapshots WHERE record IN ('channel', 'activity')
  UNION ALL
  SELECT 'pinterest', user_id, day, (inserted_at, ingest_seq), CASE record WHEN 'user' THEN nullif(follower_count, 0) END,
    CASE record WHEN 'user_day' THEN coalesce(impression, 0) END FROM pinterest_snapshots WHERE record IN ('user', 'user_day')
  UNION ALL
  SELECT 'gmb', gmb_id, day, (inserted_at, ingest_seq), NULL, coalesce(business_impressions_desktop_maps, 0)
    + coalesce(business_impressions_desktop_search, 0) + coalesce(business_impressions_mobile_maps, 0)
    + coalesce(business_impressions_mobile_search, 0) FROM gmb_snapshots WHERE record = 'metrics'
)"""

ACCOUNT_DAYS_SQL = f"""{_ACCOUNT_DAYS}
SELECT platform, account_id, day, arg_max(f, v) FILTER (f IS NOT NULL) AS followers,
  coalesce(arg_max(i, v) FILTER (i IS NOT NULL), 0)::BIGINT AS impressions
FROM fetches GROUP BY ALL
"""

MISSING_DAYS_SQL = f"""{_ACCOUNT_DAYS},
stored AS (SELECT DISTINCT platform, account_id, day FROM fetches WHERE i IS NOT NULL AND day <= DATE '2024-12-31'),
every_day AS (
  SELECT platform, account_id, CAST(t.d AS DATE) AS day
  FROM (SELECT platform, account_id, min(day) AS a FROM stored GROUP BY ALL),
    LATERAL (SELECT unnest(generate_series(a, DATE '2024-12-31', INTERVAL 1 DAY)) AS d) t
),
missing AS (
  SELECT *, day - CAST(row_number() OVER (PARTITION BY platform, account_id ORDER BY day) AS INT) AS run
  FROM (SELECT * FROM every_day EXCEPT SELECT * FROM stored)
)
SELECT platform, account_id, min(day) AS first_day, max(day) AS last_day, count(*) AS days
FROM missing GROUP BY platform, account_id, run
"""
