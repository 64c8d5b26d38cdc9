"""Reference SQL for the daily listing reports, over the same range as the scheduled runs."""

from reachlens.plans.requests import bind_sql

DAILY_ACTIVITY_SQL = bind_sql("""
WITH grid AS (
  SELECT gmb_id, CAST(t.d AS DATE) AS day
  FROM (SELECT DISTINCT gmb_id FROM gmb_snapshots WHERE record = 'metrics'),
    generate_series(DATE '$START', DATE '$END', INTERVAL 1 DAY) t(d)
),
latest AS (
  SELECT * FROM gmb_snapshots WHERE record = 'metrics'
  QUALIFY row_number() OVER (PARTITION BY gmb_id, day ORDER BY inserted_at DESC, ingest_seq DESC) = 1
),
named AS (
  SELECT g.gmb_id, g.day, coalesce(business_impressions_desktop_maps, 0) AS desktop_maps,
    coalesce(business_impressions_desktop_search, 0) AS desktop_search,
    coalesce(business_impressions_mobile_maps, 0) AS mobile_maps,
    coalesce(business_impressions_mobile_search, 0) AS mobile_search, coalesce(call_clicks, 0) AS calls,
    coalesce(website_clicks, 0) AS website_clicks, coalesce(business_direction_requests, 0) AS directions,
    coalesce(business_conversations, 0) + coalesce(business_bookings, 0) + coalesce(business_food_orders, 0)
      + coalesce(business_food_menu_clicks, 0) AS other_actions
  FROM grid g LEFT JOIN latest l ON l.gmb_id = g.gmb_id AND l.day = g.day
)
SELECT gmb_id, day, desktop_maps, desktop_search, mobile_maps, mobile_search,
  (sum(desktop_maps + desktop_search + mobile_maps + mobile_search) OVER w)::BIGINT AS impressions_total,
  calls, website_clicks, directions, other_actions,
  (sum(calls + website_clicks + directions + other_actions) OVER w)::BIGINT AS actions_total
FROM named WINDOW w AS (PARTITION BY gmb_id ORDER BY day)
""")

PUBLISHING_SQL = bind_sql("""
WITH grid AS (
  SELECT gmb_id, CAST(t.d AS DATE) AS day
  FROM (SELECT DISTINCT gmb_id FROM gmb_snapshots WHERE record IN ('post', 'media', 'review')),
    generate_series(DATE '$START', DATE '$END', INTERVAL 1 DAY) t(d)
),
items AS (
  SELECT *, CAST(created_at AS DATE) AS created FROM gmb_snapshots WHERE record IN ('post', 'media', 'review')
  QUALIFY row_number() OVER (PARTITION BY gmb_id, record, item_id ORDER BY inserted_at DESC, ingest_seq DESC) = 1
)
SELECT g.gmb_id, g.day, count(*) FILTER (record = 'post') AS posts,
  count(*) FILTER (record = 'post' AND topic_type = 'STANDARD') AS standard_posts,
  count(*) FILTER (record = 'post' AND topic_type = 'EVENT') AS event_posts,
  count(*) FILTER (record = 'post' AND topic_type = 'OFFER') AS offer_posts,
  count(*) FILTER (record = 'media' AND coalesce(lower(media_format), '') <> 'video') AS photos,
  count(*) FILTER (record = 'media' AND lower(media_format) = 'video') AS videos,
  count(*) FILTER (record = 'review') AS reviews
FROM grid g LEFT JOIN items i ON i.gmb_id = g.gmb_id AND i.created = g.day
GROUP BY g.gmb_id, g.day
""")
