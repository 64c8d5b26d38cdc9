"""Reference SQL for the Instagram reports, for the standing request.

Every account over the range and zone of the standing request (placeholders
are filled by ``bind_sql``). Written independently of the DataFrame
plans so tests can compare the two.
"""

from reachlens.plans.requests import bind_sql


LATEST_MEDIA = """
media AS (
  SELECT *, CAST(timezone('$TZ', post_created_at) AS DATE) AS day,
    upper(coalesce(entity_type, '')) = 'STORY' OR upper(coalesce(media_type, '')) = 'STORY' AS is_story,
    upper(coalesce(entity_type, '')) = 'REELS' OR upper(coalesce(media_type, '')) = 'REELS' AS is_reel,
    coalesce(like_count, 0) + coalesce(comments_count, 0) + coalesce(saved, 0) AS eng
  FROM ig_post_snapshots
  QUALIFY row_number() OVER (PARTITION BY media_id ORDER BY stored_event_at DESC, ingest_seq DESC) = 1
),
cur AS (SELECT * FROM media WHERE day BETWEEN DATE '$START' AND DATE '$END'),
cal AS (SELECT CAST(d AS DATE) AS day FROM range(DATE '$START', DATE '$END_NEXT', INTERVAL 1 DAY) t(d))"""

ACCOUNT_DAYS = """
acct AS (
  SELECT *, CAST(timezone('$TZ', created_time) AS DATE) AS day FROM ig_account_insights
),
acct_days AS (
  SELECT * FROM acct
  QUALIFY row_number() OVER (PARTITION BY instagram_id, day ORDER BY stored_event_at DESC, ingest_seq DESC) = 1
),
cal AS (SELECT CAST(d AS DATE) AS day FROM range(DATE '$START', DATE '$END_NEXT', INTERVAL 1 DAY) t(d))"""

SUMMARY_SQL = bind_sql(f"""
WITH {LATEST_MEDIA},
lab AS (
  SELECT *, CASE WHEN day BETWEEN DATE '$START' AND DATE '$END' THEN 'current'
                 WHEN day BETWEEN DATE '$PREV_START' AND DATE '$PREV_END' THEN 'previous' END AS period
  FROM media
),
m AS (
  SELECT period, sum(CASE WHEN NOT is_story THEN 1 ELSE 0 END) AS posts,
    sum(CASE WHEN is_story THEN 1 ELSE 0 END) AS stories,
    sum(CASE WHEN NOT is_story THEN eng ELSE 0 END) AS engagement,
    sum(coalesce(reach, 0)) AS reach, sum(coalesce(impressions, 0)) AS impressions
  FROM lab WHERE period IS NOT NULL GROUP BY period
),
a AS (
  SELECT *, CASE WHEN d BETWEEN DATE '$START' AND DATE '$END' THEN 'current'
                 WHEN d BETWEEN DATE '$PREV_START' AND DATE '$PREV_END' THEN 'previous' END AS period
  FROM (SELECT *, CAST(timezone('$TZ', created_time) AS DATE) AS d FROM ig_account_insights
        WHERE coalesce(followers_count, 0) <> 0)
),
f AS (
  SELECT period, sum(fc) AS followers FROM (
    SELECT period, instagram_id, arg_max(followers_count, (stored_event_at, ingest_seq)) AS fc
    FROM a WHERE period IS NOT NULL GROUP BY period, instagram_id) GROUP BY period
)
SELECT p.period, CAST(coalesce(posts, 0) AS BIGINT) AS posts, CAST(coalesce(stories, 0) AS BIGINT) AS stories,
  CAST(coalesce(engagement, 0) AS BIGINT) AS engagement,
  CASE WHEN coalesce(posts, 0) = 0 THEN 0.0 ELSE engagement / posts END AS engagement_per_post,
  CAST(coalesce(reach, 0) AS BIGINT) AS reach, CAST(coalesce(impressions, 0) AS BIGINT) AS impressions,
  CAST(coalesce(followers, 0) AS BIGINT) AS followers
FROM (VALUES ('current'), ('previous')) p(period) LEFT JOIN m ON m.period = p.period
  LEFT JOIN f ON f.period = p.period
""")

AUDIENCE_GROWTH_SQL = bind_sql(f"""
WITH {ACCOUNT_DAYS},
ids AS (SELECT DISTINCT instagram_id FROM acct_days
        WHERE day BETWEEN DATE '$START' - INTERVAL 730 DAY AND DATE '$END'),
seed AS (
  SELECT instagram_id, arg_max(followers_count, day) AS seed FROM acct_days
  WHERE day >= DATE '$START' - INTERVAL 730 DAY AND day < DATE '$START'
    AND coalesce(followers_count, 0) <> 0 GROUP BY instagram_id
),
grid AS (
  SELECT i.instagram_id, c.day, d.followers_count
  FROM ids i CROSS JOIN cal c LEFT JOIN acct_days d ON d.instagram_id = i.instagram_id AND d.day = c.day
),
carried AS (
  SELECT g.day, coalesce(last_value(nullif(g.followers_count, 0) IGNORE NULLS) OVER (
      PARTITION BY g.instagram_id ORDER BY g.day ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW), s.seed, 0) AS f
  FROM grid g LEFT JOIN seed s ON s.instagram_id = g.instagram_id
),
series AS (
  SELECT c.day, coalesce(x.f, 0) AS followers FROM cal c
  LEFT JOIN (SELECT day, sum(f) AS f FROM carried GROUP BY day) x ON x.day = c.day
)
SELECT day, CAST(followers AS BIGINT) AS followers,
  CAST(coalesce(followers - lag(followers) OVER (ORDER BY day), 0) AS BIGINT) AS change,
  CAST(max(followers) OVER () - min(followers) OVER () AS BIGINT) AS gained
FROM series
""")

PUBLISHING_SQL = bind_sql(f"""
WITH {LATEST_MEDIA},
d AS (
  SELECT day, count(*) AS posts, sum(eng) AS engagement, sum(coalesce(like_count,0)) AS likes,
    sum(coalesce(comments_count,0)) AS comments, sum(coalesce(saved,0)) AS saves,
    sum(coalesce(reach,0)) AS reach, sum(coalesce(impressions,0)) AS impressions
  FROM cur WHERE NOT is_story GROUP BY day
)
SELECT c.day, CAST(coalesce(posts,0) AS BIGINT) AS posts, CAST(coalesce(engagement,0) AS BIGINT) AS engagement,
  CAST(coalesce(likes,0) AS BIGINT) AS likes, CAST(coalesce(comments,0) AS BIGINT) AS comments,
  CAST(coalesce(saves,0) AS BIGINT) AS saves, CAST(coalesce(reach,0) AS BIGINT) AS reach,
  CAST(coalesce(impressions,0) AS BIGINT) AS impressions
FROM cal c LEFT JOIN d ON d.day = c.day
""")

ENGAGEMENT_SQL = bind_sql(f"""
WITH {LATEST_MEDIA},
d AS (SELECT day, count(*) AS posts, sum(eng) AS engagement FROM cur WHERE NOT is_story GROUP BY day)
SELECT c.day, CAST(coalesce(posts,0) AS BIGINT) AS posts, CAST(coalesce(engagement,0) AS BIGINT) AS engagement,
  CASE WHEN coalesce(posts,0) = 0 THEN 0.0 ELSE engagement / posts END AS per_post
FROM cal c LEFT JOIN d ON d.day = c.day
""")

STORIES_SQL = bind_sql(f"""
WITH {LATEST_MEDIA},
d AS (
  SELECT day, count(*) AS stories, sum(coalesce(impressions,0)) AS impressions, sum(coalesce(reach,0)) AS reach,
    sum(coalesce(replies,0)) AS replies, sum(coalesce(exits,0)) AS exits,
    sum(coalesce(taps_forward,0)) AS taps_forward, sum(coalesce(taps_back,0)) AS taps_back
  FROM cur WHERE is_story GROUP BY day
)
SELECT c.day, CAST(coalesce(stories,0) AS BIGINT) AS stories, CAST(coalesce(impressions,0) AS BIGINT) AS impressions,
  CAST(coalesce(reach,0) AS BIGINT) AS reach, CAST(coalesce(replies,0) AS BIGINT) AS replies,
  CAST(coalesce(exits,0) AS BIGINT) AS exits, CAST(coalesce(taps_forward,0) AS BIGINT) AS taps_forward,
  CAST(coalesce(taps_back,0) AS BIGINT) AS taps_back
FROM cal c LEFT JOIN d ON d.day = c.day
""")

REELS_SQL = bind_sql(f"""
WITH {LATEST_MEDIA},
d AS (
  SELECT day, count(*) AS reels, sum(coalesce(like_count,0)) AS likes, sum(coalesce(comments_count,0)) AS comments,
    sum(coalesce(saved,0)) AS saves, sum(coalesce(shares,0)) AS shares, sum(coalesce(views,0)) AS views,
    sum(coalesce(reels_total_watch_time,0)) AS total_watch, avg(coalesce(reels_avg_watch_time,0)) AS avg_watch
  FROM cur WHERE is_reel GROUP BY day
)
SELECT c.day, CAST(coalesce(reels,0) AS BIGINT) AS reels, CAST(coalesce(likes,0) AS BIGINT) AS likes,
  CAST(coalesce(comments,0) AS BIGINT) AS comments, CAST(coalesce(saves,0) AS BIGINT) AS saves,
  CAST(coalesce(shares,0) AS BIGINT) AS shares, CAST(coalesce(views,0) AS BIGINT) AS views,
  CAST(coalesce(total_watch,0) AS BIGINT) AS total_watch_ms, coalesce(avg_watch, 0.0) AS avg_watch_ms
FROM cal c LEFT JOIN d ON d.day = c.day
""")

TOP_POSTS_SQL = bind_sql(f"""
WITH {LATEST_MEDIA},
r AS (
  SELECT *, row_number() OVER (ORDER BY eng DESC, post_created_at, media_id) AS rnk FROM cur WHERE NOT is_story
)
SELECT CAST(rnk AS INTEGER) AS rank, media_id, instagram_id, post_created_at, media_type,
  CAST(eng AS BIGINT) AS value, CAST(eng AS BIGINT) AS engagement
FROM r WHERE rnk <= 10
""")

HASHTAGS_SQL = bind_sql(f"""
WITH {LATEST_MEDIA},
t AS (
  SELECT DISTINCT media_id, eng, tag FROM cur, unnest(coalesce(hashtags, [])) u(tag)
  WHERE NOT is_story AND tag <> ''
),
g AS (SELECT tag, count(*) AS posts, sum(eng) AS engagement FROM t GROUP BY tag),
r AS (SELECT *, row_number() OVER (ORDER BY engagement DESC, posts DESC, tag) AS rnk FROM g)
SELECT CAST(rnk AS INTEGER) AS rank, tag, CAST(posts AS BIGINT) AS posts, CAST(engagement AS BIGINT) AS engagement
FROM r WHERE rnk <= 30
""")

IMPRESSIONS_SQL = bind_sql(f"""
WITH {ACCOUNT_DAYS},
d AS (SELECT day, sum(coalesce(impressions,0)) AS imp FROM acct_days
      WHERE day BETWEEN DATE '$START' AND DATE '$END' GROUP BY day),
s AS (SELECT c.day, coalesce(d.imp, 0) AS imp, d.day IS NOT NULL AS seen FROM cal c LEFT JOIN d ON d.day = c.day)
SELECT day, CAST(imp AS BIGINT) AS impressions, CAST(sum(imp) OVER () AS BIGINT) AS total,
  CASE WHEN sum(CAST(seen AS INT)) OVER () = 0 THEN 0.0
       ELSE sum(imp) OVER () / sum(CAST(seen AS INT)) OVER () END AS per_observed_day
FROM s
""")

ACTIVE_TIMES_SQL = bind_sql("""
WITH l AS (
  SELECT instagram_id, CAST(timezone('$TZ', created_time) AS DATE) AS day, online_followers
  FROM ig_account_insights
  WHERE len(online_followers) > 0
    AND CAST(timezone('$TZ', created_time) AS DATE) BETWEEN DATE '$START' AND DATE '$END'
  QUALIFY row_number() OVER (PARTITION BY instagram_id, CAST(timezone('$TZ', created_time) AS DATE)
                             ORDER BY stored_event_at DESC, ingest_seq DESC) = 1
),
n AS (SELECT count(*) AS rows_ FROM l),
e AS (
  SELECT instagram_id, day, regexp_extract(x, '^(.*)[:]([^:]*)$', 1) AS k,
    trim(regexp_extract(x, '^(.*)[:]([^:]*)$', 2)) AS v
  FROM l, unnest(l.online_followers) u(x)
),
ok AS (
  SELECT day, CAST(k AS INTEGER) AS h, CAST(v AS BIGINT) AS v FROM e
  WHERE regexp_matches(k, '^([0-9]|1[0-9]|2[0-3])$') AND regexp_matches(v, '^-?[0-9]+$')
),
hs AS (SELECT h, sum(v) AS v FROM ok GROUP BY h),
hours AS (SELECT range AS h FROM range(24)),
hour_rows AS (
  SELECT 'hour' AS kind, hours.h AS bucket,
    CASE WHEN n.rows_ > 0 THEN trunc(coalesce(hs.v, 0) / n.rows_) ELSE 0 END AS value
  FROM hours CROSS JOIN n LEFT JOIN hs ON hs.h = hours.h
),
days AS (SELECT DISTINCT day FROM l),
ds AS (SELECT days.day, coalesce(sum(ok.v), 0) AS s FROM days LEFT JOIN ok ON ok.day = days.day GROUP BY days.day),
wk AS (SELECT isodow(day) AS wd, max(s) AS s FROM ds GROUP BY 1),
wds AS (SELECT range AS wd FROM range(1, 8)),
week_rows AS (SELECT 'weekday' AS kind, wds.wd AS bucket, coalesce(wk.s, 0) AS value
              FROM wds LEFT JOIN wk ON wk.wd = wds.wd),
u AS (SELECT * FROM hour_rows UNION ALL SELECT * FROM week_rows)
SELECT kind, CAST(bucket AS INTEGER) AS bucket, CAST(value AS BIGINT) AS value,
  row_number() OVER (PARTITION BY kind ORDER BY value DESC, bucket) = 1 AS is_peak
FROM u
""")

AUDIENCE_SQL = bind_sql("""
WITH src AS (
  SELECT 'country' AS dimension, instagram_id, stored_event_at, ingest_seq, audience_country AS arr FROM ig_account_insights
  UNION ALL
  SELECT 'city', instagram_id, stored_event_at, ingest_seq, audience_city FROM ig_account_insights
  UNION ALL
  SELECT 'cell', instagram_id, stored_event_at, ingest_seq, audience_gender_age FROM ig_account_insights
),
l AS (
  SELECT * FROM src WHERE len(arr) > 0
  QUALIFY row_number() OVER (PARTITION BY dimension, instagram_id ORDER BY stored_event_at DESC, ingest_seq DESC) = 1
),
e AS (
  SELECT dimension,
    CASE WHEN starts_with(ltrim(x), '{') THEN json_extract_string(x, '$.key')
         ELSE regexp_extract(x, '^(.*)[:]([^:]*)$', 1) END AS k,
    trim(CASE WHEN starts_with(ltrim(x), '{') THEN json_extract_string(x, '$.value')
         ELSE regexp_extract(x, '^(.*)[:]([^:]*)$', 2) END) AS v,
    starts_with(ltrim(x), '{') OR regexp_matches(x, ':') AS shaped
  FROM l, unnest(l.arr) u(x)
),
s AS (
  SELECT dimension, k AS bucket, sum(CAST(v AS BIGINT)) AS n FROM e
  WHERE shaped AND k IS NOT NULL AND regexp_matches(v, '^-?[0-9]+$')
    AND (dimension <> 'cell' OR regexp_matches(k, '^[FMU]\\.[0-9]+(-[0-9]+|\\+)$'))
  GROUP BY 1, 2
),
g AS (SELECT * FROM (VALUES ('F'), ('M'), ('U')) t(g)),
out AS (
  SELECT * FROM s
  UNION ALL
  SELECT 'gender', g.g, coalesce(sum(s.n), 0) FROM g LEFT JOIN s ON s.dimension = 'cell' AND substr(s.bucket, 1, 1) = g.g
  GROUP BY g.g
  UNION ALL
  SELECT 'age', split_part(bucket, '.', 2), sum(n) FROM s WHERE dimension = 'cell' GROUP BY 2
)
SELECT dimension, bucket, CAST(n AS BIGINT) AS audience_count,
  dimension = 'cell' AND row_number() OVER (PARTITION BY dimension ORDER BY n DESC, bucket) = 1 AS is_max
FROM out
""")
