"""Reference SQL for the Facebook reports, for the standing request.

Plain SQL over the stored tables (registered as views under their names),
written independently of the DataFrame plans so tests can compare the two.
Dates and the zone are those of ``reachlens.plans.requests``: every page,
the range and zone of the standing request (placeholders are filled by
``bind_sql``).
"""

from reachlens.plans.requests import bind_sql


LATEST_POSTS = """
posts AS (
  SELECT *, CAST(timezone('$TZ', created_time) AS DATE) AS day
  FROM fb_post_snapshots
  QUALIFY row_number() OVER (PARTITION BY post_id ORDER BY saving_time DESC, ingest_seq DESC) = 1
)"""

PAGE_DAYS = """
rows_ AS (
  SELECT *, CAST(timezone('$TZ', created_time) AS DATE) AS day FROM fb_page_insights
),
page_days AS (
  SELECT page_id, day,
         arg_min_null(page_fans, (saving_time, ingest_seq)) AS page_fans,
         arg_min_null(page_follows, (saving_time, ingest_seq)) AS page_follows,
         max(page_fan_adds_unique) AS adds, max(page_fan_removes_unique) AS removes,
         max(page_impressions) AS impressions, max(page_post_engagements) AS engagements,
         max(talking_about_count) AS talking, max(page_positive_feedback) AS pos,
         max(page_negative_feedback) AS neg
  FROM rows_ GROUP BY page_id, day
)"""

POST_SUMMARY_SQL = bind_sql(f"""
WITH {LATEST_POSTS},
labelled AS (
  SELECT *, CASE WHEN day BETWEEN DATE '$START' AND DATE '$END' THEN 'current'
                 WHEN day BETWEEN DATE '$PREV_START' AND DATE '$PREV_END' THEN 'previous' END AS period
  FROM posts
)
SELECT p.period,
  CAST(count(DISTINCT l.post_id) AS BIGINT) AS posts,
  CAST(coalesce(sum(coalesce("like",0)+coalesce(love,0)+coalesce(haha,0)+coalesce(wow,0)+coalesce(sad,0)+coalesce(angry,0)
       +coalesce(comments,0)+coalesce(shares,0)+coalesce(post_clicks,0)),0) AS BIGINT) AS engagement,
  CAST(coalesce(sum(coalesce("like",0)+coalesce(love,0)+coalesce(haha,0)+coalesce(wow,0)+coalesce(sad,0)+coalesce(angry,0)),0) AS BIGINT) AS reactions,
  CAST(coalesce(sum(coalesce(comments,0)),0) AS BIGINT) AS comments,
  CAST(coalesce(sum(coalesce(post_clicks,0)),0) AS BIGINT) AS clicks,
  CAST(coalesce(sum(coalesce(shares,0)),0) AS BIGINT) AS shares,
  CAST(coalesce(sum(coalesce(post_impressions,0)),0) AS BIGINT) AS impressions,
  CAST(coalesce(sum(coalesce(post_impressions_unique,0)),0) AS BIGINT) AS reach
FROM (VALUES ('current'), ('previous')) p(period) LEFT JOIN labelled l ON l.period = p.period
GROUP BY p.period
""")

PUBLISHING_SQL = bind_sql(f"""
WITH {LATEST_POSTS},
cal AS (SELECT CAST(d AS DATE) AS day FROM range(DATE '$START', DATE '$END_NEXT', INTERVAL 1 DAY) t(d)),
daily AS (
  SELECT day, count(*) AS posts,
    sum(coalesce("like",0)+coalesce(love,0)+coalesce(haha,0)+coalesce(wow,0)+coalesce(sad,0)+coalesce(angry,0)
        +coalesce(comments,0)+coalesce(shares,0)) AS interactions,
    sum(coalesce(post_impressions,0)) AS impressions, sum(coalesce(post_impressions_paid,0)) AS paid,
    sum(coalesce(post_impressions_organic,0)) AS organic, sum(coalesce(post_impressions_viral,0)) AS viral,
    sum(coalesce(post_impressions_unique,0)) AS reach
  FROM posts GROUP BY day
)
SELECT c.day, CAST(coalesce(posts,0) AS BIGINT) AS posts, CAST(coalesce(interactions,0) AS BIGINT) AS interactions,
  CAST(coalesce(impressions,0) AS BIGINT) AS impressions, CAST(coalesce(paid,0) AS BIGINT) AS paid_impressions,
  CAST(coalesce(organic,0) AS BIGINT) AS organic_impressions, CAST(coalesce(viral,0) AS BIGINT) AS viral_impressions,
  CAST(coalesce(reach,0) AS BIGINT) AS reach
FROM cal c LEFT JOIN daily d ON d.day = c.day
""")

TOP_POSTS_SQL = bind_sql(f"""
WITH {LATEST_POSTS},
scored AS (
  SELECT page_id, post_id, created_time, media_type,
    coalesce("like",0)+coalesce(love,0)+coalesce(haha,0)+coalesce(wow,0)+coalesce(sad,0)+coalesce(angry,0)
      +coalesce(comments,0)+coalesce(shares,0)+coalesce(post_clicks,0) AS engagement,
    coalesce(post_impressions,0) AS impressions
  FROM posts WHERE day BETWEEN DATE '$START' AND DATE '$END'
),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY page_id ORDER BY engagement DESC, created_time, post_id) AS rnk
  FROM scored
)
SELECT page_id, CAST(rnk AS INTEGER) AS rank, post_id, created_time, media_type,
  CAST(engagement AS BIGINT) AS value, CAST(engagement AS BIGINT) AS engagement,
  CAST(impressions AS BIGINT) AS impressions
FROM ranked WHERE rnk <= 15
""")

PAGE_SUMMARY_SQL = bind_sql(f"""
WITH {PAGE_DAYS},
labelled AS (
  SELECT *, CASE WHEN day BETWEEN DATE '$START' AND DATE '$END' THEN 'current'
                 WHEN day BETWEEN DATE '$PREV_START' AND DATE '$PREV_END' THEN 'previous' END AS period
  FROM page_days
),
per_page AS (
  SELECT period, page_id, sum(coalesce(impressions,0)) AS impressions, sum(coalesce(engagements,0)) AS engagements,
    sum(coalesce(pos,0)) AS pos, sum(coalesce(neg,0)) AS neg, max(coalesce(page_fans,0)) AS fans,
    max(coalesce(page_follows,0)) AS follows, count(*) AS days
  FROM labelled WHERE period IS NOT NULL GROUP BY period, page_id
)
SELECT p.period,
  CAST(coalesce(sum(impressions),0) AS BIGINT) AS impressions,
  CAST(coalesce(sum(engagements),0) AS BIGINT) AS engagements,
  CAST(coalesce(sum(pos),0) AS BIGINT) AS positive_feedback,
  CAST(coalesce(sum(neg),0) AS BIGINT) AS negative_feedback,
  CAST(coalesce(sum(fans),0) AS BIGINT) AS fans,
  CAST(coalesce(sum(follows),0) AS BIGINT) AS follows,
  CAST(coalesce(sum(days),0) AS BIGINT) AS days
FROM (VALUES ('current'), ('previous')) p(period) LEFT JOIN per_page x ON x.period = p.period
GROUP BY p.period
""")

AUDIENCE_GROWTH_SQL = bind_sql(f"""
WITH {PAGE_DAYS},
cal AS (SELECT CAST(d AS DATE) AS day FROM range(DATE '$START', DATE '$END_NEXT', INTERVAL 1 DAY) t(d)),
pages AS (SELECT DISTINCT page_id FROM page_days
          WHERE day BETWEEN DATE '$START' - INTERVAL 730 DAY AND DATE '$END'),
seed AS (
  SELECT page_id, arg_max(page_follows, day) AS seed FROM page_days
  WHERE day >= DATE '$START' - INTERVAL 730 DAY AND day < DATE '$START'
    AND coalesce(page_follows, 0) <> 0
  GROUP BY page_id
),
grid AS (
  SELECT p.page_id, c.day, d.page_follows
  FROM pages p CROSS JOIN cal c LEFT JOIN page_days d ON d.page_id = p.page_id AND d.day = c.day
),
carried AS (
  SELECT g.page_id, g.day,
    coalesce(last_value(nullif(g.page_follows, 0) IGNORE NULLS) OVER (
      PARTITION BY g.page_id ORDER BY g.day ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW), s.seed, 0) AS followers
  FROM grid g LEFT JOIN seed s ON s.page_id = g.page_id
),
fol AS (SELECT day, sum(followers) AS followers FROM carried GROUP BY day),
flows AS (
  SELECT day, sum(coalesce(adds,0)) AS adds, sum(coalesce(removes,0)) AS removes,
    sum(coalesce(impressions,0)) AS impressions, sum(coalesce(engagements,0)) AS engagements
  FROM page_days WHERE day BETWEEN DATE '$START' AND DATE '$END' GROUP BY day
),
series AS (
  SELECT c.day, coalesce(f.followers, 0) AS followers, coalesce(x.adds,0) AS adds,
    coalesce(x.removes,0) AS removes, coalesce(x.impressions,0) AS impressions,
    coalesce(x.engagements,0) AS engagements
  FROM cal c LEFT JOIN fol f ON f.day = c.day LEFT JOIN flows x ON x.day = c.day
)
SELECT day, CAST(followers AS BIGINT) AS followers,
  CAST(coalesce(followers - lag(followers) OVER (ORDER BY day), 0) AS BIGINT) AS change,
  CAST(adds AS BIGINT) AS fan_adds, CAST(removes AS BIGINT) AS fan_removes,
  CAST(impressions AS BIGINT) AS impressions, CAST(engagements AS BIGINT) AS engagements
FROM series
""")

AUDIENCE_TOTALS_SQL = bind_sql(f"""
WITH {PAGE_DAYS}
SELECT coalesce(avg(coalesce(adds,0)), 0.0) AS mean_adds,
  coalesce(avg(coalesce(removes,0)), 0.0) AS mean_removes,
  CAST(coalesce(max(coalesce(page_follows,0)),0) AS BIGINT) AS peak_followers,
  CAST(coalesce(sum(coalesce(talking,0)),0) AS BIGINT) AS talking_about,
  CAST(count(DISTINCT day) AS BIGINT) AS days_observed
FROM page_days WHERE day BETWEEN DATE '$START' AND DATE '$END'
""")

PAGE_TREND_SQL = bind_sql(f"""
WITH {PAGE_DAYS},
cal AS (SELECT CAST(d AS DATE) AS day FROM range(DATE '$START', DATE '$END_NEXT', INTERVAL 1 DAY) t(d)),
daily AS (SELECT day, sum(coalesce(impressions,0)) AS v FROM page_days GROUP BY day),
series AS (SELECT c.day, coalesce(d.v, 0) AS value FROM cal c LEFT JOIN daily d ON d.day = c.day)
SELECT day, CAST(value AS BIGINT) AS value, CAST(sum(value) OVER () AS BIGINT) AS total,
  sum(value) OVER () / $DAYS.0 AS per_day, sum(value) OVER () / $WEEKS.0 AS per_week
FROM series
""")

ACTIVE_DAYS_SQL = bind_sql("""
WITH d AS (
  SELECT DISTINCT page_id, CAST(timezone('$TZ', created_time) AS DATE) AS day
  FROM fb_page_insights
),
c AS (SELECT isodow(day) AS wd, count(*) AS n FROM d
      WHERE day BETWEEN DATE '$START' AND DATE '$END' GROUP BY 1),
w AS (SELECT * FROM (VALUES (1,'Monday'),(2,'Tuesday'),(3,'Wednesday'),(4,'Thursday'),(5,'Friday'),
                            (6,'Saturday'),(7,'Sunday')) t(wd, name)),
j AS (SELECT w.wd, w.name, coalesce(c.n, 0) AS n FROM w LEFT JOIN c ON c.wd = w.wd)
SELECT CAST(wd AS INTEGER) AS weekday_no, name AS weekday, CAST(n AS BIGINT) AS records,
  row_number() OVER (ORDER BY n DESC, wd) = 1 AS is_peak
FROM j
""")

ACTIVE_HOURS_SQL = bind_sql("""
WITH r AS (
  SELECT page_id, CAST(timezone('$TZ', created_time) AS DATE) AS day, saving_time,
    ingest_seq, page_fans_online
  FROM fb_page_insights WHERE len(page_fans_online) > 0
),
l AS (
  SELECT * FROM r WHERE day BETWEEN DATE '$START' AND DATE '$END'
  QUALIFY row_number() OVER (PARTITION BY page_id, day ORDER BY saving_time DESC, ingest_seq DESC) = 1
),
n AS (SELECT count(*) AS rows_ FROM l),
e AS (
  SELECT l.page_id, l.day, regexp_extract(x, '^(.*)[$:]([^$:]*)$', 1) AS k,
    trim(regexp_extract(x, '^(.*)[$:]([^$:]*)$', 2)) AS v
  FROM l, unnest(l.page_fans_online) u(x)
),
ok AS (
  SELECT CAST(k AS INTEGER) AS h, CAST(v AS BIGINT) AS v FROM e
  WHERE regexp_matches(k, '^([0-9]|1[0-9]|2[0-3])$') AND regexp_matches(v, '^-?[0-9]+$')
),
s AS (SELECT h, sum(v) AS v FROM ok GROUP BY h),
hours AS (SELECT range AS h FROM range(24)),
m AS (
  SELECT hours.h, CASE WHEN n.rows_ > 0 THEN trunc(coalesce(s.v, 0) / n.rows_) ELSE 0 END AS fans
  FROM hours CROSS JOIN n LEFT JOIN s ON s.h = hours.h
)
SELECT CAST((((h + $HOUR_SHIFT) % 24) + 24) % 24 AS INTEGER) AS hour, CAST(fans AS BIGINT) AS fans,
  row_number() OVER (ORDER BY fans DESC, (((h + $HOUR_SHIFT) % 24) + 24) % 24) = 1 AS is_peak
FROM m
""")

DEMOGRAPHICS_SQL = bind_sql("""
WITH l AS (
  SELECT * FROM fb_page_insights
  WHERE len(page_fans_gender_age) > 0
    AND CAST(timezone('$TZ', created_time) AS DATE) <= DATE '$END'
  QUALIFY row_number() OVER (PARTITION BY page_id ORDER BY saving_time DESC, ingest_seq DESC) = 1
),
e AS (
  SELECT regexp_extract(x, '^(.*)[$:]([^$:]*)$', 1) AS k, trim(regexp_extract(x, '^(.*)[$:]([^$:]*)$', 2)) AS v
  FROM l, unnest(l.page_fans_gender_age) u(x)
),
cells AS (
  SELECT k, sum(CAST(v AS BIGINT)) AS fans FROM e
  WHERE regexp_matches(v, '^-?[0-9]+$') AND regexp_matches(k, '^[FMU]\\.[0-9]+(-[0-9]+|\\+)$')
  GROUP BY k
),
g AS (SELECT * FROM (VALUES ('F'), ('M'), ('U')) t(g)),
out AS (
  SELECT 'gender' AS dimension, g.g AS bucket, coalesce(sum(c.fans), 0) AS fans
  FROM g LEFT JOIN cells c ON substr(c.k, 1, 1) = g.g GROUP BY g.g
  UNION ALL
  SELECT 'age', split_part(k, '.', 2), sum(fans) FROM cells GROUP BY 2
  UNION ALL
  SELECT 'cell', k, fans FROM cells
)
SELECT dimension, bucket, CAST(fans AS BIGINT) AS fans,
  dimension = 'cell' AND row_number() OVER (PARTITION BY dimension ORDER BY fans DESC, bucket) = 1 AS is_max
FROM out
""")

LOCATIONS_SQL = bind_sql("""
WITH lc AS (
  SELECT 'country' AS dimension, page_fans_country AS arr FROM fb_page_insights
  WHERE len(page_fans_country) > 0
    AND CAST(timezone('$TZ', created_time) AS DATE) <= DATE '$END'
  QUALIFY row_number() OVER (PARTITION BY page_id ORDER BY saving_time DESC, ingest_seq DESC) = 1
),
lt AS (
  SELECT 'city' AS dimension, page_fans_city AS arr FROM fb_page_insights
  WHERE len(page_fans_city) > 0
    AND CAST(timezone('$TZ', created_time) AS DATE) <= DATE '$END'
  QUALIFY row_number() OVER (PARTITION BY page_id ORDER BY saving_time DESC, ingest_seq DESC) = 1
),
e AS (
  SELECT dimension, regexp_extract(x, '^(.*)[$:]([^$:]*)$', 1) AS k,
    trim(regexp_extract(x, '^(.*)[$:]([^$:]*)$', 2)) AS v
  FROM (SELECT * FROM lc UNION ALL SELECT * FROM lt) a, unnest(a.arr) u(x)
),
t AS (
  SELECT dimension, k AS name, sum(CAST(v AS BIGINT)) AS fans FROM e
  WHERE regexp_matches(v, '^-?[0-9]+$') GROUP BY 1, 2
)
SELECT dimension, name, CAST(fans AS BIGINT) AS fans,
  CAST(row_number() OVER (PARTITION BY dimension ORDER BY fans DESC, name) AS INTEGER) AS rank
FROM t
""")
