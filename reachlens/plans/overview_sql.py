"""Reference SQL for the overview rollups and reports, for the standing request.

Every account, UTC dates of the standing request (placeholders are filled
by ``bind_sql``). The standing range is not a single calendar month, so the
previous period is the same number of days before the start.
"""

from reachlens.plans.requests import bind_sql

POSTS = """
fbl AS (
  SELECT * FROM fb_post_snapshots
  QUALIFY row_number() OVER (PARTITION BY post_id ORDER BY saving_time DESC, ingest_seq DESC) = 1
),
igl AS (
  SELECT * FROM ig_post_snapshots
  QUALIFY row_number() OVER (PARTITION BY media_id ORDER BY stored_event_at DESC, ingest_seq DESC) = 1
),
allp AS (
  SELECT 'facebook' AS platform, page_id AS account_id, post_id, created_time AS created_at, false AS is_story,
    coalesce("like",0)+coalesce(love,0)+coalesce(haha,0)+coalesce(wow,0)+coalesce(sad,0)+coalesce(angry,0) AS reactions,
    coalesce(comments,0) AS comments, coalesce(shares,0) AS shares, coalesce(post_clicks,0) AS clicks,
    coalesce(post_impressions,0) AS impressions, coalesce(post_impressions_unique,0) AS reach, 0 AS saves,
    coalesce(post_video_views,0) AS video_views
  FROM fbl
  UNION ALL
  SELECT 'instagram', instagram_id, media_id, post_created_at,
    upper(coalesce(entity_type,'')) = 'STORY' OR upper(coalesce(media_type,'')) = 'STORY',
    coalesce(like_count,0), coalesce(comments_count,0), coalesce(shares,0), 0, coalesce(views,0),
    coalesce(reach,0), coalesce(saved,0), coalesce(video_views,0)
  FROM igl
),
canon AS (
  SELECT *, CAST(timezone('UTC', created_at) AS DATE) AS date,
    CASE WHEN platform = 'facebook' THEN reactions + comments + shares ELSE reactions + comments + saves END AS roll_eng,
    CASE WHEN platform = 'facebook' THEN reactions + comments + shares + clicks
         ELSE reactions + comments + saves END AS eng
  FROM allp
)"""

FOLLOWERS = """
fol_rows AS (
  SELECT 'facebook' AS platform, page_id AS account_id, page_fans AS followers, page_follows AS follows,
    saving_time AS ingested_at, ingest_seq FROM fb_page_insights
  UNION ALL
  SELECT 'instagram', instagram_id, followers_count, followers_count, stored_event_at, ingest_seq
  FROM ig_account_insights
),
fr AS (SELECT *, CAST(timezone('UTC', ingested_at) AS DATE) AS date FROM fol_rows)"""

PERIODS = """
lab AS (SELECT 'current' AS period, DATE '$START' AS lo, DATE '$END' AS hi
        UNION ALL SELECT 'previous', CAST(DATE '$START' - INTERVAL $DAYS DAY AS DATE),
                         CAST(DATE '$START' - INTERVAL 1 DAY AS DATE))"""

POST_ROLLUP_SQL = f"""
WITH {POSTS}
SELECT date, platform, account_id, CAST(count(*) AS BIGINT) AS posts, CAST(sum(roll_eng) AS BIGINT) AS engagement,
  CAST(sum(reach) AS BIGINT) AS reach, CAST(sum(impressions) AS BIGINT) AS impressions,
  CAST(sum(reactions) AS BIGINT) AS reactions, CAST(sum(comments) AS BIGINT) AS comments,
  CAST(sum(shares) AS BIGINT) AS shares, CAST(sum(saves) AS BIGINT) AS saves,
  CAST(sum(video_views) AS BIGINT) AS video_views
FROM canon GROUP BY 1, 2, 3
"""

FOLLOWER_ROLLUP_SQL = f"""
WITH {FOLLOWERS}
SELECT date, platform, account_id, CAST(followers AS BIGINT) AS followers, ingested_at AS updated_at
FROM fr WHERE followers > 0
QUALIFY row_number() OVER (PARTITION BY date, platform, account_id ORDER BY ingested_at DESC, ingest_seq DESC) = 1
"""

SUMMARY_SQL = bind_sql(f"""
WITH {POSTS}, {FOLLOWERS}, {PERIODS},
p AS (
  SELECT lab.period, count(c.post_id) AS posts, coalesce(sum(c.eng), 0) AS engagement,
    coalesce(sum(c.impressions), 0) AS impressions, coalesce(sum(c.reach), 0) AS reach
  FROM lab LEFT JOIN canon c ON c.date BETWEEN lab.lo AND lab.hi GROUP BY lab.period
),
f AS (
  SELECT period, sum(v) AS followers FROM (
    SELECT lab.period, platform, account_id, arg_max(followers, (ingested_at, ingest_seq)) AS v
    FROM lab JOIN fr ON fr.date BETWEEN lab.lo AND lab.hi WHERE followers > 0 GROUP BY 1, 2, 3) GROUP BY period
),
w AS (SELECT lab.period, coalesce(f.followers, 0) AS followers, p.posts, p.engagement, p.impressions, p.reach
      FROM lab JOIN p ON p.period = lab.period LEFT JOIN f ON f.period = lab.period),
m AS (UNPIVOT w ON followers, posts, engagement, impressions, reach INTO NAME metric VALUE v),
c AS (SELECT metric, CAST(sum(CASE WHEN period = 'current' THEN v END) AS BIGINT) AS cur,
        CAST(sum(CASE WHEN period = 'previous' THEN v END) AS BIGINT) AS prev FROM m GROUP BY metric)
SELECT metric, cur AS current, prev AS previous, CAST(CASE WHEN prev = 0 THEN 0 ELSE cur - prev END AS BIGINT) AS difference,
  CASE WHEN prev = 0 THEN 0.0 ELSE 100.0 * (cur - prev) / prev END AS change_pct
FROM c
""")

CURRENT = """
cur_posts AS (SELECT * FROM canon WHERE date BETWEEN DATE '$START' AND DATE '$END'),
in_range AS (
  SELECT platform, account_id, arg_max(followers, (ingested_at, ingest_seq)) AS f FROM fr
  WHERE followers > 0 AND date BETWEEN DATE '$START' AND DATE '$END' GROUP BY 1, 2
),
ever AS (
  SELECT platform, account_id, arg_max(followers, (ingested_at, ingest_seq)) AS f FROM fr
  WHERE followers > 0 AND platform = 'instagram' GROUP BY 1, 2
),
acc_fol AS (
  SELECT coalesce(a.platform, b.platform) AS platform, coalesce(a.account_id, b.account_id) AS account_id,
    coalesce(a.f, b.f) AS followers
  FROM in_range a FULL JOIN ever b ON a.platform = b.platform AND a.account_id = b.account_id
)"""

BY_PLATFORM_SQL = bind_sql(f"""
WITH {POSTS}, {FOLLOWERS}, {CURRENT},
pf AS (SELECT platform, sum(followers) AS followers FROM acc_fol GROUP BY 1),
pp AS (SELECT platform, count(*) AS posts, sum(eng) AS eng, sum(impressions) AS imp, sum(reach) AS rch
       FROM cur_posts GROUP BY 1)
SELECT pf.platform, CAST(followers AS BIGINT) AS followers, CAST(coalesce(posts,0) AS BIGINT) AS posts,
  CAST(coalesce(eng,0) AS BIGINT) AS engagement, CAST(coalesce(imp,0) AS BIGINT) AS impressions,
  CAST(coalesce(rch,0) AS BIGINT) AS reach
FROM pf LEFT JOIN pp ON pp.platform = pf.platform
""")

BY_ACCOUNT_SQL = bind_sql(f"""
WITH {POSTS}, {FOLLOWERS}, {CURRENT},
pp AS (SELECT platform, account_id, count(*) AS posts, sum(eng) AS eng, sum(impressions) AS imp, sum(reach) AS rch
       FROM cur_posts GROUP BY 1, 2)
SELECT a.platform, a.account_id, CAST(followers AS BIGINT) AS followers, CAST(coalesce(posts,0) AS BIGINT) AS posts,
  CAST(coalesce(eng,0) AS BIGINT) AS engagement, CAST(coalesce(imp,0) AS BIGINT) AS impressions,
  CAST(coalesce(rch,0) AS BIGINT) AS reach
FROM acc_fol a LEFT JOIN pp ON pp.platform = a.platform AND pp.account_id = a.account_id
""")

ACCOUNT_CHANGE_SQL = bind_sql(f"""
WITH {POSTS}, {FOLLOWERS}, {PERIODS},
accts AS (
  SELECT DISTINCT 'facebook' AS platform, page_id AS account_id FROM fb_post_snapshots
  UNION SELECT DISTINCT 'facebook', page_id FROM fb_page_insights
  UNION SELECT DISTINCT 'instagram', instagram_id FROM ig_post_snapshots
  UNION SELECT DISTINCT 'instagram', instagram_id FROM ig_account_insights
),
p AS (
  SELECT lab.period, c.platform, c.account_id, count(*) AS posts, sum(c.eng) AS engagement,
    sum(c.impressions) AS impressions, sum(c.reach) AS reach
  FROM lab JOIN canon c ON c.date BETWEEN lab.lo AND lab.hi GROUP BY 1, 2, 3
),
f AS (
  SELECT lab.period, platform, account_id, arg_max(follows, (ingested_at, ingest_seq)) AS followers
  FROM lab JOIN fr ON fr.date BETWEEN lab.lo AND lab.hi WHERE follows > 0 GROUP BY 1, 2, 3
),
grid AS (SELECT a.platform, a.account_id, lab.period FROM accts a CROSS JOIN lab),
w AS (
  SELECT g.platform, g.account_id, g.period, coalesce(f.followers, 0) AS followers, coalesce(p.posts, 0) AS posts,
    coalesce(p.engagement, 0) AS engagement, coalesce(p.impressions, 0) AS impressions, coalesce(p.reach, 0) AS reach
  FROM grid g LEFT JOIN p ON p.period = g.period AND p.platform = g.platform AND p.account_id = g.account_id
  LEFT JOIN f ON f.period = g.period AND f.platform = g.platform AND f.account_id = g.account_id
),
m AS (UNPIVOT w ON followers, posts, engagement, impressions, reach INTO NAME metric VALUE v),
c AS (SELECT platform, account_id, metric, CAST(sum(CASE WHEN period = 'current' THEN v END) AS BIGINT) AS cur,
        CAST(sum(CASE WHEN period = 'previous' THEN v END) AS BIGINT) AS prev FROM m GROUP BY 1, 2, 3)
SELECT platform, account_id, metric, cur AS current, prev AS previous,
  CASE WHEN prev = 0 THEN 0.0 ELSE 100.0 * (cur - prev) / prev END AS change_pct
FROM c
""")

ACCOUNT_SERIES_SQL = bind_sql(f"""
WITH {POSTS},
d AS (
  SELECT platform, account_id, date, count(*) AS posts, sum(eng) AS eng, sum(impressions) AS imp, sum(reach) AS rch
  FROM canon WHERE date BETWEEN DATE '$START' AND DATE '$END' GROUP BY 1, 2, 3
),
r AS (
  SELECT platform, account_id, row_number() OVER (ORDER BY sum(eng) DESC, platform, account_id) AS rk
  FROM d GROUP BY 1, 2
)
SELECT d.platform, d.account_id, d.date, CAST(posts AS BIGINT) AS posts, CAST(eng AS BIGINT) AS engagement,
  CAST(imp AS BIGINT) AS impressions, CAST(rch AS BIGINT) AS reach, CAST(rk AS INTEGER) AS account_rank
FROM d JOIN r ON r.platform = d.platform AND r.account_id = d.account_id
""")

TOP_POSTS_SQL = bind_sql(f"""
WITH {POSTS},
k AS (
  SELECT *, row_number() OVER (PARTITION BY platform ORDER BY eng DESC, created_at, post_id) AS r
  FROM canon WHERE NOT is_story AND date BETWEEN DATE '$START' AND DATE '$END'
)
SELECT CAST(row_number() OVER (ORDER BY eng DESC, created_at, post_id, platform) AS INTEGER) AS position,
  platform, account_id, post_id, created_at, CAST(eng AS BIGINT) AS sort_value, CAST(eng AS BIGINT) AS engagement
FROM k WHERE r <= 20
""")

PLATFORM_SERIES_SQL = bind_sql(f"""
WITH {POSTS},
cal AS (SELECT CAST(d AS DATE) AS date FROM range(DATE '$START', DATE '$END_NEXT', INTERVAL 1 DAY) t(d)),
pl AS (SELECT * FROM (VALUES ('facebook'), ('instagram')) t(platform)),
s AS (SELECT date, platform, count(*) AS posts, sum(roll_eng) AS eng, sum(impressions) AS imp, sum(reach) AS rch
      FROM canon GROUP BY 1, 2)
SELECT c.date, pl.platform, CAST(coalesce(posts,0) AS BIGINT) AS posts, CAST(coalesce(eng,0) AS BIGINT) AS engagement,
  CAST(coalesce(imp,0) AS BIGINT) AS impressions, CAST(coalesce(rch,0) AS BIGINT) AS reach
FROM cal c CROSS JOIN pl LEFT JOIN s ON s.date = c.date AND s.platform = pl.platform
""")
