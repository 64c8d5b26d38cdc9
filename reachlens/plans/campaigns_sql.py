"""Reference SQL for the campaign and label reports, for the standing request.

Every group is selected, both platforms, UTC dates of the standing request
(placeholders are filled by ``bind_sql``); the previous period is the same
number of days before the start.
"""

from reachlens.plans.requests import bind_sql

MEMBERS = """
fbl AS (
  SELECT *, coalesce("like",0)+coalesce(love,0)+coalesce(haha,0)+coalesce(wow,0)+coalesce(sad,0)+coalesce(angry,0)
    +coalesce(comments,0)+coalesce(shares,0)+coalesce(post_clicks,0) AS eng,
    coalesce(post_impressions,0) AS imp, coalesce(post_impressions_unique,0) AS rch
  FROM fb_post_snapshots
  QUALIFY row_number() OVER (PARTITION BY post_id ORDER BY saving_time DESC, ingest_seq DESC) = 1
),
igl AS (
  SELECT *, coalesce(like_count,0)+coalesce(comments_count,0)+coalesce(saved,0) AS eng,
    coalesce(views,0) AS imp, coalesce(reach,0) AS rch
  FROM ig_post_snapshots
  QUALIFY row_number() OVER (PARTITION BY media_id ORDER BY stored_event_at DESC, ingest_seq DESC) = 1
),
allp AS (
  SELECT 'facebook' AS platform, post_id, created_time AS created_at, media_type, eng, imp, rch FROM fbl
  UNION ALL
  SELECT 'instagram', media_id, post_created_at, media_type, eng, imp, rch FROM igl
),
pub AS (
  SELECT DISTINCT plan_id, platform, posted_id, regexp_extract(posted_id, '[^_]*$') AS suffix
  FROM plan_postings WHERE platform IS NOT NULL AND posted_id IS NOT NULL
),
grp_all AS (
  SELECT DISTINCT 'campaign' AS kind, folder_id AS group_id, plan_id FROM plan_postings WHERE folder_id <> ''
  UNION
  SELECT DISTINCT 'label', l, plan_id FROM plan_postings, unnest(labels) u(l) WHERE l <> ''
),
grp AS (SELECT * FROM grp_all WHERE plan_id IN (SELECT plan_id FROM pub)),
res AS (
  SELECT p.plan_id, p.platform, i.media_id AS post_id FROM pub p JOIN igl i
    ON p.platform = 'instagram' AND i.media_id = p.posted_id
  UNION
  SELECT p.plan_id, p.platform, f.post_id FROM pub p JOIN fbl f
    ON p.platform = 'facebook' AND (f.post_id = p.posted_id OR (p.suffix <> '' AND ends_with(f.permalink, p.suffix)))
),
members AS (
  SELECT DISTINCT g.kind, g.group_id, r.platform, r.post_id FROM grp g JOIN res r ON r.plan_id = g.plan_id
)"""

MEMBERS_SQL = f"""
WITH {MEMBERS}
SELECT kind, group_id, platform, post_id FROM members
"""

DATED = """
dated AS (
  SELECT platform, post_id, eng, imp, CAST(timezone('UTC', created_at) AS DATE) AS date,
    CASE WHEN CAST(timezone('UTC', created_at) AS DATE) BETWEEN DATE '$START' AND DATE '$END' THEN 'current'
         WHEN CAST(timezone('UTC', created_at) AS DATE) BETWEEN DATE '$START' - INTERVAL $DAYS DAY
              AND DATE '$START' - INTERVAL 1 DAY THEN 'previous' END AS period
  FROM allp
)"""

SUMMARY_SQL = bind_sql(f"""
WITH {MEMBERS}, {DATED},
u AS (SELECT DISTINCT platform, post_id FROM members),
per AS (
  SELECT d.period, count(*) AS posts, sum(eng) AS eng, sum(imp) AS imp
  FROM u JOIN dated d ON d.platform = u.platform AND d.post_id = u.post_id
  WHERE d.period IS NOT NULL GROUP BY d.period
),
w AS (
  SELECT p.period, coalesce(posts, 0) AS posts, coalesce(eng, 0) AS engagement, coalesce(imp, 0) AS impressions,
    CASE WHEN coalesce(imp, 0) = 0 THEN 0.0 ELSE eng / imp END AS engagement_per_impression
  FROM (VALUES ('current'), ('previous')) p(period) LEFT JOIN per ON per.period = p.period
),
m AS (
  SELECT 'posts' AS metric, period, CAST(posts AS DOUBLE) AS v FROM w
  UNION ALL SELECT 'engagement', period, CAST(engagement AS DOUBLE) FROM w
  UNION ALL SELECT 'impressions', period, CAST(impressions AS DOUBLE) FROM w
  UNION ALL SELECT 'engagement_per_impression', period, engagement_per_impression FROM w
),
c AS (SELECT metric, sum(CASE WHEN period = 'current' THEN v END) AS cur,
        sum(CASE WHEN period = 'previous' THEN v END) AS prev FROM m GROUP BY metric)
SELECT metric, cur AS current, prev AS previous,
  CASE WHEN prev <> 0 THEN 100.0 * (cur - prev) / abs(prev) WHEN cur <> 0 THEN 100.0 ELSE 0.0 END AS change_pct
FROM c
""")

BREAKDOWN_SQL = bind_sql(f"""
WITH {MEMBERS}, {DATED},
per AS (
  SELECT m.kind, m.group_id, d.period, count(*) AS posts, sum(eng) AS eng, sum(imp) AS imp
  FROM members m JOIN dated d ON d.platform = m.platform AND d.post_id = m.post_id
  WHERE d.period IS NOT NULL GROUP BY 1, 2, 3
),
groups AS (SELECT DISTINCT kind, group_id FROM grp_all)
SELECT g.kind, g.group_id, p.period, CAST(coalesce(posts, 0) AS BIGINT) AS posts,
  CAST(coalesce(eng, 0) AS BIGINT) AS engagement, CAST(coalesce(imp, 0) AS BIGINT) AS impressions
FROM groups g CROSS JOIN (VALUES ('current'), ('previous')) p(period)
LEFT JOIN per ON per.kind = g.kind AND per.group_id = g.group_id AND per.period = p.period
""")

SERIES_SQL = bind_sql(f"""
WITH {MEMBERS}, {DATED},
per AS (
  SELECT m.kind, m.group_id, d.date, count(*) AS posts, sum(eng) AS eng, sum(imp) AS imp
  FROM members m JOIN dated d ON d.platform = m.platform AND d.post_id = m.post_id
  WHERE d.period = 'current' GROUP BY 1, 2, 3
)
SELECT CAST(row_number() OVER (ORDER BY date DESC, kind, group_id) AS BIGINT) AS position, kind, group_id, date,
  CAST(posts AS BIGINT) AS posts, CAST(eng AS BIGINT) AS engagement, CAST(imp AS BIGINT) AS impressions
FROM per
""")

UNMAPPED_SQL = f"""
WITH {MEMBERS}
SELECT g.kind, g.group_id, CAST(count(DISTINCT g.plan_id) AS BIGINT) AS plans
FROM grp_all g WHERE NOT EXISTS (SELECT 1 FROM members m WHERE m.kind = g.kind AND m.group_id = g.group_id)
GROUP BY 1, 2
"""

SCORECARD_SQL = f"""
WITH {MEMBERS},
l AS (SELECT DISTINCT platform, post_id FROM members)
SELECT a.platform, a.post_id, coalesce(a.media_type, '') AS media_type, CAST(a.eng AS BIGINT) AS engagement,
  CAST(a.imp AS BIGINT) AS impressions, CAST(a.rch AS BIGINT) AS reach,
  CASE WHEN a.imp = 0 THEN 0.0 ELSE 100.0 * a.eng / a.imp END AS engagement_rate
FROM l JOIN allp a ON a.platform = l.platform AND a.post_id = l.post_id
"""
