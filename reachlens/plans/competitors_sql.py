"""Reference SQL for the competitor reports, for the standing request.

Every page over the range and zone of the standing request (placeholders
are filled by ``bind_sql``); drill-downs open media type 'video' and tag
'fauxno'.
"""

from reachlens.plans.requests import bind_sql

LATEST = """
lp AS (
  SELECT *, CAST(timezone('$TZ', created_at) AS DATE) AS day,
    coalesce("like",0)+coalesce(love,0)+coalesce(haha,0)+coalesce(wow,0)+coalesce(sad,0)+coalesce(angry,0)
      +coalesce(comments,0)+coalesce(shares,0) AS eng,
    CASE WHEN coalesce(trim(media_type), '') = '' THEN 'unknown' ELSE lower(media_type) END AS kind
  FROM competitor_posts
  QUALIFY row_number() OVER (PARTITION BY post_id ORDER BY inserted_at DESC, ingest_seq DESC) = 1
),
cp AS (SELECT * FROM lp WHERE day BETWEEN DATE '$START' AND DATE '$END'),
pages AS (SELECT DISTINCT facebook_id AS page_id FROM competitor_posts)"""

FILLS = """
obs AS (
  SELECT page_id, CAST(timezone('UTC', inserted_at) AS DATE) AS day,
    arg_min(followers_count, (inserted_at, ingest_seq)) AS v
  FROM competitor_profiles WHERE coalesce(followers_count, 0) <> 0 GROUP BY 1, 2
),
nx AS (
  SELECT page_id, day, v, lead(day) OVER (PARTITION BY page_id ORDER BY day) AS d1,
    lead(v) OVER (PARTITION BY page_id ORDER BY day) AS v1
  FROM obs
),
syn AS (
  SELECT page_id, CAST(day + CAST(i AS INTEGER) AS DATE) AS day,
    greatest(0, v + CAST(trunc((v1 - v) * i / (d1 - day)) AS BIGINT)) AS v
  FROM nx, range(1, CAST(d1 - day AS BIGINT)) r(i) WHERE d1 - day > 1
),
fills AS (
  SELECT page_id, day, CAST(v AS BIGINT) AS followers_count, false AS synthetic FROM obs
  UNION ALL
  SELECT page_id, day, CAST(v AS BIGINT), true FROM syn
)"""

ACTIVITY_BY_TYPE_SQL = bind_sql(f"""
WITH {LATEST},
pp AS (
  SELECT facebook_id, kind, count(*) AS posts, sum(eng) AS eng, coalesce(max(followers_count), 0) AS fol
  FROM cp GROUP BY 1, 2
)
SELECT kind AS media_type, CAST(sum(posts) AS BIGINT) AS posts,
  CAST(sum(eng / posts) AS DOUBLE) AS mean_engagement_sum,
  CAST(sum(CASE WHEN fol = 0 THEN 0.0 ELSE 100.0 * (eng / posts) / fol END) AS DOUBLE) AS rate_sum
FROM pp GROUP BY kind
""")

TYPE_DETAIL_SQL = bind_sql(f"""
WITH {LATEST},
pp AS (
  SELECT facebook_id AS page_id, count(*) AS posts, sum(eng) AS eng, coalesce(max(followers_count), 0) AS fol
  FROM cp WHERE kind = 'video' GROUP BY 1
)
SELECT p.page_id, CAST(coalesce(posts, 0) AS BIGINT) AS posts, CAST(coalesce(eng, 0) AS BIGINT) AS engagement,
  CASE WHEN coalesce(posts, 0) = 0 THEN 0.0 ELSE eng / posts END AS mean_engagement,
  CASE WHEN coalesce(posts, 0) = 0 OR coalesce(fol, 0) = 0 THEN 0.0 ELSE 100.0 * (eng / posts) / fol END AS rate,
  coalesce(posts, 0) / $DAYS.0 AS posts_per_day, coalesce(posts, 0) / $WEEKS.0 AS posts_per_week
FROM pages p LEFT JOIN pp ON pp.page_id = p.page_id
""")

TOP_AND_LEAST_SQL = bind_sql(f"""
WITH {LATEST},
t AS (
  SELECT facebook_id AS page_id, post_id, created_at, eng,
    row_number() OVER (PARTITION BY facebook_id ORDER BY eng DESC, created_at, post_id) AS r
  FROM cp
),
l AS (
  SELECT *, row_number() OVER (PARTITION BY page_id ORDER BY eng, created_at, post_id) AS r2 FROM t WHERE r > 5
)
SELECT page_id, 'top' AS side, CAST(r AS INTEGER) AS rank, post_id, created_at, CAST(eng AS BIGINT) AS engagement
FROM t WHERE r <= 5
UNION ALL
SELECT page_id, 'least', CAST(r2 AS INTEGER), post_id, created_at, CAST(eng AS BIGINT) FROM l WHERE r2 <= 5
""")

HASHTAGS_SQL = bind_sql(f"""
WITH {LATEST},
u AS (
  SELECT facebook_id, post_id, eng, regexp_replace(lower(h), '^#', '') AS tag
  FROM cp, unnest(coalesce(hashtags, [])) x(h)
),
u2 AS (SELECT * FROM u WHERE tag <> ''),
pp AS (
  SELECT tag, facebook_id, count(*) AS uses, count(DISTINCT post_id) AS posts FROM u2 GROUP BY 1, 2
),
pe AS (SELECT tag, facebook_id, sum(eng) AS eng FROM (SELECT DISTINCT tag, facebook_id, post_id, eng FROM u2) GROUP BY 1, 2),
g AS (
  SELECT pp.tag, sum(uses) AS uses, sum(posts) AS posts, list_sort(list(pp.facebook_id)) AS competitors,
    sum(pe.eng / pp.posts) AS ratio
  FROM pp JOIN pe ON pe.tag = pp.tag AND pe.facebook_id = pp.facebook_id GROUP BY pp.tag
),
r AS (SELECT *, row_number() OVER (ORDER BY uses DESC, posts DESC, tag) AS rnk FROM g)
SELECT CAST(rnk AS INTEGER) AS rank, tag, CAST(uses AS BIGINT) AS uses, CAST(posts AS BIGINT) AS posts,
  competitors, CAST(ratio AS DOUBLE) AS engagement_ratio_sum
FROM r WHERE rnk <= 10
""")

HASHTAG_DETAIL_SQL = bind_sql(f"""
WITH {LATEST},
m AS (
  SELECT * FROM cp WHERE list_contains(
    list_filter(list_transform(coalesce(hashtags, []), lambda h: regexp_replace(lower(h), '^#', '')), lambda t: t <> ''),
    'fauxno')
)
SELECT facebook_id AS page_id, CAST(count(*) AS BIGINT) AS posts, CAST(sum(eng) AS BIGINT) AS engagement,
  sum(eng) / count(*) AS per_post,
  CASE WHEN coalesce(max(followers_count), 0) = 0 THEN 0.0 ELSE sum(eng) / max(followers_count) END AS per_follower
FROM m GROUP BY facebook_id
""")

REACTIONS_SQL = bind_sql(f"""
WITH {LATEST},
pp AS (
  SELECT facebook_id AS page_id, count(*) AS posts, sum(coalesce("like",0)) AS lk, sum(coalesce(love,0)) AS lv,
    sum(coalesce(haha,0)) AS hh, sum(coalesce(wow,0)) AS ww, sum(coalesce(sad,0)) AS sd,
    sum(coalesce(angry,0)) AS ag, sum(coalesce(thankful,0)) AS th, sum(coalesce(comments,0)) AS cm,
    sum(coalesce(shares,0)) AS sh, sum(eng) AS eng
  FROM cp GROUP BY 1
)
SELECT p.page_id, CAST(coalesce(posts,0) AS BIGINT) AS posts, CAST(coalesce(lk,0) AS BIGINT) AS "like",
  CAST(coalesce(lv,0) AS BIGINT) AS love, CAST(coalesce(hh,0) AS BIGINT) AS haha, CAST(coalesce(ww,0) AS BIGINT) AS wow,
  CAST(coalesce(sd,0) AS BIGINT) AS sad, CAST(coalesce(ag,0) AS BIGINT) AS angry,
  CAST(coalesce(th,0) AS BIGINT) AS thankful, CAST(coalesce(cm,0) AS BIGINT) AS comments,
  CAST(coalesce(sh,0) AS BIGINT) AS shares, CAST(coalesce(eng,0) AS BIGINT) AS engagement
FROM pages p LEFT JOIN pp ON pp.page_id = p.page_id
""")

ENGAGEMENT_SERIES_SQL = bind_sql(f"""
WITH {LATEST},
cal AS (SELECT CAST(d AS DATE) AS day FROM range(DATE '$START', DATE '$END_NEXT', INTERVAL 1 DAY) t(d)),
d AS (SELECT facebook_id AS page_id, day, count(*) AS posts, sum(eng) AS eng FROM cp GROUP BY 1, 2)
SELECT p.page_id, c.day, CAST(coalesce(posts, 0) AS BIGINT) AS posts, CAST(coalesce(eng, 0) AS BIGINT) AS engagement
FROM pages p CROSS JOIN cal c LEFT JOIN d ON d.page_id = p.page_id AND d.day = c.day
""")

LEADERBOARD_SQL = bind_sql("""
WITH pk AS (
  SELECT post_id, any_value(facebook_id) AS page_id,
    coalesce(max("like"),0)+coalesce(max(love),0)+coalesce(max(haha),0)+coalesce(max(wow),0)+coalesce(max(sad),0)
      +coalesce(max(angry),0)+coalesce(max(comments),0)+coalesce(max(shares),0) AS eng
  FROM competitor_posts
  WHERE CAST(timezone('$TZ', created_at) AS DATE) BETWEEN DATE '$START' AND DATE '$END'
  GROUP BY post_id
),
g AS (SELECT page_id, count(*) AS posts, sum(eng) AS eng FROM pk GROUP BY page_id)
SELECT CAST(row_number() OVER (ORDER BY eng DESC, page_id) AS INTEGER) AS rank, page_id,
  CAST(posts AS BIGINT) AS posts, CAST(eng AS BIGINT) AS engagement
FROM g
""")

BIOGRAPHIES_SQL = """
WITH l AS (
  SELECT * FROM competitor_profiles
  QUALIFY row_number() OVER (PARTITION BY page_id ORDER BY inserted_at DESC, ingest_seq DESC) = 1
)
SELECT page_id, page_name, coalesce(biography, '') AS biography,
  CAST(length(coalesce(biography, '')) AS INTEGER) AS bio_length, followers_count
FROM l
"""

FILL_FOLLOWERS_SQL = f"""
WITH {FILLS}
SELECT page_id, day, followers_count, synthetic FROM fills
"""

FOLLOWER_SERIES_SQL = bind_sql(f"""
WITH {FILLS},
pages AS (SELECT DISTINCT page_id FROM competitor_profiles),
cal AS (SELECT CAST(d AS DATE) AS day FROM range(DATE '$START', DATE '$END_NEXT', INTERVAL 1 DAY) t(d))
SELECT p.page_id, c.day, CAST(coalesce(f.followers_count, 0) AS BIGINT) AS followers_count,
  coalesce(f.synthetic, false) AS synthetic
FROM pages p CROSS JOIN cal c LEFT JOIN fills f ON f.page_id = p.page_id AND f.day = c.day
""")

TYPE_MIX_SQL = bind_sql(f"""
WITH {LATEST}
SELECT facebook_id AS page_id, kind AS media_type, CAST(count(*) AS BIGINT) AS posts,
  CAST(sum(eng) AS BIGINT) AS engagement, CAST(floor(count(*) / $WEEKS.0) AS BIGINT) AS posts_per_week
FROM cp GROUP BY 1, 2
""")
