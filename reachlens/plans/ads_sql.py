"""Reference SQL for the paid ads reports, for the standing request.

Every account over the range and zone of the standing request (placeholders
are filled by ``bind_sql``).
"""

from reachlens.plans.requests import bind_sql


AD_DAYS = """
ad_days AS (
  SELECT * FROM ad_daily_insights
  QUALIFY row_number() OVER (PARTITION BY ad_id, insights_date ORDER BY inserted_at DESC, ingest_seq DESC) = 1
),
cur AS (SELECT * FROM ad_days WHERE insights_date BETWEEN DATE '$START' AND DATE '$END'),
camp AS (
  SELECT * FROM ad_campaigns
  QUALIFY row_number() OVER (PARTITION BY campaign_id ORDER BY inserted_at DESC, objective DESC NULLS LAST,
    name DESC NULLS LAST, status DESC NULLS LAST, effective_status DESC NULLS LAST) = 1
),
folded AS (
  SELECT campaign_id, name, status, effective_status, objective,
    CASE WHEN objective IN ('OUTCOME_AWARENESS', 'BRAND_AWARENESS', 'REACH') THEN 'awareness'
         WHEN objective IN ('OUTCOME_TRAFFIC', 'TRAFFIC') THEN 'traffic'
         WHEN objective IN ('OUTCOME_ENGAGEMENT', 'ENGAGEMENT', 'VIDEO_VIEWS', 'MESSAGES') THEN 'engagement'
         WHEN objective IN ('OUTCOME_LEADS', 'LEAD_GENERATION') THEN 'leads'
         WHEN objective IN ('OUTCOME_APP_PROMOTION', 'APP_INSTALLS') THEN 'app_promotion'
         WHEN objective IN ('OUTCOME_SALES', 'CONVERSIONS', 'CATALOG_SALES', 'STORE_VISITS') THEN 'sales' END AS fo
  FROM camp
)"""

SUMMARY_SQL = bind_sql(f"""
WITH {AD_DAYS},
p AS (
  SELECT CASE WHEN insights_date >= DATE '$START' THEN 'current' ELSE 'previous' END AS period,
    coalesce(sum(coalesce(spend, 0)), 0) AS spend, coalesce(sum(coalesce(reach, 0)), 0) AS reach,
    coalesce(sum(coalesce(impressions, 0)), 0) AS impressions, coalesce(sum(coalesce(clicks, 0)), 0) AS clicks
  FROM ad_days WHERE insights_date BETWEEN DATE '$PREV_START' AND DATE '$END' GROUP BY 1
),
w AS (
  SELECT per.period, coalesce(spend, 0) AS spend, coalesce(reach, 0) AS reach,
    coalesce(impressions, 0) AS impressions, coalesce(clicks, 0) AS clicks
  FROM (VALUES ('current'), ('previous')) per(period) LEFT JOIN p ON p.period = per.period
),
r AS (
  SELECT period, spend, reach, impressions, clicks,
    CASE WHEN impressions = 0 THEN 0.0 ELSE 1000.0 * spend / impressions END AS cpm,
    CASE WHEN clicks = 0 THEN 0.0 ELSE spend / clicks END AS cpc,
    CASE WHEN impressions = 0 THEN 0.0 ELSE 100.0 * clicks / impressions END AS ctr
  FROM w
),
m AS (
  UNPIVOT r ON spend, reach, impressions, clicks, cpm, cpc, ctr INTO NAME metric VALUE v
),
c AS (
  SELECT metric, sum(CASE WHEN period = 'current' THEN v END)::DOUBLE AS cur,
    sum(CASE WHEN period = 'previous' THEN v END)::DOUBLE AS prev
  FROM m GROUP BY metric
)
SELECT metric, cur AS current, prev AS previous,
  CASE WHEN prev <> 0 THEN 100.0 * (cur - prev) / abs(prev) WHEN cur <> 0 THEN 100.0 ELSE 0.0 END AS change_pct
FROM c
""")

TREND_SQL = bind_sql(f"""
WITH {AD_DAYS},
cal AS (SELECT CAST(d AS DATE) AS day FROM range(DATE '$START', DATE '$END_NEXT', INTERVAL 1 DAY) t(d)),
d AS (
  SELECT insights_date AS day, sum(coalesce(spend,0)) AS spend, sum(coalesce(impressions,0)) AS impressions,
    sum(coalesce(reach,0)) AS reach, sum(coalesce(clicks,0)) AS clicks
  FROM cur GROUP BY 1
),
s AS (
  SELECT c.day, coalesce(spend, 0.0) AS spend, coalesce(impressions, 0) AS impressions,
    coalesce(reach, 0) AS reach, coalesce(clicks, 0) AS clicks
  FROM cal c LEFT JOIN d ON d.day = c.day
)
SELECT day, CAST(spend AS DOUBLE) AS spend, CAST(impressions AS BIGINT) AS impressions,
  CAST(reach AS BIGINT) AS reach, CAST(clicks AS BIGINT) AS clicks,
  CASE WHEN impressions = 0 THEN 0.0 ELSE 100.0 * clicks / impressions END AS ctr,
  CASE WHEN clicks = 0 THEN 0.0 ELSE spend / clicks END AS cpc,
  CASE WHEN impressions = 0 THEN 0.0 ELSE 1000.0 * spend / impressions END AS cpm,
  CASE WHEN reach = 0 THEN 0.0 ELSE impressions / reach END AS frequency
FROM s
""")

RESULTS_BY_OBJECTIVE_SQL = bind_sql(f"""
WITH {AD_DAYS},
j AS (SELECT cur.*, f.fo FROM cur JOIN folded f ON f.campaign_id = cur.campaign_id WHERE f.fo IS NOT NULL),
g AS (
  SELECT fo, sum(coalesce(spend,0)) AS spend, count(DISTINCT campaign_id) AS campaigns,
    sum(coalesce(reach,0)) AS reach, sum(coalesce(clicks,0)) AS clicks,
    sum(coalesce(actions_post_engagement,0)) AS eng, sum(coalesce(actions_lead,0)) AS lead,
    sum(coalesce(actions_offsite_conversion_fb_pixel_lead,0)) AS plead,
    sum(coalesce(actions_purchase,0)) AS buy, sum(coalesce(actions_offsite_conversion_fb_pixel_purchase,0)) AS pbuy,
    sum(coalesce(actions_mobile_app_install,0)) AS inst
  FROM j GROUP BY fo
),
r AS (
  SELECT fo, spend, campaigns,
    CASE fo WHEN 'awareness' THEN reach WHEN 'traffic' THEN clicks WHEN 'engagement' THEN eng
      WHEN 'leads' THEN CASE WHEN lead <> 0 THEN lead ELSE plead END
      WHEN 'app_promotion' THEN inst
      WHEN 'sales' THEN CASE WHEN buy <> 0 THEN buy ELSE pbuy END END AS results
  FROM g
)
SELECT o.objective, CAST(coalesce(results, 0) AS BIGINT) AS results, CAST(coalesce(spend, 0) AS DOUBLE) AS spend,
  CASE WHEN coalesce(results, 0) = 0 THEN 0.0 ELSE spend / results END AS cost_per_result,
  CAST(coalesce(campaigns, 0) AS BIGINT) AS campaigns
FROM (VALUES ('awareness'), ('traffic'), ('engagement'), ('leads'), ('app_promotion'), ('sales')) o(objective)
LEFT JOIN r ON r.fo = o.objective
""")

RANKED_SQL = bind_sql(f"""
WITH {AD_DAYS},
g AS (SELECT campaign_id, sum(coalesce(spend,0)) AS spend, sum(coalesce(impressions,0)) AS impressions,
        sum(coalesce(clicks,0)) AS clicks FROM cur GROUP BY campaign_id),
r AS (SELECT g.*, coalesce(f.name, '') AS name,
        row_number() OVER (ORDER BY g.spend DESC, g.campaign_id) AS rnk
      FROM g LEFT JOIN folded f ON f.campaign_id = g.campaign_id)
SELECT CAST(rnk AS INTEGER) AS rank, campaign_id AS entity_id, name, CAST(spend AS DOUBLE) AS value,
  CAST(spend AS DOUBLE) AS spend, CAST(impressions AS BIGINT) AS impressions, CAST(clicks AS BIGINT) AS clicks
FROM r WHERE rnk <= 20
""")

ENTITY_TABLE_SQL = bind_sql(f"""
WITH {AD_DAYS},
g AS (
  SELECT campaign_id, sum(coalesce(spend,0)) AS spend, sum(coalesce(impressions,0)) AS impressions,
    sum(coalesce(reach,0)) AS reach, sum(coalesce(clicks,0)) AS clicks,
    sum(coalesce(actions_post_engagement,0)) AS eng, sum(coalesce(actions_lead,0)) AS lead,
    sum(coalesce(actions_offsite_conversion_fb_pixel_lead,0)) AS plead,
    sum(coalesce(actions_purchase,0)) AS buy, sum(coalesce(actions_offsite_conversion_fb_pixel_purchase,0)) AS pbuy,
    sum(coalesce(actions_mobile_app_install,0)) AS inst
  FROM cur GROUP BY campaign_id
),
t AS (
  SELECT g.campaign_id, coalesce(f.name, '') AS name, coalesce(f.status, '') AS status,
    coalesce(f.objective, '') AS objective, spend, impressions, reach, clicks,
    coalesce(CASE f.fo WHEN 'awareness' THEN reach WHEN 'traffic' THEN clicks WHEN 'engagement' THEN eng
      WHEN 'leads' THEN CASE WHEN lead <> 0 THEN lead ELSE plead END
      WHEN 'app_promotion' THEN inst
      WHEN 'sales' THEN CASE WHEN buy <> 0 THEN buy ELSE pbuy END END, 0) AS results
  FROM g LEFT JOIN folded f ON f.campaign_id = g.campaign_id
),
r AS (SELECT *, row_number() OVER (ORDER BY spend DESC, campaign_id) AS position, count(*) OVER () AS total_rows FROM t)
SELECT CAST(position AS BIGINT) AS position, campaign_id, name, status, objective, CAST(spend AS DOUBLE) AS spend,
  CAST(impressions AS BIGINT) AS impressions, CAST(reach AS BIGINT) AS reach, CAST(clicks AS BIGINT) AS clicks,
  CAST(results AS BIGINT) AS results,
  CASE WHEN impressions = 0 THEN 0.0 ELSE 100.0 * clicks / impressions END AS ctr,
  CASE WHEN clicks = 0 THEN 0.0 ELSE spend / clicks END AS cpc,
  CASE WHEN impressions = 0 THEN 0.0 ELSE 1000.0 * spend / impressions END AS cpm,
  CAST(total_rows AS BIGINT) AS total_rows
FROM r WHERE position <= 10
""")

FACETS_SQL = bind_sql(f"""
WITH {AD_DAYS}
SELECT DISTINCT facet, value FROM (
  SELECT 'status' AS facet, trim(status) AS value FROM camp
  UNION ALL SELECT 'effective_status', trim(effective_status) FROM camp
  UNION ALL SELECT 'objective', trim(objective) FROM camp
) WHERE value IS NOT NULL AND value <> ''
""")
