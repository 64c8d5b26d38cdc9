"""Reference SQL for topics side by side and their largest accounts, for the standing request."""

from reachlens.plans.requests import bind_sql

CURRENT = """
newest AS (
  SELECT topic_id, platform, mention_id, max(updated_at) AS updated_at FROM stored_mentions GROUP BY ALL),
mentions AS (
  SELECT topic_id, platform, mention_id, max(posted_at) AS posted_at, max(post_irrelevant) AS post_irrelevant,
    max(author_id) AS author_id, max(author_followers) AS author_followers,
    coalesce(max(total_engagement), 0) AS engagement, lower(max(sentiment_label)) AS mood
  FROM stored_mentions JOIN newest USING (topic_id, platform, mention_id, updated_at) GROUP BY ALL),
counted AS (
  SELECT * FROM mentions
  WHERE timezone('UTC', posted_at) >= DATE '$START' AND timezone('UTC', posted_at) < DATE '$END_NEXT'
    AND post_irrelevant IS DISTINCT FROM true)
"""

SHARE_OF_VOICE_SQL = bind_sql(f"""
WITH {CURRENT},
audience AS (
  SELECT topic_id, count(*) AS authors, sum(followers) AS reach FROM (
    SELECT topic_id, platform, author_id, max(author_followers) AS followers FROM counted
    WHERE author_id <> '' GROUP BY ALL) GROUP BY topic_id),
totals AS (
  SELECT topic_id, count(*) AS mentions, sum(engagement) AS engagement,
    count(*) FILTER (mood = 'positive') AS pos, count(*) FILTER (mood = 'negative') AS neg,
    coalesce(sum(engagement) FILTER (mood = 'positive'), 0) AS pos_engagement,
    coalesce(sum(engagement) FILTER (mood IN ('positive', 'negative')), 0) AS mood_engagement
  FROM counted GROUP BY topic_id)
SELECT workspace_id, topic_id, CAST(coalesce(mentions, 0) AS BIGINT) AS mentions,
  coalesce(100.0 * mentions / nullif(sum(mentions) OVER (PARTITION BY workspace_id), 0), 0) AS share_pct,
  CAST(coalesce(authors, 0) AS BIGINT) AS authors, CAST(coalesce(reach, 0) AS BIGINT) AS reach,
  CAST(coalesce(engagement, 0) AS BIGINT) AS engagement,
  coalesce(100.0 * pos / mentions, 0) AS positive_pct, coalesce(100.0 * neg / mentions, 0) AS negative_pct,
  coalesce(100.0 * pos_engagement / nullif(mood_engagement, 0), 50) AS sentiment_score
FROM (SELECT DISTINCT workspace_id, topic_id FROM listening_topics)
LEFT JOIN totals USING (topic_id) LEFT JOIN audience USING (topic_id)
""")

TOP_VOICES_SQL = bind_sql(f"""
WITH {CURRENT},
accounts AS (
  SELECT topic_id, platform, author_id, coalesce(max(author_followers), 0) AS followers, count(*) AS mentions,
    CAST(sum(engagement) AS BIGINT) AS engagement
  FROM counted WHERE author_id <> '' GROUP BY ALL)
SELECT topic_id, CAST(row_number() OVER (PARTITION BY topic_id
    ORDER BY followers DESC, mentions DESC, platform, author_id) AS INTEGER) AS rank,
  platform, author_id, followers, mentions, engagement
FROM accounts QUALIFY rank <= 5
""")
