"""Reference SQL for the listening jobs and reports, for the standing request.

Every topic, posting dates of the standing request (UTC; placeholders are
filled by ``bind_sql``), newest-first feed pages of 25 and the request clock
for bulk mark-read.
"""

from reachlens.plans.requests import bind_sql

ITEMS = """
p AS (SELECT * FROM mention_payloads QUALIFY row_number() OVER (PARTITION BY ingest_seq) = 1),
typed AS (
  SELECT *, CASE WHEN NOT json_valid(raw_data) THEN 'malformed'
                 WHEN json_type(raw_data) = 'ARRAY' THEN 'ok'
                 WHEN json_type(raw_data) = 'OBJECT' AND json_type(raw_data, '$.items') = 'ARRAY' THEN 'ok'
                 ELSE 'no_items' END AS status
  FROM p
),
arr AS (
  SELECT *, CASE WHEN json_type(raw_data) = 'ARRAY' THEN CAST(raw_data AS JSON)
                 ELSE json_extract(raw_data, '$.items') END AS items
  FROM typed WHERE status = 'ok'
),
raw_items AS (
  SELECT a.ingest_seq, a.topic_id, a.platform, a.ingested_at, CAST(r.idx AS INTEGER) AS item_index,
    json_extract(a.items, '$[' || r.idx || ']') AS item
  FROM arr a, range(CAST(json_array_length(a.items) AS BIGINT)) r(idx)
),
f AS (
  SELECT *, json_type(item) = 'OBJECT' AS is_obj,
    json_extract_string(item, '$.id') AS id_,
    coalesce(nullif(json_extract_string(item, '$.text'), ''), nullif(json_extract_string(item, '$.body'), ''),
             nullif(json_extract_string(item, '$.caption'), ''), nullif(json_extract_string(item, '$.description'), ''),
             nullif(json_extract_string(item, '$.title'), '')) AS full_text,
    coalesce(nullif(json_extract_string(item, '$.author_id'), ''), nullif(json_extract_string(item, '$.owner_id'), ''),
             nullif(json_extract_string(item, '$.user_id'), ''), nullif(json_extract_string(item, '$.username'), ''),
             nullif(json_extract_string(item, '$.owner_username'), ''),
             nullif(json_extract_string(item, '$.author_handle'), ''),
             nullif(json_extract_string(item, '$.author.handle'), '')) AS author_id,
    coalesce(nullif(json_extract_string(item, '$.lang'), ''), nullif(json_extract_string(item, '$.language'), ''),
             nullif(json_extract_string(item, '$.language_code'), '')) AS language,
    coalesce(try_cast(json_extract_string(item, '$.posted_at') AS TIMESTAMPTZ),
             try_cast(json_extract_string(item, '$.created_at') AS TIMESTAMPTZ),
             try_cast(json_extract_string(item, '$.created_time') AS TIMESTAMPTZ),
             try_cast(json_extract_string(item, '$.published') AS TIMESTAMPTZ),
             to_timestamp(try_cast(json_extract_string(item, '$.timestamp') AS BIGINT)), ingested_at) AS posted_at,
    CAST(trunc(coalesce(greatest(try_cast(json_extract_string(item, '$.likes') AS DOUBLE),
      try_cast(json_extract_string(item, '$.like_count') AS DOUBLE), try_cast(json_extract_string(item, '$.likes_count') AS DOUBLE),
      try_cast(json_extract_string(item, '$.favorites') AS DOUBLE),
      try_cast(json_extract_string(item, '$.reactions_like_count') AS DOUBLE)), 0)) AS BIGINT) AS likes_count,
    CAST(trunc(coalesce(greatest(try_cast(json_extract_string(item, '$.comments') AS DOUBLE),
      try_cast(json_extract_string(item, '$.comment_count') AS DOUBLE), try_cast(json_extract_string(item, '$.comments_count') AS DOUBLE),
      try_cast(json_extract_string(item, '$.reply_count') AS DOUBLE)), 0)) AS BIGINT) AS comments_count,
    CAST(trunc(coalesce(greatest(try_cast(json_extract_string(item, '$.shares') AS DOUBLE),
      try_cast(json_extract_string(item, '$.share_count') AS DOUBLE), try_cast(json_extract_string(item, '$.shares_count') AS DOUBLE),
      try_cast(json_extract_string(item, '$.reposts_count') AS DOUBLE), try_cast(json_extract_string(item, '$.reshares_count') AS DOUBLE),
      try_cast(json_extract_string(item, '$.retweet_count') AS DOUBLE), try_cast(json_extract_string(item, '$.quote_count') AS DOUBLE),
      try_cast(json_extract_string(item, '$.quotes_count') AS DOUBLE)), 0)) AS BIGINT) AS shares_count,
    CAST(trunc(coalesce(greatest(try_cast(json_extract_string(item, '$.views') AS DOUBLE),
      try_cast(json_extract_string(item, '$.view_count') AS DOUBLE),
      try_cast(json_extract_string(item, '$.play_count') AS DOUBLE)), 0)) AS BIGINT) AS views_count,
    CAST(trunc(coalesce(try_cast(json_extract_string(item, '$.score') AS DOUBLE), 0)) AS BIGINT) AS score
  FROM raw_items
),
long_chars AS (
  SELECT ingest_seq, item_index, ch.i, sum(strlen(ch.c)) OVER (PARTITION BY ingest_seq, item_index ORDER BY ch.i) AS cum
  FROM f, unnest(string_split(full_text, '')) WITH ORDINALITY AS ch(c, i)
  WHERE strlen(full_text) > 10240
),
cuts AS (SELECT ingest_seq, item_index, max(i) AS n FROM long_chars WHERE cum <= 10240 GROUP BY 1, 2),
good AS (
  SELECT f.*, CASE WHEN strlen(full_text) <= 10240 THEN full_text ELSE substring(full_text, 1, CAST(c.n AS BIGINT)) END AS post_text
  FROM f LEFT JOIN cuts c ON c.ingest_seq = f.ingest_seq AND c.item_index = f.item_index
  WHERE is_obj AND coalesce(id_, '') <> ''
),
mentions AS (
  SELECT ingest_seq, item_index, topic_id, platform, platform || ':' || id_ AS mention_id, author_id, post_text,
    language, posted_at, likes_count, comments_count, shares_count, views_count,
    likes_count + comments_count + shares_count + views_count + score AS total_engagement,
    sha256(topic_id || ':' || coalesce(post_text, '')) AS content_hash, ingested_at
  FROM good
)"""

NORMALIZE_SQL = f"""
WITH {ITEMS}
SELECT * FROM mentions
"""

DEAD_LETTERS_SQL = f"""
WITH {ITEMS}
SELECT ingest_seq, CAST(NULL AS INTEGER) AS item_index, topic_id, 'parse' AS stage, status AS error,
  raw_data AS payload, ingested_at
FROM typed WHERE status <> 'ok'
UNION ALL
SELECT ingest_seq, item_index, topic_id, 'item', 'bad item', CAST(item AS VARCHAR), ingested_at
FROM f WHERE NOT is_obj OR coalesce(id_, '') = ''
"""

DEDUP_SQL = f"""
WITH RECURSIVE {ITEMS},
ordered AS (
  SELECT *, row_number() OVER (PARTITION BY content_hash ORDER BY ingested_at, ingest_seq, item_index) AS rn
  FROM mentions
),
walk AS (
  SELECT content_hash, rn, ingested_at AS last_kept, true AS kept, ingest_seq, item_index FROM ordered WHERE rn = 1
  UNION ALL
  SELECT o.content_hash, o.rn,
    CASE WHEN o.ingested_at - w.last_kept >= INTERVAL 48 HOUR THEN o.ingested_at ELSE w.last_kept END,
    o.ingested_at - w.last_kept >= INTERVAL 48 HOUR, o.ingest_seq, o.item_index
  FROM walk w JOIN ordered o ON o.content_hash = w.content_hash AND o.rn = w.rn + 1
)
SELECT m.ingest_seq, m.item_index, m.topic_id, m.mention_id, m.content_hash, m.ingested_at
FROM mentions m JOIN walk w ON w.ingest_seq = m.ingest_seq AND w.item_index = m.item_index AND w.kept
"""

ADMIT_SQL = f"""
WITH {ITEMS},
ranked AS (
  SELECT m.*, t.is_active, t.mentions_limit, t.topic_id AS known,
    row_number() OVER (PARTITION BY m.topic_id ORDER BY ingested_at, ingest_seq, item_index) AS rk
  FROM mentions m LEFT JOIN listening_topics t ON t.topic_id = m.topic_id
)
SELECT ingest_seq, item_index, topic_id, mention_id,
  coalesce(known IS NOT NULL AND is_active AND (mentions_limit = 0 OR rk <= mentions_limit), false) AS admitted
FROM ranked
"""

LATEST = """
latest AS (
  SELECT * FROM stored_mentions
  QUALIFY row_number() OVER (PARTITION BY topic_id, platform, mention_id ORDER BY updated_at DESC,
    coalesce(sentiment_label <> '', false) DESC, sentiment_label DESC NULLS LAST, post_read DESC NULLS LAST,
    bookmark DESC NULLS LAST, post_irrelevant DESC NULLS LAST, total_engagement DESC NULLS LAST) = 1
),
filtered AS (
  SELECT *, CASE WHEN lower(coalesce(sentiment_label, '')) = 'positive' THEN 'positive'
                 WHEN lower(coalesce(sentiment_label, '')) = 'negative' THEN 'negative' ELSE 'neutral' END AS bucket
  FROM latest
  WHERE CAST(timezone('UTC', posted_at) AS DATE) BETWEEN DATE '$START' AND DATE '$END'
    AND NOT coalesce(post_irrelevant, false)
)"""

TOPIC_RULES = """
topics AS (
  SELECT *, list_filter(include_keywords, lambda k: trim(coalesce(k, '')) <> '') AS kw,
    list_filter(exclude_keywords, lambda k: trim(coalesce(k, '')) <> '') AS ex,
    list_filter(include_any, lambda k: trim(coalesce(k, '')) <> '') AS any_,
    list_filter(include_all, lambda k: trim(coalesce(k, '')) <> '') AS all_,
    list_filter(include_authors, lambda k: trim(coalesce(k, '')) <> '') AS in_auth,
    list_filter(exclude_authors, lambda k: trim(coalesce(k, '')) <> '') AS ex_auth,
    list_filter(languages, lambda k: trim(coalesce(k, '')) <> '') AS langs,
    list_filter(excluded_subreddits, lambda k: trim(coalesce(k, '')) <> '') AS subs
  FROM listening_topics
)"""


def _found(term: str) -> str:
    """SQL for 'term occurs in the mention text under the topic flags'."""
    text = "CASE WHEN t.case_sensitive THEN coalesce(l.post_text, '') ELSE lower(coalesce(l.post_text, '')) END"
    key = f"CASE WHEN t.case_sensitive THEN {term} ELSE lower({term}) END"
    exact = (f"regexp_matches({text}, '(^|[^A-Za-z0-9_])' || regexp_escape({key}) || '($|[^A-Za-z0-9_])')")
    return f"(CASE WHEN t.exact_match THEN {exact} ELSE contains({text}, {key}) END)"


MATCH_SQL = f"""
WITH {LATEST.replace("$START", "0001-01-01").replace("$END", "9999-12-31")}, {TOPIC_RULES}
SELECT l.topic_id, l.platform, l.mention_id, l.author_id
FROM latest l JOIN topics t ON t.topic_id = l.topic_id
WHERE t.is_active
  AND NOT coalesce(list_bool_or(list_transform(t.ex, lambda k: contains(lower(coalesce(l.post_text, '')), lower(k)))), false)
  AND (len(t.any_) = 0 OR list_bool_or(list_transform(t.any_, lambda k: {_found('k')})))
  AND coalesce(list_bool_and(list_transform(t.all_, lambda k: {_found('k')})), true)
  AND (len(t.in_auth) = 0 OR list_bool_or(list_transform(t.in_auth, lambda a: lower(a) = lower(coalesce(l.author_id, '')))))
  AND NOT coalesce(list_bool_or(list_transform(t.ex_auth, lambda a: lower(a) = lower(coalesce(l.author_id, '')))), false)
  AND (len(t.langs) = 0 OR coalesce(l.language, '') = ''
       OR list_bool_or(list_transform(t.langs, lambda x: lower(x) = lower(l.language))))
  AND NOT (lower(l.platform) = 'reddit' AND regexp_extract(coalesce(l.url, ''), '/r/([^/?#]+)', 1) <> ''
           AND coalesce(list_bool_or(list_transform(t.subs, lambda s: lower(s) = lower(regexp_extract(coalesce(l.url, ''), '/r/([^/?#]+)', 1))
                     OR lower(s) = 'r/' || lower(regexp_extract(coalesce(l.url, ''), '/r/([^/?#]+)', 1)))), false))
"""

TAG_SQL = f"""
WITH {LATEST.replace("$START", "0001-01-01").replace("$END", "9999-12-31")}, {TOPIC_RULES}
SELECT l.topic_id, l.platform, l.mention_id,
  list_filter(t.kw, lambda k: {_found('k')}) AS matched_keywords
FROM latest l JOIN topics t ON t.topic_id = l.topic_id
"""

KPIS_SQL = bind_sql(f"""
WITH {LATEST}
SELECT CAST(count(*) AS BIGINT) AS total,
  CAST(coalesce(sum(CASE WHEN post_read = false THEN 1 ELSE 0 END), 0) AS BIGINT) AS unread,
  CASE WHEN count(*) = 0 THEN 0.0 ELSE 100.0 * sum(CASE WHEN bucket = 'positive' THEN 1 ELSE 0 END) / count(*) END
    AS positive_pct,
  CAST(count(DISTINCT topic_id) AS BIGINT) AS topics,
  floor(count(*) * 10.0 / $DAYS) / 10.0 AS daily_mean
FROM filtered
""")

TRENDS_SQL = bind_sql(f"""
WITH {LATEST}
SELECT CAST(timezone('UTC', posted_at) AS DATE) AS day, 'topic' AS kind, topic_id AS series,
  CAST(count(*) AS BIGINT) AS mentions FROM filtered GROUP BY 1, 3
UNION ALL
SELECT CAST(timezone('UTC', posted_at) AS DATE), 'sentiment', bucket, CAST(count(*) AS BIGINT) FROM filtered GROUP BY 1, 3
""")

DISTRIBUTIONS_SQL = bind_sql(f"""
WITH {LATEST},
tags AS (
  SELECT tag, count(*) AS n FROM (
    SELECT DISTINCT topic_id, platform, mention_id, regexp_replace(lower(trim(t)), '^#', '') AS tag
    FROM filtered, unnest(coalesce(ai_tags, [])) u(t)) WHERE tag <> '' GROUP BY tag
)
SELECT 'sentiment' AS dimension, bucket AS value, CAST(count(*) AS BIGINT) AS mentions FROM filtered GROUP BY bucket
UNION ALL
SELECT 'platform', platform, CAST(count(*) AS BIGINT) FROM filtered GROUP BY platform
UNION ALL
SELECT 'tag', tag, CAST(n AS BIGINT) FROM (SELECT *, row_number() OVER (ORDER BY n DESC, tag) AS r FROM tags) WHERE r <= 15
""")

FEED_SQL = bind_sql(f"""
WITH {LATEST}
SELECT CAST(row_number() OVER (ORDER BY posted_at DESC, mention_id DESC, topic_id DESC) AS BIGINT) AS position,
  topic_id, platform, mention_id, posted_at, total_engagement, sentiment_label, post_read
FROM filtered ORDER BY position LIMIT 25
""")

USAGE_SQL = """
WITH used AS (
  SELECT topic_id, count(*) AS used FROM (SELECT DISTINCT topic_id, platform, mention_id FROM stored_mentions) GROUP BY 1
),
t AS (
  SELECT l.workspace_id, l.topic_id, CAST(coalesce(u.used, 0) AS BIGINT) AS used, l.mentions_limit AS mention_limit
  FROM listening_topics l LEFT JOIN used u ON u.topic_id = l.topic_id
)
SELECT 'topic' AS level, workspace_id, topic_id, used, mention_limit,
  CAST(CASE WHEN mention_limit = 0 THEN NULL ELSE greatest(mention_limit - used, 0) END AS BIGINT) AS remaining,
  mention_limit > 0 AND used >= mention_limit AS limit_reached
FROM t
UNION ALL
SELECT 'workspace', workspace_id, NULL, CAST(sum(used) AS BIGINT), NULL, NULL, NULL FROM t GROUP BY workspace_id
"""

EXPORT_SQL = bind_sql(f"""
WITH {LATEST}
SELECT strftime(timezone('UTC', f.posted_at), '%Y-%m-%d') AS date, f.platform, coalesce(t.name, f.topic_id) AS topic,
  f.author_name AS author, f.author_followers AS followers, f.post_text AS content,
  coalesce(f.sentiment_label, '') AS sentiment, f.total_engagement AS engagement,
  array_to_string(coalesce(f.ai_tags, []), ', ') AS tags, f.url, f.mention_id, f.topic_id
FROM filtered f LEFT JOIN listening_topics t ON t.topic_id = f.topic_id
""")

MARK_READ_SQL = bind_sql(f"""
WITH {LATEST}
SELECT topic_id, platform, mention_id, true AS post_read, bookmark, sentiment_label,
  TIMESTAMPTZ '2025-03-31 12:00:00+00' AS updated_at
FROM filtered WHERE post_read = false
""")

BACKLOG_SQL = f"""
WITH {LATEST.replace("$START", "0001-01-01").replace("$END", "9999-12-31")},
clock AS (SELECT max(updated_at) + INTERVAL 1 HOUR AS as_of FROM stored_mentions)
SELECT CAST(row_number() OVER (ORDER BY updated_at, topic_id, platform, mention_id) AS BIGINT) AS position,
  topic_id, platform, mention_id, updated_at
FROM latest, clock
WHERE trim(coalesce(post_text, '')) <> '' AND (coalesce(sentiment_label, '') = '' OR coalesce(len(ai_tags), 0) = 0)
  AND updated_at BETWEEN as_of - INTERVAL 24 HOUR AND as_of - INTERVAL 2 MINUTE
"""

DAILY_STATS_SQL = f"""
WITH {LATEST.replace("$START", "0001-01-01").replace("$END", "9999-12-31")},
b AS (
  SELECT *, CASE WHEN lower(coalesce(sentiment_label, '')) = 'positive' THEN 'positive'
                 WHEN lower(coalesce(sentiment_label, '')) = 'negative' THEN 'negative' ELSE 'neutral' END AS s
  FROM latest
)
SELECT CAST(timezone('UTC', posted_at) AS DATE) AS day, topic_id, platform, CAST(count(*) AS BIGINT) AS mentions,
  CAST(sum(CASE WHEN s = 'positive' THEN 1 ELSE 0 END) AS BIGINT) AS positive,
  CAST(sum(CASE WHEN s = 'negative' THEN 1 ELSE 0 END) AS BIGINT) AS negative,
  CAST(sum(CASE WHEN s = 'neutral' THEN 1 ELSE 0 END) AS BIGINT) AS neutral,
  CAST(coalesce(sum(total_engagement), 0) AS BIGINT) AS engagement
FROM b GROUP BY 1, 2, 3
"""

INGEST_SQL = f"""
WITH RECURSIVE {ITEMS}, {TOPIC_RULES},
passing AS (
  SELECT l.*, list_filter(t.kw, lambda k: {_found('k')}) AS matched_keywords
  FROM mentions l JOIN topics t ON t.topic_id = l.topic_id
  WHERE t.is_active
    AND NOT coalesce(list_bool_or(list_transform(t.ex, lambda k: contains(lower(coalesce(l.post_text, '')), lower(k)))), false)
    AND (len(t.any_) = 0 OR list_bool_or(list_transform(t.any_, lambda k: {_found('k')})))
    AND coalesce(list_bool_and(list_transform(t.all_, lambda k: {_found('k')})), true)
    AND (len(t.in_auth) = 0 OR list_bool_or(list_transform(t.in_auth, lambda a: lower(a) = lower(coalesce(l.author_id, '')))))
    AND NOT coalesce(list_bool_or(list_transform(t.ex_auth, lambda a: lower(a) = lower(coalesce(l.author_id, '')))), false)
    AND (len(t.langs) = 0 OR coalesce(l.language, '') = ''
         OR list_bool_or(list_transform(t.langs, lambda x: lower(x) = lower(l.language))))
),
ordered AS (
  SELECT *, row_number() OVER (PARTITION BY content_hash ORDER BY ingested_at, ingest_seq, item_index) AS rn
  FROM passing
),
walk AS (
  SELECT content_hash, rn, ingested_at AS last_kept, true AS kept, ingest_seq, item_index FROM ordered WHERE rn = 1
  UNION ALL
  SELECT o.content_hash, o.rn,
    CASE WHEN o.ingested_at - w.last_kept >= INTERVAL 48 HOUR THEN o.ingested_at ELSE w.last_kept END,
    o.ingested_at - w.last_kept >= INTERVAL 48 HOUR, o.ingest_seq, o.item_index
  FROM walk w JOIN ordered o ON o.content_hash = w.content_hash AND o.rn = w.rn + 1
)
SELECT p.ingest_seq, p.item_index, p.topic_id, p.platform, p.mention_id, p.author_id, p.post_text, p.language,
  p.posted_at, p.total_engagement, p.content_hash, p.matched_keywords
FROM passing p JOIN walk w ON w.ingest_seq = p.ingest_seq AND w.item_index = p.item_index AND w.kept
"""
