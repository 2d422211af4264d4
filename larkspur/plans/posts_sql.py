r"""Reference SQL for the post-stream reports, written for DuckDB over the raw
``post_messages`` table.  Tests run each statement and compare it with the DataFrame plan
of the same name.  DuckDB's regular expressions have no look-around, so a whole-word test
is written with explicit non-word neighbours."""

_WORD = r"[\p{L}\p{N}_]"
MUSIC_LINK_RE = rf"(^|[^\p{{L}}\p{{N}}_])open\.melodia\.example($|[^\p{{L}}\p{{N}}_])"


def _term_re(term: str) -> str:
    return rf"(?i)(^|[^\p{{L}}\p{{N}}_]){term}($|[^\p{{L}}\p{{N}}_])"


PARSED_POSTS = """
WITH m AS (
  SELECT msg_id, msg_partition, msg_offset, msg_ts, value,
         CASE WHEN json_valid(value) THEN
           CASE WHEN json_type(value) = 'OBJECT' THEN value END END AS j
  FROM post_messages),
p AS (
  SELECT msg_id, msg_ts, value, j IS NOT NULL AS is_valid,
         coalesce(list_contains(json_keys(j), 'text'), false) AS has_text,
         TRY_CAST(j ->> '$.id' AS BIGINT) AS post_id,
         TRY_CAST(j ->> '$.user.id' AS BIGINT) AS user_id,
         j ->> '$.user.name' AS user_name,
         j ->> '$.text' AS text,
         j ->> '$.created_at' AS created_at,
         j ->> '$.entities.urls[0].expanded_url' AS first_url,
         CASE WHEN json_type(j -> '$.entities.urls') = 'ARRAY'
              THEN CAST(json_array_length(j -> '$.entities.urls') AS INT) END AS n_urls,
         CASE WHEN json_type(j -> '$.entities.urls') = 'ARRAY'
              THEN j ->> '$.entities.urls[*].expanded_url' END AS urls
  FROM m)
"""

MESSAGE_POSITIONS_SQL = "SELECT value, msg_partition, msg_offset FROM post_messages"

POST_FIELDS_SQL = PARSED_POSTS + """
SELECT msg_id, is_valid, post_id, user_name, first_url, n_urls FROM p
"""

POSTS_WITH_LINKS_SQL = PARSED_POSTS + """
SELECT msg_id, post_id, n_urls FROM p WHERE is_valid AND has_text AND n_urls > 0
"""

MUSIC_LINK_POSTS_SQL = PARSED_POSTS + f"""
SELECT msg_id, post_id, user_name, first_url FROM p
WHERE is_valid AND has_text AND regexp_matches(first_url, '{MUSIC_LINK_RE}')
"""

MUSIC_LINK_POSTS_STRICT_SQL = PARSED_POSTS + r"""
, h AS (SELECT *, lower(regexp_extract(first_url,
          '^[A-Za-z][A-Za-z0-9+.-]*://(?:[^/?#@]*@)?([^/?#:]*)', 1)) AS host FROM p
        WHERE is_valid AND has_text)
SELECT msg_id, post_id, user_name, first_url, host FROM h WHERE host = 'open.melodia.example'
"""

TERM_TRACKED_POSTS_SQL = PARSED_POSTS + f"""
, t AS (
  SELECT msg_id, post_id,
         list_filter([
           CASE WHEN coalesce(regexp_matches(text, '{_term_re('melodia')}'), false)
                  OR coalesce(list_bool_or(list_transform(urls,
                       lambda u: coalesce(regexp_matches(u, '{_term_re('melodia')}'), false))), false)
                THEN 'melodia' END,
           CASE WHEN coalesce(regexp_matches(text, '{_term_re('streamapi')}'), false)
                  OR coalesce(list_bool_or(list_transform(urls,
                       lambda u: coalesce(regexp_matches(u, '{_term_re('streamapi')}'), false))), false)
                THEN 'streamapi' END], lambda x: x IS NOT NULL) AS matched_terms
  FROM p WHERE is_valid AND has_text)
SELECT msg_id, post_id, matched_terms FROM t WHERE len(matched_terms) > 0
"""

def _first_delivery(condition: str = "post_id IS NOT NULL") -> str:
    """Music-link posts by their first delivery among the messages that meet a condition."""
    return PARSED_POSTS + f"""
, f AS (
  SELECT * FROM p
  WHERE is_valid AND has_text AND regexp_matches(first_url, '{MUSIC_LINK_RE}')
    AND {condition}
  QUALIFY row_number() OVER (PARTITION BY post_id ORDER BY msg_ts, msg_id) = 1)
"""


_FIRST_DELIVERY = _first_delivery()

TOP_LINKED_ITEMS_SQL = _FIRST_DELIVERY + """
, l AS (SELECT split_part(first_url, '?', 1) AS link, count(*) AS n_posts,
               count(DISTINCT user_id) AS n_users FROM f GROUP BY 1)
SELECT CAST(row_number() OVER (ORDER BY n_posts DESC, link) AS INT) AS rank, link, n_posts, n_users
FROM l ORDER BY n_posts DESC, link LIMIT 20
"""

USER_LINK_ACTIVITY_SQL = _first_delivery("post_id IS NOT NULL AND user_id IS NOT NULL") + """
SELECT user_id, arg_min(user_name, (msg_ts, msg_id)) AS user_name, count(*) AS n_posts,
       count(DISTINCT split_part(first_url, '?', 1)) AS n_links,
       min(msg_ts) AS first_post_at, max(msg_ts) AS last_post_at
FROM f GROUP BY user_id
"""

CORRUPT_MESSAGE_QUARANTINE_SQL = """
WITH m AS (
  SELECT msg_id, msg_ts, value,
         CASE WHEN json_valid(value) THEN
           CASE WHEN json_type(value) = 'OBJECT' THEN value END END AS j
  FROM post_messages),
r AS (
  SELECT msg_id, msg_ts, value,
         CASE WHEN j IS NULL THEN 'invalid_json'
              WHEN list_contains(json_keys(j), 'limit') OR list_contains(json_keys(j), 'delete')
                THEN 'notice'
              WHEN NOT list_contains(json_keys(j), 'text') THEN 'no_text'
              WHEN (j ->> '$.entities.urls[0].expanded_url') IS NULL THEN 'no_link' END AS reason
  FROM m)
SELECT msg_id, msg_ts, value, reason FROM r WHERE reason IS NOT NULL
"""

REDELIVERED_MESSAGE_REMOVAL_SQL = PARSED_POSTS + """
SELECT post_id, arg_min(msg_id, (msg_ts, msg_id)) AS msg_id, min(msg_ts) AS msg_ts,
       count(*) AS n_deliveries
FROM p WHERE is_valid AND has_text AND post_id IS NOT NULL GROUP BY post_id
"""

POST_INGEST_FILTER_SQL = PARSED_POSTS + f"""
SELECT msg_id, value FROM p
WHERE is_valid AND regexp_matches(first_url, '{MUSIC_LINK_RE}')
  AND (coalesce(regexp_matches(text, '{_term_re('melodia')}'), false)
       OR coalesce(regexp_matches(text, '{_term_re('streamapi')}'), false)
       OR coalesce(list_bool_or(list_transform(urls,
            lambda u: coalesce(regexp_matches(u, '{_term_re('melodia')}'), false)
              OR coalesce(regexp_matches(u, '{_term_re('streamapi')}'), false))), false))
"""

_TIMED_MUSIC_POSTS = PARSED_POSTS + f"""
, t AS (
  SELECT *, split_part(first_url, '?', 1) AS link,
         CAST(try_strptime(created_at, '%a %b %d %H:%M:%S +0000 %Y') AS TIMESTAMP) AS created_ts
  FROM p WHERE is_valid AND has_text AND regexp_matches(first_url, '{MUSIC_LINK_RE}'))
"""

HOURLY_MUSIC_LINK_COUNTS_SQL = _TIMED_MUSIC_POSTS + """
SELECT timezone('UTC', date_trunc('hour', created_ts)) AS window_start,
       timezone('UTC', date_trunc('hour', created_ts) + INTERVAL 1 HOUR) AS window_end,
       count(*) AS n_posts, count(DISTINCT user_id) AS n_users
FROM t WHERE created_ts IS NOT NULL GROUP BY 1, 2
"""

TRENDING_ITEMS_HOURLY_SQL = _TIMED_MUSIC_POSTS + """
, c AS (SELECT timezone('UTC', date_trunc('hour', created_ts)) AS window_start, link,
               count(*) AS n_posts
        FROM t WHERE created_ts IS NOT NULL GROUP BY 1, 2)
SELECT window_start, CAST(rn AS INT) AS rank, link, n_posts FROM (
  SELECT *, row_number() OVER (PARTITION BY window_start ORDER BY n_posts DESC, link) AS rn FROM c)
WHERE rn <= 5
"""

ARCHIVE_POSTS_BY_LANGUAGE_SQL = """
WITH m AS (
  SELECT CASE WHEN json_valid(value) THEN
           CASE WHEN json_type(value) = 'OBJECT' THEN value END END AS j
  FROM post_messages),
d AS (SELECT j FROM m WHERE j IS NOT NULL
        AND len(json_keys(j)) = len(list_distinct(json_keys(j)))
        AND list_contains(json_keys(j), 'text'))
SELECT CASE WHEN json_type(j -> '$.lang') = 'VARCHAR' THEN j ->> '$.lang' END AS lang,
       count(*) AS n_messages, count(DISTINCT TRY_CAST(j ->> '$.user.id' AS BIGINT)) AS n_users
FROM d GROUP BY 1
"""

LATE_POST_SHARE_SQL = _FIRST_DELIVERY + """
, t AS (SELECT CAST(msg_ts AS TIMESTAMP) AS arrived,
               try_strptime(created_at, '%a %b %d %H:%M:%S +0000 %Y') AS posted FROM f)
SELECT CAST(posted AS DATE) AS day, count(*) AS n_posts,
       count(*) FILTER (WHERE arrived > posted + INTERVAL 3600 SECOND) AS n_late,
       (count(*) FILTER (WHERE arrived > posted + INTERVAL 3600 SECOND))::DOUBLE / count(*) AS late_share
FROM t WHERE posted IS NOT NULL GROUP BY 1
"""

ARCHIVE_COMPACTION_SQL = """
SELECT msg_partition, count(*) AS n_messages, coalesce(sum(strlen(value)), 0)::BIGINT AS n_bytes,
       min(msg_offset) AS first_offset, max(msg_offset) AS last_offset,
       coalesce(max(msg_offset) - min(msg_offset) + 1 - count(DISTINCT msg_offset), 0) AS n_missing
FROM post_messages GROUP BY 1
"""
