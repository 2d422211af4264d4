"""Reference SQL for the crawl-log reports, written for DuckDB over the raw
``post_messages`` and ``fetched_pages`` tables.  Tests run each statement and compare it
with the DataFrame plan of the same name."""

from larkspur.plans.posts_sql import MUSIC_LINK_RE, PARSED_POSTS

_LINK_POSTS = PARSED_POSTS + f"""
, lp AS (SELECT * FROM p WHERE is_valid AND regexp_matches(first_url, '{MUSIC_LINK_RE}'))
"""

PENDING_PAGE_FETCHES_SQL = _LINK_POSTS + """
SELECT first_url AS url, count(*) AS n_posts,
       (SELECT max(fetched_at) FROM fetched_pages f WHERE f.url = lp.first_url) AS last_failed_at
FROM lp
WHERE NOT EXISTS (SELECT 1 FROM fetched_pages f WHERE f.url = lp.first_url
                  AND f.http_status = 200 AND f.html IS NOT NULL)
GROUP BY first_url
"""

FAILED_LINK_LOOKUPS_SQL = _LINK_POSTS + """
SELECT msg_id, first_url AS url, user_name AS "user",
       (SELECT count(*) FROM fetched_pages f WHERE f.url = lp.first_url) AS n_attempts,
       (SELECT arg_max_null(http_status, fetched_at) FROM fetched_pages f
         WHERE f.url = lp.first_url) AS last_status
FROM lp
WHERE NOT EXISTS (SELECT 1 FROM fetched_pages f WHERE f.url = lp.first_url
                  AND f.http_status = 200 AND f.html IS NOT NULL)
"""

PAGE_CACHE_UPSERT_SQL = """
SELECT url,
       arg_max(html, fetched_at) FILTER (WHERE http_status = 200 AND html IS NOT NULL) AS html,
       max(fetched_at) FILTER (WHERE http_status = 200 AND html IS NOT NULL) AS fetched_at,
       arg_max_null(http_status, fetched_at) AS last_status,
       max(fetched_at) AS last_attempt_at
FROM fetched_pages GROUP BY url
"""

CRAWL_STATUS_DAILY_SQL = """
SELECT CAST(fetched_at AT TIME ZONE 'UTC' AS DATE) AS day, count(*) AS n_attempts,
       count(*) FILTER (WHERE http_status = 200 AND html IS NOT NULL) AS n_ok,
       count(*) FILTER (WHERE http_status = 429) AS n_rate_limited,
       count(*) FILTER (WHERE http_status >= 400 AND http_status < 500 AND http_status <> 429)
         AS n_client_error,
       count(*) FILTER (WHERE http_status >= 500) AS n_server_error,
       count(*) FILTER (WHERE http_status IS NULL) AS n_timed_out,
       count(DISTINCT url) AS n_urls
FROM fetched_pages GROUP BY 1
"""
