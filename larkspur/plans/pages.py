"""Crawl log and page store: current pages, page metadata, pending fetches and fetching.

The crawl log (``url, fetched_at, http_status, html``) may hold several fetches per URL;
a URL's *page* is its latest successful fetch (status 200 with HTML).  URLs match exactly.
"""

from __future__ import annotations

import datetime as _dt
import http.client
import ipaddress
import socket
import urllib.error
import urllib.parse
import urllib.request
from collections.abc import Callable, Iterator, Sequence

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from larkspur.functions.html import meta_property, meta_tags, table_steps
from larkspur.functions.posts import MUSIC_HOST, is_music_link, parse_messages

# Meta properties carried by link records: output column -> property name.
LINK_PROPERTIES = {
    "full_title": "og:title",
    "title": "twitter:title",
    "description": "og:description",
    "artist": "twitter:audio:artist_name",
    "type": "og:type",
    "twitter_description": "twitter:description",
}

STORE_COLUMNS = ["url", "html", "fetched_at", "last_status", "last_attempt_at"]
STORE_SCHEMA = "url STRING, html STRING, fetched_at TIMESTAMP, last_status INT, last_attempt_at TIMESTAMP, bucket INT"


def is_success(status: str = "http_status", html: str = "html"):
    return (F.col(status) == 200) & F.col(html).isNotNull()


def current_pages(fetched: DataFrame) -> DataFrame:
    """``url, html, fetched_at``: the latest successful fetch of each URL."""
    ok = fetched.where(is_success())
    latest = ok.groupBy("url").agg(F.max_by(F.struct("html", "fetched_at"),
                                            F.struct("fetched_at", "html")).alias("p"))
    return latest.select("url", F.col("p.html").alias("html"),
                         F.col("p.fetched_at").alias("fetched_at"))


def page_metadata(pages: DataFrame, properties: dict[str, str] | None = None,
                  keep: Sequence[str] = ("url",)) -> DataFrame:
    """The columns ``keep`` and one column per property from each page's meta tags, references
    decoded."""
    props = properties or LINK_PROPERTIES
    tagged = pages.select(*keep, meta_tags(F.col("html")).alias("_tags"), table_steps(F.col("html")).alias("_steps"))
    return tagged.select(*keep, *[meta_property(F.col("_tags"), p, F.col("_steps")).alias(c) for c, p in props.items()])


# --- page store ----------------------------------------------------------------------------

def as_store_rows(fetches: DataFrame) -> DataFrame:
    """Crawl-log rows in page-store shape: every fetch is an attempt; successes carry HTML."""
    ok = is_success()
    return fetches.select("url", F.when(ok, F.col("html")).alias("html"),
                          F.when(ok, F.col("fetched_at")).alias("fetched_at"),
                          F.col("http_status").alias("last_status"),
                          F.col("fetched_at").alias("last_attempt_at"))


def merge_page_store(store: DataFrame | None, fetches: DataFrame) -> DataFrame:
    """Upsert a batch of fetches into the page store (one row per URL).

    The newest success wins the page; the newest attempt of any kind sets ``last_status``
    and ``last_attempt_at``; a later failure never removes an earlier success.  Both parts
    are maxima over fetch time, so the result is the same however the log is split into
    batches, and applying a batch twice changes nothing.  Fetches at the same instant are
    ordered by their values (larger HTML, then a known status over a time-out), so ties are
    settled the same way in every run."""
    rows = as_store_rows(fetches)
    if store is not None:
        rows = store.select(*STORE_COLUMNS).unionByName(rows)
    page_order = F.when(F.col("fetched_at").isNotNull(), F.struct("fetched_at", "html"))
    attempt_order = F.when(F.col("last_attempt_at").isNotNull(),
                           F.struct("last_attempt_at", "last_status"))
    merged = rows.groupBy("url").agg(
        F.max_by(F.struct("html", "fetched_at"), page_order).alias("page"),
        F.max_by(F.struct("last_status", "last_attempt_at"), attempt_order).alias("last"))
    return merged.select("url", F.col("page.html").alias("html"),
                         F.col("page.fetched_at").alias("fetched_at"),
                         F.col("last.last_status").alias("last_status"),
                         F.col("last.last_attempt_at").alias("last_attempt_at"))


# Hash buckets of the page store: a merge rewrites only the buckets its fetches touch.
STORE_BUCKETS = 64


def store_bucket(url, buckets: int = STORE_BUCKETS):
    return F.pmod(F.xxhash64(url), F.lit(buckets)).cast("int")


# --- pending fetches -------------------------------------------------------------------------

def music_link_messages(messages: DataFrame, host: str = MUSIC_HOST) -> DataFrame:
    """Messages whose payload is a JSON object and whose first link is a music link."""
    parsed = parse_messages(messages)
    return parsed.where(F.col("is_valid") & is_music_link(F.col("first_url"), host))


def pending_fetches(messages: DataFrame, fetched: DataFrame, host: str = MUSIC_HOST) -> DataFrame:
    """Distinct music links without a successful fetch: demand and latest failed attempt."""
    demand = (music_link_messages(messages, host).groupBy(F.col("first_url").alias("url"))
              .agg(F.count(F.lit(1)).alias("n_posts")))
    attempts = fetched.groupBy("url").agg(
        F.max("fetched_at").alias("last_failed_at"),
        F.max(is_success().cast("int")).alias("_ok"))
    joined = demand.join(attempts, on="url", how="left")
    return (joined.where(F.coalesce(F.col("_ok"), F.lit(0)) == 0)
            .select("url", "n_posts", "last_failed_at"))


# --- fetching ----------------------------------------------------------------------------------

# Pages longer than this count as failed, and a task hands on its pages once it holds this much.
MAX_PAGE_BYTES = 16 * 1024 * 1024


def is_public_address(url: str) -> bool:
    """Whether ``url`` is an http(s) address whose host lies outside private networks."""
    parts = urllib.parse.urlsplit(url)
    if parts.scheme.lower() not in ("http", "https") or not parts.hostname:
        return False
    found = socket.getaddrinfo(parts.hostname, None)
    return all(ipaddress.ip_address(info[4][0].split("%")[0]).is_global for info in found)


class _PublicRedirects(urllib.request.HTTPRedirectHandler):
    def redirect_request(self, req, fp, code, msg, headers, newurl):
        if not is_public_address(newurl):
            raise ValueError(f"redirect to a private address: {newurl}")
        return super().redirect_request(req, fp, code, msg, headers, newurl)


def http_fetcher(timeout: float = 10.0, max_bytes: int = MAX_PAGE_BYTES) \
        -> Callable[[str], tuple[int | None, str | None]]:
    """Fetch a URL with a time-out; returns ``(status, html)``, with HTML only for status 200
    and pages of at most ``max_bytes``, and ``(None, None)`` when the request times out or
    cannot connect, or the URL isn't a public web address (posts may name any address).

    The fetcher is sent to tasks, so it makes the opener, which can't be sent, at its first use."""
    opener = None

    def fetch(url: str) -> tuple[int | None, str | None]:
        nonlocal opener
        opener = opener or urllib.request.build_opener(_PublicRedirects)
        try:
            if not is_public_address(url):
                return None, None
            with opener.open(url, timeout=timeout) as resp:
                body = resp.read(max_bytes + 1)
                whole = resp.status == 200 and len(body) <= max_bytes
                return resp.status, body.decode("utf-8", errors="replace") if whole else None
        except urllib.error.HTTPError as err:
            return err.code, None
        except (http.client.HTTPException, OSError, ValueError):
            return None, None
    return fetch


FETCH_SCHEMA = "url STRING, fetched_at TIMESTAMP, http_status INT, html STRING"


def recorded_fetches(log: DataFrame) -> Callable[[DataFrame], DataFrame]:
    """A stand-in for the web: fetching a URL gives its latest successful fetch in a crawl log, and a
    time-out when it has none.  For running a service again on recorded pages."""
    def fetch(urls: DataFrame) -> DataFrame:
        pages = current_pages(log.join(urls, "url", "left_semi"))
        return urls.select("url").distinct().join(pages, "url", "left").select(
            "url", "fetched_at", F.when(F.col("html").isNotNull(), F.lit(200)).alias("http_status"), "html")
    return fetch


def fetch_pages(urls: DataFrame, fetcher: Callable[[str], tuple[int | None, str | None]]
                | None = None, max_concurrency: int = 16) -> DataFrame:
    """Fetch each distinct URL once, in at most ``max_concurrency`` parallel tasks.

    Returns crawl-log rows.  Fetching is a side effect that task retries repeat, so the
    result should be written to the crawl log before anything joins it."""
    fetch = fetcher or http_fetcher()

    def frame(rows: list[tuple]) -> pd.DataFrame:
        return pd.DataFrame(rows, columns=["url", "fetched_at", "http_status", "html"]) \
            .astype({"http_status": "Int32"})

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rows, held = [], 0
        for url in (url for batch in batches for url in batch["url"]):
            status, body = fetch(url)
            rows.append((url, _dt.datetime.now(_dt.timezone.utc), status, body))
            held += len(body or "")
            if held >= MAX_PAGE_BYTES or len(rows) == 1000:
                yield frame(rows)
                rows, held = [], 0
        yield frame(rows)

    return (urls.select("url").distinct().repartition(max_concurrency, "url")
            .mapInPandas(run, FETCH_SCHEMA))


def crawl_status_daily(fetched: DataFrame) -> DataFrame:
    """Per UTC day of fetch: attempts by outcome and distinct URLs fetched."""
    status = F.col("http_status")
    day = F.date_from_unix_date(F.floor(F.unix_seconds(F.col("fetched_at")) / 86400).cast("int"))
    return fetched.groupBy(day.alias("day")).agg(
        F.count(F.lit(1)).alias("n_attempts"),
        F.count(F.when(is_success(), F.lit(1))).alias("n_ok"),
        F.count(F.when(status == 429, F.lit(1))).alias("n_rate_limited"),
        F.count(F.when((status >= 400) & (status < 500) & (status != 429), F.lit(1)))
        .alias("n_client_error"),
        F.count(F.when(status >= 500, F.lit(1))).alias("n_server_error"),
        F.count(F.when(status.isNull(), F.lit(1))).alias("n_timed_out"),
        F.countDistinct("url").alias("n_urls"))
