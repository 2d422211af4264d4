"""Link records: music-link posts enriched with their page's metadata, classified by page
type, and the reports built on them.

The enrichment joins posts to one metadata row per URL (the page store is unique on
``url``, so posts never multiply).  The metadata side is small relative to the posts and
adaptive execution broadcasts it when its measured size allows; otherwise the sort-merge
join splits the partition of a hot URL (skew-join handling).
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from larkspur.functions.posts import MUSIC_HOST, item_link
from larkspur.operators.skew import split_hot_join
from larkspur.plans.pages import (STORE_BUCKETS, STORE_SCHEMA, current_pages, is_success, music_link_messages,
                                  page_metadata, store_bucket)
from larkspur.plans.posts import ranked
from larkspur.plans.retail import OUTER_SPACE

# Page types that have a category, and the category each one gets.
CATEGORIES = {
    "music.song": "song",
    "music.album": "album",
    "music.playlist": "playlist",
    "website": "website",
}

LINK_RECORD = ["msg_id", "url", "user", "artist", "description", "full_title", "title", "type"]
META_FIELDS = ["artist", "description", "full_title", "title", "type"]
SELECTABLE_FIELDS = ("full_title", "artist", "type")


def page_meta_table(fetched: DataFrame) -> DataFrame:
    """Metadata of each URL's current page, plus ``has_page``."""
    meta = page_metadata(current_pages(fetched))
    return meta.select("url", *META_FIELDS, F.lit(True).alias("has_page"))


def stored_page_meta(spark: SparkSession, store: str, buckets: int = STORE_BUCKETS) -> Callable[[DataFrame], DataFrame]:
    """Page metadata for some links from the page store at ``store``.

    Every call reads the store as it is then, and only the buckets of the links asked for, so pages
    that are merged into it while a stream runs appear in the next batch."""
    def find(urls: DataFrame) -> DataFrame:
        touched = [r["bucket"] for r in urls.select(store_bucket(F.col("url"), buckets).alias("bucket")).distinct().collect()]
        pages = (spark.read.schema(STORE_SCHEMA).parquet(store).where(F.col("bucket").isin(touched) & F.col("html").isNotNull())
                 .join(urls.select("url").distinct(), "url", "left_semi"))
        return page_metadata(pages).select("url", *META_FIELDS, F.lit(True).alias("has_page"))
    return find


def enrich(messages: DataFrame, meta: DataFrame, host: str = MUSIC_HOST) -> DataFrame:
    """Music-link messages with the page metadata of their first link and the author's
    plain name.  Extra columns ``msg_ts``, ``post_id`` and ``has_page`` support the reports."""
    return with_pages(link_posts(messages, host), meta)


def link_posts(messages: DataFrame, host: str = MUSIC_HOST) -> DataFrame:
    """``msg_id, msg_ts, post_id, url, user`` of every music-link message (no join, so it
    can run inside a stream before a per-batch join)."""
    return music_link_messages(messages, host).select(
        "msg_id", "msg_ts", "post_id", F.col("first_url").alias("url"),
        F.col("user_name").alias("user"))


def with_pages(posts: DataFrame, meta: DataFrame, partitions: int | None = None) -> DataFrame:
    """Link posts left-joined to page metadata.  With ``partitions``, URLs holding at least
    ``1/partitions`` of the posts are joined against a broadcast of just their metadata
    rows (see :func:`larkspur.operators.skew.split_hot_join`); pass persisted posts."""
    if partitions:
        joined = split_hot_join(posts, meta, "url", "left", partitions)
    else:
        joined = posts.join(meta, on="url", how="left")
    return joined.select("msg_id", "url", "user", *META_FIELDS, "msg_ts", "post_id",
                         F.coalesce(F.col("has_page"), F.lit(False)).alias("has_page"))


def link_enrichment(enriched: DataFrame) -> DataFrame:
    return enriched.select(*LINK_RECORD)


def category_of(type_col) -> F.Column:
    expr = None
    for page_type, category in CATEGORIES.items():
        expr = (F.when(type_col == page_type, F.lit(category)) if expr is None
                else expr.when(type_col == page_type, F.lit(category)))
    return expr


def classify(enriched: DataFrame) -> DataFrame:
    """Enriched rows with ``category`` (NULL for other and missing page types)."""
    return enriched.withColumn("category", category_of(F.col("type")))


def classified_links(enriched: DataFrame) -> DataFrame:
    return (classify(enriched).where(F.col("category").isNotNull())
            .select("msg_id", "category", *LINK_RECORD[1:]))


def unclassified_links(enriched: DataFrame) -> DataFrame:
    """The unclassified dump with a reason: ``no_page``, ``no_type`` or ``other_type``."""
    reason = (F.when(~F.col("has_page"), F.lit("no_page"))
              .when(F.col("type").isNull(), F.lit("no_type"))
              .otherwise(F.lit("other_type")))
    return (classify(enriched).where(F.col("category").isNull())
            .select("msg_id", "url", "user", "type", reason.alias("reason")))


def link_field_values(enriched: DataFrame, field: str = "full_title") -> DataFrame:
    """``msg_id, value``: one metadata field of every link record."""
    if field not in SELECTABLE_FIELDS:
        raise ValueError(f"unknown link field {field!r}; choose one of {SELECTABLE_FIELDS}")
    return enriched.select("msg_id", F.col(field).alias("value"))


def failed_lookups(messages: DataFrame, fetched: DataFrame, host: str = MUSIC_HOST) -> DataFrame:
    """Music-link messages whose URL has no page, with the URL's fetch attempts and latest status
    (at the same instant a known status wins over a time-out, as in the page store).

    The crawl log becomes one row per URL before the only join, whose hot URLs adaptive execution
    can split."""
    latest = F.when(F.col("fetched_at").isNotNull(), F.struct("fetched_at", "http_status"))
    attempts = fetched.groupBy("url").agg(
        F.max(is_success()).alias("has_page"), F.count(F.lit(1)).alias("n_attempts"),
        F.max_by("http_status", latest).alias("last_status"))
    joined = link_posts(messages, host).join(attempts, on="url", how="left")
    return (joined.where(~F.coalesce("has_page", F.lit(False)))
            .select("msg_id", "url", "user",
                    F.coalesce("n_attempts", F.lit(0)).cast("bigint").alias("n_attempts"),
                    "last_status"))


def category_mart(classified: DataFrame) -> DataFrame:
    """Per category: link records, distinct users and distinct URLs."""
    return classified.groupBy("category").agg(
        F.count(F.lit(1)).alias("n_posts"), F.countDistinct("user").alias("n_users"),
        F.countDistinct("url").alias("n_links"))


def approx_users_by_category(classified: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct users per category (1% standard error)."""
    return classified.groupBy("category").agg(
        F.approx_count_distinct("user", rsd).alias("n_users_approx"))


def top_artists(enriched: DataFrame, k: int = 20) -> DataFrame:
    """Artists with the most distinct posts (earliest message per post id), with their
    distinct item links."""
    staged = enriched.where(F.col("post_id").isNotNull()).select(
        "post_id", "msg_ts", "msg_id", "url",
        F.regexp_replace(F.col("artist"), OUTER_SPACE, "").alias("artist"))
    first = (staged.groupBy("post_id")
             .agg(F.min_by(F.struct("artist", "url"), F.struct("msg_ts", "msg_id")).alias("p"))
             .select(F.col("p.artist").alias("artist"), F.col("p.url").alias("url")))
    per_artist = (first.where(F.col("artist").isNotNull() & (F.col("artist") != ""))
                  .groupBy("artist")
                  .agg(F.count(F.lit(1)).alias("n_posts"),
                       F.countDistinct(item_link(F.col("url"))).alias("n_links")))
    out = ranked(per_artist, [F.col("n_posts").desc(), F.col("artist").asc()], k)
    return out.select("rank", "artist", "n_posts", "n_links")
