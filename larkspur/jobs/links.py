"""Batch jobs over the message log joined to the crawl log (``fetched_pages``)."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from larkspur.jobs.common import save_and_read, source_key, table_dir
from larkspur.plans import links, pages
from larkspur.session import new_work_dir
from larkspur.sources.tables import path_exists, read_table


def crawl_log(spark: SparkSession, folder: str) -> DataFrame:
    """The ``fetched_pages`` table and what :func:`page_fetcher` has fetched since."""
    log = read_table(spark, folder, "fetched_pages")
    path = _source_dir(spark, folder, "crawl_log")
    if not path_exists(spark, path):
        return log
    return log.unionByName(spark.read.schema(f"{pages.FETCH_SCHEMA}, run STRING").parquet(path)
                           .drop("run"))


def _enriched(spark: SparkSession, folder: str) -> DataFrame:
    fetched = crawl_log(spark, folder)
    return links.enrich(read_table(spark, folder, "post_messages"), links.page_meta_table(fetched))


def page_metadata(spark: SparkSession, folder: str) -> DataFrame:
    fetched = read_table(spark, folder, "fetched_pages")
    return pages.page_metadata(pages.current_pages(fetched))


def link_field_values(spark: SparkSession, folder: str, field: str = "full_title") -> DataFrame:
    return links.link_field_values(_enriched(spark, folder), field)


def failed_link_lookups(spark: SparkSession, folder: str) -> DataFrame:
    return links.failed_lookups(read_table(spark, folder, "post_messages"),
                                read_table(spark, folder, "fetched_pages"))


def link_category_mart(spark: SparkSession, folder: str) -> DataFrame:
    """Save and return the per-category mart of classified links."""
    mart = links.category_mart(links.classified_links(_enriched(spark, folder)))
    return save_and_read(spark, mart, "link_category_mart")


def approx_distinct_users_by_category(spark: SparkSession, folder: str) -> DataFrame:
    return links.approx_users_by_category(links.classified_links(_enriched(spark, folder)))


def top_artists(spark: SparkSession, folder: str) -> DataFrame:
    return links.top_artists(_enriched(spark, folder))


def pending_page_fetches(spark: SparkSession, folder: str) -> DataFrame:
    return pages.pending_fetches(read_table(spark, folder, "post_messages"),
                                 read_table(spark, folder, "fetched_pages"))


def _source_dir(spark: SparkSession, folder: str, name: str) -> str:
    """Location of a long-lived table that belongs to the tables in ``folder``."""
    return table_dir(spark, f"{name}/{source_key(folder)}")


def upsert_page_store(spark: SparkSession, path: str, fetches: DataFrame,
                      buckets: int = pages.STORE_BUCKETS) -> DataFrame:
    """Merge crawl-log rows into the page store at ``path`` and return the store.

    The store is partitioned by a hash bucket of the URL.  A merge reads only the buckets
    that its fetches touch (at most ``buckets`` values, so listing them is bounded), merges
    them, and overwrites just those bucket folders; the rest of the store is not rewritten."""
    rows = fetches.withColumn("bucket", pages.store_bucket(F.col("url"), buckets))
    store = None
    if path_exists(spark, path):
        touched = [r["bucket"] for r in rows.select("bucket").distinct().collect()]
        store = (spark.read.parquet(path).where(F.col("bucket").isin(touched))
                 .drop("bucket"))
    merged = pages.merge_page_store(store, rows.drop("bucket"))
    merged = merged.withColumn("bucket", pages.store_bucket(F.col("url"), buckets))
    if store is not None:
        # The new buckets replace the files they are computed from: materialise them in the
        # checkpoint folder first so the overwrite does not read what it deletes.
        merged = merged.checkpoint(eager=True)
    (merged.write.mode("overwrite").partitionBy("bucket")
     .option("partitionOverwriteMode", "dynamic").parquet(path))
    return spark.read.parquet(path).drop("bucket")


def page_cache_upsert(spark: SparkSession, folder: str) -> DataFrame:
    """Merge the crawl log into a page store (one current page per URL) and return it.

    Each run builds its own store version below the shared work folder from the crawl log
    alone; :func:`upsert_page_store` is the same merge for a long-lived store."""
    fetched = read_table(spark, folder, "fetched_pages")
    return upsert_page_store(spark, f"{new_work_dir(spark, 'page_store')}/store", fetched)


def page_fetcher(spark: SparkSession, folder: str, fetcher=None, max_concurrency: int = 16,
                 max_page_bytes: int = pages.MAX_PAGE_BYTES) -> DataFrame:
    """Fetch every music link that neither the ``fetched_pages`` table nor an earlier run has a
    page for, append the outcomes to the crawl log (:func:`crawl_log`, which link enrichment
    reads) and merge them into the folder's long-lived page store; returns the appended rows.
    A page of more than ``max_page_bytes`` is logged with its status but without its source."""
    log = crawl_log(spark, folder)
    pending = pages.pending_fetches(read_table(spark, folder, "post_messages"), log)
    run_dir = f"{_source_dir(spark, folder, 'crawl_log')}/run={uuid.uuid4().hex[:12]}"
    fetcher = fetcher or pages.http_fetcher(max_bytes=max_page_bytes)
    pages.fetch_pages(pending, fetcher, max_concurrency).write.parquet(run_dir)
    appended = spark.read.parquet(run_dir)
    store = _source_dir(spark, folder, "page_store_bucketed")
    upsert_page_store(spark, store, appended if path_exists(spark, store)
                      else log.unionByName(appended))
    return appended


def crawl_status_daily(spark: SparkSession, folder: str) -> DataFrame:
    """Per day of fetch: crawl attempts by outcome and distinct URLs."""
    return pages.crawl_status_daily(read_table(spark, folder, "fetched_pages"))
