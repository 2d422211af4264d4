"""Jobs that run a streaming query over the ``post_messages`` log until it is drained, then
return the query's result table.

Every job keeps its checkpoint and results per message log, and continues where its last run
stopped: a run works off what came since.  In production the same ``larkspur.streaming`` functions run
continuously with a processing-time trigger against a topic.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from larkspur.jobs.common import source_key, table_dir
from larkspur.jobs.links import crawl_log, upsert_page_store
from larkspur.operators import sketches
from larkspur.plans import links, pages, posts
from larkspur.session import sized_session, trigger_bytes
from larkspur.sources import parts
from larkspur.sources.files import read_csv_sink
from larkspur.sources.tables import (child_names, path_exists, stream_table, table_bytes,
                                     read_table, table_files)
from larkspur.streaming import jobs as stream_jobs
from larkspur.streaming import link_service as service
from larkspur.streaming import removals
from larkspur.streaming.runner import drain


def _messages(spark: SparkSession, folder: str) -> DataFrame:
    """The message log as a file stream whose micro-batches take at most
    :func:`trigger_bytes` of files each."""
    return stream_table(spark, folder, "post_messages", max_bytes_per_trigger=trigger_bytes(spark))


def _stream_session(spark: SparkSession, folder: str) -> SparkSession:
    """Session for a stream over the message log, partitioned for one micro-batch: the
    whole log when it fits in one, else the per-batch byte limit."""
    batch = min(table_bytes(spark, folder, "post_messages"), trigger_bytes(spark))
    return sized_session(spark, batch)


def _page_meta(spark: SparkSession, folder: str, work: str) -> stream_jobs.PageMeta:
    """Metadata of the crawled pages for the links of a batch, from a page store that is brought up
    to date first."""
    upsert_page_store(spark, f"{work}/pages", crawl_log(spark, folder))
    return links.stored_page_meta(spark, f"{work}/pages")


def _standing_dir(spark: SparkSession, folder: str, name: str) -> str:
    """Folder of a job that continues where its last run over the message log stopped.

    It records the log's files.  Files added later continue it; when a recorded file has been
    replaced or removed, the log is another one, and the job starts again in a new folder."""
    root = table_dir(spark, f"{name}/{source_key(folder)}")
    files = spark.createDataFrame(table_files(spark, folder, "post_messages"),
                                  "path STRING, modified BIGINT, bytes BIGINT")
    number = max((int(child) for child in child_names(spark, root)), default=0)
    recorded = f"{root}/{number}/source_files"
    if path_exists(spark, recorded):
        known = spark.read.schema(files.schema).parquet(recorded)
        if not known.join(files, files.columns, "left_anti").isEmpty():
            number += 1
        else:
            files = files.join(known, files.columns, "left_anti")
    files.write.mode("append").parquet(f"{root}/{number}/source_files")
    return f"{root}/{number}"


def raw_post_archive(spark: SparkSession, folder: str) -> DataFrame:
    """Archive every message with its position and the payload as a VARIANT document.

    One archive is kept per message log: a run adds the messages that came since the last."""
    session = _stream_session(spark, folder)
    work = _standing_dir(spark, folder, "raw_post_archive")
    drain(stream_jobs.archive_messages(_messages(session, folder), f"{work}/archive",
                                       f"{work}/checkpoint"))
    return spark.read.parquet(f"{work}/archive")


def archive_compaction(spark: SparkSession, folder: str) -> DataFrame:
    """Archive every message while merging the archive's small files, then audit the merged archive:
    per topic partition its messages, their size, and how many offsets are missing."""
    session = _stream_session(spark, folder)
    work = _standing_dir(spark, folder, "merged_archive")
    drain(stream_jobs.archive_and_merge(_messages(session, folder), f"{work}/archive", f"{work}/checkpoint"))
    parts.merge_parts(spark, f"{work}/archive", stream_jobs.ARCHIVE_SCHEMA)
    return posts.offset_audit(parts.read_parts(spark, f"{work}/archive", stream_jobs.ARCHIVE_SCHEMA))


def archive_posts_by_language(spark: SparkSession, folder: str) -> DataFrame:
    """Query the archive: posts (documents with a top-level ``text``) and distinct authors
    per language."""
    archive = raw_post_archive(spark, folder)
    doc = F.col("doc")
    posts_only = archive.where(F.variant_get(doc, "$.text", "variant").isNotNull())
    lang = F.variant_get(doc, "$.lang", "variant")
    is_text = F.schema_of_variant(lang) == F.lit("STRING")
    return (posts_only.groupBy(F.when(is_text, F.variant_get(lang, "$", "string")).alias("lang"))
            .agg(F.count(F.lit(1)).alias("n_messages"),
                 F.countDistinct(F.try_variant_get(doc, "$.user.id", "bigint")).alias("n_users")))


def post_ingest_filter(spark: SparkSession, folder: str) -> DataFrame:
    session = _stream_session(spark, folder)
    work = _standing_dir(spark, folder, "post_ingest_filter")
    drain(stream_jobs.forward_tracked_posts(_messages(session, folder), f"{work}/forwarded",
                                            f"{work}/checkpoint"))
    return spark.read.parquet(f"{work}/forwarded")


def corrupt_message_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    session = _stream_session(spark, folder)
    work = _standing_dir(spark, folder, "corrupt_message_quarantine")
    drain(stream_jobs.quarantine_messages(_messages(session, folder), f"{work}/quarantine",
                                          f"{work}/checkpoint"))
    return spark.read.parquet(f"{work}/quarantine")


def link_enrichment(spark: SparkSession, folder: str) -> DataFrame:
    session = _stream_session(spark, folder)
    work = _standing_dir(spark, folder, "link_enrichment")
    meta = _page_meta(session, folder, work)
    drain(stream_jobs.enrich_links(_messages(session, folder), meta, f"{work}/links", f"{work}/checkpoint"))
    if not path_exists(spark, f"{work}/links"):
        return spark.createDataFrame([], LINK_RECORD_SCHEMA)
    return spark.read.schema(f"{LINK_RECORD_SCHEMA}, batch INT").parquet(f"{work}/links") \
        .select(*links.LINK_RECORD)


LINK_RECORD_SCHEMA = ("msg_id BIGINT, url STRING, user STRING, artist STRING, description STRING, "
                      "full_title STRING, title STRING, type STRING")


CLASSIFIED_SCHEMA = ("msg_id BIGINT, url STRING, user STRING, artist STRING, description STRING, "
                     "full_title STRING, title STRING, type STRING, category STRING, batch INT")
UNCLASSIFIED_SCHEMA = "msg_id BIGINT, url STRING, user STRING, type STRING, reason STRING, batch INT"


def _route(spark: SparkSession, folder: str) -> str:
    session = _stream_session(spark, folder)
    work = _standing_dir(spark, folder, "link_routing")
    drain(stream_jobs.route_links(_messages(session, folder), _page_meta(session, folder, work), f"{work}/classified",
                                  f"{work}/unclassified", f"{work}/checkpoint"))
    return work


def _read_route(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """What the router wrote to one folder; nothing when no link went there."""
    if not path_exists(spark, path):
        return spark.createDataFrame([], schema)
    return read_csv_sink(spark, path, schema)


def link_classification_sink(spark: SparkSession, folder: str) -> DataFrame:
    """Classify links into per-category CSV folders and return what was written."""
    work = _route(spark, folder)
    written = _read_route(spark, f"{work}/classified", CLASSIFIED_SCHEMA)
    return written.select("msg_id", "category", *links.LINK_RECORD[1:])


def unclassified_links(spark: SparkSession, folder: str) -> DataFrame:
    """The dump of links without a category, with the reason, as written by the router."""
    work = _route(spark, folder)
    written = _read_route(spark, f"{work}/unclassified", UNCLASSIFIED_SCHEMA)
    return written.select("msg_id", "url", "user", "type", "reason")


def link_category_counts_stream(spark: SparkSession, folder: str) -> DataFrame:
    session = _stream_session(spark, folder)
    work = _standing_dir(spark, folder, "link_category_counts")
    drain(stream_jobs.count_categories(_messages(session, folder), _page_meta(session, folder, work),
                                       f"{work}/counts", f"{work}/checkpoint"))
    if not path_exists(spark, f"{work}/counts"):
        return spark.createDataFrame([], stream_jobs.CATEGORY_COUNTS_SCHEMA)
    return spark.read.schema(stream_jobs.CATEGORY_COUNTS_SCHEMA).parquet(f"{work}/counts")


def hourly_music_link_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Posts and distinct users per posting hour, for the whole log."""
    session = _stream_session(spark, folder)
    work = _standing_dir(spark, folder, "hourly_user_totals")
    drain(stream_jobs.count_by_hour(_messages(session, folder), "user_id", work, f"{work}/checkpoint"))
    return (stream_jobs.hour_counts(spark, work, "user_id").groupBy("window_start")
            .agg(F.sum("n_posts").alias("n_posts"), F.count("user_id").alias("n_users"))
            .select("window_start", (F.col("window_start") + F.expr("INTERVAL 1 HOUR")).alias("window_end"),
                    "n_posts", "n_users"))


def trending_items_hourly(spark: SparkSession, folder: str, k: int = 5) -> DataFrame:
    """For every posting hour, the ``k`` item links with the most posts."""
    session = _stream_session(spark, folder)
    work = _standing_dir(spark, folder, "hourly_link_totals")
    drain(stream_jobs.count_by_hour(_messages(session, folder), "link", work, f"{work}/checkpoint"))
    return posts.top_links_per_hour(stream_jobs.hour_counts(spark, work, "link"), k)


DELIVERIES_SCHEMA = "post_id BIGINT, msg_id BIGINT, msg_ts TIMESTAMP, n_deliveries BIGINT"


def redelivered_message_removal(spark: SparkSession, folder: str) -> DataFrame:
    session = _stream_session(spark, folder)
    work = _standing_dir(spark, folder, "redelivered_message_removal")
    drain(stream_jobs.first_deliveries(_messages(session, folder), f"{work}/posts",
                                       f"{work}/checkpoint"))
    if not path_exists(spark, f"{work}/posts"):
        return spark.createDataFrame([], DELIVERIES_SCHEMA)
    written = spark.read.schema(f"{DELIVERIES_SCHEMA}, batch INT").parquet(f"{work}/posts")
    return stream_jobs.latest_rows(written, "post_id")


# A link is reported above this share of all music-link posts and never at or below the
# lower one; the summary's count error (N / 2000) is far inside the gap.
HEAVY_SHARE_IN, HEAVY_SHARE_OUT = 0.01, 0.005


def approx_heavy_hitter_links(spark: SparkSession, folder: str) -> DataFrame:
    session = _stream_session(spark, folder)
    work = _standing_dir(spark, folder, "approx_heavy_hitter_links")
    drain(stream_jobs.heavy_hitter_links(_messages(session, folder), f"{work}/summary",
                                         f"{work}/checkpoint"))
    versions = spark.read.parquet(f"{work}/summary")
    newest = versions.agg(F.max("batch")).scalar()
    summary = versions.where(F.col("batch") == newest).drop("batch")
    share = sketches.report_threshold(HEAVY_SHARE_IN, HEAVY_SHARE_OUT)
    return (sketches.heavy_hitters(summary, share)
            .select(F.col("item").alias("link"), F.col("cnt").alias("est_posts")))


def link_service(spark: SparkSession, folder: str, fetch=None) -> DataFrame:
    """Run the link service over the message log and return its classified link records.

    ``fetch`` gets the pages behind links; by default the ``fetched_pages`` table takes the place of
    the web.  A later run continues where the last one stopped."""
    session = _stream_session(spark, folder)
    work = _standing_dir(spark, folder, "link_service")
    records = _messages(session, folder).select("msg_partition", "msg_offset", "msg_ts", "value")
    fetch = fetch or pages.recorded_fetches(read_table(spark, folder, "fetched_pages"))
    drain(service.serve_links(records, work, f"{work}/checkpoint", fetch))
    return service.read_links(spark, work)


def deleted_post_removal(spark: SparkSession, folder: str) -> DataFrame:
    """Archive the posts of the message log without those that their authors deleted.

    A later run continues where the last one stopped, and deletes stored posts too."""
    session = _stream_session(spark, folder)
    work = _standing_dir(spark, folder, "kept_posts")
    drain(removals.archive_kept_posts(_messages(session, folder), work, f"{work}/checkpoint"))
    return removals.kept_posts(spark, work)
