"""Structured Streaming jobs over a message stream (``msg_id, msg_partition, msg_offset,
msg_ts, value``), such as a topic or a folder of message files.

Every job has its own checkpoint.  Sinks are either Spark's file sink, which commits each
micro-batch exactly once through its metadata log, or ``foreachBatch`` writers that
overwrite a partition named by the batch id, so a batch replayed after a failure replaces
its earlier output instead of adding to it.  Parsing never raises, so a bad payload cannot
stop a stream.  ``interval=None`` processes what is available and stops.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from larkspur.functions.posts import (MUSIC_HOST, TRACKED_TERMS, item_link, json_document,
                                      music_link_posts, parse_messages, valid_posts)
from larkspur.operators import sketches
from larkspur.plans import links, posts
from larkspur.sources.files import NULL_TOKEN, escape_null_token
from larkspur.sources.parts import add_batch, merge_parts, read_parts
from larkspur.sources.tables import child_names, path_exists
from larkspur.streaming.runner import with_trigger

# Page metadata (:func:`larkspur.plans.links.page_meta_table`) as a table, or as a function that gives
# it for the links (``url``) of a batch, e.g. :func:`larkspur.plans.links.stored_page_meta`.
PageMeta = DataFrame | Callable[[DataFrame], DataFrame]


def _meta_for(meta: PageMeta, posts: DataFrame) -> DataFrame:
    return meta(posts.select("url").distinct()) if callable(meta) else meta


# The hourly jobs emit an hour once a post from this long after its start is seen: 12 hours after its end.
HOURS_UNTIL_DUE = 13


def _file_sink(df: DataFrame, path: str, checkpoint: str, interval: str | None,
               fmt: str = "parquet", mode: str = "append") -> StreamingQuery:
    writer = (df.writeStream.format(fmt).outputMode(mode)
              .option("checkpointLocation", checkpoint))
    return with_trigger(writer, interval).start(path)


def archive_documents(messages: DataFrame) -> DataFrame:
    """Every message with its position; ``doc`` holds the payload as semi-structured data (NULL when
    it is not valid JSON or repeats a key)."""
    return messages.select("msg_id", "msg_partition", "msg_offset", "value",
                           json_document(F.col("value")).alias("doc"))


def archive_messages(messages: DataFrame, path: str, checkpoint: str,
                     interval: str | None = None) -> StreamingQuery:
    """Append :func:`archive_documents` to a Parquet archive.

    Per-batch counts of archived and unparsed messages are reported as observed metrics."""
    docs = archive_documents(messages)
    observed = docs.observe("archive", F.count(F.lit(1)).alias("messages"),
                            F.count(F.when(F.col("doc").isNull(), F.lit(1))).alias("unparsed"))
    return _file_sink(observed, path, checkpoint, interval)


ARCHIVE_SCHEMA = "msg_id BIGINT, msg_partition INT, msg_offset BIGINT, value STRING, doc VARIANT"


def archive_and_merge(messages: DataFrame, root: str, checkpoint: str, interval: str | None = None,
                      merge_every: int = 16) -> StreamingQuery:
    """Archive like :func:`archive_messages`, but merge small files after every ``merge_every`` batches.

    :func:`larkspur.sources.parts.read_parts` reads the archive; it may be merged at other times too,
    while the stream runs."""
    def store(batch: DataFrame, batch_id: int) -> None:
        add_batch(batch, root, batch_id)
        if batch_id % merge_every == merge_every - 1:
            merge_parts(batch.sparkSession, root, ARCHIVE_SCHEMA)

    writer = (archive_documents(messages).writeStream.foreachBatch(store)
              .option("checkpointLocation", checkpoint))
    return with_trigger(writer, interval).start()


def forward_tracked_posts(messages: DataFrame, path: str, checkpoint: str,
                          interval: str | None = None, terms=TRACKED_TERMS,
                          host: str = MUSIC_HOST) -> StreamingQuery:
    """Forward raw payloads of tracked music-link posts, unchanged, to a table."""
    return _file_sink(posts.ingest_filter(messages, terms, host), path, checkpoint, interval)


def quarantine_messages(messages: DataFrame, path: str, checkpoint: str,
                        interval: str | None = None) -> StreamingQuery:
    """Write unusable messages, with the reason, to their own table."""
    return _file_sink(posts.quarantine(messages), path, checkpoint, interval)


def enrich_links(messages: DataFrame, meta: PageMeta, path: str, checkpoint: str,
                 interval: str | None = None, host: str = MUSIC_HOST) -> StreamingQuery:
    """Join music-link posts to the page metadata and append the link records as
    Parquet below ``batch=<id>`` (dynamic overwrite, so a replayed batch replaces its own
    output).  The join runs per batch, where URLs holding a large share of the batch are
    joined against a broadcast of just their metadata rows instead of being shuffled into
    one task."""
    posts_stream = links.link_posts(messages, host)

    def write(posts: DataFrame, batch_id: int) -> None:
        posts = posts.persist()
        try:
            if posts.isEmpty():
                return
            partitions = int(posts.sparkSession.conf.get("spark.sql.shuffle.partitions"))
            records = links.link_enrichment(links.with_pages(posts, _meta_for(meta, posts), partitions))
            (records.withColumn("batch", F.lit(batch_id)).write.mode("overwrite")
             .partitionBy("batch").option("partitionOverwriteMode", "dynamic").parquet(path))
        finally:
            posts.unpersist()

    writer = posts_stream.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint)
    return with_trigger(writer, interval).start()


CSV_OPTIONS = {"header": "true", "sep": ";", "escape": '"', "nullValue": NULL_TOKEN,
               "emptyValue": '""', "ignoreLeadingWhiteSpace": "false",
               "ignoreTrailingWhiteSpace": "false"}


def route_links(messages: DataFrame, meta: PageMeta, classified_root: str,
                unclassified_root: str, checkpoint: str, interval: str | None = None,
                fmt: str = "csv", host: str = MUSIC_HOST) -> StreamingQuery:
    """Classify enriched links and append each category to its own folder
    (``category=<name>``); unclassified records go to a separate dump.

    Empty batches write nothing and write errors fail the query.  Each batch writes below
    ``batch=<id>``, overwriting only that batch's folders, so a replayed batch never
    duplicates rows.  The metadata join runs per batch, where URLs holding a large share of
    the batch are joined against a broadcast of just their metadata rows instead of being
    shuffled into one task."""
    if fmt not in ("csv", "json"):
        raise ValueError(f"unsupported record format: {fmt!r}")
    posts_stream = links.link_posts(messages, host)

    def write(posts: DataFrame, batch_id: int) -> None:
        posts = posts.persist()
        batch = None
        try:
            if posts.isEmpty():
                return
            partitions = int(posts.sparkSession.conf.get("spark.sql.shuffle.partitions"))
            batch = links.classify(links.with_pages(posts, _meta_for(meta, posts), partitions)).persist()
            tagged = batch.withColumn("batch", F.lit(batch_id))
            outputs = [
                (tagged.where(F.col("category").isNotNull())
                 .select("msg_id", *links.LINK_RECORD[1:], "category", "batch"),
                 classified_root, ["category", "batch"]),
                (links.unclassified_links(batch).withColumn("batch", F.lit(batch_id)),
                 unclassified_root, ["batch"]),
            ]
            for frame, root, parts in outputs:
                if fmt == "csv":
                    frame = escape_null_token(frame)
                writer = (frame.write.mode("overwrite").format(fmt).partitionBy(*parts)
                          .option("partitionOverwriteMode", "dynamic"))
                if fmt == "csv":
                    writer = writer.options(**CSV_OPTIONS)
                writer.save(root)
        finally:
            if batch is not None:
                batch.unpersist()
            posts.unpersist()

    writer = posts_stream.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint)
    return with_trigger(writer, interval).start()


CATEGORY_COUNTS_SCHEMA = "category STRING, n_posts BIGINT"


def count_categories(messages: DataFrame, meta: PageMeta, path: str, checkpoint: str,
                     interval: str | None = None, host: str = MUSIC_HOST) -> StreamingQuery:
    """Running count of classified links per category; after every batch the full, small
    result table (one row per category) replaces the published one at ``path``.

    Each batch counts its posts per URL first, so a URL holding a large share of the batch
    becomes one row per task before any shuffle; those counts join the metadata one row per
    URL on both sides, and are added to the totals after the previous batch.  Totals are
    kept per batch id below the checkpoint folder, so a replayed batch recomputes its own
    totals from the previous ones and nothing is counted twice."""
    urls = links.link_posts(messages, host).select("url")
    totals_root = f"{checkpoint.rstrip('/')}/category_totals"

    def publish(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        per_url = batch.groupBy("url").agg(F.count(F.lit(1)).alias("n_posts"))
        per_category = (per_url.join(_meta_for(meta, per_url).select("url", "type"), on="url", how="inner")
                        .select(links.category_of(F.col("type")).alias("category"), "n_posts")
                        .where(F.col("category").isNotNull()))
        previous = _previous_totals(spark, totals_root, batch_id)
        if previous is not None:
            per_category = per_category.unionByName(previous)
        totals = per_category.groupBy("category").agg(
            F.sum("n_posts").cast("bigint").alias("n_posts"))
        version = f"{totals_root}/batch={batch_id}"
        totals.write.mode("overwrite").parquet(version)
        spark.read.schema(CATEGORY_COUNTS_SCHEMA).parquet(version) \
            .write.mode("overwrite").parquet(path)

    writer = (urls.writeStream.foreachBatch(publish)
              .option("checkpointLocation", checkpoint))
    return with_trigger(writer, interval).start()


def _previous_totals(spark, totals_root: str, batch_id: int) -> DataFrame | None:
    """Totals after the latest batch before ``batch_id`` (usually ``batch_id - 1``)."""
    if batch_id == 0:
        return None
    version = f"{totals_root}/batch={batch_id - 1}"
    if not path_exists(spark, version):
        ids = [int(name.split("=", 1)[1]) for name in child_names(spark, totals_root)
               if name.startswith("batch=")]
        earlier = [i for i in ids if i < batch_id]
        if not earlier:
            return None
        version = f"{totals_root}/batch={max(earlier)}"
    return spark.read.schema(CATEGORY_COUNTS_SCHEMA).parquet(version)


def _hours_schema(key: str) -> str:
    return f"window_start TIMESTAMP, {key} {'BIGINT' if key == 'user_id' else 'STRING'}, n_posts BIGINT"


def count_by_hour(messages: DataFrame, key: str, path: str, checkpoint: str,
                  interval: str | None = None, host: str = MUSIC_HOST, merge_every: int = 16) -> StreamingQuery:
    """Music-link posts per posting hour and ``key`` (``user_id`` or ``link``), however late.

    The totals are kept in the query's state, so a batch only touches the hours and keys of its own posts.
    It stores their new totals below ``totals``.  Hours are emitted below ``emitted`` once posts from 12
    hours after their end have been seen; for an emitted hour, later batches emit each total that a late post
    corrects.  Totals only grow, so the largest one of an hour and key is the current one, also when a
    batch is repeated.  :func:`hour_counts` reads the result."""
    totals = (posts.music_posts_by_time(messages, host)
              .groupBy(F.window("created_ts", "1 hour")["start"].alias("window_start"), key)
              .agg(F.count(F.lit(1)).alias("n_posts"), F.unix_seconds(F.max("created_ts")).alias("newest")))
    schema, clock = _hours_schema(key), "newest BIGINT"

    def write(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        batch = batch.persist()
        try:
            add_batch(batch.drop("newest"), f"{path}/totals", batch_id)
            seen = read_parts(spark, f"{path}/clock", clock, after=batch_id - 2)
            before = seen.agg(F.max("newest")).first()[0]
            newest = max((t for t in (before, batch.agg(F.max("newest")).first()[0]) if t is not None), default=None)
            add_batch(_hours_to_emit(batch.drop("newest"), f"{path}/totals", key, before, newest),
                      f"{path}/emitted", batch_id)
            add_batch(spark.createDataFrame([(newest,)], clock), f"{path}/clock", batch_id)
        finally:
            batch.unpersist()
        if batch_id % merge_every == merge_every - 1:
            for name in ("totals", "emitted"):
                merge_parts(spark, f"{path}/{name}", schema, combine=lambda rows: _largest_totals(rows, key))
            merge_parts(spark, f"{path}/clock", clock, combine=lambda rows: rows.agg(F.max("newest").alias("newest")))

    writer = totals.writeStream.outputMode("update").foreachBatch(write).option("checkpointLocation", checkpoint)
    return with_trigger(writer, interval).start()


def _largest_totals(rows: DataFrame, key: str) -> DataFrame:
    """One row per hour and ``key``; sorted by hour, so that a scan for some hours skips the others."""
    return rows.groupBy("window_start", key).agg(F.max("n_posts").alias("n_posts")).sort("window_start")


def _hours_to_emit(batch: DataFrame, totals: str, key: str, before: int | None, newest: int | None) -> DataFrame:
    """Totals to emit after a batch that moved the newest posting time from ``before`` to ``newest`` (Unix
    seconds): those that it changed in hours emitted earlier, and all those of hours that are due now.
    The stored totals are read only when an hour has become due."""
    def last_due(seconds: int | None) -> int:
        return -1 if seconds is None else (seconds - HOURS_UNTIL_DUE * 3600) // 3600

    def start(hour: int) -> Column:
        return F.timestamp_seconds(F.lit(hour * 3600))

    hour = F.col("window_start")
    emitted = batch.where(hour <= start(last_due(before)))
    if last_due(newest) == last_due(before):
        return emitted
    stored = read_parts(batch.sparkSession, totals, _hours_schema(key))
    due = stored.where((hour > start(last_due(before))) & (hour <= start(last_due(newest))))
    return emitted.unionByName(_largest_totals(due, key))


def hour_counts(spark: SparkSession, path: str, key: str, ended: bool = True) -> DataFrame:
    """Posts per hour and ``key`` from :func:`count_by_hour`, as last corrected.  For a log that has not
    ``ended``, only the hours emitted so far."""
    return _largest_totals(read_parts(spark, f"{path}/{'totals' if ended else 'emitted'}", _hours_schema(key)), key)


def first_deliveries(messages: DataFrame, path: str, checkpoint: str,
                     interval: str | None = None) -> StreamingQuery:
    """Per post id, the first delivery and the number of deliveries, kept in state across
    batches and restarts.  Each batch's changed rows are written below ``batch=<id>``; the
    current table is the latest row per post id (see :func:`latest_rows`)."""
    parsed = valid_posts(parse_messages(messages)).where(F.col("post_id").isNotNull())
    agg = (parsed.groupBy("post_id")
           .agg(F.min(F.struct("msg_ts", "msg_id")).alias("first"),
                F.count(F.lit(1)).alias("n_deliveries"))
           .select("post_id", F.col("first.msg_id").alias("msg_id"),
                   F.col("first.msg_ts").alias("msg_ts"), "n_deliveries"))

    def write(batch: DataFrame, batch_id: int) -> None:
        (batch.withColumn("batch", F.lit(batch_id)).write.mode("overwrite")
         .partitionBy("batch").option("partitionOverwriteMode", "dynamic").parquet(path))

    writer = (agg.writeStream.outputMode("update").foreachBatch(write)
              .option("checkpointLocation", checkpoint))
    return with_trigger(writer, interval).start()


def latest_rows(table: DataFrame, key: str) -> DataFrame:
    """The newest row per key of a table written by batch (``batch`` column)."""
    cols = [c for c in table.columns if c not in (key, "batch")]
    latest = table.groupBy(key).agg(F.max_by(F.struct(*cols), "batch").alias("r"))
    return latest.select(key, *[F.col("r")[c].alias(c) for c in cols])


# Counters kept by the heavy-hitter summary: the count error is at most N / (capacity + 1).
HEAVY_HITTER_CAPACITY = 1999


def heavy_hitter_links(messages: DataFrame, path: str, checkpoint: str,
                       interval: str | None = None, capacity: int = HEAVY_HITTER_CAPACITY,
                       host: str = MUSIC_HOST) -> StreamingQuery:
    """Fold each batch's item links into a running Misra-Gries summary of at most
    ``capacity`` counters.  Summary versions are stored below ``batch=<id>``; a batch
    merges the newest earlier version with its own partition summaries."""
    parsed = music_link_posts(parse_messages(messages), host)
    items = parsed.select(item_link(F.col("first_url")).alias("link"))

    def fold(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        parts = sketches.summarise(batch, "link", capacity)
        if path_exists(spark, path):
            stored = spark.read.parquet(path).where(F.col("batch") < batch_id)
            newest = stored.agg(F.max("batch")).scalar()
            parts = parts.unionByName(stored.where(F.col("batch") == newest).drop("batch"))
        merged = sketches.merge(parts, capacity)
        (merged.withColumn("batch", F.lit(batch_id)).write.mode("overwrite")
         .partitionBy("batch").option("partitionOverwriteMode", "dynamic").parquet(path))

    writer = items.writeStream.foreachBatch(fold).option("checkpointLocation", checkpoint)
    return with_trigger(writer, interval).start()
