"""The link service: one streaming query from the raw records of a topic to classified link records.

Each micro-batch archives its records, publishes the payloads of tracked posts with a music link,
fetches the pages behind links that it sees for the first time, and appends the link records to one
folder per category.  Everything is written below the number of the batch.  A batch that is repeated
after a failure replaces what it wrote and uses the pages that it had fetched, so neither stops nor the
size of batches change the result."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from larkspur.functions.posts import MUSIC_HOST, TRACKED_TERMS, json_document
from larkspur.operators.skew import split_hot_join
from larkspur.plans import links, posts
from larkspur.sources.tables import path_exists
from larkspur.streaming.page_lookup import pages_for
from larkspur.streaming.runner import with_trigger

RECORD_SCHEMA = ("msg_partition INT, msg_offset BIGINT, url STRING, user STRING, artist STRING, description STRING, "
                 "full_title STRING, title STRING, type STRING, category STRING")


def serve_links(records: DataFrame, root: str, checkpoint: str, fetch: Callable[[DataFrame], DataFrame],
                interval: str | None = None, publish: Callable[[DataFrame, int], None] | None = None,
                terms=TRACKED_TERMS, host: str = MUSIC_HOST) -> StreamingQuery:
    """Run the service on ``records`` (``msg_partition, msg_offset, value``) and write below ``root``:

    * ``archive/batch=<n>``: every record, with the payload as a document;
    * ``published/batch=<n>``: the forwarded payloads as they came, in a column ``value``.  ``publish``
      takes their place when given, e.g. to write to a topic; a repeated batch calls it again;
    * ``pages``: the fetched pages (:mod:`larkspur.streaming.page_lookup`);
    * ``links/category=<name>/batch=<n>``: the link records (:func:`read_links`).  Those without a
      category, among them links whose page can't be fetched, have a folder too.

    ``fetch`` turns links (``url``) into crawl-log rows, e.g. :func:`larkspur.plans.pages.fetch_pages`."""
    def serve(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        archive = f"{root}/archive/batch={batch_id}"
        (batch.select("msg_partition", "msg_offset", "value", json_document(F.col("value")).alias("doc"))
         .write.mode("overwrite").parquet(archive))
        # From here on the archive is read, not the source.
        stored = spark.read.parquet(archive).select("msg_partition", "msg_offset", "value")
        found = posts.tracked_link_posts(stored, terms, host).select(
            "msg_partition", "msg_offset", "value", F.col("first_url").alias("url"), F.col("user_name").alias("user")).persist()
        # Every link once, with its number of posts: all that finding its page and planning the join need.
        linked = found.groupBy("url").agg(F.count(F.lit(1)).alias("n")).persist()
        try:
            payloads = found.select("value")
            if publish:
                publish(payloads, batch_id)
            else:
                payloads.write.mode("overwrite").parquet(f"{root}/published/batch={batch_id}")
            if linked.isEmpty():
                return
            pages = pages_for(linked.select("url"), f"{root}/pages", batch_id, fetch)
            partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
            joined = split_hot_join(found.drop("value"), pages, "url", "left", partitions, linked)
            (links.classify(joined).withColumn("batch", F.lit(batch_id)).write.mode("overwrite")
             .partitionBy("category", "batch").option("partitionOverwriteMode", "dynamic").parquet(f"{root}/links"))
        finally:
            linked.unpersist()
            found.unpersist()

    return with_trigger(records.writeStream.foreachBatch(serve).option("checkpointLocation", checkpoint), interval).start()


def read_links(spark: SparkSession, root: str) -> DataFrame:
    """The link records of all categories."""
    if not path_exists(spark, f"{root}/links"):
        return spark.createDataFrame([], RECORD_SCHEMA)
    columns = [c.split()[0] for c in RECORD_SCHEMA.split(", ")]
    return spark.read.schema(f"{RECORD_SCHEMA}, batch INT").parquet(f"{root}/links").select(*columns)
