"""An archive of posts that honours delete notices, whenever they come.

The archive lies in folders ``batch=<n>/bucket=<b>``, where the bucket follows from the post's id.
Notices are kept, so a post that comes after its notice is never stored.  A notice for stored posts
rewrites the folders that hold them, and no others."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from larkspur.functions.posts import parse_messages
from larkspur.session import BYTES_PER_PARTITION
from larkspur.sources.tables import path_exists, path_size
from larkspur.streaming.runner import with_trigger

BUCKETS = 16
POST_SCHEMA = "msg_id BIGINT, post_id BIGINT, value STRING"
_STORED = f"{POST_SCHEMA}, batch INT, bucket INT"
_NOTICES = "post_id BIGINT, batch INT, bucket INT"


def _bucket(post_id: Column) -> Column:
    return F.pmod(F.xxhash64(post_id), F.lit(BUCKETS)).cast("int")


def archive_kept_posts(messages: DataFrame, root: str, checkpoint: str, interval: str | None = None) -> StreamingQuery:
    """Store every post of ``messages`` (``msg_id``, ``value``) below ``root``, except those, with all
    their copies, that a notice in any batch deletes.  :func:`kept_posts` reads the result.

    A batch that is repeated after a failure replaces its own folders.  What it takes out of earlier
    folders is first written aside, whole, and then put in place, so a stop at any point loses no
    post and forgets no notice."""
    parsed = parse_messages(messages.select("msg_id", "value"))
    notice = F.from_json("value", "delete STRUCT<status: STRUCT<id: BIGINT>>")["delete"]["status"]["id"]
    events = (parsed.where("is_valid").select("msg_id", "post_id", "value", "has_text", F.when(
        F.col("is_notice"), notice).alias("deletes")).where("has_text or deletes is not null"))

    def store(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        batch = batch.persist()
        try:
            new = batch.where("deletes is not null").select(F.col("deletes").alias("post_id")).distinct()
            _put(new.withColumns({"batch": F.lit(batch_id), "bucket": _bucket(F.col("post_id"))}), f"{root}/notices")
            posts = batch.where("deletes is null").select("msg_id", "post_id", "value")
            if path_exists(spark, f"{root}/notices"):
                notices = spark.read.schema(_NOTICES).parquet(f"{root}/notices")
                posts = posts.join(notices.select("post_id").distinct(), "post_id", "left_anti")
                _remove(spark, root, batch_id, notices.where(F.col("batch") == batch_id))
            _put(posts.withColumns({"batch": F.lit(batch_id), "bucket": _bucket(F.col("post_id"))}), f"{root}/posts")
        finally:
            batch.unpersist()

    return with_trigger(events.writeStream.foreachBatch(store).option("checkpointLocation", checkpoint), interval).start()


def _put(rows: DataFrame, path: str, size: int = 0) -> None:
    """Replace the folders that ``rows`` belong to.  ``size`` is that of their files, where it is known.

    The rows of a bucket are dealt to as many tasks as the session's partitions allow for (see
    :func:`larkspur.session.sized_session`), or ``size``, so that no task has to sort a whole bucket."""
    tasks = max(int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions")), -(-size // BYTES_PER_PARTITION))
    parts = -(-tasks // BUCKETS)
    part = F.pmod(F.xxhash64(*rows.columns), F.lit(parts)).cast("int")
    (rows.repartitionById(BUCKETS * parts, F.col("bucket") * parts + part).write.mode("overwrite")
     .partitionBy("batch", "bucket").option("partitionOverwriteMode", "dynamic").parquet(path))


def _remove(spark: SparkSession, root: str, batch_id: int, notices: DataFrame) -> None:
    """Rewrite the folders of earlier batches that hold posts deleted by ``notices``."""
    aside = f"{root}/rewritten/{batch_id}"
    if not path_exists(spark, f"{aside}/_SUCCESS"):
        touched = [r["bucket"] for r in notices.select("bucket").distinct().collect()]
        if not touched or not path_exists(spark, f"{root}/posts"):
            return
        stored = spark.read.schema(_STORED).parquet(f"{root}/posts").where(
            (F.col("batch") < batch_id) & F.col("bucket").isin(touched))
        gone = notices.select("post_id")
        folders = stored.join(gone, "post_id", "left_semi").select("batch", "bucket").distinct()
        kept = stored.join(folders, ["batch", "bucket"], "left_semi").join(gone, "post_id", "left_anti")
        # A row without a message for each folder, so that one which loses all its posts is replaced too.
        kept.unionByName(folders, allowMissingColumns=True).write.mode("overwrite").parquet(aside)
    _put(spark.read.schema(_STORED).parquet(aside), f"{root}/posts", path_size(spark, aside)[0])


def kept_posts(spark: SparkSession, root: str) -> DataFrame:
    """``msg_id``, ``post_id`` and ``value`` of every stored post."""
    if not path_exists(spark, f"{root}/posts"):
        return spark.createDataFrame([], POST_SCHEMA)
    return (spark.read.schema(_STORED).parquet(f"{root}/posts").where("msg_id is not null")
            .select("msg_id", "post_id", "value"))
