"""Pages that a stream has fetched, stored so that a batch finds those it needs again.

Every batch that fetches pages writes a folder of its own.  Sixteen of these folders are merged into
a larger one, sixteen of those into a still larger one, and so on, each split into buckets by URL.  A
batch therefore reads the small folders since the last merge, and of the larger ones only the buckets
of its own links.  Which folders count follows from the batch's number alone, so a batch that is run
again after a failure sees the same pages."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from larkspur.plans.links import META_FIELDS
from larkspur.plans.pages import FETCH_SCHEMA, LINK_PROPERTIES, is_success, page_metadata, store_bucket
from larkspur.sources.tables import path_exists

MERGED = 16
_SCHEMA = f"{FETCH_SCHEMA}, {', '.join(f'{c} STRING' for c in META_FIELDS)}, bucket INT"


def folders_before(batch_id: int) -> list[str]:
    """The folders that together hold the pages of all batches before ``batch_id``, as
    ``<level>-<number>``."""
    out, level = [], 0
    while batch_id:
        batch_id, rest = divmod(batch_id, MERGED)
        out += [f"{level}-{batch_id * MERGED + i}" for i in range(rest)]
        level += 1
    return out


def _written(spark: SparkSession, root: str, names: list[str]) -> list[str]:
    return [f"{root}/{name}" for name in names if path_exists(spark, f"{root}/{name}/_SUCCESS")]


def _read(spark: SparkSession, paths: list[str]) -> DataFrame:
    """The pages of some folders, which may be split into buckets or not."""
    if not paths:  # known to be empty when the query is planned, so joins with it cost nothing
        return spark.createDataFrame([], _SCHEMA).where(F.lit(False))
    return reduce(DataFrame.unionByName, [spark.read.schema(_SCHEMA).parquet(path) for path in paths])


def merge_folders(spark: SparkSession, root: str, batch_id: int) -> None:
    """Merge the folders that are complete with the batches before ``batch_id``."""
    level = 1
    while batch_id and batch_id % MERGED**level == 0:
        number = batch_id // MERGED**level - 1
        if not _written(spark, root, [f"{level}-{number}"]):
            parts = _written(spark, root, [f"{level - 1}-{number * MERGED + i}" for i in range(MERGED)])
            if parts:
                (_read(spark, parts).repartition("bucket").write.mode("overwrite")
                 .partitionBy("bucket").parquet(f"{root}/{level}-{number}"))
        level += 1


def pages_for(urls: DataFrame, root: str, batch_id: int, fetch) -> DataFrame:
    """``url`` and the metadata of the page behind each of ``urls`` (every link once) that has one.

    Links without a stored page are fetched with ``fetch`` (see :func:`larkspur.plans.pages.fetch_pages`)
    and stored before they are used.  A batch that is run again uses what it stored the first time."""
    spark = urls.sparkSession
    merge_folders(spark, root, batch_id)
    touched = [r["bucket"] for r in urls.select(store_bucket(F.col("url")).alias("bucket")).distinct().collect()]
    known = (_read(spark, _written(spark, root, folders_before(batch_id)))
             .where(F.col("bucket").isin(touched) & is_success()).select("url", *META_FIELDS))

    own = f"{root}/0-{batch_id}"
    if not path_exists(spark, f"{own}/_SUCCESS"):
        pages = fetch(urls.join(known, "url", "left_anti"))
        (page_metadata(pages, {c: LINK_PROPERTIES[c] for c in META_FIELDS}, keep=["url", "fetched_at", "http_status", "html"])
         .withColumn("bucket", store_bucket(F.col("url"))).write.mode("overwrite").parquet(own))
    fresh = spark.read.schema(_SCHEMA).parquet(own).where(is_success()).select("url", *META_FIELDS)
    return known.join(urls, "url", "left_semi").unionByName(fresh)
