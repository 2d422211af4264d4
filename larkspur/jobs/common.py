"""Helpers shared by the jobs: table loading and persisted results."""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession

from larkspur.session import work_root
from larkspur.sources.catalog import save_mart


def table_dir(spark: SparkSession, name: str) -> str:
    """Stable location of a job's saved table below the shared work folder."""
    return f"{work_root(spark)}/larkspur/tables/{name}"


def source_key(folder: str) -> str:
    """Short name for the tables in ``folder``, for what a job keeps about them between runs."""
    return hashlib.sha1(folder.rstrip("/").encode()).hexdigest()[:12]


def save_and_read(spark: SparkSession, df: DataFrame, name: str) -> DataFrame:
    """Overwrite the named table with ``df`` and return a scan of what was written."""
    path = table_dir(spark, name)
    save_mart(df, path)
    return spark.read.parquet(path)
