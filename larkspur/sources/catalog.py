"""Catalog tables, SQL over named DataFrames, and mart saving."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from larkspur.sources.files import read_csv


def create_delimited_table(spark: SparkSession, name: str, schema: str, sep: str = ",",
                           location: str | None = None, database: str | None = None) -> None:
    """Create a CSV-backed table whose files start with one header line.

    The CSV source (rather than a plain text table) honours quoting and skips the header."""
    if database:
        spark.sql(f"CREATE DATABASE IF NOT EXISTS {database}")
        name = f"{database}.{name}"
    where = f" LOCATION '{location}'" if location else ""
    spark.sql(f"CREATE TABLE IF NOT EXISTS {name} ({schema}) USING csv "
              f"OPTIONS (header 'true', sep '{sep}', escape '\"'){where}")


def load_overwrite(spark: SparkSession, path: str, table: str) -> None:
    """Replace a table's contents with the rows of a CSV file, using the table's schema."""
    schema = spark.table(table).schema
    read_csv(spark, path, schema).write.insertInto(table, overwrite=True)


def scan_table(spark: SparkSession, name: str) -> DataFrame:
    return spark.table(name)


def sql_over_views(spark: SparkSession, text: str, **frames: DataFrame) -> DataFrame:
    """Register each keyword DataFrame as a temporary view under its name and run ``text``."""
    for view, frame in frames.items():
        frame.createOrReplaceTempView(view)
    return spark.sql(text)


def save_mart(df: DataFrame, path: str | None = None, table: str | None = None,
              fmt: str = "parquet") -> None:
    """Overwrite a mart: at ``path`` (files) or as catalog ``table``; Parquet by default,
    ``orc`` or ``hive`` on request."""
    writer = df.write.mode("overwrite").format(fmt)
    if table:
        writer.saveAsTable(table)
    elif path:
        writer.save(path)
    else:
        raise ValueError("save_mart needs a path or a table name")
