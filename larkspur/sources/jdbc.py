"""Relational databases over JDBC."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructType


def append_jdbc(df: DataFrame, url: str, table: str, num_partitions: int | None = None,
                **options: str) -> None:
    """Append rows to a database table; ``num_partitions`` bounds concurrent connections."""
    out = df.coalesce(num_partitions) if num_partitions else df
    writer = out.write.format("jdbc").mode("append").option("url", url).option("dbtable", table)
    for key, value in options.items():
        writer = writer.option(key, value)
    writer.save()


def load_jdbc(df: DataFrame, url: str, table: str, load_id: str, key: str | None = None,
              text_type: str = "VARCHAR(4000)", **options: str) -> bool:
    """Add rows to a database table exactly once per ``load_id``; returns whether they were new.

    Spark writes the rows to ``<table>_staging``.  One database transaction then moves them over and notes
    the load in ``<table>_loads``, so neither a repeated task, a stop at any point nor a repeated load adds a
    row twice.  With ``key``, they replace the rows that have the same key.  ``df`` should scan a stored
    table, as a repeated task must give the same rows.  Missing tables are created, with text columns of
    ``text_type``.  One load per table may run at a time."""
    spark = df.sparkSession
    loads, staging = f"{table}_loads", f"{table}_staging"
    _create_missing(spark, url, table, df.schema, text_type, **options)
    if load_id in loaded_ids(spark, url, table, **options):
        return False
    numbered = df.withColumn("load_row", F.monotonically_increasing_id())
    (numbered.write.format("jdbc").mode("overwrite")
     .options(url=url, dbtable=staging, **_text_columns(df, text_type), **options).save())

    jvm = spark.sparkContext._jvm
    settings = jvm.java.util.Properties()
    for name, value in options.items():
        settings.setProperty(name, value)
    connection = jvm.java.sql.DriverManager.getConnection(url, settings)
    try:
        connection.setAutoCommit(False)
        quote = connection.getMetaData().getIdentifierQuoteString()
        columns = ", ".join(f"{quote}{name}{quote}" for name in df.columns)
        statement = connection.createStatement()
        if key:
            name = f"{quote}{key}{quote}"
            statement.executeUpdate(f"DELETE FROM {table} WHERE {name} IN (SELECT {name} FROM {staging})")
        statement.executeUpdate(f"INSERT INTO {table} ({columns}) "
                                f"SELECT {columns} FROM (SELECT DISTINCT * FROM {staging}) staged")
        note = connection.prepareStatement(f"INSERT INTO {loads} VALUES (?)")
        note.setString(1, load_id)
        note.executeUpdate()
        connection.commit()
    finally:
        connection.rollback()
        connection.close()
    return True


def loaded_ids(spark: SparkSession, url: str, table: str, **options: str) -> set[str]:
    """Ids of the loads that :func:`load_jdbc` has added to ``table``."""
    _create_missing(spark, url, f"{table}_loads", "load_id STRING", "VARCHAR(255)", **options)
    return {row["load_id"] for row in read_jdbc(spark, url, f"{table}_loads", **options).collect()}


def _create_missing(spark: SparkSession, url: str, table: str, schema: StructType | str, text_type: str,
                    **options: str) -> None:
    empty = spark.createDataFrame([], schema)
    append_jdbc(empty, url, table, **_text_columns(empty, text_type), **options)


def _text_columns(df: DataFrame, text_type: str) -> dict[str, str]:
    texts = [f"`{field.name}` {text_type}" for field in df.schema if isinstance(field.dataType, StringType)]
    return {"createTableColumnTypes": ", ".join(texts)} if texts else {}


def read_jdbc(spark: SparkSession, url: str, table: str, partition_column: str | None = None,
              lower_bound: int | None = None, upper_bound: int | None = None,
              num_partitions: int | None = None, **options: str) -> DataFrame:
    """Scan a database table; with a numeric ``partition_column`` and bounds the scan is
    split into ``num_partitions`` parallel range queries."""
    reader = spark.read.format("jdbc").option("url", url).option("dbtable", table)
    if partition_column:
        reader = (reader.option("partitionColumn", partition_column)
                  .option("lowerBound", str(lower_bound)).option("upperBound", str(upper_bound))
                  .option("numPartitions", str(num_partitions or 1)))
    for key, value in options.items():
        reader = reader.option(key, value)
    return reader.load()
