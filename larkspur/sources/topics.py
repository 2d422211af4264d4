"""Message topics (Kafka).  The jobs accept any streaming DataFrame with a ``value`` column,
so the same plans run over a topic or over files of messages."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


# Low bits of a message id that hold the offset; the partition is above them.
OFFSET_BITS = 44


def read_topic(spark: SparkSession, servers: str, topic: str, start: str = "latest",
               max_offsets_per_trigger: int | None = None, **options: str) -> DataFrame:
    """Subscribe to a topic; rows carry the columns of the message log (see
    :func:`message_columns`)."""
    reader = (spark.readStream.format("kafka").option("kafka.bootstrap.servers", servers)
              .option("subscribe", topic).option("startingOffsets", start))
    if max_offsets_per_trigger:
        reader = reader.option("maxOffsetsPerTrigger", str(max_offsets_per_trigger))
    for key, value in options.items():
        reader = reader.option(key, value)
    return message_columns(reader.load())


def message_columns(records: DataFrame) -> DataFrame:
    """Kafka records in the layout of the message log.  ``msg_id`` is made from partition and
    offset, so a record keeps its id however often it is read."""
    msg_id = F.shiftleft(F.col("partition").cast("bigint"), OFFSET_BITS) + F.col("offset")
    return records.select(msg_id.alias("msg_id"), F.col("value").cast("string").alias("value"),
                          F.col("partition").alias("msg_partition"),
                          F.col("offset").alias("msg_offset"),
                          F.col("timestamp").alias("msg_ts"))


def write_topic(df: DataFrame, servers: str, topic: str, checkpoint: str, **options: str):
    """Publish each row's ``value`` unchanged, without a key; returns the running query."""
    writer = (df.select(F.col("value").cast("string").alias("value")).writeStream
              .format("kafka").option("kafka.bootstrap.servers", servers)
              .option("topic", topic).option("checkpointLocation", checkpoint)
              .option("kafka.acks", "1"))
    for key, value in options.items():
        writer = writer.option(key, value)
    return writer.start()
