"""Row numbers over tables of any size."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def number_rows(df: DataFrame, *order: Column, name: str = "number") -> DataFrame:
    """The rows of ``df`` with gapless numbers from 0 in the given order.

    The rows are sorted by range, in many tasks; only the number of rows in each of these ranges is
    added up in one place.  The sorted rows are checkpointed, so that numbers never change."""
    placed = (df.repartitionByRange(*order).sortWithinPartitions(*order)
              .withColumn("_at", F.monotonically_increasing_id()).checkpoint())
    # Spark's ids have the partition in the upper bits and the row's place in it in the lower 33.
    part = F.shiftright("_at", 33)
    sizes = placed.groupBy(part.alias("_part")).agg(F.count("*").alias("_n"))
    before = sizes.select("_part", (F.sum("_n").over(Window.orderBy("_part")) - F.col("_n")).alias("_before"))
    return (placed.withColumn("_part", part).join(F.broadcast(before), "_part")
            .withColumn(name, F.col("_before") + F.col("_at").bitwiseAND((1 << 33) - 1))
            .drop("_part", "_at", "_before"))
