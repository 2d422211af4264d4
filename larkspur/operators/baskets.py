"""What occurs together in groups, such as products on one invoice."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Members of a group that one task pairs with all others of the group.
SPLIT_AT = 500


def count_pairs(members: DataFrame, group: str, item: str) -> DataFrame:
    """``item``, ``companion`` and ``n_together``: in how many groups both occur, for every ordered
    pair of different items that share one.  An item counts once per group; nulls are left out.

    A group of n items has n * n pairs, so large groups are split: each part of up to about
    ``SPLIT_AT`` items meets the whole group in a task of its own.  Pairs are added up before they are
    shuffled."""
    held = members.select(F.col(group).alias("group"), F.col(item).alias("item")).dropna().distinct()
    parts = held.groupBy("group").agg(F.ceil(F.count("*") / SPLIT_AT).alias("parts"), F.count("*").alias("size"))
    held = held.join(parts.where("size > 1").drop("size"), "group")
    left = held.select("group", F.pmod(F.xxhash64("item"), "parts").alias("part"), "item")
    right = held.select("group", F.explode(F.sequence(F.lit(0).cast("bigint"), F.col("parts") - 1)).alias("part"),
                        F.col("item").alias("companion"))
    pairs = (left.join(right, ["group", "part"]).where("item < companion")
             .groupBy("item", "companion").agg(F.count("*").alias("n_together")))
    return pairs.unionByName(pairs.select(F.col("companion").alias("item"), F.col("item").alias("companion"), "n_together"))


def top_companions(members: DataFrame, group: str, item: str, k: int) -> DataFrame:
    """``item``, ``rank``, ``companion`` and ``n_together``: for each item the ``k`` others that share
    most groups with it, ties by ascending companion."""
    order = Window.partitionBy("item").orderBy(F.col("n_together").desc(), "companion")
    return (count_pairs(members, group, item).withColumn("rank", F.row_number().over(order))
            .where(F.col("rank") <= k).select("item", "rank", "companion", "n_together"))
