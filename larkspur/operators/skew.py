"""Joins that split hot keys off before the shuffle.

Adaptive execution splits skewed join partitions in batch queries, but the DataFrame of a
streaming micro-batch, and any plan where one side is already partitioned, may not get that
help.  :func:`split_hot_join` handles it explicitly: keys holding at least ``1/partitions``
of the left rows are *hot*; there are at most ``partitions`` of them, so their right-side
rows (one per key) are broadcast with a proven size bound, and hot left rows are joined in
place without moving.  All other rows take the ordinary shuffled join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def hot_keys(df: DataFrame, key: str, partitions: int, counts: DataFrame | None = None) -> list:
    """Keys of ``df`` that hold at least ``1/partitions`` of its rows with a key.  There are
    never more than ``partitions`` of them, so the list is bounded.  NULL keys are left out:
    they match nothing in a join.  ``counts`` may give the rows of every key (``key``, ``n``); ``df`` isn't
    read then."""
    if counts is None:
        usable = df.where(F.col(key).isNotNull())
        total = usable.count()
        counts = usable.groupBy(key).agg(F.count(F.lit(1)).alias("n"))
    else:
        counts = counts.where(F.col(key).isNotNull())
        total = counts.agg(F.sum("n")).first()[0]
    if not total:
        return []
    cut = max(1, -(-total // partitions))
    return [row[key] for row in counts.where(F.col("n") >= cut).select(key).collect()]


def split_hot_join(left: DataFrame, right: DataFrame, key: str, how: str = "left",
                   partitions: int = 200, counts: DataFrame | None = None) -> DataFrame:
    """``left.join(right, key, how)`` for ``how`` in ``inner``/``left``, where ``right``
    holds at most one row per key.

    Hot keys (see :func:`hot_keys`) are at most ``partitions`` values, and ``right`` has one
    row per key, so the broadcast side holds at most ``partitions`` rows.  ``left`` is read
    more than once: pass a persisted DataFrame, and its ``counts`` per key if they are at hand."""
    if how not in ("inner", "left"):
        raise ValueError(f"unsupported join type: {how!r}")
    hot = hot_keys(left, key, partitions, counts)
    if not hot:
        return left.join(right, on=key, how=how)
    is_hot = F.col(key).isin(hot)
    hot_rows = left.where(is_hot).join(F.broadcast(right.where(is_hot)), on=key, how=how)
    cold_rows = (left.where(~is_hot | F.col(key).isNull())
                 .join(right.where(~is_hot), on=key, how=how))
    return hot_rows.unionByName(cold_rows)
