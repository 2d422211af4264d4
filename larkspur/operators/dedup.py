"""De-duplication as aggregation: copies are counted in a hash aggregate with map-side
combining, so a key holding a large share of the rows is pre-reduced in every task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def count_copies(df: DataFrame, columns: Sequence[str] | None = None,
                 name: str = "n_copies") -> DataFrame:
    """One row per distinct value of ``columns`` (all columns by default; NULL equals NULL)
    with the number of input rows carrying it."""
    cols = list(columns or df.columns)
    return df.groupBy(*cols).agg(F.count(F.lit(1)).alias(name))


def earliest_per_key(df: DataFrame, key: str | Sequence[str], order: Sequence[Column],
                     columns: Sequence[str], count_name: str | None = None) -> DataFrame:
    """For each key, the columns of its row that is first by ``order`` (ascending), plus,
    when ``count_name`` is given, the number of rows of the key."""
    keys = [key] if isinstance(key, str) else list(key)
    aggs = [F.min_by(F.struct(*[F.col(c) for c in columns]), F.struct(*order)).alias("_first")]
    if count_name:
        aggs.append(F.count(F.lit(1)).alias(count_name))
    out = df.groupBy(*keys).agg(*aggs)
    extra = [count_name] if count_name else []
    return out.select(*keys, *[F.col("_first")[c].alias(c) for c in columns], *extra)


def with_group_stats(df: DataFrame, key: str, value: str) -> DataFrame:
    """Each row with its group's mean (``avg_<value>``) and sum (``sum_<value>``) of
    ``value``.  The group table (one row per key) is joined back on the key, so no task
    holds a whole group, unlike a window partitioned by the key."""
    stats = df.groupBy(key).agg(F.avg(value).alias(f"avg_{value}"),
                                F.sum(value).alias(f"sum_{value}"))
    return df.join(stats, on=key, how="left")
