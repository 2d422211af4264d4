"""Heavy hitters with bounded memory: mergeable Misra-Gries summaries.

A summary keeps at most ``capacity`` counters.  Every counter underestimates its item's
true count by at most ``(N - total of counters) / (capacity + 1)`` <= ``N / (capacity + 1)``,
where ``N`` is the number of items summarised, and an item missing from the summary has a
true count of at most that bound.  Summaries merge by adding counters and pruning back to
``capacity`` (subtract the (capacity+1)-th largest counter, drop those left at zero or
below), keeping the same bound; so partitions are summarised in parallel, merged by a
shuffle on the item, and micro-batches fold into a running summary.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SUMMARY_SCHEMA = "item STRING, cnt BIGINT, is_total BOOLEAN"


def _prune(counts: dict, capacity: int) -> dict:
    if len(counts) <= capacity:
        return counts
    cut = sorted(counts.values(), reverse=True)[capacity]
    return {k: v - cut for k, v in counts.items() if v > cut}


def _summarise(capacity: int):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counts: dict = {}
        total = 0
        for batch in batches:
            items = batch["item"].dropna()
            total += len(items)
            for item, c in items.value_counts().items():
                counts[item] = counts.get(item, 0) + int(c)
            counts = _prune(counts, capacity)
        yield pd.DataFrame({"item": list(counts) + [None],
                            "cnt": [int(v) for v in counts.values()] + [total],
                            "is_total": [False] * len(counts) + [True]})
    return run


def summarise(items: DataFrame, column: str, capacity: int) -> DataFrame:
    """One Misra-Gries summary per partition of ``items[column]`` (NULLs skipped), plus a
    row with ``is_total`` holding each partition's item count."""
    return items.select(F.col(column).cast("string").alias("item")).mapInPandas(
        _summarise(capacity), SUMMARY_SCHEMA)


def merge(summaries: DataFrame, capacity: int) -> DataFrame:
    """Merge summaries (and totals) into one summary of at most ``capacity`` counters."""
    added = summaries.groupBy("item", "is_total").agg(F.sum("cnt").alias("cnt"))
    counters = added.where(~F.col("is_total"))
    # The (capacity+1)-th largest counter (0 when there are fewer counters), taken from a
    # bounded top-k and used as a scalar subquery.
    top = counters.orderBy(F.col("cnt").desc()).limit(capacity + 1)
    cut = top.agg(F.when(F.count(F.lit(1)) > capacity, F.min("cnt")).otherwise(F.lit(0))
                  .cast("bigint")).scalar()
    pruned = (counters.select("item", (F.col("cnt") - cut).alias("cnt"), "is_total")
              .where(F.col("cnt") > 0))
    return pruned.unionByName(added.where(F.col("is_total")).select("item", "cnt", "is_total"))


def total_count(summary: DataFrame):
    """The number of items summarised, as a scalar subquery column."""
    return summary.where(F.col("is_total")).agg(F.sum("cnt")).scalar()


def report_threshold(share_in: float, share_out: float) -> float:
    """Report cut-off between ``share_out`` (must not be reported) and ``share_in`` (must
    be reported): halfway, so an underestimate up to half the gap still reports correctly."""
    return (share_in + share_out) / 2.0


def heavy_hitters(summary: DataFrame, share: float) -> DataFrame:
    """``item, cnt`` for counters whose estimate exceeds ``share`` of the total count."""
    counters = summary.where(~F.col("is_total"))
    return counters.where(F.col("cnt") > F.lit(share) * total_count(summary)).select("item", "cnt")
