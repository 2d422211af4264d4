"""Ranking of linked lists that are spread over many tasks."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from larkspur.llm.expressions import materialise


def sums_to_end(links: DataFrame, values: list[str]) -> DataFrame:
    """``at`` and, for each of ``values``, its sum over all elements from ``at`` to the end of the list.

    Every row of ``links`` is an element ``at`` with the element ``next`` after it (null at the end) and
    its ``values``, all of them longs; no element comes after two others.  The elements are dealt to
    tasks by ``at``.  Each task first joins the runs that it holds, so only their beginnings have to find
    the end in rounds: every round doubles how far an element looks ahead.  Neighbours with near
    numbers make few runs; any other numbering gives the same sums with more work."""
    spark = links.sparkSession
    columns = ", ".join(f"{v} bigint" for v in values)
    runs = materialise(spark, links.select("at", "next", *values).repartitionByRange("at")
                       .mapInArrow(_join_runs(values), f"at bigint, next bigint, first boolean, {columns}"), "list-runs")
    heads = runs.where("first").drop("first")
    while not heads.where("next is not null").isEmpty():
        after = heads.select(F.col("at").alias("next"), F.col("next").alias("then"), *[F.col(v).alias(f"{v}_after") for v in values])
        heads = materialise(spark, _added(heads.join(after, "next", "left"), values), "list-heads")
    rest = heads.select(F.col("at").alias("next"), F.col("next").alias("then"), *[F.col(v).alias(f"{v}_after") for v in values])
    return _added(runs.join(rest, "next", "left"), values).drop("next")


def _added(joined: DataFrame, values: list[str]) -> DataFrame:
    return joined.select("at", F.col("then").alias("next"), *[
        (F.col(v) + F.coalesce(f"{v}_after", F.lit(0))).alias(v) for v in values])


def _join_runs(values: list[str]):
    """Sums within the runs of a task, and the element of another task after each run."""
    def join(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = list(batches)
        if not held:
            return
        table = pa.Table.from_batches(held).sort_by("at").combine_chunks()
        at, sums = np.asarray(table["at"]), np.stack([np.asarray(table[v]) for v in values])
        following = np.asarray(table["next"].fill_null(-1))
        place = np.minimum(np.searchsorted(at, following), len(at) - 1)
        ahead = np.where(at[place] == following, place, -1)
        first = np.ones(len(at), bool)
        first[ahead[ahead >= 0]] = False
        last = np.arange(len(at))
        while len(open_ := np.flatnonzero(ahead >= 0)):
            to = ahead[open_]
            sums[:, open_] += sums[:, to]
            last[open_], ahead[open_] = last[to], ahead[to]
        yield from pa.table([table["at"], table["next"].take(pa.array(last)), pa.array(first), *map(pa.array, sums)],
                            ["at", "next", "first", *values]).to_batches(max_chunksize=100_000)
    return join
