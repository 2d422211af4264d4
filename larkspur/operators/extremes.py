"""Pick the keys with the largest and smallest totals, and the extreme row of a key.

Both are global aggregations with ``min_by`` over an ordering struct, so they run as a
partial aggregation in every task plus one tiny final merge: no sort, no single-task window.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def asc_nulls_last(col: Column) -> list[Column]:
    """Ordering-struct fields that sort ``col`` ascending with NULLs last."""
    return [col.isNull(), col]


def extreme_keys(totals: DataFrame, key: str, value: str, null_keys: bool = False) -> DataFrame:
    """Rows ``(side, key, value)``: ``best`` has the largest value, ``worst`` the smallest,
    ties going to the smallest key.  Rows with a NULL value are ignored, and so are those with a
    NULL key unless ``null_keys`` lets them compete (last in ties); an empty input gives no rows.  When one key is both best and worst, both rows appear."""
    usable = totals.where(F.col(value).isNotNull() & (F.lit(null_keys) | F.col(key).isNotNull()))
    payload = F.struct(F.col(key).alias(key), F.col(value).alias(value))
    v = F.col(value).cast("decimal(38,0)") if dict(totals.dtypes)[value] in ("bigint", "int") \
        else F.col(value)
    picked = usable.agg(
        F.min_by(payload, F.struct(-v, *asc_nulls_last(F.col(key)))).alias("best"),
        F.min_by(payload, F.struct(v, *asc_nulls_last(F.col(key)))).alias("worst"))
    sides = F.array(
        F.struct(F.lit("best").alias("side"), F.col("best").alias("row")),
        F.struct(F.lit("worst").alias("side"), F.col("worst").alias("row")))
    return (picked.select(F.inline(sides))
            .where(F.col("row").isNotNull())
            .select("side", F.col("row")[key].alias(key), F.col("row")[value].alias(value)))


def extreme_rows(rows: DataFrame, chosen: DataFrame, key: str, measure: str,
                 tie_break: Sequence[str], columns: Sequence[str]) -> DataFrame:
    """For the ``best`` key of ``chosen`` the row with the largest ``measure``, for the
    ``worst`` key the row with the smallest; ties go to the row first by ``tie_break``
    ascending, NULLs last.  A side whose key has no row gives no output row.

    ``chosen`` holds at most two rows (the output of :func:`extreme_keys`), so broadcasting
    it is bounded by construction; the join is then a map-side filter of ``rows``.  Both
    picks are one global aggregation (``min_by`` ignores rows whose ordering is NULL, which
    routes each row to its side), so no task sorts its rows.
    """
    joined = rows.join(F.broadcast(chosen.select("side", key)), on=key, how="inner")
    m = F.col(measure).cast("decimal(38,0)") if dict(rows.dtypes)[measure] in ("bigint", "int") \
        else F.col(measure)
    ties = [c for name in tie_break for c in asc_nulls_last(F.col(name))]
    is_best = F.col("side") == "best"
    payload = F.struct(*[F.col(c) for c in columns])
    picked = joined.agg(
        F.min_by(payload, F.when(is_best, F.struct(-m, *ties))).alias("best"),
        F.min_by(payload, F.when(~is_best, F.struct(m, *ties))).alias("worst"))
    sides = F.array(F.struct(F.lit("best").alias("side"), F.col("best").alias("row")),
                    F.struct(F.lit("worst").alias("side"), F.col("worst").alias("row")))
    return (picked.select(F.inline(sides)).where(F.col("row").isNotNull())
            .select("side", *[F.col("row")[c].alias(c) for c in columns]))
