"""Column helpers shared by the text operators, built from Spark SQL functions only."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from larkspur.session import new_work_dir

# Words are runs of characters other than the ASCII white space below.
WORD_GAP = r"[\x20\x09-\x0D]+"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"

_BLOCK = 64


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` evaluated once, however often the body names it."""
    return F.transform(F.array(value), body)[0]


def ascii_lower(text: Column) -> Column:
    """Lower-case A to Z and leave every other letter as it is."""
    return F.translate(text, UPPER, LOWER)


def words(text: Column) -> Column:
    """The words of a text in order; none for an empty text."""
    return F.filter(F.split(text, WORD_GAP, -1), lambda w: w != "")


def running_totals(steps: Column) -> Column:
    """Inclusive running totals of an array of longs.  Totals of whole blocks are taken first,
    so an array of n steps costs about n * (64 + n / 64) additions, not n squared."""
    def add(values: Column) -> Column:
        return F.aggregate(values, F.lit(0).cast("long"), lambda a, b: a + b)

    def block(i: Column) -> Column:
        return F.floor(i / _BLOCK).cast("int")

    def totals(s: Column) -> Column:
        blocks = F.transform(F.sequence(F.lit(0), block(F.size(s) - 1)),
                             lambda b: add(F.slice(s, b * _BLOCK + 1, F.lit(_BLOCK))))
        return let(blocks, lambda sums: F.transform(s, lambda _, i: (
            add(F.slice(sums, F.lit(1), block(i)))
            + add(F.slice(s, block(i) * _BLOCK + 1, i % _BLOCK + 1)))))

    return let(steps, lambda s: F.when(F.size(s) > 0, totals(s))
               .otherwise(F.array().cast("array<bigint>")))


def materialise(spark: SparkSession, df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once below the shared work folder and return a scan of it, so that later
    steps neither repeat the work nor depend on the executors that did it."""
    path = new_work_dir(spark, name)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)
