"""Balanced shards by a consistent-hash ring with virtual nodes and bounded loads.

Every shard owns many cells of a fixed ring; a row belongs to the next owned cell clockwise of its
key's hash.  A shard takes rows up to its bound, and the rest continue clockwise to the next shard
with room.  The bounds differ by one row at most and add up to the number of rows, so the shards
are equal, while rows of a shard that isn't overfull stay where their hash puts them."""

from __future__ import annotations

from bisect import bisect_left

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.window import Window

from larkspur.llm.expressions import materialise

_CELL_BITS = 14  # 16,384 cells: bounds what the driver plans with and what is broadcast
_POSITION_BITS = 63


def assign_shards(docs: DataFrame, shards: int = 16, virtual_nodes: int = 128) -> DataFrame:
    """``doc_id``, ``size`` (UTF-8 bytes of the text plus 1), ``text_crc32``, ``shard`` and
    ``slot`` (gapless from 0 within a shard), for every row of ``docs``.

    A null text counts as empty; null or repeated ids are placed like any other, copies of a key
    next to each other on the ring.  The rows are sorted along the ring by range, with a row number
    after the hash, so a key that holds many rows is spread over tasks."""
    spark = docs.sparkSession
    text = F.coalesce("text", F.lit(""))
    keyed = materialise(spark, docs.select(
        "doc_id", (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(text).alias("text_crc32"),
        F.shiftrightunsigned(F.xxhash64("doc_id"), 64 - _POSITION_BITS).alias("position"),
        F.monotonically_increasing_id().alias("row")), "ring-keys")
    ring = materialise(spark, keyed.repartitionByRange("position", "row")
                       .sortWithinPartitions("position", "row")
                       .withColumn("at", F.monotonically_increasing_id()), "ring-order")

    # Spark numbers rows by partition (upper bits) and order within it (lower 33 bits).
    part, within = F.shiftright("at", 33), F.col("at").bitwiseAND((1 << 33) - 1)
    cell = F.shiftright("position", _POSITION_BITS - _CELL_BITS).cast("int")
    parts = (ring.groupBy(part.alias("part")).count()
             .select("part", (F.sum("count").over(Window.orderBy("part")) - F.col("count")).alias("before")))
    counts = {r["cell"]: r["count"] for r in ring.groupBy(cell.alias("cell")).count().collect()}
    plan = _plan_table(spark, counts, _owned_cells(spark, shards, virtual_nodes), shards)
    placed = (ring.withColumns({"part": part, "cell": cell})
              .join(F.broadcast(parts), "part").join(F.broadcast(plan), "cell")
              .withColumn("rank", F.col("before") + within - F.col("first"))
              .withColumn("run", F.filter("runs", lambda r: F.col("rank") < r["until"])[0]))
    return placed.select("doc_id", "size", "text_crc32", F.col("run.shard").alias("shard"),
                         (F.col("rank") + F.col("run.shift")).alias("slot"))


def _owned_cells(spark: SparkSession, shards: int, virtual_nodes: int) -> dict[int, int]:
    """Cell to shard.  Where two virtual nodes fall on one cell, the lower shard has it."""
    nodes = (spark.range(shards * virtual_nodes)
             .select((F.col("id") % shards).cast("int").alias("shard"), F.floor(F.col("id") / shards).alias("copy"))
             .select(F.shiftrightunsigned(F.xxhash64(F.lit("node"), "shard", "copy"), 64 - _CELL_BITS)
                     .cast("int").alias("cell"), "shard"))
    owned = {r["cell"]: r["shard"] for r in nodes.groupBy("cell").agg(F.min("shard").alias("shard")).collect()}
    if set(owned.values()) != set(range(shards)):
        raise ValueError("too many shards for the ring: some have no cell of their own")
    return owned


def _plan_table(spark: SparkSession, counts: dict[int, int], owned: dict[int, int],
                shards: int) -> DataFrame:
    """Per cell, the ring rank of its first row and the runs of its rows that go to one shard."""
    rows, first = [], 0
    runs = plan_runs(counts, owned, shards)
    for cell in sorted(counts):
        rows.append((cell, first, runs[cell]))
        first += counts[cell]
    run = T.StructType([T.StructField("until", T.LongType()), T.StructField("shard", T.IntegerType()),
                        T.StructField("shift", T.LongType())])
    return spark.createDataFrame(rows, T.StructType([
        T.StructField("cell", T.IntegerType()), T.StructField("first", T.LongType()),
        T.StructField("runs", T.ArrayType(run))]))


def plan_runs(counts: dict[int, int], owned: dict[int, int],
              shards: int) -> dict[int, list[tuple[int, int, int]]]:
    """Fill the shards from counts per cell.

    Returns, per cell, runs ``(until, shard, shift)``: rows of the cell with a rank below ``until``
    (and in no earlier run) go to ``shard``, at slot rank + ``shift``.  First each shard takes its
    own rows as far as its bound allows, then what is left over continues clockwise."""
    total = sum(counts.values())
    room = [total // shards + (s < total % shards) for s in range(shards)]
    filled = [0] * shards
    nodes = sorted(owned)
    runs: dict[int, list[tuple[int, int, int]]] = {cell: [] for cell in counts}
    placed = dict.fromkeys(counts, 0)

    def put(cell: int, shard: int) -> None:
        n = min(counts[cell] - placed[cell], room[shard] - filled[shard])
        if n > 0:
            runs[cell].append((placed[cell] + n, shard, filled[shard] - placed[cell]))
            placed[cell] += n
            filled[shard] += n

    for cell in sorted(counts):
        put(cell, owned[nodes[bisect_left(nodes, cell) % len(nodes)]])
    for cell in sorted(counts):
        node = bisect_left(nodes, cell)
        while placed[cell] < counts[cell]:
            node += 1
            put(cell, owned[nodes[node % len(nodes)]])
    return runs
