"""Approximate nearest neighbours by inner product, with multiprobe p-stable hashing.

Every vector falls into one bucket of each hash table: random projections, cut into slots of equal
width.  A query visits the bucket it falls into and then those around it, in the order in which they
are likely to hold a neighbour.  All vectors of the visited buckets are scored exactly.

Vectors are scaled to length 1 at most and get one more component that fills them up to length 1, so
that the largest inner product is the smallest distance."""

from __future__ import annotations

import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from larkspur.llm.expressions import materialise

TABLES = 2
SLOT_WIDTH = 1.5        # in standard deviations of the projections
BUCKET_ROWS = 256       # wanted mean size of a bucket
MAX_PROBES = 256        # buckets that a query may visit in each table
SAMPLE_QUERIES = 128    # queries whose true neighbours the index is fitted on
TARGET_RECALL = 0.95    # on those
CELL_ROWS = 16_384      # mean number of vectors that a task compares queries with at once

_SLOT_BITS, _MAX_HASHES = 5, 11
_PAIRS = 4_000_000      # scores held at once


class Hashing(NamedTuple):
    """The hash tables, and how far queries look around in them."""

    directions: np.ndarray  # table, component, hash
    shifts: np.ndarray      # table, hash
    longest: float          # length of the longest vector
    reach: float            # usual distance of a neighbour
    probes: int             # buckets that a query visits in each table

    def _buckets(self, slots: np.ndarray) -> np.ndarray:
        """Numbers of the buckets with the given slots (..., table, hash)."""
        half = 1 << (_SLOT_BITS - 1)
        digits = (np.clip(slots, -half, half - 1) + half).astype(np.int64)
        out = np.broadcast_to(np.arange(slots.shape[-2]), slots.shape[:-1]).astype(np.int64)
        for i in range(slots.shape[-1]):
            out = out << _SLOT_BITS | digits[..., i]
        return out

    def of_vectors(self, vectors: np.ndarray) -> np.ndarray:
        """The bucket of each vector in every table."""
        scaled = vectors / self.longest
        rest = np.sqrt(np.maximum(0, 1 - (scaled ** 2).sum(axis=1)))
        at = np.einsum("nd,tdh->nth", np.column_stack([scaled, rest]), self.directions, optimize=True)
        return self._buckets(np.floor((at + self.shifts) / SLOT_WIDTH))

    def of_queries(self, queries: np.ndarray) -> np.ndarray:
        """Buckets to visit per query and table, the most promising first.

        A neighbour's projections lie around the query's with the usual distance as standard
        deviation, so each slot has a probability, and a bucket has the product over its slots."""
        unit = queries / np.linalg.norm(queries, axis=1, keepdims=True)
        at = np.einsum("nd,tdh->nth", unit, self.directions[:, :-1], optimize=True) + self.shifts
        home = np.floor(at / SLOT_WIDTH)
        around = np.arange(-(n := math.ceil(3 * self.reach / SLOT_WIDTH) + 1), n + 1)
        slots = home[..., None] + around
        low = (slots * SLOT_WIDTH - at[..., None]) * (1.702 / self.reach)  # scaled for a logistic curve
        high = low + SLOT_WIDTH * 1.702 / self.reach
        chance = np.tanh(high / 2) - np.tanh(low / 2)
        cost = -np.log(np.maximum(chance, 1e-300))
        # The cheapest choices of one slot per hash, built up hash by hash.
        total, picked = np.zeros((*at.shape[:2], 1)), np.zeros((*at.shape[:2], 1, 0))
        for i in range(at.shape[2]):
            sums = (total[..., None] + cost[:, :, None, i]).reshape(*at.shape[:2], -1)
            best = np.argsort(sums, axis=-1, kind="stable")[..., :self.probes]
            total = np.take_along_axis(sums, best, -1)
            before, slot = np.divmod(best, len(around))
            picked = np.concatenate([np.take_along_axis(picked, before[..., None], 2),
                                     np.take_along_axis(slots[:, :, i], slot, -1)[..., None]], -1)
        return self._buckets(np.moveaxis(picked, 2, 1)).swapaxes(1, 2)


def nearest_neighbours(vectors: DataFrame, queries: DataFrame, k: int = 20) -> DataFrame:
    """``query_id``, ``rank`` (from 1), ``vec_id`` and ``score`` of the ``k`` nearest rows of
    ``vectors`` found for each row of ``queries``; both have ``vec_id`` and ``embedding``.

    Nearest is the largest inner product in double precision, ties go to the smaller id.  A row is
    no neighbour of a query with its id.  Rows without an id and vectors that are null, empty or zero
    or hold null or non-finite components take no part.  Of rows that repeat an id one counts, shorter
    vectors are filled up with zeros, and other columns are ignored.

    The number of hashes and of buckets to visit is fitted on the true neighbours of
    ``SAMPLE_QUERIES`` queries, so that ``TARGET_RECALL`` of these are found: data without clusters
    need visits to most buckets.  Equal vectors are searched once, with the ``k + 1`` smallest of
    their ids, which are all that a result can hold.  Large buckets are split over tasks."""
    spark = vectors.sparkSession
    asked = materialise(spark, _usable(queries), "vector-queries")
    first = Window.partitionBy("embedding").orderBy("vec_id")
    points = materialise(spark, _usable(vectors).withColumn("nth", F.row_number().over(first))
                         .where(F.col("nth") <= k + 1).groupBy("embedding")
                         .agg(F.min("vec_id").alias("id"), F.collect_list("vec_id").alias("ids")), "vectors")
    hashing = _fit(points, asked, k)
    if hashing is None:
        return spark.createDataFrame([], "query_id bigint, rank int, vec_id bigint, score double")

    placed = points.mapInArrow(_place(hashing), f"{points.schema.simpleString()[7:-1]}, buckets array<bigint>") \
        .withColumn("bucket", F.explode("buckets")).drop("buckets")
    buckets = materialise(spark, placed.groupBy("bucket").agg(F.count("*").alias("n"))
                          .withColumn("slices", F.ceil(F.col("n") * 2 / CELL_ROWS)), "vector-buckets")
    cells = -(-buckets.agg(F.sum("n")).first()[0] // (CELL_ROWS * TABLES))
    hashes = hashing.directions.shape[2]

    def dealt(rows: DataFrame) -> DataFrame:
        """Every slice of a bucket belongs to a cell, and a cell to one table."""
        table = F.shiftright("bucket", _SLOT_BITS * hashes)
        return (rows.withColumn("part", F.xxhash64("bucket", "slice"))
                .withColumn("cell", table * cells + F.pmod("part", F.lit(cells))))

    split = buckets.where("slices > 1").select("bucket", "slices")
    stored = dealt(placed.join(split, "bucket", "left").withColumn(
        "slice", F.pmod(F.xxhash64("id"), F.coalesce("slices", F.lit(1)))))
    visits = dealt(asked.mapInArrow(_probe(hashing), "id bigint, bucket bigint").join(buckets, "bucket")
                   .withColumn("slice", F.explode(F.sequence(F.lit(0).cast("long"), F.col("slices") - 1))))
    visits = (visits.groupBy("id", "cell").agg(F.collect_list("part").alias("parts"))
              .join(asked.withColumnRenamed("vec_id", "id"), "id"))
    both = (stored.select("cell", F.lit(0).alias("kind"), "id", "ids", "embedding", F.array("part").alias("parts"))
            .unionByName(visits.withColumn("kind", F.lit(1)), allowMissingColumns=True))
    found = (both.repartition("cell").sortWithinPartitions("cell", "kind", "parts")
             .mapInArrow(_compare(k + 1), "query_id bigint, ids array<bigint>, score double"))
    best = Window.partitionBy("query_id").orderBy(F.col("score").desc(), "vec_id")
    return (found.repartition("query_id").select("query_id", F.explode("ids").alias("vec_id"), "score")
            .where("vec_id != query_id").groupBy("query_id", "vec_id").agg(F.max("score").alias("score"))
            .withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))


def _usable(vectors: DataFrame) -> DataFrame:
    """One row per id, with a vector that has a direction."""
    v = F.col("embedding")
    finite = F.forall(v, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return (vectors.where(F.col("vec_id").isNotNull() & finite & F.exists(v, lambda x: x != 0))
            .groupBy(F.col("vec_id").cast("long").alias("vec_id")).agg(F.min(v).alias("embedding")))


def _matrix(column: pa.Array, width: int) -> np.ndarray:
    """Vectors as rows of doubles, shorter ones filled up with zeros."""
    lengths = np.diff(np.asarray(column.offsets))
    flat = np.asarray(column.flatten(), np.float64)
    if (lengths == width).all():
        return flat.reshape(-1, width)
    out = np.zeros((len(lengths), max(width, lengths.max(initial=0))))
    out[np.repeat(np.arange(len(lengths)), lengths),
        np.arange(len(flat)) - np.repeat(np.cumsum(lengths) - lengths, lengths)] = flat
    return out[:, :width]


def _top(scores: np.ndarray, keep: int, slack: float = 0.0) -> tuple[np.ndarray, np.ndarray]:
    """Row and column of the ``keep`` largest scores of each row, and of all that come as close as
    ``slack`` to them."""
    if scores.shape[1] <= keep:
        return tuple(i.ravel() for i in np.indices(scores.shape))
    least = np.partition(scores, -keep, axis=1)[:, -keep]
    return np.nonzero(scores >= least[:, None] - slack)


def _fit(points: DataFrame, queries: DataFrame, k: int) -> Hashing | None:
    """Hash tables in which the true neighbours of some queries are found; None without any rows."""
    length = F.sqrt(F.aggregate("embedding", F.lit(0.0), lambda s, x: s + x * x))
    n, width, longest = points.agg(F.count("*"), F.max(F.size("embedding")), F.max(length)).first()
    sample = queries.orderBy(F.xxhash64("vec_id")).limit(SAMPLE_QUERIES).toArrow().combine_chunks()
    if not n or not sample.num_rows:
        return None
    asked = _matrix(sample["embedding"].combine_chunks(), width)

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = asked @ _matrix(batch["embedding"], width).T
            query, at = _top(scores, k + 1)
            yield pa.record_batch([pa.array(query), batch["embedding"].take(pa.array(at)), pa.array(scores[query, at])],
                                  ["query", "embedding", "score"])

    kind = points.schema["embedding"].dataType.simpleString()
    nearest = Window.partitionBy("query").orderBy(F.col("score").desc(), "embedding")
    # The nearest of all is skipped: it may be the query itself.
    true = (points.select("embedding").mapInArrow(search, f"query bigint, embedding {kind}, score double")
            .withColumn("nth", F.row_number().over(nearest)).where(F.col("nth") <= k + 1).where("nth > 1 or score is null")
            .toArrow().combine_chunks())
    neighbours = _matrix(true["embedding"].combine_chunks(), width) if true.num_rows else asked
    query = np.asarray(true["query"]) if true.num_rows else np.arange(len(asked))
    unit = asked / np.linalg.norm(asked, axis=1, keepdims=True)
    products = (unit[query] * neighbours).sum(axis=1) / longest
    reach = float(np.sqrt(np.maximum(2 - 2 * np.median(products), 1e-4)))

    random = np.random.default_rng(7)
    wanted = min(_MAX_HASHES, max(1, round(math.log(max(n / BUCKET_ROWS, 1)) / math.log(3.5))))
    for hashes in range(wanted, 0, -1):
        hashing = Hashing(random.normal(size=(TABLES, width + 1, hashes)),
                          random.uniform(0, SLOT_WIDTH, (TABLES, hashes)), longest, reach, MAX_PROBES)
        visits = hashing.of_queries(asked)[query]
        hits = visits == hashing.of_vectors(neighbours)[:, :, None]
        order = np.where(hits.any(axis=2), hits.argmax(axis=2), MAX_PROBES).min(axis=1)
        probes = int(np.quantile(order, TARGET_RECALL, method="higher")) + 1
        if probes <= MAX_PROBES:
            break
    return hashing._replace(probes=min(probes, MAX_PROBES))


def _place(hashing: Hashing):
    width = hashing.directions.shape[1] - 1

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = hashing.of_vectors(_matrix(batch["embedding"], width))
            yield batch.append_column("buckets", pa.FixedSizeListArray.from_arrays(
                pa.array(found.ravel()), found.shape[1]).cast(pa.list_(pa.int64())))
    return place


def _probe(hashing: Hashing):
    width = hashing.directions.shape[1] - 1

    def probe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for begin in range(0, batch.num_rows, 256):
                part = batch.slice(begin, 256)
                vectors = _matrix(part["embedding"], width)
                some = np.flatnonzero(vectors.any(axis=1))  # a longer query may be zero where vectors aren't
                found = hashing.of_queries(vectors[some]).reshape(len(some), -1)
                ids = np.asarray(part["vec_id"])[some]
                pairs = np.unique(np.stack([np.repeat(ids, found.shape[1]), found.ravel()]), axis=1)
                yield pa.record_batch([pa.array(pairs[0]), pa.array(pairs[1])], ["id", "bucket"])
    return probe


def _compare(keep: int):
    """Rows come sorted by cell: first its vectors by part, then the queries with the parts that they
    visit.  Only one cell's vectors are held at a time."""
    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cell, held, stored = None, [], None
        for batch in batches:
            place = np.asarray(batch["cell"]) * 2 + np.asarray(batch["kind"])
            cuts = [0, *(np.flatnonzero(np.diff(place)) + 1), len(place)]
            for begin, end in zip(cuts, cuts[1:]):
                if begin == end:
                    continue
                if place[begin] // 2 != cell:
                    cell, held, stored = place[begin] // 2, [], None
                rows = batch.slice(begin, end - begin)
                if place[begin] % 2 == 0:
                    held.append(rows)
                elif held:
                    stored = stored or _Cell(held)
                    for at in range(0, rows.num_rows, 1000):
                        yield stored.nearest(rows.slice(at, 1000), keep)
    return compare


class _Cell:
    """The vectors of some buckets, side by side."""

    def __init__(self, batches: list[pa.RecordBatch]):
        rows = pa.Table.from_batches(batches).combine_chunks()
        self.ids = rows["ids"].combine_chunks()
        column = rows["embedding"].combine_chunks()
        self.width = int(np.diff(np.asarray(column.offsets)).max())
        self.vectors = _matrix(column, self.width)
        self.parts, begins = np.unique(np.asarray(rows["parts"].combine_chunks().flatten()), return_index=True)
        self.bounds = np.append(begins, rows.num_rows)

    def nearest(self, queries: pa.RecordBatch, keep: int) -> pa.RecordBatch:
        """The ``keep`` best vectors for each query among the parts that it visits."""
        asked = _matrix(queries["embedding"], self.width)
        visits = queries["parts"]
        row = np.repeat(np.arange(queries.num_rows), np.diff(np.asarray(visits.offsets)))
        part = np.searchsorted(self.parts, np.asarray(visits.flatten()))
        order = np.argsort(part, kind="stable")
        row, cuts = row[order], np.searchsorted(part[order], np.arange(len(self.parts) + 1))
        # Products of whole blocks differ in the last bits from those of single pairs.
        slack = 1e-12 * np.linalg.norm(asked, axis=1).max() * np.linalg.norm(self.vectors, axis=1).max()
        found = []
        for p in np.flatnonzero(np.diff(cuts)):
            begin, end = self.bounds[p], self.bounds[p + 1]
            step = max(1, _PAIRS // int(end - begin))
            for at in range(cuts[p], cuts[p + 1], step):
                some = row[at:min(at + step, cuts[p + 1])]
                scores = asked[some] @ self.vectors[begin:end].T
                i, j = _top(scores, keep, slack)
                found.append((some[i], begin + j, scores[i, j]))
        query, at, score = map(np.concatenate, zip(*found))
        order = np.lexsort([-score, query])
        query, at, score = query[order], at[order], score[order]
        first = np.searchsorted(query, np.arange(queries.num_rows))
        last = np.minimum(first + keep, np.append(first[1:], len(query))) - 1
        near = score >= score[np.maximum(last, 0)][query] - slack
        query, at = query[near], at[near]
        exact = np.einsum("ij,ij->i", asked[query], self.vectors[at])
        return pa.record_batch([queries["id"].take(pa.array(query)), self.ids.take(pa.array(at)), pa.array(exact)],
                               ["query_id", "ids", "score"])
