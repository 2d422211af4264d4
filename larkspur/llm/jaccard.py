"""Near-duplicate documents by an exact Jaccard join of their word shingles.

Two documents link when their sets of five-word shingles have a Jaccard similarity of at least
0.75; the result names each document's connected component.  The join never compares all pairs:

* Documents with equal sets are one set from the start.
* The shingles of a set are taken in hash order up to a length at which two similar sets must
  share a known number of them.  Most sets share too few with any other and drop out.
* Of the rest, those go that have too many shingles of their own when whole sets are counted.
* What is left joins size-aware.  Small sets enumerate pairs of their rarest shingles and meet in
  equal pairs; large sets, for which that costs too much, meet in the lists of sets per shingle.
  The boundary is where the estimated cost of both together is least.
* In each list, every set is compared with one hub, the set with the smallest share of shingles of
  its own: where many texts are edited copies of one, that is the original.  A set that isn't
  similar to its hub shares too little of the hub to be similar to another member for that alone.
  So it meets only members that have some of the same shingles besides the hub's, and those few
  that are enough smaller than the hub.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from larkspur.llm import words as w
from larkspur.llm.components import connected_components
from larkspur.llm.expressions import materialise

SHINGLE_WORDS = 5
# Below 3 shingles, two similar sets may have just one in common.
_SMALLEST_WITH_PAIRS = 3
# What it costs to scan one shingle's list for a set, in enumerated pairs.  A scan compares the set
# with the list's hub alone, but more of these comparisons are in vain than with pairs.
SCAN_COST = 4
# Up to this many chosen documents (24 bytes each) are sent to every task; more are joined.
_BROADCAST_ROWS = 500_000


def shingle_sets(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of every text's distinct shingles in ascending order, and the bounds of each text.

    A text of fewer than five words has one shingle of all its words, one without words has none."""
    words = w.hash_words(texts)
    counts = words.counts()
    grams, bounds = words.grams(SHINGLE_WORDS)
    doc = np.repeat(np.arange(len(texts)), np.diff(bounds))
    for size in range(1, SHINGLE_WORDS):
        short = np.flatnonzero(counts == size)
        whole = np.full(len(short), size, np.uint64)
        for i in range(size):
            whole = w.mix(whole + words.hashes[words.bounds[short] + i])
        grams, doc = np.concatenate([grams, whole]), np.concatenate([doc, short])
    order = np.lexsort([grams, doc])
    grams, doc = grams[order], doc[order]
    fresh = np.ones(len(doc), bool)
    fresh[1:] = (grams[1:] != grams[:-1]) | (doc[1:] != doc[:-1])
    return grams[fresh], np.searchsorted(doc[fresh], np.arange(len(texts) + 1))


def _set_ids(grams: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """One 64-bit name per set, the same for equal sets."""
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(w.mix(grams), dtype=np.uint64)])
    return w.mix(sums[bounds[1:]] - sums[bounds[:-1]] + np.diff(bounds).astype(np.uint64)).view(np.int64)


# Of n shingles, at most n // 4 are missing in a similar set.  So the first n // 4 + shared(n) in
# hash order hold the first shared(n) common ones, or as many as the smaller set looks at.
def _shared(n):
    return n // 8 + 1


def near_duplicates(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``n_shingles`` and ``component_id`` (smallest ``doc_id`` reachable by links) for
    every row of ``docs``.  Null and empty texts link with nothing.  Rows with one ``doc_id`` are
    judged one by one; a null id never names a component with other ids in it."""
    labelled = _components(docs)
    first = labelled.where("n > 0").groupBy("component").agg(F.min("doc_id").alias("component_id"))
    return labelled.join(first, "component", "left").select(
        "doc_id", F.col("n").alias("n_shingles"),
        F.when(F.col("n") > 0, F.col("component_id")).otherwise(F.col("doc_id")).alias("component_id"))


def keep_one_of_each(docs: DataFrame) -> DataFrame:
    """Exactly one row of each group of near duplicates: one with the smallest ``doc_id``, also where
    rows repeat an id or have none.  Null and empty texts stay.

    Rows are told apart by id and text.  Where the chosen row is repeated, one of its copies stays."""
    rank = F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", "text_key")
    rows = (_components(docs).where("n > 0").groupBy("component", "doc_id", "text_key")
            .agg(F.count("*").alias("copies")).withColumn("rank", rank))
    best = rows.groupBy("component").agg(F.min("rank").alias("best"))
    extra = materialise(docs.sparkSession, rows.join(best, "component").select(
        "doc_id", "text_key", "copies", F.col("rank").eqNullSafe(F.col("best")).alias("chosen")
    ).where("not chosen or copies > 1"), "extra-copies")

    def same(keys: DataFrame) -> list[Column]:
        return [docs["doc_id"].eqNullSafe(keys["doc_id"]), F.xxhash64(docs["text"]) == keys["text_key"]]

    kept, repeated = docs.join(extra, same(extra), "left_anti"), extra.where("chosen")
    if repeated.isEmpty():
        return kept
    return kept.union(docs.join(repeated, same(repeated), "left_semi").dropDuplicates(["doc_id", "text"]))


def _components(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``text_key``, number of shingles ``n`` and ``component`` of every row of ``docs``."""
    spark = docs.sparkSession
    texts = docs.select("doc_id", "text", F.xxhash64("text").alias("text_key"))
    rows = materialise(spark, _profiles(texts), "shingle-profiles")
    sets = materialise(spark, rows.where("n > 0").groupBy("set_id").agg(
        F.first("n").alias("n"), F.min(F.struct("doc_id", "text_key")).alias("sample")), "shingle-sets")
    members = materialise(spark, _sharing_sets(texts, sets).select("set_id", "sample.*"), "sharing-sets")
    shingles = materialise(spark, _read_sets(texts, members), "shingles")
    if shingles.count() > members.count():  # a row that stands for its set is repeated
        shingles = materialise(spark, shingles.dropDuplicates(["set_id"]), "shingles")
    sets = materialise(spark, _rare_shingles(shingles), "rare-shingles")
    lists = materialise(spark, _candidate_lists(sets), "shingle-lists")
    # A shingle that no other set has is in no intersection, so comparisons do without it.
    shingles = sets.select("set_id", "n", F.col("rare")["shingle"].alias("shingles"))

    to_hubs = materialise(spark, lists.where("set_id != hub").select(
        F.col("hub").alias("a"), F.col("set_id").alias("b")).distinct(), "hub-pairs")
    stars = materialise(spark, _compare(to_hubs, shingles, extra=True), "hub-overlaps")
    links = stars.where("linked").select("a", "b")
    open_pairs = materialise(spark, _open_pairs(stars, connected_components(links)), "open-pairs")
    rest = materialise(spark, _compare(open_pairs, shingles), "other-overlaps")
    parts = connected_components(links.union(rest.where("linked").select("a", "b")))

    return (rows.join(parts.withColumnRenamed("node", "set_id"), "set_id", "left")
            .select("doc_id", "text_key", "n", F.coalesce("component", "set_id").alias("component")))


def _profiles(texts: DataFrame) -> DataFrame:
    def profile(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in w.slices(batch):
                grams, bounds = shingle_sets(part["text"])
                yield pa.record_batch([part["doc_id"], part["text_key"], pa.array(np.diff(bounds)),
                                       pa.array(_set_ids(grams, bounds))], ["doc_id", "text_key", "n", "set_id"])

    id_type = texts.schema["doc_id"].dataType.simpleString()
    return texts.mapInArrow(profile, f"doc_id {id_type}, text_key bigint, n bigint, set_id bigint")


def _sharing_sets(texts: DataFrame, sets: DataFrame) -> DataFrame:
    """The rows of ``sets`` that share enough of their first shingles with other sets."""
    def heads(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in w.slices(batch):
                grams, bounds = shingle_sets(part["text"])
                ids, first = np.unique(_set_ids(grams, bounds), return_index=True)
                n = np.diff(bounds)[first]
                size = np.where(n > 0, n // 4 + _shared(n), 0)
                at = np.repeat(bounds[first] - np.cumsum(size) + size, size) + np.arange(size.sum())
                yield pa.record_batch([pa.array(grams[at].view(np.int64)), pa.array(np.repeat(ids, size))],
                                      ["shingle", "set_id"])

    shared = (_held_by_several(texts.select("text").mapInArrow(heads, "shingle bigint, set_id bigint"))
              .groupBy("shingle", "set_id").agg(F.first("holders"))  # copies of a set count once
              .groupBy("set_id").agg(F.count("*").alias("shared")))
    return (shared.join(sets, "set_id")
            .where(F.col("shared") >= F.floor(F.ceil(F.col("n") * 3 / 4) / 8) + 1))


def _held_by_several(postings: DataFrame) -> DataFrame:
    """Rows ``shingle``, ``set_id`` whose shingle is in different sets, with the number of
    ``holders``."""
    same = Window.partitionBy("shingle")
    return (postings.select("shingle", "set_id", F.count("*").over(same).alias("holders"),
                            F.min("set_id").over(same).alias("low"), F.max("set_id").over(same).alias("high"))
            .where("low != high").drop("low", "high"))


def _rare_shingles(shingles: DataFrame) -> DataFrame:
    """Per set that can be similar to another: its size ``n``, the shingles ``rare`` that other sets
    have too, rarest first, ``spare``, how many of them a similar set may lack, and its ``own`` share
    of shingles that no other set has."""
    shared = (_held_by_several(shingles.select("set_id", F.explode("shingles").alias("shingle")))
              .groupBy("set_id").agg(F.sort_array(F.collect_list(F.struct("holders", "shingle"))).alias("rare")))
    return (shared.join(shingles.select("set_id", F.size("shingles").alias("n")), "set_id")
            .withColumn("spare", (F.size("rare") - F.ceil(F.col("n") * 3 / 4)).cast("int")).where("spare >= 0")
            .withColumn("own", 1 - F.size("rare") / F.col("n")))


def _candidate_lists(sets: DataFrame) -> DataFrame:
    """Lists of sets that may be similar, as rows ``key``, ``set_id``, ``n`` and the list's ``hub``."""
    large = _large_from(sets)
    singles = (sets.where((F.col("n") < _SMALLEST_WITH_PAIRS * 4 / 3) | (F.col("n") >= large * 3 / 4))
               .select("set_id", "n", "own", F.explode(F.slice("rare", F.lit(1), F.col("spare") + 1)["shingle"]).alias("key")))
    rare = F.slice("rare", F.lit(1), F.col("spare") + 2)["shingle"]
    pairs = (sets.where((F.col("n") >= _SMALLEST_WITH_PAIRS) & (F.col("n") < large))
             .select("set_id", "n", "own", F.explode(F.flatten(F.transform(rare, lambda x, i: F.transform(
                 F.slice(rare, i + 2, F.size(rare)), lambda y: F.xxhash64(x, y))))).alias("key")))
    same = Window.partitionBy("key")
    return (singles.union(pairs)
            .select("key", "set_id", "n", F.min(F.struct("own", "set_id")).over(same)["set_id"].alias("hub"),
                    F.count("*").over(same).alias("size")).where("size > 1").drop("size"))


def _large_from(sets: DataFrame) -> int:
    """The size from which sets count as large: where the pairs that smaller sets enumerate and the
    lists that larger ones scan cost least together."""
    k = F.col("spare") + 2.0
    classes = (sets.groupBy(F.floor(F.log2("n") * 4).alias("size"))  # four classes per doubling
               .agg(F.sum(k * (k - 1) / 2).alias("pairs"), F.sum((k - 1) * SCAN_COST).alias("scans"))
               .orderBy("size").collect())
    bounds = [_SMALLEST_WITH_PAIRS] + [int(np.ceil(2 ** ((c["size"] + 1) / 4))) for c in classes]

    def cost(bound: int) -> float:
        return sum((c["pairs"] if 2 ** (c["size"] / 4) < bound else 0)
                   + (c["scans"] if 2 ** ((c["size"] + 1) / 4) > bound * 3 / 4 else 0) for c in classes)

    return min((b for b in bounds if b >= _SMALLEST_WITH_PAIRS), key=cost)


def _read_sets(texts: DataFrame, members: DataFrame) -> DataFrame:
    """``set_id`` and ``shingles`` of the sets in ``members``, read again from one text of each, or
    from each copy of that row where ``texts`` repeats it."""
    few = members.count() <= _BROADCAST_ROWS
    chosen = members.select(F.col("doc_id").alias("sample_id"), "text_key", "set_id")
    found = texts.join(F.broadcast(chosen) if few else chosen, [
        texts["text_key"] == chosen["text_key"], texts["doc_id"].eqNullSafe(chosen["sample_id"])]
    ).select("set_id", "text")

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in w.slices(batch):
                grams, bounds = shingle_sets(part["text"])
                yield pa.record_batch([part["set_id"], pa.ListArray.from_arrays(
                    pa.array(bounds, pa.int32()), pa.array(grams.view(np.int64)))], ["set_id", "shingles"])

    return found.mapInArrow(read, "set_id bigint, shingles array<bigint>")


def _compare(pairs: DataFrame, shingles: DataFrame, extra: bool = False) -> DataFrame:
    """``a``, ``b``, their sizes, how many shingles are in ``both``, and ``linked`` by the exact rule on
    whole numbers.  With ``extra``, also the first shingles of ``b`` that ``a`` lacks: two sets that are
    similar, but not by their shares of ``a`` alone, have one of these in common.

    ``pairs`` is a stored table: its size is known when the joins are planned, so that pairs go to the sets
    rather than sets to the pairs.  Of the sets, only those named as ``a`` are moved for the second join."""
    named = shingles.join(pairs.select(F.col("a").alias("set_id")), "set_id", "left_semi")
    left = named.select(F.col("set_id").alias("a"), F.col("n").alias("n_a"), F.col("shingles").alias("of_a"))
    right = shingles.select(F.col("set_id").alias("b"), F.col("n").alias("n_b"), F.col("shingles").alias("of_b"))
    spare = (F.size("of_b") - F.ceil(F.col("n_b") * 3 / 4)).cast("int")
    first = F.slice(F.sort_array(F.array_except("of_b", "of_a")), F.lit(1), spare + 1)
    return (pairs.join(right, "b").join(left, "a")
            .select("a", "b", "n_a", "n_b", F.size(F.array_intersect("of_a", "of_b")).alias("both"),
                    *([first.alias("extra")] if extra else []))
            .withColumn("linked", 7 * F.col("both") >= 3 * (F.col("n_a") + F.col("n_b"))))


def _open_pairs(stars: DataFrame, parts: DataFrame) -> DataFrame:
    """Pairs with the same hub that may be similar although one of them isn't similar to the hub, and
    that lie in different ``parts`` so far.

    Sets x and y are similar if 7 * |x & y| >= 3 * (|x| + |y|).  Where x and y share nothing besides
    the hub's shingles, |x & y| is at most the smaller of their overlaps with the hub.  As x isn't
    similar to the hub, that suffices only for a y smaller than the hub."""
    placed = (stars.select(F.col("a").alias("hub"), F.col("b").alias("set_id"), F.col("n_b").alias("n"),
                           "both", "extra", "linked")
              .join(parts.withColumnRenamed("node", "set_id"), "set_id", "left")
              .withColumn("component", F.coalesce("component", "set_id")))
    least, most = F.ceil(F.col("n") * 3 / 4), F.floor((7 * F.col("both") - 3 * F.col("n")) / 3)
    by_size = (placed.where(~F.col("linked") & (least <= most)).drop("extra")
               .withColumn("key", F.explode(F.sequence(least, most))))
    by_extra = placed.withColumn("key", F.explode("extra")).drop("extra")

    def meet(far: DataFrame, others: DataFrame, *rules: Column) -> DataFrame:
        return far.alias("x").join(others.alias("y"), [
            F.col("x.hub") == F.col("y.hub"), F.col("x.key") == F.col("y.key"),
            F.col("x.component") != F.col("y.component"),
            F.col("y.linked") | (F.col("x.set_id") < F.col("y.set_id")),
            F.least("x.n", "y.n") * 4 >= F.greatest("x.n", "y.n") * 3, *rules]
        ).select(F.least("x.set_id", "y.set_id").alias("a"), F.greatest("x.set_id", "y.set_id").alias("b"))

    enough = 7 * F.col("y.both") >= 3 * (F.col("x.n") + F.col("y.n"))
    sized = placed.drop("extra").withColumn("key", F.col("n").cast("bigint"))
    return meet(by_size, sized, enough).union(meet(by_extra.where(~F.col("linked")), by_extra)).distinct()
