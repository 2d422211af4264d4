"""Ranked search for words over documents, with bit-sliced signatures that rule most documents out.

The signature of a document is a Bloom filter of its terms, and of the terms that it holds several
times.  The signatures of some documents lie side by side: one row of bits per filter position, one
column per document.  The rows of a term, combined, show which of the documents may hold it, at least
all that do.  Weighted sums of such rows bound the score of every document from above; only those
whose bound reaches the score of the k-th best text found so far are read again and scored exactly."""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from larkspur.llm.expressions import materialise
from larkspur.llm.words import PUNCTUATION, Words, hash_words, mix, slices

# A term has an entry in the signature for each of these numbers of occurrences that it reaches.
LEVELS = np.array([1, 2, 4, 8])
BITS_PER_ENTRY = 8        # at least; filter sizes are powers of two
BLOCK_BYTES = 4 << 20     # of item text that every task holds at once
_BROADCAST_ROWS = 500_000
_TERM_ROWS = 8_192        # rows of bits combined at once

_INDEX = ("doc_ids array<bigint>, text_keys array<bigint>, lengths array<bigint>, planes binary, "
          "terms array<bigint>, holders array<bigint>")
_LEVEL_SEEDS = np.arange(1, len(LEVELS) + 1, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15)


def rank_documents(docs: DataFrame, items: DataFrame, k: int = 20) -> DataFrame:
    """``item_id``, ``rank`` (from 1), ``doc_id`` and ``score`` of the ``k`` documents with the highest
    scores above 0 for the text of each row of ``items``; equal scores by ascending ``doc_id``.

    The score adds up, over the item's terms with repeats, the term's weight times a share that grows
    with its occurrences in the document and shrinks with the document's length (BM25 on whole
    numbers, see :class:`_Scoring`).  Terms are runs of letters and digits, where everything beyond
    ASCII counts as a letter and A to Z as lower case.

    Null texts have no terms.  Documents without an id count in the statistics, but can't be found;
    rows that repeat an id are ranked each for itself.  Equal rows of ``items`` count once.  There may
    be any number of items: they are taken in blocks, each against all documents."""
    spark = docs.sparkSession
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text", F.xxhash64("text").alias("text_key"))
    index = materialise(spark, docs.mapInArrow(_sign, _INDEX), "word-signatures")
    total = F.sum(F.aggregate("lengths", F.lit(0).cast("long"), lambda s, n: s + n))
    n_docs, n_terms = index.agg(F.sum(F.size("lengths")), total).first()
    asked = items.select("item_id", "text").distinct()
    size = asked.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = -(-size // BLOCK_BYTES) or 1
    return reduce(DataFrame.unionByName, [_rank_block(
        docs, index, asked.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == i), n_docs or 0, n_terms or 0, k)
        for i in range(blocks)])


def _rank_block(docs: DataFrame, index: DataFrame, items: DataFrame, n_docs: int, n_terms: int, k: int) -> DataFrame:
    spark = docs.sparkSession
    table = items.toArrow().combine_chunks()
    scoring = _Scoring(hash_words(table["text"].combine_chunks(), PUNCTUATION) if table.num_rows else None, n_docs, n_terms)
    scoring.weigh(index.select("terms", "holders").mapInArrow(_holders(scoring.terms), "term int, n bigint")
                  .groupBy("term").agg(F.sum("n").alias("n")).toArrow())

    # The k documents with the highest bounds give each item a score that a better one must reach.
    best = Window.partitionBy("item").orderBy(F.col("bound").desc(), "doc_id")
    likely = materialise(spark, index.drop("terms", "holders").mapInArrow(_highest_bounds(scoring, k), _FOUND)
                         .withColumn("nth", F.row_number().over(best)).where(F.col("nth") <= k), "likely-documents")
    reached = (likely.join(_score_texts(docs, likely, scoring), ["item", "text_key"]).groupBy("item")
               .agg(F.count("*").alias("n"), F.min("score").alias("score")).where(F.col("n") >= k).toArrow())
    least = np.ones(table.num_rows, np.int64)
    least[np.asarray(reached["item"])] = np.maximum(np.asarray(reached["score"]), 1)

    # Copies of a text have one score, so only the k smallest ids among them can be in a result.
    copies = Window.partitionBy("item", "text_key").orderBy("doc_id")
    able = materialise(spark, index.drop("terms", "holders").mapInArrow(_reaching(scoring, least), _FOUND)
                       .withColumn("nth", F.row_number().over(copies)).where(F.col("nth") <= k), "able-documents")
    order = Window.partitionBy("item").orderBy(F.col("score").desc(), "doc_id")
    names = spark.createDataFrame(pa.table({"item": pa.array(range(table.num_rows), pa.int32()),
                                            "item_id": table["item_id"]})) if table.num_rows else \
        items.select(F.lit(0).alias("item"), "item_id")
    return (able.join(_score_texts(docs, able, scoring), ["item", "text_key"]).where("score > 0")
            .withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
            .join(names, "item").select("item_id", "rank", "doc_id", "score"))


_FOUND = "item int, doc_id bigint, text_key bigint, bound bigint"


# --- signatures --------------------------------------------------------------------------------

def _entries(terms: np.ndarray, level: int) -> np.ndarray:
    return mix(terms + _LEVEL_SEEDS[level])


def _rows(entries: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """The two rows that an entry sets in a filter whose size is a power of two."""
    last = np.uint64(size - 1)
    return (entries & last).astype(np.int64), (entries >> np.uint64(32) & last).astype(np.int64)


def _sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Signatures of documents with terms, those with about as many together, so that all of a
    row's filters have the size that they need.  One row per part also counts each term's holders."""
    for batch in batches:
        for part in slices(batch):
            words = hash_words(part["text"], PUNCTUATION)
            lengths = words.counts()
            doc = np.repeat(np.arange(len(lengths)), lengths)
            known, place = np.unique(words.hashes, return_inverse=True)
            pairs, times = _counted(doc * max(len(known), 1) + place)
            doc, term = np.divmod(pairs, max(len(known), 1))
            terms, holders = known[term], np.bincount(term, minlength=len(known))
            reached = [times >= level for level in LEVELS]
            entries = np.concatenate([_entries(terms[r], i) for i, r in enumerate(reached)])
            owner = np.concatenate([doc[r] for r in reached])
            counts = np.bincount(owner, minlength=len(lengths))
            sizes = np.where(counts > 0, np.ceil(np.log2(np.maximum(counts, 8))), 0).astype(int)
            size_of_entry = sizes[owner]
            for size in np.unique(sizes[sizes > 0]):
                members = np.flatnonzero(sizes == size)
                mine = size_of_entry == size
                column = np.searchsorted(members, owner[mine])
                bits = np.zeros((BITS_PER_ENTRY << size, len(members)), bool)
                for rows in _rows(entries[mine], len(bits)):
                    bits[rows, column] = True
                at = pa.array(members)
                yield pa.record_batch([
                    _row(part["doc_id"].take(at)), _row(part["text_key"].take(at)), _row(pa.array(lengths[members])),
                    pa.array([np.packbits(bits, axis=1).tobytes()], pa.binary()),
                    _row(pa.array(known.view(np.int64))), _row(pa.array(holders.astype(np.int64)))],
                    ["doc_ids", "text_keys", "lengths", "planes", "terms", "holders"])
                known, holders = known[:0], holders[:0]


def _counted(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct values in order, and how often each occurs."""
    values = np.sort(values)
    first = np.flatnonzero(np.diff(values, prepend=-1))
    return values[first], np.diff(first, append=len(values))


def _row(values: pa.Array) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array([0, len(values)], pa.int32()), values)


# --- scores --------------------------------------------------------------------------------------

class _Scoring:
    """The items' terms with their weights, and the whole-number rules of the score:

    weight of a term = floor(1000 * ln((2 * documents + 2) / (2 * holders + 1)))
    length factor m of a document = 75 + (25 * its terms * documents) div all terms
    share of a term with t occurrences = (1000000000 * t) div (1000 * t + 12 * m)"""

    def __init__(self, words: Words | None, n_docs: int, n_terms: int):
        self.n_docs, self.n_terms = n_docs, max(n_terms, 1)
        hashes = words.hashes if words else np.zeros(0, np.uint64)
        self.n_items = len(words.bounds) - 1 if words else 0
        self.terms, place = np.unique(hashes, return_inverse=True)
        item = np.repeat(np.arange(self.n_items), words.counts()) if words else np.zeros(0, np.int64)
        pairs, self.repeats = np.unique(item * max(len(self.terms), 1) + place, return_counts=True)
        self.item, self.term = np.divmod(pairs, max(len(self.terms), 1))
        self.bounds = np.searchsorted(self.item, np.arange(self.n_items + 1))

    def weigh(self, holders: pa.Table) -> None:
        """Set the weights; a term that no document holds gets none."""
        n = np.zeros(len(self.terms), np.int64)
        n[np.asarray(holders["term"])] = np.asarray(holders["n"])
        weight = np.where(n > 0, np.floor(1000 * np.log((2 * self.n_docs + 2) / (2 * n + 1))), 0).astype(np.int64)
        self.weight = weight[self.term] * self.repeats

    def factor(self, lengths: np.ndarray) -> np.ndarray:
        return 75 + 25 * lengths * self.n_docs // self.n_terms

    def bounds_of(self, block: dict) -> Iterator[tuple[int, np.ndarray]]:
        """First item, and upper bounds of the scores (item, document), for some items at a time."""
        lengths = np.array(block["lengths"])
        width = -(-len(lengths) // 8)
        planes = np.frombuffer(block["planes"], np.uint8).reshape(-1, width)
        factor = 12 * self.factor(lengths)
        most = np.append(LEVELS[1:] - 1, 0)  # occurrences of a term that doesn't reach the next level
        shares = [10**9 * t // (1000 * t + factor) if t else np.full(len(lengths), 10**6) for t in most]
        gains = np.diff(np.stack([np.zeros_like(factor), *shares]), axis=0)
        begin = 0
        while begin < self.n_items:
            end = max(int(np.searchsorted(self.bounds, self.bounds[begin] + _TERM_ROWS, "right")) - 1, begin + 1)
            some = slice(self.bounds[begin], self.bounds[end])
            weight = self.weight[some].astype(np.int32)
            out = np.zeros((end - begin, len(lengths)), np.int64)
            for level, gain in enumerate(gains):
                one, two = _rows(_entries(self.terms[self.term[some]], level), len(planes))
                held = planes[one] & planes[two]
                alive = np.flatnonzero(held.any(axis=1) & (weight > 0))
                if len(alive):
                    weighted = np.unpackbits(held[alive], axis=1, count=len(lengths)) * weight[alive, None]
                    items, first = np.unique(self.item[some][alive], return_index=True)
                    out[items - begin] += np.add.reduceat(weighted, first, axis=0, dtype=np.int32) * gain
            yield begin, out
            begin = end

    def exact(self, texts: pa.Array, row: np.ndarray, item: np.ndarray) -> np.ndarray:
        """The score of each pair of a text and an item."""
        words = hash_words(texts, PUNCTUATION)
        at = np.minimum(np.searchsorted(self.terms, words.hashes), len(self.terms) - 1)
        hit = np.flatnonzero(self.terms[at] == words.hashes)
        doc = np.searchsorted(words.bounds, hit, "right") - 1
        held, times = _counted(doc * len(self.terms) + at[hit])
        n = np.diff(self.bounds)[item]
        pair = np.repeat(np.arange(len(item)), n)
        term = np.arange(n.sum()) + np.repeat(self.bounds[item] - np.cumsum(n) + n, n)
        wanted = row[pair] * len(self.terms) + self.term[term]
        place = np.searchsorted(held, wanted)
        t = np.where(np.append(held, -1)[place] == wanted, np.append(times, 0)[place], 0)
        share = 10**9 * t // (1000 * t + 12 * self.factor(words.counts())[row[pair]])
        score = np.zeros(len(item), np.int64)
        np.add.at(score, pair, share * self.weight[term])
        return score


def _holders(terms: np.ndarray):
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            known = np.asarray(batch["terms"].flatten()).view(np.uint64)
            holders = np.asarray(batch["holders"].flatten())
            at = np.searchsorted(terms, known)
            hit = np.flatnonzero(np.append(terms, 0)[at] == known) if len(terms) else at[:0]
            yield pa.record_batch([pa.array(at[hit].astype(np.int32)), pa.array(holders[hit])], ["term", "n"])
    return count


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[dict, np.ndarray, np.ndarray]]:
    """Signature rows with the numbers of the documents that have an id, and these ids."""
    for batch in batches:
        for i in range(batch.num_rows):
            row = batch.slice(i, 1)
            ids = row["doc_ids"].flatten()
            named = np.flatnonzero(np.asarray(ids.is_valid()))
            yield ({"lengths": np.asarray(row["lengths"].flatten()), "planes": row["planes"][0].as_buffer(),
                    "text_keys": np.asarray(row["text_keys"].flatten())}, named, np.asarray(ids.drop_null()))


def _found(item, doc_id, text_key, bound) -> pa.RecordBatch:
    return pa.record_batch([pa.array(np.asarray(item, np.int32)), pa.array(doc_id), pa.array(text_key), pa.array(bound)],
                           ["item", "doc_id", "text_key", "bound"])


def _highest_bounds(scoring: _Scoring, k: int):
    """Per task, the ``k`` documents with the highest bounds for each item."""
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = np.zeros((3, scoring.n_items, k), np.int64)  # bound, document, text
        for block, named, ids in _blocks(batches):
            keys = block["text_keys"][named]
            for begin, bounds in scoring.bounds_of(block):
                bounds = bounds[:, named]
                held = best[:, begin:begin + len(bounds)]
                fresh = np.stack([bounds, np.broadcast_to(ids, bounds.shape), np.broadcast_to(keys, bounds.shape)])
                if bounds.shape[1] > k:
                    fresh = np.take_along_axis(fresh, np.argpartition(-bounds, k, axis=1)[None, :, :k], 2)
                both = np.concatenate([held, fresh], axis=2)
                held[:] = np.take_along_axis(both, np.argpartition(-both[0], k - 1, axis=1)[None, :, :k], 2)
        item, nth = np.nonzero(best[0])
        yield _found(item, best[1, item, nth], best[2, item, nth], best[0, item, nth])
    return search


def _reaching(scoring: _Scoring, least: np.ndarray):
    """All documents whose bound is at least what an item asks for."""
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block, named, ids in _blocks(batches):
            for begin, bounds in scoring.bounds_of(block):
                bounds = bounds[:, named]
                item, at = np.nonzero(bounds >= least[begin:begin + len(bounds), None])
                yield _found(begin + item, ids[at], block["text_keys"][named][at], bounds[item, at])
    return search


def _score_texts(docs: DataFrame, found: DataFrame, scoring: _Scoring) -> DataFrame:
    """``item``, ``text_key`` and exact ``score`` of the pairs in ``found``.  Each text is read from one
    of its documents."""
    texts = found.groupBy("text_key").agg(F.min("doc_id").alias("sample"), F.collect_set("item").alias("items"))
    if found.count() <= _BROADCAST_ROWS:
        texts = F.broadcast(texts)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch):
                item = np.asarray(part["items"].flatten())
                row = np.repeat(np.arange(part.num_rows), np.diff(np.asarray(part["items"].offsets)))
                yield pa.record_batch([pa.array(item), part["text_key"].take(pa.array(row)),
                                       pa.array(scoring.exact(part["text"], row, item))], ["item", "text_key", "score"])

    return (docs.join(texts, (docs["text_key"] == texts["text_key"]) & (docs["doc_id"] == texts["sample"]))
            .select("text", docs["text_key"], "items")
            .mapInArrow(score, "item int, text_key bigint, score bigint").distinct())
