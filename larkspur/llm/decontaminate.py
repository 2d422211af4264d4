"""Test items of benchmarks that occur in documents, also where the copy was edited.

A seed is a run of at least three words of an item that few other items have.  Every seed found in a
document leads to a passage that may hold its item, and a Smith-Waterman alignment of the words scores
each passage.  Everyday phrases that many items share are no seeds by themselves, only together with the
words after them, so they don't lead to a passage for each of these items."""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from larkspur.llm.words import PUNCTUATION, Words, hash_words, slices

SEED_WORDS, LONGEST_SEED = 3, 8
RARE_ITEMS = 8  # a seed of fewer than LONGEST_SEED words is in no more items than this
# Alignment: points for equal words, and what an exchanged, missing or additional word costs.
MATCH, MISMATCH, GAP = 2, 1, 1
MIN_SCORE = 0.5  # of the score of an exact copy
BLOCK_BYTES = 16 << 20  # of item text that every task holds at once
_ALIGN_CELLS = 4_000_000


class _Seeds(NamedTuple):
    """Where each seed of one length occurs in the items, sorted by its hash."""

    grams: np.ndarray
    item: np.ndarray
    place: np.ndarray


class _Items:
    """A block of test items: their words and seeds."""

    def __init__(self, ids: pa.Array, texts: pa.Array):
        words = hash_words(texts, PUNCTUATION)
        self.ids, self.words, self.bounds = ids, words.hashes, words.bounds
        found: dict[int, list[np.ndarray]] = {}
        open_ = np.ones(len(self.words), bool)  # words that no seed begins with yet
        seeded = np.zeros(len(ids), bool)
        for size in [*range(SEED_WORDS, LONGEST_SEED + 1), SEED_WORDS]:
            grams, bounds = words.grams(size)
            item = np.repeat(np.arange(len(ids)), np.diff(bounds))
            place = np.arange(len(grams)) - bounds[:-1][item]
            if size in found:  # last, short items that consist of shared phrases: these are their seeds
                chosen = ~seeded[item]
            else:
                chosen = open_[self.bounds[item] + place] & ((size == LONGEST_SEED) | (_holders(grams, item) <= RARE_ITEMS))
            open_[(self.bounds[item] + place)[chosen]] = False
            seeded[item[chosen]] = True
            found.setdefault(size, []).append(np.stack([grams[chosen].view(np.int64), item[chosen], place[chosen]]))
        self.seeds: dict[int, _Seeds] = {}
        for size, parts in found.items():
            grams, item, place = np.concatenate(parts, axis=1)
            order = np.argsort(grams.view(np.uint64), kind="stable")
            if len(order):
                self.seeds[size] = _Seeds(grams.view(np.uint64)[order], item[order], place[order])


def _holders(grams: np.ndarray, item: np.ndarray) -> np.ndarray:
    """For each gram, how many different items have it."""
    order = np.lexsort([item, grams])
    grams, item = grams[order], item[order]
    fresh = np.ones(len(grams), bool)
    fresh[1:] = grams[1:] != grams[:-1]
    group = np.cumsum(fresh) - 1
    fresh[1:] |= item[1:] != item[:-1]
    out = np.zeros(len(grams), np.int64)
    out[order] = np.bincount(group, fresh, minlength=1)[group]
    return out


def find_leaks(docs: DataFrame, benchmark: DataFrame, min_score: float = MIN_SCORE) -> DataFrame:
    """``doc_id``, ``item_id`` and ``score`` (1 for an exact copy) of every test item found in a row
    of ``docs`` with at least ``min_score``; documents without one have no row.

    Letter case and punctuation don't count.  Items and texts of fewer than three words, and null
    ones, match nothing.  The items are taken in blocks of bounded size, each against all
    documents, so there may be any number of them."""
    size = benchmark.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = -(-size // BLOCK_BYTES) or 1
    found = [_find_block(docs, benchmark.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == i),
                         min_score) for i in range(blocks)]
    return reduce(DataFrame.unionByName, found)


def drop_leaked(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The rows of ``docs`` whose text holds no test item, whatever their ids."""
    key = F.xxhash64("text")
    leaked = find_leaks(docs.select(key.alias("doc_id"), "text"), benchmark).select(F.col("doc_id").alias("leaked")).distinct()
    return docs.join(leaked, key == F.col("leaked"), "left_anti")


def _find_block(docs: DataFrame, benchmark: DataFrame, min_score: float) -> DataFrame:
    table = benchmark.select("item_id", "text").toArrow().combine_chunks()
    columns = [c.combine_chunks() if isinstance(c, pa.ChunkedArray) else c for c in table.columns]
    items = _Items(*columns)
    id_type, item_type = (d.schema[c].dataType.simpleString() for d, c in ((docs, "doc_id"), (benchmark, "item_id")))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch):
                doc, item, score = _scores(part["text"], items)
                good = score >= min_score
                yield pa.record_batch([part["doc_id"].take(pa.array(doc[good])),
                                       items.ids.take(pa.array(item[good])), pa.array(score[good])],
                                      ["doc_id", "item_id", "score"])

    return docs.select("doc_id", "text").mapInArrow(
        search, f"doc_id {id_type}, item_id {item_type}, score double")


def _lookup(grams: np.ndarray, seeds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For grams among the sorted ``seeds``: index of the first equal seed, and of the gram.  A bit
    table sorts out most grams before the search."""
    table = np.zeros(1 << 20, bool)
    table[seeds >> np.uint64(44)] = True
    maybe = np.flatnonzero(table[grams >> np.uint64(44)])
    if not len(seeds) or not len(maybe):
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    at = np.searchsorted(seeds, grams[maybe])
    hit = seeds[np.minimum(at, len(seeds) - 1)] == grams[maybe]
    return at[hit], maybe[hit]


def _seed_hits(words: Words, size: int, seeds: _Seeds) -> np.ndarray:
    """Text, item, and the word where a copy of the item would begin, for every seed in the texts."""
    grams, bounds = words.grams(size)
    seed, gram = _lookup(grams, seeds.grams)
    copies = np.searchsorted(seeds.grams, seeds.grams[seed], side="right") - seed
    gram = np.repeat(gram, copies)
    doc = np.searchsorted(bounds, gram, side="right") - 1
    seed = np.repeat(seed - np.cumsum(copies) + copies, copies) + np.arange(copies.sum())
    return np.stack([doc, seeds.item[seed], gram - bounds[doc] + words.bounds[doc] - seeds.place[seed]])


def _scores(texts: pa.Array, items: _Items) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Text, item and best score of every pair that shares a seed."""
    words = hash_words(texts, PUNCTUATION)
    hits = [_seed_hits(words, size, seeds) for size, seeds in items.seeds.items()]
    doc, item, start = np.concatenate(hits, axis=1) if hits else np.zeros((3, 0), np.int64)
    length = np.diff(items.bounds)[item]
    slack = length // 4 + 2
    # Seeds of one copy suggest nearly the same start; one passage serves those within the slack.
    passages = np.unique(np.stack([doc, item, (start // slack) * slack], 1), axis=0)
    doc, item, start = passages.T
    length = np.diff(items.bounds)[item]
    slack = length // 4 + 2
    begin = np.maximum(start - slack, words.bounds[doc])
    end = np.minimum(start + length + 2 * slack, words.bounds[doc + 1])
    score = np.zeros(len(doc))
    order = np.argsort(length, kind="stable")
    while len(order):
        widest = np.maximum.accumulate((end - begin)[order])
        n = max(1, int(np.searchsorted(widest * np.arange(1, len(order) + 1), _ALIGN_CELLS)))
        now, order = order[:n], order[n:]
        score[now] = _align(_padded(items.words, items.bounds[item[now]], length[now], 0),
                            _padded(words.hashes, begin[now], (end - begin)[now], 1)) / (MATCH * length[now])
    best = np.lexsort([-score, item, doc])
    first = np.ones(len(best), bool)
    first[1:] = (np.diff(doc[best]) != 0) | (np.diff(item[best]) != 0)
    return doc[best[first]], item[best[first]], score[best[first]]


def _padded(values: np.ndarray, begin: np.ndarray, length: np.ndarray, fill: int) -> np.ndarray:
    at = np.arange(length.max(initial=0))
    inside = at < length[:, None]
    return np.where(inside, values[np.where(inside, begin[:, None] + at, 0)], np.uint64(fill))


def _align(items: np.ndarray, passages: np.ndarray) -> np.ndarray:
    """Best local alignment score of each item with its passage.  All pairs advance together, one
    word of the items at a time."""
    gaps = GAP * np.arange(passages.shape[1], dtype=np.int32)
    before = np.zeros((len(items), passages.shape[1] + 1), np.int32)
    best = np.zeros(len(items), np.int32)
    for word in items.T:
        row = np.where(passages == word[:, None], MATCH, -MISMATCH) + before[:, :-1]
        np.maximum(row, before[:, 1:] - GAP, out=row)
        np.maximum(row, 0, out=row)
        row = np.maximum.accumulate(row + gaps, axis=1) - gaps
        before[:, 1:] = row
        np.maximum(best, row.max(axis=1), out=best)
    return best
