"""Language-model scores from a subword lattice: the probability of a text over all its
segmentations into the pieces of an existing vocabulary.

Pieces don't cross words, so a text's probability is the product of its words' and of the end's.  A
word's is the sum over all ways to put it together, taken by a forward pass in log space over the
positions of its bytes.  How likely each piece is comes from the training documents."""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from larkspur.llm import words as w
from larkspur.llm.expressions import materialise

WORD_MARK = "▁"  # begins a word in the vocabulary
# A word is frequent from this share of all training tokens on, so there are at most as many
# frequent words; their counts go to every task, all others are joined.
FREQUENT_SHARE = 1 / 131_072
_MERGED_WORDS = 1_500_000
# A task remembers the lattice scores of up to so many words (16 bytes each).
_SCORED_WORDS = 500_000
# A task counts up to so many distinct words (about 100 bytes each) before it splits them into pieces.
_COUNTED_WORDS = 200_000
# So many words are split into pieces at a time.
_SPLIT_WORDS = 10_000
_TABLE_BITS = 18


@lru_cache(maxsize=2)
def _processor(model_file: str) -> sentencepiece.SentencePieceProcessor:
    return sentencepiece.SentencePieceProcessor(model_file=model_file)


def _piece_bytes(model_file: str) -> list[bytes | None]:
    """Bytes of every piece; None for control pieces and those that lower-case text can't hold."""
    model = _processor(model_file)
    out: list[bytes | None] = []
    for i in range(model.get_piece_size()):
        piece = model.id_to_piece(i)
        if model.is_byte(i):
            out.append(bytes([int(piece[1:-1], 16)]))
        elif model.is_control(i) or model.is_unknown(i) or any("A" <= c <= "Z" for c in piece):
            out.append(None)
        else:
            out.append(piece.encode())
    return out


class Lattice:
    """The pieces with their log10 probabilities, and the forward pass over words."""

    def __init__(self, pieces: list[bytes], scores: np.ndarray):
        prefixes: dict[int, float] = {}
        with np.errstate(over="ignore"):
            for piece, score in zip(pieces, scores.tolist()):
                codes = w._BYTE[np.frombuffer(piece, np.uint8)] * w._PLACE[:len(piece)]
                keys = np.cumsum(codes, dtype=np.uint64).tolist()
                for key in keys[:-1]:
                    prefixes.setdefault(key, -np.inf)
                prefixes[keys[-1]] = np.logaddexp(prefixes.get(keys[-1], -np.inf), score)
        self.keys = np.array(sorted(prefixes), np.uint64)
        self.scores = np.array([prefixes[k] for k in self.keys.tolist()])
        self.first = np.searchsorted(self.keys >> np.uint64(64 - _TABLE_BITS), np.arange((1 << _TABLE_BITS) + 1)
                                     ).astype(np.int32)

    def _find(self, keys: np.ndarray) -> np.ndarray:
        """Index of each key, or -1.  Keys that share their upper bits are few."""
        top = (keys >> np.uint64(64 - _TABLE_BITS)).astype(np.int64)
        at, last = self.first[top], self.first[top + 1]
        found = np.full(len(keys), -1)
        open_ = np.flatnonzero(at < last)
        while len(open_):
            same = self.keys[at[open_]] == keys[open_]
            found[open_[same]] = at[open_[same]]
            at[open_] += 1
            open_ = open_[~same & (at[open_] < last[open_])]
        return found

    def log_probability(self, data: np.ndarray, begins: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Natural logarithm of the probability of each word ``data[begin:end]``, summed over all
        segmentations."""
        if not len(begins):
            return np.zeros(0)
        mark = np.frombuffer(WORD_MARK.encode(), np.uint8)
        lengths = ends - begins + len(mark)
        # Bytes of all words in one array, each with one more place for its end.
        bounds = np.concatenate([[0], np.cumsum(lengths + 1)])
        offset = np.arange(bounds[-1]) - np.repeat(bounds[:-1], lengths + 1)
        source = np.repeat(begins, lengths + 1) + offset - len(mark)
        codes = data[np.clip(source, 0, max(len(data) - 1, 0))]
        for i, byte in enumerate(mark):
            codes[bounds[:-1] + i] = byte
        left = np.repeat(lengths, lengths + 1) - offset

        edges = []
        at = np.flatnonzero(left > 0)
        keys = np.zeros(len(at), np.uint64)
        size = 0
        while len(at):
            keys = keys + w._BYTE[codes[at + size]] * w._PLACE[size]
            size += 1
            found = self._find(keys)
            score = self.scores[found]
            whole = (found >= 0) & (score > -np.inf)
            edges.append((at[whole], np.full(whole.sum(), size), score[whole]))
            more = (found >= 0) & (left[at] > size)
            at, keys = at[more], keys[more]
        start, size, score = (np.concatenate(x) for x in zip(*edges))
        # Sorting small whole numbers takes linear time, and few words have more than 255 bytes.
        order = np.argsort(offset[start].astype(np.min_scalar_type(lengths.max())), kind="stable")
        start, size, score = start[order], size[order], score[order]
        steps = np.searchsorted(offset[start], np.arange(lengths.max(initial=0) + 1))

        # Edges from one place in each word lead to different places, so they're taken together.
        forward = np.full(bounds[-1], -np.inf)
        forward[bounds[:-1]] = 0.0
        for a, b in zip(steps[:-1], steps[1:]):
            to = start[a:b] + size[a:b]
            forward[to] = np.logaddexp(forward[to], forward[start[a:b]] + score[a:b])
        return forward[bounds[1:] - 1]


class Vocabulary(NamedTuple):
    """What the training documents say about words: the counts table, and totals with the end of
    each document counted as a token."""

    words: DataFrame  # word (64-bit hash), n
    tokens: int
    distinct: int
    documents: int


def held_out(doc_id: str = "doc_id") -> Column:
    """One document in seven, by a checksum of its id, is kept out of training."""
    return F.crc32(F.coalesce(F.col(doc_id).cast("string"), F.lit(""))) % 7 == 2


def count_words(docs: DataFrame) -> Vocabulary:
    """Count the words of ``text``."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys, counts, size = [], [], 0
        for batch in batches:
            for part in w.slices(batch):
                k, n = np.unique(w.hash_words(part["text"]).hashes, return_counts=True)
                keys.append(k)
                counts.append(n)
                size += len(k)
                if size >= _MERGED_WORDS:
                    yield _merged_counts(keys, counts)
                    keys, counts, size = [], [], 0
        if keys:
            yield _merged_counts(keys, counts)

    spark = docs.sparkSession
    counted = materialise(spark, docs.select("text").mapInArrow(count, "word bigint, n bigint")
                          .groupBy("word").agg(F.sum("n").alias("n")), "word-counts")
    total = counted.agg(F.coalesce(F.sum("n"), F.lit(0)).alias("n"), F.count("*").alias("distinct")).first()
    documents = docs.count()
    return Vocabulary(counted, total["n"] + documents, total["distinct"] + (documents > 0), documents)


def _merged_counts(keys: list[np.ndarray], counts: list[np.ndarray]) -> pa.RecordBatch:
    words, where = np.unique(np.concatenate(keys), return_inverse=True)
    totals = np.bincount(where, np.concatenate(counts)).astype(np.int64)
    return pa.record_batch([pa.array(words.view(np.int64)), pa.array(totals)], ["word", "n"])


def _places(known: np.ndarray, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where each of ``hashes`` is in ``known`` or belongs, and which are new; both are sorted."""
    at = np.searchsorted(known, hashes)
    new = np.ones(len(hashes), bool)
    inside = at < len(known)
    new[inside] = known[at[inside]] != hashes[inside]
    return at, new


class _PieceUses:
    """How often texts use each piece.  Words are counted before they are split into pieces, so those that
    come again in the texts of a task are split once."""

    def __init__(self, model: sentencepiece.SentencePieceProcessor):
        self.model, self.pieces = model, np.zeros(model.get_piece_size(), np.int64)
        self._forget()

    def _forget(self) -> None:
        self.words, self.counts, self.texts = np.zeros(0, np.uint64), np.zeros(0, np.int64), np.zeros(0, object)

    def add(self, found: w.Words) -> None:
        hashes, first, n = np.unique(found.hashes, return_index=True, return_counts=True)
        at, new = _places(self.words, hashes)
        self.counts[at[~new]] += n[~new]
        data = found.data.tobytes().lower()
        texts = np.array([data[a:b].decode() for a, b in zip(found.begins[first[new]].tolist(),
                                                             found.ends[first[new]].tolist())], object)
        self.words = np.insert(self.words, at[new], hashes[new])
        self.counts = np.insert(self.counts, at[new], n[new])
        self.texts = np.insert(self.texts, at[new], texts)
        if len(self.words) >= _COUNTED_WORDS:
            self._split()

    def _split(self) -> None:
        for i in range(0, len(self.texts), _SPLIT_WORDS):
            split = self.model.encode(self.texts[i:i + _SPLIT_WORDS].tolist(), num_threads=1)
            weights = np.repeat(self.counts[i:i + _SPLIT_WORDS], [len(p) for p in split])
            used = np.fromiter((piece for p in split for piece in p), np.int64, len(weights))
            self.pieces += np.bincount(used, weights, len(self.pieces)).astype(np.int64)
        self._forget()

    def total(self) -> np.ndarray:
        self._split()
        return self.pieces


def train_lattice(docs: DataFrame, model_file: str) -> tuple[Lattice, float]:
    """Piece probabilities from how often the vocabulary's own segmentation of the texts uses each
    piece, plus one; also the natural log probability of a text's end."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        uses = _PieceUses(_processor(model_file))
        for batch in batches:
            for part in w.slices(batch):
                uses.add(w.hash_words(part["text"]))
        total = uses.total()
        yield pa.record_batch([pa.array(np.arange(len(total))), pa.array(total)], ["piece", "n"])

    totals = docs.select("text").mapInArrow(count, "piece bigint, n bigint").groupBy("piece").agg(F.sum("n").alias("n"))
    pieces = _piece_bytes(model_file)
    counts = np.ones(len(pieces))
    for row in totals.collect():  # one row per piece of the vocabulary
        counts[row["piece"]] += row["n"]
    usable = [i for i, p in enumerate(pieces) if p]
    ends = docs.count() + 1
    whole = counts[usable].sum() + ends
    return Lattice([pieces[i] for i in usable], np.log(counts[usable] / whole)), float(np.log(ends / whole))


def score_documents(docs: DataFrame, model_file: str) -> DataFrame:
    """Learn from the documents that aren't held out and score all of them.

    Returns, for every row of ``docs``: ``doc_id``, ``held_out``, ``n_tokens`` (words and the end),
    ``n_known`` (those seen in training), ``train_tokens``, ``base_score`` (log10 probability by
    word counts plus one) and ``score`` (by the subword lattice).  A null text counts as empty.
    ``model_file`` is a sentencepiece model at the same path on every node."""
    spark = docs.sparkSession
    rows = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"), held_out().alias("held_out"))
    training = rows.where(~F.col("held_out"))
    vocabulary = count_words(training)
    lattice, end_score = train_lattice(training, model_file)
    frequent = (vocabulary.words.where(F.col("n") >= max(1, vocabulary.tokens * FREQUENT_SHARE))
                .orderBy("word").toArrow())
    known, known_counts = (frequent[c].to_numpy() for c in ("word", "n"))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scored = _WordScores(lattice)
        for batch in batches:
            for part in w.slices(batch):
                yield _score_part(part, scored, end_score, known, known_counts)

    id_type = docs.schema["doc_id"].dataType.simpleString()
    scored = materialise(spark, rows.withColumn("row", F.monotonically_increasing_id()).mapInArrow(
        score, f"row bigint, doc_id {id_type}, held_out boolean, n_tokens bigint, n_known bigint, "
               "known_score double, score double, rare array<bigint>"), "lattice-scores")
    rare = (scored.select("row", F.explode("rare").alias("word")).join(vocabulary.words, "word")
            .groupBy("row").agg(F.count("*").alias("rare_known"), F.sum(F.log10(F.col("n") + 1)).alias("rare_score")))
    end = vocabulary.documents
    scale = float(np.log10(vocabulary.tokens + vocabulary.distinct + 1))
    return scored.drop("rare").join(rare, "row", "left").select(
        "doc_id", "held_out", "n_tokens",
        (F.col("n_known") + F.coalesce("rare_known", F.lit(0)) + int(end > 0)).cast("long").alias("n_known"),
        F.lit(vocabulary.tokens).cast("long").alias("train_tokens"),
        (F.col("known_score") + F.coalesce("rare_score", F.lit(0.0)) + float(np.log10(end + 1))
         - F.col("n_tokens") * scale).alias("base_score"), "score")


class _WordScores:
    """Log10 probabilities by the lattice, computed once for words that come again in the texts of a task."""

    def __init__(self, lattice: Lattice):
        self.lattice = lattice
        self.words, self.scores = np.zeros(0, np.uint64), np.zeros(0)

    def of(self, hashes: np.ndarray, first: np.ndarray, found: w.Words) -> np.ndarray:
        """Scores of distinct words in ascending order of their ``hashes``; ``first`` says where each is in
        ``found``."""
        at, new = _places(self.words, hashes)
        scores = np.empty(len(hashes))
        scores[~new] = self.scores[at[~new]]
        scores[new] = self.lattice.log_probability(found.data, found.begins[first[new]], found.ends[first[new]]) / np.log(10)
        if len(self.words) + new.sum() > _SCORED_WORDS:  # begin again with the latest words
            self.words, self.scores = hashes, scores
        else:
            self.words = np.insert(self.words, at[new], hashes[new])
            self.scores = np.insert(self.scores, at[new], scores[new])
        return scores


def _score_part(part: pa.RecordBatch, scored: _WordScores, end_score: float, known: np.ndarray,
                known_counts: np.ndarray) -> pa.RecordBatch:
    """Lattice scores and the sums over frequent words of each text; the rest of the words by hash."""
    found = w.hash_words(part["text"])
    hashes, first, where = np.unique(found.hashes, return_index=True, return_inverse=True)
    by_word = scored.of(hashes, first, found)
    keys = hashes.view(np.int64)
    at = np.minimum(np.searchsorted(known, keys), max(len(known) - 1, 0))
    frequent = known[at] == keys if len(known) else np.zeros(len(keys), bool)
    counts = np.where(frequent, known_counts[at] if len(known) else 0, 0)
    doc = np.repeat(np.arange(part.num_rows), found.counts())

    def per_doc(values: np.ndarray) -> np.ndarray:
        return np.bincount(doc, values[where], part.num_rows)

    other = ~frequent[where]
    ends = np.concatenate([[0], np.cumsum(np.bincount(doc[other], minlength=part.num_rows))])
    rare = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(keys[where][other]))
    return pa.record_batch([
        part["row"], part["doc_id"], part["held_out"], pa.array(found.counts() + 1),
        pa.array(per_doc(frequent).astype(np.int64)), pa.array(per_doc(np.log10(counts + 1.0))),
        pa.array(per_doc(by_word) + end_score / np.log(10)), rare],
        ["row", "doc_id", "held_out", "n_tokens", "n_known", "known_score", "score", "rare"])
