"""Token ids of documents in compressed files that can be searched without unpacking them.

The documents are sorted by id over all partitions.  Each partition becomes a Parquet file whose
rows are segments of about a million tokens: a wavelet matrix of the ids, with the documents in it
and where they end.  Readers get single tokens, counts and positions from the bit planes."""

from __future__ import annotations

import codecs
import re
import string
import zlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from larkspur.llm.wavelet import WaveletMatrix

SEGMENT_TOKENS = 1_000_000
SEGMENT_SCHEMA = ("shard int, segment int, n_tokens bigint, doc_ids array<bigint>, doc_ends array<bigint>, "
                  "zeros array<bigint>, planes array<binary>, ranks array<binary>")


def _cut_values(other: int) -> bytes:
    """A value per byte: white space 2, punctuation 1, letters and digits 0 (all of ASCII)."""
    kinds = {string.whitespace: 2, string.punctuation: 1, string.ascii_letters + string.digits: 0}
    return bytes(next((value for kind, value in kinds.items() if chr(b) in kind), other) for b in range(256))


# Texts are cut before a byte whose value is above that of the byte ahead of it.
_HERE, _AHEAD = _cut_values(0), _cut_values(1)
# The letters that stand for bytes in a byte-level vocabulary: visible ones for themselves.
_VISIBLE = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
_LETTERS = "".join(chr(b if b in _VISIBLE else 256 + sum(c not in _VISIBLE for c in range(b))) for b in range(256))
# One white space, then letters only (Latin ones, as the tokenizer may not know the latest of others).
_PLAIN = re.compile("[ \n][A-Za-z\u00c0-\u00d6\u00d8-\u00f6\u00f8-\u024f]+")
# Words remembered per Python worker: bounds its memory to a few hundred MB.
_REMEMBERED = 1_000_000
_JOINED = 256
_TOGETHER = 16_000_000  # bytes of texts: the more, the fewer words are looked up


def _cuts(data: bytes, ends: np.ndarray) -> np.ndarray:
    """Where words begin in joined texts: at ``ends`` of texts, before white space, and before
    punctuation that follows a letter or digit (all of ASCII)."""
    begins = np.zeros(len(data) + 1, bool)
    np.greater(np.frombuffer(data.translate(_HERE), np.uint8)[1:],
               np.frombuffer(data.translate(_AHEAD), np.uint8)[:-1], out=begins[1:-1])
    begins[ends] = True
    return np.flatnonzero(begins)


def _distinct(data: bytes, cuts: np.ndarray) -> tuple[np.ndarray, list[str]]:
    """For each word its number in the list of distinct words, and that list."""
    words = pa.Array.from_buffers(pa.large_string(), len(cuts) - 1, [None, pa.py_buffer(cuts), pa.py_buffer(data)])
    coded = words.dictionary_encode()
    return coded.indices.to_numpy(), coded.dictionary.to_numpy(zero_copy_only=False).tolist()


class WordEncoder:
    """Encodes texts with a byte-level BPE tokenizer, every distinct word only once.

    Such a tokenizer takes runs of letters, digits and punctuation apart before it merges anything,
    each with the space ahead of it, so a text's ids are those of its words."""

    def __init__(self, tokenizer_file: str):
        from tokenizers import Tokenizer
        self.tokenizer = Tokenizer.from_file(tokenizer_file)
        self.tokenizer.encode_special_tokens = True  # their strings in a text are ordinary text
        self.model = self.tokenizer.model
        vocabulary = self.tokenizer.get_vocab()
        self.opens = np.zeros(max(vocabulary.values()) + 1, bool)  # tokens that begin with white space
        white = _LETTERS[ord(" ")], _LETTERS[ord("\n")]
        self.opens[[i for token, i in vocabulary.items() if token.startswith(white)]] = True
        self.known: dict[str, bytes] = {}

    def encode(self, texts: list[str]) -> list[bytes]:
        """Ids of each text as little-endian unsigned 32-bit integers."""
        if len(self.known) > _REMEMBERED:
            self.known.clear()
        parts = [text.encode() for text in texts]
        data, ends = b"".join(parts), np.cumsum([0, *map(len, parts)])
        if not data:
            return parts
        cuts = _cuts(data, ends)
        numbers, words = _distinct(data, cuts)
        found = list(map(self.known.get, words))
        new = {word for word, ids in zip(words, found) if ids is None}
        if runs := {word for word in new if word[-1:].isspace()}:
            # White space outside ASCII may go on after a cut: only the end of a text ends such a word.
            open_ended = np.array([word in runs for word in words])[numbers]
            joined = np.union1d(cuts[np.append(True, ~open_ended)], ends)
            if len(joined) < len(cuts):
                cuts = joined
                numbers, words = _distinct(data, cuts)
                found = list(map(self.known.get, words))
                new = {word for word, ids in zip(words, found) if ids is None}
                runs = {word for word in new if word[-1:].isspace()}
        self._learn(new)
        found = [self.known[word] if ids is None else ids for word, ids in zip(words, found)]
        packed = pa.array(found, pa.large_binary()).take(pa.array(numbers))
        for run in runs:  # not remembered, so that words like it are noticed again
            del self.known[run]
        _, offsets, ids = packed.buffers()
        at = np.frombuffer(offsets, np.int64)[np.searchsorted(cuts, ends)].tolist()
        view = memoryview(ids)
        return [view[a:b].tobytes() for a, b in zip(at, at[1:])]

    def _learn(self, words: set[str]) -> None:
        """Plain words go to the merges directly and many at once: no token spans two of them, and
        each token that begins with white space is the first of a word."""
        plain = [word for word in words if _PLAIN.fullmatch(word)]
        for i in range(0, len(plain), _JOINED):
            group = plain[i:i + _JOINED]
            letters, _ = codecs.charmap_decode("".join(group).encode(), "strict", _LETTERS)
            ids = np.array([token.id for token in self.model.tokenize(letters)], "<u4")
            packed = ids.tobytes()
            begins = (np.flatnonzero(self.opens[ids]) * 4).tolist()
            self.known.update(zip(group, map(packed.__getitem__, map(slice, begins, begins[1:] + [len(packed)])), strict=True))
        others = list(words.difference(plain))
        for word, found in zip(others, self.tokenizer.encode_batch_fast(others, add_special_tokens=False)):
            self.known[word] = np.array(found.ids, "<u4").tobytes()


@lru_cache(maxsize=2)
def _encoder(tokenizer_file: str) -> WordEncoder:
    return WordEncoder(tokenizer_file)


def write_token_files(docs: DataFrame, path: str, tokenizer_file: str, end_id: int) -> None:
    """Write the ids of every row's text, each followed by ``end_id``, in ascending ``doc_id``
    order (null ids first; rows with one id stay next to each other).

    A null text counts as empty.  ``tokenizer_file`` has to be at the same path on every node."""
    ordered = (docs.select(F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")).alias("text"))
               .repartitionByRange(F.col("doc_id").asc_nulls_first()).sortWithinPartitions(F.col("doc_id").asc_nulls_first())
               .select(F.spark_partition_id().alias("shard"), "doc_id", "text"))
    end = np.array([end_id], "<u4").tobytes()

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoder(tokenizer_file)
        doc_ids: list[int | None] = []
        packed: list[bytes] = []
        shard, segment, size = 0, 0, 0
        for batch in batches:
            rows = max(1, _TOGETHER * batch.num_rows // max(1, batch.nbytes))
            for at in range(0, batch.num_rows, rows):
                part = batch.slice(at, rows)
                shard = part["shard"][0].as_py()
                for doc_id, ids in zip(part["doc_id"].to_pylist(), encoder.encode(part["text"].to_pylist())):
                    doc_ids.append(doc_id)
                    packed.append(ids + end)
                    size += len(ids) // 4 + 1
                    if size >= SEGMENT_TOKENS:
                        yield _segment(shard, segment, doc_ids, packed)
                        doc_ids, packed, size, segment = [], [], 0, segment + 1
        if doc_ids:
            yield _segment(shard, segment, doc_ids, packed)

    ordered.mapInArrow(pack, SEGMENT_SCHEMA).write.option("compression", "zstd").parquet(path)


def _segment(shard: int, segment: int, doc_ids: list[int | None], packed: list[bytes]) -> pa.RecordBatch:
    tokens = WaveletMatrix.build(np.frombuffer(b"".join(packed), "<u4"))
    row = {"shard": shard, "segment": segment, "n_tokens": tokens.length, "doc_ids": doc_ids,
           "doc_ends": np.cumsum([len(p) // 4 for p in packed]).tolist(), "zeros": tokens.zeros,
           "planes": [p.tobytes() for p in tokens.planes], "ranks": [r.tobytes() for r in tokens.ranks]}
    longs = pa.list_(pa.int64())
    return pa.RecordBatch.from_pylist([row], pa.schema([
        ("shard", pa.int32()), ("segment", pa.int32()), ("n_tokens", pa.int64()), ("doc_ids", longs),
        ("doc_ends", longs), ("zeros", longs), ("planes", pa.list_(pa.binary())),
        ("ranks", pa.list_(pa.binary()))]))


def segment_tokens(row: dict) -> WaveletMatrix:
    """The searchable tokens of a segment's row."""
    return WaveletMatrix(row["n_tokens"], row["zeros"], [np.frombuffer(p, np.uint8) for p in row["planes"]],
                         [np.frombuffer(r, "<u4") for r in row["ranks"]])


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Per document of the files at ``path``: ``doc_id``, ``start`` (tokens of all documents before
    it), ``n_tokens`` and ``ids_crc32`` over its little-endian 32-bit ids."""
    segments = spark.read.schema(SEGMENT_SCHEMA).parquet(path)

    def unpack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                row = batch.slice(i, 1).to_pylist()[0]
                ids = segment_tokens(row).values()
                ends = np.array(row["doc_ends"], np.int64)
                begins = np.concatenate([[0], ends[:-1]])
                n = len(ends)
                yield pa.record_batch([
                    pa.array([row["shard"]] * n, pa.int32()), pa.array([row["segment"]] * n, pa.int32()),
                    pa.array(row["doc_ids"], pa.int64()), pa.array(begins), pa.array(ends - begins),
                    pa.array([zlib.crc32(ids[a:b]) for a, b in zip(begins, ends)], pa.int64())],
                    ["shard", "segment", "doc_id", "begin", "n_tokens", "ids_crc32"])

    docs = segments.mapInArrow(unpack, "shard int, segment int, doc_id bigint, begin bigint, "
                                       "n_tokens bigint, ids_crc32 bigint")
    # Offsets add up over the shards (one row per partition), then over the segments of each shard.
    sizes = segments.select("shard", "segment", "n_tokens")
    shards = sizes.groupBy("shard").agg(F.sum("n_tokens").alias("n")).select("shard", (
        F.sum("n").over(Window.orderBy("shard")) - F.col("n")).alias("before"))
    offsets = sizes.join(shards, "shard").select("shard", "segment", (F.col("before") + F.sum("n_tokens").over(
        Window.partitionBy("shard").orderBy("segment")) - F.col("n_tokens")).alias("offset"))
    return docs.join(offsets, ["shard", "segment"]).select(
        "doc_id", (F.col("offset") + F.col("begin")).alias("start"), "n_tokens", "ids_crc32")
