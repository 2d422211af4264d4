"""Byte-level BPE encoding and decoding of whole documents, long ones in overlapping chunks.

A short text is encoded in one go.  A long one is cut into overlapping chunks that are pre-tokenised
and encoded on their own, on any executor.  A chunk may start inside a pre-token, so its first
pieces can be wrong, but from the first boundary on that it has in common with the chunk before,
both agree: the split pattern looks ahead only.  There the chunks are stitched together."""

from __future__ import annotations

import base64
import os
from array import array
from collections.abc import Iterable, Iterator
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import regex
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# How the vocabulary's texts are split before merging.
SPLIT_PATTERN = (r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
CHUNK, OVERLAP = 32_768, 1_024
# The pattern decides a boundary by at most this many characters behind it.
_LOOK_AHEAD = 3


@lru_cache(maxsize=2)
def _ranks(path: str) -> dict[bytes, int]:
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


@lru_cache(maxsize=2)
def _encoding(path: str) -> tiktoken.Encoding:
    return tiktoken.Encoding(os.path.basename(path), pat_str=SPLIT_PATTERN,
                             mergeable_ranks=_ranks(path), special_tokens={})


@lru_cache(maxsize=2)
def _token_bytes(path: str) -> list[bytes]:
    ranks = _ranks(path)
    table = [b""] * (max(ranks.values()) + 1)
    for token, rank in ranks.items():
        table[rank] = token
    return table


class Pieces(NamedTuple):
    """The encoded pre-tokens of a stretch of text that starts at character ``start`` of its
    document: where each ends, the number of tokens up to there, and all token ids."""

    start: int
    text: str
    ends: np.ndarray
    counts: np.ndarray
    ids: np.ndarray

    def settled(self) -> np.ndarray:
        """Ends that more text behind the stretch can't move."""
        return self.ends[:-1][self.ends[:-1] <= self.start + len(self.text) - _LOOK_AHEAD]

    def between(self, begin: int, end: int) -> np.ndarray:
        """Token ids of the pieces between two boundaries."""
        first, last = np.searchsorted(self.ends, [begin, end], side="right")
        tokens = np.concatenate([[0], self.counts])
        return self.ids[tokens[first]:tokens[last]]


def encode_pieces(path: str, start: int, text: str) -> Pieces:
    encode = _encoding(path).encode_ordinary
    found = regex.findall(SPLIT_PATTERN, text)
    ids = [encode(piece) for piece in found]
    return Pieces(start, text, start + np.cumsum([len(p) for p in found], dtype="<i8"),
                  np.cumsum([len(i) for i in ids], dtype="<i8"), np.array([t for i in ids for t in i], "<u4"))


def stitch(path: str, chunks: Iterable[Pieces]) -> bytes:
    """Token ids of a document, as little-endian unsigned 32-bit integers, from its overlapping
    chunks in order.  Chunks without a common boundary (a run longer than the overlap) are joined
    and encoded again."""
    out: list[np.ndarray] = []
    current: Pieces | None = None
    begin = 0  # boundary from which the current pieces count
    waiting: list[str] = []  # text from there on that is to be encoded in one piece
    length = tried = 0
    for follower in chunks:
        if current is None:
            current = follower
            continue
        if not waiting:
            ends = current.settled()
            common = np.intersect1d(ends[ends > begin], follower.ends)
            if common.size:
                out.append(current.between(begin, int(common[0])))
                current, begin, tried = follower, int(common[0]), 0
                continue
            waiting = [current.text[begin - current.start:]]
            length = len(waiting[0])
        waiting.append(follower.text[begin + length - follower.start:])
        length += len(waiting[-1])
        if length >= 2 * tried:  # a long run is encoded each time that it has doubled, not for every chunk
            current, waiting, tried = encode_pieces(path, begin, "".join(waiting)), [], length
    if waiting:
        current = encode_pieces(path, begin, "".join(waiting))
    if current is not None and len(current.ends):
        out.append(current.between(begin, int(current.ends[-1])))
    return b"".join(ids.tobytes() for ids in out)


def encode_documents(docs: DataFrame, ranks_file: str) -> DataFrame:
    """``doc_id`` and ``ids`` (little-endian unsigned 32-bit token ids, as binary) for every row.

    ``ranks_file`` is a tiktoken rank file at the same path on every node.  Texts are encoded as
    ordinary text, without special tokens; null and empty ones have no ids."""
    text = F.coalesce("text", F.lit(""))
    rows = docs.select("doc_id", text.alias("text"))

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoding(ranks_file).encode_ordinary
        for batch in batches:
            ids = [array("I", encoder(t.as_py())).tobytes() for t in batch["text"]]
            yield pa.record_batch([batch["doc_id"], pa.array(ids, pa.binary())], ["doc_id", "ids"])

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, doc_id, t in zip(batch["row"], batch["doc_id"], batch["text"]):
                t = t.as_py()
                starts = range(0, len(t) - OVERLAP, CHUNK)
                yield pa.record_batch([
                    pa.array([row.as_py()] * len(starts), pa.int64()),
                    pa.array([doc_id.as_py()] * len(starts), batch["doc_id"].type),
                    pa.array(list(starts), pa.int64()),
                    pa.array([t[s:s + CHUNK + OVERLAP] for s in starts], pa.string())],
                    ["row", "doc_id", "start", "text"])

    def encode_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            pieces = [encode_pieces(ranks_file, s.as_py(), t.as_py())
                      for s, t in zip(batch["start"], batch["text"])]
            arrays = [pa.array([getattr(p, f).tobytes() for p in pieces], pa.binary())
                      for f in ("ends", "counts", "ids")]
            yield pa.record_batch([*batch.columns, *arrays],
                                  ["row", "doc_id", "start", "text", "ends", "counts", "ids"])

    def join(chunks: pa.Table) -> pa.Table:
        ids = stitch(ranks_file, (
            Pieces(c["start"], c["text"], np.frombuffer(c["ends"], "<i8"),
                   np.frombuffer(c["counts"], "<i8"), np.frombuffer(c["ids"], "<u4"))
            for c in chunks.sort_by("start").to_pylist()))
        return pa.table({"doc_id": chunks["doc_id"][:1], "ids": pa.array([ids], pa.binary())})

    id_type = docs.schema["doc_id"].dataType.simpleString()
    short = rows.where(F.length("text") <= CHUNK + OVERLAP).mapInArrow(encode, f"doc_id {id_type}, ids binary")
    long = (rows.where(F.length("text") > CHUNK + OVERLAP)
            .withColumn("row", F.monotonically_increasing_id())
            .mapInArrow(cut, f"row bigint, doc_id {id_type}, start bigint, text string")
            .repartition("row", "start")
            .mapInArrow(encode_chunks, f"row bigint, doc_id {id_type}, start bigint, text string, "
                                       "ends binary, counts binary, ids binary")
            .groupBy("row").applyInArrow(join, f"doc_id {id_type}, ids binary"))
    return short.unionByName(long)


def decode_documents(encoded: DataFrame, ranks_file: str) -> DataFrame:
    """Add ``decoded``: the raw bytes of each row's ``ids``, one token's after the other's."""
    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        token = _token_bytes(ranks_file).__getitem__
        for batch in batches:
            out = [b"".join(map(token, array("I", ids.as_py()))) for ids in batch["ids"]]
            yield pa.record_batch([*batch.columns, pa.array(out, pa.binary())],
                                  [*batch.schema.names, "decoded"])

    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in encoded.schema)
    return encoded.mapInArrow(decode, f"{schema}, decoded binary")
