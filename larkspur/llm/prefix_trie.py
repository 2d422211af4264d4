"""Trie of the beginnings that conversations share, with sums over its subtrees from an Euler tour.

The tour walks around the trie: it enters a node, walks around each of its children and leaves the
node again.  Every step of it only knows the next one.  Ranking this list gives sums from every step to
the end; what lies between entering and leaving a node is its subtree."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from larkspur.llm.expressions import materialise
from larkspur.llm.list_ranking import sums_to_end

_KEY = ["depth", "key", "key2"]
_NEAR = ["near1", "near2", "near3"]  # prefixes by which nodes are kept close to their relatives


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """One row per distinct sequence of first turns (role and text), from the empty one at the root.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``; ``conversations`` may name further
    ``conv_id`` without turns.  Columns of the result: ``conv_id``, the smallest conversation that begins
    so; ``depth``, the number of turns; ``parent_conv_id`` of the node with one turn less (null at the
    root); ``n_convs`` that begin so and ``n_children``; over the subtree ``n_leaves``, its nodes without
    children, and ``saved_tokens``, the bytes of text that need no second computation when the common
    beginnings are computed once; ``ends_sha256`` over the ids of the conversations that end here.

    Turns are ordered by ``turn``, nulls first; equal ones in an order that depends only on role and
    text.  A null role or text counts as empty, repeated rows are turns of their own, and other
    columns are ignored.  Rows without a ``conv_id`` are left out.  Without conversations there are no
    nodes, not even a root."""
    spark = turns.sparkSession
    steps = materialise(spark, _prefixes(turns), "prefix-steps")
    ids = steps.select("conv_id")
    if conversations is not None:
        ids = ids.union(conversations.select(F.col("conv_id").cast("long")).where("conv_id is not null"))
    zero = F.lit(0).cast("long")
    roots = ids.distinct().select("conv_id", F.lit(0).alias("depth"), zero.alias("key"), zero.alias("key2"))
    members = steps.unionByName(roots, allowMissingColumns=True)
    nodes = materialise(spark, members.groupBy(*_KEY).agg(
        F.min("conv_id").alias("conv_id"), F.count("*").alias("n_convs"),
        *[F.min(c).alias(c) for c in ("above", "above2", "bytes", *_NEAR)])
        .repartitionByRange(*_NEAR, "conv_id", "depth").sortWithinPartitions(*_NEAR, "conv_id", "depth")
        .withColumn("node", F.monotonically_increasing_id()), "prefix-nodes")

    tree = materialise(spark, _with_relatives(nodes), "prefix-tree")
    enter, leave = F.col("node") * 2, F.col("node") * 2 + 1
    entering = tree.select(
        enter.alias("at"), F.coalesce(F.col("first_child") * 2, leave).alias("next"),
        F.col("first_child").isNull().cast("long").alias("leaves"),
        F.coalesce((F.col("n_convs") - 1) * F.col("bytes"), zero).alias("saved"))
    leaving = tree.select(leave.alias("at"), F.coalesce(F.col("next_sibling") * 2, F.col("parent") * 2 + 1).alias("next"),
                          zero.alias("leaves"), zero.alias("saved"))
    sums = sums_to_end(entering.union(leaving), ["leaves", "saved"])
    left = F.col("at") % 2 == 1
    subtrees = sums.groupBy(F.shiftright("at", 1).alias("node")).agg(*[
        F.sum(F.when(left, -F.col(c)).otherwise(F.col(c))).alias(c) for c in ("leaves", "saved")])

    last = steps.where("is_last").select("conv_id", *_KEY)
    ends = last.union(roots.join(last, "conv_id", "left_anti"))
    return (tree.join(subtrees, "node").join(_digests(ends), _KEY, "left")
            .select("conv_id", F.col("depth").cast("long").alias("depth"), "parent_conv_id", "n_convs",
                    F.coalesce("n_children", zero).alias("n_children"), F.col("leaves").alias("n_leaves"),
                    F.col("saved").alias("saved_tokens"),
                    F.coalesce("ends_sha256", F.sha2(F.lit(""), 256)).alias("ends_sha256")))


def _prefixes(turns: DataFrame) -> DataFrame:
    """For every turn, the ``key`` of all turns up to it and ``above`` of those before it.

    A key combines hashes of turns with their places, so texts are hashed once and not moved.  Two
    independent keys of 64 bits each tell prefixes apart."""
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    said = turns.where(F.col("conv_id").isNotNull()).select(
        F.col("conv_id").cast("long").alias("conv_id"), "turn", F.octet_length(text).cast("long").alias("bytes"),
        F.xxhash64(role, text).alias("a"), F.xxhash64(F.lit(1), text, role).alias("b"))
    order = Window.partitionBy("conv_id").orderBy(F.col("turn").asc_nulls_first(), "a", "b")
    so_far = order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    placed = (said.withColumn("depth", F.row_number().over(order)).withColumn("is_last", F.lead("a").over(order).isNull())
              .withColumns({"a": F.xxhash64("depth", "a", "b"), "b": F.xxhash64("b", "depth", "a")})
              .withColumns({"key": F.bit_xor("a").over(so_far), "key2": F.bit_xor("b").over(so_far)}))
    near = {name: F.max(F.when(F.col("depth") == i + 1, F.col("key"))).over(so_far) for i, name in enumerate(_NEAR)}
    return placed.withColumns(near).select(
        "conv_id", *_KEY, F.col("key").bitwiseXOR(F.col("a")).alias("above"),
        F.col("key2").bitwiseXOR(F.col("b")).alias("above2"), "bytes", "is_last", *_NEAR)


def _with_relatives(nodes: DataFrame) -> DataFrame:
    """Nodes with their ``parent``, ``first_child``, ``next_sibling`` and ``n_children``.

    Siblings are ordered by node number.  Those of one partition (the upper bits of the number) form a
    group, so that the children of a node with very many are linked in several tasks."""
    family = ["above_depth", "above", "above2"]
    group = [*family, "part"]
    children = nodes.where("depth > 0").select(
        (F.col("depth") - 1).alias("above_depth"), "above", "above2", F.shiftright("node", 33).alias("part"), "node")
    groups = (children.groupBy(*group).agg(F.min("node").alias("first"), F.count("*").alias("n"))
              .withColumn("after", F.lead("first").over(Window.partitionBy(*family).orderBy("part"))))
    parents = nodes.select(F.col("depth").alias("above_depth"), F.col("key").alias("above"), F.col("key2").alias("above2"),
                           F.col("node").alias("parent"), F.col("conv_id").alias("parent_conv_id"))
    groups = materialise(nodes.sparkSession, groups.join(parents, family), "prefix-siblings")
    across = (children.withColumn("beside", F.lead("node").over(Window.partitionBy(*group).orderBy("node")))
              .join(groups, group).select("node", "parent", "parent_conv_id", F.coalesce("beside", "after").alias("next_sibling")))
    down = groups.groupBy(F.col("parent").alias("node")).agg(F.min("first").alias("first_child"), F.sum("n").alias("n_children"))
    return (nodes.select("node", *_KEY, "conv_id", "n_convs", "bytes")
            .join(across, "node", "left").join(down, "node", "left"))


def _digests(ends: DataFrame) -> DataFrame:
    """SHA-256 over the ascending ids, comma-joined, of the conversations that end at a node.  The ids
    stream through the hash, so their number is not bounded by memory."""
    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        node, state = None, None
        for batch in batches:
            keys = np.stack([np.asarray(batch[c]).astype(np.int64) for c in _KEY], axis=1)
            cuts = [0, *(np.flatnonzero((np.diff(keys, axis=0) != 0).any(axis=1)) + 1), len(keys)]
            ids, done = batch["conv_id"].to_pylist(), []
            for begin, end in zip(cuts, cuts[1:]):
                if begin == end:
                    continue
                text = ",".join(map(str, ids[begin:end])).encode()
                if (now := tuple(keys[begin].tolist())) == node:
                    state.update(b"," + text)
                    continue
                if state:
                    done.append((*node, state.hexdigest()))
                node, state = now, hashlib.sha256(text)
            yield _digest_rows(done)
        if state:
            yield _digest_rows([(*node, state.hexdigest())])

    return (ends.repartition(*_KEY).sortWithinPartitions(*_KEY, "conv_id")
            .mapInArrow(digest, "depth int, key bigint, key2 bigint, ends_sha256 string"))


def _digest_rows(rows: list[tuple]) -> pa.RecordBatch:
    types = [pa.int32(), pa.int64(), pa.int64(), pa.string()]
    return pa.record_batch([pa.array([r[i] for r in rows], t) for i, t in enumerate(types)], [*_KEY, "ends_sha256"])
