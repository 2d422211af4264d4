"""Vector search, word search and the prefix trie against brute-force versions on small tables with
nulls, ties, repeated rows and clashing column names."""

from __future__ import annotations

import hashlib
import math
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from larkspur.llm import lexical_search, vector_search
from larkspur.llm.list_ranking import sums_to_end
from larkspur.llm.prefix_trie import prefix_trie

# --- vectors ---------------------------------------------------------------------------------------

VECTORS = "vec_id bigint, embedding array<float>, score double, id string"


def _exact(vectors: dict[int, np.ndarray], query: int, k: int) -> list[tuple[int, float]]:
    scored = [(-float(v @ vectors[query]), i) for i, v in vectors.items() if i != query]
    return [(i, -s) for s, i in sorted(scored)[:k]]


def test_vector_search_finds_most_true_neighbours_of_vectors_of_any_length(spark):
    rng = np.random.default_rng(3)
    centres = rng.normal(size=(40, 24))
    points = centres[rng.integers(0, 40, 3000)] + rng.normal(size=(3000, 24)) * 0.4
    points = (points * rng.uniform(0.5, 2, (3000, 1))).astype(np.float32)
    vectors = {i: p.astype(float) for i, p in enumerate(points)}
    df = spark.createDataFrame([(i, p.tolist(), 0.0, "x") for i, p in enumerate(points)], VECTORS)
    found = defaultdict(list)
    for r in vector_search.nearest_neighbours(df, df.where("vec_id % 20 = 0"), 10).orderBy("query_id", "rank").collect():
        found[r["query_id"]].append((r["rank"], r["vec_id"], r["score"]))
    assert sorted(found) == list(range(0, 3000, 20))
    hits = 0
    for query, rows in found.items():
        assert [r[0] for r in rows] == list(range(1, 11))
        assert all(math.isclose(s, vectors[i] @ vectors[query], rel_tol=1e-12, abs_tol=1e-12) for _, i, s in rows)
        hits += len({i for _, i, _ in rows} & {i for i, _ in _exact(vectors, query, 10)})
    assert hits >= 0.9 * 10 * len(found)


def test_vector_search_with_copies_ties_and_unusable_rows(spark):
    nan, inf = float("nan"), float("inf")
    rows = [(i, [1.0, 0.0]) for i in range(50, 0, -1)]                      # copies of one vector
    rows += [(100, [0.0, 1.0]), (101, [0.5, 0.5]), (102, [0.5]), (102, [0.5])]  # shorter, and repeated
    rows += [(200, None), (201, []), (202, [0.0, 0.0]), (203, [nan, 1.0]), (204, [inf, 1.0]), (205, [None, 1.0]), (None, [1.0, 1.0])]
    df = spark.createDataFrame([(i, v, 9.0, "x") for i, v in rows], VECTORS)
    asked = df.where("vec_id in (5, 100, 202)")
    got = defaultdict(list)
    for r in vector_search.nearest_neighbours(df, asked, 4).orderBy("query_id", "rank").collect():
        got[r["query_id"]].append((r["vec_id"], r["score"]))
    assert got == {5: [(1, 1.0), (2, 1.0), (3, 1.0), (4, 1.0)], 100: [(101, 0.5), (1, 0.0), (2, 0.0), (3, 0.0)]}
    assert vector_search.nearest_neighbours(df.limit(0), asked).count() == 0
    assert vector_search.nearest_neighbours(df, asked.limit(0)).count() == 0
    few = df.where("vec_id in (100, 101)")
    assert [tuple(r) for r in vector_search.nearest_neighbours(few, few).orderBy("query_id").collect()] == [
        (100, 1, 101, 0.5), (101, 1, 100, 0.5)]


# --- words -------------------------------------------------------------------------------------------

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
LOWER = {i: i + 32 for i in range(65, 91)}


def _ranked(docs: list[tuple], items: list[tuple], k: int) -> set[tuple]:
    held = [(i, Counter(w.translate(LOWER) for w in TERM.findall(t or ""))) for i, t in docs]
    held = [(i, c) for i, c in held if c]
    n, total = len(held), sum(sum(c.values()) for _, c in held)
    holders = Counter(word for _, c in held for word in c)
    out = set()
    for item, text in items:
        scores = []
        for doc, counts in held:
            m = 75 + 25 * sum(counts.values()) * n // total
            score = 0
            for word in TERM.findall(text or ""):
                word = word.translate(LOWER)
                if t := counts[word]:
                    weight = math.floor(1000 * math.log((2 * n + 2) / (2 * holders[word] + 1)))
                    score += weight * (10**9 * t // (1000 * t + 12 * m))
            if score and doc is not None:
                scores.append((-score, doc))
        out |= {(item, rank, doc, -s) for rank, (s, doc) in enumerate(sorted(scores)[:k], 1)}
    return out


def test_word_search_equals_scoring_every_document(spark):
    rng = np.random.default_rng(5)
    # Made-up words for the test, few of them common.
    words = ["".join(rng.choice(list("abcdeé"), 4)) for _ in range(400)]

    def text(n: int) -> str:
        return " ".join(words[min(int(rng.exponential(40)), 399)] for _ in range(n))

    docs = [(i, text(int(rng.integers(1, 120)))) for i in range(400)]
    docs += [(500 + i, docs[7][1]) for i in range(30)] + [(600, None), (601, ""), (602, "?!"), (None, docs[3][1]),
                                                          (603, text(20_000)), (603, docs[7][1].upper())]
    items = [(i, docs[i * 9][1]) for i in range(12)] + [(50, docs[7][1]), (50, docs[7][1]), (51, None), (52, "zzzz"),
                                                         (None, "É " + docs[8][1]), (53, "abcd " * 3)]
    df = spark.createDataFrame([(i, t, 5) for i, t in docs], "doc_id bigint, text string, score int")
    asked = spark.createDataFrame([(i, t, "x") for i, t in items], "item_id bigint, text string, doc_id string")
    got = [tuple(r) for r in lexical_search.rank_documents(df, asked, 5).collect()]
    assert len(got) == len(set(got)) and set(got) == _ranked(docs, items, 5)
    assert lexical_search.rank_documents(df.limit(0), asked).count() == 0
    assert lexical_search.rank_documents(df, asked.limit(0)).count() == 0


# --- trie --------------------------------------------------------------------------------------------

def test_sums_to_the_end_of_lists_in_any_order(spark):
    order = np.random.default_rng(2).permutation(3000).tolist()
    rows = [(a, b, a % 7, 1) for a, b in zip(order[:2000], order[1:2000] + [None])]
    rows += [(a, b, a % 7, 1) for a, b in zip(order[2000:], order[2001:] + [None])]
    got = {r["at"]: (r["x"], r["n"]) for r in sums_to_end(
        spark.createDataFrame(rows, "at bigint, next bigint, x bigint, n bigint"), ["x", "n"]).collect()}
    for part in (order[:2000], order[2000:]):
        total = 0
        for n, a in enumerate(reversed(part), 1):
            total += a % 7
            assert got[a] == (total, n)


def _trie(talks: dict[int, list[tuple[str, str]]]) -> set[tuple]:
    members, ends = defaultdict(list), defaultdict(list)
    for conv in sorted(talks):
        for d in range(len(talks[conv]) + 1):
            members[tuple(talks[conv][:d])].append(conv)
        ends[tuple(talks[conv])].append(conv)
    out = set()
    for node, convs in members.items():
        below = [m for m in members if m[:len(node)] == node]
        parents = {m[:-1] for m in members if m}
        out.add((convs[0], len(node), members[node[:-1]][0] if node else None, len(convs),
                 sum(len(m) == len(node) + 1 for m in below), sum(m not in parents for m in below),
                 sum((len(members[m]) - 1) * len(m[-1][1].encode()) for m in below if m),
                 hashlib.sha256(",".join(map(str, ends[node])).encode()).hexdigest()))
    return out


@pytest.mark.parametrize("hot", [False, True])
def test_prefix_trie_equals_brute_force(spark, hot):
    rng = np.random.default_rng(11)
    # Made-up turns: few different ones, so that many conversations begin alike.
    talks = {int(c): [("user" if i % 2 == 0 else "assistant", "é" * int(rng.integers(0, 3)))
                      for i in range(int(rng.integers(0, 7)))] for c in rng.choice(9000, 150, replace=False)}
    if hot:
        talks |= {10_000 + i: [("system", "same"), ("user", f"question {i}")] for i in range(200)}
        talks |= {20_000 + i: [("system", "same"), ("user", "one"), ("assistant", "two")] for i in range(100)}
        talks[30_000] = [("user", f"{i}") for i in range(300)]
    rows = [(c, i, r or None, t or None, 1) for c, turns in talks.items() for i, (r, t) in enumerate(turns)]
    turns = spark.createDataFrame(rows, "conv_id bigint, turn int, role string, text string, depth int")
    ids = spark.createDataFrame([(c,) for c in talks], "conv_id bigint")
    got = [tuple(r) for r in prefix_trie(turns.repartition(5), ids).collect()]
    assert len(got) == len(set(got)) and set(got) == _trie(talks)


def test_prefix_trie_of_odd_rows(spark):
    schema = "conv_id bigint, turn int, role string, text string"
    rows = [(1, None, None, "a"), (1, 0, "", None), (1, 0, "", ""), (None, 0, "user", "x"), (2, 3, "", "a")]
    df = spark.createDataFrame(rows, schema)
    assert {tuple(r) for r in prefix_trie(df).collect()} == _trie({1: [("", "a"), ("", ""), ("", "")], 2: [("", "a")]})
    assert prefix_trie(df.limit(0)).count() == 0
    alone = prefix_trie(df.limit(0), spark.createDataFrame([(4,), (4,)], "conv_id bigint")).select(
        "conv_id", "depth", "n_convs", "n_leaves", F.col("parent_conv_id").isNull()).collect()
    assert [tuple(r) for r in alone] == [(4, 0, 1, 1, True)]
