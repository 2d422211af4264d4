"""The text operators against brute-force versions on small tables with nulls, empty and long
texts, repeated rows and clashing column names."""

from __future__ import annotations

import hashlib
import math
import os
import re
import zlib
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from larkspur.llm import (chat, chunked_bpe, decontaminate, jaccard, lattice_lm, outliers, secret_scan,
                          sharding, token_files, url_rules)
from larkspur.llm.wavelet import WaveletMatrix
from larkspur.llm.words import hash_words

SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint, shard string"
WORD = re.compile(r"[^\x20\x09-\x0D]+")


def prose(seed: int, n: int) -> str:
    """Made-up words for the test."""
    rng = np.random.default_rng(seed)
    return " ".join("".join(rng.choice(list("abcdefgh"), 5)) for _ in range(n))


@pytest.fixture(scope="module")
def texts() -> list[str | None]:
    base = prose(1, 60)
    edited = base.replace(base.split()[30], "changed")
    return [base, base, base.upper(), edited, prose(2, 3), prose(2, 3), prose(3, 2000), "", None, " \n\t ",
            prose(4, 30) + "\n" + prose(4, 30), "a " * 40, "é ü don't  stop!!\n\n x", "y" * 3000]


@pytest.fixture(scope="module")
def docs(spark, texts):
    rows = [(i, t, "en", "web", None, "x") for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def tokenizer(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def test_secrets_of_known_shape_and_random_strings(spark):
    # All of these credentials are made up for the test.
    key = "AKIA" + "B7" * 9
    odd = "q9XvT2mLr8ZpK4wN7sBd"
    text = f"é password = 'hunter22x' {key} token=abc {odd} {'ab' * 12} 123e4567-e89b-42d3-a456-426614174000"
    df = spark.createDataFrame([(1, text, 5), (2, None, 5), (None, "", 5)], "doc_id bigint, text string, n_chars bigint")
    row = secret_scan.find_secrets(df).where("doc_id = 1").first()
    spans = [s.split(":") for s in row["spans"].split(",")]
    assert [(k, text[int(a):int(b)]) for k, a, b in spans] == [
        ("assign", "password = 'hunter22x"), ("access", key), ("entropy", odd), ("hex", "ab" * 12)]
    assert (row["n_assign"], row["n_access"], row["n_hex"]) == (1, 1, 1)
    masked = {r["doc_id"]: r["text"] for r in secret_scan.mask_secrets(df).collect()}
    assert masked[1].startswith("é [secret]' [secret] token=abc [secret] [secret] 123e")
    assert masked[2] is None and masked[None] == ""


def test_random_strings_joined_to_known_shapes(spark):
    # All of these credentials are made up for the test.
    access, odd, hexed = "AKIA" + "B7" * 8, "q9XvT2mLr8ZpK4wN7sBdq3", "0a1b" * 6
    upper = "0F1E2D3C4B5A69788796A5B4"
    cases = {
        f"é {access}/{odd} x": [("access", access), ("entropy", "/" + odd)],
        f"/{odd}/{hexed}/{odd}_{access}": [("entropy", f"/{odd}/"), ("hex", hexed), ("entropy", f"/{odd}_"), ("access", access)],
        f"{access}-{upper}": [("access", access), ("entropy", "-" + upper)],
        f"{odd}-token={hexed}": [("entropy", odd + "-"), ("assign", "token=" + hexed), ("hex", hexed)],
        f"/pictures/of-the-quick/brown_fox/{hexed}/jumps_over/the-lazy-dog": [("hex", hexed)]}
    df = spark.createDataFrame(list(enumerate(cases)), "doc_id bigint, text string")
    for row in secret_scan.find_secrets(df).join(df, "doc_id").collect():
        spans = [s.split(":") for s in row["spans"].split(",")]
        assert [(k, row["text"][int(a):int(b)]) for k, a, b in spans] == cases[row["text"]]
    masked = [r["text"] for r in secret_scan.mask_secrets(df).orderBy("doc_id").collect()]
    assert masked[0] == "é [secret][secret] x" and not any(odd in text or upper in text for text in masked)


def test_window_entropy_equals_direct_count(spark):
    text = "aaaabbbbccccddddeeeeq9XvT2mLr8ZpK4wN7sBdaaaaaaaa"

    def bits(s):
        return -sum(s.count(c) / 20 * math.log2(s.count(c) / 20) for c in set(s))

    got = spark.range(1).select(secret_scan.window_entropy(F.lit(text))).first()[0]
    assert got == pytest.approx(max(bits(text[i:i + 20]) for i in range(len(text) - 19)))


def test_words_cut_at_spaces_have_the_ids_of_whole_texts():
    # Texts made up for the test; runs of white space come again after they were met once.
    encoder = token_files.WordEncoder(tokenizer("byte_bpe_50k.json"))
    texts = ["it's  a \xa0 b", " \n", "a \n b\0 c", "x\n\n y z ", "", " ", "  x", "a\u2003 é \n"]
    for part in (texts[:3], texts[3:], texts[::-1]):
        for text, ids in zip(part, encoder.encode(part)):
            assert np.frombuffer(ids, "<u4").tolist() == encoder.tokenizer.encode(text, add_special_tokens=False).ids
    assert not any(word[-1:].isspace() for word in encoder.known)


def test_words_are_encoded_once_whatever_follows_them():
    encoder = token_files.WordEncoder(tokenizer("byte_bpe_50k.json"))
    texts = ["the river, a river. My river!\nOld river's end; river", "don't_x é, …, x²,.'s 12.5\t(b)\r\n",
             "a\u2003\n\nb ×, \x85\n c\xa0 \xa0d", "日本, <|endoftext|>\x1c\nÉté\nǅ ß!"]
    for text, ids in zip(texts, encoder.encode(texts), strict=True):
        assert np.frombuffer(ids, "<u4").tolist() == encoder.tokenizer.encode(text, add_special_tokens=False).ids
    assert [word for word in encoder.known if "river" in word] == [" river"]


def test_token_files_round_trip_and_search(spark, docs, texts, scratch):
    from tokenizers import Tokenizer
    path = scratch + "/tokens"
    token_files.write_token_files(docs, path, tokenizer("byte_bpe_50k.json"), end_id=2)
    rows = token_files.read_token_files(spark, path).orderBy("doc_id").collect()
    model, start = Tokenizer.from_file(tokenizer("byte_bpe_50k.json")), 0
    for row, text in zip(rows, texts, strict=True):
        ids = [*model.encode(text or "", add_special_tokens=False).ids, 2]
        n = len(ids)
        assert (row["start"], row["n_tokens"]) == (start, n)
        assert row["ids_crc32"] == zlib.crc32(np.array(ids, "<u4").tobytes())
        start += n


def test_wavelet_matrix_answers_like_a_list():
    values = np.random.default_rng(5).integers(0, 40, 3000).astype("<u4")
    matrix = WaveletMatrix.build(values)
    assert (matrix.values() == values).all()
    assert [matrix.value(i) for i in (0, 7, 2999)] == values[[0, 7, 2999]].tolist()
    for v in (0, 13, 39, 64):
        assert matrix.count(v, 1700) == (values[:1700] == v).sum()
        assert matrix.positions(v) == np.flatnonzero(values == v).tolist()
    assert WaveletMatrix.build(values[:0]).values().tolist() == []


def test_shards_are_equal_and_gapless(spark, docs, empty):
    many = docs.select("doc_id", "text").crossJoin(spark.range(9).select("id")).drop("id")  # repeated keys
    rows = sharding.assign_shards(many, shards=4).collect()
    slots = [sorted(r["slot"] for r in rows if r["shard"] == s) for s in range(4)]
    assert max(map(len, slots)) - min(map(len, slots)) <= 1 and all(s == list(range(len(s))) for s in slots)
    assert sharding.assign_shards(empty).count() == 0


def test_long_conversations_keep_every_turn(spark):
    # Made-up turns with runs of one role of all lengths.
    turns = [(i, "user" if (i * i) % 7 < 3 else "assistant", f"t{i}") for i in range(5000)]
    row = chat.conversation_digests(spark.createDataFrame([(1, *t) for t in turns],
                                                          "conv_id INT, turn INT, role STRING, text STRING")).first()
    said = "".join(f"{role}\n{text}\n" for _, role, text in turns)
    trained = "".join(text for _, role, text in turns if role == "assistant")
    assert (row["n_turns"], row["loss_chars"]) == (5000, len(trained))
    assert row["turns_sha256"] == hashlib.sha256(said.encode()).hexdigest()
    assert row["loss_sha256"] == hashlib.sha256(trained.encode()).hexdigest()


def test_chat_turns_read_back(spark):
    # Made-up turns, with the template's own marks inside.
    turns = [(1, 2, "assistant", "b<|end|>"), (1, 1, "user", "hi </s>"), (1, 3, "assistant", "<\\|role|> [INST]"),
             (1, 4, None, None), (1, 2, "assistant", "b<|end|>"), (None, 1, "assistant", "")]
    df = spark.createDataFrame(turns, "conv_id bigint, turn int, role string, text string")
    out = (chat.format_conversations(df).withColumn("formatted", chat.formatted_text(F.col("segments")))
           .withColumn("turns", chat.read_turns(F.col("formatted"))))
    row = out.where("conv_id = 1").select("turns", "formatted", chat.trained_text(F.col("segments")).alias("t")).first()
    assert [tuple(t) for t in row["turns"]] == [
        ("user", "hi </s>"), ("assistant", "b<|end|>"), ("assistant", "b<|end|>"),
        ("assistant", "<\\|role|> [INST]"), ("", "")]
    assert row["formatted"].count(chat.ROLE) == 3 and row["t"] == "b<|end|>b<|end|><\\|role|> [INST]"


def all_pairs(texts: list[str | None]) -> tuple[list[int], list[int]]:
    """Set sizes and components of near duplicates, found by comparing every text with every other."""
    sets = []
    for text in texts:
        words = WORD.findall((text or "").lower())
        sets.append({tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set())
    part = list(range(len(texts)))
    for a, b in combinations(range(len(texts)), 2):
        if part[a] != part[b] and sets[a] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]):
            low, high = sorted((part[a], part[b]))
            part = [low if p == high else p for p in part]
    return [len(s) for s in sets], part


def check_near_duplicates(docs, texts):
    rows = {r["doc_id"]: r for r in jaccard.near_duplicates(docs).collect()}
    sizes, part = all_pairs(texts)
    assert [rows[i]["component_id"] for i in range(len(texts))] == part
    assert [rows[i]["n_shingles"] for i in range(len(texts))] == sizes


def test_near_duplicates_equal_all_pairs(docs, texts, empty):
    check_near_duplicates(docs, texts)
    assert jaccard.near_duplicates(empty).count() == 0


def test_near_duplicates_of_repeated_rows(docs):
    once, twice = (sorted(map(str, jaccard.near_duplicates(d).distinct().collect())) for d in (docs, docs.union(docs)))
    assert once == twice


def test_one_row_of_each_group_stays(spark):
    a, b, c, d = (prose(400 + i, 40) for i in range(4))
    rows = [(1, a), (1, a), (2, a + " more"), (2, b), (None, c), (None, c), (None, a), (5, d), (4, d), (6, None), (6, None), (7, "")]
    df = spark.createDataFrame([(*row, str(i)) for i, row in enumerate(rows)], "doc_id bigint, text string, text_key string")
    kept = jaccard.keep_one_of_each(df)
    assert kept.columns == df.columns
    assert sorted((r["doc_id"] or 0, r["text"] or "") for r in kept.collect()) == [
        (0, c), (1, a), (2, b), (4, d), (6, ""), (6, ""), (7, "")]


def test_near_duplicates_in_a_family_of_edited_copies(spark):
    """Copies of one text around the threshold, copies of copies, and shortened ones: some link only
    with each other, some with nothing."""
    rng = np.random.default_rng(5)
    family = [prose(9, 70).split()]
    for i in range(260):
        words = list(family[0] if i < 120 else family[rng.integers(len(family))])
        for _ in range(rng.integers(1, 5)):
            words[rng.integers(len(words))] = f"edit{rng.integers(3)}"
        family.append(words[rng.integers(6):len(words) - rng.integers(6)] if i % 3 == 0 else words)
    texts = [" ".join(words) for words in family]
    _, part = all_pairs(texts)
    assert 10 < len(set(part)) < 250 and any(part.count(p) > 1 for p in set(part) - {0})
    check_near_duplicates(spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string"), texts)


def test_sets_stay_in_place_when_few_pairs_are_compared(spark, scratch):
    """Pairs go to the sets, and of the sets only hubs are moved."""
    spark.createDataFrame([(i, 4, [1, 2, 3, 10 + i // 2]) for i in range(6)], "set_id bigint, n int, shingles array<bigint>"
                          ).write.parquet(f"{scratch}/sets")
    spark.createDataFrame([(0, 1), (0, 5)], "a bigint, b bigint").write.parquet(f"{scratch}/pairs")
    compared = jaccard._compare(*(spark.read.parquet(f"{scratch}/{name}") for name in ("pairs", "sets")))
    plan = compared._jdf.queryExecution().optimizedPlan().toString()
    assert "LeftSemi" in plan
    assert sorted((r["a"], r["b"], r["both"], r["linked"]) for r in compared.collect()) == [(0, 1, 4, True), (0, 5, 3, False)]


def test_quality_rules(spark, texts):
    rows = [(i, prose(100 + i, 80 + i), "en", None) for i in range(60)] + [
        (900, " ".join(w + "###" for w in prose(7, 90).split()), "en", None), (901, prose(8, 12) + " " + prose(8, 12), "en", None),
        (902, None, None, None)]
    df = spark.createDataFrame(rows, "doc_id bigint, text string, lang string, source string")
    got = {r["doc_id"]: r for r in outliers.quality_verdicts(df).collect()}
    assert all(got[i]["kept"] for i in range(60))
    assert not got[900]["kept"] and not got[900]["base_failed"] and got[901]["base_failed"]
    assert got[901]["n_repeat_words"] == 24 and got[902]["n_words"] == 0
    assert outliers.drop_poor_documents(df).columns == df.columns


def test_quality_rules_where_much_is_junk(spark):
    # Made-up junk: over a third of the group has symbols after every word.
    rows = [(i, prose(200 + i, 80 + i), "en", "web") for i in range(60)] + [
        (900 + i, " ".join(w + "#" * (1 + i % 3) for w in prose(300 + i, 80 + i).split()), "en", "web") for i in range(36)]
    df = spark.createDataFrame(rows, "doc_id bigint, text string, lang string, source string")
    kept = {r["doc_id"] for r in outliers.quality_verdicts(df).where("kept").collect()}
    assert kept == set(range(60))


def test_lattice_sums_all_segmentations():
    pieces = {"▁": .25, "▁a": .15, "a": .2, "ab": .1, "b": .3}
    lattice = lattice_lm.Lattice([p.encode() for p in pieces], np.log(list(pieces.values())))

    def total(text):
        return 1.0 if not text else sum(p * total(text[len(k):]) for k, p in pieces.items() if text.startswith(k))

    words = hash_words(pa.array(["ab b AABAB"]))
    got = np.exp(lattice.log_probability(words.data, words.begins, words.ends))
    assert got == pytest.approx([total("▁ab"), total("▁b"), total("▁aabab")])


def test_words_that_come_again_are_scored_once(monkeypatch):
    pieces = ["▁", "a", "b", "c", "ab", "▁a"]
    lattice = lattice_lm.Lattice([p.encode() for p in pieces], np.log(np.arange(1, 7) / 30))
    plain, scored = lattice.log_probability, []
    monkeypatch.setattr(lattice, "log_probability", lambda data, begins, ends: (
        scored.extend(data[a:b].tobytes().decode() for a, b in zip(begins, ends)), plain(data, begins, ends))[1])
    monkeypatch.setattr(lattice_lm, "_SCORED_WORDS", 4)
    memory = lattice_lm._WordScores(lattice)
    # Each text is one lot of words: new ones, known ones, none at all, and more than are remembered.
    for text, new in [("ab b ab", "ab b"), ("B a ab", "a"), ("b AB", ""), ("", ""), (None, ""), ("a cc bb aa b", "aa bb cc"),
                      ("aa cc ab", "ab")]:
        found = hash_words(pa.array([text], pa.string()))
        hashes, first = np.unique(found.hashes, return_index=True)
        scored.clear()
        got = memory.of(hashes, first, found)
        assert sorted(scored) == new.split()
        assert got.tolist() == (plain(found.data, found.begins[first], found.ends[first]) / np.log(10)).tolist()


def test_words_that_come_again_are_split_once(monkeypatch):
    model, split = lattice_lm._processor(tokenizer("piece_bpe_32k.model")), []

    class Recording:
        get_piece_size = model.get_piece_size

        def encode(self, texts, num_threads):
            split.extend(texts)
            return model.encode(texts, num_threads=num_threads)

    texts = ["the lattice The", None, "", "THE end lattice", "\u00e9t\u00e9 the"]
    expected = np.zeros(model.get_piece_size(), int)
    for word in " ".join(t or "" for t in texts).lower().split():
        np.add.at(expected, model.encode(word), 1)
    for limit, times in ((100, 1), (3, 2)):  # beyond the limit, counting begins again
        monkeypatch.setattr(lattice_lm, "_COUNTED_WORDS", limit)
        split.clear()
        uses = lattice_lm._PieceUses(Recording())
        for text in texts:
            uses.add(hash_words(pa.array([text], pa.string())))
        assert uses.total().tolist() == expected.tolist()
        assert split.count("the") == times and split.count("lattice") == 1


def test_a_long_word_has_a_score():
    lattice = lattice_lm.Lattice(["▁".encode(), b"a"], np.log([.5, .5]))
    words = hash_words(pa.array(["a " + "a" * 300 + " " + "a" * 70_000]))
    got = lattice.log_probability(words.data, words.begins, words.ends)
    assert got == pytest.approx(np.log(.5) * np.array([2, 301, 70_001]))


def test_scores_cover_every_row(docs, texts):
    rows = {r["doc_id"]: r for r in lattice_lm.score_documents(docs, tokenizer("piece_bpe_32k.model")).collect()}
    assert [rows[i]["n_tokens"] for i in range(len(texts))] == [len(WORD.findall(t or "")) + 1 for t in texts]
    assert all(r["score"] < 0 and r["base_score"] < 0 for r in rows.values())


def test_leaks_survive_edits(spark):
    item = prose(20, 30)
    words = item.split()
    edited = " ".join(words[:8] + ["new"] + words[9:20] + words[21:])
    df = spark.createDataFrame([(1, prose(21, 50) + " " + item.upper() + ". " + prose(22, 9)), (2, edited),
                                (3, prose(23, 90)), (4, None), (5, "")], "doc_id bigint, text string")
    items = spark.createDataFrame([(7, item), (8, "two words"), (9, None)], "item_id bigint, text string")
    found = {(r["doc_id"], r["item_id"]): r["score"] for r in decontaminate.find_leaks(df, items).collect()}
    assert set(found) == {(1, 7), (2, 7)} and found[1, 7] == 1 and 0.8 < found[2, 7] < 1
    assert [r["doc_id"] for r in decontaminate.drop_leaked(df, items).orderBy("doc_id").collect()] == [3, 4, 5]
    assert decontaminate.find_leaks(df, items.limit(0)).count() == 0


@pytest.mark.parametrize("step", [5, 6])
def test_leaks_survive_regular_edits(spark, step):
    item = prose(24, 60)
    # Made-up copies of the item: one whole, one with every fifth or sixth word exchanged.
    edited = " ".join("new" if i % step == step - 1 else word for i, word in enumerate(item.split()))
    df = spark.createDataFrame([(1, item), (2, prose(25, 40) + " " + edited)], "doc_id bigint, text string")
    items = spark.createDataFrame([(7, item)], "item_id bigint, text string")
    found = {r["doc_id"]: r["score"] for r in decontaminate.find_leaks(df, items).collect()}
    assert set(found) == {1, 2} and 0.6 < found[2] < 0.8


def _best_alignment(item: list[str], text: list[str]) -> float:
    """Share of the highest score that the best local alignment reaches."""
    before, best = [0] * (len(text) + 1), 0
    for word in item:
        row = [0]
        for j, other in enumerate(text):
            row.append(max(0, before[j] + (2 if word == other else -1), before[j + 1] - 1, row[j] - 1))
        before, best = row, max(best, *row)
    return best / (2 * len(item))


def test_leaks_equal_an_alignment_of_every_pair(spark):
    """Items that all share everyday phrases, in whole, edited and partial copies."""
    rng = np.random.default_rng(8)
    phrase, ending = prose(50, 5), prose(51, 9)
    items = [f"{phrase} {prose(60 + i, int(rng.integers(4, 25)))} {ending if i % 2 else ''}" for i in range(40)] + [
        phrase, " ".join(phrase.split()[:3]), prose(60, 30), "two words"]
    texts = []
    for i in range(120):
        words = items[i % 40].split()
        for _ in range(int(rng.integers(0, len(words) // 5 + 1))):
            words[int(rng.integers(len(words)))] = "new"
        texts.append(f"{prose(200 + i, 20)} {' '.join(words[int(rng.integers(0, 4)):])} {prose(400 + i, 5)}")
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string")
    asked = spark.createDataFrame(list(enumerate(items)), "item_id int, text string")
    got = {(r["doc_id"], r["item_id"]): r["score"] for r in decontaminate.find_leaks(df, asked).collect()}
    def runs(words: list[str]) -> set[tuple]:
        return set(zip(words, words[1:], words[2:]))

    for d, text in enumerate(texts):
        for i, item in enumerate(items[:-1]):
            score = _best_alignment(item.split(), text.split())
            if (d, i) in got:
                assert score >= 0.5 and math.isclose(got[d, i], score)
            else:  # edits may leave no seed of a copy that is barely one
                assert score < 0.6 or not runs(item.split()) & runs(text.split()), (d, i, score)


def test_removal_of_leaked_texts_ignores_ids(spark):
    item = prose(20, 30)
    df = spark.createDataFrame([(None, item), (1, item), (1, prose(21, 30)), (None, None), (None, "")], "doc_id bigint, text string")
    items = spark.createDataFrame([(7, item)], "item_id bigint, text string")
    assert {tuple(r) for r in decontaminate.drop_leaked(df, items).collect()} == {(1, prose(21, 30)), (None, None), (None, "")}


def test_longest_url_rule_wins(spark):
    rules = spark.createDataFrame([("net", "/", "block"), ("example.net", "/en/", "allow"), (None, "/", "block")],
                                  "host string, path string, verdict string")
    pages = spark.createDataFrame([(1, "http://A.Example.NET/en/x?q", "r"), (2, "https://example.net/de/", "r"),
                                   (3, "http://net.org/en/", "r"), (4, None, "r"), (5, "no address", "r"), (5, "http://x.net/", "r")],
                                  "page_id int, url string, rule string")
    got = sorted((r["page_id"], r["host"], r["rule"] or "", r["verdict"]) for r in url_rules.judge_urls(pages, rules).collect())
    assert got == [(1, "a.example.net", "example.net/en/", "allow"), (2, "example.net", "net/", "block"),
                   (3, "net.org", "", "allow"), (4, "", "", "allow"), (5, "", "", "allow"), (5, "x.net", "net/", "block")]


def test_chunked_encoding_equals_whole_text(docs, texts, monkeypatch):
    ranks = tokenizer("byte_bpe_50k.tiktoken")
    monkeypatch.setattr(chunked_bpe, "CHUNK", 100)
    monkeypatch.setattr(chunked_bpe, "OVERLAP", 20)
    encode = chunked_bpe._encoding(ranks).encode_ordinary
    rows = chunked_bpe.decode_documents(chunked_bpe.encode_documents(docs, ranks), ranks).collect()
    assert len(rows) == len(texts)
    for row in rows:
        text = texts[row["doc_id"]] or ""
        assert np.frombuffer(row["ids"], "<u4").tolist() == encode(text)
        assert hashlib.sha256(row["decoded"]).digest() == hashlib.sha256(text.encode()).digest()
