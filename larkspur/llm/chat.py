"""Formatting of chat turns into training text, reversible and with a loss mask.

A conversation becomes one text in which every change of role is marked.  Adjacent turns of one
role share a block; a mark between their texts keeps them apart, so the turns can be read back.

    <|role|>user<|text|>Hello<|next|>Anyone there?<|end|><|role|>assistant<|text|>Yes.<|end|>
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from larkspur.llm.expressions import let

ROLE, TEXT, NEXT, END = "<|role|>", "<|text|>", "<|next|>", "<|end|>"

# What a text may not contain as it is: this template's marks and the control strings that common
# tokenizers turn into special tokens (<s>, </s>, [INST], [/INST]).  A backslash put behind the
# first character breaks them; strings that already have backslashes there get one more.
_CONTROL = r"([<\[])(\\*)(\||/?s>|/?INST\])"
_ESCAPED = r"([<\[])\\(\\*)(\||/?s>|/?INST\])"


def escape(text: Column) -> Column:
    return F.regexp_replace(text, _CONTROL, r"$1\\$2$3")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, _ESCAPED, "$1$2$3")


def format_conversations(turns: DataFrame, trained_role: str = "assistant") -> DataFrame:
    """One row per ``conv_id`` with ``segments`` (array of text and ``loss`` flag).

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``.  The segments' texts joined give
    the formatted conversation; ``loss`` marks the texts of ``trained_role``.  Turns are ordered by
    ``turn``, ties by role and text, nulls first; repeated rows stay.  A null role or text counts
    as empty, and a null ``conv_id`` is a conversation of its own.  Other columns are ignored.  A
    conversation is one row of output, so it has to fit one row."""
    ordered = turns.groupBy("conv_id").agg(F.sort_array(F.collect_list(F.struct(
        "turn", F.coalesce("role", F.lit("")).alias("role"),
        F.coalesce("text", F.lit("")).alias("text")))).alias("turns"))
    return ordered.select("conv_id", F.flatten(F.transform(
        _merged(F.col("turns")), lambda block: _block_segments(block, trained_role))).alias("segments"))


def _merged(turns: Column) -> Column:
    """Blocks of adjacent turns with one role: array of role and texts."""
    def starts(turns: Column) -> Column:
        return F.array_compact(F.transform(turns, lambda turn, i: F.when(
            (i == 0) | (turn["role"] != F.get(turns, i - 1)["role"]), i)))

    def blocks(turns: Column, starts: Column) -> Column:
        return F.transform(starts, lambda start, k: let(
            F.slice(turns, start + 1, F.coalesce(F.get(starts, k + 1), F.size(turns)) - start),
            lambda block: F.struct(F.get(block, 0)["role"].alias("role"),
                                   F.transform(block, lambda turn: turn["text"]).alias("texts"))))

    return let(turns, lambda turns: let(starts(turns), lambda starts: blocks(turns, starts)))


def _block_segments(block: Column, trained_role: str) -> Column:
    def segment(text: Column, loss: Column) -> Column:
        return F.struct(text.alias("text"), loss.alias("loss"))

    no = F.lit(False)
    texts = F.flatten(F.transform(block["texts"], lambda text, i: F.array(
        segment(F.when(i == 0, F.lit("")).otherwise(F.lit(NEXT)), no),
        segment(escape(text), block["role"] == trained_role))))
    return F.concat(F.array(segment(F.concat(F.lit(ROLE), escape(block["role"]), F.lit(TEXT)), no)),
                    texts, F.array(segment(F.lit(END), no)))


def formatted_text(segments: Column) -> Column:
    return F.array_join(F.transform(segments, lambda s: s["text"]), "")


def trained_text(segments: Column) -> Column:
    """All text under the loss mask, unescaped."""
    return F.array_join(F.transform(F.filter(segments, lambda s: s["loss"]),
                                    lambda s: unescape(s["text"])), "")


def read_turns(formatted: Column) -> Column:
    """The turns of a formatted conversation, as array of role and text."""
    def parts(text: Column, mark: str) -> Column:
        return F.split(text, mark.replace("|", r"\|"), -1)

    def turns(block: Column) -> Column:
        return let(parts(block, TEXT), lambda halves: F.transform(
            parts(F.substring_index(halves[1], END, 1), NEXT),
            lambda text: F.struct(unescape(halves[0]).alias("role"), unescape(text).alias("text"))))

    return F.flatten(F.transform(F.filter(parts(formatted, ROLE), lambda b: b != ""), turns))


def conversation_digests(turns: DataFrame) -> DataFrame:
    """Format conversations and describe what can be read back from the result: the turns, the
    text under the loss mask and the formatted length."""
    rows = (format_conversations(turns)
            .select("conv_id", formatted_text(F.col("segments")).alias("formatted"),
                    trained_text(F.col("segments")).alias("trained"))
            .withColumn("turns", read_turns(F.col("formatted"))))
    said = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"],
                                                                F.lit("\n"))), "")
    return rows.select(
        "conv_id", F.size("turns").cast("long").alias("n_turns"), F.sha2(said, 256).alias("turns_sha256"),
        F.length("trained").cast("long").alias("loss_chars"), F.sha2("trained", 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"))
