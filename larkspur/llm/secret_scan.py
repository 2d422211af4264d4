"""Secrets in text: known shapes, and strings whose characters look random.

Random strings are found by Shannon entropy in a window that slides over each candidate string.
The character counts of the window are kept up to date by taking in one character and letting go
of another, and the threshold depends on the candidate's class of characters."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from larkspur.llm.expressions import let, running_totals

ASSIGNMENT = (r"""(?i:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?"""
              r"([A-Za-z0-9+/_.=-]+)")
# Kinds in the order in which spans with one start are listed.  A minimum length inside a pattern
# is equal to dropping shorter matches, as no part of a run of these characters can match later.
KINDS = ("assign", "access", "hex", "entropy")
_PATTERNS = {"assign": ASSIGNMENT, "access": r"AKIA[A-Z0-9]{16,}", "hex": r"[0-9a-f]{24,}"}

WINDOW = 20
CANDIDATE = r"[A-Za-z0-9+/_-]{20,}"
# Class of characters, and the bits per character from which a window of it counts as random.
CLASS_BITS = (("^[0-9A-Fa-f-]+$", 3.0), ("", 3.7))
# Candidates that look random but are known not to be secrets: words, compounds and paths without
# a digit, numbers, UUIDs, and the placeholder keys of cloud documentation.
ALLOWED = (r"^[A-Z]?[a-z]*([/_-]?[A-Z]?[a-z]+)*+$|^[0-9_/-]+$|EXAMPLE"
           r"|^[0-9a-fA-F]{8}(-[0-9a-fA-F]{4}){3}-[0-9a-fA-F]{12}$")


def secret_spans(text: Column, allowed: str = ALLOWED) -> Column:
    """All spans of secrets as array of ``start``, ``kind`` (index in :data:`KINDS`) and ``end``.

    Offsets count code points from 0, the end is exclusive.  Spans are sorted by start, then kind.
    Spans of one kind don't overlap.  Random strings are looked for in what the known shapes leave of
    the text, so a key that is joined to another secret is listed too.  A null text has none."""
    known = F.array_sort(F.concat(*(_spans(text, kind) for kind in KINDS[:3])))
    return let(known, lambda k: F.array_sort(F.concat(k, _random_strings(text, k, allowed))))


def _span(start: Column, kind: str, end: Column) -> Column:
    return F.struct(start.alias("start"), F.lit(KINDS.index(kind)).alias("kind"), end.alias("end"))


def _no_spans() -> Column:
    return F.array().cast("array<struct<start:bigint,kind:int,end:bigint>>")


def _matches(text: Column, pattern: str) -> Column:
    """Leftmost matches that don't overlap: array of ``found``, ``start`` and ``end``.  The text
    between the matches gives their offsets."""
    def placed(found: Column) -> Column:
        between = F.split(text, pattern, -1)
        steps = F.zip_with(F.slice(between, F.lit(1), F.size(found)), found,
                           lambda gap, hit: (F.length(gap) + F.length(hit)).cast("long"))
        return F.zip_with(found, running_totals(steps), lambda hit, end: F.struct(
            hit.alias("found"), (end - F.length(hit)).alias("start"), end.alias("end")))

    return F.when(text.rlike(pattern), let(F.regexp_extract_all(text, F.lit(pattern), F.lit(0)), placed)
                  ).otherwise(F.array().cast("array<struct<found:string,start:bigint,end:bigint>>"))


def _spans(text: Column, kind: str) -> Column:
    found = _matches(text, _PATTERNS[kind])
    if kind == "assign":
        found = F.filter(found, lambda m: F.length(F.regexp_extract(m["found"], ASSIGNMENT, 2)) >= 6)
    return F.transform(found, lambda m: _span(m["start"], kind, m["end"]))


def _blanked(found: Column, first: Column, spans: Column) -> Column:
    """``found``, which starts at offset ``first``, with blanks in place of the sorted ``spans``."""
    def add(state: Column, span: Column) -> Column:
        begin = F.greatest(state["end"], span["start"] - first)
        end = F.least(span["end"] - first, F.length(found).cast("long"))
        gap = F.substring(found, state["end"].cast("int") + 1, (begin - state["end"]).cast("int"))
        blanks = F.repeat(F.lit(" "), (end - begin).cast("int"))
        return F.struct(F.concat(state["parts"], F.array(gap, blanks)).alias("parts"),
                        F.greatest(state["end"], end).alias("end"))

    start = F.struct(F.array().cast("array<string>").alias("parts"), F.lit(0).cast("long").alias("end"))
    return F.aggregate(spans, start, add, lambda s: F.array_join(F.concat(
        s["parts"], F.array(F.substring(found, s["end"].cast("int") + 1, 2**31 - 1))), ""))


def _random_strings(text: Column, known: Column, allowed: str) -> Column:
    def part(m: Column, first: Column, string: Column) -> Column:
        return F.struct(m["found"].alias("found"), (first + m["start"]).alias("start"),
                        (first + m["end"]).alias("end"), string.alias("string"))

    def parts(m: Column) -> Column:
        """What known spans leave of a candidate.  The characters that join it to them say nothing
        about the class of the ``string``."""
        def cut(touching: Column) -> Column:
            return F.when(F.size(touching) == 0, F.array(part(m, F.lit(0).cast("long"), m["found"]))).otherwise(
                let(_blanked(m["found"], m["start"], touching), lambda rest: F.transform(
                    _matches(rest, CANDIDATE), lambda p: part(p, m["start"], F.btrim(p["found"], F.lit("+/_-"))))))

        return let(F.filter(known, lambda k: (k["start"] < m["end"]) & (m["start"] < k["end"])), cut)

    def suspicious(m: Column) -> Column:
        bits = F.when(m["string"].rlike(CLASS_BITS[0][0]), CLASS_BITS[0][1]).otherwise(CLASS_BITS[1][1])
        return F.when(m["string"].rlike(allowed), False).otherwise(window_entropy(m["found"]) >= bits)

    return F.transform(F.filter(F.flatten(F.transform(_matches(text, CANDIDATE), parts)), suspicious),
                       lambda m: _span(m["start"], "entropy", m["end"]))


def window_entropy(candidate: Column, window: int = WINDOW) -> Column:
    """The highest Shannon entropy, in bits per character, of any ``window`` neighbouring ASCII
    characters.  With counts c, a window of w characters has log2(w) - sum(c * log2(c)) / w; each
    step changes the counts of two characters and their terms of the sum."""
    def term(count: Column) -> Column:
        return F.when(count > 1, count * F.log2(count.cast("double"))).otherwise(F.lit(0.0))

    def change(state: Column, code: Column, by: int) -> Column:
        old = state["counts"][code]
        return F.struct(
            F.transform(state["counts"], lambda c, i: F.when(i == code, c + by).otherwise(c)).alias("counts"),
            (state["total"] - term(old) + term(old + by)).alias("total"), state["least"].alias("least"))

    def scan(codes: Column) -> Column:
        def step(state: Column, i: Column) -> Column:
            slid = F.when(i >= window, change(state, codes[F.greatest(i - window, F.lit(0))], -1)
                          ).otherwise(state)
            return let(let(slid, lambda s: change(s, codes[i], 1)), lambda s: F.struct(
                s["counts"].alias("counts"), s["total"].alias("total"),
                F.when(i >= window - 1, F.least(s["least"], s["total"])).otherwise(s["least"]).alias("least")))

        start = F.struct(F.array_repeat(F.lit(0), 128).alias("counts"), F.lit(0.0).alias("total"),
                         F.lit(float("inf")).alias("least"))
        return F.aggregate(F.sequence(F.lit(0), F.size(codes) - 1), start, step,
                           lambda s: F.log2(F.lit(float(window))) - s["least"] / window)

    return let(F.transform(F.split(candidate, ""), F.ascii), scan)


def describe_spans(spans: Column) -> Column:
    """``kind:start:end`` of every span, joined by commas."""
    names = F.array(*map(F.lit, KINDS))
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(
        ":", names[s["kind"]], s["start"].cast("string"), s["end"].cast("string"))), ",")


def find_secrets(docs: DataFrame) -> DataFrame:
    """Per row of ``docs`` (``doc_id``, ``text``): counts per known shape, a digest of their spans
    and all spans written out."""
    found = docs.select("doc_id", secret_spans(F.coalesce("text", F.lit(""))).alias("found"))
    shaped = F.filter("found", lambda s: s["kind"] < 3)

    def count(kind: int) -> Column:
        return F.size(F.filter("found", lambda s: s["kind"] == kind)).cast("long")

    return found.select("doc_id", *(count(i).alias(f"n_{KINDS[i]}") for i in range(3)),
                        F.sha2(describe_spans(shaped), 256).alias("base_sha256"),
                        describe_spans(F.col("found")).alias("spans"))


def mask_secrets(docs: DataFrame, mask: str = "[secret]") -> DataFrame:
    """Replace every secret in ``text`` by ``mask``; overlapping spans become one.  Texts without
    secrets, null texts and all other columns but ``n_chars`` stay as they are."""
    def masked(spans: Column) -> Column:
        def add(state: Column, span: Column) -> Column:
            gap = F.substring(F.col("text"), state["end"].cast("int") + 1,
                              (span["start"] - state["end"]).cast("int"))
            return F.struct(
                F.when(span["start"] >= state["end"], F.concat(state["parts"], F.array(gap)))
                .otherwise(state["parts"]).alias("parts"),
                F.greatest(state["end"], span["end"]).alias("end"))

        start = F.struct(F.array().cast("array<string>").alias("parts"), F.lit(0).cast("long").alias("end"))
        return F.aggregate(spans, start, add, lambda s: F.array_join(F.concat(
            s["parts"], F.array(F.substring(F.col("text"), s["end"].cast("int") + 1, 2**31 - 1))), mask))

    text = let(secret_spans(F.col("text")), lambda s: F.when(F.size(s) > 0, masked(s)).otherwise(F.col("text")))
    out = docs.withColumn("text", text)
    return out.withColumn("n_chars", F.length("text").cast("long")) if "n_chars" in docs.columns else out
