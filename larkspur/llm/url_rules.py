"""Allow and block rules for URLs, looked up by hashed host-suffix and path-prefix expressions.

A rule names a host and the start of a path.  It fits that host, all its subdomains and every
path that begins with the rule's path; of several fitting rules the longest wins, and of equally
long ones a block."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from larkspur.llm.expressions import ascii_lower

# Leading hex digits of the digest that serve as join key: 32 bits.
_KEY_DIGITS = 8


def url_host(url: Column) -> Column:
    """Lower-case text between the first ``://`` and the next ``/``, ``?``, ``#`` or the end;
    empty where the URL is null or has no ``://``."""
    return F.coalesce(ascii_lower(F.regexp_extract(_after_scheme(url), r"^[^/?#]*", 0)), F.lit(""))


def url_path(url: Column) -> Column:
    """Text from the end of the host up to ``?``, ``#`` or the end."""
    return F.coalesce(F.regexp_extract(_after_scheme(url), r"^[^/?#]*([^?#]*)", 1), F.lit(""))


def _after_scheme(url: Column) -> Column:
    at = F.instr(url, "://")
    return F.when(at > 0, F.substring(url, at + 3, F.length(url)))


def judge_urls(pages: DataFrame, rules: DataFrame, url: str = "url",
               default: str = "allow") -> DataFrame:
    """Add ``host``, ``path``, ``rule`` (the winning rule's text, else null) and ``verdict``.

    ``rules`` has ``host``, ``path`` and ``verdict``; rows without a host are ignored and a null
    path counts as empty.  Every distinct URL is expanded only to as many host labels and to the
    path lengths that occur among the rules, which loses no match.  The expanded expressions meet
    the rules on a short hash prefix and are confirmed by the whole digest, so both sides may be
    large.  Rows of ``pages`` are never dropped or repeated; a page without a fitting rule gets
    ``default``.  Columns of ``pages`` named like an added one are replaced."""
    rules = (rules.where(F.col("host").isNotNull())
             .select(ascii_lower(F.col("host")).alias("h"), F.coalesce("path", F.lit("")).alias("p"),
                     F.col("verdict").alias("v"))
             .select(F.concat("h", "p").alias("rule"), "v", _digest(F.col("h"), F.col("p")),
                     F.size(F.split("h", r"\.")).alias("labels"), F.length("p").alias("reach")))
    shape = rules.agg(F.max("labels").alias("labels"), F.collect_set("reach").alias("reach")).first()

    pages = (pages.drop("rule", "verdict")
             .withColumns({"host": url_host(F.col(url)), "path": url_path(F.col(url))}))
    suffixes = F.array_distinct(F.transform(F.sequence(F.lit(1), F.lit(shape["labels"] or 1)),
                                            lambda d: _last_labels(F.col("host"), d)))
    prefixes = [F.when(F.length("path") >= n, F.substring("path", 1, n))
                for n in sorted(shape["reach"])] or [F.lit("")]
    expressions = (pages.select("host", "path").distinct()
                   .withColumn("h", F.explode(suffixes))
                   .withColumn("p", F.explode(F.array_compact(F.array(*prefixes))))
                   .select("host", "path", _digest(F.col("h"), F.col("p"))))
    matches = (expressions.withColumn("key", F.substring("digest", 1, _KEY_DIGITS)).alias("e")
               .join(rules.withColumn("key", F.substring("digest", 1, _KEY_DIGITS)).alias("r"), "key")
               .where(F.col("e.digest") == F.col("r.digest")))
    rank = F.struct(F.length("rule"), F.col("v") == "block", F.col("rule"))
    winners = (matches.groupBy("host", "path")
               .agg(F.max_by(F.struct("rule", "v"), rank).alias("won"))
               .select("host", "path", "won.rule", F.col("won.v").alias("verdict")))
    return (pages.join(winners, ["host", "path"], "left")
            .withColumn("verdict", F.coalesce("verdict", F.lit(default))))


def _last_labels(host: Column, count: Column) -> Column:
    labels = F.split(host, r"\.")
    return F.array_join(F.slice(labels, F.greatest(F.size(labels) - count + 1, F.lit(1)), count), ".")


def _digest(host: Column, path: Column) -> Column:
    return F.sha2(F.concat_ws("\n", host, path), 256).alias("digest")
