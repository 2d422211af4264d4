"""Quality rules for documents: fixed limits, and robust outliers within each language and source.

Each document is described by a few transformed statistics.  Per language and source, a minimum
covariance determinant estimate gives the centre and the spread of the usual documents: starting
from the middle of the data, it repeatedly keeps the half of the documents that lie nearest and
estimates again, so that junk doesn't shape the estimate even where it is a third of a group.
Documents far from the centre by Mahalanobis distance are rejected."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from larkspur.llm.expressions import let, materialise, words

WINDOW = 8
FEATURES = ("word_length", "symbols", "repeated_lines", "repeated_words")
GROUP = ("lang", "source")

# Squared distance beyond which a document is an outlier: far outside a normal distribution in
# four dimensions (probability below 1e-10), since the tails of text statistics are long.
MAX_DISTANCE = 60.0
# Least standard deviation per feature, so that documents aren't rejected for small deviations
# where nearly all of a group agree exactly (most have no repeated line at all).
LEAST_SPREAD = (0.05, 0.05, 0.1, 0.1)
CORE_SHARE = 0.5
# For normal data, the covariance of the nearest half in four dimensions has to grow by this factor
# to be that of all: 0.5 / P(chi2 with 6 degrees of freedom < median with 4 degrees).
CORE_FACTOR = 2.11
QUARTILE_RANGE = 1.349  # of a normal distribution, in standard deviations
STEPS = 3


def text_statistics(docs: DataFrame) -> DataFrame:
    """``doc_id``, the grouping columns and the counts that the rules use, for every row of
    ``docs``; a null text has no words."""
    text = F.coalesce("text", F.lit(""))
    lines = F.filter(F.split(text, "\n", -1), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    return docs.select(
        "doc_id", *GROUP,
        let(words(text), lambda w: F.struct(
            F.size(w).cast("long").alias("n_words"),
            F.length(F.array_join(w, "")).cast("long").alias("word_chars"),
            repeated_words(w).alias("n_repeat_words"))).alias("w"),
        F.regexp_count(text, F.lit(r"[#*$%&|<>]")).cast("long").alias("n_symbols"),
        let(lines, lambda x: (F.size(x) - F.size(F.array_distinct(x))).cast("long")).alias("n_dup_lines"),
    ).select("doc_id", *GROUP, "w.n_words", "w.word_chars", "n_symbols", "n_dup_lines", "w.n_repeat_words")


def repeated_words(word_list: Column, window: int = WINDOW) -> Column:
    """How many words lie in a window of ``window`` words that occurs twice or more in the text.
    Windows are compared by 64-bit hash; only texts with a repeated one are looked at further."""
    def covered(hashes: Column) -> Column:
        placed = F.array_sort(F.transform(hashes, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))

        def has_twin(p: Column) -> Column:
            def same(i: Column, at: Column) -> Column:
                return F.coalesce(F.get(p, at)["h"] == p[i]["h"], F.lit(False))
            order = F.sequence(F.lit(0), F.size(p) - 1)
            return F.transform(F.filter(order, lambda i: same(i, i - 1) | same(i, i + 1)), lambda i: p[i]["i"])

        zero = F.struct(F.lit(0).cast("long").alias("n"), F.lit(0).alias("end"))
        return F.aggregate(F.array_sort(let(placed, has_twin)), zero, lambda s, start: F.struct(
            (s["n"] + start + window - F.greatest(s["end"], start)).cast("long").alias("n"),
            (start + window).alias("end")), lambda s: s["n"])

    hashes = F.when(F.size(word_list) >= window, F.transform(
        F.sequence(F.lit(1), F.size(word_list) - window + 1),
        lambda i: F.xxhash64(F.slice(word_list, i, F.lit(window))))).otherwise(F.array().cast("array<bigint>"))
    return let(hashes, lambda h: F.when(F.size(F.array_distinct(h)) < F.size(h), covered(h))
               .otherwise(F.lit(0).cast("long")))


def quality_verdicts(docs: DataFrame) -> DataFrame:
    """The statistics of every row of ``docs`` with ``base_failed`` (under 20 words, or over 30 per
    cent of the words in repeated windows) and ``kept``.

    Documents that pass the fixed limits are judged by their distance too; they alone shape the
    estimates.  A null language or source forms a group of its own.  Groups too small or uniform
    for a covariance use the least spread."""
    spark = docs.sparkSession
    stats = materialise(spark, text_statistics(docs).withColumn("base_failed", (F.col("n_words") < 20) | (
        100 * F.col("n_repeat_words") > 30 * F.col("n_words"))), "text-statistics")
    rows = stats.withColumns(dict(zip(FEATURES, _features())))
    usable = rows.where(~F.col("base_failed"))
    model = materialise(spark, _middle(usable), "robust-start")
    for _ in range(STEPS):
        near = _with_distance(usable, model)
        edges = near.groupBy(*GROUP).agg(F.percentile_approx("distance", CORE_SHARE).alias("edge"))
        core = _join_groups(near, edges).where(F.col("distance") <= F.col("edge"))
        model = materialise(spark, _covariance(core), "robust-covariance")
    return _with_distance(rows, model).select(*stats.columns, (~F.col("base_failed") & (
        F.coalesce("distance", F.lit(0.0)) <= MAX_DISTANCE)).alias("kept"))


def drop_poor_documents(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` that the rules keep, with their own columns.  Rejection goes by
    ``doc_id``: rows that share a rejected id all go, and rows without an id stay."""
    rejected = quality_verdicts(docs).where(~F.col("kept")).select("doc_id").distinct()
    return docs.join(rejected, "doc_id", "left_anti").select(*docs.columns)


def _features() -> list[Column]:
    n = F.greatest("n_words", F.lit(1))
    return [F.log(1 + F.col("word_chars") / n), F.sqrt(F.col("n_symbols") / n),
            F.log1p("n_dup_lines") / 3, F.sqrt(F.col("n_repeat_words") / n)]


# A model has, per group, the centre (c0, c1, ...) and the lower triangle of the Cholesky factor
# of the covariance (l00, l10, l11, ...).

def _middle(rows: DataFrame) -> DataFrame:
    """Medians, and spreads from the quartiles of each feature on its own."""
    quantiles = rows.groupBy(*GROUP).agg(*(
        F.percentile_approx(f, [0.25, 0.5, 0.75]).alias(f) for f in FEATURES))
    out = [F.col(f)[1].alias(f"c{i}") for i, f in enumerate(FEATURES)]
    for i, f in enumerate(FEATURES):
        out += [F.lit(0.0).alias(f"l{i}{j}") for j in range(i)]
        out.append(F.hypot((F.col(f)[2] - F.col(f)[0]) / QUARTILE_RANGE, F.lit(LEAST_SPREAD[i])).alias(f"l{i}{i}"))
    return quantiles.select(*GROUP, *out)


def _covariance(core: DataFrame) -> DataFrame:
    n = len(FEATURES)
    model = core.groupBy(*GROUP).agg(
        *(F.avg(f).alias(f"c{i}") for i, f in enumerate(FEATURES)),
        *((F.covar_pop(FEATURES[i], FEATURES[j]) * CORE_FACTOR + (LEAST_SPREAD[i] ** 2 if i == j else 0)
           ).alias(f"v{i}{j}") for i in range(n) for j in range(i + 1)))
    for i in range(n):
        for j in range(i + 1):
            rest = F.col(f"v{i}{j}")
            for k in range(j):
                rest = rest - F.col(f"l{i}{k}") * F.col(f"l{j}{k}")
            model = model.withColumn(f"l{i}{j}", F.sqrt(rest) if i == j else rest / F.col(f"l{j}{j}"))
    return model.drop(*(f"v{i}{j}" for i in range(n) for j in range(i + 1)))


def _with_distance(rows: DataFrame, model: DataFrame) -> DataFrame:
    """Add the squared Mahalanobis distance from the centre of the row's group."""
    out = _join_groups(rows, model)
    for i, f in enumerate(FEATURES):
        rest = F.col(f) - F.col(f"c{i}")
        for j in range(i):
            rest = rest - F.col(f"l{i}{j}") * F.col(f"z{j}")
        out = out.withColumn(f"z{i}", rest / F.col(f"l{i}{i}"))
    squares = [F.col(f"z{i}") * F.col(f"z{i}") for i in range(len(FEATURES))]
    return out.select(*rows.columns, sum(squares[1:], squares[0]).alias("distance"))


def _join_groups(rows: DataFrame, per_group: DataFrame) -> DataFrame:
    """Left join on the grouping columns, in which nulls are equal."""
    named = per_group.withColumnsRenamed({g: f"g_{g}" for g in GROUP})
    same = [F.col(g).eqNullSafe(F.col(f"g_{g}")) for g in GROUP]
    return rows.join(named, same, "left").drop(*(f"g_{g}" for g in GROUP))
