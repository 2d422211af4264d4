"""Column expressions for JSON posts carried as message payloads.

A message is *valid* when its payload parses as a JSON object; a repeated key does not make
it invalid (the last occurrence wins when a field is read).  Fields are read with a fixed
schema, so every micro-batch of a stream has the same columns, and a payload that fails to
parse never stops a job: it is flagged and its fields are NULL.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# The fields of a post that the jobs read.
POST_SCHEMA = (
    "id BIGINT, text STRING, lang STRING, created_at STRING, "
    "user STRUCT<id: BIGINT, name: STRING>, "
    "entities STRUCT<urls: ARRAY<STRUCT<expanded_url: STRING>>>"
)

# Host of the music service whose links the link jobs follow, and the tracked terms.
MUSIC_HOST = "open.melodia.example"
TRACKED_TERMS = ("streamapi", "melodia")

# A "word character" for mention tests: any Unicode letter or digit, or the underscore.
WORD_CHAR = r"[\p{L}\p{N}_]"

# Turn off what Spark's JSON reader accepts beyond the JSON standard.
STRICT_JSON = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def _quote(literal: str) -> str:
    """Quote text for a Java regular expression."""
    return r"\Q" + literal.replace(r"\E", r"\E\\E\Q") + r"\E"


def mention_pattern(literal: str, ignore_case: bool = False) -> str:
    """Regex matching ``literal`` where it is not preceded or followed by a word character."""
    flags = "(?iu)" if ignore_case else ""
    return f"{flags}(?<!{WORD_CHAR}){_quote(literal)}(?!{WORD_CHAR})"


def mentions(col: Column, literal: str, ignore_case: bool = False) -> Column:
    return col.rlike(mention_pattern(literal, ignore_case))


def is_music_link(url: Column, host: str = MUSIC_HOST) -> Column:
    """Loose link test: the host name appears in the URL as a whole word, case-sensitive.

    It accepts look-alike hosts that extend the name and redirects that name the host in
    their query string, and rejects a different case or a longer word such as ``re<host>``.
    """
    return mentions(url, host)


def url_host(url: Column) -> Column:
    """Lower-cased host of an absolute URL, NULL when the text does not parse as one."""
    absolute = url.rlike(r"^[A-Za-z][A-Za-z0-9+.\-]*:")
    return F.when(absolute, F.lower(F.try_parse_url(url, F.lit("HOST"))))


def item_link(url: Column) -> Column:
    """The link with everything from its first ``?`` removed."""
    return F.substring_index(url, "?", 1)


def matched_terms(text: Column, urls: Column, terms: Iterable[str] = TRACKED_TERMS) -> Column:
    """Sorted, distinct lower-case terms that occur as whole words (any case) in the text or
    in any of the URLs; an empty array when none does."""
    hits = []
    for term in sorted({t.lower() for t in terms}):
        pattern = mention_pattern(term, ignore_case=True)
        hit = F.coalesce(text.rlike(pattern), F.lit(False)) | F.coalesce(
            F.exists(urls, lambda u: F.coalesce(u.rlike(pattern), F.lit(False))), F.lit(False))
        hits.append(F.when(hit, F.lit(term)))
    return F.array_compact(F.array(*hits))


def created_at_ts(created_at: Column) -> Column:
    """Post time from ``EEE MMM dd HH:mm:ss +0000 yyyy`` as a UTC instant; NULL otherwise."""
    shaped = created_at.rlike(r"^(?:Mon|Tue|Wed|Thu|Fri|Sat|Sun) [A-Za-z]{3} \d{2} \d{2}:\d{2}:\d{2} \+0000 \d{4}$")
    parsed = F.try_to_timestamp(F.substring(created_at, 5, 64), F.lit("MMM dd HH:mm:ss xx yyyy"))
    return F.when(shaped, parsed)


def json_document(value: Column) -> Column:
    """The payload as semi-structured data; NULL when it isn't exactly one JSON value or an
    object in it repeats a key."""
    element = F.from_json(F.concat(F.lit("["), value, F.lit("]")), "ARRAY<STRING>", STRICT_JSON)
    member = F.from_json(F.concat(F.lit('{"value":'), value, F.lit(',"closed":true}')),
                         "closed BOOLEAN", STRICT_JSON)
    return F.when((F.size(element) == 1) & member["closed"], F.try_parse_json(value))


def parse_messages(messages: DataFrame, value_col: str = "value") -> DataFrame:
    """Append the parsed post fields to each message row.

    Added columns: ``is_valid`` (payload is a JSON object), ``has_text`` (it has a top-level
    ``text`` field), ``is_notice`` (a top-level ``limit`` or ``delete`` field), ``post_id``,
    ``text``, ``lang``, ``created_at``, ``user_id``, ``user_name`` (plain text),
    ``urls`` (every expanded URL), ``n_urls`` and ``first_url``.  All post fields are NULL
    for an invalid payload.
    """
    value = F.col(value_col)
    # Spark's parser stops at the end of the first JSON value and ignores what follows it.  As
    # the only element of an array and as a member that another one follows, a payload parses
    # only when nothing does.
    members = F.from_json(F.concat(F.lit("["), value, F.lit("]")), "ARRAY<MAP<STRING, STRING>>",
                          STRICT_JSON)
    post = F.from_json(F.concat(F.lit('{"post":'), value, F.lit(',"closed":true}')),
                       f"post STRUCT<{POST_SCHEMA}>, closed BOOLEAN", STRICT_JSON)
    # Parse through a one-element generator: filters on the parsed fields cannot be pushed
    # below it, so each payload is parsed exactly once however many filters follow.
    parsed = F.struct(members.alias("_members"), post.alias("_parsed"))
    staged = messages.select(*[F.col(c) for c in messages.columns],
                             F.inline(F.array(parsed)))
    only = F.get("_members", 0)
    valid = F.coalesce((F.size("_members") == 1) & only.isNotNull() & F.col("_parsed.closed"),
                       F.lit(False))
    post = F.col("_parsed.post")
    url_structs = post["entities"]["urls"]

    def has_member(name: str) -> Column:
        return F.coalesce(F.array_contains(F.map_keys(only), name), F.lit(False))

    def field(col: Column) -> Column:
        return F.when(valid, col)

    return staged.select(
        *[F.col(c) for c in messages.columns],
        valid.alias("is_valid"),
        (valid & has_member("text")).alias("has_text"),
        (valid & (has_member("limit") | has_member("delete"))).alias("is_notice"),
        field(post["id"]).alias("post_id"),
        field(post["text"]).alias("text"),
        field(post["lang"]).alias("lang"),
        field(post["created_at"]).alias("created_at"),
        field(post["user"]["id"]).alias("user_id"),
        field(post["user"]["name"]).alias("user_name"),
        field(url_structs["expanded_url"]).alias("urls"),
        field(F.when(url_structs.isNotNull(), F.size(url_structs))).alias("n_urls"),
        field(F.get(url_structs, 0)["expanded_url"]).alias("first_url"),
    )


def valid_posts(parsed: DataFrame) -> DataFrame:
    """Messages whose payload is a JSON object with a top-level ``text`` field."""
    return parsed.where(F.col("is_valid") & F.col("has_text"))


def music_link_posts(parsed: DataFrame, host: str = MUSIC_HOST) -> DataFrame:
    """Valid posts whose first link is a music link (loose test)."""
    return valid_posts(parsed).where(is_music_link(F.col("first_url"), host))


def json_shape(df: DataFrame, value_col: str = "value") -> DataFrame:
    """One row with the merged schema (DDL text) of every JSON payload in ``value_col``,
    computed as a distributed aggregation; payloads that do not parse are ignored."""
    return df.select(F.schema_of_variant_agg(F.try_parse_json(F.col(value_col))).alias("schema"))
