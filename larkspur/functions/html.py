"""Meta-tag extraction from raw HTML with built-in expressions.

For each requested property the value is the ``content`` of the first ``<meta>`` element,
in document order, whose ``property`` attribute equals the property ignoring case.  Tag and
attribute names ignore case, values may be double-, single- or un-quoted and may hold ``>``;
comments and raw-text elements (scripts, styles, titles, ...) hold no elements, ``name=``
attributes do not match, a matching tag without ``content`` gives ``''`` and no matching tag
gives NULL.  One small vectorised pandas UDF decodes character references in the extracted values and
follows the tree order on pages with tables; it only sees short extracted strings, never the page.
"""

from __future__ import annotations

import html as _html
import re
from collections.abc import Iterable
from dataclasses import dataclass, field
from html.entities import html5

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

# The attributes of a tag, up to its '>': quoted values may hold '>', and a quote starts a value
# only after '='.  Possessive repeats keep the matcher's stack flat on tags of any length.
_VALUE = r"""(?:"[^"]*+"|'[^']*+'|[^\s>"'][^\s>]*+)"""
_ATTRIBUTES = rf"(?:[\s/]++|[^\s/>][^\s/>=]*+(?:\s*+=\s*+{_VALUE}?+)?+)*+"

# One step of the tokenizer: a comment, another declaration, a raw-text element with its content,
# a <meta> tag (group 2 holds its attributes) or any other tag.  Whole tags are consumed, so text
# inside an attribute, a comment or a script is never taken for a tag.
_TOKEN = (
    r"(?is)<!--(?:-?>|.*?(?:--!?>|\z))"
    r"|<[!?][^>]*+>|</[^a-z>][^>]*+>"
    rf"|<(script|style|title|textarea|xmp|iframe|noembed|noframes)(?=[\s/>]){_ATTRIBUTES}>"
    r".*?(?:</\1(?=[\s/>])|\z)"
    rf"|<meta(?=[\s/>])({_ATTRIBUTES})>"
    rf"|<(/?(?:table|caption|colgroup|col|tbody|thead|tfoot|tr|td|th))(?=[\s/>]){_ATTRIBUTES}(?:>|\z)"
    rf"|</?[a-z][^\s/>]*+{_ATTRIBUTES}(?:>|\z)")

# One attribute: group 1 the name, group 2 the raw (possibly quoted) value.
_ATTRIBUTE = rf"([^\s/>][^\s/>=]*+)(?:\s*+=\s*+({_VALUE})?+)?+"


def _attribute(tag: Column, name: str) -> Column:
    """Raw value of the first attribute called ``name`` (any case) of a tag's ``names`` and ``values``: '' when
    it has no value, NULL when the tag has no such attribute."""
    return F.get(tag["values"], (F.array_position(tag["names"], F.lit(name)) - 1).cast("int"))


def _unquoted(raw: Column) -> Column:
    quoted = F.substring(raw, 1, 1).isin('"', "'")
    return F.when(quoted, F.substring(raw, F.lit(2), F.length(raw) - 2)).otherwise(raw)


def meta_tags(html: Column) -> Column:
    """Array of ``struct(property, content, place)`` for every meta element, numbered in source order.

    Spark evaluates an expression inside a lambda as often as it is named there.  So every tag is first
    split into its attributes, and later steps only look these up."""
    found = F.filter(F.regexp_extract_all(html, F.lit(_TOKEN), F.lit(2)), lambda attributes: attributes != "")
    split = F.transform(found, lambda t: F.struct(
        F.transform(F.regexp_extract_all(t, F.lit(_ATTRIBUTE), F.lit(1)), F.lower).alias("names"),
        F.regexp_extract_all(t, F.lit(_ATTRIBUTE), F.lit(2)).alias("values")))
    return F.transform(split, lambda t, i: F.struct(
        F.lower(_unquoted(_attribute(t, "property"))).alias("property"),
        F.coalesce(_unquoted(_attribute(t, "content")), F.lit("")).alias("content"), i.alias("place")))


def table_steps(html: Column) -> Column:
    """The steps of :func:`tree_order`, joined by spaces, for pages with a meta element after the start of
    a table; NULL for all others, whose tree has the elements in source order."""
    metas = F.regexp_extract_all(html, F.lit(_TOKEN), F.lit(2))
    tables = F.regexp_extract_all(html, F.lit(_TOKEN), F.lit(3))
    steps = F.zip_with(metas, tables, lambda meta, tag: F.when(meta != "", "meta").otherwise(F.lower(tag)))
    return F.when(html.rlike(_META_AFTER_TABLE), F.array_join(F.filter(steps, lambda step: step != ""), " "))


# Only pages like this need their tags put in order; the atomic group keeps the search linear.
_META_AFTER_TABLE = r"(?is)\A(?>.*?<table[\s/>]).*?<meta[\s/>]"


def tree_order(steps: Iterable[str]) -> list[int]:
    """Numbers of the meta elements in the order of the parsed tree.

    ``steps`` holds ``meta`` and the tags of tables (``td``, ``/td``, ...) in source order.  What stands in a
    table but in none of its cells or captions is moved ahead of that table."""
    top: list[int] = []
    tables: list[_Table] = []
    number = 0

    def place() -> list[int]:
        if not tables:
            return top
        return tables[-1].inside if tables[-1].cell else tables[-1].around

    def close() -> None:
        table = tables.pop()
        table.around.extend(table.inside)

    for step in steps:
        if step == "meta":
            place().append(number)
            number += 1
        elif step == "table":
            if tables and not tables[-1].cell:  # a table can't stand directly in another one: it ends that one
                close()
            tables.append(_Table(place()))
        elif tables:
            table = tables[-1]
            if step == "/table":
                close()
            elif step in ("td", "th", "caption"):
                table.cell = step
            elif not step.startswith("/"):  # a row, a column or a group of them
                table.cell = ""
                table.section = step if step in ("tbody", "thead", "tfoot") else table.section
            elif step[1:] == table.cell or (table.cell != "caption" and step[1:] in ("tr", table.section)):
                table.cell = ""
    while tables:
        close()
    return top


@dataclass
class _Table:
    """An open table: the elements around it and in its cells, and the open cell or caption."""

    around: list[int]
    inside: list[int] = field(default_factory=list)
    cell: str = ""
    section: str = "tbody"


_REFERENCE = re.compile(r"&(?:#[0-9]+;?|#[xX][0-9A-Fa-f]+;?|[A-Za-z][A-Za-z0-9]*;?)")


def decode_attribute(value: str) -> str:
    """Decode character references as in an attribute value, where a name without its ``;`` is
    ordinary text when a letter, a digit or ``=`` follows (``?a=1&copy=2``)."""
    def decoded(match: re.Match) -> str:
        text = match.group()
        if text[1] != "#":
            open_ended = not text.endswith(";") and value[match.end():match.end() + 1] == "="
            if text[1:] not in html5 or open_ended:
                return text
        return _html.unescape(text)
    return _REFERENCE.sub(decoded, value)


@F.pandas_udf(StringType())
def _first_content(first: pd.Series, steps: pd.Series, places: pd.Series, contents: pd.Series) -> pd.Series:
    """``first`` with its references decoded, or, where there are steps, the content whose place comes
    first in :func:`tree_order`."""
    def chosen(value: str | None, page: str | None, at: Iterable[int] | None, values: Iterable[str] | None) -> str | None:
        if isinstance(page, str) and at is not None:
            rank = {number: i for i, number in enumerate(tree_order(page.split(" ")))}
            value = min(zip(at, values), key=lambda tag: rank[tag[0]])[1]
        return decode_attribute(value) if isinstance(value, str) and "&" in value else value

    return pd.Series([chosen(*row) for row in zip(first, steps, places, contents)], dtype=object)


def meta_property(tags: Column, prop: str, steps: Column | None = None) -> Column:
    """``content`` of the first of a page's :func:`meta_tags` whose property equals ``prop`` ignoring case,
    with references decoded: the first in tree order, given the page's :func:`table_steps`, else in
    source order."""
    steps = F.lit(None).cast("string") if steps is None else steps
    match = F.filter(tags, lambda t: t["property"] == F.lit(prop.lower()))
    several = F.when(steps.isNotNull() & (F.size(match) > 1), match)
    return _first_content(F.get(match, F.lit(0))["content"], steps, several["place"], several["content"])
