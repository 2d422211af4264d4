"""Meta-tag extraction, page store merging and pending fetches."""

from __future__ import annotations

import re
import datetime as dt
from html.parser import HTMLParser

import duckdb
import pytest
from pyspark.sql import functions as F

from larkspur.functions.html import decode_attribute, meta_property, meta_tags
from larkspur.jobs import links as link_jobs
from larkspur.jobs import streams as stream_jobs
from larkspur.plans import pages, pages_sql
from tests.helpers import assert_matches_sql, norm


class _MetaParser(HTMLParser):
    """Independent extraction with the standard-library HTML parser."""

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.found = {}

    def handle_starttag(self, tag, attrs):
        if tag != "meta":
            return
        first = {}
        for key, value in attrs:
            first.setdefault(key, value)
        prop = first.get("property")
        if prop is not None and prop.lower() not in self.found:
            self.found[prop.lower()] = first.get("content") or ""

    handle_startendtag = handle_starttag


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_page_metadata_matches_html_parser(spark, data_dir, scale):
    folder = f"{data_dir}/{scale}"
    current = duckdb.sql(
        f"SELECT url, arg_max(html, fetched_at) FROM '{folder}/fetched_pages.parquet' "
        f"WHERE http_status = 200 AND html IS NOT NULL GROUP BY url").fetchall()
    expected = {}
    for url, html in current:
        parser = _MetaParser()
        parser.feed(html)
        parser.close()
        expected[url] = tuple(parser.found.get(p) for p in pages.LINK_PROPERTIES.values())
    got = {r["url"]: tuple(r[c] for c in pages.LINK_PROPERTIES)
           for r in link_jobs.page_metadata(spark, folder).collect()}
    assert got == expected


# A made-up page with every decoy the extractor must skip.
PAGE = """<html><head><!-- <meta property="og:title" content="stale"> -->
<script>var s = '<meta property="og:type" content="js">';</script>
<meta name="og:title" content="decoy">
<META CONTENT='Tom &amp; Jerry&#39;s' PROPERTY='OG:TITLE'>
<meta property="og:title" content="second">
<meta property=og:type content=music.song>
<meta property="twitter:title">
<meta content="a > b; c – é" property="og:description">
</head><body></body></html>"""


def test_meta_decoys(spark):
    df = spark.createDataFrame([("u", PAGE)], "url STRING, html STRING")
    row = pages.page_metadata(df).collect()[0]
    assert row["full_title"] == "Tom & Jerry's"
    assert row["type"] == "music.song"
    assert row["title"] == ""
    assert row["description"] == "a > b; c – é"
    assert row["artist"] is None


FETCH = "url STRING, fetched_at TIMESTAMP, http_status INT, html STRING"


def fetches(spark, rows):
    return spark.createDataFrame(rows, FETCH)


@pytest.mark.parametrize("url", ["http://localhost/a b", "http://127.0.0.1/", "http://10.0.0.1/", "file:///etc/hostname", "no address", ""])
def test_addresses_that_cannot_be_fetched_count_as_failed(url):
    assert pages.http_fetcher(timeout=1)(url) == (None, None)


def test_later_failure_never_replaces_success(spark):
    t = [dt.datetime(2022, 3, d) for d in range(1, 5)]
    log = fetches(spark, [("a", t[0], 200, "<p>1</p>"), ("a", t[1], 503, None),
                          ("a", t[2], None, None), ("b", t[0], 404, None)])
    out = {r["url"]: tuple(r)[1:] for r in pages.merge_page_store(None, log).collect()}
    assert out == {"a": ("<p>1</p>", t[0], None, t[2]), "b": (None, None, 404, t[0])}


def test_same_instant_fetches_settle_the_same_in_any_batch_order(spark):
    t = dt.datetime(2022, 3, 1)
    rows = [("a", t, 200, "<p>old</p>"), ("a", t, 200, "<p>new</p>"),
            ("b", t, None, None), ("b", t, 503, None)]
    whole = sorted(map(tuple, pages.merge_page_store(None, fetches(spark, rows)).collect()))
    for first, second in [(rows[::2], rows[1::2]), (rows[1::2], rows[::2])]:
        store = pages.merge_page_store(None, fetches(spark, first))
        out = pages.merge_page_store(store, fetches(spark, second))
        assert sorted(map(tuple, out.collect())) == whole
    assert whole == [("a", "<p>old</p>", t, 200, t), ("b", None, None, 503, t)]


def test_store_merge_is_split_independent_and_idempotent(spark, sf001):
    log = spark.read.parquet(f"{sf001}/fetched_pages.parquet")
    whole = sorted(map(tuple, pages.merge_page_store(None, log).collect()), key=str)
    cut = dt.datetime(2022, 3, 15)
    first = pages.merge_page_store(None, log.where(log.fetched_at < cut))
    second = pages.merge_page_store(first, log.where(log.fetched_at >= cut))
    again = pages.merge_page_store(second, log.where(log.fetched_at >= cut))
    assert sorted(map(tuple, second.collect()), key=str) == whole
    assert sorted(map(tuple, again.collect()), key=str) == whole


@pytest.mark.parametrize("name", ["pending_page_fetches", "failed_link_lookups",
                                  "page_cache_upsert", "crawl_status_daily"])
def test_matches_reference_sql(spark, sf001, name):
    assert_matches_sql(getattr(link_jobs, name)(spark, sf001), sf001,
                       getattr(pages_sql, f"{name.upper()}_SQL"))


def test_fetched_pages_are_not_fetched_again_and_enrich_links(spark, sf001, scratch):
    for name in ["post_messages", "fetched_pages"]:
        spark.read.parquet(f"{sf001}/{name}.parquet").write.parquet(f"{scratch}/{name}.parquet")
    calls = spark.sparkContext.accumulator(0)

    def answers(url):
        return sum(url.encode()) % 2 == 0

    def fake_fetch(url):
        calls.add(1)
        return (200, "<meta property=og:title content=Fetched>") if answers(url) else (None, None)

    pending = {r["url"] for r in link_jobs.pending_page_fetches(spark, scratch).collect()}
    first = link_jobs.page_fetcher(spark, scratch, fetcher=fake_fetch, max_concurrency=4)
    assert {norm(r["url"]) for r in first.collect()} == pending and calls.value == len(pending)
    found = {url for url in pending if answers(url)}
    again = link_jobs.page_fetcher(spark, scratch, fetcher=fake_fetch, max_concurrency=4)
    assert found and {r["url"] for r in again.collect()} == pending - found
    links = stream_jobs.link_enrichment(spark, scratch).where(F.col("full_title") == "Fetched")
    assert {r["url"] for r in links.collect()} == found


def test_bucketed_store_upsert_is_incremental_and_idempotent(spark, sf001, scratch):
    log = spark.read.parquet(f"{sf001}/fetched_pages.parquet")
    whole = sorted(map(tuple, pages.merge_page_store(None, log).collect()), key=str)
    cut = dt.datetime(2022, 3, 15)
    path = f"{scratch}/store"
    link_jobs.upsert_page_store(spark, path, log.where(log.fetched_at < cut), buckets=8)
    link_jobs.upsert_page_store(spark, path, log.where(log.fetched_at >= cut), buckets=8)
    again = link_jobs.upsert_page_store(spark, path, log.where(log.fetched_at >= cut), buckets=8)
    assert sorted(map(tuple, again.select(*pages.STORE_COLUMNS).collect()), key=str) == whole


def test_long_meta_tag_is_read(spark):
    page = f'<meta data-x={"y" * 100_000} property="og:title" content="T">'
    df = spark.createDataFrame([(page,)], "html string")
    assert df.select(meta_property(meta_tags(F.col("html")), "og:title")).first()[0] == "T"


# Made-up, partly broken markup with the title that an HTML parser finds in it.
@pytest.mark.parametrize("page, title", [
    ('<a title="<meta property=og:title content=no>"><META content=\'a>b\' Property="OG:title">', "a>b"),
    ("<!--><meta property=og:title content=yes><!-- <meta property=og:title content=no>", "yes"),
    ('<script a=">">"<meta property=og:title content=no>"</script ><meta property=og:title>', ""),
    ('<p a"b><meta property=og:title content=q/>', "q/"),
    ('1 < 2 <meta property=og:title content=yes>', "yes"),
    ('<meta property="og:title content=never closed>', None),
    ("<meta " + 'a="b" ' * 50_000 + "property=og:title content=many>", "many"),
    ("<!-- " + "<" * 100_000, None)])
def test_whole_tags_are_read(spark, page, title):
    df = spark.createDataFrame([(page,)], "html string")
    assert df.select(meta_property(meta_tags(F.col("html")), "og:title")).first()[0] == title


def test_references_in_attributes():
    assert decode_attribute("?a=1&copy=2&region=eu") == "?a=1&copy=2&region=eu"
    assert decode_attribute("&copyx; &nosuch; &amp;&#39;&#x41;&not") == "&copyx; &nosuch; &'A\u00ac"


def _titles(body: str) -> str:
    """Made-up page: ``[x]`` in ``body`` stands for a title tag with content ``x``."""
    return re.sub(r"\[(\w+)\]", r'<meta property="og:title" content="\1">', f"<html><body>{body}</body></html>")


@pytest.mark.parametrize("body, first", [
    ("<table><tr><td>[cell]</td></tr>[moved]</table>", "moved"),
    ("<table><tr><td>[cell]<tr>[moved]</table>", "moved"),
    ("[before]<table><tr><td>[cell]</td>[moved]</table>", "before"),
    ("<table><tr><td>[cell]</td></tr></table>[after]", "cell"),
    ("<table><caption>[caption]</caption><tr>[moved]<td>[cell]</table>", "moved"),
    ("<TABLE><TR><TD>[outer]<table><tr><td>[inner]</td>[moved]</table></TABLE>", "outer"),
    ("<table><tr><td><table><tr><td>[inner]</td>[moved]</table>[outer]</table>", "moved"),
    ("<table><tr><td>[first]<table>x</table></td></tr></table><table>[second]</table>", "first"),
    ("<!-- <table> --><p title='<table>'></td>[plain]<td>[other]", "plain"),
    ("<table><tr><td>[open]</th>[still]", "open"),
])
def test_tags_directly_in_a_table_come_before_it(spark, body, first):
    df = spark.createDataFrame([("u", _titles(body)), ("none", "<table>")], "url STRING, html STRING")
    assert {r["url"]: r["full_title"] for r in pages.page_metadata(df).collect()} == {"u": first, "none": None}


def test_each_tag_is_split_into_attributes_once(spark):
    df = spark.createDataFrame([("<meta a=1 PROPERTY='og:x' property=second content>",), ("<meta property=og:y>",), (None,)], "html STRING")
    tags = df.select(meta_tags(F.col("html")).alias("tags"))
    # The page once, and every tag once for the names and once for the values of its attributes.
    assert tags._jdf.queryExecution().optimizedPlan().toString().count("regexp_extract_all(") == 3
    assert [r["tags"] and [tuple(t) for t in r["tags"]] for r in tags.collect()] == [[("og:x", "", 0)], [("og:y", "", 0)], None]
