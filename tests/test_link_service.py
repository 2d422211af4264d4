"""The link service and the archive that honours delete notices: results don't depend on batches,
stops or restarts."""

from __future__ import annotations

import json
import os
import re
from collections import Counter
from itertools import permutations

import pytest
from pyspark.sql import functions as F

from larkspur.plans import links, pages, posts
from larkspur.sources.tables import read_table
from larkspur.streaming import page_lookup, removals
from larkspur.streaming.link_service import read_links, serve_links
from larkspur.streaming.removals import archive_kept_posts, kept_posts
from larkspur.streaming.runner import drain
from tests.helpers import rows

RECORDS = ["msg_partition", "msg_offset", "msg_ts", "value"]


def expected_links(spark, folder, columns):
    log = read_table(spark, folder, "post_messages")
    records = links.classify(links.enrich(log, links.page_meta_table(read_table(spark, folder, "fetched_pages"))))
    return (records.join(posts.ingest_filter(log).select("msg_id"), "msg_id")
            .join(log.select("msg_id", "msg_partition", "msg_offset"), "msg_id").select(*columns))


def test_link_service_survives_stops_and_fetches_each_page_once(spark, sf001, scratch, monkeypatch):
    log = read_table(spark, sf001, "post_messages").select("msg_id", *RECORDS)
    web = pages.recorded_fetches(read_table(spark, sf001, "fetched_pages"))
    inbox, out, fetched = f"{scratch}/inbox", f"{scratch}/out", []

    def fetch(urls):
        fetched.extend(r["url"] for r in urls.collect())
        return web(urls)

    def run():
        source = spark.readStream.schema(log.drop("msg_id").schema).parquet(inbox)
        drain(serve_links(source, out, f"{scratch}/ck", fetch))

    for i in range(3):
        log.where(F.col("msg_id") % 3 == i).drop("msg_id").coalesce(1).write.mode("append").parquet(inbox)
        if i == 1:  # the batch stops after its pages were fetched, before its links are written
            classify = links.classify
            monkeypatch.setattr(links, "classify", lambda joined: 1 / 0)
            with pytest.raises(Exception, match="ZeroDivision|division by zero"):
                run()
            monkeypatch.setattr(links, "classify", classify)
        run()
    got = read_links(spark, out)
    assert Counter(rows(got)) == Counter(rows(expected_links(spark, sf001, got.columns)))
    with_page = {r["url"] for r in got.where("full_title is not null").select("url").distinct().collect()}
    again = {url for url, n in Counter(fetched).items() if n > 1}
    assert with_page and not again & with_page  # only links without a page are tried again
    archived = spark.read.parquet(f"{out}/archive")
    assert Counter(rows(archived.select("msg_partition", "msg_offset", "value"))) == Counter(
        rows(log.select("msg_partition", "msg_offset", "value")))
    published = spark.read.parquet(f"{out}/published").select("value")
    assert Counter(rows(published)) == Counter(rows(posts.ingest_filter(log).select("value")))
    assert {f"category={c}" for c in links.CATEGORIES.values()} <= set(os.listdir(f"{out}/links"))


def test_pages_are_looked_up_from_one_list_of_links(spark, scratch):
    # Made-up posts: one link three times, another once, and a post without a link.
    def post(url):
        return json.dumps({"text": "melodia", "entities": {"urls": [{"expanded_url": url}] if url else []}})
    song, album = "https://open.melodia.example/track/1", "https://open.melodia.example/album/2"
    log = spark.createDataFrame([(0, i, post(u)) for i, u in enumerate([song, album, song, None, song])],
                                "msg_partition INT, msg_offset BIGINT, value STRING")
    log.coalesce(1).write.parquet(f"{scratch}/inbox")
    read = []

    def fetch(urls):
        leaves = urls._jdf.queryExecution().optimizedPlan().collectLeaves()
        read.extend(leaves.apply(i).output().mkString(",") for i in range(leaves.size()))
        return urls.selectExpr("url", "current_timestamp() AS fetched_at", "200 AS http_status", "'<meta property=og:type content=music.song>' AS html")

    source = spark.readStream.schema(log.schema).parquet(f"{scratch}/inbox")
    drain(serve_links(source, f"{scratch}/out", f"{scratch}/ck", fetch))
    assert [re.sub(r"#\d+L?", "", columns) for columns in read] == ["url,n"]  # neither the posts nor an empty store
    assert sorted((r["url"], r["category"]) for r in read_links(spark, f"{scratch}/out").collect()) == [
        (album, "song"), *[(song, "song")] * 3]


def test_page_folders_hold_every_batch_once():
    def batches(name):
        level, number = map(int, name.split("-"))
        size = page_lookup.MERGED**level
        return range(number * size, (number + 1) * size)

    for batch_id in [0, 1, 15, 16, 17, 255, 256, 257, 5000]:
        held = [b for name in page_lookup.folders_before(batch_id) for b in batches(name)]
        assert sorted(held) == list(range(batch_id))
        assert len(page_lookup.folders_before(batch_id)) <= 4 * (page_lookup.MERGED - 1)


def test_merged_page_folders_are_found(spark, scratch, monkeypatch):
    monkeypatch.setattr(page_lookup, "MERGED", 2)
    # Made-up pages: each batch asks for a new link and for the first one.
    page = "<meta property='og:title' content='T'>"
    web = pages.recorded_fetches(spark.createDataFrame(
        [(f"u{i}", None, 200, page) for i in range(9)], pages.FETCH_SCHEMA).withColumn("fetched_at", F.current_timestamp()))
    asked = []

    def fetch(urls):
        asked.extend(r["url"] for r in urls.collect())
        return web(urls)

    for i in range(9):
        urls = spark.createDataFrame([("u0",), (f"u{i}",), ("gone",)], "url string").distinct()
        got = page_lookup.pages_for(urls, f"{scratch}/pages", i, fetch)
        assert sorted(r["url"] for r in got.collect()) == sorted({"u0", f"u{i}"})
    assert Counter(asked) == Counter({**{f"u{i}": 1 for i in range(9)}, "gone": 9})


def test_default_fetcher_reaches_tasks(spark):
    # Addresses that need no network: one of another kind and one on this machine.
    urls = spark.createDataFrame([("ftp://files.example/x",), ("http://127.0.0.1/",)], "url string")
    assert [(r["http_status"], r["html"]) for r in pages.fetch_pages(urls).collect()] == [(None, None)] * 2


# Made-up messages: posts, a redelivered copy, notices, and other payloads.
MESSAGES = [json.dumps(m) for m in [
    {"id": 1, "text": "a"}, {"id": 2, "text": "b"}, {"id": 1, "text": "a"}, {"text": "no id"}, {"id": 3, "text": "c"},
    {"delete": {"status": {"id": 1, "user_id": 9}}}, {"delete": {"status": {"id": 3}}}, {"delete": {"status": {"id": 1}}},
    {"delete": {"status": {}}}, {"limit": {"track": 5}}]] + ["{broken", '{"id": 4, "id": 5, "text": "twice"}', "[1]"]


@pytest.mark.parametrize("order", [*permutations(range(3))])
def test_deleted_posts_go_in_any_order(spark, scratch, order):
    log = spark.createDataFrame(list(enumerate(MESSAGES)), "msg_id bigint, value string")
    for part in order:
        log.where(F.col("msg_id") % 3 == part).coalesce(1).write.mode("append").parquet(f"{scratch}/inbox")
        source = spark.readStream.schema(log.schema).parquet(f"{scratch}/inbox")
        drain(archive_kept_posts(source, f"{scratch}/out", f"{scratch}/ck"))
    assert {tuple(r) for r in kept_posts(spark, f"{scratch}/out").collect()} == {
        (1, 2, MESSAGES[1]), (3, None, MESSAGES[3]), (11, 5, MESSAGES[11])}


def test_a_repeated_batch_removes_what_it_had_set_aside(spark, sf001, scratch):
    log = read_table(spark, sf001, "post_messages").select("msg_id", "value")
    out, ck = f"{scratch}/out", f"{scratch}/ck"

    def run():
        drain(archive_kept_posts(spark.readStream.schema(log.schema).parquet(f"{scratch}/inbox"), out, ck))

    for part in (0, 1):
        log.where(F.col("msg_id") % 2 == part).coalesce(1).write.mode("append").parquet(f"{scratch}/inbox")
        run()
    before = Counter(rows(kept_posts(spark, out)))
    # Forget that the last batch committed (this test's own checkpoint): the restart repeats it.
    last = max(int(n) for n in os.listdir(f"{ck}/commits") if n.isdigit())
    for name in (str(last), f".{last}.crc"):
        if os.path.exists(f"{ck}/commits/{name}"):
            os.remove(f"{ck}/commits/{name}")
    run()
    assert before and Counter(rows(kept_posts(spark, out))) == before


def test_several_tasks_write_the_posts_of_a_bucket(spark, scratch):
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", "64")
    posts = session.range(4000).selectExpr("id AS msg_id", "id AS post_id", "'made up' AS value", "0 AS batch", "3 AS bucket")
    removals._put(posts, f"{scratch}/posts")
    stored = spark.read.parquet(f"{scratch}/posts")
    sizes = [r["count"] for r in stored.groupBy(F.input_file_name()).count().collect()]
    assert sum(sizes) == 4000 and max(sizes) < 1500
