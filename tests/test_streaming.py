"""Streaming jobs: stream equals batch, restarts neither lose nor repeat, and the hourly
jobs equal their reference SQL once the log is drained."""

from __future__ import annotations

import os
from collections import Counter

import pytest
from pyspark.sql import functions as F

from larkspur.jobs import streams
from larkspur.operators import sketches
from larkspur.plans import links, posts, posts_sql
from larkspur.sources.files import read_csv_sink
from larkspur.sources.tables import read_table, stream_table
from larkspur.streaming import jobs as stream_jobs
from larkspur.streaming.runner import drain
from tests.helpers import assert_matches_sql, rows

MESSAGE_SCHEMA = "msg_id BIGINT, msg_partition INT, msg_offset BIGINT, msg_ts TIMESTAMP, value STRING"


@pytest.mark.parametrize("name", ["archive_posts_by_language", "post_ingest_filter",
                                  "corrupt_message_quarantine", "hourly_music_link_counts",
                                  "trending_items_hourly", "redelivered_message_removal"])
def test_stream_matches_reference_sql(spark, sf001, name):
    assert_matches_sql(getattr(streams, name)(spark, sf001), sf001,
                       getattr(posts_sql, f"{name.upper()}_SQL"))


def split_log(spark, folder, scratch, parts=3):
    """Write the message log as ``parts`` files in msg_id order, in separate folders."""
    log = read_table(spark, folder, "post_messages")
    bounds = log.agg(F.min("msg_id"), F.max("msg_id")).collect()[0]
    step = (bounds[1] - bounds[0]) // parts + 1
    dirs = []
    for i in range(parts):
        lo = bounds[0] + i * step
        part = log.where((F.col("msg_id") >= lo) & (F.col("msg_id") < lo + step))
        path = f"{scratch}/part{i}"
        part.coalesce(1).write.parquet(path)
        dirs.append(path)
    return dirs


def copy_into(spark, src, dst):
    spark.read.parquet(src).coalesce(1).write.mode("append").parquet(dst)


def test_archive_restart_neither_loses_nor_repeats(spark, sf001, scratch):
    parts = split_log(spark, sf001, scratch)
    inbox, out, ck = f"{scratch}/inbox", f"{scratch}/archive", f"{scratch}/ck"
    copy_into(spark, parts[0], inbox)
    schema = spark.read.parquet(parts[0]).schema

    def run():
        source = spark.readStream.schema(schema).parquet(inbox)
        drain(stream_jobs.archive_messages(source, out, ck))

    run()
    run()  # restart with no new files: nothing is added
    copy_into(spark, parts[1], inbox)
    copy_into(spark, parts[2], inbox)
    run()
    archived = spark.read.parquet(out)
    log = read_table(spark, sf001, "post_messages")
    assert archived.count() == log.count()
    assert archived.select("msg_id").distinct().count() == log.count()
    joined = archived.join(log.select("msg_id", F.col("value").alias("v")), "msg_id")
    assert joined.where(F.col("value") != F.col("v")).count() == 0


def test_byte_limit_splits_a_backlog_into_batches(spark, sf001, scratch):
    parts = split_log(spark, sf001, scratch)
    table = f"{scratch}/tables/post_messages.parquet"
    for part in parts:
        copy_into(spark, part, table)
    source = stream_table(spark, f"{scratch}/tables", "post_messages", max_bytes_per_trigger=1)
    query = drain(stream_jobs.archive_messages(source, f"{scratch}/archive", f"{scratch}/ck"))
    batches = {p["batchId"] for p in query.recentProgress if p["numInputRows"] > 0}
    assert len(batches) == 3  # one file per batch: each file exceeds the limit on its own
    archived = spark.read.parquet(f"{scratch}/archive")
    assert archived.count() == read_table(spark, sf001, "post_messages").count()
    with pytest.raises(ValueError):
        stream_table(spark, f"{scratch}/tables", "post_messages", 1, 1)


def test_category_counts_survive_batches_and_restarts(spark, sf001, scratch):
    parts = split_log(spark, sf001, scratch)
    inbox, out, ck = f"{scratch}/inbox", f"{scratch}/counts", f"{scratch}/ck"
    schema = spark.read.parquet(parts[0]).schema
    meta = links.page_meta_table(read_table(spark, sf001, "fetched_pages")).cache()
    def run():
        source = spark.readStream.schema(schema).parquet(inbox)
        drain(stream_jobs.count_categories(source, meta, out, ck))

    for part in parts:
        copy_into(spark, part, inbox)
        run()
    # Forget that the last batch committed (this test's own checkpoint): the restart replays it.
    last = max(int(n) for n in os.listdir(f"{ck}/commits") if n.isdigit())
    for name in (str(last), f".{last}.crc"):
        if os.path.exists(f"{ck}/commits/{name}"):
            os.remove(f"{ck}/commits/{name}")
    run()
    got = {r["category"]: r["n_posts"] for r in spark.read.parquet(out).collect()}
    batch = links.classified_links(links.enrich(read_table(spark, sf001, "post_messages"), meta))
    expected = {r["category"]: r["n"] for r in batch.groupBy("category")
                .agg(F.count(F.lit(1)).alias("n")).collect()}
    assert got == expected


def test_routing_sink_round_trip_and_replay(spark, sf001, scratch):
    parts = split_log(spark, sf001, scratch, parts=2)
    inbox = f"{scratch}/inbox"
    schema = spark.read.parquet(parts[0]).schema
    meta = links.page_meta_table(read_table(spark, sf001, "fetched_pages")).cache()
    for part in parts:
        copy_into(spark, part, inbox)
        source = spark.readStream.schema(schema).parquet(inbox)
        drain(stream_jobs.route_links(source, meta, f"{scratch}/c", f"{scratch}/u", f"{scratch}/ck"))
    folders = {d for d in os.listdir(f"{scratch}/c") if d.startswith("category=")}
    assert folders == {f"category={c}" for c in links.CATEGORIES.values()}
    written = read_csv_sink(spark, f"{scratch}/c", streams.CLASSIFIED_SCHEMA)
    enriched = links.enrich(read_table(spark, sf001, "post_messages"), meta)
    expected = links.classified_links(enriched)
    cols = ["msg_id", "category", *links.LINK_RECORD[1:]]
    assert sorted(rows(written.select(*cols)), key=str) == sorted(rows(expected.select(*cols)), key=str)


def test_csv_sink_keeps_null_and_empty_apart(spark, scratch):
    from larkspur.sources.files import append_csv
    # Made-up records for the test, with separators, quotes and outer spaces in values.
    records = [(1, None, "", " a;b ", 'say "hi"\nbye'), (2, r"\N", r"\\N", r"a\N", "N")]
    df = spark.createDataFrame(records,
                               "id INT, a STRING, b STRING, c STRING, d STRING")
    assert append_csv(df, f"{scratch}/out")
    assert not append_csv(df.limit(0), f"{scratch}/out")
    back = read_csv_sink(spark, f"{scratch}/out", "id INT, a STRING, b STRING, c STRING, d STRING")
    assert sorted(tuple(r) for r in back.collect()) == records


def test_heavy_hitters_meet_the_stated_bounds(spark, sf001):
    got = {r["link"]: r["est_posts"] for r in streams.approx_heavy_hitter_links(spark, sf001).collect()}
    parsed = posts.music_link_posts(posts.parse_messages(read_table(spark, sf001, "post_messages")))
    exact = {r["link"]: r["n"] for r in parsed.groupBy(posts.item_link(F.col("first_url")).alias("link"))
             .agg(F.count(F.lit(1)).alias("n")).collect()}
    n = sum(exact.values())
    for link, count in exact.items():
        if count > 0.01 * n:
            assert link in got
        if count <= 0.005 * n:
            assert link not in got
    for link, est in got.items():
        assert abs(est - exact[link]) <= 0.001 * n


def test_misra_gries_bound_on_skewed_items(spark):
    # Made-up item stream: one very hot item, a few warm ones and a long tail.
    items = ([("hot",)] * 3000 + [(f"warm{i}",) for i in range(20) for _ in range(150)]
             + [(f"tail{i}",) for i in range(4000)])
    df = spark.createDataFrame(items, "item STRING").repartition(7)
    capacity = 50
    summary = sketches.merge(sketches.summarise(df, "item", capacity), capacity)
    counters = {r["item"]: r["cnt"] for r in summary.where(~F.col("is_total")).collect()}
    total = summary.where(F.col("is_total")).collect()[0]["cnt"]
    assert total == len(items) and len(counters) <= capacity
    exact = {"hot": 3000, **{f"warm{i}": 150 for i in range(20)}}
    for item, true in exact.items():
        est = counters.get(item, 0)
        assert true - len(items) / (capacity + 1) <= est <= true


@pytest.mark.parametrize("reverse", [False, True])
def test_hourly_counts_keep_late_posts_of_any_batch(spark, sf001, scratch, reverse):
    parts = split_log(spark, sf001, scratch)
    schema = spark.read.parquet(parts[0]).schema
    for part in reversed(parts) if reverse else parts:
        copy_into(spark, part, f"{scratch}/inbox")
        source = spark.readStream.schema(schema).parquet(f"{scratch}/inbox")
        drain(stream_jobs.count_by_hour(source, "user_id", f"{scratch}/out", f"{scratch}/ck"))
    whole = (posts.music_posts_by_time(read_table(spark, sf001, "post_messages"))
             .groupBy(F.date_trunc("hour", "created_ts").alias("window_start"), "user_id").agg(F.count("*")))
    assert Counter(rows(stream_jobs.hour_counts(spark, f"{scratch}/out", "user_id"))) == Counter(rows(whole))


def test_hours_are_emitted_when_due_and_corrected_later(spark, scratch):
    # Made-up posts by day and hour; the last one comes days late.
    def add(msg_id, day, hour, user):
        value = (f'{{"id":{msg_id},"text":"x","created_at":"Tue Mar {day:02d} {hour:02d}:30:00 +0000 2022",'
                 f'"user":{{"id":{user}}},"entities":{{"urls":[{{"expanded_url":"https://open.melodia.example/t"}}]}}}}')
        (spark.createDataFrame([(msg_id, 0, msg_id, None, value)], MESSAGE_SCHEMA)
         .write.mode("append").parquet(f"{scratch}/inbox"))
        source = spark.readStream.schema(MESSAGE_SCHEMA).parquet(f"{scratch}/inbox")
        drain(stream_jobs.count_by_hour(source, "user_id", scratch, f"{scratch}/ck", merge_every=2))
        return {(r[0].day, r[0].hour, r[1]): r[2]
                for r in stream_jobs.hour_counts(spark, scratch, "user_id", ended=False).collect()}

    assert add(1, 1, 5, 7) == {}
    assert add(2, 1, 17, 7) == {}  # 17:30 is less than 12 hours after 6:00
    assert add(3, 1, 18, 7) == {(1, 5, 7): 1}
    assert add(4, 3, 0, 8) == {(1, 5, 7): 1, (1, 17, 7): 1, (1, 18, 7): 1}
    assert add(5, 1, 5, 7) == {(1, 5, 7): 2, (1, 17, 7): 1, (1, 18, 7): 1}
    assert stream_jobs.hour_counts(spark, scratch, "user_id").count() == 4


def test_archive_continues_until_the_log_is_replaced(spark, sf001, scratch):
    log = read_table(spark, sf001, "post_messages")
    path = f"{scratch}/post_messages.parquet"
    log.where("msg_id % 2 = 0").coalesce(1).write.parquet(path)
    first = {f for f in streams.raw_post_archive(spark, scratch).inputFiles()}
    assert set(streams.raw_post_archive(spark, scratch).inputFiles()) == first
    log.where("msg_id % 2 = 1").coalesce(1).write.mode("append").parquet(path)
    both = streams.raw_post_archive(spark, scratch)
    assert first < set(both.inputFiles())
    assert Counter(rows(both.select("msg_id", "value"))) == Counter(rows(log.select("msg_id", "value")))
    log.limit(3).coalesce(1).write.mode("overwrite").parquet(path)
    assert streams.raw_post_archive(spark, scratch).count() == 3


def test_archive_takes_files_of_any_age(spark, sf001, scratch):
    log = read_table(spark, sf001, "post_messages")
    path = f"{scratch}/post_messages.parquet"
    log.where("msg_id % 2 = 0").coalesce(1).write.parquet(path)
    streams.raw_post_archive(spark, scratch)
    before = set(os.listdir(path))
    log.where("msg_id % 2 = 1").coalesce(1).write.mode("append").parquet(path)
    for name in set(os.listdir(path)) - before:
        old = os.path.getmtime(f"{path}/{name}") - 30 * 86_400
        os.utime(f"{path}/{name}", (old, old))
    assert streams.raw_post_archive(spark, scratch).count() == log.count()


@pytest.mark.parametrize("payload", ['{"delete":{"status":{"id":1}}}', '{"id":1} broken',
                                     '{"id":1,"text":"no link"}'])
def test_jobs_run_on_logs_without_music_links(spark, sf001, scratch, payload):
    # A made-up log of one message.
    message = spark.sql("SELECT 1L msg_id, 0 msg_partition, 0L msg_offset, TIMESTAMP'2022-03-01' msg_ts") \
        .withColumn("value", F.lit(payload))
    message.write.parquet(f"{scratch}/post_messages.parquet")
    read_table(spark, sf001, "fetched_pages").write.parquet(f"{scratch}/fetched_pages.parquet")
    for job in [streams.post_ingest_filter, streams.link_enrichment, streams.link_classification_sink,
                streams.unclassified_links, streams.link_category_counts_stream,
                streams.hourly_music_link_counts, streams.trending_items_hourly,
                streams.approx_heavy_hitter_links]:
        assert job(spark, scratch).count() == 0, job.__name__
    assert streams.corrupt_message_quarantine(spark, scratch).count() == 1
    assert streams.redelivered_message_removal(spark, scratch).count() == ("no link" in payload)
    assert streams.raw_post_archive(spark, scratch).first()["value"] == payload
