"""Tables merged while in use, the merged archive, the invoice ledger and repeatable database loads."""

from __future__ import annotations

import os
import uuid
from collections import Counter

import pytest
from pyspark.sql import functions as F

from larkspur.jobs import retail, streams
from larkspur.plans import ledger, posts_sql
from larkspur.plans.invoice_csv import parse_invoice_lines, valid_invoice_rows
from larkspur.sources import jdbc, parts
from larkspur.sources.tables import path_size, read_table
from larkspur.streaming import jobs as stream_jobs
from larkspur.streaming.runner import drain
from tests.helpers import assert_matches_sql, rows

DERBY = {"driver": "org.apache.derby.jdbc.EmbeddedDriver"}


def database() -> str:
    return f"jdbc:derby:memory:larkspur{uuid.uuid4().hex[:8]};create=true"


def test_merging_keeps_every_row_once_wherever_it_stops(spark, scratch):
    root = f"{scratch}/t"
    assert parts.read_parts(spark, root, "id BIGINT").count() == 0
    for number in range(4):
        parts.add_batch(spark.range(number * 10, number * 10 + 10, numPartitions=3), root, number)
    parts.add_batch(spark.range(99), root, 3)  # a repeated batch changes nothing
    read = lambda: sorted(r[0] for r in parts.read_parts(spark, root, "id BIGINT").collect())
    before = parts.read_parts(spark, root, "id BIGINT")
    parts.merge_parts(spark, root, "id BIGINT")
    assert read() == list(range(40)) and before.count() == 40
    assert parts.current_parts(spark, root) == [(0, 3, 1)]
    assert path_size(spark, f"{root}/0-3-1")[1] == 1
    assert len(parts.replaced_parts(spark, root)) == 4
    os.remove(f"{root}/0-3-1/_SUCCESS")  # as if the merge had stopped
    assert read() == list(range(40)) and len(parts.current_parts(spark, root)) == 4
    parts.add_batch(spark.range(40, 50), root, 4)
    parts.merge_parts(spark, root, "id BIGINT")
    parts.merge_parts(spark, root, "id BIGINT")
    assert read() == list(range(50)) and parts.current_parts(spark, root) == [(0, 4, 1)]


def test_full_files_are_not_merged_again(spark, scratch):
    root = f"{scratch}/t"
    parts.add_batch(spark.range(5000).coalesce(1), root, 0)
    parts.add_batch(spark.range(5000).coalesce(1), root, 1)
    parts.merge_parts(spark, root, "id BIGINT", file_bytes=1000)
    assert len(parts.current_parts(spark, root)) == 2


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_merged_archive_matches_reference_sql(spark, request, folder):
    folder = request.getfixturevalue(folder)
    for _ in range(2):  # the second run finds nothing new
        assert_matches_sql(streams.archive_compaction(spark, folder), folder, posts_sql.ARCHIVE_COMPACTION_SQL)


def test_archive_is_merged_while_its_stream_goes_on(spark, sf001, scratch):
    log = read_table(spark, sf001, "post_messages").limit(700).cache()
    log.repartition(7).write.parquet(f"{scratch}/inbox")

    def run():
        source = spark.readStream.schema(log.schema).option("maxFilesPerTrigger", "1").parquet(f"{scratch}/inbox")
        drain(stream_jobs.archive_and_merge(source, f"{scratch}/archive", f"{scratch}/ck", merge_every=3))

    run()
    log.withColumn("msg_id", F.col("msg_id") + 10**9).coalesce(1).write.mode("append").parquet(f"{scratch}/inbox")
    parts.merge_parts(spark, f"{scratch}/archive", stream_jobs.ARCHIVE_SCHEMA)
    run()
    archive = parts.read_parts(spark, f"{scratch}/archive", stream_jobs.ARCHIVE_SCHEMA)
    columns = ["msg_partition", "msg_offset", "value"]
    assert Counter(rows(archive.select(columns))) == Counter(rows(log.select(columns).union(log.select(columns))))
    assert len(parts.current_parts(spark, f"{scratch}/archive")) <= 3


def expected_ledger(lines):
    found = {}
    for r in valid_invoice_rows(parse_invoice_lines(lines)).collect():
        if r["InvoiceNo"] is not None:
            found.setdefault(r["InvoiceNo"], []).append(r)
    return {no: (len(rs), sum(r["Quantity"] for r in rs), pytest.approx(sum(r["Quantity"] * r["UnitPrice"] for r in rs)),
                 len({r["file_name"] for r in rs})) for no, rs in found.items()}


def as_dict(totals):
    return {r[0]: tuple(r)[1:] for r in totals.collect()}


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_ledger_equals_the_rows_of_all_files(spark, request, folder):
    folder = request.getfixturevalue(folder)
    expected = expected_ledger(read_table(spark, folder, "invoice_csv"))
    for _ in range(2):
        assert as_dict(retail.invoice_ledger(spark, folder)) == expected


# Made-up invoice files for the tests: invoice 1 is spread over both.
FILES = [("a.csv", 1, "header"), ("a.csv", 2, "1,X,MUG,2,1/1/2022 1:00,1.5,,UK"), ("a.csv", 3, "1,X,MUG,2,1/1/2022 1:00,1.5,,UK"),
         ("a.csv", 4, "broken"), ("b.csv", 1, "header"), ("b.csv", 2, "1,Y,CUP,1,1/1/2022 1:00,4.0,,UK"),
         ("b.csv", 3, "2,Y,CUP,5,1/1/2022 1:00,1.0,,UK"), ("b.csv", 4, ",Y,CUP,5,1/1/2022 1:00,1.0,,UK")]


def test_ledger_takes_files_in_any_order_and_once(spark, scratch):
    lines = spark.createDataFrame(FILES, "file_name STRING, line_no INT, line STRING")
    for order in (["b.csv", "a.csv", "b.csv"], ["a.csv", None]):
        root = f"{scratch}/{len(order)}"
        for name in order:
            ledger.load_files(spark, root, lines if name is None else lines.where(F.col("file_name") == name))
        assert as_dict(ledger.ledger(spark, root)) == {"1": (3, 5, 10.0, 2), "2": (1, 5, 5.0, 1)}


def test_database_takes_each_load_once(spark):
    url = database()
    lines = spark.createDataFrame([("1", 5), ("1", 5), ("2", None)], "code STRING, n INT")
    assert jdbc.load_jdbc(lines, url, "LINES", "monday", **DERBY)
    assert not jdbc.load_jdbc(lines, url, "LINES", "monday", **DERBY)
    assert jdbc.load_jdbc(lines.limit(1), url, "LINES", "tuesday", **DERBY)
    assert Counter(rows(jdbc.read_jdbc(spark, url, "LINES", **DERBY))) == {("1", 5.0): 3, ("2", None): 1}
    assert jdbc.load_jdbc(spark.createDataFrame([("1", 7)], "code STRING, n INT"), url, "LINES", "fix", key="code", **DERBY)
    assert Counter(rows(jdbc.read_jdbc(spark, url, "LINES", **DERBY))) == {("1", 7.0): 1, ("2", None): 1}


def test_ledger_in_database_catches_up_after_a_stop(spark, scratch):
    url, folder = database(), f"{scratch}/in"
    lines = spark.createDataFrame(FILES, "file_name STRING, line_no INT, line STRING")
    lines.where("file_name = 'a.csv'").write.parquet(f"{folder}/invoice_csv.parquet")
    retail.invoice_ledger(spark, folder, url, "LEDGER")
    lines.where("file_name = 'b.csv'").write.mode("append").parquet(f"{folder}/invoice_csv.parquet")
    retail.invoice_ledger(spark, folder)  # stopped before it reached the database
    for _ in range(2):
        retail.invoice_ledger(spark, folder, url, "LEDGER")
        assert as_dict(jdbc.read_jdbc(spark, url, "LEDGER")) == {"1": (3, 5, 10.0, 2), "2": (1, 5, 5.0, 1)}
