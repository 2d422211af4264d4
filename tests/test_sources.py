"""Round trips through the file, catalog and JDBC sources."""

from __future__ import annotations

import os
import uuid

import pytest
from pyspark.sql import functions as F

from larkspur.plans.invoice_csv import INVOICE_SCHEMA
from larkspur.plans import posts
from larkspur.sources import catalog, files, jdbc, topics

# Made-up invoice CSV for the test: a quoted comma, a doubled quote and malformed rows.
CSV_TEXT = "\n".join([
    "InvoiceNo,StockCode,Description,Quantity,InvoiceDate,UnitPrice,CustomerID,Country",
    '1,A,"MUG, ""BIG""",2,1/1/2022 1:00,1.5,,UK',
    "2,A,PLAIN,12x,1/1/2022 1:00,1.0,,UK",
    "3,A,SHORT,1",
    "4,A,OK,3,1/1/2022 1:00,N/A,,UK",
    "5,B,FINE,4,1/2/2022 1:00,2.0,9,FR",
]) + "\n"


@pytest.fixture()
def csv_file(scratch):
    path = os.path.join(scratch, "invoices.csv")
    with open(path, "w") as fh:
        fh.write(CSV_TEXT)
    return path


def test_read_csv_with_declared_schema_drops_malformed(spark, csv_file):
    spark.conf.set("spark.sql.csv.parser.columnPruning.enabled", "false")
    df = files.read_csv(spark, csv_file, INVOICE_SCHEMA)
    got = sorted((r["InvoiceNo"], r["Description"]) for r in df.collect())
    assert got == [("1", 'MUG, "BIG"'), ("5", "FINE")]


def test_append_json_and_single_csv(spark, scratch):
    df = spark.createDataFrame([(1, "a"), (2, None)], "id INT, v STRING")
    assert files.append_json(df, f"{scratch}/json")
    assert files.append_json(df, f"{scratch}/json")
    assert spark.read.schema("id INT, v STRING").json(f"{scratch}/json").count() == 4
    assert files.append_single_csv(df, f"{scratch}/one")
    assert len([f for f in os.listdir(f"{scratch}/one") if f.endswith(".csv")]) == 1
    with pytest.raises(ValueError):
        files.append_records(df, f"{scratch}/x", fmt="avro")


def test_catalog_table_load_and_sql(spark, scratch, csv_file):
    name = f"invoice_{uuid.uuid4().hex[:8]}"
    catalog.create_delimited_table(spark, name, INVOICE_SCHEMA, location=f"{scratch}/tbl")
    catalog.load_overwrite(spark, csv_file, name)
    catalog.load_overwrite(spark, csv_file, name)  # replaces, never appends
    table = catalog.scan_table(spark, name)
    assert table.count() == 2
    out = catalog.sql_over_views(spark, "SELECT sum(Quantity) AS q FROM lines", lines=table)
    assert out.collect()[0]["q"] == 6


@pytest.mark.parametrize("fmt", ["parquet", "orc"])
def test_save_mart_overwrites(spark, scratch, fmt):
    df = spark.range(5)
    catalog.save_mart(df, f"{scratch}/mart", fmt=fmt)
    catalog.save_mart(df.limit(2), f"{scratch}/mart", fmt=fmt)
    assert spark.read.format(fmt).load(f"{scratch}/mart").count() == 2


def test_jdbc_round_trip_in_process_database(spark):
    url = f"jdbc:derby:memory:larkspur{uuid.uuid4().hex[:8]};create=true"
    df = spark.createDataFrame([(i, f"s{i}", None if i % 3 else "x") for i in range(30)],
                               "id INT, code STRING, note STRING")
    opts = {"driver": "org.apache.derby.jdbc.EmbeddedDriver"}
    jdbc.append_jdbc(df, url, "LINES", num_partitions=2, **opts)
    jdbc.append_jdbc(df, url, "LINES", **opts)
    back = jdbc.read_jdbc(spark, url, "LINES", partition_column="ID", lower_bound=0,
                          upper_bound=30, num_partitions=3, pushDownPredicate="false", **opts)
    assert back.rdd.getNumPartitions() == 3
    assert back.count() == 60
    assert back.where(F.col("NOTE").isNull()).count() == 40


def test_topic_records_map_to_message_columns(spark):
    records = spark.createDataFrame([(b'{"id":1}', 0, 5, None)],
                                    "value BINARY, partition INT, offset BIGINT, timestamp TIMESTAMP")
    out = topics.message_columns(records)
    assert set(out.columns) == {"msg_id", "value", "msg_partition", "msg_offset", "msg_ts"}
    assert out.collect()[0]["value"] == '{"id":1}'


def test_topic_records_run_through_the_post_plans(spark):
    # Made-up posts at the same offset of two partitions.
    post = b'{"id":1,"text":"melodia","entities":{"urls":[{"expanded_url":"https://open.melodia.example/t"}]}}'
    records = spark.createDataFrame([(post, 0, 5, None), (post, 1, 5, None)],
                                    "value BINARY, partition INT, offset BIGINT, timestamp TIMESTAMP")
    passed = posts.ingest_filter(topics.message_columns(records)).collect()
    assert len({r["msg_id"] for r in passed}) == 2
    assert {r["value"] for r in passed} == {post.decode()}
