"""Jobs whose result SQL cannot state: checked against the batch plan, a brute-force
computation, or their stated error bound."""

from __future__ import annotations

from pyspark.sql import functions as F

from larkspur.jobs import links as link_jobs
from larkspur.jobs import loans as loan_jobs
from larkspur.jobs import retail as retail_jobs
from larkspur.jobs import streams
from larkspur.plans import links
from larkspur.sources.tables import read_table
from tests.helpers import rows


def batch_enriched(spark, folder):
    meta = links.page_meta_table(read_table(spark, folder, "fetched_pages"))
    return links.enrich(read_table(spark, folder, "post_messages"), meta)


def test_enrichment_stream_equals_batch(spark, sf001):
    streamed = streams.link_enrichment(spark, sf001)
    batch = links.link_enrichment(batch_enriched(spark, sf001))
    assert streamed.columns == batch.columns
    assert sorted(rows(streamed), key=str) == sorted(rows(batch), key=str)


def test_unclassified_dump_equals_batch(spark, sf001):
    streamed = streams.unclassified_links(spark, sf001)
    batch = links.unclassified_links(batch_enriched(spark, sf001))
    assert sorted(rows(streamed), key=str) == sorted(rows(batch), key=str)


def test_category_mart_brute_force(spark, sf001):
    records = links.classified_links(batch_enriched(spark, sf001)).collect()
    expected = {}
    for r in records:
        entry = expected.setdefault(r["category"], [0, set(), set()])
        entry[0] += 1
        if r["user"] is not None:
            entry[1].add(r["user"])
        entry[2].add(r["url"])
    got = {r["category"]: (r["n_posts"], r["n_users"], r["n_links"])
           for r in link_jobs.link_category_mart(spark, sf001).collect()}
    assert got == {c: (n, len(u), len(l)) for c, (n, u, l) in expected.items()}


def test_report_refresh_saves_every_report(spark, sf001):
    summary = {r["report"]: (r["path"], r["n_rows"])
               for r in loan_jobs.loan_reports_refresh(spark, sf001).collect()}
    assert set(summary) == set(loan_jobs.LOAN_REPORTS)
    book = read_table(spark, sf001, "loan_accounts")
    for name, report in loan_jobs.LOAN_REPORTS.items():
        path, n = summary[name]
        saved = spark.read.parquet(path)
        assert n == saved.count()
        assert sorted(rows(saved), key=str) == sorted(rows(report(book)), key=str)


def test_approx_customers_within_error(spark, data_dir):
    folder = f"{data_dir}/sf0.1"
    exact = {r["Country"]: r["n"] for r in read_table(spark, folder, "invoice_lines")
             .groupBy("Country").agg(F.countDistinct("CustomerID").alias("n")).collect()}
    approx = {r["Country"]: r["n_customers_approx"]
              for r in retail_jobs.approx_distinct_customers_by_country(spark, folder).collect()}
    assert set(approx) == set(exact)
    for country, n in exact.items():
        assert abs(approx[country] - n) <= (1 if n < 20 else 0.05 * n)


def test_category_count_stream_equals_batch(spark, sf001):
    streamed = streams.link_category_counts_stream(spark, sf001)
    batch = (links.classified_links(batch_enriched(spark, sf001)).groupBy("category")
             .agg(F.count(F.lit(1)).alias("n_posts")))
    assert streamed.columns == ["category", "n_posts"]
    assert sorted(rows(streamed)) == sorted(rows(batch))
