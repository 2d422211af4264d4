"""Link records: classification laws, field projection and reports."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from larkspur.jobs import links as link_jobs
from larkspur.plans import links
from larkspur.sources.tables import read_table


@pytest.fixture(scope="module")
def enriched(spark, data_dir):
    folder = f"{data_dir}/sf0.01"
    meta = links.page_meta_table(read_table(spark, folder, "fetched_pages"))
    return links.enrich(read_table(spark, folder, "post_messages"), meta).cache()


def test_classified_and_unclassified_partition_the_records(enriched):
    classified = links.classified_links(enriched)
    unclassified = links.unclassified_links(enriched)
    ids = {r["msg_id"] for r in classified.select("msg_id").collect()}
    other = {r["msg_id"] for r in unclassified.select("msg_id").collect()}
    assert not ids & other
    assert ids | other == {r["msg_id"] for r in enriched.select("msg_id").collect()}
    assert set(r["category"] for r in classified.select("category").distinct().collect()) <= \
        set(links.CATEGORIES.values())


def test_unclassified_reasons(enriched):
    rows = links.unclassified_links(enriched).join(
        enriched.select("msg_id", "has_page"), "msg_id").collect()
    for r in rows:
        if not r["has_page"]:
            assert r["reason"] == "no_page" and r["type"] is None
        elif r["type"] is None:
            assert r["reason"] == "no_type"
        else:
            assert r["reason"] == "other_type" and r["type"] not in links.CATEGORIES


def test_field_projection(enriched):
    out = links.link_field_values(enriched, "artist")
    assert out.columns == ["msg_id", "value"]
    assert out.count() == enriched.count()
    with pytest.raises(ValueError):
        links.link_field_values(enriched, "user")


def test_mart_counts_add_up(spark, sf001, enriched):
    mart = link_jobs.link_category_mart(spark, sf001)
    total = mart.agg(F.sum("n_posts")).collect()[0][0]
    assert total == links.classified_links(enriched).count()


def test_approx_users_within_error(enriched):
    classified = links.classified_links(enriched)
    exact = {r["category"]: r["n"] for r in
             classified.groupBy("category").agg(F.countDistinct("user").alias("n")).collect()}
    approx = {r["category"]: r["n_users_approx"]
              for r in links.approx_users_by_category(classified).collect()}
    for cat, n in exact.items():
        assert abs(approx[cat] - n) <= (1 if n < 20 else 0.05 * n)


def test_top_artists_brute_force(enriched):
    rows = enriched.where(F.col("post_id").isNotNull()).collect()
    first = {}
    for r in sorted(rows, key=lambda r: (r["msg_ts"], r["msg_id"])):
        first.setdefault(r["post_id"], r)
    per = {}
    for r in first.values():
        artist = (r["artist"] or "").strip()
        if artist:
            per.setdefault(artist, []).append(r["url"].split("?")[0])
    ranked = sorted(per.items(), key=lambda kv: (-len(kv[1]), kv[0]))[:20]
    expected = [(i + 1, a, len(u), len(set(u))) for i, (a, u) in enumerate(ranked)]
    got = [tuple(r) for r in links.top_artists(enriched).orderBy("rank").collect()]
    assert got == expected
