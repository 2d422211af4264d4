"""Products bought together, row numbers and recommendations, against brute-force versions."""

from __future__ import annotations

from collections import Counter
from itertools import permutations

import numpy as np
import pytest
from pyspark.sql import functions as F
from larkspur.jobs import retail as retail_jobs
from larkspur.operators import baskets
from larkspur.operators.numbering import number_rows
from larkspur.plans import retail_sql
from tests.helpers import assert_matches_sql


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_product_companions_match_reference_sql(spark, request, folder):
    path = request.getfixturevalue(folder)
    assert_matches_sql(retail_jobs.product_companions(spark, path), path, retail_sql.PRODUCT_COMPANIONS_SQL)


def test_pairs_of_groups_larger_than_a_part(spark, monkeypatch):
    monkeypatch.setattr(baskets, "SPLIT_AT", 40)
    rng = np.random.default_rng(4)
    groups = {g: {int(i) for i in rng.integers(0, 150, n)} for g, n in enumerate([300, 90, 41, 40, 5, 1, 2, 30])}
    members = [(g, i) for g, items in groups.items() for i in items for _ in range(1 + i % 2)] + [(None, 1), (3, None)]
    expected = Counter(pair for items in groups.values() for pair in permutations(items, 2))
    got = baskets.count_pairs(spark.createDataFrame(members, "g int, i int"), "g", "i").collect()
    assert len(got) == len(expected) and {(r[0], r[1]): r[2] for r in got} == expected


def test_row_numbers_have_no_gaps(spark):
    df = spark.range(1000).select((F.col("id") * 7919 % 1000).alias("x"), (F.col("id") % 3).alias("y")).repartition(6)
    rows = sorted((r["number"], r["y"], r["x"]) for r in number_rows(df, F.col("y").desc(), F.col("x")).collect())
    assert [r[0] for r in rows] == list(range(1000))
    assert [r[1:] for r in rows] == sorted((r[1:] for r in rows), key=lambda r: (-r[0], r[1]))
