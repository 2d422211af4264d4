"""Small relational operators on hand-built rows."""

from __future__ import annotations

from larkspur.functions.posts import json_shape
from larkspur.operators.dedup import count_copies, earliest_per_key, with_group_stats
from larkspur.operators.extremes import extreme_keys
from larkspur.operators.skew import hot_keys, split_hot_join
from larkspur.plans.retail import with_country_counts
from larkspur.sources.files import read_json_lines
from pyspark.sql import functions as F


def test_count_copies_treats_null_as_a_value(spark):
    df = spark.createDataFrame([(1, None), (1, None), (1, "a")], "k INT, v STRING")
    assert set(map(tuple, count_copies(df).collect())) == {(1, None, 2), (1, "a", 1)}


def test_earliest_per_key(spark):
    df = spark.createDataFrame([("p", 3, "x"), ("p", 1, "y"), ("q", 2, "z")],
                               "k STRING, t INT, v STRING")
    out = earliest_per_key(df, "k", [F.col("t")], ["t", "v"], count_name="n")
    assert sorted(map(tuple, out.collect())) == [("p", 1, "y", 2), ("q", 2, "z", 1)]


def test_extreme_keys_empty_input(spark):
    df = spark.createDataFrame([], "k STRING, total BIGINT")
    assert extreme_keys(df, "k", "total").count() == 0


def test_group_stats_and_country_counts(spark):
    df = spark.createDataFrame([("a", 1.0), ("a", 3.0), ("b", 5.0)], "k STRING, v DOUBLE")
    out = {(r["k"], r["v"]): (r["avg_v"], r["sum_v"]) for r in with_group_stats(df, "k", "v").collect()}
    assert out == {("a", 1.0): (2.0, 4.0), ("a", 3.0): (2.0, 4.0), ("b", 5.0): (5.0, 5.0)}
    lines = spark.createDataFrame([("A", "UK"), ("B", "UK"), ("C", None)], "StockCode STRING, Country STRING")
    counted = {r["StockCode"]: r["coun"] for r in with_country_counts(lines).collect()}
    assert counted == {"A": 2, "B": 2}


def test_json_shape_and_permissive_reader(spark, scratch):
    # Made-up payloads for the test, one of them broken.
    df = spark.createDataFrame([('{"a":1}',), ('{"b":"x"}',), ("{broken",)], "value STRING")
    assert json_shape(df).collect()[0]["schema"] == "OBJECT<a: BIGINT, b: STRING>"
    path = f"{scratch}/lines.json"
    with open(path, "w") as fh:
        fh.write('{"a":1}\n{broken\n')
    back = read_json_lines(spark, path, "a INT, _corrupt_record STRING").collect()
    assert [(r["a"], r["_corrupt_record"]) for r in back] == [(1, None), (None, "{broken")]


def test_sized_session_leaves_the_caller_alone(spark):
    from larkspur.session import BYTES_PER_PARTITION, sized_session
    before = spark.conf.get("spark.sql.shuffle.partitions")
    small = sized_session(spark, 1000)
    large = sized_session(spark, 10**6 * BYTES_PER_PARTITION)
    assert spark.conf.get("spark.sql.shuffle.partitions") == before
    floor = min(int(before), spark.sparkContext.defaultParallelism)
    assert int(small.conf.get("spark.sql.shuffle.partitions")) == floor
    assert large.conf.get("spark.sql.shuffle.partitions") == before
    assert small.conf.get("spark.sql.session.timeZone") == spark.conf.get("spark.sql.session.timeZone")


def test_split_hot_join_equals_the_plain_join(spark):
    # One hot key with a third of the rows, a NULL key, keys without a right row.
    left_rows = ([(i, "hot") for i in range(300)] + [(1000 + i, f"k{i % 50}") for i in range(590)]
                 + [(2000 + i, None) for i in range(10)] + [(3000, "absent")])
    left = spark.createDataFrame(left_rows, "id INT, k STRING").persist()
    right = spark.createDataFrame([("hot", 1), ("k1", 2), ("k7", None), ("unused", 4)],
                                  "k STRING, v INT")
    assert hot_keys(left, "k", 8) == ["hot"]
    assert len(hot_keys(left, "k", 200)) <= 200
    for how in ("left", "inner"):
        for parts in (1, 8, 200):
            got = sorted(map(tuple, split_hot_join(left, right, "k", how, parts).collect()),
                         key=str)
            want = sorted(map(tuple, left.join(right, "k", how).collect()), key=str)
            assert got == want
    counts = left.groupBy("k").agg(F.count("*").alias("n"))
    assert hot_keys(left, "k", 8, counts) == ["hot"]
    assert sorted(hot_keys(left, "k", 80, counts)) == sorted(hot_keys(left, "k", 80))
    assert hot_keys(left, "k", 8, counts.where("k is null")) == []
    empty = left.where(F.lit(False))
    assert split_hot_join(empty, right, "k", "left", 8).count() == 0
    assert split_hot_join(left, right.where(F.lit(False)), "k", "left", 8).count() == left.count()
