"""Deduplication operators on small hand-built rows, including odd ones."""

from __future__ import annotations

from collections import Counter

from pyspark.sql import functions as F

from kiln.operators.dedup import first_per_key, latest_per_key, mark_first_per_key

ROWS = [
    # key, a, b
    ("k1", "x", 2),
    ("k1", "x", 2),
    ("k1", None, 1),
    ("k1", "a", None),
    (None, "n", 1),
    (None, "m", 1),
    ("k2", "z", 5),
] + [("hot", "same", 1)] * 40 + [("hot", "other", 0)] * 3 + [("hot2", "a", 1)] * 40 + [("hot2", "b", 1)] * 2


def _df(spark, partitions):
    return spark.createDataFrame(ROWS, "key string, a string, b int").repartition(partitions)


def test_first_per_key_nulls_last(spark):
    got = {r.key: (r.a, r.b) for r in first_per_key(_df(spark, 3), ["key"], ["a", "b"]).collect()}
    assert got == {"k1": ("a", None), None: ("m", 1), "k2": ("z", 5), "hot": ("other", 0), "hot2": ("a", 1)}


def test_latest_per_key(spark):
    df = spark.createDataFrame(
        [("p", "2025-09-01", 1), ("p", "2025-09-03", 2), ("p", "2025-09-02", 3), (None, "2025-09-01", 4)],
        "key string, d string, v int",
    ).withColumn("d", F.col("d").cast("date"))
    got = {r.key: r.v for r in latest_per_key(df, ["key"], "d").collect()}
    assert got == {"p": 2, None: 4}


def test_mark_first_keeps_one_per_key_across_splits(spark):
    for partitions in (1, 4, 9):
        marked = mark_first_per_key(_df(spark, partitions), ["key"], ["a", "b"]).collect()
        assert Counter((r.key, r.a, r.b) for r in marked) == Counter(ROWS)
        kept = [(r.key, r.a, r.b) for r in marked if r._kept]
        assert sorted(kept, key=str) == sorted(
            [("k1", "a", None), (None, "m", 1), ("k2", "z", 5), ("hot", "other", 0), ("hot2", "a", 1)], key=str
        )


def test_mark_first_leaves_rows_of_single_keys_where_they_are(spark):
    rows = spark.range(0, 10_000, 1, 4).select((F.col("id") % 9_900).alias("key"), "id", F.spark_partition_id().alias("at"))
    marked = mark_first_per_key(rows, ["key"], ["id"])
    assert marked.where("_kept").count() == 9_900 and marked.count() == 10_000
    assert marked.where(F.spark_partition_id() == F.col("at")).count() > 9_000
