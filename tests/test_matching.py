"""Rows of some keys, picked from a history."""

from __future__ import annotations

from pyspark.sql import functions as F

from kiln.operators.matching import rows_of_keys


def test_rows_of_keys_keeps_repeats_and_shuffles_few_other_rows(spark):
    rows = spark.range(20_000).select((F.col("id") % 10_000).cast("string").alias("key"), F.lit(1).alias("n"))
    rows = rows.unionByName(spark.sql("SELECT CAST(NULL AS string) AS key, 1 AS n"))
    keys = spark.sql("SELECT explode(array('3', '3', '5000', '20000', NULL)) AS key")
    found = rows_of_keys(rows, keys, "key")
    assert sorted(r.key for r in found.collect()) == ["3", "3", "5000", "5000"]
    # The bitmap is applied before the join with the keys.
    plan = found._jdf.queryExecution().optimizedPlan().toString()
    assert plan.index("_marks") > plan.index("Join Inner") and "LeftSemi" not in plan
    assert rows_of_keys(rows, keys.limit(0), "key").count() == 0
