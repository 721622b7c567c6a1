"""Rejected rows: reference SQL, and kept plus rejected rows rebuild each batch."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from kiln import schemas
from kiln.plans import silver
from tests.compare import assert_same_rows, duckdb_rows


@pytest.mark.parametrize("which", ["small", "odd"])
def test_rejected_rows_match_sql(spark, small_dir, odd_dir, which):
    tables = small_dir if which == "small" else odd_dir
    assert_same_rows(
        silver.silver_rejected_rows(spark, tables), duckdb_rows(tables, silver.SILVER_REJECTED_ROWS_SQL)
    )
    assert_same_rows(
        silver.reject_counts_by_rule(spark, tables), duckdb_rows(tables, silver.REJECT_COUNTS_BY_RULE_SQL)
    )


def test_kept_plus_rejected_equals_input(spark, odd_dir):
    bronze = silver.bronze_feeds(spark, odd_dir)
    for feed in schemas.FEEDS:
        kept = silver.CLEANERS[feed](bronze[feed]).groupBy("ingest_date").count()
        rejected = silver.rejected_rows(feed, bronze[feed]).groupBy("ingest_date").count()
        total = bronze[feed].groupBy("ingest_date").count()
        both = (
            total.alias("t")
            .join(kept.alias("k"), "ingest_date", "left")
            .join(rejected.alias("r"), "ingest_date", "left")
            .select(
                F.col("t.count").alias("n"),
                F.coalesce(F.col("k.count"), F.lit(0)).alias("k"),
                F.coalesce(F.col("r.count"), F.lit(0)).alias("r"),
            )
        )
        for row in both.collect():
            assert row.n == row.k + row.r, feed


def test_rejected_rows_keep_full_values(spark, odd_dir):
    raw = silver.bronze_feeds(spark, odd_dir)["orders"]
    rejected = silver.rejected_rows("orders", raw).drop("rule")
    # every rejected row is a real input row, raw timestamp included
    assert rejected.exceptAll(raw).count() == 0


def test_summary_equals_full_reject_rows_across_partitions(spark, odd_dir):
    bronze = {f: df.repartition(5) for f, df in silver.bronze_feeds(spark, odd_dir).items()}
    summary = silver.rejected_summary(bronze)
    full = None
    for feed in schemas.FEEDS:
        part = silver.rejected_rows(feed, bronze[feed]).select(
            F.lit(feed).alias("feed"), "ingest_date", F.col(schemas.FEED_KEYS[feed]).alias("record_key"), "rule"
        )
        full = part if full is None else full.unionByName(part)
    assert summary.exceptAll(full).count() == 0
    assert full.exceptAll(summary).count() == 0
