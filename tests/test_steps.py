"""Single pipeline steps against reference SQL, and the sinks' laws."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from kiln.plans import steps
from tests.compare import assert_same_rows, duckdb_rows

SQL_CASES = [
    (steps.filter_not_null, steps.FILTER_NOT_NULL_SQL),
    (steps.filter_not_future_date, steps.FILTER_NOT_FUTURE_DATE_SQL),
    (steps.filter_positive, steps.FILTER_POSITIVE_SQL),
    (steps.filter_non_empty, steps.FILTER_NON_EMPTY_SQL),
    (steps.filter_non_zero, steps.FILTER_NON_ZERO_SQL),
    (steps.filter_not_future_ts, steps.FILTER_NOT_FUTURE_TS_SQL),
    (steps.filter_allowed_values, steps.FILTER_ALLOWED_VALUES_SQL),
    (steps.project_columns, steps.PROJECT_COLUMNS_SQL),
    (steps.dedup_in_batch, steps.DEDUP_IN_BATCH_SQL),
    (steps.dedup_latest, steps.DEDUP_LATEST_SQL),
    (steps.agg_sum, steps.AGG_SUM_SQL),
    (steps.agg_max, steps.AGG_MAX_SQL),
    (steps.fn_trim, steps.FN_TRIM_SQL),
    (steps.fn_to_date, steps.FN_TO_DATE_SQL),
    (steps.fn_line_total, steps.FN_LINE_TOTAL_SQL),
    (steps.sink_batch, steps.SINK_BATCH_SQL),
    (steps.scan_history, steps.SCAN_HISTORY_SQL),
]


@pytest.mark.parametrize("job,sql", SQL_CASES, ids=[c[0].__name__ for c in SQL_CASES])
def test_matches_reference_sql(spark, odd_dir, job, sql):
    assert_same_rows(job(spark, odd_dir), duckdb_rows(odd_dir, sql))


def test_scan_batch_reads_one_partition(spark, small_dir):
    one = steps.scan_batch(spark, small_dir)
    plan = one._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(ingest_date" in plan
    dates = {r[0] for r in one.select("ingest_date").distinct().collect()}
    assert len(dates) == 1


def test_snapshot_and_warehouse_keep_one_copy(spark, small_dir):
    snap = steps.sink_snapshot(spark, small_dir)
    assert snap.select("ingest_date").distinct().count() == 1
    assert snap.count() == snap.select("product_id").distinct().count()
    held = steps.sink_warehouse(spark, small_dir)
    from kiln.plans import gold

    assert held.count() == gold.gold_fact_sales_latest(spark, small_dir).count()


def test_keep_first_is_first_line(spark, small_dir):
    kept = steps.dedup_keep_first(spark, small_dir)
    assert kept.count() == kept.select("customer_id").distinct().count()
    assert kept.where(F.col("customer_id").isNull()).count() <= 1
