"""Order settling times and cohort revenue against reference SQL, and rows read per feed."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from kiln.plans import lifecycle, steps
from kiln.sources import raw_csv
from kiln.sources.feeds import read_feed_files
from tests.compare import assert_same_rows, duckdb_rows

CASES = [
    (lifecycle.order_fulfilment_lag, lifecycle.ORDER_FULFILMENT_LAG_SQL),
    (lifecycle.customer_cohort_revenue, lifecycle.CUSTOMER_COHORT_REVENUE_SQL),
    (lifecycle.retract_canceled_sales, lifecycle.RETRACT_CANCELED_SALES_SQL),
    (lifecycle.order_line_fates, lifecycle.ORDER_LINE_FATES_SQL),
]


@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, request, folder, job, sql):
    tables = request.getfixturevalue(folder)
    assert_same_rows(job(spark, tables), duckdb_rows(tables, sql))


def test_a_status_that_changes_back_settles_late(spark):
    """Made-up deliveries: completed, reopened, completed, completed again."""
    days = [(1, "completed"), (3, "processing"), (6, "completed"), (9, "completed")]
    rows = [("o", "c", dt.datetime(2025, 9, 1), s, dt.date(2025, 9, d)) for d, s in days]
    raw = spark.createDataFrame(rows, "order_id string, customer_id string, order_date timestamp_ntz, status string, ingest_date date")
    assert [tuple(r) for r in lifecycle.fulfilment_lag(raw).collect()] == [("completed", dt.date(2025, 9, 6), 1, 5.0, 5)]


def test_row_counts_are_rows_read(spark, small_dir):
    counts = {(r.feed, r.ingest_date): r.rows for r in steps.batch_row_counts(spark, small_dir).collect()}
    lines = raw_csv.data_lines(raw_csv.landed_lines(read_feed_files(spark, small_dir)))
    read = {(r.feed, r.ingest_date): r.n for r in lines.groupBy("feed", "ingest_date").agg(F.count("*").alias("n")).collect()}
    assert {k: n for k, n in counts.items() if n} == read
