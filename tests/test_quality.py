"""Quality and referential reports against reference SQL on the test tables."""

from __future__ import annotations

import pytest

from kiln.plans import quality
from tests.compare import assert_same_rows, duckdb_rows

CASES = [
    (quality.duplicate_keys_report, quality.DUPLICATE_KEYS_REPORT_SQL),
    (quality.fact_missing_dimensions_report, quality.FACT_MISSING_DIMENSIONS_SQL),
    (quality.orphan_order_lines_report, quality.ORPHAN_ORDER_LINES_SQL),
    (quality.future_dated_orders_report, quality.FUTURE_DATED_ORDERS_SQL),
    (quality.late_orders_report, quality.LATE_ORDERS_SQL),
    (quality.negative_stock_products_report, quality.NEGATIVE_STOCK_PRODUCTS_SQL),
    (quality.stock_reconciliation_report, quality.STOCK_RECONCILIATION_SQL),
    (quality.inventory_daily_balance_report, quality.INVENTORY_DAILY_BALANCE_SQL),
    (quality.unit_price_mismatch_report, quality.UNIT_PRICE_MISMATCH_SQL),
    (quality.line_total_mismatch_report, quality.LINE_TOTAL_MISMATCH_SQL),
    (quality.order_status_transitions_report, quality.ORDER_STATUS_TRANSITIONS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["small", "odd"])
def test_matches_reference_sql(spark, small_dir, odd_dir, job, sql, which):
    tables = small_dir if which == "small" else odd_dir
    assert_same_rows(job(spark, tables), duckdb_rows(tables, sql))
