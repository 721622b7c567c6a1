"""Sales reports against reference SQL, and approximate reports against exact counts."""

from __future__ import annotations

import math

import pytest

from kiln.plans import sales
from tests.compare import assert_same_rows, duckdb_rows

CASES = [
    (sales.sql_sales_by_status, sales.SALES_BY_STATUS_SQL),
    (sales.sql_sales_by_category, sales.SALES_BY_CATEGORY_SQL),
    (sales.daily_revenue_report, sales.DAILY_REVENUE_SQL),
    (sales.basket_stats_by_day_report, sales.BASKET_STATS_BY_DAY_SQL),
    (sales.top_products_by_revenue, sales.TOP_PRODUCTS_BY_REVENUE_SQL),
    (sales.top_customers_by_revenue, sales.TOP_CUSTOMERS_BY_REVENUE_SQL),
    (sales.customer_rfm_report, sales.CUSTOMER_RFM_SQL),
    (sales.cohort_retention_report, sales.COHORT_RETENTION_SQL),
    (sales.customer_first_order_report, sales.CUSTOMER_FIRST_ORDER_SQL),
    (sales.category_daily_revenue_report, sales.CATEGORY_DAILY_REVENUE_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["small", "odd"])
def test_matches_reference_sql(spark, small_dir, odd_dir, job, sql, which):
    tables = small_dir if which == "small" else odd_dir
    assert_same_rows(job(spark, tables), duckdb_rows(tables, sql))


def test_distinct_customer_estimate_within_bound(spark, odd_dir):
    exact = dict(
        duckdb_rows(
            odd_dir,
            sales._FACT
            + " SELECT order_date, count(DISTINCT customer_id) FROM fact_sales_latest"
            " WHERE order_date IS NOT NULL GROUP BY 1",
        )
    )
    rows = sales.approx_distinct_customers_by_day(spark, odd_dir).collect()
    assert {r.order_date for r in rows} == set(exact)
    for r in rows:
        assert abs(r.customers_estimate - exact[r.order_date]) <= 0.05 * exact[r.order_date] + 2


def test_price_quantiles_rank_bound(spark, odd_dir):
    got = {r.category: r for r in sales.approx_price_quantiles_by_category(spark, odd_dir).collect()}
    sql = (
        f"WITH {sales.gold.SILVER_CTES_SQL}, {sales.gold.DIM_PRODUCTS_CTE_SQL} "
        "SELECT p.category, list(i.unit_price ORDER BY i.unit_price) FROM silver_order_items i "
        "LEFT JOIN dim_products p USING (product_id) GROUP BY 1"
    )
    for category, prices in duckdb_rows(odd_dir, sql):
        n = len(prices)
        r = got[category]
        assert r.lines == n
        tol = max(1, math.floor(0.01 * n))
        for q, value in ((0.5, r.p50), (0.9, r.p90)):
            target = math.ceil(q * n)
            lo, hi = prices[max(0, target - 1 - tol)], prices[min(n - 1, target - 1 + tol)]
            assert lo <= value <= hi


def test_heavy_hitters_bound(spark, odd_dir):
    sql = (
        f"WITH {sales.gold.SILVER_CTES_SQL} "
        "SELECT product_id, count(*), (SELECT count(*) FROM silver_order_items) "
        "FROM silver_order_items GROUP BY 1"
    )
    exact = {pid: (c, n) for pid, c, n in duckdb_rows(odd_dir, sql)}
    n = next(iter(exact.values()))[1]
    got = {r.product_id: r.lines_estimate for r in sales.approx_heavy_hitter_products(spark, odd_dir).collect()}
    for pid, (c, _) in exact.items():
        if c >= 0.01 * n:
            assert pid in got
        if c < 0.005 * n:
            assert pid not in got
        if pid in got:
            assert abs(got[pid] - c) <= 0.005 * n
