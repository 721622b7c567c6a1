"""Physical plan checks: pushdown, pruning, no Python in core jobs, shuffle counts."""

from __future__ import annotations

import pytest

from kiln.plans import gold, quality, sales, silver


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_row_level_cleanings_do_not_shuffle(spark, small_dir):
    for job in (silver.silver_order_items, silver.silver_inventory):
        plan = _plan(job(spark, small_dir))
        assert "Exchange" not in plan, job.__name__


def test_filters_and_columns_reach_the_scan(spark, small_dir):
    plan = _plan(silver.silver_order_items(spark, small_dir))
    assert "PushedFilters" in plan
    revenue = _plan(sales.daily_revenue_report(spark, small_dir))
    # the report recomputes line totals and never needs the product: neither
    # the source total nor the product id is read from the order-line file
    schemas_read = [part.split(">")[0] for part in revenue.split("ReadSchema: struct<")[1:]]
    assert "order_id:string,quantity:int,unit_price:double,ingest_date:date" in schemas_read
    assert not any("total_price" in s for s in schemas_read)


@pytest.mark.parametrize(
    "job",
    [
        silver.silver_customers,
        silver.silver_rejected_rows,
        gold.gold_fact_sales_latest,
        gold.gold_dim_products,
        sales.daily_revenue_report,
        sales.cohort_retention_report,
        quality.duplicate_keys_report,
        quality.inventory_daily_balance_report,
    ],
    ids=lambda j: j.__name__,
)
def test_core_jobs_run_without_python(spark, small_dir, job):
    plan = _plan(job(spark, small_dir))
    for node in ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas"):
        assert node not in plan


def test_dedup_is_a_partial_aggregation(spark, small_dir):
    plan = _plan(silver.silver_customers(spark, small_dir))
    assert "partial_min" in plan
    assert "Window" not in plan
