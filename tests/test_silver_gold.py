"""Silver cleaning and gold modelling against reference SQL on the test tables."""

from __future__ import annotations

import pytest

from kiln.plans import gold, silver
from tests.compare import assert_same_rows, duckdb_rows

CASES = [
    (silver.silver_customers, silver.SILVER_CUSTOMERS_SQL),
    (silver.silver_products, silver.SILVER_PRODUCTS_SQL),
    (silver.silver_orders, silver.SILVER_ORDERS_SQL),
    (silver.silver_order_items, silver.SILVER_ORDER_ITEMS_SQL),
    (silver.silver_inventory, silver.SILVER_INVENTORY_SQL),
    (gold.gold_fact_sales, gold.GOLD_FACT_SALES_SQL),
    (gold.gold_fact_sales_latest, gold.GOLD_FACT_SALES_LATEST_SQL),
    (gold.gold_dim_customers, gold.GOLD_DIM_CUSTOMERS_SQL),
    (gold.gold_dim_products, gold.GOLD_DIM_PRODUCTS_SQL),
    (gold.gold_current_inventory, gold.GOLD_CURRENT_INVENTORY_SQL),
    (gold.gold_as_of, gold.GOLD_AS_OF_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["small", "odd"])
def test_matches_reference_sql(spark, small_dir, odd_dir, job, sql, which):
    tables = small_dir if which == "small" else odd_dir
    assert_same_rows(job(spark, tables), duckdb_rows(tables, sql))
