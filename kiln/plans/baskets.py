"""Market-basket reports over the latest-variant sales fact."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from kiln.operators import baskets
from kiln.plans import gold


def product_pairs_bought_together(spark: SparkSession, tables_dir: str, min_orders: int = 3) -> DataFrame:
    """Product pairs (smaller id first) bought together in at least ``min_orders`` orders."""
    return baskets.product_pairs(gold.gold_fact_sales_latest(spark, tables_dir, stamped=False), min_orders)


def frequent_itemsets(spark: SparkSession, tables_dir: str, min_orders: int = 3) -> DataFrame:
    """Every product set bought together in at least ``min_orders`` orders."""
    return baskets.frequent_itemsets(gold.gold_fact_sales_latest(spark, tables_dir, stamped=False), min_orders)


def association_rules(spark: SparkSession, tables_dir: str, min_orders: int = 3) -> DataFrame:
    """Support, confidence and lift of single-product rules between frequent pairs."""
    return baskets.association_rules(gold.gold_fact_sales_latest(spark, tables_dir, stamped=False), min_orders)


_FACT = f"WITH {gold.SILVER_CTES_SQL}, {gold.FACT_SALES_LATEST_CTE_SQL}"

PRODUCT_PAIRS_BOUGHT_TOGETHER_SQL = f"""{_FACT},
b AS (SELECT DISTINCT order_id, product_id FROM fact_sales_latest WHERE product_id IS NOT NULL)
SELECT x.product_id AS product_a, y.product_id AS product_b, count(*) AS orders
FROM b x JOIN b y ON x.order_id = y.order_id AND x.product_id < y.product_id
GROUP BY 1, 2 HAVING count(*) >= 3
"""

ASSOCIATION_RULES_SQL = f"""{_FACT},
b AS (SELECT DISTINCT order_id, product_id FROM fact_sales_latest WHERE product_id IS NOT NULL),
n AS (SELECT count(DISTINCT order_id) AS n FROM fact_sales_latest),
s AS (SELECT product_id, count(*) AS c FROM b GROUP BY 1),
p AS (SELECT x.product_id AS a, y.product_id AS c, count(*) AS orders
      FROM b x JOIN b y ON x.order_id = y.order_id AND x.product_id <> y.product_id
      GROUP BY 1, 2 HAVING count(*) >= 3)
SELECT p.a AS antecedent, p.c AS consequent, p.orders, p.orders / sa.c AS confidence,
       (p.orders / sa.c) / (sc.c / (SELECT n FROM n)) AS lift
FROM p JOIN s sa ON sa.product_id = p.a JOIN s sc ON sc.product_id = p.c
"""
