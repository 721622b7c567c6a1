"""Data quality and referential reports over raw feeds, silver and gold."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kiln import schemas
from kiln.operators.dedup import latest_per_key
from kiln.plans import gold
from kiln.plans.silver import CLEANERS
from kiln.sources.feeds import read_feed

BATCH = schemas.BATCH_COLUMN


def duplicate_keys(feed: str, raw: DataFrame) -> DataFrame:
    """Keys delivered more than once in one batch, with the number of rows and
    of distinct versions among them (NULL keys of a batch form one key).

    Identical rows are collapsed first (partial aggregation), so the second
    aggregation sees at most one row per distinct version.
    """
    key = schemas.FEED_KEYS[feed]
    versions = raw.groupBy(*raw.columns).agg(F.count(F.lit(1)).alias("_copies"))
    per_key = versions.groupBy(BATCH, key).agg(
        F.sum("_copies").alias("rows"), F.count(F.lit(1)).alias("versions")
    )
    return per_key.where(F.col("rows") > 1).select(
        F.lit(feed).alias("feed"),
        BATCH,
        F.col(key).alias("record_key"),
        "rows",
        "versions",
    )


def fact_missing_dimensions(fact: DataFrame, dim_products: DataFrame, dim_customers: DataFrame) -> DataFrame:
    """Fact rows whose product or customer id matches no dimension key.

    Each fact row is left-joined to the (unique-keyed) dimension, so the fact
    keeps its row count; a NULL id never matches and its rows count as one
    missing key.
    """
    parts = []
    for name, dim, key in (
        ("product", dim_products, "product_id"),
        ("customer", dim_customers, "customer_id"),
    ):
        keys = dim.where(F.col(key).isNotNull()).select(key, F.lit(True).alias("_hit"))
        joined = fact.select(key).join(keys, key, "left")
        missing = F.col("_hit").isNull()
        parts.append(
            joined.agg(
                F.count(F.lit(1)).alias("fact_rows"),
                F.count(F.when(missing, True)).alias("missing_rows"),
                (
                    F.countDistinct(F.when(missing, F.col(key)))
                    + F.coalesce(F.max(F.when(missing & F.col(key).isNull(), 1)), F.lit(0))
                ).alias("missing_keys"),
            ).select(F.lit(name).alias("dimension"), "fact_rows", "missing_rows", "missing_keys")
        )
    return parts[0].unionByName(parts[1])


def orphan_order_lines(items: DataFrame, orders: DataFrame) -> DataFrame:
    """Raw order lines whose order id never arrived in any order batch."""
    known = orders.where(F.col("order_id").isNotNull()).select("order_id").distinct()
    orphans = items.join(known, "order_id", "left_anti")
    return orphans.groupBy("order_id", BATCH).agg(
        F.count(F.lit(1)).alias("lines"),
        F.sum(F.col("quantity").cast("bigint")).alias("units"),
    )


def future_dated_orders(silver_orders: DataFrame) -> DataFrame:
    """Silver orders dated after the batch that delivered them."""
    return silver_orders.where(F.col("order_date") > F.col(BATCH)).select(
        "order_id",
        BATCH,
        "order_date",
        "status",
        F.datediff("order_date", BATCH).alias("days_ahead"),
    )


def late_orders(silver_orders: DataFrame, max_lag_days: int = 29) -> DataFrame:
    """Silver orders that arrived more than ``max_lag_days`` after their date."""
    lag = F.datediff(F.col(BATCH), F.col("order_date"))
    return silver_orders.where(F.col("order_date").isNotNull() & (lag > max_lag_days)).select(
        "order_id", BATCH, "order_date", "status", lag.alias("lag_days")
    )


def negative_stock_products(inventory: DataFrame, dim_products: DataFrame) -> DataFrame:
    """Balances below zero, with catalogue name and category when known."""
    neg = inventory.where(F.col("stock_quantity") < 0).select("product_id", "stock_quantity")
    dims = dim_products.where(F.col("product_id").isNotNull()).select("product_id", "name", "category")
    return neg.join(dims, "product_id", "left").select(
        "product_id", "stock_quantity", "name", "category"
    )


def stock_reconciliation(silver_products: DataFrame, inventory: DataFrame) -> DataFrame:
    """Latest catalogue stock versus net movements per product, and the gap."""
    latest = latest_per_key(
        silver_products.where(F.col("product_id").isNotNull()), ["product_id"], BATCH
    ).select("product_id", F.col("stock").alias("catalogue_stock"))
    net = inventory.where(F.col("product_id").isNotNull()).select(
        "product_id", F.col("stock_quantity").alias("net_movement")
    )
    both = latest.join(net, "product_id", "full_outer")
    return both.select(
        "product_id",
        "catalogue_stock",
        "net_movement",
        (F.col("catalogue_stock").cast("bigint") - F.col("net_movement")).alias("difference"),
    )


def inventory_daily_balance(silver_inventory: DataFrame) -> DataFrame:
    """Per product and calendar day: the day's net change and running balance.

    Movements are summed per day first, so the running-sum window holds one
    row per product and day, however many movements a product has.
    """
    daily = silver_inventory.groupBy(
        "product_id", F.col("timestamp").cast("date").alias("movement_date")
    ).agg(F.sum(F.col("change").cast("bigint")).alias("day_change"))
    w = (
        Window.partitionBy("product_id")
        .orderBy("movement_date")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return daily.withColumn("balance", F.sum("day_change").over(w))


def unit_price_mismatch(silver_items: DataFrame, dim_products: DataFrame) -> DataFrame:
    """Products sold at a unit price other than their current catalogue price."""
    dims = dim_products.where(F.col("product_id").isNotNull()).select(
        "product_id", F.col("price").alias("catalogue_price")
    )
    lines = silver_items.select("product_id", "unit_price").join(dims, "product_id", "inner")
    off = lines.where(F.col("unit_price") != F.col("catalogue_price"))
    return off.groupBy("product_id").agg(
        F.first("catalogue_price").alias("catalogue_price"),
        F.count(F.lit(1)).alias("lines"),
        F.min("unit_price").alias("min_unit_price"),
        F.max("unit_price").alias("max_unit_price"),
    )


def line_total_mismatch(raw_items: DataFrame, tolerance: float = 0.005) -> DataFrame:
    """Per batch: raw lines checked and lines whose total disagrees with
    quantity times unit price (a NULL total disagrees)."""
    checked = F.col("quantity").isNotNull() & F.col("unit_price").isNotNull()
    expected = F.col("quantity").cast("double") * F.col("unit_price")
    bad = F.col("total_price").isNull() | (F.abs(F.col("total_price") - expected) > tolerance)
    return raw_items.groupBy(BATCH).agg(
        F.count(F.when(checked, True)).alias("rows_checked"),
        F.count(F.when(checked & bad, True)).alias("rows_mismatched"),
    )


def order_status_transitions(raw_orders: DataFrame) -> DataFrame:
    """How statuses change between successive deliveries of the same order.

    A delivery's status is the smallest non-NULL status of the order's rows in
    that batch; one row per (order, batch) feeds the per-order window.
    """
    per_batch = (
        raw_orders.where(F.col("order_id").isNotNull())
        .groupBy("order_id", BATCH)
        .agg(F.min("status").alias("status"))
    )
    w = Window.partitionBy("order_id").orderBy(BATCH)
    pairs = per_batch.select(
        F.lag("status").over(w).alias("from_status"),
        F.col("status").alias("to_status"),
        F.lag(BATCH).over(w).alias("_previous"),
    ).where(F.col("_previous").isNotNull())
    return pairs.groupBy("from_status", "to_status").agg(F.count(F.lit(1)).alias("transitions"))


# Jobs over a folder of typed feed tables.


def _silver(spark, tables_dir, feed):
    return CLEANERS[feed](read_feed(spark, tables_dir, feed))


def duplicate_keys_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    out = None
    for feed in ("customers", "products", "orders", "inventory_updates"):
        part = duplicate_keys(feed, read_feed(spark, tables_dir, feed))
        out = part if out is None else out.unionByName(part)
    return out


def fact_missing_dimensions_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    run_date = gold.run_date_of(spark, tables_dir)
    return fact_missing_dimensions(
        gold.gold_fact_sales_latest(spark, tables_dir, run_date),
        gold.gold_dim_products(spark, tables_dir, run_date),
        gold.gold_dim_customers(spark, tables_dir, run_date),
    )


def orphan_order_lines_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return orphan_order_lines(
        read_feed(spark, tables_dir, "order_items"), read_feed(spark, tables_dir, "orders")
    )


def future_dated_orders_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return future_dated_orders(_silver(spark, tables_dir, "orders"))


def late_orders_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return late_orders(_silver(spark, tables_dir, "orders"))


def negative_stock_products_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    run_date = gold.run_date_of(spark, tables_dir)
    return negative_stock_products(
        gold.gold_current_inventory(spark, tables_dir, run_date),
        gold.gold_dim_products(spark, tables_dir, run_date),
    )


def stock_reconciliation_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    run_date = gold.run_date_of(spark, tables_dir)
    return stock_reconciliation(
        _silver(spark, tables_dir, "products"),
        gold.gold_current_inventory(spark, tables_dir, run_date),
    )


def inventory_daily_balance_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return inventory_daily_balance(_silver(spark, tables_dir, "inventory_updates"))


def unit_price_mismatch_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return unit_price_mismatch(
        _silver(spark, tables_dir, "order_items"), gold.gold_dim_products(spark, tables_dir)
    )


def line_total_mismatch_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return line_total_mismatch(read_feed(spark, tables_dir, "order_items"))


def order_status_transitions_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return order_status_transitions(read_feed(spark, tables_dir, "orders"))


# Reference SQL (DuckDB) over the raw feed views.

_S = f"WITH {gold.SILVER_CTES_SQL}"

DUPLICATE_KEYS_REPORT_SQL = " UNION ALL ".join(
    f"""SELECT '{feed}' AS feed, ingest_date, {key} AS record_key, sum(c) AS rows, count(*) AS versions
    FROM (SELECT *, count(*) AS c FROM feed_{feed} GROUP BY ALL) v
    GROUP BY ingest_date, {key} HAVING sum(c) > 1"""
    for feed, key in (
        ("customers", "customer_id"),
        ("products", "product_id"),
        ("orders", "order_id"),
        ("inventory_updates", "update_id"),
    )
)

FACT_MISSING_DIMENSIONS_SQL = f"""{_S}, {gold.FACT_SALES_LATEST_CTE_SQL}, {gold.DIM_PRODUCTS_CTE_SQL},
{gold.DIM_CUSTOMERS_CTE_SQL}
SELECT 'product' AS dimension, count(*) AS fact_rows,
       count(*) FILTER (WHERE p.product_id IS NULL) AS missing_rows,
       count(DISTINCT f.product_id) FILTER (WHERE p.product_id IS NULL)
         + max(CASE WHEN p.product_id IS NULL AND f.product_id IS NULL THEN 1 ELSE 0 END) AS missing_keys
FROM fact_sales_latest f LEFT JOIN (SELECT product_id FROM dim_products WHERE product_id IS NOT NULL) p
  ON f.product_id = p.product_id
UNION ALL
SELECT 'customer', count(*), count(*) FILTER (WHERE c.customer_id IS NULL),
       count(DISTINCT f.customer_id) FILTER (WHERE c.customer_id IS NULL)
         + max(CASE WHEN c.customer_id IS NULL AND f.customer_id IS NULL THEN 1 ELSE 0 END)
FROM fact_sales_latest f LEFT JOIN (SELECT customer_id FROM dim_customers WHERE customer_id IS NOT NULL) c
  ON f.customer_id = c.customer_id
"""

ORPHAN_ORDER_LINES_SQL = """
SELECT order_id, ingest_date, count(*) AS lines, CAST(sum(quantity) AS BIGINT) AS units
FROM feed_order_items i
WHERE order_id IS NULL OR order_id NOT IN (SELECT order_id FROM feed_orders WHERE order_id IS NOT NULL)
GROUP BY order_id, ingest_date
"""

FUTURE_DATED_ORDERS_SQL = f"""{_S}
SELECT order_id, ingest_date, order_date, status, CAST(order_date - ingest_date AS INTEGER) AS days_ahead
FROM silver_orders WHERE order_date > ingest_date
"""

LATE_ORDERS_SQL = f"""{_S}
SELECT order_id, ingest_date, order_date, status, CAST(ingest_date - order_date AS INTEGER) AS lag_days
FROM silver_orders WHERE order_date IS NOT NULL AND ingest_date - order_date > 29
"""

NEGATIVE_STOCK_PRODUCTS_SQL = f"""{_S}, {gold.CURRENT_INVENTORY_CTE_SQL}, {gold.DIM_PRODUCTS_CTE_SQL}
SELECT i.product_id, i.stock_quantity, p.name, p.category
FROM current_inventory i LEFT JOIN dim_products p ON i.product_id = p.product_id
WHERE i.stock_quantity < 0
"""

STOCK_RECONCILIATION_SQL = f"""{_S}, {gold.CURRENT_INVENTORY_CTE_SQL},
latest AS (SELECT product_id, stock FROM (
  SELECT *, row_number() OVER (PARTITION BY product_id ORDER BY ingest_date DESC) AS rn
  FROM silver_products WHERE product_id IS NOT NULL) t WHERE rn = 1)
SELECT coalesce(l.product_id, i.product_id) AS product_id, l.stock AS catalogue_stock,
       i.stock_quantity AS net_movement, CAST(l.stock AS BIGINT) - i.stock_quantity AS difference
FROM latest l FULL OUTER JOIN (SELECT * FROM current_inventory WHERE product_id IS NOT NULL) i
  ON l.product_id = i.product_id
"""

INVENTORY_DAILY_BALANCE_SQL = f"""{_S},
d AS (SELECT product_id, CAST("timestamp" AS DATE) AS movement_date, CAST(sum(change) AS BIGINT) AS day_change
      FROM silver_inventory GROUP BY 1, 2)
SELECT product_id, movement_date, day_change,
       CAST(sum(day_change) OVER (PARTITION BY product_id ORDER BY movement_date
                                  ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS BIGINT) AS balance
FROM d
"""

UNIT_PRICE_MISMATCH_SQL = f"""{_S}, {gold.DIM_PRODUCTS_CTE_SQL}
SELECT i.product_id, any_value(p.price) AS catalogue_price, count(*) AS lines,
       min(i.unit_price) AS min_unit_price, max(i.unit_price) AS max_unit_price
FROM silver_order_items i JOIN dim_products p ON i.product_id = p.product_id
WHERE i.unit_price <> p.price
GROUP BY i.product_id
"""

LINE_TOTAL_MISMATCH_SQL = """
SELECT ingest_date, count(*) AS rows_checked,
       count(*) FILTER (WHERE total_price IS NULL
                        OR abs(total_price - CAST(quantity AS DOUBLE) * unit_price) > 0.005) AS rows_mismatched
FROM feed_order_items WHERE quantity IS NOT NULL AND unit_price IS NOT NULL
GROUP BY ingest_date
"""

ORDER_STATUS_TRANSITIONS_SQL = """
WITH b AS (SELECT order_id, ingest_date, min(status) AS status FROM feed_orders
           WHERE order_id IS NOT NULL GROUP BY 1, 2),
p AS (SELECT lag(status) OVER (PARTITION BY order_id ORDER BY ingest_date) AS from_status,
             status AS to_status,
             lag(ingest_date) OVER (PARTITION BY order_id ORDER BY ingest_date) AS prev
      FROM b)
SELECT from_status, to_status, count(*) AS transitions FROM p WHERE prev IS NOT NULL GROUP BY 1, 2
"""
