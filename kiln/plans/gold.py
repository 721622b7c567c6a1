"""Gold star schema rebuilt from all silver history.

Gold is a snapshot: every table is recomputed from every silver batch (or
every batch up to a date, for point-in-time results) and stamped with the run
date. Join strategy is left to Catalyst and adaptive execution: dimension
joins become broadcasts when the runtime size of the small side is under
``spark.sql.autoBroadcastJoinThreshold``, otherwise sort-merge joins with skew
splitting.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kiln import schemas
from kiln.operators.dedup import latest_per_key
from kiln.plans.silver import (
    CLEANERS,
    SILVER_CUSTOMERS_SQL,
    SILVER_INVENTORY_SQL,
    SILVER_ORDER_ITEMS_SQL,
    SILVER_ORDERS_SQL,
    SILVER_PRODUCTS_SQL,
)
from kiln.session import fresh_folder
from kiln.sources.feeds import read_feed
from kiln.sources.tables import store_bucketed

BATCH = schemas.BATCH_COLUMN


def stamp(df: DataFrame, run_date: dt.date | str | None) -> DataFrame:
    """Add the constant batch column ``ingest_date`` (the run date); a report
    that does not need the stamp passes ``None`` and gets the rows unstamped."""
    if run_date is None:
        return df
    return df.withColumn(BATCH, F.lit(str(run_date)).cast("date"))


def up_to(df: DataFrame, as_of: dt.date | str | None) -> DataFrame:
    """Silver batches with ``ingest_date <= as_of`` (all when ``as_of`` is None)."""
    if as_of is None:
        return df
    return df.where(F.col(BATCH) <= F.lit(str(as_of)).cast("date"))


def latest_batch_date(df: DataFrame) -> dt.date:
    """The greatest batch date present (one value reaches the driver)."""
    value = df.agg(F.max(BATCH)).first()[0]
    if value is None:
        raise ValueError("no batches present")
    return value


def _fact_join(orders: DataFrame, items: DataFrame) -> DataFrame:
    """Order headers joined to their lines on a non-NULL order id, as fact rows.

    A join on the column name keeps one ``order_id`` and never confuses the
    two sides, even when both derive from the same source.
    """
    lines = items.select("order_id", "product_id", "quantity", "unit_price", "total_price")
    return orders.join(lines, "order_id", "inner")


def fact_sales_all_history(
    silver_orders: DataFrame, silver_items: DataFrame, run_date
) -> DataFrame:
    """Every silver order row joined to every silver line of the same order id,
    whatever their batches (an order and its lines delivered twice give each
    line four times). NULL order ids never match."""
    joined = _fact_join(silver_orders.drop(BATCH), silver_items)
    return stamp(joined.select(*schemas.FACT_SALES_COLUMNS), run_date)


def latest_orders(silver_orders: DataFrame) -> DataFrame:
    """Each order's header from its latest silver batch (NULL ids dropped)."""
    o = silver_orders.where(F.col("order_id").isNotNull())
    return latest_per_key(o, ["order_id"], BATCH)


def latest_order_lines(silver_items: DataFrame) -> DataFrame:
    """For each order, all lines of its latest line batch; repeats stay.

    The batch test is written ``>=`` the order's latest batch (equivalent to
    ``=`` for a maximum) so that ``order_id`` is the only join key: the lines
    are then partitioned by order id once, and the fact join that follows
    reuses that partitioning instead of shuffling the lines again.
    """
    i = silver_items.where(F.col("order_id").isNotNull())
    last = i.groupBy(F.col("order_id").alias("_last_order_id")).agg(F.max(BATCH).alias("_last_batch"))
    return i.join(
        last,
        (F.col("order_id") == F.col("_last_order_id")) & (F.col(BATCH) >= F.col("_last_batch")),
        "left_semi",
    )


def fact_sales_latest(silver_orders: DataFrame, silver_items: DataFrame, run_date) -> DataFrame:
    """Sales fact counting each order once: the latest order header joined to
    the lines of the order's latest line batch. Equals the all-history fact
    when every order and its lines arrive once."""
    joined = _fact_join(latest_orders(silver_orders).drop(BATCH), latest_order_lines(silver_items))
    return stamp(joined.select(*schemas.FACT_SALES_COLUMNS), run_date)


def fact_sales_latest_by_header_batch(silver_orders: DataFrame, silver_items: DataFrame) -> DataFrame:
    """The latest fact with ``ingest_date`` = the batch of the header row used."""
    joined = _fact_join(latest_orders(silver_orders), latest_order_lines(silver_items))
    return joined.select(*schemas.FACT_SALES_COLUMNS, BATCH)


def dim_customers(silver_customers: DataFrame, run_date) -> DataFrame:
    """Latest silver record per customer id (NULL ids form one customer)."""
    latest = latest_per_key(silver_customers, ["customer_id"], BATCH)
    return stamp(latest.select(*schemas.DIM_CUSTOMERS_COLUMNS), run_date)


def dim_products(silver_products: DataFrame, run_date) -> DataFrame:
    """Latest silver record per product id, without stock."""
    latest = latest_per_key(silver_products, ["product_id"], BATCH)
    return stamp(latest.select(*schemas.DIM_PRODUCTS_COLUMNS), run_date)


def current_inventory(silver_inventory: DataFrame, run_date) -> DataFrame:
    """Net signed movement and last movement time per product (NULL ids one
    group); products that never moved are absent; may be negative."""
    agg = silver_inventory.groupBy("product_id").agg(
        F.sum(F.col("change").cast("bigint")).alias("stock_quantity"),
        F.max("timestamp").alias("last_updated"),
    )
    return stamp(agg, run_date)


GOLD_TABLES = ("fact_sales", "dim_customers", "dim_products", "current_inventory")


def build_gold(silver: dict[str, DataFrame], run_date, as_of=None, fact_variant: str = "latest") -> dict[str, DataFrame]:
    """The four gold tables from silver batches up to ``as_of`` (default: all)."""
    s = {k: up_to(v, as_of) for k, v in silver.items()}
    fact_builder = fact_sales_latest if fact_variant == "latest" else fact_sales_all_history
    return {
        "fact_sales": fact_builder(s["orders"], s["order_items"], run_date),
        "dim_customers": dim_customers(s["customers"], run_date),
        "dim_products": dim_products(s["products"], run_date),
        "current_inventory": current_inventory(s["inventory_updates"], run_date),
    }


def fact_sales_from_buckets(orders: str, items: str, spark: SparkSession) -> DataFrame:
    """The latest fact from two catalog tables bucketed by ``order_id``.

    Orders and lines with one id lie in buckets of one number, so neither side is
    shuffled, however often the fact is rebuilt.
    """
    return fact_sales_latest(spark.table(orders), spark.table(items), None)


# Jobs over a folder of typed feed tables standing as bronze.


def run_date_of(spark, tables_dir: str) -> dt.date:
    """Default run date: the latest batch date landed in any feed (one job
    over the batch column of the five feeds)."""
    dates = None
    for feed in schemas.FEEDS:
        part = read_feed(spark, tables_dir, feed).select(BATCH)
        dates = part if dates is None else dates.unionByName(part)
    latest = dates.agg(F.max(BATCH)).first()[0]
    if latest is None:
        raise ValueError(f"no batches under {tables_dir}")
    return latest


def _silver(spark, tables_dir: str, feed: str) -> DataFrame:
    return CLEANERS[feed](read_feed(spark, tables_dir, feed))


def gold_fact_sales(spark, tables_dir: str, run_date=None) -> DataFrame:
    run_date = run_date or run_date_of(spark, tables_dir)
    return fact_sales_all_history(
        _silver(spark, tables_dir, "orders"), _silver(spark, tables_dir, "order_items"), run_date
    )


def gold_fact_sales_latest(spark, tables_dir: str, run_date=None, stamped: bool = True) -> DataFrame:
    """The latest fact; ``stamped=False`` skips computing the run date for
    reports that do not return it."""
    if stamped:
        run_date = run_date or run_date_of(spark, tables_dir)
    return fact_sales_latest(
        _silver(spark, tables_dir, "orders"), _silver(spark, tables_dir, "order_items"), run_date
    )


def gold_fact_sales_bucketed(spark: SparkSession, tables_dir: str, buckets: int = 16) -> DataFrame:
    """The latest fact, built without a shuffle from silver stored in buckets of order ids."""
    folder = fresh_folder(spark, "bucketed")
    names = {}
    for feed in ("orders", "order_items"):
        names[feed] = f"{feed}_{uuid.uuid4().hex}"
        store_bucketed(_silver(spark, tables_dir, feed), names[feed], f"{folder}/{feed}", "order_id", buckets)
    return fact_sales_from_buckets(names["orders"], names["order_items"], spark)


def gold_dim_customers(spark, tables_dir: str, run_date=None) -> DataFrame:
    run_date = run_date or run_date_of(spark, tables_dir)
    return dim_customers(_silver(spark, tables_dir, "customers"), run_date)


def gold_dim_products(spark, tables_dir: str, run_date=None) -> DataFrame:
    run_date = run_date or run_date_of(spark, tables_dir)
    return dim_products(_silver(spark, tables_dir, "products"), run_date)


def gold_current_inventory(spark, tables_dir: str, run_date=None) -> DataFrame:
    run_date = run_date or run_date_of(spark, tables_dir)
    return current_inventory(_silver(spark, tables_dir, "inventory_updates"), run_date)


def gold_as_of(spark, tables_dir: str, as_of_date: str = "2025-09-15") -> DataFrame:
    """Stock balance per product as it stood after batch ``as_of_date``: only
    silver batches up to that date count, so later batches change nothing."""
    silver = up_to(_silver(spark, tables_dir, "inventory_updates"), as_of_date)
    return current_inventory(silver, as_of_date)


# Reference SQL (DuckDB) for the gold tables, over the raw feed views.


SILVER_CTES_SQL = f"""
silver_customers AS ({SILVER_CUSTOMERS_SQL}),
silver_products AS ({SILVER_PRODUCTS_SQL}),
silver_orders AS ({SILVER_ORDERS_SQL}),
silver_order_items AS ({SILVER_ORDER_ITEMS_SQL}),
silver_inventory AS ({SILVER_INVENTORY_SQL}),
run AS (SELECT max(d) AS run_date FROM (
  SELECT max(ingest_date) AS d FROM feed_customers UNION ALL
  SELECT max(ingest_date) FROM feed_products UNION ALL
  SELECT max(ingest_date) FROM feed_orders UNION ALL
  SELECT max(ingest_date) FROM feed_order_items UNION ALL
  SELECT max(ingest_date) FROM feed_inventory_updates) m)
"""

FACT_SALES_LATEST_CTE_SQL = """
latest_orders AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY ingest_date DESC) AS rn
                 FROM silver_orders WHERE order_id IS NOT NULL) t WHERE rn = 1),
latest_lines AS (
  SELECT * FROM (SELECT *, max(ingest_date) OVER (PARTITION BY order_id) AS last_batch
                 FROM silver_order_items WHERE order_id IS NOT NULL) t
  WHERE ingest_date = last_batch),
fact_sales_latest AS (
  SELECT o.order_id, o.customer_id, l.product_id, o.order_date, l.quantity, l.unit_price,
         l.total_price, o.status, (SELECT run_date FROM run) AS ingest_date
  FROM latest_orders o JOIN latest_lines l ON o.order_id = l.order_id)
"""

GOLD_FACT_SALES_SQL = f"""
WITH {SILVER_CTES_SQL}
SELECT o.order_id, o.customer_id, l.product_id, o.order_date, l.quantity, l.unit_price,
       l.total_price, o.status, (SELECT run_date FROM run) AS ingest_date
FROM silver_orders o JOIN silver_order_items l ON o.order_id = l.order_id
"""

GOLD_FACT_SALES_LATEST_SQL = f"""
WITH {SILVER_CTES_SQL}, {FACT_SALES_LATEST_CTE_SQL}
SELECT * FROM fact_sales_latest
"""

DIM_CUSTOMERS_CTE_SQL = """
dim_customers AS (
  SELECT customer_id, name, email, address, created_at, (SELECT run_date FROM run) AS ingest_date
  FROM (SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY ingest_date DESC) AS rn
        FROM silver_customers) t WHERE rn = 1)
"""

DIM_PRODUCTS_CTE_SQL = """
dim_products AS (
  SELECT product_id, name, category, price, (SELECT run_date FROM run) AS ingest_date
  FROM (SELECT *, row_number() OVER (PARTITION BY product_id ORDER BY ingest_date DESC) AS rn
        FROM silver_products) t WHERE rn = 1)
"""

CURRENT_INVENTORY_CTE_SQL = """
current_inventory AS (
  SELECT product_id, CAST(sum(change) AS BIGINT) AS stock_quantity, max("timestamp") AS last_updated,
         (SELECT run_date FROM run) AS ingest_date
  FROM silver_inventory GROUP BY product_id)
"""

GOLD_DIM_CUSTOMERS_SQL = f"WITH {SILVER_CTES_SQL}, {DIM_CUSTOMERS_CTE_SQL} SELECT * FROM dim_customers"
GOLD_DIM_PRODUCTS_SQL = f"WITH {SILVER_CTES_SQL}, {DIM_PRODUCTS_CTE_SQL} SELECT * FROM dim_products"
GOLD_CURRENT_INVENTORY_SQL = (
    f"WITH {SILVER_CTES_SQL}, {CURRENT_INVENTORY_CTE_SQL} SELECT * FROM current_inventory"
)

GOLD_AS_OF_SQL = f"""
WITH {SILVER_CTES_SQL}
SELECT product_id, CAST(sum(change) AS BIGINT) AS stock_quantity, max("timestamp") AS last_updated,
       DATE '2025-09-15' AS ingest_date
FROM silver_inventory WHERE ingest_date <= DATE '2025-09-15' GROUP BY product_id
"""
