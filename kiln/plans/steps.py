"""Single pipeline steps as standalone jobs over a folder of feed tables.

Each job applies one step of the layers (a scan, a sink, a filter, a dedup,
an aggregate or a scalar fix) to the whole feed it belongs to, so the step can
be run, inspected and tested on its own. They reuse the operators the layer
jobs are built from.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kiln import schemas
from kiln.operators import rules
from kiln.operators.dedup import first_per_key, latest_per_key
from kiln.plans import bronze, gold, pipeline, silver
from kiln.session import fresh_folder
from kiln.sources import raw_csv
from kiln.sources.feeds import read_feed, read_feed_files
from kiln.sources.lake import Lake
from kiln.sources.tables import read_table, write_batches, write_snapshot
from kiln.sources.warehouse import Target, load_date

BATCH = schemas.BATCH_COLUMN


# Scans and sinks.


def sink_batch(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Silver orders written batch-partitioned; the latest batch is then written
    again twice (an idempotent replace) and rows per stored batch are read back."""
    orders = silver.silver_orders(spark, tables_dir)
    path = fresh_folder(spark, "sink-batch")
    write_batches(orders, path)
    last = gold.latest_batch_date(orders)
    one = orders.where(F.col(BATCH) == F.lit(str(last)).cast("date"))
    write_batches(one, path, batches=[last])
    write_batches(one, path, batches=[last])
    return read_table(spark, path, orders.schema).groupBy(BATCH).agg(F.count(F.lit(1)).alias("rows"))


def _stored_orders(spark: SparkSession, tables_dir: str) -> tuple[str, DataFrame]:
    orders = silver.silver_orders(spark, tables_dir)
    path = fresh_folder(spark, "orders-table")
    write_batches(orders, path)
    return path, orders


def scan_batch(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One batch of a stored, batch-partitioned table (the latest), read with
    partition pruning: only that batch's folder is scanned."""
    path, orders = _stored_orders(spark, tables_dir)
    last = gold.latest_batch_date(orders)
    return read_table(spark, path, orders.schema).where(F.col(BATCH) == F.lit(str(last)).cast("date"))


def scan_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every batch of a stored, batch-partitioned table."""
    path, orders = _stored_orders(spark, tables_dir)
    return read_table(spark, path, orders.schema)


def sink_snapshot(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The product dimension written as a whole-table snapshot for an earlier
    and then the latest run date; only the latest snapshot remains."""
    products = silver.silver_products(spark, tables_dir)
    last = gold.run_date_of(spark, tables_dir)
    path = fresh_folder(spark, "snapshot")
    write_snapshot(gold.dim_products(products, last - dt.timedelta(days=1)), path)
    write_snapshot(gold.dim_products(products, last), path)
    return read_table(spark, path, pipeline.GOLD_SCHEMAS["dim_products"])


def sink_warehouse(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The latest fact appended to a warehouse target once for the run date
    (a second load is skipped); the rows the target then holds."""
    last = gold.run_date_of(spark, tables_dir)
    fact = gold.gold_fact_sales_latest(spark, tables_dir, last)
    target = Target(fresh_folder(spark, "warehouse") + "/fact_sales")
    load_date(spark, fact, target, last)
    load_date(spark, fact, target, last)
    return target.read(spark).select(*pipeline.GOLD_SCHEMAS["fact_sales"].fieldNames())


def batch_row_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Data rows read per feed and batch, quarantined ones included, counted while
    the landed files are loaded into bronze (no second pass over the data)."""
    lake = Lake(fresh_folder(spark, "lake"))
    status = bronze.ingest_bronze(read_feed_files(spark, tables_dir), lake)
    return status.select("feed", BATCH, (F.col("rows_loaded") + F.col("rows_quarantined")).alias("rows"))


def stamp_batch(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Landed orders typed and stamped with the batch date of their folder."""
    return bronze.scan_csv(spark, tables_dir).drop("path", "line_no")


def project_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The product dimension's projection: catalogue rows without stock."""
    return read_feed(spark, tables_dir, "products").select(*schemas.DIM_PRODUCTS_COLUMNS, BATCH)


# Filters (each drops rows whose tested value is NULL).


def filter_not_null(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Customer records that carry an e-mail (an empty string passes)."""
    return rules.apply_rules(read_feed(spark, tables_dir, "customers"), [rules.Rule("email", rules.not_null("email"))])


def filter_not_future_date(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Customer records signed up on or before their batch date."""
    rule = rules.Rule("created", rules.not_after_batch_date("created_at"))
    return rules.apply_rules(read_feed(spark, tables_dir, "customers"), [rule])


def filter_positive(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Order lines with positive quantity and positive unit price."""
    return rules.apply_rules(read_feed(spark, tables_dir, "order_items"), silver.order_item_rules())


def filter_non_empty(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Catalogue records whose category is neither NULL nor empty."""
    rule = rules.Rule("category", rules.non_empty("category"))
    return rules.apply_rules(read_feed(spark, tables_dir, "products"), [rule])


def filter_non_zero(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stock movements that move something."""
    return rules.apply_rules(read_feed(spark, tables_dir, "inventory_updates"), [rules.Rule("change", rules.non_zero("change"))])


def filter_not_future_ts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stock movements no later than the end of their batch date."""
    rule = rules.Rule("cutoff", rules.not_after_end_of_batch("timestamp"))
    return rules.apply_rules(read_feed(spark, tables_dir, "inventory_updates"), [rule])


def filter_allowed_values(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Order records whose status is exactly one of the sale statuses."""
    return rules.apply_rules(read_feed(spark, tables_dir, "orders"), silver.order_rules())


# Joins, dedups and aggregates.


def join_orders_items(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cleaned orders joined to their cleaned lines on order id, all history."""
    return gold.gold_fact_sales(spark, tables_dir)


def dedup_in_batch(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw order records reduced to one per (batch, order id): the first by the
    remaining columns, ascending, NULLs last."""
    orders = read_feed(spark, tables_dir, "orders")
    return first_per_key(orders, [BATCH, "order_id"], ["customer_id", "order_date", "status"])


def dedup_latest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw catalogue records reduced to one per product: the latest batch's,
    ties inside that batch broken by the largest remaining values."""
    return latest_per_key(read_feed(spark, tables_dir, "products"), ["product_id"], BATCH)


def dedup_keep_first(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Landed customer lines reduced to the first delivered line per customer id
    (by file path, then line number)."""
    lines = raw_csv.landed_lines(read_feed_files(spark, tables_dir))
    parsed = raw_csv.parse_data_lines(raw_csv.data_lines(lines), feeds=("customers",)).where("good")
    rows = parsed.select("path", "line_no", *schemas.column_names("customers"), BATCH)
    return first_per_key(rows, ["customer_id"], ["path", "line_no"])


def agg_sum(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Net signed movement per product over all cleaned movements."""
    inventory = silver.silver_inventory(spark, tables_dir)
    return inventory.groupBy("product_id").agg(F.sum(F.col("change").cast("bigint")).alias("stock_quantity"))


def agg_max(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Time of the last cleaned movement per product."""
    return silver.silver_inventory(spark, tables_dir).groupBy("product_id").agg(F.max("timestamp").alias("last_updated"))


# Scalar fixes.


def fn_trim(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Addresses with outer spaces removed (tabs and inner spaces kept)."""
    c = read_feed(spark, tables_dir, "customers")
    return c.select("customer_id", BATCH, "address", F.trim(F.col("address")).alias("trimmed_address"))


def fn_to_date(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Order timestamps reduced to their calendar date."""
    o = read_feed(spark, tables_dir, "orders")
    return o.select("order_id", BATCH, "order_date", F.col("order_date").cast("date").alias("order_day"))


def fn_line_total(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Line totals recomputed as quantity times unit price, unrounded."""
    i = read_feed(spark, tables_dir, "order_items")
    total = F.col("quantity").cast("double") * F.col("unit_price")
    return i.select("order_id", "product_id", "quantity", "unit_price", BATCH, total.alias("line_total"))


def pipeline_end_to_end(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bronze, silver, gold and export for the latest landed date in one session."""
    return pipeline.daily_batch_run(spark, tables_dir)


# Reference SQL (DuckDB) over the raw feed views.

FILTER_NOT_NULL_SQL = "SELECT * FROM feed_customers WHERE email IS NOT NULL"
FILTER_NOT_FUTURE_DATE_SQL = "SELECT * FROM feed_customers WHERE created_at <= ingest_date"
FILTER_POSITIVE_SQL = "SELECT * FROM feed_order_items WHERE quantity > 0 AND unit_price > 0"
FILTER_NON_EMPTY_SQL = "SELECT * FROM feed_products WHERE category IS NOT NULL AND category <> ''"
FILTER_NON_ZERO_SQL = "SELECT * FROM feed_inventory_updates WHERE change <> 0"
FILTER_NOT_FUTURE_TS_SQL = (
    'SELECT * FROM feed_inventory_updates WHERE "timestamp" < CAST(ingest_date + INTERVAL 1 DAY AS TIMESTAMP)'
)
FILTER_ALLOWED_VALUES_SQL = "SELECT * FROM feed_orders WHERE status IN ('completed', 'processing')"
PROJECT_COLUMNS_SQL = "SELECT product_id, name, category, price, ingest_date FROM feed_products"
DEDUP_IN_BATCH_SQL = """
SELECT order_id, customer_id, order_date, status, ingest_date FROM (
  SELECT *, row_number() OVER (PARTITION BY ingest_date, order_id
    ORDER BY customer_id ASC NULLS LAST, order_date ASC NULLS LAST, status ASC NULLS LAST) AS rn
  FROM feed_orders) t WHERE rn = 1
"""
DEDUP_LATEST_SQL = """
SELECT product_id, name, category, price, stock, ingest_date FROM (
  SELECT *, row_number() OVER (PARTITION BY product_id ORDER BY ingest_date DESC,
    name DESC NULLS LAST, category DESC NULLS LAST, price DESC NULLS LAST, stock DESC NULLS LAST) AS rn
  FROM feed_products) t WHERE rn = 1
"""
AGG_SUM_SQL = f"""
SELECT product_id, CAST(sum(change) AS BIGINT) AS stock_quantity FROM ({silver.SILVER_INVENTORY_SQL}) s
GROUP BY product_id
"""
AGG_MAX_SQL = f"""
SELECT product_id, max("timestamp") AS last_updated FROM ({silver.SILVER_INVENTORY_SQL}) s GROUP BY product_id
"""
FN_TRIM_SQL = "SELECT customer_id, ingest_date, address, trim(address, ' ') AS trimmed_address FROM feed_customers"
FN_TO_DATE_SQL = "SELECT order_id, ingest_date, order_date, CAST(order_date AS DATE) AS order_day FROM feed_orders"
FN_LINE_TOTAL_SQL = """
SELECT order_id, product_id, quantity, unit_price, ingest_date, CAST(quantity AS DOUBLE) * unit_price AS line_total
FROM feed_order_items
"""
SINK_BATCH_SQL = f"SELECT ingest_date, count(*) AS rows FROM ({silver.SILVER_ORDERS_SQL}) s GROUP BY ingest_date"
SCAN_HISTORY_SQL = silver.SILVER_ORDERS_SQL
