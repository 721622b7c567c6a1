"""Upkeep of stored tables: folding old changes, and erasing customers who left."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kiln import schemas
from kiln.operators.folding import clear_folded, fold_changes, read_current, read_records
from kiln.operators.versioning import apply_upsert_batch, batch_schema, versions
from kiln.plans import gold
from kiln.plans.history import (
    CUSTOMER_VERSION_COLUMNS,
    ORDER_STATE_COLUMNS,
    ORDER_STATE_STATUSES,
    UPSERT_ORDERS_CURRENT_SQL,
)
from kiln.plans.pipeline import GOLD_SCHEMAS, silver_schema
from kiln.plans.silver import clean_customers, clean_orders, reject_schema
from kiln.session import fresh_folder
from kiln.sources.erasure import ErasableTable
from kiln.sources.feeds import read_feed
from kiln.sources.lake import Lake
from kiln.sources.tables import date_text, path_exists, write_batches, write_snapshot

BATCH = schemas.BATCH_COLUMN


# Order changes.


def compact_order_changes(spark: SparkSession, tables_dir: str, cutoff: str = "2025-09-23") -> DataFrame:
    """Fold the order changes up to ``cutoff`` into base records, with what is stored per batch date.

    ``changes_before`` counts a date's changes, ``records_after`` what is left of
    them as base records or changes, and ``current_orders`` the orders whose latest
    change is of that date.
    """
    path, key, values = Lake(fresh_folder(spark, "lake")).gold("orders_current"), "order_id", ORDER_STATE_COLUMNS
    cleaned = clean_orders(read_feed(spark, tables_dir, "orders"), statuses=ORDER_STATE_STATUSES)
    schema = batch_schema(cleaned.schema, key, values)
    dates = [r[0] for r in cleaned.select(BATCH).distinct().collect()]
    apply_upsert_batch(path, key, values, cleaned, dates)

    def per_date(rows: DataFrame, date: str) -> dict:
        return {r[0]: r["count"] for r in rows.groupBy(date).count().collect()}  # one row per batch

    before = per_date(read_records(spark, path, schema), BATCH)
    fold_changes(spark, path, schema, key, values, cutoff)
    clear_folded(spark, path, schema, key, values)
    after = per_date(read_records(spark, path, schema), BATCH)
    current = per_date(read_current(spark, path, schema, key, values), "last_ingest_date")
    rows = [(d, n, after.get(d, 0), current.get(d, 0)) for d, n in sorted(before.items())]
    return spark.createDataFrame(
        rows, f"{BATCH} date, changes_before bigint, records_after bigint, current_orders bigint"
    )


COMPACT_ORDER_CHANGES_SQL = f"""
WITH changes AS (
  SELECT DISTINCT order_id, ingest_date FROM feed_orders
  WHERE order_id IS NOT NULL AND status IN ('completed', 'processing', 'canceled')),
kept AS (
  SELECT order_id, max(ingest_date) AS ingest_date FROM changes WHERE ingest_date <= DATE '2025-09-23' GROUP BY order_id
  UNION ALL SELECT * FROM changes WHERE ingest_date > DATE '2025-09-23'),
current_state AS ({UPSERT_ORDERS_CURRENT_SQL})
SELECT ingest_date, count(*) AS changes_before,
       (SELECT count(*) FROM kept k WHERE k.ingest_date = c.ingest_date) AS records_after,
       (SELECT count(*) FROM current_state s WHERE s.last_ingest_date = c.ingest_date) AS current_orders
FROM changes c GROUP BY ingest_date
"""


# Customers who left.


def customer_tables(spark: SparkSession, lake: Lake) -> dict[tuple[str, str], ErasableTable]:
    """The stored tables with personal data, by layer and name, those nearest to readers first."""
    bronze = schemas.feed_schema("customers")
    history = batch_schema(bronze, "customer_id", CUSTOMER_VERSION_COLUMNS)
    tables = {
        ("gold", "dim_customers_history"): (lake.gold("dim_customers_history"), history),
        ("gold", "dim_customers"): (lake.gold("dim_customers"), GOLD_SCHEMAS["dim_customers"]),
        ("silver", "rejected_customers"): (lake.rejects("customers"), reject_schema("customers")),
        ("silver", "customers"): (lake.silver("customers"), silver_schema("customers")),
        ("bronze", "customers"): (lake.bronze("customers"), bronze),
    }
    return {
        name: ErasableTable(path, schema, lake.state(f"erasure/{'_'.join(name)}"), lake.fmt)
        for name, (path, schema) in tables.items()
        if path_exists(spark, path)
    }


def inactive_customers(customers: DataFrame, orders: DataFrame, cutoff) -> DataFrame:
    """Ids in ``customers`` that neither signed up nor ordered on or after ``cutoff``.

    A NULL date is no activity. Rows without an id belong to nobody.
    """
    since = F.lit(date_text(cutoff)).cast("date")
    active = orders.where(F.col("order_date").cast("date") >= since).select("customer_id")
    signed_up = F.max(F.col("created_at").cast("date"))
    old = (
        customers.where(F.col("customer_id").isNotNull())
        .groupBy("customer_id")
        .agg(signed_up.alias("signed_up"))
        .where(F.coalesce(F.col("signed_up") < since, F.lit(True)))
    )
    return old.select("customer_id").join(active, "customer_id", "left_anti")


def purge_customers(spark: SparkSession, lake: Lake, orders: DataFrame, cutoff) -> DataFrame:
    """Erase all customers without activity since ``cutoff`` from the lake's tables.

    Orders and sales keep their customer ids. Who has to go is read from bronze,
    which is purged last: after a stop, the next call finds the same customers and
    erases them where they are left. Landed files and quarantined lines lie outside
    the tables and are not touched.

    Returns ``rows_deleted`` and ``rows_left`` for each ``layer`` and ``table_name``.
    """
    tables = customer_tables(spark, lake)
    deleted = {name: table.finish_deletion(spark) for name, table in tables.items()}
    path = f"{fresh_folder(spark, 'inactive')}/customers"
    inactive_customers(tables["bronze", "customers"].read(spark), orders, cutoff).write.parquet(path)
    ids = spark.read.parquet(path)
    for name, table in tables.items():
        deleted[name] += table.delete(ids, "customer_id")
    rows = [(*name, deleted[name], table.read(spark).count()) for name, table in tables.items()]
    return spark.createDataFrame(rows, "layer string, table_name string, rows_deleted bigint, rows_left bigint")


def store_customers(spark: SparkSession, bronze: DataFrame, lake: Lake, run_date) -> None:
    """Store the customer tables of bronze, silver and gold from bronze rows."""
    write_batches(bronze, lake.bronze("customers"), fmt=lake.fmt)
    bronze = spark.read.schema(bronze.schema).format(lake.fmt).load(lake.bronze("customers"))
    write_batches(clean_customers(bronze), lake.silver("customers"), fmt=lake.fmt)
    silver = spark.read.schema(silver_schema("customers")).format(lake.fmt).load(lake.silver("customers"))
    write_snapshot(gold.dim_customers(silver, run_date), lake.gold("dim_customers"), lake.fmt)
    history = versions(silver, "customer_id", CUSTOMER_VERSION_COLUMNS).withColumnRenamed("valid_from", BATCH)
    write_batches(
        history.select("customer_id", *CUSTOMER_VERSION_COLUMNS, BATCH), lake.gold("dim_customers_history"), fmt=lake.fmt
    )


def purge_inactive_customers(spark: SparkSession, tables_dir: str, cutoff: str = "2025-09-01") -> DataFrame:
    """Customers inactive since ``cutoff`` erased from bronze, silver and gold, with rows deleted and left."""
    lake = Lake(fresh_folder(spark, "lake"))
    bronze = read_feed(spark, tables_dir, "customers")
    store_customers(spark, bronze, lake, bronze.agg(F.max(BATCH)).first()[0])
    return purge_customers(spark, lake, read_feed(spark, tables_dir, "orders"), cutoff)
