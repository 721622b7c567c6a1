"""History and current-state tables maintained batch by batch.

Each job first stores the needed silver batches in a lake, then applies them
in ascending batch order, logging every applied batch: a stopped sequence
resumes from the first batch not in the log, and re-applying a logged batch
is skipped. A batch writes only its own partition; the tables are resolved when
they are read.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from kiln import schemas
from kiln.operators.folding import read_current
from kiln.operators.matching import rows_of_keys
from kiln.operators.merge import applied_batches, batch_number, read_latest, record_batch, store_changes
from kiln.operators.versioning import (
    apply_upsert_batch,
    apply_versions_batch,
    batch_schema,
    current_state,
    read_versions,
    versions,
    with_held_version,
)
from kiln.plans import gold
from kiln.plans.silver import clean_customers, clean_order_items, clean_orders, clean_products
from kiln.session import fresh_folder
from kiln.sources.feeds import read_feed
from kiln.sources.lake import Lake
from kiln.sources.tables import read_table, write_batches

BATCH = schemas.BATCH_COLUMN

PRODUCT_VERSION_COLUMNS = ["name", "category", "price"]
CUSTOMER_VERSION_COLUMNS = ["name", "email", "address", "created_at"]
ORDER_STATE_COLUMNS = ["customer_id", "order_date", "status"]
# Order statuses kept in the current-state table: sales plus cancellations.
ORDER_STATE_STATUSES = ("completed", "processing", "canceled")


def _batch_dates(df: DataFrame) -> list[dt.date]:
    """Distinct batch dates (one row per batch reaches the driver)."""
    return sorted(r[0] for r in df.select(BATCH).distinct().collect() if r[0] is not None)


def _store(df: DataFrame, path: str) -> DataFrame:
    write_batches(df, path)
    return read_table(df.sparkSession, path, df.schema)


def _batch(df: DataFrame, day) -> DataFrame:
    return df.where(F.col(BATCH) == F.lit(str(day)).cast("date"))


def apply_in_order(spark: SparkSession, lake: Lake, name: str, dates, apply_one) -> list[dt.date]:
    """Apply ``apply_one(day)`` for each date ascending, skipping logged ones."""
    log = lake.state(f"{name}_applied")
    done = applied_batches(spark, log, lake.fmt)
    ran = []
    for day in sorted(dates):
        if day in done:
            continue
        apply_one(day)
        record_batch(spark, log, day, lake.fmt)
        ran.append(day)
    return ran


# Type 2 histories.


def maintain_versions(
    spark: SparkSession, lake: Lake, name: str, silver_rows: DataFrame, key: str, value_columns
) -> DataFrame:
    schema = batch_schema(silver_rows.schema, key, value_columns)
    path = lake.gold(name)

    def apply_one(day):
        apply_versions_batch(spark, path, key, value_columns, _batch(silver_rows, day), day, lake.fmt)

    apply_in_order(spark, lake, name, _batch_dates(silver_rows), apply_one)
    return read_versions(spark, path, schema, key, value_columns, lake.fmt)


def product_price_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Versioned product dimension over name, category and price."""
    lake = Lake(fresh_folder(spark, "lake"))
    silver = _store(clean_products(read_feed(spark, tables_dir, "products")), lake.silver("products"))
    return maintain_versions(spark, lake, "product_price_history", silver, "product_id", PRODUCT_VERSION_COLUMNS)


def dim_customers_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Versioned customer dimension over every cleaned attribute."""
    lake = Lake(fresh_folder(spark, "lake"))
    silver = _store(clean_customers(read_feed(spark, tables_dir, "customers")), lake.silver("customers"))
    return maintain_versions(spark, lake, "dim_customers_history", silver, "customer_id", CUSTOMER_VERSION_COLUMNS)


def product_changes(silver_products: DataFrame) -> DataFrame:
    """Consecutive deliveries of a product that changed something, with the
    names of the changed columns in the order name, category, price, stock."""
    p = silver_products.where(F.col("product_id").isNotNull())
    w = Window.partitionBy("product_id").orderBy(BATCH)
    cols = ["name", "category", "price", "stock"]
    prev = p.select(
        "product_id",
        BATCH,
        *cols,
        F.lag(BATCH).over(w).alias("previous_ingest_date"),
        *[F.lag(c).over(w).alias(f"_old_{c}") for c in cols],
    ).where(F.col("previous_ingest_date").isNotNull())
    changed = F.filter(
        F.array(*[F.when(~F.col(c).eqNullSafe(F.col(f"_old_{c}")), F.lit(c)) for c in cols]),
        lambda x: x.isNotNull(),
    )
    return (
        prev.withColumn("changed", changed)
        .where(F.size("changed") > 0)
        .select(
            "product_id",
            "previous_ingest_date",
            BATCH,
            F.col("_old_price").alias("old_price"),
            F.col("price").alias("new_price"),
            F.col("_old_stock").alias("old_stock"),
            F.col("stock").alias("new_stock"),
            "changed",
        )
    )


def product_changes_between_batches(spark: SparkSession, tables_dir: str) -> DataFrame:
    return product_changes(clean_products(read_feed(spark, tables_dir, "products")))


# Current-state upserts.


def maintain_upsert(
    spark: SparkSession, lake: Lake, name: str, silver_rows: DataFrame, key: str, value_columns
) -> DataFrame:
    schema = batch_schema(silver_rows.schema, key, value_columns)
    path = lake.gold(name)

    def apply_one(day):
        apply_upsert_batch(path, key, value_columns, _batch(silver_rows, day), [day], lake.fmt)

    apply_in_order(spark, lake, name, _batch_dates(silver_rows), apply_one)
    return read_current(spark, path, schema, key, value_columns, lake.fmt)


def upsert_orders_current(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current state of every order: each cleaned batch (cancellations kept)
    merged in ascending order, later deliveries replacing earlier ones."""
    lake = Lake(fresh_folder(spark, "lake"))
    cleaned = clean_orders(read_feed(spark, tables_dir, "orders"), statuses=ORDER_STATE_STATUSES)
    stored = _store(cleaned, lake.silver("orders_with_cancellations"))
    return maintain_upsert(spark, lake, "orders_current", stored, "order_id", ORDER_STATE_COLUMNS)


def upsert_dim_customers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Customer dimension kept current by merging each cleaned batch."""
    lake = Lake(fresh_folder(spark, "lake"))
    silver = _store(clean_customers(read_feed(spark, tables_dir, "customers")), lake.silver("customers"))
    return maintain_upsert(spark, lake, "dim_customers_current", silver, "customer_id", CUSTOMER_VERSION_COLUMNS)


# Incremental sales fact.

FACT_SCHEMA = T.StructType(
    [
        T.StructField("order_id", T.StringType()),
        T.StructField("customer_id", T.StringType()),
        T.StructField("product_id", T.StringType()),
        T.StructField("order_date", T.DateType()),
        T.StructField("quantity", T.IntegerType()),
        T.StructField("unit_price", T.DoubleType()),
        T.StructField("total_price", T.DoubleType()),
        T.StructField("status", T.StringType()),
        T.StructField(BATCH, T.DateType()),
    ]
)


def apply_fact_batch(path: str, silver_orders: DataFrame, silver_items: DataFrame, day, fmt: str = "parquet") -> None:
    """Bring the latest-variant fact up to date with batch ``day``.

    Only orders with a header or lines in the batch are recomputed, from their
    silver history up to the batch, and stored as the batch's change; orders
    absent from the batch are not touched. ``ingest_date`` is the header's batch.
    """
    touched = (
        _batch(silver_orders, day).select("order_id")
        .unionByName(_batch(silver_items, day).select("order_id"))
        .where(F.col("order_id").isNotNull())
        .distinct()
    )
    upto = F.col(BATCH) <= F.lit(str(day)).cast("date")
    orders = rows_of_keys(silver_orders.where(upto), touched, "order_id")
    items = rows_of_keys(silver_items.where(upto), touched, "order_id")
    rows = gold.fact_sales_latest_by_header_batch(orders, items)
    store_changes(path, FACT_SCHEMA, "order_id", touched, rows, batch_number(day), fmt)


def incremental_fact_sales(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The latest-variant fact maintained one batch at a time."""
    lake = Lake(fresh_folder(spark, "lake"))
    orders = _store(clean_orders(read_feed(spark, tables_dir, "orders")), lake.silver("orders"))
    items = _store(clean_order_items(read_feed(spark, tables_dir, "order_items")), lake.silver("order_items"))
    path = lake.gold("fact_sales_incremental")
    dates = sorted(set(_batch_dates(orders)) | set(_batch_dates(items)))

    def apply_one(day):
        apply_fact_batch(path, orders, items, day, lake.fmt)

    apply_in_order(spark, lake, "fact_sales_incremental", dates, apply_one)
    return read_latest(spark, path, FACT_SCHEMA, "order_id", lake.fmt)


# The fact as sold.


def sales_as_sold(fact: DataFrame, customers: DataFrame, products: DataFrame) -> DataFrame:
    """The stored sales ``fact`` with the customer and product versions of each order date.

    ``customers`` and ``products`` are type 2 histories.
    """
    sold = with_held_version(
        fact.select(schemas.FACT_SALES_COLUMNS),
        customers,
        "customer_id",
        "order_date",
        {"address": "customer_address", "valid_from": "customer_valid_from"},
    )
    path = f"{fresh_folder(fact.sparkSession, 'sales-as-sold')}/customers"
    sold.write.parquet(path)
    return with_held_version(
        fact.sparkSession.read.parquet(path),
        products,
        "product_id",
        "order_date",
        {"category": "category", "price": "list_price", "valid_from": "product_valid_from"},
    )


def fact_sales_as_sold(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every sale with the customer's address and the product's category and price of its day."""
    path = f"{fresh_folder(spark, 'lake')}/fact_sales"
    gold.gold_fact_sales_latest(spark, tables_dir, stamped=False).write.parquet(path)
    customers = versions(clean_customers(read_feed(spark, tables_dir, "customers")), "customer_id", CUSTOMER_VERSION_COLUMNS)
    products = versions(clean_products(read_feed(spark, tables_dir, "products")), "product_id", PRODUCT_VERSION_COLUMNS)
    return sales_as_sold(spark.read.parquet(path), customers, products)


# Reference SQL (DuckDB) over the raw feed views.

_S = f"WITH {gold.SILVER_CTES_SQL}"


def _versions_sql(table: str, key: str, cols: list[str]) -> str:
    tup = ", ".join(cols)
    changed = " OR ".join(f"{c} IS DISTINCT FROM prev_{c}" for c in cols)
    lags = ", ".join(f"lag({c}) OVER w AS prev_{c}" for c in cols)
    return f"""{_S},
r AS (SELECT *, row_number() OVER w AS rn, {lags} FROM {table} WHERE {key} IS NOT NULL
      WINDOW w AS (PARTITION BY {key} ORDER BY ingest_date)),
s AS (SELECT * FROM r WHERE rn = 1 OR {changed})
SELECT {key}, {tup}, ingest_date AS valid_from,
       lead(ingest_date) OVER (PARTITION BY {key} ORDER BY ingest_date) AS valid_to,
       lead(ingest_date) OVER (PARTITION BY {key} ORDER BY ingest_date) IS NULL AS is_current
FROM s
"""


PRODUCT_PRICE_HISTORY_SQL = _versions_sql("silver_products", "product_id", PRODUCT_VERSION_COLUMNS)
DIM_CUSTOMERS_HISTORY_SQL = _versions_sql("silver_customers", "customer_id", CUSTOMER_VERSION_COLUMNS)


def _held_sql(history: str, key: str, columns: str) -> str:
    return f"""LEFT JOIN LATERAL (
  SELECT {columns} FROM {history} h WHERE h.{key} = f.{key} AND f.order_date IS NOT NULL
  ORDER BY h.valid_from <= f.order_date DESC,
           CASE WHEN h.valid_from <= f.order_date THEN -epoch(h.valid_from) ELSE epoch(h.valid_from) END
  LIMIT 1) {history}_held ON true"""


FACT_SALES_AS_SOLD_SQL = f"""
WITH customers AS ({DIM_CUSTOMERS_HISTORY_SQL}), products AS ({PRODUCT_PRICE_HISTORY_SQL}),
f AS ({gold.GOLD_FACT_SALES_LATEST_SQL})
SELECT f.* EXCLUDE (ingest_date), customer_address, customer_valid_from, category, list_price, product_valid_from
FROM f
{_held_sql("customers", "customer_id", "address AS customer_address, valid_from AS customer_valid_from")}
{_held_sql("products", "product_id", "category, price AS list_price, valid_from AS product_valid_from")}
"""

PRODUCT_CHANGES_BETWEEN_BATCHES_SQL = f"""{_S},
p AS (SELECT *, lag(ingest_date) OVER w AS previous_ingest_date, lag(name) OVER w AS o_name,
             lag(category) OVER w AS o_category, lag(price) OVER w AS o_price, lag(stock) OVER w AS o_stock
      FROM silver_products WHERE product_id IS NOT NULL
      WINDOW w AS (PARTITION BY product_id ORDER BY ingest_date))
SELECT product_id, previous_ingest_date, ingest_date, o_price AS old_price, price AS new_price,
       o_stock AS old_stock, stock AS new_stock,
       list_filter([CASE WHEN name IS DISTINCT FROM o_name THEN 'name' END,
                    CASE WHEN category IS DISTINCT FROM o_category THEN 'category' END,
                    CASE WHEN price IS DISTINCT FROM o_price THEN 'price' END,
                    CASE WHEN stock IS DISTINCT FROM o_stock THEN 'stock' END], lambda x: x IS NOT NULL) AS changed
FROM p
WHERE previous_ingest_date IS NOT NULL
  AND (name IS DISTINCT FROM o_name OR category IS DISTINCT FROM o_category
       OR price IS DISTINCT FROM o_price OR stock IS DISTINCT FROM o_stock)
"""

UPSERT_ORDERS_CURRENT_SQL = """
WITH c AS (
  SELECT order_id, customer_id, order_date, status, ingest_date FROM (
    SELECT *, row_number() OVER (PARTITION BY ingest_date, order_id
      ORDER BY customer_id ASC NULLS LAST, order_date ASC NULLS LAST, status ASC NULLS LAST) AS rn
    FROM (SELECT order_id, customer_id, CAST(order_date AS DATE) AS order_date, status, ingest_date
          FROM feed_orders WHERE status IN ('completed', 'processing', 'canceled')) v) t
  WHERE rn = 1 AND order_id IS NOT NULL)
SELECT order_id, customer_id, order_date, status, first_ingest_date, ingest_date AS last_ingest_date
FROM (SELECT *, min(ingest_date) OVER (PARTITION BY order_id) AS first_ingest_date,
             row_number() OVER (PARTITION BY order_id ORDER BY ingest_date DESC) AS k FROM c) t
WHERE k = 1
"""

UPSERT_DIM_CUSTOMERS_SQL = f"""{_S}
SELECT customer_id, name, email, address, created_at, first_ingest_date, ingest_date AS last_ingest_date
FROM (SELECT *, min(ingest_date) OVER (PARTITION BY customer_id) AS first_ingest_date,
             row_number() OVER (PARTITION BY customer_id ORDER BY ingest_date DESC) AS k
      FROM silver_customers WHERE customer_id IS NOT NULL) t
WHERE k = 1
"""

INCREMENTAL_FACT_SALES_SQL = f"""WITH {gold.SILVER_CTES_SQL}, {gold.FACT_SALES_LATEST_CTE_SQL}
SELECT f.order_id, f.customer_id, f.product_id, f.order_date, f.quantity, f.unit_price, f.total_price,
       f.status, o.ingest_date
FROM fact_sales_latest f JOIN latest_orders o ON f.order_id = o.order_id
"""


def orders_current_state(cleaned_orders: DataFrame) -> DataFrame:
    """The state the order upsert reaches, computed in one pass: per order the
    values of its latest cleaned batch and its first and last batch dates."""
    return current_state(cleaned_orders, "order_id", ORDER_STATE_COLUMNS)
