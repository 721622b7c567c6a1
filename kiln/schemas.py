"""Declared schemas, column lists and keys of the retail feeds.

Raw files are never read with schema inference: every feed has a declared
column list, and each stored table gets ``ingest_date`` (the batch date) last.
"""

from __future__ import annotations

from pyspark.sql import types as T

FEEDS = ("customers", "products", "orders", "order_items", "inventory_updates")

# Declared column names and types of each raw feed, in file order.
FEED_COLUMNS: dict[str, list[tuple[str, T.DataType]]] = {
    "customers": [
        ("customer_id", T.StringType()),
        ("name", T.StringType()),
        ("email", T.StringType()),
        ("address", T.StringType()),
        ("created_at", T.DateType()),
    ],
    "products": [
        ("product_id", T.StringType()),
        ("name", T.StringType()),
        ("category", T.StringType()),
        ("price", T.DoubleType()),
        ("stock", T.IntegerType()),
    ],
    "orders": [
        ("order_id", T.StringType()),
        ("customer_id", T.StringType()),
        ("order_date", T.TimestampNTZType()),
        ("status", T.StringType()),
    ],
    "order_items": [
        ("order_id", T.StringType()),
        ("product_id", T.StringType()),
        ("quantity", T.IntegerType()),
        ("unit_price", T.DoubleType()),
        ("total_price", T.DoubleType()),
    ],
    "inventory_updates": [
        ("update_id", T.StringType()),
        ("product_id", T.StringType()),
        ("timestamp", T.TimestampNTZType()),
        ("change", T.IntegerType()),
    ],
}

# Business key of each feed (order lines have none; order_id is the grouping key).
FEED_KEYS = {
    "customers": "customer_id",
    "products": "product_id",
    "orders": "order_id",
    "order_items": "order_id",
    "inventory_updates": "update_id",
}

# Name of the typed Parquet table that carries each feed.
FEED_TABLES = {feed: f"feed_{feed}" for feed in FEEDS}

BATCH_COLUMN = "ingest_date"


def feed_schema(feed: str, with_batch: bool = True) -> T.StructType:
    """Declared schema of a feed; ``ingest_date`` is appended when ``with_batch``."""
    fields = [T.StructField(n, t, True) for n, t in FEED_COLUMNS[feed]]
    if with_batch:
        fields.append(T.StructField(BATCH_COLUMN, T.DateType(), True))
    return T.StructType(fields)


def feed_header(feed: str) -> str:
    """The exact header line a landed CSV file of ``feed`` must carry."""
    return ",".join(n for n, _ in FEED_COLUMNS[feed])


def column_names(feed: str) -> list[str]:
    return [n for n, _ in FEED_COLUMNS[feed]]


# Gold table columns.
FACT_SALES_COLUMNS = [
    "order_id",
    "customer_id",
    "product_id",
    "order_date",
    "quantity",
    "unit_price",
    "total_price",
    "status",
]
DIM_CUSTOMERS_COLUMNS = ["customer_id", "name", "email", "address", "created_at"]
DIM_PRODUCTS_COLUMNS = ["product_id", "name", "category", "price"]
CURRENT_INVENTORY_COLUMNS = ["product_id", "stock_quantity", "last_updated"]

# Order statuses that count as sales after cleaning (exact spelling).
SALE_STATUSES = ("completed", "processing")
