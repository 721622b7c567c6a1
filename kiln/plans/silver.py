"""Silver cleaning: each bronze batch validated and deduplicated on its own.

Every function takes bronze rows of any number of batches and returns the
union of the per-batch results. Deduplication keys always include
``ingest_date``, so processing many batches in one job equals processing them
one at a time; no step looks across batches.

Step order matters and is kept as the feed's owners defined it: customers and
products deduplicate *before* validating (an invalid first row removes the key
from that batch), orders validate the status first and deduplicate after.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from kiln import schemas
from kiln.operators.concurrency import run_independent
from kiln.session import fresh_folder
from kiln.sources.feeds import read_feed
from kiln.sources.lake import Lake
from kiln.sources.tables import read_table, write_batches
from kiln.operators.dedup import duplicates_per_split, first_per_key, mark_first_per_key
from kiln.operators.rules import (
    Rule,
    allowed_values,
    apply_rules,
    first_failed_rule,
    non_empty,
    non_zero,
    not_after_batch_date,
    not_after_end_of_batch,
    not_null,
    positive,
)

BATCH = schemas.BATCH_COLUMN

CUSTOMER_ORDER = ["name", "email", "address", "created_at"]
PRODUCT_ORDER = ["name", "category", "price", "stock"]
ORDER_ORDER = ["customer_id", "order_date", "status"]


def customer_rules() -> list[Rule]:
    return [
        Rule("email_missing", not_null("email")),
        Rule("created_after_batch", not_after_batch_date("created_at")),
    ]


def product_rules() -> list[Rule]:
    return [
        Rule("price_not_positive", positive("price")),
        Rule("category_empty", non_empty("category")),
    ]


def order_rules(statuses=schemas.SALE_STATUSES) -> list[Rule]:
    return [Rule("status_invalid", allowed_values("status", statuses))]


def order_item_rules() -> list[Rule]:
    return [
        Rule("quantity_not_positive", positive("quantity")),
        Rule("unit_price_not_positive", positive("unit_price")),
    ]


def inventory_rules() -> list[Rule]:
    return [
        Rule("change_zero", non_zero("change")),
        Rule("after_cutoff", not_after_end_of_batch("timestamp")),
    ]


def _columns(feed: str) -> list[str]:
    return schemas.column_names(feed) + [BATCH]


def clean_customers(bronze: DataFrame) -> DataFrame:
    """One row per (batch, customer_id), then require an email, drop signups
    after the batch date, and strip outer spaces (only spaces) of the address."""
    kept = first_per_key(bronze, [BATCH, "customer_id"], CUSTOMER_ORDER)
    kept = apply_rules(kept, customer_rules())
    return kept.withColumn("address", F.trim(F.col("address"))).select(*_columns("customers"))


def clean_products(bronze: DataFrame) -> DataFrame:
    """One row per (batch, product_id), then positive price and non-empty category."""
    kept = first_per_key(bronze, [BATCH, "product_id"], PRODUCT_ORDER)
    return apply_rules(kept, product_rules()).select(*_columns("products"))


def _orders_dated(bronze: DataFrame) -> DataFrame:
    return bronze.withColumn("order_date", F.col("order_date").cast("date"))


def clean_orders(bronze: DataFrame, statuses=schemas.SALE_STATUSES) -> DataFrame:
    """Calendar date only, exact status allow-list, then one row per (batch, order_id)."""
    valid = apply_rules(_orders_dated(bronze), order_rules(statuses))
    return first_per_key(valid, [BATCH, "order_id"], ORDER_ORDER).select(*_columns("orders"))


def clean_order_items(bronze: DataFrame) -> DataFrame:
    """Positive quantity and unit price; the line total is recomputed, unrounded.
    Identical lines all stay (lines have no key)."""
    kept = apply_rules(bronze, order_item_rules())
    kept = kept.withColumn(
        "total_price", F.col("quantity").cast("double") * F.col("unit_price")
    )
    return kept.select(*_columns("order_items"))


def clean_inventory(bronze: DataFrame) -> DataFrame:
    """Drop zero (or NULL) movements and movements after the end of the batch
    date; repeated and redelivered movements all stay."""
    return apply_rules(bronze, inventory_rules()).select(*_columns("inventory_updates"))


CLEANERS: dict[str, Callable[[DataFrame], DataFrame]] = {
    "customers": clean_customers,
    "products": clean_products,
    "orders": clean_orders,
    "order_items": clean_order_items,
    "inventory_updates": clean_inventory,
}

# Rejection classification: every bronze row with the first step it failed.


def _classify_dedup_first(
    bronze: DataFrame, key: str, order: list[str], rules: list[Rule]
) -> DataFrame:
    marked = mark_first_per_key(bronze, [BATCH, key], order)
    rule = F.when(~F.col("_kept"), F.lit("duplicate")).otherwise(first_failed_rule(rules))
    return marked.withColumn("rule", rule).drop("_kept")


def classify_customers(bronze: DataFrame) -> DataFrame:
    return _classify_dedup_first(bronze, "customer_id", CUSTOMER_ORDER, customer_rules())


def classify_products(bronze: DataFrame) -> DataFrame:
    return _classify_dedup_first(bronze, "product_id", PRODUCT_ORDER, product_rules())


def classify_orders(bronze: DataFrame) -> DataFrame:
    """Status first, then duplicates among the valid rows; raw values are kept."""
    dated = bronze.withColumn("_raw_order_date", F.col("order_date")).withColumn(
        "order_date", F.col("order_date").cast("date")
    )
    checked = dated.withColumn("rule", first_failed_rule(order_rules()))
    invalid = checked.where(F.col("rule").isNotNull())
    valid = checked.where(F.col("rule").isNull()).drop("rule")
    marked = mark_first_per_key(valid, [BATCH, "order_id"], ORDER_ORDER)
    marked = marked.withColumn(
        "rule", F.when(~F.col("_kept"), F.lit("duplicate"))
    ).drop("_kept")
    both = invalid.unionByName(marked)
    return both.withColumn("order_date", F.col("_raw_order_date")).select(
        *_columns("orders"), "rule"
    )


def classify_order_items(bronze: DataFrame) -> DataFrame:
    return bronze.withColumn("rule", first_failed_rule(order_item_rules()))


def classify_inventory(bronze: DataFrame) -> DataFrame:
    return bronze.withColumn("rule", first_failed_rule(inventory_rules()))


CLASSIFIERS: dict[str, Callable[[DataFrame], DataFrame]] = {
    "customers": classify_customers,
    "products": classify_products,
    "orders": classify_orders,
    "order_items": classify_order_items,
    "inventory_updates": classify_inventory,
}


def rejected_rows(feed: str, bronze: DataFrame) -> DataFrame:
    """Bronze rows of ``feed`` that silver drops, full values plus ``rule``."""
    return CLASSIFIERS[feed](bronze).where(F.col("rule").isNotNull())


def reject_schema(feed: str) -> T.StructType:
    """Columns of a feed's reject table: the raw row and the rule it failed."""
    return T.StructType([*schemas.feed_schema(feed).fields, T.StructField("rule", T.StringType())])


def _dedup_then_rules_summary(bronze: DataFrame, key: str, order: list[str], rules: list[Rule]) -> DataFrame:
    """(ingest_date, record_key, rule) of dropped rows for a feed that
    deduplicates first: every non-kept row is a duplicate, the kept row
    fails the first rule it breaks, if any."""
    per_split = duplicates_per_split(bronze, [BATCH, key], order)
    dups = per_split.where(F.col("_duplicates") > 0).select(
        BATCH,
        F.col(key).alias("record_key"),
        F.explode(F.array_repeat(F.lit("duplicate"), F.col("_duplicates").cast("int"))).alias("rule"),
    )
    kept = per_split.where(F.col("_kept").isNotNull()).select(BATCH, key, "_kept.*")
    failed = kept.select(BATCH, F.col(key).alias("record_key"), first_failed_rule(rules).alias("rule")).where(
        F.col("rule").isNotNull()
    )
    return dups.unionByName(failed)


def _rules_summary(bronze: DataFrame, key: str, rules: list[Rule]) -> DataFrame:
    return bronze.select(BATCH, F.col(key).alias("record_key"), first_failed_rule(rules).alias("rule")).where(
        F.col("rule").isNotNull()
    )


def _orders_summary(bronze: DataFrame) -> DataFrame:
    dated = _orders_dated(bronze)
    invalid = _rules_summary(dated, "order_id", order_rules())
    valid = apply_rules(dated, order_rules())
    dups = duplicates_per_split(valid, [BATCH, "order_id"], ORDER_ORDER).where(F.col("_duplicates") > 0)
    dup_rows = dups.select(
        BATCH,
        F.col("order_id").alias("record_key"),
        F.explode(F.array_repeat(F.lit("duplicate"), F.col("_duplicates").cast("int"))).alias("rule"),
    )
    return invalid.unionByName(dup_rows)


def rejected_summary(bronze_by_feed: dict[str, DataFrame]) -> DataFrame:
    """(feed, ingest_date, record_key, rule) for every dropped row of every feed.

    Built from counts rather than from the full reject rows: duplicates are
    counted per key and input split, and only kept rows are tested against
    the rules, so no row is joined back to its key's kept row.
    """
    parts = {
        "customers": _dedup_then_rules_summary(bronze_by_feed["customers"], "customer_id", CUSTOMER_ORDER, customer_rules()),
        "products": _dedup_then_rules_summary(bronze_by_feed["products"], "product_id", PRODUCT_ORDER, product_rules()),
        "orders": _orders_summary(bronze_by_feed["orders"]),
        "order_items": _rules_summary(bronze_by_feed["order_items"], "order_id", order_item_rules()),
        "inventory_updates": _rules_summary(bronze_by_feed["inventory_updates"], "update_id", inventory_rules()),
    }
    out = None
    for feed in schemas.FEEDS:
        part = parts[feed].select(F.lit(feed).alias("feed"), BATCH, "record_key", "rule")
        out = part if out is None else out.unionByName(part)
    return out


def reject_counts(bronze_by_feed: dict[str, DataFrame]) -> DataFrame:
    """Rows rejected per (feed, batch, rule) with the batch's input size and share."""
    rejected = rejected_summary(bronze_by_feed).groupBy("feed", BATCH, "rule").agg(
        F.count(F.lit(1)).alias("rows")
    )
    inputs = None
    for feed in schemas.FEEDS:
        counts = bronze_by_feed[feed].groupBy(BATCH).agg(F.count(F.lit(1)).alias("rows_in"))
        counts = counts.select(F.lit(feed).alias("feed"), BATCH, "rows_in")
        inputs = counts if inputs is None else inputs.unionByName(counts)
    out = rejected.join(inputs, ["feed", BATCH], "left")
    return out.select(
        "feed",
        BATCH,
        "rule",
        "rows",
        "rows_in",
        (F.col("rows") / F.col("rows_in")).alias("share"),
    )


# Jobs over a folder of typed feed tables standing as bronze.


def bronze_feeds(spark, tables_dir: str) -> dict[str, DataFrame]:
    return {feed: read_feed(spark, tables_dir, feed) for feed in schemas.FEEDS}


def silver_tables(spark, tables_dir: str) -> dict[str, DataFrame]:
    """All five silver results over every batch of the typed feeds."""
    bronze = bronze_feeds(spark, tables_dir)
    return {feed: CLEANERS[feed](bronze[feed]) for feed in schemas.FEEDS}


def silver_customers(spark, tables_dir: str) -> DataFrame:
    return clean_customers(read_feed(spark, tables_dir, "customers"))


def silver_products(spark, tables_dir: str) -> DataFrame:
    return clean_products(read_feed(spark, tables_dir, "products"))


def silver_orders(spark, tables_dir: str) -> DataFrame:
    return clean_orders(read_feed(spark, tables_dir, "orders"))


def silver_order_items(spark, tables_dir: str) -> DataFrame:
    return clean_order_items(read_feed(spark, tables_dir, "order_items"))


def silver_inventory(spark, tables_dir: str) -> DataFrame:
    return clean_inventory(read_feed(spark, tables_dir, "inventory_updates"))


def silver_rejected_rows(spark, tables_dir: str) -> DataFrame:
    """Store every row that cleaning drops, per feed and batch, and list key and rule of each."""
    lake, bronze = Lake(fresh_folder(spark, "lake")), bronze_feeds(spark, tables_dir)
    tasks = {f: (lambda f=f: write_batches(rejected_rows(f, bronze[f]), lake.rejects(f))) for f in schemas.FEEDS}
    _, failures = run_independent(tasks)
    if failures:
        raise next(iter(failures.values()))
    out = None
    for feed in schemas.FEEDS:
        stored = read_table(spark, lake.rejects(feed), reject_schema(feed))
        part = stored.select(F.lit(feed).alias("feed"), BATCH, F.col(schemas.FEED_KEYS[feed]).alias("record_key"), "rule")
        out = part if out is None else out.unionByName(part)
    return out


def reject_counts_by_rule(spark, tables_dir: str) -> DataFrame:
    return reject_counts(bronze_feeds(spark, tables_dir))


# Reference SQL (DuckDB dialect) stating each silver result over the raw feed
# views; tests compare the Spark jobs with these.

SILVER_CUSTOMERS_SQL = """
SELECT customer_id, name, email, trim(address, ' ') AS address, created_at, ingest_date
FROM (
  SELECT *, row_number() OVER (
    PARTITION BY ingest_date, customer_id
    ORDER BY name ASC NULLS LAST, email ASC NULLS LAST, address ASC NULLS LAST,
             created_at ASC NULLS LAST) AS rn
  FROM feed_customers) t
WHERE rn = 1 AND email IS NOT NULL AND created_at <= ingest_date
"""

SILVER_PRODUCTS_SQL = """
SELECT product_id, name, category, price, stock, ingest_date
FROM (
  SELECT *, row_number() OVER (
    PARTITION BY ingest_date, product_id
    ORDER BY name ASC NULLS LAST, category ASC NULLS LAST, price ASC NULLS LAST,
             stock ASC NULLS LAST) AS rn
  FROM feed_products) t
WHERE rn = 1 AND price > 0 AND category IS NOT NULL AND category <> ''
"""

SILVER_ORDERS_SQL = """
SELECT order_id, customer_id, order_date, status, ingest_date
FROM (
  SELECT *, row_number() OVER (
    PARTITION BY ingest_date, order_id
    ORDER BY customer_id ASC NULLS LAST, order_date ASC NULLS LAST, status ASC NULLS LAST) AS rn
  FROM (SELECT order_id, customer_id, CAST(order_date AS DATE) AS order_date, status, ingest_date
        FROM feed_orders WHERE status IN ('completed', 'processing')) v) t
WHERE rn = 1
"""

SILVER_ORDER_ITEMS_SQL = """
SELECT order_id, product_id, quantity, unit_price,
       CAST(quantity AS DOUBLE) * unit_price AS total_price, ingest_date
FROM feed_order_items
WHERE quantity > 0 AND unit_price > 0
"""

SILVER_INVENTORY_SQL = """
SELECT update_id, product_id, "timestamp", change, ingest_date
FROM feed_inventory_updates
WHERE change <> 0 AND "timestamp" < CAST(ingest_date + INTERVAL 1 DAY AS TIMESTAMP)
"""

SILVER_REJECTED_ROWS_SQL = """
SELECT 'customers' AS feed, ingest_date, customer_id AS record_key,
       CASE WHEN rn > 1 THEN 'duplicate' WHEN email IS NULL THEN 'email_missing'
            ELSE 'created_after_batch' END AS rule
FROM (SELECT *, row_number() OVER (PARTITION BY ingest_date, customer_id
        ORDER BY name ASC NULLS LAST, email ASC NULLS LAST, address ASC NULLS LAST,
                 created_at ASC NULLS LAST) AS rn FROM feed_customers) t
WHERE rn > 1 OR email IS NULL OR created_at IS NULL OR created_at > ingest_date
UNION ALL
SELECT 'products', ingest_date, product_id,
       CASE WHEN rn > 1 THEN 'duplicate' WHEN price IS NULL OR price <= 0 THEN 'price_not_positive'
            ELSE 'category_empty' END
FROM (SELECT *, row_number() OVER (PARTITION BY ingest_date, product_id
        ORDER BY name ASC NULLS LAST, category ASC NULLS LAST, price ASC NULLS LAST,
                 stock ASC NULLS LAST) AS rn FROM feed_products) t
WHERE rn > 1 OR price IS NULL OR price <= 0 OR category IS NULL OR category = ''
UNION ALL
SELECT 'orders', ingest_date, order_id, 'status_invalid'
FROM feed_orders WHERE status IS NULL OR status NOT IN ('completed', 'processing')
UNION ALL
SELECT 'orders', ingest_date, order_id, 'duplicate'
FROM (SELECT *, row_number() OVER (PARTITION BY ingest_date, order_id
        ORDER BY customer_id ASC NULLS LAST, CAST(order_date AS DATE) ASC NULLS LAST,
                 status ASC NULLS LAST) AS rn
      FROM feed_orders WHERE status IN ('completed', 'processing')) t
WHERE rn > 1
UNION ALL
SELECT 'order_items', ingest_date, order_id,
       CASE WHEN quantity IS NULL OR quantity <= 0 THEN 'quantity_not_positive'
            ELSE 'unit_price_not_positive' END
FROM feed_order_items
WHERE quantity IS NULL OR quantity <= 0 OR unit_price IS NULL OR unit_price <= 0
UNION ALL
SELECT 'inventory_updates', ingest_date, update_id,
       CASE WHEN change IS NULL OR change = 0 THEN 'change_zero' ELSE 'after_cutoff' END
FROM feed_inventory_updates
WHERE change IS NULL OR change = 0 OR "timestamp" IS NULL
   OR "timestamp" >= CAST(ingest_date + INTERVAL 1 DAY AS TIMESTAMP)
"""

REJECT_COUNTS_BY_RULE_SQL = f"""
WITH r AS ({SILVER_REJECTED_ROWS_SQL}),
n AS (SELECT 'customers' AS feed, ingest_date, count(*) AS rows_in FROM feed_customers GROUP BY 2
      UNION ALL SELECT 'products', ingest_date, count(*) FROM feed_products GROUP BY 2
      UNION ALL SELECT 'orders', ingest_date, count(*) FROM feed_orders GROUP BY 2
      UNION ALL SELECT 'order_items', ingest_date, count(*) FROM feed_order_items GROUP BY 2
      UNION ALL SELECT 'inventory_updates', ingest_date, count(*) FROM feed_inventory_updates GROUP BY 2)
SELECT r.feed, r.ingest_date, r.rule, count(*) AS rows, any_value(n.rows_in) AS rows_in,
       count(*) / any_value(n.rows_in) AS share
FROM r JOIN n ON r.feed = n.feed AND r.ingest_date = n.ingest_date
GROUP BY r.feed, r.ingest_date, r.rule
"""


def order_details(
    silver_orders: DataFrame, silver_items: DataFrame, silver_customers_df: DataFrame
) -> DataFrame:
    """Each silver order line of a batch with its order header (same batch) and
    the customer's latest clean record as of that batch.

    The customer side is an as-of lookup: each (customer, batch) with an order
    takes the silver customer row with the greatest batch not after it. Both
    sides are reduced to one row per customer and batch, put in one sequence, and
    the last customer row is carried forward.
    """
    o = silver_orders.where(F.col("order_id").isNotNull())
    i = silver_items.where(F.col("order_id").isNotNull())
    lines = i.join(o, ["order_id", BATCH], "inner").select(
        "order_id", "customer_id", "order_date", "status", "product_id", "quantity",
        "unit_price", "total_price", BATCH,
    )
    keys = lines.where(F.col("customer_id").isNotNull()).select("customer_id", BATCH).distinct()
    c = silver_customers_df.where(F.col("customer_id").isNotNull()).select(
        "customer_id",
        BATCH,
        F.struct(F.col("name").alias("customer_name"), F.col("email").alias("customer_email")).alias("_customer"),
    )
    known = keys.withColumn("_asked", F.lit(True)).join(c, ["customer_id", BATCH], "full")
    so_far = Window.partitionBy("customer_id").orderBy(BATCH)
    latest = (
        known.withColumn("_c", F.last("_customer", ignorenulls=True).over(so_far))
        .where("_asked")
        .select(
            "customer_id",
            BATCH,
            F.col("_c.customer_name").alias("customer_name"),
            F.col("_c.customer_email").alias("customer_email"),
        )
    )
    out = lines.join(latest, ["customer_id", BATCH], "left")
    return out.select(
        "order_id", "customer_id", "order_date", "status", "product_id", "quantity",
        "unit_price", "total_price", "customer_name", "customer_email", BATCH,
    )


def silver_order_details(spark, tables_dir: str) -> DataFrame:
    """Order details per batch, written partitioned by batch and read back."""
    details = order_details(
        silver_orders(spark, tables_dir),
        silver_order_items(spark, tables_dir),
        silver_customers(spark, tables_dir),
    )
    path = fresh_folder(spark, "silver-order-details")
    write_batches(details, path)
    return read_table(spark, path, details.schema)


SILVER_ORDER_DETAILS_SQL = f"""
WITH o AS ({SILVER_ORDERS_SQL}), i AS ({SILVER_ORDER_ITEMS_SQL}), c AS ({SILVER_CUSTOMERS_SQL}),
l AS (SELECT o.order_id, o.customer_id, o.order_date, o.status, i.product_id, i.quantity,
             i.unit_price, i.total_price, i.ingest_date
      FROM i JOIN o ON i.order_id = o.order_id AND i.ingest_date = o.ingest_date),
m AS (SELECT l2.customer_id, l2.ingest_date, max(c.ingest_date) AS cb
      FROM (SELECT DISTINCT customer_id, ingest_date FROM l WHERE customer_id IS NOT NULL) l2
      JOIN c ON c.customer_id = l2.customer_id AND c.ingest_date <= l2.ingest_date
      GROUP BY 1, 2)
SELECT l.order_id, l.customer_id, l.order_date, l.status, l.product_id, l.quantity, l.unit_price,
       l.total_price, c.name AS customer_name, c.email AS customer_email, l.ingest_date
FROM l LEFT JOIN m ON l.customer_id = m.customer_id AND l.ingest_date = m.ingest_date
LEFT JOIN c ON c.customer_id = m.customer_id AND c.ingest_date = m.cb
"""
