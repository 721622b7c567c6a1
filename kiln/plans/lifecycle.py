"""How long orders take to settle, and what customer cohorts bring in over time."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kiln import schemas
from kiln.operators.rules import first_failed_rule
from kiln.plans import gold
from kiln.plans.history import ORDER_STATE_STATUSES, UPSERT_ORDERS_CURRENT_SQL, orders_current_state
from kiln.plans.silver import clean_order_items, clean_orders, order_item_rules
from kiln.session import fresh_folder
from kiln.sources.feeds import read_feed
from kiln.sources.lake import Lake

BATCH = schemas.BATCH_COLUMN
FINAL_STATUSES = ("completed", "canceled")


def fulfilment_lag(raw_orders: DataFrame) -> DataFrame:
    """Days from an order's first delivery to the batch that settled it, per status and batch.

    An order is settled by the first batch from which on all its cleaned
    deliveries have the status it ends with, completed or canceled. Repeating a
    final status does not lengthen the lag; open orders are left out.
    """
    named = raw_orders.where(F.col("order_id").isNotNull())
    first = named.groupBy("order_id").agg(F.min(BATCH).alias("_first"))
    order = Window.partitionBy("order_id")  # one row per batch
    states = clean_orders(named, statuses=ORDER_STATE_STATUSES).withColumn(
        "_final", F.max(F.struct(BATCH, "status")).over(order)["status"]
    )
    other = F.max(F.when(F.col("status") != F.col("_final"), F.col(BATCH))).over(order)
    settled = (
        states.withColumn("_other", other)
        .where(F.col("_final").isin(*FINAL_STATUSES) & (F.col("_other").isNull() | (F.col(BATCH) > F.col("_other"))))
        .groupBy("order_id", F.col("_final").alias("status"))
        .agg(F.min(BATCH).alias(BATCH))
    )
    lag = F.datediff(BATCH, "_first")
    return (
        settled.join(first, "order_id")
        .groupBy("status", BATCH)
        .agg(
            F.count(F.lit(1)).alias("orders"),
            F.avg(lag).alias("avg_lag_days"),
            F.max(lag).alias("max_lag_days"),
        )
    )


def cohort_revenue(fact: DataFrame) -> DataFrame:
    """Revenue per monthly cohort and months since first order, with the running revenue per customer.

    Customers who did not order again count in ``revenue_per_customer`` too.
    """
    sales = fact.where(F.col("customer_id").isNotNull() & F.col("order_date").isNotNull())
    first = sales.groupBy("customer_id").agg(F.trunc(F.min("order_date"), "month").alias("cohort_month"))
    sizes = first.groupBy("cohort_month").agg(F.count(F.lit(1)).alias("cohort_size"))
    months = F.months_between(F.trunc("order_date", "month"), "cohort_month").cast("int")
    by_month = (
        sales.join(first, "customer_id")
        .groupBy("cohort_month", months.alias("months_since"))
        .agg(F.countDistinct("order_id").alias("orders"), F.sum("total_price").alias("revenue"))
    )
    so_far = F.sum("revenue").over(Window.partitionBy("cohort_month").orderBy("months_since"))
    return by_month.join(sizes, "cohort_month").select(
        "cohort_month",
        "months_since",
        "cohort_size",
        "orders",
        "revenue",
        (so_far / F.col("cohort_size")).alias("revenue_per_customer"),
    )


def retracted_sales(fact: DataFrame, current_orders: DataFrame) -> DataFrame:
    """Sales that the fact still counts although their order was canceled later, one row per order."""
    canceled = current_orders.where("status = 'canceled'").select("order_id", F.col("last_ingest_date").alias("canceled_on"))
    per_order = fact.groupBy("order_id").agg(
        F.min("customer_id").alias("customer_id"),  # all rows of an order share its header
        F.min("order_date").alias("order_date"),
        F.count(F.lit(1)).alias("lines"),
        F.sum(F.col("total_price").cast("decimal(38,6)")).cast("double").alias("revenue"),
    )
    return per_order.join(canceled, "order_id").select(
        "order_id", "customer_id", "order_date", "canceled_on", "lines", "revenue"
    )


def line_fates(items: DataFrame, raw_orders: DataFrame) -> DataFrame:
    """Every delivered order line with its ``fate``: sold, or the first reason why it isn't a sale.

    ``items`` and ``raw_orders`` are bronze rows. Orders are reduced to one row each
    before they meet the lines.
    """
    status = F.col("status")
    orders = raw_orders.where(F.col("order_id").isNotNull()).groupBy("order_id").agg(
        F.max(F.coalesce(status.isin(*schemas.SALE_STATUSES), F.lit(False))).alias("_valid"),
        F.max(F.coalesce(status == "canceled", F.lit(False))).alias("_canceled"),
    )
    latest = (
        clean_order_items(items).where(F.col("order_id").isNotNull()).groupBy("order_id").agg(F.max(BATCH).alias("_latest"))
    )
    fate = (
        F.when(F.col("_failed").isNotNull(), F.col("_failed"))
        .when(F.col("_valid").isNull(), "order_missing")
        .when(~F.col("_valid") & F.col("_canceled"), "order_canceled")
        .when(~F.col("_valid"), "status_invalid")
        .when(F.col(BATCH) < F.col("_latest"), "superseded")
        .otherwise("sold")
    )
    checked = items.withColumn("_failed", first_failed_rule(order_item_rules()))
    return checked.join(orders.join(latest, "order_id", "left"), "order_id", "left").select(*items.columns, fate.alias("fate"))


def order_fulfilment_lag(spark: SparkSession, tables_dir: str) -> DataFrame:
    return fulfilment_lag(read_feed(spark, tables_dir, "orders"))


def customer_cohort_revenue(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cohort_revenue(gold.gold_fact_sales_latest(spark, tables_dir, stamped=False))


def retract_canceled_sales(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Store the sales fact without orders that were canceled later, and list these orders."""
    lake = Lake(fresh_folder(spark, "lake"))
    gold.gold_fact_sales_latest(spark, tables_dir, stamped=False).write.parquet(lake.gold("fact_sales"))
    fact = spark.read.parquet(lake.gold("fact_sales"))
    current = orders_current_state(clean_orders(read_feed(spark, tables_dir, "orders"), statuses=ORDER_STATE_STATUSES))
    retracted_sales(fact, current).write.parquet(lake.gold("retracted_sales"))
    retracted = spark.read.parquet(lake.gold("retracted_sales"))
    fact.join(retracted, "order_id", "left_anti").write.parquet(lake.gold("fact_sales_net"))
    return retracted


def order_line_fates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Store every delivered order line with its fate; lines and money per batch and fate."""
    path = Lake(fresh_folder(spark, "lake")).gold("order_line_fates")
    lines = line_fates(read_feed(spark, tables_dir, "order_items"), read_feed(spark, tables_dir, "orders"))
    lines.write.partitionBy("fate").parquet(path)
    amount = (F.col("quantity") * F.col("unit_price")).cast("decimal(38,6)")
    return (
        spark.read.parquet(path)
        .groupBy(BATCH, "fate")
        .agg(F.count(F.lit(1)).alias("lines"), F.sum(amount).cast("double").alias("amount"))
    )


# Reference SQL (DuckDB) over the raw feed views.

ORDER_FULFILMENT_LAG_SQL = """
WITH f AS (SELECT order_id, min(ingest_date) AS first FROM feed_orders WHERE order_id IS NOT NULL GROUP BY 1),
s AS (SELECT order_id, status, ingest_date FROM (
        SELECT *, row_number() OVER (PARTITION BY ingest_date, order_id ORDER BY customer_id ASC NULLS LAST,
               CAST(order_date AS DATE) ASC NULLS LAST, status ASC NULLS LAST) AS rn
        FROM feed_orders WHERE status IN ('completed', 'processing', 'canceled') AND order_id IS NOT NULL) t WHERE rn = 1),
e AS (SELECT order_id, arg_max(status, ingest_date) AS final FROM s GROUP BY 1),
o AS (SELECT s.order_id, e.final, s.ingest_date,
             (SELECT max(x.ingest_date) FROM s x WHERE x.order_id = s.order_id AND x.status <> e.final) AS other
      FROM s JOIN e ON s.order_id = e.order_id WHERE e.final IN ('completed', 'canceled')),
b AS (SELECT order_id, final, min(ingest_date) AS settled FROM o WHERE other IS NULL OR ingest_date > other GROUP BY 1, 2)
SELECT b.final AS status, b.settled AS ingest_date, count(*) AS orders,
       avg(b.settled - f.first) AS avg_lag_days, CAST(max(b.settled - f.first) AS INTEGER) AS max_lag_days
FROM b JOIN f ON b.order_id = f.order_id GROUP BY 1, 2
"""

CUSTOMER_COHORT_REVENUE_SQL = f"""
WITH {gold.SILVER_CTES_SQL}, {gold.FACT_SALES_LATEST_CTE_SQL},
x AS (SELECT * FROM fact_sales_latest WHERE customer_id IS NOT NULL AND order_date IS NOT NULL),
c AS (SELECT customer_id, CAST(date_trunc('month', min(order_date)) AS DATE) AS cohort_month FROM x GROUP BY 1),
n AS (SELECT cohort_month, count(*) AS cohort_size FROM c GROUP BY 1),
m AS (SELECT cohort_month, CAST(date_diff('month', cohort_month, order_date) AS INTEGER) AS months_since,
             count(DISTINCT order_id) AS orders, sum(total_price) AS revenue
      FROM x JOIN c ON x.customer_id = c.customer_id GROUP BY 1, 2)
SELECT m.cohort_month, months_since, cohort_size, orders, revenue,
       sum(revenue) OVER (PARTITION BY m.cohort_month ORDER BY months_since) / cohort_size AS revenue_per_customer
FROM m JOIN n ON m.cohort_month = n.cohort_month
"""

RETRACT_CANCELED_SALES_SQL = f"""
WITH f AS ({gold.GOLD_FACT_SALES_LATEST_SQL}), o AS ({UPSERT_ORDERS_CURRENT_SQL})
SELECT f.order_id, f.customer_id, f.order_date, o.last_ingest_date AS canceled_on, count(*) AS lines,
       sum(f.total_price) AS revenue
FROM f JOIN o ON f.order_id = o.order_id AND o.status = 'canceled'
GROUP BY ALL
"""

ORDER_LINE_FATES_SQL = f"""
WITH {gold.SILVER_CTES_SQL},
l AS (
  SELECT i.*, CASE
    WHEN i.quantity IS NULL OR i.quantity <= 0 THEN 'quantity_not_positive'
    WHEN i.unit_price IS NULL OR i.unit_price <= 0 THEN 'unit_price_not_positive'
    WHEN i.order_id IS NULL OR i.order_id NOT IN (SELECT order_id FROM feed_orders WHERE order_id IS NOT NULL)
      THEN 'order_missing'
    WHEN i.order_id IN (SELECT order_id FROM silver_orders WHERE order_id IS NOT NULL) THEN
      CASE WHEN i.ingest_date < (SELECT max(s.ingest_date) FROM silver_order_items s WHERE s.order_id = i.order_id)
           THEN 'superseded' ELSE 'sold' END
    WHEN i.order_id IN (SELECT order_id FROM feed_orders WHERE status = 'canceled' AND order_id IS NOT NULL)
      THEN 'order_canceled'
    ELSE 'status_invalid' END AS fate
  FROM feed_order_items i)
SELECT ingest_date, fate, count(*) AS lines, sum(quantity * unit_price) AS amount FROM l GROUP BY ingest_date, fate
"""
