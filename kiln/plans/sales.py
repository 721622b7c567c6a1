"""Sales reports over the gold star (latest-variant fact unless stated).

Pure functions take the fact (and dimensions) as DataFrames; the job
functions at the end build them from a folder of typed feeds. Money is summed
as double where the report says "unrounded" and as ``DECIMAL(38, 2)`` of
cent-rounded lines where it says "rounded to cents", which makes those sums
exact and independent of summation order.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kiln.operators.sketches import distinct_in_spans, distinct_summaries, heavy_hitters
from kiln.plans import gold
from kiln.plans.silver import CLEANERS
from kiln.sources.feeds import read_feed
from kiln.sources.tables import register_view, write_snapshot
from kiln.session import fresh_folder


def cents(column: str) -> F.Column:
    """A double money value rounded half away from zero to cents, as decimal."""
    return F.round(F.col(column).cast("decimal(38,6)"), 2)


def per_order(fact: DataFrame) -> DataFrame:
    """One row per (order_date, order_id): lines, units and value of the order."""
    return fact.groupBy("order_date", "order_id").agg(
        F.count(F.lit(1)).alias("lines"),
        F.sum(F.col("quantity").cast("bigint")).alias("units"),
        F.sum("total_price").alias("value"),
    )


def daily_revenue(fact: DataFrame) -> DataFrame:
    """Orders, lines, units and unrounded revenue per order date (NULL one row).

    Two aggregation levels: per order first (map-side combined), then per day,
    instead of a distinct count carried next to the sums.
    """
    return (
        per_order(fact)
        .groupBy("order_date")
        .agg(
            F.count(F.lit(1)).alias("orders"),
            F.sum("lines").alias("lines"),
            F.sum("units").alias("units"),
            F.sum("value").alias("revenue"),
        )
    )


def basket_stats_by_day(fact: DataFrame) -> DataFrame:
    """Mean lines, units and value per order, per order date (NULL dates ignored)."""
    return (
        per_order(fact.where(F.col("order_date").isNotNull()))
        .groupBy("order_date")
        .agg(
            F.count(F.lit(1)).alias("orders"),
            F.avg("lines").alias("avg_lines"),
            F.avg("units").alias("avg_units"),
            F.avg("value").alias("avg_value"),
        )
    )


def _top(grouped: DataFrame, key: str, k: int) -> DataFrame:
    """First ``k`` groups by revenue descending, key ascending, with their rank.

    ``orderBy().limit()`` plans as a per-partition top-k followed by one merge
    of at most k rows per partition; the rank is numbered over those k rows.
    """
    top = grouped.orderBy(F.col("revenue").desc(), F.col(key).asc()).limit(k)
    w = Window.orderBy(F.col("revenue").desc(), F.col(key).asc())
    return top.withColumn("rank", F.row_number().over(w))


def top_products(fact: DataFrame, k: int = 10) -> DataFrame:
    grouped = (
        fact.where(F.col("product_id").isNotNull())
        .groupBy("product_id")
        .agg(
            F.sum("total_price").alias("revenue"),
            F.sum(F.col("quantity").cast("bigint")).alias("units"),
        )
    )
    return _top(grouped, "product_id", k).select("rank", "product_id", "revenue", "units")


def top_customers(fact: DataFrame, k: int = 10) -> DataFrame:
    orders = (
        fact.where(F.col("customer_id").isNotNull())
        .groupBy("customer_id", "order_id")
        .agg(F.sum("total_price").alias("value"))
    )
    grouped = orders.groupBy("customer_id").agg(
        F.sum("value").alias("revenue"), F.count(F.lit(1)).alias("orders")
    )
    return _top(grouped, "customer_id", k).select("rank", "customer_id", "revenue", "orders")


def customer_rfm(fact: DataFrame, reference_date) -> DataFrame:
    """Recency (days from last order to ``reference_date``), frequency (orders)
    and monetary value (sum of line totals) per ordering customer."""
    orders = (
        fact.where(F.col("customer_id").isNotNull())
        .groupBy("customer_id", "order_id")
        .agg(F.max("order_date").alias("order_date"), F.sum("total_price").alias("value"))
    )
    agg = orders.groupBy("customer_id").agg(
        F.max("order_date").alias("last_order_date"),
        F.count(F.lit(1)).alias("frequency"),
        F.sum("value").alias("monetary"),
    )
    ref = F.lit(str(reference_date)).cast("date")
    return agg.select(
        "customer_id",
        "last_order_date",
        F.datediff(ref, F.col("last_order_date")).alias("recency_days"),
        "frequency",
        "monetary",
    )


def _customer_dates(fact: DataFrame) -> DataFrame:
    return (
        fact.where(F.col("customer_id").isNotNull() & F.col("order_date").isNotNull())
        .select("customer_id", "order_date")
        .distinct()
    )


def cohort_retention(fact: DataFrame) -> DataFrame:
    """Of the customers whose first order fell in a month, how many ordered in
    each later month (months_since 0 is the cohort itself).

    Distinct (customer, month) pairs are formed first, so a customer with many
    orders contributes at most one row per month to the per-customer window.
    """
    months = (
        fact.where(F.col("customer_id").isNotNull() & F.col("order_date").isNotNull())
        .select("customer_id", F.trunc("order_date", "month").alias("month"))
        .distinct()
    )
    w = Window.partitionBy("customer_id")
    with_cohort = months.withColumn("cohort_month", F.min("month").over(w))
    months_since = (
        (F.year("month") - F.year("cohort_month")) * 12
        + F.month("month")
        - F.month("cohort_month")
    ).cast("int")
    counts = with_cohort.groupBy("cohort_month", months_since.alias("months_since")).agg(
        F.count(F.lit(1)).alias("customers")
    )
    size = Window.partitionBy("cohort_month")
    return counts.withColumn(
        "cohort_size",
        F.max(F.when(F.col("months_since") == 0, F.col("customers"))).over(size),
    )


def customer_first_order(fact: DataFrame) -> DataFrame:
    """Distinct customers per order date split into first-time and returning."""
    days = _customer_dates(fact)
    w = Window.partitionBy("customer_id")
    flagged = days.withColumn("first_date", F.min("order_date").over(w))
    return flagged.groupBy("order_date").agg(
        F.count(F.when(F.col("order_date") == F.col("first_date"), True)).alias("new_customers"),
        F.count(F.when(F.col("order_date") > F.col("first_date"), True)).alias(
            "returning_customers"
        ),
    )


def approx_distinct_customers(fact: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Exact orders and HyperLogLog++ estimate of distinct customers per date.

    With ``rsd`` 0.01 the estimate's standard error is 1%, far inside a
    5%-plus-2 bound; small days are counted exactly by the sketch's sparse mode.
    """
    per = fact.where(F.col("order_date").isNotNull()).groupBy("order_date", "order_id").agg(
        F.first("customer_id", ignorenulls=True).alias("customer_id")
    )
    return per.groupBy("order_date").agg(
        F.count(F.lit(1)).alias("orders"),
        F.approx_count_distinct("customer_id", rsd).alias("customers_estimate"),
    )


def approx_price_quantiles(items: DataFrame, dim_products: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Exact line count and approximate median / 90th percentile of unit price
    per product category (lines without a product row form the NULL category).

    ``percentile_approx`` keeps a bounded quantile summary per group; its rank
    error is at most ``lines / accuracy``.
    """
    dims = dim_products.select("product_id", "category")
    lines = items.join(dims, "product_id", "left")
    return lines.groupBy("category").agg(
        F.count(F.lit(1)).alias("lines"),
        F.percentile_approx("unit_price", 0.5, accuracy).alias("p50"),
        F.percentile_approx("unit_price", 0.9, accuracy).alias("p90"),
    )


def heavy_hitter_products(items: DataFrame, share: float = 0.01) -> DataFrame:
    """Products on at least ``share`` of all lines, from one bounded-memory pass."""
    return heavy_hitters(items, "product_id", share).select(
        "product_id", F.col("estimate").alias("lines_estimate")
    )


# SQL over gold storage.

SALES_BY_STATUS_SPARK_SQL = """
SELECT status,
       count(*) AS lines,
       count(DISTINCT order_id) AS orders,
       CAST(sum(round(CAST(total_price AS DECIMAL(38, 6)), 2)) AS DOUBLE) AS revenue
FROM fact_sales
GROUP BY status
"""

SALES_BY_CATEGORY_SPARK_SQL = """
SELECT p.category,
       count(*) AS lines,
       sum(CAST(f.quantity AS BIGINT)) AS units,
       CAST(sum(round(CAST(f.total_price AS DECIMAL(38, 6)), 2)) AS DOUBLE) AS revenue
FROM fact_sales f
LEFT JOIN dim_products p ON f.product_id = p.product_id
GROUP BY p.category
"""


def publish_gold_views(spark: SparkSession, tables: dict[str, DataFrame], folder: str) -> None:
    """Write gold tables under ``folder`` and register each as a SQL view."""
    for name, df in tables.items():
        path = f"{folder}/{name}"
        write_snapshot(df, path)
        register_view(spark, name, path)


# Jobs over a folder of typed feed tables.


def _silver(spark, tables_dir, feed):
    return CLEANERS[feed](read_feed(spark, tables_dir, feed))


def latest_fact(spark: SparkSession, tables_dir: str, run_date=None) -> DataFrame:
    return gold.gold_fact_sales_latest(spark, tables_dir, run_date)


def report_fact(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The latest fact without its run-date stamp, for reports that drop it."""
    return gold.gold_fact_sales_latest(spark, tables_dir, stamped=False)


def _dim_products(spark, tables_dir, run_date=None):
    return gold.gold_dim_products(spark, tables_dir, run_date)


def sql_sales_by_status(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Revenue per order status, in SQL over gold tables stored as Parquet."""
    run_date = gold.run_date_of(spark, tables_dir)
    folder = fresh_folder(spark, "gold-sql")
    publish_gold_views(spark, {"fact_sales": latest_fact(spark, tables_dir, run_date)}, folder)
    return spark.sql(SALES_BY_STATUS_SPARK_SQL)


def sql_sales_by_category(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Units and revenue per product category in SQL over stored gold; sales
    whose product has no dimension row form the NULL category."""
    run_date = gold.run_date_of(spark, tables_dir)
    folder = fresh_folder(spark, "gold-sql")
    publish_gold_views(
        spark,
        {
            "fact_sales": latest_fact(spark, tables_dir, run_date),
            "dim_products": _dim_products(spark, tables_dir, run_date),
        },
        folder,
    )
    return spark.sql(SALES_BY_CATEGORY_SPARK_SQL)


def daily_revenue_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return daily_revenue(report_fact(spark, tables_dir))


def basket_stats_by_day_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return basket_stats_by_day(report_fact(spark, tables_dir))


def top_products_by_revenue(spark: SparkSession, tables_dir: str) -> DataFrame:
    return top_products(report_fact(spark, tables_dir))


def top_customers_by_revenue(spark: SparkSession, tables_dir: str) -> DataFrame:
    return top_customers(report_fact(spark, tables_dir))


def customer_rfm_report(spark: SparkSession, tables_dir: str, reference_date: str | dt.date | None = None) -> DataFrame:
    """RFM per customer; the reference date defaults to the latest batch date."""
    reference_date = reference_date or gold.run_date_of(spark, tables_dir)
    return customer_rfm(report_fact(spark, tables_dir), reference_date)


def cohort_retention_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cohort_retention(report_fact(spark, tables_dir))


def customer_first_order_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return customer_first_order(report_fact(spark, tables_dir))


def approx_distinct_customers_by_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    return approx_distinct_customers(report_fact(spark, tables_dir))


def store_customer_summaries(fact: DataFrame, path: str) -> None:
    """Store, per order date, its number of orders and a small sketch of its customers."""
    orders = fact.where(F.col("order_date").isNotNull()).select("order_id", "order_date", "customer_id").distinct()
    counts = orders.groupBy("order_date").agg(F.count(F.lit(1)).alias("orders"))
    distinct_summaries(orders, "order_date", "customer_id").join(counts, "order_date").write.parquet(path)


def customers_in_any_span(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Orders and estimated different customers in the 7 and 30 days up to each order date.

    An order has one date, so orders of several days add up; customers are estimated
    from the stored summaries alone.
    """
    path = f"{fresh_folder(spark, 'customer-summaries')}/by_date"
    store_customer_summaries(report_fact(spark, tables_dir), path)
    spans = distinct_in_spans(spark.read.parquet(path), "order_date", [7, 30], "orders")
    return spans.select("last_date", "span_days", "orders", F.col("distinct").alias("customers_estimate"))


def approx_price_quantiles_by_category(spark: SparkSession, tables_dir: str) -> DataFrame:
    items = _silver(spark, tables_dir, "order_items")
    return approx_price_quantiles(items, _dim_products(spark, tables_dir))


def approx_heavy_hitter_products(spark: SparkSession, tables_dir: str) -> DataFrame:
    return heavy_hitter_products(_silver(spark, tables_dir, "order_items"))


# Reference SQL (DuckDB) over the raw feed views.

CUSTOMERS_IN_ANY_SPAN_SQL = f"""
WITH f AS ({gold.GOLD_FACT_SALES_LATEST_SQL}),
d AS (SELECT DISTINCT order_date FROM f WHERE order_date IS NOT NULL)
SELECT d.order_date AS last_date, span_days, count(DISTINCT order_id) AS orders, count(DISTINCT customer_id) AS customers
FROM d, (VALUES (7), (30)) s(span_days), f
WHERE f.order_date <= d.order_date AND f.order_date > d.order_date - span_days
GROUP BY ALL
"""

_FACT = f"WITH {gold.SILVER_CTES_SQL}, {gold.FACT_SALES_LATEST_CTE_SQL}"

SALES_BY_STATUS_SQL = f"""{_FACT}
SELECT status, count(*) AS lines, count(DISTINCT order_id) AS orders,
       CAST(sum(round(CAST(total_price AS DECIMAL(38, 6)), 2)) AS DOUBLE) AS revenue
FROM fact_sales_latest GROUP BY status
"""

SALES_BY_CATEGORY_SQL = f"""{_FACT}, {gold.DIM_PRODUCTS_CTE_SQL}
SELECT p.category, count(*) AS lines, CAST(sum(f.quantity) AS BIGINT) AS units,
       CAST(sum(round(CAST(f.total_price AS DECIMAL(38, 6)), 2)) AS DOUBLE) AS revenue
FROM fact_sales_latest f LEFT JOIN dim_products p ON f.product_id = p.product_id
GROUP BY p.category
"""

DAILY_REVENUE_SQL = f"""{_FACT}
SELECT order_date, count(DISTINCT order_id) AS orders, count(*) AS lines,
       CAST(sum(quantity) AS BIGINT) AS units, sum(total_price) AS revenue
FROM fact_sales_latest GROUP BY order_date
"""

BASKET_STATS_BY_DAY_SQL = f"""{_FACT},
per_order AS (
  SELECT order_date, order_id, count(*) AS lines, sum(quantity) AS units, sum(total_price) AS value
  FROM fact_sales_latest WHERE order_date IS NOT NULL GROUP BY order_date, order_id)
SELECT order_date, count(*) AS orders, avg(lines) AS avg_lines, avg(units) AS avg_units,
       avg(value) AS avg_value
FROM per_order GROUP BY order_date
"""

TOP_PRODUCTS_BY_REVENUE_SQL = f"""{_FACT}
SELECT CAST(row_number() OVER (ORDER BY revenue DESC, product_id ASC) AS INTEGER) AS rank,
       product_id, revenue, units
FROM (SELECT product_id, sum(total_price) AS revenue, CAST(sum(quantity) AS BIGINT) AS units
      FROM fact_sales_latest WHERE product_id IS NOT NULL GROUP BY product_id) t
ORDER BY revenue DESC, product_id ASC LIMIT 10
"""

TOP_CUSTOMERS_BY_REVENUE_SQL = f"""{_FACT}
SELECT CAST(row_number() OVER (ORDER BY revenue DESC, customer_id ASC) AS INTEGER) AS rank,
       customer_id, revenue, orders
FROM (SELECT customer_id, sum(total_price) AS revenue, count(DISTINCT order_id) AS orders
      FROM fact_sales_latest WHERE customer_id IS NOT NULL GROUP BY customer_id) t
ORDER BY revenue DESC, customer_id ASC LIMIT 10
"""

CUSTOMER_RFM_SQL = f"""{_FACT}
SELECT customer_id, max(order_date) AS last_order_date,
       CAST((SELECT run_date FROM run) - max(order_date) AS INTEGER) AS recency_days,
       count(DISTINCT order_id) AS frequency, sum(total_price) AS monetary
FROM fact_sales_latest WHERE customer_id IS NOT NULL GROUP BY customer_id
"""

COHORT_RETENTION_SQL = f"""{_FACT},
m AS (SELECT DISTINCT customer_id, date_trunc('month', order_date)::DATE AS month
      FROM fact_sales_latest WHERE customer_id IS NOT NULL AND order_date IS NOT NULL),
c AS (SELECT customer_id, min(month) AS cohort_month FROM m GROUP BY customer_id)
SELECT c.cohort_month,
       CAST((year(m.month) - year(c.cohort_month)) * 12 + month(m.month) - month(c.cohort_month) AS INTEGER) AS months_since,
       count(*) AS customers,
       (SELECT count(*) FROM c c2 WHERE c2.cohort_month = c.cohort_month) AS cohort_size
FROM m JOIN c USING (customer_id)
GROUP BY 1, 2
"""

CUSTOMER_FIRST_ORDER_SQL = f"""{_FACT},
d AS (SELECT DISTINCT customer_id, order_date FROM fact_sales_latest
      WHERE customer_id IS NOT NULL AND order_date IS NOT NULL),
f AS (SELECT customer_id, min(order_date) AS first_date FROM d GROUP BY customer_id)
SELECT d.order_date, count(*) FILTER (WHERE d.order_date = f.first_date) AS new_customers,
       count(*) FILTER (WHERE d.order_date > f.first_date) AS returning_customers
FROM d JOIN f USING (customer_id) GROUP BY d.order_date
"""


def category_daily_revenue(fact: DataFrame, dim_products: DataFrame) -> DataFrame:
    """Lines, units and cent-rounded revenue per order date and product category;
    sales whose product has no dimension row form the NULL category."""
    dims = dim_products.where(F.col("product_id").isNotNull()).select("product_id", "category")
    lines = fact.join(dims, "product_id", "left")
    return lines.groupBy("order_date", "category").agg(
        F.count(F.lit(1)).alias("lines"),
        F.sum(F.col("quantity").cast("bigint")).alias("units"),
        F.sum(cents("total_price")).cast("double").alias("revenue"),
    )


def category_daily_revenue_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return category_daily_revenue(report_fact(spark, tables_dir), _dim_products(spark, tables_dir))


CATEGORY_DAILY_REVENUE_SQL = f"""{_FACT}, {gold.DIM_PRODUCTS_CTE_SQL}
SELECT f.order_date, p.category, count(*) AS lines, CAST(sum(f.quantity) AS BIGINT) AS units,
       CAST(sum(round(CAST(f.total_price AS DECIMAL(38, 6)), 2)) AS DOUBLE) AS revenue
FROM fact_sales_latest f
LEFT JOIN (SELECT * FROM dim_products WHERE product_id IS NOT NULL) p ON f.product_id = p.product_id
GROUP BY f.order_date, p.category
"""
