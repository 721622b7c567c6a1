"""Stock questions: how long it lasts, and how long it has been lying there."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kiln.plans import gold
from kiln.plans.silver import clean_inventory
from kiln.sources.feeds import read_feed


def stock_cover(inventory: DataFrame, fact: DataFrame, run_date: dt.date | str, days: int = 30) -> DataFrame:
    """Days that each product's stock lasts at the pace of the last ``days`` days up to ``run_date``.

    Products that are only in one of both tables count too. ``cover_days`` is NULL
    without sales or without a known stock, and negative for a negative stock.
    """
    last = F.lit(str(run_date)).cast("date")
    recent = F.col("order_date").between(F.date_sub(last, days - 1), last)
    sold = fact.groupBy("product_id").agg(
        F.coalesce(F.sum(F.when(recent, F.col("quantity").cast("bigint"))), F.lit(0)).alias("units_sold")
    )
    both = inventory.select("product_id", "stock_quantity").join(sold, "product_id", "full")
    units = F.coalesce("units_sold", F.lit(0))
    pace = F.when(units != 0, units / F.lit(float(days)))
    return both.where(F.col("product_id").isNotNull()).select(
        "product_id", "stock_quantity", units.alias("units_sold"), (F.col("stock_quantity") / pace).alias("cover_days")
    )


def stock_ages(movements: DataFrame, run_date: dt.date | str, old_days: int = 30) -> DataFrame:
    """Age of the units on hand per product, if the oldest units always leave first.

    The units on hand are the last to have arrived, as many as all changes add up
    to. Movements are first summed per product and day, so a busy product is a few
    rows, and running sums over its days tell how many units of each day are left.
    """
    change = F.col("change").cast("bigint")
    daily = movements.groupBy("product_id", F.to_date("timestamp").alias("day")).agg(
        F.sum(change).alias("net"), F.sum(F.when(change > 0, change).otherwise(0)).alias("arrived")
    )
    product = Window.partitionBy("product_id")
    later = product.orderBy(F.desc("day")).rowsBetween(Window.unboundedPreceding, -1)
    left = F.col("on_hand") - F.coalesce(F.sum("arrived").over(later), F.lit(0))
    rest = (
        daily.withColumn("on_hand", F.sum("net").over(product))
        .withColumn("units", F.least("arrived", left))
        .where(F.col("units") > 0)
        .withColumn("age", F.datediff(F.lit(str(run_date)).cast("date"), "day"))
    )
    return rest.groupBy("product_id").agg(
        F.sum("units").alias("units"),
        F.max("age").alias("oldest_days"),
        F.min("age").alias("newest_days"),
        (F.sum(F.col("units") * F.col("age")) / F.sum("units")).alias("mean_days"),
        F.sum(F.when(F.col("age") > old_days, F.col("units")).otherwise(0)).alias(f"units_over_{old_days}_days"),
    )


def stock_cover_days(spark: SparkSession, tables_dir: str, run_date: str = "2025-09-30") -> DataFrame:
    """How many days each product's stock lasts at its recent sales pace, to decide what to reorder."""
    inventory = gold.gold_current_inventory(spark, tables_dir, run_date)
    return stock_cover(inventory, gold.gold_fact_sales_latest(spark, tables_dir, stamped=False), run_date)


def stock_age(spark: SparkSession, tables_dir: str, run_date: str = "2025-09-30") -> DataFrame:
    """How long each product's stock has been lying there, to find goods that don't sell."""
    return stock_ages(clean_inventory(read_feed(spark, tables_dir, "inventory_updates")), run_date)


STOCK_COVER_DAYS_SQL = f"""
WITH {gold.SILVER_CTES_SQL}, {gold.FACT_SALES_LATEST_CTE_SQL}, {gold.CURRENT_INVENTORY_CTE_SQL},
s AS (SELECT product_id, sum(quantity) FILTER (order_date BETWEEN DATE '2025-09-01' AND DATE '2025-09-30') AS u
      FROM fact_sales_latest GROUP BY product_id)
SELECT coalesce(i.product_id, s.product_id) AS product_id, stock_quantity, CAST(coalesce(u, 0) AS BIGINT) AS units_sold,
       stock_quantity / (nullif(coalesce(u, 0), 0) / 30.0::DOUBLE) AS cover_days
FROM current_inventory i FULL JOIN s ON i.product_id = s.product_id
WHERE coalesce(i.product_id, s.product_id) IS NOT NULL
"""
