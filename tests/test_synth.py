"""Generators: repeatable whatever the partitioning, with the stated defect rates."""

from __future__ import annotations

from pyspark.sql import functions as F

from kiln.plans import synth


def _same(a, b):
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_customers_rates_and_repeatability(spark):
    a = synth.generate_customers(spark, 100_000, 7, "2025-09-30", partitions=3)
    b = synth.generate_customers(spark, 100_000, 7, "2025-09-30", partitions=11)
    _same(a, b)
    stats = a.agg(
        F.count(F.lit(1)).alias("n"),
        F.countDistinct("customer_id").alias("ids"),
        F.avg(F.col("email").isNull().cast("double")).alias("no_email"),
        F.avg(F.col("address").endswith(" ").cast("double")).alias("space"),
        F.avg((F.col("created_at") > F.lit("2025-09-30").cast("date")).cast("double")).alias("future"),
        F.min("created_at").alias("oldest"),
    ).first()
    assert stats.n == stats.ids
    assert abs(stats.n - 98_000) <= 980
    assert abs(stats.no_email - 0.05) < 0.01
    assert abs(stats.space - 0.10) < 0.01
    assert abs(stats.future - 0.05) < 0.01
    assert str(stats.oldest) >= "2023-09-30"


def test_products_orders_lines_movements(spark):
    products = synth.generate_products(spark, 20_000, 3)
    p = products.agg(
        F.count(F.lit(1)).alias("n"), F.countDistinct("product_id").alias("ids"),
        F.avg((F.col("category") == "").cast("double")).alias("empty"),
        F.avg((F.col("price") <= 0).cast("double")).alias("bad"),
        F.min("stock").alias("lo"), F.max("stock").alias("hi"),
    ).first()
    assert p.n == p.ids and abs(p.empty - 0.25) < 0.02 and abs(p.bad - 0.05) < 0.02
    assert p.lo >= 0 and p.hi <= 1000
    customers = synth.generate_customers(spark, 20_000, 3, "2025-09-30")
    orders = synth.generate_orders(spark, customers, 100_000, 3, "2025-09-30 23:59:59")
    o = orders.agg(
        F.count(F.lit(1)).alias("n"), F.countDistinct("order_id").alias("ids"),
        F.avg((F.col("status") == "unknown").cast("double")).alias("unknown"),
        F.avg((F.col("status") == "completed").cast("double")).alias("completed"),
        F.avg((F.col("order_date") > F.lit("2025-09-30 23:59:59").cast("timestamp_ntz")).cast("double")).alias("future"),
    ).first()
    assert o.n == o.ids == 100_000
    assert abs(o.unknown - 0.02) < 0.01 and abs(o.completed - 0.32) < 0.01 and abs(o.future - 0.05) < 0.01
    assert orders.join(customers, "customer_id", "left_anti").count() == 0
    items = synth.generate_order_items(spark, orders, products, 3)
    i = items.agg(
        F.count(F.lit(1)).alias("n"),
        F.avg((F.col("quantity") <= 0).cast("double")).alias("bad"),
        F.max(F.abs(F.col("total_price") - F.round(F.col("unit_price") * F.col("quantity"), 2))).alias("err"),
    ).first()
    assert abs(i.n / 100_000 - 3.0) < 0.06 and abs(i.bad - 0.02) < 0.01 and i.err == 0
    moves = synth.generate_inventory_updates(products, 3, "2025-09-30 23:59:59")
    m = moves.agg(
        F.count(F.lit(1)).alias("n"), F.countDistinct("update_id").alias("ids"),
        F.max("timestamp").alias("latest"), F.min("change").alias("lo"),
    ).first()
    assert m.n == m.ids and abs(m.n / p.n - 2.0) < 0.06
    assert str(m.latest) <= "2025-09-30 23:59:59" and m.lo == -10
