"""Hand-written edge cases for the cleaning and modelling rules.

All rows here are made up for the test.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Row

from kiln import schemas
from kiln.plans import gold, silver

D1 = dt.date(2025, 9, 1)
D2 = dt.date(2025, 9, 2)


def _feed(spark, feed, rows):
    return spark.createDataFrame(rows, schemas.feed_schema(feed))


def test_customer_rules(spark):
    rows = [
        # address with outer spaces and an inner comma; a tab at the end stays
        ("c1", "Ana", "a@x.example", " a, b ", D1, D1),
        ("c2", "Bia", "b@x.example", "street\t", D1, D1),
        # signup on the batch date is kept, a day later is dropped
        ("c3", "Caio", "c@x.example", "s", D1, D1),
        ("c4", "Duda", "d@x.example", "s", D2, D1),
        # the row that sorts first has no e-mail: the customer is dropped for the batch
        ("c5", "Alpha", None, "s", D1, D1),
        ("c5", "Beta", "e@x.example", "s", D1, D1),
        # two rows with a NULL id are one key
        (None, "Nil", "n@x.example", "s", D1, D1),
        (None, "Nul", "m@x.example", "s", D1, D1),
        # an empty e-mail passes
        ("c6", "Eva", "", "s", D1, D1),
    ]
    got = {r.customer_id: r for r in silver.clean_customers(_feed(spark, "customers", rows)).collect()}
    assert got["c1"].address == "a, b"
    assert got["c2"].address == "street\t"
    assert "c3" in got and "c4" not in got
    assert "c5" not in got
    assert got[None].name == "Nil"
    assert got["c6"].email == ""


def test_product_rules(spark):
    rows = [
        ("p1", "A", None, 1.0, 1, D1),
        ("p2", "B", "", 1.0, 1, D1),
        ("p3", "C", " ", 1.0, 1, D1),
        ("p4", "D", "Books", 0.0, 1, D1),
        ("p5", "E", "books", 2.5, 1, D1),
    ]
    got = {r.product_id for r in silver.clean_products(_feed(spark, "products", rows)).collect()}
    assert got == {"p3", "p5"}


def test_order_rules(spark):
    t = dt.datetime(2025, 9, 1, 13, 0, 0)
    rows = [
        ("o1", "c1", t, "canceled", D1),
        ("o1", "c1", t, "completed", D1),
        ("o2", "c1", t, "Completed", D1),
        ("o3", "c1", t, " processing", D1),
        ("o4", "c1", t, None, D1),
        ("o5", "c1", t, "processing", D1),
        ("o5", "c1", t, "completed", D1),
    ]
    got = {r.order_id: r.status for r in silver.clean_orders(_feed(spark, "orders", rows)).collect()}
    assert got == {"o1": "completed", "o5": "completed"}


def test_order_line_rules(spark):
    rows = [
        ("o1", "p1", -2, -5.0, 10.0, D1),
        ("o1", "p1", 3, 0.1, None, D1),
        ("o2", "p2", 1, 2.0, 2.0, D1),
        ("o2", "p2", 1, 2.0, 2.0, D1),
    ]
    got = silver.clean_order_items(_feed(spark, "order_items", rows)).collect()
    totals = sorted(r.total_price for r in got)
    assert len(got) == 3
    assert totals[0] == 3 * 0.1 == 0.30000000000000004
    assert totals[1:] == [2.0, 2.0]


def test_inventory_cutoff(spark):
    end = dt.datetime(2025, 9, 1, 23, 59, 59, 999999)
    rows = [
        ("u1", "p1", end, 5, D1),
        ("u2", "p1", dt.datetime(2025, 9, 2, 0, 0, 0), 5, D1),
        ("u3", "p1", dt.datetime(2025, 9, 1, 10, 0, 0), 0, D1),
        ("u4", "p1", None, 5, D1),
    ]
    got = {r.update_id for r in silver.clean_inventory(_feed(spark, "inventory_updates", rows)).collect()}
    assert got == {"u1"}


def test_order_delivered_twice(spark):
    t = dt.datetime(2025, 9, 1, 9, 0, 0)
    orders = _feed(spark, "orders", [("o1", "c1", t, "processing", D1), ("o1", "c1", t, "completed", D2)])
    lines = _feed(spark, "order_items", [("o1", "p1", 1, 5.0, 5.0, D1), ("o1", "p1", 1, 5.0, 5.0, D2)])
    s_orders, s_lines = silver.clean_orders(orders), silver.clean_order_items(lines)
    assert gold.fact_sales_all_history(s_orders, s_lines, D2).count() == 4
    latest = gold.fact_sales_latest(s_orders, s_lines, D2).collect()
    assert [(r.status, r.quantity) for r in latest] == [("completed", 1)]


def test_rejected_rows_rebuild_a_batch(spark):
    rows = [Row(*r) for r in [
        ("c5", "Alpha", None, "s", D1, D1),
        ("c5", "Beta", "e@x.example", "s", D1, D1),
        ("c5", "Beta", "e@x.example", "s", D1, D1),
        ("c7", "Gil", "g@x.example", "s", D2, D1),
    ]]
    bronze = _feed(spark, "customers", rows)
    rejected = sorted((r.customer_id, r.rule) for r in silver.rejected_rows("customers", bronze).collect())
    assert rejected == [("c5", "duplicate"), ("c5", "duplicate"), ("c5", "email_missing"), ("c7", "created_after_batch")]
    assert silver.clean_customers(bronze).count() == 0
