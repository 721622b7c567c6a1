"""Customers per span from summaries, facts from buckets, and tables published together."""

from __future__ import annotations

import pytest

from kiln.plans import gold, pipeline, sales
from kiln.session import fresh_folder
from kiln.sources.publication import Publication, visible_rows
from tests.compare import assert_same_rows, duckdb_rows


@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_span_estimates_are_close(spark, request, which):
    tables = request.getfixturevalue(which)
    exact = {r[:2]: r[2:] for r in duckdb_rows(tables, sales.CUSTOMERS_IN_ANY_SPAN_SQL)}
    rows = sales.customers_in_any_span(spark, tables).collect()
    assert {tuple(r)[:2] for r in rows} == set(exact)
    for r in rows:
        orders, customers = exact[r["last_date"], r["span_days"]]
        assert r["orders"] == orders
        assert abs(r["customers_estimate"] - customers) <= 0.02 * customers + 1


def test_bucketed_fact_needs_no_shuffle(spark, odd_dir):
    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        fact = gold.gold_fact_sales_bucketed(spark, odd_dir)
        assert "Exchange" not in fact._jdf.queryExecution().executedPlan().toString()
        expected = duckdb_rows(odd_dir, f"SELECT * EXCLUDE (ingest_date) FROM ({gold.GOLD_FACT_SALES_LATEST_SQL}) f")
        assert_same_rows(fact, expected)
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)


def test_readers_see_all_tables_or_none(spark):
    schema = spark.createDataFrame([], "k string, ingest_date date").schema
    shop = Publication(fresh_folder(spark, "published"), {"a": schema, "b": schema})
    rows = spark.createDataFrame([("x",), ("y",)], "k string")
    days = ("2025-09-01", "2025-09-02")
    assert visible_rows(spark, shop, days) == [("a", 0, 0), ("b", 0, 0)]
    assert shop.publish({"a": rows, "b": rows.limit(1)}, days[0])
    shop.send("a", rows, days[1])  # stopped here
    assert visible_rows(spark, shop, days) == [("a", 2, 0), ("b", 1, 0)]
    assert shop.publish({"a": rows, "b": rows}, days[1])
    assert not shop.publish({"a": rows.limit(0), "b": rows}, days[1])  # already published
    assert visible_rows(spark, shop, days) == [("a", 2, 2), ("b", 1, 2)]
    with pytest.raises(ValueError, match="has the tables"):
        shop.publish({"a": rows}, "2025-09-03")


def test_stopped_gold_publication(spark, small_dir):
    seen = {(r.moment, r.target_table): r[2:] for r in pipeline.publish_gold_together(spark, small_dir).collect()}
    for table in ("fact_sales", "current_inventory"):
        before, stopped, published = (seen[m, table] for m in ("before", "stopped", "published"))
        assert before == stopped == (published[0], 0) and published[0] > 0
        sql = {"fact_sales": gold.GOLD_FACT_SALES_LATEST_SQL, "current_inventory": gold.GOLD_CURRENT_INVENTORY_SQL}[table]
        assert published[1] == len(duckdb_rows(small_dir, sql))
