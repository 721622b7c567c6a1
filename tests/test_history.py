"""Histories, upserts and the incremental fact against reference SQL."""

from __future__ import annotations

import datetime as dt
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from kiln.operators.versioning import versions, with_held_version
from kiln.plans import gold, history
from kiln.plans.silver import clean_order_items, clean_orders, clean_products
from kiln.session import fresh_folder
from kiln.sources.feeds import read_feed
from kiln.sources.lake import Lake
from tests.compare import assert_same_rows, duckdb_rows

CASES = [
    (history.product_price_history, history.PRODUCT_PRICE_HISTORY_SQL),
    (history.dim_customers_history, history.DIM_CUSTOMERS_HISTORY_SQL),
    (history.product_changes_between_batches, history.PRODUCT_CHANGES_BETWEEN_BATCHES_SQL),
    (history.upsert_orders_current, history.UPSERT_ORDERS_CURRENT_SQL),
    (history.upsert_dim_customers, history.UPSERT_DIM_CUSTOMERS_SQL),
    (history.incremental_fact_sales, history.INCREMENTAL_FACT_SALES_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, odd_dir, job, sql):
    assert_same_rows(job(spark, odd_dir), duckdb_rows(odd_dir, sql))


def test_incremental_versions_equal_bulk_versions(spark, small_dir):
    silver = clean_products(read_feed(spark, small_dir, "products"))
    bulk = versions(silver, "product_id", history.PRODUCT_VERSION_COLUMNS)
    lake = Lake(fresh_folder(spark, "versions"))
    stored = history._store(silver, lake.silver("products"))
    inc = history.maintain_versions(spark, lake, "h", stored, "product_id", history.PRODUCT_VERSION_COLUMNS)
    assert inc.exceptAll(bulk.select(*inc.columns)).count() == 0
    assert bulk.select(*inc.columns).exceptAll(inc).count() == 0
    # re-applying every batch changes nothing
    log = lake.state("h_applied")
    dates = history._batch_dates(stored)
    for d in dates[:3]:
        history.apply_versions_batch(
            spark, lake.gold("h"), "product_id", history.PRODUCT_VERSION_COLUMNS, history._batch(stored, d), d
        )
    again = history.maintain_versions(spark, lake, "h", stored, "product_id", history.PRODUCT_VERSION_COLUMNS)
    assert again.exceptAll(bulk.select(*inc.columns)).count() == 0
    assert log


def test_incremental_fact_equals_rebuild_after_each_batch(spark, small_dir):
    lake = Lake(fresh_folder(spark, "fact"))
    orders = history._store(clean_orders(read_feed(spark, small_dir, "orders")), lake.silver("orders"))
    items = history._store(clean_order_items(read_feed(spark, small_dir, "order_items")), lake.silver("order_items"))
    path = lake.gold("fact")
    dates = history._batch_dates(orders)[:6]
    for d in dates:
        history.apply_fact_batch(path, orders, items, d)
        history.apply_fact_batch(path, orders, items, d)
        upto = F.col("ingest_date") <= F.lit(d)
        rebuilt = gold.fact_sales_latest(orders.where(upto), items.where(upto), d).drop("ingest_date")
        current = history.read_latest(spark, path, history.FACT_SCHEMA, "order_id").drop("ingest_date")
        assert current.exceptAll(rebuilt).count() == 0
        assert rebuilt.exceptAll(current).count() == 0


def files_of(folder):
    return {p: p.stat().st_mtime_ns for p in Path(folder).rglob("part-*")}


def test_no_batch_writes_another_partition(spark, small_dir):
    lake = Lake(fresh_folder(spark, "parts"))
    orders = history._store(clean_orders(read_feed(spark, small_dir, "orders")), lake.silver("orders"))
    items = history._store(clean_order_items(read_feed(spark, small_dir, "order_items")), lake.silver("order_items"))
    path, before = lake.gold("fact"), {}
    for d in history._batch_dates(orders)[:4]:
        history.apply_fact_batch(path, orders, items, d)
        now = files_of(path.removeprefix("file:"))
        assert before.items() <= now.items() and len(now) > len(before)
        before = now


@pytest.mark.parametrize("job", [history.incremental_fact_sales, history.upsert_orders_current, history.product_price_history])
def test_stopped_sequence_ends_like_a_clean_run(spark, odd_dir, monkeypatch, job):
    """The job stops while it replaces a batch's partition, before the batch is logged, and runs again."""
    clean = job(spark, odd_dir)
    lake = Lake(fresh_folder(spark, "stopped"))
    monkeypatch.setattr(history, "Lake", lambda root: lake)
    record, seen = history.record_batch, []

    def stop(spark, log, day, fmt="parquet"):
        seen.append(day)
        if len(seen) == 4:
            table = max(Path(lake.gold("").removeprefix("file:")).iterdir(), key=lambda p: p.stat().st_mtime_ns)
            newest = max(table.rglob("part-*"), key=lambda p: p.stat().st_mtime_ns)
            newest.unlink()  # an overwrite removes the old files before it commits new ones
            raise RuntimeError("stopped")
        record(spark, log, day, fmt)

    monkeypatch.setattr(history, "record_batch", stop)
    with pytest.raises(RuntimeError, match="stopped"):
        job(spark, odd_dir)
    monkeypatch.setattr(history, "record_batch", record)
    again = job(spark, odd_dir)
    assert again.exceptAll(clean).isEmpty() and clean.exceptAll(again).isEmpty()


@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_sales_as_sold_match_a_lookup_per_row(spark, request, which):
    tables = request.getfixturevalue(which)
    assert_same_rows(history.fact_sales_as_sold(spark, tables), duckdb_rows(tables, history.FACT_SALES_AS_SOLD_SQL))


def test_held_versions_of_a_frequent_key(spark):
    """One key on most rows, days before the first version, missing keys and days."""
    day = dt.date(2025, 9, 1)
    rows = [("hot" if n % 3 else f"k{n % 5}" if n % 2 else None, day + dt.timedelta(n % 20) if n % 7 else None, n) for n in range(4000)]
    versions = {(k, day + dt.timedelta(s)): f"{k} {s}" for k in ("hot", "k1", "k3") for s in (3, 9, 15)}
    history_rows = [(k, start, text) for (k, start), text in versions.items()]
    found = with_held_version(
        spark.createDataFrame(rows, "k string, day date, n long"),
        spark.createDataFrame(history_rows, "k string, valid_from date, text string"),
        "k",
        "day",
        {"text": "text"},
    )
    got = {r["n"]: r["text"] for r in found.collect()}
    assert len(got) == len(rows)
    for key, on, n in rows:
        starts = sorted(s for k, s in versions if k == key)
        held = [s for s in starts if on and s <= on][-1:] or starts[:1]
        assert got[n] == (versions[key, held[0]] if on and held else None), (key, on)
