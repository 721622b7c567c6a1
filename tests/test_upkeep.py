"""Folding old changes and erasing customers: results, stops and repeats."""

from __future__ import annotations

import datetime as dt
from pathlib import Path

import pyarrow.dataset as ds
import pytest
from pyspark.sql import functions as F

from kiln.operators import folding
from kiln.operators.versioning import apply_upsert_batch
from kiln.plans import gold, upkeep
from kiln.plans.silver import clean_customers
from kiln.session import fresh_folder
from kiln.sources import erasure
from kiln.sources.feeds import read_feed
from kiln.sources.lake import Lake
from tests.compare import assert_same_rows, duckdb_rows

DAYS = [dt.date(2025, 9, d) for d in range(1, 6)]


def local(path):
    return Path(path.removeprefix("file:"))


SCHEMA = "k string, v string, ingest_date date"


def test_order_changes_match_reference_sql(spark, odd_dir):
    assert_same_rows(upkeep.compact_order_changes(spark, odd_dir), duckdb_rows(odd_dir, upkeep.COMPACT_ORDER_CHANGES_SQL))


@pytest.fixture
def log(spark):
    """Changes of three keys over four days, with a repeated value and a NULL one."""
    rows = [("a", "1", 0), ("a", "2", 2), ("b", None, 0), ("b", "x", 1), ("c", "y", 3), ("a", "2", 3)]
    path = fresh_folder(spark, "changes")
    changes = spark.createDataFrame([(k, v, DAYS[d]) for k, v, d in rows], SCHEMA)
    apply_upsert_batch(path, "k", ["v"], changes, DAYS[:4])
    return path, changes.schema, "k", ["v"]


def state(spark, log):
    return sorted(map(tuple, folding.read_current(spark, *log).collect()))


def test_folding_changes_no_result(spark, log):
    before = state(spark, log)
    started = folding.read_current(spark, *log)  # a reader from before the folding
    assert folding.fold_changes(spark, *log, DAYS[2])
    assert state(spark, log) == before == sorted(map(tuple, started.collect()))
    assert folding.clear_folded(spark, *log) == [d.isoformat() for d in DAYS[:3]]
    assert state(spark, log) == before
    assert folding.read_records(spark, *log[:2]).count() == 4  # base records of a and b, two later changes
    assert not folding.fold_changes(spark, *log, DAYS[2]) and not folding.clear_folded(spark, *log)[3:]
    later = spark.createDataFrame([("b", "z", DAYS[4]), ("d", "w", DAYS[4])], SCHEMA)
    apply_upsert_batch(log[0], "k", ["v"], later, [DAYS[4]])
    assert ("b", "z", DAYS[0], DAYS[4]) in state(spark, log) and len(state(spark, log)) == len(before) + 1
    everything = state(spark, log)
    folding.fold_changes(spark, *log, DAYS[4])
    folding.clear_folded(spark, *log)
    assert state(spark, log) == everything and folding.read_records(spark, *log[:2]).count() == 4


def test_late_changes_survive_clearing(spark, log):
    folding.fold_changes(spark, *log, DAYS[2])
    late = spark.createDataFrame([("new", "n", DAYS[1]), ("b", "x", DAYS[1])], SCHEMA)
    apply_upsert_batch(log[0], "k", ["v"], late, [DAYS[1]])
    assert DAYS[1].isoformat() not in folding.clear_folded(spark, *log)
    assert ("new", "n", DAYS[1], DAYS[1]) in state(spark, log)


def test_a_stopped_folding_harms_nothing(spark, log, monkeypatch):
    before = state(spark, log)
    local(f"{log[0]}/_bases/1").mkdir(parents=True)  # what a stop while writing the base leaves
    assert state(spark, log) == before
    folding.fold_changes(spark, *log, DAYS[2])

    def half(rows, path, dates, fmt, write=folding.write_batches):
        write(rows, path, dates[:1], fmt=fmt)
        raise RuntimeError("stopped")

    monkeypatch.setattr(folding, "write_batches", half)
    with pytest.raises(RuntimeError, match="stopped"):
        folding.clear_folded(spark, *log)
    assert state(spark, log) == before
    monkeypatch.undo()
    folding.fold_changes(spark, *log, DAYS[2])
    folding.clear_folded(spark, *log)
    assert state(spark, log) == before and folding.read_records(spark, *log[:2]).count() == 4


CUTOFF = dt.date(2025, 9, 1)


def expired(tables_dir):
    """Inactive customers in plain Python."""
    customers = ds.dataset(f"{tables_dir}/feed_customers.parquet").to_table(["customer_id", "created_at"]).to_pylist()
    orders = ds.dataset(f"{tables_dir}/feed_orders.parquet").to_table(["customer_id", "order_date"]).to_pylist()

    def recent(value):
        return value is not None and str(value)[:10] >= CUTOFF.isoformat()

    active = {r["customer_id"] for r in customers if recent(r["created_at"])}
    active |= {r["customer_id"] for r in orders if recent(r["order_date"])}
    return {r["customer_id"] for r in customers} - active - {None}


@pytest.fixture
def lake(spark, odd_dir):
    lake = Lake(fresh_folder(spark, "lake"))
    upkeep.store_customers(spark, read_feed(spark, odd_dir, "customers"), lake, "2025-09-30")
    return lake


def contents(spark, lake):
    return {
        name: sorted(map(str, table.read(spark).collect())) for name, table in upkeep.customer_tables(spark, lake).items()
    }


def stored_ids(lake):
    """Every customer id in any file below the lake, hidden folders included."""
    ids = set()
    for file in local(lake.root).rglob("*.parquet"):
        table = ds.dataset(file).to_table()
        ids |= set(table.column("customer_id").to_pylist()) if "customer_id" in table.column_names else set()
    return ids


def test_purged_tables_equal_a_rebuild(spark, odd_dir, lake):
    gone, before = expired(odd_dir), contents(spark, lake)
    assert gone and gone & stored_ids(lake)
    orders = read_feed(spark, odd_dir, "orders")
    report = {(r[0], r[1]): (r[2], r[3]) for r in upkeep.purge_customers(spark, lake, orders, CUTOFF).collect()}
    assert {n: sum(c) for n, c in report.items()} == {n: len(rows) for n, rows in before.items()}
    assert not gone & stored_ids(lake)
    after = contents(spark, lake)
    assert {n: c[1] for n, c in report.items()} == {n: len(rows) for n, rows in after.items()}
    bronze = read_feed(spark, odd_dir, "customers").where(
        F.col("customer_id").isNull() | ~F.col("customer_id").isin(list(gone))
    )
    silver = clean_customers(bronze)
    rebuilt = gold.dim_customers(silver, "2025-09-30")
    assert after["bronze", "customers"] == sorted(map(str, bronze.collect()))
    assert after["silver", "customers"] == sorted(map(str, silver.collect()))
    assert after["gold", "dim_customers"] == sorted(map(str, rebuilt.collect()))
    again = upkeep.purge_customers(spark, lake, orders, CUTOFF).collect()
    assert all(r["rows_deleted"] == 0 for r in again) and contents(spark, lake) == after


@pytest.mark.parametrize("when", ["before", "after"])
def test_a_stopped_purge_is_finished(spark, odd_dir, lake, monkeypatch, when):
    orders, written = read_feed(spark, odd_dir, "orders"), []

    def stopping(rows, path, dates, fmt, write=erasure.write_batches):
        written.append(path)
        if len(written) == 4:  # bronze; a stop may leave its batches half replaced
            write(rows.limit(0) if when == "before" else rows, path, dates, fmt=fmt)
            raise RuntimeError("stopped")
        write(rows, path, dates, fmt=fmt)

    monkeypatch.setattr(erasure, "write_batches", stopping)
    with pytest.raises(RuntimeError, match="stopped"):
        upkeep.purge_customers(spark, lake, orders, CUTOFF)
    monkeypatch.undo()
    upkeep.purge_customers(spark, lake, orders, CUTOFF)
    whole = Lake(fresh_folder(spark, "lake"))
    upkeep.store_customers(spark, read_feed(spark, odd_dir, "customers"), whole, "2025-09-30")
    upkeep.purge_customers(spark, whole, orders, CUTOFF)
    assert contents(spark, lake) == contents(spark, whole)
    assert not expired(odd_dir) & stored_ids(lake)
