"""Replaying quarantined lines: counts, and stops between any two writes."""

from __future__ import annotations

import collections

import pytest

from kiln import schemas
from kiln.plans import bronze, pipeline, repair, silver
from kiln.session import fresh_folder
from kiln.sources.feeds import read_feed_files
from kiln.sources.lake import Lake
from tests.raw_lines_model import classify

ORDERS, CUSTOMERS = schemas.feed_header("orders"), schemas.feed_header("customers")
# Made-up lines with day-first dates and other damage.
FILES = {
    "raw/2025-09-01/orders/a.csv": [
        ORDERS,
        "o1,c1,2025-08-30 10:00:00,completed",
        "o2,c1,31/08/2025 10:00:00,completed",
        "o3,c1,31/02/2025 10:00:00,completed",
        "o4,c1,31/08/2025,completed",
        "o5,c1,31/08/2025 10:00:00,canceled",
        "o6,c1,31/08/2025 10:00:00",
        "o1,a1,31/08/2025 10:00:00,completed",
    ],
    "raw/2025-09-01/customers/a.csv": [CUSTOMERS, "c1,31/08/2025,e,a,31/08/2025", "c2,n,e,a,8/31/2025"],
    "raw/2025-09-02/orders/a.csv": [ORDERS, "o7,c1", "o8,c1,2025-08-30 10:00:00,completed"],
}
EXPECTED = {
    ("2025-09-01", "orders"): (6, 3, 1, 2),
    ("2025-09-01", "customers"): (2, 1, 0, 1),
    ("2025-09-02", "orders"): (1, 0, 1, 1),
}


def loaded(spark):
    lines = [(path, n + 1, text) for path, texts in FILES.items() for n, text in enumerate(texts)]
    lake = Lake(fresh_folder(spark, "lake"))
    bronze.ingest_bronze(spark.createDataFrame(lines, "path string, line_no long, text string"), lake)
    pipeline.run_silver(spark, lake, ["2025-09-01", "2025-09-02"], feeds=["orders", "customers"])
    return lake


@pytest.fixture
def lake(spark):
    return loaded(spark)


@pytest.fixture(scope="module")
def repaired(spark):
    """The state after an undisturbed replay."""
    lake = loaded(spark)
    repair.replay_quarantine(spark, lake)
    return list(state(spark, lake).values())


def counts(df):
    return {(r[0].isoformat(), r[1]): tuple(r)[2:] for r in df.collect()}


def state(spark, lake):
    """Everything in bronze, silver and quarantine."""
    rows = {}
    for feed in ("orders", "customers"):
        for path in (lake.bronze(feed), lake.silver(feed)):
            rows[path] = sorted(map(str, spark.read.parquet(path).collect()))
    rows["quarantine"] = sorted((r.feed, r.text) for r in spark.read.parquet(lake.quarantine()).collect())
    return rows


def test_repaired_rows_join_their_batch(spark, lake):
    assert counts(repair.replay_quarantine(spark, lake)) == EXPECTED
    after = state(spark, lake)
    assert len(after[lake.bronze("orders")]) == 5 and len(after["quarantine"]) == 5
    winner = spark.read.parquet(lake.silver("orders")).where("order_id = 'o1'").first()
    assert winner["customer_id"] == "a1"  # a repaired row can win over another one of its key
    again = counts(repair.replay_quarantine(spark, lake))
    assert all(r[1] == 0 and r[2] == r[3] for r in again.values())
    assert state(spark, lake) == after


@pytest.mark.parametrize("writes_before_stop", [2, 4, 9])
def test_a_stop_neither_loses_nor_doubles_rows(spark, lake, repaired, monkeypatch, writes_before_stop):
    written = []

    def stopping(*args, write=repair.write_batches, **kwargs):
        if len(written) == writes_before_stop:
            raise RuntimeError("stopped")
        written.append(args[1])
        return write(*args, **kwargs)

    monkeypatch.setattr(repair, "write_batches", stopping)
    monkeypatch.setattr(pipeline, "write_batches", stopping)
    with pytest.raises(Exception, match="stopped"):
        repair.replay_quarantine(spark, lake)
    monkeypatch.undo()
    assert counts(repair.replay_quarantine(spark, lake)) == EXPECTED
    assert list(state(spark, lake).values()) == repaired


def test_landed_files_match_plain_python(spark, odd_dir):
    quarantined = collections.Counter((d, f) for _, _, _, d, f, good, *_ in classify(odd_dir) if not good)
    result = {(r[0], r[1]): r for r in repair.quarantine_replay(spark, odd_dir).collect()}
    assert {k: r["rows_quarantined"] for k, r in result.items()} == dict(quarantined)
    assert sum(r["rows_repaired"] for r in result.values()) > 0
    # Without repairs the silver counts are those of the files as landed.
    lake = Lake(fresh_folder(spark, "lake"))
    bronze.ingest_bronze(read_feed_files(spark, odd_dir), lake)
    for feed in schemas.FEEDS:
        rows = spark.read.schema(schemas.feed_schema(feed)).parquet(lake.bronze(feed))
        clean = {r[0]: r[1] for r in silver.CLEANERS[feed](rows).groupBy("ingest_date").count().collect()}
        for (day, f), r in result.items():
            if f == feed:
                assert r["silver_before"] == clean.get(day, 0)
