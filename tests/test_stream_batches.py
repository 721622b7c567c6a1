"""Many small landed files share a micro-batch, with the results of any other division."""

from __future__ import annotations

import datetime as dt

from kiln import schemas
from kiln.sources.lake import Lake
from kiln.streaming import jobs

DAY = dt.date(2025, 9, 1)
AT = dt.datetime(2025, 9, 1, 8)


def _land(spark, rows, schema, folder) -> str:
    """Made-up rows of one day in 12 files."""
    spark.createDataFrame(rows, schema).repartition(12).write.partitionBy("ingest_date").parquet(str(folder))
    return str(folder)


def _micro_batches(checkpoint: str, tmp_path) -> int:
    commits = tmp_path / "lake" / "state" / checkpoint / "commits"
    return len([c for c in commits.iterdir() if c.name.isdigit()])


def test_daily_revenue(spark, tmp_path):
    lake = Lake(str(tmp_path / "lake"))
    orders = [(f"o{n}", "c", AT, "completed", DAY) for n in range(60)]
    items = [(f"o{n}", "p", 2, 1.5, 3.0, DAY) for n in range(60)]
    a = _land(spark, orders, schemas.feed_schema("orders"), tmp_path / "orders")
    b = _land(spark, items, schemas.feed_schema("order_items"), tmp_path / "items")
    found = jobs.daily_revenue_stream(spark, a, b, lake).collect()
    assert [(r.orders, r.lines, r.units, r.revenue) for r in found] == [(60, 60, 120, 180.0)]
    assert _micro_batches("stream_revenue_checkpoint", tmp_path) == 1


def _movements(spark, tmp_path) -> str:
    rows = [(f"u{n}", f"p{n % 2}", AT, 1, DAY) for n in range(60)]
    return _land(spark, rows, schemas.feed_schema("inventory_updates"), tmp_path / "movements")


def test_inventory_balance(spark, tmp_path):
    found = jobs.inventory_balance(spark, _movements(spark, tmp_path), Lake(str(tmp_path / "lake"))).collect()
    assert sorted(tuple(r) for r in found) == [("p0", 30, AT), ("p1", 30, AT)]
    # A last one without files may follow, which only closes the state.
    assert _micro_batches("stream_inventory_balance_checkpoint", tmp_path) <= 2


def test_movements_passed_once(spark, tmp_path):
    found = jobs.dedup_movements(spark, _movements(spark, tmp_path), Lake(str(tmp_path / "lake")))
    assert found.count() == found.select("update_id").distinct().count() == 60
    assert _micro_batches("stream_dedup_checkpoint", tmp_path) <= 2


def test_raw_lines(spark, tmp_path):
    path, header = "raw/2025-09-01/orders/{}.csv", "order_id,customer_id,order_date,status"
    lines = [(path.format(n), i, t, DAY) for n in range(12) for i, t in ((1, header), (2, f"o{n},c,2025-09-01 08:00:00,completed"))]
    folder = _land(spark, lines, jobs.LINE_SCHEMA, tmp_path / "lines")
    found = jobs.bronze_ingest_stream(spark, folder, Lake(str(tmp_path / "lake"))).collect()
    assert [tuple(r) for r in found] == [(DAY, "orders", 12, 0)]
    assert _micro_batches("stream_bronze_checkpoint", tmp_path) == 1


def test_hourly_revenue_takes_whole_dates(spark, tmp_path):
    days = [dt.date(2025, 9, n) for n in range(1, 5)]
    rows = [(f"o{n}", AT, 1.5, days[n % 4]) for n in range(240)]
    folder = _land(spark, rows, jobs.SALES_EVENT_SCHEMA, tmp_path / "events")
    found = jobs.hourly_revenue(spark, folder, Lake(str(tmp_path / "lake"))).collect()
    assert [(r.lines, r.revenue) for r in found] == [(240, 360.0)]
    # The four dates have about 48 files.
    assert _micro_batches("stream_hourly_revenue_checkpoint", tmp_path) <= 2
