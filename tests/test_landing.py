"""CSV files in a landing folder: line numbers, split files and accounting for every row."""

from __future__ import annotations

import collections
import datetime as dt

import pytest
from pyspark.sql import functions as F

from kiln import schemas
from kiln.plans import pipeline, silver
from kiln.session import fresh_folder
from kiln.sources.landing import landed_files, read_landing_folder
from kiln.sources.lake import Lake
from kiln.sources.tables import read_table

ORDERS = schemas.feed_header("orders")
LINES = schemas.feed_header("order_items")


def write(root, path, content):
    file = root / path
    file.parent.mkdir(parents=True, exist_ok=True)
    file.write_bytes(content.encode())


@pytest.fixture
def landing(tmp_path):
    """Made-up deliveries: several files per feed, marks, carriage returns and damage."""
    root = tmp_path / "land"
    write(root, "raw/2025-09-01/orders/a b+c%2B.csv", f"﻿{ORDERS}\r\no1,c1,2025-08-30 10:00:00,completed\r\n\r\no1,c1,2025-08-30 10:00:00,processing\r\n")
    write(root, "raw/2025-09-01/orders/b.csv", f"{ORDERS}\no2,c1,2025-08-30 10:00:00,canceled\no3,c1,30/08/2025 10:00:00,completed")
    write(root, "raw/2025-09-01/order_items/a.csv", f"{LINES}\no1,p1,2,1.5,3\no1,p1,0,1.5,3\no1,p1\n")
    write(root, "raw/2025-09-02/orders/a.csv", f"{ORDERS}\n")
    write(root, "raw/2025-09-02/orders/b.csv", f"{ORDERS}\r\n")
    write(root, "raw/readme.txt", "not a delivery\n")
    return str(root)


def status_of(df):
    return {(r.ingest_date.isoformat(), r.feed): tuple(r)[2:] for r in df.collect()}


def test_every_row_is_accounted_for(spark, landing):
    lake = Lake(fresh_folder(spark, "lake"))
    expected = {
        ("2025-09-01", "orders"): (2, 4, 3, 1, 1, 2),
        ("2025-09-01", "order_items"): (1, 3, 2, 1, 1, 1),
        ("2025-09-02", "orders"): (2, 0, 0, 0, 0, 0),
    }
    assert status_of(pipeline.load_landing_folder(spark, landing, lake)) == expected
    assert status_of(pipeline.load_landing_folder(spark, landing, lake, ["2025-09-01"])) == {
        k: v for k, v in expected.items() if k[0] == "2025-09-01"
    }
    rejects = read_table(spark, lake.rejects("orders"), silver.reject_schema("orders"))
    assert sorted((r.order_id, r.status, r.rule) for r in rejects.collect()) == [
        ("o1", "processing", "duplicate"),
        ("o2", "canceled", "status_invalid"),
    ]
    bad = spark.read.parquet(lake.quarantine())
    assert {(r.path.rsplit("/", 1)[1], r.line_no, r.text) for r in bad.collect()} == {
        ("b.csv", 3, "o3,c1,30/08/2025 10:00:00,completed"),
        ("a.csv", 4, "o1,p1"),
    }


def test_rerun_replaces_only_its_batch(spark, landing, tmp_path):
    lake = Lake(fresh_folder(spark, "lake"))
    pipeline.load_landing_folder(spark, landing, lake)
    # The corrected delivery has no bad line and nothing to reject.
    write(tmp_path / "land", "raw/2025-09-01/orders/a b+c%2B.csv", f"{ORDERS}\no1,c1,2025-08-30 10:00:00,completed\n")
    write(tmp_path / "land", "raw/2025-09-01/orders/b.csv", f"{ORDERS}\n")
    write(tmp_path / "land", "raw/2025-09-02/orders/a.csv", f"{ORDERS}\nnot loaded\n")
    status = status_of(pipeline.load_landing_folder(spark, landing, lake, [dt.date(2025, 9, 1)]))
    assert status["2025-09-01", "orders"] == (2, 1, 1, 0, 1, 0)
    assert spark.read.parquet(lake.quarantine()).where("feed = 'orders'").count() == 0
    assert read_table(spark, lake.rejects("orders"), silver.reject_schema("orders")).count() == 0


def test_large_files_are_numbered_across_splits(spark, tmp_path):
    size = spark.conf.get("spark.sql.files.maxPartitionBytes")
    for name, lines in {"big": 5000, "small": 3}.items():
        write(tmp_path, f"2025-09-01/orders/{name}.csv", "".join(f"{n} {'x' * (n % 50)}\n" for n in range(1, lines + 1)))
    spark.conf.set("spark.sql.files.maxPartitionBytes", "10000b")
    try:
        lines = read_landing_folder(spark, str(tmp_path))
        assert lines.rdd.getNumPartitions() > 10
        assert lines.count() == 5003
        assert lines.where(F.split("text", " ")[0].cast("long") != F.col("line_no")).count() == 0
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", size)


def test_only_files_of_the_wanted_dates_are_opened(spark, landing):
    lines = read_landing_folder(spark, landing, ["2025-09-02"])
    assert {r.ingest_date.isoformat() for r in lines.collect()} == {"2025-09-02"}
    assert landed_files(spark, landing, ["2025-09-02"]).count() == 2
    assert landed_files(spark, landing).count() == 6


def test_daily_run_from_a_folder(spark, landing):
    lake = Lake(fresh_folder(spark, "lake"))
    day = "2025-09-01"
    status = pipeline.daily_run(spark, read_landing_folder(spark, landing, [day]), lake, day)
    rows = {(r.layer, r.table_name): r.rows for r in status.collect()}
    assert rows["bronze", "orders"] == 3 and rows["silver", "orders"] == 1
    assert rows["gold", "fact_sales"] == rows["export", "fact_sales"] == 1


def test_splitting_a_delivery_changes_nothing(spark, tmp_path):
    rows = [f"o{n % 7},c,2025-08-30 10:00:00,{'completed' if n % 3 else 'lost'}" for n in range(40)]
    write(tmp_path, "one/2025-09-01/orders/a.csv", "\n".join([ORDERS, *rows, ""]))
    for part in range(4):
        write(tmp_path, f"four/2025-09-01/orders/{part}.csv", "\n".join([ORDERS, *rows[part::4], ""]))
    one, four = (
        status_of(pipeline.load_landing_folder(spark, str(tmp_path / name), Lake(fresh_folder(spark, "lake"))))
        for name in ("one", "four")
    )
    key = ("2025-09-01", "orders")
    assert one[key][1:] == four[key][1:] and (one[key][0], four[key][0]) == (1, 4)


def test_rejects_rebuild_bronze_from_silver(spark, odd_dir):
    lake = Lake(fresh_folder(spark, "lake"))
    bronze = silver.bronze_feeds(spark, odd_dir)
    dates = [r[0] for r in bronze["orders"].select("ingest_date").distinct().collect() if r[0]]
    status = collections.defaultdict(int)
    for feed, _, rows_in, rows_out in pipeline.run_silver(spark, lake, dates, bronze=bronze):
        status[feed] += rows_in - rows_out
    for feed in schemas.FEEDS:
        assert read_table(spark, lake.rejects(feed), silver.reject_schema(feed)).count() == status[feed]
