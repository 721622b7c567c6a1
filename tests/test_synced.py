"""Targets that receive only changed records."""

from __future__ import annotations

import pytest

from kiln.plans import pipeline
from kiln.session import fresh_folder
from kiln.sources.lake import Lake
from kiln.sources.synced import CHANGE, SyncedTable
from kiln.sources.tables import path_exists
from tests.compare import assert_same_rows, duckdb_rows

SCHEMA = "k string, a string, b string, n double"


@pytest.fixture
def target(spark):
    return SyncedTable(fresh_folder(spark, "synced"), spark.createDataFrame([], SCHEMA).schema, "k")


def held(spark, target):
    return sorted((tuple(r) for r in target.read(spark).collect()), key=str)


def test_only_changed_records_are_sent(spark, target):
    first = [("x", "1", None, 1.0), ("x", "1", None, 1.0), ("y", "1", "2", 0.5), (None, "n", "n", None), ("z", None, "1", 1.0)]
    second = [("x", "1", None, 1.0), ("y", "1", "2", 0.5), (None, "n", "m", None), ("z", "1", None, 1.0), ("new", "", "", 0.0)]
    third = [("y", "1", "2", 0.5), ("new", "", "", 0.0)]
    assert held(spark, target) == []
    sent = []
    for rows in (first, second, third, first):
        counts = target.sync(spark.createDataFrame(rows, SCHEMA))
        assert held(spark, target) == sorted(rows, key=str)
        assert target.sync(spark.createDataFrame(rows[::-1], SCHEMA))["unchanged"] == len({r[0] for r in rows})
        sent.append(tuple(counts.values()))
    # A repeated line less and a value that moved to another column are changes.
    assert sent == [(4, 0, 0, 0), (1, 3, 0, 1), (0, 0, 3, 2), (3, 0, 1, 1)]
    assert not path_exists(spark, f"{target.location}/{CHANGE}=4")
    third_change = spark.read.parquet(f"{target.location}/{CHANGE}=2")
    assert {r["k"] for r in third_change.collect()} == {"x", None, "z"}


def test_a_stopped_write_is_not_seen(spark, target):
    before = [("x", "1", "2", 1.0), ("y", "1", "2", 1.0)]
    target.sync(spark.createDataFrame(before, SCHEMA))
    # Made up: files of a change whose job never finished.
    broken = spark.createDataFrame([("x", "bad", "", 0.0, True)], f"{SCHEMA}, _has_row boolean")
    broken.write.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "false").parquet(f"{target.location}/{CHANGE}=1")
    assert held(spark, target) == before
    after = [("x", "1", "3", 1.0)]
    assert target.sync(spark.createDataFrame(after, SCHEMA)) == {"inserted": 0, "updated": 1, "deleted": 1, "unchanged": 0}
    assert held(spark, target) == after


@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_daily_changes_match_sql(spark, request, which):
    tables = request.getfixturevalue(which)
    assert_same_rows(
        pipeline.warehouse_change_sync(spark, tables), duckdb_rows(tables, pipeline.WAREHOUSE_CHANGE_SYNC_SQL)
    )


def test_targets_equal_gold(spark, small_dir):
    from kiln import schemas
    from kiln.sources.feeds import read_feed

    lake = Lake(fresh_folder(spark, "lake"))
    bronze = {f: read_feed(spark, small_dir, f) for f in schemas.FEEDS}
    dates = [r[0] for r in bronze["orders"].select("ingest_date").distinct().orderBy("ingest_date").collect()]
    pipeline.run_silver(spark, lake, dates, bronze=bronze)
    for day in dates[-2:]:
        pipeline.run_gold(spark, lake, day)
        pipeline.sync_warehouse(spark, lake)
    for source, (_, target) in pipeline.synced_targets(lake).items():
        gold = spark.read.parquet(lake.gold(source)).select(target.schema.fieldNames())
        stored = target.read(spark)
        assert stored.exceptAll(gold).count() == gold.exceptAll(stored).count() == 0
    assert all(status[1:4] == (0, 0, 0) for status in pipeline.sync_warehouse(spark, lake))


def test_an_empty_target_takes_rows_without_a_shuffle(spark, target):
    rows = spark.range(0, 1000, 1, 4).selectExpr("CAST(id AS string) AS k", "'a' AS a", "'b' AS b", "1.0D AS n")
    assert target.sync(rows)["inserted"] == 1000
    # One file from each of the four input partitions.
    assert len(spark.read.parquet(f"{target.location}/{CHANGE}=0").inputFiles()) == 4
