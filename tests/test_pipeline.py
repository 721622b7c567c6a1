"""Layer runs, the daily job, restarts, sinks and warehouse export."""

from __future__ import annotations

import collections

import pytest
from pyspark.sql import functions as F

from kiln import schemas
from kiln.plans import pipeline, silver, sinks
from kiln.session import fresh_folder
from kiln.sources.feeds import read_feed, read_feed_files
from kiln.sources.lake import Lake
from kiln.sources.tables import read_table, write_batches
from kiln.sources.warehouse import PartialLoad, Target
from tests.compare import assert_same_rows, duckdb_rows


def test_silver_layer_counts(spark, small_dir):
    status = {(r.table_name, r.ingest_date): r for r in pipeline.silver_layer(spark, small_dir).collect()}
    for feed in schemas.FEEDS:
        raw = collections.Counter(r[0] for r in read_feed(spark, small_dir, feed).select("ingest_date").collect())
        kept = collections.Counter(
            r[0] for r in silver.CLEANERS[feed](read_feed(spark, small_dir, feed)).select("ingest_date").collect()
        )
        for d, n in raw.items():
            assert status[(feed, d)].rows_in == n
            assert status[(feed, d)].rows_out == kept.get(d, 0)


def test_batch_rerun_replaces_only_its_partition(spark, small_dir):
    path = fresh_folder(spark, "rerun")
    items = silver.silver_order_items(spark, small_dir)
    write_batches(items, path)
    before = read_table(spark, path, items.schema).groupBy("ingest_date").count().collect()
    d = sorted(r[0] for r in before)[3]
    one = items.where(F.col("ingest_date") == F.lit(d))
    write_batches(one, path, batches=[d])
    write_batches(one, path, batches=[d])
    again = read_table(spark, path, items.schema).groupBy("ingest_date").count().collect()
    assert sorted(map(tuple, again)) == sorted(map(tuple, before))
    write_batches(one.limit(0), path, batches=[d])
    emptied = dict(map(tuple, read_table(spark, path, items.schema).groupBy("ingest_date").count().collect()))
    assert d not in emptied
    assert sum(emptied.values()) == sum(n for _, n in before) - dict(map(tuple, before))[d]


def test_business_date_sink(spark, small_dir, odd_dir):
    assert_same_rows(sinks.sink_business_date(spark, odd_dir), duckdb_rows(odd_dir, sinks.SINK_BUSINESS_DATE_SQL))
    orders = silver.silver_orders(spark, small_dir)
    path = fresh_folder(spark, "bizdate")
    sinks.store_by_business_date(orders, path)
    d = orders.agg(F.min("ingest_date")).first()[0]
    sinks.store_by_business_date(orders.where(F.col("ingest_date") == F.lit(d)).limit(0), path, batches=[d])
    stored = read_table(spark, path, orders.schema)
    assert stored.where(F.col("ingest_date") == F.lit(d)).count() == 0
    assert stored.count() == orders.where(F.col("ingest_date") != F.lit(d)).count()


def test_csv_drop_round_trip(spark, odd_dir):
    back = sinks.sink_csv(spark, odd_dir)
    original = read_feed(spark, odd_dir, "customers")
    expected = original.select(
        *[F.when(F.col(c) == "", None).otherwise(F.col(c)).alias(c) if t == "string" else F.col(c)
          for c, t in original.dtypes]
    )
    assert back.exceptAll(expected).count() == 0
    assert expected.exceptAll(back).count() == 0


def test_order_details_match_sql(spark, odd_dir):
    assert_same_rows(
        silver.silver_order_details(spark, odd_dir), duckdb_rows(odd_dir, silver.SILVER_ORDER_DETAILS_SQL)
    )


def test_daily_run_and_restart(spark, small_dir):
    files = read_feed_files(spark, small_dir)
    dates = pipeline.landed_dates(files)
    d = dates[-1]
    clean = sorted(map(tuple, pipeline.daily_batch_run(spark, small_dir, d).collect()))
    restarted = sorted(map(tuple, pipeline.daily_batch_restart(spark, small_dir, d).collect()))
    assert clean == restarted
    layers = {r[0] for r in clean}
    assert layers == {"bronze", "silver", "gold", "export"}
    with pytest.raises(ValueError):
        pipeline.validate_run_date("2025-9-30")


def test_export_skips_full_and_fails_partial(spark, small_dir):
    lake = Lake(fresh_folder(spark, "export"))
    files = read_feed_files(spark, small_dir)
    d = pipeline.landed_dates(files)[-1]
    pipeline.load_history(spark, files, lake, d)
    pipeline.daily_run(spark, files, lake, d)
    first = pipeline.run_export(spark, lake, d)
    assert sorted(first) == sorted(pipeline.run_export(spark, lake, d))
    target = Target(lake.warehouse("partial"))
    rows = read_table(spark, lake.gold("dim_products"), pipeline.GOLD_SCHEMAS["dim_products"])
    target.append(rows.limit(1))
    with pytest.raises(PartialLoad):
        pipeline.run_export(spark, lake, d, {"dim_products": ("partial", target)})


def test_backfill_resumes_and_is_idempotent(spark, small_dir):
    files = read_feed_files(spark, small_dir)
    dates = pipeline.landed_dates(files)[:4]
    lake = Lake(fresh_folder(spark, "backfill"))
    assert pipeline.backfill(spark, files, lake, dates[:2]) == dates[:2]
    assert pipeline.backfill(spark, files, lake, dates) == dates[2:]
    assert pipeline.backfill(spark, files, lake, dates) == []
    report = pipeline.warehouse_snapshot_counts(spark, lake, pipeline.completed_backfill_dates(spark, lake))
    counts = {(r.target_table, r.ingest_date): r.rows for r in report.collect()}
    assert len(counts) == 3 * len(dates)
    silver_rows = pipeline.read_silver(spark, lake)
    from kiln.plans import gold

    for d in dates:
        built = gold.build_gold(silver_rows, d, as_of=d)
        assert counts[("fact_sales", d)] == built["fact_sales"].count()
        assert counts[("current_inventory", d)] == built["current_inventory"].count()


def test_write_refuses_a_changed_column_type(spark):
    from kiln.sources.tables import TableSchemaMismatch

    path = fresh_folder(spark, "typed")
    good = spark.createDataFrame([("a", 1, pipeline.validate_run_date("2025-09-01"))], "k string, n int, ingest_date date")
    write_batches(good, path)
    changed = spark.createDataFrame([("a", "1", pipeline.validate_run_date("2025-09-02"))], "k string, n string, ingest_date date")
    with pytest.raises(TableSchemaMismatch):
        write_batches(changed, path)
    assert read_table(spark, path, good.schema).count() == 1
