"""Raw CSV lines: parsing, quarantine, headers and completeness."""

from __future__ import annotations

import collections

import pytest
from pyspark.sql import Row

from kiln.functions.csv_text import fields, is_well_formed
from kiln.plans import bronze
from tests.raw_lines_model import classify, split_csv


def test_tokenizer_edge_cases(spark):
    lines = [
        'a,"b,""c""",,d',
        ",x,y",
        "a,",
        '"",b',
        'x,"unclosed,y',
        'ab"c,d',
        '"q"x,y',
        " padded , spaces ",
    ]
    df = spark.createDataFrame([Row(line=v) for v in lines])
    got = df.select("line", is_well_formed(df.line).alias("ok"), fields(df.line).alias("f")).collect()
    for row in got:
        expected = split_csv(row.line)
        assert row.ok == (expected is not None), row.line
        if expected is not None:
            assert row.f == [v if v != "" else None for v in expected], row.line


@pytest.mark.parametrize("which", ["small", "odd"])
def test_ingest_status_matches_plain_python(spark, small_dir, odd_dir, which):
    tables = small_dir if which == "small" else odd_dir
    expected = collections.Counter()
    landed = set()
    for path, _, _, date, feed, good, *_ in classify(tables):
        expected[(date, feed, good)] += 1
        landed.add((date, feed))
    status = bronze.bronze_ingest(spark, tables).collect()
    files = {(r.ingest_date, r.feed) for r in status}
    assert landed <= files
    for r in status:
        assert r.rows_loaded == expected[(r.ingest_date, r.feed, True)], r
        assert r.rows_quarantined == expected[(r.ingest_date, r.feed, False)], r


def test_quarantine_lines_match_plain_python(spark, odd_dir):
    expected = {(p, n, t, d, f) for p, n, t, d, f, good, *_ in classify(odd_dir) if not good}
    got = {
        (r.path, r.line_no, r.text, r.ingest_date, r.feed)
        for r in bronze.bronze_quarantine(spark, odd_dir).collect()
    }
    assert got == expected


def test_scan_csv_rows_match_plain_python(spark, odd_dir):
    expected = {
        (p, n, *values, d)
        for p, n, _, d, f, good, values, _, _ in classify(odd_dir)
        if f == "orders" and good
    }
    got = {tuple(r) for r in bronze.scan_csv(spark, odd_dir).collect()}
    assert got == expected


def test_conform_types_matches_plain_python(spark, odd_dir):
    expected = {
        (p, n, *values, errors)
        for p, n, _, d, f, good, values, errors, shaped in classify(odd_dir)
        if f == "order_items" and shaped
    }
    got = {tuple(r) for r in bronze.conform_types(spark, odd_dir).collect()}
    assert got == expected


def test_rerun_changes_nothing(spark, small_dir):
    from kiln.session import fresh_folder
    from kiln.sources.feeds import read_feed_files
    from kiln.sources.lake import Lake

    lake = Lake(fresh_folder(spark, "lake-rerun"))
    files = read_feed_files(spark, small_dir)
    first = sorted(map(tuple, bronze.ingest_bronze(files, lake).collect()))
    again = sorted(map(tuple, bronze.ingest_bronze(files, lake, batches=["2025-09-03"]).collect()))
    assert set(again) <= set(first)
    third = sorted(map(tuple, bronze.ingest_bronze(files, lake).collect()))
    assert third == first


def test_headers_and_completeness(spark, odd_dir):
    heads = bronze.validate_feed_headers(spark, odd_dir).collect()
    assert heads and all(r.header_ok for r in heads)
    assert any(r.has_bom for r in heads) and any(r.crlf for r in heads)
    comp = bronze.feed_completeness(spark, odd_dir).collect()
    dates = {r.ingest_date for r in comp}
    assert len(comp) == 5 * len(dates)
    for r in comp:
        assert r.present == (r.data_lines > 0)


def test_scan_parquet_refuses_other_layouts(spark, odd_dir, tmp_path):
    from kiln.sources.feeds import SchemaMismatch
    from tests.compare import assert_same_rows, duckdb_rows

    assert_same_rows(bronze.scan_parquet(spark, odd_dir), duckdb_rows(odd_dir, bronze.SCAN_PARQUET_SQL))
    # a feed table whose quantity is stored as text, and one missing a column
    bad = tmp_path / "bad"
    bad.mkdir()
    rows = spark.createDataFrame(
        [("o1", "p1", "2", 1.5, 3.0, __import__("datetime").date(2025, 9, 1))],
        "order_id string, product_id string, quantity string, unit_price double, total_price double, ingest_date date",
    )
    rows.write.parquet(str(bad / "feed_order_items.parquet"))
    with pytest.raises(SchemaMismatch):
        bronze.scan_parquet(spark, str(bad))
    missing = tmp_path / "missing"
    missing.mkdir()
    rows.drop("quantity").write.parquet(str(missing / "feed_order_items.parquet"))
    with pytest.raises(SchemaMismatch):
        bronze.scan_parquet(spark, str(missing))


def test_quarantine_reason_counts_add_up(spark, odd_dir):
    expected = collections.Counter(
        (f, d) for _, _, _, d, f, good, *_ in classify(odd_dir) if not good
    )
    got = collections.Counter()
    for r in bronze.quarantine_reason_counts(spark, odd_dir).collect():
        got[(r.feed, r.ingest_date)] += r.lines
    assert got == expected
