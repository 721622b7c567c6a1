"""How long stock lasts and how old it is, against SQL and against a queue per product."""

from __future__ import annotations

import datetime as dt
import random
from collections import defaultdict, deque

import pytest

from kiln.plans import silver, stock
from tests.compare import assert_same_rows, duckdb_rows


def ages_by_queue(movements, run_date):
    """First in, first out, one unit at a time."""
    rows = []
    by_product = defaultdict(list)
    for product, at, change in movements:
        by_product[product].append((at, change))
    for product, moves in by_product.items():
        queue, owed = deque(), 0
        for at, change in sorted(moves):
            for _ in range(abs(change)):
                if change < 0 and queue:
                    queue.popleft()
                elif change < 0:
                    owed += 1
                elif owed:
                    owed -= 1
                else:
                    queue.append((run_date - at.date()).days)
        if queue:
            old = sum(a > 30 for a in queue)
            rows.append((product, len(queue), max(queue), min(queue), sum(queue) / len(queue), old))
    return rows


@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_cover_matches_sql(spark, request, which):
    tables = request.getfixturevalue(which)
    assert_same_rows(stock.stock_cover_days(spark, tables), duckdb_rows(tables, stock.STOCK_COVER_DAYS_SQL))


@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_ages_equal_a_queue_per_product(spark, request, which):
    tables = request.getfixturevalue(which)
    moves = silver.silver_inventory(spark, tables).select("product_id", "timestamp", "change").collect()
    assert_same_rows(stock.stock_age(spark, tables), ages_by_queue([tuple(m) for m in moves], dt.date(2025, 9, 30)))


def test_ages_of_made_up_movements(spark):
    rng = random.Random(2)
    day = dt.datetime(2025, 8, 1)
    moves = [
        (rng.choice("abc") if n % 9 else None, day + dt.timedelta(hours=rng.randrange(1400)), rng.choice([-10, -5, 3, 8]))
        for n in range(400)
    ]
    df = spark.createDataFrame(moves, "product_id string, timestamp timestamp_ntz, change int")
    assert_same_rows(stock.stock_ages(df, "2025-09-30"), ages_by_queue(moves, dt.date(2025, 9, 30)))
