"""Connected components, dense numbering, pair counting and strict reading on made-up rows."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from kiln.functions.csv_text import strip_line_end
from kiln.operators.graph import components_of_links, connected_components
from kiln.session import fresh_folder
from kiln.sources.feeds import SchemaMismatch, scan_parquet


def test_long_chain_is_one_component(spark):
    chain = [(f"c{i:03d}", f"mail{i + k}") for i in range(150) for k in (0, 1)]
    rows = spark.createDataFrame([*chain, ("z1", "own"), ("z2", "other")], "id string, mail string")
    found = {r["id"]: r["component"] for r in connected_components(rows, "id", "mail").collect()}
    assert {found[f"c{i:03d}"] for i in range(150)} == {"c000"}
    assert found["z1"] == "z1" and found["z2"] == "z2"


def test_star_ring_and_loop(spark):
    star = [(0, i) for i in range(1, 40)]
    ring = [(100 + i, 100 + (i + 1) % 9) for i in range(9)]
    links = spark.createDataFrame([*star, *ring, (200, 200), (None, 1)], "a long, b long")
    found = {r["node"]: r["component"] for r in components_of_links(links).collect()}
    assert found == {**{i: 0 for i in range(40)}, **{100 + i: 100 for i in range(9)}, 200: 200}


def test_one_carriage_return_is_removed(spark):
    lines = spark.createDataFrame([("a\r\r",), ("a\r",), ("a\r\n",)], "t string")
    assert [r[0] for r in lines.select(strip_line_end(F.col("t"))).collect()] == ["a\r", "a", "a\r\n"]


@pytest.mark.parametrize("bad", ["id long", "id long, price string"])
def test_every_parquet_file_is_checked(spark, bad):
    path = fresh_folder(spark, "files")
    good = spark.createDataFrame([(1, 2.0)], "id long, price double")
    good.write.parquet(path)
    assert scan_parquet(spark, path, good.schema).count() == 1
    spark.createDataFrame([(1, "x")[: bad.count(",") + 1]], bad).write.mode("append").parquet(path)
    with pytest.raises(SchemaMismatch):
        scan_parquet(spark, path, good.schema)
