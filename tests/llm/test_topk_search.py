from __future__ import annotations

from functools import partial

import numpy as np
import pytest
from pyspark.sql import functions as F

from kiln.llm import blocks, topk_search
from kiln.session import fresh_folder


def test_equals_full_comparison_with_ties(spark):
    rng = np.random.default_rng(3)
    vectors = rng.integers(-3, 4, (300, 40))
    df = spark.createDataFrame([(i, v.tolist(), "x") for i, v in enumerate(vectors)], "vec_id long, vector array<long>, score string")
    got = topk_search.top_k_search(df.repartition(4), F.col("vec_id") % 20 == 0, k=7).collect()
    for q in range(0, 300, 20):
        scores = vectors @ vectors[q]
        best = [i for i in sorted(range(300), key=lambda i: (-scores[i], i)) if i != q][:7]
        assert [(r["vec_id"], r["score"]) for r in sorted((r for r in got if r["query_id"] == q), key=lambda r: r["rank"])] == [
            (i, scores[i]) for i in best
        ]


def test_odd_vectors_and_empty_table(spark):
    rows = [(0, [1, 2]), (1, [3]), (2, None), (3, [1, None]), (None, [1, 1]), (4, [1, 1, 5]), (4, [1, 1, 5]), (5, [])]
    df = spark.createDataFrame(rows, "vec_id long, vector array<long>")
    got = topk_search.top_k_search(df, F.col("vec_id") == 0, k=10)
    assert [tuple(r) for r in got.orderBy("rank").collect()] == [(0, 1, 1, 3), (0, 2, 4, 3), (0, 3, 4, 3), (0, 4, 5, 0)]
    assert topk_search.top_k_search(df.limit(0), F.col("vec_id") == 0).count() == 0


@pytest.mark.parametrize("max_broadcast", [64_000_000, 0])
def test_queries_in_several_blocks(spark, monkeypatch, max_broadcast):
    df = spark.createDataFrame([(i, [i, 1]) for i in range(30)], "vec_id long, vector array<long>")
    whole = topk_search.top_k_search(df, F.lit(True), k=3).orderBy("query_id", "rank").collect()
    assert len(whole) == 90
    monkeypatch.setattr(topk_search, "QUERY_COMPONENTS", 20)
    monkeypatch.setattr(topk_search, "HELD_RESULTS", 10)
    monkeypatch.setattr(topk_search, "meet_queries", partial(blocks.meet_queries, max_broadcast=max_broadcast))
    assert topk_search.top_k_search(df, F.lit(True), k=3).orderBy("query_id", "rank").collect() == whole


def test_embeddings_are_scaled_and_odd_ones_left_out(spark):
    rows = [(0, [0.5, -0.0001]), (1, [1.0, 1.0]), (2, [float("nan"), 1.0]), (3, [float("inf"), 1.0]), (4, [None, 1.0]), (5, None)]
    folder = fresh_folder(spark, "embeddings")
    spark.createDataFrame(rows, "vec_id long, embedding array<float>").write.parquet(f"{folder}/embeddings.parquet")
    assert [tuple(r) for r in topk_search.nearest_embeddings(spark, folder).collect()] == [(0, 1, 1, 512 * 1024 - 1024)]
