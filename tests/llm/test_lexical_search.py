from __future__ import annotations

import math
import random
import re
from collections import Counter

import pytest
from corpus_rows import odd_texts, table, words

from kiln.llm import lexical_search

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
SMALL = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def terms_of(text):
    return TERM.findall((text or "").translate(SMALL))


def best_documents(docs, queries, k=10):
    """Scores of all documents for all queries, one after the other."""
    counts = [(i, Counter(terms_of(t))) for i, t in docs if i is not None]
    total = sum(1 for _, c in counts if c)
    length = sum(c.total() for _, c in counts)
    frequency = Counter(t for _, c in counts for t in c)
    rows = []
    for query, text in queries:
        weight = {t: math.floor(1000 * math.log((2 * total + 2) / (2 * frequency[t] + 1))) for t in set(terms_of(text))}
        scored = []
        for doc, c in counts:
            m = 10 + 90 * c.total() * total // max(1, length)
            score = sum(w * (1_000_000_000 * c[t] // (1000 * c[t] + 8 * m)) for t, w in weight.items())
            scored.append((-score, doc))
        rows += [(query, n + 1, doc, -score) for n, (score, doc) in enumerate(sorted(scored)[:k]) if score < 0]
    return sorted(rows)


def rows_of(found):
    return sorted(tuple(r) for r in found.collect())


@pytest.fixture
def texts():
    rng = random.Random(4)
    made_up = [(i, words(rng, rng.choice([0, 1, 5, 40, 300]), 90)) for i in range(400)]
    made_up += [(1000 + i, made_up[i % 3 + 5][1]) for i in range(40)]  # ties
    return made_up + odd_texts()


def test_equals_scoring_every_document(spark, texts):
    rng = random.Random(5)
    queries = [(i, words(rng, n, 90)) for i, n in enumerate([3, 8, 30, 1, 0, 60])] + [(50, None), (51, "again nowhere")]
    items = spark.createDataFrame(queries, "query_id long, text string")
    index = lexical_search.build_index(table(spark, texts))
    assert rows_of(lexical_search.search(index, items)) == best_documents(texts, queries)


def test_small_blocks_buckets_and_query_blocks_change_nothing(spark, texts, monkeypatch):
    rng = random.Random(6)
    queries = [(i, words(rng, 12, 90)) for i in range(30)]
    items = spark.createDataFrame(queries, "query_id long, text string")
    for name, value in {"BLOCK_BYTES": 3000, "BUCKET": 7, "QUERY_TERMS": 40, "HELD_RESULTS": 50}.items():
        monkeypatch.setattr(lexical_search, name, value)
    index = lexical_search.build_index(table(spark, texts))
    assert rows_of(lexical_search.search(index, items, k=4)) == best_documents(texts, queries, 4)


def test_large_query_sets_are_dealt_out(spark, texts):
    from kiln.llm.blocks import meet_queries

    rows = spark.range(50).repartition(3)
    queries = spark.createDataFrame([(b, f"q{b}") for b in range(4)], "block int, queries string")
    small = meet_queries(rows, queries, 4, 10)
    large = meet_queries(rows, queries, 4, 10**12)
    assert large.columns == small.columns and rows_of(large) == rows_of(small) and small.count() == 200


def test_empty_tables(spark, texts):
    items = spark.createDataFrame([(1, "one")], "query_id long, text string")
    docs = table(spark, texts)
    assert lexical_search.search(lexical_search.build_index(docs.limit(0)), items).count() == 0
    assert lexical_search.search(lexical_search.build_index(docs), items.limit(0)).count() == 0


def test_documents_for_benchmark_items(spark, texts, tmp_path):
    table(spark, texts).write.parquet(f"{tmp_path}/documents.parquet")
    items = [(7, "w1 w2 again"), (8, "One"), (9, None)]
    spark.createDataFrame(items, "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    found = lexical_search.documents_for_benchmark(spark, str(tmp_path))
    assert found.columns == ["item_id", "rank", "doc_id", "score"]
    assert rows_of(found) == best_documents(texts, items)
