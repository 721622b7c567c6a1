from __future__ import annotations

from collections import Counter

import pytest
from corpus_rows import odd_texts, table
from pyspark.sql import functions as F

from kiln.llm import sharding


def groups():
    """Pairs and triples of copies, one text on a third of the rows, and texts of their own."""
    texts = [f"copy {i // 3}" for i in range(240)] + ["everywhere"] * 270 + [f"alone {i}" for i in range(290)]
    return [(i, t) for i, t in enumerate(texts)]


@pytest.mark.parametrize("slot_rows", [200_000, 50])
def test_even_shards_keep_copies_together(spark, monkeypatch, slot_rows):
    monkeypatch.setattr(sharding, "_SLOT_ROWS", slot_rows)
    rows = [*groups(), *odd_texts()]
    docs = table(spark, rows)
    found = sharding.assign_shards(docs, F.xxhash64("text"), 8).collect()
    assert sorted((str(r["doc_id"]), r["text"] or "") for r in found) == sorted((str(i), t or "") for i, t in rows)
    sizes = Counter(r["shard"] for r in found)
    assert set(sizes) == set(range(8)) and max(sizes.values()) - min(sizes.values()) <= 1
    for shard, size in sizes.items():
        assert sorted(r["slot"] for r in found if r["shard"] == shard) == list(range(size))
    homes = {}
    for r in found:
        homes.setdefault(r["text"], set()).add(r["shard"])
    copies = [h for t, h in homes.items() if (t or "").startswith("copy")]
    assert sum(len(h) == 1 for h in copies) >= 0.95 * len(copies)
    assert len(homes["everywhere"]) <= 4  # it needs three


def test_refused_rows_go_on_in_the_next_shard(spark, monkeypatch):
    monkeypatch.setattr(sharding, "_DRAWS", 16)  # steps of many rows, as in large tables
    docs = table(spark, groups())
    homes = {}
    for r in sharding.assign_shards(docs, F.xxhash64("text"), 8).collect():
        homes.setdefault(r["text"], Counter())[r["shard"]] += 1
    copies = [h for t, h in homes.items() if t.startswith("copy")]
    assert sum(len(h) == 1 for h in copies) >= 0.95 * len(copies)
    assert len(homes["everywhere"]) <= 4  # it needs three


def test_few_rows_and_empty_table(spark):
    docs = table(spark, odd_texts())
    found = sharding.assign_shards(docs.limit(3), F.xxhash64("text"), 8).collect()
    assert len({r["shard"] for r in found}) == 3 and {r["slot"] for r in found} == {0}
    assert sharding.assign_shards(docs.limit(0), F.xxhash64("text"), 8).count() == 0
