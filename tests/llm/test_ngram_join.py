from __future__ import annotations

import random
import re
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from corpus_rows import odd_texts, table, words

from kiln.llm import ngram_join


def groups_by_comparing_all(rows, size, percent):
    """(doc_id, shingles, links, smallest reachable doc_id) of every row with an id."""
    sets = []
    for _, text in rows:
        w = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m.group().lower(), text or ""))
        sets.append({tuple(w[i : i + size]) for i in range(max(1, len(w) - size + 1))} if w else set())
    reach, links = list(range(len(rows))), [0] * len(rows)
    for a, b in combinations(range(len(rows)), 2):
        if None in (rows[a][0], rows[b][0]) or not sets[a] or not sets[b]:
            continue
        if 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
            links[a] += 1
            links[b] += 1
            old, new = reach[b], reach[a]
            reach = [new if r == old else r for r in reach]
    first = {r: min(rows[i][0] for i in range(len(rows)) if reach[i] == r and rows[i][0] is not None) for r in set(reach) if rows[r][0] is not None}
    return sorted(((d, len(sets[i]), links[i], first.get(reach[i])) for i, (d, _) in enumerate(rows)), key=str)


def near_copies(seed):
    rng = random.Random(seed)
    shared = words(rng, 60)
    rows = []
    for group in range(6):
        text = words(rng, rng.randrange(3, 150)).split(" ")
        for _ in range(8):
            copy = list(text)
            for _ in range(rng.randrange(3)):
                copy[rng.randrange(len(copy))] = f"new{rng.randrange(9)}"
            rows.append((len(rows), " ".join(copy) + (f" {shared}" if group % 2 else "")))
    return rows + odd_texts()


@pytest.mark.parametrize(("size", "percent", "part"), [(3, 90, 1000), (5, 80, 1000), (2, 60, 5)])
def test_equals_comparing_all_pairs(spark, monkeypatch, size, percent, part):
    monkeypatch.setattr(ngram_join, "BLOCK_SETS", part)
    rows = near_copies(percent)
    got = ngram_join.similar_documents(table(spark, rows), size, percent)
    got = got.select("doc_id", "n_shingles", "n_links", "component_id").collect()
    assert sorted(map(tuple, got), key=str) == groups_by_comparing_all(rows, size, percent)


def test_one_of_each_group_stays(spark):
    rows = near_copies(1)
    docs = table(spark, rows)
    kept = ngram_join.one_of_each_group(docs)
    assert kept.columns == docs.columns
    expected = {g[3] for g in groups_by_comparing_all(rows, 5, 80) if g[1]}
    got = [r["doc_id"] for r in kept.collect()]
    assert set(got) == expected | {900, 901, 902}
    assert got.count(906) == 1 and got.count(907) == 2 and got.count(None) == 1


def test_empty_table(spark):
    docs = table(spark, odd_texts()).limit(0)
    assert ngram_join.similar_documents(docs).count() == 0
    assert ngram_join.one_of_each_group(docs).count() == 0


def test_sets_of_different_size_form_no_cluster():
    """Sets with one key in common; only the first two are of similar size."""
    sets = [ngram_join._set_key(np.arange(n, dtype=np.uint64)) for n in (100, 110, 200, 1000)]
    assert sets == sorted(sets)
    rows = pa.RecordBatch.from_arrays([pa.array([7] * 4), pa.array(sets)], names=["combination", "set_key"])
    links = pa.Table.from_batches(ngram_join._neighbours(80)(iter([rows])))
    assert links.to_pydict() == {"left": sets[:1], "right": sets[1:2]}


@pytest.mark.parametrize("percent", [60, 80, 90])
def test_similar_sizes_are_never_too_far_apart(percent):
    for size in [*range(1, 300), 12_345, 9_999_999]:
        small, large = (ngram_join._set_key(np.zeros(min(n, 10**6), np.uint64)) >> 56 for n in (size, size * 100 // percent))
        assert 0 <= large - small <= ngram_join.size_classes_apart(percent)
