from __future__ import annotations

import random
from collections import Counter

import numpy as np
import pytest
from corpus_rows import odd_texts, table

from kiln.llm import suffix_dedup


def cut_by_counting_all(rows, length):
    data = [(t or "").encode() for _, t in rows]
    count = Counter(d[i : i + length] for d in data for i in range(len(d) - length + 1))
    out = []
    for (doc, _), d in zip(rows, data):
        gone = np.zeros(len(d), bool)
        for i in range(len(d) - length + 1):
            if count[d[i : i + length]] > 1:
                gone[i : i + length] = True
        spans = int((np.diff(gone.astype(int), prepend=0) == 1).sum())
        out.append((doc, len(d), spans, np.frombuffer(d, np.uint8)[~gone].tobytes()))
    return sorted(out, key=str)


@pytest.mark.parametrize(("length", "bucket", "broadcast"), [(40, 3, 0), (33, 2000, 10**6), (200, 2000, 10**6)])
def test_equals_counting_every_string(spark, monkeypatch, length, bucket, broadcast):
    monkeypatch.setattr(suffix_dedup, "BUCKET_STRETCHES", bucket)
    monkeypatch.setattr(suffix_dedup, "MAX_BROADCAST_ROWS", broadcast)
    rng = random.Random(length)

    def noise(n):
        return "".join(rng.choice("ab é") for _ in range(n))

    passages = [noise(length + 40) for _ in range(5)]
    rows = [
        (i, noise(rng.randrange(30)) + rng.choice(passages)[rng.randrange(20) :] + noise(20) + rng.choice(passages))
        for i in range(60)
    ]
    rows += [(i, t[:3000] if t else t) for i, t in odd_texts()] + [(70, "ab" * 150), (71, passages[0] * 3)]
    got = suffix_dedup.remove_repeated_strings(table(spark, rows), length).collect()
    got = sorted(((r["doc_id"], r["n_bytes"], len(r["removed"]), bytes(r["kept"])) for r in got), key=str)
    assert got == cut_by_counting_all(rows, length)


def test_empty_table(spark):
    assert suffix_dedup.remove_repeated_strings(table(spark, odd_texts()).limit(0)).count() == 0
