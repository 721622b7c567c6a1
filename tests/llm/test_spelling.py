from __future__ import annotations

import random
from collections import Counter
from itertools import combinations

import pytest
from corpus_rows import odd_texts, table

from kiln.llm import spelling


def one_edit_apart(a, b):
    """Whether deleting or replacing one letter of the longer word gives the shorter."""
    a, b = sorted((a, b), key=len)
    if len(b) == len(a):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1 :] == a for i in range(len(b)))


def plain_variants(counts):
    """Every word compared with every other."""
    near = {w: [] for w in counts}
    for a, b in combinations(counts, 2):
        if one_edit_apart(a, b):
            near[a].append(b)
            near[b].append(a)
    form = {}
    for word, others in near.items():
        best = min(others, key=lambda o: (-counts[o], o), default=None)
        form[word] = best if best and counts[best] >= 2 * counts[word] else None
    rows = []
    for word, n in counts.items():
        root = word
        while form[root]:
            root = form[root]
        rows.append((word, form[word], root, n, len(near[word]), counts.get(form[word])))
    return sorted(rows, key=str)


def variants_of(spark, counts):
    texts = [(i, " ".join([w] * n)) for i, (w, n) in enumerate(counts.items())]
    return sorted((tuple(r) for r in spelling.spelling_variants(table(spark, texts)).collect()), key=str)


@pytest.mark.parametrize("cells", [spelling.CELLS, 60])
def test_equals_comparing_all_words(spark, monkeypatch, cells):
    # Words over few letters are near to many others; runs of one letter can be edited in several places.
    monkeypatch.setattr(spelling, "CELLS", cells)
    rng = random.Random(8)
    counts = {"".join(rng.choices("abÿ", [5, 2, 1], k=rng.randrange(5, 10))): rng.randrange(3, 40) for _ in range(500)}
    counts |= {"a" * n: n for n in range(5, 70)} | {"b" + "a" * 300: 3, "a" * 300: 9, "a" * 150 + "b" + "a" * 149: 4}
    assert variants_of(spark, counts) == plain_variants(counts)


def test_words_sharing_all_but_one_segment(spark):
    letters = "abcdefghijklmnopqrstuvwxyz"
    counts = {f"pre{a}{b}fix": 3 + (a == b) * 5 for a in letters for b in letters}
    assert variants_of(spark, counts) == plain_variants(counts)


def test_follows_forms_to_the_last(spark):
    counts = {"aaaaab": 3, "aaaabb": 6, "aaabbb": 12, "aabbbb": 24, "abbbbb": 48, "bbbbbb": 96}
    assert {r[2] for r in variants_of(spark, counts)} == {"bbbbbb"}


def test_words_of_odd_texts(spark):
    texts = [*odd_texts(), (960, "Naïve NAÏVE naïve naïves naïves naïves four four four x-ray"), (961, "rarer rarer")]
    found = {r["word"]: r for r in spelling.spelling_variants(table(spark, texts)).collect()}
    every = Counter(w for _, t in texts for w in (t or "").lower().split())
    assert found["again"]["n"] == every["again"] and "four" not in found and "rarer" not in found
    assert set(found) == {"again", "naïves"}  # only A-Z lose their capitals
    assert spelling.spelling_variants(table(spark, texts).limit(0)).count() == 0
