from __future__ import annotations

import random
import re

import pytest
from corpus_rows import odd_texts, table, words

from kiln.llm import decontamination

ITEM_SCHEMA = "item_id long, text string, doc_id string"


def hits_by_looking_up_all(docs, items):
    def cut(text):
        return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m.group().lower(), text or ""))

    spans = {}
    for item, text in items:
        w = cut(text)
        size = min(10, len(w))
        for i in range(len(w) - size + 1 if w else 0):
            spans.setdefault(tuple(w[i : i + size]), set()).add(item)
    out = []
    for doc, text in docs:
        w, hit, found = cut(text), set(), set()
        for size in {len(s) for s in spans}:
            for i in range(len(w) - size + 1):
                if tuple(w[i : i + size]) in spans:
                    hit |= set(range(i, i + size))
                    found |= spans[tuple(w[i : i + size])]
        out.append((doc, len(w), len(hit), sorted(found - {None})))
    return sorted(out, key=str)


@pytest.mark.parametrize("max_broadcast", [50_000, 0])
def test_equals_looking_up_every_span(spark, max_broadcast):
    rng = random.Random(5)
    items = [(i, words(rng, rng.choice([1, 3, 9, 10, 11, 40]), 400)) for i in range(25)]
    docs = [(i, f"{words(rng, 30, 400)} {rng.choice(items)[1][rng.randrange(20):]} {words(rng, 9, 400)}") for i in range(60)]
    items += [(None, "again and"), (30, None), (31, "..."), (3, "twice the SAME row"), (32, "aaa " * 14)]
    docs += [*odd_texts(), (61, "aaa " * 30), (62, "b " + "aaa " * 11)]
    item_table = spark.createDataFrame([(i, t, "x") for i, t in items], ITEM_SCHEMA)
    got = decontamination.find_contamination(table(spark, docs), item_table, max_broadcast)
    got = sorted(((r["doc_id"], r["n_words"], r["n_hit"], sorted(r["items"])) for r in got.collect()), key=str)
    assert got == hits_by_looking_up_all(docs, items)


def test_only_clean_rows_stay(spark):
    passage = " ".join(f"p{i}" for i in range(12))
    docs = table(spark, [(1, f"x {passage} y"), (2, "clean text"), (2, passage), *odd_texts()])
    items = spark.createDataFrame([(1, passage, "x")], ITEM_SCHEMA)
    kept = decontamination.remove_contaminated(docs, items)
    assert kept.columns == docs.columns
    texts = [r["text"] for r in kept.collect()]
    assert "clean text" in texts and len(texts) == 1 + len(odd_texts())
    assert decontamination.remove_contaminated(docs, items.limit(0)).count() == docs.count()
    assert decontamination.find_contamination(docs.limit(0), items).count() == 0


def test_no_python_in_the_plan(spark):
    docs = table(spark, odd_texts())
    items = spark.createDataFrame([(1, "one two", "x")], ITEM_SCHEMA)
    plan = decontamination.find_contamination(docs, items)._jdf.queryExecution().toString()
    assert "Python" not in plan and "Arrow" not in plan and "Pandas" not in plan
