from __future__ import annotations

import random

from corpus_rows import odd_texts, table

from kiln.llm import language_id

# Syllables of three invented languages.
SYLLABLES = {"aa": ["ka", "lo", "mi", "tur"], "bb": ["sch", "ein", "ung", "ö"], "cc": ["que", "ión", "ado", "ll"]}


def text_in(lang: str, rng: random.Random, n: int) -> str:
    return " ".join("".join(rng.choices(SYLLABLES[lang], k=3)) for _ in range(n))


def labelled(seed: int, count: int) -> list[tuple[str, str]]:
    rng = random.Random(seed)
    return [(lang, text_in(lang, rng, rng.randrange(5, 60))) for lang in SYLLABLES for _ in range(count)]


def test_unseen_texts_are_recognised(spark):
    train = spark.createDataFrame([*labelled(1, 60), (None, "no label"), ("aa", None)], "lang string, text string")
    model = language_id.fit(train.repartition(3))
    test = labelled(2, 30)
    docs = table(spark, [(i, t) for i, (_, t) in enumerate(test)])
    found = {r["doc_id"]: r for r in language_id.identify(docs, model).collect()}
    right = sum(found[i]["lang_pred"] == lang for i, (lang, _) in enumerate(test))
    assert right >= 0.97 * len(test)
    assert all(0 <= r["lang_score"] <= 1 for r in found.values())


def test_odd_texts(spark):
    train = spark.createDataFrame(labelled(1, 20), "lang string, text string")
    model = language_id.fit(train)
    docs = table(spark, [*odd_texts(), (950, "12 345 ½ --- ...")])
    found = language_id.identify(docs, model).collect()
    assert len(found) == len(odd_texts()) + 1
    for r in found:
        assert (r["lang_pred"] == "und") == (r["doc_id"] in (900, 901, 902, 950))
        assert r["lang_pred"] != "und" or (r["lang_score"] == 0 and not r["lang_accepted"])
    kept = language_id.keep_identified(docs, model)
    assert kept.columns == docs.columns
    assert kept.count() == sum(r["lang_accepted"] for r in found)


def test_answers_do_not_depend_on_neighbours(spark):
    model = language_id.fit(spark.createDataFrame(labelled(1, 20), "lang string, text string"))
    docs = table(spark, [(i, t[:9]) for i, (_, t) in enumerate(labelled(3, 20))])
    one, many = (
        sorted((r["doc_id"], r["lang_pred"], r["lang_score"]) for r in language_id.identify(d, model).collect())
        for d in (docs.coalesce(1), docs.repartition(30))
    )
    assert [a[:2] for a in one] == [b[:2] for b in many]
    assert max(abs(a[2] - b[2]) for a, b in zip(one, many)) < 1e-9


def test_nothing_to_learn_from(spark):
    docs = table(spark, odd_texts())
    model = language_id.fit(docs.limit(0))
    assert {r["lang_pred"] for r in language_id.identify(docs, model).collect()} == {"und"}
    assert language_id.identify(docs.limit(0), model).count() == 0
