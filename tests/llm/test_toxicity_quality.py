from __future__ import annotations

import random

import numpy as np
import pyarrow as pa
from corpus_rows import odd_texts, table, words

from kiln.llm import hashed_text, quality, toxicity
from kiln.session import fresh_folder

INSULTS = ["blorgface", "snarkwit", "drubbler", "moffhead", "grindlesnout"]  # invented


def rated_texts(seed: int, count: int = 300) -> list[tuple[int, str, int, int]]:
    """(doc_id, text, toxic, quality): toxic texts hold invented insults, poor ones shout."""
    rng, rows = random.Random(seed), []
    for i in range(count):
        text, toxic, good = words(rng, rng.randrange(20, 200), 2000).split(" "), i % 5 == 0, i % 4 != 1
        for _ in range(rng.randrange(2, 6) if toxic else 0):
            text.insert(rng.randrange(len(text)), rng.choice(INSULTS))
        text = " ".join(text)
        rows.append((i, text if good else text.upper().replace(" ", "!! "), int(toxic), int(good)))
    return rows


def test_toxicity_of_unseen_texts(spark):
    rows = rated_texts(1)
    labels = spark.createDataFrame([(i, t) for i, _, t, _ in rows if i % 3] + [(None, 1), (1, None)], "doc_id long, toxic int")
    model = toxicity.fit(table(spark, [r[:2] for r in rows]), labels)
    test = rated_texts(2)
    found = {r["doc_id"]: r["toxicity"] for r in toxicity.score_toxicity(table(spark, [r[:2] for r in test]), model).collect()}
    called = np.array([found[r[0]] >= toxicity.TOXIC_FROM for r in test])
    assert (called == np.array([r[2] for r in test], bool)).mean() > 0.97


def test_correlated_voters_share_a_vote():
    rng = np.random.default_rng(0)
    truth = rng.random(4000) < 0.3
    apart = np.where(truth[:, None], rng.random((4000, 4)) < 0.6, rng.random((4000, 4)) < 0.05)
    votes = np.hstack([apart, apart[:, :1], apart[:, :1]]).astype(np.float32)
    labels = np.where(np.arange(4000) < 400, truth, -1).astype(int)
    model = toxicity.fit_label_model(votes, labels)
    assert np.allclose(model.weight[[0, 4, 5]], 1 / 3, atol=0.05) and (model.weight[1:4] > 0.8).all()
    assert np.abs(model.fires[1, 1:4] - 0.6).max() < 0.06
    assert ((model.posterior(votes) > 0.5) == truth).mean() > 0.9


def test_grades_of_unseen_texts(spark):
    def grades(rows):
        return [(i, text, good + 1 - toxic) for i, text, toxic, good in rows]

    rated = spark.createDataFrame([*grades(rated_texts(3)), (-1, None, 1), (-2, "x", None)], "doc_id long, text string, grade int")
    model = quality.fit(rated, rated)
    assert (np.diff(model.thresholds) > 0).all()
    test = grades(rated_texts(4))
    found = {r["doc_id"]: r for r in quality.grade_documents(table(spark, [r[:2] for r in test]), model).collect()}
    error = np.array([found[i]["expected_grade"] - g for i, _, g in test])
    assert np.abs(error).mean() < 0.25
    assert np.mean([(found[i]["top_probability"] >= 0.5) == (g == 2) for i, _, g in test]) > 0.93


def test_texts_by_grade(spark):
    rng, rows = random.Random(5), []
    for i in range(800):  # the worse, the more words are broken by marks
        grade = i % 5
        text = " ".join(w if rng.random() > 0.12 * (4 - grade) else "$$" for w in words(rng, 60, 2000).split(" "))
        rows.append((i, text, grade if i % 3 else None))
    rows += [(800, None, 1), (801, "", 2), (802, None, None), (803, rows[1][1], 4)]
    folder = fresh_folder(spark, "graded")
    spark.createDataFrame(rows, "text_id long, text string, grade int").write.parquet(f"{folder}/graded_texts.parquet")
    found = {r["text_id"]: r for r in quality.texts_by_grade(spark, folder).collect()}
    assert sorted(found) == list(range(804))
    assert found[1]["held_out"] == found[803]["held_out"] and found[1]["expected_grade"] == found[803]["expected_grade"]
    unseen = [i for i in range(800) if found[i]["held_out"] or found[i]["grade"] is None]
    assert np.corrcoef([found[i]["expected_grade"] for i in unseen], [i % 5 for i in unseen])[0, 1] > 0.8


def test_odd_texts_and_missing_labels(spark):
    docs, none = table(spark, odd_texts()), spark.createDataFrame([], "doc_id long, toxic int, grade int, text string")
    for scored in (
        toxicity.score_toxicity(docs, toxicity.fit(docs, none)),
        quality.grade_documents(docs, quality.fit(docs, none)),
    ):
        assert scored.count() == len(odd_texts())
        assert scored.limit(0).count() == 0
        assert all(r[-1] is not None and 0 <= r[-1] <= 1 for r in scored.collect())


def test_features_do_not_depend_on_neighbours():
    texts = [t for _, t in odd_texts()] + ["end", "start!!", ""]
    of, ids = hashed_text.features(pa.array(texts))
    for i, text in enumerate(texts):
        assert ids[of == i].tolist() == hashed_text.features(pa.array([text], pa.string()))[1].tolist()
