"""Document quality as an ordered grade, by cumulative-link regression.

Ratings are grades 0, 1, 2 and so on. One set of weights over hashed text
features gives each text a position on a line; ordered thresholds cut the line
into grades, so that the probability of a grade of at most k is the logistic
function of threshold k minus the position. Because all thresholds share the
weights, rare grades borrow strength from the others. The model gives an expected
grade for ranking and the probability of reaching a grade for selection.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from kiln.llm.descent import minimise
from kiln.llm.hashed_text import N_FEATURES, dense, draw_rows, linear_scores, sample_features, telling_features
from kiln.llm.tables import read_table, text_blocks

MAX_DOCS = 8000  # rated documents that the model is fitted on
USED_FEATURES = 2000
SELECT_FROM = 0.5


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


@dataclass
class OrdinalModel:
    """Feature weights and the ascending thresholds between neighbouring grades."""

    weights: np.ndarray
    thresholds: np.ndarray

    def reaches(self, position: np.ndarray) -> np.ndarray:
        """Probability of each grade from 1 on, or a better one; one column per grade."""
        return _sigmoid(position[:, None] - self.thresholds[None, :])


def _in_order(cuts: np.ndarray) -> np.ndarray:
    """Thresholds from a first value and the logarithms of the distances between them."""
    return cuts[0] + np.concatenate([[0.0], np.cumsum(np.exp(np.clip(cuts[1:], -20, 20)))])


def fit_ordinal(x: np.ndarray, grade: np.ndarray, penalty: float = 1.0) -> tuple[np.ndarray, np.ndarray]:
    """Weights and thresholds of the most likely cumulative-link model.

    ``grade`` holds 0 to K, each at least once. The parameters are the weights,
    the first threshold and the logarithms of the distances between thresholds.
    """
    top, width, rows = int(grade.max()), x.shape[1], np.arange(len(x))
    above = np.array([(grade > k).mean() for k in range(top)])
    even = -np.log(above / (1 - above))
    ends = np.zeros((len(x), 1)), np.ones((len(x), 1))

    def gradient(at: np.ndarray) -> np.ndarray:
        w, cuts = at[:width], at[width:]
        up_to = np.hstack([ends[0], _sigmoid(_in_order(cuts)[None, :] - (x @ w)[:, None]), ends[1]])
        low, high = up_to[rows, grade], up_to[rows, grade + 1]
        chance = np.maximum(high - low, 1e-9)
        slope_low, slope_high = low * (1 - low) / chance, high * (1 - high) / chance
        by_threshold = np.array([slope_low[grade == k + 1].sum() - slope_high[grade == k].sum() for k in range(top)])
        later = np.cumsum(by_threshold[::-1])[::-1]  # a distance moves all thresholds after it
        by_cut = np.append(later[:1], later[1:] * np.exp(np.clip(cuts[1:], -20, 20)))
        by_weight = (slope_high - slope_low).astype(np.float32) @ x + penalty * w
        return np.append(by_weight, by_cut).astype(np.float32) / len(x)

    start = np.concatenate([np.zeros(width), even[:1], np.log(np.maximum(np.diff(even), 1e-3))])
    found = minimise(gradient, start)
    return found[:width], _in_order(found[width:])


def fit(docs: DataFrame, ratings: DataFrame, max_docs: int = MAX_DOCS) -> OrdinalModel:
    """Fit on about ``max_docs`` documents with a whole-number ``grade`` from 0 in ``ratings``.

    Grades that do not occur are left out. With fewer than two grades every text
    gets the only one's place.
    """
    of, ids, grade = sample_features(docs, draw_rows(ratings.select("doc_id", "grade"), max_docs))
    found, place = np.unique(grade, return_inverse=True)
    if len(found) < 2:
        return OrdinalModel(np.zeros(N_FEATURES), np.zeros(0))
    chosen = np.unique(
        np.concatenate(
            [telling_features(of, ids, (place > k).astype(float), USED_FEATURES // 2 // (len(found) - 1)) for k in range(len(found) - 1)]
            + [telling_features(of, ids, (place <= k).astype(float), USED_FEATURES // 2 // (len(found) - 1)) for k in range(len(found) - 1)]
        )
    )
    weights = np.zeros(N_FEATURES)
    weights[chosen], thresholds = fit_ordinal(dense(of, ids, chosen, len(place)), place)
    return OrdinalModel(weights, thresholds)


def grade_documents(docs: DataFrame, model: OrdinalModel) -> DataFrame:
    """Add ``expected_grade`` and ``top_probability`` (of the best grade) to ``docs``.

    Whole texts are read. A NULL or empty text has no features and gets the
    scores of such texts. Repeated rows get equal scores; columns of those names
    are replaced.
    """

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in text_blocks(batches):
            reaches = model.reaches(linear_scores(block.column("text"), model.weights))
            top = reaches[:, -1] if reaches.shape[1] else np.ones(len(reaches))
            yield block.append_column("expected_grade", pa.array(reaches.sum(axis=1))).append_column(
                "top_probability", pa.array(top)
            )

    docs = docs.drop("expected_grade", "top_probability")
    schema = T.StructType(list(docs.schema.fields)).add("expected_grade", "double").add("top_probability", "double")
    return docs.mapInArrow(score, schema)


def is_held_out(name: Column) -> Column:
    """A fifth of all rows, by checksum of what names them, whose ratings are never read."""
    return F.coalesce(F.crc32(name.cast("string")) % 5 == 0, F.lit(True))


def texts_by_grade(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Expected grade of every text of ``graded_texts``, learned from those that editors graded.

    Grades go from 0 (unusable) to 4 (excellent). ``selected`` marks texts that are
    more likely excellent than not. Held-out texts are drawn by their content, so
    that copies of a text are never on both sides.
    """
    texts = read_table(spark, tables_dir, "graded_texts").withColumnRenamed("text_id", "doc_id")
    held_out = is_held_out(F.col("text"))
    model = fit(texts, texts.where(F.col("grade").isNotNull() & ~held_out))
    return grade_documents(texts, model).select(
        F.col("doc_id").alias("text_id"),
        "grade",
        held_out.alias("held_out"),
        "expected_grade",
        "top_probability",
        (F.col("top_probability") >= SELECT_FROM).alias("selected"),
    )


def graded_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Expected grade of every corpus document, and whether it is selected for training.

    The corpus has no graded ratings, so three grades are made from its yes/no labels:
    one point for good quality, one for not being toxic.
    """
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    ratings = (
        read_table(spark, tables_dir, "labels")
        .where("quality in (0, 1) and toxic in (0, 1)")
        .where(~is_held_out(F.col("doc_id")))
        .select("doc_id", (F.col("quality") + 1 - F.col("toxic")).alias("grade"))
    )
    return grade_documents(docs, fit(docs, ratings)).select(
        "doc_id",
        is_held_out(F.col("doc_id")).alias("held_out"),
        "expected_grade",
        "top_probability",
        (F.col("top_probability") >= SELECT_FROM).alias("selected"),
    )
