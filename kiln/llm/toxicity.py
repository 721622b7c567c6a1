"""Toxicity scores by weak supervision.

Many crude voters look at each document: a lexicon of word beginnings and words
found to go with toxic labels, and patterns of marks and capitals. Each votes
"toxic" or abstains. A generative label model explains their votes by a hidden
class: it estimates how often each voter fires in toxic and in other documents,
and which voters say the same thing beyond what the class explains. Such
correlated voters share one vote's weight. The model's posterior for each
document then labels a sample, labelled by hand or not, on which a linear
classifier over all text features is trained; its scores are calibrated on the
hand labels.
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

MAX_DOCS = 8000  # documents that the model is fitted on
VOTERS = 300
CLASSIFIER_FEATURES = 2000
TOXIC_FROM = 0.7
HAND_LABEL = 4.0  # log-odds that a hand label is right, and most that the voters can say against it
_UNKNOWN = -1


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


@dataclass
class LabelModel:
    """How often each voter fires in toxic and other documents, and its share of a vote."""

    fires: np.ndarray  # (2, voters): in other and in toxic documents
    weight: np.ndarray
    prior: float

    def posterior(self, votes: np.ndarray, labels: np.ndarray | None = None) -> np.ndarray:
        """Probability that each document is toxic; a hand label counts as one more, good voter."""
        said = np.log(self.fires[1] / self.fires[0]) * self.weight
        silent = np.log((1 - self.fires[1]) / (1 - self.fires[0])) * self.weight
        odds = np.log(self.prior / (1 - self.prior)) + votes @ (said - silent) + silent.sum()
        if labels is not None:
            odds = np.clip(odds, -HAND_LABEL, HAND_LABEL) + np.choose(labels + 1, [0, -HAND_LABEL, HAND_LABEL])
        return _sigmoid(odds)


def fit_label_model(votes: np.ndarray, labels: np.ndarray, rounds: int = 20, anchor: float = 20.0) -> LabelModel:
    """Expectation maximisation from the rates seen on labelled rows (label 0 or 1, -1 unknown).

    Those rates stay in the estimate with the weight of ``anchor`` documents, so
    that the hidden class keeps its meaning.
    """
    seen = np.stack([(votes[labels == c].sum(axis=0) + 0.1) / ((labels == c).sum() + 1) for c in (0, 1)])
    seen = np.clip(seen, 1e-4, 1 - 1e-4)
    model = LabelModel(seen, np.ones(votes.shape[1]), float(np.clip((labels == 1).sum() / max((labels >= 0).sum(), 1), 0.01, 0.5)))
    for _ in range(rounds):
        p = np.stack([1 - (q := model.posterior(votes)), q])
        model.fires = np.clip((p @ votes + anchor * seen) / (p.sum(axis=1, keepdims=True) + anchor), 1e-4, 1 - 1e-4)
        model.prior = float(np.clip(q.mean(), 0.01, 0.5))
        rest = votes - p.T @ model.fires
        rest /= np.maximum(np.sqrt((rest**2).mean(axis=0)), 1e-6)
        alike = np.clip(rest.T @ rest / len(rest), 0, 1)
        model.weight = 1 / np.where(alike > 0.5, alike, 0).sum(axis=1).clip(1)
    return model


def fit_linear(x: np.ndarray, target: np.ndarray, penalty: float = 1.0) -> tuple[np.ndarray, float]:
    """Logistic regression on soft labels; the last parameter is the constant."""

    def gradient(w: np.ndarray) -> np.ndarray:
        error = (_sigmoid(x @ w[:-1] + w[-1]) - target).astype(np.float32)
        return np.append(error @ x + penalty * w[:-1], error.sum()) / len(x)

    w = minimise(gradient, np.zeros(x.shape[1] + 1))
    return w[:-1], float(w[-1])


@dataclass
class ToxicityModel:
    """Weights of text features, and the line that turns their sum into a probability."""

    weights: np.ndarray
    slope: float
    offset: float

    def score(self, texts: pa.Array) -> np.ndarray:
        return _sigmoid(self.slope * linear_scores(texts, self.weights) + self.offset)


def _lexicon(of: np.ndarray, ids: np.ndarray, labels: np.ndarray) -> np.ndarray:
    """Features that tell toxic from other documents among those with a label."""
    known = labels >= 0
    number, rows = (np.cumsum(known) - 1).astype(np.int32), known[of]
    return telling_features(number[of[rows]], ids[rows], (labels[known] == 1).astype(float), VOTERS)


def train(of: np.ndarray, ids: np.ndarray, labels: np.ndarray) -> ToxicityModel:
    """Fit voters, label model and classifier on texts given by their features.

    ``labels`` holds 0, 1 or -1 (unknown). Without both classes every text gets
    the share of toxic labels as its score.
    """
    known = labels >= 0
    share = (labels == 1).sum() / max(known.sum(), 1)
    if not 0 < share < 1:
        return ToxicityModel(np.zeros(N_FEATURES), 0.0, 10.0 if share else -10.0)
    lexicon = _lexicon(of, ids, labels)
    votes = dense(of, ids, lexicon, len(labels))
    hits = votes[labels == 1].mean(axis=0) > votes[labels == 0].mean(axis=0)
    votes = votes[:, hits]
    soft = fit_label_model(votes, labels).posterior(votes, labels)
    chosen = telling_features(of, ids, soft, CLASSIFIER_FEATURES)
    x = dense(of, ids, chosen, len(labels))
    w, b = fit_linear(x, soft)
    slope, offset = fit_linear((x @ w + b)[known, None], (labels[known] == 1).astype(float), 0.0)
    weights = np.zeros(N_FEATURES)
    weights[chosen] = w
    return ToxicityModel(weights, float(slope[0]), float(slope[0] * b + offset))


def fit(docs: DataFrame, labels: DataFrame, max_docs: int = MAX_DOCS) -> ToxicityModel:
    """Fit on about ``max_docs`` documents, a quarter of them without a label.

    ``labels`` has ``doc_id`` and ``toxic``; values other than 0 and 1 are ignored.
    """
    known = labels.select("doc_id", "toxic").where("toxic in (0, 1)")
    ids = docs.select("doc_id", F.lit(_UNKNOWN))
    others = draw_rows(ids.join(known, "doc_id", "left_anti"), max_docs // 4)
    (of, ids, found), (of_2, ids_2, found_2) = (
        sample_features(docs, chosen) for chosen in (draw_rows(known, max_docs - max_docs // 4), others)
    )
    return train(
        np.concatenate([of, of_2 + np.int32(len(found))]), np.concatenate([ids, ids_2]), np.concatenate([found, found_2])
    )


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add ``toxicity`` (0 to 1) to ``docs``; whole texts are read.

    A NULL or empty text has no features and gets the score of such texts.
    Repeated rows get equal scores; a column of that name is replaced.
    """

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in text_blocks(batches):
            yield block.append_column("toxicity", pa.array(model.score(block.column("text"))))

    docs = docs.drop("toxicity")
    return docs.mapInArrow(score, T.StructType(list(docs.schema.fields)).add("toxicity", "double"))


def is_held_out(doc_id: Column) -> Column:
    """A third of all documents, by checksum of the id, whose labels are never read."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % 3 == 1, F.lit(True))


def toxic_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity score of every corpus document, learned from two thirds of the labels."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    labels = read_table(spark, tables_dir, "labels")
    seen = ~is_held_out(F.col("doc_id"))
    model = fit(docs.where(seen), labels.where(seen))
    return score_toxicity(docs, model).select(
        "doc_id",
        is_held_out(F.col("doc_id")).alias("held_out"),
        F.col("toxicity").alias("score"),
        (F.col("toxicity") >= TOXIC_FROM).cast("int").alias("predicted"),
    )
