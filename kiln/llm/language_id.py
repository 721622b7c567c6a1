"""Language identification by averaged subword embeddings and a linear softmax.

A text's subwords are the runs of three and four bytes inside its words (word
edges included), hashed into a table of embeddings. The average embedding of
all subwords goes through a linear softmax. Embeddings and softmax are trained
together by stochastic gradient descent in numpy on a bounded sample of
labelled documents. For each sampled document a bounded number of subwords,
drawn evenly from its whole text, leaves the tasks.

A temperature fitted on documents that training did not see turns the softmax
output into the probability that the answer is right. Texts whose answer is more
likely wrong than right are rejected.

Because everything after the lookup is linear, embeddings and softmax are
multiplied into one table of scores per subword before texts are classified.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from kiln.llm.tables import read_table, text_blocks, text_bytes

BUCKET_BITS = 16
UNUSED = 2 << BUCKET_BITS  # stands for byte runs that are no subword; its scores are 0
DIMENSIONS = 16
DOCS_PER_LANGUAGE = 2000
SUBWORDS_PER_DOC = 256
MIN_CONFIDENCE = 0.5
UNDETERMINED = "und"

_SPACE = 32
# Bytes inside words: ASCII letters (capitals made small) and all bytes of other characters.
_TO_WORD_BYTE = np.full(256, _SPACE, np.uint8)
_TO_WORD_BYTE[ord("a") : ord("z") + 1] = np.arange(ord("a"), ord("z") + 1)
_TO_WORD_BYTE[ord("A") : ord("Z") + 1] = np.arange(ord("a"), ord("z") + 1)
_TO_WORD_BYTE[128:] = np.arange(128, 256)
_MAYBE_LETTER = re.compile(r"[^\W\d_]")


def has_letter(text: str | None) -> bool:
    return bool(text) and any(m.group().isalpha() for m in _MAYBE_LETTER.finditer(text))


def spaced_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The texts' joined bytes and offsets, two spaces after each so that no subword spans two."""
    texts = pc.fill_null(texts.cast(pa.string()), "")
    return text_bytes(pc.binary_join_element_wise(texts, "  ", ""))


def subwords(data: np.ndarray) -> np.ndarray:
    """Buckets of the byte runs starting at each byte: row 0 three bytes, row 1 four bytes."""
    x = np.full(len(data) + 4, _SPACE, np.uint32)
    x[1 : len(data) + 1] = _TO_WORD_BYTE[data]
    three = x[:-4] | x[1:-3] << 8 | x[2:-2] << 16
    four = three | x[3:-1] << 24
    out = np.empty((2, len(data)), np.int32)
    gap = x[1:-3] == _SPACE
    for row, (run, broken) in enumerate(((three, gap), (four, gap | (x[2:-2] == _SPACE)))):
        mixed = (run ^ run >> 15) * np.uint32(2654435761)
        out[row] = (mixed >> np.uint32(32 - BUCKET_BITS)) + (row << BUCKET_BITS)
        out[row, broken[: len(data)]] = UNUSED
    return out[:, : len(data)]


@dataclass
class LanguageModel:
    """Scores per subword and language, with the temperature of the softmax."""

    languages: list[str]
    scores: np.ndarray  # (UNUSED + 1, languages), float32
    bias: np.ndarray
    temperature: float = 1.0

    def logits(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Scores of texts from ``spaced_bytes``: averages over each text's subwords."""
        n = len(offsets) - 1
        total, count = np.zeros((n, len(self.languages))), np.zeros(n)
        for runs in subwords(data):
            count += np.add.reduceat((runs != UNUSED).astype(np.int64), offsets[:-1])
            for c in range(len(self.languages)):
                total[:, c] += np.add.reduceat(self.scores[:, c][runs], offsets[:-1], dtype=np.float64)
        return total / np.maximum(count, 1)[:, None] + self.bias

    def probabilities(self, logits: np.ndarray) -> np.ndarray:
        return _softmax(logits / self.temperature)


def _softmax(logits: np.ndarray) -> np.ndarray:
    e = np.exp(logits - logits.max(axis=1, keepdims=True))
    return e / e.sum(axis=1, keepdims=True)


def train(
    samples: list[np.ndarray], labels: list[str], epochs: int = 6, rate: float = 2.0, seed: int = 7
) -> LanguageModel:
    """Fit embeddings and softmax on the subwords of labelled texts.

    Every fifth text is left out of training and fits the temperature.
    """
    languages = sorted(set(labels))
    target = np.array([languages.index(x) for x in labels])
    rng = np.random.default_rng(seed)
    table = rng.normal(0, 0.1, (UNUSED + 1, DIMENSIONS)).astype(np.float32)
    table[UNUSED] = 0
    weights, bias = np.zeros((DIMENSIONS, len(languages)), np.float32), np.zeros(len(languages), np.float32)
    ids = np.full((len(samples), max(map(len, samples), default=1)), UNUSED, np.int32)
    for row, sample in zip(ids, samples):
        row[: len(sample)] = sample
    sizes = np.maximum((ids != UNUSED).sum(axis=1), 1).astype(np.float32)
    held = np.arange(len(samples)) % 5 == 4
    learn = np.flatnonzero(~held)
    steps, step = max(1, epochs * -(-len(learn) // 32)), 0
    for _ in range(epochs):
        for batch in np.array_split(rng.permutation(learn), max(1, -(-len(learn) // 32))):
            now, step = rate * (1 - step / steps), step + 1
            mean = table[ids[batch]].sum(axis=1) / sizes[batch, None]
            error = _softmax(mean @ weights + bias)
            error[np.arange(len(batch)), target[batch]] -= 1
            error /= max(len(batch), 1)
            back = (error @ weights.T) / sizes[batch, None]
            weights -= now * (mean.T @ error)
            bias -= now * error.sum(axis=0)
            np.subtract.at(table, ids[batch], now * len(batch) * back[:, None, :])
            table[UNUSED] = 0
    model = LanguageModel(languages, table @ weights, bias)
    if held.any():
        logits = (table[ids[held]].sum(axis=1) / sizes[held, None]) @ weights + bias
        model.temperature = _fit_temperature(logits, target[held])
    return model


def _fit_temperature(logits: np.ndarray, target: np.ndarray) -> float:
    """The temperature with the smallest log loss on texts that training left out."""
    options = np.geomspace(0.05, 20, 60)
    rows = np.arange(len(target))
    loss = [-np.log(_softmax(logits / t)[rows, target] + 1e-12).mean() for t in options]
    return float(options[int(np.argmin(loss))])


def _sample_subwords(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for block in text_blocks(batches):
        data, offsets = spaced_bytes(block.column("text"))
        samples = []
        for start, end in zip(offsets[:-1], offsets[1:]):
            found = subwords(data[start:end])
            found = found[found != UNUSED]
            if len(found) > SUBWORDS_PER_DOC:
                rng = np.random.default_rng(zlib.crc32(data[start:end]))
                found = rng.choice(found, SUBWORDS_PER_DOC, replace=False)
            samples.append(found)
        yield pa.RecordBatch.from_arrays(
            [block.column("lang").cast(pa.string()), pa.array(samples, pa.list_(pa.int32()))],
            names=["lang", "subwords"],
        )


def fit(labelled: DataFrame, docs_per_language: int = DOCS_PER_LANGUAGE) -> LanguageModel:
    """Train on about ``docs_per_language`` documents of each value of ``lang``.

    The sample depends on the texts only, not on how the table is partitioned.
    Rows without a text or a ``lang`` teach nothing. Without any labelled row
    the model knows no language and calls every text undetermined.
    """
    usable = labelled.select("lang", "text").where(F.col("lang").isNotNull() & (F.length("text") > 0))
    counts = {r["lang"]: r["count"] for r in usable.groupBy("lang").count().collect()}
    if not counts:
        return LanguageModel([], np.zeros((UNUSED + 1, 0), np.float32), np.zeros(0, np.float32))
    share = F.create_map(
        *[F.lit(x) for lang, n in counts.items() for x in (lang, min(1.0, docs_per_language / n))]
    )
    draw = F.pmod(F.xxhash64("text"), F.lit(1 << 20)) / (1 << 20)
    rows = usable.where(draw < share[F.col("lang")]).mapInArrow(
        _sample_subwords, "lang string, subwords array<int>"
    )
    found = rows.toArrow()
    order = sorted(
        zip(found.column("lang").to_pylist(), (np.array(x, np.int32) for x in found.column("subwords").to_pylist())),
        key=lambda x: (zlib.crc32(x[1].tobytes()), x[0]),
    )
    return train([x for _, x in order], [lang for lang, _ in order])


def _answers(texts: pa.Array, model: LanguageModel) -> tuple[list[str], np.ndarray]:
    """Language and calibrated score of each text."""
    known = np.array([has_letter(t) for t in texts.to_pylist()])
    if not model.languages:
        return [UNDETERMINED] * len(known), np.zeros(len(known))
    p = model.probabilities(model.logits(*spaced_bytes(texts)))
    names = [model.languages[b] if k else UNDETERMINED for b, k in zip(p.argmax(axis=1), known)]
    return names, np.where(known, p.max(axis=1), 0.0)


def identify(docs: DataFrame, model: LanguageModel, min_confidence: float = MIN_CONFIDENCE) -> DataFrame:
    """Add ``lang_pred``, ``lang_score`` and ``lang_accepted`` to ``docs``.

    ``lang_score`` is the calibrated probability that ``lang_pred`` is right.
    Texts that are NULL or have no letter get ``und`` and score 0. They and texts
    scoring below ``min_confidence`` are not accepted. Whole texts are read.
    Repeated rows get equal answers; columns of those three names are replaced.
    """

    def classify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in text_blocks(batches):
            names, score = _answers(block.column("text"), model)
            added = [pa.array(names, pa.string()), pa.array(score), pa.array(score >= min_confidence)]
            yield pa.RecordBatch.from_arrays(
                [*block.columns, *added], names=[*block.schema.names, "lang_pred", "lang_score", "lang_accepted"]
            )

    docs = docs.drop("lang_pred", "lang_score", "lang_accepted")
    schema = (
        T.StructType(list(docs.schema.fields))
        .add("lang_pred", "string")
        .add("lang_score", "double")
        .add("lang_accepted", "boolean")
    )
    return docs.mapInArrow(classify, schema)


def keep_identified(docs: DataFrame, model: LanguageModel, min_confidence: float = MIN_CONFIDENCE) -> DataFrame:
    """The rows of ``docs`` that ``identify`` accepts, with all their columns as they are."""

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in text_blocks(batches):
            yield block.filter(pa.array(_answers(block.column("text"), model)[1] >= min_confidence))

    return docs.mapInArrow(keep, docs.schema)


def is_held_out(doc_id: Column) -> Column:
    """A fifth of all documents, by checksum of the id, that training never sees."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % 5 == 0, F.lit(True))


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predicted language of every document, learned from four fifths of the labelled ones."""
    docs = read_table(spark, tables_dir, "documents")
    model = fit(docs.where(~is_held_out(F.col("doc_id"))))
    return identify(docs.select("doc_id", "text"), model).select(
        "doc_id",
        is_held_out(F.col("doc_id")).alias("held_out"),
        "lang_pred",
        F.col("lang_score").alias("score"),
        F.col("lang_accepted").alias("accepted"),
    )
