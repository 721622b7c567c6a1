"""Hashed yes/no features of texts: how words begin, and how common marks and capitals are."""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kiln.llm.shingles import mix
from kiln.llm.tables import text_blocks, text_bytes

WORD_BITS, SHAPE_BITS, LEVELS = 18, 11, 8
N_FEATURES = (1 << WORD_BITS) + (1 << SHAPE_BITS) * LEVELS
_AT_ONCE = 1_000_000
BEGINNINGS = range(3, 10)  # bytes of a word's start that make a feature; whole words are one too

_BASE = np.uint64(0x9E3779B97F4A7C15)
_BYTE_VALUES = mix(np.arange(1, 257, dtype=np.uint64) * _BASE)
_SMALL = np.arange(256, dtype=np.uint8)
_SMALL[ord("A") : ord("Z") + 1] += 32
_LETTER = np.zeros(256, bool)
_LETTER[[*range(ord("a"), ord("z") + 1), *range(ord("A"), ord("Z") + 1), *range(128, 256)]] = True
# Shapes: small letters, capitals and digits each count as one sign, other bytes as themselves.
_SHAPE = np.arange(256, dtype=np.uint32)
_SHAPE[ord("a") : ord("z") + 1] = _SHAPE[128:] = ord("a")
_SHAPE[ord("A") : ord("Z") + 1] = ord("A")
_SHAPE[ord("0") : ord("9") + 1] = ord("0")
_PLAIN = np.isin(np.arange(256), [ord("a"), ord(" ")])


def _word_features(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Feature ids of all word beginnings and words, with the byte where each word starts."""
    inside = _LETTER[data]
    edges = np.flatnonzero(np.diff(inside, prepend=False, append=False))
    starts, lengths = edges[::2], edges[1::2] - edges[::2]
    first = np.cumsum(lengths) - lengths
    letters = _SMALL[data[inside]]
    place = (np.arange(len(letters)) - np.repeat(first, lengths)).view(np.uint64)
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(mix(_BYTE_VALUES[letters] + place * _BASE), dtype=np.uint64)])
    ids, at = [mix(sums[first + lengths] - sums[first] + np.uint64(1))], [starts]
    for size in BEGINNINGS:
        long = lengths >= size
        ids.append(mix(sums[first[long] + size] - sums[first[long]]))
        at.append(starts[long])
    return (np.concatenate(ids) >> np.uint64(64 - WORD_BITS)).astype(np.int64), np.concatenate(at)


def _shape_features(data: np.ndarray, text: np.ndarray, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Feature ids ``(three signs in a row, how common they are)`` and their texts."""
    if len(data) < 3:
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    sign = _SHAPE[data]
    odd = np.flatnonzero(~(_PLAIN[sign[:-2]] & _PLAIN[sign[1:-1]] & _PLAIN[sign[2:]]) & (text[:-2] == text[2:]))
    run = (sign[odd] | sign[odd + 1] << 8 | sign[odd + 2] << 16) * np.uint32(2654435761)
    run = (run >> np.uint32(32 - SHAPE_BITS)).astype(np.int64)
    key, count = np.unique((text[odd] << SHAPE_BITS) | run, return_counts=True)
    of, run = key >> SHAPE_BITS, key & ((1 << SHAPE_BITS) - 1)
    level = np.clip(np.log2(count * 2048.0 / sizes[of]), 0, LEVELS - 1).astype(np.int64)
    return (1 << WORD_BITS) + run * LEVELS + level, of


def features(texts: pa.Array, useful: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    """Distinct pairs ``(text, feature id)``, sorted; only ids where ``useful`` holds, if given."""
    data, offsets = text_bytes(texts)
    sizes = np.diff(offsets)
    text = np.repeat(np.arange(len(sizes)), sizes)
    ends = np.zeros(len(data), bool)
    ends[offsets[1:-1][offsets[1:-1] < len(data)]] = True
    # A word must not run on into the next text.
    apart, moved = (np.insert(x, np.flatnonzero(ends), v) for x, v in ((data, 0x20), (text, 0)))
    ids, at = _word_features(apart)
    shape_ids, shape_of = _shape_features(data, text, sizes)
    ids, of = np.concatenate([ids, shape_ids]), np.concatenate([moved[at], shape_of])
    if useful is not None:
        keep = useful[ids]
        ids, of = ids[keep], of[keep]
    pairs = np.unique(of * N_FEATURES + ids)
    return pairs // N_FEATURES, pairs % N_FEATURES


def linear_scores(texts: pa.Array, weights: np.ndarray) -> np.ndarray:
    """Sum of the weights of each text's features."""
    of, ids = features(texts, weights != 0)
    return np.bincount(of, weights[ids], minlength=len(texts))


def draw_rows(labels: DataFrame, max_rows: int) -> DataFrame:
    """About ``max_rows`` rows of ``(doc_id, label)``, drawn evenly by a hash of the id; twice as many at most."""
    labels = labels.toDF("doc_id", "label").select(F.col("doc_id").cast("long"), F.col("label").cast("int")).dropna()
    draw = F.pmod(F.xxhash64("doc_id"), F.lit(1 << 20)) / (1 << 20)
    return labels.where(draw < max_rows / max(1, labels.count())).limit(2 * max_rows)


def sample_features(docs: DataFrame, chosen: DataFrame) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Features of the texts of ``docs`` that ``chosen``, made by ``draw_rows``, names.

    Returns ``(text, feature id)`` pairs as two arrays, and the integer labels.
    The order does not depend on how the tables are partitioned. Few rows are
    chosen, so they are broadcast and the texts stay where they are.
    """

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in text_blocks(batches):
            of, ids = features(block.column("text"))
            cuts = np.searchsorted(of, np.arange(block.num_rows + 1))
            lists = [ids[a:b].astype(np.int32) for a, b in zip(cuts[:-1], cuts[1:])]
            yield pa.RecordBatch.from_arrays(
                [block.column("label"), pa.array(lists, pa.list_(pa.int32()))], names=["label", "ids"]
            )

    texts = docs.select("doc_id", "text").where(F.col("text").isNotNull())
    found = texts.join(F.broadcast(chosen), "doc_id").select("label", "text").mapInArrow(rows, "label int, ids array<int>")
    table = found.toArrow()
    lists = [x.values.to_numpy() for x in table.column("ids")]
    labels = table.column("label").to_numpy()
    order = sorted(range(len(lists)), key=lambda i: (zlib.crc32(lists[i].tobytes()), len(lists[i]), labels[i]))
    of = np.repeat(np.arange(len(order), dtype=np.int32), [len(lists[i]) for i in order])
    ids = np.concatenate([lists[i] for i in order]) if order else np.zeros(0, np.int32)
    return of, ids, labels[order].astype(np.int64)


def dense(of: np.ndarray, ids: np.ndarray, chosen: np.ndarray, n: int) -> np.ndarray:
    """Matrix of ``n`` texts by the ``chosen`` features, 1 where the text has the feature."""
    column = np.full(N_FEATURES, -1)
    column[chosen] = np.arange(len(chosen))
    keep = column[ids] >= 0
    matrix = np.zeros((n, len(chosen)), np.float32)
    matrix[of[keep], column[ids[keep]]] = 1
    return matrix


def telling_features(of: np.ndarray, ids: np.ndarray, target: np.ndarray, count: int, least: int = 3) -> np.ndarray:
    """The ``count`` features whose presence says most about ``target`` (0 to 1), by their G statistic."""
    n, share = len(target), float(np.clip(target.mean(), 1e-6, 1 - 1e-6))
    have = np.bincount(ids, minlength=N_FEATURES).astype(np.float64)
    hits = np.zeros(N_FEATURES)
    for start in range(0, len(ids), _AT_ONCE):  # in steps, to keep the driver's memory small
        part = slice(start, start + _AT_ONCE)
        hits += np.bincount(ids[part], target[of[part]], minlength=N_FEATURES)
    rate = np.clip(hits / np.maximum(have, 1), 1e-9, 1 - 1e-9)
    gain = hits * np.log(rate / share) + (have - hits) * np.log((1 - rate) / (1 - share))
    gain[(have < least) | (have > 0.95 * n)] = 0
    best = np.argsort(-gain, kind="stable")[:count]
    return best[gain[best] > 2]
