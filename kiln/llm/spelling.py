"""Grouping spelling variants: words that differ from a commoner word by one letter.

Two words are near if inserting, deleting or replacing one letter turns one into
the other. That is so exactly if their lengths differ by one at most and their
common beginning and end together are as long as the longer word but for one
letter.

Candidates come from keys. A word is cut into segments of two letters; each key is
the word without one segment. Near words agree outside the segment with the odd
letter, so they share its key. Words with one key can only differ in that segment,
which bounds how many there are. Each task sorts its words by key and writes them
as a matrix of code points, padded to one width. Blocks of the matrix are compared
whole with the block one row further on, two rows further on and so forth, as long
as rows with equal keys meet.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kiln.llm.tables import stored, text_blocks
from kiln.operators.lookup import look_up

SEGMENT = 2  # letters left out of a key; longer words are cut into at most MOST_SEGMENTS
MOST_SEGMENTS = 16
CELLS = 1 << 24  # letters of a block that is compared at once
COUNTED_WORDS = 200_000  # different words that a task counts before it passes them on

# Letters of the Latin alphabet up to U+00FF, in UTF-8.
_WORD = re.compile(rb"(?:[a-z]|\xc3[\x80-\xbf])+")


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts: Counter[bytes] = Counter()

    def passed_on() -> pa.RecordBatch:
        words = pa.array(list(counts), pa.binary()).cast(pa.string())
        return pa.RecordBatch.from_arrays([words, pa.array(list(counts.values()), pa.int64())], names=["word", "n"])

    for block in text_blocks(batches):
        for text in block.column("text").cast(pa.binary()).to_pylist():
            counts.update(_WORD.findall((text or b"").lower()))
        if len(counts) > COUNTED_WORDS:
            yield passed_on()
            counts.clear()
    yield passed_on()


def word_counts(docs: DataFrame) -> DataFrame:
    """How often each ``word`` stands in the ``text`` of all rows: ``n``.

    Words are runs of Latin letters up to U+00FF, with A-Z lower-cased.
    """
    return docs.select("text").mapInArrow(_count_words, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))


def _keyed(words: DataFrame, shortest: int) -> DataFrame:
    """Each word once per key: ``size`` of the shorter word it is for, ``at`` of the segment, ``key``."""
    size, at = F.col("size"), F.col("at")
    width = F.greatest(F.lit(SEGMENT), F.ceil(size / MOST_SEGMENTS).cast("int"))
    keyed = words.withColumn("length", F.length("word"))
    # A word is the shorter one of a pair, or of equal length, or the longer one.
    keyed = keyed.withColumn("size", F.explode(F.array(F.col("length"), F.col("length") - 1))).where(size >= shortest)
    keyed = keyed.withColumn("width", width).withColumn("at", F.explode(F.sequence(F.lit(0), size - 1, F.col("width"))))
    end = F.greatest(F.lit(0), size - at - F.col("width"))
    key = F.xxhash64("size", "at", F.substring("word", F.lit(1), at), F.right("word", end))
    return keyed.select("size", key.alias("key"), "word", "n", "at", "width")


def _matrix(words: pa.Array, lengths: np.ndarray, from_end: bool) -> np.ndarray:
    """One word per row, padded with zeros; its letters from the start or from the end."""
    out = np.zeros((len(lengths), int(lengths.max()) + 1), np.uint8)
    letters = np.frombuffer("".join(words.to_pylist()).encode("latin-1"), np.uint8)
    row = np.repeat(np.arange(len(lengths)), lengths)
    place = np.arange(len(letters)) - np.repeat(np.cumsum(lengths) - lengths, lengths)
    out[row, lengths[row] - 1 - place if from_end else place] = letters
    return out


def _common(a: np.ndarray, b: np.ndarray, shorter: np.ndarray) -> np.ndarray:
    """How many letters two blocks of words have in common, row by row."""
    return np.minimum((a != b).argmax(axis=1) + np.where((a == b).all(axis=1), a.shape[1], 0), shorter)


def near_words(rows: pa.Table) -> pa.RecordBatch:
    """Per row, how many rows with its key hold a near word, and the commonest of them.

    ``rows`` is sorted by ``size``, ``key`` and ``word`` and holds keys whole. A
    pair of words counts under one key only, that of the segment in which they
    first differ.
    """
    key, n, at, width, size = (rows.column(c).to_numpy() for c in ("key", "n", "at", "width", "size"))
    words = rows.column("word").combine_chunks()
    lengths = pc.utf8_length(words).to_numpy().astype(np.int64)
    starts, ends = _matrix(words, lengths, False), _matrix(words, lengths, True)
    near, best = np.zeros(len(key), np.int64), np.full(len(key), -1)
    first, step = np.arange(len(key)), 1
    while True:
        first = first[first + step < len(key)]
        first = first[(key[first] == key[first + step]) & (size[first] == size[first + step])]
        if not len(first):
            break
        second = first + step
        shorter, longer = np.minimum(lengths[first], lengths[second]), np.maximum(lengths[first], lengths[second])
        begin = _common(starts[first], starts[second], shorter)
        both = begin + _common(ends[first], ends[second], shorter)
        here = np.minimum(begin, size[first] - 1) // width[first] * width[first] == at[first]
        found = (shorter == size[first]) & (longer - shorter <= 1) & (both >= longer - 1) & here
        for a, b in ((first[found], second[found]), (second[found], first[found])):
            near[a] += 1
            old = n[best[a]]
            better = (best[a] < 0) | (n[b] > old) | ((n[b] == old) & (b < best[a]))
            best[a[better]] = b[better]
        step += 1
    hit = np.flatnonzero(near)
    arrays = [words.take(pa.array(hit)), pa.array(near[hit]), words.take(pa.array(best[hit])), pa.array(n[best[hit]])]
    return pa.RecordBatch.from_arrays(arrays, names=["word", "n_near", "form", "form_n"])


def _compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Cut the sorted rows between keys into blocks of bounded size, and compare each."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        key = batch.column("key").to_numpy()
        size = batch.column("size").to_numpy().astype(np.int64)
        before = held[-1].column("key")[-1].as_py() if held else key[0]
        new = np.flatnonzero(np.diff(key, prepend=before))
        # Words of one size class make rows of about equal width.
        block = np.cumsum(size + 2) // CELLS + np.ceil(np.log2(size)) * (1 << 32)
        cuts = [int(c) for c in new if c in (new[0], new[-1]) or block[c] != block[c - 1]]
        start = 0
        for cut in cuts:
            held.append(batch.slice(start, cut - start))
            yield near_words(pa.Table.from_batches(held))
            held, start = [], cut
        held.append(batch.slice(start))
    if held:
        yield near_words(pa.Table.from_batches(held))


def _roots(forms: DataFrame) -> DataFrame:
    """``word`` and ``root``: the last word reached by following forms from ``word``.

    Each round doubles the steps taken, and a form is at least twice as common as
    its word, so a few rounds do.
    """
    reached = stored(forms.select("word", F.col("form").alias("root")), "roots")
    while True:
        ahead = reached.select(F.col("word").alias("root"), F.col("root").alias("_next"))
        further = stored(look_up(reached, ahead, "root", "left"), "roots")
        if further.where("_next IS NOT NULL").isEmpty():
            return reached
        reached = further.select("word", F.coalesce("_next", "root").alias("root"))


def spelling_variants(docs: DataFrame, shortest: int = 5, rarest: int = 3, ratio: int = 2) -> DataFrame:
    """Words of all rows of ``docs`` with the commoner word that each is a variant of.

    Only words of at least ``shortest`` letters that occur at least ``rarest``
    times count. Returns ``word``; ``form``, its most frequent near word (the first
    in code-point order if several are), if that is at least ``ratio`` times as
    frequent, else NULL; ``root``, the last word reached by following forms; ``n``,
    how often the word occurs; ``n_near``, its number of near words; ``form_n``.

    ``ratio`` is at least 2. A NULL or empty text has no words, repeated rows count
    each, other columns are ignored, and an empty table gives no rows.
    """
    words = stored(word_counts(docs).where((F.length("word") >= shortest) & (F.col("n") >= rarest)), "words")
    keyed = _keyed(words, shortest).repartition("size", "key").sortWithinPartitions("size", "key", "word")
    found = keyed.mapInArrow(_compare, "word string, n_near long, form string, form_n long")
    best = F.min(F.struct((-F.col("form_n")).alias("less"), "form"))
    near = found.groupBy("word").agg(F.sum("n_near").alias("n_near"), best.alias("best"))
    joined = words.join(near, "word", "left")
    is_form = -F.col("best.less") >= ratio * F.col("n")
    result = stored(
        joined.select(
            "word",
            F.when(is_form, F.col("best.form")).alias("form"),
            "n",
            F.coalesce("n_near", F.lit(0)).alias("n_near"),
            F.when(is_form, -F.col("best.less")).alias("form_n"),
        ),
        "word-forms",
    )
    roots = _roots(result.where("form IS NOT NULL"))
    return result.join(roots, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n"
    )
