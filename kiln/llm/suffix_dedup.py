"""Removal of repeated byte strings with a distributed, sampled suffix array.

Every string of ``LENGTH`` bytes that occurs twice or more is removed wherever it
stands. Sorting all suffixes of a corpus would multiply its size, so only some
are sorted: of the hashes of all runs of ``LEAD`` bytes inside a string, the
smallest (leftmost on ties) marks its anchor. Equal strings have equal anchors
at the same place. Neighbouring strings with the same anchor form a stretch, and
the suffix at each anchor stands for its stretch.

1. Suffixes are range-partitioned by their leading bytes and then by their
   stretch, with splitters that Spark samples, so that even a stretch with a
   third of all rows is spread over tasks. Each task reads its suffixes in order.
   Equal neighbouring stretches are repeated as a whole. Different stretches
   with the same leading bytes can share some strings and go on, as do those at
   the edges of a task, whose neighbours another task has read.
2. For stretches that go on, all their suffixes are sorted inside buckets by
   multikey quicksort with eight-byte characters. Equal neighbours are repeated.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kiln.llm.blocks import meet_in_blocks, smaller_side
from kiln.llm.shingles import mix
from kiln.llm.tables import read_table, text_blocks, text_bytes
from kiln.session import checkpoint_dir

LENGTH = 200
LEAD = 32
BUCKET_STRETCHES = 2000  # about 300 KB of text and 200,000 suffixes
MAX_BROADCAST_ROWS = 1_000_000
_NO_ID = -(2**63)

_BASE = np.uint64(0x9E3779B97F4A7C15)
_BYTE_VALUES = mix(np.arange(1, 257, dtype=np.uint64) * _BASE)
_PLACE_BITS = np.uint64(31)
_STRETCH = "lead long, stretch long, row long, text_crc long, start long, strings long"


@lru_cache(maxsize=1)
def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of an odd base modulo 2**64, and of its inverse."""
    inverse = np.uint64(pow(int(_BASE), -1, 2**64))
    one = np.ones(1, np.uint64)
    return tuple(np.concatenate([one, np.cumprod(np.full(size, b))]) for b in (_BASE, inverse))


class RunHashes:
    """Hashes of any run of bytes in constant time, from one pass over the bytes."""

    def __init__(self, data: np.ndarray):
        powers, self.inverse = _powers(1 << int(len(data)).bit_length())
        self.sums = np.concatenate(
            [np.zeros(1, np.uint64), np.cumsum(_BYTE_VALUES[data] * powers[: len(data)], dtype=np.uint64)]
        )

    def between(self, start: np.ndarray | slice, end: np.ndarray | slice) -> np.ndarray:
        return mix((self.sums[end] - self.sums[start]) * self.inverse[start])


def _sliding_smallest(values: np.ndarray, width: int) -> np.ndarray:
    """Smallest value of every ``width`` neighbours, from minima to both sides of fixed cuts."""
    rows = -(-len(values) // width)
    padded = np.full(rows * width, ~np.uint64(0))
    padded[: len(values)] = values
    grid = padded.reshape(rows, width)
    after = np.minimum.accumulate(grid[:, ::-1], axis=1)[:, ::-1].reshape(-1)
    before = np.minimum.accumulate(grid, axis=1).reshape(-1)
    count = len(values) - width + 1
    return np.minimum(after[:count], before[width - 1 : width - 1 + count])


def stretches(data: np.ndarray, offsets: np.ndarray, length: int) -> np.ndarray:
    """Rows ``(lead, stretch, text, start, strings)`` for joined texts.

    ``strings`` neighbouring strings of ``length`` bytes from ``start`` on have
    the same anchor; ``lead`` and ``stretch`` are hashes of its leading bytes and
    of all bytes of the stretch.
    """
    if len(data) < length:
        return np.zeros((0, 5), np.int64)
    lead = min(LEAD, length)
    runs = RunHashes(data)
    count = len(data) - lead + 1
    hashes = runs.between(slice(0, count), slice(lead, lead + count))
    place = np.arange(count, dtype=np.uint64)
    ranked = (hashes >> _PLACE_BITS << _PLACE_BITS) | place
    anchor = (_sliding_smallest(ranked, length - lead + 1) & ((np.uint64(1) << _PLACE_BITS) - np.uint64(1))).view(np.int64)
    text = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))[: len(anchor)]
    inside = np.flatnonzero(np.arange(len(anchor)) + length <= offsets[1:][text])
    anchor, text = anchor[inside], text[inside]
    new = np.flatnonzero((np.diff(anchor, prepend=-1) != 0) | (np.diff(text, prepend=-1) != 0))
    start, strings = inside[new], np.diff(new, append=len(inside))
    whole = runs.between(start, start + strings + length - 1) + mix(strings.view(np.uint64))
    return np.stack(
        [hashes[anchor[new]].view(np.int64), whole.view(np.int64), text[new], start - offsets[text[new]], strings],
        axis=1,
    )


def _stretch_rows(length: int):
    names = ["lead", "stretch", "row", "text_crc", "start", "strings"]

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in text_blocks(batches):
            lead, stretch, text, start, strings = stretches(*text_bytes(block.column("text")), length).T
            row, crc = (block.column(c).to_numpy()[text] for c in ("row", "text_crc"))
            columns = [lead, stretch, row, crc, start, strings]
            yield pa.RecordBatch.from_arrays([pa.array(np.ascontiguousarray(c)) for c in columns], names=names)

    return rows


def _compare_neighbours(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Find repeated stretches among sorted rows, and those that need a closer look.

    Adds ``copies``: 0 for a row whose stretch is repeated; otherwise the row
    stands for its stretch, of which this task has seen so many copies, and goes
    on. Only one row is kept from batch to batch.
    """

    def out(rows: np.ndarray, copies: np.ndarray) -> pa.RecordBatch:
        columns = [*rows.T, copies]
        return pa.RecordBatch.from_arrays(
            [pa.array(np.ascontiguousarray(c, np.int64)) for c in columns],
            names=["lead", "stretch", "row", "text_crc", "start", "strings", "copies"],
        )

    kept, seen = np.zeros((0, 6), np.int64), np.zeros(0, np.int64)  # the last stretch so far
    first_lead = lead_before = None
    for batch in batches:
        if batch.num_rows == 0:
            continue
        rows = np.stack([c.to_numpy() for c in batch.columns], axis=1)
        first_lead = rows[0, 0] if first_lead is None else first_lead
        new = np.flatnonzero((np.diff(rows[:, :2], axis=0, prepend=~rows[:1, :2]) != 0).any(axis=1))
        counts = np.diff(new, append=len(rows))
        repeated = np.repeat(counts > 1, counts)
        if len(kept) and (kept[0, :2] == rows[0, :2]).all():
            repeated[: counts[0]] = True
            if seen[0] == 1:
                yield out(kept, np.zeros(1))
            counts[0] += seen[0]
            ones = np.concatenate([kept, rows[new[1:]]])
        else:
            ones, counts = np.concatenate([kept, rows[new]]), np.concatenate([seen, counts])
        yield out(rows[repeated], np.zeros(repeated.sum()))
        leads = ones[:, 0]
        goes_on = leads == first_lead
        alike = leads[1:] == leads[:-1]
        goes_on[1:] |= alike
        goes_on[:-1] |= alike
        goes_on[0] |= leads[0] == lead_before if lead_before is not None else False
        yield out(ones[:-1][goes_on[:-1]], counts[:-1][goes_on[:-1]])
        lead_before = leads[-2] if len(leads) > 1 else lead_before
        kept, seen = ones[-1:], counts[-1:]
    yield out(kept, seen)


def repeated_strings(data: np.ndarray, starts: np.ndarray, length: int) -> np.ndarray:
    """Whether the ``length`` bytes from each start on are equal to those from another start.

    Multikey quicksort with eight-byte characters: suffixes are sorted by one
    character at a time, inside groups that are equal so far. A suffix alone in
    its group is unique and leaves.
    """
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    characters = np.ndarray((len(data) + 1,), ">u8", padded, strides=(1,))
    left, group = np.arange(len(starts)), np.zeros(len(starts), np.int64)
    places = [*range(0, length - 7, 8), *([max(length - 8, 0)] if length % 8 else [])]
    for place in places:
        key = characters[starts[left] + place].astype(np.uint64)
        if length < 8:
            key >>= np.uint64(8 * (8 - length))
        order = np.lexsort((key, group))
        key, group, left = key[order], group[order], left[order]
        new = (np.diff(key, prepend=~key[:1]) != 0) | (np.diff(group, prepend=-1) != 0)
        number = np.cumsum(new) - 1
        several = np.bincount(number)[number] > 1 if len(number) else new
        left, group = left[several], number[several]
    found = np.zeros(len(starts), bool)
    found[left] = True
    return found


def _stretch_texts(length: int):
    """Cut the bytes of the stretches listed in ``wanted`` out of their texts."""
    names = ["lead", "row", "text_crc", "start", "copies", "parts", "part", "bytes"]

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in text_blocks(batches):
            out = []
            for row, crc, text, wanted in zip(*(block.column(c).to_pylist() for c in ("row", "text_crc", "text", "wanted"))):
                data = text.encode()
                for w in wanted:
                    part = data[w["start"] : w["start"] + w["strings"] + length - 1]
                    out.append((w["lead"], row, crc, w["start"], w["copies"], w["parts"], w["part"], part))
            if out:
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*out)], names=names)

    return rows


def _sort_bucket(length: int):
    schema = pa.schema([(c, pa.int64()) for c in ("row", "text_crc", "start", "end")])

    def sort(bucket: pa.Table) -> pa.Table:
        texts = bucket.column("bytes").to_pylist()
        sizes = np.array([len(t) for t in texts])
        strings = sizes - length + 1
        owner = np.repeat(np.arange(len(texts)), strings)
        within = np.arange(len(owner)) - np.repeat(np.cumsum(strings) - strings, strings)
        starts = (np.cumsum(sizes) - sizes)[owner] + within
        found = repeated_strings(np.frombuffer(b"".join(texts), np.uint8), starts, length)
        found &= bucket.column("copies").to_numpy()[owner] == 1  # the others are removed already
        hit, place = owner[found], within[found]
        first = np.flatnonzero((np.diff(hit, prepend=-1) != 0) | (np.diff(place, prepend=-2) != 1))
        last = np.append(first[1:], len(hit)) - 1 if len(first) else first
        row, crc, start = (bucket.column(c).to_numpy()[hit[first]] for c in ("row", "text_crc", "start"))
        columns = [row, crc, start + place[first], start + place[last] + length]
        return pa.Table.from_arrays([pa.array(c.astype(np.int64)) for c in columns], schema=schema)

    return sort


def _with_rows(docs: DataFrame, per_row: DataFrame, rows: int, how: str) -> DataFrame:
    """Join a table with one row per text to the texts, which stay in place if it is small."""
    return docs.join(smaller_side(per_row, rows, MAX_BROADCAST_ROWS), ["row", "text_crc"], how)


def repeated_spans(keyed: DataFrame, length: int) -> DataFrame:
    """Spans ``(row, text_crc, start, end)``, in bytes, made of strings that occur elsewhere too."""
    compared = (
        keyed.mapInArrow(_stretch_rows(length), _STRETCH)
        .repartitionByRange("lead", "stretch", "row", "start")
        .sortWithinPartitions("lead", "stretch")
        .mapInArrow(_compare_neighbours, f"{_STRETCH}, copies long")
        .checkpoint()
    )
    whole = compared.where("copies = 0").select(
        "row", "text_crc", "start", (F.col("start") + F.col("strings") + length - 1).alias("end")
    )
    open_ = compared.where("copies > 0")
    n_open = open_.count()
    crowded = open_.groupBy("lead").count().where(F.col("count") > BUCKET_STRETCHES)
    parts = F.ceil(F.coalesce("count", F.lit(1)) / BUCKET_STRETCHES).cast("int")
    wanted = (
        open_.join(crowded, "lead", "left")
        .withColumn("parts", parts)
        .withColumn("part", F.pmod(F.xxhash64("row", "start"), F.col("parts")).cast("int"))
        .groupBy("row", "text_crc")
        .agg(F.collect_list(F.struct("lead", "start", "strings", "copies", "parts", "part")).alias("wanted"))
    )
    texts = _with_rows(keyed, wanted, n_open, "inner").mapInArrow(
        _stretch_texts(length),
        "lead long, row long, text_crc long, start long, copies long, parts long, part long, bytes binary",
    )
    partial = (
        meet_in_blocks(texts, "lead", max(1, n_open // BUCKET_STRETCHES))
        .groupBy("bin", "i", "j")
        .applyInArrow(_sort_bucket(length), "row long, text_crc long, start long, end long")
    )
    return whole.unionAll(partial)


def _cut_texts():
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in text_blocks(batches):
            out = []
            for text, spans in zip(block.column("text").to_pylist(), block.column("spans").to_pylist()):
                data = (text or "").encode()
                merged: list[list[int]] = []
                for s in sorted(spans or [], key=lambda s: s["start"]):
                    if merged and s["start"] <= merged[-1][1]:
                        merged[-1][1] = max(merged[-1][1], s["end"])
                    else:
                        merged.append([s["start"], s["end"]])
                edges = [0, *(e for m in merged for e in m), len(data)]
                kept = b"".join(data[a:b] for a, b in zip(edges[::2], edges[1::2]))
                out.append((len(data), kept, [{"start": a, "end": b} for a, b in merged]))
            sizes, kept, removed = zip(*out)
            spans_type = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))
            yield pa.RecordBatch.from_arrays(
                [block.column("doc_id"), pa.array(sizes, pa.int64()), pa.array(kept, pa.binary()), pa.array(removed, spans_type)],
                names=["doc_id", "n_bytes", "kept", "removed"],
            )

    return cut


def remove_repeated_strings(docs: DataFrame, length: int = LENGTH) -> DataFrame:
    """Remove every byte of ``docs`` that lies in a repeated string of ``length`` bytes.

    Strings are judged on the texts as they come: all their occurrences go, in
    other documents and in the same one, overlapping ones included.

    One row per input row: ``doc_id``, ``n_bytes`` (before), ``kept`` (the
    remaining bytes; a cut may fall inside a character) and ``removed`` (maximal
    spans ``start``, ``end`` in bytes). A NULL text is empty. Texts shorter than
    ``length`` stay whole. Repeated rows are copies of each other. Other columns
    are ignored; an empty table gives no rows.
    """
    checkpoint_dir(docs.sparkSession)
    keyed = docs.select(
        F.col("doc_id").cast("long"),
        F.coalesce(F.col("doc_id").cast("long"), F.lit(_NO_ID)).alias("row"),
        F.coalesce(F.crc32("text"), F.lit(0)).alias("text_crc"),
        "text",
    )
    spans = repeated_spans(keyed.where(F.octet_length("text") >= length).drop("doc_id"), length).checkpoint()
    per_row = spans.groupBy("row", "text_crc").agg(F.collect_list(F.struct("start", "end")).alias("spans"))
    found = _with_rows(keyed, per_row, spans.count(), "left")
    return found.select("doc_id", "text", "spans").mapInArrow(
        _cut_texts(), "doc_id long, n_bytes long, kept binary, removed array<struct<start:long,end:long>>"
    )


def without_repeated_strings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What is left of every corpus document without strings of 200 bytes that occur twice."""
    cut = remove_repeated_strings(read_table(spark, tables_dir, "documents"))
    return cut.select(
        "doc_id",
        "n_bytes",
        (F.col("n_bytes") - F.octet_length("kept")).alias("n_removed"),
        F.size("removed").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )
