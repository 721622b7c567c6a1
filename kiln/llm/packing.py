"""Packing tokenised documents into fixed-length training windows.

Every task packs the documents it reads, online and without a shuffle. A
document is tokenised, closed with a separator id and cut into full windows;
its remainder is placed by the sum-of-squares rule: of all fill levels at which
it fits (an empty window included), take the one that leaves the smallest sum
of squared counts of partially filled windows per level. The counts live in an
array indexed by fill level. Keeping those counts even keeps gaps of every size
open, so windows fill up exactly and few stay partial.

When too many windows are partial, and at the end of a task, the partial ones
are laid end to end and cut again at window boundaries. That bounds a task's
memory for every distribution of lengths (also where no two documents fit in a
window together) and leaves one padded window per task.
"""

from __future__ import annotations

import os
from collections import defaultdict
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kiln.llm.tables import read_table, text_blocks

WINDOW_TOKENS = 1024
SEPARATOR_ID = 0
MAX_PARTIAL_WINDOWS = 512

# The split rule of byte-level BPE vocabularies of this family, written with
# possessive quantifiers: same pieces, no backtracking over long runs.
SPLIT_PATTERN = (
    r"'(?:[sdmt]|ll|ve|re)| ?\p{L}++| ?\p{N}++| ?[^\s\p{L}\p{N}]++|\s++$|\s+(?!\S)|\s"
)

PIECE_SCHEMA = (
    "doc_id long, start long, length long, ids binary, doc_tokens long, sequence_id long, offset long"
)
_PIECES = pa.schema(
    [
        ("doc_id", pa.int64()),
        ("start", pa.int64()),
        ("length", pa.int64()),
        ("ids", pa.binary()),
        ("doc_tokens", pa.int64()),
        ("sequence_id", pa.int64()),
        ("offset", pa.int64()),
    ]
)


class TextEncoder:
    """Token ids of a byte-level BPE tokenizer file, computed by the faster of two libraries.

    ``tokenizers`` defines the ids. The same vocabulary runs several times
    faster as tiktoken ranks, so plain texts take that way; texts that spell
    out a special token go to ``tokenizers`` itself.
    """

    def __init__(self, tokenizer_file: str):
        import tiktoken
        from tokenizers import Tokenizer

        self.reference = Tokenizer.from_file(tokenizer_file)
        self.special = [t.content for t in self.reference.get_added_tokens_decoder().values()]
        to_byte = _byte_of_symbol()
        ranks = {
            bytes(to_byte[c] for c in token): i
            for token, i in self.reference.get_vocab(with_added_tokens=False).items()
            if token not in self.special
        }
        self.fast = tiktoken.Encoding(
            tokenizer_file, pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
        )

    def encode(self, text: str) -> list[int]:
        if any(s in text for s in self.special):
            return self.reference.encode(text, add_special_tokens=False).ids
        return self.fast.encode_ordinary(text)


def _byte_of_symbol() -> dict[str, int]:
    """Byte-level BPE files write printable bytes as themselves and the others from U+0100 on."""
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(0x100 + n): b for n, b in enumerate(others)}


@lru_cache(maxsize=2)
def _encoder(tokenizer_file: str) -> TextEncoder:
    return TextEncoder(tokenizer_file)


class SumOfSquaresPacker:
    """Online packing of pieces of at most ``window`` tokens into windows.

    A piece is ``(doc_id, start, ids, doc_tokens)``. Finished windows are
    returned as lists of pieces; partial ones wait in ``open``, by fill level.
    """

    def __init__(self, window: int, max_partial: int = MAX_PARTIAL_WINDOWS):
        self.window, self.max_partial = window, max_partial
        self.counts = np.zeros(window + 1, np.int64)  # partial windows per fill level
        self.open: dict[int, list[list]] = defaultdict(list)

    def _level_for(self, size: int) -> int:
        """Fill level that leaves the smallest sum of squared counts; fuller on ties."""
        levels = np.arange(self.window - size + 1)
        change = 2 * self.counts[size:] + 1  # one more window at the new level
        change[-1] = 0  # a full window is closed, not counted
        change[1:] += 1 - 2 * self.counts[1 : self.window - size + 1]  # one fewer at the old level
        usable = self.counts[: self.window - size + 1] > 0
        usable[0] = True
        levels, change = levels[usable], change[usable]
        return int(levels[len(change) - 1 - np.argmin(change[::-1])])

    def add(self, piece: tuple) -> list[list]:
        size = len(piece[2])
        if size == self.window:
            return [[piece]]
        level = self._level_for(size)
        pieces = self.open[level].pop() if level else []
        self.counts[level] -= bool(level)
        pieces.append(piece)
        if level + size == self.window:
            return [pieces]
        self.open[level + size].append(pieces)
        self.counts[level + size] += 1
        return self.join_partial() if self.counts.sum() > self.max_partial else []

    def join_partial(self) -> list[list]:
        """Lay the partial windows end to end, cut at window boundaries, return the full ones."""
        pieces = [p for level in sorted(self.open, reverse=True) for w in self.open[level] for p in w]
        self.open.clear()
        self.counts[:] = 0
        full, current, fill = [], [], 0
        for doc_id, start, ids, doc_tokens in pieces:
            while len(ids):
                part, ids = ids[: self.window - fill], ids[self.window - fill :]
                current.append((doc_id, start, part, doc_tokens))
                start, fill = start + len(part), fill + len(part)
                if fill == self.window:
                    full.append(current)
                    current, fill = [], 0
        if current:
            self.open[fill].append(current)
            self.counts[fill] = 1
        return full

    def finish(self) -> list[list]:
        """The remaining windows; at most one of them is partial."""
        full = self.join_partial()
        return full + [w for windows in self.open.values() for w in windows]


def _piece_rows(windows: list[list], first_id: int) -> pa.RecordBatch:
    rows = []
    for n, pieces in enumerate(windows):
        offset = 0
        for doc_id, start, ids, doc_tokens in pieces:
            rows.append((doc_id, start, len(ids), ids.tobytes(), doc_tokens, first_id + n, offset))
            offset += len(ids)
    columns = zip(*rows) if rows else [[]] * len(_PIECES)
    return pa.RecordBatch.from_arrays(
        [pa.array(c, f.type) for c, f in zip(columns, _PIECES)], schema=_PIECES
    )


def pack_documents(
    docs: DataFrame,
    tokenizer_file: str,
    window: int = WINDOW_TOKENS,
    separator_id: int = SEPARATOR_ID,
) -> DataFrame:
    """Pack the texts of ``docs`` (``doc_id``, ``text``) into windows of ``window`` tokens.

    One row per piece: ``doc_id``, ``start`` (the document's tokens before the
    piece), ``length``, ``ids`` (the piece's token ids as little-endian unsigned
    32-bit numbers), ``doc_tokens`` (with the separator), ``sequence_id`` and
    ``offset`` in that window. Each token lies in exactly one piece.

    A NULL or empty text is a document of its separator only. Repeated rows are
    packed as often as they come. A NULL ``doc_id`` stays NULL. Other columns
    are ignored. An empty table gives no rows.
    """

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoder(tokenizer_file)
        packer = SumOfSquaresPacker(window)
        next_id = TaskContext.get().partitionId() << 40
        for block in text_blocks(batches):
            done = []
            for doc_id, text in zip(block.column("doc_id").to_pylist(), block.column("text").to_pylist()):
                ids = np.array([*encoder.encode(text or ""), separator_id], np.dtype("<u4"))
                for start in range(0, len(ids), window):
                    done += packer.add((doc_id, start, ids[start : start + window], len(ids)))
            yield _piece_rows(done, next_id)
            next_id += len(done)
        yield _piece_rows(packer.finish(), next_id)

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(pack, PIECE_SCHEMA)


def packed_pieces(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Where each piece of each document of the corpus lies, with a checksum of its ids."""
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    pieces = pack_documents(read_table(spark, tables_dir, "documents"), f"{folder}/byte_bpe_50k.json")
    return pieces.select(
        "doc_id",
        "start",
        "length",
        F.crc32("ids").alias("ids_crc32"),
        "doc_tokens",
        "sequence_id",
        "offset",
    )
