"""Reading the corpus tables and passing their texts to numpy."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kiln.session import fresh_folder

# Texts are handed to numpy in blocks of about this many bytes, so that the
# working arrays of one task stay small whatever the batch size. A longer text
# makes a block of its own.
BLOCK_BYTES = 1_000_000


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """One Parquet table of ``tables_dir``."""
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def stored(df: DataFrame, label: str) -> DataFrame:
    """``df`` written to a new folder of shared storage and read back.

    What is read several times is thus computed once, and a lost executor doesn't
    lose it.
    """
    path = fresh_folder(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all texts joined, and their ``n + 1`` offsets.

    A NULL text counts as empty.
    """
    column = pc.fill_null(column.cast(pa.large_string()), "")
    offsets = np.frombuffer(column.buffers()[1], np.int64, len(column) + 1, column.offset * 8)
    data = column.buffers()[2]
    joined = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    return joined[offsets[0] : offsets[-1]], offsets - offsets[0]


def text_blocks(
    batches: Iterator[pa.RecordBatch], column: str = "text", block_bytes: int = BLOCK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Cut Arrow batches so that the texts of one block hold about ``block_bytes``."""
    for batch in batches:
        if batch.num_rows == 0:
            continue
        sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
        block = np.cumsum(sizes.astype(np.int64)) // block_bytes
        starts = np.flatnonzero(np.diff(block, prepend=-1))
        for start, end in zip(starts, [*starts[1:], batch.num_rows]):
            yield batch.slice(int(start), int(end - start))


def rows_with_ids(docs: DataFrame, ids: DataFrame, column: str, max_broadcast: int = 1_000_000) -> DataFrame:
    """Rows of ``docs`` whose ``column`` is in ``ids`` (distinct values of one long column).

    The ids are counted first. Up to ``max_broadcast`` (8 MB) they are broadcast
    and the texts stay where they are; more ids are joined by a shuffle.
    """
    few = ids.count() <= max_broadcast
    return docs.join(F.broadcast(ids) if few else ids, column, "left_semi")


def match_rows(docs: DataFrame, rows: DataFrame, how: str, max_broadcast: int = 1_000_000) -> DataFrame:
    """Rows of ``docs`` that are (``how`` = ``left_semi``) or aren't (``left_anti``) listed in ``rows``.

    ``rows`` is a stored table of ``doc_id`` and ``text_hash`` (``xxhash64`` of
    the text). It is counted and broadcast if small, else joined by a shuffle.
    All columns of ``docs`` stay, whatever their names.
    """
    few = rows.count() <= max_broadcast
    same = F.col("docs.doc_id").eqNullSafe(F.col("listed.doc_id")) & (
        F.xxhash64("docs.text") == F.col("listed.text_hash")
    )
    listed = (F.broadcast(rows) if few else rows).alias("listed")
    return docs.alias("docs").join(listed, same, how).select("docs.*")
