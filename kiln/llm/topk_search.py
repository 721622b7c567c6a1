"""Exact top-k inner-product search by columnar branch and bound.

Candidates lie in vertical layout: one row per dimension, one column per
candidate. Scores accumulate one block of dimensions at a time. After each
block, a candidate's final score can differ from its partial score by at most
the product of what is left of both vectors' lengths (Cauchy-Schwarz on the
remaining dimensions). Candidates whose best possible score is below the k-th
best guaranteed score are removed, and the survivors' columns are compacted
before the next block. What is left at the end has exact integer scores.

Queries and candidates are packed into blocks of bounded size by Spark, and every
block of queries meets every block of candidates inside one plan, whatever their
numbers. A task keeps the ``k`` best of each query that it has met, and these are
then merged per query.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kiln.llm.blocks import meet_queries
from kiln.llm.tables import read_table, stored

QUERY_COMPONENTS = 131_072  # of the queries in one block: 1 MB
CANDIDATE_BLOCK = 4096
DIMENSION_BLOCK = 16
HELD_RESULTS = 1_000_000  # results that a task keeps before it passes them on
_FOUND = "query_id long, vec_id long, score long"


def _matrix(column: pa.Array, dims: int) -> np.ndarray:
    """Vectors as rows; shorter ones are padded with 0, longer ones end at ``dims``."""
    lengths = column.value_lengths().to_numpy(zero_copy_only=False).astype(np.int64)
    values = column.flatten().to_numpy(zero_copy_only=False).astype(np.int64)
    out = np.zeros((len(lengths), dims), np.int64)
    row = np.repeat(np.arange(len(lengths)), lengths)
    place = np.arange(len(values)) - np.repeat(np.cumsum(lengths) - lengths, lengths)
    inside = place < dims
    out[row[inside], place[inside]] = values[inside]
    return out


def _remaining_mass(vectors: np.ndarray, block: int) -> np.ndarray:
    """Length of each row's part from each block boundary on; one column per boundary."""
    squares = vectors.astype(np.float64) ** 2
    starts = np.arange(0, vectors.shape[1], block)
    per_block = np.add.reduceat(squares, starts, axis=1) if len(starts) else squares
    left = np.cumsum(per_block[:, ::-1], axis=1)[:, ::-1]
    return np.sqrt(np.hstack([left, np.zeros((len(vectors), 1))]))


def best_in_block(
    query: np.ndarray,
    query_mass: np.ndarray,
    columns: np.ndarray,
    mass: np.ndarray,
    allowed: np.ndarray,
    k: int,
    floor: float = -np.inf,
    block: int = DIMENSION_BLOCK,
) -> tuple[np.ndarray, np.ndarray]:
    """Candidates that can be among the ``k`` best of one query, with exact scores.

    ``columns`` is (dimensions, candidates), ``mass`` (boundaries, candidates).
    ``allowed`` holds the candidate positions to look at; ``floor`` is a score
    that ``k`` other candidates already reach. All ties at the k-th score stay.
    """
    alive = allowed
    partial = np.zeros(len(alive), np.int64)
    for step, start in enumerate(range(0, len(query), block)):
        part = query[start : start + block]
        partial = partial + part @ columns[start : start + block, alive]
        left = query_mass[step + 1] * mass[step + 1, alive]
        left = left * (1 + 1e-9) + 1e-6  # rounding of the bound must not lose a candidate
        threshold = floor
        if len(alive) > k:
            threshold = max(threshold, np.partition(partial - left, len(alive) - k)[len(alive) - k])
        keep = partial + left >= threshold
        if not keep.all():
            alive, partial = alive[keep], partial[keep]
    return alive, partial


def _candidate_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pack vectors into rows of up to ``CANDIDATE_BLOCK``: their ids, and one matrix by dimension."""
    for batch in batches:
        for start in range(0, batch.num_rows, CANDIDATE_BLOCK):
            part = batch.slice(start, CANDIDATE_BLOCK)
            vectors = part.column("vector")
            dims = int(vectors.value_lengths().to_numpy(zero_copy_only=False).max())
            ids = part.column("vec_id").to_numpy(zero_copy_only=False)
            yield pa.RecordBatch.from_arrays(
                [pa.array([ids.tobytes()], pa.binary()), pa.array([_matrix(vectors, dims).T.tobytes()], pa.binary())],
                names=["ids", "columns"],
            )


def _unpack_queries(packed: pa.StructArray) -> tuple[np.ndarray, np.ndarray]:
    """Ids and vectors of one block of queries."""
    vectors = packed.field("vector")
    dims = int(vectors.value_lengths().to_numpy(zero_copy_only=False).max())
    return packed.field("vec_id").to_numpy(zero_copy_only=False), _matrix(vectors, dims)


def _search_tasks(k: int):
    none = np.zeros(0, np.int64)

    def passed_on(best: dict[int, tuple[np.ndarray, np.ndarray]]) -> pa.RecordBatch:
        counts = [len(i) for i, _ in best.values()]
        return pa.RecordBatch.from_arrays(
            [
                pa.array(np.repeat(np.array(list(best), np.int64), counts)),
                pa.array(np.concatenate([none, *[i for i, _ in best.values()]])),
                pa.array(np.concatenate([none, *[s for _, s in best.values()]])),
            ],
            names=["query_id", "vec_id", "score"],
        )

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best: dict[int, tuple[np.ndarray, np.ndarray]] = {}
        known, query_ids, queries = None, none, none
        for batch in batches:
            for row in range(batch.num_rows):
                if (block := batch.column("block")[row].as_py()) != known:
                    known = block
                    query_ids, queries = _unpack_queries(batch.column("queries")[row].values)
                ids = np.frombuffer(batch.column("ids")[row].as_buffer(), np.int64)
                columns = np.frombuffer(batch.column("columns")[row].as_buffer(), np.int64).reshape(-1, len(ids))
                dims = min(len(columns), queries.shape[1])
                columns, vectors = columns[:dims], queries[:, :dims]
                mass = np.ascontiguousarray(_remaining_mass(columns.T, DIMENSION_BLOCK).T)
                query_mass = _remaining_mass(vectors, DIMENSION_BLOCK)
                everyone = np.arange(len(ids))
                for q, query_id in enumerate(query_ids.tolist()):
                    old_ids, old_scores = best.get(query_id, (none, none))
                    floor = old_scores[-1] if len(old_scores) == k else -np.inf
                    allowed = everyone[ids != query_id]
                    found, scores = best_in_block(vectors[q], query_mass[q], columns, mass, allowed, k, floor)
                    if len(found):
                        all_ids = np.concatenate([old_ids, ids[found]])
                        all_scores = np.concatenate([old_scores, scores])
                        order = np.lexsort((all_ids, -all_scores))[:k]
                        best[query_id] = all_ids[order], all_scores[order]
                if len(best) * k > HELD_RESULTS:
                    yield passed_on(best)
                    best = {}
        yield passed_on(best)

    return search


def top_k_search(vectors: DataFrame, is_query: Column, k: int = 10) -> DataFrame:
    """The ``k`` best other rows of ``vectors`` for each row where ``is_query`` holds.

    ``vectors`` has ``vec_id`` (long) and ``vector`` (array of whole numbers
    whose inner products fit a long). Returns ``query_id``, ``rank`` from 1,
    ``vec_id`` and ``score``; ties go to the smaller ``vec_id``.

    Rows with a NULL id or vector, or a NULL in the vector, take no part.
    Vectors of different lengths are compared on the dimensions they share. A
    row whose id equals the query's is not its candidate. An id that comes
    several times is one query (the vector first in array order) and as many
    candidates. Other columns are ignored; an empty table gives no rows.
    """
    rows = vectors.select(F.col("vec_id").cast("long"), F.col("vector").cast("array<long>")).where(
        F.col("vec_id").isNotNull()
        & F.col("vector").isNotNull()
        & ~F.exists("vector", lambda x: x.isNull())
    )
    queries = (
        vectors.where(is_query)
        .select(F.col("vec_id").cast("long"), F.col("vector").cast("array<long>"))
        .where(F.col("vec_id").isNotNull() & ~F.exists("vector", lambda x: x.isNull()))
        .groupBy("vec_id")
        .agg(F.min("vector").alias("vector"))
    )
    queries = stored(queries, "vector-queries")
    components = queries.agg(F.coalesce(F.sum(F.size("vector") + 1), F.lit(0))).first()[0]
    blocks = max(1, -(-components // QUERY_COMPONENTS))
    packed = queries.groupBy(F.pmod(F.xxhash64("vec_id"), F.lit(blocks)).cast("int").alias("block")).agg(
        F.collect_list(F.struct("vec_id", "vector")).alias("queries")
    )
    candidates = rows.mapInArrow(_candidate_blocks, "ids binary, columns binary")
    found = meet_queries(candidates, packed, blocks, 8 * components).mapInArrow(_search_tasks(k), _FOUND)
    # Two steps, so that no task gets the results of all tasks for a query.
    for share in (F.pmod(F.xxhash64("vec_id"), F.lit(64)), F.lit(0)):
        order = Window.partitionBy("query_id", share).orderBy(F.desc("score"), "vec_id")
        found = found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    return found.select("query_id", "rank", "vec_id", "score")


def nearest_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ten best inner-product matches of every hundredth embedding among all others.

    Components are scaled by 1024 and rounded down to whole numbers, so scores
    are exact. Vectors that are NULL or hold a NULL, NaN or infinite component
    take no part.
    """
    finite = ~F.exists(
        "embedding", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == F.lit(float("inf")))
    )
    scaled = F.transform("embedding", lambda x: F.floor(x.cast("double") * 1024))
    vectors = (
        read_table(spark, tables_dir, "embeddings")
        .where(F.col("embedding").isNotNull() & finite)
        .select("vec_id", scaled.alias("vector"))
    )
    return top_k_search(vectors, F.col("vec_id") % 100 == 0)
