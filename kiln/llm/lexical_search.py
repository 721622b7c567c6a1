"""Exact ranked search for the documents that match a text's words best.

A document is a vector of impacts: how much each of its terms counts, given how
often it occurs and how long the document is. A query is a vector of term weights,
higher for rarer terms. The score is their inner product, in whole numbers.

``build_index`` stores the impact data of all documents in blocks, each term once
per block with the documents that hold it. ``search`` goes through the blocks in
parallel. In a block, the impact vectors are ordered by length and cut into
buckets. A query skips all buckets whose longest vector can't reach its k-th best
score so far (Cauchy-Schwarz). Inside a bucket, the query's heaviest terms are
summed first; a document stays only if that sum and a bound on all other terms can
still reach that score. Survivors are scored exactly.

Terms are compared by 64-bit hashes.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kiln.llm.blocks import meet_queries, smaller_side
from kiln.llm.tables import read_table, stored, text_blocks
from kiln.llm.term_hashes import term_hashes

BLOCK_BYTES = 4_000_000  # text per block of the index
BUCKET_CELLS = 1 << 20  # terms x documents of a bucket
BUCKET = 256  # documents of a bucket, at most
FIRST_TERMS = 4  # terms summed before the bound is tested
QUERY_TERMS = 50_000  # terms of all queries in one block of queries, about
HELD_RESULTS = 1 << 20  # results that a task keeps before it passes them on
MAX_BROADCAST_TERMS = 1_000_000

_INDEX = (
    "n_documents long, n_terms long, terms array<long>, frequency array<int>, "
    "places binary, counts binary, ids binary, lengths binary"
)
_FOUND = "query_id long, doc_id long, score long"


def _index_block(block: pa.RecordBatch) -> pa.RecordBatch:
    """Terms in order, and for each the places of its documents and its count there."""
    terms, of = term_hashes(block.column("text"))
    lengths = np.bincount(of, minlength=block.num_rows)
    order = np.argsort(terms, kind="stable")
    terms, of = terms[order], of[order]
    new_term = np.diff(terms, prepend=terms[:1] - 1) != 0
    first = np.flatnonzero(new_term | (np.diff(of, prepend=-1) != 0))
    starts = np.flatnonzero(new_term[first])
    arrays = [
        pa.array([int((lengths > 0).sum())], pa.int64()),
        pa.array([int(lengths.sum())], pa.int64()),
        pa.array([terms[first][starts]], pa.list_(pa.int64())),
        pa.array([np.diff(starts, append=len(first)).astype(np.int32)], pa.list_(pa.int32())),
        *[
            pa.array([x.tobytes()], pa.binary())
            for x in (
                of[first].astype(np.int32),
                np.diff(first, append=len(terms)).astype(np.int32),
                block.column("doc_id").to_numpy(zero_copy_only=False).astype(np.int64),
                lengths.astype(np.int64),
            )
        ],
    ]
    names = ["n_documents", "n_terms", "terms", "frequency", "places", "counts", "ids", "lengths"]
    return pa.RecordBatch.from_arrays(arrays, names=names)


def build_index(docs: DataFrame) -> DataFrame:
    """Store the terms of all rows of ``docs`` (``doc_id`` long, ``text``) for ``search``.

    Rows without an id take no part; an id that comes several times stands for as
    many documents. A NULL text has no terms. Other columns are ignored.
    """

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in text_blocks(batches, block_bytes=BLOCK_BYTES):
            yield _index_block(block)

    rows = docs.where("doc_id IS NOT NULL").select(F.col("doc_id").cast("long"), "text")
    return stored(rows.mapInArrow(build, _INDEX), "term-index")


def _query_terms(queries: DataFrame) -> DataFrame:
    """Distinct pairs of ``query_id`` and ``term``."""

    def terms_of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in text_blocks(batches):
            terms, of = term_hashes(block.column("text"))
            yield pa.RecordBatch.from_arrays([block.column("query_id").take(pa.array(of)), pa.array(terms)], names=["query_id", "term"])

    return queries.mapInArrow(terms_of, "query_id long, term long").distinct()


def weighted_terms(index: DataFrame, queries: DataFrame) -> DataFrame:
    """``query_id``, ``term`` and ``weight`` for every query term that some document holds."""
    total = index.agg(F.coalesce(F.sum("n_documents"), F.lit(0))).first()[0]
    terms = stored(_query_terms(queries), "query-terms")
    wanted = stored(terms.select("term").distinct(), "wanted-terms")
    held = index.select(F.inline(F.arrays_zip("terms", "frequency"))).withColumnRenamed("terms", "term")
    held = held.join(smaller_side(wanted, wanted.count(), MAX_BROADCAST_TERMS), "term", "left_semi")
    frequency = held.groupBy("term").agg(F.sum("frequency").alias("df"))
    weight = F.floor(1000 * F.log(F.lit(2.0 * total + 2) / (2 * F.col("df") + 1)))
    return terms.join(frequency, "term").select("query_id", "term", weight.alias("weight"))


def _impacts(counts: np.ndarray, penalty: np.ndarray) -> np.ndarray:
    return 1_000_000_000 * counts // (1000 * counts + 8 * penalty)


class _Block:
    """The documents of one index row, as vectors over the terms of one block of queries."""

    def __init__(self, row: dict, terms: np.ndarray, total_documents: int, total_terms: int):
        self.ids = np.frombuffer(row["ids"], np.int64)
        lengths = np.frombuffer(row["lengths"], np.int64).tolist()
        penalty = np.array([10 + 90 * n * total_documents // max(1, total_terms) for n in lengths], np.int64)
        frequency = row["frequency"]
        at = np.searchsorted(row["terms"], terms)
        at[at == len(row["terms"])] = 0
        held = np.flatnonzero(row["terms"][at] == terms) if len(row["terms"]) else np.zeros(0, np.int64)
        ends = np.cumsum(frequency)
        size = frequency[at[held]].astype(np.int64)
        starts = ends[at[held]] - size
        picked = np.repeat(starts - (np.cumsum(size) - size), size) + np.arange(size.sum())
        self.term = np.repeat(held, size)
        place = np.frombuffer(row["places"], np.int32)[picked].astype(np.int64)
        self.impact = _impacts(np.frombuffer(row["counts"], np.int32)[picked].astype(np.int64), penalty[place])
        mass = np.sqrt(np.bincount(place, self.impact.astype(float) ** 2, len(self.ids)))
        order = np.argsort(-mass, kind="stable")
        self.ids, self.mass = self.ids[order], mass[order]
        rank = np.empty(len(order), np.int64)
        rank[order] = np.arange(len(order))
        by_rank = np.argsort(rank[place], kind="stable")
        self.term, self.impact, self.place = self.term[by_rank], self.impact[by_rank], rank[place][by_rank]

    def buckets(self, terms: int) -> Iterator[tuple[int, int, np.ndarray]]:
        """From the longest vectors on: first and last place, and impacts by term and document."""
        width = max(1, min(BUCKET, BUCKET_CELLS // max(1, terms)))
        for start in range(0, int(np.count_nonzero(self.mass)), width):
            end = min(start + width, len(self.ids))
            part = slice(*np.searchsorted(self.place, [start, end]))
            impacts = np.zeros((terms, end - start), np.int64)
            impacts[self.term[part], self.place[part] - start] = self.impact[part]
            yield start, end, impacts


def _bound(query_mass: float, document_mass: np.ndarray) -> np.ndarray:
    """What an inner product can't exceed, with room for rounding."""
    return query_mass * document_mass * (1 + 1e-9) + 1


def _search_tasks(total_documents: int, total_terms: int, k: int):
    none = np.zeros(0, np.int64)

    def passed_on(best: dict[int, tuple[np.ndarray, np.ndarray]]) -> pa.RecordBatch:
        counts = [len(i) for i, _ in best.values()]
        return pa.RecordBatch.from_arrays(
            [
                pa.array(np.repeat(np.array(list(best), np.int64), counts)),
                pa.array(np.concatenate([none, *[i for i, _ in best.values()]])),
                pa.array(np.concatenate([none, *[s for _, s in best.values()]])),
            ],
            names=["query_id", "doc_id", "score"],
        )

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best: dict[int, tuple[np.ndarray, np.ndarray]] = {}
        known, queries, terms = None, [], none
        for batch in batches:
            for i in range(batch.num_rows):
                row = {c: batch.column(c)[i] for c in batch.schema.names}
                if row["block"].as_py() != known:
                    known = row["block"].as_py()
                    queries, terms = _unpack(row["queries"].values)
                index = {c: row[c].values.to_numpy() for c in ("terms", "frequency")}
                index |= {c: row[c].as_buffer() for c in ("places", "counts", "ids", "lengths")}
                block = _Block(index, terms, total_documents, total_terms)
                for start, end, impacts in block.buckets(len(terms)):
                    for query in queries:
                        _visit(query, block, start, end, impacts, best, k)
                if len(best) * k > HELD_RESULTS:
                    yield passed_on(best)
                    best = {}
        yield passed_on(best)

    return search


def _unpack(entries: pa.StructArray) -> tuple[list[tuple], np.ndarray]:
    """The queries of a block: id, places of their terms (heaviest first), weights and lengths."""
    ids, term, weight = (entries.field(f).to_numpy() for f in ("query_id", "term", "weight"))
    terms, place = np.unique(term, return_inverse=True)
    order = np.lexsort((-weight, ids))
    ids, place, weight = ids[order], place[order], weight[order]
    queries = []
    for start, end in zip(first := np.flatnonzero(np.diff(ids, prepend=ids[0] - 1)), [*first[1:], len(ids)]):
        weights = weight[start:end]
        length = float(np.sqrt((weights.astype(float) ** 2).sum()))
        rest = float(np.sqrt((weights[FIRST_TERMS:].astype(float) ** 2).sum()))
        queries.append((int(ids[start]), place[start:end], weights, length, rest))
    return queries, terms


def _visit(query: tuple, block: _Block, start: int, end: int, impacts: np.ndarray, best: dict, k: int) -> None:
    """Add what one bucket holds for one query to its ``k`` best documents."""
    query_id, places, weights, length, rest = query
    ids, scores = best.get(query_id, (np.zeros(0, np.int64),) * 2)
    floor = max(1, scores[-1]) if len(scores) == k else 1
    if _bound(length, block.mass[start]) < floor:
        return
    first = impacts[places[:FIRST_TERMS]]
    partial = weights[:FIRST_TERMS] @ first
    left = np.sqrt(np.maximum(0, block.mass[start:end] ** 2 - (first.astype(float) ** 2).sum(0)))
    # What is left of a long vector is a small difference of large numbers.
    alive = np.flatnonzero(partial + _bound(rest, left + 1e-7 * block.mass[start:end]) >= floor)
    if not len(alive):
        return
    exact = partial[alive] + weights[FIRST_TERMS:] @ impacts[places[FIRST_TERMS:]][:, alive]
    good = exact >= floor
    if good.any():
        ids = np.concatenate([ids, block.ids[start:end][alive[good]]])
        scores = np.concatenate([scores, exact[good]])
        order = np.lexsort((ids, -scores))[:k]
        best[query_id] = ids[order], scores[order]


def search(index: DataFrame, queries: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` documents of ``index`` that score highest for each query.

    ``queries`` has ``query_id`` (long) and ``text``; rows without an id take no
    part, and rows that share one form a single query. Returns ``query_id``,
    ``rank`` from 1, ``doc_id`` and ``score``; equal scores go by ascending id.
    Documents that share no counting term with a query are not among its results,
    so a query may have fewer than ``k`` or none. Empty tables give no rows.
    """
    queries = queries.where("query_id IS NOT NULL").select(F.col("query_id").cast("long"), "text")
    documents, terms = index.agg(F.sum("n_documents"), F.sum("n_terms")).first()
    weighted = stored(weighted_terms(index, queries).where("weight > 0"), "query-weights")
    entries = weighted.count()
    blocks = max(1, -(-entries // QUERY_TERMS))
    packed = weighted.groupBy(F.pmod(F.xxhash64("query_id"), F.lit(blocks)).cast("int").alias("block")).agg(
        F.collect_list(F.struct("query_id", "term", "weight")).alias("queries")
    )
    met = meet_queries(index.drop("n_documents", "n_terms"), packed, blocks, 24 * entries)
    found = met.mapInArrow(_search_tasks(documents or 0, terms or 0, k), _FOUND)
    # Two steps, so that no task gets the results of all tasks for a query.
    for share in (F.pmod(F.xxhash64("doc_id"), F.lit(64)), F.lit(0)):
        order = Window.partitionBy("query_id", share).orderBy(F.desc("score"), "doc_id")
        found = found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    return found.select("query_id", "rank", "doc_id", "score")


def documents_for_benchmark(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten corpus documents that match the words of each benchmark item best."""
    index = build_index(read_table(spark, tables_dir, "documents"))
    items = read_table(spark, tables_dir, "benchmark").withColumnRenamed("item_id", "query_id")
    return search(index, items).withColumnRenamed("query_id", "item_id")
