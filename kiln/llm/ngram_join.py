"""Similarity self-join of documents on the Jaccard similarity of their word n-grams.

Each document is a set of hashed shingles in one global order. If two sets are
similar, the few shingles in which they differ cut what they share into
stretches, and one stretch must have at least a certain length, which follows
from the sets' sizes. So similar sets have some combination of neighbouring
shingles in common, and only the smallest hash of every few neighbouring
combinations needs to be indexed.

Shingles on a noticeable share of all documents (passages that many documents
hold) are a class of their own: they are left out at first, and the prefix of the
order that is indexed reaches further for it. Sets that have little left without
them are also indexed by single rare shingles, and those that consist of hardly
anything else by combinations of frequent shingles.

Documents with an equal key form clusters, if their sets are also of similar size:
a set can't share four fifths of itself with one twice as large. Only clustered
documents are verified, exactly, by multiplying shingle incidence matrices block by
block. Equal sets are verified once. No step writes all pairs of a group: tasks return each document's
number of links and one link towards each connected group.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kiln.llm.blocks import meet_in_blocks, smaller_side
from kiln.llm.shingles import mix, shingle_sets
from kiln.llm.tables import match_rows, read_table, rows_with_ids, text_blocks
from kiln.operators.graph import components_of_links
from kiln.session import checkpoint_dir

BLOCK_SHINGLES = 400_000  # shingles of one verification block, about 3 MB
BLOCK_SETS = 1000
MAX_FREQUENT = 1_000_000
MAX_BROADCAST = 1_000_000  # clustered sets sent to all tasks; the shingles of more are shuffled once more
_COLUMNS = 4096  # shingles multiplied at once
_SIZE_STEP = 1.08  # from one class of set sizes to the next


def shared_stretch(size: int, left: int, percent: int) -> int:
    """Least length of the longest stretch that a set shares with any similar set.

    ``left`` of the set's ``size`` shingles are looked at. If ``a`` of them are
    missing in the other set, that has at most ``b`` others, and what is shared
    lies in at most a + b + 1 stretches. The quotient is monotone in ``a``, so
    its ends are enough.
    """
    most = size * (100 - percent) / 100
    return int(min(np.ceil((left - a) / ((size - a) * 100 / percent - size + a + 1) - 1e-9) for a in (0, most)))


def _runs(shingles: np.ndarray, size: int, width: int) -> np.ndarray:
    """Smallest hash of every ``width`` neighbouring runs of ``size`` shingles."""
    count = len(shingles) - size + 1
    if count < 1:
        return shingles[:0]
    total = np.zeros(count, np.uint64)
    for k in range(size):
        total = mix(total + shingles[k : k + count])
    if width > 1:
        total = np.lib.stride_tricks.sliding_window_view(total, min(width, count)).min(axis=1)
    return np.unique(total)


def combinations(shingles: np.ndarray, percent: int, frequent: np.ndarray) -> np.ndarray:
    """Keys of one sorted set; every similar set has one of them too.

    ``frequent`` is the sorted class of frequent shingles. A pair shares a stretch
    as long as the better of both sets' guarantees. If that holds a whole run, both
    have the run's key (indexing fewer neighbours keeps all keys of indexing
    more); else both sets have short guarantees and are indexed further.
    """
    size = max(1, percent // max(100 - percent, 1) // 2)
    place = np.minimum(np.searchsorted(frequent, shingles), max(len(frequent) - 1, 0))
    rare = shingles[frequent[place] != shingles] if len(frequent) else shingles
    stretch = shared_stretch(len(shingles), len(rare), percent)
    keys = [_runs(rare, size, max(1, stretch - size + 1))]
    if stretch < size:
        keys.append(mix(rare + np.uint64(1)))
    if stretch < 1:
        whole = shared_stretch(len(shingles), len(shingles), percent)
        keys.append(mix(_runs(shingles, size, max(1, whole - size + 1)) + np.uint64(2)))
        if whole < size:
            keys.append(mix(shingles + np.uint64(3)))
    return np.concatenate(keys)


def _common_in_blocks(size: int):
    """Shingles on at least one in 200 texts of a block, and on three of them, with their counts."""

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in text_blocks(batches):
            found, counts = np.unique(np.concatenate(list(shingle_sets(block.column("text"), size))), return_counts=True)
            often = counts >= max(3, block.num_rows / 200)
            yield pa.RecordBatch.from_arrays(
                [pa.array(found[often].view(np.int64)), pa.array(counts[often])], names=["shingle", "texts"]
            )

    return rows


def frequent_shingles(docs: DataFrame, size: int, total: int) -> np.ndarray:
    """The class of frequent shingles: those on about one in a thousand documents or more.

    Any class gives right results, it only has to be the same for all documents.
    At most ``MAX_FREQUENT`` shingles (8 MB) are in it.
    """
    counts = docs.mapInArrow(_common_in_blocks(size), "shingle long, texts long").groupBy("shingle")
    often = counts.agg(F.sum("texts").alias("texts")).where(F.col("texts") >= max(20, total / 1000))
    rows = often.orderBy(F.desc("texts"), "shingle").limit(MAX_FREQUENT).select("shingle").toArrow()
    return np.sort(rows.column("shingle").to_numpy().view(np.uint64))


def _set_key(shingles: np.ndarray) -> int:
    """One number for the whole set; equal sets only have the same.

    Its highest byte is the class of the set's size, so larger sets have larger
    keys, apart from those of one class.
    """
    total = np.sum(mix(shingles), dtype=np.uint64, keepdims=True)
    size_class = min(255, int(np.log(max(1, len(shingles))) / np.log(_SIZE_STEP)))
    return (size_class - 128 << 56) + int(mix(total + np.uint64(len(shingles)))[0] >> np.uint64(8))


def size_classes_apart(percent: int) -> int:
    """How far the size classes of two similar sets can lie apart."""
    return int(np.log(100 / percent) / np.log(_SIZE_STEP)) + 1


def _set_rows(size: int):
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in text_blocks(batches):
            sets = [(len(s), _set_key(s)) for s in shingle_sets(block.column("text"), size)]
            counts, keys = zip(*sets)
            yield pa.RecordBatch.from_arrays(
                [
                    block.column("doc_id"),
                    block.column("text_hash"),
                    pa.array(counts, pa.int64()),
                    pa.array(keys, pa.int64()),
                ],
                names=["doc_id", "text_hash", "n_shingles", "set_key"],
            )

    return rows


def _combination_rows(size: int, percent: int, frequent: np.ndarray):
    """Rows ``(combination, set_key)``, each combination once per block of texts and class of sizes.

    Other sets of the block and class with the same combination are linked to the
    first one through a combination of their own, once however many they share.
    """

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in text_blocks(batches):
            keys, nodes = [np.zeros(0, np.uint64)], [np.zeros(0, np.int64)]
            for shingles in shingle_sets(block.column("text"), size):
                if len(shingles) == 0:
                    continue
                keys.append(combinations(shingles, percent, frequent))
                nodes.append(np.full(len(keys[-1]), _set_key(shingles)))
            key, node = np.concatenate(keys), np.concatenate(nodes)
            order = np.lexsort((node, key))
            key, node = key[order], node[order]
            new = (np.diff(key, prepend=~key[:1]) != 0) | (np.diff(node >> 56, prepend=node[:1] >> 56) != 0)
            first = node[np.flatnonzero(new)[np.cumsum(new) - 1]] if len(key) else node
            other = first != node
            links = np.unique(np.stack([first[other], node[other]], axis=1), axis=0)
            hubs = np.unique(links[:, 0])
            hub_keys = mix(np.concatenate([links[:, 0], hubs]).astype(np.int64).view(np.uint64) + np.uint64(1))
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array(np.concatenate([key[new], hub_keys]).view(np.int64)),
                    pa.array(np.concatenate([node[new], links[:, 1], hubs]).astype(np.int64)),
                ],
                names=["combination", "set_key"],
            )

    return rows


def _neighbours(percent: int):
    """Links between neighbouring rows with the same combination and similar sizes.

    The rows are sorted by combination and set, and so by size. Between two similar
    sets only sets of sizes between theirs follow, so a chain of links joins them.
    """
    apart = size_classes_apart(percent)

    def links(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last_key, last_node = np.zeros(0, np.int64), np.zeros(0, np.int64)
        for batch in batches:
            key = np.concatenate([last_key, batch.column("combination").to_numpy()])
            node = np.concatenate([last_node, batch.column("set_key").to_numpy()])
            near = np.diff(node >> 56) <= apart
            same = np.flatnonzero((key[1:] == key[:-1]) & (node[1:] != node[:-1]) & near)
            last_key, last_node = key[-1:], node[-1:]
            yield pa.RecordBatch.from_arrays(
                [pa.array(node[same]), pa.array(node[same + 1])], names=["left", "right"]
            )

    return links


def linked_sets(sets: list[np.ndarray], percent: int) -> np.ndarray:
    """Boolean matrix: which of the sorted sets are similar to which others."""
    sizes = np.array([len(s) for s in sets])
    owner = np.repeat(np.arange(len(sets)), sizes)
    _, column, counts = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    common = counts[column] > 1  # the others are in no intersection
    place = np.cumsum(counts > 1) - 1
    owner, column = owner[common], place[column[common]]
    shared = np.zeros((len(sets), len(sets)), np.float32)
    order = np.argsort(column, kind="stable")
    owner, column = owner[order], column[order]
    for start in range(0, int(column[-1]) + 1 if len(column) else 0, _COLUMNS):
        a, b = np.searchsorted(column, [start, start + _COLUMNS])
        incidence = np.zeros((len(sets), _COLUMNS), np.float32)
        incidence[owner[a:b], column[a:b] - start] = 1
        shared += incidence @ incidence.T
    together = sizes[:, None] + sizes[None, :] - shared
    linked = 100 * shared.astype(np.float64) >= percent * together
    np.fill_diagonal(linked, False)
    return linked


def _first_reachable(linked: np.ndarray) -> np.ndarray:
    """For each row, the first row that it reaches through links."""
    label = np.arange(len(linked))
    while True:
        new = np.minimum(label, np.where(linked, label[None, :], len(linked)).min(axis=1))
        new = new[new]
        if (new == label).all():
            return label
        label = new


def _verify(percent: int):
    schema = pa.schema([("set_key", pa.int64()), ("reaches", pa.int64()), ("n_links", pa.int64())])

    def verify(group: pa.Table) -> pa.Table:
        cluster = group.column("cluster").to_numpy()
        order = np.argsort(cluster, kind="stable")
        keys, copies = group.column("set_key").to_numpy(), group.column("copies").to_numpy()
        part, i, j = (group.column(c).to_numpy() for c in ("part", "i", "j"))
        tokens = group.column("shingles")
        out = [np.zeros((3, 0), np.int64)]
        for rows in np.split(order, np.flatnonzero(np.diff(cluster[order])) + 1):
            rows = rows[np.unique(keys[rows], return_index=True)[1]]
            if len(rows) < 2:
                continue
            linked = linked_sets([np.frombuffer(tokens[int(r)].as_buffer(), np.uint64) for r in rows], percent)
            if i[rows[0]] != j[rows[0]]:  # links inside a part are found where it meets itself
                linked &= part[rows][:, None] != part[rows][None, :]
            n_links = linked @ copies[rows]
            some = n_links > 0
            out.append(np.stack([keys[rows], keys[rows][_first_reachable(linked)], n_links])[:, some])
        return pa.Table.from_arrays([pa.array(c) for c in np.concatenate(out, axis=1)], schema=schema)

    return verify


def _shingle_rows(size: int):
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in text_blocks(batches):
            sets = list(shingle_sets(block.column("text"), size))
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array([_set_key(s) for s in sets], pa.int64()),
                    pa.array([s.tobytes() for s in sets], pa.binary()),
                ],
                names=["set_key", "shingles"],
            )

    return rows


def similar_documents(docs: DataFrame, shingle_words: int = 5, percent: int = 80) -> DataFrame:
    """Group documents whose shingle sets have a Jaccard similarity of ``percent`` / 100 or more.

    Words lie between ASCII white space, with A-Z lower-cased. A set holds the
    distinct runs of ``shingle_words`` words; a text of fewer words has one, of
    all its words.

    One row per input row: ``doc_id``, ``text_hash`` (Spark's ``xxhash64``),
    ``n_shingles``, ``n_links`` (other documents it is linked with) and
    ``component_id`` (the smallest ``doc_id`` reachable by links) and ``group`` (a number that only linked rows share). A NULL text or one without words has no shingles and no
    links. A row without ``doc_id`` is compared with nothing and has a NULL
    component. Rows with the same id are documents of their own. Other columns are ignored.
    """
    spark = docs.sparkSession
    checkpoint_dir(spark)
    docs = docs.select(F.col("doc_id").cast("long"), "text")
    nodes = (
        docs.withColumn("text_hash", F.xxhash64("text"))
        .mapInArrow(_set_rows(shingle_words), "doc_id long, text_hash long, n_shingles long, set_key long")
        .checkpoint()
    )
    sets = (
        nodes.where("doc_id is not null and n_shingles > 0")
        .groupBy("set_key")
        .agg(F.count("*").alias("copies"), F.min("doc_id").alias("first_id"), F.first("n_shingles").alias("n"))
    )
    named = docs.where("doc_id is not null")
    frequent = frequent_shingles(named, shingle_words, nodes.count())
    links = (
        named.mapInArrow(
            _combination_rows(shingle_words, percent, frequent), "combination long, set_key long"
        )
        .repartition("combination")
        .sortWithinPartitions("combination", "set_key")
        .mapInArrow(_neighbours(percent), "left long, right long")
    )
    clusters = components_of_links(links).select(F.col("node").alias("set_key"), F.col("component").alias("cluster"))
    members = clusters.join(sets, "set_key").checkpoint()
    pairs = _block_pairs(members).checkpoint()
    chosen = rows_with_ids(docs, members.select(F.col("first_id").alias("doc_id")).distinct(), "doc_id")
    shingles = chosen.mapInArrow(_shingle_rows(shingle_words), "set_key long, shingles binary")
    verified = (
        shingles.join(smaller_side(pairs, pairs.count(), MAX_BROADCAST), "set_key")
        .groupBy("bin", "i", "j")
        .applyInArrow(_verify(percent), "set_key long, reaches long, n_links long")
        .checkpoint()
    )
    reached = components_of_links(verified.select("set_key", "reaches")).withColumnsRenamed(
        {"node": "set_key", "component": "group"}
    )
    counts = verified.groupBy("set_key").agg(F.sum("n_links").alias("n_links"))
    groups = (
        sets.join(reached, "set_key", "left")
        .join(counts, "set_key", "left")
        .withColumn("group", F.coalesce("group", "set_key"))
    )
    smallest = groups.groupBy("group").agg(F.min("first_id").alias("component_id"))
    groups = groups.join(smallest, "group").select(
        "set_key", "group", "component_id", (F.coalesce("n_links", F.lit(0)) + F.col("copies") - 1).alias("n_links")
    )
    linked = F.col("doc_id").isNotNull() & (F.col("n_shingles") > 0)
    return nodes.join(groups, "set_key", "left").select(
        "doc_id",
        "text_hash",
        "n_shingles",
        F.when(linked, F.col("n_links")).otherwise(0).alias("n_links"),
        F.when(linked, F.col("component_id")).otherwise(F.col("doc_id")).alias("component_id"),
        F.when(linked, F.col("group")).alias("group"),
    )


def _block_pairs(members: DataFrame) -> DataFrame:
    """Deal clusters to verification groups of bounded size.

    A large cluster is cut into parts, and each two parts (and each part with
    itself) meet in one group. Small clusters share groups.
    """
    size = members.groupBy("cluster").agg(F.sum("n").alias("total"), F.count("*").alias("sets"))
    bins = size.agg(F.ceil(F.sum("total") / BLOCK_SHINGLES)).first()[0] or 1
    parts = F.ceil(F.greatest(F.col("total") / BLOCK_SHINGLES, F.col("sets") / BLOCK_SETS)).cast("int")
    dealt = members.join(size.select("cluster", parts.alias("parts")), "cluster").withColumn(
        "part", F.pmod(F.xxhash64("set_key"), F.col("parts")).cast("int")
    )
    return meet_in_blocks(dealt, "cluster", bins).select("set_key", "copies", "cluster", "part", "bin", "i", "j")


def one_of_each_group(docs: DataFrame, shingle_words: int = 5, percent: int = 80) -> DataFrame:
    """``docs`` with one document of each group that ``similar_documents`` finds.

    The row with the smallest ``doc_id`` stays, with all its columns; of rows with
    that id too, the one with the smallest text hash. Of repeated rows one stays.
    Rows without words or without ``doc_id`` all stay.
    """
    found = similar_documents(docs, shingle_words, percent).where("doc_id is not null and n_shingles > 0")
    found = found.select("doc_id", "text_hash", "group").checkpoint()
    name = F.struct("doc_id", "text_hash")
    stays = found.groupBy("group").agg(F.min(name).alias("stays"))
    goes = found.join(stays, "group").where(name != F.col("stays")).select("doc_id", "text_hash").distinct()
    kept = match_rows(docs, goes.checkpoint(), "left_anti")
    repeated = found.groupBy("doc_id", "text_hash").count().where("count > 1").drop("count").checkpoint()
    if repeated.isEmpty():
        return kept
    once = match_rows(kept, repeated, "left_semi").dropDuplicates(["doc_id", "text"])
    return match_rows(kept, repeated, "left_anti").unionAll(once)


def near_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of corpus documents that share nine tenths of their three-word shingles."""
    found = similar_documents(read_table(spark, tables_dir, "documents"), shingle_words=3, percent=90)
    return found.select("doc_id", "n_shingles", "component_id", "n_links")
