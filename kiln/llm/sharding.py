"""Even shards that keep linked documents together, by balanced label propagation.

Documents are linked by a shared key (here: equal texts). All start in a shard
drawn by hash. In each round, every linked document asks to move to the shard
where most documents of its key are; requests are granted up to each shard's
free capacity, whole keys at a time unless a key is large. A shard that refused
requests counts as full until they would fit, so that the refused documents ask
for the next best shard: a key too large for one shard fills it and goes on in
another, and small keys gather where there is room. Then documents without
links, which cut no edge wherever they are, even out the shards exactly.

All links of a key are expressed by its counts per shard, so a key shared by a
third of all documents costs no more than any other.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from kiln.llm.tables import read_table
from kiln.session import checkpoint_dir

SHARDS = 8
ROUNDS = 10
_DRAWS = 1024  # steps in which requests are granted
_SLOT_ROWS = 200_000  # rows numbered by one task


def _by_shard(values: list[int], shard: str) -> Column:
    """The value of each row's shard."""
    return F.element_at(F.array(*[F.lit(v).cast("long") for v in values]), F.col(shard) + 1)


def _counts(df: DataFrame, column: str, shards: int) -> list[int]:
    found = {r[0]: r[1] for r in df.groupBy(column).count().collect()}  # one row per shard
    return [found.get(s, 0) for s in range(shards)]


def propagate(linked: DataFrame, shards: int, capacity: int, rounds: int = ROUNDS) -> DataFrame:
    """Move rows (``row``, ``key``, ``key_size``, ``shard``) towards their keys' shards.

    No shard takes in rows beyond ``capacity``. Stops early when no row asks to move.
    """
    whole = F.col("key_size") <= max(1, capacity // 16)
    draw = F.pmod(F.xxhash64(F.when(whole, F.col("key")).otherwise(F.col("row"))), F.lit(_DRAWS)).cast("int")
    needed = [1] * shards  # free slots from which a shard takes in rows
    filled: set[int] = set()  # shards that refused rows and have little room since; large keys prefer others
    for _ in range(rounds):
        free = [capacity - n for n in _counts(linked, "shard", shards)]
        room = [s for s in range(shards) if free[s] >= needed[s]]
        if not room:
            break
        filled = {s for s in filled if free[s] < capacity // 16}
        if filled.issuperset(room):
            filled.clear()
        is_open = F.when(whole, F.col("shard").isin(room)).otherwise(F.col("shard").isin([s for s in room if s not in filled]))
        most = F.max(F.when(is_open, F.struct("count", -F.col("shard"))))["col2"]
        any_open = F.element_at(F.array(*map(F.lit, room)), (F.pmod(F.xxhash64("key"), F.lit(len(room))) + 1).cast("int"))
        best = (
            linked.groupBy("key", "key_size", "shard")
            .count()
            .groupBy("key")
            .agg(F.coalesce(-most, F.when(F.count("*") > 1, any_open)).alias("to"))
        )
        asking = (whole | is_open) & (F.col("to") != F.col("shard"))
        wished = linked.join(best, "key", "left").withColumn("to", F.when(asking, F.col("to")))
        requests = wished.where("to is not null").groupBy("to", draw.alias("draw")).count().collect()
        granted = [0] * shards  # draws below this number may move to the shard
        for s in room:
            steps = {r["draw"]: r["count"] for r in requests if r["to"] == s}
            left = free[s]
            while granted[s] < _DRAWS and steps.get(granted[s], 0) <= left:
                left -= steps.get(granted[s], 0)
                granted[s] += 1
            needed[s] = steps.get(granted[s], 1)
            if granted[s] < _DRAWS:
                filled.add(s)
        if not requests:
            break
        if not any(r["draw"] < granted[r["to"]] for r in requests):
            continue
        moves = F.col("to").isNotNull() & (draw < _by_shard(granted, "to"))
        linked = wished.withColumn("shard", F.when(moves, F.col("to")).otherwise(F.col("shard"))).drop("to").checkpoint()
    return linked


def _number(rows: DataFrame, total: int) -> DataFrame:
    """Number the rows of each shard from 0 in column ``slot``, linked ones first.

    Rows are numbered inside buckets of bounded size; each bucket starts where
    the one before it ends.
    """
    buckets = total // _SLOT_ROWS + 1
    rows = rows.withColumn("_bucket", F.pmod(F.xxhash64("row"), F.lit(buckets)) + F.when(F.col("key_size") > 1, 0).otherwise(buckets))
    bucket = Window.partitionBy("shard", "_bucket").orderBy("row")
    before = Window.partitionBy("shard").orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    sizes = rows.groupBy("shard", "_bucket").count()
    starts = sizes.select("shard", "_bucket", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("_start"))
    numbered = rows.withColumn("slot", F.row_number().over(bucket) - 1)
    return numbered.join(starts, ["shard", "_bucket"]).withColumn("slot", F.col("slot") + F.col("_start")).drop("_bucket", "_start")


def _even_out(rows: DataFrame, total: int, shards: int) -> DataFrame:
    """Move the last rows of shards that are too large to the free slots of the others."""
    target = [total // shards + (s < total % shards) for s in range(shards)]
    size = _counts(rows, "shard", shards)
    extra = [max(0, n - t) for n, t in zip(size, target)]
    gaps = [max(0, t - n) for n, t in zip(size, target)]
    moved = F.col("slot") - _by_shard(target, "shard") + _by_shard([sum(extra[:s]) for s in range(shards)], "shard")
    new_shard, new_slot = F.lit(None).cast("int"), F.lit(None).cast("long")
    for s in reversed(range(shards)):
        taken = sum(gaps[:s])
        here = (F.col("_moved") >= taken) & (F.col("_moved") < taken + gaps[s])
        new_shard = F.when(here, s).otherwise(new_shard)
        new_slot = F.when(here, F.col("_moved") - taken + size[s]).otherwise(new_slot)
    stays = F.col("slot") < _by_shard(target, "shard")
    return (
        rows.withColumn("_moved", F.when(~stays, moved))
        .withColumn("_shard", F.coalesce(new_shard, F.col("shard")))
        .withColumn("slot", F.coalesce(new_slot, F.col("slot")))
        .withColumn("shard", F.col("_shard"))
        .drop("_moved", "_shard")
    )


def assign_shards(docs: DataFrame, key: Column, shards: int = SHARDS) -> DataFrame:
    """Add ``shard`` (from 0) and ``slot`` (its place there, without gaps) to ``docs``.

    Documents with the same ``key`` share a shard as far as even sizes allow;
    shards differ by one row at most. A NULL key links nothing. Repeated rows are
    rows of their own. Columns named ``shard``, ``slot``, ``row``, ``key`` and
    ``key_size`` are replaced. An empty table gives no rows.
    """
    checkpoint_dir(docs.sparkSession)
    docs = docs.withColumn("key", key.cast("long")).drop("shard", "slot", "row", "key_size")
    # Stored once, so that row numbers cannot change when a task runs again.
    rows = docs.withColumn("row", F.monotonically_increasing_id()).checkpoint()
    total = rows.count()
    sizes = rows.where("key is not null").groupBy("key").agg(F.count("*").alias("key_size")).where("key_size > 1")
    first = F.pmod(F.xxhash64("row"), F.lit(shards)).cast("int").alias("shard")
    linked = rows.select("row", "key", first).join(sizes, "key").checkpoint()
    linked = propagate(linked, shards, total // shards)
    alone = rows.select("row", "key", first).join(linked.select("row"), "row", "left_anti").withColumn("key_size", F.lit(1).cast("long"))
    placed = linked.select("row", "key_size", "shard").unionAll(alone.select("row", "key_size", "shard"))
    placed = _even_out(_number(placed, total).checkpoint(), total, shards)
    return rows.drop("key").join(placed.select("row", "shard", "slot"), "row").drop("row")


def sharded_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Eight shards of the corpus with equal numbers of documents, copies kept together."""
    docs = read_table(spark, tables_dir, "documents").select(
        F.col("doc_id").cast("long"),
        (F.coalesce(F.octet_length("text"), F.lit(0)) + 1).cast("long").alias("size"),
        F.coalesce(F.crc32("text"), F.lit(0)).alias("text_crc32"),
        F.when(F.col("text").isNotNull(), F.xxhash64("text")).alias("text_hash"),
    )
    return assign_shards(docs, F.col("text_hash")).select(
        "doc_id",
        "size",
        "text_crc32",
        F.lit("rows").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )
