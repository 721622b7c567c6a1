"""Keep-one-row-per-key operators with an explicit, deterministic order.

All of them are grouped aggregations (``min``/``max`` over a struct), not
window functions: Spark combines each group partially on the map side before
the shuffle, so a key that holds a large share of the rows never lands whole
in one task. NULL keys form one group, as in ``GROUP BY``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kiln.operators.matching import with_likely_match
from kiln.session import checkpoint_dir


def _ascending_nulls_last(columns: Sequence[str]) -> list[Column]:
    """Struct fields that sort like ``ORDER BY c1, c2, ... ASC NULLS LAST``.

    Struct comparison puts NULL fields first, so each column is preceded by
    its NULL flag (``false`` sorts before ``true``). Strings compare by UTF-8
    bytes, which is code-point order.
    """
    fields: list[Column] = []
    for i, name in enumerate(columns):
        fields.append(F.col(name).isNull().alias(f"_null{i}"))
        fields.append(F.col(name).alias(f"_value{i}"))
    return fields


def ranking(df: DataFrame, keys: Sequence[str], order_by: Sequence[str]) -> Column:
    """The struct whose minimum is the row ``first_per_key`` keeps; its
    ``_row`` field holds the row's columns other than ``keys``."""
    rest = [c for c in df.columns if c not in keys]
    return F.struct(*_ascending_nulls_last(order_by), F.struct(*rest).alias("_row"))


def duplicates_per_split(df: DataFrame, keys: Sequence[str], order_by: Sequence[str]) -> DataFrame:
    """Per key and input split: the rows that are not the key's kept row.

    Returns ``keys``, ``_duplicates`` (rows of that split other than the kept
    row) and ``_kept`` (the kept row's struct, on the one split that holds it,
    else NULL). Rows are counted per input split with a partial aggregation,
    and the window that finds the key's overall first row only sees one
    record per split, so a key holding a large share of the rows is spread
    over many small records.
    """
    per_split = (
        df.withColumn("_split", F.spark_partition_id())
        .groupBy(*keys, "_split")
        .agg(F.count(F.lit(1)).alias("_n"), F.min(ranking(df, keys, order_by)).alias("_best"))
    )
    w = Window.partitionBy(*keys)
    per_split = per_split.withColumn("_overall", F.min("_best").over(w))
    holder = F.min(F.when(F.col("_best") == F.col("_overall"), F.col("_split"))).over(w)
    per_split = per_split.withColumn("_holds", F.col("_split") == holder)
    return per_split.select(
        *keys,
        (F.col("_n") - F.when(F.col("_holds"), 1).otherwise(0)).alias("_duplicates"),
        F.when(F.col("_holds"), F.col("_overall._row")).alias("_kept"),
    )


def first_per_key(df: DataFrame, keys: Sequence[str], order_by: Sequence[str]) -> DataFrame:
    """One row per ``keys``: the first by ``order_by`` ascending, NULLs last.

    Columns outside ``keys`` and ``order_by`` break remaining ties, so the
    result never depends on partitioning or arrival order.
    """
    kept = df.groupBy(*keys).agg(F.min(ranking(df, keys, order_by)).alias("_first"))
    return kept.select(*keys, "_first._row.*").select(*df.columns)


def latest_per_key(df: DataFrame, keys: Sequence[str], by: str) -> DataFrame:
    """One row per ``keys``: the one with the greatest ``by`` (e.g. the batch date).

    Ties on ``by`` are broken by the remaining columns, largest first.
    """
    rest = [c for c in df.columns if c not in keys and c != by]
    ranked = F.struct(F.col(by).alias("_by"), F.struct(*rest).alias("_row"))
    kept = df.groupBy(*keys).agg(F.max(ranked).alias("_last"))
    return kept.select(*keys, F.col("_last._by").alias(by), "_last._row.*").select(*df.columns)


def mark_first_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], flag: str = "_kept"
) -> DataFrame:
    """Every input row, with ``flag`` true on exactly one row per key.

    The flagged row is the one ``first_per_key`` keeps; all other rows of the
    key, exact copies of the kept row included, are flagged false. Most keys
    usually have a single row. Only hashes of keys are shuffled to find the others,
    and only rows of those are compared.
    """
    checkpoint_dir(df.sparkSession)
    hashed = df.withColumn("_key_hash", F.xxhash64(*keys))
    repeated = hashed.groupBy("_key_hash").count().where("count > 1").select("_key_hash").checkpoint()
    split = with_likely_match(hashed, repeated, "_key_hash", "_repeated").drop("_key_hash")
    alone = split.where(~F.col("_repeated")).drop("_repeated").withColumn(flag, F.lit(True))
    return alone.unionByName(_mark_first_of_repeated(split.where("_repeated").drop("_repeated"), keys, order_by, flag))


def _mark_first_of_repeated(df: DataFrame, keys: Sequence[str], order_by: Sequence[str], flag: str) -> DataFrame:
    """``mark_first_per_key`` by comparing all rows.

    Identical rows are first counted per input partition (a partial aggregation that
    keeps copies from different input splits apart), joined to the kept row of
    their key, then expanded back to their multiplicity. A group of copies
    holding a large share of the data is thus expanded by many tasks, each
    bounded by one input split; the kept copy is the first copy of the lowest
    split that holds the kept row.
    """
    cols = df.columns
    first = first_per_key(df, keys, order_by).select(
        *[F.col(k).alias(f"_k_{k}") for k in keys], F.struct(*cols).alias("_first")
    )
    counted = (
        df.withColumn("_split", F.spark_partition_id())
        .groupBy(*cols, "_split")
        .agg(F.count(F.lit(1)).alias("_copies"))
    )
    cond = None
    for k in keys:
        c = counted[k].eqNullSafe(first[f"_k_{k}"])
        cond = c if cond is None else cond & c
    joined = counted.join(first, cond, "left")
    is_first = F.struct(*[joined[c] for c in cols]).eqNullSafe(F.col("_first"))
    first_split = F.min(F.when(F.col("_is_first"), F.col("_split"))).over(Window.partitionBy(*keys))
    marked = joined.select(*[joined[c] for c in cols], "_split", "_copies", is_first.alias("_is_first"))
    marked = marked.withColumn("_first_split", first_split)
    expanded = marked.select(
        *cols,
        "_is_first",
        (F.col("_split") == F.col("_first_split")).alias("_in_first_split"),
        F.explode(F.sequence(F.lit(1), F.col("_copies"))).alias("_copy"),
    )
    return expanded.select(
        *cols, (F.col("_is_first") & F.col("_in_first_split") & (F.col("_copy") == 1)).alias(flag)
    )
