"""Dealing groups of rows that must be compared to tasks of bounded size."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def meet_in_blocks(rows: DataFrame, key: str, bins: int) -> DataFrame:
    """Add ``bin``, ``i`` and ``j``: the groups in which the rows of one ``key`` meet.

    ``rows`` has ``parts`` (into how many parts its key is cut) and ``part`` (the
    row's part). With more than one part, each two parts, and each part with
    itself, meet in one group. Keys of one part share ``bins`` groups, with -1
    for ``i`` and ``j``.
    """
    small = F.col("parts") == 1
    met = rows.withColumn("_other", F.explode(F.sequence(F.lit(0), F.col("parts").cast("int") - 1)))
    return met.select(
        *rows.columns,
        F.when(small, F.pmod(key, F.lit(bins))).otherwise(F.col(key)).alias("bin"),
        F.when(small, -1).otherwise(F.least("part", "_other")).alias("i"),
        F.when(small, -1).otherwise(F.greatest("part", "_other")).alias("j"),
    )


def smaller_side(df: DataFrame, rows: int, max_rows: int) -> DataFrame:
    """``df`` with a broadcast hint if its counted ``rows`` are at most ``max_rows``."""
    return F.broadcast(df) if rows <= max_rows else df


def meet_queries(rows: DataFrame, queries: DataFrame, blocks: int, size: int, max_broadcast: int = 64_000_000) -> DataFrame:
    """Every row of ``rows`` with every block of a query set.

    ``queries`` has one row per ``block``, numbered from 0 to ``blocks`` - 1, with
    ``size`` bytes in all. Up to ``max_broadcast`` bytes they are sent to all
    tasks; a larger set is dealt out, each block to as many tasks as its share of
    the rows needs. The plan is the same for any number of queries.
    """
    met = rows.withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(max(0, blocks - 1)))))
    if size <= max_broadcast:
        return met.join(F.broadcast(queries), "block")
    copies = 64
    met = met.withColumn("_copy", F.pmod(F.monotonically_increasing_id(), F.lit(copies)).cast("int"))
    dealt = queries.withColumn("_copy", F.explode(F.sequence(F.lit(0), F.lit(copies - 1))))
    return met.join(dealt, ["block", "_copy"]).drop("_copy")
