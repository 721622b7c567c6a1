"""Folding the old changes of a current-state table into a base.

The table is a log of changes: one row per key and batch, in a partition for each
batch. Reading it costs as much as all batches ever delivered. Folding stores one
base record per key that stands for all its changes up to a cutoff date; clearing
then empties the batches that the base stands for.

Merging a change twice gives the same state as merging it once. So readers take
the newest complete base and all changes that are left, and get the same rows
before, during and after both steps, and after a stop at any point.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from kiln.operators.versioning import current_state
from kiln.sources.tables import BATCH, date_text, finished_writes, read_table, write_batches

_FIRST = "first_ingest_date"


def _bases(path: str) -> str:
    return f"{path.rstrip('/')}/_bases"  # the underscore hides it from readers of the changes


def read_records(spark: SparkSession, path: str, schema: T.StructType, fmt: str = "parquet") -> DataFrame:
    """What is stored: changes, and base records with the first batch they stand for.

    The changes are listed before the base is chosen: a batch is only cleared when
    its base is complete, so a batch that is gone from the list is in the base.
    """
    changes = read_table(spark, path, schema, fmt).withColumn(_FIRST, F.col(BATCH))
    base = _newest_base(spark, path, changes.schema, fmt)
    return changes if base is None else changes.unionByName(base)


def _newest_base(spark: SparkSession, path: str, schema: T.StructType, fmt: str) -> DataFrame | None:
    numbers = [int(n) for n in finished_writes(spark, _bases(path))]
    return read_table(spark, f"{_bases(path)}/{max(numbers)}", schema, fmt) if numbers else None


def read_current(
    spark: SparkSession, path: str, schema: T.StructType, key: str, value_columns: Sequence[str], fmt: str = "parquet"
) -> DataFrame:
    """The table's current state: each key's latest values, with its first and last batch dates."""
    return current_state(read_records(spark, path, schema, fmt), key, value_columns, _FIRST)


def fold_changes(
    spark: SparkSession, path: str, schema: T.StructType, key: str, value_columns: Sequence[str], cutoff, fmt: str = "parquet"
) -> bool:
    """Store a new base that stands for all changes up to and including ``cutoff``.

    Returns False, and stores nothing, if no such change is left to fold.
    """
    old = F.col(BATCH) <= F.lit(date_text(cutoff)).cast("date")
    changes = read_table(spark, path, schema, fmt).where(old)
    if changes.isEmpty():
        return False
    rows = changes.withColumn(_FIRST, F.col(BATCH))
    base = _newest_base(spark, path, rows.schema, fmt)
    state = current_state(rows if base is None else rows.unionByName(base), key, value_columns, _FIRST)
    number = max([int(n) for n in finished_writes(spark, _bases(path))], default=0) + 1
    records = state.withColumnRenamed("last_ingest_date", BATCH).select(*rows.columns)
    records.write.format(fmt).mode("overwrite").save(f"{_bases(path)}/{number}")
    return True


def clear_folded(
    spark: SparkSession, path: str, schema: T.StructType, key: str, value_columns: Sequence[str], fmt: str = "parquet"
) -> list[str]:
    """Empty the batches whose changes the newest base all stands for, and older bases.

    Call it when readers that began before the base was complete are done, as it
    takes their files away. A batch with a change that came after the folding
    stays, until it is folded too. Returns the dates of the emptied batches.
    """
    changes = read_table(spark, path, schema, fmt)
    base = _newest_base(spark, path, changes.withColumn(_FIRST, F.col(BATCH)).schema, fmt)
    if base is None:
        return []
    last = base.agg(F.max(BATCH)).first()[0]
    changes = changes.where(F.col(BATCH) <= F.lit(last))
    values = F.struct(*value_columns)
    known = base.select(F.col(key), F.col(BATCH).alias("_last"), F.col(_FIRST).alias("_first"), values.alias("_values"))
    folded = (F.col("_first") <= F.col(BATCH)) & (
        (F.col("_last") > F.col(BATCH)) | ((F.col("_last") == F.col(BATCH)) & F.col("_values").eqNullSafe(values))
    )
    compared = changes.join(known, key, "left").groupBy(BATCH).agg(F.every(F.coalesce(folded, F.lit(False))).alias("all"))
    dates = sorted(date_text(r[0]) for r in compared.where("all").collect())  # one row per batch
    if dates:
        write_batches(spark.createDataFrame([], schema), path, dates, fmt=fmt)
    for number in sorted(map(int, finished_writes(spark, _bases(path))))[:-1]:
        spark.createDataFrame([], base.schema).write.format(fmt).mode("overwrite").save(f"{_bases(path)}/{number}")
    return dates
