"""Versioned (type 2) dimensions and current-state upserts, batch by batch.

Both store each batch's cleaned rows (one per key) in the batch's own partition
and work out versions or current values when the table is read. A batch never
rewrites another one's partition, so applying batches again, or after a stop, ends
in the same table. Windows over a key only ever see that key's batches (one row
per key and batch), never its raw rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from kiln.operators.lookup import look_up
from kiln.operators.matching import rows_of_keys
from kiln.sources.tables import read_table, write_batches

BATCH = "ingest_date"


def _values(prefix: str | None, columns: Sequence[str]) -> Column:
    return F.struct(*[F.col(f"{prefix}.{c}" if prefix else c).alias(c) for c in columns])


def versions(rows: DataFrame, key: str, value_columns: Sequence[str]) -> DataFrame:
    """Type 2 versions from rows with one row per (key, ingest_date).

    A row opens a new version when any value differs from the key's previous
    row (NULL equals NULL). ``valid_to`` is the next version's start,
    ``is_current`` marks the last version. Rows with a NULL key are skipped.
    """
    r = rows.where(F.col(key).isNotNull())
    by_batch = Window.partitionBy(key).orderBy(BATCH)
    values = _values(None, value_columns)
    starts = r.withColumn("_previous", F.lag(values).over(by_batch)).where(
        ~values.eqNullSafe(F.col("_previous"))
    )
    out = starts.select(
        key,
        *value_columns,
        F.col(BATCH).alias("valid_from"),
        F.lead(BATCH).over(by_batch).alias("valid_to"),
    )
    return out.withColumn("is_current", F.col("valid_to").isNull())


def with_held_version(
    rows: DataFrame, history: DataFrame, key: str, day: str, columns: dict[str, str]
) -> DataFrame:
    """Add to each row what the version of its ``key`` that held on its ``day`` says.

    ``columns`` maps columns of ``history`` to their new names. A day before the
    first version takes the first one; a NULL day or key, or a key without
    versions, gives NULLs. Rows stay as they are, repeated ones included.

    A key's versions (at most one per batch) are gathered into one row first, so a
    fact row meets a single row however many versions there are, and a key with a
    large share of all rows is spread over many tasks. ``rows`` should be stored.
    """
    version = F.struct("valid_from", *[c for c in columns if c != "valid_from"])
    held = history.where(F.col(key).isNotNull()).groupBy(key).agg(F.sort_array(F.collect_list(version)).alias("_versions"))
    begun = F.size(F.filter("_versions", lambda v: v["valid_from"] <= F.col(day)))
    found = F.when(F.col(day).isNotNull(), F.get("_versions", F.greatest(begun - 1, F.lit(0))))
    joined = look_up(rows, held, key, "left").withColumn("_version", found)
    return joined.select(*rows.columns, *[F.col(f"_version.{c}").alias(name) for c, name in columns.items()])


def batch_schema(row_schema: T.StructType, key: str, value_columns: Sequence[str]) -> T.StructType:
    """Columns stored per batch: the key, its values and the batch date."""
    return T.StructType([row_schema[c] for c in (key, *value_columns)] + [T.StructField(BATCH, T.DateType())])


def apply_versions_batch(
    spark: SparkSession,
    path: str,
    key: str,
    value_columns: Sequence[str],
    batch_rows: DataFrame,
    batch_date,
    fmt: str = "parquet",
) -> None:
    """Store what one batch (one row per key) changes in a type 2 table.

    Only rows that differ from the key's latest earlier stored row are kept, so
    the table grows with the changes, not with the deliveries.
    """
    day = F.lit(str(batch_date)).cast("date")
    batch = batch_rows.where(F.col(key).isNotNull()).select(key, *value_columns, day.alias(BATCH))
    earlier = (
        rows_of_keys(read_table(spark, path, batch.schema, fmt).where(F.col(BATCH) < day), batch, key)
        .groupBy(key)
        .agg(F.max(F.struct(BATCH, _values(None, value_columns).alias("v")))["v"].alias("_before"))
    )
    changed = batch.join(earlier, key, "left").where(~_values(None, value_columns).eqNullSafe(F.col("_before")))
    write_batches(changed.drop("_before"), path, batches=[batch_date], fmt=fmt)


def read_versions(
    spark: SparkSession, path: str, schema: T.StructType, key: str, value_columns: Sequence[str], fmt: str = "parquet"
) -> DataFrame:
    """The type 2 table after all stored batches; ``schema`` holds key, values and batch."""
    return versions(read_table(spark, path, schema, fmt), key, value_columns)


def apply_upsert_batch(
    path: str, key: str, value_columns: Sequence[str], batch_rows: DataFrame, dates: Sequence, fmt: str = "parquet"
) -> None:
    """Store the rows of one or more batches (one row per key and batch) of a current-state table.

    NULL keys are never merged. Batches may come in any order, and repeatedly.
    """
    rows = batch_rows.where(F.col(key).isNotNull()).select(key, *value_columns, BATCH)
    write_batches(rows, path, batches=dates, fmt=fmt)


def current_state(rows: DataFrame, key: str, value_columns: Sequence[str], first: str = BATCH) -> DataFrame:
    """Each key's values from its latest batch, with its first and last batch dates.

    ``first`` names the column with the first batch that a row stands for. One grouped aggregation, combined before the shuffle.
    """
    latest = F.max(F.struct(BATCH, *value_columns)).alias("_latest")
    state = rows.where(F.col(key).isNotNull()).groupBy(key).agg(F.min(first).alias("first_ingest_date"), latest)
    return state.select(
        key,
        *[F.col(f"_latest.{c}").alias(c) for c in value_columns],
        "first_ingest_date",
        F.col(f"_latest.{BATCH}").alias("last_ingest_date"),
    )
