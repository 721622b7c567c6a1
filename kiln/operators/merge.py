"""Tables kept up to date by appending changes and resolving them when read.

Every batch stores what it recomputed in a partition of its own: all rows of the
keys it touched, and a mark for touched keys that have no rows any more. Reading
takes each key from the latest batch that touched it. No batch ever rewrites
another one's files, so a write that stops midway damages only its own partition,
and running the batch again replaces that partition from its unchanged inputs.

Progress of batch-by-batch maintenance is kept in a small log table of applied
batch dates: a stopped sequence resumes from the first batch not in the log.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from kiln.sources.tables import date_text, read_table

APPLIED = "applied"
_HAS_ROW = "_has_row"


def batch_number(day) -> int:
    """A batch date as an ascending whole number (yyyymmdd)."""
    return int(date_text(day).replace("-", ""))


def store_changes(
    path: str,
    schema: T.StructType,
    key: str,
    touched: DataFrame | None,
    rows: DataFrame,
    number: int,
    fmt: str = "parquet",
) -> None:
    """Store the current ``rows`` of all ``touched`` keys as change ``number``.

    Keys in ``touched`` without a row count as removed. Without ``touched``, the
    change only holds keys that have rows. NULL keys are skipped.
    Storing the same number again replaces exactly what it stored before.
    """
    content = rows.where(F.col(key).isNotNull()).select(*schema.fieldNames(), F.lit(True).alias(_HAS_ROW))
    if touched is not None:
        keys = touched.select(key).where(F.col(key).isNotNull()).distinct()
        content = keys.join(content, key, "left")
    content.write.format(fmt).mode("overwrite").save(f"{path.rstrip('/')}/{APPLIED}={number}")


def read_latest(spark: SparkSession, path: str, schema: T.StructType, key: str, fmt: str = "parquet") -> DataFrame:
    """The table after all stored changes: each key's rows from its latest change."""
    stored = T.StructType(
        [*schema.fields, T.StructField(_HAS_ROW, T.BooleanType()), T.StructField(APPLIED, T.LongType())]
    )
    latest = F.max(APPLIED).over(Window.partitionBy(key))
    changes = read_table(spark, path, stored, fmt).withColumn("_latest", latest)
    return changes.where(F.col(_HAS_ROW) & (F.col(APPLIED) == F.col("_latest"))).select(*schema.fieldNames())


# Log of applied batches.

_LOG_SCHEMA = T.StructType([T.StructField("batch", T.DateType())])


def applied_batches(spark: SparkSession, log_path: str, fmt: str = "parquet") -> set[dt.date]:
    return {r[0] for r in read_table(spark, log_path, _LOG_SCHEMA, fmt).collect()}


def record_batch(spark: SparkSession, log_path: str, batch, fmt: str = "parquet") -> None:
    day = batch if isinstance(batch, dt.date) else dt.date.fromisoformat(str(batch))
    spark.createDataFrame([(day,)], _LOG_SCHEMA).write.format(fmt).mode("append").save(log_path)
