"""Layer tables on shared storage: batch-partitioned history and snapshots.

Format is a parameter (Parquet by default; any file source Spark can write
with ``partitionBy`` works). Writes are idempotent per batch: a rerun replaces
exactly the partitions of the batches it writes, and a rerun with no rows for
a batch leaves that batch empty. Overwrites are not atomic across partitions
(there is no transaction log); a stopped write is repaired by running it again.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable, Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

BATCH = "ingest_date"


class TableSchemaMismatch(ValueError):
    """A write would change the stored column types of an existing table."""


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists, through the cluster's Hadoop file system."""
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hadoop_path)


def finished_writes(spark: SparkSession, folder: str) -> list[str]:
    """Names of the subfolders of ``folder`` that a completed write left, ascending."""
    if not path_exists(spark, folder):
        return []
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(folder)
    fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    found = [s.getPath().getName() for s in fs.listStatus(path)]
    return sorted(name for name in found if path_exists(spark, f"{folder}/{name}/_SUCCESS"))


def files_per_folder(spark: SparkSession, path: str) -> float:
    """Data files in a folder directly under ``path``, on average; 1 if there are none."""
    if not path_exists(spark, path):
        return 1.0
    root = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    fs = root.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    folders = [s.getPath() for s in fs.listStatus(root) if s.isDirectory()]
    names = [[s.getPath().getName() for s in fs.listStatus(folder)] for folder in folders]
    counts = [n for found in names if (n := sum(not name.startswith(("_", ".")) for name in found))]
    return sum(counts) / len(counts) if counts else 1.0


def read_table(
    spark: SparkSession, path: str, schema: T.StructType, fmt: str = "parquet"
) -> DataFrame:
    """Read a stored table in the declared column order (partition columns
    included); a table that does not exist yet reads as empty."""
    if not path_exists(spark, path):
        return spark.createDataFrame([], schema)
    return spark.read.format(fmt).schema(schema).load(path).select(*schema.fieldNames())


def holds_no_files(error: AnalysisException) -> bool:
    """Whether a read failed only because the folder has no data files yet."""
    return error.getCondition() == "UNABLE_TO_INFER_SCHEMA"


def _first_partition_dir(spark: SparkSession, path: str) -> str | None:
    """One ``column=value`` folder directly under ``path`` (one listing call)."""
    jvm = spark.sparkContext._jvm
    root = jvm.org.apache.hadoop.fs.Path(path)
    fs = root.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    for status in fs.listStatus(root):
        name = status.getPath().getName()
        if status.isDirectory() and "=" in name and not name.startswith(("_", ".")):
            return status.getPath().toString()
    return None


def stored_schema(spark: SparkSession, path: str, fmt: str = "parquet") -> T.StructType | None:
    """The stored table's schema, read from a single partition folder so the
    cost does not grow with the number of batches (all partitions of a table
    written through ``write_batches`` share one schema)."""
    if not path_exists(spark, path):
        return None
    try:
        one = _first_partition_dir(spark, path)
        reader = spark.read.format(fmt)
        if one is None:
            return reader.load(path).schema
        return reader.option("basePath", path).load(one).schema
    except AnalysisException as error:
        if holds_no_files(error):
            return None
        raise


def check_compatible(spark: SparkSession, df: DataFrame, path: str, fmt: str = "parquet") -> None:
    """Fail before writing when ``df`` would change an existing table's types.

    Parquet accepts an append with a different column type and fails only when
    the table is read, so the check runs before every write.
    """
    existing = stored_schema(spark, path, fmt)
    if existing is None:
        return
    old = {f.name: f.dataType for f in existing.fields}
    new = {f.name: f.dataType for f in df.schema.fields}
    if set(old) != set(new):
        raise TableSchemaMismatch(f"{path}: columns {sorted(old)} != {sorted(new)}")
    for name, dtype in new.items():
        if old[name] != dtype:
            raise TableSchemaMismatch(
                f"{path}: column {name} stored as {old[name].simpleString()}, "
                f"writing {dtype.simpleString()}"
            )


def date_text(value) -> str:
    return value.isoformat() if isinstance(value, (dt.date, dt.datetime)) else str(value)


def rows_per_batch(df: DataFrame, dates: Iterable) -> dict[str, int]:
    """Rows of each listed batch date, 0 for those without any.

    On a stored table this reads the row counts of the listed batches' files, no
    column of them.
    """
    wanted = sorted({date_text(d) for d in dates})
    if not wanted:
        return {}
    listed = df.where(F.col(BATCH).isin(*[F.lit(d).cast("date") for d in wanted]))
    found = listed.groupBy(BATCH).agg(F.count(F.lit(1)).alias("rows")).collect()
    return dict.fromkeys(wanted, 0) | {date_text(r[0]): r["rows"] for r in found}


def _batch_files(spark: SparkSession, path: str, day: str) -> dict[str, set[str]]:
    """File names in each innermost partition folder of one batch."""
    folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{path.rstrip('/')}/{BATCH}={day}")
    fs = folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    found: dict[str, set[str]] = {}
    if fs.exists(folder):
        files = fs.listFiles(folder, True)
        while files.hasNext():
            file = files.next().getPath()
            found.setdefault(file.getParent().toString(), set()).add(file.getName())
    return found


def _empty_unwritten(
    df: DataFrame, path: str, partition_by: Sequence[str], fmt: str, before: dict[str, dict[str, set[str]]]
) -> None:
    """Empty the partitions of a rewritten batch that got no new files; ``before`` lists all old ones."""
    spark = df.sparkSession
    nothing = spark.createDataFrame([], df.drop(BATCH).schema)
    inner = [c for c in partition_by if c != BATCH]
    for day, old in before.items():
        now = _batch_files(spark, path, day) if old else {}
        unwritten = [folder for folder, files in old.items() if now.get(folder) == files]
        if unwritten and now == old:
            writer = nothing.write.format(fmt).mode("overwrite")
            (writer.partitionBy(*inner) if inner else writer).save(f"{path.rstrip('/')}/{BATCH}={day}")
        else:
            for folder in unwritten:
                nothing.drop(*inner).write.format(fmt).mode("overwrite").save(folder)


def write_batches(
    df: DataFrame,
    path: str,
    batches: Iterable | None = None,
    partition_by: Sequence[str] = (BATCH,),
    fmt: str = "parquet",
    mode: str = "replace",
) -> dict[str, int]:
    """Write rows partitioned by ``partition_by`` (batch column first), in one job.

    ``mode="replace"`` (default) replaces only the batches present in ``df``
    (dynamic partition overwrite), so rerunning a date cannot duplicate rows or
    touch other dates. Partitions of the dates listed in ``batches`` that get no
    new rows are emptied, so an empty rerun clears its batch.
    ``mode="append"`` adds to what is there.

    Returns the rows that each listed batch holds afterwards, counted from the
    stored files.

    When more than one batch may be written, rows are first rebalanced on the
    batch column: adaptive execution then sizes the write tasks so that each
    batch gets a few well-sized files, and a batch too large for one task is
    split across several (a plain repartition by batch would put a whole
    batch in one task). A single-batch write stays a map-only job.
    """
    spark = df.sparkSession
    check_compatible(spark, df, path, fmt)
    if batches is None and len(partition_by) > 1 and path_exists(spark, path):
        batches = [r[0] for r in df.select(BATCH).distinct().collect() if r[0] is not None]
    dates = sorted({date_text(b) for b in batches or ()})
    if batches is None or len(dates) > 1:
        df = df.hint("rebalance", BATCH)
    writer = df.write.format(fmt).partitionBy(*partition_by)
    if mode == "append":
        writer.mode("append").save(path)
    else:
        before = {d: _batch_files(spark, path, d) for d in dates}
        writer.mode("overwrite").option("partitionOverwriteMode", "dynamic").save(path)
        _empty_unwritten(df, path, partition_by, fmt, before)
    return rows_per_batch(read_table(spark, path, df.schema, fmt), dates) if dates else {}


def write_snapshot(df: DataFrame, path: str, fmt: str = "parquet") -> int:
    """Replace the whole table (static overwrite), partitioned by the run date.

    Returns the number of rows written (counted during the write).
    """
    observation = Observation()
    (
        df.observe(observation, F.count(F.lit(1)).alias("rows"))
        .write.format(fmt)
        .mode("overwrite")
        .option("partitionOverwriteMode", "static")
        .partitionBy(BATCH)
        .save(path)
    )
    return int(observation.get.get("rows") or 0)


def store_bucketed(df: DataFrame, name: str, path: str, key: str, buckets: int, fmt: str = "parquet") -> None:
    """Store ``df`` at ``path`` in buckets of ``key``, as catalog table ``name``.

    Joins and groupings by ``key`` then need no shuffle, with other tables of as
    many buckets either. Take about as many buckets as the table has files.
    """
    writer = df.repartition(buckets, key).write.format(fmt).option("path", path)
    writer.bucketBy(buckets, key).sortBy(key).saveAsTable(name)


def batch_counts(spark: SparkSession, path: str, schema: T.StructType, fmt: str = "parquet") -> DataFrame:
    """Rows per stored batch, read back from storage."""
    return read_table(spark, path, schema, fmt).groupBy(BATCH).agg(F.count(F.lit(1)).alias("rows"))


def register_view(spark: SparkSession, name: str, path: str, fmt: str = "parquet") -> None:
    """Expose a stored table to SQL as a temporary view over its files."""
    spark.sql(
        f"CREATE OR REPLACE TEMPORARY VIEW `{name}` USING {fmt} OPTIONS (path '{path}')"
    )
