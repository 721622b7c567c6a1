"""Tables that are brought up to date by sending only the records that changed.

A record is all rows that share a key, for example all lines of an order. Each
synchronisation adds one folder with the changed records, and a mark for records
that are gone. Readers take every record from its latest change. A folder counts
only once its write is complete, so a stopped synchronisation is never seen, and
the next one starts from what readers see.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from kiln.operators.matching import with_likely_match
from kiln.session import checkpoint_dir
from kiln.sources.tables import path_exists

CHANGE = "_change"
_HAS_ROW = "_has_row"
ACTIONS = ("inserted", "updated", "deleted", "unchanged")


def fingerprints(rows: DataFrame, key: str) -> DataFrame:
    """One row per record: its key, and ``print``, equal for records with equal rows.

    The order of rows doesn't matter, repeated rows count, and NULL equals only
    NULL. A print is a row count and two sums of 64-bit hashes, combined before the
    shuffle, so a record of any size is no hot spot.
    """
    values = [c for c in rows.columns if c != key]
    # A hash skips NULLs, so which columns are NULL is hashed too.
    content = [F.col(c) for c in values] + [F.col(c).isNull() for c in values]

    def total(seed: int) -> Column:
        return F.sum(F.xxhash64(F.lit(seed), *content).cast("decimal(20,0)"))

    return rows.groupBy(key).agg(F.struct(F.count(F.lit(1)), total(1), total(2)).alias("print"))


def compare_records(old: DataFrame, new: DataFrame, key: str) -> DataFrame:
    """``key`` and ``action`` for every record of either side; a NULL key is one record."""
    a, b = fingerprints(old, key).alias("old"), fingerprints(new, key).alias("new")
    both = a.join(b, F.col(f"old.{key}").eqNullSafe(F.col(f"new.{key}")), "full")
    action = (
        F.when(F.col("old.print").isNull(), "inserted")
        .when(F.col("new.print").isNull(), "deleted")
        .when(F.col("old.print") == F.col("new.print"), "unchanged")
        .otherwise("updated")
    )
    return both.select(F.coalesce(f"old.{key}", f"new.{key}").alias(key), action.alias("action"))


@dataclass(frozen=True)
class SyncedTable:
    """A table at ``location`` with the columns of ``schema``, whose records have ``key``."""

    location: str
    schema: T.StructType
    key: str
    fmt: str = "parquet"

    def _changes(self, spark: SparkSession) -> list[int]:
        """Numbers of the completed changes, ascending."""
        if not path_exists(spark, self.location):
            return []
        folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(self.location)
        fs = folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
        numbers = [int(n.split("=")[1]) for s in fs.listStatus(folder) if (n := s.getPath().getName()).startswith(f"{CHANGE}=")]
        return sorted(n for n in numbers if path_exists(spark, f"{self.location}/{CHANGE}={n}/_SUCCESS"))

    def read(self, spark: SparkSession) -> DataFrame:
        """The rows of every record as of its latest change."""
        names, changes = self.schema.fieldNames(), self._changes(spark)
        if not changes:
            return spark.createDataFrame([], self.schema)
        stored = T.StructType(
            [*self.schema.fields, T.StructField(_HAS_ROW, T.BooleanType()), T.StructField(CHANGE, T.IntegerType())]
        )
        reader = spark.read.format(self.fmt).option("basePath", self.location).schema(stored)
        first = reader.load(f"{self.location}/{CHANGE}={changes[0]}")
        if len(changes) == 1:
            return first.where(_HAS_ROW).select(names)
        # Later changes are small next to the first one, whose rows can stay where they are.
        later = reader.load([f"{self.location}/{CHANGE}={n}" for n in changes[1:]])
        last = later.groupBy(F.col(self.key).alias("_key")).agg(F.max(CHANGE).alias("_last"))
        same = F.col(self.key).eqNullSafe(F.col("_key"))
        kept = first.join(last, same, "left_anti").unionByName(
            later.join(last, same & (F.col(CHANGE) == F.col("_last")), "left_semi")
        )
        return kept.where(_HAS_ROW).select(names)

    def sync(self, rows: DataFrame) -> dict[str, int]:
        """Make the table hold exactly ``rows``; returns the number of records per action.

        Unchanged records are not sent. If nothing changed, nothing is written.
        """
        spark, names = rows.sparkSession, self.schema.fieldNames()
        checkpoint_dir(spark)
        rows = rows.select(names)
        compared = compare_records(self.read(spark), rows, self.key).checkpoint()
        counts = dict.fromkeys(ACTIONS, 0) | {r[0]: r[1] for r in compared.groupBy("action").count().collect()}
        if sum(counts.values()) > counts["unchanged"]:
            sent = rows.withColumn(_HAS_ROW, F.lit(True))
            if sum(counts.values()) > counts["inserted"]:  # else the table was empty and takes all rows
                sent = self._rows_of_changed(compared.where("action != 'unchanged'"), sent)
            number = max(self._changes(spark), default=-1) + 1
            sent.write.format(self.fmt).mode("overwrite").save(f"{self.location}/{CHANGE}={number}")
        return counts

    def _rows_of_changed(self, changed: DataFrame, rows: DataFrame) -> DataFrame:
        """All rows of the ``changed`` records, and one without ``_HAS_ROW`` for each that has none."""
        keys = changed.select(F.col(self.key).alias("_key"), F.xxhash64(self.key).alias("_hash"))
        # Rows of unchanged records mostly stay where they are.
        hashed = rows.withColumn("_hash", F.xxhash64(self.key))
        near = with_likely_match(hashed, keys, "_hash", "_near").where("_near").drop("_hash", "_near")
        found = keys.drop("_hash").join(near, F.col("_key").eqNullSafe(F.col(self.key)), "left")
        return found.select(
            *[F.col("_key" if c == self.key else c).alias(c) for c in self.schema.fieldNames()],
            F.coalesce(_HAS_ROW, F.lit(False)).alias(_HAS_ROW),
        )
