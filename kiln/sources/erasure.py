"""Deleting rows from stored tables so that no file keeps them.

Only the batches that hold such rows are rewritten. Their other rows are first
stored beside the table, with a plan as the last part, and replace the batches from
there. A stop before the plan is stored changes nothing; after it, ``finish_deletion``
replaces the same batches again.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from kiln.sources.tables import BATCH, path_exists, read_table, write_batches

_PLAN = f"{BATCH} date, rows_deleted bigint"


@dataclass(frozen=True)
class ErasableTable:
    """A table at ``path`` partitioned by batch; ``staging`` is a folder of its own for unfinished work."""

    path: str
    schema: T.StructType
    staging: str
    fmt: str = "parquet"

    def read(self, spark: SparkSession) -> DataFrame:
        return read_table(spark, self.path, self.schema, self.fmt)

    def _stage(self, rows: DataFrame, part: str) -> None:
        rows.write.format(self.fmt).mode("overwrite").save(f"{self.staging}/{part}")

    def finish_deletion(self, spark: SparkSession) -> int:
        """Finish a planned deletion, if there is one; returns the rows it deletes."""
        plan = []
        if path_exists(spark, f"{self.staging}/plan/_SUCCESS"):
            plan = spark.read.schema(_PLAN).format(self.fmt).load(f"{self.staging}/plan").collect()  # one row per batch
        if plan:
            kept = spark.read.schema(self.schema).format(self.fmt).load(f"{self.staging}/kept")
            write_batches(kept, self.path, [r[0] for r in plan], fmt=self.fmt)
            self._stage(spark.createDataFrame([], _PLAN), "plan")
        if path_exists(spark, f"{self.staging}/kept"):
            # These rows may have to be deleted one day too, so no copy of them is left.
            self._stage(spark.createDataFrame([], self.schema), "kept")
        return sum(r["rows_deleted"] for r in plan)

    def delete(self, keys: DataFrame, key: str) -> int:
        """Delete all rows whose ``key`` is in ``keys``, which has each key once; returns their number.

        Rows with a NULL key stay.
        """
        spark = keys.sparkSession
        rows = self.read(spark)
        hit = rows.join(keys, key, "left_semi").groupBy(BATCH).agg(F.count(F.lit(1)).alias("rows_deleted")).collect()
        if not hit:
            return 0
        touched = rows.where(F.col(BATCH).isin([r[0] for r in hit]))
        self._stage(touched.join(keys, key, "left_anti").select(*self.schema.fieldNames()), "kept")
        self._stage(spark.createDataFrame(hit, _PLAN).coalesce(1), "plan")
        return self.finish_deletion(spark)
