"""Publishing several tables for a date at once: readers see all of them or none.

Rows are sent to each table's partition of the date first. Then one marker is
stored, and readers only see dates that have it. A stopped publication leaves rows
that nobody sees; starting it again replaces them.
"""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from kiln.operators.concurrency import run_independent
from kiln.sources.tables import BATCH, date_text, finished_writes, read_table

_MARKERS = "_published"


@dataclass(frozen=True)
class Publication:
    """Tables under ``location``, named by ``schemas``, each partitioned by date."""

    location: str
    schemas: dict[str, T.StructType]
    fmt: str = "parquet"

    def dates(self, spark: SparkSession) -> list[str]:
        """Published dates, ascending."""
        return finished_writes(spark, f"{self.location}/{_MARKERS}")

    def read(self, spark: SparkSession, table: str) -> DataFrame:
        """One table's rows of all published dates."""
        shown = [F.lit(d).cast("date") for d in self.dates(spark)]
        rows = read_table(spark, f"{self.location}/{table}", self.schemas[table], self.fmt)
        return rows.where(F.col(BATCH).isin(*shown)) if shown else rows.limit(0)

    def send(self, table: str, rows: DataFrame, day) -> None:
        """Store a table's rows of ``day``, unseen until the date is published."""
        columns = [c for c in self.schemas[table].fieldNames() if c != BATCH]
        path = f"{self.location}/{table}/{BATCH}={date_text(day)}"
        rows.select(columns).write.format(self.fmt).mode("overwrite").save(path)

    def publish(self, tables: dict[str, DataFrame], day) -> bool:
        """Send all tables' rows of ``day`` and show them; False if the date is already shown."""
        if set(tables) != set(self.schemas):
            raise ValueError(f"a publication has the tables {sorted(self.schemas)}, not {sorted(tables)}")
        spark = next(iter(tables.values())).sparkSession
        if date_text(day) in self.dates(spark):
            return False
        _, failures = run_independent({t: (lambda t=t, r=rows: self.send(t, r, day)) for t, rows in tables.items()})
        if failures:
            raise next(iter(failures.values()))
        marker = spark.createDataFrame([(t,) for t in sorted(tables)], "table_name string")
        marker.coalesce(1).write.mode("overwrite").parquet(f"{self.location}/{_MARKERS}/{date_text(day)}")
        return True


def visible_rows(spark: SparkSession, publication: Publication, days: Iterable) -> list[tuple]:
    """(table, rows a reader sees per day...) for every table."""
    days = [date_text(d) for d in days]
    result = []
    for table in publication.schemas:
        counts = {date_text(r[0]): r[1] for r in publication.read(spark, table).groupBy(BATCH).count().collect()}
        result.append((table, *[counts.get(d, 0) for d in days]))
    return result
