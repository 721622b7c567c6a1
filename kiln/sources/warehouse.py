"""Warehouse targets: append-only tables that receive one gold snapshot per date.

A target is any Spark data source that can append (Parquet folders by
default; a JDBC table with ``fmt="jdbc"`` and connection options). Loading a
date is guarded: a target that already holds the date in full is skipped, and
one that holds only part of it fails the export instead of being loaded twice.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.errors import AnalysisException

from kiln.sources.tables import holds_no_files, path_exists

BATCH = "ingest_date"


class PartialLoad(RuntimeError):
    """A target holds part of a date's rows; loading again would double them."""


@dataclass(frozen=True)
class Target:
    """Where one warehouse table lives and how to write it."""

    location: str
    fmt: str = "parquet"
    options: dict = field(default_factory=dict)

    def read(self, spark: SparkSession) -> DataFrame | None:
        """The target's rows; None if it has no table or no files yet. Any other failure is raised."""
        reader = spark.read.format(self.fmt).options(**self.options)
        if self.fmt == "jdbc":
            try:
                return reader.option("dbtable", self.location).load()
            except AnalysisException as error:
                if error.getCondition() == "TABLE_OR_VIEW_NOT_FOUND":
                    return None
                raise
        if not path_exists(spark, self.location):
            return None
        try:
            return reader.load(self.location)
        except AnalysisException as error:
            if holds_no_files(error):
                return None
            raise

    def append(self, df: DataFrame) -> None:
        writer = df.write.format(self.fmt).options(**self.options).mode("append")
        if self.fmt == "jdbc":
            writer.option("dbtable", self.location).save()
        else:
            writer.partitionBy(BATCH).save(self.location)


def rows_held(spark: SparkSession, target: Target, run_date) -> int:
    """Rows of ``run_date`` the target holds (a partition-pruned count)."""
    existing = target.read(spark)
    if existing is None:
        return 0
    return existing.where(F.col(BATCH) == F.lit(str(run_date)).cast("date")).count()


def load_date(
    spark: SparkSession, rows: DataFrame, target: Target, run_date, expected: int | None = None
) -> tuple[int, str]:
    """Append one date's rows unless already held in full.

    ``expected`` is the number of rows for the date when the caller already
    knows it (for example from the job that wrote them). Returns (rows held
    for the date afterwards, action) with action ``loaded`` or ``skipped``;
    raises :class:`PartialLoad` on a partially held date. An append is one
    Spark job whose output is committed as a whole, so after it succeeds the
    target holds exactly the appended rows for the date.
    """
    expected = rows.count() if expected is None else expected
    held = rows_held(spark, target, run_date)
    if held == expected and held > 0:
        return held, "skipped"
    if held == 0 and expected == 0:
        return 0, "skipped"
    if held != 0:
        raise PartialLoad(
            f"{target.location} holds {held} of {expected} rows for {run_date}; "
            "remove the partial load before exporting again"
        )
    target.append(rows)
    return expected, "loaded"
