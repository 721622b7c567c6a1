"""Loading quarantined lines once a known fault in them can be mended.

A replay moves rows between tables that can't be written as one. It therefore
first stores all it is about to write in a folder of its own, with the report as
the last part. Only then are bronze, quarantine and silver written from there. If
the job stops before the report is stored, nothing has changed; if it stops later,
the next call writes the same batches again. Finish a stopped replay before loading
any of its batches anew.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from kiln import schemas
from kiln.plans.bronze import QUARANTINE_SCHEMA, ingest_bronze, select_batches
from kiln.plans.pipeline import run_silver, silver_schema
from kiln.session import fresh_folder
from kiln.sources import raw_csv
from kiln.sources.feeds import read_feed_files
from kiln.sources.lake import Lake
from kiln.sources.tables import path_exists, read_table, rows_per_batch, write_batches

BATCH = schemas.BATCH_COLUMN
_PLAN = "ingest_date date, feed string, rows_quarantined bigint, rows_repaired bigint, silver_before bigint"
_DONE = T.StructType().add("number", "integer")


def _silver_rows(spark: SparkSession, lake: Lake, pairs: list[tuple]) -> dict[tuple, int]:
    """Silver rows of each (ingest_date, feed)."""
    rows = {}
    for feed in sorted({f for _, f in pairs}):
        stored = read_table(spark, lake.silver(feed), silver_schema(feed), lake.fmt)
        counts = rows_per_batch(stored, [d for d, f in pairs if f == feed])
        rows |= {(d, feed): counts[d.isoformat()] for d, f in pairs if f == feed}
    return rows


def _store_plan(spark: SparkSession, lake: Lake, folder: str) -> None:
    quarantine = read_table(spark, lake.quarantine(), QUARANTINE_SCHEMA, lake.fmt)
    lines = raw_csv.data_lines(raw_csv.landed_lines(quarantine.select("path", "line_no", "text", BATCH)))
    parsed = raw_csv.parse_data_lines(lines, day_first=True).persist(StorageLevel.MEMORY_AND_DISK)
    counts = parsed.groupBy(BATCH, "feed").agg(F.count(F.lit(1)).alias("n"), F.count_if("good").alias("repaired")).collect()
    touched = sorted({r[BATCH] for r in counts if r["repaired"]})
    for feed in schemas.FEEDS:
        dates = [r[BATCH] for r in counts if r["feed"] == feed and r["repaired"]]
        if dates:
            loaded = select_batches(read_table(spark, lake.bronze(feed), schemas.feed_schema(feed), lake.fmt), dates)
            write_batches(loaded.unionByName(raw_csv.typed_rows(parsed, feed)), f"{folder}/{feed}", dates, fmt=lake.fmt)
    if touched:
        rest = select_batches(raw_csv.bad_lines(parsed), touched).select(*QUARANTINE_SCHEMA.fieldNames())
        write_batches(rest, f"{folder}/quarantine", touched, fmt=lake.fmt)
    parsed.unpersist()
    before = _silver_rows(spark, lake, [(r[BATCH], r["feed"]) for r in counts])
    report = [(r[BATCH], r["feed"], r["n"], r["repaired"], before[r[BATCH], r["feed"]]) for r in counts]
    spark.createDataFrame(report, _PLAN).coalesce(1).write.format(lake.fmt).mode("overwrite").save(f"{folder}/report")


def replay_quarantine(spark: SparkSession, lake: Lake) -> DataFrame:
    """Load quarantined lines whose only fault is a date written day first.

    Repaired rows join their batch in bronze and leave the quarantine, and the
    batches they touch are cleaned again. Lines with any other fault, or with a
    date that doesn't exist, stay. Without repairable lines nothing is written.

    Returns a row per (ingest_date, feed) with quarantined lines:
    ``rows_quarantined`` before, ``rows_repaired``, and the silver rows of the
    batch before and after.
    """
    log = lake.state("replays_done")
    number = read_table(spark, log, _DONE, lake.fmt).agg(F.coalesce(F.max("number"), F.lit(0))).first()[0] + 1
    folder = lake.state(f"replay_{number}")
    if not path_exists(spark, f"{folder}/report/_SUCCESS"):
        _store_plan(spark, lake, folder)
    report = spark.read.schema(_PLAN).format(lake.fmt).load(f"{folder}/report").collect()  # a row per batch and feed
    touched = sorted({r[BATCH] for r in report if r["rows_repaired"]})
    dates = {f: sorted(r[BATCH] for r in report if r["feed"] == f and r["rows_repaired"]) for f in schemas.FEEDS}
    for feed in [f for f in schemas.FEEDS if dates[f]]:
        rows = read_table(spark, f"{folder}/{feed}", schemas.feed_schema(feed), lake.fmt)
        write_batches(rows, lake.bronze(feed), dates[feed], fmt=lake.fmt)
        run_silver(spark, lake, dates[feed], feeds=[feed])
    if touched:
        rest = read_table(spark, f"{folder}/quarantine", QUARANTINE_SCHEMA, lake.fmt)
        write_batches(rest, lake.quarantine(), touched, fmt=lake.fmt)
    after = _silver_rows(spark, lake, [(r[BATCH], r["feed"]) for r in report])
    spark.createDataFrame([(number,)], _DONE).write.format(lake.fmt).mode("append").save(log)
    rows = [(*r, after[r[BATCH], r["feed"]]) for r in report]
    return spark.createDataFrame(rows, f"{_PLAN}, silver_after bigint")


def quarantine_replay(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Repair the quarantined lines of all landed files and clean their batches again."""
    lake = Lake(fresh_folder(spark, "lake"))
    loaded = ingest_bronze(read_feed_files(spark, tables_dir), lake)
    run_silver(spark, lake, {r[BATCH] for r in loaded.select(BATCH).distinct().collect()})
    return replay_quarantine(spark, lake)
