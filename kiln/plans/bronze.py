"""Bronze ingest: landed raw CSV lines to typed, batch-partitioned tables.

The raw text is scanned once: every line of every feed is parsed in a single
projection and kept in executor memory (spilling to disk) while the bronze
table of each feed and the quarantine are written from it, side by side. If
an executor is lost, Spark recomputes its cached partitions from the raw
lines. Writes replace only the batches being loaded, so reruns are idempotent.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from kiln import schemas
from kiln.operators.concurrency import run_independent
from kiln.session import fresh_folder
from kiln.sources import raw_csv
from kiln.sources.feeds import read_feed, read_feed_files
from kiln.sources.lake import Lake
from kiln.sources.tables import read_table, write_batches

BATCH = schemas.BATCH_COLUMN

QUARANTINE_SCHEMA = T.StructType(
    [
        T.StructField("path", T.StringType()),
        T.StructField("line_no", T.LongType()),
        T.StructField("text", T.StringType()),
        T.StructField("feed", T.StringType()),
        T.StructField("reason", T.StringType()),
        T.StructField(BATCH, T.DateType()),
    ]
)

STATUS_SCHEMA = T.StructType(
    [
        T.StructField(BATCH, T.DateType()),
        T.StructField("feed", T.StringType()),
    ]
)

INGEST_STATUS_SCHEMA = T.StructType(
    [
        T.StructField(BATCH, T.DateType()),
        T.StructField("feed", T.StringType()),
        T.StructField("rows_loaded", T.LongType()),
        T.StructField("rows_quarantined", T.LongType()),
    ]
)


class LayerFailure(RuntimeError):
    """Some tables of a layer failed; the others were written.

    ``status`` is the per-table status DataFrame of the run and ``failures``
    maps each failed table to its error.
    """

    def __init__(self, layer: str, status: DataFrame, failures: dict[str, BaseException]):
        self.layer = layer
        self.status = status
        self.failures = failures
        names = ", ".join(f"{k}: {type(v).__name__}: {v}" for k, v in failures.items())
        super().__init__(f"{layer} layer failed for {names}")


def _as_dates(batches) -> list[str] | None:
    if batches is None:
        return None
    return [str(b) for b in batches]


def select_batches(lines: DataFrame, batches) -> DataFrame:
    dates = _as_dates(batches)
    if dates is None:
        return lines
    return lines.where(F.col(BATCH).isin(*[F.lit(d).cast("date") for d in dates]))


def landed_feed_batches(lines: DataFrame) -> list[tuple]:
    """(ingest_date, feed) pairs that have at least one landed file.

    One row per landed (date, feed) reaches the driver: a handful per day.
    """
    return [
        (r[0], r[1])
        for r in lines.where(F.col(BATCH).isNotNull() & F.col("feed").isin(*schemas.FEEDS))
        .select(BATCH, "feed")
        .distinct()
        .collect()
    ]


def parse_once(lines: DataFrame) -> DataFrame:
    """Parsed data lines of every feed, cached for the writes that follow."""
    return raw_csv.parse_data_lines(raw_csv.data_lines(lines)).persist(StorageLevel.MEMORY_AND_DISK)


def ingest_bronze(files: DataFrame, lake: Lake, batches=None, landed: list[tuple] | None = None) -> DataFrame:
    """Load landed files (all batches, or only ``batches``) into bronze.

    Good lines go to one table per feed, partitioned by ``ingest_date``; bad
    lines go to the quarantine table with path, line number, raw text and a
    reason. A feed that fails does not stop the others; after all feeds are
    attempted a failure raises :class:`LayerFailure` carrying the status.
    ``landed`` lists the (ingest_date, feed) pairs with files, if already known.
    Returns rows loaded and quarantined per landed (batch, feed).
    """
    spark = files.sparkSession
    lines = select_batches(raw_csv.landed_lines(files), batches)
    parsed = parse_once(lines)
    try:
        return _load_parsed(spark, lines, parsed, lake, landed)
    finally:
        parsed.unpersist()


def _load_parsed(
    spark: SparkSession, lines: DataFrame, parsed: DataFrame, lake: Lake, landed: list[tuple] | None
) -> DataFrame:
    tasks = {"landed": lambda: landed_feed_batches(lines) if landed is None else landed, "parsed": parsed.count}
    prepared, errors = run_independent(tasks)
    if errors:
        raise next(iter(errors.values()))
    landed = prepared["landed"]

    def load(feed: str) -> dict[str, int]:
        dates = sorted({d for d, f in landed if f == feed})
        if not dates:
            return {}
        return write_batches(raw_csv.typed_rows(parsed, feed), lake.bronze(feed), batches=dates, fmt=lake.fmt)

    def quarantine() -> dict[tuple, int]:
        bad = raw_csv.bad_lines(parsed).select(*QUARANTINE_SCHEMA.fieldNames())
        dates = sorted({d for d, _ in landed})
        write_batches(bad, lake.quarantine(), batches=dates, fmt=lake.fmt)
        stored = select_batches(read_table(spark, lake.quarantine(), QUARANTINE_SCHEMA, lake.fmt), dates)
        return {(str(r[0]), r[1]): r["count"] for r in stored.groupBy(BATCH, "feed").count().collect()}

    tasks = {feed: (lambda f=feed: load(f)) for feed in schemas.FEEDS}
    tasks["quarantine"] = quarantine
    results, failures = run_independent(tasks, workers=len(tasks))
    loaded = {(d, feed): n for feed in schemas.FEEDS for d, n in results.get(feed, {}).items()}
    quarantined = results.get("quarantine", {})
    status = spark.createDataFrame(
        [
            (d, f, loaded.get((str(d), f), 0), quarantined.get((str(d), f), 0))
            for d, f in sorted(landed)
        ],
        INGEST_STATUS_SCHEMA,
    )
    if failures:
        raise LayerFailure("bronze", status, failures)
    return status


# Jobs over a folder holding the landed-lines table.


def bronze_ingest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ingest every landed file into a fresh lake; status per batch and feed."""
    lake = Lake(fresh_folder(spark, "lake"))
    return ingest_bronze(read_feed_files(spark, tables_dir), lake)


def bronze_quarantine(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every raw data line that cannot be loaded, read back from the
    per-batch quarantine folder."""
    lake = Lake(fresh_folder(spark, "lake"))
    lines = raw_csv.landed_lines(read_feed_files(spark, tables_dir))
    bad = raw_csv.bad_lines(raw_csv.parse_data_lines(raw_csv.data_lines(lines)))
    write_batches(bad.select(*[f.name for f in QUARANTINE_SCHEMA.fields]), lake.quarantine(), fmt=lake.fmt)
    stored = read_table(spark, lake.quarantine(), QUARANTINE_SCHEMA, lake.fmt)
    return stored.select("path", "line_no", "text", BATCH, "feed", "reason")


def scan_csv(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Landed order files as typed rows with the declared orders schema,
    keeping only lines that load cleanly."""
    lines = raw_csv.landed_lines(read_feed_files(spark, tables_dir))
    parsed = raw_csv.parse_data_lines(raw_csv.data_lines(lines), feeds=("orders",))
    return parsed.where("good").select(
        "path", "line_no", *schemas.column_names("orders"), BATCH
    )


def conform_order_items(files: DataFrame) -> DataFrame:
    """Well-shaped order-line CSV rows with typed fields; fields that do not
    convert are NULL and counted in ``type_errors`` instead of dropping the line."""
    lines = raw_csv.landed_lines(files)
    parsed = raw_csv.parse_data_lines(raw_csv.data_lines(lines), feeds=("order_items",))
    return parsed.where("well_shaped").select(
        "path", "line_no", *schemas.column_names("order_items"), "type_errors", BATCH
    )


def conform_types(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Order-line rows with conversion failures counted; lines with type errors
    are also written to a quarantine table."""
    lake = Lake(fresh_folder(spark, "lake"))
    conformed = conform_order_items(read_feed_files(spark, tables_dir))
    write_batches(conformed.where(F.col("type_errors") > 0), lake.type_quarantine("order_items"), fmt=lake.fmt)
    return conformed.drop(BATCH)


def validate_feed_headers(spark: SparkSession, tables_dir: str) -> DataFrame:
    return raw_csv.header_checks(read_feed_files(spark, tables_dir))


def feed_completeness(spark: SparkSession, tables_dir: str) -> DataFrame:
    return raw_csv.feed_completeness(read_feed_files(spark, tables_dir))


def scan_parquet(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The order-line feed delivered as Parquet, read against its declared
    schema; a file whose columns or types differ is refused before any row is read."""
    return read_feed(spark, tables_dir, "order_items")


SCAN_PARQUET_SQL = """
SELECT order_id, product_id, quantity, unit_price, total_price, ingest_date FROM feed_order_items
"""


def quarantine_reason_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quarantined raw lines per feed, batch and reason, to watch the damage in
    landed files over time."""
    lines = raw_csv.landed_lines(read_feed_files(spark, tables_dir))
    bad = raw_csv.bad_lines(raw_csv.parse_data_lines(raw_csv.data_lines(lines)))
    return bad.groupBy("feed", BATCH, "reason").agg(F.count(F.lit(1)).alias("lines"))
