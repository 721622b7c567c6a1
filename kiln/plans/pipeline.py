"""Layer runs and the daily job: raw files to bronze, silver, gold and warehouse.

Each layer run finishes every independent table, records a status per table,
and only then raises :class:`LayerFailure` if any table failed. Every write
replaces exactly what the run owns (a batch partition in bronze and silver,
the whole table in gold, a date in the warehouse, guarded against partial
loads), so a stopped run is repaired by starting it again: no manual cleanup,
no doubled rows. Status tables are small (one row per table and batch) and are
returned as DataFrames built from collected rows, so they do not change when
later runs rewrite the layers.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from kiln import schemas
from kiln.operators.concurrency import run_independent
from kiln.plans import gold as gold_plans
from kiln.plans.bronze import LayerFailure, ingest_bronze, landed_feed_batches
from kiln.plans.silver import CLEANERS, reject_schema, rejected_rows
from kiln.session import fresh_folder
from kiln.sources import raw_csv
from kiln.sources.feeds import read_feed, read_feed_files
from kiln.sources.lake import Lake
from kiln.sources.landing import landed_files, read_landing_folder
from kiln.sources.publication import Publication, visible_rows
from kiln.sources.synced import ACTIONS, SyncedTable
from kiln.sources.tables import read_table, rows_per_batch, write_batches, write_snapshot
from kiln.sources.warehouse import PartialLoad, Target, load_date

BATCH = schemas.BATCH_COLUMN

# Which gold table feeds which warehouse target, by default.
DEFAULT_EXPORTS = {
    "fact_sales": "fact_sales",
    "dim_products": "dim_product",
    "current_inventory": "current_inventory",
}


class MissingFeeds(RuntimeError):
    """A batch date lacks one or more feeds; the others were loaded."""


def silver_schema(feed: str) -> T.StructType:
    schema = schemas.feed_schema(feed)
    if feed == "orders":
        return T.StructType(
            [
                T.StructField(f.name, T.DateType(), True) if f.name == "order_date" else f
                for f in schema.fields
            ]
        )
    return schema


GOLD_SCHEMAS = {
    "fact_sales": T.StructType(
        [
            T.StructField("order_id", T.StringType()),
            T.StructField("customer_id", T.StringType()),
            T.StructField("product_id", T.StringType()),
            T.StructField("order_date", T.DateType()),
            T.StructField("quantity", T.IntegerType()),
            T.StructField("unit_price", T.DoubleType()),
            T.StructField("total_price", T.DoubleType()),
            T.StructField("status", T.StringType()),
            T.StructField(BATCH, T.DateType()),
        ]
    ),
    "dim_customers": T.StructType(
        [
            T.StructField("customer_id", T.StringType()),
            T.StructField("name", T.StringType()),
            T.StructField("email", T.StringType()),
            T.StructField("address", T.StringType()),
            T.StructField("created_at", T.DateType()),
            T.StructField(BATCH, T.DateType()),
        ]
    ),
    "dim_products": T.StructType(
        [
            T.StructField("product_id", T.StringType()),
            T.StructField("name", T.StringType()),
            T.StructField("category", T.StringType()),
            T.StructField("price", T.DoubleType()),
            T.StructField(BATCH, T.DateType()),
        ]
    ),
    "current_inventory": T.StructType(
        [
            T.StructField("product_id", T.StringType()),
            T.StructField("stock_quantity", T.LongType()),
            T.StructField("last_updated", T.TimestampNTZType()),
            T.StructField(BATCH, T.DateType()),
        ]
    ),
}

LAYER_STATUS_SCHEMA = T.StructType(
    [
        T.StructField("layer", T.StringType()),
        T.StructField("table_name", T.StringType()),
        T.StructField("rows", T.LongType()),
    ]
)


def validate_run_date(value) -> dt.date:
    """A run date as a real calendar date (``yyyy-MM-dd`` text or a date)."""
    if isinstance(value, dt.datetime):
        raise ValueError(f"run date must be a date, not a timestamp: {value!r}")
    if isinstance(value, dt.date):
        return value
    text = str(value)
    try:
        parsed = dt.date.fromisoformat(text)
    except ValueError as exc:
        raise ValueError(f"run date must be yyyy-MM-dd: {value!r}") from exc
    if parsed.isoformat() != text:
        raise ValueError(f"run date must be yyyy-MM-dd: {value!r}")
    return parsed


def _dates(batches: Iterable) -> list[str]:
    return sorted({str(b) for b in batches})


def _in_batches(df: DataFrame, dates: list[str]) -> DataFrame:
    return df.where(F.col(BATCH).isin(*[F.lit(d).cast("date") for d in dates]))


# Silver.


def run_silver(
    spark: SparkSession,
    lake: Lake,
    batches: Iterable,
    bronze: dict[str, DataFrame] | None = None,
    feeds: Iterable[str] = schemas.FEEDS,
) -> list[tuple]:
    """Clean the given bronze batches into silver, and store what cleaning drops.

    ``bronze`` overrides where bronze rows come from (default: the lake's
    bronze tables). Every dropped row goes to the feed's reject table with its
    full values and the first rule it failed. A rerun replaces a batch's clean
    and rejected rows. Returns (table_name, ingest_date, rows_in, rows_out) for
    every batch with bronze rows; raises :class:`LayerFailure` after all
    feeds were attempted if any failed.
    """
    dates, feeds = _dates(batches), list(feeds)

    def rows_of(feed: str) -> DataFrame:
        if bronze is not None:
            return bronze[feed]
        return read_table(spark, lake.bronze(feed), schemas.feed_schema(feed), lake.fmt)

    def clean(feed: str) -> list[tuple]:
        source = rows_of(feed)
        rows_in = rows_per_batch(source, dates)
        rows_out = write_batches(
            CLEANERS[feed](_in_batches(source, dates)), lake.silver(feed), batches=dates, fmt=lake.fmt
        )
        return [
            (feed, dt.date.fromisoformat(d), rows_in[d], rows_out.get(d, 0))
            for d in dates
            if rows_in.get(d, 0) > 0
        ]

    def reject(feed: str) -> dict[str, int]:
        dropped = rejected_rows(feed, _in_batches(rows_of(feed), dates))
        return write_batches(dropped, lake.rejects(feed), batches=dates, fmt=lake.fmt)

    tasks = {feed: (lambda f=feed: clean(f)) for feed in feeds}
    tasks |= {f"{feed} rejects": (lambda f=feed: reject(f)) for feed in feeds}
    results, failures = run_independent(tasks, workers=len(tasks))
    status = [row for feed in feeds for row in results.get(feed, [])]
    if failures:
        raise LayerFailure("silver", _silver_status_df(spark, status), failures)
    return status


SILVER_STATUS_SCHEMA = T.StructType(
    [
        T.StructField("table_name", T.StringType()),
        T.StructField(BATCH, T.DateType()),
        T.StructField("rows_in", T.LongType()),
        T.StructField("rows_out", T.LongType()),
    ]
)


def _silver_status_df(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    return spark.createDataFrame(rows, SILVER_STATUS_SCHEMA)


# Gold.


def read_silver(spark: SparkSession, lake: Lake) -> dict[str, DataFrame]:
    return {f: read_table(spark, lake.silver(f), silver_schema(f), lake.fmt) for f in schemas.FEEDS}


def run_gold(
    spark: SparkSession,
    lake: Lake,
    run_date,
    fact_variant: str = "latest",
    wanted: Iterable[str] = gold_plans.GOLD_TABLES,
) -> list[tuple]:
    """Rebuild the gold tables (or only the ``wanted`` ones) from silver batches up to ``run_date``.

    Returns (table_name, rows_written, ingest_date); raises
    :class:`LayerFailure` after all tables were attempted if any failed.
    """
    run_date = validate_run_date(run_date)
    tables = gold_plans.build_gold(read_silver(spark, lake), run_date, as_of=run_date, fact_variant=fact_variant)

    def write(name: str) -> int:
        return write_snapshot(tables[name].select(*GOLD_SCHEMAS[name].fieldNames()), lake.gold(name), lake.fmt)

    results, failures = run_independent({name: (lambda n=name: write(n)) for name in wanted})
    status = [(name, results[name], run_date) for name in wanted if name in results]
    if failures:
        raise LayerFailure("gold", spark.createDataFrame(status, GOLD_STATUS_SCHEMA), failures)
    return status


GOLD_STATUS_SCHEMA = T.StructType(
    [
        T.StructField("table_name", T.StringType()),
        T.StructField("rows_written", T.LongType()),
        T.StructField(BATCH, T.DateType()),
    ]
)


# Export.


def warehouse_targets(lake: Lake, exports: dict[str, str] | None = None) -> dict[str, tuple[str, Target]]:
    exports = exports or DEFAULT_EXPORTS
    return {src: (dst, Target(lake.warehouse(dst), lake.fmt)) for src, dst in exports.items()}


def run_export(
    spark: SparkSession,
    lake: Lake,
    run_date,
    targets: dict[str, tuple[str, Target]] | None = None,
    gold_rows: dict[str, int] | None = None,
) -> list[tuple]:
    """Append the run date's gold partition of each exported table to its target.

    Returns (target_table, rows_exported, ingest_date). A target already holding
    the date in full is skipped; a partially held date fails the export after
    the other targets were handled.
    """
    run_date = validate_run_date(run_date)
    targets = targets or warehouse_targets(lake)

    def export(source: str, target: Target) -> int:
        rows = read_table(spark, lake.gold(source), GOLD_SCHEMAS[source], lake.fmt).where(
            F.col(BATCH) == F.lit(run_date.isoformat()).cast("date")
        )
        held, _ = load_date(spark, rows, target, run_date, (gold_rows or {}).get(source))
        return held

    results, failures = run_independent(
        {name: (lambda s=source, t=target: export(s, t)) for source, (name, target) in targets.items()}
    )
    status = [(name, results[name], run_date) for _, (name, _t) in targets.items() if name in results]
    if failures:
        first = next(iter(failures.values()))
        if isinstance(first, PartialLoad):
            raise first
        raise LayerFailure("export", spark.createDataFrame(status, EXPORT_STATUS_SCHEMA), failures)
    return status


EXPORT_STATUS_SCHEMA = T.StructType(
    [
        T.StructField("target_table", T.StringType()),
        T.StructField("rows_exported", T.LongType()),
        T.StructField(BATCH, T.DateType()),
    ]
)


# Synchronisation: only what changed since the last run.

SYNC_STATUS_SCHEMA = "target_table string, inserted bigint, updated bigint, deleted bigint, unchanged bigint"
RECORD_KEYS = {"fact_sales": "order_id", "dim_products": "product_id", "current_inventory": "product_id", "dim_customers": "customer_id"}


def synced_targets(lake: Lake, exports: dict[str, str] | None = None) -> dict[str, tuple[str, SyncedTable]]:
    """Warehouse tables that hold the current gold only, by gold table."""
    targets = {}
    for source, name in (exports or DEFAULT_EXPORTS).items():
        schema = T.StructType([f for f in GOLD_SCHEMAS[source].fields if f.name != BATCH])
        targets[source] = name, SyncedTable(lake.warehouse(f"current/{name}"), schema, RECORD_KEYS[source], lake.fmt)
    return targets


def sync_warehouse(
    spark: SparkSession, lake: Lake, targets: dict[str, tuple[str, SyncedTable]] | None = None
) -> list[tuple]:
    """Bring each target in line with the lake's gold table by sending changed records only.

    Returns (target_table, inserted, updated, deleted, unchanged) in records; a
    sale's record is its whole order. Running it again changes nothing.
    """
    targets = targets or synced_targets(lake)

    def sync(source: str, target: SyncedTable) -> dict[str, int]:
        return target.sync(read_table(spark, lake.gold(source), GOLD_SCHEMAS[source], lake.fmt))

    results, failures = run_independent(
        {name: (lambda s=source, t=target: sync(s, t)) for source, (name, target) in targets.items()}
    )
    status = [(name, *[counts[a] for a in ACTIONS]) for name, counts in results.items()]
    if failures:
        raise LayerFailure("warehouse", spark.createDataFrame(status, SYNC_STATUS_SCHEMA), failures)
    return status


# Publication: all tables of a date at once.


def gold_publication(lake: Lake, exports: dict[str, str] | None = None) -> Publication:
    """The warehouse tables that are published together."""
    exports = exports or DEFAULT_EXPORTS
    return Publication(lake.warehouse("published"), {name: GOLD_SCHEMAS[source] for source, name in exports.items()}, lake.fmt)


def publish_gold(spark: SparkSession, lake: Lake, run_date, exports: dict[str, str] | None = None) -> bool:
    """Publish the lake's gold tables of ``run_date`` so that readers see all of them or none."""
    rows = {
        name: read_table(spark, lake.gold(source), GOLD_SCHEMAS[source], lake.fmt).where(
            F.col(BATCH) == F.lit(str(validate_run_date(run_date))).cast("date")
        )
        for source, name in (exports or DEFAULT_EXPORTS).items()
    }
    return gold_publication(lake, exports).publish(rows, run_date)


# The daily job.


def daily_run(
    spark: SparkSession,
    files: DataFrame,
    lake: Lake,
    run_date,
    fact_variant: str = "latest",
    exports: dict[str, str] | None = None,
    required_feeds: Iterable[str] = (),
) -> DataFrame:
    """One day end to end: bronze, silver, gold and export for ``run_date``.

    ``files`` holds the landed lines; for CSV files in a folder, pass
    ``read_landing_folder(spark, folder, [run_date])``.
    Bronze loads only the date's files; silver cleans only that batch; gold is
    rebuilt from silver up to the date; export publishes the date. A feed in
    ``required_feeds`` without files fails the run after the other feeds were
    loaded into bronze (the product catalogue, for one, does not arrive every
    day, so no feed is required by default); a silver failure stops the run
    before gold. Returns (layer, table_name, rows) with bronze and silver rows
    for each feed that landed that day.
    """
    d = validate_run_date(run_date)
    rows: list[tuple] = []
    bronze_status = ingest_bronze(files, lake, batches=[d]).collect()
    present = {r.feed for r in bronze_status if r.ingest_date == d}
    for r in sorted(bronze_status, key=lambda r: r.feed):
        rows.append(("bronze", r.feed, r.rows_loaded))
    missing = [f for f in required_feeds if f not in present]
    if missing:
        raise MissingFeeds(f"batch {d} lacks feeds {missing}; the others were loaded")
    for table, _, _, rows_out in sorted(run_silver(spark, lake, [d])):
        rows.append(("silver", table, rows_out))
    gold_rows = {}
    for table, written, _ in run_gold(spark, lake, d, fact_variant):
        rows.append(("gold", table, written))
        gold_rows[table] = written
    for target, held, _ in run_export(spark, lake, d, warehouse_targets(lake, exports), gold_rows):
        rows.append(("export", target, held))
    return spark.createDataFrame(rows, LAYER_STATUS_SCHEMA)


def landed_dates(files: DataFrame) -> list[dt.date]:
    """Batch dates present in the landed paths, ascending."""
    return sorted({d for d, _ in landed_feed_batches(raw_csv.landed_lines(files))})


def lines_by_batch(files: DataFrame, lake: Lake, dates: Iterable) -> DataFrame:
    """The landed lines of ``dates``, stored by batch, so that a run for one date reads no other."""
    lines = files.withColumn(BATCH, raw_csv.batch_of_path(F.col("path"))).select("path", "line_no", "text", BATCH)
    path = lake.state("landed_lines")
    write_batches(_in_batches(lines, _dates(dates)), path, batches=dates, fmt=lake.fmt)
    return read_table(files.sparkSession, path, lines.schema, lake.fmt)


def load_history(spark: SparkSession, files: DataFrame, lake: Lake, before) -> None:
    """Bring bronze and silver up to date for every landed batch before ``before``.

    Batches are independent in bronze and silver, so all earlier batches load
    in one job per table instead of one daily run each.
    """
    before = validate_run_date(before)
    earlier = [d for d in landed_dates(files) if d < before]
    if earlier:
        ingest_bronze(files, lake, batches=earlier)
        run_silver(spark, lake, earlier)


def backfill(spark: SparkSession, files: DataFrame, lake: Lake, dates: Iterable | None = None) -> list[dt.date]:
    """Run the daily job for each landed date in ascending order.

    Progress is recorded in a state table after each completed date, so a
    stopped backfill resumes from the first date not completed; rerunning a
    completed range changes nothing. Returns the dates run by this call.
    """
    state_path = lake.state("backfill_completed")
    state_schema = T.StructType([T.StructField(BATCH, T.DateType())])
    done = {r[0] for r in read_table(spark, state_path, state_schema, lake.fmt).collect()}
    wanted = sorted(validate_run_date(d) for d in dates) if dates is not None else landed_dates(files)
    ran = []
    wanted = [d for d in wanted if d not in done]
    files = lines_by_batch(files, lake, wanted)
    for d in wanted:
        daily_run(spark, files, lake, d)
        spark.createDataFrame([(d,)], state_schema).write.format(lake.fmt).mode("append").save(state_path)
        ran.append(d)
    return ran


def warehouse_snapshot_counts(
    spark: SparkSession, lake: Lake, dates: Iterable | None = None, exports: dict[str, str] | None = None
) -> DataFrame:
    """Rows each warehouse target holds per date.

    With ``dates`` (for example the dates a backfill completed), every target
    gets a row for every date, 0 when it holds nothing for it.
    """
    counts = None
    names = []
    for source, (name, target) in warehouse_targets(lake, exports).items():
        names.append(name)
        stored = target.read(spark)
        if stored is None:
            continue
        part = stored.groupBy(BATCH).agg(F.count(F.lit(1)).alias("rows")).select(
            F.lit(name).alias("target_table"), BATCH, "rows"
        )
        counts = part if counts is None else counts.unionByName(part)
    if counts is None:
        counts = spark.createDataFrame([], "target_table string, ingest_date date, rows bigint")
    if dates is None:
        return counts
    date_rows = spark.createDataFrame([(validate_run_date(d),) for d in dates], f"{BATCH} date")
    grid = date_rows.select(BATCH, F.explode(F.array(*[F.lit(n) for n in names])).alias("target_table"))
    return grid.join(counts, ["target_table", BATCH], "left").select(
        "target_table", BATCH, F.coalesce("rows", F.lit(0)).cast("bigint").alias("rows")
    )


def completed_backfill_dates(spark: SparkSession, lake: Lake) -> list[dt.date]:
    state_schema = T.StructType([T.StructField(BATCH, T.DateType())])
    return sorted({r[0] for r in read_table(spark, lake.state("backfill_completed"), state_schema, lake.fmt).collect()})


LANDING_STATUS_SCHEMA = (
    "ingest_date date, feed string, files bigint, rows_read bigint, rows_loaded bigint, "
    "rows_quarantined bigint, rows_cleaned bigint, rows_rejected bigint"
)


def load_landing_folder(spark: SparkSession, folder: str, lake: Lake, dates: Iterable | None = None) -> DataFrame:
    """Load the CSV files under ``folder`` into bronze and silver, and account for every row.

    All files of one feed and date form one batch, however it is split; a batch
    whose files hold nothing but headers is empty. Without ``dates``, every batch
    is loaded. Loading a batch again replaces its rows in all tables, quarantined
    and rejected ones included.

    Returns one row per (ingest_date, feed) with a file: ``rows_read`` equals
    ``rows_loaded`` plus ``rows_quarantined``, and ``rows_loaded`` equals
    ``rows_cleaned`` plus ``rows_rejected``.
    """
    listed = landed_files(spark, folder, dates).where(F.col(BATCH).isNotNull() & F.col("feed").isin(*schemas.FEEDS))
    files = {(r[0], r[1]): r["count"] for r in listed.groupBy(BATCH, "feed").count().collect()}
    if not files:
        return spark.createDataFrame([], LANDING_STATUS_SCHEMA)
    days = sorted({d for d, _ in files})
    loaded = ingest_bronze(read_landing_folder(spark, folder, days), lake, batches=days, landed=sorted(files)).collect()
    cleaned = {(d, feed): n for feed, d, _, n in run_silver(spark, lake, days)}
    tasks = {
        feed: (lambda f=feed: rows_per_batch(read_table(spark, lake.rejects(f), reject_schema(f), lake.fmt), days))
        for feed in schemas.FEEDS
    }
    rejected, failures = run_independent(tasks)
    if failures:
        raise next(iter(failures.values()))
    rows = [
        (
            r.ingest_date,
            r.feed,
            files[r.ingest_date, r.feed],
            r.rows_loaded + r.rows_quarantined,
            r.rows_loaded,
            r.rows_quarantined,
            cleaned.get((r.ingest_date, r.feed), 0),
            rejected[r.feed][r.ingest_date.isoformat()],
        )
        for r in loaded
    ]
    return spark.createDataFrame(rows, LANDING_STATUS_SCHEMA)


# Jobs over a folder holding the landed-lines and typed feed tables.


def silver_layer(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Silver for every batch of the typed feeds (standing as bronze), with
    rows read and written per table and batch."""
    lake = Lake(fresh_folder(spark, "lake"))
    bronze = {f: read_feed(spark, tables_dir, f) for f in schemas.FEEDS}
    dates = set()
    for df in bronze.values():
        dates |= {r[0] for r in df.select(BATCH).distinct().collect() if r[0] is not None}
    status = run_silver(spark, lake, dates, bronze=bronze)
    return _silver_status_df(spark, status)


def gold_layer(spark: SparkSession, tables_dir: str, run_date=None, fact_variant: str = "latest") -> DataFrame:
    """Gold rebuilt from silver of every typed-feed batch, rows per table."""
    lake = Lake(fresh_folder(spark, "lake"))
    run_date = run_date or gold_plans.run_date_of(spark, tables_dir)
    bronze = {f: read_feed(spark, tables_dir, f) for f in schemas.FEEDS}
    dates = set()
    for df in bronze.values():
        dates |= {r[0] for r in df.select(BATCH).distinct().collect() if r[0] is not None}
    run_silver(spark, lake, dates, bronze=bronze)
    return spark.createDataFrame(run_gold(spark, lake, run_date, fact_variant), GOLD_STATUS_SCHEMA)


def export_gold(spark: SparkSession, tables_dir: str, run_date=None) -> DataFrame:
    """Publish the run date's gold fact, product dimension and inventory once."""
    lake = Lake(fresh_folder(spark, "lake"))
    run_date = validate_run_date(run_date or gold_plans.run_date_of(spark, tables_dir))
    bronze = {f: read_feed(spark, tables_dir, f) for f in schemas.FEEDS}
    dates = set()
    for df in bronze.values():
        dates |= {r[0] for r in df.select(BATCH).distinct().collect() if r[0] is not None}
    run_silver(spark, lake, [d for d in dates if d <= run_date], bronze=bronze)
    run_gold(spark, lake, run_date)
    run_export(spark, lake, run_date)
    status = run_export(spark, lake, run_date)
    return spark.createDataFrame(status, EXPORT_STATUS_SCHEMA).select(
        "target_table", "rows_exported", BATCH
    )


def daily_batch_run(spark: SparkSession, tables_dir: str, run_date=None) -> DataFrame:
    """The daily job for ``run_date`` (default: the latest landed date) on a
    lake where every earlier landed batch has already been loaded."""
    files = read_feed_files(spark, tables_dir)
    run_date = validate_run_date(run_date or landed_dates(files)[-1])
    lake = Lake(fresh_folder(spark, "lake"))
    load_history(spark, files, lake, run_date)
    return daily_run(spark, files, lake, run_date)


def daily_batch_restart(spark: SparkSession, tables_dir: str, run_date=None) -> DataFrame:
    """A daily run stopped part-way and started again, twice: bronze and part of
    silver were written by the stopped attempt; the final state and status
    equal those of one clean run."""
    files = read_feed_files(spark, tables_dir)
    run_date = validate_run_date(run_date or landed_dates(files)[-1])
    lake = Lake(fresh_folder(spark, "lake"))
    load_history(spark, files, lake, run_date)
    # The stopped attempt: bronze done, silver written for two feeds only.
    ingest_bronze(files, lake, batches=[run_date])
    partial = {
        f: read_table(spark, lake.bronze(f), schemas.feed_schema(f), lake.fmt)
        for f in ("customers", "orders")
    }
    for feed, rows in partial.items():
        rows = _in_batches(rows, [run_date.isoformat()])
        write_batches(CLEANERS[feed](rows), lake.silver(feed), batches=[run_date], fmt=lake.fmt)
    daily_run(spark, files, lake, run_date)
    return daily_run(spark, files, lake, run_date)


def backfill_all_batches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every landed date run in order from empty layers; rows each warehouse
    target holds per date."""
    files = read_feed_files(spark, tables_dir)
    lake = Lake(fresh_folder(spark, "lake"))
    backfill(spark, files, lake)
    return warehouse_snapshot_counts(spark, lake, completed_backfill_dates(spark, lake))


def warehouse_change_sync(
    spark: SparkSession, tables_dir: str, previous_date: str = "2025-09-29", run_date: str = "2025-09-30"
) -> DataFrame:
    """Warehouse tables taken from one day's gold to the next by sending changed records only."""
    lake = Lake(fresh_folder(spark, "lake"))
    feeds = ("orders", "order_items", "products", "inventory_updates")
    bronze = {f: read_feed(spark, tables_dir, f) for f in feeds}
    dates = {r[0] for df in bronze.values() for r in df.select(BATCH).distinct().collect()}
    last = validate_run_date(run_date)
    run_silver(spark, lake, [d for d in dates if d <= last], bronze=bronze, feeds=feeds)
    for day in (previous_date, run_date):
        run_gold(spark, lake, day, wanted=list(DEFAULT_EXPORTS))
        status = sync_warehouse(spark, lake)
    return spark.createDataFrame(status, SYNC_STATUS_SCHEMA)


def publish_gold_together(
    spark: SparkSession, tables_dir: str, previous_date: str = "2025-09-29", run_date: str = "2025-09-30"
) -> DataFrame:
    """What warehouse readers see before, during and after a publication that stops midway."""
    lake = Lake(fresh_folder(spark, "lake"))
    feeds = ("orders", "order_items", "products", "inventory_updates")
    bronze = {f: read_feed(spark, tables_dir, f) for f in feeds}
    dates = {r[0] for df in bronze.values() for r in df.select(BATCH).distinct().collect()}
    last = validate_run_date(run_date)
    run_silver(spark, lake, [d for d in dates if d <= last], bronze=bronze, feeds=feeds)
    for day in (previous_date, run_date):
        run_gold(spark, lake, day, wanted=list(DEFAULT_EXPORTS))
        if day == previous_date:
            publish_gold(spark, lake, day)
    publication, seen = gold_publication(lake), []

    def look(moment: str) -> None:
        seen.extend((moment, *row) for row in visible_rows(spark, publication, (previous_date, run_date)))

    look("before")
    # The stopped attempt: one table was sent, the others were not.
    source, name = next(iter(DEFAULT_EXPORTS.items()))
    publication.send(name, read_table(spark, lake.gold(source), GOLD_SCHEMAS[source], lake.fmt), run_date)
    look("stopped")
    publish_gold(spark, lake, run_date)
    look("published")
    return spark.createDataFrame(seen, "moment string, target_table string, previous_rows bigint, new_rows bigint")


def _records_sql(source: str, columns: str, key: str, order: str) -> str:
    """Each record of a table with all its rows as one sorted list."""
    return f"SELECT {key} AS k, list(ROW({columns}) ORDER BY {order}) AS v FROM {source} GROUP BY {key}"


def _changes_sql() -> str:
    fact = "order_id, customer_id, product_id, order_date, quantity, unit_price, total_price, status"
    tables = {
        "fact_sales": ("fact_sales_latest", fact, "order_id"),
        "dim_product": ("dim_products", "product_id, name, category, price", "product_id"),
        "current_inventory": ("current_inventory", 'product_id, stock_quantity, last_updated', "product_id"),
    }
    models = ", ".join(
        [gold_plans.SILVER_CTES_SQL, gold_plans.FACT_SALES_LATEST_CTE_SQL, gold_plans.DIM_PRODUCTS_CTE_SQL, gold_plans.CURRENT_INVENTORY_CTE_SQL]
    )
    parts = []
    for target, (source, columns, key) in tables.items():
        sides = []
        for day in ("2025-09-29", "2025-09-30"):
            dated = models
            for feed in schemas.FEEDS:
                dated = dated.replace(f"FROM feed_{feed}", f"FROM (SELECT * FROM feed_{feed} WHERE ingest_date <= DATE '{day}') f")
            sides.append(f"(WITH {dated} {_records_sql(source, columns, key, columns)})")
        parts.append(
            f"""SELECT '{target}' AS target_table,
              count(*) FILTER (a.v IS NULL) AS inserted,
              count(*) FILTER (a.v IS NOT NULL AND b.v IS NOT NULL AND a.v IS DISTINCT FROM b.v) AS updated,
              count(*) FILTER (b.v IS NULL) AS deleted,
              count(*) FILTER (a.v IS NOT DISTINCT FROM b.v) AS unchanged
            FROM {sides[0]} a FULL JOIN {sides[1]} b ON a.k IS NOT DISTINCT FROM b.k"""
        )
    return " UNION ALL ".join(parts)


WAREHOUSE_CHANGE_SYNC_SQL = _changes_sql()
