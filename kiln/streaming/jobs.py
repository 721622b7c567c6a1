"""Streaming versions of ingest, cleaning, balances and merges.

Every stream reads files as they land in a folder (Parquet with the feed's
declared schema, batch folders ``ingest_date=<date>``), keeps its progress in
a checkpoint folder, and is run until all landed files are processed
(``availableNow``); running it again later picks up only new files.

Sinks are made exactly-once with ``foreachBatch``: each micro-batch first
writes what it received into a partition named by its epoch (a replayed
epoch overwrites its own partition, never adds to it), then stores what changed
for just the batches and keys it touched, again in partitions of its own. Aggregations that Spark can keep in its
state store (the inventory balance, the hourly revenue windows) use it
directly.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from kiln import schemas
from kiln.operators.matching import rows_of_keys
from kiln.operators.merge import read_latest, store_changes
from kiln.operators.rules import apply_rules
from kiln.operators.versioning import apply_upsert_batch, batch_schema, current_state
from kiln.plans import gold
from kiln.plans.bronze import QUARANTINE_SCHEMA
from kiln.plans.history import FACT_SCHEMA, ORDER_STATE_COLUMNS, ORDER_STATE_STATUSES
from kiln.plans.pipeline import silver_schema
from kiln.plans.sales import daily_revenue
from kiln.plans.silver import CLEANERS, clean_orders, inventory_rules
from kiln.sources import raw_csv
from kiln.sources.lake import Lake
from kiln.sources.tables import files_per_folder, read_table, write_batches

BATCH = schemas.BATCH_COLUMN
EPOCH = "epoch"
BYTES_PER_TRIGGER = 1 << 30


def read_landing(spark: SparkSession, folder: str, schema: T.StructType, dates_per_trigger: int | None = None) -> DataFrame:
    """A stream of the rows of files landing under ``folder``.

    A micro-batch takes files up to 1 GB, at least one. Each micro-batch costs the same
    round of state and table writes, so their number follows the amount of data and
    not the number of files it came in. ``dates_per_trigger`` limits batch dates
    instead: a micro-batch takes as many files as that many dates have on average.
    """
    reader = spark.readStream.schema(schema).option("basePath", folder)
    if dates_per_trigger is None:
        return reader.option("maxBytesPerTrigger", BYTES_PER_TRIGGER).parquet(folder)
    files = round(dates_per_trigger * files_per_folder(spark, folder))
    return reader.option("maxFilesPerTrigger", files).parquet(folder)


def run_until_caught_up(writer, checkpoint: str) -> None:
    """Start a stream, process every file landed so far, then stop."""
    query = writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def _cached(process):
    """Keep a micro-batch in memory and on disk while ``process(df, epoch)`` reads it repeatedly."""

    def run(df: DataFrame, epoch: int) -> None:
        df.persist()
        try:
            process(df, epoch)
        finally:
            df.unpersist()

    return run


def _store_epoch(df: DataFrame, path: str, epoch: int) -> None:
    """Keep a micro-batch's rows under its own epoch partition (replay-safe)."""
    (
        df.withColumn(EPOCH, F.lit(epoch).cast("bigint"))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(BATCH, EPOCH)
        .parquet(path)
    )


def _received(spark: SparkSession, path: str, schema: T.StructType, dates) -> DataFrame:
    """Every row received so far for the given batch dates, over all epochs."""
    with_epoch = T.StructType(schema.fields + [T.StructField(EPOCH, T.LongType())])
    rows = read_table(spark, path, with_epoch)
    return rows.where(F.col(BATCH).isin(*[F.lit(str(d)).cast("date") for d in dates])).drop(EPOCH)


def _dates_in(df: DataFrame) -> list:
    return sorted(r[0] for r in df.select(BATCH).distinct().collect() if r[0] is not None)


# Net stock per product from the movement stream.

BALANCE_SCHEMA = T.StructType(
    [
        T.StructField("product_id", T.StringType()),
        T.StructField("stock_quantity", T.LongType()),
        T.StructField("last_updated", T.TimestampNTZType()),
    ]
)


def inventory_balance(spark: SparkSession, landing: str, lake: Lake) -> DataFrame:
    """Net stock and last movement per product, kept in the stream's state store.

    Movements are cleaned row by row (zero and after-cutoff movements
    dropped); the running sums live in the checkpointed state, and each
    micro-batch replaces the balance table with the complete current result.
    """
    stream = read_landing(spark, landing, schemas.feed_schema("inventory_updates"))
    balances = apply_rules(stream, inventory_rules()).groupBy("product_id").agg(
        F.sum(F.col("change").cast("bigint")).alias("stock_quantity"),
        F.max("timestamp").alias("last_updated"),
    )
    path = lake.gold("stream_inventory_balance")

    def publish(df: DataFrame, epoch: int) -> None:
        df.write.mode("overwrite").parquet(path)

    run_until_caught_up(
        balances.writeStream.outputMode("complete").foreachBatch(publish),
        lake.state("stream_inventory_balance_checkpoint"),
    )
    return read_table(spark, path, BALANCE_SCHEMA)


# Movements passed once per id.

MOVEMENT_SCHEMA = schemas.feed_schema("inventory_updates")


def dedup_movements(spark: SparkSession, landing: str, lake: Lake) -> DataFrame:
    """Cleaned movements where each update id passes once, whatever the redeliveries.

    Per id the row from the earliest batch wins (then the smallest product,
    timestamp and change, NULLs last). The best row of every id seen so far lives
    in the stream's checkpointed state, so neither a redelivery nor a restart
    lets an id pass again. A micro-batch publishes the ids it saw, with the
    state's row, in a partition of its own.
    """
    order = ["product_id", "timestamp", "change"]
    ranked = F.struct(BATCH, *[x for c in order for x in (F.col(c).isNull().alias(f"no_{c}"), F.col(c))])
    passed = (
        apply_rules(read_landing(spark, landing, MOVEMENT_SCHEMA), inventory_rules())
        .where(F.col("update_id").isNotNull())
        .groupBy("update_id")
        .agg(F.min(ranked).alias("first"))
        .select("update_id", *[F.col(f"first.{c}").alias(c) for c in (*order, BATCH)])
    )
    path = lake.gold("stream_dedup_inventory_updates")

    def publish(df: DataFrame, epoch: int) -> None:
        store_changes(path, MOVEMENT_SCHEMA, "update_id", None, df, epoch)

    run_until_caught_up(
        passed.writeStream.outputMode("update").foreachBatch(publish),
        lake.state("stream_dedup_checkpoint"),
    )
    return read_latest(spark, path, MOVEMENT_SCHEMA, "update_id")


# Current-state orders from the order stream.


def orders_upsert(spark: SparkSession, landing: str, lake: Lake) -> DataFrame:
    """Order deliveries merged into a current-state table as they stream in.

    A micro-batch stores what it received, re-cleans each batch date it
    touched from everything received for that date, and replaces those dates'
    partitions of the current-state table, which is resolved when it is read.
    """
    schema = schemas.feed_schema("orders")
    stream = read_landing(spark, landing, schema)
    received_path = lake.bronze("stream_orders")
    path = lake.gold("stream_orders_current")

    def merge(df: DataFrame, epoch: int) -> None:
        _store_epoch(df, received_path, epoch)
        dates = _dates_in(df)
        if not dates:
            return
        cleaned = clean_orders(_received(spark, received_path, schema, dates), statuses=ORDER_STATE_STATUSES)
        apply_upsert_batch(path, "order_id", ORDER_STATE_COLUMNS, cleaned, dates)

    run_until_caught_up(stream.writeStream.foreachBatch(_cached(merge)), lake.state("stream_orders_checkpoint"))
    stored = batch_schema(silver_schema("orders"), "order_id", ORDER_STATE_COLUMNS)
    return current_state(read_table(spark, path, stored), "order_id", ORDER_STATE_COLUMNS)


# Running daily revenue from order and line streams.

_SALES_STREAM_COLUMNS = [
    ("feed", T.StringType()),
    ("order_id", T.StringType()),
    ("customer_id", T.StringType()),
    ("order_date", T.TimestampNTZType()),
    ("status", T.StringType()),
    ("product_id", T.StringType()),
    ("quantity", T.IntegerType()),
    ("unit_price", T.DoubleType()),
    ("total_price", T.DoubleType()),
    (BATCH, T.DateType()),
]


def _as_sales_stream(df: DataFrame, feed: str) -> DataFrame:
    cols = []
    for name, dtype in _SALES_STREAM_COLUMNS:
        if name == "feed":
            cols.append(F.lit(feed).alias("feed"))
        elif name in df.columns:
            cols.append(F.col(name).cast(dtype))
        else:
            cols.append(F.lit(None).cast(dtype).alias(name))
    return df.select(*cols)


def daily_revenue_stream(spark: SparkSession, orders_landing: str, items_landing: str, lake: Lake) -> DataFrame:
    """Revenue per order date kept current as order headers and lines stream in.

    Each micro-batch stores its rows, re-cleans the batch dates it touched
    into silver, and recomputes the latest-delivery fact rows of just the
    orders it touched (a later delivery replaces an order's earlier rows, so
    nothing is double counted, late rows included). The revenue per day is
    the aggregate of that fact.
    """
    orders = _as_sales_stream(read_landing(spark, orders_landing, schemas.feed_schema("orders")), "orders")
    items = _as_sales_stream(read_landing(spark, items_landing, schemas.feed_schema("order_items")), "order_items")
    received = {f: lake.bronze(f"stream_{f}") for f in ("orders", "order_items")}
    silver_paths = {f: lake.silver(f"stream_{f}") for f in ("orders", "order_items")}
    fact_path = lake.gold("stream_fact_sales")

    def update(df: DataFrame, epoch: int) -> None:
        touched_dates = {}
        for feed in ("orders", "order_items"):
            part = df.where(F.col("feed") == feed).select(*schemas.column_names(feed), BATCH)
            _store_epoch(part, received[feed], epoch)
            touched_dates[feed] = _dates_in(part)
            if touched_dates[feed]:
                rows = _received(spark, received[feed], schemas.feed_schema(feed), touched_dates[feed])
                write_batches(CLEANERS[feed](rows), silver_paths[feed], batches=touched_dates[feed])
        touched = df.where(F.col("order_id").isNotNull()).select("order_id").distinct().persist()
        s_orders = read_table(spark, silver_paths["orders"], silver_schema("orders"))
        s_items = read_table(spark, silver_paths["order_items"], silver_schema("order_items"))
        rows = gold.fact_sales_latest_by_header_batch(
            rows_of_keys(s_orders, touched, "order_id"), rows_of_keys(s_items, touched, "order_id")
        )
        store_changes(fact_path, FACT_SCHEMA, "order_id", touched, rows, epoch)
        touched.unpersist()

    stream = orders.unionByName(items)
    run_until_caught_up(stream.writeStream.foreachBatch(_cached(update)), lake.state("stream_revenue_checkpoint"))
    return daily_revenue(read_latest(spark, fact_path, FACT_SCHEMA, "order_id"))


# Raw file ingest from landed lines.

LINE_SCHEMA = T.StructType(
    [
        T.StructField("path", T.StringType()),
        T.StructField("line_no", T.LongType()),
        T.StructField("text", T.StringType()),
        T.StructField(BATCH, T.DateType()),
    ]
)


def bronze_ingest_stream(spark: SparkSession, landing: str, lake: Lake) -> DataFrame:
    """Raw CSV lines ingested into bronze and quarantine as they land.

    A micro-batch stores the lines it received, then rebuilds the bronze and
    quarantine partitions of each batch date it touched from every line
    received for that date, with the same parsing as the batch ingest. A file
    is read once (the checkpoint records it); a replay rewrites the same
    partitions. Returns rows loaded and quarantined per (batch, feed).
    """
    stream = read_landing(spark, landing, LINE_SCHEMA)
    received_path = lake.bronze("stream_raw_lines")

    def ingest(df: DataFrame, epoch: int) -> None:
        _store_epoch(df, received_path, epoch)
        dates = _dates_in(df)
        if not dates:
            return
        lines = raw_csv.landed_lines(_received(spark, received_path, LINE_SCHEMA, dates).drop(BATCH))
        parsed = raw_csv.parse_data_lines(raw_csv.data_lines(lines)).persist()
        for feed in schemas.FEEDS:
            write_batches(raw_csv.typed_rows(parsed, feed), lake.bronze(feed), batches=dates)
        write_batches(
            raw_csv.bad_lines(parsed).select(*QUARANTINE_SCHEMA.fieldNames()), lake.quarantine(), batches=dates
        )
        parsed.unpersist()

    run_until_caught_up(stream.writeStream.foreachBatch(ingest), lake.state("stream_bronze_checkpoint"))
    return ingest_status(spark, lake, received_path)


def ingest_status(spark: SparkSession, lake: Lake, received_path: str) -> DataFrame:
    """Rows loaded and quarantined per landed (batch, feed), read from storage."""
    with_epoch = T.StructType(LINE_SCHEMA.fields + [T.StructField(EPOCH, T.LongType())])
    landed = (
        raw_csv.landed_lines(read_table(spark, received_path, with_epoch).drop(BATCH, EPOCH))
        .where(F.col("feed").isin(*schemas.FEEDS) & F.col(BATCH).isNotNull())
        .select(BATCH, "feed")
        .distinct()
    )
    loaded = None
    for feed in schemas.FEEDS:
        counts = (
            read_table(spark, lake.bronze(feed), schemas.feed_schema(feed))
            .groupBy(BATCH)
            .agg(F.count(F.lit(1)).alias("rows_loaded"))
            .select(BATCH, F.lit(feed).alias("feed"), "rows_loaded")
        )
        loaded = counts if loaded is None else loaded.unionByName(counts)
    quarantined = (
        read_table(spark, lake.quarantine(), QUARANTINE_SCHEMA)
        .groupBy(BATCH, "feed")
        .agg(F.count(F.lit(1)).alias("rows_quarantined"))
    )
    out = landed.join(loaded, [BATCH, "feed"], "left").join(quarantined, [BATCH, "feed"], "left")
    return out.select(
        BATCH,
        "feed",
        F.coalesce("rows_loaded", F.lit(0)).cast("bigint").alias("rows_loaded"),
        F.coalesce("rows_quarantined", F.lit(0)).cast("bigint").alias("rows_quarantined"),
    )


# Hourly revenue windows with a watermark.

SALES_EVENT_SCHEMA = T.StructType(
    [
        T.StructField("order_id", T.StringType()),
        T.StructField("order_time", T.TimestampType()),
        T.StructField("total_price", T.DoubleType()),
        T.StructField(BATCH, T.DateType()),
    ]
)


HOURLY_SCHEMA = T.StructType(
    [
        T.StructField("window_start", T.TimestampType()),
        T.StructField("window_end", T.TimestampType()),
        T.StructField("lines", T.LongType()),
        T.StructField("revenue", T.DoubleType()),
    ]
)


def hourly_revenue(spark: SparkSession, landing: str, lake: Lake, lateness: str = "40 days") -> DataFrame:
    """Revenue per hour of order time, open hours included.

    Sales events (order time, line total) stream in batch by batch. The watermark
    trails the latest order time seen by ``lateness``; an event older than that
    when it arrives is dropped, so the state store holds a bounded number of
    hours. Orders normally arrive up to 29 days after they were placed, and some
    are dated 10 days ahead of their batch and push the watermark forward, so the
    default leaves room for both and one day more. Every micro-batch publishes
    the new totals of the hours it changed.
    """
    # The watermark only moves between micro-batches: larger ones would let later events pass.
    stream = read_landing(spark, landing, SALES_EVENT_SCHEMA, dates_per_trigger=4)
    windows = (
        stream.withWatermark("order_time", lateness)
        .groupBy(F.window("order_time", "1 hour"))
        .agg(
            F.count(F.lit(1)).alias("lines"),
            F.sum("total_price").alias("revenue"),
        )
        .select(
            F.col("window.start").alias("window_start"),
            F.col("window.end").alias("window_end"),
            "lines",
            "revenue",
        )
    )
    path = lake.gold("stream_hourly_revenue")

    def publish(df: DataFrame, epoch: int) -> None:
        store_changes(path, HOURLY_SCHEMA, "window_start", None, df, epoch)

    run_until_caught_up(
        windows.writeStream.outputMode("update").foreachBatch(publish),
        lake.state("stream_hourly_revenue_checkpoint"),
    )
    return read_latest(spark, path, HOURLY_SCHEMA, "window_start")
