"""Landed raw CSV files, one row per text line, parsed by declared schema.

Layout of a landed file: ``.../<yyyy-MM-dd>/<feed>/<file>.csv``; the folder
date is the batch (``ingest_date``), the folder after it the feed. Line 1 is
the header. Before parsing, one trailing carriage return is removed from
every line and a byte-order mark from the start of line 1; empty lines are
ignored. A data line is *good* when it is well-formed CSV with exactly the
feed's declared number of fields and every non-empty field converts strictly
to its declared type; every other non-empty data line is *bad* and goes to
quarantine with its raw text and location.

All parsing is one projection over the lines (no shuffle, no Python).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from kiln import schemas
from kiln.functions.csv_text import (
    BYTE_ORDER_MARK,
    conversion_failed,
    convert,
    day_first_as_iso,
    fields,
    is_well_formed,
    strip_bom,
    strip_line_end,
)

PATH_PATTERN = r"(?:^|/)([0-9]{4}-[0-9]{2}-[0-9]{2})/([^/]+)/[^/]+$"
BATCH = schemas.BATCH_COLUMN


def batch_of_path(path: Column) -> Column:
    return F.regexp_extract(path, PATH_PATTERN, 1).try_cast("date")


def feed_of_path(path: Column) -> Column:
    return F.nullif(F.regexp_extract(path, PATH_PATTERN, 2), F.lit(""))


def landed_lines(files: DataFrame) -> DataFrame:
    """Lines with their batch, feed, normalised text and header / empty flags.

    The batch comes from the path, unless ``files`` has it as ``ingest_date``: lines
    that are stored by batch are then only read for the batches asked for.
    """
    line = strip_line_end(F.col("text"))
    line = F.when(F.col("line_no") == 1, strip_bom(line)).otherwise(line)
    return files.select(
        "path",
        "line_no",
        "text",
        BATCH if BATCH in files.columns else batch_of_path(F.col("path")).alias(BATCH),
        feed_of_path(F.col("path")).alias("feed"),
        line.alias("line"),
        (F.col("line_no") == 1).alias("is_header"),
    )


def data_lines(lines: DataFrame) -> DataFrame:
    """Non-empty lines other than the header."""
    return lines.where(~F.col("is_header") & (F.col("line") != ""))


def _union_columns() -> list[tuple[str, T.DataType]]:
    seen: dict[str, T.DataType] = {}
    for feed in schemas.FEEDS:
        for name, dtype in schemas.FEED_COLUMNS[feed]:
            if name in seen and seen[name] != dtype:
                raise TypeError(f"column {name} has two declared types")
            seen.setdefault(name, dtype)
    return list(seen.items())


UNION_COLUMNS = _union_columns()


def _parse_columns(feed: str, values: Column, count_ok: Column, day_first: bool):
    """Typed values and a type-error count for one feed's declared columns."""
    typed, errors = {}, []
    for i, (name, dtype) in enumerate(schemas.FEED_COLUMNS[feed]):
        raw = F.try_element_at(values, F.lit(i + 1))
        dated = isinstance(dtype, (T.DateType, T.TimestampNTZType))
        value = convert(day_first_as_iso(raw) if day_first and dated else raw, dtype)
        typed[name] = F.when(count_ok, value)
        errors.append(F.when(conversion_failed(raw, value), 1).otherwise(0))
    total = errors[0]
    for e in errors[1:]:
        total = total + e
    return typed, total


def parse_data_lines(data: DataFrame, feeds=schemas.FEEDS, day_first: bool = False) -> DataFrame:
    """Parse data lines of the given feeds into the union of declared columns.

    Adds ``good`` (loads cleanly), ``well_shaped`` (valid CSV with the declared
    field count), ``type_errors`` (non-empty fields that failed to convert) and
    ``reason`` (a short label for bad lines). Columns a feed does not declare
    are NULL on its rows. With ``day_first``, dates may also be written ``dd/MM/yyyy``.
    """
    values = F.col("_values")
    well_formed = is_well_formed(F.col("line"))
    n_fields = F.size(values)
    typed_by_feed, errors_by_feed, width = {}, {}, {}
    for feed in feeds:
        width[feed] = len(schemas.FEED_COLUMNS[feed])
        count_ok = well_formed & (n_fields == width[feed])
        typed_by_feed[feed], errors_by_feed[feed] = _parse_columns(feed, values, count_ok, day_first)
    feed_col = F.col("feed")

    def by_feed(per_feed: dict[str, Column], default: Column) -> Column:
        expr = None
        for feed, col in per_feed.items():
            expr = F.when(feed_col == feed, col) if expr is None else expr.when(feed_col == feed, col)
        return expr.otherwise(default)

    expected = by_feed({f: F.lit(w) for f, w in width.items()}, F.lit(None).cast("int"))
    shaped = well_formed & (n_fields == expected)
    type_errors = by_feed(errors_by_feed, F.lit(0))
    columns = []
    for name, dtype in UNION_COLUMNS:
        per_feed = {f: t[name] for f, t in typed_by_feed.items() if name in t}
        columns.append(
            by_feed(per_feed, F.lit(None).cast(dtype)).cast(dtype).alias(name)
            if per_feed
            else F.lit(None).cast(dtype).alias(name)
        )
    parsed = (
        data.where(feed_col.isin(*feeds))
        .withColumn("_values", fields(F.col("line")))
        .select(
            "path",
            "line_no",
            "text",
            BATCH,
            "feed",
            *columns,
            shaped.alias("well_shaped"),
            F.when(shaped, type_errors).otherwise(F.lit(None).cast("int")).alias("type_errors"),
            well_formed.alias("_well_formed"),
            n_fields.alias("_fields"),
            expected.alias("_expected"),
        )
    )
    parsed = parsed.withColumn(
        "reason",
        F.when(F.col("_expected").isNull(), F.lit("unknown_feed"))
        .when(~F.col("_well_formed"), F.lit("malformed_csv"))
        .when(
            F.col("_fields") != F.col("_expected"),
            F.concat(F.lit("field_count_"), F.col("_fields").cast("string")),
        )
        .when(F.col("type_errors") > 0, F.lit("type_conversion")),
    )
    return parsed.withColumn("good", F.col("reason").isNull()).drop(
        "_well_formed", "_fields", "_expected"
    )


def typed_rows(parsed: DataFrame, feed: str) -> DataFrame:
    """Good rows of one feed with its declared columns and ``ingest_date``."""
    return parsed.where((F.col("feed") == feed) & F.col("good")).select(
        *schemas.column_names(feed), BATCH
    )


def bad_lines(parsed: DataFrame) -> DataFrame:
    """Quarantine rows: raw text exactly as stored, location, batch and reason."""
    return parsed.where(~F.col("good")).select("path", "line_no", "text", BATCH, "feed", "reason")


def header_checks(files: DataFrame) -> DataFrame:
    """One row per file: whether line 1 is exactly the feed's declared header."""
    expected = None
    feed_col = feed_of_path(F.col("path"))
    for feed in schemas.FEEDS:
        h = F.lit(schemas.feed_header(feed))
        expected = F.when(feed_col == feed, h) if expected is None else expected.when(feed_col == feed, h)
    header = strip_bom(strip_line_end(F.col("text")))
    return files.where(F.col("line_no") == 1).select(
        "path",
        feed_col.alias("feed"),
        batch_of_path(F.col("path")).alias(BATCH),
        F.coalesce(header == expected, F.lit(False)).alias("header_ok"),
        F.col("text").startswith(BYTE_ORDER_MARK).alias("has_bom"),
        F.col("text").endswith("\r").alias("crlf"),
    )


def feed_completeness(files: DataFrame) -> DataFrame:
    """Per landed batch date and each of the five feeds: files, data lines and
    whether the feed is present. Missing feeds appear with zero counts.

    The (date, feed) grid comes from exploding the five feed names on the
    distinct dates, not from a join.
    """
    lines = landed_lines(files)
    counts = lines.groupBy(BATCH, "feed").agg(
        F.countDistinct("path").alias("files"),
        F.count(F.when(~F.col("is_header") & (F.col("line") != ""), True)).alias("data_lines"),
    )
    dates = lines.where(F.col(BATCH).isNotNull()).select(BATCH).distinct()
    grid = dates.select(BATCH, F.explode(F.array(*[F.lit(f) for f in schemas.FEEDS])).alias("feed"))
    out = grid.join(counts, [BATCH, "feed"], "left")
    return out.select(
        BATCH,
        "feed",
        F.coalesce(F.col("files"), F.lit(0)).cast("bigint").alias("files"),
        F.coalesce(F.col("data_lines"), F.lit(0)).cast("bigint").alias("data_lines"),
        (F.coalesce(F.col("data_lines"), F.lit(0)) > 0).alias("present"),
    )
