"""Typed raw feeds delivered as Parquet, read against their declared schema."""

from __future__ import annotations

import uuid

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from kiln import schemas

# Values at the very end of each type's range. A file without a column reads as if
# it held this value in every row; other files can skip all their rows by statistics.
_ABSENT = {
    "string": f"'\U0010ffff{uuid.uuid4().hex}'",
    "int": "-2147483648",
    "bigint": "-9223372036854775808",
    "double": "-1.7976931348623157E308D",
    "date": "DATE'0001-01-01'",
    "timestamp_ntz": "TIMESTAMP_NTZ'0001-01-01 00:00:00'",
}


class SchemaMismatch(ValueError):
    """A stored file's columns or types differ from the declared schema."""


def _check_schema(stored: T.StructType, declared: T.StructType, source: str) -> None:
    stored_types = {f.name: f.dataType for f in stored.fields}
    problems = []
    for field in declared.fields:
        if field.name not in stored_types:
            problems.append(f"missing column {field.name}")
        elif stored_types[field.name] != field.dataType:
            problems.append(
                f"column {field.name} is {stored_types[field.name].simpleString()}, "
                f"declared {field.dataType.simpleString()}"
            )
    if problems:
        raise SchemaMismatch(f"{source}: " + "; ".join(problems))


def _files_without_a_column(spark: SparkSession, path: str, schema: T.StructType) -> list[str]:
    """Files that may lack a declared column, found by one job over all files.

    Each column is given a default for files that don't have it, and is searched
    for that default. Files that have the column are skipped by their statistics.
    """
    partitions = spark.read.schema(schema).parquet(path).inputFiles()[:1]
    stored = [f for f in schema.fields if not partitions or f"/{f.name}=" not in partitions[0]]
    absent = {f.name: _ABSENT[f.dataType.simpleString()] for f in stored}
    marked = T.StructType(
        [T.StructField(f.name, f.dataType, True, {"EXISTS_DEFAULT": absent[f.name]} if f in stored else {}) for f in schema.fields]
    )
    missing = F.lit(False)
    for name, value in absent.items():
        missing = missing | (F.col(name) == F.expr(value))
    rows = spark.read.schema(marked).parquet(path).where(missing)
    return [r[0] for r in rows.select(F.input_file_name()).distinct().collect()]


def scan_parquet(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read Parquet at ``path`` with a declared schema, refusing other layouts.

    Every file must contain each declared column with exactly the declared type;
    otherwise the read fails before any row is returned. However many files there
    are, one job compares their types and one looks for missing columns, both by
    footers and statistics. Extra stored columns are not read, and a file without
    rows can't lack a column.
    """
    table = spark.read.parquet(path)
    _check_schema(table.schema, schema, path)
    if len(table.inputFiles()) > 1:
        try:
            merged = spark.read.option("mergeSchema", "true").parquet(path).schema
        except Py4JJavaError as error:
            if "CANNOT_MERGE_SCHEMAS" not in str(error.java_exception):
                raise
            raise SchemaMismatch(f"{path}: files with different types: {error.java_exception.getMessage()}") from error
        _check_schema(merged, schema, path)
        for file in _files_without_a_column(spark, path, schema):
            _check_schema(spark.read.option("basePath", path).parquet(file).schema, schema, file)
    return spark.read.schema(schema).parquet(path)


def feed_path(tables_dir: str, feed: str) -> str:
    return f"{tables_dir.rstrip('/')}/{schemas.FEED_TABLES[feed]}.parquet"


def read_feed(spark: SparkSession, tables_dir: str, feed: str) -> DataFrame:
    """One typed feed (all batches) from a folder of ``feed_<name>.parquet`` tables."""
    return scan_parquet(spark, feed_path(tables_dir, feed), schemas.feed_schema(feed))


def read_feed_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Landed raw CSV files, one row per text line (path, line_no, text)."""
    schema = T.StructType(
        [
            T.StructField("path", T.StringType()),
            T.StructField("line_no", T.LongType()),
            T.StructField("text", T.StringType()),
        ]
    )
    return scan_parquet(spark, f"{tables_dir.rstrip('/')}/feed_files.parquet", schema)
