"""Raw CSV files in a landing folder, read line by line.

A delivery lies in ``.../<yyyy-MM-dd>/<feed>/``, in any number of files. Lines end
at a line feed; a carriage return before it stays for the parser. Files of any
size are read by as many tasks as they have splits.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kiln import schemas
from kiln.sources.raw_csv import batch_of_path, feed_of_path
from kiln.sources.tables import date_text

BATCH = schemas.BATCH_COLUMN


def _in_dates(day: Column, dates: Iterable | None) -> Column:
    if dates is None:
        return F.lit(True)
    return day.isin(*[F.lit(date_text(d)).cast("date") for d in dates])


def landed_files(spark: SparkSession, folder: str, dates: Iterable | None = None) -> DataFrame:
    """``path``, ``ingest_date`` and ``feed`` of every file under ``folder``, contents unread.

    Files without a single byte are not listed.
    """
    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(folder)
    day = batch_of_path(F.col("path"))
    return files.where(_in_dates(day, dates)).select("path", day.alias(BATCH), feed_of_path(F.col("path")).alias("feed"))


def read_landing_folder(spark: SparkSession, folder: str, dates: Iterable | None = None) -> DataFrame:
    """Every line under ``folder``: ``path``, ``line_no`` from 1, ``text`` and ``ingest_date``.

    With ``dates``, only the files of these batches are opened.

    A line's number is its place in its split plus the lines of the file's earlier
    splits. The lines per split are counted first, which gives a table of some 30
    bytes per split for all tasks. Should Spark cut the files anew between the two
    readings (its cut depends on the cluster's size), the job fails instead of
    numbering lines wrongly; start it again.
    """
    # Paths in file metadata are encoded as in a URL, where a plus sign would mean a space.
    path = F.url_decode(F.replace(F.col("_metadata.file_path"), F.lit("+"), F.lit("%2B")))
    text = spark.read.option("recursiveFileLookup", "true").option("lineSep", "\n").text(folder)
    lines = text.where(_in_dates(batch_of_path(path), dates)).select(
        path.alias("path"),
        F.col("_metadata.file_block_start").alias("_start"),
        F.monotonically_increasing_id().alias("_place"),
        F.col("value").alias("text"),
    )
    splits = lines.groupBy("path", "_start").agg(F.count(F.lit(1)).alias("_lines"), F.min("_place").alias("_first"))
    earlier = Window.partitionBy("path").orderBy("_start").rowsBetween(Window.unboundedPreceding, -1)
    offset = F.coalesce(F.sum("_lines").over(earlier), F.lit(0)) - F.col("_first") + 1
    offsets = splits.select(F.xxhash64("path", "_start").alias("_split"), offset.alias("_offset"))
    numbered = lines.withColumn("_split", F.xxhash64("path", "_start")).join(F.broadcast(offsets), "_split", "left")
    unknown = F.raise_error(F.lit("files were cut into other splits than before; start the job again")).cast("long")
    return numbered.select(
        "path",
        (F.col("_place") + F.coalesce("_offset", unknown)).alias("line_no"),
        "text",
        batch_of_path(F.col("path")).alias(BATCH),
    )
