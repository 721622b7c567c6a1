"""Bounded-memory frequency sketches.

``heavy_hitters`` finds the values that occur on at least a given share of
rows in one pass. Each task keeps a Misra-Gries summary of at most ``k``
counters over its Arrow batches (memory independent of how many distinct
values it sees); the per-task summaries are tiny and are merged by summing
their counters, which keeps the Misra-Gries guarantee: every estimate is at
most the true count and at least the true count minus ``n / (k + 1)``.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

_NULL_TOKEN = "\u0000null"


def _reduce(counts: dict, k: int) -> dict:
    """Misra-Gries compaction: keep at most ``k`` counters."""
    if len(counts) <= k:
        return counts
    cut = sorted(counts.values(), reverse=True)[k]
    return {key: c - cut for key, c in counts.items() if c > cut}


def _summaries(column: str, k: int):
    def summarize(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counts: dict = {}
        seen = 0
        for pdf in batches:
            values = pdf[column].fillna(_NULL_TOKEN)
            seen += len(values)
            for key, c in values.value_counts(sort=False).items():
                counts[key] = counts.get(key, 0) + int(c)
            counts = _reduce(counts, k)
        rows = [(None if key == _NULL_TOKEN else key, c, 0) for key, c in counts.items()]
        rows.append((None, 0, seen))
        yield pd.DataFrame(rows, columns=["value", "count", "rows"])

    return summarize


def heavy_hitters(df: DataFrame, column: str, share: float, error: float | None = None) -> DataFrame:
    """Values of a string ``column`` on at least ``share`` of the rows.

    ``error`` (default ``share / 2``) bounds how far ``estimate`` may fall
    below the true count, as a fraction of all rows. Every value at or above
    ``share`` is returned; no value below ``share - error`` is. NULL counts as
    a value.
    """
    error = share / 2 if error is None else error
    k = int(math.ceil(1.0 / error))
    schema = T.StructType(
        [
            T.StructField("value", T.StringType()),
            T.StructField("count", T.LongType()),
            T.StructField("rows", T.LongType()),
        ]
    )
    parts = df.select(F.col(column).cast("string").alias(column)).mapInPandas(
        _summaries(column, k), schema
    )
    # Per-task summaries hold at most k + 1 rows each; summing them is the merge.
    # The merged summary is small (k + 1 rows per task), so it is kept once and
    # both the total row count and the counters are read from it: the data
    # itself is scanned a single time.
    merged = (
        parts.groupBy("value", (F.col("rows") > 0).alias("_total"))
        .agg(F.sum("count").alias("count"), F.sum("rows").alias("rows"))
        .persist()
    )
    n = merged.where("_total").agg(F.sum("rows")).first()[0] or 0
    return merged.where(
        ~F.col("_total") & (F.col("count") >= F.lit(n * (share - error)))
    ).select(F.col("value").alias(column), F.col("count").alias("estimate"))


def distinct_summaries(df: DataFrame, day: str, value: str, size: int = 16) -> DataFrame:
    """One row per ``day``: a mergeable sketch of the distinct values, of at most 2^``size`` bytes.

    Merged sketches estimate the distinct values of several days together; with the
    default size the error has a standard deviation of 0.4 %. NULLs don't count.
    """
    return df.groupBy(day).agg(F.hll_sketch_agg(value, size).alias("sketch"))


def distinct_in_spans(summaries: DataFrame, day: str, span_days: list[int], *sums: str) -> DataFrame:
    """Estimated distinct values in the spans that end on each ``day`` of ``summaries``.

    Returns ``last_date``, ``span_days``, ``distinct`` and the sums of the columns
    ``sums`` over the span. Only the summaries are read.
    """
    spans = F.explode(F.array(*[F.lit(n) for n in span_days])).alias("span_days")
    reach = summaries.select("*", spans).withColumn("_ahead", F.explode(F.sequence(F.lit(0), F.col("span_days") - 1)))
    ends = summaries.select(F.col(day).alias("last_date"))
    return (
        reach.withColumn("last_date", F.date_add(day, F.col("_ahead")))
        .join(ends, "last_date", "left_semi")
        .groupBy("last_date", "span_days")
        .agg(F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("distinct"), *[F.sum(s).alias(s) for s in sums])
    )
