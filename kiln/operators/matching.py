"""Picking the rows of some keys from a long history without shuffling all of it."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BITS_PER_KEY = 16


def _bit(key: str, bits: int) -> Column:
    # From 1, as the first bucket of a bitmap starts there.
    return F.pmod(F.xxhash64(key), F.lit(bits)) + 1


def _bitmap(keys: DataFrame, key: str) -> tuple[DataFrame, Column, Column]:
    """Marks of all hashed keys, the bucket where a row's key belongs, and whether it is marked there."""
    place = _bit(key, BITS_PER_KEY * keys.count() + 1)
    at = F.bitmap_bit_position(place)
    marks = keys.where(F.col(key).isNotNull()).groupBy(F.bitmap_bucket_number(place).alias("_bucket"))
    marks = marks.agg(F.bitmap_construct_agg(at).alias("_marks"))
    byte = F.conv(F.hex(F.substring("_marks", F.floor(at / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
    return marks, F.bitmap_bucket_number(place), F.floor(byte / F.pow(F.lit(2), at % 8)) % 2 == 1


def with_likely_match(rows: DataFrame, keys: DataFrame, key: str, flag: str) -> DataFrame:
    """All ``rows``, with ``flag`` true if their ``key`` is in ``keys``, and for about one in 16 others.

    Nothing is shuffled, only a bitmap of about two bytes per key goes to all tasks.
    ``keys`` should be stored, as it is read twice.
    """
    marks, bucket, marked = _bitmap(keys, key)
    joined = rows.join(F.broadcast(marks), bucket == F.col("_bucket"), "left")
    return joined.select(*rows.columns, F.coalesce(marked, F.lit(False)).alias(flag))


def rows_of_keys(rows: DataFrame, keys: DataFrame, key: str) -> DataFrame:
    """The ``rows`` whose ``key`` is in ``keys``, like a left semi join.

    A bitmap of hashed keys, about two bytes per key, goes to all tasks first. It
    leaves out most other rows where they are, so that the join shuffles little
    more than the rows it returns. ``keys`` should be stored, as it is read twice.
    """
    marks, bucket, marked = _bitmap(keys, key)
    near = rows.join(F.broadcast(marks), bucket == F.col("_bucket")).where(marked)
    # A semi join would be moved ahead of the bitmap, an inner join stays behind it.
    return near.join(keys.select(key).distinct(), key).select(*rows.columns)
