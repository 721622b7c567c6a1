"""Small documents made up for the tests of the corpus operators."""

from __future__ import annotations

import random

from pyspark.sql import DataFrame, SparkSession

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, row string, span string"


def words(rng: random.Random, n: int, size: int = 40) -> str:
    return " ".join(f"w{rng.randrange(size)}{rng.choice(['', ',', 'É'])}" for _ in range(n))


def odd_texts() -> list[tuple[int | None, str | None]]:
    """NULL and empty texts, one word, one long run, repeated rows, repeated and missing ids."""
    return [
        (900, None),
        (901, ""),
        (902, " \n\t "),
        (903, "One"),
        (904, "a" * 30_000),
        (905, "again and again " * 400),
        (906, "twice the same row and nothing else in it"),
        (906, "twice the same row and nothing else in it"),
        (907, "one id"),
        (907, "but another text"),
        (None, "a text without an id"),
    ]


def table(spark: SparkSession, texts: list[tuple[int | None, str | None]]) -> DataFrame:
    """The texts with further columns, some named like columns that operators add."""
    rows = [(i, t, "en", None, len(t or ""), "row", "span") for i, t in texts]
    return spark.createDataFrame(rows, SCHEMA).repartition(3)
