"""Named row rules: predicates that keep a row, with the first failure recorded.

A rule keeps a row when its predicate is true; a NULL predicate counts as a
failure, so a rule on a NULL value always rejects (``price > 0`` drops a NULL
price). Splitting on the first failing rule gives kept and rejected rows from
one pass, and kept plus rejected always rebuild the input.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Rule:
    name: str
    keep: Column

    def fails(self) -> Column:
        return ~F.coalesce(self.keep, F.lit(False))


def first_failed_rule(rules: Sequence[Rule]) -> Column:
    """Name of the first rule the row fails, or NULL when it passes all."""
    if not rules:
        return F.lit(None).cast("string")
    return F.coalesce(*[F.when(r.fails(), F.lit(r.name)) for r in rules])


def apply_rules(df: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Rows passing every rule."""
    cond = F.lit(True)
    for r in rules:
        cond = cond & F.coalesce(r.keep, F.lit(False))
    return df.where(cond)


# Predicates by name, each a Column that keeps the row when true.


def not_null(column: str) -> Column:
    return F.col(column).isNotNull()


def positive(column: str) -> Column:
    return F.col(column) > 0


def non_empty(column: str) -> Column:
    """Neither NULL nor ``""``; a value of only spaces passes."""
    return F.col(column).isNotNull() & (F.col(column) != "")


def non_zero(column: str) -> Column:
    return F.col(column) != 0


def allowed_values(column: str, values: Sequence[str]) -> Column:
    """Exact, case-sensitive membership; NULL fails."""
    return F.col(column).isin(*values)


def not_after_batch_date(column: str, batch_column: str = "ingest_date") -> Column:
    """``column <= batch date``; equal is kept."""
    return F.col(column) <= F.col(batch_column)


def not_after_end_of_batch(column: str, batch_column: str = "ingest_date") -> Column:
    """A zone-free timestamp no later than 23:59:59.999999 of the batch date."""
    return F.col(column) < F.date_add(F.col(batch_column), 1).cast("timestamp_ntz")


def not_after(column: str, as_of: dt.datetime) -> Column:
    """A zone-free timestamp no later than a fixed ``as_of``."""
    return F.col(column) <= F.lit(as_of.isoformat(sep=" ")).cast("timestamp_ntz")
