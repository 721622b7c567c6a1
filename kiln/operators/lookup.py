"""Joining rows with a table that has one row per key, whatever the keys' frequencies."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def look_up(rows: DataFrame, facts: DataFrame, key: str, how: str = "inner", most: int = 10_000) -> DataFrame:
    """Join ``rows`` with ``facts``, which has at most one row per ``key``.

    Keys that hold more than one in ``most`` of all rows would overload a task.
    There are fewer than ``most`` of them, so their facts are broadcast and their
    rows stay where they are; all other rows are joined by a shuffle. Rows without
    a key match nothing: a left join keeps them, also where they are. ``rows``
    should be stored, as it is read several times.
    """
    keyed = rows.where(F.col(key).isNotNull())
    uses = keyed.groupBy(key).agg(F.count(F.lit(1)).alias("_uses"))
    limit = max(1000, rows.count() / most)
    frequent = [(r[0],) for r in uses.where(F.col("_uses") > limit).collect()]
    if frequent:
        listed = F.broadcast(rows.sparkSession.createDataFrame(frequent, rows.select(key).schema))
        hot = keyed.join(listed, key, "left_semi").join(F.broadcast(facts.join(listed, key, "left_semi")), key, how)
        joined = hot.unionByName(keyed.join(listed, key, "left_anti").join(facts, key, how))
    else:
        joined = keyed.join(facts, key, how)
    if how == "left":
        joined = joined.unionByName(rows.where(F.col(key).isNull()), allowMissingColumns=True)
    return joined
