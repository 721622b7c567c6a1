"""kiln: a Spark-native retail medallion pipeline.

Raw daily feeds (CSV lines or typed Parquet) become a bronze layer with
quarantined bad lines, a cleaned and deduplicated silver layer, and a gold
star schema (sales fact, customer and product dimensions, inventory balance)
that is published to warehouse tables. On top of the star sit sales, quality,
history and market-basket reports.

Every transformation is a pure ``DataFrame -> DataFrame`` function built from
Spark SQL expressions; paths, formats and clocks stay at the edges
(``kiln.sources``), and whole jobs live in ``kiln.plans``.
"""

__all__ = ["schemas", "session"]
