"""Other ways of storing layer data: business-date partitions and CSV drops."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from kiln import schemas
from kiln.plans import silver
from kiln.session import fresh_folder
from kiln.sources.feeds import read_feed
from kiln.sources.tables import read_table, write_batches

BATCH = schemas.BATCH_COLUMN

# CSV options that make a drop readable back without loss: no trimming of
# outer white space (tabs included), RFC 4180 quote doubling, values spanning
# lines allowed, and empty fields read as NULL.
CSV_OPTIONS = {
    "header": "true",
    "sep": ",",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "nullValue": "",
    "emptyValue": "",
    "dateFormat": "yyyy-MM-dd",
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss[.SSSSSS]",
    "encoding": "UTF-8",
    "multiLine": "true",
    "mode": "FAILFAST",
}


def write_csv_drop(df: DataFrame, path: str) -> None:
    """Write rows as CSV with a header, one folder per batch date."""
    df.write.mode("overwrite").options(**CSV_OPTIONS).partitionBy(BATCH).csv(path)


def read_csv_drop(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read a CSV drop back with its declared schema (batch from the folder)."""
    return spark.read.schema(schema).options(**CSV_OPTIONS).csv(path)


def sink_csv(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Customer records written as dated CSV drops and read back."""
    customers = read_feed(spark, tables_dir, "customers")
    path = fresh_folder(spark, "csv-drop") + "/customers"
    write_csv_drop(customers, path)
    return read_csv_drop(spark, path, schemas.feed_schema("customers")).select(
        *schemas.column_names("customers"), BATCH
    )


def store_by_business_date(df: DataFrame, path: str, batches=None) -> dict[str, int]:
    """Store rows partitioned by batch and then by ``order_date``.

    Each written batch's whole folder is replaced, so a rerun of a batch (also
    with zero rows) rewrites all of that batch's business-date partitions and
    no other batch's.
    """
    return write_batches(df, path, batches=batches, partition_by=(BATCH, "order_date"))


def sink_business_date(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Silver orders stored by batch and business date; rows per stored partition."""
    orders = silver.silver_orders(spark, tables_dir)
    path = fresh_folder(spark, "orders-by-business-date")
    store_by_business_date(orders, path)
    stored = read_table(spark, path, orders.schema)
    return stored.groupBy(BATCH, "order_date").agg(F.count(F.lit(1)).alias("rows"))


SINK_BUSINESS_DATE_SQL = f"""
SELECT ingest_date, order_date, count(*) AS rows FROM ({silver.SILVER_ORDERS_SQL}) s
GROUP BY ingest_date, order_date
"""
