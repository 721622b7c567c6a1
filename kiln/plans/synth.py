"""Seeded, distributed generators of dirty retail feeds.

Each generator starts from ``spark.range`` and takes every random choice from
a 64-bit hash of (seed, draw number, field name), so the same arguments give
the same rows whatever the partitioning or cluster size. Defect rates follow
the original feed generator: reused ids, missing e-mails, trailing spaces,
future dates, empty categories, non-positive prices, invalid statuses and
bad quantities. Names and addresses are built from syllables by rule; they
are invented and only need to look plausible.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kiln import schemas
from kiln.operators.dedup import first_per_key
from kiln.operators.indexing import dense_index
from kiln.sources.feeds import read_feed

_SCALE = float(2**53)

# Syllables names, streets and places are assembled from.
SYLLABLES = ["ba", "be", "ca", "da", "de", "fa", "ga", "la", "le", "li", "lu", "ma", "me",
             "mi", "na", "ne", "no", "pa", "ra", "re", "ri", "sa", "se", "ta", "te", "ti",
             "to", "va", "vi", "za"]
STREET_KINDS = ["Rua", "Avenida", "Travessa", "Alameda", "Praça", "Rodovia"]
AREA_KINDS = ["Vila", "Jardim", "Parque", "Bairro", "Conjunto"]
MAIL_HOSTS = ["example.com", "example.org", "example.net", "mail.example"]
# Product categories of the catalogue feed.
CATEGORIES = ["Electronics", "Books", "Clothing", "Home", "Beauty"]
# Order statuses and their shares in the order feed.
STATUS_SHARES = [("completed", 0.32), ("canceled", 0.32), ("processing", 0.32), ("", 0.02), ("unknown", 0.02)]
# Signed stock movements a movement can carry.
CHANGES = [-10, -5, 10, 20, 50]


def _hash(seed: int, field: str, *cols: Column) -> Column:
    return F.xxhash64(F.lit(seed), F.lit(field), *cols)


def uniform(seed: int, field: str, *cols: Column) -> Column:
    """A deterministic uniform number in [0, 1) for each row."""
    return F.pmod(_hash(seed, field, *cols), F.lit(2**53)).cast("double") / F.lit(_SCALE)


def randint(seed: int, field: str, low: int, high: int, *cols: Column) -> Column:
    """A deterministic integer uniform in [low, high]."""
    return (F.lit(low) + F.floor(uniform(seed, field, *cols) * (high - low + 1))).cast("int")


def pick(values: list, seed: int, field: str, *cols: Column) -> Column:
    """A deterministic uniform choice among ``values``."""
    return F.element_at(F.array(*[F.lit(v) for v in values]), randint(seed, field, 1, len(values), *cols))


def uuid_text(seed: int, field: str, *cols: Column) -> Column:
    """A random-looking version-4 UUID string from two hashes."""
    a = F.lower(F.lpad(F.hex(_hash(seed, field + ":a", *cols)), 16, "0"))
    b = F.lower(F.lpad(F.hex(_hash(seed, field + ":b", *cols)), 16, "0"))
    return F.concat_ws(
        "-",
        F.substring(a, 1, 8),
        F.substring(a, 9, 4),
        F.concat(F.lit("4"), F.substring(a, 14, 3)),
        F.concat(pick(["8", "9", "a", "b"], seed, field + ":v", *cols), F.substring(b, 2, 3)),
        F.substring(b, 5, 12),
    )


def word(seed: int, field: str, syllables: int, *cols: Column) -> Column:
    """A capitalised invented word of ``syllables`` syllables."""
    parts = [pick(SYLLABLES, seed, f"{field}:{k}", *cols) for k in range(syllables)]
    return F.initcap(F.concat(*parts))


def _draws(spark: SparkSession, n: int, partitions: int | None) -> DataFrame:
    return spark.range(0, n, numPartitions=partitions).withColumnRenamed("id", "draw")


def _with_reused_ids(draws: DataFrame, seed: int, field: str, rate: float) -> Column:
    """An id per draw: with probability ``rate`` the id of an earlier draw."""
    d = F.col("draw")
    reuse = (uniform(seed, field + ":reuse", d) < rate) & (d > 0)
    earlier = F.floor(uniform(seed, field + ":earlier", d) * d).cast("bigint")
    return F.when(reuse, uuid_text(seed, field, earlier)).otherwise(uuid_text(seed, field, d))


def generate_customers(
    spark: SparkSession, n: int = 200_000, seed: int = 42, as_of: dt.date | str = None, partitions: int | None = None
) -> DataFrame:
    """Dirty customer records; reused ids removed keeping the first draw."""
    as_of = F.lit(str(as_of)).cast("date")
    d = F.col("draw")
    draws = _draws(spark, n, partitions)
    first, last = word(seed, "first", 3, d), word(seed, "last", 3, d)
    name = F.concat_ws(" ", first, last)
    email = F.when(
        uniform(seed, "email:null", d) >= 0.05,
        F.concat(F.lower(first), F.lit("."), F.lower(last), F.lit("@"), pick(MAIL_HOSTS, seed, "host", d)),
    )
    address = F.concat(
        pick(STREET_KINDS, seed, "street", d), F.lit(" "), word(seed, "street_name", 3, d), F.lit(", "),
        randint(seed, "number", 1, 4000, d).cast("string"), F.lit(", "),
        pick(AREA_KINDS, seed, "area", d), F.lit(" "), word(seed, "area_name", 2, d), F.lit(", "),
        word(seed, "city", 3, d), F.lit(" - "), F.upper(F.substring(word(seed, "state", 1, d), 1, 2)),
        F.lit(", "), F.lpad(randint(seed, "zip", 0, 99999, d).cast("string"), 5, "0"), F.lit("-"),
        F.lpad(randint(seed, "zip2", 0, 999, d).cast("string"), 3, "0"),
        F.when(uniform(seed, "address:space", d) < 0.10, F.lit(" ")).otherwise(F.lit("")),
    )
    future = uniform(seed, "created:future", d) < 0.05
    created = F.when(future, F.date_add(as_of, randint(seed, "created:ahead", 0, 30, d))).otherwise(
        F.date_sub(as_of, randint(seed, "created:back", 0, 730, d))
    )
    rows = draws.select(
        "draw",
        _with_reused_ids(draws, seed, "customer_id", 0.02).alias("customer_id"),
        name.alias("name"),
        email.alias("email"),
        address.alias("address"),
        created.alias("created_at"),
    )
    return first_per_key(rows, ["customer_id"], ["draw"]).select(*schemas.column_names("customers"))


def generate_products(
    spark: SparkSession, n: int = 5_000, seed: int = 42, partitions: int | None = None
) -> DataFrame:
    """Dirty catalogue records; reused ids removed keeping the first draw."""
    d = F.col("draw")
    draws = _draws(spark, n, partitions)
    category = F.when(uniform(seed, "category:empty", d) < 0.10, F.lit("")).otherwise(
        pick(CATEGORIES + [""], seed, "category", d)
    )
    bad_price = uniform(seed, "price:bad", d) < 0.05
    price = F.when(bad_price, F.round(-100 * uniform(seed, "price:neg", d), 2)).otherwise(
        F.round(10 + 490 * uniform(seed, "price:ok", d), 2)
    )
    rows = draws.select(
        "draw",
        _with_reused_ids(draws, seed, "product_id", 0.02).alias("product_id"),
        word(seed, "product", 3, d).alias("name"),
        category.alias("category"),
        price.alias("price"),
        randint(seed, "stock", 0, 1000, d).alias("stock"),
    )
    return first_per_key(rows, ["product_id"], ["draw"]).select(*schemas.column_names("products"))


def generate_orders(
    spark: SparkSession,
    customers: DataFrame,
    n: int = 300_000,
    seed: int = 42,
    as_of: dt.datetime | str = None,
    partitions: int | None = None,
) -> DataFrame:
    """Orders of customers drawn uniformly from ``customers``."""
    as_of = F.lit(str(as_of)).cast("timestamp_ntz")
    d = F.col("draw")
    ids = dense_index(customers.select("customer_id").where(F.col("customer_id").isNotNull()), "customer_id")
    m = ids.count()
    future = uniform(seed, "date:future", d) < 0.05
    shift = F.when(future, randint(seed, "date:ahead", 1, 10, d)).otherwise(-randint(seed, "date:back", 0, 29, d))
    status_draw = uniform(seed, "status", d)
    status, cum = None, 0.0
    for value, share in STATUS_SHARES:
        cum += share
        status = F.when(status_draw < cum, F.lit(value)) if status is None else status.when(status_draw < cum, F.lit(value))
    status = status.otherwise(F.lit(STATUS_SHARES[-1][0]))
    orders = _draws(spark, n, partitions).select(
        "draw",
        uuid_text(seed, "order_id", d).alias("order_id"),
        F.floor(uniform(seed, "customer", d) * m).cast("bigint").alias("idx"),
        F.timestamp_add("DAY", shift, as_of).alias("order_date"),
        status.alias("status"),
    )
    return orders.join(ids, "idx").select(*schemas.column_names("orders"))


def generate_order_items(
    spark: SparkSession, orders: DataFrame, products: DataFrame, seed: int = 42
) -> DataFrame:
    """One to five lines per order with products drawn uniformly from ``products``."""
    catalogue = dense_index(products.select("product_id", "price").where(F.col("product_id").isNotNull()), "product_id")
    m = catalogue.count()
    o = F.col("order_id")
    lines = orders.select("order_id").withColumn(
        "line", F.explode(F.sequence(F.lit(1), randint(seed, "lines", 1, 5, o)))
    )
    ln = F.col("line")
    bad = uniform(seed, "qty:bad", o, ln) < 0.02
    quantity = F.when(bad, pick([0, -1, -2], seed, "qty:badv", o, ln)).otherwise(randint(seed, "qty", 1, 4, o, ln))
    drawn = lines.select(
        "order_id",
        F.floor(uniform(seed, "product", o, ln) * m).cast("bigint").alias("idx"),
        quantity.cast("int").alias("quantity"),
    )
    joined = drawn.join(catalogue, "idx")
    return joined.select(
        "order_id",
        "product_id",
        "quantity",
        F.col("price").alias("unit_price"),
        F.round(F.col("price") * F.col("quantity"), 2).alias("total_price"),
    )


def generate_inventory_updates(
    products: DataFrame, seed: int = 42, as_of: dt.datetime | str = None
) -> DataFrame:
    """One to three signed movements per product in the 30 days up to ``as_of``."""
    as_of = F.lit(str(as_of)).cast("timestamp_ntz")
    p = F.col("product_id")
    moves = products.select("product_id").where(p.isNotNull()).withColumn(
        "k", F.explode(F.sequence(F.lit(1), randint(seed, "moves", 1, 3, p)))
    )
    k = F.col("k")
    seconds_back = F.floor(uniform(seed, "when", p, k) * (30 * 86400 + 1)).cast("int")
    return moves.select(
        uuid_text(seed, "update_id", p, k).alias("update_id"),
        "product_id",
        F.timestamp_add("SECOND", -seconds_back, as_of).alias("timestamp"),
        pick(CHANGES, seed, "change", p, k).cast("int").alias("change"),
    )


# Jobs: defaults taken from the landed feeds.


def _latest_batch(spark: SparkSession, tables_dir: str, feed: str) -> dt.date:
    return read_feed(spark, tables_dir, feed).agg(F.max(schemas.BATCH_COLUMN)).first()[0]


def _end_of(day: dt.date) -> str:
    return f"{day.isoformat()} 23:59:59"


def _feed_columns(spark: SparkSession, tables_dir: str, feed: str) -> list[str]:
    """Output columns of a generated feed: the landed feed's, without its batch."""
    return [c for c in read_feed(spark, tables_dir, feed).columns if c != schemas.BATCH_COLUMN]


def gen_customers(spark: SparkSession, tables_dir: str, n: int = 200_000, seed: int = 42) -> DataFrame:
    """Customers as of the latest customer batch."""
    rows = generate_customers(spark, n, seed, _latest_batch(spark, tables_dir, "customers"))
    return rows.select(*_feed_columns(spark, tables_dir, "customers"))


def gen_products(spark: SparkSession, tables_dir: str, n: int = 5_000, seed: int = 42) -> DataFrame:
    return generate_products(spark, n, seed).select(*_feed_columns(spark, tables_dir, "products"))


def gen_orders(spark: SparkSession, tables_dir: str, n: int = 300_000, seed: int = 42) -> DataFrame:
    """Orders as of the end of the latest order batch, for generated customers."""
    customers = gen_customers(spark, tables_dir, seed=seed)
    as_of = _end_of(_latest_batch(spark, tables_dir, "orders"))
    return generate_orders(spark, customers, n, seed, as_of).select(*_feed_columns(spark, tables_dir, "orders"))


def gen_order_items(spark: SparkSession, tables_dir: str, seed: int = 42) -> DataFrame:
    """Lines for generated orders and products."""
    orders = gen_orders(spark, tables_dir, seed=seed)
    products = gen_products(spark, tables_dir, seed=seed)
    rows = generate_order_items(spark, orders, products, seed)
    return rows.select(*_feed_columns(spark, tables_dir, "order_items"))


def gen_inventory_updates(spark: SparkSession, tables_dir: str, seed: int = 42) -> DataFrame:
    """Movements for generated products, up to the end of the latest movement batch."""
    products = gen_products(spark, tables_dir, seed=seed)
    as_of = _end_of(_latest_batch(spark, tables_dir, "inventory_updates"))
    rows = generate_inventory_updates(products, seed, as_of)
    return rows.select(*_feed_columns(spark, tables_dir, "inventory_updates"))
