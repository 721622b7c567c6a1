"""Customer identity: ids that share an e-mail, and records that look like one person's."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kiln.operators.graph import components_of_links, connected_components
from kiln.operators.linkage import closeness, match_probabilities, pattern_counts
from kiln.session import fresh_folder
from kiln.sources.feeds import read_feed


def email_key(column: str = "email") -> Column:
    """E-mail as a linking key: outer white space removed, lower-cased; empty is none."""
    key = F.lower(F.regexp_replace(F.col(column), r"^\s+|\s+$", ""))
    return F.when(key != "", key)


def resolve_identities(customers: DataFrame) -> DataFrame:
    """(customer_id, entity_id, entity_size) for every customer id with an e-mail.

    Ids are linked when any of their rows share a key e-mail; entities are the
    connected groups, named by their smallest id.
    """
    edges = customers.select("customer_id", email_key().alias("email_key")).where(
        F.col("customer_id").isNotNull() & F.col("email_key").isNotNull()
    )
    components = connected_components(edges, "customer_id", "email_key")
    sizes = components.groupBy("component").agg(F.count(F.lit(1)).alias("entity_size"))
    return components.join(sizes, "component").select(
        "customer_id", F.col("component").alias("entity_id"), "entity_size"
    )


def customer_identity_resolution(spark: SparkSession, tables_dir: str) -> DataFrame:
    return resolve_identities(read_feed(spark, tables_dir, "customers"))


def _plain(column: str) -> Column:
    """Lower-cased words with single spaces; punctuation other than hyphens separates."""
    return F.trim(F.regexp_replace(F.lower(F.col(column)), r"[^\p{L}\p{M}\p{N}-]+", " "))


def _places(address: Column, name: Column) -> Column:
    """Keys under which two records of one person meet, whatever single error each text has.

    An error spares the beginning or the end of a text. So records meet that share
    the first or last words of the address and the first or last letters of the name.
    """
    words = F.split(address, " ")
    ends = [F.slice(words, 1, 3), F.slice(words, -F.least(F.lit(2), F.size(words)), 2)]
    letters = [F.substring(name, 1, 3), F.right(name, F.lit(3))]
    return F.array(*[F.xxhash64(F.lit(i * 2 + j), e, part) for i, e in enumerate(ends) for j, part in enumerate(letters)])


def match_people(records: DataFrame, least_probability: float = 0.9) -> DataFrame:
    """``record_id`` and ``person_id``: records that are taken for one person share the latter.

    ``records`` has unique ids (``record_id``), ``name`` and ``address``; nothing else is
    looked at. Typing errors in either are bridged, and chains of matches join.
    Records without a name or address stay alone. ``person_id`` is the person's
    smallest record id.
    """
    spark, folder = records.sparkSession, fresh_folder(records.sparkSession, "people")
    texts = records.select("record_id", _plain("name").alias("name"), _plain("address").alias("address"))
    texts.write.parquet(f"{folder}/texts")
    texts = spark.read.parquet(f"{folder}/texts")
    # Equal texts are one entry, so copies don't meet each other pair by pair.
    same = texts.where("name != '' AND address != ''").groupBy("name", "address").agg(F.min("record_id").alias("id"))
    same.write.parquet(f"{folder}/entries")
    entries = spark.read.parquet(f"{folder}/entries")

    def compared(keyed: DataFrame) -> DataFrame:
        a = keyed.select("key", F.col("id").alias("a"), F.col("name").alias("name_a"), F.col("address").alias("address_a"))
        b = keyed.select("key", F.col("id").alias("b"), F.col("name").alias("name_b"), F.col("address").alias("address_b"))
        pairs = a.join(b, "key").where("a < b")
        return pairs.select(
            "a", "b", closeness("name_a", "name_b").alias("name"), closeness("address_a", "address_b").alias("address")
        )

    # Unrelated pairs: about as many bins as entries, dealt at random.
    dealt = entries.withColumn("key", F.pmod(F.xxhash64("id"), F.lit(max(1, entries.count()))))
    unrelated = pattern_counts(compared(dealt), ["name", "address"])
    meeting = entries.withColumn("key", F.explode(F.array_distinct(_places(F.col("address"), F.col("name")))))
    compared(meeting).distinct().write.parquet(f"{folder}/pairs")
    pairs = spark.read.parquet(f"{folder}/pairs")
    likely = match_probabilities(pattern_counts(pairs, ["name", "address"]), unrelated)
    good = [p for p, probability in likely.items() if probability >= least_probability]
    patterns = spark.createDataFrame(good, "name int, address int")
    links = pairs.join(F.broadcast(patterns), ["name", "address"]).select("a", "b")
    people = components_of_links(links)
    found = texts.join(entries, ["name", "address"], "left").join(people, F.col("id") == F.col("node"), "left")
    return found.select("record_id", F.coalesce("component", "id", "record_id").alias("person_id"))
