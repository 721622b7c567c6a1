"""Benchmark decontamination by winnowing, in DataFrame operations only.

Both sides are cut into words. Every run of ``WORD_GRAM`` words gets a hash, and
of the hashes inside each sliding window of ``SPAN`` words only the smallest
(the leftmost on ties) is kept as a fingerprint. Two equal spans of ``SPAN``
words therefore keep the same fingerprint at the same place, so joining the
fingerprints of documents and items finds every shared span. Each hit is then
extended word by word around the fingerprint, which removes hash collisions and
gives the exact words that are shared. Items shorter than a span have one
fingerprint, the hash of all their words.

The benchmark's fingerprints are broadcast while there are at most
``MAX_BROADCAST_PRINTS`` of them (a few hundred bytes each). A larger benchmark
is joined by a shuffle of fingerprints alone, and only documents with hits are
joined back to their words.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kiln.llm.tables import match_rows, read_table
from kiln.session import checkpoint_dir

SPAN = 10
WORD_GRAM = 5
MAX_BROADCAST_PRINTS = 50_000

_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
_BETWEEN_WORDS = r"[\x00-/:-`{-\x7F]+"  # every ASCII character but digits and small letters


def words_of(text: Column) -> Column:
    """Words of a text: runs of digits, letters and non-ASCII characters, A-Z lower-cased."""
    ascii_only = F.octet_length(text) == F.length(text)
    lowered = F.when(ascii_only, F.lower(text)).otherwise(F.translate(text, _UPPER, _UPPER.lower()))
    words = F.array_remove(F.split(lowered, _BETWEEN_WORDS), "")
    return F.coalesce(words, F.array().cast("array<string>"))


def _gram_hashes(hashes: Column, size: int) -> Column:
    """Hash of every run of ``size`` words, by the position of its first word."""
    starts = F.sequence(F.lit(0), F.size(hashes) - size)
    return F.when(
        F.size(hashes) >= size,
        F.transform(starts, lambda i: F.xxhash64(*[F.get(hashes, i + j) for j in range(size)])),
    ).otherwise(F.array().cast("array<bigint>"))


def fingerprints(df: DataFrame, *keep: str) -> DataFrame:
    """One row ``(at, span, print)`` per fingerprint of ``words``, with the columns ``keep``.

    ``at`` is the position of the fingerprint's first word. Hashes and their
    minima are separate columns because each is read at every position. They are
    unnested by an ``_outer`` generator: for the others Spark derives a filter
    and copies it, with all steps written out inside each other, below them.
    """
    width = SPAN - WORD_GRAM + 1
    df = df.withColumn("_hash", F.transform("words", lambda w: F.xxhash64(w)))
    df = df.withColumn("_gram", _gram_hashes(F.col("_hash"), WORD_GRAM)).drop("_hash")
    gram, least, i = F.col("_gram"), F.col("_least"), F.col("_window")
    df = df.withColumn(
        "_least",
        F.when(
            F.size(gram) >= width,
            F.transform(
                F.sequence(F.lit(0), F.size(gram) - width),
                lambda i: F.least(*[F.get(gram, i + j) for j in range(width)]),
            ),
        ).otherwise(F.array().cast("array<bigint>")),
    )
    # The kept position changes when the smallest hash leaves the window or a smaller one enters.
    changed = (
        (i == 0) | (F.get(gram, i - 1) == F.get(least, i - 1)) | (F.col("print") < F.get(least, i - 1))
    )
    rows = df.select("*", F.posexplode_outer(least).alias("_window", "print")).where(changed)
    at = i + F.array_position(F.slice(gram, i + 1, width), F.col("print")) - 1
    return rows.select(*keep, at.cast("int").alias("at"), F.lit(SPAN).alias("span"), "print")


def short_fingerprints(df: DataFrame, spans: list[int], *keep: str) -> DataFrame:
    """Like ``fingerprints``, for every run of words of the given lengths."""

    def every_run(size: int) -> Column:
        return F.transform(
            _gram_hashes(F.col("_hash"), size),
            lambda h, i: F.struct(i.cast("int").alias("at"), F.lit(size).alias("span"), h.alias("print")),
        )

    df = df.withColumn("_hash", F.transform("words", lambda w: F.xxhash64(w)))
    return df.select(*keep, F.inline_outer(F.concat(*[every_run(m) for m in spans])))


def _item_prints(items: DataFrame) -> DataFrame:
    """Fingerprints of the items with the words around them that a shared span can cover."""
    words = items.select("item_id", words_of(F.col("text")).alias("words")).where(F.size("words") > 0)
    short = words.where(F.size("words") < SPAN)
    whole = short.select(
        F.size("words").alias("span"),
        F.xxhash64(*[F.get(F.transform("words", lambda w: F.xxhash64(w)), j) for j in range(SPAN)]).alias("print"),
        F.lit(0).alias("before"),
        F.col("words").alias("around"),
        "item_id",
    )
    long = fingerprints(words.where(F.size("words") >= SPAN), "item_id", "words")
    before = F.least(F.col("at"), F.lit(SPAN - WORD_GRAM))
    winnowed = long.select(
        "span",
        "print",
        before.alias("before"),
        F.slice("words", F.col("at") - before + 1, before + SPAN).alias("around"),
        "item_id",
    )
    return winnowed.unionByName(whole)


def _shared_spans(matches: DataFrame) -> DataFrame:
    """Extend each hit: the spans around a fingerprint whose words are all equal."""
    back = F.least("at", "before")
    aligned = matches.withColumn("_from", F.col("at") - back).withColumn(
        "_equal",
        F.zip_with(
            F.slice("words", F.col("at") - back + 1, F.size("around")),
            F.slice("around", F.col("before") - back + 1, F.size("around")),
            lambda a, b: F.coalesce(a == b, F.lit(False)),
        ),
    )
    starts = F.filter(
        F.when(
            F.size("_equal") >= F.col("span"), F.sequence(F.lit(0), F.size("_equal") - F.col("span"))
        ).otherwise(F.array().cast("array<int>")),
        lambda o: F.forall(F.slice(F.col("_equal"), o + 1, F.col("span")), lambda e: e),
    )
    found = aligned.select("doc_id", "_text", "item_id", "span", "_from", F.explode_outer(starts).alias("_at"))
    return found.where(F.col("_at").isNotNull()).withColumn("start", F.col("_from") + F.col("_at"))


def _covered_words(spans: Column) -> Column:
    """Number of words inside spans ``(start, end)``, sorted by start."""

    def step(acc: Column, s: Column) -> Column:
        new = F.greatest(F.lit(0), s["end"] - F.greatest(s["start"], acc["reach"]))
        return F.struct(
            (acc["words"] + new).alias("words"), F.greatest(acc["reach"], s["end"]).alias("reach")
        )

    zero = F.struct(F.lit(0).alias("words"), F.lit(0).alias("reach"))
    return F.aggregate(spans, zero, step, lambda acc: acc["words"].cast("long"))


def shared_spans(docs: DataFrame, items: DataFrame, max_broadcast: int = MAX_BROADCAST_PRINTS) -> DataFrame:
    """Documents that share a span with an item: one row per different ``doc_id`` and text.

    Returns ``doc_id``, ``_text`` (the text's hash), ``n_hit`` (words inside
    shared spans), ``spans`` (``start`` and ``end`` in words) and ``items``.
    """
    prints = _item_prints(items)
    known = prints.groupBy("span").count().collect()  # at most SPAN rows
    short = sorted(r["span"] for r in known if r["span"] < SPAN)
    docs = docs.select(
        "doc_id", F.xxhash64("text").alias("_text"), words_of(F.col("text")).alias("words")
    )
    broadcast = sum(r["count"] for r in known) <= max_broadcast
    keep = ["doc_id", "_text", *(["words"] if broadcast else [])]
    found = fingerprints(docs, *keep)
    if short:
        found = found.unionAll(short_fingerprints(docs, short, *keep))
    matches = found.join(F.broadcast(prints) if broadcast else prints, ["span", "print"])
    if not broadcast:
        matches = _same_document(matches, docs.dropDuplicates(["doc_id", "_text"]))
    ends = F.struct("start", (F.col("start") + F.col("span")).alias("end"))
    grouped = (
        _shared_spans(matches)
        .groupBy("doc_id", "_text")
        .agg(F.sort_array(F.collect_set(ends)).alias("spans"), F.collect_set("item_id").alias("items"))
    )
    return grouped.select("doc_id", "_text", _covered_words(F.col("spans")).alias("n_hit"), "spans", "items")


def _same_document(left: DataFrame, right: DataFrame, how: str = "inner") -> DataFrame:
    """Join on document id (NULL equals NULL) and text hash; keeps the left side's keys."""
    renamed = right.withColumnsRenamed({"doc_id": "_doc_id", "_text": "_text_2"})
    same = [F.col("doc_id").eqNullSafe(F.col("_doc_id")), F.col("_text") == F.col("_text_2")]
    return left.join(renamed, reduce(Column.__and__, same), how).drop("_doc_id", "_text_2")


def find_contamination(docs: DataFrame, items: DataFrame, max_broadcast: int = MAX_BROADCAST_PRINTS) -> DataFrame:
    """Which words of each document also stand in a benchmark item.

    ``docs`` has ``doc_id`` and ``text``, ``items`` has ``item_id`` and ``text``.
    A document word is hit if it lies in a run of ``SPAN`` words that an item
    holds too, or in a copy of a whole item of fewer words.

    One row per input row: ``doc_id``, ``n_words``, ``n_hit``, ``spans`` and
    ``items``. A NULL text has no words. Repeated rows give equal rows, and rows
    with the same id but different texts are judged apart. An item without an id
    makes hits but is not listed; items with the same id count as one. Other
    columns are ignored. Empty tables give no rows, or no hits.
    """
    every = docs.select(
        "doc_id", F.xxhash64("text").alias("_text"), F.size(words_of(F.col("text"))).cast("long").alias("n_words")
    )
    found = _same_document(every, shared_spans(docs, items, max_broadcast), "left")
    return found.select(
        "doc_id",
        "n_words",
        F.coalesce("n_hit", F.lit(0).cast("long")).alias("n_hit"),
        F.coalesce("spans", F.array().cast("array<struct<start:int,end:int>>")).alias("spans"),
        F.coalesce("items", F.array().cast(found.schema["items"].dataType)).alias("items"),
    )


def remove_contaminated(docs: DataFrame, items: DataFrame) -> DataFrame:
    """The rows of ``docs`` that share no span with an item, with all their columns."""
    checkpoint_dir(docs.sparkSession)
    found = shared_spans(docs, items).select("doc_id", F.col("_text").alias("text_hash")).checkpoint()
    return match_rows(docs, found, "left_anti")


def contaminated_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much of every corpus document also stands in the benchmark, and in which items."""
    found = find_contamination(
        read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark")
    )
    names = F.sort_array(F.transform("items", lambda i: i.cast("string")))
    return found.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.concat_ws(",", names), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )
