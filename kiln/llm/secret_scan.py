"""Finding credentials, and telling live ones from copied examples by who holds them.

A credential that someone leaked stands in few places, all of one owner. A value
from a manual or a tutorial stands in the repositories of many owners. So each
value's repositories and owners are counted over the whole corpus.

Assigned passwords, cloud access keys and long hexadecimal strings are found by
fixed rules and always count. Generators with high recall propose more: tokens
with the prefix of a known service, passwords in addresses, and long strings that
look drawn at random. These count only if few owners hold them and they look live.

Values are compared by hash; no stored table holds a credential.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Callable, Iterator
from hashlib import blake2b

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from kiln.llm.tables import read_table, stored, text_blocks
from kiln.operators.lookup import look_up

BASE_KINDS = ("assign", "access", "hex")
KINDS = (*BASE_KINDS, "service", "address", "random")
MAX_OWNERS = 2  # a value with more owners is a copied example

_ASSIGN = re.compile(
    r"""(?ai:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
)
_ACCESS = re.compile(r"AKIA[A-Z0-9]+")
_HEX = re.compile(r"(?<![0-9a-f])[0-9a-f]{24,}")
# Prefixes that public services give to their tokens, and the start of a signed web token.
_SERVICE = re.compile(
    r"(?<![A-Za-z0-9_-])(?:ghp_|gho_|ghs_|github_pat_|glpat-|sk_live_|rk_live_|xox[abprs]-|AIza|npm_|hf_|SG\.|eyJ)"
    r"[A-Za-z0-9_.=-]{16,}"
)
_ADDRESS = re.compile(r"://[^/\s:@]+:([^/\s:@]+)@")
_RANDOM = re.compile(r"(?<![A-Za-z0-9+/_=-])[A-Za-z0-9+/_=-]{20,}+")
_STAND_IN = re.compile(r"example|sample|dummy|change_?me|placeholder|your|x{4}|\*{3}|12345|abcde", re.IGNORECASE)
_BLOB = re.compile(r"(?:base64,|sha\d*-)\Z")

_FOUND = T.ArrayType(
    T.StructType().add("kind", "string").add("start", "long").add("end", "long").add("value", "long").add("live", "boolean")
)
_FOUND_ARROW = pa.list_(
    pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64()), ("value", pa.int64()), ("live", pa.bool_())])
)


def rule_spans(text: str) -> list[tuple[str, int, int, str]]:
    """Kind, start, end and value of what the fixed rules find, by start and then by kind."""
    found = [("assign", *m.span(), m[1]) for m in _ASSIGN.finditer(text) if len(m[1]) >= 6]
    found += [("access", *m.span(), m[0]) for m in _ACCESS.finditer(text) if len(m[0]) >= 20]
    found += [("hex", *m.span(), m[0]) for m in _HEX.finditer(text)]
    return sorted(found, key=lambda f: (f[1], KINDS.index(f[0])))


def looks_live(value: str) -> bool:
    """Whether a value is long and varied enough to be drawn at random, and no stand-in."""
    if len(value) < 12 or _STAND_IN.search(value):
        return False
    bits = -sum(n / len(value) * math.log2(n / len(value)) for n in Counter(value).values())
    return bits >= 3


def _looks_random(value: str) -> bool:
    """Small letters, capitals and digits in turn, as no word, path or name has them."""
    kinds = [c.isdigit() * 2 + c.isupper() for c in value if c.isalnum()]
    changes = sum(a != b for a, b in zip(kinds, kinds[1:]))
    return len(set(kinds)) == 3 and changes * 3 >= len(value) and looks_live(value)


def more_candidates(text: str) -> Iterator[tuple[str, int, int, str]]:
    """Everything else that may be a credential; candidates may overlap."""
    for m in _SERVICE.finditer(text):
        yield "service", *m.span(), m[0]
    for m in _ADDRESS.finditer(text) if "://" in text else ():
        yield "address", *m.span(1), m[1]
    for m in _RANDOM.finditer(text):
        if _looks_random(m[0]) and not _BLOB.search(text, max(0, m.start() - 8), m.start()):
            yield "random", *m.span(), m[0]


def candidates(text: str | None) -> list[dict]:
    """Rule spans, then further candidates that overlap nothing found before them."""
    if not text:
        return []
    found = rule_spans(text)
    more = list(more_candidates(text))
    if more:
        taken = bytearray(len(text))
        for _, start, end, _ in found:
            taken[start:end] = b"\1" * (end - start)
        for kind, start, end, value in more:
            if taken.find(1, start, end) < 0:
                found.append((kind, start, end, value))
                taken[start:end] = b"\1" * (end - start)
    return [
        {
            "kind": kind,
            "start": start,
            "end": end,
            "value": int.from_bytes(blake2b(value.encode("utf-8", "replace"), digest_size=8).digest(), "big", signed=True),
            "live": looks_live(value),
        }
        for kind, start, end, value in found
    ]


def _scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for block in text_blocks(batches):
        found = pa.array([candidates(t) for t in block.column("text").to_pylist()], _FOUND_ARROW)
        columns = [c for c in block.schema.names if c != "text"]
        yield pa.RecordBatch.from_arrays([*[block.column(c) for c in columns], found], names=[*columns, "found"])


def ownership(found: DataFrame) -> DataFrame:
    """Per ``value``, in how many ``repositories`` of how many ``owners`` it stands.

    ``found`` has ``value``, ``repository`` and ``owner``. Each step is combined
    before its shuffle, so a value that stands everywhere overloads no task.
    """
    places = found.select("value", "owner", "repository").distinct()
    per_owner = places.groupBy("value", "owner").agg(F.count(F.lit(1)).alias("repositories"))
    return per_owner.groupBy("value").agg(
        F.sum("repositories").alias("repositories"), F.count(F.lit(1)).alias("owners")
    )


def find_secrets(
    docs: DataFrame, repository: str, owner: str, max_owners: int = MAX_OWNERS
) -> DataFrame:
    """Credentials in every row of ``docs``, with how widely each is held.

    ``docs`` has ``text`` and the columns named by ``repository`` and ``owner``.
    The result has all columns but the text, and ``secrets``: an array of ``kind``,
    ``start`` and ``end`` (characters, end exclusive), ``repositories``, ``owners``
    and ``live``, ordered by start. ``live`` marks values that look drawn at random
    and that at most ``max_owners`` owners hold. Spans of the kinds in
    ``BASE_KINDS`` are always listed, others only if live.

    A NULL or empty text has no secrets. Missing repositories or owners count as
    one. Repeated rows stay and get equal results; a column ``secrets`` is
    replaced. An empty table gives no rows.
    """
    others = [c for c in docs.columns if c not in ("text", "secrets")]
    rows = docs.select(
        F.struct(*others).alias("row"),
        F.col(repository).cast("string").alias("repository"),
        F.col(owner).cast("string").alias("owner"),
        "text",
    )
    scanned = rows.mapInArrow(_scan, T.StructType(list(rows.drop("text").schema.fields)).add("found", _FOUND))
    scanned = stored(scanned.withColumn("id", F.monotonically_increasing_id()), "secrets")
    spans = scanned.where(F.size("found") > 0).select("id", "repository", "owner", F.inline("found"))
    counts = stored(ownership(spans), "secret-owners")
    judged = look_up(spans, counts, "value").withColumn("live", F.col("live") & (F.col("owners") <= max_owners))
    kept = judged.where(F.col("kind").isin(*BASE_KINDS) | F.col("live"))
    place = F.array_position(F.array(*[F.lit(k) for k in KINDS]), F.col("kind")).alias("place")
    listed = kept.groupBy("id").agg(
        F.sort_array(F.collect_list(F.struct("start", place, "kind", "end", "repositories", "owners", "live"))).alias("all")
    )
    fields = ("kind", "start", "end", "repositories", "owners", "live")
    secrets = F.transform("all", lambda s: F.struct(*[s[f].alias(f) for f in fields]))
    result = scanned.join(listed, "id", "left").withColumn("secrets", secrets)
    nothing = F.array().cast(result.schema["secrets"].dataType)
    return result.select("row.*", F.coalesce("secrets", nothing).alias("secrets"))


def leaked_credentials(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts and places of credentials in every corpus document.

    A document stands for a repository, and its source for the owner.
    """
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "source", "text")
    found = find_secrets(docs, "doc_id", "source")

    def listed(spans: Column) -> Column:
        written = F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string")))
        return F.concat_ws(",", written)

    def count(keep: Callable[[Column], Column]) -> Column:
        return F.size(F.filter("secrets", keep)).cast("long")

    def count_of(kind: str) -> Column:
        return count(lambda s: s["kind"] == kind)

    return found.select(
        "doc_id",
        *[count_of(kind).alias(f"n_{kind}") for kind in BASE_KINDS],
        F.sha2(listed(F.filter("secrets", lambda s: s["kind"].isin(*BASE_KINDS))), 256).alias("base_sha256"),
        listed(F.col("secrets")).alias("spans"),
        count(lambda s: s["live"]).alias("n_live"),
        count(lambda s: s["owners"] > MAX_OWNERS).alias("n_copied"),
    )
