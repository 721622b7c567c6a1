"""Market baskets against brute force, identity resolution against union-find."""

from __future__ import annotations

import itertools
import random
import re
from collections import Counter, defaultdict

from pyspark.sql import Row
from kiln.operators.graph import connected_components
from kiln.plans import baskets, gold, identity
from tests.compare import assert_same_rows, duckdb_rows


def _baskets(odd_dir):
    rows = duckdb_rows(
        odd_dir,
        f"WITH {gold.SILVER_CTES_SQL}, {gold.FACT_SALES_LATEST_CTE_SQL} "
        "SELECT order_id, list(DISTINCT product_id) FILTER (WHERE product_id IS NOT NULL) "
        "FROM fact_sales_latest GROUP BY order_id",
    )
    return {o: sorted(p or []) for o, p in rows}


def test_frequent_itemsets_match_brute_force(spark, odd_dir):
    counts = Counter()
    for items in _baskets(odd_dir).values():
        for k in range(1, len(items) + 1):
            for combo in itertools.combinations(items, k):
                counts[combo] += 1
    expected = {c: n for c, n in counts.items() if n >= 3}
    got = {tuple(r.items): (r.size, r.orders) for r in baskets.frequent_itemsets(spark, odd_dir).collect()}
    assert set(got) == set(expected)
    for items, (size, orders) in got.items():
        assert size == len(items) and orders == expected[items]


def test_pairs_and_rules_match_sql(spark, odd_dir):
    assert_same_rows(
        baskets.product_pairs_bought_together(spark, odd_dir),
        duckdb_rows(odd_dir, baskets.PRODUCT_PAIRS_BOUGHT_TOGETHER_SQL),
    )
    assert_same_rows(
        baskets.association_rules(spark, odd_dir), duckdb_rows(odd_dir, baskets.ASSOCIATION_RULES_SQL)
    )


def _union_find(pairs):
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in pairs:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    return {x: find(x) for x in parent}


def test_identity_resolution_matches_union_find(spark, odd_dir):
    rows = duckdb_rows(odd_dir, "SELECT customer_id, email FROM feed_customers")
    by_email = defaultdict(list)
    for cid, email in rows:
        if cid is None or email is None:
            continue
        key = re.sub(r"^\s+|\s+$", "", email).lower()
        if key:
            by_email[key].append(cid)
    links = [("c:" + c, "e:" + k) for k, ids in by_email.items() for c in ids]
    root = _union_find(links)
    groups = defaultdict(list)
    for node, r in root.items():
        if node.startswith("c:"):
            groups[r].append(node[2:])
    expected = {}
    for members in groups.values():
        for m in members:
            expected[m] = (min(members), len(members))
    got = {r.customer_id: (r.entity_id, r.entity_size) for r in identity.customer_identity_resolution(spark, odd_dir).collect()}
    assert got == expected


def test_components_on_a_chain(spark):
    # a chain a-x-b-y-c-z-d needs several rounds; e stands alone
    edges = spark.createDataFrame(
        [Row(n="d", v="z"), Row(n="c", v="z"), Row(n="c", v="y"), Row(n="b", v="y"),
         Row(n="b", v="x"), Row(n="a", v="x"), Row(n="e", v="w")]
    )
    got = {r.n: r.component for r in connected_components(edges, "n", "v").collect()}
    assert got == {"a": "a", "b": "a", "c": "a", "d": "a", "e": "e"}


def _with_error(text, rng):
    at = rng.choice([i for i, c in enumerate(text) if c.isalpha()])
    after = text[at + 1 :]
    return text[:at] + rng.choice(["x" + after, after, text[at] * 2 + after, after[:1] + text[at] + after[1:]])


def test_people_are_matched_despite_typing_errors(spark):
    """Made-up people, neighbours with one address and namesakes in other places."""
    rng = random.Random(1)
    people = []

    def word(n):
        return "".join(rng.choice("bcdfgklmnprst") + rng.choice("aeiou") for _ in range(n)).title()

    for n in range(600):
        name = f"{word(2)} {word(3)}"
        address = f"{word(3)} Street, {rng.randrange(1, 900)}, {word(3)} - {rng.randrange(10000, 99999)}"
        people.append((name, address))
        if n % 10 == 0:
            people += [(f"{word(2)} {word(3)}", address), (name, f"{word(4)} Road, 7, {word(2)} - 11111")]
    rows = [(f"{n}", *p) for n, p in enumerate(people)]
    rows += [(f"{n}#", _with_error(p[0], rng), _with_error(p[1], rng)) for n, p in enumerate(people)]
    rows += [("copy", *people[0]), ("none", None, "x"), ("blank", " ", " "), ("none too", None, "x")]
    found = identity.match_people(spark.createDataFrame(rows, "record_id string, name string, address string").repartition(3))
    person = {r["record_id"]: r["person_id"] for r in found.collect()}
    assert len(person) == len(rows) and person["copy"] == person["0"]
    assert len({person["none"], person["blank"], person["none too"]}) == 3
    groups = defaultdict(set)
    for record, p in person.items():
        groups[p].add(record.rstrip("#"))
    together = sum(person[f"{n}"] == person[f"{n}#"] for n in range(len(people)))
    mixed = sum(len(g - {"copy"}) > 1 for g in groups.values())
    assert together >= 0.95 * len(people) and mixed <= 0.05 * len(people)


def test_no_records(spark):
    empty = spark.createDataFrame([], "record_id string, name string, address string")
    assert identity.match_people(empty).count() == 0
