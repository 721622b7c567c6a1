"""Property tests: cleaning equals a plain-Python statement of its rules and
does not depend on how the rows are partitioned.

Rows are generated by hypothesis from small alphabets so keys repeat often;
they are made up for the test.
"""

from __future__ import annotations

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from kiln import schemas
from kiln.plans import silver

D = [dt.date(2025, 9, 1), dt.date(2025, 9, 2)]
text = st.one_of(st.none(), st.sampled_from(["", " ", "a", "b", " a ", "a\t", "Á", "b c"]))
rows = st.lists(
    st.tuples(
        st.one_of(st.none(), st.sampled_from(["c1", "c2", "c3"])),
        text,
        text,
        text,
        st.one_of(st.none(), st.sampled_from([D[0] - dt.timedelta(days=1), D[0], D[1]])),
        st.sampled_from(D),
    ),
    max_size=25,
)


def _sort_key(row):
    return tuple((v is None, v if v is not None else "") for v in row)


def expected_customers(data):
    groups = {}
    for r in data:
        groups.setdefault((r[5], r[0]), []).append(r)
    out = []
    for (batch, key), members in groups.items():
        first = min(members, key=lambda r: _sort_key((r[1], r[2], r[3], r[4])))
        if first[2] is None or first[4] is None or first[4] > batch:
            continue
        address = first[3].strip(" ") if first[3] is not None else None
        out.append((key, first[1], first[2], address, first[4], batch))
    return sorted(out, key=lambda r: tuple(str(v) for v in r))


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows)
def test_customers_match_rules_and_ignore_partitioning(spark, data):
    df = spark.createDataFrame(data, schemas.feed_schema("customers"))
    want = expected_customers(data)
    for parts in (1, 3):
        got = sorted(
            (tuple(r) for r in silver.clean_customers(df.repartition(parts)).collect()),
            key=lambda r: tuple(str(v) for v in r),
        )
        assert got == want


products = st.lists(
    st.tuples(
        st.one_of(st.none(), st.sampled_from(["p1", "p2"])),
        st.one_of(st.none(), st.sampled_from(["A", "b", "é"])),
        st.one_of(st.none(), st.sampled_from(["", " ", "Books", "home"])),
        st.one_of(st.none(), st.sampled_from([-1.0, 0.0, 2.5, 10.0])),
        st.one_of(st.none(), st.sampled_from([0, 5])),
        st.sampled_from(D),
    ),
    max_size=20,
)


@settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(products)
def test_products_dedup_before_filtering(spark, data):
    groups = {}
    for r in data:
        groups.setdefault((r[5], r[0]), []).append(r)
    want = []
    for (batch, key), members in groups.items():
        first = min(members, key=lambda r: _sort_key((r[1], r[2], r[3], r[4])))
        if first[3] is not None and first[3] > 0 and first[2] not in (None, ""):
            want.append(first)
    df = spark.createDataFrame(data, schemas.feed_schema("products")).repartition(2)
    got = [tuple(r) for r in silver.clean_products(df).collect()]
    assert sorted(got, key=str) == sorted(want, key=str)


T0 = dt.datetime(2025, 9, 1, 8, 0, 0)
orders = st.lists(
    st.tuples(
        st.one_of(st.none(), st.sampled_from(["o1", "o2"])),
        st.one_of(st.none(), st.sampled_from(["c1", "c2"])),
        st.one_of(st.none(), st.sampled_from([T0, T0 + dt.timedelta(hours=5), T0 + dt.timedelta(days=1)])),
        st.one_of(st.none(), st.sampled_from(["completed", "processing", "canceled", "Completed", " processing"])),
        st.sampled_from(D),
    ),
    max_size=20,
)


@settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(orders)
def test_orders_filter_before_dedup(spark, data):
    dated = [(o, c, t.date() if t else None, s, b) for o, c, t, s, b in data if s in ("completed", "processing")]
    groups = {}
    for r in dated:
        groups.setdefault((r[4], r[0]), []).append(r)
    want = [min(m, key=lambda r: _sort_key((r[1], r[2], r[3]))) for m in groups.values()]
    df = spark.createDataFrame(data, schemas.feed_schema("orders")).repartition(2)
    got = [tuple(r) for r in silver.clean_orders(df).collect()]
    assert sorted(got, key=str) == sorted(want, key=str)


movements = st.lists(
    st.tuples(
        st.one_of(st.none(), st.sampled_from(["u1", "u2", "u3"])),
        st.one_of(st.none(), st.sampled_from(["p1", "p2"])),
        st.one_of(
            st.none(),
            st.sampled_from([T0, dt.datetime(2025, 9, 1, 23, 59, 59, 999999), dt.datetime(2025, 9, 2, 0, 0, 0)]),
        ),
        st.one_of(st.none(), st.sampled_from([-10, 0, 5, 50])),
        st.sampled_from(D),
    ),
    max_size=20,
)


@settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(movements)
def test_inventory_balance_counts_every_kept_movement(spark, data):
    from kiln.plans import gold

    kept = [
        r for r in data
        if r[3] not in (None, 0) and r[2] is not None and r[2] < dt.datetime.combine(r[4] + dt.timedelta(days=1), dt.time())
    ]
    want = {}
    for _, product, ts, change, _ in kept:
        total, last = want.get(product, (0, None))
        want[product] = (total + change, ts if last is None or ts > last else last)
    df = spark.createDataFrame(data, schemas.feed_schema("inventory_updates")).repartition(2)
    got = {
        r.product_id: (r.stock_quantity, r.last_updated)
        for r in gold.current_inventory(silver.clean_inventory(df), D[1]).collect()
    }
    assert got == want
