"""Operators checked against brute-force versions on small rows the tests build, odd rows included."""

import datetime as dt

from pyspark.sql import functions as F

from ledgerline.operators.asof import asof_match
from ledgerline.operators.components import components
from ledgerline.operators.quality import duplicate_key_rows, orphan_rows
from ledgerline.operators.rolling import trailing_distinct_counts
from ledgerline.operators.runs import consecutive_runs, day_index
from ledgerline.plans.approx import approx_heavy_users


def d(day):
    return dt.date(2024, 1, 1) + dt.timedelta(days=day)


def test_duplicate_keys_flag_all_copies_and_null_keys(spark):
    df = spark.createDataFrame([("C1",), ("C1",), ("C2",), (None,), (None,)], "k string")
    assert sorted(r["k"] or "" for r in duplicate_key_rows(df, "k").collect()) == ["", "", "C1", "C1"]


def test_orphans_respect_null_parent(spark):
    child = spark.createDataFrame([("C1",), ("C9",), (None,)], "k string")
    no_null = spark.createDataFrame([("C1",)], "k string")
    with_null = spark.createDataFrame([("C1",), (None,)], "k string")
    assert sorted(r["k"] or "" for r in orphan_rows(child, no_null, "k").collect()) == ["", "C9"]
    assert [r["k"] for r in orphan_rows(child, with_null, "k").collect()] == ["C9"]


def test_asof_matches_brute_force(spark):
    subs = [("K1", d(0), "s2"), ("K1", d(0), "s1"), ("K1", d(10), "s3"), ("K2", d(5), "s4"),
            ("K2", None, "s5"), (None, d(0), "s6"), ("K1", d(20), None), ("K2", d(2), None), ("K2", d(2), "s7")]
    pays = [("p1", "K1", d(0)), ("p2", "K1", d(9)), ("p3", "K1", d(10)), ("p4", "K1", d(30)),
            ("p5", "K2", d(4)), ("p6", "K2", d(5)), ("p7", None, d(5)), ("p8", "K1", None), ("p8", "K1", d(9))]
    cand = spark.createDataFrame(subs, "k string, start date, sid string")
    ev = spark.createDataFrame(pays, "pid string, k string, day date")
    got = sorted((r["pid"], str(r["day"]), r["m"]) for r in
                 asof_match(ev, cand, "k", "day", "start", "sid", "m").collect())

    def brute(k, day):
        if k is None or day is None:
            return None
        ok = [(s, i) for kk, s, i in subs if kk == k and s is not None and s <= day]
        if not ok:
            return None
        latest = max(s for s, _ in ok)
        ids = [i for s, i in ok if s == latest and i is not None]
        return min(ids) if ids else None

    want = sorted((p, str(day), brute(k, day)) for p, k, day in pays)
    assert got == want


def test_components_match_union_find(spark):
    # Links: a-b share m1, b-c share m2, d-e share m3, f alone, a and g share m4, h repeats its own mailbox.
    edges = [("a", "m1"), ("b", "m1"), ("b", "m2"), ("c", "m2"), ("d", "m3"), ("e", "m3"), ("f", "m5"),
             ("g", "m4"), ("a", "m4"), ("h", "m6"), ("h", "m6")]
    df = spark.createDataFrame(edges, "node string, link string")
    got = {r["node"]: r["component"] for r in components(df, "node", "link").collect()}
    parent = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            x = parent[x]
        return x

    by_link = {}
    for n, link in edges:
        by_link.setdefault(link, []).append(n)
    for nodes in by_link.values():
        for other in nodes[1:]:
            a, b = find(nodes[0]), find(other)
            parent[max(a, b)] = min(a, b)
    assert got == {n: find(n) for n, _ in edges}


def test_longest_chain_components(spark):
    edges = [(f"n{i:03d}", f"l{i}") for i in range(40)] + [(f"n{i + 1:03d}", f"l{i}") for i in range(40)]
    df = spark.createDataFrame(edges, "node string, link string")
    assert {r["component"] for r in components(df, "node", "link").collect()} == {"n000"}


def test_runs_and_rolling_counts_match_brute_force(spark):
    days = {"u1": [0, 1, 2, 5, 6, 40], "u2": [3, 4, 5, 6, 7, 8], "u3": [0, 29, 30]}
    rows = [(u, d(x)) for u, xs in days.items() for x in xs]
    df = spark.createDataFrame(rows, "u string, day date")
    runs = consecutive_runs(df, "u", "day", day_index)
    longest = runs.groupBy("u").agg(F.max("length").alias("n"))
    assert {r["u"]: r["n"] for r in longest.collect()} == {"u1": 3, "u2": 6, "u3": 2}
    counts = {r["day"]: (r["a7"], r["a28"]) for r in
              trailing_distinct_counts(df, "u", "day", {"a7": 7, "a28": 28}).collect()}
    for t in range(0, 41):
        def active(length):
            return sum(any(t - length < x <= t for x in xs) for xs in days.values())
        assert counts[d(t)] == (active(7), active(28))


def test_heavy_users_stay_within_their_error_bound(spark):
    values = ["hot"] * 300 + ["warm"] * 40 + ["cool"] * 3 + [f"cold{i}" for i in range(2660)] + [None] * 50
    rows = [(v, d(0), 1.0) for v in values]
    events = spark.createDataFrame(rows, "user_id string, event_date date, event_count double").repartition(4)
    got = {r["user_id"]: r["est_rows"] for r in approx_heavy_users(events).collect()}
    assert set(got) == {"hot", "warm"}
    assert all(abs(got[u] - values.count(u)) <= 0.005 * len(values) for u in got)
    assert approx_heavy_users(events.limit(0)).count() == 0


def test_month_expansion_matches_brute_force(spark):
    import random

    from ledgerline.operators.months import expand_months

    rng = random.Random(7)

    def some_day():
        return d(rng.randint(-400, 900)) if rng.random() > 0.1 else None

    rows = [(i, some_day(), some_day()) for i in range(300)]
    df = spark.createDataFrame(rows, "id int, start_date date, end_date date")
    got = sorted((r["id"], r["month"]) for r in expand_months(df).select("id", "month").collect())

    def months(start, end):
        if start is None:
            return []
        lo = start.replace(day=1)
        hi = (end or start).replace(day=1)
        out = []
        while lo <= hi:
            out.append(lo)
            lo = lo.replace(year=lo.year + (lo.month == 12), month=lo.month % 12 + 1)
        return out

    want = sorted((i, m) for i, s, e in rows for m in months(s, e))
    assert got == want


def test_long_chain_is_one_component(spark):
    rows = [(f"n{i + k:03d}", f"l{i:03d}") for i in range(200) for k in (0, 1)]
    got = components(spark.createDataFrame(rows, "node string, link string"), "node", "link").collect()
    assert len(got) == 201 and {r["component"] for r in got} == {"n000"}
