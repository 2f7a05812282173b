"""Hand-made subscriptions and events covering the month-expansion and engagement edge cases."""

import datetime as dt
from decimal import Decimal

import pytest

from ledgerline.plans import gold, reports, silver
from ledgerline.schemas import feed_schema

SUBSCRIPTIONS = [
    # id, customer, plan, start, end, amount, status
    ("sub1", "C1", "Pro", "2024-01-15", "2024-03-02", "100", "Active"),
    ("sub2", "C1", "Pro", "2024-03-20", None, "50", "active"),
    ("sub3", "C2", "Pro", "2024-01-31", "2024-01-05", "30", "ACTIVE"),
    ("sub4", "C2", "Pro", "2024-03-01", "2024-04-30", "70", "cancelled"),
    ("sub5", "C3", "Pro", "2024-02-10", "oops", "-20", "active"),
    ("sub6", "C3", "Pro", "2024-04-10", "2024-02-10", "999", "active"),
    ("sub7", "C4", "Pro", "2024-05-01", None, "abc", "active"),
    ("sub8", "C5", "Pro", "2024-02-01", None, "0", None),
    ("sub9", "C6", "Pro", "bad", None, "10", "active"),
]

EVENTS = [
    # id, user, type, date, count
    ("e1", "U1", "login", "2024-01-01", "3"),
    ("e2", "U1", "login", "2024-01-01", "1"),
    ("e3", "U2", "login", "2024-01-01", "0.5"),
    ("e4", "U1", "login", "2024-01-20", "2"),
    ("e5", "U3", "login", "2024-01-21", "0"),
    ("e6", "U3", "login", "2024-01-22", "-1"),
    ("e7", "U2", "login", "bad", "4"),
    ("e8", "U2", "login", "2024-05-03", "1"),
    ("e9", None, "login", "2024-05-04", "1"),
]


def month(m):
    return dt.date(2024, m, 1)


@pytest.fixture(scope="module")
def marts(spark):
    subs = silver.silver_subscriptions(spark.createDataFrame(SUBSCRIPTIONS, feed_schema("subscriptions")))
    events = silver.silver_usage_events(spark.createDataFrame(EVENTS, feed_schema("usage_events")))
    mrr = gold.mrr_monthly(subs)
    active = gold.active_customers_monthly(subs)
    churn = gold.churn_from_active(active)
    dau_mau = gold.dau_mau_monthly(events)
    return {"mrr": mrr, "active": active, "churn": churn, "dau_mau": dau_mau,
            "dashboard": gold.dashboard_monthly(mrr, active, churn, dau_mau)}


def rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_mrr(marts):
    assert rows(marts["mrr"]) == [
        (month(1), Decimal("130.00"), 2),
        (month(2), Decimal("80.00"), 2),
        (month(3), Decimal("150.00"), 2),
        (month(5), Decimal("0.00"), 1),
    ]


def test_customer_movement(marts):
    assert rows(marts["active"]) == [
        (month(1), 2, 2, 1), (month(2), 3, 2, 2), (month(3), 2, 0, 1), (month(4), 1, 0, 1), (month(5), 1, 1, 1),
    ]
    churn = {r["month"]: r["churn_rate"] for r in marts["churn"].collect()}
    assert churn == {month(1): 0.5, month(2): 2 / 3, month(3): 0.5, month(4): 1.0, month(5): 1.0}


def test_dau_mau(marts):
    assert rows(marts["dau_mau"]) == [(month(1), 1.5, 2, 0.75), (month(5), 0.5, 1, 0.5)]


def test_dashboard_keeps_mrr_months_only(marts):
    got = rows(marts["dashboard"])
    assert [r[0] for r in got] == [month(1), month(2), month(3), month(5)]
    assert got[1][4] is None and got[0][4] == 0.75


def test_kpi_snapshot_uses_last_rows(marts):
    snap = reports.kpi_snapshot(marts["dashboard"]).collect()
    assert len(snap) == 1
    r = snap[0]
    assert r["month"] == month(5) and r["mrr"] == Decimal("0.00") and r["active_customers"] == 1
    assert r["avg_churn_3m"] == pytest.approx(13 / 18)
    assert r["dau_mau_ratio"] == 0.5


def test_empty_inputs_give_empty_typed_marts(spark):
    subs = silver.silver_subscriptions(spark.createDataFrame([], feed_schema("subscriptions")))
    events = silver.silver_usage_events(spark.createDataFrame([], feed_schema("usage_events")))
    mrr, active = gold.mrr_monthly(subs), gold.active_customers_monthly(subs)
    dash = gold.dashboard_monthly(mrr, active, gold.churn_from_active(active), gold.dau_mau_monthly(events))
    assert dash.count() == 0
    assert reports.kpi_snapshot(dash).count() == 0
    assert [f.name for f in dash.schema.fields] == ["month", "mrr", "active_customers", "churn_rate", "dau_mau_ratio"]
