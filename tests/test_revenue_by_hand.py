"""Revenue results worked out by hand for five made-up subscriptions."""

import datetime as dt
from decimal import Decimal

import pytest

from ledgerline.plans import gold, revenue

JAN, FEB, MAR, APR = (dt.date(2024, m, 1) for m in (1, 2, 3, 4))


def day(month, of=15):
    return dt.date(2024, month, of)


@pytest.fixture(scope="module")
def subscriptions(spark):
    # K1 pays 100 from January to March and adds 50 in February. K2 pays 80 in January, 30 in February, then leaves.
    # K3 begins in March. An inactive subscription counts for presence but not for revenue.
    rows = [
        ("s1", "K1", "Pro", day(1), day(3), Decimal(100), True),
        ("s2", "K1", "Basic", day(2), day(2), Decimal(50), True),
        ("s3", "K2", "Pro", day(1), day(1, 31), Decimal(80), True),
        ("s4", "K2", "Basic", day(2, 1), day(2), Decimal(30), True),
        ("s5", "K3", "Pro", day(3), None, Decimal(70), True),
        ("s6", "K3", "Pro", day(4), day(4), Decimal(500), False),
    ]
    return spark.createDataFrame(
        rows, "subscription_id string, customer_id string, plan_name string, start_date date, end_date date, "
              "monthly_amount decimal(18,2), is_active boolean")


def rows_of(df):
    return sorted(tuple(r) for r in df.collect())


def test_movement(subscriptions):
    # new, expansion, contraction, churned
    assert rows_of(revenue.mrr_movement_monthly(subscriptions, gold.mrr_monthly(subscriptions))) == [
        (JAN, 180, 0, 0, 0), (FEB, 0, 50, 50, 0), (MAR, 70, 0, 50, 30)]


def test_net_revenue_retention(subscriptions):
    got = rows_of(revenue.net_revenue_retention_monthly(subscriptions))
    assert [r[:5] for r in got] == [(FEB, 180, 50, 50, 0), (MAR, 180, 0, 50, 30), (APR, 170, 0, 0, 170)]
    assert [r[5:] for r in got] == [pytest.approx(x) for x in ((1, 130 / 180), (100 / 180, 100 / 180), (0, 0))]


def test_cohort_retention(subscriptions):
    assert rows_of(revenue.customer_cohort_retention(subscriptions, APR)) == [
        (JAN, 0, 2, 1.0), (JAN, 1, 2, 1.0), (JAN, 2, 1, 0.5), (JAN, 3, 0, 0.0), (MAR, 0, 1, 1.0), (MAR, 1, 1, 1.0)]


def test_revenue_by_country(spark, subscriptions):
    # K2 has two countries on record, so none is taken.
    customers = spark.createDataFrame(
        [("K1", "India"), ("K2", "Spain"), ("K2", "Peru"), ("K3", "India")], "customer_id string, country string")
    got = {(r["month"], r["country"]): (r["mrr"], r["active_subscriptions"])
           for r in revenue.mrr_by_country_monthly(subscriptions, customers).collect()}
    assert got == {(JAN, "India"): (100, 1), (FEB, "India"): (150, 2), (MAR, "India"): (170, 2), (JAN, None): (80, 1), (FEB, None): (30, 1)}


def test_overlaps(spark):
    # a: January to May. b: February and March, then May again. c: from May. d: before all. Another customer's a is apart.
    rows = [("K", "a", day(1), day(5)), ("K", "b", day(2), day(3)), ("K", "b", day(5), day(5)), ("K", "b", day(3), day(3)),
            ("K", "c", day(5), day(7)), ("K", "d", dt.date(2023, 1, 1), dt.date(2023, 12, 31)), ("L", "a", day(1), day(5)), (None, "c", day(1), day(5))]
    got = revenue.subscription_overlap_pairs(
        spark.createDataFrame(rows, "customer_id string, subscription_id string, start_date date, end_date date"))
    assert rows_of(got) == [("K", "a", "b", 3), ("K", "a", "c", 1), ("K", "b", "c", 1)]
