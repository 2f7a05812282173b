"""Customer versions from deliveries in any order, retention from merged summaries, and revenue forecasts."""

import datetime as dt
import itertools
import uuid

from pyspark.sql import functions as F

from ledgerline import history
from ledgerline import queries as Q
from ledgerline.plans import approx, models
from ledgerline.schemas import feed_schema
from ledgerline.sources.warehouse import Warehouse

# Made-up customer lists: C1 changes its plan and back, C2 leaves and returns, C3 comes twice with different plans.
LISTS = {
    "2025-01-01": [("C1", "Basic"), ("C2", None), ("C3", "Pro"), ("C3", "Basic")],
    "2025-2-1": [("C1", "Pro"), ("C3", "Basic"), (None, "Pro")],
    "2025-03-01 08:00:00": [("C1", "Basic"), ("C2", None), ("C3", "Basic")],
    "not-a-date": [("C4", "Basic")],
}
DAYS = [dt.date(2025, m, 1) for m in (1, 2, 3)]
VERSIONS = sorted([
    ("C1", "Basic", DAYS[0], DAYS[1]), ("C1", "Pro", DAYS[1], DAYS[2]), ("C1", "Basic", DAYS[2], None),
    ("C2", None, DAYS[0], DAYS[1]), ("C2", None, DAYS[2], None), ("C3", "Basic", DAYS[0], None)], key=lambda r: (r[0], r[2]))


def deliver(spark, wh, *days):
    rows = [(day, customer, "Made-up Ltd", None, "IN", plan) for day in days for customer, plan in LISTS[day]]
    history.take_in(wh, spark.createDataFrame(rows, feed_schema("customer_deliveries")))


def versions(wh):
    rows = history.customer_versions(wh).select("customer_id", "plan_type", "valid_from", "valid_to").collect()
    return sorted((tuple(r) for r in rows), key=lambda r: (r[0], r[2]))


def test_deliveries_in_any_order_and_again(spark, tmp_path):
    for order in itertools.permutations(list(LISTS)[:3]):
        wh = Warehouse(spark, str(tmp_path / uuid.uuid4().hex))
        for day in (*order, order[0]):
            deliver(spark, wh, day)
        assert versions(wh) == VERSIONS, order
    deliver(spark, wh, *LISTS)
    assert versions(wh) == VERSIONS
    for day, names in ((dt.date(2024, 12, 31), []), (dt.date(2025, 2, 27), ["C1", "C3"]), (dt.date(2026, 1, 1), ["C1", "C2", "C3"])):
        assert sorted(r["customer_id"] for r in history.customers_on(wh, day).collect()) == names


def test_history_without_deliveries(spark, tmp_path):
    wh = Warehouse(spark, str(tmp_path / "empty"))
    deliver(spark, wh, "not-a-date")
    assert versions(wh) == []


def test_retention_of_many_users_from_parts_of_months(spark):
    ranges = {(2024, 1): (0, 6000), (2024, 2): (3000, 9000), (2024, 4): (0, 12000)}  # no activity in March
    events = None
    for (year, month), (first, end) in ranges.items():
        part = spark.range(first, end).select(F.concat(F.lit("U"), "id").alias("user_id"), F.lit(dt.date(year, month, 5)).alias("event_date"), F.lit(1.0).alias("event_count"))
        events = part if events is None else events.unionByName(part)
    halves = [approx.month_summaries(events.where(F.pmod(F.hash("user_id"), F.lit(2)) == n), lg_k=12) for n in (1, 0)]
    rows = approx.approx_user_retention_monthly(halves[0].unionByName(halves[1]), lg_k=12).orderBy("month").collect()
    wanted = [(0, 0, 6000, 0), (3000, 0, 3000, 3000), (0, 9000, 3000, 0)]
    assert [r["month"].month for r in rows] == [1, 2, 4]
    for row, exact in zip(rows, wanted):
        assert all(abs(a - b) <= 0.06 * 12000 and (b > 0 or a == 0) for a, b in zip(row[1:], exact)), (row, exact)


def test_value_forecast_finds_the_customers_worth_most(spark, mid_dir):
    rows = Q.customer_value_forecast(spark, mid_dir).collect()
    present = models.present_month(Q.typed(spark, mid_dir, "subscriptions"))
    assert {(r["kind"], r["month"]) for r in rows} == {("forecast", present), ("test", present.replace(year=present.year - 1))}
    assert all(r["mrr"] > 0 and r["predicted"] >= 0 and (r["actual"] is None) == (r["kind"] == "forecast") for r in rows)
    tests = sorted((r for r in rows if r["kind"] == "test"), key=lambda r: -r["predicted"])
    mean = lambda part: sum(r["actual"] for r in part) / len(part)
    assert mean(tests[: len(tests) // 5]) > mean(tests[len(tests) // 5:])


def test_value_forecast_learns_a_factor(spark):
    month = dt.date(2024, 1, 1)
    past = [("C1", dt.date(2022, 6, 1), 10, 60, 10.0, 0.0, 1.0)] * 3
    rows = past + [("C2", month, 20, 0, 20.0, 0.0, 1.0)]
    frame = spark.createDataFrame(rows, "customer_id string, month date, mrr int, next_year int, running_mrr double, tenure_months double, collected double")
    assert [r["predicted"] for r in models.customer_value_forecast(frame, month).collect()] == [120.0]
    assert [r["predicted"] for r in models.customer_value_forecast(frame.where("customer_id = 'C2'"), month).collect()] == [240.0]
    assert models.customer_value_forecast(frame, None).count() == 0
