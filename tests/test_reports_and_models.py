import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from ledgerline import queries as Q
from ledgerline.plans import approx, engagement, gold, models, reports


def test_labels_round_half_to_even_and_keep_nulls(spark):
    snap = spark.createDataFrame(
        [(dt.date(2024, 5, 1), Decimal("1684999.99"), 4770, 0.07725, 0.5)],
        "month date, mrr decimal(28,2), active_customers bigint, dau_mau_ratio double, avg_churn_3m double",
    )
    r = reports.kpi_labels(snap).first()
    assert (r["mrr_label"], r["customers_label"], r["dau_mau_label"], r["churn_label"]) == (
        "₹1.68M", "4,770", "7.72%", "50.00%")
    empty = snap.select("month", F.lit(None).cast("decimal(28,2)").alias("mrr"),
                        F.lit(None).cast("bigint").alias("active_customers"),
                        F.lit(None).cast("double").alias("dau_mau_ratio"),
                        F.lit(None).cast("double").alias("avg_churn_3m"))
    assert tuple(reports.kpi_labels(empty).first()) == (None, None, None, None)


def test_approximate_marts_stay_within_bounds(spark, mid_dir):
    events = Q.typed(spark, mid_dir, "usage_events")
    exact = {r["month"]: r for r in gold.dau_mau_monthly(events).collect()}
    est = {r["month"]: r for r in approx.approx_dau_mau_monthly(events).collect()}
    assert set(est) == set(exact)
    for m, e in est.items():
        x = exact[m]
        assert abs(e["mau"] - x["mau"]) <= 0.05 * x["mau"] + (0 if x["mau"] >= 100 else 0)
        assert abs(e["dau"] - x["dau"]) <= 0.05 * x["dau"] + 1e-9


def test_heavy_users_contain_every_heavy_and_no_light_user(spark, mid_dir):
    events = Q.typed(spark, mid_dir, "usage_events")
    act = events.where((F.col("event_count") > 0) & F.col("event_date").isNotNull())
    n = act.count()
    true = {r["user_id"]: r["count"] for r in act.where(F.col("user_id").isNotNull()).groupBy("user_id").count().collect()}
    got = {r["user_id"]: r["est_rows"] for r in approx.approx_heavy_users(events).collect()}
    assert {u for u, c in true.items() if c >= 0.01 * n} <= set(got)
    assert all(true[u] >= 0.005 * n and abs(got[u] - true[u]) <= 0.005 * n for u in got)


def test_quantiles_are_observed_values_near_their_rank(spark, mid_dir):
    events = Q.typed(spark, mid_dir, "usage_events")
    act = events.where((F.col("event_count") > 0) & F.col("event_date").isNotNull())
    rows = {r["event_type"]: r for r in approx.approx_event_count_quantiles(events).collect()}
    for etype, r in list(rows.items())[:5]:
        values = sorted(x[0] for x in act.where(F.col("event_type").eqNullSafe(etype)).select("event_count").collect())
        n = len(values)
        assert r["n"] == n
        for q, v in ((0.5, r["p50"]), (0.9, r["p90"]), (0.99, r["p99"])):
            target = -(-int(q * n * 1000) // 1000) if q * n != int(q * n) else int(q * n)
            ranks = [i + 1 for i, x in enumerate(values) if x == v]
            assert ranks and min(abs(rank - target) for rank in ranks) <= 0.01 * n + 1


def test_anomaly_detector_flags_an_injected_spike(spark):
    days = [(dt.date(2024, 1, 1) + dt.timedelta(days=i), 100 + (i % 5)) for i in range(60)]
    days[45] = (days[45][0], 400)
    flagged = models.usage_anomaly_days(spark.createDataFrame(days, "event_date date, dau bigint"))
    assert [r["event_date"] for r in flagged.where("is_anomaly").collect()] == [days[45][0]]


def test_churn_scores_rank_customers_who_leave_higher(spark, small_dir, mid_dir):
    Q.refresh_all(spark, small_dir)  # must leave nothing in the session that gets in the way of scoring
    scores = Q.churn_risk_scores(spark, mid_dir)
    as_of = models.present_month(Q.typed(spark, mid_dir, "subscriptions"))
    current = Q.customer_months(spark, mid_dir).where(F.col("month") == F.lit(as_of))
    rows = scores.join(current.select("customer_id", "is_churned"), "customer_id").collect()
    assert len(rows) == current.count() > 0
    assert all(0.0 <= r["churn_probability"] <= 1.0 and r["month"] == as_of for r in rows)
    mean = {left: sum(p) / len(p) for left in (True, False) if (p := [r["churn_probability"] for r in rows if r["is_churned"] == left])}
    assert mean[True] > mean[False]


def test_steady_shares_form_a_distribution(spark, mid_dir):
    rows = Q.customer_state_steady_share(spark, mid_dir).collect()
    assert len(rows) == 5
    assert abs(sum(r["steady_share"] for r in rows) - 1.0) < 1e-9
    assert abs(sum(r["current_share"] for r in rows) - 1.0) < 1e-9


def test_forecast_beats_repeating_the_last_value(spark, mid_dir):
    rows = Q.mrr_forecast(spark, mid_dir).orderBy("month").collect()
    assert [r["kind"] for r in rows] == ["test"] * 6 + ["forecast"] * 6
    assert all(r["lower"] <= r["predicted"] <= r["upper"] for r in rows)
    tests = [r for r in rows if r["kind"] == "test"]
    mart = {r["month"]: float(r["mrr"]) for r in Q.gold_mrr_monthly(spark, mid_dir).collect()}
    last = mart[max(m for m in mart if m < tests[0]["month"])]
    error = sum(abs(r["predicted"] - float(r["mrr"])) for r in tests)
    assert error < sum(abs(last - float(r["mrr"])) for r in tests)
    assert sum(r["lower"] <= r["mrr"] <= r["upper"] for r in tests) > 3


def test_forecast_of_short_histories(spark):
    mart = spark.createDataFrame([(dt.date(2024, 1, 1), 100)], "month date, mrr int")
    rows = models.mrr_forecast(mart, dt.date(2024, 1, 1)).collect()
    assert [(r["kind"], round(r["predicted"], 6)) for r in rows] == [("forecast", 100.0)] * 6
    assert models.mrr_forecast(mart.limit(0), None).count() == 0


def test_present_month_ignores_dates_to_come(spark):
    days = spark.createDataFrame([(dt.date(2024, 3, 9),), (dt.date(2099, 12, 31),), (None,)], "start_date date")
    assert models.present_month(days, dt.date(2025, 1, 1)) == dt.date(2024, 3, 1)


def test_rates_round_their_exact_value(spark):
    row = spark.createDataFrame([(1.0, 5, 0.07745, 0.5)], "mrr double, active_customers long, avg_churn_3m double, dau_mau_ratio double")
    label = reports.kpi_labels(row.withColumn("mrr", F.col("mrr").cast("decimal(28,2)"))).first()
    assert (label["churn_label"], label["dau_mau_label"]) == ("7.75%", "50.00%")


def test_results_stay_readable_after_another_run(spark, small_dir, mid_dir):
    first = Q.silver_customers(spark, small_dir)
    second = Q.silver_customers(spark, mid_dir)
    assert 0 < first.count() < second.count()


def test_health_grades_of_a_worked_example(spark):
    day = dt.date
    subs = spark.createDataFrame([
        ("S1", "C1", day(2024, 1, 5), day(2024, 3, 1), True, Decimal("50.00")), ("S2", "C1", day(2024, 1, 5), day(2024, 1, 20), True, Decimal("20.00"))],
        "subscription_id string, customer_id string, start_date date, end_date date, is_active boolean, monthly_amount decimal(18,2)")
    users = spark.createDataFrame([("U1", "C1"), ("U2", "C1")], "user_id string, customer_id string")
    events = spark.createDataFrame([("U1", day(2024, 1, 9), 1), ("U2", day(2024, 1, 9), 2), ("U1", day(2024, 2, 2), 1), ("U1", day(2024, 3, 2), 1)],
                                   "user_id string, event_date date, event_count int")
    payments = spark.createDataFrame([("C1", day(2024, 2, 7), "Failed"), ("C1", day(2024, 3, 7), "succeeded")],
                                     "customer_id string, payment_date date, payment_status string")
    rows = engagement.customer_health_monthly(subs, events, users, payments).orderBy("month").collect()
    assert [(r["active_users"], r["active_users_change"], r["failed_payments"], r["mrr_change"], r["health_grade"]) for r in rows] == [
        (2, 2, 0, 70, "A"), (1, -1, 1, -20, "D"), (1, 0, 0, 0, "A")]


def test_subscriptions_known_at_the_end_of_a_month(spark):
    day = dt.date
    subs = spark.createDataFrame([
        ("S1", "C1", day(2024, 1, 5), day(2024, 2, 9), 10), ("S2", "C1", day(2024, 2, 5), None, 5), ("S2", "C1", day(2024, 2, 5), None, 5),
        ("S3", "C1", day(2024, 3, 5), day(2024, 1, 1), 1), ("S4", "C1", day(2024, 5, 1), day(2029, 1, 1), None), ("S5", None, day(2024, 1, 1), None, 9)],
        "subscription_id string, customer_id string, start_date date, end_date date, monthly_amount int")
    asked = spark.createDataFrame([("C1", day(2024, m, 1)) for m in range(1, 6)], "customer_id string, month date")
    rows = models.running_subscriptions(asked, subs).orderBy("month").collect()
    assert [(r["subscriptions"], int(r["mrr"])) for r in rows] == [(1, 10), (2, 15), (2, 6), (2, 6), (3, 6)]


def test_churn_scores_without_history(spark):
    row = ("C1", dt.date(2024, 1, 1), True, *[1.0] * len(models.CHURN_FEATURES))
    features = spark.createDataFrame([row], "customer_id string, month date, is_churned boolean, " + ", ".join(f"{c} double" for c in models.CHURN_FEATURES))
    assert models.churn_risk_scores(features, dt.date(2024, 1, 1)).first()["churn_probability"] == 0.5
    assert models.churn_risk_scores(features, dt.date(2024, 2, 1)).count() == 0
    assert models.churn_risk_scores(features, None).count() == 0
