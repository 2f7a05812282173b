"""Laws the marts obey on the shared tables, and plan shapes that matter at scale."""

import contextlib
import io

import pytest
from pyspark.sql import functions as F

from ledgerline import queries as Q
from ledgerline.plans import gold, revenue
from ledgerline.sources.raw import read_feed


@pytest.fixture(scope="module")
def subs(spark, mid_dir):
    return Q.typed(spark, mid_dir, "subscriptions")


def test_silver_keeps_every_bronze_row(spark, mid_dir):
    for feed in ("customers", "users", "subscriptions", "payments", "usage_events"):
        assert Q.typed(spark, mid_dir, feed).count() == read_feed(spark, mid_dir, feed).count()


def test_customer_movement_laws(subs):
    active = {r["month"]: r for r in gold.active_customers_monthly(subs).collect()}
    distinct_customers = revenue.customer_first_month(subs).count()
    assert sum(r["new_customers"] for r in active.values()) == distinct_customers
    for m, r in active.items():
        nxt = active.get(m.replace(year=m.year + (m.month == 12), month=m.month % 12 + 1))
        if nxt is not None:
            assert nxt["active_customers"] >= r["active_customers"] - r["churned_customers"] + nxt["new_customers"]


def test_dau_never_exceeds_mau(spark, mid_dir):
    marts = Q.gold_dau_mau_monthly(spark, mid_dir).collect()
    assert marts and all(r["dau"] <= r["mau"] for r in marts)


def test_repartitioning_input_changes_nothing(subs):
    a = gold.mrr_monthly(subs).collect()
    b = gold.mrr_monthly(subs.repartition(13, "customer_id")).collect()
    assert sorted(a) == sorted(b)


def test_mrr_by_plan_sums_to_mrr(subs):
    per_plan = revenue.mrr_by_plan_monthly(subs).groupBy("month").agg(F.sum("mrr").alias("s"))
    mrr = gold.mrr_monthly(subs)
    assert per_plan.join(mrr, "month").where(F.col("s") != F.col("mrr")).count() == 0


def plan_text(df, mode="formatted"):
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode)
    return out.getvalue()


def test_gold_plans_stay_in_the_jvm(subs):
    for df in (gold.mrr_monthly(subs), gold.active_customers_monthly(subs)):
        text = plan_text(df)
        assert "PythonUDF" not in text and "BatchEvalPython" not in text and "ArrowEvalPython" not in text


def test_filters_reach_the_stored_scan(spark, mid_dir):
    stored = Q.silver_subscriptions(spark, mid_dir)
    text = plan_text(stored.where(F.col("is_active")).select("subscription_id"))
    assert "PushedFilters: [IsNotNull(is_active), EqualTo(is_active,true)]" in text
    assert "ReadSchema: struct<subscription_id:string,is_active:boolean>" in text


def test_top_k_limits_each_month_before_the_shuffle(subs):
    df = revenue.top_customers_by_mrr(subs)
    assert "WindowGroupLimit" in plan_text(df)


def test_year_split_table_prunes_partitions(spark, mid_dir):
    wh = Q.warehouse_for(spark, "year_split")
    wh.replace(Q.typed(spark, mid_dir, "usage_events"), "silver.usage_events", partition_by=["event_year"])
    one_year = wh.read("silver.usage_events").where(F.col("event_year") == 2024)
    assert "PartitionFilters: [isnotnull(event_year" in plan_text(one_year)
    assert one_year.where(F.col("event_year") != 2024).count() == 0
