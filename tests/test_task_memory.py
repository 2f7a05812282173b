"""Plans that keep the memory of one task, and of the driver, from growing with the tables."""

import datetime as dt
import re

import pytest

from ledgerline.plans import engagement, gold, models, paths, profile, revenue
from ledgerline.sources.warehouse import Warehouse

EVENTS = "event_id string, user_id string, event_type string, event_date date, event_count double"
USERS = "user_id string, customer_id string"
SUBSCRIPTIONS = "subscription_id string, customer_id string, start_date date, end_date date, monthly_amount decimal(18,2), is_active boolean"
PAYMENTS = "customer_id string, payment_date date, payment_amount decimal(18,2), payment_status string"


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_months_of_customers_are_never_broadcast(spark):
    # Spark knows that a range is small, as it does of a small file.
    tables = [spark.range(1).selectExpr(*[f"CAST(CAST(id AS string) AS {column.split()[1]}) AS {column.split()[0]}" for column in schema.split(", ")])
              for schema in (SUBSCRIPTIONS, PAYMENTS, EVENTS, USERS)]
    assert not re.search(r"BroadcastHashJoin \[customer_id#", plan(models.churn_features(*tables)))


@pytest.mark.parametrize("query", [gold.dau_mau_monthly, engagement.user_activity_streaks, engagement.rolling_active_users, profile.duplicate_deliveries])
def test_usage_is_dealt_out_before_it_is_grouped(spark, query):
    lines = plan(query(spark.createDataFrame([], EVENTS))).splitlines()
    deepest = [line for line in lines if "Exchange" in line or "Aggregate" in line][-1]
    assert "REPARTITION_BY_NUM" in deepest


def test_usage_paths_deal_out_usage_before_it_is_grouped(spark):
    tables = [spark.createDataFrame([], schema) for schema in (SUBSCRIPTIONS, EVENTS, USERS)]
    assert "REPARTITION_BY_NUM" in plan(paths.active_types(*tables, dt.date(2024, 1, 1)))


def test_usage_of_customers_is_dealt_out_before_it_is_grouped(spark):
    tables = [spark.createDataFrame([], schema) for schema in (SUBSCRIPTIONS, EVENTS, USERS)]
    exchanges = [line for line in plan(paths.active_types(*tables, dt.date(2024, 1, 1))).splitlines() if "Exchange" in line]
    by_month = [line for line in exchanges if re.search(r"hashpartitioning\(customer_id#\d+, month#", line)]
    assert sum("REPARTITION_BY_NUM" in line for line in by_month) == 2
    assert sum("ENSURE_REQUIREMENTS" in line for line in by_month) == 1  # the distinct months of subscriptions


def test_overlapping_pairs_are_not_gathered(spark):
    lines = plan(revenue.subscription_overlap_pairs(spark.createDataFrame([], SUBSCRIPTIONS))).splitlines()
    join = next(i for i, line in enumerate(lines) if "SortMergeJoin" in line)
    assert not any("Aggregate" in line for line in lines[:join])


def test_rows_are_gathered_by_folder_before_a_split_table_is_written(spark, tmp_path):
    wh = Warehouse(spark, str(tmp_path))
    assert wh.replace(spark.range(1000, numPartitions=8).selectExpr("id", "id % 2 AS year"), "silver.things", partition_by=["year"]) == 1000
    assert len(list(tmp_path.rglob("part-*.parquet"))) == 2
