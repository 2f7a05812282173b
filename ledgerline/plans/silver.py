"""Silver layer: typed projections of the bronze feeds.

Each builder is a single narrow ``select``: one output row per input row,
repeats and flagged rows kept, so silver row counts equal bronze row counts
and the scan, parse and projection fuse into one code-generated stage.
Inputs are bronze frames (null tokens already NULL, see sources.raw).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.functions.parse import parse_count, parse_date, parse_flag, parse_money, status_is


def silver_customers(bronze: DataFrame) -> DataFrame:
    signup = parse_date("signup_date")
    return bronze.select(
        "customer_id",
        "customer_name",
        "industry",
        "country",
        signup.alias("signup_date"),
        "plan_type",
        F.year(signup).alias("signup_year"),
    )


def silver_users(bronze: DataFrame) -> DataFrame:
    created = parse_date("created_at")
    return bronze.select(
        "user_id",
        "customer_id",
        "user_role",
        "email",
        created.alias("created_at"),
        parse_flag("is_active").alias("is_active"),
        F.year(created).alias("created_year"),
    )


def silver_subscriptions(bronze: DataFrame) -> DataFrame:
    start = parse_date("start_date")
    return bronze.select(
        "subscription_id",
        "customer_id",
        "plan_name",
        start.alias("start_date"),
        parse_date("end_date").alias("end_date"),
        parse_money("monthly_amount").alias("monthly_amount"),
        "subscription_status",
        status_is("subscription_status", "active").alias("is_active"),
        F.year(start).alias("start_year"),
    )


def silver_payments(bronze: DataFrame) -> DataFrame:
    paid = parse_date("payment_date")
    return bronze.select(
        "payment_id",
        "customer_id",
        "subscription_id",
        paid.alias("payment_date"),
        parse_money("amount").alias("payment_amount"),
        "payment_method",
        "payment_status",
        F.year(paid).alias("payment_year"),
    )


def silver_usage_events(bronze: DataFrame) -> DataFrame:
    day = parse_date("event_date")
    return bronze.select(
        "event_id",
        "user_id",
        "event_type",
        day.alias("event_date"),
        parse_count("event_count").alias("event_count"),
        F.year(day).alias("event_year"),
    )


BUILDERS = {
    "customers": silver_customers,
    "users": silver_users,
    "subscriptions": silver_subscriptions,
    "payments": silver_payments,
    "usage_events": silver_usage_events,
}
