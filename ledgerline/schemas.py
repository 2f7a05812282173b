"""Table layouts: the raw feed columns and the typed silver and gold schemas."""

from __future__ import annotations

from pyspark.sql.types import (
    BooleanType,
    DateType,
    DecimalType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

# Declared columns of each raw feed, in order.  Every raw column is text.
FEED_COLUMNS = {
    "customers": ["customer_id", "customer_name", "industry", "country", "signup_date", "plan_type"],
    "users": ["user_id", "customer_id", "user_role", "email", "created_at", "is_active"],
    "subscriptions": [
        "subscription_id",
        "customer_id",
        "plan_name",
        "start_date",
        "end_date",
        "monthly_amount",
        "subscription_status",
    ],
    "payments": [
        "payment_id",
        "customer_id",
        "subscription_id",
        "payment_date",
        "amount",
        "payment_method",
        "payment_status",
    ],
    "usage_events": ["event_id", "user_id", "event_type", "event_date", "event_count"],
    "activity_log": ["activity_id", "user_id", "activity_type", "occurred_at", "received_at"],
    "customer_deliveries": ["delivered_on", "customer_id", "customer_name", "industry", "country", "plan_type"],
    "payment_attempts": ["payment_id", "invoice_id"],
}

#: Feeds that the daily refresh types and stores. The others are read by single jobs.
FEEDS = ("customers", "users", "subscriptions", "payments", "usage_events")


def feed_schema(feed: str) -> StructType:
    """All-text schema of a raw feed."""
    return StructType([StructField(name, StringType(), True) for name in FEED_COLUMNS[feed]])


MONEY = DecimalType(18, 2)
MONEY_SUM = DecimalType(28, 2)

SILVER_SCHEMAS = {
    "customers": StructType(
        [
            StructField("customer_id", StringType()),
            StructField("customer_name", StringType()),
            StructField("industry", StringType()),
            StructField("country", StringType()),
            StructField("signup_date", DateType()),
            StructField("plan_type", StringType()),
            StructField("signup_year", IntegerType()),
        ]
    ),
    "users": StructType(
        [
            StructField("user_id", StringType()),
            StructField("customer_id", StringType()),
            StructField("user_role", StringType()),
            StructField("email", StringType()),
            StructField("created_at", DateType()),
            StructField("is_active", BooleanType()),
            StructField("created_year", IntegerType()),
        ]
    ),
    "subscriptions": StructType(
        [
            StructField("subscription_id", StringType()),
            StructField("customer_id", StringType()),
            StructField("plan_name", StringType()),
            StructField("start_date", DateType()),
            StructField("end_date", DateType()),
            StructField("monthly_amount", MONEY),
            StructField("subscription_status", StringType()),
            StructField("is_active", BooleanType()),
            StructField("start_year", IntegerType()),
        ]
    ),
    "payments": StructType(
        [
            StructField("payment_id", StringType()),
            StructField("customer_id", StringType()),
            StructField("subscription_id", StringType()),
            StructField("payment_date", DateType()),
            StructField("payment_amount", MONEY),
            StructField("payment_method", StringType()),
            StructField("payment_status", StringType()),
            StructField("payment_year", IntegerType()),
        ]
    ),
    "usage_events": StructType(
        [
            StructField("event_id", StringType()),
            StructField("user_id", StringType()),
            StructField("event_type", StringType()),
            StructField("event_date", DateType()),
            StructField("event_count", DoubleType()),
            StructField("event_year", IntegerType()),
        ]
    ),
}

AUDIT_SCHEMA = StructType(
    [
        StructField("table_name", StringType()),
        StructField("rule_name", StringType()),
        StructField("rejected_reason", StringType()),
        StructField("row_data", StringType()),
        StructField("rejected_at", TimestampType()),
    ]
)

GOLD_SCHEMAS = {
    "mrr_monthly": StructType(
        [
            StructField("month", DateType()),
            StructField("mrr", MONEY_SUM),
            StructField("active_subscriptions", LongType()),
        ]
    ),
    "customer_churn_monthly": StructType(
        [
            StructField("month", DateType()),
            StructField("active_customers", LongType()),
            StructField("churned_customers", LongType()),
            StructField("churn_rate", DoubleType()),
        ]
    ),
    "active_customers_monthly": StructType(
        [
            StructField("month", DateType()),
            StructField("active_customers", LongType()),
            StructField("new_customers", LongType()),
            StructField("churned_customers", LongType()),
        ]
    ),
    "dau_mau_monthly": StructType(
        [
            StructField("month", DateType()),
            StructField("dau", DoubleType()),
            StructField("mau", LongType()),
            StructField("dau_mau_ratio", DoubleType()),
        ]
    ),
    "dashboard_monthly": StructType(
        [
            StructField("month", DateType()),
            StructField("mrr", MONEY_SUM),
            StructField("active_customers", LongType()),
            StructField("churn_rate", DoubleType()),
            StructField("dau_mau_ratio", DoubleType()),
        ]
    ),
}
