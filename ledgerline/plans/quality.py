"""The silver layer's quality rules and the audit records they produce."""

from __future__ import annotations

import datetime as dt

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.functions import sql_text as q
from ledgerline.schemas import SILVER_SCHEMAS
from ledgerline.operators.quality import (
    Rule,
    audit_records,
    duplicate_key_rows,
    orphan_rows,
    rows_where,
)

# Rule identities written to the audit log: table, rule name, reason.
PK_CUSTOMERS = Rule("silver.customers", "PK_UNIQUENESS", "Duplicate customer_id found")
FK_USERS = Rule("silver.users", "FK_CUSTOMER_EXISTS", "Invalid customer_id")
SUBSCRIPTION_AMOUNT = Rule("silver.subscriptions", "AMOUNT_POSITIVE", "monthly_amount is negative")
PAYMENT_AMOUNT = Rule("silver.payments", "PAYMENT_AMOUNT_POSITIVE", "payment_amount is zero or negative")
EVENT_COUNT = Rule("silver.usage_events", "EVENT_COUNT_NON_NEGATIVE", "event_count is negative")
#: For the stream of daily active users, which leaves such rows out; a refresh keeps them without a record.
EVENT_DATE = Rule("silver.usage_events", "EVENT_DATE_NOT_AFTER_TODAY", "event_date is after today")

RULES = (PK_CUSTOMERS, FK_USERS, SUBSCRIPTION_AMOUNT, PAYMENT_AMOUNT, EVENT_COUNT)

# First column of each silver table, the record key inside audit payloads.
RECORD_KEYS = {
    "silver.customers": "customer_id",
    "silver.users": "user_id",
    "silver.subscriptions": "subscription_id",
    "silver.payments": "payment_id",
    "silver.usage_events": "event_id",
}


def duplicate_customers(customers: DataFrame) -> DataFrame:
    return duplicate_key_rows(customers, "customer_id")


def users_without_customer(users: DataFrame, customers: DataFrame) -> DataFrame:
    return orphan_rows(users, customers, "customer_id")


def subscriptions_without_customer(subscriptions: DataFrame, customers: DataFrame) -> DataFrame:
    return orphan_rows(subscriptions, customers, "customer_id")


def negative_subscription_amounts(subscriptions: DataFrame) -> DataFrame:
    return rows_where(subscriptions, F.col("monthly_amount") < 0)


def non_positive_payments(payments: DataFrame) -> DataFrame:
    return rows_where(payments, F.col("payment_amount") <= 0)


def negative_event_counts(events: DataFrame) -> DataFrame:
    return rows_where(events, F.col("event_count") < 0)


def violations(silver: dict[str, DataFrame]) -> DataFrame:
    """Audit records of all five rules over the silver tables, without write time."""
    parts = [
        audit_records(PK_CUSTOMERS, duplicate_customers(silver["customers"])),
        audit_records(FK_USERS, users_without_customer(silver["users"], silver["customers"])),
        audit_records(SUBSCRIPTION_AMOUNT, negative_subscription_amounts(silver["subscriptions"])),
        audit_records(PAYMENT_AMOUNT, non_positive_payments(silver["payments"])),
        audit_records(EVENT_COUNT, negative_event_counts(silver["usage_events"])),
    ]
    return reduce(DataFrame.unionByName, parts)


def violation_summary(records: DataFrame) -> DataFrame:
    """(table_name, rule_name, violations) for rules with at least one record."""
    return records.groupBy("table_name", "rule_name").agg(F.count(F.lit(1)).alias("violations"))


def violation_changes(log: DataFrame, before: dt.datetime, now: dt.datetime) -> DataFrame:
    """(table_name, rule_name, row_data, records_before, records_now, state) of every violation that two refreshes logged.

    `before` and `now` are the times at which the refreshes began; what was logged earlier is left out. A violation is known
    by its payload alone: it is new, open or resolved in the second refresh.
    """
    earlier = F.col("rejected_at") < F.lit(now).cast("timestamp")
    counts = log.where(F.col("rejected_at") >= F.lit(before).cast("timestamp")).groupBy("table_name", "rule_name", "row_data").agg(
        F.count_if(earlier).alias("records_before"), F.count_if(~earlier).alias("records_now"))
    return counts.withColumn("state", F.when(F.col("records_before") == 0, "new").when(F.col("records_now") == 0, "resolved").otherwise("open"))


def payload_key_counts(records: DataFrame) -> DataFrame:
    """(rule_name, record_key, flagged): how often each offending record key was flagged.

    The payload is parsed as a map of strings and the key is the value of the
    first silver column of the record's table.
    """
    payload = F.from_json("row_data", "map<string,string>")
    key_name = F.coalesce(*[F.when(F.col("table_name") == t, F.lit(c)) for t, c in RECORD_KEYS.items()])
    return (
        records.select("rule_name", F.element_at(payload, key_name).alias("record_key"))
        .groupBy("rule_name", "record_key")
        .agg(F.count(F.lit(1)).alias("flagged"))
    )


# Results stated as SQL over the raw tables, for checking with an independent engine.

_CUSTOMERS = q.silver("customers")

DUPLICATE_CUSTOMERS_SQL = f"""
WITH c AS ({_CUSTOMERS})
SELECT c.* FROM c
WHERE (SELECT count(*) FROM c d WHERE d.customer_id IS NOT DISTINCT FROM c.customer_id) > 1
"""

USERS_WITHOUT_CUSTOMER_SQL = f"""
WITH u AS ({q.silver('users')}), c AS ({q.bronze('customers')})
SELECT u.* FROM u WHERE NOT EXISTS (SELECT 1 FROM c WHERE c.customer_id IS NOT DISTINCT FROM u.customer_id)
"""

SUBSCRIPTIONS_WITHOUT_CUSTOMER_SQL = f"""
WITH s AS ({q.silver('subscriptions')}), c AS ({q.bronze('customers')})
SELECT s.* FROM s WHERE NOT EXISTS (SELECT 1 FROM c WHERE c.customer_id IS NOT DISTINCT FROM s.customer_id)
"""

NEGATIVE_SUBSCRIPTION_AMOUNTS_SQL = f"SELECT * FROM ({q.silver('subscriptions')}) s WHERE monthly_amount < 0"

NON_POSITIVE_PAYMENTS_SQL = f"SELECT * FROM ({q.silver('payments')}) p WHERE payment_amount <= 0"

NEGATIVE_EVENT_COUNTS_SQL = f"SELECT * FROM ({q.silver('usage_events')}) e WHERE event_count < 0"

VIOLATION_SUMMARY_SQL = f"""
SELECT 'silver.customers' AS table_name, 'PK_UNIQUENESS' AS rule_name, count(*) AS violations
FROM ({DUPLICATE_CUSTOMERS_SQL}) x HAVING count(*) > 0
UNION ALL SELECT 'silver.users', 'FK_CUSTOMER_EXISTS', count(*) FROM ({USERS_WITHOUT_CUSTOMER_SQL}) x HAVING count(*) > 0
UNION ALL SELECT 'silver.subscriptions', 'AMOUNT_POSITIVE', count(*)
FROM ({NEGATIVE_SUBSCRIPTION_AMOUNTS_SQL}) x HAVING count(*) > 0
UNION ALL SELECT 'silver.payments', 'PAYMENT_AMOUNT_POSITIVE', count(*)
FROM ({NON_POSITIVE_PAYMENTS_SQL}) x HAVING count(*) > 0
UNION ALL SELECT 'silver.usage_events', 'EVENT_COUNT_NON_NEGATIVE', count(*)
FROM ({NEGATIVE_EVENT_COUNTS_SQL}) x HAVING count(*) > 0
"""

PAYLOAD_KEY_COUNTS_SQL = f"""
SELECT 'PK_UNIQUENESS' AS rule_name, customer_id AS record_key, count(*) AS flagged
FROM ({DUPLICATE_CUSTOMERS_SQL}) x GROUP BY 2
UNION ALL SELECT 'FK_CUSTOMER_EXISTS', user_id, count(*) FROM ({USERS_WITHOUT_CUSTOMER_SQL}) x GROUP BY 2
UNION ALL SELECT 'AMOUNT_POSITIVE', subscription_id, count(*) FROM ({NEGATIVE_SUBSCRIPTION_AMOUNTS_SQL}) x GROUP BY 2
UNION ALL SELECT 'PAYMENT_AMOUNT_POSITIVE', payment_id, count(*) FROM ({NON_POSITIVE_PAYMENTS_SQL}) x GROUP BY 2
UNION ALL SELECT 'EVENT_COUNT_NON_NEGATIVE', event_id, count(*) FROM ({NEGATIVE_EVENT_COUNTS_SQL}) x GROUP BY 2
"""


def _payload_sql(feed: str) -> str:
    cols = [f.name for f in SILVER_SCHEMAS[feed].fields]
    return "to_json({" + ", ".join(f"'{c}': CAST({c} AS VARCHAR)" for c in cols) + "})"


AUDIT_RECORDS_SQL = f"""
SELECT 'silver.customers' AS table_name, 'PK_UNIQUENESS' AS rule_name, 'Duplicate customer_id found' AS rejected_reason,
       {_payload_sql('customers')} AS row_data FROM ({DUPLICATE_CUSTOMERS_SQL}) x
UNION ALL SELECT 'silver.users', 'FK_CUSTOMER_EXISTS', 'Invalid customer_id', {_payload_sql('users')}
FROM ({USERS_WITHOUT_CUSTOMER_SQL}) x
UNION ALL SELECT 'silver.subscriptions', 'AMOUNT_POSITIVE', 'monthly_amount is negative', {_payload_sql('subscriptions')}
FROM ({NEGATIVE_SUBSCRIPTION_AMOUNTS_SQL}) x
UNION ALL SELECT 'silver.payments', 'PAYMENT_AMOUNT_POSITIVE', 'payment_amount is zero or negative',
       {_payload_sql('payments')} FROM ({NON_POSITIVE_PAYMENTS_SQL}) x
UNION ALL SELECT 'silver.usage_events', 'EVENT_COUNT_NON_NEGATIVE', 'event_count is negative', {_payload_sql('usage_events')}
FROM ({NEGATIVE_EVENT_COUNTS_SQL}) x
"""
