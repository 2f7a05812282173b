"""Gold marts: monthly recurring revenue, customer movement and engagement.

All marts hold one row per observed month (gaps are not filled) and are tiny,
so the dashboard joins them with broadcast hints: their size is bounded by the
number of calendar months, not by the data.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.functions import sql_text as q
from ledgerline.operators.months import expand_months
from ledgerline.operators.movement import customer_month_flags, monthly_customer_counts
from ledgerline.operators.spread import by_key


def active_subscriptions(subscriptions: DataFrame) -> DataFrame:
    """Subscription rows whose status is active; revenue counts only these."""
    return subscriptions.where(F.col("is_active"))


def engaged_events(events: DataFrame) -> DataFrame:
    """Usage rows that count as activity: a positive count on a known day."""
    return events.where((F.col("event_count") > 0) & F.col("event_date").isNotNull())


def mrr_monthly(subscriptions: DataFrame) -> DataFrame:
    """(month, mrr, active_subscriptions) over active subscriptions expanded to months.

    A repeated row adds its amount again; the subscription count is distinct.
    Spark plans the distinct count as a two-level aggregation keyed first by
    (month, subscription_id), so no single month lands in one task unaggregated.
    """
    active = active_subscriptions(subscriptions).select("subscription_id", "start_date", "end_date", "monthly_amount")
    return (
        expand_months(active)
        .groupBy("month")
        .agg(
            F.coalesce(F.sum("monthly_amount"), F.lit(0)).cast("decimal(28,2)").alias("mrr"),
            F.count_distinct("subscription_id").alias("active_subscriptions"),
        )
    )


def active_customers_monthly(subscriptions: DataFrame) -> DataFrame:
    """(month, active_customers, new_customers, churned_customers) over all statuses."""
    flags = customer_month_flags(subscriptions, keep_null_customers=True)
    return monthly_customer_counts(flags).select(
        "month", "active_customers", "new_customers", "churned_customers"
    )


def churn_from_active(active_customers: DataFrame) -> DataFrame:
    """Churn mart from the active-customers mart: both cover the same months."""
    return active_customers.select(
        "month",
        "active_customers",
        "churned_customers",
        F.try_divide(F.col("churned_customers"), F.col("active_customers")).cast("double").alias("churn_rate"),
    )


def customer_churn_monthly(subscriptions: DataFrame) -> DataFrame:
    """(month, active_customers, churned_customers, churn_rate); churn is booked in the last active month."""
    return churn_from_active(active_customers_monthly(subscriptions))


def daily_active_users(events: DataFrame) -> DataFrame:
    """(event_date, dau): distinct users per day over activity rows (positive count, known date)."""
    return _user_days(events).groupBy("event_date").agg(F.count("user_id").alias("dau"))


def _user_days(events: DataFrame) -> DataFrame:
    return engaged_events(events).select("event_date", "user_id").distinct()


def dau_mau_monthly(events: DataFrame) -> DataFrame:
    """(month, dau, mau, dau_mau_ratio) in one scan and one shuffle keyed by (month, user).

    Each (month, user) keeps a 31-bit mask of its active days; a service user
    with a large share of all rows is spread by month.  Per month, MAU counts the non-NULL users;
    the sum of their masks' bit counts is the sum of the daily distinct-user
    counts, and the bit count of all masks OR-ed together (NULL users
    included) is the number of days with activity, the divisor of average DAU.
    """
    return dau_mau_from_user_days(engaged_events(events).select("event_date", "user_id"))


def user_month_masks(user_days: DataFrame) -> DataFrame:
    """(month, user_id, days): each user's active days of a month as bits 0-30 of a long, NULL users included.

    OR-ing masks is idempotent and order-free, so masks from separate batches
    or repeated rows merge into the same result.
    """
    day_bit = F.expr("shiftleft(CAST(1 AS BIGINT), dayofmonth(event_date) - 1)")
    days = user_days.select(F.trunc("event_date", "month").alias("month"), "user_id", day_bit.alias("day"))
    return by_key(days, "month", "user_id").groupBy("month", "user_id").agg(F.bit_or("day").alias("days"))


def dau_mau_from_masks(masks: DataFrame) -> DataFrame:
    """DAU/MAU mart from (month, user_id, days) masks; several masks per user and month are merged."""
    return _dau_mau(masks.groupBy("month", "user_id").agg(F.bit_or("days").alias("days")))


def _dau_mau(per_user: DataFrame) -> DataFrame:
    """DAU/MAU mart from one mask for each month and user."""
    known = F.col("user_id").isNotNull()
    monthly = per_user.groupBy("month").agg(
        F.count("user_id").alias("mau"),
        F.sum(F.when(known, F.bit_count("days"))).alias("user_days"),
        F.bit_count(F.bit_or("days")).alias("active_days"),
    )
    dau = (F.coalesce(F.col("user_days"), F.lit(0)) / F.col("active_days")).cast("double")
    return monthly.select(
        "month",
        dau.alias("dau"),
        "mau",
        F.try_divide(dau, F.col("mau")).cast("double").alias("dau_mau_ratio"),
    )


def dau_mau_from_user_days(user_days: DataFrame) -> DataFrame:
    """DAU/MAU mart from (event_date, user_id) activity rows, NULL users included; repeats are harmless."""
    return _dau_mau(user_month_masks(user_days))


def dashboard_monthly(
    mrr: DataFrame, active_customers: DataFrame, churn: DataFrame, dau_mau: DataFrame
) -> DataFrame:
    """One row per MRR month with the other marts' metrics, NULL where a mart lacks the month."""
    return (
        mrr.select("month", "mrr")
        .join(F.broadcast(active_customers.select("month", "active_customers")), "month", "left")
        .join(F.broadcast(churn.select("month", "churn_rate")), "month", "left")
        .join(F.broadcast(dau_mau.select("month", "dau_mau_ratio")), "month", "left")
        .select("month", "mrr", "active_customers", "churn_rate", "dau_mau_ratio")
    )


# Each mart stated as SQL over the raw tables, for checking with an independent engine.

MRR_MONTHLY_SQL = f"""
SELECT month, CAST(coalesce(sum(monthly_amount), 0) AS DECIMAL(28,2)) AS mrr,
       count(DISTINCT subscription_id) AS active_subscriptions
FROM ({q.expanded_subscriptions()}) x
WHERE is_active
GROUP BY month
"""

_CUSTOMER_MONTHS = f"SELECT DISTINCT customer_id, month FROM ({q.expanded_subscriptions()}) x"

ACTIVE_CUSTOMERS_MONTHLY_SQL = f"""
WITH cm AS ({_CUSTOMER_MONTHS}),
first_seen AS (SELECT customer_id, min(month) AS first_month FROM cm WHERE customer_id IS NOT NULL GROUP BY 1),
churned AS (
  SELECT a.month, a.customer_id FROM cm a
  WHERE a.customer_id IS NOT NULL AND NOT EXISTS (
    SELECT 1 FROM cm b WHERE b.customer_id = a.customer_id AND b.month = CAST(a.month + INTERVAL 1 MONTH AS DATE))
)
SELECT m.month,
       (SELECT count(DISTINCT customer_id) FROM cm WHERE cm.month = m.month) AS active_customers,
       (SELECT count(*) FROM first_seen f WHERE f.first_month = m.month) AS new_customers,
       (SELECT count(*) FROM churned c WHERE c.month = m.month) AS churned_customers
FROM (SELECT DISTINCT month FROM cm) m
"""

CUSTOMER_CHURN_MONTHLY_SQL = f"""
SELECT month, active_customers, churned_customers,
       CAST(churned_customers AS DOUBLE) / nullif(active_customers, 0) AS churn_rate
FROM ({ACTIVE_CUSTOMERS_MONTHLY_SQL}) a
"""

DAILY_ACTIVE_USERS_SQL = f"""
SELECT event_date, count(DISTINCT user_id) AS dau FROM ({q.activity()}) a GROUP BY event_date
"""

DAU_MAU_MONTHLY_SQL = f"""
WITH act AS ({q.activity()}),
daily AS (SELECT event_date, count(DISTINCT user_id) AS dau FROM act GROUP BY 1),
avg_dau AS (SELECT {q.month_of('event_date')} AS month, avg(dau) AS dau FROM daily GROUP BY 1),
mau AS (SELECT {q.month_of('event_date')} AS month, count(DISTINCT user_id) AS mau FROM act GROUP BY 1)
SELECT a.month, CAST(a.dau AS DOUBLE) AS dau, m.mau, CAST(a.dau AS DOUBLE) / nullif(m.mau, 0) AS dau_mau_ratio
FROM avg_dau a JOIN mau m ON a.month = m.month
"""

DASHBOARD_MONTHLY_SQL = f"""
SELECT m.month, m.mrr, a.active_customers, c.churn_rate, d.dau_mau_ratio
FROM ({MRR_MONTHLY_SQL}) m
LEFT JOIN ({ACTIVE_CUSTOMERS_MONTHLY_SQL}) a ON a.month = m.month
LEFT JOIN ({CUSTOMER_CHURN_MONTHLY_SQL}) c ON c.month = m.month
LEFT JOIN ({DAU_MAU_MONTHLY_SQL}) d ON d.month = m.month
"""
