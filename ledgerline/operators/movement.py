"""Customer movement: which months a customer is active, first seen and last seen before a gap.

The expanded subscription rows are first reduced to distinct
(customer_id, month) pairs.  That shuffle combines map-side, so a customer
holding a large share of all subscriptions still sends at most one row per
month from each task.  The lag/lead window then partitions by customer over at
most one row per calendar month, which keeps every window partition small.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.operators.months import expand_months


def customer_month_flags(subscriptions: DataFrame, keep_null_customers: bool = False) -> DataFrame:
    """(customer_id, month, is_new, is_churned) for each distinct customer-month of activity.

    is_new marks the customer's earliest month; is_churned marks a month not
    followed by the next calendar month.  With `keep_null_customers`, months
    whose rows carry a NULL customer keep one NULL-customer row, so month
    spines derived from this frame include them.
    """
    pairs = expand_months(subscriptions.select("customer_id", "start_date", "end_date")).select("customer_id", "month")
    if not keep_null_customers:
        pairs = pairs.where(F.col("customer_id").isNotNull())
    return flag_months(pairs)


def flag_months(pairs: DataFrame) -> DataFrame:
    """(customer_id, month, is_new, is_churned) from (customer_id, month) rows; repeats are harmless."""
    pairs = pairs.distinct()
    w = Window.partitionBy("customer_id").orderBy("month")
    return pairs.select(
        "customer_id",
        "month",
        F.lag("month").over(w).isNull().alias("is_new"),
        (~F.coalesce(F.lead("month").over(w) == F.add_months("month", 1), F.lit(False))).alias("is_churned"),
    )


def monthly_customer_counts(flags: DataFrame) -> DataFrame:
    """(month, active_customers, new_customers, churned_customers) from customer-month flags.

    NULL customers count nowhere but keep their month in the result.
    """
    known = F.col("customer_id").isNotNull()
    return flags.groupBy("month").agg(
        F.count("customer_id").alias("active_customers"),
        F.count(F.when(known & F.col("is_new"), F.lit(1))).alias("new_customers"),
        F.count(F.when(known & F.col("is_churned"), F.lit(1))).alias("churned_customers"),
    )


def customer_monthly_mrr(subscriptions: DataFrame) -> DataFrame:
    """c(K, M): each customer's summed amount over active expanded rows per month.

    Customers are present in a month with at least one active row, even when
    all their amounts are NULL (then c is 0).  NULL customers are left out.
    """
    active = subscriptions.where(F.col("is_active") & F.col("customer_id").isNotNull())
    expanded = expand_months(active.select("customer_id", "start_date", "end_date", "monthly_amount"))
    return expanded.groupBy("customer_id", "month").agg(
        F.coalesce(F.sum("monthly_amount"), F.lit(0)).cast("decimal(28,2)").alias("mrr")
    )
