"""Report tables behind the dashboard: KPI snapshot, labels, trend series and reconciliations.

Reports read the small gold marts (one row per month).  The snapshot keeps the
last three rows with an ordered limit, which Spark runs as a distributed top-k,
so no step gathers a mart into one task unsorted.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.functions import sql_text as q
from ledgerline.functions.time import month_label
from ledgerline.plans.gold import ACTIVE_CUSTOMERS_MONTHLY_SQL, DASHBOARD_MONTHLY_SQL, DAU_MAU_MONTHLY_SQL, MRR_MONTHLY_SQL


def first_months(mart: DataFrame, n: int = 5) -> DataFrame:
    """The n earliest rows of a monthly mart with row_number 1 for the earliest."""
    head = mart.orderBy("month").limit(n)
    w = Window.orderBy("month")
    return head.select(F.row_number().over(w).cast("int").alias("row_number"), *mart.columns)


def kpi_snapshot(dashboard: DataFrame, trailing: int = 3) -> DataFrame:
    """Latest month's MRR, active customers and DAU/MAU, with the mean churn of the last rows.

    No row when the dashboard is empty.
    """
    last = dashboard.orderBy(F.col("month").desc()).limit(trailing)
    return last.agg(
        F.max("month").alias("month"),
        F.max_by("mrr", "month").alias("mrr"),
        F.max_by("active_customers", "month").alias("active_customers"),
        F.max_by("dau_mau_ratio", "month").alias("dau_mau_ratio"),
        F.avg("churn_rate").alias("avg_churn_3m"),
    ).where(F.col("month").isNotNull())


def _two_places(value):
    """Text with exactly two decimals, after rounding half to even; no thousands separators."""
    return F.bround(value, 2).cast("decimal(38,2)").cast("string")


def _percent(c: str):
    """The rate in percent. format_number rounds the exact value of a double, where bround takes its printed form."""
    return F.when(F.col(c).isNotNull(), F.concat(F.call_function("format_number", F.col(c) * 100, F.lit("0.00")), F.lit("%")))


def kpi_labels(snapshot: DataFrame) -> DataFrame:
    """Display text: MRR in millions of rupees, customers with separators, rates in percent.

    Values round half to even on their exact value before formatting.
    """
    millions = F.col("mrr") / F.lit(1_000_000)
    return snapshot.select(
        F.when(F.col("mrr").isNotNull(), F.concat(F.lit("₹"), _two_places(millions), F.lit("M")))
        .alias("mrr_label"),
        F.when(F.col("active_customers").isNotNull(), F.format_number(F.col("active_customers"), 0))
        .alias("customers_label"),
        _percent("avg_churn_3m").alias("churn_label"),
        _percent("dau_mau_ratio").alias("dau_mau_label"),
    )


def trend_series(dashboard: DataFrame) -> DataFrame:
    return dashboard.orderBy("month").select(
        month_label("month").alias("month_label"), "mrr", "active_customers", "churn_rate", "dau_mau_ratio")


def reconcile_mrr(subscriptions: DataFrame, mrr: DataFrame) -> DataFrame:
    """Total active silver amount against total gold MRR; they differ when subscriptions span months."""
    silver_total = subscriptions.where(F.col("is_active")).agg(
        F.coalesce(F.sum("monthly_amount"), F.lit(0)).cast("decimal(38,2)").alias("silver_value"))
    gold_total = mrr.agg(F.coalesce(F.sum("mrr"), F.lit(0)).cast("decimal(38,2)").alias("gold_value"))
    return _check("reconcile_mrr", silver_total, gold_total, F.col("silver_value") == F.col("gold_value"))


def reconcile_active_customers(subscriptions: DataFrame, active_customers: DataFrame) -> DataFrame:
    seen = subscriptions.agg(F.count_distinct("customer_id").alias("silver_value"))
    peak = active_customers.agg(F.coalesce(F.max("active_customers"), F.lit(0)).cast("bigint").alias("gold_value"))
    return _check("reconcile_active_customers", seen, peak, F.col("gold_value") <= F.col("silver_value"))


def reconcile_engagement(events: DataFrame, dau_mau: DataFrame) -> DataFrame:
    seen = events.agg(F.count_distinct("user_id").alias("silver_value"))
    peak = dau_mau.agg(F.coalesce(F.max("mau"), F.lit(0)).cast("bigint").alias("gold_value"))
    return _check("reconcile_engagement", seen, peak, F.col("gold_value") <= F.col("silver_value"))


def _check(name: str, silver_side: DataFrame, gold_side: DataFrame, passed) -> DataFrame:
    # Both sides are single-row global aggregates; the join pairs those two rows.
    key = F.lit(1).alias("_one")
    joined = silver_side.select(key, "*").join(gold_side.select(key, "*"), "_one")
    return joined.select(F.lit(name).alias("check_name"), "silver_value", "gold_value", passed.alias("passed"))


# Results stated as SQL over the raw tables, for checking with an independent engine.

FIRST_MONTHS_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY month) AS INTEGER) AS row_number, month, mrr, active_subscriptions
FROM ({MRR_MONTHLY_SQL}) m ORDER BY month LIMIT 5
"""

KPI_SNAPSHOT_SQL = f"""
WITH d AS ({DASHBOARD_MONTHLY_SQL}), last3 AS (SELECT * FROM d ORDER BY month DESC LIMIT 3)
SELECT l.month, l.mrr, l.active_customers, l.dau_mau_ratio, (SELECT avg(churn_rate) FROM last3) AS avg_churn_3m
FROM (SELECT * FROM d ORDER BY month DESC LIMIT 1) l
"""

TREND_SERIES_SQL = f"""
SELECT strftime(month, '%Y-%m') AS month_label, mrr, active_customers, churn_rate, dau_mau_ratio
FROM ({DASHBOARD_MONTHLY_SQL}) d
"""

RECONCILE_MRR_SQL = f"""
SELECT 'reconcile_mrr' AS check_name, s.v AS silver_value, g.v AS gold_value, s.v = g.v AS passed FROM
 (SELECT CAST(coalesce(sum(monthly_amount), 0) AS DECIMAL(38,2)) AS v FROM ({q.silver('subscriptions')}) x
  WHERE is_active) s,
 (SELECT CAST(coalesce(sum(mrr), 0) AS DECIMAL(38,2)) AS v FROM ({MRR_MONTHLY_SQL}) m) g
"""

RECONCILE_ACTIVE_CUSTOMERS_SQL = f"""
SELECT 'reconcile_active_customers' AS check_name, s.v AS silver_value, g.v AS gold_value, g.v <= s.v AS passed FROM
 (SELECT count(DISTINCT customer_id) AS v FROM ({q.bronze('subscriptions')}) x) s,
 (SELECT CAST(coalesce(max(active_customers), 0) AS BIGINT) AS v FROM ({ACTIVE_CUSTOMERS_MONTHLY_SQL}) a) g
"""

RECONCILE_ENGAGEMENT_SQL = f"""
SELECT 'reconcile_engagement' AS check_name, s.v AS silver_value, g.v AS gold_value, g.v <= s.v AS passed FROM
 (SELECT count(DISTINCT user_id) AS v FROM ({q.bronze('usage_events')}) x) s,
 (SELECT CAST(coalesce(max(mau), 0) AS BIGINT) AS v FROM ({DAU_MAU_MONTHLY_SQL}) d) g
"""
