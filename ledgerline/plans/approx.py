"""Approximate engagement metrics for very large event logs."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.functions import sql_text as q
from ledgerline.operators.sketches import daily_and_monthly_distinct
from ledgerline.plans.engagement import activity


def approx_dau_mau_monthly(events: DataFrame, lg_k: int = 14) -> DataFrame:
    """DAU/MAU from per-day distinct-count sketches: one pass, one small shuffle keyed by day."""
    est = daily_and_monthly_distinct(activity(events), "event_date", "user_id", lg_k)
    return est.select(
        "month",
        F.col("dau").cast("double").alias("dau"),
        F.col("mau").cast("bigint").alias("mau"),
        F.try_divide(F.col("dau"), F.col("mau")).cast("double").alias("dau_mau_ratio"),
    )


def approx_event_count_quantiles(events: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Median, 90th and 99th percentile of positive counts per event type.

    The rank error of each returned value is at most n / accuracy, and every
    returned value is one of the observed counts.
    """
    act = activity(events)
    q = F.percentile_approx("event_count", [0.5, 0.9, 0.99], accuracy)
    return act.groupBy("event_type").agg(F.count(F.lit(1)).alias("n"), q.alias("_q")).select(
        "event_type", "n",
        F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"), F.col("_q")[2].alias("p99"),
    )


def approx_heavy_users(events: DataFrame, share: float = 0.01, tracked: int = 2000) -> DataFrame:
    """Users with at least `share` of all activity rows, from a summary of bounded size.

    Spark's frequent-items summary that tracks `tracked` users errs by at most
    3.5 * N / tracked rows, so with tracked >= 14 / share keeping users whose
    estimate reaches 0.75 * share * N returns every user at `share` or above and
    none below half of it.
    """
    most = int(2 / share)
    found = activity(events).agg(
        F.count(F.lit(1)).alias("total"),
        F.expr(f"approx_top_k(user_id, {most}, {tracked}) FILTER (WHERE user_id IS NOT NULL)").alias("top"))
    return found.select("total", F.inline("top")).where(F.col("count") >= F.lit(0.75 * share) * F.col("total")).select(
        F.col("item").alias("user_id"), F.col("count").alias("est_rows"))


def month_summaries(events: DataFrame, lg_k: int = 16) -> DataFrame:
    """(month, users): a theta sketch of each month's active users, at most about 1 MB.

    Summaries of parts of a month merge, so late rows only need a summary of their own.
    """
    known = activity(events).where(F.col("user_id").isNotNull())
    return known.groupBy(F.trunc("event_date", "month").alias("month")).agg(F.theta_sketch_agg("user_id", lg_k).alias("users"))


def approx_user_retention_monthly(summaries: DataFrame, lg_k: int = 16) -> DataFrame:
    """(month, kept_users, returned_users, new_users, lost_users) from the summaries of any number of months, in any order.

    Counts are those of set operations on the sketches: exact up to 2^lg_k users, beyond that with a standard error of about
    2^(-lg_k / 2) of all users seen so far, 0.4% as set. The window runs over one row for each month.
    """
    months = summaries.groupBy("month").agg(F.theta_union_agg("users", lg_k).alias("users"))
    in_time = Window.orderBy("month")
    before = in_time.rowsBetween(Window.unboundedPreceding, -1)
    last = F.when(F.lag("month").over(in_time) == F.add_months("month", -1), F.lag("users").over(in_time))
    sets = months.select("month", "users", last.alias("last"), F.theta_union_agg("users", lg_k).over(before).alias("past"))
    size = lambda sketch: F.coalesce(F.theta_sketch_estimate(sketch), F.lit(0)).cast("bigint")
    seen = F.theta_intersection("users", "past")
    return sets.select(
        "month",
        size(F.theta_intersection("users", "last")).alias("kept_users"),
        size(F.when(F.col("last").isNull(), seen).otherwise(F.theta_difference(seen, "last"))).alias("returned_users"),
        size(F.when(F.col("past").isNull(), F.col("users")).otherwise(F.theta_difference("users", "past"))).alias("new_users"),
        size(F.theta_difference("last", "users")).alias("lost_users"),
    )


# Exact counts.
USER_RETENTION_MONTHLY_SQL = f"""
WITH a AS (SELECT DISTINCT {q.month_of('event_date')} AS month, user_id FROM ({q.activity()}) e WHERE user_id IS NOT NULL),
f AS (SELECT *, EXISTS (SELECT 1 FROM a b WHERE b.user_id = a.user_id AND b.month = a.month - INTERVAL 1 MONTH) AS last,
        EXISTS (SELECT 1 FROM a b WHERE b.user_id = a.user_id AND b.month < a.month) AS past,
        EXISTS (SELECT 1 FROM a b WHERE b.user_id = a.user_id AND b.month = a.month + INTERVAL 1 MONTH) AS next FROM a)
SELECT month, count(*) FILTER (WHERE last) AS kept_users, count(*) FILTER (WHERE past AND NOT last) AS returned_users, count(*) FILTER (WHERE NOT past) AS new_users,
  (SELECT count(*) FROM f g WHERE g.month = f.month - INTERVAL 1 MONTH AND NOT g.next) AS lost_users FROM f GROUP BY month
"""
