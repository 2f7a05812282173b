"""What customers' users do, in which order, in the month before the customer leaves."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.functions import sql_text as q
from ledgerline.operators.lookup import user_customers
from ledgerline.operators.movement import customer_month_flags
from ledgerline.operators.spread import by_key
from ledgerline.plans.gold import engaged_events
from ledgerline.plans.lifecycle import PRESENT_MONTH_SQL
from ledgerline.plans.revenue import CUSTOMER_MONTHS_SQL


def active_types(subscriptions: DataFrame, events: DataFrame, users: DataFrame, present: dt.date | None) -> DataFrame:
    """(customer_id, month, is_churned, event_type, days, first, last) for customer-months before the present one.

    `days` has a bit for each day of the month with such activity, `first` and `last` are the outermost of them. Activity is
    reduced to one row for each user, month and type before users are mapped to customers. A customer's month stays in one task
    from there on.
    """
    active = engaged_events(events).where("user_id is not null and event_type is not null").select(
        "user_id", F.trunc("event_date", "month").alias("month"), "event_type", F.dayofmonth("event_date").alias("day"))
    per_user = by_key(active, "user_id", "month", "event_type").groupBy("user_id", "month", "event_type").agg(
        F.bit_or(F.expr("shiftleft(1L, day)")).alias("days"), F.min("day").alias("first"), F.max("day").alias("last"))
    owned = by_key(per_user, "user_id").join(user_customers(users), "user_id")
    per_customer = by_key(owned, "customer_id", "month").groupBy("customer_id", "month", "event_type").agg(
        F.bit_or("days").alias("days"), F.min("first").alias("first"), F.max("last").alias("last"))
    months = customer_month_flags(subscriptions).where(F.col("month") < F.lit(present)).select("customer_id", "month", "is_churned")
    return per_customer.join(by_key(months, "customer_id", "month"), ["customer_id", "month"])


def usage_paths_before_churn(subscriptions: DataFrame, events: DataFrame, users: DataFrame, present: dt.date | None, percent: int = 1) -> DataFrame:
    """(step_1, step_2, step_3, churned_months, kept_months, churned_share, kept_share) of common paths.

    A path is two or three event types on ever later days of a customer's month. Listed are those that at least `percent`
    in a hundred of the customers' last months hold. A type below that share can't be part of such a path, so only the others
    are put together: a path exists where a day of its middle type lies between the first day of the one before and the last
    day of the one after.
    """
    types = active_types(subscriptions, events, users, present)
    churned, kept = types.select("customer_id", "month", "is_churned").distinct().agg(
        F.count_if("is_churned"), F.count_if(~F.col("is_churned"))).first()
    common = F.col("churned_months") * 100 >= max(churned * percent, 1)

    often = types.groupBy("event_type").agg(F.count_if("is_churned").alias("churned_months")).where(common).select("event_type")
    held = types.join(often, "event_type").groupBy("customer_id", "month", "is_churned").agg(
        F.collect_list(F.struct("event_type", "days", "first", "last")).alias("types"))
    ends = held.select("is_churned", "types", F.explode("types").alias("a")).select("is_churned", "types", "a", F.explode("types").alias("c")).where("a.first < c.last")
    between = F.expr("filter(types, b -> b.days & (shiftleft(1L, c.last) - shiftleft(2L, a.first)) != 0)")
    middle = F.explode(F.concat(F.array(F.lit(None).cast("string")), between["event_type"]))
    paths = ends.select("is_churned", F.col("a.event_type").alias("a"), middle.alias("b"), F.col("c.event_type").alias("c"))
    found = paths.groupBy("a", "b", "c").agg(F.count_if("is_churned").alias("churned_months"), F.count_if(~F.col("is_churned")).alias("kept_months"))
    return found.where(common).select(
        F.col("a").alias("step_1"), F.coalesce("b", "c").alias("step_2"), F.when(F.col("b").isNotNull(), F.col("c")).alias("step_3"),
        "churned_months", "kept_months",
        (F.col("churned_months") / F.lit(churned)).alias("churned_share"), F.try_divide("kept_months", F.lit(kept)).alias("kept_share"))


# Every pair and triple of active days in order.
USAGE_PATHS_BEFORE_CHURN_SQL = f"""
WITH d AS (SELECT DISTINCT u.customer_id, {q.month_of('e.event_date')} AS month, e.event_type AS t, e.event_date AS day
           FROM ({q.activity()}) e JOIN ({q.silver('users')}) u ON u.user_id = e.user_id WHERE u.customer_id IS NOT NULL AND e.event_type IS NOT NULL),
m AS (SELECT customer_id, month, is_churned FROM ({CUSTOMER_MONTHS_SQL}) x
      WHERE month < ({PRESENT_MONTH_SQL}) AND (customer_id, month) IN (SELECT (customer_id, month) FROM d)),
n AS (SELECT count(*) FILTER (WHERE is_churned) AS churned, count(*) FILTER (WHERE NOT is_churned) AS kept FROM m),
p AS (SELECT customer_id, month, a.t AS step_1, b.t AS step_2, NULL AS step_3 FROM d a JOIN d b USING (customer_id, month) WHERE a.day < b.day
      UNION
      SELECT customer_id, month, a.t, b.t, c.t FROM d a JOIN d b USING (customer_id, month) JOIN d c USING (customer_id, month) WHERE a.day < b.day AND b.day < c.day),
f AS (SELECT step_1, step_2, step_3, count(*) FILTER (WHERE is_churned) AS churned_months, count(*) FILTER (WHERE NOT is_churned) AS kept_months
      FROM p JOIN m USING (customer_id, month) GROUP BY 1, 2, 3)
SELECT f.*, churned_months / churned AS churned_share, CASE WHEN kept > 0 THEN kept_months / kept END AS kept_share
FROM f, n WHERE churned_months > 0 AND churned_months * 100 >= churned
"""
