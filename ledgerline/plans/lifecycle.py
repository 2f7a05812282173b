"""How customers come, pay and stay: onboarding, settlement of what was billed, and survival."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.functions import sql_text as q
from ledgerline.operators.lookup import user_customers
from ledgerline.operators.movement import customer_monthly_mrr
from ledgerline.plans.engagement import CUSTOMER_ACTIVE_SPELLS_SQL, customer_active_spells
from ledgerline.plans.gold import engaged_events

STAGES = ("with_users", "activated", "subscribed", "paid")


def collected_payments(payments: DataFrame) -> DataFrame:
    """Payments that brought in money: dated, succeeded and above zero."""
    return payments.where((F.col("payment_date").isNotNull()) & (F.col("payment_amount") > 0) & (F.lower("payment_status") == "succeeded"))


def onboarding_funnel_monthly(customers: DataFrame, users: DataFrame, subscriptions: DataFrame, payments: DataFrame, events: DataFrame) -> DataFrame:
    """(signup_month, signed_up, with_users, activated, subscribed, paid): customers who ever reached each stage.

    Each table gives one flag to the customers it names; all flags are merged in one aggregation, so a large account costs one
    row a task. Stages count by themselves, in whatever order a customer reached them.
    """
    active = engaged_events(events).where("user_id is not null").select("user_id").distinct()
    named = {"with_users": users, "activated": user_customers(users).join(active, "user_id", "left_semi"), "subscribed": subscriptions, "paid": collected_payments(payments)}
    rows = customers.select("customer_id", "signup_date", F.lit("signed_up").alias("stage"))
    for stage, table in named.items():
        rows = rows.unionByName(table.select("customer_id", F.lit(None).cast("date").alias("signup_date"), F.lit(stage).alias("stage")))
    reached = rows.where("customer_id is not null").groupBy("customer_id").agg(
        F.trunc(F.min("signup_date"), "month").alias("signup_month"), *[F.bool_or(F.col("stage") == s).alias(s) for s in ("signed_up", *STAGES)])
    return reached.where("signed_up").groupBy("signup_month").agg(F.count("*").alias("signed_up"), *[F.count_if(F.col(s)).alias(s) for s in STAGES])


def payment_allocation_monthly(subscriptions: DataFrame, payments: DataFrame, present: dt.date | None) -> DataFrame:
    """(billed_month, paid_month, age_months, amount): which month's money settled which month's bill, summed over customers.

    A customer's bills up to the `present` month, laid end to end in order of time, cover a stretch of money; so do the
    customer's payments. Where two stretches overlap, that money settles that bill. Open amounts have no paid month, money
    left over no billed month. Each customer has at most one row for each month and kind, whatever the number of payments.
    """
    billed = customer_monthly_mrr(subscriptions).where((F.col("mrr") > 0) & (F.col("month") <= F.lit(present)))
    paid = collected_payments(payments).where("customer_id is not null").groupBy("customer_id", F.trunc("payment_date", "month").alias("month")).agg(F.sum("payment_amount").alias("amount"))
    none = F.lit(None).cast("date")
    so_far = F.sum("amount").over(Window.partitionBy("customer_id", "kind").orderBy("month"))
    edges = billed.select("customer_id", "month", F.col("mrr").cast("decimal(28,2)").alias("amount"), F.lit("billed").alias("kind")).unionByName(
        paid.select("customer_id", "month", F.col("amount").cast("decimal(28,2)"), F.lit("paid").alias("kind")))
    edges = edges.select("customer_id", so_far.cast("decimal(28,2)").alias("edge"), F.when(F.col("kind") == "billed", F.col("month")).otherwise(none).alias("billed_month"),
                         F.when(F.col("kind") == "paid", F.col("month")).otherwise(none).alias("paid_month"))
    # Between two neighbouring edges lies money of one bill and one month of payments: those that end next.
    along = Window.partitionBy("customer_id").orderBy("edge", "billed_month", "paid_month")
    ahead = along.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    shares = edges.select(
        (F.col("edge") - F.coalesce(F.lag("edge").over(along), F.lit(0))).alias("amount"),
        *[F.first(c, ignorenulls=True).over(ahead).alias(c) for c in ("billed_month", "paid_month")])
    age = F.months_between(F.coalesce("paid_month", F.lit(present)), "billed_month").cast("int")
    return shares.where("amount > 0").groupBy("billed_month", "paid_month").agg(F.sum("amount").cast("decimal(28,2)").alias("amount")).select(
        "billed_month", "paid_month", age.alias("age_months"), "amount")


def customer_survival_curve(subscriptions: DataFrame, present: dt.date | None) -> DataFrame:
    """(months_active, at_risk, churned, censored, survival) of customers' first spells, by the product-limit estimate.

    Who is still there in the `present` month is only known to have stayed that long: such customers count as at risk up to
    then and never as churned.
    """
    first = customer_active_spells(subscriptions).groupBy("customer_id").agg(F.min(F.struct("spell_start", "spell_end")).alias("s")).select("s.*")
    length = F.months_between(F.least("spell_end", F.lit(present)), "spell_start").cast("int") + 1
    counts = first.where(F.col("spell_start") <= F.lit(present)).groupBy(length.alias("months_active")).agg(
        F.count_if(F.col("spell_end") < F.lit(present)).alias("churned"), F.count_if(F.col("spell_end") >= F.lit(present)).alias("censored"))
    # From here on there is one row for each length in months.
    every = counts.agg(F.max("months_active").alias("most")).where("most is not null").select(F.explode(F.sequence(F.lit(1), "most")).alias("months_active"))
    rows = every.join(counts, "months_active", "left").fillna(0)
    rest = Window.orderBy("months_active").rowsBetween(Window.currentRow, Window.unboundedFollowing)
    so_far = Window.orderBy("months_active").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    rows = rows.withColumn("at_risk", F.sum(F.col("churned") + F.col("censored")).over(rest))
    stayed = F.collect_list(1 - F.col("churned") / F.col("at_risk")).over(so_far)
    return rows.select("months_active", "at_risk", "churned", "censored", F.aggregate(stayed, F.lit(1.0), lambda a, b: a * b).alias("survival"))


PRESENT_MONTH_SQL = f"SELECT max({q.month_of('start_date')}) AS present FROM ({q.silver('subscriptions')}) s WHERE start_date <= current_date"

_COLLECTED = f"SELECT * FROM ({q.silver('payments')}) p WHERE payment_date IS NOT NULL AND payment_amount > 0 AND lower(payment_status) = 'succeeded'"

ONBOARDING_FUNNEL_MONTHLY_SQL = f"""
WITH c AS (SELECT customer_id, {q.month_of('min(signup_date)')} AS signup_month FROM ({q.silver('customers')}) s WHERE customer_id IS NOT NULL GROUP BY 1)
SELECT signup_month, count(*) AS signed_up,
  count(*) FILTER (customer_id IN (SELECT customer_id FROM ({q.silver('users')}) u WHERE customer_id IS NOT NULL)) AS with_users,
  count(*) FILTER (customer_id IN (SELECT u.customer_id FROM ({q.silver('users')}) u JOIN ({q.activity()}) a ON a.user_id = u.user_id WHERE u.customer_id IS NOT NULL)) AS activated,
  count(*) FILTER (customer_id IN (SELECT customer_id FROM ({q.silver('subscriptions')}) s WHERE customer_id IS NOT NULL)) AS subscribed,
  count(*) FILTER (customer_id IN (SELECT customer_id FROM ({_COLLECTED}) p WHERE customer_id IS NOT NULL)) AS paid
FROM c GROUP BY signup_month
"""

# Every bill against every month of money of the same customer: the overlap of their stretches, and what no stretch covers.
PAYMENT_ALLOCATION_MONTHLY_SQL = f"""
WITH now AS ({PRESENT_MONTH_SQL}),
c AS (SELECT customer_id, month, sum(monthly_amount) AS amount FROM ({q.expanded_subscriptions()}) x
      WHERE is_active AND customer_id IS NOT NULL AND month <= (SELECT present FROM now) GROUP BY 1, 2 HAVING sum(monthly_amount) > 0),
p AS (SELECT customer_id, {q.month_of('payment_date')} AS month, sum(payment_amount) AS amount FROM ({_COLLECTED}) p WHERE customer_id IS NOT NULL GROUP BY 1, 2),
b AS (SELECT *, sum(amount) OVER (PARTITION BY customer_id ORDER BY month) AS hi FROM c),
m AS (SELECT *, sum(amount) OVER (PARTITION BY customer_id ORDER BY month) AS hi FROM p),
both_sides AS (SELECT b.month AS billed_month, m.month AS paid_month, least(b.hi, m.hi) - greatest(b.hi - b.amount, m.hi - m.amount) AS amount FROM b JOIN m USING (customer_id)),
owed AS (SELECT b.month AS billed_month, NULL::DATE AS paid_month, least(b.amount, b.hi - coalesce(t.total, 0)) AS amount
         FROM b LEFT JOIN (SELECT customer_id, sum(amount) AS total FROM p GROUP BY 1) t USING (customer_id)),
over_paid AS (SELECT NULL::DATE AS billed_month, m.month AS paid_month, least(m.amount, m.hi - coalesce(t.total, 0)) AS amount
         FROM m LEFT JOIN (SELECT customer_id, sum(amount) AS total FROM c GROUP BY 1) t USING (customer_id)),
shares AS (SELECT * FROM both_sides UNION ALL SELECT * FROM owed UNION ALL SELECT * FROM over_paid)
SELECT billed_month, paid_month, CAST(datediff('month', billed_month, coalesce(paid_month, (SELECT present FROM now))) AS INTEGER) AS age_months, CAST(sum(amount) AS DECIMAL(28,2)) AS amount
FROM shares WHERE amount > 0 GROUP BY billed_month, paid_month
"""

CUSTOMER_SURVIVAL_CURVE_SQL = f"""
WITH now AS ({PRESENT_MONTH_SQL}),
f AS (SELECT customer_id, min(spell_start) AS s, arg_min(spell_end, spell_start) AS e FROM ({CUSTOMER_ACTIVE_SPELLS_SQL}) x GROUP BY 1),
l AS (SELECT datediff('month', s, least(e, present)) + 1 AS n, e < present AS gone FROM f, now WHERE s <= present),
r AS (SELECT CAST(m AS INTEGER) AS months_active, (SELECT count(*) FROM l WHERE n >= m) AS at_risk,
      (SELECT count(*) FROM l WHERE n = m AND gone) AS churned, (SELECT count(*) FROM l WHERE n = m AND NOT gone) AS censored
      FROM (SELECT unnest(range(1, (SELECT max(n) FROM l) + 1)) AS m) x)
SELECT *, product(1 - churned / at_risk) OVER (ORDER BY months_active) AS survival FROM r
"""
