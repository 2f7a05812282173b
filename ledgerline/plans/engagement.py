"""Usage analyses: activity per type, streaks, rolling actives and account-level engagement.

Activity rows are events with a positive count and a known date.  Account
level views first aggregate activity to (month, user) before mapping users to
accounts: that collapses a service user's millions of rows to one row per
month before any join, so the join key is no longer skewed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.functions import sql_text as q
from ledgerline.operators.lookup import user_customers
from ledgerline.plans.gold import engaged_events
from ledgerline.operators.movement import customer_month_flags, customer_monthly_mrr
from ledgerline.operators.rolling import trailing_distinct_counts
from ledgerline.operators.runs import consecutive_runs, day_index, month_index
from ledgerline.operators.spread import by_key


def activity(events: DataFrame) -> DataFrame:
    return engaged_events(events)


def active_days(events: DataFrame) -> DataFrame:
    """Distinct (user_id, event_date), the days of a user in one task, NULL users included.

    The days are made distinct before they meet by user, so a user with a large share of all rows brings a row for each day.
    """
    days = by_key(activity(events).select("user_id", "event_date"), "user_id", "event_date").distinct()
    return by_key(days, "user_id")


def event_type_monthly(events: DataFrame) -> DataFrame:
    act = activity(events)
    return act.groupBy(F.trunc("event_date", "month").alias("month"), "event_type").agg(
        F.count(F.lit(1)).alias("activity_rows"),
        F.sum("event_count").alias("total_count"),
        F.count_distinct("user_id").alias("users"),
    )


def user_activity_streaks(events: DataFrame) -> DataFrame:
    """Each user's longest run of consecutive active days, the earliest on ties."""
    days = active_days(events.where(F.col("user_id").isNotNull()))
    runs = consecutive_runs(days, "user_id", "event_date", day_index)
    best = runs.groupBy("user_id").agg(
        F.min(F.struct((-F.col("length")).alias("neg"), F.col("run_start"), F.col("run_end"))).alias("b")
    )
    return best.select(
        "user_id",
        (-F.col("b.neg")).cast("int").alias("longest_streak"),
        F.col("b.run_start").alias("streak_start"),
        F.col("b.run_end").alias("streak_end"),
    )


def rolling_active_users(events: DataFrame) -> DataFrame:
    """(day, active_7d, active_28d) for every day from the first to the last activity day.

    Days whose activity rows all lack a user still belong to the calendar; the
    same distinct (user, day) rows supply the calendar and the counts.
    """
    days = active_days(events)
    return trailing_distinct_counts(days, "user_id", "event_date", {"active_7d": 7, "active_28d": 28})


def _monthly_user_activity(events: DataFrame) -> DataFrame:
    """(month, user_id, rows, total): activity aggregated per user and month, NULL users kept."""
    return activity(events).groupBy(F.trunc("event_date", "month").alias("month"), "user_id").agg(
        F.count(F.lit(1)).alias("rows"), F.sum("event_count").alias("total"))


def user_engagement_by_customer_monthly(events: DataFrame, users: DataFrame) -> DataFrame:
    per_user = _monthly_user_activity(events)
    mapped = per_user.join(user_customers(users), "user_id", "left")
    return mapped.groupBy("month", "customer_id").agg(
        F.count("user_id").alias("active_users"),
        F.sum("rows").cast("bigint").alias("activity_rows"),
        F.sum("total").alias("total_count"),
    )


def _active_customer_months(events: DataFrame, users: DataFrame) -> DataFrame:
    """(customer_id, month, active_users) for customers with mapped activity in the month."""
    per_user = _monthly_user_activity(events).where(F.col("user_id").isNotNull()).select("month", "user_id")
    return per_user.join(user_customers(users), "user_id").groupBy("customer_id", "month").agg(
        F.count(F.lit(1)).alias("active_users"))


def inactive_paying_customers(subscriptions: DataFrame, events: DataFrame, users: DataFrame) -> DataFrame:
    c = customer_monthly_mrr(subscriptions)
    active = _active_customer_months(events, users).select("customer_id", "month")
    return c.join(active, ["customer_id", "month"], "left_anti").select("month", "customer_id", "mrr")


def customer_360_monthly(
    subscriptions: DataFrame, events: DataFrame, users: DataFrame, payments: DataFrame
) -> DataFrame:
    months = customer_month_flags(subscriptions).select("customer_id", "month")
    c = customer_monthly_mrr(subscriptions)
    active = _active_customer_months(events, users)
    ok = payments.where(
        F.col("payment_date").isNotNull() & (F.col("payment_amount") > 0)
        & (F.lower("payment_status") == "succeeded") & F.col("customer_id").isNotNull()
    )
    collected = ok.groupBy("customer_id", F.trunc("payment_date", "month").alias("month")).agg(
        F.sum("payment_amount").alias("collected"))
    joined = (
        months.join(c, ["customer_id", "month"], "left")
        .join(active, ["customer_id", "month"], "left")
        .join(collected, ["customer_id", "month"], "left")
    )
    return joined.select(
        "customer_id", "month",
        F.coalesce("mrr", F.lit(0)).cast("decimal(28,2)").alias("mrr"),
        F.coalesce("active_users", F.lit(0)).cast("bigint").alias("active_users"),
        F.coalesce("collected", F.lit(0)).cast("decimal(28,2)").alias("collected"),
    )


def customer_health_monthly(
    subscriptions: DataFrame, events: DataFrame, users: DataFrame, payments: DataFrame
) -> DataFrame:
    """A grade per customer-month for outreach: 'A' without warning signs to 'D' with all three.

    The signs are fewer active users than in the previous calendar month, a
    failed payment, and less MRR than in the previous calendar month.  Every
    measure is sent to its own month and to the next one, so a month and the
    month before meet in one aggregation.
    """
    months = customer_month_flags(subscriptions).where(F.col("customer_id").isNotNull()).select("customer_id", "month")
    failed = payments.where(F.col("payment_date").isNotNull() & (F.lower("payment_status") == "failed")).groupBy(
        "customer_id", F.trunc("payment_date", "month").alias("month")).agg(F.count(F.lit(1)).alias("failed"))
    measures = customer_monthly_mrr(subscriptions).unionByName(
        _active_customer_months(events, users), allowMissingColumns=True).unionByName(failed, allowMissingColumns=True)
    both = measures.withColumn("later", F.explode(F.array(F.lit(0), F.lit(1)))).withColumn(
        "month", F.add_months("month", F.col("later")))

    def total(column: str, later: int, kind: str):
        return F.coalesce(F.sum(F.when(F.col("later") == later, F.col(column))), F.lit(0)).cast(kind)

    money = "decimal(28,2)"
    summed = both.groupBy("customer_id", "month").agg(
        total("active_users", 0, "bigint").alias("active_users"), total("active_users", 1, "bigint").alias("users_before"),
        total("failed", 0, "bigint").alias("failed_payments"), total("mrr", 0, money).alias("mrr"), total("mrr", 1, money).alias("mrr_before"))
    known = months.join(summed, ["customer_id", "month"], "left").na.fill(0)
    rows = known.select(
        "customer_id", "month", "active_users", (F.col("active_users") - F.col("users_before")).alias("active_users_change"), "failed_payments",
        F.coalesce("mrr", F.lit(0)).cast(money).alias("mrr"),
        F.coalesce(F.col("mrr") - F.col("mrr_before"), F.lit(0)).cast("decimal(29,2)").alias("mrr_change"))
    signs = (F.col("active_users_change") < 0).cast("int") + (F.col("failed_payments") > 0).cast("int") + (F.col("mrr_change") < 0).cast("int")
    return rows.withColumn("health_grade", F.substring(F.lit("ABCD"), signs + 1, F.lit(1)))


def users_per_customer(customers: DataFrame, users: DataFrame) -> DataFrame:
    ids = customers.where(F.col("customer_id").isNotNull()).select("customer_id").distinct()
    counts = users.where(F.col("customer_id").isNotNull()).groupBy("customer_id").agg(
        F.count_distinct("user_id").alias("users"),
        F.count_distinct(F.when(F.col("is_active"), F.col("user_id"))).alias("active_users"),
    )
    return ids.join(counts, "customer_id", "left").select(
        "customer_id",
        F.coalesce("users", F.lit(0)).alias("users"),
        F.coalesce("active_users", F.lit(0)).alias("active_users"),
    )


def customer_active_spells(subscriptions: DataFrame) -> DataFrame:
    pairs = customer_month_flags(subscriptions).select("customer_id", "month")
    runs = consecutive_runs(pairs, "customer_id", "month", month_index)
    return runs.select(
        "customer_id",
        F.col("run_start").alias("spell_start"),
        F.col("run_end").alias("spell_end"),
        F.col("length").alias("months"),
    )


def customers_without_subscription(customers: DataFrame, subscriptions: DataFrame) -> DataFrame:
    first = customers.where(F.col("customer_id").isNotNull()).groupBy("customer_id").agg(
        F.min("signup_date").alias("signup_date"))
    subscribed = subscriptions.where(F.col("customer_id").isNotNull()).select("customer_id").distinct()
    return first.join(subscribed, "customer_id", "left_anti")



# Results stated as SQL over the raw tables, for checking with an independent engine.

_ACT = q.activity()

EVENT_TYPE_MONTHLY_SQL = f"""
SELECT {q.month_of('event_date')} AS month, event_type, count(*) AS activity_rows, sum(event_count) AS total_count,
       count(DISTINCT user_id) AS users
FROM ({_ACT}) a GROUP BY 1, 2
"""

USER_ACTIVITY_STREAKS_SQL = f"""
WITH d AS (SELECT DISTINCT user_id, event_date FROM ({_ACT}) a WHERE user_id IS NOT NULL),
r AS (SELECT user_id, event_date,
             event_date - CAST(row_number() OVER (PARTITION BY user_id ORDER BY event_date) AS INTEGER) AS grp FROM d),
runs AS (SELECT user_id, min(event_date) AS s, max(event_date) AS e, count(*) AS n FROM r GROUP BY user_id, grp)
SELECT user_id, CAST(n AS INTEGER) AS longest_streak, s AS streak_start, e AS streak_end FROM (
  SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY n DESC, s) AS k FROM runs) x WHERE k = 1
"""

ROLLING_ACTIVE_USERS_SQL = f"""
WITH d AS (SELECT DISTINCT user_id, event_date FROM ({_ACT}) a),
cal AS (SELECT CAST(unnest(range(min(event_date), max(event_date) + INTERVAL 1 DAY, INTERVAL 1 DAY)) AS DATE) AS day
        FROM d)
SELECT cal.day,
  (SELECT count(DISTINCT user_id) FROM d WHERE d.event_date BETWEEN cal.day - 6 AND cal.day) AS active_7d,
  (SELECT count(DISTINCT user_id) FROM d WHERE d.event_date BETWEEN cal.day - 27 AND cal.day) AS active_28d
FROM cal
"""

_MAP = f"""
SELECT DISTINCT user_id, customer_id FROM ({q.bronze('users')}) u WHERE user_id IS NOT NULL AND customer_id IS NOT NULL
"""

USER_ENGAGEMENT_BY_CUSTOMER_MONTHLY_SQL = f"""
SELECT {q.month_of('a.event_date')} AS month, m.customer_id, count(DISTINCT a.user_id) AS active_users,
       count(*) AS activity_rows, sum(a.event_count) AS total_count
FROM ({_ACT}) a LEFT JOIN ({_MAP}) m ON m.user_id = a.user_id
GROUP BY 1, 2
"""

_ACTIVE_CM = f"""
SELECT m.customer_id, {q.month_of('a.event_date')} AS month, count(DISTINCT a.user_id) AS active_users
FROM ({_ACT}) a JOIN ({_MAP}) m ON m.user_id = a.user_id GROUP BY 1, 2
"""

_C = f"""
SELECT customer_id, month, CAST(coalesce(sum(monthly_amount), 0) AS DECIMAL(28,2)) AS mrr
FROM ({q.expanded_subscriptions()}) x WHERE is_active AND customer_id IS NOT NULL GROUP BY customer_id, month
"""

INACTIVE_PAYING_CUSTOMERS_SQL = f"""
SELECT c.month, c.customer_id, c.mrr FROM ({_C}) c
WHERE NOT EXISTS (SELECT 1 FROM ({_ACTIVE_CM}) a WHERE a.customer_id = c.customer_id AND a.month = c.month)
"""

CUSTOMER_360_MONTHLY_SQL = f"""
WITH cm AS (SELECT DISTINCT customer_id, month FROM ({q.expanded_subscriptions()}) x WHERE customer_id IS NOT NULL),
col AS (
  SELECT customer_id, {q.month_of('payment_date')} AS month, sum(payment_amount) AS collected
  FROM ({q.silver('payments')}) p
  WHERE payment_date IS NOT NULL AND payment_amount > 0 AND lower(payment_status) = 'succeeded'
  GROUP BY 1, 2)
SELECT cm.customer_id, cm.month, CAST(coalesce(c.mrr, 0) AS DECIMAL(28,2)) AS mrr,
       coalesce(a.active_users, 0) AS active_users, CAST(coalesce(col.collected, 0) AS DECIMAL(28,2)) AS collected
FROM cm LEFT JOIN ({_C}) c ON c.customer_id = cm.customer_id AND c.month = cm.month
LEFT JOIN ({_ACTIVE_CM}) a ON a.customer_id = cm.customer_id AND a.month = cm.month
LEFT JOIN col ON col.customer_id = cm.customer_id AND col.month = cm.month
"""

CUSTOMER_HEALTH_MONTHLY_SQL = f"""
WITH cm AS (SELECT DISTINCT customer_id, month FROM ({q.expanded_subscriptions()}) x WHERE customer_id IS NOT NULL),
f AS (SELECT customer_id, {q.month_of('payment_date')} AS month, count(*) AS n FROM ({q.silver('payments')}) p
      WHERE payment_date IS NOT NULL AND lower(payment_status) = 'failed' GROUP BY 1, 2),
v AS (
  SELECT cm.customer_id, cm.month, coalesce(a.active_users, 0) AS active_users,
         coalesce(a.active_users, 0) - coalesce(b.active_users, 0) AS active_users_change, coalesce(f.n, 0) AS failed_payments,
         CAST(coalesce(c.mrr, 0) AS DECIMAL(28,2)) AS mrr, CAST(coalesce(c.mrr, 0) - coalesce(d.mrr, 0) AS DECIMAL(29,2)) AS mrr_change
  FROM cm LEFT JOIN ({_C}) c ON c.customer_id = cm.customer_id AND c.month = cm.month
  LEFT JOIN ({_C}) d ON d.customer_id = cm.customer_id AND d.month = cm.month - INTERVAL 1 MONTH
  LEFT JOIN ({_ACTIVE_CM}) a ON a.customer_id = cm.customer_id AND a.month = cm.month
  LEFT JOIN ({_ACTIVE_CM}) b ON b.customer_id = cm.customer_id AND b.month = cm.month - INTERVAL 1 MONTH
  LEFT JOIN f ON f.customer_id = cm.customer_id AND f.month = cm.month)
SELECT *, substr('ABCD', 1 + CAST(active_users_change < 0 AS INTEGER) + CAST(failed_payments > 0 AS INTEGER) + CAST(mrr_change < 0 AS INTEGER), 1) AS health_grade
FROM v
"""

USERS_PER_CUSTOMER_SQL = f"""
WITH u AS ({q.silver('users')})
SELECT c.customer_id,
  (SELECT count(DISTINCT user_id) FROM u WHERE u.customer_id = c.customer_id) AS users,
  (SELECT count(DISTINCT user_id) FROM u WHERE u.customer_id = c.customer_id AND u.is_active) AS active_users
FROM (SELECT DISTINCT customer_id FROM ({q.bronze('customers')}) b WHERE customer_id IS NOT NULL) c
"""

CUSTOMER_ACTIVE_SPELLS_SQL = f"""
WITH cm AS (SELECT DISTINCT customer_id, month FROM ({q.expanded_subscriptions()}) x WHERE customer_id IS NOT NULL),
r AS (SELECT customer_id, month,
             year(month) * 12 + month(month) - row_number() OVER (PARTITION BY customer_id ORDER BY month) AS grp
      FROM cm)
SELECT customer_id, min(month) AS spell_start, max(month) AS spell_end, CAST(count(*) AS INTEGER) AS months
FROM r GROUP BY customer_id, grp
"""

CUSTOMERS_WITHOUT_SUBSCRIPTION_SQL = f"""
SELECT customer_id, min(signup_date) AS signup_date FROM ({q.silver('customers')}) c
WHERE customer_id IS NOT NULL AND customer_id NOT IN (
  SELECT customer_id FROM ({q.bronze('subscriptions')}) s WHERE customer_id IS NOT NULL)
GROUP BY customer_id
"""

EVENTS_BY_YEAR_SQL = f"SELECT event_year, count(*) AS rows FROM ({q.silver('usage_events')}) e GROUP BY 1"
