"""Payment analyses."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.functions import sql_text as q
from ledgerline.operators.asof import asof_match
from ledgerline.operators.quality import orphan_rows


def payments_monthly(payments: DataFrame) -> DataFrame:
    """(month, payment_status, payments, amount) over payments with a parsed date."""
    dated = payments.where(F.col("payment_date").isNotNull())
    return dated.groupBy(F.trunc("payment_date", "month").alias("month"), "payment_status").agg(
        F.count(F.lit(1)).alias("payments"),
        F.coalesce(F.sum("payment_amount"), F.lit(0)).cast("decimal(28,2)").alias("amount"),
    )


def payment_failure_rate_monthly(payments: DataFrame) -> DataFrame:
    attempts = payments.where(F.col("payment_date").isNotNull() & F.col("payment_status").isNotNull())
    return attempts.groupBy(F.trunc("payment_date", "month").alias("month")).agg(
        F.count(F.lit(1)).alias("attempts"),
        F.count(F.when(F.lower("payment_status") == "failed", F.lit(1))).alias("failed"),
    ).select("month", "attempts", "failed", (F.col("failed") / F.col("attempts")).cast("double").alias("failure_rate"))


def customer_revenue_lifetime(payments: DataFrame) -> DataFrame:
    return payments.where(F.col("customer_id").isNotNull()).groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("payments"),
        F.coalesce(F.sum("payment_amount"), F.lit(0)).cast("decimal(28,2)").alias("total_amount"),
        F.min("payment_date").alias("first_payment"),
        F.max("payment_date").alias("last_payment"),
    )


def payments_without_subscription(payments: DataFrame, subscriptions: DataFrame) -> DataFrame:
    """Payments whose subscription_id is NULL or names no subscription."""
    return orphan_rows(payments, subscriptions, "subscription_id", null_matches_null=False)


def payment_subscription_asof(payments: DataFrame, subscriptions: DataFrame) -> DataFrame:
    """Each payment with the customer's subscription most recently started on or before it."""
    matched = asof_match(
        payments.select("payment_id", "customer_id", "payment_date", "subscription_id"),
        subscriptions.select("customer_id", "start_date", "subscription_id"),
        key="customer_id",
        event_date="payment_date",
        candidate_date="start_date",
        candidate_id="subscription_id",
        matched="matched_subscription_id",
    )
    return matched.select(
        "payment_id", "customer_id", "payment_date", "matched_subscription_id",
        (F.col("matched_subscription_id") == F.col("subscription_id")).alias("matches_own"),
    )


# Results stated as SQL over the raw tables, for checking with an independent engine.

_P = q.silver("payments")

PAYMENTS_MONTHLY_SQL = f"""
SELECT {q.month_of('payment_date')} AS month, payment_status, count(*) AS payments,
       CAST(coalesce(sum(payment_amount), 0) AS DECIMAL(28,2)) AS amount
FROM ({_P}) p WHERE payment_date IS NOT NULL GROUP BY 1, 2
"""

PAYMENT_FAILURE_RATE_MONTHLY_SQL = f"""
SELECT {q.month_of('payment_date')} AS month, count(*) AS attempts,
       count(*) FILTER (WHERE lower(payment_status) = 'failed') AS failed,
       CAST(count(*) FILTER (WHERE lower(payment_status) = 'failed') AS DOUBLE) / count(*) AS failure_rate
FROM ({_P}) p WHERE payment_date IS NOT NULL AND payment_status IS NOT NULL GROUP BY 1
"""

CUSTOMER_REVENUE_LIFETIME_SQL = f"""
SELECT customer_id, count(*) AS payments, CAST(coalesce(sum(payment_amount), 0) AS DECIMAL(28,2)) AS total_amount,
       min(payment_date) AS first_payment, max(payment_date) AS last_payment
FROM ({_P}) p WHERE customer_id IS NOT NULL GROUP BY 1
"""

PAYMENTS_WITHOUT_SUBSCRIPTION_SQL = f"""
SELECT * FROM ({_P}) p
WHERE subscription_id IS NULL OR subscription_id NOT IN (
  SELECT subscription_id FROM ({q.bronze('subscriptions')}) s WHERE subscription_id IS NOT NULL)
"""

PAYMENT_SUBSCRIPTION_ASOF_SQL = f"""
WITH p AS ({_P}), s AS ({q.silver('subscriptions')})
SELECT p.payment_id, p.customer_id, p.payment_date, m.sid AS matched_subscription_id,
       m.sid = p.subscription_id AS matches_own
FROM p LEFT JOIN LATERAL (
  SELECT s.subscription_id AS sid FROM s
  WHERE s.customer_id = p.customer_id AND s.start_date <= p.payment_date
  ORDER BY s.start_date DESC, s.subscription_id ASC NULLS LAST LIMIT 1
) m ON true
"""


def payment_recovery_monthly(payments: DataFrame, within_days: int = 30) -> DataFrame:
    """(month, failed_payments, recovered, recovery_rate) by month of the failed attempt.

    A failed payment (status 'failed' in any case, with a date and a
    subscription) is recovered when the same subscription has a succeeded
    payment with a positive amount on the same day or within `within_days`
    days after it.  The next success is found per subscription over its
    distinct payment days, so the window holds at most one row per calendar
    day whatever the number of attempts.
    """
    dated = payments.where(F.col("payment_date").isNotNull() & F.col("subscription_id").isNotNull())
    status = F.lower("payment_status")
    failed = dated.where(status == "failed")
    success_days = dated.where((status == "succeeded") & (F.col("payment_amount") > 0)).select(
        "subscription_id", "payment_date").distinct()
    failed_days = failed.select("subscription_id", "payment_date").distinct()
    timeline = success_days.select("subscription_id", "payment_date", F.col("payment_date").alias("_ok")).unionByName(
        failed_days.select("subscription_id", "payment_date", F.lit(None).cast("date").alias("_ok")))
    w = Window.partitionBy("subscription_id").orderBy("payment_date").rowsBetween(
        Window.currentRow, Window.unboundedFollowing)
    nxt = timeline.select("subscription_id", "payment_date", F.min("_ok").over(w).alias("_next_ok")).groupBy(
        "subscription_id", "payment_date").agg(F.min("_next_ok").alias("_next_ok"))
    recovered = F.coalesce(F.date_diff("_next_ok", "payment_date") <= within_days, F.lit(False))
    return failed.join(nxt, ["subscription_id", "payment_date"], "left").groupBy(
        F.trunc("payment_date", "month").alias("month")).agg(
        F.count(F.lit(1)).alias("failed_payments"),
        F.count(F.when(recovered, F.lit(1))).alias("recovered"),
    ).select("month", "failed_payments", "recovered",
             (F.col("recovered") / F.col("failed_payments")).cast("double").alias("recovery_rate"))


PAYMENT_RECOVERY_MONTHLY_SQL = f"""
WITH p AS ({_P}),
f AS (SELECT * FROM p WHERE payment_date IS NOT NULL AND subscription_id IS NOT NULL AND lower(payment_status) = 'failed')
SELECT {q.month_of('f.payment_date')} AS month, count(*) AS failed_payments,
  count(*) FILTER (WHERE EXISTS (
    SELECT 1 FROM p s WHERE s.subscription_id = f.subscription_id AND lower(s.payment_status) = 'succeeded'
      AND s.payment_amount > 0 AND s.payment_date >= f.payment_date AND s.payment_date <= f.payment_date + 30)) AS recovered,
  CAST(count(*) FILTER (WHERE EXISTS (
    SELECT 1 FROM p s WHERE s.subscription_id = f.subscription_id AND lower(s.payment_status) = 'succeeded'
      AND s.payment_amount > 0 AND s.payment_date >= f.payment_date AND s.payment_date <= f.payment_date + 30))
    AS DOUBLE) / count(*) AS recovery_rate
FROM f GROUP BY 1
"""


def invoice_retry_outcomes(payments: DataFrame, attempts: DataFrame) -> DataFrame:
    """(attempt, invoices_tried, invoices_paid, amount_paid, paid_share, avg_days) for the first, second and each further attempt.

    `attempts` links payments to the invoice they were to pay. Payments of one id are one payment: made on their earliest
    day, and paid if any of them brought in money. What follows an invoice's first paid attempt no longer counts.
    """
    collected = (F.col("payment_amount") > 0) & (F.lower("payment_status") == "succeeded")
    made = payments.where("payment_id is not null and payment_date is not null").groupBy("payment_id").agg(
        F.min("payment_date").alias("day"), F.max(F.when(collected, F.col("payment_amount"))).alias("paid"))
    links = attempts.where("payment_id is not null and invoice_id is not null").select("payment_id", "invoice_id").distinct()
    in_time = Window.partitionBy("invoice_id").orderBy("day", "payment_id")
    numbered = links.join(made, "payment_id").select(
        F.row_number().over(in_time).alias("attempt"), "paid",
        F.date_diff("day", F.first("day").over(in_time)).alias("days"),
        F.count("paid").over(in_time.rowsBetween(Window.unboundedPreceding, -1)).alias("paid_before"))
    return numbered.where("paid_before = 0").groupBy("attempt").agg(
        F.count("*").alias("invoices_tried"),
        F.count("paid").alias("invoices_paid"),
        F.coalesce(F.sum("paid"), F.lit(0)).cast("decimal(28,2)").alias("amount_paid"),
        (F.count("paid") / F.count("*")).alias("paid_share"),
        F.avg(F.when(F.col("paid").isNotNull(), F.col("days"))).alias("avg_days"),
    )


INVOICE_RETRY_OUTCOMES_SQL = f"""
WITH p AS (SELECT payment_id, min(payment_date) AS day,
             max(payment_amount) FILTER (WHERE payment_amount > 0 AND lower(payment_status) = 'succeeded') AS paid
           FROM ({_P}) p WHERE payment_date IS NOT NULL GROUP BY 1),
a AS (SELECT DISTINCT invoice_id, payment_id, day, paid FROM ({q.bronze('payment_attempts')}) l JOIN p USING (payment_id) WHERE invoice_id IS NOT NULL),
n AS (SELECT a.*, (SELECT count(*) FROM a b WHERE b.invoice_id = a.invoice_id AND (b.day, b.payment_id) <= (a.day, a.payment_id)) AS attempt,
        day - (SELECT min(day) FROM a b WHERE b.invoice_id = a.invoice_id) AS days
      FROM a WHERE NOT EXISTS (SELECT 1 FROM a b WHERE b.invoice_id = a.invoice_id AND b.paid IS NOT NULL AND (b.day, b.payment_id) < (a.day, a.payment_id)))
SELECT CAST(attempt AS INTEGER) AS attempt, count(*) AS invoices_tried, count(paid) AS invoices_paid, CAST(coalesce(sum(paid), 0) AS DECIMAL(28,2)) AS amount_paid,
  count(paid) / count(*) AS paid_share, avg(days) FILTER (WHERE paid IS NOT NULL) AS avg_days FROM n GROUP BY 1
"""
