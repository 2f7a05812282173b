"""Revenue analyses built on the month expansion of active subscriptions."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.functions import sql_text as q
from ledgerline.operators.lookup import unanimous_attribute
from ledgerline.operators.months import expand_months
from ledgerline.operators.movement import customer_month_flags, customer_monthly_mrr
from ledgerline.plans.gold import MRR_MONTHLY_SQL

def _mrr():
    return F.coalesce(F.sum("monthly_amount"), F.lit(0)).cast("decimal(28,2)")


def subscription_months(subscriptions: DataFrame) -> DataFrame:
    """One row per (typed subscription row, covered month), any status."""
    cols = ["subscription_id", "customer_id", "start_date", "end_date", "monthly_amount", "is_active"]
    return expand_months(subscriptions.select(*cols)).select(
        "subscription_id", "customer_id", "month", "monthly_amount", "is_active"
    )


def customer_months(subscriptions: DataFrame) -> DataFrame:
    """(customer_id, month, is_new, is_churned) per distinct customer-month, any status."""
    return customer_month_flags(subscriptions)


def customer_first_month(subscriptions: DataFrame) -> DataFrame:
    """(customer_id, first_month): earliest covered month per non-NULL customer."""
    expanded = expand_months(subscriptions.where(F.col("customer_id").isNotNull()).select(
        "customer_id", "start_date", "end_date"))
    return expanded.groupBy("customer_id").agg(F.min("month").alias("first_month"))


def mrr_by_plan_monthly(subscriptions: DataFrame) -> DataFrame:
    active = subscriptions.where(F.col("is_active")).select(
        "subscription_id", "plan_name", "start_date", "end_date", "monthly_amount")
    return expand_months(active).groupBy("month", "plan_name").agg(
        _mrr().alias("mrr"), F.count_distinct("subscription_id").alias("active_subscriptions"))


def _active_with_country(subscriptions: DataFrame, customers: DataFrame) -> DataFrame:
    """Active subscription rows with the customer's country, joined before the month expansion.

    Joining the unexpanded rows shuffles fewer rows; the lookup has one row per
    customer, so the join never multiplies rows.
    """
    country = unanimous_attribute(customers, "customer_id", "country")
    active = subscriptions.where(F.col("is_active")).select(
        "subscription_id", "customer_id", "plan_name", "start_date", "end_date", "monthly_amount")
    return active.join(country, "customer_id", "left")


def mrr_by_country_monthly(subscriptions: DataFrame, customers: DataFrame) -> DataFrame:
    rows = expand_months(_active_with_country(subscriptions, customers))
    return rows.groupBy("month", "country").agg(
        _mrr().alias("mrr"), F.count_distinct("subscription_id").alias("active_subscriptions"))


def mrr_rollup_country_plan(subscriptions: DataFrame, customers: DataFrame) -> DataFrame:
    """MRR over the hierarchy month > country > plan_name; level counts the rolled-up columns."""
    rows = expand_months(_active_with_country(subscriptions, customers))
    level = (F.grouping("month") + F.grouping("country") + F.grouping("plan_name")).cast("int")
    return rows.rollup("month", "country", "plan_name").agg(level.alias("level"), _mrr().alias("mrr")).select(
        "level", "month", "country", "plan_name", "mrr")


def _present_pairs(subscriptions: DataFrame) -> DataFrame:
    """c(K, M) with, per row, the customer's amount in the previous month (NULL when absent there).

    Each customer-month is emitted for its own month and, shifted, for the next
    month; one aggregation keyed by (customer, month) then lines the two up.
    That is a single shuffle on a well-spread key instead of a self-join.
    """
    c = customer_monthly_mrr(subscriptions)
    own = c.select("customer_id", "month", F.col("mrr").alias("cur"), F.lit(None).cast("decimal(28,2)").alias("prev"))
    shifted = c.select(
        "customer_id", F.add_months("month", 1).alias("month"),
        F.lit(None).cast("decimal(28,2)").alias("cur"), F.col("mrr").alias("prev"))
    return own.unionByName(shifted).groupBy("customer_id", "month").agg(
        F.max("cur").alias("cur"), F.max("prev").alias("prev"))


def mrr_movement_monthly(subscriptions: DataFrame, mrr_months: DataFrame) -> DataFrame:
    """(month, new_mrr, expansion_mrr, contraction_mrr, churned_mrr) per month of the MRR mart."""
    p = _present_pairs(subscriptions)
    cur, prev = F.col("cur"), F.col("prev")
    both = cur.isNotNull() & prev.isNotNull()
    zero = F.lit(0).cast("decimal(28,2)")

    def total(expr):
        return F.coalesce(F.sum(expr), zero).cast("decimal(28,2)")

    moves = p.groupBy("month").agg(
        total(F.when(cur.isNotNull() & prev.isNull(), cur)).alias("new_mrr"),
        total(F.when(both & (cur > prev), cur - prev)).alias("expansion_mrr"),
        total(F.when(both & (prev > cur), prev - cur)).alias("contraction_mrr"),
        total(F.when(cur.isNull() & prev.isNotNull(), prev)).alias("churned_mrr"),
    )
    # Both sides hold one row per calendar month.
    return mrr_months.select("month").join(F.broadcast(moves), "month", "left").select(
        "month",
        *[F.coalesce(F.col(c), zero).alias(c) for c in ("new_mrr", "expansion_mrr", "contraction_mrr", "churned_mrr")],
    )


def top_customers_by_mrr(subscriptions: DataFrame, k: int = 10) -> DataFrame:
    """The k customers with the highest c(K, M) per month, ties by customer_id.

    The rank filter lets Spark keep only the top k per month inside each task
    before the shuffle, so a month with many customers never sorts them all in
    one task.
    """
    c = customer_monthly_mrr(subscriptions)
    w = Window.partitionBy("month").orderBy(F.col("mrr").desc(), F.col("customer_id").asc())
    return (
        c.withColumn("rank", F.row_number().over(w))
        .where(F.col("rank") <= k)
        .select("month", F.col("rank").cast("int").alias("rank"), "customer_id", "mrr")
    )


def arpa_monthly(subscriptions: DataFrame) -> DataFrame:
    c = customer_monthly_mrr(subscriptions)
    return c.groupBy("month").agg(
        F.count(F.lit(1)).alias("paying_customers"),
        F.sum("mrr").cast("decimal(28,2)").alias("mrr"),
    ).select("month", "paying_customers", "mrr",
             (F.col("mrr").cast("double") / F.col("paying_customers")).alias("arpa"))


def mrr_growth_monthly(mrr: DataFrame) -> DataFrame:
    """Month-over-month change against the previous calendar month's row, gaps not bridged."""
    prev = mrr.select(F.add_months("month", 1).alias("month"), F.col("mrr").alias("prev_mrr"))
    joined = mrr.select("month", "mrr").join(F.broadcast(prev), "month", "left")
    change = (F.col("mrr") - F.col("prev_mrr")).cast("decimal(29,2)")
    return joined.select(
        "month", "mrr", "prev_mrr", change.alias("change"),
        F.when(F.col("prev_mrr") != 0, change.cast("double") / F.col("prev_mrr").cast("double")).alias("growth_rate"),
    )


def collected_monthly(payments: DataFrame) -> DataFrame:
    """(month, collected): succeeded payments with a positive amount, by month of payment."""
    ok = payments.where(
        F.col("payment_date").isNotNull()
        & (F.col("payment_amount") > 0)
        & (F.lower("payment_status") == "succeeded")
    )
    return ok.groupBy(F.trunc("payment_date", "month").alias("month")).agg(
        F.sum("payment_amount").cast("decimal(28,2)").alias("collected"))


def billed_vs_collected_monthly(mrr: DataFrame, payments: DataFrame) -> DataFrame:
    collected = collected_monthly(payments)
    joined = mrr.select("month", "mrr").join(collected, "month", "full")
    col = F.coalesce(F.col("collected"), F.lit(0).cast("decimal(28,2)")).cast("decimal(28,2)")
    return joined.select("month", "mrr", col.alias("collected"),
                         (F.col("mrr") - col).cast("decimal(29,2)").alias("gap"))


def customer_cohort_retention(subscriptions: DataFrame, last_month: dt.date | None) -> DataFrame:
    """(cohort_month, months_since, customers, retention) on a dense grid up to `last_month`.

    `last_month` is the latest month of any customer (a single scalar).  The
    grid has one row per cohort and month offset, bounded by the calendar.
    """
    flags = customer_month_flags(subscriptions)
    w = Window.partitionBy("customer_id")
    cm = flags.select("customer_id", "month", F.min("month").over(w).alias("cohort_month"))
    since = F.months_between("month", "cohort_month").cast("int")
    counts = cm.groupBy("cohort_month", since.alias("months_since")).agg(F.count(F.lit(1)).alias("customers"))
    sizes = counts.where(F.col("months_since") == 0).select("cohort_month", F.col("customers").alias("_size"))
    if last_month is None:
        return counts.select("cohort_month", "months_since", "customers",
                             F.lit(None).cast("double").alias("retention")).limit(0)
    span = F.months_between(F.lit(last_month), "cohort_month").cast("int")
    grid = sizes.select("cohort_month", "_size", F.explode(F.sequence(F.lit(0), span)).alias("months_since"))
    return grid.join(counts, ["cohort_month", "months_since"], "left").select(
        "cohort_month",
        F.col("months_since").cast("int").alias("months_since"),
        F.coalesce("customers", F.lit(0)).cast("bigint").alias("customers"),
        (F.coalesce("customers", F.lit(0)) / F.col("_size")).cast("double").alias("retention"),
    )


def churn_by_industry_monthly(subscriptions: DataFrame, customers: DataFrame) -> DataFrame:
    industry = unanimous_attribute(customers, "customer_id", "industry")
    flags = customer_month_flags(subscriptions).join(industry, "customer_id", "left")
    return flags.groupBy("month", "industry").agg(
        F.count(F.lit(1)).alias("active_customers"),
        F.count(F.when(F.col("is_churned"), F.lit(1))).alias("churned_customers"),
    ).select("month", "industry", "active_customers", "churned_customers",
             (F.col("churned_customers") / F.col("active_customers")).cast("double").alias("churn_rate"))


# Results stated as SQL over the raw tables, for checking with an independent engine.

_EXP = q.expanded_subscriptions()

SUBSCRIPTION_MONTHS_SQL = (
    f"SELECT subscription_id, customer_id, month, monthly_amount, is_active FROM ({_EXP}) x"
)

_CM = f"SELECT DISTINCT customer_id, month FROM ({_EXP}) x WHERE customer_id IS NOT NULL"

CUSTOMER_MONTHS_SQL = f"""
WITH cm AS ({_CM})
SELECT a.customer_id, a.month,
       a.month = (SELECT min(month) FROM cm b WHERE b.customer_id = a.customer_id) AS is_new,
       NOT EXISTS (SELECT 1 FROM cm b WHERE b.customer_id = a.customer_id
                   AND b.month = CAST(a.month + INTERVAL 1 MONTH AS DATE)) AS is_churned
FROM cm a
"""

CUSTOMER_FIRST_MONTH_SQL = f"SELECT customer_id, min(month) AS first_month FROM ({_CM}) x GROUP BY 1"

MRR_BY_PLAN_MONTHLY_SQL = f"""
SELECT month, plan_name, CAST(coalesce(sum(monthly_amount), 0) AS DECIMAL(28,2)) AS mrr,
       count(DISTINCT subscription_id) AS active_subscriptions
FROM ({_EXP}) x WHERE is_active GROUP BY month, plan_name
"""

_COUNTRY = f"""
SELECT customer_id, CASE WHEN count(*) = count(country) AND min(country) = max(country) THEN min(country) END AS country
FROM ({q.bronze('customers')}) c WHERE customer_id IS NOT NULL GROUP BY customer_id
"""

_ACTIVE_COUNTRY = f"""
SELECT x.*, k.country FROM ({_EXP}) x LEFT JOIN ({_COUNTRY}) k ON k.customer_id = x.customer_id WHERE x.is_active
"""

MRR_BY_COUNTRY_MONTHLY_SQL = f"""
SELECT month, country, CAST(coalesce(sum(monthly_amount), 0) AS DECIMAL(28,2)) AS mrr,
       count(DISTINCT subscription_id) AS active_subscriptions
FROM ({_ACTIVE_COUNTRY}) x GROUP BY month, country
"""

MRR_ROLLUP_COUNTRY_PLAN_SQL = f"""
SELECT CAST(grouping(month) + grouping(country) + grouping(plan_name) AS INTEGER) AS level,
       month, country, plan_name, CAST(coalesce(sum(monthly_amount), 0) AS DECIMAL(28,2)) AS mrr
FROM ({_ACTIVE_COUNTRY}) x GROUP BY ROLLUP (month, country, plan_name)
"""

_C = f"""
SELECT customer_id, month, CAST(coalesce(sum(monthly_amount), 0) AS DECIMAL(28,2)) AS mrr
FROM ({_EXP}) x WHERE is_active AND customer_id IS NOT NULL GROUP BY customer_id, month
"""

MRR_MOVEMENT_MONTHLY_SQL = f"""
WITH c AS ({_C}),
pairs AS (
  SELECT coalesce(a.customer_id, b.customer_id) AS customer_id,
         coalesce(a.month, CAST(b.month + INTERVAL 1 MONTH AS DATE)) AS month,
         a.mrr AS cur, b.mrr AS prev
  FROM c a FULL JOIN c b ON a.customer_id = b.customer_id AND a.month = CAST(b.month + INTERVAL 1 MONTH AS DATE)
)
SELECT m.month,
  CAST(coalesce(sum(CASE WHEN cur IS NOT NULL AND prev IS NULL THEN cur END), 0) AS DECIMAL(28,2)) AS new_mrr,
  CAST(coalesce(sum(CASE WHEN cur > prev THEN cur - prev END), 0) AS DECIMAL(28,2)) AS expansion_mrr,
  CAST(coalesce(sum(CASE WHEN prev > cur THEN prev - cur END), 0) AS DECIMAL(28,2)) AS contraction_mrr,
  CAST(coalesce(sum(CASE WHEN cur IS NULL AND prev IS NOT NULL THEN prev END), 0) AS DECIMAL(28,2)) AS churned_mrr
FROM ({MRR_MONTHLY_SQL}) m LEFT JOIN pairs p ON p.month = m.month
GROUP BY m.month
"""

TOP_CUSTOMERS_BY_MRR_SQL = f"""
SELECT month, CAST(rank AS INTEGER) AS rank, customer_id, mrr FROM (
  SELECT *, row_number() OVER (PARTITION BY month ORDER BY mrr DESC, customer_id) AS rank FROM ({_C}) c
) r WHERE rank <= 10
"""

ARPA_MONTHLY_SQL = f"""
SELECT month, count(*) AS paying_customers, CAST(sum(mrr) AS DECIMAL(28,2)) AS mrr,
       CAST(sum(mrr) AS DOUBLE) / count(*) AS arpa
FROM ({_C}) c GROUP BY month
"""

MRR_GROWTH_MONTHLY_SQL = f"""
WITH m AS ({MRR_MONTHLY_SQL})
SELECT a.month, a.mrr, b.mrr AS prev_mrr, CAST(a.mrr - b.mrr AS DECIMAL(29,2)) AS change,
       CAST(a.mrr - b.mrr AS DOUBLE) / CAST(nullif(b.mrr, 0) AS DOUBLE) AS growth_rate
FROM m a LEFT JOIN m b ON b.month = CAST(a.month - INTERVAL 1 MONTH AS DATE)
"""

_COLLECTED = f"""
SELECT {q.month_of('payment_date')} AS month, CAST(sum(payment_amount) AS DECIMAL(28,2)) AS collected
FROM ({q.silver('payments')}) p
WHERE payment_date IS NOT NULL AND payment_amount > 0 AND lower(payment_status) = 'succeeded'
GROUP BY 1
"""

BILLED_VS_COLLECTED_MONTHLY_SQL = f"""
SELECT coalesce(m.month, c.month) AS month, m.mrr,
       CAST(coalesce(c.collected, 0) AS DECIMAL(28,2)) AS collected,
       CAST(m.mrr - coalesce(c.collected, 0) AS DECIMAL(29,2)) AS gap
FROM ({MRR_MONTHLY_SQL}) m FULL JOIN ({_COLLECTED}) c ON c.month = m.month
"""

CUSTOMER_COHORT_RETENTION_SQL = f"""
WITH cm AS ({_CM}),
cohort AS (SELECT customer_id, min(month) AS cohort_month FROM cm GROUP BY 1),
sizes AS (SELECT cohort_month, count(*) AS size FROM cohort GROUP BY 1),
last AS (SELECT max(month) AS last_month FROM cm),
grid AS (
  SELECT s.cohort_month, s.size, g.k AS months_since FROM sizes s, last l,
  LATERAL (SELECT unnest(range(0, CAST(date_diff('month', s.cohort_month, l.last_month) AS BIGINT) + 1)) AS k) g
),
counts AS (
  SELECT c.cohort_month, CAST(date_diff('month', c.cohort_month, m.month) AS BIGINT) AS months_since, count(*) AS n
  FROM cm m JOIN cohort c ON c.customer_id = m.customer_id GROUP BY 1, 2
)
SELECT g.cohort_month, CAST(g.months_since AS INTEGER) AS months_since, coalesce(n, 0) AS customers,
       CAST(coalesce(n, 0) AS DOUBLE) / g.size AS retention
FROM grid g LEFT JOIN counts c ON c.cohort_month = g.cohort_month AND c.months_since = g.months_since
"""

_INDUSTRY = f"""
SELECT customer_id, CASE WHEN count(*) = count(industry) AND min(industry) = max(industry) THEN min(industry) END
       AS industry
FROM ({q.bronze('customers')}) c WHERE customer_id IS NOT NULL GROUP BY customer_id
"""

CHURN_BY_INDUSTRY_MONTHLY_SQL = f"""
WITH f AS ({CUSTOMER_MONTHS_SQL})
SELECT f.month, i.industry, count(*) AS active_customers,
       count(*) FILTER (WHERE is_churned) AS churned_customers,
       CAST(count(*) FILTER (WHERE is_churned) AS DOUBLE) / count(*) AS churn_rate
FROM f LEFT JOIN ({_INDUSTRY}) i ON i.customer_id = f.customer_id
GROUP BY f.month, i.industry
"""


def subscription_spells(subscriptions: DataFrame) -> DataFrame:
    """(customer_id, subscription_id, first, last, others): each run of months in a row that a subscription's rows cover.

    Months are counted from year 0. `others` has all spells of a subscription that has several, else it is NULL.
    """
    first, last = F.col("start_date"), F.coalesce("end_date", "start_date")
    rows = subscriptions.where("customer_id is not null and subscription_id is not null").select(
        "customer_id", "subscription_id", (F.year(first) * 12 + F.month(first)).alias("first"), (F.year(last) * 12 + F.month(last)).alias("last")).where("first <= last")
    own = Window.partitionBy("customer_id", "subscription_id").orderBy("first", "last")
    reached = F.max("last").over(own.rowsBetween(Window.unboundedPreceding, -1))
    rows = rows.withColumn("begins", F.coalesce(F.col("first") > reached + 1, F.lit(True)).cast("int"))
    runs = rows.withColumn("spell", F.sum("begins").over(own.rowsBetween(Window.unboundedPreceding, Window.currentRow))).groupBy(
        "customer_id", "subscription_id", "spell").agg(F.min("first").alias("first"), F.max("last").alias("last"))
    spells = runs.groupBy("customer_id", "subscription_id").agg(F.collect_list(F.struct("first", "last")).alias("spells"))
    return spells.select("customer_id", "subscription_id", F.when(F.size("spells") > 1, F.col("spells")).alias("others"), F.inline("spells"))


def subscription_overlap_pairs(subscriptions: DataFrame) -> DataFrame:
    """(customer_id, subscription_a, subscription_b, overlap_months) for a customer's subscriptions sharing months.

    Two spells that overlap do so from the month in which the later one begins, so only first months are joined with the
    months others cover. A pair is written where it first meets, with all its shared months: as many pairs as a customer
    may have, they are never gathered. A customer-month with very many subscriptions is split across tasks by adaptive
    skew-join handling.
    """
    spells = subscription_spells(subscriptions)
    begun = spells.select("customer_id", F.col("first").alias("at"), F.col("subscription_id").alias("later"), F.col("last").alias("later_last"), F.col("others").alias("later_others"))
    covered = spells.withColumn("at", F.explode(F.sequence("first", "last")))
    met = covered.join(begun.hint("merge"), ["customer_id", "at"]).where(F.col("later") != F.col("subscription_id")).where(
        (F.col("first") < F.col("at")) | (F.col("subscription_id") < F.col("later")))
    shared = F.expr("""filter(flatten(transform(coalesce(others, array(struct(first, last))), x ->
        transform(coalesce(later_others, array(struct(at AS first, later_last AS last))), y ->
            struct(greatest(x.first, y.first) AS first, least(x.last, y.last) AS last)))), z -> z.first <= z.last)""")
    once = F.col("others").isNull() & F.col("later_others").isNull()
    months = F.aggregate(shared, F.lit(0), lambda n, z: n + z["last"] - z["first"] + 1)
    return met.where(F.when(once, F.lit(True)).otherwise(F.array_min(shared)["first"] == F.col("at"))).select(
        "customer_id",
        F.least("later", "subscription_id").alias("subscription_a"),
        F.greatest("later", "subscription_id").alias("subscription_b"),
        F.when(once, F.least("later_last", "last") - F.col("at") + 1).otherwise(months).cast("int").alias("overlap_months"),
    )


SUBSCRIPTION_OVERLAP_PAIRS_SQL = f"""
WITH m AS (SELECT DISTINCT customer_id, subscription_id, month FROM ({_EXP}) x
           WHERE customer_id IS NOT NULL AND subscription_id IS NOT NULL)
SELECT a.customer_id, a.subscription_id AS subscription_a, b.subscription_id AS subscription_b,
       CAST(count(*) AS INTEGER) AS overlap_months
FROM m a JOIN m b ON a.customer_id = b.customer_id AND a.month = b.month AND a.subscription_id < b.subscription_id
GROUP BY 1, 2, 3
"""


def net_revenue_retention_monthly(subscriptions: DataFrame) -> DataFrame:
    """(month, starting_mrr, expansion_mrr, contraction_mrr, churned_mrr, net_retention, gross_retention).

    Starting MRR is the previous calendar month's c(K, M-1) summed over the
    customers present then; net retention is what those customers bring in
    month M (expansion minus contraction and churn added to the start) over
    the start, gross retention leaves expansion out.  Months whose previous
    month had no paying customer are absent; new customers play no part.
    """
    p = _present_pairs(subscriptions).where(F.col("prev").isNotNull())
    cur, prev = F.col("cur"), F.col("prev")
    zero = F.lit(0).cast("decimal(28,2)")

    def total(expr):
        return F.coalesce(F.sum(expr), zero).cast("decimal(28,2)")

    moves = p.groupBy("month").agg(
        total(prev).alias("starting_mrr"),
        total(F.when(cur > prev, cur - prev)).alias("expansion_mrr"),
        total(F.when(prev > cur, prev - cur)).alias("contraction_mrr"),
        total(F.when(cur.isNull(), prev)).alias("churned_mrr"),
    )
    start = F.col("starting_mrr").cast("double")
    kept = F.col("starting_mrr") - F.col("contraction_mrr") - F.col("churned_mrr")
    return moves.select(
        "month", "starting_mrr", "expansion_mrr", "contraction_mrr", "churned_mrr",
        F.when(start != 0, (kept + F.col("expansion_mrr")).cast("double") / start).alias("net_retention"),
        F.when(start != 0, kept.cast("double") / start).alias("gross_retention"),
    )


NET_REVENUE_RETENTION_MONTHLY_SQL = f"""
WITH c AS ({_C}),
p AS (
  SELECT CAST(b.month + INTERVAL 1 MONTH AS DATE) AS month, b.mrr AS prev, a.mrr AS cur
  FROM c b LEFT JOIN c a ON a.customer_id = b.customer_id AND a.month = CAST(b.month + INTERVAL 1 MONTH AS DATE)
),
m AS (
  SELECT month,
    CAST(coalesce(sum(prev), 0) AS DECIMAL(28,2)) AS starting_mrr,
    CAST(coalesce(sum(CASE WHEN cur > prev THEN cur - prev END), 0) AS DECIMAL(28,2)) AS expansion_mrr,
    CAST(coalesce(sum(CASE WHEN prev > cur THEN prev - cur END), 0) AS DECIMAL(28,2)) AS contraction_mrr,
    CAST(coalesce(sum(CASE WHEN cur IS NULL THEN prev END), 0) AS DECIMAL(28,2)) AS churned_mrr
  FROM p GROUP BY month
)
SELECT *, CASE WHEN starting_mrr <> 0 THEN CAST(starting_mrr - contraction_mrr - churned_mrr + expansion_mrr AS DOUBLE)
            / CAST(starting_mrr AS DOUBLE) END AS net_retention,
       CASE WHEN starting_mrr <> 0 THEN CAST(starting_mrr - contraction_mrr - churned_mrr AS DOUBLE)
            / CAST(starting_mrr AS DOUBLE) END AS gross_retention
FROM m
"""


def mrr_by_cohort_monthly(subscriptions: DataFrame) -> DataFrame:
    """(cohort_month, month, paying_customers, mrr): revenue of each first-month cohort over time.

    A customer's cohort is its earliest covered month over all statuses; its
    revenue in a month is c(K, M).  Next to the customer retention grid this
    shows revenue retention by cohort.
    """
    first = customer_first_month(subscriptions).withColumnRenamed("first_month", "cohort_month")
    c = customer_monthly_mrr(subscriptions)
    return c.join(first, "customer_id").groupBy("cohort_month", "month").agg(
        F.count(F.lit(1)).alias("paying_customers"), F.sum("mrr").cast("decimal(28,2)").alias("mrr"))


MRR_BY_COHORT_MONTHLY_SQL = f"""
WITH cohort AS ({CUSTOMER_FIRST_MONTH_SQL})
SELECT k.first_month AS cohort_month, c.month, count(*) AS paying_customers, CAST(sum(c.mrr) AS DECIMAL(28,2)) AS mrr
FROM ({_C}) c JOIN cohort k ON k.customer_id = c.customer_id
GROUP BY 1, 2
"""
