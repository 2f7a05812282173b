"""Learned models over the marts: churn risk, MRR forecast and usage anomalies.

Churn features are built with DataFrame joins and aggregations and fitted with
Spark ML, so they stay distributed; the MRR forecast works on the monthly mart,
one row per calendar month.  Series end at the present month: subscriptions run
into contracted future months and raw dates include far-future typos, so the
latest date seen is not "now".
"""

from __future__ import annotations

import datetime as dt
import math

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.operators.lookup import user_customers
from ledgerline.operators.movement import customer_month_flags, customer_monthly_mrr


def present_month(subscriptions: DataFrame, run_date: dt.date | None = None) -> dt.date | None:
    """The latest month, not after the run date (today by default), in which a subscription starts.

    Later months of the marts hold only contracted or mistyped end dates.
    """
    started = subscriptions.where(F.col("start_date") <= F.lit(run_date or dt.date.today()))
    return started.agg(F.max(F.trunc("start_date", "month"))).first()[0]


CHURN_FEATURES = [
    "tenure_months",
    "mrr",
    "subscriptions",
    "active_users",
    "activity_rows",
    "collected",
    "failed_payments",
]


def running_subscriptions(customer_months: DataFrame, subscriptions: DataFrame) -> DataFrame:
    """(customer_id, month, subscriptions, mrr) as known at the end of each of the given customer-months.

    A subscription counts from its start month on, until the month in which it ended is over: an end still to come is not
    known yet. Its status is today's and tells nothing of the past, so all statuses count.
    """
    known = subscriptions.where("customer_id is not null and start_date is not null").select(
        "customer_id", "subscription_id", "start_date", "end_date", F.coalesce("monthly_amount", F.lit(0)).alias("amount")).distinct()
    started, ended = F.trunc("start_date", "month"), F.add_months(F.trunc("end_date", "month"), 1)
    steps = known.select("customer_id", F.explode(F.array(
        F.struct(started.alias("month"), F.lit(1).alias("n"), F.col("amount")),
        # No end leaves this month null; an end before the start never comes.
        F.struct(F.when(ended > started, ended).alias("month"), F.lit(-1).alias("n"), (-F.col("amount")).alias("amount")))).alias("s"))
    steps = steps.select("customer_id", "s.*").where("month is not null").groupBy("customer_id", "month").agg(
        F.sum("n").alias("n"), F.sum("amount").alias("amount"), F.lit(False).alias("asked"))
    asked = customer_months.select("customer_id", "month", F.lit(0).cast("long").alias("n"), F.lit(0).alias("amount"), F.lit(True).alias("asked"))
    so_far = Window.partitionBy("customer_id").orderBy("month").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    return steps.unionByName(asked).select(
        "customer_id", "month", "asked", F.sum("n").over(so_far).alias("subscriptions"), F.sum("amount").over(so_far).alias("mrr")).where("asked").drop("asked")


def churn_features(subscriptions: DataFrame, payments: DataFrame, events: DataFrame, users: DataFrame) -> DataFrame:
    """(customer_id, month, is_churned, feature columns) per customer-month of activity.

    The features hold only what was known by the end of the month.
    """
    flags = customer_month_flags(subscriptions).withColumn("first_month", F.min("month").over(Window.partitionBy("customer_id")))
    act = events.where((F.col("event_count") > 0) & F.col("event_date").isNotNull() & F.col("user_id").isNotNull())
    per_user = act.groupBy(F.trunc("event_date", "month").alias("month"), "user_id").agg(
        F.count(F.lit(1)).alias("rows"))
    usage = per_user.join(user_customers(users), "user_id").groupBy("customer_id", "month").agg(
        F.count(F.lit(1)).alias("active_users"), F.sum("rows").alias("activity_rows"))
    dated = payments.where(F.col("payment_date").isNotNull() & F.col("customer_id").isNotNull())
    pay = dated.groupBy("customer_id", F.trunc("payment_date", "month").alias("month")).agg(
        F.sum(F.when((F.col("payment_amount") > 0) & (F.lower("payment_status") == "succeeded"),
                     F.col("payment_amount"))).cast("double").alias("collected"),
        F.count(F.when(F.lower("payment_status") == "failed", F.lit(1))).alias("failed_payments"))
    # Spark takes months expanded from subscriptions to be as small as these, and would gather them all to broadcast them.
    joined = flags
    for known in (running_subscriptions(flags, subscriptions), usage, pay):
        joined = joined.join(known.hint("merge"), ["customer_id", "month"], "left")
    return joined.select(
        "customer_id", "month", "is_churned",
        F.months_between("month", "first_month").cast("double").alias("tenure_months"),
        *[F.coalesce(F.col(n).cast("double"), F.lit(0.0)).alias(n) for n in CHURN_FEATURES[1:]],
    )


def churn_risk_scores(features: DataFrame, as_of: dt.date | None) -> DataFrame:
    """(customer_id, month, churn_probability) for customers active in `as_of`.

    A logistic regression learns churn-next-month from every earlier customer-month, whose outcome is known. Its few
    coefficients then score the `as_of` month as a plain expression. Without earlier months every customer gets one half.
    """
    train = features.where(F.col("month") < F.lit(as_of)).withColumn("label", F.col("is_churned").cast("double"))
    logit = F.lit(0.0)
    if not train.isEmpty():
        gathered = VectorAssembler(inputCols=CHURN_FEATURES, outputCol="features").transform(train)
        model = LogisticRegression(featuresCol="features", labelCol="label", maxIter=50, regParam=0.01).fit(gathered)
        # Outcomes that are all the same give an infinite intercept.
        logit = F.lit(max(-30.0, min(30.0, float(model.intercept))))
        for name, weight in zip(CHURN_FEATURES, model.coefficients):
            logit = logit + F.col(name) * F.lit(float(weight))
    return features.where(F.col("month") == F.lit(as_of)).select(
        "customer_id", "month", (1 / (1 + F.exp(-logit))).alias("churn_probability"))


VALUE_FEATURES = ["running_mrr", "tenure_months", "collected"]


def value_features(subscriptions: DataFrame, payments: DataFrame) -> DataFrame:
    """(customer_id, month, mrr, next_year, feature columns) for each month in which a customer has MRR.

    `next_year` is the customer's MRR summed over the twelve months that follow. The features hold only what was known by the
    end of the month: subscriptions not known to have ended, and the money collected in the last twelve months.
    """
    number = F.year("month") * 12 + F.month("month")
    ahead = Window.partitionBy("customer_id").orderBy("number").rangeBetween(1, 12)
    mrr = customer_monthly_mrr(subscriptions).withColumn("number", number).withColumn("next_year", F.coalesce(F.sum("mrr").over(ahead), F.lit(0)).cast("decimal(28,2)"))
    asked = mrr.where("mrr > 0")
    running = running_subscriptions(asked, subscriptions).withColumnRenamed("mrr", "running_mrr")
    first = subscriptions.where("customer_id is not null").groupBy("customer_id").agg(F.trunc(F.min("start_date"), "month").alias("first_month"))

    paid = payments.where((F.col("payment_amount") > 0) & (F.lower("payment_status") == "succeeded")).where("customer_id is not null and payment_date is not null")
    paid = paid.groupBy("customer_id", F.trunc("payment_date", "month").alias("month")).agg(F.sum("payment_amount").cast("decimal(28,2)").alias("amount"), F.lit(False).alias("asked"))
    both = paid.unionByName(asked.select("customer_id", "month", F.lit(0).cast("decimal(28,2)").alias("amount"), F.lit(True).alias("asked")))
    year = Window.partitionBy("customer_id").orderBy("number").rangeBetween(-11, 0)
    collected = both.withColumn("number", number).select("customer_id", "month", "asked", F.sum("amount").over(year).alias("collected")).where("asked").drop("asked")

    joined = asked.join(running, ["customer_id", "month"]).join(collected, ["customer_id", "month"]).join(first, "customer_id")
    return joined.withColumn("tenure_months", F.months_between("month", "first_month")).select(
        "customer_id", "month", "mrr", "next_year", *[F.col(c).cast("double").alias(c) for c in VALUE_FEATURES])


def customer_value_forecast(features: DataFrame, present: dt.date | None, prior_months: int = 50) -> DataFrame:
    """(kind, month, customer_id, mrr, predicted, actual): each paying customer's revenue over the next twelve months.

    Rows of kind 'forecast' look ahead from the `present` month; rows of kind 'test' show what the same method would have said
    a year before, next to what came. The method learns by what factor the next twelve months' revenue exceeds the running
    MRR, from all customer-months whose next twelve months were over by then. Customers who paid within the last year and those
    who did not have factors of their own, as have those in their first year, drawn towards the common factor as if by
    `prior_months` more customer-months. Without any past, the running MRR is taken to last.
    """
    year_before = present and present.replace(year=present.year - 1)
    running = F.greatest("running_mrr", F.lit(0.0))
    groups = {"paying": F.col("collected") > 0, "first_year": F.col("tenure_months") < 12}
    results = []
    for kind, month, actual in (("test", year_before, F.col("next_year")), ("forecast", present, F.lit(None))):
        past = features.where(F.col("month") <= F.add_months(F.lit(month).cast("date"), -12))
        sums = [F.sum("next_year").cast("double").alias("came"), F.sum(running).alias("ran"), F.count("*").alias("months")]
        whole = past.agg(*sums).first()
        common = max(whole["came"] / whole["ran"], 0.0) if whole["ran"] else 12.0
        weight = prior_months * whole["ran"] / whole["months"] if whole["ran"] else 1.0
        factors = past.groupBy(*[c.alias(name) for name, c in groups.items()]).agg(*sums).select(
            *groups, ((F.greatest("came", F.lit(0.0)) + weight * common) / (F.col("ran") + weight)).alias("factor"))
        scored = features.where(F.col("month") == F.lit(month)).withColumns(groups).join(factors, [*groups], "left")
        results.append(scored.select(
            F.lit(kind).alias("kind"), "month", "customer_id", "mrr", (running * F.coalesce("factor", F.lit(common))).alias("predicted"),
            actual.cast("decimal(28,2)").alias("actual")))
    return results[0].unionByName(results[1])


def _growth_path(history: list[tuple[int, float]], months: list[int], window: int = 12) -> list[tuple[float, float, float]]:
    """Forecast with lower and upper 80% bounds for each month number after a history of (month number, MRR).

    MRR grows by a rate, so its logarithm is taken as a random walk with drift. Drift and spread are learned from the
    changes of the last `window` months; the bounds widen with the distance and with how few changes there are.
    """
    known = [(m, math.log(v)) for m, v in history if v > 0]
    if not known:
        return [(0.0, 0.0, 0.0)] * len(months)
    last, level = known[-1]
    recent = [x for x in known if x[0] >= last - window]
    steps = [((b - a) / (n - m), n - m) for (m, a), (n, b) in zip(recent, recent[1:])]
    span = sum(n for _, n in steps)
    drift = sum(g * n for g, n in steps) / span if span else 0.0
    spread = math.sqrt(sum((g - drift) ** 2 * n for g, n in steps) / (len(steps) - 1)) if len(steps) > 1 else 0.0
    out = []
    for month in months:
        k = month - last
        middle, band = level + drift * k, 1.2816 * spread * math.sqrt(k + k * k / max(span, 1))
        out.append((math.exp(middle), math.exp(middle - band), math.exp(middle + band)))
    return out


def mrr_forecast(mrr: DataFrame, last_month: dt.date | None, months: int = 6, tested: int = 6) -> DataFrame:
    """(month, kind, mrr, predicted, lower, upper): the last months of history predicted without them, then the next ones.

    `mrr` is the monthly mart, one row per calendar month; months after `last_month` are contracted revenue and not used.
    Rows of kind 'test' show what a forecast made before the last `tested` months would have said of them; rows of kind
    'forecast' follow `last_month` and have no mrr yet. The bounds are those of an 80% interval.
    """
    past = mrr.where(F.col("month") <= F.lit(last_month)).orderBy("month").select("month", "mrr").collect() if last_month else []
    number = lambda month: month.year * 12 + month.month - 1
    series = [(number(r["month"]), float(r["mrr"] or 0)) for r in past]
    checked = past[-tested:] if len(past) > tested else []
    before = _growth_path(series[: len(series) - len(checked)], [number(r["month"]) for r in checked])
    rows = [(r["month"], "test", r["mrr"], *p) for r, p in zip(checked, before)]
    if series:
        ahead = [number(last_month) + k for k in range(1, months + 1)]
        rows += [(dt.date(n // 12, n % 12 + 1, 1), "forecast", None, *p) for n, p in zip(ahead, _growth_path(series, ahead))]
    return mrr.sparkSession.createDataFrame(rows, "month date, kind string, mrr decimal(28,2), predicted double, lower double, upper double")


def usage_anomaly_days(daily: DataFrame, window_days: int = 28, min_history: int = 7, threshold: float = 3.0) -> DataFrame:
    """(event_date, dau, baseline_mean, baseline_std, z_score, is_anomaly) for every active day.

    The baseline of a day is the mean and spread of DAU over the preceding
    `window_days` calendar days that had activity.  Each day's value is sent
    forward to the next `window_days` days and averaged there: a bounded
    fan-out join, distributed over days, with no global ordering.
    """
    sent = daily.select(
        F.explode(F.sequence(F.lit(1), F.lit(window_days))).alias("k"), "event_date", "dau"
    ).select(F.date_add("event_date", F.col("k")).alias("event_date"), F.col("dau").cast("double").alias("v"))
    base = sent.groupBy("event_date").agg(
        F.count(F.lit(1)).alias("n"), F.avg("v").alias("baseline_mean"), F.stddev_samp("v").alias("baseline_std"))
    joined = daily.join(base, "event_date", "left")
    z = F.when((F.col("n") >= min_history) & (F.col("baseline_std") > 0),
               (F.col("dau") - F.col("baseline_mean")) / F.col("baseline_std"))
    return joined.select(
        "event_date", "dau", "baseline_mean", "baseline_std", z.alias("z_score"),
        F.coalesce(F.abs(z) >= threshold, F.lit(False)).alias("is_anomaly"),
    )
