"""Named queries over a folder of raw feeds.

Each function takes a SparkSession and the folder holding the raw feeds
(``raw_customers.parquet`` and so on), runs one job end to end and returns its
result as a DataFrame.  Jobs whose purpose includes writing (a layer table, an
export, a stream) write under a folder of the shared scratch location, one
folder per query so they never overwrite each other, and return what they read
back.
"""

from __future__ import annotations

import datetime as dt
import uuid
from functools import reduce

from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline import history, refresh
from ledgerline.plans import accounts, approx, engagement, gold, lifecycle, models, paths, payments, profile, quality, reports, revenue, silver
from ledgerline.schemas import FEEDS, GOLD_SCHEMAS, SILVER_SCHEMAS
from ledgerline.session import scratch_root
from ledgerline.sources import export
from ledgerline.sources.raw import read_feed, read_feed_as_is
from ledgerline.sources.csv_feed import load_bronze
from ledgerline.sources.warehouse import Warehouse
from ledgerline.streaming import jobs, sessions
from ledgerline.streaming.sources import stream_feed


def workspace(spark: SparkSession, name: str) -> str:
    """A folder of its own for each call, so that results already handed out stay readable."""
    return f"{scratch_root(spark)}/ledgerline/{name}-{uuid.uuid4().hex}"


def warehouse_for(spark: SparkSession, name: str) -> Warehouse:
    return Warehouse(spark, workspace(spark, name))


def typed(spark: SparkSession, raw_dir: str, feed: str) -> DataFrame:
    """Silver rows of one feed, computed from the raw folder without storing them."""
    return silver.BUILDERS[feed](read_feed(spark, raw_dir, feed))


def _store_silver(spark: SparkSession, raw_dir: str, feed: str, name: str) -> DataFrame:
    wh = warehouse_for(spark, name)
    wh.replace(typed(spark, raw_dir, feed), f"silver.{feed}", count_rows=False)
    return wh.read(f"silver.{feed}")


def silver_customers(spark: SparkSession, raw_dir: str) -> DataFrame:
    return _store_silver(spark, raw_dir, "customers", "silver_customers")


def silver_users(spark: SparkSession, raw_dir: str) -> DataFrame:
    return _store_silver(spark, raw_dir, "users", "silver_users")


def silver_subscriptions(spark: SparkSession, raw_dir: str) -> DataFrame:
    return _store_silver(spark, raw_dir, "subscriptions", "silver_subscriptions")


def silver_payments(spark: SparkSession, raw_dir: str) -> DataFrame:
    return _store_silver(spark, raw_dir, "payments", "silver_payments")


def silver_usage_events(spark: SparkSession, raw_dir: str) -> DataFrame:
    return _store_silver(spark, raw_dir, "usage_events", "silver_usage_events")


def _store_gold(spark: SparkSession, df: DataFrame, mart: str, name: str) -> DataFrame:
    wh = warehouse_for(spark, name)
    wh.replace(df, f"gold.{mart}", count_rows=False)
    return wh.read(f"gold.{mart}")


def gold_mrr_monthly(spark: SparkSession, raw_dir: str) -> DataFrame:
    mart = gold.mrr_monthly(typed(spark, raw_dir, "subscriptions"))
    return _store_gold(spark, mart, "mrr_monthly", "gold_mrr_monthly")


def gold_active_customers_monthly(spark: SparkSession, raw_dir: str) -> DataFrame:
    mart = gold.active_customers_monthly(typed(spark, raw_dir, "subscriptions"))
    return _store_gold(spark, mart, "active_customers_monthly", "gold_active_customers_monthly")


def gold_customer_churn_monthly(spark: SparkSession, raw_dir: str) -> DataFrame:
    mart = gold.customer_churn_monthly(typed(spark, raw_dir, "subscriptions"))
    return _store_gold(spark, mart, "customer_churn_monthly", "gold_customer_churn_monthly")


def gold_dau_mau_monthly(spark: SparkSession, raw_dir: str) -> DataFrame:
    mart = gold.dau_mau_monthly(typed(spark, raw_dir, "usage_events"))
    return _store_gold(spark, mart, "dau_mau_monthly", "gold_dau_mau_monthly")


def daily_active_users(spark: SparkSession, raw_dir: str) -> DataFrame:
    return gold.daily_active_users(typed(spark, raw_dir, "usage_events"))


def gold_dashboard_monthly(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Builds and stores the four marts, then the dashboard from the stored marts."""
    wh = warehouse_for(spark, "gold_dashboard_monthly")
    subs = typed(spark, raw_dir, "subscriptions")
    events = typed(spark, raw_dir, "usage_events")
    wh.replace(gold.mrr_monthly(subs), "gold.mrr_monthly", count_rows=False)
    wh.replace(gold.active_customers_monthly(subs), "gold.active_customers_monthly", count_rows=False)
    wh.replace(gold.churn_from_active(wh.read("gold.active_customers_monthly")), "gold.customer_churn_monthly",
               count_rows=False)
    wh.replace(gold.dau_mau_monthly(events), "gold.dau_mau_monthly", count_rows=False)
    dashboard = gold.dashboard_monthly(
        wh.read("gold.mrr_monthly"),
        wh.read("gold.active_customers_monthly"),
        wh.read("gold.customer_churn_monthly"),
        wh.read("gold.dau_mau_monthly"),
    )
    wh.replace(dashboard, "gold.dashboard_monthly", count_rows=False)
    return wh.read("gold.dashboard_monthly")


# Quality rules and the audit log.


def dq_primary_key_customers(spark: SparkSession, raw_dir: str) -> DataFrame:
    return quality.duplicate_customers(typed(spark, raw_dir, "customers"))


def dq_foreign_key_users(spark: SparkSession, raw_dir: str) -> DataFrame:
    return quality.users_without_customer(typed(spark, raw_dir, "users"), read_feed(spark, raw_dir, "customers"))


def dq_foreign_key_subscriptions(spark: SparkSession, raw_dir: str) -> DataFrame:
    return quality.subscriptions_without_customer(
        typed(spark, raw_dir, "subscriptions"), read_feed(spark, raw_dir, "customers")
    )


def dq_subscription_amount(spark: SparkSession, raw_dir: str) -> DataFrame:
    return quality.negative_subscription_amounts(typed(spark, raw_dir, "subscriptions"))


def dq_payment_amount(spark: SparkSession, raw_dir: str) -> DataFrame:
    return quality.non_positive_payments(typed(spark, raw_dir, "payments"))


def dq_event_count(spark: SparkSession, raw_dir: str) -> DataFrame:
    return quality.negative_event_counts(typed(spark, raw_dir, "usage_events"))


def _silver_frames(spark: SparkSession, raw_dir: str) -> dict[str, DataFrame]:
    return {feed: typed(spark, raw_dir, feed) for feed in FEEDS}


def audit_rejected_rows(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Appends this run's audit records to the log and returns them as read back."""
    wh = warehouse_for(spark, "audit_rejected_rows")
    _, at = refresh.write_audit(wh, quality.violations(_silver_frames(spark, raw_dir)))
    return wh.read(refresh.AUDIT_TABLE).where(F.col("rejected_at") == F.lit(at).cast("timestamp"))


def dq_violation_summary(spark: SparkSession, raw_dir: str) -> DataFrame:
    return quality.violation_summary(quality.violations(_silver_frames(spark, raw_dir)))


def audit_payload_lookup(spark: SparkSession, raw_dir: str) -> DataFrame:
    return quality.payload_key_counts(quality.violations(_silver_frames(spark, raw_dir)))


def feed_parse_profile(spark: SparkSession, raw_dir: str) -> DataFrame:
    parts = [profile.parse_profile(read_feed_as_is(spark, raw_dir, feed), feed) for feed in FEEDS]
    return reduce(DataFrame.unionByName, parts)


def duplicate_event_rows(spark: SparkSession, raw_dir: str) -> DataFrame:
    return profile.duplicate_deliveries(read_feed(spark, raw_dir, "usage_events"))


# Refresh jobs.


def _raw_bronze(spark: SparkSession, raw_dir: str) -> refresh.BronzeSource:
    return lambda feed: read_feed(spark, raw_dir, feed)


def refresh_silver(spark: SparkSession, raw_dir: str) -> DataFrame:
    wh = warehouse_for(spark, "refresh_silver")
    return refresh.counts_frame(spark, refresh.refresh_silver(wh, _raw_bronze(spark, raw_dir)))


def refresh_gold(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Silver is stored first so the gold refresh reads stored silver tables."""
    wh = warehouse_for(spark, "refresh_gold")
    for feed in ("subscriptions", "usage_events"):
        wh.replace(typed(spark, raw_dir, feed), f"silver.{feed}", count_rows=False)
    return refresh.counts_frame(spark, refresh.refresh_gold(wh))


def refresh_all(spark: SparkSession, raw_dir: str) -> DataFrame:
    wh = warehouse_for(spark, "refresh_all")
    return refresh.counts_frame(spark, refresh.refresh_all(wh, _raw_bronze(spark, raw_dir)))


def refresh_rerun_idempotent(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Two full refreshes in a row; compares each table's rows after the first and second run."""
    wh = warehouse_for(spark, f"refresh_rerun_idempotent/{uuid.uuid4().hex}")
    bronze = _raw_bronze(spark, raw_dir)
    first_counts = refresh.refresh_all(wh, bronze)
    tables = tuple(t for t, _ in first_counts)
    first = refresh.table_fingerprints(wh, tables)
    refresh.refresh_all(wh, bronze)
    second = refresh.table_fingerprints(wh, tables)
    rows = [(t, first[t][0], second[t][0], first[t] == second[t]) for t in tables]
    return spark.createDataFrame(rows, "table_name string, rows_first bigint, rows_second bigint, same_content boolean")


def refresh_restart_after_stop(spark: SparkSession, raw_dir: str) -> DataFrame:
    """A refresh stopped between two tables, then within one, then rerun to completion; returns silver and gold counts."""
    wh = warehouse_for(spark, "refresh_restart_after_stop")
    bronze = _raw_bronze(spark, raw_dir)
    try:
        refresh.refresh_all(wh, bronze, on_written=refresh.stop_after(3))
    except refresh.RefreshStopped:
        pass
    try:
        refresh.refresh_silver(wh, refresh.stop_within(bronze, "subscriptions"))
    except PySparkException as stopped:
        if refresh.STOPPED_WITHIN not in str(stopped):
            raise
    counts = refresh.refresh_all(wh, bronze)
    return refresh.counts_frame(spark, [(t, n) for t, n in counts if t != refresh.AUDIT_TABLE])


def load_layers(wh: Warehouse, raw_dir: str) -> refresh.BronzeSource:
    """Store the raw feeds as bronze tables; returns these as the source of a refresh."""
    load_bronze(wh, {feed: read_feed(wh.spark, raw_dir, feed) for feed in FEEDS})
    return lambda feed: wh.read(f"bronze.{feed}")


def warehouse_dictionary(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Every column of all stored tables after a load and a refresh, through the tables' names in SQL."""
    wh = Warehouse(spark, workspace(spark, "warehouse_dictionary"), sql_names=True)
    refresh.refresh_all(wh, load_layers(wh, raw_dir))
    return profile.table_dictionary(spark, [*(f"bronze.{feed}" for feed in FEEDS), *refresh.SILVER_TABLES, refresh.AUDIT_TABLE, *refresh.GOLD_TABLES])


def remove_old_versions(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Three refreshes in a row, then removal of the table versions replaced before the third began."""
    wh = warehouse_for(spark, "remove_old_versions")
    bronze = load_layers(wh, raw_dir)
    for _ in range(3):
        began = dt.datetime.now(dt.timezone.utc)
        refresh.refresh_all(wh, bronze)
    rows = []
    for table in (*refresh.SILVER_TABLES, *refresh.GOLD_TABLES):
        before = len(wh.versions(table))
        wh.remove_versions(table, began)
        rows.append((table, before, len(wh.versions(table)), wh.read(table).count()))
    return spark.createDataFrame(rows, "table_name string, versions_before int, versions_after int, row_count bigint")


# Revenue.


def subscription_months(spark: SparkSession, raw_dir: str) -> DataFrame:
    return revenue.subscription_months(typed(spark, raw_dir, "subscriptions"))


def customer_months(spark: SparkSession, raw_dir: str) -> DataFrame:
    return revenue.customer_months(typed(spark, raw_dir, "subscriptions"))


def customer_first_month(spark: SparkSession, raw_dir: str) -> DataFrame:
    return revenue.customer_first_month(typed(spark, raw_dir, "subscriptions"))


def mrr_by_plan_monthly(spark: SparkSession, raw_dir: str) -> DataFrame:
    return revenue.mrr_by_plan_monthly(typed(spark, raw_dir, "subscriptions"))


def mrr_by_country_monthly(spark: SparkSession, raw_dir: str) -> DataFrame:
    return revenue.mrr_by_country_monthly(typed(spark, raw_dir, "subscriptions"), read_feed(spark, raw_dir, "customers"))


def mrr_rollup_country_plan(spark: SparkSession, raw_dir: str) -> DataFrame:
    return revenue.mrr_rollup_country_plan(
        typed(spark, raw_dir, "subscriptions"), read_feed(spark, raw_dir, "customers"))


def mrr_movement_monthly(spark: SparkSession, raw_dir: str) -> DataFrame:
    subs = typed(spark, raw_dir, "subscriptions")
    return revenue.mrr_movement_monthly(subs, gold.mrr_monthly(subs))


def top_customers_by_mrr(spark: SparkSession, raw_dir: str) -> DataFrame:
    return revenue.top_customers_by_mrr(typed(spark, raw_dir, "subscriptions"))


def arpa_monthly(spark: SparkSession, raw_dir: str) -> DataFrame:
    return revenue.arpa_monthly(typed(spark, raw_dir, "subscriptions"))


def mrr_growth_monthly(spark: SparkSession, raw_dir: str) -> DataFrame:
    return revenue.mrr_growth_monthly(gold.mrr_monthly(typed(spark, raw_dir, "subscriptions")))


def billed_vs_collected_monthly(spark: SparkSession, raw_dir: str) -> DataFrame:
    mrr = gold.mrr_monthly(typed(spark, raw_dir, "subscriptions"))
    return revenue.billed_vs_collected_monthly(mrr, typed(spark, raw_dir, "payments"))


def customer_cohort_retention(spark: SparkSession, raw_dir: str) -> DataFrame:
    subs = typed(spark, raw_dir, "subscriptions")
    last = revenue.customer_months(subs).agg(F.max("month")).first()[0]
    return revenue.customer_cohort_retention(subs, last)


def churn_by_industry_monthly(spark: SparkSession, raw_dir: str) -> DataFrame:
    return revenue.churn_by_industry_monthly(
        typed(spark, raw_dir, "subscriptions"), read_feed(spark, raw_dir, "customers"))


# Payments.


def payments_monthly(spark: SparkSession, raw_dir: str) -> DataFrame:
    return payments.payments_monthly(typed(spark, raw_dir, "payments"))


def payment_failure_rate_monthly(spark: SparkSession, raw_dir: str) -> DataFrame:
    return payments.payment_failure_rate_monthly(typed(spark, raw_dir, "payments"))


def customer_revenue_lifetime(spark: SparkSession, raw_dir: str) -> DataFrame:
    return payments.customer_revenue_lifetime(typed(spark, raw_dir, "payments"))


def payments_without_subscription(spark: SparkSession, raw_dir: str) -> DataFrame:
    return payments.payments_without_subscription(
        typed(spark, raw_dir, "payments"), read_feed(spark, raw_dir, "subscriptions"))


def payment_subscription_asof(spark: SparkSession, raw_dir: str) -> DataFrame:
    return payments.payment_subscription_asof(
        typed(spark, raw_dir, "payments"), typed(spark, raw_dir, "subscriptions"))


def payment_allocation_monthly(spark: SparkSession, raw_dir: str) -> DataFrame:
    subs = typed(spark, raw_dir, "subscriptions")
    return lifecycle.payment_allocation_monthly(subs, typed(spark, raw_dir, "payments"), models.present_month(subs))


def invoice_retry_outcomes(spark: SparkSession, raw_dir: str) -> DataFrame:
    return payments.invoice_retry_outcomes(typed(spark, raw_dir, "payments"), read_feed(spark, raw_dir, "payment_attempts"))


# Engagement and accounts.


def usage_paths_before_churn(spark: SparkSession, raw_dir: str) -> DataFrame:
    subs = typed(spark, raw_dir, "subscriptions")
    return paths.usage_paths_before_churn(subs, typed(spark, raw_dir, "usage_events"), typed(spark, raw_dir, "users"), models.present_month(subs))


def onboarding_funnel_monthly(spark: SparkSession, raw_dir: str) -> DataFrame:
    return lifecycle.onboarding_funnel_monthly(*[typed(spark, raw_dir, feed) for feed in FEEDS])


def customer_survival_curve(spark: SparkSession, raw_dir: str) -> DataFrame:
    subs = typed(spark, raw_dir, "subscriptions")
    return lifecycle.customer_survival_curve(subs, models.present_month(subs))


def event_type_monthly(spark: SparkSession, raw_dir: str) -> DataFrame:
    return engagement.event_type_monthly(typed(spark, raw_dir, "usage_events"))


def user_activity_streaks(spark: SparkSession, raw_dir: str) -> DataFrame:
    return engagement.user_activity_streaks(typed(spark, raw_dir, "usage_events"))


def rolling_active_users(spark: SparkSession, raw_dir: str) -> DataFrame:
    return engagement.rolling_active_users(typed(spark, raw_dir, "usage_events"))


def user_engagement_by_customer_monthly(spark: SparkSession, raw_dir: str) -> DataFrame:
    return engagement.user_engagement_by_customer_monthly(
        typed(spark, raw_dir, "usage_events"), typed(spark, raw_dir, "users"))


def inactive_paying_customers(spark: SparkSession, raw_dir: str) -> DataFrame:
    return engagement.inactive_paying_customers(
        typed(spark, raw_dir, "subscriptions"), typed(spark, raw_dir, "usage_events"), typed(spark, raw_dir, "users"))


def customer_health_monthly(spark: SparkSession, raw_dir: str) -> DataFrame:
    return engagement.customer_health_monthly(
        typed(spark, raw_dir, "subscriptions"),
        typed(spark, raw_dir, "usage_events"),
        typed(spark, raw_dir, "users"),
        typed(spark, raw_dir, "payments"),
    )


def customer_360_monthly(spark: SparkSession, raw_dir: str) -> DataFrame:
    return engagement.customer_360_monthly(
        typed(spark, raw_dir, "subscriptions"),
        typed(spark, raw_dir, "usage_events"),
        typed(spark, raw_dir, "users"),
        typed(spark, raw_dir, "payments"),
    )


def users_per_customer(spark: SparkSession, raw_dir: str) -> DataFrame:
    return engagement.users_per_customer(read_feed(spark, raw_dir, "customers"), typed(spark, raw_dir, "users"))


def customer_active_spells(spark: SparkSession, raw_dir: str) -> DataFrame:
    return engagement.customer_active_spells(typed(spark, raw_dir, "subscriptions"))


def customers_without_subscription(spark: SparkSession, raw_dir: str) -> DataFrame:
    return engagement.customers_without_subscription(
        typed(spark, raw_dir, "customers"), read_feed(spark, raw_dir, "subscriptions"))


# Reports and reconciliation.


def _marts(spark: SparkSession, raw_dir: str) -> dict[str, DataFrame]:
    subs = typed(spark, raw_dir, "subscriptions")
    events = typed(spark, raw_dir, "usage_events")
    mrr = gold.mrr_monthly(subs)
    active = gold.active_customers_monthly(subs)
    churn = gold.churn_from_active(active)
    dau_mau = gold.dau_mau_monthly(events)
    return {
        "mrr": mrr,
        "active": active,
        "churn": churn,
        "dau_mau": dau_mau,
        "dashboard": gold.dashboard_monthly(mrr, active, churn, dau_mau),
    }


def first_months_preview(spark: SparkSession, raw_dir: str) -> DataFrame:
    return reports.first_months(gold.mrr_monthly(typed(spark, raw_dir, "subscriptions")))


def report_kpi_snapshot(spark: SparkSession, raw_dir: str) -> DataFrame:
    return reports.kpi_snapshot(_marts(spark, raw_dir)["dashboard"])


def report_kpi_labels(spark: SparkSession, raw_dir: str) -> DataFrame:
    return reports.kpi_labels(reports.kpi_snapshot(_marts(spark, raw_dir)["dashboard"]))


def report_trend_series(spark: SparkSession, raw_dir: str) -> DataFrame:
    return reports.trend_series(_marts(spark, raw_dir)["dashboard"])


def reconcile_mrr(spark: SparkSession, raw_dir: str) -> DataFrame:
    subs = typed(spark, raw_dir, "subscriptions")
    return reports.reconcile_mrr(subs, gold.mrr_monthly(subs))


def reconcile_active_customers(spark: SparkSession, raw_dir: str) -> DataFrame:
    subs = typed(spark, raw_dir, "subscriptions")
    return reports.reconcile_active_customers(subs, gold.active_customers_monthly(subs))


def reconcile_engagement(spark: SparkSession, raw_dir: str) -> DataFrame:
    events = typed(spark, raw_dir, "usage_events")
    return reports.reconcile_engagement(events, gold.dau_mau_monthly(events))


# Sinks and connectors.


def export_marts_csv(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Exports four marts as headed CSV folders and summarises what reads back."""
    root = workspace(spark, "export_marts_csv")
    marts = _marts(spark, raw_dir)
    exports = [
        ("mrr_monthly", marts["mrr"], GOLD_SCHEMAS["mrr_monthly"]),
        ("churn_monthly", marts["churn"], GOLD_SCHEMAS["customer_churn_monthly"]),
        ("active_customers_monthly", marts["active"], GOLD_SCHEMAS["active_customers_monthly"]),
        ("dau_mau_monthly", marts["dau_mau"], GOLD_SCHEMAS["dau_mau_monthly"]),
    ]
    summaries = []
    for name, df, schema in exports:
        path = f"{root}/{name}"
        export.export_mart(df, path)
        summaries.append(export.export_summary(export.read_export(spark, path, schema), name))
    return reduce(DataFrame.unionByName, summaries)


def silver_events_by_year(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Stores typed usage events split by event_year and counts rows per year from the stored table."""
    wh = warehouse_for(spark, "silver_events_by_year")
    wh.replace(typed(spark, raw_dir, "usage_events"), "silver.usage_events", partition_by=["event_year"],
               count_rows=False)
    stored = wh.read("silver.usage_events")
    return stored.groupBy("event_year").agg(F.count(F.lit(1)).alias("rows"))


# Streams.  Each call uses a fresh run folder, so its checkpoint starts empty;
# the stream runs twice on that checkpoint, the second run resuming from the
# saved progress and finding nothing new.


def _stream_run(spark: SparkSession, name: str) -> str:
    return f"{workspace(spark, name)}/run-{uuid.uuid4().hex}"


def stream_usage_silver_audit(spark: SparkSession, raw_dir: str) -> DataFrame:
    run = _stream_run(spark, "stream_usage_silver_audit")
    for _ in range(2):
        jobs.silver_events_with_audit(
            stream_feed(spark, raw_dir, "usage_events"), f"{run}/silver", Warehouse(spark, run), f"{run}/checkpoint")
    return spark.read.parquet(f"{run}/silver").drop("batch_id")


def stream_dau_mau_monthly(spark: SparkSession, raw_dir: str) -> DataFrame:
    run = _stream_run(spark, "stream_dau_mau_monthly")
    for _ in range(2):
        jobs.dau_mau_incremental(
            stream_feed(spark, raw_dir, "usage_events"), f"{run}/masks", f"{run}/mart", f"{run}/checkpoint")
    return spark.read.schema(GOLD_SCHEMAS["dau_mau_monthly"]).parquet(f"{run}/mart").select(
        "month", "dau", "mau", "dau_mau_ratio")


def stream_daily_active_watermark(spark: SparkSession, raw_dir: str) -> DataFrame:
    run = _stream_run(spark, "stream_daily_active_watermark")
    for _ in range(2):
        jobs.daily_active_with_watermark(
            stream_feed(spark, raw_dir, "usage_events"), f"{run}/daily", Warehouse(spark, run), f"{run}/checkpoint")
    return spark.read.schema("event_date date, dau bigint").parquet(f"{run}/daily")


def stream_payments_monthly(spark: SparkSession, raw_dir: str) -> DataFrame:
    run = _stream_run(spark, "stream_payments_monthly")
    for _ in range(2):
        jobs.payments_monthly_stream(stream_feed(spark, raw_dir, "payments"), f"{run}/mart", f"{run}/checkpoint")
    return spark.read.parquet(f"{run}/mart")


def stream_user_sessions(spark: SparkSession, raw_dir: str) -> DataFrame:
    run = _stream_run(spark, "stream_user_sessions")
    wh = Warehouse(spark, run)
    for _ in range(2):
        sessions.keep_sessions(stream_feed(spark, raw_dir, "activity_log"), wh, f"{run}/checkpoint")
    return sessions.current_sessions(spark, wh)


def customer_history(spark: SparkSession, raw_dir: str) -> DataFrame:
    run = _stream_run(spark, "customer_history")
    wh = Warehouse(spark, run)
    for _ in range(2):
        history.keep_history(stream_feed(spark, raw_dir, "customer_deliveries"), wh, f"{run}/checkpoint")
    return history.customer_versions(wh)


# Approximate metrics.


def approx_user_retention_monthly(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Stores a summary of each month, then compares the stored summaries."""
    wh = warehouse_for(spark, "approx_user_retention_monthly")
    wh.append(approx.month_summaries(typed(spark, raw_dir, "usage_events")), "state.month_users")
    return approx.approx_user_retention_monthly(wh.read("state.month_users"))


def approx_dau_mau_monthly(spark: SparkSession, raw_dir: str) -> DataFrame:
    return approx.approx_dau_mau_monthly(typed(spark, raw_dir, "usage_events"))


def approx_event_count_quantiles(spark: SparkSession, raw_dir: str) -> DataFrame:
    return approx.approx_event_count_quantiles(typed(spark, raw_dir, "usage_events"))


def approx_heavy_users(spark: SparkSession, raw_dir: str) -> DataFrame:
    return approx.approx_heavy_users(typed(spark, raw_dir, "usage_events"))


# Account structure and learned models.


def duplicate_account_groups(spark: SparkSession, raw_dir: str) -> DataFrame:
    scratch_root(spark)
    return accounts.duplicate_account_groups(typed(spark, raw_dir, "users"))


def customer_state_steady_share(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Long-run share of each lifecycle state, next to the share observed in the last month."""
    subs = typed(spark, raw_dir, "subscriptions")
    last = models.present_month(subs)
    schema = "state string, steady_share double, current_share double, transitions bigint"
    if last is None:
        return spark.createDataFrame([], schema)
    states = accounts.monthly_states(subs, last)
    moves = {(r["from_state"], r["to_state"]): r["moves"] for r in accounts.transition_counts(states).collect()}
    steady = accounts.steady_shares(moves)
    current = states.where(F.col("month") == F.lit(last)).groupBy("state").agg(F.count(F.lit(1)).alias("n"))
    steady_df = spark.createDataFrame(
        [(s, steady[s], sum(n for (a, _), n in moves.items() if a == s)) for s in accounts.STATES],
        "state string, steady_share double, transitions bigint")
    total = current.agg(F.sum("n").alias("total")).select(F.lit(1).alias("_one"), "total")
    shares = current.select(F.lit(1).alias("_one"), "state", "n").join(total, "_one").select(
        "state", (F.col("n") / F.col("total")).alias("current_share"))
    return steady_df.join(shares, "state", "left").select(
        "state", "steady_share", F.coalesce("current_share", F.lit(0.0)).alias("current_share"), "transitions")


def churn_risk_scores(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Stores the features first, as learning and scoring read them several times."""
    subs = typed(spark, raw_dir, "subscriptions")
    wh = warehouse_for(spark, "churn_risk_scores")
    wh.replace(models.churn_features(
        subs, typed(spark, raw_dir, "payments"), typed(spark, raw_dir, "usage_events"), typed(spark, raw_dir, "users")), "state.churn_features", count_rows=False)
    return models.churn_risk_scores(wh.read("state.churn_features"), models.present_month(subs))


def customer_value_forecast(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Stores the features first, as learning and scoring read them several times."""
    subs = typed(spark, raw_dir, "subscriptions")
    wh = warehouse_for(spark, "customer_value_forecast")
    wh.replace(models.value_features(subs, typed(spark, raw_dir, "payments")), "state.value_features", count_rows=False)
    return models.customer_value_forecast(wh.read("state.value_features"), models.present_month(subs))


def mrr_forecast(spark: SparkSession, raw_dir: str) -> DataFrame:
    subs = typed(spark, raw_dir, "subscriptions")
    return models.mrr_forecast(gold.mrr_monthly(subs), models.present_month(subs))


def usage_anomaly_days(spark: SparkSession, raw_dir: str) -> DataFrame:
    return models.usage_anomaly_days(gold.daily_active_users(typed(spark, raw_dir, "usage_events")))


def subscription_overlap_pairs(spark: SparkSession, raw_dir: str) -> DataFrame:
    return revenue.subscription_overlap_pairs(typed(spark, raw_dir, "subscriptions"))


def net_revenue_retention_monthly(spark: SparkSession, raw_dir: str) -> DataFrame:
    return revenue.net_revenue_retention_monthly(typed(spark, raw_dir, "subscriptions"))


def mrr_by_cohort_monthly(spark: SparkSession, raw_dir: str) -> DataFrame:
    return revenue.mrr_by_cohort_monthly(typed(spark, raw_dir, "subscriptions"))


def payment_recovery_monthly(spark: SparkSession, raw_dir: str) -> DataFrame:
    return payments.payment_recovery_monthly(typed(spark, raw_dir, "payments"))
