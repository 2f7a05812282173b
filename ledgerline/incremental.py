"""Gold marts kept up to date from newly arrived rows alone.

Each arrival is reduced to small rows that merge with those of other arrivals whatever the order: amounts add up, months of
customers are a set, and days of users are bits. They are appended under the arrival's name, and a ledger holds the names
applied so far, so an arrival delivered again changes nothing and one stopped halfway is simply applied again. The marts are
built from these rows; raw rows of earlier arrivals are never read again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ledgerline.operators.months import expand_months
from ledgerline.operators.movement import flag_months, monthly_customer_counts
from ledgerline.plans import gold
from ledgerline.sources.warehouse import Warehouse

LEDGER = "state.arrivals"
STATE_SCHEMAS = {
    "state.subscription_months": "month date, subscription_id string, amount decimal(28,2)",
    "state.customer_months": "customer_id string, month date",
    "state.user_months": "month date, user_id string, days bigint",
}


def _partial_rows(subscriptions: DataFrame, events: DataFrame) -> dict[str, DataFrame]:
    """What the typed rows of one arrival add to each state table."""
    billed = expand_months(gold.active_subscriptions(subscriptions).select("subscription_id", "start_date", "end_date", "monthly_amount"))
    return {
        "state.subscription_months": billed.groupBy("month", "subscription_id").agg(F.sum("monthly_amount").cast("decimal(28,2)").alias("amount")),
        "state.customer_months": expand_months(subscriptions.select("customer_id", "start_date", "end_date")).select("customer_id", "month").distinct(),
        "state.user_months": gold.user_month_masks(gold.engaged_events(events).select("event_date", "user_id")),
    }


def _merged(table: str, rows: DataFrame) -> DataFrame:
    """One row for each key, from the rows of any number of arrivals."""
    if table == "state.subscription_months":
        return rows.groupBy("month", "subscription_id").agg(F.sum("amount").cast("decimal(28,2)").alias("amount"))
    if table == "state.customer_months":
        return rows.distinct()
    return rows.groupBy("month", "user_id").agg(F.bit_or("days").alias("days"))


def _state(wh: Warehouse, table: str) -> DataFrame:
    return wh.read(table, StructType.fromDDL(STATE_SCHEMAS[table]))


def applied_arrivals(wh: Warehouse) -> set[str]:
    """Names of the arrivals applied so far, one for each delivery."""
    if not wh.exists(LEDGER):
        return set()
    return {r["arrival"] for r in wh.read(LEDGER).collect()}


def apply_arrival(wh: Warehouse, arrival: str, subscriptions: DataFrame, events: DataFrame) -> bool:
    """Take in one arrival's typed subscriptions and usage events and update the five marts; false if it was applied before."""
    if arrival in applied_arrivals(wh):
        return False
    for table, rows in _partial_rows(subscriptions, events).items():
        wh.append(rows, table, run=arrival)
    update_marts(wh)
    wh.append(wh.spark.createDataFrame([(arrival,)], "arrival string"), LEDGER, run=arrival)
    return True


def update_marts(wh: Warehouse) -> None:
    """Replace the five marts by what the state tables hold; the churn mart and dashboard follow from the other three."""
    billed = _merged("state.subscription_months", _state(wh, "state.subscription_months")).groupBy("month").agg(
        F.coalesce(F.sum("amount"), F.lit(0)).cast("decimal(28,2)").alias("mrr"), F.count("subscription_id").alias("active_subscriptions"))
    wh.replace(billed, "gold.mrr_monthly", count_rows=False)
    counts = monthly_customer_counts(flag_months(_state(wh, "state.customer_months")))
    wh.replace(counts.select("month", "active_customers", "new_customers", "churned_customers"), "gold.active_customers_monthly", count_rows=False)
    wh.replace(gold.churn_from_active(wh.read("gold.active_customers_monthly")), "gold.customer_churn_monthly", count_rows=False)
    wh.replace(gold.dau_mau_from_masks(_state(wh, "state.user_months")), "gold.dau_mau_monthly", count_rows=False)
    marts = (wh.read(f"gold.{m}") for m in ("mrr_monthly", "active_customers_monthly", "customer_churn_monthly", "dau_mau_monthly"))
    wh.replace(gold.dashboard_monthly(*marts), "gold.dashboard_monthly", count_rows=False)


def compact_state(wh: Warehouse) -> None:
    """Merge the rows of all arrivals into one for each key, so that the state grows with the keys and not the deliveries.

    Run it between arrivals: one that stopped halfway must be applied again first.
    """
    for table in STATE_SCHEMAS:
        wh.replace_appended(_merged(table, _state(wh, table)), table)
