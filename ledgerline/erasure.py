"""Erasing customers from every layer.

Bronze and silver tables are rewritten without the customers' rows, the audit log without records whose payload is an erased
row, and the marts are built again. The versions that these writes replaced still hold the erased rows, so they are removed
last: a stop on the way leaves the old tables readable, and erasing again finishes the work.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline import refresh
from ledgerline.functions.text import row_to_json
from ledgerline.schemas import AUDIT_SCHEMA, FEEDS, feed_schema
from ledgerline.sources.warehouse import Warehouse


def fully_erased_users(users: DataFrame, customers: DataFrame) -> DataFrame:
    """(user_id) of users all of whose rows belong to the given customers; a row without a customer keeps its user."""
    own = users.where("user_id is not null").groupBy("user_id", "customer_id").agg(F.count("*").alias("rows"))
    asked = customers.select("customer_id", F.lit(True).alias("asked"))
    return own.join(asked, "customer_id", "left").groupBy("user_id").agg(
        F.bool_and(F.coalesce("asked", F.lit(False))).alias("gone")).where("gone").select("user_id")


def erase_customers(wh: Warehouse, customers: DataFrame) -> list[tuple[str, int, int, int]]:
    """Erase the customers named by `customer_id`, exact text, from all stored tables.

    Their customers, users, subscriptions and payments rows go, and the usage events of users who belonged to no one else.
    Returns (table, rows before, rows erased, rows left) of each bronze and silver table and the audit log. Afterwards no file
    that this warehouse object wrote holds an erased row.
    """
    customers = customers.where("customer_id is not null").select("customer_id").distinct()
    users = fully_erased_users(refresh.read_silver(wh, "users"), customers)
    report, payloads = [], []
    for layer in ("bronze", "silver"):
        for feed in FEEDS:
            table = f"{layer}.{feed}"
            key, gone = ("user_id", users) if feed == "usage_events" else ("customer_id", customers)
            stored = wh.read(table, feed_schema(feed)) if layer == "bronze" else refresh.read_silver(wh, feed)
            if layer == "silver":
                erased = stored.join(gone, key, "left_semi").select(stored.columns)
                payloads.append(erased.select(F.lit(table).alias("table_name"), row_to_json(erased).alias("row_data")))
            before = stored.count()
            left = wh.replace(stored.join(gone, key, "left_anti").select(stored.columns), table, refresh.YEAR_SPLIT.get(feed) if layer == "silver" else None)
            report.append((table, before, before - left, left))
    log = wh.read(refresh.AUDIT_TABLE, AUDIT_SCHEMA)
    before, kept = log.count(), log
    for erased in payloads:
        kept = kept.join(erased, ["table_name", "row_data"], "left_anti")
    left = wh.replace_appended(kept.select(log.columns), refresh.AUDIT_TABLE)
    report.append((refresh.AUDIT_TABLE, before, before - left, left))
    refresh.refresh_gold(wh)
    for table in [name for name, *_ in report] + list(refresh.GOLD_TABLES):
        wh.remove_versions(table, dt.datetime.max.replace(tzinfo=dt.timezone.utc))
    return report
