"""Data-quality rules and audit records.

A rule returns the offending rows of its table unchanged (all columns), so the
same rows can be inspected, counted or turned into audit records.  Rules never
drop or fix rows: flagged rows stay in silver.

Key rules aggregate before they join.  Duplicate keys are found by counting
rows per key (combined map-side, so a hot key costs one row per task), and
the rows are then matched back with a semi join; orphans are found with an
anti join against the parent's distinct keys.  Adaptive execution broadcasts
the key side when its measured size is small and splits skewed partitions of
the row side otherwise.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerline.functions.text import row_to_json


def duplicate_key_rows(df: DataFrame, key: str) -> DataFrame:
    """Every row whose `key` value occurs in two or more rows; NULL keys equal each other."""
    repeated = (
        df.groupBy(key)
        .agg(F.count(F.lit(1)).alias("_rows"))
        .where(F.col("_rows") > 1)
        .select(F.col(key).alias("_dup_key"))
    )
    return df.join(repeated, df[key].eqNullSafe(repeated["_dup_key"]), "left_semi")


def orphan_rows(child: DataFrame, parent: DataFrame, key: str, parent_key: str | None = None,
                null_matches_null: bool = True) -> DataFrame:
    """Child rows whose `key` equals no parent key.

    With `null_matches_null` a NULL child key is an orphan unless the parent
    also holds a NULL key; otherwise NULL child keys are always orphans.
    """
    pk = parent_key or key
    keys = parent.select(F.col(pk).alias("_parent_key"))
    if null_matches_null:
        keys = keys.distinct()
        cond = child[key].eqNullSafe(keys["_parent_key"])
    else:
        keys = keys.where(F.col("_parent_key").isNotNull()).distinct()
        cond = child[key] == keys["_parent_key"]
    return child.join(keys, cond, "left_anti")


def rows_where(df: DataFrame, condition: Column) -> DataFrame:
    """Rows for which `condition` is true (NULL counts as passing)."""
    return df.where(F.coalesce(condition, F.lit(False)))


@dataclass(frozen=True)
class Rule:
    table_name: str
    rule_name: str
    reason: str


def audit_records(rule: Rule, flagged: DataFrame) -> DataFrame:
    """(table_name, rule_name, rejected_reason, row_data) for each flagged row."""
    return flagged.select(
        F.lit(rule.table_name).alias("table_name"),
        F.lit(rule.rule_name).alias("rule_name"),
        F.lit(rule.reason).alias("rejected_reason"),
        row_to_json(flagged).alias("row_data"),
    )


def stamp(records: DataFrame, at: dt.datetime) -> DataFrame:
    """Add rejected_at, one write time shared by every record of a write."""
    return records.withColumn("rejected_at", F.lit(at).cast("timestamp"))
