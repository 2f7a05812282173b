"""Rows dealt by key to a fixed number of tasks.

Spark merges small shuffle partitions by their compressed size. Rows of few keys, such as the active days of users, take up to
fifty times as much memory once they are unpacked, so a merged partition can need gigabytes. Partitions of a given number are
left apart, and rows that are dealt out before they are grouped need no memory in the tasks that read them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame


def by_key(rows: DataFrame, *keys: str) -> DataFrame:
    """The same rows, those of equal keys in one task, over as many tasks as the session has shuffle partitions."""
    return rows.repartition(int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions")), *keys)
