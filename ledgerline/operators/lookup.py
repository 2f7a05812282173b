"""Dimension lookups that stay one row per key."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def unanimous_attribute(dim: DataFrame, key: str, attr: str) -> DataFrame:
    """(key, attr) per non-NULL key: the value all the key's rows agree on, else NULL.

    A key whose rows disagree, or carry a NULL value, gets NULL.  The result has
    exactly one row per key, so joining it never multiplies fact rows.
    """
    return (
        dim.where(F.col(key).isNotNull())
        .groupBy(key)
        .agg(
            F.when(
                (F.count(F.lit(1)) == F.count(attr)) & (F.min(attr) == F.max(attr)),
                F.min(attr),
            ).alias(attr)
        )
    )


def user_customers(users: DataFrame) -> DataFrame:
    """(user_id, customer_id): every distinct non-NULL customer a non-NULL user's rows name."""
    return (
        users.where(F.col("user_id").isNotNull() & F.col("customer_id").isNotNull())
        .select("user_id", "customer_id")
        .distinct()
    )
