"""Distinct counts in bounded memory.

Spark's HyperLogLog sketches (Apache DataSketches) merge: a sketch per day
unions into a sketch per month without revisiting the rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def daily_and_monthly_distinct(df: DataFrame, day: str, value: str, lg_k: int = 14) -> DataFrame:
    """(month, day_estimates_mean, month_estimate) from one HLL sketch per day.

    lg_k = 14 gives a relative standard error near 0.8%; small sets are held
    exactly by the sketch's list and set modes.
    """
    daily = df.groupBy(day).agg(F.hll_sketch_agg(value, lg_k).alias("_sk"))
    return daily.groupBy(F.trunc(day, "month").alias("month")).agg(
        F.avg(F.hll_sketch_estimate("_sk")).alias("dau"),
        F.hll_sketch_estimate(F.hll_union_agg("_sk")).alias("mau"),
    )
