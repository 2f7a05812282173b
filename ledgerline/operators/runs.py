"""Runs of consecutive days or months (gaps and islands).

Rows are first reduced to distinct (entity, period) pairs; the window then
partitions by entity over at most one row per calendar period, so a hot entity
costs no more than any other.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def month_index(c: Column) -> Column:
    return F.year(c) * 12 + F.month(c)


def day_index(c: Column) -> Column:
    return F.unix_date(c)


def consecutive_runs(pairs: DataFrame, entity: str, period: str, index) -> DataFrame:
    """(entity, run_start, run_end, length) for each maximal run of consecutive periods.

    `pairs` holds distinct (entity, period) rows; `index` maps a period to an
    integer that grows by one per consecutive period.
    """
    w = Window.partitionBy(entity).orderBy(period)
    island = index(F.col(period)) - F.row_number().over(w)
    return (
        pairs.select(entity, period, island.alias("_island"))
        .groupBy(entity, "_island")
        .agg(
            F.min(period).alias("run_start"),
            F.max(period).alias("run_end"),
            F.count(F.lit(1)).cast("int").alias("length"),
        )
        .drop("_island")
    )
