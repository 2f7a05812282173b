"""Interval expansion: one row per calendar month an interval touches."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def expand_months(
    df: DataFrame,
    start: str = "start_date",
    end: str = "end_date",
    month: str = "month",
) -> DataFrame:
    """Add `month`, emitting each row once per month from its start month to its end month.

    Months compare after truncation to the first day, so both boundary months
    count and dates inverted within one month give that month.  A NULL end
    means the start month only; an end month before the start month and a NULL
    start give no rows.  The expansion is a narrow generator: no shuffle.
    """
    lo = F.trunc(F.col(start), "month")
    hi = F.trunc(F.coalesce(F.col(end), F.col(start)), "month")
    months = F.when(hi >= lo, F.sequence(lo, hi, F.expr("INTERVAL 1 MONTH")))
    return df.withColumn(month, F.explode(months))
