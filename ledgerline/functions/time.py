"""Month arithmetic on dates; months are keyed by their first day."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def month_start(c: Column | str) -> Column:
    return F.trunc(F.col(c) if isinstance(c, str) else c, "month")


def next_month(c: Column | str) -> Column:
    return F.add_months(F.col(c) if isinstance(c, str) else c, 1)


def prev_month(c: Column | str) -> Column:
    return F.add_months(F.col(c) if isinstance(c, str) else c, -1)


def month_label(c: Column | str) -> Column:
    """Month as 'yyyy-MM' text."""
    return F.date_format(F.col(c) if isinstance(c, str) else c, "yyyy-MM")
