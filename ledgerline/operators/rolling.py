"""Distinct counts over trailing day windows, for every calendar day.

A user is active in the trailing window of length L ending on day t when it
has an activity day in [t - L + 1, t].  Per user, activity days closer than L
apart merge into one covered interval [first, last + L - 1]; the count for a
day is then the number of intervals covering it, a running sum of +1/-1
boundary markers over the calendar.  Work is proportional to the distinct
(user, day) pairs, not to pairs times L: one window pass per user (at most
one row per calendar day) finds the ends of the intervals of every length.
The final running sum runs over one row per calendar day between the first
and last activity, which the calendar bounds.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def interval_marks(user_days: DataFrame, user: str, day: str, lengths: dict[str, int]) -> DataFrame:
    """(day, name, delta): +1 where a merged covered interval starts, -1 the day after it ends; NULL users mark nothing.

    An interval starts with a day that the user's day before is too far from, and ends with one that the next is too far from.
    """
    w = Window.partitionBy(user).orderBy(day)
    before, after = F.date_diff(F.col(day), F.lag(day).over(w)), F.date_diff(F.lead(day).over(w), F.col(day))
    near = user_days.where(F.col(user).isNotNull()).select(day, before.alias("_before"), after.alias("_after"))
    marks = []
    for name, length in lengths.items():
        for gap, at, delta in (("_before", F.col(day), 1), ("_after", F.date_add(day, length), -1)):
            marks.append(F.when(F.coalesce(F.col(gap) >= length, F.lit(True)), F.struct(at.alias("day"), F.lit(name).alias("name"), F.lit(delta).alias("delta"))))
    return near.select(F.inline(F.array_compact(F.array(*marks))))


def trailing_distinct_counts(
    user_days: DataFrame, user: str, day: str, lengths: dict[str, int], calendar: DataFrame | None = None,
    out_day: str = "day",
) -> DataFrame:
    """(out_day, <name> per length) for every day of `calendar` (default: first to last day of `user_days`).

    Counts distinct non-NULL users; rows with a NULL user only extend the calendar.
    """
    if calendar is None:
        bounds = user_days.agg(F.min(day).alias("lo"), F.max(day).alias("hi"))
        calendar = bounds.select(F.explode(F.sequence("lo", "hi")).alias(out_day))
    marks = interval_marks(user_days, user, day, lengths)
    deltas = marks.groupBy(F.col("day").alias(out_day)).agg(
        *[F.sum(F.when(F.col("name") == name, F.col("delta"))).alias(f"_{name}") for name in lengths]
    )
    # One row per calendar day: a running sum over days only.
    w = Window.orderBy(out_day).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return calendar.join(deltas, out_day, "left").select(
        out_day,
        *[F.sum(F.coalesce(F.col(f"_{name}"), F.lit(0))).over(w).cast("bigint").alias(name) for name in lengths],
    )
