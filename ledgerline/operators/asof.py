"""As-of matching: for each event, the latest keyed row at or before its date.

Spark has no as-of join, and a window over all rows of a key would put a hot
key's whole history into one task.  Instead the match is computed once per
distinct (key, date) of the events: those pairs and the candidate (key, date)
starts are both bounded per key by the number of calendar days, so the
per-key window stays small however many events a key has.  The answers are
then joined back to the events on (key, date), an equi-join with one row per
key on the answer side.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def asof_match(
    events: DataFrame,
    candidates: DataFrame,
    key: str,
    event_date: str,
    candidate_date: str,
    candidate_id: str,
    matched: str = "matched_id",
) -> DataFrame:
    """`events` with `matched`: the candidate id of the same key with the latest date on or before
    the event date, ties to the smallest id (NULL ids last); NULL when none or when the key or date is NULL."""
    best = (
        candidates.where(F.col(key).isNotNull() & F.col(candidate_date).isNotNull())
        .groupBy(key, F.col(candidate_date).alias("_d"))
        .agg(F.struct(F.min(candidate_id).alias("id")).alias("_cand"))
    )
    asked = (
        events.where(F.col(key).isNotNull() & F.col(event_date).isNotNull())
        .select(key, F.col(event_date).alias("_d"))
        .distinct()
    )
    # Candidates sort before events on the same date, so "on or before" holds.  A candidate is
    # wrapped in a struct so that a candidate whose id is NULL still counts as the latest one.
    timeline = best.select(key, "_d", F.lit(0).alias("_kind"), "_cand").unionByName(
        asked.select(key, "_d", F.lit(1).alias("_kind"), F.lit(None).cast("struct<id:string>").alias("_cand"))
    )
    w = Window.partitionBy(key).orderBy("_d", "_kind").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    answers = timeline.select(
        key, "_d", "_kind", F.last("_cand", ignorenulls=True).over(w).alias("_answer")
    ).where(F.col("_kind") == 1).select(F.col(key).alias("_k"), "_d", F.col("_answer.id").alias("_answer"))
    cond = (F.col(key) == F.col("_k")) & (F.col(event_date) == F.col("_d"))
    return events.join(answers, cond, "left").drop("_k", "_d").withColumnRenamed("_answer", matched)
