"""User sessions from a stream of timed actions that arrive in any order.

Lateness is judged by each row's own two times, so no watermark decides it and the order of arrival never matters. A batch
reduces its rows to one row for each user and half hour with actions: first, last and number. Such rows merge by minimum,
maximum and sum, and actions within one half hour always share a session, so nothing else has to be kept. A user with a
twentieth of all rows has at most 48 of them a day.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from ledgerline.functions import sql_text as q
from ledgerline.functions.parse import parse_time
from ledgerline.sources.warehouse import Warehouse
from ledgerline.streaming.jobs import _start

SLOTS, LATE_ROWS = "activity.slots", "activity.late_rows"
_SLOT_SCHEMA = "user_id string, day date, half_hour int, first timestamp_ntz, last timestamp_ntz, activity_rows bigint"


def activity_slots(timed: DataFrame) -> DataFrame:
    """One row for each user and half hour; combined before the shuffle."""
    half_hour = F.hour("occurred_at") * 2 + F.floor(F.minute("occurred_at") / 30).cast("int")
    return timed.groupBy("user_id", F.to_date("occurred_at").alias("day"), half_hour.alias("half_hour")).agg(
        F.min("occurred_at").alias("first"), F.max("occurred_at").alias("last"), F.count("*").alias("activity_rows"))


def user_sessions(slots: DataFrame) -> DataFrame:
    """(user_id, session_start, session_end, activity_rows) from the slots of any number of batches.

    A session goes on while each action follows the one before by 30 minutes or less.
    """
    merged = slots.groupBy("user_id", "day", "half_hour").agg(
        F.min("first").alias("first"), F.max("last").alias("last"), F.sum("activity_rows").alias("activity_rows"))
    in_time = Window.partitionBy("user_id").orderBy("first")
    begins = F.coalesce(F.col("first") > F.lag("last").over(in_time) + F.expr("INTERVAL 30 MINUTES"), F.lit(True))
    numbered = merged.withColumn("begins", begins).withColumn("session", F.sum(F.col("begins").cast("int")).over(in_time))
    return numbered.groupBy("user_id", "session").agg(
        F.min("first").alias("session_start"), F.max("last").alias("session_end"), F.sum("activity_rows").alias("activity_rows")).drop("session")


def keep_sessions(bronze_stream: DataFrame, wh: Warehouse, checkpoint: str, lateness: str = "2 HOURS", trigger_once: bool = True) -> StreamingQuery:
    """Take in the activity log as it arrives; `current_sessions` gives the sessions at any time.

    Rows received more than `lateness` after they occurred are set aside in a table of their own. Rows without a user or a
    time belong to no session. A batch writes its rows as runs named after itself, so one replayed after a failure counts once.
    """
    stream = hashlib.sha256(checkpoint.encode()).hexdigest()[:16]

    def per_batch(batch: DataFrame, batch_id: int) -> None:
        timed = batch.withColumn("occurred_at", parse_time("occurred_at")).withColumn("received_at", parse_time("received_at"))
        timed = timed.where("user_id is not null and occurred_at is not null")
        late = F.coalesce(F.col("received_at") > F.col("occurred_at") + F.expr(f"INTERVAL {lateness}"), F.lit(False))
        wh.append(timed.where(late), LATE_ROWS, run=f"{stream}-{batch_id}")
        wh.append(activity_slots(timed.where(~late)), SLOTS, run=f"{stream}-{batch_id}")

    return _start(bronze_stream.writeStream.foreachBatch(per_batch).option("checkpointLocation", checkpoint), trigger_once)


def current_sessions(spark: SparkSession, wh: Warehouse) -> DataFrame:
    """Sessions of everything taken in so far."""
    return user_sessions(wh.read(SLOTS, StructType.fromDDL(_SLOT_SCHEMA)) if wh.exists(SLOTS) else spark.createDataFrame([], _SLOT_SCHEMA))


USER_SESSIONS_SQL = f"""
WITH a AS (SELECT user_id, {q.time('occurred_at')} AS o, {q.time('received_at')} AS r FROM ({q.bronze('activity_log')}) b),
kept AS (SELECT user_id, o FROM a WHERE user_id IS NOT NULL AND o IS NOT NULL AND (r IS NULL OR r <= o + INTERVAL 2 HOUR)),
begun AS (SELECT *, CASE WHEN o <= lag(o) OVER (PARTITION BY user_id ORDER BY o) + INTERVAL 30 MINUTE THEN 0 ELSE 1 END AS b FROM kept),
numbered AS (SELECT *, sum(b) OVER (PARTITION BY user_id ORDER BY o ROWS UNBOUNDED PRECEDING) AS s FROM begun)
SELECT user_id, min(o) AS session_start, max(o) AS session_end, count(*) AS activity_rows FROM numbered GROUP BY user_id, s
"""
