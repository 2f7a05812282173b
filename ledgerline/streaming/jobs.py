"""Streaming jobs.  Each runs to the end of the available input and returns the finished query.

`trigger_once=True` (the default) processes what has arrived and stops, the
way a scheduled job would; a long-running job passes False and keeps the
returned query running.
"""

from __future__ import annotations

import hashlib
from collections import defaultdict
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ledgerline.operators.quality import audit_records
from ledgerline.plans import gold, payments, quality, silver
from ledgerline.refresh import write_audit
from ledgerline.schemas import SILVER_SCHEMAS
from ledgerline.sources.csv_feed import CSV_READ_OPTIONS, read_csv_feed
from ledgerline.sources.warehouse import Warehouse


def _start(writer, trigger_once: bool) -> StreamingQuery:
    writer = writer.trigger(availableNow=True) if trigger_once else writer.trigger(processingTime="30 seconds")
    query = writer.start()
    if trigger_once:
        query.awaitTermination()
    return query


def _overwrite_partitions(df: DataFrame, path: str, partition_by: list[str]) -> None:
    (
        df.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*partition_by)
        .parquet(path)
    )


def ingest_csv_files(
    spark: SparkSession, folder: str, feed: str, table_path: str, checkpoint: str, max_files: int = 200, trigger_once: bool = True
) -> StreamingQuery:
    """Append the headed CSV files arriving in `folder` to a bronze table, each file once, whatever their column order.

    The stream carries file names only.  Each batch, of at most `max_files`
    files, looks at their headers, lets tasks read the files of each header
    together, and overwrites its own partition (batch_id), so a batch replayed
    after a failure is written once.
    """
    files = spark.readStream.format("binaryFile").schema("path string, modificationTime timestamp, length long, content binary")
    names = files.option("maxFilesPerTrigger", str(max_files)).load(folder).select("path")

    def per_batch(batch: DataFrame, batch_id: int) -> None:
        session, by_header = batch.sparkSession, defaultdict(list)
        for row in batch.collect():
            by_header[tuple(session.read.options(**CSV_READ_OPTIONS).csv(row["path"]).columns)].append(row["path"])
        if by_header:
            rows = reduce(DataFrame.unionByName, [read_csv_feed(session, paths, feed) for paths in by_header.values()])
            _overwrite_partitions(rows.withColumn("batch_id", F.lit(batch_id)), table_path, ["batch_id"])

    return _start(names.writeStream.foreachBatch(per_batch).option("checkpointLocation", checkpoint), trigger_once)


def silver_events_with_audit(
    bronze_stream: DataFrame, silver_path: str, wh: Warehouse, checkpoint: str, trigger_once: bool = True
) -> StreamingQuery:
    """Type usage events per micro-batch and log negative counts to the warehouse's audit log.

    Each batch writes silver rows into its own partition and audit records as
    its own run, named after the checkpoint folder and the batch, so a batch
    replayed after a failure is written once.
    """
    stream = hashlib.sha256(checkpoint.encode()).hexdigest()[:16]

    def per_batch(batch: DataFrame, batch_id: int) -> None:
        typed = silver.silver_usage_events(batch).withColumn("batch_id", F.lit(batch_id))
        _overwrite_partitions(typed, silver_path, ["batch_id"])
        stored = batch.sparkSession.read.schema(SILVER_SCHEMAS["usage_events"]).parquet(f"{silver_path}/batch_id={batch_id}")
        write_audit(wh, audit_records(quality.EVENT_COUNT, quality.negative_event_counts(stored)), run=f"{stream}-{batch_id}")

    writer = bronze_stream.writeStream.foreachBatch(per_batch).option("checkpointLocation", checkpoint)
    return _start(writer, trigger_once)


def dau_mau_incremental(
    bronze_stream: DataFrame, masks_path: str, mart_path: str, checkpoint: str, trigger_once: bool = True
) -> StreamingQuery:
    """Keep the DAU/MAU mart current as events arrive, late rows included.

    Each batch reduces its activity to one active-days bit mask per
    (month, user) and appends the masks to a table partitioned by month; it
    then recomputes only the months the batch touched from that table and
    overwrites those months of the mart.  Masks merge by OR, so repeated rows
    and a replayed batch change nothing.  The state is a table on shared
    storage with one row per user and month per batch (compactable by OR-ing),
    not executor memory, so it grows with the data without limits on a state
    store.
    """

    def per_batch(batch: DataFrame, batch_id: int) -> None:
        typed = silver.silver_usage_events(batch)
        act = typed.where((F.col("event_count") > 0) & F.col("event_date").isNotNull())
        masks = gold.user_month_masks(act.select("event_date", "user_id"))
        masks.persist()
        masks.write.mode("append").partitionBy("month").parquet(masks_path)
        # At most one value per calendar month.
        touched = [r["month"] for r in masks.select("month").distinct().collect()]
        masks.unpersist()
        if not touched:
            return
        stored = batch.sparkSession.read.parquet(masks_path).where(F.col("month").isin(touched))
        _overwrite_partitions(gold.dau_mau_from_masks(stored), mart_path, ["month"])

    writer = bronze_stream.writeStream.foreachBatch(per_batch).option("checkpointLocation", checkpoint)
    return _start(writer, trigger_once)


def daily_active_with_watermark(
    bronze_stream: DataFrame, out_path: str, wh: Warehouse, checkpoint: str, lateness: str = "3 days", trigger_once: bool = True
) -> StreamingQuery:
    """Daily active users, finalised once the event-time watermark passes the day.

    Rows dated more than `lateness` behind the latest day seen are dropped;
    state for a day is freed once the watermark passes it.  Rows dated after
    today are mistyped: they are left out, so they never move the watermark,
    and a second query with a checkpoint of its own (`<checkpoint>-audit`)
    writes them to the warehouse's audit log.
    """
    typed = silver.silver_usage_events(bronze_stream)
    stream = hashlib.sha256(f"{checkpoint}-audit".encode()).hexdigest()[:16]

    def log_left_out(batch: DataFrame, batch_id: int) -> None:
        write_audit(wh, audit_records(quality.EVENT_DATE, batch), run=f"{stream}-{batch_id}")

    left_out = typed.where(F.col("event_date") > F.current_date()).writeStream.foreachBatch(log_left_out)
    _start(left_out.option("checkpointLocation", f"{checkpoint}-audit"), trigger_once)
    act = typed.where((F.col("event_count") > 0) & (F.col("event_date") <= F.current_date()) & F.col("user_id").isNotNull())
    timed = act.select(F.col("event_date").cast("timestamp").alias("event_time"), "user_id").withWatermark(
        "event_time", lateness)
    daily = (
        timed.dropDuplicatesWithinWatermark(["event_time", "user_id"])
        .groupBy(F.window("event_time", "1 day"))
        .agg(F.count(F.lit(1)).alias("dau"))
        .select(F.col("window.start").cast("date").alias("event_date"), "dau")
    )
    writer = daily.writeStream.format("parquet").outputMode("append").option("checkpointLocation", checkpoint).option(
        "path", out_path)
    return _start(writer, trigger_once)


def payments_monthly_stream(
    bronze_stream: DataFrame, mart_path: str, checkpoint: str, trigger_once: bool = True
) -> StreamingQuery:
    """Payment counts and amounts per month and status, kept current as payments arrive.

    The aggregation state is one row per (month, status); each batch rewrites
    the small mart whole.
    """
    mart = payments.payments_monthly(silver.silver_payments(bronze_stream))

    def per_batch(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(mart_path)

    writer = mart.writeStream.outputMode("complete").foreachBatch(per_batch).option("checkpointLocation", checkpoint)
    return _start(writer, trigger_once)

