"""Streams restarted from their saved progress give the same result as one batch over the whole input."""

import os
import uuid

from ledgerline.plans import gold, silver
from ledgerline.refresh import AUDIT_TABLE
from ledgerline.schemas import FEED_COLUMNS
from ledgerline.sources.csv_feed import write_csv
from ledgerline.sources.warehouse import Warehouse
from ledgerline.streaming import jobs
from ledgerline.streaming.sources import stream_csv_feed, stream_feed

# Made-up events: two arrive late, one repeats, one has a negative count, one lacks a user.
WAVES = [
    [("E1", "U1", "login", "2024-01-01", "2"), ("E2", "U2", "login", "2024-01-02", "1"),
     ("E3", "U1", "login", "2024-02-01", "-1")],
    [("E4", "U3", "login", "2024-03-05", "3"), ("E5", "U2", "login", "2024-01-03", "1"),
     ("E5", "U2", "login", "2024-01-03", "1"), ("E6", None, "login", "2024-03-06", "4")],
]


def schema():
    return ", ".join(f"{c} string" for c in FEED_COLUMNS["usage_events"])


def test_stream_jobs_survive_restart(spark, tmp_path):
    run = str(tmp_path / uuid.uuid4().hex)
    incoming = f"{run}/incoming"
    os.makedirs(incoming)
    for i, wave in enumerate(WAVES):
        # The second file has its columns in another order.
        frame = spark.createDataFrame(wave, schema())
        write_csv(frame.coalesce(1), f"{run}/staged{i}")
        frame.select(frame.columns[:: 1 - 2 * i]).coalesce(1).write.mode("append").csv(f"{run}/csv", header=True)
        for name in os.listdir(f"{run}/staged{i}"):
            if name.endswith(".csv"):
                os.link(f"{run}/staged{i}/{name}", f"{incoming}/wave{i}-{name}")
        jobs.ingest_csv_files(spark, f"{run}/csv", "usage_events", f"{run}/bronze", f"{run}/ck_bronze")
        jobs.silver_events_with_audit(stream_csv_feed(spark, incoming, "usage_events"), f"{run}/silver",
                                      Warehouse(spark, run), f"{run}/ck_silver")
        jobs.dau_mau_incremental(stream_csv_feed(spark, incoming, "usage_events"), f"{run}/days", f"{run}/mart",
                                 f"{run}/ck_mart")
    everything = spark.createDataFrame([r for w in WAVES for r in w], schema())
    jobs.ingest_csv_files(spark, f"{run}/csv", "usage_events", f"{run}/bronze_at_once", f"{run}/ck_at_once")
    assert spark.read.parquet(f"{run}/bronze_at_once").count() == 7
    bronze = spark.read.parquet(f"{run}/bronze").drop("batch_id")
    assert sorted(map(tuple, bronze.collect())) == sorted(map(tuple, everything.collect()))
    assert spark.read.parquet(f"{run}/silver").count() == 7
    audit = Warehouse(spark, run).read(AUDIT_TABLE)
    assert audit.count() == 1 and audit.first()["rule_name"] == "EVENT_COUNT_NON_NEGATIVE"
    mart = spark.read.parquet(f"{run}/mart").select("month", "dau", "mau", "dau_mau_ratio")
    want = gold.dau_mau_monthly(silver.silver_usage_events(everything))
    assert sorted(map(tuple, mart.collect())) == sorted(map(tuple, want.collect()))


def test_watermark_drops_rows_later_than_the_bound(spark, tmp_path):
    run = str(tmp_path / uuid.uuid4().hex)
    incoming = f"{run}/incoming"
    os.makedirs(incoming)
    # Made-up events: the second wave carries one row dated far behind the first wave.
    waves = [
        [("A1", "U1", "login", "2024-01-01", "1"), ("A2", "U2", "login", "2024-01-10", "1")],
        [("B1", "U3", "login", "2024-01-02", "1"), ("B2", "U4", "login", "2024-01-20", "1"),
         ("B3", "U5", "login", "2024-01-10", "1")],
    ]
    for i, wave in enumerate(waves):
        write_csv(spark.createDataFrame(wave, schema()).coalesce(1), f"{run}/staged{i}")
        for name in os.listdir(f"{run}/staged{i}"):
            if name.endswith(".csv"):
                os.link(f"{run}/staged{i}/{name}", f"{incoming}/wave{i}-{name}")
        jobs.daily_active_with_watermark(
            stream_csv_feed(spark, incoming, "usage_events"), f"{run}/daily", Warehouse(spark, run), f"{run}/ck", lateness="3 days")
    daily = {str(r["event_date"]): r["dau"] for r in spark.read.parquet(f"{run}/daily").collect()}
    assert "2024-01-02" not in daily
    assert daily.get("2024-01-01") == 1
    assert daily.get("2024-01-10") == 2


def test_stream_reads_a_feed_of_part_files_and_ignores_days_to_come(spark, tmp_path):
    rows = [(f"E{i}", f"U{i % 4}", "login", f"2024-01-{1 + i % 20:02d}", "1") for i in range(60)] + [("F", "U1", "login", "2099-12-31", "1")]
    spark.createDataFrame(rows, schema()).repartition(3).write.parquet(f"{tmp_path}/feeds/raw_usage_events.parquet")
    stream = stream_feed(spark, f"{tmp_path}/feeds", "usage_events", max_files=1)
    jobs.daily_active_with_watermark(stream, f"{tmp_path}/daily", Warehouse(spark, str(tmp_path)), f"{tmp_path}/ck", lateness="30 days")
    audit = Warehouse(spark, str(tmp_path)).read(AUDIT_TABLE).collect()
    assert [r.rule_name for r in audit] == ["EVENT_DATE_NOT_AFTER_TODAY"] and "2099-12-31" in audit[0].row_data
    events = stream_feed(spark, f"{tmp_path}/feeds", "usage_events")
    jobs.silver_events_with_audit(events, f"{tmp_path}/silver", Warehouse(spark, str(tmp_path)), f"{tmp_path}/ck2")
    assert spark.read.parquet(f"{tmp_path}/silver").count() == 61
    days = [r["event_date"] for r in spark.read.schema("event_date date, dau long").parquet(f"{tmp_path}/daily").collect()]
    assert all(day.year == 2024 for day in days)
