"""Erasure, removal of old versions, marts from arrivals, names in SQL and sessions, on rows made up for the tests."""

import datetime as dt
import glob
import random

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from ledgerline import erasure, incremental, refresh
from ledgerline import queries as Q
from ledgerline.plans import lifecycle, silver
from ledgerline.schemas import FEED_COLUMNS, FEEDS, feed_schema
from ledgerline.sources.csv_feed import load_bronze
from ledgerline.sources.warehouse import Warehouse
from ledgerline.streaming import sessions

ROWS = {
    "customers": [("C1", "One", None, "IN", "2024-01-05", "Pro"), ("C2", "Two", None, "IN", "2024-02-05", None), ("C2", "Two", None, "IN", "2023-12-01", "Pro")],
    "users": [("U1", "C1", None, None, None, None), ("U2", "C2", None, None, None, None), ("U3", "C2", None, None, None, None), ("U3", "C1", None, None, None, None),
              ("U4", "C2", None, None, None, None), ("U4", None, None, None, None, None), (None, "C2", None, None, None, None)],
    "subscriptions": [("S1", "C1", "Pro", "2024-01-05", "2024-03-01", "10", "active"), ("S2", "C2", "Pro", "2024-01-05", None, "-4", "active"), ("S3", None, "Pro", "2024-01-05", None, "5", "active")],
    "payments": [("P1", "C1", "S1", "2024-01-06", "25", "card", "succeeded"), ("P2", "C2", "S2", "2024-01-06", "0", "card", "succeeded")],
    "usage_events": [(f"E{i}", f"U{i}", "login", "2024-01-0" + str(i), c) for i, c in ((1, "2"), (2, "-1"), (3, "1"), (4, "1"))] + [("E9", None, "login", "2024-01-09", "1")],
}


@pytest.fixture
def frames(spark):
    return {feed: spark.createDataFrame(ROWS[feed], feed_schema(feed)) for feed in FEEDS}


def test_erased_customers_leave_no_trace(spark, frames, tmp_path):
    wh = Warehouse(spark, str(tmp_path))
    load_bronze(wh, frames)
    refresh.refresh_all(wh, lambda feed: wh.read(f"bronze.{feed}"))
    refresh.write_audit(wh, spark.createDataFrame([("silver.x", "R", "why", '{"customer_id":"C1"}')], "table_name string, rule_name string, rejected_reason string, row_data string"))
    requests = spark.createDataFrame([("C2",), ("C2",), (None,), ("c1",)], "customer_id string")
    report = {t: (before, gone, left) for t, before, gone, left in erasure.erase_customers(wh, requests)}
    for layer in ("bronze", "silver"):
        assert [report[f"{layer}.{feed}"] for feed in FEEDS] == [(3, 2, 1), (7, 4, 3), (3, 1, 2), (2, 1, 1), (5, 1, 4)]
    assert report[refresh.AUDIT_TABLE] == (7, 5, 2) and wh.read("gold.mrr_monthly").count() == 3
    files = glob.glob(f"{tmp_path}/**/*.parquet", recursive=True)
    assert files and not any(x in str(pq.read_table(f, partitioning=None).to_pylist()) for f in files for x in ("C2", "U2", "S2", "P2", "E2"))
    refresh.refresh_all(wh, lambda feed: wh.read(f"bronze.{feed}"))
    assert wh.read("silver.customers").count() == 1 and wh.read(refresh.AUDIT_TABLE).count() == 3


def test_only_versions_replaced_before_the_time_go(spark, tmp_path):
    wh, times = Warehouse(spark, str(tmp_path)), []
    Warehouse(spark, str(tmp_path)).replace(spark.range(9), "gold.t")
    for n in range(1, 5):
        times.append(dt.datetime.now(dt.timezone.utc))
        wh.replace(spark.range(n), "gold.t")
    assert wh.remove_versions("gold.t", times[0]) == []
    assert len(wh.remove_versions("gold.t", times[3])) == 2 and wh.remove_versions("gold.t", times[3]) == []
    wh.remove_versions("gold.t", times[3] + dt.timedelta(days=999))
    assert [spark.read.parquet(v.path).count() for v in wh.versions("gold.t")] == [9, 4] and wh.read("gold.t").count() == 4


def test_old_versions_query(spark, small_dir):
    rows = Q.remove_old_versions(spark, small_dir).collect()
    assert len(rows) == 10 and all((r.versions_before, r.versions_after) == (3, 2) and r.row_count > 0 for r in rows)


def test_arrivals_in_any_split_equal_a_rebuild(spark, frames, tmp_path):
    subs, events = silver.silver_subscriptions(frames["subscriptions"]), silver.silver_usage_events(frames["usage_events"])
    marts = []
    for split in (1, 2):
        wh = Warehouse(spark, f"{tmp_path}/{split}")
        for part in range(split):
            mine = [df.where(F.pmod(F.hash(*df.columns), F.lit(split)) == part) for df in (subs, events)]
            assert incremental.apply_arrival(wh, f"day {part}", *mine)
            assert not incremental.apply_arrival(wh, f"day {part}", *mine)
            incremental.compact_state(wh)
        marts.append([sorted(map(str, wh.read(t).collect())) for t in refresh.GOLD_TABLES])
    whole = Warehouse(spark, f"{tmp_path}/whole")
    whole.replace(subs, "silver.subscriptions")
    whole.replace(events, "silver.usage_events")
    refresh.refresh_gold(whole)
    assert marts[0] == marts[1] == [sorted(map(str, whole.read(t).collect())) for t in refresh.GOLD_TABLES]


def test_dictionary_names_every_table_for_a_new_session(spark, small_dir):
    rows = Q.warehouse_dictionary(spark, small_dir).collect()
    assert len({r.table_name for r in rows}) == 16
    found = {(r.table_name, r.position): r for r in rows}
    assert [found["bronze.users", i + 1].column_name for i in range(6)] == FEED_COLUMNS["users"]
    assert found["gold.mrr_monthly", 2].data_type == "decimal(28,2)" and found["silver.usage_events", 6].data_type == "int"
    assert found["audit.rejected_rows", 5].data_type == "timestamp" and all(0 <= r.filled <= r.row_count for r in rows)
    again = spark.newSession().sql("SELECT * FROM gold.dashboard_monthly ORDER BY month").collect()
    assert len(again) == found["gold.dashboard_monthly", 1].row_count > 0


def test_an_empty_split_table_keeps_its_columns(spark, tmp_path):
    wh = Warehouse(spark, str(tmp_path), sql_names=True)
    wh.replace(spark.createDataFrame([], "a string, y int"), "silver.none", partition_by=["y"])
    assert wh.read("silver.none").count() == 0 and spark.table("silver.none").dtypes == [("a", "string"), ("y", "int")]


def test_sessions_do_not_depend_on_the_batches(spark, tmp_path):
    rng, start = random.Random(8), dt.datetime(2024, 3, 1, 22)
    log = []
    for i in range(300):
        at = start + dt.timedelta(seconds=rng.randrange(0, 6 * 3600, 60))
        late = rng.choice([5, 60, 7200, 7201])
        log.append((f"A{i}", rng.choice(["U1", "U1", "u1", "U2", None]), "login", str(at), rng.choice([str(at + dt.timedelta(seconds=late)), None, "soon"])))
    log += [log[0], ("A", "U1", None, "2024-02-30 10:00:00", None), ("A", "U1", None, "2024-03-01", None), ("A", "U9", None, "2024-3-1T9:00:00.250", "NA")]
    got = []
    for batches in (1, 4):
        folder, wh = f"{tmp_path}/{batches}", Warehouse(spark, f"{tmp_path}/wh{batches}")
        rng.shuffle(log)
        for n in range(batches):  # the stream stops and starts again for each batch
            spark.createDataFrame(log[n::batches], feed_schema("activity_log")).coalesce(1).write.mode("append").parquet(folder)
            stream = spark.readStream.schema(feed_schema("activity_log")).parquet(folder)
            sessions.keep_sessions(stream, wh, f"{tmp_path}/progress{batches}")
        got.append(sorted(map(tuple, sessions.current_sessions(spark, wh).collect())))
        late = sum(r[4] not in (None, "soon", "NA") and r[1] is not None and dt.datetime.fromisoformat(r[4]) - dt.datetime.fromisoformat(r[3]) > dt.timedelta(hours=2) for r in log)
        assert wh.read(sessions.LATE_ROWS).count() == late > 0
    assert got[0] == got[1] and ("U9", dt.datetime(2024, 3, 1, 9, 0, 0, 250000), dt.datetime(2024, 3, 1, 9, 0, 0, 250000), 1) in got[0]


def test_onboarding_stages_count_in_any_order(spark, frames):
    typed = [silver.BUILDERS[feed](frames[feed]) for feed in FEEDS]
    rows = {r.signup_month: tuple(r)[1:] for r in lifecycle.onboarding_funnel_monthly(*typed).collect()}
    assert rows == {dt.date(2024, 1, 1): (1, 1, 1, 1, 1), dt.date(2023, 12, 1): (1, 1, 1, 1, 0)}


def test_payments_settle_the_oldest_bill_first(spark, frames):
    typed = [silver.BUILDERS[feed](frames[feed]) for feed in ("subscriptions", "payments")]
    month = [None, *(dt.date(2024, m, 1) for m in (1, 2, 3))]
    rows = {tuple(r)[:3]: float(r.amount) for r in lifecycle.payment_allocation_monthly(*typed, month[3]).collect()}
    assert rows == {(month[1], month[1], 0): 10, (month[2], month[1], -1): 10, (month[3], month[1], -2): 5, (month[3], None, 0): 5}
