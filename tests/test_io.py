"""CSV feeds, exports, JDBC transfer and refresh jobs, on rows the tests build and on the shared tables."""

import os
import uuid

import pytest
from pyspark.sql import functions as F

from ledgerline import queries as Q
from ledgerline import refresh
from ledgerline.schemas import FEED_COLUMNS
from ledgerline.sources.csv_feed import UnknownColumnError, read_csv_feed, write_csv
from ledgerline.sources.warehouse import Warehouse


def fresh(tmp_path):
    return str(tmp_path / uuid.uuid4().hex)


def test_csv_binds_by_header_and_keeps_text(spark, tmp_path):
    path = fresh(tmp_path)
    os.makedirs(path)
    with open(os.path.join(path, "part-0.csv"), "w", encoding="utf-8") as f:
        f.write("event_count,event_id,user_id,event_date\n")
        f.write('007,E1,U1,2024-01-01\n')
        f.write('NA,E2,,"x ""y"""\n')
        f.write('" 3",E3,U3,N/A\n')
    rows = sorted(tuple(r) for r in read_csv_feed(spark, path, "usage_events").collect())
    assert rows == [
        ("E1", "U1", None, "2024-01-01", "007"),
        ("E2", None, None, 'x "y"', None),
        ("E3", "U3", None, None, " 3"),
    ]


def test_csv_rejects_undeclared_columns(spark, tmp_path):
    path = fresh(tmp_path)
    os.makedirs(path)
    with open(os.path.join(path, "part-0.csv"), "w", encoding="utf-8") as f:
        f.write("event_id,surprise\nE1,x\n")
    with pytest.raises(UnknownColumnError):
        read_csv_feed(spark, path, "usage_events")


def test_csv_round_trip_keeps_white_space_and_quotes(spark, tmp_path):
    # Made-up names with padding, quotes, commas, a line break and non-Latin text.
    rows = [("C1", "  Acme, \"Inc\"  ", "SaaS", "India", "2024-01-01", "Pro"),
            ("C2", "Line\nbreak", None, "日本", "", " basic ")]
    df = spark.createDataFrame(rows, ", ".join(f"{c} string" for c in FEED_COLUMNS["customers"]))
    path = fresh(tmp_path)
    write_csv(df, path)
    back = sorted(tuple(r) for r in read_csv_feed(spark, path, "customers").collect())
    assert back == [("C1", "  Acme, \"Inc\"  ", "SaaS", "India", "2024-01-01", "Pro"),
                    ("C2", "Line\nbreak", None, "日本", None, " basic ")]


def test_export_is_in_month_order(spark, small_dir):
    rows = {r["mart"]: r for r in Q.export_marts_csv(spark, small_dir).collect()}
    assert set(rows) == {"mrr_monthly", "churn_monthly", "active_customers_monthly", "dau_mau_monthly"}
    assert all(r["in_order"] for r in rows.values())
    assert rows["mrr_monthly"]["rows"] == Q.gold_mrr_monthly(spark, small_dir).count()


def test_refresh_twice_changes_only_the_audit_log(spark, small_dir):
    rows = {r["table_name"]: r for r in Q.refresh_rerun_idempotent(spark, small_dir).collect()}
    assert len(rows) == 11
    for table, r in rows.items():
        if table == refresh.AUDIT_TABLE:
            assert r["rows_second"] == 2 * r["rows_first"] and not r["same_content"]
        else:
            assert r["rows_first"] == r["rows_second"] and r["same_content"]


def test_refresh_recovers_after_a_stop(spark, small_dir, tmp_path):
    wh = Warehouse(spark, fresh(tmp_path))
    def bronze(feed):
        return Q.read_feed(spark, small_dir, feed)

    with pytest.raises(refresh.RefreshStopped):
        refresh.refresh_all(wh, bronze, on_written=refresh.stop_after(7))
    refresh.refresh_all(wh, bronze)
    clean = Warehouse(spark, fresh(tmp_path))
    refresh.refresh_all(clean, bronze)
    tables = refresh.SILVER_TABLES + refresh.GOLD_TABLES
    assert refresh.table_fingerprints(wh, tables) == refresh.table_fingerprints(clean, tables)


def test_create_layers_makes_empty_typed_tables_and_keeps_the_audit_log(spark, tmp_path):
    wh = Warehouse(spark, fresh(tmp_path))
    refresh.create_layers(spark, wh)
    assert wh.read("bronze.customers").columns == FEED_COLUMNS["customers"]
    assert wh.read("bronze.usage_events").count() == 0
    refresh.write_audit(wh, spark.createDataFrame([("silver.x", "R", "why", "{}")],
                                                  "table_name string, rule_name string, rejected_reason string, row_data string"))
    refresh.create_layers(spark, wh)
    assert wh.read(refresh.AUDIT_TABLE).count() == 1


def test_exported_values_equal_the_mart(spark, small_dir, tmp_path):
    from ledgerline.schemas import GOLD_SCHEMAS
    from ledgerline.sources.export import export_mart, read_export

    path = f"{tmp_path}/mrr_monthly"
    export_mart(Q.gold_mrr_monthly(spark, small_dir), path)
    back = read_export(spark, path, GOLD_SCHEMAS["mrr_monthly"]).drop("_file", "_pos")
    mart = Q.gold_mrr_monthly(spark, small_dir)
    assert sorted(map(tuple, back.collect())) == sorted(map(tuple, mart.collect()))


def test_replace_drops_partitions_of_the_previous_version(spark, tmp_path):
    wh = Warehouse(spark, fresh(tmp_path))
    first = spark.createDataFrame([("a", 2023), ("b", 2024)], "v string, y int")
    second = spark.createDataFrame([("c", 2024)], "v string, y int")
    previous = spark.conf.get("spark.sql.sources.partitionOverwriteMode")
    spark.conf.set("spark.sql.sources.partitionOverwriteMode", "dynamic")
    try:
        wh.replace(first, "silver.split", partition_by=["y"])
        assert wh.replace(second, "silver.split", partition_by=["y"]) == 1
    finally:
        spark.conf.set("spark.sql.sources.partitionOverwriteMode", previous)
    assert [tuple(r) for r in wh.read("silver.split").collect()] == [("c", 2024)]


def test_a_stopped_write_and_a_new_version_leave_earlier_results_readable(spark, tmp_path):
    wh = Warehouse(spark, fresh(tmp_path), sql_names=True)
    wh.replace(spark.range(3), "gold.dashboard_monthly")
    held = wh.read("gold.dashboard_monthly")
    stopped = spark.range(100).select(F.when(F.col("id") == 99, F.raise_error(F.lit("stopped"))).otherwise(F.col("id")).alias("id"))
    with pytest.raises(Exception, match="stopped"):
        wh.replace(stopped, "gold.dashboard_monthly")
    assert wh.read("gold.dashboard_monthly").count() == 3
    wh.replace(spark.range(5), "gold.dashboard_monthly")
    assert (held.count(), wh.read("gold.dashboard_monthly").count()) == (3, 5)
    assert spark.sql("SELECT * FROM gold.dashboard_monthly").count() == 5


def test_a_repeated_run_is_appended_once(spark, tmp_path):
    wh = Warehouse(spark, fresh(tmp_path))
    for run in ("a", "b", "b"):
        wh.append(spark.range(2), "audit.log", run)
    assert wh.read("audit.log").columns == ["id"] and wh.read("audit.log").count() == 4


def test_restart_after_a_stop_within_a_write(spark, small_dir, tmp_path, monkeypatch):
    stopped = []

    class Watched(Warehouse):
        def replace(self, df, table, *args, **kwargs):
            try:
                return super().replace(df, table, *args, **kwargs)
            except Exception:
                stopped.append(table)
                raise

    wh = Watched(spark, str(tmp_path))
    monkeypatch.setattr(Q, "warehouse_for", lambda *_: wh)
    counts = {r.table_name: r.rows for r in Q.refresh_restart_after_stop(spark, small_dir).collect()}
    assert stopped == ["silver.subscriptions"]
    assert counts["silver.subscriptions"] == wh.read("silver.subscriptions").count() == Q.silver_subscriptions(spark, small_dir).count()
