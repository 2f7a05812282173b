"""Refresh jobs: rebuild silver with its audit, then gold, in one session.

Tables are replaced whole, silver before gold and the dashboard last.  The
audit log is only ever appended to, stamped with the time of the write, so a
rerun logs the same violations again while every silver and gold table comes
out identical.  A refresh stopped midway leaves each table in its old or its new
version, never between, and is recovered by running it again.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.operators.quality import stamp
from ledgerline.plans import gold, quality, silver
from ledgerline.schemas import AUDIT_SCHEMA, FEEDS, SILVER_SCHEMAS, feed_schema
from ledgerline.sources.warehouse import Warehouse

BronzeSource = Callable[[str], DataFrame]
Hook = Callable[[str, int], None]

SILVER_TABLES = tuple(f"silver.{feed}" for feed in FEEDS)
AUDIT_TABLE = "audit.rejected_rows"
GOLD_TABLES = (
    "gold.mrr_monthly",
    "gold.active_customers_monthly",
    "gold.customer_churn_monthly",
    "gold.dau_mau_monthly",
    "gold.dashboard_monthly",
)


def create_layers(spark: SparkSession, wh: Warehouse) -> None:
    """Empty bronze tables with their declared all-text schemas, and the audit log if it is absent.

    Bronze tables are recreated empty; the audit log keeps whatever it holds.
    """
    for feed in FEEDS:
        wh.replace(spark.createDataFrame([], feed_schema(feed)), f"bronze.{feed}")
    wh.append(spark.createDataFrame([], AUDIT_SCHEMA), AUDIT_TABLE)


def _done(hook: Hook | None, table: str, rows: int) -> None:
    if hook is not None:
        hook(table, rows)


def write_audit(
    wh: Warehouse, records: DataFrame, at: dt.datetime | None = None, run: str | None = None
) -> tuple[int, dt.datetime]:
    """Append audit records stamped with one write time; returns (rows appended, write time).

    Records of a `run` that is repeated replace those it wrote before.
    """
    at = at or dt.datetime.now(dt.timezone.utc)
    return wh.append(stamp(records, at), AUDIT_TABLE, run), at


# The two large fact tables are stored split by year (their last column), so
# readers that filter on the year skip the other folders.
YEAR_SPLIT = {"payments": ["payment_year"], "usage_events": ["event_year"]}


def refresh_silver(wh: Warehouse, bronze: BronzeSource, on_written: Hook | None = None) -> list[tuple[str, int]]:
    """Replace the five silver tables, customers first, then append the rules' audit records."""
    counts = []
    for feed in FEEDS:
        table = f"silver.{feed}"
        rows = wh.replace(silver.BUILDERS[feed](bronze(feed)), table, partition_by=YEAR_SPLIT.get(feed))
        counts.append((table, rows))
        _done(on_written, table, rows)
    stored = {feed: read_silver(wh, feed) for feed in FEEDS}
    appended, _ = write_audit(wh, quality.violations(stored))
    counts.append((AUDIT_TABLE, appended))
    _done(on_written, AUDIT_TABLE, appended)
    return counts


def read_silver(wh: Warehouse, feed: str) -> DataFrame:
    """A stored silver table with its declared column types, whatever its folders hold."""
    return wh.read(f"silver.{feed}", SILVER_SCHEMAS[feed])


def refresh_gold(wh: Warehouse, on_written: Hook | None = None) -> list[tuple[str, int]]:
    """Replace the five marts from stored silver; the churn mart and dashboard read stored marts."""
    subs = read_silver(wh, "subscriptions")
    events = read_silver(wh, "usage_events")
    steps = [
        ("gold.mrr_monthly", lambda: gold.mrr_monthly(subs)),
        ("gold.active_customers_monthly", lambda: gold.active_customers_monthly(subs)),
        ("gold.customer_churn_monthly", lambda: gold.churn_from_active(wh.read("gold.active_customers_monthly"))),
        ("gold.dau_mau_monthly", lambda: gold.dau_mau_monthly(events)),
        (
            "gold.dashboard_monthly",
            lambda: gold.dashboard_monthly(
                wh.read("gold.mrr_monthly"),
                wh.read("gold.active_customers_monthly"),
                wh.read("gold.customer_churn_monthly"),
                wh.read("gold.dau_mau_monthly"),
            ),
        ),
    ]
    counts = []
    for table, build in steps:
        rows = wh.replace(build(), table)
        counts.append((table, rows))
        _done(on_written, table, rows)
    return counts


def refresh_all(wh: Warehouse, bronze: BronzeSource, on_written: Hook | None = None) -> list[tuple[str, int]]:
    """Silver with its audit, then gold.  Bronze is not reloaded."""
    return refresh_silver(wh, bronze, on_written) + refresh_gold(wh, on_written)


STOPPED_WITHIN = "stopped while writing a table"


class RefreshStopped(RuntimeError):
    """Raised by a hook to stop a refresh between two table writes."""


def stop_after(n_tables: int) -> Hook:
    """A hook that stops the refresh once `n_tables` tables have been written."""
    written = []

    def hook(table: str, rows: int) -> None:
        written.append(table)
        if len(written) >= n_tables:
            raise RefreshStopped(f"stopped after writing {table}")

    return hook


def stop_within(bronze: BronzeSource, feed: str) -> BronzeSource:
    """The same source, but a task that writes the feed's silver table fails at its second row, if there is one."""

    def source(name: str) -> DataFrame:
        return fail_at(bronze(name), 1) if name == feed else bronze(name)

    return source


def fail_at(rows: DataFrame, number: int) -> DataFrame:
    """The same rows, but a task that writes row `number`, from 0, of the first partition fails."""
    first = rows.schema[0]
    failing = F.monotonically_increasing_id() == number  # ids of the first partition count from 0
    return rows.withColumn(first.name, F.when(failing, F.raise_error(F.lit(STOPPED_WITHIN)).cast(first.dataType)).otherwise(F.col(first.name)))


def counts_frame(spark: SparkSession, counts: list[tuple[str, int]]) -> DataFrame:
    return spark.createDataFrame(counts, "table_name string, rows bigint")


def content_fingerprint(df: DataFrame, ignore: tuple[str, ...] = ()) -> tuple[int, int, int]:
    """Order-independent fingerprint of a table's rows as a multiset: (rows, two hash sums)."""
    cols = [F.col(c) for c in df.columns if c not in ignore]
    row = df.agg(
        F.count(F.lit(1)).alias("n"),
        F.sum(F.xxhash64(*cols).cast("decimal(38,0)")).alias("h1"),
        F.sum(F.hash(*cols).cast("decimal(38,0)")).alias("h2"),
    ).first()
    return int(row["n"]), int(row["h1"] or 0), int(row["h2"] or 0)


def table_fingerprints(wh: Warehouse, tables: tuple[str, ...]) -> dict[str, tuple[int, int, int]]:
    return {t: content_fingerprint(wh.read(t), ignore=("rejected_at",)) for t in tables}


# Row counts each refresh reports, stated as SQL over the raw tables for
# checking with an independent engine.

def _count_sql(table: str, source: str) -> str:
    return f"SELECT '{table}' AS table_name, count(*) AS rows FROM ({source}) x"


def _silver_counts_sql() -> str:
    return "\nUNION ALL\n".join(_count_sql(f"silver.{feed}", f"SELECT * FROM raw_{feed}") for feed in FEEDS)


def _gold_counts_sql() -> str:
    marts = {
        "gold.mrr_monthly": gold.MRR_MONTHLY_SQL,
        "gold.active_customers_monthly": gold.ACTIVE_CUSTOMERS_MONTHLY_SQL,
        "gold.customer_churn_monthly": gold.CUSTOMER_CHURN_MONTHLY_SQL,
        "gold.dau_mau_monthly": gold.DAU_MAU_MONTHLY_SQL,
        "gold.dashboard_monthly": gold.DASHBOARD_MONTHLY_SQL,
    }
    return "\nUNION ALL\n".join(_count_sql(t, sql) for t, sql in marts.items())


REFRESH_SILVER_COUNTS_SQL = _silver_counts_sql() + "\nUNION ALL\n" + _count_sql(AUDIT_TABLE, quality.AUDIT_RECORDS_SQL)
REFRESH_GOLD_COUNTS_SQL = _gold_counts_sql()
REFRESH_ALL_COUNTS_SQL = REFRESH_SILVER_COUNTS_SQL + "\nUNION ALL\n" + REFRESH_GOLD_COUNTS_SQL
CLEAN_REFRESH_COUNTS_SQL = _silver_counts_sql() + "\nUNION ALL\n" + REFRESH_GOLD_COUNTS_SQL
RERUN_COUNTS_SQL = f"""
SELECT table_name, rows AS rows_first,
       CASE WHEN table_name = '{AUDIT_TABLE}' THEN 2 * rows ELSE rows END AS rows_second,
       CASE WHEN table_name = '{AUDIT_TABLE}' THEN rows = 0 ELSE true END AS same_content
FROM ({REFRESH_ALL_COUNTS_SQL}) c
"""
