"""Profiles of the raw feeds: how many cells are missing or fail to parse, and repeated deliveries."""

from __future__ import annotations

from collections.abc import Iterable
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.functions import sql_text as q
from ledgerline.functions.parse import clean_cell, parse_count, parse_date, parse_flag, parse_money
from ledgerline.operators.spread import by_key

# Typed columns of each raw feed and the parser that types them.
PARSED_COLUMNS = {
    "customers": [("signup_date", parse_date)],
    "users": [("created_at", parse_date), ("is_active", parse_flag)],
    "subscriptions": [("start_date", parse_date), ("end_date", parse_date), ("monthly_amount", parse_money)],
    "payments": [("payment_date", parse_date), ("amount", parse_money)],
    "usage_events": [("event_date", parse_date), ("event_count", parse_count)],
}


def parse_profile(raw: DataFrame, feed: str) -> DataFrame:
    """(table_name, column_name, rows, missing, unparsed) for each typed column of one raw feed.

    One aggregation per feed computes every column's counts in a single scan.
    """
    aggs = [F.count(F.lit(1)).alias("rows")]
    for name, parser in PARSED_COLUMNS[feed]:
        cell = clean_cell(name)
        aggs.append(F.count(F.when(cell.isNull(), F.lit(1))).alias(f"{name}__missing"))
        aggs.append(F.count(F.when(cell.isNotNull() & parser(cell).isNull(), F.lit(1))).alias(f"{name}__unparsed"))
    totals = raw.agg(*aggs)
    per_column = [
        F.struct(
            F.lit(f"raw_{feed}").alias("table_name"),
            F.lit(name).alias("column_name"),
            F.col("rows"),
            F.col(f"{name}__missing").alias("missing"),
            F.col(f"{name}__unparsed").alias("unparsed"),
        )
        for name, _ in PARSED_COLUMNS[feed]
    ]
    return totals.select(F.inline(F.array(*per_column)))


def table_dictionary(spark: SparkSession, tables: Iterable[str]) -> DataFrame:
    """(table_name, position, column_name, data_type, row_count, filled) of every column of tables named as in SQL.

    Each table is counted in one aggregation over all its columns.
    """
    parts = []
    for name in tables:
        table = spark.table(name)
        counts = table.agg(F.count(F.lit(1)).alias("row_count"), *[F.count(F.col(f"`{f.name}`")).alias(f"filled_{i}") for i, f in enumerate(table.schema)])
        columns = [F.struct(F.lit(name).alias("table_name"), F.lit(i + 1).alias("position"), F.lit(f.name).alias("column_name"),
                            F.lit(f.dataType.simpleString()).alias("data_type"), "row_count", F.col(f"filled_{i}").alias("filled")) for i, f in enumerate(table.schema)]
        parts.append(counts.select(F.inline(F.array(*columns))))
    return reduce(DataFrame.unionByName, parts)


def duplicate_deliveries(events: DataFrame) -> DataFrame:
    """(event_id, deliveries, versions) for non-NULL event ids delivered more than once.

    versions counts distinct rows, comparing all columns with NULL equal to NULL.
    """
    rows = by_key(events.where(F.col("event_id").isNotNull()), "event_id")
    versions = rows.groupBy(*events.columns).agg(F.count(F.lit(1)).alias("_rows"))
    return versions.groupBy("event_id").agg(F.sum("_rows").alias("deliveries"), F.count(F.lit(1)).alias("versions")).where(F.col("deliveries") > 1)


def _profile_sql(feed: str, column: str, parser) -> str:
    cell = q.clean(column)
    return (
        f"SELECT 'raw_{feed}' AS table_name, '{column}' AS column_name, count(*) AS rows, "
        f"count(*) FILTER (WHERE {cell} IS NULL) AS missing, "
        f"count(*) FILTER (WHERE {cell} IS NOT NULL AND {parser(cell)} IS NULL) AS unparsed FROM raw_{feed}"
    )


_SQL_PARSERS = {"parse_date": q.date, "parse_flag": q.flag, "parse_money": q.money, "parse_count": q.count}

PARSE_PROFILE_SQL = "\nUNION ALL\n".join(
    _profile_sql(feed, column, _SQL_PARSERS[parser.__name__])
    for feed, cols in PARSED_COLUMNS.items()
    for column, parser in cols
)

DUPLICATE_DELIVERIES_SQL = f"""
WITH e AS ({q.bronze('usage_events')})
SELECT event_id, count(*) AS deliveries,
       (SELECT count(*) FROM (SELECT DISTINCT * FROM e d WHERE d.event_id = g.event_id)) AS versions
FROM e g WHERE event_id IS NOT NULL GROUP BY event_id HAVING count(*) > 1
"""
