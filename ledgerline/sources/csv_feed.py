"""Headed CSV feeds, read into their declared text columns.

Columns bind by header name, not position: a declared column missing from
the header becomes NULL and an undeclared one fails the read.  Nothing is
type-inferred ('007' stays '007'), white space is kept, and cells equal to a
null token become NULL.  Fields may be quoted with doubled quotes inside.
When the files of one folder carry different headers, Spark's header check
fails the read instead of binding columns by position.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.functions.parse import clean_cell
from ledgerline.schemas import FEED_COLUMNS, feed_schema
from ledgerline.sources.warehouse import Warehouse

CSV_READ_OPTIONS = {
    "header": "true",
    "inferSchema": "false",
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "enforceSchema": "false",
    "mode": "FAILFAST",
}

CSV_WRITE_OPTIONS = {
    "header": "true",
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


class UnknownColumnError(ValueError):
    pass


def bind_by_name(df: DataFrame, feed: str) -> DataFrame:
    """Declared columns of `feed` by name, NULL for missing ones, null tokens as NULL."""
    declared = FEED_COLUMNS[feed]
    unknown = [c for c in df.columns if c not in declared]
    if unknown:
        raise UnknownColumnError(f"{feed}: undeclared columns {unknown}")
    present = set(df.columns)
    return df.select(
        *[clean_cell(F.col(c) if c in present else F.lit(None).cast("string")).alias(c) for c in declared]
    )


def read_csv_feed(spark: SparkSession, path: str | list[str], feed: str, multi_line: bool = True) -> DataFrame:
    """Read one feed's headed CSV files (a file, folder, glob or list of files) as bronze text columns.

    `multi_line` allows quoted values spanning lines; it reads each file in
    one task, so feeds known to hold single-line values can turn it off to let
    Spark split large files.
    """
    header = spark.read.options(**CSV_READ_OPTIONS).option("multiLine", str(multi_line).lower()).csv(path)
    names = header.columns
    schema = ", ".join(f"`{n}` string" for n in names)
    df = spark.read.options(**CSV_READ_OPTIONS).option("multiLine", str(multi_line).lower()).schema(schema).csv(path)
    return bind_by_name(df, feed)


def write_csv(df: DataFrame, path: str) -> None:
    """Write headed CSV files that `read_csv_feed` reads back exactly, replacing `path`."""
    df.write.options(**CSV_WRITE_OPTIONS).mode("overwrite").csv(path)


def load_bronze(wh: Warehouse, frames: dict[str, DataFrame]) -> list[tuple[str, int]]:
    """Truncate and load each bronze table from its feed; returns rows loaded per table.

    Every table keeps the feed's declared all-text schema; loading again
    replaces the rows, so reruns are idempotent.
    """
    counts = []
    for feed, df in frames.items():
        table = f"bronze.{feed}"
        typed = df.select(*[F.col(f.name).cast(f.dataType) for f in feed_schema(feed).fields])
        counts.append((table, wh.replace(typed, table)))
    return counts
