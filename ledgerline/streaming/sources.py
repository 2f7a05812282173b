"""Streaming reads of the raw feeds."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerline.functions.parse import clean_cell
from ledgerline.schemas import FEED_COLUMNS, feed_schema
from ledgerline.sources.csv_feed import CSV_READ_OPTIONS
from ledgerline.sources.raw import DEFAULT_NAME, feed_path


def stream_feed(
    spark: SparkSession, folder: str, feed: str, name: str = DEFAULT_NAME, max_files: int | None = None
) -> DataFrame:
    """A raw Parquet feed of `folder`, one file or a folder of part files, as a stream of bronze rows."""
    reader = spark.readStream.schema(feed_schema(feed))
    if max_files:
        reader = reader.option("maxFilesPerTrigger", str(max_files))
    return reader.parquet(feed_path(folder, feed, name) + "*").select(*[clean_cell(c).alias(c) for c in FEED_COLUMNS[feed]])


def stream_csv_feed(spark: SparkSession, folder: str, feed: str, max_files: int | None = None) -> DataFrame:
    """Headed CSV files arriving in `folder` as a stream of bronze rows.

    A stream needs its schema up front: the declared all-text schema is used,
    and each file's header is checked against it by name, so a file with
    other columns fails instead of being bound by position.
    """
    reader = spark.readStream.schema(feed_schema(feed)).options(**CSV_READ_OPTIONS).option("multiLine", "true")
    if max_files:
        reader = reader.option("maxFilesPerTrigger", str(max_files))
    return reader.csv(folder).select(*[clean_cell(c).alias(c) for c in FEED_COLUMNS[feed]])
