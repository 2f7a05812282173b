"""Raw feeds stored as Parquet, read with bronze semantics.

A feed folder holds one Parquet dataset per feed, named ``raw_<feed>.parquet``
by default.  Reading binds columns by name (a missing column becomes NULL),
keeps every value as text and turns the null tokens into NULL, which is what
the bronze layer holds after a CSV load.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.functions.parse import clean_cell
from ledgerline.schemas import FEED_COLUMNS

DEFAULT_NAME = "raw_{feed}.parquet"


def feed_path(folder: str, feed: str, name: str = DEFAULT_NAME) -> str:
    return f"{folder.rstrip('/')}/{name.format(feed=feed)}"


def as_bronze(df: DataFrame, feed: str) -> DataFrame:
    """Declared text columns of `feed`, bound by name, with null tokens as NULL."""
    present = set(df.columns)
    cols = []
    for name in FEED_COLUMNS[feed]:
        value = F.col(name).cast("string") if name in present else F.lit(None).cast("string")
        cols.append(clean_cell(value).alias(name))
    return df.select(*cols)


#: Session setting: number of partitions to deal a feed's rows to before they are parsed. Unset by default. It helps where
#: a feed comes as one file that a single task would read, and costs a shuffle of every column of the feed.
FEED_PARTITIONS = "spark.ledgerline.feedPartitions"


def read_feed(spark: SparkSession, folder: str, feed: str, name: str = DEFAULT_NAME) -> DataFrame:
    rows = spark.read.parquet(feed_path(folder, feed, name))
    partitions = spark.conf.get(FEED_PARTITIONS, None)
    if partitions:
        rows = rows.repartition(int(partitions), F.xxhash64(*[F.col(c) for c in rows.columns]))
    return as_bronze(rows, feed)


def read_feed_as_is(spark: SparkSession, folder: str, feed: str, name: str = DEFAULT_NAME) -> DataFrame:
    """The stored text without null-token handling, for profiling and duplicate checks."""
    df = spark.read.parquet(feed_path(folder, feed, name))
    present = set(df.columns)
    return df.select(
        *[
            (F.col(c).cast("string") if c in present else F.lit(None).cast("string")).alias(c)
            for c in FEED_COLUMNS[feed]
        ]
    )
