"""Exports of monthly marts as headed CSV folders, and checks of what was written."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ledgerline.sources.csv_feed import CSV_READ_OPTIONS, CSV_WRITE_OPTIONS


def export_mart(df: DataFrame, path: str) -> None:
    """Write a mart in ascending month order, replacing any earlier export.

    The sort range-partitions the rows, so part files in name order hold
    ascending months and no single task has to gather the mart.
    """
    df.orderBy("month").write.options(**CSV_WRITE_OPTIONS).mode("overwrite").csv(path)


def read_export(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """The exported rows with the file they came from and their position in it."""
    opts = {k: v for k, v in CSV_READ_OPTIONS.items() if k != "enforceSchema"}
    return (
        spark.read.options(**opts).schema(schema).csv(path)
        .withColumn("_file", F.input_file_name())
        .withColumn("_pos", F.monotonically_increasing_id())
    )


def export_summary(read_back: DataFrame, mart: str) -> DataFrame:
    """(mart, rows, first_month, last_month, in_order) of an exported mart.

    in_order holds when each file's months ascend strictly and every file starts
    after the previous file (in name order) ends.  Both windows run over one
    row per month or per file.
    """
    within = Window.partitionBy("_file").orderBy("_pos")
    files = (
        read_back.select("_file", "month", F.lag("month").over(within).alias("_prev"))
        .groupBy("_file")
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.min("month").alias("lo"),
            F.max("month").alias("hi"),
            F.bool_and(F.coalesce(F.col("month") > F.col("_prev"), F.col("_prev").isNull())).alias("ok"),
        )
    )
    across = Window.orderBy("_file")
    checked = files.select("*", F.lag("hi").over(across).alias("_prev_hi"))
    return checked.agg(
        F.lit(mart).alias("mart"),
        F.coalesce(F.sum("rows"), F.lit(0)).cast("bigint").alias("rows"),
        F.min("lo").alias("first_month"),
        F.max("hi").alias("last_month"),
        F.coalesce(F.bool_and(F.col("ok") & F.coalesce(F.col("lo") > F.col("_prev_hi"), F.lit(True))), F.lit(True))
        .alias("in_order"),
    )
