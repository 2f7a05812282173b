"""Text renderings of rows and values."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def row_to_json(df: DataFrame) -> Column:
    """Compact JSON object of every column of `df` in order, values as JSON strings or null.

    Values use Spark's text form of their type: dates as yyyy-MM-dd, decimals
    with their scale, booleans as true/false and doubles such as -1.0.
    """
    fields = [F.col(name).cast("string").alias(name) for name in df.columns]
    return F.to_json(F.struct(*fields), {"ignoreNullFields": "false"})
