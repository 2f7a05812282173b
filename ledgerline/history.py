"""Every customer's changes between deliveries of the customer list, kept as dated versions.

A version holds from one delivery until the next one that says otherwise, so those valid on a day are the customer list of that
day. Deliveries may come in any order, several at once or again. Each is fitted into the stored versions, which are cut at its
day and joined again where nothing changed; earlier deliveries are never read again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from ledgerline.functions import sql_text as q
from ledgerline.functions.parse import parse_date
from ledgerline.sources.warehouse import Warehouse
from ledgerline.streaming.jobs import _start

#: Holds one more row for each delivery, without a customer, so that versions and known deliveries are always replaced together.
VERSIONS = "history.customer_versions"
VALUES = ["customer_name", "industry", "country", "plan_type"]
_SCHEMA = "customer_id string, " + ", ".join(f"{c} string" for c in VALUES) + ", valid_from date, valid_to date"


def _stored(spark: SparkSession, wh: Warehouse) -> DataFrame:
    return wh.read(VERSIONS, StructType.fromDDL(_SCHEMA)) if wh.exists(VERSIONS) else spark.createDataFrame([], _SCHEMA)


def customer_versions(wh: Warehouse) -> DataFrame:
    """(customer_id, customer_name, industry, country, plan_type, valid_from, valid_to); the last version's valid_to is NULL."""
    return _stored(wh.spark, wh).where("customer_id is not null")


def customers_on(wh: Warehouse, day) -> DataFrame:
    """The customer list as it was on a day."""
    day = F.lit(day).cast("date")
    valid = (F.col("valid_from") <= day) & F.coalesce(F.col("valid_to") > day, F.lit(True))
    return customer_versions(wh).where(valid).select("customer_id", *VALUES)


def take_in(wh: Warehouse, deliveries: DataFrame) -> None:
    """Fit the rows of one or more deliveries into the stored versions.

    Rows without a date or a customer are left out. All rows of one date are one delivery, whenever they come; where they
    disagree on a customer, the smallest values count, NULL first.
    """
    lists = deliveries.select(parse_date("delivered_on").alias("valid_from"), "customer_id", *VALUES).where("valid_from is not null and customer_id is not null")
    stored = _stored(wh.spark, wh)
    # One date for each delivery.
    arrived = {r[0] for r in lists.select("valid_from").distinct().collect()}
    known = {r[0] for r in stored.where("customer_id is null").select("valid_from").collect()}
    if not arrived:
        return
    days = sorted(known | arrived)
    following = dict(zip(days, [*days[1:], None]))

    next_day = F.create_map(*[F.lit(d).cast("date") for day in sorted(arrived) for d in (day, following[day])])
    lists = lists.withColumn("valid_to", next_day[F.col("valid_from")])

    edges = F.array(*[F.lit(d) for d in sorted({*arrived, *(following[d] for d in arrived)} - {None})])
    within = F.filter(edges, lambda d: (d > F.col("valid_from")) & F.coalesce(d < F.col("valid_to"), F.lit(True)))
    stretches = F.arrays_zip(
        F.concat(F.array("valid_from"), within).alias("valid_from"), F.concat(within, F.array("valid_to")).alias("valid_to"))
    pieces = stored.where("customer_id is not null").select("customer_id", *VALUES, F.inline(stretches))
    # On a day without a delivery so far, the stored version only went on from the delivery before.
    pieces = pieces.where(~F.col("valid_from").isin(sorted(arrived - known)))

    # A customer has at most one row for each delivery from here on.
    agreed = pieces.unionByName(lists).groupBy("customer_id", "valid_from").agg(
        F.min(F.struct(*VALUES)).alias("now"), F.max("valid_to").alias("valid_to"))
    in_time = Window.partitionBy("customer_id").orderBy("valid_from")
    goes_on = F.lag("now").over(in_time).eqNullSafe(F.col("now")) & F.coalesce(F.lag("valid_to").over(in_time) == F.col("valid_from"), F.lit(False))
    runs = agreed.withColumn("goes_on", goes_on).withColumn("run", F.count_if(~F.col("goes_on")).over(in_time))
    versions = runs.groupBy("customer_id", "run").agg(
        F.first("now").alias("now"), F.min("valid_from").alias("first_day"), F.max_by("valid_to", "valid_from").alias("valid_to"))
    marks = wh.spark.createDataFrame([(None,) * (1 + len(VALUES)) + d for d in following.items()], _SCHEMA)
    wh.replace(versions.select("customer_id", "now.*", F.col("first_day").alias("valid_from"), "valid_to").unionByName(marks), VERSIONS, count_rows=False)


def keep_history(bronze_stream: DataFrame, wh: Warehouse, checkpoint: str, trigger_once: bool = True) -> StreamingQuery:
    """Take in deliveries as their files arrive. A batch replayed after a failure changes nothing."""
    batches = bronze_stream.writeStream.foreachBatch(lambda batch, _: take_in(wh, batch))
    return _start(batches.option("checkpointLocation", checkpoint), trigger_once)


CUSTOMER_HISTORY_SQL = f"""
WITH d AS (SELECT {q.date('delivered_on')} AS day, customer_id, {', '.join(VALUES)} FROM ({q.bronze('customer_deliveries')}) b WHERE customer_id IS NOT NULL),
days AS (SELECT day, row_number() OVER (ORDER BY day) AS n, lead(day) OVER (ORDER BY day) AS next_day FROM (SELECT DISTINCT day FROM d WHERE day IS NOT NULL) x),
one AS (SELECT d.*, n FROM d JOIN days USING (day)
        QUALIFY row_number() OVER (PARTITION BY day, customer_id ORDER BY {', '.join(f'{c} NULLS FIRST' for c in VALUES)}) = 1),
runs AS (SELECT *, n - row_number() OVER (PARTITION BY customer_id, {', '.join(VALUES)} ORDER BY n) AS run FROM one),
versions AS (SELECT customer_id, {', '.join(VALUES)}, min(day) AS valid_from, max(n) AS n FROM runs GROUP BY customer_id, {', '.join(VALUES)}, run)
SELECT customer_id, {', '.join(VALUES)}, valid_from, next_day AS valid_to FROM versions JOIN days USING (n)
"""
