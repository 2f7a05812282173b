"""Mixing of sources to target weights: each document is repeated a Poisson number of times, then all are shuffled.

The mean number of repeats is the same for all documents of a source: its target share of the corpus over its present
share. The number comes from a hash of the document by inverting the Poisson distribution, so a run can be repeated and a
document's number does not depend on others of its source. Everything is built from Spark's own expressions.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Rates of up to this many sources are sent to every task (about 100 MB); more are joined by salted keys.
SENT_SOURCES = 200_000
SALTS = 64


def unit_hash(*parts: Column) -> Column:
    """A number in [0, 1) from a hash of the given values."""
    return F.shiftrightunsigned(F.xxhash64(*parts), 11) * F.lit(2.0**-53)


def poisson_steps(rate: Column) -> Column:
    """The chances of at most 0, 1, 2, ... events at a mean rate, up to where the rest is below 1e-16."""
    # log p(k) = log p(k - 1) + log(rate / k)
    counts = F.sequence(F.lit(1), F.ceil(rate + 12 * F.sqrt(rate) + 30).cast("int"))
    start = F.struct((-rate).alias("log"), F.array(F.exp(-rate)).alias("steps"))
    return F.aggregate(counts, start, lambda done, k: F.struct(
        (done["log"] + F.log(rate / k)).alias("log"),
        F.concat(done["steps"], F.array(F.element_at(done["steps"], -1) + F.exp(done["log"] + F.log(rate / k)))).alias("steps")))["steps"]


def source_rates(docs: DataFrame, weights: Mapping[str | None, float] | None, power: float, size: float, source: Column, text: Column) -> DataFrame:
    """(source, rate): mean repeats for each source."""
    sizes = docs.groupBy(source.alias("_source")).agg(F.sum(F.coalesce(F.length(text), F.lit(0))).cast("double").alias("chars"))
    if weights is None:
        weighed = sizes.withColumn("weight", F.pow("chars", F.lit(power)))
    else:
        given = docs.sparkSession.createDataFrame([(k, float(v)) for k, v in weights.items()], "_name string, weight double")
        weighed = sizes.join(given, F.col("_source").cast("string").eqNullSafe(F.col("_name")), "left").drop("_name").fillna(0.0, ["weight"])
    chars, weight = weighed.agg(F.sum("chars"), F.sum("weight")).first()
    if not chars or not weight:
        return sizes.select("_source", F.lit(1.0).alias("_rate"))
    rate = F.col("weight") / weight * size * chars / F.col("chars")
    return weighed.select("_source", F.when(F.col("chars") > 0, rate).otherwise(1.0).alias("_rate"))


def mix_sources(docs: DataFrame, weights: Mapping[str | None, float] | None = None, power: float = 0.5, size: float = 1.0, seed: int = 0,
                source_col: str = "source", id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The input's rows, each as often as its Poisson number says, with `copy` (1, 2, ...), in random order.

    `weights` are the sources' target shares by characters; without them a source weighs its size to the given `power`,
    which lifts small sources. The result has about `size` times the input's characters. A source that `weights` does not
    name gets none; null is a source like others. Sources without any text keep each row once. Rows with equal id and text
    have equal numbers of copies. An input column named copy gives way to the result's.
    """
    kept = [c for c in docs.columns if c != "copy"]
    rates = source_rates(docs, weights, power, size, F.col(source_col), F.col(text_col))
    rates = rates.where("_rate > 0").select("_source", poisson_steps(F.col("_rate")).alias("_steps")).checkpoint()
    document = (F.col(id_col), F.col(text_col))
    rows = docs.select(*kept)
    if rates.count() <= SENT_SOURCES:
        joined = rows.join(F.broadcast(rates), F.col(source_col).eqNullSafe(F.col("_source")))
    else:
        salted = rates.withColumn("_salt", F.explode(F.sequence(F.lit(0), F.lit(SALTS - 1))))
        joined = rows.join(salted, F.col(source_col).eqNullSafe(F.col("_source")) & (F.pmod(F.xxhash64(*document), F.lit(SALTS)) == F.col("_salt")))
    # The number of steps at or below the drawn number; the fold carries it so that each document is hashed once.
    fold = F.aggregate("_steps", F.struct(unit_hash(F.lit(seed), *document).alias("u"), F.lit(0).alias("n")), lambda done, step: F.struct(
        done["u"].alias("u"), (done["n"] + (step <= done["u"]).cast("int")).alias("n")))["n"]
    counted = joined.withColumn("_copies", fold).where("_copies > 0")
    repeated = counted.select(*kept, F.explode(F.sequence(F.lit(1), F.col("_copies"))).alias("copy"))
    order = F.xxhash64(F.lit(seed + 1), *document, F.col("copy"))
    return repeated.withColumn("_order", order).repartition("_order").sortWithinPartitions("_order").select(*kept, "copy")
