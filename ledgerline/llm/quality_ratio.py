"""Quality rules for texts: plain counts of their faults, then how much they read like a trusted corpus.

Words and word pairs are hashed into a fixed number of buckets. One multinomial over the buckets is counted from trusted
texts, one from the whole raw corpus. A text's score is its mean log-likelihood ratio between the two for each n-gram, so
long and short texts compare, and every text at or above one fixed threshold passes. All of it is made of Spark's own
expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Buckets for hashed n-grams. The table of their ratios (16 bytes each) is sent to every task.
BUCKETS = 1 << 16

#: Lowest mean log ratio that passes. Ordinary texts lie near 0, being most of the raw corpus as well.
THRESHOLD = -0.05

#: Length in words of the windows whose repeats within a text count as repetition.
WINDOW = 8

_SPACE = " \t\n\x0b\x0c\r"
FEATURES = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


def _hashes(words: Column) -> Column:
    return F.transform(words, lambda w: F.xxhash64(w))


def _pairs(hashes: str, step: int) -> Column:
    """Hash of each item with the one `step` places on; the last `step` items have none."""
    count = F.size(hashes) - step
    return F.when(count > 0, F.zip_with(F.slice(hashes, F.lit(1), count), F.slice(hashes, F.lit(step + 1), count), lambda a, b: F.xxhash64(a, b))).otherwise(
        F.array().cast("array<long>"))


def _covered(placed: str) -> Column:
    """Words within windows that occur more than once; `placed` has each window's hash h and place i, in order of h."""
    count = F.size(placed) - 1
    equal = F.flatten(F.zip_with(F.slice(placed, F.lit(1), count), F.slice(placed, F.lit(2), count), lambda a, b: F.when(
        a["h"] == b["h"], F.array(a["i"], b["i"])).otherwise(F.array().cast("array<int>"))))
    return F.aggregate(F.array_sort(F.array_distinct(equal)), F.struct(F.lit(-WINDOW).alias("last"), F.lit(0).cast("long").alias("n")), lambda done, at: F.struct(
        at.alias("last"), (done["n"] + F.least(F.lit(WINDOW), at - done["last"])).alias("n")))["n"]


def text_features(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """The input's other columns with n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words and `grams`.

    Words are runs of characters other than ASCII white space. n_dup_lines counts lines with a word that equal an earlier
    line, n_repeat_words the words inside repeated windows of 8 words, first occurrence included. `grams` holds the
    buckets of all words and word pairs. A null text has no words.
    """
    kept = [c for c in docs.columns if c not in (text_col, "grams", *FEATURES)]
    text = F.coalesce(F.col(text_col).cast("string"), F.lit(""))
    trimmed = F.btrim(text, F.lit(_SPACE))
    words = F.when(trimmed == "", F.array().cast("array<string>")).otherwise(F.split(trimmed, "[ \\t-\\r]+"))
    lines = F.filter(F.split(text, "\n"), lambda line: F.btrim(line, F.lit(_SPACE)) != "")
    out = docs.select(*kept, text.alias("_text"), words.alias("_words"), lines.alias("_lines"))
    out = out.select(
        *kept, F.size("_words").cast("long").alias("n_words"), F.length(F.array_join("_words", "")).cast("long").alias("word_chars"),
        (F.length("_text") - F.length(F.regexp_replace("_text", "[#*$%&|<>]+", ""))).cast("long").alias("n_symbols"),
        (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long").alias("n_dup_lines"), _hashes(F.col("_words")).alias("_h1"))
    out = out.withColumn("_h2", _pairs("_h1", 1)).withColumn("_h4", _pairs("_h2", 2)).withColumn("_h8", _pairs("_h4", 4))
    placed = F.transform("_h8", lambda h, i: F.struct(h.alias("h"), i.alias("i")))
    out = out.withColumn("_placed", F.when(F.size("_h8") > F.size(F.array_distinct("_h8")), F.array_sort(placed)))
    repeated = F.when(F.col("_placed").isNotNull(), _covered("_placed")).otherwise(F.lit(0).cast("long"))
    grams = F.transform(F.concat("_h1", "_h2"), lambda h: F.pmod(h, F.lit(BUCKETS)).cast("int"))
    return out.select(*kept, *FEATURES[:4], repeated.alias("n_repeat_words"), grams.alias("grams"))


def bucket_ratios(grams: DataFrame) -> DataFrame:
    """(bucket, ratio) from rows of `grams` and `trusted`: log of the trusted over the raw frequency.

    The raw counts are brought to the size of the trusted corpus before both are smoothed by one, so a bucket that it is too
    small to judge has a ratio near 0.
    """
    # The outer form, as Spark would work out the n-grams once more to leave out texts without any.
    counts = grams.select(F.explode_outer("grams").alias("bucket"), F.coalesce(F.col("trusted").cast("long"), F.lit(0)).alias("t")).where("bucket is not null").groupBy("bucket").agg(
        F.sum("t").alias("trusted"), F.count("*").alias("raw")).checkpoint()
    trusted, raw = counts.agg(F.coalesce(F.sum("trusted"), F.lit(0)), F.coalesce(F.sum("raw"), F.lit(0))).first()
    ratio = F.log((F.col("trusted") + 1) / (F.col("raw") * (trusted / raw if raw else 0.0) + 1))
    return counts.select("bucket", ratio.alias("ratio"))


def judge_quality(docs: DataFrame, trusted: Column, threshold: float = THRESHOLD, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per input row: the id column, the counts of `text_features`, base_failed, ratio and kept.

    base_failed: fewer than 20 words, or over 30 % of them in repeated windows. `ratio` is the mean log ratio of the text's
    n-grams between the texts for which `trusted` holds and all texts; null without words. kept: not base_failed, and
    `ratio` at least `threshold`. A null `trusted` is false. Repeated rows have equal results.
    """
    rows = docs.select(F.col(id_col).alias("_id"), F.col(text_col).alias("text"), F.coalesce(trusted, F.lit(False)).alias("trusted"))
    ratios = bucket_ratios(text_features(rows, "text").select("grams", "trusted"))
    keyed = text_features(rows.select("_id", "text", F.xxhash64("_id", "text").alias("_key")), "text")
    own = keyed.select("_id", "_key", *FEATURES, F.posexplode_outer("grams").alias("_at", "bucket"))
    found = own.join(F.broadcast(ratios), "bucket", "left").groupBy("_key", "_id").agg(
        *[F.max(c).alias(c) for c in FEATURES], F.count_if(F.coalesce("_at", F.lit(0)) == 0).alias("_copies"), F.avg("ratio").alias("ratio"))
    failed = (F.col("n_words") < 20) | (100 * F.col("n_repeat_words") > 30 * F.col("n_words"))
    return found.withColumn("_copy", F.explode(F.sequence(F.lit(1), F.col("_copies")))).select(
        F.col("_id").alias(id_col), *FEATURES, failed.alias("base_failed"), "ratio", (~failed & (F.col("ratio") >= threshold)).alias("kept"))
