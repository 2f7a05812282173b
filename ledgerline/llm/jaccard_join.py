"""Groups of documents linked by a high Jaccard similarity of their word n-grams, found without comparing all pairs.

Two sets whose similarity reaches the threshold differ in few members, so under any fixed order of all members the first
few members of each set (its prefix) must meet. The join applies that under several orders and keeps only what passes
all of them before it compares whole sets:

1. ascending hash: the prefix of every document is counted, and a document stays only if enough of its prefix also
   occurs in prefixes of other documents;
2. rarest first, over the whole sets of those that stay: only prefix members that two documents share become join keys;
3. descending hash: a candidate pair must also meet in the last members of both sets.

Equal sets are merged first. A large group of near copies is compared with one of its members, then only with members of
other groups that share a key, so the number of pairs follows the number of documents in ordinary groups and no link
between different groups is missed.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.llm import text_arrays as ta
from ledgerline.operators.components import connected


#: Ids of documents to look at more closely are sent to every task up to this number (some 30 MB), and joined beyond it.
SENT_IDS = 1_000_000


def shingle_sets(texts: pa.Array, words: int) -> Iterator[np.ndarray]:
    """The sorted distinct hashes of each text's word n-grams, A-Z lower-cased; all words as one if there are fewer."""
    for first, end, data, offsets in ta.slices(texts):
        data = ta.lower_ascii(data)
        starts, ends, rows = ta.spans(data, offsets)
        hashes = ta.span_hashes(data, starts, ends)
        grams, heads = ta.run_hashes(hashes, rows, words)
        word_at = np.searchsorted(rows, np.arange(end - first + 1))
        gram_at = np.searchsorted(heads, word_at)
        for row in range(end - first):
            if gram_at[row] < gram_at[row + 1]:
                yield np.unique(grams[gram_at[row] : gram_at[row + 1]])
            else:
                few = hashes[word_at[row] : word_at[row + 1]]
                yield ta.run_hashes(few, np.zeros(len(few), dtype=np.int8), len(few))[0] if len(few) else few


def _misses(size: int, percent: int) -> int:
    """Members that a set of this size may lack in any set it links with."""
    return size - -(-percent * size // 100)


def _spare(percent: int) -> int:
    """Percent of a set that its prefix has beyond the members it may lack; the prefix stays within a quarter if it can.

    Two linked sets then share more than one member of their prefixes, which few other sets do.
    """
    return min(100 - percent, max(0, percent - 75))


def _signatures(words: int, percent: int, whole: bool):
    """Arrow function: id columns as they are, then set_id, n_shingles and members (the whole set, or its prefix)."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (whole_batch.slice(i, 1000) for whole_batch in batches for i in range(0, whole_batch.num_rows, 1000)):
            sets, ids, sizes = [], [], []
            for own in shingle_sets(batch.column(batch.num_columns - 1), words):
                misses = _misses(len(own), percent)
                ids.append(ta.mix(ta.mix(own + np.uint64(7)).sum(keepdims=True))[0] if len(own) else None)
                sizes.append(len(own))
                sets.append(own if whole else own[: misses + len(own) * _spare(percent) // 100 + 1])
            members = pa.ListArray.from_arrays(
                pa.array(np.cumsum([0, *map(len, sets)]), pa.int32()), pa.array(ta.signed(np.concatenate(sets or [np.zeros(0, np.uint64)]))))
            kept = [batch.column(i) for i in range(batch.num_columns - 1)]
            ids = pa.array([None if x is None else int(x.astype(np.int64)) for x in ids], pa.int64())
            yield pa.RecordBatch.from_arrays(
                [*kept, ids, pa.array(sizes, pa.int64()), members],
                [*batch.schema.names[:-1], "set_id", "n_shingles", "members"])

    return run


def jaccard_groups(docs: DataFrame, words: int = 5, percent: int = 80, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per input row: the id column, n_shingles and component_id.

    Two documents link when 100 * intersection >= percent * union of their sets of distinct `words`-word n-grams.
    component_id is the smallest id reachable by links, the document's own included. Words are runs of characters other
    than ASCII white space. A document of fewer words has its whole word sequence as the only n-gram; one without words
    (null, empty, blank) has an empty set and links with nothing. Repeated rows each get a row. A null id is never the
    smallest unless all ids of the group are null. Other columns are not read.
    """
    base = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))
    kind = base.schema["id"].dataType.simpleString()
    found = "set_id long, n_shingles long, members array<long>"
    # Worked out twice, once for the groups and once for the result, which costs less than storing it for every document.
    signed = base.mapInArrow(_signatures(words, percent, False), f"id {kind}, {found}")
    by_set = signed.where("set_id is not null").groupBy("set_id").agg(
        F.min("id").alias("id"), F.first("n_shingles").alias("n_shingles"), F.first("members").alias("members")).checkpoint()
    links = _links(base, by_set, words, percent).checkpoint()
    groups = connected(links, "a", "b").withColumnRenamed("node", "set_id")
    least = by_set.join(groups, "set_id", "left").withColumn("root", F.coalesce("component", "set_id"))
    lowest = least.groupBy("root").agg(F.min("id").alias("component_id"))
    return _spread(signed, least.select("set_id", "root"), lowest, id_col)


def _spread(signed: DataFrame, roots: DataFrame, lowest: DataFrame, id_col: str) -> DataFrame:
    named = roots.join(lowest, "root").select("set_id", "component_id")
    return signed.select("id", "set_id", "n_shingles").join(named, "set_id", "left").select(
        F.col("id").alias(id_col), "n_shingles",
        F.when(F.col("set_id").isNull(), F.col("id")).otherwise(F.col("component_id")).alias("component_id"))


def shared_members(members: DataFrame) -> DataFrame:
    """The rows (set_id, token) whose token stands in more than one row, with that number as df.

    Counted where the rows lie, as most of them leave here: a join with the counts would shuffle every token twice.
    """
    return members.withColumn("df", F.count("*").over(Window.partitionBy("token"))).where("df > 1")


def _links(base: DataFrame, by_set: DataFrame, words: int, percent: int) -> DataFrame:
    """(a, b): linked pairs of different sets that connect every group of linked sets."""
    size = F.col("n_shingles")
    misses = size - F.ceil(size * percent / 100)
    keys = by_set.select("set_id", F.explode("members").alias("token"))
    met = shared_members(keys).groupBy("set_id").agg(F.count("*").alias("met"))
    # Of any partner's members, at least this many are in both prefixes.
    least = F.floor(F.ceil(size * percent / 100) * _spare(percent) / 100) + 1
    chosen = by_set.select("set_id", "id", "n_shingles").join(met, "set_id").where(F.col("met") >= least).select("id").checkpoint()
    if chosen.count() <= SENT_IDS:
        chosen = F.broadcast(chosen)
    texts = base.join(chosen, base["id"].eqNullSafe(chosen["id"]), "left_semi").select("text")
    sets = texts.mapInArrow(_signatures(words, percent, True), "set_id long, n_shingles long, members array<long>")
    sets = sets.where("set_id is not null").checkpoint()

    tokens = sets.select("set_id", F.explode("members").alias("token"))
    ranked = shared_members(tokens).groupBy("set_id").agg(F.sort_array(F.collect_set(F.struct("df", "token"))).alias("t"))
    ranked = ranked.join(sets.select("set_id", "n_shingles").distinct(), "set_id")
    # Members that no other set has come first in this order: they take places of the prefix and join with nothing.
    alone = size - F.size("t")
    place = F.explode(F.slice(F.transform("t", lambda x, i: F.struct(x["token"], (i + alone).alias("place"))), F.lit(1), (misses + 1 - alone).cast("int")))
    index = ranked.where(alone <= misses).select("set_id", "n_shingles", alone.alias("alone"), place.alias("k"))
    index = index.select("set_id", "n_shingles", "alone", "k.token", "k.place").checkpoint()

    # The set with the fewest members of its own stands nearest to the others that share a key.
    centre = index.groupBy("token").agg(F.min(F.struct("alone", "n_shingles", "set_id", "place")).alias("c"))
    first = index.join(centre, "token").where(F.col("c.set_id") != F.col("set_id")).where(
        _near("c.n_shingles", "c.place", "n_shingles", "place", percent)).select(F.col("c.set_id").alias("a"), F.col("set_id").alias("b"))
    links = _verified(first.distinct(), sets, percent).checkpoint()
    roots = index.select("set_id").distinct().join(connected(links, "a", "b").withColumnRenamed("node", "set_id"), "set_id", "left")
    index = index.join(roots.select("set_id", F.coalesce("component", "set_id").alias("root")), "set_id").checkpoint()

    # What is left to compare: sets of different groups that share a key. The largest group of a key is one side only.
    sizes = index.groupBy("token", "root").agg(F.count("*").alias("n"))
    largest = sizes.groupBy("token").agg(F.max(F.struct("n", "root")).alias("top"), F.count("*").alias("groups")).where("groups > 1")
    small = index.join(largest, "token").where("root != top.root").select(
        "token", F.col("set_id").alias("a"), F.col("root").alias("ra"), F.col("n_shingles").alias("na"), F.col("place").alias("pa"))
    other = index.select(
        "token", F.col("set_id").alias("b"), F.col("root").alias("rb"), F.col("n_shingles").alias("nb"), F.col("place").alias("pb"))
    rest = small.join(other, "token").where("ra != rb").where(_near("na", "pa", "nb", "pb", percent)).select(
        F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct()
    return links.unionByName(_verified(rest, sets, percent))


def _near(size_a: str, place_a: str, size_b: str, place_b: str, percent: int):
    """Whether two sets can be similar enough if they first meet at these places of their members' common order.

    All members before those places are missing from the other set, so the rest of either bounds what both hold.
    """
    both = F.least(F.col(size_a) - F.col(place_a), F.col(size_b) - F.col(place_b))
    return both * (100 + percent) >= (F.col(size_a) + F.col(size_b)) * percent


def _verified(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Pairs that meet in the last members of both sets and whose whole sets are similar enough."""
    def side(name: str) -> DataFrame:
        return sets.select(F.col("set_id").alias(name), F.col("members").alias(f"m{name}"))

    def last(members: str) -> Column:
        keep = (F.size(members) - F.ceil(F.size(members) * percent / 100) + 1).cast("int")
        return F.slice(members, -keep, keep)

    both = F.size(F.array_intersect("ma", "mb"))
    return pairs.join(side("a"), "a").join(side("b"), "b").where(F.arrays_overlap(last("ma"), last("mb"))).where(
        both * 100 >= (F.size("ma") + F.size("mb") - both) * percent).select("a", "b")
