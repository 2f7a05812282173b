"""How far the sources of each language differ in their words, by bitmaps of words with equal counts.

A word's share in a source depends on its count there alone. So each source keeps, for each count that occurs, the set of
words that have it, as bits. The bits that two such sets share are the words with this pair of counts; their number times
the difference of the two shares, summed over all pairs of counts, is the distance between two sources, and no word is looked
up by itself. Words that a source lacks have no set: their numbers are what remains.

Words are dealt into blocks by how frequent they are. A block of rare words has few different counts, and one of frequent
words few words, so its bitmaps stay small. The distances of all blocks add up.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.llm import text_arrays as ta

#: A word counts if at least this many documents of its language have it.
LEAST_DOCUMENTS = 30
#: Added to every count, so that a word that a source lacks by chance does not weigh much.
ADDED = 5
#: Shares are whole numbers of this part.
UNIT = 1_000_000_000
#: Words in a block, about.
BLOCK = 4096

#: ASCII letters, lower-cased, and all other characters beyond ASCII make up words.
_SEPARATORS = bytes(b for b in range(128) if not chr(b).isalpha())


def _slice_counts(texts: pa.Array, groups: np.ndarray) -> Iterator[tuple[np.ndarray, pa.Array, np.ndarray, np.ndarray]]:
    """(group, term, occurrences, documents) of each slice of texts; `groups` has the group number of each text."""
    for first, end, data, offsets in ta.slices(texts):
        data = ta.lower_ascii(data)
        starts, ends, rows = ta.spans(data, offsets, _SEPARATORS)
        terms = ta.strings(data, starts, ends).dictionary_encode()
        size = max(len(terms.dictionary), 1)
        own, n = np.unique(rows * size + terms.indices.to_numpy(), return_counts=True)
        found, place = np.unique(groups[first:end][own // size] * size + own % size, return_inverse=True)
        yield found // size, terms.dictionary.take(pa.array(found % size)), np.bincount(place, n, len(found)).astype(np.int64), np.bincount(place, minlength=len(found))


def term_counts(docs: DataFrame) -> DataFrame:
    """(lang, source, term, n, documents) of every word from rows of lang, source and text, none null."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            pairs = pa.StructArray.from_arrays([batch.column(0), batch.column(1)], ["lang", "source"]).to_pylist()
            names = {pair: number for number, pair in enumerate(dict.fromkeys((p["lang"], p["source"]) for p in pairs))}
            groups = np.array([names[p["lang"], p["source"]] for p in pairs], dtype=np.int64)
            labels = [pa.array(column, pa.string()) for column in zip(*names)]
            for group, terms, n, documents in _slice_counts(batch.column(2), groups):
                yield pa.RecordBatch.from_arrays(
                    [*(x.take(pa.array(group)) for x in labels), terms.cast(pa.string()), pa.array(n), pa.array(documents)], ["lang", "source", "term", "n", "documents"])

    counted = docs.select("lang", "source", "text").mapInArrow(run, "lang string, source string, term string, n long, documents long")
    return counted.groupBy("lang", "source", "term").agg(F.sum("n").alias("n"), F.sum("documents").alias("documents"))


class CountBitmaps:
    """The words of one block that a source has, as one set of bits for each count."""

    def __init__(self, words: np.ndarray, counts: np.ndarray, shares: np.ndarray, missing_share: int, block_size: int):
        """`words` numbers the source's words within the block; `missing_share` is the share of a word that it lacks."""
        _, first, level = np.unique(counts, return_index=True, return_inverse=True)
        self.shares, self.missing_share, self.block_size = shares[first], missing_share, block_size
        flags = np.zeros((len(first), -(-block_size // 64) * 64), dtype=bool)
        flags[level, words] = True
        self.bits = np.packbits(flags, axis=1).view(np.uint64)
        self.sizes = np.bincount(level, minlength=len(first))

    def distance(self, other: CountBitmaps) -> int:
        """Sum of the differences between both sources' shares over all words of the block."""
        joint = np.zeros((len(self.bits), len(other.bits)), dtype=np.int64)
        for word in range(self.bits.shape[1]):
            joint += np.bitwise_count(self.bits[:, word, None] & other.bits[None, :, word])
        only_self, only_other = self.sizes - joint.sum(axis=1), other.sizes - joint.sum(axis=0)
        neither = self.block_size - joint.sum() - only_self.sum() - only_other.sum()
        return int(
            (joint * np.abs(self.shares[:, None] - other.shares[None])).sum() + (only_self * np.abs(self.shares - other.missing_share)).sum()
            + (only_other * np.abs(other.shares - self.missing_share)).sum() + neither * abs(self.missing_share - other.missing_share))


def _block_distances(rows: pa.Table) -> pa.Table:
    """Distances between all sources of one block. A row without a term tells a source and its share of words it lacks."""
    order = rows.column("source").combine_chunks().dictionary_encode()
    source, names = order.indices.to_numpy(), order.dictionary
    terms = rows.column("term").combine_chunks().dictionary_encode()
    word, size = terms.indices.fill_null(-1).to_numpy(), len(terms.dictionary)
    n, share = rows.column("n").to_numpy(), rows.column("share").to_numpy()
    missing = np.zeros(len(names), dtype=np.int64)
    missing[source[word < 0]] = share[word < 0]
    held = np.flatnonzero(word >= 0)
    held = held[np.argsort(source[held], kind="stable")]
    parts = np.split(held, np.searchsorted(source[held], np.arange(1, len(names))))
    maps = [CountBitmaps(word[p], n[p], share[p], int(missing[k]), size) for k, p in enumerate(parts)]
    a, b = np.triu_indices(len(names), 1)
    found = pa.array([maps[i].distance(maps[j]) for i, j in zip(a, b)], pa.int64())
    one, two = names.take(pa.array(a)), names.take(pa.array(b))
    lang = pa.array([rows.column("lang")[0].as_py()] * len(a), pa.string())
    return pa.table([lang, one, two, found], ["lang", "source", "item", "value"])


def _share(count: str, total: str) -> F.Column:
    """1 + floor(UNIT * (count + ADDED) / (total + ADDED * words)), exact for counts of any size."""
    return F.when(F.col("words") > 0, F.expr(
        f"1 + CAST({UNIT} AS DECIMAL(10,0)) * CAST({count} + {ADDED} AS DECIMAL(20,0)) div CAST({total} + {ADDED} * words AS DECIMAL(20,0))")).otherwise(0).cast("long")


def source_divergence(docs: DataFrame, least_documents: int = LEAST_DOCUMENTS, top: int = 50) -> DataFrame:
    """(lang, source, part, item, value, rank): what tells each source of a language from the others.

    Part 'pair' has each other source of the language, with the sum of the differences between both sources' shares of all
    words that count. Part 'term' has the `top` words whose share in the source exceeds that in the whole language the most.
    Ranks begin at 1 with the largest value; ties go by item. Null texts, languages and sources are empty strings; repeated
    rows count each; a source without words is compared as well. Other columns of the input are not looked at.

    A block's rows number at most its words times the sources of the language, and that many reach one task at once.
    """
    docs = docs.select(*[F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in ("lang", "source", "text")])
    shared = term_counts(docs).groupBy("lang", "term").agg(
        F.sum("documents").alias("documents"), F.sum("n").alias("lang_n"), F.collect_list(F.struct("source", "n")).alias("found"))
    kept = shared.where(F.col("documents") >= least_documents).select("lang", "term", "lang_n", F.inline("found")).checkpoint()

    langs = kept.groupBy("lang", "term").agg(F.first("lang_n").alias("n")).groupBy("lang").agg(F.sum("n").alias("lang_total"), F.count("*").alias("words"))
    totals = kept.groupBy("lang", "source").agg(F.sum("n").alias("total"))
    groups = docs.select("lang", "source").distinct().join(totals, ["lang", "source"], "left").join(langs, "lang", "left").fillna(0).checkpoint()
    shares = kept.join(groups, ["lang", "source"]).select("lang", "source", "term", "n", _share("n", "total").alias("share"), _share("lang_n", "lang_total").alias("lang_share"), "lang_n", "words")

    block = [F.floor(F.log2("lang_n")).cast("int").alias("size_class"), F.pmod(F.xxhash64("term"), F.ceil(F.col("words") / BLOCK)).alias("part_of_class")]
    dealt = shares.select("lang", *block, "source", "term", "n", "share")
    blocks = dealt.select("lang", "size_class", "part_of_class").distinct()
    every = groups.join(blocks, "lang", "left").select(
        "lang", "size_class", "part_of_class", "source", F.lit(None).cast("string").alias("term"), F.lit(0).cast("long").alias("n"),
        _share("0", "total").alias("share"))
    near = dealt.unionByName(every).groupBy("lang", "size_class", "part_of_class").applyInArrow(_block_distances, "lang string, source string, item string, value long")
    near = near.groupBy("lang", F.least("source", "item").alias("source"), F.greatest("source", "item").alias("item")).agg(F.sum("value").alias("value"))
    pairs = near.unionByName(near.select("lang", F.col("item").alias("source"), F.col("source").alias("item"), "value")).withColumn("part", F.lit("pair"))
    terms = shares.where("share > lang_share").select("lang", "source", F.col("term").alias("item"), (F.col("share") - F.col("lang_share")).alias("value"), F.lit("term").alias("part"))

    rank = F.row_number().over(Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item"))
    ranked = terms.withColumn("rank", rank).where(F.col("rank") <= top).unionByName(pairs.withColumn("rank", rank))
    return ranked.select("lang", "source", "part", "item", "value", "rank")
