"""Removal of lines that a corpus repeats, found by overlapping windows of up to three consecutive lines.

A single short line may be repeated by chance; three in a row are a copied passage, and so are one or two that hold many
words. Windows are hashed, windows found more than once keep their first occurrence, and the lines that later
occurrences cover are removed together.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.llm import text_arrays as ta

LINES = 3
#: Fewer lines are a passage too if they have more words than this together.
WORDS = 50


def _line_windows(lines: int, most: int):
    """Arrow function: key, id and text to one row per window with its hash, first and last line."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, end, data, offsets in ta.slices(batch.column(2)):
                words, word_ends, rows = ta.spans(data, offsets)
                breaks = np.cumsum(data == 10)
                line = breaks[words] if len(words) else words
                new = np.ones(len(words), dtype=bool)
                new[1:] = (line[1:] != line[:-1]) | (rows[1:] != rows[:-1])
                at = np.flatnonzero(new)
                if not len(at):
                    continue
                bounds = np.append(at, len(words))
                starts, ends, of = words[at], word_ends[bounds[1:] - 1], rows[at]
                before = np.concatenate([[0], breaks])[offsets[of]]
                hashed, number = ta.span_hashes(data, starts, ends), line[at] - before
                for size in range(1, lines + 1):
                    hashes, heads = ta.run_hashes(hashed, of, size)
                    if size < lines:
                        long = bounds[heads + size] - bounds[heads] > most
                        hashes, heads = hashes[long], heads[long]
                    taken = batch.slice(first, end - first).select([0, 1]).take(pa.array(of[heads]))
                    yield pa.RecordBatch.from_arrays(
                        [*taken.columns, pa.array(ta.signed(hashes)), pa.array(number[heads].astype(np.int32)),
                         pa.array(number[heads + size - 1].astype(np.int32))],
                        ["key", "id", "window", "first", "last"])

    return run


def _without(texts: pa.Array, spans: pa.Array) -> Iterator[str | None]:
    for text, cut in zip(texts, spans):
        if cut.is_valid:
            lines = text.as_py().split("\n")
            keep = np.ones(len(lines), dtype=bool)
            for span in cut.as_py():
                keep[span["first"] : span["last"] + 1] = False
            yield "\n".join(line for line, kept in zip(lines, keep) if kept)
        else:
            yield text.as_py()


def remove_repeated_lines(
    docs: DataFrame, lines: int = LINES, id_col: str = "doc_id", text_col: str = "text", words: int = WORDS
) -> DataFrame:
    """The input with repeated passages removed from the text column, and `removed_lines`, how many lines each lost.

    A passage is `lines` consecutive lines, or fewer that have more than `words` words together, blank lines skipped and
    white space around lines ignored. Of all places where one stands, that of the smallest id (then text hash, then line)
    stays; null ids come first. Lines covered by a later occurrence go, with blank lines between them. A text left without
    lines becomes ''. Texts without a passage, and null and empty texts, stay as they are. Rows with equal id and text count
    as one document and are treated alike. Words are parted by ASCII white space. An input column named removed_lines gives
    way to the result's.
    """
    rest = [c for c in docs.columns if c not in (text_col, "removed_lines")]
    keyed = docs.select(*rest, F.col(text_col).cast("string").alias(text_col), F.xxhash64(F.col(id_col), F.col(text_col)).alias("_key"))
    kind = docs.schema[id_col].dataType.simpleString()
    windows = keyed.select(F.col("_key").alias("key"), F.col(id_col).alias("id"), F.col(text_col).alias("text")).mapInArrow(
        _line_windows(lines, words), f"key long, id {kind}, window long, first int, last int")
    place = F.struct("id", "key", "first")
    kept = windows.groupBy("window").agg(F.min(place).alias("kept"), F.count("*").alias("n")).where("n > 1")
    later = windows.join(kept, "window").where((F.col("key") != F.col("kept.key")) | (F.col("first") != F.col("kept.first")))
    cuts = later.groupBy(F.col("key").alias("_key")).agg(F.collect_set(F.struct("first", "last")).alias("_cuts"))
    marked = keyed.join(cuts, "_key", "left").select(*rest, text_col, "_cuts")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts, cuts = batch.column(len(rest)), batch.column(len(rest) + 1)
            made = pa.array(_without(texts, cuts), pa.string())
            lost = [0 if not c.is_valid else len({n for s in c.as_py() for n in range(s["first"], s["last"] + 1)}) for c in cuts]
            yield pa.RecordBatch.from_arrays([*batch.columns[:-2], made, pa.array(lost, pa.int64())], [*rest, text_col, "removed_lines"])

    return marked.mapInArrow(run, marked.drop("_cuts").schema.add("removed_lines", "long")).select(
        *[c for c in docs.columns if c != "removed_lines"], "removed_lines")
