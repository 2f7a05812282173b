"""Fingerprints from the phrases that a Lempel-Ziv compressor would learn from a text.

A text is parsed as LZ78 does: each new phrase is the longest known phrase and one more character. Phrases also end after
a space, so that the parse finds its step again right after an edit. Texts that would help to compress each other share
phrases; the smallest hashes of the phrase set estimate how many.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.llm.text_arrays import mix

#: Hashes kept of each text's phrases. The error of a likeness is about 0.5 / sqrt(64) at most.
SIGNATURE = 64

_MASK = (1 << 61) - 1


class Phrases:
    """The phrases of a text, which may be given in parts."""

    def __init__(self) -> None:
        self.known: dict[int, int] = {}  # phrase and next character -> phrase; a phrase is its number times 2 ** 21
        self.hashes = [0]
        self.at = 0

    def read(self, text: str) -> list[int]:
        """Parse on; returns the keys of the phrases that are new."""
        known, hashes, at, new = self.known, self.hashes, self.at, []
        find = known.get
        for char in map(ord, text):
            key = at | char
            at = find(key, -1)
            if at < 0:
                known[key] = len(hashes) << 21
                hashes.append((hashes[key >> 21] * 1000003 + char) & _MASK)
                new.append(key)
                at = 0
            elif char == 32:
                at = 0
        self.at = at
        return new

    def signature(self) -> np.ndarray:
        """The smallest distinct 32-bit hashes of the phrases, in order."""
        values = np.unique((mix(np.array(self.hashes[1:], dtype=np.uint64)) >> np.uint64(32)).astype(np.uint32))
        return values[:SIGNATURE]

    def with_other_end(self, own: str, other: str) -> tuple[np.ndarray, np.ndarray]:
        """Signatures of what was read so far followed by `own`, and by `other`."""
        at, count = self.at, len(self.hashes)
        new = self.read(own)
        first = self.signature()
        for key in new:
            del self.known[key]
        del self.hashes[count:]
        self.at = at
        self.read(other)
        return first, self.signature()


def fingerprint(text: str) -> np.ndarray:
    phrases = Phrases()
    phrases.read(text)
    return phrases.signature()


def likeness(a: np.ndarray, b: np.ndarray) -> float:
    """Estimated share of phrases that two texts have in common, exact for short texts; two empty texts are alike."""
    either = np.union1d(a, b)[:SIGNATURE]
    return float(np.isin(either, np.intersect1d(a, b)).mean()) if len(either) else 1.0


def written(signature: np.ndarray) -> str:
    return signature.astype(">u4").tobytes().hex()


def fingerprints(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """The input's other columns with `fingerprint`; equal texts have equal ones. A null text counts as empty ('')."""
    kept = [c for c in docs.columns if c not in (text_col, "fingerprint")]
    rows = docs.select(*kept, F.coalesce(F.col(text_col).cast("string"), F.lit("")).alias("_text"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            made = pa.array([written(fingerprint(t.as_py())) for t in batch.column(len(kept))], pa.string())
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], made], [*kept, "fingerprint"])

    return rows.mapInArrow(run, rows.drop("_text").schema.add("fingerprint", "string"))


def beside_next(docs: DataFrame, work, schema: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Apply `work` to runs of neighbouring documents, in descending order of an integer id, the last followed by the first.

    `work` gets an iterator of (id, text, last) for one range of ids: the range's documents in order, then with last=True
    the first document after the range; it yields result rows. Ranges are cut at quantiles, so each task sorts and reads
    its own range and one text more. Null texts are empty; null ids come last; ties are in the order of the texts' hashes.
    """
    docs = docs.select(F.col(id_col).cast("long").alias("id"), F.coalesce(F.col(text_col).cast("string"), F.lit("")).alias("text"))
    ranges = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    cuts = sorted({int(x) for x in docs.approxQuantile("id", [i / ranges for i in range(1, ranges)], 0.2 / ranges)}, reverse=True) if ranges > 1 else []
    below = F.array(*[F.lit(c).cast("long") for c in cuts]) if cuts else F.array().cast("array<long>")
    part = F.when(F.col("id").isNull(), len(cuts) + 1).otherwise(F.size(F.filter(below, lambda cut: F.col("id") < cut)))
    order = F.col("id").desc_nulls_last(), F.xxhash64("text").desc()
    placed = docs.withColumn("part", part)
    number, mark = F.coalesce(F.col("id"), F.lit(-(1 << 63))), F.xxhash64("text")
    heads = {r["part"]: tuple(r["head"]) for r in placed.groupBy("part").agg(F.max(F.struct(number, mark)).alias("head")).collect()}
    parts = sorted(heads)
    after = [(p, *heads[parts[(i + 1) % len(parts)]]) for i, p in enumerate(parts)]  # one row a range
    wanted = docs.sparkSession.createDataFrame(after, "part int, head long, mark long")
    guests = docs.join(F.broadcast(wanted), (number == F.col("head")) & (mark == F.col("mark")))
    guests = guests.dropDuplicates(["part"]).select("id", "text", "part", F.lit(True).alias("last"))
    rows = placed.withColumn("last", F.lit(False)).unionByName(guests).repartition(ranges, "part").sortWithinPartitions("part", "last", *order)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def documents():
            for batch in batches:
                yield from zip(*(batch.column(c).to_pylist() for c in ("part", "id", "text", "last")))

        names = [field.split()[0] for field in schema.split(", ")]
        rows, done = documents(), []
        for row in _ranges(rows, work):
            done.append(row)
            if len(done) == 500:
                yield pa.RecordBatch.from_pylist([dict(zip(names, r)) for r in done])
                done = []
        if done:
            yield pa.RecordBatch.from_pylist([dict(zip(names, r)) for r in done])

    return rows.mapInArrow(run, schema)


def _ranges(rows: Iterator[tuple], work) -> Iterator[tuple]:
    """Hand each range of a task's rows to `work`; a range ends with its row marked last."""
    for row in rows:
        def one(row=row):
            while not row[3]:
                yield row[1:]
                row = next(rows)
            yield row[1:]

        yield from work(one())


def _compare(documents: Iterator[tuple]) -> Iterator[tuple]:
    """Result rows of edit_likeness for one range."""
    doc, text, _ = next(documents)
    waiting = None
    for next_doc, next_text, last in documents:
        tail = len(text) // 3
        phrases = Phrases()
        phrases.read(text[: len(text) - tail])
        own, edited = phrases.with_other_end(text[len(text) - tail :], next_text[:tail])
        if waiting:
            yield (*waiting[0], likeness(waiting[1], own))
        edited_text = text[: len(text) - tail] + next_text[:tail]
        waiting = (doc, len(text), edited_text, written(own), written(edited), likeness(own, edited)), own
        if last:
            yield (*waiting[0], likeness(own, fingerprint(next_text)))
        doc, text = next_doc, next_text


def edit_likeness(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """How well fingerprints tell an edited text from an unrelated one, for every document.

    The edited text has its last third replaced by the start of the next document (descending id; the first follows the
    last). Columns: doc_id, n_chars, edited_text, fingerprint, edited_fingerprint, near_edited, near_next.
    """
    schema = "doc_id long, n_chars long, edited_text string, fingerprint string, edited_fingerprint string, near_edited double, near_next double"
    return beside_next(docs, _compare, schema, id_col, text_col)
