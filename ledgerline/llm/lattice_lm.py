"""A language model whose probability of a text sums over all ways to spell it with the pieces of a subword vocabulary.

A word's spellings form a lattice: every vocabulary piece that matches at a place is an arc. A forward recursion in log space
adds up the probability of all paths. Arc weights start from the vocabulary's own scores and are then re-estimated once
from the corpus. A word that the corpus holds is one more arc across its whole lattice, weighted by its count; the
lattice of pieces has what absolute discounting leaves. Pieces never run across words, so a text's log probability is the
sum over its words, and each distinct word is worked out once.

Words of all texts are counted first. Frequent ones, of which there is a bounded number, are sent to every task; the others
are joined, so that no frequent word gathers its documents in one task.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerline.llm import text_arrays as ta

#: Words that make up at least one part in this many of the corpus are sent to every task (24 bytes each). There can't be
#: more of them than this.
SENT_WORDS = 1_000_000

#: Distinct words that a task gathers before it passes their counts on.
GATHERED = 400_000

DISCOUNT = 0.7
_START = "▁"


def vocabulary_weights(model: bytes) -> dict[str, float]:
    """Log probability of each piece from the vocabulary's scores.

    Vocabularies that score by merge order have no probabilities; their pieces get those of Zipf's law by that order.
    """
    import sentencepiece

    encoder = sentencepiece.SentencePieceProcessor(model_proto=model)
    ids = [i for i in range(encoder.get_piece_size()) if not (encoder.is_control(i) or encoder.is_byte(i) or encoder.is_unknown(i))]
    scores = np.array([encoder.get_score(i) for i in ids])
    if np.exp(np.minimum(scores, 0)).sum() < 0.5 or scores.max() > 0 or np.allclose(scores, np.round(scores)):
        scores = -np.log(np.argsort(np.argsort(-scores, kind="stable"), kind="stable") + 2.0)
    scores -= np.log(np.exp(scores).sum())
    return dict(zip(map(encoder.id_to_piece, ids), scores.tolist()))


class Lattice:
    """Spellings of words with weighted pieces. Characters outside the vocabulary are arcs of one small weight."""

    def __init__(self, weights: dict[str, float], outside: float = -16.0):
        self.weights, self.outside = weights, outside
        self.longest = max((len(p) for p in weights if len(p.lstrip(_START)) or len(p) == 1), default=1)

    def _arcs(self, word: str) -> list[tuple[int, int, float, str]]:
        """(start, end, weight, piece) of every arc, ordered by end; piece is '' for a character outside the vocabulary."""
        text, find = _START + word, self.weights.get
        arcs = [(start, end, weight, piece) for end in range(1, len(text) + 1) for start in range(max(0, end - self.longest), end)
                if (weight := find(piece := text[start:end])) is not None]
        outside = [(i, i + 1, self.outside, "") for i, char in enumerate(text) if char not in self.weights]
        return sorted(arcs + outside, key=lambda arc: arc[1]) if outside else arcs

    def forward(self, arcs: list[tuple[int, int, float, str]]) -> list[float]:
        """Log of the summed probability of all spellings of each beginning of the word."""
        sums: list[float] = [0.0] + [-math.inf] * arcs[-1][1]
        for start, end, weight, _ in arcs:
            one, other = sums[start] + weight, sums[end]
            if other == -math.inf:
                sums[end] = one
            elif one > other:
                sums[end] = one + math.log1p(math.exp(other - one))
            else:
                sums[end] = other + math.log1p(math.exp(one - other))
        return sums

    def log_probability(self, word: str) -> float:
        return self.forward(self._arcs(word))[-1]

    def expected(self, word: str) -> Iterator[tuple[str, float]]:
        """Expected number of times each piece is used, over all spellings."""
        arcs = self._arcs(word)
        before = self.forward(arcs)
        after = [-math.inf] * (len(word) + 1) + [0.0]
        for start, end, weight, piece in reversed(arcs):
            one, other = after[end] + weight, after[start]
            after[start] = one if other == -math.inf else max(one, other) + math.log1p(math.exp(-abs(one - other)))
            if piece:
                yield piece, math.exp(before[start] + weight + after[end] - before[-1])


def _word_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """learn and text to (hash, word, count in texts to learn from), gathered over many texts."""
    gathered: list[tuple[np.ndarray, pa.Array, np.ndarray]] = []

    def merged() -> tuple[np.ndarray, pa.Array, np.ndarray]:
        hashes, first, inverse = np.unique(np.concatenate([g[0] for g in gathered]), return_index=True, return_inverse=True)
        words = pa.concat_arrays([g[1] for g in gathered]).take(pa.array(first))
        return hashes, words, np.bincount(inverse, np.concatenate([g[2] for g in gathered]), len(hashes))

    def passed_on(part: tuple[np.ndarray, pa.Array, np.ndarray]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(ta.signed(part[0])), part[1].cast(pa.string()), pa.array(part[2].astype(np.int64))], ["hash", "word", "c"])

    for batch in batches:
        learn = np.asarray(batch.column(0).fill_null(False).to_numpy(zero_copy_only=False), dtype=np.float64)
        for first, _, data, offsets in ta.slices(batch.column(1)):
            data = ta.lower_ascii(data)
            starts, ends, rows = ta.spans(data, offsets)
            hashes, at, inverse = np.unique(ta.span_hashes(data, starts, ends), return_index=True, return_inverse=True)
            order = np.argsort(at)  # pieces of the text are taken in its order
            words = ta.strings(data, starts[at[order]], ends[at[order]]).take(pa.array(np.argsort(order)))
            gathered.append((hashes, words, np.bincount(inverse, learn[first + rows], len(hashes)) if len(hashes) else np.zeros(0)))
            if len(gathered) >= 16:
                gathered = [merged()]
                if len(gathered[0][0]) > GATHERED:
                    yield passed_on(gathered.pop())
    if gathered:
        yield passed_on(merged())


@lru_cache(maxsize=1)
def _lattice(model: bytes, weights: tuple[tuple[str, float], ...] | None) -> Lattice:
    return Lattice(vocabulary_weights(model) if weights is None else dict(weights))


def _reweighed(words: DataFrame, model: bytes) -> tuple[tuple[str, float], ...]:
    """Piece weights after one pass over the corpus: expected uses in distinct words, and the vocabulary's own weights."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lattice, uses = _lattice(model, None), {}
        for batch in batches:
            for word in batch.column(0).to_pylist():
                for piece, n in lattice.expected(word):
                    uses[piece] = uses.get(piece, 0.0) + n
        yield pa.RecordBatch.from_arrays([pa.array(list(uses), pa.string()), pa.array(list(uses.values()), pa.float64())], ["piece", "n"])

    # One row for each vocabulary piece at most.
    uses = {r.piece: r.n for r in words.mapInArrow(run, "piece string, n double").groupBy("piece").agg(F.sum("n").alias("n")).collect()}
    prior = vocabulary_weights(model)
    total = sum(uses.values()) + 1000
    return tuple((piece, math.log((uses.get(piece, 0.0) + 1000 * math.exp(weight)) / total)) for piece, weight in prior.items())


def score_texts(docs: DataFrame, learn: Column, model_file: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Log10 probability of every text under a model of the texts for which `learn` holds.

    Words are runs of characters other than ASCII white space, A-Z lower-cased; each text has one end, counted as a word.
    Columns: the id column, n_tokens, n_known (words that the learned texts hold), train_tokens, base_score (add-one
    smoothing of whole words, for comparison), lattice_score (what the pieces alone give the words, without the end) and
    score, which also counts whole words that the learned texts hold. A null or empty text has its end alone. Repeated rows have equal
    results. Other columns are not read, but for those in `learn`; a null `learn` is false.
    """
    with open(model_file, "rb") as f:
        model = f.read()
    kind = docs.schema[id_col].dataType.simpleString()
    rows = docs.select(F.coalesce(learn, F.lit(False)).alias("learn"), F.coalesce(F.col(text_col).cast("string"), F.lit("")).alias("text"), F.col(id_col).alias("id"))
    counted = rows.select("learn", "text").mapInArrow(_word_counts, "hash long, word string, c long")
    words = counted.groupBy("hash").agg(F.first("word").alias("word"), F.sum("c").alias("c")).checkpoint()
    ends = rows.where("learn").count()
    total, distinct = words.agg(F.coalesce(F.sum("c"), F.lit(0)), F.count_if(F.col("c") > 0)).first()
    total, distinct = total + ends, distinct + (ends > 0)
    weights = _reweighed(words.where("c > 0").select("word"), model)
    spare = DISCOUNT * distinct / total if total else 1.0  # what the lattice of pieces has

    def base(c):
        return np.log10((c + 1) / (total + distinct + 1))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lattice = _lattice(model, weights)
        for batch in batches:
            c = batch.column(1).to_numpy().astype(np.float64)
            logs = np.array([lattice.log_probability(w) for w in batch.column(2).to_pylist()])
            seen = np.maximum(c - DISCOUNT, 0) / max(total, 1)
            score = np.logaddexp(np.log(np.maximum(seen, 1e-300)), math.log(spare) + logs) / math.log(10)
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(score), pa.array(logs / math.log(10))], ["hash", "c", "score", "lattice"])

    known = words.select("hash", "c", "word").mapInArrow(run, "hash long, c long, score double, lattice double").checkpoint()
    sent = known.where((F.col("c") > 0) & (F.col("c") * SENT_WORDS >= total)).toArrow().sort_by("hash")
    table = [np.ascontiguousarray(sent.column(k).to_numpy()) for k in ("hash", "c", "score", "lattice")]
    end_base, end_score = float(base(ends)), math.log10(max(ends - DISCOUNT, 0) / total) if ends else -1.0

    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """One row for each text with the sums over its frequent words, and one for each of its other distinct words."""
        hashes, counts, scores, lattices = table
        for batch in batches:
            for first, end, data, offsets in ta.slices(batch.column(2)):
                data = ta.lower_ascii(data)
                starts, ends_, rows = ta.spans(data, offsets)
                own = ta.signed(ta.span_hashes(data, starts, ends_))
                size = end - first
                at = np.minimum(np.searchsorted(hashes, own), max(len(hashes) - 1, 0))
                found = hashes[at] == own if len(hashes) else np.zeros(len(own), dtype=bool)
                by_text = lambda values, own_rows: np.bincount(own_rows, values, size)
                c, near = (counts[at[found]], rows[found]) if len(hashes) else (np.zeros(0), rows[:0])
                sums = [np.bincount(rows, minlength=size) + 1, by_text((c > 0) * 1.0, near).astype(np.int64) + (ends > 0),
                        by_text(base(c), near) + end_base, by_text(scores[at[found]] if len(hashes) else c, near) + end_score,
                        by_text(lattices[at[found]] if len(hashes) else c, near).astype(float)]
                rest, times = np.unique(np.stack([rows[~found], own[~found]]), axis=1, return_counts=True) if (~found).any() else (np.zeros((2, 0), np.int64), np.zeros(0, np.int64))
                of = np.concatenate([np.arange(size), rest[0]])
                keys = batch.slice(first, size).select([0, 1]).take(pa.array(of))
                nothing = np.zeros(len(times))
                key = keys.column(0).to_numpy()
                yield pa.RecordBatch.from_arrays([
                    *keys.columns, pa.array(np.concatenate([key[:size], rest[1]])), pa.array(np.concatenate([np.zeros(size, np.int64), times])),
                    *(pa.array(np.concatenate([s, nothing.astype(s.dtype)])) for s in sums)],
                    ["key", "id", "hash", "times", "n_tokens", "n_known", "base_score", "score", "lattice_score"])

    parts = rows.select(F.xxhash64("id", "text").alias("key"), "id", "text").mapInArrow(
        split, f"key long, id {kind}, hash long, times long, n_tokens long, n_known long, base_score double, score double, lattice_score double")
    rare = known.select(F.col("hash"), F.col("c"), F.col("score").alias("word_score"), F.col("lattice").alias("word_lattice"))
    # A text's own row has times = 0, so a word that had its key by chance would add nothing.
    times, c = F.col("times"), F.coalesce("c", F.lit(0))
    summed = parts.join(rare, "hash", "left").groupBy("key", "id").agg(
        F.count_if(times == 0).alias("copies"), F.sum("n_tokens").alias("n_tokens"), F.sum(F.col("n_known") + times * (c > 0).cast("long")).alias("n_known"),
        F.sum(F.col("base_score") + times * F.log10((c + 1) / F.lit(float(total + distinct + 1)))).alias("base_score"),
        F.sum(F.col("score") + times * F.coalesce("word_score", F.lit(0.0))).alias("score"),
        F.sum(F.col("lattice_score") + times * F.coalesce("word_lattice", F.lit(0.0))).alias("lattice_score"))
    copies = F.col("copies")
    return summed.withColumn("_copy", F.explode(F.sequence(F.lit(1), copies))).select(
        F.col("id").alias(id_col), (F.col("n_tokens") / copies).cast("long").alias("n_tokens"), (F.col("n_known") / copies).cast("long").alias("n_known"),
        F.lit(total).cast("long").alias("train_tokens"), (F.col("base_score") / copies).alias("base_score"), (F.col("lattice_score") / copies).alias("lattice_score"),
        (F.col("score") / copies).alias("score"))
