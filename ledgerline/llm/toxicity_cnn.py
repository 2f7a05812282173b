"""A convolutional text classifier for toxic documents, trained on every labelled text and applied to every whole text.

A word is hashed twice, and the two rows of an embedding table together stand for it, so that a word which shares one row
with an insult is not taken for it. Filters one, two and three words wide slide over a text, each keeps its
strongest response, and a logistic layer weighs them: one insult in a long text is enough to be seen. One number of each
word's embedding is evidence counted from the training texts; the others are learned.

Spark deals the training texts to learners. In each round every learner starts from the same weights and goes through its own
texts; what they changed is averaged before the next round. No task and no driver holds more than the weights and a slice of
the texts, however many there are.

The score never depends on a document's language. Only the thresholds do: each language gets the one that separates its
own training documents best.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass, field
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark import RDD
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from ledgerline.llm import text_arrays as ta

#: Learners share the texts so that each has about this many, if there are enough: one with few texts learns little by itself.
TEXTS_A_LEARNER = 8000
ROUNDS = 3
#: So many times a learner goes through each slice of its texts in a round.
PASSES = 2
#: Rows for each of a word's two hashes. One more row stands for no word.
BUCKETS = 1 << 17
NO_WORD = -1
DIMENSIONS = 8
FILTERS = 8
WIDTHS = (1, 2, 3)

#: Every ASCII byte that is neither letter nor digit parts words, so an insult counts with a comma or in brackets too.
_SEPARATORS = bytes(b for b in range(128) if not chr(b).isalnum())
_SMOOTHING = 4.0
#: Large arrays are added up in pieces of so many rows.
_PIECE = 1 << 14
#: Thresholds that are tried for each language.
_TRIED = np.linspace(0.05, 0.95, 91)


def word_codes(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """A code for each word of a slice of texts, holding both its hashes, and the text it is in."""
    data = ta.lower_ascii(data)
    starts, ends, rows = ta.spans(data, offsets, _SEPARATORS)
    return (ta.span_hashes(data, starts, ends) % np.uint64(BUCKETS**2)).astype(np.int64), rows


def _rows(codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The two embedding rows of each word."""
    none = codes == NO_WORD
    return np.where(none, 2 * BUCKETS, codes % BUCKETS), np.where(none, 2 * BUCKETS, BUCKETS + codes // BUCKETS)


def _padded(words: np.ndarray, rows: np.ndarray, texts: int) -> tuple[np.ndarray, np.ndarray]:
    """Texts one after another with empty words between, so no filter reaches into the next; each text's start, and the end."""
    gap = max(WIDTHS)
    starts = np.concatenate([[0], np.cumsum(np.bincount(rows, minlength=texts) + gap)])
    flat = np.full(starts[-1], NO_WORD)
    flat[np.arange(len(words)) + gap * rows] = words
    return flat, starts


def _slide(words: np.ndarray, vectors: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Response of the filters of one width at each word, and none where there is no word to begin with."""
    found = vectors @ weights[0]
    for k in range(1, len(weights)):
        found[:-k] += vectors[k:] @ weights[k]
    found[words == NO_WORD] = 0
    return found


@dataclass
class ToxicityModel:
    """Weights of the network, and a threshold for each language it was calibrated for."""

    embedding: np.ndarray
    filters: dict[int, np.ndarray]  # width -> (width, DIMENSIONS, FILTERS)
    output: np.ndarray
    bias: np.ndarray
    thresholds: dict[str, float] = field(default_factory=dict)

    def scores(self, words: np.ndarray, starts: np.ndarray) -> np.ndarray:
        """Chance that each padded text is toxic; starts has the end of the last text too."""
        first, second = map(self.embedding.__getitem__, _rows(words))
        vectors = first + second
        vectors[:, 0] = np.minimum(first[:, 0], second[:, 0])
        pooled = [np.maximum.reduceat(_slide(words, vectors, weights), starts[:-1], axis=0) for weights in self.filters.values()]
        return 1 / (1 + np.exp(-np.clip(np.maximum(np.hstack(pooled), 0) @ self.output + self.bias, -30, 30)))


def _evidence(toxic: np.ndarray, clean: np.ndarray, share: float) -> np.ndarray:
    """Log ratio of how often toxic and clean documents hold a word; `share`: toxic documents per clean one."""
    prior = _SMOOTHING * share
    return np.clip(np.log((np.maximum(toxic, 0) + prior) / (np.maximum(clean, 0) * share + prior)), -2, 6).astype(np.float32)


def _untrained() -> ToxicityModel:
    rng = np.random.default_rng(1)
    model = ToxicityModel(
        rng.normal(0, 0.05, (2 * BUCKETS + 1, DIMENSIONS)).astype(np.float32),
        {w: rng.normal(0, 0.1, (w, DIMENSIONS, FILTERS)).astype(np.float32) for w in WIDTHS},
        rng.normal(0.3, 0.05, len(WIDTHS) * FILTERS).astype(np.float32), np.array([-2], dtype=np.float32))
    for weights in model.filters.values():
        weights[0, 0] = np.abs(weights[0, 0]) + 0.5
    model.embedding[:, 0] = model.embedding[-1] = 0
    return model


def _slices(texts: Iterable[Row]) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, list[str | None]]]:
    """Training texts in slices of bounded size: codes of the words, the text each is in, and the texts' labels and languages."""
    held, size = [], 0
    for row in chain(texts, [None]):
        if held and (row is None or size + len(row.text) > ta.SLICE_BYTES):
            for first, end, data, offsets in ta.slices(pa.array([r.text for r in held], pa.large_string())):
                yield *word_codes(data, offsets), np.array([r.toxic for r in held[first:end]], dtype=np.int64), [r.lang for r in held[first:end]]
            held, size = [], 0
        if row is not None:
            held.append(row)
            size += len(row.text)


def _sums(parts: RDD) -> dict[tuple, np.ndarray]:
    """Sum of the arrays of each name, given as (*name, first row) and rows.

    Tasks add them up, so the driver gets every sum once. Sums of small numbers are exact, whatever the order of the tasks.
    Of changes it gets the mean, over the learners that their last column counts.
    """

    def finish(item: tuple[tuple, np.ndarray]) -> tuple[tuple, np.ndarray]:
        name, array = item
        if name[0] == "change":
            array = array[:, :-1].astype(np.float64) / np.maximum(array[:, -1:], 1)
        return name, array.astype(np.float32)

    found = {}
    for (*name, _), array in sorted(parts.reduceByKey(lambda a, b: np.add(a, b, dtype=np.float64)).map(finish).collect(), key=lambda x: x[0]):
        found.setdefault(tuple(name), []).append(array)
    return {name: np.concatenate(arrays) for name, arrays in found.items()}


def _count(texts: Iterable[Row]) -> Iterator[tuple[tuple, np.ndarray]]:
    """How many clean and toxic texts there are, and how many have a word of each embedding row."""
    counts, total = np.zeros((2 * BUCKETS + 1, 2), dtype=np.int32), np.zeros((1, 2), dtype=np.int64)
    for words, rows, toxic, _ in _slices(texts):
        held = np.unique(np.concatenate([rows * len(counts) + row for row in _rows(words)]))
        for label in (0, 1):
            counts[:, label] += np.bincount((held % len(counts))[toxic[held // len(counts)] == label], minlength=len(counts))
            total[0, label] += (toxic == label).sum()
    yield ("texts", 0), total
    for at in range(0, len(counts), _PIECE):
        yield ("words", at), counts[at : at + _PIECE]


def _learn(model: ToxicityModel, slopes: list[np.ndarray], evidence: np.ndarray, words: np.ndarray, rows: np.ndarray, toxic: np.ndarray) -> np.ndarray:
    """Move the weights towards the labels of a few texts, by AdaGrad. Returns the scores that the texts had before.

    `evidence` has a column for clean and one for toxic texts.
    """
    flat, starts = _padded(words, rows, len(toxic))
    label = np.repeat(toxic, np.diff(starts))
    pair = _rows(flat)
    vectors = model.embedding[pair[0]] + model.embedding[pair[1]]
    vectors[:, 0] = np.where(flat == NO_WORD, 0, np.minimum(*(evidence[row, label] for row in pair)))
    best, pooled = {}, []
    for width, weights in model.filters.items():
        found = _slide(flat, vectors, weights)
        best[width] = np.array([a + found[a:b].argmax(axis=0) for a, b in zip(starts, starts[1:])])
        pooled.append(np.take_along_axis(found, best[width], axis=0))
    pooled = np.hstack(pooled)
    score = 1 / (1 + np.exp(-np.clip(np.maximum(pooled, 0) @ model.output + model.bias, -30, 30)))
    error = ((score - toxic) / len(toxic)).astype(np.float32)
    back = np.where(pooled > 0, error[:, None] * model.output, 0)
    steps = [*(np.zeros_like(w) for w in model.filters.values()), np.maximum(pooled, 0).T @ error]
    at, change = [], []
    for n, (width, weights) in enumerate(model.filters.items()):
        own = back[:, n * FILTERS : (n + 1) * FILTERS]
        for k in range(width):
            place = np.minimum(best[width] + k, len(flat) - 1)
            steps[n][k] = np.einsum("df,dfe->ef", own, vectors[place])
            at += [row[place].ravel() for row in pair]
            change += [(own[:, :, None] * weights[k].T[None]).reshape(-1, DIMENSIONS)] * 2
    moved, inverse = np.unique(np.concatenate(at), return_inverse=True)
    total = np.zeros((len(moved), DIMENSIONS), dtype=np.float32)
    np.add.at(total, inverse, np.concatenate(change))
    total[:, 0] = 0
    total[moved == 2 * BUCKETS] = 0
    slopes[0][moved] += (total**2).mean(axis=1, keepdims=True)
    model.embedding[moved] -= 0.05 * total / np.sqrt(slopes[0][moved])
    for p, slope, step in zip((*model.filters.values(), model.output), slopes[1:], steps):
        slope += step**2
        p -= 0.05 * step / np.sqrt(slope)
    model.bias -= 0.5 * error.sum()
    return score


def _thresholds(scored: dict[str, np.ndarray], least: int = 20) -> dict[str, float]:
    """For each language with enough texts of both kinds, the threshold nearest to 0.5 of those that err least.

    `scored` has for each language how many clean and toxic texts score from one tried threshold to the next.
    """
    found = {}
    for lang, counts in scored.items():
        if counts.sum(axis=1).min() >= least:
            below = counts.cumsum(axis=1)[:, :-1]
            errors = below[1] + counts[0].sum() - below[0]
            found[lang] = float(min(_TRIED[errors == errors.min()], key=lambda x: abs(x - 0.5)))
    return found


def _state(model: ToxicityModel, slopes: list[np.ndarray]) -> list[np.ndarray]:
    return [model.embedding, *model.filters.values(), model.output, model.bias, *slopes]


def fit(texts: RDD) -> ToxicityModel:
    """Train on rows of `text`, `toxic` (0 or 1) and `lang`. Without texts of both labels every text gets the same score, below 0.5."""
    model = _untrained()
    sums = _sums(texts.mapPartitions(_count))
    if not sums or not sums["texts",].all():
        model.embedding[:] = 0
        return model
    (clean, toxic), counts = sums["texts",][0], sums["words",].T
    share = toxic / clean
    # A text's own label must not speak for its words.
    evidence = np.stack([_evidence(counts[1], counts[0] - 1, share), _evidence(counts[1] - 1, counts[0], share)], axis=1)
    slopes = [np.full((len(model.embedding), 1), 1e-4, dtype=np.float32), *(np.full_like(p, 1e-4) for p in (*model.filters.values(), model.output))]
    texts = texts.coalesce(max(1, int((clean + toxic) // TEXTS_A_LEARNER)))
    for turn in range(ROUNDS):
        sums = _sums(texts.mapPartitionsWithIndex(_learner(model, slopes, evidence, turn)))
        for number, weights in enumerate(_state(model, slopes)):
            weights += sums["change", number].reshape(weights.shape)
    model.embedding[:, 0] = _evidence(counts[1], counts[0], share)
    model.embedding[-1] = 0
    model.thresholds = _thresholds({name[1]: counts for name, counts in sums.items() if name[0] == "scores"})
    return model


def _learner(model: ToxicityModel, slopes: list[np.ndarray], evidence: np.ndarray, turn: int) -> Callable[[int, Iterable[Row]], Iterator[tuple]]:
    """A pass over the texts of one learner: its changes of the weights, and how texts scored before it learned from them."""

    def learn(number: int, texts: Iterable[Row]) -> Iterator[tuple[tuple, np.ndarray]]:
        rng = np.random.default_rng((turn, number))
        before, scored = [p.copy() for p in _state(model, slopes)], {}
        for words, rows, toxic, langs in _slices(texts):
            ends = np.searchsorted(rows, np.arange(len(toxic) + 1))
            score = np.zeros(len(toxic))
            for again in range(PASSES):
                for batch in np.array_split(rng.permutation(len(toxic)), max(1, len(toxic) // 32)):
                    picked = np.concatenate([words[ends[i] : ends[i + 1]] for i in batch])
                    found = _learn(model, slopes, evidence, picked, np.repeat(np.arange(len(batch)), np.diff(ends)[batch]), toxic[batch])
                    if not again:
                        score[batch] = found
            for lang, label, place in zip(langs, toxic, np.searchsorted(_TRIED, score, side="right")):
                if lang is not None:
                    scored.setdefault(lang, np.zeros((2, len(_TRIED) + 1)))[label, place] += 1
        for n, (old, new) in enumerate(zip(before, _state(model, slopes))):
            for at in range(0, len(new), _PIECE):
                change = (new[at : at + _PIECE] - old[at : at + _PIECE]).reshape(len(new[at : at + _PIECE]), -1)
                # The last column counts the learners that changed a row, for the mean.
                yield ("change", n, at), np.hstack([change, change.any(axis=1, keepdims=True)]).astype(np.float16)
        for lang, places in scored.items():
            yield ("scores", lang, 0), places

    return learn


def train(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", label_col: str = "toxic", lang_col: str = "lang") -> ToxicityModel:
    """Fit on every different text that has a label.

    Copies are one text, toxic if at least half of their labels say so. Labels other than 0 and 1, and labels or documents without an id,
    are left out. Copies are found by their hashes, and texts are shuffled once: all rounds read the same shuffle.
    """
    text = F.coalesce(F.col(text_col).cast("string"), F.lit(""))
    hashed = docs.select(F.col(id_col).alias("id"), F.xxhash64(text).alias("place"), F.col(lang_col).cast("string").alias("lang"))
    marks = labels.where(F.col(label_col).isin(0, 1)).select(F.col(id_col).alias("id"), F.col(label_col).alias("toxic"))
    chosen = hashed.join(marks, "id").groupBy("place").agg(F.min(F.struct("id", "lang")).alias("first"), (F.avg("toxic") >= 0.5).cast("int").alias("toxic")).select("place", "first.*", "toxic")
    texts = docs.select(F.col(id_col).alias("id"), F.xxhash64(text).alias("place"), text.alias("text"))
    return fit(texts.join(chosen, ["id", "place"]).dropDuplicates(["id", "place"]).select("text", "toxic", "lang").rdd)


def score_toxicity(docs: DataFrame, model: ToxicityModel, text_col: str = "text", lang_col: str = "lang") -> DataFrame:
    """The input with `score` (0 to 1) and `toxic_threshold`, that of the document's language or 0.5.

    A null or empty text has the score of a text without any word. Input columns of these names give way to the result's.
    """
    kept = [c for c in docs.columns if c not in ("score", "toxic_threshold")]
    at = kept.index(text_col)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, end, data, offsets in ta.slices(batch.column(at)):
                scores = model.scores(*_padded(*word_codes(data, offsets), end - first))
                yield pa.RecordBatch.from_arrays([*batch.slice(first, end - first).columns, pa.array(scores, pa.float64())], [*kept, "score"])

    scored = docs.select(*kept).mapInArrow(run, docs.select(*kept).schema.add("score", "double"))
    threshold = F.lit(0.5)
    for lang, value in sorted(model.thresholds.items()):
        threshold = F.when(F.col(lang_col) == lang, value).otherwise(threshold)
    return scored.withColumn("toxic_threshold", threshold)
