"""Removes every byte of a corpus that lies in a 100-byte string which starts somewhere earlier as well.

Every window of 100 bytes has an anchor: the 20 bytes in it with the smallest hash. Equal windows have equal anchors at equal
places, so only windows with one anchor need comparing, and the anchor decides which task compares them. Neighbouring windows
with the same anchor travel together as one piece.

1. Pieces that equal an earlier one are repeated as a whole. Only their hashes are shuffled.
2. Where different pieces share an anchor, as they do next to every edit, the texts around it are compared. A suffix array
   puts them in order, so that what two of them have in common follows from their neighbours, to the right of the anchor and,
   read backwards, to its left.
3. An anchor with more different pieces than one task should hold, such as the end of a passage that a third of all documents
   have, is split: each of its windows becomes a piece of its own and is dealt out by its own hash, as in step 1.

Windows never cross documents, and are judged on the texts as they came in.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.llm import text_arrays as ta
from ledgerline.llm.suffix_groups import suffix_array

#: Length of the strings in bytes, and of their anchors.
WINDOW, ANCHOR = 100, 20
#: An anchor with more rows than this in a task is split by windows. The texts around as many anchors are compared at once.
COMPARED = 20_000
#: Documents without an id come after all others; their keys begin here.
_NO_ID = 1 << 62
#: Bytes that a window may have before its anchor.
_BEFORE = WINDOW - ANCHOR
#: The suffix array reads the texts in letters of this many bytes.
_LETTER = 10

_PLACE = np.uint64((1 << 28) - 1)
#: Rows between tasks: the anchor's hash, the piece's hash, the document, and the piece's place in it (see `_packed`). Rows
#: without an anchor are stretches known to be repeated: `piece` is then the end and `place` the start.
_ROWS = "anchor long, piece long, key long, place long"


def _packed(start: np.ndarray, end: np.ndarray, at: np.ndarray) -> np.ndarray:
    """A piece's start, its anchor's distance from there and its number of windows less one as one number."""
    return start << 16 | at - start << 8 | end - start - WINDOW


def _unpacked(place: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    start = place >> 16
    return start, start + WINDOW + (place & 255), start + (place >> 8 & 255)


def _batch(*columns: np.ndarray | pa.Array) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["anchor", "piece", "key", "place", "around"][: len(columns)])


def _repeated(key: np.ndarray, start: np.ndarray, end: np.ndarray) -> pa.RecordBatch:
    """Rows of repeated stretches. Those that overlap or touch become one; of two in one text, the later ends later."""
    order = np.lexsort((start, key))
    key, start, end = key[order], start[order], end[order]
    apart = np.ones(len(key) + 1, dtype=bool)
    apart[1:-1] = (key[1:] != key[:-1]) | (start[1:] > end[:-1])
    first, last = apart[:-1], apart[1:]
    return _batch(pa.nulls(first.sum(), pa.int64()), end[last], key[first], start[first])


def find_pieces(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, ...]:
    """(anchor hash, piece hash, text, start, end, anchor's place) of all pieces of a slice of texts; places count from the slice's start."""
    count = len(data) - WINDOW + 1
    if count < 1:
        return tuple(np.zeros(0, np.int64) for _ in range(6))
    places = np.arange(len(data) - ANCHOR + 1)
    grams = ta.span_hashes(data, places, places + ANCHOR)
    least = (grams & ~_PLACE) | places.astype(np.uint64)
    width = 1
    while 2 * width <= _BEFORE + 1:
        least, width = np.minimum(least[:-width], least[width:]), 2 * width
    at = (np.minimum(least[:count], least[_BEFORE + 1 - width :][:count]) & _PLACE).astype(np.int64)
    whole = np.arange(count) + WINDOW <= np.repeat(offsets[1:], np.diff(offsets))[:count]
    changes = np.concatenate([[True], (at[1:] != at[:-1]) | (whole[1:] != whole[:-1]), [True]])
    bounds = np.flatnonzero(changes)
    start, end = bounds[:-1], bounds[1:] + WINDOW - 1
    start, end = start[whole[start]], end[whole[start]]
    pieces = ta.mix(ta.span_hashes(data, start, end) + (at[start] - start).astype(np.uint64))
    return ta.signed(grams[at[start]] >> np.uint64(1)), ta.signed(pieces), np.searchsorted(offsets, start, side="right") - 1, start, end, at[start]


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pieces of all texts. Of equal ones within a batch only the first has to be compared with the rest of the corpus."""
    for batch in batches:
        keys, parts = batch.column(0).to_numpy(), []
        for first, end, data, offsets in ta.slices(batch.column(1)):
            anchor, piece, text, start, stop, at = find_pieces(data, offsets)
            base = offsets[text]
            parts.append((anchor, piece, keys[first:end][text], start - base, stop - base, at - base))
        if parts:
            yield from _first_ones(*map(np.concatenate, zip(*parts)))


def _first_ones(anchor, piece, key, start, end, at) -> Iterator[pa.RecordBatch]:
    order = np.lexsort((start, key))
    _, first, own = np.unique((ta.mix(anchor) + piece.view(np.uint64))[order], return_index=True, return_inverse=True)
    new, again = order[first], (key[order] != key[order[first[own]]]) | (start[order] != start[order[first[own]]])
    yield _batch(anchor[new], piece[new], key[new], _packed(start, end, at)[new])
    yield _repeated(key[order[again]], start[order[again]], end[order[again]])


def _by_anchor(batches: Iterator[pa.RecordBatch], compared: int) -> Iterator[tuple[pa.RecordBatch, bool]]:
    """Rows in order of their anchors, all of an anchor together; or part of an anchor with too many rows, and true."""
    rest, crowded = None, None
    for batch in batches:
        batch = batch.filter(batch.column(0).is_valid())
        rest = batch if rest is None else pa.concat_batches([rest, batch])
        if not rest.num_rows:
            continue
        anchors = rest.column(0).to_numpy()
        if anchors[0] == crowded:
            more = int(np.searchsorted(anchors, crowded, side="right"))
            yield rest.slice(0, more), True
            rest, anchors = rest.slice(more), anchors[more:]
        last = int(np.searchsorted(anchors, anchors[-1])) if len(anchors) else 0
        if last:
            yield rest.slice(0, last), False
            rest = rest.slice(last)
        if rest.num_rows > compared:
            crowded = anchors[-1]
            yield rest, True
            rest = None
    if rest is not None and rest.num_rows:
        yield rest, rest.column(0)[0].as_py() == crowded


def _compare(compared: int, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Repeated stretches among rows in order of anchor, piece, document and place, and first pieces that need a closer look.

    The latter have `piece` 1 if their anchor is to be split by windows, else 0.
    """
    last = None
    passed = []

    def known(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rows:
            passed.append(batch.filter(batch.column(0).is_null()).select(["anchor", "piece", "key", "place"]))
            yield batch

    for rows, crowded in _by_anchor(known(batches), compared):
        yield from passed
        passed.clear()
        if rows.num_columns > 4:
            closer = rows.filter(rows.column(4).is_valid())
            if closer.num_rows:
                yield _repeated(*_shared_windows(closer))
            rows = rows.filter(rows.column(4).is_null())
            if not rows.num_rows:
                continue
        values = np.array([c.to_numpy() for c in rows.columns[:4]])
        before = np.concatenate([values[:, :1] + 1 if last is None else last, values[:, :-1]], axis=1)
        last, same = values[:, -1:], (values == before)
        values, again = values[:, ~same.all(axis=0)], same[:2].all(axis=0)[~same.all(axis=0)]  # a row given twice counts once
        anchor, piece, key, place = values
        start, end, _ = _unpacked(place)
        yield _repeated(key[again], start[again], end[again])
        anchor, key, place = anchor[~again], key[~again], place[~again]
        _, own, different = np.unique(anchor, return_inverse=True, return_counts=True)
        open_ = np.full(len(own), crowded) | (different[own] > 1)
        yield _batch(anchor[open_], np.full(open_.sum(), int(crowded)), key[open_], place[open_])
    yield from passed


def _look(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The texts around the open pieces of each document, or each of their windows as a piece of its own."""
    for batch in batches:
        for row in range(batch.num_rows):
            key, text, found = (batch.column(c)[row] for c in range(3))
            data, found = np.frombuffer(text.as_py().encode(), np.uint8), found.values
            anchor, crowded, place = (found.field(c).to_numpy() for c in range(3))
            start, end, at = _unpacked(place)
            fits = end <= len(data)
            one = fits & (crowded == 0)
            at_byte = at[one, None] + np.arange(-_BEFORE, WINDOW)
            inside = (at_byte >= start[one, None]) & (at_byte < end[one, None])
            around = np.where(inside, data[np.clip(at_byte, 0, len(data) - 1)], 0).astype(np.uint8)
            bounds = np.arange(len(around) + 1, dtype=np.int32) * around.shape[1]
            around = pa.Array.from_buffers(pa.binary(), len(around), [None, pa.py_buffer(bounds), pa.py_buffer(around.tobytes())])
            yield _batch(anchor[one], np.zeros(one.sum(), np.int64), np.full(one.sum(), key.as_py()), place[one], around)
            many = fits & (crowded == 1)
            if many.any():
                windows = np.concatenate([np.arange(a, b - WINDOW + 1) for a, b in zip(start[many], end[many])])
                hashes = ta.span_hashes(data, windows, windows + WINDOW)
                # Below zero, where no anchor is.
                yield _batch(-1 - ta.signed(hashes >> np.uint64(1)), ta.signed(ta.span_hashes(data[::-1], len(data) - windows - WINDOW, len(data) - windows)),
                             np.full(len(windows), key.as_py()), _packed(windows, windows + WINDOW, windows), pa.nulls(len(windows), pa.binary()))


def _sorted_texts(texts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each row's place in the order of the different rows, and how many bytes each of these has in common with the one before."""
    width = texts.shape[1]
    starts = np.arange(len(texts)) * width
    _, first, own = np.unique(ta.span_hashes(texts.ravel(), starts, starts + width), return_index=True, return_inverse=True)
    texts = np.ascontiguousarray(texts[first])
    letters = np.unique(texts.reshape(-1).view(f"S{_LETTER}"), return_inverse=True)[1] + 1
    found, size = np.array(suffix_array([*letters.tolist(), 0])), width // _LETTER
    order = found[(found % size == 0) & (found < len(letters))] // size
    differ = texts[order[1:]] != texts[order[:-1]]
    common = np.concatenate([[0], np.where(differ.any(axis=1), differ.argmax(axis=1), width)])
    place = np.empty(len(order), dtype=np.int64)
    place[order] = np.arange(len(order))
    return place[own], common


def _shared_windows(rows: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(document, start, end) of the windows that an earlier row has as well."""
    key, place = rows.column(2).to_numpy(), rows.column(3).to_numpy()
    around = np.frombuffer(b"".join(rows.column(4).to_pylist()), np.uint8).reshape(len(key), -1)
    order = np.lexsort((place, key))
    order = order[np.concatenate([[True], (np.diff(key[order]) != 0) | (np.diff(place[order]) != 0)])]
    key, around, (start, end, at) = key[order], around[order], _unpacked(place[order])
    backwards = np.pad(around[:, _BEFORE - 1 :: -1], ((0, 0), (0, ANCHOR)))
    places, common = _sorted_texts(np.concatenate([around[:, _BEFORE:], backwards]))
    right, left = places[: len(key)], places[len(key) :]
    repeated = np.zeros((len(key), _BEFORE + 3), dtype=bool)  # by bytes before the anchor, with a gap on each side
    for before in range(_BEFORE + 1):
        own = np.flatnonzero((at - end + WINDOW <= before) & (before <= at - start))
        alike = np.cumsum(common < WINDOW - before)[right[own]] * len(common) + np.cumsum(common < before)[left[own]]
        repeated[own, before + 1] = True
        repeated[own[np.unique(alike, return_index=True)[1]], before + 1] = False
    row, least = np.nonzero(repeated[:, 1:] & ~repeated[:, :-1])
    _, most = np.nonzero(repeated[:, :-1] & ~repeated[:, 1:])
    return key[row], at[row] - most + 1, at[row] - least + WINDOW


def _keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = []
        for text, spans in zip(batch.column(1), batch.column(2)):
            data = np.frombuffer(text.as_py().encode(), np.uint8)
            edges = np.zeros(len(data) + 1, dtype=np.int64)
            if spans.is_valid:
                for side, step in ((0, 1), (1, -1)):
                    np.add.at(edges, np.minimum(spans.values.field(side).to_numpy(), len(data)), step)
            gone = np.cumsum(edges)[:-1] > 0
            rows.append((len(data), int(gone.sum()), int((gone & ~np.concatenate([[False], gone[:-1]])).sum()), data[~gone].tobytes()))
        if rows:
            columns = [pa.array(c, t) for c, t in zip(zip(*rows), (pa.int64(), pa.int64(), pa.int64(), pa.binary()))]
            yield pa.RecordBatch.from_arrays([batch.column(0), *columns], ["key", "n_bytes", "n_removed", "n_spans", "kept"])


def _compared(rows: DataFrame, compared: int) -> DataFrame:
    dealt = rows.repartition(F.coalesce("anchor", "key")).sortWithinPartitions("anchor", "piece", "key", "place")
    return dealt.mapInArrow(partial(_compare, compared), _ROWS)


def remove_repeated_bytes(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", compared: int = COMPARED) -> DataFrame:
    """(id, n_bytes, n_removed, n_spans, kept) of each row: `kept` has the bytes that stay, n_spans counts the stretches removed.

    A byte goes if it lies in a string of 100 bytes that also starts in a document with a smaller id, or earlier in the same
    one. Ids are integers below 2^62. A null or empty text has no bytes. Rows without an id come after all others, in an order
    of their own. Rows with equal id and text are one document and have equal results; different texts under one id each lose
    the bytes at the places that any of them loses. Other columns are not looked at. `compared` bounds the rows of one anchor
    that a task holds, not the result.
    """
    text = F.coalesce(F.col(text_col).cast("string"), F.lit(""))
    key = F.coalesce(F.col(id_col).cast("long"), F.lit(_NO_ID) + F.xxhash64(text).bitwiseAND(F.lit(_NO_ID - 1)))
    texts = docs.select(key.alias("key"), text.alias("text"))
    first = _compared(texts.mapInArrow(_cut, _ROWS), compared).checkpoint()
    unclear = first.where("anchor is not null").groupBy("key").agg(F.collect_list(F.struct("anchor", "piece", "place")).alias("found"))
    second = _compared(texts.join(unclear, "key").mapInArrow(_look, f"{_ROWS}, around binary"), compared)
    spans = first.unionByName(second).where("anchor is null").groupBy("key").agg(F.collect_list(F.struct("place", "piece")).alias("spans"))
    kept = texts.join(spans, "key", "left").mapInArrow(_keep, "key long, n_bytes long, n_removed long, n_spans long, kept binary")
    return kept.select(F.when(F.col("key") < _NO_ID, F.col("key")).alias(id_col), "n_bytes", "n_removed", "n_spans", "kept")
