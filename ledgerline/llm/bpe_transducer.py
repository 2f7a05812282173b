"""Byte-level BPE encoding by a finite-state transducer built from the merge ranks as texts need it, and decoding.

A sequence of tokens is what merging by rank gives exactly when merging each neighbouring pair alone gives that pair back.
So the encoder reads bytes and carries every token sequence that can still turn out right: all but the bytes of a token not
yet complete are settled in each. The set of these is one state. Its step on a byte is worked out once and remembered, and
tokens that all sequences agree on are emitted; nothing waits longer than the longest token reaches.

Texts are split by the vocabulary's pattern first. Each distinct part goes through the transducer once per worker.
"""

from __future__ import annotations

import base64
import hashlib
import marshal
import os
from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

#: The split pattern that belongs to the rank files.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

#: Parts of texts, steps between states, and pairs of tokens that one Python worker remembers; what comes later is worked out
#: each time. This bounds memory, at about 200 bytes each, not results. Each task learns parts anew.
PARTS, STEPS, PAIRS = 200_000, 300_000, 250_000


def read_ranks(path: str) -> bytes:
    with open(path, "rb") as f:
        return f.read()


State = tuple[tuple[bytes, int, bytes], ...]


class Transducer(dict):
    """Token ids of each part of a text, as little-endian 32-bit integers, worked out when first asked for."""

    def __init__(self, ranks: bytes):
        self.ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, ranks.splitlines()) if a}
        self.tokens = {i: t for t, i in self.ranks.items()}
        self.reach = {t[:k]: -1 for t in self.ranks for k in range(1, len(t) + 1)} | self.ranks
        self.pairs: dict[tuple[int, int], bool] = {}
        self.edges: dict[tuple[int, int], list[tuple[bytes, int]]] = {}
        self.states = [marshal.dumps(((b"", -1, b""),), 2)]  # packed, which takes a quarter of the memory
        self.numbers = {self.states[0]: 0}
        self.goes: dict[int, int] = {}
        self.emits: dict[int, bytes] = {}

    def merged(self, data: bytes, below: int = 1 << 32) -> list[bytes]:
        """Merge the lowest rank first, leftmost on ties, while there are ranks below the given one."""
        parts = [data[i : i + 1] for i in range(len(data))]
        while len(parts) > 1:
            rank, at = min((self.ranks.get(parts[i] + parts[i + 1], below), i) for i in range(len(parts) - 1))
            if rank >= below:
                break
            parts[at : at + 2] = [parts[at] + parts[at + 1]]
        return parts

    def edge(self, token: int, side: int) -> list[tuple[bytes, int]]:
        """What stands at one side (0: first, -1: last) of a token while it is merged, with the rank that ends it."""
        found = self.edges.get((token, side))
        if found is None:
            part, ends, found = self.tokens[token], 1 << 32, []
            while True:
                found.append((part, ends))
                if len(part) == 1:
                    break
                ends = self.ranks[part]
                part = self.merged(part, ends)[side]
            self.edges[token, side] = found
        return found

    def stays(self, left: int, right: int) -> bool:
        """Whether the two tokens stay as they are when their bytes are merged together.

        They do unless some merge across their border comes before both sides have merged on within their tokens.
        """
        known = self.pairs.get((left, right))
        if known is None:
            rank, first = self.ranks.get, self.edge(right, 0)
            known = not any(
                rank(a + b, 1 << 32) < a_ends and rank(a + b, 1 << 32) <= b_ends for a, a_ends in self.edge(left, -1) for b, b_ends in first)
            if len(self.pairs) < PAIRS:
                self.pairs[left, right] = known
        return known

    def advance(self, state: State, byte: int) -> tuple[bytes, State]:
        """One step: the tokens that are then certain, and the next state.

        A state holds (tokens not emitted yet, last token, bytes of the token being read) of each live sequence; tokens
        are little-endian 32-bit integers.
        """
        live, data, reach, pairs = [], bytes((byte,)), self.reach, self.pairs
        certain = None  # what all sequences have pending, as far as it is the same
        for pending, last, partial in state:
            partial += data
            token = reach.get(partial)
            if token is None:
                continue
            live.append((pending, last, partial))
            if certain is None:
                certain = pending
            elif not pending.startswith(certain):
                certain = os.path.commonprefix((certain, pending))
            if token >= 0 and (last < 0 or pairs.get((last, token)) or self.stays(last, token)):
                live.append((pending + token.to_bytes(4, "little"), token, b""))
        agreed = len(certain) & ~3
        if agreed:
            live = [(pending[agreed:], last, partial) for pending, last, partial in live]
        return certain[:agreed], tuple(live)

    def encode(self, data: bytes) -> bytes:
        """States have numbers, and known steps are kept under 256 * number + byte."""
        state, out, goes, emits = 0, b"", self.goes, self.emits
        for place, byte in enumerate(data):
            at = state << 8 | byte
            state = goes.get(at, -1)
            if state < 0:
                if len(goes) >= STEPS:
                    return out + self._finish(marshal.loads(self.states[at >> 8]), data[place:])
                certain, following = self.advance(marshal.loads(self.states[at >> 8]), byte)
                following = marshal.dumps(following, 2)
                if certain:
                    emits[at] = certain
                state = goes[at] = self.numbers.setdefault(following, len(self.states))
                if state == len(self.states):
                    self.states.append(following)
            if at in emits:
                out += emits[at]
        return out + self._finish(marshal.loads(self.states[state]), b"")

    def _finish(self, state: State, data: bytes) -> bytes:
        """Tokens of the rest of a part, without remembering any step."""
        out = b""
        for byte in data:
            certain, state = self.advance(state, byte)
            out += certain
        return out + next(pending for pending, _, partial in state if not partial)

    def __missing__(self, part: str) -> bytes:
        ids = self.encode(part.encode())
        if len(self) < PARTS:
            self[part] = ids
        return ids


class TextStream:
    """Incremental UTF-8 decoding: a character whose bytes are not all there waits for the rest.

    The pieces joined equal the whole decoded at once; malformed bytes become U+FFFD.
    """

    def __init__(self):
        self.held = b""

    def feed(self, data: bytes) -> str:
        data = self.held + data
        cut = len(data)
        for back in range(1, min(3, len(data)) + 1):
            byte = data[-back]
            if byte >= 0xC0:  # the first byte of a character of 2 to 4 bytes
                if back < 2 + (byte >= 0xE0) + (byte >= 0xF0):
                    cut = len(data) - back
                break
            if byte < 0x80:
                break
        self.held = data[cut:]
        return data[:cut].decode("utf-8", "replace")

    def close(self) -> str:
        rest, self.held = self.held, b""
        return rest.decode("utf-8", "replace")


@lru_cache(maxsize=2)
def _transducer(ranks: bytes) -> Transducer:
    return Transducer(ranks)


@lru_cache(maxsize=2)
def _splitter(pattern: str):
    return regex.compile(pattern)


def encode_text(text: str, ranks: bytes, pattern: str = PATTERN) -> np.ndarray:
    """Token ids of one text."""
    parts = _splitter(pattern).findall(text)
    return np.frombuffer(b"".join(map(_transducer(ranks).__getitem__, parts)), dtype="<u4")


def decode_stream(ids: Iterable[np.ndarray], ranks: bytes) -> Iterator[str]:
    """Text of a stream of token ids, each piece as soon as its characters are complete."""
    tokens, stream = _transducer(ranks).tokens, TextStream()
    for some in ids:
        yield stream.feed(b"".join(map(tokens.__getitem__, some.tolist())))
    yield stream.close()


def encode(docs: DataFrame, rank_file: str, pattern: str = PATTERN, text_col: str = "text") -> DataFrame:
    """The input's other columns with `ids`, the token ids of the text column; a null or empty text has none.

    An input column named ids gives way to the result's.
    """
    ranks = read_ranks(rank_file)

    def ids(texts: pa.Array) -> list[pa.Array]:
        encoded = [encode_text(t.as_py(), ranks, pattern) for t in texts]
        ends = np.cumsum([0, *map(len, encoded)]).astype(np.int32)
        flat = np.concatenate([np.zeros(0, "<u4"), *encoded]).astype(np.int32)
        return [pa.ListArray.from_arrays(pa.array(ends), pa.array(flat))]

    return _by_row(docs, text_col, ranks, ids, "ids array<int>")


def decode(encoded: DataFrame, rank_file: str, ids_col: str = "ids") -> DataFrame:
    """The input's other columns with `text`, decoded from the ids column; null ids give an empty text."""
    ranks = read_ranks(rank_file)

    def texts(ids: pa.Array) -> list[pa.Array]:
        rows = (np.asarray(row.values) if row.is_valid else np.zeros(0, np.int32) for row in ids)
        return [pa.array(["".join(decode_stream([row], ranks)) for row in rows], pa.string())]

    return _by_row(encoded, ids_col, ranks, texts, "text string")


def round_trip_digests(docs: DataFrame, rank_file: str, pattern: str = PATTERN, text_col: str = "text", chunk: int = 4096) -> DataFrame:
    """The input's other columns with n_tokens, ids_sha256 and decoded_sha256.

    The digests are of the ids as little-endian unsigned 32-bit integers, and of the UTF-8 text decoded from them in
    chunks of `chunk` ids.
    """
    ranks = read_ranks(rank_file)

    def digests(texts: pa.Array) -> list[pa.Array]:
        rows = []
        for text in texts:
            ids, decoded = encode_text(text.as_py(), ranks, pattern), hashlib.sha256()
            for piece in decode_stream((ids[i : i + chunk] for i in range(0, len(ids), chunk)), ranks):
                decoded.update(piece.encode())
            rows.append((len(ids), hashlib.sha256(ids.tobytes()).hexdigest(), decoded.hexdigest()))
        return [pa.array(c, k) for c, k in zip(zip(*rows), (pa.int64(), pa.string(), pa.string()))]

    return _by_row(docs, text_col, ranks, digests, "n_tokens long, ids_sha256 string, decoded_sha256 string")


def _by_row(rows: DataFrame, column: str, ranks: bytes, work, added: str) -> DataFrame:
    """Replace one column by the columns that `work` makes of it; others of the same names give way."""
    names = [a.split()[0] for a in added.split(", ")]
    kept = [c for c in rows.columns if c not in (column, *names)]
    value = F.col(column) if dict(rows.dtypes)[column].startswith("array") else F.coalesce(F.col(column).cast("string"), F.lit(""))
    rows = rows.select(*kept, value.alias("_value"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in (batch.slice(i, 256) for i in range(0, batch.num_rows, 256)):
                yield pa.RecordBatch.from_arrays([*part.columns[:-1], *work(part.column(len(kept)))], [*kept, *names])
        _transducer(ranks).clear()

    schema = StructType(rows.drop("_value").schema.fields + StructType.fromDDL(added).fields)
    return rows.mapInArrow(run, schema)
