"""Token counts of whole texts under a SentencePiece vocabulary, merging only what is not a whole token already.

Pieces of the vocabulary never run across the start of a word or a line break, so a text's count is the sum over its
words. Before any text is read, every vocabulary string is encoded on its own, which proves the ones that stay one token.
Words among them count one without any merging; each other word is merged once by the library and then remembered.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Words remembered by one Python worker before it starts anew; this bounds memory and never changes a count.
REMEMBERED = 1_000_000

_SPACE = "▁"  # how the vocabulary writes a space
_UNITS = re.compile(f"\n[^{_SPACE}\n]*|{_SPACE}+[^{_SPACE}\n]*")


class WordCounts(dict):
    """Tokens of each word. A key is a word after its space, or a line break with what follows it directly."""

    def __init__(self, model: bytes):
        import sentencepiece

        self.encoder = sentencepiece.SentencePieceProcessor(model_proto=model)
        pieces = [self.encoder.id_to_piece(i) for i in range(self.encoder.get_piece_size())]
        if any(_SPACE in p.lstrip(_SPACE) or "\n" in p for p in pieces):
            raise ValueError("the vocabulary has pieces that run across words, so words can't be counted one by one")
        alone = [p[1:].replace(_SPACE, " ") for p in pieces if p[0] == _SPACE and len(p) > 1]
        self.whole = {p: 1 for p, ids in zip(alone, self.encoder.encode(alone, num_threads=1)) if len(ids) == 1}
        self.whole[""] = 1  # a space that no word follows
        self.update(self.whole)

    def __missing__(self, word: str) -> int:
        if len(self) > REMEMBERED:
            self.clear()
            self.update(self.whole)
        # The library puts a space before what it is given; after a line break there is none.
        count = self[word] = len(self.encoder.encode(word)) - (word[0] == "\n")
        return count

    def tokens(self, text: str) -> int:
        if not text:
            return 0
        if _SPACE in text:
            text = text.replace(_SPACE, " ")
        spaced = text.replace("\n", " \n")
        if "  " in spaced or spaced[0] == " " or spaced[-1] == " ":
            units = _UNITS.findall(_SPACE + text.replace(" ", _SPACE))
            return sum(self[u if u[0] == "\n" else u[1:].replace(_SPACE, " ")] for u in units)
        return sum(map(self.__getitem__, spaced.split(" ")))


@lru_cache(maxsize=2)
def _word_counts(model: bytes) -> WordCounts:
    return WordCounts(model)


def count_tokens(docs: DataFrame, model_file: str, text_col: str = "text") -> DataFrame:
    """The input's other columns with n_bytes (UTF-8) and n_tokens of the text column, row by row.

    The counts are those of the library without begin, end or special tokens. A null or empty text has 0 tokens and
    0 bytes. An input column named n_bytes or n_tokens gives way to the result's.
    """
    with open(model_file, "rb") as f:
        model = f.read()
    kept = [c for c in docs.columns if c not in (text_col, "n_bytes", "n_tokens")]
    rows = docs.select(*kept, F.coalesce(F.col(text_col).cast("string"), F.lit("")).alias("_text"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = _word_counts(model)
        for batch in batches:
            texts = batch.column(len(kept))
            tokens = pa.array([counts.tokens(t.as_py()) for t in texts], pa.int64())
            sizes = pa.compute.binary_length(texts).cast(pa.int64())
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], sizes, tokens], [*kept, "n_bytes", "n_tokens"])

    schema = rows.drop("_text").schema.add("n_bytes", "long").add("n_tokens", "long")
    return rows.mapInArrow(run, schema)
