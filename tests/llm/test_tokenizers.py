"""Counts, ids and decoded texts must equal those of the libraries that the vocabularies belong to."""

import base64
import hashlib
import os
import random

import pytest
import sentencepiece
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from ledgerline.llm import bpe_transducer as bpe
from ledgerline.llm.token_counts import WordCounts, count_tokens
from tests.llm.corpora import ODD_TEXTS

PIECES = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
RANKS = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")
LIBRARY = sentencepiece.SentencePieceProcessor(model_file=PIECES)
RANK_BYTES = bpe.read_ranks(RANKS)
TIKTOKEN = tiktoken.Encoding("own", pat_str=bpe.PATTERN, special_tokens={}, mergeable_ranks={
    base64.b64decode(a): int(b) for a, b in map(bytes.split, RANK_BYTES.splitlines())})
COUNTS = WordCounts(open(PIECES, "rb").read())

texts = st.text(st.one_of(st.sampled_from(" \n\t\r▁'aeinrst.,!<>s/0123ÄßéИ中😀\x1c\x85 　"), st.characters(exclude_categories=["Cs"])), max_size=60)


@settings(max_examples=1500, deadline=None)
@given(texts)
def test_counts_equal_the_library(text):
    assert COUNTS.tokens(text) == len(LIBRARY.encode(text))


@settings(max_examples=1500, deadline=None)
@given(texts)
def test_ids_equal_the_library_and_decode_to_the_text(text):
    ids = bpe.encode_text(text, RANK_BYTES)
    assert ids.tolist() == TIKTOKEN.encode_ordinary(text)
    assert "".join(bpe.decode_stream((ids[i : i + 1] for i in range(len(ids))), RANK_BYTES)) == text


def test_long_runs_and_random_letters():
    rng = random.Random(5)
    for text in ["a" * 3000, " " * 700, "ab" * 900, "=" * 999 + "-" * 500, "é" * 400] + [
            "".join(rng.choice("etaoinshrdlu") for _ in range(rng.randint(1, 40))) for _ in range(3000)]:
        assert bpe.encode_text(text, RANK_BYTES).tolist() == TIKTOKEN.encode_ordinary(text)
        assert COUNTS.tokens(text) == len(LIBRARY.encode(text))


@given(st.binary(max_size=30), st.integers(1, 5))
def test_stream_equals_decoding_at_once(data, size):
    stream = bpe.TextStream()
    pieces = [stream.feed(data[i : i + size]) for i in range(0, len(data), size)]
    assert "".join(pieces) + stream.close() == data.decode("utf-8", "replace")


@pytest.fixture(scope="module")
def odd_docs(spark):
    rows = [(i // 2, t, "x", 3) for i, t in enumerate(ODD_TEXTS + ODD_TEXTS)]
    return spark.createDataFrame(rows, "doc_id long, text string, n_tokens string, ids int")


def test_counts_of_odd_rows(odd_docs):
    got = count_tokens(odd_docs, PIECES).select("doc_id", "n_bytes", "n_tokens").collect()
    want = [(i // 2, len((t or "").encode()), len(LIBRARY.encode(t or ""))) for i, t in enumerate(ODD_TEXTS * 2)]
    assert sorted(map(tuple, got)) == sorted(want)


def test_encode_and_decode_odd_rows(odd_docs):
    encoded = bpe.encode(odd_docs, RANKS)
    assert sorted((r.doc_id, r.ids) for r in encoded.collect()) == sorted(
        (i // 2, TIKTOKEN.encode_ordinary(t or "")) for i, t in enumerate(ODD_TEXTS * 2))
    assert sorted((r.doc_id, r.text) for r in bpe.decode(encoded, RANKS).collect()) == sorted(
        (i // 2, t or "") for i, t in enumerate(ODD_TEXTS * 2))


def test_digests_and_empty_table(spark, odd_docs):
    for r in bpe.round_trip_digests(odd_docs.where("text is not null").withColumn("t", odd_docs["text"]), RANKS, chunk=3).collect():
        ids = TIKTOKEN.encode_ordinary(r.t)
        assert r.n_tokens == len(ids) and r.decoded_sha256 == hashlib.sha256(r.t.encode()).hexdigest()
        assert r.ids_sha256 == hashlib.sha256(b"".join(i.to_bytes(4, "little") for i in ids)).hexdigest()
    none = spark.createDataFrame([], "doc_id long, text string")
    assert count_tokens(none, PIECES).count() == bpe.round_trip_digests(none, RANKS).count() == 0
