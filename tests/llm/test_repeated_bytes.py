"""Suffix arrays and repeated strings against plain Python. All texts are made up for the tests."""

import hashlib
import random
from functools import partial

import pytest

from ledgerline.llm import queries, repeated_bytes
from ledgerline.llm.suffix_groups import suffix_array
from tests.llm.corpora import ODD_TEXTS, edited, near_copies, sentence


def test_suffix_array_equals_sorting():
    rng = random.Random(5)
    for _ in range(1500):
        text = [rng.randint(1, rng.choice([1, 2, 3, 9])) for _ in range(rng.randint(0, 40))] + [0]
        assert suffix_array(text) == sorted(range(len(text)), key=lambda i: text[i:])


def plain_removal(docs):
    """doc_id -> (bytes, removed, spans, digest of the rest), looking at every string of 100 bytes."""
    seen, found = set(), {}
    for doc, text in sorted(docs):
        data = (text or "").encode()
        gone = bytearray(len(data))
        for at in range(len(data) - 99):
            window = data[at : at + 100]
            if window in seen:
                gone[at : at + 100] = b"\x01" * 100
            seen.add(window)
        spans = sum(1 for i, g in enumerate(gone) if g and not (i and gone[i - 1]))
        found[doc] = (len(data), sum(gone), spans, hashlib.sha256(bytes(b for b, g in zip(data, gone) if not g)).hexdigest())
    return found


@pytest.mark.parametrize("compared", [20_000, 5])
def test_removal_equals_looking_at_every_string(spark, tmp_path, monkeypatch, compared):
    monkeypatch.setattr(repeated_bytes, "remove_repeated_bytes", partial(repeated_bytes.remove_repeated_bytes, compared=compared))
    rng = random.Random(compared)
    texts = [t for _, t in near_copies(compared, groups=4, size=8)] + ["ab" * 300, "é" * 400]
    passage = sentence(rng, 60)
    texts += [f"{sentence(rng, rng.randint(0, 40))} {passage[rng.randint(0, 9):]}{sentence(rng, rng.randint(0, 20))}" for _ in range(25)]
    texts += [edited(rng, passage * 3, 0.05) for _ in range(6)]
    docs = list(zip(rng.sample(range(-50, 10_000), len(texts)), texts))
    frame = spark.createDataFrame([(t, i, "x") for i, t in docs], "text string, doc_id long, anchor string").repartition(5)
    frame.write.parquet(f"{tmp_path}/documents.parquet")
    got = queries.documents_without_repeated_bytes(spark, str(tmp_path))
    assert got.columns == ["doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256"]
    assert {r[0]: tuple(r)[1:] for r in got.collect()} == plain_removal(docs)


def test_rows_without_an_id_or_with_a_repeated_one(spark):
    text = sentence(random.Random(3), 80)
    rows = [(None, text), (None, text), (3, text), (3, text), (5, "short"), (5, text), (None, None)]
    got = repeated_bytes.remove_repeated_bytes(spark.createDataFrame(rows, "doc_id int, text string")).collect()
    size = len(text.encode())
    assert sorted((str(r.doc_id), r.n_bytes, r.n_removed) for r in got) == sorted([
        ("None", size, size), ("None", size, size), ("3", size, 0), ("3", size, 0), ("5", 5, 5), ("5", size, size), ("None", 0, 0)])
    none = spark.createDataFrame([(i, t) for i, t in enumerate(ODD_TEXTS)], "doc_id int, text string").limit(0)
    assert repeated_bytes.remove_repeated_bytes(none).count() == 0
