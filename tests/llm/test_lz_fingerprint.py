"""Fingerprints against plain parsing, and neighbours against a sorted list."""

import random

import numpy as np

from ledgerline.llm import lz_fingerprint as lz
from tests.llm.corpora import ODD_TEXTS, edited, sentence


def plain_phrases(text):
    known, phrase = set(), ""
    for char in text:
        phrase += char
        if phrase not in known:
            known.add(phrase)
            phrase = ""
        elif char == " ":
            phrase = ""
    return known


def test_phrases_equal_plain_parsing():
    rng = random.Random(1)
    for text in [t or "" for t in ODD_TEXTS] + [sentence(rng, 80) for _ in range(20)]:
        phrases = lz.Phrases()
        phrases.read(text)
        assert len(phrases.known) == len(plain_phrases(text)) == len(set(phrases.hashes[1:]))
        for other in ("", "another end", sentence(rng, 30)):
            cut = len(text) // 2
            start = lz.Phrases()
            start.read(text[:cut])
            own, changed = start.with_other_end(text[cut:], other)
            assert np.array_equal(own, lz.fingerprint(text)) and np.array_equal(changed, lz.fingerprint(text[:cut] + other))


def test_likeness_tells_copies_from_others():
    rng = random.Random(2)
    texts = [sentence(rng, 300) for _ in range(40)]
    near = [lz.likeness(lz.fingerprint(t), lz.fingerprint(edited(rng, t, 0.03))) for t in texts]
    assert min(near) > 0.7 and lz.likeness(lz.fingerprint(""), lz.fingerprint("")) == 1.0


def test_neighbours_in_descending_order(spark):
    rng = random.Random(4)
    ids = rng.sample(range(-50, 5000), 300)
    texts = [sentence(rng, rng.randint(0, 12)) for _ in ids]
    texts[: len(ODD_TEXTS)] = ODD_TEXTS
    docs = spark.createDataFrame([(t, i, "z") for i, t in zip(ids, texts)], "text string, doc_id long, id string")
    rows = sorted(((i, t or "") for i, t in zip(ids, texts)), reverse=True)
    got = {r.doc_id: r for r in lz.edit_likeness(docs).collect()}
    assert len(got) == len(rows)
    for (doc, text), (_, after) in zip(rows, rows[1:] + rows[:1]):
        third = len(text) // 3
        changed = text[: len(text) - third] + after[:third]
        own, r = lz.fingerprint(text), got[doc]
        assert (r.edited_text, r.n_chars, r.fingerprint) == (changed, len(text), lz.written(own))
        assert r.edited_fingerprint == lz.written(lz.fingerprint(changed))
        assert r.near_edited == lz.likeness(own, lz.fingerprint(changed)) and r.near_next == lz.likeness(own, lz.fingerprint(after))


def test_few_and_repeated_rows(spark):
    one = spark.createDataFrame([(7, "a b c")], "doc_id long, text string")
    assert lz.edit_likeness(one).first().near_next == 1.0
    assert lz.edit_likeness(one.limit(0)).count() == 0
    odd = spark.createDataFrame([(None, "x"), (None, None), (7, "a b c"), (7, "a b c")], "doc_id long, text string")
    assert lz.edit_likeness(odd).count() == 4
    assert len({r.fingerprint for r in lz.fingerprints(odd).where("doc_id = 7").collect()}) == 1
