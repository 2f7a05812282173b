"""Scores against plain enumeration of spellings and plain counting of words."""

import itertools
import math
import os
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from ledgerline.llm import lattice_lm as lm
from tests.llm.corpora import near_copies

PIECES = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
UPPER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def test_forward_sums_all_spellings():
    weights = {"▁": -1.0, "▁a": -2.0, "a": -1.5, "ab": -2.5, "b": -3.0, "▁ab": -4.0, "ba": -2.2}
    lattice = lm.Lattice(weights)
    for word in ("a", "ab", "aba", "abba", "xab"):
        text, total, uses = "▁" + word, 0.0, Counter()
        for cuts in itertools.chain.from_iterable(itertools.combinations(range(1, len(text)), n) for n in range(len(text))):
            parts = [text[a:b] for a, b in zip((0, *cuts), (*cuts, len(text)))]
            if all(p in weights or len(p) == 1 for p in parts):
                chance = math.exp(sum(weights.get(p, lattice.outside) for p in parts))
                total += chance
                for p in parts:
                    uses[p] += chance
        assert lattice.log_probability(word) == pytest.approx(math.log(total))
        expected = Counter()
        for piece, n in lattice.expected(word):
            expected[piece] += n
        assert dict(expected) == pytest.approx({p: n / total for p, n in uses.items() if p in weights})


@pytest.mark.parametrize("sent", [lm.SENT_WORDS, 40, 0])
def test_counts_and_base_score(spark, monkeypatch, sent):
    monkeypatch.setattr(lm, "SENT_WORDS", sent)
    rows = near_copies(8, groups=2)
    docs = spark.createDataFrame([(t, i, "k", 1) for i, t in rows], "text string, doc_id long, key string, hash int")
    got = {r.doc_id: r for r in lm.score_texts(docs, F.col("doc_id") % 3 != 0, PIECES).collect()}
    words = {i: re.findall(r"[^\x20\x09-\x0D]+", (t or "").translate(UPPER)) + [None] for i, t in rows}
    counts = Counter(w for i, ws in words.items() if i % 3 for w in ws)
    total = sum(counts.values())
    assert len(got) == len(rows)
    for i, ws in words.items():
        r = got[i]
        assert (r.n_tokens, r.n_known, r.train_tokens) == (len(ws), sum(counts[w] > 0 for w in ws), total)
        assert r.base_score == pytest.approx(sum(math.log10((counts[w] + 1) / (total + len(counts) + 1)) for w in ws))
        assert r.score < 0
    held = [i for i in words if i % 3 == 0 and got[i].n_tokens > 20]
    assert sum(got[i].score for i in held) > sum(got[i].base_score for i in held) * 1.5


def test_repeated_rows_nulls_and_empty_table(spark):
    rows = [(1, "a b b"), (1, "a b b"), (None, "c"), (2, None), (3, "")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = sorted((str(r.doc_id), r.n_tokens, r.n_known) for r in lm.score_texts(docs, F.col("doc_id") < 3, PIECES).collect())
    assert got == [("1", 4, 4), ("1", 4, 4), ("2", 1, 1), ("3", 1, 1), ("None", 2, 1)]
    assert lm.score_texts(docs, F.lit(False), PIECES).count() == 5
    assert lm.score_texts(docs.limit(0), F.lit(True), PIECES).count() == 0


def test_scores_of_plain_words(spark):
    """Single words give the lattice's share of each word; texts then follow from counting."""
    texts = ["river", "river stone", "stone", "qzx", "River river qzx", ""]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    untaught = {r.doc_id: r for r in lm.score_texts(docs, F.lit(False), PIECES).collect()}
    lattice = lm.Lattice(lm.vocabulary_weights(open(PIECES, "rb").read()))
    for i, text in enumerate(texts):
        assert untaught[i].lattice_score == pytest.approx(sum(lattice.log_probability(w) for w in text.lower().split()) / math.log(10))
        assert untaught[i].score == pytest.approx(untaught[i].lattice_score - 1)

    taught = {r.doc_id: r for r in lm.score_texts(docs, F.col("doc_id") < 3, PIECES).collect()}
    counts, total = {"river": 2, "stone": 2}, 7  # three of the seven are ends
    alone = {texts[i]: taught[i].lattice_score for i in (0, 2, 3)}
    chance = lambda n, rest: math.log10(max(n - lm.DISCOUNT, 0) / total + rest)
    for i, text in enumerate(texts):
        words = text.lower().split()
        assert taught[i].lattice_score == pytest.approx(sum(alone[w] for w in words))
        spare = lm.DISCOUNT * 3 / total
        assert taught[i].score == pytest.approx(sum(chance(counts.get(w, 0), spare * 10 ** alone[w]) for w in words) + chance(3, 0))
