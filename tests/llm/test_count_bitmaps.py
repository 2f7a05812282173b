"""Distances between sources against counting each word by itself. All documents are made up for the tests."""

import random
import re
from collections import Counter

import pytest

from ledgerline.llm import count_bitmaps, queries
from tests.llm.corpora import ODD_TEXTS, sentence


def plain_divergence(rows, least, top=50):
    found, by_lang = [], {}
    for lang, source, text in rows:
        terms = re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", re.sub("[A-Z]+", lambda m: m[0].lower(), text or ""))
        by_lang.setdefault(lang or "", []).append((source or "", Counter(terms)))
    for lang, docs in by_lang.items():
        seen = Counter(t for _, c in docs for t in c)
        kept = {t for t, n in seen.items() if n >= least}
        groups = {source: Counter() for source, _ in docs}
        for source, c in docs:
            groups[source].update({t: n for t, n in c.items() if t in kept})

        def share(counts):
            total = sum(counts.values())
            return {t: 1 + 10**9 * (counts[t] + 5) // (total + 5 * len(kept)) for t in kept}

        whole = share(sum(groups.values(), Counter()))
        shares = {source: share(c) for source, c in groups.items()}
        for source, p in shares.items():
            pairs = [(x, sum(abs(p[t] - q[t]) for t in kept)) for x, q in shares.items() if x != source]
            terms = [(t, p[t] - whole[t]) for t in kept if groups[source][t] and p[t] > whole[t]]
            for part, items in (("pair", pairs), ("term", terms)):
                ranked = sorted(items, key=lambda x: (-x[1], x[0].encode()))
                found += [(lang, source, part, *x, rank) for rank, x in enumerate(ranked, 1) if part == "pair" or rank <= top]
    return sorted(found)


@pytest.mark.parametrize("block", [4096, 16])
def test_distances_equal_plain_counting(spark, tmp_path, monkeypatch, block):
    monkeypatch.setattr(count_bitmaps, "BLOCK", block)
    rng = random.Random(block)
    rows = [(rng.choice(["en", None]), rng.choice(["a", "b", None, "ü"]), t) for t in ODD_TEXTS * 3]
    for _ in range(400):
        lang, source = rng.choice(["en", "de"]), rng.choice("aaaabcdé")
        text = sentence(rng, rng.randint(1, 80)) + rng.choice([" 7even", " ÉTÉ été", " " + source * 3, "-" + source])
        rows.append((lang, source, text.title() if rng.random() < 0.3 else text))
    rows += [("en", "empty", ""), ("xx", "one", "rare"), ("xx", "two", None)]
    docs = spark.createDataFrame([(i, *r, i) for i, r in enumerate(rows)], "doc_id long, lang string, source string, text string, value long")
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    got = queries.source_differences(spark, str(tmp_path))
    assert got.columns == ["lang", "source", "part", "item", "value", "rank"]
    want = plain_divergence(rows, 30)
    assert sorted(map(tuple, got.collect())) == want and {r[0] for r in want} >= {"", "en", "de", "xx"}


def test_no_documents(spark):
    assert count_bitmaps.source_divergence(spark.createDataFrame([], "lang string, source string, text string")).count() == 0
