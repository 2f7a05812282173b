"""Every job over a small folder of corpus tables, against plain Python. All rows are made up for the tests."""

import hashlib
import html
import math
import random
import re
import zlib
from collections import Counter

import pytest

from ledgerline.llm import queries
from tests.llm.corpora import near_copies, sentence
from tests.llm.test_quality_and_hosts import plain_counts
from tests.llm.test_tokenizers import LIBRARY, TIKTOKEN

TEXTS = dict(near_copies(12, groups=3, size=5))
TEXTS[20_000] = sentence(random.Random(12), 5000)  # more tokens than a training sequence holds
TOXIC = {i for i in TEXTS if i % 3 == 0}


def sha(data) -> str:
    return hashlib.sha256(data if isinstance(data, bytes) else data.encode()).hexdigest()


def fold(doc_id: int, folds: int) -> int:
    return zlib.crc32(str(doc_id).encode()) % folds


def words_of(text):
    return re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def write(spark, folder, toxic=TOXIC):
    rows = [(i, t, "en", f"s{i % 3}", len(t or "")) for i, t in TEXTS.items()]
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long").repartition(3).write.parquet(f"{folder}/documents.parquet")
    labels = [(i, int(i % 2 == 0), int(i in toxic)) for i in TEXTS if i % 7]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    return folder


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    return write(spark, str(tmp_path_factory.mktemp("corpus")))


def by_id(df):
    rows = df.collect()
    assert len(rows) == len(TEXTS)
    return {r.doc_id: r for r in rows}


def test_quality_counts_and_verdicts(spark, folder):
    got = by_id(queries.document_quality(spark, folder))
    names = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed"]
    assert {i: tuple(r[n] for n in names) for i, r in got.items()} == {i: plain_counts(t) for i, t in TEXTS.items()}
    assert not any(r.kept and r.base_failed for r in got.values()) and any(r.kept for r in got.values())


def test_pages_take_the_marks_of_their_documents(spark, tmp_path):
    openings = {1: 'Tea & "milk" <cold>', 2: "Two hands", 3: "Two hands", 4: "No mark", 5: ""}
    spark.createDataFrame([(i, f"{t}\nrest {i}") for i, t in openings.items()], "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(1, 1), (2, 1), (3, 0), (5, 1)], "doc_id long, quality int").write.parquet(f"{tmp_path}/labels.parquet")
    urls = {1: "http://a.example.org/fr/x?q", 2: "http://EXAMPLE.net/en/", 3: "https://b.example.net/de", 4: "http://example.com/de/1#x", 5: None}
    pages = [(i, urls[i], f"<html><title>{html.escape(t)}</title></html>") for i, t in openings.items()]
    spark.createDataFrame(pages, "page_id long, url string, html string").write.parquet(f"{tmp_path}/pages.parquet")
    assert {r.page_id: r.good for r in queries.page_outcomes(spark, str(tmp_path)).collect()} == {1: True, 2: None, 3: None, 4: None, 5: None}
    got = {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in queries.page_verdicts(spark, str(tmp_path)).collect()}
    assert got.pop(5)[:3] == ("", "", None)
    assert got == {1: ("a.example.org", "/fr/x", "org/fr/", "allow"), 2: ("example.net", "/en/", "example.net/en/", "allow"),
                   3: ("b.example.net", "/de", "net/", "block"), 4: ("example.com", "/de/1", "example.com/de/", "block")}


def test_groups_share_nine_tenths_of_their_shingles(spark, folder):
    sets = {i: {tuple(w[k : k + 3]) for k in range(max(len(w) - 2, 1))} if (w := words_of(t)) else set() for i, t in TEXTS.items()}
    group = {i: i for i in sets}
    for a in sorted(sets):
        for b in sets:
            if sets[a] and 100 * len(sets[a] & sets[b]) >= 90 * len(sets[a] | sets[b]) and group[a] != group[b]:
                low, high = sorted((group[a], group[b]))
                group = {i: low if g == high else g for i, g in group.items()}
    got = by_id(queries.similar_document_groups(spark, folder))
    assert {i: (r.n_shingles, r.component_id) for i, r in got.items()} == {i: (len(s), group[i]) for i, s in sets.items()}


def test_base_score_learns_from_six_of_seven_folds(spark, folder):
    tokens = {i: [*words_of(t), "\n"] for i, t in TEXTS.items()}  # no word holds a line break, so it can mark the end
    counts = Counter(w for i, ws in tokens.items() if fold(i, 7) != 2 for w in ws)
    total = sum(counts.values())
    for i, r in by_id(queries.document_likelihood(spark, folder)).items():
        score = sum(math.log10((counts[w] + 1) / (total + len(counts) + 1)) for w in tokens[i])
        assert (r.held_out, r.n_tokens, r.n_known, r.train_tokens) == (fold(i, 7) == 2, len(tokens[i]), sum(w in counts for w in tokens[i]), total)
        assert math.isclose(r.base_score, score, rel_tol=1e-9) and r.score < 0


def test_token_counts_and_digests(spark, folder):
    counted, digests = by_id(queries.document_token_counts(spark, folder)), by_id(queries.document_token_digests(spark, folder))
    for i, t in TEXTS.items():
        pieces, ids = len(LIBRARY.encode(t or "")), TIKTOKEN.encode_ordinary(t or "")
        assert (counted[i].n_bytes, counted[i].n_tokens, counted[i].over_limit) == (len((t or "").encode()), pieces, pieces > 4096)
        assert (digests[i].n_tokens, digests[i].ids_sha256, digests[i].decoded_sha256) == (len(ids), sha(b"".join(n.to_bytes(4, "little") for n in ids)), sha(t or ""))
    assert counted[20_000].over_limit


def test_toxicity_never_learns_from_the_held_out_fold(spark, folder, tmp_path):
    got = by_id(queries.document_toxicity(spark, folder))
    assert all(r.held_out == (fold(i, 5) == 0) and 0 <= r.score <= 1 and r.predicted == (r.score >= 0.5) for i, r in got.items())
    turned = {i for i in TEXTS if (i in TOXIC) != (fold(i, 5) == 0)}
    again = by_id(queries.document_toxicity(spark, write(spark, str(tmp_path), turned)))
    assert all(math.isclose(again[i].score, r.score, abs_tol=1e-6) for i, r in got.items())


def test_edited_texts_end_with_the_next_document(spark, folder):
    got, order = by_id(queries.document_fingerprints(spark, folder)), sorted(TEXTS, reverse=True)
    for i, after in zip(order, [*order[1:], order[0]]):
        text, n = TEXTS[i] or "", len(TEXTS[i] or "") // 3
        assert (got[i].n_chars, got[i].edited_sha256) == (len(text), sha(text[: len(text) - n] + (TEXTS[after] or "")[:n]))
        assert 0 <= got[i].near_edited <= 1 and (got[i].near_next == 1) == (got[i].fingerprint == got[after].fingerprint)
