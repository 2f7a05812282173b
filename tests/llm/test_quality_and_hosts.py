"""Quality counts against plain Python, and reputations of hosts with known outcomes. All rows are made up for the tests."""

import random
import re

import pytest
from pyspark.sql import functions as F

from ledgerline.llm import host_reputation as hosts
from ledgerline.llm.quality_ratio import judge_quality
from tests.llm.corpora import near_copies, sentence


def plain_counts(text):
    words, lines = re.findall(r"[^\x20\x09-\x0D]+", text or ""), [x for x in (text or "").split("\n") if x.strip(" \t\r\x0b\x0c")]
    windows = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
    covered = {k for i, w in enumerate(windows) if windows.count(w) > 1 for k in range(i, i + 8)}
    symbols = sum(c in "#*$%&|<>" for c in text or "")
    failed = len(words) < 20 or 100 * len(covered) > 30 * len(words)
    return len(words), sum(map(len, words)), symbols, len(lines) - len(set(lines)), len(covered), failed


def test_counts_equal_plain_python(spark):
    rng = random.Random(6)
    rows = near_copies(6, groups=2)
    for i in range(40):
        part = sentence(rng, rng.randint(3, 12))
        rows.append((20_000 + i, rng.choice([" ", "\n", "| ", " <#> "]).join([part] * rng.randint(1, 5) + [sentence(rng, rng.randint(0, 40))])))
    docs = spark.createDataFrame([(t, i, "x", i % 2 == 0) for i, t in rows], "text string, doc_id long, grams string, good boolean")
    got = {r.doc_id: tuple(r)[1:7] for r in judge_quality(docs, F.col("good")).collect()}
    assert got == {i: plain_counts(t) for i, t in rows}


def test_trusted_language_is_kept(spark):
    rng = random.Random(7)
    noise = lambda: " ".join("".join(rng.choice("qxzjkv#%") for _ in range(4)) for _ in range(60))
    rows = [(i, sentence(rng, 60) if i % 4 else noise(), i < 300 and i % 4 > 0) for i in range(600)]
    got = judge_quality(spark.createDataFrame(rows, "doc_id long, text string, good boolean"), F.col("good")).collect()
    assert all(r.kept == (r.doc_id % 4 > 0) for r in got)


def test_quality_of_odd_rows(spark):
    docs = spark.createDataFrame([(1, "a b"), (1, "a b"), (None, None), (2, "")], "doc_id long, text string")
    got = sorted((str(r.doc_id), r.n_words, r.kept) for r in judge_quality(docs, F.lit(None).cast("boolean")).collect())
    assert got == [("1", 2, False), ("1", 2, False), ("2", 0, False), ("None", 0, False)]
    assert judge_quality(docs.limit(0), F.lit(True)).count() == 0


@pytest.mark.parametrize("url,host,path,rule", [
    ("https://Shop.Example.NET/en/a?x=/de/", "shop.example.net", "/en/a", "example.net/en/"),
    ("http://badexample.net/en/a", "badexample.net", "/en/a", "net/"),
    ("http://x.org/fr/#top", "x.org", "/fr/", "org/fr/"),
    ("http://x.org/FR/", "x.org", "/FR/", None),
    ("http://a.net?q", "a.net", "", None),
    ("x://y://z/w", "y:", "//z/w", None),
    ("no scheme.net/", "", "", None),
    (None, "", "", None)])
def test_hosts_paths_and_rules(spark, url, host, path, rule):
    pages = spark.createDataFrame([(1, url, None)], "page_id long, url string, good boolean")
    row = hosts.judge_urls(pages, ["net/"], ["example.net/en/", "org/fr/"]).first()
    assert (row.host, row.path, row.rule, row.verdict) == (host, path, rule, "block" if rule == "net/" else "allow")


def test_reputation_shrinks_to_domain_and_blocks_sure_cases(spark):
    outcomes = [("a.spam.com", i % 12 == 0) for i in range(60)] + [("b.spam.com", False)] + [("spam.com", None)]
    outcomes += [(f"h{i % 40}.fine{i % 9}.org", i % 21 > 0) for i in range(2000)] + [("one-bad.org", False)]
    rows = [(i, f"http://{host}/p", good) for i, (host, good) in enumerate(outcomes)]
    got = {r.host: r for r in hosts.judge_urls(spark.createDataFrame(rows, "page_id long, url string, good boolean")).collect()}
    assert got["a.spam.com"].verdict == "block" and got["a.spam.com"].share < 0.25
    assert got["spam.com"].share < got["one-bad.org"].share
    assert all(r.verdict == "allow" for h, r in got.items() if "fine" in h or h == "one-bad.org")
    none = spark.createDataFrame([], "page_id long, url string, good boolean")
    assert hosts.judge_urls(none).count() == 0
