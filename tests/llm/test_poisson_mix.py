"""Copies must follow the Poisson distribution and sources their target shares. All rows are made up for the tests."""

import math
from collections import Counter

import pytest
from pyspark.sql import functions as F

from ledgerline.llm import poisson_mix


def test_steps_are_poisson_chances(spark):
    for rate in (0.01, 1.0, 3.7, 900.0):
        steps = spark.range(1).select(poisson_mix.poisson_steps(F.lit(rate)).alias("s")).first().s
        total = 0.0
        for k, step in enumerate(steps):
            total += math.exp(-rate + k * math.log(rate) - math.lgamma(k + 1))
            assert step == pytest.approx(total, abs=1e-9)
        assert steps[-1] == pytest.approx(1, abs=1e-9)


@pytest.fixture(scope="module")
def sources(spark):
    return spark.range(30_000).select(
        F.col("id").alias("doc_id"), F.lit("0123456789").alias("text"), F.lit("x").alias("copy"), F.lit("y").alias("rate"),
        F.when(F.col("id") % 10 < 7, "large").when(F.col("id") % 10 < 9, "small").otherwise(None).alias("source"))


@pytest.mark.parametrize("sent", [poisson_mix.SENT_SOURCES, 0])
def test_target_shares_and_spread(sources, monkeypatch, sent):
    monkeypatch.setattr(poisson_mix, "SENT_SOURCES", sent)
    rows = poisson_mix.mix_sources(sources, {"large": 1, "small": 2, None: 1}, size=1.0, seed=4).collect()
    shares = Counter(r.source for r in rows)
    assert shares["large"] / len(rows) == pytest.approx(0.25, abs=0.01)
    assert shares["small"] / len(rows) == pytest.approx(0.5, abs=0.01)
    assert len(rows) == pytest.approx(30_000, rel=0.02)
    copies = Counter(r.doc_id for r in rows if r.source == "small")
    rate = 0.5 * 30_000 / 6_000
    for k, n in Counter(copies.values()).items():
        assert n / 6_000 == pytest.approx(math.exp(-rate) * rate**k / math.factorial(k), abs=0.02)
    ids = [r.doc_id for r in rows]
    assert sum(a < b for a, b in zip(ids, ids[1:])) / len(ids) == pytest.approx(0.5, abs=0.03)


def test_same_seed_same_result(sources):
    once, again, other = (poisson_mix.mix_sources(sources, seed=s).select("doc_id", "copy") for s in (1, 1, 2))
    assert once.exceptAll(again).count() == 0 and once.exceptAll(other).count() > 0


def test_odd_rows(spark):
    rows = [(None, None, None), (1, None, None), (2, "", "a"), (3, "text", "b"), (3, "text", "b")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    kept = Counter(r.doc_id for r in poisson_mix.mix_sources(docs, {"b": 1.0}, size=20).collect())
    assert set(kept) - {3, None, 1, 2} == set() and kept[3] % 2 == 0 and kept[3] > 0
    assert poisson_mix.mix_sources(docs.limit(0)).count() == 0
