"""The classifier is tested on held-out texts. Texts, labels and the words that mark toxic ones are made up for the tests."""

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from ledgerline.llm import toxicity_cnn as cnn
from tests.llm.corpora import ODD_TEXTS, sentence

MARKS = {"en": ["blockhead", "dimwit", "oaf"], "de": ["trottel", "depp"]}


def corpus(seed, count):
    rng = random.Random(seed)
    rows = []
    for i in range(count):
        lang, toxic = rng.choice(["en", "de"]), int(rng.random() < 0.3)
        words = sentence(rng, rng.randint(5, 200)).split()
        if toxic:
            words[rng.randrange(len(words))] = rng.choice(MARKS[lang]) + rng.choice(["", ",", "!"])
        rows.append((i, " ".join(words), lang, toxic, "s"))
    return rows


def train(docs):
    return cnn.train(docs.drop("toxic"), docs.select("doc_id", "toxic"))


@pytest.fixture(scope="module")
def model(spark):
    rows = corpus(1, 900) + [(10_000 + i, t, None, None if i % 2 else 0, "s") for i, t in enumerate(ODD_TEXTS)]
    return train(spark.createDataFrame(rows, "doc_id long, text string, lang string, toxic int, score string"))


def test_held_out_accuracy(spark, model):
    assert set(model.thresholds) == {"en", "de"}
    docs = spark.createDataFrame(corpus(2, 400), "doc_id long, text string, lang string, toxic int, score string")
    rows = cnn.score_toxicity(docs, model).collect()
    assert len(rows) == 400
    assert sum((r.score >= 0.5) == r.toxic for r in rows) >= 392
    assert sum((r.score >= r.toxic_threshold) == r.toxic for r in rows) >= 392


def test_score_depends_on_the_text_alone(spark, model):
    rows = [(i, t, lang) for i, t in enumerate(ODD_TEXTS + ["you oaf"]) for lang in ("en", "de", None)]
    got = cnn.score_toxicity(spark.createDataFrame(rows, "doc_id long, text string, lang string"), model).collect()
    scores = {}
    for r in got:
        assert 0 <= r.score <= 1 and scores.setdefault(r.doc_id, r.score) == r.score
    assert len(got) == len(rows) and scores[len(ODD_TEXTS)] > 0.5 > scores[0] == scores[1]


def test_copies_take_one_place_of_the_sample(spark):
    rows = spark.createDataFrame(corpus(3, 300), "doc_id long, text string, lang string, toxic int, score string")
    first = rows.where("toxic = 1").orderBy(F.xxhash64("text")).limit(1)
    docs = rows.unionByName(first.withColumn("doc_id", F.explode(F.sequence(F.lit(1000).cast("long"), F.lit(1200).cast("long"))))).unionByName(first)
    alone, copied = train(rows), train(docs)
    assert np.allclose(alone.embedding, copied.embedding, atol=1e-6) and np.allclose(alone.output, copied.output, atol=1e-6)
    assert alone.thresholds == copied.thresholds and alone.embedding[:, 0].max() > 1


def test_every_labelled_text_counts(spark):
    # One insult is only in the toxic texts whose hashes are the greatest of thousands.
    texts = spark.range(6000).select(F.concat(F.lit("river stone oaf "), "id").alias("text"), F.lit(1).alias("toxic"))
    rare = spark.range(6000).select(F.concat(F.lit("river stone dimwit "), "id").alias("text"), F.lit(1).alias("toxic")).orderBy(F.xxhash64("text").desc()).limit(60)
    clean = spark.range(3000).select(F.concat(F.lit("river stone lamp "), "id").alias("text"), F.lit(0).alias("toxic"))
    docs = texts.unionByName(rare).unionByName(clean).select(F.xxhash64("text").alias("doc_id"), "text", F.lit("en").alias("lang"), "toxic").localCheckpoint()
    asked = spark.createDataFrame([(1, "river dimwit", "en"), (2, "river lamp", "en")], "doc_id long, text string, lang string")
    scores = {r.doc_id: r.score for r in cnn.score_toxicity(asked, train(docs)).collect()}
    assert scores[1] > 0.5 > scores[2]


def test_nothing_to_learn_from(spark):
    docs = spark.createDataFrame([(1, "a b", "en", 0)], "doc_id long, text string, lang string, toxic int")
    for some in (docs, docs.limit(0)):
        blank = train(some)
        assert all(r.score < 0.5 for r in cnn.score_toxicity(docs, blank).collect())
    assert cnn.score_toxicity(docs.limit(0), blank).count() == 0
