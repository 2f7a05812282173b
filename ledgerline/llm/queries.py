"""Jobs over a folder of corpus tables (`documents.parquet`, `labels.parquet`, `pages.parquet`).

Each function takes a SparkSession and the folder, and returns its result for every row of the table it works on.
Vocabulary files are read from the folder that the environment variable TOKENIZER_DIR names.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.llm import (bpe_transducer, count_bitmaps, filter_orders, host_reputation, jaccard_join, lattice_lm, line_windows, lz_fingerprint, poisson_mix,
                            quality_ratio, repeated_bytes, token_counts, toxicity_cnn)

#: Texts of more tokens than this do not fit one training sequence.
CONTEXT_TOKENS = 4096


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def vocabulary(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def fold(folds: int) -> Column:
    """Number of the fold that a document belongs to."""
    return F.crc32(F.col("doc_id").cast("string")) % folds


#: So many documents that people marked as good stand for good language; their ids are sent to every task.
TRUSTED_DOCUMENTS = 20_000


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Faults of every document, and whether it reads like the documents that people marked as good.

    Those with the smallest hashes, at most TRUSTED_DOCUMENTS, are the trusted texts; the raw corpus is counted whole.
    """
    good = table(spark, folder, "labels").where("quality = 1").select("doc_id").distinct().orderBy(F.xxhash64("doc_id"), "doc_id").limit(TRUSTED_DOCUMENTS)
    docs = table(spark, folder, "documents").select("doc_id", "text").join(F.broadcast(good.withColumn("good", F.lit(True))), "doc_id", "left")
    return quality_ratio.judge_quality(docs, F.col("good"))


#: Sites to leave out or to keep whatever their pages' outcomes.
BLOCKED, ALLOWED = ("net/", "example.com/de/"), ("example.net/en/", "org/fr/")

OPENING = 60  # characters of a document's first line that its page has as title


def page_outcomes(spark: SparkSession, folder: str) -> DataFrame:
    """The pages with `good`: the quality that people gave the document on the page, if they saw it.

    A page has its document's opening as title. An opening whose documents got different marks tells nothing.
    """
    opening = F.substring(F.substring_index("text", "\n", 1), 1, OPENING)
    marks = table(spark, folder, "documents").select("doc_id", opening.alias("opening")).join(table(spark, folder, "labels").select("doc_id", "quality"), "doc_id")
    marks = marks.groupBy("opening").agg(F.min("quality").alias("low"), F.max("quality").alias("high")).where("low = high and opening <> ''")
    title = F.regexp_extract("html", "(?s)<title>(.*?)</title>", 1)
    for written, meant in (("&lt;", "<"), ("&gt;", ">"), ("&quot;", '"'), ("&#x27;", "'"), ("&amp;", "&")):
        title = F.replace(title, F.lit(written), F.lit(meant))
    pages = table(spark, folder, "pages").select("page_id", "url", title.alias("opening"))
    return pages.join(marks, "opening", "left").select("page_id", "url", (F.col("low") == 1).alias("good"))


def page_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Whether to keep each page by its url: site rules first, then the reputation of its host."""
    return host_reputation.judge_urls(page_outcomes(spark, folder), BLOCKED, ALLOWED)


def similar_document_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents that share nine tenths of their three-word sequences."""
    return jaccard_join.jaccard_groups(table(spark, folder, "documents"), words=3, percent=90)


def document_token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Size of every document in bytes and tokens, and whether it exceeds the context length."""
    docs = table(spark, folder, "documents").select("doc_id", "text")
    counted = token_counts.count_tokens(docs, vocabulary("piece_bpe_32k.model"))
    return counted.withColumn("over_limit", counted["n_tokens"] > CONTEXT_TOKENS)


def document_token_digests(spark: SparkSession, folder: str) -> DataFrame:
    """Digests of every document's token ids and of the text decoded from them, to compare two encoders or two runs."""
    docs = table(spark, folder, "documents").select("doc_id", "text")
    return bpe_transducer.round_trip_digests(docs, vocabulary("byte_bpe_multi_50k.tiktoken"))


def document_likelihood(spark: SparkSession, folder: str) -> DataFrame:
    """Log probability of every document under a model learned from six of seven folds."""
    docs = table(spark, folder, "documents").select("doc_id", "text")
    held_out = fold(7) == 2
    scored = lattice_lm.score_texts(docs, ~held_out, vocabulary("piece_bpe_32k.model"))
    return scored.select("doc_id", held_out.alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score", "lattice_score")


def mixed_sources(spark: SparkSession, folder: str) -> DataFrame:
    """The corpus with sources brought nearer to each other: each weighs the square root of its size."""
    return poisson_mix.mix_sources(table(spark, folder, "documents"), power=0.5, seed=11)


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document by a classifier that learned from four of five folds."""
    docs = table(spark, folder, "documents").select("doc_id", "text", "lang")
    held_out = fold(5) == 0
    model = toxicity_cnn.train(docs, table(spark, folder, "labels").select("doc_id", "toxic").where(~held_out))
    scored = toxicity_cnn.score_toxicity(docs, model)
    return scored.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"),
                         (F.col("score") >= F.col("toxic_threshold")).alias("toxic_for_language"))


def documents_without_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """All documents without the passages that an earlier document, or place, already has."""
    return line_windows.remove_repeated_lines(table(spark, folder, "documents"))


def document_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprints of every document and of an edited form of it, with how alike they are to tell edits from other texts."""
    found = lz_fingerprint.edit_likeness(table(spark, folder, "documents"))
    return found.select("doc_id", "n_chars", F.sha2("edited_text", 256).alias("edited_sha256"), "fingerprint", "edited_fingerprint", "near_edited", "near_next")


def filter_interactions(spark: SparkSession, folder: str) -> DataFrame:
    """How five filters overlap in each language, for every order in which they may be applied.

    Filters A to D are the faults of `filter_orders.text_faults`; E leaves out a text that a smaller doc_id has already.
    """
    docs = table(spark, folder, "documents")
    digest = F.unhex(F.sha2(F.coalesce("text", F.lit("")), 256))
    first = filter_orders.first_copies(docs.select("doc_id", digest.alias("digest"))).select(F.col("doc_id").alias("first_id"), F.col("digest").alias("first_digest"))
    marks = table(spark, folder, "labels").groupBy("doc_id").agg(F.max(F.col("quality") == 1).alias("good"), F.max(F.col("toxic") == 1).alias("toxic"))
    found = docs.select("doc_id", F.col("lang").alias("part"), digest.alias("digest"), *[c.alias(k) for k, c in filter_orders.text_faults(F.col("text")).items()])
    found = found.join(first, found["doc_id"].eqNullSafe(first["first_id"]) & (found["digest"] == first["first_digest"]), "left")
    found = found.withColumn("E", F.isnull("first_digest")).join(marks, "doc_id", "left")
    return filter_orders.audit_orders(found, "ABCDE", ["good", "toxic"])


def source_differences(spark: SparkSession, folder: str) -> DataFrame:
    """How far the sources of each language differ in their words, and the words that mark each source."""
    return count_bitmaps.source_divergence(table(spark, folder, "documents"))


def documents_without_repeated_bytes(spark: SparkSession, folder: str) -> DataFrame:
    """How much of every document an earlier place of the corpus has already, with a digest of what is left."""
    kept = repeated_bytes.remove_repeated_bytes(table(spark, folder, "documents"))
    return kept.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
