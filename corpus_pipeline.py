"""Turns the raw documents of a folder into token ids for training, stage by stage.

Each stage is a function of the session, the documents that the stage before kept, and the folder with the other tables
(`labels.parquet`). All but the last return the columns of `documents`: doc_id, text, lang, source and n_chars. The
vocabulary is read from the folder that the environment variable TOKENIZER_DIR names.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.llm import bpe_transducer, jaccard_join, line_windows, poisson_mix, toxicity_cnn
from ledgerline.llm.queries import table, vocabulary
from ledgerline.session import scratch_root

COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Leave out documents whose toxicity reaches the threshold of their language."""
    model = toxicity_cnn.train(docs, table(spark, folder, "labels"))
    return toxicity_cnn.score_toxicity(docs, model).where("score < toxic_threshold").select(COLUMNS)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Remove passages that an earlier document has. A document of which nothing is left goes."""
    found = line_windows.remove_repeated_lines(docs)
    left = found.where((F.col("removed_lines") == 0) | (F.btrim("text", F.lit(" \t\n\x0b\x0c\r")) != ""))
    return left.withColumn("n_chars", F.when(F.col("removed_lines") > 0, F.length("text")).otherwise(F.col("n_chars"))).select(COLUMNS)


def drop_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document, that of the smallest id, of each group that shares most five-word sequences.

    Each row is judged by its own text: of different texts under one id, only copies go. Of rows with equal id and text one
    stays. Documents without an id come after all others, so one stays only if its whole group has no id.
    """
    own = F.struct(F.isnull("doc_id").alias("unnamed"), "doc_id", F.xxhash64("text").alias("text"))
    docs = docs.withColumn("_row", own)
    groups = jaccard_join.jaccard_groups(docs, words=5, percent=80, id_col="_row")
    copies = groups.where("component_id <> _row").select("_row").distinct()
    # The join has dealt the rows by the same key already, so their texts are not shuffled again.
    return docs.join(copies, "_row", "left_anti").dropDuplicates(["_row"]).select(COLUMNS)


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Bring the sources nearer to each other: each weighs the square root of its size."""
    return poisson_mix.mix_sources(docs, power=0.5, seed=11).select(COLUMNS)


def encode(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token ids of every document."""
    encoded = bpe_transducer.encode(docs.select("doc_id", "source", "text"), vocabulary("byte_bpe_multi_50k.tiktoken"))
    return encoded.withColumn("n_tokens", F.size("ids"))


STAGES = [
    ("toxicity", drop_toxic),
    ("line dedup", drop_repeated_lines),
    ("n-gram Jaccard join", drop_near_copies),
    ("source mixing", mix_sources),
    ("byte-level BPE", encode),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the folder's documents. Each result is stored in the shared scratch folder before the next begins."""
    docs, place = table(spark, folder, "documents"), f"{scratch_root(spark)}/corpus-{uuid.uuid4().hex}"
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, folder).write.parquet(f"{place}/{number}")
        docs = spark.read.parquet(f"{place}/{number}")
    return docs
