"""Turns raw documents into training sequences.

Low-quality and toxic documents go, then near copies, then passages that
earlier documents hold; the rest is packed. Each stage's result is written as
Parquet and read by the next, so a stopped run loses one stage at most.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from contactlake.llm.near_duplicates import near_duplicates
from contactlake.llm.packing import pack_documents
from contactlake.llm.quality import score_quality
from contactlake.llm.repeats import remove_repeats
from contactlake.llm.tables import read_table, stored
from contactlake.llm.toxicity import score_toxicity

COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")


def _chosen(docs: DataFrame, decided: DataFrame) -> DataFrame:
    """The documents whose ids ``decided`` holds."""
    return docs.join(decided.select("doc_id").distinct(), "doc_id", "left_semi").select(*COLUMNS)


def _labels(spark: SparkSession, tables: str, column: str) -> DataFrame:
    return read_table(spark, tables, "labels").select("doc_id", F.col(column).alias("label"))


def keep_good_quality(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Drops documents that are more likely of low quality than not."""
    return _chosen(docs, score_quality(docs, _labels(spark, tables, "quality")).where("score >= 0.5"))


def drop_toxic(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Drops documents that are predicted toxic."""
    return _chosen(docs, score_toxicity(docs, _labels(spark, tables, "toxic")).where("predicted = 0"))


def drop_near_copies(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Keeps the document with the smallest id of each group of near duplicates, once if its row is repeated."""
    return _chosen(docs, near_duplicates(docs).where("doc_id = class_id")).dropDuplicates(["doc_id", "text"])


def cut_repeats(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Cuts passages of 50 bytes or more that earlier documents hold; documents with nothing left go.

    Characters that a cut divides are dropped.
    """
    known = docs.withColumn("known", F.col("text").isNotNull())
    cut = remove_repeats(known, carried=("lang", "source", "known")).where("n_bytes = 0 OR length(kept) > 0")
    whole = F.col("kept").cast("string")
    left = F.when(F.size("removed") > 0, F.replace(F.make_valid_utf8(whole), F.lit("\ufffd"), F.lit(""))).otherwise(whole)
    texts = cut.withColumn("text", F.when(F.col("known"), left))
    return texts.withColumn("n_chars", F.char_length("text").cast("long")).select(*COLUMNS)


def pack(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Packs the documents into sequences of 1,024 tokens."""
    return pack_documents(docs, f"{os.environ['TOKENIZER_DIR']}/byte_bpe_50k.json")


STAGES = [
    ("quality", keep_good_quality),
    ("toxicity", drop_toxic),
    ("near_copies", drop_near_copies),
    ("repeats", cut_repeats),
    ("packing", pack),
]


def run(spark: SparkSession, tables: str) -> DataFrame:
    """All stages over the documents table."""
    docs = read_table(spark, tables, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, tables), f"pipeline-{name}")
    return docs
