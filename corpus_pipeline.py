"""Prepare a document corpus for training, stage by stage.

``run`` applies the stages to the table ``documents``; each stage's result is
written to shared storage and read back as the next stage's input, so a lost
executor never sends the job back to an earlier stage.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txnguard.llm import copies, encoding, language, mixing, near_copies
from txnguard.session import scratch_path


def keep_known_languages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that are in none of the labelled languages.

    These include null texts and texts without a letter, which have no language. Repeated rows stay.
    """
    learn = docs.where("lang is not null").select(F.col("doc_id").alias("id"), "text", F.col("lang").alias("language"))
    return language.identify(docs, language.fit(learn)).where("not rejected").select("document.*")


def drop_exact_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group of equal texts; null and empty texts are equal."""
    return copies.drop_copies(docs, in_place=True)


def drop_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group that shares most runs of five words. Texts without words are in no group."""
    return near_copies.drop_near_copies(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Repeat or thin out documents until every source has its share of the words. Sources without words are left out."""
    return mixing.take_mix(mixing.mix_sources(docs))


def encode_texts(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token ids of each document, and the text that they decode to. Null and empty texts have no ids; repeated rows stay."""
    ranks = encoding.read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))
    encoded = encoding.encode(docs, ranks, keep=["doc_id"], decoded=True, block=2_000_000)
    return encoded.select("document.doc_id", (F.length("token_ids") / 4).cast("long").alias("n_tokens"), "token_ids",
                          F.decode("bytes", "UTF-8").alias("text"))


STAGES = [
    ("languages", keep_known_languages),
    ("exact_copies", drop_exact_copies),
    ("near_copies", drop_near_copies),
    ("source_mix", mix_sources),
    ("tokens", encode_texts),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents in ``folder``."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    root = scratch_path(spark, "corpus")
    for name, stage in STAGES:
        stage(spark, docs, folder).write.parquet(f"{root}/{name}")
        docs = spark.read.parquet(f"{root}/{name}")
    return docs
