"""From raw documents to a tokenised training mix, in five stages.

Each stage takes ``(spark, docs, sf_dir)`` and returns the documents that go on, with the same columns; the last
returns their token ids. ``run`` applies them to the table ``documents``, writing each result to shared storage
before the next stage reads it.
"""

from __future__ import annotations

import os
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plantrisk.llm.bpe import encode
from plantrisk.llm.exact_dedup import drop_copies
from plantrisk.llm.language_id import UNKNOWN, LanguageModel, identify_languages
from plantrisk.llm.mixing import repeat_by_source
from plantrisk.llm.near_dedup import group_near_copies
from plantrisk.llm.text import stored


def known_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops documents without letters and those that are in none of the labelled languages. The column
    ``lang`` is what a document declares, ``source`` its host."""
    model = LanguageModel.train(docs)
    found = identify_languages(docs.select(F.struct("doc_id", F.xxhash64("text").alias("text")).alias("id"), "text",
                                           F.col("lang").alias("declared"), F.col("source").alias("host")), model)
    rejected = found.where((F.col("language") == UNKNOWN) | F.col("text_language").isNull()).select("id").distinct()
    key = F.struct(docs["doc_id"], F.xxhash64(docs["text"]).alias("text"))
    return docs.join(rejected, key.eqNullSafe(rejected["id"]), "left_anti")


def distinct_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keeps one document of each text, whatever the case of A-Z."""
    return drop_copies(docs)


def one_of_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keeps one document of each group of near copies. Id and text together name a document, as ids may repeat."""
    key = F.xxhash64(docs["doc_id"], docs["text"])
    groups = group_near_copies(docs.select(key.alias("doc_id"), "text"))
    dropped = groups.where("not kept").select(F.col("doc_id").alias("dropped")).distinct()
    return docs.join(dropped, key == dropped["dropped"], "left_anti")


def weighted_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops and repeats documents so that sources have their target weights."""
    return repeat_by_source(docs)


def token_ids(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The token ids of each document."""
    return encode(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))


STAGES = [
    ("language identification", known_language),
    ("exact deduplication", distinct_texts),
    ("near deduplication", one_of_near_copies),
    ("source mixing", weighted_sources),
    ("tokenisation", token_ids),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    documents = spark.read.parquet(f"{sf_dir}/documents.parquet")
    return reduce(lambda docs, stage: stored(stage[1](spark, docs, sf_dir), "stage"), STAGES, documents)
