"""Jobs over the shared document tables, as functions of a session and the folder that holds them."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from plantrisk.llm import bpe, divergence, exact_dedup, language_id, language_model, licenses, mixing, near_dedup, quality, secret_scan, substring_dedup


def _documents(spark: SparkSession, root: str) -> DataFrame:
    return spark.read.parquet(f"{root}/documents.parquet")


def exact_copies(spark: SparkSession, root: str) -> DataFrame:
    """Every document with the largest id among equal texts, and whether it is the one that stays."""
    marked = exact_dedup.mark_copies(_documents(spark, root).select("doc_id", "text"))
    return marked.withColumnRenamed("id", "doc_id")


def token_digests(spark: SparkSession, root: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Token counts and digests of every document's ids and of the text decoded from them."""
    ranks = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    decode = bpe.decoder(spark, ranks)
    return bpe.encode(_documents(spark, root), ranks).select(
        "doc_id", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"), F.sha2(decode(F.col("ids")), 256).alias("decoded_sha256"))


def _span_list(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def secret_spans(spark: SparkSession, root: str) -> DataFrame:
    """Secrets in every document: counts by pattern, a digest of the patterns' spans, and all spans."""
    docs = _documents(spark, root)
    model = secret_scan.RandomnessModel.train(secret_scan.labelled_strings(docs))
    found = secret_scan.find_secrets(docs, model)

    def count(kind: str) -> Column:
        return F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    base = F.filter("spans", lambda s: s["kind"] != "random")
    return found.select("doc_id", *[count(kind) for kind in secret_scan.KINDS],
                        F.sha2(_span_list(base), 256).alias("base_sha256"), _span_list(F.col("spans")).alias("spans"))


def license_labels(spark: SparkSession, root: str) -> DataFrame:
    """Licences that every document states, with the places of the three most common notices."""
    base = F.filter("matches", lambda m: m["phrase"].isin(list(licenses.BASE_PHRASES)))
    def labels(of: Column) -> Column:
        return F.array_join(F.array_sort(F.array_distinct(F.transform(of, lambda m: m["label"]))), ",")

    return licenses.find_licenses(_documents(spark, root)).withColumn("base", base).select(
        "doc_id", "n_words", F.size("base").cast("long").alias("n_base"),
        F.array_min(F.transform("base", lambda m: m["word"])).alias("first_word"),
        F.array_max(F.transform("base", lambda m: m["word"])).alias("last_word"),
        labels(F.col("base")).alias("base_labels"), labels(F.col("matches")).alias("labels"), "score")


def source_mix(spark: SparkSession, root: str) -> DataFrame:
    """How many words of every document a mix with the target weights takes."""
    return mixing.mix_sources(_documents(spark, root)).select(
        "doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"))


def near_copies(spark: SparkSession, root: str) -> DataFrame:
    """Groups of near copies among all documents: sets of four-word shingles that are 80% alike."""
    return near_dedup.group_near_copies(_documents(spark, root), shingle_words=4)


def without_repeated_passages(spark: SparkSession, root: str) -> DataFrame:
    """Every document without the passages that a document of smaller id has too."""
    return substring_dedup.remove_repeated_passages(_documents(spark, root))


def page_languages(spark: SparkSession, root: str) -> DataFrame:
    """The language of every web page, with a text model trained from labelled documents."""
    model = language_id.LanguageModel.train(_documents(spark, root))
    pages = spark.read.parquet(f"{root}/pages.parquet").select(
        F.col("page_id").alias("id"), language_id.page_text("html").alias("text"),
        language_id.declared_language(F.col("html")).alias("declared"), language_id.url_host(F.col("url")).alias("host"))
    return language_id.identify_languages(pages, model).withColumnRenamed("id", "page_id")


def language_model_scores(spark: SparkSession, root: str) -> DataFrame:
    """Log-probability of every document under a trigram model, with a fifth of the documents held out."""
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 1, F.lit(False))
    docs = _documents(spark, root).select("doc_id", "text", (~held_out).alias("train"))
    return language_model.score_documents(docs).select(
        "doc_id", held_out.alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")


def quality_scores(spark: SparkSession, root: str) -> DataFrame:
    """The quality of every document, learnt from labels of three quarters of the documents."""
    docs, apart = _documents(spark, root), quality.held_out("doc_id", 4, 2)
    model = quality.train_quality(docs, spark.read.parquet(f"{root}/labels.parquet").where(~apart))
    return quality.score_quality(docs, model).select(
        "doc_id", apart.alias("held_out"), "score", (F.col("score") >= 0.7).cast("int").alias("predicted"))


def source_differences(spark: SparkSession, root: str) -> DataFrame:
    """How the sources of each language differ in their use of terms, from one another and from the language."""
    return divergence.compare_sources(_documents(spark, root))
