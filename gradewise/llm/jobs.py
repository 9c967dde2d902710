"""Corpus jobs: each applies one operator with production settings to the tables of a folder.

Every function takes ``(spark, tables_dir)``, reads ``<table>.parquet`` whole and returns one row
per document or page unless its docstring says otherwise.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gradewise.llm import (alignment, decontamination, jaccard, language, pieces, quality, repeats, scoring,
                           secrets, sharding, urls, vectors)
from gradewise.llm.texts import read_table

PAGE_RULES = [
    urls.Rule("block", "net", "/"),
    urls.Rule("allow", "example.net", "/en/"),
    urls.Rule("block", "example.com", "/de/"),
    urls.Rule("allow", "org", "/fr/"),
]
SHARDS = 24


def quality_rules(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Measures of every document and whether it is kept by the rules of its language and source."""
    return quality.judge_quality(read_table(spark, tables_dir, "documents"))


def secret_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Credentials in every document: counts by pattern, a digest of the pattern spans, and all
    spans with those found by entropy."""
    found = secrets.scan_secrets(read_table(spark, tables_dir, "documents"))

    def of(*kinds: str) -> Column:
        return F.filter("spans", lambda s: s["kind"].isin(*kinds))

    return found.select(
        "doc_id",
        *[F.size(of(k)).cast("bigint").alias(f"n_{k}") for k in secrets.PATTERN_KINDS],
        F.sha2(secrets.span_list(of(*secrets.PATTERN_KINDS)), 256).alias("base_sha256"),
        secrets.span_list(F.col("spans")).alias("spans"))


def url_filter(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The allow or block decision for every page, aliases included."""
    return urls.judge_pages(read_table(spark, tables_dir, "pages"), PAGE_RULES)


def language_id(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The predicted language of every document, by a model that has not seen the documents
    marked ``held_out``."""
    docs = read_table(spark, tables_dir, "documents").withColumn(
        "held_out", F.crc32(F.col("doc_id").cast("string")) % 4 == 2)
    model = language.train(docs.where(~F.col("held_out")))
    return language.identify_language(docs.select("doc_id", "held_out", "text"), model).drop("text")


def repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What is left of every document without the passages of earlier documents."""
    return repeats.remove_repeats(read_table(spark, tables_dir, "documents"))


def benchmark_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per document and benchmark item that it contains, small edits included."""
    return decontamination.find_leaks(read_table(spark, tables_dir, "documents"),
                                      read_table(spark, tables_dir, "benchmark"))


def piece_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The token ids of every document and whether they decode to its text."""
    return pieces.encode_texts(read_table(spark, tables_dir, "documents"), pieces.load_model(spark))


def curve_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The shard and slot of every document along a curve through size, language and source."""
    assigned = sharding.assign_shards(read_table(spark, tables_dir, "documents"),
                                      ["lang", "source"], SHARDS)
    return assigned.select("doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard",
                           "slot", F.lit(None).cast("int").alias("grown_shard"))


def target_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much closer every document is to the documents labelled good than to the corpus."""
    docs = read_table(spark, tables_dir, "documents")
    good = read_table(spark, tables_dir, "labels").where("quality = 1")
    return scoring.score_texts(docs, good)


def token_alignment(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How the tokens of two public tokenizers cover each other in every document, and how usual
    the linked token pairs are in the corpus."""
    aligned = alignment.align_texts(read_table(spark, tables_dir, "documents"))
    digest = F.when(F.col("groups") == "", "").otherwise(F.sha2("groups", 256))
    return alignment.score_links(aligned.withColumn("groups_sha256", digest).drop("groups"))


def similar_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The group of every embedding among those with a cosine similarity of 0.9 or more."""
    return vectors.group_vectors(read_table(spark, tables_dir, "embeddings"))


def near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The group of near duplicates of every document: four-word n-grams, 85 percent alike."""
    return jaccard.group_near_duplicates(read_table(spark, tables_dir, "documents"), words=4,
                                         share=85)
