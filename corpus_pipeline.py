"""From raw documents to token ids, in five stages.

Documents in no known language go, one document of each group of near duplicates stays, documents
that contain benchmark items go, secrets are masked, and what is left is encoded. Each stage
writes its table before the next one reads it, so a lost executor never repeats an earlier stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gradewise.llm import decontamination, jaccard, language, pieces, secrets
from gradewise.llm.texts import read_table, stored


def keep_known_languages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drops documents whose language cannot be told, such as texts without letters."""
    judged = language.identify_language(
        docs.select(F.struct("*").alias("doc"), "text"), language.train(docs))
    return judged.where(~F.col("rejected")).select("doc.*")


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keeps one row of each group of near duplicates (five-word n-grams, 80 percent alike): the
    one with the smallest id. Rows are told apart by a number of their own, as ids may be missing
    or repeated."""
    rows = stored(docs.select(F.struct("*").alias("doc"),
                              F.monotonically_increasing_id().alias("row")), "numbered-documents")
    groups = jaccard.group_near_duplicates(rows.select(F.col("row").alias("doc_id"), "doc.text"))
    firsts = (groups.select(F.col("doc_id").alias("row"), "component_id")
              .join(rows.select("row", "doc.doc_id"), "row").groupBy("component_id")
              .agg(F.min(F.struct(F.isnull("doc_id"), "doc_id", "row")).alias("first"))
              .select("first.row"))
    return rows.join(firsts, "row", "left_semi").select("doc.*")


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drops documents that contain an item of the ``benchmark`` table."""
    return decontamination.drop_leaking(docs, read_table(spark, tables_dir, "benchmark"))


def mask_secrets(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Replaces secrets in the texts; all documents stay."""
    masked = secrets.mask_secrets(docs)
    if "n_chars" not in docs.columns:
        return masked
    return masked.withColumn("n_chars", F.char_length("text").cast(docs.schema["n_chars"].dataType))


def encode(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The token ids of every document left."""
    return pieces.encode_texts(docs, pieces.load_model(spark))


STAGES = [
    ("language", keep_known_languages),
    ("near_duplicates", keep_one_of_each_group),
    ("benchmark", drop_benchmark_leaks),
    ("secrets", mask_secrets),
    ("tokens", encode),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table."""
    docs = read_table(spark, tables_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, tables_dir), f"corpus-{name}")
    return docs
