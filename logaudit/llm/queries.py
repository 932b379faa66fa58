"""Named queries over a folder of tables: each applies one operator to its whole table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logaudit.llm import attention, chat, decontaminate, exact_dedup, filter_audit, language, mixing, passages, similar, subwords, toxicity, warc
from logaudit.sources.tables import read_table


def exact_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every document, the row that stays of all texts equal up to white space."""
    return exact_dedup.exact_copies(read_table(spark, tables_dir, "documents"))


def chat_transcripts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rendered transcripts of the conversations that are no prefix of a longer one."""
    return chat.chat_transcripts(read_table(spark, tables_dir, "conversations"))


def benchmark_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Benchmark items that stand in training documents, changed words tolerated."""
    return decontaminate.benchmark_leaks(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark"))


def source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words that a mix of all sources takes from each document."""
    return mixing.mix(read_table(spark, tables_dir, "documents"))


def toxicity_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity of every document, learned from the labelled ones."""
    return toxicity.toxicity_scores(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "labels"))


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predicted language of every document."""
    return language.predict_languages(read_table(spark, tables_dir, "documents"))


def archived_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All pages written to WARC archives and read back: digests, sizes and revisits."""
    return warc.archived_pages(read_table(spark, tables_dir, "pages"))


def similar_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every document, the smallest id it is linked to by overlapping word sequences."""
    return similar.similar_documents(read_table(spark, tables_dir, "documents"))


def repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words that each document loses to passages found elsewhere, and a digest of the rest."""
    return passages.remove_repeated_passages(read_table(spark, tables_dir, "documents")).drop("text")


def text_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Log-probability of every document under a model trained on the others."""
    return attention.text_scores(read_table(spark, tables_dir, "documents"))


def filter_interactions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What five text filters remove at each step of every order, for each source."""
    return filter_audit.filter_interactions(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "labels"))


def encoded_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Token count of every document, and digests of its token ids and of the text decoded from them."""
    encoded = subwords.encode_documents(read_table(spark, tables_dir, "documents"))
    return encoded.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )
