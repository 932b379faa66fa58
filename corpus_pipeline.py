"""Turn a raw document table into a training mix, stage by stage.

Each stage works on all documents that the one before it kept. Its result is
written as a table and read back, so a lost executor never repeats a finished
stage.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from logaudit.llm.decontaminate import drop_leaked
from logaudit.llm.exact_dedup import drop_exact_copies
from logaudit.llm.kept import keep
from logaudit.llm.language import drop_unknown_languages
from logaudit.llm.mixing import mixed_documents
from logaudit.llm.similar import drop_similar
from logaudit.sources.tables import read_table

Stage = Callable[[SparkSession, DataFrame, str], DataFrame]


def known_languages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Reject texts without letters or in no learned language."""
    return drop_unknown_languages(docs)


def exact_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one of all texts that are equal up to white space."""
    return drop_exact_copies(docs)


def near_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one of all texts that share most of their word sequences."""
    return drop_similar(docs)


def benchmark_leaks(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Reject documents that hold a passage of the table ``benchmark``."""
    return drop_leaked(docs, read_table(spark, tables_dir, "benchmark"))


def source_mix(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Copy or leave out documents until each source has its share of the words."""
    return mixed_documents(docs)


STAGES: list[tuple[str, Stage]] = [
    ("known_languages", known_languages),
    ("exact_copies", exact_copies),
    ("near_copies", near_copies),
    ("benchmark_leaks", benchmark_leaks),
    ("source_mix", source_mix),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the table ``documents``."""
    docs = read_table(spark, tables_dir, "documents")
    for name, stage in STAGES:
        docs = keep(stage(spark, docs, tables_dir), f"corpus-{name}")
    return docs
