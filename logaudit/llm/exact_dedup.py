"""Exact duplicates: texts that are equal once white space is deleted.

Copies are merged in three steps, so that no task ever meets a whole group:
within each input task, then among the tasks that share a salt, then among the
salts. Every step groups by the digest and the full content, so a digest shared
by different contents merges nothing. Documents then find their group by digest,
and by content too where a digest has several.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from logaudit.llm.kept import keep

BLANKS = " \t\n\x0b\x0c\r"
SALTS = 32
"""Groups that the input tasks are dealt to before the global merge."""


def content(text: Column) -> Column:
    """The compared part of a text: all but white space; null counts as empty."""
    return F.translate(F.coalesce(text, F.lit("")), BLANKS, "")


def digest(body: Column) -> Column:
    return F.sha2(body, 256)


def _keyed(docs: DataFrame) -> DataFrame:
    body = docs.select("doc_id", F.length(F.coalesce("text", F.lit(""))).alias("chars"), content(F.col("text")).alias("content"))
    return body.withColumn("digest", digest(F.col("content")))


def copy_groups(docs: DataFrame) -> DataFrame:
    """One row per distinct content: ``digest``, ``keep_id``, ``group_size`` and ``clash``.

    ``clash`` is the content where others have the same digest, else null.
    """
    # The smallest struct is the longest original text, then the smallest id; null ids come last.
    order = F.struct((-F.col("chars")).alias("chars"), F.col("doc_id").isNull().alias("no_id"), "doc_id")
    salted = (
        _keyed(docs)
        .withColumn("salt", F.spark_partition_id() % SALTS)
        .groupBy("digest", "content", "salt")
        .agg(F.min(order).alias("best"), F.count(F.lit(1)).alias("rows"))
    )
    contents = F.count(F.lit(1)).over(Window.partitionBy("digest"))
    groups = (
        salted.repartition("digest")
        .groupBy("digest", "content")
        .agg(F.min("best").alias("best"), F.sum("rows").alias("group_size"))
        .select("digest", F.col("best.doc_id").alias("keep_id"), "group_size", F.when(contents > 1, F.col("content")).alias("clash"))
    )
    return keep(groups, "copy-groups")


def exact_copies(docs: DataFrame) -> DataFrame:
    """The group of every document: which row stays and how many are equal.

    Takes ``doc_id`` and ``text``; returns one row per input row with
    ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and ``text_sha256`` (of the
    text without white space). Of equal texts the longest original stays, then
    the smallest ``doc_id``. Null texts count as empty; a row without ``doc_id``
    stays only where its whole group has none; rows repeating the kept
    ``doc_id`` are all marked kept. Other columns are ignored.
    """
    groups = copy_groups(docs)
    same = F.col("docs.digest") == F.col("groups.digest")
    if not groups.filter("clash IS NOT NULL").isEmpty():
        same &= F.coalesce(F.col("docs.content") == F.col("groups.clash"), F.lit(True))
    return (
        _keyed(docs)
        .alias("docs")
        .join(groups.alias("groups"), same)
        .select(
            "docs.doc_id",
            "keep_id",
            "group_size",
            F.col("docs.doc_id").eqNullSafe(F.col("keep_id")).alias("kept"),
            F.col("docs.digest").alias("text_sha256"),
        )
    )


def drop_exact_copies(docs: DataFrame) -> DataFrame:
    """``docs`` with one row left of each group of equal texts, columns unchanged.

    Wholly repeated rows collapse to one. Rows without ``doc_id`` stay only where no
    equal text has one, and then one of them does.
    """
    groups = copy_groups(docs)
    named = docs.alias("docs").join(groups.alias("groups"), F.col("docs.doc_id") == F.col("groups.keep_id"), "left_semi").distinct()
    unnamed = docs.filter("doc_id IS NULL").withColumn("_digest", digest(content(F.col("text")))).dropDuplicates(["_digest"])
    alone = unnamed.alias("docs").join(groups.filter("keep_id IS NULL").alias("groups"), F.col("docs._digest") == F.col("groups.digest"), "left_semi")
    return named.union(alone.drop("_digest"))
