"""How text filters overlap: what each removes in every order they could run in.

Documents that fail the same filters behave alike, so they are counted first, as
one cell per part and set of failed filters. Each cell is then folded over all
orders of the filters, and the results of the cells are summed place by place.
Nothing after the count grows with the documents.
"""

from __future__ import annotations

from itertools import permutations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from logaudit.llm.kept import keep

MIN_WORDS = 50
MIN_DISTINCT = 65
"""Per cent of a text's words that must be distinct."""
MAX_CAPITALS = 5
"""Per cent of a text's characters that may be A to Z."""
COPIES = "E"
"""The filter against texts that another document with a smaller id has too."""
FILTERS = "ABCD" + COPIES

STEP = "struct<filter_order string, step int, kept bigint, removed bigint, redundant bigint, unique_fails bigint, good_lost bigint, toxic_lost bigint>"


def failures(text: Column, words: Column) -> dict[str, Column]:
    """Failure condition of each filter that looks at one text alone."""
    capitals = F.length(F.regexp_replace(text, "[^A-Z]+", ""))
    return {
        "A": F.size(words) < MIN_WORDS,
        "B": 100 * F.size(F.array_distinct(words)) < MIN_DISTINCT * F.size(words),
        "C": 100 * capitals > MAX_CAPITALS * F.length(text),
        "D": text.rlike("[#$%&*|]"),
    }


def failed_filters(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``part`` and ``failed``, the letters of all filters that the text fails.

    Copies are told by SHA-256. They are matched by digest and id together, so a
    text that fills much of the table is still spread over all tasks.
    """
    texts = docs.select("doc_id", F.coalesce("source", F.lit("")).alias("part"), F.coalesce("text", F.lit("")).alias("text"))
    cut = texts.withColumn("words", F.array_remove(F.split("text", r"[\x20\x09-\x0D]+"), ""))
    own = F.concat(*(F.when(fails, name).otherwise("") for name, fails in failures(F.col("text"), F.col("words")).items()))
    judged = keep(cut.select("doc_id", "part", own.alias("own"), F.unhex(F.sha2("text", 256)).alias("digest")), "judged-texts")
    first = judged.filter("doc_id IS NOT NULL").groupBy("digest").agg(F.min("doc_id").alias("doc_id")).withColumn("is_first", F.lit(True))
    copied = F.col("doc_id").isNotNull() & F.col("is_first").isNull()
    return judged.join(first, ["digest", "doc_id"], "left").select("doc_id", "part", F.concat("own", F.when(copied, COPIES).otherwise("")).alias("failed"))


def fold_orders(failed: Column, documents: Column, good: Column, toxic: Column) -> Column:
    """What each step of each order of ``FILTERS`` does to documents that fail the same filters."""
    orders = F.array(*(F.lit("".join(order)) for order in permutations(FILTERS)))

    def run(order: Column) -> Column:
        def step(state: Column, number: Column) -> Column:
            name = F.substr(order, number, F.lit(1))
            fails = F.contains(failed, name)
            removed = state["left"] & fails
            if_so = lambda condition, weight: F.when(condition, weight).otherwise(F.lit(0)).cast("bigint")
            result = F.struct(
                order.alias("filter_order"),
                number.alias("step"),
                if_so(state["left"] & ~fails, documents).alias("kept"),
                if_so(removed, documents).alias("removed"),
                if_so(~state["left"] & fails, documents).alias("redundant"),
                if_so(failed == name, documents).alias("unique_fails"),
                if_so(removed, good).alias("good_lost"),
                if_so(removed, toxic).alias("toxic_lost"),
            )
            return F.struct((state["left"] & ~fails).alias("left"), F.concat(state["steps"], F.array(result)).alias("steps"))

        start = F.struct(F.lit(True).alias("left"), F.array().cast(f"array<{STEP}>").alias("steps"))
        return F.aggregate(F.sequence(F.lit(1), F.lit(len(FILTERS))), start, step, lambda state: state["steps"])

    return F.flatten(F.transform(orders, run))


def filter_interactions(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Effect of every step of every filter order, for each source of documents.

    Takes ``doc_id``, ``source`` and ``text``, and ``doc_id``, ``quality`` and ``toxic``.
    Returns, for each ``part`` (a source; null and empty ones together), each
    ``filter_order`` and ``step``: documents ``kept`` after the step, ``removed`` by
    it, ``redundant`` (failing its filter but removed before), ``unique_fails``
    (failing its filter only), ``good_lost`` and ``toxic_lost`` (removed with that
    label), and ``shapley``, what its filter removes summed over all orders.

    Null texts count as empty. A row without an id is nobody's copy, and rows that
    repeat an id are no copies of each other, but each counts. Of several labels for
    one document, any positive one counts. No documents give no rows.
    """
    flag = lambda name: F.max(F.coalesce(F.col(name) == 1, F.lit(False)).cast("int")).alias(name)
    flags = labels.filter("doc_id IS NOT NULL").groupBy("doc_id").agg(flag("quality"), flag("toxic"))
    cells = (
        failed_filters(docs)
        .join(flags, "doc_id", "left")
        .groupBy("part", "failed")
        .agg(F.count(F.lit(1)).alias("documents"), F.coalesce(F.sum("quality"), F.lit(0)).alias("good"), F.coalesce(F.sum("toxic"), F.lit(0)).alias("toxic"))
    )
    steps = cells.select("part", F.inline(fold_orders(F.col("failed"), F.col("documents"), F.col("good"), F.col("toxic"))))
    counts = ["kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost"]
    merged = steps.groupBy("part", "filter_order", "step").agg(*(F.sum(name).alias(name) for name in counts))
    same_filter = Window.partitionBy("part", F.substr("filter_order", "step", F.lit(1)))
    return merged.withColumn("shapley", F.sum("removed").over(same_filter))
