"""Benchmark passages inside training documents, found by spaced-seed hashing.

A seed hashes only some words of a short span, so a passage with a changed word
still shares the seeds that skip it. Every position of items and documents is
hashed: with several changed words, a single span may be all that still agrees.
A hit names an alignment of item and document, on which all words are compared
at once, so that a common phrase alone leaves no trace.

Of items of 12 words or more in which up to a fifth of the words were changed, at
least nine in ten are found; unchanged items always are.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logaudit.llm.kept import keep

MASKS = ("11101011", "11010111", "10111101")
"""Words of a span that count (1) or are ignored (0)."""
SPAN = 8
MIN_WORDS = SPAN
"""Shorter items are too common as phrases to count as leaked."""
MIN_SHARE = 50
"""Per cent of an item's words that must stand in the document at one alignment."""
BROADCAST_SEEDS = 1_000_000
"""Up to so many benchmark seeds are held by every executor at once; more take several passes over the documents."""


def word_codes(text: Column) -> Column:
    """A 64-bit hash of each lower-case run of letters and digits."""
    words = F.array_remove(F.split(F.lower(F.coalesce(text, F.lit(""))), r"[^\p{L}\p{N}]+"), "")
    return F.transform(words, lambda word: F.xxhash64(word))


def _seeds(frame: DataFrame, place: str) -> DataFrame:
    """``frame``, with ``codes``, for each position in them as ``place`` and each mask, as ``seed``.

    Positions become rows before they are hashed, so the hashes are compiled.
    """
    # The outer form keeps Spark from cutting every text twice, once to see whether it has words.
    at = frame.select("*", F.posexplode_outer("codes").alias(place, "_code")).drop("_code").filter(F.col(place) <= F.size("codes") - SPAN)
    codes = [F.get("codes", F.col(place) + i) for i in range(SPAN)]
    hashes = [F.xxhash64(F.lit(number), *(code for code, used in zip(codes, mask) if used == "1")) for number, mask in enumerate(MASKS)]
    return at.select("*", F.explode(F.array(*hashes)).alias("seed"))


def _search(texts: DataFrame, passages: DataFrame, seeds: DataFrame) -> DataFrame:
    """Alignments on which enough words of a passage agree with a document."""
    start = F.col("doc_word") - F.col("item_word")
    # Only the words beside the passage go with a hit: a long document may have thousands of hits.
    beside = F.slice("codes", F.greatest(start, F.lit(0)) + 1, F.col("item_words") + F.least(start, F.lit(0)))
    hits = _seeds(texts, "doc_word").join(F.broadcast(seeds), "seed").select("doc_id", "passage", start.alias("start_word"), beside.alias("beside"))
    same = F.filter("codes", lambda code, i: F.get("beside", i + F.least("start_word", F.lit(0))) == code)
    compared = hits.join(F.broadcast(passages), "passage").select("doc_id", "passage", "start_word", F.size(same).alias("matched_words"), F.size("codes").alias("item_words"))
    return compared.filter(F.col("matched_words") * 100 >= F.col("item_words") * MIN_SHARE)


def _best(aligned: DataFrame, item: str) -> DataFrame:
    """The alignment of each document and ``item`` with most equal words, the first of several."""
    best = F.max(F.struct("matched_words", (-F.col("start_word")).alias("back"), "item_words"))
    return aligned.groupBy("doc_id", item).agg(best.alias("best")).select("doc_id", item, (-F.col("best.back")).alias("start_word"), "best.matched_words", "best.item_words")


def benchmark_leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Benchmark items found in documents, one row per pair.

    Takes ``doc_id`` and ``text``, and ``item_id`` and ``text``; returns ``doc_id``,
    ``item_id``, ``start_word`` (where the item would begin in the document; below 0
    if its head is cut), ``matched_words`` and ``item_words`` of the best alignment.
    Words are compared without case and punctuation. Items under ``MIN_WORDS``
    words, null texts and rows without an id match nothing. Rows that repeat an id
    are searched one by one and reported together.
    """
    codes = word_codes(F.col("text")).alias("codes")
    items = keep(benchmark.filter("item_id IS NOT NULL").select("item_id", codes).filter(F.size("codes") >= MIN_WORDS).distinct(), "benchmark-items")
    # Items of the same words are one passage, searched once.
    passages = keep(items.select("codes").distinct().select(F.monotonically_increasing_id().alias("passage"), "codes"), "benchmark-passages")
    texts = docs.filter("doc_id IS NOT NULL").select("doc_id", codes)
    seeds = keep(_seeds(passages, "item_word").select("passage", "item_word", F.size("codes").alias("item_words"), "seed"), "benchmark-seeds")
    passes = max(1, -(-seeds.count() // BROADCAST_SEEDS))
    part = lambda frame, number: frame.filter(F.pmod(F.xxhash64("passage"), F.lit(passes)) == number)
    # Each pass is finished before the next begins, so that tasks hold the seeds of one.
    aligned = reduce(DataFrame.union, [keep(_best(_search(texts, part(passages, number), part(seeds, number)), "passage"), "benchmark-hits") for number in range(passes)])
    return _best(aligned.join(passages, "passage").join(items, "codes"), "item_id")


def drop_leaked(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``docs`` without those that hold a benchmark item, columns unchanged.

    Rows are told apart by id and text, so those without an id are searched too.
    """
    key = F.xxhash64("doc_id", "text")
    # One item of each text is enough to reject a document.
    texts = benchmark.groupBy("text").agg(F.min("item_id").alias("item_id"))
    leaked = benchmark_leaks(docs.select(key.alias("doc_id"), "text"), texts).select(F.col("doc_id").alias("leaked_key")).distinct()
    return docs.join(leaked, key == F.col("leaked_key"), "left_anti")
