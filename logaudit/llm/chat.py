"""Chat transcripts from conversation logs that were saved again after every turn.

Such logs hold each conversation many times, every snapshot a prefix of the
next. Rolling hashes over the turns name every prefix; conversations whose whole
hash is a proper prefix of another one are removed by an anti-join, and only the
remaining ones are rendered.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

HASHES = ["hash_a", "hash_b"]


def _with_prefixes(conversations: DataFrame) -> DataFrame:
    """Turns in order, each with the hashes of all turns up to it."""
    turns = conversations.select("conv_id", "turn", "role", "text").filter("conv_id IS NOT NULL").distinct()
    order = Window.partitionBy("conv_id").orderBy(F.col("turn").asc_nulls_last(), "role", "text")
    so_far = order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    parts = [F.col("position"), F.col("role").isNull(), F.col("text").isNull(), F.col("role"), F.col("text")]
    return (
        turns.withColumn("position", F.row_number().over(order))
        .withColumn("last", F.lead(F.lit(False), 1, True).over(order))
        # The position is part of each hash, so XOR keeps the order of the turns.
        .withColumn("hash_a", F.bit_xor(F.xxhash64(*parts)).over(so_far))
        .withColumn("hash_b", F.bit_xor(F.xxhash64(F.lit("b"), *parts)).over(so_far))
    )


def maximal_conversations(conversations: DataFrame) -> DataFrame:
    """Ids of the conversations that are no prefix of another: ``conv_id``, ``n_turns``.

    Of equal conversations the smallest ``conv_id`` stays.
    """
    turns = _with_prefixes(conversations)
    whole = turns.filter("last").groupBy("position", *HASHES).agg(F.min("conv_id").alias("conv_id"))
    inner = turns.filter("NOT last").select("position", *HASHES).distinct()
    return whole.join(inner, ["position", *HASHES], "left_anti").select("conv_id", F.col("position").alias("n_turns"))


def chat_transcripts(conversations: DataFrame) -> DataFrame:
    """One rendered transcript per maximal conversation: ``conv_id``, ``n_turns``, ``text``.

    Takes ``conv_id``, ``turn``, ``role`` and ``text``. Each turn becomes
    ``<|im_start|>role``, a line break, the text and ``<|im_end|>``. Repeated rows
    count once; turns with the same number follow each other by role, then
    text; turns without a number come last. A null role is written ``unknown``, a
    null text is empty. Rows without ``conv_id`` belong to no conversation and are
    left out. ``<|`` inside a text is written ``< |``, so no text can open a turn.
    """
    safe = lambda value: F.replace(value, F.lit("<|"), F.lit("< |"))
    line = F.concat(
        F.lit("<|im_start|>"), safe(F.coalesce("role", F.lit("unknown"))), F.lit("\n"), safe(F.coalesce("text", F.lit(""))), F.lit("<|im_end|>\n")
    )
    kept = maximal_conversations(conversations)
    turns = conversations.select("conv_id", "turn", "role", "text").distinct().join(kept, "conv_id")
    ordered = F.struct(F.col("turn").isNull().alias("unnumbered"), "turn", "role", "text", line.alias("line"))
    return turns.groupBy("conv_id", "n_turns").agg(
        F.array_join(F.transform(F.array_sort(F.collect_list(ordered)), lambda turn: turn["line"]), "").alias("text")
    )
