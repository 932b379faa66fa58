"""Mix documents so that each source reaches a target number of words.

Every document gets a rate: how many copies of it the mix should hold on
average. Of all rates between 0 and ``MAX_COPIES`` that give each source its
target, entropy balancing picks those closest to one copy each. They have the
form ``MAX_COPIES / (1 + exp(-tilt * size))``, with one tilt per source that
solves a convex dual. Newton steps find all tilts at once, each step one
aggregation over the distinct document sizes. Rates then become whole copies.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from logaudit.llm.kept import keep

WORD = r"[^ \t\n\x0B\f\r]+"
MAX_COPIES = 2
SHARE = 1.5
"""Words of the mix for each word of the input."""
WEIGHTS = (5.0, 2.0, 1.0)
"""Weights of the sources in their order, repeating."""
TOLERANCE = 1e-4
STEPS = 40
DRAWS = 1 << 15
"""Bins that the draws for one more copy fall into, for each unit of the rate."""


def word_count(text: Column) -> Column:
    """Runs without white space; 0 for null."""
    blank = F.translate(F.coalesce(text, F.lit("")), "\t\n\x0b\x0c\r", "     ")
    return F.size(F.array_remove(F.split(blank, " "), "")).cast("long")


def source_targets(sizes: DataFrame, share: float = SHARE, weights: tuple[float, ...] = WEIGHTS) -> DataFrame:
    """``source``, ``source_size`` and ``target`` words, from ``source`` and ``size``.

    ``share`` of all words is divided by weight. A target stops at ``MAX_COPIES``
    times its source; the excess goes to the others by weight. With the sources
    in the order in which they fill up, the words per weight left for the rest
    rise until the last full source and fall after it, so their peak is the level.
    """
    totals = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    weighed = totals.withColumn("weight", F.element_at(F.array(*map(F.lit, weights)), (place % len(weights) + 1).cast("int")))
    filling = Window.orderBy(F.col("cap") / F.col("weight"), F.col("source").asc_nulls_last())
    earlier, later = filling.rowsBetween(Window.unboundedPreceding, -1), filling.rowsBetween(0, Window.unboundedFollowing)
    everywhere = Window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    return (
        weighed.withColumn("cap", F.col("source_size") * F.lit(float(MAX_COPIES)))
        .withColumn("wanted", F.sum("source_size").over(everywhere) * F.lit(float(share)))
        .withColumn("level", (F.col("wanted") - F.coalesce(F.sum("cap").over(earlier), F.lit(0.0))) / F.sum("weight").over(later))
        .withColumn("level", F.max("level").over(everywhere))
        .select("source", "source_size", F.least("cap", F.col("level") * F.col("weight")).alias("target"))
    )


def _join(left: DataFrame, by_source: DataFrame) -> DataFrame:
    """``left`` with the columns of its source; a null source is a source too."""
    named = by_source.withColumnRenamed("source", "of")
    return left.join(named, F.col("source").eqNullSafe(F.col("of")), "left").drop("of")


def _rate(size: Column) -> Column:
    return F.when(F.col("full"), F.lit(float(MAX_COPIES))).otherwise(MAX_COPIES / (1 + F.exp(-F.col("tilt") * size / F.col("scale"))))


def _tilts(sizes: DataFrame, targets: DataFrame) -> DataFrame:
    """Solve the dual: the columns of ``targets`` with ``scale``, ``tilt`` and ``full``."""
    counts = keep(sizes.filter("size > 0").groupBy("source", "size").agg(F.count(F.lit(1)).alias("docs")), "mix-sizes")
    words = F.col("docs") * F.col("size")
    scales = counts.groupBy("source").agg((F.sum(words * F.col("size").cast("double")) / F.sum(words)).alias("scale"))
    state = _join(targets, scales).select(
        *targets.columns,
        "scale",
        (F.col("target") >= F.col("source_size") * (MAX_COPIES - 1e-9)).alias("full"),
        # Exact where all documents have the same size.
        F.ln(F.greatest("target", F.lit(1e-9)) / F.greatest(F.col("source_size") * MAX_COPIES - F.col("target"), F.lit(1e-9))).alias("tilt"),
        F.lit(None).cast("double").alias("low"),
        F.lit(None).cast("double").alias("high"),
        F.lit(False).alias("solved"),
    )
    rate = _rate(F.col("size"))
    for _ in range(STEPS):
        sums = _join(counts, state).groupBy("source").agg(
            F.sum(words * rate).alias("reached"),
            F.sum(words * rate * (1 - rate / MAX_COPIES) * F.col("size") / F.col("scale")).alias("slope"),
        )
        gap, tilt, low, high = F.col("gap"), F.col("tilt"), F.col("low"), F.col("high")
        newton = tilt - gap / F.nullif("slope", F.lit(0.0))
        # A step out of the known bracket, or a wild one while an end is open, is replaced.
        sound = F.coalesce((newton > F.coalesce(low, tilt - 4 - F.abs(tilt))) & (newton < F.coalesce(high, tilt + 4 + F.abs(tilt))), F.lit(False))
        middle = F.coalesce((low + high) / 2, tilt - F.signum(gap) * (1 + F.abs(tilt)))
        state = keep(
            _join(state, sums)
            .withColumn("gap", F.col("reached") - F.col("target"))
            .withColumn("solved", F.col("full") | gap.isNull() | (F.abs(gap) <= TOLERANCE * F.col("target")))
            .withColumn("low", F.when(gap < 0, tilt).otherwise(low))
            .withColumn("high", F.when(gap >= 0, tilt).otherwise(high))
            .withColumn("tilt", F.when(F.col("solved"), tilt).when(sound, newton).otherwise(middle))
            .select(*state.columns),
            "mix-tilts",
        )
        if state.filter("NOT solved").isEmpty():
            break
    else:
        raise ArithmeticError(f"no rates found that meet the targets within {STEPS} steps")
    return state.select(*targets.columns, "scale", "tilt", "full")


def mix(docs: DataFrame, share: float = SHARE, weights: tuple[float, ...] = WEIGHTS) -> DataFrame:
    """How often the mix holds each document.

    Takes ``doc_id``, ``source`` and ``text``; returns ``doc_id``, ``size`` (words),
    ``source_size``, ``target`` (words wanted of the source) and ``taken`` (words the
    mix takes, repeats counted). Documents are taken as whole copies, up to
    ``MAX_COPIES``; only the longest document of each source is cut so that the
    source meets its target. The choice depends on ``doc_id`` alone, so reruns
    agree. Null texts have size 0 and null sources form a source of their own;
    rows repeating a ``doc_id`` are taken alike.
    """
    sized = keep(docs.select("doc_id", "source", word_count(F.col("text")).alias("size")), "mix-documents")
    tilts = _tilts(sized, source_targets(sized, share, weights))
    longest = sized.groupBy("source").agg(F.max(F.struct("size", (-F.col("doc_id")).alias("back"))).alias("longest"))
    # Written, so that Spark knows how few sources there are and need not deal out documents by source.
    params = keep(_join(tilts, longest).withColumn("cut_id", -F.col("longest.back")).withColumn("cut_size", F.col("longest.size")).drop("longest"), "mix-sources")
    whole = F.least(F.floor("rate"), F.lit(MAX_COPIES))
    chance = F.pmod(F.xxhash64("doc_id"), F.lit(1 << 40)) / F.lit(float(1 << 40))
    rated = keep(
        _join(sized, params)
        .withColumn("rate", _rate(F.col("size")))
        .withColumn("copies", whole)
        # A document gets one more copy if its bin, from -DRAWS to DRAWS, is at most its source's limit near 0.
        .withColumn("bin", F.floor((chance - (F.col("rate") - whole)) * DRAWS))
        .withColumn("cut", F.col("doc_id").eqNullSafe(F.col("cut_id")))
        .select("doc_id", "source", "size", "source_size", "target", "cut", "cut_size", "copies", "bin"),
        "mix-rates",
    )
    chosen = _join(rated, keep(_limits(rated), "mix-limits"))
    more = ((F.col("copies") < MAX_COPIES) & (F.col("bin") <= F.col("limit"))).cast("long")
    rest = F.least(F.greatest(F.round(F.col("target") - F.col("others")), F.lit(0)), F.col("size") * MAX_COPIES)
    taken = F.when(F.col("cut"), rest).otherwise((F.col("copies") + more) * F.col("size")).cast("long")
    return chosen.select("doc_id", "source", "size", "source_size", "target", taken.alias("taken"))


def _limits(rated: DataFrame) -> DataFrame:
    """``source``, the last bin that gets one more copy as ``limit``, and the words so taken as ``others``.

    The bins of a source are a histogram of fixed size, whatever its documents.
    The document to be cut is left out and stands for one copy of itself.
    """
    others = F.when(F.col("cut"), 0).otherwise(F.col("size"))
    bins = rated.groupBy("source", "bin").agg(
        F.max("target").alias("target"),
        F.max("cut_size").alias("cut_size"),
        F.sum(others * F.col("copies")).alias("whole"),
        F.sum(F.when(F.col("copies") < MAX_COPIES, others).otherwise(0)).alias("more"),
    )
    source = Window.partitionBy("source")
    summed = bins.withColumn("whole", F.sum("whole").over(source)).withColumn(
        "more", F.sum("more").over(source.orderBy("bin").rowsBetween(Window.unboundedPreceding, Window.currentRow))
    )
    fits = F.col("whole") + F.col("more") + F.least("cut_size", "target") <= F.col("target")
    return summed.groupBy("source").agg(
        F.coalesce(F.max(F.when(fits, F.col("bin"))), F.lit(-DRAWS - 1)).alias("limit"),
        (F.max("whole") + F.coalesce(F.max(F.when(fits, F.col("more"))), F.lit(0))).alias("others"),
    )


def mixed_documents(docs: DataFrame, share: float = SHARE, weights: tuple[float, ...] = WEIGHTS) -> DataFrame:
    """The mix itself: a row of ``docs`` for every copy taken, numbered by ``copy``.

    A copy that is cut keeps its first words, joined by one space. A column ``copy``
    that ``docs`` has already gives way; all others stay.
    """
    taken = mix(docs, share, weights).filter("taken > 0").select("doc_id", "size", "taken").distinct()
    copies = F.sequence(F.lit(1), F.ceil(F.col("taken") / F.col("size")).cast("int"))
    left = F.col("taken") - (F.col("copy") - 1) * F.col("size")
    own = lambda name: F.col("doc").getField(name)
    words = F.array_remove(F.split(F.translate(own("text"), "\t\n\x0b\x0c\r", "     "), " "), "")
    text = F.when(left >= F.col("size"), own("text")).otherwise(F.array_join(F.slice(words, F.lit(1), left.cast("int")), " "))
    joined = docs.select(F.struct("*").alias("doc")).join(taken, F.col("doc.doc_id").eqNullSafe(F.col("doc_id")))
    copied = joined.select("doc", "size", "taken", F.explode(copies).alias("copy"))
    return copied.select(*((text if name == "text" else own(name)).alias(name) for name in docs.columns if name != "copy"), "copy")
