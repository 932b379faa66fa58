"""Toxicity scores from two Kneser-Ney models of character sequences.

One model is learned from toxic texts, one from ordinary ones. Both discount
their own counts and fall back to the same shared model of shorter sequences, so
a sequence that neither has seen often says little. A text is scored by the
difference of its two log-likelihoods, normalised by the root of its length so
that chance differences weigh alike in short and long texts. Characters instead
of words let an insult be known by its stem, whatever its ending.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logaudit.llm.folds import in_fold
from logaudit.llm.words import PUNCTUATION, SLICE_BYTES

ORDER = 5
"""Bytes in a counted sequence."""
DISCOUNT = 0.75
MAX_LABELLED = 20_000
"""Labelled documents of each class that are learned from, about; more are sampled by a hash of the id."""

_CLEAN = bytes(32 if PUNCTUATION[byte] else ord(chr(byte).lower()) if byte < 128 else byte for byte in range(256))


@dataclass
class ToxicityModel:
    grams: np.ndarray
    ratios: np.ndarray
    contexts: np.ndarray
    backoffs: np.ndarray
    slope: float = 0.0
    intercept: float = 0.0

    def differences(self, texts: pa.Array) -> np.ndarray:
        """Normalised log-likelihood of toxic minus ordinary, for each text."""
        return np.concatenate([np.zeros(0)] + [self._slice(codes, ends) for codes, ends in gram_slices(texts)])

    def _slice(self, codes: np.ndarray, ends: np.ndarray) -> np.ndarray:
        place = np.minimum(np.searchsorted(self.grams, codes), len(self.grams) - 1)
        known = self.grams[place] == codes
        values = np.where(known, self.ratios[place], 0.0)
        missed = codes[~known] >> np.uint64(8)
        place = np.minimum(np.searchsorted(self.contexts, missed), len(self.contexts) - 1)
        values[~known] = np.where(self.contexts[place] == missed, self.backoffs[place], 0.0)
        starts = np.concatenate([[0], ends[:-1]])
        return np.add.reduceat(values, starts) / np.sqrt(ends - starts)


def gram_slices(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """The last ``ORDER`` bytes at every place of every text, and where each text ends.

    Texts are lower-cased, with one space for any punctuation and white space
    between words and at both ends; null is empty.
    """
    parts, size = [], 0
    for text in texts.cast(pa.large_binary()):
        parts.append(b" %b " % b" ".join((text.as_py() or b"").translate(_CLEAN).split()))
        size += len(parts[-1])
        if size >= SLICE_BYTES:
            yield _grams(parts)
            parts, size = [], 0
    if parts:
        yield _grams(parts)


def _grams(parts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    gap = bytes(ORDER - 1)
    data = np.frombuffer(gap + gap.join(parts), dtype=np.uint8).astype(np.uint64)
    codes = data.copy()
    for back in range(1, ORDER):
        codes[back:] |= data[:-back] << np.uint64(8 * back)
    return codes[data > 0], np.cumsum([len(part) - part.count(0) for part in parts])


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        toxic = batch.column(1).to_numpy(zero_copy_only=False)
        for label in (0, 1):
            for codes, _ in gram_slices(batch.column(0).filter(pa.array(toxic == label))):
                grams, counts = np.unique(codes, return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array(np.full(len(grams), label)), pa.array(grams.astype(np.int64)), pa.array(counts)], ["toxic", "gram", "n"])


def _shared(grams: np.ndarray, order: int) -> tuple[np.ndarray, np.ndarray]:
    """Kneser-Ney probabilities of the sequences of ``order`` bytes that end the distinct ``grams``."""
    ending, counts = np.unique(grams & np.uint64((1 << 8 * order) - 1), return_counts=True)
    if order == 1:
        return ending, (counts + 0.5) / (counts.sum() + 128)
    _, context = np.unique(ending >> np.uint64(8), return_inverse=True)
    total, kinds = np.bincount(context, counts), np.bincount(context)
    shorter, chances = _shared(ending, order - 1)
    lower = chances[np.searchsorted(shorter, ending & np.uint64((1 << 8 * (order - 1)) - 1))]
    return ending, (np.maximum(counts - DISCOUNT, 0) + DISCOUNT * kinds[context] * lower) / total[context]


def compare_classes(grams: np.ndarray, ordinary: np.ndarray, toxic: np.ndarray) -> ToxicityModel:
    """The two models as log ratios, from the counts of all ``grams`` (sorted) in each class."""
    shorter, chances = _shared(grams, ORDER - 1)
    lower = chances[np.searchsorted(shorter, grams & np.uint64((1 << 8 * (ORDER - 1)) - 1))]
    contexts, context = np.unique(grams >> np.uint64(8), return_inverse=True)
    logs, backoffs = [], []
    for counts in (ordinary, toxic):
        total, kinds = np.bincount(context, counts), np.bincount(context, counts > 0)
        rest = np.where(total > 0, DISCOUNT * kinds / np.maximum(total, 1), 1.0)
        logs.append(np.log(np.maximum(counts - DISCOUNT, 0) / np.maximum(total, 1)[context] + rest[context] * lower))
        backoffs.append(np.log(rest))
    return ToxicityModel(grams, logs[1] - logs[0], contexts, backoffs[1] - backoffs[0])


def _fit_scale(values: np.ndarray, labels: np.ndarray, weights: np.ndarray) -> tuple[float, float]:
    """Slope and intercept of a logistic score that is 0.5 at the cut with the best F1.

    A row of a sampled class stands for ``weights`` rows.
    """
    order = np.argsort(-values)
    values, weights = values[order], weights[order]
    toxic = labels[order] * weights
    f1 = 2 * np.cumsum(toxic) / (np.cumsum(weights) + toxic.sum())
    last = np.append(values[1:] < values[:-1], True)
    best = int(np.argmax(np.where(last, f1, -1.0)))
    cut = (values[best] + values[min(best + 1, len(values) - 1)]) / 2
    spread = np.sqrt(np.average((values - np.average(values, weights=weights)) ** 2, weights=weights))
    slope = 2 / (float(spread) or 1.0)
    return slope, -slope * float(cut)


def learn_toxicity(docs: DataFrame, labels: DataFrame) -> ToxicityModel | None:
    """Learn from documents whose label ``toxic`` is 0 or 1.

    A fifth of the labels sets the scale of the scores, the others are counted, as
    many toxic as ordinary ones. Returns None unless both classes occur.
    """
    known = labels.filter("toxic IN (0, 1)").select("doc_id", F.col("toxic").cast("int").alias("toxic")).distinct()
    sizes = {row["toxic"]: row["count"] for row in known.groupBy("toxic").count().collect()}
    if len(sizes) < 2:
        return None
    draw = F.pmod(F.xxhash64("doc_id"), F.lit(1 << 20))
    scale = draw % 5 == 0

    def sampled(labels: DataFrame, of_toxic: float, of_ordinary: float) -> DataFrame:
        """Texts of a sample so small that its ids can go to every executor."""
        share = F.when(F.col("toxic") == 1, of_toxic).otherwise(of_ordinary)
        return docs.select("doc_id", "text").join(F.broadcast(labels.filter(F.shiftright(draw, 3) < share * (1 << 17))), "doc_id")

    wanted = min(MAX_LABELLED, *sizes.values())
    sample = sampled(known.filter(~scale), wanted / sizes[1], wanted / sizes[0])
    counts = (
        sample.select("text", "toxic")
        .mapInArrow(_count, "toxic long, gram long, n long")
        .groupBy("gram")
        .agg(F.sum(F.when(F.col("toxic") == 0, F.col("n")).otherwise(0)).alias("ordinary"), F.sum(F.when(F.col("toxic") == 1, F.col("n")).otherwise(0)).alias("toxic"))
        .orderBy("gram")
        .toArrow()
    )
    if not len(counts):
        return None
    model = compare_classes(*(counts[name].to_numpy().astype(kind) for name, kind in (("gram", np.uint64), ("ordinary", float), ("toxic", float))))
    # Each class is sampled by itself, so that rare labels are not thinned out with the common ones.
    shares = np.array([min(1.0, MAX_LABELLED / sizes[label]) for label in (0, 1)])
    tried = _differences(sampled(known.filter(scale), float(shares[1]), float(shares[0])), model, "toxic").toArrow()
    if len(tried):
        labelled = tried["toxic"].to_numpy()
        model.slope, model.intercept = _fit_scale(tried["difference"].to_numpy(), labelled, 1 / shares[labelled])
    return model


def _differences(docs: DataFrame, model: ToxicityModel, carried: str) -> DataFrame:
    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(model.differences(batch.column(1)))], [carried, "difference"])

    rows = docs.select(carried, "text")
    return rows.mapInArrow(score, f"{carried} {rows.schema[carried].dataType.simpleString()}, difference double")


def toxicity_scores(docs: DataFrame, labels: DataFrame, held_out_fold: int = 0) -> DataFrame:
    """Score every whole text: ``doc_id``, ``held_out``, ``score``, ``predicted``.

    Takes ``doc_id`` and ``text``, and ``doc_id`` and ``toxic``; labels of the
    held-out fold are not used. A score from 0.5 on predicts label 1. Null and
    empty texts get the score of an empty text, repeated rows equal scores, and
    without labels of both classes every score is 0.
    """
    model = learn_toxicity(docs, labels.filter(~in_fold(F.col("doc_id"), held_out_fold)))
    if model:
        scored = _differences(docs, model, "doc_id").withColumn("score", 1 / (1 + F.exp(-(F.col("difference") * model.slope + model.intercept))))
    else:
        scored = docs.select("doc_id", F.lit(0.0).alias("score"))
    return scored.select("doc_id", in_fold(F.col("doc_id"), held_out_fold).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))
