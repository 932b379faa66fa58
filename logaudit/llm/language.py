"""Language identification with bit-sliced Bloom filters of character trigrams.

Each position of the filter holds one bit per language. Looking up a trigram
combines a few positions and returns every language that has it at once. Per
document the bits are counted by language, corrected for the share that each
language's filter answers by chance, and the largest count decides.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from logaudit.llm.folds import in_fold
from logaudit.llm.words import SLICE_BYTES, mix

MIN_RATE = 1e-5
"""Share of a language's trigrams from which one belongs to it, so a language has 100,000 at most."""
MIN_OF_BEST = 0.05
"""And at least this part of the trigram's share in the language that uses it most."""
HASHES = 3
SLOTS_PER_TRIGRAM = 16
MIN_COVERAGE = 0.2
"""Part of a text's trigrams that its language must know for the text to be accepted."""
UNKNOWN = "und"


@cache
def _letters() -> np.ndarray:
    """For each code point its lower-case letter, or 0 if it is no letter."""
    chars = [chr(point) for point in range(sys.maxunicode + 1)]
    return np.array([(ord(char.lower()) if len(char.lower()) == 1 else ord(char)) if char.isalpha() else 0 for char in chars], dtype=np.uint64)


def _trigrams(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Trigrams around every letter, and the number of letters of each text, for slices of texts."""
    parts, size = [], 0
    for text in texts:
        parts.append(text.as_py() or "")
        size += len(parts[-1])
        if size >= SLICE_BYTES:
            yield _around_letters(parts)
            parts, size = [], 0
    if parts:
        yield _around_letters(parts)


def _around_letters(parts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    points = np.frombuffer(("\n" + "\n".join(parts) + "\n").encode("utf-32-le"), dtype="<u4")
    letters = _letters()[points]
    grams = (letters[:-2] << np.uint64(42)) | (letters[1:-1] << np.uint64(21)) | letters[2:]
    inside = letters[1:-1] > 0
    ends = np.cumsum([len(part) + 1 for part in parts]) - 1
    counted = np.concatenate([[0], np.cumsum(inside)])
    return grams[inside], np.diff(counted[ends], prepend=0)


@dataclass
class LanguageFilters:
    languages: list[str]
    slots: np.ndarray
    chance: np.ndarray
    """For each language, how often its filter claims a trigram that it lacks."""

    @classmethod
    def build(cls, languages: list[str], trigrams: np.ndarray, owners: np.ndarray) -> LanguageFilters:
        """``owners``: for each trigram the number of its language."""
        size = 1 << max(10, int(np.ceil(np.log2(max(1, len(np.unique(trigrams))) * SLOTS_PER_TRIGRAM))))
        slots = np.zeros((size, (len(languages) + 63) // 64), dtype=np.uint64)
        for places in _places(trigrams, size):
            np.bitwise_or.at(slots, (places, owners // 64), np.uint64(1) << (owners % 64).astype(np.uint64))
        filled = [np.mean((slots[:, i // 64] >> np.uint64(i % 64)) & np.uint64(1)) for i in range(len(languages))]
        return cls(languages, slots, np.array(filled) ** HASHES)

    def counts(self, trigrams: np.ndarray, sizes: np.ndarray) -> np.ndarray:
        """Corrected number of trigrams that each language has, by text and language."""
        found = None
        for places in _places(trigrams, len(self.slots)):
            found = self.slots[places] if found is None else found & self.slots[places]
        bounds = np.concatenate([[0], np.cumsum(sizes)])
        counts = np.empty((len(sizes), len(self.languages)))
        for i, chance in enumerate(self.chance):
            bits = (found[:, i // 64] >> np.uint64(i % 64)) & np.uint64(1)
            sums = np.concatenate([[0], np.cumsum(bits, dtype=np.int64)])
            counts[:, i] = np.maximum(0, np.diff(sums[bounds]) - sizes * chance) / max(1 - chance, 1e-9)
        return counts


def _places(trigrams: np.ndarray, size: int) -> Iterator[np.ndarray]:
    code = mix(trigrams)
    step = (code >> np.uint64(32)) | np.uint64(1)
    for i in range(HASHES):
        yield ((code + np.uint64(i) * step) & np.uint64(size - 1)).astype(np.int64)


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for language in batch.column(1).unique():
            of_language = batch.column(0).filter(pa.compute.equal(batch.column(1), language))
            for grams, _ in _trigrams(of_language):
                grams, counts = np.unique(grams, return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array([language.as_py()] * len(grams), pa.string()), pa.array(grams.astype(np.int64)), pa.array(counts)], ["lang", "gram", "n"])


def learn_languages(labelled: DataFrame) -> LanguageFilters:
    """Filters of the trigrams typical of each ``lang``, from all rows with ``text`` and ``lang``."""
    counts = labelled.select("text", "lang").filter("lang IS NOT NULL").mapInArrow(_count, "lang string, gram long, n long").groupBy("lang", "gram").agg(F.sum("n").alias("n"))
    totals = counts.groupBy("lang").agg(F.sum("n").alias("total"))
    rate = F.col("n") / F.col("total")
    typical = (
        counts.join(totals, "lang")
        .withColumn("rate", rate)
        .filter(F.col("rate") >= MIN_RATE)
        .withColumn("best", F.max("rate").over(Window.partitionBy("gram")))
        .filter(F.col("rate") >= F.col("best") * MIN_OF_BEST)
        .select("lang", "gram")
        .toArrow()
    )
    languages = sorted(set(typical["lang"].to_pylist()))
    owners = np.searchsorted(np.array(languages, dtype=object), np.array(typical["lang"].to_pylist(), dtype=object)) if languages else np.zeros(0, dtype=np.int64)
    return LanguageFilters.build(languages, typical["gram"].to_numpy().astype(np.uint64), owners)


def identify_languages(docs: DataFrame, filters: LanguageFilters, carried: str = "doc_id") -> DataFrame:
    """``carried``, ``lang_pred`` and ``score`` of every whole text.

    The score is the part of the text's trigrams that the language has. Null
    texts and texts without a letter are ``und`` with score 0, as is everything
    if no language was learned. Of equal languages the first in order is taken.
    """

    def identify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            names, scores = [], []
            for trigrams, sizes in _trigrams(batch.column(1)):
                if not filters.languages:
                    names += [UNKNOWN] * len(sizes)
                    scores.append(np.zeros(len(sizes)))
                    continue
                counts = filters.counts(trigrams, sizes)
                best = counts.argmax(axis=1)
                names += [filters.languages[i] if size else UNKNOWN for i, size in zip(best, sizes)]
                scores.append(np.minimum(1.0, counts[np.arange(len(best)), best] / np.maximum(sizes, 1)))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(names, pa.string()), pa.array(np.concatenate([np.zeros(0), *scores]))], [carried, "lang_pred", "score"])

    rows = docs.select(carried, "text")
    return rows.mapInArrow(identify, f"{carried} {rows.schema[carried].dataType.simpleString()}, lang_pred string, score double")


def predict_languages(docs: DataFrame, held_out_fold: int = 0) -> DataFrame:
    """Learn from all folds of ``docs`` but one and predict every row.

    Takes ``doc_id``, ``text`` and ``lang``; returns ``doc_id``, ``held_out``,
    ``lang_pred`` and ``score``.
    """
    filters = learn_languages(docs.filter(~in_fold(F.col("doc_id"), held_out_fold)))
    return identify_languages(docs, filters).select("doc_id", in_fold(F.col("doc_id"), held_out_fold).alias("held_out"), "lang_pred", "score")


def drop_unknown_languages(docs: DataFrame) -> DataFrame:
    """``docs`` without texts that no learned language covers, columns unchanged.

    A text goes if it has no letter or if its best language knows less than
    ``MIN_COVERAGE`` of its trigrams; rows that share a ``doc_id`` stay or go
    together if any of them is accepted.
    """
    accepted = identify_languages(docs, learn_languages(docs)).filter((F.col("lang_pred") != UNKNOWN) & (F.col("score") >= MIN_COVERAGE))
    return docs.alias("docs").join(accepted.alias("accepted"), F.col("docs.doc_id").eqNullSafe(F.col("accepted.doc_id")), "left_semi")
