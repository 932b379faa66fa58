"""Groups of spelling variants: words that differ in one letter from a much more frequent one.

Two words that differ in one letter share the first or the last half of their
letters, so words only meet those with the same half. There, an index holds for
each position and letter the set of words with that letter, one bit a word. All
words are then read letter by letter against it, keeping the sets of words that
agree so far with no error and with one, 64 words to a machine word.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logaudit.llm.kept import keep

MIN_LETTERS = 6
MIN_COUNT = 5
FACTOR = 5
"""How much more frequent the usual form must be."""
TEXT_SLICE = 1 << 22
"""Bytes of text whose words are counted at once; a single longer text is still taken whole."""
MEETING = 2048
"""Words compared at once, about; words with the same half are never separated."""
PART = 2048
"""Words of one half that meet as a whole; more are dealt to parts, and every two parts meet."""

_TO_LOWER = np.arange(256, dtype=np.uint8)
_TO_LOWER[65:91] += 32
_LETTER = np.isin(np.arange(256), [*range(65, 91), *range(97, 123), 0xC3])
"""Bytes that begin a letter: A to Z, or the first of the two bytes of U+00C0 to U+00FF."""


def letter_runs(texts: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """Longest runs of the letters A to Z and U+00C0 to U+00FF, A to Z lower-cased, in slices.

    Yields the number of the slice's first text, the bytes of its texts, where each
    text ends in them, and where each run starts and ends.
    """
    texts = pc.fill_null(texts, "").cast(pa.large_string())
    bounds = np.frombuffer(texts.buffers()[1], dtype=np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2] or b"", dtype=np.uint8)
    first = 0
    while first < len(texts):
        last = max(first + 1, int(np.searchsorted(bounds, bounds[first] + TEXT_SLICE, side="right")) - 1)
        part = _TO_LOWER[data[bounds[first] : bounds[last]]]
        ends = bounds[first + 1 : last + 1] - bounds[first]
        inside = np.zeros(len(part) + 2, dtype=bool)
        inside[1:-1] = _LETTER[part]
        inside[2:-1] |= part[:-1] == 0xC3
        begins, stops = inside[1:-1] & ~inside[:-2], inside[1:-1] & ~inside[2:]
        # A text that ends in a letter may touch one that starts with a letter.
        edges = ends[:-1][(ends[:-1] > 0) & (ends[:-1] < len(part))]
        begins[edges] = inside[1:-1][edges]
        stops[edges - 1] = inside[1:-1][edges - 1]
        yield first, part, ends, np.flatnonzero(begins), np.flatnonzero(stops) + 1
        first = last


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Words of each slice of texts and how often they occur in it."""
    for batch in batches:
        for _, data, _, starts, ends in letter_runs(batch.column(0)):
            marks = np.append(0, np.cumsum(data == 0xC3))
            sizes = ends - starts
            long = sizes - (marks[ends] - marks[starts]) >= MIN_LETTERS
            sizes, edge = sizes[long], np.zeros(len(data) + 1, dtype=np.int8)
            edge[starts[long]] += 1
            edge[ends[long]] -= 1
            offsets = np.append(0, np.cumsum(sizes)).astype(np.int32)
            letters = data[np.cumsum(edge[:-1], dtype=np.int8).view(bool)]
            found = pa.StringArray.from_buffers(len(sizes), pa.py_buffer(offsets), pa.py_buffer(letters)).value_counts()
            yield pa.RecordBatch.from_arrays([found.field(0), found.field(1)], ["word", "n"])


def count_words(texts: DataFrame) -> DataFrame:
    """``word`` and ``n``, its occurrences in all texts, for words of ``MIN_LETTERS`` letters or more that are frequent enough."""
    found = texts.select("text").mapInArrow(_count, "word string, n long")
    return found.groupBy("word").agg(F.sum("n").alias("n")).filter(F.col("n") >= MIN_COUNT)


def meetings(words: DataFrame) -> DataFrame:
    """Who has to be compared with whom: each word with all ``meeting`` keys it belongs to.

    A pair is met where both words have the first or the last half that the shorter
    of them has. ``half`` is the length of that half, ``by_last`` its side, and
    ``crossing`` tells meetings of two parts, where only words of different ``part`` are compared.
    """
    size = F.length("word")
    first = lambda half: F.struct(half.alias("half"), F.lit(False).alias("by_last"), F.substr("word", F.lit(1), half).alias("letters"))
    last = lambda half: F.struct(half.alias("half"), F.lit(True).alias("by_last"), F.substr("word", size - half + 1, half).alias("letters"))
    halves = [F.floor(letters / 2).cast("int") for letters in (size, size - 1)]
    rows = keep(words.select("word", "n", F.inline(F.array_distinct(F.array(*map(first, halves), *map(last, halves))))), "word-halves")

    keys = ["half", "by_last", "letters"]
    large = rows.groupBy(*keys).count().filter(F.col("count") > PART).select(*keys, F.ceil(F.col("count") / PART).cast("int").alias("parts"))
    parts = F.coalesce("parts", F.lit(1))
    dealt = rows.join(large, keys, "left").withColumn("part", F.pmod(F.xxhash64("word"), parts).cast("int")).withColumn("other", F.explode(F.sequence(F.lit(0), parts - 1)))
    name = F.concat_ws(" ", F.lpad(F.col("half").cast("string"), 9, "0"), "by_last", "letters", F.least("part", "other"), F.greatest("part", "other"))
    return dealt.select(name.alias("meeting"), "half", "by_last", "part", (F.col("part") != F.col("other")).alias("crossing"), "word", "n")


def one_error(letters: np.ndarray, starts: np.ndarray, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """All pairs of words, both ways, that differ by one letter put in, left out or replaced, or not at all.

    Word ``i`` has ``sizes[i]`` codes of ``letters`` from ``starts[i]`` on; sizes must not rise.
    """
    count, kinds = len(sizes), int(letters.max()) + 1
    width = -(-count // 64)

    def bits(flags: np.ndarray) -> np.ndarray:
        packed = np.zeros((*flags.shape[:-1], width * 8), dtype=np.uint8)
        packed[..., : -(-count // 8)] = np.packbits(flags, axis=-1, bitorder="little")
        return packed.view(np.uint64)

    def with_letter(position: int) -> np.ndarray:
        flags = np.zeros((kinds, count), dtype=bool)
        if position >= 0:
            reach = np.searchsorted(-sizes, -position)
            flags[letters[starts[:reach] + position], np.arange(reach)] = True
        return bits(flags)

    exact = np.full((count, width), np.uint64(2**64 - 1))
    replaced, shorter, longer = (np.zeros((count, width), dtype=np.uint64) for _ in range(3))
    before, here, after = with_letter(-1), with_letter(0), with_letter(1)
    for position in range(int(sizes[0])):
        reading = np.searchsorted(-sizes, -position)
        read = letters[starts[:reading] + position]
        same = exact[:reading]
        longer[:reading] = (longer[:reading] | same) & after[read]
        shorter[:reading] = (shorter[:reading] & before[read]) | same
        replaced[:reading] = (replaced[:reading] & here[read]) | same
        exact[:reading] &= here[read]
        before, here, after = here, after, with_letter(position + 2)
    values, which = np.unique(sizes, return_inverse=True)
    of_size = lambda change: bits(sizes[None, :] == values[:, None] + change)[which]
    near = (replaced & of_size(0)) | (shorter & of_size(-1)) | ((longer | exact) & of_size(1))
    return np.nonzero(np.unpackbits(near.view(np.uint8), axis=1, count=count, bitorder="little"))


def _near(rows: pa.Table) -> pa.RecordBatch:
    """How many words of its meetings are near each word, and the most frequent of them."""
    words = np.array(rows["word"].to_pylist(), dtype=object)
    order = np.argsort([-len(word) for word in words], kind="stable")
    words, sizes = words[order], np.array([len(word) for word in words[order]])
    meeting, half, by_last, part, crossing, n = (column.to_numpy()[order] for column in (_numbers(rows["meeting"]), *map(rows.column, ["half", "by_last", "part", "crossing", "n"])))
    letters = np.unique(np.frombuffer("".join(words).encode("utf-32-le"), dtype=np.uint32), return_inverse=True)[1]
    a, b = one_error(letters, np.cumsum(sizes) - sizes, sizes)
    # A pair counts once: for the half of its shorter word, and by the last half only if the first ones differ.
    mine = (a != b) & (meeting[a] == meeting[b]) & (np.minimum(sizes[a], sizes[b]) // 2 == half[a]) & (~crossing[a] | (part[a] != part[b]))
    a, b = a[mine], b[mine]
    first = np.array([word[:size] for word, size in zip(words, half)], dtype=object)
    mine = ~by_last[a] | (first[a] != first[b])
    a, b = a[mine], b[mine]
    alphabetic = np.argsort(np.argsort(words, kind="stable"), kind="stable")
    order = np.lexsort((alphabetic[b], -n[b], a))
    best = order[np.flatnonzero(np.diff(a[order], prepend=-1))]
    found = [words[a[best]], np.bincount(a, minlength=len(words))[a[best]], words[b[best]], n[b[best]]]
    return pa.RecordBatch.from_arrays([pa.array(values, kind) for values, kind in zip(found, [pa.string(), pa.int64(), pa.string(), pa.int64()])], ["word", "n_near", "form", "form_n"])


def _numbers(keys: pa.ChunkedArray) -> pa.Array:
    """A number for every distinct key."""
    return keys.combine_chunks().dictionary_encode().indices


def _meet(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Compare the words of whole meetings, which arrive in order, some meetings at a time."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        held.append(batch)
        if sum(map(len, held)) >= 2 * MEETING:
            rows = pa.Table.from_batches(held)
            edges = np.flatnonzero(np.diff(_numbers(rows["meeting"]))) + 1
            start = 0
            while (cut := np.searchsorted(edges, start + MEETING)) < len(edges):
                yield _near(rows.slice(start, edges[cut] - start))
                start = edges[cut]
            held = rows.slice(start).to_batches()
    if held:
        yield _near(pa.Table.from_batches(held))


def near_words(words: DataFrame) -> DataFrame:
    """``word``, ``n_near``, ``form`` and ``form_n``: near words of each word that has any, and the most frequent of them."""
    met = meetings(words).repartition("meeting").sortWithinPartitions("meeting")
    found = met.mapInArrow(_meet, "word string, n_near long, form string, form_n long")
    best = F.min(F.struct((-F.col("form_n")).alias("less"), "form")).alias("best")
    return found.groupBy("word").agg(F.sum("n_near").alias("n_near"), best).select("word", "n_near", "best.form", (-F.col("best.less")).alias("form_n"))


def follow(forms: DataFrame) -> DataFrame:
    """``word`` and ``root``, where its forms lead, for the words of ``word`` and ``form``.

    Counts grow from form to form, so there are no circles, and every round doubles the steps taken.
    """
    links = keep(forms.select("word", F.col("form").alias("root")), "word-forms")
    while True:
        onward = links.select(F.col("word").alias("root"), F.col("root").alias("next"))
        if links.join(onward, "root", "left_semi").isEmpty():
            return links
        links = keep(links.join(onward, "root", "left").select("word", F.coalesce("next", "root").alias("root")), "word-forms")


def spelling_variants(texts: DataFrame) -> DataFrame:
    """Every frequent word of ``text`` with its usual form.

    Words are the longest runs of the letters A to Z and U+00C0 to U+00FF, A to Z
    lower-cased, of at least ``MIN_LETTERS`` letters and ``MIN_COUNT`` occurrences
    (``n``). ``n_near`` counts the words that differ by one letter put in, left out or
    replaced. ``form`` is the most frequent of them (the first in code-point order
    of several) if it occurs ``FACTOR`` times as often, ``form_n`` times, else null.
    ``root`` is the last word that forms lead to, or the word itself.

    Null and empty texts have no words; repeated rows count each time; other columns are ignored.
    """
    words = keep(count_words(texts), "word-counts")
    usual = F.col("form_n") >= FACTOR * F.col("n")
    found = words.join(near_words(words), "word", "left").select(
        "word", F.when(usual, F.col("form")).alias("form"), "n", F.coalesce("n_near", F.lit(0)).alias("n_near"), F.when(usual, F.col("form_n")).alias("form_n")
    )
    found = keep(found, "near-words")
    roots = follow(found.filter("form IS NOT NULL"))
    return found.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
