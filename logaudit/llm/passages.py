"""Remove passages that occur elsewhere, by counting all phrases.

Every phrase of ``PHRASE_WORDS`` words of all documents is hashed, and equal hashes
are counted in blocks that hold one part of all hashes each. The words of phrases
that start more than once are marked in their documents; marked words in a row
become one duplicate span.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logaudit.llm.blocks import deal, pack_codes, pack_rising, partitions, repeated, to_partitions, unpack_codes, unpack_rising
from logaudit.llm.kept import keep
from logaudit.llm.words import cut_words, window_hashes

PHRASE_WORDS = 35
CHUNK_WORDS = 2_000_000
ROW = "part int, chunk long, places binary, codes binary, rows binary, ends binary"


def _row(part: int, chunk: int, places: np.ndarray, codes: bytes | None = None, rows: np.ndarray | None = None, ends: np.ndarray | None = None) -> pa.RecordBatch:
    return pa.RecordBatch.from_pydict(
        {
            "part": pa.array([part], pa.int32()),
            "chunk": pa.array([chunk], pa.int64()),
            "places": pa.array([pack_rising(places)], pa.binary()),
            "codes": pa.array([codes], pa.binary()),
            "rows": pa.array([None if rows is None else rows.astype(np.int64).tobytes()], pa.binary()),
            "ends": pa.array([None if ends is None else ends.astype(np.int64).tobytes()], pa.binary()),
        }
    )


def _index(count: int):
    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Send each chunk's phrases to their reference blocks, and its own layout along."""
        number = TaskContext.get().partitionId() << 32
        rows, sizes, words = [], [], []
        for batch in batches:
            for cut in cut_words(batch.column(1)):
                size = np.diff(cut.offsets)
                rows.append(batch.column(0).to_numpy()[cut.first_text : cut.first_text + len(size)])
                sizes.append(size)
                words.append(cut.hashes)
                if sum(map(len, words)) >= CHUNK_WORDS:
                    yield from _send_chunk(number, np.concatenate(rows), np.concatenate(sizes), np.concatenate(words), count)
                    number += 1
                    rows, sizes, words = [], [], []
        if rows:
            yield from _send_chunk(number, np.concatenate(rows), np.concatenate(sizes), np.concatenate(words), count)

    return send


def _send_chunk(chunk: int, rows: np.ndarray, sizes: np.ndarray, words: np.ndarray, count: int) -> Iterator[pa.RecordBatch]:
    owner = np.repeat(np.arange(len(sizes)), sizes)
    whole = owner[: max(0, len(owner) - PHRASE_WORDS + 1)] == owner[PHRASE_WORDS - 1 :]
    starts = np.flatnonzero(whole)
    codes = window_hashes(words, PHRASE_WORDS)[whole]
    # Phrases repeated within the chunk are known at once, and sent only once.
    times, first = repeated(codes)
    yield _row(chunk % count, chunk, starts[times > 1], None, rows, np.cumsum(sizes))
    starts, codes = starts[first], codes[first]
    for part, places in deal(codes, count):
        yield _row(part, chunk, starts[places], pack_codes(codes[places]))


def _look_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """In one reference block, the places of phrases that start more than once."""
    chunks, places, codes = [], [], []
    for batch in batches:
        for i, packed in enumerate(batch.column(3)):
            if packed.is_valid:
                chunks.append(batch.column(1)[i].as_py())
                places.append(unpack_rising(batch.column(2)[i].as_py()))
                codes.append(unpack_codes(packed.as_py()))
            else:
                yield batch.slice(i, 1)
    if codes:
        shared = np.split(repeated(np.concatenate(codes))[0] > 1, np.cumsum([len(part) for part in codes])[:-1])
        for chunk, starts, found in zip(chunks, places, shared):
            if found.any():
                yield _row(0, chunk, starts[found])


def _factor(table: pa.Table) -> pa.Table:
    """Duplicate spans of the documents of one chunk, as numbers of words in the document."""
    layout = next(row for row in table.select(["rows", "ends"]).to_pylist() if row["rows"] is not None)
    rows, ends = (np.frombuffer(layout[name], dtype=np.int64) for name in ("rows", "ends"))
    total = int(ends[-1]) if len(ends) else 0
    change = np.zeros(total + 1, dtype=np.int32)
    for packed in table["places"]:
        starts = unpack_rising(packed.as_py())
        change[starts] += 1
    # A phrase starts in one block only, or is known twice; either way it counts once.
    starts = np.flatnonzero(change)
    change[:] = 0
    change[starts] += 1
    np.subtract.at(change, starts + PHRASE_WORDS, 1)
    inside = np.cumsum(change[:-1]) > 0
    owner = np.repeat(np.arange(len(rows)), np.diff(ends, prepend=0))
    place = np.flatnonzero(inside)
    new = np.ones(len(place), dtype=bool)
    new[1:] = (np.diff(place) > 1) | (owner[place[1:]] != owner[place[:-1]])
    first = place[new]
    last = place[np.append(np.flatnonzero(new)[1:], len(place)) - 1] if len(place) else place
    begin = (ends - np.diff(ends, prepend=0))[owner[first]]
    bounds = np.searchsorted(owner[first], np.arange(len(rows) + 1))
    found = np.flatnonzero(np.diff(bounds))
    offsets = pa.array(np.append(bounds[found], bounds[-1]).astype(np.int32))
    return pa.table(
        {
            "row_key": rows[found],
            "starts": pa.ListArray.from_arrays(offsets, pa.array(first - begin)),
            "ends": pa.ListArray.from_arrays(offsets, pa.array(last + 1 - begin)),
        }
    )


def duplicate_spans(docs: DataFrame) -> DataFrame:
    """Spans of words that other places repeat: ``row_key``, ``starts``, ``ends``, for documents that have any.

    ``row_key`` is the hash of ``doc_id`` and ``text``, see ``row_key``.
    """
    count = partitions(docs.sparkSession)
    indexed = to_partitions(docs.select(row_key(), "text").mapInArrow(_index(count), ROW), count)
    found = indexed.mapInArrow(_look_up, ROW)
    return found.groupBy("chunk").applyInArrow(_factor, "row_key long, starts array<long>, ends array<long>").dropDuplicates(["row_key"])


def row_key():
    return F.xxhash64("doc_id", "text").alias("row_key")


def _cut_out(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sizes, removed, texts, digests = [], [], [], []
        for text, starts, ends in zip(batch.column(1).cast(pa.large_binary()), batch.column(2), batch.column(3)):
            words = (text.as_py() or b"").split()
            sizes.append(len(words))
            for start, end in zip(reversed(starts.as_py() or []), reversed(ends.as_py() or [])):
                del words[start:end]
            removed.append(sizes[-1] - len(words))
            texts.append(b" ".join(words))
            digests.append(hashlib.sha256(texts[-1]).hexdigest())
        yield pa.RecordBatch.from_arrays(
            [batch.column(0), pa.array(sizes, pa.int64()), pa.array(removed, pa.int64()), pa.array(texts, pa.binary()).cast(pa.string()), pa.array(digests, pa.string())],
            ["doc_id", "n_words", "n_removed", "text", "kept_sha256"],
        )


def remove_repeated_passages(docs: DataFrame) -> DataFrame:
    """Every document without the passages that occur elsewhere.

    Takes ``doc_id`` and ``text``; returns ``doc_id``, ``n_words``, ``n_removed``,
    ``text`` (the words that stay, joined by one space) and its ``kept_sha256``. A
    word goes if it lies in ``PHRASE_WORDS`` consecutive words that also start at any
    other place, in the same document or another. Every copy goes, none is kept as
    the original. Null texts have no words; repeated rows are copies of each other;
    rows without ``doc_id`` are treated like all others.
    """
    spans = keep(duplicate_spans(docs), "passages")
    rows = docs.select("doc_id", "text", row_key()).join(spans, "row_key", "left").select("doc_id", "text", "starts", "ends")
    kind = rows.schema["doc_id"].dataType.simpleString()
    return rows.mapInArrow(_cut_out, f"doc_id {kind}, n_words long, n_removed long, text string, kept_sha256 string")
