"""Hash codes shuffled as arrays: one row per input chunk and target partition."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
from pyspark.sql import DataFrame, SparkSession


def partitions(spark: SparkSession) -> int:
    """Partitions to deal blocks to: the session's shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def pack_codes(codes: np.ndarray) -> bytes:
    """All 64 bits of each code: equal codes count as equal words, with no further check."""
    return codes.astype("<u8").tobytes()


def unpack_codes(data: bytes) -> np.ndarray:
    return np.frombuffer(data, dtype="<u8")


def pack_rising(values: np.ndarray) -> bytes:
    """Rising numbers below 2**32 as gaps, low bytes first, so that they compress well."""
    return np.diff(values, prepend=0).astype("<u4").view(np.uint8).reshape(-1, 4).T.tobytes()


def unpack_rising(data: bytes) -> np.ndarray:
    return np.cumsum(np.ascontiguousarray(np.frombuffer(data, dtype=np.uint8).reshape(4, -1).T).view("<u4").ravel(), dtype=np.int64)


def deal(codes: np.ndarray, count: int) -> Iterator[tuple[int, np.ndarray]]:
    """For each partition, the places of its codes in rising order."""
    part = ((codes >> np.uint64(48)) % np.uint64(count)).astype(np.uint16)
    order = np.argsort(part, kind="stable")
    bounds = np.searchsorted(part[order], np.arange(count + 1))
    for number in np.flatnonzero(np.diff(bounds)):
        yield int(number), order[bounds[number] : bounds[number + 1]]


def to_partitions(blocks: DataFrame, count: int) -> DataFrame:
    """Send each row to the partition numbered in its column ``part``."""
    return blocks.repartitionById(count, blocks["part"])


def repeated(codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """How often each code occurs, and whether it is its first place."""
    order = np.argsort(codes, kind="stable")
    sorted_codes = codes[order]
    new = np.ones(len(codes), dtype=bool)
    new[1:] = sorted_codes[1:] != sorted_codes[:-1]
    starts = np.flatnonzero(new)
    counts, first = np.empty(len(codes), dtype=np.int64), np.zeros(len(codes), dtype=bool)
    counts[order] = np.repeat(np.diff(np.append(starts, len(codes))), np.diff(np.append(starts, len(codes))))
    first[order[starts]] = True
    return counts, first
