"""Documents that share most of their word sequences: an exact Jaccard join.

Documents and their shingles (runs of five words) form a sparse matrix, and the
product with its transpose counts the shingles that two documents share. Size
bounds keep the product small:

* Documents linked at 75 % share at least 75 % of the shingles of each. So one
  with too many shingles that occur nowhere else has no link, and is left out.
* With the rarest shingles first, two linked documents share one of the first
  few. Those few tie documents into clusters, and only documents of one cluster
  are multiplied, in blocks of bounded size. A large cluster is multiplied either
  whole or shingle by shingle, whichever copies its documents less often, so
  that a long chain of clusters costs no more than its links.

Documents with equal sets are one row of the matrix throughout.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logaudit.llm.blocks import deal, pack_codes, pack_rising, partitions, repeated, to_partitions, unpack_codes, unpack_rising
from logaudit.llm.components import components
from logaudit.llm.kept import keep
from logaudit.llm.words import cut_words, mix, range_hashes, window_hashes

SHINGLE_WORDS = 5
CHUNK_SHINGLES = 2_000_000
BLOCK_ROWS = 2048
"""Documents that are multiplied at once, at most about."""
BLOCK_COLUMNS = 4096
MOST = 65_535


def shingle_sets(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Distinct shingles in order of their texts, their number per text, and a hash of each text's set.

    A text of fewer words than a shingle has one, all its words. Texts without
    words have none, and 0 as the hash of their set.
    """
    for words in cut_words(texts, lower=True):
        sizes = np.diff(words.offsets)
        owner = np.repeat(np.arange(len(sizes)), sizes)
        whole = owner[: max(0, len(owner) - SHINGLE_WORDS + 1)] == owner[SHINGLE_WORDS - 1 :]
        short = np.flatnonzero((sizes > 0) & (sizes < SHINGLE_WORDS))
        codes = np.concatenate([window_hashes(words.hashes, SHINGLE_WORDS)[whole], range_hashes(words.hashes, words.offsets[short], words.offsets[short + 1])])
        owner = np.concatenate([owner[: len(whole)][whole], short])
        order = np.lexsort((codes, owner))
        codes, owner = codes[order], owner[order]
        new = np.ones(len(codes), dtype=bool)
        new[1:] = (codes[1:] != codes[:-1]) | (owner[1:] != owner[:-1])
        codes, owner = codes[new], owner[new]
        counts = np.bincount(owner, minlength=len(sizes))
        sums = np.concatenate([[np.uint64(0)], np.cumsum(mix(codes ^ np.uint64(0x5E7)), dtype=np.uint64)])
        ends = np.cumsum(counts)
        yield codes, counts, np.where(counts > 0, mix((sums[ends] - sums[ends - counts]) + counts.astype(np.uint64)), np.uint64(0))


def _describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sets = [(counts, names) for _, counts, names in shingle_sets(batch.column(1))]
        counts, names = (np.concatenate(column) for column in zip(*sets)) if sets else (np.zeros(0, np.int64), np.zeros(0, np.uint64))
        yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(counts), pa.array(names.view(np.int64))], ["doc_id", "n_shingles", "set_id"])


ROW = "part int, chunk long, owners binary, codes binary, uses binary, sets binary, sizes binary"
KINDS = [pa.int32(), pa.int64(), *[pa.binary()] * 5]


def _row(part: int, chunk: int, **columns: bytes) -> pa.RecordBatch:
    """One block: codes and the chunk's sets that own them, or the names and sizes of all its sets."""
    names = [field.split()[0] for field in ROW.split(", ")]
    values = {"part": part, "chunk": chunk} | columns
    return pa.RecordBatch.from_arrays([pa.array([values.get(name)], kind) for name, kind in zip(names, KINDS)], names)


def _by_shingle(count: int):
    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = TaskContext.get().partitionId() << 32
        waiting, size = [], 0
        for batch in batches:
            for found in shingle_sets(batch.column(0)):
                waiting.append(found)
                size += len(found[0])
                if size >= CHUNK_SHINGLES:
                    yield from _send_sets(number, waiting, count)
                    number += 1
                    waiting, size = [], 0
        if waiting:
            yield from _send_sets(number, waiting, count)

    return send


def _send_sets(chunk: int, found: list, count: int) -> Iterator[pa.RecordBatch]:
    codes, sizes, names = (np.concatenate(column) for column in zip(*found))
    owner = np.repeat(np.arange(len(sizes)), sizes)
    once = np.zeros(len(names), dtype=bool)
    once[np.unique(names, return_index=True)[1]] = True  # copies within the chunk count once
    codes, owner = codes[once[owner]], owner[once[owner]]
    yield _row(chunk % count, chunk, sets=names.tobytes(), sizes=sizes.astype(np.int64).tobytes())
    for part, places in deal(codes, count):
        yield _row(part, chunk, owners=pack_rising(owner[places]), codes=pack_codes(codes[places]))


def _count_uses(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Return to each chunk its shingles that others have too, with the number of their uses."""
    chunks, owners, codes = [], [], []
    for batch in batches:
        for i, packed in enumerate(batch.column(3)):
            if packed.is_valid:
                chunks.append(batch.column(1)[i].as_py())
                owners.append(unpack_rising(batch.column(2)[i].as_py()))
                codes.append(unpack_codes(packed.as_py()))
            else:
                yield batch.slice(i, 1)
    if not codes:
        return
    bounds = np.cumsum([len(part) for part in codes])[:-1]
    uses = np.split(repeated(np.concatenate(codes))[0], bounds)
    for chunk, owner, own, times in zip(chunks, owners, codes, uses):
        shared = times > 1
        if shared.any():
            yield _row(0, chunk, owners=pack_rising(owner[shared]), codes=pack_codes(own[shared]), uses=np.minimum(times[shared], MOST).astype(np.uint16).tobytes())


def _linkable(table: pa.Table) -> pa.Table:
    """Sets of one chunk with enough shared shingles for a link, rarest shingles first."""
    rows = table.select(["owners", "codes", "uses", "sets", "sizes"]).to_pylist()
    layout = next(row for row in rows if row["sets"] is not None)
    names, sizes = (np.frombuffer(layout[name], dtype=np.int64) for name in ("sets", "sizes"))
    blocks = [row for row in rows if row["codes"] is not None]
    owners = np.concatenate([np.zeros(0, np.int64), *(unpack_rising(row["owners"]) for row in blocks)])
    codes = np.frombuffer(b"".join(row["codes"] for row in blocks), dtype=np.uint64)
    uses = np.frombuffer(b"".join(row["uses"] for row in blocks), dtype=np.uint16)
    least = -(-3 * sizes // 4)
    shared = np.bincount(owners, minlength=len(names))
    enough = (shared >= least) & (sizes > 0)
    stays = enough[owners]
    owners, codes, uses = owners[stays], codes[stays], uses[stays]
    order = np.lexsort((codes, uses, owners))
    found = np.flatnonzero(enough)
    offsets = np.concatenate([[0], np.cumsum(shared[found])]).astype(np.int32)
    return pa.table(
        {
            "set_id": names[found],
            "n": sizes[found],
            "first": (shared - least + 1)[found].astype(np.int32),
            "shingles": pa.ListArray.from_arrays(pa.array(offsets), pa.array(codes[order].view(np.int64))),
        }
    )


def _multiply(table: pa.Table) -> pa.Table:
    """Links among the sets of one block, as links to the smallest set they reach here."""
    names, sizes = table["set_id"].to_numpy(), table["n"].to_numpy()
    lists = table["shingles"].combine_chunks()
    rows = np.repeat(np.arange(len(names)), np.diff(lists.offsets.to_numpy()))
    known, columns = np.unique(lists.flatten().to_numpy(), return_inverse=True)
    overlap = np.zeros((len(names), len(names)), dtype=np.float32)
    order = np.argsort(columns, kind="stable")
    for start in range(0, len(known), BLOCK_COLUMNS):
        own = order[slice(*np.searchsorted(columns[order], [start, start + BLOCK_COLUMNS]))]
        part = np.zeros((len(names), min(BLOCK_COLUMNS, len(known) - start)), dtype=np.float32)
        part[rows[own], columns[own] - start] = 1
        overlap += part @ part.T
    # 100 * shared >= 75 * union, where the union is both sizes less the shared ones.
    linked = np.empty(overlap.shape, dtype=bool)
    for i, size in enumerate(sizes):
        linked[i] = 7 * overlap[i].astype(np.int64) >= 3 * (size + sizes)
    np.fill_diagonal(linked, True)
    reached, before = names, None
    while before is None or (reached != before).any():
        before = reached
        reached = np.array([before[row].min() for row in linked])
    far = reached != names
    return pa.table({"a": names[far], "b": reached[far]})


def _blocks(sets: Column) -> Column:
    """Parts of a group, any two of which fill one block; a group that fits is one part."""
    return F.when(sets <= BLOCK_ROWS, 1).otherwise(F.ceil(2 * sets / BLOCK_ROWS)).cast("int")


def _dealt(linkable: DataFrame, ties: DataFrame, clusters: DataFrame) -> DataFrame:
    """Sets with the blocks they are multiplied in: every two that could be linked meet in one.

    ``ties`` has one row per set and leading shingle that others lead with too,
    without shingles that tie the same sets as another. A cluster is one group, or
    one for each of these shingles if that makes fewer copies of its sets.
    """
    whole = clusters.groupBy("component").agg(F.count(F.lit(1)).alias("cluster_sets"))
    large = whole.filter(F.col("cluster_sets") > BLOCK_ROWS)
    in_large = ties.join(clusters.join(large, "component").withColumnRenamed("node", "set_id"), "set_id")
    by_shingle = in_large.groupBy("component").agg(F.sum(_blocks(F.col("sets"))).alias("copies"))
    split = by_shingle.join(large, "component").filter(F.col("copies") < F.col("cluster_sets") * _blocks(F.col("cluster_sets"))).select("component")
    split = keep(split, "split-clusters")
    columns = ["set_id", "component", "shingle", "sets"]
    groups = (
        clusters.join(whole, "component")
        .join(split, "component", "left_anti")
        .select(F.col("node").alias("set_id"), "component", F.lit(None).cast("long").alias("shingle"), F.col("cluster_sets").alias("sets"))
        .union(in_large.join(split, "component", "left_semi").select(columns))
    )
    own, other, blocks = F.col("own"), F.col("other"), F.col("blocks")
    return (
        groups.withColumn("blocks", _blocks(F.col("sets")))
        .withColumn("own", F.pmod(F.xxhash64("set_id"), blocks).cast("int"))
        .withColumn("other", F.explode(F.sequence(F.lit(0), blocks - 1)))
        # Each part meets every other one; a group of one part meets itself.
        .filter((own != other) | (blocks == 1))
        .select("set_id", "shingle", "component", F.least(own, other).alias("x"), F.greatest(own, other).alias("y"))
        .join(linkable.select("set_id", "n", "shingles").dropDuplicates(["set_id"]), "set_id")
    )


def similar_documents(docs: DataFrame) -> DataFrame:
    """Component of every document: ``doc_id``, ``n_shingles``, ``component_id``.

    Takes ``doc_id`` and ``text``. Texts are lower-cased (A to Z) and cut at white
    space; two documents are linked if the sets of their five-word shingles
    overlap by 75 % or more. ``component_id`` is the smallest ``doc_id`` that links
    reach. Null texts and texts without words have no shingles and no links.
    Repeated rows are linked as copies; a row without ``doc_id`` takes part, but
    lends no id to its component. Shingles and sets are compared by 64-bit hashes.
    """
    count = partitions(docs.sparkSession)
    rows = docs.select("doc_id", "text")
    kind = rows.schema["doc_id"].dataType.simpleString()
    described = keep(rows.mapInArrow(_describe, f"doc_id {kind}, n_shingles long, set_id long"), "shingle-sets")

    by_shingle = to_partitions(rows.select("text").mapInArrow(_by_shingle(count), ROW), count)
    used = by_shingle.mapInArrow(_count_uses, ROW).groupBy("chunk")
    linkable = keep(used.applyInArrow(_linkable, "set_id long, n long, first int, shingles array<long>"), "linkable-sets")

    firsts = linkable.select("set_id", F.explode(F.slice("shingles", F.lit(1), F.col("first"))).alias("shingle")).distinct()
    groups = firsts.groupBy("shingle").agg(F.min("set_id").alias("least"), F.count(F.lit(1)).alias("sets"), F.bit_xor(F.xxhash64("set_id")).alias("members"))
    # A shared passage gives many shingles with the same sets; one of them ties these sets as well as all.
    groups = groups.filter("sets > 1").groupBy("least", "sets", "members").agg(F.min("shingle").alias("shingle")).drop("members")
    ties = keep(firsts.join(groups, "shingle"), "ties")
    clusters = components(ties.select("set_id", "least"))
    clusters = keep(clusters.union(clusters.select("component", "component").distinct()), "clusters")
    linked = components(_dealt(linkable, ties, clusters).groupBy("shingle", "component", "x", "y").applyInArrow(_multiply, "a long, b long"))

    named = described.filter("n_shingles > 0").groupBy("set_id").agg(F.min("doc_id").alias("least_id"))
    reached = named.join(linked.withColumnRenamed("node", "set_id"), "set_id", "left").withColumn("component", F.coalesce("component", "set_id"))
    smallest = reached.groupBy("component").agg(F.min("least_id").alias("component_id"))
    of_set = reached.join(smallest, "component").select("set_id", "component_id")
    return described.join(of_set, "set_id", "left").select(
        "doc_id", "n_shingles", F.when(F.col("n_shingles") > 0, F.col("component_id")).otherwise(F.col("doc_id")).alias("component_id")
    )


def drop_similar(docs: DataFrame) -> DataFrame:
    """``docs`` with one document left of each component, the one with the smallest id; columns unchanged."""
    kept = similar_documents(docs).filter(F.col("doc_id").eqNullSafe(F.col("component_id"))).select("doc_id").distinct()
    return docs.alias("docs").join(kept.alias("kept"), F.col("docs.doc_id").eqNullSafe(F.col("kept.doc_id")), "left_semi")
