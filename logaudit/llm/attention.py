"""Log-probability of texts under a small causal self-attention model.

The model works on the subword ids of a public tokenizer. Which subwords it tells
apart, and how often they follow each other, is counted over the whole training corpus;
attention over up to 32 subwords corrects those counts by what the text has said before.
It learns from every training text once: tasks train on their own texts side by side, and
the mean of what they found is where the next round starts. Long texts are cut into overlapping windows: each scores only
its second half, so every subword is scored once and sees at least half a window.
The chance of a word is the mean of what the model gives its subwords together and
of its share in the whole training corpus, so rare words are known better the more
text there is. The shares alone give a unigram score to compare with.
"""

from __future__ import annotations

import base64
import os
from collections.abc import Callable, Iterator
from copy import copy
from dataclasses import dataclass
from functools import cache, partial

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logaudit.llm.blocks import partitions, to_partitions
from logaudit.llm.folds import in_fold
from logaudit.llm.kept import keep
from logaudit.llm.words import SPACE, Words, cut_words, word_hashes

PIECES = r"\n| ?[^ \n]{1,100}"
"""What is cut into subwords on its own: the end of a text, or a word with the space before it."""
IDS = 50_257
STEP = 16
"""Subwords that one window scores, after as many that it only sees."""
KINDS = 1024
"""Frequent subwords whose neighbours are counted; the others share the last kind."""
GROUPS = 32
"""Groups of kinds that attention tells apart."""
CONTEXTS = 8192
"""Pairs of kinds with follower counts of their own; after others, the last kind decides."""
KEY_WIDTH, VALUE_WIDTH = 8, 16
RATES = (0.02, 0.01, 0.005, 0.002)
"""Learning rate of each round of training; every text takes part in one round."""
TASK_SUBWORDS = 1_000_000
"""Subwords that a task should have to train on, over all rounds: small tables use fewer tasks."""
BATCH_WINDOWS = 128
SCORED_WINDOWS = 512
"""Windows scored at once."""
COMMON_WORDS = 1 << 18
"""Most frequent words, whose counts are sent to every task; those of all others are joined."""
ENCODED_AT_ONCE = 1 << 22
"""Bytes of text whose different words are encoded together; a single longer text is still taken whole."""
COUNTED_AT_ONCE = 1 << 19
"""Subwords that a task works on at once; a single longer text is still taken whole."""


class Subwords:
    """Subword ids of lower-cased words, led by one space each; every text gets one end."""

    def __init__(self, path: str):
        with open(path, "rb") as lines:
            ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
        self.encoding = tiktoken.Encoding("subwords", pat_str=PIECES, mergeable_ranks=ranks, special_tokens={})
        self.end = ranks[b"\n"]
        self.first = np.zeros(IDS, dtype=bool)
        self.first[[rank for token, rank in ranks.items() if token[:1] in b" \n"]] = True

    def of(self, words: Words) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts in a row, and how many each text has. Each different word is encoded once."""
        letters, bounds = words.data[~SPACE[words.data]], np.append(0, np.cumsum(words.ends - words.starts)).astype(np.int32)
        coded = pa.Array.from_buffers(pa.binary(), len(words.starts), [None, pa.py_buffer(bounds), pa.py_buffer(letters)]).dictionary_encode()
        different = b" ".join([b"", *coded.dictionary.to_numpy(zero_copy_only=False)]) + b"\n"
        found = self.encoding.encode_to_numpy(different.decode()).astype(np.int32)
        begins = np.flatnonzero(self.first[found])
        # The end of a text is the last of the different words.
        order = np.insert(coded.indices.to_numpy(), words.offsets[1:], len(begins) - 1)
        sizes = np.diff(begins, append=len(found))[order]
        stops = np.cumsum(sizes)
        ids = found[np.repeat(begins[order] - (stops - sizes), sizes) + np.arange(stops[-1])]
        return ids, np.diff(stops[words.offsets[1:] + np.arange(len(words.offsets) - 1)], prepend=0)


@cache
def load_subwords(path: str) -> Subwords:
    """Read a tokenizer once for all tasks of a process."""
    return Subwords(path)


def cut_windows(ids: np.ndarray, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Windows over each text, the text of each window, and how many subwords it scores.

    The last id, an end, fills the places before and after a text.
    """
    blocks = -(-sizes // STEP)
    room = blocks * STEP + STEP + 1
    begins = np.cumsum(room) - room
    row = np.full(room.sum(), ids[-1], dtype=ids.dtype)
    row[np.arange(len(ids)) + np.repeat(begins + STEP + 1 - (np.cumsum(sizes) - sizes), sizes)] = ids
    owner = np.repeat(np.arange(len(sizes)), blocks)
    skipped = (np.arange(len(owner)) - np.repeat(np.cumsum(blocks) - blocks, blocks)) * STEP
    windows = np.lib.stride_tricks.sliding_window_view(row, 2 * STEP + 1)[begins[owner] + skipped]
    return windows, owner, np.minimum(sizes[owner] - skipped, STEP)


@dataclass
class Vocabulary:
    """Kind of every subword id, group of every kind, and the row of every pair of kinds with follower counts."""

    kinds: np.ndarray
    groups: np.ndarray
    rows: np.ndarray


def count_ids(windows: np.ndarray) -> np.ndarray:
    """How often each subword id is scored."""
    return np.bincount(windows[:, STEP + 1 :].ravel(), minlength=IDS)


def count_kinds(kinds: np.ndarray, windows: np.ndarray) -> np.ndarray:
    """How often each kind follows each other one, then how often two kinds are scored by the same window."""
    found = np.zeros((2, KINDS**2), dtype=np.int64)
    for start in range(0, len(windows), 8192):
        # One row a place, so that two places are compared for all windows at once.
        some = kinds[windows[start : start + 8192, STEP:].T]
        found[0] += np.bincount((some[:-1] * KINDS + some[1:]).ravel(), minlength=KINDS**2)
        later = [(some[place] * KINDS + some[place + 1 :]).ravel() for place in range(1, STEP)]
        found[1] += np.bincount(np.concatenate(later), minlength=KINDS**2)
    # Both orders of two kinds are equally frequent, so one is enough. Every place also meets itself.
    together = found[1].reshape(KINDS, KINDS)
    alone = np.bincount(kinds[windows[:, STEP + 1 :]].ravel(), minlength=KINDS)
    found[1] = np.triu(together + together.T + np.diag(alone)).ravel()
    return found.ravel()


def choose_vocabulary(windows: np.ndarray | DataFrame, total: Callable = lambda count, windows: count(windows)) -> Vocabulary:
    """Tell apart what occurs most often in all windows; ``total`` adds up what a function counts in them."""
    order = np.argsort(-total(count_ids, windows), kind="stable")
    kinds = np.full(IDS, KINDS - 1, dtype=np.int32)
    kinds[order[: KINDS - 1]] = np.arange(KINDS - 1)
    pairs, together = total(partial(count_kinds, kinds), windows).reshape(2, -1)
    rows = np.full(KINDS**2, CONTEXTS, dtype=np.int32)
    rows[np.argsort(-pairs, kind="stable")[:CONTEXTS]] = np.arange(CONTEXTS)
    return Vocabulary(kinds, group_kinds(together.reshape(KINDS, KINDS)), rows)


def group_kinds(together: np.ndarray) -> np.ndarray:
    """Group of every kind: kinds that share windows more often than chance are put together."""
    together = together + np.triu(together, 1).T
    often = np.sqrt(np.diag(together) + 10)
    values, vectors = np.linalg.eigh(together / often / often[:, None])
    traits = vectors[:, -GROUPS:] * values[-GROUPS:]
    traits /= np.linalg.norm(traits, axis=1, keepdims=True) + 1e-9
    centres = traits[:GROUPS]
    for _ in range(20):
        groups = np.argmax(traits @ centres.T, axis=1)
        centres = np.eye(GROUPS)[groups].T @ traits
        centres /= np.linalg.norm(centres, axis=1, keepdims=True) + 1e-9
    return groups


def sum_by_kind(kinds: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Add up the rows of ``values`` that belong to each kind."""
    # Two numbers are added at a time, as the parts of a complex one.
    pairs = values.view(np.complex64)
    places = np.arange(KINDS * pairs.shape[-1]).reshape(KINDS, -1)
    found = np.zeros(places.size, dtype=np.complex64)
    np.add.at(found, places.take(kinds, axis=0).ravel(), pairs.ravel())
    return found.view(np.float32).reshape(KINDS, -1)


def interpolated(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Share of each follower in its row, and what is left for a wider estimate: more where followers vary."""
    left = 1 + 0.5 * np.count_nonzero(counts, axis=1)
    total = counts.sum(axis=1) + left
    return (counts / total[:, None]).astype(np.float32), (left / total).astype(np.float32)


class AttentionModel:
    """Follower counts of subwords, and one layer of causal attention that corrects them.

    Attention multiplies the probability of each group of kinds by a factor of its
    own; dividing by their sum makes the probabilities of all subwords add up to one.
    """

    def __init__(self, vocabulary: Vocabulary, ids: np.ndarray, pairs: np.ndarray, triples: np.ndarray):
        """``ids`` counts every subword, ``pairs`` what follows each kind, ``triples`` what follows each row."""
        # Numpy looks up indices of this type without converting them first.
        self.kinds, self.groups = vocabulary.kinds.astype(np.intp), vocabulary.groups
        counts = ids + 0.5
        of_kind = np.bincount(self.kinds, counts, KINDS)
        self.within = np.log(counts / of_kind[self.kinds]).astype(np.float32)
        own, wider = interpolated(pairs.reshape(KINDS, KINDS))
        by_last = own + wider[:, None] * (of_kind / of_kind.sum()).astype(np.float32)
        own, wider = interpolated(triples.reshape(CONTEXTS, KINDS))
        # A row belongs to one pair of kinds. Pairs without a row of their own get that of the last kind, after all others.
        counted = np.flatnonzero(vocabulary.rows < CONTEXTS)
        last = np.zeros(CONTEXTS, dtype=np.int64)
        last[vocabulary.rows[counted]] = counted % KINDS
        self.rows = np.tile(np.arange(CONTEXTS, CONTEXTS + KINDS), KINDS)
        self.rows[counted] = vocabulary.rows[counted]
        own += wider[:, None] * by_last[last]
        self.shares = np.concatenate([own, by_last])
        self.group_shares = self.shares @ np.eye(GROUPS, dtype=np.float32)[self.groups]
        rng = np.random.default_rng(1)
        shapes = {"q": (KINDS, KEY_WIDTH), "k": (KINDS, KEY_WIDTH), "v": (KINDS, VALUE_WIDTH), "places": (STEP, 2 * STEP), "out": (VALUE_WIDTH, GROUPS)}
        self.start({name: (rng.normal(size=shape) * 0.2).astype(np.float32) for name, shape in shapes.items()})

    def start(self, weights: dict[str, np.ndarray]) -> None:
        """Go on from ``weights``, without a memory of earlier slopes."""
        self.all = np.concatenate(list(weights.values()), axis=None)
        parts = np.split(self.all, np.cumsum([value.size for value in weights.values()])[:-1])
        self.weights = {name: part.reshape(value.shape) for part, (name, value) in zip(parts, weights.items())}
        self.mean, self.square = np.zeros_like(self.all), np.zeros_like(self.all)
        self.steps = 0

    def forward(self, seen: np.ndarray) -> tuple[np.ndarray, ...]:
        """Factor of each group at the places of the second half, and what led to them."""
        w = self.weights
        q, k = w["q"].take(seen[:, STEP:], axis=0), w["k"].take(seen, axis=0)
        # The last column adds up the attention of a place, which is divided by it only afterwards.
        v = np.append(w["v"], np.ones((KINDS, 1), np.float32), axis=1).take(seen, axis=0)
        attention = k @ q.transpose(0, 2, 1).copy()
        attention += (w["places"] + _AHEAD).T.copy()
        np.exp(attention, out=attention)
        hidden = attention.transpose(0, 2, 1) @ v
        part = 1 / hidden[..., -1:]
        hidden = hidden[..., :-1] * part
        # One small product a window: numpy would spread a large one over threads that the tasks beside it need.
        factors = hidden @ w["out"]
        np.exp(factors, out=factors)
        return factors, hidden, part, attention, q, k, v

    def context(self, seen: np.ndarray) -> np.ndarray:
        """Row of ``shares`` that holds for each place in the second half."""
        return self.rows.take(seen[:, STEP - 1 : -1] * KINDS + seen[:, STEP:])

    def train(self, windows: np.ndarray, rate: float = RATES[0]) -> None:
        """Adam on the cross-entropy of every next group, over all windows once."""
        w = self.weights
        order = np.random.default_rng(2).permutation(len(windows))
        for some in np.array_split(order, -(-len(order) // BATCH_WINDOWS)):
            batch = self.kinds.take(windows[some])
            seen, wanted = batch[:, :-1], self.groups.take(batch[:, STEP + 1 :])
            error, hidden, part, attention, q, k, v = self.forward(seen)
            error *= self.group_shares.take(self.context(seen), axis=0)
            error *= 1 / (wanted.size * np.einsum("wpg->wp", error)[..., None])
            error.reshape(-1)[np.arange(wanted.size) * GROUPS + wanted.ravel()] -= 1 / wanted.size
            back = error @ w["out"].T.copy()
            back *= part
            level = np.einsum("wpv,wpv->wp", back, hidden)[:, None]
            pull = v @ np.concatenate([back.transpose(0, 2, 1), -level], axis=1)
            pull *= attention
            slopes = {
                "q": sum_by_kind(seen[:, STEP:], pull.transpose(0, 2, 1) @ k),
                "k": sum_by_kind(seen, pull @ q),
                "v": sum_by_kind(seen, attention @ back),
                "places": pull.sum(axis=0).T,
                "out": (hidden.transpose(0, 2, 1) @ error).sum(axis=0),
            }
            slope = np.concatenate([slopes[name] for name in w], axis=None)
            self.steps += 1
            self.mean += 0.1 * (slope - self.mean)
            self.square += 0.01 * (slope * slope - self.square)
            self.all -= rate / (1 - 0.9**self.steps) * self.mean / (np.sqrt(self.square / (1 - 0.99**self.steps)) + 1e-8)

    def score(self, ids: np.ndarray, sizes: np.ndarray) -> np.ndarray:
        """Log10 probability of each subword, given the texts' ids in a row."""
        windows, owner, scored = cut_windows(ids, sizes)
        found = []
        for start in range(0, len(owner), SCORED_WINDOWS):
            some = slice(start, start + SCORED_WINDOWS)
            batch = self.kinds.take(windows[some])
            seen, wanted = batch[:, :-1], batch[:, STEP + 1 :]
            factors = self.forward(seen)[0]
            row = self.context(seen)
            chance = self.shares.take(row * KINDS + wanted) / np.einsum("wpg,wpg->wp", factors, self.group_shares.take(row, axis=0))
            chance *= factors.take(np.arange(wanted.size).reshape(wanted.shape) * GROUPS + self.groups.take(wanted))
            logs = np.log(chance) + self.within.take(windows[some, STEP + 1 :])
            found.append(logs[np.arange(STEP) < scored[some, None]])
        return np.concatenate(found) / np.log(10)


_AHEAD = np.where(np.arange(2 * STEP) > np.arange(STEP, 2 * STEP)[:, None], np.float32(-1e9), np.float32(0))


SUBWORDS, PAIRS, TRIPLES = range(3)
BEGINS = np.cumsum([0, IDS, KINDS**2, CONTEXTS * KINDS])
"""Where the counts of each sort begin in one array, and where the last ones end."""
PARTS = 64
"""Parts of an array of counts that are added up side by side; neighbours go to different ones."""


def follower_counts(vocabulary: Vocabulary, ids: np.ndarray, sizes: np.ndarray) -> dict[int, tuple[np.ndarray, np.ndarray]]:
    """Which subwords, pairs of kinds, and kinds after a row occur in texts, and how often."""
    kinds = vocabulary.kinds[ids]
    last = np.concatenate([kinds[-1:], kinds[:-1]])
    before = np.concatenate([kinds[-1:], last[:-1]])
    before[np.cumsum(sizes) - sizes] = kinds[-1]
    rows = vocabulary.rows[before * KINDS + last]
    found = {SUBWORDS: ids, PAIRS: last * KINDS + kinds, TRIPLES: (rows * KINDS + kinds)[rows < CONTEXTS]}
    return {what: np.unique(codes, return_counts=True) for what, codes in found.items()}


def _encode(path: str):
    """Replace the text in the last column by its subword ids, two bytes each."""

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        subwords = load_subwords(path)
        for batch in batches:
            *others, texts = batch.columns
            for words in cut_words(texts, lower=True, at_once=ENCODED_AT_ONCE):
                ids, sizes = subwords.of(words)
                bounds = np.append(0, 2 * np.cumsum(sizes)).astype(np.int32)
                packed = pa.Array.from_buffers(pa.binary(), len(sizes), [None, pa.py_buffer(bounds), pa.py_buffer(ids.astype("<u2"))])
                some = slice(words.first_text, words.first_text + len(sizes))
                yield pa.RecordBatch.from_arrays([*(column[some] for column in others), packed], ["row", "doc_id", "held_out", "ids"])

    return encode


def _encoded_texts(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
    """Some rows at a time, the ids of their texts in a row, and how many each text has."""
    for batch in batches:
        column = batch.column(batch.num_columns - 1).cast(pa.binary())
        if not len(column):
            continue
        bounds = np.frombuffer(column.buffers()[1], np.int32)[column.offset : column.offset + len(column) + 1] // 2
        data = np.frombuffer(column.buffers()[2], "<u2", bounds[-1])
        first = 0
        while first < len(column):
            last = max(first + 1, int(np.searchsorted(bounds, bounds[first] + COUNTED_AT_ONCE, side="right")) - 1)
            yield batch.slice(first, last - first), data[bounds[first] : bounds[last]].astype(np.int32), np.diff(bounds[first : last + 1])
            first = last


def _words(subwords: Subwords, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where each word or end starts, and a hash of its ids: equal words have equal ids."""
    starts = np.flatnonzero(subwords.first[ids])
    return starts, word_hashes(ids.astype("<u2").view(np.uint8), 2 * starts, 2 * np.append(starts[1:], len(ids))).view(np.int64)


def _count_words(path: str):
    """Count words by their hashes."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        subwords = load_subwords(path)
        for _, ids, _ in _encoded_texts(batches):
            yield pa.RecordBatch.from_arrays(list(map(pa.array, np.unique(_words(subwords, ids)[1], return_counts=True))), ["word", "n"])

    return count


def _least_common(counts: DataFrame) -> int:
    """Least count ``n`` that no more than ``COMMON_WORDS`` words reach."""
    sizes = counts.groupBy("n").count().orderBy(F.desc("n")).toArrow()
    reached = np.cumsum(sizes["count"].to_numpy()) <= COMMON_WORDS
    return int(sizes["n"].to_numpy()[reached].min(initial=np.iinfo(np.int64).max))


def _pack(part: int, counts: np.ndarray) -> pa.RecordBatch:
    """One row: places and values of all counts other than zero, as bytes."""
    places = np.flatnonzero(counts)
    return pa.RecordBatch.from_pydict({"part": pa.array([part], pa.int32()), "places": [places.astype("<u4").tobytes()], "counts": [counts[places].tobytes()]})


def _unpack(rows: pa.RecordBatch | pa.Table) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    for part, places, counts in zip(*rows.columns):
        yield part.as_py(), np.frombuffer(places.as_py(), "<u4"), np.frombuffer(counts.as_py(), np.int64)


def _add_up(count: Callable, size: int, texts: DataFrame) -> np.ndarray:
    """Sum of what ``count`` finds in all encoded texts: pairs of places in an array of ``size``, and counts there."""

    def of_task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = np.zeros(size, dtype=np.int64)
        for _, ids, sizes in _encoded_texts(batches):
            for places, counts in count(ids, sizes):
                found[places] += counts
        yield from (_pack(part, found[part::PARTS]) for part in range(PARTS))

    def of_part(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: dict[int, np.ndarray] = {}
        for batch in batches:
            for part, places, counts in _unpack(batch):
                found.setdefault(part, np.zeros(-(-size // PARTS), dtype=np.int64))[places] += counts
        yield from (_pack(part, counts) for part, counts in found.items())

    packed = "part int, places binary, counts binary"
    dealt = to_partitions(texts.select("ids").mapInArrow(of_task, packed), min(partitions(texts.sparkSession), PARTS))
    total = np.zeros(size, dtype=np.int64)
    for part, places, counts in _unpack(dealt.mapInArrow(of_part, packed).toArrow()):
        total[part::PARTS][places] = counts
    return total


def _total(count: Callable[[np.ndarray], np.ndarray], texts: DataFrame) -> np.ndarray:
    """Add up what ``count`` finds in the windows of all encoded texts."""
    size = len(count(np.empty((0, 2 * STEP + 1), dtype=np.int32)))
    return _add_up(lambda ids, sizes: [(slice(None), count(cut_windows(ids, sizes)[0]))], size, texts)


def train_on_all(model: AttentionModel, shared: Broadcast, texts: DataFrame, subwords: int) -> None:
    """Train attention on every encoded text; ``shared`` holds the model as all tasks get it."""
    names = list(model.weights)
    for number, rate in enumerate(RATES):
        weights = model.weights

        def train(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            own, trained = copy(shared.value), 0
            own.start(weights)
            for _, ids, sizes in _encoded_texts(batches):
                windows = cut_windows(ids, sizes)[0]
                own.train(windows, rate)
                trained += len(windows)
            if trained:
                yield pa.RecordBatch.from_pydict({"trained": [trained], **{name: [own.weights[name].tobytes()] for name in names}})

        of_round = texts.filter(F.pmod(F.xxhash64("row"), F.lit(len(RATES))) == number).select("ids")
        tasks = of_round.coalesce(max(1, subwords // TASK_SUBWORDS))
        found = tasks.mapInArrow(train, ", ".join(["trained long", *(f"{name} binary" for name in names)])).toArrow()
        if len(found):
            share = found["trained"].to_numpy() / found["trained"].to_numpy().sum()
            mean = lambda name: sum(part * np.frombuffer(value.as_py(), np.float32) for part, value in zip(share, found[name]))
            model.start({name: mean(name).astype(np.float32).reshape(weights[name].shape) for name in names})


def text_scores(docs: DataFrame, held_out_fold: int = 1, tokenizer: str | None = None) -> DataFrame:
    """Score every whole text, learning from all folds but one.

    Takes ``doc_id`` and ``text``; returns ``doc_id``, ``held_out``, ``n_tokens`` (words
    and one end), ``n_known`` (those seen in training), ``train_tokens``,
    ``base_score`` (log10 by word counts alone) and ``score`` (log10 by model and counts).
    Null texts are empty: only their end is scored. ``tokenizer`` is a rank file and
    defaults to ``byte_bpe_50k.tiktoken`` in the folder ``TOKENIZER_DIR``.
    """
    path = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    rows = docs.select(F.monotonically_increasing_id().alias("row"), "doc_id", in_fold(F.col("doc_id"), held_out_fold).alias("held_out"), "text")
    of_row = f"row long, doc_id {rows.schema['doc_id'].dataType.simpleString()}, held_out boolean"
    encoded = keep(rows.mapInArrow(_encode(path), f"{of_row}, ids binary"), "text-ids")
    training = encoded.filter(~F.col("held_out"))
    vocabulary = choose_vocabulary(training, _total)
    followers = lambda ids, sizes: ((codes + BEGINS[what], n) for what, (codes, n) in follower_counts(vocabulary, ids, sizes).items())
    by_sort = np.split(_add_up(followers, BEGINS[-1], training), BEGINS[1:-1])
    found = training.select("ids").mapInArrow(_count_words(path), "word long, n long")
    counts = keep(found.groupBy("word").agg(F.sum("n").alias("n")), "word-counts")
    tokens, kinds = counts.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count(F.lit(1))).first()
    table = counts.filter(F.col("n") >= _least_common(counts)).orderBy("word").toArrow()
    common, times = table["word"].to_numpy(), table["n"].to_numpy()
    model = AttentionModel(vocabulary, *by_sort)
    shared = docs.sparkSession.sparkContext.broadcast(model)
    train_on_all(model, shared, training, int(by_sort[SUBWORDS].sum()))
    weights = model.weights

    whole = tokens + 0.5 * (kinds + 1)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        subwords, trained = load_subwords(path), copy(shared.value)
        trained.start(weights)
        for batch, ids, lengths in _encoded_texts(batches):
            starts, codes = _words(subwords, ids)
            by_model = np.add.reduceat(trained.score(ids, lengths), starts)
            stops = np.searchsorted(starts, np.cumsum(lengths))
            sizes = np.diff(stops, prepend=0)
            count = np.full(len(codes), -1)
            if len(common):
                different, which = np.unique(codes, return_inverse=True)
                place = np.minimum(np.searchsorted(common, different), len(common) - 1)
                count = np.where(common[place] == different, times[place], -1)[which]
            rare = count < 0
            share = np.where(rare, 1, count + 0.5) / whole
            of_text = lambda values: np.add.reduceat(np.where(rare, 0, values), stops - sizes)
            held = np.append(0, np.cumsum(rare))[np.append(0, stops)].astype(np.int32)
            yield pa.RecordBatch.from_arrays(
                [
                    *batch.columns[:-1],
                    pa.array(sizes, pa.int64()),
                    pa.array(of_text(count > 0), pa.int64()),
                    pa.array(of_text(np.log10(share))),
                    pa.array(of_text(np.log10((np.maximum(count, 0) / max(tokens, 1) + 10**by_model) / 2))),
                    pa.ListArray.from_arrays(held, pa.StructArray.from_arrays([pa.array(codes[rare]), pa.array(by_model[rare])], ["word", "by_model"])),
                ],
                ["row", "doc_id", "held_out", "n_tokens", "known", "logs", "score", "rare"],
            )

    columns = f"{of_row}, n_tokens long, known long, logs double, score double, rare array<struct<word: long, by_model: double>>"
    scored = keep(encoded.mapInArrow(score, columns), "text-scores")
    seen = F.coalesce("n", F.lit(0))
    rare = (
        scored.select("row", F.inline("rare"))
        .join(counts, "word", "left")
        .groupBy("row")
        .agg(
            F.count("n").alias("more_known"),
            F.sum(F.log10((seen + 0.5) / whole)).alias("more_logs"),
            F.sum(F.log10((seen / max(tokens, 1) + F.pow(F.lit(10.0), "by_model")) / 2)).alias("more_score"),
        )
    )
    with_rare = lambda name, more: (F.col(name) + F.coalesce(more, F.lit(0))).alias(name)
    return (
        scored.drop("rare")
        .join(rare, "row", "left")
        .select(
            "doc_id",
            "held_out",
            "n_tokens",
            with_rare("known", "more_known").alias("n_known"),
            F.lit(tokens).cast("long").alias("train_tokens"),
            with_rare("logs", "more_logs").alias("base_score"),
            with_rare("score", "more_score"),
        )
    )
