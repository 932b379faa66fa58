"""Byte-pair encoding of whole texts with a public tokenizer file, and decoding.

The tokens of a piece are first guessed by taking the longest one that fits at
each place. A guess is right exactly if merging any two neighbours' text by itself
gives these two tokens again, which is checked for all pairs of a batch at once.
Only pieces with a pair that fails are merged step by step, by the ranks of the file.
"""

from __future__ import annotations

import json
import os
import re
import unicodedata
from collections.abc import Iterator
from functools import cache
from itertools import chain

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

SLICE_BYTES = 1 << 20
"""Text encoded at once; a single longer text is still taken whole."""
REMEMBERED = 400_000
"""Pieces whose tokens a task keeps before it drops those unused for as many."""
NEVER = np.iinfo(np.int64).max
END = "\0"
"""Stands behind every piece; pieces themselves hold no control characters."""
NO_END = -1
"""In place of a last token, where the longest one is none that ends a piece."""
BY_KIND = (
    {"type": "Sequence", "normalizers": [{"type": "NFC"}, {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "}, {"type": "Lowercase"}]},
    {"type": "Sequence", "pretokenizers": [
        {"type": "Split", "pattern": {"Regex": r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"}, "behavior": "Removed", "invert": True},
        {"type": "ByteLevel", "add_prefix_space": False, "trim_offsets": True, "use_regex": False},
    ]},
)
"""Normalisation and cut for which the kinds of characters tell the pieces of most words."""
UNSEEN, SPACE, LETTER, DIGIT, OTHER, BOUND = range(6)
"""Kinds of characters; what becomes of a bound one depends on those beside it."""
BYTES = np.arange(256, dtype="<u2")
"""Characters that stand for bytes in pieces: the byte's own if it is printed, else one from 256 on."""
_unprinted = np.array([*range(33), *range(127, 161), 173])
BYTES[_unprinted] = 256 + np.arange(len(_unprinted))


def in_order(parts: list[tuple[np.ndarray, np.ndarray]]) -> tuple[np.ndarray, np.ndarray]:
    """Ids and their owners, put together by owner."""
    if not parts:
        return np.zeros(0, dtype=np.int64), np.zeros(0, dtype=np.int64)
    ids, owner = map(np.concatenate, zip(*parts))
    order = np.argsort(owner, kind="stable")
    return ids[order], owner[order]


class SubwordCodec:
    """Encodes and decodes with the merges of a tokenizer file.

    Normalisation and the cut into pieces are those of the file. Neither looks
    across a space or line feed. With the steps of ``BY_KIND``, most words are cut by
    the kinds of their characters, so that a piece is encoded once for all words,
    whatever their case and punctuation. Words with combining marks, contractions or
    special tokens are cut by the tokenizers library, and remembered whole.
    """

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as file:
            declared = json.load(file)
        library = Tokenizer.from_file(path)
        self.normalizer, self.pre_tokenizer = library.normalizer, library.pre_tokenizer
        self.by_kind = (declared["normalizer"], declared["pre_tokenizer"]) == BY_KIND
        self.kinds, self.lower = np.full(0x110000, UNSEEN, dtype=np.uint8), np.arange(0x110000, dtype=np.uint32)
        model = declared["model"]
        self.vocabulary: dict[str, int] = model["vocab"]
        self.word_end: str = model["end_of_word_suffix"] or ""
        self.matcher = ahocorasick.Automaton()
        for token, number in self.vocabulary.items():
            self.matcher.add_word(token.removesuffix(self.word_end) + END if self.word_end and token.endswith(self.word_end) else token, number)
        self.matcher.add_word(END, NO_END)
        self.matcher.make_automaton()
        self.special = {token["content"]: token["id"] for token in declared["added_tokens"]}
        self.specials = re.compile("|".join(map(re.escape, sorted(self.special, key=len, reverse=True))) or r"(?!)")
        size = 1 + max(*self.vocabulary.values(), *self.special.values())
        self.tokens = np.full(size, "", dtype=object)
        for token, number in {**self.vocabulary, **self.special}.items():
            self.tokens[number] = token
        self.token_texts = pa.array(self.tokens, pa.string())
        # Ids of single characters, inside a piece and at its end.
        single = {ord(token): number for token, number in self.vocabulary.items() if len(token) == 1}
        self.symbols = np.full((2, max(single, default=0) + 2), -1, dtype=np.int64)
        for letter, number in single.items():
            self.symbols[:, letter] = number, self.vocabulary.get(chr(letter) + self.word_end, -1)
        # How each token came about: the rank of its merge, and the two parts.
        self.rank, self.left, self.right = np.full(size, -1), np.arange(size), np.arange(size)
        left, right, self.merged = np.array([(self.vocabulary[a], self.vocabulary[b], self.vocabulary[a + b]) for a, b in model["merges"]], dtype=np.int64).reshape(-1, 3).T
        self.rank[self.merged], self.left[self.merged], self.right[self.merged] = np.arange(len(left)), left, right
        keys = left * size + right
        order = np.argsort(keys)
        self.pair_keys, self.pair_ranks = np.append(keys[order], NEVER), np.append(order, NEVER)
        self.known: dict[str, bytes] = {}
        self.older: dict[str, bytes] = {}

    def propose(self, pieces: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The longest token at each place of all pieces, and the piece that each belongs to."""
        text = END.join([*pieces, ""])
        stops, ids = np.fromiter(chain.from_iterable(self.matcher.iter_long(text)), np.int64).reshape(-1, 2).T
        ends = np.cumsum(np.fromiter(map(len, pieces), np.int64, len(pieces)) + 1)
        return ids, np.searchsorted(ends, stops, side="right")

    def compatible(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Whether two neighbouring tokens stay apart when their text is merged from single characters.

        The merges that made both tokens are undone, latest first. The pair fails if
        the parts that then meet at the border would have merged earlier than the part undone.
        """
        apart = np.ones(len(left), dtype=bool)
        place, left, right = np.arange(len(left)), left.copy(), right.copy()
        # Of two merges with one rank, the one further left comes first.
        before = np.full(len(left), NEVER)
        while len(place):
            border = self.pair_rank(left, right)
            fails = 2 * np.minimum(border, NEVER // 4) < before
            fails &= border != NEVER
            apart[place[fails]] = False
            undo_left = self.rank[left] > self.rank[right]
            single = np.maximum(self.rank[left], self.rank[right]) < 0
            before = np.where(undo_left, 2 * self.rank[left], 2 * self.rank[right] + 1)
            left, right = np.where(undo_left, self.right[left], left), np.where(undo_left, right, self.left[right])
            on = ~fails & ~single
            place, left, right, before = place[on], left[on], right[on], before[on]
        return apart

    def pair_rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Rank of the merge of each pair of tokens, ``NEVER`` where there is none."""
        keys = left * len(self.rank) + right
        found = np.searchsorted(self.pair_keys, keys)
        return np.where(self.pair_keys[found] == keys, self.pair_ranks[found], NEVER)

    def merge(self, pieces: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """As :meth:`propose`, but merging neighbours of lowest rank, wherever they stand, until none can be merged."""
        sizes = np.fromiter(map(len, pieces), np.int64, len(pieces))
        owner = np.repeat(np.arange(len(pieces)), sizes)
        letters = np.minimum(np.frombuffer("".join(pieces).encode("utf-32-le"), np.uint32), self.symbols.shape[1] - 1)
        ids = self.symbols[0, letters]
        last = np.cumsum(sizes) - 1
        ids[last] = self.symbols[1, letters[last]]
        owner, ids = owner[ids >= 0], ids[ids >= 0]
        rank, changed = np.full(len(ids), NEVER), np.arange(len(ids))
        done = []
        while len(ids):
            # Only pairs with a token that has just been merged have a new rank.
            after = np.minimum(changed + 1, len(ids) - 1)
            rank[changed] = np.where((owner[changed] == owner[after]) & (after > changed), self.pair_rank(ids[changed], ids[after]), NEVER)
            starts = np.flatnonzero(np.diff(owner, prepend=-1))
            best = np.repeat(np.minimum.reduceat(rank, starts), np.diff(starts, append=len(ids)))
            done.append((ids[best == NEVER], owner[best == NEVER]))
            here = (rank == best) & (rank != NEVER)
            # In a run of one repeated token every other pair is merged, from the left.
            place = np.arange(len(ids))
            run = np.maximum.accumulate(np.where(here & ~np.append(False, here[:-1]), place, 0))
            here &= (place - run) % 2 == 0
            ids[here] = self.merged[rank[here]]
            on = (best != NEVER) & ~np.append(False, here[:-1])
            ids, owner, rank, here = ids[on], owner[on], rank[on], here[on]
            changed = np.flatnonzero(here | np.append(here[1:], False))
        return in_order(done)

    def encode_pieces(self, pieces: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """As :meth:`propose`, checked pair by pair, and merged where a guess fails."""
        ids, owner = self.propose(pieces)
        wrong = np.zeros(len(pieces), dtype=bool)
        wrong[owner[ids == NO_END]] = True
        inner = np.flatnonzero((owner[1:] == owner[:-1]) & ~wrong[owner[1:]])
        wrong[owner[inner[~self.compatible(ids[inner], ids[inner + 1])]]] = True
        places = np.flatnonzero(wrong)
        merged, of = self.merge([pieces[place] for place in places])
        return in_order([(ids[~wrong[owner]], owner[~wrong[owner]]), (merged, places[of])])

    def _learn(self, units: list[str]) -> None:
        """Encode pieces, and words with a space before them, not met before."""
        simple = [unit for unit in units if unit[0] != " "]
        spelled = BYTES[np.frombuffer(" ".join(simple).encode(), np.uint8)].tobytes().decode("utf-16-le").split(chr(BYTES[32])) if simple else []
        words = [unit[1:] for unit in units if unit[0] == " "]
        plain = [word for word in words if word.split() == [word] and not self.specials.search(word)]
        parts, owner = self._cut_words(plain)
        owner = list(owner)
        others = list(set(words).difference(plain))
        for number, word in enumerate(others, len(plain)):
            start = 0
            for special in [*self.specials.finditer(word), None]:
                pieces = self._cut_words([word[start : special and special.start()]])[0] + ([special] if special else [])
                parts += pieces
                owner += [number] * len(pieces)
                start = special.end() if special else start
        pieces = list({*spelled, *(part for part in parts if isinstance(part, str))})
        ids, of = self.encode_pieces(pieces)
        bounds = (np.searchsorted(of, np.arange(len(pieces) + 1)) * 4).tolist()
        data = ids.astype("<i4").tobytes()
        encoded = {piece: data[start:stop] for piece, start, stop in zip(pieces, bounds[:-1], bounds[1:])}
        self.known.update(zip(simple, map(encoded.__getitem__, spelled)))
        found = [encoded[part] if isinstance(part, str) else self.special[part[0]].to_bytes(4, "little") for part in parts]
        bounds = np.searchsorted(owner, np.arange(len(words) + 1)).tolist()
        for word, start, stop in zip(plain + others, bounds[:-1], bounds[1:]):
            self.known[" " + word] = b"".join(found[start:stop])

    def _cut_words(self, words: list[str]) -> tuple[list[str | re.Match], np.ndarray]:
        """Pieces of all words, and the word each belongs to; several words at once must hold no white space."""
        text = self.normalizer.normalize_str("\n".join(words))
        cut = self.pre_tokenizer.pre_tokenize_str(text) if text else []
        gaps = np.flatnonzero(np.frombuffer(text.encode("utf-32-le"), np.uint32) == 32) if len(words) > 1 else []
        return [piece for piece, _ in cut], np.searchsorted(gaps, [start for _, (start, _) in cut])

    def _kind(self, letter: str) -> tuple[int, str]:
        """Kind of a character and its lower case, by what the library makes of it."""
        if not self.by_kind or letter in " \n":
            return (SPACE if letter in " \n" else BOUND), letter
        lower = self.normalizer.normalize_str(letter)
        pieces = lambda text: len(self.pre_tokenizer.pre_tokenize_str(text))
        if not pieces(lower):
            return SPACE, letter
        # Marks, and vowels and finals of Korean syllables, may join the letter before them.
        if len(lower) != 1 or unicodedata.category(letter)[0] in "MC" or "\u1100" <= letter <= "\u11ff" or letter > "\uffff":
            return BOUND, letter
        return (DIGIT if pieces(lower * 2) == 2 else LETTER if pieces("a" + lower) == 1 else OTHER), lower

    def _cut(self, texts: list[str]) -> tuple[pa.Array, np.ndarray]:
        """Pieces of all texts, and where those of each text begin; words that kinds do not cut keep the space before them."""
        text = "\n".join(["", *texts, ""])
        codes = np.frombuffer(text.encode("utf-32-le"), np.uint32)
        kinds = self.kinds[codes]
        if len(unseen := np.unique(codes[kinds == UNSEEN])):
            self.kinds[unseen], lower = zip(*map(self._kind, map(chr, unseen)))
            self.lower[unseen] = list(map(ord, lower))
            kinds = self.kinds[codes]
        lower = self.lower[codes]
        quotes = np.flatnonzero(lower == ord("'"))
        quotes = quotes[(kinds[quotes - 1] != OTHER) & np.isin(lower[quotes + 1], list(map(ord, "strvmld")))]
        # Words that hold such a character, a contraction or a special token are taken whole.
        bound = np.concatenate([np.flatnonzero(kinds == BOUND), quotes, [special.start() for special in self.specials.finditer(text)]]).astype(np.int64)
        gaps = np.flatnonzero(kinds == SPACE)
        word = np.unique(np.searchsorted(gaps, bound))
        whole = np.zeros(len(codes), dtype=np.int8)
        whole[gaps[word - 1]] += 1
        whole[gaps[word]] -= 1
        whole = np.cumsum(whole, dtype=np.int8).view(bool)
        lower[whole], kinds[whole] = codes[whole], BOUND
        lower[gaps[word - 1]] = ord(" ")
        begins = kinds == DIGIT
        begins[1:] |= kinds[1:] != kinds[:-1]
        begins[gaps[word - 1]] = True
        inside = kinds != SPACE
        begins &= inside
        data = np.frombuffer(lower[inside].tobytes().decode("utf-32-le").encode(), np.uint8)
        offsets = np.append(np.flatnonzero(data & 0xC0 != 0x80)[begins[inside]], len(data))
        pieces = pa.Array.from_buffers(pa.large_string(), len(offsets) - 1, [None, pa.py_buffer(offsets), pa.py_buffer(data)])
        # A word taken whole begins at the line feed before it, which may be the one between two texts.
        return pieces, np.searchsorted(np.flatnonzero(begins), np.cumsum([0, *(len(text) + 1 for text in texts)]))

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Token ids of each text; null texts count as empty."""
        cut, bounds = self._cut([text or "" for text in texts.to_pylist()])
        cut = cut.dictionary_encode()
        units = cut.dictionary.to_numpy(zero_copy_only=False).tolist()
        if new := set(units).difference(self.known):
            # Pieces of the last generation that are still in use move on to this one.
            self.known.update((unit, self.older[unit]) for unit in new.intersection(self.older))
            self._learn(list(new.difference(self.older)))
        found = list(map(self.known.__getitem__, units))
        if len(self.known) > REMEMBERED:
            self.known, self.older = {}, self.known
        offsets = np.cumsum([0, *map(len, found)]) // 4
        of_unit = pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(np.frombuffer(b"".join(found), "<i4")))
        ids = of_unit.take(cut.indices)
        return pa.ListArray.from_arrays(ids.offsets.take(pa.array(bounds)), ids.values)

    def decode(self, ids: pa.ListArray) -> pa.Array:
        """Text of each list of ids: its tokens joined by single spaces, as the file declares no decoder."""
        return pc.binary_join(pa.ListArray.from_arrays(ids.offsets, self.token_texts.take(ids.values)), " ")


@cache
def load_codec(path: str) -> SubwordCodec:
    """Read a tokenizer once for all tasks of a process."""
    return SubwordCodec(path)


def slices(batch: pa.RecordBatch, column: int) -> Iterator[pa.RecordBatch]:
    """The batch in runs of rows whose texts have about ``SLICE_BYTES`` together."""
    ends = np.cumsum(pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False), dtype=np.int64)
    first = 0
    while first < len(ends):
        last = max(first + 1, int(np.searchsorted(ends, (ends[first - 1] if first else 0) + SLICE_BYTES, side="right")))
        yield batch.slice(first, last - first)
        first = last


def encode_documents(docs: DataFrame, tokenizer: str | None = None) -> DataFrame:
    """Token ids of every whole text, and the text decoded from them again.

    Takes ``doc_id`` and ``text``; returns one row per input row with ``doc_id``,
    ``ids`` and ``decoded``. Strings of special tokens inside a text become those
    tokens; none are added. Null and empty texts have no ids and decode to an
    empty text. Other columns are ignored. ``tokenizer`` is a BPE file of the
    tokenizers library and defaults to ``word_bpe_49k.json`` in the folder ``TOKENIZER_DIR``.
    """
    path = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = load_codec(path)
        for batch in batches:
            for part in slices(batch, 1):
                ids = codec.encode(part.column(1))
                yield pa.RecordBatch.from_arrays([part.column(0), ids, codec.decode(ids)], ["doc_id", "ids", "decoded"])

    rows = docs.select("doc_id", "text")
    return rows.mapInArrow(encode, f"doc_id {rows.schema['doc_id'].dataType.simpleString()}, ids array<int>, decoded string")
