"""Encoding and decoding against the tokenizers library."""

import json
import os
import random

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from logaudit.llm import subwords
from logaudit.sources.tables import read_table
from tests.conftest import tables

PATH = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(PATH)


def expected(library, texts):
    encoded = library.encode_batch([text or "" for text in texts], add_special_tokens=False)
    return [one.ids for one in encoded], [library.decode(one.ids, skip_special_tokens=False) for one in encoded]


def test_made_up_texts(library):
    rng = random.Random(5)
    any_letter = lambda: chr(rng.choice([rng.randrange(0x250), rng.randrange(0x300, 0xD7FF), rng.randrange(0xE000, 0x1FFFF)]))
    texts = [None, "", " ", "\n", "a<|endoftext|>b <|startoftext|>", "'S it's WE'LL", "\x85 x\xa0y\x85z\x1cq", "ΣΑΣ İ é", "a" * 5001, "ab" * 3000, "12345 ½ !!!???..."]
    texts += ["".join(rng.choice("abcdethinsoré '!1\n") for _ in range(400)) for _ in range(100)]
    texts += ["".join(any_letter() for _ in range(200)) for _ in range(500)]
    codec = subwords.SubwordCodec(PATH)
    ids = codec.encode(pa.array(texts))
    assert (ids.to_pylist(), codec.decode(ids).to_pylist()) == expected(library, texts)


def test_words_that_kinds_of_characters_do_not_cut(library, tmp_path):
    rng = random.Random(7)
    # Made-up words with contractions, marks, half syllables, controls and special tokens.
    parts = ["'s", "'S", "'t", "'re", "'", "-", "a", "B", "12", "½", "É", "e\u0301", "h\u0331", "H\u0331", "\u1112\u1161\u11ab", "İ", "\u212a", "😀", "\u200d", "\x1c", "\x85", "\t", " ", "\n", "<|endoftext|>", "<|ENDOFTEXT|>", "<|"]
    texts = ["".join(rng.choice(parts) for _ in range(rng.randrange(20))) for _ in range(2000)]
    assert subwords.SubwordCodec(PATH).encode(pa.array(texts)).to_pylist() == expected(library, texts)[0]
    with open(PATH, encoding="utf-8") as file:
        declared = json.load(file)
    declared["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"] = r"[\p{L}\p{N}]+|[^\s\p{L}\p{N}]"
    other = tmp_path / "other.json"
    other.write_text(json.dumps(declared), encoding="utf-8")
    found = subwords.SubwordCodec(str(other)).encode(pa.array(texts)).to_pylist()
    assert found == expected(Tokenizer.from_file(str(other)), texts)[0]


def test_a_piece_is_encoded_once_for_all_words(monkeypatch):
    codec, encoded = subwords.SubwordCodec(PATH), []
    encode_pieces = codec.encode_pieces
    monkeypatch.setattr(codec, "encode_pieces", lambda pieces: encoded.extend(pieces) or encode_pieces(pieces))
    for text in ["harbour lantern", "Harbour, LANTERN.", "(harbour) lantern; harbour-lantern", "lantern, (harbour."]:
        codec.encode(pa.array([text]))
    assert sorted(encoded) == sorted(["harbour", "lantern", ",", ".", "(", ")", ";", "-"])


def test_pairs_are_compatible_exactly_if_merging_keeps_them():
    codec = subwords.SubwordCodec(PATH)
    rng = random.Random(6)
    pieces = ["".join(rng.choice("thinaesr") for _ in range(9)) for _ in range(2000)]
    of_all = lambda found: [found[0][found[1] == number].tolist() for number in range(len(pieces))]
    guesses, merged = of_all(codec.propose(pieces)), of_all(codec.merge(pieces))
    ended = [(guess, right) for guess, right in zip(guesses, merged) if subwords.NO_END not in guess]
    kept = [codec.compatible(np.array(guess[:-1]), np.array(guess[1:])).all() for guess, _ in ended]
    assert kept == [guess == right for guess, right in ended]
    assert 0 < sum(kept) < len(kept)


def test_documents(spark, library):
    docs = read_table(spark, tables("odd"), "documents").withColumnRenamed("lang", "ids")
    docs = docs.union(docs.limit(1))
    found = subwords.encode_documents(docs).collect()
    texts = {row.doc_id: row.text for row in docs.collect()}
    ids, decoded = expected(library, [texts[row.doc_id] for row in found])
    assert len(found) == docs.count() and [(row.ids, row.decoded) for row in found] == list(zip(ids, decoded))
    assert subwords.encode_documents(docs.limit(0)).count() == 0
