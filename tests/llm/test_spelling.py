"""Spelling variants against a plain comparison of all pairs of words."""

import random
import re
from collections import Counter

import pytest

from logaudit.llm import spelling


def near(a, b):
    short, long = sorted((a, b), key=len)
    if len(short) == len(long):
        return sum(x != y for x, y in zip(a, b)) == 1
    return any(long[:i] + long[i + 1 :] == short for i in range(len(long)))


def plain_variants(texts):
    runs = (run for text in texts for run in re.findall("[A-Za-zÀ-ÿ]+", text or ""))
    counts = Counter("".join(c.lower() if c < "\x80" else c for c in run) for run in runs)
    counts = {word: n for word, n in counts.items() if len(word) >= 6 and n >= 5}
    neighbours = {word: [other for other in counts if near(word, other)] for word in counts}
    forms = {word: min(others, key=lambda w: (-counts[w], w), default=None) for word, others in neighbours.items()}
    forms = {word: form if form and counts[form] >= 5 * n else None for (word, form), n in zip(forms.items(), counts.values())}

    def root(word):
        return root(forms[word]) if forms[word] else word

    return {word: (forms[word], root(word), n, len(neighbours[word]), counts.get(forms[word])) for word, n in counts.items()}


@pytest.fixture(scope="module")
def texts():
    """Made-up words of few letters, some with one changed, in texts with odd edges."""
    rng = random.Random(4)
    words = ["".join(rng.choice("aeÀé") for _ in range(rng.choice([6, 7, 8, 13]))) for _ in range(150)]
    words += [word[:i] + "é" + word[i + rng.randrange(2) :] for word in words for i in [rng.randrange(len(word))]]
    words += ["colour", "color" + "s", "colours", "x" * 3000, "x" * 2999]
    found = [" ".join([word.upper() if word.isascii() else word] * rng.choice([4, 5, 26, 130])) for word in words]
    chain = ["wonder " * 200, "wondér " * 30, "wonndér " * 5]
    return [None, "", "...", "colour", "colour", *["colours "] * 200, *chain, *found]


@pytest.mark.parametrize("part", [spelling.PART, 20])
def test_equals_plain_comparison(spark, texts, part, monkeypatch):
    monkeypatch.setattr(spelling, "PART", part)
    rows = spark.createDataFrame([(text, 1) for text in texts], "text string, n int")
    expected = plain_variants(texts)
    assert {row.word: tuple(row)[1:] for row in spelling.spelling_variants(rows).collect()} == expected
    assert any(form != root for form, root, *_ in expected.values() if form)


def test_no_texts(spark):
    assert spelling.spelling_variants(spark.createDataFrame([], "text string")).count() == 0
