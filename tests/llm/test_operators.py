"""Each operator against a plain reading of its rules, on small made-up rows with odd cases."""

import hashlib
import os
import random
from collections import Counter
from types import SimpleNamespace

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from logaudit.llm import attention, chat, decontaminate, exact_dedup, language, mixing, passages, similar, toxicity, warc
from logaudit.llm.blocks import pack_codes
from logaudit.llm.words import cut_words

DOCS = "doc_id long, text string, lang string, source string, digest string, part int"


@pytest.fixture(scope="module")
def texts():
    """Invented texts: copies, near copies, a passage in many texts, long, short, empty and null ones."""
    rng = random.Random(3)
    word = lambda: "".join(rng.choice("abcdeé") for _ in range(rng.randint(1, 5)))
    words = lambda n: [word() for _ in range(n)]
    shared, base = words(60), words(200)
    found = [None, "", " \n\t", "Aa", "a a", "aA  ", "x y z", "same " * 90]
    found += [" ".join(words(30) + shared + words(30)) for _ in range(4)]
    found += [" ".join(base[:k] + words(1) + base[k + 1 :]) for k in range(0, 200, 40)] + [" ".join(base), "  ".join(base).upper()]
    return [(i, text) for i, text in enumerate(found + [" ".join(words(3000))])]


@pytest.fixture(scope="module")
def docs(spark, texts):
    return spark.createDataFrame([(i, text, "xx", None if i % 3 else "s", "d", 1) for i, text in texts], DOCS)


def rows(frame):
    return {row[0]: tuple(row[1:]) for row in frame.collect()}


def test_exact_copies(docs, texts):
    groups = {}
    for i, text in texts:
        groups.setdefault("".join((text or "").split()), []).append((-len(text or ""), i))
    for i, (keep_id, size, kept, digest) in rows(exact_dedup.exact_copies(docs)).items():
        content = "".join((texts[i][1] or "").split())
        assert (keep_id, size, kept) == (min(groups[content])[1], len(groups[content]), min(groups[content])[1] == i)
        assert digest == hashlib.sha256(content.encode()).hexdigest()
    assert exact_dedup.drop_exact_copies(docs.union(docs)).count() == len(groups)


def test_equal_digests_of_different_contents_merge_nothing(docs, monkeypatch):
    expected = {i: row[:3] for i, row in rows(exact_dedup.exact_copies(docs)).items()}
    monkeypatch.setattr(exact_dedup, "digest", lambda body: F.substring(F.sha2(body, 256), 1, 1))
    assert {i: row[:3] for i, row in rows(exact_dedup.exact_copies(docs)).items()} == expected


def test_similar_documents(docs, texts):
    sets = {}
    for i, text in texts:
        words = (text or "").encode().lower().split()
        sets[i] = {tuple(words[k : k + 5]) for k in range(max(1, len(words) - 4))} if words else set()
    least = {i: i for i in sets}
    for _ in sets:
        for a in sets:
            for b in sets:
                if sets[a] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]):
                    least[a] = least[b] = min(least[a], least[b])
    assert rows(similar.similar_documents(docs)) == {i: (len(sets[i]), least[i]) for i in sets}


def test_large_clusters_are_multiplied_in_blocks(docs, monkeypatch):
    expected = rows(similar.similar_documents(docs))
    monkeypatch.setattr(similar, "BLOCK_ROWS", 2)
    assert rows(similar.similar_documents(docs)) == expected


def test_chains_of_shared_phrases_cost_no_more_than_their_links(spark, monkeypatch):
    """Each made-up text shares its first half with one text and its second half with another."""
    phrases = [" ".join(f"w{k}x{i}" for i in range(100)) for k in range(61)]
    chain = spark.createDataFrame([(k, f"{phrases[k]} {phrases[k + 1]}") for k in range(60)], "doc_id long, text string")
    blocks, multiplied = similar._dealt, []
    monkeypatch.setattr(similar, "BLOCK_ROWS", 4)
    monkeypatch.setattr(similar, "_dealt", lambda *tables: multiplied.append(blocks(*tables)) or multiplied[0])
    assert rows(similar.similar_documents(chain)) == {k: (196, k) for k in range(60)}
    assert 60 <= multiplied[0].count() <= 120
    assert max(row["count"] for row in multiplied[0].groupBy("component", "shingle", "x", "y").count().collect()) <= 4


def test_repeated_passages(docs, texts):
    cut = {i: (text or "").encode().split() for i, text in texts}
    starts = Counter(tuple(words[k : k + 35]) for words in cut.values() for k in range(len(words) - 34))
    found = rows(passages.remove_repeated_passages(docs).select("doc_id", "n_words", "n_removed", "kept_sha256"))
    for i, words in cut.items():
        gone = {k + j for k in range(len(words) - 34) if starts[tuple(words[k : k + 35])] > 1 for j in range(35)}
        kept = b" ".join(word for k, word in enumerate(words) if k not in gone)
        assert found[i] == (len(words), len(gone), hashlib.sha256(kept).hexdigest())


def regular_words(letters="ab"):
    """Two made-up words of 1,024 letters with the same letters in a regular, but opposite order."""
    turns = [bin(i).count("1") % 2 for i in range(1024)]
    return ["".join(letters[turn ^ other] for turn in turns) for other in (0, 1)]


def test_regular_long_words_are_told_apart(spark):
    one, other = regular_words()
    words = next(cut_words(pa.array([f"{one} {other} {one} {one}x {one[:8]} {one[:9]} a"])))
    assert len(set(words.hashes)) == 6 and words.hashes[0] == words.hashes[2]
    rest = " ".join(f"w{i}" for i in range(34))
    docs = spark.createDataFrame([(1, one), (2, other), (3, f"{one} {rest}"), (4, f"{other} {rest}")], "doc_id long, text string")
    assert {i: row[1] for i, row in rows(similar.similar_documents(docs.filter("doc_id < 3"))).items()} == {1: 1, 2: 2}
    assert {row.n_removed for row in passages.remove_repeated_passages(docs).collect()} == {0}
    # Document 3 is held out here, and its word was never seen.
    scored = attention.text_scores(docs.filter("doc_id = 1").union(spark.createDataFrame([(3, other)], docs.schema))).collect()
    assert {row.doc_id: (row.held_out, row.n_known) for row in scored} == {1: (False, 2), 3: (True, 1)}


def test_phrases_whose_codes_differ_in_few_bits_stay_apart():
    codes = np.array([5, 5 + (12 << 48), 5 + (1 << 63)], dtype=np.uint64)  # made up; the first two go to one of 12 partitions
    sent = [passages._row(0, chunk, np.array([0]), pack_codes(codes[[chunk]])) for chunk in range(len(codes))]
    assert list(passages._look_up(iter(sent))) == []
    assert len(list(passages._look_up(iter([*sent, sent[0]])))) == 2


def test_benchmark_leaks(spark):
    item = [f"w{k}" for k in range(30)]
    changed = [word if k % 7 else "other" for k, word in enumerate(item)]
    docs = spark.createDataFrame([(1, "a b " + " ".join(changed).upper()), (2, "c " * 50), (3, None), (None, " ".join(item))], "doc_id long, text string")
    items = spark.createDataFrame([(7, ", ".join(item)), (8, None), (9, "c c")], "item_id long, text string")
    assert [tuple(row) for row in decontaminate.benchmark_leaks(docs, items).collect()] == [(1, 7, 2, 25, 30)]
    clean = docs.union(spark.createDataFrame([(None, "d " * 50)], docs.schema))
    assert sorted(str(row.doc_id) for row in decontaminate.drop_leaked(clean, items).collect()) == ["2", "3", "None"]


def test_leaks_with_one_unchanged_span_are_found_at_any_position(spark):
    item = [f"w{k}" for k in range(15)]
    changed = [word if k in (0, 1, 2, 4, 6, 7, 10, 13) else "other" for k, word in enumerate(item)]
    docs = spark.createDataFrame([(i, "a " * i + " ".join(changed)) for i in range(4)], "doc_id long, text string")
    items = spark.createDataFrame([(7, " ".join(item))], "item_id long, text string")
    assert rows(decontaminate.benchmark_leaks(docs, items)) == {i: (7, i, 8, 15) for i in range(4)}


def test_leaks_search_equal_items_once_and_large_benchmarks_in_parts(spark, monkeypatch):
    kept = {}

    def keep(frame, name):
        table = kept_table(frame, name)
        kept.setdefault(name, []).append(table.count())
        return table

    kept_table = decontaminate.keep
    monkeypatch.setattr(decontaminate, "keep", keep)
    item = lambda i: " ".join(f"w{i}x{k}" for k in range(12))
    docs = spark.createDataFrame([(i, f"a {item(i)} b") for i in range(8)] + [(8, item(0)[item(0).index(" ") :])], "doc_id long, text string")
    items = spark.createDataFrame([(i, item(i % 4)) for i in range(40)], "item_id long, text string")
    expected = {(i, j, 1, 12, 12) for i in range(4) for j in range(i, 40, 4)} | {(8, j, -1, 11, 12) for j in range(0, 40, 4)}
    for at_once, passes in ((1_000_000, 1), (20, 3)):
        kept.clear()
        monkeypatch.setattr(decontaminate, "BROADCAST_SEEDS", at_once)
        assert {tuple(row) for row in decontaminate.benchmark_leaks(docs, items).collect()} == expected
        assert kept["benchmark-seeds"] == [4 * 5 * 3]
        assert len(kept["benchmark-hits"]) == passes and sum(kept["benchmark-hits"]) == 5


def test_mix_meets_targets(spark):
    data = [(i, f"s{i % 4}" if i % 4 else None, "w " * (1 + i * 37 % 400)) for i in range(400)] + [(400, "s1", None)]
    mixed = mixing.mix(spark.createDataFrame(data, "doc_id long, source string, text string")).collect()
    for source in {row.source for row in mixed}:
        own = [row for row in mixed if row.source == source]
        assert abs(sum(row.taken for row in own) - own[0].target) <= 1
        assert all(0 <= row.taken <= 2 * row.size for row in own)
    assert sum({row.source: row.target for row in mixed}.values()) == pytest.approx(1.5 * sum(row.size for row in mixed))


def test_chat_keeps_maximal_conversations(spark):
    turns = [(1, 0, "user", "hi"), (2, 0, "user", "hi"), (2, 1, "assistant", "<|im_end|>"), (3, 0, "user", "hi"), (3, 1, "assistant", "<|im_end|>"), (4, 0, None, None), (None, 0, "user", "x")]
    found = rows(chat.chat_transcripts(spark.createDataFrame(turns + turns[:2], "conv_id long, turn int, role string, text string")))
    assert found == {
        2: (2, "<|im_start|>user\nhi<|im_end|>\n<|im_start|>assistant\n< |im_end|><|im_end|>\n"),
        4: (1, "<|im_start|>unknown\n<|im_end|>\n"),
    }


def test_archives_round_trip(spark, monkeypatch):
    monkeypatch.setattr(warc, "CHUNK_BYTES", 64)
    html = [None, "", "é" * 200, "é" * 200, "short", "short", "WARC/1.1\r\n\r\n" * 50]
    pages = spark.createDataFrame([(i, "http://x/ y" if i else None, text) for i, text in enumerate(html)], "page_id long, url string, html string")
    for i, (size, digest, kind, refers_to) in rows(warc.archived_pages(pages)).items():
        payload = (html[i] or "").encode()
        assert (size, digest) == (len(payload), hashlib.sha256(payload).hexdigest())
        assert (kind, refers_to) == (("revisit", 2) if i == 3 else ("response", None))


def test_languages_and_toxicity_on_held_out_texts(spark):
    rng = random.Random(5)
    parts = {"aa": ["ka", "ko", "ru", "ti"], "bb": ["schl", "ein", "ung", "pf"]}
    make = lambda lang: " ".join("".join(rng.choice(parts[lang]) for _ in range(3)) for _ in range(60))
    data = [(i, make(lang) + (" vilegrub" * 3 if i % 3 == 0 else ""), lang) for i, lang in enumerate(["aa", "bb"] * 300)]
    docs = spark.createDataFrame(data + [(900, None, "aa"), (901, "12 34", None)], "doc_id long, text string, lang string")
    found = rows(language.predict_languages(docs))
    assert found[900][1] == found[901][1] == "und"
    assert all(found[i][1] == lang for i, _, lang in data)
    labels = spark.createDataFrame([(i, int(i % 3 == 0)) for i, _, _ in data], "doc_id long, toxic int")
    scored = rows(toxicity.toxicity_scores(docs, labels))
    assert len(scored) == len(data) + 2 and all(0 <= score <= 1 for _, score, _ in scored.values())
    held = [i for i, _, _ in data if scored[i][0]]
    assert sum(scored[i][2] == int(i % 3 == 0) for i in held) >= 0.95 * len(held)


def test_sampled_ordinary_labels_set_the_same_cut():
    values, labels = np.repeat([5.0, 3.0, 2.0, 0.0], [4, 40, 10, 400]), np.repeat([1, 0, 1, 0], [4, 40, 10, 400])
    sample = np.flatnonzero((labels == 1) | (np.arange(len(labels)) % 10 == 4))
    slope, intercept = toxicity._fit_scale(values, labels, np.ones(len(labels)))
    assert toxicity._fit_scale(values[sample], labels[sample], np.where(labels[sample], 1.0, 10.0)) == pytest.approx((slope, intercept))


def test_empty_tables(spark, docs):
    none = docs.limit(0)
    labels = spark.createDataFrame([], "doc_id long, toxic int")
    items = spark.createDataFrame([], "item_id long, text string")
    for result in (
        exact_dedup.exact_copies(none),
        similar.similar_documents(none),
        passages.remove_repeated_passages(none),
        mixing.mix(none),
        language.predict_languages(none),
        toxicity.toxicity_scores(none, labels),
        decontaminate.benchmark_leaks(none, items),
        chat.chat_transcripts(spark.createDataFrame([], "conv_id long, turn int, role string, text string")),
        warc.archived_pages(spark.createDataFrame([], "page_id long, url string, html string")),
    ):
        assert result.count() == 0


def test_text_scores(docs, texts):
    words = {i: (text or "").encode().lower().split() + ["end"] for i, text in texts}
    scored = rows(attention.text_scores(docs))
    counts = Counter(word for i, own in words.items() if not scored[i][0] for word in own)
    total, kinds = sum(counts.values()), len(counts)
    for i, (_, n_tokens, n_known, train_tokens, base, score) in scored.items():
        assert (n_tokens, n_known, train_tokens) == (len(words[i]), sum(word in counts for word in words[i]), total)
        assert base == pytest.approx(sum(np.log10((counts[word] + 0.5) / (total + 0.5 * (kinds + 1))) for word in words[i]))
        assert score < 0
    assert scored[0][-1] == scored[1][-1] == scored[2][-1]  # null, empty and blank texts


def test_text_scores_do_not_depend_on_which_counts_tasks_hold(docs, monkeypatch):
    expected = rows(attention.text_scores(docs))
    monkeypatch.setattr(attention, "COMMON_WORDS", 3)
    found = rows(attention.text_scores(docs))
    assert all(found[i] == pytest.approx(row) for i, row in expected.items()) and len(found) == len(expected)


def test_counts_of_encoded_texts_are_added_up_in_few_rows(spark):
    ids = np.arange(1000, 1000 + 3 * attention.PARTS, dtype="<u2")
    texts = spark.createDataFrame([(bytearray(ids.tobytes()),)] * 5, "ids binary").repartition(3)
    total = attention._add_up(lambda ids, sizes: [(ids[: sizes[0]], 2 * len(sizes))], 2001, texts)
    assert np.array_equal(np.flatnonzero(total), ids) and set(total[ids]) == {10}


def test_each_different_word_is_encoded_once():
    subwords, encoded = attention.Subwords(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")), []
    library = subwords.encoding

    class Watched:
        """Notes what is handed to the tokenizer."""

        def __getattr__(self, name):
            return lambda text: encoded.append(text) or getattr(library, name)(text)

    subwords.encoding = Watched()
    ids, sizes = subwords.of(next(cut_words(pa.array(["one two " * 50, "two", None]), lower=True)))
    assert "".join(encoded).split() == ["one", "two"]
    assert library.decode(ids.tolist()) == " one two" * 50 + "\n two\n\n" and sizes.sum() == len(ids)


def test_text_scores_of_an_empty_table(docs):
    assert attention.text_scores(docs.limit(0)).collect() == []


def test_vocabulary_and_attention_learn_from_every_text(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    # Made-up texts of 2.4 MB in all; only one of them holds the last word.
    texts = [" ".join(f"w{(i * k) % 997}" for k in range(1, 2001)) for i in range(250)] + ["zebra"]
    docs = spark.createDataFrame(list(enumerate(texts)), "row long, text string").selectExpr("row", "row AS doc_id", "false AS held_out", "text")
    encoded = docs.mapInArrow(attention._encode(path), "row long, doc_id long, held_out boolean, ids binary").cache()
    parts = [attention.load_subwords(path).of(words) for words in cut_words(pa.array(texts), lower=True)]
    windows = np.concatenate([attention.cut_windows(*part)[0] for part in parts])
    here, there = attention.choose_vocabulary(windows), attention.choose_vocabulary(encoded, attention._total)
    assert all(np.array_equal(getattr(here, name), getattr(there, name)) for name in ("kinds", "groups", "rows"))

    class Counting:
        """Stands in for the model: its weights count what it was trained on."""

        def start(self, weights):
            self.weights = {name: value.copy() for name, value in weights.items()}

        def train(self, windows, rate):
            self.weights["seen"] += np.bincount(windows[:, attention.STEP + 1 :].ravel(), minlength=attention.IDS)

    model = Counting()
    model.start({"seen": np.zeros(attention.IDS, np.float32)})
    attention.train_on_all(model, SimpleNamespace(value=model), encoded, subwords=1)
    assert np.array_equal(model.weights["seen"], attention.count_ids(windows))


def test_chances_of_all_next_subwords_add_up_to_one():
    rng = np.random.default_rng(5)
    ids = np.append(rng.integers(1000, 4000, 5000), 198)
    sizes = np.array([len(ids)])
    windows = attention.cut_windows(ids, sizes)[0]
    vocabulary = attention.choose_vocabulary(windows)
    counts = attention.follower_counts(vocabulary, ids, sizes)
    lengths = {attention.SUBWORDS: attention.IDS, attention.PAIRS: attention.KINDS**2, attention.TRIPLES: attention.CONTEXTS * attention.KINDS}
    model = attention.AttentionModel(vocabulary, *(np.bincount(counts[what][0], counts[what][1], length).astype(np.int64) for what, length in lengths.items()))
    model.train(windows)
    end = np.array([198])
    for start in ids[:40], ids[:3]:
        after = np.concatenate([np.concatenate([start, [last]]) for last in range(attention.IDS)])
        logs = model.score(np.append(after, end), np.append(np.full(attention.IDS, len(start) + 1), 1))[:-1]
        assert (10 ** logs[len(start) :: len(start) + 1]).sum() == pytest.approx(1, abs=1e-3)


def test_subwords_of_long_and_odd_texts():
    subwords = attention.Subwords(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))
    texts = [None, "", " a\t\nB ", "x" * 5000, "é\u00a0ñ  c"]  # made up for the test
    ids, sizes = subwords.of(next(cut_words(pa.array(texts), lower=True)))
    cut = [subwords.encoding.decode(part.tolist()) for part in np.split(ids, np.cumsum(sizes)[:-1])]
    assert cut == ["\n", "\n", " a b\n", " " + "x" * 5000 + "\n", " é\u00a0ñ c\n"]
