"""Classifier, language model, token files and pieces: held-out accuracy,
plain Python versions and exact round trips. All texts are made up."""

import math
import os
import random
import re
import zlib
from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from crowdlens.llm import count_filter, piece_lattice, quality, token_files
from crowdlens.llm.wavelet import WaveletMatrix

ODD = [None, "", " ", "a  b   c", "line\n\n  next", "é ü 漢字 🙂", "▁ under", "x" * 3000, "tab\tnew\r\n", "a  b   c", "<|endoftext|> </s>"]


def crc(doc_id, n):
    return zlib.crc32(str(doc_id).encode()) % n


def prose(rng, n=60):
    return " ".join(rng.choice(["river", "stone", "light", "walks", "under", "the", "a", "quiet"]) for _ in range(n)) + "."


def test_classifier_tells_held_out_documents(spark):
    rng = random.Random(2)
    good = [prose(rng) for _ in range(150)]
    bad = [t[:100] + "\n" + "!! ".join(t.upper().split()) for t in (prose(rng) for _ in range(150))]
    rows = [(i, t, 1 if i % 2 else 0) for i, t in enumerate(t for pair in zip(bad, good) for t in pair)]
    docs = spark.createDataFrame([(i, t, 5) for i, t, _ in rows] + [(1000 + i, t, 5) for i, t in enumerate(ODD)],
                                 "doc_id bigint, text string, score int")
    labels = spark.createDataFrame([(i, q) for i, _, q in rows] + [(None, 1), (5, None)], "doc_id bigint, quality int")
    got = {r.doc_id: r for r in quality.score(docs, quality.train(docs, labels)).collect()}
    assert len(got) == len(rows) + len(ODD) and all(0 <= r.score <= 1 for r in got.values())
    assert all(r.held_out == (crc(i, 4) == 2) and r.predicted == (r.score >= 0.7) for i, r in got.items())
    unseen = [(got[i].predicted, q) for i, _, q in rows if got[i].held_out]
    assert len(unseen) > 40 and sum(p == q for p, q in unseen) >= 0.95 * len(unseen)
    kept = quality.keep_good(docs, labels)
    assert kept.columns == docs.columns and {r.doc_id for r in kept.collect()} == {i for i, r in got.items() if r.predicted}
    alone = quality.score(docs, quality.train(docs, labels.limit(0))).select("score").distinct().collect()
    assert [round(r.score, 6) for r in alone] == [0.5]


def test_passages_keep_their_size_at_every_length():
    rng = random.Random(1)
    long = prose(rng, 60_000)
    x, counts = quality.encode_passages(pa.array([long, "short", long[:1000]]))
    assert counts.tolist() == [-(-len(long) // 1000), 1, 1]
    assert np.allclose(x[0, :-3], x[-1, :-3], atol=0.05)


def test_gradient_step_lowers_the_loss():
    rng = np.random.default_rng(0)
    counts = rng.integers(1, 5, 200)
    x = rng.random((counts.sum(), quality.FEATURES)).astype(np.float32)
    labels = (np.add.reduceat(x[:, 3], np.concatenate([[0], np.cumsum(counts)[:-1]])) / counts > 0.5).astype(float)
    scores = quality.score_documents(quality.fit(x, counts, labels), x, counts)
    assert ((scores > 0.5) == labels).mean() > 0.9


def test_unigram_scores_are_exact(spark):
    rng = random.Random(4)
    texts = ODD + [prose(rng, rng.randrange(40)) + f" only{i}" for i in range(80)] + [prose(rng, 3000)]
    df = spark.createDataFrame([(i, t, 1) for i, t in enumerate(texts)], "doc_id bigint, text string, n int").repartition(3)
    tokens = [re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or "")) + [None] for t in texts]
    counts = Counter(w for i, words in enumerate(tokens) if crc(i, 10) for w in words)
    total, distinct = sum(counts.values()), len(counts)
    for r in count_filter.score_texts(df).collect():
        words = tokens[r.doc_id]
        assert (r.held_out, r.n_tokens, r.train_tokens) == (crc(r.doc_id, 10) == 0, len(words), total)
        assert r.n_known == sum(w in counts for w in words)
        base = sum(math.log10((counts[w] + 0.1) / (total + 0.1 * (distinct + 1))) for w in words)
        assert r.base_score == pytest.approx(base, abs=1e-6) and r.score < 0
    assert count_filter.score_texts(df.limit(0)).count() == 0


def test_filter_never_counts_too_low():
    keys = np.random.default_rng(1).integers(1, 1 << 62, 60_000, dtype=np.uint64)
    true = np.concatenate([np.full(30_000, 1), np.arange(30_000) + 1])
    bits = count_filter.build_filter(keys, true, 3)
    found = count_filter.filter_counts(bits, keys, 3)
    assert (found >= true * (1 - 2 ** -5)).all()
    assert (found[true < 32] == true[true < 32]).mean() > 0.97
    assert found.sum() == pytest.approx(true.sum(), rel=0.01)
    assert count_filter.filter_counts(bits, keys + np.uint64(1), 3).sum() <= 3


def test_probabilities_after_any_word_add_up_to_one():
    """Over 200,000 words and a million pairs, after rare, frequent and unseen words."""
    rng = np.random.default_rng(8)
    size, contexts = 200_000, [1, 2, 7, 60, 4000, 300_000, 0]
    vocabulary = rng.integers(1, 1 << 62, size, dtype=np.uint64)
    keys, counts = [rng.integers(1, 1 << 62, 1_000_000, dtype=np.uint64)], [np.minimum(rng.zipf(1.8, 1_000_000), 10_000)]
    for word, times in enumerate(contexts):
        after, n = np.unique(np.minimum(rng.zipf(1.3, times), size) - 1, return_counts=True)
        keys.append(count_filter._pairs(vocabulary[word:word + 1], vocabulary[after]))
        counts.append(n)
    entries = count_filter.known_entries(size)
    bits = count_filter.build_filter(np.concatenate(keys), np.concatenate(counts), entries)
    alone = np.full(size, 1 / size)
    for word, times in enumerate(contexts):
        pair = count_filter.filter_counts(bits, count_filter._pairs(vocabulary[word:word + 1], vocabulary), entries)
        assert count_filter.probability(pair, times, alone).sum() == pytest.approx(1, abs=0.01)


def test_pairs_of_rare_words_count_in_a_large_corpus(spark):
    """Words seen once among two million tokens still have their pairs."""
    learned, unseen = [i for i in range(40) if crc(i, 10)], [i for i in range(40, 90) if not crc(i, 10)]
    rows = [(i, "a " * 80_000) for i in learned[1:]] + [(learned[0], "heron cobalt lantern")]
    rows += [(unseen[0], "heron cobalt lantern"), (unseen[1], "lantern cobalt heron")]
    got = {r.doc_id: r for r in count_filter.score_texts(spark.createDataFrame(rows, "doc_id bigint, text string")).collect()}
    assert got[learned[0]].train_tokens > 1 << 21
    assert got[unseen[0]].base_score == pytest.approx(got[unseen[1]].base_score)
    assert got[unseen[0]].score > got[unseen[1]].score + 6


def test_filter_in_many_parts_holds_every_ngram(spark, monkeypatch):
    monkeypatch.setattr(count_filter, "PART_BYTES", 20_000)
    keys = np.random.default_rng(3).integers(-1 << 63, (1 << 63) - 1, 30_000)
    rows = spark.createDataFrame([(int(k), 1 + i % 5) for i, k in enumerate(keys)] * 2, "key bigint, n bigint")
    parts = count_filter._build_parts(count_filter._pack_rows(rows, 23), 23, 3)
    assert len(parts) > 3 and sum(len(p.value) for p in parts) == 23
    found = count_filter._look_up(parts, 23, 3, keys.view(np.uint64))
    true = 2 * (1 + np.arange(30_000) % 5)
    assert (found >= true).all() and (found == true).mean() > 0.95
    assert (count_filter._look_up(parts, 23, 3, keys.view(np.uint64) + np.uint64(1)) == 0).mean() > 0.999


@pytest.mark.parametrize("n", [0, 1, 511, 512, 2500])
def test_wavelet_matrix_answers_like_the_sequence(n):
    tokens = np.random.default_rng(n).integers(0, 37, n).astype(np.uint32)
    matrix = WaveletMatrix.from_bytes(WaveletMatrix.build(tokens, 6).to_bytes())
    assert (matrix.tokens() == tokens).all()
    assert all(matrix.token(i) == tokens[i] for i in range(0, n, 13))
    for token in range(0, 40, 3):
        places = np.flatnonzero(tokens == token)
        assert matrix.count(token) == len(places) and matrix.count(token, n // 2) == (places < n // 2).sum()
        assert [matrix.locate(token, k) for k in range(len(places) + 1)] == [*places, -1]


def test_token_files_return_what_the_tokenizer_gives(spark, tmp_path):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    tokenizer = Tokenizer.from_file(path)
    rng = random.Random(6)
    texts = ODD + [prose(rng, rng.randrange(30)) for _ in range(60)]
    df = spark.createDataFrame([(3 * i, t, 0) for i, t in enumerate(texts)], "doc_id bigint, text string, start int")
    token_files.write_token_files(df.repartition(5), str(tmp_path / "t"), path, shard_tokens=100)
    got = {r.doc_id: tuple(r)[1:] for r in token_files.read_token_files(spark, str(tmp_path / "t")).collect()}
    start = 0
    for i, text in enumerate(texts):
        ids = np.array(tokenizer.encode(text or "", add_special_tokens=False).ids + [2], "<u4")
        assert got[3 * i] == (start, len(ids), zlib.crc32(ids.tobytes()))
        start += len(ids)
    token_files.write_token_files(df.limit(0), str(tmp_path / "none"), path)
    assert token_files.read_token_files(spark, str(tmp_path / "none")).count() == 0


def test_new_words_are_encoded_together():
    encoder = token_files.WordCachingEncoder(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    tokenizer, passed = encoder.tokenizer, []

    class Counting:
        def __getattr__(self, name):
            return getattr(tokenizer, name)

        def encode_batch(self, texts, **options):
            passed.extend(texts)
            return tokenizer.encode_batch(texts, **options)

    encoder.tokenizer = Counting()
    words = [f"{a}{b}{sign}" for a in ("river", "stöne", "漢字", "'s") for b in ("light", "42", "🙂") for sign in ("", ",", "'ll", "\t", "\x1f", "\u2028x")]
    texts = [" ".join(words), " ".join(reversed(words)) + " ", "", "a\nb c\nd e"]
    assert encoder(texts) == [np.array(tokenizer.encode(t, add_special_tokens=False).ids, "<u4").tobytes() for t in texts]
    passed.clear()
    encoder([" ".join(f"plain{i}" for i in range(1000))])
    assert len(passed) < 30


def test_best_path_equals_trying_all(spark):
    pieces = {"a": -1.0, "b": -1.5, "ab": -2.0, "ba": -2.4, "aba": -2.9, " a": -1.2, "c": -3.0}
    words = ["abab", " aba", "bbb", "cab", "aéb", "a", " ", "babaabab"]
    table = spark.createDataFrame([(p, 300 + i, s) for i, (p, s) in enumerate(pieces.items())], "piece string, id int, score double")
    got = dict(map(tuple, piece_lattice.segment_words(spark.createDataFrame([(w,) for w in words], "word string"), table, 3).collect()))
    scores = {300 + i: s for i, s in enumerate(pieces.values())}
    for word in words:
        paths = []
        for r in range(len(word)):
            for cuts in combinations(range(1, len(word)), r):
                parts = [word[a:b] for a, b in zip((0, *cuts), (*cuts, len(word)))]
                if all(p in pieces or len(p) == 1 for p in parts):
                    paths.append(sum(pieces.get(p, -1e7) for p in parts))
        own = sum(scores.get(i, 0) for i in got[word]) - 1e7 * sum(c not in pieces for c in word if c in "é ") * ("é" in word or word == " ")
        assert own == pytest.approx(max(paths))


def test_pieces_decode_to_the_same_text(spark):
    df = spark.createDataFrame([(i, t, [1]) for i, t in enumerate(ODD)] + [(None, "no id", [2])],
                               "doc_id bigint, text string, pieces array<int>")
    table, zero = piece_lattice.load_pieces(spark, os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    encoded = piece_lattice.encode(df, table, zero)
    got = {r.doc_id: r.text for r in piece_lattice.decode(encoded, table, zero).collect()}
    assert got == {**{i: t or "" for i, t in enumerate(ODD)}, None: "no id"}
    assert piece_lattice.encode(df.limit(0), table, zero).count() == 0


def test_encoding_moves_no_rows(spark):
    table = spark.createDataFrame([("a", 300, -1.0), ("ab", 301, -1.5), (" ", 302, -1.0), (" a", 303, -1.2)], "piece string, id int, score double")
    df = spark.createDataFrame([(1, "ab a"), (2, None), (1, "b")], "doc_id bigint, text string").repartition(2).checkpoint()
    encoded = piece_lattice.encode(df, table, 3)
    assert "Exchange" not in encoded._jdf.queryExecution().executedPlan().toString()
    rows = sorted((r.doc_id, r.pieces) for r in encoded.collect())
    assert rows == [(1, [302, 3 + ord("b")]), (1, [302, 301, 303]), (2, [])]
