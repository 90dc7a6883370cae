"""Ranked search, hard negatives and prefix BPE against plain versions.
All texts and vectors are made up."""

import hashlib
import math
import os
import random
import re
from collections import Counter

import numpy as np
from tokenizers import Tokenizer

from crowdlens.llm import prefix_bpe, ranked_search, vertical_scan

TOKENIZER = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
ODD = [None, "", " ", "a  b   c", "line\n\n  next \t end ", "é ü 漢字 🙂", "\xa0x y\x1c z\x85", "x" * 5000, "ab" * 3000,
       "can't we'll 12 345\r\n", "<|endoftext|>", "a <|endoftext|> b<|endoftext|><|endoftext|>\n c", "� \x00 ́"]


def texts_of(rng, n):
    words = ["river", "Stone", "light", "under", "the", "a", "quiet", "ünder", "42", *(f"w{i}" for i in range(300))]
    return [" ".join(rng.choice(words[:rng.choice([9, 40, 309])]) for _ in range(rng.randrange(1, 60))) + "." for _ in range(n)]


# -- ranked search ---------------------------------------------------------------------------

def plain_search(docs, items, k):
    """Scores every document for every item by the formula."""
    def terms(text):
        return [t.translate({c: c + 32 for c in range(65, 91)})
                for t in re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", text or "")]

    bags = [(i, Counter(terms(t))) for i, t in docs]
    held = Counter(t for _, bag in bags for t in bag)
    total, n_docs = sum(sum(b.values()) for _, b in bags), sum(bool(b) for _, b in bags)
    out = []
    for item, text in items:
        scores = []
        for i, bag in bags:
            n, score = sum(bag.values()), 0
            m = 75 + 25 * n * n_docs // max(total, 1)
            for t in terms(text):
                if bag[t]:
                    w = math.floor(1000 * math.log((2 * n_docs + 2) / (2 * held[t] + 1)))
                    score += w * (10 ** 9 * bag[t] // (1000 * bag[t] + 12 * m))
            if score > 0:
                scores.append((-score, i))
        out += [(item, rank, i, -s) for rank, (s, i) in enumerate(sorted(scores)[:k], 1)]
    return sorted(out)


def test_search_equals_scoring_every_document(spark, monkeypatch):
    rng = random.Random(5)
    texts = ODD + texts_of(rng, 900)
    texts += texts[40:60] + [" ".join(texts[50:400])]  # repeated texts tie; one is very long
    docs = list(enumerate(texts))
    items = [(i, t) for i, t in enumerate(texts_of(rng, 30) + [None, "", "?!", "the the THE", "nowhere", texts[70]])]
    df = spark.createDataFrame([(i, t, "x", 1) for i, t in docs], "doc_id bigint, text string, item_id string, score int")
    wanted = spark.createDataFrame([(i, t, 0) for i, t in items + items[:3]], "item_id bigint, text string, rank int")
    want = plain_search(docs, items, 20)
    for blocks in (1, 3):  # the second time, queries don't fit one block
        monkeypatch.setattr(ranked_search, "QUERY_BLOCK_CHARS", 1 << 22 if blocks == 1 else 2500)
        got = ranked_search.search_documents(df.repartition(5), wanted)
        assert got.columns == ["item_id", "rank", "doc_id", "score"]
        assert sorted(map(tuple, got.collect())) == want
    assert ranked_search.search_documents(df.limit(0), wanted).count() == 0
    assert ranked_search.search_documents(df, wanted.limit(0)).count() == 0


def test_sketches_bound_every_score():
    rng = random.Random(6)
    docs, queries = texts_of(rng, 200), ranked_search.Queries.of(list(range(20)), texts_of(rng, 20))
    batch = ranked_search.Batch(ranked_search.pa.array(docs), queries.terms)
    parts = ranked_search.length_parts(batch.lengths, 200, int(batch.lengths.sum()))
    slots = np.full(1 << ranked_search.SLOT_BITS, -1)
    slot_of = (queries.terms >> np.uint64(64 - ranked_search.SLOT_BITS)).astype(int)
    used, row_of = np.unique(slot_of, return_inverse=True)
    slots[used] = np.arange(len(used))
    sketch = ranked_search.fold(batch, parts, slots)
    row, term = np.divmod(batch.held, len(queries.terms))
    assert (sketch[row_of[term], row] >= ranked_search.impact(batch.times, parts[row])).all()


# -- hard negatives ----------------------------------------------------------------------------

def plain_negatives(rows, anchors):
    """Scores every row for every anchor."""
    out = []
    for a, va, la in anchors:
        scored = sorted((-sum(x * y for x, y in zip(va, v)), i, label) for i, v, label in rows if i != a)
        for ps, p, _ in [s for s in scored if s[2] == la][:5]:
            near = [s for s in scored if s[2] != la and 30 * -ps <= 100 * -s[0] <= 90 * -ps][:10]
            out += [(a, p, rank, i, -ps, -s) for rank, (s, i, _) in enumerate(near, 1)]
    return sorted(out)


def test_negatives_equal_scoring_every_row(spark, monkeypatch):
    rng = random.Random(8)
    centres = [[rng.randrange(-60, 60) for _ in range(40)] for _ in range(4)]
    rows = []
    for i in range(700):
        centre = centres[i % 4]
        rows.append((i, [c + rng.randrange(-50, 50) for c in centre], rng.choice([i % 4, i % 4, rng.randrange(5)])))
    rows += [(700 + i, rows[i][1], rows[i][2]) for i in range(60)]  # equal vectors tie
    rows += [(800, [0] * 40, 1), (801, [], 1), (802, [5], 2), (803, [1] * 40, 77)]  # zeros, short, alone under its label
    odd = [(None, [1] * 40, 1), (900, None, 1), (910, [3] * 40, None)]
    df = spark.createDataFrame([(*r, 0) for r in rows + odd], "vec_id bigint, vector array<bigint>, label int, rank int")
    anchors = [r for r in rows if r[0] % 20 == 0 or r[0] > 800]
    want = plain_negatives(rows, anchors)
    assert len(want) > 1000
    for most in (2048, 15):  # the second time, anchors don't fit one block
        monkeypatch.setattr(vertical_scan, "ANCHORS_A_BLOCK", most)
        got = vertical_scan.mine_negatives(df.repartition(3), df.where("vec_id % 20 = 0 OR vec_id > 800"))
        assert sorted(map(tuple, got.collect())) == want
    assert vertical_scan.mine_negatives(df, df.limit(0)).count() == 0
    assert vertical_scan.mine_negatives(df.limit(0), df).count() == 0


# -- prefix BPE ----------------------------------------------------------------------------------

def test_prefix_ids_equal_the_tokenizers_ids(spark):
    library = Tokenizer.from_file(TOKENIZER)
    rng = random.Random(9)
    parts = ["a", "aa", "th", "the", "ing", " ", "  ", "\n", "'s", "'", "1", "23", "é", "漢", "er", "!!", "<|endoftext|>", "A", "\xa0"]
    texts = ODD + texts_of(rng, 100) + ["".join(rng.choice(parts) for _ in range(rng.randrange(30))) for _ in range(2000)]
    docs = spark.createDataFrame([(i, t, 3) for i, t in enumerate(texts)] + [(0, "again", 3), (None, "no id", 3)],
                                 "doc_id bigint, text string, ids int")
    encoded = prefix_bpe.encode_texts(docs, TOKENIZER)
    got = {(r.doc_id, r.text): r.ids for r in prefix_bpe.decode_ids(encoded, TOKENIZER).collect()}
    want = {}
    for i, t in [*enumerate(texts), (0, "again"), (None, "no id")]:
        ids = library.encode(t or "", add_special_tokens=False).ids
        want[i, library.decode(ids, skip_special_tokens=False)] = np.array(ids, "<u4").tobytes()
    assert got == want
    assert prefix_bpe.encode_texts(docs.limit(0), TOKENIZER).count() == 0


def test_texts_longer_than_a_block_and_full_memories(monkeypatch):
    monkeypatch.setattr(prefix_bpe, "BLOCK_CHARS", 50)
    for name in ("KEPT_WORDS", "KEPT_PIECES", "KEPT_PAIRS"):
        monkeypatch.setattr(prefix_bpe, name, 7)
    vocabulary, library = prefix_bpe.Vocabulary(TOKENIZER), Tokenizer.from_file(TOKENIZER)
    encoder, decoder = prefix_bpe.PrefixEncoder(vocabulary), prefix_bpe.Decoder(vocabulary)
    for text in ["  \n ".join(texts_of(random.Random(1), 40)), *[t for t in ODD if t]]:
        ids = library.encode(text, add_special_tokens=False).ids
        assert np.frombuffer(encoder.encode(text), "<u4").tolist() == ids
        assert decoder.decode(encoder.encode(text)) == text
    # Parts of a character, and an id that no token has.
    ids = [*library.encode("漢", add_special_tokens=False).ids[:1], 10 ** 6, 50256]
    assert decoder.decode(np.array(ids, "<u4").tobytes()) == library.decode(ids, skip_special_tokens=False)


def test_document_ids_are_digests_of_ids_and_text(spark, tmp_path):
    texts = [*ODD, "plain words"]
    spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string").write.parquet(f"{tmp_path}/documents.parquet")
    library = Tokenizer.from_file(TOKENIZER)
    for r in prefix_bpe.document_ids(spark, str(tmp_path)).collect():
        ids = library.encode(texts[r.doc_id] or "", add_special_tokens=False).ids
        assert r.n_tokens == len(ids) and r.ids_sha256 == hashlib.sha256(np.array(ids, "<u4").tobytes()).hexdigest()
        assert r.decoded_sha256 == hashlib.sha256((texts[r.doc_id] or "").encode()).hexdigest()
