"""Near-duplicates, benchmark passages and licences against brute force.

All texts here are made up for the tests.
"""

import hashlib
import random
import re
from collections import defaultdict

import pytest

from crowdlens.llm import decontaminate, licences, set_join
from crowdlens.llm.graph import components


def lower(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


def letters(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower(text))


def shingles(text, size=4):
    words = re.findall(r"[^\x20\x09-\x0D]+", lower(text))
    return frozenset(tuple(words[i:i + size]) for i in range(max(1, len(words) - size + 1))) if words else frozenset()


def roots(nodes, links):
    parent = {n: n for n in nodes}

    def find(n):
        while parent[n] != n:
            n = parent[n]
        return n

    for a, b in links:
        x, y = find(a), find(b)
        parent[max(x, y)] = min(x, y)
    return {n: find(n) for n in nodes}


def varied_texts():
    """Groups of variants with more and more changed words, and odd texts."""
    rng = random.Random(5)
    vocabulary = [f"w{i}" for i in range(3000)]
    texts = [None, "", " \n ", "One two", "one TWO", "one two three four", "a b c", "é É", "é é", "x" * 60_000]
    for _ in range(6):
        base = [rng.choice(vocabulary) for _ in range(rng.choice([12, 60, 150]))]
        for _ in range(25):
            words = list(base)
            for _ in range(rng.randrange(5)):
                words[rng.randrange(len(words))] = rng.choice(vocabulary)
            texts.append(" ".join(words[rng.randrange(3):]))
    # Long texts, with sets on both sides of the size that has longer sketches.
    for length in (2003, 3000):
        base = [rng.choice(vocabulary) for _ in range(length)]
        for changes in (0, 5, 30, 60, 200):
            words = list(base)
            for _ in range(changes):
                words[rng.randrange(length)] = rng.choice(vocabulary)
            texts.append(" ".join(words[rng.randrange(9):]))
    return texts + texts[5:40]


@pytest.mark.parametrize("size, percent", [(4, 85), (4, 60), (5, 80)])
def test_near_duplicates_equal_comparing_all_pairs(spark, size, percent):
    texts = varied_texts()
    df = spark.createDataFrame([(i, t, "clash", -1) for i, t in enumerate(texts)],
                               "doc_id bigint, text string, size string, node int").repartition(4)
    sets = [shingles(t, size) for t in texts]
    links = [(i, j) for i, a in enumerate(sets) for j, b in enumerate(sets[:i])
             if a and b and 100 * len(a & b) >= percent * len(a | b)]
    want = roots(range(len(texts)), links)
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in set_join.near_duplicates(df, size, percent).collect()}
    assert got == {i: (len(s), want[i]) for i, s in enumerate(sets)}


def test_text_with_a_fifth_more_appended_is_dropped(spark):
    text = " ".join(f"w{i}" for i in range(120))
    df = spark.createDataFrame([(1, text[:text.index(" w100")]), (2, text), (3, "something else")], "doc_id bigint, text string")
    assert {r.doc_id for r in set_join.keep_one_each(df).collect()} == {1, 3}


def test_only_near_duplicates_are_dropped_whatever_their_ids(spark):
    text = " ".join(f"w{i}" for i in range(80))
    rows = [(None, text, 1), (4, text + " end", 1), (4, "another text of the same id", 1), (7, text, 1), (8, None, 1),
            (9, "", 1), (None, "no id here", 1), (5, "twice", 1), (5, "twice", 1)]
    df = spark.createDataFrame(rows, "doc_id bigint, text string, key int").repartition(3)
    kept = set_join.keep_one_each(df)
    assert kept.columns == df.columns
    assert sorted(map(tuple, kept.collect()), key=str) == sorted(rows[1:3] + rows[4:8], key=str)
    items = spark.createDataFrame([(1, "another text of the same id")], "item_id bigint, text string")
    clean = decontaminate.drop_contaminated(df, items)
    assert sorted(map(tuple, clean.collect()), key=str) == sorted(rows[:2] + rows[3:], key=str)


def test_near_duplicates_of_nothing(spark):
    empty = spark.createDataFrame([], "doc_id bigint, text string")
    assert set_join.near_duplicates(empty).count() == 0
    assert set_join.keep_one_each(empty).count() == 0


def test_components(spark):
    rng = random.Random(3)
    edges = [(rng.randrange(200), rng.randrange(200)) for _ in range(130)] + [(i, i + 1) for i in range(300, 340)]
    edges += [(500, 501 + i) for i in range(50)] + [(7, 7), (None, 3)]
    got = dict(map(tuple, components(spark.createDataFrame(edges, "a bigint, b bigint")).collect()))
    real = [(a, b) for a, b in edges if a is not None]
    assert got == roots({n for e in real for n in e}, real)


def test_passages_equal_comparing_all_places(spark):
    rng = random.Random(9)
    vocabulary = [f"v{i}" for i in range(40)] + ["über", "Été"]
    items = [" ".join(rng.choices(vocabulary, k=n)) for n in (1, 2, 3, 9, 10, 11, 30, 30)] + [None, "", "?!", "w x y"]
    items.append(items[6])
    docs = [None, "", "...", "w X, y", "v1", items[6].upper()]
    for _ in range(40):
        part = rng.choice(items[:8]).split()
        cut = part[rng.randrange(3):][:rng.randrange(5, 40)]
        docs.append(" ".join(rng.choices(["other", "words", "v3"], k=rng.randrange(30)) + cut * rng.randrange(1, 3)))
    # Long texts with passages on and around the places where they are cut.
    for place in (500, 505, 511, 512, 513, 1020, 1024):
        words = rng.choices(["other", "words", "v3"], k=1500)
        docs.append(" ".join(words[:place] + items[6].split()[:12] + words[place:]))
    docs += [" ".join(["other"] * 502 + items[4].split()), " ".join(["other"] * 512), " ".join(["other"] * 512 + ["v1"])]
    windows = defaultdict(set)
    for i, text in enumerate(items):
        words = letters(text)
        size = min(10, len(words))
        for k in range(len(words) - size + 1 if words else 0):
            windows[tuple(words[k:k + size])].add(str(i))
    want = {}
    for i, text in enumerate(docs):
        words, hit, found = letters(text), set(), set()
        for w, ids in windows.items():
            for k in range(len(words) - len(w) + 1):
                if tuple(words[k:k + len(w)]) == w:
                    hit |= set(range(k, k + len(w)))
                    found |= ids
        want[i] = (len(words), len(hit), len(found), hashlib.sha256(",".join(sorted(found)).encode()).hexdigest(), bool(hit))
    d = spark.createDataFrame([(i, t, "clash") for i, t in enumerate(docs)], "doc_id bigint, text string, words string")
    b = spark.createDataFrame(list(enumerate(items)), "item_id bigint, text string")
    got = {r[0]: tuple(r)[1:] for r in decontaminate.find_passages(d, b).collect()}
    assert got == want
    assert {r.doc_id for r in decontaminate.drop_contaminated(d, b).collect()} == {i for i, w in want.items() if not w[4]}
    assert not any(r.contaminated for r in decontaminate.find_passages(d, b.limit(0)).collect())
    assert decontaminate.find_passages(d.limit(0), b).count() == 0


def test_passages_use_built_in_functions_only(spark):
    d = spark.createDataFrame([(1, "a")], "doc_id bigint, text string")
    b = spark.createDataFrame([(1, "a")], "item_id bigint, text string")
    plan = decontaminate.find_passages(d, b)._jdf.queryExecution().toString()
    assert not re.search("Python|Pandas|Arrow", plan)


def test_licence_phrases_and_notices(spark):
    docs = [None, "", "Text. All rights\nreserved. all RIGHTS reserved", "all rights", "under CC-BY 4.0", "cc bys",
            "x Licensed under the Apache License, Version 2.0.", "Released under this MIT License!", "MIT is not a license",
            "This work is licenced under the GNU General Public License, version 3.",
            "permission is hereby granted, free of charge, to any person obtaining one copy of this software and "
            "associated documentation", "general public", "license"]
    df = spark.createDataFrame(list(enumerate(docs)), "doc_id bigint, text string").coalesce(1)
    got = {r.doc_id: r for r in licences.licence_scan(df).collect()}
    for i, text in enumerate(docs):
        words = letters(text)
        places = [(k, label) for phrase, label in licences.PHRASES for k in range(len(words))
                  if words[k:k + len(phrase.split())] == phrase.split()]
        at = [k for k, _ in places]
        assert (got[i].n_words, got[i].n_base) == (len(words), len(places))
        assert (got[i].first_word, got[i].last_word) == (min(at, default=None), max(at, default=None))
        assert got[i].base_labels == ",".join(sorted({label for _, label in places}))
        assert 0 <= got[i].score <= 1
    assert [got[i].labels for i in (6, 7, 8, 9, 10)] == ["apache-2.0", "mit", "", "gpl", "mit"]
    assert licences.licence_scan(df.limit(0)).count() == 0


def test_long_notices_with_changed_words_are_found(spark):
    """Four of twenty words differ, with and without the original elsewhere."""
    notice = next(text for label, _, text in licences.NOTICES if label == "bsd")
    changed = notice.replace("source", "text").replace("binary", "compiled").replace("forms", "shape").replace("met", "kept")
    for texts in ([changed], [changed, notice]):
        df = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
        assert {r.labels for r in licences.licence_scan(df).collect()} == {"bsd"}
