"""Licence notices in documents, found with a positional index of rare words.

Notice templates are indexed by their rarest words, rarity being measured over
the whole corpus. Where a document has such words, each one proposes the place
at which the template would begin; places that several rare words agree on are
compared with the template word by word, and the template's mandatory key
phrase has to stand there unchanged. So notices with a few changed words are
found, at the price of looking closely at few places only.

Fixed phrases are looked up as well, wherever their words stand consecutively.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crowdlens.llm import words

# Phrases that always give their label.
PHRASES = (("cc by", "cc-by"), ("general public license", "gpl"), ("all rights reserved", "reserved"))

# Common licence notices: label, mandatory key phrase, wording.
NOTICES = (
    ("apache-2.0", "apache license", "licensed under the apache license version 2 0"),
    ("apache-2.0", "apache license", "you may not use this file except in compliance with the license you may obtain "
     "a copy of the apache license at"),
    ("bsd", "redistribution and use", "redistribution and use in source and binary forms with or without "
     "modification are permitted provided that the following conditions are met"),
    ("cc-by", "creative commons attribution", "this work is licensed under a creative commons attribution 4 0 "
     "international license"),
    ("cc-by-nc", "cc by nc", "licensed under cc by nc 4 0"),
    ("gpl", "general public license", "this work is licensed under the gnu general public license version 3"),
    ("gpl", "free software", "this program is free software you can redistribute it and or modify it under the terms "
     "of the gnu general public license"),
    ("mit", "mit license", "released under the mit license"),
    ("mit", "permission is hereby granted", "permission is hereby granted free of charge to any person obtaining a "
     "copy of this software and associated documentation files"),
)
MIN_AGREEING = 2   # rare words that must agree on a place
MIN_SHARE = 0.75   # of a template's words that must stand at their positions


def _hashes(text: str) -> np.ndarray:
    return words.batch_words(pa.array([text]), words.LETTERS)[0]


def _document_frequency(docs: DataFrame, vocabulary: np.ndarray) -> np.ndarray:
    """In how many documents each word of the sorted vocabulary occurs."""
    words.bound_batches(docs.sparkSession)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(len(vocabulary), np.int64)
        for batch in words.small_batches(batches, "text"):
            found, first = words.batch_words(batch["text"], words.LETTERS)
            at = np.minimum(np.searchsorted(vocabulary, found), len(vocabulary) - 1)
            hit = np.flatnonzero(vocabulary[at] == found)
            doc = np.searchsorted(first, hit, "right") - 1
            total += np.bincount(np.unique(doc * len(vocabulary) + at[hit]) % len(vocabulary), minlength=len(vocabulary))
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(total))), pa.array(total)], ["word", "documents"])

    rows = (docs.select("text").mapInArrow(count, "word bigint, documents bigint")
            .groupBy("word").agg(F.sum("documents")).collect())
    out = np.zeros(len(vocabulary), np.int64)
    for word, documents in rows:
        out[word] = documents
    return out


def _index(docs: DataFrame, notices: tuple) -> list:
    """Label, words, place of the key phrase and indexed positions of each template.

    So many positions are indexed that ``MIN_AGREEING`` of them are unchanged in
    every notice that has ``MIN_SHARE`` of the words. Words that occur in no
    document can't be among those.
    """
    templates = []
    for label, key, text in notices:
        tokens, at = text.split(), key.split()
        place = next(i for i in range(len(tokens)) if tokens[i:i + len(at)] == at)
        templates.append((label, _hashes(text), slice(place, place + len(at))))
    vocabulary = np.unique(np.concatenate([t[1] for t in templates]))
    documents = dict(zip(vocabulary.tolist(), _document_frequency(docs, vocabulary).tolist()))
    indexed = []
    for label, tokens, key in templates:
        present = [i for i in range(len(tokens)) if documents[int(tokens[i])]]
        changed = int(len(tokens) * (1 - MIN_SHARE))
        rarest = sorted(present, key=lambda i: (documents[int(tokens[i])], i))[:changed + MIN_AGREEING]
        indexed.append((label, tokens, key, rarest))
    return indexed


def _notice_places(found: np.ndarray, first: np.ndarray, templates: list) -> Iterator[tuple]:
    """(document, label, share of words) of every notice in a batch."""
    hits = {word: np.flatnonzero(found == np.uint64(word)) for word in {int(t[1][i]) for t in templates for i in t[3]}}
    for label, tokens, key, indexed in templates:
        starts = np.concatenate([np.zeros(0, np.int64), *[hits[int(tokens[i])] - i for i in indexed]])
        start, agreeing = np.unique(starts[starts >= 0], return_counts=True)
        start = start[agreeing >= MIN_AGREEING]
        if not len(start):
            continue
        doc = np.searchsorted(first, start, "right") - 1
        place = start[:, None] + np.arange(len(tokens))
        same = (place < first[doc + 1][:, None]) & (found[np.minimum(place, len(found) - 1)] == tokens)
        share = same.sum(axis=1) / len(tokens)
        good = (share >= MIN_SHARE) & same[:, key].all(axis=1)
        yield from ((d, label, x) for d, x in zip(doc[good].tolist(), share[good].tolist()))


def licence_scan(docs: DataFrame, notices: tuple = NOTICES, phrases: tuple = PHRASES) -> DataFrame:
    """One row per document: doc_id, n_words, n_base, first_word, last_word,
    base_labels, labels, score.

    Words are runs of letters, digits and non-ASCII characters, A-Z as a-z.
    ``n_base`` counts the places of the fixed phrases; ``first_word`` and
    ``last_word`` are the first and last word number at which one begins.
    ``labels`` adds those of the notices found. ``score`` is the largest share
    of a notice's words that stand in place, and 1 for a fixed phrase. Null
    and empty texts have no words, no labels and score 0.
    """
    templates = _index(docs, notices)
    fixed = [(_hashes(text), label) for text, label in phrases]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in words.small_batches(batches, "text"):
            found, first = words.batch_words(batch["text"], words.LETTERS)
            n = batch.num_rows
            places: list[list[int]] = [[] for _ in range(n)]
            base: list[set] = [set() for _ in range(n)]
            for tokens, label in fixed:
                hit = np.flatnonzero(found == tokens[0])
                for k in range(1, len(tokens)):
                    hit = hit[hit + k < len(found)]
                    hit = hit[found[hit + k] == tokens[k]]
                doc = np.searchsorted(first, hit, "right") - 1
                inside = hit + len(tokens) <= first[doc + 1]
                for d, i in zip(doc[inside].tolist(), (hit - first[doc])[inside].tolist()):
                    places[d].append(i)
                    base[d].add(label)
            labels, score = [set(x) for x in base], [float(bool(x)) for x in base]
            for d, label, share in _notice_places(found, first, templates):
                labels[d].add(label)
                score[d] = max(score[d], share)
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], pa.array(np.diff(first)), pa.array([len(x) for x in places], pa.int64()),
                 pa.array([min(x, default=None) for x in places], pa.int64()),
                 pa.array([max(x, default=None) for x in places], pa.int64()),
                 pa.array([",".join(sorted(x)) for x in base]), pa.array([",".join(sorted(x)) for x in labels]),
                 pa.array(score, pa.float64())],
                ["doc_id", "n_words", "n_base", "first_word", "last_word", "base_labels", "labels", "score"])

    return docs.select(F.col("doc_id").cast("bigint"), "text").mapInArrow(
        run, "doc_id bigint, n_words bigint, n_base bigint, first_word bigint, last_word bigint, "
             "base_labels string, labels string, score double")


def document_licences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licence phrases and notices of every document."""
    return licence_scan(spark.read.parquet(f"{data_dir}/documents.parquet"))
