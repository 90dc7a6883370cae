"""The corpus pipeline from end to end, on documents made up for the test."""

import random

import corpus_pipeline

COMMON = ["river", "stone", "light", "walks", "under", "the", "a", "quiet"]


def sentence(rng, n=60):
    return " ".join(f"{rng.choice(COMMON)}{rng.choice(COMMON)}" for _ in range(n)) + "."


def test_every_stage_drops_exactly_its_rows(spark, tmp_path):
    rng = random.Random(12)
    good = [sentence(rng) for _ in range(160)]
    bad = [t[:150] + "\n" + "!! ".join(t.upper().split()) for t in (sentence(rng) for _ in range(160))]
    rows = [(i, t, "en") for i, t in enumerate(t for pair in zip(bad, good) for t in pair)]
    labels = [(i, i % 2) for i, _, _ in rows]
    passage = sentence(rng, 12)
    long = " ".join(sentence(rng, 2000) for _ in range(8))
    extra = [(1000, good[0].replace(" ", "  "), "en"), (None, good[1], "en"), (1001, good[2] + " more", None),
             (1002, f"{good[3][:200]} {passage} {sentence(rng)}", "en"), (1003, long, "en"), (1003, sentence(rng), "en"),
             (1004, bad[5], "en"), (1005, None, "en"), (1006, "", None), (1, good[0], "en")]
    (spark.createDataFrame(rows + extra, "doc_id bigint, text string, lang string").repartition(4)
     .write.parquet(f"{tmp_path}/documents.parquet"))
    spark.createDataFrame(labels, "doc_id bigint, quality int").write.parquet(f"{tmp_path}/labels.parquet")
    spark.createDataFrame([("b1", passage), ("b2", None)], "item_id string, text string").write.parquet(f"{tmp_path}/benchmark.parquet")

    kept = [r.doc_id for r in corpus_pipeline.run(spark, str(tmp_path)).collect()]
    empty = {1005, 1006}  # their score decides; they are copies of each other
    # The longer of two equal texts stays, and the smaller id of near-duplicates.
    want = [i for i, _, _ in rows if i % 2 and i != 1] + [1000, 1003, 1003]
    assert sorted(i if i is not None else 3 for i in kept if i not in empty) == sorted(want)
    assert len(empty & set(kept)) <= 1
