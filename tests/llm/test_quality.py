"""Quality scores on held-out labels.  The junk texts are made up for the tests."""

import random

import numpy as np
from pyspark.sql import functions as F

from jobsight.llm import quality


def texts(rng):
    vocabulary = ["".join(rng.choice("etaoinshr") for _ in range(rng.randrange(2, 9))) for _ in range(500)]
    for key in range(500):
        words = [rng.choice(vocabulary) for _ in range(rng.randrange(8, 200))]
        junk = key % 4 == 0
        if junk:
            words = [[f"{w}!!".upper() for w in words], [w for w in words[:9] for _ in range(12)],
                     " | ".join(words).split()][key // 4 % 3]
        yield key, " ".join(words), int(not junk)


def test_held_out_labels(spark):
    rows = list(texts(random.Random(8)))
    docs = spark.createDataFrame([(k, t, "x") for k, t, _ in rows], "doc_id long, text string, score string")
    labels = spark.createDataFrame([(k, q) for k, _, q in rows], "doc_id long, quality int")
    scored = quality.score_quality(docs, labels, quality.fold("doc_id") != 0,
                                   quality.fold("doc_id") == quality.CALIBRATION_FOLD)
    held = scored.where(quality.fold("doc_id") == 0).join(labels, "doc_id").collect()
    assert len(held) > 60
    assert np.mean([(r.score >= 0.3) == r.quality for r in held]) >= 0.95
    assert all(0 <= r.score <= 1 for r in scored.collect())


def test_odd_rows_and_no_labels(spark):
    docs = spark.createDataFrame([(1, None), (1, ""), (None, "a"), (2, "x" * 300_000), (3, "\n")], "doc_id long, text string")
    labels = spark.createDataFrame([], "doc_id long, quality int")
    scored = quality.score_quality(docs, labels, F.lit(True), F.lit(False)).collect()
    assert [r.score for r in scored] == [0.5] * 5
    assert quality.score_quality(docs.limit(0), labels, F.lit(True), F.lit(False)).count() == 0


def test_statistics_see_a_bad_stretch():
    clean = " ".join(f"word{i}" for i in range(3000))
    assert max(abs(a - b) for a, b in zip(quality.statistics(clean), quality.statistics(
        clean + " junk" * 200), strict=True)) > 0.5


def test_isotonic_pools_what_falls():
    assert quality.isotonic(np.array([0, 0.5, 0.2, 1]), np.array([1, 1, 2, 1])).tolist() == [0, 0.3, 0.3, 1]
