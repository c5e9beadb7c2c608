"""Benchmark search: planted items, paraphrases and clean texts, all made up for the tests."""

import random

import numpy as np

from pyspark.sql import functions as F

from jobsight.llm import decontamination
from jobsight.llm.decontamination import common_in_order, drop_contaminated, find_items


def test_planted_items_are_found_and_clean_texts_are_not(spark):
    rng = random.Random(12)
    common = "the of and to in is that it for was".split()

    def word():
        return rng.choice(common) if rng.random() < 0.4 else f"w{rng.randrange(5000)}"

    def text(n):
        return [word() for _ in range(n)]

    items = {i: text(rng.randrange(15, 60)) for i in range(30)}
    docs, planted = {}, set()
    for key in range(300):
        words = text(rng.randrange(5, 400))
        if key % 10 == 0:
            item = key // 10
            copy = list(items[item])
            if key % 20 == 0:  # a paraphrase: a tenth of the words replaced, none of the last five
                for at in rng.sample(range(len(copy) - 5), len(copy) // 10):
                    copy[at] = word()
            at = rng.randrange(len(words))
            words[at:at] = copy
            planted.add((key, item))
        docs[key] = " ".join(words).capitalize()
    rows = [(k, t, "x") for k, t in docs.items()] + [(900, None, "x"), (901, "", "x"), (None, docs[0], "x")]
    table = spark.createDataFrame(rows, "doc_id long, text string, common string")
    bench = spark.createDataFrame([(i, ", ".join(w)) for i, w in items.items()] + [(99, None), (98, "the of")],
                                  "item_id long, text string")
    planted |= {(key, 98) for key, words in docs.items() if " the of " in f" {words.lower()} "}
    found = {(r.doc_id, r.item_id) for r in find_items(table, bench).collect()}
    assert found == planted | {(None, item) for key, item in planted if key == 0}
    kept = drop_contaminated(table, bench)
    assert kept.columns == table.columns
    assert {r.doc_id for r in kept.collect()} == {r[0] for r in rows} - {k for k, _ in planted}
    assert find_items(table.limit(0), bench).count() == 0
    assert find_items(table, bench.limit(0)).count() == 0


def test_common_subsequence_against_table():
    rng = random.Random(13)
    for _ in range(300):
        a, b = ([rng.randrange(5) for _ in range(rng.randrange(1, 20))] for _ in range(2))
        rows = [[0] * (len(b) + 1) for _ in range(len(a) + 1)]
        for i, x in enumerate(a):
            for j, y in enumerate(b):
                rows[i + 1][j + 1] = rows[i][j] + 1 if x == y else max(rows[i][j + 1], rows[i + 1][j])
        masks = {x: sum(1 << i for i, y in enumerate(a) if x == y) for x in a}
        assert common_in_order(masks, len(a), b) == rows[-1][-1]


def search(items, texts):
    """(text number, item number) found with random word vectors."""
    weights = np.random.default_rng(1).normal(size=(decontamination.COLUMNS, decontamination.DIMENSIONS))
    items = [(i, decontamination._words(" ".join(item))) for i, item in enumerate(items)]
    find = decontamination._search(decontamination.LatentSpace(weights.astype(np.float32)), items)
    return {(text, item) for text, item, _ in find((i, " ".join(text)) for i, text in enumerate(texts))}


def test_paraphrases_around_the_border_of_a_stretch():
    item = [f"i{n}" for n in range(50)]
    copy = [word if n % 3 or n >= 45 else f"x{n}" for n, word in enumerate(item)]
    other = [f"w{n}" for n in range(2200)]
    texts = [other[:at] + copy + other for at in range(1960, 2120)]
    assert search([item], texts) == {(n, 0) for n in range(len(texts))}


def test_long_and_short_items():
    items = [[f"{size}-{n}" for n in range(size)] for size in (1, 3, 7, 8, 200, 500, 3000)]
    other = [f"w{n}" for n in range(100)]
    texts = [other + item + other for item in items]
    assert search(items, [*texts, other, items[1][::-1]]) == {(n, n) for n in range(len(items))}


def test_space_is_fitted_on_every_document(spark):
    # Fifty made-up texts of own words, in 25,000 rows.
    texts = [" ".join(f"word{n}x{k}" for k in range(5)) for n in range(50)]
    docs = spark.range(25_000).select(F.concat_ws(" ", *[
        F.concat(F.lit("word"), F.col("id") % 50, F.lit(f"x{k}")) for k in range(5)]).alias("text"))
    space = decontamination.fit_space(docs)
    for text in texts:
        columns = decontamination._words(text) % np.uint64(decontamination.COLUMNS)
        assert np.abs(space.weights[columns]).sum(axis=1).min() > 0
