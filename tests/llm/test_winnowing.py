"""Winnowing against a window-by-window search, and the order of neighbouring rows."""

import random

from pyspark.sql import functions as F

from jobsight.llm import winnowing
from jobsight.llm.winnowing import GRAM_WORDS, WINDOW


def test_rightmost_least_hash_of_every_window(spark):
    rng = random.Random(6)
    texts = [" ".join(rng.choice("ab cd ef gh".split()) for _ in range(n)) for n in (0, 1, 4, 5, 6, 8, 9, 60, 61)]
    runs = {" ".join(t.split()[i:i + GRAM_WORDS]) for t in texts for i in range(max(1, len(t.split()) - GRAM_WORDS + 1))}
    table = spark.createDataFrame([(t,) for t in {*texts, *runs}], "text string")
    marks = winnowing.fingerprint(table, "text", "marks")
    found = {r.text: r for r in marks.select("text", F.transform("marks", lambda m: F.shiftright(m, 31)).alias("hashes"),
                                             winnowing.positions(F.col("marks")).alias("places")).collect()}
    for text in texts:
        words = text.split()
        if not words:
            assert found[text].hashes == []
            continue
        # A run alone has one hash, which tells its hash in the text.
        hashes = [found[" ".join(words[i:i + GRAM_WORDS])].hashes[0] for i in range(max(1, len(words) - GRAM_WORDS + 1))]
        want = set()
        for start in range(max(1, len(hashes) - WINDOW + 1)):
            window = range(start, min(start + WINDOW, len(hashes)))
            at = min(window, key=lambda i: (hashes[i], -i))
            want.add((hashes[at], at))
        assert set(zip(found[text].hashes, found[text].places, strict=True)) == want


def test_shared_passage_leaves_a_common_hash(spark):
    rng = random.Random(7)

    def word():
        return f"w{rng.randrange(10_000)}"

    passage = [word() for _ in range(GRAM_WORDS + WINDOW - 1)]
    pairs = [(" ".join([word() for _ in range(rng.randrange(30))] + passage + [word() for _ in range(rng.randrange(30))]),
              "  ".join([word() for _ in range(rng.randrange(30))] + [w.upper() for w in passage])) for _ in range(50)]
    table = spark.createDataFrame(pairs, "a string, b string")
    table = winnowing.fingerprint(winnowing.fingerprint(table, "a", "x"), "b", "y")
    near = winnowing.likeness(winnowing.hashes(F.col("x")), winnowing.hashes(F.col("y")))
    assert all(r[0] > 0 for r in table.select(near).collect())


def test_next_row_over_all_buckets(spark, monkeypatch):
    monkeypatch.setattr(winnowing, "BUCKET_DOCS", 1)
    monkeypatch.setattr(winnowing, "CUTS", 4)
    keys = [0, 1, 2, 3, 50, 51, 52, 10**12, -7, None]
    table = spark.createDataFrame([(k, f"t{k}") for k in keys], "doc_id long, text string")
    dealt, order = winnowing.deal_neighbours(table, "doc_id", "text")
    got = {r.text: r.next for r in dealt.withColumn("next", F.lead("text").over(order)).where("NOT guest").collect()}
    chain = [f"t{k}" for k in sorted(keys, key=lambda k: (k is None, -(k or 0)))]
    assert got == dict(zip(chain, [*chain[1:], chain[0]], strict=True))
    one, order = winnowing.deal_neighbours(table.limit(1), "doc_id", "text")
    assert one.withColumn("next", F.lead("text").over(order)).where("NOT guest").first().next == "t0"
    none, _ = winnowing.deal_neighbours(table.limit(0), "doc_id", "text")
    assert none.count() == 0
