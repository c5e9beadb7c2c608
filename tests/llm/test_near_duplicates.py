"""Near duplicates against all pairs of exact shingle sets."""

import random
import re

import pytest

from jobsight.llm import near_duplicates
from jobsight.llm.shingles import MinHash


def brute(docs, size, percent):
    def shingles(text):
        words = re.findall(r"[^\x20\x09-\x0D]+", "".join(c.lower() if c.isascii() else c for c in text or ""))
        return {tuple(words[i:i + size]) for i in range(len(words) - size + 1)} or ({tuple(words)} if words else set())

    sets = {key: shingles(text) for key, text in docs if key is not None}
    label = {key: key for key in sets}
    keys = sorted(sets)
    for i, a in enumerate(keys):
        for b in keys[i + 1:]:
            common = len(sets[a] & sets[b])
            if common and 100 * common >= percent * len(sets[a] | sets[b]) and label[a] != label[b]:
                low, high = sorted((label[a], label[b]))
                label = {k: low if v == high else v for k, v in label.items()}
    return {key: (len(sets[key]), label[key]) for key in sets}


def corpus(rng):
    vocabulary = [f"w{i}" for i in range(300)]
    docs = []
    for _ in range(25):
        base = [rng.choice(vocabulary) for _ in range(rng.choice([4, 30, 120]))]
        for _ in range(rng.choice([1, 2, 12])):
            copy = list(base)
            for _ in range(rng.randrange(4)):
                copy[rng.randrange(len(copy))] = rng.choice(vocabulary)
            docs.append(" ".join(copy))
    docs += ["", "  ", None, "one", "ONE", "one two", "É a b c", "é a b c", "w1 " * 5000]
    rng.shuffle(docs)
    return list(enumerate(docs))


@pytest.mark.parametrize(("size", "percent", "block"), [(3, 85, 512), (5, 80, 4)])
def test_same_groups_as_all_pairs(spark, monkeypatch, size, percent, block):
    monkeypatch.setattr(near_duplicates, "BLOCK_DOCS", block)
    docs = corpus(random.Random(size))
    rows = [(*row, "x", "y") for row in [*docs, (None, "one")]]
    table = spark.createDataFrame(rows, "doc_id long, text string, component_id string, key string")
    groups = near_duplicates.group_near_duplicates(table, size, percent)
    want = brute(docs, size, percent)
    got = groups.collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in got if r.doc_id is not None} == want
    kept = near_duplicates.drop_near_duplicates(table, size, percent)
    assert kept.columns == ["doc_id", "text", "component_id", "key"]
    assert {r.doc_id for r in kept.collect()} == {k for k, (_, c) in want.items() if k == c} | {None}


def test_no_documents(spark):
    table = spark.createDataFrame([], "doc_id long, text string")
    assert near_duplicates.group_near_duplicates(table).count() == 0


def test_pairs_are_given_up_late_enough():
    hashes = MinHash(0.85, 1e-5)
    assert hashes.rows * hashes.bands >= 256
    # 20 of 32 matches are unlikely but possible for a pair at 0.85; 5 are not.
    assert 5 < hashes.least_matches(32) <= 20
