"""SimHash fingerprints and their join against brute force."""

import random

import numpy as np
import pytest
import xxhash

from jobsight.llm import simhash


def plain(text, size=3):
    words = "".join(c.lower() if c.isascii() else c for c in text or "").encode().split()
    if not words:
        return 0
    runs = [b" ".join(words[i:i + size]) for i in range(max(1, len(words) - size + 1))]
    hashes = [xxhash.xxh64_intdigest(run, 42) for run in runs]
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


def components(values, keys, most):
    """Least key reachable, by comparing all pairs."""
    label = list(keys)
    for _ in values:
        for i, a in enumerate(values):
            for j, b in enumerate(values):
                if (a ^ b).bit_count() <= most:
                    label[i] = min(label[i], label[j])
    return label


@pytest.mark.parametrize("text", [None, "", " \t", "One", "É two", "a b c", "A b  c\nd", "x y " * 400, "é\x0bè\x1fq r"])
def test_fingerprint_equals_plain_count(text):
    assert simhash.simhash(text) == plain(text)


def near(rng, count, start, flips):
    found = {start}
    while len(found) < count:
        value = rng.choice(sorted(found))
        for _ in range(rng.randint(1, flips)):
            value ^= 1 << rng.randrange(64)
        found.add(value)
    return found


@pytest.mark.parametrize("most_together", [8192, 4])
def test_links_connect_what_all_pairs_connect(spark, monkeypatch, most_together):
    monkeypatch.setattr(simhash, "MOST_TOGETHER", most_together)
    rng = random.Random(most_together)
    values = sorted({rng.getrandbits(64) for _ in range(60)} | near(rng, 40, rng.getrandbits(64), 3)
                    | near(rng, 40, 0, 5) | near(rng, 20, 2**64 - 1, 4))
    signed = [(int(np.uint64(v).astype(np.int64)),) for v in values]
    links = simhash._links(spark.createDataFrame(signed, "fingerprint long"), 3).collect()
    label = {v: v for v in values}

    def top(v):
        while label[v] != v:
            v = label[v]
        return v

    for x, y in links:
        x, y = top(x % 2**64), top(y % 2**64)
        label[max(x, y)] = min(x, y)
    assert [top(v) for v in values] == components(values, values, 3)


def test_documents(spark):
    words = [f"w{n}" for n in range(300)]
    changed = [*words[:150], "other", *words[151:]]
    rows = [(5, " ".join(words)), (3, " ".join(words).upper()), (9, " ".join(changed)), (8, "alone in here now"),
            (4, None), (2, ""), (7, " \n"), (None, "nobody has this text"), (6, "long " * 200_000), (6, "short")]
    docs = spark.createDataFrame([(*row, 1) for row in rows], "doc_id long, text string, fingerprint int")
    found = simhash.group_by_simhash(docs).collect()
    prints = [plain(text) for _, text in rows]
    keys = [1000 if key is None else key for key, _ in rows]
    want = [(key, f"{value:016x}", None if part == 1000 else part) for (key, _), value, part
            in zip(rows, prints, components(prints, keys, 3), strict=True)]
    assert sorted(map(str, want)) == sorted(str(tuple(r)) for r in found)
    assert simhash.group_by_simhash(docs.limit(0)).count() == 0
