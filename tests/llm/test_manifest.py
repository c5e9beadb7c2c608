"""The Merkle manifest against a tree built in plain Python."""

from collections import defaultdict
from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from jobsight.llm import manifest


def h(*parts):
    return sha256("".join(parts).encode()).hexdigest()


def leaf(*values):
    return h(*("-" if v is None else f"{len(str(v).encode())}:{v}" for v in values))


def up(nodes):
    """All levels over ``nodes``."""
    levels = [nodes]
    while len(levels[-1]) > 1:
        below = levels[-1]
        levels.append([h(*below[i:i + 8]) for i in range(0, len(below), 8)])
    return levels


def siblings(levels, at):
    found = []
    for level in levels[:-1]:
        run = at // 8 * 8
        found += [n for i, n in enumerate(level[run:run + 8], run) if i != at]
        at //= 8
    return found


def expected(rows):
    trees = defaultdict(list)
    for key, tree, text in rows:
        trees[tree].append((-1 if key is None else key, leaf(key, text)))
    order = sorted(trees, key=lambda t: b"" if t is None else b"=" + t.encode())
    levels = {t: up([node for _, node in sorted(trees[t])]) for t in trees}
    top = up([levels[t][-1][0] for t in order])
    for t in order:
        for at, (key, node) in enumerate(sorted(trees[t])):
            path = siblings(levels[t], at) + siblings(top, order.index(t))
            yield None if key == -1 else key, node, levels[t][-1][0], top[-1][0], h(*path)


def proofs(spark, rows):
    # The column named like one of the manifest's own is made up for the test.
    docs = spark.createDataFrame(rows, "doc_id long, lang string, text string").withColumn("node", F.lit(1))
    built = manifest.build_manifest(docs, manifest.leaf_digest(F.col("doc_id"), F.col("text")),
                                    F.col("lang"), F.col("doc_id"), [F.col("doc_id")])
    return built, manifest.prove(built)


@pytest.mark.parametrize("sizes", [[1], [9], [1, 2, 8, 9, 65, 600, 0, 64, 3, 1], [5000, 1]])
def test_equals_plain_tree(spark, sizes):
    names = [None, "", "en", "é", "Z", "de", "~", "fr", "日本", "a"]
    rows = [(10 * n + t, names[t], [None, "", f"text é {n}"][n % 3]) for t, size in enumerate(sizes) for n in range(size)]
    built, proved = proofs(spark, rows[::-1])
    found = proved.withColumn("digest", manifest.path_digest(F.col("path"))).withColumn(
        "folded", manifest.fold_path(F.col("leaf"), F.col("path"))).collect()
    assert sorted((r.doc_id, r.leaf, r.subroot, r.root, r.digest) for r in found) == sorted(expected(rows))
    assert {r.folded for r in found} == {built.root()}


def test_repeated_rows_null_keys_and_no_rows(spark):
    rows = [(None, "en", "x"), (3, "en", "x"), (3, "en", "x"), (3, "en", "y"), (None, None, None)]
    found = proofs(spark, rows)[1].collect()
    assert sorted(map(str, ((r.doc_id, r.leaf) for r in found))) == sorted(map(str, ((k, leaf(k, t)) for k, _, t in rows)))
    built, proved = proofs(spark, [])
    assert built.root() is None and proved.count() == 0


def test_a_changed_row_does_not_lead_to_the_root(spark):
    built, proved = proofs(spark, [(n, "en", str(n)) for n in range(30)])
    forged = proved.select(manifest.fold_path(F.lit(leaf(7, "other")), F.col("path")).alias("root"))
    assert forged.where(F.col("root") == built.root()).count() == 0
