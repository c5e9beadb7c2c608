"""Near-duplicate documents by word shingles.

MinHash bands bring together documents that may be alike.  Within each group
so formed, pairs are compared a batch of hashes at a time and given up once
the posterior probability of being alike falls below a chosen chance of a
miss; the pairs left are decided on their full shingle sets.

Equal shingle sets are merged first, and groups are compared block against
block in separate tasks that return only the links they need to connect
their documents, so neither copies nor hot groups are ever paired out.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from jobsight.llm.batches import Rows, map_rows
from jobsight.llm.shingles import MinHash, shingle_set
from jobsight.operators.components import connected_components
from jobsight.session import save_table, ship_package

BLOCK_DOCS = 512
HASHES_AT_ONCE = 32


def group_near_duplicates(docs: DataFrame, shingle_words: int = 5, percent: int = 80,
                          miss: float = 1e-5, key: str = "doc_id",
                          text: str = "text") -> DataFrame:
    """(key, n_shingles, component_id) for every row of ``docs``.

    Two documents are linked if their shingle sets have at least ``percent`` %
    of their union in common; ``component_id`` is the least key reachable over
    links.  A text without words has no shingles and no links.  Rows without a
    key are not compared and have a NULL component.  ``miss`` bounds the
    chance of overlooking a link, both when bands are chosen and when a pair
    is given up early.
    """
    hashes = MinHash(percent / 100, miss)

    def features(rows: Rows) -> Rows:
        for row_key, value in rows:
            shingles = shingle_set(value, shingle_words)
            if len(shingles) and row_key is not None:
                same = hashlib.blake2b(shingles.tobytes(), digest_size=16).digest()
                yield row_key, len(shingles), same, hashes.band_keys(shingles).tolist()
            else:
                yield row_key, len(shingles), None, None

    kind = docs.schema[key].dataType.simpleString()
    rows = docs.select(F.col(key).alias("key"), F.col(text).alias("text"))
    known = save_table(map_rows(
        rows, f"key {kind}, n_shingles long, same binary, bands array<long>", features))
    # One document stands for all with the same shingle set.
    heads = known.where("same IS NOT NULL").groupBy("same").agg(
        F.min("key").alias("head"), F.first("bands").alias("bands"))
    heads = save_table(heads)
    links = _verified_links(rows, save_table(_band_groups(heads)), hashes, shingle_words, percent)
    linked = connected_components(links).toDF("head", "component")
    return (known.drop("bands").join(heads.drop("bands"), "same", "left")
            .join(linked, "head", "left")
            .select(F.col("key").alias(key), "n_shingles",
                    F.coalesce("component", "head", "key").alias("component_id")))


def _band_groups(heads: DataFrame) -> DataFrame:
    """(group, node): documents that share a band have a group in common, named by its least key.

    The least document of a band stands for it, and is itself replaced by the
    least one that it shares a band with, so that a set of copies meets in few
    groups instead of once for every band.
    """
    banded = heads.select(F.col("head").alias("node"), F.explode("bands").alias("band"))
    shared = (banded.groupBy("band").agg(F.min("node").alias("least"), F.max("node").alias("most"))
              .where("least < most").drop("most"))
    links = save_table(banded.join(shared, "band").select("node", "least").distinct())
    nearer = links.groupBy(F.col("node").alias("least")).agg(F.min("least").alias("group"))
    return links.join(nearer, "least").select("group", "node").distinct()


def _verified_links(rows: DataFrame, groups: DataFrame, hashes: MinHash,
                    shingle_words: int, percent: int) -> DataFrame:
    """Links of truly alike documents that connect each group as all its links would."""
    def shingles(found: Rows) -> Rows:
        for row_key, value in found:
            yield row_key, shingle_set(value, shingle_words).tobytes()

    kind = groups.schema["node"].dataType.simpleString()
    # The texts move at every size, so that the work grows evenly with the corpus.
    wanted = groups.select(F.col("node").alias("key")).distinct().hint("merge")
    members = save_table(map_rows(rows.join(wanted, "key").select("key", "text"),
                                  f"key {kind}, shingles binary", shingles, rows_per_batch=200))
    dealt = (groups.join(groups.groupBy("group").count(), "group").withColumnRenamed("node", "key")
             .withColumn("blocks", F.ceil(F.col("count") / BLOCK_DOCS))
             .withColumn("own", F.pmod(F.xxhash64("key"), "blocks"))
             .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
             .select("group", F.least("own", "other").alias("a"),
                     F.greatest("own", "other").alias("b"), "own", "key")
             .join(members, "key"))
    ship_package(rows.sparkSession)

    def verify(table: pa.Table) -> pa.Table:
        first, second = table["a"][0].as_py(), table["b"][0].as_py()
        sets = [np.frombuffer(s.as_py(), np.uint64) for s in table["shingles"]]
        side = table["own"].to_numpy() == first if first != second else None
        keys = table["key"].combine_chunks()
        found = np.array(list(alike(sets, side, hashes, percent)), np.int64).reshape(-1, 2)
        return pa.table({"x": keys.take(pa.array(found[:, 0])), "y": keys.take(pa.array(found[:, 1]))})

    return dealt.groupBy("group", "a", "b").applyInArrow(verify, f"x {kind}, y {kind}")


def alike(sets: list[np.ndarray], side: np.ndarray | None, hashes: MinHash,
          percent: int) -> Iterator[tuple[int, int]]:
    """Pairs of alike sets that connect all sets which any alike pairs connect.

    ``side`` marks the sets of one block, to be compared with the others only;
    without it all are compared.
    """
    n = len(sets)
    size = np.array([len(s) for s in sets])
    signatures = np.array([hashes.signature(s) for s in sets])
    local = np.unique(np.concatenate(sets), return_inverse=True)[1]
    starts = np.append(0, np.cumsum(size))
    mark = np.zeros(local.max() + 1, bool)
    label = np.arange(n)  # the connected sets found so far
    for one in range(n):
        # Each pair once, of sizes that can be alike, and not yet connected.
        rest = np.arange(one + 1, n)
        if side is not None:
            rest = rest[side[rest] != side[one]]
        shorter, longer = np.minimum(size[rest], size[one]), np.maximum(size[rest], size[one])
        rest = rest[(label[rest] != label[one]) & (100 * shorter >= percent * longer)]
        matches = np.zeros(len(rest), int)
        for start in range(0, signatures.shape[1], HASHES_AT_ONCE):
            if not len(rest):
                break
            batch = slice(start, start + HASHES_AT_ONCE)
            matches += (signatures[rest, batch] == signatures[one, batch]).sum(axis=1)
            compared = min(start + HASHES_AT_ONCE, signatures.shape[1])
            stay = matches >= hashes.least_matches(compared)
            rest, matches = rest[stay], matches[stay]
        if not len(rest):
            continue
        mark[local[starts[one]:starts[one + 1]]] = True
        for other in rest[np.argsort(-matches, kind="stable")]:
            if label[other] == label[one]:
                continue
            common = int(mark[local[starts[other]:starts[other + 1]]].sum())
            if 100 * common >= percent * (size[one] + size[other] - common):
                yield one, other
                label[label == label[other]] = label[one]
        mark[local[starts[one]:starts[one + 1]]] = False


def drop_near_duplicates(docs: DataFrame, shingle_words: int = 5, percent: int = 80,
                         key: str = "doc_id", text: str = "text") -> DataFrame:
    """``docs`` with one document of each group of near duplicates: that with the least key.

    Documents without words or without a key stay.  Rows that repeat a key are
    one document and share its fate.
    """
    groups = group_near_duplicates(docs, shingle_words, percent, key=key, text=text)
    gone = save_table(groups.where(F.col(key) != F.col("component_id")).select(key))
    return docs.join(gone, key, "left_anti")
