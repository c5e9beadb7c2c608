"""Near-duplicate documents by SimHash, joined in binary tries.

A text's fingerprint has the bits that most of its shingle hashes set, so alike
texts differ in few bits.  All fingerprints stand in binary tries, and a trie is
joined with itself by following pairs of nodes from the top: where the nodes'
bits differ, a pair has fewer differing bits left, and it is given up when it
has none.

Two fingerprints with at most k differing bits agree on one of k + 1 parts.
There is one trie for each part, with that part's bits on top, so only nodes
that are equal so far need following there; each of them is a unit of work.
Nodes with too many fingerprints for one task are split into pairs of their
children until they are small enough.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from jobsight.llm.batches import Rows, map_rows
from jobsight.llm.shingles import words_of
from jobsight.operators.components import connected_components
from jobsight.session import save_table, ship_package

BITS = 64
MOST_DIFFERING = 3
# Fingerprints that one pair of nodes may bring to a task, and those a task compares at once.
MOST_TOGETHER, AT_ONCE = 8192, 65_536
_SPLIT_BITS = 8
_PAIRS_AT_ONCE = 1 << 20
_SHIFTS = np.arange(8, dtype=np.uint64)[:, None]
_LOWEST = np.uint64(0x0101010101010101)


def simhash(text: str | None, shingle_words: int = 3, seed: int = 42) -> int:
    """The bits set in over half of the XXH64 hashes of the word runs, repeated runs included.

    Words stand between ASCII white space, A-Z in lower case.  A text with
    fewer words is one run; one without words has no bit set.
    """
    words = words_of(text)
    if not words:
        return 0
    joined, size = b" ".join(words), min(shingle_words, len(words))
    lengths = np.fromiter(map(len, words), np.int64, len(words))
    ends = np.cumsum(lengths + 1) - 1
    starts, ends = (ends - lengths)[:len(words) - size + 1].tolist(), ends[size - 1:].tolist()
    digest = xxhash.xxh64_intdigest
    hashes = np.fromiter((digest(joined[a:b], seed) for a, b in zip(starts, ends, strict=True)),
                         np.uint64, len(starts))
    return _majority(hashes)


def _majority(hashes: np.ndarray) -> int:
    counts = np.zeros((8, 8), np.int64)  # by place in its byte, and byte
    for start in range(0, len(hashes), 1 << 16):
        own = hashes[start:start + (1 << 16)]
        # Eight bits at a time are added up in the bytes of one number, which hold up to 255.
        sums = np.add.reduceat(own >> _SHIFTS & _LOWEST, np.arange(0, len(own), 255), axis=1)
        counts += sums.astype("<u8").view(np.uint8).reshape(8, -1, 8).sum(axis=1, dtype=np.int64)
    bits = (2 * counts > len(hashes)).T.reshape(-1)
    return int(np.packbits(bits, bitorder="little").view("<u8")[0])


def group_by_simhash(docs: DataFrame, shingle_words: int = 3, most_differing: int = MOST_DIFFERING,
                     key: str = "doc_id", text: str = "text") -> DataFrame:
    """(key, fingerprint, component_id) for every row of ``docs``.

    ``component_id`` is the least key reachable over fingerprints that differ in
    at most ``most_differing`` bits.  Texts without words share fingerprint 0
    and are linked like any others.  Repeated rows stay; a row without a key
    takes part and has the component of its neighbours, NULL if none has a key.
    """
    def mark(rows: Rows) -> Rows:
        for row_key, value in rows:
            yield row_key, int(np.uint64(simhash(value, shingle_words)).astype(np.int64))

    kind = docs.schema[key].dataType.simpleString()
    marked = save_table(map_rows(docs.select(key, text), f"key {kind}, fingerprint long", mark))
    heads = save_table(marked.groupBy("fingerprint").agg(F.min("key").alias("least")))
    linked = connected_components(_links(heads.select("fingerprint"), most_differing))
    parts = heads.join(linked.toDF("fingerprint", "part"), "fingerprint", "left").withColumn(
        "part", F.coalesce("part", "fingerprint"))
    least = parts.groupBy("part").agg(F.min("least").alias("component_id"))
    components = save_table(parts.join(least, "part").select("fingerprint", "component_id"))
    return marked.join(components, "fingerprint").select(
        F.col("key").alias(key), F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"),
        "component_id")


def _links(fingerprints: DataFrame, most_differing: int) -> DataFrame:
    """Links that connect distinct fingerprints as all pairs that differ in few enough bits would."""
    # Part i is on top after the fingerprint is turned left by turns[i] bits.
    turns = [BITS * part // (most_differing + 1) for part in range(most_differing + 1)]
    depth = BITS // (most_differing + 1)
    turned = F.array(*[F.struct(F.lit(turn).alias("turn"), (
        F.shiftleft("fingerprint", turn).bitwiseOR(F.shiftrightunsigned("fingerprint", BITS - turn))
        if turn else F.col("fingerprint")).alias("value")) for turn in turns])
    members = fingerprints.select(F.inline(turned))
    top = F.shiftrightunsigned("value", BITS - depth)
    members = members.select("turn", F.lit(depth).alias("depth"), top.alias("a"), top.alias("b"), "value")
    ready, pair = None, ["turn", "depth", "a", "b"]
    while True:
        large = save_table(members.groupBy(*pair).count().where(F.col("count") > MOST_TOGETHER).drop("count"))
        if depth == BITS or large.isEmpty():
            break
        small = members.join(large, pair, "left_anti")
        ready = small if ready is None else ready.unionByName(small)
        step = min(_SPLIT_BITS, BITS - depth)
        members = save_table(_split(members.join(large, pair), step, most_differing))
        depth += step
    ready = members if ready is None else ready.unionByName(members)
    return _joined(ready, most_differing)


def _split(members: DataFrame, step: int, most_differing: int) -> DataFrame:
    """Members of pairs of nodes, dealt to the pairs of the nodes' children that may hold links."""
    pair = ["turn", "depth", "a", "b"]
    members = members.withColumn("own", F.expr(f"shiftrightunsigned(value, {BITS - step} - depth)"))
    children = members.groupBy(*pair).agg(F.collect_set("own").alias("children"))  # at most 2 * 2**step
    both = members.join(children, pair).withColumn("other", F.explode("children"))
    above = F.shiftrightunsigned("other", step)
    across = F.when(F.shiftrightunsigned("own", step) == F.col("a"), above == F.col("b")).otherwise(above == F.col("a"))
    return (both.where(across & (F.bit_count(F.col("own").bitwiseXOR(F.col("other"))) <= most_differing))
            .select("turn", (F.col("depth") + step).alias("depth"), F.least("own", "other").alias("a"),
                    F.greatest("own", "other").alias("b"), "value"))


def _joined(members: DataFrame, most_differing: int) -> DataFrame:
    """Join the pairs of nodes; each task takes many small ones at once."""
    ship_package(members.sparkSession)
    keys = ["turn", "depth", "a", "b", "value"]
    unsigned = F.shiftrightunsigned("value", BITS // 2), F.col("value")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for turn, *columns, value in _whole_pairs(batches):
            one, other = connect(value, *_ranges(turn, *columns, value), most_differing)
            back = [_turned_right(value[at], turn[at]).view(np.int64) for at in (one, other)]
            yield pa.RecordBatch.from_arrays([pa.array(column) for column in back], ["x", "y"])

    return (members.repartition("turn", "depth", "a", "b").sortWithinPartitions(*keys[:4], *unsigned)
            .select(*keys).mapInArrow(run, "x long, y long"))


def _whole_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[list[np.ndarray]]:
    """Columns of rows that come sorted by pair of nodes, in portions that cut no pair in two."""
    held: list[np.ndarray] = []
    for batch in batches:
        own = [column.to_numpy(zero_copy_only=False).astype(np.int64).view(np.uint64) for column in batch.columns]
        held = [np.concatenate(pair) for pair in zip(held, own, strict=True)] if held else own
        if len(held[0]) >= AT_ONCE:
            changes = _changes(held[:4])
            if len(changes):
                yield [column[:changes[-1]] for column in held]
                held = [column[changes[-1]:] for column in held]
    if held and len(held[0]):
        yield held


def _turned_right(values: np.ndarray, turn: np.ndarray) -> np.ndarray:
    return np.where(turn > 0, values >> turn | values << (np.uint64(BITS) - turn) % np.uint64(BITS), values)


def _changes(columns: list[np.ndarray]) -> np.ndarray:
    """Places where a row differs from the one before."""
    return np.flatnonzero(np.any([c[1:] != c[:-1] for c in columns], axis=0)) + 1


def _ranges(turn: np.ndarray, depth: np.ndarray, a: np.ndarray, b: np.ndarray,
            value: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(from, to, from, to) of both nodes of every pair, and the depth that each has reached."""
    starts = np.append(0, _changes([turn, depth, a, b]))
    ends = np.append(starts[1:], len(value))
    # With unequal nodes, those of the first come first.
    first = np.add.reduceat(value >> (np.uint64(BITS) - depth) == a, starts, dtype=np.int64)
    apart = a[starts] != b[starts]
    nodes = np.array([starts, np.where(apart, starts + first, ends), np.where(apart, starts + first, starts), ends])
    return nodes, depth[starts].astype(np.int64)


def connect(values: np.ndarray, nodes: np.ndarray, depth: np.ndarray,
            most_differing: int) -> tuple[np.ndarray, np.ndarray]:
    """Links between places that connect all alike values under the pairs of ``nodes``, and no others.

    ``nodes`` has the columns (from, to, from, to) of ranges of sorted values that
    agree on their first ``depth`` bits each.  Values with the fewest differing
    bits are linked first; pairs of nodes that are connected by then are skipped.
    """
    label = np.arange(len(values))
    for allowed in range(1, most_differing + 1):
        pairs = [p for p in _follow(values, nodes, depth, allowed, label) if p.size]
        if pairs:
            label = _merged(label, *np.concatenate(pairs, axis=1))
    others = np.flatnonzero(label != np.arange(len(label)))
    return others, label[others]


def _follow(values: np.ndarray, nodes: np.ndarray, depth: np.ndarray, allowed: int,
            label: np.ndarray) -> Iterator[np.ndarray]:
    """Pairs of places whose values differ in at most ``allowed`` bits and aren't connected yet."""
    runs = np.append(0, np.cumsum(label[1:] != label[:-1]))

    def open_pairs(n: np.ndarray) -> np.ndarray:
        joined = (runs[n[0]] == runs[n[1] - 1]) & (runs[n[2]] == runs[n[3] - 1]) & (label[n[0]] == label[n[2]])
        return ~joined

    top = values[nodes[0]] ^ values[nodes[2]]
    left = allowed - np.bitwise_count(top >> (BITS - depth).astype(np.uint64)).astype(np.int64)
    stack = [(int(d), nodes[:, depth == d], left[depth == d]) for d in np.unique(depth)]
    while stack:
        level, n, left = stack.pop()
        good = (left >= 0) & (n[0] < n[1]) & (n[2] < n[3])
        n, left = n[:, good], left[good]
        good = open_pairs(n)
        n, left = n[:, good], left[good]
        # Two single values are compared at once.
        single = (n[1] - n[0] == 1) & (n[3] - n[2] == 1)
        x, y = n[0, single], n[2, single]
        close = np.bitwise_count(values[x] ^ values[y]) <= allowed
        yield np.array([x[close], y[close]])
        n, left = n[:, ~single], left[~single]
        if not n.size:
            continue
        if n.shape[1] > _PAIRS_AT_ONCE:  # the memory that pairs take stays bounded
            half = n.shape[1] // 2
            stack += [(level, n[:, :half], left[:half]), (level, n[:, half:], left[half:])]
            continue
        ones = np.append(0, np.cumsum(values >> np.uint64(BITS - 1 - level) & np.uint64(1)).astype(np.int64))
        a, b = n[1] - (ones[n[1]] - ones[n[0]]), n[3] - (ones[n[3]] - ones[n[2]])
        same = n[0] == n[2]
        mirrored = np.where(same, 0, n[1] - a)  # a node with itself has its unequal children once
        stack.append((level + 1, np.concatenate([
            [n[0], a, n[2], b], [a, n[1], b, n[3]], [n[0], a, b, n[3]], [a, a + mirrored, n[2], b]], axis=1),
            np.concatenate([left, left, left - 1, left - 1])))


def _merged(label: np.ndarray, x: np.ndarray, y: np.ndarray) -> np.ndarray:
    """The least place in each connected set after linking ``x`` with ``y``."""
    while True:
        one, other = label[x], label[y]
        apart = one != other
        if not apart.any():
            return label
        x, y, one, other = x[apart], y[apart], one[apart], other[apart]
        np.minimum.at(label, np.maximum(one, other), np.minimum(one, other))
        while (label[label] != label).any():
            label = label[label]
