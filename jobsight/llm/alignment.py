"""Aligning the tokens of two tokenizers over a corpus, and counting which ids meet.

Where tokens of both tokenizers end at the same byte, a text is cut into groups;
tokens of one group are linked.  How many documents link two ids is counted by
spilled runs: workers sort the pairs of their documents, first tokenizer's id
first, and write them compressed, dealt by that id's last bits.  Runs are merged
with a heap, a bounded number at a time, until each of these parts has one list
of counts.  In its order all pairs of an id stand together, which gives the id's
best partner on the way.  The runs are then read once more, and every document
gets its share of the counts back.
"""

from __future__ import annotations

import heapq
import re
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache
from hashlib import sha256

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from jobsight.llm.batches import Rows, keep_between_tasks, map_rows
from jobsight.llm.tokenizing import byte_level_encoders, byte_vocabulary
from jobsight.session import save_table, ship_package

# Links that a worker holds before it writes a run, and characters aligned at once.
RUN_LINKS, BATCH_CHARS = 4_000_000, 400_000
# Runs merged or read at once.
RUNS_AT_ONCE = 64
# Bits of the first tokenizer's ids that deal the pairs out.
_DEALT = 4
# Groups of more links than this are counted by distinct ids.
_LARGE_GROUP = 4096
_HALF = np.uint64(32)
_BYTE_PIECE = re.compile("<0x([0-9A-F]{2})>")


@dataclass
class _Side:
    """One tokenizer: ids of texts, and the bytes of each id."""

    encode: callable
    tokens: list[bytes]

    def __post_init__(self):
        self.sizes = np.array([len(token) for token in self.tokens], np.int64)
        width = len(str(len(self.tokens)))
        digits = np.array([str(n) for n in range(len(self.tokens))], f"S{width}")
        self.digits = digits.view(np.uint8).reshape(-1, width)


@cache
def _sides(byte_level: str, pieces: str) -> tuple[_Side, _Side]:
    from sentencepiece import SentencePieceProcessor

    vocabulary = byte_vocabulary(byte_level)
    if vocabulary is None:
        raise ValueError("not a byte-level tokenizer file")
    tokens = [b""] * (max(vocabulary.values()) + 1)
    for token, n in vocabulary.items():
        tokens[n] = token
    lone, other = byte_level_encoders(byte_level)
    model = SentencePieceProcessor(model_file=pieces)
    if max(len(tokens), model.get_piece_size()) > 2**16:
        raise ValueError("more ids than 16 bits can hold")

    def first(texts: list[str]) -> list[np.ndarray]:
        return [(other if re.search(r"\s\s", text) else lone).encode_to_numpy(text) for text in texts]

    def second(texts: list[str]) -> list[np.ndarray]:
        return [np.array(ids, np.int64) for ids in model.encode([text[1:] for text in texts], num_threads=1)]

    return _Side(first, tokens), _Side(second, [_piece_bytes(model, n) for n in range(model.get_piece_size())])


keep_between_tasks(_sides.cache_clear)


def _piece_bytes(model, n: int) -> bytes:
    piece = model.id_to_piece(n)
    byte = _BYTE_PIECE.fullmatch(piece) if model.is_byte(n) else None
    return bytes([int(byte[1], 16)]) if byte else piece.replace("▁", " ").encode()


@dataclass
class Aligned:
    """Tokens of some texts and their groups, texts one after another."""

    ids: tuple[np.ndarray, np.ndarray]
    group: tuple[np.ndarray, np.ndarray]   # the group of each token
    tokens: tuple[np.ndarray, np.ndarray]  # first token of each text, and the end
    groups: np.ndarray                     # first group of each text, and the end


def align(texts: list[str], sides: tuple[_Side, _Side]) -> tuple[list[int], Aligned | None]:
    """The texts that both tokenizers give back byte for byte, by number, and their alignment.

    Every text begins with the space that the second tokenizer adds by itself.
    """
    found = [side.encode(texts) for side in sides]
    whole = []
    for nth, text in enumerate(texts):
        data = text.encode()
        if all(b"".join(map(side.tokens.__getitem__, ids[nth].tolist())) == data
               for side, ids in zip(sides, found, strict=True)):
            whole.append(nth)
    if not whole:
        return [], None
    parts = [[ids[nth] for nth in whole] for ids in found]
    ids = tuple(np.concatenate(own).astype(np.int64) for own in parts)
    tokens = tuple(np.cumsum([0, *map(len, own)]) for own in parts)
    ends = [np.cumsum(side.sizes[own]) for side, own in zip(sides, ids, strict=True)]
    reached = np.zeros((2, int(ends[0][-1]) + 1), bool)
    reached[0, ends[0]] = reached[1, ends[1]] = True
    last = [reached[1, ends[0]], reached[0, ends[1]]]  # tokens that end their group
    group = tuple(np.cumsum(own) - own for own in last)
    return whole, Aligned(ids, group, tokens, np.append(group[0][tokens[0][:-1]], group[0][-1] + 1))


def describe(aligned: Aligned, sides: tuple[_Side, _Side]) -> list[bytes]:
    """Each text's groups, like ``a1,a2|b1;a3|b2,b3``."""
    count = [np.bincount(own) for own in aligned.group]
    before = [np.cumsum(own) - own for own in count]
    # A group's first tokens come before its second ones.
    places = [np.arange(len(aligned.ids[0])) + before[1][aligned.group[0]],
              np.arange(len(aligned.ids[1])) + (before[0] + count[0])[aligned.group[1]]]
    width = max(side.digits.shape[1] for side in sides)
    letters = np.zeros((sum(map(len, places)), width + 1), np.uint8)
    for nth, (side, ids, group, place) in enumerate(zip(sides, aligned.ids, aligned.group, places, strict=True)):
        letters[place, :side.digits.shape[1]] = side.digits[ids]
        letters[place, -1] = np.where(np.append(group[1:] != group[:-1], True), ord("|;"[nth]), ord(","))
    filled = letters > 0
    ends = np.append(0, np.cumsum(filled.sum(axis=1)))[aligned.tokens[0] + aligned.tokens[1]].tolist()
    data = letters[filled].tobytes()
    return [data[a:b - 1] for a, b in zip(ends[:-1], ends[1:], strict=True)]


def _links(aligned: Aligned) -> tuple[np.ndarray, ...]:
    """(group, first id, second id, times) of all links, and the links of each group."""
    sizes = [np.bincount(own) for own in aligned.group]
    links = sizes[0] * sizes[1]
    group, ids = list(aligned.group), list(aligned.ids)
    times = [np.ones(len(own), np.int64) for own in ids]
    if links.max() > _LARGE_GROUP:
        for nth in (0, 1):
            codes, times[nth] = np.unique(group[nth] << 32 | ids[nth], return_counts=True)
            group[nth], ids[nth] = codes >> 32, codes & 2**32 - 1
    size = np.bincount(group[1])
    repeats = size[group[0]]
    first = np.repeat(np.arange(len(ids[0])), repeats)
    ahead = np.cumsum(repeats) - repeats
    second = np.arange(len(first)) - np.repeat(ahead - (np.cumsum(size) - size)[group[0]], repeats)
    return group[0][first], ids[0][first], ids[1][second], times[0][first] * times[1][second], links


def _turned(ids: np.ndarray) -> np.ndarray:
    """16-bit ids with their last bits on top, so that sorted ids are dealt evenly."""
    return (ids & 2**_DEALT - 1) << 16 - _DEALT | ids >> _DEALT


def _packed(values: np.ndarray) -> bytes:
    return zstandard.compress(values.astype("<i8").view(np.uint8).reshape(-1, 8).T.tobytes(), 1)


def _unpacked(data: bytes) -> np.ndarray:
    return np.frombuffer(zstandard.decompress(data), np.uint8).reshape(8, -1).T.copy().view("<i8").reshape(-1)


class _Run:
    """Pairs of ids by document, gathered and then sorted."""

    def __init__(self):
        self._codes, self._times, self.size = [], [], 0

    def add(self, first: np.ndarray, second: np.ndarray, document: np.ndarray, times: np.ndarray) -> None:
        self._codes.append((_turned(first) << 16 | second).astype(np.uint64) << _HALF | document.astype(np.uint64))
        self._times.append(times)
        self.size += len(times)

    def dealt(self) -> Iterator[tuple]:
        """(part, pairs, documents of each, the documents, times in each), packed."""
        codes, times = np.concatenate(self._codes), np.concatenate(self._times)
        if times.max(initial=1) == 1:
            codes.sort()
            starts = np.flatnonzero(np.append(True, codes[1:] != codes[:-1]))
            times = np.diff(starts, append=len(codes))
        else:
            order = np.argsort(codes)
            codes = codes[order]
            starts = np.flatnonzero(np.append(True, codes[1:] != codes[:-1]))
            times = np.add.reduceat(times[order], starts)
        codes = codes[starts]
        pairs, documents = (codes >> _HALF).astype(np.int64), (codes & np.uint64(2**32 - 1)).astype(np.int64)
        cuts = np.searchsorted(pairs, np.arange(2**_DEALT + 1) << 32 - _DEALT)
        for nth, (a, b) in enumerate(zip(cuts[:-1], cuts[1:], strict=True)):
            if a < b:
                heads = np.flatnonzero(np.append(True, pairs[a + 1:b] != pairs[a:b - 1]))
                yield (nth, *map(_packed, (pairs[a:b][heads], np.diff(heads, append=b - a), documents[a:b], times[a:b])))


_RUN_FIELDS = "run long, part int, pairs binary, counts binary, documents binary, times binary"


def spill_runs(docs: DataFrame, byte_level: str, pieces: str, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Align every text; returns rows of documents and rows of runs, which have a ``part``."""
    def spill(rows: Rows) -> Rows:
        sides = _sides(byte_level, pieces)
        number = TaskContext.get().partitionId() << 32
        run, document = _Run(), 0
        for batch in _batches(rows):
            texts = [" " + value for _, value in batch if value]
            whole, aligned = align(texts, sides)
            numbers = {}
            if aligned:
                group, first, second, times, links = _links(aligned)
                owner = np.repeat(np.arange(len(whole)), np.diff(aligned.groups))
                run.add(first, second, document + owner[group], times)
                linked = np.add.reduceat(links, aligned.groups[:-1])
                numbers = dict(zip(whole, zip(
                    *(np.diff(own).tolist() for own in (*aligned.tokens, aligned.groups)), linked.tolist(),
                    (sha256(own).hexdigest() for own in describe(aligned, sides)), strict=True), strict=True))
            nth, rank = 0, {text: at for at, text in enumerate(whole)}
            for row_key, value in batch:
                found = numbers.get(nth) if value else None
                at = document + rank[nth] if found else None
                nth += bool(value)
                yield number, None, None, None, None, None, row_key, at, *(found or (0, 0, 0, 0, ""))
            document += len(whole)
            if run.size >= RUN_LINKS:
                yield from _written(run, number)
                run, document, number = _Run(), 0, number + 1
        if run.size:
            yield from _written(run, number)

    kind = docs.schema[key].dataType.simpleString()
    return save_table(map_rows(
        docs.select(key, text), f"{_RUN_FIELDS}, key {kind}, document long, n_a long, n_b long, n_groups long, "
        "n_links long, groups_sha256 string", spill))


def _written(run: _Run, number: int) -> Iterator[tuple]:
    for packed in run.dealt():
        yield (number, *packed, *[None] * 7)


def _batches(rows: Rows) -> Iterator[list[tuple]]:
    held, size = [], 0
    for row in rows:
        held.append(row)
        size += len(row[1] or "")
        if size >= BATCH_CHARS:
            yield held
            held, size = [], 0
    if held:
        yield held


def merge(runs: list[tuple[np.ndarray, np.ndarray]]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """(pairs, counts) of each first id in turn, added up over sorted runs of the same."""
    heap = [(int(pairs[0]) >> 16, nth, 0) for nth, (pairs, _) in enumerate(runs) if len(pairs)]
    heapq.heapify(heap)
    while heap:
        first, own = heap[0][0], []
        while heap and heap[0][0] == first:
            _, nth, start = heap[0]
            pairs, counts = runs[nth]
            end = start + int(np.searchsorted(pairs[start:], (first + 1) << 16))
            own.append((pairs[start:end], counts[start:end]))
            if end < len(pairs):
                heapq.heapreplace(heap, (int(pairs[end]) >> 16, nth, end))
            else:
                heapq.heappop(heap)
        pairs, counts = map(np.concatenate, zip(*own, strict=True))
        order = np.argsort(pairs, kind="stable")
        starts = np.flatnonzero(np.append(True, np.diff(pairs[order]) > 0))
        yield pairs[order][starts], np.add.reduceat(counts[order], starts)


def count_pairs(runs: DataFrame) -> DataFrame:
    """(part, pairs, counts, best): how many documents link each pair, and whether that is its first id's most."""
    ship_package(runs.sparkSession)

    def add(table: pa.Table) -> pa.Table:
        lists = [tuple(_unpacked(table[name][nth].as_py()) for name in ("pairs", "counts")) for nth in range(len(table))]
        merged = [(pairs, counts, counts == counts.max()) for pairs, counts in merge(lists)]
        columns = [pa.array([_packed(np.concatenate(own))], pa.binary()) for own in zip(*merged, strict=True)]
        return pa.table([table["run"][:1], table["part"][:1], *columns], ["run", "part", "pairs", "counts", "best"])

    lists = runs.select("run", "part", "pairs", "counts")
    left = runs.select("run").distinct().count()
    while True:
        left = -(-left // RUNS_AT_ONCE)
        lists = save_table(lists.withColumn("run", _group(left)).groupBy("part", "run").applyInArrow(
            add, "run long, part int, pairs binary, counts binary, best binary"))
        if left <= 1:
            return lists


def _group(groups: int) -> Column:
    return F.pmod(F.xxhash64("run"), F.lit(groups)).cast("long")


def align_tokenizers(docs: DataFrame, byte_level: str, pieces: str, key: str = "doc_id",
                     text: str = "text") -> DataFrame:
    """What every document's tokens in two tokenizers have to do with each other, and with the whole corpus.

    ``byte_level`` is a byte-level file of the tokenizers library, ``pieces`` a
    sentencepiece model that puts a space before each text; the other gets it
    too.  Returns (key, n_a, n_b, n_groups, n_links, n_best, count_sum,
    groups_sha256): tokens of each, groups, and linked pairs of tokens; how many
    of these are among the most frequent for their first id; the sum of their
    document counts; and a digest of the groups.  NULL and empty texts, and
    texts that a tokenizer does not give back as they were, have no tokens.
    Rows may repeat; each counts as a document.
    """
    spilled = spill_runs(docs, byte_level, pieces, key, text)
    runs = spilled.where("part IS NOT NULL").select("run", "part", "pairs", "counts", "documents", "times")
    counted = count_pairs(runs)
    groups = -(-runs.select("run").distinct().count() // RUNS_AT_ONCE) or 1
    everywhere = F.explode(F.sequence(*[F.lit(n).cast("long") for n in (0, groups - 1)]))

    def share(own: pa.Table, corpus: pa.Table) -> pa.Table:
        pairs, counts, best = (_unpacked(corpus[name][0].as_py()) for name in ("pairs", "counts", "best"))
        found = []
        for row in own.to_pylist():
            linked, each, documents, times = (_unpacked(row[name]) for name in ("pairs", "counts", "documents", "times"))
            at = np.repeat(np.searchsorted(pairs, linked), each)
            sums = np.zeros((2, documents.max() + 1), np.int64)
            np.add.at(sums[0], documents, times * best[at])
            np.add.at(sums[1], documents, times * counts[at])
            present = np.flatnonzero(sums[1])
            found.append([np.full(len(present), row["run"]), present, *sums[:, present]])
        return pa.table(list(map(np.concatenate, zip(*found, strict=True))), ["run", "document", "n_best", "count_sum"])

    shares = (runs.withColumn("group", _group(groups)).groupBy("part", "group")
              .cogroup(counted.select("part", "pairs", "counts", "best", everywhere.alias("group")).groupBy("part", "group"))
              .applyInArrow(lambda own, corpus: share(own, corpus) if len(own) else _NONE,
                            "run long, document long, n_best long, count_sum long"))
    sums = shares.groupBy("run", "document").agg(F.sum("n_best").alias("n_best"), F.sum("count_sum").alias("count_sum"))
    return (spilled.where("part IS NULL").join(sums, ["run", "document"], "left")
            .select(F.col("key").alias(key), "n_a", "n_b", "n_groups", "n_links",
                    F.coalesce("n_best", F.lit(0)).alias("n_best"),
                    F.coalesce("count_sum", F.lit(0)).alias("count_sum"), "groups_sha256"))


_NONE = pa.table({name: pa.array([], pa.int64()) for name in ("run", "document", "n_best", "count_sum")})


def linked_ids(counted: DataFrame) -> DataFrame:
    """(a, b, documents, best) of every pair of ids from :func:`count_pairs`."""
    def unpack(rows: Rows) -> Rows:
        for packed in rows:
            for pair, documents, best in zip(*(_unpacked(data).tolist() for data in packed), strict=True):
                turned = pair >> 16
                yield turned << _DEALT & 0xFFFF | turned >> 16 - _DEALT, pair & 0xFFFF, documents, bool(best)

    return map_rows(counted.select("pairs", "counts", "best"), "a int, b int, documents long, best boolean", unpack)
