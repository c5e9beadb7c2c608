"""Packing documents into training sequences of a fixed number of tokens.

Documents of equal length are interchangeable, so the packing is planned on
the count of each length: a table no longer than the sequence capacity,
whatever the number of documents.  Sequences are filled one pattern at a time
by bin completion, and each pattern is used as often as the counts allow.
Documents then take their places by rank among those of their length.
"""

from __future__ import annotations

import zlib
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from jobsight.llm.batches import Rows, map_rows
from jobsight.llm.tokenizing import encode_rows
from jobsight.session import save_table, ship_package

CAPACITY = 2048
# Ranks within a length are counted in this many parts, so that one very
# common length (empty documents, full pieces) is spread over many tasks.
RANK_PARTS = 64


def cut(n_ids: int, capacity: int) -> list[tuple[int, int]]:
    """(start, length) of a document's pieces: full ones, after a shorter first piece if need be."""
    first = n_ids % capacity or min(n_ids, capacity)
    return [(0, first), *((start, capacity) for start in range(first, n_ids, capacity))]


def token_pieces(docs: DataFrame, tokenizer: str, end_id: int, capacity: int = CAPACITY,
                 key: str = "doc_id", text: str = "text", with_ids: bool = False) -> DataFrame:
    """(key, piece, start, length, ids_crc32[, ids]) of every document's tokens and end id.

    A NULL or empty text is one piece that holds the end id alone.  ``ids`` are
    little-endian unsigned 32-bit integers.
    """
    def pieces(rows: Rows) -> Rows:
        for row_key, ids in encode_rows(rows, tokenizer, end_id):
            for number, (start, length) in enumerate(cut(len(ids) // 4, capacity)):
                own = ids[4 * start:4 * (start + length)]
                row = row_key, number, start, length, zlib.crc32(own)
                yield (*row, own) if with_ids else row

    kind = docs.schema[key].dataType.simpleString()
    return map_rows(docs.select(key, text), f"`{key}` {kind}, piece int, start long, length long, "
                    "ids_crc32 long" + ", ids binary" * with_ids, pieces)


def best_fit(counts: np.ndarray, space: int) -> list[int]:
    """Lengths that fill ``space`` by taking the longest document that fits, again and again."""
    filling: list[int] = []
    for n in map(int, np.flatnonzero(counts[1:space + 1])[::-1] + 1):
        copies = min(int(counts[n]), space // n)
        filling += [n] * copies
        space -= n * copies
        if not space:
            break
    return filling


def best_filling(counts: np.ndarray, space: int) -> list[int]:
    """Lengths, largest first, that fill ``space`` with the least waste, however many it takes.

    ``counts[n]`` documents of length n are left.  This is a branch-and-bound
    search over the copies of each length, most copies of the largest first, so
    that a filling never holds what one longer document could replace.  The
    best-fit filling is the first solution.  A branch is given up if its waste
    must exceed the least possible; the bound is exact, as a table holds all sums
    that the lengths from each one down can reach, as the bits of a number.
    """
    best = best_fit(counts, space)
    if sum(best) == space:
        return best
    lengths, within, reached = list(map(int, np.flatnonzero(counts[1:space + 1])[::-1] + 1)), (1 << space + 1) - 1, [1]
    for n in reversed(lengths):
        sums, copies, step = reached[-1], min(int(counts[n]), space // n), 1
        while copies:  # any number of copies is a sum of these steps
            step = min(step, copies)
            sums |= sums << step * n & within
            copies, step = copies - step, 2 * step
        reached.append(sums)
    left = reached.pop().bit_length() - 1
    if sum(best) == left:
        return best
    best = []
    for n in lengths:
        below = reached.pop()
        copies = next(c for c in range(min(int(counts[n]), left // n), -1, -1) if below >> left - c * n & 1)
        best += [n] * copies
        left -= n * copies
        if not left:
            break
    return best


@dataclass
class Plan:
    """Places of documents by length and rank: one row per pattern and length in it."""

    length: np.ndarray
    rank: np.ndarray      # first rank that takes a place in this row
    copies: np.ndarray    # documents of this length in each sequence
    sequence: np.ndarray  # first sequence of the pattern
    offset: np.ndarray    # place of the first copy in its sequence

    def places(self, length: np.ndarray, rank: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Sequence and offset of the documents with these lengths and ranks."""
        span = int(max(rank.max(initial=0), self.rank.max(initial=0))) + 1
        row = np.searchsorted(self.length * span + self.rank, length * span + rank, "right") - 1
        nth, copy = np.divmod(rank - self.rank[row], self.copies[row])
        return self.sequence[row] + nth, self.offset[row] + copy * length


def plan_sequences(counts: np.ndarray, capacity: int = CAPACITY) -> Plan:
    """Fill sequences around the longest document left, until none is left."""
    left, taken, rows, sequence = counts.copy(), np.zeros_like(counts), [], 0
    for longest in range(capacity, 0, -1):
        while left[longest]:
            left[longest] -= 1
            filling = [longest, *best_filling(left, capacity - longest)]
            left[longest] += 1
            uses = {n: filling.count(n) for n in filling}
            times = int(min(left[n] // copies for n, copies in uses.items()))
            offset = 0
            for n, copies in uses.items():
                rows.append((n, taken[n], copies, sequence, offset))
                taken[n] += copies * times
                left[n] -= copies * times
                offset += copies * n
            sequence += times
    table = np.array(sorted(rows), dtype=np.int64).reshape(-1, 5)
    return Plan(*table.T)


def pack(pieces: DataFrame, capacity: int = CAPACITY) -> DataFrame:
    """``pieces`` with the ``sequence_id`` and ``offset`` at which each is placed.

    Every piece is placed once, also repeated rows and rows with NULL keys.
    ``pieces`` needs a ``length`` of 1 to ``capacity``; its other columns are
    passed on.  Ranks follow a hash of the whole row, so equal rows may swap.
    """
    pieces = save_table(pieces)
    part = F.pmod(F.xxhash64(*pieces.columns), F.lit(RANK_PARTS))
    ranked = pieces.withColumn("_part", part).withColumn("_rank", F.row_number().over(
        Window.partitionBy("length", "_part").orderBy(F.xxhash64(*pieces.columns))))
    sizes = save_table(pieces.groupBy("length", part.alias("_part")).count())
    before = F.sum("count").over(Window.partitionBy("length").orderBy("_part")) - F.col("count")
    starts = sizes.select("length", "_part", before.alias("_before"))
    counts = np.zeros(capacity + 1, dtype=np.int64)
    for row in sizes.groupBy("length").sum("count").collect():  # at most one row a length
        counts[row[0]] = row[1]
    plan = plan_sequences(counts, capacity)
    ship_package(pieces.sparkSession)

    def place(batches):
        for batch in batches:
            *kept, length, rank = batch.columns
            found = plan.places(length.to_numpy(), rank.to_numpy())
            yield pa.RecordBatch.from_arrays([*kept, *map(pa.array, found)], names=names)

    names = [*pieces.columns, "sequence_id", "offset"]
    schema = ranked.select(*pieces.columns, F.lit(0).cast("long").alias("sequence_id"),
                           F.lit(0).cast("long").alias("offset")).schema
    return (ranked.join(starts, ["length", "_part"])
            .select(*pieces.columns, F.col("length").alias("_length"),
                    (F.col("_rank") - 1 + F.col("_before")).alias("_at"))
            .mapInArrow(place, schema))


def pack_documents(docs: DataFrame, tokenizer: str, end_id: int,
                   capacity: int = CAPACITY) -> DataFrame:
    """Token pieces of ``docs`` (see :func:`token_pieces`) with their places in sequences."""
    return pack(token_pieces(docs, tokenizer, end_id, capacity), capacity)


def sequences(placed: DataFrame) -> DataFrame:
    """(sequence_id, input_ids) from placed pieces that carry their ``ids``."""
    def read(rows: Rows) -> Rows:
        for sequence, parts in rows:
            ids = b"".join(part["ids"] for part in sorted(parts, key=lambda p: p["offset"]))
            yield sequence, np.frombuffer(ids, dtype="<u4").astype(np.int32).tolist()

    grouped = placed.groupBy("sequence_id").agg(F.collect_list(F.struct("offset", "ids")))
    return map_rows(grouped, "sequence_id long, input_ids array<int>", read, rows_per_batch=200)
