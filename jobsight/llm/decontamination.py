"""Finding benchmark items, also paraphrased ones, in the documents of a corpus.

Passages are compared with the items in a latent space: a randomised singular
value decomposition of the corpus's TF-IDF passages, whose sums are taken over
partitions.  Passages close to an item, or to a passage of a long one, are then
read word by word: enough of the item must occur there in order, and so must its
answer, the last words.  Items of a few words must occur as they are.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from jobsight.llm.batches import Rows, map_rows
from jobsight.session import save_table, ship_package

# Words are counted in hashed columns and projected to this many dimensions.
COLUMNS, DIMENSIONS, OVERSAMPLED = 8192, 128, 16
PASSAGE_WORDS, PASSAGE_STEP = 32, 8
# For an item as long as a passage; others have less in common with one, see _least_cosine().
LEAST_COSINE = 0.2
# Share of an item's words that must occur in order, and of its answer's.
LEAST_COMMON, ANSWER_WORDS, LEAST_ANSWER = 0.6, 5, 0.4
# Shorter items are matched exactly.
LEAST_ITEM_WORDS = 8
# Words summed up at once while the space is fitted, in whole passages: as many as a core's cache holds.
WORDS_AT_ONCE = 32 * PASSAGE_WORDS
# Items in memory at once; more are searched for in turns.
ITEMS_AT_ONCE = 4096
_SUM_BLOCKS = 256
_MARKS = b".,;:!?\"'()[]|*%#$&"


# Words are hashed all at once, as sums of a number for each byte times a power for its place.
_SPACES = np.isin(np.arange(256), list(b" \t\n\r\v\f"))
_RANDOM = np.random.default_rng(5)
_BYTES = np.where(_SPACES, 0, _RANDOM.integers(1, 2**63, 256, np.uint64)).astype(np.uint64)
_FACTOR, _BYTES_AT_ONCE = 0x9E3779B97F4A7C15, 1 << 16
_POWERS = np.cumprod(np.full(2 * _BYTES_AT_ONCE, _FACTOR, np.uint64))
_PLACES = _POWERS[:4096]
# Powers run on through the text; a word's start takes back what came before it.
_BACK = np.append(np.uint64(1), np.cumprod(np.full(2 * _BYTES_AT_ONCE - 1, pow(_FACTOR, -1, 2**64), np.uint64)))


def _words(text: str | None) -> np.ndarray:
    """64-bit hashes of the words without case or punctuation marks."""
    data = (text or "").encode("utf-8", "replace").translate(None, _MARKS).lower()
    found, start = [], 0
    while start < len(data):
        end = start + _BYTES_AT_ONCE
        end = len(data) if end >= len(data) else (data.find(b" ", end) + 1 or len(data))
        found.append(_hash(np.frombuffer(data, np.uint8, end - start, start)))
        start = end
    return np.concatenate(found) if found else np.empty(0, np.uint64)


def _hash(data: np.ndarray) -> np.ndarray:
    inside = ~_SPACES[data]
    starts = np.flatnonzero(inside & np.append(True, ~inside[:-1]))
    if not len(starts):
        return np.empty(0, np.uint64)
    sizes = np.diff(starts, append=len(data))
    if len(data) <= len(_POWERS) and sizes.max() <= len(_PLACES):
        hashes = np.add.reduceat(_BYTES[data] * _POWERS[:len(data)], starts) * _BACK[starts]
    else:  # very long words use the powers again
        place = np.arange(starts[0], len(data)) - np.repeat(starts, sizes)
        hashes = np.add.reduceat(_BYTES[data[starts[0]:]] * _PLACES[place & 4095], starts - starts[0])
    return (hashes ^ hashes >> np.uint64(29)) * _PLACES[0] ^ hashes >> np.uint64(32)


@dataclass
class LatentSpace:
    """``weights`` projects a word's column to the latent dimensions, its IDF included."""

    weights: np.ndarray

    def passages(self, words: np.ndarray) -> np.ndarray:
        """Unit vectors of the passages that begin at every ``PASSAGE_STEP``th word."""
        steps = ceil(len(words) / PASSAGE_STEP)
        each = np.zeros((steps * PASSAGE_STEP, self.weights.shape[1]), np.float32)
        np.take(self.weights, words % np.uint64(COLUMNS), axis=0, out=each[:len(words)])
        sums = each.reshape(steps, PASSAGE_STEP, -1).sum(axis=1)
        parts = PASSAGE_WORDS // PASSAGE_STEP
        whole = sums[:max(1, steps - parts + 1)].copy()
        for part in range(1, min(parts, steps)):
            whole += sums[part:part + len(whole)]
        return _unit(whole)

    def whole(self, words: np.ndarray) -> np.ndarray:
        return _unit(self.weights[words % np.uint64(COLUMNS)].sum(axis=0, keepdims=True))[0]


def _unit(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-9)


def fit_space(docs: DataFrame, text: str = "text") -> LatentSpace | None:
    """The leading singular directions of the passages' TF-IDF matrix; None for a corpus without words.

    One pass gives each column's document frequency over all texts and the
    product of the passage matrix's square with random vectors, over all passages.  The weights
    are put in afterwards, which only changes what the random vectors were.
    """
    random = np.random.default_rng(11).normal(size=(COLUMNS, DIMENSIONS + OVERSAMPLED)).astype(np.float32)
    ship_package(docs.sparkSession)

    def add_passages(total: np.ndarray, held: list[np.ndarray]) -> None:
        columns = np.concatenate(held)
        counts = [ceil(len(part) / PASSAGE_WORDS) for part in held]
        passage = np.concatenate([np.arange(len(part)) // PASSAGE_WORDS + end - count
                                  for part, count, end in zip(held, counts, np.cumsum(counts), strict=True)])
        own = np.unique(columns)
        place = np.searchsorted(own, columns)
        matrix = np.bincount(passage * len(own) + place, minlength=sum(counts) * len(own))
        matrix = matrix.reshape(-1, len(own)).astype(np.float32)
        total[own, :-2] += matrix.T @ (matrix @ random[own])

    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total, frequency = np.zeros((COLUMNS, random.shape[1] + 2), np.float32), np.zeros(COLUMNS, np.int64)
        held, size = [], 0
        for batch in batches:
            for value in batch.column(0):
                columns = (_words(value.as_py()) % np.uint64(COLUMNS)).astype(np.int64)
                if not len(columns):
                    continue
                present = np.zeros(COLUMNS, bool)
                present[columns] = True
                frequency += present
                total[0, -2] += 1  # documents
                for start in range(0, len(columns), WORDS_AT_ONCE):
                    held.append(columns[start:start + WORDS_AT_ONCE])
                    size += len(held[-1])
                    if size >= WORDS_AT_ONCE:
                        add_passages(total, held)
                        held, size = [], 0
        if held:
            add_passages(total, held)
        total[:, -1] = frequency
        parts = np.split(total, _SUM_BLOCKS)
        yield pa.RecordBatch.from_pydict({"block": range(_SUM_BLOCKS), "sums": [p.tobytes() for p in parts]},
                                         pa.schema([("block", pa.int64()), ("sums", pa.binary())]))

    def add(table: pa.Table) -> pa.Table:
        total = sum(np.frombuffer(s.as_py(), np.float32).astype(float) for s in table["sums"])
        return pa.table({"block": table["block"][:1], "sums": pa.array([total.tobytes()], pa.binary())})

    schema = "block long, sums binary"
    found = (docs.select(text).mapInArrow(sums, schema)
             .groupBy("block").applyInArrow(add, schema).orderBy("block").toArrow())
    if not len(found):
        return None
    total = np.concatenate([np.frombuffer(s.as_py()) for s in found["sums"]]).reshape(COLUMNS, -1)
    documents, frequency, product = total[0, -2], total[:, -1], total[:, :-2]
    if not product.any():
        return None
    idf = np.log((documents + 1) / (frequency + 0.5))
    # The square S of the weighted matrix is close to Y (R'Y)^-1 Y' with Y = S R.
    y, r = idf[:, None] * product, random / idf[:, None]
    core = r.T @ y
    values, vectors = np.linalg.eigh((core + core.T) / 2)
    good = values > values[-1] * 1e-6
    directions, singular, _ = np.linalg.svd(y @ (vectors[:, good] / np.sqrt(values[good])), full_matrices=False)
    kept = slice(0, DIMENSIONS)
    # Equal spread in every direction keeps frequent words from ruling the cosine.
    weights = idf[:, None] * directions[:, kept] / np.maximum(singular[kept], singular[0] * 1e-6)
    return LatentSpace((weights / np.abs(weights).max()).astype(np.float32))


def common_in_order(masks: dict[int, int], length: int, text: list[int]) -> int:
    """Length of the longest common subsequence of ``text`` and an item given by its words' places.

    ``masks`` maps each word to a number with the bits of its places set.
    """
    everywhere = (1 << length) - 1
    free = everywhere
    for word in text:
        if word in masks:
            taken = free & masks[word]
            free = ((free + taken) | (free - taken)) & everywhere
    return length - free.bit_count()


def _masks(words: list[int]) -> dict[int, int]:
    masks: dict[int, int] = {}
    for place, word in enumerate(words):
        masks[word] = masks.get(word, 0) | 1 << place
    return masks


def find_items(docs: DataFrame, items: DataFrame, key: str = "doc_id", text: str = "text",
               item_key: str = "item_id", item_text: str = "text",
               space: LatentSpace | None = None) -> DataFrame:
    """(key, item_key, common) for every document in which an item occurs, and the share of it there.

    Whole texts are searched, NULL and empty ones hold nothing.  Repeated rows
    give repeated results, repeated items one each.  ``space`` is fitted on
    ``docs`` unless given.
    """
    kinds = f"`{key}` {docs.schema[key].dataType.simpleString()}, " \
            f"`{item_key}` {items.schema[item_key].dataType.simpleString()}, common double"
    space = space or fit_space(docs, text)
    turns = ceil(items.count() / ITEMS_AT_ONCE)
    found = docs.sparkSession.createDataFrame([], kinds)
    if space is None:
        return found
    for turn in range(turns):
        own = F.pmod(F.xxhash64(item_key, item_text), F.lit(turns)) == turn
        searched = [(row[0], _words(row[1])) for row in items.where(own).select(item_key, item_text).collect()]
        searched = [(k, words) for k, words in searched if len(words)]
        if searched:
            search = _search(space, searched)
            found = found.unionByName(map_rows(docs.select(key, text), kinds, search))
    return found


def _parts(words: np.ndarray) -> list[np.ndarray]:
    """The item itself, or overlapping passages of one that is much longer than a passage."""
    last = len(words) - PASSAGE_WORDS
    if last <= PASSAGE_WORDS:
        return [words]
    return [words[at:at + PASSAGE_WORDS] for at in (*range(0, last, PASSAGE_WORDS // 2), last)]


def _least_cosine(size: int) -> float:
    """A copy of ``size`` words and a passage have a cosine of about the root of their lengths' ratio."""
    return LEAST_COSINE * (min(size, PASSAGE_WORDS) / max(size, PASSAGE_WORDS)) ** 0.5


def _runs(words: np.ndarray, size: int) -> np.ndarray:
    """Hashes of all runs of ``size`` words."""
    count = max(0, len(words) - size + 1)
    return sum((words[at:at + count] * _PLACES[at] for at in range(size)), np.zeros(count, np.uint64))


def _search(space: LatentSpace, items: list[tuple]):
    """Finds ``items`` of (key, words) in rows of (key, text)."""
    short = _search_short([item for item in items if len(item[1]) < LEAST_ITEM_WORDS])
    long = _search_long(space, [item for item in items if len(item[1]) >= LEAST_ITEM_WORDS])

    def search(rows: Rows) -> Rows:
        for row_key, value in rows:
            text = _words(value)
            for item_key, share in (*short(text), *long(text)):
                yield row_key, item_key, share

    return search


def _search_short(items: list[tuple]):
    wanted: dict[int, dict[int, list]] = {}
    for key, words in items:
        wanted.setdefault(len(words), {}).setdefault(int(_runs(words, len(words))[0]), []).append(key)
    hashes = {size: np.array(list(keys), np.uint64) for size, keys in wanted.items()}

    def search(text: np.ndarray) -> Iterator[tuple]:
        for size, own in hashes.items():
            for found in np.intersect1d(own, _runs(text, size)).tolist():
                yield from ((key, 1.0) for key in wanted[size][found])

    return search


def _search_long(space: LatentSpace, items: list[tuple]):
    if not items:
        return lambda text: ()
    parts = [_parts(words) for _, words in items]
    vectors = np.array([space.whole(part) for own in parts for part in own]).T.copy()
    least = np.array([_least_cosine(len(part)) for own in parts for part in own], np.float32)
    owners = np.repeat(np.arange(len(items)), [len(own) for own in parts])
    words = [each.tolist() for _, each in items]
    whole, answers = [_masks(each) for each in words], [_masks(each[-ANSWER_WORDS:]) for each in words]
    vocabulary, places = np.unique(np.concatenate([each for _, each in items]), return_inverse=True)
    sizes = np.array([len(each) for each in words])
    firsts = np.cumsum(sizes) - sizes
    reach = int(sizes.max()) + PASSAGE_WORDS

    def places_of(text: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(word of an item, place in the text) of every such word, by number in the vocabulary and place."""
        at = np.minimum(np.searchsorted(vocabulary, text), len(vocabulary) - 1)
        own = np.flatnonzero(vocabulary[at] == text)
        order = np.argsort(at[own], kind="stable")
        return at[own][order], own[order]

    def possible(seen: np.ndarray) -> np.ndarray:
        """Whether enough of each item's words are among those ``seen``, in whatever order."""
        known = np.zeros(len(vocabulary), bool)
        known[seen] = True
        return np.add.reduceat(known[places], firsts, dtype=np.int64) >= LEAST_COMMON * sizes

    def words_of(own: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The words of the items ``own``, by number in the vocabulary, and where each item's begin."""
        starts = np.cumsum(sizes[own]) - sizes[own]
        return places[np.arange(sizes[own].sum()) + np.repeat(firsts[own] - starts, sizes[own])], starts

    def enough(seen: np.ndarray, at: np.ndarray, own: np.ndarray, low: np.ndarray, high: np.ndarray) -> np.ndarray:
        """The same for items ``own`` between the places ``low`` and ``high`` of the text, all pairs at once.

        The text is first taken in 64 parts, which a number's bits can stand for.
        """
        one, span = np.uint64(1), int(high.max()) + 1
        length = max(span, int(at.max()) + 1)

        def part_of(place: np.ndarray) -> np.ndarray:
            return (place * 64 // length).astype(np.uint64)

        begins = np.flatnonzero(np.diff(seen, prepend=-1))
        parts = np.zeros(len(vocabulary), np.uint64)
        parts[seen[begins]] = np.bitwise_or.reduceat(one << part_of(at), begins)
        a, b = part_of(low), part_of(high - 1)
        near = ((one << b) - one | one << b) ^ ((one << a) - one)
        word, starts = words_of(own)
        found = parts[word] & np.repeat(near, sizes[own]) != 0
        good = np.add.reduceat(found, starts, dtype=np.int64) >= LEAST_COMMON * sizes[own]
        if good.any():
            own, low, high = own[good], low[good], high[good]
            word, starts = words_of(own)
            # The first place from ``low`` on at which the text has the word.
            keys = np.append(seen * span + np.minimum(at, span - 1), np.iinfo(np.int64).max)
            word *= span
            found = keys[np.searchsorted(keys, word + np.repeat(low, sizes[own]))] < word + np.repeat(high, sizes[own])
            good[good] = np.add.reduceat(found, starts, dtype=np.int64) >= LEAST_COMMON * sizes[own]
        return good

    def common(item: int, text: list[int]) -> float:
        """Share of the item that occurs in order, or 0 if it is too little or lacks the answer."""
        share = common_in_order(whole[item], len(words[item]), text) / len(words[item])
        last = common_in_order(answers[item], ANSWER_WORDS, text) / ANSWER_WORDS
        return share if share >= LEAST_COMMON and last >= LEAST_ANSWER else 0.0

    def search(text: np.ndarray) -> Iterator[tuple]:
        best: dict[int, float] = {}
        # Long texts in stretches, so that memory stays bounded.
        for start in range(0, len(text), 64 * PASSAGE_WORDS):
            end = start + 65 * PASSAGE_WORDS
            # An item near the border may lie mostly beyond it.
            before = max(0, start - reach)
            seen, at = places_of(text[before:end + reach])
            own = np.flatnonzero(possible(seen)[owners])
            if not len(own):
                continue
            passages, found = np.nonzero(space.passages(text[start:end]) @ vectors[:, own] >= least[own])
            if not len(found):
                continue
            passage, item = np.divmod(np.unique(passages * len(items) + owners[own[found]]), len(items))
            first = start + passage * PASSAGE_STEP
            low, high = np.maximum(0, first - sizes[item]), first + PASSAGE_WORDS + sizes[item]
            good = enough(seen, at, item, low - before, high - before)
            for nth, a, b in zip(item[good].tolist(), low[good].tolist(), high[good].tolist(), strict=True):
                if best.get(nth, 0.0) < 1.0:
                    share = common(nth, text[a:b].tolist())
                    if share:
                        best[nth] = max(best.get(nth, 0.0), share)
        for item, share in best.items():
            yield items[item][0], share

    return search


def drop_contaminated(docs: DataFrame, items: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``docs`` without the documents in which a benchmark item occurs."""
    found = save_table(find_items(docs, items, key, text).select(key).distinct())
    return docs.join(found, key, "left_anti")
