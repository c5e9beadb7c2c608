"""Token ids, token files and packing: exact round trips and brute-force counts."""

import io
import os
import random
import zlib
from collections import defaultdict
from itertools import combinations_with_replacement

import numpy as np
import pytest
from tokenizers import Tokenizer

from jobsight.llm import packing, token_files
from jobsight.llm.tokenizing import TextEncoder

FILES = ["byte_bpe_50k.json", "word_bpe_49k.json"]


def path(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def ids_of(tokenizer, text, end):
    return tokenizer.encode(text or "", add_special_tokens=False).ids + [end]


@pytest.mark.parametrize("name", FILES)
def test_same_ids_as_whole_texts(name):
    rng = random.Random(2)
    parts = [" ", "  ", "\n", "\t", "a", "the", "don't", "'s", "1", "é", "é", "́", "!", ",", "\x1f", "\xa0",
             "Σ", "ΑΣ", "İ", "<|endoftext|>", "word", "Word.", "x|", "。", "漢字"]
    texts = ["".join(rng.choice(parts) for _ in range(rng.randrange(30))) for _ in range(3000)]
    whole = Tokenizer.from_file(path(name))
    want = [np.array(whole.encode(t, add_special_tokens=False).ids, "<u4").tobytes() for t in texts]
    assert TextEncoder(path(name)).encode_all(texts) == want
    assert [TextEncoder(path(name), table_mb=0).encode(t) for t in texts[:40]] == want[:40]


@pytest.mark.parametrize("ids", [[7], [0, 2**32 - 1], [5] * 4096, list(range(4096)), [3] * 4000 + [2**31] * 96])
def test_block_round_trip(ids):
    ids = np.array(ids, "<u4")
    assert (token_files.unpack_block(token_files.pack_block(ids)) == ids).all()


def test_file_reads_any_document():
    rng = np.random.default_rng(1)
    documents = [rng.integers(0, 50_000, n).astype("<u4") for n in (0, 3, 5000, 1, 70_000, 0, 12)]
    stream = io.BytesIO()
    writer = token_files.TokenFileWriter(stream)
    for key, ids in zip([None, *range(6)], documents, strict=True):
        writer.add(key, ids.tobytes())
    writer.close()
    file = token_files.TokenFile(stream, len(stream.getvalue()))
    assert file.keys == [None, 0, 1, 2, 3, 4, 5]
    for number in (4, 0, 6, 2, 5, 3, 1):
        assert (file.document(number) == documents[number]).all()


ROWS = [(5, "one two  three"), (3, None), (4, ""), (9, "long " * 3000), (7, "same"), (8, "same"), (None, "no key")]


def test_token_files_keep_order_and_ids(spark):
    docs = spark.createDataFrame([(*row, "x") for row in ROWS], "doc_id long, text string, ids string")
    files = token_files.write_token_files(docs, path(FILES[1]), end_id=2)
    got = {r.key: (r.start, bytes(r.ids)) for r in token_files.read_token_files(files).collect()}
    whole, start = Tokenizer.from_file(path(FILES[1])), 0
    for key, text in sorted(ROWS, key=lambda row: -1 if row[0] is None else row[0]):
        ids = np.array(ids_of(whole, text, 2), "<u4").tobytes()
        assert got[key] == (start, ids)
        start += len(ids) // 4
    empty = token_files.write_token_files(docs.limit(0), path(FILES[1]), end_id=2)
    assert token_files.read_token_files(empty).count() == 0


def test_packing_places_every_piece_once(spark):
    docs = spark.createDataFrame(ROWS * 3, "doc_id long, text string")
    whole = Tokenizer.from_file(path(FILES[0]))
    pieces = packing.token_pieces(docs, path(FILES[0]), 0, capacity=64, with_ids=True)
    rows = packing.pack(pieces, capacity=64).collect()
    want = sorted(zlib.crc32(np.array(ids_of(whole, text, 0), "<u4").tobytes()) for _, text in ROWS * 3 if len(text or "") < 50)
    assert sorted(r.ids_crc32 for r in rows if r.doc_id != 9) == want
    assert sum(r.length for r in rows if r.doc_id == 9) == 3 * len(ids_of(whole, ROWS[3][1], 0))
    by_sequence = defaultdict(list)
    for r in rows:
        by_sequence[r.sequence_id].append((r.offset, r.length))
    for places in by_sequence.values():
        end = 0
        for offset, length in sorted(places):
            assert offset == end
            end += length
        assert end <= 64
    made = packing.sequences(packing.pack(pieces, capacity=64)).collect()
    assert sum(len(r.input_ids) for r in made) == sum(r.length for r in rows)
    assert packing.pack(pieces.limit(0)).count() == 0


def test_filling_wastes_as_little_as_any():
    rng = np.random.default_rng(3)
    for _ in range(150):
        counts = np.zeros(41, int)
        np.add.at(counts, rng.integers(1, 41, rng.integers(1, 7)), 1)
        space = int(rng.integers(1, 40))
        have = np.repeat(np.arange(41), counts).tolist()
        best = max((sum(c) for n in range(len(have) + 1) for c in combinations_with_replacement(sorted(set(have)), n)
                    if sum(c) <= space and all(counts[x] >= c.count(x) for x in c)), default=0)
        found = packing.best_filling(counts, space)
        assert all(counts[n] >= found.count(n) for n in found)
        assert sum(found) == best


def test_few_very_frequent_lengths_fill_sequences():
    counts = np.zeros(2049, int)
    counts[[700, 337]] = 1000, 4000
    plan = packing.plan_sequences(counts)
    sequence, _ = plan.places(np.repeat([700, 337], [1000, 4000]), np.r_[:1000, :4000])
    assert len(np.unique(sequence)) == 1000  # each of 700 + 4 * 337 = 2048 tokens


def test_few_sequences():
    lengths = np.clip(np.random.default_rng(4).lognormal(6, 1, 50_000).astype(int), 1, 2048)
    plan = packing.plan_sequences(np.bincount(lengths, minlength=2049))
    rank = np.zeros(len(lengths), int)
    for length in np.unique(lengths):
        same = lengths == length
        rank[same] = np.arange(same.sum())
    sequence, _ = plan.places(lengths, rank)
    assert np.bincount(sequence, lengths).max() <= 2048
    assert len(np.unique(sequence)) <= 1.002 * lengths.sum() / 2048 + 1
