"""Token alignment and its corpus-wide counts against plain Python."""

import os
import random
from collections import defaultdict
from hashlib import sha256

import numpy as np
import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from jobsight.llm import alignment
from jobsight.llm.tokenizing import byte_letters

FIRST, SECOND = (os.path.join(os.environ["TOKENIZER_DIR"], name) for name in ("byte_bpe_50k.json", "piece_bpe_32k.model"))


def plain(texts):
    """(n_a, n_b, n_groups, n_links, n_best, count_sum, sha256) of every text."""
    first, second = Tokenizer.from_file(FIRST), SentencePieceProcessor(model_file=SECOND)
    first.encode_special_tokens = True
    letters, found, holding = byte_letters(), [], defaultdict(set)
    for nth, text in enumerate(texts):
        groups, links = [], []
        if text:
            a = [(n, bytes(letters[c] for c in first.id_to_token(n)))
                 for n in first.encode(" " + text, add_special_tokens=False).ids]
            b = [(n, bytes([int(p[3:5], 16)]) if second.is_byte(n) else p.replace("▁", " ").encode())
                 for n in second.encode(text) for p in [second.id_to_piece(n)]]
            if b"".join(t for _, t in a) == b"".join(t for _, t in b) == (" " + text).encode():
                own, ends = ([], []), [0, 0]
                sides = [list(a), list(b)]
                while sides[0] or sides[1]:
                    side = 0 if ends[0] <= ends[1] and sides[0] else 1
                    n, token = sides[side].pop(0)
                    own[side].append(n)
                    ends[side] += len(token)
                    if ends[0] == ends[1]:
                        groups.append(own)
                        own = [], []
                links = [(x, y) for xs, ys in groups for x in xs for y in ys]
        for link in links:
            holding[link].add(nth)
        written = ";".join("|".join(",".join(map(str, ids)) for ids in group) for group in groups)
        found.append((sum(len(x) for x, _ in groups), sum(len(y) for _, y in groups), len(groups), links,
                      sha256(written.encode()).hexdigest() if groups else ""))
    most = defaultdict(int)
    for (x, _), documents in holding.items():
        most[x] = max(most[x], len(documents))
    for n_a, n_b, n_groups, links, digest in found:
        counts = [len(holding[link]) for link in links]
        best = sum(most[x] == count for (x, _), count in zip(links, counts, strict=True))
        yield n_a, n_b, n_groups, len(links), best, sum(counts), digest


def texts():
    rng = random.Random(5)
    parts = ["the ", "anticonstitutional", " ", "\n", "é", "漢字", "🙂", "<s>", "<|endoftext|>", "<0x41>", "Ab1", "...", "\x00", "\t"]
    made = ["".join(rng.choice(parts) for _ in range(rng.randrange(1, 30))) for _ in range(150)]
    return [*made, *made[:20], None, "", " ", "a ▁ b", "a" * 3001, "́" * 50, "the cat " * 3000]


@pytest.mark.parametrize("small", [False, True])
def test_equals_plain_counts(spark, monkeypatch, small):
    if small:  # many runs, merged in several rounds, and groups counted by distinct ids
        for name, value in {"RUN_LINKS": 50, "BATCH_CHARS": 40, "RUNS_AT_ONCE": 3, "_LARGE_GROUP": 2}.items():
            monkeypatch.setattr(alignment, name, value)
    rows = [(nth, text, "x") for nth, text in enumerate(texts())]
    docs = spark.createDataFrame(rows, "doc_id long, text string, run string").repartition(3)
    found = sorted(map(tuple, alignment.align_tokenizers(docs, FIRST, SECOND).collect()))
    assert found == [(nth, *want) for nth, want in enumerate(plain([text for _, text, _ in rows]))]


def test_no_rows_and_null_keys(spark):
    docs = spark.createDataFrame([(None, "a b"), (None, "a b")], "doc_id long, text string")
    assert [r.count_sum for r in alignment.align_tokenizers(docs, FIRST, SECOND).collect()] == [4, 4]
    assert alignment.align_tokenizers(docs.limit(0), FIRST, SECOND).count() == 0


def test_pairs_by_id(spark):
    docs = spark.createDataFrame([(1, "a b"), (2, "a c")], "doc_id long, text string")
    counted = alignment.count_pairs(alignment.spill_runs(docs, FIRST, SECOND).where("part IS NOT NULL"))
    first, second = Tokenizer.from_file(FIRST), SentencePieceProcessor(model_file=SECOND)
    found = {(first.id_to_token(r.a)[-1], second.id_to_piece(r.b)[-1], r.documents, r.best)
             for r in alignment.linked_ids(counted).collect()}
    assert found == {("a", "a", 2, True), ("b", "b", 1, True), ("c", "c", 1, True)}


def test_merge_of_sorted_runs():
    runs = [(np.array([1 << 16, 1 << 16 | 4, 9 << 16]), np.array([1, 2, 3])), (np.array([1 << 16 | 4]), np.array([5]))]
    assert [(p.tolist(), c.tolist()) for p, c in alignment.merge(runs)] == [([65536, 65540], [1, 7]), ([589824], [3])]
