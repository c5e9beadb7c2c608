"""Token ids of whole texts, with exactly the ids of the tokenizers library, but faster.

Files of byte-level tokenizers are read by a faster encoder.  Tokenizers that
drop white space work word by word: most words repeat, and a table of those
already seen saves most calls.  Text that the faster encoders may read
differently goes to the tokenizers library itself.
"""

from __future__ import annotations

import json
import os
import re
from array import array
from collections.abc import Iterator
from functools import cache
from unicodedata import is_normalized

import numpy as np

from jobsight.llm.batches import keep_between_tasks

ID_TYPE = np.dtype("<u4")
# Marks that a tokenizer always parts from a letter before them.
_MARKS = ".,;:!?%*&#$|"
# How byte-level tokenizers split a text into words, and how they treat white space.
_WORDS = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+"
_SPACES = r"|\s+(?!\S)|\s+"
# Where white space stands alone, the simpler and faster pattern does the same.
_LONE_SPACES = r"|\s+"
_SPACES_TOGETHER, _VERY_LONG_SPACE = re.compile(r"\s\s"), re.compile(r"\s{1000}")


def byte_letters() -> dict[str, int]:
    """The letter that stands for each byte in a byte-level vocabulary: itself where it can be printed."""
    printed = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [byte for byte in range(256) if byte not in set(printed)]
    return {chr(byte): byte for byte in printed} | {chr(256 + nth): byte for nth, byte in enumerate(others)}


def byte_vocabulary(path: str) -> dict[bytes, int] | None:
    """The bytes of each id in a byte-level tokenizer file; None for another kind.

    Merges must be numbered in their order, as then the ids say all about them.
    """
    with open(path, encoding="utf-8") as file:
        told = json.load(file)
    model, letters = told["model"], byte_letters()
    merges = ["".join(pair if isinstance(pair, list) else pair.split(" ")) for pair in model.get("merges", ())]
    if (told["pre_tokenizer"] or {}).get("type") != "ByteLevel" or told["normalizer"] or \
            [model["vocab"].get(merged) for merged in merges] != [*range(256, 256 + len(merges))]:
        return None
    special = {token["content"] for token in told["added_tokens"]}
    return {bytes(letters[c] for c in token): n for token, n in model["vocab"].items() if token not in special}


class TextEncoder:
    """Ids of texts as little-endian unsigned 32-bit integers.

    ``path`` names a file of the tokenizers library.  ``table_mb`` bounds the
    table of known words; when full it drops those seen only once, which
    changes the speed but no id.
    """

    def __init__(self, path: str, table_mb: int = 200):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer

        self._tokenizer = Tokenizer.from_file(path)
        self._special = [token.content for token in self._tokenizer.get_added_tokens_decoder().values()]
        self._known: dict[str, bytes] = {}
        self._marks: dict[str, bytes] = {}
        self._again: set[str] = set()
        self._used, self._most = 0, table_mb * 1_000_000
        self._drops_spaces = self._ids([" a\n"]) == self._ids(["a"])
        self._lowers = self._ids(["AZ"]) == self._ids(["az"])
        self._byte_level = byte_level_encoders(path)
        self._plain_words = _word_encoder(path) if self._drops_spaces and self._lowers else None

    def encode(self, text: str | None) -> bytes:
        """All ids of ``text``; none for a NULL or empty text."""
        return self.encode_all([text])[0]

    def encode_all(self, texts: list[str | None]) -> list[bytes]:
        """Ids of each text.  Many short texts at once go faster than one by one."""
        texts = [text or "" for text in texts]
        if self._byte_level:
            return list(map(self._bytes_of, texts))
        if not self._drops_spaces:
            return self._ids(texts)
        if self._lowers:
            texts = [text.encode("utf-8", "replace").lower().decode() for text in texts]
        words = [text.replace("\n", " ").split(" ") for text in texts]
        self._learn(words)
        return [b"".join(map(self._known.__getitem__, each)) for each in words]

    def _bytes_of(self, text: str) -> bytes:
        lone, other = self._byte_level
        if not _SPACES_TOGETHER.search(text):
            encoding = lone
        elif not _VERY_LONG_SPACE.search(text):
            encoding = other
        else:
            return self._ids([text])[0]
        if any(token in text for token in self._special):
            return self._ids([text])[0]
        return encoding.encode_to_numpy(text).astype(ID_TYPE).tobytes()

    def _learn(self, texts: list[list[str]]) -> None:
        """Put every word in the table."""
        known, seen = self._known, set().union(*texts)
        new = seen.difference(known)
        self._again.update(seen - new)
        if self._used > self._most:
            kept = {word: known[word] for word in self._again}
            known.clear()
            if len(kept) * 500 < self._most:
                known.update(kept)
            self._again, self._used, new = set(), 250 * len(known), seen.difference(known)
        whole, marked = set(), []
        for word in new:
            bare = word.rstrip(_MARKS)
            # A letter must also be one in lower case, as some become a letter and a mark.
            if bare != word and bare[-1:].lower().isalpha():
                marked.append((word, bare))
                whole.add(bare)
            else:
                whole.add(word)
        words = whole.difference(known)
        if self._plain_words:
            plain = [word for word in words if _is_plain(word)]
            known.update(zip(plain, self._plain_words(plain), strict=True))
            words.difference_update(plain)
        others = list(words)
        known.update(zip(others, self._ids(others), strict=True))
        for word, bare in marked:
            marks = word[len(bare):]
            if marks not in self._marks:
                self._marks[marks] = self._ids([marks])[0]
            known[word] = known[bare] + self._marks[marks]
        self._used += 250 * (len(whole) + len(marked)) + 4 * sum(map(len, new))

    def _ids(self, texts: list[str]) -> list[bytes]:
        found = self._tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        return [array("I", e.ids).tobytes() for e in found]


def byte_level_encoders(path: str) -> tuple | None:
    """tiktoken encoders with a tokenizer file's ids: for texts where white space stands alone, and for all.

    None unless the file is a byte-level one.  Special tokens are plain text to them.
    """
    vocabulary = byte_vocabulary(path)
    if vocabulary is None:
        return None
    import tiktoken

    return tuple(tiktoken.Encoding("words", pat_str=_WORDS + spaces, mergeable_ranks=vocabulary, special_tokens={})
                 for spaces in (_LONE_SPACES, _SPACES))


def _is_plain(word: str) -> bool:
    """Whether the word is letters alone, which normalising leaves as they are."""
    return word.isalpha() and word == word.lower() and is_normalized("NFC", word)


def _word_encoder(path: str):
    """A faster encoder of many plain words with the file's ids; None if it doesn't mark the ends of words.

    The mark is written as a line break.  Each word's last id then is one that holds a line break.
    """
    with open(path, encoding="utf-8") as file:
        model = json.load(file)["model"]
    mark, letters = model.get("end_of_word_suffix"), byte_letters()
    merges = ["".join(pair if isinstance(pair, list) else pair.split(" ")) for pair in model.get("merges", ())]
    if not mark or [model["vocab"].get(merged) for merged in merges] != [*range(512, 512 + len(merges))]:
        return None
    import tiktoken

    vocabulary = {}
    for token, n in model["vocab"].items():
        word = token.removesuffix(mark)
        if n < 512 + len(merges):  # the rest are special tokens
            vocabulary[bytes(map(letters.__getitem__, word)) + b"\n" * (word != token)] = n
    encoding = tiktoken.Encoding("marked", pat_str=r"[^\n]*\n", mergeable_ranks=vocabulary, special_tokens={})
    ends = np.zeros(512 + len(merges), bool)
    ends[[n for token, n in vocabulary.items() if token.endswith(b"\n")]] = True

    def encode(words: list[str]) -> list[bytes]:
        ids = encoding.encode_to_numpy("".join([word + "\n" for word in words])).astype(ID_TYPE)
        stops, data = (4 * np.flatnonzero(ends[ids]) + 4).tolist(), ids.tobytes()
        return [data[a:b] for a, b in zip([0, *stops[:-1]], stops, strict=True)] if words else []

    return encode


@cache
def encoder(path: str) -> TextEncoder:
    """The process's encoder for ``path``: Python workers live on between tasks."""
    return TextEncoder(path)


keep_between_tasks(encoder.cache_clear)


def encode_rows(rows: Iterator[tuple], path: str, end_id: int,
                batch_chars: int = 400_000) -> Iterator[tuple]:
    """(key, ids) of every (key, text), each text's ids followed by ``end_id``."""
    encode, end = encoder(path).encode_all, array("I", [end_id]).tobytes()
    held, size = [], 0
    for row in rows:
        held.append(row)
        size += len(row[1] or "")
        if size >= batch_chars:
            yield from ((k, ids + end) for (k, _), ids in _encoded(held, encode))
            held, size = [], 0
    yield from ((k, ids + end) for (k, _), ids in _encoded(held, encode))


def _encoded(rows: list[tuple], encode) -> Iterator[tuple]:
    return zip(rows, encode([text for _, text in rows]), strict=True)
