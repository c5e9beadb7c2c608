"""Finding and masking secrets in texts.

One Aho-Corasick pass over the text finds the places where a secret can begin;
an anchored regular expression then reads the secret there and nowhere else.
Token formats that carry their own checksum are reported only if it holds.
"""

from __future__ import annotations

import re
import zlib
from functools import cache
from itertools import product

import ahocorasick
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from jobsight.llm.batches import Rows, map_column, map_rows

# Kinds in the order in which spans that start together are listed.
KINDS = ("assign", "access", "hex", "github", "npm")
BASE_KINDS = KINDS[:3]
ASSIGNED_NAMES = ("password", "passwd", "secret", "token", "apikey", "api_key")
CHECKED_PREFIXES = {"ghp_": "github", "gho_": "github", "ghu_": "github", "ghs_": "github",
                    "ghr_": "github", "npm_": "npm"}
SHORTEST_VALUE, SHORTEST_ACCESS, SHORTEST_HEX = 6, 20, 24
# Every hexadecimal run that is long enough begins with one of these grams.
HEX_DIGITS, HEX_GRAM = "0123456789abcdef", 4
SPANS = "array<struct<kind:string,start:int,end:int>>"

_PATTERNS = {
    "assign": re.compile(r"(password|passwd|secret|token|api_?key)[\"']?\x20*[:=]\x20*[\"']?"
                         r"((?-i:[A-Za-z0-9+/_.=-]+))", re.ASCII | re.IGNORECASE),
    "access": re.compile(r"AKIA[A-Z0-9]+"),
    "hex": re.compile(r"[0-9a-f]+"),
    "github": re.compile(r"gh[pousr]_[A-Za-z0-9]{36}(?![A-Za-z0-9])"),
    "npm": re.compile(r"npm_[A-Za-z0-9]{36}(?![A-Za-z0-9])"),
}
_BASE62 = "0123456789ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz"


@cache
def _keywords() -> ahocorasick.Automaton:
    """Keyword -> (kind, length), for lower-cased text."""
    words = {"".join(gram): "hex" for gram in product(HEX_DIGITS, repeat=HEX_GRAM)}
    words |= dict.fromkeys(ASSIGNED_NAMES, "assign") | {"akia": "access"} | CHECKED_PREFIXES
    automaton = ahocorasick.Automaton()
    for word, kind in words.items():
        automaton.add_word(word, (kind, len(word)))
    automaton.make_automaton()
    return automaton


def checksum_holds(token: str) -> bool:
    """Whether the last six characters are the CRC-32 (base 62) of those after the prefix."""
    body, check = token[4:-6], token[-6:]
    value, digits = zlib.crc32(body.encode()), ""
    while value:
        value, digit = divmod(value, 62)
        digits = _BASE62[digit] + digits
    return digits.rjust(6, "0") == check


def _lower(text: str) -> str:
    """Lower case with every character at its old place."""
    lowered = text.lower()
    if len(lowered) == len(text):
        return lowered
    return "".join(c.lower() if len(c.lower()) == 1 else c for c in text)


def find_secrets(text: str | None) -> list[tuple[str, int, int]]:
    """(kind, start, end) of every secret, by start and then kind; ends are exclusive.

    Matches of a kind are leftmost and do not overlap; a match that fails its
    length or checksum still uses up its characters, as a plain search would.
    Spans of different kinds may overlap.  No text gives no spans.
    """
    if not text:
        return []
    found, free = [], dict.fromkeys(KINDS, 0)
    for last, (kind, length) in _keywords().iter(_lower(text)):
        start = last + 1 - length
        if start < free[kind]:
            continue
        if kind == "hex" and start and text[start - 1] in HEX_DIGITS:
            continue  # inside a run that was read from its beginning
        match = _PATTERNS[kind].match(text, start)
        if match is None:
            continue
        free[kind] = match.end()
        if _accepted(kind, match):
            found.append((kind, start, match.end()))
    return sorted(found, key=lambda span: (span[1], KINDS.index(span[0])))


def _accepted(kind: str, match: re.Match) -> bool:
    if kind == "assign":
        return len(match[2]) >= SHORTEST_VALUE
    if kind == "access":
        return len(match[0]) >= SHORTEST_ACCESS
    if kind == "hex":
        return len(match[0]) >= SHORTEST_HEX
    return checksum_holds(match[0])


def scan_secrets(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """(key, spans) for every row of ``docs``; a NULL text has an empty list.

    Rows are scanned where they are read, so nothing is shuffled; repeated
    rows give repeated results, and other columns are not looked at.
    """
    def scan(rows: Rows) -> Rows:
        for row_key, value in rows:
            yield row_key, [dict(zip(("kind", "start", "end"), s, strict=True))
                            for s in find_secrets(value)]

    kind = docs.schema[key].dataType.simpleString()
    return map_rows(docs.select(key, text), f"`{key}` {kind}, spans {SPANS}", scan)


def mask(text: str | None) -> str | None:
    """The text with every secret replaced by ``[kind]``; overlapping ones by the first kind."""
    spans = find_secrets(text)
    if not spans:
        return text
    parts, done = [], 0
    for kind, start, end in spans:
        if start >= done:
            parts += [text[done:start], f"[{kind}]"]
        done = max(done, end)
    return "".join([*parts, text[done:]])


def mask_secrets(docs: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` with its secrets masked; every row and column stays.

    A column ``n_chars``, where there is one, keeps counting the characters.
    """
    masked = map_column(docs, text, mask)
    if "n_chars" in docs.columns:
        masked = masked.withColumn("n_chars", F.char_length(text).cast(docs.schema["n_chars"].dataType))
    return masked
