"""Secret scan against plain regular expressions.  All secrets here are made up for the tests."""

import random
import re
import zlib

from jobsight.llm.secrets import BASE_KINDS, KINDS, find_secrets, mask, mask_secrets, scan_secrets

ASSIGN = re.compile(r"(?:password|passwd|secret|token|api_?key)[\"']?\x20*[:=]\x20*[\"']?"
                    r"((?-i:[A-Za-z0-9+/_.=-]+))", re.IGNORECASE | re.ASCII)


def plain(text):
    found = [("assign", m.start(), m.end()) for m in ASSIGN.finditer(text) if len(m[1]) >= 6]
    found += [("access", m.start(), m.end()) for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 20]
    found += [("hex", m.start(), m.end()) for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 24]
    return sorted(found, key=lambda s: (s[1], KINDS.index(s[0])))


def checked(prefix, body):
    digits, value = "", zlib.crc32(body.encode())
    alphabet = "0123456789ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz"
    while value:
        value, digit = divmod(value, 62)
        digits = alphabet[digit] + digits
    return prefix + body + digits.rjust(6, "0")


def test_same_spans_as_plain_search():
    rng = random.Random(5)
    parts = ["password", "PassWord", "secret", "token", "tokentoken", "api_key", "APIKEY", "=", ":", " ", "'", '"',
             "abc123", "0123456789abcdef", "deadbeef", "AKIA", "ABCDEFGHIJ012345", "akia", "ſecret=", "K", "İ", "é",
             "\n", "x", "-", "token=secret=abcdefgh", "F" * 9]
    for _ in range(4000):
        text = "".join(rng.choice(parts) for _ in range(rng.randrange(14)))
        assert [s for s in find_secrets(text) if s[0] in BASE_KINDS] == plain(text), text


def test_checksum_decides():
    good = checked("ghp_", "a1B2" * 7 + "zz")
    wrong = good[:-1] + ("0" if good[-1] != "0" else "1")
    assert ("github", 2, 42) in find_secrets(f"x {good} y")
    assert not [s for s in find_secrets(f"x {wrong} y") if s[0] == "github"]
    assert [s[0] for s in find_secrets(checked("npm_", "Q" * 30))] == ["npm"]


def test_mask_covers_overlapping_spans():
    assert mask("a token=" + "0123456789abcdef" * 2 + " b") == "a [assign] b"
    assert mask(None) is None and mask("") == "" and mask("plain") == "plain"


def test_odd_rows_and_clashing_columns(spark):
    rows = [(1, None, "s", 0), (1, "", "s", 0), (None, "secret: abcdef", "s", 14), (2, "é" * 200_000 + "token=abcdef", "s", 7)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, spans string, n_chars long")
    got = sorted(((r.doc_id or 0, [(s.kind, s.start) for s in r.spans]) for r in scan_secrets(docs).collect()))
    assert got == [(0, [("assign", 0)]), (1, []), (1, []), (2, [("assign", 200_000)])]
    masked = mask_secrets(docs)
    assert masked.schema == docs.schema
    assert {(r.text or "")[-8:] for r in masked.collect()} == {"", "[assign]"}
    assert scan_secrets(docs.limit(0)).count() == 0
