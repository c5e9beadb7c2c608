"""Column expressions for text: trimming, keys, dates, casing and repair.

Everything here is a built-in Spark expression except NFKC normalisation,
which Spark lacks and which runs as an Arrow-batched pandas UDF, and
``normalized``, for text that such a function holds already.
"""

from __future__ import annotations

import re
import unicodedata

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import StringType
from pyspark.sql.functions import pandas_udf

# Unicode space separators removed by ``utrim``: U+0020, NBSP, U+2000 to
# U+200A and U+3000.  Tabs and newlines are kept.
SPACE_SEPARATORS = " \u00a0" + "".join(chr(c) for c in range(0x2000, 0x200B)) + "\u3000"

# Mojibake repairs applied in this order, one after the other: broken UTF-8
# read as Windows-1252, and the character each is replaced with (U+00AD is
# the invisible second character of the broken "í").  Because
# U+00E2 U+20AC (third pair) is a prefix of several later keys, those later
# keys never fire; that order is kept on purpose.
MOJIBAKE_REPAIRS = [
    ("â€™", "'"),
    ("â€œ", '"'),
    ("â€", '"'),
    ("â€“", "–"),
    ("â€”", "—"),
    ("â€¢", "•"),
    ("â€¦", "…"),
    ("Â", ""),
    ("â€‹", ""),
    ("â€Š", " "),
    ("Ã©", "é"),
    ("Ã¨", "è"),
    ("Ã¡", "á"),
    ("Ã ", "à"),
    ("Ã³", "ó"),
    ("Ã²", "ò"),
    ("Ã\u00ad", "í"),
    ("Ã±", "ñ"),
    ("Ã§", "ç"),
    ("Ã¼", "ü"),
    ("Ã¶", "ö"),
    ("Ã¤", "ä"),
]
# Page text taken from HTML uses only the first nine repairs.
HTML_TEXT_REPAIRS = MOJIBAKE_REPAIRS[:9]


# Every character Python's ``str.split()`` treats as whitespace: tab to
# carriage return, the four information separators U+001C to U+001F, space,
# U+0085, NBSP, U+1680, U+2000 to U+200A, U+2028, U+2029, U+202F, U+205F and
# U+3000.
WHITESPACE_CHARS = "".join(chr(c) for c in [
    0x09, 0x0A, 0x0B, 0x0C, 0x0D, 0x1C, 0x1D, 0x1E, 0x1F, 0x20, 0x85, 0xA0, 0x1680,
    *range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F, 0x205F, 0x3000])
# The same set as a regex class in RE2 syntax (for SQL engines).
WHITESPACE_CLASS = (r"[\t\n\x0B\f\r\x{1C}-\x{1F} \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}"
                    r"\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]")
# The same set for Spark's Java regexes: Unicode White_Space plus U+001C to
# U+001F.  A property class runs several times faster than the spelled-out
# class; patterns using it must start with the (?U) flag.
WS = r"[\s\x1C-\x1F]"
# Blank lines as Java's Unicode class finds them: Python's has U+001C to U+001F too.
BLANK_LINES = re.compile(r"\n[^\S\x1C-\x1F]*\n")


def _col(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def utrim(col: Column | str) -> Column:
    """Trim Unicode space separators (not tabs or newlines) from both ends."""
    return F.btrim(F.col(col) if isinstance(col, str) else col, F.lit(SPACE_SEPARATORS))


def blank_to_null(col: Column) -> Column:
    return F.when(col == F.lit(""), F.lit(None)).otherwise(col)


def strip_ws(col: Column | str) -> Column:
    """Strip all Unicode whitespace from both ends, like ``str.strip()``."""
    return F.btrim(_col(col), F.lit(WHITESPACE_CHARS))


def collapse_ws(col: Column | str) -> Column:
    """Collapse every run of whitespace to one space and strip the ends."""
    return F.btrim(F.regexp_replace(_col(col), f"(?U){WS}+", " "), F.lit(" "))


def split_ws(col: Column | str) -> Column:
    """Whitespace-separated words, like ``str.split()`` (no empty words)."""
    return F.filter(F.split(_col(col), f"(?U){WS}+"), lambda w: w != F.lit(""))


def is_blank(col: Column | str) -> Column:
    """True when NULL or only whitespace."""
    c = _col(col)
    return c.isNull() | c.rlike(f"(?U)^{WS}*$")


def md5_hex(col: Column) -> Column:
    """Lower-case hex MD5 of the UTF-8 bytes; NULL stays NULL."""
    return F.md5(col.cast("binary"))


def utc_date(ts: Column | str) -> Column:
    """Calendar date of a timestamp in UTC, whatever the session time zone."""
    c = F.col(ts) if isinstance(ts, str) else ts
    return F.date_from_unix_date(F.floor(F.unix_micros(c) / F.lit(86_400_000_000)).cast("int"))


def iso_monday(day: Column) -> Column:
    """Monday of the ISO week holding ``day`` (a date)."""
    return F.date_sub(day, (F.dayofweek(day) + F.lit(5)) % F.lit(7))


def month_start(day: Column) -> Column:
    return F.trunc(day, "month")


def repair_mojibake(col: Column, repairs=MOJIBAKE_REPAIRS) -> Column:
    """Apply the literal repairs in order, each to the result of the last."""
    out = col
    for bad, good in repairs:
        out = F.replace(out, F.lit(bad), F.lit(good))
    return out


def _nfkc(value):
    if value is None or value.isascii():
        return value
    return unicodedata.normalize("NFKC", value)


@pandas_udf(StringType())
def nfkc(texts: pd.Series) -> pd.Series:
    """Unicode NFKC normalisation (ASCII text passes unchanged)."""
    return texts.map(_nfkc, na_action="ignore")


def normalize_text(col: Column, repairs=MOJIBAKE_REPAIRS, blank_lines: str = r"\n\s*\n") -> Column:
    """Repair mojibake, NFKC, NBSP to space, squeeze spaces and tabs, strip.

    Runs of blank lines become one empty line.  NULL and '' pass through.
    """
    text = repair_mojibake(col, repairs)
    text = nfkc(text)
    text = F.replace(text, F.lit("\u00a0"), F.lit(" "))
    text = F.regexp_replace(text, r"[ \t]+", " ")
    text = F.regexp_replace(text, "(?U)" + blank_lines, "\n\n")
    text = strip_ws(text)
    return F.when(col.isNull() | (col == F.lit("")), col).otherwise(text)


def normalized(text: str, repairs=MOJIBAKE_REPAIRS) -> str:
    """:func:`normalize_text` of one value, for functions that read the text in Python anyway."""
    for bad, good in repairs:
        text = text.replace(bad, good)
    text = re.sub(r"[ \t]+", " ", _nfkc(text).replace("\u00a0", " "))
    return BLANK_LINES.sub("\n\n", text).strip(WHITESPACE_CHARS)


def absolute_url(href: Column, base_url: str) -> Column:
    """'/...' gets ``base_url`` prepended; 'http...' is kept; else NULL."""
    return (F.when(href.startswith("/"), F.concat(F.lit(base_url), href))
            .when(href.startswith("http"), href)
            .otherwise(F.lit(None).cast("string")))


def split_location(location: Column) -> Column:
    """Split 'City, Governorate, Country' right to left into a struct.

    The string is trimmed (NULL read as ''), split on ','; country is the
    last piece, governorate the second-last, city the third-last, each
    trimmed, with '' or a missing piece as NULL.  Earlier pieces are dropped.
    """
    parts = F.split(utrim(F.coalesce(location, F.lit(""))), ",", -1)
    n = F.size(parts)

    def piece(k: int) -> Column:
        value = utrim(F.when(n >= k, F.element_at(parts, -k)))
        return blank_to_null(value)

    return F.struct(piece(3).alias("city"), piece(2).alias("governorate"),
                    piece(1).alias("country"))


def skill_items(skills: Column) -> Column:
    """Items of a comma-joined skill string: split on ',', trimmed, blanks dropped."""
    return F.filter(F.transform(F.split(skills, ",", -1), lambda s: utrim(s)),
                    lambda s: s != F.lit(""))
