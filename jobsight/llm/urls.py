"""Parts of URLs as column expressions."""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column
from pyspark.sql import functions as F

_PARTS = r"(?s)^.*?://([^/?#]*)([^?#]*)(.*)$"


def host(url: Column) -> Column:
    """What follows the first ``://``, up to a slash, query or fragment, with A-Z in lower case.

    Empty for NULL and for texts without ``://``, as are the other parts.
    """
    found = F.regexp_extract(url, _PARTS, 1)
    return F.coalesce(F.translate(found, ascii_uppercase, ascii_lowercase), F.lit(""))


def path(url: Column) -> Column:
    """What follows the host, up to a query or fragment."""
    return F.coalesce(F.regexp_extract(url, _PARTS, 2), F.lit(""))


def sort_key(url: Column) -> Column:
    """The URL with its host's labels reversed, so that a domain's pages sort together."""
    labels = F.array_join(F.reverse(F.split(host(url), r"\.")), ",")
    return F.concat(labels, F.lit(")"), path(url), F.coalesce(F.regexp_extract(url, _PARTS, 3), F.lit("")))
