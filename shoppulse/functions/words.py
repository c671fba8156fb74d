"""Word matching for product search: words are maximal runs of letters or digits."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_NOT_WORD = r"[^\p{L}\p{N}]+"


def words(text: Column) -> Column:
    """Distinct lower-cased words of the text; null for null text."""
    parts = F.split(F.lower(text), _NOT_WORD)
    return F.array_distinct(F.filter(parts, lambda w: w != F.lit("")))


def contains_all(text: Column, keyword: str) -> Column:
    """True when every white-space-separated part of ``keyword`` occurs anywhere in ``text``.

    Case does not matter and no character is a wildcard. A blank keyword matches every row,
    including a null text.
    """
    found = F.lit(True)
    for part in (keyword or "").split():
        found = found & F.coalesce(F.contains(F.lower(text), F.lower(F.lit(part))), F.lit(False))
    return found


def has_all_words(text: Column, keyword: str) -> Column:
    """True when every word of ``keyword`` is a word of ``text``.

    An empty or blank keyword matches every row, including a null text.
    """
    wanted = words(F.lit(keyword or ""))
    have = words(text)
    return F.forall(wanted, lambda w: F.array_contains(have, w))
