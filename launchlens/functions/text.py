"""Text helpers: local-currency labels and number formatting."""

from __future__ import annotations

import unicodedata
from functools import cache

from pyspark.sql import Column
from pyspark.sql import functions as F


def brl_label(value: Column, digits: int = 2) -> Column:
    """'R$12.345,68' style text: rounded half to even, '.' between thousands, ',' before decimals."""
    rounded = F.bround(value, digits)
    return F.concat(F.lit("R$"), F.translate(F.format_number(rounded, digits), ",.", ".,"))


def number_text(value: Column) -> Column:
    """A double as text, whole numbers without decimals ('4', '2.5')."""
    whole = value == F.floor(value)
    return F.when(whole, value.cast("long").cast("string")).otherwise(value.cast("string"))


@cache
def _accented() -> tuple[str, str]:
    """Letters that Unicode composes of a letter and accents, and in the same order the letters without them."""
    parts = {chr(c): unicodedata.normalize("NFD", chr(c)) for c in range(0xC0, 0x2000)}
    pairs = [(c, p[0]) for c, p in parts.items() if len(p) > 1 and all(unicodedata.combining(m) for m in p[1:])]
    return "".join(c for c, _ in pairs), "".join(p for _, p in pairs)


def address_key(address: Column) -> Column:
    """The letters and digits of an address in order, without case and accents; NULL if it has none.

    Accents may be composed with their letter or follow it; white space and punctuation don't matter.
    """
    plain = F.regexp_replace(F.translate(F.upper(address), *_accented()), r"[^\p{L}\p{N}]", "")
    return F.when(plain != "", plain)
