"""Normalised text keys for matching dirty values.

All of these are built-in Spark expressions, evaluated on the executors
inside whole-stage code generation.
"""

from __future__ import annotations

import unicodedata

from pyspark.sql import Column
from pyspark.sql import functions as F

from almacen.functions.numbers import strip_outer_space


def _accent_table() -> tuple[str, str]:
    """Accented Latin letters (U+00C0..U+024F and U+1E00..U+1EFF) and their unaccented base letters.

    Derived from Unicode canonical decomposition, so the table follows a rule
    rather than a hand-written list.
    """
    src, dst = [], []
    for code in (*range(0x00C0, 0x0250), *range(0x1E00, 0x1F00)):
        ch = chr(code)
        base = unicodedata.normalize("NFD", ch)[0]
        if base != ch and base.isascii() and base.isalpha():
            src.append(ch)
            dst.append(base)
    return "".join(src), "".join(dst)


_ACCENTED, _UNACCENTED = _accent_table()


def squeeze_spaces(col: Column) -> Column:
    """Trim outer white space and collapse inner runs to one space."""
    return F.regexp_replace(strip_outer_space(col), r"\s+", " ")


def strip_accents(col: Column) -> Column:
    """Replace accented Latin letters with their base letter and drop combining marks."""
    return F.regexp_replace(F.translate(col, _ACCENTED, _UNACCENTED), r"\p{M}+", "")


def carrier_key(col: Column) -> Column:
    """Canonical carrier key: squeezed, lower-cased, accents removed; any Unicode space is white space."""
    spaced = F.regexp_replace(col, r"[\s\p{Z}\x{85}]+", " ")
    return strip_accents(F.lower(squeeze_spaces(spaced)))


def email_key(col: Column) -> Column:
    """Email trimmed and lower-cased; null or empty gives null."""
    key = F.lower(strip_outer_space(col))
    return F.when(key != "", key)


def phone_key(col: Column) -> Column:
    """The last eight digits of a phone; fewer than eight digits gives null."""
    digits = F.regexp_replace(col, r"[^0-9]", "")
    return F.when(F.length(digits) >= 8, F.substring(digits, -8, 8))


def well_formed_email(trimmed: Column) -> Column:
    """One @, a non-empty local part, and a dotted domain without empty labels or spaces."""
    return trimmed.rlike(r"^[^@]+@[^@\s.]+(\.[^@\s.]+)+$")
