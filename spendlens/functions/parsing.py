"""Parsing of the raw text exports into typed values.

The exports hold every field as text.  These helpers turn that text into
typed columns with one rule each, using only built-in Spark expressions so
that they stay inside whole-stage code generation and behave the same on
batch and streaming frames.  A value that does not read is null; nothing
raises, whatever the ANSI setting.
"""

from __future__ import annotations

import sys
import unicodedata
from functools import lru_cache

from pyspark.sql import Column
from pyspark.sql import functions as F

# Shapes accepted by the parsers (Java regular expressions).
DATE_SHAPE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"
DECIMAL_SHAPE = r"^[+-]?[0-9]+(\.[0-9]+)?$"
INTEGER_SHAPE = r"^-?[0-9]+$"

# Exact decimal used while reading amounts: 20 integer and 18 fraction digits.
EXACT_DECIMAL = "decimal(38,18)"
# Money after rounding to cents; sums of it stay exact.
CENTS_DECIMAL = "decimal(20,2)"

# Default age bands: below 30, below 60, otherwise.
DEFAULT_AGE_BOUNDS = (30, 60)
DEFAULT_AGE_LABELS = ("jovem", "adulto", "idoso")


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def blank_to_null(c: Column | str) -> Column:
    """Empty text becomes null; anything else is kept as it is."""
    return F.nullif(_col(c), F.lit(""))


def strict_date(c: Column | str) -> Column:
    """Date of text that is exactly ``yyyy-MM-dd`` naming a real day, else null.

    Surrounding spaces, times, other separators, single-digit parts and
    impossible days (2023-02-29, 2024-13-01) all give null.
    """
    c = _col(c)
    shaped = (F.length(c) == 10) & c.rlike(DATE_SHAPE) & (F.substring(c, 1, 4) != "0000")
    return F.when(shaped, F.call_function("try_to_date", c, F.lit("yyyy-MM-dd")))


def _exact_decimal(c: Column | str) -> Column:
    trimmed = F.trim(_col(c))
    return F.when(trimmed.rlike(DECIMAL_SHAPE), trimmed.try_cast(EXACT_DECIMAL))


def amount_value(c: Column | str) -> Column:
    """Amount text read as a decimal number (sign, digits, optional fraction;
    surrounding spaces ignored) and returned as a double, else null."""
    return _exact_decimal(c).cast("double")


def amount_cents(c: Column | str) -> Column:
    """Amount text as an exact decimal rounded half up to cents, else null."""
    return F.round(_exact_decimal(c), 2).try_cast(CENTS_DECIMAL)


def double_cents(c: Column | str) -> Column:
    """A double amount rounded half up to cents as an exact decimal.

    The double is read through its shortest decimal text, so 10.005 gives
    10.01.  Null, NaN and infinite values give null.
    """
    return F.round(_col(c).try_cast(EXACT_DECIMAL), 2).try_cast(CENTS_DECIMAL)


def parse_age(c: Column | str) -> Column:
    """Age text that is, once trimmed, an optional minus and digits; else null."""
    trimmed = F.trim(_col(c))
    return F.when(trimmed.rlike(INTEGER_SHAPE), trimmed.try_cast("int"))


def age_band(
    age: Column | str,
    bounds: tuple[int, int] = DEFAULT_AGE_BOUNDS,
    labels: tuple[str, str, str] = DEFAULT_AGE_LABELS,
    null_label: str | None = None,
) -> Column:
    """Band of an age: ``labels[0]`` below ``bounds[0]``, ``labels[1]`` below
    ``bounds[1]``, ``labels[2]`` otherwise.  A null age takes the last band
    unless ``null_label`` is given."""
    age = _col(age)
    low, high = bounds
    young, adult, senior = labels
    band = F.when(age < low, F.lit(young)).when(age < high, F.lit(adult)).otherwise(F.lit(senior))
    if null_label is not None:
        band = F.when(age.isNull(), F.lit(null_label)).otherwise(band)
    return band


@lru_cache(maxsize=1)
def _accent_table() -> tuple[str, str]:
    """Characters whose canonical decomposition, without its marks, is one
    other character, and these characters. Derived from the Unicode database
    over all code points."""
    src, dst = [], []
    for ch in map(chr, range(0xC0, sys.maxunicode + 1)):
        parts = unicodedata.normalize("NFD", ch)
        if parts != ch:
            bare = [p for p in parts if unicodedata.category(p)[0] != "M"]
            if len(bare) == 1:
                src.append(ch)
                dst.append(bare[0])
    return "".join(src), "".join(dst)


def _open_hangul(c: Column) -> Column:
    """Text with Korean syllables written as their two or three letters."""

    def letter(first: int, count: int, at: Column) -> Column:
        return F.substring(F.lit("".join(map(chr, range(first, first + count)))), at.cast("int") + 1, F.lit(1))

    def opened(ch: Column) -> Column:
        at = F.ascii(ch) - 0xAC00
        last = F.when(at % 28 > 0, letter(0x11A8, 27, at % 28 - 1)).otherwise("")
        letters = F.concat(letter(0x1100, 19, F.floor(at / 588)), letter(0x1161, 21, F.floor(at % 588 / 28)), last)
        return F.when(ch.between("\uac00", "\ud7a3"), letters).otherwise(ch)

    return F.when(c.rlike("[\uac00-\ud7a3]"), F.array_join(F.transform(F.split(c, ""), opened), "")).otherwise(c)


def fold_text(c: Column | str) -> Column:
    """Folded form of a label: surrounding white space (Unicode spaces
    included) removed, accents and
    other combining marks dropped (as after NFD decomposition), lower case.

    'Saúde', 'saude' and ' SAUDE' all fold to 'saude'.  Null stays null.
    """
    src, dst = _accent_table()
    trimmed = F.regexp_replace(_col(c), r"(?U)^\s+|\s+$", "")
    bare = F.regexp_replace(trimmed, r"\p{M}", "")
    return F.lower(_open_hangul(F.translate(bare, src, dst)))


def utc_date(ts: Column | str) -> Column:
    """Calendar date of a timestamp in UTC, whatever the session time zone."""
    seconds = F.unix_seconds(_col(ts))
    return F.date_from_unix_date(F.floor(seconds / 86400).cast("int"))


def utc_hour_start(ts: Column | str) -> Column:
    """Timestamp truncated to the start of its UTC hour."""
    seconds = F.unix_seconds(_col(ts))
    return F.timestamp_seconds(F.floor(seconds / 3600) * 3600)
