"""Strict typing of raw text fields, as built-in column expressions.

Every parser returns NULL for text it cannot read, never raises, so one bad
record cannot fail a job.  Patterns are checked first, then ``try_cast`` /
``try_to_date`` do the conversion, so a value is accepted only when it is
written in the expected form and fits the type.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

INTEGER_PATTERN = r"^-?[0-9]+\z"
DATE_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"
AMOUNT_PATTERN = r"^-?[0-9]+(\.[0-9]+)?\z"


def clean_text(c: Column) -> Column:
    """Trim spaces; empty text becomes NULL."""
    t = F.trim(c)
    return F.when(t != "", t)


def parse_long(text: Column) -> Column:
    """A plain base-10 integer that fits 64 bits, else NULL (text already cleaned)."""
    return F.when(text.rlike(INTEGER_PATTERN), text.try_cast("long"))


def parse_day(text: Column) -> Column:
    """A real calendar day written YYYY-MM-DD, else NULL (text already cleaned)."""
    return F.when(
        text.rlike(DATE_PATTERN) & (F.substring(text, 1, 4) != "0000"),
        F.try_to_date(text, "yyyy-MM-dd"),
    )


def is_amount(text: Column) -> Column:
    """Whether cleaned text is a decimal number: optional minus, digits, optional fraction."""
    return text.rlike(AMOUNT_PATTERN)


def amount_to_cents(text: Column) -> Column:
    """Round a decimal number written as text to cents, half away from zero.

    Only the third decimal decides the rounding, so the fraction is cut to
    three digits before the exact decimal cast; longer fractions therefore
    cannot be rounded twice.  NULL when the text is not a number or its
    integer part is too long for 35 digits.
    """
    whole = F.regexp_extract(text, r"^(-?[0-9]+)", 1)
    frac = F.regexp_extract(text, r"\.([0-9]+)$", 1)
    three = F.rpad(F.substring(frac, 1, 3), 3, "0")
    exact = F.concat(whole, F.lit("."), three).try_cast(DecimalType(38, 3))
    return F.when(is_amount(text), F.round(exact, 2).cast(DecimalType(38, 2)))


def without_prefix(text: Column, prefix: str) -> Column:
    """An integer without the letters written before it; other text stays as it is."""
    return F.regexp_replace(text, rf"^ *{prefix}([0-9]+) *\z", "$1")


def plain_day(text: Column) -> Column:
    """A day written DD/MM/YYYY, or YYYY-MM-DD with a time after a T, as YYYY-MM-DD; other text stays as it is."""
    turned = F.regexp_replace(text, r"^ *([0-9]{2})/([0-9]{2})/([0-9]{4}) *\z", "$3-$2-$1")
    time = r"T[0-9]{2}:[0-9]{2}(:[0-9]{2}(\.[0-9]+)?)?(Z|[+-][0-9]{2}:?[0-9]{2})?"
    return F.regexp_replace(turned, rf"^ *([0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}){time} *\z", "$1")


def plain_amount(text: Column) -> Column:
    """A number without commas between its thousands; other text stays as it is."""
    grouped = text.rlike(r"^ *-?[0-9]{1,3}(,[0-9]{3})+(\.[0-9]+)? *\z")
    return F.when(grouped, F.replace(text, F.lit(","), F.lit(""))).otherwise(text)
