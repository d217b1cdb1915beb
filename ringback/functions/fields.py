"""Parsing of dump lines: end-stripping, splitting, validation and typing.

A dump line is ``time,calling,called,event_type,service_key,basic_service_code``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters stripped from both ends of a line: space, tab, LF, CR, VT and FF.
# Other Unicode spaces (such as a no-break space) are kept.
STRIP_CHARS = " \t\n\r\x0b\x0c"

GOOD = "good"
TOO_SHORT = "too_short"
TOO_LONG = "too_long"
SURPLUS = "surplus"

# The text that stands for a NULL value in a dump field.
NULL_MARK = "\\N"

# A decimal number: optional sign, digits with an optional fraction, optional exponent.
DECIMAL_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\z"
# An integer: optional sign and digits.
INTEGER_PATTERN = r"^[+-]?[0-9]+\z"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_line(value) -> Column:
    return F.btrim(_col(value), F.lit(STRIP_CHARS))


def split_fields(value) -> Column:
    """Fields of a line: strip the ends, split on every comma, keep empty fields."""
    return F.split(strip_line(value), ",", -1)


def line_status(fields) -> Column:
    """'good' (six non-empty), 'too_short' (six with an empty one), 'surplus' (7 or 8), else 'too_long'."""
    f = _col(fields)
    n = F.size(f)
    return (
        F.when((n == 6) & ~F.array_contains(f, ""), F.lit(GOOD))
        .when(n == 6, F.lit(TOO_SHORT))
        .when((n == 7) | (n == 8), F.lit(SURPLUS))
        .otherwise(F.lit(TOO_LONG))
    )


def repair_fields(fields) -> Column:
    """Delete the surplus fields at their fixed positions.

    Seven fields lose the fourth; eight fields lose the third and then the
    fourth of the remaining seven (the fifth of the original).  Other widths are
    returned unchanged.
    """
    f = _col(fields)
    n = F.size(f)
    return (
        F.when(n == 7, F.filter(f, lambda x, i: i != 3))
        .when(n == 8, F.filter(f, lambda x, i: (i != 2) & (i != 4)))
        .otherwise(f)
    )


def typed_epoch(text) -> Column:
    """Field one as a double: '\\N' is NULL, otherwise a decimal number (NULL when it fails)."""
    t = _col(text)
    value = F.when(t.rlike(DECIMAL_PATTERN), t.try_cast("double"))
    return F.when(F.abs(value) < F.lit(float("inf")), value)


def fails(text, typed: Column) -> Column:
    """True when a field is not '\\N' and yet gave no ``typed`` value."""
    return (_col(text) != F.lit(NULL_MARK)) & typed.isNull()


def epoch_fails(text) -> Column:
    """True when field one is neither '\\N' nor a finite decimal number."""
    return fails(text, typed_epoch(text))


def typed_code(text) -> Column:
    """A code field as smallint: '\\N' is NULL, otherwise integer digits in -32768..32767."""
    t = _col(text)
    return F.when(t.rlike(INTEGER_PATTERN), t.try_cast("smallint"))
