"""Keys that give both directions of a number pair one identity."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from ringback.functions.fields import INTEGER_PATTERN


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def pair_lo(a="calling_number", b="called_number") -> Column:
    """Smaller of the two numbers in byte order (NULL if either is NULL)."""
    return F.when(_col(a).isNotNull() & _col(b).isNotNull(), F.least(_col(a), _col(b)))


def pair_hi(a="calling_number", b="called_number") -> Column:
    """Larger of the two numbers in byte order (NULL if either is NULL)."""
    return F.when(_col(a).isNotNull() & _col(b).isNotNull(), F.greatest(_col(a), _col(b)))


def number_as_double(number) -> Column:
    """A number read as a 64-bit integer, then converted to double.

    Only an optional sign and ASCII digits are accepted; other text or values
    out of the 64-bit range give NULL.
    """
    n = _col(number)
    return F.when(n.rlike(INTEGER_PATTERN), n.try_cast("long")).cast("double")


def sum_of_squares_key(a="calling_number", b="called_number") -> Column:
    """The historical pair key ``group_num``: x*x + y*y in double arithmetic.

    It is the same for both directions but is not unique to a pair: near 1.2e22
    doubles are two million apart, so different pairs can share it.
    """
    x = number_as_double(a)
    y = number_as_double(b)
    return x * x + y * y
