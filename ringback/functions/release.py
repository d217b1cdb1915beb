"""Release-cause decoding.

A release cause arrives as colon-separated hex bytes such as ``80:90``.  The
cause value is the second byte with its top bit cleared (the low 7 bits).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

OK = "ok"
EMPTY = "empty"
MALFORMED = "malformed"
ABSENT = "absent"

_HEX = r"^[0-9A-Fa-f]+\z"


def _second_token(raw) -> Column:
    c = F.col(raw) if isinstance(raw, str) else raw
    return F.get(F.split(c, ":", -1), 1)


def release_status(raw) -> Column:
    """'ok', 'empty' (nothing after the colon) or 'malformed' (no colon or bad hex); NULL for NULL."""
    tok = _second_token(raw)
    c = F.col(raw) if isinstance(raw, str) else raw
    return (
        F.when(c.isNull(), F.lit(None).cast("string"))
        .when(tok.isNull(), F.lit(MALFORMED))
        .when(tok == "", F.lit(EMPTY))
        .when(tok.rlike(_HEX), F.lit(OK))
        .otherwise(F.lit(MALFORMED))
    )


def release_cause_code(raw) -> Column:
    """7-bit cause value: 0 for an empty token, NULL when malformed or NULL."""
    tok = _second_token(raw)
    # Only the low 7 bits matter, so the last two hex digits are enough and
    # arbitrarily long tokens cannot overflow.
    low = F.conv(F.substring(tok, -2, 2), 16, 10).cast("int")
    status = release_status(raw)
    return F.when(status == OK, low.bitwiseAND(127)).when(status == EMPTY, F.lit(0))
