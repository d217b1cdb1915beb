"""Phone number normalisation to the 11-digit national form.

Rule, applied to the raw text of a number:

1. Drop one trailing upper-case ``F`` (a BCD filler digit), if present.
2. By length in UTF-8 bytes: 11 bytes starting with ``8`` -> ``7`` + the rest
   (``normalized``); other 11 bytes -> unchanged (``no_need``); 10 bytes ->
   ``7`` in front (``normalized``); any other length -> the stand-in
   ``77777777777`` (``bad``).

Digits are not checked, lower-case ``f`` is not a filler, and dropping ``F``
alone does not count as normalising.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Stand-in number every malformed number becomes.
BAD_NUMBER = "77777777777"

NORMALIZED = "normalized"
NO_NEED = "no_need"
BAD = "bad"


def _stripped(raw) -> Column:
    raw = F.col(raw) if isinstance(raw, str) else raw
    return F.when(
        raw.endswith("F"),
        F.substring(raw, F.lit(1), F.char_length(raw) - F.lit(1)),
    ).otherwise(raw)


def normalize_outcome(raw) -> Column:
    """Outcome of normalising ``raw``: 'normalized', 'no_need' or 'bad' (NULL for NULL)."""
    s = _stripped(raw)
    n = F.octet_length(s)
    return (
        F.when(n == 11, F.when(s.startswith("8"), F.lit(NORMALIZED)).otherwise(F.lit(NO_NEED)))
        .when(n == 10, F.lit(NORMALIZED))
        .when(n.isNotNull(), F.lit(BAD))
    )


def normalize_number(raw) -> Column:
    """Normalised form of ``raw`` (NULL for NULL)."""
    s = _stripped(raw)
    n = F.octet_length(s)
    return (
        F.when(
            n == 11,
            F.when(s.startswith("8"), F.concat(F.lit("7"), F.substring(s, F.lit(2), F.char_length(s)))).otherwise(s),
        )
        .when(n == 10, F.concat(F.lit("7"), s))
        .when(n.isNotNull(), F.lit(BAD_NUMBER))
    )
