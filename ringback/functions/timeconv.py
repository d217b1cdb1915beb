"""Call-time conversions and the export's time format.

Times arrive as fractional epoch seconds in a double.  Near 1.7e9 doubles are
only 0.24 microseconds apart, so ``x * 1e6`` would be rounded before it is
rounded again to the microsecond.  We split the value into whole seconds and a
fraction first: ``x - floor(x)`` is exact for doubles, and the fraction times a
million is correct to about 1e-10 microseconds, so the final half-to-even
rounding sees the true value of the double.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_SECOND = 1_000_000
MICROS_PER_DAY = 86_400 * MICROS_PER_SECOND


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def epoch_micros(epoch) -> Column:
    """Epoch seconds (double) to epoch microseconds (bigint), rounded half to even.

    NULL, NaN and infinite inputs give NULL.  A finite time beyond the range of
    timestamps overflows and fails the query.
    """
    x = _col(epoch)
    whole = F.floor(x)
    frac_us = F.rint((x - whole) * F.lit(float(MICROS_PER_SECOND))).cast("long")
    us = whole.cast("long") * F.lit(MICROS_PER_SECOND) + frac_us
    return F.when(~F.isnan(x) & (F.abs(x) < F.lit(float("inf"))), us)


def epoch_to_timestamp(epoch) -> Column:
    """Epoch seconds (double) to a timestamp at microsecond precision, never truncating."""
    return F.timestamp_micros(epoch_micros(epoch))


def report_time_text(ts) -> Column:
    """Print a timestamp as the report export does, always in UTC.

    ``YYYY-MM-DD HH:MM:SS``, then ``.ffffff`` only when the microseconds are not
    zero, then ``+00:00``.  Computed from epoch microseconds, so the result does
    not depend on the session time zone.
    """
    us = F.unix_micros(_col(ts))
    in_day = F.pmod(us, F.lit(MICROS_PER_DAY))
    day = ((us - in_day) / F.lit(MICROS_PER_DAY)).cast("long")
    micros = F.pmod(in_day, F.lit(MICROS_PER_SECOND))
    secs = ((in_day - micros) / F.lit(MICROS_PER_SECOND)).cast("long")

    def two(v):
        return F.lpad(v.cast("string"), 2, "0")

    clock = F.concat_ws(
        ":",
        two(F.floor(secs / 3600)),
        two(F.floor(secs / 60) % 60),
        two(secs % 60),
    )
    fraction = F.when(micros != 0, F.concat(F.lit("."), F.lpad(micros.cast("string"), 6, "0"))).otherwise(
        F.lit("")
    )
    text = F.concat(
        F.date_from_unix_date(day.cast("int")).cast("string"),
        F.lit(" "),
        clock,
        fraction,
        F.lit("+00:00"),
    )
    return F.when(us.isNotNull(), text)


def utc_date(us) -> Column:
    """UTC calendar date of epoch microseconds."""
    u = _col(us)
    day = F.lit(MICROS_PER_DAY)
    return F.date_from_unix_date(((u - F.pmod(u, day)) / day).cast("int"))


def utc_hour(us) -> Column:
    """Epoch microseconds truncated to the UTC hour, as a timestamp."""
    u = _col(us)
    return F.timestamp_micros(u - F.pmod(u, F.lit(3600 * MICROS_PER_SECOND)))
