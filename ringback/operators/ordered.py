"""Order-dependent window values that stay parallel when one group is huge.

A plain ``Window.partitionBy(group)`` sends every row of a group to one task.
When one number pair or one capture holds a large share of all rows, that task
becomes the whole job.  The helpers here split each group into consecutive
*parts* of its order (for example one minute of call time, or a block of frame
numbers), compute the window inside each ``(group, part)``, and carry values
across part borders with a second window over a per-part summary, which holds
one row per part instead of one per row.  The result equals the one-window
answer for any choice of parts.

Both levels are native window functions, and the big side is shuffled once, by
``(group, part)``; the summary is joined back on the same key, so the big side
is not shuffled again.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

_PART = "_part"
_LAST_PART = 2**62


def _with_group_keys(df: DataFrame, keys: Sequence[str], part: Column) -> tuple[DataFrame, list[str]]:
    """Add non-NULL internal copies of the group keys and of the part.

    Each key becomes a value column with NULL replaced by a filler plus a flag
    telling whether it was NULL, so NULL keys form their own group instead of
    being dropped by the summary join.  Because the internal keys can never be
    NULL, the optimizer adds no NULL filter to one side of that join only, and
    both sides keep sharing one shuffle.
    """
    names, cols = [], []
    schema = df.schema
    for i, k in enumerate(keys):
        dt = schema[k].dataType
        filler = F.lit("") if isinstance(dt, T.StringType) else F.lit(0).cast(dt)
        cols += [F.coalesce(F.col(k), filler).alias(f"_k{i}"), F.col(k).isNull().alias(f"_n{i}")]
        names += [f"_k{i}", f"_n{i}"]
    cols.append(F.coalesce(part.cast("long"), F.lit(_LAST_PART)).alias(_PART))
    return df.select("*", *cols), names


def with_previous(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column],
    part: Column,
    value: str,
    out: str,
    group_aggs: dict[str, tuple[str, str]] | None = None,
    carry: Sequence[str] = (),
    order_key: Column | None = None,
    latest: Sequence[str] = (),
) -> DataFrame:
    """Add column ``out``: ``value`` of the row just before each row within ``keys`` in ``order``.

    ``value`` must be the leading sort column (ascending, NULLs last) and ``part``
    a column that never decreases along ``order``; rows whose ``value`` is NULL
    must share the last part (a NULL part is the last part).  ``group_aggs`` maps
    new column names to ``(min|max, column)`` aggregates taken over the whole
    group, computed on the summary so no task sees a whole group.

    ``carry`` names further columns whose previous-row values are wanted, as
    ``prev_<name>``; they need ``order_key``, one sortable value per row that
    orders rows exactly as ``order`` does (so the last row of a part is the one
    with the largest key).

    ``latest`` names columns of which the largest value on all earlier rows is
    wanted, as ``latest_<name>``; NULLs are passed over.
    """
    group_aggs = group_aggs or {}
    carry = list(carry)
    if carry and order_key is None:
        raise ValueError("carrying columns needs an order_key")
    original = df.columns
    x, keys = _with_group_keys(df, keys, part)
    x = x.repartition(*keys, _PART)

    w_in = Window.partitionBy(*keys, _PART).orderBy(*order)
    w_part = w_in.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    n = len(carry)
    rows = x.select(
        "*",
        F.lag(value).over(w_in).alias("_prev_in_part"),
        F.lag(F.lit(1)).over(w_in).isNull().alias("_first_in_part"),
        F.max(value).over(w_part).alias("_last_in_part"),
        *[getattr(F, fn)(col).over(w_part).alias(f"_p_{name}") for name, (fn, col) in group_aggs.items()],
        *[F.lag(c).over(w_in).alias(f"_pc{i}") for i, c in enumerate(carry)],
        *[F.max_by(c, order_key).over(w_part).alias(f"_lc{i}") for i, c in enumerate(carry)],
        *[F.max(c).over(w_in.rowsBetween(Window.unboundedPreceding, -1)).alias(f"_m{i}") for i, c in enumerate(latest)],
        *[F.max(c).over(w_part).alias(f"_pm{i}") for i, c in enumerate(latest)],
    )

    # One summary row per part, taken from the same shuffled rows so the
    # shuffle is shared by both sides of the join below.
    w_parts = Window.partitionBy(*keys).orderBy(_PART)
    w_group = w_parts.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    parts = (
        rows.where(F.col("_first_in_part"))
        .select(
            *keys,
            _PART,
            F.lag("_last_in_part").over(w_parts).alias("_prev_part_last"),
            *[F.lag(f"_lc{i}").over(w_parts).alias(f"_ppc{i}") for i in range(n)],
            *[F.max(f"_pm{i}").over(w_parts.rowsBetween(Window.unboundedPreceding, -1)).alias(f"_bm{i}") for i in range(len(latest))],
            *[getattr(F, fn)(f"_p_{name}").over(w_group).alias(name) for name, (fn, _c) in group_aggs.items()],
        )
        .repartition(*keys, _PART)
    )

    left = rows.select(*original, *keys, _PART, "_prev_in_part", "_first_in_part", *[f"_pc{i}" for i in range(n)], *[f"_m{i}" for i in range(len(latest))])
    joined = left.join(parts, on=[*keys, _PART], how="inner")
    first = F.col("_first_in_part")
    return joined.select(
        *original,
        F.when(first, F.col("_prev_part_last")).otherwise(F.col("_prev_in_part")).alias(out),
        *[F.when(first, F.col(f"_ppc{i}")).otherwise(F.col(f"_pc{i}")).alias(f"prev_{c}") for i, c in enumerate(carry)],
        *[F.greatest(f"_m{i}", f"_bm{i}").alias(f"latest_{c}") for i, c in enumerate(latest)],
        *group_aggs.keys(),
    )


def with_running_count(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column],
    part: Column,
    flag: Column,
    out: str,
) -> DataFrame:
    """Add column ``out``: the number of rows up to and including this one, within ``keys``
    in ``order``, for which ``flag`` is true.

    With ``flag`` always true this is the 1-based row position.  ``part`` must
    never decrease along ``order`` (a NULL part is the last part).
    """
    return with_running_sum(df, keys, order, part, F.when(flag, F.lit(1)).otherwise(F.lit(0)), out)


def with_running_sum(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column],
    part: Column,
    amount: Column,
    out: str,
) -> DataFrame:
    """Add column ``out``: the sum of the whole number ``amount`` over the rows up to and including this one.

    Rows go by ``order`` within ``keys``; ``part`` must never decrease along it (a NULL part is the last part).
    """
    original = df.columns
    x, keys = _with_group_keys(df.withColumn("_amount", amount), keys, part)
    x = x.repartition(*keys, _PART)

    w_in = Window.partitionBy(*keys, _PART).orderBy(*order)
    rows = x.select(
        "*",
        F.sum("_amount").over(w_in.rowsBetween(Window.unboundedPreceding, 0)).alias("_run_in_part"),
        F.sum("_amount").over(w_in.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)).alias("_part_total"),
        F.lag(F.lit(1)).over(w_in).isNull().alias("_first_in_part"),
    )
    w_before = Window.partitionBy(*keys).orderBy(_PART).rowsBetween(Window.unboundedPreceding, -1)
    parts = (
        rows.where(F.col("_first_in_part"))
        .select(*keys, _PART, F.coalesce(F.sum("_part_total").over(w_before), F.lit(0)).alias("_offset"))
        .repartition(*keys, _PART)
    )
    joined = rows.select(*original, *keys, _PART, "_run_in_part").join(parts, on=[*keys, _PART], how="inner")
    return joined.select(*original, (F.col("_offset") + F.col("_run_in_part")).cast("long").alias(out))


def with_next(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column],
    part: Column,
    value: Column,
    out: str,
) -> DataFrame:
    """Add column ``out``: the first non-NULL ``value`` at or after each row within ``keys`` in ``order``.

    This is an as-of lookup forward in time: rows that carry a value (for
    example end-of-call reports) are found for the rows before them (call
    setups) without pairing every row with every other row of its group.
    ``part`` must never decrease along ``order`` (a NULL part is the last part).
    """
    original = df.columns
    x, keys = _with_group_keys(df.withColumn("_value", value), keys, part)
    x = x.repartition(*keys, _PART)

    w_in = Window.partitionBy(*keys, _PART).orderBy(*order)
    # Running backwards, the last value so far is the next one: each row is visited once.
    w_back = Window.partitionBy(*keys, _PART).orderBy(F.desc("_place")).rowsBetween(Window.unboundedPreceding, 0)
    x = x.withColumn("_place", F.row_number().over(w_in))
    rows = x.select(
        "*",
        F.last("_value", ignorenulls=True).over(w_back).alias("_next_in_part"),
        F.first("_value", ignorenulls=True)
        .over(w_in.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing))
        .alias("_part_first"),
        (F.col("_place") == 1).alias("_first_in_part"),
    )
    w_later = Window.partitionBy(*keys).orderBy(F.desc(_PART)).rowsBetween(Window.unboundedPreceding, -1)
    parts = (
        rows.where(F.col("_first_in_part"))
        .select(*keys, _PART, F.last("_part_first", ignorenulls=True).over(w_later).alias("_next_part_first"))
        .repartition(*keys, _PART)
    )
    joined = rows.select(*original, *keys, _PART, "_next_in_part").join(parts, on=[*keys, _PART], how="inner")
    return joined.select(*original, F.coalesce(F.col("_next_in_part"), F.col("_next_part_first")).alias(out))
