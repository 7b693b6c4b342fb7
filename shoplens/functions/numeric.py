"""Exact money arithmetic, rounding and safe ratios as Spark Column expressions.

Money arrives as ``double`` dollars.  Summing doubles gives results that depend
on the order in which rows meet, which differs with partitioning, so money is
summed as whole micro-dollars in a ``long`` (exact, order-free, and inside
whole-stage codegen) and turned back into dollars once per group.

Rounding follows the shop's reporting convention: halves go away from zero.
``F.round(x, 2)`` rounds the decimal expansion of the double and so disagrees
with scaling first (``round(1.005, 2)`` is 1.01 there), so values are scaled,
rounded to an integer and scaled back, which matches other SQL engines.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

#: Money is carried as integer micro-dollars while summing.
MICROS_PER_DOLLAR = 1_000_000


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def money_micros(c: Column | str) -> Column:
    """Dollars as a whole number of micro-dollars (NULL stays NULL)."""
    return F.round(_col(c) * float(MICROS_PER_DOLLAR)).cast("long")


def total_micros(c: Column | str) -> Column:
    """As ``money_micros``, for adding up totals: sums of a ``long`` end at
    9.2 trillion dollars, those of this decimal do not."""
    return F.round(_col(c) * float(MICROS_PER_DOLLAR)).cast("decimal(28,0)")


def money_sum(c: Column | str) -> Column:
    """Exact sum of a money column in dollars; NULL when no value is non-NULL."""
    return F.sum(money_micros(c)) / float(MICROS_PER_DOLLAR)


def sum_micros(c: Column | str) -> Column:
    """Sum of a money column kept in micro-dollars, for later re-aggregation."""
    return F.sum(money_micros(c))


def micros_to_dollars(c: Column | str) -> Column:
    return _col(c).cast("double") / float(MICROS_PER_DOLLAR)


def exact_mean(c: Column | str) -> Column:
    """Mean of the non-NULL values of a money column, from its exact sum."""
    return money_sum(c) / F.count(_col(c))


def safe_div(num: Column | str, den: Column | str) -> Column:
    """``num / den`` as a double, NULL when ``den`` is 0 or NULL."""
    return F.try_divide(_col(num).cast("double"), _col(den).cast("double"))


def _round_scaled(c: Column | str, scale: float) -> Column:
    # round() on a double rounds halves away from zero; adding 0.0 turns a
    # negative zero into a plain zero.
    return F.round(_col(c) * scale) / scale + F.lit(0.0)


def r2(c: Column | str) -> Column:
    """Round to two decimals, halves away from zero."""
    return _round_scaled(c, 100.0)


def r1(c: Column | str) -> Column:
    """Round to one decimal, halves away from zero."""
    return _round_scaled(c, 10.0)


def spread_key(key: Column | str, key_type: str, *salt_cols: Column | str,
               buckets: int = 1024) -> Column:
    """A join key that is ``key`` where it is set and otherwise a hash bucket
    of ``salt_cols`` (cast to ``key_type``).

    Pair it with a "joinable" flag among the join keys so that the stand-in
    values never match anything: rows without a key then spread over many
    partitions instead of all hashing to the one partition of NULL, and the
    join still runs in a single pass.
    """
    salt = F.pmod(F.xxhash64(*[_col(c) for c in salt_cols]), F.lit(buckets))
    return F.coalesce(_col(key), salt.cast(key_type))


def tile_of_rank(rank0: Column | str, n: Column | str, tiles: int = 5) -> Column:
    """The ``ntile(tiles)`` bucket (1-based) of a zero-based rank among n rows.

    Like SQL ``NTILE``: with ``b, r = divmod(n, tiles)`` the first ``r`` tiles
    hold ``b + 1`` rows and the rest ``b`` rows.
    """
    i = _col(rank0).cast("long")
    total = _col(n).cast("long")
    base = F.floor(total / tiles).cast("long")
    extra = total - base * tiles
    head = extra * (base + 1)
    in_head = F.floor(i / (base + 1)).cast("long") + 1
    in_tail = F.floor((i - head) / F.greatest(base, F.lit(1))).cast("long") + extra + 1
    return F.when(i < head, in_head).otherwise(in_tail).cast("int")
