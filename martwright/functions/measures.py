"""Column builders for the report measures.

Money and rates arrive as doubles. A plain double sum depends on the order in
which rows are added, so the same report can differ in its last digits from
one run (or partitioning) to the next. With ``scale=k`` a value is first
rounded to an integer count of 10^-k units and the units are summed exactly;
the total is converted back to a double once. Sums and means of values with at
most ``k`` decimals are then the correctly rounded results of exact arithmetic,
independent of partitioning. What rounding takes from other values (further
decimals, values beyond 64 bits, NaN) is summed as doubles and added, so it is
never lost; it is exactly 0 where there is none.

Exact sums stay in 64-bit integer arithmetic per row, which Spark compiles
to tight loops, yet cannot overflow: each unit count is split into three
21-bit parts (``u = hi * 2^42 + mid * 2^21 + lo``) that are summed
separately. A part sum grows by less than 2^21 per row, so it cannot leave
the 64-bit range before about 4 * 10^12 rows in one group, whatever the
values; the three sums are combined once per group as a 36-digit decimal.
A single 64-bit sum would overflow at about 9 * 10^16 cents, which one buyer
holding a third of all orders reaches on a large data set; a decimal sum
per row would be several times slower.

Two-phase helpers (``money_total_parts`` / ``merge_total_parts`` /
``money_from_parts``) split a sum into partial aggregates that can be
re-aggregated later, after a join or across stream batches.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Relative standard deviation asked of the distinct-count sketch.
APPROX_DISTINCT_RSD = 0.01
# Accuracy asked of the quantile sketch: rank error about 1/accuracy of the group.
APPROX_QUANTILE_ACCURACY = 10_000

CENTERS = ("mean", "median", "approx_median")
DISTINCT_MODES = (False, True, "approx")

# Width of each part of an exact sum, and the parts' names, most significant first.
PART_BITS = 21
PARTS = ("hi", "mid", "lo")
# The name of the sum of what the units leave out.
REST = "rest"
_PART_MASK = (1 << PART_BITS) - 1
# A part sum fits 20 digits; the weights 2^42 and 2^21 fit 13 digits.
_PART_SUM = T.DecimalType(20, 0)
_WEIGHT = T.DecimalType(13, 0)


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def units(c: Column | str, scale: int) -> Column:
    """A value as the nearest whole number of 10^-scale units; 0 for one that has none in 64 bits."""
    whole = F.rint(_col(c) * F.lit(10.0**scale)).try_cast(T.LongType())
    return F.when(_col(c).isNotNull(), F.coalesce(whole, F.lit(0)))


def rest(c: Column | str, scale: int) -> Column:
    """What :func:`units` leaves out of a value."""
    return _col(c) - units(c, scale) / F.lit(10**scale)


def _split(u: Column) -> list[Column]:
    """The three parts of a 64-bit count: ``u = hi * 2^42 + mid * 2^21 + lo``."""
    return [
        F.shiftright(u, 2 * PART_BITS),
        F.shiftright(u, PART_BITS).bitwiseAND(F.lit(_PART_MASK)),
        u.bitwiseAND(F.lit(_PART_MASK)),
    ]


def _join_parts(hi: Column, mid: Column, lo: Column) -> Column:
    """The exact total, as a decimal, from the three part sums (null when they are null)."""
    return (hi.cast(_PART_SUM) * F.lit(1 << (2 * PART_BITS)).cast(_WEIGHT)
            + mid.cast(_PART_SUM) * F.lit(1 << PART_BITS).cast(_WEIGHT)
            + lo.cast(_PART_SUM))


def _to_money(total: Column, scale: int) -> Column:
    return total.cast(T.DoubleType()) / F.lit(10**scale)


def exact_total(c: Column | str, scale: int) -> Column:
    """Aggregate: the exact total of ``c`` in 10^-scale units, as a decimal."""
    return _join_parts(*[F.sum(p) for p in _split(units(c, scale))])


def money_total_parts(c: Column | str, scale: int | None, name: str) -> list[Column]:
    """Partial aggregates of a sum, named ``name_hi``/``name_mid``/``name_lo``.

    With ``scale=None`` there is one plain double sum named ``name``.
    """
    if scale is None:
        return [F.sum(_col(c)).alias(name)]
    sums = [F.sum(p).alias(f"{name}_{part}") for p, part in zip(_split(units(c, scale)), PARTS)]
    return [*sums, F.sum(rest(c, scale)).alias(f"{name}_{REST}")]


def merge_total_parts(name: str, scale: int | None) -> list[Column]:
    """Aggregates that merge partial sums from :func:`money_total_parts` further."""
    if scale is None:
        return [F.sum(name).alias(name)]
    return [F.sum(f"{name}_{part}").alias(f"{name}_{part}") for part in (*PARTS, REST)]


def part_columns(name: str, scale: int | None) -> list[str]:
    """The column names :func:`money_total_parts` produces."""
    return [name] if scale is None else [f"{name}_{part}" for part in (*PARTS, REST)]


def money_from_parts(name: str, scale: int | None) -> Column:
    """A sum as a double, from aggregated partial columns; null when there was no value."""
    if scale is None:
        return F.col(name).cast(T.DoubleType())
    return _to_money(_join_parts(*[F.col(f"{name}_{part}") for part in PARTS]), scale) + F.col(f"{name}_{REST}")


def mean_from_money_parts(name: str, n: Column | str, scale: int | None) -> Column:
    """A mean from aggregated partial sum columns and the count of values behind them."""
    n = _col(n)
    if scale is None:
        return F.when(n > 0, F.col(name) / n)
    total = _join_parts(*[F.col(f"{name}_{part}") for part in PARTS])
    return F.when(n > 0, total.cast(T.DoubleType()) / (n * F.lit(10**scale)) + F.col(f"{name}_{REST}") / n)


def mean_from_parts(total: Column | str, n: Column | str, scale: int | None) -> Column:
    """A mean from an aggregated integer total and the count of the values behind it."""
    t, n = _col(total), _col(n)
    divisor = n if scale is None else n * F.lit(10**scale)
    return F.when(n > 0, t.cast(T.DoubleType()) / divisor)


def money_sum(c: Column | str, scale: int | None = None) -> Column:
    """Sum of a money column, skipping nulls; null when there is no value."""
    if scale is None:
        return F.sum(_col(c))
    return _to_money(exact_total(c, scale), scale) + F.sum(rest(c, scale))


def money_mean(c: Column | str, scale: int | None = None) -> Column:
    """Arithmetic mean of a money or rate column, skipping nulls."""
    if scale is None:
        return F.avg(_col(c))
    n = F.count(_col(c))
    return F.when(n > 0, exact_total(c, scale).cast(T.DoubleType()) / (n * F.lit(10**scale)) + F.sum(rest(c, scale)) / n)


def median(c: Column | str) -> Column:
    """Exact median: the middle value, or the midpoint of the two middle values.

    Spark keeps one count per distinct value of the group, merged from
    map-side partial aggregates. That is bounded for money with two decimals,
    but not for arbitrary doubles; use :func:`approx_median` there.
    """
    return F.median(_col(c))


def approx_median(c: Column | str, accuracy: int = APPROX_QUANTILE_ACCURACY) -> Column:
    """One of the group's values whose rank lies within about n/accuracy of n/2.

    Backed by a fixed-size quantile sketch per group, so memory does not grow
    with the group.
    """
    return F.percentile_approx(_col(c), 0.5, accuracy)


def center(c: Column | str, how: str = "mean", scale: int | None = None) -> Column:
    """The chosen center of a group: mean, exact median or approximate median."""
    if how == "mean":
        return money_mean(c, scale)
    if how == "median":
        return median(c)
    if how == "approx_median":
        return approx_median(c)
    raise ValueError(f"center must be one of {CENTERS}, got {how!r}")


def key_count(c: Column | str, distinct: bool | str = False) -> Column:
    """Count of non-null keys: every row, distinct keys, or a distinct-count estimate."""
    col = _col(c)
    if distinct is False:
        return F.count(col)
    if distinct is True:
        return F.count_distinct(col)
    if distinct == "approx":
        return F.approx_count_distinct(col, APPROX_DISTINCT_RSD)
    raise ValueError(f"distinct must be one of {DISTINCT_MODES}, got {distinct!r}")


def count_equal(c: Column | str, value: str) -> Column:
    """Rows whose value equals ``value`` exactly (case and spaces matter); 0 if none."""
    return F.count_if(_col(c) == F.lit(value))


def category_counts(c: Column | str, values: Sequence[str], names: Sequence[str]) -> list[Column]:
    """One count column per listed value, in the same aggregation pass."""
    if len(values) != len(names):
        raise ValueError("values and names must have the same length")
    return [count_equal(c, v).alias(n) for v, n in zip(values, names)]
