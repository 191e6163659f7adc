"""Money arithmetic.

Amounts are stored as doubles, but sums, means and fees are computed in
decimal so that results do not depend on the order rows are added in, or
on the number of partitions: a double sum over a shuffle is not
deterministic in its last digits, a decimal sum is.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

#: Exact working type for money: 20 integer digits and 8 fraction digits, with
#: room for the sum of ten billion such amounts.
MONEY = T.DecimalType(28, 8)


def nan_to_null(col: Column | str) -> Column:
    """Treat NaN as a missing value."""
    c = F.col(col) if isinstance(col, str) else col
    return F.when(~F.isnan(c), c)


def exact_amount(col: Column | str) -> Column:
    """The amount as an exact decimal; NaN, infinities and amounts from 10^20 on give null."""
    c = F.col(col) if isinstance(col, str) else col
    return F.when(~F.isnan(c), c).try_cast(MONEY)


def to_double(col: Column) -> Column:
    """Back from exact decimal to the double the tables store."""
    return col.cast(T.DoubleType())


def total(amount: Column | str, exact: Column | None = None) -> Column:
    """Aggregate: the exact sum of an amount as a double.

    Amounts too large for the exact type are added as doubles, so none is lost.
    ``exact`` is the exact form of ``amount``, if that isn't its plain value.
    NaN and infinities count as missing; without any amount the total is null.
    """
    c = F.col(amount) if isinstance(amount, str) else amount
    exact = exact_amount(c) if exact is None else exact
    finite = ~F.isnan(c) & (F.abs(c) != F.lit(float("inf")))
    large = F.sum(F.when(exact.isNull() & finite, c))
    small = to_double(F.sum(exact))
    return F.when(large.isNull(), small).otherwise(F.coalesce(small, F.lit(0.0)) + large)


def mean(amount: Column | str) -> Column:
    """Aggregate: the exact mean, or that of doubles if an amount is too large
    for the exact type. NaN counts as missing."""
    exact, present = exact_amount(amount), nan_to_null(amount)
    return F.when(F.count(exact) == F.count(present), to_double(F.avg(exact))).otherwise(total(amount) / F.count(present))


def fee_exact(col: Column | str, rate: str | Decimal = "0.05") -> Column:
    """Per-claim fee as an exact decimal: amount x rate, rounded half away
    from zero to cents. ``rate`` stays a decimal literal; a float literal
    would turn the product back into a double."""
    return F.round(exact_amount(col) * F.lit(Decimal(str(rate))), 2)


def fee_rounded(col: Column | str, rate: str | Decimal = "0.05") -> Column:
    """Per-claim fee (see :func:`fee_exact`) as the double the tables store;
    amounts too large for the exact type are far beyond cents and not rounded."""
    c = F.col(col) if isinstance(col, str) else col
    return F.coalesce(to_double(fee_exact(c, rate)), F.when(~F.isnan(c), c * F.lit(float(rate))))


def fee_unrounded(col: Column | str, rate: float = 0.10) -> Column:
    """amount x rate in double precision, not rounded; NaN stays NaN."""
    c = F.col(col) if isinstance(col, str) else col
    return c * F.lit(float(rate))
