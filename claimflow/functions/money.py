"""Exact decimal money arithmetic.

Amounts never pass through floating point. Rounding to cents sends an exact half to the even cent
(banker's rounding), which is how the general ledger rounds; half-up rounding is kept only to
report where the two modes disagree.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

CENTS = "decimal(18,2)"


def round_payment(amount: Column) -> Column:
    """Round an amount to cents, an exact half going to the even cent (2.665 -> 2.66)."""
    return F.bround(amount, 2).cast(CENTS)


def round_half_up(amount: Column) -> Column:
    """Round an amount to cents, an exact half going away from zero (2.665 -> 2.67)."""
    return F.round(amount, 2).cast(CENTS)


def to_cents(amount: Column) -> Column:
    """Dollars to whole cents, any fraction dropped toward zero (1.019 -> 101, -1.019 -> -101)."""
    return (amount * F.lit(100)).cast("long")


def zero_if_null(amount: Column, type_name: str) -> Column:
    """A missing amount counts as zero, keeping the decimal type."""
    return F.coalesce(amount, F.lit(0).cast(type_name))
