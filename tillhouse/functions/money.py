"""Exact arithmetic on monetary amounts.

Amounts are stored as 32-bit floats, whose sums accumulate rounding error and depend on row order. Every job
therefore converts amounts to integer cents before summing, and converts back only for display.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

AMOUNT_OVERFLOW_MESSAGE = "an amount does not fit 64 bits in cents"


def cents_sql(amount: str = "total_amount") -> str:
    """Build SQL that converts ``amount`` to integer cents, rounding half away from zero.

    The job fails on 64-bit overflow. A float times 100 is exact as a double, so this avoids the decimal
    that ``round`` allocates per row.
    """
    overflow_error = f"raise_error(concat('{AMOUNT_OVERFLOW_MESSAGE}: ', {amount}))"
    return f"if(abs({amount}) > 9.2e16, {overflow_error}, bigint(double({amount}) * 100 + signum({amount}) / 2))"


def percent_sql(part: str, total: str) -> str:
    """Build SQL for the integer ``part`` as a percentage of ``total``, to 2 decimal places; null if ``total`` is 0.

    Decimal division represents ties exactly, so they always round away from zero.
    """
    return f"double(round(try_divide(CAST({part} AS DECIMAL(19)), CAST({total} AS DECIMAL(19))), 4) * 100)"


def cents(amount: str = "total_amount") -> Column:
    """Convert the ``amount`` column to integer cents."""
    return F.expr(cents_sql(amount))


def sum_cents(amount: str = "total_amount") -> Column:
    """Sum ``amount`` in integer cents, treating nulls as 0."""
    return F.coalesce(F.sum(cents(amount)), F.lit(0))


def from_cents(amount_cents: Column | str) -> Column:
    """Convert integer cents to currency units as a double."""
    return (
        F.col(amount_cents) if isinstance(amount_cents, str) else amount_cents
    ) / 100


def percent(part: str, total: str) -> Column:
    """Return the integer expression ``part`` as a percentage of ``total``, rounded to 2 decimal places."""
    return F.expr(percent_sql(part, total))


def cents_per_unit(amount_cents: str, quantity: str) -> Column:
    """Return the unit price in integer cents, rounding half away from zero; null if ``quantity`` is 0."""
    divisor = f"nullif({quantity}, 0)"
    return F.expr(
        f"({amount_cents}) div {divisor} + 2 * (({amount_cents}) % {divisor}) div {divisor}"
    )
