"""Money arithmetic: rounding, minor-to-major units and display text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

DISPLAY_DECIMAL = "decimal(21,2)"


def round_half_away(value: Column) -> Column:
    """Round a double to a whole number, halves away from zero, as ``bigint``.

    ``floor(|x| + 0.5)`` is exact for ``0.5 <= |x| < 2**52``: the sum stays
    a multiple of the input's unit in the last place within its binade, so
    no rounding happens before the floor. Below 0.5 the answer is 0 (the sum
    itself could round up to 1.0), and from ``2**52`` on every double is
    already whole. This gives the same results as Spark's ``round`` (which
    goes through a ``BigDecimal`` per row) at a fraction of the cost.
    """
    magnitude = F.abs(value)
    rounded = (F.when(magnitude < 0.5, F.lit(0.0))
               .when(magnitude >= float(2 ** 52), magnitude)
               .otherwise(F.floor(magnitude + 0.5).cast("double")))
    return (F.signum(value) * rounded).cast("long")


def minor_to_decimal(minor: Column, exponent: int = 2,
                     decimal_type: str = DISPLAY_DECIMAL) -> Column:
    """Integer minor units to an exact decimal amount in major units."""
    return (minor.cast("decimal(38,0)") / F.lit(10 ** exponent)).cast(decimal_type)


def format_amount(amount: Column, null_as: str | None = "") -> Column:
    """Two-decimal display text with no separators; ``-`` for negatives.

    A decimal cast to text keeps its scale exactly, unlike ``format_string``
    (which prints NULL as ``nu``) or ``format_number`` (which adds commas).
    """
    text = amount.cast(DISPLAY_DECIMAL).cast("string")
    return text if null_as is None else F.coalesce(text, F.lit(null_as))


def format_date(day: Column, null_as: str | None = "") -> Column:
    """``YYYY-MM-DD`` text."""
    text = F.date_format(day, "yyyy-MM-dd")
    return text if null_as is None else F.coalesce(text, F.lit(null_as))
