"""Euro conversion and money formatting."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

#: The one currency name that is never divided by its rate (exact, case-sensitive).
EURO = "Euro"


def to_eur(value: Column, currency: Column, rate: Column) -> Column:
    """Amount in euros: ``value`` for exactly ``Euro``, else ``value / rate``.

    Rates are units of the currency per euro. A zero rate gives NULL, never an
    error or infinity; callers treat that as an invalid record.
    """
    return F.when(currency == F.lit(EURO), value).otherwise(F.try_divide(value, rate))


def money_text(amount: Column) -> Column:
    """Four decimals, half-even, '.' as point, no grouping: ``-6.0000``."""
    return F.bround(amount, 4).cast("decimal(38,4)").cast("string")
