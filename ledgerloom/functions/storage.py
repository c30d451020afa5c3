"""Casts to the stored types of the target tables.

Decimal rounding is half away from zero, applied to the shortest decimal form of a double,
which is how Spark casts a double to a decimal.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

INT_MIN = -(2**31)
INT_MAX = 2**31 - 1


def to_stored_quantity(quantity: Column) -> Column:
    """int, or null when null or outside the 32-bit range."""
    return F.when((quantity >= INT_MIN) & (quantity <= INT_MAX), quantity.cast("int"))


def to_cents(value: Column, precision: int = 12) -> Column:
    """decimal(precision, 2) rounded half away from zero; null when it does not fit."""
    return value.try_cast(f"decimal({precision},2)")


def to_stored_price(price: Column) -> Column:
    """decimal(12,2); null when null, not finite, or the rounded magnitude reaches 10^10."""
    return to_cents(price, 12)


def generated_revenue(quantity_int: Column, price_dec: Column) -> Column:
    """quantity x price computed exactly, as decimal(14,2); null when it does not fit."""
    return (quantity_int.cast("decimal(10,0)") * price_dec).try_cast("decimal(14,2)")

