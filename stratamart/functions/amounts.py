"""Expressions for amounts and quantities. Multiplication uses 64 bits, so 32-bit inputs cannot overflow."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def repair_amount(amount: str, quantity: str, price: str) -> Column:
    """Return quantity times absolute price. If either is null, fall back to the source amount if it is positive."""
    computed = f"bigint(`{quantity}`) * abs(bigint(`{price}`))"
    return F.expr(f"coalesce({computed}, CASE WHEN `{amount}` > 0 THEN `{amount}` END)")


def repair_price(amount: str, quantity: str, price: str) -> Column:
    """Return the absolute price. If it is null, fall back to amount divided by quantity, truncated toward zero."""
    return F.expr(
        f"coalesce(abs(bigint(`{price}`)), bigint(`{amount}`) div nullif(`{quantity}`, 0))"
    )


def is_inconsistent(amount: str, quantity: str, price: str) -> Column:
    """Return true unless all three values are positive and the amount equals quantity times price. Never null."""
    is_consistent = f"`{quantity}` > 0 AND `{price}` > 0 AND `{amount}` = bigint(`{quantity}`) * `{price}`"
    return F.expr(f"({is_consistent}) IS NOT TRUE")


def total(column: Column | str) -> Column:
    """Sum a column, returning 0 instead of null for empty or all-null input."""
    return F.coalesce(F.sum(column), F.lit(0))


def widen_integer(column: str) -> Column:
    """Cast an integer to decimal(38, 0) so that multiplying it for an exact comparison cannot overflow."""
    return F.expr(f"CAST(`{column}` AS decimal(38, 0))")
