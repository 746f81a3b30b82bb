"""Date expressions that are independent of the session time zone and never raise on malformed values."""

from datetime import date, datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

_MAX_DAYS_PER_MONTH = "31, 29, 31, 30, 31, 30, 31, 31, 30, 31, 30, 31"


def date_from_int(column: str) -> Column:
    """Convert a yyyyMMdd integer to a date, or null if it is not a valid eight-digit date.

    Arithmetic is about ten times faster than string parsing, so only 29 February goes through the parser. Keep the
    expression short: filters duplicate it, and the JVM does not JIT-compile generated methods that are too large.
    """
    quoted = f"`{column}`"
    year = f"int({quoted} / 10000)"
    month = f"int({quoted} / 100) % 100"
    day = f"{quoted} % 100"
    is_in_month = (
        f"({quoted} - 1) % 100 < get(array(0, {_MAX_DAYS_PER_MONTH}), {month})"
    )
    parsed = f"if({quoted} % 10000 = 229, try_to_date(string({quoted}), 'yyyyMMdd'), make_date({year}, {month}, {day}))"
    return F.expr(
        f"CASE WHEN {quoted} BETWEEN 10000000 AND 99999999 AND {is_in_month} THEN {parsed} END"
    )


def is_impossible_date(column: str) -> Column:
    """Check whether an integer has eight characters, counting any minus sign, but is not a valid date."""
    return F.expr(f"length(string(`{column}`)) = 8") & F.isnull(date_from_int(column))


def null_if_after(column: str, max_date: date) -> Column:
    """Return the date, or null if it is after ``max_date``."""
    return F.expr(f"CASE WHEN `{column}` <= DATE '{max_date}' THEN `{column}` END")


def month_of(column: Column | str) -> Column:
    """Truncate a date to the first day of its month."""
    return F.trunc(column, "month")


def days_until(end_date: date, start_date: Column | str) -> Column:
    """Return the number of days from ``start_date`` to ``end_date``; negative if ``start_date`` is later."""
    return F.datediff(F.lit(end_date), start_date)


def completed_years(start: str, end: str) -> Column:
    """Count whole years between dates; null if ``end`` is earlier. 29 February rolls to 1 March in non-leap years."""
    before_anniversary = (
        f"month(`{end}`) * 100 + day(`{end}`) < month(`{start}`) * 100 + day(`{start}`)"
    )
    years = f"year(`{end}`) - year(`{start}`) - int({before_anniversary})"
    return F.expr(f"CASE WHEN `{end}` >= `{start}` THEN {years} END")


def timestamp_ntz_literal(timestamp: datetime) -> Column:
    """Return a timestamp literal without a time zone."""
    return F.expr(
        f"TIMESTAMP_NTZ '{timestamp.replace(tzinfo=None).isoformat(sep=' ')}'"
    )


def shift_month(base_date: date, months: int) -> date:
    """Add ``months`` to ``base_date`` and return the first day of the resulting month."""
    year, month = divmod(base_date.year * 12 + base_date.month - 1 + months, 12)
    return date(year, month + 1, 1)
