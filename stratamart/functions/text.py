"""String expressions. Only U+0020 counts as a space; tabs and non-breaking spaces are ordinary characters."""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

NOT_AVAILABLE = "N/A"


def match_key(text: Column | str) -> Column:
    """Normalize text for comparison as the source systems do, ignoring case and trailing spaces."""
    return F.upper(F.rtrim(text))


def loose_key(text: Column | str) -> Column:
    """Normalize text like :func:`match_key`, but also ignore leading spaces."""
    return F.upper(F.trim(text))


def decode(
    code: Column, labels: Mapping[str, str], default: str = NOT_AVAILABLE
) -> Column:
    """Map a code to its label, returning ``default`` for unknown or null codes."""
    label_map = F.create_map(
        *(F.lit(text) for entry in labels.items() for text in entry)
    )
    return F.coalesce(F.try_element_at(label_map, code), F.lit(default))


def strip_prefix(column: str, prefix: str) -> Column:
    """Remove one leading ``prefix``, matched case-insensitively."""
    has_prefix = F.upper(F.substring(column, 1, len(prefix))) == prefix.upper()
    return F.when(has_prefix, F.substr(column, F.lit(len(prefix) + 1))).otherwise(
        F.col(column)
    )


def remove_text(text: Column | str, substring: str) -> Column:
    """Remove every occurrence of ``substring``."""
    return F.replace(text, F.lit(substring))


def has_outer_space(text: Column | str) -> Column:
    """Check whether the text starts or ends with a space."""
    return F.octet_length(text) != F.octet_length(F.trim(text))


def has_leading_space(text: Column | str) -> Column:
    """Check whether non-blank text has leading spaces. Unlike trailing spaces, these prevent a key from matching."""
    return F.rtrim(text) != F.trim(text)


def strip_carriage_return(column: str) -> Column:
    """Strip one trailing carriage return left by a CRLF line ending. Slicing bytes avoids counting characters."""
    stripped = f"string(substring(binary(`{column}`), 1, octet_length(`{column}`) - 1))"
    return F.expr(f"if(endswith(`{column}`, '\\r'), {stripped}, `{column}`)")
