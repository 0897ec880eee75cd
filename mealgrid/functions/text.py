"""Text cleaning of raw food-file cells."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Cell values that a spreadsheet-style CSV reader treats as missing.
MISSING_TOKENS = [
    "", "#N/A", "#N/A N/A", "#NA", "-1.#IND", "-1.#QNAN", "-NaN", "-nan", "1.#IND",
    "1.#QNAN", "<NA>", "N/A", "NA", "NULL", "NaN", "None", "n/a", "nan", "null",
]

# Leading or trailing Unicode white space (Java's \s with UNICODE_CHARACTER_CLASS).
_EDGE_SPACE = r"(?U)^\s+|\s+$"

# One decimal number: optional sign, digits with an optional point, optional exponent.
_NUMBER = r"^[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?$"
_INFINITE = r"^[+-]?(inf|infinity)$"


def strip_unicode(text: Column) -> Column:
    """Remove leading and trailing Unicode white space (tabs and newlines too)."""
    return F.regexp_replace(text, _EDGE_SPACE, "")


def is_missing_token(text: Column) -> Column:
    return text.isNull() | text.isin(MISSING_TOKENS)


def holds_number(text: Column) -> Column:
    """Whether a cell holds a number, however large; false for null."""
    cell = strip_unicode(text)
    return F.coalesce(cell.rlike(_NUMBER) | F.lower(cell).rlike(_INFINITE), F.lit(False))


def parse_decimal(text: Column) -> Column:
    """Parse one number cell into ``decimal(10,2)``.

    A well-formed number (white space around it ignored) is rounded half away
    from zero to two places; missing tokens and anything unreadable become 0.00;
    a number that does not fit ``decimal(10,2)``, or an infinity, becomes null so
    later checks can refuse it.
    """
    cell = strip_unicode(text)
    well_formed = cell.rlike(_NUMBER)
    exact = cell.try_cast("decimal(38,28)")  # all digits of any number that can fit
    too_big_exact = exact.isNull()
    as_double = cell.try_cast("double")
    fits = F.round(exact, 2).try_cast("decimal(10,2)")
    infinite = F.lower(cell).rlike(_INFINITE)
    return (
        F.when(text.isNull(), F.lit(0).cast("decimal(10,2)"))
        .when(infinite, F.lit(None).cast("decimal(10,2)"))
        .when(~well_formed, F.lit(0).cast("decimal(10,2)"))
        .when(too_big_exact & as_double.isNotNull(), F.lit(None).cast("decimal(10,2)"))
        .otherwise(fits)
    )
