"""Strict parsers from raw text to numbers and dates. Malformed input returns null instead of raising."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

from celeiro.functions.text import ColumnOrName, as_column

# Spark's built-in casts are too lenient: they accept "2d" and "NaN" as numbers and "2024" as a date, for example.
_NUMBER_PATTERN = (
    r"(?U)\A\s*+([+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)?)\s*\z"
)
_YEAR_PATTERN = "(?:19|20|21)[0-9]{2}"
_ISO_DATE_PATTERN = _YEAR_PATTERN + "-[0-9]{2}-[0-9]{2}"
_DATE_PATTERN = rf"(?U)\A\s*+({_ISO_DATE_PATTERN}|[0-9]{{1,2}}/[0-9]{{1,2}}/{_YEAR_PATTERN})(?: |\s*\z)"


def finite(value: ColumnOrName) -> Column:
    """Replace NaN and infinite values with null."""
    return F.when(F.abs(value) < math.inf, as_column(value))


def _parse_unbounded_number(text: ColumnOrName) -> Column:
    return F.regexp_extract(text, _NUMBER_PATTERN, 1).try_cast("double")


def number(text: ColumnOrName) -> Column:
    """Parse a number in decimal-point notation as a double."""
    # Equivalent to ``finite`` but parses only once: modulo infinity preserves finite values and maps overflow to NaN.
    return F.nanvl(_parse_unbounded_number(text) % math.inf, F.lit(None))


def comma_number(text: ColumnOrName) -> Column:
    """Parse a number with a decimal comma or point. Thousands separators are not supported."""
    return number(F.replace(text, F.lit(","), F.lit(".")))


def integer(text: ColumnOrName) -> Column:
    """Parse a number and truncate it toward zero, so ``2023.0`` becomes 2023; null on 32-bit overflow."""
    return _parse_unbounded_number(text).try_cast("int")


def integer_or_zero(text: ColumnOrName) -> Column:
    return F.coalesce(integer(text), F.lit(0))


def date(text: ColumnOrName) -> Column:
    """Parse a day-first or ISO date in the years 1900 to 2199, ignoring any space-separated suffix."""
    text = as_column(text)
    iso_text = F.regexp_replace(
        F.regexp_extract(text, _DATE_PATTERN, 1),
        r"\A([0-9]++)/([0-9]++)/([0-9]++)",
        "$3-$2-$1",
    )
    return (
        F.when(text.rlike(rf"\A{_ISO_DATE_PATTERN}\z"), text)
        .otherwise(iso_text)
        .try_cast("date")
    )
