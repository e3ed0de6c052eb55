"""Agricultural calendar functions: ten-day periods, months and crop years."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

from celeiro.functions.text import ColumnOrName, as_column

PERIODS_PER_YEAR = 36
PERIOD_PREFIX = "dec"


def get_period_columns(columns: Iterable[str]) -> list[str]:
    """Return the ten-day period columns of a zoning table, matched by case-insensitive prefix."""
    return [name for name in columns if name.lower().startswith(PERIOD_PREFIX)]


def parse_period_number(label: ColumnOrName) -> Column:
    """Parse the trailing number of a label such as ``dec7``, ``dec07`` or ``decendio_7``; null unless it is 1 to 36."""
    label = as_column(label)
    # Fast path: nearly all labels are the prefix followed by a number, so they can skip the regex.
    suffix = F.substring(label, len(PERIOD_PREFIX) + 1, 3)
    digits = F.when(suffix.between("0", "99") & (F.length(suffix) < 3), suffix)
    period = F.coalesce(digits, F.regexp_substr(label, F.lit(r"[0-9]+\z"))).try_cast(
        "int"
    )
    return F.when(period.between(1, PERIODS_PER_YEAR), period)


def ten_day_period(date: ColumnOrName) -> Column:
    """Return the date's ten-day period (1 to 36). Each month splits into days 1-10, 11-20 and 21 onwards."""
    period_of_month = F.least(F.ceil(F.dayofmonth(date) / 10), F.lit(3))
    return (3 * (F.month(date) - 1) + period_of_month).cast("int")


def ten_day_period_length(date: ColumnOrName) -> Column:
    """Return the number of days (8 to 11) in the period containing ``date``."""
    return F.when(F.dayofmonth(date) <= 20, 10).otherwise(
        F.dayofmonth(F.last_day(date)) - 20
    )


def year_month(date: ColumnOrName) -> Column:
    """Return the year and month as a sortable integer, such as 202403."""
    return F.year(date) * 100 + F.month(date)


def format_year_month(month: ColumnOrName) -> Column:
    """Format a ``year_month`` value as a string, such as ``2024-03``."""
    return F.regexp_replace(F.format_string("%06d", month), r"(\d\d)\z", "-$1")


def season_start(season: ColumnOrName, min_digits: int = 1) -> Column:
    """Extract the start year of a season such as ``2023/24``; null unless it has ``min_digits`` to four digits."""
    return F.regexp_extract(
        season, rf"(?U)\A\s*([0-9]{{{min_digits},4}})\s*(?:/|\z)", 1
    ).try_cast("int")
