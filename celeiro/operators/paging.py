"""Optional filtering and deterministic pagination for DataFrames."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from celeiro.functions.text import ColumnOrName, as_column
from celeiro.operators.ranking import add_row_numbers

DEFAULT_PAGE_SIZE = 20
FALLBACK_PAGE_SIZE = 10
MAX_PAGE_SIZE = 100

# A top-k query sends every row up to the requested page to one task, so deeper pages use a distributed sort.
DEEPEST_TOP_K = 10_000


@dataclass(frozen=True)
class Page:
    """A pagination request: the 1-based page number and the page size."""

    number: int = 1
    size: int = DEFAULT_PAGE_SIZE

    def in_range(self) -> Page:
        size = min(self.size, MAX_PAGE_SIZE) if self.size >= 1 else FALLBACK_PAGE_SIZE
        return Page(max(self.number, 1), size)


FIRST_PAGE = Page()


def apply_optional_filters(
    df: DataFrame, *filters: tuple[ColumnOrName, object]
) -> DataFrame:
    """Apply an equality filter per ``(column, value)`` pair, skipping falsy values (None, empty string, 0)."""
    for column, value in filters:
        if value:
            df = df.filter(as_column(column) == F.lit(value))
    return df


def paginate(df: DataFrame, page: Page, position: str) -> DataFrame:
    """Return one page of rows, sorted by all columns from left to right with nulls last.

    The result starts with the ``position`` column, a 1-based row number across all pages, and ends with
    ``total``, ``page``, ``page_size`` and ``total_pages``.
    """
    page = page.in_range()
    offset = (page.number - 1) * page.size
    order_by = _listing_order(df)
    if offset + page.size <= DEEPEST_TOP_K:
        total = df.agg(F.count("*")).scalar()
        page_df = df.orderBy(*order_by).offset(offset).limit(page.size)
        # Spark warns about this unpartitioned window, but it only processes one page of rows.
        numbered_df = page_df.withColumn(
            position,
            F.row_number().over(Window.orderBy(*order_by)).cast("long") + offset,
        )
    else:
        all_rows_df, row_count = add_row_numbers(df, order_by, position)
        total = F.lit(row_count).cast("long")
        numbered_df = all_rows_df.filter(
            F.col(position).between(offset + 1, offset + page.size)
        ).orderBy(position)
    return numbered_df.select(position, *df.columns, total.alias("total")).withColumns(
        {
            "page": F.lit(page.number),
            "page_size": F.lit(page.size),
            "total_pages": _page_count("total", page.size),
        }
    )


def with_pagination(df: DataFrame, page_size: int, position: str) -> DataFrame:
    """Add ``position``, ``page``, ``total`` and ``total_pages`` to every row, consistent with ``paginate``."""
    numbered_df, row_count = add_row_numbers(df, _listing_order(df), position)
    total = F.lit(row_count).cast("long")
    return numbered_df.select(
        position,
        _page_count(position, page_size).alias("page"),
        *df.columns,
        total.alias("total"),
        _page_count(total, page_size).alias("total_pages"),
    )


def _listing_order(df: DataFrame) -> list[Column]:
    return [F.asc_nulls_last(name) for name in df.columns]


def _page_count(row_count: ColumnOrName, page_size: int) -> Column:
    return F.ceil(as_column(row_count) / page_size)
