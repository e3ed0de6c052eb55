"""Shared test helpers for writing small landing tables, inspecting query plans and comparing results with DuckDB."""

from __future__ import annotations

import math
from collections.abc import Iterable, Mapping, Sequence
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema

from celeiro.sources.feeds import Feed


def write_landing_table(
    folder: Path,
    feed: Feed,
    rows: Iterable[Mapping[str, object]],
    name: str | None = None,
) -> None:
    """Write a landing table as Parquet. Missing columns are null, and ``linha`` defaults to the 1-based row number."""
    folder.mkdir(parents=True, exist_ok=True)
    numbered_rows = [{"linha": index, **row} for index, row in enumerate(rows, start=1)]
    table = pa.Table.from_pylist(numbered_rows, to_arrow_schema(feed.schema))
    pq.write_table(table, folder / f"{name or feed.name}.parquet")


def make_municipality(
    code: str, name: str, state: str | None = "MT", region: str = "1"
) -> dict[str, object]:
    return {
        "id": code,
        "nome": name,
        "microrregiao": {"id": region, "mesorregiao": {"uf": {"sigla": state}}},
    }


def collect_sorted_rows(df: DataFrame | pa.Table, *columns: str) -> list[tuple]:
    """Return the rows as sorted tuples, with nulls last."""
    if columns:
        df = df.select(list(columns))
    table = df.toArrow() if isinstance(df, DataFrame) else df
    return sorted(
        zip(*(column.to_pylist() for column in table.columns)), key=_row_sort_key
    )


def executed_plan(df: DataFrame) -> str:
    """Run the query and return its final physical plan after adaptive query execution (AQE)."""
    df.collect()
    return df._jdf.queryExecution().executedPlan().toString()


def query_duckdb(sql: str, folder: str | Path) -> pa.Table:
    with duckdb.connect() as connection:
        for path in Path(folder).glob("*.parquet"):
            connection.read_parquet(
                f"{path}/*.parquet" if path.is_dir() else str(path)
            ).create_view(path.stem)
        return connection.sql(sql).to_arrow_table()


def assert_matches_sql(result_df: DataFrame, sql: str, folder: str | Path) -> None:
    """Assert that columns, types and rows match the DuckDB result, ignoring row order and floating-point noise."""
    actual = result_df.toArrow()
    expected = query_duckdb(sql, folder)
    assert _column_types(actual) == _column_types(expected)
    assert_same_rows(collect_sorted_rows(actual), collect_sorted_rows(expected))


def assert_same_rows(actual: Sequence[tuple], expected: Sequence[tuple]) -> None:
    for position, (actual_row, expected_row) in enumerate(
        zip(sorted(actual, key=_row_sort_key), sorted(expected, key=_row_sort_key))
    ):
        assert actual_row == expected_row or _is_close(
            actual_row, expected_row
        ), f"row {position}: {actual_row} != {expected_row}"
    assert len(actual) == len(expected)


def _column_types(table: pa.Table) -> list[tuple[str, object]]:
    return [
        (field.name, field.type.id if field.type.num_fields else field.type)
        for field in table.schema
    ]


def _row_sort_key(row: tuple) -> tuple:
    exact_key = tuple((value is None, _value_sort_key(value)) for value in row)
    return exact_key, tuple(
        float(f"{value:.9g}") for value in row if isinstance(value, float)
    )


def _value_sort_key(value: object) -> object:
    return 0 if value is None or isinstance(value, float | dict) else value


def _is_close(got: object, wanted: object) -> bool:
    if isinstance(got, float) and isinstance(wanted, float | int):
        return math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-9)
    if isinstance(got, dict) and isinstance(wanted, dict):
        return _is_close(tuple(got.items()), tuple(wanted.items()))
    if isinstance(got, tuple) and isinstance(wanted, tuple):
        return len(got) == len(wanted) and all(map(_is_close, got, wanted))
    return got == wanted
