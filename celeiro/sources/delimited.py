"""Read delimited files that may differ in header spelling, column order and compression."""

from __future__ import annotations

import csv
import re
from collections import defaultdict
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import (
    Column,
    DataFrame,
    DataFrameReader,
    DataFrameWriter,
    SparkSession,
)
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from celeiro.errors import require_columns
from celeiro.filesystem import StoragePath
from celeiro.functions.text import (
    NULL_TOKENS,
    ColumnOrName,
    as_column,
    normalise_literal,
    value_of,
)
from celeiro.operators.frames import transform_columns, union_by_name
from celeiro.sources.files import (
    FILE_PATH_COLUMN,
    REJECTED_COLUMN,
    RawFiles,
    drop_rejected,
    extract_from_path,
)
from celeiro.sources.provenance import PROVENANCE, with_provenance

_MALFORMED = "_malformed_line"


@dataclass(frozen=True)
class Dialect:
    """A publisher's CSV format options. In every dialect, quotes are escaped by doubling and backslashes are literal."""

    separator: str
    encoding: str = "UTF-8"
    skip_leading_space: bool = False
    # If true, lines with more fields than the header are rejected; otherwise they fail the read.
    skip_long_lines: bool = False
    null_tokens: tuple[str, ...] = NULL_TOKENS

    def reader(self, spark: SparkSession, columns: Sequence[str]) -> DataFrameReader:
        """Return a reader that maps fields to ``columns`` by position, all as strings."""
        schema = StructType([StructField(name, StringType()) for name in columns])
        return spark.read.schema(schema).options(
            **self._options(), ignoreLeadingWhiteSpace=self.skip_leading_space
        )

    def writer(self, df: DataFrame) -> DataFrameWriter:
        return df.write.options(
            **self._options(),
            ignoreLeadingWhiteSpace=False,
            ignoreTrailingWhiteSpace=False,
        )

    def _options(self) -> dict[str, object]:
        return {
            "sep": self.separator,
            "encoding": self.encoding,
            "header": True,
            "escape": '"',
        }


class _Layout(NamedTuple):
    headers: tuple[str, ...]
    # The record terminator if the file has multiline quoted values, otherwise None.
    record_end: str | None


def normalise_header(header: str) -> str:
    """Normalise a header and replace each run of spaces or punctuation with a single underscore."""
    return re.sub(r"[\W_]+", "_", normalise_literal(header)).strip("_")


def make_header_mapper(aliases: Mapping[str, str]) -> Callable[[list[str]], list[str]]:
    """Return a function that renames headers using ``aliases`` and leaves unmapped headers unchanged."""
    return lambda headers: [aliases.get(header, header) for header in headers]


def read_delimited(
    folder: StoragePath, dialect: Dialect, **options: object
) -> DataFrame:
    """Read every file under ``folder`` with ``scan_delimited`` and drop rejected records."""
    return drop_rejected(scan_delimited(RawFiles.below(folder), dialect, **options))


def scan_delimited(
    files: RawFiles,
    dialect: Dialect,
    header_mapper: Callable[[list[str]], list[str]] = list,
    defaults: Mapping[str, ColumnOrName] | None = None,
    path_pattern: str | None = None,
    path_column: str | None = None,
) -> DataFrame:
    """Read plain or gzip files as string columns plus a ``REJECTED_COLUMN`` flag, converting null tokens to null.

    Files are grouped by layout and each layout is scanned once. Only files with multiline quoted values are
    read whole by a single task; the others are split. Lines with too few fields are padded with nulls.

    ``header_mapper`` maps a layout's normalised headers to column names. Missing columns are filled from
    ``defaults``, which may reference the ``with_provenance`` columns; the default for ``path_column`` applies only
    where ``path_pattern`` matches. A missing column with no default is null, or raises an error if it is required.
    """
    defaults, layout_dfs = defaults or {}, []
    for layout, uris in _group_files_by_layout(files, dialect).items():
        columns = _deduplicate_column_names(header_mapper(list(layout.headers)))
        for uri in uris:
            default_columns = [
                name
                for name in defaults
                if name != path_column or extract_from_path(uri, path_pattern)
            ]
            require_columns(
                [*columns, *default_columns], files.required, f"the file {uri}"
            )
        # With column pruning enabled, the parser would detect a wrong field count only for some projections.
        reader = dialect.reader(files.spark, [*columns, _MALFORMED])
        reader = reader.options(
            columnNameOfCorruptRecord=_MALFORMED, columnPruning=False
        )
        raw_df = reader.csv(
            files.only(uris).paths,
            multiLine=bool(layout.record_end),
            lineSep=layout.record_end,
        )
        df = raw_df.withColumn(
            REJECTED_COLUMN, _has_extra_fields(columns, dialect)
        ).drop(_MALFORMED)
        if dialect.null_tokens:
            df = transform_columns(
                df, columns, lambda column: value_of(column, dialect.null_tokens)
            )
        if defaults_to_apply := {
            name: value for name, value in defaults.items() if name not in columns
        }:
            string_defaults = {
                name: as_column(value).cast("string")
                for name, value in defaults_to_apply.items()
            }
            df = (
                with_provenance(df, files.uris, path_pattern)
                .withColumns(string_defaults)
                .drop(*PROVENANCE)
            )
        layout_dfs.append(df)
    null_columns = (F.lit(None).cast("string").alias(name) for name in files.required)
    return (
        union_by_name(layout_dfs)
        if layout_dfs
        else files.spark.range(0).select(*null_columns)
    )


def _group_files_by_layout(
    files: RawFiles, dialect: Dialect
) -> dict[_Layout, list[str]]:
    """Group file URIs by layout, detecting headers and multiline quoted values in a single pass."""
    line = F.col("value")
    has_open_quote = line.contains('"') & _strip_quoted_values(line, dialect).rlike(
        f'{_field_start_pattern(dialect)}"'
    )
    # collect_set makes Spark use hash aggregation; the header aggregate alone would sort the lines by file.
    file_profiles = sorted(
        _first_line_per_file(
            files.lines(), F.array_max(F.collect_set(has_open_quote))
        ).collect()
    )
    terminators = {}
    if multiline_uris := [
        uri for uri, _, is_multiline in file_profiles if is_multiline
    ]:
        raw_lines = files.spark.read.text(
            files.only(multiline_uris).paths, lineSep="\n"
        )
        terminators = {
            uri: "\r\n" if line[-1:] == b"\r" else "\n"
            for uri, line in _first_line_per_file(raw_lines).collect()
        }
    uris_by_layout = defaultdict(list)
    for uri, header_bytes, _ in file_profiles:
        header_line = bytes(header_bytes).decode(dialect.encoding, errors="replace")
        headers = next(
            csv.reader(
                [header_line], delimiter=dialect.separator, skipinitialspace=True
            )
        )
        uris_by_layout[
            _Layout(tuple(map(normalise_header, headers)), terminators.get(uri))
        ].append(uri)
    return uris_by_layout


def _first_line_per_file(lines: DataFrame, *extra_aggregates: Column) -> DataFrame:
    position = F.when(
        F.col("_metadata.file_block_start") == 0, F.monotonically_increasing_id()
    )
    indexed_lines = lines.select(
        F.col(FILE_PATH_COLUMN).alias("uri"), "value", position.alias("place")
    )
    return indexed_lines.groupBy("uri").agg(
        F.min_by(F.col("value").cast("binary"), "place"), *extra_aggregates
    )


def _deduplicate_column_names(names: list[str]) -> list[str]:
    """Replace empty and duplicate column names with positional names."""
    return [
        name if name and name not in names[:index] else f"campo_{index + 1}"
        for index, name in enumerate(names)
    ]


def _field_start_pattern(dialect: Dialect) -> str:
    return rf"(\A|{re.escape(dialect.separator)}){' *' if dialect.skip_leading_space else ''}"


def _strip_quoted_values(text: Column, dialect: Dialect) -> Column:
    """Remove complete quoted values from the text, leaving unterminated ones in place."""
    return F.regexp_replace(
        text, rf'{_field_start_pattern(dialect)}(?:"[^"]*+")++(?!")', "$1"
    )


def _has_extra_fields(columns: Sequence[str], dialect: Dialect) -> Column:
    """Flag lines with too many fields, or fail the read if ``dialect.skip_long_lines`` is false.

    Spark marks both short and long lines as malformed, so separators are counted to tell them apart.
    """
    line = F.col(_MALFORMED)
    separator_count = F.regexp_count(
        _strip_quoted_values(line, dialect), F.lit(re.escape(dialect.separator))
    )
    has_too_many_fields = F.col(columns[-1]).isNotNull() | (
        separator_count >= len(columns)
    )
    error_message = F.concat(
        F.lit(f"expected {len(columns)} fields in the line: "), line
    )
    reject_or_raise = (
        F.lit(True) if dialect.skip_long_lines else F.raise_error(error_message)
    )
    return F.when(line.isNotNull() & has_too_many_fields, reject_or_raise).otherwise(
        False
    )
