"""Readers for JSON responses from the statistics and weather APIs, using the landing tables' column names."""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from celeiro.errors import require_columns
from celeiro.functions.parsing import number
from celeiro.operators.frames import with_optimizer_barrier
from celeiro.sources.files import (
    FILE_PATH_COLUMN,
    REJECTED_COLUMN,
    RawFiles,
    extract_from_path,
)
from celeiro.sources.provenance import (
    FROM_PATH,
    LANDED_AT,
    POSITION,
    PROVENANCE,
    with_provenance,
)

MICRO_REGION_TYPE = "struct<id: string, nome: string, mesorregiao: struct<nome: string, uf: struct<sigla: string>>>"
IMMEDIATE_REGION_TYPE = "struct<nome: string, regiao_intermediaria: struct<nome: string, uf: struct<sigla: string>>>"
DAILY_SERIES_TYPE = """struct<time: array<string>, precipitation_sum: array<double>, temperature_2m_max: array<double>,
    temperature_2m_min: array<double>, temperature_2m_mean: array<double>>"""

DIRECTORY_ENTRY_SCHEMA = """id string, nome string,
    microrregiao struct<id: string, nome: string, mesorregiao: struct<nome: string, UF: struct<sigla: string>>>,
    `regiao-imediata` struct<nome: string, `regiao-intermediaria`: struct<nome: string, UF: struct<sigla: string>>>"""
_HARVEST_FIELDS = ("D1C", "D1N", "D2N", "D3N", "D4C", "D4N", "V")
WEATHER_RESPONSE_SCHEMA = f"""linha bigint, codigo_ibge string, latitude double, longitude double,
    consultado_em timestamp_ntz, daily {DAILY_SERIES_TYPE}"""
_IBGE_CODE_PATH_PATTERN = r"/[^/\d]*(\d{7})[^/]*$"


def read_directory_files(files: RawFiles) -> DataFrame:
    """Read the municipality directory from JSON arrays of nested records."""
    return _scan_arrays(files, DIRECTORY_ENTRY_SCHEMA).select(
        F.col(POSITION).alias("linha"),
        "id",
        "nome",
        F.col("microrregiao").cast(MICRO_REGION_TYPE),
        F.col("regiao-imediata").cast(IMMEDIATE_REGION_TYPE).alias("regiao_imediata"),
    )


def read_harvest_files(files: RawFiles) -> DataFrame:
    """Read harvest survey responses, skipping the header element at the start of each JSON array.

    A response does not identify the requested crop, so it must be stored in a directory named ``<crop>`` or
    ``cultura=<crop>``. A truncated array fails the read, since skipping it would lose an entire crop.
    """
    records_df = _scan_arrays(
        files,
        ", ".join(f"{name} string" for name in _HARVEST_FIELDS),
        r"([^/=]+)/[^/]+$",
    )
    is_header = F.coalesce(F.col("D1C").rlike(r"\A\D.*\(Código\)\z"), F.lit(False))
    return records_df.filter(~is_header).select(
        F.col(POSITION).alias("linha"),
        *(F.col(name).alias(name.lower()) for name in _HARVEST_FIELDS),
        F.col(FROM_PATH).alias("cultura_raw"),
        F.lit(False).alias(REJECTED_COLUMN),
    )


def _scan_arrays(
    files: RawFiles, schema: str, path_pattern: str | None = None
) -> DataFrame:
    """Read JSON array elements with provenance. Every required field must appear at least once in each file."""
    if required := [
        name
        for name in StructType.fromDDL(schema).names
        if name.lower() in files.required
    ]:
        # Read as VARIANT to distinguish an explicit null from a missing field.
        variant_df = _read_array_elements(
            files, ", ".join(f"{name} variant" for name in required)
        )
        for uri, *counts in sorted(
            variant_df.groupBy(FILE_PATH_COLUMN).agg(*map(F.count, required)).collect()
        ):
            present = [
                name for name, count in zip(required, counts, strict=True) if count
            ]
            require_columns(present, map(str.lower, required), f"the file {uri}")
    return with_provenance(
        _read_array_elements(files, schema), files.uris, path_pattern
    )


def _read_array_elements(files: RawFiles, schema: str) -> DataFrame:
    return files.spark.read.schema(schema).json(
        files.paths, multiLine=True, mode="FAILFAST"
    )


def read_weather_files(files: RawFiles) -> DataFrame:
    """Read weather responses from JSON Lines or multiline JSON, flagging malformed ones in ``REJECTED_COLUMN``.

    Unparseable values become null, as does ``daily`` for a failed request. For a raw API response, the municipality
    comes from the seven-digit code in the file name, and the timestamp and position from file metadata. Files that
    are mostly JSON Lines are splittable like any text file; every other file is read by a single task.
    """
    jsonl_uris = _check_weather_files(files)
    multiline_files = files.only(sorted(set(files.uris) - set(jsonl_uris)))
    lines_df, wholetext_df = (
        with_provenance(scan_df, files.uris, _IBGE_CODE_PATH_PATTERN)
        for scan_df in (
            files.only(jsonl_uris).lines(),
            files.spark.read.text(multiline_files.paths, wholetext=True),
        )
    )
    documents_df = wholetext_df.select(
        *PROVENANCE,
        F.posexplode(_split_documents(F.col("value"))).alias("index", "value"),
    )
    documents_df = documents_df.withColumn(
        POSITION, F.col(POSITION) + F.col("index")
    ).drop("index")
    parsed_df = lines_df.unionByName(documents_df).select(
        *PROVENANCE, _parse_response(F.col("value")).alias("answer")
    )

    response = F.col("answer")
    measure_names = StructType.fromDDL(DAILY_SERIES_TYPE).names[1:]
    measures = (
        F.transform(response["daily"][name], number).alias(name)
        for name in measure_names
    )
    return with_optimizer_barrier(parsed_df, "answer").select(
        F.coalesce(response["linha"].try_cast("bigint"), POSITION).alias("linha"),
        F.coalesce(response["codigo_ibge"], FROM_PATH).alias("codigo_ibge"),
        *(number(response[name]).alias(name) for name in ("latitude", "longitude")),
        F.coalesce(
            response["consultado_em"].try_cast("timestamp_ntz"), LANDED_AT
        ).alias("consultado_em"),
        F.when(
            response["daily"].isNotNull(),
            F.struct(response["daily"]["time"].alias("time"), *measures),
        ).alias("daily"),
        _is_malformed(response).alias(REJECTED_COLUMN),
    )


def _check_weather_files(files: RawFiles) -> Sequence[str]:
    """Return the JSON Lines file URIs. Raise if a file has responses but all lack a municipality or all lack a result."""
    line = F.col("value")
    lengths_without_brace = [F.length(F.replace(line, F.lit(brace))) for brace in "{}"]
    is_complete_object = (
        F.trim(line).startswith("{")
        & F.trim(line).endswith("}")
        & (lengths_without_brace[0] == lengths_without_brace[1])
    )
    key_patterns = {"daily": "daily|error", "codigo_ibge": "codigo_ibge"}
    detected_fields = (
        F.when(F.bool_or(line.rlike(rf'"(?:{pattern})"\s*(?::|\z)')), name)
        for name, pattern in key_patterns.items()
    )
    is_mostly_jsonl = 2 * F.count_if(is_complete_object) > F.count("*")
    profiles_df = (
        files.lines()
        .groupBy(FILE_PATH_COLUMN)
        .agg(is_mostly_jsonl, F.array_compact(F.array(*detected_fields)))
    )

    jsonl_uris = []
    incomplete_files = {}
    required = key_patterns.keys() & files.required
    for uri, is_jsonl, present in profiles_df.collect():
        jsonl_uris += [uri] * is_jsonl
        present += ["codigo_ibge"] * bool(
            extract_from_path(uri, _IBGE_CODE_PATH_PATTERN)
        )
        if required - set(present):
            incomplete_files[uri] = present
    if incomplete_files:
        wholetext_df = files.spark.read.text(
            files.only(incomplete_files).paths, wholetext=True
        )
        has_response = F.exists(
            _split_documents(line),
            lambda document: ~_is_malformed(_parse_response(document)),
        )
        for (uri,) in (
            wholetext_df.filter(has_response).select(FILE_PATH_COLUMN).take(1)
        ):
            require_columns(incomplete_files[uri], required, f"the file {uri}")
    return jsonl_uris


def _split_documents(text: Column) -> Column:
    """Split after each line that closes a JSON document, then split malformed parts before each line that opens one."""
    parts = F.transform(
        F.split(text, r"(?<=\})[ \t\r]*+\n\s*+(?![,}\]])"),
        lambda part: F.when(
            _is_malformed(_parse_response(part)), F.split(part, r"\n(?=\{)")
        ).otherwise(F.array(part)),
    )
    return F.filter(F.flatten(parts), lambda document: document.rlike(r"\S"))


def _parse_response(document: Column) -> Column:
    """Parse all values as strings, so that only invalid JSON syntax marks a response as malformed."""
    string_schema = re.sub(
        "bigint|double|timestamp_ntz", "string", WEATHER_RESPONSE_SCHEMA
    )
    without_bom = F.ltrim(document, F.lit("\N{ZERO WIDTH NO-BREAK SPACE}"))
    return F.from_json(
        without_bom,
        f"{string_schema}, unparsed string",
        {"columnNameOfCorruptRecord": "unparsed"},
    )


def _is_malformed(response: Column) -> Column:
    return response["unparsed"].isNotNull()
