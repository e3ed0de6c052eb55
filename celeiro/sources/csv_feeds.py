"""Readers that map each publisher's delimited exports to the landing tables' column names."""

from __future__ import annotations

import re

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from celeiro.errors import ContractError, require_columns
from celeiro.functions.calendar import get_period_columns
from celeiro.functions.text import NULL_TOKENS, apply_corrections
from celeiro.sources.delimited import Dialect, make_header_mapper, scan_delimited
from celeiro.sources.files import RawFiles
from celeiro.sources.provenance import FROM_PATH, LANDED_AT, POSITION

# The cultivar registry also uses dashes for null values.
REGISTRY_NULL_TOKENS = (*NULL_TOKENS, "-", "--")

SEMICOLON_UTF8 = Dialect(";", skip_long_lines=True)
SEMICOLON_LATIN1 = Dialect(";", "ISO-8859-1", skip_leading_space=True)
COMMA_UTF8 = Dialect(",")
# Zoning is the widest feed, so null token handling is deferred to the unpivot, where it is far cheaper.
ZONING_DIALECT = Dialect(";", skip_long_lines=True, null_tokens=())
REGISTRY_DIALECT = Dialect(
    ",", skip_leading_space=True, null_tokens=REGISTRY_NULL_TOKENS
)

# Maps the file names that CONAB publishes to its six feeds.
CONAB_FILES = {
    "SerieHistoricaGraos": "producao_historica",
    "LevantamentoGraos": "producao_estimativa",
    "PrecosMensalUF": "precos_uf_mensal",
    "PrecosMensalMunicipio": "precos_mun_mensal",
    "PrecosSemanalUF": "precos_uf_semanal",
    "PrecosSemanalMunicipio": "precos_mun_semanal",
}

# Mappings from normalised source headers to landing table columns.
ZONING_HEADERS = {"cultura_raw": "nome_cultura", "solo": "cod_solo"}
ZONING_CODE_HEADER = re.compile("ibge|cd_mun|codigo_mun|geocodigo")
REGISTRY_HEADERS = {
    "grupo_da_especie": "grupo_especie",
    "no_formulario": "nr_formulario",
    "no_registro": "nr_registro",
    "data_do_registro": "data_registro",
    "data_de_validade_do_registro": "data_validade",
    "mantenedor_requerente_nome": "mantenedor",
}
SEED_FIELD_HEADERS = {
    "ds_safra": "safra",
    "ds_especie": "especie",
    "ds_categoria": "categoria",
    "ds_cultivar": "cultivar",
    "ds_municipio": "municipio",
    "ds_uf": "uf",
    "ds_status": "status",
    "dt_plantio": "data_do_plantio",
    "dt_colheita": "data_de_colheita",
    "nr_area": "area",
    "nr_producao_bruta": "producao_bruta",
    "nr_producao_est": "producao_estimada",
}
SEED_RESERVE_HEADERS = {"dataplantia": "dataplantio"}


def read_zoning_files(files: RawFiles) -> DataFrame:
    """Climate-risk files. Without a label column, the crop is the one in a name such as ``zarc_soja.csv``."""
    return scan_delimited(
        files,
        ZONING_DIALECT,
        _map_zoning_headers,
        defaults={"linha": POSITION, "nome_cultura": FROM_PATH},
        path_pattern=r"/zarc_([^/.]+)[^/]*(?:/part-[^/]*)?$",
        path_column="nome_cultura",
    )


def _map_zoning_headers(headers: list[str]) -> list[str]:
    if duplicates := sorted(
        {header for header in get_period_columns(headers) if headers.count(header) > 1}
    ):
        raise ContractError(
            f"a zoning file has the period column(s) {', '.join(duplicates)} more than once"
        )
    aliases = {
        header: column
        for header, column in ZONING_HEADERS.items()
        if column not in headers
    }
    code_header = next(filter(ZONING_CODE_HEADER.search, headers), None)
    return make_header_mapper(aliases | {code_header: "geocodigo"})(headers)


def read_conab_files(files: RawFiles) -> DataFrame:
    """Read forecast or price files. The feed is derived from the file or folder name, in CONAB's naming or ours."""
    return scan_delimited(
        files,
        SEMICOLON_LATIN1,
        defaults={
            "feed": apply_corrections(FROM_PATH, CONAB_FILES),
            "recebido_em": LANDED_AT,
        },
        path_pattern=f".*/({'|'.join([*CONAB_FILES, *CONAB_FILES.values()])})",
        path_column="feed",
    )


def read_pesticide_files(files: RawFiles) -> DataFrame:
    return scan_delimited(files, SEMICOLON_UTF8)


def read_registry_files(files: RawFiles) -> DataFrame:
    """Read cultivar registry exports, falling back to the species group if the common name column is missing."""
    defaults = {"linha": POSITION, "nome_comum": "grupo_especie"}
    return scan_delimited(files, REGISTRY_DIALECT, _map_registry_headers, defaults)


def _map_registry_headers(headers: list[str]) -> list[str]:
    columns = make_header_mapper(REGISTRY_HEADERS)(headers)
    if "grupo_especie" not in columns:
        require_columns(
            columns, ["nome_comum"], "a registry export without species groups"
        )
    return columns


def read_fertiliser_files(files: RawFiles) -> DataFrame:
    """Read site registry downloads, dated by the ISO date in the file name or else the file's modification time.

    Files are numbered in reverse name order so that each site's first row comes from its latest download.
    """
    download_date = F.coalesce(F.col(FROM_PATH).try_cast("date"), F.to_date(LANDED_AT))
    return scan_delimited(
        files.only(reversed(files.uris)),
        SEMICOLON_LATIN1,
        defaults={"linha": POSITION, "baixado_em": download_date},
        path_pattern=r"(\d{4}-\d\d-\d\d)[^/]*$",
    )


def read_seed_field_files(files: RawFiles) -> DataFrame:
    """Read seed-field exports with either prefixed (``DS_ESPECIE``) or plain (``Especie``) headers."""
    return scan_delimited(files, SEMICOLON_UTF8, make_header_mapper(SEED_FIELD_HEADERS))


def read_seed_reserve_files(files: RawFiles) -> DataFrame:
    return scan_delimited(
        files, SEMICOLON_UTF8, make_header_mapper(SEED_RESERVE_HEADERS)
    )


def read_plain_files(files: RawFiles) -> DataFrame:
    """Read CSV files that already use the landing table's column names: survey values, indices or coordinates."""
    return scan_delimited(files, COMMA_UTF8, defaults={"linha": POSITION})
