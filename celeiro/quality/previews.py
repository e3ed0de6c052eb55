"""Previews of raw files as the loads parse them, before any row is validated, matched or dropped.

Use them to check that a new or unusual delivery was parsed as the publisher intended.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from celeiro.filesystem import StoragePath
from celeiro.functions.text import folded, trimmed, value_of
from celeiro.plans.harvests import clean_harvests
from celeiro.plans.seeds import clean_seed_fields
from celeiro.plans.weather import clean_answers, explode_days
from celeiro.sources import feeds
from celeiro.sources.crop_files import filled_periods
from celeiro.sources.delimited import Dialect, read_delimited
from celeiro.sources.feeds import Feed
from celeiro.sources.files import drop_rejected
from celeiro.sources.provenance import POSITION


def preview_lines(folder: StoragePath, dialect: Dialect) -> DataFrame:
    """Return the lines the dialect accepts as string columns named by the file headers, with their landing position."""
    lines = read_delimited(folder, dialect, defaults={"linha": POSITION})
    return lines.withColumn("linha", F.col("linha").try_cast("bigint"))


def preview_cells(folder: StoragePath, dialect: Dialect) -> DataFrame:
    """Unpivot to one trimmed value per line and column, so that files with different layouts can be compared."""
    lines = preview_lines(folder, dialect).withColumn("table_name", F.lit(folder.name))
    cells = lines.unpivot(["table_name", "linha"], None, "column_name", "field_value")
    return cells.withColumn("field_value", trimmed("field_value"))


def preview_zoning(folder: StoragePath) -> DataFrame:
    """Return each zoning row's normalised crop label, code, soil and non-empty period count, for any file layout."""
    zoning = _read_accepted_rows(feeds.ZONING, folder)
    return zoning.select(
        "linha",
        folded(value_of("nome_cultura")).alias("cultura"),
        value_of("geocodigo").alias("cod_municipio_ibge"),
        value_of("cod_solo").alias("tipo_solo"),
        filled_periods(zoning).alias("filled_periods"),
    )


def preview_seed_fields(folder: StoragePath) -> DataFrame:
    """Return the main columns of seed-field exports in either layout, followed by any columns not in the schema."""
    raw = _read_accepted_rows(feeds.SEED_FIELDS, folder)
    extra_cols = [
        name for name in raw.columns if name not in feeds.SEED_FIELDS.schema.names
    ]
    return clean_seed_fields(raw).select(
        "safra", "especie", "municipio", "uf", "area_ha", "producao_est_t", *extra_cols
    )


def preview_harvests(folder: StoragePath) -> DataFrame:
    """Return each value in the harvest survey's JSON arrays with the requested crop."""
    aliases = {
        "d1c": "cod_municipio_ibge",
        "d1n": "municipio_nome",
        "d2n": "variavel",
        "d3n": "ano",
    }
    harvests = clean_harvests(_read_accepted_rows(feeds.HARVESTS, folder))
    return harvests.select(
        "cultura",
        *(value_of(name).alias(alias) for name, alias in aliases.items()),
        "valor",
    )


def preview_weather(folder: StoragePath) -> DataFrame:
    """Explode each parseable weather response to one row per daily entry, including overlaps and invalid dates."""
    days = explode_days(clean_answers(_read_accepted_rows(feeds.WEATHER, folder)))
    return days.select(
        "linha",
        "posicao",
        "codigo_ibge",
        "data",
        "precipitacao_total_mm",
        "temp_media_c",
    )


def _read_accepted_rows(feed: Feed, folder: StoragePath) -> DataFrame:
    return drop_rejected(feed.scan(folder, check_each_file=False))
