"""Filtered, paginated listings. Every filter is optional: None, an empty string or 0 disables it."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from celeiro.functions.calendar import year_month
from celeiro.lakehouse import tables
from celeiro.lakehouse.star import StarSchema
from celeiro.operators.paging import (
    FIRST_PAGE,
    MAX_PAGE_SIZE,
    Page,
    with_pagination,
    paginate,
    apply_optional_filters,
)
from celeiro.plans.landed import open_star
from celeiro.plans.markets import ESTIMATES, HISTORY
from celeiro.reports.lookups import as_crop, as_date, as_text, as_upper


def crops_page(star: StarSchema, page: Page = FIRST_PAGE) -> DataFrame:
    return paginate(star.crops(), page, "posicao").drop("posicao")


def municipalities_page(
    star: StarSchema, uf: str | None = None, page: Page = FIRST_PAGE
) -> DataFrame:
    df = apply_optional_filters(star.municipalities(), ("uf", as_upper(uf)))
    return paginate(
        df.select("codigo_ibge", "id_municipio", "nome", "uf"), page, "posicao"
    ).drop("posicao")


def production_page(
    star: StarSchema,
    cultura: str | None = None,
    uf: str | None = None,
    ano: int | None = None,
    page: Page = FIRST_PAGE,
) -> DataFrame:
    """Return a page of surveyed harvests. ``uf`` filters on the municipality's state."""
    df = apply_optional_filters(
        star.fact(tables.HARVESTS),
        ("cultura", as_crop(cultura)),
        ("uf_municipio", as_upper(uf)),
        ("ano", ano),
    )
    measures = (
        "area_plantada_ha",
        "area_colhida_ha",
        "qtde_produzida_ton",
        "valor_producao_mil_reais",
    )
    return paginate(
        df.select("ano", *measures, "cultura", *_location_columns()),
        page,
        "id_producao",
    )


def estimates_page(
    star: StarSchema,
    cultura: str | None = None,
    uf: str | None = None,
    ano_agricola: str | None = None,
    page: Page = FIRST_PAGE,
) -> DataFrame:
    """Return a page of state harvest forecasts, falling back to the harvest history if no forecast is loaded."""
    df = apply_optional_filters(
        star.best_feed(tables.FORECASTS, ESTIMATES, HISTORY),
        ("cultura", as_crop(cultura)),
        ("uf", as_upper(uf)),
        ("ano_agricola", as_text(ano_agricola)),
    )
    measures = ("area_plantada_mil_ha", "producao_mil_t", "produtividade_t_ha")
    return paginate(
        df.select("uf", "ano_agricola", "safra", *measures, "cultura"), page, "id_conab"
    )


def seed_fields_page(
    star: StarSchema,
    cultura: str | None = None,
    uf: str | None = None,
    safra: str | None = None,
    page: Page = FIRST_PAGE,
) -> DataFrame:
    """Return a page of seed fields, with place names from the municipality dimension rather than the source feed."""
    df = apply_optional_filters(
        star.fact(tables.SEED_FIELDS),
        ("cultura", as_crop(cultura)),
        ("uf_municipio", as_upper(uf)),
        ("safra", as_text(safra)),
    )
    fact_cols = (
        "safra",
        "especie",
        "categoria",
        "area_ha",
        "producao_bruta_t",
        "producao_est_t",
        "cultura",
    )
    return paginate(
        df.select(*fact_cols, *_location_columns()), page, "id_sigef_producao"
    )


def pesticides_page(
    star: StarSchema,
    cultura: str | None = None,
    classe: str | None = None,
    page: Page = FIRST_PAGE,
) -> DataFrame:
    """Return a page of registered pesticides. The ``classe`` filter is case-insensitive."""
    df = apply_optional_filters(
        star.fact(tables.PESTICIDES),
        ("cultura", as_crop(cultura)),
        (F.upper("classe"), as_upper(classe)),
    )
    projected = df.select(
        "nr_registro", "marca_comercial", "classe", "praga_comum", "cultura"
    )
    return paginate(projected, page, "id_agrofit")


def fertiliser_sites_page(
    star: StarSchema,
    uf: str | None = None,
    atividade: str | None = None,
    page: Page = FIRST_PAGE,
) -> DataFrame:
    """Return a page of fertiliser sites. ``uf`` filters on the declared state; ``atividade`` is case-insensitive."""
    df = apply_optional_filters(
        star.fact(tables.FERTILISER_SITES),
        ("uf", as_upper(uf)),
        (F.upper("atividade"), as_upper(atividade)),
    )
    projected = df.select(
        "uf",
        "municipio",
        "nr_registro_estabelecimento",
        "razao_social",
        "area_atuacao",
        "atividade",
    )
    return paginate(projected, page, "id_fertilizante")


def weather_page(
    star: StarSchema,
    codigo_ibge: str | None = None,
    data_inicio: date | str | None = None,
    data_fim: date | str | None = None,
    page: Page = FIRST_PAGE,
) -> DataFrame:
    """Return a page of daily weather. The date range is inclusive."""
    df = _filter_date_range(
        star.fact(tables.WEATHER, as_text(codigo_ibge)), data_inicio, data_fim
    )
    projected = df.select(
        "data",
        "precipitacao_total_mm",
        "temp_media_c",
        "umidade_media",
        *_location_columns(),
    )
    return paginate(
        star.rereadable(projected) if as_text(codigo_ibge) else projected,
        page,
        "id_meteo",
    )


def climate_risk_page(
    star: StarSchema,
    codigo_ibge: str | None = None,
    cultura: str | None = None,
    id_solo: str | None = None,
    page: Page = FIRST_PAGE,
) -> DataFrame:
    """Return a page of planting risks per ten-day period and soil type."""
    risks = star.fact(tables.RISKS, as_text(codigo_ibge))
    df = apply_optional_filters(
        risks, ("cultura", as_crop(cultura)), ("tipo_solo", as_text(id_solo))
    )
    projected = df.select(
        "periodo_plantio",
        "tipo_solo",
        "risco_climatico",
        "cultura",
        *_location_columns("municipio"),
    )
    return paginate(
        star.rereadable(projected) if as_text(codigo_ibge) else projected,
        page,
        "posicao",
    )


def export_weather_pages(
    spark: SparkSession, folder: str, year: int = 2024
) -> DataFrame:
    """Return the full weather listing for a year, with the row and page numbers that pagination would assign."""
    weather = _filter_date_range(
        open_star(spark, folder).fact(tables.WEATHER),
        date(year, 1, 1),
        date(year, 12, 31),
    )
    return with_pagination(
        weather.select(
            "data", "precipitacao_total_mm", "temp_media_c", *_location_columns()
        ),
        MAX_PAGE_SIZE,
        "id_meteo",
    )


def _location_columns(name_alias: str = "municipio_nome") -> tuple[Column, Column]:
    return F.col("nome_municipio").alias(name_alias), F.col("uf_municipio").alias("uf")


def _filter_date_range(
    df: DataFrame, start_date: date | str | None, end_date: date | str | None
) -> DataFrame:
    """Filter to an inclusive date range. Each bound is also applied to ``ano_mes`` for partition pruning."""
    if start_date:
        bound = F.lit(as_date(start_date))
        df = df.filter(
            (F.col("data") >= bound) & (F.col("ano_mes") >= year_month(bound))
        )
    if end_date:
        bound = F.lit(as_date(end_date))
        df = df.filter(
            (F.col("data") <= bound) & (F.col("ano_mes") <= year_month(bound))
        )
    return df
