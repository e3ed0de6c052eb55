"""Example requests for each listing and for ad hoc SQL. Arguments are left unnormalised to mimic web form input."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from celeiro.lakehouse.catalog import Catalog
from celeiro.lakehouse.star import StoredStar
from celeiro.lakehouse.store import Lakehouse
from celeiro.operators.paging import Page
from celeiro.plans.dimensions import dim_crop, dim_municipality
from celeiro.plans.landed import open_star
from celeiro.reports import listings


def list_crops(spark: SparkSession, landing: str) -> DataFrame:
    """Request page 0 of the crop dimension with size 0, which falls back to the first 10 crops."""
    lake = Lakehouse(spark)
    dim_crop(spark, landing, str(lake.root))
    return listings.crops_page(StoredStar(lake), Page(0, 0))


def list_municipalities(spark: SparkSession, landing: str) -> DataFrame:
    """Return the first page of Mato Grosso municipalities. The page size of 500 is capped at the maximum."""
    lake = Lakehouse(spark)
    dim_municipality(spark, landing, str(lake.root))
    return listings.municipalities_page(StoredStar(lake), uf=" mt ", page=Page(1, 500))


def list_production(spark: SparkSession, folder: str) -> DataFrame:
    """Return the second page of Mato Grosso soybean harvests across all years."""
    return listings.production_page(
        open_star(spark, folder), cultura=" Soja ", uf="mt", ano=0, page=Page(2)
    )


def list_estimates(spark: SparkSession, folder: str) -> DataFrame:
    """Return the first page of 2023/24 maize forecasts across all states."""
    return listings.estimates_page(
        open_star(spark, folder), cultura="MILHO", uf="", ano_agricola=" 2023/24"
    )


def list_seed_fields(spark: SparkSession, folder: str) -> DataFrame:
    """Return the first 50 soybean seed fields in Mato Grosso for 2023/2024."""
    star = open_star(spark, folder)
    return listings.seed_fields_page(
        star, cultura="soja", uf="mt", safra="2023/2024 ", page=Page(1, 50)
    )


def list_pesticides(spark: SparkSession, folder: str) -> DataFrame:
    """Return the first 100 soybean herbicide entries."""
    return listings.pesticides_page(
        open_star(spark, folder), cultura="Soja", classe=" herbicida", page=Page(1, 100)
    )


def list_fertiliser_sites(spark: SparkSession, folder: str) -> DataFrame:
    """Return the first page of Mato Grosso fertiliser producers."""
    return listings.fertiliser_sites_page(
        open_star(spark, folder), uf="mt", atividade="produtor "
    )


def list_weather(spark: SparkSession, folder: str) -> DataFrame:
    """Return the third page of daily weather from 2023-12-15 to 2024-01-31 across all municipalities."""
    star = open_star(spark, folder)
    return listings.weather_page(
        star, data_inicio=date(2023, 12, 15), data_fim=date(2024, 1, 31), page=Page(3)
    )


def list_climate_risk(spark: SparkSession, folder: str) -> DataFrame:
    """Return the second page of 100 planting risks for maize on class 2 soil across all municipalities."""
    star = open_star(spark, folder)
    return listings.climate_risk_page(
        star, codigo_ibge="", cultura="Milho", id_solo=" 2", page=Page(2, 100)
    )


def production_by_state(
    catalog: Catalog, crops: list[str], first_year: int
) -> DataFrame:
    """Sum stored production by crop, state and year. Crop names are bound as SQL parameters to prevent injection."""
    query = """
        SELECT nome_padronizado AS cultura, uf, ano,
            count(*) AS n_municipios, sum(qtde_produzida_ton) AS qtde_produzida_ton
        FROM fato_producao_pam JOIN dim_cultura USING (id_cultura) JOIN dim_municipio USING (id_municipio)
        WHERE array_contains(:crops, nome_padronizado) AND ano >= :first_year
        GROUP BY ALL"""
    return catalog.sql(query, {"crops": crops, "first_year": first_year})
