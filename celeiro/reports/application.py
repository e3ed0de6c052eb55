"""Application window report: whether monthly rainfall and in-state suppliers favoured applying fertiliser."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from celeiro.functions.calendar import format_year_month
from celeiro.functions.measures import bin_by_lower_bounds, exact_sum, round2
from celeiro.functions.text import contains_ignore_case
from celeiro.lakehouse import tables
from celeiro.lakehouse.star import StarSchema
from celeiro.operators.joins import lookup_join
from celeiro.plans.landed import open_star
from celeiro.reports.lookups import get_municipality

# Inclusive range of monthly rainfall that carries fertiliser into the soil without washing it away.
RAIN_WINDOW_MM = (50, 200)
MIN_SUPPLIERS = 3

# Matched as a case-insensitive substring, so by default "Inativo" also matches.
ACTIVE_STATUS = "ATIVO"

# Minimum number of sites in the state for each capacity tier.
CAPACITY_TIERS = ((50, "Alta"), (15, "Média"), (1, "Baixa"))
NO_CAPACITY = "Sem cobertura"


def rain_in_window(rain_col: str) -> Column:
    return F.col(rain_col).between(*RAIN_WINDOW_MM)


def monthly_totals(weather: DataFrame) -> DataFrame:
    return weather.groupBy("codigo_ibge", "ano_mes").agg(
        exact_sum("precipitacao_total_mm").alias("rain")
    )


def rate_monthly_suitability(
    monthly_rain: DataFrame, sites: DataFrame, active_status: str = ACTIVE_STATUS
) -> DataFrame:
    """Rate ``monthly_totals`` rows joined with municipality ``nome`` and ``uf``. Null rainfall gives a null flag."""
    supplier_counts = (
        sites.filter(contains_ignore_case("status_registro", active_status))
        .groupBy("uf")
        .count()
    )
    n_suppliers = F.zeroifnull("count")
    is_suitable = F.when(
        F.col("rain").isNotNull(),
        rain_in_window("rain") & (n_suppliers >= MIN_SUPPLIERS),
    )
    return lookup_join(
        monthly_rain, supplier_counts, ["uf"], "left", spread_by=["codigo_ibge"]
    ).select(
        "codigo_ibge",
        format_year_month("ano_mes").alias("mes_referencia"),
        F.col("nome").alias("municipio"),
        "uf",
        n_suppliers.alias("estabelecimentos_insumos"),
        round2("rain").alias("acumulado_chuvas_mm"),
        is_suitable.alias("janela_perfeita_aplicacao"),
        bin_by_lower_bounds(n_suppliers, CAPACITY_TIERS, NO_CAPACITY).alias(
            "capacidade_de_atendimento"
        ),
    )


def application_window(spark: SparkSession, folder: str) -> DataFrame:
    """Rate fertiliser application suitability for every municipality and month with weather data."""
    star = open_star(spark, folder)
    municipalities = star.municipalities().select("codigo_ibge", "nome", "uf")
    monthly_rain = lookup_join(
        star.reduced(tables.WEATHER, monthly_totals), municipalities, ["codigo_ibge"]
    )
    return rate_monthly_suitability(monthly_rain, star.fact(tables.FERTILISER_SITES))


def application_window_of(
    star: StarSchema, codigo_ibge: str, ano: int, mes: int
) -> DataFrame:
    """Return the row for one municipality and month, with null rainfall if there is no weather data.

    Raises ``UnknownKeyError`` for an unknown municipality code.
    """
    if not 1 <= int(mes) <= 12:
        raise ValueError(f"mes must be from 1 to 12, not {mes}")
    municipality = get_municipality(star, codigo_ibge)
    month = int(ano) * 100 + int(mes)
    weather = star.fact(tables.WEATHER, municipality.codigo_ibge).filter(
        F.col("ano_mes") == month
    )
    attributes = {
        "codigo_ibge": municipality.codigo_ibge,
        "nome": municipality.nome,
        "uf": municipality.uf,
    }
    literal_cols = {
        name: F.lit(value).cast("string") for name, value in attributes.items()
    }
    total = weather.agg(exact_sum("precipitacao_total_mm").alias("rain")).withColumns(
        literal_cols | {"ano_mes": F.lit(month)}
    )
    return rate_monthly_suitability(
        total, star.fact(tables.FERTILISER_SITES).filter(F.col("uf") == municipality.uf)
    )
