"""Municipal profile report: a crop's annual harvest with its most frequent zoning risk and that year's weather."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from celeiro.functions.measures import below, exact_mean, exact_sum, round2
from celeiro.functions.text import trimmed
from celeiro.lakehouse import tables
from celeiro.lakehouse.star import StarSchema
from celeiro.operators.frames import small_table
from celeiro.operators.joins import lookup_join, skew_join
from celeiro.operators.ranking import mode_per_key
from celeiro.plans.landed import open_star
from celeiro.reports.lookups import get_municipality, get_tracked_crop

# A harvest below this many tonnes per planted hectare is a crop failure.
FAILURE_YIELD = 1.0

_KEY = ("codigo_ibge", "cultura", "ano")
_HARVEST_COLUMNS = ("area_plantada_ha", "qtde_produzida_ton")
_HARVEST_SCHEMA = (
    "struct<ano: int, area_plantada_ha: double, qtde_produzida_ton: double>"
)
_CLIMATE_COLUMNS = ("temp_media_c", "umidade_media", "precipitacao_anual_mm")


def prevailing_risks(risks: DataFrame) -> DataFrame:
    """Return the most frequent risk per municipality and crop, across all soils and periods."""
    return mode_per_key(risks, ["codigo_ibge", "cultura"], "risco_climatico")


def climate_summaries(weather: DataFrame) -> DataFrame:
    """Aggregate weather into ``resumo_climatico`` per municipality and year, dropping years without temperatures."""
    aggregates = (
        exact_mean("temp_media_c"),
        exact_mean("umidade_media"),
        exact_sum("precipitacao_total_mm"),
    )
    rounded_summary = F.struct(*(round2(name).alias(name) for name in _CLIMATE_COLUMNS))
    return (
        weather.groupBy("codigo_ibge", F.year("data").alias("ano"))
        .agg(*(expr.alias(name) for name, expr in zip(_CLIMATE_COLUMNS, aggregates)))
        .filter(F.col("temp_media_c").isNotNull())
        .select("codigo_ibge", "ano", rounded_summary.alias("resumo_climatico"))
    )


def enrich_harvests(
    harvests: DataFrame,
    risk_modes: DataFrame,
    climate: DataFrame,
    failure_yield: float = FAILURE_YIELD,
) -> DataFrame:
    """Add ``risco_zarc_predominante``, ``resumo_climatico`` and ``ocorreu_quebra_safra`` to each harvest."""
    area, quantity = map(F.col, _HARVEST_COLUMNS)
    is_crop_failure = F.when(
        quantity.isNotNull(), (area <= 0) | below(quantity, area * failure_yield)
    )
    with_risk_df = skew_join(harvests, risk_modes, ["codigo_ibge", "cultura"], "left")
    return (
        skew_join(with_risk_df, climate, ["codigo_ibge", "ano"], "left")
        .withColumnRenamed("risco_climatico", "risco_zarc_predominante")
        .withColumn("ocorreu_quebra_safra", is_crop_failure)
    )


def municipal_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Return a flattened profile for every surveyed municipality, crop and year."""
    star = open_star(spark, folder)
    risks = star.reduced(tables.RISKS, prevailing_risks)
    climate = star.reduced(tables.WEATHER, climate_summaries)
    return enrich_harvests(star.fact(tables.HARVESTS), risks, climate).select(
        *_KEY,
        F.col("nome_municipio").alias("municipio"),
        F.col("uf_municipio").alias("uf"),
        *_HARVEST_COLUMNS,
        "risco_zarc_predominante",
        "resumo_climatico.*",
        "ocorreu_quebra_safra",
    )


def build_requested_profiles(star: StarSchema, requests: DataFrame) -> DataFrame:
    """Build a nested profile per request (``codigo_pedido``, ``cultura_pedida``, ``ano``), even without a harvest.

    ``status`` is ``ok``, ``unknown_municipality`` or ``unknown_crop``. Profile columns are null unless it is ``ok``.
    """
    normalised_requests = requests.withColumns(
        {
            "codigo_ibge": trimmed("codigo_pedido"),
            "cultura": F.lower(trimmed("cultura_pedida")),
        }
    )
    municipalities = star.municipalities().select(
        "codigo_ibge", "id_municipio", "nome", "uf"
    )
    crops = star.tracked().withColumnRenamed("nome_padronizado", "cultura")
    with_crop_df = lookup_join(normalised_requests, crops, ["cultura"], "left")
    harvests, risks, climate = _read_facts_for_keys(
        star, with_crop_df.dropna(subset="id_cultura")
    )

    keys_df = lookup_join(with_crop_df, municipalities, ["codigo_ibge"], "left")
    profiles = enrich_harvests(
        skew_join(keys_df, harvests.select(*_KEY, *_HARVEST_COLUMNS), _KEY, "left"),
        risks,
        climate,
    )
    status = (
        F.when(F.col("id_municipio").isNull(), "unknown_municipality")
        .when(F.col("id_cultura").isNull(), "unknown_crop")
        .otherwise("ok")
    )
    profile_columns = {
        "municipio": F.col("nome"),
        "uf": F.col("uf"),
        "resultado_safra": F.struct("ano", *_HARVEST_COLUMNS).cast(_HARVEST_SCHEMA),
        **{
            name: F.col(name)
            for name in (
                "risco_zarc_predominante",
                "resumo_climatico",
                "ocorreu_quebra_safra",
            )
        },
    }
    return profiles.select(
        "codigo_pedido",
        "cultura_pedida",
        "ano",
        status.alias("status"),
        *(
            F.when(status == "ok", expr).alias(name)
            for name, expr in profile_columns.items()
        ),
    )


def _read_facts_for_keys(
    star: StarSchema, keys_df: DataFrame
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Read harvests, risks and climate, filtered by the requested crops, year range and municipality (if only one)."""
    crops, min_code, max_code, min_year, max_year = keys_df.agg(
        F.collect_set("cultura"),
        F.min("codigo_ibge"),
        F.max("codigo_ibge"),
        F.min("ano"),
        F.max("ano"),
    ).first()
    crop_filter = F.col("cultura").isin(crops)
    single_code = min_code if min_code == max_code else None
    year_filter = F.floor(F.col("ano_mes") / 100).between(min_year, max_year)
    return (
        star.fact(tables.HARVESTS, single_code).filter(
            crop_filter & F.col("ano").between(min_year, max_year)
        ),
        star.reduced(
            tables.RISKS,
            lambda risks: prevailing_risks(risks.filter(crop_filter)),
            single_code,
        ),
        star.reduced(
            tables.WEATHER,
            lambda weather: climate_summaries(weather.filter(year_filter)),
            single_code,
        ),
    )


def profile_of(star: StarSchema, codigo_ibge: str, cultura: str, ano: int) -> DataFrame:
    """Return a single nested profile. Raises ``UnknownKeyError`` for an unknown municipality or crop."""
    key = (
        get_municipality(star, codigo_ibge).codigo_ibge,
        get_tracked_crop(star, cultura),
        int(ano),
    )
    request = small_table(
        star.spark, [key], "codigo_pedido string, cultura_pedida string, ano int"
    )
    profile = build_requested_profiles(star, request).drop("status")
    return profile.withColumnsRenamed(
        {"codigo_pedido": "codigo_ibge", "cultura_pedida": "cultura"}
    )
