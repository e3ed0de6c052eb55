"""Agricultural input dossier: the cultivars, seed and pesticides available for each crop."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from celeiro.functions.measures import (
    bin_by_lower_bounds,
    exact_sum,
    null_if_zero,
    round2,
)
from celeiro.functions.text import contains_ignore_case
from celeiro.lakehouse import tables
from celeiro.lakehouse.star import StarSchema
from celeiro.operators.paging import apply_optional_filters
from celeiro.operators.ranking import (
    collect_ranked_list,
    most_frequent,
    smallest_distinct,
)
from celeiro.plans.landed import open_star
from celeiro.reports.lookups import get_tracked_crop

# Matched as a case-insensitive substring, so by default "NÃO REGISTRADA" also matches.
REGISTERED_STATUS = "REGISTRAD"
MAX_LISTED_BRANDS = 20
MAX_LISTED_PESTS = 10

# Minimum number of pesticide entries for each technology tier.
TECHNOLOGY_TIERS = ((100, "Alto"), (30, "Médio"))
LOWEST_TIER = "Baixo"


def compile_dossiers(
    crops: DataFrame,
    cultivars: DataFrame,
    seed_fields: DataFrame,
    pesticides: DataFrame,
    registered_status: str = REGISTERED_STATUS,
) -> DataFrame:
    """Build one summary row per ``cultura`` in ``crops``. A crop without data gets zero counts and empty arrays."""
    keys = ["cultura"]
    registered = cultivars.filter(contains_ignore_case("situacao", registered_status))
    aggregates = (
        registered.groupBy(keys).agg(
            F.count_distinct("nr_registro").alias("cultivars")
        ),
        seed_fields.groupBy(keys).agg(exact_sum("producao_bruta_t").alias("seed")),
        collect_ranked_list(
            smallest_distinct(pesticides, keys, "marca_comercial", MAX_LISTED_BRANDS),
            keys,
            "marca_comercial",
        ),
        collect_ranked_list(
            most_frequent(pesticides, keys, "praga_comum", MAX_LISTED_PESTS),
            keys,
            "praga_comum",
        ),
        pesticides.groupBy(keys).agg(F.count("*").alias("entries")),
    )
    for aggregate in aggregates:
        crops = crops.join(aggregate, keys, "left")
    return crops.select(
        "cultura",
        F.zeroifnull("cultivars").alias("cultivares_ativos"),
        round2(null_if_zero("seed")).alias("volume_sementes_sigef_ton"),
        F.coalesce("marca_comercial", F.array()).alias("defensivos_recomendados"),
        F.coalesce("praga_comum", F.array()).alias("principais_pragas_alvo"),
        bin_by_lower_bounds(
            F.zeroifnull("entries"), TECHNOLOGY_TIERS, LOWEST_TIER
        ).alias("grau_de_tecnologia"),
    )


def input_dossier(spark: SparkSession, folder: str) -> DataFrame:
    """Return the dossier for every tracked crop."""
    return _query_dossiers(open_star(spark, folder))


def dossier_of(star: StarSchema, cultura: str) -> DataFrame:
    """Return the dossier for one crop. Raises ``UnknownKeyError`` for an unknown crop."""
    return _query_dossiers(star, get_tracked_crop(star, cultura))


def _query_dossiers(star: StarSchema, crop_filter: str | None = None) -> DataFrame:
    crops = star.tracked().select(F.col("nome_padronizado").alias("cultura"))
    facts = map(star.fact, (tables.CULTIVARS, tables.SEED_FIELDS, tables.PESTICIDES))
    return compile_dossiers(
        *(
            apply_optional_filters(df, ("cultura", crop_filter))
            for df in (crops, *facts)
        )
    )
