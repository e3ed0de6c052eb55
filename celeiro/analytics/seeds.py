"""Analyses of the seed market: cultivar availability, maintainer market share and farm-saved seed."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from celeiro.analytics.harvests import LATEST_YEAR
from celeiro.functions.calendar import season_start
from celeiro.functions.measures import exact_sum
from celeiro.functions.text import folded, trimmed
from celeiro.lakehouse import tables
from celeiro.operators.frames import union_by_name
from celeiro.operators.joins import with_group_aggregates
from celeiro.operators.ranking import first_per_key
from celeiro.plans.cultivars import NO_SECTOR
from celeiro.plans.landed import open_star

REGISTRY_START_YEAR = 1998
UNKNOWN_MAINTAINER = "(desconhecido)"


def count_registrations_by_year(
    cultivars: DataFrame,
    first_year: int = REGISTRY_START_YEAR,
    last_year: int = LATEST_YEAR,
) -> DataFrame:
    """Count active, new and expiring registrations per year. A registration without an end date never expires."""
    cohorts = (
        cultivars.filter(F.col("data_reg") <= F.coalesce("data_val", "data_reg"))
        .groupBy(
            "cultura",
            "setor",
            "mantenedor",
            F.year("data_reg").alias("start"),
            F.year("data_val").alias("end"),
        )
        .count()
    )
    range_start = F.greatest("start", F.lit(first_year))
    range_end = F.least("end", F.lit(last_year))

    def count_registrations(year_col: str) -> Column:
        return F.sum(
            F.when(F.col(year_col) == F.col("ano"), F.col("count")).otherwise(0)
        )

    return (
        cohorts.withColumn(
            "ano",
            F.explode(
                F.when(range_start <= range_end, F.sequence(range_start, range_end))
            ),
        )
        .groupBy("cultura", F.coalesce("setor", F.lit(NO_SECTOR)).alias("setor"), "ano")
        .agg(
            F.sum("count").alias("n_available"),
            count_registrations("start").alias("n_new"),
            count_registrations("end").alias("n_expiring"),
            F.count_distinct("mantenedor").alias("n_maintainers"),
        )
    )


def cultivar_availability(spark: SparkSession, folder: str) -> DataFrame:
    """Count the cultivars available each year, per crop and sector (public or private)."""
    return count_registrations_by_year(open_star(spark, folder).fact(tables.CULTIVARS))


def compute_seed_area_shares(seed_fields: DataFrame, cultivars: DataFrame) -> DataFrame:
    """Compute seed area and share per crop, season and maintainer, joining fields to the registry on cultivar name.

    Matching ignores case, accents and spaces. Primary names take precedence over alternate names, and ties go to the
    lowest registration number.
    """
    exploded_name = F.posexplode(F.array("cultivar", "nome_secundario")).alias(
        "kind", "name"
    )
    names = cultivars.select(
        "cultura", "nr_registro", "mantenedor", exploded_name
    ).withColumn("name", _normalise_cultivar_name("name"))
    maintainer_lookup = first_per_key(
        names, ["cultura", "name"], ["kind", F.asc_nulls_last("nr_registro")]
    )
    cultivar_areas = (
        seed_fields.filter((F.col("area_ha") > 0) & F.col("safra").isNotNull())
        .groupBy("cultura", trimmed("safra").alias("safra"), "cultivar_raw")
        .agg(F.count("*").alias("n_fields"), exact_sum("area_ha").alias("area_ha"))
        .withColumn("name", _normalise_cultivar_name("cultivar_raw"))
    )
    maintainer_areas = (
        cultivar_areas.join(maintainer_lookup, ["cultura", "name"], "left")
        .groupBy(
            "cultura",
            "safra",
            F.coalesce("mantenedor", F.lit(UNKNOWN_MAINTAINER)).alias("mantenedor"),
        )
        .agg(F.sum("n_fields").alias("n_fields"), exact_sum("area_ha").alias("area_ha"))
    )
    with_season_totals = with_group_aggregates(
        maintainer_areas, ["cultura", "safra"], season_ha=exact_sum("area_ha")
    )
    return with_season_totals.select(
        *maintainer_areas.columns, F.try_divide("area_ha", "season_ha").alias("share")
    )


def _normalise_cultivar_name(column: str) -> Column:
    return F.replace(folded(column), F.lit(" "))


def seed_area_by_maintainer(spark: SparkSession, folder: str) -> DataFrame:
    """Return each maintainer's share of the seed production area."""
    star = open_star(spark, folder)
    return compute_seed_area_shares(
        star.fact(tables.SEED_FIELDS), star.fact(tables.CULTIVARS)
    )


def compare_saved_seed(seed_fields: DataFrame, seed_reserves: DataFrame) -> DataFrame:
    """Sum the tonnes of seed produced and saved per crop, state and season start year."""
    produced = seed_fields.withColumnsRenamed({"producao_bruta_t": "produced_t"})
    saved = seed_reserves.withColumnsRenamed(
        {"quantidade_reservada_t": "saved_t", "periodo": "safra"}
    )
    seed_quantities = union_by_name(
        df.filter(F.col(quantity_col) > 0).select(
            "cultura", "uf_municipio", "safra", quantity_col
        )
        for df, quantity_col in ((produced, "produced_t"), (saved, "saved_t"))
    )
    return (
        seed_quantities.groupBy(
            "cultura",
            F.col("uf_municipio").alias("uf"),
            season_start("safra", min_digits=4).alias("ano"),
        )
        .agg(
            F.count("produced_t").alias("n_fields"),
            F.zeroifnull(exact_sum("produced_t")).alias("produced_t"),
            F.count("saved_t").alias("n_declarations"),
            F.zeroifnull(exact_sum("saved_t")).alias("saved_t"),
        )
        .filter(F.col("ano").isNotNull())
        .withColumn(
            "saved_share",
            F.try_divide("saved_t", F.col("saved_t") + F.col("produced_t")),
        )
    )


def saved_seed_share(spark: SparkSession, folder: str) -> DataFrame:
    """Return the share of all seed that farmers saved rather than bought."""
    star = open_star(spark, folder)
    return compare_saved_seed(
        star.fact(tables.SEED_FIELDS), star.fact(tables.SEED_RESERVES)
    )
