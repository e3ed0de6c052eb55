"""Estimate audit: the accuracy of each state harvest forecast against the production surveyed afterwards."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from celeiro.functions.calendar import season_start
from celeiro.functions.measures import (
    bin_by_upper_bounds,
    exact_sum,
    null_if_zero,
    round2,
)
from celeiro.lakehouse import tables
from celeiro.lakehouse.star import StarSchema
from celeiro.operators.paging import apply_optional_filters
from celeiro.plans.landed import open_star
from celeiro.plans.markets import ESTIMATES, HISTORY
from celeiro.reports.lookups import as_upper, get_tracked_crop

# Maximum absolute percentage error for each grade.
ACCURACY_GRADES = (
    (5, "Excelente (≤5%)"),
    (15, "Boa (5–15%)"),
    (30, "Regular (15–30%)"),
)
WORST_GRADE = "Fraca (>30%)"


def grade_forecasts(forecasts: DataFrame, harvests: DataFrame) -> DataFrame:
    """Grade forecasts per crop, state and parseable crop year, summed across seasons in thousands of tonnes.

    The crop year ``2023/24`` is compared with the harvest surveyed for 2023. Zero totals are treated as null.
    """
    estimates = (
        forecasts.groupBy("cultura", "uf", "ano_agricola")
        .agg(exact_sum("producao_mil_t").alias("estimate"))
        .withColumns(
            {"ano": season_start("ano_agricola"), "uf_municipio": F.upper("uf")}
        )
        .filter(F.col("ano").isNotNull())
    )
    join_keys = ["cultura", "uf_municipio", "ano"]
    actuals = harvests.groupBy(join_keys).agg(
        (exact_sum("qtde_produzida_ton") / 1000).alias("actual")
    )
    estimate = null_if_zero("estimate")
    actual = null_if_zero("actual")
    return (
        estimates.join(actuals, join_keys, "left")
        .select(
            "cultura",
            "uf",
            F.col("ano_agricola").alias("ano_safra"),
            round2(estimate).alias("estimativa_conab_mil_t"),
            round2(actual).alias("realizado_ibge_pam_mil_t"),
            round2((actual - estimate) / estimate * 100).alias("variacao_margem_erro"),
        )
        .withColumn(
            "acuracidade_relatorio",
            bin_by_upper_bounds(
                F.abs("variacao_margem_erro"), ACCURACY_GRADES, WORST_GRADE
            ),
        )
    )


def estimate_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Return the accuracy grade for every crop, state and crop year that has a forecast."""
    return _audit_forecasts(open_star(spark, folder))


def audit_of(
    star: StarSchema, cultura: str, uf: str | None = None, limit: int | None = None
) -> DataFrame:
    """Return one crop's grades, ordered by state and crop year. Raises ``UnknownKeyError`` for an unknown crop."""
    grades = apply_optional_filters(
        _audit_forecasts(star),
        ("cultura", get_tracked_crop(star, cultura)),
        ("uf", as_upper(uf)),
    )
    ordered = grades.orderBy(F.asc_nulls_last("uf"), "ano_safra")
    return ordered.limit(int(limit)) if limit else ordered


def _audit_forecasts(star: StarSchema) -> DataFrame:
    return grade_forecasts(
        star.best_feed(tables.FORECASTS, ESTIMATES, HISTORY), star.fact(tables.HARVESTS)
    )
