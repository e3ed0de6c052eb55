"""Fertiliser supply analytics: regional coverage and grouping of related sites."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from celeiro.analytics.harvests import LATEST_YEAR
from celeiro.functions.measures import exact_sum
from celeiro.functions.text import folded
from celeiro.lakehouse import tables
from celeiro.operators.components import connected_components
from celeiro.operators.frames import materialise
from celeiro.operators.joins import skew_join, with_group_aggregates
from celeiro.plans.landed import open_star

_SITE_ID_COLUMN = "nr_registro_estabelecimento"


def compute_supplier_coverage(
    municipalities: DataFrame,
    sites: DataFrame,
    harvests: DataFrame,
    year: int = LATEST_YEAR,
) -> DataFrame:
    """Compare the number of active sites with the planted area in each micro-region.

    A municipality counts as unserved if it has planted area but no active site.
    """
    status_counts = sites.groupBy("codigo_ibge", "status_registro").count()
    active_sites = status_counts.filter(folded("status_registro") == "ativo").groupBy(
        "codigo_ibge"
    )
    year_harvests = harvests.filter(F.col("ano") == year).groupBy("codigo_ibge")
    return (
        municipalities.dropna(subset="microrregiao_id")
        .join(active_sites.agg(F.sum("count").alias("sites")), "codigo_ibge", "left")
        .join(
            year_harvests.agg(exact_sum("area_plantada_ha").alias("area")),
            "codigo_ibge",
            "left",
        )
        .groupBy("microrregiao_id")
        .agg(
            F.count("*").alias("n_municipios"),
            F.zeroifnull(F.sum("sites")).alias("n_active_sites"),
            exact_sum("area").alias("area_plantada_ha"),
            F.try_divide(exact_sum("area"), F.sum("sites")).alias("ha_per_site"),
            F.count_if((F.col("area") > 0) & F.col("sites").isNull()).alias(
                "n_unserved"
            ),
        )
    )


def input_infrastructure(
    spark: SparkSession, folder: str, year: int = LATEST_YEAR
) -> DataFrame:
    """Report fertiliser supply per micro-region to identify underserved producing regions."""
    star = open_star(spark, folder)
    return compute_supplier_coverage(
        star.municipalities(),
        star.fact(tables.FERTILISER_SITES),
        star.fact(tables.HARVESTS),
        year,
    )


def extract_cnpj_root(cnpj: str) -> Column:
    """Extract the 8-digit company root from a 14-digit CNPJ (tax ID); null if it is masked or truncated."""
    digits = F.regexp_replace(cnpj, "[^0-9]+", "")
    return F.when(F.length(digits) == 14, F.substring(digits, 1, 8))


def group_suppliers(sites: DataFrame) -> DataFrame:
    """Group registered sites into connected components linked by a shared CNPJ root or legal name.

    To keep the edge count low for large groups, sites with the same root are collapsed into one node, and
    nodes that share a name are linked only to the one with the smallest ID.
    """
    match_keys = {"root": extract_cnpj_root("cnpj"), "name": folded("razao_social")}
    node_id = F.coalesce(
        *(F.concat(F.lit(f"{key}:"), key) for key in (*match_keys, _SITE_ID_COLUMN))
    )
    site_nodes = (
        sites.dropna(subset=_SITE_ID_COLUMN)
        .withColumns(match_keys)
        .select(_SITE_ID_COLUMN, *match_keys, node_id.alias("node"))
    )
    site_nodes = materialise(site_nodes, "firms")

    named_nodes = (
        site_nodes.dropna(subset="name")
        .select("name", F.col("node").alias("a"))
        .distinct()
    )
    edges = skew_join(
        named_nodes, named_nodes.groupBy("name").agg(F.min("a").alias("b")), ["name"]
    )
    site_components = skew_join(
        site_nodes, connected_components(edges), ["node"], "left"
    )
    return with_group_aggregates(
        site_components.select(
            _SITE_ID_COLUMN, "root", F.coalesce("component", "node").alias("group")
        ),
        ["group"],
        group_id=F.min(_SITE_ID_COLUMN),
        n_sites=F.count("*"),
        n_roots=F.count_distinct("root"),
    ).select(_SITE_ID_COLUMN, "group_id", "n_sites", "n_roots")


def supplier_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Assign fertiliser sites to business groups, each identified by its smallest registration number."""
    return group_suppliers(open_star(spark, folder).fact(tables.FERTILISER_SITES))
