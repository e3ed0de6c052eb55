"""Analyses of crop protection: pest control options, substitute products and herbicide-tolerant cultivars."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from celeiro.functions.text import folded, trimmed
from celeiro.lakehouse import tables
from celeiro.operators.frames import materialise, small_table, union_by_name
from celeiro.operators.joins import lookup_join, with_normalised_text
from celeiro.operators.similarity import jaccard_pairs
from celeiro.plans.landed import open_star

MIN_SUBSTITUTE_SIMILARITY = 0.8
MIN_TARGETS = 5

# Trait codes that breeders add to cultivar names, each paired with a herbicide that the trait confers tolerance to.
TRAIT_CODES = (
    ("RR", "glifosato"),
    ("IPRO", "glifosato"),
    ("LL", "glufosinato"),
    ("I2X", "glifosato"),
    ("I2X", "dicamba"),
    ("XTD", "glifosato"),
    ("XTD", "dicamba"),
    ("GLT", "glifosato"),
    ("GLT", "glufosinato"),
    ("STS", "clorimurom"),
)
_WORD_PATTERN = r"(\p{L}[\p{L}0-9]*)"
_TRAIT_CODE_PATTERN = r"[0-9] (\p{Lu}[\p{Lu}0-9]{1,4})(?![\p{L}0-9])"


def get_registered_uses(pesticides: DataFrame, *columns: str) -> DataFrame:
    """Return the distinct combinations of crop, product, formula and ``columns`` that are currently registered."""
    uses = pesticides.select(
        "cultura", "nr_registro", "ingrediente_ativo", "situacao", *columns
    )
    return (
        uses.dropna(subset=["nr_registro", *columns])
        .distinct()
        .filter(folded("situacao") == "registrado")
    )


def explode_ingredients(uses: DataFrame) -> DataFrame:
    """Explode each formula into one row per normalised ``ingredient``, plus a null one for the product as a whole."""
    ingredients = F.split(
        F.concat(F.lit("+"), F.coalesce("ingrediente_ativo", F.lit(""))), r"\+"
    )
    exploded = uses.withColumn("ingredient", F.explode(ingredients)).withColumn(
        "ingredient", folded("ingredient")
    )
    return exploded.withColumn("ingredient", F.nullif("ingredient", F.lit("")))


def count_treatment_options(pesticides: DataFrame) -> DataFrame:
    """Count products and ingredients per crop and pest, and find the ingredient used in the most products."""
    uses = get_registered_uses(pesticides, "praga_comum").withColumn(
        "praga", folded("praga_comum")
    )
    uses_by_ingredient = explode_ingredients(uses).groupBy(
        "cultura", "praga", "ingredient"
    )
    is_ingredient = F.col("ingredient").isNotNull()
    top_ingredient = F.min(
        F.when(is_ingredient, F.struct((-F.col("n")).alias("rank"), "ingredient", "n"))
    )
    return (
        uses_by_ingredient.agg(F.count_distinct("nr_registro").alias("n"))
        .groupBy("cultura", "praga")
        .agg(
            F.max(F.when(~is_ingredient, F.col("n"))).alias("n_products"),
            F.count("ingredient").alias("n_ingredients"),
            top_ingredient["ingredient"].alias("main_ingredient"),
            F.zeroifnull(top_ingredient["n"]).alias("main_products"),
        )
    )


def pest_control_options(spark: SparkSession, folder: str) -> DataFrame:
    """Count the registered treatments per crop and pest to identify pests with few options."""
    return count_treatment_options(open_star(spark, folder).fact(tables.PESTICIDES))


def find_substitutes(
    pesticides: DataFrame,
    min_similarity: float = MIN_SUBSTITUTE_SIMILARITY,
    min_targets: int = MIN_TARGETS,
) -> DataFrame:
    """Return product pairs of any status whose (crop, pest) sets have Jaccard similarity >= ``min_similarity``."""
    uses = materialise(
        pesticides.select("nr_registro", "cultura", "praga_comum").dropna(), "uses"
    )
    targets = with_normalised_text(
        uses, "praga_comum", "praga", spread_by=["nr_registro"]
    )
    pairs = jaccard_pairs(
        targets, "nr_registro", ["cultura", "praga"], min_similarity, min_targets
    )
    return pairs.withColumnsRenamed({"a": "registro_a", "b": "registro_b"})


def pesticide_substitutes(spark: SparkSession, folder: str) -> DataFrame:
    """Return pairs of pesticides whose registered targets overlap enough for one to replace the other."""
    return find_substitutes(open_star(spark, folder).fact(tables.PESTICIDES))


def match_traits(
    cultivars: DataFrame, pesticides: DataFrame, traits: DataFrame | None = None
) -> DataFrame:
    """Return one row per cultivar, trait code in its name and tolerated ingredient registered for its crop.

    ``traits`` maps a trait code (``mark``) to the first word of an ingredient's name (``substance``), which covers its
    salts and esters; it defaults to ``TRAIT_CODES``. A code matches as a whole word or immediately after the
    cultivar's number. ``n_products`` counts the products containing the ingredient and ``n_unmixed`` those with no
    other ingredient, which are safe to spray over the crop. Products are aggregated before the join to cultivars.

    A short upper-case word after the number is also treated as a trait code. If it is missing from ``traits``, the
    cultivar gets one row for it with a null ingredient.
    """
    if traits is None:
        traits = small_table(
            cultivars.sparkSession, TRAIT_CODES, "mark string, substance string"
        )
    traits = traits.select(
        F.upper(trimmed("mark")).alias("mark"), folded("substance").alias("substance")
    ).distinct()
    is_single_ingredient = ~F.col("ingrediente_ativo").contains("+")
    ingredients = (
        explode_ingredients(get_registered_uses(pesticides))
        .groupBy("cultura", "ingredient")
        .agg(
            F.count_distinct("nr_registro").alias("n_products"),
            F.count_distinct(F.when(is_single_ingredient, F.col("nr_registro"))).alias(
                "n_unmixed"
            ),
        )
        .withColumn("substance", F.regexp_extract("ingredient", r"\A[0-9,-]*\p{L}+", 0))
    )
    names = F.concat_ws(" / ", "cultivar", "nome_secundario")
    columns = ["cultura", "nr_registro", "cultivar", "situacao"]

    def extract_codes(text: Column, pattern: str) -> DataFrame:
        codes = F.array_distinct(F.regexp_extract_all(text, F.lit(pattern)))
        return cultivars.select(*columns, F.explode(codes).alias("mark"))

    tolerated_ingredients = lookup_join(ingredients, traits, ["substance"])
    matched = lookup_join(
        extract_codes(F.upper(names), _WORD_PATTERN),
        tolerated_ingredients,
        ["cultura", "mark"],
        spread_by=["nr_registro"],
    )
    unknown_codes = lookup_join(
        extract_codes(names, _TRAIT_CODE_PATTERN),
        traits,
        ["mark"],
        "anti",
        spread_by=["nr_registro"],
    )
    return union_by_name([matched, unknown_codes]).select(
        *columns, "mark", "ingredient", "n_products", "n_unmixed"
    )


def tolerated_herbicides(spark: SparkSession, folder: str) -> DataFrame:
    """Return the registered herbicides tolerated by each cultivar with a known trait code."""
    star = open_star(spark, folder)
    return match_traits(star.fact(tables.CULTIVARS), star.fact(tables.PESTICIDES))
