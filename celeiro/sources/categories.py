"""Resolve the harvest survey's category id for each tracked crop."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from celeiro.filesystem import StoragePath
from celeiro.functions.parsing import integer
from celeiro.functions.text import folded, trimmed
from celeiro.operators.frames import small_table
from celeiro.operators.ranking import first_per_key

# The id of the crop classification, and the last known category id of each tracked crop.
CROP_CLASSIFICATION = "782"
CONFIGURED_IDS = {
    "soja": 40124,
    "milho": 40122,
    "trigo": 40127,
    "algodao": 40100,
    "cana-de-acucar": 40111,
}

_METADATA_SCHEMA = "classificacoes array<struct<id: string, categorias: array<struct<id: string, nome: string>>>>"


def read_categories(
    metadata_path: StoragePath, classification_id: str = CROP_CLASSIFICATION
) -> DataFrame:
    """Read a classification's categories and their ``position``, normalising names and truncating them at ``(``.

    Returns an empty DataFrame if the metadata is missing or unreadable.
    """
    spark = metadata_path.spark
    if metadata_path.exists():
        metadata_df = spark.read.schema(_METADATA_SCHEMA).json(
            str(metadata_path), multiLine=True
        )
    else:
        metadata_df = small_table(spark, [], _METADATA_SCHEMA)
    return (
        metadata_df.select(
            F.posexplode("classificacoes").alias("section", "classification")
        )
        .filter(F.col("classification.id") == classification_id)
        .select(
            "section",
            F.posexplode("classification.categorias").alias("entry", "category"),
        )
        .select(
            F.struct("section", "entry").alias("position"),
            integer("category.id").alias("category_id"),
            trimmed(F.substring_index(folded("category.nome"), "(", 1)).alias(
                "category_name"
            ),
        )
    )


def resolve_crop_category_ids(
    categories: DataFrame, fallback_ids: Mapping[str, int] = CONFIGURED_IDS
) -> DataFrame:
    """Match each crop to the first category containing its name, falling back to its configured id and a null name."""
    candidates = categories.withColumn("cultura", F.explode(F.lit(list(fallback_ids))))
    first_matches = first_per_key(
        candidates.filter(F.contains("category_name", "cultura")),
        ["cultura"],
        ["position"],
    )
    crops = small_table(
        categories.sparkSession, fallback_ids.items(), "cultura string, configured int"
    )
    return crops.join(first_matches, "cultura", "left").select(
        "cultura",
        F.coalesce("category_id", "configured").alias("category_id"),
        "category_name",
    )
