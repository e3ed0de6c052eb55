"""Export the consolidated climate-risk feed as CSV partitioned by crop, for consumers that need a single crop."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from celeiro.filesystem import StoragePath
from celeiro.functions.calendar import get_period_columns
from celeiro.functions.crops import TRACKED_CROPS
from celeiro.functions.text import has_value, value_of
from celeiro.operators.joins import with_normalised_text
from celeiro.session import new_scratch_path
from celeiro.sources.delimited import Dialect
from celeiro.sources.feeds import ZONING, Landing

CROP_FILE_DIALECT = Dialect(";")


def write_crop_files(
    zoning: DataFrame, target: StoragePath, crops: Sequence[str] = TRACKED_CROPS
) -> None:
    """Write raw rows whose normalised label contains a crop's name to ``target/cultura=<crop>``.

    A row that matches two crops is written to both partitions. Partitions that already have data are skipped
    and each one is written atomically, so a rerun completes an interrupted split.
    """
    missing_crops = [
        crop for crop in crops if not (target / f"cultura={crop}").holds_data()
    ]
    if not missing_crops:
        return
    matched_crops = F.array(
        *(F.when(F.col("_label").contains(crop), crop) for crop in missing_crops)
    )
    labelled_df = with_normalised_text(
        zoning, "nome_cultura", "_label", spread_by=["linha"]
    )
    exploded_df = labelled_df.select(
        *zoning.columns, F.explode(matched_crops).alias("cultura")
    ).dropna(subset="cultura")
    writer = CROP_FILE_DIALECT.writer(exploded_df).partitionBy("cultura")
    writer.mode("overwrite").option("partitionOverwriteMode", "dynamic").csv(
        str(target)
    )


def filled_periods(zoning: DataFrame) -> Column:
    """Count the populated ten-day period columns in each zoning row."""
    return F.size(
        F.filter(
            F.array(*get_period_columns(zoning.columns)), lambda value: has_value(value)
        )
    )


def split_risk_by_crop(
    spark: SparkSession, landing: str, target: str | None = None
) -> DataFrame:
    """Partition the zoning feed by crop into ``target`` (scratch storage by default) and summarise each row written."""
    output_path = (
        StoragePath(spark, target) if target else new_scratch_path(spark, "crop-files")
    )
    zoning = Landing(spark, landing).read(ZONING)
    write_crop_files(zoning, output_path)
    written_df = CROP_FILE_DIALECT.reader(spark, [*zoning.columns, "cultura"]).csv(
        str(output_path), multiLine=True
    )
    return written_df.select(
        "cultura",
        F.col("linha").cast("bigint"),
        *(
            value_of(name).alias(name)
            for name in ("nome_cultura", "geocodigo", "cod_solo")
        ),
        filled_periods(zoning).alias("filled_periods"),
    )
