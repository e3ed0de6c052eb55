"""Add tracked crops to an existing lakehouse and backfill their history."""

from __future__ import annotations

import dataclasses
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from celeiro.lakehouse.incremental import append_idempotent, recover_pending_appends
from celeiro.lakehouse.star import StoredStar
from celeiro.lakehouse.store import Lakehouse
from celeiro.lakehouse.tables import CROPS
from celeiro.operators.frames import materialise, union_by_name
from celeiro.plans.ingest import ingest
from celeiro.plans.landed import LOADS
from celeiro.plans.load import SourceBatch, new_run_id, prepare_dimensions
from celeiro.session import run_concurrently
from celeiro.sources.feeds import Landing

CROP_LOADS = tuple(load for load in LOADS if "id_cultura" in load.table.ddl)
# Staple crops that the feeds cover in addition to the five tracked by default.
FURTHER_CROPS = ("aveia", "arroz", "feijao")
_BATCH_PREFIX = "new-crops-"


def track_crops(landing: Landing, lake: Lakehouse, crops: Sequence[str]) -> DataFrame:
    """Start tracking ``crops`` and backfill them from the landing zone into every fact table with a crop key.

    New crops get the next ids and the lowest match precedence, so existing label matches do not change. Writes are
    append-only and skip crops that a table already has rows for, so the job is idempotent and restartable.
    Returns the row counts before and after, and the municipality count, for each fact table and tracked crop.
    """
    star = StoredStar(lake, [*StoredStar(lake).tracked_crops, *crops])
    batch_id = _BATCH_PREFIX + new_run_id()
    batches = run_concurrently(
        lake.spark,
        lambda load: SourceBatch.inspect(star, load, landing.read(load.feed)),
        CROP_LOADS,
        len(CROP_LOADS),
    )
    counts_before = materialise(
        _count_stored_rows(lake), "crop-counts"
    ).withColumnRenamed("n_rows", "rows_before")
    prepare_dimensions(star, landing, CROP_LOADS)
    requested_crops_df = star.tracked().filter(
        F.col("nome_padronizado").isin([crop.strip().lower() for crop in crops])
    )
    crop_names_by_id = {
        row.id_cultura: row.nome_padronizado for row in requested_crops_df.collect()
    }
    crop_ids = list(crop_names_by_id)

    def backfill_table(delivery: SourceBatch) -> None:
        table = delivery.load.table
        crop_id_column = F.col("id_cultura")
        recover_pending_appends(lake, table, _BATCH_PREFIX)
        existing_ids = {
            row.id_cultura
            for row in lake.read(table)
            .filter(crop_id_column.isin(crop_ids))
            .select(crop_id_column)
            .distinct()
            .collect()
        }
        if missing_ids := [
            crop_id for crop_id in crop_ids if crop_id not in existing_ids
        ]:
            delivery.set_aside(lake, f"{_BATCH_PREFIX}{'-'.join(map(str, crop_ids))}")
            backfill_df = _filter_batch_by_crops(
                delivery, [crop_names_by_id[crop_id] for crop_id in missing_ids]
            ).keyed_rows(star)
            append_idempotent(
                lake,
                table,
                backfill_df.filter(crop_id_column.isin(missing_ids)),
                batch_id,
            )

    run_concurrently(lake.spark, backfill_table, batches, len(batches))
    join_keys = ["table_name", "id_cultura"]
    table_names = F.lit([load.table.name for load in CROP_LOADS])
    crop_table_pairs = star.tracked().withColumn("table_name", F.explode(table_names))
    counts = (
        crop_table_pairs.join(counts_before.drop("n_municipios"), join_keys, "left")
        .join(_count_stored_rows(lake), join_keys, "left")
        .fillna(0)
    )
    return counts.selectExpr(
        "table_name",
        "nome_padronizado AS cultura",
        "id_cultura",
        "rows_before",
        "n_rows AS rows_after",
        "n_municipios",
    )


def add_tracked_crops(
    spark: SparkSession,
    landing: str,
    root: str | None = None,
    crops: Sequence[str] = FURTHER_CROPS,
) -> DataFrame:
    """Run ``track_crops`` on ``root`` (scratch storage by default), building the lakehouse first if it is missing."""
    landing_zone = Landing(spark, landing)
    lake = Lakehouse(spark, root)
    if not lake.holds(CROPS):
        ingest(landing_zone, lake)
    return track_crops(landing_zone, lake, crops)


def _filter_batch_by_crops(delivery: SourceBatch, crops: Sequence[str]) -> SourceBatch:
    """Filter the batch to ``crops`` before any shuffle or fan-out, unless the table deduplicates across crops."""
    key_columns = delivery.load.table.key
    if delivery.crops is None or key_columns and "id_cultura" not in key_columns:
        return delivery
    return dataclasses.replace(
        delivery, crops=delivery.crops.filter(F.col("cultura").isin(*crops))
    )


def _count_stored_rows(lake: Lakehouse) -> DataFrame:
    fact_keys_df = union_by_name(
        lake.read(load.table).select(
            F.lit(load.table.name).alias("table_name"),
            *{"id_cultura", "id_municipio"}.intersection(load.table.columns),
        )
        for load in CROP_LOADS
    )
    return fact_keys_df.groupBy("table_name", "id_cultura").agg(
        F.count("*").alias("n_rows"),
        F.count_distinct("id_municipio").alias("n_municipios"),
    )
