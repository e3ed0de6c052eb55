"""ETL for climate-risk zoning (ZARC), the largest feed. Each raw row holds the risks for 36 ten-day periods."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from celeiro.functions.calendar import get_period_columns
from celeiro.functions.text import has_value, value_of
from celeiro.lakehouse import tables
from celeiro.lakehouse.star import StarSchema, StoredStar
from celeiro.operators.frames import STREAMED_TASKS, task_count
from celeiro.plans.load import FactLoad, run_load
from celeiro.plans.matching import (
    join_municipality_by_code,
    normalise_municipality_code,
)
from celeiro.quality import rules
from celeiro.sources import feeds

_CELL_SEPARATOR = ";"


def clean_zoning(raw: DataFrame) -> DataFrame:
    return raw.withColumns(
        {
            "cultura": value_of("nome_cultura"),
            "cod_municipio_ibge": value_of("geocodigo"),
            "tipo_solo": value_of("cod_solo"),
        }
    )


def unpivot_periods(rows: DataFrame, star: StarSchema) -> DataFrame:
    """Unpivot to one row per non-empty period, keeping the raw risk value.

    Dimension keys are resolved before the unpivot, on 36 times fewer rows. Every column whose name starts with
    ``dec`` becomes a period with that name. Input already in long format, with ``periodo_plantio`` and
    ``risco_climatico`` columns, passes through.
    """
    risk_cols = get_period_columns(rows.columns)
    periods = [F.lit(name.lower()) for name in risk_cols]
    if {"periodo_plantio", "risco_climatico"} <= set(rows.columns):
        periods.append(F.col("periodo_plantio"))
        risk_cols.append("risco_climatico")
    if isinstance(star, StoredStar):
        joined = _join_municipality_for_write(
            _pack_cells(rows, risk_cols), star, len(risk_cols)
        )
        risks = _unpack_cells()
    else:
        joined = _join_municipality(rows, star)
        risks = F.array(*risk_cols)
    exploded = joined.select("*", F.posexplode(risks).alias("_index", "_cell")).filter(
        has_value("_cell")
    )
    return exploded.withColumns(
        {
            "periodo_plantio": F.get(F.array(*periods), "_index"),
            "risco_climatico": F.col("_cell"),
        }
    )


def _pack_cells(rows: DataFrame, risk_cols: list[str]) -> DataFrame:
    """Concatenate the risk columns into one string, since each string costs at least 16 bytes in a shuffle.

    Nulls become empty strings; neither counts as a risk. Values that would not round-trip through ``split`` fall
    back to an array.
    """
    strings = [F.col(name).cast("string") for name in risk_cols]
    packed = rows.withColumn(
        "_joined",
        F.concat_ws(_CELL_SEPARATOR, *(F.coalesce(col, F.lit("")) for col in strings)),
    )
    round_trips = ~F.concat_ws("", *strings).contains(
        _CELL_SEPARATOR
    ) & F.is_valid_utf8("_joined")
    return packed.withColumn("_cells", F.when(~round_trips, F.array(*strings))).drop(
        *risk_cols
    )


def _unpack_cells() -> Column:
    return F.coalesce("_cells", F.split("_joined", _CELL_SEPARATOR))


def _join_municipality(rows: DataFrame, star: StarSchema) -> DataFrame:
    return join_municipality_by_code(
        rows, normalise_municipality_code("geocodigo"), star.municipalities()
    )


def _join_municipality_for_write(
    rows: DataFrame, star: StoredStar, n_periods: int
) -> DataFrame:
    """Join municipalities and size partitions by the unpivoted row count, since each write task sorts all its rows."""
    n_partitions = task_count(star.spark, rows.count() * n_periods)
    sort_cols = ("cultura", "id_municipio")
    # Repartition first so that no task holds a whole file split and range sampling does not rescan the source.
    repartitioned = rows.repartition(
        min(n_partitions, STREAMED_TASKS), "linha", "geocodigo"
    )
    range_partitioned = _join_municipality(repartitioned, star).repartitionByRange(
        n_partitions, *sort_cols, "linha"
    )
    # Sorted files enable row group skipping for queries that filter on one municipality.
    return star.with_ids(range_partitioned, tables.RISKS).sortWithinPartitions(
        *sort_cols
    )


RISKS = FactLoad(
    source="zarc",
    feed=feeds.ZONING,
    contract=rules.ZONING,
    table=tables.RISKS,
    clean=clean_zoning,
    resolve=unpivot_periods,
    crop_label="nome_cultura",
    place_code="geocodigo",
)


def etl_climate_risk(
    spark: SparkSession, landing: str, root: str | None = None
) -> DataFrame:
    """Load the zoning feed, overwriting only the crops present in the delivery. Rows are not deduplicated."""
    return run_load(spark, landing, RISKS, root)
