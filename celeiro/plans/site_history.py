"""SCD Type 2 history of each fertiliser site's status and location, built from registry snapshots."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from celeiro.lakehouse.store import Lakehouse
from celeiro.lakehouse.tables import Table
from celeiro.operators.frames import small_table
from celeiro.operators.joins import lookup_join
from celeiro.operators.ranking import first_per_key
from celeiro.plans.inputs import FERTILISER_SITES, clean_sites
from celeiro.sources.feeds import Landing

_SITE_KEY = "nr_registro_estabelecimento"
_TRACKED_COLUMNS = ("status_registro", "uf", "municipio")

SNAPSHOTS = Table(
    "retrato_estabelecimentos",
    f"{_SITE_KEY} string, status_registro string, uf string, municipio string, baixado_em date",
    partition="baixado_em",
    rebalanced=True,
)
HISTORY = Table(
    "historico_estabelecimentos",
    f"""{_SITE_KEY} string, valid_from date, valid_to date, status_registro string, uf string, municipio string,
        ended_by string, fonte string""",
    partition="fonte",
)


def build_snapshots(downloads: DataFrame) -> DataFrame:
    """Deduplicate by site and download date. A row with a null site key is kept so its date is still recorded."""
    cleaned_df = clean_sites(downloads).withColumns(
        {name: F.upper(name) for name in _TRACKED_COLUMNS}
    )
    return first_per_key(cleaned_df, [_SITE_KEY, "baixado_em"], ["linha"]).select(
        *SNAPSHOTS.columns
    )


def build_scd2_history(snapshots: DataFrame) -> DataFrame:
    """Collapse consecutive snapshots in which a site is unchanged into one SCD Type 2 version.

    ``valid_to`` is the date of the following snapshot, in which the site was either ``changed`` or ``removed``.
    """
    snapshot_dates = sorted(
        day for (day,) in snapshots.select("baixado_em").distinct().collect()
    )
    intervals_df = small_table(
        snapshots.sparkSession,
        zip(snapshot_dates, [*snapshot_dates[1:], None]),
        "baixado_em date, valid_to date",
    )
    joined_df = lookup_join(
        snapshots.dropna(subset=_SITE_KEY),
        intervals_df,
        ["baixado_em"],
        spread_by=["linha"],
    )
    records_df = joined_df.withColumn("record", F.struct(*_TRACKED_COLUMNS))

    site_window = Window.partitionBy(_SITE_KEY).orderBy("baixado_em")
    continues_previous_version = (
        F.lag(F.struct("valid_to", "record"))
        .over(site_window)
        .eqNullSafe(F.struct("baixado_em", "record"))
    )
    is_in_next_snapshot = F.lead("baixado_em").over(site_window) == F.col("valid_to")
    end_reason = (
        F.when(
            is_in_next_snapshot
            & (F.lead("record").over(site_window) == F.col("record")),
            "continued",
        )
        .when(is_in_next_snapshot, "changed")
        .when(F.col("valid_to").isNotNull(), "removed")
    )
    return (
        records_df.withColumns(
            {
                "starts": F.when(~continues_previous_version, F.col("baixado_em")),
                "ended_by": end_reason,
            }
        )
        .withColumn("valid_from", F.max("starts").over(site_window))
        .filter(~F.col("ended_by").eqNullSafe("continued"))
        .select(_SITE_KEY, "valid_from", "valid_to", *_TRACKED_COLUMNS, "ended_by")
    )


def load_downloads(lake: Lakehouse, downloads: DataFrame) -> None:
    """Overwrite the snapshot partition for each download date, then rebuild the history from all snapshots."""
    lake.replace(SNAPSHOTS, build_snapshots(downloads))
    lake.replace(
        HISTORY,
        build_scd2_history(lake.read(SNAPSHOTS)).withColumn(
            "fonte", F.lit(FERTILISER_SITES.source)
        ),
    )


def site_status_history(
    spark: SparkSession, landing: str, root: str | None = None
) -> DataFrame:
    """Update the history in ``root`` (scratch storage by default) from the landing zone and return it."""
    lake = Lakehouse(spark, root)
    load_downloads(lake, Landing(spark, landing).read(FERTILISER_SITES.feed))
    return lake.read(HISTORY).drop("fonte")
