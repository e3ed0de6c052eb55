"""Row count reconciliation for each load, so that a drop in fact rows can be traced to its cause."""

from __future__ import annotations

from collections import Counter
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from celeiro.functions.calendar import get_period_columns
from celeiro.functions.parsing import date
from celeiro.functions.text import has_value
from celeiro.lakehouse import tables
from celeiro.lakehouse.star import StoredStar
from celeiro.operators.frames import materialise
from celeiro.plans.load import SourceBatch
from celeiro.plans.matching import (
    join_municipality_by_code,
    join_municipality_by_name,
    normalise_municipality_code,
)

QUARANTINED = "quarantined"
SKIPPED = "skipped"
UNTRACKED = "untracked"
UNPLACED = "unplaced"
ELIGIBLE = "eligible"


@dataclass(frozen=True)
class ReconciliationCounts:
    """Row counts for one load. Each raw row is counted under the first of the six outcomes that applies."""

    table_name: str
    raw_rows: int
    # Rows that violate the data contract.
    quarantined_rows: int
    # Rows that the reader rejected or that have no value to load.
    skipped_rows: int
    # Rows with no tracked crop or no known municipality, respectively, when the load requires one.
    untracked_rows: int
    unplaced_rows: int
    # Rows dropped by deduplication because other rows cover the same key or all of the same days.
    superseded_rows: int
    used_rows: int
    stored_rows: int

    @property
    def adds_up(self) -> bool:
        n_excluded = (
            self.quarantined_rows
            + self.skipped_rows
            + self.untracked_rows
            + self.unplaced_rows
        )
        return (
            self.raw_rows == n_excluded + self.superseded_rows + self.used_rows
            and self.superseded_rows >= 0
        )


def reconcile_batch(
    star: StoredStar,
    batch: SourceBatch,
    n_raw: int,
    n_malformed: int,
    n_quarantined: int,
    n_stored: int,
) -> ReconciliationCounts:
    """Independently classify a loaded batch's rows and combine the result with the counts recorded by the run.

    The raw and quarantined counts come from the run, as does the used count when each used row yields one fact row.
    Reconciliation therefore fails if the load lost or duplicated a row.
    """
    table = batch.load.table
    if table is tables.CULTIVARS:
        n_untracked, n_superseded = _count_registry_exclusions(star, batch)
        return ReconciliationCounts(
            table.name,
            n_raw,
            n_quarantined,
            n_malformed,
            n_untracked,
            0,
            n_superseded,
            n_stored,
            n_stored,
        )

    classified_df = _with_row_outcome(star, batch)
    # Survey rows that share a key are averaged, and a weather response has one key per day.
    deduplicates_by_key = table.key and table not in (tables.HARVESTS, tables.WEATHER)
    retained_count_expr = (
        F.count_distinct(F.struct(*table.key)) if deduplicates_by_key else F.count("*")
    )
    row_counts, retained_counts = Counter(), Counter()
    for outcome, n_rows, n_retained in (
        classified_df.groupBy("fate").agg(F.count("*"), retained_count_expr).collect()
    ):
        row_counts[outcome], retained_counts[outcome] = n_rows, n_retained
    if table is tables.WEATHER:
        retained_counts[ELIGIBLE] = (
            star.lake.read(table).select("linha").distinct().count() if n_stored else 0
        )
    n_used = (
        retained_counts[ELIGIBLE]
        if table in (tables.HARVESTS, tables.RISKS, tables.WEATHER)
        else n_stored
    )
    excluded_counts = (
        row_counts[SKIPPED] + n_malformed,
        row_counts[UNTRACKED],
        row_counts[UNPLACED],
        row_counts[ELIGIBLE] - retained_counts[ELIGIBLE],
    )
    return ReconciliationCounts(
        table.name, n_raw, n_quarantined, *excluded_counts, n_used, n_stored
    )


def _with_row_outcome(star: StoredStar, batch: SourceBatch) -> DataFrame:
    load = batch.load
    df = load.contract.coerce(load.clean(load.own_rows(batch.raw)))
    validation_outcome = F.when(load.contract.is_broken(), QUARANTINED).when(
        _is_blank(load.table, df), SKIPPED
    )
    df = df.withColumn("fate", validation_outcome)
    outcome_exprs = [F.col("fate")]
    if load.crop_label:
        df = load.with_crop(df, batch.crops, "left")
        outcome_exprs.append(F.when(F.isnull("cultura"), UNTRACKED))
    if load.place_code:
        df = join_municipality_by_code(
            df,
            normalise_municipality_code(load.place_code),
            star.municipalities(),
            "left",
        )
    elif load.table in (tables.SEED_FIELDS, tables.SEED_RESERVES):
        df = join_municipality_by_name(df, star.municipalities(), "left")
    if "id_municipio" in df.columns:
        outcome_exprs.append(F.when(F.isnull("id_municipio"), UNPLACED))
    return df.withColumn("fate", F.coalesce(*outcome_exprs, F.lit(ELIGIBLE)))


def _is_blank(table: tables.Table, df: DataFrame) -> Column:
    if table is tables.HARVESTS:
        has_data = (
            has_value("d1n")
            & F.isnotnull("ano")
            & F.isnotnull("medida")
            & F.isnotnull("valor")
        )
    elif table is tables.RISKS:
        risk_columns = [
            *get_period_columns(df.columns),
            *{"risco_climatico"}.intersection(df.columns),
        ]
        has_data = F.exists(F.array(*risk_columns), lambda risk: has_value(risk))
    elif table is tables.WEATHER:
        has_data = F.exists("daily.time", lambda day: date(day).isNotNull())
    else:
        return F.lit(False)
    return ~has_data.eqNullSafe(True)


def _count_registry_exclusions(star: StoredStar, batch: SourceBatch) -> tuple[int, int]:
    """Count the untracked and superseded cultivar applications.

    Duplicates are dropped before validation, and later applications for the same key before crop matching.
    """
    load = batch.load
    deduplicated_df = materialise(
        load.drop_copies(load.clean(batch.raw)), "applications"
    )
    valid_df = load.contract.good_rows(deduplicated_df)
    n_valid, n_registrations = valid_df.agg(
        F.count("*"), F.count_distinct(F.struct(*load.table.key))
    ).first()
    n_duplicates = batch.n_rows - deduplicated_df.count()
    return (
        n_registrations - load.resolve(valid_df, star).count(),
        n_duplicates + n_valid - n_registrations,
    )
