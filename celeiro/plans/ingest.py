"""Ingestion pipeline that builds the full star schema from a landing folder.

Dimensions are insert-only and facts are overwritten, so runs are idempotent: a run can be repeated, or restarted
after an interruption at any point, without duplicating rows or changing surrogate keys.
"""

from __future__ import annotations

import logging
import time
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from celeiro.errors import ContractError, summarise_error
from celeiro.lakehouse.star import StoredStar
from celeiro.lakehouse.store import Lakehouse
from celeiro.plans.landed import LOADS
from celeiro.plans.load import SourceBatch, FactLoad, new_run_id, prepare_dimensions
from celeiro.plans.reconciliation import reconcile_batch
from celeiro.plans.run_report import (
    EXTRACT,
    REJECT,
    STORE,
    VALIDATE,
    RunReport,
    SourceOutcome,
    StageMetric,
)
from celeiro.session import run_concurrently
from celeiro.sources.feeds import Landing

log = logging.getLogger(__name__)

SOURCES = tuple(dict.fromkeys(load.source for load in LOADS))


def ingest(
    landing: Landing,
    lake: Lakehouse,
    sources: Sequence[str] = SOURCES,
    strict: bool = False,
    crops: Sequence[str] = (),
    concurrency: int = len(SOURCES),
    reconcile: bool = False,
) -> RunReport:
    """Load the selected sources and save the run's status and metrics under ``run-log``.

    Invalid rows are quarantined; with ``strict``, any invalid row fails its source, which then writes nothing.
    A failed source does not stop the others. With ``concurrency`` 1, sources run sequentially in the given order.
    ``crops`` is passed to ``StoredStar``. With ``reconcile``, an extra pass adds a reconciliation of all
    raw rows to the report.
    """
    if unknown_sources := sorted(set(sources) - set(SOURCES)):
        raise ValueError(
            f"unknown source(s) {', '.join(unknown_sources)}; choose from {', '.join(SOURCES)}"
        )
    start_time = time.monotonic()
    run = _IngestionRun(
        new_run_id(), landing, StoredStar(lake, crops), strict, reconcile
    )
    warnings = prepare_dimensions(
        run.star, landing, [load for load in LOADS if load.source in sources]
    )
    outcomes = run_concurrently(
        lake.spark, run.attempt, dict.fromkeys(sources), concurrency
    )
    report = RunReport(run.run_id, _seconds_since(start_time), outcomes, warnings)
    report.save(lake)
    log.info(
        "run %s ended with %s after %.1f s",
        report.run_id,
        report.status,
        report.seconds,
    )
    return report


@dataclass(frozen=True)
class _IngestionRun:
    run_id: str
    landing: Landing
    star: StoredStar
    strict: bool
    reconcile: bool

    def attempt(self, source: str) -> SourceOutcome:
        loads = [load for load in LOADS if load.source == source]
        outcome = SourceOutcome(source, [load.table.name for load in loads])
        start_time = time.monotonic()
        try:
            self._load(loads, outcome)
        except Exception as error:
            outcome.error = summarise_error(error)
            log.error(
                "source %s failed: %s",
                source,
                outcome.error,
                exc_info=not isinstance(error, ContractError),
            )
        outcome.seconds = _seconds_since(start_time)
        return outcome

    def _load(self, loads: list[FactLoad], outcome: SourceOutcome) -> None:
        """Load one source, reading and validating all of its feeds before writing any fact table."""
        start_time, batches = time.monotonic(), []

        def record_stage(load: FactLoad, stage: str, row_count: int) -> None:
            nonlocal start_time
            outcome.stages.append(
                StageMetric(
                    load.table.name, stage, row_count, _seconds_since(start_time)
                )
            )
            start_time = time.monotonic()

        for load in loads:
            batches.append(
                SourceBatch.inspect(self.star, load, self.landing.read(load.feed))
            )
            rejected_df = self.landing.rejected(load.feed)
            rejected_count = (
                0 if rejected_df is None else load.own_rows(rejected_df).count()
            )
            record_stage(load, EXTRACT, batches[-1].n_rows + rejected_count)
            if rejected_count:
                record_stage(load, REJECT, rejected_count)
        for batch in batches:
            record_stage(batch.load, VALIDATE, self._validate(batch))
        if self.strict and outcome.rows(VALIDATE):
            raise ContractError(
                f"{outcome.rows(VALIDATE)} row(s) break a data contract of {outcome.source}"
            )
        for batch in batches:
            record_stage(batch.load, STORE, batch.store(self.star))
        for batch in batches if self.reconcile else []:
            stage_counts = (
                outcome.rows(stage, batch.load.table.name)
                for stage in (EXTRACT, REJECT, VALIDATE, STORE)
            )
            outcome.accounts.append(reconcile_batch(self.star, batch, *stage_counts))

    def _validate(self, batch: SourceBatch) -> int:
        if self.strict and batch.has_bad_rows:
            return batch.load.bad_rows(batch.raw).count()
        return batch.set_aside(self.star.lake, self.run_id)


def _seconds_since(start_time: float) -> float:
    return round(time.monotonic() - start_time, 3)


def ingest_all_sources(
    spark: SparkSession,
    landing: str,
    root: str | None = None,
    sources: Sequence[str] = SOURCES,
) -> DataFrame:
    """Build the star schema in ``root`` (scratch storage by default) and return the row counts for each load."""
    return ingest(Landing(spark, landing), Lakehouse(spark, root), sources).by_table(
        spark
    )


def ingest_strict_run(
    spark: SparkSession,
    landing: str,
    root: str | None = None,
    sources: Sequence[str] = SOURCES,
) -> DataFrame:
    """Load only the sources with no invalid rows and return the status of each source."""
    return ingest(
        Landing(spark, landing), Lakehouse(spark, root), sources, strict=True
    ).by_source(spark)


def load_reconciliation(
    spark: SparkSession, landing: str, root: str | None = None
) -> DataFrame:
    """Build the star schema in ``root`` (scratch storage by default) and return a reconciliation of all raw rows."""
    return ingest(
        Landing(spark, landing), Lakehouse(spark, root), reconcile=True
    ).reconciliation(spark)
