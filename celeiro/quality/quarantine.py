"""Quarantine table for rows that violate a data contract, stored in raw form with their violations."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from celeiro.lakehouse.incremental import append_idempotent
from celeiro.lakehouse.store import RUN_LOG_DIR, Lakehouse
from celeiro.lakehouse.tables import Table

QUARANTINE = Table(
    f"{RUN_LOG_DIR}/quarantine",
    """table_name string, delivery string, raw_row string,
       violations array<struct<column_name: string, rule: string, failure_value: double>>""",
    partition="table_name",
)


def quarantine(
    lake: Lakehouse, fact: Table, delivery: str, rejected_rows: DataFrame
) -> int:
    """Idempotently append a delivery's rejected rows, each with its ``raw_row`` as JSON, and return their count."""
    labelled = rejected_rows.withColumns(
        {"table_name": F.lit(fact.name), "delivery": F.lit(delivery)}
    )
    return append_idempotent(lake, QUARANTINE, labelled, f"{fact.name}-{delivery}")
