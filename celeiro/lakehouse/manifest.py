"""Lakehouse health check based on the stored files rather than the metrics reported by loads."""

from __future__ import annotations

import json
from dataclasses import asdict, dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from celeiro.errors import SPARK_ERRORS, summarise_error
from celeiro.filesystem import StoragePath
from celeiro.lakehouse.store import Lakehouse
from celeiro.lakehouse.tables import DIMENSIONS, FACTS, Table
from celeiro.operators.frames import small_table
from celeiro.session import run_concurrently

_CONCURRENT_CHECKS = 8


@dataclass(frozen=True)
class TableHealth:
    table_name: str
    kind: str
    # One of ok, empty (no rows), missing (no data files) and error (unreadable).
    status: str
    n_rows: int
    n_files: int | None
    size_bytes: int | None
    error: str | None


@dataclass(frozen=True)
class Manifest:
    root: str
    tables: list[TableHealth]

    @property
    def passed(self) -> bool:
        return all(table.status == "ok" for table in self.tables)

    def save(self, file: StoragePath) -> None:
        file.write_text(
            json.dumps(
                {"passed": self.passed, **asdict(self)}, ensure_ascii=False, indent=2
            )
        )

    def to_frame(self, spark: SparkSession) -> DataFrame:
        return small_table(
            spark,
            [
                (
                    t.table_name,
                    t.kind,
                    t.status,
                    t.n_rows,
                    t.n_files,
                    t.size_bytes,
                    self.passed,
                )
                for t in self.tables
            ],
            """table_name string, kind string, status string, n_rows bigint, n_files bigint, size_bytes bigint,
               passed boolean""",
        )


def check_lakehouse(lake: Lakehouse, save_to: str | None = None) -> Manifest:
    """Inspect all fifteen tables and save the manifest as JSON, by default as ``run-log/manifest.json``."""
    health = run_concurrently(
        lake.spark,
        lambda table: _inspect_table(lake, table),
        DIMENSIONS + FACTS,
        _CONCURRENT_CHECKS,
    )
    manifest = Manifest(str(lake.root), health)
    manifest.save(
        StoragePath(lake.spark, save_to) if save_to else lake.run_log / "manifest.json"
    )
    return manifest


def _inspect_table(lake: Lakehouse, table: Table) -> TableHealth:
    is_fact = table in FACTS
    table_dir = str(lake.folder(table))
    n_files = size_bytes = 0 if is_fact else None
    status, n_rows, message = "missing", 0, None
    try:
        if lake.holds(table):
            if is_fact:
                files_df = lake.spark.read.load(
                    table_dir, "binaryFile", pathGlobFilter="*.parquet"
                )
                n_files, size_bytes = files_df.agg(
                    F.count("*"), F.zeroifnull(F.sum("length"))
                ).first()
            n_rows = lake.read(table).count()
            status = "ok" if n_rows else "empty"
    except SPARK_ERRORS as error:
        status, message = "error", summarise_error(error)
    return TableHealth(
        table.name,
        "fact" if is_fact else "dimension",
        status,
        n_rows,
        n_files,
        size_bytes,
        message,
    )
