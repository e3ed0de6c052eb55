"""Ingestion run reports: human-readable status JSON, metrics CSV for monitoring, and summary DataFrames."""

from __future__ import annotations

import csv
import io
import json
from dataclasses import asdict, astuple, dataclass, field, fields

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from celeiro.lakehouse.store import Lakehouse
from celeiro.operators.frames import small_table
from celeiro.plans.reconciliation import ReconciliationCounts

EXTRACT = "extract"
REJECT = "reject"
VALIDATE = "validate"
STORE = "store"
SUCCESS = "SUCCESS"
PARTIAL_FAILURE = "PARTIAL_FAILURE"
FAILURE = "FAILURE"

METRICS_SCHEMA = """run_id string, source string, status string, source_seconds double,
    table_name string, stage string, rows bigint, stage_seconds double, error string"""


@dataclass(frozen=True)
class StageMetric:
    """Metrics for one stage. Depending on the stage, ``rows`` counts records read, malformed, invalid or written."""

    table_name: str
    stage: str
    rows: int
    seconds: float


@dataclass
class SourceOutcome:
    source: str
    table_names: list[str]
    stages: list[StageMetric] = field(default_factory=list)
    accounts: list[ReconciliationCounts] = field(default_factory=list)
    seconds: float = 0.0
    error: str | None = None

    @property
    def status(self) -> str:
        return "failure" if self.error else "success"

    @property
    def warnings(self) -> list[str]:
        return [
            *(
                f"{s.table_name}: {s.rows} record(s) could not be read"
                for s in self.stages
                if s.stage == REJECT
            ),
            *(
                f"{s.table_name}: the load has no rows"
                for s in self.stages
                if s.stage == STORE and not s.rows
            ),
            *(
                f"{counts.table_name}: the row counts do not add up"
                for counts in self.accounts
                if not counts.adds_up
            ),
        ]

    def rows(self, stage: str, table_name: str | None = None) -> int:
        return sum(
            s.rows
            for s in self.stages
            if s.stage == stage and table_name in (None, s.table_name)
        )


@dataclass(frozen=True)
class RunReport:
    run_id: str
    seconds: float
    outcomes: list[SourceOutcome]
    dimension_warnings: list[str]

    @property
    def status(self) -> str:
        n_failures = sum(bool(outcome.error) for outcome in self.outcomes)
        if not n_failures:
            return SUCCESS
        return FAILURE if n_failures == len(self.outcomes) else PARTIAL_FAILURE

    def by_table(self, spark: SparkSession) -> DataFrame:
        """Return the number of rows read, quarantined and written for each fact table."""
        rows = [
            (
                name,
                o.source,
                o.rows(EXTRACT, name),
                o.rows(VALIDATE, name),
                n_stored,
                n_stored == 0,
            )
            for o in self.outcomes
            for name in o.table_names
            for n_stored in [o.rows(STORE, name)]
        ]
        return small_table(
            spark,
            rows,
            """table_name string, source string, raw_rows bigint, quarantined_rows bigint, stored_rows bigint,
               zero_row_warning boolean""",
        )

    def by_source(self, spark: SparkSession) -> DataFrame:
        """Return each source's status and row counts, along with the overall run status."""
        rows = [
            (
                o.source,
                o.status,
                o.rows(VALIDATE),
                o.rows(STORE),
                not o.error and not o.rows(STORE),
                self.status,
            )
            for o in self.outcomes
        ]
        return small_table(
            spark,
            rows,
            """source string, status string, bad_rows bigint, stored_rows bigint, zero_row_warning boolean,
               run_status string""",
        )

    def reconciliation(self, spark: SparkSession) -> DataFrame:
        """Return the reconciliation counts for each fact table, if reconciliation was enabled for the run."""
        counts_ddl = ", ".join(
            f"{count_field.name} bigint"
            for count_field in fields(ReconciliationCounts)[1:]
        )
        rows = [
            astuple(counts) for outcome in self.outcomes for counts in outcome.accounts
        ]
        return small_table(spark, rows, f"table_name string, {counts_ddl}")

    def save(self, lake: Lakehouse) -> None:
        (lake.run_log / "status" / f"{self.run_id}.json").write_text(self.status_json())
        (lake.run_log / "metrics" / f"{self.run_id}.csv").write_text(self.metrics_csv())

    def status_json(self) -> str:
        summary = {
            "run_id": self.run_id,
            "status": self.status,
            "seconds": self.seconds,
            "errors": {
                outcome.source: outcome.error
                for outcome in self.outcomes
                if outcome.error
            },
            "warnings": self.dimension_warnings
            + [warning for outcome in self.outcomes for warning in outcome.warnings],
            "sources": [
                {"status": outcome.status, **asdict(outcome)}
                for outcome in self.outcomes
            ],
        }
        return json.dumps(summary, ensure_ascii=False, indent=2)

    def metrics_csv(self) -> str:
        """Render one CSV row per source, table and stage. A source that failed before any stage still gets a row."""
        buffer = io.StringIO()
        writer = csv.writer(buffer, lineterminator="\n")
        writer.writerow(column.split()[0] for column in METRICS_SCHEMA.split(","))
        for outcome in self.outcomes:
            stages = [
                (s.table_name, s.stage, s.rows, s.seconds) for s in outcome.stages
            ] or [(None,) * 4]
            for stage in stages:
                writer.writerow(
                    [
                        self.run_id,
                        outcome.source,
                        outcome.status,
                        outcome.seconds,
                        *stage,
                        outcome.error,
                    ]
                )
        return buffer.getvalue()


def read_metrics(lake: Lakehouse) -> DataFrame:
    """Read the metrics of all past runs as a single audit table."""
    return lake.spark.read.schema(METRICS_SCHEMA).csv(
        str(lake.run_log / "metrics"), header=True, escape='"'
    )


def ingest_audit(spark: SparkSession, root: str) -> DataFrame:
    """Return one row per past run with its status, failed sources, row counts by stage and number of empty loads."""
    failed_sources = F.array_sort(
        F.collect_set(F.when(F.col("status") == "failure", F.col("source")))
    )
    status = (
        F.when(F.size(failed_sources) == 0, SUCCESS)
        .when(F.bool_or(F.col("status") == "success"), PARTIAL_FAILURE)
        .otherwise(FAILURE)
    )
    stage_totals = (
        F.sum(F.when(F.col("stage") == stage, F.col("rows")).otherwise(0)).alias(name)
        for stage, name in (
            (EXTRACT, "raw_rows"),
            (VALIDATE, "bad_rows"),
            (STORE, "stored_rows"),
        )
    )
    empty_loads = F.count_if((F.col("stage") == STORE) & (F.col("rows") == 0))
    metrics_by_run = read_metrics(Lakehouse(spark, root)).groupBy("run_id")
    return metrics_by_run.agg(
        status.alias("status"),
        failed_sources.alias("failed_sources"),
        *stage_totals,
        empty_loads.alias("empty_loads"),
    )
