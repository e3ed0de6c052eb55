"""Referential integrity and key uniqueness checks for the stored fact tables."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from celeiro.lakehouse.star import DIMENSION_LOOKUPS
from celeiro.lakehouse.store import COMPRESSION, Lakehouse
from celeiro.lakehouse.tables import FACTS, Table
from celeiro.operators.frames import materialise, small_table, union_by_name
from celeiro.operators.joins import lookup_join
from celeiro.session import run_concurrently

ORPHAN_CHECK_NAMES = {
    "id_cultura": "crop_orphans",
    "id_municipio": "municipality_orphans",
    "id_mantenedor": "maintainer_orphans",
}
DUPLICATE_CHECK_NAME = "surplus_rows"
_CONCURRENT_COUNTS = 8
_DAYS_PER_GROUP = 16


@dataclass(frozen=True)
class IntegrityReport:
    # One row per fact table: ``n_rows``, the number of rows failing each check, and whether it ``passed``.
    summary: DataFrame
    # Each orphaned id and duplicate key as JSON (``value``), with its ``table_name``, ``fault`` and ``n_rows``.
    findings: DataFrame
    saved_in: str

    @property
    def passed(self) -> bool:
        return self.summary.filter("NOT passed").isEmpty()


def check_integrity(lake: Lakehouse) -> IntegrityReport:
    """Validate the twelve stored fact tables and save the findings in a new directory under ``run-log/integrity``.

    Null foreign keys are not orphans, null keys compare equal, and a table that was never written has no violations.
    Rows are counted per foreign key before the dimension join, so no fact table is joined directly.
    """
    output_dir = str((lake.run_log / "integrity").new_folder())
    violations_df = union_by_name(
        df for table in FACTS for df in _find_violations(lake, table)
    )
    violations_df.write.parquet(output_dir, mode="append", compression=COMPRESSION)
    findings_df = lake.spark.read.schema(violations_df.schema).parquet(output_dir)

    check_names = [*ORPHAN_CHECK_NAMES.values(), DUPLICATE_CHECK_NAME]
    failed_count = F.col("n_rows") - (F.col("fault") == DUPLICATE_CHECK_NAME).cast(
        "int"
    )
    failures_df = (
        findings_df.groupBy("table_name")
        .pivot("fault", check_names)
        .agg(F.sum(failed_count))
    )
    row_counts = run_concurrently(
        lake.spark,
        lambda fact: (fact.name, lake.read(fact).count()),
        FACTS,
        _CONCURRENT_COUNTS,
    )
    summary_df = small_table(
        lake.spark, row_counts, "table_name string, n_rows bigint"
    ).join(failures_df, "table_name", "left")
    summary_df = summary_df.fillna(0).withColumn(
        "passed", F.greatest(*check_names) == 0
    )
    return IntegrityReport(
        materialise(summary_df, "integrity"), findings_df, output_dir
    )


def _find_violations(lake: Lakehouse, table: Table) -> list[DataFrame]:
    df = lake.read(table)

    def format_violations(
        counts_df: DataFrame, check_name: str, columns: list[str]
    ) -> DataFrame:
        value = F.to_json(F.struct(*columns), {"ignoreNullFields": "false"})
        labels = F.lit(table.name).alias("table_name"), F.lit(check_name).alias("fault")
        return counts_df.select(
            *labels, value.alias("value"), F.col("count").alias("n_rows")
        )

    violations = []
    for surrogate_key, check_name in ORPHAN_CHECK_NAMES.items():
        if surrogate_key in table.columns:
            counts_df, dimension_df = df.groupBy(
                surrogate_key
            ).count().dropna(), lake.read(DIMENSION_LOOKUPS[surrogate_key][0])
            orphans_df = lookup_join(
                counts_df, dimension_df.select(surrogate_key), [surrogate_key], "anti"
            )
            violations.append(
                format_violations(orphans_df, check_name, [surrogate_key])
            )
    if table.key:
        violations.append(
            format_violations(
                _count_rows_per_key(df, table.key).filter("count > 1"),
                DUPLICATE_CHECK_NAME,
                list(table.key),
            )
        )
    return violations


def _count_rows_per_key(df: DataFrame, key: tuple[str, ...]) -> DataFrame:
    """Return the ``count`` per key. Keys ending in a date are grouped into date ranges with one counter per day.

    A daily fact table has about as many keys as rows, so grouping by key would make a task hold its whole file split.
    """
    *leading_cols, last_col = key
    if dict(df.dtypes)[last_col] != "date":
        return df.groupBy(*key).count()
    offsets_df = df.withColumn(
        "_slot", F.zeroifnull(F.pmod(F.unix_date(last_col), F.lit(_DAYS_PER_GROUP)))
    )
    counters = (
        F.count_if(F.col("_slot") == offset) for offset in range(_DAYS_PER_GROUP)
    )
    ranges_df = offsets_df.groupBy(
        *leading_cols, F.date_sub(last_col, "_slot").alias("_first")
    ).agg(F.array(*counters).alias("_counts"))
    daily_df = ranges_df.select(
        *leading_cols, "_first", F.posexplode("_counts").alias("_slot", "count")
    ).filter("count > 0")
    return daily_df.select(
        *leading_cols, F.date_add("_first", "_slot").alias(last_col), "count"
    )
