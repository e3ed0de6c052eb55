"""Read-only validation of a landing folder against all data contracts."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from celeiro.errors import MissingColumnsError
from celeiro.operators.frames import small_table, union_by_name
from celeiro.plans.landed import LOADS
from celeiro.plans.load import FactLoad
from celeiro.sources.feeds import Landing

log = logging.getLogger(__name__)


def _find_invalid_rows(landing: Landing, load: FactLoad) -> DataFrame:
    return load.bad_rows(landing.read(load.feed)).withColumn(
        "data_contract", F.lit(load.contract.name)
    )


def enforce_contract(spark: SparkSession, landing: str) -> DataFrame:
    """Return, per data contract, the number of rows that violate at least one rule and a ``passed`` flag.

    A feed that is missing a required column fails with a null count, as its rows cannot be validated.
    """
    landing_zone = Landing(spark, landing)
    initial_counts = {}
    invalid_dfs = []
    for load in LOADS:
        try:
            invalid_dfs.append(
                _find_invalid_rows(landing_zone, load).select(
                    "data_contract", F.lit(1).alias("bad_rows")
                )
            )
            initial_counts[load.contract.name] = 0
        except MissingColumnsError as error:
            log.warning("the contract %s fails: %s", load.contract.name, error)
            initial_counts[load.contract.name] = None
    counts = union_by_name(
        [
            small_table(
                spark, initial_counts.items(), "data_contract string, bad_rows int"
            ),
            *invalid_dfs,
        ]
    )
    totals = counts.groupBy("data_contract").agg(F.sum("bad_rows").alias("bad_rows"))
    return totals.withColumn("passed", F.col("bad_rows").eqNullSafe(0))


def contract_failures(spark: SparkSession, landing: str) -> DataFrame:
    """Count violations per contract, column, rule and value. A row that violates two rules counts under both."""
    landing_zone = Landing(spark, landing)
    violations = union_by_name(
        _find_invalid_rows(landing_zone, load).select(
            "data_contract", F.inline(load.contract.violations())
        )
        for load in LOADS
        if load.contract.checks()
    )
    return violations.groupBy(*violations.columns).agg(F.count("*").alias("n_rows"))
