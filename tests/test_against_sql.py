"""Compare every job that has a reference SQL statement with that statement's result in DuckDB."""

from __future__ import annotations

import inspect
from concurrent.futures import ThreadPoolExecutor

import pytest

from celeiro.cli import JOBS, UPDATE_JOBS
from celeiro.plain_sql import load_statements
from celeiro.plans import (
    cultivars,
    dimensions,
    harvests,
    ingest,
    inputs,
    markets,
    seeds,
    vegetation,
    weather,
    zoning,
)
from celeiro.reports import examples
from tests.hostile import write_empty_copy
from tests.support import assert_matches_sql

LOADS = (
    ingest.ingest_all_sources,
    ingest.ingest_strict_run,
    ingest.load_reconciliation,
    dimensions.dim_municipality,
    cultivars.dim_maintainer,
    harvests.etl_pam,
    zoning.etl_climate_risk,
    markets.etl_conab_production,
    markets.etl_prices_monthly,
    markets.etl_prices_weekly,
    inputs.etl_pesticides,
    inputs.etl_fertiliser_sites,
    cultivars.etl_cultivars,
    seeds.etl_seed_fields,
    seeds.etl_seed_reserves,
    weather.etl_weather,
    vegetation.etl_ndvi,
)
LISTINGS = tuple(
    job for name, job in vars(examples).items() if name.startswith("list_")
)
STATEMENTS = load_statements()
JOBS_WITH_SQL = {
    job.__name__: job
    for job in LOADS + UPDATE_JOBS + LISTINGS + JOBS
    if job.__name__ in STATEMENTS
}
STAR_SCHEMA_READERS = [
    name
    for name, job in JOBS_WITH_SQL.items()
    if "folder" in inspect.signature(job).parameters
]

FORBIDDEN_OPERATORS = (
    "CartesianProduct",
    "BroadcastNestedLoopJoin",
    "EvalPython",
    "InPandas",
    "ExistingRDD",
)


def compare(spark, name: str, folder: str, landing: str) -> None:
    result_df = JOBS_WITH_SQL[name](spark, folder)
    assert_matches_sql(result_df, STATEMENTS[name], landing)
    plan = result_df._jdf.queryExecution().executedPlan().toString()
    assert not [operator for operator in FORBIDDEN_OPERATORS if operator in plan]


@pytest.fixture(scope="module")
def comparisons(request, spark, hostile_landing, sample_landing, sample_lake):
    """Yield a future per selected comparison. Four run concurrently because one small job leaves most cores idle."""
    folders_by_test = {
        "test_on_hostile_landed_feeds": (hostile_landing, hostile_landing),
        "test_on_the_stored_lakehouse": (str(sample_lake.root), sample_landing),
    }
    with ThreadPoolExecutor(4) as pool:
        yield {
            test: pool.submit(
                compare,
                spark,
                test.callspec.params["name"],
                *folders_by_test[test.originalname],
            )
            for test in request.session.items
            if test.originalname in folders_by_test
        }
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", JOBS_WITH_SQL)
def test_on_hostile_landed_feeds(request, comparisons, name):
    comparisons[request.node].result()


@pytest.mark.parametrize("name", STAR_SCHEMA_READERS)
def test_on_the_stored_lakehouse(request, comparisons, name):
    comparisons[request.node].result()


@pytest.mark.parametrize(
    "name",
    [
        *(
            "ingest_all_sources",
            "input_dossier",
            "cleaning_profile",
            "export_weather_pages",
            "nearest_weather_source",
        ),
        *("load_reconciliation", "weather_gap_fill", "zoning_season_changes"),
    ],
)
def test_on_empty_feeds(spark, tiny_landing, tmp_path, name):
    write_empty_copy(tiny_landing, tmp_path)
    compare(spark, name, str(tmp_path), str(tmp_path))


@pytest.mark.parametrize(
    "name",
    ["ingest_all_sources", "etl_cultivars", "municipal_profile", "price_outliers"],
)
def test_with_broadcast_joins_disabled(spark, tiny_landing, configure, name):
    configure({"spark.sql.autoBroadcastJoinThreshold": -1})
    compare(spark, name, tiny_landing, tiny_landing)
