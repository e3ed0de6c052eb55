"""Tests for the physical plan optimisations that keep jobs efficient on large tables."""

from __future__ import annotations

import re

import pytest

from celeiro.analytics.prices import price_spreads
from celeiro.analytics.seeds import saved_seed_share
from celeiro.lakehouse import tables
from celeiro.lakehouse.star import StoredStar
from celeiro.plans.landed import open_star
from celeiro.reports import listings
from celeiro.reports.profiles import climate_summaries, prevailing_risks
from celeiro.reports.viability import viability_of
from tests.support import executed_plan


@pytest.fixture(autouse=True)
def unabridged_plans(configure):
    configure({"spark.sql.maxMetadataStringLength": 10_000})


def extract_scan_details(plan: str, table: str, metadata_key: str) -> list[str]:
    scans = [line for line in plan.splitlines() if "FileScan" in line and table in line]
    assert scans
    return [
        re.search(rf"{metadata_key}: (.*?)(?:, [A-Z]\w+: |$)", scan)[1]
        for scan in scans
    ]


def test_crop_filter_prunes_climate_risk_partitions(sample_lake):
    plan = executed_plan(
        listings.climate_risk_page(StoredStar(sample_lake), cultura="milho")
    )
    assert all(
        "id_cultura" in filters
        for filters in extract_scan_details(plan, "fato_risco_zarc", "PartitionFilters")
    )
    assert "dynamicpruningexpression(true)" not in plan
    assert "TakeOrderedAndProject" in plan


def test_date_range_prunes_weather_partitions(sample_lake):
    page_df = listings.weather_page(
        StoredStar(sample_lake), data_inicio="2024-03-05", data_fim="2024-04-01"
    )
    plan = executed_plan(page_df)
    for filters in extract_scan_details(plan, "fato_meteorologia", "PartitionFilters"):
        assert ">= 202403" in filters and "<= 202404" in filters


def test_single_key_report_prunes_both_fact_tables(sample_lake):
    plan = executed_plan(viability_of(StoredStar(sample_lake), "soja", "MT", 2023))
    assert all(
        "= 2023" in filters
        for filters in extract_scan_details(
            plan, "fato_producao_pam", "PartitionFilters"
        )
    )
    assert all(
        "precos_mun_mensal" in filters
        for filters in extract_scan_details(plan, "fato_precos", "PartitionFilters")
    )
    assert all(
        "EqualTo(uf,MT)" in filters
        for filters in extract_scan_details(plan, "fato_precos", "PushedFilters")
    )


def test_landing_scan_pushes_down_feed_filter_and_prunes_columns(spark, tiny_landing):
    plan = executed_plan(price_spreads(spark, tiny_landing))
    assert any(
        "EqualTo(feed,precos_mun_mensal)" in filters
        for filters in extract_scan_details(plan, "conab_precos", "PushedFilters")
    )
    assert not any(
        "semana" in schema
        for schema in extract_scan_details(plan, "conab_precos", "ReadSchema")
    )


def test_weather_is_partially_deduplicated_before_shuffle(spark, tiny_landing):
    plan = executed_plan(open_star(spark, tiny_landing).fact(tables.WEATHER))
    assert re.search(r"WindowGroupLimit \[id_municipio\S*, data\S*\].*Partial", plan)


def test_municipality_filter_is_pushed_down_by_surrogate_key(sample_lake):
    star = StoredStar(sample_lake)
    plan = executed_plan(listings.weather_page(star, codigo_ibge="5100000"))
    assert all(
        "EqualTo(id_municipio," in filters
        for filters in extract_scan_details(plan, "fato_meteorologia", "PushedFilters")
    )
    assert listings.weather_page(star, codigo_ibge="0").isEmpty()


@pytest.mark.parametrize("broadcast_limit", ["10m", -1])
def test_unused_dimension_is_not_joined(spark, sample_lake, configure, broadcast_limit):
    configure({"spark.sql.autoBroadcastJoinThreshold": broadcast_limit})
    joins = [
        line
        for line in executed_plan(
            price_spreads(spark, str(sample_lake.root))
        ).splitlines()
        if "Join" in line
    ]
    assert joins
    assert not any("id_municipio" in join for join in joins)


@pytest.mark.parametrize(
    ("table", "reduce"),
    [(tables.RISKS, prevailing_risks), (tables.WEATHER, climate_summaries)],
)
def test_stored_fact_is_aggregated_before_shuffle_and_dimension_join(
    sample_lake, configure, table, reduce
):
    configure({"spark.sql.autoBroadcastJoinThreshold": -1})
    plan_above_scan = executed_plan(
        StoredStar(sample_lake).reduced(table, reduce)
    ).partition(table.name)[0]
    assert "Join [id_municipio" in plan_above_scan
    assert "HashAggregate" in plan_above_scan.rpartition("Exchange hashpartitioning")[2]


def test_salted_join_preserves_column_pruning(spark, sample_lake, configure):
    configure({"spark.sql.autoBroadcastJoinThreshold": -1})
    plan = executed_plan(saved_seed_share(spark, str(sample_lake.root)))
    assert not any(
        re.search("especie|cultivar_raw|area_", schema)
        for schema in extract_scan_details(plan, "fato_sigef", "ReadSchema")
    )


@pytest.mark.parametrize(
    ("table", "feed"),
    [(tables.RISKS, "zarc_riscos"), (tables.WEATHER, "clima_respostas")],
)
def test_municipality_filter_is_applied_to_landing_scan_before_explode(
    spark, tiny_landing, table, feed
):
    plan = executed_plan(open_star(spark, tiny_landing).fact(table, "5100000"))
    assert all(
        "5100000" in filters
        for filters in extract_scan_details(plan, feed, "DataFilters")
    )
