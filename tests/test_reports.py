"""Tests for report thresholds (against hand-computed values), single-key reports and listings."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from celeiro.errors import UnknownKeyError
from celeiro.lakehouse import tables
from celeiro.lakehouse.star import StoredStar
from celeiro.operators.paging import Page
from celeiro.plans import markets
from celeiro.plans.landed import open_star
from celeiro.reports import listings
from celeiro.reports.application import application_window_of, rate_monthly_suitability
from celeiro.reports.dossier import compile_dossiers, dossier_of
from celeiro.reports.estimates import audit_of, grade_forecasts
from celeiro.reports.lookups import get_crop, get_municipality
from celeiro.reports.profiles import (
    build_requested_profiles,
    climate_summaries,
    enrich_harvests,
    prevailing_risks,
    profile_of,
)
from celeiro.reports.viability import estimate_harvest_revenue, viability_of
from celeiro.sources import feeds
from tests.support import (
    assert_same_rows,
    write_landing_table,
    query_duckdb,
    collect_sorted_rows,
)

HARVESTS_SCHEMA = "cultura string, uf_municipio string, ano int, qtde_produzida_ton double, area_plantada_ha double"
BUSIEST_MUNICIPALITY_CODE = "5100000"


@pytest.fixture
def star(sample_lake) -> StoredStar:
    return StoredStar(sample_lake)


@pytest.fixture
def expected(sql, sample_landing):
    return lambda name, clauses: collect_sorted_rows(
        query_duckdb(f"SELECT * FROM ({sql[name]}) {clauses}", sample_landing)
    )


def test_crop_failure_risk_ties_and_climate_summaries(frame):
    area_and_production = {
        "a": (100, 99),
        "b": (100, 100),
        "c": (0, 5),
        "d": (None, 5),
        "e": (0, None),
    }
    harvests = frame(
        [(code, "soja", 2023, *values) for code, values in area_and_production.items()],
        "codigo_ibge string, cultura string, ano int, area_plantada_ha double, qtde_produzida_ton double",
    )
    risks = frame(
        [("a", "soja", risk) for risk in ("30", "30", "20", "20", "0")],
        "codigo_ibge string, cultura string, risco_climatico string",
    )
    day = dt.date(2023, 6, 1)
    weather = frame(
        [
            ("a", day, 2.67, None, 1),
            ("a", day, 2.68, None, 2),
            ("b", day, None, None, 9),
        ],
        "codigo_ibge string, data date, temp_media_c double, umidade_media double, precipitacao_total_mm double",
    )
    profiles = sorted(
        enrich_harvests(
            harvests, prevailing_risks(risks), climate_summaries(weather)
        ).collect()
    )
    assert [row.ocorreu_quebra_safra for row in profiles] == [
        True,
        False,
        True,
        None,
        None,
    ]
    assert [row.risco_zarc_predominante for row in profiles[:2]] == ["20", None]
    assert [row.resumo_climatico for row in profiles[:2]] == [(2.68, None, 3.0), None]


def test_technology_tiers_and_empty_dossiers(frame):
    product_counts = {"a": 0, "b": 29, "c": 30, "d": 99, "e": 100}
    dossiers = compile_dossiers(
        frame(zip(product_counts), "cultura string"),
        frame(
            [("b", "1", "não registrada"), ("b", "2", "CANCELADA")],
            "cultura string, nr_registro string, situacao string",
        ),
        frame(
            [("a", 0.1), ("a", 0.2), ("a", -0.3), ("b", 1.005)],
            "cultura string, producao_bruta_t double",
        ),
        frame(
            [
                (crop, f"m{n:02}" if n else None, f"p{min(n, 11):02}")
                for crop in product_counts
                for n in range(product_counts[crop])
            ],
            "cultura string, marca_comercial string, praga_comum string",
        ),
    )
    empty_dossier, populated_dossier, *other_dossiers = collect_sorted_rows(dossiers)
    assert empty_dossier == ("a", 0, None, [], [], "Baixo")
    assert populated_dossier == (
        "b",
        1,
        1.01,
        [f"m{n:02}" for n in range(1, 21)],
        [f"p{n:02}" for n in [11, *range(9)]],
        "Baixo",
    )
    assert [row[-1] for row in other_dossiers] == ["Médio", "Médio", "Alto"]


def test_viability_uses_rounded_revenue_and_treats_zero_as_null(frame):
    harvests = {1: (3000, 1000), 2: (1234, 100), 3: (0, 10), 4: (10, 10), 5: (1000, 0)}
    prices = [(1, 1.0), (1, 2.0), (2, 1.0), (3, 1.0), (4, 0.0), (5, 1.0)]
    revenue_df = estimate_harvest_revenue(
        frame(
            [("soja", "MT", year, *values) for year, values in harvests.items()],
            HARVESTS_SCHEMA,
        ),
        frame(
            [("soja", "MT", *values) for values in prices],
            "cultura string, uf string, ano int, valor_kg double",
        ),
    )
    assert [row[3:] for row in collect_sorted_rows(revenue_df)] == [
        (3000, 1500, 1800, 4.5, 4500),
        (1234, 1000, 1200, 1.23, 12300),
        (0, 1000, 1200, None, None),
        (10, None, None, None, None),
        (1000, 1000, 1200, 1, None),
    ]


def test_rainfall_thresholds_and_supply_tiers(frame):
    cases = [
        (49.996, 3, False, "Baixa"),
        (50.0, 3, True, "Baixa"),
        (200.0, 14, True, "Baixa"),
        (200.004, 15, False, "Média"),
        (100.0, 2, False, "Baixa"),
        (None, 0, None, "Sem cobertura"),
        (0.0, 49, False, "Média"),
        (100.0, 50, True, "Alta"),
    ]
    weather = frame(
        [(str(n), 202401, "x", str(n), case[0]) for n, case in enumerate(cases)],
        "codigo_ibge string, ano_mes int, nome string, uf string, rain double",
    )
    sites = frame(
        [(str(n), "Inativo") for n, case in enumerate(cases) for _ in range(case[1])]
        + [("5", "Cancelado")],
        "uf string, status_registro string",
    )
    assert [
        (row[4], *row[6:])
        for row in collect_sorted_rows(rate_monthly_suitability(weather, sites))
    ] == [case[1:] for case in cases]


def test_forecast_grade_thresholds_are_inclusive(frame):
    actuals = {2001: 105_004, 2002: 85_000, 2003: 130_000, 2004: 130_005, 2005: 0}
    graded_df = grade_forecasts(
        frame(
            [
                ("soja", "mt", season, 50)
                for season in [f"{year}/xx" for year in actuals] * 2 + ["s/d"]
            ],
            "cultura string, uf string, ano_agricola string, producao_mil_t double",
        ),
        frame(
            [("soja", "MT", year, tonnes, 1) for year, tonnes in actuals.items()],
            HARVESTS_SCHEMA,
        ),
    )
    assert [row[-2:] for row in collect_sorted_rows(graded_df)] == [
        (5, "Excelente (≤5%)"),
        (-15, "Boa (5–15%)"),
        (30, "Regular (15–30%)"),
        (30.01, "Fraca (>30%)"),
        (None, None),
    ]


def test_estimates_fall_back_to_history_when_no_forecast_loads(spark, tmp_path):
    rows = [
        {"feed": markets.HISTORY, "produto": "Soja", "uf": "MT"},
        {"feed": markets.ESTIMATES, "produto": "Arroz"},
    ]
    write_landing_table(tmp_path, feeds.FORECASTS, rows)
    page = listings.estimates_page(open_star(spark, str(tmp_path)), uf="mt")
    assert collect_sorted_rows(page, "cultura", "total") == [("soja", 1)]


def test_single_key_lookups_normalize_input(star):
    assert tuple(get_crop(star, " TRIGO ")) == (3, "trigo")
    assert get_municipality(star, f" {BUSIEST_MUNICIPALITY_CODE}").uf == "MT"


@pytest.mark.parametrize(
    ("report", "arguments"),
    [
        (profile_of, [BUSIEST_MUNICIPALITY_CODE + ".0", "soja", 2023]),
        (profile_of, [BUSIEST_MUNICIPALITY_CODE, "algodão", 2023]),
        (dossier_of, ["café"]),
        (viability_of, ["café", "MT", 2023]),
        (application_window_of, ["0", 2023, 1]),
        (audit_of, [""]),
    ],
)
def test_unknown_key_raises(star, report, arguments):
    with pytest.raises(UnknownKeyError):
        report(star, *arguments)


@pytest.mark.parametrize(
    ("report", "arguments", "whole_report", "selection"),
    [
        (dossier_of, ["Soja"], "input_dossier", "cultura = 'soja'"),
        (
            viability_of,
            ["soja", "mt", 2023],
            "economic_viability",
            "cultura = 'soja' AND uf = 'MT' AND ano = 2023",
        ),
        (
            audit_of,
            ["soja", "mt", 2],
            "estimate_audit",
            "cultura = 'soja' AND uf = 'MT' ORDER BY ano_safra LIMIT 2",
        ),
        (
            application_window_of,
            [BUSIEST_MUNICIPALITY_CODE, 2023, 2],
            "application_window",
            f"codigo_ibge = '{BUSIEST_MUNICIPALITY_CODE}' AND mes_referencia = '2023-02'",
        ),
    ],
)
def test_single_key_report_matches_filtered_full_report(
    star, expected, report, arguments, whole_report, selection
):
    expected_rows = expected(whole_report, f"WHERE {selection}")
    assert expected_rows
    assert_same_rows(collect_sorted_rows(report(star, *arguments)), expected_rows)


def test_single_profile_is_nested_form_of_full_report_row(star, expected):
    (flat_row,) = expected(
        "municipal_profile", "WHERE temp_media_c IS NOT NULL ORDER BY ALL LIMIT 1"
    )
    assert profile_of(star, *flat_row[:3]).collect() == [
        (
            *flat_row[:5],
            (flat_row[2], *flat_row[5:7]),
            flat_row[7],
            flat_row[8:11],
            flat_row[11],
        )
    ]


def test_known_keys_without_facts_return_null_measures(star):
    assert collect_sorted_rows(viability_of(star, "soja", "zz", 1950)) == [
        ("soja", "ZZ", 1950, *[None] * 5)
    ]
    month_row = application_window_of(star, BUSIEST_MUNICIPALITY_CODE, 1950, 7).first()
    assert (
        month_row.mes_referencia,
        month_row.acumulado_chuvas_mm,
        month_row.janela_perfeita_aplicacao,
    ) == ("1950-07", None, None)
    profile = profile_of(star, BUSIEST_MUNICIPALITY_CODE, "soja", 1950).first()
    assert (profile.resultado_safra, profile.resumo_climatico) == (
        (1950, None, None),
        None,
    )
    assert profile.risco_zarc_predominante is not None


def test_batch_with_only_unknown_keys_returns_status_per_request(star, frame):
    requests = [(None, "café", 2023), (BUSIEST_MUNICIPALITY_CODE, None, 2023)]
    profiles = build_requested_profiles(
        star, frame(requests, "codigo_pedido string, cultura_pedida string, ano int")
    )
    assert collect_sorted_rows(profiles, "status", "municipio") == [
        ("unknown_crop", None),
        ("unknown_municipality", None),
    ]


@pytest.mark.parametrize(
    ("listing", "filters", "table", "condition"),
    [
        (listings.production_page, {"ano": 2020}, tables.HARVESTS, "ano = 2020"),
        (listings.seed_fields_page, {}, tables.SEED_FIELDS, "true"),
        (
            listings.climate_risk_page,
            {"codigo_ibge": f" {BUSIEST_MUNICIPALITY_CODE}"},
            tables.RISKS,
            f"codigo_ibge = '{BUSIEST_MUNICIPALITY_CODE}'",
        ),
        (
            listings.weather_page,
            {
                "codigo_ibge": BUSIEST_MUNICIPALITY_CODE,
                "data_inicio": "",
                "data_fim": "2022-03-10",
            },
            tables.WEATHER,
            f"codigo_ibge = '{BUSIEST_MUNICIPALITY_CODE}' AND data <= '2022-03-10'",
        ),
    ],
)
def test_listing_totals_respect_filters(star, listing, filters, table, condition):
    page = listing(star, **filters, page=Page(2, 3))
    total = star.fact(table).filter(F.expr(condition)).count()
    assert collect_sorted_rows(page, page.columns[0], "total") == [
        (4, total),
        (5, total),
        (6, total),
    ]
