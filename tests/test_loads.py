"""Unit tests for each load's transformation rules, using small handwritten datasets."""

from __future__ import annotations

import datetime as dt
import math

import pytest

from celeiro.lakehouse import tables
from celeiro.lakehouse.star import StoredStar
from celeiro.plans import (
    cultivars,
    dimensions,
    harvests,
    inputs,
    markets,
    seeds,
    vegetation,
    weather,
    zoning,
)
from celeiro.plans.landed import LandedStar
from celeiro.plans.load import FactLoad, run_load
from celeiro.plans.site_history import site_status_history
from celeiro.sources import feeds
from celeiro.sources.feeds import Landing
from tests.support import write_landing_table, make_municipality, collect_sorted_rows

SORRISO = "5100001"
RIBEIRAO = "5100009"
NAMESAKE = "5100003"
DIRECTORY_ROWS = [
    make_municipality(SORRISO, "Sorriso"),
    make_municipality(RIBEIRAO, "Ribeirão"),
    make_municipality(NAMESAKE, "RIBEIRÃO "),
]


@pytest.fixture
def loaded(spark, tmp_path):
    """Return a helper that runs a load on raw rows and collects the given fact table columns."""

    def load_rows(load: FactLoad, rows: list[dict], *columns: str) -> list[tuple]:
        write_landing_table(tmp_path, feeds.DIRECTORY, DIRECTORY_ROWS)
        write_landing_table(tmp_path, load.feed, rows)
        return collect_sorted_rows(
            LandedStar(Landing(spark, str(tmp_path))).fact(load.table), *columns
        )

    return load_rows


def make_harvest_row(variable: str, value: str, **overrides) -> dict:
    row = {
        "d1c": SORRISO,
        "d1n": "Sorriso - MT",
        "d2n": variable,
        "d3n": "2022",
        "v": value,
        "cultura_raw": "soja",
    }
    return row | overrides


def make_weather_response(
    request_day: int, dates: list, precipitation: list | None, **overrides
) -> dict:
    requested_at = dt.datetime(2024, 2, request_day)
    daily = {"time": dates, "precipitation_sum": precipitation}
    return {
        "codigo_ibge": SORRISO,
        "consultado_em": requested_at,
        "daily": daily,
    } | overrides


def test_harvest_values_are_averaged_across_spellings(loaded):
    rows = [
        make_harvest_row("Área plantada ou destinada", "10"),
        make_harvest_row(
            "Área plantada", "20", d1c=SORRISO + ".0", d3n="2022.0", cultura_raw=" SOJA"
        ),
        make_harvest_row("Área colhida", "-"),
        make_harvest_row("Área colhida e Quantidade produzida", "-7"),
        make_harvest_row("área plantada", "999"),
        make_harvest_row("Área plantada", "999", d1n="NA"),
        make_harvest_row("Área plantada", "999", d1c="9999999"),
        make_harvest_row("Área plantada", "...", cultura_raw="trigo"),
    ]
    assert loaded(
        harvests.HARVESTS, rows, "cultura", "ano", *harvests.VARIABLES.values()
    ) == [("soja", 2022, 15.0, None, -7.0, None)]


def test_zoning_unpivot_preserves_raw_values_and_duplicates(loaded):
    row = {
        "nome_cultura": "Milho-Soja",
        "geocodigo": SORRISO,
        "dec1": "0",
        "dec2": "NA",
        "dec36": "20% ",
    }
    risks = loaded(
        zoning.RISKS,
        [row, row, row | {"geocodigo": None}],
        "cultura",
        "periodo_plantio",
        "risco_climatico",
    )
    assert risks == [("soja", "dec1", "0")] * 2 + [("soja", "dec36", "20% ")] * 2


def test_long_format_zoning_files_pass_through(spark, tmp_path):
    write_landing_table(tmp_path, feeds.DIRECTORY, DIRECTORY_ROWS)
    (tmp_path / "zarc_riscos").mkdir()
    content = f"cd_mun;periodo_plantio;risco_climatico\n{SORRISO};dec7;30"
    (tmp_path / "zarc_riscos" / "zarc_trigo.csv").write_text(content)
    assert collect_sorted_rows(zoning.etl_climate_risk(spark, str(tmp_path))) == [
        ("trigo", SORRISO, None, "dec7", "30")
    ]


def test_price_load_keeps_unmatched_municipalities_and_null_prices_but_drops_invalid_years(
    loaded,
):
    quote = {
        "feed": markets.MUNICIPAL_MONTHLY,
        "produto": "MILHO  ",
        "uf": " mt",
        "ano": "2024",
        "mes": "x",
    }
    rows = [
        quote | {"cod_ibge": SORRISO + "0 ", "valor_produto_kg": "1,50"},
        quote | {"cod_ibge": "1", "valor_produto_kg": "1.120,50"},
        quote | {"ano": "2O24"},
        quote | {"valor_produto_kg": "-1"},
        quote | {"feed": markets.MUNICIPAL_WEEKLY},
    ]
    assert loaded(
        markets.MONTHLY_PRICES,
        rows,
        "cod_municipio_ibge",
        "codigo_ibge",
        "uf",
        "mes",
        "valor_kg",
    ) == [
        ("1", None, "mt", 0, None),
        (SORRISO + "0", SORRISO, "mt", 0, 1.5),
    ]


def test_cultivar_deduplication_uses_first_valid_row_per_registration(loaded):
    rows = [
        {"nr_registro": "1", "cultivar": "--", "nome_comum": "Milho"},
        {
            "nr_registro": "1",
            "cultivar": "'BONANZA' / BONA",
            "nome_comum": "<i>Soja</i>",
            "mantenedor": "Embrapa X",
        },
        {"nr_registro": "2", "cultivar": "A", "nome_comum": "Arroz"},
        {"nr_registro": "2", "cultivar": "A", "nome_comum": "Soja"},
        {
            "nr_registro": "-",
            "cultivar": '"OURO"',
            "nome_comum": "Milho",
            "mantenedor": "Sementes X",
        },
        {"nr_registro": None, "cultivar": "B", "nome_comum": "Milho"},
    ]
    assert loaded(
        cultivars.CULTIVARS,
        rows,
        "nr_registro",
        "cultura",
        "cultivar",
        "nome_secundario",
        "setor",
    ) == [
        ("1", "soja", "BONANZA", "BONA", "Público"),
        (None, "milho", "OURO", None, "Privado"),
    ]


def test_municipality_name_lookup_is_accent_sensitive_and_uses_last_duplicate(loaded):
    field = {"especie": "Glycine max", "uf": "mt", "area": "100,5"}
    locations = [
        {"municipio": "\tribeirão"},
        {"municipio": "Ribeirao"},
        {"municipio": "Sorriso", "uf": "MT "},
    ]
    fields = loaded(
        seeds.SEED_FIELDS,
        [field | location for location in locations],
        "codigo_ibge",
        "area_ha",
    )
    assert fields == [(NAMESAKE, 100.5)]


def test_sites_with_unmatched_municipalities_are_retained(loaded):
    rows = [
        {
            "numero_registro_estabelecimento": "A ",
            "municipio": "Sorriso ",
            "unidade_da_federacao": "mt ",
        },
        {"numero_registro_estabelecimento": "A", "municipio": "Outra"},
        {
            "numero_registro_estabelecimento": "B",
            "municipio": "Outra",
            "unidade_da_federacao": "MT",
        },
    ]
    assert loaded(inputs.FERTILISER_SITES, rows, "municipio", "codigo_ibge") == [
        ("Outra", None),
        ("Sorriso", SORRISO),
    ]


def test_weather_deduplication_keeps_latest_record_per_day_including_nulls(loaded):
    rows = [
        make_weather_response(
            9,
            ["2024-01-01", "2024-01-02", "2024-01-02", "bad"],
            [math.nan, 1.0, 2.0, 3.0, 4.0],
        ),
        make_weather_response(
            1, ["2024-01-01", "2024-01-03", "2024-01-04"], [5.0, 6.0, 7.0]
        ),
        make_weather_response(1, ["04/01/2024"], None),
        make_weather_response(9, [], [], daily=None),
    ]
    readings = loaded(weather.WEATHER, rows, "data", "precipitacao_total_mm")
    assert [(date.day, rain) for date, rain in readings] == [
        (1, None),
        (2, 2.0),
        (3, 6.0),
        (4, None),
    ]


def test_late_arriving_responses_are_upserted_into_bulk_loaded_fact(
    spark, lake, tmp_path
):
    write_landing_table(tmp_path, feeds.DIRECTORY, DIRECTORY_ROWS)
    write_landing_table(
        tmp_path,
        feeds.WEATHER,
        [
            make_weather_response(
                5, ["2023-12-31", "2024-01-01", "2024-01-02"], [1.0, 1.0, 1.0]
            )
        ],
    )
    weather.etl_weather(spark, str(tmp_path), str(lake.root))
    write_landing_table(
        tmp_path / "late",
        feeds.WEATHER,
        [
            make_weather_response(4, ["2024-01-01"], [2.0]),
            make_weather_response(6, ["2024-01-02"], [None]),
        ],
    )
    star = StoredStar(lake)
    late_df = Landing(spark, str(tmp_path / "late")).read(feeds.WEATHER)
    assert weather.upsert_responses(star, late_df) == ["ano_mes=202401/balde=0"]
    assert [
        rain
        for _, rain in collect_sorted_rows(
            star.fact(tables.WEATHER), "data", "precipitacao_total_mm"
        )
    ] == [1.0, 1.0, None]


def test_vegetation_deduplication_keeps_first_valid_row_even_with_null_values(loaded):
    season = {"codigo_ibge": SORRISO, "ano": "2020"}
    rows = [season | {"ndvi_max_safra": ndvi} for ndvi in ("-9999", "x", "0.8")]
    assert loaded(vegetation.VEGETATION, rows, "ano", "ndvi_max_safra") == [
        (2020, None)
    ]


def test_reloading_one_feed_preserves_other_feeds(spark, lake, tmp_path):
    for batch_id, feed_names in enumerate(
        [(markets.HISTORY, markets.ESTIMATES), (markets.ESTIMATES,)]
    ):
        rows = [
            {"feed": name, "produto": "Soja", "producao_mil_t": str(batch_id)}
            for name in feed_names
        ]
        write_landing_table(tmp_path / str(batch_id), feeds.FORECASTS, rows)
        stored_df = run_load(
            spark, str(tmp_path / str(batch_id)), markets.FORECASTS, str(lake.root)
        )
    assert collect_sorted_rows(stored_df, "feed", "producao_mil_t") == [
        (markets.ESTIMATES, 1.0),
        (markets.HISTORY, 0.0),
    ]


def test_registry_is_fully_overwritten_unless_load_is_empty(spark, lake, tmp_path):
    for crop in ("Soja", "Milho", "Arroz"):
        write_landing_table(tmp_path / crop, feeds.PESTICIDES, [{"cultura": crop}])
        stored_df = inputs.etl_pesticides(spark, str(tmp_path / crop), str(lake.root))
    assert collect_sorted_rows(stored_df, "cultura", "cultura_raw") == [
        ("milho", "Milho")
    ]


def test_municipality_dimension_uses_state_fallback_and_tolerates_missing_feed(
    spark, lake, tmp_path
):
    state_fallback = {
        "regiao_imediata": {"regiao_intermediaria": {"uf": {"sigla": "go"}}}
    }
    entries = [
        make_municipality("1", "A", "") | state_fallback,
        {"id": "2", "nome": "B"},
        make_municipality("1", "Renamed"),
    ]
    write_landing_table(tmp_path / "full", feeds.DIRECTORY, entries)
    for folder in ("full", "absent", "full"):
        stored_df = dimensions.dim_municipality(
            spark, str(tmp_path / folder), str(lake.root)
        )
        assert collect_sorted_rows(stored_df) == [
            ("1", 1, "A", "GO"),
            ("2", 2, "B", "XX"),
        ]


def test_municipality_backfill_prefers_directory_then_harvests(spark, tmp_path):
    write_landing_table(tmp_path, feeds.DIRECTORY, DIRECTORY_ROWS[:1])
    harvest_rows = [
        {"d1c": SORRISO, "d1n": "x"},
        {"d1c": "Código"},
        {"d1c": "22", "d1n": "A - B - PI"},
    ]
    write_landing_table(tmp_path, feeds.HARVESTS, harvest_rows)
    write_landing_table(
        tmp_path,
        feeds.ZONING,
        [{"geocodigo": "22", "municipio": "x"}, {"geocodigo": "1300021.0", "uf": "am"}],
    )
    assert collect_sorted_rows(
        dimensions.dim_municipality_backfill(spark, str(tmp_path))
    ) == [
        ("1300021", 3, None, "am", "zarc"),
        ("22", 2, "A - B", "PI", "pam"),
        (SORRISO, 1, "Sorriso", "MT", "ibge"),
    ]


def test_site_history_is_built_incrementally_from_snapshots(spark, lake, tmp_path):
    def make_snapshot_row(month: int, site_id: str | None, status: str | None) -> dict:
        snapshot_date = dt.date(2024, month, 1)
        return {
            "baixado_em": snapshot_date,
            "numero_registro_estabelecimento": site_id,
            "status_do_registro": status,
        }

    initial_rows = [
        make_snapshot_row(1, "A", "Ativo"),
        make_snapshot_row(2, "A ", "ATIVO"),
        make_snapshot_row(2, "A", "later"),
        make_snapshot_row(3, "A", None),
    ]
    for batch_name, rows in [
        ("early", initial_rows),
        ("late", [make_snapshot_row(4, None, None), make_snapshot_row(5, "A", None)]),
        ("again", initial_rows),
    ]:
        write_landing_table(tmp_path / batch_name, feeds.FERTILISER_SITES, rows)
        history_df = site_status_history(
            spark, str(tmp_path / batch_name), str(lake.root)
        )
    versions = collect_sorted_rows(
        history_df, "valid_from", "valid_to", "status_registro", "ended_by"
    )
    assert [
        (start.month, end and end.month, *rest) for start, end, *rest in versions
    ] == [
        (1, 3, "ATIVO", "changed"),
        (3, 4, None, "removed"),
        (5, None, None, None),
    ]
