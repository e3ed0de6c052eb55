"""Test analytics edge cases that the sample data may not cover, and the error bounds of approximate aggregations."""

from __future__ import annotations

import bisect
import datetime as dt
import math

from celeiro.analytics import (
    climate,
    geography,
    harvests,
    prices,
    protection,
    seeds,
    suppliers,
    zoning,
)
from celeiro.sources import feeds
from tests.support import (
    assert_same_rows,
    write_landing_table,
    make_municipality,
    query_duckdb,
    collect_sorted_rows,
)

RISKS_SCHEMA = "cultura string, codigo_ibge string, tipo_solo string, periodo_plantio string, risco_climatico string"
DAILY_WEATHER_SCHEMA = """codigo_ibge string, data date, precipitacao_total_mm double,
    temp_min_c double, temp_max_c double, temp_media_c double"""
HARVESTS_SCHEMA = """cultura string, codigo_ibge string, uf_municipio string, ano int,
    area_plantada_ha double, qtde_produzida_ton double"""
PESTICIDES_SCHEMA = "cultura string, nr_registro string, ingrediente_ativo string, situacao string, praga_comum string"


def make_daily_weather_rows(
    code: str, start_date: dt.date, daily_rain_mm: list, frosts: int = 0
) -> list[tuple]:
    return [
        (code, start_date + dt.timedelta(n), rain_mm, 2 if n < frosts else 9, n, 20)
        for n, rain_mm in enumerate(daily_rain_mm)
    ]


def test_planting_windows_wrap_around_year_boundary(frame):
    low_risk_periods = {
        "wrap": [35, 36, 1, 2, 10],
        "all": range(1, 37),
        "nearly": [p for p in range(1, 37) if p != 20],
        None: [1],
    }
    risk_rows = [
        ("soja", "1", soil, f"dec{period}", "20%")
        for soil in low_risk_periods
        for period in low_risk_periods[soil]
    ]
    risk_rows += [
        ("soja", "1", "wrap", period, risk)
        for period, risk in [("dec3", "0"), ("dec34", "30"), ("dec1", "40")]
    ]
    assert [
        row[2:]
        for row in collect_sorted_rows(
            zoning.find_planting_windows(frame(risk_rows, RISKS_SCHEMA))
        )
    ] == [
        ("all", 1, 36, 36),
        ("nearly", 21, 19, 35),
        ("wrap", 10, 10, 1),
        ("wrap", 35, 2, 4),
    ]


def test_dry_spell_ends_at_date_gap_or_null_but_spans_year_boundary(frame):
    weather_rows = make_daily_weather_rows(
        "1", dt.date(2023, 12, 30), [0, 0.9, 0, None, 0, 0, 1, 0, 0]
    ) + make_daily_weather_rows("1", dt.date(2024, 1, 9), [0])
    dry_spells_df = climate.find_dry_spells(
        frame(weather_rows, DAILY_WEATHER_SCHEMA), min_days=3
    )
    assert collect_sorted_rows(dry_spells_df) == [
        ("1", dt.date(2023, 12, 30), dt.date(2024, 1, 1), 3, 2.0)
    ]


def test_incomplete_ten_day_periods_are_excluded(frame):
    weather_rows = (
        make_daily_weather_rows("1", dt.date(2022, 2, 21), [0.1] * 7 + [9.3], frosts=1)
        + make_daily_weather_rows("1", dt.date(2023, 2, 21), [1] * 8)
        + make_daily_weather_rows("1", dt.date(2024, 2, 21), [1] * 8)
    )
    assert collect_sorted_rows(
        climate.summarise_periods(frame(weather_rows, DAILY_WEATHER_SCHEMA))
    ) == [("1", 6, 2, 9.0, 8.0, 0.5, 0.5)]


def test_yield_losses_and_weather_flags_at_thresholds(frame):
    yields_by_code = dict.fromkeys(["dry", "cold", "lone"], [3, 3, 3, 2]) | {
        "edge": [3, 3, 3, 2.4],
        "short": [3, 3, 1],
    }
    harvest_rows = [
        ("soja", code, "MT", 2024 - years_ago, 1, x)
        for code in yields_by_code
        for years_ago, x in enumerate(reversed(yields_by_code[code]))
    ]
    prior_year_start = dt.date(2023, 1, 1)
    loss_year_start = dt.date(2024, 1, 1)
    weather_rows = [
        *make_daily_weather_rows("dry", prior_year_start, [3] * 330, frosts=1),
        *make_daily_weather_rows("dry", loss_year_start, [2.3] * 330, frosts=3),
        *make_daily_weather_rows("cold", prior_year_start, [3] * 330, frosts=1),
        *make_daily_weather_rows("cold", loss_year_start, [2.4] * 330, frosts=4),
        *make_daily_weather_rows("lone", prior_year_start, [3] * 329),
        *make_daily_weather_rows("lone", loss_year_start, [0] * 330, frosts=9),
    ]
    losses_df = harvests.find_yield_losses(
        frame(harvest_rows, HARVESTS_SCHEMA),
        climate.yearly_weather(frame(weather_rows, DAILY_WEATHER_SCHEMA)),
    )
    assert collect_sorted_rows(
        losses_df, "codigo_ibge", "lost_ton", "drought", "frost"
    ) == [
        ("cold", 1.0, False, True),
        ("dry", 1.0, True, False),
        ("lone", 1.0, None, None),
    ]


def test_correlation_is_null_for_constant_yield(frame):
    rows = [("soja", "1", "MT", n, n / 10, n * 3 / 10) for n in range(1, 6)]
    rows += [("milho", "1", "MT", n, 1, n) for n in range(1, 6)]
    vegetation_df = frame(
        [("1", n, n / 10) for n in range(1, 6)],
        "codigo_ibge string, ano int, ndvi_mean_safra double",
    )
    assert_same_rows(
        collect_sorted_rows(
            harvests.correlate_vegetation(frame(rows, HARVESTS_SCHEMA), vegetation_df)
        ),
        [("milho", "MT", 5, 1.0, 10.0), ("soja", "MT", 5, None, None)],
    )


def test_coordinates_use_first_valid_request_with_csv_fallback(spark, tmp_path):
    write_landing_table(
        tmp_path, feeds.DIRECTORY, [make_municipality(code, code) for code in "123"]
    )
    request = {
        "codigo_ibge": "1",
        "longitude": -50.0,
        "consultado_em": dt.datetime(2024, 1, 1),
    }
    write_landing_table(
        tmp_path,
        feeds.WEATHER,
        [
            request | {"latitude": latitude}
            for latitude in (math.nan, 91.0, -90.0, -10.0)
        ],
    )
    (tmp_path / "coordenadas").mkdir()
    (tmp_path / "coordenadas" / "list.csv").write_text(
        "codigo_ibge,latitude,longitude\n1,1,1\n2,2,2\n2,3,3\n4,4,4"
    )
    coordinates_df = geography.attach_coordinates(spark, str(tmp_path))
    assert collect_sorted_rows(coordinates_df, "codigo_ibge", "latitude") == [
        ("1", -90.0),
        ("2", 2.0),
    ]


def test_primary_cultivar_name_takes_precedence_over_alias(frame):
    cultivars_df = frame(
        [
            ("soja", "1", "X", "Outra", "Ação 1"),
            ("soja", None, "Y", "ACAO1", None),
            ("soja", "3", "Z", "Açã o1", None),
        ],
        "cultura string, nr_registro string, mantenedor string, cultivar string, nome_secundario string",
    )
    seed_fields_df = frame(
        [("soja", "2023 ", "acao 1", 3), ("soja", "2023", None, 1)],
        "cultura string, safra string, cultivar_raw string, area_ha double",
    )
    shares_df = seeds.compute_seed_area_shares(seed_fields_df, cultivars_df)
    assert collect_sorted_rows(shares_df, "mantenedor", "share") == [
        (seeds.UNKNOWN_MAINTAINER, 0.25),
        ("Z", 0.75),
    ]


def test_suppliers_are_grouped_transitively_by_cnpj_root_and_name(frame):
    # The tax IDs (CNPJ) are synthetic.
    site_rows = [
        ("d", "11.111.111/0001-00", "Adubos São João"),
        ("c", "22222222000100", " ADUBOS SAO JOAO"),
        ("b", "22.222.222/0002-00", "Outra"),
        ("a", "***.222.222/0002-**", "outra"),
        ("e", None, None),
        ("f", "1111111100010", None),
        (None, "11111111000100", "Ignorada"),
    ]
    schema = "nr_registro_estabelecimento string, cnpj string, razao_social string"
    groups_df = suppliers.group_suppliers(frame(site_rows, schema))
    assert collect_sorted_rows(groups_df) == [
        *((site, "a", 4, 2) for site in "abcd"),
        ("e", "e", 1, 0),
        ("f", "f", 1, 0),
    ]


def test_treatment_options_count_products_without_listed_ingredients(frame):
    rows = [
        ("soja", "1", None, "Registrado", "Ácaro"),
        ("soja", "2", " + ", " REGISTRADO", "acaro "),
    ]
    assert collect_sorted_rows(
        protection.count_treatment_options(frame(rows, PESTICIDES_SCHEMA))
    ) == [("soja", "acaro", 2, 0, None, 0)]


def test_trait_markers_match_cultivars_to_ingredients_registered_for_their_crop(frame):
    names = [
        ("soja", "BRS 245RR", None),
        ("soja", "M 1", "m1 i2x"),
        ("soja", "TERRA", None),
        ("milho", "P 3 RR", None),
    ]
    cultivars_df = frame(
        [(*name, str(n), "REGISTRADA") for n, name in enumerate(names)],
        "cultura string, cultivar string, nome_secundario string, nr_registro string, situacao string",
    )
    pesticide_rows = [
        ("soja", "1", "Glifosato-sal de potássio", "Registrado", "Buva"),
        ("soja", "1", "Glifosato-sal de potássio", "Registrado", "Caruru"),
        ("soja", "2", "dicamba + glifosato-sal de potássio", "Registrado", None),
        ("milho", "3", "glifosato", "Cancelado", "Buva"),
    ]
    matches_df = protection.match_traits(
        cultivars_df, frame(pesticide_rows, PESTICIDES_SCHEMA)
    )
    assert collect_sorted_rows(
        matches_df, "cultivar", "mark", "ingredient", "n_products", "n_unmixed"
    ) == [
        ("BRS 245RR", "RR", "glifosato-sal de potassio", 2, 1),
        ("M 1", "I2X", "dicamba", 1, 0),
        ("M 1", "I2X", "glifosato-sal de potassio", 2, 1),
    ]


def test_approx_price_quantiles_have_rank_error_within_one_percent(
    spark, sql, large_landing
):
    quotes_by_key = {
        tuple(key): values
        for *key, values in collect_sorted_rows(
            query_duckdb(sql["sorted_quotes"], large_landing)
        )
    }
    quantile_rows = prices.approx_price_quantiles(spark, large_landing).collect()
    assert {row[:3]: row.n_quotes for row in quantile_rows} == {
        key: len(values) for key, values in quotes_by_key.items()
    }
    for row in quantile_rows:
        values, tolerance = quotes_by_key[row[:3]], 0.01 * row.n_quotes + 1
        for name, quantile in prices.QUANTILES.items():
            min_rank = bisect.bisect_left(values, row[name]) + 1
            max_rank = bisect.bisect_right(values, row[name])
            assert min_rank <= max_rank
            assert (
                min_rank - tolerance <= quantile * row.n_quotes <= max_rank + tolerance
            )


def test_approx_zoning_coverage_is_within_five_percent(spark, sql, hostile_landing):
    exact = collect_sorted_rows(
        query_duckdb(sql["exact_zoning_coverage"], hostile_landing)
    )
    estimated = collect_sorted_rows(
        zoning.approx_zoning_coverage(spark, hostile_landing)
    )
    assert [row[:3] for row in estimated] == [row[:3] for row in exact]
    assert all(
        abs(estimated_row[3] - exact_row[3]) <= max(2, 0.05 * exact_row[3])
        for estimated_row, exact_row in zip(estimated, exact)
    )


def test_zoning_coverage_ignores_duplicates_at_high_cardinality(spark):
    risks_df = spark.range(60_000).selectExpr(
        "'soja' AS cultura",
        "string(id) AS codigo_ibge",
        "'dec1' AS periodo_plantio",
        "'20' AS risco_climatico",
    )
    estimates, estimates_with_duplicates = (
        collect_sorted_rows(zoning.estimate_coverage(df), "n_municipios")
        for df in (risks_df, risks_df.union(risks_df))
    )
    assert estimates == estimates_with_duplicates
    assert all(abs(estimate - 60_000) < 3_000 for (estimate,) in estimates)
