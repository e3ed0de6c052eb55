"""Tests for raw file previews (using synthetic data) and control totals of stored fact tables."""

from __future__ import annotations

import datetime as dt
import json

import pytest

from celeiro.filesystem import StoragePath
from celeiro.lakehouse.catalog import Catalog
from celeiro.lakehouse.star import StoredStar
from celeiro.quality import control_totals, previews
from celeiro.reports.examples import production_by_state
from celeiro.sources.csv_feeds import REGISTRY_DIALECT
from tests.support import assert_matches_sql, query_duckdb, collect_sorted_rows


@pytest.fixture
def delivery(spark, tmp_path):
    def write_raw_file(name: str, content: str) -> StoragePath:
        folder = StoragePath(spark, str(tmp_path)) / "entrega"
        (folder / name).write_text(content)
        return folder

    return write_raw_file


def test_cell_preview_trims_values_and_converts_null_tokens(delivery):
    cells_df = previews.preview_cells(
        delivery("a.csv", 'linha,a,b\n7,"x, y ",--\n'), REGISTRY_DIALECT
    )
    assert collect_sorted_rows(cells_df) == [
        ("entrega", 7, "a", "x, y"),
        ("entrega", 7, "b", None),
    ]


def test_zoning_preview(delivery):
    folder = delivery("zarc_trigo.csv", "linha;CD MUN;Dec1;Dec2;Dec3\n1;51;0;NA;20\n")
    assert collect_sorted_rows(previews.preview_zoning(folder)) == [
        (1, "trigo", "51", None, 2)
    ]


def test_seed_field_preview(delivery):
    folder = delivery("a.csv", "NR_AREA;DS_ESPECIE;Lote\n1,5;Arroz;7\n")
    assert collect_sorted_rows(
        previews.preview_seed_fields(folder), "especie", "area_ha", "lote"
    ) == [("Arroz", 1.5, "7")]


def test_harvest_preview(delivery):
    folder = delivery(
        "soja/a.json",
        json.dumps([{"D1C": "Município (Código)"}, {"D1C": "51 ", "V": "..."}]),
    )
    assert collect_sorted_rows(previews.preview_harvests(folder)) == [
        ("soja", "51 ", None, None, None, None)
    ]


def test_weather_preview(delivery):
    response = {
        "linha": 3,
        "codigo_ibge": "x",
        "daily": {"time": ["", "2024-01-02"], "precipitation_sum": [0.5]},
    }
    assert collect_sorted_rows(
        previews.preview_weather(delivery("a.json", json.dumps(response)))
    ) == [
        (3, 1, "x", None, 0.5, None),
        (3, 2, "x", dt.date(2024, 1, 2), None, None),
    ]


def test_control_totals_match_load_counts(sample_lake, sample_landing, sql):
    star = StoredStar(sample_lake)
    expected_counts = collect_sorted_rows(
        query_duckdb(sql["fact_loads"], sample_landing), "table_name", "stored_rows"
    )
    assert (
        collect_sorted_rows(
            control_totals.count_fact_rows(star).groupBy("table_name").sum("n_rows")
        )
        == expected_counts
    )
    counts_by_crop_sql = "SELECT cultura, count(*) AS n_rows, count(DISTINCT nr_registro) AS n_products FROM ({}) GROUP BY 1"
    assert_matches_sql(
        control_totals.count_pesticides(star),
        counts_by_crop_sql.format(sql["etl_pesticides"]),
        sample_landing,
    )


def test_ad_hoc_query_matches_rollup(sample_lake, sample_landing, sql):
    expected_sql = f"""
        SELECT cultura, uf, ano, n_municipios, qtde_produzida_ton FROM ({sql["production_rollup"]})
        WHERE nivel = 'cultura_uf' AND cultura = 'trigo' AND ano >= 2022"""
    result_df = production_by_state(
        Catalog(sample_lake), ["trigo", "soja' OR '1'='1"], 2022
    )
    assert_matches_sql(result_df, expected_sql, sample_landing)
