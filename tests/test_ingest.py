from __future__ import annotations

import json
from pathlib import Path

import pytest

from celeiro.errors import UnknownKeyError
from celeiro.lakehouse import tables
from celeiro.lakehouse.star import StoredStar
from celeiro.lakehouse.store import write_table
from celeiro.plans import load
from celeiro.plans.dimensions import dim_crop, dim_municipality_backfill
from celeiro.plans.ingest import ingest
from celeiro.plans.landed import LandedStar
from celeiro.plans.run_report import ingest_audit, read_metrics
from celeiro.plans.tracking import CROP_LOADS, track_crops
from celeiro.reports.dossier import input_dossier
from celeiro.reports.viability import viability_of
from celeiro.sources import feeds
from celeiro.sources.feeds import Landing
from tests.support import (
    assert_same_rows,
    write_landing_table,
    make_municipality,
    query_duckdb,
    collect_sorted_rows,
)

SEED_FIELD_ROW = {"especie": "Soja", "municipio": "Sorriso", "uf": "MT", "area": "1"}


def test_unknown_source_is_rejected_before_any_write(spark, lake, tiny_landing):
    with pytest.raises(ValueError, match="inmet"):
        ingest(Landing(spark, tiny_landing), lake, ["sidra", "inmet"])
    assert not lake.root.exists()


def test_ingest_is_idempotent(spark, lake, tiny_landing):
    def ingest_and_collect() -> list:
        assert ingest(Landing(spark, tiny_landing), lake).status == "SUCCESS"
        return [
            collect_sorted_rows(lake.read(table))
            for table in tables.DIMENSIONS + tables.FACTS
        ]

    first_run_rows = ingest_and_collect()
    assert all(first_run_rows)
    assert ingest_and_collect() == first_run_rows
    assert collect_sorted_rows(read_metrics(lake).groupBy("stage").count()) == [
        ("extract", 24),
        ("store", 24),
        ("validate", 24),
    ]


def test_source_failure_is_recorded_and_does_not_block_other_sources(
    spark, lake, tmp_path
):
    write_landing_table(
        tmp_path, feeds.PESTICIDES, [{"cultura": "Soja"}, {"cultura": None}]
    )
    write_landing_table(tmp_path, feeds.VEGETATION, [])
    report = ingest(
        Landing(spark, str(tmp_path)), lake, ["zarc", "agrofit", "ndvi"], concurrency=1
    )
    assert collect_sorted_rows(report.by_source(spark)) == [
        ("agrofit", "success", 1, 1, False, "PARTIAL_FAILURE"),
        ("ndvi", "success", 0, 0, True, "PARTIAL_FAILURE"),
        ("zarc", "failure", 0, 0, False, "PARTIAL_FAILURE"),
    ]
    status = json.loads(
        Path(str(lake.run_log), "status", f"{report.run_id}.json").read_text("utf-8")
    )
    assert "zarc_riscos" in status["errors"]["zarc"]
    missing_directory_warning, empty_load_warning = status["warnings"]
    assert "ibge_municipios" in missing_directory_warning
    assert empty_load_warning == "fato_ndvi_satelite: the load has no rows"
    assert collect_sorted_rows(
        read_metrics(lake).filter("error IS NOT NULL"), "source", "status"
    ) == [("zarc", "failure")]
    assert collect_sorted_rows(
        ingest_audit(spark, str(lake.root)), "run_id", "status"
    ) == [(report.run_id, "PARTIAL_FAILURE")]


def test_invalid_row_in_strict_mode_blocks_all_writes_for_its_source(
    spark, lake, tmp_path
):
    batches = {
        "good": ([SEED_FIELD_ROW], []),
        "bad": (
            [SEED_FIELD_ROW, SEED_FIELD_ROW],
            [{"especie": "Arroz", "areatotal": "-1"}],
        ),
    }
    statuses = []
    for name, (seed_fields, seed_reserves) in batches.items():
        write_landing_table(
            tmp_path / name, feeds.DIRECTORY, [make_municipality("5100001", "Sorriso")]
        )
        write_landing_table(tmp_path / name, feeds.SEED_FIELDS, seed_fields)
        write_landing_table(tmp_path / name, feeds.SEED_RESERVES, seed_reserves)
        statuses.append(
            ingest(
                Landing(spark, str(tmp_path / name)), lake, ["sigef"], strict=True
            ).status
        )
    assert statuses == ["SUCCESS", "FAILURE"]
    assert lake.read(tables.SEED_FIELDS).count() == 1
    assert collect_sorted_rows(ingest_audit(spark, str(lake.root)).drop("run_id")) == [
        ("FAILURE", ["sigef"], 3, 1, 0, 0),
        ("SUCCESS", [], 1, 0, 1, 1),
    ]


def test_adding_crops_preserves_existing_surrogate_keys(spark, lake, tmp_path):
    write_landing_table(
        tmp_path, feeds.PESTICIDES, [{"cultura": "Soja"}, {"cultura": "Arroz irrigado"}]
    )
    for crops in (["Soja", "Milho"], ["Arroz", "SOJA"]):
        ingest(Landing(spark, str(tmp_path)), lake, ["agrofit"], crops=crops)
    assert collect_sorted_rows(lake.read(tables.CROPS)) == [
        (1, "soja"),
        (2, "milho"),
        (3, "arroz"),
    ]
    assert collect_sorted_rows(StoredStar(lake).fact(tables.PESTICIDES), "cultura") == [
        ("arroz",),
        ("soja",),
    ]


def test_rerun_recovers_from_interrupted_write(
    spark, lake, tiny_landing, sql, monkeypatch
):
    def write_one_crop_then_interrupt(table, df):
        write_table(table, df, lake.folder(table) / ".spark-staging-killed", "error")
        lake.replace_partitions(table, df.filter("id_cultura = 1"))
        raise KeyboardInterrupt

    with monkeypatch.context() as patch, pytest.raises(KeyboardInterrupt):
        patch.setattr(lake, "replace", write_one_crop_then_interrupt)
        ingest(Landing(spark, tiny_landing), lake, ["zarc"], concurrency=1)
    assert collect_sorted_rows(
        lake.read(tables.RISKS).select("id_cultura").distinct()
    ) == [(1,)]
    municipalities_before = collect_sorted_rows(lake.read(tables.MUNICIPALITIES))

    ingest(Landing(spark, tiny_landing), lake, ["zarc"])
    expected = query_duckdb(sql["etl_climate_risk"], tiny_landing)
    assert collect_sorted_rows(
        StoredStar(lake).fact(tables.RISKS), *expected.column_names
    ) == collect_sorted_rows(expected)
    assert (
        collect_sorted_rows(lake.read(tables.MUNICIPALITIES)) == municipalities_before
    )


def test_extending_dimensions_does_not_affect_later_loads_or_reports(
    spark, lake, sample_landing
):
    def ingest_name_matched_facts() -> list:
        ingest(Landing(spark, sample_landing), lake, ["sigef", "fertilizantes"])
        fact_tables = (
            tables.SEED_FIELDS,
            tables.SEED_RESERVES,
            tables.FERTILISER_SITES,
        )
        return [collect_sorted_rows(lake.read(table)) for table in fact_tables]

    first_run_rows = ingest_name_matched_facts()
    root = str(lake.root)
    assert (
        not dim_municipality_backfill(spark, sample_landing, root)
        .filter("length(codigo_ibge) < 7")
        .isEmpty()
    )
    assert dim_crop(spark, sample_landing, root).count() > 5
    assert ingest_name_matched_facts() == first_run_rows
    assert input_dossier(spark, root).count() == 5
    with pytest.raises(UnknownKeyError):
        viability_of(StoredStar(lake), "arroz", "MT", 2023)


def test_track_crops_backfills_history_without_rewriting_existing_files(
    spark, lake, tiny_landing
):
    def list_stored_files() -> set:
        return {
            (table, file)
            for table in tables.DIMENSIONS + tables.FACTS
            for file in lake.folder(table).data_files()
        }

    landing = Landing(spark, tiny_landing)
    ingest(landing, lake)
    files_before = list_stored_files()
    counts_df = track_crops(landing, lake, ["Aveia", "arroz"])
    backfilled_df = counts_df.filter("rows_after > rows_before")
    assert collect_sorted_rows(
        backfilled_df.select("cultura", "id_cultura", "rows_before").distinct()
    ) == [
        ("arroz", 7, 0),
        ("aveia", 6, 0),
    ]
    files_after = list_stored_files()
    stored_star = StoredStar(lake)
    assert files_before < files_after and counts_df.count() == 9 * 7
    expected_star = LandedStar(landing, stored_star.tracked_crops)
    for table in (crop_load.table for crop_load in CROP_LOADS):
        assert_same_rows(
            collect_sorted_rows(stored_star.fact(table)),
            collect_sorted_rows(expected_star.fact(table)),
        )
    track_crops(landing, lake, ["arroz"])
    assert list_stored_files() == files_after


def test_reconciliation_covers_all_raw_rows_and_warns_on_count_mismatch(
    spark, lake, tmp_path, monkeypatch
):
    write_landing_table(
        tmp_path, feeds.DIRECTORY, [make_municipality("5100001", "Sorriso")]
    )
    # The last line of the CSV file intentionally has an extra field.
    zoning_lines = [
        "nome_cultura;geocodigo;dec1;dec2",
        "Soja;5100001;20;30",
        ";5100001;20",
        "Arroz;1",
        "Arroz;1;20",
    ]
    (tmp_path / "zarc_riscos").mkdir()
    (tmp_path / "zarc_riscos" / "all.csv").write_text(
        "\n".join([*zoning_lines, "Soja;1;20", "Soja;5100001;20;20;20"])
    )
    write_landing_table(
        tmp_path,
        feeds.VEGETATION,
        [{"codigo_ibge": "5100001", "ano": year} for year in ("2020", "2020", "2021")],
    )

    def run_ingest():
        return ingest(
            Landing(spark, str(tmp_path)), lake, ["zarc", "ndvi"], reconcile=True
        )

    report = run_ingest()
    assert collect_sorted_rows(report.reconciliation(spark)) == [
        ("fato_ndvi_satelite", 3, 0, 0, 0, 0, 1, 2, 2),
        ("fato_risco_zarc", 6, 1, 2, 1, 1, 0, 1, 2),
    ]
    status = json.loads(
        Path(str(lake.run_log), "status", f"{report.run_id}.json").read_text("utf-8")
    )
    assert status["warnings"] == ["fato_risco_zarc: 1 record(s) could not be read"]
    assert status["sources"][1]["accounts"][0]["superseded_rows"] == 1

    original_replace = lake.replace
    monkeypatch.setattr(
        lake, "replace", lambda table, df: original_replace(table, df.limit(1))
    )
    assert run_ingest().outcomes[1].warnings == [
        "fato_ndvi_satelite: the row counts do not add up"
    ]


def test_quarantine_query_is_skipped_when_all_rows_are_valid(
    spark, lake, tmp_path, monkeypatch
):
    write_landing_table(
        tmp_path, feeds.DIRECTORY, [make_municipality("5100001", "Sorriso")]
    )
    write_landing_table(
        tmp_path,
        feeds.ZONING,
        [{"nome_cultura": "Soja", "geocodigo": "5100001", "dec1": "20"}],
    )
    monkeypatch.delattr(load.FactLoad, "bad_rows")
    assert ingest(Landing(spark, str(tmp_path)), lake, ["zarc"]).status == "SUCCESS"
