from __future__ import annotations

import json

import pytest

from celeiro.cli import main
from celeiro.lakehouse import tables
from celeiro.plans.tracking import CROP_LOADS
from celeiro.sources import feeds
from tests.support import write_landing_table


@pytest.fixture
def celeiro(spark, capsys):
    """Run a CLI command and return its exit code and stdout."""

    def run(*arguments: object) -> tuple[int, str]:
        exit_code = main(list(map(str, arguments)))
        return exit_code, capsys.readouterr().out

    return run


def test_ingest_and_check_exit_nonzero_on_failure(celeiro, tmp_path):
    write_landing_table(
        tmp_path, feeds.PESTICIDES, [{"cultura": "Soja"}, {"cultura": None}]
    )
    ingest_args = ("ingest", tmp_path, tmp_path / "lake", "--sources", "agrofit")
    exit_code, output = celeiro(*ingest_args)
    assert (exit_code, json.loads(output)["status"]) == (0, "SUCCESS")
    assert celeiro(*ingest_args, "--strict")[0] == 1
    assert celeiro("check", tmp_path / "lake")[0] == 1


def test_check_passes_for_complete_lakehouse(celeiro, sample_lake, tmp_path):
    assert (
        celeiro("check", sample_lake.root, "--manifest", tmp_path / "manifest.json")[0]
        == 0
    )
    assert json.loads((tmp_path / "manifest.json").read_text("utf-8"))["passed"]


def test_get_prints_page_as_json_lines(celeiro, sample_lake):
    exit_code, output = celeiro(
        "get",
        "production",
        sample_lake.root,
        "--ano",
        2020,
        "--page",
        2,
        "--page-size",
        2,
    )
    assert exit_code == 0
    assert [
        (row["id_producao"], row["ano"]) for row in map(json.loads, output.splitlines())
    ] == [(3, 2020), (4, 2020)]


def test_get_looks_up_single_key(celeiro, sample_lake):
    _, output = celeiro("get", "crop", sample_lake.root, "--cultura", "Milho")
    assert json.loads(output) == {"id_cultura": 2, "nome_padronizado": "milho"}


def test_invalid_requests_are_rejected_without_traceback(celeiro, sample_lake):
    root, expected = sample_lake.root, (2, "")
    assert celeiro("get", "dossier", root, "--cultura", "café") == expected
    assert celeiro("get", "weather", root, "--data-inicio", "01/01/2024") == expected
    assert (
        celeiro(
            "get",
            "application-window",
            root,
            "--codigo-ibge",
            5100000,
            "--ano",
            2023,
            "--mes",
            13,
        )
        == expected
    )
    assert celeiro("sql", root, "SELECT nothing FROM dim_cultura") == expected


def test_sql_binds_parameters(celeiro, sample_lake):
    _, output = celeiro(
        "sql", sample_lake.root, "SELECT * FROM dim_cultura WHERE id_cultura = ?", 2
    )
    assert "milho" in output and "soja" not in output


def test_run_writes_full_job_result(celeiro, spark, sample_lake, tmp_path):
    assert (
        celeiro("run", "input_dossier", sample_lake.root, "--output", tmp_path / "out")[
            0
        ]
        == 0
    )
    assert spark.read.parquet(str(tmp_path / "out")).count() == 5


def test_update_and_stream_write_under_lakehouse_root(
    celeiro, spark, tiny_landing, tmp_path
):
    spark.read.parquet(f"{tiny_landing}/conab_precos.parquet").write.parquet(
        str(tmp_path / "inbox")
    )
    assert celeiro("update", "dim_crop", tiny_landing, tmp_path / "lake")[0] == 0
    assert (
        celeiro("stream", "feed-health", tmp_path / "inbox", tmp_path / "lake")[0] == 0
    )
    assert {"dim_cultura", "auditoria_precos"} <= {
        folder.name for folder in (tmp_path / "lake").iterdir()
    }


def test_track_compact_and_integrity_end_to_end(celeiro, lake, frame, tmp_path):
    for load in CROP_LOADS:
        write_landing_table(
            tmp_path,
            load.feed,
            [{"cultura": "Soja"}, {"cultura": "Arroz"}]
            * (load.feed is feeds.PESTICIDES),
        )
    assert (
        celeiro("ingest", tmp_path, lake.root, "--sources", "agrofit", "--reconcile")[0]
        == 0
    )
    assert "arroz" in celeiro("track", tmp_path, lake.root, "arroz")[1]
    assert celeiro("compact", lake.root, "fato_agrofit")[0] == 0
    assert (
        len(list(lake.folder(tables.PESTICIDES).data_files())),
        lake.read(tables.PESTICIDES).count(),
    ) == (1, 2)
    assert celeiro("integrity", lake.root)[0] == 0
    lake.append(
        tables.VEGETATION, frame([(9, 2020, None, None, "ndvi")], tables.VEGETATION.ddl)
    )
    assert celeiro("integrity", lake.root)[0] == 1
