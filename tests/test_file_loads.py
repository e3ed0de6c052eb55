"""Tests for loading raw source files. All file contents, including the malformed ones, are synthetic."""

from __future__ import annotations

import csv
import json
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from celeiro.analytics.zoning import planting_windows
from celeiro.errors import ContractError, MissingColumnsError
from celeiro.filesystem import StoragePath
from celeiro.lakehouse import tables
from celeiro.lakehouse.star import StoredStar
from celeiro.lakehouse.store import Lakehouse
from celeiro.plans.ingest import ingest
from celeiro.plans.landed import LOADS, LandedStar
from celeiro.quality.verdicts import enforce_contract
from celeiro.sources import csv_feeds, feeds
from celeiro.sources.delimited import read_delimited
from celeiro.sources.feeds import Feed, Landing
from tests.support import (
    assert_same_rows,
    write_landing_table,
    make_municipality,
    collect_sorted_rows,
)

# For each feed: a text column to inject line breaks into, and a required column to drop from one file.
TEST_COLUMNS_BY_FEED = {
    feeds.HARVESTS: ("d1n", "v"),
    feeds.ZONING: ("municipio", "geocodigo"),
    feeds.FORECASTS: ("dsc_safra_previsao", "producao_mil_t"),
    feeds.PRICES: ("data_inicial_final_semana", "valor_produto_kg"),
    feeds.PESTICIDES: ("praga_nome_comum", "marca_comercial"),
    feeds.CULTIVARS: ("mantenedor", "cultivar"),
    feeds.FERTILISER_SITES: ("razao_social", "municipio"),
    feeds.SEED_FIELDS: ("cultivar", "area"),
    feeds.SEED_RESERVES: ("cultivar", "areatotal"),
    feeds.WEATHER: ("codigo_ibge", "daily"),
    feeds.VEGETATION: ("codigo_ibge", "ndvi_mean_safra"),
}
LATIN1_FEEDS = (feeds.FORECASTS, feeds.PRICES, feeds.FERTILISER_SITES)
COMMA_FEEDS = (feeds.HARVESTS, feeds.CULTIVARS, feeds.VEGETATION)


def write_feed_csv(folder: Path, feed: Feed, name: str, rows: list[dict]) -> None:
    (folder / feed.name).mkdir(parents=True, exist_ok=True)
    if feed is feeds.WEATHER:
        write_file(
            folder / feed.name,
            f"{name}.json",
            "\n".join(json.dumps(row, indent=1, default=str) for row in rows),
        )
        return
    encoding = "latin-1" if feed in LATIN1_FEEDS else "utf-8"
    with open(
        folder / feed.name / f"{name}.csv", "w", encoding=encoding, newline=""
    ) as file:
        writer = csv.DictWriter(
            file, list(rows[0]), delimiter="," if feed in COMMA_FEEDS else ";"
        )
        writer.writeheader()
        writer.writerows(rows)


def write_file(folder: Path, name: str, content: str) -> None:
    (folder / name).parent.mkdir(parents=True, exist_ok=True)
    (folder / name).write_bytes(content.encode())


@pytest.fixture(scope="module")
def delivered(spark, tiny_landing, tmp_path_factory) -> tuple[Path, Lakehouse]:
    """Write the tiny feeds with embedded line breaks as Parquet ``tables`` and raw ``files``, then ingest the files."""
    folder = tmp_path_factory.mktemp("delivered")
    for subfolder in ("tables", "files"):
        write_landing_table(
            folder / subfolder,
            feeds.DIRECTORY,
            pq.read_table(f"{tiny_landing}/ibge_municipios.parquet").to_pylist(),
        )
    for feed, (text_column, _) in TEST_COLUMNS_BY_FEED.items():
        rows = pq.read_table(f"{tiny_landing}/{feed.name}.parquet").to_pylist()
        for index, row in enumerate(rows):
            row[text_column] = row[text_column] and row[text_column].replace(
                " ", "\r\n" if index % 2 else "\n"
            )
        write_landing_table(folder / "tables", feed, rows)
        write_feed_csv(folder / "files", feed, "sound", rows)
    lake = Lakehouse(spark, str(folder / "lake"))
    assert ingest(Landing(spark, str(folder / "files")), lake).status == "SUCCESS"
    return folder, lake


@pytest.mark.parametrize("table", tables.FACTS, ids=lambda table: table.name)
def test_multiline_files_load_same_rows_as_parquet_tables(spark, delivered, table):
    folder, lake = delivered
    expected = collect_sorted_rows(
        LandedStar(Landing(spark, str(folder / "tables"))).fact(table)
    )
    assert expected
    assert_same_rows(collect_sorted_rows(StoredStar(lake).fact(table)), expected)


def test_one_file_missing_required_column_fails_load_and_contract(
    spark, delivered, tmp_path
):
    folder, lake = delivered
    for feed, (_, required_column) in TEST_COLUMNS_BY_FEED.items():
        rows = (
            pq.read_table(folder / "tables" / f"{feed.name}.parquet")
            .slice(0, 30)
            .to_pylist()
        )
        write_feed_csv(tmp_path, feed, "sound", rows)
        write_feed_csv(
            tmp_path,
            feed,
            "faulty",
            [
                {name: row[name] for name in row if name != required_column}
                for row in rows
            ],
        )
    files_before = [set(lake.folder(table).data_files()) for table in tables.FACTS]
    report = ingest(Landing(spark, str(tmp_path)), lake)
    assert all(
        "faulty" in outcome.error and "required column" in outcome.error
        for outcome in report.outcomes
    )
    assert [
        set(lake.folder(table).data_files()) for table in tables.FACTS
    ] == files_before
    results_df = enforce_contract(spark, str(tmp_path))
    assert dict(collect_sorted_rows(results_df, "data_contract", "passed")) == {
        load.contract.name: False for load in LOADS
    }


@pytest.mark.parametrize(
    ("feed", "name", "content", "missing"),
    [
        (
            feeds.HARVESTS,
            "milho/1.json",
            '[{"D1C": "1", "D1N": null, "D2N": "x", "D3N": "2020"}]',
            "v",
        ),
        (
            feeds.DIRECTORY,
            "1.json",
            '[{"id": 1, "microrregiao": {"nome": "x"}}]',
            "nome",
        ),
        (feeds.WEATHER, "5100001.json", '{"hourly": {}}', "daily"),
        (feeds.WEATHER, "somewhere.json", '{"daily": {}}', "codigo_ibge"),
        (
            feeds.PRICES,
            "unnamed.csv",
            "produto;uf;ano;valor_produto_kg\nSoja;MT;2024;1",
            "feed",
        ),
    ],
)
def test_column_missing_from_content_and_filename_raises(
    spark, tmp_path, feed, name, content, missing
):
    write_file(tmp_path / feed.name, name, content)
    with pytest.raises(MissingColumnsError, match=rf"\(s\) {missing}$"):
        Landing(spark, str(tmp_path)).read(feed)


def test_harvest_feed_reads_json_arrays_and_csv_from_same_folder(spark, tmp_path):
    write_file(
        tmp_path,
        "pam_valores/a.csv",
        "D1C,D1N,D2N,D3N,V,cultura_raw\n1,x,y,2023,5,soja\n",
    )
    write_file(
        tmp_path,
        "pam_valores/milho/b.json",
        '[{"D1C": "2", "D1N": "x", "D2N": "y", "D3N": "2023", "V": null}]',
    )
    harvests_df = Landing(spark, str(tmp_path)).read(feeds.HARVESTS)
    assert collect_sorted_rows(harvests_df, "cultura_raw", "v") == [
        ("milho", None),
        ("soja", "5"),
    ]


@pytest.mark.parametrize(
    ("value", "is_split"), [('"a;""b"""', True), ('5" pipe', True), ('"a""\nb"', False)]
)
def test_csv_is_splittable_unless_it_has_quoted_line_breaks(
    spark, tmp_path, configure, value, is_split
):
    configure(
        {"spark.sql.files.maxPartitionBytes": 300, "spark.sql.files.openCostInBytes": 1}
    )
    write_file(tmp_path, "export.csv", "n;text\n" + f"1;{value}\n" * 200)
    df = read_delimited(StoragePath(spark, str(tmp_path)), csv_feeds.SEMICOLON_UTF8)
    assert (df.count(), df.rdd.getNumPartitions() > 1) == (200, is_split)


def test_period_column_name_variants_are_loaded_and_parsed(spark, tmp_path):
    write_landing_table(
        tmp_path, feeds.DIRECTORY, [make_municipality("5100001", "Sorriso")]
    )
    write_file(
        tmp_path,
        "zarc_riscos/zarc_soja.csv",
        "geocodigo;solo;Dec01;DEC02;Decêndio 3;Dec10\n5100001;1;20;20;20;20\n",
    )
    risks_df = LandedStar(Landing(spark, str(tmp_path))).fact(tables.RISKS)
    assert collect_sorted_rows(risks_df, "periodo_plantio") == [
        ("dec01",),
        ("dec02",),
        ("dec10",),
        ("decendio_3",),
    ]
    assert collect_sorted_rows(
        planting_windows(spark, str(tmp_path)), "first_period", "last_period"
    ) == [(1, 3), (10, 10)]


def test_duplicate_period_column_raises(spark, tmp_path):
    write_file(
        tmp_path, "zarc_riscos/zarc_soja.csv", "geocodigo;Dec1;DEC1\n5100001;20;30\n"
    )
    with pytest.raises(ContractError, match="dec1"):
        Landing(spark, str(tmp_path)).read(feeds.ZONING)


def test_weather_feed_reads_any_json_layout_and_counts_malformed_responses(
    spark, tmp_path
):
    response = {
        "codigo_ibge": 5100001,
        "daily": {"time": ["2024-01-01"] * 3, "precipitation_sum": ["NA", 1.5, "2"]},
    }
    line = json.dumps(response)
    indented = json.dumps(response, indent=2)
    files = {
        "lines": [line, line[:20], "", line, "Bad Gateway", line],
        "indented": ["\N{ZERO WIDTH NO-BREAK SPACE}" + indented.replace("\n", "\r\n")],
        "brace-on-its-own-line": [line.replace('"daily": ', '"daily":\n')],
        "mixed": [indented, line[:24], line, indented],
        "cut-lines": [line[:20], line[:9]],
        "cut-document": [indented[:-9]],
        "empty": [],
    }
    for name, parts in files.items():
        write_file(tmp_path, f"clima_respostas/{name}.json", "\n".join(parts))
    landing = Landing(spark, str(tmp_path))
    responses_df = landing.read(feeds.WEATHER)
    assert (
        collect_sorted_rows(responses_df, "codigo_ibge", "daily.precipitation_sum")
        == [("5100001", [None, 1.5, 2.0])] * 8
    )
    assert responses_df.select("linha").distinct().count() == 8
    assert landing.rejected(feeds.WEATHER).count() == 6
